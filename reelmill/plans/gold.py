"""Gold layer: one row per catalog movie, enriched from the ratings feed.

Each side is reduced to one row per film before the join, which prevents fan-out and skew from
films with many ratings. Both aggregations partition by the join key, so the whole layer needs
one shuffle per source.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from reelmill.functions.names import quoted
from reelmill.functions.parsing import first_number
from reelmill.operators.columns import (
    drop_internal_columns,
    ensure_columns,
    has_column,
    coalesce_columns,
    get_existing_columns,
)
from reelmill.operators.dedupe import (
    best_row,
    desc_nulls_last,
    deduplicate_by_key,
    smallest_id,
)
from reelmill.operators.filters import filter_by_category
from reelmill.operators.joins import left_enrich, bloom_prefilter
from reelmill.plans import bronze, silver
from reelmill.plans.silver import MOVIE
from reelmill.session import materialize, release_materialized
from reelmill.settings import DEFAULT_RULES, FILM_KEY, Rules
from reelmill.sources.merge import merge
from reelmill.warehouse import Warehouse

FEED_PREFIX = "_feed_"

ENRICHED_COLUMNS = tuple(DEFAULT_RULES.preferences)
CATALOG_COLUMNS = (
    "showId",
    "type",
    "cast",
    "country",
    "dateAdded",
    "rating",
    "duration",
    "listedIn",
    "description",
    "primaryDirector",
)
MOVIE_COLUMNS = (*FILM_KEY, *CATALOG_COLUMNS, *ENRICHED_COLUMNS)
SCORES = ("imdbRating", "imdbVotes")
BEST_RATING_FIELDS = (*SCORES, "runtimeMinutes", "ageCertification", "primaryDirector")

# Rank a movie's listings by catalog rating, duration, then numeric showId, all descending.
LISTING_RANK_COLUMNS = ("imdbRating", "_durationMinutes", "_showNumber", "showId")

# Inclusive bounds for valid values.
VALID_RANGES = {
    "releaseYear": (1900, 2099),
    "imdbRating": (0, 10),
    "runtimeMinutes": (1, 600),
}

_PERSON_COLUMNS = ("directorPersonId", "directorName")
_TITLES_RUN_PROPERTY = "reelmill.titlesRun"
_RATINGS_RUN_PROPERTY = "reelmill.ratingsRun"


def null_if_out_of_range(column: str) -> Column:
    """Return the column's value if it is within its valid range, otherwise null."""
    low, high = VALID_RANGES[column]
    return expr(f"CASE WHEN {column} BETWEEN {low} AND {high} THEN {column} END")


def best_record(
    ratings: DataFrame,
    fields: Sequence[str] = BEST_RATING_FIELDS,
    keys: Sequence[str] = FILM_KEY,
) -> Column:
    """Build an aggregate that selects the identity columns and ``fields`` of the top record.

    Records are ranked by highest rating, then most votes, then source order.
    """
    identity_cols = [
        name
        for name in silver.get_identity_columns(ratings, "recordId")
        if name not in keys
    ]
    return best_row(
        list(dict.fromkeys([*identity_cols, *fields])), SCORES, tie_break=identity_cols
    )


def select_best_ratings(
    ratings: DataFrame, fields: Sequence[str] = BEST_RATING_FIELDS
) -> DataFrame:
    """Return each film's best silver rating and the number of ``candidates`` it was chosen from."""
    return (
        ratings.groupBy(*FILM_KEY)
        .agg(best_record(ratings, fields).alias("best"), count("*").alias("candidates"))
        .select(*FILM_KEY, "best.*", "candidates")
    )


def select_directors_by_person_id(ratings: DataFrame) -> DataFrame:
    """Return each film's named director with the smallest id, and the count of distinct ids."""
    ratings_with_director = ratings.dropna(subset=_PERSON_COLUMNS)
    directors = ratings_with_director.groupBy(*FILM_KEY, "directorPersonId").agg(
        F.min("directorName").alias("directorName")
    )
    return (
        directors.groupBy(*FILM_KEY)
        .agg(
            smallest_id(*_PERSON_COLUMNS).alias("person"), expr("count(*) AS personIds")
        )
        .select(*FILM_KEY, "person.*", "personIds")
    )


def get_column_sources(
    column: str, rules: Rules = DEFAULT_RULES
) -> list[tuple[str, str]]:
    """Return the (source, column name) pairs for an enriched column, in order of precedence.

    Column names refer to the output of :func:`match_ratings`.
    """
    sources = (
        qualified_name.split(".", 1) for qualified_name in rules.preferences[column]
    )
    return [
        (
            source,
            (
                name
                if source == "titles" or name in rules.film_key
                else FEED_PREFIX + name
            ),
        )
        for source, name in sources
    ]


def summarize_films(
    ratings: DataFrame,
    enriched: Sequence[str] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate ratings to one row per film with its best record and lowest-id director.

    A summary of all ``enriched`` columns (the default) uses the same columns as a rating, so it
    can be re-aggregated together with new ratings.
    """
    enriched_cols = rules.preferences if enriched is None else enriched
    source_cols = (
        column
        for name in enriched_cols
        for _, column in get_column_sources(name, rules)
    )
    fields = [
        name.removeprefix(FEED_PREFIX)
        for name in source_cols
        if name.startswith(FEED_PREFIX)
    ]
    fields = [
        *(SCORES if enriched is None else ()),
        *(f for f in fields if f not in _PERSON_COLUMNS),
    ]
    ratings = ensure_columns(
        ratings, dict.fromkeys(fields, "string") | silver.RATING_TYPES
    )
    return (
        ratings.groupBy(*rules.film_key)
        .agg(
            best_record(ratings, fields, rules.film_key).alias("best"),
            smallest_id(*_PERSON_COLUMNS).alias("person"),
        )
        .selectExpr(*rules.film_key, "best.*", "person")
        .withColumns({name: expr(f"person.{name}") for name in _PERSON_COLUMNS})
        .drop("person")
    )


def filter_movie_listings(
    titles: DataFrame, keys: Sequence[str] = FILM_KEY
) -> DataFrame:
    """Filter typed titles to movies and add the columns in :data:`LISTING_RANK_COLUMNS`.

    The catalog's ``imdbScore`` is renamed to ``imdbRating``, replacing any column of that name.
    """
    for name in keys:
        if not has_column(titles, name):
            raise ValueError(
                f"The titles lack a {name} column, without which movies have no key"
            )
    movies = filter_by_category(titles, "type", MOVIE)
    if has_column(movies, "imdbScore"):
        movies = movies.drop("imdbRating").withColumnRenamed("imdbScore", "imdbRating")
    optional_cols = dict.fromkeys(CATALOG_COLUMNS, "string")
    optional_cols |= {name: silver.RATING_TYPES[name] for name in SCORES}
    rank_cols = {
        "_durationMinutes": first_number("duration"),
        "_showNumber": first_number("showId"),
    }
    return ensure_columns(movies, optional_cols).withColumns(rank_cols)


def select_best_listings(
    titles: DataFrame, keys: Sequence[str] = FILM_KEY
) -> DataFrame:
    """Keep each movie's top-ranked listing intact, even if appended batches left duplicates."""
    movies = filter_movie_listings(titles, keys)
    identity_cols = silver.get_identity_columns(movies, "rowId")
    return deduplicate_by_key(
        movies,
        keys,
        [desc_nulls_last(name) for name in LISTING_RANK_COLUMNS],
        tie_break=identity_cols,
    )


def match_ratings(
    titles: DataFrame,
    ratings: DataFrame,
    enriched: Sequence[str] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per movie with all source columns for the ``enriched`` columns."""
    summaries = summarize_films(ratings, enriched, rules)
    return left_enrich(
        select_best_listings(titles, rules.film_key),
        summaries,
        rules.film_key,
        FEED_PREFIX,
    )


def conform(
    titles: DataFrame,
    ratings: DataFrame,
    enriched: Sequence[str] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build gold movies from silver titles and ratings, with exactly one row per catalog movie.

    If ``enriched`` is given, other enriched columns are omitted and their feed fields are not read.
    """
    enriched_cols = rules.preferences if enriched is None else enriched
    sources = {
        name: [column for _, column in get_column_sources(name, rules)]
        for name in enriched_cols
    }
    movies = coalesce_columns(match_ratings(titles, ratings, enriched, rules), sources)
    catalog_cols = (
        drop_internal_columns(movies)
        .drop(*silver.RECORD_COLUMNS, *rules.preferences)
        .columns
    )
    return movies.selectExpr(*map(quoted, [*catalog_cols, *enriched_cols]))


def deduplicate_movies(movies: DataFrame, keys: Sequence[str] = FILM_KEY) -> DataFrame:
    """Keep one gold row per movie, by highest rating, then most votes, then latest run."""
    order_cols = get_existing_columns(movies, (*SCORES, bronze.RUN_NUMBER))
    tie_break_cols = movies.drop(*keys, *order_cols).columns
    return deduplicate_by_key(
        movies,
        keys,
        [desc_nulls_last(name) for name in order_cols],
        tie_break=tie_break_cols,
    )


def run(warehouse: Warehouse) -> None:
    """Rebuild gold from the silver tables, or upsert the movies affected by new bronze runs."""
    titles = warehouse.silver_titles
    ratings = warehouse.silver_ratings
    table = warehouse.gold_movies
    latest_runs = {
        _TITLES_RUN_PROPERTY: bronze.get_last_loaded_run(titles),
        _RATINGS_RUN_PROPERTY: bronze.get_last_loaded_run(ratings),
    }
    if warehouse.adds_to(table):
        properties = table.properties()
        new_titles = bronze.filter_after_run(
            titles.read(), int(properties.get(_TITLES_RUN_PROPERTY, 0))
        )
        new_ratings = bronze.filter_after_run(
            ratings.read(), int(properties.get(_RATINGS_RUN_PROPERTY, 0))
        )
        affected_keys = update_film_summaries(warehouse, new_titles, new_ratings)
        refresh_movies(
            warehouse, affected_keys, warehouse.film_summaries.last_written()
        )
    else:
        ratings_source = (
            warehouse.film_summaries if rebuild_film_summaries(warehouse) else ratings
        )
        table.replace(
            conform(titles.read(), ratings_source.read(), rules=warehouse.rules)
        )
    table.set_properties(latest_runs)


def update_film_summaries(
    warehouse: Warehouse, titles: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Merge new ratings into the film summaries and return the film keys found in either input.

    Both inputs must be typed. Only the first call reads the silver ratings, to initialize the
    summaries. The merge is idempotent. Afterwards, the summaries' ``last_written`` rows cover all
    returned films, so :func:`refresh_movies` does not need to scan the table again.
    """
    summaries = warehouse.film_summaries
    keys = warehouse.rules.film_key
    affected_keys = (
        filter_movie_listings(titles, keys).select(*keys).union(ratings.select(*keys))
    )
    affected_keys = materialize(affected_keys.distinct())
    if not summaries.restore() and warehouse.silver_ratings.restore():
        ratings = warehouse.silver_ratings.read().unionByName(
            ratings, allowMissingColumns=True
        )
    merge(
        summaries,
        ratings,
        partial(summarize_films, rules=warehouse.rules),
        keys=affected_keys,
    )
    return affected_keys


def rebuild_film_summaries(warehouse: Warehouse) -> bool:
    """Rebuild the film summaries from silver ratings if they exist, returning True if rebuilt."""
    if not warehouse.film_summaries.restore():
        return False
    summaries = summarize_films(warehouse.silver_ratings.read(), rules=warehouse.rules)
    warehouse.film_summaries.replace(summaries)
    return True


def refresh_movies(
    warehouse: Warehouse,
    affected_keys: DataFrame,
    ratings: DataFrame | None = None,
    delete: bool = False,
) -> None:
    """Recompute only the films in ``affected_keys`` and upsert them into the gold table.

    ``affected_keys`` has one row per film. ``ratings`` holds their ratings or summaries and
    defaults to the stored summaries. With ``delete``, affected movies that are no longer in
    silver are deleted from gold.
    """
    keys = warehouse.rules.film_key
    listings = warehouse.silver_titles
    movie_keys = materialize(
        listings.possible_keys(affected_keys.withColumn("type", lit(MOVIE)))
    )
    if ratings is None:
        ratings = warehouse.film_summaries.rows_with_keys(movie_keys, repeats=False)
    else:
        ratings = bloom_prefilter(ratings, movie_keys, keys)
    titles = listings.rows_with_keys(movie_keys, together=keys, repeats=False)
    warehouse.gold_movies.change(
        conform(titles, ratings, rules=warehouse.rules),
        removed=affected_keys if delete else None,
        merge_schema=warehouse.settings.merge_schema,
    )
    release_materialized(movie_keys)


def repair(warehouse: Warehouse) -> None:
    """Deduplicate the gold table to one row per movie after full runs were appended to it."""
    table = warehouse.gold_movies
    table.replace(
        deduplicate_movies(table.read(), table.keys), table.partition_column()
    )
