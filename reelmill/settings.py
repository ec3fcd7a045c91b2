"""Deployment-specific configuration for the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum

# Year directories of the ratings feed to load by default.
FEED_YEARS = range(2010, 2026)

FILM_KEY = ("title", "releaseYear")

# Source column aliases for each feed field; the first non-blank value is used.
RATING_ALIASES = {
    "releaseYear": ("year", "releaseYear", "startYear"),
    "imdbRating": ("imdbRating", "rating", "averageRating"),
    "imdbVotes": ("imdbVotes", "numVotes", "votes"),
    "runtimeMinutes": ("runtimeMinutes", "runtime", "runtimeMin"),
    "ageCertification": ("ageCertification", "certificate", "certification"),
}
DIRECTOR_ALIASES = {"primaryDirector": ("directors", "director")}

# Sources for each enriched gold column; the first available value is used.
SOURCE_PRECEDENCE = {
    "director": (
        "person_id.directorName",
        "ratings.primaryDirector",
        "titles.primaryDirector",
    ),
    "ageCertification": ("titles.rating", "ratings.ageCertification"),
    "runtimeMinutes": ("ratings.runtimeMinutes", "titles._durationMinutes"),
    "imdbRating": ("ratings.imdbRating", "titles.imdbRating"),
    "imdbVotes": ("ratings.imdbVotes", "titles.imdbVotes"),
}
ENRICHMENT_SOURCES = ("titles", "ratings", "person_id")


class WriteMode(str, Enum):
    """How a run handles existing table data."""

    REBUILD = "rebuild"
    """Overwrite data and schema."""

    INCREMENTAL = "incremental"
    """Append new files and records, and upsert titles and movies by key. Never deletes."""


@dataclass(frozen=True)
class Rules:
    """Rules for reading and combining the sources. Each mapping overrides the defaults per field.

    Attributes:
        film_key: Business key columns that identify a film in both sources.
        title_aliases: Source headers for each catalog field, in priority order.
        rating_aliases: Source headers for each feed field, in priority order. Fields outside the
            silver schema are kept as strings.
        preferences: Sources for each gold column, in priority order: ``titles.<field>`` from the
            selected listing, ``ratings.<field>`` from the best rating, or
            ``person_id.directorName``.
    """

    film_key: Sequence[str] = FILM_KEY
    title_aliases: Mapping[str, Sequence[str]] = field(default_factory=dict)
    rating_aliases: Mapping[str, Sequence[str]] = field(default_factory=dict)
    preferences: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        overrides = (self.title_aliases, self.rating_aliases, self.preferences)
        for names in (
            self.film_key,
            *(names for mapping in overrides for names in mapping.values()),
        ):
            if not names or isinstance(names, str):
                raise ValueError(f"Expected a list of names, not {names!r}")
        for source in (
            source for sources in self.preferences.values() for source in sources
        ):
            if not source.startswith(
                tuple(f"{prefix}." for prefix in ENRICHMENT_SOURCES)
            ):
                raise ValueError(
                    f"The source {source!r} names none of {ENRICHMENT_SOURCES} before a dot"
                )
        aliases = {**RATING_ALIASES, **DIRECTOR_ALIASES, **self.rating_aliases}
        object.__setattr__(self, "film_key", tuple(self.film_key))
        object.__setattr__(self, "rating_aliases", aliases)
        object.__setattr__(
            self, "preferences", {**SOURCE_PRECEDENCE, **self.preferences}
        )

    @property
    def title_key(self) -> tuple[str, ...]:
        """The key columns that identify a listing in silver."""
        return (*self.film_key, "type")


DEFAULT_RULES = Rules()


@dataclass(frozen=True)
class Settings:
    """Paths, table names, rules and options for a deployment.

    Attributes:
        storage_root: Base path. Tables are stored at ``<storage_root>/<layer>/<table>``.
        titles_input: The catalog's CSV file, or a directory containing only catalog exports.
        ratings_input: Landing directory for the feed. Lineage paths are relative to it.
        ratings_folder: Path to the year directories within ``ratings_input``; may be empty.
        first_year: First year directory to load.
        last_year: Last year directory to load, inclusive.
        write_mode: Whether a run rebuilds the tables or loads incrementally.
        merge_schema: Whether an incremental run adds new columns or rejects them.
        table_format: A self-describing Spark file format, such as ``parquet`` or ``orc``.
        max_columns: Maximum number of distinct header names. A load that exceeds it fails before
            writing anything; the usual cause is files without a header row.
        target_file_bytes: Target file size for compaction.
        rules: The business key, header aliases and source precedence.
    """

    storage_root: str
    titles_input: str | None = None
    ratings_input: str | None = None
    ratings_folder: str = "ratings"
    first_year: int = FEED_YEARS[0]
    last_year: int = FEED_YEARS[-1]
    write_mode: WriteMode = WriteMode.REBUILD
    merge_schema: bool = True
    bronze_database: str = "movies_bronze"
    silver_database: str = "movies_silver"
    gold_database: str = "movies_gold"
    bronze_titles_table: str = "titles"
    bronze_ratings_table: str = "ratings"
    silver_titles_table: str = "titles"
    silver_ratings_table: str = "ratings"
    gold_movies_table: str = "movies"
    table_format: str = "parquet"
    max_columns: int = 10_000
    target_file_bytes: int = 256 * 2**20
    rules: Rules = DEFAULT_RULES

    def __post_init__(self) -> None:
        object.__setattr__(self, "write_mode", WriteMode(self.write_mode))
        if self.first_year > self.last_year:
            raise ValueError(
                f"first_year {self.first_year} is after last_year {self.last_year}"
            )

    @property
    def incremental(self) -> bool:
        """Whether runs preserve existing table data."""
        return self.write_mode is WriteMode.INCREMENTAL

    @property
    def years(self) -> range:
        """The range of year directories to load."""
        return range(self.first_year, self.last_year + 1)
