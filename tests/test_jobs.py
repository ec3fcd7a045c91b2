"""End-to-end pipeline tests on CSV input, using both the library API and the CLI."""

from __future__ import annotations

import json
from dataclasses import asdict

import pytest

from reelmill import Rules, Warehouse, WriteMode, cli
from reelmill.plans import bronze, gold, jobs, silver
from reelmill.quality import audit
from reelmill.session import new_shared_folder_path
from reelmill.sources.tables import SchemaMismatchError, Table
from reelmill.streaming import layers
from reelmill.streaming.runtime import StreamOptions
from tests.support import (
    with_read_counter,
    create_df,
    collect_sorted_rows,
    list_materialized_dirs,
    write_files,
)

FIRST_BATCH = {
    "catalog/a.csv": (
        "show_id,type,title,director,release_year,rating\n"
        "s1,Movie,Mill,Ann,2020,PG\n"
        's2,Movie,"Weir, The",Bo,2021,R\n'
        "s3,TV Show,Locks,Cy,2021,R\n"
    ),
    "ratings/2020/a.csv": "title,year,rating\nMill,2020,7.0\nRace,2022,6.0\n",
}
SECOND_BATCH = {
    "catalog/b.csv": "Title,Type,Show ID,Release Year,Studio\nRace,Movie,s4,2022,North\n",
    "ratings/2021/b.csv": 'averageRating,startYear,title\n8.0,2021,"Weir, The"\n5.0,2020,Mill\n',
}
FIRST_GOLD = [("Mill", "Ann", 7.0), ("Weir, The", "Bo", None)]
SECOND_GOLD = [("Mill", "Ann", 7.0), ("Race", None, 6.0), ("Weir, The", "Bo", 8.0)]


@pytest.fixture
def warehouse(spark, tmp_path):
    root = write_files(tmp_path, FIRST_BATCH)
    return Warehouse.scratch(spark, titles_input=f"{root}/catalog", ratings_input=root)


def collect_gold_rows(warehouse) -> list[tuple]:
    return collect_sorted_rows(
        warehouse.gold_movies.read(), "title", "director", "imdbRating"
    )


def table_row_counts(warehouse) -> list[int]:
    return [table.read().count() for table in warehouse.tables.values()]


def unregister_tables(warehouse) -> None:
    for table in warehouse.tables.values():
        table.unregister()


@pytest.mark.parametrize("write_mode", WriteMode)
def test_run_all_loads_new_files_without_duplicates(warehouse, tmp_path, write_mode):
    warehouse = warehouse.with_settings(write_mode=write_mode)
    jobs.run_all(warehouse)
    assert collect_gold_rows(warehouse) == FIRST_GOLD
    write_files(tmp_path, SECOND_BATCH)
    jobs.run_all(warehouse)
    assert collect_gold_rows(warehouse) == SECOND_GOLD
    unregister_tables(warehouse)
    jobs.run_all(warehouse)
    assert collect_gold_rows(warehouse) == SECOND_GOLD
    assert table_row_counts(warehouse) == [4, 4, 4, 4, 3]
    assert collect_sorted_rows(warehouse.gold_movies.read(), "studio") == [
        (None,),
        (None,),
        ("North",),
    ]
    assert collect_sorted_rows(warehouse.table("gold", "top_directors").read()) == [
        ("Ann", 1),
        ("Bo", 1),
    ]


def test_new_columns_are_rejected_when_merge_schema_is_disabled(warehouse, tmp_path):
    warehouse = warehouse.with_settings(write_mode="incremental", merge_schema=False)
    bronze.ingest_titles(warehouse)
    write_files(tmp_path, SECOND_BATCH)
    with pytest.raises(SchemaMismatchError, match="studio"):
        bronze.ingest_titles(warehouse)
    assert warehouse.bronze_titles.read().count() == 3


def test_run_numbers_continue_after_tables_are_unregistered(spark, warehouse):
    warehouse = warehouse.with_settings(write_mode="incremental")
    table = warehouse.bronze_titles
    for title in ("first", "second"):
        unregister_tables(warehouse)
        bronze.store(warehouse, table, create_df(spark, "title string", (title,)))
    assert collect_sorted_rows(table.read()) == [("first", 1), ("second", 2)]


def test_file_stream_and_batch_runs_can_be_interleaved(spark, warehouse, tmp_path):
    options = StreamOptions(new_shared_folder_path(spark, "stream"))
    warehouse = warehouse.with_settings(write_mode="incremental")
    jobs.run_all(warehouse)
    write_files(tmp_path, SECOND_BATCH)
    layers.start_rating_files_to_bronze(warehouse, options).awaitTermination()
    assert warehouse.bronze_ratings.read().count() == 4
    jobs.run_all(warehouse)
    assert collect_gold_rows(warehouse) == SECOND_GOLD
    assert table_row_counts(warehouse) == [4, 4, 4, 4, 3]


def test_files_excluded_from_rebuild_can_be_reingested(warehouse, tmp_path):
    incremental = warehouse.with_settings(write_mode="incremental")
    write_files(tmp_path, SECOND_BATCH)
    counts = []
    for run_warehouse in (
        incremental,
        incremental,
        warehouse.with_settings(first_year=2021),
        incremental,
    ):
        bronze.ingest_ratings(run_warehouse)
        counts.append(warehouse.bronze_ratings.read().count())
    assert counts == [4, 4, 2, 4]


def test_record_streams_update_tables_built_from_files(spark, warehouse, tmp_path):
    def create_stream(name: str, schema: str, *rows: tuple):
        create_df(spark, schema, *rows).write.parquet(str(tmp_path / name))
        return spark.readStream.schema(schema).parquet(str(tmp_path / name))

    jobs.run_all(warehouse)
    title_schema = "update_id long, title string, release_year string, director string"
    changes_stream = create_stream("changes", title_schema, (1, "Mill", "2020", "Di"))
    rating_schema = "record_id long, title string, year string, rating string"
    ratings_stream = create_stream(
        "records", rating_schema, *((n, "Weir, The", "2021", str(n)) for n in (8, 9, 9))
    )
    options = [StreamOptions(new_shared_folder_path(spark, "stream")) for _ in range(2)]
    layers.start_gold_refresh(
        warehouse, changes_stream, ratings_stream, options[0]
    ).awaitTermination()
    layers.start_ratings_to_silver(
        warehouse, ratings_stream, options[1]
    ).awaitTermination()
    assert collect_gold_rows(warehouse) == [
        ("Mill", "Di", 7.0),
        ("Weir, The", "Bo", 9.0),
    ]
    assert warehouse.silver_ratings.read().count() == 4


def test_incremental_load_appends_to_externally_written_bronze_table(spark, warehouse):
    table = warehouse.bronze_titles
    create_df(spark, "title string, _sourceFile string", ("Old", "x")).write.parquet(
        table.folder
    )
    for _ in range(2):
        bronze.ingest_titles(warehouse.with_settings(write_mode="incremental"))
    assert collect_sorted_rows(table.read(), "title") == [
        ("Locks",),
        ("Mill",),
        ("Old",),
        ("Weir, The",),
    ]


def test_resume_builds_only_missing_or_stale_tables(warehouse, tmp_path):
    bronze.run(warehouse)
    silver.build_titles(warehouse)
    unregister_tables(warehouse)
    without_input = warehouse.with_settings(titles_input=None, ratings_input=None)
    assert jobs.resume(without_input) == ["silver_ratings", "gold_movies"]
    assert collect_gold_rows(warehouse) == FIRST_GOLD
    assert jobs.resume(without_input) == []
    write_files(tmp_path, SECOND_BATCH)
    bronze.ingest_titles(warehouse)
    assert jobs.resume(without_input) == ["silver_titles", "gold_movies"]


def test_apply_arrivals_is_idempotent(spark, warehouse):
    title_schema = "title string, release_year string, director string, update_id long"
    rating_schema = "record_id long, title string, year string, rating string"
    titles_df = create_df(
        spark, title_schema, ("Mill", "2020", "Ann", None), ("Weir", None, "Bo", None)
    )
    bronze.ingest_source_records(
        warehouse, titles_df, create_df(spark, rating_schema, (1, "Race", "2022", "6"))
    )
    silver.run(warehouse)
    gold.run(warehouse)
    changes_df = create_df(
        spark, title_schema, ("Race", "2022", None, 1), ("Weir", None, "Cy", 2)
    )
    for _ in range(2):
        jobs.apply_arrivals(
            warehouse,
            changes_df,
            create_df(spark, rating_schema, (2, "Mill", "2020", "7")),
        )
        assert collect_gold_rows(warehouse) == [*SECOND_GOLD[:2], ("Weir", "Cy", None)]
        assert table_row_counts(warehouse)[2:] == [3, 2, 3]


def test_apply_arrivals_updates_silver_and_gold_from_single_feed_scan(spark, warehouse):
    title_schema = "title string, release_year string, director string, update_id long"
    rating_schema = "record_id long, title string, year string, rating string"
    titles_df = create_df(
        spark, title_schema, ("Mill", "2020", "Ann", None), ("Weir", None, "Bo", None)
    )
    bronze.ingest_source_records(
        warehouse, titles_df, create_df(spark, rating_schema, (1, "Mill", "2020", "6"))
    )
    silver.run(warehouse)
    gold.run(warehouse)
    incoming_rows = [
        (1, "Mill", "2020", "6"),
        (2, "Mill", "2020", "7"),
        (None, "Race", "2022", None),
    ]
    incoming_rows = [
        *incoming_rows,
        *incoming_rows,
        (3, None, "2020", "9"),
        (4, "Weir", None, "9"),
    ]
    feed_df, rows_read = with_read_counter(
        create_df(spark, rating_schema, *incoming_rows)
    )
    dirs_before = list_materialized_dirs(spark)
    jobs.apply_arrivals(warehouse, titles_df.limit(0), feed_df)
    assert collect_gold_rows(warehouse) == [("Mill", "Ann", 7.0), ("Weir", "Bo", None)]
    silver_df = warehouse.silver_ratings.read()
    assert collect_sorted_rows(silver_df, "recordId") == [(None,), (1,), (2,)]
    assert "_arrival" not in silver_df.columns + warehouse.film_summaries.read().columns
    assert list_materialized_dirs(spark) == dirs_before
    assert rows_read.value == len(incoming_rows)


def test_audit_traces_findings_to_source_files_and_records(warehouse, tmp_path):
    invalid_files = {
        "catalog/b.csv": "show_id,type,title,release_year\ns9,Movie,Mill,2020\ns8,Movie, ,2020\n",
        "ratings/2020/b.csv": "title,year,rating,certificate\nMill,TBA,1,\nMill,2020,71,R\n",
    }
    write_files(tmp_path, invalid_files)
    jobs.run_all(warehouse)
    audit.run(warehouse)

    def collect_findings(check: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(
            audit.get_findings_table(warehouse, check).read(), *columns
        )

    feed_file = "ratings/2020/b.csv"
    assert collect_findings("rejected_titles", "sourceId", "reason") == [
        (("b.csv", 2), "no_title")
    ]
    assert collect_findings("rejected_ratings", "sourceId", "yearText") == [
        ((feed_file, 1), "TBA")
    ]
    assert collect_findings("discarded_listings", "keptRowId", "decidedBy") == [
        (("a.csv", 1), "director")
    ]
    assert collect_findings("field_provenance", "recordId") == [
        (None,),
        ((feed_file, 2),),
    ]
    assert collect_findings("rating_conflicts", "title", "medianRating") == [
        ("Mill", 39.0)
    ]
    assert collect_findings("disagreements", "titlesValue", "ratingsValue") == [
        ("PG", "R")
    ]
    assert collect_findings("value_violations", "ruleName", "badValue") == [
        ("rating_range", 71.0)
    ]
    assert collect_findings("file_lineage", "records", "otherYearRecords") == [
        (2, 0),
        (2, 1),
    ]
    assert collect_findings("match_coverage", "releaseYear", "matched") == [
        (2020, 1),
        (2021, 0),
    ]
    assert sum(count for (count,) in collect_findings("row_fates", "rowCount")) == sum(
        table_row_counts(warehouse)[:2]
    )


def test_cli_runs_each_layer_and_prints_results(warehouse, tmp_path, capsys):
    setting_names = ("storage_root", "titles_input", "ratings_input")
    setting_names += ("bronze_database", "silver_database", "gold_database")
    settings = asdict(warehouse.settings)
    options = [f"--{name.replace('_', '-')}={settings[name]}" for name in setting_names]

    def run_cli(*args: str) -> str:
        cli.main([*args, *options])
        return capsys.readouterr().out

    for command in (
        ["bronze", "--first-year=2020"],
        ["silver"],
        ["reload", "2020"],
        ["gold"],
    ):
        run_cli(*command)
    assert collect_gold_rows(warehouse) == FIRST_GOLD
    assert "Weir, The" in run_cli("sql", "SELECT max(title) FROM movies")
    assert "totalMovies" in run_cli("reports")
    assert "bronze_ratings" in run_cli("preview")
    assert "ruleName" in run_cli("check")
    assert run_cli("superseded") == ""
    run_cli("repair")
    assert run_cli("superseded").count("/gold/movies/") == 1
    run_cli("compact")
    assert run_cli("superseded") == ""
    run_cli("recall", "ratings/2020")
    assert collect_gold_rows(warehouse) == [
        ("Mill", "Ann", None),
        ("Weir, The", "Bo", None),
    ]
    (tmp_path / "rules.json").write_text(
        json.dumps({"preferences": {"director": ["titles.showId"]}})
    )
    run_cli("gold", f"--rules={tmp_path / 'rules.json'}")
    assert collect_gold_rows(warehouse) == [
        ("Mill", "s1", None),
        ("Weir, The", "s2", None),
    ]


def test_reversed_year_range_is_rejected(warehouse):
    with pytest.raises(ValueError, match="is after last_year"):
        warehouse.with_settings(first_year=2030)


@pytest.mark.parametrize(
    "header",
    [
        "imdb_rating",
        "primary_director",
        "changed_at",
        "update_id",
        "row_id",
        "record_id",
        "show_type",
    ],
)
def test_extra_column_in_one_file_does_not_affect_gold(warehouse, tmp_path, header):
    feed_header = "unrelated" if header == "imdb_rating" else header
    files = {
        "catalog/0.csv": "type,title,director,release_year,imdb_score\nMovie,Ford,Di,2020,7.5\n",
        "catalog/z.csv": (
            f"type,title,director,release_year,{header}\n"
            "Movie,Ford,,2020,2\nMovie,Ford,Ed,2020,1\nMovie,Ferry,,2020,3\n,Tide,,2020,Movie\n"
        ),
        "ratings/2020/0.csv": "title,year,rating,director\nMill,2020,7.0,Flo\n",
        "ratings/2020/z.csv": (
            f"title,year,rating,director,{feed_header}\nMill,2020,7.0,Gus,1\nFerry,2020,,Hal,1\n"
        ),
    }
    write_files(tmp_path, files)
    jobs.run_all(warehouse)
    expected = [
        ("Ferry", "Hal", None),
        ("Ford", "Di", 7.5),
        ("Mill", "Flo", 7.0),
        FIRST_GOLD[1],
    ]
    assert collect_gold_rows(warehouse) == expected


def test_each_load_adds_one_run_partition_and_rerun_is_noop(warehouse, tmp_path):
    incremental = warehouse.with_settings(write_mode="incremental")
    table = warehouse.bronze_ratings
    write_files(tmp_path, {"ratings/2020/header.csv": "title,year\n"})
    bronze.ingest_ratings(warehouse)
    bronze.ingest_ratings(incremental)
    assert table.partitions() == [1]
    write_files(
        tmp_path,
        {f"ratings/2021/{n}.csv": "title\n" + "Mill" * (n % 2) for n in range(600)},
    )
    for _ in range(2):
        bronze.ingest_ratings(incremental)
    assert table.partitions() == [1, 2]
    assert collect_sorted_rows(table.read().groupBy(bronze.RUN_NUMBER).count()) == [
        (1, 2),
        (2, 300),
    ]


def test_load_interrupted_before_index_update_retries_without_duplicates(
    warehouse, tmp_path, monkeypatch
):
    def store_then_fail(*args):
        original_store(*args)
        raise InterruptedError

    incremental = warehouse.with_settings(write_mode="incremental")
    original_store = bronze.store
    bronze.ingest_ratings(incremental)
    write_files(tmp_path, SECOND_BATCH)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(bronze, "store", store_then_fail)
        bronze.ingest_ratings(incremental)
    bronze.ingest_ratings(incremental)
    assert warehouse.bronze_ratings.read().count() == 4


def test_file_stream_loads_hidden_and_special_character_file_names(
    spark, warehouse, tmp_path
):
    paths = [f"ratings/2020/{name}.csv" for name in (".c", "10:30 100% a+b", "_b", "a")]
    write_files(tmp_path, dict.fromkeys(paths, "title\nMill"))
    options = StreamOptions(new_shared_folder_path(spark, "stream"))
    layers.start_rating_files_to_bronze(warehouse, options).awaitTermination()
    assert collect_sorted_rows(warehouse.bronze_ratings.read(), "_sourceFile") == [
        *zip(paths)
    ]


def test_later_gold_refreshes_read_film_summaries_instead_of_ratings(
    spark, warehouse, monkeypatch
):
    def apply_title_change(title: str, year: str) -> None:
        changes_df = create_df(
            spark, "title string, release_year string, update_id long", (title, year, 1)
        )
        silver.merge_titles(warehouse, changes_df)
        gold.refresh_movies(
            warehouse,
            gold.update_film_summaries(
                warehouse, silver.parse_titles(changes_df), empty_ratings_df
            ),
        )

    jobs.run_all(warehouse)
    empty_ratings_df = silver.clean_ratings(
        create_df(spark, "record_id long, title string, year string")
    )
    apply_title_change("Mill", "2020")
    original_read, tables_read = Table.read, []
    monkeypatch.setattr(
        Table, "read", lambda table: tables_read.append(table) or original_read(table)
    )
    apply_title_change("Race", "2022")
    assert warehouse.silver_ratings not in tables_read
    assert collect_gold_rows(warehouse)[:2] == [
        ("Mill", None, 7.0),
        ("Race", None, 6.0),
    ]


def test_incoming_ratings_are_scanned_once_for_keys_and_once_for_values(
    spark, warehouse
):
    def create_ratings_df(*rows: tuple):
        schema = "recordId long, title string, releaseYear int, imdbRating double"
        return create_df(spark, schema, *rows)

    titles_df = create_df(
        spark, "title string, releaseYear int", ("Race", 2022), (None, None)
    )
    initial_df = create_ratings_df(
        (1, "Mill", 2020, 7.0), (2, "Race", 2022, None), (3, "Weir", 2021, 5.0)
    )
    gold.update_film_summaries(warehouse, titles_df.limit(0), initial_df)
    incoming_df, rows_read = with_read_counter(
        create_ratings_df(*[(4, "Mill", 2020, 6.0)] * 2)
    )
    affected_keys_df = gold.update_film_summaries(warehouse, titles_df, incoming_df)
    assert rows_read.value == 2 * 2
    assert collect_sorted_rows(affected_keys_df) == [
        (None, None),
        ("Mill", 2020),
        ("Race", 2022),
    ]
    summaries_df = warehouse.film_summaries.last_written()
    assert collect_sorted_rows(summaries_df, "title", "recordId") == [
        ("Mill", 1),
        ("Race", 2),
    ]


@pytest.mark.parametrize("write_mode", WriteMode)
def test_custom_feed_is_loaded_through_configuration_only(
    warehouse, tmp_path, write_mode
):
    rules = Rules(
        film_key=["title"],
        title_aliases={"title": ["title", "Film Name"]},
        rating_aliases={"imdbRating": ["Stars", "rating"], "studio": ["Made By"]},
        preferences={"studio": ["ratings.studio"]},
    )
    table_names = {
        "bronze_ratings_table": "raw_feed",
        "silver_ratings_table": "clean_feed",
    }
    warehouse = warehouse.with_settings(
        rules=rules, write_mode=write_mode, **table_names
    )
    jobs.run_all(warehouse)
    custom_feed_files = {
        "catalog/b.csv": "film_name,type\nRace,Movie\n",
        "ratings/2021/b.csv": "title,stars,made_by\nMill,9,North\n",
    }
    write_files(tmp_path, custom_feed_files)
    jobs.run_all(warehouse)
    movies_df = warehouse.gold_movies.read()
    assert collect_sorted_rows(
        movies_df, "title", "releaseYear", "imdbRating", "studio"
    ) == [
        ("Mill", 2020, 9.0, "North"),
        ("Race", None, 6.0, None),
        ("Weir, The", 2021, None, None),
    ]
    assert (warehouse.bronze_ratings.table, warehouse.silver_ratings.table) == (
        *table_names.values(),
    )


@pytest.mark.parametrize(
    "rules", [{"film_key": "title"}, {"preferences": {"a": ["feed.a"]}}]
)
def test_malformed_rules_are_rejected(rules):
    with pytest.raises(ValueError, match="list of names|names none of"):
        Rules(**rules)
