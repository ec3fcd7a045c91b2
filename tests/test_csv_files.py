"""Tests for CSV file discovery and parsing on synthetic data, some deliberately malformed."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.executors import map_batches
from reelmill.sources import csv_files, input_files
from reelmill.sources.csv_files import CsvFiles
from reelmill.sources.deliveries import load
from reelmill.sources.input_files import RECORD_NUMBER, SOURCE_FILE, InputFiles
from reelmill.sources.landing import land_files
from tests.support import create_df, collect_sorted_rows, shuffled_rows, write_files


def scan_csv_files(spark, folder: str) -> CsvFiles:
    files = InputFiles.everything(spark, folder)
    return CsvFiles.in_folder(files.root, files.paths())


def reference_csv_records(path: str, text: str) -> list[tuple]:
    reader = csv.reader(io.StringIO(text.removeprefix("﻿"), newline=""))
    return [
        (path, number, fields)
        for number, fields in enumerate(filter(None, reader))
        if number
    ]


def test_records_match_python_csv_reader(spark, odd):
    archive_df = load(spark, odd, "title_files")
    expected = [
        row
        for path, _, text in archive_df.collect()
        for row in reference_csv_records(path, text)
    ]
    records_df = scan_csv_files(spark, land_files(archive_df)).records()
    assert collect_sorted_rows(
        records_df, SOURCE_FILE, RECORD_NUMBER, "fields"
    ) == sorted(expected)


def test_large_file_is_streamed_and_only_its_path_is_shuffled(spark, tmp_path):
    plots = [
        'said ""no"",\r\n\n1,2\n' * (90 if n == 70 else n % 16) for n in range(20_000)
    ]
    text = "id,plot\n" + "".join(f'{n},"{plot}"\r\n\n' for n, plot in enumerate(plots))
    assert len(text) > 2 * csv_files.BATCH_CHARS
    records_df = scan_csv_files(
        spark, write_files(tmp_path, {"big.csv": text})
    ).records()
    assert collect_sorted_rows(
        records_df, SOURCE_FILE, RECORD_NUMBER, "fields"
    ) == reference_csv_records("big.csv", text)
    assert shuffled_rows(records_df) == 1


def test_header_is_read_without_scanning_whole_file():
    stream = io.BytesIO(b"title\n" + b"Mill\n" * 10**6)
    chunks = csv_files.read_chunks(stream)
    assert next(chunks)[0] == [["title"]] and stream.tell() < 10**5


def test_unclosed_quote_and_bare_carriage_return_do_not_drop_records(spark, tmp_path):
    text = 'title,year\nA\rB,1\n"Open,2\n' + "Mill,3\n" * 1000
    df = scan_csv_files(spark, write_files(tmp_path, {"a.csv": text})).table()
    expected_counts = [("A\rB", "1", 1), ("Mill", "3", 1000), ("Open,2", None, 1)]
    assert collect_sorted_rows(df.groupBy("title", "year").count()) == expected_counts


def test_quote_open_beyond_max_field_size_does_not_merge_records(monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_FIELD_CHARS", 10**6)
    stream = io.BytesIO(b'"open\n' + b"Mill\n" * 300_000 + b'"Weir"')
    assert sum(len(records) for records, _ in csv_files.read_chunks(stream)) == 300_002


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(st.sampled_from(["a", ",", '"', "\n", "\r\n"])).map("".join),
    st.integers(1, 9),
)
def test_records_are_independent_of_chunk_boundaries(text, chunk_chars):
    def read_records() -> list[list[str]]:
        chunks = csv_files.read_chunks(io.BytesIO(text.encode()))
        return [fields for records, _ in chunks for fields in records]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(csv_files, "BATCH_CHARS", chunk_chars)
        chunked_records = read_records()
    assert chunked_records == read_records()
    *expected, last_record = filter(
        None, csv.reader(io.StringIO(text + "\n,end", newline=""))
    )
    assert last_record != ["", "end"] or chunked_records == expected


def test_loads_file_names_that_spark_ignores_or_cannot_open(spark):
    expected_paths = [
        f"ratings/2020/{name}"
        for name in (".c.csv", "_b.csv", "a.csv", "export 10:30.csv")
    ]
    ignored_paths = [
        "ratings/2020/.a.csv.crc",
        "ratings/_temporary/a.csv",
        "ratings/a.csv._COPYING_",
    ]
    archive_rows = [(path, "title\nMill") for path in expected_paths + ignored_paths]
    root = land_files(
        create_df(spark, "file_path string, csv_text string", *archive_rows)
    )
    assert collect_sorted_rows(
        InputFiles.yearly(spark, root, "ratings", [2020]).paths()
    ) == [*zip(expected_paths)]
    assert collect_sorted_rows(scan_csv_files(spark, root).table()) == [
        ("Mill", path, 1) for path in expected_paths
    ]


def test_columns_are_mapped_using_each_files_header(spark, tmp_path):
    contents_by_path = {
        "a.csv": "title,Release Year,TITLE\nMill,2020,ignored\nshort\n",
        "b.csv": '﻿release_year,,Title,New Column\r\n\r\n2021,x," Weir ","",surplus',
        "header.csv": "only_header\n",
        "empty.csv": "",
    }
    df = scan_csv_files(spark, write_files(tmp_path, contents_by_path)).table(["title"])
    assert df.columns[:-2] == [
        "title",
        "_column2",
        "newColumn",
        "onlyHeader",
        "releaseYear",
    ]
    assert collect_sorted_rows(df) == [
        (" Weir ", "x", None, None, "2021", "b.csv", 1),
        ("Mill", None, None, None, "2020", "a.csv", 1),
        ("short", None, None, None, None, "a.csv", 2),
    ]


def test_long_field_is_not_truncated(spark, tmp_path):
    plot = 'a "b", ' * 100_000
    folder = write_files(tmp_path, {"a.csv": 'plot\n"' + plot.replace('"', '""') + '"'})
    assert scan_csv_files(spark, folder).table().first().plot == plot


def test_headerless_files_exceeding_max_columns_are_rejected(spark):
    archive_df = create_df(
        spark, "file_path string, csv_text string", ("a.csv", "a,b,c,d")
    )
    with pytest.raises(ValueError, match="different headers"):
        CsvFiles.from_archive(archive_df).table(max_columns=3)


def test_lists_only_csv_files_directly_under_selected_year_folders(spark, tmp_path):
    expected_paths = ["ratings/2010/a [1] 100%.csv", "ratings/2012/b+1999.csv"]
    ignored_paths = [
        "ratings/2009/a.csv",
        "ratings/2010/a.csv.tmp",
        "ratings/2010/deeper/a.csv",
    ]
    ignored_paths += ["ratings/1999backup/2010/a.csv", "2010/a.csv"]
    root = write_files(
        tmp_path / "in [x] é",
        dict.fromkeys(expected_paths + ignored_paths, "title\nMill"),
    )
    files = InputFiles.yearly(spark, root, "ratings", range(2010, 2013))
    assert collect_sorted_rows(files.paths()) == [(path,) for path in expected_paths]
    assert collect_sorted_rows(InputFiles.yearly(spark, root, "", [2010]).paths()) == [
        ("2010/a.csv",)
    ]
    assert InputFiles.yearly(spark, root, "ratings", [2030]).paths().isEmpty()


def test_listing_under_single_root_is_distributed_across_tasks(
    spark, tmp_path, monkeypatch
):
    partition_sizes = []

    def map_batches_spy(df, function, schema):
        partition_counts_df = (
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes.extend(count for _, count in partition_counts_df.collect())
        return map_batches(df, function, schema)

    monkeypatch.setattr(input_files, "map_batches", map_batches_spy)
    expected_paths = [
        "a.csv",
        "all/_late/10:30/.b.csv",
        *(f"all/{n}/a.csv" for n in range(11)),
    ]
    root = write_files(
        tmp_path, {**dict.fromkeys(expected_paths, "title\nMill"), "all/empty.csv": ""}
    )
    assert collect_sorted_rows(InputFiles.everything(spark, root).paths()) == sorted(
        zip(expected_paths)
    )
    assert sum(partition_sizes) == 15 and max(partition_sizes) <= 6


def test_accepts_single_file_as_input(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": "title\nMill", "b.csv": "title\nWeir"})
    assert collect_sorted_rows(scan_csv_files(spark, f"{folder}/a.csv").table()) == [
        ("Mill", "a.csv", 1)
    ]


def test_reads_gzip_compressed_file(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b'title\n"Mill\nRace"\n'))
    assert collect_sorted_rows(scan_csv_files(spark, str(tmp_path)).table()) == [
        ("Mill\nRace", "a.csv.gz", 1)
    ]


def test_quote_in_unquoted_field_is_literal(spark, tmp_path):
    rng = random.Random(1)
    fields = [
        '12" Reel',
        '8"',
        "x",
        "",
        '""',
        '"a,b"',
        '"\n"',
        '",\n,"',
        '"""\n\n"""',
        '"\n,""\n"',
    ]
    text = "\n".join(
        ",".join(rng.choices(fields, k=rng.randint(1, 3))) for _ in range(400)
    )
    records_df = scan_csv_files(spark, write_files(tmp_path, {"a.csv": text})).records()
    assert collect_sorted_rows(
        records_df, SOURCE_FILE, RECORD_NUMBER, "fields"
    ) == reference_csv_records("a.csv", text)


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        InputFiles.everything(spark, str(tmp_path / "mistyped"))


def test_land_files_rejects_path_traversal(spark, tmp_path):
    archive_df = create_df(
        spark, "file_path string, csv_text string", ("../outside.csv", "title")
    )
    with pytest.raises(Exception, match="leads out of the input folder"):
        land_files(archive_df, str(tmp_path / "input"))
    assert not (tmp_path / "outside.csv").exists()
