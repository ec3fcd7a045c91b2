"""Check that quarantined records retain the data needed to fix them, using synthetic bad input."""

from __future__ import annotations

from reelmill.quality import files, losses
from reelmill.sources.csv_files import CsvFiles
from tests.support import create_df, collect_sorted_rows


def test_malformed_records_keep_their_fields(spark):
    csv_text = (
        'title,year\n"Mill,\nThe",2020\nshort\n\n"a ""long"" one",2020,\ntitle,year\n'
    )
    archive_df = create_df(
        spark, "file_path string, csv_text string", ("a.csv", csv_text)
    )
    malformed_df = files.find_malformed_records(CsvFiles.from_archive(archive_df))
    assert collect_sorted_rows(malformed_df, "recordNumber", "reason", "fields") == [
        (2, "short", ["short"]),
        (3, "long", ['a "long" one', "2020", ""]),
        (4, "repeated_header", ["title", "year"]),
    ]


def test_rejected_rows_keep_their_raw_values(spark):
    schema = "row_id long, record_id long, title string, release_year string, source_file string"
    invalid_row = (1, 2, "  ", " TBA ", " a.csv")
    raw_df = create_df(
        spark, schema, invalid_row, invalid_row, (3, 4, "Mill", "2020", "a.csv")
    )
    columns = ("reason", "yearText", "sourceFile", "copies")
    expected = [("no_title", "TBA", " a.csv", 2, invalid_row)]
    assert (
        collect_sorted_rows(losses.rejected_titles(raw_df), *columns, "rawTitle")
        == expected
    )
    assert (
        collect_sorted_rows(losses.rejected_ratings(raw_df), *columns, "rawRating")
        == expected
    )
