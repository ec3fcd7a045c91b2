"""Generate small datasets from a limited pool of edge-case values to force key collisions and ties.

All data is synthetic, and much of it is deliberately malformed.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BLANKS = [None, "", "  "]
TITLES = [
    *["Mill"] * 8,
    *[
        " Mill ",
        "Mill\t",
        "MILL",
        "mill!",
        "Mills",
        "Mil",
        "Mlil",
        "Hill",
        "Míll",
        "Míll",
    ],
    *[
        "A",
        "B",
        "AB",
        "?",
        "!!",
        "風車",
        "風車 2",
        "😀😀",
        "😀😁",
        "～",
        "a\\b",
        "NULL",
    ],
    *[
        'The "Weir", Again',
        'The "Weir" Again',
        "The Weir\nAgain",
        "It's",
        "Its",
        "Mill ",
    ],
    *[
        "Long " * 50 + "End",
        "Long " * 50 + "Fnd",
        "Long " * 25 + "Lung " + "Long " * 24 + "En",
    ],
    *BLANKS,
]
YEARS = [
    *["2020"] * 9,
    "2020.0",
    " 2021",
    "+2021",
    "2022",
    "02019",
    "2024",
    "1899",
    "TBA",
]
YEARS += ["2020\n", "2147483647", "-2147483648", "2147483648", *BLANKS]
SCORES = [
    "7.1",
    "7.10",
    " 7.1",
    "7",
    "10",
    "0",
    "-0",
    "-1.5",
    "71",
    "7,1",
    "NaN",
    "1e1",
]
SCORES += [".5", "5.", *BLANKS]
COUNTS = [
    "10",
    "10.9",
    "1000",
    "2500",
    "0",
    "-1",
    "1,234",
    "2147483647",
    "-2147483648",
    "９",
]
COUNTS += BLANKS
DURATIONS = [
    "95 min",
    "095 min",
    "2 Seasons",
    "n/a",
    "0",
    "601",
    "99999999999 min",
    "95",
    *BLANKS,
]
CERTIFICATIONS = ["PG", "pg", " R", "95 min", *BLANKS]
PEOPLE = [
    "Ann",
    "ann",
    "Bo",
    "Cy",
    "Di Ed",
    "Éva",
    "Fay\t",
    "Gus",
    "Hal",
    "😀",
    "～",
    "",
    " ",
]
DATES = [
    "May 9, 2021",
    "MAY 09, 2021",
    " October 1, 2019",
    "February 29, 2021",
    "Oct 1, 2019",
]
DATES += ["February 29, 2020", "2021-05-09", "May 9,2021", "October 10, 1582", *BLANKS]
SHOW_IDS = ["s9", "s10", "s010", "t10", "s15", "s", "s99999999999", *BLANKS]
PATHS = [
    "ratings/2024/a.csv",
    " ratings/2024/a.csv",
    "ratings/1999backup/2010/a.csv",
    "2025/b.csv",
]
PATHS += ["ratings/2025/top1999.csv", "ratings/x120119.csv", "ratings/none.csv"]
PATHS += ["ratings/2100/c.csv"]
FILE_NAMES = [
    "{}.csv",
    "{} (1).csv",
    "{}[a].csv",
    "{}+b%20.csv",
    "{}é's.csv",
    "{}.csv.tmp",
]
FILE_NAMES += ["{}.CSV", "deeper/{}.csv", "{}{{x}}*#.csv", "a={}.csv"]
FOLDERS = [
    "2009",
    "2010",
    "2019",
    "2020",
    "2020",
    "2025",
    "2025",
    "2026",
    "1999backup/2020",
]

_LISTING_COLUMNS = (
    "show_id show_type title director cast_list country date_added release_year rating duration "
    "listed_in description imdb_score imdb_votes"
).split()
_RECORD_COLUMNS = (
    "title release_year start_year imdb_rating rating average_rating num_votes votes runtime "
    "runtime_min certificate certification directors director director_person_id director_name"
).split()
_PAIR_COLUMNS = (
    "catalog_title catalog_year catalog_director catalog_duration "
    "feed_title feed_year feed_director feed_runtime"
).split()
_DATASET_COLUMNS = {
    "title_files": ["file_path", "landed_at", "csv_text"],
    "rating_files": ["file_path", "landed_at", "csv_text"],
    "title_rows": ["row_id", *_LISTING_COLUMNS, "source_file"],
    "title_updates": [
        "update_id",
        *_LISTING_COLUMNS,
        *("audio_languages", "source_file", "changed_at", "landed_at"),
    ],
    "rating_rows": ["record_id", *_RECORD_COLUMNS, "source_file", "exported_at"],
    "match_reviews": ["review_id", *_PAIR_COLUMNS, "same_film"],
}
_HEADER_VARIANTS = {
    "show_type": ["type", "Type"],
    "cast_list": ["cast"],
    "title": ["title", "TITLE", "_title"],
    "release_year": ["release_year", " Release Year ", "releaseYear"],
    "start_year": ["startYear", "year"],
    "runtime_min": ["Runtime (min)", "runtimeMinutes"],
    "num_votes": ["Num-Votes", "imdbVotes", "VOTES"],
    "certification": ["age_certification", "genres", "評価", ""],
}


def generate_datasets(seed: int) -> dict[str, list[dict]]:
    """Generate random rows for every dataset, keyed by dataset name."""
    rng = random.Random(seed)
    choice = rng.choice

    def sample_comma_separated(pool: list[str], max_items: int) -> str | None:
        return (
            choice([",", ", ", " ,"]).join(
                rng.choices(pool, k=rng.randint(0, max_items))
            )
            or None
        )

    def make_timestamp() -> datetime:
        day = datetime(2026, 4, 1) + timedelta(
            days=choice([-60, -24, -1, 0, 0, 1, 2, 45])
        )
        return day + timedelta(microseconds=choice([-1, 0, 0, 1]))

    def make_listing() -> dict:
        values = (
            *(
                choice(SHOW_IDS),
                choice([*["Movie"] * 6, " Movie", "movie", "TV Show", None]),
            ),
            *(
                choice(TITLES),
                sample_comma_separated(PEOPLE, 2),
                sample_comma_separated(PEOPLE, 5),
                sample_comma_separated(["X", "Y", "x", ""], 3),
            ),
            *(choice(DATES), choice(YEARS), choice(CERTIFICATIONS), choice(DURATIONS)),
            sample_comma_separated(["Drama", "drama", "Sport", " "], 3),
            choice(
                [
                    "A mill burns.",
                    'She said "no",\r\n\r\nand left.',
                    "The final match",
                    *BLANKS,
                ]
            ),
            *(choice(SCORES), choice(COUNTS)),
        )
        return dict(zip(_LISTING_COLUMNS, values, strict=True))

    def make_rating_fields() -> dict:
        pools = (
            [YEARS] * 2
            + [SCORES] * 3
            + [COUNTS] * 2
            + [DURATIONS] * 2
            + [CERTIFICATIONS] * 2
        )
        values = (
            choice(TITLES),
            *(choice(pool + BLANKS) for pool in pools),
            *(sample_comma_separated(PEOPLE, 2), sample_comma_separated(PEOPLE, 2)),
            *choice(
                [
                    (choice(COUNTS), choice(BLANKS)),
                    *[(choice(COUNTS), choice(PEOPLE))] * (seed % 2),
                ]
            ),
        )
        return dict(zip(_RECORD_COLUMNS, values, strict=True))

    def make_csv_file(path: str, row_factory) -> dict:
        key_columns = ("title", "release_year")
        columns = [
            name
            for name in row_factory()
            if name in key_columns or choice([0, 1, 1, 1])
        ]
        rng.shuffle(columns)
        header = [choice(_HEADER_VARIANTS.get(name, [name])) for name in columns]
        buffer = io.StringIO()
        buffer.write(choice(["", "", "﻿", "﻿\r\n"]))
        for row_idx in range(choice([0, 1, 4, 9, 14])):
            fields = [row_factory()[name] for name in columns]
            fields = choice(
                [*[fields] * 8, fields[:2], [*fields, "more"], header, [""], [" "], []]
            )
            quoting = choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            writer = csv.writer(
                buffer, quoting=quoting, lineterminator=choice(["\n", "\r\n"])
            )
            writer.writerow(fields if row_idx else header)
        content = choice([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")])
        return {"file_path": path, "landed_at": make_timestamp(), "csv_text": content}

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 8), len(rows) * 9 // 8
        )

    def make_title_update(update_id: int) -> dict:
        timestamps = {
            "changed_at": choice([None, *(make_timestamp() for _ in range(6))]),
            "landed_at": make_timestamp(),
        }
        extra_fields = {
            "audio_languages": sample_comma_separated(["Xish", " Yish"], 2),
            "source_file": "titles/changes.csv",
        }
        return {"update_id": update_id, **make_listing(), **extra_fields, **timestamps}

    def make_rating_row(record_id: int) -> dict:
        row = {"record_id": record_id, **make_rating_fields()}
        return row | {"source_file": choice(PATHS), "exported_at": make_timestamp()}

    def make_match_review(review_id: int) -> dict:
        pair_values = [
            choice(pool) for pool in [TITLES, YEARS, PEOPLE + BLANKS, DURATIONS] * 2
        ]
        is_match = choice([True, False, None])
        return {
            "review_id": review_id,
            **dict(zip(_PAIR_COLUMNS, pair_values)),
            "same_film": is_match,
        }

    return {
        "title_files": [
            make_csv_file("titles/" + choice(FILE_NAMES).format(n), make_listing)
            for n in range(25)
        ],
        "rating_files": [
            make_csv_file(
                f"ratings/{choice(FOLDERS)}/{choice(FILE_NAMES).format(n)}",
                make_rating_fields,
            )
            for n in range(70)
        ],
        "title_rows": [
            dict(make_listing(), row_id=n, source_file=" t.csv")
            for n in range(-20, 400)
        ],
        "title_updates": add_duplicates(
            [make_title_update(n) for n in range(-20, 250)]
        ),
        "rating_rows": add_duplicates([make_rating_row(n) for n in range(-20, 300)]),
        "match_reviews": [make_match_review(n) for n in range(-10, 80)],
    }


def write(data_dir: Path, datasets: dict[str, list[dict]]) -> str:
    """Write every dataset to ``data_dir``. Omitted datasets are empty; missing fields are null."""
    column_types = {"same_film": pa.bool_()}
    column_types |= dict.fromkeys(
        ["row_id", "update_id", "record_id", "review_id"], pa.int64()
    )
    column_types |= dict.fromkeys(
        ["landed_at", "changed_at", "exported_at"], pa.timestamp("us")
    )
    for name, columns in _DATASET_COLUMNS.items():
        schema = pa.schema(
            [(column, column_types.get(column, pa.string())) for column in columns]
        )
        table = pa.Table.from_pylist(datasets.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
