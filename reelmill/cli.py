"""Run the layer jobs from a shell or a scheduler. Every command accepts all settings as options."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import MISSING, fields
from pathlib import Path

from pyspark.sql import DataFrame

from reelmill.plans import bronze, corrections, gold, jobs, reports, silver
from reelmill.quality import audit, conformance
from reelmill.session import build_session, working_storage
from reelmill.settings import Rules, Settings, WriteMode
from reelmill.streaming.layers import start_rating_files_to_bronze
from reelmill.streaming.runtime import StreamOptions
from reelmill.warehouse import Warehouse

MAX_DISPLAY_ROWS = 250
MAX_COLUMN_WIDTH = 40


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the command-line arguments."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    settings = Settings(
        **{field.name: options.pop(field.name) for field in fields(Settings)}
    )
    warehouse = Warehouse(build_session(), settings)
    warehouse.setup()
    with working_storage(warehouse.spark):
        command(warehouse, **options)


def show_reports(warehouse: Warehouse) -> None:
    """Print the three reports over the gold movies."""
    _show({name: reports.run_report(warehouse, name) for name in reports.REPORTS})


def show_previews(warehouse: Warehouse) -> None:
    """Print a few rows of each stored table."""
    _show(reports.preview_layers(warehouse))


def show_query(warehouse: Warehouse, statement: str) -> None:
    """Print the result of a SQL statement, with the gold table exposed as the movies view."""
    _show({statement: reports.query_movies(warehouse.gold_movies.read(), statement)})


def check_gold(warehouse: Warehouse) -> None:
    """Fail unless gold contains each catalog movie exactly once, and count invalid values."""
    movies = warehouse.gold_movies.read()
    conformance.validate_gold_keys(movies, warehouse.silver_titles.read())
    violations = conformance.value_violations(movies).groupBy("ruleName").count()
    _show({"violations": violations.orderBy("ruleName")})


def list_superseded(warehouse: Warehouse) -> None:
    """Print the folders no longer used by any table, so the storage owner can delete them."""
    for table in warehouse.stored_tables():
        for folder in table.superseded_folders():
            print(folder)


def watch_feed(warehouse: Warehouse, checkpoint: str, interval: str | None) -> None:
    """Stream the feed's files into bronze as they land."""
    start_rating_files_to_bronze(
        warehouse, StreamOptions(checkpoint, interval)
    ).awaitTermination()


def _show(dataframes: Mapping[str, DataFrame]) -> None:
    for heading, df in dataframes.items():
        print(heading)
        df.show(MAX_DISPLAY_ROWS, truncate=MAX_COLUMN_WIDTH)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    settings_parser = _build_settings_parser()

    def add_command(
        name: str, command: Callable[..., object]
    ) -> argparse.ArgumentParser:
        summary = (command.__doc__ or "").partition("\n")[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=[settings_parser]
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("all", jobs.run_all)
    add_command("setup", Warehouse.setup)
    add_command("bronze", bronze.run)
    add_command("silver", silver.run)
    add_command("gold", gold.run)
    add_command("publish", reports.publish)
    add_command("resume", jobs.resume)
    add_command("reload", jobs.reload_years).add_argument("years", type=int, nargs="+")
    add_command("recall", corrections.recall_ratings).add_argument("folder")
    add_command("repair", gold.repair)
    add_command("check", check_gold)
    add_command("audit", audit.run)
    add_command("reports", show_reports)
    add_command("preview", show_previews)
    add_command("sql", show_query).add_argument("statement")
    add_command("compact", jobs.compact)
    add_command("superseded", list_superseded)
    watch_parser = add_command("watch", watch_feed)
    watch_parser.add_argument(
        "--checkpoint", required=True, help="a shared folder for its progress"
    )
    watch_parser.add_argument(
        "--interval", help="like '1 minute'; without it, stop when caught up"
    )
    return parser


def _build_settings_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    kwargs_by_type = {
        bool: {"action": argparse.BooleanOptionalAction},
        int: {"type": int},
        WriteMode: {"choices": [mode.value for mode in WriteMode]},
    }
    for field in fields(Settings):
        flag = "--" + field.name.replace("_", "-")
        if field.default is MISSING:
            parser.add_argument(flag, required=True)
        elif isinstance(field.default, Rules):
            help_text = "a JSON file with film_key, title_aliases, rating_aliases or preferences"
            parser.add_argument(
                flag, default=field.default, type=_read_rules, help=help_text
            )
        else:
            default = getattr(field.default, "value", field.default)
            kwargs = kwargs_by_type.get(type(field.default), {})
            parser.add_argument(
                flag, default=default, help="default: %(default)s", **kwargs
            )
    return parser


def _read_rules(path: str) -> Rules:
    return Rules(**json.loads(Path(path).read_text(encoding="utf-8")))
