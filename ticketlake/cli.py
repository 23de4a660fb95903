"""Command-line interface with one subcommand per job, each run against a single environment."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from ticketlake.functions.times import as_utc, utc_now
from ticketlake.lakehouse import LAYERS, Lakehouse
from ticketlake.operators.scd2 import Scd2Config
from ticketlake.plans import export, gold, maintenance, silver
from ticketlake.plans.bronze import run_bronze
from ticketlake.plans.consistency import validate_consistency
from ticketlake.plans.erasure import erase_deleted
from ticketlake.plans.gold_changes import update_locations
from ticketlake.plans.history import merge_into_catalog_table
from ticketlake.plans.latest_state import update_latest_state
from ticketlake.plans.medallion import run_medallion
from ticketlake.plans.quarantine import release_repaired
from ticketlake.plans.reports import (
    EXTERNAL_INPUTS,
    REPORTS,
    ReportInputs,
    publish_report,
)
from ticketlake.plans.setup import adopt_tables, describe_environment, set_up
from ticketlake.plans.star import publish_star_schema
from ticketlake.plans.text_intake import land_text_files
from ticketlake.session import build_session
from ticketlake.sources.text_files import read_text_files
from ticketlake.streaming.alerts import alert_on_new_bronze, alert_on_timeouts
from ticketlake.streaming.history import maintain_status_history
from ticketlake.streaming.hourly import count_hourly_updates
from ticketlake.streaming.sessions import maintain_owner_sessions
from ticketlake.streaming.silver import merge_into_silver
from ticketlake.streaming.status_counts import maintain_status_counts
from ticketlake.streaming.updates import deduplicate_updates

Job = Callable[[Lakehouse, Namespace], object]

COLUMN_WIDTH = 60


class Command(NamedTuple):
    """A subcommand's help text, the job it runs, and the `OPTIONS` it accepts."""

    purpose: str
    job: Job
    options: tuple[str, ...] = ()


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into a naive UTC datetime, assuming UTC if it has no offset."""
    return as_utc(datetime.fromisoformat(text))


def _source(lake: Lakehouse, path_or_table: str) -> DataFrame:
    return (
        lake.spark.read.parquet(path_or_table)
        if "/" in path_or_table
        else lake.spark.table(path_or_table)
    )


def _rule(given: Namespace) -> Scd2Config:
    overrides = {
        "tracked": tuple(given.track),
        "null_safe": not given.sql_nulls,
        "end_from": given.end_from,
    }
    return replace(silver.STATUS_HISTORY, **overrides)


def _run_merge(lake: Lakehouse, given: Namespace) -> None:
    config = replace(_rule(given), key=given.key, start=given.start)
    merge_into_catalog_table(
        given.history, _source(lake, given.incoming), config, given.clock
    )


def _run_report(lake: Lakehouse, given: Namespace) -> None:
    external_inputs = {
        name: _source(lake, path)
        for name in EXTERNAL_INPUTS
        if (path := getattr(given, name))
    }
    publish_report(
        given.report, ReportInputs(lake, given.clock, given.days, external_inputs)
    ).read().show(given.rows, COLUMN_WIDTH)


def _show_table(lake: Lakehouse, given: Namespace) -> None:
    if given.layer == "gold" and given.table in gold.GOLD_TABLES:
        gold.read_gold(lake, given.table).show(given.rows, COLUMN_WIDTH)
    else:
        lake.spark.table(f"{lake.database(given.layer)}.{given.table}").show(
            given.rows, COLUMN_WIDTH
        )


STREAMING_JOBS: dict[str, Job] = {
    "distinct-updates": lambda lake, _: deduplicate_updates(lake, lake.landing),
    "silver": lambda lake, _: merge_into_silver(lake, lake.landing),
    "status-history": lambda lake, _: maintain_status_history(lake, lake.landing),
    "status-counts": lambda lake, _: maintain_status_counts(lake, lake.landing),
    "hourly-updates": lambda lake, _: count_hourly_updates(lake, lake.landing),
    "owner-sessions": lambda lake, _: maintain_owner_sessions(lake, lake.landing),
    "reopen-alerts": lambda lake, _: alert_on_new_bronze(lake),
    "pending-timeouts": lambda lake, given: alert_on_timeouts(
        lake, lake.landing, given.clock
    ),
}

OPTIONS = {
    "source": {"help": "the source store, as a path of Parquet files or a table name"},
    "folder": {"help": "a folder of JSON and CSV files"},
    "since": {"type": utc_time, "help": "the time from which bronze is complete"},
    "before": {"type": utc_time, "help": "a time in ISO 8601"},
    "stream": {"choices": STREAMING_JOBS},
    "report": {"choices": REPORTS, "metavar": "REPORT", "help": ", ".join(REPORTS)},
    "layer": {"choices": LAYERS},
    "table": {"help": "the table's name within its layer"},
    "history": {"help": "the schema-qualified name of a history table in the catalog"},
    "incoming": {
        "help": "the rows to merge, as a path of Parquet files or a table name"
    },
    "--key": {
        "default": silver.STATUS_HISTORY.key,
        "help": "the column that identifies an entity",
    },
    "--start": {
        "default": silver.STATUS_HISTORY.start,
        "help": "the column with the time from which a row holds",
    },
    "--raw-requests": {
        "metavar": "PATH",
        "help": "the files of an existing bronze table",
    },
    "--requests-scd": {
        "metavar": "PATH",
        "help": "the files of an existing silver table",
    },
    "--screen": {
        "action": "store_true",
        "help": "quarantine the rows that break a rule",
    },
    "--track": {
        "nargs": "+",
        "default": silver.STATUS_HISTORY.tracked,
        "help": "columns whose change opens a version",
    },
    "--sql-nulls": {
        "action": "store_true",
        "help": "let a null close and match nothing, as in a SQL MERGE",
    },
    "--end-from": {
        "choices": ("clock", "event"),
        "default": "clock",
        "help": "when a replaced version ends",
    },
    "--incremental": {
        "action": "store_true",
        "help": "merge only the bronze files that are new",
    },
    **{
        f"--{name}": {"help": f"{description}, for the reports that read it"}
        for name, description in EXTERNAL_INPUTS.items()
    },
    "--days": {
        "type": int,
        "default": ReportInputs.days,
        "help": "length of trends, forecasts and held-out periods",
    },
    "--rows": {"type": int, "default": 5, "help": "how many rows to print"},
}
_RULE_OPTIONS = ("--track", "--sql-nulls", "--end-from")

COMMANDS = {
    "setup": Command(
        "create and list the schemas",
        lambda lake, _: describe_environment(lake).show(truncate=False),
    ),
    "adopt": Command(
        "start bronze or silver from existing Parquet files",
        lambda lake, given: adopt_tables(lake, given.raw_requests, given.requests_scd),
        ("--raw-requests", "--requests-scd"),
    ),
    "export": Command(
        "land what changed in the source store since the watermark",
        lambda lake, given: export.run_export(lake, _source(lake, given.source)),
        ("source",),
    ),
    "land-files": Command(
        "land the requests in a folder of JSON and CSV files",
        lambda lake, given: land_text_files(
            lake, read_text_files(lake.spark, given.folder)
        ),
        ("folder",),
    ),
    "bronze": Command(
        "ingest the new landing files",
        lambda lake, given: run_bronze(lake, given.clock, given.screen),
        ("--screen",),
    ),
    "silver": Command(
        "merge bronze into the history of requests",
        lambda lake, given: silver.run_silver(
            lake, given.clock, _rule(given), given.incremental
        ),
        (*_RULE_OPTIONS, "--incremental"),
    ),
    "merge": Command(
        "merge rows into any history table of the catalog",
        _run_merge,
        ("history", "incoming", "--key", "--start", *_RULE_OPTIONS),
    ),
    "dry-run": Command(
        "count the versions that a silver run would close and add",
        lambda lake, given: silver.count_pending_changes(lake, _rule(given)).show(),
        _RULE_OPTIONS,
    ),
    "gold": Command(
        "replace the four summary tables",
        lambda lake, given: gold.run_gold(lake, given.clock),
    ),
    "run": Command(
        "setup, bronze, silver and gold in order",
        lambda lake, given: run_medallion(
            lake, given.clock, _rule(given), given.incremental, given.screen
        ),
        (*_RULE_OPTIONS, "--incremental", "--screen"),
    ),
    "verify": Command(
        "fail unless bronze, silver and gold agree",
        lambda lake, _: validate_consistency(lake),
    ),
    "stream": Command(
        "let a stream take all waiting files",
        lambda lake, given: STREAMING_JOBS[given.stream](lake, given),
        ("stream",),
    ),
    "latest-state": Command(
        "upsert the table of one row per request",
        lambda lake, _: update_latest_state(lake),
    ),
    "backfill": Command(
        "write the history of daily merges anew",
        lambda lake, _: silver.backfill_history(lake),
    ),
    "event-history": Command(
        "write the history in event time",
        lambda lake, _: silver.build_event_time_history(lake),
    ),
    "cube": Command(
        "replace the dashboard table", lambda lake, _: gold.publish_cube(lake)
    ),
    "star": Command(
        "publish the history as facts and dimensions",
        lambda lake, _: publish_star_schema(lake),
    ),
    "update-locations": Command(
        "update the changed groups of the location table",
        lambda lake, given: update_locations(lake, given.clock),
    ),
    "resend": Command(
        "land the updates behind the watermark that never arrived",
        lambda lake, given: export.resend_missed(
            lake, _source(lake, given.source), given.since
        ),
        ("source", "since"),
    ),
    "release": Command(
        "ingest the quarantined rows that can be mended",
        lambda lake, given: release_repaired(lake, given.clock),
    ),
    "close-deleted": Command(
        "close the requests that the source store no longer has",
        lambda lake, given: silver.close_deleted(
            lake, _source(lake, given.source), given.clock
        ),
        ("source",),
    ),
    "erase-deleted": Command(
        "erase the requests that the source store no longer has, and list the folders that held them",
        lambda lake, given: print(
            *erase_deleted(lake, _source(lake, given.source), given.clock), sep="\n"
        ),
        ("source",),
    ),
    "repair": Command(
        "repair the history of requests",
        lambda lake, given: silver.repair_silver(lake, given.clock),
    ),
    "rollback": Command(
        "put silver back as it was before a time",
        lambda lake, given: silver.roll_back_silver(lake, given.before),
        ("before",),
    ),
    "compact": Command(
        "combine bronze and silver files by month",
        lambda lake, _: maintenance.compact_layers(lake),
    ),
    "archive": Command(
        "archive the superseded bronze rows that were ingested before a time",
        lambda lake, given: maintenance.archive_superseded(lake, given.before),
        ("before",),
    ),
    "unused": Command(
        "list the folders that no table reads",
        lambda lake, _: print(*maintenance.unused_folders(lake), sep="\n"),
    ),
    "report": Command(
        "publish a check, report or model as a gold table",
        _run_report,
        ("report", *(f"--{name}" for name in EXTERNAL_INPUTS), "--days", "--rows"),
    ),
    "show": Command(
        "print some rows of a table", _show_table, ("layer", "table", "--rows")
    ),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser, with global environment options and one subparser per command."""
    parser = ArgumentParser(
        "ticketlake",
        description="Keep and analyse the history of service desk requests.",
    )
    parser.add_argument(
        "--root", required=True, help="storage root that the whole cluster can reach"
    )
    parser.add_argument(
        "--env", default="dev", help="environment under the root (default: %(default)s)"
    )
    parser.add_argument(
        "--catalog",
        default="requests",
        help="prefix of the schema names (default: %(default)s)",
    )
    for layer in LAYERS:
        parser.add_argument(
            f"--{layer}-schema",
            default=layer,
            metavar="NAME",
            help=f"name of the {layer} schema",
        )
    parser.add_argument(
        "--clock",
        type=utc_time,
        default=utc_now(),
        help="time of the run, ISO 8601 (default: now)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.purpose, description=command.purpose
        )
        for option in command.options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Set up the environment, which also restores its catalog entries, then run the requested command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    schemas = (args.bronze_schema, args.silver_schema, args.gold_schema)
    lake = Lakehouse(
        build_session(), args.root, args.env, *schemas, catalog=args.catalog
    )
    set_up(lake)
    COMMANDS[args.command].job(lake, args)
