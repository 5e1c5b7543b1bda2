"""The command line: run a job, a whole day, a stream or a report."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.daily_run import run_day
from millrace.plans.feeds import nutrition, pets
from millrace.plans.marts import activity, input_check, sales, support
from millrace.plans.replication import cursors, replicate, saved_cursors, validation
from millrace.plans.temperature import loads, readings
from millrace.queries import feeds, marts, models, replication, steps, temperature
from millrace.scratch import temporary_tables
from millrace.session import build_session, configure
from millrace.sinks.database import Database
from millrace.sinks.transaction import Store
from millrace.sinks.warehouse import Warehouse, WarehouseTransaction
from millrace.sources.documents import STORE_COLLECTIONS, read_live_collection
from millrace.sources.inputs import read_source
from millrace.streaming.catalog import STREAM_JOBS
from millrace.streaming.runner import start_stream
from millrace.tables import APPENDED_CALENDAR, DAILY_TABLES, TEMPERATURE_THRESHOLDS

OTHER_TABLES = (
    sales.PRODUCT_SALES,
    input_check.MART_INPUT_FINDINGS,
    saved_cursors.REPLICATION_RUNS,
)
TABLES = {table.name: table for table in (*DAILY_TABLES, *OTHER_TABLES)}

REPORTS = {
    name: function
    for module in (feeds, temperature, replication, marts, models, steps)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


class Commands:
    """One method per command; its docstring is the command's help."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args

    def pets(self) -> None:
        """Append the pet documents to the pets table."""
        self._store().run(pets.load_pets, self._source("pet_files"))

    def nutrition(self) -> None:
        """Load the nutrition documents: daily values first, then the three food tables."""
        store = self._store()
        checked = nutrition.check_nutrition_files(self._source("nutrition_files"))
        store.run(nutrition.load_daily_values, checked)
        store.run(nutrition.load_foods, checked)

    def temperature_extremes(self) -> None:
        """Append the five coldest and hottest days, and all kept readings."""
        thresholds = replace(TEMPERATURE_THRESHOLDS, name=self.args.thresholds_table)
        calendar = replace(APPENDED_CALENDAR, name=self.args.calendar_table)
        self._store().run(
            loads.load_extremes,
            self._source("temperature_readings"),
            thresholds,
            calendar,
        )

    def temperature_reload(self) -> None:
        """Replace the whole temperature calendar."""
        self._store().run(loads.reload_calendar, self._source("temperature_readings"))

    def temperature_recent_days(self) -> None:
        """Replace the calendar from a few days before the run date onward."""
        records = self._source("temperature_readings")
        args = self.args
        self._store().run(
            loads.load_recent_days, records, args.run_date, args.lookback_days
        )

    def temperature_backfill(self) -> None:
        """Apply the daily calendar loads of a span of run dates."""
        records = self._source("temperature_readings")
        args = self.args
        span = (args.first_run, args.last_run, args.lookback_days)
        self._store().run(loads.backfill_calendar, records, *span)

    def temperature_deduplicate(self) -> None:
        """Keep one copy of every calendar row."""
        self._store().run(loads.compact_calendar)

    def replicate(self) -> None:
        """Upsert what changed in the five collections since their cursors, and print a report."""
        args, given = self.args, dict(self.args.cursor)
        if args.advance_cursors and not args.warehouse:
            raise SystemExit(
                "cursors are saved in a warehouse; with a database, pass them with --cursor"
            )
        with self._store().transaction() as target:
            if args.strict:
                validation.check_documents(target, self._source, strict=True)
            if args.warehouse:
                report = saved_cursors.replicate_from_saved_cursors(
                    target, self._source, advance=args.advance_cursors, overrides=given
                )
            else:
                report = replicate.replicate_and_report(target, self._source, given)
        report.show(truncate=False)

    def saved_cursors(self) -> None:
        """Print the cursors that replication starts from, after saving any that are given."""
        store = self._store()
        if self.args.set:
            store.run(saved_cursors.save_cursors, dict(self.args.set))
        for source, cursor in saved_cursors.saved_cursors(store).items():
            print(f"{source}={cursor}")

    def extract_changes(self) -> None:
        """Store each collection's changes since its saved cursor, and advance the cursor."""
        self._store().run(cursors.extract_changes, self._source)

    def support_stats(self) -> None:
        """Rebuild the support mart."""
        self._store().run(support.refresh_support_stats)

    def user_activity(self) -> None:
        """Rebuild the user activity mart."""
        self._store().run(
            activity.refresh_user_activity,
            self.args.count_each_session_once,
            self.args.strict,
        )

    def product_sales(self) -> None:
        """Rebuild the daily sales mart."""
        self._store().run(sales.refresh_product_sales)

    def check_mart_inputs(self) -> None:
        """Store what is wrong with the sessions and tickets that the marts read."""
        self._store().run(input_check.check_mart_inputs, self.args.strict)

    def day(self) -> None:
        """Run all of a day's jobs that have not finished yet."""
        store, args = self._store(), self.args
        run_day(
            store,
            self._source,
            args.run_date,
            args.lookback_days,
            advance_cursors=args.advance_cursors,
        )

    def stream(self) -> None:
        """Apply a stream job to the Parquet files that land in a folder."""
        args = self.args
        job = STREAM_JOBS[args.name]
        start_stream(
            job, self._store(), args.landing, args.every, args.max_files
        ).awaitTermination()

    def report(self) -> None:
        """Run a query on a folder of tables and write its result as Parquet."""
        REPORTS[self.args.name](self.spark, self.args.inputs).write.parquet(
            self.args.path
        )

    def import_table(self) -> None:
        """Start a warehouse table from existing Parquet data, which must stay in place."""
        args = self.args
        self._store().run(
            WarehouseTransaction.copy_from,
            TABLES[args.table],
            args.path,
            args.keep_layout,
        )

    def export_table(self) -> None:
        """Write a table's current rows to a new folder of plain Parquet."""
        self._store().read(TABLES[self.args.table]).write.parquet(self.args.path)

    def compact(self) -> None:
        """Rewrite a table that many small changes have fragmented."""
        self._store().run(WarehouseTransaction.compact, TABLES[self.args.table])

    def list_retired(self) -> None:
        """Print the snapshots, folders and files that are no longer used, for your expiry job to remove."""
        for path in self._store().retired_paths():
            print(path)

    def _store(self) -> Store:
        args = self.args
        if args.warehouse:
            return Warehouse(self.spark, args.warehouse)
        return Database(
            self.spark, args.jdbc_url, dict(args.jdbc_option), dict(args.rename)
        )

    def _source(self, name: str) -> DataFrame:
        args = self.args
        if name in STORE_COLLECTIONS and getattr(args, "store_uri", None):
            return read_live_collection(
                self.spark, args.store_uri, args.store_database, name
            )
        rows = read_source(self.spark, args.inputs, name)
        if name == "temperature_readings" and args.date_format:
            return readings.normalize_dates(rows, args.date_format)
        return rows


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = configure(
        SparkSession.getActiveSession() or build_session(f"millrace {args.command}")
    )
    with temporary_tables():
        args.run(Commands(spark, args))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable, *options: Callable[[argparse.ArgumentParser], object]
    ) -> None:
        name = run.__name__.replace("_", "-")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        for add_to in options:
            add_to(subparser)

    run_date, first_run, last_run = (
        _option(flag, required=True, type=date.fromisoformat, metavar="YYYY-MM-DD")
        for flag in ("--run-date", "--first-run", "--last-run")
    )
    dates = _option(
        "--date-format",
        help="the sensor dates' Spark pattern, unless they are day first",
    )
    advance = _option(
        "--advance-cursors", action="store_true", help="move the saved cursors on"
    )
    inputs = _option(
        "--inputs", required=True, help="the folder that holds the sources"
    )
    warehouse = _option("--warehouse", required=True, help="the warehouse folder")
    lookback = _option("--lookback-days", type=int, default=loads.DEFAULT_LOOKBACK_DAYS)
    table = _option("table", choices=TABLES)
    path = _option("path")

    command(Commands.pets, inputs, _any_target)
    command(Commands.nutrition, inputs, _any_target)
    command(
        Commands.temperature_extremes,
        inputs,
        dates,
        _any_target,
        _option("--thresholds-table", default=TEMPERATURE_THRESHOLDS.name),
        _option("--calendar-table", default=APPENDED_CALENDAR.name),
    )
    command(Commands.temperature_reload, inputs, dates, _any_target)
    command(
        Commands.temperature_recent_days, inputs, dates, _any_target, run_date, lookback
    )
    command(
        Commands.temperature_backfill,
        inputs,
        dates,
        warehouse,
        first_run,
        last_run,
        lookback,
    )
    command(Commands.temperature_deduplicate, warehouse)
    command(
        Commands.replicate,
        _collections,
        _any_target,
        _key_value_option(
            "--cursor",
            "SOURCE=TEXT",
            "take only documents after this, not the saved cursor",
        ),
        _option("--strict", action="store_true", help="fail on any invalid document"),
        advance,
    )
    command(
        Commands.saved_cursors,
        warehouse,
        _key_value_option("--set", "SOURCE=TEXT", "save this cursor"),
    )
    command(Commands.extract_changes, _collections, warehouse)
    command(Commands.support_stats, _any_target)
    count_once = _option("--count-each-session-once", action="store_true")
    arrays_only = _option(
        "--strict",
        action="store_true",
        help="fail on pages or actions that are no array",
    )
    command(Commands.user_activity, _any_target, count_once, arrays_only)
    command(Commands.product_sales, _any_target)
    command(Commands.check_mart_inputs, _any_target, arrays_only)
    command(Commands.day, inputs, dates, warehouse, run_date, lookback, advance)
    command(
        Commands.stream,
        _option("name", choices=STREAM_JOBS),
        _option("--landing", required=True),
        warehouse,
        _option("--every", help="keep running at an interval such as '1 minute'"),
        _option("--max-files", type=int, help="the most files in one batch"),
    )
    command(
        Commands.report, _option("name", choices=REPORTS, metavar="QUERY"), path, inputs
    )
    keep_layout = _option(
        "--keep-layout", action="store_true", help="never change its columns or types"
    )
    command(Commands.import_table, table, path, warehouse, keep_layout)
    command(Commands.export_table, table, path, _any_target)
    command(Commands.compact, table, warehouse)
    command(Commands.list_retired, warehouse)
    return parser


def _option(
    *flags: str, **details: object
) -> Callable[[argparse.ArgumentParser], object]:
    return lambda parser: parser.add_argument(*flags, **details)


def _key_value_option(
    flag: str, form: str, purpose: str
) -> Callable[[argparse.ArgumentParser], object]:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    return _option(
        flag, type=pair, action="append", default=[], metavar=form, help=purpose
    )


def _any_target(parser: argparse.ArgumentParser) -> None:
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("--warehouse", help="the warehouse folder")
    target.add_argument("--jdbc-url", help="a relational database to use instead")
    _key_value_option("--jdbc-option", "KEY=VALUE", "a connection property")(parser)
    _key_value_option(
        "--rename", "NAME=OTHER", "what a table or column is called in the database"
    )(parser)


def _collections(parser: argparse.ArgumentParser) -> None:
    origin = parser.add_mutually_exclusive_group(required=True)
    origin.add_argument("--inputs", help="the folder that holds the collections")
    origin.add_argument("--store-uri", help="a document store to read instead")
    parser.add_argument("--store-database", default="users")
