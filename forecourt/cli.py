"""Command-line interface. A command exits with status 1 if it rejects a file, table or mart."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.catalog import QUERIES
from forecourt.incremental.sync import sync_tables
from forecourt.incremental.warehouse import SUMMARIES, apply_batch
from forecourt.ingest import loading
from forecourt.ingest.inbox import Inbox
from forecourt.ingest.inspection import find_pending_files
from forecourt.plans.bootstrap import load_source_tables
from forecourt.plans.cleaning import refresh_clean_tables
from forecourt.plans.daily import run_daily_pipeline
from forecourt.plans.marts import ServiceTables, build_marts_from_clean
from forecourt.plans.publishing import MARTS, Mode, publish_marts, publish_to_database
from forecourt.session import build_session
from forecourt.sources import Source
from forecourt.sources.database import Database
from forecourt.sources.delimited import CsvFormat
from forecourt.sources.extract import Extract
from forecourt.sources.warehouse import Batch, Warehouse
from forecourt.streaming import addresses, marts, workshop
from forecourt.streaming.runner import Runner, read_parquet_stream

log = logging.getLogger(__name__)

PASSWORD_VARIABLE = "FORECOURT_JDBC_PASSWORD"


class Run:
    """A command's parsed options, and the session, sources and directories they configure."""

    def __init__(self, options: argparse.Namespace):
        self.options = options

    @cached_property
    def spark(self) -> SparkSession:
        """The active Spark session, or a new one; `spark-submit` supplies the cluster config."""
        return SparkSession.getActiveSession() or build_session()

    def now(self) -> datetime:
        """Return `--run-time` if set, otherwise the current time truncated to seconds."""
        return self.options.run_time or datetime.now().replace(microsecond=0)

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse that the command operates on."""
        return Warehouse(self.spark, self.options.warehouse)

    @property
    def database(self) -> Database:
        """The database at `--jdbc-url`."""
        credentials = {
            "user": self.options.jdbc_user,
            "password": os.environ.get(PASSWORD_VARIABLE),
        }
        properties = {name: value for name, value in credentials.items() if value}
        split_columns = [*self.options.split_by, *Database.split_columns]
        return Database(
            self.spark,
            self.options.jdbc_url,
            properties,
            self.options.connections,
            split_columns,
        )

    @property
    def source(self) -> Source:
        """The raw table source, in order of precedence: `--data`, the database, the warehouse."""
        if self.options.data:
            return Extract(self.spark, self.options.data)
        return self.database if self.options.jdbc_url else self.warehouse

    @property
    def inbox(self) -> Inbox:
        """The address file inbox. `processed` defaults to a sibling of the incoming directory."""
        incoming_dir = self.options.incoming.rstrip("/")
        processed_dir = self.options.processed or os.path.join(
            os.path.dirname(incoming_dir), "processed"
        )
        csv_format = CsvFormat(
            self.options.separator, multi_line=self.options.multi_line
        )
        return Inbox(self.spark, incoming_dir, processed_dir, csv_format=csv_format)

    def feed(self, spec: schemas.TableSpec) -> DataFrame:
        """Read `<feed>/<table>.parquet` as a streaming DataFrame."""
        return read_parquet_stream(
            self.spark, f"{self.options.feed}/{spec.name}.parquet", spec
        )


def bootstrap(run: Run) -> bool:
    """Recreate and bulk-load the warehouse's source tables."""
    return not any(
        result.rows_too_long for result in load_source_tables(run.source, run.warehouse)
    )


def ingest(run: Run) -> bool:
    """Load one address file, selected by --file, --date or the run date."""
    day, path = run.options.date, run.options.file
    loading.load_day(run.inbox, run.warehouse, run.now(), day=day, path=path)
    return True


def ingest_database(run: Run) -> bool:
    """Upsert one address file into a database's address table, leaving other customers as is."""
    day, path = run.options.date, run.options.file
    loading.load_day(run.inbox, run.database, run.now(), day=day, path=path)
    return True


def backlog(run: Run) -> bool:
    """Load all pending address files in date order."""
    reports = loading.load_backlog(run.inbox, run.warehouse, run.now())
    return not any(report.rejected for report in reports)


def validate(run: Run) -> bool:
    """Validate pending address files without loading them."""
    validation_rows = find_pending_files(run.inbox).verdicts().collect()
    reports = sorted(loading.FileReport(*row) for row in validation_rows)
    for report in reports:
        print(*report, sep="\t")
    return not any(report.rejected for report in reports)


def salvage(run: Run) -> bool:
    """Stage valid records from pending address files and quarantine invalid ones."""
    loading.salvage_records(run.inbox, run.warehouse)
    return True


def watch(run: Run) -> bool:
    """Load address files in arrival order."""
    runner = Runner(run.warehouse, run.options.every)
    addresses.watch_inbox(runner, run.inbox, run.now).awaitTermination()
    return True


def clean(run: Run) -> bool:
    """Replace the warehouse's three clean tables."""
    refresh_clean_tables(run.source, run.warehouse, run.now())
    return True


def clean_database(run: Run) -> bool:
    """Clean a database's raw tables and replace the clean tables in that database."""
    refresh_clean_tables(run.database, run.database, run.now())
    return True


def publish(run: Run) -> bool:
    """Rebuild both marts from the clean tables and publish them."""
    candidates = build_marts_from_clean(run.warehouse, run.now())
    return all(
        r.published
        for r in publish_marts(run.warehouse, candidates, [run.options.mode])
    )


def publish_database(run: Run) -> bool:
    """Refresh both marts in a database, from its own clean tables or those in --clean-in."""
    database = run.database
    warehouse_dir = run.options.clean_in
    source = Warehouse(run.spark, warehouse_dir) if warehouse_dir else database
    results = publish_to_database(source, database, run.now(), run.options.mode)
    return all(result.published for result in results)


def sync(run: Run) -> bool:
    """Incrementally append new sales and visits from a database to the warehouse."""
    sync_tables(run.database, run.warehouse)
    return True


def daily(run: Run) -> bool:
    """Ingest, clean and publish. Rerun with the same --run-time to resume an interrupted run."""
    results = run_daily_pipeline(
        run.source, run.inbox, run.warehouse, run.now(), run.options.mode
    )
    return all(result.succeeded for result in results)


def update(run: Run) -> bool:
    """Apply a batch of new customers, sales, visits and address rows, then publish both marts."""
    batch_dir = run.options.batch.rstrip("/")
    warehouse = run.warehouse
    apply_batch(warehouse, Extract(run.spark, batch_dir), Batch(batch_dir), run.now())
    candidates = {mart: warehouse.read(summary) for mart, summary in SUMMARIES.items()}
    return all(
        r.published for r in publish_marts(warehouse, candidates, [run.options.mode])
    )


def export(run: Run) -> bool:
    """Export warehouse tables (the marts by default) to a database, preserving existing DDL."""
    names = run.options.tables or [mart.name for mart in MARTS]
    database = run.database
    tables = {name: run.warehouse.read(name) for name in names}
    existing_tables = {
        name: tables.pop(name) for name in list(tables) if database.exists(name)
    }
    if tables:
        database.replace_all(tables)
    database.refill_all(existing_tables)
    return True


STREAMS = {
    "addresses": lambda run, runner: addresses.follow_address_updates(
        runner, run.feed(schemas.ADDRESS_UPDATES), run.now
    ),
    "sales": lambda run, runner: marts.follow_sales(
        runner, run.feed(schemas.SALES_RAW)
    ),
    "service": lambda run, runner: marts.follow_service(
        runner,
        ServiceTables.of(run.source)._replace(visits=run.feed(schemas.AFTER_SALES_RAW)),
    ),
    "load": lambda run, runner: workshop.follow_workshop_load(
        runner, run.feed(schemas.AFTER_SALES_RAW)
    ),
    "episodes": lambda run, runner: workshop.follow_service_episodes(
        runner, run.feed(schemas.AFTER_SALES_RAW)
    ),
    "alerts": lambda run, runner: workshop.follow_priority_alerts(
        runner,
        run.feed(schemas.AFTER_SALES_RAW),
        run.source.read(schemas.SALES_RAW.name),
    ),
    "unmatched": lambda run, runner: workshop.follow_unmatched_visits(
        runner, run.feed(schemas.AFTER_SALES_RAW), run.feed(schemas.SALES_RAW)
    ),
}


def stream(run: Run) -> bool:
    """Run a streaming job that updates a table as Parquet files arrive."""
    STREAMS[run.options.job](
        run, Runner(run.warehouse, run.options.every)
    ).awaitTermination()
    return True


def query(run: Run) -> bool:
    """Run a query on a directory of raw tables; write the result to --out or show its first rows."""
    query_fn = QUERIES[run.options.name]
    available_kwargs = {"run_time": run.now(), "warehouse_dir": run.options.keep_in}
    parameters = inspect.signature(query_fn).parameters
    kwargs = {
        name: value for name, value in available_kwargs.items() if name in parameters
    }
    result_df = query_fn(run.spark, run.options.folder, **kwargs)
    if run.options.out:
        result_df.write.parquet(run.options.out)
    else:
        result_df.show()
    return True


def queries(_: Run) -> bool:
    """List the available queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(query_fn)}")
    return True


_ARGUMENTS = {
    "warehouse": {"help": "the warehouse's folder"},
    "incoming": {"help": "the folder that address files land in"},
    "jdbc_url": {"help": "the database's JDBC URL"},
    "batch": {
        "help": "a folder of new rows, laid out like --data; its path names the batch"
    },
    "tables": {"nargs": "*", "help": "the tables to copy"},
    "job": {"choices": STREAMS},
    "feed": {"help": "the folder whose <table>.parquet folders receive new files"},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "see the command `queries`",
    },
    "folder": {"help": "a folder with one <table>.parquet per raw table"},
    "--data": {"help": "read the raw tables from this folder of <table>.parquet"},
    "--jdbc-url": {"help": "read the raw tables from this database"},
    "--jdbc-user": {
        "help": f"the database user; the password is taken from ${PASSWORD_VARIABLE}"
    },
    "--connections": {
        "type": int,
        "default": Database.connections,
        "help": "tasks per table",
    },
    "--split-by": {
        "action": "append",
        "default": [],
        "help": "read in ranges of this column",
    },
    "--clean-in": {"help": "the warehouse that holds the clean tables"},
    "--processed": {
        "help": "where loaded files go (default: `processed` beside incoming)"
    },
    "--separator": {
        "help": "the cell separator (default: ';' if the header has one, else ',')"
    },
    "--multi-line": {
        "action": "store_true",
        "help": "allow line breaks inside quoted cells",
    },
    "--date": {"help": "the file's date as YYYYMMDD; may hold wildcards"},
    "--file": {"help": "the path of a file of any name"},
    "--mode": {"type": Mode, "choices": list(Mode), "default": Mode.QUARANTINE},
    "--every": {
        "help": "keep running, and look for files this often, as in '5 minutes'"
    },
    "--out": {"help": "a new folder for the result"},
    "--keep-in": {"help": "the warehouse for tables that the query writes"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the run's time (default: now)",
    },
}
_JDBC = ("--jdbc-user", "--connections", "--split-by")
_SOURCE = ("--data", "--jdbc-url", *_JDBC)
_INBOX = ("incoming", "--processed", "--separator", "--multi-line")
_COMMANDS = {
    bootstrap: ("warehouse", *_SOURCE),
    ingest: ("warehouse", *_INBOX, "--date", "--file", "--run-time"),
    ingest_database: ("jdbc_url", *_INBOX, *_JDBC, "--date", "--file", "--run-time"),
    backlog: ("warehouse", *_INBOX, "--run-time"),
    validate: _INBOX,
    salvage: ("warehouse", *_INBOX),
    watch: ("warehouse", *_INBOX, "--every", "--run-time"),
    clean: ("warehouse", *_SOURCE, "--run-time"),
    clean_database: ("jdbc_url", *_JDBC, "--run-time"),
    publish: ("warehouse", "--mode", "--run-time"),
    publish_database: ("jdbc_url", *_JDBC, "--clean-in", "--mode", "--run-time"),
    sync: ("warehouse", "jdbc_url", *_JDBC),
    daily: ("warehouse", *_INBOX, *_SOURCE, "--mode", "--run-time"),
    update: ("warehouse", "batch", "--mode", "--run-time"),
    export: ("warehouse", "jdbc_url", "tables", *_JDBC),
    stream: ("job", "warehouse", "feed", *_SOURCE, "--every", "--run-time"),
    query: ("name", "folder", "--out", "--keep-in", "--run-time"),
    queries: (),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    try:
        return 0 if options.command(Run(options)) else 1
    except (FileNotFoundError, loading.RejectedFileError) as error:
        log.error("%s", error)
        return 1
