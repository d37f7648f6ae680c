"""Command-line interface: ``python -m fundtally <command>``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from fundtally.operators import breaks
from fundtally.plans import database_run, loading, maintenance, rankings, reporting
from fundtally.queries.catalog import QUERIES
from fundtally.queries.inputs import read_feed, stream_feed
from fundtally.session import build_session
from fundtally.sources.database import Database, Source
from fundtally.sources.file_system import Folder
from fundtally.sources.report_export import ReportExport
from fundtally.sources.store import Store
from fundtally.sources.tables import read_table, stream_table
from fundtally.streaming import prices, reports, steps
from fundtally.streaming.batches import await_queries

_MAX_DISPLAY_ROWS = 40
_STREAMS = ["month-ends", "breaks", "arrivals", "leaderboard", "edits", "releases"]

_ARGUMENTS = {
    "--data": {
        "required": True,
        "help": "folder of the input tables, or a JDBC address",
    },
    "--store": {"required": True, "help": "folder of the working tables"},
    "--inbox": {"required": True, "help": "folder of CSV reports"},
    "--output": {"required": True, "help": "folder for the exported reports"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "names the run; give it again to resume a stopped run (default: now, in UTC)",
    },
    "--write": {
        "action": "store_true",
        "help": "also append the run to price_difference",
    },
    "--restate": {
        "action": "store_true",
        "help": "replace stored reports instead of appending",
    },
    "--every": {"help": "keep running, with a batch this often, such as '5 minutes'"},
    "--save": {"help": "write the whole result to this new Parquet folder"},
    "--url": {"required": True, "help": "JDBC address"},
    "--options": {
        "type": Path,
        "help": "file of JDBC options such as user=..., one per line",
    },
    "--positions": {
        "type": Source.query,
        "help": "SQL in place of the table funds_report",
    },
    "--equity-prices": {
        "type": Source.query,
        "help": "SQL in place of the table equity_prices",
    },
    "--bond-prices": {
        "type": Source.query,
        "help": "SQL in place of the table bond_prices",
    },
    "--set": {
        "action": "append",
        "default": [],
        "help": "a query's parameter, as in fund=ASH",
    },
    "--fund": {"help": "only this fund's reports"},
    "--asset-class": {
        "choices": ["Equities", "Bonds"],
        "help": "only reports of this class",
    },
    "--instrument": {"help": "only reports on this ticker or ISIN"},
    "exported_at": {
        "type": datetime.fromisoformat,
        "help": "the run time of the export",
    },
    "positions_table": {"help": "table of Spark's catalog"},
    "database": {"help": "database of Spark's catalog"},
    "statement": {"help": "Spark SQL"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "see the command 'list'",
    },
    "table": {"choices": _STREAMS},
}


def set_up(spark: SparkSession, given: argparse.Namespace) -> None:
    """Create the working tables, populate the dependency tables and load the inbox."""
    table_names = "prog_name", "dependency_rule", "fund_list"
    names, rules, fund_list = (
        read_table(spark, given.data, name) for name in table_names
    )
    store = Store(spark, given.store)
    files = loading.waiting_files(store, given.inbox, fund_list)
    _show(loading.set_up(store, names, rules, files, fund_list))


def load(spark: SparkSession, given: argparse.Namespace) -> None:
    """Load new report files from the inbox and show the latest quarantined files."""
    store = Store(spark, given.store)
    fund_list = read_table(spark, given.data, "fund_list")
    job = loading.restate_reports if given.restate else loading.load_reports
    job(
        store,
        loading.waiting_files(store, given.inbox, fund_list, given.restate),
        fund_list,
    )
    _show(store.rejected_files.read().orderBy(desc("modified_at")))


def load_database(spark: SparkSession, given: argparse.Namespace) -> None:
    """Load the inbox's new report files, and append their rows to a database's funds_report."""
    store = Store(spark, given.store)
    fund_list = read_table(spark, given.data, "fund_list")
    database_run.load_folder_into_database(
        store, given.inbox, fund_list, _database_from_args(given)
    )
    _show(store.rejected_files.read().orderBy(desc("modified_at")))


def watch(spark: SparkSession, given: argparse.Namespace) -> None:
    """Ingest report files as a stream, without rereading files that are already loaded."""
    store = Store(spark, given.store)
    fund_list = read_table(spark, given.data, "fund_list")
    await_queries(
        reports.watch_folder(store, given.inbox, fund_list, every=given.every)
    )


def edit(spark: SparkSession, given: argparse.Namespace) -> None:
    """Merge new edit log entries into the positions and count rejected edits by reason."""
    store = Store(spark, given.store)
    maintenance.merge_edits(store, read_table(spark, given.data, "position_edits"))
    _show(maintenance.rejected_edits(store).groupBy("reason").count())


def reconcile(spark: SparkSession, given: argparse.Namespace) -> None:
    """Reconcile the stored positions, export the reports and show status and rankings."""
    store = Store(spark, given.store)
    feed = read_feed(spark, given.data)
    status = reporting.run_reconciliation(
        store,
        store.positions.read(),
        feed,
        _resolve_run_time(given),
        given.output,
        given.write,
    )
    _show(status.orderBy(desc("scope"), desc("unpriced"), "fund"))
    _show(spark.table(rankings.MONTHLY_VIEW).orderBy(desc("datetime")))
    _show(spark.table(rankings.ALL_TIME_VIEW))


def close(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run the month-end close, from ingestion to rankings, and show its control totals."""
    store = Store(spark, given.store)
    fund_list = read_table(spark, given.data, "fund_list")
    files = loading.waiting_files(store, given.inbox, fund_list)
    feed = read_feed(spark, given.data)
    run_time = _resolve_run_time(given)
    totals = reporting.month_end_close(
        store, files, fund_list, feed, run_time, given.output
    )
    _show(totals.orderBy(desc("datetime")))


def publish(spark: SparkSession, given: argparse.Namespace) -> None:
    """Publish both rankings from the latest run as views in a Spark catalog database."""
    rankings.publish_catalog_views(Store(spark, given.store), given.database)


def publish_table(spark: SparkSession, given: argparse.Namespace) -> None:
    """Publish both rankings as views over a positions table in the Spark catalog."""
    rankings.publish_views_over_table(spark, given.positions_table, given.database)


def report(spark: SparkSession, given: argparse.Namespace) -> None:
    """Look up reports from an exported run, and preview them or save them in full."""
    export = ReportExport(Folder(spark, given.output), given.exported_at)
    lines = export.read_reports(given.fund, given.asset_class, given.instrument)
    _show_or_save(
        lines.orderBy("fund", "asset_class", "instrument_id", "line_no"), given.save
    )


def reconcile_database(spark: SparkSession, given: argparse.Namespace) -> None:
    """Reconcile the tables of a relational database into its price_difference table."""
    database = _database_from_args(given)
    overrides = {
        name: getattr(given, name)
        for name in ("positions", "equity_prices", "bond_prices")
    }
    sources = {name: source for name, source in overrides.items() if source}
    result_df = database_run.reconcile_in_database(
        spark, database, _resolve_run_time(given), **sources
    )
    _show(breaks.by_fund(result_df).orderBy(desc("breaks")))


def stream(spark: SparkSession, given: argparse.Namespace) -> None:
    """Incrementally update one stored table as files are added to the input tables."""
    store = Store(spark, given.store)
    interval = given.every

    def read_stream(name: str) -> DataFrame:
        return stream_table(spark, given.data, name)

    match given.table:
        case "month-ends":
            feed = stream_feed(spark, given.data)
            month_end_query = prices.track_month_ends(store, feed, every=interval)
            await_queries(
                month_end_query, prices.quarantine_quotes(store, feed, every=interval)
            )
        case "breaks":
            feed = stream_feed(spark, given.data)
            await_queries(
                prices.track_breaks(
                    store, read_stream("funds_report"), feed, every=interval
                )
            )
        case "arrivals":
            await_queries(
                prices.monitor_arrivals(
                    store, stream_feed(spark, given.data), every=interval
                )
            )
        case "leaderboard":
            await_queries(
                reports.rank_funds(store, read_stream("funds_report"), every=interval)
            )
        case "edits":
            await_queries(
                reports.apply_edits(
                    store, read_stream("position_edits"), every=interval
                )
            )
        case "releases":
            rules = read_table(spark, given.data, "dependency_rule")
            await_queries(
                steps.release_steps(
                    store, read_stream("step_runs"), rules, every=interval
                )
            )


def query(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a predefined query, and preview the result or save it in full."""
    query_fn = QUERIES[given.name]
    _show_or_save(
        query_fn(spark, given.data, **_parse_parameters(query_fn, given.set)),
        given.save,
    )


def sql(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run SQL over the store's tables and the two ranking views."""
    store = Store(spark, given.store)
    store.register_views()
    rankings.publish_views(store.positions.read())
    _show_or_save(spark.sql(given.statement), given.save)


_COMMANDS: dict[Callable, str] = {
    set_up: "--data --store --inbox",
    load: "--data --store --inbox --restate",
    load_database: "--data --store --inbox --url --options",
    watch: "--data --store --inbox --every",
    edit: "--data --store",
    reconcile: "--data --store --output --run-time --write",
    close: "--data --store --inbox --output --run-time",
    publish: "database --store",
    publish_table: "positions_table database",
    report: "exported_at --output --fund --asset-class --instrument --save",
    reconcile_database: "--url --options --positions --equity-prices --bond-prices --run-time",
    stream: "table --data --store --every",
    query: "name --data --set --save",
    sql: "statement --store --save",
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in QUERIES.items():
            print(f"{name:32}{inspect.getdoc(query_fn)}")
    else:
        args.run(build_session(), args)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fundtally")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, arg_names in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _database_from_args(given: argparse.Namespace) -> Database:
    lines = given.options.read_text().splitlines() if given.options else []
    return Database(
        given.url, dict(line.split("=", 1) for line in lines if line.strip())
    )


def _parse_parameters(query_fn: Callable, settings: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments, casting each to its default's type."""
    optional_params = list(inspect.signature(query_fn).parameters.values())[2:]
    defaults = {parameter.name: parameter.default for parameter in optional_params}
    raw_values = dict(setting.partition("=")[::2] for setting in settings)
    if unknown := set(raw_values) - set(defaults):
        raise SystemExit(
            f"{query_fn.__name__} takes {sorted(defaults)}, not {sorted(unknown)}"
        )
    return {
        name: _parse_as_type_of(defaults[name], text)
        for name, text in raw_values.items()
    }


def _parse_as_type_of(default: object, text: str) -> object:
    match default:
        case tuple():
            return tuple(
                _parse_as_type_of(default[0], part) for part in text.split(",")
            )
        case bool():
            return {"true": True, "false": False}[text.lower()]
        case date():
            return default.fromisoformat(text)
        case int() | float():
            return type(default)(text)
    return text


def _resolve_run_time(given: argparse.Namespace) -> datetime:
    run_time = given.run_time or datetime.now(timezone.utc)
    print(f"Run time: {run_time:%Y-%m-%dT%H:%M:%S}")
    return run_time


def _show_or_save(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
