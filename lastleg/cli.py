"""Command-line interface for listing plans, running a plan and running warehouse maintenance jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lastleg.catalog import Plan, get_all_plans, get_plans_by_topic
from lastleg.maintenance.corrections import refresh_with_merged_ids
from lastleg.maintenance.erasure import (
    IncompleteErasureError,
    erase_inactive_requestors,
)
from lastleg.maintenance.export import export_summaries
from lastleg.maintenance.refresh import (
    SUMMARIES,
    full_refresh,
    load_staging,
    stored_counts,
)
from lastleg.maintenance.revisions import append_loads, withdraw_load
from lastleg.maintenance.warehouse import clean_up, register_views
from lastleg.schema import EVENTS, FEED, Rules
from lastleg.session import get_session
from lastleg.sources.dataset import read_parquet


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_parser().parse_args(argv))
    job = options.pop("job")
    if job is None:
        _list_plans()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lastleg").setLevel(logging.INFO)
    save_path = options.pop("save")
    show_rows = options.pop("show")
    try:
        result = job(get_session(), **options)
        if save_path:
            result.write.parquet(save_path)
        else:
            result.show(show_rows, truncate=job is not _clean and 40)
    except (
        ValueError,
        FileNotFoundError,
        AnalysisException,
        IncompleteErasureError,
    ) as error:
        raise SystemExit(f"lastleg: {error}") from error


def _refresh(
    spark: SparkSession,
    output: str,
    uploads: str | None,
    log: str | None,
    only: str | None,
    rules: str,
    strict: bool,
    merge_ids: bool,
) -> DataFrame:
    """Load new CSV exports, rebuild the summaries and the top ten, and report the stored row counts."""
    initial_log = read_parquet(spark, log, EVENTS) if log else None
    if not merge_ids:
        return full_refresh(
            spark,
            uploads,
            output,
            initial_log,
            [only] if only else SUMMARIES,
            Rules(rules),
            strict,
        )
    if only or strict or Rules(rules) is not Rules.CODED:
        raise ValueError(
            "--merge-ids rebuilds both summaries under the coded rules, and takes no other choice"
        )
    refresh_with_merged_ids(
        load_staging(spark, uploads, output, initial_log).events(), output
    )
    return stored_counts(spark, output)


def _append(spark: SparkSession, output: str, feed: str) -> DataFrame:
    """Append a feed's new loads to the event log and incrementally update the affected summary groups."""
    append_loads(read_parquet(spark, feed, FEED), output)
    return stored_counts(spark, output)


def _withdraw(spark: SparkSession, output: str, load_no: int) -> DataFrame:
    """Permanently roll back a load from the event log and the summaries."""
    withdraw_load(spark, output, load_no)
    return stored_counts(spark, output)


def _erase(spark: SparkSession, output: str, cutoff: date) -> DataFrame:
    """Erase customers with no events on or after the cutoff date. Fails if an old directory still references one."""
    erased = erase_inactive_requestors(spark, output, cutoff)
    return spark.sql(
        f"SELECT {erased.customers} AS erased_customers, {erased.rows} AS cleared_rows"
    )


def _export(spark: SparkSession, output: str, export: str | None) -> DataFrame:
    """Export the published summaries as CSV files and report exported and rejected row counts."""
    return (
        export_summaries(spark, output, export or output)
        .groupBy("table_name", "exported")
        .count()
    )


def _sql(spark: SparkSession, output: str, query: str) -> DataFrame:
    """Run a Spark SQL query with each warehouse table registered as a view of the same name."""
    register_views(spark, output)
    return spark.sql(query)


def _clean(spark: SparkSession, table: str, merge: bool) -> DataFrame:
    """List a table's superseded directories, which can be deleted, with their row counts and sizes in bytes."""
    superseded = [
        (path, stats.rows, stats.size)
        for path, stats in clean_up(spark, table, merge).left.items()
    ]
    return spark.createDataFrame(
        superseded, "superseded_folder string, rows long, bytes long"
    )


def _list_plans() -> None:
    for topic, plans in get_plans_by_topic().items():
        print(topic)
        for name, plan in plans.items():
            print(f"  {name:36}{inspect.getdoc(plan).splitlines()[0]}")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lastleg", description=__doc__)
    command_names = "{list,refresh,append,withdraw,erase,export,sql,clean,<plan>}"
    commands = parser.add_subparsers(required=True, metavar=command_names)
    commands.add_parser("list").set_defaults(job=None)

    def add_job(name: str, job: Plan) -> argparse.ArgumentParser:
        command = commands.add_parser(name, description=inspect.getdoc(job))
        command.set_defaults(job=job)
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how much of the result to print",
        )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new folder as Parquet",
        )
        return command

    def add_warehouse_job(name: str, job: Plan) -> argparse.ArgumentParser:
        command = add_job(name, job)
        command.add_argument("output", help="the folder of the stored tables")
        return command

    refresh = add_warehouse_job("refresh", _refresh)
    refresh.add_argument("--uploads", metavar="FOLDER", help="the CSV exports to load")
    refresh.add_argument(
        "--log",
        metavar="PARQUET",
        help="an existing log with which the staging table starts",
    )
    refresh.add_argument("--only", choices=SUMMARIES, help="rebuild just this summary")
    refresh.add_argument(
        "--rules", choices=[rules.value for rules in Rules], default=Rules.CODED.value
    )
    refresh.add_argument(
        "--strict", action="store_true", help="fail on orders without a month"
    )
    refresh.add_argument(
        "--merge-ids",
        action="store_true",
        help="take ids that differ in case or accents as one",
    )
    add_warehouse_job("append", _append).add_argument(
        "feed", help="the Parquet table of arrivals"
    )
    add_warehouse_job("withdraw", _withdraw).add_argument("load_no", type=int)
    add_warehouse_job("erase", _erase).add_argument(
        "cutoff", type=date.fromisoformat, help="a day such as 2024-12-21"
    )
    add_warehouse_job("export", _export).add_argument(
        "--export", metavar="FOLDER", help="by default the warehouse"
    )
    add_warehouse_job("sql", _sql).add_argument("query")
    clean = add_job("clean", _clean)
    clean.add_argument("table", help="the folder of one stored table")
    clean.add_argument(
        "--merge",
        action="store_true",
        help="first rewrite the live rows, which supersedes all files",
    )
    for name, plan in get_all_plans().items():
        _add_parameters(add_job(name, plan), plan)
    return parser


def _add_parameters(command: argparse.ArgumentParser, plan: Plan) -> None:
    """Expose each optional plan parameter as a CLI option, inferring its type from the default value."""
    command.add_argument("data_dir", help="the folder of the input tables")
    for name, parameter in inspect.signature(plan).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if isinstance(default, bool):
            command.add_argument(
                flag, default=default, action=argparse.BooleanOptionalAction
            )
        elif default is None:
            command.add_argument(flag)
        elif default is not parameter.empty:
            parse = date.fromisoformat if isinstance(default, date) else type(default)
            command.add_argument(
                flag, default=default, type=parse, help=f"by default {default}"
            )
