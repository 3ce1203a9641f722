"""Command-line interface to build, load and inspect a lakehouse, or run a single query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ledgerloom.catalogue import QUERIES
from ledgerloom.entities import ENTITIES
from ledgerloom.execution import releasing_scratch
from ledgerloom.gold.audits import store_audits
from ledgerloom.gold.layer import read_gold
from ledgerloom.plans.catch_up import apply_batches, apply_customer_updates, gold_inputs
from ledgerloom.plans.medallion import run_lakehouse
from ledgerloom.plans.run_log import run_history, volume_changes
from ledgerloom.quality.metrics import metric_changes
from ledgerloom.session import build_session
from ledgerloom.sources.extracts import read_batches, read_customer_updates
from ledgerloom.sources.tables import Lakehouse
from ledgerloom.streaming.transactions import ingest_files

MAX_DISPLAY_ROWS = 100


def _open_lakehouse(args: argparse.Namespace) -> Lakehouse:
    return Lakehouse(build_session(), args.lakehouse)


def _run(args: argparse.Namespace) -> None:
    tables = run_lakehouse(
        build_session(),
        args.source_dir,
        args.lakehouse,
        retries=args.retries,
        resume=not args.from_start,
        enforce_gate=args.enforce_gate,
        quarantine=args.quarantine,
        single_line=args.single_line,
    )
    tables.show(MAX_DISPLAY_ROWS, truncate=False)


def _merge(args: argparse.Namespace) -> None:
    lake = _open_lakehouse(args)
    apply_batches(lake, read_batches(lake.spark, args.data_dir)).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _update_customers(args: argparse.Namespace) -> None:
    lake = _open_lakehouse(args)
    apply_customer_updates(lake, read_customer_updates(lake.spark, args.data_dir)).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _ingest(args: argparse.Namespace) -> None:
    ingest_files(_open_lakehouse(args), args.landing_dir, args.every).awaitTermination()


def _audit(args: argparse.Namespace) -> None:
    lake = _open_lakehouse(args)
    for name, report in store_audits(lake, gold_inputs(lake), read_gold(lake)).items():
        print(name)
        report.show(MAX_DISPLAY_ROWS, truncate=False)


def _show_history(args: argparse.Namespace) -> None:
    history = volume_changes(run_history(_open_lakehouse(args)), args.tolerance_pct)
    history.orderBy("started_at", ascending=False).show(MAX_DISPLAY_ROWS, truncate=60)


def _show_metrics(args: argparse.Namespace) -> None:
    changes = metric_changes(_open_lakehouse(args), args.tolerance_pct)
    changes.orderBy("run_number", "table_name", ascending=[False, True]).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _list_superseded_paths(args: argparse.Namespace) -> None:
    for table in _open_lakehouse(args).tables():
        for path in table.superseded_paths():
            print(path)


def _show_table(args: argparse.Namespace) -> None:
    _write_or_show(
        _open_lakehouse(args).table(args.layer, args.table).read(), args.output
    )


def _run_query(args: argparse.Namespace) -> None:
    spark = build_session()
    with releasing_scratch(spark):
        _write_or_show(QUERIES[args.name](spark, args.data_dir), args.output)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handle=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    run = add_command(
        "run",
        _run,
        "build or resume a lakehouse from the six CSV sources",
        "source_dir",
        "lakehouse",
    )
    run.add_argument(
        "--retries", type=int, default=0, help="further attempts for a failed stage"
    )
    run.add_argument(
        "--from-start",
        action="store_true",
        help="redo the stages that an unfinished run completed",
    )
    run.add_argument(
        "--enforce-gate",
        action="store_true",
        help="stop before gold if the quality gate fails",
    )
    run.add_argument(
        "--quarantine",
        action="store_true",
        help="set unfit transactions aside and build on the rest",
    )
    run.add_argument(
        "--single-line",
        action="append",
        default=[],
        choices=[entity.name for entity in ENTITIES],
        help="promise that this source's values hold no line break, so that many tasks can read one file",
    )

    add_command(
        "merge",
        _merge,
        "apply unprocessed batches to silver, marts and reports",
        "data_dir",
        "lakehouse",
    )
    add_command(
        "update-customers",
        _update_customers,
        "apply the customer change feed likewise",
        "data_dir",
        "lakehouse",
    )

    ingest = add_command(
        "ingest",
        _ingest,
        "load newly arrived transaction files into bronze",
        "landing_dir",
        "lakehouse",
    )
    ingest.add_argument(
        "--every",
        help='keep running and look for files at this interval, such as "1 minute"',
    )

    add_command(
        "audit",
        _audit,
        "check the stored marts and reconcile them with silver",
        "lakehouse",
    )

    history = add_command(
        "history",
        _show_history,
        "show the stages of past runs, newest first",
        "lakehouse",
    )
    metrics = add_command(
        "metrics",
        _show_metrics,
        "show each table's counts from run to run, newest first",
        "lakehouse",
    )
    for subparser in (history, metrics):
        subparser.add_argument(
            "--tolerance-pct",
            type=float,
            default=50,
            help="flag larger changes in record counts",
        )

    add_command(
        "superseded",
        _list_superseded_paths,
        "list the paths that no table uses any more",
        "lakehouse",
    )

    show = add_command(
        "show",
        _show_table,
        "show or export a stored table",
        "lakehouse",
        "layer",
        "table",
    )
    query = add_command(
        "query", _run_query, "run one job or report on a folder of raw Parquet extracts"
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir")
    for subparser in (show, query):
        subparser.add_argument(
            "--output", help="write all rows to this new Parquet folder"
        )

    add_command("list", _list_queries, "describe the queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    args.handle(args)
