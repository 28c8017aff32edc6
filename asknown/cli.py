"""The command line: the steps that a scheduler runs.

The exit status is 1 if a check fails, and 2 if a request is refused.
"""

from __future__ import annotations

import logging
import re
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asknown import catalog
from asknown.days import as_day
from asknown.plans.ingest import ingest_lines
from asknown.plans.repairs import adopt_history, correct_forward, detect_drift, recover
from asknown.plans.warehouse import ClosedDayError, ReopenedDaysError, Warehouse
from asknown.quality.gate import compute_batch_metrics, run_quality_gate
from asknown.quality.gated_load import load_if_valid
from asknown.quality.invariants import verify_invariants
from asknown.quality.verdict import Verdict
from asknown.reports import listings, revisions
from asknown.reports.views import (
    SqlParameter,
    publish_in_catalog,
    publish_views,
    run_saved_report,
    run_sql,
    list_saved_reports,
)
from asknown.rules import DEFAULT_RULES, ITEM_LINKS, Rules
from asknown.session import build_session
from asknown.sources.files import ConcurrentWriteError, ForeignFolderError
from asknown.sources.layout import Layout
from asknown.sources.schemas import HISTORY, LANDING_LINES
from asknown.sources.tables import Feeds, read_files, read_table
from asknown.streaming.history import HistoryLoad
from asknown.streaming.jobs import STREAMS

Command = Callable[[SparkSession, Namespace], int]

_LISTINGS = {
    "versions": listings.all_versions,
    "current": listings.current_purchases,
    "lineage": listings.lineage,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command is None:
        return _list_jobs()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("asknown").setLevel(logging.INFO)
    try:
        return options.command(spark or build_session(), options)
    except (
        ClosedDayError,
        ConcurrentWriteError,
        ForeignFolderError,
        ReopenedDaysError,
        ValueError,
    ) as refusal:
        print(f"asknown: {refusal}", file=sys.stderr)
        return 2


def ingest(spark: SparkSession, options: Namespace) -> int:
    """Type the landed lines of a data folder into the three feeds."""
    feeds = ingest_lines(read_table(spark, options.data, LANDING_LINES), options.into)
    print(f"{feeds.event_count()} events in {options.into}")
    return 0


def load(spark: SparkSession, options: Namespace) -> int:
    """Load the feeds into a warehouse. With no day given, load all days that are not loaded yet."""
    feeds = Feeds.read(spark, options.data)
    rules = _rules(options, Warehouse(spark, options.warehouse).rules)
    warehouse = Warehouse(spark, options.warehouse, rules, _layout(options))
    if options.keep_feeds:
        warehouse.receive(feeds)
        feeds = warehouse.feeds()
    if options.gated_day:
        verdict, published = load_if_valid(
            warehouse, feeds, options.gated_day, options.quarantine
        )
        print(published or "nothing was published")
        return _report_verdict(verdict)
    if options.reset:
        print(warehouse.replay_all(feeds))
    elif options.replay_from:
        print(warehouse.replay_from(feeds, options.replay_from))
    elif options.recover:
        recover(warehouse, feeds).groupBy("action").agg(
            F.count("*").alias("days"), F.min("batch_date")
        ).show()
    elif options.day:
        print(warehouse.run_batch(feeds, options.day))
    else:
        print(warehouse.catch_up(feeds))
    return 0


def expire(spark: SparkSession, options: Namespace) -> int:
    """Fold a warehouse's state up to a day, so that earlier feed days and state layers are no longer needed."""
    warehouse = _require_loaded_warehouse(spark, options)
    warehouse.expire(
        Feeds.read(spark, options.data) if options.data else warehouse.feeds(),
        options.keep_from,
    )
    return _list_obsolete_files(warehouse.obsolete_folders())


def correct(spark: SparkSession, options: Namespace) -> int:
    """Append the versions that bring a history from elsewhere in line with the feeds, leaving closed days alone."""
    if options.adopt:
        adopt_history(read_files(spark, [options.adopt], HISTORY.schema), options.into)
    return _output_result(
        correct_forward(options.into, Feeds.read(spark, options.data), _rules(options)),
        options,
    )


def status(spark: SparkSession, options: Namespace) -> int:
    """Show how far a warehouse is loaded, its latest batches, and the folders that it no longer needs."""
    warehouse = _require_loaded_warehouse(spark, options)
    progress = warehouse.progress()
    print(f"loaded through {progress.loaded_through}")
    if progress.reopened_through:
        print(f"reopened through {progress.reopened_through}; load again to finish")
    if progress.replayable_from:
        print(f"replayable from {progress.replayable_from}")
    _list_obsolete_files(warehouse.obsolete_folders())
    return _output_result(
        warehouse.batch_log().orderBy("batch_date", ascending=False), options
    )


def publish(spark: SparkSession, options: Namespace) -> int:
    """Publish the committed days of a warehouse as two views of a catalog database."""
    publish_in_catalog(_require_loaded_warehouse(spark, options), options.database)
    return 0


def report(spark: SparkSession, options: Namespace) -> int:
    """Run one of the everyday reports on a warehouse."""
    history = _require_loaded_warehouse(spark, options).history(last_day=options.as_of)
    if options.name == "daily-gmv":
        publish_views(history)
        return _output_result(run_saved_report(spark, "daily_gmv"), options)
    if options.name == "restatements":
        if not options.close:
            raise ValueError("the restatements report needs --close")
        return _output_result(revisions.restatements(history, options.close), options)
    return _output_result(_LISTINGS[options.name](history), options)


def sql(spark: SparkSession, options: Namespace) -> int:
    """Run a saved report, or a SQL file, on the two views of a warehouse, with values for its named parameters."""
    publish_views(_require_loaded_warehouse(spark, options).history())
    values = {name: _parse_typed_value(text) for name, text in options.set}
    if options.statement in list_saved_reports():
        return _output_result(
            run_saved_report(spark, options.statement, **values), options
        )
    return _output_result(
        run_sql(spark, Path(options.statement).read_text(), **values), options
    )


def gate(spark: SparkSession, options: Namespace) -> int:
    """Run the quality gate on a warehouse."""
    warehouse = _require_loaded_warehouse(spark, options)
    history = warehouse.history()
    day = options.day or warehouse.progress().loaded_through
    for batch in compute_batch_metrics(history, day).collect():
        share = batch.restatements / batch.versions
        print(
            f"{day}: {batch.versions} versions against a daily mean of {batch.baseline:.1f}; {share:.0%} restated"
        )
    return _report_verdict(run_quality_gate(history, day))


def audit(spark: SparkSession, options: Namespace) -> int:
    """Check, without writing to it, that a warehouse holds exactly what a replay of the feeds would give."""
    differences = detect_drift(
        _require_loaded_warehouse(spark, options), Feeds.read(spark, options.data)
    )
    versions, first_day = differences.selectExpr(
        "count(*)", "min(transaction_date)"
    ).first()
    print(
        f"{versions} versions differ; replay from {first_day}" if versions else "passed"
    )
    return 1 if versions else 0


def verify(spark: SparkSession, options: Namespace) -> int:
    """Try the invariants of the load on the feeds, in scratch warehouses."""
    feeds = Feeds.read(spark, options.data)
    return _report_verdict(
        verify_invariants(
            feeds, options.snapshot, options.later, options.replay_from, _rules(options)
        )
    )


def stream(spark: SparkSession, options: Namespace) -> int:
    """Start or resume a stream over the files that arrive in a data folder."""
    job = STREAMS[options.name](
        spark, options.data, options.into, options.files_per_batch, _layout(options)
    )
    if isinstance(job, HistoryLoad):
        job.rules = _rules(options, job.warehouse.rules)
    elif options.item_link or options.cancelled_statuses:
        raise ValueError("only the history stream takes rules")
    if options.compact:
        return _list_obsolete_files(job.compact())
    if options.every:
        job.start(processingTime=options.every)
        spark.streams.awaitAnyTermination()
    else:
        job.run_available()
    return 0


def run(spark: SparkSession, options: Namespace) -> int:
    """Run a ready-made job on a data folder."""
    job = catalog.JOBS[options.job]
    return _output_result(
        job(spark, options.data, **catalog.parse_arguments(job, dict(options.set))),
        options,
    )


def _list_jobs() -> int:
    for name, job in catalog.JOBS.items():
        print(
            f"{name}({', '.join(catalog.parameters(job))})\n    {job.__doc__.splitlines()[0]}"
        )
    return 0


def _list_obsolete_files(folders: Sequence[str]) -> int:
    for folder in folders:
        print(f"obsolete: {folder}")
    return 0


def _output_result(rows: DataFrame, options: Namespace) -> int:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)
    return 0


def _report_verdict(verdict: Verdict) -> int:
    for row in verdict.rows:
        print(" ".join(f"{name}={value}" for name, value in row.asDict().items()))
    print("passed" if verdict.passed else f"failed: {', '.join(verdict.failures)}")
    return 0 if verdict.passed else 1


def _rules(options: Namespace, standing: Rules = DEFAULT_RULES) -> Rules:
    """The standing rules, changed by those that were given."""
    item_link = options.item_link or standing.item_link
    if options.cancelled_statuses:
        return Rules(item_link, tuple(options.cancelled_statuses))
    return replace(standing, item_link=item_link)


def _layout(options: Namespace) -> Layout | None:
    return (
        Layout(options.format or "parquet", options.buckets)
        if options.format or options.buckets
        else None
    )


def _require_loaded_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    """A mistyped path would otherwise read as an empty history, which passes every check."""
    warehouse = Warehouse(spark, options.warehouse)
    if warehouse.progress().published_through is None:
        raise ValueError(f"nothing has been loaded into {options.warehouse}")
    return warehouse


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_typed_value(text: str) -> SqlParameter:
    """A value as the date or number that it spells, or else as text. Single quotes around it make it text."""
    for pattern, parse in (
        (r"\d{4}-\d\d-\d\d", as_day),
        (r"-?\d+", int),
        (r"-?\d+\.\d+", Decimal),
    ):
        if re.fullmatch(pattern, text):
            return parse(text)
    return text[1:-1] if re.fullmatch("'.*'", text) else text


def _build_parser() -> ArgumentParser:
    data, warehouse, rules, layout, values, output = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    data.add_argument("--data", required=True, help="folder with the input tables")
    warehouse.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    rules.add_argument(
        "--item-link", choices=ITEM_LINKS, help="what ties items to purchases"
    )
    rules.add_argument(
        "--cancelled-statuses",
        nargs="+",
        metavar="STATUS",
        help="the statuses that void a purchase",
    )
    layout.add_argument(
        "--format", choices=["parquet", "orc"], help="file format of new tables"
    )
    layout.add_argument(
        "--buckets", type=int, help="buckets of new tables that are looked up by key"
    )
    values.add_argument(
        "--set", type=_assignment, action="append", default=[], metavar="NAME=VALUE"
    )
    output.add_argument("--rows", type=int, default=50, help="rows to show")
    output.add_argument("--output", help="new folder for the whole result as Parquet")

    parser = ArgumentParser(prog="asknown", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command: Command, *shared: ArgumentParser) -> ArgumentParser:
        own = commands.add_parser(
            command.__name__,
            parents=shared,
            help=command.__doc__,
            description=command.__doc__,
        )
        own.set_defaults(command=command)
        return own

    add(ingest, data).add_argument(
        "--into", required=True, help="data folder whose feeds are replaced"
    )

    loading = add(load, data, warehouse, rules, layout)
    loading.add_argument(
        "--keep-feeds",
        action="store_true",
        help="load from a copy of the feeds in the warehouse",
    )
    loading.add_argument(
        "--quarantine",
        metavar="FOLDER",
        help="pass the gate by publishing there without offenders",
    )
    days = loading.add_mutually_exclusive_group()
    days.add_argument(
        "--day", type=as_day, help="run, or run again, the batch of this ingestion day"
    )
    days.add_argument(
        "--gated-day",
        type=as_day,
        metavar="DAY",
        help="publish this day only if it passes the gate",
    )
    days.add_argument(
        "--replay-from",
        type=as_day,
        metavar="DAY",
        help="reprocess this day and all later ones",
    )
    days.add_argument(
        "--recover",
        action="store_true",
        help="replay from the first closed day that has changed",
    )
    days.add_argument(
        "--reset", action="store_true", help="start afresh and replay all days"
    )

    expiring = add(expire, warehouse)
    expiring.add_argument(
        "--keep-from",
        type=as_day,
        required=True,
        metavar="DAY",
        help="first day to keep replayable",
    )
    expiring.add_argument(
        "--data", help="folder with the feeds, unless the warehouse keeps its own copy"
    )

    correcting = add(correct, data, rules, output)
    correcting.add_argument(
        "--into", required=True, help="folder of the adopted history"
    )
    correcting.add_argument(
        "--adopt", metavar="TABLE", help="the history to take over first"
    )

    add(status, warehouse, output)
    add(publish, warehouse).add_argument(
        "--database", required=True, help="a database for this warehouse alone"
    )

    reporting = add(report, warehouse, output)
    reporting.add_argument("name", choices=["daily-gmv", "restatements", *_LISTINGS])
    reporting.add_argument(
        "--as-of",
        type=as_day,
        metavar="DAY",
        help="use only what was known on this day",
    )
    reporting.add_argument(
        "--close",
        type=as_day,
        metavar="DAY",
        help="the close that restatements are measured from",
    )

    add(sql, warehouse, values, output).add_argument(
        "statement", help=f"a file, or {', '.join(list_saved_reports())}"
    )
    add(gate, warehouse).add_argument(
        "--day", type=as_day, help="day of the batch; by default the last loaded one"
    )
    add(audit, data, warehouse, rules)

    verifying = add(verify, data, rules)
    verifying.add_argument(
        "--snapshot",
        type=as_day,
        required=True,
        metavar="DAY",
        help="day of the early snapshot",
    )
    verifying.add_argument(
        "--later",
        type=as_day,
        required=True,
        metavar="DAY",
        help="day it is compared with",
    )
    verifying.add_argument(
        "--replay-from",
        type=as_day,
        required=True,
        metavar="DAY",
        help="day to reprocess from",
    )

    streaming = add(stream, data, rules, layout)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--into", required=True, help="folder for the stream's tables and checkpoints"
    )
    streaming.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '10 minutes', say",
    )
    streaming.add_argument(
        "--compact",
        action="store_true",
        help="fold the tables of the stopped stream instead",
    )
    streaming.add_argument(
        "--files-per-batch",
        type=int,
        help="most files that a batch takes from each table",
    )

    add(run, data, values, output).add_argument(
        "job", choices=catalog.JOBS, metavar="JOB"
    )
    commands.add_parser(
        "jobs", help="List the ready-made jobs with their parameters."
    ).set_defaults(command=None)
    return parser
