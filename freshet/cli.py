"""The command line. Each command is one Spark application, to be started by hand or by a scheduler."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from freshet import __version__
from freshet.jobs import get_all_jobs
from freshet.lake import BUILT_IN_PROJECT, Lake
from freshet.market.feed import FeedFilter
from freshet.plans.project import Project
from freshet.plans.warehouse import Warehouse
from freshet.reports import runs
from freshet.session import build_session
from freshet.sources.topics import FolderTopic, KafkaTopic, Topic
from freshet.streaming.ingest import (
    ingest_ticks,
    ingest_to_catalog,
    publish_feed,
    open_tick_table,
)
from freshet.streaming.monitor import monitor_progress
from freshet.streaming.runner import Pace, await_all

Command = Callable[[SparkSession, argparse.Namespace], None]


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh models: skip the fresh ones, merge small changes and recompute after large ones."""
    for done in _warehouse(spark, args).refresh_all(
        _create_lake(spark, args).committed(), full=args.full
    ):
        print(
            f"{done.model_name}: {done.refresh_mode}, {done.result_rows} rows "
            f"({done.rows_added} added, {done.rows_updated} updated, {done.rows_excluded} excluded)"
        )


def status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tell whether each model's stored result is fresh, stale or invalid."""
    warehouse = _warehouse(spark, args)
    for name, freshness in warehouse.freshness(
        _create_lake(spark, args).committed()
    ).items():
        last = warehouse.last_run(name)
        print(
            f"{name}: {freshness}, last materialized {last.materialized_at if last else 'never'}"
        )


def verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check each model's declaration by comparing a fresh read with a full recompute."""
    warehouse = _warehouse(spark, args)
    pins = _create_lake(spark, args).committed()
    differing = {
        name: warehouse.discrepancies(name, pins).count() for name in warehouse.models
    }
    for name, rows in differing.items():
        print(f"{name}: {rows} rows differ")
    if any(differing.values()):
        raise SystemExit(1)


def history(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the recorded runs, one row per run and input."""
    _write_or_show(
        _warehouse(spark, args)
        .runs()
        .orderBy("run_id", "source_table", ascending=[False, True]),
        args,
    )


def lineage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Trace each model's newest result back to the snapshots it was made from."""
    _write_or_show(
        runs.lineage(_warehouse(spark, args).runs()).orderBy(
            "model_name", "depth", "source_table"
        ),
        args,
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer SQL over the models, each fresh as of now."""
    _write_or_show(
        _warehouse(spark, args).sql(args.sql, _create_lake(spark, args).committed()),
        args,
    )


def job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made jobs."""
    _write_or_show(get_all_jobs()[args.name](spark, args.data), args)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the feed frames that land in a folder as ticker messages."""
    frames = FolderTopic(
        spark, args.frames, BUILT_IN_PROJECT.tables["feed_frames"].columns
    ).subscribe()
    wanted = FeedFilter(args.quote_currency, args.min_quote_volume)
    pace = Pace(None, args.interval, args.backfill)
    await_all(
        publish_feed(
            frames,
            _create_topic(spark, args),
            args.quarantine,
            args.checkpoint,
            pace,
            wanted,
        )
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append ticker messages to the tick table, reporting each batch."""
    topic = _create_topic(spark, args)
    pace = Pace(args.max_messages, args.interval, args.backfill)
    if args.catalog_commits:
        stream = ingest_to_catalog(
            topic, args.table, args.location, args.checkpoint, pace
        )
    else:
        stream = ingest_ticks(
            topic,
            open_tick_table(spark, args.table, args.location),
            args.checkpoint,
            pace,
        )
    for progress in monitor_progress(stream):
        lag = f", lag by partition {progress.broker_lag}" if progress.broker_lag else ""
        print(
            f"batch {progress.batch_id}: {progress.input_rows} messages in {progress.duration_ms} ms{lag}"
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that ``argv`` names."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args.command(SparkSession.getActiveSession() or build_session(), args)


def _create_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(
        spark,
        args.data,
        Project.load(args.project) if args.project else BUILT_IN_PROJECT,
    )


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    lake = _create_lake(spark, args)
    if unknown := set(args.model) - set(lake.project.models):
        raise SystemExit(f"no such model: {', '.join(sorted(unknown))}")
    return lake.warehouse(
        *lake.project.with_upstream(*(args.model or lake.project.models)),
        root=args.warehouse,
    )


def _create_topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    if args.brokers:
        return KafkaTopic(
            spark, args.brokers, args.topic, "earliest" if args.backfill else "latest"
        )
    return FolderTopic(spark, args.topic, segment_rows=args.segment_rows)


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    tables = argparse.ArgumentParser(add_help=False)
    tables.add_argument(
        "--data", required=True, help="folder that holds the tables as NAME.parquet"
    )

    models = argparse.ArgumentParser(add_help=False, parents=[tables])
    models.add_argument(
        "--warehouse", required=True, help="folder for stored results and run records"
    )
    models.add_argument(
        "--project",
        help="folder with tables.toml and models/ (default: the built-in project)",
    )
    models.add_argument(
        "--model",
        action="append",
        default=[],
        help="only this model and those it reads",
    )

    rows = argparse.ArgumentParser(add_help=False)
    rows.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    rows.add_argument(
        "--show",
        type=int,
        default=50,
        help="rows to print without --output (default: %(default)s)",
    )

    streams = argparse.ArgumentParser(add_help=False)
    streams.add_argument(
        "--topic",
        required=True,
        help="topic name, or a folder if there are no --brokers",
    )
    streams.add_argument("--brokers", help="Kafka bootstrap servers")
    streams.add_argument(
        "--segment-rows",
        type=int,
        default=10_000,
        help="most rows per file of a folder topic",
    )
    streams.add_argument(
        "--checkpoint", required=True, help="folder in which progress is saved"
    )
    streams.add_argument(
        "--interval",
        type=float,
        default=Pace.interval_seconds,
        help="seconds between commits",
    )
    streams.add_argument(
        "--backfill",
        action="store_true",
        help="work through what is waiting, then stop",
    )

    parser = argparse.ArgumentParser(
        prog="freshet", description="Models that are fresh whenever they are read."
    )
    parser.add_argument("--version", action="version", version=__version__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, parents=parents
        )
        added.set_defaults(command=command)
        return added

    add(run, models).add_argument(
        "--full", action="store_true", help="recompute even if nothing changed"
    )
    add(status, models)
    add(verify, models)
    add(history, models, rows)
    add(lineage, models, rows)
    add(query, models, rows).add_argument(
        "sql", help="a SELECT that names models as tables"
    )
    add(job, tables, rows).add_argument(
        "name", choices=sorted(get_all_jobs()), metavar="NAME", help="%(choices)s"
    )

    publishing = add(publish, streams)
    publishing.add_argument(
        "--frames", required=True, help="folder in which frames land as Parquet files"
    )
    publishing.add_argument(
        "--quarantine", required=True, help="folder for broken frames and objects"
    )
    publishing.add_argument("--quote-currency", default=FeedFilter.quote_currency)
    publishing.add_argument(
        "--min-quote-volume", type=float, default=FeedFilter.min_quote_volume
    )

    ingesting = add(ingest, streams)
    ingesting.add_argument(
        "--table", required=True, help="namespace.table, created if absent"
    )
    ingesting.add_argument(
        "--location", required=True, help="folder for the table's files"
    )
    ingesting.add_argument(
        "--max-messages",
        type=int,
        default=Pace.max_messages,
        help="most messages per batch",
    )
    ingesting.add_argument(
        "--catalog-commits",
        action="store_true",
        help="leave commits to the table format",
    )
    return parser
