"""Command-line interface: one subcommand per job, and `query` for the predefined queries."""

import argparse
import dataclasses
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from adgauge.functions.scoring import ENGAGEMENT_THRESHOLD
from adgauge.jobs import derived_tables
from adgauge.jobs.daily import DailyEngagementJob, DailyTotalsJob
from adgauge.jobs.ingest import ingest_messages, ingest_report_lines
from adgauge.jobs.profile_store import ProfileStore
from adgauge.jobs.publish import DEFAULT_SHARDS, publish_events
from adgauge.jobs.replay import replay_engagement
from adgauge.operators.count_windows import WINDOW_SIZE
from adgauge.plans.registry import discover_queries
from adgauge.session import build_session
from adgauge.sources.catalog import (
    AD_EVENTS,
    AD_MESSAGES,
    JOB_RUNS,
    REPORT_LINES,
    STORED_PROFILES,
)
from adgauge.sources.topic import (
    MAX_BATCH_BYTES,
    MAX_BATCH_MESSAGES,
    KAFKA_RECORD_SCHEMA,
    decode_kafka_records,
    kafka_options,
    read_file_topic,
    read_kafka_records,
)
from adgauge.streaming.capture import CaptureJob
from adgauge.streaming.category_totals import CategoryTotalsJob, SummaryRollupJob
from adgauge.streaming.dashboards import (
    HeavyAdsJob,
    HourlyLeaderboardJob,
    SlidingEngagementJob,
)
from adgauge.streaming.engagement import EngagementJob, HandoverJob, WindowSummaryJob
from adgauge.streaming.experiment import TrialConfig, run_experiment
from adgauge.streaming.job import NeedsArchive, StreamJob
from adgauge.streaming.landing import LandingJob
from adgauge.streaming.monitors import AdStatusJob, BaselineAlertJob
from adgauge.streaming.viewers import ConversionJob, SessionJob
from adgauge.streaming.window_variants import DeduplicatedEngagementJob, IdleFlushJob

STREAM_JOBS = {
    "engagement": EngagementJob,
    "handover": HandoverJob,
    "deduplicated-engagement": DeduplicatedEngagementJob,
    "idle-flush": IdleFlushJob,
    "capture": CaptureJob,
    "landing": LandingJob,
    "category-totals": CategoryTotalsJob,
    "window-summaries": WindowSummaryJob,
    "summary-rollup": SummaryRollupJob,
    "ad-status": AdStatusJob,
    "baseline-alerts": BaselineAlertJob,
    "sliding-engagement": SlidingEngagementJob,
    "hourly-leaderboard": HourlyLeaderboardJob,
    "heavy-ads": HeavyAdsJob,
    "conversions": ConversionJob,
    "sessions": SessionJob,
}
# Jobs that take only an input table and an output directory.
DERIVED_TABLE_JOBS = {
    "daily-profiles": (AD_EVENTS, derived_tables.store_daily_profiles),
    "merged-profiles": (STORED_PROFILES, derived_tables.store_merged_profiles),
    "viewer-sketches": (AD_EVENTS, derived_tables.store_viewer_sketches),
    "distinct-events": (AD_EVENTS, derived_tables.store_distinct_events),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("adgauge").setLevel(logging.INFO)
    spark = build_session(dict(setting.split("=", 1) for setting in args.conf))
    args.action(spark, args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a data directory, and show the result or write a new table."""
    result = args.query(spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store messages as typed events, and quarantine the malformed ones."""
    ingest_messages(
        AD_MESSAGES.read_path(spark, args.messages), args.output, args.strict
    )


def _run_ingest_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the text reports of experiment runs as a typed table."""
    lines = REPORT_LINES.read_path(spark, args.lines)
    runs = JOB_RUNS.read_path(spark, args.runs)
    ingest_report_lines(lines, runs, args.output)


def _run_replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the engagement job over stored messages and overwrite its report."""
    messages = AD_MESSAGES.read_path(spark, args.messages)
    replay_engagement(
        messages, args.output, args.window_size, args.threshold, args.strict
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the archive as a sharded, file-based topic for the streaming jobs to replay."""
    publish_events(AD_EVENTS.read_path(spark, args.archive), args.output, args.shards)


def _run_summaries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the window summary table from the archive."""
    archive = AD_EVENTS.read_path(spark, args.archive)
    derived_tables.write_window_summaries(
        archive, args.output, args.window_size, args.threshold
    )


def _run_derive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a derived table from the archive or the stored profiles."""
    source, job = DERIVED_TABLE_JOBS[args.table]
    job(source.read_path(spark, args.input), args.output)


def _run_daily_engagement(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load unprocessed days from the archive into the engagement report."""
    job = DailyEngagementJob(spark, args.output, args.window_size, args.threshold)
    job.load(AD_EVENTS.read_path(spark, args.archive), args.through)


def _run_daily_totals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load unprocessed days from the archive into the daily totals per ad."""
    DailyTotalsJob(spark, args.output).load(
        AD_EVENTS.read_path(spark, args.archive), args.through
    )


def _run_profile_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge events or stored profiles into the profile store, idempotently per load name."""
    store = ProfileStore(spark, args.store)
    if args.events:
        store.add_events(AD_EVENTS.read_path(spark, args.events), args.load)
    else:
        store.add_profiles(
            STORED_PROFILES.read_path(spark, args.profiles).distinct(), args.load
        )


def _run_experiment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Benchmark the streaming engagement job on stored messages under several configurations."""
    trials = [TrialConfig(*settings) for settings in args.trial]
    run_experiment(
        AD_MESSAGES.read_path(spark, args.messages), args.output, trials
    ).show()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on a Kafka topic or a file-based topic."""
    settings = {
        field.name: getattr(args, field.name) for field in _get_config_fields(args.job)
    }
    job = args.job(spark, args.output, args.checkpoint, **settings)
    if isinstance(job, NeedsArchive) and args.archive:
        job.use_archive(AD_EVENTS.read_path(spark, args.archive))
    job.run(_read_topic(spark, args), None if args.once else args.interval)


def _read_topic(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.files:
        return read_file_topic(spark, args.files, args.max_batch_bytes)
    if args.records:
        records = read_file_topic(
            spark, args.records, args.max_batch_bytes, KAFKA_RECORD_SCHEMA
        )
    else:
        options = kafka_options(*args.kafka, args.group, args.max_batch_messages)
        records = read_kafka_records(spark, options)
    return (
        records
        if args.job.input_schema == KAFKA_RECORD_SCHEMA
        else decode_kafka_records(records)
    )


def _get_config_fields(job_cls: type[StreamJob]) -> list[dataclasses.Field]:
    return [field for field in dataclasses.fields(job_cls) if field.kw_only]


def _get_doc_summary(obj: Callable) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "adgauge", description="Engagement analytics for video ads."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=_get_doc_summary(action), description=_get_doc_summary(action)
        )
        subparser.set_defaults(action=action)
        for option in required_options:
            subparser.add_argument(option, required=True)
        return subparser

    ingest = add_command("ingest", _run_ingest, "--messages", "--output")
    replay = add_command("replay", _run_replay, "--messages", "--output")
    summaries = add_command("summaries", _run_summaries, "--archive", "--output")
    daily = add_command(
        "daily-engagement", _run_daily_engagement, "--archive", "--output"
    )
    totals = add_command("daily-totals", _run_daily_totals, "--archive", "--output")
    for message_command in (ingest, replay):
        message_command.add_argument(
            "--strict", action="store_true", help="stop at a bad message"
        )
    for windowed_command in (replay, summaries, daily):
        windowed_command.add_argument("--window-size", type=int, default=WINDOW_SIZE)
        windowed_command.add_argument(
            "--threshold", type=float, default=ENGAGEMENT_THRESHOLD
        )
    for daily_command in (daily, totals):
        daily_command.add_argument(
            "--through", type=datetime.date.fromisoformat, required=True
        )

    publish = add_command("publish", _publish, "--archive", "--output")
    publish.add_argument(
        "--shards", type=int, default=DEFAULT_SHARDS, help="default: %(default)s"
    )

    store = add_command("profile-store", _run_profile_store, "--store", "--load")
    input_group = store.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--events")
    input_group.add_argument("--profiles")

    add_command("derive", _run_derive, "--input", "--output").add_argument(
        "table", choices=DERIVED_TABLE_JOBS
    )
    add_command("ingest-reports", _run_ingest_reports, "--lines", "--runs", "--output")
    add_command("experiment", _run_experiment, "--messages", "--output").add_argument(
        "--trial",
        action="append",
        nargs=3,
        type=int,
        required=True,
        metavar=("WINDOW_SIZE", "TASKS", "CHECKPOINT_MS"),
    )

    jobs = add_command("stream", _run_stream).add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job_cls in STREAM_JOBS.items():
        _add_stream_options(
            jobs.add_parser(
                name, help=_get_doc_summary(job_cls), description=job_cls.__doc__
            ),
            job_cls,
        )

    queries = add_command("query", _run_query).add_subparsers(
        required=True, metavar="QUERY"
    )
    for name, query in discover_queries().items():
        query_parser = queries.add_parser(
            name, help=_get_doc_summary(query), description=query.__doc__
        )
        query_parser.set_defaults(query=query)
        query_parser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        query_parser.add_argument("--output")
    return parser


def _add_stream_options(
    parser: argparse.ArgumentParser, job_cls: type[StreamJob]
) -> None:
    parser.set_defaults(job=job_cls, files=None)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--kafka", nargs=2, metavar=("BROKERS", "TOPIC"))
    source_group.add_argument(
        "--records", metavar="FOLDER", help="Parquet files of binary records"
    )
    if job_cls.input_schema != KAFKA_RECORD_SCHEMA:
        source_group.add_argument(
            "--files", metavar="FOLDER", help="Parquet files of messages"
        )
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--group", help="the Kafka consumer group")
    parser.add_argument(
        "--max-batch-messages", type=int, default=MAX_BATCH_MESSAGES, help="Kafka"
    )
    parser.add_argument(
        "--max-batch-bytes", type=int, default=MAX_BATCH_BYTES, help="files"
    )
    parser.add_argument(
        "--interval", type=float, default=10, help="seconds between micro-batches"
    )
    parser.add_argument(
        "--once", action="store_true", help="catch up with the topic, then stop"
    )
    if issubclass(job_cls, NeedsArchive):
        parser.add_argument(
            "--archive", help="the archived events; needed for the first start"
        )
    for field in _get_config_fields(job_cls):
        flag_kwargs = (
            {"action": argparse.BooleanOptionalAction} if field.type is bool else {}
        )
        parser.add_argument(
            f"--{field.name.replace('_', '-')}",
            default=field.default,
            help="default: %(default)s",
            **(flag_kwargs or {"type": field.type}),
        )
