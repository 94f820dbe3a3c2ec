"""Builders for small test inputs. All ads, viewers and messages are synthetic."""

import datetime
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adgauge.sources.catalog import AD_EVENTS, AD_MESSAGES, INPUT_TABLES

EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)

# Schema of Spark's Kafka source.
KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,"
    " timestampType int"
)

# (event_ms, ad, category, watched) for three ads whose size-3 windows can be verified by hand.
WORKED_EXAMPLE = (
    (1000, "A", "sports", 0.5),
    (1100, "B", "news", 0.0),
    (1300, "A", "sports", -1.0),
    (1150, "B", "news", 0.03125),
    (1200, "A", "music", 0.25),
    (1400, "B", "news", 0.0625),
    (1500, "A", "music", 1.0),
    (1600, "A", "music", 0.75),
    (1700, "C", "games", -1.0),
    (1800, "A", "sports", 0.5),
    (1900, "A", "sports", -1.0),
)


def at(epoch_ms: int, micros: int = 0) -> datetime.datetime:
    """Convert epoch milliseconds, plus optional microseconds, to a UTC datetime."""
    return EPOCH + datetime.timedelta(milliseconds=epoch_ms, microseconds=micros)


def make_event(
    seq, ad="A", watched=0.5, *, event_ms=0, category="news", viewer="v", arrival_ms=0
):
    """Build a row of the `ad_events` archive."""
    return (seq, event_ms, ad, category, viewer, watched, at(arrival_ms))


def make_message(seq, payload, *, arrival_ms=0, shard=0, offset=None):
    """Build a row of the `ad_messages` topic."""
    return (
        seq,
        shard,
        seq if offset is None else offset,
        None,
        payload,
        at(arrival_ms),
    )


def example_events() -> list[tuple]:
    return [
        make_event(
            seq, ad, watched, event_ms=event_ms, category=category, arrival_ms=10_000
        )
        for seq, (event_ms, ad, category, watched) in enumerate(WORKED_EXAMPLE, 1)
    ]


def example_messages() -> list[tuple]:
    return [
        make_message(seq, f"{event_ms},{ad},{category},v,{watched}", arrival_ms=10_000)
        for seq, (event_ms, ad, category, watched) in enumerate(WORKED_EXAMPLE, 1)
    ]


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_events_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, AD_EVENTS.schema)


def make_messages_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, AD_MESSAGES.schema)


def generate_click_messages(
    spark: SparkSession, count: int, ad: str = "id"
) -> DataFrame:
    """Generate `count` clicks. The SQL expression `ad` derives each ad ID from the row's `id`."""
    metadata_exprs = (
        "id AS seq",
        "0L AS shard_no",
        "id AS msg_offset",
        "string(NULL) AS msg_key",
    )
    payload_expr = f"concat('1,', {ad}, ',news,v') AS payload"
    return spark.range(count).selectExpr(
        *metadata_exprs, payload_expr, "timestamp(0) AS arrived_at"
    )


def write_tables(data_dir: Path, **rows_by_table: Sequence[Sequence]) -> str:
    """Write every input table to `data_dir` as Parquet. Unspecified tables are written empty."""
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(rows_by_table.get(table.name, []), table.schema)
        pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected_df.coalesce(1).sort(selected_df.columns).collect()
    ]
