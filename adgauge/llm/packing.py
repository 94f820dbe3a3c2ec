"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity.

Pieces are hash-partitioned into fixed-size shards so that no source or duplicate group concentrates
in one shard. Each shard is bin-packed by an island-model grouping genetic algorithm. Islands evolve
in separate tasks, and between epochs a shuffle migrates each island's best packing to the next
island in a ring. The search uses only lengths; all other columns are shuffled once, in the final
join with the sequence assignments.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    desc,
    explode,
    first,
    flatten,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from adgauge.llm.batches import with_arrow_columns
from adgauge.llm.expressions import text_or_empty, make_temp_column_name
from adgauge.llm.grouping_ga import GeneticOperators
from adgauge.llm.subwords import ByteBpeTokenizer
from adgauge.storage.workspace import materialize

DEFAULT_SEQUENCE_LENGTH = 2048
_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Shard size and per-shard search budget. An island stops early once it cannot improve."""

    pieces_per_shard: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children_per_epoch: int = 40
    seed: int = 0


def split_into_pieces(
    docs: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each full text into rows of `doc_id`, `piece`, `start`, `length` and `ids`.

    `eos_id` is appended to every document and is the only token of a null or empty text. A document
    is split only if it has more than `capacity` tokens; the first piece then holds the remainder
    and the others are full. `ids` holds little-endian unsigned 32-bit integers. Duplicate rows
    produce duplicate pieces, null ids are preserved, and other columns are ignored.
    """
    batch_fn = partial(_split_batch, ByteBpeTokenizer(tokenizer_path), capacity, eos_id)
    split_docs = with_arrow_columns(
        docs.select("doc_id", "text"), _PIECES_SCHEMA, batch_fn, text_or_empty()
    )
    return split_docs.select("doc_id", inline("pieces"))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset`, aiming to minimize the number of sequences.

    Every row, including duplicates, is assigned exactly once, and sequences have no gaps. Rows
    whose `length` is null or not between 1 and `capacity` are left unassigned.
    """
    row_id_col = make_temp_column_name(pieces)
    pieces_with_row_id = materialize(
        pieces.withColumn(row_id_col, monotonically_increasing_id())
    )
    items = pieces_with_row_id.select(
        col(row_id_col).alias("item"), col("length").cast("bigint")
    )
    full_items = items.filter(col("length") == capacity)
    short_items = items.filter(col("length").between(1, capacity - 1))
    assignments = full_items.selectExpr(
        "item", "item AS sequence_id", "0L AS offset"
    ).union(_pack(short_items, capacity, config))
    unassigned = pieces_with_row_id.drop("sequence_id", "offset")
    return unassigned.join(
        assignments.withColumnRenamed("item", row_id_col), row_id_col, "left"
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _split_batch(
    tokenizer: ByteBpeTokenizer, capacity: int, eos_id: int, texts: pa.Array
) -> tuple:
    ids, offsets = tokenizer.encode_texts(texts)
    ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype("<u4")

    def split_document(token_ids: np.ndarray) -> list[tuple]:
        boundaries = [0, *reversed(range(len(token_ids), 0, -capacity))]
        return [
            (i, start, end - start, token_ids[start:end].tobytes())
            for i, (start, end) in enumerate(pairwise(boundaries))
        ]

    doc_offsets = (offsets + np.arange(len(offsets))).tolist()
    return (
        [
            split_document(ids_with_eos[start:end])
            for start, end in pairwise(doc_offsets)
        ],
    )


def _pack(items: DataFrame, capacity: int, config: EvolutionConfig) -> DataFrame:
    n_shards = max(1, -(-items.count() // config.pieces_per_shard))
    shard = pmod(xxhash64("item"), lit(n_shards)).alias("shard")
    members = sort_array(collect_list(struct("length", "item"))).alias("members")
    shards = items.groupBy(shard).agg(members)

    islands = shards.select(
        "shard",
        explode(sequence(lit(0), lit(config.islands - 1))).alias("island"),
        col("members.length").alias("sizes"),
        array().cast("array<binary>").alias("population"),
    )
    # Islands are small but CPU-heavy. Set the partition count explicitly, or Spark would coalesce
    # them into a single task based on their size.
    cores = items.sparkSession.sparkContext.defaultParallelism
    tasks = min(n_shards * config.islands, 4 * cores)
    for epoch in range(config.epochs):
        islands = with_arrow_columns(
            _group_by_island(
                _emit_migrants(islands, config.islands) if epoch else islands, tasks
            ),
            "population array<binary>, n_bins int",
            partial(_evolve_islands, capacity, config),
            col("sizes"),
            col("population"),
            xxhash64(lit(config.seed), lit(epoch), "shard", "island"),
        )
    best_packing = min_by(col("population")[0], struct("n_bins", "island")).alias(
        "packing"
    )
    packed_shards = shards.join(islands.groupBy("shard").agg(best_packing), "shard")
    return _places(packed_shards)


def _emit_migrants(islands: DataFrame, n_islands: int) -> DataFrame:
    """Emit each island's population plus a copy of its best packing keyed to the next island."""
    migrant_expr = f"(island + 1) % {n_islands}, slice(population, 1, 1)"
    stack_expr = f"stack(2, island, population, {migrant_expr}) AS (island, population)"
    return islands.selectExpr("shard", "sizes", stack_expr)


def _group_by_island(populations: DataFrame, tasks: int) -> DataFrame:
    merged_population = flatten(sort_array(collect_list("population"))).alias(
        "population"
    )
    by_island = populations.repartition(tasks, "shard", "island").groupBy(
        "shard", "island"
    )
    return by_island.agg(any_value("sizes").alias("sizes"), merged_population)


def _evolve_islands(
    capacity: int,
    config: EvolutionConfig,
    sizes: pa.Array,
    populations: pa.Array,
    seeds: pa.Array,
) -> tuple:
    evolved, n_bins = [], []
    for item_sizes, serialized_population, seed in zip(
        sizes, populations.to_pylist(), seeds.to_pylist()
    ):
        operators = GeneticOperators(
            item_sizes.values.to_numpy(), capacity, np.random.default_rng(abs(seed))
        )
        population = [
            np.frombuffer(packing, "<i4").astype(int)
            for packing in serialized_population
        ]
        population = population or operators.founders(config.population)
        best = operators.evolve(population, config.children_per_epoch)[
            : config.population
        ]
        evolved.append([packing.astype("<i4").tobytes() for packing in best])
        n_bins.append(best[0].max() + 1)
    return evolved, n_bins


def _places(packed_shards: DataFrame) -> DataFrame:
    """Return each item's `sequence_id` (the id of the sequence's first item) and `offset`."""
    # Decode the packing once per shard. Indexing into it per item would copy it for every item.
    bins = regexp_extract_all(F.hex("packing"), lit(".{8}"), 0).alias("bin")
    exploded = packed_shards.select("shard", inline(arrays_zip(bins, "members")))
    binned = exploded.select("shard", "bin", "members.*")
    bin_window = Window.partitionBy("shard", "bin").orderBy(desc("length"), "item")
    return binned.select(
        "item",
        first("item").over(bin_window).alias("sequence_id"),
        (F.sum("length").over(bin_window) - col("length")).alias("offset"),
    )
