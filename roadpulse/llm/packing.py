"""Bin packing of document pieces into training sequences with an island-model grouping genetic algorithm.

Pieces are ranked by length and partitioned round-robin into pools. Each pool therefore has the length distribution
of the whole corpus, and packing pools independently adds less than one sequence per pool. Each pool evolves on several
islands, with one Spark group per island. Between epochs, a shuffle migrates a copy of each island's best packing to
the next island.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    posexplode,
    raise_error,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from roadpulse.llm.genetic import Island
from roadpulse.llm.words import to_list_array, to_matrix
from roadpulse.operators.ordering import OrderedRows
from roadpulse.session import configure, staged

_ISLAND_KEY = ("pool", "island")
_PACKING_SCHEMA = "pool bigint, island int, place int, n_bins int, evenness bigint, lengths array<int>, bins array<int>"


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget for each pool of ``pool_pieces`` pieces. Each island generates ``children`` packings per epoch."""

    pool_pieces: int = 2048
    islands: int = 3
    population: int = 3
    epochs: int = 2
    children: int = 12
    seed: int = 0


def pack_pieces(
    pieces: DataFrame, max_tokens: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, so that no sequence exceeds ``max_tokens``.

    Pieces are laid out contiguously from offset 0; sequence ids are arbitrary. Every row, including duplicates, is
    assigned exactly once, and the result is deterministic. A length that is null or outside 1 to ``max_tokens`` fails
    the job. Other columns are shuffled twice, so drop the token ids first if only the layout is needed.
    """
    configure(pieces.sparkSession)
    length = col("length")
    valid_length = when(length.between(1, max_tokens), length).otherwise(
        raise_error(lit("a piece cannot be packed"))
    )
    pieces = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"), valid_length.alias("length")
    )
    # Full-length pieces each fill a sequence. They sort last, so their ranks serve as sequence ids without collisions.
    ordered = OrderedRows(
        staged(pieces.withColumn("draw", xxhash64("row")), "pieces"),
        [],
        [length, col("draw")],
    )
    ranked = staged(
        ordered.rows.select("row", "length", ordered.earlier_count().alias("rank")),
        "ranked-pieces",
    )
    assignments = _assign_sequence_offsets(
        ranked.filter(length < max_tokens), max_tokens, config
    )
    return ranked.join(assignments, "rank", "left").select(
        "row.*",
        coalesce("sequence_id", "rank").alias("sequence_id"),
        coalesce("offset", lit(0)).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces and return ``sequence_id, ids, offsets``.

    The offsets mark piece boundaries, which attention should not cross.
    """
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def _assign_sequence_offsets(
    ranked: DataFrame, max_tokens: int, config: EvolutionConfig
) -> DataFrame:
    """Return ``rank, sequence_id, offset`` for each piece. Input ranks must be consecutive and start at 0."""
    n_pools = max(1, math.ceil(ranked.count() / config.pool_pieces))
    lengths = sort_array(collect_list(col("length").cast("int"))).alias("lengths")
    pools = ranked.groupBy((col("rank") % n_pools).alias("pool")).agg(lengths)
    packings = pools.withColumn(
        "island", explode(sequence(lit(0), lit(config.islands - 1)))
    )
    # Islands are small but CPU-intensive, so set the partition count explicitly instead of letting AQE coalesce them.
    n_partitions = min(
        n_pools * config.islands,
        int(ranked.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def evolve(table: pa.Table) -> pa.Table:
        return _evolve_island(table, max_tokens, config)

    for epoch in range(config.epochs):
        if epoch:
            packings = _with_migrants(packings, config.islands)
        islands = (
            packings.withColumn("epoch", lit(epoch))
            .repartition(n_partitions, *_ISLAND_KEY)
            .groupBy(*_ISLAND_KEY)
        )
        packings = islands.applyInArrow(evolve, _PACKING_SCHEMA)

    fittest = F.min(struct("n_bins", "evenness", "bins", "lengths")).alias("best")
    best_packings = (
        packings.filter("place = 0")
        .groupBy("pool")
        .agg(fittest)
        .select("pool", "best.*")
    )
    items = best_packings.select(
        "pool", posexplode(arrays_zip("bins", "lengths")).alias("number", "item")
    ).select(
        (col("number").cast("bigint") * n_pools + col("pool")).alias("rank"),
        (col("item.bins").cast("bigint") * n_pools + col("pool")).alias("sequence_id"),
        col("item.lengths").alias("length"),
    )
    end_offset = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("rank"))
    return items.select(
        "rank", "sequence_id", (end_offset - col("length")).alias("offset")
    )


def _with_migrants(packings: DataFrame, n_islands: int) -> DataFrame:
    source = col("island")
    destinations = when(
        col("place") == 0, array(source, (source + 1) % n_islands)
    ).otherwise(array(source))
    return packings.withColumn("island", explode(array_distinct(destinations)))


def _evolve_island(
    table: pa.Table, max_tokens: int, config: EvolutionConfig
) -> pa.Table:
    pool_id, island_id, epoch = (
        table[name][0].as_py() for name in (*_ISLAND_KEY, "epoch")
    )
    lengths = table["lengths"][0].values.to_numpy()
    island = Island(lengths, max_tokens, [config.seed, pool_id, island_id, epoch])
    if epoch:
        # Sort so that the result does not depend on row order after the shuffle.
        parents = sorted(to_matrix(table["bins"], len(lengths)), key=np.ndarray.tobytes)
    else:
        parents = island.founders(config.population)
    survivors = island.evolve(parents, config.population, config.children)
    n_bins, evenness = zip(*map(island.cost, survivors))
    return pa.table(
        {
            "pool": np.full(len(survivors), pool_id, np.int64),
            "island": np.full(len(survivors), island_id, np.int32),
            "place": np.arange(len(survivors), dtype=np.int32),
            "n_bins": np.array(n_bins, np.int32),
            "evenness": evenness,
            "lengths": to_list_array(np.tile(lengths, (len(survivors), 1))),
            "bins": to_list_array(np.array(survivors, np.int32)),
        }
    )
