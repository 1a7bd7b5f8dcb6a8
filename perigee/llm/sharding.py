"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Keys and the shards' virtual nodes are hashed onto a ring. Each key is assigned to the first node
clockwise whose shard has spare capacity, so shard sizes are bounded and adding a shard moves few
keys.

Spare capacity depends on all earlier assignments, so per-key assignment cannot run in parallel.
The ring is therefore split into a fixed number of arcs (hash buckets), each assigned as a unit.
Spark sums the weight per arc, the driver assigns arcs to shards from that bounded aggregate, and
the assignments are joined back to the rows.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from perigee.llm.corpus import unique_column_name
from perigee.session import create_local_df, materialise

VIRTUAL_NODES = 256
ARCS = 2**16
MAX_ARCS = 2**22


class HashRing:
    """Consistent hash ring whose virtual node positions are independent of the node count."""

    def __init__(self, num_shards: int, virtual_nodes: int = VIRTUAL_NODES):
        self.shards = num_shards
        self._nodes = sorted(
            (xxhash.xxh64_intdigest(f"{shard}/{node}".encode()) / 2**64, shard)
            for shard in range(num_shards)
            for node in range(virtual_nodes)
        )

    def clockwise(self, position: float) -> Iterator[int]:
        """Yield each node's shard in one pass around the ring, starting at `position` (0 to 1)."""
        start = bisect_left(self._nodes, (position, 0))
        num_nodes = len(self._nodes)
        return (
            self._nodes[node % num_nodes][1] for node in range(start, start + num_nodes)
        )

    def place(
        self, weights: Mapping[int, int], num_arcs: int, capacity: int
    ) -> dict[int, int]:
        """Map each arc to a shard in descending weight order, so the lighter arcs overflow.

        An arc that fits in no shard goes to the least-loaded one. If `capacity` is at least the
        mean load, no shard exceeds it by more than one arc.
        """
        loads = [0] * self.shards
        arc_to_shard = {}
        least_loaded = 0
        for arc, weight in sorted(
            weights.items(), key=lambda item: (-item[1], item[0])
        ):
            shard = least_loaded
            if loads[least_loaded] + weight <= capacity:
                shard = next(
                    s
                    for s in self.clockwise(arc / num_arcs)
                    if loads[s] + weight <= capacity
                )
            arc_to_shard[arc] = shard
            loads[shard] += weight
            if shard == least_loaded:
                least_loaded = loads.index(min(loads))
        return arc_to_shard


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key: Column,
    weight: Column,
    id_column: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
    arcs: int = ARCS,
) -> DataFrame:
    """Add zero-based `shard` and `slot` columns; `slot` numbers each shard's rows in id order.

    Shard capacity is an equal share of the total integer `weight`, times `1 + slack`. Higher slack
    moves fewer rows when a shard is added. Rows with the same key (including null) share a shard
    unless their arc exceeds the capacity. Such arcs are salted by id, then per row if duplicates
    still exceed it.

    All rows are preserved. Null and negative weights count as 0, and null ids sort first. Existing
    `shard` and `slot` columns are replaced. Intermediate rows are written to the shared directory.
    """
    if not (0 < num_shards <= arcs <= MAX_ARCS and slack >= 0):
        raise ValueError(
            f"Expected 0 < shards <= arcs <= {MAX_ARCS} and no negative slack"
        )
    spark = df.sparkSession
    hash_col, weight_col, row_id_col, arc_col = (unique_column_name() for _ in range(4))
    columns = {
        hash_col: xxhash64(key),
        weight_col: greatest(weight.cast("bigint"), lit(0)),
        row_id_col: monotonically_increasing_id(),
    }
    df = materialise(df.drop("shard", "slot").withColumns(columns), "shard-input")

    def collect_arc_weights(arc_id: Column) -> dict[int, int]:
        sums = df.groupBy(arc_id).agg(F.sum(weight_col)).toArrow()
        return dict(zip(*(column.to_pylist() for column in sums.columns)))

    arc_id = pmod(hash_col, lit(arcs))
    weights = collect_arc_weights(arc_id)
    capacity = math.ceil(sum(weights.values()) * (1 + slack) / num_shards)
    for salt in (id_column, row_id_col):
        if oversized_arcs := [
            arc for arc, total in weights.items() if total > capacity
        ]:
            salted_arc_id = pmod(xxhash64(hash_col, salt), lit(arcs))
            arc_id = when(arc_id.isin(oversized_arcs), salted_arc_id).otherwise(arc_id)
            weights = collect_arc_weights(arc_id)

    arc_to_shard = HashRing(num_shards, virtual_nodes).place(weights, arcs, capacity)
    shard_lookup = create_local_df(
        spark, arc_to_shard.items(), f"{arc_col} bigint, shard int"
    )
    sharded = df.withColumn(arc_col, arc_id).join(broadcast(shard_lookup), arc_col)
    return _with_slots(sharded, [id_column, hash_col, row_id_col]).drop(
        hash_col, weight_col, row_id_col, arc_col
    )


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = 1_000_000
) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by `shard`.

    Each file holds consecutive slots in order. Large shards are written by multiple tasks.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(output_dir)


def _with_slots(df: DataFrame, sort_columns: list[str]) -> DataFrame:
    """Number the rows within each shard without shuffling a whole shard into one task.

    Rows are range-partitioned, sorted and numbered per partition, then offset by the shard's row
    count in earlier partitions. Range boundaries are sampled, so the partitioned rows are
    materialised first to keep the numbering stable.
    """
    partition_col, row_id_col, offset_col = (unique_column_name() for _ in range(3))
    sorted_df = df.repartitionByRange("shard", *sort_columns).sortWithinPartitions(
        "shard", *sort_columns
    )
    id_columns = {
        partition_col: spark_partition_id(),
        row_id_col: monotonically_increasing_id(),
    }
    sorted_df = materialise(sorted_df.withColumns(id_columns), "shard-ranges")
    sizes = sorted_df.groupBy("shard", partition_col).agg(
        count("*").alias("n"), F.min(row_id_col).alias("least")
    )
    preceding_rows = F.sum("n").over(
        Window.partitionBy("shard").orderBy(partition_col)
    ) - col("n")
    # Ranges are contiguous, so this has fewer rows than the shard count plus the partition count.
    offsets = sizes.select(
        "shard", partition_col, (preceding_rows - col("least")).alias(offset_col)
    )
    joined = sorted_df.join(broadcast(offsets), ["shard", partition_col])
    slot = (col(row_id_col) + col(offset_col)).alias("slot")
    return joined.select(*(f"`{name}`" for name in df.columns), slot)
