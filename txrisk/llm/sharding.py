"""Consistent-hash sharding with virtual nodes and bounded loads, using only DataFrame operations.

A key maps to the first virtual node clockwise from its hash. If that node's shard is full, the key
overflows to the next node whose shard has capacity (Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing
with bounded loads", 2018). This keeps loads balanced, and adding a shard moves few keys.

All keys on an arc (the hash range ending at a node) share a probe sequence, so assignments are computed from
one row count per arc. Each row's shard is then determined by its rank within its arc.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.frames import (
    column,
    literal_table,
    rank_within_groups,
    unique_column_name,
)
from txrisk.sources.scratch import materialize

MAX_RING_NODES = 1 << 18

_RING_BITS = 48
_RING_SIZE = 1 << _RING_BITS


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key_col: str = "doc_id",
    tiebreak_cols: Sequence[str] = (),
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add `shard`, `slot` (a contiguous 0-based index within it) and `home_shard` (the shard before any overflow).

    Without `slack`, shard row counts differ by at most one. With it, a shard may exceed its even share by that
    fraction, so fewer rows overflow. The result does not depend on the partitioning of `df`.

    Null is treated as a regular key. Rows with equal keys, however many, hash to the same ring position and
    overflow normally, ordered by `tiebreak_cols`; include an id there if keys may be skewed, so that a hot key
    is split across tasks. Duplicate rows each get a slot. Columns with the same name as an output column are
    replaced; all others pass through unchanged. Empty input produces empty output.
    """
    if (
        n_shards < 1
        or virtual_nodes < 1
        or slack < 0
        or n_shards * virtual_nodes > MAX_RING_NODES
    ):
        raise ValueError(
            f"a ring needs from 1 to {MAX_RING_NODES} virtual nodes in all, and no negative slack"
        )
    spark = df.sparkSession
    arc_col, rank_col, assignment_col = (
        unique_column_name(df, prefix) for prefix in ("arc", "rank", "run")
    )
    ring = build_hash_ring(spark, n_shards, virtual_nodes)

    with_arc_df = materialize(
        _with_arc_index(df, key_col, [position for position, _ in ring], arc_col)
    )
    arc_sizes = dict(with_arc_df.groupBy(arc_col).count().collect())
    base_capacity, remainder = divmod(sum(arc_sizes.values()), n_shards)
    capacities = [
        base_capacity + (shard < remainder) + int(slack * base_capacity)
        for shard in range(n_shards)
    ]
    assignments = assign_arcs_to_shards(
        [shard for _, shard in ring], arc_sizes, capacities
    )

    ranked_df = rank_within_groups(
        with_arc_df,
        F.col(arc_col),
        arc_sizes,
        [column(name) for name in (key_col, *tiebreak_cols)],
        rank_col,
    )
    rank_offset = F.col(rank_col) - F.col(assignment_col).first_rank
    assigned_df = ranked_df.join(
        literal_table(
            spark,
            assignment_col,
            assignments,
            ["arc", "first_rank", "n_rows", "shard", "first_slot", "home_shard"],
        ),
        (F.col(arc_col) == F.col(assignment_col).arc)
        & rank_offset.between(0, F.col(assignment_col).n_rows - 1),
    )
    output_cols = {
        "shard": F.col(assignment_col).shard.cast("int"),
        "slot": F.col(assignment_col).first_slot + rank_offset,
        "home_shard": F.col(assignment_col).home_shard.cast("int"),
    }
    return (
        assigned_df.drop(*output_cols)
        .withColumns(output_cols)
        .drop(arc_col, rank_col, assignment_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Each file holds a sorted, contiguous range of slots."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def build_hash_ring(
    spark: SparkSession, n_shards: int, virtual_nodes: int
) -> list[tuple[int, int]]:
    """Return the virtual nodes as sorted (position, shard) pairs. A shard's positions do not depend on other shards."""
    nodes_df = spark.range(0, n_shards * virtual_nodes, 1, 1).selectExpr(
        f"id DIV {virtual_nodes} AS shard", "id"
    )
    position = F.pmod(
        F.xxhash64("shard", F.col("id") % virtual_nodes), F.lit(_RING_SIZE)
    )
    return sorted(map(tuple, nodes_df.select(position, "shard").collect()))


def assign_arcs_to_shards(
    node_shards: Sequence[int], arc_sizes: Mapping[int, int], capacities: Sequence[int]
) -> list[dict[str, int]]:
    """Assign rank ranges of each arc to shards, given the shard that owns each node.

    Every arc is assigned to its own node before any overflow moves on, one node per round, so overflow never
    displaces a row from its home shard. Each assignment exhausts an arc or fills a shard, which bounds the
    number of assignments.
    """
    loads = [0] * len(capacities)
    unassigned = dict(sorted(arc_sizes.items()))
    assignments = []
    for hops in range(len(node_shards)):
        for arc, n_unassigned in unassigned.items():
            shard = node_shards[(arc + hops) % len(node_shards)]
            if n_rows := min(n_unassigned, capacities[shard] - loads[shard]):
                source = {
                    "arc": arc,
                    "home_shard": node_shards[arc],
                    "first_rank": arc_sizes[arc] - n_unassigned,
                }
                assignments.append(
                    source
                    | {"n_rows": n_rows, "shard": shard, "first_slot": loads[shard]}
                )
                loads[shard] += n_rows
                unassigned[arc] -= n_rows
        unassigned = {
            arc: n_unassigned
            for arc, n_unassigned in unassigned.items()
            if n_unassigned
        }
    return assignments


def _with_arc_index(
    df: DataFrame, key_col: str, positions: Sequence[int], output_col: str
) -> DataFrame:
    """Add the index of the first node at or after the key's hash, using a hash join on equal-width ring buckets."""
    bucket_bits = _RING_BITS - len(positions).bit_length() + 1
    bounds = zip([-1, *positions], [*positions, _RING_SIZE - 1], strict=True)
    hash_ranges = [
        {
            "sector": bucket,
            "first": lower_exclusive + 1,
            "last": upper_inclusive,
            "arc": node % len(positions),
        }
        for node, (lower_exclusive, upper_inclusive) in enumerate(bounds)
        for bucket in range(
            (lower_exclusive + 1) >> bucket_bits, (upper_inclusive >> bucket_bits) + 1
        )
    ]
    position = F.pmod(F.xxhash64(column(key_col)), F.lit(_RING_SIZE))
    hash_range = F.col(output_col)
    return df.join(
        literal_table(
            df.sparkSession, output_col, hash_ranges, ["sector", "first", "last", "arc"]
        ),
        (F.shiftright(position, bucket_bits) == hash_range.sector)
        & position.between(hash_range.first, hash_range.last),
    ).withColumn(output_col, hash_range.arc)
