"""Sharding by weighted rendezvous hashing.

Each record goes to the shard with the highest score ``weight / -ln(u)``, where ``u`` is a uniform
hash of the key and shard index, so shards fill in proportion to their weights. Scores are
independent across shards: adding a shard moves records only to the new shard, and setting a
shard's weight to 0 reassigns only that shard's records.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.llm.documents import unique_column_name

MAX_CELLS = 2**16
_HASH_BITS = 52


def rendezvous_shard(key: str, weights: Sequence[float]) -> Column:
    """Return the highest-scoring shard's index. Keys are hashed as strings; null is a valid key."""
    if not (0 < len(weights) <= MAX_CELLS and any(weights)):
        raise ValueError(
            f"give 1 to {MAX_CELLS} weights, at least one of them positive"
        )
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite and not negative")

    def score_shard(weight: Column, shard: Column) -> Column:
        hashed = F.shiftrightunsigned(
            F.xxhash64(F.col(key).cast("string"), shard), 64 - _HASH_BITS
        )
        uniform = (hashed + 0.5) / 2**_HASH_BITS
        return F.struct((weight / -F.ln(uniform)).alias("bid"), shard.alias("shard"))

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    ).shard


def assign_shards(
    rows: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    record_id: str | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a zero-based index within the shard in deterministic hash order.

    Rows with equal keys, including null, share a shard and get distinct slots. For skewed keys,
    such as when sharding by site, pass a unique ``record_id`` column to spread rows across tasks.
    Existing ``shard`` and ``slot`` columns are overwritten, and empty input produces empty output.

    To avoid sorting a whole shard in one task, shards are hash-partitioned into cells (at most
    ``MAX_CELLS``). Rows are numbered within each cell and offset by the cumulative cell counts.
    """
    id_col, cell, offset = (
        unique_column_name(rows, name) for name in ("record", "cell", "first")
    )
    cell_bits = (MAX_CELLS // max(len(weights), 1)).bit_length() - 1
    sort_key = F.shiftrightunsigned(F.xxhash64(id_col), 1)
    sharded = rows.withColumns(
        {
            id_col: F.col(record_id or key).cast("string"),
            "shard": rendezvous_shard(key, weights),
        }
    ).withColumn(cell, F.shiftright(sort_key, 63 - cell_bits))

    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy(cell))
    counts = sharded.groupBy("shard", cell).count()
    cell_offsets = counts.select(
        "shard", cell, (running_count - F.col("count")).alias(offset)
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", cell).orderBy(sort_key, id_col)
    )
    return (
        sharded.join(F.broadcast(cell_offsets), ["shard", cell], "left")
        .withColumn("slot", F.col(offset) + row_number - 1)
        .drop(id_col, cell, offset)
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with a sorted slot range per file."""
    file_index = F.floor(F.col("slot") / rows_per_file)
    writer = (
        sharded.repartition("shard", file_index)
        .sortWithinPartitions("shard", "slot")
        .write
    )
    writer.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path)
