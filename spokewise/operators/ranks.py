"""Exact ranks of numeric values, in groups of any size.

Spark's ``percentile`` and ranking windows process a whole group in one task. This module
range-partitions the values into ordered buckets, called *cells*, instead:

1. One aggregation counts the rows in each cell. Cumulative sums of these counts give the number
   of rows before each cell.
2. Cells are filtered by the caller's predicate, for example to the one containing the median.
3. A selected cell with too many distinct values for one task is split again.
4. The values in the remaining cells are sorted within each cell.

A task therefore sorts at most ``MAX_CELL_ROWS`` values per cell regardless of group or value skew,
and rows outside the selected cells are never shuffled. The input is scanned once per split level,
plus one final scan. Even if all values are distinct, one level usually handles a billion rows per
group and two handle trillions; six always suffice. The input must be deterministic across scans.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spokewise.operators.staging import Lookup, run_in_parallel

MAX_CELL_ROWS = 1_000_000
CELLS_PER_LOG_UNIT = 400
MIN_CELLS_PER_CUT = 2**10
MAX_CELLS_PER_CUT = 2**16
# Minimum number of blocks a large group is split into for parallel processing.
MIN_BLOCKS = 16

# Filters cells on the columns documented in ``ranked_values``; the window spans sibling cells.
CellPredicate = Callable[[WindowSpec], Column]


def _initial_cell(value: str) -> Column:
    """Compute a cell ID that is non-decreasing in the value and needs no data statistics.

    Cells have equal width on a log scale. No double has a logarithm below -745, so the offset
    keeps positive and negative values on opposite sides of the zero cell.
    """
    scaled = f"signum({value}) * (ln(abs({value})) + 746) * {CELLS_PER_LOG_UNIT}"
    return F.expr(f"coalesce(floor({scaled}), 0)")


def _distinct_count_upper_bound(value: str) -> Column:
    """Estimate an upper bound on a cell's distinct count, so one hot value does not force a split.

    The hashes of n values leave about 2/n of the hash range unused at its ends, and more than 20/n
    in fewer than one cell in ten million. An underestimate only slows a task; results stay exact.
    """
    hashed = F.xxhash64(value).cast("double")
    unused_fraction = 1 - (F.max(hashed) - F.min(hashed)) / 2.0**64
    return F.least(F.count("*"), F.ceil(F.try_divide(F.lit(20), unused_fraction)))


def _is_oversized(weight: str) -> Column:
    """Check whether a splittable cell exceeds the row limit or would cause a straggler task."""
    target_size = f"greatest(total_{weight} div {MIN_BLOCKS}, {MAX_CELL_ROWS // 8})"
    return F.expr(f"_low < _high AND _load > least({target_size}, {MAX_CELL_ROWS})")


def _refine_cell(value: str) -> Column:
    """Split a cell into equal-width subcells, targeting a quarter of the row limit in each."""
    parts = f"greatest(4 * _load div {MAX_CELL_ROWS}, {MIN_CELLS_PER_CUT})"
    return F.expr(
        f"floor(({value} - _low) / (_high - _low) * least({parts}, {MAX_CELLS_PER_CUT}))"
    )


def with_cumulative_weights(
    parts: DataFrame, window: WindowSpec, weights: Sequence[str], nested: bool = False
) -> DataFrame:
    """Add ``before_w``, ``through_w`` and ``total_w`` for each weight ``w`` over an ordered window.

    With ``nested``, the parts subdivide a cell and must carry its offset and the group total.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_cols = {}
    for weight in weights:
        running_total = F.sum(weight).over(running_window)
        if nested:
            running_total += F.col(f"before_{weight}")
        else:
            cumulative_cols[f"total_{weight}"] = F.sum(weight).over(full_window)
        cumulative_cols[f"through_{weight}"] = running_total
        cumulative_cols[f"before_{weight}"] = running_total - F.col(weight)
    return parts.withColumns(cumulative_cols)


def _inherited_columns(weights: Sequence[str]) -> list[str]:
    return [
        f"{prefix}_{weight}" for weight in weights for prefix in ("before", "total")
    ]


def _part_totals(weights: Sequence[str], nested: bool) -> list[Column]:
    inherited = _inherited_columns(weights) if nested else []
    sums = [f"sum({weight}) AS {weight}" for weight in weights]
    return [
        F.expr(sql) for sql in sums + [f"max({name}) AS {name}" for name in inherited]
    ]


class _Cells:
    """The selected cells of a column, split until none is oversized. Construction scans the input.

    ``_load`` is the number of items to sort in a cell: distinct values, or rows with ``keep_rows``.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        value: str,
        weights: Sequence[str],
        cell_filter: CellPredicate | None = None,
        keep_rows: bool = False,
    ):
        self.columns, self._cuts = list(keys), []
        self._facts = ["_size", "_load", "_low", "_high", *_inherited_columns(weights)]
        stats = [
            F.expr("count(*) _size"),
            F.min(value).alias("_low"),
            F.max(value).alias("_high"),
        ]
        load = F.count("*") if keep_rows else _distinct_count_upper_bound(value)
        cell_id = _initial_cell(value)
        is_oversized = _is_oversized(weights[0])
        while not self._cuts or self.any(is_oversized):
            cell_col = f"_cell_{len(self._cuts)}"
            nested = bool(self._cuts)
            grouped = self.place(rows).groupBy(*self.columns, cell_id.alias(cell_col))
            cells = grouped.agg(
                *stats, load.alias("_load"), *_part_totals(weights, nested)
            )
            parent_window = Window.partitionBy(*self.columns)
            cells = with_cumulative_weights(
                cells, parent_window.orderBy(cell_col), weights, nested
            )
            if cell_filter:
                cells = cells.withColumn("_wanted", cell_filter(parent_window)).where(
                    "_wanted"
                )
            self.columns = [*self.columns, cell_col]
            lookup = Lookup(cells.select(*self.columns, *self._facts))
            self._cuts.append((cell_id, self.columns, lookup))
            cell_id = F.when(is_oversized, _refine_cell(value)).otherwise(0)

    def any(self, condition: Column) -> bool:
        _, _, leaf_cells = self._cuts[-1]
        return not leaf_cells.table.where(condition).isEmpty()

    def place(self, rows: DataFrame) -> DataFrame:
        """Filter rows to the selected cells, adding the cell ID columns and cell statistics."""
        for cell_id, columns, lookup in self._cuts:
            rows = lookup.join(
                rows.withColumn(columns[-1], cell_id).drop(*self._facts), columns
            )
        return rows


def _with_weights(
    rows: DataFrame, keys: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Give nulls and NaN zero weight. A filter would make Spark compute each value twice."""
    rows = rows.selectExpr(*keys, "nanvl(double(value), NULL) AS value", *weights)
    return rows.selectExpr(
        *keys, "value", *[f"if(value IS NULL, 0, {w}) AS {w}" for w in weights]
    )


def ranked_values(
    rows: DataFrame,
    keys: Sequence[str],
    weights: Sequence[str],
    cell_filter: CellPredicate | None = None,
) -> DataFrame:
    """Return the exact position of each distinct ``value`` in the selected cells, per group.

    For each weight column ``w`` the result contains ``w`` (its sum at the value), ``before_w``
    (over smaller values), ``through_w`` (both together) and ``total_w`` (over the group).
    ``cell_filter`` can use the same columns at cell level. Null and NaN values have zero weight.
    """
    rows = _with_weights(rows, keys, weights)
    cells = _Cells(rows, keys, "value", weights, cell_filter)
    values = (
        cells.place(rows)
        .groupBy(*cells.columns, "value")
        .agg(*_part_totals(weights, True))
    )
    window = Window.partitionBy(*cells.columns).orderBy("value")
    return with_cumulative_weights(values, window, weights, nested=True)


def ordered_blocks(rows: DataFrame, keys: Sequence[str], weight: str) -> DataFrame:
    """Return each distinct ``value`` with its weight and ``block``, a range of adjacent cells.

    Blocks are numbered in value order, contain at most twice ``MAX_CELL_ROWS`` values, and depend
    only on the values, not on the input partitioning.
    """
    rows = _with_weights(rows, keys, [weight])
    binned = _Cells(rows, keys, "value", [weight]).place(rows)
    block = f"before_{weight} div least(total_{weight} div {MIN_BLOCKS} + 1, {MAX_CELL_ROWS})"
    grouped = binned.groupBy(*keys, F.expr(block).alias("block"), "value")
    return grouped.agg(F.sum(weight).alias(weight)).where(F.col(weight) > 0)


def with_average_ranks(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a one-based ``rank_<column>``, averaging ties. Columns must not contain nulls or NaN."""
    rows = rows.withColumn("_one", F.lit(1))
    cell_jobs = [
        partial(_Cells, rows, [], name, ["_one"], keep_rows=True) for name in columns
    ]
    needs_sort = F.expr("_low < _high")
    for name, cells in zip(columns, run_in_parallel(rows.sparkSession, cell_jobs)):
        binned = cells.place(rows)
        rank_in_cell = (F.col("_size") + 1) / 2
        if cells.any(needs_sort):
            # Single-value cells need no sorting and may be huge, so salt them by partition ID.
            binned = binned.withColumn(
                "_apart", F.when(~needs_sort, F.spark_partition_id())
            )
            window = Window.partitionBy(*cells.columns, "_apart").orderBy(name)
            sorted_rank = (F.rank().over(window) + F.count("*").over(window)) / 2
            rank_in_cell = F.when(needs_sort, sorted_rank).otherwise(rank_in_cell)
        rank = F.col("before__one") + rank_in_cell
        rows = binned.select(*rows.columns, rank.alias(f"rank_{name}"))
    return rows.drop("_one")
