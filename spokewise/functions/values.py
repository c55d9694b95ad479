"""Column helpers for missing values, content hashes, literals and binning."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGEST_TYPE = "decimal(38, 0)"


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null input."""
    return F.abs(value) < float("inf")


def finite_or_null(name: str) -> Column:
    return F.when(is_finite(name), F.col(name)).alias(name)


def content_hash(*columns: str) -> Column:
    """Hash the columns together with their null flags, since ``xxhash64`` alone skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def content_digest(hashes: Column) -> Column:
    """Aggregate row hashes into an order-independent, additive checksum for change detection.

    The checksum is the exact sum of the hashes. Wide decimals are slow to add, so each hash is
    split into three bit fields, whose sums each fit in a long for up to two trillion rows.
    """
    bit_fields = [
        F.shiftright(hashes, shift).bitwiseAND(2**22 - 1) for shift in (0, 22)
    ]
    low, middle, high = (
        F.sum(field).cast("decimal(19, 0)")
        for field in [*bit_fields, F.shiftright(hashes, 44)]
    )
    return (low + middle * 2**22 + high * 2**44).cast(DIGEST_TYPE)


def typed_literal(value, data_type: str) -> Column:
    """Convert nested Python lists and dicts to a single Spark literal of ``data_type``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def map_labels(name: str, labels: Mapping[str, str]) -> Column:
    """Map a column's values to labels; unmapped values become null."""
    return F.try_element_at(typed_literal(labels, "map<string,string>"), F.col(name))


def count_edges_below(name: str, edges: Sequence[float], *, inclusive: bool) -> Column:
    """Count the bin edges less than the column's value, including equal edges if ``inclusive``."""
    comparison = ">=" if inclusive else ">"
    return F.expr(
        " + ".join(f"int({name} {comparison} double('{edge!r}'))" for edge in edges)
    )


def equal_width_edge(index: Column, low: Column, high: Column, bins: int) -> Column:
    """Return edge ``index`` of equal-width bins over [low, high]; the last is exactly ``high``."""
    return F.when(index == bins, high).otherwise(low + index * ((high - low) / bins))


def equal_width_bin(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return the bin index of ``value``. Bins are left-closed; the last is closed on both sides.

    Rounding can make the index off by one near an edge, so it is corrected against the bin edges.
    """
    estimate = F.least(
        F.floor(F.try_divide(value - low, high - low) * bins), F.lit(bins - 1)
    )
    too_high = value < equal_width_edge(estimate, low, high, bins)
    too_low = (estimate < bins - 1) & (
        value >= equal_width_edge(estimate + 1, low, high, bins)
    )
    return (estimate - too_high.cast("int") + too_low.cast("int")).cast("int")


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
