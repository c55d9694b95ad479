"""Helpers for running Python UDFs with bounded memory and materializing intermediate results."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from spokewise.operators.staging import stage
from spokewise.session import preferring, distribute_package

# Python objects use far more memory than Arrow data, so convert texts in small chunks.
_TEXTS_AT_ONCE = 64

_STORING = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def materialize(df: DataFrame) -> DataFrame:
    """Stage a DataFrame in the shared directory so Spark can clean up upstream shuffle files."""
    with preferring(df.sparkSession, _STORING):
        return stage(df)


def make_arrow_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Callable:
    """Create a UDF that applies ``func`` to one Arrow batch at a time."""
    distribute_package(SparkSession.active())

    def apply(values: pa.Array) -> pa.Array:
        result = func(values)
        # Workers are reused across tasks and would otherwise hold their peak memory indefinitely.
        pa.default_memory_pool().release_unused()
        return result

    return F.arrow_udf(apply, return_type)


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_texts(
    func: Callable[[str], object], text: Column | str, return_type: str
) -> Column:
    """Apply a Python function to every value in a text column."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[i : i + _TEXTS_AT_ONCE] for i in range(0, len(texts), _TEXTS_AT_ONCE)
        )
        results = [
            pa.array(map(func, chunk.to_pylist()), arrow_type) for chunk in chunks
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return make_arrow_udf(apply, return_type)(sanitize_utf8(text))


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns in ``schema`` order."""
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(list(columns), schema=arrow_schema).to_batches()

    return df.mapInArrow(apply, schema)


def blocks_of(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``rows`` rows. The last may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator:
    """Rebatch input sorted by a numeric ``key`` into batches of about ``rows`` rows without
    splitting a group. The caller must ensure that group sizes are bounded."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_starts = run_starts(batch[key].to_numpy())
        boundaries = group_starts[run_starts(group_starts // rows)]
        for start, end in pairwise(boundaries):
            yield batch[start:end]
        remainder = batch[boundaries[-1] :] if len(boundaries) else None
    if remainder is not None:
        yield remainder


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
