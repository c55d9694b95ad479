"""Build and write multi-table reports."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from spokewise.operators.reshape import union_by_name
from spokewise.operators.staging import run_in_parallel
from spokewise.sources.tables import write_table


@dataclass(frozen=True)
class Section:
    """A report table, defined by its builder function and key columns."""

    build: Callable[[DataFrame], DataFrame]
    keys: Sequence[str] = ()

    @property
    def name(self) -> str:
        return self.build.__name__


def _unpivot_metrics(section: Section, df: DataFrame) -> DataFrame:
    metric_structs = []
    for field in df.drop(*section.keys).schema:
        is_numeric = isinstance(field.dataType, NumericType)
        value_expr, text_expr = (
            (field.name, "NULL") if is_numeric else ("NULL", field.name)
        )
        metric_structs.append(
            f"struct('{field.name}' AS figure, double({value_expr}) AS value, string({text_expr}) AS text)"
        )
    row_key = F.concat_ws(" / ", *[F.col(key).cast("string") for key in section.keys])
    return df.select(
        F.lit(section.name).alias("section"),
        row_key.alias("item"),
        F.expr(f"inline(array({', '.join(metric_structs)}))"),
    )


def write_report(
    source_df: DataFrame, sections: Sequence[Section], out_dir: str
) -> DataFrame:
    """Build the sections in parallel and write each to a table named after the section.

    Returns all metrics in long format: ``section``, ``item`` (the concatenated row keys),
    ``figure`` (the column name), and ``value`` for numeric metrics or ``text`` for the rest.
    """

    def write_section(section: Section) -> DataFrame:
        return _unpivot_metrics(
            section, write_table(section.build(source_df), f"{out_dir}/{section.name}")
        )

    return union_by_name(
        run_in_parallel(
            source_df.sparkSession, [partial(write_section, s) for s in sections]
        )
    )
