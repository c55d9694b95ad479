"""Encode categorical features of any cardinality. Categories are learned from training data only."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.values import typed_literal
from spokewise.operators.staging import Lookup
from spokewise.sources.tables import records_to_df
from spokewise.trips.features import CATEGORICAL_FEATURES, TIME_FEATURE_CARDINALITIES

# Spark scans map literals linearly, so larger mappings are joined as a lookup table.
MAX_INLINE_ENTRIES = 32

# Maps each categorical column to its values as strings, in ascending order.
Vocabulary = dict[str, list[str]]


def unpivot_categories(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the categorical columns into ``feature`` and ``value``, keeping ``id_cols``."""
    string_cols = [F.col(name).cast("string") for name in CATEGORICAL_FEATURES]
    return df.select(*id_cols, *string_cols).unpivot(
        list(id_cols), CATEGORICAL_FEATURES, "feature", "value"
    )


def learn_vocabulary(train: DataFrame) -> Vocabulary:
    category_rows = unpivot_categories(train).distinct().collect()
    return {
        name: sorted(
            (row.value for row in category_rows if row.feature == name),
            key=int if name in TIME_FEATURE_CARDINALITIES else str,
        )
        for name in CATEGORICAL_FEATURES
    }


def with_lookup_value(
    df: DataFrame,
    key_col: str,
    mapping: Mapping[str, object],
    value_type: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` by looking up ``key_col`` in ``mapping``. Unmatched keys get null."""
    if key_col in TIME_FEATURE_CARDINALITIES:
        values = [
            mapping.get(str(key)) for key in range(TIME_FEATURE_CARDINALITIES[key_col])
        ]
        return df.withColumn(
            output_col, typed_literal(values, f"array<{value_type}>")[F.col(key_col)]
        )
    if len(mapping) <= MAX_INLINE_ENTRIES:
        return df.withColumn(
            output_col,
            typed_literal(mapping, f"map<string,{value_type}>")[F.col(key_col)],
        )
    records = [{key_col: key, output_col: value} for key, value in mapping.items()]
    lookup_df = records_to_df(
        df.sparkSession, records, {key_col: "string", output_col: value_type}
    )
    return Lookup(lookup_df).join(df, [key_col], "left")


def with_one_hot_slots(trips: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the sparse vector size (``width``) and each feature's one-hot index (``<column>_slot``).

    Training values are indexed in ascending order, and the last index is reserved for distance.
    An unseen value gets a null index, leaving that feature's one-hot block all zeros.
    """
    offset = 0
    for name, values in vocabulary.items():
        index_by_value = {
            value: index for index, value in enumerate(values, start=offset)
        }
        trips = with_lookup_value(trips, name, index_by_value, "int", f"{name}_slot")
        offset += len(values)
    return trips.withColumn("width", F.lit(offset + 1))
