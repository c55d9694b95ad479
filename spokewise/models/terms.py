"""Score models of any family that are stored in a table as additive terms on ln(1 + minutes)."""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spokewise.functions.values import typed_literal
from spokewise.models.registry import CHAMPION, alias_versions
from spokewise.operators.staging import Lookup
from spokewise.trips.features import (
    CATEGORICAL_FEATURES,
    TIME_FEATURE_CARDINALITIES,
    DISTANCE_COLUMN,
    TARGET_COLUMN,
)

_TERM_COLUMNS = [
    "term_no",
    *CATEGORICAL_FEATURES,
    "km_above",
    "km_upto",
    "weight",
    "per_km",
]


def _matches(columns) -> str:
    return " AND ".join(f"coalesce(term.{name} = {name}, true)" for name in columns)


def servable_champions(alias_history: DataFrame, model_terms: DataFrame) -> DataFrame:
    """Return ``model_name``, ``model_version`` and ``terms`` for champions with stored terms."""
    champion_terms = model_terms.join(
        alias_versions(alias_history, CHAMPION), "model_version"
    )
    terms = F.sort_array(F.collect_list(F.struct(*_TERM_COLUMNS))).alias("terms")
    return champion_terms.groupBy("model_name", "model_version").agg(terms)


def sum_of_terms() -> Column:
    """Return the prediction as the sum of the ``terms`` that match the row's features."""
    condition = (
        f"coalesce({DISTANCE_COLUMN} <= term.km_upto, true) AND coalesce({DISTANCE_COLUMN} > term.km_above, true)"
        f" AND {_matches(CATEGORICAL_FEATURES)}"
    )
    merge_expr = f"if({condition}, total + (term.weight + term.per_km * {DISTANCE_COLUMN}), total)"
    return F.expr(f"aggregate(terms, 0D, (total, term) -> {merge_expr})")


def predict_with_each_model(
    trips: DataFrame, models: DataFrame, output_col: str
) -> DataFrame:
    """Return the model name, version, actual minutes and prediction for each (trip, model) pair."""
    model_lookup = Lookup(models)
    if model_lookup.is_small and not model_lookup.is_empty:
        scored = _predict_in_batches(trips, model_lookup.table.collect(), output_col)
    else:
        scored = _join_terms_by_hour_of_week(trips, model_lookup.table).withColumn(
            output_col, sum_of_terms()
        )
    return scored.select("model_name", "model_version", TARGET_COLUMN, output_col)


def _predict_in_batches(
    trips: DataFrame, models: list[Row], output_col: str
) -> DataFrame:
    """Evaluate each term over whole Arrow batches, which is much faster than row-by-row scoring."""
    terms_by_model = [[term.asDict() for term in model.terms] for model in models]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            km = batch[DISTANCE_COLUMN].to_numpy()

            @cache
            def equality_mask(name: str, value) -> np.ndarray:
                return pc.equal(batch[name], value).to_numpy(zero_copy_only=False)

            for model_index, terms in enumerate(terms_by_model):
                predictions = np.zeros(len(km))
                for term in terms:
                    lower = -np.inf if term["km_above"] is None else term["km_above"]
                    upper = np.inf if term["km_upto"] is None else term["km_upto"]
                    mask = (km > lower) & ~(km > upper)
                    for name in CATEGORICAL_FEATURES:
                        if term[name] is not None:
                            mask &= equality_mask(name, term[name])
                    predictions += np.where(
                        mask, term["weight"] + term["per_km"] * km, 0.0
                    )
                columns = [
                    np.full(len(km), model_index, np.int32),
                    batch[TARGET_COLUMN],
                    predictions,
                ]
                yield pa.record_batch(columns, ["model_no", TARGET_COLUMN, output_col])

    def get_model_field(name: str, dtype: str) -> Column:
        return typed_literal([model[name] for model in models], f"array<{dtype}>")[
            F.col("model_no")
        ]

    scored = trips.mapInArrow(
        predict, f"model_no int, {TARGET_COLUMN} double, {output_col} double"
    )
    id_fields = {"model_name": "string", "model_version": "bigint"}
    return scored.withColumns(
        {name: get_model_field(name, dtype) for name, dtype in id_fields.items()}
    )


def _join_terms_by_hour_of_week(trips: DataFrame, models: DataFrame) -> DataFrame:
    """Join each trip to every model, with ``terms`` filtered to the trip's hour of the week."""
    for name, cardinality in TIME_FEATURE_CARDINALITIES.items():
        models = models.withColumn(
            name, F.expr(f"explode(sequence(0, {cardinality - 1}))")
        )
    matching_terms = F.expr(
        f"filter(terms, term -> {_matches(TIME_FEATURE_CARDINALITIES)})"
    )
    return Lookup(models.withColumn("terms", matching_terms)).join(
        trips, list(TIME_FEATURE_CARDINALITIES)
    )
