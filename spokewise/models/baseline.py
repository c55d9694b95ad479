"""Baseline model that always predicts the training median."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.quantiles import quantiles
from spokewise.trips.features import TARGET_COLUMN


@dataclass(frozen=True)
class MedianModel:
    family: ClassVar[str] = "baseline_mediana"

    log_minutes: float | None

    def predict(self, trips: DataFrame, output_col: str) -> DataFrame:
        return trips.withColumn(output_col, F.lit(self.log_minutes).cast("double"))


def fit_median(train: DataFrame) -> MedianModel:
    return MedianModel(
        quantiles(train, [], F.log1p(TARGET_COLUMN), {"median": 0.5}).first().median
    )
