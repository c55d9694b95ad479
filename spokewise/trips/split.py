"""Chronological train/test split: models are trained on earlier trips and tested on later ones."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spokewise.functions.clock import moment
from spokewise.operators.selection import key_at_rank
from spokewise.operators.staging import cached
from spokewise.sources.tables import records_to_df

SPLIT_ORDER = ["started_at", "ride_id"]
TRAIN_FRACTION = 0.8
CUTOFF_TOLERANCE = 0.001

_CUTOFF_SCHEMA = {
    "corte_temporal": "timestamp_ntz",
    "viajes": "bigint",
    "n_train": "bigint",
    "n_test": "bigint",
}


@dataclass(frozen=True)
class Split:
    """A train/test split of trips. Each set is a plain filter that is pushed down to the scan."""

    trips: DataFrame
    is_test: Column
    first_test_start: datetime | None
    n_train: int
    n_test: int

    @property
    def train(self) -> DataFrame:
        return self.trips.where(~self.is_test)

    @property
    def test(self) -> DataFrame:
        return self.trips.where(self.is_test)

    @property
    def facts(self) -> dict[str, Column]:
        return {
            "corte_temporal": moment(self.first_test_start),
            "n_train": F.lit(self.n_train).cast("long"),
            "n_test": F.lit(self.n_test).cast("long"),
        }

    def labelled(self) -> DataFrame:
        """Return all trips with a ``side`` column set to ``train`` or ``test``."""
        return self.trips.withColumn(
            "side", F.when(self.is_test, "test").otherwise("train")
        )

    @contextmanager
    def holding(self, columns: Sequence[str]) -> Iterator["Split"]:
        """Yield this split with only ``columns`` and ``is_test``, cached within the context."""
        with cached(
            self.trips.select(*columns, self.is_test.alias("is_test"))
        ) as cached_trips:
            yield replace(self, trips=cached_trips, is_test=F.col("is_test"))


@dataclass(frozen=True)
class _Period:
    """A time bucket: its min and max start time, its trip count and the count of earlier trips."""

    first: datetime
    last: datetime
    size: int
    earlier: int

    @property
    def holds_start(self) -> Column:
        return F.col("started_at").between(moment(self.first), moment(self.last))


class _PeriodHistogram:
    """Trip counts per period, collected as one row each, and the first test trip's ``rank``."""

    def __init__(self, trips: DataFrame, train_share: float, *period_columns: Column):
        if not 0 <= train_share < 1:
            raise ValueError("train_share must be at least 0 and below 1")
        counts = trips.groupBy(*period_columns).agg(
            F.min("started_at"), F.max("started_at"), F.count("*")
        )
        self.periods, self.total = [], 0
        for *_, min_start, max_start, n_trips in sorted(counts.collect()):
            self.periods.append(_Period(min_start, max_start, n_trips, self.total))
            self.total += n_trips
        self.rank = math.floor(Fraction(str(train_share)) * self.total)

    @property
    def period_of_cut(self) -> _Period:
        return next(p for p in self.periods if p.earlier + p.size > self.rank)

    def key_at_cut(self, keys: DataFrame) -> tuple[Row, int]:
        """Return the sort key at the cutoff rank and the number of trips strictly before it."""
        period = self.period_of_cut
        period_keys = keys.where(period.holds_start)
        key, n_before = key_at_rank(
            period_keys, period.size, self.rank - period.earlier
        )
        return key, period.earlier + n_before


def split_in_time(trips: DataFrame, train_share: float = TRAIN_FRACTION) -> Split:
    """Split exactly after the first ``train_share`` of trips, ordered by start time and ride id.

    Duplicates of the first test trip all go to the test set. To avoid a global sort, daily counts
    locate the cutoff day, and only that day's trips are searched.
    """
    return _build_split(
        trips, _PeriodHistogram(trips, train_share, F.col("started_at").cast("date"))
    )


@contextmanager
def held_split(trips: DataFrame, columns: Sequence[str]) -> Iterator[Split]:
    """Like ``split_in_time``, but cache ``started_at`` and ``columns`` within the context.

    Unless ``ride_id`` is in ``columns``, it is populated only for the cutoff day, where it is
    needed as a tiebreaker.
    """
    histogram = _PeriodHistogram(
        trips, TRAIN_FRACTION, F.col("started_at").cast("date")
    )
    if histogram.total and "ride_id" not in columns:
        trips = trips.withColumn(
            "ride_id", F.when(histogram.period_of_cut.holds_start, F.col("ride_id"))
        )
    with cached(trips.select(*dict.fromkeys([*SPLIT_ORDER, *columns]))) as cached_trips:
        yield _build_split(cached_trips, histogram)


def _build_split(trips: DataFrame, histogram: _PeriodHistogram) -> Split:
    started_at = F.col("started_at")
    if not histogram.total:
        return Split(trips, F.lit(True), None, 0, 0)
    cutoff_key, n_train = histogram.key_at_cut(trips.select(*SPLIT_ORDER))
    cutoff = moment(cutoff_key.started_at)
    is_test = (started_at > cutoff) | (
        (started_at == cutoff) & (F.col("ride_id") >= cutoff_key.ride_id)
    )
    return Split(
        trips, is_test, cutoff_key.started_at, n_train, histogram.total - n_train
    )


def approximate_cutoff(
    trips: DataFrame, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Return a cutoff time with at most 0.1% rank error, and its exact train and test counts.

    The first trip of the nearest hour is usually within tolerance, so a single scan is enough.
    Otherwise, the hour that contains the exact cutoff is searched.
    """
    started_at = F.col("started_at")
    histogram = _PeriodHistogram(
        trips, train_share, started_at.cast("date"), F.hour(started_at)
    )
    records = []
    if histogram.total:
        nearest_hour = min(
            histogram.periods, key=lambda hour: abs(hour.earlier - histogram.rank)
        )
        cutoff = nearest_hour.first
        n_train = nearest_hour.earlier
        if abs(n_train - histogram.rank) > CUTOFF_TOLERANCE * histogram.total:
            (cutoff,), n_train = histogram.key_at_cut(trips.select(started_at))
        records.append(
            dict(
                zip(
                    _CUTOFF_SCHEMA,
                    (cutoff, histogram.total, n_train, histogram.total - n_train),
                )
            )
        )
    return records_to_df(trips.sparkSession, records, _CUTOFF_SCHEMA)
