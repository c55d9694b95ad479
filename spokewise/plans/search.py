"""Grid search: fit, evaluate, save and register each trial, then mark the best as the candidate.

A search never changes the champion. Trials already in the run table are skipped, so an
interrupted search can be resumed by rerunning it with the same search group.
"""

import uuid
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial
from itertools import chain, product

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from spokewise.models import ridge
from spokewise.models.baseline import MedianModel, fit_median
from spokewise.models.boosting import BoostedModel, Histogram, histogram_of
from spokewise.models.metrics import METRICS, evaluate_models
from spokewise.models.registry import CANDIDATE, DEFAULT_MODEL, Registry, run_sort_key
from spokewise.models.ridge import RidgeModel
from spokewise.models.store import Model, save_model
from spokewise.operators.staging import cached, run_in_parallel
from spokewise.trips.features import MODEL_INPUTS, select_feature_columns
from spokewise.trips.split import Split, split_in_time

# Hyperparameter grid.
ALPHAS = (0.01, 0.1, 0.3, 1.0, 3.0, 10.0, 30.0)
MAX_TREES = (100, 300, 500)
LEARNING_RATES = (0.03, 0.1, 0.3, 0.5)

INPUT_EXAMPLES = 5


@dataclass(frozen=True)
class Trial:
    """A hyperparameter configuration. Parameters that do not apply to its model family are None."""

    family: str
    strategy: str | None = None
    alpha: float | None = None
    max_iter: int | None = None
    learning_rate: float | None = None


DEFAULT_RIDGE = Trial(RidgeModel.family, alpha=ridge.DEFAULT_ALPHA)
TRIALS = (
    Trial(MedianModel.family, strategy="median"),
    *(Trial(RidgeModel.family, alpha=alpha) for alpha in ALPHAS),
    *(
        Trial(BoostedModel.family, max_iter=n_trees, learning_rate=rate)
        for n_trees, rate in product(MAX_TREES, LEARNING_RATES)
    ),
)


def _new_search_group_id() -> str:
    return f"search-{datetime.now():%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:6]}"


def _fit_trial_group(
    trials: Sequence[Trial], split: Split, histogram: Histogram | None
) -> list[Model]:
    """Fit trials with the same model family and learning rate, reusing shared computation."""
    family = trials[0].family
    if family == MedianModel.family:
        return [fit_median(split.train)] * len(trials)
    if family == RidgeModel.family:
        moments = ridge.compute_moments(split.train)
        return [ridge.solve(moments, trial.alpha) for trial in trials]
    if family != BoostedModel.family:
        raise ValueError(f"unknown model family: {family}")
    full_ensemble = histogram.fit(
        max(trial.max_iter for trial in trials), trials[0].learning_rate
    )
    return [full_ensemble.first_trees(trial.max_iter) for trial in trials]


@dataclass(frozen=True)
class Search:
    registry: Registry
    model_name: str = DEFAULT_MODEL
    trials: Sequence[Trial] = TRIALS
    group: str = field(default_factory=_new_search_group_id)
    flow_run_id: str | None = None

    def runs(self) -> DataFrame:
        in_search = (F.col("model_name") == self.model_name) & (
            F.col("search_group") == self.group
        )
        return self.registry.runs().where(in_search)

    def unfinished(self) -> list[int]:
        finished = {run.trial for run in self.runs().select("trial").collect()}
        return [number for number in range(len(self.trials)) if number not in finished]

    def train(self, split: Split, trial_numbers: Sequence[int]) -> None:
        """Run the given trials in parallel, registering each as soon as its family finishes."""
        if not split.n_train:
            return
        first_version = self.registry.next_version()
        versions = {
            number: first_version + offset
            for offset, number in enumerate(trial_numbers)
        }
        examples = [
            row.asDict()
            for row in split.train.select(*MODEL_INPUTS).take(INPUT_EXAMPLES)
        ]
        versions_by_family = {}
        for number in trial_numbers:
            versions_by_family.setdefault(self.trials[number].family, {})[number] = (
                versions[number]
            )
        tasks = [
            partial(self._run_family, split, examples, *item)
            for item in versions_by_family.items()
        ]
        run_in_parallel(self.registry.spark, tasks)

    def _run_family(
        self, split: Split, examples: list, family: str, versions: dict[int, int]
    ) -> None:
        """Fit one family's models and evaluate them in shared scans.

        If a fit fails, the successfully fitted models are still evaluated and registered.
        """
        trials_by_rate, fitted_models = {}, {}
        for number in versions:
            trials_by_rate.setdefault(self.trials[number].learning_rate, []).append(
                number
            )

        def fit_group(histogram: Histogram | None, trial_numbers: list[int]) -> None:
            models = _fit_trial_group(
                [self.trials[number] for number in trial_numbers], split, histogram
            )
            fitted_models.update(zip(trial_numbers, models))

        try:
            is_boosted = family == BoostedModel.family
            with (
                histogram_of(split.train) if is_boosted else nullcontext()
            ) as histogram:
                fit_tasks = [
                    partial(fit_group, histogram, numbers)
                    for numbers in trials_by_rate.values()
                ]
                run_in_parallel(self.registry.spark, fit_tasks)
        finally:
            if fitted_versions := {
                n: versions[n]
                for n in chain(*trials_by_rate.values())
                if n in fitted_models
            }:
                self._register(
                    split,
                    examples,
                    fitted_versions,
                    [fitted_models[number] for number in fitted_versions],
                )

    def _register(
        self,
        split: Split,
        examples: list,
        versions: dict[int, int],
        models: list[Model],
    ) -> None:
        spark = self.registry.spark
        save_tasks = [
            partial(
                save_model, spark, self.registry.model_dir(version), model, examples
            )
            for version, model in zip(versions.values(), models)
        ]
        metrics_df, *_ = run_in_parallel(
            spark, [partial(evaluate_models, models, split.test), *save_tasks]
        )
        metrics = {row.model_no: row for row in metrics_df.collect()}
        runs = [
            self._run(*trial, split, metrics[n])
            for n, trial in enumerate(versions.items())
        ]
        self.registry.log_runs(runs)

    def _run(self, number: int, version: int, split: Split, metrics: Row) -> dict:
        params = asdict(self.trials[number])
        return {
            "model_version": version,
            "model_name": self.model_name,
            "search_group": self.group,
            "flow_run_id": self.flow_run_id,
            "trial": number,
            "model_family": params.pop("family"),
            "params": params,
            "corte_temporal": split.first_test_start,
            "n_train": split.n_train,
            "n_test": split.n_test,
            **{name: metrics[name] for name in METRICS},
        }

    def mark_candidate(self) -> DataFrame:
        """Point the candidate alias at the best run, and return one row per trial."""
        best_version = (
            self.runs().agg(F.min(run_sort_key())["model_version"]).first()[0]
        )
        if best_version is not None:
            self.registry.set_alias(self.model_name, CANDIDATE, best_version)
        return self.runs().select(
            "trial",
            "model_family",
            "params.alpha",
            "params.max_iter",
            "params.learning_rate",
            "n_train",
            "n_test",
            "corte_temporal",
            *METRICS,
            "model_version",
            F.col("model_version").eqNullSafe(best_version).alias("is_candidate"),
        )


def train_and_register(trips: DataFrame, search: Search) -> DataFrame:
    """Run the pending trials on a temporal split of the trips, then mark the candidate."""
    pending_trials = search.unfinished()
    if pending_trials:
        with cached(select_feature_columns(trips)) as features:
            search.train(split_in_time(features), pending_trials)
    return search.mark_candidate()
