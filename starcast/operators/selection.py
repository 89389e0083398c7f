"""Model selection on training data only: k-fold cross-validation, hyperparameter search and feature elimination."""

import logging
import math
import random
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.boosting import TreeSettings
from starcast.operators.features import filter_rated
from starcast.operators.model import QUICK, RatingModel, TrainingSet
from starcast.schemas import MODEL_INPUTS, PAIR_KEY
from starcast.scratch import materialize
from starcast.session import run_concurrently

log = logging.getLogger(__name__)

N_FOLDS = 2
SEED = 2020


def with_folds(pairs: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """Assign ``fold`` by hashing the pair key, so that duplicate pairs cannot leak across folds."""
    return pairs.withColumn(
        "fold", F.pmod(F.xxhash64(F.lit(seed), *PAIR_KEY), F.lit(n_folds)).cast("int")
    )


@dataclass(frozen=True)
class Fold:
    """One held-out fold of rated rows, and the remaining folds as a training set with its own scaler."""

    held_out: DataFrame
    training: TrainingSet

    @classmethod
    def of(
        cls, df: DataFrame, fold_index: int, inputs: Sequence[str] = MODEL_INPUTS
    ) -> "Fold":
        is_held_out = F.col("fold") == fold_index
        return cls(
            df.filter(is_held_out), TrainingSet.prepare(df.filter(~is_held_out), inputs)
        )

    def rmse(self, settings: TreeSettings) -> float:
        return self.training.fit(settings).rmse(self.held_out)


def make_folds(
    features: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED
) -> list[Fold]:
    df = materialize(with_folds(filter_rated(features), n_folds, seed))
    return run_concurrently(
        features.sparkSession,
        [partial(Fold.of, df, fold_index) for fold_index in range(n_folds)],
    )


def out_of_fold_predictions(
    features: DataFrame, settings: TreeSettings, n_folds: int = N_FOLDS
) -> DataFrame:
    """Return every rated row with its ``fold`` and the ``prediction`` of a model trained on the other folds."""
    folds = make_folds(features, n_folds)
    fits = [partial(fold.training.fit, settings) for fold in folds]
    models = run_concurrently(
        features.sparkSession, fits, min(fold.training.fits_at_once for fold in folds)
    )
    return reduce(
        DataFrame.union,
        [model.predict(fold.held_out) for model, fold in zip(models, folds)],
    )


@dataclass(frozen=True)
class SearchSpace:
    """The (min, max) search range for each hyperparameter."""

    n_trees: tuple[int, int] = (16, 40)
    max_depth: tuple[int, int] = (3, 6)
    min_leaf_rows: tuple[int, int] = (10, 150)
    learning_rate: tuple[float, float] = (0.05, 0.3)
    row_share: tuple[float, float] = (0.5, 1.0)
    input_share: tuple[float, float] = (0.4, 0.9)

    def draw(
        self, n_trials: int, baseline: TreeSettings = QUICK, seed: int = SEED
    ) -> list[TreeSettings]:
        """Return ``baseline``, so that the search cannot do worse than it, followed by seeded random settings.

        Uses Latin hypercube sampling: each range has one stratum per sample, so even a few samples cover it.
        """
        rng, n_samples = random.Random(seed), n_trials - 1

        def sample_uniform(low: float, high: float) -> list[float]:
            strata = rng.sample(range(n_samples), n_samples)
            return [
                low + (high - low) * (stratum + rng.random()) / n_samples
                for stratum in strata
            ]

        def sample_integers(low: int, high: int) -> list[int]:
            return [math.floor(value) for value in sample_uniform(low, high + 1)]

        def sample_log_uniform(low: float, high: float) -> list[float]:
            return [
                math.exp(value)
                for value in sample_uniform(math.log(low), math.log(high))
            ]

        samples = {
            "n_trees": sample_integers(*self.n_trees),
            "max_depth": sample_integers(*self.max_depth),
            "min_leaf_rows": [
                round(n_rows) for n_rows in sample_log_uniform(*self.min_leaf_rows)
            ],
            "learning_rate": [
                round(rate, 4) for rate in sample_log_uniform(*self.learning_rate)
            ],
            "row_share": [
                round(fraction, 2) for fraction in sample_uniform(*self.row_share)
            ],
            "input_share": [
                round(fraction, 2) for fraction in sample_uniform(*self.input_share)
            ],
        }
        return [
            baseline,
            *[
                replace(baseline, **dict(zip(samples, sample)))
                for sample in zip(*samples.values())
            ],
        ]


@dataclass(frozen=True)
class Trial:
    settings: TreeSettings
    fold_rmse: Sequence[float]

    @property
    def mean_rmse(self) -> float:
        return fmean(self.fold_rmse)


def run_trials(
    features: DataFrame, candidates: Sequence[TreeSettings], n_folds: int = N_FOLDS
) -> list[Trial]:
    """Cross-validate all candidates on the same folds, with concurrency limited by the training set size."""
    folds = make_folds(features, n_folds)
    fits = [partial(fold.rmse, settings) for settings in candidates for fold in folds]
    errors = iter(
        run_concurrently(
            features.sparkSession,
            fits,
            min(fold.training.fits_at_once for fold in folds),
        )
    )
    return [Trial(settings, [next(errors) for _ in folds]) for settings in candidates]


@dataclass(frozen=True)
class EliminationStep:
    inputs: tuple[str, ...]
    weakest: str
    rmse: float | None


def eliminate_inputs(
    features: DataFrame,
    settings: TreeSettings,
    inputs: Sequence[str] = MODEL_INPUTS,
    n_folds: int = 4,
) -> list[EliminationStep]:
    """Run recursive feature elimination down to one feature, evaluating each step on the same held-out fold."""
    fold = Fold.of(materialize(with_folds(filter_rated(features), n_folds)), 0, inputs)
    remaining = list(inputs)
    models: list[RatingModel] = []
    dropped = []
    while remaining:
        models.append(fold.training.fit(settings, remaining))
        importances = models[-1].importances()
        dropped.append(min(remaining, key=lambda name: (importances[name], name)))
        log.info("Of %d inputs, %s is the least useful.", len(remaining), dropped[-1])
        remaining.remove(dropped[-1])
    errors = run_concurrently(
        features.sparkSession, [partial(model.rmse, fold.held_out) for model in models]
    )
    return [
        EliminationStep(model.scaler.inputs, *result)
        for model, *result in zip(models, dropped, errors)
    ]


def select_smallest_within_tolerance(
    steps: Sequence[EliminationStep], tolerance: float
) -> EliminationStep:
    """Return the step with the fewest features whose RMSE is within a relative ``tolerance`` of the best."""
    evaluated = [step for step in steps if step.rmse is not None]
    if not evaluated:
        return steps[0]
    max_rmse = min(step.rmse for step in evaluated) * (1 + tolerance)
    return min(
        (step for step in evaluated if step.rmse <= max_rmse),
        key=lambda step: len(step.inputs),
    )
