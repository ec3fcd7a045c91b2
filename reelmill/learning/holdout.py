"""Train/test splitting and holdout evaluation against a naive baseline."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, when

TEST_EVERY = 5

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """A test-set metric for a model and its baseline. Both are None if the test set is empty."""

    metric: str
    test_rows: int
    model: float | None
    baseline: float | None

    @classmethod
    def of(cls, predictions: DataFrame) -> Evaluation:
        """Read the evaluation that :func:`report_evaluation` attached to ``predictions``."""
        return cls(**predictions.schema["split"].metadata)


def split(is_labeled: Column, stable_id: Column) -> Column:
    """Assign labeled rows to ``test`` if ``stable_id`` is divisible by five, else to ``train``.

    Rows without a label are ``unlabeled``. Every row gets a prediction, regardless of its split.
    """
    return (
        when(~is_labeled, "unlabeled")
        .when(stable_id % TEST_EVERY == 0, "test")
        .otherwise("train")
        .alias("split")
    )


def report_evaluation(
    predictions: DataFrame, metric: str, model_score: Column, baseline_score: Column
) -> DataFrame:
    """Compute both scores on the test set, log them and store them as split column metadata."""
    result = (
        predictions.filter("split = 'test'")
        .agg(count("*"), model_score, baseline_score)
        .first()
    )
    evaluation = Evaluation(metric, *result)
    _log.info("%s on %d test rows: model %s, baseline %s", *asdict(evaluation).values())
    return predictions.withMetadata("split", asdict(evaluation))


def fraction_where(condition: Column) -> Column:
    """Build an aggregate for the fraction of rows that satisfy ``condition``."""
    return avg(when(condition, 1).otherwise(0))
