"""Choice of a logistic model's penalty by cross-validation on given folds.

Folds come from a key, not from a random draw, so repeated rows share a fold and the
result does not depend on partitioning. Fits are independent Spark jobs; a few run at a
time, so that the tail of one does not leave the cluster idle.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.operators import metrics, models

AT_ONCE = 4
#: Close enough to the optimum that scores keep their order.
TOLERANCE = 1e-9


def holdout_area(train: DataFrame, test: DataFrame, label: str, features: str, penalty: float) -> float:
    """Exact ROC area on ``test`` of a model fitted on ``train`` with a squared penalty.

    The penalty is on the coefficients of the features as given, not on the intercept.
    """
    model = models.fit_logistic(train, label, features, regParam=penalty, standardization=False, tol=TOLERANCE, maxIter=500)
    return metrics.roc_auc(models.predict_logistic(model, test), label, "p_positive")


def cross_validated_penalties(
    train: DataFrame, test: DataFrame, label: str, features: str, fold: str, penalties: Sequence[float], at_once: int = AT_ONCE
) -> list[dict]:
    """Per penalty: ``penalty, mean_auc, min_auc`` over the folds, ``test_auc`` and ``chosen``.

    Each fold is scored by a model fitted on the other folds. A fold with one label only
    has no ROC area and is left out. The highest mean wins, ties go to the larger penalty;
    the test rows only show what each choice gives. An area that does not exist is None.
    """
    labels = {r[0]: r[1] for r in train.groupBy(fold).agg(F.count_distinct(label)).collect()}
    folds = sorted(f for f, n in labels.items() if n > 1)
    tasks = {(p, f): (train.where(F.col(fold) != f), train.where(F.col(fold) == f)) for p in penalties for f in folds}
    if test.select(label).distinct().count() > 1:
        tasks |= {(p, None): (train, test) for p in penalties}

    with ThreadPoolExecutor(at_once) as pool:
        run = inheritable_thread_target(train.sparkSession)(holdout_area)
        jobs = {key: pool.submit(run, *rows, label, features, key[0]) for key, rows in tasks.items()}
        areas = {key: job.result() for key, job in jobs.items()}
    found = []
    for p in penalties:
        own = [areas[p, f] for f in folds]
        mean = sum(own) / len(own) if own else None
        found.append({"penalty": float(p), "mean_auc": mean, "min_auc": min(own, default=None), "test_auc": areas.get((p, None))})
    best = max((r for r in found if folds), key=lambda r: (r["mean_auc"], r["penalty"]), default=None)
    return [r | {"chosen": r is best} for r in found]
