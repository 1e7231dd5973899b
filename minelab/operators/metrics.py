"""Classification and regression metrics as aggregations.

Accuracy, weighted F1 and balanced accuracy come from the four confusion counts
(one aggregation).  ROC AUC is the exact rank statistic with ties counting one
half: positives and negatives are counted per distinct score, and a distributed
prefix sum gives, for every score, the negatives ranked below it.  RMSE is a
grouped ``sqrt(avg(err²))``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minelab.operators.ranking import running_sums


def confusion_counts(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) for a binary task; all four pairs present, 0 when absent."""
    pairs = predictions.select(F.col(label).cast("int").alias("label"), F.col(prediction).cast("int").alias("prediction"))
    agg = pairs.agg(*[
        F.count_if((F.col("label") == a) & (F.col("prediction") == b)).alias(f"n{a}{b}")
        for a in (0, 1) for b in (0, 1)
    ])
    cells = F.array(*[
        F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"), F.col(f"n{a}{b}").alias("n"))
        for a in (0, 1) for b in (0, 1)
    ])
    return agg.select(F.explode(cells).alias("c")).select("c.label", "c.prediction", "c.n")


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    denom = 2 * tp + fp + fn
    return F.when(denom > 0, (2 * tp) / denom).otherwise(F.lit(0.0))


def _count_metrics(predictions: DataFrame, label: str, prediction: str) -> DataFrame:
    lab = F.col(label).cast("int")
    pre = F.col(prediction).cast("int")
    return predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((lab == 1) & (pre == 1)).alias("tp"),
        F.count_if((lab == 0) & (pre == 1)).alias("fp"),
        F.count_if((lab == 1) & (pre == 0)).alias("fn"),
        F.count_if((lab == 0) & (pre == 0)).alias("tn"),
    )


def count_metrics(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``n, accuracy, weighted_f1, hard_auc`` from the confusion counts.

    Weighted F1 averages the F1 of classes 0 and 1 (0 when precision and recall
    are both 0) weighted by class frequency; ``hard_auc`` is the AUC of the 0/1
    prediction, i.e. the mean of the two class recalls.
    """
    c = _count_metrics(predictions, label, prediction)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    pos, neg = tp + fn, tn + fp
    f1_pos = _f1(tp, fp, fn)
    f1_neg = _f1(tn, fn, fp)
    weighted = F.when(n > 0, (f1_pos * pos + f1_neg * neg) / n)
    tpr = F.when(pos > 0, tp / pos)
    tnr = F.when(neg > 0, tn / neg)
    return c.select(
        n.alias("n"),
        F.when(n > 0, (tp + tn) / n).alias("accuracy"),
        weighted.alias("weighted_f1"),
        ((tpr + tnr) / 2).alias("hard_auc"),
    )


def roc_auc(predictions: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row ``auc``: P(score of a random positive > score of a random negative), ties ½."""
    lab = F.col(label).cast("int")
    per_score = predictions.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.count_if(lab == 1).cast("double").alias("pos"), F.count_if(lab == 0).cast("double").alias("neg")
    )
    below = running_sums(per_score, "s", ["neg"], ascending=True)
    wins = below.agg(
        F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("w"),
        F.sum("pos").alias("p"),
        F.sum("neg").alias("q"),
    )
    return wins.select(F.when((F.col("p") > 0) & (F.col("q") > 0), F.col("w") / (F.col("p") * F.col("q"))).alias("auc"))


def rmse(predictions: DataFrame, by: Sequence[str] = (), label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """Root mean squared error over rows (not per-group means), with the row count ``n``."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    return predictions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse")
    )


__all__ = ["confusion_counts", "count_metrics", "roc_auc", "rmse"]
