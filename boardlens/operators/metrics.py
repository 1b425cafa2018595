"""Evaluation of scored rows.

Inputs are scored rows with a 0/1 ``label`` column (default ``is_late``), a
0/1 ``prediction``, a ``risk`` in [0, 1] and, for effort, ``cycle_days`` and
``effort_days``.  Every metric is one aggregate with map-side partial
aggregation; nothing is collected row by row.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 (undefined ratios)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _cells(label: str, prediction: str) -> list:
    y, p = F.col(label), F.col(prediction)
    return [F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp")]


def confusion_matrix(scored: DataFrame, label: str = "is_late",
                     prediction: str = "prediction") -> DataFrame:
    return scored.agg(*_cells(label, prediction))


def f1_late(scored: DataFrame, label: str = "is_late", prediction: str = "prediction") -> DataFrame:
    """F1 of the late class; precision, recall and F1 are 0 when undefined."""
    cm = confusion_matrix(scored, label, prediction)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return cm.select("tp", "fp", "fn",
                     _safe_ratio(tp, tp + fp).alias("precision"),
                     _safe_ratio(tp, tp + fn).alias("recall"),
                     _safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1_late"))


def classification_report(scored: DataFrame, label: str = "is_late",
                          prediction: str = "prediction") -> DataFrame:
    """Rows '0', '1' (always both), 'accuracy', 'macro avg' and 'weighted avg'."""
    cm = confusion_matrix(scored, label, prediction)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp

    def per_class(hit, false_pos, false_neg, support):
        precision = _safe_ratio(hit, hit + false_pos)
        recall = _safe_ratio(hit, hit + false_neg)
        f1 = _safe_ratio(2 * hit, 2 * hit + false_pos + false_neg)
        return precision, recall, f1, support

    p0, r0, f0, s0 = per_class(tn, fn, fp, tn + fp)
    p1, r1, f1, s1 = per_class(tp, fp, fn, fn + tp)
    wide = cm.select(p0.alias("p0"), r0.alias("r0"), f0.alias("f0"), s0.alias("s0"),
                     p1.alias("p1"), r1.alias("r1"), f1.alias("f1"), s1.alias("s1"),
                     n.alias("n"), _safe_ratio(tn + tp, n).alias("acc"))
    c = F.col

    def weighted(a, b):
        return _safe_ratio(c(a) * c("s0") + c(b) * c("s1"), c("n"))

    rows = [
        ("0", c("p0"), c("r0"), c("f0"), c("s0")),
        ("1", c("p1"), c("r1"), c("f1"), c("s1")),
        ("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), c("acc"), c("n")),
        ("macro avg", (c("p0") + c("p1")) / 2, (c("r0") + c("r1")) / 2, (c("f0") + c("f1")) / 2,
         c("n")),
        ("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), c("n")),
    ]
    stack = F.explode(F.array(*[
        F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"),
                 f.alias("f1"), s.cast("bigint").alias("support"))
        for name, p, r, f, s in rows]))
    return wide.select(stack.alias("_r")).select("_r.*")


def exact_median(df: DataFrame, column: str, steps: int = 4096) -> float | None:
    """Median of values from 0 to 1 (mean of the middle two for an even count).

    Counts by equal steps tell where the middle is; only rows of that step are sorted.
    """
    values = df.select(F.col(column).cast("double").alias("v")).filter("v is not null")
    step = F.floor(F.col("v") * steps)
    counts = sorted(tuple(r) for r in values.groupBy(step.alias("step")).count().collect())
    n, middle = sum(c for _, c in counts), []
    for rank in {(n - 1) // 2, n // 2} if n else ():
        for at, count in counts:
            if rank < count:
                middle.append(values.filter(step == at).orderBy("v").offset(rank).first()["v"])
                break
            rank -= count
    return sum(middle) / len(middle) if middle else None


def risk_summary(scored: DataFrame, risk: str = "risk") -> DataFrame:
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(risk).alias("mean_risk"),
                      F.lit(exact_median(scored, risk)).cast("double").alias("median_risk"),
                      F.stddev_pop(risk).alias("std_risk"))


def calibration_curve(scored: DataFrame, bins: int = 5, label: str = "is_late",
                      risk: str = "risk") -> DataFrame:
    """Observed rate and mean risk per equal-width bin; a risk on an edge goes below it."""
    edges = [i / bins for i in range(1, bins)]
    bin_col = sum((F.col(risk) > F.lit(e)).cast("int") for e in edges)
    return (scored.withColumn("bin", bin_col.cast("int"))
            .groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.avg(risk).alias("mean_risk"),
                                F.avg(F.col(label).cast("double")).alias("observed_rate")))


def effort_mae(scored: DataFrame, actual: str = "cycle_days",
               predicted: str = "effort_days") -> DataFrame:
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.avg(F.abs(F.col(actual) - F.col(predicted))).alias("mae"))


def auc(scored: DataFrame, label: str = "is_late", risk: str = "risk") -> float:
    """Area under the ROC curve (a random late row outranks an on-time one; ties half).

    Uses Spark ML's distributed evaluator without down-sampling.
    """
    data = scored.select(F.col(risk).cast("double").alias("_s"),
                         F.col(label).cast("double").alias("_y"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="_s", labelCol="_y",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(data))


def auc_by(scored: DataFrame, by: str, label: str = "is_late", risk: str = "risk",
           steps: int = 4096) -> DataFrame:
    """Area under the ROC curve of each group; NULL for a group with one class.

    Each late row counts the on-time rows of lower risk and half of those of the same.  Sums by
    equal steps of the risk, from 0 to 1, carry over, so no task sorts a whole group.
    """
    values = scored.groupBy(by, F.floor(F.col(risk) * steps).alias("_step"), F.col(risk).alias("_risk")).agg(
        F.sum(label).alias("_late"), F.sum(1 - F.col(label)).alias("_fine"))
    lower_steps = Window.partitionBy(by).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    carried = values.groupBy(by, "_step").agg(F.sum("_fine").alias("_fine")).select(
        by, "_step", F.coalesce(F.sum("_fine").over(lower_steps), F.lit(0)).alias("_carried"))
    same_step = Window.partitionBy(by, "_step").orderBy("_risk")
    below = F.col("_carried") + F.col("_until") - F.col("_fine") / 2
    return (values.withColumn("_until", F.sum("_fine").over(same_step)).join(carried, [by, "_step"])
            .groupBy(by).agg(F.try_divide(F.sum(F.col("_late") * below),
                                          F.sum("_late") * F.sum("_fine")).alias("auc")))


def late_quality(scored: DataFrame, by: str, *more: Column) -> DataFrame:
    """Rows, late rows, AUC, accuracy, F1 of the late class and mean risk of each group.

    A risk above 0.5 counts as late.  ``more`` are further aggregates.
    """
    late, found = F.col("is_late") == 1, F.col("risk") > 0.5
    counts = scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).alias("n_late"),
        F.avg((late == found).cast("double")).alias("accuracy"),
        _safe_ratio(2 * F.count_if(late & found), F.count_if(late) + F.count_if(found)).alias("f1_late"),
        F.avg("risk").alias("mean_risk"), *more)
    return counts.join(auc_by(scored, by), by)
