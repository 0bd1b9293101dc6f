"""Evaluation: confusion matrices, per-class and weighted metrics, AUC, regression errors.

Every metric is an aggregate over (label, prediction) counts, so the scored
rows never leave the executors; only the small count tables are combined.
Jobs that need several of them count once with :func:`outcome_counts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import global_running_sum


def _div0(num, den):
    """num / den, 0 when the denominator is 0."""
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def outcome_counts(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Rows per pair of ``label`` and ``pred`` as column ``n``, for the ``weight`` of the metrics below."""
    return df.groupBy(label, pred).agg(F.count(F.lit(1)).alias("n"))


def confusion_matrix(df: DataFrame, label: str, pred: str, weight: str | None = None) -> DataFrame:
    """(label, prediction, n) for every pair of classes seen as label or prediction, zeros included.

    Each row counts once, or as often as its column ``weight`` says. The class list is the distinct label and prediction values (a small set),
    so the k x k grid is generated from it directly.
    """
    counts = df.groupBy(F.col(label).alias("label"), F.col(pred).alias("prediction")).agg(
        F.sum(weight or F.lit(1)).alias("n"))
    classes = df.select(F.col(label).alias("c")).union(df.select(F.col(pred).alias("c"))).distinct()
    names = sorted(r.c for r in classes.collect() if r.c is not None)
    if not names:
        return counts.limit(0)
    grid = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction")) for a in names for b in names])
    spark = df.sparkSession
    cells = spark.range(1).select(F.inline(grid))
    return cells.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def per_label_metrics(df: DataFrame, label: str, pred: str, weight: str | None = None) -> DataFrame:
    """tp, fp, fn, tn, precision, recall, f1, fpr and support per class (0 when undefined)."""
    cm = confusion_matrix(df, label, pred, weight)
    total = cm.agg(F.sum("n").alias("t")).collect()[0].t or 0
    tp = cm.where(F.col("label") == F.col("prediction")).select(F.col("label").alias("c"), F.col("n").alias("tp"))
    row = cm.groupBy(F.col("label").alias("c")).agg(F.sum("n").alias("actual"))
    col = cm.groupBy(F.col("prediction").alias("c")).agg(F.sum("n").alias("predicted"))
    m = tp.join(row, "c").join(col, "c").withColumn("t", F.lit(total))
    m = m.select(F.col("c").alias("label"), F.col("tp").cast("long"), (F.col("predicted") - F.col("tp")).cast("long")
                 .alias("fp"), (F.col("actual") - F.col("tp")).cast("long").alias("fn"),
                 (F.col("t") - F.col("actual") - F.col("predicted") + F.col("tp")).cast("long").alias("tn"))
    p = _div0(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _div0(F.col("tp"), F.col("tp") + F.col("fn"))
    m = m.withColumn("precision", p).withColumn("recall", r)
    return m.select("label", "tp", "fp", "fn", "tn", "precision", "recall",
                    _div0(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")).alias("f1"),
                    _div0(F.col("fp"), F.col("fp") + F.col("tn")).alias("fpr"),
                    (F.col("tp") + F.col("fn")).alias("support"))


def multiclass_metrics(df: DataFrame, label: str, pred: str, weight: str | None = None) -> DataFrame:
    """Accuracy, error and support-weighted precision, recall, F1, TPR and FPR (one row)."""
    per = per_label_metrics(df, label, pred, weight).where(F.col("support") > 0)
    n = F.sum("support")
    return per.agg(
        (F.sum("tp") / n).alias("accuracy"),
        (F.lit(1.0) - F.sum("tp") / n).alias("error"),
        (F.sum(F.col("precision") * F.col("support")) / n).alias("weighted_precision"),
        (F.sum(F.col("recall") * F.col("support")) / n).alias("weighted_recall"),
        (F.sum(F.col("f1") * F.col("support")) / n).alias("weighted_f1"),
        (F.sum(F.col("recall") * F.col("support")) / n).alias("weighted_tpr"),
        (F.sum(F.col("fpr") * F.col("support")) / n).alias("weighted_fpr"))


def roc_auc(df: DataFrame, is_positive: str, score: str) -> DataFrame:
    """Exact area under the ROC curve with ties counted one half: (auc, n_pos, n_neg).

    Rows are first reduced to (score, positives, negatives) per distinct score;
    a distributed running sum of negatives in score order gives, for each score,
    the negatives ranked below it.
    """
    per_score = df.groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(is_positive)).alias("pos"), F.count_if(~F.col(is_positive)).alias("neg"))
    run = global_running_sum(per_score, "s", "neg", "neg_upto")
    part = run.select((F.col("pos") * (F.col("neg_upto") - F.col("neg") + F.col("neg") * 0.5)).alias("c"),
                      "pos", "neg")
    agg = part.agg(F.sum("c").alias("c"), F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return agg.select(F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                             F.col("c") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
                      F.coalesce(F.col("n_pos"), F.lit(0)).cast("long").alias("n_pos"),
                      F.coalesce(F.col("n_neg"), F.lit(0)).cast("long").alias("n_neg"))


def roc_auc_per_group(df: DataFrame, groups: list[str], is_positive: str, score: str) -> DataFrame:
    """The area of :func:`roc_auc` for every group at once: (groups..., auc, n_pos, n_neg).

    One running sum goes over all groups in turn. What earlier groups added to it is the
    same for all scores of a group, so it is taken off at the end. The area is null for a
    group that lacks positives or negatives.
    """
    per_score = df.groupBy(*groups, F.col(score).alias("s")).agg(
        F.count_if(F.col(is_positive)).alias("pos"), F.count_if(~F.col(is_positive)).alias("neg"))
    run = global_running_sum(per_score.withColumn("at", F.struct(*groups, "s")), "at", "neg", "neg_upto")
    sums = run.groupBy(*groups).agg(
        F.sum(F.col("pos") * (F.col("neg_upto") - F.col("neg") * 0.5)).alias("wins"),
        F.min(F.col("neg_upto") - F.col("neg")).alias("earlier"), F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    area = (F.col("wins") - F.col("earlier") * F.col("n_pos")) / (F.col("n_pos") * F.col("n_neg"))
    return sums.select(*groups, F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), area).alias("auc"), "n_pos", "n_neg")


def regression_metrics(df: DataFrame, label: str, pred: str) -> DataFrame:
    """n, RMSE, MSE, MAE and R² in one aggregate (R² NULL when all labels are equal)."""
    return regression_metrics_per_group(df, [], label, pred)


def regression_metrics_per_group(df: DataFrame, groups: list[str], label: str, pred: str) -> DataFrame:
    """The measures of :func:`regression_metrics` for every group, after the group's own columns."""
    err = F.col(pred) - F.col(label)
    stats = df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"), F.var_pop(label).alias("vp"))
    return stats.select(*groups, "n", F.sqrt("mse").alias("rmse"), "mse", "mae",
                        F.when(F.col("vp") > 0, F.lit(1.0) - F.col("sse") / (F.col("vp") * F.col("n"))).alias("r2"))


def detection_report(df: DataFrame, is_attack: str, prob: str, e: float) -> DataFrame:
    """Counts and rates at a threshold, attacks positive; a rate with a zero denominator is NULL."""
    flagged = F.col(prob) >= F.lit(e)
    pos = F.col(is_attack)
    c = df.agg(F.count_if(pos & flagged).alias("tp"), F.count_if(~pos & flagged).alias("fp"),
               F.count_if(~pos & ~flagged).alias("tn"), F.count_if(pos & ~flagged).alias("fn"))

    def rate(num, den):
        return F.when(den != 0, num / den)

    c = c.select("tp", "fp", "tn", "fn",
                 rate(F.col("tp") + F.col("tn"), F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("accuracy"),
                 rate(F.col("fp"), F.col("fp") + F.col("tn")).alias("false_alarm_rate"),
                 rate(F.col("tp"), F.col("tp") + F.col("fn")).alias("detection_rate"),
                 rate(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"))
    return c.withColumn("balanced_accuracy", (F.col("detection_rate") + (F.lit(1.0) - F.col("false_alarm_rate"))) / 2)
