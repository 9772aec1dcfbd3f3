"""Classification metrics as DataFrame aggregates.

Every metric starts from a confusion table (one partial/final aggregate over the
prediction rows, so the shuffle carries only one row per group, actual and predicted
label per task), and everything after it works on that small table. The area under
the ROC curve is exact and distributed: scores are first combined per distinct value,
then ranked inside score buckets, so no task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROC_BUCKETS = 1024


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def confusion_matrix(pairs: DataFrame, group_cols: list[str], actual_col: str = "actual", predicted_col: str = "predicted") -> DataFrame:
    """``group..., actual, predicted, pairs`` for every combination that occurs."""
    return pairs.groupBy(*group_cols, F.col(actual_col).alias("actual"), F.col(predicted_col).alias("predicted")).agg(
        F.count(F.lit(1)).alias("pairs")
    )


def class_counts(confusion: DataFrame, group_cols: list[str]) -> DataFrame:
    """``group..., label, support, true_positives, predicted_total`` from a confusion table.

    A label appears when it occurs as an actual or a predicted label of the group.
    """
    as_actual = F.struct(
        F.col("actual").alias("label"),
        F.col("pairs").alias("support"),
        F.when(F.col("actual") == F.col("predicted"), F.col("pairs")).otherwise(F.lit(0)).alias("tp"),
        F.lit(0).cast("bigint").alias("pred"),
    )
    as_predicted = F.struct(
        F.col("predicted").alias("label"),
        F.lit(0).cast("bigint").alias("support"),
        F.lit(0).cast("bigint").alias("tp"),
        F.col("pairs").alias("pred"),
    )
    roles = confusion.select(*group_cols, F.explode(F.array(as_actual, as_predicted)).alias("r"))
    return roles.groupBy(*group_cols, F.col("r.label").alias("label")).agg(
        F.sum("r.support").cast("bigint").alias("support"),
        F.sum("r.tp").cast("bigint").alias("true_positives"),
        F.sum("r.pred").cast("bigint").alias("predicted_total"),
    )


def per_class_metrics(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Precision, recall and F1 per label (0 where a denominator is 0)."""
    p = _ratio(F.col("true_positives"), F.col("predicted_total"))
    r = _ratio(F.col("true_positives"), F.col("support"))
    with_pr = counts.select(*group_cols, "label", "support", p.alias("precision"), r.alias("recall"))
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    return with_pr.withColumn("f1", f1)


def weighted_metrics(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """``group..., n, weighted_precision, weighted_recall, weighted_f1`` (support-weighted).

    Weighted F1 is the support-weighted mean of per-label F1, not the harmonic mean
    of the weighted precision and recall. Groups with no rows are absent.
    """
    per_class = per_class_metrics(counts, group_cols)
    agg = per_class.groupBy(*group_cols).agg(
        F.sum("support").alias("n"),
        F.sum(F.col("support") * F.col("precision")).alias("_p"),
        F.sum(F.col("support") * F.col("recall")).alias("_r"),
        F.sum(F.col("support") * F.col("f1")).alias("_f"),
    )
    return agg.where(F.col("n") > 0).select(
        *group_cols,
        F.col("n").cast("bigint").alias("n"),
        (F.col("_p") / F.col("n")).alias("weighted_precision"),
        (F.col("_r") / F.col("n")).alias("weighted_recall"),
        (F.col("_f") / F.col("n")).alias("weighted_f1"),
    )


def evaluate_pairs(pairs: DataFrame, group_cols: list[str], actual_col: str, predicted_col: str) -> DataFrame:
    """Weighted precision, recall and F1 of (actual, predicted) pairs per group."""
    return weighted_metrics(class_counts(confusion_matrix(pairs, group_cols, actual_col, predicted_col), group_cols), group_cols)


def accuracy(pairs: DataFrame, group_cols: list[str], actual_col: str = "actual", predicted_col: str = "predicted") -> DataFrame:
    """``group..., counted, correct, accuracy``."""
    return pairs.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("counted"),
        F.sum(F.when(F.col(actual_col) == F.col(predicted_col), 1).otherwise(0)).cast("bigint").alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("counted"))


def _score_counts(scored: DataFrame, group_cols: list[str], score_col: str, positive_col: str) -> DataFrame:
    rows = scored.where(F.col(score_col).isNotNull() & F.col(positive_col).isNotNull())
    is_pos = F.col(positive_col).cast("boolean")
    return rows.groupBy(*group_cols, F.col(score_col).cast("double").alias("score")).agg(
        F.sum(F.when(is_pos, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(is_pos, 0).otherwise(1)).cast("bigint").alias("neg"),
    )


def _beside_groups(rows: DataFrame, per_group: DataFrame, group_cols: list[str]) -> DataFrame:
    return rows.join(per_group, group_cols) if group_cols else rows.crossJoin(per_group)


def _edges_passed(n_edges: int) -> Column:
    """How many of the sorted ``_edges``, ``n_edges`` at most, lie below ``score``, by binary search."""
    strides = F.array(*[F.lit(1 << bit) for bit in reversed(range(n_edges.bit_length()))])

    def advance(passed: Column, stride: Column) -> Column:
        return F.when(F.get("_edges", passed + stride - 1) < F.col("score"), passed + stride).otherwise(passed)

    return F.aggregate(strides, F.lit(0), advance)


def _with_bucket(per_score: DataFrame, group_cols: list[str], buckets: int) -> DataFrame:
    """Add ``bucket``: ranges of scores that hold about equally many different ones, whatever their spread."""
    parts = [i / buckets for i in range(1, buckets)]
    edges = per_score.groupBy(*group_cols).agg(F.percentile_approx("score", parts, 10_000).alias("_edges"))
    joined = _beside_groups(per_score, edges, group_cols)
    return joined.withColumn("bucket", _edges_passed(len(parts))).drop("_edges")


def _auc_from_below(contrib: DataFrame, group_cols: list[str]) -> DataFrame:
    agg = contrib.groupBy(*group_cols).agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum("_c").alias("_c"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_c") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return agg.select(*group_cols, "positives", "negatives", auc.alias("area_under_roc"))


def area_under_roc(scored: DataFrame, group_cols: list[str], score_col: str = "score", positive_col: str = "is_positive", buckets: int = ROC_BUCKETS) -> DataFrame:
    """Exact area under the ROC curve per group: the share of (positive, negative) pairs
    in which the positive has the higher score, ties counting one half.

    Rows with a null score or class are ignored; the area is null when a group lacks
    positives or negatives.
    """
    per_score = _with_bucket(_score_counts(scored, group_cols, score_col, positive_col), group_cols, buckets)
    per_bucket = per_score.groupBy(*group_cols, "bucket").agg(F.sum("neg").alias("_bneg"))
    before_bucket = per_bucket.withColumn(
        "_neg_before_bucket",
        F.coalesce(
            F.sum("_bneg").over(Window.partitionBy(*group_cols).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_bneg")
    inside = per_score.withColumn(
        "_neg_before_inside",
        F.coalesce(
            F.sum("neg").over(
                Window.partitionBy(*group_cols, "bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    joined = inside.join(before_bucket, [*group_cols, "bucket"])
    contrib = joined.withColumn(
        "_c", F.col("pos") * (F.col("_neg_before_bucket") + F.col("_neg_before_inside") + 0.5 * F.col("neg"))
    )
    return _auc_from_below(contrib, group_cols)


def counts_from_above(per_score: DataFrame, group_cols: list[str], counts: list[str], buckets: int = ROC_BUCKETS) -> DataFrame:
    """Replace the ``counts`` of each score by their totals over all scores of its group that are at least as high.

    Scores are summed inside buckets, and buckets among each other, so no task sorts a whole group.
    """
    placed = _with_bucket(per_score, group_cols, buckets)
    higher = Window.partitionBy(*group_cols).orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*group_cols, "bucket").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    above = placed.groupBy(*group_cols, "bucket").agg(*[F.sum(c).alias(c) for c in counts])
    above = above.select(*group_cols, "bucket", *[F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(f"_{c}_above") for c in counts])
    placed = placed.select(*group_cols, "bucket", "score", *[F.sum(c).over(inside).alias(c) for c in counts])
    totals = [(F.col(c) + F.col(f"_{c}_above")).alias(c) for c in counts]
    return placed.join(above, [*group_cols, "bucket"]).select(*group_cols, "score", *totals)


def approx_area_under_roc(scored: DataFrame, group_cols: list[str], score_col: str = "score", positive_col: str = "is_positive", bins: int = 1000) -> DataFrame:
    """Area under the ROC curve with scores grouped into at most ``bins`` bins.

    Quantiles of a group's scores are its edges, so crowded scores are told apart as well as
    scattered ones. Each edge is a bin of its own, which holds true ties only, and so is each gap
    between edges, whose few scores count as tied. Rows are binned directly: one aggregate reduces
    each group to at most ``bins`` rows.
    """
    rows = scored.where(F.col(score_col).isNotNull() & F.col(positive_col).isNotNull())
    rows = rows.select(*group_cols, F.col(score_col).cast("double").alias("score"), F.col(positive_col).cast("int").alias("pos"))
    n_edges = max(1, (bins - 1) // 2)
    parts = [i / (n_edges + 1) for i in range(1, n_edges + 1)]
    edges = rows.groupBy(*group_cols).agg(F.array_distinct(F.percentile_approx("score", parts, 10_000)).alias("_edges"))
    binned = _beside_groups(rows, edges, group_cols).withColumn("_passed", _edges_passed(n_edges))
    on_edge = F.coalesce(F.get("_edges", F.col("_passed")) == F.col("score"), F.lit(False))
    binned = binned.select(*group_cols, "pos", (2 * F.col("_passed") + on_edge.cast("int")).alias("bucket"))
    per_bin = binned.groupBy(*group_cols, "bucket").agg(F.sum("pos").alias("pos"), F.sum(1 - F.col("pos")).alias("neg"))
    below = F.coalesce(
        F.sum("neg").over(Window.partitionBy(*group_cols).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    contrib = per_bin.withColumn("_c", F.col("pos") * (below + 0.5 * F.col("neg")))
    return _auc_from_below(contrib, group_cols)
