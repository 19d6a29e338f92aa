"""Evaluation metrics as grouped aggregates.

Exact ROC AUC: with ``p`` positives and ``n`` negatives at each distinct score
and ``c`` the number of negatives at strictly lower scores,
``AUC = sum(p * (c + n / 2)) / (P * N)`` - ties count one half, no binning.
The per-score counts are combined map-side; ``c`` is a running sum computed
by range over (group, score), so no task ever holds a whole model's scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payhist import columns as C
from payhist.functions.expressions import class1_probability, two_class_cross_entropy
from payhist.operators.ordering import grouped_prefix_sums


def with_probability(df: DataFrame, logit0: str = "logit0", logit1: str = "logit1", name: str = "score") -> DataFrame:
    """Adds the softmax class-1 probability of two logits."""
    return df.withColumn(name, class1_probability(F.col(logit0), F.col(logit1)))


def label_predictions(preds: DataFrame, labelled: DataFrame, id_col: str = C.TRANSACTION_ID) -> DataFrame:
    """Predictions with the label and split of their payment.

    ``labelled`` holds ``(id, isFraud, split)``; repeated rows of one payment
    count once, and predictions of payments without a split are dropped.
    """
    one = labelled.select(id_col, C.LABEL, C.SPLIT).dropDuplicates([id_col])
    return preds.join(one, id_col, "inner")


def roc_auc(scored: DataFrame, score: str = "score", label: str = C.LABEL,
            by: Sequence[str] = ("model", C.SPLIT)) -> DataFrame:
    """Exact AUC per group: ``by..., n_pos, n_neg, auc`` (``auc`` NULL for a one-class group)."""
    by = list(by)
    y = F.col(label).cast("int")
    per_score = scored.groupBy(*by, score).agg(
        F.count_if(y == 1).alias("_p"), F.count_if(y == 0).alias("_n"))
    ranked = grouped_prefix_sums(per_score, by, [F.col(score).asc()], {"_c": F.col("_n")})
    g = ranked.groupBy(*by).agg(
        F.sum("_p").alias("n_pos"), F.sum("_n").alias("n_neg"),
        F.sum(F.col("_p").cast("double") * (F.col("_c").cast("double") + F.col("_n").cast("double") / 2.0)).alias("_u"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return g.select(*by, F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"), auc.alias("auc"))


def _placements(rows: DataFrame, by: Sequence[str], score: str, label: Column) -> DataFrame:
    """``by..., <score>, <score>_pos, <score>_neg``: for each score, the share of the other class that it places right.

    For a positive that is the share of negatives with lower scores, for a
    negative the share of positives with higher ones; equal scores count one half.
    """
    counts = rows.groupBy(*by, score).agg(F.count_if(label == 1).alias("_p"), F.count_if(label == 0).alias("_n"))
    totals = counts.groupBy(*by).agg(F.sum("_p").alias("_all_p"), F.sum("_n").alias("_all_n"))
    below = grouped_prefix_sums(counts, by, [F.col(score).asc()], {"_pb": F.col("_p"), "_nb": F.col("_n")})
    share = lambda won, tied, of: F.when(F.col(of) > 0, (won + F.col(tied) / 2.0) / F.col(of))
    return below.join(totals, list(by)).select(
        *by, score, share(F.col("_nb"), "_n", "_all_n").alias(f"{score}_pos"),
        share(F.col("_all_p") - F.col("_pb") - F.col("_p"), "_p", "_all_p").alias(f"{score}_neg"))


def auc_difference(scored: DataFrame, score: str = "score", label: str = C.LABEL, model: str = "model",
                   id_col: str = C.TRANSACTION_ID, by: Sequence[str] = (C.SPLIT,)) -> DataFrame:
    """DeLong's test for each pair of models on the rows that both scored.

    ``by..., model_a, model_b, n_pos, n_neg, auc_diff, std_error, z``, with
    ``model_a`` before ``model_b``.  A model's AUC is the mean placement of its
    positives, and how much the models' placements differ from row to row gives
    the standard error.  Undefined values are NULL.
    """
    by = list(by)
    one = scored.select(*by, id_col, model, F.col(score).alias("_s"), F.col(label).cast("int").alias("_y"))
    a = one.withColumnsRenamed({model: "model_a", "_s": "_a"})
    b = one.select(*by, id_col, F.col(model).alias("model_b"), F.col("_s").alias("_b"))
    # A row meets itself once for each pair of models.
    rows = a.join(b, [*by, id_col]).where("model_a < model_b").select(*by, "model_a", "model_b", "_a", "_b", "_y")
    pair = [*by, "model_a", "model_b"]
    placed = rows.join(_placements(rows, pair, "_a", F.col("_y")), [*pair, "_a"]).join(
        _placements(rows, pair, "_b", F.col("_y")), [*pair, "_b"])
    pos, neg = F.when(F.col("_y") == 1, F.col("_a_pos") - F.col("_b_pos")), F.when(F.col("_y") == 0, F.col("_a_neg") - F.col("_b_neg"))
    g = placed.groupBy(*pair).agg(
        F.count_if(F.col("_y") == 1).alias("n_pos"), F.count_if(F.col("_y") == 0).alias("n_neg"), F.avg(pos).alias("auc_diff"),
        F.var_samp(pos).alias("_vp"), F.var_samp(neg).alias("_vn"))
    error = F.when((F.col("n_pos") >= 2) & (F.col("n_neg") >= 2), F.sqrt(F.col("_vp") / F.col("n_pos") + F.col("_vn") / F.col("n_neg")))
    return g.withColumn("std_error", error).select(
        *pair, "n_pos", "n_neg", "auc_diff", "std_error",
        F.when(F.col("std_error") > 0, F.col("auc_diff") / F.col("std_error")).alias("z"))


def cross_entropy(df: DataFrame, logit0: str = "logit0", logit1: str = "logit1", label: str = C.LABEL,
                  by: Sequence[str] = ("model", C.SPLIT)) -> DataFrame:
    """Mean two-class cross-entropy per group, with no class weights."""
    ce = two_class_cross_entropy(F.col(logit0), F.col(logit1), F.col(label))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(ce).alias("loss"))


def threshold_metrics(scored: DataFrame, threshold: float = 0.5, score: str = "score", label: str = C.LABEL,
                      by: Sequence[str] = ("model", C.SPLIT)) -> DataFrame:
    """Confusion counts, accuracy and F1 per group; fraud is predicted when ``score > threshold``."""
    pred = F.col(score) > F.lit(float(threshold))
    y = F.col(label).cast("int") == 1
    g = scored.groupBy(*by).agg(
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn"))
    rows = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    f1_den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return g.select(
        *by, *[F.col(c).cast("bigint") for c in ("tp", "fp", "fn", "tn")],
        ((F.col("tp") + F.col("tn")).cast("double") / rows.cast("double")).alias("accuracy"),
        F.when(f1_den > 0, (2 * F.col("tp")).cast("double") / f1_den.cast("double")).alias("f1"),
    )


def tuned_threshold_metrics(scored: DataFrame, models: DataFrame, score: str = "score", label: str = C.LABEL,
                            tune_on: str = "val", report_on: str = "test") -> DataFrame:
    """One row per model: the threshold with the best F1 on one split, and what it catches on the other.

    Fraud is flagged when ``score >= threshold``.  Every score of ``tune_on`` is
    a candidate; among equal F1 the greatest wins.  Without fraud there, all
    columns but ``model`` are NULL, as is a ratio whose denominator is 0.
    """
    y = F.col(label).cast("int") == 1
    counts = scored.where(F.col(C.SPLIT).isin(tune_on, report_on)).groupBy("model", C.SPLIT, score).agg(
        F.count_if(y).alias("_p"), F.count_if(~y).alias("_n"))
    tuning = counts.where(F.col(C.SPLIT) == tune_on)
    fraud = tuning.groupBy("model").agg(F.sum("_p").alias("_all")).where("_all > 0")
    above = grouped_prefix_sums(tuning, ["model"], [F.col(score).desc()], {"_pa": F.col("_p"), "_na": F.col("_n")})
    caught = F.col("_pa") + F.col("_p")
    f1 = 2 * caught / (caught + F.col("_na") + F.col("_n") + F.col("_all"))
    best = above.join(fraud, "model").groupBy("model").agg(F.max(F.struct(f1.alias("f1"), F.col(score).alias("at"))).alias("_best"))
    best = best.select("model", F.col("_best.at").alias("threshold"), F.col("_best.f1").alias("val_f1"))
    flagged = F.col(score) >= F.col("threshold")
    found = counts.where(F.col(C.SPLIT) == report_on).join(best, "model").groupBy("model").agg(
        F.sum(F.when(flagged, F.col("_p"))).alias("tp"), F.sum(F.when(flagged, F.col("_n"))).alias("fp"),
        F.sum(F.when(~flagged, F.col("_p"))).alias("fn"), F.sum(F.when(~flagged, F.col("_n"))).alias("tn"))
    cells = {c: F.when(F.col("threshold").isNotNull(), F.coalesce(c, F.lit(0))).cast("bigint") for c in ("tp", "fp", "fn", "tn")}
    ratio = lambda part, whole: F.when(whole > 0, part / whole)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return models.join(best, "model", "left").join(found, "model", "left").withColumns(cells).select(
        "model", "threshold", "val_f1", *cells, ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def comparison_table(aucs: DataFrame, models: DataFrame, splits: Sequence[str] = ("val", "test")) -> DataFrame:
    """One row per model: its AUC on each holdout split (NULL where absent)."""
    wide = aucs.groupBy("model").agg(
        *[F.max(F.when(F.col(C.SPLIT) == s, F.col("auc"))).alias(f"{s}_auc") for s in splits])
    return models.join(wide, "model", "left").select("model", *[f"{s}_auc" for s in splits])


def epoch_loss(losses: DataFrame, by: Sequence[str] = ("run", "epoch")) -> DataFrame:
    """Per run and epoch: the unweighted mean of the non-missing batch losses, and how many there are."""
    return losses.groupBy(*by).agg(F.count("loss").alias("batches"), F.avg("loss").alias("loss"))


def masked_squared_error(pred: Column, target: Column, mask: Column) -> tuple[Column, Column]:
    """Per row: (number of masked positions, summed squared error over masked positions and all features)."""
    picked = F.size(F.filter(mask, lambda m: m))
    sq = F.zip_with(pred, target, lambda p, t: F.aggregate(
        F.zip_with(p, t, lambda a, b: (a.cast("double") - b.cast("double")) * (a.cast("double") - b.cast("double"))),
        F.lit(0.0), lambda acc, v: acc + v))
    err = F.aggregate(F.zip_with(sq, mask, lambda s, m: F.when(m, s).otherwise(F.lit(0.0))), F.lit(0.0),
                      lambda acc, v: acc + v)
    return picked, err


def masked_mse(df: DataFrame, pred: str, target: str, mask: str, n_features: int) -> DataFrame:
    """One row: masked positions and the mean squared error over them (NULL when none is masked)."""
    picked, err = masked_squared_error(F.col(pred), F.col(target), F.col(mask))
    g = df.agg(F.sum(picked).alias("masked_events"), F.sum(err).alias("_sse"))
    me = F.coalesce(F.col("masked_events"), F.lit(0)).cast("bigint")
    return g.select(me.alias("masked_events"),
                    F.when(me > 0, F.col("_sse") / (me.cast("double") * float(n_features))).alias("loss"))
