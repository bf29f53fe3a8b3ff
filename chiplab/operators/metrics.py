"""Evaluation of chip classifiers: predictions, confusion, reports, curves, votes.

Every step keeps an ``experiment`` column so all experiments are evaluated in
one pass. Reports and confusion matrices are computed from the small
(true, predicted) pair-count table, never from rows on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chiplab.functions import logits as L
from chiplab.operators.curves import ascending_running_mean, descending_totals
from chiplab.operators.ranking import rank_by_key_within

EXP = "experiment"


def scored(chip_scores: DataFrame, experiments: DataFrame) -> DataFrame:
    """Scores with non-null logits of known experiments, with their target and classes."""
    # Spark broadcasts the experiments while they are small, and splits the scores of a hot one otherwise.
    config = experiments.select(EXP, "pred_col", "class_names")
    return chip_scores.where(F.col("logits").isNotNull()).join(config, EXP)


def predicted_class(chip_scores: DataFrame, experiments: DataFrame) -> DataFrame:
    """Predicted index and class name of each scored chip; null name for an unknown experiment."""
    config = experiments.select(EXP, "class_names")
    rows = chip_scores.where(F.col("logits").isNotNull()).join(config, EXP, "left")
    pred_id = L.argmax(F.col("logits"))
    return rows.select("score_id", EXP, "path", pred_id.alias("pred_id"),
                       F.try_element_at(F.col("class_names"), pred_id + 1).alias("predicted"))


def softmax_probabilities(chip_scores: DataFrame) -> DataFrame:
    return (chip_scores.where(F.col("logits").isNotNull())
            .select("score_id", EXP, "path", L.softmax(F.col("logits")).alias("probs")))


def labelled_scores(scores: DataFrame, partition: DataFrame, split: str | None = None) -> DataFrame:
    """Scores joined to split-table rows of their experiment's target on the chip path.

    ``partition`` carries ``pred_col`` (the target it was built for). One row per
    (score, table row) whose label is one of the experiment's classes.
    """
    part = partition if split is None else partition.where(F.col("split") == split)
    part = part.select(F.col("file_path"), F.col("pred_col").alias("_target"), "label", "split")
    joined = scores.join(part, (scores["path"] == part["file_path"]) & (scores["pred_col"] == part["_target"]))
    return (joined.where(F.array_contains(F.col("class_names"), F.col("label")))
            .withColumn("label_id", (F.array_position(F.col("class_names"), F.col("label")) - 1).cast("int"))
            .drop("file_path", "_target"))


def prediction_rows(labelled: DataFrame) -> DataFrame:
    """true, predicted and probabilities per labelled score row."""
    z = F.col("logits")
    return labelled.select(
        EXP, "score_id", "path", F.col("label").alias("true"),
        F.element_at(F.col("class_names"), L.argmax(z) + 1).alias("predicted"),
        L.softmax(z).alias("probs"), "class_names")


def cross_entropy_rows(labelled: DataFrame) -> DataFrame:
    z = F.col("logits")
    return labelled.select("score_id", EXP, "split", "label_id",
                           L.cross_entropy(z, F.col("label_id")).alias("loss"),
                           (L.argmax(z) == F.col("label_id")).alias("correct"))


def pair_counts(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy(EXP, "true", "predicted").agg(F.count(F.lit(1)).alias("n"))


def confusion_matrix(predictions: DataFrame, experiments: DataFrame) -> DataFrame:
    """Dense counts over all (true, predicted) pairs of each given experiment's classes; 0 where none was predicted."""
    classes = experiments.select(EXP, "class_names")
    pairs = classes.select(EXP, F.explode("class_names").alias("true_class"), "class_names") \
        .select(EXP, "true_class", F.explode("class_names").alias("predicted_class"))
    counts = pair_counts(predictions).select(EXP, F.col("true").alias("true_class"),
                                             F.col("predicted").alias("predicted_class"), "n")
    return (pairs.join(counts, [EXP, "true_class", "predicted_class"], "left")
            .select(EXP, "true_class", "predicted_class", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def _safe_div(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def classification_report(predictions: DataFrame) -> DataFrame:
    """Per class precision, recall, F1 and support, then accuracy, macro and weighted averages.

    Classes are the union of true and predicted values; a zero denominator gives 0.
    """
    pairs = pair_counts(predictions)
    by_true = pairs.groupBy(EXP, F.col("true").alias("name")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("true") == F.col("predicted"), F.col("n"))).alias("tp"))
    by_pred = pairs.groupBy(EXP, F.col("predicted").alias("name")).agg(F.sum("n").alias("n_pred"))
    per = by_true.join(by_pred, [EXP, "name"], "full_outer").select(
        EXP, "name", F.coalesce("support", F.lit(0)).alias("support"),
        F.coalesce("tp", F.lit(0)).alias("tp"), F.coalesce("n_pred", F.lit(0)).alias("n_pred"))
    p = _safe_div(F.col("tp"), F.col("n_pred"))
    r = _safe_div(F.col("tp"), F.col("support"))
    per = per.select(EXP, "name", p.alias("precision"), r.alias("recall"), "support", "tp")
    per = per.withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"),
                                         F.col("precision") + F.col("recall")))
    totals = per.groupBy(EXP).agg(
        F.sum("support").alias("rows"), F.sum("tp").alias("correct"),
        F.avg("precision").alias("m_p"), F.avg("recall").alias("m_r"), F.avg("f1").alias("m_f1"),
        F.sum(F.col("precision") * F.col("support")).alias("w_p"),
        F.sum(F.col("recall") * F.col("support")).alias("w_r"),
        F.sum(F.col("f1") * F.col("support")).alias("w_f1"))
    acc = (F.col("correct") / F.col("rows"))
    rows = F.col("rows").cast("double")
    summary = totals.select(EXP, F.inline(F.array(
        F.struct(F.lit("accuracy").alias("name"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), acc.alias("support")),
        F.struct(F.lit("macro avg").alias("name"), F.col("m_p").alias("precision"), F.col("m_r").alias("recall"),
                 F.col("m_f1").alias("f1"), rows.alias("support")),
        F.struct(F.lit("weighted avg").alias("name"), (F.col("w_p") / rows).alias("precision"),
                 (F.col("w_r") / rows).alias("recall"), (F.col("w_f1") / rows).alias("f1"),
                 rows.alias("support")))))
    classes = per.select(EXP, "name", "precision", "recall", "f1", F.col("support").cast("double"))
    return classes.unionByName(summary)


def one_vs_rest(predictions: DataFrame) -> DataFrame:
    """One (class, probability, is-positive) row per prediction row and class."""
    exploded = predictions.select(EXP, "score_id", "true", "class_names", F.posexplode("probs").alias("pos", "score"))
    cls = F.element_at(F.col("class_names"), F.col("pos") + 1)
    return exploded.select(EXP, F.col("score_id").alias("row_id"), cls.alias("class"), "score",
                           (F.col("true") == cls).alias("is_positive"))


def _score_totals(ovr: DataFrame):
    per_score = ovr.groupBy(EXP, "class", "score").agg(
        F.sum(F.col("is_positive").cast("long")).alias("pos"),
        F.sum((~F.col("is_positive")).cast("long")).alias("neg"))
    class_totals = per_score.groupBy(EXP, "class").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N_neg"))
    # class_totals has one row per (experiment, class).
    totals = descending_totals(per_score, [EXP, "class"], "score", ["pos", "neg"])
    return totals.join(F.broadcast(class_totals), [EXP, "class"])


def roc_curve(ovr: DataFrame) -> DataFrame:
    """ROC points per class thinned to the curve's corners; thresholds <= 1."""
    t = _score_totals(ovr)
    keep = (F.col("is_first") | F.col("is_last") | (F.col("next_pos") != F.col("pos"))
            | (F.col("next_neg") != F.col("neg")))
    return (t.where(keep & (F.col("score") <= 1))
            .select(EXP, "class", F.col("score").alias("threshold"),
                    F.when(F.col("N_neg") > 0, F.col("cum_neg") / F.col("N_neg")).alias("fpr"),
                    F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("tpr")))


def precision_recall_curve(ovr: DataFrame) -> DataFrame:
    """Precision and recall per class down to the first threshold reaching full recall,
    plus the (precision 1, recall 0) end point with a null threshold."""
    t = _score_totals(ovr).where(F.col("P") > 0)
    points = (t.where(F.col("cum_pos") - F.col("pos") < F.col("P"))
              .select(EXP, "class", F.col("score").alias("threshold"),
                      (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
                      (F.col("cum_pos") / F.col("P")).alias("recall")))
    ends = (t.select(EXP, "class").distinct()
            .select(EXP, "class", F.lit(None).cast("double").alias("threshold"),
                    F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall")))
    return points.unionByName(ends)


def batch_means(ce: DataFrame, batch_size, order_key: str = "score_id") -> DataFrame:
    """Rows per split ordered by ``order_key`` and cut into batches; per-batch means.

    ``batch_size`` is an int or a column name holding it.
    """
    ranked = rank_by_key_within(ce, [EXP, "split"], order_key, ["label_id", "loss"], "_pos")
    b = F.col(batch_size) if isinstance(batch_size, str) else F.lit(batch_size)
    with_batch = ranked.withColumn("batch_id", F.floor((F.col("_pos") - 1) / b).cast("bigint"))
    return with_batch.groupBy(EXP, "split", "batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("loss").alias("loss_sum"),
        F.sum(F.col("correct").cast("double")).alias("acc_sum"),
        F.avg("loss").alias("batch_loss"), F.avg(F.col("correct").cast("double")).alias("batch_acc"))


def epoch_metrics(batches: DataFrame) -> DataFrame:
    """Per split: means over rows and unweighted means of batch means."""
    return batches.groupBy(EXP, "split").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        (F.sum("loss_sum") / F.sum("n")).alias("loss_by_row"),
        (F.sum("acc_sum") / F.sum("n")).alias("acc_by_row"),
        F.avg("batch_loss").alias("loss_by_batch"), F.avg("batch_acc").alias("acc_by_batch"))


def running_metrics(batches: DataFrame) -> DataFrame:
    """Running mean of batch-mean loss and accuracy after each batch."""
    out = ascending_running_mean(batches, [EXP, "split"], "batch_id", ["batch_loss", "batch_acc"])
    return out.select(EXP, "split", "batch_id", F.col("running_batch_loss").alias("running_loss"),
                      F.col("running_batch_acc").alias("running_acc"))


def vote(rows: DataFrame) -> DataFrame:
    """Most frequent predicted class of the chips (experiment, oid, predicted) of each polygon, ties to the smallest name.

    Counting (polygon, class) pairs first lets Spark combine map-side, so a
    polygon holding a large share of all chips never reaches one task whole.
    """
    rows = rows.where(F.col("predicted").isNotNull() & F.col("oid").isNotNull())
    per_class = rows.groupBy(EXP, "oid", "predicted").agg(F.count(F.lit(1)).alias("n"))
    return per_class.groupBy(EXP, "oid").agg(
        F.min_by("predicted", F.struct((-F.col("n")).alias("neg_n"), F.col("predicted").alias("name"))).alias("predicted"),
        F.sum("n").cast("bigint").alias("n_chips"))


def majority_vote(predicted: DataFrame, catalog: DataFrame) -> DataFrame:
    """The vote of each polygon's chips, whose polygon is looked up by path in the chip catalog."""
    return vote(predicted.join(catalog.select(F.col("file_path").alias("path"), "oid"), "path"))


def ground_truth_rows(transects: DataFrame, target: str) -> DataFrame:
    """Raw, uncleaned target values of survey records with a polygon id."""
    return (transects.where(F.col("draw").isNotNull() & F.col(target).isNotNull())
            .select(F.col("draw").cast("bigint").alias("oid"), F.col(target).alias("ground_truth")))


def prediction_map(votes: DataFrame, draws: DataFrame, truth: DataFrame) -> DataFrame:
    """Voted polygons with stratum, geometry and each raw survey answer (null when none)."""
    polygons = draws.select(F.col("objectid").alias("oid"), F.col("k").cast("int").alias("k"), "geometry")
    return (votes.join(polygons, "oid", "left").join(truth, "oid", "left")
            .select("oid", "k", "geometry", "predicted", "ground_truth"))
