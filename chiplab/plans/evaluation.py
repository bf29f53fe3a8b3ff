"""Jobs that evaluate stored chip scores: predictions, losses, reports, curves, votes, maps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chiplab.functions.logits import kl_divergence
from chiplab.operators import catalog, labels, metrics
from chiplab.plans import common
from chiplab.plans.labelling import CHIP_CATALOG_CTE, PARTITION_TABLE_CTE
from chiplab.session import new_output_dir
from chiplab.sources import geojson, reports
from chiplab.sources.tables import Tables

EXP = metrics.EXP

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). "One experiment" queries use the first experiment by
# name; targets other than dom_overstory are not covered by these statements.

SOFTMAX_PROBABILITIES_SQL = """
SELECT score_id, experiment, path,
  list_transform(logits, lambda x: exp(x - list_max(logits))
                 / list_sum(list_transform(logits, lambda y: exp(y - list_max(logits))))) AS probs
FROM chip_scores WHERE logits IS NOT NULL"""

PREDICTED_CLASS_SQL = """
SELECT s.score_id, s.experiment, s.path, CAST(list_position(s.logits, list_max(s.logits)) - 1 AS INTEGER) AS pred_id,
       e.class_names[list_position(s.logits, list_max(s.logits))] AS predicted
FROM chip_scores s LEFT JOIN experiments e USING (experiment) WHERE s.logits IS NOT NULL"""

_LSE = "(list_max(s.logits) + ln(list_sum(list_transform(s.logits, lambda x: exp(x - list_max(s.logits))))))"

CROSS_ENTROPY_CTE = PARTITION_TABLE_CTE + f""",
ce_rows AS (
  SELECT s.score_id, s.experiment, p.split, CAST(list_position(e.class_names, p.label) - 1 AS INTEGER) AS label_id,
         {_LSE} - s.logits[list_position(e.class_names, p.label)] AS loss,
         list_position(s.logits, list_max(s.logits)) = list_position(e.class_names, p.label) AS correct
  FROM chip_scores s JOIN experiments e USING (experiment)
  JOIN partition_table p ON s.path = p.file_path
  WHERE s.logits IS NOT NULL AND e.pred_col = 'dom_overstory' AND list_contains(e.class_names, p.label))"""

CROSS_ENTROPY_LOSS_SQL = "WITH" + CROSS_ENTROPY_CTE + "\nSELECT score_id, experiment, split, label_id, loss FROM ce_rows"

KL_DIVERGENCE_LOSS_SQL = "WITH" + PARTITION_TABLE_CTE + f""",
kl_counts AS (
  SELECT e.experiment, l.draw AS oid, list_position(e.class_names, l.label) AS pos, count(*) AS n
  FROM survey_labels l, experiments e
  WHERE e.pred_col = 'dom_overstory' AND list_contains(e.class_names, l.label) GROUP BY ALL),
kl_totals AS (SELECT experiment, oid, sum(n) AS total FROM kl_counts GROUP BY ALL),
kl_terms AS (
  SELECT s.score_id, s.experiment, t.n / tt.total AS tc, s.logits[t.pos] - {_LSE} AS logp
  FROM chip_scores s JOIN chip_catalog c ON s.path = c.file_path
  JOIN kl_counts t ON t.experiment = s.experiment AND t.oid = c.oid
  JOIN kl_totals tt ON tt.experiment = s.experiment AND tt.oid = c.oid
  WHERE s.logits IS NOT NULL)
SELECT score_id, experiment, sum(tc * (ln(tc) - logp)) AS kl FROM kl_terms GROUP BY ALL"""

PREDICTIONS_CTE = PARTITION_TABLE_CTE + """,
exp AS (SELECT * FROM experiments WHERE experiment = (SELECT min(experiment) FROM experiments)),
pred AS (
  SELECT s.score_id, s.path, p.label AS "true",
         e.class_names[list_position(s.logits, list_max(s.logits))] AS predicted,
         list_transform(s.logits, lambda x: exp(x - list_max(s.logits))
                        / list_sum(list_transform(s.logits, lambda y: exp(y - list_max(s.logits))))) AS probs,
         e.class_names
  FROM chip_scores s JOIN exp e USING (experiment) JOIN partition_table p ON s.path = p.file_path
  WHERE s.logits IS NOT NULL AND p.split = 'test' AND list_contains(e.class_names, p.label)),
ovr_base AS (SELECT score_id, "true", class_names, probs, unnest(generate_series(1, len(class_names))) AS i FROM pred),
ovr AS (SELECT score_id AS row_id, class_names[i] AS class, probs[i] AS score, "true" = class_names[i] AS is_positive
        FROM ovr_base),
per_score AS (SELECT class, score, sum(is_positive::INT) AS pos, sum((NOT is_positive)::INT) AS neg
              FROM ovr GROUP BY class, score),
cum AS (
  SELECT class, score, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY class) AS npos, sum(neg) OVER (PARTITION BY class) AS nneg,
         row_number() OVER (PARTITION BY class ORDER BY score DESC) AS rn, count(*) OVER (PARTITION BY class) AS cnt
  FROM per_score WINDOW w AS (PARTITION BY class ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
cum2 AS (
  SELECT *, lag(tp) OVER o AS tp_prev, lead(tp) OVER o AS tp_next, lag(fp) OVER o AS fp_prev, lead(fp) OVER o AS fp_next
  FROM cum WINDOW o AS (PARTITION BY class ORDER BY score DESC))"""

PREDICTION_TABLE_SQL = "WITH" + PREDICTIONS_CTE + """
SELECT score_id, path, "true", predicted, probs FROM pred"""

CONFUSION_MATRIX_SQL = "WITH" + PREDICTIONS_CTE + """,
classes AS (SELECT unnest(class_names) AS c FROM exp)
SELECT a.c AS true_class, b.c AS predicted_class, count(p.score_id) AS n
FROM classes a CROSS JOIN classes b LEFT JOIN pred p ON p."true" = a.c AND p.predicted = b.c
GROUP BY a.c, b.c"""


def _report_sql(pred: str, group: str) -> str:
    """Classification report over a CTE ``pred`` with a grouping column ``group`` (may be a constant)."""
    return f"""
names AS (SELECT DISTINCT {group} AS g, name FROM (
            SELECT {group}, "true" AS name FROM {pred} UNION ALL SELECT {group}, predicted FROM {pred})),
per AS (
  SELECT n.g, n.name,
    (SELECT count(*) FROM {pred} p WHERE {group} = n.g AND p."true" = n.name AND p.predicted = n.name) AS tp,
    (SELECT count(*) FROM {pred} p WHERE {group} = n.g AND p.predicted = n.name) AS npred,
    (SELECT count(*) FROM {pred} p WHERE {group} = n.g AND p."true" = n.name) AS support
  FROM names n),
per2 AS (
  SELECT g, name, support, tp,
         CASE WHEN npred = 0 THEN 0.0 ELSE tp / npred END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM per),
per3 AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
         FROM per2),
tot AS (SELECT g, sum(support) AS total, sum(tp) AS correct FROM per3 GROUP BY g),
report AS (
  SELECT g, name, precision, recall, f1, CAST(support AS DOUBLE) AS support FROM per3
  UNION ALL SELECT g, 'accuracy', correct / total, correct / total, correct / total, correct / total FROM tot
  UNION ALL SELECT p.g, 'macro avg', avg(precision), avg(recall), avg(f1), any_value(t.total)
            FROM per3 p JOIN tot t USING (g) GROUP BY p.g
  UNION ALL SELECT p.g, 'weighted avg', sum(precision * support) / any_value(t.total),
            sum(recall * support) / any_value(t.total), sum(f1 * support) / any_value(t.total), any_value(t.total)
            FROM per3 p JOIN tot t USING (g) GROUP BY p.g)"""


CLASSIFICATION_REPORT_SQL = "WITH" + PREDICTIONS_CTE + ",\nnamed AS (SELECT 0 AS grp0, * FROM pred)," + _report_sql(
    "named", "grp0") + "\nSELECT name, precision, recall, f1, support FROM report"

ONE_VS_REST_SCORES_SQL = "WITH" + PREDICTIONS_CTE + "\nSELECT row_id, class, score, is_positive FROM ovr"

ROC_CURVE_SQL = "WITH" + PREDICTIONS_CTE + """
SELECT class, score AS threshold, CASE WHEN nneg > 0 THEN fp / nneg END AS fpr, CASE WHEN npos > 0 THEN tp / npos END AS tpr
FROM cum2
WHERE (rn = 1 OR rn = cnt OR tp_next - 2 * tp + tp_prev <> 0 OR fp_next - 2 * fp + fp_prev <> 0) AND score <= 1"""

PRECISION_RECALL_CURVE_SQL = "WITH" + PREDICTIONS_CTE + """,
full_recall AS (SELECT class, max(score) AS t_full FROM cum WHERE npos > 0 AND tp = npos GROUP BY class)
SELECT c.class, c.score AS threshold, c.tp / (c.tp + c.fp) AS precision, c.tp / c.npos AS recall
FROM cum c JOIN full_recall f USING (class) WHERE c.score >= f.t_full
UNION ALL
SELECT class, NULL, 1.0, 0.0 FROM full_recall"""

BATCHES_CTE = CROSS_ENTROPY_CTE + """,
exp AS (SELECT * FROM experiments WHERE experiment = (SELECT min(experiment) FROM experiments)),
batched AS (
  SELECT c.split, c.loss, c.correct::DOUBLE AS acc,
         (row_number() OVER (PARTITION BY c.split ORDER BY c.score_id, c.label_id, c.loss) - 1) // e.batch_size AS batch_id
  FROM ce_rows c JOIN exp e USING (experiment)),
batch_means AS (SELECT split, batch_id, avg(loss) AS bl, avg(acc) AS ba FROM batched GROUP BY split, batch_id)"""

EPOCH_METRICS_SQL = "WITH" + BATCHES_CTE + """
SELECT r.split, r.n_rows, r.loss_by_row, r.acc_by_row, b.loss_by_batch, b.acc_by_batch
FROM (SELECT split, count(*) AS n_rows, avg(loss) AS loss_by_row, avg(acc) AS acc_by_row FROM batched GROUP BY split) r
JOIN (SELECT split, avg(bl) AS loss_by_batch, avg(ba) AS acc_by_batch FROM batch_means GROUP BY split) b USING (split)"""

RUNNING_METRICS_SQL = "WITH" + BATCHES_CTE + """
SELECT split, batch_id,
       avg(bl) OVER (PARTITION BY split ORDER BY batch_id ROWS UNBOUNDED PRECEDING) AS running_loss,
       avg(ba) OVER (PARTITION BY split ORDER BY batch_id ROWS UNBOUNDED PRECEDING) AS running_acc
FROM batch_means"""

VOTES_CTE = "WITH" + CHIP_CATALOG_CTE + """,
exp AS (SELECT * FROM experiments WHERE experiment = (SELECT min(experiment) FROM experiments)),
pc AS (SELECT s.path, e.class_names[list_position(s.logits, list_max(s.logits))] AS predicted
       FROM chip_scores s JOIN exp e USING (experiment) WHERE s.logits IS NOT NULL),
vote_counts AS (SELECT c.oid, pc.predicted, count(*) AS n FROM pc JOIN chip_catalog c ON pc.path = c.file_path
                WHERE c.oid IS NOT NULL AND pc.predicted IS NOT NULL GROUP BY ALL),
votes AS (SELECT oid, predicted, n_chips FROM (
            SELECT oid, predicted, sum(n) OVER (PARTITION BY oid) AS n_chips,
                   row_number() OVER (PARTITION BY oid ORDER BY n DESC, predicted) AS rn FROM vote_counts) WHERE rn = 1)"""

MAJORITY_VOTE_SQL = VOTES_CTE + "\nSELECT oid, predicted, n_chips FROM votes"

PREDICTION_MAP_SQL = VOTES_CTE + """
SELECT v.oid, CAST(d.k AS INTEGER) AS k, d.geometry, v.predicted, t.ground_truth
FROM votes v LEFT JOIN draws d ON v.oid = d.objectid
LEFT JOIN (SELECT CAST(draw AS BIGINT) AS oid, dom_overstory AS ground_truth FROM transects
           WHERE draw IS NOT NULL AND dom_overstory IS NOT NULL) t ON t.oid = v.oid"""

EVALUATION_REPORT_SQL = "WITH" + PARTITION_TABLE_CTE + """,
pred_all AS (
  SELECT s.experiment, p.label AS "true", e.class_names[list_position(s.logits, list_max(s.logits))] AS predicted
  FROM chip_scores s JOIN experiments e USING (experiment) JOIN partition_table p ON s.path = p.file_path
  WHERE s.logits IS NOT NULL AND p.split = 'test' AND e.pred_col = 'dom_overstory'
    AND list_contains(e.class_names, p.label)),""" + _report_sql("pred_all", "experiment") + """
SELECT g AS experiment, name, precision, recall, f1, support FROM report"""

# ---------------------------------------------------------------------------
# Building blocks


def targets_of(experiments: DataFrame) -> list[str]:
    """Target columns used by the experiments (a handful of distinct values)."""
    found = sorted(r["pred_col"] for r in experiments.select("pred_col").distinct().collect())
    unknown = [t for t in found if t not in labels.TARGETS]
    if unknown:
        raise ValueError(f"experiments use unknown target columns {unknown}")
    return found


def partitions_for(t: Tables, targets: list[str]) -> DataFrame:
    """Split chip tables of the given targets, tagged with their target."""
    parts = [common.partition_table(t, target).withColumn("pred_col", F.lit(target)) for target in targets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _experiments(t: Tables, experiment: str | None) -> DataFrame:
    return common.one_experiment(t.experiments, experiment)


def labelled_scores(t: Tables, experiment: str | None = None, all_experiments: bool = False,
                    split: str | None = None) -> DataFrame:
    scores = t.chip_scores
    if all_experiments:
        exps = t.experiments
    else:
        name = common.experiment_name(t.experiments, experiment)
        exps = common.one_experiment(t.experiments, name)
        scores = scores.where(F.col(EXP) == F.lit(name))
    part = partitions_for(t, targets_of(exps))
    return metrics.labelled_scores(metrics.scored(scores, exps), part, split)


def predictions(t: Tables, experiment: str | None = None, all_experiments: bool = False) -> DataFrame:
    return metrics.prediction_rows(labelled_scores(t, experiment, all_experiments, split="test"))


# ---------------------------------------------------------------------------
# Jobs


def softmax_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Class probabilities of every stored logit vector."""
    return metrics.softmax_probabilities(Tables(spark, folder).chip_scores)


def predicted_class(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class index and name of every scored chip."""
    t = Tables(spark, folder)
    return metrics.predicted_class(t.chip_scores, t.experiments)


def cross_entropy_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Per-row cross-entropy of stored logits against each survey label of the chip."""
    rows = labelled_scores(Tables(spark, folder), all_experiments=True)
    return metrics.cross_entropy_rows(rows).drop("correct")


def kl_divergence_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Per-score KL divergence of the polygon's survey label shares from the predicted distribution."""
    t = Tables(spark, folder)
    exps = t.experiments.select(EXP, "pred_col", "class_names")
    survey = reduce(DataFrame.unionByName, [
        labels.survey_labels(t.transects, target).select(F.col("draw").alias("oid"), "label", F.lit(target).alias("pred_col"))
        for target in labels.TARGETS])
    counts = survey.where(F.col("label").isNotNull()).groupBy("pred_col", "oid", "label").agg(F.count("*").alias("n"))
    # One row per polygon and target, with at most as many entries as there are species.
    counts = counts.groupBy("pred_col", "oid").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("surveyed"))
    cat = catalog.chip_catalog(t.chip_paths()).where(F.col("oid").isNotNull()).select(
        F.col("file_path").alias("path"), "oid")
    scores = t.chip_scores.where(F.col("logits").isNotNull()).join(cat, "path").join(exps, EXP)
    found = F.transform("class_names", lambda c: F.coalesce(F.try_element_at("surveyed", c), F.lit(0)))
    joined = scores.join(counts, ["pred_col", "oid"]).withColumn("found", found)
    joined = joined.withColumn("total", F.aggregate("found", F.lit(0).cast("bigint"), lambda acc, n: acc + n))
    share = F.transform("found", lambda n: n / F.col("total"))
    return joined.where("total > 0").select("score_id", EXP, kl_divergence(F.col("logits"), share).alias("kl"))


def prediction_table(spark: SparkSession, folder: str, experiment: str | None = None) -> DataFrame:
    """True and predicted class with class probabilities for the test-split chips of one experiment."""
    return predictions(Tables(spark, folder), experiment).select("score_id", "path", "true", "predicted", "probs")


def confusion_matrix(spark: SparkSession, folder: str, experiment: str | None = None) -> DataFrame:
    """Dense true-by-predicted counts over one experiment's classes on the test split."""
    t = Tables(spark, folder)
    out = metrics.confusion_matrix(predictions(t, experiment), _experiments(t, experiment))
    return out.drop(EXP)


def classification_report(spark: SparkSession, folder: str, experiment: str | None = None) -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy and averages."""
    return metrics.classification_report(predictions(Tables(spark, folder), experiment)).drop(EXP)


def one_vs_rest_scores(spark: SparkSession, folder: str, experiment: str | None = None) -> DataFrame:
    """(row, class, probability, is-positive) rows feeding the ROC and precision-recall curves."""
    return metrics.one_vs_rest(predictions(Tables(spark, folder), experiment)).drop(EXP)


def roc_curve(spark: SparkSession, folder: str, experiment: str | None = None) -> DataFrame:
    """One-vs-rest ROC points per class, thinned to the curve's corners."""
    ovr = metrics.one_vs_rest(predictions(Tables(spark, folder), experiment))
    return metrics.roc_curve(ovr).drop(EXP)


def precision_recall_curve(spark: SparkSession, folder: str, experiment: str | None = None) -> DataFrame:
    """One-vs-rest precision-recall points per class."""
    ovr = metrics.one_vs_rest(predictions(Tables(spark, folder), experiment))
    return metrics.precision_recall_curve(ovr).drop(EXP)


def _batches(t: Tables, experiment: str | None) -> DataFrame:
    exps = _experiments(t, experiment)
    ce = metrics.cross_entropy_rows(labelled_scores(t, experiment))
    ce = ce.join(F.broadcast(exps.select(EXP, "batch_size")), EXP)
    return metrics.batch_means(ce, "batch_size")


def epoch_metrics(spark: SparkSession, folder: str, experiment: str | None = None) -> DataFrame:
    """Mean loss and accuracy per split, by row and as a mean of batch means."""
    return metrics.epoch_metrics(_batches(Tables(spark, folder), experiment)).drop(EXP)


def running_metrics(spark: SparkSession, folder: str, experiment: str | None = None) -> DataFrame:
    """Running mean of batch loss and accuracy after each batch, per split."""
    return metrics.running_metrics(_batches(Tables(spark, folder), experiment)).drop(EXP)


def votes(t: Tables, experiment: str | None = None) -> DataFrame:
    name = common.experiment_name(t.experiments, experiment)
    exps = common.one_experiment(t.experiments, name)
    scores = t.chip_scores.where(F.col(EXP) == F.lit(name))
    predicted = metrics.predicted_class(scores, exps)
    return metrics.majority_vote(predicted, catalog.chip_catalog(t.chip_paths()))


def majority_vote(spark: SparkSession, folder: str, experiment: str | None = None) -> DataFrame:
    """One predicted class per polygon: the class predicted for most of its scored chips."""
    return votes(Tables(spark, folder), experiment).drop(EXP)


MAP_PROPERTIES = T.StructType([
    T.StructField("oid", T.LongType()), T.StructField("k", T.IntegerType()),
    T.StructField("predicted", T.StringType()), T.StructField("ground_truth", T.StringType())])


def map_rows(t: Tables, vote_rows: DataFrame, target: str) -> DataFrame:
    return metrics.prediction_map(vote_rows.drop(EXP), t.draws, metrics.ground_truth_rows(t.transects, target))


def write_map(rows: DataFrame, path: str) -> str:
    """Write the map as GeoJSON features (one per line; null geometry kept as null)."""
    return geojson.write_features(rows.select("oid", "k", "predicted", "ground_truth", "geometry"), path)


def prediction_map(spark: SparkSession, folder: str, experiment: str | None = None,
                   out_path: str | None = None) -> DataFrame:
    """Predicted vegetation per polygon with geometry and raw ground truth, written as GeoJSON."""
    t = Tables(spark, folder)
    config = common.experiment_config(t, experiment)
    rows = common.materialize(map_rows(t, votes(t, config["experiment"]), config["pred_col"]))
    write_map(rows, out_path or new_output_dir(spark, "prediction_map"))
    return rows


def learning_curve_rows(epoch_log: DataFrame) -> DataFrame:
    from chiplab.operators import checkpoints
    return checkpoints.learning_curves(checkpoints.upsert_rows(epoch_log.drop("weights")))


def write_evaluation(pred: DataFrame, experiments: DataFrame, epoch_log: DataFrame, out: str) -> DataFrame:
    """Write report, confusion matrix, ROC and precision-recall points and learning curves
    per experiment under ``out``; returns the report rows."""
    pred = common.materialize(pred)
    report = common.materialize(metrics.classification_report(pred))
    reports.write_reports(report, f"{out}/report")
    scored = experiments.join(pred.select(EXP).distinct(), EXP, "left_semi")
    reports.write_csv(metrics.confusion_matrix(pred, scored), f"{out}/confusion_matrix", ["experiment"])
    ovr = metrics.one_vs_rest(pred)
    reports.write_csv(metrics.roc_curve(ovr), f"{out}/roc_curve", ["experiment"])
    reports.write_csv(metrics.precision_recall_curve(ovr), f"{out}/precision_recall_curve", ["experiment"])
    scored_exps = pred.select(EXP).distinct()
    curves = learning_curve_rows(epoch_log.join(scored_exps, EXP, "left_semi"))
    reports.write_csv(curves, f"{out}/learning_curves", ["experiment"])
    return report


def evaluation_report(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Evaluate every scored experiment and write its report, matrix, curves and learning curves."""
    t = Tables(spark, folder)
    out = out_path or new_output_dir(spark, "evaluation")
    report = write_evaluation(predictions(t, all_experiments=True), t.experiments, t.epoch_log, out)
    return report.select(EXP, "name", "precision", "recall", "f1", "support")
