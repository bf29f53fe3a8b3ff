"""Jobs that judge the maps of all experiments: leakage between splits and vegetation areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chiplab.functions import names
from chiplab.operators import assessment, catalog, metrics
from chiplab.plans import common, evaluation
from chiplab.plans.labelling import CHIP_CATALOG_CTE, PARTITION_TABLE_CTE
from chiplab.sources.tables import Tables

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), for experiments that predict dom_overstory.

_TESTED_CTE = PARTITION_TABLE_CTE + """,
tested AS (
  SELECT s.experiment, p.oid, p.label AS "true", e.class_names[list_position(s.logits, list_max(s.logits))] AS predicted,
         EXISTS (FROM partition_table q WHERE q.oid = p.oid AND q.split = 'train' AND list_contains(e.class_names, q.label)) AS seen
  FROM chip_scores s JOIN experiments e USING (experiment) JOIN partition_table p ON s.path = p.file_path
  WHERE s.logits IS NOT NULL AND p.split = 'test' AND list_contains(e.class_names, p.label))"""

_ALL_VOTES_CTE = """
all_votes AS (
  SELECT experiment, oid, predicted FROM (
    SELECT s.experiment, c.oid, e.class_names[list_position(s.logits, list_max(s.logits))] AS predicted, count(*) AS n
    FROM chip_scores s JOIN experiments e USING (experiment) JOIN chip_catalog c ON s.path = c.file_path
    WHERE s.logits IS NOT NULL AND c.oid IS NOT NULL GROUP BY ALL)
  WHERE predicted IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY experiment, oid ORDER BY n DESC, predicted) = 1)"""

SPLIT_LEAKAGE_SQL = "WITH" + _TESTED_CTE + """
SELECT experiment, seen, count(DISTINCT oid) AS n_polygons, count(*) AS n_rows, avg(("true" = predicted)::INT) AS accuracy
FROM tested GROUP BY experiment, seen"""

WATERSHED_VEGETATION_SQL = "WITH" + CHIP_CATALOG_CTE + "," + _ALL_VOTES_CTE + """,
located AS (SELECT v.*, d.huc12, d.area_acres FROM all_votes v JOIN draws d ON v.oid = d.objectid),
totals AS (SELECT experiment, huc12, sum(area_acres) AS total FROM located GROUP BY ALL)
SELECT l.experiment, l.huc12, l.predicted, count(*) AS n_polygons, sum(l.area_acres) AS acres,
       CASE WHEN any_value(t.total) <> 0 THEN sum(l.area_acres) / any_value(t.total) END AS share
FROM located l JOIN totals t ON l.experiment = t.experiment AND l.huc12 IS NOT DISTINCT FROM t.huc12
GROUP BY l.experiment, l.huc12, l.predicted"""

AREA_ESTIMATES_SQL = "WITH" + _TESTED_CTE + "," + _ALL_VOTES_CTE + """,
mapped AS (SELECT v.*, d.area_acres FROM all_votes v JOIN draws d ON v.oid = d.objectid WHERE d.area_acres IS NOT NULL),
truth AS (SELECT experiment, oid, "true" FROM (SELECT experiment, oid, "true", count(*) AS n FROM tested WHERE NOT seen GROUP BY ALL)
          QUALIFY row_number() OVER (PARTITION BY experiment, oid ORDER BY n DESC, "true") = 1),
sampled AS (SELECT m.experiment, m.predicted, t."true" FROM mapped m JOIN truth t USING (experiment, oid)),
m AS (SELECT experiment, predicted, sum(area_acres) AS acres FROM mapped GROUP BY ALL),
n AS (SELECT experiment, predicted, count(*) AS n FROM sampled GROUP BY ALL),
p AS (SELECT s.experiment, s.predicted, s."true", count(*) / any_value(n.n) AS p, any_value(n.n) AS n, any_value(m.acres) AS acres
      FROM sampled s JOIN n USING (experiment, predicted) JOIN m USING (experiment, predicted) GROUP BY ALL),
e AS (SELECT experiment, "true" AS class, sum(acres * p) AS est, sqrt(sum(acres * acres * p * (1 - p) / (n - 1))) AS err
      FROM p WHERE n >= 2 GROUP BY ALL),
u AS (SELECT m.experiment, sum(CASE WHEN coalesce(n.n, 0) < 2 THEN m.acres ELSE 0 END) AS rest
      FROM m LEFT JOIN n USING (experiment, predicted) GROUP BY ALL),
c AS (SELECT experiment, unnest(class_names) AS class FROM experiments)
SELECT c.experiment, c.class, coalesce(m.acres, 0) AS mapped_acres, coalesce(e.est, 0) AS estimated_acres,
       coalesce(e.err, 0) AS std_error, u.rest AS unassessed_acres
FROM c JOIN u USING (experiment) LEFT JOIN m ON m.experiment = c.experiment AND m.predicted = c.class
LEFT JOIN e ON e.experiment = c.experiment AND e.class = c.class"""

# ---------------------------------------------------------------------------
# Jobs


def _assessed(t: Tables) -> DataFrame:
    """The test polygons of all experiments, computed once, as several sums read them."""
    predictions = evaluation.predictions(t, all_experiments=True).withColumn("oid", names.parsed_oid(F.col("path")))
    partition = evaluation.partitions_for(t, evaluation.targets_of(t.experiments))
    return common.materialize(assessment.assessed_polygons(predictions, partition, t.experiments))


def _all_votes(t: Tables) -> DataFrame:
    """The map of every experiment: one class for each polygon with scored chips."""
    return metrics.majority_vote(metrics.predicted_class(t.chip_scores, t.experiments), catalog.chip_catalog(t.chip_paths()))


def split_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Whether test accuracy is inflated: test chips of polygons that the model trained on against those of unseen ones."""
    return assessment.split_leakage(_assessed(Tables(spark, folder)))


def watershed_vegetation(spark: SparkSession, folder: str) -> DataFrame:
    """Polygons, acres and share of every predicted class in each watershed, by experiment."""
    t = Tables(spark, folder)
    return assessment.watershed_vegetation(_all_votes(t), t.draws).select(
        "experiment", "huc12", "predicted", "n_polygons", "acres", "share")


def area_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """How many acres each class really covers: every map corrected by its errors at unseen test polygons."""
    t = Tables(spark, folder)
    return assessment.area_estimates(_all_votes(t), t.draws, _assessed(t), t.experiments)
