"""Jobs that clean surveys, parse the chip catalog and build the split chip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chiplab.operators import catalog, labels, split
from chiplab.plans import common
from chiplab.session import new_output_dir
from chiplab.sources import geojson, store
from chiplab.sources.files import list_files
from chiplab.sources.tables import Tables

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each job returns, over views
# named like the input tables. Defaults: target dom_overstory, groups 1, 6, 7
# excluded.

SURVEY_LABELS_CTE = """
clean_surveys AS (
  SELECT CAST(feature_seq AS BIGINT) AS feature_seq, CAST(draw AS BIGINT) AS draw,
         CASE WHEN dom_overstory = 'other' THEN overstory_other ELSE dom_overstory END AS resolved
  FROM transects
  WHERE NOT coalesce(contains(notes, 'Mulligan'), false)
    AND NOT coalesce(contains(point_1_other, '/a'), false)
    AND NOT coalesce(contains(dom_overstory, '/A'), false)
    AND draw IS NOT NULL),
survey_labels AS (
  SELECT feature_seq, draw,
         CASE WHEN resolved = 'Pinus ponderosa var. scopulorum' THEN 'Pinus ponderosa' ELSE resolved END AS label
  FROM clean_surveys WHERE resolved IS NOT NULL)"""

CHIP_CATALOG_CTE = r"""
chip_names AS (
  SELECT path AS file_path, regexp_replace(path, '^.*/', '') AS base FROM chip_files),
chip_catalog AS (
  SELECT file_path,
    CASE WHEN regexp_matches(base, '^([^_/]+_){5}[0-9]{4}[^_/]*_[0-9]+_oid[0-9]+\.npy$')
      THEN TRY_CAST(regexp_extract(base, '_oid([0-9]+)\.npy$', 1) AS BIGINT) END AS oid,
    CASE WHEN regexp_matches(base, '^([^_/]+_){5}[0-9]{4}[^_/]*_[0-9]+_oid[0-9]+\.npy$')
      THEN TRY_CAST(regexp_extract(base, '_([0-9]+)_oid[0-9]+\.npy$', 1) AS BIGINT) END AS cid,
    CASE WHEN regexp_matches(base, '^([^_/]+_){5}[0-9]{4}[^_/]*_[0-9]+_oid[0-9]+\.npy$')
      THEN CAST(substr(split_part(base, '_', 6), 1, 4) AS INTEGER) END AS year
  FROM chip_names)"""

LABELLED_CHIPS_CTE = SURVEY_LABELS_CTE + "," + CHIP_CATALOG_CTE + """,
labelled_chips AS (
  SELECT c.file_path, c.oid, c.cid, c.year AS date, CAST(d.k AS INTEGER) AS k, l.draw, l.label
  FROM chip_catalog c LEFT JOIN draws d ON c.oid = d.objectid
  JOIN survey_labels l ON c.oid = l.draw
  WHERE c.oid IS NOT NULL)"""


def _split_call_sql(name: str, source: str, seed: int, num: int, den: int) -> str:
    """One exact stratified two-way split of ``source`` (oid, k, date, grp) as SQL CTEs."""
    return f"""
{name}_n AS (SELECT grp, count(*) AS n FROM {source} GROUP BY grp),
{name}_m AS (SELECT grp, n, sum(n) OVER () AS nn FROM {name}_n),
{name}_b AS (SELECT grp, n, nn, nn - (({num} * nn + {den - 1}) // {den}) AS m FROM {name}_m),
{name}_c AS (SELECT grp, m, (n * m) // nn AS base, (n * m) % nn AS rem FROM {name}_b),
{name}_q AS (SELECT grp, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, grp)
                                    <= m - sum(base) OVER () THEN 1 ELSE 0 END AS quota FROM {name}_c),
{name}_u AS (SELECT s.*, (('0x' || substr(md5(concat_ws('|', '{seed}', oid, date)), 1, 8))::BIGINT + 0.5)
                          / 4294967296.0 AS u FROM {source} s),
{name}_r AS (SELECT u.oid, u.k, u.date, u.grp,
                    row_number() OVER (PARTITION BY u.grp ORDER BY u.u, u.oid, u.date) <= q.quota AS taken
             FROM {name}_u u JOIN {name}_q q USING (grp))"""


STRATIFIED_SPLIT_CTE = LABELLED_CHIPS_CTE + """,
split_rows AS (SELECT * FROM labelled_chips WHERE k IS NOT NULL),
strata AS (SELECT k, date, CAST(row_number() OVER (ORDER BY min(file_path), k, date) AS INTEGER) AS grp
           FROM split_rows GROUP BY k, date),
units AS (SELECT DISTINCT r.oid, r.k, r.date, s.grp FROM split_rows r JOIN strata s USING (k, date)),
kept_units AS (SELECT * FROM units WHERE grp NOT IN (1, 6, 7)),""" + _split_call_sql("first_call", "kept_units", 47, 3, 5) + """,
rest_units AS (SELECT oid, k, date, grp FROM first_call_r WHERE NOT taken),""" + _split_call_sql(
    "second_call", "rest_units", 331, 1, 2) + """,
unit_split AS (
  SELECT oid, k, date, grp, 'train' AS split FROM first_call_r WHERE taken
  UNION ALL
  SELECT oid, k, date, grp, CASE WHEN taken THEN 'test' ELSE 'val' END FROM second_call_r)"""

PARTITION_TABLE_CTE = STRATIFIED_SPLIT_CTE + """,
partition_table AS (
  SELECT r.file_path, r.oid, r.cid, r.date, r.k, s.grp AS "group", s.split, r.draw, r.label
  FROM split_rows r JOIN unit_split s USING (oid, k, date))"""

SURVEY_LABELS_SQL = "WITH" + SURVEY_LABELS_CTE + "\nSELECT feature_seq, draw, label FROM survey_labels"

FLAGGED_SURVEYS_SQL = """
SELECT * FROM (
  SELECT CAST(feature_seq AS BIGINT) AS feature_seq, CAST(draw AS DOUBLE) AS draw,
         coalesce(contains(notes, 'Mulligan'), false) AS mulligan,
         coalesce(contains(point_1_other, '/a'), false) AS point_na,
         coalesce(contains(dom_overstory, '/A'), false) AS overstory_na
  FROM transects) WHERE mulligan OR point_na OR overstory_na"""

RESOLVE_SPECIES_SQL = """
SELECT CAST(feature_seq AS BIGINT) AS feature_seq,
       CASE WHEN r = 'Pinus ponderosa var. scopulorum' THEN 'Pinus ponderosa' ELSE r END AS species
FROM (SELECT feature_seq, CASE WHEN dom_overstory = 'other' THEN overstory_other ELSE dom_overstory END AS r
      FROM transects)"""

CHIP_CATALOG_SQL = "WITH" + CHIP_CATALOG_CTE + "\nSELECT file_path, oid, cid, year FROM chip_catalog"

ORPHAN_CHIPS_SQL = "WITH" + CHIP_CATALOG_CTE + """
SELECT c.file_path, c.oid,
       CASE WHEN d.objectid IS NULL THEN 'no_polygon' ELSE 'no_stratum' END AS reason
FROM chip_catalog c LEFT JOIN draws d ON c.oid = d.objectid
WHERE c.oid IS NOT NULL AND (d.objectid IS NULL OR d.k IS NULL)"""

LABELLED_CHIPS_SQL = "WITH" + LABELLED_CHIPS_CTE + """
SELECT file_path, oid, cid, date, k, draw, label FROM labelled_chips"""

STRATIFIED_SPLIT_SQL = "WITH" + STRATIFIED_SPLIT_CTE + """
SELECT oid, k, date, grp AS "group", split FROM unit_split"""

STRATA_SUMMARY_SQL = "WITH" + STRATIFIED_SPLIT_CTE + """
SELECT u.grp AS "group", u.k, u.date, count(*) AS n_units, u.grp IN (1, 6, 7) AS excluded,
       count(*) FILTER (WHERE s.split = 'train') AS n_train,
       count(*) FILTER (WHERE s.split = 'test') AS n_test,
       count(*) FILTER (WHERE s.split = 'val') AS n_val
FROM units u LEFT JOIN unit_split s USING (oid, k, date)
GROUP BY u.grp, u.k, u.date"""

PARTITION_TABLE_SQL = "WITH" + PARTITION_TABLE_CTE + """
SELECT file_path, oid, cid, date, k, "group", split, draw, label FROM partition_table"""

# ---------------------------------------------------------------------------
# Jobs


def survey_labels(spark: SparkSession, folder: str, target: str = "dom_overstory") -> DataFrame:
    """Clean surveys: one (feature_seq, draw, label) row per usable record."""
    return labels.survey_labels(Tables(spark, folder).transects, target)


def flagged_surveys(spark: SparkSession, folder: str) -> DataFrame:
    """Survey records rejected by the redo or not-applicable rules, with each rule's outcome."""
    return labels.flagged_surveys(Tables(spark, folder).transects)


def resolve_species(spark: SparkSession, folder: str) -> DataFrame:
    """Every survey record with its resolved overstory species."""
    return labels.resolve_species(Tables(spark, folder).transects)


def chip_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Polygon id, cell id and year of every listed chip file, from its name alone."""
    return catalog.chip_catalog(Tables(spark, folder).chip_paths())


def orphan_chips(spark: SparkSession, folder: str) -> DataFrame:
    """Chips whose polygon is unknown or lacks a stratum."""
    t = Tables(spark, folder)
    return catalog.orphan_chips(t.chip_paths(), t.draws)


def labelled_chips(spark: SparkSession, folder: str, target: str = "dom_overstory") -> DataFrame:
    """Every parsed chip with each clean survey label of its polygon."""
    return common.labelled(Tables(spark, folder), target)


def stratified_split(spark: SparkSession, folder: str, target: str = "dom_overstory",
                     excluded=split.DEFAULT_EXCLUDED) -> DataFrame:
    """(oid, k, date) units with their stratum number and train/test/val split."""
    _, _, assignment = common.split_units(Tables(spark, folder), target, excluded)
    return assignment


def strata_summary(spark: SparkSession, folder: str, target: str = "dom_overstory",
                   excluded=split.DEFAULT_EXCLUDED) -> DataFrame:
    """Units per stratum and how many went to each split, to audit the split."""
    _, units, assignment = common.split_units(Tables(spark, folder), target, excluded)
    return split.strata_summary(units, assignment, excluded)


PARTITION_COLUMNS = ["file_path", "oid", "cid", "date", "k", "group", "split", "draw", "label"]


def write_partition_table(table: DataFrame, path: str) -> str:
    """Store the table partitioned by split as a new committed version (atomic on rerun)."""
    return store.write_version(table, path, partition_by=["split"])


def partition_table(spark: SparkSession, folder: str, target: str = "dom_overstory",
                    excluded=split.DEFAULT_EXCLUDED, out_path: str | None = None) -> DataFrame:
    """Build and store the labelled train/test/val chip table; returns the stored table.

    Readers of the stored table prune partitions by split.
    """
    table = common.partition_table(Tables(spark, folder), target, excluded)
    path = out_path or common.table_path(spark, f"partition_table_{target}")
    version = write_partition_table(table, path)
    return spark.read.parquet(version).select(*PARTITION_COLUMNS)


POLYGON_PROPERTIES = "objectid long, k int"
SURVEY_PROPERTIES = ("feature_seq long, draw double, notes string, point_1_other string, dom_overstory string, "
                     "overstory_other string, draw_type string")


def partition_from_files(spark: SparkSession, polygons: str, surveys: str, chips: str, pattern: str = "*oid*.npy",
                         target: str = "dom_overstory", excluded=split.DEFAULT_EXCLUDED, out_path: str | None = None) -> DataFrame:
    """The labelled train/test/val chip table of a new project, from its own files.

    ``polygons`` and ``surveys`` are GeoJSON FeatureCollections (files or folders of them), ``chips`` is a folder whose files
    are found at any depth by ``pattern`` and only listed, never read. ``file_path`` begins below that folder. A property
    that is null and one that is absent mean the same. The table is stored by split.
    """
    layer = lambda path, properties: geojson.read_feature_collections(spark, path, T.StructType.fromDDL(properties))
    labelled = catalog.labelled_chips(list_files(spark, chips, pattern), layer(polygons, POLYGON_PROPERTIES),
                                      labels.survey_labels(layer(surveys, SURVEY_PROPERTIES), target))
    labelled = common.materialize(labelled)
    _, assignment = common.split_of(labelled, excluded)
    path = out_path or new_output_dir(spark, f"partition_table_{target}")
    version = write_partition_table(split.partition_rows(labelled, assignment), path)
    return spark.read.parquet(version).select(*PARTITION_COLUMNS)
