"""Jobs that choose, encode, weight and order training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chiplab.operators import sampling
from chiplab.operators.raster import flip_flags
from chiplab.plans import common
from chiplab.plans.labelling import PARTITION_TABLE_CTE
from chiplab.sources.tables import Tables

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). Defaults: keep_top 3, epoch 2, the first experiment
# by name (whose target is dom_overstory in the project tables).

TOP_CLASSES_CTE = PARTITION_TABLE_CTE + """,
label_totals AS (SELECT label, count(*) AS n_rows FROM partition_table GROUP BY label),
ranked_labels AS (SELECT label, CAST(row_number() OVER (ORDER BY n_rows DESC, label) AS INTEGER) AS rank, n_rows
                  FROM label_totals),
top_labels AS (SELECT * FROM ranked_labels WHERE rank <= 3),
kept_rows AS (SELECT * FROM partition_table WHERE label IN (SELECT label FROM top_labels))"""

TOP_CLASSES_SQL = "WITH" + TOP_CLASSES_CTE + "\nSELECT label, rank, n_rows FROM top_labels"

SPLIT_LABEL_COUNTS_SQL = "WITH" + TOP_CLASSES_CTE + """
SELECT split, label, count(*) AS n_rows FROM kept_rows GROUP BY split, label"""

CLASS_PRIORS_CTE = TOP_CLASSES_CTE + """,
train_counts AS (SELECT label, count(*) AS n_rows FROM kept_rows WHERE split = 'train' GROUP BY label),
class_priors AS (SELECT label, n_rows, n_rows / sum(n_rows) OVER () AS share FROM train_counts)"""

CLASS_PRIORS_SQL = "WITH" + CLASS_PRIORS_CTE + "\nSELECT label, n_rows, share FROM class_priors"

CURRICULUM_WEIGHTS_SQL = "WITH" + CLASS_PRIORS_CTE + """,
s AS (SELECT label, share, 1.0 / (share * 2) + share AS s FROM class_priors),
z AS (SELECT label, share, exp(s - max(s) OVER ()) AS z FROM s)
SELECT label, 2 AS epoch, share, z / sum(z) OVER () AS weight FROM z"""

LABEL_DICTIONARY_SQL = "WITH" + TOP_CLASSES_CTE + """
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_id
FROM (SELECT DISTINCT label FROM kept_rows)"""

SPLIT_ROWS_SQL = "WITH" + TOP_CLASSES_CTE + """,
dictionary AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_id
               FROM (SELECT DISTINCT label FROM kept_rows))
SELECT r.file_path, r.label, d.label_id FROM kept_rows r JOIN dictionary d USING (label) WHERE r.split = 'train'"""

EPOCH_ROWS_CTE = PARTITION_TABLE_CTE + """,
exp AS (SELECT * FROM experiments WHERE experiment = (SELECT min(experiment) FROM experiments)),
train_rows AS (
  SELECT p.file_path, p.label, CAST(list_position(e.class_names, p.label) - 1 AS INTEGER) AS label_id,
         row_number() OVER (PARTITION BY p.file_path, p.label) AS copy
  FROM partition_table p, exp e WHERE p.split = 'train' AND list_contains(e.class_names, p.label)),
train_priors AS (SELECT label, count(*) / sum(count(*)) OVER () AS share FROM train_rows GROUP BY label),
train_s AS (SELECT label, 1.0 / (share * 2) + share AS s FROM train_priors),
train_z AS (SELECT label, exp(s - max(s) OVER ()) AS z FROM train_s),
train_w AS (SELECT label, z / sum(z) OVER () AS w FROM train_z),
weighted_rows AS (
  SELECT r.file_path, r.label, r.label_id, r.copy,
         CASE WHEN coalesce(e.curriculum, false) THEN w.w ELSE 1.0 END AS weight,
         e.seed, e.horizontal_flip_p AS p_h, e.vertical_flip_p AS p_v
  FROM train_rows r JOIN train_w w USING (label), exp e),
epoch_rows AS (
  SELECT file_path, label, label_id, copy, weight,
    row_number() OVER (ORDER BY -ln((('0x' || substr(md5(concat_ws('|', seed, 2, file_path, label, copy)), 1, 8))::BIGINT + 0.5)
                                 / 4294967296.0) / weight, file_path, label) AS draw_rank,
    coalesce((('0x' || substr(md5(concat_ws('|', seed, 2, 'h', file_path, label, copy)), 1, 8))::BIGINT + 0.5) / 4294967296.0 < p_h,
             false) AS hflip,
    coalesce((('0x' || substr(md5(concat_ws('|', seed, 2, 'v', file_path, label, copy)), 1, 8))::BIGINT + 0.5) / 4294967296.0 < p_v,
             false) AS vflip
  FROM weighted_rows)"""

EPOCH_TRAINING_ROWS_SQL = "WITH" + EPOCH_ROWS_CTE + """
SELECT file_path, label, label_id, weight, draw_rank, hflip, vflip FROM epoch_rows"""

WEIGHTED_DRAW_SQL = "WITH" + EPOCH_ROWS_CTE + """
SELECT file_path, label, weight,
       row_number() OVER (ORDER BY -ln((('0x' || substr(md5(concat_ws('|', 4818, 0, file_path, label, copy)), 1, 8))::BIGINT
                                      + 0.5) / 4294967296.0) / weight, file_path, label) AS draw_order
FROM epoch_rows QUALIFY draw_order <= 100"""

BATCH_ASSIGNMENT_SQL = "WITH" + EPOCH_ROWS_CTE + """
SELECT r.file_path, r.label,
       (row_number() OVER (ORDER BY (('0x' || substr(md5(concat_ws('|', e.seed, 2, r.file_path, r.label, r.copy)), 1, 8))::BIGINT
                                     + 0.5) / 4294967296.0, r.file_path, r.label) - 1) // e.batch_size AS batch_id
FROM train_rows r, exp e"""

# ---------------------------------------------------------------------------
# Jobs


def _kept(t: Tables, keep_top: int | None):
    return sampling.keep_top(common.partition_table(t, "dom_overstory"), keep_top)


def top_classes(spark: SparkSession, folder: str, n: int | None = 3) -> DataFrame:
    """The n most frequent labels of the split chip table over all splits."""
    return sampling.top_classes(common.partition_table(Tables(spark, folder)), n)


def split_label_counts(spark: SparkSession, folder: str, keep_top: int | None = 3) -> DataFrame:
    """Chip rows of each kept species in train, test and val."""
    return sampling.split_label_counts(common.partition_table(Tables(spark, folder)), keep_top)


def class_priors(spark: SparkSession, folder: str, keep_top: int | None = 3) -> DataFrame:
    """Count and share of each kept class among training rows."""
    kept = _kept(Tables(spark, folder), keep_top)
    return sampling.class_priors(kept.where(F.col("split") == "train"))


def curriculum_weights(spark: SparkSession, folder: str, epoch: int = sampling.FIRST_CURRICULUM_EPOCH,
                       keep_top: int | None = 3) -> DataFrame:
    """Per-class sampling weights of one epoch."""
    return sampling.curriculum_weights(class_priors(spark, folder, keep_top), epoch)


def label_dictionary(spark: SparkSession, folder: str, keep_top: int | None = 3) -> DataFrame:
    """One numbering of the kept labels shared by all splits."""
    return sampling.label_dictionary(_kept(Tables(spark, folder), keep_top))


def split_rows(spark: SparkSession, folder: str, split: str = "train", keep_top: int | None = 3) -> DataFrame:
    """(file_path, label, label_id) rows of one split, as a loader consumes them."""
    kept = _kept(Tables(spark, folder), keep_top)
    dictionary = sampling.label_dictionary(kept)
    rows = kept.where(F.col("split") == split)
    return rows.join(F.broadcast(dictionary), "label").select("file_path", "label", "label_id")


def train_rows(t: Tables, config: dict) -> DataFrame:
    """Train-split rows of an experiment's target whose label is one of its classes."""
    table = common.partition_table(t, config["pred_col"])
    rows = table.where(F.col("split") == "train").select("file_path", "label")
    return sampling.number_copies(sampling.encode_by_class_names(rows, list(config["class_names"])))


def weighted_rows(t: Tables, config: dict, epoch: int) -> DataFrame:
    rows = train_rows(t, config)
    if config.get("curriculum"):
        weights = sampling.curriculum_weights(sampling.class_priors(rows), epoch).select("label", "weight")
        return rows.join(F.broadcast(weights), "label").select("file_path", "label", "label_id", "copy", "weight")
    return rows.withColumn("weight", F.lit(1.0))


def epoch_rows(t: Tables, config: dict, epoch: int) -> DataFrame:
    """Encoded, weighted, ordered and augmented rows of one training epoch."""
    rows = weighted_rows(t, config, epoch)
    seed = config["seed"]
    ranked = sampling.draw_ranks(rows, seed, epoch)
    row = F.concat_ws("|", *sampling.ROW_KEYS)
    hflip, vflip = flip_flags(row, config.get("horizontal_flip_p"),
                              config.get("vertical_flip_p"), seed, epoch)
    return ranked.select("file_path", "label", "label_id", "copy", "weight", "draw_rank",
                         hflip.alias("hflip"), vflip.alias("vflip"))


def epoch_training_rows(spark: SparkSession, folder: str, experiment: str | None = None,
                        epoch: int = sampling.FIRST_CURRICULUM_EPOCH) -> DataFrame:
    """Training rows of one epoch of an experiment: label ids, weights, draw order and flips."""
    t = Tables(spark, folder)
    return epoch_rows(t, common.experiment_config(t, experiment), epoch).drop("copy")


def weighted_draw(spark: SparkSession, folder: str, n: int = 100, seed: int = sampling.DRAW_SEED,
                  experiment: str | None = None, epoch: int = sampling.FIRST_CURRICULUM_EPOCH) -> DataFrame:
    """n training rows drawn without replacement in proportion to their class weight."""
    t = Tables(spark, folder)
    rows = weighted_rows(t, common.experiment_config(t, experiment), epoch).drop("label_id")
    return sampling.weighted_draw(rows, n, seed).select("file_path", "label", "weight", "draw_order")


def batch_assignment(spark: SparkSession, folder: str, experiment: str | None = None,
                     epoch: int = sampling.FIRST_CURRICULUM_EPOCH, seed: int | None = None) -> DataFrame:
    """An experiment's training rows shuffled for one epoch and cut into mini-batches."""
    t = Tables(spark, folder)
    config = common.experiment_config(t, experiment)
    rows = train_rows(t, config).drop("label_id")
    seed = config["seed"] if seed is None else seed
    return sampling.assign_batches(rows, int(config["batch_size"]), seed, epoch).drop("copy")
