"""What an experiment's map is worth: leakage between splits, areas per class, and areas corrected by test errors.

Rows are first summed up per polygon, so a polygon that holds a large share of all chips is one row in every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chiplab.operators.metrics import EXP


def assessed_polygons(predictions: DataFrame, partition: DataFrame, experiments: DataFrame) -> DataFrame:
    """(experiment, oid, true, n_rows, n_correct, seen) of each polygon with test predictions.

    ``predictions``: rows of (experiment, oid, true, predicted). ``true`` is the polygon's most frequent true class, ties to
    the smallest name. ``seen`` tells whether any train row of ``partition``, for the experiment's target, has the polygon
    and one of the experiment's classes, whatever its year.
    """
    per_class = predictions.groupBy(EXP, "oid", "true").agg(
        F.count("*").alias("n"), F.count_if(F.col("predicted") == F.col("true")).alias("correct"))
    tested = per_class.groupBy(EXP, "oid").agg(
        F.min_by("true", F.struct(-F.col("n"), "true")).alias("true"), F.sum("n").alias("n_rows"),
        F.sum("correct").alias("n_correct"))
    # At most one entry for each class that surveys name.
    trained = partition.where(F.col("split") == "train").groupBy("pred_col", "oid").agg(F.collect_set("label").alias("trained"))
    known = tested.join(experiments.select(EXP, "pred_col", "class_names"), EXP).join(trained, ["pred_col", "oid"], "left")
    return known.select(EXP, "oid", "true", "n_rows", "n_correct",
                        F.coalesce(F.arrays_overlap("trained", "class_names"), F.lit(False)).alias("seen"))


def split_leakage(polygons: DataFrame) -> DataFrame:
    """Accuracy over polygons that the model also trained on, and over unseen ones."""
    return polygons.groupBy(EXP, "seen").agg(
        F.count("*").alias("n_polygons"), F.sum("n_rows").alias("n_rows"),
        (F.sum("n_correct") / F.sum("n_rows")).alias("accuracy"))


def watershed_vegetation(votes: DataFrame, draws: DataFrame) -> DataFrame:
    """Polygons, acres and share of every voted class in each watershed; a null code is a watershed of its own."""
    areas = votes.join(draws.select(F.col("objectid").alias("oid"), "huc12", "area_acres"), "oid")
    summed = areas.groupBy(EXP, "huc12", "predicted").agg(F.count("*").alias("n_polygons"), F.sum("area_acres").alias("acres"))
    total = F.sum("acres").over(Window.partitionBy(EXP, "huc12"))
    return summed.withColumn("share", F.when(total != 0, F.col("acres") / total))


def area_estimates(votes: DataFrame, draws: DataFrame, polygons: DataFrame, experiments: DataFrame) -> DataFrame:
    """Acres per class as mapped and as estimated from the errors at unseen test polygons, with standard errors.

    Each mapped class's acres are dealt to the true classes in the shares that its sampled polygons show. Classes with
    fewer than two sampled polygons can't be assessed; their acres are reported apart.
    """
    known = draws.where(F.col("area_acres").isNotNull()).select(F.col("objectid").alias("oid"), "area_acres")
    mapped = votes.join(known, "oid").select(EXP, "oid", "predicted", "area_acres")
    sample = mapped.join(polygons.where(~F.col("seen")).select(EXP, "oid", "true"), [EXP, "oid"], "left")
    # From here on there is a row for each pair of classes at most.
    pairs = sample.groupBy(EXP, "predicted", "true").agg(F.sum("area_acres").alias("acres"), F.count("true").alias("n_true"))
    of_map = Window.partitionBy(EXP, "predicted")
    pairs = pairs.select(EXP, "predicted", "true", F.sum("acres").over(of_map).alias("acres"),
                         F.sum("n_true").over(of_map).alias("n"), "n_true")
    share = F.col("n_true") / F.col("n")
    dealt = pairs.where((F.col("n") >= 2) & F.col("true").isNotNull()).groupBy(EXP, F.col("true").alias("class")).agg(
        F.sum(F.col("acres") * share).alias("estimated"),
        F.sqrt(F.sum(F.col("acres") ** 2 * share * (1 - share) / (F.col("n") - 1))).alias("error"))
    classes = pairs.select(EXP, "predicted", "acres", "n").distinct()
    unassessed = classes.groupBy(EXP).agg(F.sum(F.when(F.col("n") < 2, F.col("acres")).otherwise(0.0)).alias("unassessed_acres"))
    rows = experiments.select(EXP, F.explode("class_names").alias("class")).join(unassessed, EXP)
    rows = (rows.join(classes.select(EXP, F.col("predicted").alias("class"), "acres"), [EXP, "class"], "left")
            .join(dealt, [EXP, "class"], "left"))
    filled = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    return rows.select(EXP, "class", filled("acres").alias("mapped_acres"), filled("estimated").alias("estimated_acres"),
                       filled("error").alias("std_error"), "unassessed_acres")
