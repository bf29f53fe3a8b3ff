"""The chip catalog: parsing file names and attaching polygons and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chiplab.functions import names


def chip_catalog(chip_files: DataFrame) -> DataFrame:
    """One row per listed file with polygon id, cell id and year parsed from its base name.

    Reads only the path column, so the scan never touches file contents.
    Unparseable names give null ids.
    """
    path = F.col("path")
    return chip_files.select(
        path.alias("file_path"),
        names.parsed_oid(path).alias("oid"),
        names.parsed_cid(path).alias("cid"),
        names.parsed_year(path).alias("year"),
    )


def chips(chip_files: DataFrame) -> DataFrame:
    """Catalog rows whose names parse (non-null oid), with ``date`` as the year."""
    return (chip_catalog(chip_files).where(F.col("oid").isNotNull())
            .withColumnRenamed("year", "date"))


def orphan_chips(chip_files: DataFrame, draws: DataFrame) -> DataFrame:
    """Chips whose polygon is unknown ('no_polygon') or has no stratum ('no_stratum')."""
    polygons = draws.select(F.col("objectid").alias("oid"), F.col("k"), F.lit(True).alias("_known"))
    joined = chips(chip_files).join(polygons, "oid", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("no_polygon"))
              .when(F.col("k").isNull(), F.lit("no_stratum")))
    return (joined.select("file_path", "oid", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def labelled_chips(chip_files: DataFrame, draws: DataFrame, labels: DataFrame) -> DataFrame:
    """Every parsed chip paired with each clean label record of its polygon.

    ``labels`` is a survey_labels result. Chips of unknown polygons keep a null
    stratum; chips without a label record drop out. Repeat surveys multiply rows.
    """
    # One row per polygon, so that the chips are joined once: Spark splits a polygon with very many chips
    # in a single join, but not in two joins on the same key.
    strata = draws.select(F.col("objectid").alias("draw"), F.col("k").cast("int").alias("k"))
    polygons = labels.groupBy("draw").agg(F.collect_list(F.struct("label")).alias("labels")).join(strata, "draw", "left")
    listed = chips(chip_files)
    return (listed.join(polygons, listed["oid"] == polygons["draw"])
            .select("file_path", "oid", "cid", "date", "k", "draw", F.inline("labels")))
