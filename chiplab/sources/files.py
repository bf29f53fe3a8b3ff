"""Listing files by name, without reading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """(path) of every file at any depth below ``folder`` whose base name matches the glob ``pattern``.

    Paths begin with a slash and continue below ``folder``, with blanks, brackets and other characters as they are. Names
    that begin with a dot or an underscore, which are hidden to Spark, and empty files are left out.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toString()
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
             .load(folder.translate(str.maketrans({c: "\\" + c for c in "[]{}*?\\"}))))
    return found.select(F.substring("path", len(root) + 1, 1 << 30).alias("path"))
