"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chiplab.session import new_output_dir

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, rows_a_file: int = 0) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Cuts the lineage: a lost executor re-reads files instead of recomputing the chain. The shuffle files behind the table
    are dropped as soon as it is written, so a chain of tables holds the shuffles of one step at a time.

    Writers and readers hold many rows at once. ``rows_a_file`` bounds them for tables with rows of several MB.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_a_file).parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
