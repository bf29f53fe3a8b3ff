"""Reading the project's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("scenes", "scene_pixels", "draws", "transects", "chip_files", "experiments", "epoch_log", "chip_scores")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        # Each table is resolved once per instance (file listing and footer reads).
        if name in TABLES:
            df = read_table(self.spark, self.folder, name)
            setattr(self, name, df)
            return df
        raise AttributeError(name)

    def signature(self, names=TABLES) -> tuple:
        """(name, modification time, bytes, files) of each named table, from file metadata
        only: it changes when a table is rewritten, so derived results keyed by it stay current."""
        sc = self.spark.sparkContext
        conf = sc._jsc.hadoopConfiguration()
        out = []
        for name in names:
            path = sc._jvm.org.apache.hadoop.fs.Path(f"{self.folder.rstrip('/')}/{name}.parquet")
            fs = path.getFileSystem(conf)
            summary = fs.getContentSummary(path)
            out.append((name, fs.getFileStatus(path).getModificationTime(), summary.getLength(),
                        summary.getFileCount()))
        return tuple(out)

    def chip_paths(self) -> DataFrame:
        """The chip listing without contents: a path-only projection skips the binary column."""
        return self.chip_files.select("path")
