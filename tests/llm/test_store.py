"""Intermediate tables: what they leave on disk and how their rows are dealt to files."""

import time
from pathlib import Path

from chiplab.llm.store import stored


def shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {p for folder in folders for p in Path(folder.getPath()).rglob("shuffle_*.data")}


def test_shuffles_behind_a_stored_table_are_dropped(spark):
    before = shuffle_files(spark)
    table = stored(spark.range(10000).repartition(3, "id"), "made-up")
    for _ in range(50):
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left and table.distinct().count() == 10000


def test_rows_a_file_bounds_files(spark):
    table = stored(spark.range(20).coalesce(1), "made-up", rows_a_file=8)
    assert len(table.inputFiles()) == 3 and table.distinct().count() == 20
