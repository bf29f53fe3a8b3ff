"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chiplab.llm.store import stored


def with_total_before(df: DataFrame, group: str, order: list[str], value: str, name: str) -> DataFrame:
    """``df`` plus column ``name``: the sum of ``value`` over the rows of the same ``group`` that come before.

    Rows are dealt by range of (group, order), so a group may span many partitions. Each partition sums its own rows
    and gets the total of the partitions before it; ``group`` and ``order`` must not be null.
    """
    ranged = stored(df.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()), "ranged")
    parts = ranged.groupBy("_part", group).agg(F.sum(value).alias("_n"))
    parts = parts.select("_part", group, (F.sum("_n").over(Window.partitionBy(group).orderBy("_part")) - F.col("_n"))
                         .alias("_before"))
    own = F.sum(value).over(Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return (ranged.withColumn("_own", own - F.col(value)).join(parts, ["_part", group])
            .withColumn(name, F.col("_own") + F.col("_before")).drop("_part", "_own", "_before"))
