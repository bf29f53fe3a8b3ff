"""Writers for evaluation outputs: CSV in folders by experiment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_METRICS = ("precision", "recall", "f1", "support")
SUMMARY_NAMES = ("accuracy", "macro avg", "weighted avg")


def _cell(text: Column) -> Column:
    """Text as a CSV cell: quoted where it holds a comma, a quote or a line break."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\\r\\n]'), quoted).otherwise(text)


def report_tables(report: DataFrame) -> DataFrame:
    """(experiment, value): each experiment's report as CSV text, with a row per metric and a column for each of its own
    classes in binary order, then for accuracy, macro avg and weighted avg."""
    place = F.array_position(F.array(*map(F.lit, SUMMARY_NAMES)), F.col("name"))
    columns = F.array_sort(F.collect_list(F.struct(place.alias("place"), "name", *REPORT_METRICS)))
    tables = report.groupBy("experiment").agg(columns.alias("columns"))

    def line(title: str, cell) -> Column:
        return F.concat_ws(",", F.lit(title), F.transform("columns", cell))

    def metric_line(metric: str) -> Column:
        value = lambda c: F.coalesce(c[metric].cast("double").cast("string"), F.lit(""))
        return line("f1-score" if metric == "f1" else metric, value)

    lines = [line("metric", lambda c: _cell(c["name"])), *map(metric_line, REPORT_METRICS)]
    return tables.select("experiment", F.concat_ws("\n", *lines).alias("value"))


def write_reports(report: DataFrame, path: str) -> str:
    """One CSV text file for each experiment, in folders by experiment."""
    report_tables(report).write.mode("errorifexists").partitionBy("experiment").text(path)
    return path


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("errorifexists").option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path
