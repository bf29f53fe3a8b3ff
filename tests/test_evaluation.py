import csv

import pytest
from pyspark.sql import functions as F

from chiplab.functions import logits
from chiplab.sources import reports


def test_each_report_has_only_its_own_classes(spark, tmp_path):
    rows = [("a", "Acer", 0.5, 1.0, 0.25, 4), ("a", 'odd, "name"', 1.0, 0.0, 0.0, 1), ("a", "accuracy", None, None, 0.8, 5),
            ("a", "macro avg", 0.75, 0.5, 0.125, 5), ("b", "Ulmus", 1.0, 1.0, 1.0, 2)]
    report = spark.createDataFrame(rows, "experiment string, name string, precision double, recall double, f1 double, support long")
    path = reports.write_reports(report, str(tmp_path / "report"))
    files = {e: list((tmp_path / "report" / f"experiment={e}").glob("part-*")) for e in "ab"}
    assert [len(f) for f in files.values()] == [1, 1] and path == str(tmp_path / "report")
    tables = {e: list(csv.reader(f[0].read_text().splitlines())) for e, f in files.items()}
    assert tables["a"] == [["metric", "Acer", 'odd, "name"', "accuracy", "macro avg"], ["precision", "0.5", "1.0", "", "0.75"],
                           ["recall", "1.0", "0.0", "", "0.5"], ["f1-score", "0.25", "0.0", "0.8", "0.125"],
                           ["support", "4.0", "1.0", "5.0", "5.0"]]
    assert tables["b"][0] == ["metric", "Ulmus"]


def test_divergence_of_worked_example(spark):
    rows = spark.createDataFrame([([2.0, 1.0, 0.0], [0.5, 0.5, 0.0], [1.0, 0.0, 0.0])],
                                 "z array<double>, soft array<double>, hard array<double>")
    soft, hard, loss = rows.select(logits.kl_divergence(F.col("z"), F.col("soft")), logits.kl_divergence(F.col("z"), F.col("hard")),
                                   logits.cross_entropy(F.col("z"), F.lit(0))).first()
    assert soft == pytest.approx(0.214459, abs=1e-6)
    assert hard == pytest.approx(loss, abs=1e-12)
