import pytest

from chiplab.operators import assessment
from chiplab.plans import assessment as jobs
from tests.oracle import assert_matches


@pytest.mark.parametrize("job,sql", [
    (jobs.split_leakage, jobs.SPLIT_LEAKAGE_SQL), (jobs.watershed_vegetation, jobs.WATERSHED_VEGETATION_SQL),
    (jobs.area_estimates, jobs.AREA_ESTIMATES_SQL)], ids=["split_leakage", "watershed_vegetation", "area_estimates"])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), sql, folder)


def test_watershed_shares_of_worked_example(spark):
    votes = spark.createDataFrame([("e", 1, "a"), ("e", 2, "a"), ("e", 3, "b"), ("e", 4, "b"), ("e", 9, "b")],
                                  "experiment string, oid long, predicted string")
    draws = spark.createDataFrame([(1, "w", 10.0), (2, "w", None), (3, "w", 30.0), (4, None, None), (5, "w", 99.0)],
                                  "objectid long, huc12 string, area_acres double")
    rows = {(r.huc12, r.predicted): (r.n_polygons, r.acres, r.share) for r in assessment.watershed_vegetation(votes, draws).collect()}
    assert rows == {("w", "a"): (2, 10.0, 0.25), ("w", "b"): (1, 30.0, 0.75), (None, "b"): (1, None, None)}


def test_areas_of_worked_example(spark):
    """Of the 4 sampled polygons mapped as a, 3 are a; b has a single one, so its 50 acres stay unassessed."""
    votes = spark.createDataFrame([("e", k, "a" if k < 5 else "b") for k in range(7)], "experiment string, oid long, predicted string")
    draws = spark.createDataFrame([(k, 20.0 if k < 5 else 25.0) for k in range(7)], "objectid long, area_acres double")
    polygons = spark.createDataFrame([("e", k, "b" if k in (0, 5) else "a", k == 4) for k in range(6)],
                                     "experiment string, oid long, true string, seen boolean")
    experiments = spark.createDataFrame([("e", ["a", "b", "c"])], "experiment string, class_names array<string>")
    rows = {r["class"]: tuple(r)[2:] for r in assessment.area_estimates(votes, draws, polygons, experiments).collect()}
    error = (100.0**2 * 0.75 * 0.25 / 3) ** 0.5
    assert rows == {"a": (100.0, 75.0, pytest.approx(error), 50.0), "b": (50.0, 25.0, pytest.approx(error), 50.0), "c": (0.0, 0.0, 0.0, 50.0)}
