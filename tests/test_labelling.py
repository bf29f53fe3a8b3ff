import pytest

from chiplab.plans import labelling
from tests.oracle import assert_matches

CASES = [
    (labelling.survey_labels, labelling.SURVEY_LABELS_SQL),
    (labelling.flagged_surveys, labelling.FLAGGED_SURVEYS_SQL),
    (labelling.resolve_species, labelling.RESOLVE_SPECIES_SQL),
    (labelling.chip_catalog, labelling.CHIP_CATALOG_SQL),
    (labelling.orphan_chips, labelling.ORPHAN_CHIPS_SQL),
    (labelling.labelled_chips, labelling.LABELLED_CHIPS_SQL),
    (labelling.stratified_split, labelling.STRATIFIED_SPLIT_SQL),
    (labelling.strata_summary, labelling.STRATA_SUMMARY_SQL),
    (labelling.partition_table, labelling.PARTITION_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), sql, folder)


def test_quota_allocation_by_hand():
    from fractions import Fraction

    from chiplab.operators.split import allocate, split_quotas
    # N = 7, M = 7 - ceil(4.2) = 2; all floors are 0; remainders 4, 2, 2, 4, 2 -> strata 2 and 5.
    assert allocate({2: 2, 3: 1, 4: 1, 5: 2, 8: 1}, Fraction(3, 5)) == {2: 1, 3: 0, 4: 0, 5: 1, 8: 0}
    # N = 10: M = 4; floors 2, 1, 0 (n = 5, 3, 2); remainders 0, 2, 8 -> one leftover to stratum 3.
    assert allocate({1: 5, 2: 3, 3: 2}, Fraction(3, 5)) == {1: 2, 2: 1, 3: 1}
    q1, q2 = split_quotas({1: 5, 2: 3, 3: 2}, Fraction(3, 5), Fraction(1, 2))
    # The rest is 3, 2, 1 (N = 6): M = 3; floors 1, 1, 0; remainders 3, 0, 3 -> stratum 1 (tie to smaller).
    assert q2 == {1: 2, 2: 1, 3: 0}
    assert allocate({}, Fraction(1, 2)) == {}
    assert allocate({4: 1}, Fraction(3, 5)) == {4: 0}


def test_split_is_disjoint_complete_and_stable(spark, sf):
    from pyspark.sql import functions as F
    a = labelling.stratified_split(spark, sf)
    b = labelling.stratified_split(spark, sf)
    rows = a.collect()
    keys = [(r.oid, r.date) for r in rows]
    assert len(keys) == len(set(keys))
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b.collect()))
    assert {r.split for r in rows} <= {"train", "test", "val"}
    assert a.where(F.col("group").isin(1, 6, 7)).count() == 0


def test_ranks_do_not_depend_on_the_number_of_buckets(spark, sf):
    from chiplab.operators import split
    from chiplab.plans import common
    from chiplab.sources.tables import Tables
    _, units, _ = common.split_units(Tables(spark, sf))
    plain = split.stratified_split(units)
    bucketed = split.stratified_split(units, buckets=8)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, bucketed.collect()))


def test_split_is_reused_until_an_input_table_changes(spark, sf, tmp_path):
    from pyspark.sql import functions as F

    from chiplab.plans import common
    from chiplab.sources.tables import Tables
    folder = str(tmp_path / "tables")
    for name in ("chip_files", "draws", "transects"):
        spark.read.parquet(f"{sf}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    first = common.split_units(Tables(spark, folder))
    assert common.split_units(Tables(spark, folder)) is first
    n_units = first[2].count()
    # Keep the surveys of half the polygons only: the split must be recomputed from them.
    kept = spark.read.parquet(f"{sf}/transects.parquet").where(F.col("draw") % 2 == 0)
    kept.write.mode("overwrite").parquet(f"{folder}/transects.parquet")
    second = common.split_units(Tables(spark, folder))
    assert second is not first
    assert 0 < second[2].count() < n_units
    common._splits.clear()
    fresh = common.split_units(Tables(spark, folder))
    assert sorted(second[2].collect()) == sorted(fresh[2].collect())
