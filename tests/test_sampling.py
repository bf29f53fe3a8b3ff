import pytest

from chiplab.plans import sampling
from tests.oracle import assert_matches

CASES = [
    (sampling.top_classes, sampling.TOP_CLASSES_SQL),
    (sampling.split_label_counts, sampling.SPLIT_LABEL_COUNTS_SQL),
    (sampling.class_priors, sampling.CLASS_PRIORS_SQL),
    (sampling.curriculum_weights, sampling.CURRICULUM_WEIGHTS_SQL),
    (sampling.label_dictionary, sampling.LABEL_DICTIONARY_SQL),
    (sampling.split_rows, sampling.SPLIT_ROWS_SQL),
    (sampling.epoch_training_rows, sampling.EPOCH_TRAINING_ROWS_SQL),
    (sampling.weighted_draw, sampling.WEIGHTED_DRAW_SQL),
    (sampling.batch_assignment, sampling.BATCH_ASSIGNMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), sql, folder)


def test_repeat_surveys_draw_their_own_random_numbers(spark):
    from chiplab.operators import sampling as ops

    rows = spark.createDataFrame([("a.npy", "x")] * 40 + [("b.npy", "y")] * 10, "file_path string, label string")
    rows = ops.number_copies(rows).selectExpr("*", "1.0D weight")
    shares = [ops.weighted_draw(rows, 10, seed).where("label = 'x'").count() / 10 for seed in range(12)]
    assert abs(sum(shares) / len(shares) - 0.8) < 0.12
    assert len(set(shares)) > 1


def test_confusion_matrix_is_all_zeros_without_predictions(spark):
    from chiplab.operators import metrics

    experiments = spark.createDataFrame([("e", ["x", "y"])], "experiment string, class_names array<string>")
    none = spark.createDataFrame([], "experiment string, true string, predicted string")
    got = sorted(map(tuple, metrics.confusion_matrix(none, experiments).collect()))
    assert got == [("e", "x", "x", 0), ("e", "x", "y", 0), ("e", "y", "x", 0), ("e", "y", "y", 0)]


def test_rows_beside_a_very_rare_class_are_all_ranked(spark):
    """With a share of 0.0005, the softmax weight of the common class is below the smallest double."""
    from chiplab.operators import sampling as ops
    priors = spark.createDataFrame([("common", 0.9995), ("rare", 0.0005)], "label string, share double")
    weights = ops.curriculum_weights(priors, 2)
    assert all(r.weight > 0 for r in weights.collect()) and abs(sum(r.weight for r in weights.collect()) - 1) < 1e-12
    rows = spark.createDataFrame([(f"f{k}", "rare" if k == 5 else "common", 1) for k in range(2000)], "file_path string, label string, copy int")
    rows = rows.join(weights.select("label", "weight"), "label")
    ranks = {r.file_path: r.draw_rank for r in ops.draw_ranks(rows, 7, 2).collect()}
    assert sorted(ranks.values()) == list(range(1, 2001)) and ranks["f5"] == 1
    assert ops.weighted_draw(rows, 5000).count() == 2000
