import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohortlab.operators import ordering, roc
from cohortlab.operators.bootstrap import bootstrap_aucs
from cohortlab.operators.evaluation import summarize_runs
from cohortlab.sources.tables import create_local_dataframe
from tests.support import assert_same_rows


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr(ordering, "KEYS_PER_BUCKET", 20)


@pytest.fixture(scope="module")
def noisy(spark):
    label = (col("id") % 3 == 0).cast("double")
    score = F.round(label + F.hash("id") / 1e9, 2)
    return spark.range(900).select(
        lit(1).alias("run_id"), label.alias("label"), score.alias("score")
    )


def test_roc_curve_and_auc_handle_tied_scores(spark):
    rows = [(1.0, 0.9), (0.0, 0.8), (1.0, 0.7), (1.0, 0.5), (0.0, 0.5), (0.0, 0.1)]
    predictions_df = create_local_dataframe(spark, rows, "label double, score double")
    expected = [(0.9, 1, 0), (0.8, 1, 1), (0.7, 2, 1), (0.5, 3, 2), (0.1, 3, 3)]
    assert_same_rows(
        roc.roc_curve(predictions_df, group=[]).select("threshold", "tp", "fp"),
        expected,
    )
    assert_same_rows(roc.area_under_curve(predictions_df, group=[]), [(3, 3, 13 / 18)])


def test_auc_matches_spark_ml_and_negated_scores_give_complement(noisy, small_buckets):
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(noisy)
    assert roc.area_under_curve(noisy).first().auc == pytest.approx(expected)
    assert roc.area_under_curve(
        noisy.withColumn("score", -col("score"))
    ).first().auc == pytest.approx(1 - expected)


def test_bucketed_bootstrap_matches_delong_and_is_deterministic(noisy, small_buckets):
    resampled = bootstrap_aucs(noisy, resamples=400).toArrow()
    delong = roc.delong_interval(noisy).first()
    observed_auc, resampled_aucs = np.split(
        resampled.sort_by("resample")["auc"].to_numpy(), [1]
    )
    assert observed_auc == pytest.approx([delong.auc]) and len(resampled_aucs) == 400
    assert resampled_aucs.mean() == pytest.approx(delong.auc, abs=delong.se / 4)
    assert resampled_aucs.std() == pytest.approx(delong.se, rel=0.15)
    assert_same_rows(
        bootstrap_aucs(noisy.repartition(3), resamples=400), resampled, tolerance=0
    )


def test_summarize_runs_confidence_interval_uses_normal_quantile(spark):
    auc_rows = [
        (1, 1, 3, 0.6),
        (2, 1, 3, 0.7),
        (3, 1, 3, 0.8),
        (4, 0, 3, None),
        (99, 5, 5, 0.1),
    ]
    run_aucs_df = create_local_dataframe(
        spark, auc_rows, "run_id int, positives bigint, negatives bigint, auc double"
    )
    runs_df = create_local_dataframe(
        spark,
        [(run_id, "svm", None) for run_id in range(1, 6)],
        "run_id int, model string, setting string",
    )
    expected = [("svm", "default", 3, 0.7, 0.1, 0.5868414, 0.8131586, 15, 0.2, 0.8)]
    assert_same_rows(summarize_runs(run_aucs_df, runs_df), expected, 1e-6)
