import numpy as np
import pytest
from cohortlab.models.components import principal_component_scores
from cohortlab.models.design import HOLDOUT_FIT, Design
from cohortlab.models.regression import fit_regression
from cohortlab.models.store import load_model, save_model
from cohortlab.models.subtypes import find_subtypes
from cohortlab.sources.tables import create_local_dataframe
from tests import brute_force
from tests.made_up import make_profiles_df
from tests.support import assert_close


def make_features_df(spark, values: np.ndarray, labels):
    rows = [
        (f"f{i}", float(label), row)
        for i, (row, label) in enumerate(zip(values.tolist(), labels))
    ]
    return create_local_dataframe(
        spark, rows, "file string, label double, features array<double>"
    )


@pytest.fixture(scope="module")
def design(spark) -> Design:
    rng = np.random.default_rng(5)
    labels = rng.integers(2, size=200)
    values = np.c_[
        rng.normal(size=(200, 6)) + np.outer(labels, [1, -1, 0.5, 0, 0, 0]),
        np.full(200, 0.1),
    ]
    return Design.holdout(make_features_df(spark, values, labels))


def test_model_save_load_round_trip(spark, design, tmp_path):
    model = fit_regression(design)[HOLDOUT_FIT]
    save_model(spark, model, [3, 17], str(tmp_path / "model"))
    loaded = load_model(spark, str(tmp_path / "model"))
    assert loaded.gene_ids == [3, 17]
    assert design.rows.where(loaded.model.score() != model.score()).isEmpty()


def test_pca_variances_match_eigenvalues_when_genes_span_multiple_blocks(spark):
    values = np.random.default_rng(2).normal(size=(80, 75))
    scores = principal_component_scores(
        make_profiles_df(spark, values), block_cells=1
    ).toPandas()
    expected = np.linalg.eigvalsh(np.corrcoef(values.T))[::-1][:5]
    assert_close(scores.groupby("component").score.var() / expected, np.ones(5), 1e-3)


@pytest.mark.parametrize("sizes", [[1], [1, 30], [1, 1, 1]])
def test_subtype_count_does_not_exceed_distinct_points(spark, sizes):
    values = np.repeat(
        [[0.1001, 7.0], [0.1, 7.0], [900.0, 7.0]][: len(sizes)], sizes, axis=0
    )
    subtypes = find_subtypes(
        make_features_df(spark, values, [0] * len(values))
    ).toPandas()
    assert sorted(subtypes.groupby("subtype").size()) == sizes
    assert subtypes.distance.max() < 1e-9


@pytest.mark.parametrize("seed", range(10))
def test_imbalanced_subtypes_match_ground_truth_inertia(spark, monkeypatch, seed):
    monkeypatch.setattr(
        "cohortlab.models.subtypes.SAMPLE_ROWS", 300 if seed % 2 else 4096
    )
    rng = np.random.default_rng(seed)
    true_clusters = rng.choice(4, 600, p=[0.6, 0.25, 0.1, 0.05])
    values = 1.5 * rng.normal(size=(4, 100))[true_clusters] + rng.normal(
        size=(600, 100)
    )
    subtypes = find_subtypes(make_features_df(spark, values, range(600))).toPandas()
    standardized = brute_force.standardize(values, values)
    assert (subtypes.distance**2).sum() <= 1.001 * sum(
        standardized[true_clusters == cluster].var(axis=0).sum()
        for cluster in true_clusters
    )
