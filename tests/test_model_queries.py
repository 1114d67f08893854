"""Compare the model-fitting queries with NumPy reference models fitted on the full in-memory matrix."""

import functools
import math

import numpy as np
import pandas as pd
import pytest

from cohortlab.operators.clinical import CLINICAL_FACTORS
from tests import brute_force
from tests.brute_force import auc, cross_validate, descent, standardize, score, svm
from tests.support import assert_close


class ReferenceFeatureMatrix:
    """The feature matrix and its holdout and k-fold splits, computed by the reference SQL."""

    def __init__(self, dataset):
        self.vectors = dataset.expected("feature_matrix").pivot(
            index="file", columns="position", values="value"
        )
        self.genes = dataset.expected("top_genes", "gene_id")
        split = dataset.expected("holdout_split", "file")
        self.labels = split.label
        self.folds = dataset.expected("kfold_split", "file").fold
        self.train, self.test = (
            self.vectors[split.split == "train"],
            self.vectors[split.split == "test"],
        )

    def training_rows(self) -> tuple[np.ndarray, np.ndarray]:
        return (
            standardize(self.train.to_numpy(), self.train.to_numpy()),
            self.labels[self.train.index].to_numpy(),
        )

    def holdout_scores(self, fit_fn) -> pd.Series:
        return score(fit_fn, self.train, self.labels, self.test)

    def fold_scores(self, fit_fn) -> pd.Series:
        return cross_validate(fit_fn, self.vectors, self.labels, self.folds)

    def quality(self, scores: pd.Series) -> list[float]:
        scores = scores.dropna()
        labels = self.labels[scores.index]
        return [
            len(scores),
            auc(labels, scores.round(12)),
            math.sqrt(((scores - labels) ** 2).mean()),
        ]


@pytest.fixture(scope="session")
def matrix(dataset) -> ReferenceFeatureMatrix:
    return ReferenceFeatureMatrix(dataset)


def build_feature_vectors(
    samples: pd.DataFrame, expression_values: pd.DataFrame, gene_ids
) -> pd.DataFrame:
    expression = expression_values.pivot(
        index="file", columns="gene_id", values="expression"
    ).reindex(columns=sorted(gene_ids))
    return samples[list(CLINICAL_FACTORS)].join(expression).dropna()


def assert_margins_close(actual: pd.Series, expected: pd.Series) -> None:
    assert actual.isna().to_dict() == expected.isna().to_dict()
    assert not math.sqrt(((actual - expected) ** 2).mean()) > 0.02


def test_regression_holdout_scores(dataset, matrix):
    actual = dataset.actual("regression_holdout_scores", "file")
    assert_close(actual.score, matrix.holdout_scores(descent))
    assert_close(actual.label, matrix.labels[matrix.test.index])


@pytest.mark.parametrize(
    "name, balanced", [("svm_holdout_scores", False), ("balanced_svm_scores", True)]
)
def test_svm_holdout_scores(dataset, matrix, name, balanced):
    expected = matrix.holdout_scores(functools.partial(svm, balanced=balanced))
    assert_margins_close(dataset.actual(name, "file").score, expected)


def test_regression_weights(dataset, matrix):
    actual = dataset.actual("regression_weights", "position")
    assert actual.empty == matrix.vectors.empty
    if not actual.empty:
        weights, intercept = descent(*matrix.training_rows())
        assert_close(actual.weight, pd.Series([intercept, *weights]))
        assert_close(
            actual.gene_id, pd.Series([math.nan] * 6 + list(matrix.genes.index))
        )


def test_svm_weights_minimize_objective(dataset, matrix):
    actual = dataset.actual("svm_weights", "regularization", "position")
    assert list(actual.index) == [
        (strength, position)
        for strength in (1, 10)
        for position in matrix.vectors.columns
    ]
    for regularization, rows in actual.groupby("regularization"):
        svm_args = (*matrix.training_rows(), regularization)
        reference_loss = brute_force.svm_objective(svm(*svm_args)[0], *svm_args)
        assert (
            brute_force.svm_objective(rows.weight.to_numpy(), *svm_args)
            <= reference_loss + 1e-4
        )


def test_lasso_minimizes_objective_with_exact_zero_weights(dataset, matrix):
    actual = dataset.actual("lasso_variable_selection", "position").weight.to_numpy()
    assert (len(actual) == 0) == matrix.vectors.empty
    if len(actual):
        features, labels = matrix.training_rows()
        weights, intercept = brute_force.fit_lasso(features, labels, 0.02)

        def objective(w, b):
            return ((labels - features @ w - b) ** 2).mean() / 2 + 0.02 * np.abs(
                w
            ).sum()

        assert objective(actual[1:], actual[0]) <= objective(weights, intercept) + 1e-7
        assert not actual[1:][
            np.abs((labels - features @ weights - intercept) @ features / len(features))
            < 0.019
        ].any()


def test_regression_cv_scores(dataset, matrix):
    actual = dataset.actual("regression_cv_scores", "file")
    assert_close(actual.fold, matrix.folds)
    assert_close(actual.score, matrix.fold_scores(descent))


def test_svm_cv_scores(dataset, matrix):
    assert_margins_close(
        dataset.actual("svm_cv_scores", "file").score, matrix.fold_scores(svm)
    )


def test_metastasis_probability(dataset, matrix):
    actual = dataset.actual("metastasis_probability", "file")
    folds = dataset.expected("stratified_kfold_split", "file").fold
    log_odds = cross_validate(
        brute_force.logistic, matrix.vectors, matrix.labels, folds
    )
    assert_close(actual.fold, folds)
    assert_close(actual.probability, 1 / (1 + np.exp(-log_odds)), 1e-4)


def test_cross_validation_study(dataset, matrix):
    actual = dataset.actual("cross_validation_study", "model", "setting", "seed")
    experiments = {
        ("regression", "default"): (8, descent, 1e-6),
        ("svm", "C=1"): (12, svm, 0.01),
        ("svm", "C=10"): (5, functools.partial(svm, regularization=10), 0.01),
    }
    assert list(actual.index) == [
        (*key, seed + 1)
        for key, (num_runs, _, _) in experiments.items()
        for seed in range(num_runs)
    ]
    for key, (num_runs, fit_fn, tolerance) in experiments.items():
        rows = actual.loc[key]
        for seed in (1, num_runs):
            folds = brute_force.assign_folds(matrix.vectors.index, seed)
            num_files, expected_auc, _ = matrix.quality(
                cross_validate(fit_fn, matrix.vectors, matrix.labels, folds)
            )
            assert_close(
                [rows.files[seed], rows.auc[seed]], [num_files, expected_auc], tolerance
            )
        mean = rows.auc.mean()
        margin = brute_force.Z_95 * rows.auc.sem()
        assert_close(
            rows[["mean_auc", "low", "high"]],
            [[mean, mean - margin, mean + margin]] * num_runs,
        )


def test_gene_count_sweep(dataset, matrix):
    actual = dataset.actual("gene_count_sweep", "gene_limit")
    assert list(actual.index) == [0, 5, 10, 25, 50, 100]
    for limit, row in actual.iterrows():
        feature_positions = [
            1,
            2,
            3,
            4,
            5,
            *(matrix.genes.gene_order[matrix.genes.gene_rank <= limit] + 5),
        ]
        scores = cross_validate(
            descent,
            matrix.vectors.reindex(columns=feature_positions),
            matrix.labels,
            matrix.folds,
        )
        assert_close(row, [len(feature_positions), *matrix.quality(scores)])


def test_ridge_penalty_sweep(dataset, matrix):
    actual = dataset.actual("ridge_penalty_sweep", "penalty")
    assert list(actual.index) == [0.01, 0.1, 1, 10]
    for penalty, row in actual.iterrows():
        assert_close(
            row,
            matrix.quality(
                matrix.fold_scores(
                    functools.partial(brute_force.ridge, penalty=penalty)
                )
            ),
        )


def test_holdout_evaluation(dataset, matrix):
    actual = dataset.actual("holdout_evaluation", "model")
    labels = matrix.labels[matrix.test.index]
    assert list(actual.index) == (
        ["regression", "svm"] if 2 <= labels.sum() <= len(labels) - 2 else []
    )
    for row, fit_fn in zip(actual.itertuples(), (descent, svm)):
        concordance = (
            np.sign(
                np.subtract.outer(
                    *(matrix.holdout_scores(fit_fn)[labels == y].values for y in (1, 0))
                )
            )
            + 1
        ) / 2
        variance = sum(
            concordance.mean(axis=axis).var(ddof=1) / concordance.shape[1 - axis]
            for axis in (0, 1)
        )
        assert_close(
            [row.auc, row.se],
            [concordance.mean(), variance**0.5],
            1e-9 if fit_fn is descent else 0.01,
        )


def test_expression_subtypes(dataset, matrix):
    actual = dataset.actual("expression_subtypes", "file")
    assert_close(actual.label, matrix.labels)
    if actual.empty:
        return
    points = standardize(*[matrix.vectors.to_numpy()[:, 5:]] * 2)
    num_clusters = min(4, len(np.unique(points, axis=0)))
    assert sorted(actual.subtype.unique()) == list(range(1, num_clusters + 1))

    def compute_centroid_distances(assignments: np.ndarray) -> np.ndarray:
        centroids = [
            points[assignments == cluster].mean(axis=0)
            for cluster in np.unique(assignments)
        ]
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    distances = compute_centroid_distances(actual.subtype.to_numpy())
    assigned_distances = distances[np.arange(len(points)), actual.subtype - 1]
    assert_close(actual.distance, assigned_distances, 1e-6)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert_close(
        actual.metastasis_rate, actual.label.groupby(actual.subtype).transform("mean")
    )
    for seed in range(10 if len(points) >= 100 else 0):
        assignments = np.random.default_rng(seed).integers(
            num_clusters, size=len(points)
        )
        for _ in range(30):
            assignments = compute_centroid_distances(assignments).argmin(axis=1)
        assert (assigned_distances**2).sum() <= 1.1 * (
            compute_centroid_distances(assignments).min(axis=1) ** 2
        ).sum()


def test_paired_model_comparison(dataset, matrix):
    actual = dataset.actual("paired_model_comparison", "file")
    assert_close(actual.regression_score, matrix.fold_scores(descent).dropna())
    assert_margins_close(actual.svm_score, matrix.fold_scores(svm).dropna())
    is_positive = actual.label == 1
    if min(is_positive.sum(), (~is_positive).sum()) < 2:
        assert actual.loc[:, "regression_auc":].isna().all(axis=None)
        return
    model_scores = actual.regression_score.to_numpy(), actual.svm_score.to_numpy()
    regression_concordance, svm_concordance = (
        (np.sign(np.subtract.outer(scores[is_positive], scores[~is_positive])) + 1) / 2
        for scores in model_scores
    )
    differences = regression_concordance - svm_concordance
    se = math.sqrt(
        sum(
            differences.mean(axis=axis).var(ddof=1) / differences.shape[1 - axis]
            for axis in (0, 1)
        )
    )
    z = differences.mean() / se if se >= 1e-12 else math.nan
    expected_stats = [
        regression_concordance.mean(),
        svm_concordance.mean(),
        differences.mean(),
        se,
        z,
        math.erfc(abs(z) / math.sqrt(2)),
    ]
    assert_close(actual.loc[:, "regression_auc":], [expected_stats] * len(actual))


def test_model_selection_study(dataset, matrix):
    actual = dataset.actual("model_selection_study", "candidate", "seed")
    labels = matrix.labels[matrix.train.index]
    fit_fns = {
        "regression": descent,
        "svm C=1": svm,
        "svm C=10": functools.partial(svm, regularization=10),
    }
    assert list(actual.index) == [
        (candidate, seed) for candidate in fit_fns for seed in range(1, 6)
    ]
    for (candidate, seed), run in actual.iterrows():
        folds = pd.concat(
            brute_force.assign_folds(labels.index[labels == label], seed)
            for label in (0, 1)
        )
        scores = cross_validate(
            fit_fns[candidate], matrix.train, labels, folds[labels.index]
        )
        assert_close(
            [run.files, run.auc],
            matrix.quality(scores)[:2],
            1e-8 if candidate == "regression" else 0.01,
        )
    assert_close(actual.mean_auc, actual.groupby("candidate").auc.transform("mean"))
    best_candidate, _ = actual.mean_auc.round(9).fillna(-1).idxmax()
    assert list(actual.chosen) == [
        candidate == best_candidate for candidate, _ in actual.index
    ]
    holdout_auc = matrix.quality(matrix.holdout_scores(fit_fns[best_candidate]))[1]
    assert_close(
        actual.holdout_auc, np.where(actual.chosen, holdout_auc, math.nan), 0.02
    )
