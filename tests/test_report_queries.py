"""Compare the reports and follow-up studies with SQL and NumPy reference results for their components."""

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, when
from cohortlab.operators.normalization import compare_site_corrected_selection
from cohortlab.plans.reports import report_candidate_genes
from cohortlab.queries.inputs import load_study_inputs
from tests.brute_force import auc, descent, standardize, score
from tests.made_up import make_profiles_df
from tests.support import Dataset, assert_close, assert_same_rows
from tests.test_model_queries import ReferenceFeatureMatrix


def load_dataset_inputs(dataset: Dataset) -> list:
    return load_study_inputs(dataset.spark, str(dataset.folder))


def test_candidate_report_matches_source_queries(dataset, tmp_path):
    report = (
        report_candidate_genes(*load_dataset_inputs(dataset), str(tmp_path))
        .toPandas()
        .set_index("gene_id")
        .sort_index()
    )
    assert_same_rows(
        dataset.spark.read.parquet(str(tmp_path / "symbols")),
        dataset.stated("gene_symbols"),
    )
    ranked_symbols = dataset.expected("gene_symbols").sort_values(
        ["files", "symbol"], ascending=[False, True]
    )
    most_common_symbols = ranked_symbols.groupby("gene_id").symbol.first()[report.index]
    assert (
        report.symbol.fillna("?").tolist()
        == most_common_symbols.replace("", "?").tolist()
        and "?" not in report.symbol.tolist()
    )

    assert_close(report.gene_rank, dataset.expected("top_genes", "gene_id").gene_rank)
    sources_by_column = {
        "r": dataset.expected("top_genes", "gene_id"),
        "fold_change": dataset.expected("differential_expression", "gene_id"),
        "q_value": dataset.actual("gene_false_discovery", "gene_id"),
        "partial_r": dataset.actual("adjusted_gene_correlation", "gene_id"),
        "site_share": dataset.expected("site_batch_effects", "gene_id"),
        "degree": dataset.expected("network_nodes", "gene_id"),
    }
    for column, source in sources_by_column.items():
        assert_close(report[column], source[column].reindex(report.index))
    fold_counts = dataset.expected("fold_gene_selection").gene_id.value_counts()
    assert_close(report.folds_selected, fold_counts.reindex(report.index, fill_value=0))


def test_learning_curve(dataset):
    actual = dataset.actual("learning_curve", "percent")
    matrix = ReferenceFeatureMatrix(dataset)
    folds = [
        rows.sort_values("idx").index
        for _, rows in dataset.expected("kfold_split", "file").groupby("fold")
    ]
    assert list(actual.index) == list(range(10, 101, 10))
    for percent, row in actual.iterrows():
        test_scores = [pd.Series(dtype=float)]
        train_scores = [pd.Series(dtype=float)]
        for test_fold in folds if len(folds) > 1 else ():
            train_subsets = (
                files[: math.ceil(percent * len(files) / 100)]
                for files in folds
                if files is not test_fold
            )
            train = matrix.vectors.loc[np.concatenate(list(train_subsets))]
            test_scores.append(
                score(descent, train, matrix.labels, matrix.vectors.loc[test_fold])
            )
            train_scores.append(score(descent, train, matrix.labels, train))
        assert_close(
            row,
            [
                *matrix.quality(pd.concat(test_scores)),
                *matrix.quality(pd.concat(train_scores)),
            ],
        )


def test_site_correction_drops_site_confounded_gene(spark):
    labels = np.array([0, 0, 0, 1, 0, 1, 1, 1])
    is_second_site = np.arange(8) >= 4
    values = np.c_[
        0.1 + 0.7 * is_second_site,
        labels - 0.4 * is_second_site + [0, 2, -2, 0, 0, 2, -2, 0],
    ]
    patient_id = concat(
        when(col("file") >= "f00004", "TEST-B1-").otherwise("TEST-A1-"), "file"
    )
    comparison_df = compare_site_corrected_selection(
        make_profiles_df(spark, values, labels).withColumn("patient_id", patient_id),
        k=1,
    )
    assert_same_rows(
        comparison_df.drop("r", "corrected_r"),
        [(0, 1, None, "dropped"), (1, 2, 1, "entered")],
    )


def cosine_similarity_matrix(values: pd.DataFrame) -> pd.DataFrame:
    non_constant = values.loc[:, values.nunique() > 1]
    vectors = ((non_constant - non_constant.mean()) / non_constant.std()).fillna(0)
    vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    return vectors @ vectors.T


def assert_similar_pairs_found(
    actual: pd.DataFrame, exact_similarity: pd.DataFrame
) -> int:
    actual_pairs = set(zip(actual.file_a, actual.file_b))
    assert (
        len(actual_pairs) == len(actual)
        and (actual.file_a < actual.file_b).all()
        and (actual.similarity > 0.7).all()
    )
    assert_close(
        actual.similarity,
        [exact_similarity.at[a, b] for a, b in zip(actual.file_a, actual.file_b)],
    )
    expected_pairs = {
        (exact_similarity.index[a], exact_similarity.index[b])
        for a, b in np.argwhere(np.triu(exact_similarity >= 0.8, 1))
    }
    assert len(expected_pairs & actual_pairs) >= 0.98 * len(expected_pairs)
    return len(expected_pairs)
