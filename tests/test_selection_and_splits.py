import numpy as np
import pytest
from pyspark.sql.functions import concat, lit

from cohortlab.operators import network, splits
from cohortlab.operators.matrix import FeatureMatrix
from cohortlab.operators.permutation import permutation_test, permute_labels
from cohortlab.operators.selection import gene_correlations, top_genes
from tests import brute_force
from tests.made_up import NAN, make_profiles_df
from tests.support import assert_same_rows, collect_tuples

LABELS = [0, 0, 0, 1, 1, 1]
COUNTS_BY_GENE = {
    2: [1, 2, 3, 4, 5, 6],
    10: [2, 1, 4, 3, 7, 9],
    30: [6, 5, 5, 2, 3, 1],
    40: [9, 4, 7, 5, 1, 2],
    50: [0.1] * 6,
    60: [1, 2, 3, 3, 2, 1],
}
EXPRESSION_MATRIX = np.array(list(COUNTS_BY_GENE.values())).T


def samples(spark, count: int):
    return spark.range(count).select(concat(lit("f"), "id").alias("file"))


def test_genes_are_ranked_by_absolute_correlation_and_ordered_by_numeric_id(spark):
    expected = [
        (2, 2, 1, 0.878310),
        (10, 4, 2, 0.712069),
        (30, 1, 3, -0.928477),
        (40, 3, 4, -0.727607),
    ]
    assert_same_rows(
        top_genes(
            make_profiles_df(spark, EXPRESSION_MATRIX, LABELS, list(COUNTS_BY_GENE)),
            k=4,
        ),
        expected,
        1e-6,
    )


def test_correlations_are_numerically_stable_with_large_offset(spark):
    baseline_df, shifted_df = (
        gene_correlations(make_profiles_df(spark, values, LABELS))
        for values in (EXPRESSION_MATRIX, 3 * EXPRESSION_MATRIX + 1e9)
    )
    assert_same_rows(shifted_df, baseline_df, 1e-6)


def test_networks_exclude_opposite_sign_pairs_and_zero_correlation_genes(spark):
    matrix = FeatureMatrix.of(
        make_profiles_df(spark, EXPRESSION_MATRIX, LABELS, list(COUNTS_BY_GENE))
    )
    pairs_df = network.pair_correlations(matrix)
    assert_same_rows(
        pairs_df.where("gene_a = 2 AND gene_b = 30"), [(2, 30, 6, -0.924222)], 1e-6
    )
    edges_df = network.network_edges(matrix.selected, pairs_df)
    assert_same_rows(edges_df, [(2, 10, 1, 0.903381), (30, 40, -1, 0.720604)], 1e-6)
    assert 60 in matrix.gene_ids
    assert_same_rows(
        network.network_nodes(matrix.selected).drop("size"),
        [(2, 1), (10, 1), (30, -1), (40, -1)],
    )


def test_file_missing_selected_gene_is_reported_not_imputed(spark):
    values = np.r_[EXPRESSION_MATRIX, [[1, NAN, 6, 9, NAN, 1]]]
    matrix = FeatureMatrix.of(
        make_profiles_df(spark, values, [*LABELS, 0], list(COUNTS_BY_GENE)), k=4
    )
    assert collect_tuples(matrix.incomplete) == [("f00006", "p6", [10])]
    assert (
        sorted(row.features[5:] for row in matrix.vectors.collect())
        == EXPRESSION_MATRIX[:, :4].tolist()
    )


@pytest.mark.parametrize(
    "count, held_out, sizes",
    [(9, 0, [1, 2, 2, 2, 2]), (23, 3, [4, 5, 4, 5, 5]), (420, 83, [84] * 5)],
)
def test_split_sizes(spark, count, held_out, sizes):
    assert (
        splits.holdout_split(samples(spark, count)).where("split = 'test'").count()
        == held_out
    )
    assert_same_rows(
        splits.kfold_split(samples(spark, count)).groupBy("fold").count(),
        list(enumerate(sizes, 1)),
    )


def test_repeated_kfold_is_deterministic_per_seed_regardless_of_partitioning(spark):
    folds = (
        splits.repeated_kfold_split(samples(spark, 200).repartition(7), [3, 1])
        .toPandas()
        .set_index("file")
        .folds
    )
    for seed_index, seed in enumerate([3, 1]):
        assert list(folds.str[seed_index]) == list(
            brute_force.assign_folds(folds.index, seed)
        )


def test_label_permutations_are_uniform_across_tasks(spark):
    cohort_df = make_profiles_df(spark, np.zeros((7, 1)), [1, 1, 0, 0, 0, 0, 0])
    permuted_labels = np.array(
        [
            row.shuffled
            for row in permute_labels(
                cohort_df, shuffles=4200, files_per_deal=2
            ).collect()
        ]
    )
    unique_permutations, counts = np.unique(permuted_labels, axis=1, return_counts=True)
    assert (unique_permutations.sum(axis=0) == 2).all() and len(counts) == 21
    assert np.abs(counts - 200).max() < 60


def test_permutation_test_is_independent_of_partitioning_and_block_width(spark):
    rng = np.random.default_rng(3)
    cohort_df = make_profiles_df(
        spark, rng.normal(size=(30, 9)), rng.integers(2, size=30)
    )
    assert_same_rows(
        permutation_test(cohort_df.repartition(3), block_width=4),
        permutation_test(cohort_df),
    )
