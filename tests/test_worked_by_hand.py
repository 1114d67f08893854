"""Small synthetic test cases with hand-computed expected values, independent of any reference implementation."""

import math
from datetime import date, datetime

import numpy as np
from pyspark.sql.functions import concat, lit, substring

from cohortlab.operators import (
    audits,
    evaluation,
    gene_statistics,
    graph,
    normalization,
    roc,
)
from cohortlab.operators.deliveries import top_genes_by_month
from cohortlab.operators.matrix import FeatureMatrix
from cohortlab.operators.network import differential_correlations
from cohortlab.sources.tables import SCHEMAS, create_local_dataframe
from tests.made_up import (
    EXPRESSION_FILE_SUFFIX,
    NAN,
    make_clinical_form,
    make_profiles_df,
    table,
)
from tests.support import assert_same_rows

A, B, C = (f"{name}{EXPRESSION_FILE_SUFFIX}" for name in "abc")


def rows(spark, table_name: str, *values: tuple):
    return create_local_dataframe(spark, values, SCHEMAS[table_name])


def make_predictions_df(spark):
    predictions = [
        (1, 1.0, 0.9),
        (1, 0.0, 0.8),
        (1, 1.0, 0.7),
        (1, 1.0, 0.5),
        (2, 0.0, 0.5),
        (2, 0.0, 0.1),
        (2, -1.0, 0.3),
    ]
    return rows(spark, "fold_predictions", *((7, *row) for row in predictions))


def assign_sites(cohort_df, site_letters: str):
    """Set ``patient_id`` so that file ``i`` belongs to the site given by ``site_letters[i]``."""
    site = substring(lit(site_letters), substring("file", 2, 5).cast("int") + 1, lit(1))
    return cohort_df.withColumn("patient_id", concat(lit("TEST-"), site, lit("1-0000")))


def test_class_balance(spark):
    expected = [(7, 1, 3, 1, 0, 0.75, 0.25, 0.5), (7, 2, 0, 2, 1, 0.0, 1.0, 0.5)]
    assert_same_rows(evaluation.class_balance(make_predictions_df(spark)), expected)


def test_average_precision(spark):
    assert_same_rows(
        roc.average_precision(make_predictions_df(spark)),
        [(7, 0.5, (1 + 2 / 3 + 3 / 5) / 3)],
    )


def test_find_best_threshold_breaks_ties_by_highest_threshold(spark):
    assert_same_rows(
        roc.find_best_threshold(make_predictions_df(spark)),
        [(7, 0.9, 1, 0, 3, 2, 1 / 3, 1.0)],
    )


def test_tied_scores_fall_in_same_decile(spark):
    deciles_df = roc.decile_calibration(make_predictions_df(spark)).select(
        "decile", "predictions", "min_score", "lift"
    )
    expected = [
        (1, 1, 0.1, 0.0),
        (2, 2, 0.5, 1.0),
        (6, 1, 0.7, 2.0),
        (7, 1, 0.8, 0.0),
        (9, 1, 0.9, 2.0),
    ]
    assert_same_rows(deciles_df, expected)


def test_model_comparison(spark):
    summaries = [
        ("regression", "default", 4, 0.8, 0.06),
        ("svm", "C=1", 9, 0.7, 0.12),
        ("svm", "once", 1, 0.9, None),
    ]
    schema = "model string, setting string, runs bigint, mean_auc double, sd_auc double"
    expected = [
        ("regression", "default", "svm", "C=1", 0.1, 0.05, 0.002002, 0.197998, "a")
    ]
    assert_same_rows(
        evaluation.compare_models(create_local_dataframe(spark, summaries, schema)),
        expected,
        1e-6,
    )


def test_confidence_intervals_for_published_runs(spark):
    # Pooled AUCs of repeated cross-validations on a lung adenocarcinoma cohort.
    aucs_by_model = {
        "svm": [
            0.7141,
            0.7373,
            0.7093,
            0.6888,
            0.682,
            0.7083,
            0.6905,
            0.7043,
            0.6923,
            0.7146,
            0.6924,
            0.7138,
        ],
        "regression": [0.7325, 0.7434, 0.7563, 0.754, 0.7229, 0.7703, 0.7528, 0.7679],
    }
    runs = [
        (f"{model}{run}", model, None, 1, 1, auc)
        for model in aucs_by_model
        for run, auc in enumerate(aucs_by_model[model])
    ]
    schema = "run_id string, model string, setting string, positives int, negatives int, auc double"
    runs = create_local_dataframe(spark, runs, schema)
    summary_df = evaluation.summarize_runs(runs.drop("model", "setting"), runs).select(
        "model", "mean_auc", "low", "high"
    )
    assert_same_rows(
        summary_df,
        [("svm", 0.7040, 0.6952, 0.7127), ("regression", 0.7500, 0.7387, 0.7614)],
        5e-5,
    )


def test_delong_paired_comparison(spark):
    score_rows = [
        (1.0, 4.0, 4.0),
        (1.0, 3.0, 1.0),
        (0.0, 2.0, 1.0),
        (0.0, 1.0, 0.0),
        (1.0, 9.0, None),
    ]
    scores_df = create_local_dataframe(
        spark, score_rows, "label double, a_score double, b_score double"
    )
    expected_stats = (1.0, 0.875, 0.125, 0.125 * 2**0.5, 0.5**0.5, math.erfc(0.5))
    assert_same_rows(
        evaluation.run_delong_test(scores_df, "a", "b"),
        [(*row, *expected_stats) for row in score_rows[:4]],
    )


def test_differential_expression(spark):
    cohort_df = make_profiles_df(
        spark, np.array([[1], [3], [4], [6], [8]]), labels=[0, 0, 1, 1, 1]
    )
    expected = [(0, 2, 3, 2.0, 6.0, 2**0.5, 2.0, 3.0, 4 / (7 / 3) ** 0.5)]
    assert_same_rows(gene_statistics.differential_expression(cohort_df), expected)


def test_site_effects(spark):
    cohort_df = assign_sites(
        make_profiles_df(spark, np.array([[1], [3], [5], [7]])), "AABB"
    )
    assert_same_rows(
        gene_statistics.compute_site_anova(cohort_df), [(0, 4, 2, 0.8, 8.0)]
    )


def test_site_correction_preserves_label_effect(spark):
    cohort_df = assign_sites(
        make_profiles_df(spark, np.array([[1], [3], [13], [13]]), labels=[0, 1, 1, 1]),
        "AABB",
    )
    corrected_df = normalization.correct_site_effects(cohort_df).select(
        "site", "corrected"
    )
    assert_same_rows(corrected_df, [("A1", 6.0), ("A1", 8.0), ("B1", 8.0), ("B1", 8.0)])


def test_quantile_normalization_with_ties_and_missing_values(spark):
    normalized_df = normalization.quantile_normalize(
        make_profiles_df(spark, np.array([[9, 3, 6], [0, 0, 6], [NAN, 3, NAN]]))
    )
    expected = [(0, 6.0), (1, 2.0), (2, 3.0), (0, 2.5), (1, 2.5), (2, 6.0), (1, 3.0)]
    assert_same_rows(normalized_df.select("gene_id", "normalized"), expected)


def test_differential_coexpression(spark):
    values = np.array([[1, 1], [2, 3], [3, 2], [4, 4], [2, 4], [3, 5], [4, 2], [5, 3]])
    matrix = FeatureMatrix.of(make_profiles_df(spark, values, labels=[0] * 4 + [1] * 4))
    assert_same_rows(
        differential_correlations(matrix), [(0, 1, 0.8, -0.6, -math.log(6) / 2**0.5)]
    )


def test_hub_statistics_for_triangle_with_pendant_node(spark):
    edge_rows = [(1, 2, 0.6), (1, 3, -0.7), (2, 3, 0.8), (3, 4, 0.9)]
    edges_df = create_local_dataframe(
        spark, edge_rows, "gene_a int, gene_b int, weight double"
    )
    expected = [
        (1, 2, 1.3, 1, 1.0, 2),
        (2, 2, 1.4, 1, 1.0, 2),
        (3, 3, 2.4, 1, 1 / 3, 1),
    ]
    expected += [(4, 1, 0.9, 0, None, 4), (5, 0, 0.0, 0, None, 5)]
    assert_same_rows(
        graph.hub_statistics(spark.range(1, 6).toDF("gene_id"), edges_df), expected
    )


def test_lower_count_in_later_delivery_changes_monthly_top_genes(spark):
    counts_by_file = {A: (1.0, 1.0), B: (1.0, 2.0), C: (5.0, 3.0)}
    lines = [
        (file, f"|{gene}", count, 1)
        for file in counts_by_file
        for gene, count in enumerate(counts_by_file[file], 1)
    ]
    deliveries = [
        {"delivery_id": month, "received_at": datetime(2024, month, 9)}
        for month in (1, 3, 4)
    ]
    monthly_df = top_genes_by_month(
        create_local_dataframe(
            spark, [(A, 0.0), (B, 0.0), (C, 1.0)], "file string, label double"
        ),
        rows(spark, "expression_raw", *lines, (C, "|1", 1.0, 3), (C, "|2", 0.0, 99)),
        table(spark, "file_deliveries", deliveries),
        k=1,
    )
    expected = [(1, 1, 1.0, True), (3, 2, 3**0.5 / 2, True), (4, 2, 3**0.5 / 2, False)]
    assert_same_rows(
        monthly_df,
        [
            (date(2024, month, 1), gene, 1, 3, r, is_new)
            for month, gene, r, is_new in expected
        ],
    )


def test_audit_expression_files(spark):
    lines = [
        ("|1", 1.0),
        ("|1", 2.0),
        ("|2", 5.0),
        ("x|2", 5.0),
        ("|3", NAN),
        ("none", NAN),
        (None, 1.0),
    ]
    audit_df = audits.audit_expression_files(
        rows(spark, "expression_raw", *((A, *line, 1) for line in lines))
    )
    assert_same_rows(audit_df, [(A, True, 7, 2, 1, 2, 2, 1)])


def test_audit_linkage(spark):
    default_id, staged_id, unstaged_id, unknown_id = (
        f"TEST-A1-000{i}" for i in range(4)
    )
    clinical_df = table(
        spark,
        "clinical_raw",
        [
            make_clinical_form(default_id),
            make_clinical_form(staged_id, node_stage="N1"),
            make_clinical_form(unstaged_id, node_stage="NX"),
        ],
    )
    sample_map_df = rows(
        spark,
        "sample_map",
        (A, default_id),
        (A, staged_id),
        (B, unstaged_id),
        (C, unknown_id),
        (f"d{EXPRESSION_FILE_SUFFIX}", default_id),
    )
    lines_df = rows(
        spark,
        "expression_raw",
        *(
            (file, "|1", 1.0, 1)
            for file in (A, B, C, f"e{EXPRESSION_FILE_SUFFIX}", "notes")
        ),
    )
    expected = [
        (A, "included", 2, True),
        (B, "rejected_patient", 1, False),
        (C, "unknown_patient", 1, False),
    ]
    expected += [
        (f"d{EXPRESSION_FILE_SUFFIX}", "no_expression", 1, False),
        (f"e{EXPRESSION_FILE_SUFFIX}", "unmapped", 0, False),
    ]
    assert_same_rows(
        audits.audit_linkage(clinical_df, sample_map_df, lines_df),
        [*expected, ("notes", "not_gene_file", 0, False)],
    )


def test_reconcile_deliveries(spark):
    declared_counts = {1: 2, 2: 2, 3: 1, 4: None, 5: 3}
    deliveries = [
        (delivery_id, A, None, None, datetime(2024, 1, 9 - delivery_id), n_lines)
        for delivery_id, n_lines in declared_counts.items()
    ]
    lines_df = rows(
        spark,
        "expression_raw",
        *((A, "|1", 1.0, delivery_id) for delivery_id in (1, 1, 2, 3, 3, 4, 6)),
    )
    reconciled_df = audits.reconcile_deliveries(
        rows(spark, "file_deliveries", *deliveries), lines_df
    )
    expected = [
        (1, "complete", 5),
        (2, "short", 4),
        (3, "long", 3),
        (4, "undeclared", 2),
        (5, "empty", 1),
    ]
    assert_same_rows(
        reconciled_df.select("delivery_id", "status", "arrival_no"),
        [*expected, (6, "unlisted", None)],
    )
