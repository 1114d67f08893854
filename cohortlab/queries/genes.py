"""Queries that compute per-gene statistics and select the genes associated with metastasis."""

from pyspark.sql import DataFrame, SparkSession

from cohortlab.models.elimination import run_recursive_gene_elimination
from cohortlab.operators import gene_statistics, selection
from cohortlab.operators.deliveries import top_genes_by_month
from cohortlab.operators.normalization import compare_site_corrected_selection
from cohortlab.operators.permutation import permutation_test
from cohortlab.operators.splits import patient_kfold_split
from cohortlab.plans.reports import report_candidate_genes
from cohortlab.queries.inputs import (
    load_cohort,
    load_profiles,
    load_samples,
    load_study_inputs,
)
from cohortlab.sources.tables import read_table
from cohortlab.workspace import cached, create_work_directory


def gene_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gene's Pearson correlation with the metastasis label."""
    return selection.gene_correlations(load_cohort(spark, data_dir))


def top_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 100 genes by absolute correlation with metastasis."""
    return selection.top_genes(load_cohort(spark, data_dir))


def subgroup_top_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most correlated genes within each gender and smoking subgroup."""
    return selection.top_genes_by_subgroup(load_cohort(spark, data_dir))


def fold_gene_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select genes on each fold's training patients and count the folds that select each gene."""
    with cached(load_cohort(spark, data_dir)) as cohort:
        folds = patient_kfold_split(cohort.select("file", "patient_id")).select(
            "file", "fold"
        )
        return selection.top_genes_by_fold(cohort.join(folds, "file"))


def monthly_top_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top genes as of the end of each delivery month and flag the new entries."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("expression_raw", "file_deliveries")
    )
    return top_genes_by_month(load_samples(spark, data_dir), *tables)


def svm_recursive_gene_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 100 of all genes by SVM recursive feature elimination (SVM-RFE)."""
    return run_recursive_gene_elimination(load_cohort(spark, data_dir))


def differential_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gene's fold change and Welch t-statistic between samples with and without metastasis."""
    return gene_statistics.differential_expression(load_cohort(spark, data_dir))


def gene_false_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p-value and FDR q-value of each gene's correlation with metastasis."""
    return gene_statistics.add_fdr_q_values(gene_label_correlation(spark, data_dir))


def gene_permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a label permutation test on each gene's correlation, both per gene and family-wise."""
    return permutation_test(load_cohort(spark, data_dir))


def gene_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gene's AUC as a single marker of metastasis, a metric that is robust to outliers."""
    return gene_statistics.marker_auc(load_cohort(spark, data_dir))


def adjusted_gene_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gene's partial correlation with metastasis, controlling for the clinical factors."""
    return gene_statistics.compute_partial_correlations(load_cohort(spark, data_dir))


def site_batch_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each gene's variance explained by collection site."""
    return gene_statistics.compute_site_anova(load_cohort(spark, data_dir))


def approx_gene_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of each gene's expression across all gene files, using a mergeable sketch."""
    return gene_statistics.compute_approx_quantiles(load_profiles(spark, data_dir))


def site_corrected_top_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top 100 genes before and after site correction, to find those selected due to batch effects."""
    return compare_site_corrected_selection(load_cohort(spark, data_dir))


def candidate_gene_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each selected gene's symbol, effect size, significance, stability and possible confounding."""
    return report_candidate_genes(
        *load_study_inputs(spark, data_dir), create_work_directory(spark, "candidates")
    )
