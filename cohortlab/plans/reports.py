"""Reports on the candidate genes and on each patient's risk score with its top contributing features."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
    when,
)

from cohortlab.functions.statistics import abs_correlation
from cohortlab.operators import gene_statistics, network, selection, splits
from cohortlab.operators.clinical import CLINICAL_FACTORS
from cohortlab.operators.cohort import build_cohort
from cohortlab.operators.matrix import FeatureMatrix
from cohortlab.operators.profiles import filter_genes
from cohortlab.operators.selection import NUM_SELECTED_GENES
from cohortlab.operators.symbols import (
    build_symbol_catalogue,
    get_most_frequent_symbols,
)
from cohortlab.plans.cross_validation import LeakFreeModels
from cohortlab.sources.tables import create_local_dataframe, write_table
from cohortlab.workspace import cached, materialize

log = logging.getLogger(__name__)

NUM_TOP_FEATURES = 5


def report_candidate_genes(
    clinical_raw: DataFrame,
    sample_map: DataFrame,
    expression_raw: DataFrame,
    output_folder: str,
    num_genes: int = NUM_SELECTED_GENES,
) -> DataFrame:
    """Write and return a report of the selected genes with their symbols and per-gene statistics.

    ``fold_change`` is the effect size and ``q_value`` the FDR-adjusted significance across all genes.
    ``partial_r`` is ``r`` adjusted for the clinical factors, ``site_share`` the share of variance explained by
    collection site, ``degree`` the gene's network degree, and ``folds_selected`` the number of patient-level
    folds that also select it.
    Overwrites ``candidates`` (the report) and ``symbols`` (all gene symbols) in ``output_folder``.
    """
    catalogue = write_table(
        build_symbol_catalogue(expression_raw), f"{output_folder}/symbols"
    )
    with cached(build_cohort(clinical_raw, sample_map, expression_raw)) as cohort:
        matrix = FeatureMatrix.of(cohort, num_genes)
        candidates = materialize(filter_genes(cohort, matrix.gene_ids))
        edges = network.network_edges(
            matrix.selected, network.pair_correlations(matrix)
        )
        folds = splits.patient_kfold_split(cohort.select("file", "patient_id")).select(
            "file", "fold"
        )
        sources_by_column = {
            "symbol": get_most_frequent_symbols(catalogue),
            "fold_change": gene_statistics.differential_expression(candidates),
            "q_value": gene_statistics.add_fdr_q_values(
                selection.gene_correlations(cohort)
            ),
            "partial_r": gene_statistics.compute_partial_correlations(candidates),
            "site_share": gene_statistics.compute_site_anova(candidates),
            "degree": network.with_degree(
                network.network_nodes(matrix.selected), edges
            ),
            "folds_selected": selection.top_genes_by_fold(
                cohort.join(folds, "file"), num_genes
            ),
        }
        rows = [(gene.gene_id, gene.gene_rank, gene.r) for gene in matrix.genes]
        report = create_local_dataframe(
            cohort.sparkSession, rows, "gene_id int, gene_rank int, r double"
        )
        for name, source_df in sources_by_column.items():
            selected_df = source_df.where(col("gene_id").isin(matrix.gene_ids)).select(
                "gene_id", name
            )
            report = report.unionByName(selected_df, allowMissingColumns=True)
        columns = ["symbol", "gene_rank", "r", *list(sources_by_column)[1:]]
        report = report.groupBy("gene_id").agg(
            *(F.max(name).alias(name) for name in columns)
        )
        return write_table(
            report.fillna({"folds_selected": 0}), f"{output_folder}/candidates"
        )


def report_patient_risks(
    clinical_raw: DataFrame,
    sample_map: DataFrame,
    expression_raw: DataFrame,
    output_folder: str,
    num_genes: int = NUM_SELECTED_GENES,
    num_top_features: int = NUM_TOP_FEATURES,
) -> DataFrame:
    """Write and return each patient's mean out-of-fold ``score`` and top contributing features.

    A feature's ``contribution`` is its weight times its mean scaled value over the patient's ``files``. The
    score is the sum of the intercept, ``clinical_part`` and ``gene_part``. Each patient has one row for each of
    the ``num_top_features`` largest absolute contributions, with ties broken by feature position.
    Overwrites ``risks`` (the report) and ``unscored_patients`` (cohort patients with no file that contains all
    selected genes) in ``output_folder``.
    """
    with cached(build_cohort(clinical_raw, sample_map, expression_raw)) as cohort:
        models = LeakFreeModels.fit(cohort, num_genes)
        patients = materialize(
            cohort.groupBy("patient_id").agg(F.count("*").alias("files"))
        )

    patient_keys = ["patient_id", "label", "intercept"]
    contribution = col("contribution")
    per_feature = models.contributions().groupBy(*patient_keys, "position", "feature")
    per_feature = per_feature.agg(
        F.count("*").alias("files"), avg(contribution).alias("contribution")
    )
    is_clinical = col("position") < len(CLINICAL_FACTORS)
    ranked = sort_array(
        collect_list(
            struct(
                -abs_correlation(contribution) + 0.0,
                "position",
                "feature",
                contribution,
            )
        )
    )
    per_patient = per_feature.groupBy(*patient_keys, "files").agg(
        F.sum(when(is_clinical, contribution)).alias("clinical_part"),
        F.sum(when(~is_clinical, contribution)).alias("gene_part"),
        F.slice(ranked, 1, num_top_features).alias("reasons"),
    )
    report = per_patient.select(
        "*", posexplode("reasons").alias("place", "reason")
    ).select(
        "patient_id",
        (col("place") + 1).alias("reason_rank"),
        "label",
        "files",
        (col("intercept") + col("clinical_part") + col("gene_part")).alias("score"),
        "clinical_part",
        "gene_part",
        "reason.feature",
        "reason.contribution",
    )
    report = write_table(report, f"{output_folder}/risks")
    unscored = write_table(
        patients.join(report, "patient_id", "left_anti"),
        f"{output_folder}/unscored_patients",
    )
    if count := unscored.count():
        log.warning(
            "%d patients have no scored file; they are listed in %s/unscored_patients",
            count,
            output_folder,
        )
    return report
