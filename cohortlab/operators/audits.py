"""Data quality audits of the inputs and of the records excluded from the cohort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    get,
    isnull,
    lit,
    size,
    when,
)

from cohortlab.functions.parsing import parse_gene_id, is_finite, is_gene_file
from cohortlab.operators.clinical import clean_forms
from cohortlab.operators.cohort import with_patient_id
from cohortlab.operators.deliveries import ARRIVAL_ORDER
from cohortlab.operators.ordering import range_bucket, with_row_numbers
from cohortlab.operators.profiles import PackingSpec, combine_locally, pack_lines
from cohortlab.operators.skew import salted_join

# Sentinel gene ids for counting invalid lines within a profile. Real gene ids are never negative.
_BAD_KEY = -1
_BAD_COUNT = -2


def audit_expression_files(expression_raw: DataFrame) -> DataFrame:
    """Count the lines, invalid keys, invalid counts, genes and duplicates in each file, including non-gene files."""
    count = col("normalized_count")
    gene_id = col("gene_id")
    finite_count = when(is_finite(count), count)
    tagged_lines = expression_raw.withColumn(
        "gene_id", parse_gene_id(col("gene_key"))
    ).select(
        "file",
        when(gene_id.isNull(), _BAD_KEY)
        .when(finite_count.isNull(), _BAD_COUNT)
        .otherwise(gene_id)
        .alias("gene_id"),
        coalesce(finite_count, lit(0.0)).alias("low"),
        coalesce(finite_count, lit(0.0)).alias("high"),
        lit(1).cast("bigint").alias("repeats"),
    )
    packing = PackingSpec(measures={"low": "min", "high": "max", "repeats": "sum"})
    profiles = pack_lines(
        tagged_lines, lambda lines: combine_locally(lines, packing), packing
    )

    def count_sentinel_lines(sentinel: int) -> Column:
        return coalesce(
            get("repeats", (array_position(gene_id, sentinel) - 1).cast("int")), lit(0)
        )

    conflicts = F.filter(
        gene_id, lambda gene, i: (gene >= 0) & (get("low", i) < get("high", i))
    )
    lines, bad_keys, bad_counts, genes = map(
        col, ("lines", "bad_keys", "bad_counts", "genes")
    )
    return profiles.withColumns(
        {
            "lines": aggregate(
                "repeats", lit(0).cast("bigint"), lambda acc, x: acc + x
            ),
            "bad_keys": count_sentinel_lines(_BAD_KEY),
            "bad_counts": count_sentinel_lines(_BAD_COUNT),
            "genes": size(
                array_remove(array_remove(gene_id, _BAD_KEY), _BAD_COUNT)
            ).cast("bigint"),
        }
    ).select(
        "file",
        is_gene_file(col("file")).alias("gene_file"),
        lines,
        bad_keys,
        bad_counts,
        genes,
        (lines - bad_keys - bad_counts - genes).alias("surplus_lines"),
        size(conflicts).cast("bigint").alias("conflicting_genes"),
    )


def audit_linkage(
    clinical_raw: DataFrame, sample_map: DataFrame, expression_raw: DataFrame
) -> DataFrame:
    """Report the cohort inclusion status of each mapped or delivered file and flag conflicting labels."""
    is_valid = parse_gene_id(col("gene_key")).isNotNull() & is_finite(
        col("normalized_count")
    )
    delivered_files = expression_raw.groupBy("file").agg(
        bool_or(is_valid).alias("has_expression")
    )
    label_range = (F.min("label").alias("low"), F.max("label").alias("high"))
    patients = (
        clinical_raw.select("patient_id")
        .unionByName(
            clean_forms(clinical_raw).select("patient_id", "label"),
            allowMissingColumns=True,
        )
        .groupBy("patient_id")
        .agg(lit(True).alias("known"), *label_range)
    )
    links = (
        with_patient_id(sample_map)
        .select("file", "patient_id")
        .dropna(subset="file")
        .distinct()
    )
    mapped_files = (
        salted_join(links, patients, "patient_id", spread_by="file", how="left")
        .groupBy("file")
        .agg(
            F.count("patient_id").alias("patients"),
            F.count("known").alias("known_patients"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    status = (
        when(~is_gene_file(col("file")), "not_gene_file")
        .when(~col("has_expression"), "no_expression")
        .when(col("patients") == 0, "unmapped")
        .when(col("known_patients") == 0, "unknown_patient")
        .when(isnull("low"), "rejected_patient")
        .otherwise("included")
    )
    label_conflict = coalesce(col("low") < col("high"), lit(False))
    return (
        mapped_files.join(delivered_files, "file", "full")
        .fillna({"has_expression": False, "patients": 0})
        .select(
            "file",
            status.alias("status"),
            "patients",
            label_conflict.alias("label_conflict"),
        )
    )


def reconcile_deliveries(
    file_deliveries: DataFrame, expression_raw: DataFrame
) -> DataFrame:
    """Compare each delivery's actual and declared line counts, and number each file's deliveries by arrival."""
    deliveries = file_deliveries.select("file", "declared_lines", *ARRIVAL_ORDER)
    numbered = with_row_numbers(
        deliveries, ["file"], ARRIVAL_ORDER, range_bucket(deliveries, ARRIVAL_ORDER)
    )
    line_counts = expression_raw.groupBy("delivery_id").agg(F.count("*").alias("lines"))
    lines = col("lines")
    declared_lines = col("declared_lines")
    status = (
        when(isnull("row_no"), "unlisted")
        .when(lines == 0, "empty")
        .when(declared_lines.isNull(), "undeclared")
        .when(lines < declared_lines, "short")
        .when(lines > declared_lines, "long")
        .otherwise("complete")
    )
    return (
        numbered.join(line_counts, "delivery_id", "full")
        .fillna({"lines": 0})
        .select(
            "delivery_id",
            "file",
            declared_lines,
            lines,
            status.alias("status"),
            col("row_no").alias("arrival_no"),
        )
    )
