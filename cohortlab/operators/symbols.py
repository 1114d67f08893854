"""Map gene ids to the symbols used in expression files. Ids are stable; symbols may be shared, outdated or unknown."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    isnotnull,
    struct,
    substring_index,
    when,
)

from cohortlab.operators.expression import parse_lines

UNKNOWN_SYMBOLS = ("", "?")


def build_symbol_catalogue(expression_raw: DataFrame) -> DataFrame:
    """Count the distinct ``files`` containing each ``gene_id`` and ``symbol`` pair, using valid lines only.

    Each task first deduplicates the pairs per file, so a file name is shuffled once per task and a file
    with many repeated measurements contributes no more data than the catalogue itself.
    """
    pair_key = concat_ws("|", "gene_id", substring_index("gene_key", "|", 1))
    valid_pair_key = when(
        isnotnull("gene_id") & isnotnull("expression"), pair_key
    ).alias("name")
    lines = parse_lines(expression_raw).select("file", valid_pair_key)
    pairs_by_file = lines.groupBy("file").agg(collect_set("name").alias("names"))
    file_counts = (
        pairs_by_file.select(explode("names").alias("name"))
        .groupBy("name")
        .agg(count("*").alias("files"))
    )
    gene_id, symbol = (substring_index("name", "|", index) for index in (1, -1))
    return file_counts.select(
        gene_id.cast("int").alias("gene_id"), symbol.alias("symbol"), "files"
    )


def get_most_frequent_symbols(catalogue: DataFrame) -> DataFrame:
    """Return each gene's most frequent ``symbol``, or null if it is in ``UNKNOWN_SYMBOLS``. Ties go to the first by code point."""
    symbol = F.min(struct(-col("files"), "symbol"))["symbol"]
    return catalogue.groupBy("gene_id").agg(
        when(~symbol.isin(*UNKNOWN_SYMBOLS), symbol).alias("symbol")
    )
