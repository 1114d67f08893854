"""Queries that run the corpus operators with production settings, given a Spark session and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    get,
    lit,
    sha2,
    size,
    transform,
)

from cohortlab.llm.decontamination import find_contamination
from cohortlab.llm.divergence import source_divergence
from cohortlab.llm.fill_in_middle import FillInMiddle
from cohortlab.llm.jaccard_join import cluster_by_jaccard
from cohortlab.llm.katz import KatzModel
from cohortlab.llm.language import LanguageIdentifier
from cohortlab.llm.line_dedup import line_dedup_report
from cohortlab.llm.mixing import (
    Mixture,
    assign_source_numbers,
    split_at_block_boundaries,
)
from cohortlab.llm.neighbours import NeighbourIndex
from cohortlab.llm.quality import quality_scores
from cohortlab.llm.secret_scan import GENERIC_RULES, find_secrets
from cohortlab.llm.simhash import cluster_by_simhash
from cohortlab.llm.token_files import (
    read_token_files,
    get_tokenizer_path,
    write_token_files,
    write_token_shards,
)
from cohortlab.sources.filesystem import escape_glob
from cohortlab.workspace import ScratchSpace, materialize_table, create_work_directory

# Documents have no URL, so source is used as the host and language as the path.
HOST, PATH = "source", "lang"
TOKENIZER, END_ID = "byte_bpe_50k.json", 0
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag documents in the held-out fold. Documents with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def source_weights(docs: DataFrame) -> DataFrame:
    """Number each ``source`` in code point order, nulls last, and assign ``SOURCE_WEIGHTS`` round-robin."""
    weight = get(
        lit(list(SOURCE_WEIGHTS)), (col("source_no") % len(SOURCE_WEIGHTS)).cast("int")
    )
    with ScratchSpace() as scratch:
        sources = assign_source_numbers(scratch.table(docs.select("source").distinct()))
        return materialize_table(sources.withColumn("weight", weight))


def _read_shard_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "shard"
    )


def export_mix(mix_df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write a mix as token shards (to a temporary directory by default), then read back a summary of each segment."""
    output_dir = output_dir or create_work_directory(mix_df.sparkSession, "tokens")
    with ScratchSpace() as scratch:
        write_token_shards(
            scratch.table(split_at_block_boundaries(mix_df)),
            output_dir,
            get_tokenizer_path(TOKENIZER),
            END_ID,
        )
    return _read_shard_summary(mix_df.sparkSession, output_dir)


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from every document."""
    report = line_dedup_report(read_table(spark, data_dir, "documents"))
    return report.withColumn("n_removed", size("removed_lines"))


def language_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans with a model trained on two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    predictions = LanguageIdentifier.train(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out, col("lang").alias("lang_pred"), "score", "spans"
    )


def site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and site, and flag whether to keep it."""
    return quality_scores(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "labels"),
        HOST,
        PATH,
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Simple-8b token files and return each document's offset, length and checksum."""
    output_dir = create_work_directory(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        get_tokenizer_path(TOKENIZER),
        END_ID,
    )
    return _read_shard_summary(spark, output_dir).drop("shard")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document in a weighted mix of the sources."""
    docs = read_table(spark, data_dir, "documents")
    return Mixture.plan(docs, source_weights(docs)).usage()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six sevenths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(7, 2)
    model = KatzModel.train(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        lit(model.statistics.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.9 on three-word shingle sets."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_by_jaccard(docs, shingle_words=3, min_similarity=0.9)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = NeighbourIndex.build(embeddings).search(
        embeddings.where(col("vec_id") % 100 == 0), k=10
    )
    return neighbours.withColumnRenamed("distance", "score")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the generic-rule matches."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its cluster at a maximum Hamming distance of 2."""
    clusters = cluster_by_simhash(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vocabulary divergence between sources per language, and each source's 50 most overrepresented terms."""
    return source_divergence(
        read_table(spark, data_dir, "documents"),
        min_documents=30,
        smoothing=5,
        top_terms=50,
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a line-level fill-in-the-middle example per document, with digests of the output and restored text."""
    fim = FillInMiddle(seed=7, unit="line", percent=100, spm_percent=50)
    return fim.transform(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(fim.restored(col("text"), col("form")), 256).alias("restored_sha256"),
    )
