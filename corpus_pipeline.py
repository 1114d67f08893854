"""Convert raw documents to token files: filter by quality, deduplicate, decontaminate, mix and tokenise.

Each stage takes a session, the previous stage's output and the directory of input tables.
Its result is materialized as Parquet, so executor loss never triggers recomputation of an earlier stage.
All stages process full texts, pass through extra columns of any name, and return empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cohortlab.llm.decontamination import drop_contaminated
from cohortlab.llm.jaccard_join import drop_near_duplicates
from cohortlab.llm.mixing import Mixture
from cohortlab.llm.quality import filter_by_quality
from cohortlab.llm.queries import HOST, PATH, export_mix, read_table, source_weights
from cohortlab.workspace import ScratchSpace, materialize_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all whose text is null or has no words."""
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"), HOST, PATH)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard similarity of at least 0.8 on five-word shingles).

    The document with the smallest id is kept, with nulls ordered last. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Texts that are null or have no words never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents so that each source, including null, meets its target share of words.

    Repeated documents keep their id, and texts without words are never sampled. The added
    ``mix_places`` column holds the shards and slots of each document's segments.
    """
    mixed_docs = Mixture.plan(docs, source_weights(docs)).documents()
    return mixed_docs.withColumn("n_chars", length("text").cast("long"))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the mixture's blocks by shard and slot, and return each segment's location, length and checksum.

    A document has one segment per block it spans. Documents not placed by the mixing stage are written in full.
    """
    return export_mix(docs, folder)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Token files are written to ``token_dir``. If it is omitted, they are deleted when the application exits.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchSpace() as scratch:
        for stage in upstream_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize_table(final_stage(spark, docs, sf_dir, token_dir))
