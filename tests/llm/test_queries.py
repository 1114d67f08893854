"""Test the predefined queries on stored tables against reference implementations."""

import hashlib
import math
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, format_string, lit
from tokenizers import Tokenizer

from cohortlab.llm import queries, statements
from cohortlab.llm.token_files import get_tokenizer_path
from tests.llm.made_up import documents, generate_text, words_of
from tests.llm.test_katz import ReferenceKatzModel, chatter
from tests.llm.test_simhash import reference_duplicate_clusters
from tests.support import assert_close, assert_same_rows, get_test_data_path


@pytest.fixture(scope="module")
def folder():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="module")
def docs(folder) -> pd.DataFrame:
    return (
        pd.read_parquet(folder / "documents.parquet").set_index("doc_id").sort_index()
    )


@pytest.fixture
def by_document(spark, folder):
    return (
        lambda query: query(spark, str(folder))
        .toArrow()
        .to_pandas()
        .set_index("doc_id")
        .sort_index()
    )


def get_fold_mask(docs: pd.DataFrame, num_folds: int, fold: int) -> np.ndarray:
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in docs.index]
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.jaccard_classes,
        queries.benchmark_contamination,
        queries.divergence_audit,
        queries.infilling_examples,
    ],
)
def test_query_matches_reference_sql(spark, folder, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
    expected = connection.sql(
        getattr(statements, query.__name__.upper())
    ).to_arrow_table()
    assert expected.num_rows
    assert_same_rows(query(spark, str(folder)), expected)


def test_jaccard_clusters_include_link_counts(spark, tmp_path):
    text = generate_text(1, 100)
    rows = [(1, text), (2, text), (3, f"{text} ka"), (4, generate_text(2, 100))]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.jaccard_classes(spark, str(tmp_path)).select(
        "doc_id", "component_id", "n_links"
    )
    assert_same_rows(result_df, [(1, 1, 2), (2, 1, 2), (3, 1, 2), (4, 4, 0)])


def test_simhash_components_match_reference(spark, folder, docs):
    expected = reference_duplicate_clusters(
        list(docs.text.items()), width=3, max_distance=2
    )
    expected_hex = [
        (doc_id, f"{fingerprint % 2**64:016x}", *rest)
        for doc_id, fingerprint, *rest in expected
    ]
    assert_same_rows(queries.simhash_components(spark, str(folder)), expected_hex)


def test_fuzzy_line_dedup_removes_duplicate_lines(docs, by_document):
    line_counts = Counter(
        line
        for text in by_document(queries.fuzzy_line_dedup).text
        for line in text.splitlines()
    )
    distinct_lines = {line for text in docs.text for line in text.splitlines()}
    assert (
        max(line_counts.values()) == 1
        and set(line_counts) <= distinct_lines
        and len(line_counts) > 0.95 * len(distinct_lines)
    )


def test_detects_language_of_held_out_documents(docs, by_document):
    actual = by_document(queries.language_spans)
    assert (actual.held_out == get_fold_mask(docs, 3, 1)).all()
    assert (actual.lang_pred == docs.lang)[actual.held_out].mean() > 0.95


def test_quality_predictions_match_labels(folder, by_document):
    labels = pd.read_parquet(folder / "labels.parquet").set_index("doc_id").quality
    assert (
        by_document(queries.site_quality).keep[labels.index] == labels
    ).mean() > 0.97


def test_token_checksums(docs, by_document):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.TOKENIZER)))
    token_ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for text in docs.text
    ]
    actual = by_document(queries.token_files)
    assert actual.ids_crc32.tolist() == list(map(zlib.crc32, token_ids))
    assert (actual.start + actual.n_tokens).tolist() == np.cumsum(
        list(map(len, token_ids))
    ).tolist()


def test_source_weights_follow_code_point_order_with_nulls_last(spark):
    rows = [(0, "", "aa", source) for source in ("b", None, "é", "B", "a10", "a2", "b")]
    weights_df = queries.source_weights(documents(spark, rows)).select(
        "source", "weight"
    )
    assert dict(weights_df.collect()) == {
        "B": 1,
        "a10": 2,
        "a2": 3,
        "b": 1,
        "é": 2,
        None: 3,
    }


def test_source_mix_handles_source_count_above_broadcast_limit(spark, tmp_path):
    source_col = format_string("host%06d", "id").alias("source")
    docs_df = spark.range(270_000).select(
        col("id").alias("doc_id"), lit("ka lo").alias("text"), source_col
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = (
        queries.source_mix(spark, str(tmp_path))
        .groupBy(col("doc_id") % 3, "target", "taken")
        .count()
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 90_000),
        (1, 2, 2, 90_000),
        (2, 3, 3, 90_000),
    ]


def test_source_mix_preserves_corpus_size(docs, by_document):
    actual = by_document(queries.source_mix)
    source_totals = actual.groupby("source").agg({"taken": "sum", "target": "max"})
    assert actual["size"].tolist() == [len(words_of(text)) for text in docs.text]
    assert source_totals.target.sum() == pytest.approx(actual["size"].sum())
    assert (source_totals.taken - source_totals.target).abs().max() <= 0.5 and (
        actual.taken <= 3 * actual["size"]
    ).all()


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    docs, by_document
):
    is_held_out = get_fold_mask(docs, 7, 2)
    tokens = docs.text.map(lambda text: [*words_of(text), None])
    counts = Counter(tokens[~is_held_out].explode())
    denominator = counts.total() + len(counts) + 1
    actual = by_document(queries.katz_scores)
    assert (actual.held_out == is_held_out).all() and (
        actual.train_tokens == counts.total()
    ).all()
    add_one_scores = [
        sum(math.log10((counts[token] + 1) / denominator) for token in row)
        for row in tokens
    ]
    assert_close(actual.base_score, add_one_scores)
    assert actual.score[is_held_out].sum() > actual.base_score[is_held_out].sum()


def test_language_model_keeps_singleton_ngrams(spark, tmp_path):
    docs = pd.DataFrame({"doc_id": range(200), "text": map(chatter, range(200))})
    docs.to_parquet(tmp_path / "documents.parquet")
    reference_model = ReferenceKatzModel(
        docs.text[~get_fold_mask(docs, 7, 2)], order=3, min_count=1
    )
    result_df = queries.katz_scores(spark, str(tmp_path)).select("doc_id", "score")
    assert_same_rows(
        result_df,
        [
            (doc_id, reference_model.row(doc_id, text)[-1])
            for doc_id, text in enumerate(docs.text)
        ],
    )


def test_nearest_neighbour_recall(spark, folder):
    vectors = np.stack(
        pd.read_parquet(folder / "embeddings.parquet").sort_values("vec_id").embedding
    ).astype(float)
    exact_neighbours = np.linalg.norm(vectors[::100, None] - vectors, axis=2).argsort(
        axis=1
    )[:, 1:11]
    actual = queries.nearest_neighbours(spark, str(folder)).collect()
    assert (
        sum(row.vec_id in exact_neighbours[row.query_id // 100] for row in actual)
        >= 0.9 * exact_neighbours.size
    )


def test_secret_digests(docs, by_document):
    patterns = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            8,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }

    def reference_digest(text: str) -> str:
        matches = [
            (kind, match)
            for kind, (pattern, _) in patterns.items()
            for match in re.finditer(pattern, text)
        ]
        matches.sort(key=lambda pair: pair[1].start())
        spans = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, match in matches
            if len(match[1]) >= patterns[kind][1]
        ]
        return hashlib.sha256(",".join(spans).encode()).hexdigest()

    actual = by_document(queries.secret_spans)
    assert actual.n_assign.any() and actual.base_sha256.tolist() == list(
        map(reference_digest, docs.text)
    )
