from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, xxhash64

from cohortlab.llm.quality import (
    SitePrior,
    filter_by_quality,
    quality_scores,
    parse_url_site,
)
from cohortlab.llm.quality_features import FEATURES, extract_text_features
from cohortlab.sources.tables import create_local_dataframe
from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text, count_by_columns
from tests.support import assert_close, get_test_data_path

LABEL_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted text to use as a low-quality example."""
    words = generate_text(seed, 20 + seed % 50).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:2] * len(words)),
    ][seed % 3]


def make_mixed_quality_rows(seeds: range) -> list[tuple]:
    return [
        (
            seed,
            (
                generate_text(seed, 5 + seed % 70)
                if seed % 4
                else generate_corrupted_text(seed)
            ),
            "aa",
            f"s{seed % 7}",
        )
        for seed in seeds
    ]


def test_features_match_hand_computed_values():
    features = dict(
        zip(
            FEATURES,
            extract_text_features(pa.array(["", "Go go GO 42 $$$$!\n"]))[1],
            strict=True,
        )
    )
    assert features["log_words"] == np.log(6)
    char_counts = [
        features[name] * 43 for name in ("capitals", "digits", "symbols", "line_ends")
    ]
    assert char_counts == pytest.approx([3, 2, 4, 1])
    assert [
        features[name] * 9 for name in ("short_words", "letterless_words", "stutters")
    ] == pytest.approx([4, 2, 2])


def test_parses_host_and_path_from_url(spark):
    urls_df = create_local_dataframe(
        spark,
        [("https://WWW.Example.org/blog/1?x=/y",), ("not a url",), (None,)],
        "url string",
    )
    assert urls_df.select(*parse_url_site(col("url"))).collect() == [
        ("example.org", "blog"),
        (None, None),
        (None, None),
    ]


def test_classifies_held_out_documents_with_capped_training_sample(spark):
    labels = [(seed, int(seed % 4 > 0)) for seed in range(400)] + [
        (1, 0),
        (2, 1),
        (3, None),
        (None, 0),
        (5, 7),
    ]
    docs_df = documents(
        spark,
        make_mixed_quality_rows(range(800)) + EDGE_CASE_ROWS[:3] + EDGE_CASE_ROWS[4:9],
    )
    filtered_df = filter_by_quality(
        docs_df,
        create_local_dataframe(spark, labels, LABEL_SCHEMA),
        "source",
        "lang",
        max_training_rows=200,
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert count_by_columns(filtered_df, "doc_id") == Counter(
        [(seed,) for seed in range(800) if seed % 4] + [(None,), *[(9006,)] * 3]
    )


def test_site_prior_determines_quality_of_ambiguous_text(spark):
    ambiguous_text = "# " + generate_text(0, 9) + " 123 456"
    rows = [(seed, ambiguous_text, "x", f"tiny{seed}") for seed in range(40)]
    rows += [
        (seed, generate_text(seed, 30), "news", f"good{seed % 4}")
        for seed in range(100, 200)
    ]
    rows += [
        (seed, generate_corrupted_text(seed), f"ads{seed % 3}", f"bad{seed % 4}")
        for seed in range(200, 280)
    ]
    rows += [
        (seed, generate_corrupted_text(seed), "forum", "good0")
        for seed in range(280, 300)
    ]
    labels = [(seed, seed % 2 if seed < 100 else int(seed < 200)) for seed, *_ in rows]
    sites = [
        ("news", "good1"),
        ("new", "good1"),
        ("new", "new"),
        ("new", "bad1"),
        ("ads0", "bad1"),
        ("forum", "good0"),
    ]
    rows += [(1000 + i, ambiguous_text, *site) for i, site in enumerate(sites)]
    scores_df = quality_scores(
        documents(spark, rows),
        create_local_dataframe(spark, labels, LABEL_SCHEMA),
        "source",
        "lang",
    )
    *by_site, bad_path_on_good_host = (
        scores_df.where("doc_id >= 1000").orderBy("doc_id").collect()
    )
    assert all(
        better.quality > worse.quality for better, worse in zip(by_site, by_site[1:])
    )
    assert by_site[2].quality == pytest.approx(0.5, abs=0.05)
    assert by_site[1].keep and not by_site[3].keep and not bad_path_on_good_host.keep


def test_estimate_recovers_host_and_path_prior_strengths(spark):
    rng = np.random.default_rng(0)
    host_rates = rng.beta(0.7 * 12, 0.3 * 12, (2000, 1))
    positive_counts = rng.binomial(
        30, rng.beta(host_rates * 25, (1 - host_rates) * 25, (2000, 5))
    )
    path_stats = [
        (host, 30.0, float(total), float(total))
        for (host, _), total in np.ndenumerate(positive_counts)
    ]
    prior = SitePrior.estimate(
        create_local_dataframe(
            spark, path_stats, "host int, n double, total double, squares double"
        )
    )
    assert (prior.mean, prior.host_strength, prior.path_strength) == pytest.approx(
        (0.7, 12, 25), rel=0.1
    )


def test_path_scores_shrink_towards_joint_normal_host_posteriors(spark, monkeypatch):
    """Text scores are mean + host effect + path effect + noise, so the host posterior is a linear regression."""
    mean, host_strength, path_strength = 0.6, 7.0, 3.0
    monkeypatch.setattr(
        SitePrior,
        "estimate",
        lambda paths: SitePrior(mean, host_strength, path_strength),
    )
    rows = [
        (seed, text, f"p{seed % 5 % 3}", f"h{seed % 11 % 4}")
        for seed, text, *_ in make_mixed_quality_rows(range(60))
    ]
    labels_df = create_local_dataframe(
        spark, [(seed, int(seed % 4 > 0)) for seed in range(20)], LABEL_SCHEMA
    )
    actual = (
        quality_scores(documents(spark, rows), labels_df, "source", "lang")
        .orderBy("doc_id")
        .toPandas()
    )

    paths, hosts = np.array([row[2:] for row in rows]).T
    host_cov = np.equal.outer(hosts, hosts) / host_strength
    site_cov = (
        host_cov
        + np.equal.outer(hosts, hosts) * np.equal.outer(paths, paths) / path_strength
    )
    covariance = site_cov + np.eye(len(rows))
    deviations = actual.text_score.to_numpy() - mean
    assert_close(
        actual.host_score, mean + host_cov @ np.linalg.solve(covariance, deviations)
    )
    for i, row in enumerate(actual.itertuples()):
        is_other_site = (hosts != hosts[i]) | (paths != paths[i])
        host_effect = host_cov[i, is_other_site] @ np.linalg.solve(
            covariance[np.ix_(is_other_site, is_other_site)], deviations[is_other_site]
        )
        same_site_deviations = deviations[~is_other_site & (np.arange(len(rows)) != i)]
        prior = mean + (same_site_deviations.sum() + path_strength * host_effect) / (
            len(same_site_deviations) + path_strength
        )
        positive_weight = prior * row.text_score / 15
        negative_weight = (1 - prior) * (1 - row.text_score) / 5
        assert_close(
            [row.path_score, row.quality],
            [prior, positive_weight / (positive_weight + negative_weight)],
        )


def test_predicts_held_out_labels_on_stored_corpus(spark):
    docs_df, labels_df = (
        spark.read.parquet(f"{get_test_data_path('sf0.1')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = xxhash64("doc_id") % 3 == 0
    predictions_df = quality_scores(
        docs_df, labels_df.where(~is_held_out), "source", "lang"
    ).select("doc_id", "keep")
    confusion_matrix = count_by_columns(
        predictions_df.join(labels_df.where(is_held_out), "doc_id"), "quality", "keep"
    )
    assert (
        confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
    )


def test_handles_edge_case_rows_without_labels(spark):
    scores_df = quality_scores(
        documents(spark, EDGE_CASE_ROWS),
        create_local_dataframe(spark, [], LABEL_SCHEMA),
        "source",
        "lang",
    )
    assert count_by_columns(scores_df, "doc_id", "keep") == Counter(
        (row[0], bool((row[1] or "").split())) for row in EDGE_CASE_ROWS
    )


def test_handles_empty_input(spark):
    assert quality_scores(
        documents(spark, []),
        create_local_dataframe(spark, [(1, 1)], LABEL_SCHEMA),
        "source",
        "lang",
    ).isEmpty()
