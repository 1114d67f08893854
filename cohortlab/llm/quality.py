"""Document quality scoring with hierarchical empirical Bayes.

A classifier maps each text to a log-likelihood ratio of good versus bad (the ``evidence`` column),
which is added to the log-odds of a site-level prior. The prior is the mean score of the other documents
under the same path, shrunk towards the host's other paths, which are in turn shrunk towards the corpus
mean. Shrinkage at each level is estimated from the between-site variance (Jewell, 1975), so sparse
sites fall back to the global prior, while on large sites the prior decides borderline documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    tanh,
    try_parse_url,
    when,
    xxhash64,
)

from cohortlab.functions.arrays import (
    matrix_to_lists,
    lists_to_matrix,
    flatten_lists,
    split_batches_by_rows,
)
from cohortlab.llm.documents import hash_columns, text_or_empty, anti_join_on_key
from cohortlab.llm.quality_features import FEATURES, extract_text_features
from cohortlab.llm.words import split_text_batches
from cohortlab.operators.skew import broadcast_if_small
from cohortlab.workspace import ScratchSpace, materialize_table

MAX_TRAINING_ROWS = 50_000
MIN_QUALITY = 0.5

_KNOT_QUANTILES = (0.0, 0.05, 0.5, 0.9, 0.97, 1.0)
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 50
_STRENGTH_RANGE = (2.0, 1e9)
_PRIOR_RANGE = (1e-4, 1 - 1e-4)


def parse_url_site(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host (without ``www.``) and first directory, for use as ``host`` and ``path``."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression on a linear spline of each feature, clipped to the training range."""

    knots: np.ndarray
    weights: np.ndarray
    prior_log_odds: float

    @staticmethod
    def _design(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
        widths = np.diff(knots, axis=0)
        basis = (features[:, None, :] - knots[:-1]).clip(0, widths) / np.where(
            widths > 0, widths, 1
        )
        return np.column_stack(
            [np.ones(len(features)), basis.reshape(len(features), widths.size)]
        )

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> Self:
        """Fit with Newton's method. If either class is missing, the model predicts 0.5 for every text."""
        if labels.all() or not labels.any():
            return cls(np.zeros((1, features.shape[1])), np.zeros(1), 0.0)
        knots = np.quantile(features, _KNOT_QUANTILES, axis=0)
        design = cls._design(features, knots)
        weights = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = _sigmoid(design @ weights)
            hessian = (
                design.T * (probs * (1 - probs))
            ) @ design + _RIDGE_PENALTY * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, design.T @ (labels - probs) - _RIDGE_PENALTY * weights
            )
            weights += step
            if np.abs(step).max() < 1e-8:
                break
        return cls(knots, weights, float(np.log(labels.sum() / (~labels).sum())))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self._design(features, self.knots) @ self.weights


@dataclass(frozen=True)
class SitePrior:
    """The global fraction of good documents and the prior strength at each level, as a document pseudo-count."""

    mean: float
    host_strength: float
    path_strength: float

    @classmethod
    def estimate(cls, path_stats: DataFrame) -> Self:
        """Estimate nested variance components from per-path ``n``, ``total`` and ``squares`` (method of moments)."""
        n, total = col("n"), col("total")
        path_terms = {
            "n": n,
            "total": total,
            "squares": col("squares"),
            "paths": lit(1),
        }
        path_terms |= {"path_fit": total * total / n, "path_mass": n * n}
        host_stats = path_stats.groupBy("host").agg(
            *(F.sum(value).alias(name) for name, value in path_terms.items())
        )
        host_terms = {name: col(name) for name in path_terms} | {
            "hosts": lit(1),
            "host_fit": total * total / n,
        }
        host_terms |= {"host_mass": n * n, "nested_mass": col("path_mass") / n}
        sums = host_stats.agg(
            *(F.sum(value).alias(name) for name, value in host_terms.items())
        ).first()
        if not sums.n:
            return cls(0.5, _STRENGTH_RANGE[1], _STRENGTH_RANGE[1])

        def variance(sum_squares: float, dof: float) -> float:
            return max(sum_squares, 0.0) / dof if dof > 0.5 else 0.0

        within_var = variance(sums.squares - sums.path_fit, sums.n - sums.paths)
        noise_ss = (sums.paths - sums.hosts) * within_var
        path_var = variance(
            sums.path_fit - sums.host_fit - noise_ss, sums.n - sums.nested_mass
        )
        noise_ss = (sums.hosts - 1) * within_var + (
            sums.nested_mass - sums.path_mass / sums.n
        ) * path_var
        host_var = variance(
            sums.host_fit - sums.total**2 / sums.n - noise_ss,
            sums.n - sums.host_mass / sums.n,
        )
        strengths = np.clip(
            [within_var / var if var else np.inf for var in (host_var, path_var)],
            *_STRENGTH_RANGE,
        )
        return cls(sums.total / sums.n, *strengths.tolist())


def _row_key(host: Column | str, path: Column | str) -> Column:
    return hash_columns("doc_id", "text", host, path)


def _extract_features(
    docs: DataFrame, host: Column | str, path: Column | str
) -> DataFrame:
    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(split_batches_by_rows(batches, 8192)):
            features = extract_text_features(batch["text"]).astype(np.float32)
            yield batch.drop_columns("text").append_column(
                "features", matrix_to_lists(features)
            )

    site_keys = hash_columns(host).alias("host"), hash_columns(host, path).alias("path")
    df = docs.select(
        col("doc_id").cast("long"),
        _row_key(host, path).alias("key"),
        *site_keys,
        text_or_empty(),
    )
    return df.mapInArrow(
        featurize,
        "doc_id long, key binary, host binary, path binary, features array<float>",
    )


def _has_words() -> Column:
    return col("features")[FEATURES.index("log_words")] > 0


def _train_classifier(
    features_df: DataFrame, labels: DataFrame, max_rows: int
) -> TextClassifier:
    votes = (
        labels.select("doc_id", "quality")
        .where(col("quality").isin(0, 1))
        .groupBy("doc_id")
    )
    majority_labels = votes.agg(avg("quality").alias("vote")).where(col("vote") != 0.5)
    examples = features_df.where(_has_words()).join(majority_labels, "doc_id")
    # Keys are uniformly distributed, so this prefilter leaves only slightly more than max_rows to sort.
    fraction = 1.2 * max_rows / max(examples.count(), 1)
    candidates = examples.where(
        pmod(xxhash64("key"), lit(1 << 40)) < fraction * (1 << 40)
    )
    sample = (
        candidates.orderBy("key").limit(max_rows).select("features", "vote").toArrow()
    )
    features = flatten_lists(sample["features"].combine_chunks()).reshape(
        -1, len(FEATURES)
    )
    return TextClassifier.fit(
        features.astype(np.float64), sample["vote"].to_numpy() > 0.5
    )


def _with_classifier_evidence(
    features_df: DataFrame, classifier: TextClassifier
) -> DataFrame:
    def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_rows(batches, 8192):
            log_odds = classifier.log_odds(lists_to_matrix(batch["features"]))
            batch = batch.drop_columns("features").append_column(
                "text_score", pa.array(_sigmoid(log_odds))
            )
            yield batch.append_column(
                "evidence", pa.array(log_odds - classifier.prior_log_odds)
            )

    schema = "doc_id long, key binary, host binary, path binary, has_words boolean, text_score double, evidence double"
    return features_df.withColumn("has_words", _has_words()).mapInArrow(
        classify, schema
    )


def _with_site_posteriors(
    path_stats: DataFrame, prior: SitePrior, scratch: ScratchSpace
) -> DataFrame:
    """Add the host's posterior mean (``host_score``) and the same posterior excluding this path (``parent``)."""
    # Cap each path's weight: it is a single observation of its host, however many documents it has.
    credibility = prior.path_strength / (col("n") + prior.path_strength)
    weight = credibility * col("n")
    weighted_total = credibility * col("total")
    host_stats = path_stats.groupBy("host").agg(
        (F.sum(weight) + prior.host_strength).alias("weight"),
        (F.sum(weighted_total) + prior.host_strength * prior.mean).alias("amount"),
    )
    return path_stats.join(scratch.table(host_stats), "host").select(
        "path",
        "n",
        "total",
        (col("amount") / col("weight")).alias("host_score"),
        ((col("amount") - weighted_total) / (col("weight") - weight)).alias("parent"),
    )


def _score_documents(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    min_quality: float,
    max_rows: int,
) -> DataFrame:
    score = col("text_score")
    with ScratchSpace() as scratch:
        features_df = scratch.table(_extract_features(docs, host, path))
        scored_df = scratch.table(
            _with_classifier_evidence(
                features_df, _train_classifier(features_df, labels, max_rows)
            )
        )
        moments = (
            count("*").cast("double").alias("n"),
            F.sum(score).alias("total"),
            F.sum(score * score).alias("squares"),
        )
        path_stats = scratch.table(
            scored_df.where("has_words").groupBy("host", "path").agg(*moments)
        )
        prior = SitePrior.estimate(path_stats)
        site_posteriors = scratch.table(
            _with_site_posteriors(path_stats, prior, scratch)
        )

        loo_mean = (col("total") - score + prior.path_strength * col("parent")) / (
            col("n") - 1 + prior.path_strength
        )
        min_prior, max_prior = map(lit, _PRIOR_RANGE)
        path_score = when(
            col("has_words"), least(greatest(loo_mean, min_prior), max_prior)
        )
        log_odds = col("evidence") + log(path_score / (1 - path_score))
        quality = coalesce(F.round((1 + tanh(log_odds / 2)) / 2, 9), lit(0.0))
        result_df = scored_df.join(
            broadcast_if_small(site_posteriors), "path", "left"
        ).select(
            "key",
            "doc_id",
            (col("has_words") & (quality >= min_quality)).alias("keep"),
            quality.alias("quality"),
            "text_score",
            "host_score",
            path_score.alias("path_score"),
        )
        return materialize_table(result_df)


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    min_quality: float = MIN_QUALITY,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return ``doc_id``, a ``keep`` flag and quality probabilities for every row of ``docs``.

    ``quality`` is the posterior probability that a document is good, and ``keep`` is true when it is at
    least ``min_quality``. ``text_score`` is based on the full text alone, ``host_score`` on the host and
    ``path_score`` on the site's other documents. The classifier is trained on a hash-based sample of at
    most ``max_training_rows`` documents whose ``quality`` in ``labels`` is 0 or 1; site statistics use
    all documents.

    Duplicate labels are resolved by majority vote; ties and other values are ignored. If either class is
    missing, the classifier predicts 0.5 for every text. A null host or path is treated as a regular site,
    and duplicate rows are each counted. A text that is null or has no words gets quality 0, is never kept
    and is excluded from site statistics. Empty input returns no rows.
    """
    return _score_documents(
        docs, labels, host, path, min_quality, max_training_rows
    ).drop("key")


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    min_quality: float = MIN_QUALITY,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return the unmodified rows of ``docs`` that ``quality_scores`` flags as ``keep``."""
    rejected_df = _score_documents(
        docs, labels, host, path, min_quality, max_training_rows
    ).where(~col("keep"))
    return anti_join_on_key(
        docs, _row_key(host, path), broadcast_if_small(rejected_df.select("key"))
    )
