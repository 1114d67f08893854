"""Cross-validation by collecting site: would the regression carry over to a hospital that it has never seen?

Every site is held out in a *turn* of its own, with its own gene selection, scaling and fit. Sites can
be many, so facts and vectors are reduced once per site, and a turn pools the other sites' results.
"""

import functools
import itertools
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_position,
    col,
    collect_list,
    lit,
    size,
    when,
    zip_with,
)

from cohortlab.functions.arrays import array_literal
from cohortlab.functions.parsing import site_of
from cohortlab.models.design import Design, Fit
from cohortlab.models.regression import fit_regression
from cohortlab.operators import moments
from cohortlab.operators.clinical import CLINICAL_FACTORS
from cohortlab.operators.matrix import padded_features
from cohortlab.operators.profiles import keep_genes, unpack
from cohortlab.operators.roc import area_under_curve
from cohortlab.operators.scatter import NO_PART, Scatter, scatter_by_part
from cohortlab.operators.selection import SELECTED_GENES, correlations_of, strongest
from cohortlab.operators.skew import broadcast_if_small
from cohortlab.sources.tables import local_table
from cohortlab.workspace import cached, materialize

# One pass over the vectors serves this many turns, which bounds the matrices that a task holds.
TURNS_PER_PASS = 64

_MODEL_SCHEMA = "site string, genes array<int>, centre array<double>, slopes array<double>, intercept double"


def _has_all(genes: Column) -> Column:
    return size(array_except(genes, "gene_id")) == 0


def _fit_turns(
    vectors: DataFrame, all_genes: list[int], turns: Sequence[tuple[str, list[int]]]
) -> Iterator[tuple]:
    """The model of each turn that has training vectors.

    A file with all genes is measured once, with its site. Only the others are measured once per turn.
    """
    complete = size("gene_id") == len(all_genes)
    own_turn = array_position(lit([site for site, _ in turns]), col("site"))
    trains = (
        ~complete & (col("site") != site) & _has_all(array_literal(genes, "int"))
        for site, genes in turns
    )
    parts = [when(complete, own_turn), *(when(in_turn, 0) for in_turn in trains)]
    parts = array(*(part.otherwise(NO_PART) for part in parts)).cast("array<int>")
    scatters = scatter_by_part(vectors, array_append("features", col("label")), parts)
    for turn, (site, genes) in enumerate(turns, 1):
        training = [
            each
            for (kind, part), each in scatters.items()
            if kind == turn or (kind == 0 and part != turn)
        ]
        if training:
            fit = Fit(0, turn)
            own_features = np.r_[
                [True] * len(CLINICAL_FACTORS), np.isin(all_genes, genes)
            ]
            design = Design(
                vectors, (fit,), {fit: functools.reduce(Scatter.merge, training)}
            )
            model = fit_regression(design, keep=own_features)[fit]
            slopes = model.scaling.factor * model.weights
            yield site, genes, model.scaling.centre, slopes, model.intercept


def site_holdout_scores(cohort: DataFrame, genes: int = SELECTED_GENES) -> DataFrame:
    """Each file's regression ``score`` from the other sites alone, and the ``site_auc`` of its ``site``.

    A file that lacks a gene of a turn is neither fitted nor scored in it.
    """
    with cached(cohort):
        sited = cohort.withColumn("site", site_of(col("patient_id")))
        by_site = materialize(moments.summarize(unpack(sited), ["site", "gene_id"]))
        elsewhere = moments.pool_others(by_site, ["gene_id"], "site")
        selected = strongest(correlations_of(elsewhere, ["site"]), genes, ["site"])
        turns = sorted(selected.groupBy("site").agg(collect_list("gene_id")).collect())
        all_genes = sorted({gene for _, own in turns for gene in own})
        vectors = keep_genes(sited, all_genes).select(
            "file", "site", "label", "gene_id", padded_features(all_genes)
        )
        vectors = materialize(vectors)

    passes = itertools.batched(turns, TURNS_PER_PASS)
    fitted = (
        model for some in passes for model in _fit_turns(vectors, all_genes, some)
    )
    models = broadcast_if_small(
        local_table(cohort.sparkSession, fitted, _MODEL_SCHEMA),
        len(turns) * len(all_genes),
    )
    terms = zip_with(
        zip_with("features", "centre", lambda a, b: a - b), "slopes", lambda a, b: a * b
    )
    score = aggregate(terms, col("intercept"), lambda total, term: total + term).alias(
        "score"
    )
    scorable = vectors.join(models, "site").where(_has_all(col("genes")))
    scores = materialize(scorable.select("file", "site", "label", score))
    areas = area_under_curve(scores, ["site"]).select(
        "site", col("auc").alias("site_auc")
    )
    return scores.join(broadcast_if_small(areas, len(turns)), "site", "left").select(
        *scores.columns, "site_auc"
    )
