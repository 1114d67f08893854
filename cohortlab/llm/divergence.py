"""Measure vocabulary divergence between the sources of a corpus, per language.

For every (language, source) group, and for every language as a whole, each of the language's V
common terms has the smoothed frequency

    p = 1 + floor(SCALE * (count + smoothing) / (N + smoothing * V)),

where N is the total term count. Frequencies are integers, so sums are exact regardless of summation order.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    nullif,
    row_number,
    sequence,
    struct,
    when,
)

from cohortlab.llm.term_vocabulary import Vocabulary
from cohortlab.operators.ordering import range_bucket, with_row_numbers
from cohortlab.operators.skew import broadcast_if_small
from cohortlab.workspace import ScratchSpace, materialize_table

SCALE = 10**9
MIN_DOCUMENTS = 30
SMOOTHING = 5
TOP_TERMS = 50
# Each task compares two tiles of sources on one block of terms.
SOURCES_PER_TILE, TERMS_PER_BLOCK = 64, 4096

_GROUP = ["lang", "source"]


def _smoothed_frequency(count: Column, total: str, smoothing: int) -> Column:
    scaled = (count + smoothing).cast("decimal(20)") * SCALE
    return 1 + call_function(
        "div", scaled, nullif(col(total) + smoothing * col("n_terms"), lit(0))
    )


def _groups(
    texts: DataFrame, counts: DataFrame, vocabulary: Vocabulary, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per group with its ``total``, its index within the language, and language-level counts."""
    zero_counts = texts.select(*_GROUP, lit(0).alias("count"))
    totals = (
        counts.select(*_GROUP, "count")
        .union(zero_counts)
        .groupBy(*_GROUP)
        .agg(F.sum("count").alias("total"))
    )
    totals = scratch.table(totals)
    numbered = with_row_numbers(
        totals, ["lang"], ["source"], range_bucket(totals, ["source"], ["lang"])
    )
    lang_stats = (
        totals.unionByName(
            vocabulary.terms.select("lang", "ordinal"), allowMissingColumns=True
        )
        .groupBy("lang")
        .agg(F.sum("total").alias("lang_total"), F.count("ordinal").alias("n_terms"))
    )
    index_cols = {"source_no": col("row_no") - 1, "n_sources": col("row_count")}
    return scratch.table(
        numbered.withColumns(index_cols)
        .drop("row_no", "row_count")
        .join(lang_stats, "lang")
    )


def _compute_tile_distances(cell: pa.Table) -> pa.Table:
    """Compute one term block's contribution to the L1 distances between the sources of two tiles.

    Rows with a null ordinal hold a source's baseline frequency, used for terms it does not contain. ``unseen``
    terms are first counted as absent from every source, then corrected for each term that occurs in the cell.
    """
    baseline_rows = cell.filter(cell["ordinal"].is_null()).sort_by("source_no")
    term_rows = cell.drop_null()
    sources, baselines, tiles = (
        baseline_rows[name].to_numpy() for name in ("source_no", "p", "tile")
    )
    terms, term_indices = np.unique(
        term_rows["ordinal"].to_numpy(), return_inverse=True
    )
    frequencies = np.repeat(baselines[:, None], len(terms), axis=1)
    frequencies[
        np.searchsorted(sources, term_rows["source_no"].to_numpy()), term_indices
    ] = term_rows["p"].to_numpy()

    left, right = np.triu_indices(len(sources), 1)
    in_tile_pair = (tiles[left] == tiles[0]) & (tiles[right] == tiles[-1])
    left = left[in_tile_pair]
    right = right[in_tile_pair]
    distances = (baseline_rows["unseen"][0].as_py() - len(terms)) * np.abs(
        baselines[left] - baselines[right]
    )
    for row in np.unique(left):
        distances[left == row] += np.abs(
            frequencies[right[left == row]] - frequencies[row]
        ).sum(axis=1)
    return pa.table(
        {
            "lang": baseline_rows["lang"].take(left),
            "one": sources[left],
            "other": sources[right],
            "value": distances,
        }
    )


def _compute_source_distances(
    frequencies: DataFrame, groups: DataFrame, smoothing: int
) -> DataFrame:
    """Compute the L1 distance between term frequencies for each pair of sources in a language, keyed by source index."""
    n_blocks = floor(col("n_terms") / TERMS_PER_BLOCK) + 1
    baseline_rows = groups.withColumn("block", explode(sequence(lit(0), n_blocks - 1)))
    unseen = when(col("block") == 0, col("n_terms")).otherwise(0)
    baseline_rows = baseline_rows.withColumns(
        {
            "p": coalesce(_smoothed_frequency(lit(0), "total", smoothing), lit(0)),
            "unseen": unseen,
        }
    )
    term_rows = frequencies.withColumns(
        {"block": col("ordinal") % n_blocks, "unseen": lit(0)}
    )

    partner_tiles = explode(
        sequence(lit(0), floor((col("n_sources") - 1) / SOURCES_PER_TILE))
    )
    tiled = term_rows.unionByName(baseline_rows, allowMissingColumns=True).withColumn(
        "partner", partner_tiles
    )
    tiled = tiled.withColumn("tile", floor(col("source_no") / SOURCES_PER_TILE))
    tile_pair = least("tile", "partner").alias("left"), greatest(
        "tile", "partner"
    ).alias("right")
    return (
        tiled.select(
            "lang", "block", *tile_pair, "tile", "source_no", "ordinal", "p", "unseen"
        )
        .groupBy("lang", "block", "left", "right")
        .applyInArrow(
            _compute_tile_distances, "lang string, one long, other long, value long"
        )
        .groupBy("lang", "one", "other")
        .agg(F.sum("value").alias("value"))
    )


def _rank_by_value(tie_break: str) -> Column:
    return row_number().over(
        Window.partitionBy(*_GROUP).orderBy(desc("value"), tie_break)
    )


def _rank_source_pairs(
    frequencies: DataFrame, groups: DataFrame, smoothing: int
) -> DataFrame:
    column_orders = [("one", "other"), ("other", "one")]
    directed_pairs = array(
        *(
            struct(col(a).alias("source_no"), col(b).alias("item_no"))
            for a, b in column_orders
        )
    )
    pairs = _compute_source_distances(frequencies, groups, smoothing).select(
        "lang", inline(directed_pairs), "value"
    )
    source_names = groups.select("lang", "source_no", "source")
    with_names = pairs.join(source_names, ["lang", "source_no"]).join(
        source_names.toDF("lang", "item_no", "item"), ["lang", "item_no"]
    )
    return with_names.select(
        *_GROUP,
        lit("pair").alias("part"),
        "item",
        "value",
        _rank_by_value("item_no").alias("rank")
    )


def _rank_terms(
    frequencies: DataFrame, vocabulary: Vocabulary, smoothing: int, top_terms: int
) -> DataFrame:
    by_term = frequencies.groupBy("ordinal", "lang_total", "n_terms")
    lang_frequencies = by_term.agg(
        _smoothed_frequency(F.sum("count"), "lang_total", smoothing).alias("q")
    ).select("ordinal", "q")
    excess = frequencies.join(lang_frequencies, "ordinal").select(
        *_GROUP, "ordinal", (col("p") - col("q")).alias("value")
    )
    # Spark pushes the rank limit down, so each task keeps only its top rows per group before the window shuffle.
    top_ranked = (
        excess.where(col("value") > 0)
        .withColumn("rank", _rank_by_value("ordinal"))
        .where(col("rank") <= top_terms)
    )
    with_terms = top_ranked.join(
        vocabulary.terms.select("ordinal", col("term").alias("item")), "ordinal"
    )
    return with_terms.select(
        *_GROUP, lit("term").alias("part"), "item", "value", "rank"
    )


def source_divergence(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    smoothing: int = SMOOTHING,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Compare the sources of each language on the terms that occur in at least ``min_documents`` documents.

    Returns the columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Where ``part`` is
    ``pair``, the items are all other sources of the language, and the value is the L1 distance between term
    frequencies (0 if the language has no qualifying terms). Where it is ``term``, the items are the group's
    ``top_terms`` terms whose frequency most exceeds the language's, and the value is that excess.
    Ranks start at 1 in descending order of value, with ties broken by the items' UTF-8 order.

    A null text, language or source is treated as an empty string. Texts and terms may have any length.
    Duplicate rows count as separate documents, groups without terms are still compared, and empty input
    returns no rows.
    """
    if smoothing < 1:
        raise ValueError("smoothing must be at least 1")
    texts = docs.select(
        *(
            make_valid_utf8(coalesce(name, lit(""))).alias(name)
            for name in (*_GROUP, "text")
        )
    )
    with ScratchSpace() as scratch:
        vocabulary = Vocabulary.of(texts, min_documents, scratch)
        counts = scratch.table(vocabulary.recount(texts))
        groups = broadcast_if_small(_groups(texts, counts, vocabulary, scratch))
        frequencies = counts.join(groups, _GROUP).withColumn(
            "p", _smoothed_frequency(col("count"), "total", smoothing)
        )
        pairs = _rank_source_pairs(frequencies, groups, smoothing)
        terms = _rank_terms(frequencies, vocabulary, smoothing, top_terms)
        return materialize_table(pairs.union(terms))
