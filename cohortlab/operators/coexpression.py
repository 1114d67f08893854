"""Build the co-expression network of all genes, either exactly or with sketch-based screening.

Both functions read ``profiles`` more than once; pass a materialised table.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    pmod,
    when,
    xxhash64,
)

from cohortlab.functions.arrays import matrix_to_lists, split_batches_by_rows
from cohortlab.functions.statistics import abs_correlation
from cohortlab.operators.network import EDGE_THRESHOLD
from cohortlab.operators.pairwise import (
    BLOCK_WIDTH,
    AllPairsTiling,
    PairFilter,
    Tile,
    correlate_chunks,
    correlate_candidate_pairs,
    correlate_rows,
    build_tile_chunks,
)
from cohortlab.operators.panel import GenePanel
from cohortlab.workspace import materialize_table

MIN_SHARED_FILES = 3

SKETCH_ROWS = 512
# Pairs whose estimated correlation is up to this far below the threshold remain candidates. This is about
# three standard errors for a pair at the threshold, and seven for a pair one margin above it.
SCREENING_MARGIN = 0.1


def _make_tiler(
    panel: GenePanel, block_width: int
) -> Callable[[pa.RecordBatch], Iterable[Tile]]:
    return lambda batch: AllPairsTiling(len(panel), block_width).tiles(
        panel.ids, panel.dense(batch)
    )


def _build_chunks(
    profiles: DataFrame, panel: GenePanel, block_width: int, weight: float = 1.0
) -> DataFrame:
    tiler = _make_tiler(panel, block_width)
    return build_tile_chunks(
        profiles.select("gene_id", "expression"), tiler, panel.rows_per_slice, weight
    )


def _pairs_to_edges(pairs: DataFrame, threshold: float) -> DataFrame:
    return (
        pairs.where(abs_correlation(col("r")) > threshold)
        .drop("tile")
        .toDF("gene_a", "gene_b", "n", "weight")
    )


def coexpression_edges(
    profiles: DataFrame,
    threshold: float = EDGE_THRESHOLD,
    block_width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Return every pair ``gene_a < gene_b`` whose absolute correlation exceeds ``threshold``.

    ``weight`` is Pearson's r over the ``n`` files that contain both genes; missing values are not imputed.
    """
    panel = GenePanel.of(profiles)
    rows = profiles.select("gene_id", "expression")
    n_tiles = len(AllPairsTiling(len(panel), block_width))
    pair_filter = PairFilter(MIN_SHARED_FILES, threshold)
    return _pairs_to_edges(
        correlate_rows(
            rows,
            _make_tiler(panel, block_width),
            panel.rows_per_slice,
            n_tiles,
            pair_filter,
        ),
        threshold,
    )


def _count_sketch(
    profiles: DataFrame, sketch_row: Column, files_per_row: float
) -> DataFrame:
    """Build a count sketch of files with the same gene set: one randomly signed sum per ``sketch_row``.

    Weighted by ``files_per_row``, the sketch rows preserve the files' means and covariances in expectation
    (Charikar et al., 2002). Unlike a sample, the sketch includes every outlier.
    """
    panel = GenePanel.of(profiles)

    def sum_signed_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(panel))
        for batch in split_batches_by_rows(batches, panel.rows_per_slice):
            total += batch["sign"].to_numpy() @ (panel.dense(batch) - panel.mean)
        ids, values = (
            np.array(batch[name][0].values) for name in ("gene_id", "expression")
        )
        values[np.searchsorted(ids, panel.ids)] = panel.mean + total / math.sqrt(
            files_per_row
        )
        yield pa.record_batch(
            {
                "gene_id": matrix_to_lists(ids[None]),
                "expression": matrix_to_lists(values[None]),
            }
        )

    sign = when(xxhash64("file") < 0, -1.0).otherwise(1.0)
    hashed = profiles.select(
        sketch_row.alias("row"), sign.alias("sign"), "gene_id", "expression"
    )
    return hashed.groupBy("row").applyInArrow(
        sum_signed_profiles, "gene_id array<int>, expression array<double>"
    )


def screened_coexpression_edges(
    profiles: DataFrame,
    threshold: float = EDGE_THRESHOLD,
    sketch_rows: int = SKETCH_ROWS,
    block_width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Approximate ``coexpression_edges`` without computing every gene pair's product for every file.

    Files with the most common gene set are compressed into a fixed-size sketch. All pairs are correlated
    on the sketch plus the remaining uncompressed files, so each estimate uses only files that contain
    both genes. The candidate pairs are then correlated on all files, tile by tile.
    Reported weights are exact, but pairs near the threshold may be missed.
    """
    panel = GenePanel.of(profiles)
    gene_set_hash = xxhash64("gene_id")
    sketch_row = pmod(xxhash64("file"), lit(sketch_rows))
    gene_sets = profiles.groupBy(gene_set_hash.alias("genes")).agg(
        count("*").alias("files"), count_distinct(sketch_row)
    )
    most_common_hash, n_files, n_rows = gene_sets.orderBy(
        desc("files"), "genes"
    ).first() or (0, 1, 1)
    sketch = _count_sketch(
        profiles.where(gene_set_hash == most_common_hash), sketch_row, n_files / n_rows
    )
    unsketched_chunks = _build_chunks(
        profiles.where(gene_set_hash != most_common_hash), panel, block_width
    )
    screening_chunks = _build_chunks(
        sketch, panel, block_width, n_files / n_rows
    ).unionByName(unsketched_chunks)

    n_tiles = len(AllPairsTiling(len(panel), block_width))
    candidates = materialize_table(
        correlate_chunks(
            screening_chunks,
            n_tiles,
            PairFilter(min_strength=threshold - SCREENING_MARGIN),
        )
    )
    pair_filter = PairFilter(MIN_SHARED_FILES, threshold)
    return _pairs_to_edges(
        correlate_candidate_pairs(
            _build_chunks(profiles, panel, block_width),
            candidates,
            n_tiles,
            pair_filter,
        ),
        threshold,
    )
