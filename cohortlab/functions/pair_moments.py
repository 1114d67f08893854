"""Moments of column pairs over pairwise-complete rows, for use inside tasks.

Missing values are NaN. Moments are stored in one array whose first axis holds the count, the two means,
the two sums of squared deviations and the sum of cross-products. Moments of disjoint row sets can be merged.
"""

from collections.abc import Iterable, Iterator

import numpy as np

# Tolerances, relative to the sum of squares and to the mean, below which variation is treated as rounding error.
_CANCELLATION_TOLERANCE = 1e-13
_MEAN_TOLERANCE = 1e-14


def _centre_columns(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each column's median, its deviations from the median (0 where missing) and a 0/1 presence mask.

    The median stays close to the mean of any subset of rows, even if the column has an extreme outlier.
    """
    present = ~np.isnan(columns)
    medians = np.take_along_axis(
        np.sort(columns, axis=0), present.sum(axis=0, keepdims=True) // 2, axis=0
    )[0]
    return (
        np.nan_to_num(medians),
        np.where(present, columns - medians, 0.0),
        present.astype(float),
    )


def _moments_from_sums(
    n, centre_x, centre_y, sum_x, sum_y, sum_xx, sum_yy, sum_xy
) -> np.ndarray:
    mean_x = sum_x / np.maximum(n, 1)
    mean_y = sum_y / np.maximum(n, 1)
    m2_x = sum_xx - sum_x * mean_x
    m2_y = sum_yy - sum_y * mean_y
    m2_x[m2_x <= _CANCELLATION_TOLERANCE * sum_xx] = 0
    m2_y[m2_y <= _CANCELLATION_TOLERANCE * sum_yy] = 0
    return np.stack(
        [n, centre_x + mean_x, centre_y + mean_y, m2_x, m2_y, sum_xy - sum_x * mean_y]
    )


def compute_cross_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the moments of every column of ``left`` with every column of ``right``."""
    return _moments_from_centred(_centre_columns(left), _centre_columns(right))


def compute_block_moments(
    blocks: Iterable[np.ndarray], block_pairs: Iterable[tuple[int, int]]
) -> Iterator[np.ndarray]:
    """Yield the cross moments for each pair of block indices in ``block_pairs``, centring each block only once."""
    centred = list(map(_centre_columns, blocks))
    return (
        _moments_from_centred(centred[left], centred[right])
        for left, right in block_pairs
    )


def _moments_from_centred(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
) -> np.ndarray:
    (centre_x, x, has_x), (centre_y, y, has_y) = left, right

    def sum_where_present(values: np.ndarray, present: np.ndarray) -> np.ndarray:
        # Only rows with missing values need a matrix product; complete rows contribute to every column pair.
        has_missing = ~present.all(axis=1)
        return (
            values[~has_missing].sum(axis=0)[:, None]
            + values[has_missing].T @ present[has_missing]
        )

    n, sum_x, sum_xx = (
        sum_where_present(values, has_y) for values in (has_x, x, x * x)
    )
    sum_y, sum_yy = (sum_where_present(values, has_x).T for values in (y, y * y))
    return _moments_from_sums(
        n, centre_x[:, None], centre_y, sum_x, sum_y, sum_xx, sum_yy, x.T @ y
    )


def compute_moments_for_pairs(
    columns: np.ndarray, pairs: np.ndarray, batch_size: int = 1024
) -> np.ndarray:
    """Compute the moments of the given pairs only; ``pairs`` is a 2 x N array of column indices."""
    centre, deviations, present = (
        np.ascontiguousarray(array.T) for array in _centre_columns(columns)
    )
    batch_moments = []
    for start in range(0, pairs.shape[1], batch_size):
        x_idx, y_idx = pairs[:, start : start + batch_size]
        x = deviations[x_idx]
        y = deviations[y_idx]
        has_x = present[x_idx]
        has_y = present[y_idx]
        factors = [(x, has_y), (y, has_x), (x * x, has_y), (y * y, has_x), (x, y)]
        sums = (np.vecdot(first, second) for first, second in factors)
        batch_moments.append(
            _moments_from_sums(
                np.vecdot(has_x, has_y), centre[x_idx], centre[y_idx], *sums
            )
        )
    return np.concatenate(batch_moments, axis=1)


def apply_weight(moments: np.ndarray, weight: float) -> np.ndarray:
    """Scale the moments in place so that each row counts ``weight`` times."""
    moments[0] *= weight
    moments[3:] *= weight
    return moments


def merge_moments(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    merged = first + second
    second_fraction = second[0] / np.maximum(merged[0], 1)
    delta = second[1:3] - first[1:3]
    weighted_delta = delta * (first[0] * second_fraction)
    merged[1:3] = np.where(
        first[0] > 0, first[1:3] + delta * second_fraction, second[1:3]
    )
    merged[3:5] += weighted_delta * delta
    merged[5] += weighted_delta[0] * delta[1]
    return merged


def correlation_from_moments(moments: np.ndarray) -> np.ndarray:
    """Return Pearson's r, or NaN where either column is constant over the pairwise-complete rows."""
    n = moments[0]
    means = moments[1:3]
    m2 = moments[3:5]
    has_variance = (m2 > n * (_MEAN_TOLERANCE * means) ** 2).all(axis=0)
    r = np.divide(
        moments[5],
        np.sqrt(m2).prod(axis=0),
        out=np.full(n.shape, np.nan),
        where=has_variance,
    )
    return np.clip(r, -1, 1)
