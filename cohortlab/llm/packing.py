"""Serialize numeric columns into one compressed binary value, to shuffle rows holding many small numbers cheaply."""

import struct

import numpy as np
import pyarrow as pa

_HEADER_FORMAT = "<qB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_FLOAT_MARKER = 0xFF


def pack_columns(*columns: np.ndarray) -> bytes:
    """Serialize and compress equal-length columns of floats or non-negative integers.

    Integers are split into byte planes, least significant first, so small values compress well alongside large ones.
    """
    widths, parts = [], []
    for column in columns:
        if column.dtype.kind == "f":
            widths.append(_FLOAT_MARKER)
            parts.append(column.astype("<f8").tobytes())
        else:
            widths.append((int(column.max(initial=0)).bit_length() + 7) // 8)
            parts += [
                (column >> 8 * byte).astype(np.uint8).tobytes()
                for byte in range(widths[-1])
            ]
    body = pa.compress(b"".join(parts), "zstd", asbytes=True)
    return (
        struct.pack(_HEADER_FORMAT, len(columns[0]), len(columns))
        + bytes(widths)
        + body
    )


def unpacked(data: bytes) -> list[np.ndarray]:
    """Deserialize the output of ``pack_columns`` into float64 and int64 columns."""
    n_rows, n_columns = struct.unpack_from(_HEADER_FORMAT, data)
    widths = data[_HEADER_BYTES : _HEADER_BYTES + n_columns]
    end_offsets = np.cumsum([n_rows * min(width, 8) for width in widths])
    body = pa.decompress(
        memoryview(data)[_HEADER_BYTES + n_columns :],
        end_offsets[-1],
        "zstd",
        asbytes=True,
    )
    columns = []
    for width, part in zip(
        widths, np.split(np.frombuffer(body, np.uint8), end_offsets[:-1])
    ):
        if width == _FLOAT_MARKER:
            columns.append(part.view("<f8").copy())
        else:
            columns.append(np.zeros(n_rows, np.int64))
            for byte_plane in part.reshape(width, n_rows)[::-1]:
                columns[-1] <<= 8
                columns[-1] |= byte_plane
    return columns
