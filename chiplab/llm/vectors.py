"""Vector columns of Arrow batches as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(one row of doubles per vector, whether it is whole).

    Shorter vectors end in zeros. A vector is whole unless it is null or holds null or non-finite components.
    """
    column = column.cast(pa.list_(pa.float64()))
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out, column.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(out).all(axis=1)


def unpacked(rows: list[bytes], kind: str = "<f8") -> np.ndarray:
    """A matrix from the bytes of its rows; shorter ones end in zeros."""
    size = max(map(len, rows), default=0)
    return np.frombuffer(b"".join(r.ljust(size, b"\0") for r in rows), kind).reshape(len(rows), -1)
