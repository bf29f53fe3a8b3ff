"""Chip pixels: validating stored .npy bytes and per-chip byte operations.

Validation is written in Spark's binary and string functions. Byte-level
array work (normalizing, re-laying out, flipping, band means, mosaics) uses
Arrow-batched pandas UDFs over numpy: equal-size chips become one 2-D uint8
array, so no Python code runs per pixel or per row. A batch is worked off in
small parts, so memory doesn't follow the session's batch size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Band order of stored chips and the stand-in chip shape of the project tables
# (production chips are 4 x 256 x 256).
BANDS = ("R", "G", "B", "N")
CHIP_SHAPE = (4, 32, 32)
NPY_MAGIC_HEX = "934E554D5059"


def _byte(content: Column, pos: int | Column) -> Column:
    """Unsigned value of the byte at 1-based ``pos``."""
    return F.conv(F.hex(F.substring(content, pos, 1)), 16, 10).cast("int")


def npy_fields(content: Column, shape=CHIP_SHAPE) -> dict[str, Column]:
    """Expressions describing a .npy payload: validity checks, data offset and data bytes."""
    major = _byte(content, 7)
    v1_len = _byte(content, 9) + _byte(content, 10) * 256
    v2_len = v1_len + _byte(content, 11) * 65536 + _byte(content, 12) * 16777216
    header_len = F.when(major == 1, v1_len).otherwise(v2_len)
    header_start = F.when(major == 1, F.lit(11)).otherwise(F.lit(13))
    data_start = header_start + header_len
    header = F.decode(F.substring(content, header_start, header_len), "ISO-8859-1")
    n_bytes = int(np.prod(shape))
    shape_re = r"\(\s*" + r"\s*,\s*".join(str(s) for s in shape) + r"\s*,?\s*\)"
    magic_ok = (F.hex(F.substring(content, 1, 6)) == F.lit(NPY_MAGIC_HEX)) & major.isin(1, 2, 3)
    header_ok = (header.rlike(r"'descr'\s*:\s*'[|<>=]?u1'")
                 & header.rlike(r"'fortran_order'\s*:\s*False")
                 & header.rlike(r"'shape'\s*:\s*" + shape_re))
    length_ok = F.octet_length(content) == data_start - 1 + F.lit(n_bytes)
    return {
        "magic_ok": F.coalesce(magic_ok, F.lit(False)),
        "header_ok": F.coalesce(header_ok, F.lit(False)),
        "length_ok": F.coalesce(length_ok, F.lit(False)),
        "data": F.substring(content, data_start, n_bytes),
    }


def zero_bytes(n: int) -> Column:
    return F.lit(bytes(n))


def all_masked(pixels: Column, n_bytes: int) -> Column:
    """Every byte is 0 (0 means masked)."""
    return pixels == zero_bytes(n_bytes)


# Bytes of pixels that one step of a function takes at most; their floating values take eight times as much.
PART_BYTES = 1 << 20


def parts(*columns: pd.Series) -> Iterator[tuple[pd.Series, ...]]:
    """Consecutive parts of a batch with about ``PART_BYTES`` in the first column, whose values are bytes or lists of bytes."""
    size = lambda v: 0 if v is None else len(v) if isinstance(v, bytes) else sum(map(len, v))
    ends = np.cumsum([size(v) for v in columns[0]], dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + PART_BYTES, side="right")))
        yield tuple(c.iloc[start:stop].reset_index(drop=True) for c in columns)
        start = stop


def _by_parts(kind: T.DataType) -> Callable:
    """Make a function of one column a pandas UDF that takes and returns each batch in parts."""
    def wrap(function):
        @F.pandas_udf(kind)
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                for part, in parts(batch):
                    yield function(part)

        return run

    return wrap


def _stack(series: pd.Series) -> np.ndarray:
    """Equal-length byte strings of a batch as one (rows, bytes) uint8 array."""
    if len(series) == 0:
        return np.zeros((0, 0), dtype=np.uint8)
    joined = b"".join(series.tolist())
    return np.frombuffer(joined, dtype=np.uint8).reshape(len(series), -1)


def _rows(arr: np.ndarray) -> pd.Series:
    return pd.Series([r.tobytes() for r in arr], dtype=object)


@_by_parts(T.ArrayType(T.DoubleType()))
def normalize_bytes(pixels: pd.Series) -> pd.Series:
    """Bytes -> values byte / 255 in the same order."""
    arr = _stack(pixels).astype(np.float64) / 255.0
    return pd.Series(list(arr))


@F.arrow_udf(T.ArrayType(T.FloatType()))
def image_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Bytes -> values byte / 255 in single precision and the same order, without a copy of the batch as Python objects."""
    values = (np.arange(256) / 255.0).astype(np.float32)
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + PART_BYTES, side="right")))
            data = np.frombuffer(b"".join(batch.slice(start, stop - start).to_pylist()), np.uint8)
            places = np.r_[0, ends[start:stop] - before].astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(places), pa.array(values[data]))
            start = stop


def normalize_values(values: Column) -> Column:
    """Integer values -> (v mod 256, non-negative) / 255, the uint8 wrap of the stored type."""
    return F.transform(values, lambda v: F.pmod(v, F.lit(256)).cast("double") / F.lit(255.0))


def band_last_udf(shape=CHIP_SHAPE):
    bands, height, width = shape

    @_by_parts(T.BinaryType())
    def to_band_last(pixels: pd.Series) -> pd.Series:
        arr = _stack(pixels).reshape(-1, bands, height, width).transpose(0, 2, 3, 1).reshape(len(pixels), -1)
        return _rows(arr)

    return to_band_last


def band_first_udf(shape=CHIP_SHAPE):
    bands, height, width = shape

    @_by_parts(T.BinaryType())
    def to_band_first(pixels: pd.Series) -> pd.Series:
        arr = _stack(pixels).reshape(-1, height, width, bands).transpose(0, 3, 1, 2).reshape(len(pixels), -1)
        return _rows(arr)

    return to_band_first


def flip_udf(shape=CHIP_SHAPE):
    bands, height, width = shape

    @F.pandas_udf(T.BinaryType())
    def flip(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch in batches:
            for pixels, hflip, vflip in parts(*batch):
                arr = _stack(pixels).reshape(-1, bands, height, width).copy()
                h = hflip.fillna(False).to_numpy(dtype=bool)
                v = vflip.fillna(False).to_numpy(dtype=bool)
                arr[h] = arr[h][:, :, :, ::-1]
                arr[v] = arr[v][:, :, ::-1, :]
                yield _rows(arr.reshape(len(pixels), -1))

    return flip


def band_means_udf(shape=CHIP_SHAPE):
    bands = shape[0]

    @_by_parts(T.ArrayType(T.DoubleType()))
    def band_means(pixels: pd.Series) -> pd.Series:
        # Float64 accumulation over the uint8 bytes: exact integer sums, no float copy of the batch.
        there = pixels[pixels.notna()]
        means = pd.Series([None] * len(pixels), index=pixels.index, dtype=object)
        if len(there):
            arr = _stack(there).reshape(len(there), bands, -1)
            means[there.index] = pd.Series(list(arr.mean(axis=2, dtype=np.float64) / 255.0), index=there.index)
        return means

    return band_means


@_by_parts(T.BinaryType())
def first_unmasked(layers: pd.Series) -> pd.Series:
    """Per chip position, the first layer (in list order) whose byte is not 0; 0 when none."""
    out = []
    for stack in layers:
        arr = np.frombuffer(b"".join(stack), dtype=np.uint8).reshape(len(stack), -1)
        pick = np.argmax(arr != 0, axis=0)
        out.append(arr[pick, np.arange(arr.shape[1])].tobytes())
    return pd.Series(out, dtype=object)


def select_bands(pixels: Column, bands, shape=CHIP_SHAPE, names=BANDS) -> Column:
    """The named band planes concatenated in the requested order."""
    plane = shape[1] * shape[2]
    unknown = [b for b in bands if b not in names]
    if unknown:
        raise ValueError(f"unknown band names {unknown}; expected some of {list(names)}")
    if len(set(bands)) != len(bands):
        raise ValueError(f"band names repeat: {list(bands)}")
    return F.concat(*[F.substring(pixels, names.index(b) * plane + 1, plane) for b in bands])
