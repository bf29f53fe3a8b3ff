import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from chiplab.functions import pixels


def test_images_of_large_chips_are_made_one_at_a_time():
    chips = pd.Series([bytes([k]) * (4 * 512 * 512) for k in range(6)])
    got = list(pixels.normalize_bytes.func(iter([chips])))
    assert [len(part) for part in got] == [1] * 6 and [part[0][0] for part in got] == [k / 255 for k in range(6)]


def test_exported_images_are_single_precision_and_made_in_small_parts():
    chips = pa.array([b"left out"] + [bytes([k, 255]) * (1 << 18) for k in range(5)] + [bytes([9]) * (3 << 19)]).slice(1)
    got = list(pixels.image_values.func(iter([chips, chips.slice(0, 0)])))
    assert [len(part) for part in got] == [2, 2, 1, 1] and {part.type for part in got} == {pa.list_(pa.float32())}
    want = [np.frombuffer(chip, np.uint8) / 255 for chip in chips.to_pylist()]
    assert all(np.array_equal(np.array(x, np.float32), y.astype(np.float32)) for x, y in zip(
        (image for part in got for image in part.to_pylist()), want, strict=True))
