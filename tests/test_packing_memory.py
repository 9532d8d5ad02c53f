"""Tests for memory copies during batch serialization."""

import numpy as np
import pyarrow as pa
from foldwise.operators.batches import (
    to_binary_column,
    serialize_arrays,
    deserialize_arrays,
)


def test_to_binary_column_is_zero_copy():
    serialized = serialize_arrays(numbers=np.arange(100_000))
    column = to_binary_column(serialized)
    assert column.buffers()[2].address == pa.py_buffer(serialized).address
    assert (deserialize_arrays(column[0])["numbers"] == np.arange(100_000)).all()
