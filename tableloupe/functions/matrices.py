"""Convert an array column to a NumPy matrix inside a task.

Values are sent to Python as one array per row, because Spark's Arrow writer has per-row overhead for every column.
"""

import numpy as np
import pyarrow as pa


def to_column_matrix(rows: pa.ListArray) -> np.ndarray:
    """Convert a batch of equal-length arrays to a matrix with one row per array index. Nulls become NaN."""
    values = rows.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(rows), -1).T)
