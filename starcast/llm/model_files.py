"""Save and load a model's arrays as a single file on any file system available to the Spark session."""

import io
from collections.abc import Mapping

import numpy as np
from pyspark.sql import SparkSession

from starcast import filesystem


def save_arrays(
    spark: SparkSession, path: str, kind: str, arrays: Mapping[str, np.ndarray]
) -> None:
    """Atomically write the arrays to a new file in NumPy's ``npz`` format."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, kind=kind, **arrays)
    filesystem.create_small_file(spark, path, buffer.getvalue())


def load_arrays(spark: SparkSession, path: str, kind: str) -> dict[str, np.ndarray]:
    """Load the arrays of a saved model of the given ``kind``. Pickle is disabled to prevent code execution."""
    arrays = dict(
        np.load(
            io.BytesIO(filesystem.read_small_bytes(spark, path)), allow_pickle=False
        )
    )
    if str(arrays.pop("kind", None)) != kind:
        raise ValueError(f"{path} holds no {kind} model.")
    return arrays
