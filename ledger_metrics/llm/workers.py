"""Helpers for running vectorized Arrow UDFs over a text column in Python workers."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Target slice size, small enough for the working arrays to fit in the CPU cache.
SLICE_BYTES = 2**19


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library's import directory to the workers' PYTHONPATH.

    This is sufficient for a source checkout on a single machine or a shared filesystem. On other
    clusters, distribute the library with `--py-files`.
    """
    library_root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if library_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, library_root])


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `slice_bytes`, never splitting an individual text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        yield texts.slice(start, end - start)
    # Workers are reused across tasks, so Arrow would otherwise retain this memory indefinitely.
    pa.default_memory_pool().release_unused()


def map_text_batches(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: str = "text",
) -> Column:
    """Apply `func` to slices of a text column, producing a column of `return_type`.

    `func` must return one value per text. Nulls are passed to it as empty strings.
    """
    add_library_to_worker_path(spark)
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            func(chunk).cast(arrow_type) for chunk in iter_slices(texts.fill_null(""))
        ]
        return pa.concat_arrays(results)

    return arrow_udf(process_batch, data_type)(col(text).cast("string"))


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, using replacement characters for invalid UTF-8."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def to_struct_array(**fields: pa.Array | np.ndarray | list) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Group flat values into one list per text using `offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
