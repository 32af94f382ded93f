"""Helpers for running vectorised Arrow UDFs over a text column with bounded memory."""

import gc
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

SLICE_BYTES = 4 << 20

TextKernel = Callable[[pa.Array], pa.Array]


def cache_per_worker(spark: SparkSession, factory: Callable[[], object]) -> Callable:
    """Return a getter that lazily calls ``factory`` once per Python worker and caches the result.

    ``factory`` is broadcast with everything it references, such as a model or vocabulary, so those objects
    must be bounded in size. A worker reuses the result across tasks; a new worker rebuilds it.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            # Objects built by earlier jobs in this worker may be large, and only a full GC frees them.
            gc.collect()
            cache["built"] = cloudpickle.loads(cache["build"])()
        return cache["built"]

    return get_or_create


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of whole texts, each at most ``SLICE_BYTES`` plus the size of its first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    for start, stop in pairwise([0, *split_points.tolist(), len(texts)]):
        yield texts[start:stop]


def map_texts(
    spark: SparkSession,
    text: Column | str,
    kernel_factory: Callable[[], TextKernel],
    return_type: str,
) -> Column:
    """Apply the kernel from ``kernel_factory`` to slices of whole texts, returning a ``return_type`` column."""
    get_kernel = cache_per_worker(spark, kernel_factory)

    @arrow_udf(return_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [get_kernel()(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return apply_kernel(sanitise_text(text))
