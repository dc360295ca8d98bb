"""Run a Python function over the rows of a DataFrame in small Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logwatch.config import table_path

# Rows handed to a function at once; bounds the Python copies of long texts.
SLICE_ROWS = 500


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The stored table `<base_dir>/<name>.parquet` with its own schema."""
    return spark.read.parquet(table_path(base_dir, name))


def once_per_worker(make: Callable) -> Callable:
    """`make` with its last result kept, so a worker's tasks share what was loaded and learned."""
    return lru_cache(maxsize=1)(make)


def map_slices(df: DataFrame, make: Callable[[], Callable[..., dict]], schema: str, rows: int = SLICE_ROWS) -> DataFrame:
    """`df` mapped in slices of `rows`, where it is read, without a shuffle.

    `make()` runs once per task and returns the function to apply.  That
    function gets one Python list per column of `df` and returns a dict of
    output columns (lists or Arrow arrays) in the order of `schema`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                yield pa.RecordBatch.from_pydict(apply(*(c.to_pylist() for c in part.columns)))

    return df.mapInArrow(run, schema)


def int64(values) -> pa.Array:
    return pa.array(values, pa.int64())


def text_array(values) -> pa.Array:
    return pa.array(values, pa.string())
