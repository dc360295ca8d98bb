"""Fetching the objects a manifest names, on the executors.

For a sparse manifest (a few objects out of a large bucket) listing the
whole prefix is wasteful.  `fetch_objects` opens each named object with
`pyarrow.fs` inside `mapInArrow` and streams its lines in bounded Arrow
batches, so no object is ever held whole in memory and nothing passes
through the driver.  Missing objects yield no lines.  Bytes that are not
valid UTF-8 are replaced, since Arrow strings must be valid UTF-8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwatch.functions.requests import key_escapes_root

FETCH_SCHEMA = "source_file string, line_no long, value string"
BATCH_LINES = 8192


def _reader(root: str, uri_prefix: str, batch_lines: int):
    def read(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(root) if "://" in root else (
            pafs.LocalFileSystem(), root)
        base = base.rstrip("/")

        def emit(files, nums, values):
            return pa.RecordBatch.from_arrays(
                [pa.array(files, pa.string()), pa.array(nums, pa.int64()),
                 pa.array(values, pa.string())], names=["source_file", "line_no", "value"])

        for batch in batches:
            for bucket, key in zip(batch.column("bucket").to_pylist(),
                                   batch.column("key").to_pylist()):
                path = f"{base}/{bucket}/{key}"
                uri = f"{uri_prefix}{bucket}/{key}"
                try:
                    stream = fs.open_input_stream(path)
                except FileNotFoundError:
                    continue
                files, nums, values, n, tail = [], [], [], 0, b""
                with stream:
                    while True:
                        chunk = stream.read(1 << 20)
                        if not chunk:
                            break
                        parts = (tail + chunk).split(b"\n")
                        tail = parts.pop()
                        for raw in parts:
                            n += 1
                            files.append(uri)
                            nums.append(n)
                            values.append(raw.decode("utf-8", "replace"))
                            if len(values) >= batch_lines:
                                yield emit(files, nums, values)
                                files, nums, values = [], [], []
                if tail:
                    n += 1
                    files.append(uri)
                    nums.append(n)
                    values.append(tail.decode("utf-8", "replace"))
                if values:
                    yield emit(files, nums, values)
    return read


def fetch_objects(manifest: DataFrame, root: str, uri_prefix: str = "s3://",
                  batch_lines: int = BATCH_LINES) -> DataFrame:
    """Lines of every distinct (bucket, key) in `manifest`, read from `root/bucket/key`.

    The manifest is de-duplicated and spread over the cluster first, so each
    task opens a share of the objects.  Keys that would leave the root (a
    leading `/` or a `..` segment) are never opened.
    """
    objects = (manifest.select("bucket", "key").distinct()
               .where(~key_escapes_root(F.col("key")) & ~key_escapes_root(F.col("bucket"))))
    cores = manifest.sparkSession.sparkContext.defaultParallelism
    objects = objects.repartition(max(cores, objects.rdd.getNumPartitions()),
                                  F.xxhash64("bucket", "key"))
    return objects.mapInArrow(_reader(root, uri_prefix, batch_lines), FETCH_SCHEMA)
