"""Attributes of an object path `s3://BUCKET/APP/dt=YYYY-MM-DD/node-NNN/NAME.log`.

These are evaluated once per file (on the small per-file table), never per
line, and joined to the lines together with the file's latest version.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _null_if_empty(c: Column) -> Column:
    return F.when(c != "", c)


def bucket_of(path: Column) -> Column:
    """The bucket: the authority of an `s3://` URI."""
    return _null_if_empty(F.regexp_extract(path, r"^[a-zA-Z0-9]+://([^/]*)", 1))


def key_of(path: Column) -> Column:
    """The object key: the path after `s3://BUCKET/`."""
    return F.regexp_replace(path, r"^[a-zA-Z0-9]+://[^/]*/", "")


def app_of(path: Column) -> Column:
    """The app: the first path segment after the bucket."""
    return _null_if_empty(F.regexp_extract(path, r"^[a-zA-Z0-9]+://[^/]*/([^/]*)", 1))


def host_of(path: Column) -> Column:
    """The host: the `node-NNN` segment."""
    return _null_if_empty(F.regexp_extract(path, r"/(node-[^/]*)/", 1))


def log_date_of(path: Column) -> Column:
    """The date of the `dt=YYYY-MM-DD` segment (the day the file started)."""
    text = F.regexp_extract(path, r"(?:^|/)dt=(\d{4}-\d{2}-\d{2})(?:/|$)", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def object_uri(bucket: Column, key: Column) -> Column:
    """`s3://BUCKET/KEY`, the name a stored line carries as `source_file`."""
    return F.concat(F.lit("s3://"), bucket, F.lit("/"), key)


def file_attributes(source_file: Column) -> dict[str, Column]:
    """Bucket, key, app, host and date of a stored file."""
    return {
        "bucket": bucket_of(source_file),
        "object_key": key_of(source_file),
        "app": app_of(source_file),
        "host": host_of(source_file),
        "log_date": log_date_of(source_file),
    }
