"""Readers for the stored tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwatch import schemas
from logwatch.config import apply_required_conf, table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read `<base_dir>/<name>.parquet` with the table's declared schema.

    Parquet pushes column selection and filters into the scan, so callers
    only pay for the columns they use.  The session is put on the settings
    the jobs rely on (UTC dates and times, adaptive execution) first.
    """
    apply_required_conf(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "log_lines")


def object_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "object_listing")


def object_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "object_events")


def ingest_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ingest_requests")


def topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_records")


def digest_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "digest_outbox")


def delivery_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "delivery_log")
