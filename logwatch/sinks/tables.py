"""Writing result tables: JSON records, replaceable partitions and merged snapshots.

Without a transactional table format, a keyed table is kept as numbered
snapshot folders under one root.  A merge computes the difference between
the current snapshot and the wanted rows and writes a new snapshot only when
something changed, so re-running with the same input changes nothing, and a
reader never sees a half-written snapshot (the newest complete folder wins).
"""

from __future__ import annotations

import os
import re
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from logwatch.config import work_root

_SNAPSHOT = re.compile(r"^v=(\d+)$")


def write_json_records(df: DataFrame, path: str) -> None:
    """Write each row as one JSON object per line into a new folder `path`."""
    df.select(F.to_json(F.struct(*df.columns)).alias("value")).write.mode("errorifexists").text(path)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str],
                         sort_by: list[str] | None = None) -> None:
    """Replace only the partitions present in `df`; other partitions stay as they are.

    Rows are rebalanced by the partition columns first, so each partition
    gets a few well-sized files rather than one small file per task.  `sort_by`
    orders the rows of each file.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows = df.hint("rebalance", *partition_cols)
        if sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *sort_by)
        rows.write.mode("overwrite").partitionBy(*partition_cols).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at `path`, in any store Spark can read."""
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def _snapshots(spark: SparkSession, root: str, complete: bool = True) -> list[int]:
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        m = _SNAPSHOT.match(status.getPath().getName())
        name = status.getPath().toString()
        if m and (not complete or fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name + "/_SUCCESS"))):
            out.append(int(m.group(1)))
    return sorted(out)


def read_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete snapshot under `root`, or None."""
    versions = _snapshots(spark, root)
    if not versions:
        return None
    return spark.read.parquet(os.path.join(root, f"v={versions[-1]}"))


def merge_snapshot(spark: SparkSession, root: str, wanted: DataFrame, keys: list[str]) -> dict:
    """Make the keyed table at `root` equal `wanted`: insert, update and delete by key.

    Returns the counts of inserted, updated and deleted keys and the
    snapshot now current.  No snapshot is written when nothing changed.
    """
    work_root(spark)
    wanted = wanted.checkpoint()
    current = read_snapshot(spark, root)
    versions = _snapshots(spark, root)
    cols = wanted.columns
    if current is None:
        inserted, updated, deleted = wanted.count(), 0, 0
    else:
        cur = current.select(*cols)
        inserted = wanted.join(cur, keys, "left_anti").count()
        deleted = cur.join(wanted, keys, "left_anti").count()
        values = [c for c in cols if c not in keys]
        joined = wanted.alias("w").join(cur.alias("c"), keys, "inner")
        differs = None
        maps = {f.name for f in wanted.schema.fields if isinstance(f.dataType, MapType)}

        def comparable(side: str, c: str) -> F.Column:
            col = F.col(f"{side}.{c}")
            return F.array_sort(F.map_entries(col)) if c in maps else col

        for c in values:
            d = ~comparable("w", c).eqNullSafe(comparable("c", c))
            differs = d if differs is None else (differs | d)
        updated = joined.where(differs).count() if differs is not None else 0
    if current is not None and inserted == updated == deleted == 0:
        return {"inserted": 0, "updated": 0, "deleted": 0, "snapshot": versions[-1]}
    # A stopped merge may have left a half-written folder; its number is not used again.
    nxt = max(_snapshots(spark, root, complete=False), default=-1) + 1
    wanted.write.mode("errorifexists").parquet(os.path.join(root, f"v={nxt}"))
    return {"inserted": inserted, "updated": updated, "deleted": deleted, "snapshot": nxt}


def _same(a: DataFrame, b: DataFrame, columns: list[str]) -> Column:
    """Rows of `a` and `b` agree in `columns`; null agrees with null."""
    return reduce(Column.__and__, (a[c].eqNullSafe(b[c]) for c in columns))


def read_places(spark: SparkSession, root: str, schema: str, keys: list[str]) -> DataFrame:
    """The current rows of a table that `replace_places` keeps at `root`; empty if there is none."""
    index = read_snapshot(spark, f"{root}/index")
    if index is None:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema + ", stored_by STRING").parquet(f"{root}/rows")
    # Updates that hold nothing current are not read: the join prunes them by their folder.
    current = (stored["stored_by"] == index["stored_by"]) & _same(stored, index, keys)
    return stored.join(index, current, "left_semi").drop("stored_by")


def replace_places(rows: DataFrame, places: DataFrame, root: str, keys: list[str], sort_by: list[str]) -> None:
    """Make `rows` all that the table at `root` holds in `places(*keys)`; other places stay as they are.

    The rows go to a folder of their own, and the index, which says where each
    place is stored, changes last.  So a stopped update leaves the table as it
    was.  Replaced files are left for whoever still reads them.
    """
    spark, update = rows.sparkSession, uuid.uuid4().hex
    overwrite_partitions(rows.withColumn("stored_by", F.lit(update)), f"{root}/rows", ["stored_by", *keys], sort_by=sort_by)
    index = places.select(*keys).distinct()
    before = read_snapshot(spark, f"{root}/index")
    kept = None if before is None else before.join(index, _same(before, index, keys), "left_anti")
    index = index.withColumn("stored_by", F.lit(update))
    merge_snapshot(spark, f"{root}/index", index if kept is None else index.unionByName(kept), keys)
