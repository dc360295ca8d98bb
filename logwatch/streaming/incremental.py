"""Keeping per-second alert counts current as object versions arrive.

The state is three keyed tables, written together into a numbered state
folder `<root>/v=N/` that becomes current when its `_COMMITTED` marker is
written last:

- `applied`: every applied version (source_file, file_modified_at);
- `contrib`: what each path's current version adds per (date, second, level);
- `counts`: the per-second totals.

A run takes the versions not applied yet, keeps each path's newest one,
subtracts the path's previous contribution, adds the new one, and drops
keys that fall to zero.  The work is proportional to the changed files plus
one keyed pass over the counts.  A run stopped half-way leaves no marker, so
the previous state stays current and the rerun redoes the same step:
nothing is counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.config import work_root
from logwatch.functions import lines as LF
from logwatch.functions import paths as P
from logwatch.operators import lines as OL


MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _current_version(spark: SparkSession, root: str) -> int | None:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    done = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(_fs(spark, os.path.join(root, name, MARKER))[1]):
            done.append(int(name[2:]))
    return max(done) if done else None


def _read(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    v = _current_version(spark, root)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(root, f"v={v}", name))


def apply_versions(spark: SparkSession, root: str, raw: DataFrame) -> dict:
    """Apply every version in `raw` (stored-lines schema) not applied before."""
    work_root(spark)
    applied = _read(spark, root, "applied", "source_file STRING, file_modified_at TIMESTAMP")
    contrib = _read(spark, root, "contrib", "source_file STRING, log_date DATE, "
                    "clock_second STRING, level STRING, n BIGINT")
    counts = _read(spark, root, "counts", "log_date DATE, clock_second STRING, level STRING, "
                   "n BIGINT")
    versions = raw.select("source_file", "file_modified_at").distinct()
    new_versions = versions.join(applied, ["source_file", "file_modified_at"], "left_anti")
    # Versions arrive in time order; a path's newest new version is the one that stands,
    # unless an already applied version of that path is newer still.
    newest_applied = applied.groupBy("source_file").agg(F.max("file_modified_at").alias("_old"))
    winners = (new_versions.groupBy("source_file").agg(F.max("file_modified_at")
                                                       .alias("file_modified_at"))
               .join(newest_applied, "source_file", "left")
               .where(F.col("_old").isNull() | (F.col("file_modified_at") > F.col("_old")))
               .select("source_file", "file_modified_at")).checkpoint()
    lines = raw.join(winners, ["source_file", "file_modified_at"], "left_semi")
    parsed = OL.with_parsed(lines.withColumn("log_date", P.log_date_of(F.col("source_file"))))
    new_contrib = (parsed.where(F.col("well_formed") & F.col("level").isin(*LF.ALERT_LEVELS))
                   .select("source_file", "line_no", "log_date",
                           LF.clock_second(F.col("clock")).alias("clock_second"), "level")
                   .distinct()
                   .groupBy("source_file", "log_date", "clock_second", "level")
                   .agg(F.count(F.lit(1)).alias("n")))
    changed = winners.select("source_file")
    old_contrib = contrib.join(changed, "source_file", "left_semi")
    delta = (new_contrib.unionByName(old_contrib.withColumn("n", -F.col("n")))
             .groupBy("log_date", "clock_second", "level").agg(F.sum("n").alias("n")))
    keys = ["log_date", "clock_second", "level"]
    merged = (counts.unionByName(delta).groupBy(*keys).agg(F.sum("n").alias("n"))
              .where(F.col("n") > 0).select(*keys, F.col("n").cast("long").alias("n")))
    kept_contrib = contrib.join(changed, "source_file", "left_anti").unionByName(new_contrib)
    all_applied = applied.unionByName(new_versions)
    if winners.isEmpty():
        return {"applied_versions": 0, "state": _current_version(spark, root)}
    current = _current_version(spark, root)
    nxt = 0 if current is None else current + 1
    target = os.path.join(root, f"v={nxt}")
    merged.write.mode("overwrite").parquet(os.path.join(target, "counts"))
    kept_contrib.write.mode("overwrite").parquet(os.path.join(target, "contrib"))
    all_applied.write.mode("overwrite").parquet(os.path.join(target, "applied"))
    fs, marker = _fs(spark, os.path.join(target, MARKER))
    fs.create(marker, True).close()
    return {"applied_versions": new_versions.count(), "state": nxt}


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "counts", "log_date DATE, clock_second STRING, level STRING, "
                 "n BIGINT")
