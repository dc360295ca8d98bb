"""Alert digests: rendering, the outbox, delivery and delivery reports.

A digest gathers the per-second counts of one date and hour, so its item
list is bounded (at most 3,600 seconds times two levels) no matter how much
data there is; `collect_list` never sees an unbounded group.  The outbox is
keyed by digest id so a replayed batch overwrites its own digests, and the
Message-ID header travels unchanged, so a mail server can drop a re-sent
copy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwatch.plans import alert_counts as AC
from logwatch.plans.duckdb_sql import with_lines
from logwatch.sinks import tables as sinks
from logwatch.sources import tables

# The fixed start of every rendered digest.
PREAMBLE = "<h1>Log alerts</h1><p>Warnings and errors counted per second.</p>"


def html_escape(c: F.Column) -> F.Column:
    """Escape &, <, >, double and single quotes for HTML text."""
    for raw, esc in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"),
                     ("'", "&#39;")):
        c = F.replace(c, F.lit(raw), F.lit(esc))
    return c


def render_counts(counts: DataFrame) -> DataFrame:
    """One digest per (log_date, hour) from per-second counts.

    `counts` has log_date, clock_second, level, n.  Items are sorted by
    second then level, escaped, and each put in its own list element.
    """
    item = F.concat("clock_second", "level", F.lit(":"), F.col("n").cast("string"))
    grouped = counts.groupBy("log_date", F.substring("clock_second", 1, 2).alias("hour")).agg(
        F.sort_array(F.collect_list(F.struct("clock_second", "level", item.alias("item"))))
        .alias("_items"),
        F.sum("n").alias("n_total"))
    items = F.transform("_items", lambda s: s["item"])
    body = F.array_join(F.transform(items, lambda i: F.concat(F.lit("<li>"), html_escape(i),
                                                              F.lit("</li>"))), "")
    return grouped.select("log_date", "hour", F.size(items).cast("int").alias("n_items"),
                          F.col("n_total").cast("long").alias("n_total"), items.alias("items"),
                          F.concat(F.lit(PREAMBLE + "<ul>"), body, F.lit("</ul>")).alias("html"))


def render_alert_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """WARN/ERROR per-second counts rendered into one HTML digest per date and hour."""
    return render_counts(AC.count_per_second(tables.log_lines(spark, base_dir)))


RENDER_ALERT_DIGESTS_SQL = with_lines(f"""
, c AS (SELECT log_date, substr(clock, 1, 8) AS clock_second, level, count(*) AS n
        FROM wf WHERE level IN ('WARN', 'ERROR') GROUP BY 1, 2, 3)
SELECT log_date, substr(clock_second, 1, 2) AS hour, CAST(count(*) AS INTEGER) AS n_items,
       CAST(sum(n) AS BIGINT) AS n_total,
       list(clock_second || level || ':' || CAST(n AS VARCHAR) ORDER BY clock_second, level) AS items,
       '{PREAMBLE}<ul>' || string_agg('<li>' || clock_second || level || ':' || CAST(n AS VARCHAR) || '</li>', ''
           ORDER BY clock_second, level) || '</ul>' AS html
FROM c GROUP BY 1, 2
""")


def render_alert_digests_job(spark: SparkSession, base_dir: str, outbox_root: str,
                             batch_id: int, sender: str, recipient: str) -> dict:
    """Render the digests and upsert them into the outbox under batch `batch_id`.

    Digest ids and Message-IDs derive from the batch, date and hour, so
    running the same batch again leaves one row per digest; hours without
    counts produce no digest.
    """
    rendered = render_alert_digests(spark, base_dir)
    return upsert_outbox(spark, outbox_root, outbox_rows(rendered, batch_id, sender, recipient))


def outbox_rows(digests: DataFrame, batch_id: int, sender: str, recipient: str,
                created_at_col: F.Column | None = None, prefix: str = "alerts",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Outbox rows for rendered digests, keyed so a replay of `batch_id` overwrites.

    The digest id comes from the batch and the digest's date and hour, and the
    Message-ID header from the id, so both are the same on every replay.
    `keep` names columns of `digests` to carry along.
    """
    day = F.coalesce(F.col("log_date").cast("string"), F.lit("undated"))
    digest_id = F.concat_ws("-", F.lit(prefix), F.lit(str(batch_id)), day, F.col("hour"))
    domain = sender.split("@", 1)[-1]
    return digests.select(
        digest_id.alias("digest_id"), F.lit(batch_id).cast("long").alias("batch_id"),
        F.lit(sender).alias("sender"), F.lit(recipient).alias("recipient"),
        F.concat(F.lit(f"Log alerts, batch {batch_id}, "), day, F.lit(" "),
                 F.col("hour"), F.lit(":00")).alias("subject"),
        F.create_map(F.lit("Message-ID"),
                     F.concat(F.lit("<"), digest_id, F.lit(f"@{domain}>"))).alias("headers"),
        "html", (created_at_col if created_at_col is not None
                 else F.current_timestamp()).alias("created_at"), *keep)


def first_writes(outbox: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per digest_id: its row with the earliest created_at, whole or only `columns` of it."""
    cols = list(columns or outbox.columns)
    picked = outbox.groupBy("digest_id").agg(
        F.min_by(F.struct(*cols), "created_at").alias("_row"))
    return picked.select(*[F.col("_row")[c].alias(c) for c in cols])


def write_digest_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outbox with replayed writes collapsed: each digest stored once."""
    return first_writes(tables.digest_outbox(spark, base_dir))


def upsert_outbox(spark: SparkSession, root: str, new_rows: DataFrame) -> dict:
    """Add `new_rows` to the outbox at `root`; a digest already stored keeps its first row."""
    current = sinks.read_snapshot(spark, root)
    combined = new_rows if current is None else current.unionByName(new_rows)
    return sinks.merge_snapshot(spark, root, first_writes(combined), ["digest_id"])


WRITE_DIGEST_OUTBOX_SQL = """
SELECT r.digest_id, r.batch_id, r.sender, r.recipient, r.subject, r.headers, r.html, r.created_at
FROM (SELECT arg_min(o, created_at) AS r FROM digest_outbox o GROUP BY digest_id)
"""


def _attempt_summary(log: DataFrame) -> DataFrame:
    return log.groupBy("digest_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum((F.col("status") == "sent").cast("long")).alias("_sent"),
        F.max_by("status", F.struct("attempted_at", "attempt_id")).alias("last_status"))


def undelivered(outbox: DataFrame, log: DataFrame) -> DataFrame:
    """Digests with no 'sent' attempt: id, recipient, subject, attempts and last status."""
    digests = first_writes(outbox, ["digest_id", "recipient", "subject"])
    summary = _attempt_summary(log)
    joined = digests.join(summary, "digest_id", "left")
    return joined.where(F.coalesce(F.col("_sent"), F.lit(0)) == 0).select(
        "digest_id", "recipient", "subject",
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_status")


def deliver_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored digest not yet delivered, with its attempt history."""
    return undelivered(tables.digest_outbox(spark, base_dir), tables.delivery_log(spark, base_dir))


DELIVER_DIGESTS_SQL = """
WITH d AS (SELECT arg_min(o, created_at) AS r FROM digest_outbox o GROUP BY digest_id),
a AS (SELECT digest_id, count(*) AS attempts, count(*) FILTER (WHERE status = 'sent') AS sent,
             arg_max(status, (attempted_at, attempt_id)) AS last_status FROM delivery_log GROUP BY 1)
SELECT r.digest_id, r.recipient, r.subject, coalesce(attempts, 0) AS attempts, last_status
FROM d LEFT JOIN a ON a.digest_id = r.digest_id WHERE coalesce(sent, 0) = 0
"""

ATTEMPT_SCHEMA = T.StructType([
    T.StructField("digest_id", T.StringType()), T.StructField("attempted_at", T.TimestampType()),
    T.StructField("status", T.StringType()), T.StructField("smtp_code", T.IntegerType()),
    T.StructField("error", T.StringType())])

# A transport takes one digest (digest_id, sender, recipient, subject, headers,
# html) and returns (status, smtp_code, error) with status 'sent', 'failed' or
# 'deferred'.  It runs on the executors, so it must be picklable.
Transport = Callable[[dict], tuple[str, int | None, str | None]]


def attempt_mails(mails: DataFrame, transport: Transport) -> DataFrame:
    """Hand every mail to `transport` on the executors; one row per attempt.

    A retried task may send a mail again, which its stable Message-ID lets the
    receiving server recognise.
    """
    def send(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                status, code, error = transport(rec)
                rows.append({"digest_id": rec["digest_id"], "attempted_at": pd.Timestamp.utcnow()
                             .tz_localize(None), "status": status, "smtp_code": code,
                             "error": error})
            yield pd.DataFrame(rows, columns=[f.name for f in ATTEMPT_SCHEMA.fields])

    return mails.mapInPandas(send, ATTEMPT_SCHEMA)


def send_pending(spark: SparkSession, outbox: DataFrame, log: DataFrame, transport: Transport,
                 log_path: str) -> DataFrame:
    """Send every undelivered digest once and append one attempt row per send.

    Delivered digests are never selected, and a failed one stays undelivered
    so the next run retries it.
    """
    pending = undelivered(outbox, log).select("digest_id")
    todo = first_writes(outbox.join(pending, "digest_id", "left_semi"),
                        ["digest_id", "sender", "recipient", "subject", "headers", "html"])

    attempts = attempt_mails(todo, transport)
    base = log.agg(F.coalesce(F.max("attempt_id"), F.lit(0))).first()[0]
    numbered = attempts.select(
        (F.lit(base) + 1 + F.monotonically_increasing_id()).alias("attempt_id"),
        "digest_id", "attempted_at", "status", "smtp_code", "error")
    numbered.write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path)


def delivery_status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per creation day: digests sent, sent twice, still failing and never attempted."""
    digests = tables.digest_outbox(spark, base_dir).groupBy("digest_id").agg(
        F.to_date(F.min("created_at")).alias("created_date"))
    summary = _attempt_summary(tables.delivery_log(spark, base_dir))
    joined = digests.join(summary, "digest_id", "left")
    sent = F.coalesce("_sent", F.lit(0))
    tries = F.coalesce("attempts", F.lit(0))
    return joined.groupBy("created_date").agg(
        F.count(F.lit(1)).alias("n_digests"),
        F.sum((sent >= 1).cast("long")).alias("n_sent"),
        F.sum((sent >= 2).cast("long")).alias("n_sent_twice"),
        F.sum(((tries > 0) & (sent == 0)).cast("long")).alias("n_failing"),
        F.sum((tries == 0).cast("long")).alias("n_pending"),
        F.sum(tries).cast("long").alias("n_attempts"))


DELIVERY_STATUS_REPORT_SQL = """
WITH d AS (SELECT digest_id, CAST(min(created_at) AS DATE) AS created_date FROM digest_outbox GROUP BY 1),
a AS (SELECT digest_id, count(*) AS attempts, count(*) FILTER (WHERE status = 'sent') AS sent
      FROM delivery_log GROUP BY 1)
SELECT created_date, count(*) AS n_digests, count(*) FILTER (WHERE coalesce(sent, 0) >= 1) AS n_sent,
       count(*) FILTER (WHERE coalesce(sent, 0) >= 2) AS n_sent_twice,
       count(*) FILTER (WHERE coalesce(attempts, 0) > 0 AND coalesce(sent, 0) = 0) AS n_failing,
       count(*) FILTER (WHERE coalesce(attempts, 0) = 0) AS n_pending,
       CAST(coalesce(sum(attempts), 0) AS BIGINT) AS n_attempts
FROM d LEFT JOIN a USING (digest_id) GROUP BY 1
"""


def digest_recipient_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per recipient and day: digests produced, their size and time range."""
    digests = first_writes(tables.digest_outbox(spark, base_dir).select(
        "digest_id", "recipient", "created_at", F.length("html").alias("chars")))
    return digests.groupBy("recipient", F.to_date("created_at").alias("created_date")).agg(
        F.count(F.lit(1)).alias("n_digests"),
        F.sum("chars").cast("long").alias("html_chars"),
        F.min("created_at").alias("first_created"), F.max("created_at").alias("last_created"))


DIGEST_RECIPIENT_SUMMARY_SQL = """
WITH d AS (SELECT arg_min(o, created_at) AS r FROM digest_outbox o GROUP BY digest_id)
SELECT r.recipient, CAST(r.created_at AS DATE) AS created_date, count(*) AS n_digests,
       CAST(sum(length(r.html)) AS BIGINT) AS html_chars, min(r.created_at) AS first_created,
       max(r.created_at) AS last_created
FROM d GROUP BY 1, 2
"""

# An item whose count runs until the next item's clock or the end of the text.
ITEM_PATTERN = r"(\d{2}:\d{2}:\d{2})([A-Z]+):(\d+?)(?=\d{2}:\d{2}:\d{2}[A-Z]+:\d|\z)"


def extract_items(digests: DataFrame) -> DataFrame:
    """Items of digest bodies whose items run together without separators."""
    items = digests.select("digest_id", F.posexplode(
        F.regexp_extract_all("html", F.lit(ITEM_PATTERN), 0)).alias("item_index", "_item"))
    return items.select(
        "digest_id", F.col("item_index").cast("int").alias("item_index"),
        F.regexp_extract("_item", ITEM_PATTERN, 1).alias("clock_second"),
        F.regexp_extract("_item", ITEM_PATTERN, 2).alias("level"),
        F.regexp_extract("_item", ITEM_PATTERN, 3).try_cast("long").alias("n"))


def digest_items_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_items(first_writes(tables.digest_outbox(spark, base_dir)))


DIGEST_ITEMS_EXTRACT_SQL = r"""
WITH d AS (SELECT arg_min(o, created_at) AS r FROM digest_outbox o GROUP BY digest_id),
marked AS (SELECT r.digest_id AS digest_id,
                  string_split(regexp_replace(r.html, '(\d{2}:\d{2}:\d{2}[A-Z]+:\d)', chr(1) || '\1', 'g'), chr(1)) AS parts
           FROM d),
parts AS (SELECT digest_id, unnest(parts[2:]) AS part, generate_subscripts(parts[2:], 1) AS ord FROM marked),
good AS (SELECT * FROM parts WHERE regexp_full_match(part, '\d{2}:\d{2}:\d{2}[A-Z]+:\d+'))
SELECT digest_id, CAST(row_number() OVER (PARTITION BY digest_id ORDER BY ord) - 1 AS INTEGER) AS item_index,
       substr(part, 1, 8) AS clock_second, regexp_extract(part, '^.{8}([A-Z]+):', 1) AS level,
       CAST(regexp_extract(part, ':(\d+)$', 1) AS BIGINT) AS n
FROM good
"""


def delivery_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each delivered digest waited: first write to first successful send.

    One row per digest with a 'sent' attempt: its earliest created_at, the
    earliest sent attempt, the delay in whole milliseconds and how many
    attempts came before that send.
    """
    digests = first_writes(tables.digest_outbox(spark, base_dir), ["digest_id", "recipient", "created_at"])
    log = tables.delivery_log(spark, base_dir)
    first_sent = log.where(F.col("status") == "sent").groupBy("digest_id").agg(
        F.min("attempted_at").alias("first_sent_at"))
    before = (log.join(first_sent, "digest_id")
              .where(F.col("attempted_at") < F.col("first_sent_at"))
              .groupBy("digest_id").agg(F.count(F.lit(1)).alias("_before")))
    joined = digests.join(first_sent, "digest_id").join(before, "digest_id", "left")
    return joined.select(
        "digest_id", "recipient", "created_at", "first_sent_at",
        F.floor((F.unix_micros("first_sent_at") - F.unix_micros("created_at")) / 1000)
        .cast("long").alias("latency_ms"),
        F.coalesce("_before", F.lit(0)).cast("long").alias("failed_before"))


DELIVERY_LATENCY_SQL = """
WITH d AS (SELECT arg_min(o, created_at) AS r FROM digest_outbox o GROUP BY digest_id),
s AS (SELECT digest_id, min(attempted_at) AS first_sent_at FROM delivery_log WHERE status = 'sent' GROUP BY 1),
b AS (SELECT l.digest_id, count(*) AS n FROM delivery_log l JOIN s USING (digest_id)
      WHERE l.attempted_at < s.first_sent_at GROUP BY 1)
SELECT r.digest_id, r.recipient, r.created_at, s.first_sent_at,
       CAST(floor((epoch_us(s.first_sent_at) - epoch_us(r.created_at)) / 1000) AS BIGINT) AS latency_ms,
       CAST(coalesce(b.n, 0) AS BIGINT) AS failed_before
FROM d JOIN s ON s.digest_id = r.digest_id LEFT JOIN b ON b.digest_id = r.digest_id
"""
