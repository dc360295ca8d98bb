"""Declared schemas of every input and output table; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.BinaryType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Lines of every stored object version, as a text reader returns them.
LOG_LINES = _struct(("source_file", S), ("line_no", L), ("value", S), ("file_modified_at", TS))

# The bucket inventory, one row per object as it stands now.
OBJECT_LISTING = _struct(("bucket", S), ("key", S), ("size", L), ("last_modified", TS),
                         ("etag", S), ("storage_class", S))

# Object notifications as a queue delivers them.
OBJECT_EVENTS = _struct(("message_id", S), ("received_at", TS), ("body", S))

# Requests to read one object.
INGEST_REQUESTS = _struct(("request_id", L), ("received_at", TS), ("body", S))

# Topic records as a topic reader returns them (the Kafka source schema).
TOPIC_RECORDS = _struct(("key", B), ("value", B), ("topic", S), ("partition", I),
                        ("offset", L), ("timestamp", TS), ("timestampType", I))

# Rendered alert digests waiting for delivery.
DIGEST_OUTBOX = _struct(("digest_id", S), ("batch_id", L), ("sender", S), ("recipient", S),
                        ("subject", S), ("headers", T.MapType(S, S)), ("html", S),
                        ("created_at", TS))

# Attempts to mail a digest.
DELIVERY_LOG = _struct(("attempt_id", L), ("digest_id", S), ("attempted_at", TS),
                       ("status", S), ("smtp_code", I), ("error", S))

TABLES = {
    "log_lines": LOG_LINES,
    "object_listing": OBJECT_LISTING,
    "object_events": OBJECT_EVENTS,
    "ingest_requests": INGEST_REQUESTS,
    "topic_records": TOPIC_RECORDS,
    "digest_outbox": DIGEST_OUTBOX,
    "delivery_log": DELIVERY_LOG,
}

# The fields an object notification body is parsed with.
OBJECT_EVENT_BODY = T.StructType([
    T.StructField("Records", T.ArrayType(T.StructType([
        T.StructField("eventTime", S),
        T.StructField("eventName", S),
        T.StructField("s3", T.StructType([
            T.StructField("bucket", T.StructType([
                T.StructField("name", S), T.StructField("arn", S)])),
            T.StructField("object", T.StructType([
                T.StructField("key", S), T.StructField("size", L),
                T.StructField("sequencer", S)])),
        ])),
    ]))),
])
