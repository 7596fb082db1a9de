"""Declared schemas of the table families the engine ships descriptions for.

Two families are described: outreach events (staging, target, incremental
target and archive) and contact preferences (staging and destination), plus
the settings table that holds table descriptions as text.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# The 15 listed columns of an outreach event, in their configured order.
OUTREACH_LISTED = (
    ("id", LongType()), ("client_id", LongType()), ("program_id", LongType()),
    ("message_id", LongType()), ("outreach_attempt_id", LongType()),
    ("outreach_detail_id", LongType()), ("channel_id", LongType()),
    ("vendor", StringType()), ("result", StringType()), ("reason", StringType()),
    ("metadata", StringType()), ("timestamp", TimestampNTZType()), ("op", StringType()),
    ("kafka_timestamp_ms", LongType()), ("source_timestamp_ms", LongType()),
)
KAFKA_POSITION = (("kafka_partition", IntegerType()), ("kafka_offset", LongType()))

OUTREACH_STAGING = _schema(*OUTREACH_LISTED, ("dw_created_timestamp_ms", TimestampNTZType()),
                           ("batch_no", IntegerType()), *KAFKA_POSITION)
OUTREACH_DESTINATION = _schema(*OUTREACH_LISTED,
                               ("dw_last_modified_timestamp_ms", TimestampNTZType()))
OUTREACH_ARCHIVE = _schema(*OUTREACH_LISTED, ("dw_created_timestamp_ms", TimestampNTZType()),
                           ("batch_no", IntegerType()))

CONTACT_LISTED = (
    ("id", LongType()), ("channel", StringType()), ("opted_in", BooleanType()),
    ("locale", StringType()), ("note", StringType()), ("op", StringType()),
    ("change_ts_ms", LongType()),
)
CONTACT_STAGING = _schema(*CONTACT_LISTED, ("loaded_at", TimestampNTZType()),
                          ("batch_no", IntegerType()))
CONTACT_DESTINATION = _schema(*CONTACT_LISTED, ("merged_at", TimestampNTZType()))

MERGE_SETTINGS = _schema(
    ("file_name", StringType()), ("schema_name", StringType()), ("table_name", StringType()),
    ("columns", StringType()), ("unit_keys", StringType()), ("source_timestamps", StringType()),
    ("created_timestamps", StringType()), ("last_modified_timestamps", StringType()),
)

DECLARED = {
    "stg_outreach_event": OUTREACH_STAGING,
    "outreach_event": OUTREACH_DESTINATION,
    "inc_outreach_event": OUTREACH_DESTINATION,
    "archived_outreach_event": OUTREACH_ARCHIVE,
    "stg_contact_preference": CONTACT_STAGING,
    "contact_preference": CONTACT_DESTINATION,
    "merge_settings": MERGE_SETTINGS,
}
