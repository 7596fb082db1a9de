"""Reference SQL for the outreach runs, in plain SQL over the tables by name.

Each constant states, independently of the DataFrame code, what one outreach
function returns; the tests run it in DuckDB over the same Parquet files
(registered as views named like the files) and compare bags of rows.  Fixed
parameters are the same as in :mod:`stagemerge.jobs.outreach`: the run clock
2024-04-01 00:00:00 UTC, ties broken by Kafka offset then partition.
"""

LISTED = ('id, client_id, program_id, message_id, outreach_attempt_id, outreach_detail_id, '
          'channel_id, vendor, result, reason, metadata, "timestamp", op, kafka_timestamp_ms, '
          'source_timestamp_ms')
NON_KEY = ('program_id, message_id, outreach_attempt_id, outreach_detail_id, channel_id, vendor, '
           'result, reason, metadata, "timestamp", op, kafka_timestamp_ms, source_timestamp_ms')
RECOGNISED = "op IN ('+I', '+U', '-D')"
UPSERT = "op IN ('+I', '+U')"

# Base rows, eligible changes and the latest change per id.
CHANGE_SETS = f"""
WITH base AS (
    SELECT {LISTED}, dw_last_modified_timestamp_ms FROM outreach_event
    UNION ALL
    SELECT {LISTED}, CAST(NULL AS TIMESTAMP) FROM stg_outreach_event
    WHERE source_timestamp_ms IS NULL
),
eligible AS (
    SELECT * FROM stg_outreach_event WHERE source_timestamp_ms IS NOT NULL AND {RECOGNISED}
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_timestamp_ms DESC,
                                 kafka_offset DESC, kafka_partition DESC) AS rn
    FROM eligible
),
latest AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
"""


def merged_rows_sql(base: str, stamp: str = "TIMESTAMP '2024-04-01 00:00:00'") -> str:
    """Rows of the destination after merging ``latest`` into ``base``."""
    updated = ", ".join(f"l.{c.strip()}" for c in NON_KEY.split(","))
    return f"""
    SELECT b.id, b.client_id, {updated}, {stamp} AS dw_last_modified_timestamp_ms
    FROM {base} b JOIN latest l ON b.id = l.id AND b.client_id = l.client_id
    WHERE l.{UPSERT}
    UNION ALL
    SELECT b.* FROM {base} b
    WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = b.id AND l.client_id = b.client_id)
    UNION ALL
    SELECT {LISTED}, CAST(NULL AS TIMESTAMP) FROM latest l
    WHERE {UPSERT} AND NOT EXISTS (SELECT 1 FROM {base} b
                                   WHERE b.id = l.id AND b.client_id = l.client_id)
    """


DESTINATION_AFTER_APPLY_SQL = CHANGE_SETS + merged_rows_sql("base")

DESTINATION_AFTER_MERGE_ONLY_SQL = CHANGE_SETS + ", target AS (SELECT * FROM outreach_event)" \
    + merged_rows_sql("target")

INCREMENTAL_AFTER_APPLY_SQL = DESTINATION_AFTER_APPLY_SQL.replace(
    "FROM outreach_event", "FROM inc_outreach_event")

DESTINATION_AFTER_PER_KEY_APPLY_SQL = DESTINATION_AFTER_APPLY_SQL.replace(
    "PARTITION BY id ORDER BY", "PARTITION BY id, client_id ORDER BY")

DESTINATION_AFTER_OLDEST_BATCH_SQL = DESTINATION_AFTER_APPLY_SQL.replace(
    "FROM stg_outreach_event", "FROM (SELECT * FROM stg_outreach_event WHERE batch_no = 21)")

STAGING_ROWS_SQL = "SELECT * FROM stg_outreach_event"
TARGET_ROWS_SQL = "SELECT * FROM outreach_event"

BASE_ROWS_SQL = CHANGE_SETS + "SELECT * FROM base"

UNVERSIONED_ARCHIVE_ROWS_SQL = f"""
SELECT {LISTED}, dw_created_timestamp_ms, batch_no FROM stg_outreach_event
WHERE source_timestamp_ms IS NULL
"""

VERSIONED_ARCHIVE_ROWS_SQL = f"""
SELECT {LISTED}, dw_created_timestamp_ms, batch_no FROM stg_outreach_event
WHERE source_timestamp_ms IS NOT NULL
"""

VERSIONED_STAGING_ROWS_SQL = "SELECT * FROM stg_outreach_event WHERE source_timestamp_ms IS NOT NULL"

UNVERSIONED_STAGING_ROWS_SQL = "SELECT * FROM stg_outreach_event WHERE source_timestamp_ms IS NULL"

LISTED_COLUMNS_SQL = f"SELECT {LISTED} FROM stg_outreach_event"

ARCHIVE_SHAPE_SQL = f"SELECT {LISTED}, dw_created_timestamp_ms FROM stg_outreach_event"

ELIGIBLE_ROWS_SQL = CHANGE_SETS + "SELECT * FROM eligible"

RANKED_CHANGES_SQL = CHANGE_SETS + f"""
SELECT {LISTED}, kafka_partition, kafka_offset, CAST(rn AS INTEGER) AS rn FROM ranked
"""

LATEST_PER_ID_SQL = CHANGE_SETS + f"SELECT {LISTED}, kafka_partition, kafka_offset FROM latest"

LATEST_PER_ID_AND_CLIENT_SQL = LATEST_PER_ID_SQL.replace(
    "PARTITION BY id ORDER BY", "PARTITION BY id, client_id ORDER BY")

CLASSIFIED_ROWS_SQL = CHANGE_SETS + f"""
SELECT b.id, b.client_id, b.source_timestamp_ms AS base_source_timestamp_ms,
       l.op AS change_op, l.source_timestamp_ms AS change_source_timestamp_ms,
       l.kafka_partition AS change_kafka_partition, l.kafka_offset AS change_kafka_offset,
       CASE WHEN l.id IS NULL THEN 'keep' WHEN l.{UPSERT} THEN 'update' ELSE 'delete' END
           AS action
FROM base b LEFT JOIN latest l ON b.id = l.id AND b.client_id = l.client_id
UNION ALL
SELECT l.id, l.client_id, NULL, l.op, l.source_timestamp_ms, l.kafka_partition, l.kafka_offset,
       CASE WHEN l.{UPSERT} THEN 'insert' ELSE 'noop' END
FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM base b WHERE b.id = l.id AND b.client_id = l.client_id)
"""

MATCHED_PAIRS_SQL = CHANGE_SETS + """
SELECT b.id, b.client_id, b.source_timestamp_ms AS base_source_timestamp_ms,
       l.op AS change_op, l.source_timestamp_ms AS change_source_timestamp_ms,
       l.kafka_partition AS change_kafka_partition, l.kafka_offset AS change_kafka_offset
FROM base b JOIN latest l ON b.id = l.id AND b.client_id = l.client_id
"""

UPDATED_ROWS_SQL = CHANGE_SETS + f"""
SELECT b.id, b.client_id, {", ".join(f"l.{c.strip()}" for c in NON_KEY.split(","))},
       TIMESTAMP '2024-04-01 00:00:00' AS dw_last_modified_timestamp_ms
FROM base b JOIN latest l ON b.id = l.id AND b.client_id = l.client_id WHERE l.{UPSERT}
"""

ROWS_SURVIVING_DELETES_SQL = CHANGE_SETS + """
SELECT b.* FROM base b
WHERE NOT EXISTS (SELECT 1 FROM latest l
                  WHERE l.id = b.id AND l.client_id = b.client_id AND l.op = '-D')
"""

INSERTED_ROWS_SQL = CHANGE_SETS + f"""
SELECT {LISTED}, CAST(NULL AS TIMESTAMP) AS dw_last_modified_timestamp_ms FROM latest l
WHERE {UPSERT} AND NOT EXISTS (SELECT 1 FROM base b WHERE b.id = l.id AND b.client_id = l.client_id)
"""

UNTOUCHED_ROWS_SQL = CHANGE_SETS + """
SELECT b.* FROM base b
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = b.id AND l.client_id = b.client_id)
"""

ORPHAN_DELETES_SQL = CHANGE_SETS + f"""
SELECT {LISTED}, kafka_partition, kafka_offset FROM latest l
WHERE op = '-D' AND NOT EXISTS (SELECT 1 FROM base b WHERE b.id = l.id AND b.client_id = l.client_id)
"""

UPDATE_STAMPS_SQL = CHANGE_SETS + f"""
SELECT b.id, b.client_id, TIMESTAMP '2024-04-01 00:00:00.124' AS dw_last_modified_timestamp_ms
FROM base b JOIN latest l ON b.id = l.id AND b.client_id = l.client_id WHERE l.{UPSERT}
"""

CONFLICTING_KEYS_SQL = CHANGE_SETS.replace(
    "PARTITION BY id ORDER BY", "PARTITION BY id, client_id ORDER BY") + """
SELECT l.id, count(*) AS changes FROM latest l
WHERE l.id IS NOT NULL AND l.id IN (SELECT id FROM base)
GROUP BY l.id HAVING count(*) > 1
"""

ARCHIVE_AFTER_RUN_SQL = f"""
SELECT * FROM archived_outreach_event
UNION ALL
SELECT {LISTED}, dw_created_timestamp_ms, batch_no FROM stg_outreach_event
"""

STAGING_AFTER_DRAIN_SQL = "SELECT * FROM stg_outreach_event WHERE batch_no <> 21"
