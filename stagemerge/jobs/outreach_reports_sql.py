"""Reference SQL for the outreach reports (see :mod:`stagemerge.jobs.outreach_sql`).

The two approximate reports (arrival-lag percentiles and distinct-entity
estimates) have no constant here: their tests check error bounds instead.
"""

from stagemerge.jobs.outreach_sql import CHANGE_SETS, LISTED, RECOGNISED, UPSERT, merged_rows_sql

CLASSIFIED = f"""
classified AS (
    SELECT b.id, b.client_id,
           CASE WHEN l.id IS NULL THEN 'keep' WHEN l.{UPSERT} THEN 'update' ELSE 'delete' END
               AS action
    FROM base b LEFT JOIN latest l ON b.id = l.id AND b.client_id = l.client_id
    UNION ALL
    SELECT l.id, l.client_id, CASE WHEN l.{UPSERT} THEN 'insert' ELSE 'noop' END
    FROM latest l
    WHERE NOT EXISTS (SELECT 1 FROM base b WHERE b.id = l.id AND b.client_id = l.client_id)
)
"""

ACTION_COUNTS_SQL = CHANGE_SETS + ", " + CLASSIFIED + """
SELECT a.action, CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM (VALUES ('update'), ('delete'), ('keep'), ('insert'), ('noop')) a(action)
LEFT JOIN (SELECT action, count(*) AS n FROM classified GROUP BY action) c USING (action)
"""

BATCH_PROFILE_SQL = f"""
SELECT batch_no, count(*) AS staged,
       count(*) FILTER (WHERE source_timestamp_ms IS NULL) AS unversioned,
       count(*) FILTER (WHERE source_timestamp_ms IS NOT NULL AND {RECOGNISED}) AS eligible,
       count(*) FILTER (WHERE source_timestamp_ms IS NOT NULL
                        AND NOT coalesce({RECOGNISED}, false)) AS ignored,
       count(DISTINCT CASE WHEN source_timestamp_ms IS NOT NULL AND {RECOGNISED} THEN id END)
           AS distinct_ids
FROM stg_outreach_event GROUP BY batch_no
"""

OP_CODE_COUNTS_SQL = f"""
SELECT op, count(*) AS rows, coalesce({RECOGNISED}, false) AS recognised
FROM stg_outreach_event GROUP BY op
"""

IGNORED_ROWS_SQL = f"""
SELECT * FROM stg_outreach_event
WHERE source_timestamp_ms IS NOT NULL AND NOT coalesce({RECOGNISED}, false)
"""

SUPERSEDED_ROWS_SQL = CHANGE_SETS + """
SELECT e.* FROM eligible e JOIN latest l ON e.id IS NOT DISTINCT FROM l.id
WHERE NOT (e.kafka_partition = l.kafka_partition AND e.kafka_offset = l.kafka_offset)
"""

REPEATED_MESSAGES_SQL = """
SELECT kafka_partition, kafka_offset, any_value(id) AS id, count(*) AS copies
FROM stg_outreach_event GROUP BY kafka_partition, kafka_offset HAVING count(*) > 1
"""

STALE_OVERWRITES_SQL = CHANGE_SETS + """
SELECT l.id, l.client_id, l.op, l.source_timestamp_ms AS change_source_timestamp_ms,
       max(b.source_timestamp_ms) AS destination_source_timestamp_ms
FROM latest l JOIN base b ON b.id = l.id AND b.client_id = l.client_id
WHERE b.source_timestamp_ms > l.source_timestamp_ms
GROUP BY l.id, l.client_id, l.op, l.source_timestamp_ms
"""

LATE_MESSAGES_SQL = CHANGE_SETS + """
, named AS (SELECT * FROM eligible WHERE id IS NOT NULL),
messages AS (SELECT DISTINCT kafka_partition, kafka_offset, id, batch_no, source_timestamp_ms
             FROM named),
flagged AS (
    SELECT r.*, (SELECT max(s.source_timestamp_ms) FROM named s
                 WHERE s.id = r.id AND s.batch_no < r.batch_no
                   AND s.source_timestamp_ms > r.source_timestamp_ms)
                AS newer_source_timestamp_ms
    FROM messages r
)
SELECT * FROM flagged WHERE newer_source_timestamp_ms IS NOT NULL
"""

NULL_KEY_ROWS_SQL = "SELECT * FROM stg_outreach_event WHERE id IS NULL OR client_id IS NULL"

DUPLICATE_DESTINATION_KEYS_SQL = f"""
SELECT id, client_id, count(*) AS rows,
       count(DISTINCT row({LISTED}, dw_last_modified_timestamp_ms)) = 1 AS exact_copies
FROM outreach_event WHERE id IS NOT NULL AND client_id IS NOT NULL
GROUP BY id, client_id HAVING count(*) > 1
"""

UNVERSIONED_COLLISIONS_SQL = """
SELECT d.id, d.client_id, d.n AS destination_rows, u.n AS unversioned_rows
FROM (SELECT id, client_id, count(*) AS n FROM outreach_event
      WHERE id IS NOT NULL AND client_id IS NOT NULL GROUP BY id, client_id) d
JOIN (SELECT id, client_id, count(*) AS n FROM stg_outreach_event
      WHERE source_timestamp_ms IS NULL AND id IS NOT NULL AND client_id IS NOT NULL
      GROUP BY id, client_id) u
  ON d.id = u.id AND d.client_id = u.client_id
"""

DROPPED_CLIENT_CHANGES_SQL = CHANGE_SETS + """
, named AS (SELECT * FROM eligible WHERE id IS NOT NULL),
per_client AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, client_id
                   ORDER BY source_timestamp_ms DESC, kafka_offset DESC, kafka_partition DESC)
                   AS client_rank FROM named)
    WHERE client_rank = 1
)
SELECT p.id, p.client_id, p.source_timestamp_ms, p.kafka_partition, p.kafka_offset,
       w.client_id AS winner_client_id
FROM per_client p JOIN latest w ON p.id = w.id
WHERE p.client_id IS DISTINCT FROM w.client_id
"""

ARCHIVE_AFTER_RUN = f"""
WITH archive AS (
    SELECT * FROM archived_outreach_event
    UNION ALL
    SELECT {LISTED}, dw_created_timestamp_ms, batch_no FROM stg_outreach_event
)
"""

ARCHIVE_BATCH_COUNTS_SQL = ARCHIVE_AFTER_RUN + """
SELECT batch_no, count(*) AS rows, count(*) FILTER (WHERE source_timestamp_ms IS NULL) AS unversioned,
       count(DISTINCT id) AS distinct_ids
FROM archive GROUP BY batch_no
"""

CHANGED_KEYS_SQL = CHANGE_SETS + f"""
, after AS ({merged_rows_sql("base")}),
before AS (SELECT * FROM outreach_event),
changed AS (
    SELECT id, client_id FROM (SELECT * FROM before EXCEPT ALL SELECT * FROM after)
    UNION
    SELECT id, client_id FROM (SELECT * FROM after EXCEPT ALL SELECT * FROM before)
),
before_counts AS (SELECT id, client_id, count(*) AS n FROM before GROUP BY id, client_id),
after_counts AS (SELECT id, client_id, count(*) AS n FROM after GROUP BY id, client_id)
SELECT c.id, c.client_id, coalesce(b.n, 0) AS before_rows, coalesce(a.n, 0) AS after_rows,
       CASE WHEN coalesce(b.n, 0) = 0 THEN 'inserted' WHEN coalesce(a.n, 0) = 0 THEN 'deleted'
            ELSE 'changed' END AS change
FROM changed c
LEFT JOIN before_counts b ON c.id IS NOT DISTINCT FROM b.id
                         AND c.client_id IS NOT DISTINCT FROM b.client_id
LEFT JOIN after_counts a ON c.id IS NOT DISTINCT FROM a.id
                        AND c.client_id IS NOT DISTINCT FROM a.client_id
"""

CHANGE_HISTORY_SQL = ARCHIVE_AFTER_RUN + """
, named AS (SELECT id, client_id, op, source_timestamp_ms, batch_no FROM archive
            WHERE id IS NOT NULL)
SELECT n.*, CASE WHEN n.source_timestamp_ms IS NULL THEN NULL ELSE
       (SELECT CAST(count(DISTINCT m.source_timestamp_ms) AS BIGINT) FROM named m
        WHERE m.id = n.id AND m.source_timestamp_ms <= n.source_timestamp_ms) END AS version
FROM named n
"""

HOT_ENTITIES_SQL = CHANGE_SETS + """
, counts AS (SELECT id, count(*) AS changes FROM eligible WHERE id IS NOT NULL GROUP BY id),
by_changes AS (SELECT CAST(row_number() OVER (ORDER BY changes DESC, id ASC) AS INTEGER)
                          AS rank, id, changes FROM counts)
SELECT * FROM by_changes WHERE rank <= 20
"""

CLIENT_VOLUME_SQL = f"""
SELECT client_id, count(*) AS staged,
       count(*) FILTER (WHERE source_timestamp_ms IS NOT NULL AND {RECOGNISED}) AS eligible,
       count(*) / (SELECT count(*) FROM stg_outreach_event) AS share
FROM stg_outreach_event GROUP BY client_id
"""

TIED_NEWEST_SQL = CHANGE_SETS + f"""
, named AS (SELECT * FROM eligible WHERE id IS NOT NULL),
newest AS (
    SELECT n.* FROM named n
    JOIN (SELECT id, max(source_timestamp_ms) AS m FROM named GROUP BY id) x
      ON n.id = x.id AND n.source_timestamp_ms = x.m
)
SELECT id, source_timestamp_ms, count(DISTINCT row(kafka_partition, kafka_offset)) AS messages,
       count(DISTINCT row({LISTED})) > 1 AS differing
FROM newest GROUP BY id, source_timestamp_ms
HAVING count(DISTINCT row(kafka_partition, kafka_offset)) > 1
"""

UNMATCHED_UPDATES_SQL = CHANGE_SETS + f"""
SELECT {LISTED}, kafka_partition, kafka_offset FROM latest l
WHERE op = '+U' AND NOT EXISTS (SELECT 1 FROM base b WHERE b.id = l.id AND b.client_id = l.client_id)
"""

REMOVED_KEYS_SQL = CHANGE_SETS + """
SELECT b.id, b.client_id, count(*) AS rows_removed
FROM base b JOIN latest l ON b.id = l.id AND b.client_id = l.client_id
WHERE l.op = '-D' GROUP BY b.id, b.client_id
"""

SHARED_IDS_SQL = """
SELECT id, count(DISTINCT client_id) AS clients FROM outreach_event
WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT client_id) > 1
"""

BLIND_APPENDS_SQL = f"""
SELECT {LISTED}, batch_no, kafka_partition, kafka_offset FROM stg_outreach_event
WHERE source_timestamp_ms IS NULL AND NOT coalesce(op IN ('+I', '+U'), false)
"""
