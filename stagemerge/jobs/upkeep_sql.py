"""Reference SQL for the upkeep jobs and the dated versions, over the outreach tables."""

from __future__ import annotations

from stagemerge.jobs.outreach import SPEC
from stagemerge.jobs.outreach_sql import DESTINATION_AFTER_APPLY_SQL

_LISTED = ", ".join(f'"{c}"' for c in SPEC.columns)
_GREATEST_ROW = ", ".join(f'"{c}" DESC NULLS LAST' for c in SPEC.columns)

PROMOTED_TARGET_SQL = f"""
SELECT t.* FROM outreach_event t
WHERE NOT EXISTS (SELECT 1 FROM inc_outreach_event i WHERE i.id = t.id AND i.client_id = t.client_id)
UNION ALL
SELECT {_LISTED}, CASE WHEN EXISTS (
    SELECT 1 FROM outreach_event t WHERE t.id = i.id AND t.client_id = i.client_id)
    THEN TIMESTAMP '2024-04-01 00:00:00' END AS dw_last_modified_timestamp_ms
FROM inc_outreach_event i
"""

REPAIRED_TARGET_SQL = f"""
SELECT * FROM outreach_event
QUALIFY id IS NULL OR client_id IS NULL OR row_number() OVER (
    PARTITION BY id, client_id
    ORDER BY source_timestamp_ms DESC NULLS LAST, kafka_timestamp_ms DESC NULLS LAST,
             dw_last_modified_timestamp_ms DESC NULLS LAST, {_GREATEST_ROW}) = 1
"""

DATED_VERSIONS_SQL = f"""
WITH changes AS (
    SELECT {_LISTED}, dw_created_timestamp_ms FROM archived_outreach_event
    UNION ALL SELECT {_LISTED}, dw_created_timestamp_ms FROM stg_outreach_event),
counting AS (
    SELECT * FROM changes
    WHERE id IS NOT NULL AND client_id IS NOT NULL AND source_timestamp_ms IS NOT NULL
      AND op IN ('+I', '+U', '-D')
    QUALIFY row_number() OVER (
        PARTITION BY id, client_id, source_timestamp_ms
        ORDER BY kafka_timestamp_ms DESC NULLS LAST, dw_created_timestamp_ms DESC NULLS LAST,
                 {_GREATEST_ROW}) = 1),
dated AS (
    SELECT {_LISTED}, lead(source_timestamp_ms) OVER (
        PARTITION BY id, client_id ORDER BY source_timestamp_ms) AS valid_to_ms
    FROM counting)
SELECT * FROM dated WHERE op <> '-D'
"""

_CHANGE = ("id IS NOT NULL AND client_id IS NOT NULL AND source_timestamp_ms IS NOT NULL "
           "AND op IN ('+I', '+U', '-D')")
PURGED_ARCHIVE_SQL = f"""
WITH archive AS (
    SELECT * FROM archived_outreach_event
    UNION ALL SELECT {_LISTED}, dw_created_timestamp_ms, batch_no FROM stg_outreach_event),
newest AS (
    SELECT id, client_id, op FROM archive WHERE {_CHANGE}
    QUALIFY row_number() OVER (
        PARTITION BY id, client_id
        ORDER BY source_timestamp_ms DESC, kafka_timestamp_ms DESC NULLS LAST,
                 dw_created_timestamp_ms DESC NULLS LAST, {_GREATEST_ROW}) = 1)
SELECT * FROM archive a WHERE NOT EXISTS (
    SELECT 1 FROM newest n WHERE n.op = '-D' AND n.id = a.id AND n.client_id = a.client_id)
"""

CHANGE_FEED_SQL = f"""
WITH after AS ({DESTINATION_AFTER_APPLY_SQL}),
lost AS (SELECT * FROM outreach_event EXCEPT ALL SELECT * FROM after),
gained AS (SELECT * FROM after EXCEPT ALL SELECT * FROM outreach_event),
updated AS (SELECT id, client_id FROM lost WHERE id IS NOT NULL AND client_id IS NOT NULL
            INTERSECT SELECT id, client_id FROM gained)
SELECT CASE WHEN (id, client_id) IN (FROM updated) THEN '-U' ELSE '-D' END AS change, * FROM lost
UNION ALL
SELECT CASE WHEN (id, client_id) IN (FROM updated) THEN '+U' ELSE '+I' END AS change, * FROM gained
"""

# Rows of the keys that staging changes; all other rows are as the in-order runs leave them.
NEWEST_STATES_SQL = f"""
WITH changed AS (SELECT DISTINCT id, client_id FROM stg_outreach_event WHERE {_CHANGE}),
states AS (
    SELECT {_LISTED}, NULL::TIMESTAMP AS stamp, 1 AS staged, kafka_offset, kafka_partition
    FROM stg_outreach_event WHERE {_CHANGE}
    UNION ALL
    SELECT {_LISTED}, dw_last_modified_timestamp_ms, 0, NULL, NULL
    FROM outreach_event SEMI JOIN changed USING (id, client_id)),
newest AS (
    SELECT * FROM states
    QUALIFY row_number() OVER (
        PARTITION BY id, client_id
        ORDER BY source_timestamp_ms DESC NULLS LAST, staged DESC, kafka_offset DESC NULLS LAST,
                 kafka_partition DESC NULLS LAST, kafka_timestamp_ms DESC NULLS LAST,
                 stamp DESC NULLS LAST, {_GREATEST_ROW}) = 1)
SELECT {_LISTED}, CASE WHEN staged = 0 THEN stamp WHEN EXISTS (
    SELECT 1 FROM outreach_event t WHERE t.id = n.id AND t.client_id = n.client_id)
    THEN TIMESTAMP '2024-04-01 00:00:00' END AS dw_last_modified_timestamp_ms
FROM newest n WHERE NOT (staged = 1 AND op = '-D')
"""
