"""Reference SQL for the history audits, over the outreach tables."""

from __future__ import annotations

from stagemerge.jobs.outreach import SPEC
from stagemerge.jobs.outreach_sql import CHANGE_SETS
from stagemerge.jobs.upkeep_sql import DATED_VERSIONS_SQL

_OTHERS = [c for c in SPEC.columns if c not in SPEC.keys]
_KEYED = ("id IS NOT NULL AND client_id IS NOT NULL AND source_timestamp_ms IS NOT NULL "
          "AND op IN ('+I', '+U', '-D')")

STATES_BEFORE_CHANGES_SQL = f"""
WITH versions AS ({DATED_VERSIONS_SQL}),
pending AS (SELECT DISTINCT kafka_partition, kafka_offset, id, client_id, op, source_timestamp_ms
            FROM stg_outreach_event WHERE {_KEYED})
SELECT p.*, {", ".join(f'v."{c}" AS before_{c}' for c in _OTHERS)}
FROM pending p LEFT JOIN versions v ON v.id = p.id AND v.client_id = p.client_id
    AND v.source_timestamp_ms < p.source_timestamp_ms
    AND (v.valid_to_ms IS NULL OR v.valid_to_ms >= p.source_timestamp_ms)
"""

_OLDEST_FIRST = ", ".join(f'"{c}" ASC NULLS FIRST' for c in (
    "source_timestamp_ms", "kafka_timestamp_ms", "dw_created_timestamp_ms", *_OTHERS))
FOLDED_CHANGES_SQL = f"""
WITH changes AS (
    SELECT {", ".join(f'"{c}"' for c in SPEC.columns)}, dw_created_timestamp_ms
    FROM archived_outreach_event WHERE {_KEYED}
    UNION ALL
    SELECT {", ".join(f'"{c}"' for c in SPEC.columns)}, dw_created_timestamp_ms
    FROM stg_outreach_event WHERE {_KEYED}),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id, client_id ORDER BY {_OLDEST_FIRST}) AS place
    FROM changes),
marked AS (
    SELECT *, coalesce(max(place) FILTER (op = '-D') OVER (PARTITION BY id, client_id), 0) AS deleted,
           max(place) OVER (PARTITION BY id, client_id) AS newest
    FROM numbered)
SELECT id, client_id, {", ".join(
    f'arg_max("{c}", place) FILTER ("{c}" IS NOT NULL AND place > deleted) AS "{c}"' for c in _OTHERS)}
FROM marked WHERE deleted < newest GROUP BY id, client_id
"""


def _text(column: str) -> str:
    return f"strftime({column}, '%Y-%m-%d %H:%M:%S.%f')" if "timestamp\"" in column else (
        f"CAST({column} AS VARCHAR)")


CHANGED_VALUES_SQL = CHANGE_SETS + " UNION ALL ".join(f"""
SELECT b.id, b.client_id, '{c}' AS column_name, {_text(f'b."{c}"')} AS old_value,
       {_text(f'l."{c}"')} AS new_value
FROM base b JOIN latest l ON b.id = l.id AND b.client_id = l.client_id
WHERE l.op IN ('+I', '+U') AND b."{c}" IS DISTINCT FROM l."{c}"
""" for c in _OTHERS)

BURSTS_SQL = f"""
WITH changes AS (
    SELECT DISTINCT kafka_partition, kafka_offset, id, client_id, source_timestamp_ms AS ts
    FROM stg_outreach_event WHERE {_KEYED}),
started AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER entity < 3600000 THEN 0 ELSE 1 END AS starts
    FROM changes WINDOW entity AS (PARTITION BY id, client_id ORDER BY ts, kafka_partition, kafka_offset)),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY id, client_id ORDER BY ts, kafka_partition, kafka_offset)
        AS burst FROM started)
SELECT id, client_id, min(ts) AS start_ms, max(ts) AS end_ms, count(*) AS changes
FROM numbered GROUP BY id, client_id, burst HAVING count(*) > 1
"""
