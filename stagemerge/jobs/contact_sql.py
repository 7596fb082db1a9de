"""Reference SQL for the contact preference runs (see :mod:`stagemerge.jobs.contact`).

Changes tied on both change time and load time may resolve either way, so
these constants state the result exactly only for tables without such ties.
"""

CONTACT_LISTED = "id, channel, opted_in, locale, note, op, change_ts_ms"

CONTACT_CHANGE_SETS = f"""
WITH base AS (
    SELECT {CONTACT_LISTED}, merged_at FROM contact_preference
    UNION ALL
    SELECT {CONTACT_LISTED}, CAST(NULL AS TIMESTAMP) FROM stg_contact_preference
    WHERE change_ts_ms IS NULL
),
eligible AS (
    SELECT * FROM stg_contact_preference
    WHERE change_ts_ms IS NOT NULL AND op IN ('+I', '+U', '-D')
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY change_ts_ms DESC, loaded_at DESC)
            AS rn
        FROM eligible)
    WHERE rn = 1
)
"""

LATEST_CONTACT_CHANGES_SQL = CONTACT_CHANGE_SETS + "SELECT * FROM latest"

CONTACTS_AFTER_APPLY_SQL = CONTACT_CHANGE_SETS + f"""
SELECT b.id, l.channel, l.opted_in, l.locale, l.note, l.op, l.change_ts_ms,
       TIMESTAMP '2024-04-01 00:00:00' AS merged_at
FROM base b JOIN latest l ON b.id = l.id WHERE l.op IN ('+I', '+U')
UNION ALL
SELECT b.* FROM base b WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = b.id)
UNION ALL
SELECT {CONTACT_LISTED}, CAST(NULL AS TIMESTAMP) FROM latest l
WHERE op IN ('+I', '+U') AND NOT EXISTS (SELECT 1 FROM base b WHERE b.id = l.id)
"""
