r"""Reference SQL for the settings-driven runs (see :mod:`stagemerge.jobs.settings`).

Name lists are split on commas; each name is trimmed, loses one pair of
outer double quotes and is lower-cased.
"""

from stagemerge.jobs.outreach_sql import CHANGE_SETS, LISTED

_CLEAN = r"""lower(regexp_replace(trim({x}), '^"(.*)"$', '\1'))"""


def _names(column: str) -> str:
    inner = _CLEAN.format(x="x")
    return (f"list_filter(list_transform(string_split(coalesce({column}, ''), ','), "
            f"lambda x: {inner}), lambda x: x <> '')")


def _optional(column: str, default: str) -> str:
    return (f"CASE WHEN {column} IS NULL OR trim({column}) = '' THEN '{default}' "
            f"ELSE {_CLEAN.format(x=column)} END")


def _blank(column: str) -> str:
    return f"CASE WHEN {column} IS NULL OR trim({column}) = '' THEN '{column}' END"


CLEANED_SETTINGS = f"""
WITH cleaned AS (
    SELECT *,
           {_names("columns")} AS listed,
           {_names("unit_keys")} AS keys_list,
           {_optional("source_timestamps", "source_timestamp_ms")} AS source_ts,
           {_optional("created_timestamps", "dw_created_timestamp_ms")} AS created_ts,
           {_optional("last_modified_timestamps", "dw_last_modified_timestamp_ms")} AS modified_ts,
           {_CLEAN.format(x="table_name")} AS clean_table
    FROM merge_settings
),
checked AS (
    SELECT *,
           list_filter([{_blank("file_name")}, {_blank("schema_name")}, {_blank("table_name")},
                        {_blank("columns")}, {_blank("unit_keys")}], lambda x: x IS NOT NULL)
               AS missing_settings,
           list_filter(keys_list, lambda k: NOT list_contains(listed, k)) AS keys_not_listed,
           list_filter([created_ts, modified_ts], lambda a: list_contains(listed, a))
               AS audit_listed
    FROM cleaned
)
"""

SETTINGS_CHECKS_SQL = CLEANED_SETTINGS + """
SELECT file_name,
       len(missing_settings) = 0 AND len(keys_not_listed) = 0 AND len(audit_listed) = 0
           AS is_valid,
       missing_settings, keys_not_listed, audit_listed
FROM checked
"""

RESOLVED_SETTINGS_SQL = CLEANED_SETTINGS + f"""
SELECT file_name, {_CLEAN.format(x="schema_name")} AS schema_name, clean_table AS table_name,
       listed, keys_list AS keys,
       list_filter(listed, lambda c: NOT list_contains(keys_list, c)) AS update_columns,
       source_ts, created_ts, modified_ts
FROM checked
WHERE len(missing_settings) = 0 AND len(keys_not_listed) = 0 AND len(audit_listed) = 0
"""

MISSING_TABLE_COLUMNS_SQL = CLEANED_SETTINGS + """
, table_columns AS (
    SELECT replace(table_name, 'stg_', '') AS tbl, 'staging' AS side,
           lower(column_name) AS column_name
    FROM information_schema.columns
    WHERE table_name IN ('stg_outreach_event', 'stg_contact_preference')
    UNION ALL
    SELECT table_name, 'destination', lower(column_name)
    FROM information_schema.columns
    WHERE table_name IN ('outreach_event', 'contact_preference')
),
needed AS (
    SELECT file_name, clean_table AS tbl, 'staging' AS side,
           unnest(listed || keys_list || [source_ts, created_ts]) AS column_name
    FROM checked WHERE clean_table IN ('outreach_event', 'contact_preference')
    UNION ALL
    SELECT file_name, clean_table, 'destination', unnest(listed || keys_list || [modified_ts])
    FROM checked WHERE clean_table IN ('outreach_event', 'contact_preference')
)
SELECT DISTINCT file_name, column_name, side AS missing_from FROM needed n
WHERE NOT EXISTS (SELECT 1 FROM table_columns c
                  WHERE c.tbl = n.tbl AND c.side = n.side AND c.column_name = n.column_name)
"""

_BY_ID_UPDATED = ", ".join(f"l.{c.strip()}" for c in LISTED.split(",")[1:])

# The by-id description: match on id alone, every other listed column updated.
TARGET_AFTER_BY_ID_APPLY_SQL = CHANGE_SETS + f"""
SELECT b.id, {_BY_ID_UPDATED}, TIMESTAMP '2024-04-01 00:00:00' AS dw_last_modified_timestamp_ms
FROM base b JOIN latest l ON b.id = l.id WHERE l.op IN ('+I', '+U')
UNION ALL
SELECT b.* FROM base b WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = b.id)
UNION ALL
SELECT {LISTED}, CAST(NULL AS TIMESTAMP) FROM latest l
WHERE op IN ('+I', '+U') AND NOT EXISTS (SELECT 1 FROM base b WHERE b.id = l.id)
"""
