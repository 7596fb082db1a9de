"""Table descriptions stored as rows of text.

A settings table holds one table description per row: run name, namespace,
table, comma-separated listed columns and unit keys, and three optional
timestamp column names.  These functions check and resolve every row with
Spark SQL expressions, so a settings table of any size is handled in one
pass; names are cleaned exactly like :func:`stagemerge.functions.names.clean_name`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagemerge.functions.names import clean_name_expr, split_names_expr
from stagemerge.spec import DEFAULT_CREATED_TS, DEFAULT_MODIFIED_TS, DEFAULT_SOURCE_TS

REQUIRED_SETTINGS = ("file_name", "schema_name", "table_name", "columns", "unit_keys")
OPTIONAL_SETTINGS = (("source_timestamps", DEFAULT_SOURCE_TS),
                     ("created_timestamps", DEFAULT_CREATED_TS),
                     ("last_modified_timestamps", DEFAULT_MODIFIED_TS))


def is_blank_expr(c: Column) -> Column:
    return F.coalesce(F.regexp_replace(c, r"^\s+|\s+$", "") == F.lit(""), F.lit(True))


def effective_name(setting: str, default: str) -> Column:
    """A cleaned optional name, or its default when NULL or blank."""
    c = F.col(setting)
    return F.when(is_blank_expr(c), F.lit(default)).otherwise(clean_name_expr(c))


def _checked(settings: DataFrame) -> DataFrame:
    listed = split_names_expr(F.col("columns"))
    keys = split_names_expr(F.col("unit_keys"))
    missing = F.filter(F.array(*[F.when(is_blank_expr(F.col(k)), F.lit(k))
                                 for k in REQUIRED_SETTINGS]), lambda x: x.isNotNull())
    audit = F.array(effective_name(*OPTIONAL_SETTINGS[1]), effective_name(*OPTIONAL_SETTINGS[2]))
    return settings.select(
        "*",
        listed.alias("_listed"),
        keys.alias("_keys"),
        missing.alias("missing_settings"),
        F.filter(keys, lambda k: ~F.array_contains(listed, k)).alias("keys_not_listed"),
        F.filter(audit, lambda a: F.array_contains(listed, a)).alias("audit_listed"),
    ).withColumn("is_valid", (F.size("missing_settings") == 0) & (F.size("keys_not_listed") == 0)
                 & (F.size("audit_listed") == 0))


def validate_settings(settings: DataFrame) -> DataFrame:
    """One row per description: what is missing or contradictory, and whether it is usable."""
    return _checked(settings).select("file_name", "is_valid", "missing_settings",
                                     "keys_not_listed", "audit_listed")


def resolve_settings(settings: DataFrame) -> DataFrame:
    """Valid descriptions with clean names, defaults filled and update columns derived."""
    checked = _checked(settings).where("is_valid")
    return checked.select(
        "file_name",
        clean_name_expr(F.col("schema_name")).alias("schema_name"),
        clean_name_expr(F.col("table_name")).alias("table_name"),
        F.col("_listed").alias("listed"),
        F.col("_keys").alias("keys"),
        F.filter("_listed", lambda c: ~F.array_contains(F.col("_keys"), c)).alias("update_columns"),
        *[effective_name(s, d).alias(n) for (s, d), n in
          zip(OPTIONAL_SETTINGS, ("source_ts", "created_ts", "modified_ts"))],
    )


def schema_columns(spark: SparkSession, schemas: Mapping[tuple[str, str], Sequence[str]]) \
        -> DataFrame:
    """A small table of (table_name, side, column_name) from known table schemas."""
    rows = [(table, side, name.lower()) for (table, side), names in schemas.items()
            for name in names]
    return spark.createDataFrame(rows, "table_name string, side string, column_name string")


def missing_columns(settings: DataFrame, available: DataFrame) -> DataFrame:
    """Columns a description needs that its staging or destination table lacks.

    Staging must hold the listed columns, unit keys, source and created
    timestamps; the destination the listed columns, unit keys and modified
    timestamp.  Only descriptions of tables in ``available`` are checked."""
    table = clean_name_expr(F.col("table_name"))
    listed = split_names_expr(F.col("columns"))
    keys = split_names_expr(F.col("unit_keys"))
    staging = F.concat(listed, keys, F.array(effective_name(*OPTIONAL_SETTINGS[0]),
                                             effective_name(*OPTIONAL_SETTINGS[1])))
    destination = F.concat(listed, keys, F.array(effective_name(*OPTIONAL_SETTINGS[2])))
    needs = settings.select(
        "file_name", table.alias("table_name"),
        F.explode(F.array(
            F.struct(F.lit("staging").alias("side"), staging.alias("names")),
            F.struct(F.lit("destination").alias("side"), destination.alias("names")))).alias("n"))
    needed = (needs.select("file_name", "table_name", F.col("n.side").alias("side"),
                           F.explode("n.names").alias("column_name"))
              .join(F.broadcast(available.select("table_name").distinct()), "table_name",
                    "left_semi")
              .distinct())
    return (needed.join(F.broadcast(available), ["table_name", "side", "column_name"], "left_anti")
            .select("file_name", "column_name", F.col("side").alias("missing_from")))
