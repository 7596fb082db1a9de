"""Reading tables with declared schemas.

A declared schema alone would read a missing column as all NULL and hide a
misspelt or dropped column.  :func:`read_declared` therefore compares the
files' own schema (footer metadata only) with the declared one first and
fails on a missing column or a type that cannot be read as declared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, IntegerType, LongType, StructType

from stagemerge.sources.schemas import DECLARED


class SchemaMismatch(ValueError):
    """Files that do not hold the declared columns and types."""


def _readable(found: DataType, declared: DataType) -> bool:
    if found == declared:
        return True
    return isinstance(declared, LongType) and isinstance(found, IntegerType)


def check_schema(found: StructType, declared: StructType, label: str) -> None:
    have = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        got = have.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif not _readable(got, field.dataType):
            problems.append(f"column {field.name} is {got.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{label}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet at ``path`` as ``schema``, after checking the files hold it."""
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the described tables from a folder of ``<name>.parquet`` files."""
    return read_declared(spark, table_path(folder, name), DECLARED[name])
