"""A family of change tables in the session catalog.

One catalog database holds, per base table ``t``:

* ``stg_t`` - staging, an external Parquet table partitioned by batch
  number.  Draining a consumed batch drops its partition from the catalog
  (``ALTER TABLE ... DROP PARTITION``); batches that arrive during a run are
  untouched.  The files stay where the loader put them, for the loader's own
  retention to clear.
* ``t`` (or ``inc_t``) - the destination.  Each run writes a complete new
  snapshot to its own folder, with a note beside it of the batches that each
  source last had applied, and then points the table at it (``ALTER TABLE ...
  SET LOCATION``).  That single catalog update publishes rows and note together,
  which is what makes reruns safe.
* ``archived_t`` - append-only history partitioned by batch number and by where the
  rows came from (a staging table, or a micro-batch of a stream): a rerun overwrites
  what an earlier attempt wrote of a batch, whatever other batches it took along.

A batch number in staging names one load; rows that arrive after it was drained
come under a new number.

Only the catalog and the engine's own write paths are used: nothing here
deletes files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagemerge.functions.names import quote

#: Partition column of archives and reports that names the rows' source; readers don't see it.
RUN_COLUMN = "written_by_run"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class ChangeStore:
    """Tables of one catalog database, with new files under ``root``."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark = spark
        self.database = database
        self.root = root.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, database: str, root: str) -> ChangeStore:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)} "
                  f"LOCATION {_sql_text(root.rstrip('/') + '/' + database + '.db')}")
        return cls(spark, database, root)

    # -- names and paths -----------------------------------------------
    def name(self, table: str) -> str:
        return f"{quote(self.database)}.{quote(table)}"

    def folder(self, table: str) -> str:
        return f"{self.root}/{self.database}/{table}"

    def new_path(self, table: str, part: str) -> str:
        """A fresh folder for one attempt, so a retry never writes over (or needs to clear)
        the files of a failed one."""
        return f"{self.folder(table)}/{part}/{uuid.uuid4().hex}"

    def write_note(self, path: str, value: object) -> None:
        """Keep a small value under ``path``; writing it again changes nothing."""
        self.spark.range(1, numPartitions=1).select(F.lit(json.dumps(value)).alias("value")) \
            .write.mode("append").parquet(path)

    def read_note(self, path: str) -> object | None:
        try:
            row = self.spark.read.schema("value string").parquet(path).first()
        except AnalysisException:
            return None
        return None if row is None else json.loads(row["value"])

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{quote(self.database)}.{quote(table)}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table)).drop(RUN_COLUMN)

    # -- creating tables -------------------------------------------------
    def load_staging(self, table: str, rows: DataFrame, batch_column: str = "batch_no") -> None:
        """Create (or extend) a staging table from rows that carry their batch number."""
        writer = rows.write.format("parquet").partitionBy(batch_column)
        if self.exists(table):
            batches = [r[0] for r in rows.select(batch_column).distinct().collect()]
            rows.write.mode("append").partitionBy(batch_column).parquet(self.folder(table))
            self.register_partitions(table, batch_column, batches)
        else:
            writer.option("path", self.folder(table)).saveAsTable(self.name(table))

    def load_destination(self, table: str, rows: DataFrame, bucket_keys: Sequence[str] = (),
                         buckets: int = 0) -> None:
        """Create a destination table whose first snapshot holds ``rows``.

        With ``buckets`` the table is bucketed on ``bucket_keys`` (the match
        keys), and every later snapshot keeps that layout, so merges read
        the destination without shuffling it."""
        path = self.new_path(table, "snapshots")
        if buckets:
            rows.write.format("parquet").bucketBy(buckets, *bucket_keys) \
                .option("path", path).saveAsTable(self.name(table))
        else:
            rows.write.parquet(path)
            self.spark.sql(f"CREATE TABLE {self.name(table)} USING parquet "
                           f"LOCATION {_sql_text(path)}")

    def create_partitioned(self, table: str, rows: DataFrame, batch_column: str = "batch_no") -> None:
        """Create a table partitioned by batch and run, holding ``rows`` (possibly none)."""
        rows.withColumn(RUN_COLUMN, F.lit("initial")).write.format("parquet") \
            .partitionBy(batch_column, RUN_COLUMN) \
            .option("path", self.folder(table)).saveAsTable(self.name(table))

    # -- staging batches -------------------------------------------------
    def pending_batches(self, table: str) -> list[int]:
        """Batch numbers present in staging, ascending (catalog metadata only)."""
        parts = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        batches = []
        for row in parts:
            for piece in row[0].split("/"):
                _, _, value = piece.partition("=")
                batches.append(int(value))
        return sorted(set(batches))

    def drop_batches(self, table: str, batch_column: str, batches: Iterable[int]) -> None:
        for batch in sorted(set(batches)):
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS "
                           f"PARTITION ({quote(batch_column)} = {int(batch)})")

    def register_partitions(self, table: str, batch_column: str, batches: Iterable[int],
                            run: str | None = None) -> None:
        for batch in sorted(set(batches)):
            location = f"{self.folder(table)}/{batch_column}={int(batch)}"
            partition = f"{quote(batch_column)} = {int(batch)}"
            if run is not None:
                location += f"/{RUN_COLUMN}={run}"
                partition += f", {RUN_COLUMN} = {_sql_text(run)}"
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS "
                           f"PARTITION ({partition}) LOCATION {_sql_text(location)}")

    def point_partition(self, table: str, column: str, value: str, location: str) -> None:
        """Let the partition ``column = value`` hold the files at ``location``."""
        partition = f"PARTITION ({quote(column)} = {_sql_text(value)})"
        self.spark.sql(f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {partition} "
                       f"LOCATION {_sql_text(location)}")
        self.spark.sql(f"ALTER TABLE {self.name(table)} {partition} SET LOCATION {_sql_text(location)}")

    # -- table properties --------------------------------------------------
    def property(self, table: str, key: str) -> str | None:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").where(F.col("key") == key)
        return next((row["value"] for row in rows.collect()), None)

    def set_property(self, table: str, key: str, value: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES "
                       f"({_sql_text(key)} = {_sql_text(value)})")

    # -- archive and run reports -----------------------------------------
    def overwrite_batches(self, table: str, rows: DataFrame, batch_column: str,
                          batches: Sequence[int], run: str) -> None:
        """Write ``rows`` as what ``run`` adds to the partitions of ``batches``.

        Dynamic partition overwrite replaces only what was written there under the
        same name before, so a rerun repeats nothing and other sources' rows stay.  Table
        columns the rows lack are written as NULL, like an insert that names only
        some columns."""
        present = {c.lower() for c in rows.columns}
        shaped = [F.col(quote(f.name)) if f.name.lower() in present
                  else F.lit(None).cast(f.dataType).alias(f.name)
                  for f in self.read(table).schema.fields]
        (rows.select(*shaped, F.lit(run).alias(RUN_COLUMN)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(batch_column, RUN_COLUMN)
         .parquet(self.folder(table)))
        self.register_partitions(table, batch_column, batches, run)

    def rewrite_partitions(self, table: str, change: Callable[[DataFrame], DataFrame],
                           batch_column: str = "batch_no") -> None:
        """Put ``change`` of the rows of a table partitioned by batch and run in their place.

        The new rows are complete before the first partition is pointed at them, and
        readers see each partition either old or new.  Old files stay for their owner to clear."""
        before = self.spark.table(self.name(table))
        path = self.new_path(table, "rewritten")
        change(before).write.partitionBy(batch_column, RUN_COLUMN).parquet(path)
        left = {(r[0], r[1]) for r in self.spark.read.schema(before.schema).parquet(path)
                .select(batch_column, RUN_COLUMN).distinct().collect()}
        for row in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect():
            batch, run = (piece.partition("=")[2] for piece in row[0].split("/"))
            partition = f"PARTITION ({quote(batch_column)} = {int(batch)}, {RUN_COLUMN} = {_sql_text(run)})"
            if (int(batch), run) in left:
                place = f"{path}/{batch_column}={batch}/{RUN_COLUMN}={run}"
                self.spark.sql(f"ALTER TABLE {self.name(table)} {partition} SET LOCATION {_sql_text(place)}")
            else:
                self.spark.sql(f"ALTER TABLE {self.name(table)} DROP {partition}")
        self.spark.catalog.refreshTable(self.name(table))

    # -- destination snapshots -----------------------------------------
    def location(self, table: str) -> str:
        rows = (self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}")
                .where("col_name = 'Location'").collect())
        return rows[0]["data_type"] if rows else ""

    def last_applied(self, table: str) -> dict[str, dict]:
        """Per source, the last run in the current snapshot and the batches it applied."""
        return self._note_of(self.location(table)).get("applied", {})

    def _note_of(self, snapshot: str) -> dict:
        return self.read_note(f"{snapshot}-applied") or {}

    def history(self, table: str) -> list[tuple[str, dict[str, dict]]]:
        """The folders of the snapshots that led to the current one, oldest first, each with
        what :meth:`last_applied` returned for it."""
        path, found = self.location(table), []
        while path:
            note = self._note_of(path)
            found.append((path, note.get("applied", {})))
            path = note.get("follows")
        return found[::-1]

    def branch(self, name: str, snapshot: str, of: str) -> None:
        """Create the table ``name`` on an existing snapshot of the table ``of``, whose files and layout
        it shares; tables on one snapshot go on apart."""
        self.spark.sql(f"CREATE TABLE {self.name(name)} LIKE {self.name(of)} LOCATION {_sql_text(snapshot)}")

    def bucketing(self, table: str) -> tuple[int, list[str]] | None:
        """(bucket count, bucket columns) of a bucketed table, else None."""
        info = {r["col_name"]: r["data_type"] for r in
                self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}")
                .where("col_name IN ('Num Buckets', 'Bucket Columns')").collect()}
        if "Num Buckets" not in info or int(info["Num Buckets"]) <= 0:
            return None
        columns = [c.strip().strip("`").lower() for c in info["Bucket Columns"].strip("[]").split(",")]
        return int(info["Num Buckets"]), columns

    def write_snapshot(self, table: str, rows: DataFrame, applied: dict[str, dict]) -> str:
        """Write the next snapshot of ``table`` in the table's layout, and beside it what
        :meth:`last_applied` will return once it is published; returns its folder."""
        path = self.new_path(table, "snapshots")
        self.write_note(f"{path}-applied", {"applied": applied, "follows": self.location(table)})
        layout = self.bucketing(table)
        if layout is None:
            rows.write.parquet(path)
            return path
        buckets, columns = layout
        # A bucketed layout can only be written through a catalog table; this one
        # is external, so dropping it afterwards keeps the files.
        writer_table = self.name(f"{table}__snapshot_{uuid.uuid4().hex[:12]}")
        rows.write.format("parquet").bucketBy(buckets, *columns) \
            .option("path", path).saveAsTable(writer_table)
        self.spark.sql(f"DROP TABLE IF EXISTS {writer_table}")
        return path

    def publish_snapshot(self, table: str, path: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION {_sql_text(path)}")
        self.spark.catalog.refreshTable(self.name(table))
