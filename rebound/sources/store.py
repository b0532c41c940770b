"""Maintaining the stored purchase table: start-up load, reload, append, incremental load.

Tables are Parquet data-source tables at a shared location, so their contents outlive the
session that wrote them.  Writers never delete folders: replacing a table writes a new
version folder and switches the table to it, and an incremental load commits each run by
recording it in a small ledger that readers consult, so a run that dies part way is simply
never visible.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.schema import PURCHASE_SCHEMA, purchase_ddl
from rebound.sources.feed import parse_feed
from rebound.sources.tables import read_if_present

PURCHASE_FIELDS = [f.name for f in PURCHASE_SCHEMA.fields]


class VersionedTable:
    """The purchase table as a catalog table over versioned Parquet folders.

    Replacing the contents writes a new version folder and then switches the table to it,
    so readers see the old or the new contents, never a mix, and nothing is deleted.  The
    current version is recorded in an append-only log beside the versions, so a new
    session (with an empty catalog) finds it again.
    """

    def __init__(self, spark: SparkSession, table_name: str, base: str):
        self.spark = spark
        self.name = table_name
        self.base = base.rstrip("/")
        self.log = f"{self.base}/_versions"

    def _new_version(self) -> str:
        return f"{self.base}/v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"

    def current_location(self) -> str | None:
        events = read_if_present(self.spark, self.log, "recorded_ns long, location string")
        if events is None:
            return None
        latest = events.orderBy(F.desc("recorded_ns")).limit(1).collect()
        return latest[0]["location"] if latest else None

    def _record(self, location: str) -> None:
        self.spark.createDataFrame([(time.time_ns(), location)], "recorded_ns long, location string").write.mode(
            "append"
        ).parquet(self.log)

    def _point_to(self, location: str) -> None:
        if self.spark.catalog.tableExists(self.name):
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{location}'")
        else:
            self.spark.sql(f"CREATE TABLE {self.name} ({purchase_ddl()}) USING parquet LOCATION '{location}'")
        self.spark.catalog.refreshTable(self.name)

    def ensure(self) -> None:
        """Create the table (empty) when no version exists; otherwise attach the current one."""
        location = self.current_location()
        if location is None:
            location = self._new_version()
            self.spark.createDataFrame([], PURCHASE_SCHEMA).write.parquet(location)
            self._record(location)
        self._point_to(location)

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` as a new version and switch the table to it."""
        location = self._new_version()
        rows.select(*PURCHASE_FIELDS).write.parquet(location)
        self._record(location)
        self._point_to(location)

    def append(self, rows: DataFrame) -> None:
        rows.select(*PURCHASE_FIELDS).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def row_count(self) -> DataFrame:
        return self.spark.table(self.name).agg(F.count(F.lit(1)).alias("row_count"))


def load_if_empty(spark: SparkSession, feed: DataFrame, table_name: str, location: str) -> DataFrame:
    """Create the table if absent and import the feed only when the table has no rows.

    Rerunning changes nothing: the second run finds rows and imports nothing.
    """
    table = VersionedTable(spark, table_name, location)
    table.ensure()
    if spark.table(table_name).isEmpty():
        table.append(parse_feed(feed))
    return table.row_count()


def reload_table(spark: SparkSession, feed: DataFrame, table_name: str, location: str) -> DataFrame:
    """Replace the table's contents with a fresh import of the feed (a new version)."""
    table = VersionedTable(spark, table_name, location)
    table.replace(parse_feed(feed))
    return table.row_count()


def append_feed(spark: SparkSession, table_path: str, feed: DataFrame) -> DataFrame:
    """Append the feed's rows to the Parquet purchase table at ``table_path``.

    Nothing is merged or removed.  New ids are the feed's own ids (which increase with
    arrival) shifted above the table's current largest id.
    """
    current_max = spark.read.parquet(table_path).agg(F.max("id")).first()[0] or 0
    new_rows = parse_feed(feed).select(
        (F.col("id") + F.lit(int(current_max))).alias("id"), *PURCHASE_FIELDS[1:]
    )
    new_rows.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path).select(*PURCHASE_FIELDS)


class IncrementalLoader:
    """Scheduled import that loads each delivered file exactly once across runs.

    Layout under ``target``: ``data/run_id=<run>/`` holds a run's rows; ``ledger/`` lists
    (file_name, run_id) for committed files.  A run writes its data first and then its ledger
    rows, as one file that is there whole or not at all; readers only see a file's rows from the
    run that the ledger names.  A run that fails before its ledger write leaves an unreferenced
    folder and its files are loaded again by the next run.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target.rstrip("/")
        self.data_path = f"{self.target}/data"
        self.ledger_path = f"{self.target}/ledger"

    def _ledger(self) -> DataFrame | None:
        return read_if_present(self.spark, self.ledger_path, "file_name string, run_id string")

    def loaded(self) -> DataFrame:
        """The committed rows: file_name, line_number, id and the 15 purchase columns."""
        ledger = self._ledger()
        if ledger is None:
            return self.spark.createDataFrame([], _loaded_schema())
        data = self.spark.read.schema(f"{_loaded_schema()}, run_id string").parquet(self.data_path)
        return data.join(ledger.distinct(), ["file_name", "run_id"], "left_semi").drop("run_id")

    def run(self, feed: DataFrame) -> bool:
        """Import the feed's files that no committed run has loaded; False when none are new."""
        ledger = self._ledger()
        files = feed.select("file_name").distinct()
        if ledger is not None:
            files = files.join(ledger.select("file_name"), "file_name", "left_anti")
        if files.isEmpty():
            return False
        fresh = feed.join(files, "file_name", "left_semi")
        base = self.loaded().agg(F.max("id")).first()[0] or 0
        run_id = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        rows = parse_feed(fresh).withColumn("id", F.col("id") + F.lit(int(base)))
        rows.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").parquet(self.data_path)
        files.withColumn("run_id", F.lit(run_id)).coalesce(1).write.mode("append").parquet(self.ledger_path)
        return True


def _loaded_schema() -> str:
    cols = ["file_name string", "line_number int"] + [
        f"{f.name} {f.dataType.simpleString()}" for f in PURCHASE_SCHEMA.fields
    ]
    return ", ".join(cols)
