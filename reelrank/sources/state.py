"""The tables that requests change, in one state that all jobs share.

A state lives in one folder::

    <root>/log/     append-only Parquet log of published folders
    <root>/data/    one folder per published change of a table

A change writes its rows to a new folder first and becomes visible with one log file, which
may name folders of several tables.  So readers see all of a change or none of it, and a job
that dies midway leaves the state as it was.  ``snapshot`` numbers the changes; reading
``at`` a snapshot gives every table as it stood then.

A table may be cut into buckets.  A change then holds the whole content of the buckets that
it touches, and the log keeps the folders of the others in use, so the cost of a change
follows the buckets touched and not the table.

Each table may have one writer at a time; writers of different tables don't disturb each other.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "bucket"
_LOG = "snapshot int, note string, table string, bucket long, folder string, buckets int"


class SharedState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def log(self) -> DataFrame:
        """One row per published folder; several for a change of several tables or buckets."""
        try:
            return self.spark.read.schema(_LOG).parquet(f"{self.root}/log")
        except AnalysisException:
            return self.spark.createDataFrame([], _LOG)

    def snapshot(self, table: str | None = None) -> int:
        """Number of the latest change, of one table if named; 0 before the first."""
        log = self.log() if table is None else self.log().where(F.col("table") == table)
        return log.agg(F.max("snapshot")).first()[0] or 0

    def changes(self, table: str, after: int = 0) -> int:
        """How many times a table was changed after a snapshot."""
        return self.log().where((F.col("table") == table) & (F.col("snapshot") > after)).select("snapshot").distinct().count()

    def has_note(self, note: str) -> bool:
        return not self.log().where(F.col("note") == note).isEmpty()

    def bucket_count(self, table: str) -> int | None:
        """Into how many buckets the table was cut when it was first published; None before that."""
        return self.log().where(F.col("table") == table).agg(F.max("buckets")).first()[0]

    def read(self, table: str, schema, at: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The table as it stands, or as it stood at a snapshot; only the named buckets if given."""
        log = self.log().where(F.col("table") == table)
        if at is not None:
            log = log.where(F.col("snapshot") <= at)
        if buckets is not None:
            log = log.where(F.col(BUCKET).isin(buckets))
        rows = log.groupBy(BUCKET).agg(F.max_by("folder", "snapshot").alias("folder")).collect()
        if not rows:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/data/{r.folder}" for r in rows])

    def publish(self, tables: dict[str, DataFrame], note: str = "", buckets: dict[str, int] | None = None) -> int:
        """Write all tables, then make them visible together.  Returns the number of the change.

        A table with a column ``bucket`` replaces the buckets that it has rows of; any other
        replaces the whole table.  With no tables, the note alone is recorded.
        """
        number, entries = self.snapshot() + 1, []
        for name, df in tables.items():
            folder, count = f"{name}/{number:08d}-{uuid.uuid4().hex[:8]}", (buckets or {}).get(name)
            if BUCKET not in df.columns:
                df.write.parquet(f"{self.root}/data/{folder}")
                entries.append((number, note, name, 0, folder, count))
                continue
            df.repartition(BUCKET).write.partitionBy(BUCKET).parquet(f"{self.root}/data/{folder}")
            touched = self.spark.read.parquet(f"{self.root}/data/{folder}").select(F.col(BUCKET).cast("long")).distinct()
            entries += [(number, note, name, r[0], f"{folder}/{BUCKET}={r[0]}", count) for r in touched.collect()]
        entries = entries or [(number, note, None, None, None, None)]
        self.spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        return number
