"""Versioned tables on plain files: write a new version, then switch readers to it.

A table lives in one folder::

    <root>/data/v=000001/...    one folder per version (one or more named parts)
    <root>/commits/             append-only Parquet log, one row per completed version

A version becomes visible only when its commit row is appended, which happens
after every part of the version has been written.  Readers take the highest
committed version, so a writer that dies midway leaves readers on the previous
version, and the next writer simply overwrites the uncommitted folder.  Old
versions are kept; nothing is deleted before the switch.

This assumes one writer per table at a time, which is how the jobs of this
library use it (one batch job or one streaming query per table).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("note", T.StringType()),
])


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 write_options: dict | None = None, read_options: dict | None = None,
                 schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.write_options = write_options or {}
        self.read_options = read_options or {}
        self.schema = schema

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    def version_path(self, version: int, part: str | None = None) -> str:
        path = f"{self.root}/data/v={version:06d}"
        return f"{path}/{part}" if part else path

    def commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(self.commits_path)
        except AnalysisException:
            return None

    def current_version(self) -> int | None:
        log = self.commits()
        if log is None:
            return None
        return log.agg(F.max("version")).first()[0]

    def notes(self) -> list[str]:
        """Notes of all committed versions (small: one row per version)."""
        log = self.commits()
        return [] if log is None else [r.note for r in log.select("note").collect()]

    def exists(self) -> bool:
        return self.current_version() is not None

    def write(self, df: DataFrame, note: str = "", part: str | None = None) -> int:
        return self.write_parts({part: df} if part else {None: df}, note)

    def write_parts(self, parts: dict, note: str = "") -> int:
        """Write all parts as the next version, then commit it.  Returns the version."""
        version = (self.current_version() or 0) + 1
        for name, df in parts.items():
            (df.write.mode("overwrite").format(self.fmt).options(**self.write_options)
             .save(self.version_path(version, name)))
        self.commit(version, note)
        return version

    def next_version(self) -> int:
        return (self.current_version() or 0) + 1

    def commit(self, version: int, note: str = "") -> None:
        """Make a fully written version visible to readers."""
        row = self.spark.createDataFrame([(version, note)], _COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.commits_path)

    def committed_versions(self) -> list[int]:
        log = self.commits()
        return [] if log is None else sorted(r.version for r in log.select("version").distinct().collect())

    def read_all(self, part: str, schema: T.StructType) -> DataFrame:
        """Union of ``part`` over every committed version (an append-only log)."""
        paths = [self.version_path(v, part) for v in self.committed_versions()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).format(self.fmt).load(paths)

    def read(self, version: int | None = None, part: str | None = None) -> DataFrame:
        if version is None:
            version = self.current_version()
            if version is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
        reader = self.spark.read.format(self.fmt).options(**self.read_options)
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.load(self.version_path(version, part))
