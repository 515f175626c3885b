"""Parquet tables that change together, and the ledger whose rows publish them.

Plain Parquet has no MERGE, DELETE or transactions.  A table that jobs update is
therefore split into parts by a hash of its key.  A batch writes new files for
the parts that it touches and leaves all others alone.  Nothing of this can be seen
until the batch's ledger row is appended: the row says for every table which
version of each part is current, and readers follow the newest row.  A single
small file holds that row, so header, children, deletes and ledger
entry appear together or not at all.

Tables that are only written whole, and append-only logs, are kept here too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waybill.sources.tables import RUN_HISTORY

#: Ledger rows as stored: ``versions`` lists for each table the current version of each part (0: no rows).
LEDGER = T.StructType([*RUN_HISTORY, T.StructField("commit_id", T.LongType()), T.StructField("versions", T.MapType(T.StringType(), T.ArrayType(T.IntegerType())))])
PARTS = 16
#: Payloads and file lists take clearly less room than with the default of Parquet files in Spark.
COMPRESSION = "zstd"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


class TableStore:
    """Named tables below ``root``; those that jobs update have ``parts`` parts each.

    ``parts`` should let a part fit a few tasks: thousands for very large tables.
    It holds for tables made from then on; stored ones keep theirs.  There
    must be only one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = PARTS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parts = parts
        self._current: dict[str, list[int]] | None = None
        self._pending: dict[str, list[int]] = {}
        self._made: set[tuple[str, int, int]] = set()

    def current(self) -> dict[str, list[int]]:
        """For each published table, the version of each of its parts."""
        if self._current is None:
            self._current = {}
            if exists(self.spark, f"{self.root}/run_history"):
                rows = self.spark.read.schema(LEDGER).parquet(f"{self.root}/run_history")
                self._current = dict(rows.agg(F.max_by("versions", F.when(F.col("versions").isNotNull(), F.col("commit_id")))).first()[0] or {})
        return self._current

    def part(self, name: str, key: str | Column) -> Column:
        """The part of table ``name`` that holds a key.

        Spark deals rows to shuffle partitions by the same hash, so after a
        join on the key a task holds rows of few parts and writes few files.
        """
        return F.pmod(F.hash(key), F.lit(len(self.current().get(name, [])) or self.parts))

    def read(self, name: str) -> DataFrame | None:
        """The published rows of a table, or the newest version of one that is written whole."""
        if name in self.current():
            return self.read_parts(name, self.current()[name], range(len(self.current()[name])))
        versions = self._versions(name)
        return self.spark.read.parquet(self._folder(name, versions[-1])) if versions else None

    def read_parts(self, name: str, versions: list[int], parts: Iterable[int]) -> DataFrame | None:
        """Some parts of a table at given versions; None if they hold no rows."""
        folders = [f"{self._folder(name, versions[p])}/part={p}" for p in parts if versions[p]]
        if folders:
            return self.spark.read.parquet(*folders)
        written = [v for v in versions if v]
        return self.spark.read.parquet(self._folder(name, written[0])).drop("part").limit(0) if written else None

    def changed(self, name: str, before: dict[str, list[int]]) -> tuple[DataFrame | None, DataFrame | None]:
        """Old and new rows of the parts that changed since ``before``, an earlier ``current()``; the others are not read."""
        now = self.current().get(name, [])
        then = before.get(name) or [0] * len(now)
        return self.read_parts(name, then, self._differing(then, now)), self.changed_now(name, before)

    def changed_now(self, name: str, before: dict[str, list[int]]) -> DataFrame | None:
        """Only the new rows of ``changed``; the files of the old ones need not exist any more."""
        now = self.current().get(name, [])
        return self.read_parts(name, now, self._differing(before.get(name) or [0] * len(now), now))

    @staticmethod
    def _differing(then: list[int], now: list[int]) -> list[int]:
        return [p for p, (a, b) in enumerate(zip(then, now)) if a != b]

    def update(self, name: str, key: str, touched: Iterable[int], merge: Callable[[DataFrame | None], DataFrame], written: Column | None = None) -> int:
        """Replace the ``touched`` parts by what ``merge`` makes of their rows; ``commit`` publishes the result.

        Returns how many of the new rows fulfil ``written``, counted while they are written.
        """
        versions = list(self._pending.get(name) or self.current().get(name) or [0] * self.parts)
        touched = sorted(touched)
        if not touched:
            return 0
        version = max([0, *self._versions(name)]) + 1
        rows = merge(self.read_parts(name, versions, touched)).withColumn("part", self.part(name, key))
        counted = Observation()
        rows = rows.observe(counted, F.count_if(F.lit(True) if written is None else written).alias("written"), F.collect_set("part").alias("parts"))
        rows.write.mode("overwrite").option("compression", COMPRESSION).option("partitionOverwriteMode", "static").partitionBy("part").parquet(self._folder(name, version))
        found = counted.get
        for p in touched:
            versions[p] = version if p in found["parts"] else 0
        self._pending[name] = versions
        self._made |= {(name, version, p) for p in found["parts"]}
        return found["written"]

    def commit(self, ledger: Ledger, row: dict | None = None) -> None:
        """Publish all updates since the last commit, together with a ledger row if there is one."""
        tables = self.current() | self._pending
        ledger.append([row or {}], tables)
        self._current, self._pending = tables, {}

    def prune(self) -> None:
        """Delete parts that this object wrote and that later commits replaced; frames that still read them fail."""
        tables = self.current() | self._pending
        old = {(name, version, p) for name, version, p in self._made if name not in tables or tables[name][p] != version}
        for name, version, p in old:
            files, path = _fs(self.spark, f"{self._folder(name, version)}/part={p}")
            files.delete(path, True)
        self._made -= old

    def discard(self) -> None:
        """Forget the updates since the last commit."""
        self._pending = {}

    def _folder(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:09d}"

    def _versions(self, name: str) -> list[int]:
        fs, path = _fs(self.spark, f"{self.root}/{name}")
        if not fs.exists(path):
            return []
        found = [(status.getPath().getName(), status.getPath().suffix("/_SUCCESS")) for status in fs.listStatus(path)]
        return sorted(int(leaf[1:]) for leaf, mark in found if leaf.startswith("v") and leaf[1:].isdigit() and fs.exists(mark))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table whole, as a new version that readers see at once."""
        path = self._folder(name, max([0, *self._versions(name)]) + 1)
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
        return self.spark.read.parquet(path)

    def appended(self, name: str, schema: T.StructType) -> DataFrame:
        """All rows appended to the log ``name`` so far."""
        path = f"{self.root}/{name}/log"
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to the log ``name``; files written earlier stay as they are."""
        df.write.mode("append").option("compression", COMPRESSION).parquet(f"{self.root}/{name}/log")


class Ledger:
    """The run ledger: a given history plus rows appended by this library's jobs."""

    def __init__(self, spark: SparkSession, root: str, history: DataFrame | None = None):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/run_history"
        self.history = history if history is not None else spark.createDataFrame([], RUN_HISTORY)
        self._next_id: int | None = None

    def _stored(self) -> DataFrame:
        if exists(self.spark, self.path):
            return self.spark.read.schema(LEDGER).parquet(self.path)
        return self.spark.createDataFrame([], LEDGER)

    def frame(self) -> DataFrame:
        """All batch attempts; rows that only publish tables are left out."""
        batches = self._stored().filter("job_name is not null")
        return self.history.select(*RUN_HISTORY.fieldNames()).unionByName(batches.select(*RUN_HISTORY.fieldNames()))

    def versions(self, job_name: str) -> dict[str, list[int]]:
        """What the tables' parts were when a job last succeeded (see ``TableStore.current``)."""
        done = self._stored().filter((F.col("job_name") == job_name) & (F.col("status") == "success") & F.col("versions").isNotNull())
        return dict(done.agg(F.max_by("versions", "commit_id")).first()[0] or {})

    def scalar(self, df: DataFrame):
        return df.first()[0]

    def next_run_id(self) -> int:
        return int(self.scalar(self.frame().agg(F.coalesce(F.max("run_id"), F.lit(0)) + 1)))

    def resume_offset(self, job_name: str) -> int:
        ok = (F.col("status") == "success") & F.col("to_id_inclusive").isNotNull()
        mark = self.frame().filter((F.col("job_name") == job_name) & ok).agg(F.max("to_id_inclusive"))
        return int(self.scalar(mark) or 0)

    def append(self, rows: list[dict], versions: dict[str, list[int]] | None = None) -> None:
        """Append ledger rows as one file; ``history_id`` is assigned here.  A row without a job only publishes ``versions``."""
        if self._next_id is None:
            last = [self.frame().agg(F.max("history_id")), self._stored().agg(F.max("commit_id"))]
            self._next_id = max(int(self.scalar(df) or 0) for df in last) + 1
        now = datetime.now(timezone.utc)
        full = []
        for row in rows:
            record = dict.fromkeys(LEDGER.fieldNames()) | {"meta_insert_tmst": now} | row | {"commit_id": self._next_id, "versions": versions}
            if row:
                record["history_id"] = self._next_id
            self._next_id += 1
            full.append(tuple(record.values()))
        self.spark.createDataFrame(full, LEDGER).coalesce(1).write.mode("append").parquet(self.path)
