"""Landing folders as a Spark data source: every file is a row, whatever its name or size.

Spark's own file sources leave out empty files and names that begin with ``_``
or ``.``, yet each of these is a delivery that has to be loaded or quarantined.
Folders are given as local paths or as addresses that ``pyarrow.fs`` can open.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from zlib import crc32

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from waybill.sources.tables import LANDING

#: A stream looks back this far, as files can appear a while after they were written; those already loaded are skipped later.
LOOK_BACK_S = 600


@dataclass
class Slice(InputPartition):
    """Files of ``folder`` whose names fall to slice ``index`` of ``slices``, modified after ``since`` and not after ``until`` (microseconds)."""

    folder: str
    deep: bool
    index: int
    slices: int
    since: int = -1
    until: int = 1 << 62


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def _micros(info: fs.FileInfo) -> int:
    return (info.mtime_ns or 0) // 1000


class LandingReader(DataSourceReader):
    """Lists only the first level of the folder on the driver; each task lists and reads its slice of a subfolder.

    Subfolders are cut into slices until there are at least as many as the option ``tasks`` asks for.
    """

    def __init__(self, options: dict):
        self.store, path = _opened(options["path"])
        self.root = path.rstrip("/")
        self.tasks = int(options.get("tasks", 1))

    def partitions(self, since: int = -1, until: int = 1 << 62) -> list[Slice]:
        below = self.store.get_file_info(fs.FileSelector(self.root))
        folders = [(self.root, False), *((i.path, True) for i in below if i.type == fs.FileType.Directory)]
        slices = -(-self.tasks // len(folders))
        return [Slice(folder, deep, i, slices, since, until) for folder, deep in folders for i in range(slices)]

    def read(self, part: Slice) -> Iterator[tuple]:
        above = len(self.root.rpartition("/")[0]) + 1 if "/" in self.root else 0
        for info in self.store.get_file_info(fs.FileSelector(part.folder, recursive=part.deep)):
            mine = info.type == fs.FileType.File and crc32(info.path.encode()) % part.slices == part.index
            if mine and part.since < _micros(info) <= part.until:
                with self.store.open_input_stream(info.path) as file:
                    content = file.read()
                modified = datetime.fromtimestamp(_micros(info) / 1e6, timezone.utc)
                yield info.path[above:], modified, len(content), content.decode("utf-8", "replace")


class LandingStream(DataSourceStreamReader):
    """The same by modification time: a micro-batch holds the files modified since the one before."""

    def __init__(self, options: dict):
        self.files = LandingReader(options)
        self.look_back = int(float(options.get("lookBackSeconds", LOOK_BACK_S)) * 1e6)

    def initialOffset(self) -> dict:
        return {"modified": -1}

    def latestOffset(self) -> dict:
        # The newest time is looked up folder by folder, so the driver never holds all names.
        newest, store = -1, self.files.store
        for part in self.files.partitions():
            if part.index == 0:
                found = store.get_file_info(fs.FileSelector(part.folder, recursive=part.deep))
                newest = max([newest, *(_micros(i) for i in found if i.type == fs.FileType.File)])
        return {"modified": min(newest, int(time.time() * 1e6))}

    def partitions(self, start: dict, end: dict) -> list[Slice]:
        since = start["modified"]
        return self.files.partitions(since - self.look_back if since >= 0 else since, end["modified"])

    def read(self, part: Slice) -> Iterator[tuple]:
        return self.files.read(part)

    def commit(self, end: dict) -> None:
        pass


class LandingFolder(DataSource):
    """``spark.read.format("landing").load(folder)``, or ``readStream``, once registered."""

    @classmethod
    def name(cls) -> str:
        return "landing"

    def schema(self) -> StructType:
        return LANDING

    def reader(self, schema: StructType) -> DataSourceReader:
        return LandingReader(self.options)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return LandingStream(self.options)


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """All files below a feed's landing ``folder`` as landing rows; ``file_path`` begins with the folder's own name."""
    spark.dataSource.register(LandingFolder)
    return spark.read.format("landing").option("tasks", 2 * spark.sparkContext.defaultParallelism).load(folder)


def landing_stream(spark: SparkSession, folder: str, look_back_s: float = LOOK_BACK_S) -> DataFrame:
    """The same as a stream.  Files written up to ``look_back_s`` before the last batch are offered again, for the ingest job to skip."""
    spark.dataSource.register(LandingFolder)
    return spark.readStream.format("landing").options(lookBackSeconds=look_back_s, tasks=2 * spark.sparkContext.defaultParallelism).load(folder)
