"""Versioned tables with all-or-nothing publishing.

A store is a folder of versions ``v000001``, ``v000002`` ... Each version
holds one Parquet dataset per table.  A version becomes visible only when its
``_PUBLISHED`` marker is written, after every table of the run is complete,
so a run that stops midway publishes nothing and readers keep seeing the
previous version.  A rerun starts a new version; nothing is overwritten or
deleted.  Rows added to a table are stored alone, in a folder that ends in
``.added``; readers take them together with the versions before.  File operations go through the Hadoop FileSystem of the session,
so the store works on any cluster file system.  One writer per store is
assumed.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Independent tables of one run are written by concurrent Spark jobs.
WRITE_THREADS = 8

MARKER = "_PUBLISHED"
ADDED = ".added"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- listing -----------------------------------------------------------
    def _versions(self) -> list[str]:
        path = self._Path(self.root)
        if not self._fs.exists(path):
            return []
        names = [st.getPath().getName() for st in self._fs.listStatus(path) if st.isDirectory()]
        return sorted(n for n in names if n.startswith("v") and n[1:].isdigit())

    def _is_published(self, version: str) -> bool:
        return self._fs.exists(self._Path(f"{self.root}/{version}/{MARKER}"))

    def published_versions(self) -> list[str]:
        return [v for v in self._versions() if self._is_published(v)]

    def latest(self) -> str | None:
        done = self.published_versions()
        return done[-1] if done else None

    def read_marker(self, version: str) -> dict:
        """The note written when ``version`` was published (its table list and extras)."""
        stream = self._fs.open(self._Path(f"{self.root}/{version}/{MARKER}"))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def has_table(self, version: str, name: str) -> bool:
        return self._fs.exists(self._Path(f"{self.root}/{version}/{name}"))

    # -- reading -----------------------------------------------------------
    def read(self, name: str, default: DataFrame | None = None, version: str | None = None) -> DataFrame:
        """The table as of ``version`` (default: the latest published holding it), else ``default``.

        Rows added in later versions come on top of the last whole copy, or of ``default`` if there is none.
        """
        versions = list(reversed(self.published_versions()))
        if version:
            held = self.has_table(version, name) or self.has_table(version, name + ADDED)
            versions = [version, *[v for v in versions if v < version]] if held else []
        added = []
        for v in versions:
            if self.has_table(v, name):
                return self.spark.read.parquet(f"{self.root}/{v}/{name}", *added)
            if self.has_table(v, name + ADDED):
                added.append(f"{self.root}/{v}/{name}{ADDED}")
        if added:
            rows = self.spark.read.parquet(*added)
            return rows if default is None else default.unionByName(rows)
        if default is None:
            raise KeyError(f"no published table {name!r} in {self.root}")
        return default

    # -- writing -----------------------------------------------------------
    def begin(self) -> "Run":
        versions = self._versions()
        number = int(versions[-1][1:]) + 1 if versions else 1
        return Run(self, f"v{number:06d}")


class Run:
    """One writing run: stage tables, then publish them together."""

    def __init__(self, store: TableStore, version: str):
        self.store = store
        self.version = version
        self.path = f"{store.root}/{version}"
        self.tables: list[str] = []

    def write(self, name: str, df: DataFrame, fmt: str = "parquet", **options) -> DataFrame:
        """Write one table of the run and return it read back from storage.

        Reading back cuts the lineage, so later steps of the run start from
        the written files instead of recomputing the plan.
        """
        target = f"{self.path}/{name}"
        writer = df.write.mode("errorifexists").format(fmt)
        if fmt == "parquet":
            writer = writer.option("compression", "zstd")
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.save(target)
        self.tables.append(name)
        reader = self.store.spark.read.format(fmt)
        if fmt == "parquet":
            return reader.load(target)
        for key, value in options.items():
            reader = reader.option(key, value)
        return reader.schema(df.schema).load(target)

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Add ``rows`` to a table without copying what it holds; returns them read back."""
        return self.write(name + ADDED, rows)

    def write_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently; returns each read back.

        Each table is its own Spark job; submitting them together lets the
        scheduler run small jobs side by side instead of one after another.
        """
        with ThreadPoolExecutor(max_workers=min(WRITE_THREADS, max(1, len(tables)))) as pool:
            futures = {name: pool.submit(self.write, name, df) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def publish(self, note: dict | None = None) -> str:
        """Make the run visible: write the marker listing its tables."""
        out = self.store._fs.create(self.store._Path(f"{self.path}/{MARKER}"), False)
        payload = json.dumps({"tables": self.tables, **(note or {})}).encode("utf-8")
        out.write(bytearray(payload))
        out.close()
        return self.version
