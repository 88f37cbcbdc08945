"""Stored warehouse tables: Parquet folders under one root, in versions.

Writing never touches what readers hold: each write goes to a folder of its own, ``<table>/version=<n>``.
Which versions are current stands in the newest file under ``commits``. Creating that file is
the one step that switches tables, any number of them together; a load that stops before it leaves
everything as it was. Superseded versions stay until someone removes them (see ``superseded``).
"""

from __future__ import annotations

import json
import time

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.tillroll.warehouse.dir"
WHOLE = "whole"  # the part that a replaced table consists of


def default_root(spark: SparkSession, name: str) -> str:
    """Warehouse root for a named landing area: ``spark.tillroll.warehouse.dir`` if set,
    else a ``tillroll`` folder in the session's SQL warehouse."""
    base = spark.conf.get(WAREHOUSE_CONF, None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tillroll"
    return f"{base.rstrip('/')}/{name}"


class TableStore:
    """A set of tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _file_system(self, path: str):
        where = self._jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), where

    def folder_exists(self, name: str) -> bool:
        files, where = self._file_system(self.path(name))
        return files.exists(where)

    def _newest(self) -> tuple[int, dict]:
        """The number of the last commit, and the parts of each table: {table: {part: version}}."""
        files, folder = self._file_system(self.path("commits"))
        names = sorted((s.getPath().getName() for s in files.listStatus(folder)), reverse=True) if files.exists(folder) else []
        for name in names:
            stream = files.open(self._jvm.org.apache.hadoop.fs.Path(folder, name))
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            if text.endswith("\n"):  # else its writer has not finished, or stopped
                row = json.loads(text)
                tables = {t: dict(zip(parts, row["current"][t])) for t, parts in row["parts"].items()}
                return int(names[0].split(".")[0]), tables
        return (int(names[0].split(".")[0]) if names else 0), {}

    def commit(self, changes: dict[str, dict[str, int]]) -> None:
        """Make {table: {part: version}} current, all at once. Other tables stay as they are, also if
        another load commits at the same time."""
        while True:
            number, tables = self._newest()
            tables |= changes
            row = {"commit": number + 1, "current": {t: list(p.values()) for t, p in tables.items()},
                   "parts": {t: list(p) for t, p in tables.items()}}
            files, where = self._file_system(self.path(f"commits/{number + 1:012d}.json"))
            try:
                stream = files.create(where, False)
            except Py4JJavaError:
                if not files.exists(where):
                    raise
                continue  # another load took this number
            stream.write(bytearray((json.dumps(row) + "\n").encode()))
            stream.close()
            return

    def write(self, name: str, df: DataFrame) -> int:
        """Write a version that no one reads before it is committed; returns its number."""
        version = time.time_ns()
        df.write.parquet(f"{self.path(name)}/version={version}")
        return version

    def read_version(self, name: str, *versions: int) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path(name)}/version={v}" for v in versions])

    def exists(self, name: str) -> bool:
        return name in self._newest()[1]

    def read(self, name: str) -> DataFrame:
        """The current version; later loads don't change what this DataFrame reads."""
        parts = self._newest()[1].get(name)
        if parts is None:
            raise LookupError(f"no table {name} is stored under {self.root}")
        return self.read_version(name, *parts.values())

    def overwrite(self, name: str, df: DataFrame) -> None:
        self.commit({name: {WHOLE: self.write(name, df)}})

    def append(self, name: str, df: DataFrame, part: str) -> None:
        """Add rows to a stored table, matching columns by name. Appending the same ``part`` again replaces
        it, so that a rerun adds nothing twice."""
        columns = self.read(name).columns
        if sorted(columns) != sorted(df.columns):
            raise ValueError(f"{name} has the columns {columns}, not {df.columns}")
        version = self.write(name, df.select(*columns))
        self.commit({name: self._newest()[1][name] | {part: version}})

    def superseded(self) -> list[str]:
        """Folders of versions that are no longer current, for a clean-up once no query reads them."""
        current = {f"{self.path(t)}/version={v}" for t, parts in self._newest()[1].items() for v in parts.values()}
        found = []
        for table in self._newest()[1]:
            files, folder = self._file_system(self.path(table))
            found += [f"{self.path(table)}/{s.getPath().getName()}" for s in files.listStatus(folder)]
        return sorted(set(found) - current)

    def current_sql(self, name: str) -> str:
        """SQL for the current version at the time of each query. Tables named in one query come from one
        commit, since Spark evaluates equal subqueries once."""
        newest = f"(SELECT max_by(current, commit) FROM json.`{self.path('commits')}`)"
        return f"(SELECT * FROM parquet.`{self.path(name)}` WHERE array_contains({newest}.{name}, version))"
