"""Several tables published as one version.

Every version is a manifest: a small file that names the folder of each of its tables.
The tables are written aside first; creating the manifest publishes them all at once,
so a reader sees the tables of one version only. Manifests are numbered, and creating
one that exists fails: of two writers that started from the same version, the second is
refused and nothing it wrote becomes visible. Earlier versions stay readable.

The guarantee rests on the storage: a rename that refuses an existing target has to be
atomic there, as it is on HDFS.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


class Conflict(Exception):
    """Another writer published a version since this one started; nothing was changed."""


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._conf = spark._jsc.hadoopConfiguration()
        self._fs = self._path().getFileSystem(self._conf)

    def _path(self, *parts: str):
        return self._hadoop.Path("/".join((self.root, "manifestos", *parts)))

    def versions(self) -> list[int]:
        """The published versions, oldest first."""
        files = self._fs.globStatus(self._path("*.json")) or []
        return sorted(int(f.getPath().getName().removesuffix(".json")) for f in files)

    def latest(self) -> int:
        """The newest version's number; 0 if nothing was published."""
        return max(self.versions(), default=0)

    def tables(self, version: int | None = None) -> dict[str, str]:
        """The folder of each table of a version, by default the newest."""
        version = self.latest() if version is None else version
        if not version:
            return {}
        return json.loads(self.spark.read.text(self._path(f"{version}.json").toString(), wholetext=True).first()["value"])

    def read(self, name: str, version: int | None = None) -> DataFrame:
        return self.spark.read.parquet(self.tables(version)[name])

    def write_aside(self, name: str, df: DataFrame) -> str:
        """Write a table where no reader looks yet; returns its folder, for :meth:`publish`."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return path

    def publish(self, folders: dict[str, str], since: int) -> int:
        """Make ``folders`` the version after ``since``; :class:`Conflict` if there is one already.

        Tables not named keep the folder they had.
        """
        text = json.dumps(self.tables(since) | folders, indent=1)
        draft, target = self._path(f".{uuid.uuid4().hex}"), self._path(f"{since + 1}.json")
        out = self._fs.create(draft)
        out.write(bytearray(text, "utf-8"))
        out.close()
        context = self._hadoop.FileContext.getFileContext(target.toUri(), self._conf)
        refuse = self.spark.sparkContext._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        try:
            context.rename(context.makeQualified(draft), context.makeQualified(target), refuse)
        except Py4JJavaError as e:
            self._fs.delete(draft, False)
            if "FileAlreadyExistsException" in e.java_exception.getClass().getName():
                raise Conflict(f"version {since + 1} of {self.root} was published by another writer") from None
            raise
        return since + 1


def write_all(store: SnapshotStore, tables: Iterable[tuple[str, DataFrame]]) -> dict[str, str]:
    """Write several tables aside, one after the other; returns their folders."""
    return {name: store.write_aside(name, df) for name, df in tables}
