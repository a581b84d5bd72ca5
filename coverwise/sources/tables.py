"""Publishing layer tables so that a failed run never leaves a half table.

Each write goes to a fresh version folder under ``<root>/<table>/``.  Spark's
file committer drops a ``_SUCCESS`` marker only once every task has committed,
and readers take the newest version that has the marker, so a table is always
either its whole old or its whole new contents.  The table comment is stored
in the version folder and, when a catalog is in use, on the catalog table.
Older versions are kept for readers still using them; pruning them is a
retention decision for the operator.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from coverwise.session import work_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, register: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register = register

    @classmethod
    def in_work_root(cls, spark: SparkSession, name: str = "tables") -> "TableStore":
        return cls(spark, f"{work_root(spark)}/{name}")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, newest first."""
        fs, base = _fs(self.spark, self.table_dir(name))
        if not fs.exists(base):
            return []
        done = []
        for status in fs.listStatus(base):
            child = status.getPath()
            if child.getName().startswith("v_") and fs.exists(child.suffix("/_SUCCESS")):
                done.append(child.toString())
        return sorted(done, reverse=True)

    def current_path(self, name: str) -> str:
        found = self.versions(name)
        if not found:
            raise FileNotFoundError(f"table {name} has no committed version under {self.table_dir(name)}")
        return found[0]

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def read(self, name: str, tag: int | None = None) -> DataFrame:
        """The current version, or the newest one with ``tag``."""
        if tag is None:
            return self.spark.read.parquet(self.current_path(name))
        tagged = [path for path in self.versions(name) if path.endswith(f"_t{tag:012d}")]
        if not tagged:
            raise FileNotFoundError(f"table {name} has no committed version {tag} under {self.table_dir(name)}")
        return self.spark.read.parquet(tagged[0])

    def comment(self, name: str) -> str | None:
        fs, path = _fs(self.spark, self.current_path(name) + "/_comment/comment.txt")
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def current_tag(self, name: str) -> int | None:
        """Tag of the current version (for example the last stream batch applied)."""
        found = self.versions(name)
        if not found or "_t" not in found[0].rsplit("/", 1)[1]:
            return None
        return int(found[0].rsplit("_t", 1)[1])

    def write(self, df: DataFrame, name: str, comment: str = "", partition_by: list[str] | None = None,
              tag: int | None = None) -> str:
        """Write ``df`` as a new version of ``name``; returns the version path.

        ``tag`` is stored in the version name, so a writer can tell atomically
        which input (such as a stream batch) the current version includes.
        """
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        suffix = f"_t{tag:012d}" if tag is not None else ""
        path = f"{self.table_dir(name)}/v_{stamp}_{uuid.uuid4().hex[:8]}{suffix}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if comment:
            fs, cpath = _fs(self.spark, path + "/_comment/comment.txt")
            out = fs.create(cpath, True)
            try:
                out.write(bytearray(comment.encode("utf-8")))
            finally:
                out.close()
        if self.register:
            self._register(name, path, comment)
        return path

    def _register(self, name: str, path: str, comment: str) -> None:
        """Point a catalog table at the new version (an atomic metadata swap).

        Registration is a convenience for SQL users: the folder is the table,
        so a name already taken by a view, or a catalog that refuses the
        change, leaves the published version as it is.
        """
        quoted = comment.replace("'", "\\'")
        try:
            if not self.spark.catalog.tableExists(name):
                self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}' COMMENT '{quoted}'")
                return
            table = self.spark.catalog.getTable(name)
            if table.isTemporary or table.tableType == "VIEW":
                return
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        except AnalysisException:
            return
