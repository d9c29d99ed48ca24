"""A stored table kept as numbered, immutable versions on a shared file system.

No transactional table format is assumed.  Each version is written once to
its own folder ``v=<number>-<tag>``; Spark's job commit writes ``_SUCCESS``
last, so a reader only ever sees complete versions and a crashed write is
simply ignored.  Nothing is overwritten or deleted: an older version stays
readable while the next one is being written.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = re.compile(r"^v=(\d+)-[0-9a-f]+$")


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for this run under the cluster's shared checkpoint folder.

    The root is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local session without one gets a private temporary root.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="fundrecon-")
        spark.sparkContext.setCheckpointDir(root)
    root = root.rstrip("/")
    return "/".join([root, *parts, uuid.uuid4().hex[:12]])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the configured shared folder."""
    if spark.sparkContext.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
    else:
        work_folder(spark, "checkpoints")


class _FileSystem:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.root = self._Path(path)
        self.fs = self.root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, p: str) -> bool:
        return self.fs.exists(self._Path(p))

    def children(self) -> list[str]:
        if not self.fs.exists(self.root):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.root) if s.isDirectory()]

    def files(self, folder: str) -> list[str]:
        path = self._Path(folder)
        if not self.fs.exists(path):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(path) if s.isFile()]

    def write_text(self, p: str, text: str) -> None:
        out = self.fs.create(self._Path(p), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def write_new(self, p: str, text: str) -> bool:
        """Write a complete file under a name nobody has used; False if another writer has it."""
        staged = f"{p.rpartition('/')[0]}/.{uuid.uuid4().hex}.tmp"
        self.write_text(staged, text)
        jvm, gateway = self._spark.sparkContext._jvm, self._spark.sparkContext._gateway
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self.fs.getUri(), self._spark.sparkContext._jsc.hadoopConfiguration()
        )
        # without options a rename fails if the name is taken
        options = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            context.rename(self._Path(staged), self._Path(p), options)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in error.java_exception.toString():
                raise
            self.fs.delete(self._Path(staged), False)
            return False
        return True

    def read_text(self, p: str) -> str | None:
        path = self._Path(p)
        if not self.fs.exists(path):
            return None
        stream = self.fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()


class VersionedTable:
    """Numbered versions of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._fs = _FileSystem(spark, self.root)

    def folders(self) -> dict[int, list[str]]:
        """The complete folders of each version; runs that wrote one at the same time left several."""
        found: dict[int, list[str]] = {}
        for name in sorted(self._fs.children()):
            m = _VERSION.match(name)
            if m and self._fs.exists(f"{self.root}/{name}/_SUCCESS"):
                found.setdefault(int(m.group(1)), []).append(f"{self.root}/{name}")
        return found

    def versions(self) -> dict[int, str]:
        """Complete versions, by number (the first complete folder of each number)."""
        return {number: paths[0] for number, paths in self.folders().items()}

    def latest_version(self) -> int | None:
        v = self.versions()
        return max(v) if v else None

    def has_version(self, number: int) -> bool:
        return number in self.versions()

    def read(self, number: int | None = None) -> DataFrame | None:
        """The newest complete version (or version ``number``); None if there is none.

        A complete version that cannot be read raises: a damaged store must not
        pass for an empty one.
        """
        v = self.versions()
        if not v:
            return None
        return self.read_folders([v[max(v) if number is None else number]])

    def read_all(self) -> DataFrame | None:
        """The rows of all versions together, for a table whose versions each hold a part."""
        v = self.versions()
        return self.read_folders([v[number] for number in sorted(v)]) if v else None

    def read_folders(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*paths)

    def commit(self, df: DataFrame, number: int | None = None) -> int:
        """Write ``df`` as version ``number`` (default: next) unless it is already complete."""
        if number is None:
            latest = self.latest_version()
            number = 0 if latest is None else latest + 1
        elif self.has_version(number):
            return number
        path = f"{self.root}/v={number:012d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        return number
