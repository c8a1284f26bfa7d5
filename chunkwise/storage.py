"""Scratch folders and file operations through Hadoop's FileSystem.

Paths may be local, HDFS, S3 or anything else Hadoop can open; all file
moves go through the JVM so that the same code runs on a cluster.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared scratch folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return str(root).rstrip("/")


def new_scratch_dir(spark: SparkSession, label: str, root: str | None = None) -> str:
    """A fresh, not yet existing folder under ``root`` or the checkpoint folder."""
    base = (root or checkpoint_root(spark)).rstrip("/")
    return f"{base}/chunkwise-{label}-{uuid.uuid4().hex}"


def glob_escape(path: str) -> str:
    """A path that Spark's readers take literally."""
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", path)


class HadoopFS:
    """Small wrapper over ``org.apache.hadoop.fs.FileSystem``."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        # Looking up a class or a file system takes several calls to the JVM, so both are kept.
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._systems: dict = {}

    def _fs(self, p: str):
        root = re.match(r"([^:/]+://[^/]*|[^:/]+:)?", p)[0]
        if root not in self._systems:
            self._systems[root] = self._path(p).getFileSystem(self._conf)
        return self._systems[root]

    def qualify(self, p: str) -> str:
        path = self._path(p)
        return str(path.getFileSystem(self._conf).makeQualified(path).toString())

    def same_filesystem(self, a: str, b: str) -> bool:
        return str(self._fs(a).getUri().toString()) == str(self._fs(b).getUri().toString())

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def is_dir(self, p: str) -> bool:
        return self.exists(p) and bool(self._fs(p).getFileStatus(self._path(p)).isDirectory())

    def mkdirs(self, p: str) -> None:
        self._fs(p).mkdirs(self._path(p))

    def list_files(self, p: str) -> list[tuple[str, int]]:
        """(path, length) of the plain files directly under ``p``."""
        if not self.exists(p):
            return []
        found = self._fs(p).listStatus(self._path(p))
        return sorted((str(st.getPath().toString()), int(st.getLen())) for st in found if st.isFile())

    def list_dirs(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(str(st.getPath().toString()) for st in self._fs(p).listStatus(self._path(p)) if st.isDirectory())

    def length(self, p: str) -> int:
        return int(self._fs(p).getFileStatus(self._path(p)).getLen())

    def rename(self, src: str, dst: str) -> None:
        if not self._fs(src).rename(self._path(src), self._path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def replace(self, src: str, dst: str) -> None:
        """Move a file to ``dst`` in one step, in place of a file of that name."""
        jvm = self._spark.sparkContext._jvm
        options = jvm.org.apache.hadoop.fs.Options
        how = self._spark.sparkContext._gateway.new_array(getattr(options, "Rename"), 1)
        how[0] = getattr(options, "Rename").OVERWRITE
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._path(dst).toUri(), self._conf).rename(self._path(src), self._path(dst), how)

    def concat(self, parts: list[str]) -> bool:
        """Append the other parts to the first one without copying them, where the file system can (HDFS)."""
        others = self._spark.sparkContext._gateway.new_array(self._path, len(parts) - 1)
        for i, part in enumerate(parts[1:]):
            others[i] = self._path(part)
        try:
            self._fs(parts[0]).concat(self._path(parts[0]), others)
        except UnsupportedOperationException:
            return False
        return True

    def write_text(self, p: str, text: str, staging: str, compress_level: int | None = None) -> None:
        """Write a small text file completely, optionally gzipped, then close it.

        The bytes go to the new file ``staging`` and are renamed into place, so
        the target is either absent or complete. On another file system than
        the target's, a hidden file next to the target serves instead.
        """
        data = text.encode("utf-8")
        if compress_level is not None:
            import gzip

            data = gzip.compress(data, compresslevel=compress_level, mtime=0)
        path = self._path(p)
        if not self.same_filesystem(staging, p):
            staging = f"{path.getParent().toString()}/.{path.getName()}.tmp-{uuid.uuid4().hex}"
        tmp = self._path(staging)
        fs = self._fs(p)
        fs.mkdirs(path.getParent())
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
        if not fs.rename(tmp, path):
            fs.delete(tmp, False)
            raise OSError(f"could not publish {p}")

    def delete_own_dir(self, p: str) -> None:
        """Remove a scratch folder this process created in the same run."""
        self._fs(p).delete(self._path(p), True)

    def delete_own_file(self, p: str) -> None:
        """Remove a file that this process wrote in the same run."""
        self._fs(p).delete(self._path(p), False)
