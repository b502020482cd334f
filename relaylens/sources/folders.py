"""Where jobs keep their files: below the shared folder named by ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHARED_ROOT_CONF = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared directory that all executors can access and that survives executor loss.

    If none is configured, a local session uses a temporary directory for the life of the process.
    On a cluster this raises instead, because each node would see a different temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_ROOT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_ROOT_CONF} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="relaylens-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared root."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_shared_root(spark)}/output-{uuid.uuid4().hex}"
    )


class Directory:
    """Listing, renaming and small text file I/O on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names of this directory or ``subdir``; empty if it is missing."""
        dir_path = self._entry(subdir)
        if not self._files.exists(dir_path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(dir_path)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def is_same_as(self, path: str) -> bool:
        """Return whether ``path`` has the same fully qualified path as this directory."""
        this_path = self._hadoop_path(self.path)
        other_path = self._hadoop_path(path)
        other_fs = other_path.getFileSystem(self._files.getConf())
        return self._files.makeQualified(this_path).equals(
            other_fs.makeQualified(other_path)
        )

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def make(self, name: str) -> None:
        self._files.mkdirs(self._entry(name))

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f".{name}-{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class OwnedDirectory(Directory):
    """A uniquely named directory created by this process. Only these support deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self._own = self._hadoop_path(self.path)
        self._files.mkdirs(self._own)

    def remove(self, entry: str | None = None) -> None:
        """Recursively delete the directory, or only ``entry`` if given."""
        self._files.delete(self._entry(entry) if entry else self._own, True)

    @contextmanager
    def removed_on_failure(self) -> Iterator[None]:
        try:
            yield
        except BaseException:
            self.remove()
            raise


class ScratchDirectory(OwnedDirectory):
    """A temporary directory under the shared root, deleted on process exit at the latest."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, get_shared_root(spark), "scratch")
        self._files.deleteOnExit(self._own)
