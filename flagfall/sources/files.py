"""List and move files, and read and write small ones, on any file system that Spark can access."""

from contextlib import closing
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession


def normalize_root(root: str) -> str:
    """Normalize a root path for Spark: strip trailing slashes and replace the ``s3`` scheme with ``s3a``."""
    root = str(root).strip().rstrip("/")
    if not root:
        raise ValueError("a root folder is required")
    return "s3a://" + root.removeprefix("s3://") if root.startswith("s3://") else root


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``. Row data never passes through this class."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        return sorted(status.getPath().toString() for status in self._matches(pattern))

    def last_modified(self, path: str) -> datetime:
        """Return the mtime of a file or a directory's newest entry. Object stores have no directory mtimes."""
        statuses = list(self._system.listStatus(self._path(path))) or self._matches(
            path
        )
        return datetime.fromtimestamp(
            max(status.getModificationTime() for status in statuses) / 1000, UTC
        )

    def data_files(self, path: str) -> list[str]:
        """List the data files that Spark would read at ``path``, which may be a file or a directory."""
        statuses = (
            self._system.listStatus(self._path(path)) if self.exists(path) else ()
        )
        entries = sorted(status.getPath().toString() for status in statuses)
        if files := [
            entry
            for entry in entries
            if not entry.rpartition("/")[2].startswith(("_", "."))
        ]:
            return files
        raise FileNotFoundError(f"no data file at {path}")

    def make_folder(self, path: str) -> str:
        self._system.mkdirs(self._path(path))
        return path

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to a path that does not exist yet."""
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if self._system.exists(destination) or not self._system.rename(
            self._path(source), destination
        ):
            raise OSError(f"cannot move {source} to {target}")

    def read_text(self, path: str) -> str:
        return self.read_file(path).decode()

    def read_file(self, path: str) -> bytes:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def create_text(self, path: str, text: str) -> None:
        self.create_file(path, text.encode())

    def create_file(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing a hidden temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}"
        with closing(self._system.create(self._path(temp_path), False)) as stream:
            stream.write(content)
        self.move(temp_path, path)

    def _matches(self, pattern: str) -> list:
        return list(self._system.globStatus(self._path(pattern)) or ())
