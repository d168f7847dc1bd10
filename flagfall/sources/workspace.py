"""Working directories scoped to a single run."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from flagfall.session import shared_folder
from flagfall.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)


class Workspace(HadoopFileSystem):
    """A new, uniquely named directory, by default under the cluster's shared directory.

    All of its contents are created by the run that owns this object, so it is the only place where
    the library deletes files. When used as a context manager, it is temporary and is deleted on exit.
    """

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        self.root = f"{parent or shared_folder(spark)}/{prefix}-{uuid4().hex}"
        super().__init__(spark, self.root)
        if parent is None:
            log.info("writing to %s", self.root)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove(self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet in the workspace and read it back.

        Unlike a checkpoint, Parquet supports column pruning and gives the planner the actual size. A checkpoint
        inherits a size estimate, which grows without bound across iterative joins.
        """
        path = self.path(uuid4().hex)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def remove(self, path: str) -> None:
        """Recursively delete the workspace or a path inside it. Raise ``ValueError`` for any other path."""
        root, target = (
            self._system.makeQualified(self._path(raw_path))
            for raw_path in (self.root, path)
        )
        if not f"{target}/".startswith(f"{root}/"):
            raise ValueError(f"{path} was not made by this run")
        self._system.delete(target, True)
