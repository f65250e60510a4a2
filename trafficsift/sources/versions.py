"""Versioned output folders for resumable, idempotent writes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trafficsift.sources import files

COMMIT_MARKER = "_FINISHED"


class VersionedFolder:
    """A folder of ``version=N`` subfolders, each committed atomically.

    Snapshot tables read the latest version, and append-only tables read all versions. Numbering
    versions by load, batch or day tracks which of those have completed. A version is committed
    once it contains the :data:`COMMIT_MARKER` file, which is written last because folder renames
    are not atomic on object stores. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: dict[int, files.OwnedFolder] = {}

    def __contains__(self, version: int) -> bool:
        return files.exists(self.spark, f"{self.path_of(version)}/{COMMIT_MARKER}")

    def path_of(self, version: int) -> str:
        """Return the path of a version, whether or not it exists."""
        return f"{self.path}/version={version}"

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        names = files.list_folders_containing(self.spark, self.path, COMMIT_MARKER)
        matches = (re.fullmatch(r"version=([0-9]+)", name) for name in names)
        return sorted(int(match[1]) for match in matches if match)

    def latest(self) -> int | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return max(self.versions(), default=None)

    def latest_path(self) -> str:
        """Return the path of the latest committed version."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"{self.path} holds no finished version")
        return self.path_of(version)

    def next_version(self) -> int:
        """Return the next version number, starting at 0."""
        return max(self.versions(), default=-1) + 1

    @contextmanager
    def commit(self, version: int | None = None) -> Iterator[files.OwnedFolder]:
        """Yield a staging folder and commit it as the given or next version on success.

        Uncommitted output from an interrupted attempt is first moved to a hidden sibling folder.
        """
        version = self.next_version() if version is None else version
        target = self.path_of(version)
        if files.exists(self.spark, target) and version not in self:
            files.move(
                self.spark,
                target,
                f"{self.path}/_unfinished-{version}-{uuid.uuid4().hex}",
            )
        with files.staged(self.spark, target) as staging:
            yield staging
        if staging.path == target:
            files.touch(self.spark, f"{target}/{COMMIT_MARKER}")
            self._written[version] = staging

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the given or next version, unless already committed, and read it back."""
        version = self.next_version() if version is None else version
        if version not in self:
            with self.commit(version) as staging:
                df.write.parquet(staging.path)
        return self.read([version], df.schema)

    def read(
        self,
        versions: list[int],
        schema: StructType | str | None = None,
        subfolder: str = "",
    ) -> DataFrame:
        """Read the given versions, optionally restricted to ``subfolder`` within each.

        At least one version is required if no schema is provided.
        """
        if not versions and schema is None:
            raise FileNotFoundError(f"{self.path} holds no finished version")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(
            *(f"{self.path_of(version)}/{subfolder}" for version in versions)
        )

    def read_all(
        self, schema: StructType | str | None = None, subfolder: str = ""
    ) -> DataFrame:
        """Read all committed versions."""
        return self.read(self.versions(), schema, subfolder)

    def read_latest(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the latest committed version."""
        return self.read(self.versions()[-1:], schema)

    def release(self, versions: Iterable[int]) -> None:
        """Delete the given versions, ignoring any that this instance did not write."""
        for version in self._written.keys() & set(versions):
            self._written.pop(version).remove()

    def drop_superseded(self, keep: int = 1) -> None:
        """Delete the versions written by this instance, retaining the latest ``keep``."""
        self.release(sorted(self._written)[:-keep])
