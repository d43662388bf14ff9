"""Versioned Parquet datasets with atomic overwrites: readers see either the old or the new version, never a mix."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trefoil.sources import files

MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class Version:
    """A committed version: its directory, rows and writer-supplied properties."""

    folder: str
    rows: DataFrame
    properties: dict[str, Any]


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as numbered directories under `location`. The highest version with a manifest is current.

    The manifest is written last, so an interrupted write is invisible to readers. Older versions are
    retained for queries that are still reading them. Assumes a single writer.
    """

    spark: SparkSession
    location: str

    def publish(
        self, df: DataFrame, options: Mapping[str, str] | None = None, **properties: Any
    ) -> Version:
        """Write `df` as the next version with the given writer `options`. It may derive from the current version."""
        folder = self.next_folder()
        df.write.options(**(options or {})).parquet(folder)
        manifest = {"schema": df.schema.jsonValue(), "properties": properties}
        files.write_json_file(self.spark, f"{folder}/{MANIFEST}", manifest)
        return self._open(folder, manifest)

    def next_folder(self) -> str:
        """Return the next version's directory, numbered above all existing versions, committed or not."""
        return self._folder(max(self._numbers(), default=0) + 1)

    def find(self) -> Version | None:
        """Return the current version, or None if no version has been committed."""
        for version_number in reversed(self._numbers()):
            folder = self._folder(version_number)
            if manifest := files.read_json_file(self.spark, f"{folder}/{MANIFEST}"):
                return self._open(folder, manifest)
        return None

    def current(self) -> Version:
        """Return the current version, or raise `IncompleteDatasetError` if there is none."""
        version = self.find()
        if version is None:
            raise files.IncompleteDatasetError(
                f"no finished version at {self.location}"
            )
        return version

    def superseded(self) -> list[str]:
        """List the directories older than the current version. A retention policy may expire them."""
        folders = [self._folder(version_number) for version_number in self._numbers()]
        version = self.find()
        return folders[: folders.index(version.folder)] if version else []

    def _numbers(self) -> list[int]:
        return sorted(
            map(int, files.list_partition_values(self.spark, self.location, "version"))
        )

    def _folder(self, version_number: int) -> str:
        return f"{self.location}/version={version_number}"

    def _open(self, folder: str, manifest: dict[str, Any]) -> Version:
        df = self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            folder
        )
        return Version(folder, df, manifest["properties"])
