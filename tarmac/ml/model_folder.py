"""Versioned model storage with atomic saves: the current model stays complete even if a save fails."""

import json
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.versions import VersionedFolder


class SavedModel(NamedTuple):
    version: int
    path: str
    settings: dict[str, Any]


class ModelFolder:
    """A model store where each save writes a new version of ``settings.json`` and Parquet tables; the latest is current."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = VersionedFolder(spark, path)

    def save(self, settings: dict[str, Any], **tables: DataFrame) -> None:
        with self._folder.new_version("model") as version:
            for name, table in tables.items():
                table.write.parquet(f"{version.path}/{name}")
            self._folder.files.write_text(
                f"{version.path}/settings.json", json.dumps(settings, indent=2)
            )

    def current(self) -> SavedModel | None:
        version = self._folder.newest()
        if version is None:
            return None
        settings = json.loads(
            self._folder.files.read_text(f"{version.path}/settings.json")
        )
        return SavedModel(version.number, version.path, settings)
