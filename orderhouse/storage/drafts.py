"""Stage output and publish it to its final path only once it is complete."""

from __future__ import annotations

from pyspark.sql import SparkSession

from orderhouse.storage.files import Folder
from orderhouse.storage.workspace import unique_name

STAGING_DIR = "_drafts"
SUPERSEDED_DIR = "_superseded"


class StagedOutput:
    """A hidden, per-run staging area inside the destination folder.

    An interrupted run leaves no partial output visible to readers or reruns.
    Nothing is ever deleted: replaced output is archived under `_superseded`.
    """

    def __init__(self, spark: SparkSession, destination: str):
        self.destination = Folder(spark, destination)
        self._run = unique_name("run")

    def __truediv__(self, name: str) -> str:
        return self.destination / self._hidden(name)

    def _hidden(self, name: str) -> str:
        return f"{STAGING_DIR}/{self._run}/{name}"

    def publish(self, name: str, final_name: str | None = None) -> str:
        """Move a staged folder to its final location and return that path.

        Spark creates no folder for a partition without rows, so an empty one is published.
        """
        final_name = final_name or name
        self.destination.make(self._hidden(name))
        self.supersede(final_name)
        self.destination.move(self._hidden(name), final_name)
        return self.destination / final_name

    def supersede(self, name: str) -> None:
        """Archive any existing output named `name` under `_superseded`, hiding it from readers."""
        if self.destination.has(name):
            self.destination.move(name, f"{SUPERSEDED_DIR}/{self._run}/{name}")
