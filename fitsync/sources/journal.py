"""A small versioned JSON document with optimistic concurrency control to prevent lost updates.

    <version>/entry.json   immutable snapshot of the document after each update
    latest                 hint to a recent version, which avoids a directory listing

An update commits by creating the next version, which only one writer can do.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import suppress
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from fitsync.sources import folders
from fitsync.sources.folders import CorruptStoreError

_ENTRY_FILE = "entry.json"

Result = TypeVar("Result")


class Journal:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def read(self) -> dict:
        """Return the current document, or an empty dict if nothing has been committed."""
        return self._entry(self._newest())

    def update(self, update_fn: Callable[[dict], Result]) -> Result:
        """Mutate the document in place with ``update_fn``, calling it again on a write conflict."""
        while True:
            version = self._newest()
            document = self._entry(version)
            result = update_fn(document)
            text = json.dumps(document)
            if folders.create_if_absent(
                self._spark, self._folder(version + 1), _ENTRY_FILE, text
            ):
                with suppress(Py4JJavaError):
                    folders.write_text(
                        self._spark, f"{self._path}/latest", str(version + 1)
                    )
                return result

    def _newest(self) -> int:
        try:
            version = int(folders.read_text(self._spark, f"{self._path}/latest"))
        except (Py4JJavaError, ValueError):
            version = 0
        while folders.exists(self._spark, self._folder(version + 1)):
            version += 1
        return version

    def _entry(self, version: int) -> dict:
        path = f"{self._folder(version)}/{_ENTRY_FILE}"
        try:
            return json.loads(folders.read_text(self._spark, path)) if version else {}
        except (Py4JJavaError, ValueError) as error:
            raise CorruptStoreError(f"{path} cannot be read") from error

    def _folder(self, version: int) -> str:
        return f"{self._path}/{version:08d}"
