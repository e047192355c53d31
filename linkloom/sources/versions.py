"""Versioned dataset storage that isolates readers from incomplete writes."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from linkloom.runtime import files

_FOLDER_NAME = re.compile(r"version-(\d{10})-[0-9a-f]+")
_DETAILS_FILE = "_DETAILS"
_COMPLETE_FILE = "_COMPLETE"


@dataclass(frozen=True)
class Version:
    number: int
    path: str
    details: Mapping[str, Any]


class VersionStore:
    """Manages the versions of a dataset under one root directory.

    Each write attempt uses a unique directory and is committed by adding an empty marker file,
    so nothing is ever overwritten or renamed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._written: list[Version] = []
        self._made_root = False

    def newest_first(self) -> Iterator[Version]:
        """Yield committed versions, newest first, skipping incomplete writes."""
        for name in reversed(files.list_folder_names(self._spark, self._root)):
            match = _FOLDER_NAME.fullmatch(name)
            path = f"{self._root}/{name}"
            if match and files.exists(self._spark, f"{path}/{_COMPLETE_FILE}"):
                details = json.loads(
                    files.read_text_file(self._spark, f"{path}/{_DETAILS_FILE}")
                )
                yield Version(int(match[1]), path, details)

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def next_number(self) -> int:
        latest = self.latest()
        return latest.number + 1 if latest else 0

    def attempt_path(self, number: int) -> str:
        return f"{self._root}/version-{number:010d}-{uuid.uuid4().hex[:12]}"

    def add(
        self, number: int, write_fn: Callable[[str], None], **details: Any
    ) -> Version:
        """Call ``write_fn`` with a new directory path, then commit it as version ``number``."""
        version = Version(number, self.attempt_path(number), details)
        self._made_root |= not files.exists(self._spark, self._root)
        write_fn(version.path)
        files.write_text_file(
            self._spark, f"{version.path}/{_DETAILS_FILE}", json.dumps(details)
        )
        files.write_text_file(self._spark, f"{version.path}/{_COMPLETE_FILE}")
        self._written.append(version)
        return version

    def discard_before(self, number: int) -> None:
        """Delete this instance's versions below ``number``, retaining those from earlier runs."""
        for version in [
            version for version in self._written if version.number < number
        ]:
            for path in (f"{version.path}/{_COMPLETE_FILE}", version.path):
                fs, resolved_path = files.resolve_path(self._spark, path)
                fs.delete(resolved_path, True)
            self._written.remove(version)
        if self._made_root and not files.list_folder_names(self._spark, self._root):
            fs, root = files.resolve_path(self._spark, self._root)
            fs.delete(root, False)
