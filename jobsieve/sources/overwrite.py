"""Partition overwrite by staging and renaming, similar to Spark's dynamic partition overwrite.

Spark's implementation cannot overwrite a partition with an empty result, and loses the partition if the job fails
between the delete and the rename. This module archives old files instead of deleting them, and the next job completes
any interrupted commit. Staging and archiving use a sibling directory, so the table directory holds only current files::

    silver/postings/batch_date=2026-05-04/country_folder=US/part-....parquet
    silver/_postings/staged/...      in-progress writes
    silver/_postings/replaced/...    files replaced by each write, for a retention policy to clean up
"""

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import SparkSession

from jobsieve.sources.files import Folder

DATA_FILE_GLOB = "[^_.]*"

_LOCKS: dict[str, threading.RLock] = defaultdict(threading.RLock)


class ConcurrentWriteError(RuntimeError):
    """Raised when another job modified the files a write was based on. Nothing was committed; retry the write."""


class FileListing(NamedTuple):
    """Snapshot of the ``files`` matching a glob ``pattern``, relative to the table directory."""

    pattern: str
    files: list[str]


class AtomicTableFolder:
    """A table directory whose writes are committed in full or not at all."""

    def __init__(self, spark: SparkSession, path: str):
        self._parent_path, _, self._name = path.rpartition("/")
        self._parent = Folder(spark, self._parent_path)
        self._lock = _LOCKS[path]
        self._moving = f"_{self._name}/moving"

    def listing(self, pattern: str) -> FileListing:
        """List the paths matching the pattern, after completing any pending commit."""
        with self._lock:
            self._finish()
            return FileListing(pattern, self._find(pattern))

    def has_had(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        with self._lock:
            self._finish()
            return label is not None and self._parent.exists(self._archive(label))

    def write(
        self,
        save: Callable[[str], None],
        old_paths: Collection[str],
        snapshot: FileListing | None,
        label: str | None,
    ) -> None:
        """Replace ``old_paths`` with the output of ``save``, provided ``snapshot`` is still current."""
        if self.has_had(label):
            return
        write_id = uuid.uuid4().hex
        staging_dir = f"_{self._name}/staged/{write_id}"
        label = label or write_id
        save(f"{self._parent_path}/{staging_dir}")
        self._parent.write_text(
            f"{staging_dir}/_moves", json.dumps([label, sorted(old_paths), snapshot])
        )
        with self._lock:
            self._finish()
            self._parent.move(staging_dir, self._moving)
            if not self.has_had(label):
                raise ConcurrentWriteError(
                    f"{self._parent_path}/{self._name} changed during the write"
                )

    def _finish(self) -> None:
        """Commit a fully staged write, skipping renames already done. Abort if its snapshot is stale."""
        parent = self._parent
        if not parent.exists(self._moving):
            return
        label, old_paths, snapshot = json.loads(
            parent.read_text(f"{self._moving}/_moves")
        )
        archive_dir = self._archive(label)
        if (
            not parent.exists(archive_dir)
            and snapshot
            and self._find(snapshot[0]) != snapshot[1]
        ):
            parent.move(self._moving, f"_{self._name}/staged/{uuid.uuid4().hex}")
            return
        parent.create(archive_dir)
        parent.create(self._name)
        for path in old_paths:
            if not parent.exists(
                archived_path := f"{archive_dir}/{path.replace('/', '+')}"
            ):
                parent.move(f"{self._name}/{path}", archived_path)
        self._move_in(self._moving, self._name)
        parent.move(self._moving, f"{archive_dir}/_write")

    def _move_in(self, source_dir: str, target_dir: str) -> None:
        for path in self._parent.find(f"{source_dir}/{DATA_FILE_GLOB}"):
            target_path = f"{target_dir}/{path.rpartition('/')[2]}"
            if self._parent.exists(target_path):
                self._move_in(path, target_path)
            else:
                self._parent.move(path, target_path)

    def _find(self, pattern: str) -> list[str]:
        return [
            path.partition("/")[2]
            for path in self._parent.find(f"{self._name}/{pattern}")
        ]

    def _archive(self, label: str) -> str:
        return f"_{self._name}/replaced/{label}"
