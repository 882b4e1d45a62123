"""Atomically replace a subset of a table's files using a write-ahead commit log.

New rows are written once, to a staging directory next to the table. A commit record listing the
files to remove and add is written before any file is renamed. A failure before the record is
written leaves the table unchanged. After that, readers combine the table and staged files, and
the next writer completes the renames.

Replaced files are never deleted automatically. They are kept in ``TABLE.swaps/retired``, which
the table owner can safely clear at any time.
"""

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass
from posixpath import dirname

from pyspark.sql import SparkSession

from dealerlake.storage.files import StoragePath


@dataclass(frozen=True)
class FileCommit:
    """A commit's ``PARTITION/FILE`` paths: ``old`` under the table, ``new`` under ``staging``."""

    staging: str
    old: list[str]
    new: list[str]
    label: str | None


@dataclass(frozen=True)
class CommitLog:
    spark: SparkSession
    table_path: str

    @property
    def path(self) -> str:
        return f"{self.table_path.rstrip('/')}.swaps"

    def pending(self) -> FileCommit | None:
        """Return the logged but unfinished commit, if any. A truncated record is ignored."""
        try:
            return FileCommit(**json.loads(self._at("pending").read_note()))
        except json.JSONDecodeError:
            return None

    def has_finished(self, label: str) -> bool:
        return self._at(f"finished/{label}").exists()

    def commit(
        self, staging_dir: str, old_files: Collection[str], label: str | None = None
    ) -> None:
        """Replace ``old_files`` with all files in ``staging_dir``, a subdirectory of this log."""
        partitions = [
            name
            for name in StoragePath(self.spark, staging_dir).children()
            if "=" in name
        ]
        new_files = [
            f"{partition}/{name}"
            for partition in partitions
            for name in StoragePath(
                self.spark, f"{staging_dir}/{partition}"
            ).data_files()
        ]
        file_commit = FileCommit(
            staging_dir.rpartition("/")[2], sorted(old_files), new_files, label
        )
        self._at("pending").write_note(json.dumps(asdict(file_commit)))
        self.finish(file_commit)

    def finish(self, file_commit: FileCommit) -> None:
        """Apply the remaining steps of a commit. Idempotent and safe to retry if interrupted."""
        self._move(
            file_commit.new, f"{self.path}/{file_commit.staging}", self.table_path
        )
        self._move(file_commit.old, self.table_path, f"{self.path}/retired")
        if file_commit.label:
            self._at(f"finished/{file_commit.label}").write_note("")
        self._at("pending").write_note("")

    def _move(self, files: list[str], source_dir: str, target_dir: str) -> None:
        for partition in set(map(dirname, files)):
            StoragePath(self.spark, f"{target_dir}/{partition}").make_folder()
        for name in files:
            file = StoragePath(self.spark, f"{source_dir}/{name}")
            if file.exists():
                file.move_to(f"{target_dir}/{name}")

    def _at(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")
