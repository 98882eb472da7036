"""File-based incremental processing from a source table to a target table.

Data files are immutable, so the checkpoint is the set of files already processed. It doesn't rely on row
timestamps or wall-clock time, so a backdated or slowly written file is picked up like any other new file.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame

from tillhouse.sources.tables import PartitionValue, Table

# The checkpoint is stored in the target's folder, so deleting or overwriting the target resets it.
_SOURCE_FILES_MARKER = "_SOURCE_FILES"


class Increment:
    """Changes to a partitioned table relative to the files a consumer has already processed."""

    def __init__(self, source: Table, processed_files: set[str]):
        self._source = source
        self.all_rows = source.read()
        depth = source.folder.depth()
        self.files = {
            "/".join(urlsplit(uri).path.split("/")[depth + 1 :])
            for uri in self.all_rows.inputFiles()
        }
        self._taken_in = processed_files

    @property
    def only_added(self) -> bool:
        """Whether the change is append-only: some files were processed before, and all of them still exist."""
        return bool(self._taken_in) and self._taken_in <= self.files

    def new_rows(self) -> DataFrame:
        """Return the rows in unprocessed files. After a rewrite, these include previously processed rows."""
        return (
            self._source.read_entries(sorted(self.files - self._taken_in))
            if self._taken_in
            else self.all_rows
        )

    def partitions(self) -> list[PartitionValue] | None:
        """Return the partitions with added or removed files, or None (all partitions) on the first run."""
        changed_folders = {path.split("/")[0] for path in self.files ^ self._taken_in}
        return (
            list(map(self._source.partition_named, sorted(changed_folders)))
            if self._taken_in
            else None
        )


@contextmanager
def increment(source: Table, target: Table) -> Iterator[Increment]:
    """Yield the `source` changes not yet applied to `target`, and update the checkpoint only if the block succeeds.

    The same changes may be replayed after a failure, so the block must be idempotent.
    """
    target.recover()
    changes = Increment(source, set(target.folder.lines(_SOURCE_FILES_MARKER)))
    yield changes
    target.folder.write_lines(_SOURCE_FILES_MARKER, sorted(changes.files))
