"""A journal of sequentially numbered entries that persists job progress across restarts."""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from martflow.files import Folder


@dataclass(frozen=True)
class Journal:
    """An append-only log with one JSON file per entry. Concurrent writers are not supported."""

    folder: Folder

    def __len__(self) -> int:
        # Indexes are contiguous, so exponential search finds the end without a directory listing.
        upper_bound = 1
        while self._has(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda i: not self._has(i),
        )

    def append(self, entry: Any) -> None:
        self.folder.write_note(_file_name(len(self)), entry)

    def note(self, index: int) -> Any:
        """Return the entry at the given zero-based index."""
        return self.folder.read_note(_file_name(index))

    def last(self) -> Any:
        """Return the latest entry, or None if the journal is empty."""
        length = len(self)
        return self.note(length - 1) if length else None

    def _has(self, index: int) -> bool:
        return self.folder.has(_file_name(index))


def _file_name(index: int) -> str:
    return f"{index:010d}.json"
