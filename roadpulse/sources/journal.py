"""A commit log of numbered JSON files that gives changes from concurrent writers a total order."""

import json
from bisect import bisect_left

from roadpulse.sources.files import Folder


class Journal:
    """An append-only log of immutable entries with consecutive sequence numbers starting at 1."""

    def __init__(self, folder: Folder, name: str):
        self._folder, self._name = folder, name

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if empty. Exponential search avoids listing every entry."""

        def is_missing(seq_num: int) -> bool:
            return not self._folder.has(self._file(seq_num))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def read(self, seq_num: int) -> dict:
        """Read the entry with the given sequence number."""
        return json.loads(self._folder.read_text(self._file(seq_num)))

    def try_add(self, seq_num: int, entry: dict) -> bool:
        """Try to commit ``entry`` at ``seq_num``. Return False if another writer committed that number first."""
        try:
            self._folder.claim(self._file(seq_num), json.dumps(entry))
        except FileExistsError:
            return False
        return True

    def _file(self, seq_num: int) -> str:
        return f"{self._name}/{seq_num:010d}.json"
