"""What pieces of text were turned into, remembered up to a number of bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import TypeVar

# bytes that one entry takes beside its two contents; longer keys are hardly ever met again
ENTRY_BYTES, LONGEST_KEY = 180, 100

Key = TypeVar("Key", str, bytes)


class Remembered:
    """A table from pieces of text to bytes that forgets what was not used for longest.

    Entries stand in a newer and an older half. What is used moves to the newer one; when that
    has ``most_bytes`` of entries it becomes the older one, and the older one goes. Long keys stay
    only until the next call.
    """

    def __init__(self, most_bytes: int = 24_000_000):
        self.most_bytes = most_bytes
        self.newer: dict[Key, bytes] = {}
        self.older: dict[Key, bytes] = {}
        self.size = 0
        self.passing: list[Key] = []

    def holding(self, keys: Iterable[Key], make: Callable[[list[Key]], Iterable[bytes]]) -> dict[Key, bytes]:
        """A table with every one of ``keys``; ``make`` gives the values of those not known."""
        for key in self.passing:
            self.newer.pop(key, None)
        if self.size > self.most_bytes:
            self.older, self.newer, self.size = self.newer, {}, 0
        missing = [key for key in keys if key not in self.newer]
        found = {key: self.older[key] for key in missing if key in self.older}
        new = [key for key in missing if key not in found] if found else missing
        found.update(zip(new, make(new)))
        self.newer.update(found)
        self.passing = [key for key in new if len(key) > LONGEST_KEY]
        self.size += (ENTRY_BYTES * len(found) + sum(map(len, found)) + sum(map(len, found.values()))
                      - sum(len(key) + len(found[key]) for key in self.passing))
        return self.newer
