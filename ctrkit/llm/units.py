"""Tokenizing whole texts through a cache of their whitespace-led units.

A unit is a run of other characters with the white space before it. Word-level
pre-tokenizers never let a piece run from a character into the white space
after it, so a text's tokens are those of its units in turn, and a unit met
before need not be tokenized again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np

_SPACE = "\t-\r \x85\xa0  -     　"
UNIT = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_PROBE = "It's  a test,\n\nisn't it?\t 12 cafés   naïve　漢字 x\n y  "


CACHE_BYTES = 64 << 20
ENTRY_BYTES = 200  # what an entry takes besides its characters and ids, about
LONG_UNIT = 100  # characters, from which a unit is not remembered
CHARACTERS_AT_ONCE = 1 << 20


class UnitCache:
    """Packed 32-bit ids of units, encoded on first use.

    Entries live in two generations. When the newer one has taken half of the
    allowed bytes, it replaces the older one, so memory is bounded and frequent
    units stay. Long texts are split and encoded part by part.
    """

    def __init__(self, encode_many: Callable[[list[str]], list[list[int]]], allowed: int = CACHE_BYTES):
        self.encode_many, self.allowed = encode_many, allowed
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.taken = 0

    def ids_of(self, texts: list[str | None]) -> list[np.ndarray]:
        """Each text's ids; null counts as empty."""
        found: list[list[bytes]] = [[] for _ in texts]
        waiting, size = [], 0
        for place, text in enumerate(texts):
            for units in _runs(text or ""):
                waiting.append((place, units))
                size += sum(map(len, units))
                if size >= CHARACTERS_AT_ONCE:
                    self._encode(waiting, found)
                    waiting, size = [], 0
        self._encode(waiting, found)
        return [np.frombuffer(b"".join(parts), np.uint32) for parts in found]

    def _encode(self, waiting: list[tuple[int, list[str]]], found: list[list[bytes]]) -> None:
        """Adds the ids of each run of units to its text's."""
        known, missing = {}, []
        for unit in set().union(*(units for _, units in waiting)):
            ids = self.new.get(unit)
            if ids is None:
                if unit in self.old:
                    ids = self._remember(unit, self.old[unit])
                else:
                    missing.append(unit)
                    continue
            known[unit] = ids
        for unit, ids in zip(missing, self.encode_many(missing), strict=True):
            known[unit] = self._remember(unit, np.array(ids, np.uint32).tobytes())
        for place, units in waiting:
            found[place].append(b"".join(map(known.__getitem__, units)))
        if self.taken > self.allowed // 2:
            self.old, self.new, self.taken = self.new, {}, 0

    def _remember(self, unit: str, ids: bytes) -> bytes:
        if len(unit) < LONG_UNIT:
            self.new[unit] = ids
            self.taken += ENTRY_BYTES + len(unit) + len(ids)
        return ids


def _runs(text: str) -> Iterator[list[str]]:
    """The text's units, in runs of bounded size."""
    if len(text) <= CHARACTERS_AT_ONCE:
        yield UNIT.findall(text)
    else:
        units = (found[0] for found in UNIT.finditer(text))
        while run := list(islice(units, CHARACTERS_AT_ONCE // 8)):
            yield run


def load_tokenizer(path: str):
    """A tokenizer file read in a worker; one thread each, as Spark fills the cores."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


_CACHES: dict[str, UnitCache] = {}


def tokenizer_cache(path: str) -> UnitCache:
    """The cache for a tokenizer file, one per worker process."""
    if path not in _CACHES:
        tokenizer = load_tokenizer(path)
        cache = UnitCache(lambda units: [
            found.ids for found in tokenizer.encode_batch_fast(units, add_special_tokens=False)])
        if cache.ids_of([_PROBE])[0].tolist() != tokenizer.encode(_PROBE, add_special_tokens=False).ids:
            raise ValueError(f"{path}: its pieces run across white space; encode whole texts")
        _CACHES[path] = cache
    return _CACHES[path]
