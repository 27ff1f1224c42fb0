"""Cutting texts where no token can cross, so that repeated stretches are encoded once.

The tokenizers used here split a text into words, numbers, signs and white space
before they merge anything, and a space opens a new stretch whenever a visible
character stands before it. A text may be cut there, and the tokens of the
parts, put together, are the tokens of the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from povlens.llm.rows import by_size

_CUT = re.compile(r"(?<=\S)(?= )")
_UNSAFE = re.compile(r"\s ")

UNITS_KEPT = 200_000
BATCH_CHARS = 1_000_000


def cut(text: str) -> tuple[str, list[str]]:
    """The start of a text and its further units, each without the space that opens it."""
    if _UNSAFE.search(text):
        start, *units = _CUT.split(text)
        return start, [unit[1:] for unit in units]
    start, *units = text.split(" ")
    return start, units


class Recent:
    """Remembers the values of strings used lately, at most about twice `kept` and one batch.

    When the memory is full a new one begins, and strings that are used again move over
    from the one before. So frequent strings are computed once.
    """

    def __init__(self, kept: int = UNITS_KEPT):
        self.kept = kept
        self.known: dict = {}
        self.older: dict = {}

    def values(self, wanted: set[str], compute: Callable[[list[str]], Iterable]) -> dict:
        """A dictionary with the values of all `wanted` strings; `compute` gets the new ones, in batches."""
        if len(self.known) > self.kept:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        missing = wanted.difference(known)
        known.update({text: older[text] for text in missing if text in older})
        for some in by_size(missing.difference(known), BATCH_CHARS):
            known.update(zip(some, compute(some), strict=True))
        return known


class UnitEncoder:
    """Gives each text the values of its units, from a memory of bounded size.

    `encode` takes a list of strings and returns one value for each. It gets only
    units not seen lately, in batches of about `BATCH_CHARS` characters.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], kept: int = UNITS_KEPT):
        self.encode = encode
        self.recent = Recent(kept)

    def __call__(self, texts: Iterable[str]) -> Iterable[list]:
        for batch in by_size(texts, BATCH_CHARS):
            parts = [cut(text) for text in batch]
            wanted = set().union(*(units for _, units in parts))
            known = self.recent.values(wanted, lambda some: self.encode([" " + unit for unit in some]))
            starts = self.encode([start for start, _ in parts])
            for start, (_, units) in zip(starts, parts, strict=True):
                yield [start, *map(known.__getitem__, units)]
