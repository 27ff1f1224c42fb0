"""Sets of hashed word sequences, computed for whole Arrow batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = np.uint64(0x9E3779B97F4A7C13)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SLICE = 1 << 17
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def _words(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the words in some bytes; a word also starts where `breaks` is true."""
    visible = ~_SPACE[data]
    after = np.concatenate([[True], ~visible[:-1]]) | breaks
    starts = np.flatnonzero(visible & after)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    # Every byte is mixed with its place in the word. A plain polynomial modulo 2**64 would give
    # some long words of two letters the same hash.
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    values = mix(_VALUES[data] + place.astype(np.uint64) * _STEP)
    values[~visible] = 0
    return starts, mix(np.add.reduceat(values, starts))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Index of the text and hash of each word, A-Z in lower case, split at ASCII white space."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    found, at = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))], 0
    while at < len(data):
        end = min(at + _SLICE, len(data))
        while end < len(data) and not _SPACE[data[end]]:  # a slice ends between words
            stop = np.flatnonzero(_SPACE[data[end : end + _SLICE]])
            end += int(stop[0]) if len(stop) else min(_SLICE, len(data) - end)
        starts, hashes = _words(data[at:end], breaks[at:end])
        found.append((starts + at, hashes))
        at = end
    starts, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
    return np.searchsorted(offsets, starts, side="right") - 1, hashes


def shingle_sets(texts: pa.Array, words: int = 5, last: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Index of the text and hash of each distinct shingle, in order of text and hash.

    A text with fewer words has its whole sequence as one shingle, a text without
    words has none. Shingles in the sorted array `last` come after a text's others.
    """
    of, hashes = word_hashes(texts)
    n = np.bincount(of, minlength=len(texts))
    ends = np.arange(len(of)) + words - 1
    whole = np.zeros(len(of), bool)
    whole[: len(of) - words + 1] = of[: max(len(of) - words + 1, 0)] == of[words - 1 :] if len(of) >= words else False
    first = np.flatnonzero(np.diff(of, prepend=-1))
    short = first[n[of[first]] < words]
    at = np.sort(np.concatenate([np.flatnonzero(whole), short]))
    size = np.minimum(n[of[at]], words)
    shingles = size.astype(np.uint64)
    for k in range(words):
        more = k < size
        shingles[more] = mix(shingles[more] * _STEP + hashes[at[more] + k])
    of = of[at]
    late = np.zeros(len(of), bool)
    if last is not None and len(last):
        late = last[np.minimum(np.searchsorted(last, shingles), len(last) - 1)] == shingles
    order = np.lexsort((shingles, late, of))
    of, shingles = of[order], shingles[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (shingles[1:] != shingles[:-1])
    return of[new], shingles[new]


def hashed_sets(texts: pa.Array, words: int, last: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, sizes and identities of the texts' sets, and the shingles of them all."""
    of, values = shingle_sets(texts, words, last)
    n = np.bincount(of, minlength=len(texts))
    starts = np.cumsum(n) - n
    # Sets count as equal if their sizes and the sums of their mixed shingles are.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)))])
    set_id = mix(sums[starts + n] - sums[starts] + n.astype(np.uint64)).view(np.int64)
    return starts, n, set_id, values


def pieces(texts: pa.Array, most: int = 1 << 19) -> Iterator[tuple[int, pa.Array]]:
    """The array in parts of at most about `most` bytes, with their positions; a longer text stands alone."""
    sizes = np.cumsum(np.asarray(pc.binary_length(texts)))
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(sizes, most + (sizes[at - 1] if at else 0), side="right")))
        yield at, texts.slice(at, end - at)
        at = end
