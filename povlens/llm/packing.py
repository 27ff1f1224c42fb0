"""Packing tokenised documents into sequences of fixed capacity.

The plan is made from a table of lengths and how often each occurs, which has at
most `capacity` rows however many documents there are. Pieces of equal length are
interchangeable, so the plan speaks of the first, second, ... piece of a length,
and Spark numbers the pieces to find each one's place.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from povlens.llm.rows import stored, texts_of
from povlens.llm.shingles import pieces as parts_of
from povlens.llm.units import Recent

# A slot (length, nth, many, sequence, offset) puts the pieces nth, nth + 1, ... of
# a length into as many consecutive sequences, at the same offset in each.
Slot = tuple[int, int, int, int, int]

# Letters that are one code point in any form, and signs.
_LETTERS = "".join(c for c in map(chr, range(65, 256)) if c.isalpha() and c not in "ªµº")
_SIGNS = "".join(c for c in map(chr, range(33, 65)) if not c.isdigit() and c != "'")
_PLAIN = f"^[{_LETTERS}]+[{re.escape(_SIGNS)}]*$"
# Letters in lower case, or signs.
_WORD = re.compile(f"[{_LETTERS.lower()}]+|[{re.escape(_SIGNS)}]+")

# Bytes of text that are encoded at once, and about how many strings a worker remembers.
ENCODED_BYTES = 1 << 23
REMEMBERED = 200_000


class _Plan:
    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = Counter({length: n for length, n in counts.items() if n})
        self.sizes = sorted(self.left)
        self.used: Counter = Counter()
        self.slots: list[Slot] = []
        self.sequences = 0

    def place(self, length: int, many: int, sequence: int, offset: int) -> None:
        self.slots.append((length, self.used[length], many, sequence, offset))
        self.used[length] += many
        self.left[length] -= many
        if not self.left[length]:
            del self.sizes[bisect_left(self.sizes, length)]

    def open(self, many: int) -> int:
        self.sequences += many
        return self.sequences - many

    def reduce(self) -> None:
        """Fixes sets of pieces that dominate every other set with the same longest piece.

        A set dominates another if the other's pieces can be exchanged for its
        own without needing more room elsewhere. That is certain for a piece when
        nothing fits beside it, when one other fills the sequence exactly, or when
        only one other fits at all and the longest such is taken.
        """
        for length in sorted(self.left, reverse=True):
            while n := self.left[length]:
                room = self.capacity - length
                others = [size for size in self.sizes[:3] for _ in range(min(2, self.left[size] - (size == length)))]
                if not others or others[0] > room:
                    self.place(length, n, self.open(n), 0)
                    continue
                if self.left[room] > (room == length):
                    partner = room
                elif len(others) == 1 or others[0] + others[1] > room:
                    k = bisect_right(self.sizes, room) - 1
                    partner = self.sizes[k - (self.sizes[k] == length and n == 1)]
                else:
                    break
                many = n // 2 if partner == length else min(n, self.left[partner])
                first = self.open(many)
                self.place(length, many, first, 0)
                self.place(partner, many, first, length)

    def best_fit(self) -> None:
        """Longest pieces first, each into the open sequence that it leaves fullest."""
        opened: dict[int, list[tuple[int, int]]] = {}  # by room left: runs (first sequence, many)
        rooms: list[int] = []
        for length in sorted(self.sizes, reverse=True):
            while n := self.left[length]:
                k = bisect_left(rooms, length)
                if k < len(rooms):
                    room = rooms[k]
                    first, many = opened[room].pop()
                    if not opened[room]:
                        del opened[room], rooms[k]
                else:
                    room = self.capacity
                    many = -(-n // (room // length))
                    first = self.open(many)
                each = min(room // length, n)
                full = min(many, n // each)
                for layer in range(each):
                    self.place(length, full, first, self.capacity - room + layer * length)
                for still, run in ((room - each * length, (first, full)), (room, (first + full, many - full))):
                    if still and run[1]:
                        if still not in opened:
                            insort(rooms, still)
                        opened.setdefault(still, []).append(run)


def plan_packing(counts: dict[int, int], capacity: int) -> list[Slot]:
    """Slots for `counts` pieces of each length: dominating sets first, best fit for the rest."""
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    plan = _Plan(counts, capacity)
    plan.reduce()
    plan.best_fit()
    return plan.slots


@lru_cache(maxsize=4)
def _encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """A function from strings without white space to their ids; one for each worker and file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    recent = Recent(REMEMBERED)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
    ends_word[[i for token, i in tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True

    def compute(parts: list[str]) -> list[bytes]:
        # Words are encoded many at a time and told apart by the tokens that end a word.
        found = {}
        for words in batched(filter(_WORD.fullmatch, parts), 1000):
            ids = np.array(tokenizer.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
            ends = (4 * np.flatnonzero(ends_word[ids]) + 4).tolist()
            if len(ends) == len(words):
                data = ids.tobytes()
                found.update((word, data[start:end]) for word, start, end in zip(words, [0, *ends], ends))
        rest = [part for part in parts if part not in found]
        each = tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        found.update((part, np.array(x.ids, "<u4").tobytes()) for part, x in zip(rest, each, strict=True))
        return [found[part] for part in parts]

    return lambda strings: list(map(recent.values(set(strings), compute).__getitem__, strings))


def _string_ids(strings: pa.Array, tokenizer_path: str) -> pa.Array:
    """The ids of each string. A word of plain letters and the signs after it are encoded apart, so few words are new."""
    plain = pc.match_substring_regex(strings, _PLAIN)
    words = pc.if_else(plain, pc.utf8_lower(pc.utf8_rtrim(strings, _SIGNS)), strings)
    signs = pc.if_else(plain, pc.utf8_ltrim(strings, _LETTERS), "")
    parts = pa.concat_arrays([words, signs]).dictionary_encode()
    ids = pa.array(_encoder(tokenizer_path)(parts.dictionary.to_pylist()), pa.large_binary())
    _, offsets, data = ids.take(pa.array(parts.indices.to_numpy().reshape(2, -1).T.ravel())).buffers()
    # Every second border lies between strings.
    borders = np.frombuffer(offsets, np.int64)[: 2 * len(strings) + 1 : 2].copy()
    return pa.Array.from_buffers(pa.large_binary(), len(strings), [None, pa.py_buffer(borders), data])


def token_ids(texts: pa.Array, tokenizer_path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, each text's followed by `end_id`, and where each text ends.

    The tokenizer drops white space and merges nothing across it, so the distinct strings between
    white space are encoded once and their ids put in the places where they stand.
    """
    split = pc.ascii_split_whitespace(texts)
    strings = split.flatten().dictionary_encode()
    end = pa.array([np.array([end_id], "<u4").tobytes()], pa.large_binary())
    ids = pa.concat_arrays([_string_ids(strings.dictionary, tokenizer_path), end])
    ends = np.cumsum(np.asarray(pc.list_value_length(split)), dtype=np.int64)
    # The last of `ids` stands after each text. Taken in order, they lie one after the other.
    placed = ids.take(pa.array(np.insert(strings.indices.to_numpy(), ends, len(ids) - 1)))
    _, offsets, data = placed.buffers()
    stops = np.frombuffer(offsets, np.int64)[ends + np.arange(1, len(ends) + 1)] // 4
    return np.frombuffer(data, "<u4")[: stops[-1]], stops


def token_pieces(texts: DataFrame, tokenizer_path: str, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """Pieces of at most `capacity` tokens, numbered within their task and length (`task`, `nth`)."""
    kind = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long, ids binary"
    fields = [(name, {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[of]) for name, of in map(str.split, kind.split(", "))]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen: Counter = Counter()
        for batch in batches:
            for first, part in parts_of(batch["text"], ENCODED_BYTES):
                ids, stops = token_ids(part, tokenizer_path, end_id)
                rows, begin = [], 0
                for doc_id, stop in zip(batch["doc_id"].slice(first, len(part)).to_pylist(), stops.tolist(), strict=True):
                    for piece, at in enumerate(range(begin, stop, capacity)):
                        own = ids[at : min(at + capacity, stop)]
                        n = len(own)
                        rows.append((doc_id, piece, at - begin, n, zlib.crc32(own), task, seen[n], own.tobytes() if keep_ids else None))
                        seen[n] += 1
                    begin = stop
                columns = [pa.array(column, of) for column, (_, of) in zip(zip(*rows, strict=True), fields, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, [name for name, _ in fields])
        # The worker lives on and serves other jobs, which need the memory.
        _encoder.cache_clear()
        pa.default_memory_pool().release_unused()

    return texts.mapInArrow(pieces, kind)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 1,
    keep_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Places every document, as token ids followed by `end_id`, in sequences of `capacity` tokens.

    Only documents longer than a sequence are cut. One row per piece: doc_id,
    piece, start (the document's tokens before it), length, ids_crc32,
    sequence_id and offset; with `keep_ids` also ids, little-endian unsigned
    32-bit integers. NULL and empty texts are a lone `end_id`, repeated rows are
    packed each for itself, other columns are left out, and an empty table gives
    an empty result. The pieces are written to the checkpoint folder once, as
    their numbering must outlive a lost executor.
    """
    pieces = stored(token_pieces(texts_of(documents, id_col, text_col), tokenizer_path, capacity, end_id, keep_ids))
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = np.array(sorted(plan_packing(counts, capacity)), "int64").reshape(-1, 5)
    # Slots in order of length and first piece; 44 bits hold the number of a piece.
    starts = (slots[:, 0] << 44) + slots[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, (length.to_numpy() << 44) + nth.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": slots[at, 3] + nth.to_numpy() - slots[at, 1], "offset": slots[at, 4]})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    numbered = pieces.join(stored(bases), ["length", "task"]).withColumn("place", placed("length", F.col("base") + F.col("nth")))
    kept = ["doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"]
    return numbered.select(*kept, *["ids"] * keep_ids)
