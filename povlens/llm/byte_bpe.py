"""Byte-level byte-pair encoding from a file of ranks, and decoding back to bytes."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from povlens.llm.rows import texts_of
from povlens.llm.units import UNITS_KEPT, UnitEncoder

# Contractions, words, numbers and signs with a space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece: the adjacent pair of lowest rank merges first, the leftmost among equals.

    A segment tree over the byte positions holds the rank of the pair that begins
    at each live token. Its root gives the next merge, and each merge changes
    three leaves, so a piece of n bytes takes O(n log n) steps however long it is.
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    none = len(ranks) * size << 1
    # A leaf holds rank * size + position: the smallest is the leftmost of the lowest rank.
    tree = [none] * (2 * size)
    for i in range(n - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for k in range(size - 1, 0, -1):
        left, right = tree[2 * k], tree[2 * k + 1]
        tree[k] = left if left < right else right

    ends = list(range(1, n + 1))
    before = list(range(-1, n))
    while tree[1] != none:
        i = tree[1] & (size - 1)
        gone = ends[i]
        end = ends[i] = ends[gone]
        h = before[i]
        rank = ranks.get(piece[i : ends[end]]) if end < n else None
        changed = [(gone, None), (i, rank)]
        if i:
            changed.append((h, ranks.get(piece[h:end])))
        before[end] = i
        for leaf, rank in changed:
            k = size + leaf
            low = none if rank is None else rank * size + leaf
            while tree[k] != low:
                tree[k] = low
                if k == 1:
                    break
                other = tree[k ^ 1]
                if other < low:
                    low = other
                k >>= 1
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : ends[i]]])
        i = ends[i]
    return ids


class ByteBpe:
    """Encodes texts to ids, as bytes of little-endian unsigned 32-bit integers, and decodes them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.pieces = regex.compile(pattern)
        self.merged = lru_cache(UNITS_KEPT)(lambda piece: np.array(merge(piece.encode(), ranks), "<u4").tobytes())
        self.units = UnitEncoder(lambda texts: (b"".join(map(self.merged, self.pieces.findall(text))) for text in texts))

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, pattern)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        return map(b"".join, self.units(texts))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=4)
def _encoder(path: str, pattern: str) -> ByteBpe:
    return ByteBpe.from_file(path, pattern)


def encode(text: Column, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The ids of a text column as binary (little-endian unsigned 32-bit); NULL encodes as empty."""

    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(_encoder(ranks_path, pattern).encode(batch.tolist())), dtype=object)

    ids.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(ids, "binary")(F.coalesce(text, F.lit("")))


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that a binary column of ids stands for; NULL decodes to NULL."""

    def raw(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            decoder = _encoder(ranks_path, SPLIT_PATTERN)
            yield pd.Series([None if x is None else decoder.decode(x) for x in batch], dtype=object)

    raw.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(raw, "binary")(ids)


def round_trip(documents: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes each text, decodes the ids again, and returns digests of both.

    One row per input row: doc_id, n_tokens, ids_sha256, decoded_sha256 and
    `exact`, which says whether the decoded bytes are the text's. NULL counts as
    empty and has no tokens. Other columns of the input are left out.
    """

    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bpe = _encoder(ranks_path, SPLIT_PATTERN)
            texts = batch.tolist()
            rows = []
            for text, ids in zip(texts, bpe.encode(texts), strict=True):
                raw = bpe.decode(ids)
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(raw).hexdigest(), raw == text.encode()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "exact"])

    digests.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    kind = "n_tokens long, ids_sha256 string, decoded_sha256 string, exact boolean"
    done = F.pandas_udf(digests, kind)(F.col("text"))
    return texts_of(documents, id_col, text_col).select("doc_id", done.alias("done")).select("doc_id", "done.*")
