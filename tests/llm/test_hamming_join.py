import random
import re

import numpy as np
import pyarrow as pa
import pytest

from povlens.llm import hamming_join, regions
from povlens.llm.hamming_join import near_duplicate_groups
from povlens.llm.shingles import word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, words=3, percent=85):
    """The same groups from comparing all pairs."""
    sets = []
    for _, text in rows:
        own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(own[i : i + words]) for i in range(max(len(own) - words + 1, min(len(own), 1)))})
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: [d for (d, _), h in zip(rows, group, strict=True) if h == g and d is not None] for g in set(group)}
    low = {g: min(own, default=None) for g, own in ids.items()}
    return [(d, len(s), low[g], None if d is None or low[g] is None else d == low[g]) for (d, _), s, g in zip(rows, sets, group, strict=True)]


@pytest.mark.parametrize("block", [7, 512])
def test_groups_equal_comparing_all_pairs(odd, spark, monkeypatch, block):
    monkeypatch.setattr(regions, "BLOCK_ROWS", block)
    draw = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    bases = [draw.choices(words, k=draw.randrange(1, 150)) for _ in range(15)]
    shared = draw.choices(words, k=40)
    rows = [(r["doc_id"], r["text"]) for r in odd.collect()]
    for i in range(300):
        own = list(draw.choice(bases)) if i % 4 else draw.choices(words, k=40) + shared
        for _ in range(draw.randrange(7)):
            own[draw.randrange(len(own))] = draw.choice(words)
        rows.append((draw.randrange(20, 10**6), " ".join(own)))
    documents = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, set_id int, version string").repartition(3)
    found = near_duplicate_groups(documents)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain(rows), key=str)


def test_signatures_within_the_distance_share_a_key():
    draw = np.random.default_rng(3)
    signs = draw.integers(0, 1 << 16, (2000, hamming_join.SIGNS), dtype=np.uint16)
    other = signs.copy()
    for row in other:
        row[draw.choice(hamming_join.SIGNS, hamming_join.MOST_ERRORS, replace=False)] ^= np.uint16(1)
    assert (hamming_join.chunk_keys(signs) == hamming_join.chunk_keys(other)).any(1).all()


def test_long_words_of_two_letters_differ():
    word, other = "a", "b"
    for _ in range(12):
        word, other = word + other, other + word
    of, hashes = word_hashes(pa.array([word, other, f" {word.upper()}\n{other}"]))
    assert of.tolist() == [0, 1, 2, 2]
    assert hashes[0] != hashes[1] and hashes[2:].tolist() == hashes[:2].tolist()


def test_empty_table(odd):
    assert near_duplicate_groups(odd.limit(0)).collect() == []
