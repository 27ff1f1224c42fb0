import hashlib
import random
import re
from collections import Counter
from math import floor, log
from zlib import crc32

import numpy as np

from povlens.llm import target_sampling
from povlens.llm.target_sampling import PlaneSum, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain(documents, target, percent, least_words, seed, buckets):
    """The same draw from sums over the features of each document."""
    at = lambda feature: crc32(feature.encode()) % buckets
    corpus, wanted = (Counter(at(f) for text in texts for f in features(text)[1]) for texts in ([t for _, t in documents], target))
    every_s, every_t = corpus.total() + buckets, wanted.total() + buckets
    gain = lambda b: floor(1000 * log((wanted[b] + 1) * every_s / ((corpus[b] + 1) * every_t)))
    rows = []
    for doc_id, text in documents:
        words, own = features(text)
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(at(f)) for f in own)
        rows.append((doc_id, len(own), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), len(words) >= least_words))
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = [(*r[:4], rank + 1) for rank, r in enumerate(able[: percent * len(able) // 100])]
    return drawn + [(*r[:4], None) for r in [*able[len(drawn) :], *(r for r in rows if not r[4])]]


def test_draw_equals_sums_over_features(odd, spark, monkeypatch):
    monkeypatch.setattr(target_sampling, "_SLICE", 50)
    draw = random.Random(5)
    words = ["Wort", "été", "x1", "the", "THE", "of\x1cof", "a-b", "中文", "\x85"]
    rows = [(r["doc_id"], r["text"]) for r in odd.collect()] + [(100 + i, " ".join(draw.choices(words, k=draw.randrange(60)))) for i in range(200)]
    target = ["the été", None, "", "x1 x1 x1 the Wort"]
    documents = spark.createDataFrame([(*r, 0, 1.5) for r in rows], "doc_id long, text string, rank int, score double").repartition(3)
    found = resample(documents, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, buckets=101)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain(rows, target, 30, 20, 42, 101), key=str)


def test_bit_planes_sum_exactly():
    draw = np.random.default_rng(2)
    for most in (0, 1, 3, 70_000):
        numbers, counts = draw.integers(-9000, 9000, 777), draw.integers(0, most + 1, 777)
        assert PlaneSum(numbers)(counts) == int(numbers @ counts)


def test_documents_like_the_target_are_drawn(spark):
    rows = [(i, " ".join(f"{'good' if i % 10 == 0 else 'plain'}{(i + k) % 50}" for k in range(30))) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    drawn = resample(documents, documents.where("doc_id % 20 = 0")).where("rank is not null").collect()
    assert sorted(r["rank"] for r in drawn) == list(range(1, 21)) and all(r["doc_id"] % 10 == 0 for r in drawn)


def test_empty_tables(odd):
    assert resample(odd.limit(0), odd).collect() == []
    assert resample(odd, odd.limit(0)).count() == odd.count()
