import hashlib
import math
import random

import numpy as np
import pytest

from povlens.llm import vector_codes
from povlens.llm.vector_codes import compress_vectors

KIND = "vec_id long, embedding array<double>, label string, code int, vector string"


def plain(rows, parts, entries, rounds):
    """The same codes, one number at a time."""
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    size = len(kept[0][1]) // parts
    cut = lambda v: [v[k * size : (k + 1) * size] for k in range(parts)]
    books = [[cut(v)[k] for _, v, _ in kept[:entries]] for k in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    best = lambda book, part: min(range(len(book)), key=lambda e: (apart(book[e], part), e))
    for _ in range(rounds):
        for k, book in enumerate(books):
            groups = {}
            for _, v, _ in kept:
                groups.setdefault(best(book, cut(v)[k]), []).append(cut(v)[k])
            for e, own in groups.items():
                book[e] = [sum(xs) // len(own) for xs in zip(*own, strict=True)]
    coded = []
    for i, v, label in kept:
        codes = [best(book, part) for book, part in zip(books, cut(v), strict=True)]
        coded.append((i, label, "".join(f"{c:02x}" for c in codes), sum(apart(b[c], p) for b, c, p in zip(books, codes, cut(v), strict=True))))
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    total = lambda label: sum(e for _, other, _, e in coded if other == label)
    return [(i, code, error, total(label), digest) for i, label, code, error in coded]


@pytest.mark.parametrize("spread", [1.0, 5000.0])
def test_codes_equal_plain_integers(spark, spread):
    draw = random.Random(4)
    rows = [(i, [draw.gauss(0, spread) for _ in range(8)], draw.choice(["a", "b", None])) for i in range(120)]
    rows += [rows[3], rows[3], (None, rows[5][1], "a"), (200, None, "a"), (201, [], None), (202, [1.0] * 7 + [None], "b")]
    rows += [(-5, [1.0] * 7 + [math.nan], "b"), (-6, [math.inf] + [1.0] * 7, "b"), (204, [0.0] * 8, None)]
    vectors = spark.createDataFrame([(*r, 1, "x") for r in rows], KIND).repartition(3)
    found = compress_vectors(vectors, parts=4, entries=9)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain(rows, 4, 9, 2), key=str)


def test_products_are_exact_beyond_the_precision_of_doubles():
    draw = np.random.default_rng(1)
    a, b = (draw.integers(-vector_codes.LARGEST * 4, vector_codes.LARGEST * 4, (5, 300)) for _ in range(2))
    expected = [[sum(int(x) * int(y) for x, y in zip(r, s, strict=True)) for s in b] for r in a]
    assert vector_codes.exact_products(a, b).tolist() == expected


def test_vectors_of_another_length_are_dropped_and_empty_tables_stay_empty(spark):
    rows = [(1, [0.5] * 4, None, 0, ""), (2, [0.5] * 8, None, 0, ""), (3, [0.25] * 4, None, 0, "")]
    vectors = spark.createDataFrame(rows, KIND)
    assert {r["vec_id"] for r in compress_vectors(vectors, parts=2).collect()} == {1, 3}
    assert compress_vectors(vectors.limit(0)).collect() == []
    assert compress_vectors(vectors.where("vec_id = 1").selectExpr("vec_id", "cast(null as array<float>) embedding", "label")).collect() == []
