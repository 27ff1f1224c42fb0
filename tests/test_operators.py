"""Reusable operators and the semantics they pin down (all inputs made up)."""

import pytest
from pyspark.sql import functions as F

from povlens.functions.scalar import concat_label, extract_number, map_values, ratio, to_int
from povlens.operators.profile import exact_percentiles, summarize, table_shape
from povlens.operators.relational import (
    dedup_keep_first,
    drop_columns,
    filter_on_derived,
    lag_value,
    left_join,
    outer_merge,
    rename_columns,
    reorder_columns,
    running_sums,
    semi_join,
    sort_natural,
    sort_rows,
    top_k,
)
from povlens.operators.reshape import pivot_composite, pivot_mean, unpivot
from povlens.sources.io import MissingColumnsError


def test_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("b", None, None)], "k string, y1 double, y2 double")
    out = unpivot(df, ["k"], "name", "value")
    assert out.count() == 4 and out.where("value IS NULL").count() == 3


def test_pivot_mean_averages_and_drops_empty_rows(spark):
    rows = [("a", "x", 1.0), ("a", "x", 3.0), ("a", "y.z", None), ("b", "x", None), (None, "x", 5.0), ("c", "w", 9.0)]
    df = spark.createDataFrame(rows, "k string, label string, v double")
    out = pivot_mean(df, ["k"], "label", "v", {"x": "x", "y.z": "yz"})
    got = {r.k: (r.x, r.yz) for r in out.collect()}
    assert got == {"a": (2.0, None)}
    assert out.columns == ["k", "x", "yz"]
    discovered = pivot_mean(df, ["k"], "label", "v")
    assert discovered.columns == ["k", "w", "x"]


def test_pivot_composite_labels(spark):
    df = spark.createDataFrame([(1, "0-14", "female", 5.0), (1, "65+", "male", 7.0)], "k int, a string, g string, v double")
    out = pivot_composite(df, ["k"], ["a", "g"], "v", "pop", ["pop_0-14_female", "pop_65+_male"]).first()
    assert out["pop_0-14_female"] == 5.0 and out["pop_65+_male"] == 7.0


def test_to_int_truncates_and_rejects_null(spark):
    df = spark.createDataFrame([(2009.75,), (-1.9,), (3e9,)], "v double")
    assert [r[0] for r in df.select(to_int("v", "bigint")).collect()] == [2009, -1, 3000000000]
    nulls = spark.createDataFrame([(None,)], "v double")
    with pytest.raises(Exception):
        nulls.select(to_int("v", "int")).collect()


def test_scalar_helpers(spark):
    df = spark.createDataFrame([("decile10", "a", 4.0, 0.0), ("none", None, 1.0, 2.0)], "s string, t string, a double, b double")
    r = df.select(
        extract_number("s").alias("n"),
        map_values("t", {"a": "female"}).alias("m"),
        concat_label(F.lit("x_"), "t").alias("c"),
        ratio("a", "b").alias("q"),
    ).collect()
    assert (r[0].n, r[0].m, r[0].c, r[0].q) == (10, "female", "x_a", None)
    assert (r[1].n, r[1].m, r[1].c, r[1].q) == (None, None, None, 0.5)


def test_outer_merge_suffixes_right_clash(spark):
    edu = spark.createDataFrame([(2011, "A", 5.0)], "year int, c string, expenditure double")
    hea = spark.createDataFrame([(2011, "A", 8.0), (2012, "B", 1.0)], "year int, c string, expenditure double")
    out = outer_merge(edu, [("health", hea)], ["year", "c"])
    assert out.columns == ["year", "c", "expenditure", "expenditure_health"]
    assert {(r.year, r.c): (r.expenditure, r.expenditure_health) for r in out.collect()} == {
        (2011, "A"): (5.0, 8.0),
        (2012, "B"): (None, 1.0),
    }


def test_outer_merge_equals_a_chain_of_joins_in_one_shuffle(spark):
    frame = lambda rows, col: spark.createDataFrame(rows, f"k string, {col} int")
    a, b = frame([("x", 1), ("x", 2), (None, 3)], "a"), frame([("x", 4), ("y", None), (None, 5), (None, 5)], "b")
    c = frame([("x", 6), ("x", 7), ("z", 8)], "c")
    merged = outer_merge(a, [("b", b), ("c", c)], ["k"])
    chain = a.join(b, "k", "full").join(c, "k", "full")
    assert sorted(merged.collect(), key=str) == sorted(chain.collect(), key=str)
    assert merged._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    merged.collect()
    assert merged._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange") == 1


def test_joins_and_null_keys(spark):
    facts = spark.createDataFrame([("A", 1), ("A", 2), (None, 3), ("Z", 4)], "k string, v int")
    dims = spark.createDataFrame([("A", "x"), (None, "n")], "k string, name string")
    assert semi_join(facts, dims, ["k"]).count() == 2
    assert semi_join(facts, dims, ["k"], null_safe=True).count() == 3
    plain = {r.v: r.name for r in left_join(facts, dims, ["k"]).collect()}
    assert plain == {1: "x", 2: "x", 3: None, 4: None}
    safe = {r.v: r.name for r in left_join(facts, dims, ["k"], null_safe=True).collect()}
    assert safe[3] == "n"


def test_dedup_keeps_first_in_order(spark):
    rows = [("R1", "Name B", 5), ("R1", "Name A", 2), ("R2", None, 1), ("R2", "later", 9), (None, "n", 0)]
    df = spark.createDataFrame(rows, "code string, name string, pos int")
    out = {r.code: r.name for r in dedup_keep_first(df, ["code"], F.col("pos")).collect()}
    assert out == {"R1": "Name A", "R2": None, None: "n"}


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert reorder_columns(df, ["c", "a"]).columns == ["c", "a", "b"]
    assert rename_columns(df, {"a": "x", "missing": "y"}).columns == ["x", "b", "c"]
    with pytest.raises(MissingColumnsError):
        drop_columns(df, ["missing"])
    assert filter_on_derived(df, "s", F.col("a") + F.col("b"), F.col("s") > 2).count() == 1


def test_sorting_puts_nulls_last_and_numbers_naturally(spark):
    df = spark.createDataFrame([(None,), (2,), (1,)], "v int")
    assert [r.v for r in sort_rows(df, ["v"]).collect()] == [1, 2, None]
    assert [r.v for r in sort_rows(df, ["v"], descending=True).collect()] == [2, 1, None]
    names = spark.createDataFrame([("decile10",), ("decile2",), ("decile1",)], "name string")
    assert [r.name for r in sort_natural(names, "name").collect()] == ["decile1", "decile2", "decile10"]


def test_top_k_breaks_ties(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", 9.0), ("d", None)], "k string, v double")
    assert [r.k for r in top_k(df, "v", 3, ["k"]).collect()] == ["c", "a", "b"]


def test_lag_spans_gaps(spark):
    df = spark.createDataFrame([("A", 2010, 7.0), ("A", 2015, 11.0), ("B", 2011, 9.0)], "c string, y int, v double")
    out = {(r.c, r.y): r.prev_v for r in lag_value(df, "v", ["c"], ["y"]).collect()}
    assert out == {("A", 2010): None, ("A", 2015): 7.0, ("B", 2011): None}


def test_lag_spreads_a_large_group_over_tasks(spark):
    rows = [("hot" if i % 5 else f"c{i % 3}", i * 7 % 2003, None if i % 11 == 0 else float(i)) for i in range(2000)] + [(None, 1, 1.0), (None, 2, 2.0)]
    df = spark.createDataFrame(rows, "c string, y int, v double").repartition(5)
    # Keeps small ranges apart, as large ones are.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lagged = lag_value(df, "v", ["c"], ["y"])
        ranges = df.repartitionByRange("c", "y").where("c = 'hot'").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    before, expected = {}, set()
    for c, y, v in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        expected.add((c, y, v, before.get(c)))
        before[c] = v
    assert {tuple(r) for r in lagged.collect()} == expected and ranges > 1


def test_running_sums_go_on_from_task_to_task(spark):
    rows = [("hot" if i % 5 else "cold", i * 7 % 2003, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "c string, y int, v long").repartition(5)
    # Keeps small ranges apart, as large ones are.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        summed = running_sums(df, ["c"], ["y"], ["v"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    total, expected = {}, set()
    for c, y, v in sorted(rows):
        total[c] = total.get(c, 0) + v
        expected.add((c, y, v, total[c]))
    assert {tuple(r) for r in summed.collect()} == expected


def test_summarize_exact_quantiles_and_nulls(spark):
    df = spark.createDataFrame([(v, "t", None) for v in (1, 2, 4, 10, 11, 30, 31)], "n int, s string, e double")
    p = {r.column_name: r for r in summarize(df).collect()}
    assert (p["n"].q25, p["n"].q50, p["n"].q75) == (3.0, 10.0, 20.5)
    assert (p["n"]["min"], p["n"]["max"], p["n"].approx_unique, p["n"]["count"]) == ("1", "31", 7, 7)
    assert p["s"].avg is None and p["s"]["min"] == "t" and p["s"].null_percentage == 0.0
    assert p["e"].null_percentage == 100.0 and p["e"].std is None and p["e"].approx_unique == 0
    empty = summarize(df.limit(0))
    assert empty.count() == 3 and {r["count"] for r in empty.collect()} == {0}
    one = {r.column_name: r for r in summarize(df.limit(1)).collect()}
    assert one["n"].std is None
    assert [tuple(r) for r in table_shape(df).collect()] == [(7, 3)]


def test_exact_percentiles_match_percentile(spark):
    import random

    rng = random.Random(5)
    rows = [
        (g, h, rng.choice([None, rng.random() * 100, float(rng.randint(0, 5))]))
        for g in ("a", "b", None, "c")
        for h in range(3)
        for _ in range(rng.randint(1, 60))
    ] + [("d", 0, None)]
    df = spark.createDataFrame(rows, "g string, h int, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    for keys in (["g"], ["g", "h"]):
        def order(r):
            return tuple((x is None, x if x is not None else 0) for x in r[: len(keys)])

        got = sorted((tuple(r) for r in exact_percentiles(df, keys, "v", probs).collect()), key=order)
        want = df.where("v IS NOT NULL").groupBy(*keys).agg(*[F.percentile("v", p) for p in probs])
        assert len(got) == want.count()
        for g_row, w_row in zip(got, sorted((tuple(r) for r in want.collect()), key=order)):
            assert g_row[: len(keys)] == w_row[: len(keys)]
            assert g_row[len(keys):] == pytest.approx(w_row[len(keys):], rel=1e-12, abs=1e-12)


def test_summarize_quartiles_match(spark):
    df = spark.createDataFrame([(float(v), None) for v in (1, 2, 4, 10, 11, 30, 31)], "n double, e double")
    p = {r.column_name: r for r in summarize(df).collect()}
    assert (p["n"].q25, p["n"].q50, p["n"].q75) == (3.0, 10.0, 20.5)
    assert p["e"].q50 is None


def test_exact_percentiles_of_repeated_values(spark):
    df = spark.range(0, 3000).select((F.col("id") % 7).alias("g"), ((F.col("id") * 37) % 101).cast("double").alias("v"))
    got = sorted(tuple(r) for r in exact_percentiles(df, ["g"], "v", [0.5, 0.9]).collect())
    want = sorted(tuple(r) for r in df.groupBy("g").agg(F.percentile("v", 0.5), F.percentile("v", 0.9)).collect())
    assert got == want


@pytest.mark.parametrize("descending", [True, False])
def test_rank_within_groups_matches_window(spark, descending):
    import random

    from pyspark.sql import Window

    from povlens.operators.relational import rank_within_groups

    rng = random.Random(9)
    rows = [(g, y, i, rng.choice([None, float(rng.randint(0, 20))])) for g in ("a", "b", None) for y in (1, 2) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, y int, id int, v double")
    got = rank_within_groups(df, ["g", "y"], "v", descending=descending)
    w = Window.partitionBy("g", "y")
    order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
    want = df.withColumns({"rank": F.rank().over(w.orderBy(order)), "group_rows": F.count(F.lit(1)).over(w)})
    key = ["id", "g", "y"]
    a = {(r.id, r.g, r.y): (r["rank"], r.group_rows) for r in got.collect()}
    b = {(r.id, r.g, r.y): (r["rank"], r.group_rows) for r in want.select(*key, "rank", "group_rows").collect()}
    assert a == b
