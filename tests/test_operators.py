"""Distributed ranking and graph operators against brute force on small,
odd inputs (ties, nulls, repeated keys)."""

import random

import pytest
from pyspark.sql import functions as F

from tidepool.operators.graph import connected_components
from tidepool.operators.ranking import global_sequence, top_k_per_group


def test_global_sequence_matches_sorted_order(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), rnd.choice(["a", "b", None]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, s string, id int")
    order = [F.col("k").asc(), F.col("s").asc_nulls_first(), F.col("id").asc()]
    got = [(r.seq, r.id) for r in global_sequence(spark, df, order, "seq", partitions=7).collect()]
    want = sorted(rows, key=lambda r: (r[0], (r[1] is not None, r[1] or ""), r[2]))
    assert sorted(got) == [(i + 1, r[2]) for i, r in enumerate(want)]


def test_top_k_per_group_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["d1", "d2", "d3"]), f"m{rnd.randint(0, 40)}", rnd.randint(1, 5)) for _ in range(400)]
    df = spark.createDataFrame(rows, "day string, mid string, n int").groupBy("day", "mid").agg(
        F.sum("n").alias("n"))
    got = top_k_per_group(df, ["day"], [F.col("n").desc(), F.col("mid").asc()], 5, "mid", buckets=4)
    got = sorted((r.day, r["rank"], r.mid, r.n) for r in got.collect())
    totals = {}
    for d, m, n in rows:
        totals[(d, m)] = totals.get((d, m), 0) + n
    want = []
    for d in {d for d, _ in totals}:
        ranked = sorted(((m, n) for (dd, m), n in totals.items() if dd == d), key=lambda x: (-x[1], x[0]))
        want += [(d, i + 1, m, n) for i, (m, n) in enumerate(ranked[:5])]
    assert got == sorted(want)


def test_connected_components_long_chain_and_cycles(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, 3), (3, 9), (9, 7), (50, 51)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.id: r.component for r in connected_components(spark, df, "a", "b").collect()}
    assert all(got[i] == 100 for i in range(100, 141))
    assert got[3] == got[7] == got[9] == 3
    assert got[50] == got[51] == 50


def test_neighbors_by_key_match_windows_with_a_hot_key(spark):
    from pyspark.sql import Window
    from tidepool.operators.ranking import neighbors_by_key
    rnd = random.Random(11)
    # one key holds most rows, so it spans several range partitions
    rows = [(0 if rnd.random() < 0.6 else rnd.randint(1, 30), rnd.randint(0, 10**6), i, rnd.random() < 0.5)
            for i in range(3000)]
    rows += [(None, 1, 9999, True)]
    df = spark.createDataFrame(rows, "k long, t long, id long, v boolean")
    got = neighbors_by_key(spark, df, "k", ["t", "id"], ["id"], counted="v", partitions=9)
    got = sorted((r.id, r.prev_id, r.next_id, r.number) for r in got.collect())
    w = Window.partitionBy("k").orderBy("t", "id")
    want = (df.filter("k IS NOT NULL")
              .withColumn("prev_id", F.lag("id").over(w)).withColumn("next_id", F.lead("id").over(w))
              .withColumn("number", F.sum(F.col("v").cast("int")).over(
                  w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    want = sorted((r.id, r.prev_id, r.next_id, r.number) for r in want.collect())
    assert got == want


@pytest.mark.parametrize("seed", range(3))
def test_components_of_random_graphs(spark, seed):
    r = random.Random(seed)
    edges = [(r.randrange(300), r.randrange(300)) for _ in range(r.choice([100, 160, 400]))] + [(None, 1), (5, None), (7, 7)]
    label = list(range(300))
    for _ in label:
        for a, b in edges:
            if a is not None and b is not None:
                label[a] = label[b] = min(label[a], label[b])
    seen = {x for e in edges if None not in e for x in e}
    found = connected_components(spark, spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {tuple(x) for x in found} == {(i, label[i]) for i in seen} and len(found) == len(seen)


def test_near_copies_leave_few_edges(spark):
    group = [(i, j) for i in range(200) for j in range(i + 1, 200)]
    chained = group + [(a + 1000, b + 1000) for a, b in group] + [(199, 1000)]
    found = connected_components(spark, spark.createDataFrame(chained, "a long, b long"), "a", "b").collect()
    assert {x["component"] for x in found} == {0} and len(found) == 400
