"""The filter report against one that applies every order of the filters in turn."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from tidepool.llm import audit, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_definition(docs, labels):
    """docs: (doc_id, text, part); labels: doc_id to (quality, toxic)."""
    least = {}
    for i, t, _ in docs:
        if i is not None:
            least[t or ""] = min(i, least.get(t or "", i))
    rows = []
    for i, t, part in docs:
        t = t or ""
        words = WORD.findall(t)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
                 "D": bool(re.search(r"[#$%&*|]", t)), "E": i is not None and least[t] < i}
        rows.append((part or "", {f for f in fails if fails[f]}, *labels.get(i, (None, None))))
    out, share = Counter(), Counter()
    parts = {r[0] for r in rows}
    for order in map("".join, permutations("ABCDE")):
        left = rows
        for step, f in enumerate(order, 1):
            gone = [r for r in left if f in r[1]]
            left = [r for r in left if f not in r[1]]
            for part in parts:
                mine = [r for r in gone if r[0] == part]
                every = [r for r in rows if r[0] == part and f in r[1]]
                out[part, order, step] = (sum(r[0] == part for r in left), len(mine), len(every) - len(mine), sum(r[1] == {f} for r in every),
                                          sum(r[2] == 1 for r in mine), sum(r[3] == 1 for r in mine))
                share[part, f] += len(mine)
    return {k: (*v, share[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def as_dict(report):
    return {tuple(r[:3]): tuple(r[3:]) for r in report.collect()}


@pytest.mark.parametrize("batches", [1, 6])
def test_smaller_ids_that_arrive_late(spark, scratch, batches):
    r = random.Random(batches)
    # made up: few texts, so that most repeat; null and repeated ids; nulls elsewhere
    texts = [None, "", "Cash $ 5", "one two " * 150, "AB cd", " ".join(map(str, range(300)))]
    docs = [(r.choice([None, *range(40)]), r.choice(texts), r.choice([None, "", "x", 'y"z'])) for _ in range(150)]
    docs.sort(key=lambda d: -(d[0] or 0))  # the smallest come last
    for k in range(6):
        spark.createDataFrame(docs[k * 25:k * 25 + 25], "doc_id int, text string, source string").coalesce(1).write.mode("append").parquet(f"{scratch}/documents.parquet")
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, 40, 2)]
    found = audit.audit_filters(spark, f"{scratch}/documents.parquet", spark.createDataFrame(labels + [(None, 1, 1)], "doc_id int, quality int, toxic int"), batches=batches)
    assert as_dict(found) == by_definition(docs, {i: x for i, *x in labels})


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id int, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    assert audit.audit_filters(spark, f"{scratch}/documents.parquet", spark.createDataFrame([], "doc_id int, quality int, toxic int")).collect() == []


def test_long_texts_are_read_word_by_word(monkeypatch):
    text = "Many words, Many  words\t# ß\n" * 33
    short = audit.failed(text)
    monkeypatch.setattr(audit, "LONG", 10)
    assert audit.failed(text) == short == audit.BITS["B"] | audit.BITS["C"] | audit.BITS["D"] | audit.BITS["A"]


def test_whole_table(spark, data_dir):
    read = lambda name, *cols: [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").select(*cols).collect()]
    want = by_definition(read("documents", "doc_id", "text", "source"), {i: x for i, *x in read("labels", "doc_id", "quality", "toxic")})
    assert as_dict(queries.filter_interactions(spark, f"{data_dir}/sf0.001")) == want
