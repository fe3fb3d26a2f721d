"""Input that once broke an operator: ids of other types, broken markup, long runs of marks, new hosts."""

import re
import time
from collections import defaultdict
from math import sqrt

import pytest

import corpus_pipeline
from tidepool.llm import chat, dom, language, leaks, queries, repeats, urls
from tidepool.session import read_table

#: A made-up question.
QUESTION = "A farmer has seventeen sheep and all but nine run away through the open gate tonight; how many are left?"


@pytest.mark.parametrize("ids,kind", [(["doc-a", "", "=x"], "string"), ([-1, 0, 5], "int")])
def test_ids_come_back(spark, ids, kind):
    docs = spark.createDataFrame([(i, QUESTION) for i in [*ids, None]] + [(ids[0], "something else")], f"doc_id {kind}, text string")
    found = leaks.find_leaks(spark, docs, spark.createDataFrame([(i, QUESTION) for i in ids[:2]], f"item_id {kind}, text string"))
    assert found.schema["doc_id"].dataType == docs.schema["doc_id"].dataType
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, j) for i in [*ids, None] for j in ids[:2]}
    kept = repeats.remove_repeats(spark, docs, window=5).collect()
    assert sorted(((r["doc_id"], r["n_removed"]) for r in kept), key=repr) == sorted([*((i, len(QUESTION.split())) for i in [*ids, None]), (ids[0], 0)], key=repr)


BROKEN = {"open": "<x", "quote": '<b x="', "pairs": '<a">"', "nested": "<div></section>", "items": "<li></li>", "comment": "<!--", "declared": "<!x ", "silent": "<svg ", "cells": "<td><tr>"}


@pytest.mark.parametrize("name", BROKEN)
@pytest.mark.parametrize("end", ["", ">", "'>\""])
def test_broken_pages_take_seconds(name, end):
    """1 MB each; a parser that looks back takes hours."""
    began = time.process_time()
    dom.parse("<ul><li><svg></svg><div>" + "<div>" * 20_000 + "<ul>" + BROKEN[name] * (1_000_000 // len(BROKEN[name])) + end)
    assert time.process_time() - began < 20


def test_runs_of_backslashes(spark):
    text = "\\" * 1_000_000 + "x" + "\\" * 5 + "[INST]"
    began = time.process_time()
    assert chat.unescape(chat.escape(text)) == text and chat.parse(chat.format_turns([("user", text)])[0]) == [("user", text)]
    assert time.process_time() - began < 5
    rows = spark.createDataFrame([(1, 0, "user", "a")], "turns int, turn int, role string, text string")
    assert chat.format_conversations(rows, id_col="turns").first()["turns"] == 1


def verdicts_by_definition(pages, outcomes):
    """The method in plain Python: rates shrunk from all pages down to hosts."""
    domain = lambda h: re.search(r"((?:[^.]+\.)?(?:(?:co|com|org|net|ac|gov|edu)\.[a-z]{2}|[^.]+))$", h)[1] if h else ""
    ways = {"suffix": lambda h: domain(h).split(".")[-1], "domain": domain, "host": lambda h: h}
    rate = {"": (sum(b for _, b in outcomes) + 1) / (len(outcomes) + 2)}
    levels, upper = [("all", lambda h: "", dict(rate))], lambda h: ""
    weights = {}
    for level, name in ways.items():
        groups = defaultdict(list)
        for h, bad in outcomes:
            groups[name(h)].append((h, bad))
        above = {g: levels[-1][2][upper(rows[0][0])] for g, rows in groups.items()}
        spread = sum(len(r) * (sum(b for _, b in r) / len(r) - above[g]) ** 2 for g, r in groups.items())
        chance = sum(u * (1 - u) for u in above.values())
        whole = sum(len(r) * above[g] * (1 - above[g]) for g, r in groups.items())
        excess = max(spread - chance, 0) / max(whole - chance, 1e-9)
        w = weights[levels[-1][0]] = min(max(1 / max(excess, 1e-3) - 1, 1), 1000)
        levels.append((level, name, {g: (sum(b for _, b in r) + w * above[g]) / (len(r) + w) for g, r in groups.items()}))
        upper = name
    counts = defaultdict(int)
    for h, _ in outcomes:
        counts[h] += 1

    def verdict(url):
        m = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), v, h + p) for v, h, p in queries.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        if fits:
            return host, path, max(fits)[2], max(fits)[1]
        if not host:
            return host, path, None, "allow"
        for level, name, rates in reversed(levels):
            if name(host) in rates:
                r = rates[name(host)]
                n = counts[host] + weights["domain"] if level == "host" else weights[level]
                return host, path, None, "block" if r - 1.645 * sqrt(r * (1 - r) / (n + 1)) > 0.5 else "allow"

    return {i: verdict(u) for i, u in pages}


def test_url_verdicts_by_definition(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    pages = [(r["page_id"], r["url"]) for r in read_table(spark, folder, "pages").select("page_id", "url").collect()]
    labels = {r["doc_id"]: r["toxic"] == 1 or r["quality"] == 0 for r in read_table(spark, folder, "labels").collect()}
    outcomes = []
    for _, url in pages:
        m = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
        number = m and re.search(r"/(\d{1,18})(?:\D|$)", m[2])
        if number and int(number[1]) in labels:
            outcomes.append((m[1].lower(), labels[int(number[1])]))
    assert outcomes
    assert {r[0]: tuple(r[1:]) for r in queries.url_verdicts(spark, folder).collect()} == verdicts_by_definition(pages, outcomes)


def test_new_hosts_are_judged_by_their_domain(spark):
    # made up: one domain with bad pages only, one with good ones
    outcomes = [(f"h{i % 9}.bad.org", True) for i in range(500)] + [(f"h{i % 9}.good.org", False) for i in range(500)]
    pages = [(0, "http://new.bad.org/1"), (1, "http://new.good.org/1"), (2, "http://other.test/"), (3, None), (4, "http://bad.org")]
    found = urls.judge_urls(spark.createDataFrame(pages, "page_id int, url string"), spark.createDataFrame(outcomes, "host string, bad boolean"), [])
    got = {r["page_id"]: r["verdict"] for r in found.collect()}
    assert got == {0: "block", 1: "allow", 2: "allow", 3: "allow", 4: "block"}
    none = spark.createDataFrame([], "host string, bad boolean")
    assert {r["verdict"] for r in urls.judge_urls(spark.createDataFrame(pages, "page_id int, url string"), none, []).collect()} == {"allow"}


def test_pages_tell_the_language_of_their_documents(spark, data_dir):
    """What pages declare helps where a text says little."""
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents").filter("lang is not null and text != ''").select("doc_id", "text", "lang")
    short = docs.selectExpr("-1 - doc_id as doc_id", "substring(text, 1, 6) as text", "lang")
    every, model = docs.unionByName(short), language.train(docs)
    origins = every.selectExpr("doc_id", "upper(lang) || '-XX' as declared", "'h.example' as host")

    def right(**more):
        found = language.identify_language(spark, every.select("doc_id", "text"), model, **more)
        return found.join(short.select("doc_id", "lang"), "doc_id").filter("language = lang").count()

    assert right(origins=origins) > right()


def test_pipeline_keeps_clean_documents_once(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = {r["doc_id"]: r["text"] for r in read_table(spark, folder, "documents").collect()}
    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    words = lambda t: tuple(re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()))
    texts = [words(docs[i]) for i in out]
    assert len(texts) == len(set(texts)) and len(out) > 0.7 * len({*map(words, docs.values())})
    leaked = {r["doc_id"] for r in queries.benchmark_leaks(spark, folder).collect()}
    unknown = {r["doc_id"] for r in queries.document_languages(spark, folder).filter("not kept").collect()}
    assert not leaked & out.keys() and not unknown & out.keys()
    assert all(r["n_tokens"] * 4 == len(r["ids"]) for r in out.values()) and not any("@example" in r["decoded"].replace(" ", "") for r in out.values())


def test_pipeline_without_documents(spark, data_dir, scratch):
    for name in ("documents", "pages", "benchmark", "labels"):
        read_table(spark, f"{data_dir}/sf0.001", name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
