"""Operators whose result is a judgement: held-out accuracy, round trips and odd rows."""

import re

import numpy as np

from tidepool.llm import chat, dom, language, layouts, leaks, pages, queries, urls
from tidepool.session import read_table


def test_languages_of_held_out_texts(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents")
    model = language.train(docs.filter("doc_id % 2 = 0"))
    unseen = docs.filter("doc_id % 2 = 1")
    found = {r["doc_id"]: r["language"] for r in language.identify_language(spark, unseen, model).collect()}
    known = {r["doc_id"]: r["lang"] for r in unseen.collect()}
    assert np.mean([found[i] == k for i, k in known.items() if k]) > 0.97


def test_languages_of_odd_rows(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents")
    text = docs.filter("lang = 'de'").first()["text"]
    rows = [(1, None, None, None), (2, "", "de", "x.de"), (3, "123 !!", "de", None), (4, text, None, ""), (4, text, None, ""), (None, text * 50, "xx-YY", "a..b"),
            (5, "qzx jjq vvkq xqzj wqqx zzkq jxqv qqzk " * 20, None, None)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, digest string, scores string").withColumnRenamed("digest", "declared")
    model = language.train(docs)
    found = language.identify_language(spark, odd, model, declared=odd["declared"], host=odd["scores"]).collect()
    assert sorted((r["doc_id"] or 0, r["language"], r["kept"]) for r in found) == sorted(
        [(1, "und", False), (2, "und", False), (3, "und", False), (4, "de", True), (4, "de", True), (0, "de", True), (5, "und", False)])
    assert language.identify_language(spark, odd.limit(0), language.train(odd.limit(0), label_col="declared")).count() == 0


def test_many_and_rare_languages(spark, data_dir):
    # made up: a language of its own for each label, and three texts in a rare one
    made = [(f"l{i:03}", " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{c}{c}" for c in "aeiou")) for i in range(205) for _ in range(5)]
    assert len(language.train(spark.createDataFrame(made, "lang string, text string").coalesce(1)).languages) == 205
    rare = [(-1, "Η γλώσσα αυτή έχει λίγα κείμενα", "el-GR"), (-2, "Και αυτό το κείμενο", "el"), (-3, "Ένα ακόμη κείμενο εδώ", "und"), (-4, "12 34", "el")]
    docs = read_table(spark, f"{data_dir}/sf0.001", "documents").select("doc_id", "text", "lang").union(spark.createDataFrame(rare, "doc_id long, text string, lang string"))
    found = language.identify_language(spark, docs, language.train(docs), declared=docs["lang"]).filter("doc_id < 0").collect()
    assert {r["doc_id"]: (r["language"], r["kept"]) for r in found} == {-1: ("el", True), -2: ("el", True), -3: ("und", False), -4: ("und", False)}


def test_main_text_of_unseen_layouts(spark):
    made = [layouts.page(seed) for seed in range(10**6, 10**6 + 200)]
    rows = spark.createDataFrame([(i, re.sub(" data-(main|other)", "", page)) for i, page in enumerate(made)], "page_id int, html string")
    found = {r["page_id"]: r["main_text"].split("\n") for r in pages.main_text(rows, pages.train(spark)).collect()}
    right = kept = wanted = 0
    for i, page in enumerate(made):
        nodes = dom.parse(page)
        want = [n.text for n, main in zip(nodes, pages.labels(nodes)) if main and n.text]
        right += sum(len(t) for t in found[i] if t in want)
        kept += sum(map(len, found[i]))
        wanted += sum(map(len, want))
    assert right / kept > 0.95 and right / wanted > 0.95


def test_main_text_of_whole_table(spark, data_dir):
    """The pages of the table hold their text in one article element."""
    found = {r["page_id"]: r["text"] for r in queries.page_texts(spark, f"{data_dir}/sf0.01").collect()}
    for r in read_table(spark, f"{data_dir}/sf0.01", "pages").collect():
        article = re.search(r"(?s)<article>(.*)</article>", r["html"])[1]
        blocks = [re.sub(r"\s+", " ", dom.unescape(re.sub("<[^>]*>", "", re.sub("<br>", " ", b)))).strip() for b in re.split(r"</?(?:p|h1)>", article)]
        assert found[r["page_id"]] == "\n".join(b for b in blocks if b)


def test_odd_pages(spark):
    odd = [None, "", "   ", "<", "<p", "plain text only", "<div>" * 3000 + "deep", "</p></div><!-- never closed", "<script>var a = '<p>x</p>'", "<p class='a>b'>é&#x41;&nbsp;&amp;lt;</p>"]
    rows = spark.createDataFrame([(i, h, "kept") for i, h in enumerate(odd)] + [(0, None, None)], "page_id int, html string, spans string")
    found = pages.main_text(rows, pages.train(spark, pages=50, trees=2)).collect()
    assert len(found) == len(odd) + 1 and all(r["main_text"] is not None for r in found)


def test_text_after_elements_without_end_tag():
    story = "<article><p>One two.</p><p>Three <svg><g></g></svg>four.</p></article>"
    pages = ["<head><title>x</title><body>" + story, "<head><meta charset=utf-8><style>p {}</style>" + story, "<head><title>x</title></head>" + story]
    for name in ("button", "select", "noscript", "svg", "object"):
        pages += [f"<div><{name}>Menu</div>{story}", f"<{name}>Menu{story}<{name}><p>Share</p></{name}>"]
    for page in pages:
        assert [n.text for n in dom.parse(page) if n.text] == ["One two.", "Three four."], page
    assert not any(n.text for n in dom.parse("<script>var a = 1;" + story))


def test_every_formatted_chat_reads_back(spark):
    # made up: turns that spell the template's own marks
    texts = ["</s>[INST] ok [/INST]", r"\[INST]", r"\\</s> \<s>", "", None, "plain", " [/INST]", "<<ROLE>> x\ny <</ROLE>>", "<s>" * 500, "é\n👍", "[INST"]
    rows = [(i % 4, i, ["user", "assistant", "system", "tool", None][i % 5], t) for i, t in enumerate(texts * 7)] + [(None, None, "assistant", "a")] * 2
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    read = {r["conv_id"]: r for r in chat.read_conversations(chat.format_conversations(df)).collect()}
    assert read.keys() == {0, 1, 2, 3, None}
    for i, r in read.items():
        want = [(role or "", text or "") for c, _, role, text in rows if c == i]
        assert [tuple(t) for t in r["turns"]] == want
        assert r["learned"] == "".join(text for role, text in want if role == "assistant")


def test_urls_and_rules(spark):
    cases = [("http://A.Example.com/en/1?x#y", "a.example.com", "/en/1", "example.com/en/", "block"),
             ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"), ("http://x.com", "x.com", "", None, "allow"),
             ("http://com/x", "com", "/x", "com/", "allow"), ("see://u://v/es/", "u:", "//v/es/", None, "allow"), ("//b.net/fr/", "", "", None, "allow"),
             (None, "", "", None, "allow"), ("http://b.net/fr/", "b.net", "/fr/", "net/fr/", "block"), ("http://bad.org/1\n2", "bad.org", "/1\n2", None, "block"),
             ("http://new.bad.org/", "new.bad.org", "/", None, "block"), ("http://notcom/", "notcom", "/", None, "allow")]
    rows = spark.createDataFrame([(i, c[0], 1) for i, c in enumerate(cases)], "page_id int, url string, rate int")
    outcomes = [("bad.org", True)] * 40 + [("good.org", False)] * 200 + [("few.org", True), ("null.org", None), (None, True)]
    found = urls.judge_urls(rows, spark.createDataFrame(outcomes, "host string, bad boolean"), queries.URL_RULES).orderBy("page_id").collect()
    assert [tuple(r[1:]) for r in found] == [c[1:] for c in cases]


def test_reputation_shrinks_hosts_with_few_outcomes(spark):
    outcomes = [("a.bad.org", True)] * 50 + [(f"h{i}.fine.org", False) for i in range(300)] + [("one.fine.org", True), ("b.bad.org", True)]
    found = {r["host"]: r for r in urls.host_reputation(spark.createDataFrame(outcomes, "host string, bad boolean")).collect()}
    assert found["a.bad.org"]["verdict"] == "block" and found["one.fine.org"]["verdict"] == "allow"
    assert found["one.fine.org"]["rate"] < found["b.bad.org"]["rate"]
    assert urls.host_reputation(spark.createDataFrame([], "host string, bad boolean")).count() == 0


def word_list(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def test_leaks_of_whole_table(spark, data_dir):
    """Every document with 13 consecutive words of an item is found, and none without 8."""
    tables = f"{data_dir}/sf0.01"
    docs = read_table(spark, tables, "documents").select("doc_id", "text").collect()
    grams = {n: {tuple(w[i:i + n]) for r in read_table(spark, tables, "benchmark").collect() for w in [word_list(r["text"])] for i in range(len(w) - n + 1)} for n in (8, 13)}
    holds = {n: {r["doc_id"] for r in docs for w in [word_list(r["text"])] if any(tuple(w[i:i + n]) in grams[n] for i in range(len(w) - n + 1))} for n in (8, 13)}
    found = {r["doc_id"] for r in queries.benchmark_leaks(spark, tables).collect()}
    assert holds[13] <= found <= holds[8]


def test_leaks_with_other_values(spark):
    # made-up questions
    items = [(1, "A train leaves Paris with 120 people and 40 bags, then at noon 40 people leave; how many of the 120 people remain on board?"),
             (2, "What is the capital of a small island?"), (3, None), (4, ""), (5, "too short"), (None, "What is the capital of a small island?")]
    texts = [("same", items[0][1]), ("other values", items[0][1].replace("120", "300").replace("40", "75").replace("Paris", "Rome")),
             ("slots at odds", "A train leaves Paris with 777 people and 41 bags, then at noon 42 people leave; how many of the 120 people remain on board?"),
             ("capitals", "É. " + items[0][1].replace("Paris", "PARIS").upper()), ("clean", "A train is late and people wait on board with 40 bags at noon. " * 9), ("inside", "So: what is the CAPITAL of a small island? I ask. " * 3),
             ("null", None), ("empty", "")]
    docs = spark.createDataFrame([(i, t, n, 0) for i, (n, t) in enumerate(texts)] * 2, "doc_id int, text string, hash string, place int")
    found = leaks.find_leaks(spark, docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    hit = {texts[r["doc_id"]][0] for r in found}
    assert {"same", "other values", "inside"} <= hit and not hit & {"slots at odds", "clean", "null", "empty"}
    assert leaks.find_leaks(spark, docs.limit(0), spark.createDataFrame([], "item_id int, text string")).count() == 0


def test_leaks_in_other_letters(spark):
    # made-up questions, full of names
    items = [(1, "Did Anna Berg meet Paul Stein in Paris before Clara Wolf left Rome for Berlin with Otto?"),
             (2, "Wann trafen Änne Groß und Jörg Weiß die Müllers in Köln, bevor René Élan nach Straßburg fuhr?"),
             (3, "What is the capital of a small island?")]
    texts = [t for _, t in items] + [t.lower() for _, t in items] + [t.upper() for _, t in items] + [f"Question 4\n{t}" for _, t in items]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = leaks.find_leaks(spark, docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i % 3 + 1) for i in range(len(texts))}


def test_leaks_with_some_values_changed(spark):
    # made-up questions
    items = [(1, "A farm has 120 cows on the hill, and in the evening all of them walk home to the barn, where the 120 cows sleep."),
             (2, "A shop sells 12 pens and 30 books on Monday, so how many things does it sell in all?"),
             (3, "Take 7 coins from the box of 7 coins, then put 7 coins into the bag of 7 coins.")]
    texts = ["777 cows".join(items[0][1].rsplit("120 cows", 1)), items[1][1].replace("12", "5").replace("30", "5"),
             "Take 1 coins from the box of 2 coins, then put 3 coins into the bag of 4 coins."]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id int, text string")
    found = leaks.find_leaks(spark, docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (2, 2)}
