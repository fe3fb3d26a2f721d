"""The text operators applied to whole landed tables.

Every query is a function (spark, tables_dir) -> DataFrame. Texts are returned
as digests, so results of two runs or versions can be compared cheaply; the
operators themselves return the texts, spans and ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import alignment, audit, chat, fingerprints, language, leaks, outliers, pages, personal, repeats, tokens, urls, vectors
from tidepool.session import read_table, table_path

#: (verdict, host, path) of the crawl's hand-kept URL rules.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def tokenizer_json(path: str | None = None) -> str:
    """The content of a tokenizer file, by default word_bpe_49k.json in the
    folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer, both in the
    folder TOKENIZER_DIR, match in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    found = alignment.align_corpus(spark, read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                   tokenizer_json(os.path.join(folder, "byte_bpe_50k.json")), pieces, digest=True)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of 35 words or more that occur twice."""
    kept = repeats.remove_repeats(spark, read_table(spark, tables_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold personal data, and how much of each kind."""
    found = personal.find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal.BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as token ids, and what these decode to."""
    encoded = tokens.encode_and_decode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_json())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_document() -> Column:
    """The id of the document made from a page: the number in the path of its URL."""
    number = F.nullif(F.regexp_extract(urls.path(F.col("url")), r"/(\d{1,18})(?:\D|$)", 1), F.lit(""))
    return F.try_to_number(number, F.lit("9" * 18)).cast("long").alias("doc_id")


def page_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The host and the language in the markup of documents made from pages."""
    markup = r"""(?is)<html\b[^>]{0,1000}?\slang\s*=\s*["']?([a-z]+)"""
    return read_table(spark, tables_dir, "pages").select(
        page_document(), F.nullif(F.regexp_extract("html", markup, 1), F.lit("")).alias("declared"), F.nullif(urls.host(F.col("url")), F.lit("")).alias("host"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, and whether it has one."""
    docs = read_table(spark, tables_dir, "documents")
    return language.identify_language(spark, docs, language.train(docs), declared=F.col("lang"), host=F.col("source"),
                                      origins=page_origins(spark, tables_dir))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep, by rules and by what is known of their hosts.

    A page's outcome is the label of the document made from it, whose id is
    the number in the URL's path: bad if toxic or of low quality.
    """
    crawled = read_table(spark, tables_dir, "pages")
    outcomes = crawled.select(urls.host(F.col("url")).alias("host"), page_document()).join(
        read_table(spark, tables_dir, "labels"), "doc_id")
    return urls.judge_urls(crawled, outcomes.select("host", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad")), URL_RULES)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat benchmark questions, with the questions."""
    return leaks.find_leaks(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document is in."""
    found = fingerprints.near_duplicates(spark, read_table(spark, tables_dir, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "kept")


def vector_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near-duplicates each vector has, and the group they form."""
    return vectors.link_vectors(spark, read_table(spark, tables_dir, "embeddings"), least_cosine=0.98)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    found = pages.main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"), pages.train(spark))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules and are no outliers in what the rules measure."""
    judged = outliers.judge_documents(spark, read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "path")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters would remove from each source, in every order."""
    return audit.audit_filters(spark, table_path(tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as they read back from their
    formatted text: digests of the turns and of what the loss is taken on."""
    read = chat.read_conversations(chat.format_conversations(conversations.select("conv_id", "turn", "role", "text")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
