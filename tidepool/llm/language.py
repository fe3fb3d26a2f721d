"""Identify the language of texts by weighing several kinds of evidence.

Each kind gives a likelihood for every language, and Bayes' rule joins them:

* the text: byte trigrams under a model for each language, fitted on a bounded
  sample of labelled texts, against even odds for text in no known language
* what is declared: a markup language attribute, or any label that came along
* the address: the suffix of its host, as far as it points to a language
* the host: how its other texts read. Their shares are shrunk towards those of
  the registered domain, then the suffix, then everything.

How far declarations and suffixes can be trusted, and what hosts publish, is
counted over all texts by grouped aggregations, not assumed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.urls import registered_domain
from tidepool.llm.words import SMALL, utf8
from tidepool.session import shared_dir

BINS = 1 << 16
UNKNOWN = "und"
#: Declarations that name no language.
NO_LANGUAGE = ("", UNKNOWN, "zxx")
#: Trigrams of a text that count in full; neighbours depend on each other, so more add no certainty.
FULL_EVIDENCE = 200
#: Texts by which shares and declarations are shrunk towards the level above.
PRIOR_TEXTS = 10.0
#: Country suffixes and the language most of their pages are in.
SUFFIX_LANGUAGES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en", "us": "en", "au": "en",
                    "it": "it", "pt": "pt", "br": "pt", "nl": "nl", "pl": "pl", "ru": "ru", "jp": "ja", "cn": "zh", "kr": "ko"}
_letter = np.ones(256, bool)
_letter[:65] = _letter[91:97] = _letter[123:128] = False


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(the bin of every byte trigram, where each text begins). Case and what
    isn't a letter don't count; a run of other bytes is one gap."""
    data, at = utf8(column)
    text, at = data[at[0]:at[-1]], at - at[0]
    letter = _letter[text]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    first = np.concatenate([[0], np.cumsum(keep)])[at]
    kept = np.where(letter, SMALL[text], 32)[keep].astype(np.uint32)
    if len(kept) < 3:
        return np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    joined = (kept[:-2] << np.uint32(16)) | (kept[1:-1] << np.uint32(8)) | kept[2:]
    bins = ((joined * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)
    return bins, np.minimum(first, len(bins))


def pieces(column: pa.Array, size: int = 1 << 18) -> Iterator[pa.Array]:
    """Slices of a text column of about `size` bytes each."""
    _, at = utf8(column)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(at, at[i] + size, "right")) - 1)
        yield column[i:j]
        i = j


class Model:
    """Log-likelihoods of trigrams for each language."""

    def __init__(self, languages: list[str], log_odds: np.ndarray):
        self.languages, self.log_odds = languages, log_odds  # against even odds; one row for each language

    def score(self, column: pa.Array) -> np.ndarray:
        """The log-likelihood ratio of each text and language against no language."""
        out = []
        for piece in pieces(column):
            bins, first = trigrams(piece)
            n = np.diff(first)
            scale = np.minimum(1, FULL_EVIDENCE / np.maximum(n, 1))
            totals = [np.concatenate([[0], np.cumsum(row[bins])])[first] for row in self.log_odds]
            out.append(np.array([np.diff(t) * scale for t in totals]).reshape(len(totals), len(n)).T)
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)))


def train(docs: DataFrame, text_col: str = "text", label_col: str = "lang", texts_per_language: int = 1000,
          least_texts: int = 5, seed: int = 7) -> Model:
    """Fit the text model on about `texts_per_language` labelled texts of each
    language, drawn at random; labels with fewer than `least_texts` are left out."""
    labelled = docs.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).filter("text != '' and label is not null")
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().filter(F.col("count") >= least_texts).collect()}
    languages = sorted(counts)
    if not languages:
        return Model([], np.zeros((0, BINS)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array(batch["label"].to_pylist(), object)
            for label in set(labels):
                n = np.zeros(BINS, np.int64)
                for piece in pieces(batch["text"].filter(pa.array(labels == label))):
                    n += np.bincount(trigrams(piece)[0], minlength=BINS)
                bins = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(bins), pa.string()), pa.array(bins), pa.array(n[bins])],
                                                 names=["label", "bin", "n"])

    sample = labelled.sampleBy("label", {k: min(1.0, texts_per_language / n) for k, n in counts.items()}, seed)
    summed = sample.mapInArrow(count, "label string, bin long, n long").groupBy("label", "bin").agg(F.sum("n").alias("n"))
    table = np.zeros((len(languages), BINS))
    found = summed.toPandas()  # at most a number for each language and bin
    table[np.searchsorted(languages, found["label"].to_numpy(str)), found["bin"]] = found["n"]
    smooth = table + 0.01
    return Model(languages, np.log(smooth / smooth.sum(axis=1, keepdims=True)) - np.log(1 / BINS) - 1.0)


def with_shares(rows: DataFrame, scores: Column) -> DataFrame:
    """`rows` with p: log scores as shares that sum to one."""
    raised = rows.withColumn("p", scores).withColumn("most", F.array_max("p")).withColumn(
        "p", F.transform("p", lambda s: F.exp(s - F.col("most"))))
    summed = raised.withColumn("most", F.aggregate("p", F.lit(0.0), lambda a, b: a + b))
    return summed.withColumn("p", F.transform("p", lambda s: s / F.col("most"))).drop("most")


def shares(groups: DataFrame, keys: list[str], upper: Column) -> DataFrame:
    """The share of each language in every group, shrunk towards `upper`."""
    return groups.select(*keys, F.transform(F.arrays_zip(F.col("sums").alias("s"), upper.alias("u")), lambda x: (
        x["s"] + PRIOR_TEXTS * x["u"]) / (F.col("n") + PRIOR_TEXTS)).alias("share"))


def identify_language(spark: SparkSession, docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text",
                      declared: Column | None = None, host: Column | None = None, origins: DataFrame | None = None) -> DataFrame:
    """(id_col, digest, language, probability, kept) for every row of `docs`.

    `declared` gives a declared language, `host` the host or source that a text
    came from; both may be null. `origins` (id_col, declared, host) has what is
    known of some documents from elsewhere, such as the page that a text was
    made from, and goes before these. A text is kept if some known language is more
    likely than none, or else if it is declared to be in a language that the
    model doesn't know, which it then has. A null text, or one without letters,
    has no language: it is "und" and not kept. digest is xxhash64 of the text; equal rows are
    judged alike.
    """
    shared_dir(spark)
    names = [*model.languages, UNKNOWN]
    k = len(names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, text = batch.columns
            found = np.pad(model.score(text), ((0, 0), (0, 1)))
            letters = np.concatenate([np.diff(trigrams(p)[1]) for p in pieces(text)]) > 0 if len(text) else np.zeros(0, bool)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(list(found), pa.list_(pa.float64())), pa.array(letters)],
                                             names=["id", "digest", "said", "host", "scores", "letters"])

    null = F.lit(None).cast("string")
    place = F.create_map(*[F.lit(x) for i, n in enumerate(model.languages) for x in (n, i)]) if model.languages else None
    index = lambda c: F.coalesce(F.try_element_at(place, F.coalesce(c, F.lit(""))), F.lit(-1)) if place is not None else F.lit(-1)
    kind = docs.schema[id_col].dataType.simpleString()
    read = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), (null if declared is None else declared).cast("string").alias("said"),
                       (null if host is None else host).cast("string").alias("host"), F.col(text_col).alias("text")).mapInArrow(
        score, f"id {kind}, digest long, said string, host string, scores array<double>, letters boolean")
    if origins is not None:  # the texts are left behind by now
        first = origins.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.min("declared").alias("_said"), F.min("host").alias("_host"))
        read = read.join(first, "id", "left").withColumn("said", F.coalesce("_said", "said")).withColumn("host", F.coalesce("_host", "host"))
    said = F.lower(F.substring_index("said", "-", 1))
    read = read.select("id", "digest", index(said).alias("declared"), F.when((index(said) == -1) & ~said.isin(*NO_LANGUAGE), said).alias("other"),
                       F.coalesce("host", F.lit("")).alias("host"), "scores", "letters")
    suffix_map = F.create_map(*[F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair])
    read = read.withColumn("pointed", index(F.try_element_at(suffix_map, F.substring_index("host", ".", -1)))).checkpoint()

    upwards = [F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(k)]).alias("sums")]
    origins = with_shares(read.filter("letters"), F.col("scores")).groupBy("host", "declared", "pointed").agg(
        F.count("*").alias("n"), F.array(*[F.sum(F.col("p")[i]) for i in range(k)]).alias("sums")).checkpoint()
    hosts = origins.groupBy("host").agg(*upwards).withColumn("domain", registered_domain(F.col("host"))).withColumn(
        "suffix", F.substring_index("domain", ".", -1)).checkpoint()
    whole = hosts.agg(*upwards).first()  # one row
    n = whole["n"] or 0
    everywhere = [((s or 0) + 1) / (n + k) for s in whole["sums"]]
    suffixes = shares(hosts.groupBy("suffix").agg(*upwards), ["suffix"], F.array(*map(F.lit, everywhere)))
    domains = shares(hosts.groupBy("domain", "suffix").agg(*upwards).join(suffixes, "suffix"), ["domain"], F.col("share"))
    priors = shares(hosts.join(domains, "domain"), ["host"], F.col("share"))

    def trust(column: str) -> Column:
        """The log-likelihood of what `column` says, for each language."""
        rows = origins.groupBy(column).agg(*upwards).collect()  # a row for each language at most
        logs = {r[column]: [float(np.log((r["sums"][i] + 0.5) / (everywhere[i] * (n + k) + 0.5 * (k + 1)))) for i in range(k)] for r in rows}
        even = F.array(*[F.lit(0.0)] * k)
        if len(logs) < 2:
            return even
        table = F.create_map(*[x for key, v in logs.items() for x in (F.lit(key), F.array(*map(F.lit, v)))])
        return F.coalesce(F.try_element_at(table, F.col(column)), even)

    evidence = F.arrays_zip(F.col("scores").alias("t"), trust("declared").alias("d"), trust("pointed").alias("a"), F.col("share").alias("h"))
    joined = read.join(priors, "host", "left").withColumn("share", F.coalesce("share", F.array(*map(F.lit, everywhere))))
    joined = with_shares(joined, F.transform(evidence, lambda x: x["t"] + x["d"] + x["a"] + F.log(x["h"]))).withColumn("best", F.array_max("p"))
    best = F.col("best")
    likely = F.element_at(F.array(*map(F.lit, names)), F.array_position("p", best).cast("int"))
    likely = F.when(likely == UNKNOWN, F.coalesce("other", F.lit(UNKNOWN))).otherwise(likely)
    language = F.when(F.col("letters"), likely).otherwise(UNKNOWN)
    return joined.select(F.col("id").alias(id_col), "digest", language.alias("language"),
                         F.when(F.col("letters"), best).otherwise(1.0).alias("probability"), (language != UNKNOWN).alias("kept"))
