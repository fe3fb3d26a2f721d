"""From raw documents to token ids, in stages.

Each stage is a function (spark, docs, tables_dir) -> DataFrame. Its result is
written as a Parquet table and read again, so a failed stage is repeated from
the one before it. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import fingerprints, language, leaks, personal, tokens
from tidepool.llm.queries import page_origins, tokenizer_json
from tidepool.session import Scratch, read_table, scratch


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` without the rows whose (doc_id, digest of the text) is in
    `dropped`, which may have a null doc_id."""
    gone = dropped.select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).distinct()
    return docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_digest")), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language, such as empty ones."""
    found = language.identify_language(spark, docs, language.train(docs), declared=F.col("lang"), host=F.col("source"),
                                       origins=page_origins(spark, tables_dir))
    return without(docs, found.filter("not kept").checkpoint())


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    found = fingerprints.near_duplicates(spark, docs, shingle=3, distance=3).checkpoint()
    left = without(docs, found.filter("not kept"))
    repeated = found.filter("kept").groupBy("doc_id", "digest").count().filter("count > 1").limit(1).count()
    return left.dropDuplicates(["doc_id", "text"]) if repeated else left  # else there is nothing to drop


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat questions of the benchmark."""
    return without(docs, leaks.find_leaks(spark, docs, read_table(spark, tables_dir, "benchmark")).checkpoint())


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    masked = personal.find_personal_data(docs).withColumn("text", F.col("masked"))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, and the text that these decode to."""
    encoded = tokens.encode_and_decode(docs, tokenizer_json())
    return encoded.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to `documents`; the result is read from its table in
    the shared folder, and the tables between are removed. Null and empty texts
    have no language and go; texts of any length are handled whole; of repeated
    rows one stays; no documents give no rows."""
    docs = read_table(spark, tables_dir, "documents")
    *between, last = STAGES
    with scratch(spark, "corpus") as tables:
        for _, stage in between:
            docs = tables.keep(stage(spark, docs, tables_dir))
        return Scratch(spark, f"corpus-{last[0]}").keep(last[1](spark, docs, tables_dir))
