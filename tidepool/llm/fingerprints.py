"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits; texts are linked if theirs differ in at most
`distance` bits (up to 3). Cut into two halves, such a pair has one half that
differs in at most one bit. Each half is therefore indexed under its exact
value and under its 32 variants with one bit deleted. Pairs with an equal half
meet under the exact value; pairs whose half differs in one bit meet under the
variant without that bit, where a row with the bit set only joins rows with it
clear. So every candidate pair meets once for each half, by an equality join,
and is verified by counting the bits that differ.

Only distinct fingerprints are indexed: thousands of exact copies count as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.graph import connected_components
from tidepool.session import shared_dir

#: Rows of unpacked bits that can be added in one byte each.
BYTE_SUM = 255


def majority_bits(hashes: bytes) -> int:
    """The 64-bit number whose bits are set in over half of the big-endian hashes."""
    n = len(hashes) // 8
    counts = np.zeros(64, np.int64)
    for i in range(0, n, BYTE_SUM * 1024):
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8, min(n - i, BYTE_SUM * 1024) * 8, i * 8)).view(np.uint64)
        whole = len(bits) // 8 // BYTE_SUM * BYTE_SUM
        sums = [bits[:whole * 8].reshape(-1, BYTE_SUM, 8).sum(axis=1), bits[whole * 8:].reshape(-1, 8).sum(axis=0, keepdims=True)]
        counts += np.concatenate(sums).view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def fingerprint(text: str, shingle: int, seed: int = 42) -> int:
    """SimHash of a text's word shingles, repeats included; zero without words.

    A-Z count as a-z. A text of fewer words than a shingle has one shingle,
    the whole word sequence."""
    words = text.encode().lower().split()
    if not words:
        return 0
    line, digest = b" ".join(words), partial(xxhash.xxh64_digest, seed=seed)
    if len(words) <= shingle:
        return int.from_bytes(digest(line), "big")
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(starts[:len(words) - shingle + 1].tolist(), ends[shingle - 1:].tolist())
    return majority_bits(b"".join([digest(line[a:b]) for a, b in spans]))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id_col, digest, fingerprint as long) for every row; a null text counts
    as empty. digest is xxhash64 of the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or "", shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["digest"], pa.array(prints.view(np.int64))],
                                             names=["id", "digest", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, digest long, fingerprint long").withColumnRenamed("id", id_col))


def near_pairs(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct longs in `prints.fingerprint` that
    differ in at most `distance` bits, each pair at least once."""
    if not 0 <= distance <= 3:
        raise ValueError("with two halves, at most 3 bits may differ")

    def keys(value: int) -> DataFrame:
        """The exact halves, and the halves without a bit that was `value`."""
        half = "shiftrightunsigned(fingerprint, 32 * part) & 4294967295"
        deleted = f"filter(sequence(0, 31), bit -> (shiftright({half}, bit) & 1) = {value})"
        variants = f"transform({deleted}, bit -> (({half}) & ~shiftleft(1L, bit)) | shiftleft(bit + 1L, 32) | shiftleft(part + 0L, 40))"
        whole = f"array(({half}) | shiftleft(part + 0L, 40))"
        return prints.select("fingerprint", F.expr("explode(array(0, 1))").alias("part")).select(
            "fingerprint", F.explode(F.expr(f"concat({variants}, {whole})")).alias("key"))

    left = keys(0).withColumnRenamed("fingerprint", "a")
    right = keys(1).withColumnRenamed("fingerprint", "b")
    exact = "key & 1095216660480"  # the bits that name the deleted bit; zero for an exact half
    return left.join(right, "key").filter(
        F.expr(f"a != b and (({exact}) != 0 or a < b) and bit_count(a ^ b) <= {distance}")
    ).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, distance: int = 3) -> DataFrame:
    """(id_col, digest, fingerprint as long, component_id, kept) for every row.

    component_id is the least id among all texts that links reach, the text
    itself included. kept marks the text that stands for its component: the
    one with the least id, then the least digest (xxhash64 of the text). Null
    and empty texts have fingerprint zero and are linked like any other. Null
    ids come last, so component_id is null only where all ids are.
    """
    shared_dir(spark)
    prints = fingerprints(docs, id_col, text_col, shingle).withColumnRenamed(id_col, "id").checkpoint()
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "digest"))
    distinct = prints.groupBy("fingerprint").agg(first.alias("first")).checkpoint()
    groups = connected_components(spark, near_pairs(distinct, distance), "a", "b").withColumnRenamed("id", "fingerprint")
    named = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = named.join(named.groupBy("component").agg(F.min("first").alias("chosen")), "component").select(
        "fingerprint", "chosen").checkpoint()
    return prints.join(names, "fingerprint").select(
        F.col("id").alias(id_col), "digest", "fingerprint", F.col("chosen.id").alias("component_id"),
        (F.col("id").eqNullSafe(F.col("chosen.id")) & (F.col("digest") == F.col("chosen.digest"))).alias("kept"))
