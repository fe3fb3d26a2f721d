"""How text filters act on each other, counted by a stream that corrects itself.

Whether a document fails a filter is one bit. From the number of documents
with each combination of bits follows what every order of the filters would
remove, so no order has to be tried on the texts.

One filter drops repeated texts and keeps the one with the smallest id, which
is not known before all files are read. Files arrive in micro-batches. State
keyed by text remembers the smallest id so far and the counter it stands in.
When a smaller id arrives, the stream retracts the earlier count and books that
document as a repetition. The counters are then right after every batch, for
all files read so far.

Texts do not enter the state, only digests. A task first settles repetitions
among its own rows, so that a text in a third of all documents comes to its
state as one row from each task. A state row holds many texts, because the cost
of a state row is far above that of a text.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidepool.session import scratch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The filters and their bits. `E` drops repeated texts.
FILTERS = "ABCDE"
BITS = {name: 1 << i for i, name in enumerate(FILTERS)}
SIGNS, CAPITALS = re.compile(rb"[#$%&*|]"), bytes(range(65, 91))
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: A text with more bytes than this is read word by word, which takes longer and less memory.
LONG = 1 << 24
#: Documents whose counts agree in these are alike to the report.
CELL = ("part", "mask", "good", "toxic")


def failed(text: str) -> int:
    """The bits of the filters that a text fails by itself: under 200 words;
    under half of the words distinct; over 2 % capitals; signs of markup."""
    data = text.encode()
    if len(data) <= LONG:
        words = data.split()
        n, distinct = len(words), len(set(words))
    else:
        n, seen = 0, set()
        for m in WORD.finditer(data):
            n += 1
            seen.add(m[0])
        distinct = len(seen)
    return (BITS["A"] * (n < 200) + BITS["B"] * (100 * distinct < 50 * n)
            + BITS["C"] * (100 * (len(data) - len(data.translate(None, CAPITALS))) > 2 * len(text)) + BITS["D"] * bool(SIGNS.search(data)))


def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, part, text) to (doc_id, part, digest, mask)."""
    for batch in batches:
        for i in range(0, len(batch), 1000):
            ids, parts, texts = batch.slice(i, 1000).columns
            texts = [t or "" for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [ids, parts, pa.array([hashlib.blake2b(t.encode(), digest_size=15).hexdigest() for t in texts]), pa.array([*map(failed, texts)], pa.int32())],
                names=["doc_id", "part", "digest", "mask"])


Held = dict[str, list]  # digest: [smallest id, {cell: documents with this id}]


def take(held: Held, digest: str, doc_id: int, cells: dict[str, int], out: Counter) -> None:
    """Add documents of one text and id to `held`; `out` gets those that are
    now known to repeat the text of a smaller id."""
    have = held.get(digest)
    if have is None or doc_id < have[0]:
        held[digest] = [doc_id, dict(cells)]
        late = have[1] if have else {}
    elif doc_id == have[0]:
        for cell, n in cells.items():
            have[1][cell] = have[1].get(cell, 0) + n
        late = {}
    else:
        late = cells
    for cell, n in late.items():
        out[cell] += n


def repeated(cell: str) -> str:
    part, mask, *rest = json.loads(cell)
    return json.dumps([part, mask | BITS["E"], *rest])


def settle(buckets: int):
    """Narrow rows to the first documents of each text, and counts of the rest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, out = {}, Counter()
            for doc_id, digest, *cell in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "digest", *CELL))):
                if doc_id is None:
                    out[json.dumps(cell)] += 1
                else:
                    late = Counter()
                    take(held, digest, doc_id, {json.dumps(cell): 1}, late)
                    for c, n in late.items():
                        out[repeated(c)] += n
            rows = [(int(d[:15], 16) % buckets, d, i, c, n) for d, (i, cells) in held.items() for c, n in cells.items()]
            rows += [(hash(c) % buckets, None, None, c, n) for c, n in out.items()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))] if rows
                                             else [pa.array([], t) for t in (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())],
                                             names=["bucket", "digest", "doc_id", "cell", "n"])
    return run


def correct(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters by new documents, given the texts seen before."""
    held: Held = json.loads(state.get[0]) if state.exists else {}
    change = Counter()
    for pdf in pdfs:
        for digest, doc_id, cell, n in zip(pdf["digest"], pdf["doc_id"], pdf["cell"], pdf["n"].tolist()):
            change[cell] += n
            if digest is not None and digest == digest:
                late = Counter()
                take(held, digest, int(doc_id), {cell: n}, late)
                for c, m in late.items():
                    change[c] -= m
                    change[repeated(c)] += m
    state.update((json.dumps(held),))
    kept = [(c, n) for c, n in change.items() if n]
    yield pd.DataFrame({"cell": [c for c, _ in kept], "change": pd.Series([n for _, n in kept], dtype="int64")})


def count_stream(docs: DataFrame, labels: DataFrame, counters: str, checkpoint: str, buckets: int):
    """Start the stream from `docs` (doc_id, part, text) to counters, a folder
    for each batch, which a repeated batch replaces. It takes what is there and
    ends; started again, it goes on with new files. `labels` has one row (good,
    toxic) for each of its doc_ids. `buckets` must stay the same."""
    judged = docs.mapInArrow(judge, "doc_id long, part string, digest string, mask int")
    labelled = judged.join(labels, "doc_id", "left").select(
        "doc_id", "digest", "part", "mask", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    changes = labelled.mapInArrow(settle(buckets), "bucket long, digest string, doc_id long, cell string, n long").groupBy("bucket").applyInPandasWithState(
        correct, "cell string, change long", "held string", "append", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("cell").agg(F.sum("change").alias("n")).write.mode("overwrite").parquet(f"{counters}/batch={batch_id}")

    return changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_counters(spark: SparkSession, counters: str) -> DataFrame:
    """(part, mask, good, toxic, n) after all batches so far."""
    cell = F.from_json("cell", "array<string>")
    return spark.read.schema("cell string, n long").parquet(f"{counters}/batch=*").groupBy("cell").agg(F.sum("n").alias("n")).filter("n != 0").select(
        cell[0].alias("part"), cell[1].cast("int").alias("mask"), (cell[2] == "true").alias("good"), (cell[3] == "true").alias("toxic"), "n")


def report(counted: DataFrame) -> DataFrame:
    """For each part, order of the filters and step: how many documents are
    kept after the step, removed by it, failing it but removed before, and
    failing it alone; how many removed ones are labelled good or toxic; and how
    many the step's filter removes, summed over all orders."""
    steps = F.explode(F.array(*[
        F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(i + 1).alias("step"), F.lit(BITS[f]).alias("own"), F.lit(sum(BITS[x] for x in order[:i])).alias("before"))
        for order in permutations(FILTERS) for i, f in enumerate(order)]))
    cells = counted.groupBy("part", "mask").agg(*[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")], F.sum("n").alias("n"))
    # a part has at most 32 masks
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    rows = parts.select("part", "cells", steps.alias("s")).select("part", "cells", "s.*")

    def total(counts, value=lambda c: c["n"]):
        return F.aggregate(F.filter("cells", counts), F.lit(0).cast("long"), lambda acc, c: acc + value(c))

    own, before = F.col("own"), F.col("before")
    fails, gone = (lambda c: c["mask"].bitwiseAND(own) != 0), (lambda c: c["mask"].bitwiseAND(before) != 0)
    removed = lambda c: fails(c) & ~gone(c)
    orders = len([*permutations(FILTERS)])
    return rows.select(
        "part", "filter_order", "step", total(lambda c: ~fails(c) & ~gone(c)).alias("kept"), total(removed).alias("removed"),
        total(lambda c: fails(c) & gone(c)).alias("redundant"), total(lambda c: c["mask"] == own).alias("unique_fails"),
        total(removed, lambda c: c["good"]).alias("good_lost"), total(removed, lambda c: c["toxic"]).alias("toxic_lost"),
        # each of the filters that a document fails comes first in an equal share of the orders
        total(fails, lambda c: c["n"] * (F.lit(orders) / F.bit_count(c["mask"])).cast("long")).alias("shapley"))


def audit_filters(spark: SparkSession, path: str, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
                  batches: int = 4) -> DataFrame:
    """The report on all Parquet files at `path`, read in about so many
    micro-batches, with `labels` (doc_id, quality, toxic).

    A null part counts as '', a null text as empty. A document without an id
    is never taken for a repetition or its original. Rows with the same id and
    text are no repetitions of each other, and each counts. Of several labels
    of a document, the highest of each kind counts. No rows give no report.
    """
    whole = spark.read.parquet(path)
    files, n = len(whole.inputFiles()), whole.count()
    kinds = labels.filter("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    pattern = f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]"  # streams take one file only by a pattern
    with scratch(spark, "filter-audit") as tables:
        docs = spark.readStream.schema(whole.schema).option("maxFilesPerTrigger", max(1, -(-files // batches))).parquet(pattern).select(
            F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.col(text_col).alias("text"))
        stream = count_stream(docs, kinds, f"{tables.dir}/counters", f"{tables.dir}/checkpoint", buckets=max(1, n // 256))
        stream.awaitTermination()
        return report(read_counters(spark, f"{tables.dir}/counters")).checkpoint()
