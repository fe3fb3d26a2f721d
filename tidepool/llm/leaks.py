"""Find benchmark questions in a corpus, also with other numbers and names.

Texts are brought to templates: numbers, capitalised names inside a sentence
and units after a number become typed placeholders; case and punctuation at
the edges of words do not count. Windows of the plain words and of template
words are hashed, and equal hashes of texts and benchmark items meet in a join.
Plain windows find copies in which other words look like names, such as those
in capitals. What was replaced is
then compared: a re-parameterised question puts the same new value wherever
the item repeats an old one, so changed windows in which an old value has
several new ones are dropped. Windows that are the same word for word always
count.

Almost no window of a corpus occurs in a benchmark, so tasks first look each
one up in a bitmap of fixed size; only hits, a few of them by chance, travel
to the join. Memory does not depend on the size of the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.words import Words, sequence_hashes, slices
from tidepool.session import shared_dir

BITMAP_BITS = 22
#: Units of measure, money and time that turn into a placeholder after a number.
UNITS = ("mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres mg g kg lb lbs oz "
         "gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l liter liters litre litres gallon gallons "
         "ms s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
         "percent % $ € £ dollar dollars euro euros cent cents usd eur gbp mph km/h kmh degrees watt watts volt volts").split()
NUMBER, NAME, UNIT = np.uint64(0x1111111111111111), np.uint64(0x2222222222222222), np.uint64(0x3333333333333333)

WINDOWS = "id string, digest long, place int, size int, hash long, slots array<long>"

_upper = np.zeros(256, bool)
_upper[65:91] = True
_digit = np.zeros(256, bool)
_digit[48:58] = True
_mark = np.zeros(256, bool)
_mark[list(b".,;:!?\"'()[]")] = True
_stop = np.zeros(256, bool)
_stop[list(b".!?:")] = True


def without_case(words: Words) -> Words:
    """The same words in small letters; ß becomes ss, as its capital is SS."""
    blob, at = words.text.tobytes(), words.bounds.tolist()
    texts = [blob[a:b].decode().casefold().encode() for a, b in zip(at, at[1:])]
    return Words(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))


def inner_bounds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends without the punctuation at its edges."""
    starts, ends = words.starts.copy(), words.ends.copy()
    for _ in range(3):
        ends -= (ends - starts > 1) & _mark[words.text[ends - 1]]
        starts += (ends - starts > 1) & _mark[words.text[starts]]
    return starts, ends


def word_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word without case and edge punctuation, its template form)."""
    if not len(words.starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    plain = without_case(words)
    plain.starts, plain.ends = inner_bounds(plain)
    own = plain.hashes()
    raw, (starts, ends) = words.text, inner_bounds(words)

    digits = np.zeros(len(raw) + 1, np.int32)
    np.cumsum(_digit[raw], out=digits[1:])
    number = digits[ends] > digits[starts]
    opens = np.ones(len(own), bool)  # the first word of a text or sentence
    opens[1:] = _stop[raw[words.ends[:-1] - 1]]
    opens[words.first[:-1][words.first[:-1] < len(own)]] = True
    second = raw[np.minimum(starts + 1, ends - 1)]
    name = _upper[raw[starts]] & ~_upper[second] & (ends - starts > 1) & ~opens & ~number
    unit = np.zeros(len(own), bool)
    unit[1:] = number[:-1]
    unit &= ~number & np.isin(own, UNIT_KEYS)
    template = own.copy()
    template[number], template[name], template[unit] = NUMBER, NAME, UNIT
    return own, template


UNIT_KEYS = Words(np.frombuffer(" ".join(UNITS).encode(), np.uint8), np.array([0, len(" ".join(UNITS).encode())])).hashes()


def find_windows(sizes: list[int], bitmap: bytes | None = None, least_literal: float = 0.5):
    """The windows of texts, each in plain words and, if it has placeholders, in
    template form with what these replaced. Template forms that are mostly
    placeholders are left out.

    With a bitmap, only the windows in it; without one, a text shorter than
    the window is a window of its own size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool) if bitmap else None
        for batch in batches:
            ids, digests = batch["id"], batch["digest"].to_numpy()
            for i, j, words in slices(batch["text"]):
                own, template = word_keys(words)
                literal = np.zeros(len(own) + 1, np.int64)
                np.cumsum(own == template, out=literal[1:])
                at = np.arange(len(own))
                text = np.searchsorted(words.first, at, "right") - 1
                ends = [np.minimum(at + size, words.first[text + 1]) for size in sizes]
                fits = [(end - at == size) | ((known is None) & (at == words.first[text])) for end, size in zip(ends, sizes)]
                at, end, text = (np.concatenate([x[f] for x, f in zip(xs, fits)])
                                 for xs in ([at] * len(sizes), ends, [text] * len(sizes)))
                kept = literal[end] - literal[at]
                mixed = (kept < end - at) & (kept >= least_literal * (end - at))
                for form, a, b, t in ((own, at, end, text), (template, at[mixed], end[mixed], text[mixed])):
                    hashes = sequence_hashes(form, a, b)
                    if known is not None:
                        hit = known[hashes >> np.uint64(64 - BITMAP_BITS)]
                        a, b, t, hashes = a[hit], b[hit], t[hit], hashes[hit]
                    slots = [own[x:y][own[x:y] != form[x:y]].view(np.int64).tolist() for x, y in zip(a.tolist(), b.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(i + t)), pa.array(digests[i + t]), pa.array((a - words.first[t]).astype(np.int32)),
                         pa.array((b - a).astype(np.int32)), pa.array(hashes.view(np.int64)), pa.array(slots, pa.list_(pa.int64()))],
                        names=["id", "digest", "place", "size", "hash", "slots"])
    return run


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", window: int = 8, least_words: int = 13) -> DataFrame:
    """(id_col, digest, item_col, n_words) for every text and benchmark item
    that it repeats, exactly or with other values in the slots.

    n_words counts the item's words inside matching windows of `window` words;
    a leak has `least_words` of them, or all words of a shorter item. digest
    is xxhash64 of the text and tells rows with equal ids apart. Null and empty
    texts match nothing, nor do items of fewer than five words; rows with a
    null id are searched, too. Repeated rows give one result.
    """
    def source(df: DataFrame, key: str, text: str) -> DataFrame:
        # as text, after a sign that tells ids from null
        return df.select(F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("")).alias("id"), F.xxhash64(text).alias("digest"),
                         F.coalesce(F.col(text), F.lit("")).alias("text"))

    def back(column: str, df: DataFrame, key: str) -> Column:
        return F.when(F.col(column) != "", F.substring(column, 2, 2**31 - 1).cast(df.schema[key].dataType)).alias(key)

    items = source(benchmark, item_col, item_text_col).mapInArrow(find_windows([window]), WINDOWS).filter("size >= 5").select(
        F.col("id").alias("item"), F.col("place").alias("item_place"), "size", "hash", F.col("slots").alias("item_slots"))
    shared_dir(spark)
    items = items.checkpoint()
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())  # 5 up to the window
    lengths = items.groupBy("item").agg(F.max(F.col("item_place") + F.col("size")).alias("item_words"))
    # at most 2**BITMAP_BITS numbers, however large the benchmark
    used = items.select(F.shiftrightunsigned("hash", 64 - BITMAP_BITS).cast("int").alias("bit")).distinct().toPandas()["bit"]
    bits = np.zeros(1 << BITMAP_BITS, bool)
    bits[used.to_numpy(dtype=np.int64)] = True
    hits = source(docs, id_col, text_col).mapInArrow(find_windows(sizes, np.packbits(bits).tobytes()), WINDOWS)

    changed = F.arrays_zip(F.col("item_slots").alias("a"), F.col("slots").alias("b"))
    same = (F.size("slots") == 0) & (F.size("item_slots") == 0)
    met = hits.join(items, ["hash", "size"]).filter(
        same | ((F.size("slots") == F.size("item_slots")) & (F.col("slots") != F.col("item_slots"))))
    window_at = F.struct("item_place", "size")
    aligned = met.groupBy("id", "digest", "item", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.collect_set(F.when(same, window_at)).alias("same"), F.collect_set(F.when(~same, window_at)).alias("changed"),
        F.array_distinct(F.flatten(F.collect_set(changed))).alias("pairs"))
    old = aligned.select("pairs").schema["pairs"].dataType.elementType.names[0]
    one_each = F.size(F.array_distinct(F.col("pairs")[old])) == F.size("pairs")
    counted = aligned.withColumn("windows", F.when(one_each, F.concat("same", "changed")).otherwise(F.col("same"))).filter("size(windows) > 0")
    covered = F.expr("size(array_distinct(flatten(transform(flatten(collect_list(windows)), "
                     "w -> sequence(w.item_place, w.item_place + w.size - 1)))))")
    return (
        counted.groupBy("id", "digest", "item").agg(covered.cast("long").alias("n_words"))
        .join(lengths, "item").filter(F.col("n_words") >= F.least(F.lit(least_words), "item_words"))
        .select(back("id", docs, id_col), "digest", back("item", benchmark, item_col), "n_words")
    )
