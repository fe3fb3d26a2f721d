"""Link vectors of equal label whose cosine is high, by an inverted multi-index.

Vectors are scaled to length one and cut in two halves, each with a codebook
of its own. A pair of codes, one for each half, is a cell of a grid far finer
than either codebook. A vector lies in the cell of its nearest codes; its near
neighbours lie there or in cells just across a border. The multi-sequence
traversal walks a vector's cells in the order of how far their borders are,
adding up both halves, and stops at a distance that near neighbours cross only
with the chance that the target recall leaves. Vectors then meet in an
equality join on (label, cell), where the exact cosine decides.

Equal vectors are joined once, whatever their number.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.graph import connected_components
from tidepool.session import shared_dir

#: Vectors that a (label, cell) should hold on average.
CELL_SIZE = 16


def codebook(points: np.ndarray, size: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """k-means centres; empty ones are placed anew."""
    random = np.random.default_rng(seed)
    centres = points[random.permutation(len(points))[:size]]
    for _ in range(rounds):
        near = np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, axis=1)
        count = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], points[random.integers(0, len(points), len(centres))])
    return centres


def borders(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point, how far the border to every code's region is (zero for
    its own), and the codes in that order."""
    squares = (points ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * points @ centres.T
    own = np.argmin(squares, axis=1)
    between = np.sqrt(np.maximum((centres ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * centres @ centres.T, 1e-12))
    far = (squares - squares[np.arange(len(points)), own][:, None]) / (2 * between[own])
    far[np.arange(len(points)), own] = 0
    order = np.argsort(far, axis=1, kind="stable")
    return np.take_along_axis(far, order, axis=1), order


def traverse(a: np.ndarray, b: np.ndarray, reach: float) -> Iterator[tuple[int, int]]:
    """Pairs (i, j) by rising a[i]**2 + b[j]**2, as far as reach**2; `a` and `b` rise."""
    heap = [(a[0] ** 2 + b[0] ** 2, 0, 0)]
    while heap:
        far, i, j = heapq.heappop(heap)
        if far > reach ** 2:
            return
        yield i, j
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] ** 2 + b[j + 1] ** 2, i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] ** 2 + b[0] ** 2, i + 1, 0))


def link_vectors(spark: SparkSession, vectors: DataFrame, least_cosine: float = 0.98, recall: float = 0.999,
                 sample: int = 20_000, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id_col, n_links, component_id, kept) for every row.

    n_links counts the other rows linked directly, component_id is the least id
    that links reach, the row itself included, and kept tells whether that is
    the row's own. Vectors link within a label; those that are null, zero, of a
    null label or with null, infinite or undefined components link with
    nothing. The codebooks are fitted on at most about `sample` vectors; every
    vector is indexed.
    """
    shared_dir(spark)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.transform(vector_col, lambda x: x.cast("double")).alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    usable = rows.filter(F.col("label").isNotNull()).withColumn("length", length).filter(
        (F.col("length") > 0) & ~F.isnan("length") & (F.col("length") < float("inf")))
    units = usable.select("id", "label", F.transform("vector", lambda x: x / F.col("length")).alias("unit"))
    units = units.withColumn("key", F.xxhash64("label", "unit")).checkpoint()
    distinct = units.groupBy("label", "unit").agg(F.count("*").alias("n"), F.first("key").alias("key")).checkpoint()

    size = distinct.count()
    drawn = distinct.select("unit").sample(min(1.0, sample / max(size, 1)), seed=3).limit(2 * sample).toPandas()["unit"]
    widths = {len(u) for u in drawn}
    width = max(widths, default=2)
    points = np.array([u for u in drawn if len(u) == width]).reshape(-1, width)
    labels = max(1, distinct.select("label").distinct().count())
    codes = int(min(1024, max(1, round((size / labels / CELL_SIZE) ** 0.5)), max(1, len(points))))
    half = max(1, width // 2)
    books = [codebook(points[:, :half], codes), codebook(points[:, half:], codes)] if len(points) else []
    # how far a neighbour at the greatest distance goes in one direction, but for the given chance
    reach = NormalDist().inv_cdf(1 - (1 - recall) / 4) * (2 - 2 * least_cosine) ** 0.5 / width ** 0.5

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["unit"].value_lengths().to_numpy()
            rows_, found, own = [], [], []
            fits = np.flatnonzero(lengths == width) if books else np.zeros(0, int)
            if len(fits):
                unit = batch["unit"].take(pa.array(fits)).flatten().to_numpy().reshape(-1, width)
                (a, i), (b, j) = borders(unit[:, :half], books[0]), borders(unit[:, half:], books[1])
                for r in range(len(fits)):
                    for k, (x, y) in enumerate(traverse(a[r], b[r], reach)):
                        rows_.append(fits[r])
                        found.append(int(i[r, x]) * codes + int(j[r, y]))
                        own.append(k == 0)
            for r in np.flatnonzero(lengths != width) if books else range(len(lengths)):  # an odd length has a cell of its own
                rows_.append(r)
                found.append(-int(lengths[r]) - 1)
                own.append(True)
            taken = batch.take(pa.array(rows_, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(found, pa.int64()), pa.array(own, pa.bool_())],
                                             names=["label", "unit", "key", "cell", "own"])

    label = vectors.schema[label_col].dataType.simpleString()
    placed = distinct.select("label", "unit", "key").mapInArrow(
        cells, f"label {label}, unit array<double>, key long, cell long, own boolean").checkpoint()
    members = placed.filter("own").select("label", "cell", F.col("unit").alias("other_unit"), F.col("key").alias("other"))
    cosine = F.aggregate(F.zip_with("unit", "other_unit", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    met = placed.join(members, ["label", "cell"]).filter((F.col("key") != F.col("other")) & (F.size("unit") == F.size("other_unit")))
    pairs = met.filter(cosine >= least_cosine).select(
        F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct().checkpoint()

    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sizes = distinct.select("key", "n")
    linked = both.join(sizes.withColumnRenamed("key", "b"), "b").groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("linked"))
    groups = connected_components(spark, pairs, "a", "b").withColumnRenamed("id", "key")
    named = units.groupBy("key").agg(F.min("id").alias("least")).join(groups, "key", "left").withColumn(
        "component", F.coalesce("component", "key"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = named.join(least, "component").join(sizes, "key").join(linked, "key", "left").select(
        "key", "component_id", (F.col("n") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")).checkpoint()
    known = units.select("id", "key").join(classes, "key").select("id", "n_links", "component_id")
    alone = rows.withColumn("length", length).filter(
        F.col("label").isNull() | F.col("length").isNull() | F.isnan("length") | (F.col("length") <= 0) | (F.col("length") == float("inf"))
    ).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return known.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
