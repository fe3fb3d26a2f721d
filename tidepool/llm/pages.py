"""The main text of web pages, by boosted trees over their DOM nodes.

Every node gets a score for holding main text, from its tag and names, those
of its ancestors, the density of text and links below it, its depth and its
siblings. Single scores may contradict each other, so nodes are decided
together: a node can only be kept inside a kept parent, and of all choices of
that kind the one with the highest total score is taken.

The trees are trained on made-up pages (see `layouts`), whose number bounds
the training; every page of the input is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import layouts
from tidepool.llm.dom import N_FEATURES, Node, features, parse


class Trees:
    """Boosted trees as arrays; a leaf's children are itself."""

    def __init__(self, trees: list[tuple[np.ndarray, ...]], weights: list[float]):
        self.trees, self.weights = trees, weights

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for (feature, threshold, left, right, value), weight in zip(self.trees, self.weights):
            at = np.zeros(len(rows), np.int64)
            while True:
                after = np.where(rows[np.arange(len(rows)), feature[at]] <= threshold[at], left[at], right[at])
                if (after == at).all():
                    break
                at = after
            total += 2 * weight * value[at]
        return total


def exported(root) -> tuple[np.ndarray, ...]:
    """(feature, threshold, left, right, value) of every node of a fitted tree."""
    rows: list[list[float]] = []

    def visit(node) -> int:
        at = len(rows)
        rows.append([0, 0.0, at, at, node.prediction()])
        if node.subtreeDepth():
            split = node.split()
            rows[at][:2] = split.featureIndex(), split.threshold()
            rows[at][2] = visit(node.leftChild())
            rows[at][3] = visit(node.rightChild())
        return at

    visit(root)
    columns = list(zip(*rows))
    return tuple(np.array(c, t) for c, t in zip(columns, (np.int64, float, np.int64, np.int64, float)))


def labels(nodes: list[Node]) -> list[float]:
    """1 for text in an element marked data-main but not data-other, and for
    all that holds such text."""
    main, found = [False] * len(nodes), [0.0] * len(nodes)
    for i, n in enumerate(nodes):
        main[i] = "data-other" not in n.attributes and ("data-main" in n.attributes or (i > 0 and main[n.parent]))
        found[i] = float(main[i] and bool(n.text))
    for i in range(len(nodes) - 1, 0, -1):
        found[nodes[i].parent] = max(found[nodes[i].parent], found[i])
    return found


def train(spark: SparkSession, pages: int = 800, trees: int = 15, depth: int = 5) -> Trees:
    """Fit the classifier on so many made-up pages."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, known = [], []
            for seed in batch["id"].to_pylist():
                nodes = parse(layouts.page(seed))
                known += labels(nodes)
                rows += features(nodes)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), pa.array(known)], names=["row", "label"])

    nodes = spark.range(0, pages, 1, 4).mapInArrow(describe, "row array<double>, label double")
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1, maxBins=32).fit(
        nodes.select(array_to_vector("row").alias("features"), "label"))
    return Trees([exported(t._call_java("rootNode")) for t in fitted.trees], list(fitted.treeWeights))


def choose(nodes: list[Node], odds: list[float]) -> str:
    """The texts of the best consistent choice, one to a line."""
    value = odds[:]
    for i in range(len(nodes) - 1, 0, -1):
        if value[i] > 0:
            value[nodes[i].parent] += value[i]
    kept = [True] * len(nodes)
    for i in range(1, len(nodes)):
        kept[i] = kept[nodes[i].parent] and value[i] > 0
    return "\n".join(n.text for n, k in zip(nodes, kept) if k and n.text)


def main_text(pages: DataFrame, trees: Trees, html_col: str = "html") -> DataFrame:
    """`pages` with main_text instead of `html_col`: the article without menus,
    headers, footers, sidebars, notices, adverts, forms and comments; one line
    for each text block, empty if there is none or the page is null. Repeated
    rows stay, no rows give no rows, and a page of any length is read whole, in
    time that grows with it."""
    kept = [c for c in pages.columns if c not in (html_col, "main_text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, html = batch.columns
            for i in range(0, len(html), 200):
                parsed = [parse(h.as_py() or "") for h in html[i:i + 200]]
                rows = np.array([row for nodes in parsed for row in features(nodes)]).reshape(-1, N_FEATURES)
                odds, at, texts = trees.log_odds(rows).tolist(), 0, []
                for nodes in parsed:
                    texts.append(choose(nodes, odds[at:at + len(nodes)]))
                    at += len(nodes)
                yield pa.RecordBatch.from_arrays([c[i:i + 200] for c in columns] + [pa.array(texts, pa.string())],
                                                 names=[str(k) for k in range(len(columns) + 1)])

    source = pages.select(*[F.col(f"`{c}`") for c in kept], F.col(html_col)).toDF(*map(str, range(len(kept) + 1)))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]] + [f"`{len(kept)}` string"])
    return source.mapInArrow(run, schema).toDF(*kept, "main_text")
