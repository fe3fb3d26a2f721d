"""Find changes that a feed lost: a row that differs before a change from what
the previous change left.

Only keys and digests of whole images are put in order. Images are typed and
compared column by column only where the digests disagree, which is rare unless
the feed is broken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import jsonv
from tidepool.operators import changes as C
from tidepool.operators.ranking import neighbors_by_key
from tidepool.session import scratch


def _text(v: Column, data_type: Column, types: list[str]) -> Column:
    """A declared value as text, which is equal where the typed value is."""
    out = F.lit(None).cast("string")
    for t in types:
        typed = C.typed_value(v, t)
        out = F.when(data_type == t, (F.unix_micros(typed) if t.strip().lower() == "timestamp" else typed).cast("string")).otherwise(out)
    return out


def _texts(image: str, columns: Column, types: list[str]) -> Column:
    """The texts of `columns` (column_name, data_type) in an image."""
    read = F.transform(F.array(jsonv.as_map(F.col(image))), lambda m: F.transform(columns, lambda c: _text(m[c["column_name"]], c["data_type"], types)))
    return F.when(F.col(image).isNotNull(), F.get(read, 0))


def lost_changes(spark: SparkSession, changes: DataFrame, catalogue: DataFrame, types: list[str]) -> DataFrame:
    """One row for each update or delete and declared column whose value before
    it is not what the latest earlier change of that key left.

    `catalogue` has table_name, column_name, data_type and is_key, once for each
    column; `types` lists its distinct data types. Tables without exactly one
    key column are left out. Nothing is compared where the earlier change
    removed the key or there is none. Returns seq, previous_seq, table_name,
    key_value (text) and column_name.
    """
    columns = catalogue.groupBy("table_name").agg(
        F.sort_array(F.collect_list(F.struct((~F.col("is_key")).alias("other"), "column_name", "data_type"))).alias("columns"),
        F.count_if("is_key").alias("keys")).filter("keys = 1").drop("keys")  # the key comes first
    declared = changes.withColumn("table_name", C.table_name()).join(columns, "table_name")
    own_key = F.slice("columns", 1, 1)
    once = C.once_per_position(declared.select(
        "seq", "topic", "op", *C.POSITION, "table_name",
        F.get(_texts("before", own_key, types), 0).alias("old"), F.get(_texts("after", own_key, types), 0).alias("new"),
        F.md5(F.to_json("before")).alias("before_digest"), F.md5(F.to_json("after")).alias("after_digest")), ("topic",))
    key = F.col("key")
    steps = once.withColumn("key", F.explode(F.array_distinct(F.array_compact(F.array("old", "new"))))).select(
        F.struct("table_name", "key").alias("of"), *C.POSITION, "seq", "op",
        F.when(F.col("old") == key, F.col("before_digest")).alias("found"), F.when(F.col("new") == key, F.col("after_digest")).alias("left"))
    with scratch(spark, "lost-changes") as tables:
        near = neighbors_by_key(spark, steps, "of", [*C.POSITION, "seq"], carry=["left", "seq"])
        pairs = tables.keep(near.filter("op in ('u', 'd') and found != prev_left").select("seq", F.col("prev_seq").alias("previous_seq"), "of.*"))
        wanted = pairs.select(F.explode(F.array("seq", "previous_seq")).alias("seq")).distinct()
        images = tables.keep(declared.join(wanted, "seq", "left_semi").select(
            "seq", F.col("columns.column_name").alias("names"), *[_texts(i, F.col("columns"), types).alias(i) for i in ("before", "after")]))
        both = pairs.join(images.select("seq", "names", "before"), "seq").join(
            images.select(F.col("seq").alias("previous_seq"), "after"), "previous_seq")
        cells = both.select("seq", "previous_seq", "table_name", F.col("key").alias("key_value"), F.explode(F.arrays_zip("names", "before", "after")).alias("c"))
        return cells.filter(~F.col("c.before").eqNullSafe(F.col("c.after"))).select(
            "seq", "previous_seq", "table_name", "key_value", F.col("c.names").alias("column_name")).checkpoint()
