"""Keep a copy of every table of some databases current from their change feed.

No table has to be declared. A row's key is made of the members that the
message key names, and its fields are stored by name, so that a column which
appears in the feed appears in the copy. Each source table has a stored table of
its own (see `state_store`), and a batch touches only those that it changes.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions import jsonv
from tidepool.operators import changes as C
from tidepool.session import get_text, list_children, put_text
from tidepool.streaming.state_store import StateStore

#: Stored tables that one batch updates at the same time.
TABLES_AT_ONCE = 4


def keyed_row(image: str) -> Column:
    """An image as its key (compact JSON, names in order) and its fields that
    are not null, all as text. Null where a member of the key is missing."""
    fields = F.map_filter(F.try_variant_get(F.col(image), "$", "map<string,string>"), lambda _, v: v.isNotNull())
    key = F.transform("key_names", lambda n: fields[n])
    whole = F.coalesce((F.size("key_names") > 0) & F.forall(key, lambda v: v.isNotNull()), F.lit(False))
    return F.when(whole, F.struct(F.to_json(F.map_from_arrays("key_names", key)).alias("row_key"), fields.alias("fields")))


def keyed_changes(messages: DataFrame, databases: list[str]) -> DataFrame:
    """Changes of all tables of `databases`, ready for `operators.changes.changelog`."""
    ch = C.select_tables(C.read_changes(messages, databases, keep=("msg_key",)), databases)
    ch = ch.withColumn("key_names", F.sort_array(F.map_keys(jsonv.as_map(jsonv.parse_object(F.col("msg_key"))))))
    return ch.select(C.table_name().alias("table_name"), "seq", "op", *C.POSITION, "ts_ms",
                     keyed_row("before").alias("before_row"), keyed_row("after").alias("after_row"))


class Mirror:
    """The stored copies, in one folder for each table under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.stores: dict[str, StateStore] = {}

    def store(self, table: str) -> StateStore:
        if table not in self.stores:
            self.stores[table] = StateStore(self.spark, f"{self.path}/{table}", "row_key", buckets=8)
        return self.stores[table]

    def tables(self) -> list[str]:
        return [t for t in list_children(self.spark, self.path) if self.store(t).files()]

    def columns(self, table: str) -> list[str]:
        """The columns of a table so far, in the order in which they appeared."""
        folder = f"{self.path}/{table}/columns"
        added = [json.loads(get_text(self.spark, f"{folder}/{n}")) for n in sorted((n for n in list_children(self.spark, folder) if n.isdigit()), key=int)]
        return list(dict.fromkeys(c for names in added for c in names))

    def read(self, table: str) -> DataFrame:
        """The present rows of a table with all columns it ever had, as text."""
        return self.store(table).read().select(*[F.col("image.fields")[c].alias(c) for c in self.columns(table)])

    def rows(self) -> DataFrame:
        """The present rows of all tables: table_name, row_key and row_image (JSON text)."""
        out = self.spark.createDataFrame([], "table_name string, row_key string, row_image string")
        for t in self.tables():
            out = out.unionByName(self.store(t).read().select(
                F.lit(t).alias("table_name"), "image.row_key", F.to_json("image.fields").alias("row_image")))
        return out

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Apply one batch. A batch that is applied again changes nothing."""
        changes = changes.persist()
        try:
            names = F.array_union(*[F.coalesce(F.map_keys(f"{r}.fields"), F.array().cast("array<string>")) for r in ("before_row", "after_row")])
            seen = changes.select("table_name", F.explode(names).alias("c")).groupBy("table_name").agg(F.sort_array(F.collect_set("c")).alias("columns")).collect()

            def update(r) -> None:
                table, known = r["table_name"], set(self.columns(r["table_name"]))
                new = [c for c in r["columns"] if c not in known]
                if new:
                    put_text(self.spark, f"{self.path}/{table}/columns/{batch_id}", json.dumps(new))
                self.store(table).upsert(C.changelog(changes.filter(F.col("table_name") == table)), batch_id)

            with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
                list(pool.map(update, seen))
        finally:
            changes.unpersist()


def start_mirror(stream: DataFrame, mirror: Mirror, databases: list[str], checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep `mirror` current from a stream of change messages."""
    writer = keyed_changes(stream, databases).writeStream.foreachBatch(mirror.apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
