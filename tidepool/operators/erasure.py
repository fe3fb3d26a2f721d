"""Remove the personal data of erased people from stored change messages.

Messages stay, and so do their positions, keys and amounts; only the fields
that tell about the person go. Which messages are concerned is decided on ids
alone, so a message's text is joined once, on its own number, however many
messages one person has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions import jsonv
from tidepool.operators import changes as C


@dataclass(frozen=True)
class PersonalFields:
    """Where a table tells about people: `person` is the field that holds their
    id. Of their images the fields in `erased` go, or all but those in `kept`."""

    table: str
    person: str
    erased: tuple[str, ...] = ()
    kept: tuple[str, ...] = ()

    def goes(self, name: Column) -> Column:
        return name.isin(*self.erased) if self.erased else ~name.isin(self.person, *self.kept)


def erased_groups(lineage: DataFrame, present: DataFrame) -> DataFrame:
    """Ids of the groups (id, entity_id) of which no id is `present` (id)."""
    seen = lineage.join(present.select("id", F.lit(1).alias("here")), "id", "left")
    gone = seen.groupBy("entity_id").agg(F.count("here").alias("n")).filter("n = 0")
    return lineage.join(gone, "entity_id", "left_semi").select("id")


def _goes(field: Column, rules: list[PersonalFields]) -> Column:
    out = F.lit(False)
    for r in rules:
        out = F.when(F.col("table_name") == r.table, r.goes(field)).otherwise(out)
    return out


def _without(parent: Column, rules: list[PersonalFields]) -> Column:
    """A change event as a map, its images without the erased fields."""
    def purged(name: Column, image: Column) -> Column:
        fields = jsonv.as_map(image)
        goes = F.lit(False)
        for r in rules:
            goes = F.when(F.col("table_name") == r.table, F.array_contains("images", name)).otherwise(goes)
        left = F.map_filter(fields, lambda field, _: ~_goes(field, rules))
        return F.when(goes & fields.isNotNull(), F.to_variant_object(left)).otherwise(image)
    return F.transform_values(parent, purged)


def purge_messages(messages: DataFrame, erased: DataFrame, rules: list[PersonalFields]) -> DataFrame:
    """msg_id and value of every message, without what `rules` name of the
    people in `erased` (id, each once).

    Both images of a change are judged by themselves, and wrapped events stay
    wrapped. Text in these tables' topics that is no change can't be searched,
    so it goes as a whole. Every other value stays as it is, and a second purge
    changes nothing.
    """
    names = [r.table for r in rules]
    of = {r.table: r.person for r in rules}

    def person(image: str) -> Column:
        out = F.lit(None).cast("bigint")
        for table, field in of.items():
            out = F.when(C.table_name() == table, C.typed_value(jsonv.get(F.col(image), f"$.{field}", "variant"), "bigint")).otherwise(out)
        return F.struct(F.lit(image).alias("image"), out.alias("id"))

    changes = C.read_changes(messages, tables=names)
    ids = changes.select("seq", F.explode(F.array(person("before"), person("after"))).alias("p")).select("seq", "p.*")
    hits = ids.filter("id is not null").join(erased, "id", "left_semi").groupBy(F.col("seq").alias("msg_id")).agg(F.collect_set("image").alias("images"))

    parts = F.split("topic", "[.]")
    own = messages.select("msg_id", "topic", "value", F.concat_ws(".", F.get(parts, 1), F.get(parts, 2)).alias("table_name"))
    concerned = F.coalesce(F.col("table_name").isin(*names), F.lit(False))
    raw = jsonv.parse_object(F.col("value"))
    payload = jsonv.get(raw, "$.payload", "variant")
    wrapped = jsonv.present(raw, "$.payload")
    op = F.when(wrapped, jsonv.get(payload, "$.op")).otherwise(jsonv.get(raw, "$.op"))
    readable = F.coalesce(op.isin(*C.CHANGE_OPS), F.lit(False))
    event = F.to_json(F.when(wrapped, F.transform_values(jsonv.as_map(raw), lambda k, v: F.when(
        k == "payload", F.to_variant_object(_without(jsonv.as_map(v), rules))).otherwise(v))).otherwise(_without(jsonv.as_map(raw), rules)))
    searched = own.filter(concerned).join(hits, "msg_id", "left").select(
        "msg_id", F.when(F.col("images").isNotNull(), event).when(readable, F.col("value")).alias("value"))
    return own.filter(~concerned).select("msg_id", "value").unionByName(searched)


def purge_rows(rows: DataFrame, erased: DataFrame, key: str) -> DataFrame:
    """A table's rows, of which those of erased people keep only their key."""
    marked = rows.join(erased.select(F.col("id").alias(key), F.lit(True).alias("_erased")), key, "left")
    return marked.select(*[c if c == key else F.when(F.col("_erased").isNull(), F.col(c)).alias(c) for c in rows.columns])
