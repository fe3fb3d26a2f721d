"""Change-data operators over a Debezium-style change topic.

A message's value is a JSON change event, optionally wrapped as
``{"schema":..., "payload": event}``. A *change* is an event with op
``r`` (snapshot read), ``c`` (insert), ``u`` (update) or ``d`` (delete);
tombstones (null values), heartbeats and unparsable values are not changes.
Change order is the binlog position ``(source.file, source.pos, source.row)``;
messages at an equal position are redeliveries of one change.

Everything here is stateless per row except the changelog fold
(:func:`current_state`), which is a partially aggregated ``max_by`` per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions import jsonv
from tidepool.functions.timefn import timestamp_of_ms

CHANGE_OPS = ("r", "c", "u", "d")

# Operation names of the normalised envelope, by Debezium op code.
OPERATION_NAMES = {"r": "read", "c": "create", "u": "update", "d": "delete"}

POSITION = ("file", "pos", "row")

_NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _image(event: Column, name: str) -> Column:
    img = jsonv.get(event, f"$.{name}", "variant")
    return F.when(img.isNotNull() & ~F.is_variant_null(img), img)


def topic_filter(databases: list[str] | None = None, tables: list[str] | None = None) -> Column:
    """Topics of the listed databases and tables (``database.table``), whose
    names are the second and third dot-separated parts of the topic.

    The text searches reach the Parquet scan, so messages of other tables are
    skipped before any JSON is parsed; the parts then decide exactly."""
    topic, parts = F.col("topic"), F.split("topic", "[.]")
    cond = F.lit(True)
    for names, own in ((databases, F.get(parts, 1)), (tables, F.concat_ws(".", F.get(parts, 1), F.get(parts, 2)))):
        if names is not None:
            found = F.lit(False)
            for n in names:
                found = found | topic.contains(f".{n}")
            cond = cond & found & own.isin(*names)
    return cond


def read_changes(messages: DataFrame, databases: list[str] | None = None,
                 tables: list[str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Change messages as rows: seq (msg_id), topic, database, table, op,
    before/after (variant images, null where absent), file, pos, row,
    ts_ms (commit time, ms), arrived_at, and the message columns in `keep`.
    Redeliveries are kept.

    `databases` / `tables` (``database.table``) narrow the topics read before
    parsing; see :func:`topic_filter`."""
    if databases is not None or tables is not None:
        messages = messages.filter(topic_filter(databases, tables))
    parsed = messages.select(
        F.col("msg_id").alias("seq"), "topic", "arrived_at", *keep,
        F.explode(F.array(jsonv.parse_object(F.col("value")))).alias("raw"),
    )
    payload = jsonv.get(F.col("raw"), "$.payload", "variant")
    event = F.when(payload.isNotNull() & ~F.is_variant_null(payload), payload).otherwise(F.col("raw"))
    ev = parsed.select("seq", "topic", "arrived_at", *keep, event.alias("event"))
    parts = F.split(F.col("topic"), "[.]")
    e = F.col("event")
    out = ev.select(
        "seq", "topic",
        F.get(parts, 1).alias("database"),
        F.get(parts, 2).alias("table"),
        jsonv.get(e, "$.op").alias("op"),
        _image(e, "before").alias("before"),
        _image(e, "after").alias("after"),
        jsonv.get(e, "$.source.file").alias("file"),
        jsonv.get(e, "$.source.pos", "bigint").alias("pos"),
        jsonv.get(e, "$.source.row", "int").alias("row"),
        jsonv.get(e, "$.source.ts_ms", "bigint").alias("ts_ms"),
        "arrived_at", *keep,
    )
    return out.filter(F.col("op").isin(*CHANGE_OPS))


def table_name() -> Column:
    return F.concat_ws(".", F.col("database"), F.col("table"))


def select_tables(changes: DataFrame, databases: list[str], tables: list[str] | None = None,
                  pattern: str | None = None) -> DataFrame:
    """Changes of the listed databases; with `tables`, only those
    ``database.table`` names; with `pattern`, names matching the regular
    expression as a whole. Names match exactly, case included."""
    out = changes.filter(F.col("database").isin(*databases))
    if tables is not None:
        out = out.filter(table_name().isin(*tables))
    if pattern is not None:
        out = out.filter(table_name().rlike(f"^(?:{pattern})$"))
    return out


def after_position(file: str, pos: int, inclusive: bool = False) -> Column:
    """Changes strictly after (file, pos), or at or after with `inclusive`."""
    same = F.col("file") == F.lit(file)
    cmp = F.col("pos") >= F.lit(pos) if inclusive else F.col("pos") > F.lit(pos)
    return (F.col("file") > F.lit(file)) | (same & cmp)


def at_or_before(file: str, pos: int, pos_col: str = "pos") -> Column:
    """Changes at or before (file, pos); file names compare as text."""
    same = F.col("file") == F.lit(file)
    return (F.col("file") < F.lit(file)) | (same & (F.col(pos_col) <= F.lit(pos)))


def changes_since(changes: DataFrame, file: str, pos: int) -> DataFrame:
    """Only changes strictly after a binlog position; no snapshot."""
    return changes.filter(after_position(file, pos))


def drop_nulls_json(img: Column) -> Column:
    """JSON text of an object image without its null members."""
    return F.to_json(F.map_filter(jsonv.as_map(img), lambda _, v: ~F.is_variant_null(v)))


def normalize_changes(changes: DataFrame) -> DataFrame:
    """The four-field envelope: operation, data (the after image, or the before
    image of a delete; null members omitted), database, table; seq beside it."""
    op = F.col("op")
    operation = F.create_map(*[x for k, v in OPERATION_NAMES.items() for x in (F.lit(k), F.lit(v))])[op]
    data = F.when(op == "d", F.col("before")).otherwise(F.col("after"))
    return changes.select(
        "seq", operation.alias("operation"),
        F.when(data.isNotNull(), drop_nulls_json(data)).alias("data"),
        "database", "table",
    )


def envelope_json(normalized: DataFrame) -> Column:
    """The envelope as one JSON message; data is embedded as an object."""
    return F.to_json(F.struct(
        F.col("database"),
        F.try_parse_json(F.col("data")).alias("data"),
        F.col("operation"),
        F.col("table"),
    ))


def change_audit(changes: DataFrame) -> DataFrame:
    """Each change in full: both images as JSON text and the position."""
    return changes.select(
        "seq", "database", "table", "op",
        jsonv.to_json_text(F.col("before")).alias("before"),
        jsonv.to_json_text(F.col("after")).alias("after"),
        "file", "pos", "row",
    )


# --- typing by declared columns ---------------------------------------------------

def typed_value(v: Column, data_type: str) -> Column:
    """Cast one image value to a declared Spark type; null when it does not cast.

    Text comes from any scalar; numbers from numbers or numeric text; a date
    from days since epoch; a timestamp from epoch milliseconds (UTC).
    """
    dt = data_type.strip().lower()
    kind = jsonv.variant_kind(v)
    numeric = kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL")
    num_or_text = numeric | (kind == "STRING")
    if dt == "string":
        return F.when(jsonv.is_scalar(v), F.try_variant_get(v, "$", "string"))
    if dt == "date":
        n = F.when(num_or_text, F.try_variant_get(v, "$", "bigint"))
        return F.when(n.between(-719_162, 2_932_896), F.date_from_unix_date(n.cast("int")))
    if dt == "timestamp":
        n = F.when(num_or_text, F.try_variant_get(v, "$", "bigint"))
        return timestamp_of_ms(n)
    if dt == "boolean":
        return F.when((kind == "BOOLEAN") | (kind == "STRING"), F.try_variant_get(v, "$", "boolean"))
    return F.when(num_or_text, F.try_variant_get(v, "$", dt))


def typed_image(img: Column, columns: list[tuple[str, str]]) -> Column:
    """Struct of the declared columns (name, type) read from an object image;
    undeclared fields are dropped. Null when the image is null."""
    fields = []
    for name, data_type in columns:
        v = F.try_variant_get(img, f"$['{name}']", "variant")
        fields.append(typed_value(v, data_type).cast(data_type).alias(name))
    return F.when(img.isNotNull(), F.struct(*fields))


def cast_failures(changes: DataFrame, catalogue: DataFrame, types: list[str]) -> DataFrame:
    """Values lost by typing: one row per change message, image and declared
    column whose image holds a non-null value that casts to null.

    `catalogue` has table_name, column_name and data_type; `types` lists its
    distinct data types. A table's columns are joined as one array and checked
    inside the row, so only what is lost leaves it. Field names match exactly,
    so a field that differs only in case counts as absent.
    """
    def lost(image: str) -> Column:
        def check(c: Column) -> Column:
            v = jsonv.as_map(F.col(image))[c["column_name"]]
            ok = F.lit(False)
            for t in types:
                ok = F.when(c["data_type"] == t, typed_value(v, t).isNotNull()).otherwise(ok)
            return F.struct(F.lit(image).alias("image"), c["column_name"].alias("column_name"),
                            F.when(~F.is_variant_null(v) & ~ok, F.to_json(v)).alias("raw_value"))
        found = F.filter(F.transform("columns", check), lambda x: x["raw_value"].isNotNull())
        return F.when(F.col(image).isNotNull(), found).otherwise(F.array().cast("array<struct<image:string,column_name:string,raw_value:string>>"))

    columns = catalogue.groupBy("table_name").agg(F.collect_list(F.struct("column_name", "data_type")).alias("columns"))
    typed = changes.withColumn("table_name", table_name()).join(columns, "table_name")
    return typed.select("seq", "table_name", F.explode(F.concat(lost("before"), lost("after"))).alias("_l")).select("seq", "table_name", "_l.*")


def image_json(struct_col: Column) -> Column:
    return F.to_json(struct_col, {"timeZone": "UTC"})


def typed_changes(changes: DataFrame, table: str, columns: list[tuple[str, str]]) -> DataFrame:
    """Changes of one ``database.table`` with typed before/after structs
    (``before_row``/``after_row``)."""
    t = changes.filter(table_name() == table)
    return t.select(
        "seq", "op", "file", "pos", "row", "ts_ms", "arrived_at",
        typed_image(F.col("before"), columns).alias("before_row"),
        typed_image(F.col("after"), columns).alias("after_row"),
    )


def once_per_position(changes: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Redeliveries collapsed: per position, the copy with the lowest seq.
    ``min_by`` combines map-side, so repeated copies cost one row per task."""
    cols = [c for c in changes.columns]
    keys = list(extra_keys) + list(POSITION)
    agg = changes.groupBy(*keys).agg(F.min_by(F.struct(*cols), "seq").alias("_c"))
    return agg.select("_c.*")


def changelog(typed: DataFrame) -> DataFrame:
    """Rows of a continuous select over the typed table, one change at a time:
    +I for r and c, -U then +U for u (pos 0 and 1), -D for d.

    Output: file, pos_in_log, row, pos, row_kind, image (typed struct),
    ts_ms, seq, op."""
    op = F.col("op")
    b, a = F.col("before_row"), F.col("after_row")

    def r(kind: str, pos: int, img: Column) -> Column:
        return F.struct(F.lit(kind).alias("row_kind"), F.lit(pos).alias("pos"), img.alias("image"))

    rows = (
        F.when(op.isin("r", "c"), F.array(r("+I", 0, a)))
        .when(op == "u", F.array(r("-U", 0, b), r("+U", 1, a)))
        .when(op == "d", F.array(r("-D", 0, b)))
    )
    return typed.select(
        "file", F.col("pos").alias("pos_in_log"), "row", "ts_ms", "seq", "op",
        F.explode(rows).alias("_r"),
    ).select("file", "pos_in_log", "row", "_r.pos", "_r.row_kind", "_r.image", "ts_ms", "seq", "op")


def changelog_order() -> Column:
    return F.struct("file", "pos_in_log", "row", "pos")


def current_state(log: DataFrame, key: str) -> DataFrame:
    """The table a changelog describes: per key the last row in position order
    decides (+I/+U present with that row, -U/-D absent). Rows whose key is
    null are left out. Output: key_value and the typed columns (``image``).

    ``max_by`` over (position, pos) is a partial aggregate, so one hot key
    does not gather its rows into one task.
    """
    k = F.col("image")[key]
    keyed = log.filter(k.isNotNull()).withColumn("key_value", k)
    last = keyed.groupBy("key_value").agg(
        F.max_by(F.struct("row_kind", "image"), changelog_order()).alias("_last")
    )
    return last.filter(F.col("_last.row_kind").isin("+I", "+U")).select(
        "key_value", F.col("_last.image").alias("image")
    )
