"""Named change-feed queries. Each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import jsonv
from tidepool.functions.timefn import day_of_ms, epoch_ms, hour_of_ms, timestamp_of_ms
from tidepool.operators import changes as C
from tidepool.operators.graph import connected_components
from tidepool.operators.ranking import global_sequence, neighbors_by_key
from tidepool.session import new_run_dir, read_table
from tidepool.sources.snapshots import snapshot_as_reads
from tidepool.sinks import writers

USER_INFO = "shopdb.user_info"
ORDER_INFO = "shopdb.order_info"

# Order of changelog rows: binlog position, then the row's place in its change.
_LOG_ORDER = ("file", "pos_in_log", "row", "pos")

# Most rows of a column catalogue that is sent to all tasks.
MAX_CATALOGUE_ROWS = 100_000


def feed_changes(spark: SparkSession, tables_dir: str, databases: list[str] | None = None,
             tables: list[str] | None = None) -> DataFrame:
    return C.read_changes(read_table(spark, tables_dir, "binlog_messages"), databases, tables)


def catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "table_columns").dropDuplicates(["table_name", "column_name"])


def declared(spark: SparkSession, tables_dir: str, table: str) -> list[tuple[str, str]]:
    """Declared (column, type) pairs of one table, by ordinal."""
    cat = catalogue(spark, tables_dir).filter(F.col("table_name") == table)
    rows = cat.orderBy("ordinal").collect()  # the columns of one table
    return [(r["column_name"], r["data_type"]) for r in rows]


def key_of(spark: SparkSession, tables_dir: str, table: str) -> str:
    cat = catalogue(spark, tables_dir).filter((F.col("table_name") == table) & F.col("is_key"))
    keys = [r["column_name"] for r in cat.orderBy("ordinal").limit(2).collect()]
    if len(keys) != 1:
        raise ValueError(f"{table} needs exactly one key column, found {keys}")
    return keys[0]


def small(df: DataFrame) -> DataFrame:
    """`df` with a broadcast hint if it is small enough; it joins either way."""
    return F.broadcast(df) if df.limit(MAX_CATALOGUE_ROWS + 1).count() <= MAX_CATALOGUE_ROWS else df


# --- operators as queries -------------------------------------------------------------

def read_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    ch = feed_changes(spark, tables_dir)
    return ch.select(
        "seq", "topic", "op",
        jsonv.to_json_text(F.col("before")).alias("before"),
        jsonv.to_json_text(F.col("after")).alias("after"),
        "file", "pos", "row",
    )


def select_tables(spark: SparkSession, tables_dir: str, databases=("shopdb",),
                  tables=None, pattern=None) -> DataFrame:
    ch = C.select_tables(feed_changes(spark, tables_dir, list(databases), tables), list(databases),
                         tables, pattern)
    return ch.select("seq", "database", "table")


def changes_since(spark: SparkSession, tables_dir: str, file: str = "mysql-bin.000127",
                  pos: int = 0) -> DataFrame:
    return C.changes_since(feed_changes(spark, tables_dir), file, pos).select("seq", "file", "pos", "op")


def normalize_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.normalize_changes(feed_changes(spark, tables_dir))


def change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change in full, appended to a folder partitioned by database and
    table; returns what was written."""
    audit = C.change_audit(feed_changes(spark, tables_dir))
    path = new_run_dir(spark, "change-audit")
    audit.write.mode("append").partitionBy("database", "table").parquet(path)
    return spark.read.parquet(path).select("seq", "database", "table", "op", "before", "after")


def dedupe_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    ch = feed_changes(spark, tables_dir)
    return ch.groupBy("topic", "file", "pos", "row").agg(
        F.min("seq").alias("msg_id"),
        F.min_by("op", "seq").alias("op"),
        F.count(F.lit(1)).alias("copies"),
    ).select("msg_id", "topic", "file", "pos", "row", "op", "copies")


def typed_changes(spark: SparkSession, tables_dir: str, table: str = USER_INFO) -> DataFrame:
    t = C.typed_changes(feed_changes(spark, tables_dir, tables=[table]), table,
                        declared(spark, tables_dir, table))
    return t.select(
        "seq", "op", "file", "pos", "row",
        C.image_json(F.col("before_row")).alias("before_row"),
        C.image_json(F.col("after_row")).alias("after_row"),
    )


def _changelog(spark: SparkSession, tables_dir: str, table: str, once: bool = True) -> DataFrame:
    """Changelog of one table. With ``once=False`` redeliveries stay in: a fold
    by position (current state) gives the same answer from identical copies,
    and skipping the collapse saves a shuffle of the whole feed."""
    t = C.typed_changes(feed_changes(spark, tables_dir, tables=[table]), table,
                        declared(spark, tables_dir, table))
    return C.changelog(C.once_per_position(t) if once else t)


def changelog(spark: SparkSession, tables_dir: str, table: str = USER_INFO) -> DataFrame:
    log = _changelog(spark, tables_dir, table)
    return log.select("file", "pos_in_log", "row", F.col("pos").cast("int").alias("pos"),
                      "row_kind", C.image_json(F.col("image")).alias("row_image"))


def table_state(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The present rows of a captured table in its declared columns."""
    log = _changelog(spark, tables_dir, table, once=False)
    return C.current_state(log, key_of(spark, tables_dir, table)).select("image.*")


def current_state(spark: SparkSession, tables_dir: str, table: str = USER_INFO) -> DataFrame:
    """The present contents of a table from its changelog, registered as a SQL
    view named after the table (``shopdb_user_info``)."""
    key = key_of(spark, tables_dir, table)
    state = C.current_state(_changelog(spark, tables_dir, table, once=False), key)
    out = state.select(F.col("key_value").cast("bigint").alias("key_value"),
                       C.image_json(F.col("image")).alias("row_image"))
    out.createOrReplaceTempView(table.replace(".", "_"))
    return out


def current_state_as_of(spark: SparkSession, tables_dir: str, table: str = USER_INFO,
                        file: str = "mysql-bin.000127", pos: int = 0) -> DataFrame:
    key = key_of(spark, tables_dir, table)
    log = _changelog(spark, tables_dir, table, once=False).filter(
        C.at_or_before(file, pos, "pos_in_log"))
    state = C.current_state(log, key)
    return state.select(F.col("key_value").cast("bigint").alias("key_value"),
                        C.image_json(F.col("image")).alias("row_image"))


def user_info_columns(spark: SparkSession, tables_dir: str) -> list[tuple[str, str]]:
    return declared(spark, tables_dir, USER_INFO)


def _snapshot_changelog(spark: SparkSession, tables_dir: str, cols) -> DataFrame:
    """The snapshot as +I rows placed before every change."""
    snap = read_table(spark, tables_dir, "user_info_snapshot").select(
        *[F.col(n).cast(t).alias(n) for n, t in cols])
    reads = snapshot_as_reads(snap)
    return reads.select(
        "file", F.col("pos").alias("pos_in_log"), "row", F.lit(0).alias("pos"),
        F.lit("+I").alias("row_kind"), F.col("after_row").alias("image"),
        F.lit(None).cast("bigint").alias("ts_ms"), F.lit(0).cast("bigint").alias("seq"), "op",
    )


def merge_changes_into_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch upsert of the user_info changes into the snapshot table.

    The snapshot is version 1 of a versioned table; the merged contents are
    written as the next version, which readers then take as current.
    """
    cols = user_info_columns(spark, tables_dir)
    table = writers.VersionedTable(spark, new_run_dir(spark, "user-info-table"))
    snap = read_table(spark, tables_dir, "user_info_snapshot").select(
        *[F.col(n).cast(t).alias(n) for n, t in cols])
    table.write(snap)
    merged = merge_into(spark, table, _changelog(spark, tables_dir, USER_INFO, once=False), cols, "id")
    return merged


def merge_into(spark: SparkSession, table: writers.VersionedTable, log: DataFrame,
               cols: list[tuple[str, str]], key: str) -> DataFrame:
    """Fold a changelog into the current version of `table` and write the result
    as a new version. The current rows count as inserts before every change."""
    current = table.read()
    image = F.struct(*[F.col(n).alias(n) for n, _ in cols])
    base = current.select(
        F.lit("").alias("file"), F.lit(-1).cast("bigint").alias("pos_in_log"),
        F.lit(-1).alias("row"), F.lit(0).alias("pos"), F.lit("+I").alias("row_kind"),
        image.alias("image"), F.lit(None).cast("bigint").alias("ts_ms"),
        F.lit(0).cast("bigint").alias("seq"), F.lit("r").alias("op"),
    )
    state = C.current_state(base.unionByName(log), key).select("image.*")
    version = table.write(state)
    return table.read(version)


def user_info_sql_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """shopdb.user_info from the feed alone, typed, as the SQL view
    ``user_info``. The stream re-registers the view after every batch, so the
    SQL answer follows the feed as it arrives."""
    from tidepool.streaming.change_stream import current_state_stream_run
    cols = user_info_columns(spark, tables_dir)
    current_state_stream_run(spark, tables_dir, USER_INFO, cols, "id", view="user_info")
    return spark.sql("SELECT * FROM user_info")


def typed_cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image values that typing turns into null, per message, image and column."""
    cat = catalogue(spark, tables_dir)
    types = [r["data_type"] for r in cat.select("data_type").distinct().collect()]
    return C.cast_failures(feed_changes(spark, tables_dir), cat, types)


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level image fields the catalogue does not declare, per table, with
    when they were first committed and how many messages carry them."""
    cat = small(catalogue(spark, tables_dir))
    ch = feed_changes(spark, tables_dir).withColumn("table_name", C.table_name())
    known_tables = cat.select("table_name").distinct()
    ch = ch.join(known_tables, "table_name", "left_semi")
    keys = F.array_distinct(F.concat(
        F.coalesce(F.map_keys(jsonv.as_map(F.col("before"))), F.array().cast("array<string>")),
        F.coalesce(F.map_keys(jsonv.as_map(F.col("after"))), F.array().cast("array<string>")),
    ))
    fields = ch.select("seq", "table_name", "ts_ms", F.explode(keys).alias("field"))
    undeclared = fields.join(
        cat.select("table_name", F.col("column_name").alias("field")), ["table_name", "field"], "left_anti"
    )
    return undeclared.groupBy("table_name", "field").agg(
        timestamp_of_ms(F.min("ts_ms")).alias("first_seen"),
        F.count(F.lit(1)).alias("messages"),
    )


def change_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    ch = feed_changes(spark, tables_dir)
    return ch.groupBy(day_of_ms(F.col("ts_ms")).alias("day"), "database", "table", "op").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(F.struct(*C.POSITION)).alias("changes"),
    )


def change_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    ch = feed_changes(spark, tables_dir)
    lag = F.try_subtract(epoch_ms(F.col("arrived_at")), F.col("ts_ms"))
    return ch.groupBy("database", "table", hour_of_ms(F.col("ts_ms")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.max(lag).alias("max_lag_ms"),
        F.count(F.when(lag > 60_000, 1)).alias("over_minute"),
    )


def order_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order creations and status changes, one change at a time."""
    ch = C.once_per_position(
        feed_changes(spark, tables_dir, tables=[ORDER_INFO]).filter(C.table_name() == ORDER_INFO),
        extra_keys=("topic",))
    status_b = C.typed_value(jsonv.get(F.col("before"), "$.order_status", "variant"), "string")
    status_a = C.typed_value(jsonv.get(F.col("after"), "$.order_status", "variant"), "string")
    order_id = C.typed_value(jsonv.get(F.col("after"), "$.id", "variant"), "bigint")
    op = F.col("op")
    keep = op.isin("c", "r") | ((op == "u") & ~status_b.eqNullSafe(status_a))
    return ch.filter(keep).select(
        order_id.alias("order_id"),
        F.col("ts_ms").alias("changed_at_ms"),
        F.when(op == "u", status_b).alias("from_status"),
        status_a.alias("to_status"),
    )


def snapshot_then_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot as reads, then the later user_info changes, numbered 1..n
    in that order by a distributed ranking."""
    snap = read_table(spark, tables_dir, "user_info_snapshot").select(
        F.lit(0).alias("grp"), F.col("id").alias("snap_id"),
        F.lit(None).cast("string").alias("file"), F.lit(None).cast("bigint").alias("pos"),
        F.lit(None).cast("int").alias("row"), F.lit(None).cast("bigint").alias("msg_id"),
        F.lit("r").alias("op"), F.lit("snapshot").alias("source"), F.col("id").alias("id"),
    )
    ch = feed_changes(spark, tables_dir, tables=[USER_INFO]).filter(C.table_name() == USER_INFO)
    img = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    feed = ch.select(
        F.lit(1).alias("grp"), F.lit(None).cast("bigint").alias("snap_id"),
        "file", "pos", "row", F.col("seq").alias("msg_id"), "op", F.lit("feed").alias("source"),
        C.typed_value(jsonv.get(img, "$.id", "variant"), "bigint").alias("id"),
    )
    order = [F.col(c).asc_nulls_first() for c in ("grp", "snap_id", "file", "pos", "row", "msg_id")]
    ranked = global_sequence(spark, snap.unionByName(feed), order, "seq")
    return ranked.select("seq", "op", "source", "id")


def _user_info_presence_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = user_info_columns(spark, tables_dir)
    log = _changelog(spark, tables_dir, USER_INFO)
    return _snapshot_changelog(spark, tables_dir, cols).unionByName(log)


def orphan_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates and deletes whose before id is not present just before them.

    Presence of an id is decided by its previous changelog row (the snapshot
    counts as an insert before everything). The previous row comes from a
    segmented scan, so one id with a huge history does not fill one task."""
    log = _user_info_presence_log(spark, tables_dir).withColumn("id", F.col("image")["id"])
    prev = neighbors_by_key(spark, log, "id", list(_LOG_ORDER), carry=["row_kind"])
    removal = prev.filter(F.col("row_kind").isin("-U", "-D"))
    orphan = removal.filter(~F.coalesce(F.col("prev_row_kind").isin("+I", "+U"), F.lit(False)))
    return orphan.select("seq", "op", F.col("id").cast("bigint").alias("id"))


def user_info_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each user_info row with its validity interval: a
    version ends when the next changelog row of the same id is committed."""
    log = (_user_info_presence_log(spark, tables_dir)
           .withColumn("id", F.col("image")["id"])
           .withColumn("is_version", F.col("row_kind").isin("+I", "+U")))
    nb = neighbors_by_key(spark, log, "id", list(_LOG_ORDER), carry=["ts_ms"], counted="is_version")
    versions = nb.filter("is_version")
    return versions.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("number").cast("int").alias("version"),
        F.col("ts_ms").alias("valid_from_ms"),
        F.col("next_ts_ms").alias("valid_to_ms"),
        C.image_json(F.col("image")).alias("row_image"),
    )


def key_change_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that one user_info row carried through key changes, grouped by
    connected components; entity_id is the least id of the group."""
    ch = feed_changes(spark, tables_dir, tables=[USER_INFO]).filter(C.table_name() == USER_INFO)
    bid = C.typed_value(jsonv.get(F.col("before"), "$.id", "variant"), "bigint")
    aid = C.typed_value(jsonv.get(F.col("after"), "$.id", "variant"), "bigint")
    ids_feed = ch.select(F.explode(F.array(bid, aid)).alias("id")).filter(F.col("id").isNotNull())
    ids_snap = read_table(spark, tables_dir, "user_info_snapshot").select(F.col("id").cast("bigint"))
    ids = ids_feed.unionByName(ids_snap).distinct()
    links = (C.once_per_position(ch.select("seq", "op", "file", "pos", "row",
                                           bid.alias("a"), aid.alias("b")))
             .filter((F.col("op") == "u") & F.col("a").isNotNull() & F.col("b").isNotNull()
                     & (F.col("a") != F.col("b")))
             .select("a", "b"))
    labels = connected_components(spark, links, "a", "b")
    hops = links.join(labels.withColumnRenamed("id", "a"), "a").groupBy("component").agg(
        F.count(F.lit(1)).alias("hops"))
    named = ids.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))  # no null keys meet in one task
    out = named.join(hops, "component", "left")
    return out.select(
        "id",
        F.col("component").alias("entity_id"),
        F.coalesce(F.col("hops"), F.lit(0)).cast("bigint").alias("hops"),
    )


def _snapshot_json(spark: SparkSession, tables_dir: str, date_as_days: bool) -> DataFrame:
    snap = read_table(spark, tables_dir, "user_info_snapshot")
    cols = []
    for f in snap.schema.fields:
        t = f.dataType.typeName()
        c = F.col(f.name)
        if t in ("timestamp", "timestamp_ntz"):
            c = F.unix_millis(c.cast("timestamp"))
        elif t == "date" and date_as_days:
            c = F.unix_date(c)
        cols.append(c.alias(f.name))
    return snap.select(F.to_json(F.struct(*cols)).alias("row_json"))


def user_info_envelope_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot then changes of user_info as envelopes, printed with a label to
    a text sink; returns the rows printed."""
    snap = _snapshot_json(spark, tables_dir, date_as_days=False).select(
        F.lit(0).cast("bigint").alias("seq"), F.lit("read").alias("operation"),
        F.col("row_json").alias("data"), F.lit("shopdb").alias("database"),
        F.lit("user_info").alias("table"))
    ch = feed_changes(spark, tables_dir, tables=[USER_INFO]).filter(C.table_name() == USER_INFO)
    env = snap.unionByName(C.normalize_changes(ch))
    out = env.select("seq", "operation", "data",
                     F.concat(F.lit("envelope:"), C.envelope_json(env)).alias("line"))
    writers.tap(out, new_run_dir(spark, "envelope-preview"), "", value_col="line")
    return out


def user_info_raw_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot then every user_info change in full, written as JSON lines."""
    snap = _snapshot_json(spark, tables_dir, date_as_days=True).select(
        F.lit(0).cast("bigint").alias("seq"), F.lit("shopdb").alias("database"),
        F.lit("user_info").alias("table"), F.lit("r").alias("op"),
        F.lit(None).cast("string").alias("before"), F.col("row_json").alias("after"))
    ch = C.change_audit(feed_changes(spark, tables_dir, tables=[USER_INFO]).filter(C.table_name() == USER_INFO))
    out = snap.unionByName(ch.select("seq", "database", "table", "op", "before", "after"))
    lines = out.select(F.to_json(F.struct(
        "seq", "database", "table", "op",
        F.try_parse_json("before").alias("before"), F.try_parse_json("after").alias("after"),
    )).alias("value"))
    writers.tap(lines, new_run_dir(spark, "raw-dump"), "")
    return out


# --- result SQL (DuckDB) -------------------------------------------------------------
# Plain-SQL statements of what some of the queries above return, over the
# landed tables registered as views. Tests compare the queries with them.

CHANGE_EVENTS_SQL = r"""
WITH t AS (
  SELECT msg_id, topic, arrived_at,
         CASE WHEN regexp_matches(value, '^\s*\{') THEN try_cast(value AS JSON) END AS j
  FROM binlog_messages
), e AS (
  SELECT msg_id, topic, arrived_at,
         CASE WHEN json_type(j, '$.payload') IS NOT NULL AND json_type(j, '$.payload') <> 'NULL'
              THEN json_extract(j, '$.payload') ELSE j END AS ev
  FROM t
), ch AS (
  SELECT msg_id AS seq, topic,
         split_part(topic, '.', 2) AS database, split_part(topic, '.', 3) AS "table",
         json_extract_string(ev, '$.op') AS op,
         json_extract(ev, '$.before') AS before_j, json_extract(ev, '$.after') AS after_j,
         json_extract_string(ev, '$.source.file') AS file,
         try_cast(json_extract_string(ev, '$.source.pos') AS BIGINT) AS pos,
         try_cast(json_extract_string(ev, '$.source.row') AS INTEGER) AS "row",
         try_cast(json_extract_string(ev, '$.source.ts_ms') AS BIGINT) AS ts_ms,
         arrived_at
  FROM e WHERE json_extract_string(ev, '$.op') IN ('r', 'c', 'u', 'd')
)
"""

SELECT_TABLES_SQL = CHANGE_EVENTS_SQL + """
SELECT seq, database, "table" FROM ch WHERE database IN ('shopdb')
"""

CHANGES_SINCE_SQL = CHANGE_EVENTS_SQL + """
SELECT seq, file, pos, op FROM ch
WHERE file > 'mysql-bin.000127' OR (file = 'mysql-bin.000127' AND pos > 0)
"""

DEDUPE_CHANGES_SQL = CHANGE_EVENTS_SQL + """
SELECT min(seq) AS msg_id, topic, file, pos, "row", arg_min(op, seq) AS op, count(*) AS copies
FROM ch GROUP BY topic, file, pos, "row"
"""

CHANGE_COUNTS_DAILY_SQL = CHANGE_EVENTS_SQL + """
SELECT CAST(CAST(make_timestamp(ts_ms * 1000) AS DATE) AS VARCHAR) AS day, database, "table", op,
       count(*) AS messages, count(DISTINCT (file, pos, "row")) AS changes
FROM ch GROUP BY 1, 2, 3, 4
"""

CHANGE_LAG_REPORT_SQL = CHANGE_EVENTS_SQL + """
SELECT database, "table", make_timestamp((ts_ms - ts_ms % 3600000) * 1000) AS hour,
       count(*) AS messages, max((epoch_us(arrived_at) // 1000) - ts_ms) AS max_lag_ms,
       count(*) FILTER (WHERE (epoch_us(arrived_at) // 1000) - ts_ms > 60000) AS over_minute
FROM ch GROUP BY 1, 2, 3
"""

ORDER_STATUS_TRANSITIONS_SQL = CHANGE_EVENTS_SQL + """
, once AS (
  SELECT arg_min(op, seq) AS op, arg_min(before_j, seq) AS b, arg_min(after_j, seq) AS a,
         arg_min(ts_ms, seq) AS ts_ms
  FROM ch WHERE database = 'shopdb' AND "table" = 'order_info'
  GROUP BY topic, file, pos, "row"
)
SELECT try_cast(json_extract_string(a, '$.id') AS BIGINT) AS order_id, ts_ms AS changed_at_ms,
       CASE WHEN op = 'u' THEN json_extract_string(b, '$.order_status') END AS from_status,
       json_extract_string(a, '$.order_status') AS to_status
FROM once
WHERE op IN ('c', 'r')
   OR (op = 'u' AND json_extract_string(b, '$.order_status')
                    IS DISTINCT FROM json_extract_string(a, '$.order_status'))
"""

_USER_INFO_LOG_SQL = CHANGE_EVENTS_SQL + """
, ui AS (SELECT * FROM ch WHERE database = 'shopdb' AND "table" = 'user_info'),
log AS (
  SELECT file, pos, "row", 0 AS p,
         CASE WHEN op IN ('r', 'c') THEN '+I' WHEN op = 'u' THEN '-U' ELSE '-D' END AS kind,
         CASE WHEN op IN ('r', 'c') THEN after_j ELSE before_j END AS img
  FROM ui
  UNION ALL
  SELECT file, pos, "row", 1 AS p, '+U' AS kind, after_j AS img FROM ui WHERE op = 'u'
), typed AS (
  SELECT file, pos, "row", p, kind,
    try_cast(json_extract_string(img, '$.id') AS BIGINT) AS id,
    json_extract_string(img, '$.login_name') AS login_name,
    json_extract_string(img, '$.nick_name') AS nick_name,
    json_extract_string(img, '$.name') AS name,
    json_extract_string(img, '$.phone_num') AS phone_num,
    json_extract_string(img, '$.email') AS email,
    json_extract_string(img, '$.gender') AS gender,
    CAST(DATE '1970-01-01' + try_cast(json_extract_string(img, '$.birthday') AS INTEGER) AS DATE) AS birthday,
    make_timestamp(try_cast(json_extract_string(img, '$.create_time') AS BIGINT) * 1000) AS create_time,
    make_timestamp(try_cast(json_extract_string(img, '$.operate_time') AS BIGINT) * 1000) AS operate_time,
    json_extract_string(img, '$.user_level') AS user_level
  FROM log
)
"""

_USER_INFO_FOLD_SQL = """
SELECT id, login_name, nick_name, name, phone_num, email, gender, birthday,
       create_time, operate_time, user_level
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY file DESC, pos DESC, "row" DESC, p DESC) AS rn
  FROM rows_in_order WHERE id IS NOT NULL
) WHERE rn = 1 AND kind IN ('+I', '+U')
"""

USER_INFO_SQL_TABLE_SQL = _USER_INFO_LOG_SQL + """
, rows_in_order AS (SELECT * FROM typed)
""" + _USER_INFO_FOLD_SQL

MERGE_CHANGES_INTO_TABLE_SQL = _USER_INFO_LOG_SQL + """
, rows_in_order AS (
  SELECT '' AS file, -1 AS pos, -1 AS "row", 0 AS p, '+I' AS kind, id, login_name, nick_name, name,
         phone_num, email, gender, birthday, timezone('UTC', create_time) AS create_time,
         timezone('UTC', operate_time) AS operate_time, user_level
  FROM user_info_snapshot
  UNION ALL
  SELECT * FROM typed
)
""" + _USER_INFO_FOLD_SQL

SNAPSHOT_THEN_CHANGES_SQL = CHANGE_EVENTS_SQL + """
, rows_in_order AS (
  SELECT 0 AS grp, id AS snap_id, NULL AS file, NULL AS pos, NULL AS "row", NULL AS msg_id,
         'r' AS op, 'snapshot' AS source, id
  FROM user_info_snapshot
  UNION ALL
  SELECT 1, NULL, file, pos, "row", seq, op, 'feed',
         try_cast(json_extract_string(CASE WHEN op = 'd' THEN before_j ELSE after_j END, '$.id') AS BIGINT)
  FROM ch WHERE database = 'shopdb' AND "table" = 'user_info'
)
SELECT row_number() OVER (ORDER BY grp, snap_id NULLS FIRST, file NULLS FIRST, pos NULLS FIRST,
                                   "row" NULLS FIRST, msg_id NULLS FIRST) AS seq,
       op, source, id
FROM rows_in_order
"""

ORPHAN_CHANGES_SQL = _USER_INFO_LOG_SQL + """
, once AS (
  SELECT file, pos, "row", min(seq) AS seq, arg_min(op, seq) AS op
  FROM ui GROUP BY file, pos, "row"
), rows_in_order AS (
  SELECT '' AS file, -1 AS pos, -1 AS "row", 0 AS p, '+I' AS kind, id FROM user_info_snapshot
  UNION ALL
  SELECT DISTINCT file, pos, "row", p, kind, id FROM typed
), prev AS (
  SELECT *, lag(kind) OVER (PARTITION BY id ORDER BY file, pos, "row", p) AS prev_kind
  FROM rows_in_order WHERE id IS NOT NULL
)
SELECT o.seq, o.op, prev.id
FROM prev JOIN once o USING (file, pos, "row")
WHERE prev.kind IN ('-U', '-D') AND (prev.prev_kind IS NULL OR prev.prev_kind NOT IN ('+I', '+U'))
"""

KEY_CHANGE_LINEAGE_SQL = CHANGE_EVENTS_SQL + """
, ui AS (
  SELECT *, try_cast(json_extract_string(before_j, '$.id') AS BIGINT) AS bid,
            try_cast(json_extract_string(after_j, '$.id') AS BIGINT) AS aid
  FROM ch WHERE database = 'shopdb' AND "table" = 'user_info'
), links AS (
  SELECT DISTINCT file, pos, "row", bid AS a, aid AS b FROM ui
  WHERE op = 'u' AND bid IS NOT NULL AND aid IS NOT NULL AND bid <> aid
), ids AS (
  SELECT id FROM user_info_snapshot
  UNION SELECT bid FROM ui WHERE bid IS NOT NULL
  UNION SELECT aid FROM ui WHERE aid IS NOT NULL
), edges AS (
  SELECT a AS u, b AS v FROM links UNION SELECT b, a FROM links
), reach AS (
  WITH RECURSIVE r(id, other) AS (
    SELECT id, id FROM ids
    UNION
    SELECT r.id, e.v FROM r JOIN edges e ON e.u = r.other
  )
  SELECT id, min(other) AS entity_id FROM r GROUP BY id
), hops AS (
  SELECT reach.entity_id, count(*) AS hops FROM links JOIN reach ON reach.id = links.a
  GROUP BY reach.entity_id
)
SELECT reach.id, reach.entity_id, coalesce(hops.hops, 0) AS hops
FROM reach LEFT JOIN hops USING (entity_id)
"""

SCHEMA_DRIFT_REPORT_SQL = CHANGE_EVENTS_SQL + """
, cat AS (SELECT DISTINCT table_name, column_name FROM table_columns),
keys AS (
  SELECT DISTINCT seq, database || '.' || "table" AS table_name, ts_ms, k AS field
  FROM (
    SELECT seq, database, "table", ts_ms,
           unnest(list_concat(coalesce(CASE WHEN json_type(before_j) = 'OBJECT' THEN json_keys(before_j) END, []),
                              coalesce(CASE WHEN json_type(after_j) = 'OBJECT' THEN json_keys(after_j) END, []))) AS k
    FROM ch
  )
)
SELECT table_name, field, make_timestamp(min(ts_ms) * 1000) AS first_seen, count(*) AS messages
FROM keys
WHERE table_name IN (SELECT table_name FROM cat)
  AND (table_name, field) NOT IN (SELECT (table_name, column_name) FROM cat)
GROUP BY 1, 2
"""
