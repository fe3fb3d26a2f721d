"""Queries that look after the stored change feed: what it lost, and what it
may no longer hold. Each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.erasure import PersonalFields, erased_groups, purge_messages, purge_rows
from tidepool.operators.lost_changes import lost_changes
from tidepool.plans.changes import ORDER_INFO, USER_INFO, catalogue, feed_changes, key_change_lineage, merge_changes_into_table
from tidepool.session import Scratch, new_run_dir, read_table

#: What goes when a user is erased. Their orders stay countable.
USER_DATA = [PersonalFields(USER_INFO, "id"),
             PersonalFields(ORDER_INFO, "user_id", erased=("consignee", "consignee_tel", "delivery_address", "order_comment"))]


def lost_changes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns whose value before a change is not what the previous change of
    the row left, for every declared table. A feed without losses has none."""
    declared = catalogue(spark, tables_dir)
    types = [r["data_type"] for r in declared.select("data_type").distinct().collect()]
    return lost_changes(spark, feed_changes(spark, tables_dir), declared, types).withColumn("key_value", F.col("key_value").try_cast("bigint"))


def erased_users_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed without the personal data of deleted users. A user who
    only changed ids is not deleted. Writes the purged feed and, beside it, the
    purged snapshot; returns the feed."""
    lineage = Scratch(spark, "user-ids").keep(key_change_lineage(spark, tables_dir).select("id", "entity_id"))
    erased = Scratch(spark, "erased-users").keep(erased_groups(lineage, merge_changes_into_table(spark, tables_dir)))
    out = new_run_dir(spark, "purged")
    purge_rows(read_table(spark, tables_dir, "user_info_snapshot"), erased, "id").write.parquet(f"{out}/user_info_snapshot.parquet")
    purge_messages(read_table(spark, tables_dir, "binlog_messages"), erased, USER_DATA).write.parquet(f"{out}/binlog_messages.parquet")
    return read_table(spark, out, "binlog_messages")
