"""Collector ingest and archive backfill: day folders, pruning, overwrite."""

from pyspark.sql import functions as F

from tests.helpers import rows_of
from tidepool.plans.jobs import ingest_collector, replay_archive
from tidepool.session import read_table


def test_backfill_reads_and_overwrites_only_its_days(spark, data_dir, scratch):
    hits = read_table(spark, f"{data_dir}/sf0.01", "collector_hits")
    ingested = ingest_collector(spark, hits, scratch, batch="all")
    days = sorted(r.dt for r in ingested.select("dt").distinct().collect())
    assert len(days) >= 4
    archive = spark.read.parquet(f"{scratch}/archive")
    assert rows_of(archive.select("dt", "payload")) == rows_of(ingested.select("dt", "payload"))

    first = replay_archive(spark, f"{scratch}/archive", f"{scratch}/out", days[0], days[1])
    n_first = first.count()
    from tidepool.sinks.writers import read_archive
    plan = read_archive(spark, f"{scratch}/archive", days[2], days[3])._jdf.queryExecution().executedPlan()
    assert "PartitionFilters: [isnotnull(dt" in plan.toString()
    replay_archive(spark, f"{scratch}/archive", f"{scratch}/out", days[2], days[3])
    again = replay_archive(spark, f"{scratch}/archive", f"{scratch}/out", days[0], days[1])
    assert again.count() == n_first
    all_out = spark.read.parquet(f"{scratch}/out/outputs")
    got_days = sorted(str(r.dt) for r in all_out.select("dt").distinct().collect())
    assert got_days == days[:4]
    # every payload of the chosen days is one message of the split
    payloads = ingested.filter((F.col("dt") >= days[0]) & (F.col("dt") <= days[1])).count()
    assert again.filter(F.col("route").isin("rejected", "start", "page")).count() == payloads
    seqs = sorted(r.seq for r in again.filter("route != 'display'").select("seq").collect())
    assert seqs == list(range(1, payloads + 1))


def test_first_visit_merge_equals_whole_table(spark, data_dir):
    from tidepool.plans import logs
    folder = f"{data_dir}/sf0.01"
    merged = logs.first_visit_state_merge(spark, folder)
    assert rows_of(merged.select("mid", "first_seq", "first_visit_date")) == rows_of(
        logs.first_visits(spark, folder))
