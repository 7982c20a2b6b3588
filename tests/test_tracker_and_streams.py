"""Tracker merges and streaming jobs: latest publication wins, exactly once."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from threading import Event

from pyspark.sql import functions as F

from marketheat import config
from marketheat.operators.merge_store import MergedTable
from marketheat.operators.tracker import current_rows, latest_publication
from marketheat.plans import ingest, mining, streams
from marketheat.streaming import jobs
from tests.conftest import same_rows, spark_rows, table_dir

COLS = "REGION_TYPE string, REGION string, PERIOD_END string, PERIOD_DURATION int, PROPERTY_TYPE string, MEDIAN_SALE_PRICE double, LAST_UPDATED timestamp"


def rows(spark, data):
    return spark.createDataFrame(data, COLS)


def test_latest_publication_wins_and_merge_is_idempotent(spark, scratch):
    # Tracker rows made up for the test.
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    a = rows(spark, [("zip code", "Zip Code: 00001", "2025-12-31", 30, "All Residential", 1.0, t1)] * 2)
    b = rows(spark, [("zip code", "Zip Code: 00001", "2025-12-31", 30, "All Residential", 2.0, t2), ("zip code", "Zip Code: 00002", "", 30, "All Residential", 5.0, t1)])
    table = MergedTable(spark, os.path.join(scratch, "t"))
    table.merge(b)
    table.merge(a)
    table.merge(b)
    got = sorted((r["REGION"], r["MEDIAN_SALE_PRICE"]) for r in table.read(a.schema).collect())
    assert got == [("Zip Code: 00001", 2.0), ("Zip Code: 00002", 5.0)]
    assert current_rows(a.unionByName(b)).count() == 2


def test_a_blank_period_may_come_later(spark, scratch):
    # Tracker rows made up for the test.
    t = dt.datetime(2026, 1, 1)
    dated = rows(spark, [("zip code", "Zip Code: 00001", "2025-12-31", 30, "All Residential", 1.0, t)])
    blank = rows(spark, [("zip code", "Zip Code: 00001", "", 30, "All Residential", 2.0, t)])
    for name, order in (("a", (dated, blank)), ("b", (blank, dated))):
        table = MergedTable(spark, os.path.join(scratch, name))
        for part in order:
            table.merge(part)
        assert sorted(r["PERIOD_END"] for r in table.read(dated.schema).collect()) == ["", "2025-12-31"]


def test_sales_panel_keeps_every_latest_row(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    df = spark.createDataFrame(
        [("00001", dt.date(2025, 12, 31), 30, t1, 1.0), ("00001", dt.date(2025, 12, 31), 30, t2, 2.0), ("00001", dt.date(2025, 12, 31), 30, t2, 3.0), ("00001", dt.date(2025, 12, 31), 30, t2, 3.0)],
        "_zip string, _period date, period_duration int, last_updated timestamp, v double",
    )
    assert sorted(r["v"] for r in latest_publication(df).collect()) == [2.0, 3.0]


def split_landing(spark, src_table, landing, parts=3):
    """Lands a table as several publications (files), as a feed would."""
    df = spark.read.parquet(src_table)
    df.repartition(parts).write.mode("overwrite").parquet(landing)


def test_panel_stream_equals_batch_read(spark, scratch):
    landing = os.path.join(scratch, "landing")
    split_landing(spark, os.path.join(table_dir("sf0.01"), "zip_history.parquet"), landing)
    panel, quarantine = jobs.ingest_panel_stream(spark, landing, os.path.join(scratch, "out"), max_files=1)
    batch = ingest.read_zip_panel(spark, table_dir("sf0.01"))
    clean = batch.where(F.col("_zip").rlike("^[0-9]{5}$") & F.col("_period").isNotNull())
    same_rows(spark_rows(spark.read.parquet(panel).drop("batch_id")), spark_rows(clean))
    assert spark.read.parquet(panel).count() + spark.read.parquet(quarantine).count() == batch.count()
    again, _ = jobs.ingest_panel_stream(spark, landing, os.path.join(scratch, "out"), max_files=1)
    assert spark.read.parquet(again).count() == clean.count()


def test_refresh_stream_equals_batch_scores(spark, scratch):
    landing = os.path.join(scratch, "landing")
    split_landing(spark, os.path.join(table_dir("sf0.001"), "zip_history.parquet"), landing, parts=2)
    path = jobs.refresh_scores_stream(spark, landing, os.path.join(scratch, "out"), max_files=1)
    got = spark.read.parquet(path).drop("cluster_id", "cluster_label")
    want = mining.zip_scores_unclustered(spark, table_dir("sf0.001"))
    same_rows(spark_rows(got), spark_rows(want))


def test_rescoring_reads_only_the_trailing_months(spark, scratch):
    # Panel rows made up for the test; the older publication lands last.
    source = spark.read.parquet(os.path.join(table_dir("sf0.001"), "zip_history.parquet"))
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")

    def land(name, months):
        one = source.limit(1).drop("month_date_yyyymm", "postal_code")
        made = one.crossJoin(spark.createDataFrame([(m, z) for m in months for z in ("501", "502")], "month_date_yyyymm string, postal_code string"))
        made.select(*source.columns).write.parquet(os.path.join(landing, name))
        return jobs.refresh_scores_stream(spark, os.path.join(landing, "*"), out)

    path = land("a", ["202511", "202512", "202601", "bad"])
    assert {r["data_months"] for r in spark.read.parquet(path).collect()} == {3}
    land("b", ["202001", "202510"])
    assert {r["data_months"] for r in spark.read.parquet(path).collect()} == {3}
    window, latest = jobs.received_window(spark, os.path.join(out, "received"))
    assert latest == dt.date(2026, 1, 1)
    assert window.count() == 6
    scanned = window._jdf.queryExecution().executedPlan().toString()
    assert "_period" in scanned.split("PartitionFilters: [")[1].split("]")[0]


def test_tracker_stream_equals_batch_merge(spark, scratch):
    landing = os.path.join(scratch, "landing")
    split_landing(spark, os.path.join(table_dir("sf0.001"), "sales_tracker.parquet"), landing, parts=3)
    table = jobs.merge_tracker_stream(spark, landing, os.path.join(scratch, "t"), os.path.join(scratch, "ck"), max_files=1)
    raw = spark.read.parquet(os.path.join(table_dir("sf0.001"), "sales_tracker.parquet"))
    same_rows(spark_rows(table.read(raw.schema)), spark_rows(current_rows(raw)))


def land_folders(landing, name, *publications):
    """Lands each publication as a folder of two part files, next to another source."""
    for i, published in enumerate(publications):
        published.repartition(2).write.parquet(os.path.join(landing, f"{name}_{i}.parquet"))
    publications[0].limit(1).write.parquet(os.path.join(landing, "another_source.parquet"))


def listings(spark, data):
    """Raw ZIP panel rows made up for the test: ZIP and month, all figures equal."""
    made = spark.createDataFrame(data, "postal_code string, month_date_yyyymm string")
    return made.select("*", F.lit("Town, tx").alias("zip_name"), *[F.lit(20000.0).alias(m) for m in config.ZIP_METRICS])


def test_panel_stream_reads_folders_of_part_files(spark, scratch):
    land_folders(scratch, "zip_history", listings(spark, [("501", "202511"), ("501", "202511"), ("502", "bad")]), listings(spark, [("503", "202512")]))
    got = streams.stream_panel_ingest(spark, scratch)
    assert sorted((r["_zip"], r["_period"]) for r in got.collect()) == [("00501", dt.date(2025, 11, 1))] * 2 + [("00503", dt.date(2025, 12, 1))]


def test_panel_stream_reads_partition_folders(spark, scratch):
    listings(spark, [("501", "202511")]).write.parquet(os.path.join(scratch, "year=2025/month=11/zip_history.parquet"))
    listings(spark, [("502", "202512")]).write.parquet(os.path.join(scratch, "year=2025/month=12/zip_history.parquet"))
    assert sorted(r["_zip"] for r in streams.stream_panel_ingest(spark, scratch).collect()) == ["00501", "00502"]


def test_quarantine_stream_reads_folders_of_part_files(spark, scratch):
    land_folders(scratch, "zip_history", listings(spark, [("501", "202511"), ("502", "bad"), ("502", "bad")]), listings(spark, [(None, "202512")]))
    got = streams.stream_panel_quarantine(spark, scratch)
    assert sorted((r["reason"], r["month_date_yyyymm"]) for r in got.collect()) == [("bad month", "bad")] * 2 + [("missing key", "202512")]


def side_by_side(monkeypatch, first, second):
    """The results of two jobs, the second run as a whole while the first is in its batch."""
    begun, go_on, with_batch = Event(), Event(), jobs._with_batch

    def held(df, batch_id):
        if not begun.is_set():
            begun.set()
            go_on.wait(60)
        return with_batch(df, batch_id)

    monkeypatch.setattr(jobs, "_with_batch", held)
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(first)
        try:
            assert begun.wait(60)
            result = second()
        finally:
            go_on.set()
        return running.result(), result


def test_quarantine_stream_runs_beside_the_panel_stream(spark, scratch, monkeypatch):
    listings(spark, [("501", "202511"), ("502", "bad")]).write.parquet(os.path.join(scratch, "zip_history.parquet"))
    panel, quarantine = side_by_side(monkeypatch, lambda: streams.stream_panel_ingest(spark, scratch), lambda: streams.stream_panel_quarantine(spark, scratch))
    assert [r["_zip"] for r in panel.collect()] == ["00501"]
    assert [r["postal_code"] for r in quarantine.collect()] == ["502"]


def test_score_stream_reads_folders_of_part_files(spark, scratch):
    land_folders(scratch, "zip_history", listings(spark, [("501", "202511"), ("502", "202510"), ("502", "202511")]), listings(spark, [("501", "202510"), ("501", "202512")]))
    got = streams.stream_refresh_scores(spark, scratch)
    assert sorted((r["_zip"], r["data_months"]) for r in got.collect()) == [("00501", 3), ("00502", 2)]


def test_score_stream_runs_beside_that_of_another_landing(spark, scratch, monkeypatch):
    landings = [os.path.join(scratch, name) for name in ("one", "other")]
    for landing, postal_code in zip(landings, ("501", "502")):
        listings(spark, [(postal_code, "202511"), (postal_code, "202512")]).write.parquet(os.path.join(landing, "zip_history.parquet"))
    got = side_by_side(monkeypatch, *[lambda landing=landing: streams.stream_refresh_scores(spark, landing) for landing in landings])
    assert [[r["_zip"] for r in scores.collect()] for scores in got] == [["00501"], ["00502"]]


def test_tracker_upsert_reads_folders_of_part_files(spark, scratch):
    # Tracker rows made up for the test.
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    one, other = (("zip code", f"Zip Code: 0000{i}", "2025-12-31", 30, "All Residential") for i in (1, 2))
    land_folders(scratch, "sales_tracker", rows(spark, [(*one, 1.0, t1), (*other, 5.0, t1)]), rows(spark, [(*one, 2.0, t2)]))
    got = streams.stream_tracker_upsert(spark, scratch)
    assert sorted((r["REGION"], r["MEDIAN_SALE_PRICE"]) for r in got.collect()) == [("Zip Code: 00001", 2.0), ("Zip Code: 00002", 5.0)]
