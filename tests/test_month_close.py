"""Months of sales figures are released once, whatever the order of arrival, and later reports stay apart."""

from __future__ import annotations

import datetime as dt
import os
import random

from marketheat.streaming import jobs
from tests.conftest import table_dir

UTC = dt.timezone.utc


def land(spark, source, landing, name, rows):
    """Writes made-up tracker rows ``(region, period end, updated, price)`` as one publication."""
    made = [("zip code", "All Residential", f"Zip Code: {z}", end, 30, updated, price) for z, end, updated, price in rows]
    df = spark.createDataFrame(made, "REGION_TYPE string, PROPERTY_TYPE string, REGION string, PERIOD_END string, PERIOD_DURATION int, LAST_UPDATED timestamp, MEDIAN_SALE_PRICE double")
    empty = source.drop(*df.columns).limit(0)
    df.unionByName(empty, allowMissingColumns=True).select(*source.columns).coalesce(1).write.parquet(os.path.join(landing, name))


def prices(df):
    return sorted((r["_zip"], str(r["_period"]), r["median_sale_price"]) for r in df.collect())


def test_months_close_once(spark, scratch):
    source = spark.read.parquet(os.path.join(table_dir("sf0.001"), "sales_tracker.parquet"))
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")

    def at(*day):
        return dt.datetime(*day, tzinfo=UTC)

    def close(whole=False):
        jobs.close_months_stream(spark, f"{landing}/*", out, whole_months=whole)
        return prices(jobs.released_months(spark, out)), prices(jobs.revisions(spark, out))

    # The deadline of 2025-01-31 is 2025-03-17.
    land(spark, source, landing, "a", [("00001", "2025-01-31", at(2025, 2, 10), 1.0), ("00001", "2025-01-31", at(2025, 3, 16, 23, 59, 59), 2.0)])
    assert close() == ([], [])
    land(spark, source, landing, "b", [("00002", "2025-02-28", at(2025, 3, 20), 5.0), ("00001", "2025-01-31", at(2025, 3, 17), 3.0)])
    assert close() == ([], [("00001", "2025-01-31", 3.0)])  # more of March may come
    land(spark, source, landing, "c", [("00003", "2025-01-31", at(2025, 3, 2), 4.0), ("00001", "2025-01-31", at(2025, 3, 17), 3.0)])
    january = [("00001", "2025-01-31", 2.0), ("00003", "2025-01-31", 4.0)]
    assert close(whole=True) == (january, [("00001", "2025-01-31", 3.0)])
    land(spark, source, landing, "d", [("00001", "2025-01-31", at(2025, 5, 1), 9.0)])
    both = sorted([*january, ("00002", "2025-02-28", 5.0)]), sorted([("00001", "2025-01-31", 3.0), ("00001", "2025-01-31", 9.0)])
    assert close() == both
    assert close() == both  # a restart without news


def test_any_order_within_the_wait_gives_the_same_months(spark, scratch):
    source = spark.read.parquet(os.path.join(table_dir("sf0.001"), "sales_tracker.parquet"))
    rng = random.Random(5)
    rows = []
    for m in range(1, 7):
        end = dt.datetime(2025, m, 28, tzinfo=UTC)
        rows += [(f"0000{z}", f"2025-{m:02}-28", end + dt.timedelta(days=rng.randint(1, 80), seconds=z), float(rng.randint(1, 10**6))) for z in range(4) for _ in range(3)]
    newest = max(r[2] for r in rows)
    expected = {}
    for z, end, updated, price in sorted(rows, key=lambda r: r[2]):
        deadline = dt.datetime.fromisoformat(end).replace(tzinfo=UTC) + dt.timedelta(days=45)
        if updated < deadline <= newest:
            expected[z, end] = price
    for run in ("one", "two"):
        landing, out = os.path.join(scratch, run, "landing"), os.path.join(scratch, run, "out")
        rng.shuffle(rows)
        for i, month in enumerate(sorted({(r[2].year, r[2].month) for r in rows})):
            own = [r for r in rows if (r[2].year, r[2].month) == month]
            land(spark, source, landing, f"{i}a", own[::2])
            if own[1::2]:
                land(spark, source, landing, f"{i}b", own[1::2])
        jobs.close_months_stream(spark, f"{landing}/*", out, whole_months=True, max_files=1 if run == "one" else None)
        assert prices(jobs.released_months(spark, out)) == sorted((z, end, p) for (z, end), p in expected.items())
