"""K-means clustering: heat-ordered labels, nearest-mean law, small inputs."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from marketheat.operators.clustering import cluster_markets, rank_clusters

FEATS = ["median_listing_price_yy", "pending_ratio", "price_reduced_share"]


def planted(spark, per=20, seed=3):
    rnd = random.Random(seed)
    centres = [(0.1, 0.9, 0.1), (0.05, 0.7, 0.2), (0.0, 0.5, 0.3), (-0.05, 0.3, 0.4), (-0.1, 0.1, 0.5)]
    rows = []
    for c, (x, y, z) in enumerate(centres):
        for i in range(per):
            rows.append(
                (f"{c}{i:04d}", x + rnd.gauss(0, 0.004), y + rnd.gauss(0, 0.01), z + rnd.gauss(0, 0.01), 90.0 - 20 * c + rnd.random())
            )
    rows.append(("99999", None, 0.5, 0.5, 50.0))
    return spark.createDataFrame(rows, "_zip string, median_listing_price_yy double, pending_ratio double, price_reduced_share double, heat_score double")


def test_planted_clusters_are_recovered_in_heat_order(spark):
    out = cluster_markets(planted(spark), starts=3).collect()
    by = {r["_zip"]: r for r in out}
    assert by["99999"]["cluster_id"] is None and by["99999"]["cluster_label"] is None
    for c, label in enumerate(["Hot", "Rising", "Balanced", "Cooling", "Soft"]):
        ids = {by[f"{c}{i:04d}"]["cluster_id"] for i in range(20)}
        assert ids == {c}
        assert by[f"{c}0000"]["cluster_label"] == label


def test_every_market_is_nearest_its_cluster_mean(spark):
    df = planted(spark, per=12, seed=9)
    out = cluster_markets(df, starts=2).where(F.col("cluster_id").isNotNull()).collect()
    lo = {f: min(r[f] for r in out) for f in FEATS}
    hi = {f: max(r[f] for r in out) for f in FEATS}
    pts = {r["_zip"]: [(r[f] - lo[f]) / (hi[f] - lo[f]) for f in FEATS] for r in out}
    members = {}
    for r in out:
        members.setdefault(r["cluster_id"], []).append(pts[r["_zip"]])
    means = {c: [sum(v[i] for v in vs) / len(vs) for i in range(3)] for c, vs in members.items()}
    for r in out:
        d = {c: math.dist(pts[r["_zip"]], m) for c, m in means.items()}
        assert d[r["cluster_id"]] <= min(d.values()) + 1e-9


def test_fewer_rows_than_clusters_gives_no_clusters(spark):
    rows = [(f"0000{i}", 0.1 * i, 0.5, 0.2, float(i)) for i in range(4)]
    df = spark.createDataFrame(rows, "_zip string, median_listing_price_yy double, pending_ratio double, price_reduced_share double, heat_score double")
    out = cluster_markets(df).collect()
    assert len(out) == 4 and all(r["cluster_id"] is None for r in out)


def test_clusters_are_named_by_mean_score(spark):
    # Means: 7 has 35, 4 has 80 (a null score doesn't count), 5 and 9 tie at 20, 1 has no score.
    rows = [(7, 30.0), (7, 40.0), (4, 80.0), (4, None), (9, 20.0), (5, 10.0), (5, 30.0), (1, None), (None, 99.0)]
    df = spark.createDataFrame(rows, "raw_label int, heat_score double")
    got = {r["raw_label"]: (r["cluster_id"], r["cluster_label"]) for r in rank_clusters(df).collect()}
    assert got == {4: (0, "Hot"), 7: (1, "Rising"), 5: (2, "Balanced"), 9: (3, "Cooling"), 1: (4, "Soft"), None: (None, None)}


def test_clusters_do_not_depend_on_partitions(spark):
    rnd = random.Random(11)
    rows = [(f"{i:05d}", rnd.random(), rnd.random(), rnd.random(), 100 * rnd.random()) for i in range(150)]
    df = spark.createDataFrame(rows, "_zip string, median_listing_price_yy double, pending_ratio double, price_reduced_share double, heat_score double")
    found = [{r["_zip"]: r["cluster_id"] for r in cluster_markets(d, starts=3).collect()} for d in (df, df.repartition(5, "heat_score"), df.orderBy(F.desc("heat_score")).coalesce(1))]
    assert found[0] == found[1] == found[2]
