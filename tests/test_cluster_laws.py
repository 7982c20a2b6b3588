"""Clustering laws on the landed ZIP panel, and cluster reports recomputed from membership."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marketheat import config
from marketheat.operators import reports
from marketheat.plans import mining
from tests.conftest import table_dir

FEATS = config.CLUSTER_FEATURES


@pytest.fixture(scope="module")
def scored(spark):
    df = mining.mine_zip_scores(spark, table_dir("sf0.01"))
    return df, df.toPandas()


def test_members_sit_nearest_their_cluster_mean(scored):
    _, pdf = scored
    pts = pdf.dropna(subset=FEATS).copy()
    assert pts["cluster_id"].notna().all()
    scaled = pts[FEATS].copy()
    for f in FEATS:
        lo, hi = scaled[f].min(), scaled[f].max()
        scaled[f] = (scaled[f] - lo) / (hi - lo) if hi > lo else 0.0
    means = scaled.groupby(pts["cluster_id"]).mean()
    for i, row in scaled.iterrows():
        d = {c: float(np.linalg.norm(row.values - m.values)) for c, m in means.iterrows()}
        assert d[pts.loc[i, "cluster_id"]] <= min(d.values()) + 1e-9
    assert pdf[pdf[FEATS].isna().any(axis=1)]["cluster_id"].isna().all()


def test_labels_match_ids_and_heat_order(scored):
    df, pdf = scored
    lab = pdf.dropna(subset=["cluster_id"])
    assert all(config.CLUSTER_LABELS[int(i)] == l for i, l in zip(lab["cluster_id"], lab["cluster_label"]))
    summary = reports.cluster_summary(df).toPandas().sort_values("cluster_id")
    means = summary["mean_heat_score"].tolist()
    assert all(a >= b - 1e-9 for a, b in zip(means, means[1:]))


def test_summary_and_box_plot_follow_membership(scored):
    df, pdf = scored
    members = pdf[pdf["cluster_label"].notna() & pdf["heat_score"].notna()]
    summary = reports.cluster_summary(df).toPandas().set_index("cluster_label")
    box = reports.cluster_distribution(df).toPandas().set_index("cluster_label")
    assert summary["markets"].sum() == len(members)
    for label, g in members.groupby("cluster_label"):
        s = summary.loc[label]
        assert s["markets"] == len(g)
        assert math.isclose(s["mean_price"], g["median_listing_price"].mean(), rel_tol=1e-9)
        q1, med, q3 = np.percentile(g["heat_score"], [25, 50, 75])
        b = box.loc[label]
        assert math.isclose(b["q1"], q1, abs_tol=1e-9) and math.isclose(b["median"], med, abs_tol=1e-9)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = g["heat_score"][(g["heat_score"] >= lo) & (g["heat_score"] <= hi)]
        assert math.isclose(b["whisker_low"], inside.min(), abs_tol=1e-9)
        assert math.isclose(b["whisker_high"], inside.max(), abs_tol=1e-9)
        assert b["outliers"] == len(g) - len(inside)
