"""K-means clustering of markets, with clusters renumbered in heat order.

Features are min-max scaled over the clusterable markets (every feature
present); a constant feature scales to 0 (MLlib's ``MinMaxScaler`` would
give 0.5, so the scaling is plain column arithmetic). MLlib's ``KMeans``
has no restart parameter, so several seeds are fitted on one cached input,
concurrently, and the fit with the lowest training cost is kept. The
tolerance is 0, so Lloyd iterations run until no centre moves: every
market then sits nearest to the mean of its own cluster. Markets are dealt
by key into a fixed number of partitions and sorted there, so the starting
centres, and with them the clusters, don't depend on how the input lies.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import chain

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat import config
from marketheat.operators.scoring import valid_mask

# Partitions of the markets; also part of what a seed means, so it never follows the data or the cluster.
PARTITIONS = 8


def _scale(x, lo, hi):
    lo, hi = F.lit(lo), F.lit(hi)
    return F.when(hi > lo, (x - lo) / (hi - lo)).otherwise(F.lit(0.0))


def rank_clusters(
    df: DataFrame,
    raw_label: str = "raw_label",
    score: str = "heat_score",
    labels: list[str] = config.CLUSTER_LABELS,
) -> DataFrame:
    """Renumber raw cluster ids by descending mean score (0 = hottest) and name them.

    Clusters whose members have no score come last; remaining ties go to the
    smaller raw id. The ranking covers at most k rows, so it is collected and
    applied as a literal map rather than joined.
    """
    means = df.where(F.col(raw_label).isNotNull()).groupBy(raw_label).agg(F.avg(score).alias("m")).collect()
    order = sorted(means, key=lambda r: (r["m"] is None, -(r["m"] or 0.0), r[raw_label]))
    remap = F.create_map(*chain.from_iterable((F.lit(r[raw_label]), F.lit(i)) for i, r in enumerate(order)))
    names = F.create_map(*chain.from_iterable((F.lit(i), F.lit(n)) for i, n in enumerate(labels)))
    cid = F.try_element_at(remap, F.col(raw_label)).cast("int")
    return df.withColumn("cluster_id", cid).withColumn(
        "cluster_label", F.try_element_at(names, F.col("cluster_id"))
    )


def _fit(data: DataFrame, k: int, seed: int, max_iter: int):
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_vec", predictionCol="raw_label")
    model = km.fit(data)
    return model.summary.trainingCost, seed, model


def cluster_markets(
    xs: DataFrame,
    key: str = "_zip",
    features: list[str] = config.CLUSTER_FEATURES,
    k: int = config.CLUSTER_K,
    seed: int = config.CLUSTER_SEED,
    starts: int = config.CLUSTER_STARTS,
    score: str = "heat_score",
    max_iter: int = 300,
    labels: list[str] = config.CLUSTER_LABELS,
) -> DataFrame:
    """``xs`` with ``cluster_id`` and ``cluster_label``; NULL for non-clusterable markets.

    With fewer than ``k`` clusterable markets every cluster column is NULL.
    """
    clusterable = xs.where(valid_mask(features)).select(key, score, *features)
    # One aggregate gives both the population size and the scaling bounds.
    stats = clusterable.select(
        F.count(F.lit(1)).alias("_n"),
        *chain.from_iterable((F.min(f).alias(f"{f}_min"), F.max(f).alias(f"{f}_max")) for f in features),
    ).first()
    n = stats["_n"]
    if n < k:
        return xs.select("*", F.lit(None).cast("int").alias("cluster_id"), F.lit(None).cast("string").alias("cluster_label"))
    scaled = clusterable.select(
        "*",
        *[_scale(F.col(f), stats[f"{f}_min"], stats[f"{f}_max"]).alias(f + "_s") for f in features],
    )
    vec = VectorAssembler(inputCols=[f + "_s" for f in features], outputCol="_vec").transform(scaled)
    dealt = vec.select(key, score, "_vec").repartition(PARTITIONS, key).sortWithinPartitions(key)
    data = dealt.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        data.count()
        seeds = [seed + i for i in range(max(1, starts))]
        # Restarts are independent Spark jobs over the cached input; submitting
        # them from threads lets the scheduler run them side by side.
        with ThreadPoolExecutor(max_workers=min(len(seeds), 16)) as pool:
            fits = list(pool.map(lambda s: _fit(data, k, s, max_iter), seeds))
        _, _, best = min(fits, key=lambda t: (t[0], t[1]))
        assigned = best.transform(data).select(key, score, "raw_label")
        ranked = rank_clusters(assigned, "raw_label", score, labels).select(key, "cluster_id", "cluster_label")
    finally:
        data.unpersist()
    return xs.join(ranked, on=key, how="left")
