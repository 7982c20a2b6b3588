"""Jobs that bring the sources' different names for metros together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketheat.operators.name_matching import similar_sets, word_set
from marketheat.plans import inputs

# Every pair of names that is similar enough, by comparing all of them.
METRO_NAME_PAIRS = r"""WITH names AS (
  SELECT DISTINCT PARENT_METRO_REGION AS region FROM sales_tracker WHERE PARENT_METRO_REGION IS NOT NULL
  UNION SELECT DISTINCT REGION FROM sales_tracker WHERE REGION_TYPE = 'metro' AND REGION IS NOT NULL
),
worded AS (SELECT region, list_distinct(regexp_extract_all(lower(regexp_replace(region, '(?i) metro area\z', '')), '[\p{L}\p{Nd}]+')) AS a FROM names),
metros AS (SELECT DISTINCT place_id, place, list_distinct(regexp_extract_all(lower(regexp_replace(place, '(?i) metro area\z', '')), '[\p{L}\p{Nd}]+')) AS b FROM hpi_metro),
pairs AS (
  SELECT region, place_id, place, len(list_intersect(a, b)) / len(list_distinct(list_concat(a, b))) AS similarity
  FROM worded, metros WHERE len(a) > 0 AND len(b) > 0
)
SELECT region, CAST(place_id AS VARCHAR) AS place_id, place, similarity,
       row_number() OVER (PARTITION BY region ORDER BY similarity DESC, place_id, place) = 1 AS best
FROM pairs WHERE similarity >= 0.6"""


def _metro_words(name: str) -> F.Column:
    return word_set(F.regexp_replace(name, r"(?i) metro area\z", ""))


def metro_crosswalk(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    """Which metro of the price index each metro name of the sales tracker means.

    A row for every name and metro that share enough of their words, whatever
    their order, case and punctuation; ``best`` marks a name's nearest metro
    (of equally near ones the smaller id). Names that nothing resembles give
    no rows. Null names are left out, repeated ones count once.
    """
    tracker = inputs.raw(spark, data_dir, "sales_tracker")
    names = tracker.select(F.col("PARENT_METRO_REGION").alias("region")).union(tracker.where(F.col("REGION_TYPE") == "metro").select("REGION"))
    names = names.where(F.col("region").isNotNull()).distinct().withColumn("words", _metro_words("region"))
    metros = inputs.raw(spark, data_dir, "hpi_metro").select("place_id", "place").distinct().withColumn("words", _metro_words("place"))
    pairs = similar_sets(names, metros, threshold)
    found = names.withColumnRenamed("words", "left_words").join(pairs, "left_words").join(metros.withColumnRenamed("words", "right_words"), "right_words")
    nearest = Window.partitionBy("region").orderBy(F.desc("similarity"), "place_id", "place")
    return found.select("region", F.col("place_id").cast("string").alias("place_id"), "place", "similarity", (F.row_number().over(nearest) == 1).alias("best"))
