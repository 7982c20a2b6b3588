"""Shards against a plain version of rendezvous hashing, and the laws that they keep."""

from __future__ import annotations

import math
import struct
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from marketheat.llm import queries, sharding


def plain_shard(key, weights) -> int:
    digest = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
    signed = struct.pack("<Q", digest)

    def wait(i):
        h = xxhash.xxh64_intdigest(struct.pack("<i", i), xxhash.xxh64_intdigest(signed, 42))
        return -math.log(((h >> 11) + 1) * 2.0**-53) / weights[i], i

    return min(map(wait, range(len(weights))))[1]


@pytest.mark.parametrize("folder", ["sample", "odd"])
def test_every_document_has_its_shard_and_slot(spark, folder, request):
    folder = request.getfixturevalue(folder)
    docs = {d["doc_id"]: (d["text"] or "").encode() for d in queries.table(spark, folder, "documents").collect()}
    rows = queries.sharded_documents(spark, folder).collect()
    assert len(rows) == queries.table(spark, folder, "documents").count()
    slots = {}
    for r in rows:
        text = docs[r["doc_id"]]
        assert (r["size"], r["text_crc32"], r["law"]) == (len(text) + 8, zlib.crc32(text), "key")
        assert (r["shard"], r["grown_shard"]) == (plain_shard(r["doc_id"], [1] * 24), plain_shard(r["doc_id"], [1] * 25))
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_weights_and_moves(spark):
    n = 40_000
    keys = spark.range(n)
    three, four, heavier = [1, 2, 5], [1, 2, 5, 2], [1, 2, 6]
    rows = keys.select(*[sharding.shard_of(F.col("id"), w).alias(name) for name, w in (("three", three), ("four", four), ("heavier", heavier))]).collect()
    for name, weights in (("three", three), ("four", four)):
        found = Counter(r[name] for r in rows)
        assert [found[i] / n for i in range(len(weights))] == pytest.approx([w / sum(weights) for w in weights], abs=0.01)
    assert {r["four"] for r in rows if r["four"] != r["three"]} == {3}
    assert {r["heavier"] for r in rows if r["heavier"] != r["three"]} == {2}


def test_frequent_null_and_repeated_keys(spark):
    rows = [(None, "a", 7)] * 5 + [("k", "b", 7)] * 300 + [("", None, 7)]
    df = spark.createDataFrame(rows, "key string, place string, block int")
    got = sharding.shard_records(df, "key", [1, 1, 1], slot="number").collect()
    assert Counter((r["key"], r["place"], r["block"]) for r in got) == Counter(rows)
    slots = {}
    for r in got:
        assert r["shard"] == next(x["shard"] for x in got if x["key"] == r["key"])
        slots.setdefault(r["shard"], []).append(r["number"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_records(df.limit(0), "key", [1]).count() == 0
    with pytest.raises(ValueError):
        sharding.shard_records(df.withColumnRenamed("block", "slot"), "key", [1])
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("key"), [1, 0])


def test_runs_no_python(spark, sample):
    plan = queries.sharded_documents(spark, sample)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "Arrow" not in plan
