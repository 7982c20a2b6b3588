"""SimHash fingerprints, links and classes against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from marketheat.llm import components, queries, simhash


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_classes(prints: dict[int, int]) -> dict[int, int]:
    """The smallest id reachable over fingerprints that differ in at most three bits."""
    values = np.array(sorted(set(prints.values())), np.uint64)
    apart = np.bitwise_count(values[:, None] ^ values)
    least = {v: min(i for i, p in prints.items() if p == v) for v in values.tolist()}
    label = np.array([least[v] for v in values.tolist()])
    while (new := np.where(apart <= 3, label, label.max()).min(1)).tolist() != label.tolist():
        label = new
    return {i: int(label[np.searchsorted(values, p)]) for i, p in prints.items()}


def test_classes_of_all_documents(spark, sample, texts):
    found = {r["doc_id"]: r for r in queries.near_duplicates(spark, sample).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r["component_id"] for i, r in found.items()} == plain_classes(prints)


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = " ".join(random.Random(3).choices(["one", "Two", "thrée", "four\n", "\tfive"], k=500))
    monkeypatch.setattr(simhash, "_PIECE", 64)
    assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_every_close_pair_is_linked(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1]
    near = [b ^ sum(1 << i for i in rng.sample(range(64), n)) for b in base for n in (1, 2, 3, 3, 4)]
    signed = sorted({int(np.uint64(v).astype(np.int64)) for v in base + near})
    found = {tuple(sorted(r)) for r in simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "p long")).collect()}
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3}


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 230)] + [(7, 7)]
    found = dict(components.connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect())
    assert found == {i: 100 for i in range(100, 141)} | {7: 7} | {i: 7 for i in range(200, 230)}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_a_class_stays(spark, documents):
    same = "a text that several documents share word for word"
    rows = [(4, same, "en", "s"), (2, same.upper(), "en", "s"), (2, same.upper(), "en", "s"), (9, None, None, None), (3, "", "en", "s"), (None, "no id here but other words", "en", "s")]
    docs = documents(rows).selectExpr("*", "1 AS simhash", "2 AS row_number", "3 AS component")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 2, 3]
    assert simhash.drop_near_duplicates(documents([])).count() == 0
    assert simhash.near_duplicates(documents([])).count() == 0
