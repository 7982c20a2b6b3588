"""The source mix against a plain version of its rules."""

from __future__ import annotations

import pytest

from marketheat.llm import mixing, queries


def plain_targets(sizes: dict) -> dict:
    """Share by weight; cap at three times the size; share the excess among the others until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full, total = {}, sum(sizes.values())
    while True:
        rest = [s for s in order if s not in full]
        left = total - sum(full.values())
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        above = [s for s in rest if share[s] > 3 * sizes[s]]
        if not above:
            return full | share
        full |= {s: 3 * sizes[s] for s in above}


@pytest.mark.parametrize(
    "sizes",
    [{"a": 10, "b": 500, "c": 3, None: 40}, {"a": 0, "b": 7}, {"é": 5, "z": 5, "Z": 5, "": 5, "a": 1000}, {"a": 0}, {None: 12}],
)
def test_targets(spark, sizes):
    rows = mixing.targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r["source"]: r["target"] for r in rows} == pytest.approx(plain_targets(sizes))


@pytest.mark.parametrize("folder", ["sample", "odd"])
def test_mix_of_all_documents(spark, folder, request):
    folder = request.getfixturevalue(folder)
    docs = queries.table(spark, folder, "documents").collect()
    rows = queries.source_mix(spark, folder).collect()
    assert sorted((r["doc_id"], r["size"]) for r in rows) == sorted((d["doc_id"], len((d["text"] or "").encode().split())) for d in docs)
    source, sizes, taken = {d["doc_id"]: d["source"] for d in docs}, {}, {}
    for r in rows:
        s = source[r["doc_id"]]
        sizes[s] = sizes.get(s, 0) + r["size"]
        taken[s] = taken.get(s, 0) + r["taken"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    targets = plain_targets(sizes)
    for r in rows:
        s = source[r["doc_id"]]
        assert r["source_size"] == sizes[s]
        assert r["target"] == pytest.approx(targets[s])
        assert abs(taken[s] - targets[s]) <= 3


def test_reruns_and_partitions_agree(spark, sample):
    docs = queries.table(spark, sample, "documents")
    first = sorted(map(tuple, mixing.mix_plan(docs).collect()))
    assert first == sorted(map(tuple, mixing.mix_plan(docs.repartition(5, "text")).collect()))


def test_a_source_of_copies_meets_its_target(spark, documents):
    docs = documents([(1, "three short words", "en", "a")] * 3000 + [(2, "word " * 5000, "en", "b")])
    rows = mixing.mix_plan(docs).where("source_size = 9000").collect()
    assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) < 1
    assert max(r["taken"] for r in rows) <= 9
    words = sum(len(r["text"].split()) for r in mixing.mix(docs).where("source = 'a'").collect())
    assert words == sum(r["taken"] for r in rows)


def test_mixed_texts_have_the_planned_words(spark, documents):
    words = "one  two\tthree \n four five six seven"
    rows = [(i, f" {words} n{i}", "en", "big") for i in range(30)] + [(100 + i, words, "en", "a") for i in range(4)]
    docs = documents([*rows, (200, None, None, None), (201, "", "en", None)]).selectExpr("*", "1 AS size", "2 AS key", "3 AS copy_words")
    plan = {r["doc_id"]: r["taken"] for r in mixing.mix_plan(docs).collect()}
    got, text = {}, {r[0]: r[1] for r in rows}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        got[r["doc_id"]] = got.get(r["doc_id"], 0) + len(r["text"].split())
        assert text[r["doc_id"]].lstrip().startswith(r["text"].strip())
    assert got == {i: n for i, n in plan.items() if n}
    assert mixing.mix(documents([])).count() == mixing.mix_plan(documents([])).count() == 0


def test_runs_no_python(spark, sample):
    plan = mixing.mix(queries.table(spark, sample, "documents"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "Arrow" not in plan
