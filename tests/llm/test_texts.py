"""Languages, token counts, secrets and quality of texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pyarrow as pa
import pytest
import sentencepiece

from marketheat.llm import language, queries, quality, secret_scan, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_held_out_languages(spark, sample):
    lang = {r["doc_id"]: r["lang"] for r in queries.table(spark, sample, "documents").select("doc_id", "lang").collect()}
    rows = queries.languages(spark, sample).collect()
    assert len(rows) == len(lang)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) and 0 <= r["score"] <= 1 for r in rows)
    held_out = [r for r in rows if r["held_out"]]
    assert sum(r["lang_pred"] == lang[r["doc_id"]] for r in held_out) > 0.98 * len(held_out)


def test_ngrams_of_pieces_add_up(monkeypatch):
    text = "Ein  Text, 12 mal\nlänger als ein Stück. " * 9
    whole = language.ngram_counts(text)
    monkeypatch.setattr(language, "_PIECE", 16)
    assert [a.tolist() for a in language.ngram_counts(text)] == [a.tolist() for a in whole]


def test_languages_of_odd_texts(spark, documents):
    docs = documents([(1, None, "xx", None), (2, "", "xx", None), (3, "12 ½ .", "xx", None), (4, "word", None, None), (5, "words again", "xx", None)])
    found, name = language.identify_languages(docs, language.learn_profiles(docs))
    assert [r[name]["lang"] for r in found.orderBy("doc_id").collect()] == ["und", "und", "und", "xx", "xx"]
    nothing = language.learn_profiles(documents([]))
    assert nothing.identify("word") == ("und", 0.0)


def test_token_counts_of_all_documents(spark, sample, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for r in queries.token_numbers(spark, sample).collect():
        text = texts[r["doc_id"]]
        assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(model.encode(text)))
        assert r["over_limit"] == (r["n_tokens"] > 4096)


@pytest.mark.parametrize("chunk, overlap", [(16, 4), (40, 20), (200, 3), (64, 63)])
def test_chunks_are_spliced_exactly(chunk, overlap):
    rng = random.Random(chunk)
    counter = token_counts.TokenCounter(MODEL, chunk, overlap)
    parts = ["word", " ", "  ", "\n", "é", "漢字", "👍🏽", "<s>", "▁", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", ". ", "The", " the", "\t"]
    for n in (0, 1, 30, 120, 400):
        text = "".join(rng.choices(parts, k=n))
        assert counter.count(text) == len(counter.model.encode(text))
    assert counter.count("x" * 5000) == len(counter.model.encode("x" * 5000))
    assert counter.count(" " * 500) == len(counter.model.encode(" " * 500))


def plain_secrets(text: str) -> list[tuple[int, int, int]]:
    """The three base rules as they are stated, searched in every text."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


# Invented credentials.
MADE_UP = ["password=", "PassWord: '", "pasſword=abcdefgh1", "api_key = ", "apikey\"=\"", "token", ":", "=", "abcdefgh12", "short", " ", "AKIA" + "Z9" * 7, "AKIA", "0f" * 16, "g", "é", "secret=token=x", "passwd=key:abcdefghijk", "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1" * 18]


def check_secrets(row, text: str) -> None:
    base = plain_secrets(text)
    kinds = ("assign", "access", "hex")
    joined = ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in base)
    assert [row[f"n_{kind}"] for kind in kinds] == [sum(k == i for _, k, _ in base) for i in range(3)]
    assert row["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
    assert set(filter(None, joined.split(","))) <= set(row["spans"].split(","))


def test_secrets_of_all_documents(spark, sample, texts):
    rows = queries.secrets(spark, sample).collect()
    assert len(rows) == len(texts)
    for r in rows:
        check_secrets(r, texts[r["doc_id"]])


def test_secrets_of_made_up_texts(spark, documents, tmp_path):
    rng = random.Random(5)
    rows = [(i, "".join(rng.choices(MADE_UP, k=rng.randint(0, 12))), "en", "s") for i in range(600)] + [(600, None, "en", "s")]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.secrets(spark, str(tmp_path)).collect()
    assert sum(r["n_assign"] for r in found) > 50
    for r in found:
        check_secrets(r, rows[r["doc_id"]][1] or "")


def test_long_runs_are_scanned_once():
    """Made-up beginnings of web tokens, so many that looking ahead from each of them would take hours."""
    token = "eyJ" + "a" * 12 + ".eyJ" + "b" * 12 + "." + "c" * 12
    rule = next(r for r in secret_scan.RULES if r.kind == "web_token")
    assert list(rule.spans("eyJ" * 1_000_000 + " " + token)) == [("web_token", 3_000_001, 3_000_001 + len(token))]


def test_trigrams_that_a_rule_needs():
    assert secret_scan.trigram_query("AKIA[A-Z0-9]{12,}") == [{frozenset({b"aki", b"kia"})}]
    assert secret_scan.trigram_query("[0-9a-f]{32,}") == []
    assert secret_scan.trigram_query("(ab|cd)?efg+h*") == [{frozenset({b"efg"})}]
    assert secret_scan.trigram_query("ab.cd|efg") == []


def test_redaction(spark, documents):
    docs = documents([(1, "a token=abcdefgh1 b", "en", "s"), (2, None, "en", "s"), (3, "clean", "en", "s")])
    assert [r["text"] for r in secret_scan.redact_secrets(docs).orderBy("doc_id").collect()] == ["a <assign> b", None, "clean"]
    assert secret_scan.redacted("0123456789", [("a", 1, 5), ("b", 2, 7), ("c", 8, 9)]) == "0<a>7<c>9"


def test_postings_of_a_sliced_batch():
    texts = pa.array(["xakia", "AK", "IAkia", None, "aKIAkia"]).fill_null("")
    index = secret_scan.TrigramIndex([b"aki", b"kia"])
    assert {t: p.tolist() for t, p in index.postings(texts.slice(1)).items()} == {b"aki": [1, 3], b"kia": [1, 3]}


def test_held_out_quality(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r["doc_id"]: r["quality"] for r in queries.table(spark, folder, "labels").collect()}
    rows = queries.quality_scores(spark, folder).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and r["predicted"] == (r["score"] >= 0.7) for r in rows)
    held_out = [r for r in rows if r["held_out"] and labels.get(r["doc_id"]) is not None]
    assert sum(r["predicted"] == labels[r["doc_id"]] for r in held_out) > 0.95 * len(held_out)


def test_quality_of_odd_texts(spark, documents, monkeypatch):
    network = quality.Network.untrained()
    docs = documents([(1, None, None, None), (2, "", None, None), (3, "x", None, None), (4, "many words " * 50, None, None)])
    scored, name = quality.score_quality(docs, network)
    scores = {r["doc_id"]: r[name] for r in scored.collect()}
    assert scores[1] == scores[2]
    assert all(0 <= s <= 1 for s in scores.values())
    monkeypatch.setattr(quality, "_PIECE", 64)
    assert network.score("many words " * 50) == pytest.approx(scores[4])
    assert quality.learn_quality(docs, documents([]).selectExpr("doc_id", "1 AS quality")).score("x") == scores[3]
