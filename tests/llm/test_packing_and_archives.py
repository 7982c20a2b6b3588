"""Packing and web archives: exact round trips."""

from __future__ import annotations

import gzip
import json
import os
import random
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketheat.llm import packing, queries, warc


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def check_sequences(rows, window: int = 1024) -> float:
    """Pieces fill every sequence without gaps; returns the share of padding."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= window
    return 1 - sum(r["length"] for r in rows) / (window * len(sequences)) if rows else 0


def test_all_tokens_are_packed_once(spark, sample, texts, tokenizer):
    rows = queries.packed_sequences(spark, sample).collect()
    assert check_sequences(rows) < 0.02
    pieces = defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
    assert pieces.keys() == texts.keys()
    for doc_id, encoded in zip(texts, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False), strict=True):
        ids, at = np.array([*encoded.ids, 0], "<u4"), 0
        for r in sorted(pieces[doc_id], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)


def test_both_tokenizers_agree_on_odd_texts(tokenizer):
    encoding = packing.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rng = random.Random(4)
    parts = ["<|endoftext|>", "<|end", "'S", "'re", "\r\n", " ", " ", "  ", "½", "Ⅷ", "é", "é", "漢", "👩‍🚀", "\x00", "\x85", "abc", "12", "!?", "​", "ـ"]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=20))
        assert encoding.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("run", [" ", "\n", "a", "漢"])
def test_a_million_equal_characters_are_encoded(tokenizer, run):
    text = f"before{run * 1_000_000}after"
    encode = packing.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_best_fit():
    windows = packing.OpenWindows(10)
    assert windows.take(1) is None
    for room, number in ((7, 1), (4, 2), (10, 3), (4, 4)):
        windows.put(room, number)
    assert [windows.take(n) for n in (4, 3, 5, 8, 1)] == [(4, 4), (4, 2), (7, 1), (10, 3), None]


def test_pieces_of_odd_documents(spark, documents):
    docs = documents([(1, None, None, None), (1, None, None, None), (None, "", None, None), (2, "word " * 5000, None, None)]).selectExpr("*", "1 AS piece")
    pieces = packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), with_ids=True)
    rows = packing.pack(pieces).collect()
    assert check_sequences(rows) < 0.2
    assert sorted(len(r["ids"]) for r in rows) == sorted(r["length"] for r in rows)
    assert sum(r["length"] == 1 and r["ids"] == [0] for r in rows) == 3
    assert packing.pack(packing.token_pieces(documents([]), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))).count() == 0


# A made-up page of a made-up site.
PAGE = """<html><head><title>A &amp; B</title><style>p{}</style></head><body><!-- <p>no</p> --><h1>Head</h1>
<p>One <b>bold</b>  word<br>next <a class=x href="/a?b=1&amp;c=2" title="x > y">link</a><script>if (a<b) "</p>"</script></p>café</body></html>"""


def response(body: bytes, http: str = "Content-Type: text/html; charset=utf-8", **header: str) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + body
    lines = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/", "WARC-Date": "2026-01-01T00:00:00Z", "WARC-Payload-Digest": "sha1:X", "Content-Length": str(len(block))}
    return "".join(f"{k}: {v}\r\n" for k, v in (lines | header).items()).encode() + b"\r\n" + block


def test_derived_records():
    about, text = warc.derived(response(PAGE.encode()))
    assert text["block"] == "Head\nOne bold word\nnext link\ncafé"
    assert about["refers_to"] == text["refers_to"] == "<urn:uuid:1>"
    told = json.loads(about["block"])
    assert told["source"]["WARC-Payload-Digest"] == "sha1:X"
    assert (told["title"], told["links"], told["status"]) == ("A & B", ["/a?b=1&c=2"], "HTTP/1.1 200 OK")
    assert warc.derived(response("café".encode("latin-1"), "Content-Type: text/plain; charset=latin-1"))[1]["block"] == "café"
    assert [r["record_type"] for r in warc.derived(response(b"\x89PNG", "Content-Type: image/png"))] == ["metadata"]
    assert about["complete"]
    assert not warc.derived(response(PAGE.encode())[:-9])[0]["complete"]


@pytest.mark.parametrize("record", [b"", b"junk", b"WARC-Type: warcinfo\r\n\r\nsoftware: x", b"WARC-Type: response\r\n\r\n"])
def test_other_records_give_nothing(record):
    assert warc.derived(record) == []


@pytest.mark.parametrize("unit", ["<a ", "<title>", "<a \"", "<!--", "<script>", "<p title='", "<", "&#9", "&#", "</title ", "<a href", "<a href=\"x' >"])
def test_long_pages_of_unclosed_tags_take_seconds(unit):
    start = time.monotonic()
    warc.read_page(unit * (3_000_000 // len(unit)) + ">'")
    warc.read_page(f"&#{'9' * 100_000};&#{'0' * 100_000}65;" + unit * 1000)
    assert time.monotonic() - start < 20


def test_numbered_characters():
    assert warc.read_page("&#000065;&#x42;&#99999999999999;")[0] == "AB\ufffd"


def test_encoded_bodies():
    page = PAGE.encode()
    plain = warc.derived(response(page))[1]["block"]
    packed = gzip.compress(page)
    chunks = b"".join(b"%x;part=1\r\n%s\r\n" % (len(packed[i : i + 50]), packed[i : i + 50]) for i in range(0, len(packed), 50)) + b"0\r\n\r\n"
    kind = "Content-Type: text/html; charset=utf-8\r\n"
    bodies = {
        "Content-Encoding: gzip": packed,
        "Content-Encoding: deflate": zlib.compress(page),
        "content-encoding: GZIP\r\nTransfer-Encoding: chunked": chunks,
        "Content-Encoding: gzip\r\nTransfer-Encoding: chunked\r\nX-Kept: as stored": page,
    }
    for header, body in bodies.items():
        assert warc.derived(response(body, kind + header))[1]["block"] == plain
    assert [r["record_type"] for r in warc.derived(response(page, kind + "Content-Encoding: br"))] == ["metadata"]


@pytest.mark.parametrize("version", [b"WARC/1.0", b"WARC/1.1"])
def test_archive_round_trip(spark, scratch, version):
    bodies = [PAGE.encode(), b"", "plain <words>\r\n\r\nmore".encode() * 30]
    with open(f"{scratch}/in.warc", "wb") as f:
        for i, body in enumerate(bodies):
            f.write(version + b"\r\n" + response(body, **{"WARC-Record-ID": f"<urn:uuid:{i}>"}) + b"\r\n\r\n")
    made = warc.derive_records(warc.read_warc(spark, f"{scratch}/in.warc"))
    assert made.count() == 6
    warc.write_warc(made, f"{scratch}/out")
    back = [r["record"] for r in warc.read_warc(spark, f"{scratch}/out").collect()]
    expected = {r["record_id"]: r for r in made.collect()}
    assert len(back) == len(expected)
    for record in back:
        head, _, rest = record.partition(b"\r\n\r\n")
        header = warc.fields(head.decode())
        source = expected[header["WARC-Record-ID"]]
        assert header == source["header"]
        assert rest[: int(header["Content-Length"])].decode() == source["block"]


def test_null_records(spark):
    rows = spark.createDataFrame([(1, None), (2, bytearray(b"")), (3, bytearray(response(b"x")))], "header long, record binary")
    made = warc.derive_records(rows)
    assert [r["header"] for r in made.collect()] == [3, 3]
    assert made.columns[:5] == ["header", "record_type", "record_id", "refers_to", "header_"]
