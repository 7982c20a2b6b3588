"""Derivative web archives: metadata and plain-text records made from the responses of a WARC file.

Every HTTP response gives a metadata record (source headers, HTTP headers,
title and links, as JSON) and, if its body is text, a conversion record with
the plain text. Both name the response that they were made from, its address
and its date, and carry the digest of their own block; the metadata keeps the
response's digests with its headers.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat.llm.common import free_name, text_udf
from marketheat.session import ship_package

VERSION = "WARC/1.1"  # of what is written; versions 1.0 and 1.1 are read
_GAP = "\r\n\r\n"  # ends a record's header, and a record
_NAME = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9]*)")
_MARK = re.compile(r"[>\"']")
_HREF = re.compile(r"(?<![\w-])href\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "template", "noscript", "title")}
# Elements that start a line of their own.
_BLOCKS = set("address article aside blockquote body br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr li main nav ol option p pre section table td th tr ul".split())
_ZEROS, _HUGE = re.compile("&#0+(?=[0-9])"), re.compile("&#[0-9]{9,};?")


def unescaped(text: str) -> str:
    """``text`` with its character references replaced; numbers beyond all characters become U+FFFD."""
    return html.unescape(_HUGE.sub("\ufffd", _ZEROS.sub("&#", text)))


def read_page(page: str) -> tuple[str, str | None, list[str]]:
    """The visible text of an HTML page, its title and its links, in one pass from start to end.

    The text has a line for each block element, white space collapsed. A
    tag ends at the next ``>`` outside quotes. Once a quote is never closed,
    quotes don't count in the rest of the page. What follows a comment or
    script without an end is hidden, and a tag without an end is text.
    """
    parts: list[str] = []
    title, links, at, quotes = None, [], 0, True
    while (start := page.find("<", at)) >= 0:
        parts.append(page[at:start])
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            parts.append(" ")
            at = end + 3 if end >= 0 else len(page)
            continue
        name = _NAME.match(page, start)
        if not name and page[start + 1 : start + 2] not in ("!", "/", "?"):
            parts.append("<")
            at = start + 1
            continue
        end = _tag_end(page, start) if quotes else -1
        if end < 0:
            quotes, end = False, page.find(">", start)
        if end < 0:
            at = start
            break
        at, kind = end + 1, name[2].lower() if name else ""
        if kind in _HIDDEN and not name[1]:
            closing = _HIDDEN[kind].search(page, at)
            if closing and kind == "title" and title is None:
                title = " ".join(unescaped(page[at : closing.start()]).split())
            parts.append(" ")
            at = closing.end() if closing else len(page)
        elif kind in _BLOCKS:
            parts.append("\n")
        elif kind == "a" and not name[1] and (href := _HREF.search(page, start, at)):
            links.append(unescaped(href[1] or href[2] or href[3] or ""))
    text = unescaped("".join([*parts, page[at:]]))
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line), title, links


def _tag_end(page: str, start: int) -> int:
    """Where the tag's ``>`` is, those in quotes aside; -1 if there is none."""
    mark = _MARK.search(page, start)
    while mark and mark[0] != ">":
        closing = page.find(mark[0], mark.end())
        if closing < 0:
            return -1
        mark = _MARK.search(page, closing + 1)
    return mark.start() if mark else -1


def decoded(body: bytes, http: dict[str, str]) -> bytes | None:
    """The body without its transfer and content encodings; None if it has one that isn't known.

    Crawlers often store bodies decoded but keep the headers, so a body that
    isn't encoded as stated is taken as it is. Of a body that breaks off, what is there is decoded.
    """
    stated = {name.lower(): value.lower() for name, value in http.items()}
    if "chunked" in stated.get("transfer-encoding", ""):
        body = _unchunked(body)
    for encoding in reversed([e.strip() for e in stated.get("content-encoding", "").split(",")]):
        if encoding in ("gzip", "x-gzip", "deflate"):
            for form in (47, -15):  # with a gzip or zlib header, then without
                try:
                    body = zlib.decompressobj(form).decompress(body)
                    break
                except zlib.error:
                    continue
        elif encoding not in ("", "identity"):
            return None
    return body


def _unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while at < len(body):
        end = body.find(b"\r\n", at, at + 1024)
        size = re.fullmatch(rb"([0-9a-fA-F]{1,15})\s*(?:;.*)?", body[at:end]) if end >= 0 else None
        if not size:
            return b"".join(parts) if parts else body
        length = int(size[1], 16)
        if not length:
            break
        parts.append(body[end + 2 : end + 2 + length])
        at = end + 2 + length + 2
    return b"".join(parts)


def fields(head: str) -> dict[str, str]:
    """Named fields, one on each line; of a repeated name the values are joined with commas."""
    found: dict[str, str] = {}
    for name, colon, value in (line.partition(":") for line in head.splitlines()):
        if colon:
            found[name.strip()] = ", ".join([*filter(None, [found.get(name.strip())]), value.strip()])
    return found


def derived(record: bytes) -> list[dict]:
    """The records made from one WARC record; none if it isn't an HTTP response.

    ``complete`` is false if the record is shorter than its header says.
    """
    head, _, rest = record.partition(_GAP.encode())
    source = fields(head.decode("utf-8", "replace"))
    known = {name.lower(): value for name, value in source.items()}
    if known.get("warc-type") != "response" or not rest.startswith(b"HTTP/"):
        return []
    stated = known.get("content-length", "")
    length = int(stated) if stated.isascii() and stated.isdigit() else len(rest)
    http_head, _, body = rest[:length].partition(_GAP.encode())
    status, _, http_fields = http_head.decode("latin-1").partition("\r\n")
    http = fields(http_fields)
    kind = next((v for k, v in http.items() if k.lower() == "content-type"), "text/html")
    charset = re.search(r"charset\s*=\s*[\"']?([\w.:-]+)", kind, re.I)
    plain = decoded(body, http)
    try:
        page = (plain or b"").decode(charset[1] if charset else "utf-8", "replace")
    except (LookupError, UnicodeError):
        page = (plain or b"").decode("utf-8", "replace")
    is_html = "html" in kind.lower()
    text, title, links = read_page(page) if is_html else (page, None, [])
    about = {"source": source, "status": status, "http": http, "title": title, "links": links}
    blocks = [("metadata", "application/json", json.dumps(about, ensure_ascii=False))]
    if plain is not None and (is_html or kind.lower().startswith("text/")):
        blocks.append(("conversion", "text/plain; charset=utf-8", text))
    return [record_of(known, kind, content_type, block) | {"complete": len(rest) >= length} for kind, content_type, block in blocks]


def record_of(source: dict[str, str], kind: str, content_type: str, block: str) -> dict:
    """A record that refers to ``source``; the same source always gives the same record id."""
    refers_to, data = source.get("warc-record-id", ""), block.encode("utf-8", "replace")
    header = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>",
        "WARC-Refers-To": refers_to,
        "WARC-Target-URI": source.get("warc-target-uri", ""),
        "WARC-Date": source.get("warc-date", ""),
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}",
        "Content-Type": content_type,
        "Content-Length": str(len(data)),
    }
    return {"record_type": kind, "record_id": header["WARC-Record-ID"], "refers_to": refers_to, "header": list(header.items()), "block": data.decode()}


def derive_records(archive: DataFrame, record: str = "record") -> DataFrame:
    """A row for each derived record, with all other columns of ``archive``.

    ``record`` holds whole WARC records as binary, from the header on. Null,
    empty and other records than HTTP responses give no row. New columns:
    ``record_type`` (metadata or conversion), ``record_id``, ``refers_to``,
    ``header`` (a map), ``block`` and ``complete``; underscores follow a name
    that ``archive`` has already. A body in an encoding other than gzip and
    deflate gives metadata alone.
    """
    ship_package(archive.sparkSession)
    text = [(c, pa.string()) for c in ("record_type", "record_id", "refers_to")]
    arrow = pa.list_(pa.struct([*text, ("header", pa.map_(pa.string(), pa.string())), ("block", pa.string()), ("complete", pa.bool_())]))
    ddl = "array<struct<record_type: string, record_id: string, refers_to: string, header: map<string, string>, block: string, complete: boolean>>"
    found = free_name(archive, "derived")
    others = [c for c in archive.columns if c != record]
    made = archive.select(*others, F.explode(text_udf(lambda: lambda r: derived(r or b""), ddl, arrow)(F.col(record))).alias(found))
    names = ["record_type", "record_id", "refers_to", "header", "block", "complete"]
    return made.select(*others, *[F.col(found)[n].alias(free_name(archive.drop(record), n)) for n in names])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of uncompressed or gzipped WARC files, as binary ``record``.

    Files are split at the version line that starts each record; all files of
    ``path`` must be of the same version, 1.0 or 1.1. Uncompressed
    files are read by many tasks at once. A body that holds such a line itself
    is cut there, and its derived records say so in ``complete``.
    """
    first = spark.read.option("lineSep", "\r\n").text(path).where("value LIKE 'WARC/1._'").first()
    lines = spark.read.option("lineSep", f"{first[0] if first else VERSION}\r\n").text(path)
    return lines.where("value != ''").select(F.col("value").cast("binary").alias("record"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC files, one for each partition."""
    header = F.array_join(F.transform(F.map_entries("header"), lambda e: F.concat_ws(": ", e["key"], e["value"])), "\r\n")
    text = F.concat(F.lit(f"{VERSION}\r\n"), header, F.lit(_GAP), F.col("block"))
    records.select(text).write.option("lineSep", _GAP).option("compression", "gzip").text(path)
