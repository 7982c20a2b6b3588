"""Secret scanning with a trigram inverted index.

Every rule is a regular expression. The trigrams that any match must
contain are derived from the expression as an AND of ORs of trigram sets;
an index from trigram to texts answers that condition by intersecting and
joining postings, and only the texts it names are searched with the
expression itself. A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketheat.llm.common import free_name
from marketheat.session import ship_package


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``at_least`` characters are secrets of this kind."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 0

    def spans(self, text: str) -> Iterator[tuple[str, int, int]]:
        for m in re.compile(self.pattern, re.ASCII).finditer(text):
            if len(m[self.group]) >= self.at_least:
                yield self.kind, m.start(), m.end()


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}"),
)

#: An AND of clauses; a clause is an OR of trigram sets, of which one must be there whole.
Query = list[set[frozenset[bytes]]]
_MOST_STRINGS = 64


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that a text needs for ``pattern`` to match; empty if there are none."""
    query: Query = []

    def close(strings: set[str]) -> None:
        """Ask for the trigrams of one of the strings that the match must contain here."""
        sets = {frozenset(s.encode()[i : i + 3] for i in range(len(s.encode()) - 2)) for s in strings}
        if frozenset() not in sets:
            query.append({s for s in sets if not any(other < s for other in sets)})

    run = {""}
    for strings, more in _parts(re._parser.parse(pattern, re.ASCII)):
        if len(run) * len(strings) > _MOST_STRINGS:
            close(run)
            run = {""}
        run = {a + b for a in run for b in strings}
        if more:
            close(run)
            run = {""}
    close(run)
    return query


def _parts(parsed: Iterable) -> Iterator[tuple[set[str], bool]]:
    """The strings that each part of an expression can match, and whether unknown text may follow them."""
    for op, arg in parsed:
        name = str(op)
        if name == "LITERAL":
            yield {chr(arg).lower()}, False
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
            yield {chr(c).lower() for _, c in arg}, False
        elif name == "SUBPATTERN":
            yield from _parts(arg[-1])
        elif name == "BRANCH":
            branches = [list(_parts(b)) for b in arg[1]]
            whole = not any(more for b in branches for _, more in b)
            yield ({s for b in branches for s in _joined(b)}, False) if whole else ({""}, True)
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            least, most, inner = arg
            parts = list(_parts(inner))
            whole = not any(more for _, more in parts)
            if whole and least == 0 and most == 1:
                yield _joined(parts) | {""}, False
            elif whole and least > 0:
                yield _joined(parts), most != 1
            else:
                yield {""}, True
        elif name == "AT":
            yield {""}, False
        else:
            yield {""}, True


def _joined(parts: list[tuple[set[str], bool]]) -> set[str]:
    return reduce(lambda a, b: {x + y for x in a for y in b}, (s for s, _ in parts), {""})


class TrigramIndex:
    """For each wanted trigram the numbers of the texts in an Arrow batch that contain it, case folded."""

    _piece = 1 << 22  # bytes indexed at a time
    _fold = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint32)

    def __init__(self, wanted: Iterable[bytes]) -> None:
        self.wanted = sorted(set(wanted))
        self.number = np.zeros(1 << 24, np.uint16)  # 0: not wanted
        for i, t in enumerate(self.wanted, 1):
            self.number[t[0] | t[1] << 8 | t[2] << 16] = i

    def postings(self, texts: pa.StringArray) -> dict[bytes, np.ndarray]:
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
        hits = []
        for i in range(int(offsets[0]), len(data) - 2, self._piece):
            b = self._fold[data[i : i + self._piece + 2]]
            number = self.number[b[:-2] | b[1:-1] << 8 | b[2:] << 16]
            at = np.flatnonzero(number)
            text = np.searchsorted(offsets, at + i, "right") - 1
            inside = at + i + 3 <= offsets[text + 1]
            hits.append(np.unique(number[at][inside].astype(np.int64) << 32 | text[inside]))
        found = np.unique(np.concatenate(hits)) if hits else np.empty(0, np.int64)
        ends = np.searchsorted(found, np.arange(1, len(self.wanted) + 2) << 32)
        return {t: found[a:b] & 0xFFFFFFFF for t, a, b in zip(self.wanted, ends, ends[1:], strict=False)}


def candidates(query: Query, postings: dict[bytes, np.ndarray]) -> np.ndarray:
    """Numbers of the texts that satisfy the query."""
    clauses = (reduce(np.union1d, (reduce(np.intersect1d, (postings[t] for t in s)) for s in clause)) for clause in query)
    return reduce(np.intersect1d, clauses)


def scan(texts: pa.StringArray, rules: tuple[Rule, ...], queries: list[Query], index: TrigramIndex) -> list[list[tuple[str, int, int]]]:
    """Every text's spans by start, then in the order of the rules."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    postings = index.postings(texts)
    every = range(len(texts))
    for order, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        for i in candidates(query, postings) if query else every:
            found[i] += [(start, order, end) for _, start, end in rule.spans(texts[int(i)].as_py())]
    return [[(rules[order].kind, start, end) for start, order, end in sorted(f)] for f in found]


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans are replaced once."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _scanner(rules: tuple[Rule, ...], redact: bool):
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        queries = [trigram_query(r.pattern) for r in rules]
        index = TrigramIndex(t for q in queries for clause in q for s in clause for t in s)
        for texts in batches:
            spans = scan(texts.cast(pa.string()).fill_null(""), rules, queries, index)
            if redact:
                yield pa.array([redacted(t.as_py(), s) if s else t.as_py() for t, s in zip(texts, spans, strict=True)], pa.string())
            else:
                yield pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in found] for found in spans], pa.list_(span))

    return F.arrow_udf(run, "string" if redact else "array<struct<kind: string, start: long, end: long>>")


def find_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, str]:
    """``docs`` with one more column, the secrets of each text as an array of kind, start and end.

    Positions are code points, the end exclusive; a null text has none.
    Returns the frame and the new column's name.
    """
    ship_package(docs.sparkSession)
    name = free_name(docs, "secrets")
    return docs.withColumn(name, _scanner(rules, False)(F.col(text))), name


def redact_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in its texts replaced by its kind in angle brackets; null texts stay null."""
    ship_package(docs.sparkSession)
    return docs.withColumn(text, _scanner(rules, True)(F.col(text)))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
