"""Packing tokenized documents into sequences of one length.

A document's tokens are cut into full windows, and what remains, always
shorter than a window, is packed by best fit in order of decreasing length:
each piece goes to the open window that it leaves the least room in. The
open windows are found in a segment tree indexed by their remaining room.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketheat.llm.common import free_name, text_udf
from marketheat.session import ship_package

WINDOW = 1024
END_OF_DOCUMENT = 0
# How the byte-level vocabulary splits a text before merging bytes into tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"  # special token, numbered after all others


def load_encoding(ranks: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a file of ranks, a base64 token and its number on each line."""
    with open(ranks, "rb") as f:
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(ranks), pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={END_OF_TEXT: len(tokens)})


def encoder(ranks: str) -> Callable[[str], np.ndarray]:
    """The function that gives a text's token numbers, special strings read as such.

    The fast tokenizer gives up on a run of a million or so characters of one
    kind. Such a text is encoded with the same vocabulary's ``.json`` file, which
    lies beside the ranks and gives the same numbers more slowly.
    """
    fast = load_encoding(ranks)
    thorough = cache(lambda: Tokenizer.from_file(f"{os.path.splitext(ranks)[0]}.json"))

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(thorough().encode(text, add_special_tokens=False).ids)

    return encode


def token_pieces(docs: DataFrame, ranks: str, text: str = "text", window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """``docs`` without the text, a row for each piece of a document of at most ``window`` tokens.

    A document's tokens are those of its text (null: none) and the end-of-document
    number. New columns: ``start`` (the document's tokens before the piece),
    ``length``, ``ids_crc32`` (of the piece's token numbers as little-endian
    unsigned 32-bit integers), ``doc_tokens``, and with ``with_ids`` also ``ids``.
    ``ranks`` must be readable at the same path on every machine.
    """
    ship_package(docs.sparkSession)
    ranks = os.path.abspath(ranks)
    fields = [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), *[("ids", pa.list_(pa.int32()))] * with_ids]

    def make():
        encode = encoder(ranks)

        def cut(t: str) -> list[dict]:
            ids = np.append(encode(t), END_OF_DOCUMENT).astype("<u4")
            pieces = ((i, ids[i : i + window]) for i in range(0, len(ids), window))
            return [
                {"start": i, "length": len(p), "ids_crc32": zlib.crc32(p.tobytes()), "doc_tokens": len(ids), **({"ids": p} if with_ids else {})}
                for i, p in pieces
            ]

        return cut

    ddl = "array<struct<start: long, length: long, ids_crc32: long, doc_tokens: long" + ", ids: array<int>" * with_ids + ">>"
    piece = free_name(docs, "piece")
    others = [c for c in docs.columns if c != text]
    cut = docs.select(*others, F.explode(text_udf(make, ddl, pa.list_(pa.struct(fields)))(F.col(text))).alias(piece))
    return cut.select(*others, f"{piece}.*")


class OpenWindows:
    """Windows with room left, in a segment tree whose leaves are the amounts of room."""

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def put(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._add(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove the window with the least room that is still enough: its room and number."""
        node = self.leaves + least
        while not self.count[node]:  # go up until a subtree with more room isn't empty
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:  # and down to its least room
            node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return room, self.windows[room].pop()

    def _add(self, room: int, n: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += n
            node >>= 1


def pack(pieces: DataFrame, window: int = WINDOW, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the window each piece lies in, and where.

    Pieces are dealt to tasks evenly and sorted there by decreasing length, and
    each task fills windows of its own; it keeps only the open windows in memory. Every length must be from 1 to ``window``.
    """
    ship_package(pieces.sparkSession)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, sequence = OpenWindows(window), TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, offsets = [], []
            for n in batch.column(length).to_pylist():
                room, number = opened.take(n) or (window, sequence)
                sequence += number == sequence
                ids.append(number)
                offsets.append(window - room)
                if room > n:
                    opened.put(room - n, number)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.int64()), pa.array(offsets, pa.int64())], [*batch.schema.names, "sequence_id", "offset"])

    plain = [c for c, kind in pieces.dtypes if not kind.startswith(("map", "variant"))]
    dealt = pieces.hint("rebalance").sortWithinPartitions(F.desc(length), *plain)
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return dealt.mapInArrow(fill, schema)
