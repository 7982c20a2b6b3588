"""Token counts of whole texts with a SentencePiece model.

Huge texts are encoded in overlapping chunks with token offsets. Two
neighbouring chunks are spliced at a token boundary that both have inside
their overlap and that is proven stable: the start of a word after another
character than a space. No piece of the vocabulary reaches across such a
place, so the tokens on either side don't depend on the other side. A chunk
without such a boundary is widened until there is one.
"""

from __future__ import annotations

import os

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.llm.common import free_name, text_udf
from marketheat.session import ship_package

CHUNK = 1 << 16
OVERLAP = 256
_SPACE = "▁"  # how the model writes a space


class TokenCounter:
    """Counts tokens; ``chunk`` and ``overlap`` are in characters and never change a result."""

    def __init__(self, model: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        # Without this a word's start proves nothing and texts are encoded whole.
        self.splits_at_words = not any(_SPACE in p.lstrip(_SPACE) for p in pieces)
        self.chunk, self.overlap = chunk, overlap

    def count(self, text: str) -> int:
        if len(text) <= self.chunk or not self.splits_at_words:
            return len(self.model.encode(text, return_type="numpy"))
        total, start, begin = 0, 0, 0  # the chunk starts at start; its tokens count from begin on
        end = self.chunk
        tokens = self._starts(text, start, end)
        while end < len(text):
            following = end - self.overlap, min(end - self.overlap + self.chunk, len(text))
            ahead = self._starts(text, *following)
            common = set(tokens).intersection(ahead)
            splice = max((p for p in common if p > max(begin, following[0]) and text[p] == " " and text[p - 1] not in (" ", _SPACE)), default=None)
            if splice is None:  # widen the chunk, and with it what the next overlap can hold
                end = min(end + (end - start), len(text))
                tokens = self._starts(text, start, end)
                continue
            total += sum(begin <= p < splice for p in tokens)
            (start, end), begin, tokens = following, splice, ahead
        return total + sum(p >= begin for p in tokens)

    def _starts(self, text: str, start: int, end: int) -> list[int]:
        """Where in ``text`` each token of the chunk begins."""
        return [start + begin for begin, _ in self.model.encode(text[start:end], return_type="offset_mapping")["offsets"]]


def count_tokens(docs: DataFrame, model: str, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with the token count of every text (null: 0) in one more column; returns the frame and its name.

    ``model`` must be readable at the same path on every machine.
    """
    ship_package(docs.sparkSession)
    name = free_name(docs, "n_tokens")
    model = os.path.abspath(model)
    return docs.withColumn(name, text_udf(lambda: TokenCounter(model).count, "long", pa.int64())(F.col(text))), name
