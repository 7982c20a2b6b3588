"""Helpers for the corpus operators' tests; all texts in these tests are made up."""

from __future__ import annotations

import os

import pytest

from marketheat.llm import queries


@pytest.fixture
def documents(spark):
    """A documents table of (doc_id, text, lang, source) rows, n_chars added."""

    def make(rows):
        full = [(*r, len(r[1]) if r[1] is not None else None) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")

    return make


@pytest.fixture
def sample(spark):
    """The smallest table folder with a thousand documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def odd():
    """The same tables with nulls and repeated rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture
def texts(spark, sample):
    return {r["doc_id"]: r["text"] or "" for r in queries.table(spark, sample, "documents").select("doc_id", "text").collect()}
