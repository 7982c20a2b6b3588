"""Operators for preparing a language-model training corpus, each over plain DataFrames."""
