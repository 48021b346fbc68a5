"""Rows that every operator has to survive: nulls, empty and long texts, ties, repeats and clashing names."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    prose = " ".join(f"word{i % 97} and{i % 89}" for i in range(300))
    texts = [None, "", " \n\t ", "one", prose, prose, prose + " more", "z " * 200_000, "x" * 300_000, "日本語 のテキスト é"]
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "host", i, "clash", -1) for i, t in enumerate(texts)]
    rows += [rows[4], (None, prose, "en", "host", 1, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, digest string, n_words int"
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
