"""Operators on token ids, against the tokenizer library itself."""

from __future__ import annotations

import math
import random
import sys
import tempfile
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from beatwise.llm import lm_scores, packing, token_counts, token_files, tokens
from beatwise.llm.huffman import Codebook, code_lengths
from beatwise.llm.tokens import TextEncoder

TEXTS = [
    "It's the dog's. We'LL, go!! ", "<|endoftext|> x<|ENDOFTEXT|>", "ΑΣ ΟΔΟΣ. İstanbul", "é ﬁ ½ x²",
    "\x1c a\x1d b\x85c\xa0d", "ÀÉÎ ß ÿ µ ª º", "日本語 text 漢字", "a., b. c ., 12,5 3.", "̸ ≠ a ́b", "don't 've 's. s'", "",
]


@pytest.fixture(scope="module")
def library(vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_by_word_ids_equal_whole_texts(vocabulary, library):
    found = [np.frombuffer(x, "<u4").tolist() for x in TextEncoder(vocabulary).encode([*TEXTS, None])]
    assert found == [library(t) for t in [*TEXTS, None]]


def test_signs_after_any_letter_and_mixed_scripts(vocabulary):
    """Some letters become a letter and an accent when normalised, which then joins the sign after it."""
    from tokenizers import Tokenizer

    letters = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isalpha()]
    texts = [" ".join(f"x{c}{sign}" for sign in ".,!?;:") for c in letters]
    draw = random.Random(0)
    signs = [chr(c) for c in range(32, 0x3100) if chr(c).isprintable()] + [*" .,!?;:'&$\n\t"] * 300
    texts += ["".join(draw.choices(signs, k=40)) for _ in range(20_000)]
    texts += ["".join(draw.choices([*"abzéß .,!?'-&$#12"], k=60)) for _ in range(20_000)]
    whole = Tokenizer.from_file(vocabulary).encode_batch(texts, add_special_tokens=False)
    found = TextEncoder(vocabulary).encode(texts)
    assert [t for t, a, b in zip(texts, whole, found) if np.array(a.ids, "<u4").tobytes() != b] == []


def test_new_words_are_encoded_together_and_words_in_use_only_once(vocabulary, library, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 60)
    encoder, asked = TextEncoder(vocabulary), []
    latin = encoder.known.latin

    def counted(texts, **how):
        asked.append(len(texts[0]))
        return latin.encode_batch_fast(texts, **how)

    encoder.known.latin = SimpleNamespace(encode_batch_fast=counted)
    for turn in "abcdefghij":
        text = " ".join([*(f"usual{c}" for c in "abcdefghij"), *(f"rare{turn}é{c}" for c in "abcdefghijklmnopqrst")])
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library(text)
    assert asked == [30, *[20] * 9] and len(encoder.known.place) <= 60 + 20


@pytest.mark.parametrize(("symbols", "bits"), [(1, 4), (2, 4), (8, 3), (300, 9), (300, 16)])
def test_codes_round_trip_and_keep_their_limit(symbols, bits):
    draw = np.random.default_rng(symbols)
    names = np.arange(symbols) * 5 + 2
    lengths = code_lengths((1e6 / np.arange(1, symbols + 1) ** 2).astype(np.int64) + 1, bits)
    assert lengths.max() <= bits and np.exp2(-lengths.astype(float)).sum() <= 1
    book, ids = Codebook(names, lengths), names[draw.integers(0, symbols, 1000)]
    payload, offsets = book.encode(ids, 64)
    runs = np.minimum(64, 1000 - 64 * np.arange(len(offsets)))
    assert (book.decode(payload, offsets, runs) == ids).all()
    assert (book.decode(payload, offsets[3:4], runs[3:4]) == ids[192:256]).all()


def test_token_files_give_back_every_id_in_order(spark, odd_docs, no_docs, vocabulary, library):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ids"
    token_files.write_token_files(odd_docs, path, vocabulary)
    rows = token_files.read_token_files(spark, path).orderBy("position").collect()
    want = Counter((r.doc_id, *library(r.text), 1) for r in odd_docs.collect())
    assert Counter((r.doc_id, *r.ids) for r in rows) == want
    names = [r.doc_id for r in rows]
    assert names == sorted(names, key=lambda x: (x is not None, x))
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ids"
    token_files.write_token_files(no_docs, empty, vocabulary)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_pieces_cover_every_document_once(odd_docs, no_docs, vocabulary, library):
    rows = packing.pack_documents(odd_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), vocabulary, 64).collect()
    joined: dict[int, list[int]] = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= 64 and r.length & (r.length - 1) == 0 and r.start == len(joined.get(r.doc_id, []))
        joined.setdefault(r.doc_id, []).extend(ids)
    assert joined == {r.doc_id: [*library(r.text), 1] for r in odd_docs.collect() if r.doc_id is not None}
    assert packing.pack_documents(no_docs, vocabulary).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(odd_docs, vocabulary, 100)


def test_counts_come_from_the_cache_once_stored(spark, odd_docs, no_docs, vocabulary, library):
    cache = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/cache"
    want = Counter((r.doc_id, len(library(r.text))) for r in odd_docs.collect())
    for _ in range(2):
        found = token_counts.counted_texts(odd_docs, cache, vocabulary).collect()
        assert Counter((r.doc_id, r.n_tokens) for r in found) == want
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count()
    assert token_counts.counted_texts(no_docs, cache, vocabulary).count() == 0


def test_scores_equal_direct_counts(spark, odd_docs, no_docs, vocabulary, library):
    texts = ["the cat sat on the mat", "the cat ran", "a dog sat on the cat", "", "unseen zebra"]
    ids = [library(t) for t in texts]
    single, pair = Counter(x for t in ids for x in t), Counter(p for t in ids for p in zip(t, t[1:]))
    total = sum(map(len, ids))

    def score(text: list[int]) -> float:
        own, own_pair, out = Counter(text), Counter(zip(text, text[1:])), 0.0
        for before, x in zip([None, *text], text):
            alone = max(single[x] - own[x], 0.5) / (total - len(text))
            n = pair[before, x] - own_pair[before, x]
            out += math.log10(n / (single[before] - own[before]) if n else alone * (0.4 if before is not None else 1))
        return out

    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.log10_score for r in lm_scores.language_model_scores(frame, vocabulary).collect()}
    assert found == pytest.approx({i: score(t) for i, t in enumerate(ids)})
    assert lm_scores.language_model_scores(odd_docs, vocabulary).count() == odd_docs.count()
    assert lm_scores.language_model_scores(no_docs, vocabulary).count() == 0
