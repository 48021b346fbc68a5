"""The corpus pipeline, stage by stage on odd rows and as a whole on a small corpus with known flaws."""

from __future__ import annotations

import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def prose(seed: int, words: int = 120) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 8))) for _ in range(words)]


def write_corpus(spark, texts: list[str | None], items: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, t, "en", f"host-{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_flawed_documents_go_and_clean_ones_stay(spark):
    item, near = prose(900, 40), prose(1)
    near[60] = "changed"
    flawed = [" ".join(prose(0)), " ".join(near), " ".join(prose(800) + item), "too short", None, "again " * 90]
    folder = write_corpus(spark, [" ".join(prose(i)) for i in range(30)] + flawed, [" ".join(item)])
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(range(30))
    length = Counter()
    for r in rows:
        length[r.doc_id] += r.length
    assert length == {r.doc_id: r.doc_tokens for r in rows}


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_and_survive_odd_rows(spark, odd_docs, no_docs, name, stage):
    folder = write_corpus(spark, [], [" ".join(prose(900, 40))])
    clashing = {c: F.lit("own") for c in ("kept", "host_failure_rate", "text_key", "class_id", "n_symbols")}
    docs = odd_docs.withColumns(clashing)
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    # The lengths in the odd rows are made up, and the secret scan puts them right.
    assert set(found.drop("n_chars").collect()) <= set(docs.drop("n_chars").collect())
    assert stage(spark, no_docs.withColumns(clashing), folder).count() == 0


def test_repeated_rows_and_ids_leave_each_text_once(spark):
    a, b, c = (" ".join(prose(i)) for i in (1, 2, 3))
    rows = [(1, a), (1, a), (2, a), (3, b), (3, a), (4, b), (None, a), (5, None), (5, None), (None, c), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (3, b), (5, None), (None, c)])


def test_a_leak_costs_only_the_row_that_holds_it(spark):
    item, clean = " ".join(prose(900, 40)), " ".join(prose(1))
    folder = write_corpus(spark, [], [item])
    docs = spark.createDataFrame([(1, clean), (1, f"{clean} {item}"), (None, item), (None, clean)], "doc_id long, text string")
    kept = corpus_pipeline.benchmark_leaks(spark, docs, folder).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, clean), (None, clean)])


def test_made_up_secrets_are_cut_out_and_lengths_follow(spark):
    draw = random.Random(4)
    # Invented credentials, made for this test.
    keys = ["".join(draw.choices("0123456789abcdef", k=40)) for _ in range(20)]
    texts = [f'set token = "{k}" here' for k in keys] + ["card 1234567812345678 was used"] * 20
    folder = write_corpus(spark, texts, [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = {r.doc_id: r for r in corpus_pipeline.secrets(spark, docs, folder).collect()}
    assert clean[0].text == 'set token = "[secret]" here' and clean[0].n_chars == len(clean[0].text)
    assert clean[25].text == texts[25]
