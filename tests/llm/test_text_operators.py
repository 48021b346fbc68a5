"""Operators that count, filter and compare texts, against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from beatwise.llm import decontamination, host_rules, jaccard_join, language, secret_examples, secret_scan, sharding, words
from beatwise.llm.components import connected_components
from beatwise.llm.words import shingles

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words)]


def docs(spark, texts: list[str | None]):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_rule_counts_equal_plain_python(spark, odd_docs):
    a, b = prose(1, 30), prose(2, 9)
    texts = [" ".join(b + a + b + b), "a\nb\na\n\n \n\n#|", " ".join(["x"] * 9), "é\x1cx y  z\r\n", " ".join(a)]
    for frame in (docs(spark, texts).withColumn("n_words", F.lit(-1)), odd_docs):
        rows = host_rules.with_rule_counts(frame.select("doc_id", "text", "n_words")).collect()
        want = Counter((r.doc_id, *plain_counts(r.text)) for r in frame.collect())
        assert Counter((r.doc_id, *(r[c] for c in host_rules.COUNTS)) for r in rows) == want


def test_a_host_of_failing_text_loses_the_rest_and_one_bad_page_condemns_nobody(spark):
    good, bad = " ".join(prose(3, 60)), "x " * 60
    rows = [(i, "junk", bad if i < 95 else good) for i in range(100)] + [(100 + i, "fine", good) for i in range(200)]
    rows += [(400, "new", bad), (401, "new", good), (402, None, good)]
    counted = host_rules.with_rule_counts(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    judged = host_rules.with_verdicts(counted, host_rules.host_failure_rates(counted)).collect()
    kept = {r.doc_id for r in judged if r.kept}
    assert kept == {*range(100, 300), 401, 402}
    assert not host_rules.host_failure_rates(counted.limit(0)).collect()


def test_links_equal_brute_force_and_ignore_odd_rows(spark, odd_docs, no_docs):
    draw, texts = random.Random(5), []
    for group in range(12):
        base = prose(100 + group, 150)
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randint(0, 5)):
                copy[draw.randrange(len(copy))] = "edit" + str(draw.random())[2:8]
            texts.append(" ".join(copy))
    texts += texts[:5] + [None, "", "two words", "two words"]
    sets = [frozenset(shingles(t, 5).tolist()) for t in texts]
    distinct = set(sets) - {frozenset()}
    want = {i: sum(1 for o in distinct if o != s and s and len(s & o) >= 0.8 * len(s | o)) for i, s in enumerate(sets)}
    rows = jaccard_join.similar_documents(docs(spark, texts)).collect()
    found = {r.doc_id: r.n_links for r in rows}
    assert sum(found.values()) >= 0.99 * sum(want.values()) and all(found[i] <= want[i] for i in want)
    classes = {r.doc_id: r.class_id for r in rows}
    assert all(classes[96 + i] == classes[i] for i in range(5)) and classes[102] != classes[101]
    odd = {(r.doc_id, r.class_id, r.n_copies) for r in jaccard_join.similar_documents(odd_docs).collect()}
    assert {(0, 0, 1), (1, 1, 1), (4, 4, 3), (5, 4, 3), (6, 4, 1), (None, None, 1)} <= odd
    assert jaccard_join.similar_documents(no_docs).count() == 0


def test_split_buckets_reach_the_target_recall(spark, monkeypatch):
    """All texts share half of their words, so buckets hold nearly all of them and are split up to ten times."""
    monkeypatch.setattr(jaccard_join, "BUCKET_SETS", 8)
    shared = prose(50, 110)
    texts = []
    for i in range(150):
        own = prose(100 + i, 100)
        texts += [" ".join(shared + own), " ".join(shared + own[:50] + ["changed"] + own[51:80] + ["twice"] + own[81:])]
    sets = [set(shingles(t, 5).tolist()) for t in texts]
    alike = {(i, j) for i in range(300) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    assert len(alike) == 150
    found = {r.doc_id: r.class_id for r in jaccard_join.similar_documents(docs(spark, texts)).collect()}
    assert sum(found[i] == found[j] for i, j in alike) >= 0.9 * len(alike)
    assert len(set(found.values())) >= 150
    assert jaccard_join.runs_needed(1) <= jaccard_join.FIRST_RUNS < jaccard_join.runs_needed(10)


def test_common_shingles_equal_set_intersections():
    draw = np.random.default_rng(1)
    sets = [np.unique(draw.integers(0, 300, n).astype(np.uint64)) for n in (5, 80, 80, 200, 1)]
    got = jaccard_join.common_shingles(sets)
    assert got.tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_reordered_benchmark_passages_are_found(spark, odd_docs, no_docs):
    item, other, filler = prose(7, 40), prose(8, 40), prose(9, 300)
    swapped = item[20:] + filler[:30] + item[:20]
    texts = [" ".join(filler + item), " ".join(swapped).upper(), " ".join(item[:15] + filler), " ".join(filler), None]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, "short"), (4, None)], "item_id long, text string")
    leaks = {(r.doc_id, r.item_id, r.n_tiles) for r in decontamination.leaked_items(docs(spark, texts), benchmark).collect()}
    assert leaks == {(0, 1, 1), (1, 1, 2)}
    assert decontamination.leaked_items(odd_docs, benchmark).count() == 0
    assert decontamination.leaked_items(odd_docs, benchmark.limit(0)).count() == 0
    assert decontamination.leaked_items(no_docs, benchmark).count() == 0


def test_short_items_and_scripts_without_spaces_are_found(spark):
    benchmark = spark.createDataFrame([(1, "Never, ever!"), (2, "今日は天気がとても良いです"), (3, "?!"), (4, "one")], "item_id long, text string")
    texts = ["I would never ever do it", "ever never", "昨日、今日は天気がとても良いです。", "今日は雨です", "one", ""]
    assert {(r.doc_id, r.item_id) for r in decontamination.leaked_items(docs(spark, texts), benchmark).collect()} == {(0, 1), (2, 2), (4, 4)}


def plain_tiles(item: list[str], text: list[str], size: int) -> list[int]:
    """Lengths of the tiles, by comparing every place of the item with every place of the text."""
    free_item, free_text, found = [True] * len(item), [True] * len(text), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and free_item[i + n] and free_text[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < size:
            return found
        found.append(n)
        free_item[i : i + n], free_text[j : j + n] = [False] * n, [False] * n


def test_leaks_equal_plain_greedy_tiling(spark):
    """Texts and items from few words, so that they share many runs, and a phrase that all items begin with."""
    draw = random.Random(3)
    items = [["all", "these", "begin", "the", "same"] + draw.choices("abc", k=draw.randrange(1, 12)) for _ in range(25)]
    texts = [draw.choices("abc", k=30) + draw.choice(items)[draw.randrange(4) :] + draw.choices("abc", k=10) for _ in range(12)]
    want = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            found = plain_tiles(item, text, 5)
            if sum(found) >= 0.6 * len(item):
                want.add((d, i, round(sum(found) / len(item), 9), len(found)))
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    leaks = decontamination.leaked_items(docs(spark, [" ".join(t) for t in texts]), benchmark).collect()
    assert {(r.doc_id, r.item_id, round(r.coverage, 9), r.n_tiles) for r in leaks} == want != set()


def test_tiles_take_the_longest_run_first_and_never_overlap():
    a, b = list("abcdefgh"), list("defghxabcde")
    places = [(i, j) for i in range(7) for j in range(10) if a[i : i + 2] == b[j : j + 2]]
    found = decontamination.tiles(np.array([i for i, _ in places]), np.array([j for _, j in places]), 2)
    assert found == [(0, 6, 5), (5, 2, 3)]


def test_languages_are_told_apart_on_unseen_texts(spark, odd_docs, no_docs):
    sounds = {"aa": ["ka", "ro", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["ção", "nh", "ou"]}
    draw = random.Random(2)
    write = lambda lang: " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(20))
    rows = [(i, write(lang), lang) for i, lang in enumerate(list(sounds) * 30)]
    model = language.learn_languages(spark.createDataFrame(rows[:60], "doc_id long, text string, lang string"))
    frame = spark.createDataFrame(rows[60:], "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang_pred for r in language.predict_languages(frame, model).collect()} == {i: x for i, _, x in rows[60:]}
    odd = language.predict_languages(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert {r.lang_pred for r in odd if r.doc_id in (0, 1, 2)} == {"und"}
    assert language.learn_languages(no_docs) is None
    assert {r.lang_pred for r in language.predict_languages(odd_docs, None).collect()} == {"und"}


def test_code_lengths_form_a_probability(spark):
    frame = spark.createDataFrame([("abab abba", "x"), ("bbbb", "y")], "text string, lang string")
    model = language.learn_languages(frame)
    for context in (b"aba", b"zzz", b" ab"):
        grams = np.array([int.from_bytes(context + bytes([b])) for b in range(256)], np.uint32)
        assert (np.exp2(-model.costs(grams).astype(float)).sum(axis=0) <= 1 + 1e-5).all()


def test_made_up_secrets_are_found_and_card_numbers_are_not(spark, odd_docs, no_docs, vocabulary):
    draw = random.Random(4)
    # Invented credentials and numbers, made for this test.
    keys = ["".join(draw.choices("0123456789abcdef", k=40)) for _ in range(30)]
    cards = ["".join(draw.choices("0123456789", k=16)) for _ in range(30)]
    texts = [f'set token = "{k}" here' for k in keys] + [f"card {c} was used" for c in cards]
    frame = docs(spark, texts)
    secrets = secret_scan.find_secrets(frame, vocabulary)
    assert {r.doc_id for r in secrets.collect()} == set(range(30))
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(frame, secrets).collect()}
    assert clean[0] == 'set token = "[secret]" here' and clean[30] == texts[30]
    assert secret_scan.find_secrets(odd_docs, vocabulary, "source").count() == 0
    assert secret_scan.find_secrets(no_docs, vocabulary).count() == 0
    assert secret_scan.redact_secrets(odd_docs, secrets).count() == odd_docs.count()


def test_made_up_secrets_of_many_forms_leave_nothing_behind(spark, vocabulary):
    draw = random.Random(6)
    # Invented credentials, made for this test.
    key = "".join(draw.choices("0123456789abcdef", k=40))
    web_token = ".".join("".join(draw.choices("abcdefgh12345678XYZ_-", k=k)) + "x" for k in (20, 50, 43))
    forms = {
        f"API_KEY={key}": "API_KEY=[secret]",
        "see postgres://admin:s3cr@t!pw@db.host/x": "see postgres://admin:[secret]@db.host/x",
        f"Authorization: Bearer {web_token}": "Authorization: Bearer [secret]",
        "password: Tr!ck@ now": "password: [secret] now",
        'the pass = "Hu(nter!x"': 'the pass = "[secret]"',
        "Server=db;PWD=ab!cd@gh;User=bob": "Server=db;PWD=[secret];User=bob",
        'note: "my password: Xy!z9q"': 'note: "my password: [secret]"',
        'passphrase = "correct horse battery"': 'passphrase = "[secret]"',
        'password_help = "try password: Xy!z9q first"': 'password_help = "try password: [secret] first"',
        "SECRET_URL=https://me:q1!w2@host.org?token=abc9x1": "SECRET_URL=https://me:[secret]@host.org?token=[secret]",
    }
    plain = ["password: required", "max_tokens: 4096", "password = get_password()", "see https://x.org/a1b2c3d4e5f6g7.html"]
    common = [f'set token = "{i:02d}{key[2:]}" here' for i in range(30)] + [f"card {10**15 + i} was used" for i in range(30)]
    frame = docs(spark, [*forms, *plain * 5, *common])
    clean = secret_scan.redact_secrets(frame, secret_scan.find_secrets(frame, vocabulary))
    texts = [r.text for r in clean.orderBy("doc_id").collect()]
    assert texts[: len(forms)] == list(forms.values())
    assert texts[len(forms) : len(forms) + len(plain) * 5] == plain * 5


def test_prose_beside_a_made_up_secret_does_not_make_it_harmless(spark, vocabulary):
    # An invented credential, made for this test.
    key = "0f1e2d3c4b5a69788796a5b4c3d2e1f00f1e2d3c"
    real = [f'we shall share the latest token = "{key}" here', f'a.26@mail.example.com of. token = "{key}" test', f'greatestToken = "{key}"']
    harmless = [f'test_token = "{key}"', f'tokenHash = "{key}"', f'see token fix in commit "{key}"']
    texts = docs(spark, real + harmless)
    assert secret_scan.find_candidates(texts, vocabulary).count() == 6
    assert {r.doc_id for r in secret_scan.find_secrets(texts, vocabulary).collect()} == {0, 1, 2}


def test_forest_rejects_assigned_values_that_only_look_like_secrets(spark, vocabulary):
    # Invented values, made for this test: all are assigned to a credential's name.
    false = ['token: "2031-03-14T15:09:26Z"', "api_key = /etc/market77/winter_12.pem", "secret = first_please_8_system"]
    found = secret_scan.find_secrets(docs(spark, [*false, 'token: "f03c41b7d9e28a65"']), vocabulary)
    assert {r.doc_id for r in found.collect()} == {3}


def test_reviewed_findings_replace_the_examples(spark, vocabulary):
    # Invented order numbers, which this made-up review calls secret.
    texts = docs(spark, [f"order ABC-{i}-{i * 7}99 came" for i in range(1000, 1040)] + [f"card {10**15 + i} was used" for i in range(40)])
    reviewed = secret_scan.find_candidates(texts, vocabulary).withColumn("label", F.col("doc_id") < 40)
    assert {r.doc_id for r in secret_scan.find_secrets(texts, vocabulary, labelled=reviewed).collect()} == set(range(40))
    with pytest.raises(ValueError):
        secret_scan.find_secrets(texts, vocabulary, labelled=reviewed.where("label"))


def test_secrets_of_held_out_examples_are_told_apart(spark, vocabulary):
    examples = secret_examples.example_texts(per_form=30, seed=99)
    found = {(r.doc_id, r.start) for r in secret_scan.find_secrets(docs(spark, [t for t, _, _ in examples]), vocabulary).collect()}
    secrets = {(i, first) for i, (_, first, _) in enumerate(examples) if first >= 0}
    assert len(found & secrets) > 0.95 * len(secrets) and len(found - secrets) < 0.03 * len(examples)


def test_shards_are_even_and_stay_when_one_is_removed(spark, odd_docs, no_docs):
    full, less = sharding.fill_slots(list("abcde"), 1009), sharding.fill_slots(list("abcd"), 1009)
    assert max(Counter(full).values()) - min(Counter(full).values()) <= 1
    moved = sum("abcde"[x] != "abcd"[y] for x, y in zip(full, less) if x < 4)
    assert moved < 0.25 * 1009
    placed = sharding.place_documents(odd_docs, list("abc"), slots=101).collect()
    assert len(placed) == odd_docs.count() and all(r.shard in "abc" for r in placed)
    assert len({r.shard for r in placed if r.doc_id == 4}) == 1
    assert sharding.place_documents(no_docs, ["a"]).count() == 0
    with pytest.raises(ValueError):
        sharding.fill_slots(["a"], 100)


def test_words_are_forgotten_after_a_task():
    """A worker that waits for its next task keeps no words of the last one."""
    for batch in words.task_batches(iter([pa.RecordBatch.from_pydict({"text": ["one two", "three"]})])):
        assert [len(words.word_fingerprints(text)) for text in batch.column("text").to_pylist()] == [2, 1]
        assert len(words._fingerprints) >= 3
    assert not words._fingerprints
