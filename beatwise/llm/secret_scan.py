"""Passwords, keys and tokens left in documents, told from harmless look-alikes by a random forest.

Candidates are passwords in URLs, whatever a text assigns to a credential's
name, and any other long run of mixed characters, dotted tokens included.  A
candidate's length, its changes between kinds of character, how word-like its
letter pairs are, how much of it dictionary words cover, the path it was found
under and the words beside it are the forest's features.
"""

from __future__ import annotations

import functools
import json
import math
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.llm.scratch import small_side
from beatwise.llm.secret_examples import example_texts
from beatwise.llm.tokens import default_tokenizer
from beatwise.llm.words import task_batches
from beatwise.sources.store import materialize
from beatwise.sources.tables import read_table

MIXED_RUN = re.compile(r"(?<![\w+/.@-])(?!//)(?=[A-Za-z_+/.-]*[0-9])[\w+/-][\w+/.-]{10,}[\w+/=-]=*(?!\.?[\w@+/-])", re.ASCII)
URL_PASSWORD = re.compile(r"://[^\s/:]*:([^\s/]+)@(?=[\w\[])")
SIGN = r"(?::=|={1,3}>?|(?<!:):(?!:|//))\s*(?:(?:bearer|basic)\s+)?"
SIGNS = re.compile(SIGN, re.I)
ASSIGNS = re.compile(SIGN + r"""\\?["'`]?$""", re.I)
# A quoted value ends at the same quote, a bare one at a space, a quote or the next name=value.  A URL is searched for its parts.
VALUE = re.compile(
    r"""(?!\\?["'`]?[a-z][\w+.-]*://)(?:(["'`])((?:\\.|(?!\1)[^\\\n])+)\1|\\?["'`]?((?:(?![&;,][\w.-]+=)[^\s"'`])+))""", re.I
)
# The last words before a value without punctuation between them, and perhaps a type: "password: str".
NAME = re.compile(r"""((?:[\w.-]*[\w-][ \t]+){0,4}[\w.-]+)(?:["'`\\\])\s]*|\s*:\s*[\w.|\[\]]+\s*)$""")
CREDENTIAL = re.compile(
    r"passw(or)?d|passphrase|(?<![a-z])pass(?![a-z])|pwd|secret|token|credential|(api|access|private|auth)[ _.-]?key|authorization", re.I
)
PASSWORD = re.compile(r"pass|pwd", re.I)
PLACEHOLDER = re.compile(r"\$?\{.*\}$|\$\(|\$[A-Z_]+$|<.*>$|%\w*%?$")
CODE = re.compile(r"[A-Za-z_][\w.]*[(\[]")
# Whole words of a name such as test_token or commitHash.
HARMLESS = re.compile(r"(?<![a-z])(sha\d*|md5|hash|checksum|digest|commit|uuid|example|sample|test|dummy)(?![a-z])", re.I)
HUMP = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
HARMLESS_PATH = re.compile(r"test|example|sample|fixture|doc|mock", re.I)
BEFORE = 40
TRAINING_FINDINGS = 20_000
TREES, DEPTH = 30, 9
REPLACEMENT = "[secret]"
FINDING = "text_key long, doc_id long, start long, length long, features array<double>"


@functools.lru_cache(maxsize=1)
def word_list(vocabulary: str) -> tuple[frozenset[str], dict[str, float]]:
    """Whole words of a public vocabulary file, and how usual each letter pair is in them (log2 of its share)."""
    suffix = "</w>"
    entries = json.loads(Path(vocabulary).read_text())["model"]["vocab"]
    words = frozenset(w for x in entries if x.endswith(suffix) and len(w := x.removesuffix(suffix)) > 2 and w.isalpha())
    pairs = Counter(a + b for w in words for a, b in zip(w, w[1:]))
    total = sum(pairs.values())
    return words, {p: math.log2(n / total) for p, n in pairs.items()}


def randomness(value: str) -> float:
    """Bits per character by the value's own character counts."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def dictionary_coverage(value: str, words: frozenset[str]) -> float:
    """Share of ``value`` inside dictionary words of at least three letters, taken greedily from the left."""
    value, at, covered = value.lower(), 0, 0
    while at < len(value) - 2:
        n = next((n for n in range(min(12, len(value) - at), 2, -1) if value[at : at + n] in words), 0)
        covered, at = covered + n, at + max(n, 1)
    return covered / len(value)


def shape_features(value: str, vocabulary: str) -> list[float]:
    """What the candidate itself looks like."""
    words, pairs = word_list(vocabulary)
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "s" for c in value]
    letters = [pairs.get(a + b, -20.0) for a, b in zip(value.lower(), value.lower()[1:]) if a.isalpha() and b.isalpha()]
    return [
        float(len(value)),
        kinds.count("d") / len(value),
        kinds.count("u") / len(value),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / len(value),
        sum(letters) / len(letters) if letters else -20.0,
        dictionary_coverage(value, words),
        randomness(value),
        randomness(value) * len(value),
        float(" " in value),
        float(bool(PLACEHOLDER.match(value))),
        float(bool(CODE.match(value))),
    ]


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate; none overlap."""
    spans = [m.span(1) for m in URL_PASSWORD.finditer(text)]
    end = 0
    for sign in SIGNS.finditer(text):
        if sign.start() < end or not CREDENTIAL.search(assigned_name(text[max(0, sign.start() - BEFORE) : sign.start()])):
            continue
        if value := VALUE.match(text, sign.end()):
            start, end = value.span(2 if value.group(1) else 3)
            if value.group(1) and re.search(r"\s", value.group(2)) and re.search("[=:]", value.group(2)):
                # A sentence with assignments of its own, which come next.
                end = 0
                continue
            if not value.group(1):
                end = start + len(text[start:end].rstrip(".,;:)]}\\"))
            spans.append((start, end))
    spans += [m.span() for m in MIXED_RUN.finditer(text)]
    free, last = [], 0
    # Of overlapping ones the first and longest stays, so that nothing of a value is left over.
    for start, end in sorted(set(spans), key=lambda x: (x[0], -x[1])):
        if last <= start < end:
            free.append((start, end))
            last = end
    return free


def assigned_name(before: str) -> str:
    """The words that name a value, from the text before its ``=`` or ``:``."""
    found = NAME.search(before)
    return found.group(1) if found else ""


def context_features(text: str, start: int, end: int, path: str | None) -> list[float]:
    """What stands beside the candidate and where the text comes from."""
    before, after = text[max(0, start - BEFORE) : start], text[end : end + 1]
    in_url, sign = after == "@", ASSIGNS.search(before)
    name = "password" if in_url else assigned_name(before[: sign.start()] if sign else before)
    # Only the name itself can make a value harmless, not the prose in front of it.
    harmless = bool(name) and bool(HARMLESS.search(HUMP.sub("_", name.split()[-1])))
    quoted = before[-1:] in ("'", '"', "`") and after == before[-1:]
    found = [CREDENTIAL.search(name), PASSWORD.search(name), in_url or sign, quoted, in_url, harmless, HARMLESS_PATH.search(path or "")]
    return [float(bool(x)) for x in found]


def find_candidates(docs: DataFrame, vocabulary: str, path: str | None = None) -> DataFrame:
    """Every candidate of each whole ``text`` with its place in characters and its features.

    ``docs`` has ``doc_id`` and ``text``; ``path`` may name a column that says
    where the text comes from.  Null texts have no candidates.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in task_batches(batches):
            rows = []
            for key, doc_id, text, place in zip(*(batch.column(i).to_pylist() for i in range(4))):
                text = text or ""
                for start, end in candidate_spans(text):
                    features = shape_features(text[start:end], vocabulary) + context_features(text, start, end, place)
                    rows.append((key, doc_id, start, end - start, features))
            kinds = [pa.int64()] * 4 + [pa.list_(pa.float64())]
            names = [part.split()[0] for part in FINDING.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names)

    place = F.col(path).cast("string") if path else F.lit(None).cast("string")
    rows = docs.select(F.xxhash64("text"), F.col("doc_id").cast("long"), "text", place)
    return rows.toDF("text_key", "doc_id", "text", "path").mapInArrow(find, FINDING)


def example_findings(spark: SparkSession, vocabulary: str) -> DataFrame:
    """The candidates in the labelled examples that come with the library, with a boolean ``label``."""
    texts = [(i, *example) for i, example in enumerate(example_texts())]
    frame = spark.createDataFrame(texts, "doc_id long, text string, first long, stop long")
    marks = frame.select("doc_id", "first", "stop")
    label = (F.col("start") >= F.col("first")) & (F.col("start") < F.col("stop"))
    return find_candidates(frame, vocabulary).join(F.broadcast(marks), "doc_id").withColumn("label", label).drop("first", "stop")


def train_forest(labelled: DataFrame, max_findings: int = TRAINING_FINDINGS) -> RandomForestClassificationModel:
    """A forest from findings with a boolean ``label``, of which about ``max_findings`` are drawn evenly."""
    sizes = labelled.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("label").alias("kinds")).first()
    if sizes["kinds"] < 2:
        raise ValueError("findings of both kinds are needed, secrets and false positives")
    draw = F.pmod(F.xxhash64("doc_id", "start", "text_key"), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.where(draw * sizes["n"] < max_findings)
    rows = sample.select(F.col("label").cast("double").alias("label"), array_to_vector("features").alias("features"))
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, maxMemoryInMB=32, seed=1).fit(materialize(rows))


def find_secrets(docs: DataFrame, vocabulary: str, path: str | None = None, labelled: DataFrame | None = None) -> DataFrame:
    """The secrets in ``docs``: ``doc_id``, ``text_key``, ``start`` and ``length`` in characters, and ``score``.

    The forest alone decides which candidates are secrets.  ``labelled`` holds
    findings of :func:`find_candidates` with a ``label`` from a review; without
    it the library's examples serve.  Every row of ``docs`` is searched, also
    repeated ones and those without an id.
    """
    model = train_forest(materialize(example_findings(docs.sparkSession, vocabulary) if labelled is None else labelled))
    findings = find_candidates(docs, vocabulary, path).withColumn("features", array_to_vector("features"))
    scored = model.transform(findings).withColumn("score", vector_to_array("probability")[1])
    return materialize(scored.where("score > 0.5").select("doc_id", "text_key", "start", "length", "score"))


def redact_secrets(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``[secret]``; other rows and columns stay as they are."""
    spans = secrets.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(F.struct("start", "length")), asc=False).alias("_spans"))
    spans = small_side(spans.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "_spans"))
    cut = F.expr(
        "aggregate(_spans, text, (t, s) -> concat("
        f"substring(t, 1, int(s.start)), '{REPLACEMENT}', substring(t, int(s.start + s.length) + 1)))"
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cut)
    return docs.join(spans, same, "left").withColumn("text", text).select(*docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets stand in ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    return find_secrets(docs, default_tokenizer(), "source").drop("text_key")
