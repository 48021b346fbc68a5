"""Quality rules judged per document and per host: hosts that mostly serve failing text lose the rest of it too.

All counting happens in SQL expressions.  A first pass adds up the failures of
each host; rates of hosts with few documents are drawn towards the usual rate
by a beta prior fitted to all hosts, so that one bad page condemns nobody.  A
second step joins the verdicts back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.llm.scratch import small_side
from beatwise.sources.store import materialize
from beatwise.sources.tables import read_table

SPACE = r"\x20\x09-\x0D"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_SHARE = 0.3
MAX_SYMBOLS_PER_WORD = 0.3
MAX_DUPLICATE_LINES_PER_WORD = 0.05
MEAN_WORD_CHARS = (2.0, 15.0)
MAX_HOST_FAILURE_RATE = 0.6
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Positions of the windows that occur twice are sorted; each adds the words that the one before it doesn't cover.
REPEATED_WORDS = f"""
    aggregate(
        array_sort(flatten(transform(
            array(array_sort(transform(_windows, (h, i) -> struct(h, i)))),
            s -> flatten(transform(s, (x, k) -> CASE
                WHEN k > 0 AND s[k - 1].h = x.h THEN array(x.i)
                WHEN k + 1 < size(s) AND s[k + 1].h = x.h THEN array(x.i)
                ELSE array() END))))),
        struct(0L AS n, {-WINDOW_WORDS} AS last),
        (a, i) -> struct(a.n + least({WINDOW_WORDS}, i - a.last) AS n, i AS last),
        a -> a.n)
"""


def with_rule_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules use, over whole texts; a null text has no words.

    ``n_words`` and ``word_chars`` count words (runs without ASCII white
    space) and their characters, ``n_symbols`` characters of ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that repeat an earlier one, and
    ``n_repeat_words`` words inside 8-word windows that occur more than once.
    Columns of ``docs`` with these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    kept = [c for c in docs.columns if c not in COUNTS]
    words = F.expr(f"filter(split(_text, r'[{SPACE}]+'), w -> w != '')")
    lines = F.expr(f"filter(split(_text, '\\n'), x -> x rlike r'[^{SPACE}]')")
    counted = (
        docs.select(*kept, body.alias("_text"))
        .withColumns({"_words": words, "_lines": lines})
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": (F.length("_text") - F.length(F.translate("_text", "#*$%&|<>", ""))).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "_hashes": F.expr("transform(_words, w -> xxhash64(w))"),
            }
        )
        .withColumn(
            "_windows",
            F.expr(
                f"CASE WHEN n_words < {WINDOW_WORDS} THEN array() ELSE "
                f"transform(sequence(1, size(_hashes) - {WINDOW_WORDS - 1}), i -> xxhash64(slice(_hashes, i, {WINDOW_WORDS}))) END"
            ),
        )
        .withColumn(
            "n_repeat_words",
            F.expr(f"CASE WHEN size(array_distinct(_windows)) = size(_windows) THEN 0L ELSE {REPEATED_WORDS} END"),
        )
    )
    # A generator keeps filters on the counts above it; moved below, they would count everything once per use.
    return counted.select(*kept, F.inline(F.array(F.struct(*COUNTS))))


def base_failed() -> Column:
    """Too short, or mostly repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))


def rules_failed() -> Column:
    """The base rules, too many symbols or repeated lines for the words, or words of unusual length."""
    mean = F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))
    return (
        base_failed()
        | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"))
        | (F.col("n_dup_lines") > MAX_DUPLICATE_LINES_PER_WORD * F.col("n_words"))
        | ~mean.between(*MEAN_WORD_CHARS)
    )


def host_failure_rates(counted: DataFrame, host: str = "source") -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by an empirical beta prior.

    The prior's mean is the rate over all documents.  Its strength comes from
    how much the hosts' rates differ beyond chance: alike hosts share one rate,
    very different ones keep their own.  Documents without a host share one.
    """
    hosts = materialize(
        counted.groupBy(F.col(host).alias("host")).agg(
            F.count(F.lit(1)).alias("n_docs"), F.sum(rules_failed().cast("long")).alias("n_failed")
        )
    )
    rate = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(
        F.sum("n_docs").alias("n"),
        F.count(F.lit(1)).alias("k"),
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        F.sum(F.col("n_docs") * rate * rate).alias("squares"),
        F.sum(F.col("n_docs") * F.col("n_docs")).alias("sizes"),
    ).selectExpr(
        "mean",
        # Variance between hosts, less what sampling alone explains.
        "(squares - n * mean * mean - (k - 1) * mean * (1 - mean)) / nullif(n - sizes / n, 0) AS between_hosts",
    ).selectExpr(
        "mean",
        "CASE WHEN between_hosts > 0 THEN greatest(mean * (1 - mean) / between_hosts - 1, 1) ELSE 1e6 END AS strength",
    )
    return hosts.join(F.broadcast(total)).select(
        "host",
        "n_docs",
        "n_failed",
        ((F.col("n_failed") + F.col("strength") * F.col("mean")) / (F.col("n_docs") + F.col("strength"))).alias(
            "host_failure_rate"
        ),
    )


def with_verdicts(counted: DataFrame, rates: DataFrame, host: str = "source") -> DataFrame:
    """``counted`` with ``base_failed``, ``host_failure_rate`` and ``kept``."""
    rates = small_side(rates.select(F.col("host").alias("_host"), "host_failure_rate"))
    return (
        counted.join(rates, F.col(host).eqNullSafe(F.col("_host")), "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~rules_failed() & (F.coalesce("host_failure_rate", F.lit(0.0)) <= MAX_HOST_FAILURE_RATE))
        .drop("_host")
    )


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule counts of every row of ``documents`` and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    counted = materialize(with_rule_counts(docs).select("doc_id", "source", *COUNTS))
    judged = with_verdicts(counted, host_failure_rates(counted))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "source", "host_failure_rate")
