"""Judging documents by their own text and by the host they come from.

Every document is measured against simple quality rules.  The failures of each
rule are counted per host, and a host's failure rate is shrunk towards what is
usual among hosts, so that a host with few documents is not condemned by chance.
A host where most documents are expected to fail a rule loses all of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.llm.stored import stored
from lodgewise.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
MAX_HOST_RATE = 0.5       # a host is rejected where a document is likelier to fail a rule than to pass it
LEAST_SPREAD = 1e-6       # hosts that differ less than this are taken to be alike
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def rules() -> dict[str, Column]:
    """Rule names and the condition on a document's measures that fails it."""
    words = F.col("n_words")
    return {
        "short": words < 50,
        "repetitive": 100 * F.col("n_repeat_words") > 50 * words,
        "word_length": (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 15 * words),
        "symbols": 10 * F.col("n_symbols") > words,
        "repeated_lines": 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
    }


BASE_RULES = ("short", "repetitive")   # these reject a document by themselves


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a run of three words that the text holds at least twice."""
    runs = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    covered = end = 0
    for i, run in enumerate(runs):
        if counts[run] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measure_text(text: bytes) -> tuple[int, int, int, int, int, int]:
    """The measures of one UTF-8 text, in the order of ``MEASURES``."""
    words = text.split()  # for bytes: at spaces, tabs, line breaks and form feeds only
    letters = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    continued = len(letters) - len(letters.translate(None, bytes(range(0x80, 0xC0))))
    symbols = len(letters) - len(letters.translate(None, SYMBOLS))
    return len(words), len(letters) - continued, symbols, len(lines), len(lines) - len(set(lines)), repeated_words(words)


def measure(documents: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text") -> DataFrame:
    """(key, host, the measures) for every document; a missing text is empty."""
    rows = documents.select(F.col(key).alias("key"), F.col(host).cast("string").alias("host"),
                            F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame(list(map(measure_text, batch["text"])), columns=list(MEASURES), dtype="int64")
            yield pd.concat([batch[["key", "host"]].reset_index(drop=True), found], axis=1)

    return rows.mapInPandas(run, f"key {kind}, host string, " + ", ".join(f"{m} long" for m in MEASURES))


def beta_prior(documents: float, hosts: int, squares: float, failures: float, spread: float) -> tuple[float, float]:
    """Beta prior (failures, passes) of the hosts' failure rates, by moments.

    ``squares`` sums the squared document counts of the hosts, and ``spread``
    the squared distances of their rates from the overall rate, weighted by
    documents.  What chance alone explains of the spread is taken off first.
    """
    rate = failures / documents
    noise = rate * (1 - rate)
    room = noise * (documents - squares / documents - (hosts - 1))
    between = (spread - noise * (hosts - 1)) / room if room > 0 else 0.0
    strength = 1 / min(max(between, LEAST_SPREAD), 1 - LEAST_SPREAD) - 1
    return rate * strength, (1 - rate) * strength


def host_rates(measured: DataFrame) -> DataFrame:
    """(host, n_documents, one shrunk failure rate per rule) from measured documents; no host, no row."""
    names = list(rules())
    counts = measured.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n_documents"), *(F.count_if(failed).alias(name) for name, failed in rules().items()))
    n = F.col("n_documents").cast("double")
    # the squared distance from the overall rate, opened up so that one pass over the hosts is enough
    total = counts.agg(F.sum(n).alias("documents"), F.count("*").alias("hosts"), F.sum(n * n).alias("squares"),
                       *(F.sum(F.col(r)).cast("double").alias(f"{r}_sum") for r in names),
                       *(F.sum(F.col(r) * F.col(r) / n).alias(f"{r}_squares") for r in names)).first()
    rates = []
    for r in names:
        failures = total[f"{r}_sum"]
        a, b = (beta_prior(total["documents"], total["hosts"], total["squares"], failures,
                           total[f"{r}_squares"] - failures * failures / total["documents"]) if total["hosts"] else (1.0, 1.0))
        rates.append(((F.col(r) + a) / (n + (a + b))).alias(f"{r}_rate"))
    return counts.select("host", "n_documents", *rates)


def judge_documents(documents: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text",
                    max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Judge every document by the rules and by its host.

    Returns the key, the measures, ``base_failed`` (the text is short or
    repetitive), ``host_rate`` (the highest shrunk failure rate of its host) and
    ``kept``.  A missing text is an empty one.  A document without a host is
    judged by its text alone and has no rate.  Repeated rows count and are
    judged once each; other columns are ignored.
    """
    measured = stored(measure(documents, key, host, text), "document-measures")
    rates = host_rates(measured)
    worst = rates.select("host", F.greatest(*(f"{r}_rate" for r in rules())).alias("host_rate"))
    failed = rules()
    base = failed[BASE_RULES[0]] | failed[BASE_RULES[1]]
    return measured.join(worst, "host", "left").select(
        F.col("key").alias(key), *MEASURES, base.alias("base_failed"), "host_rate",
        (~base & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate)).alias("kept"))


def judge_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus with its measures and verdict; its source is its host."""
    judged = judge_documents(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "host_rate")
