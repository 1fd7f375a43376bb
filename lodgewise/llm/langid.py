"""Naming a text's language by cross-parsing it against labelled text.

A suffix automaton of each language's labelled text gives the longest match from
any position.  Cutting a text greedily into such matches takes few phrases where
the language fits, so the language with the fewest phrases, normalised by the
text's length and the size of the language's sample, wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgewise.sources.tables import read_table

UNKNOWN = "und"
SAMPLE_TEXTS = 8           # labelled texts per language that the automata are built from, each whole
LONG_TEXT = 20_000         # longer texts are learned from only where a language has too few others
STRETCH = 256              # characters of a text that are parsed side by side with its other stretches
CHARS_AT_ONCE = 2_000_000
GAP, STRANGE, PAD = 0, 1, 2  # codes of non-letters, letters in no sample, and filling after a text


@dataclass(frozen=True)
class LanguageModel:
    """Per language a flat transition table; an entry is (next state's offset << 2 | phrases ended)."""

    languages: tuple[str, ...]
    alphabet: dict[str, int]
    tables: tuple[np.ndarray, ...]
    weights: tuple[float, ...]  # log2 of each sample's size


def _only_letters(text: str) -> str:
    return "".join(c if c.isalpha() else " " for c in text.lower())


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text`` (state 0 starts)."""
    moves: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            target = moves[at][c]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and moves[at].get(c) == target:
                    moves[at][c] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return moves


def build_model(samples: dict[str, str]) -> LanguageModel:
    """Automata of one text sample per language, over one alphabet."""
    texts = {language: " ".join(_only_letters(text).split()) for language, text in sorted(samples.items())}
    texts = {language: text for language, text in texts.items() if text}
    letters = sorted(set("".join(texts.values())) - {" "})
    alphabet = {" ": GAP} | {c: i + PAD + 1 for i, c in enumerate(letters)}
    width = len(letters) + PAD + 1
    tables = []
    for text in texts.values():
        moves = suffix_automaton(text)
        # no way on: the phrase ends, and the character starts the next one
        start = np.full(width, 1, np.int32 if len(moves) * width < 1 << 29 else np.int64)
        for c, target in moves[0].items():
            start[alphabet[c]] = (target * width) << 2 | 1
        table = np.tile(start, (len(moves), 1))
        table[:, STRANGE] = 2   # ends a phrase and is one by itself
        table[0] &= ~1          # at the start no phrase is open
        table[0, [c for c in range(width) if start[c] == 1]] = 1
        table[:, PAD] = 0
        for state, ways in enumerate(moves):
            for c, target in ways.items():
                table[state, alphabet[c]] = (target * width) << 2
        tables.append(table.ravel())
    return LanguageModel(tuple(texts), alphabet, tuple(tables),
                         tuple(math.log2(len(text) + 1) for text in texts.values()))


def fit(documents: DataFrame, key: str = "doc_id", label: str = "lang", text: str = "text",
        sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learn from a bounded number of labelled texts, each read whole: per label those whose hashed keys are lowest.

    The rows are chosen without their texts, so only the chosen texts travel.
    """
    rows = documents.where(F.col(label).isNotNull() & (F.length(text) > 0)).select(
        F.col(label).alias("label"), F.col(key).alias("key"), F.col(text).alias("text"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy("long", "order"))
    chosen = (rows.select("label", "key", (F.length("text") > LONG_TEXT).alias("long"), F.xxhash64("key").alias("order"))
              .withColumn("rank", rank).where(F.col("rank") <= sample_texts).select("label", "key").distinct())
    texts = rows.join(F.broadcast(chosen), ["label", "key"]).groupBy("label", "key").agg(F.max("text").alias("text")).collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(texts, key=lambda r: (r["label"], str(r["key"]))):
        samples.setdefault(row["label"], []).append(row["text"])
    return build_model({language: "\n".join(parts) for language, parts in samples.items()})


def _codes(model: LanguageModel) -> np.ndarray:
    """Code of every code point; letters of no sample are strange, the rest are gaps."""
    codes = np.fromiter((STRANGE if chr(c).isalpha() else GAP for c in range(0x110000)), np.uint8, 0x110000)
    for c, code in model.alphabet.items():
        codes[ord(c)] = code
    return codes


def cross_parse(model: LanguageModel, codes: np.ndarray, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Phrases per text and language, and each text's length in characters (0 if it has no letter).

    All stretches of all texts are parsed at once, each from no open phrase.  A
    stretch that should have begun in the state where the one before it ended is
    parsed again from there, until all ends and beginnings meet.  Parses from
    different states soon fall in step, so this takes few rounds.
    """
    parts = []
    for text in texts:
        mine = codes[np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)]
        keep = np.ones(len(mine), bool)
        keep[1:] = (mine[1:] != GAP) | (mine[:-1] != GAP)
        mine = mine[keep]
        parts.append(mine if (mine != GAP).any() else mine[:0])
    lengths = np.array([len(p) for p in parts])
    stretches = -(-lengths // STRETCH)
    grid = np.full((stretches.sum(), STRETCH), PAD, np.uint8)
    first = np.cumsum(stretches) - stretches
    for part, row in zip(parts, first, strict=True):
        grid.reshape(-1)[row * STRETCH: row * STRETCH + len(part)] = part
    steps = np.ascontiguousarray(grid.T).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), stretches)
    leads = np.zeros(len(grid), bool)
    leads[first[stretches > 0]] = True
    phrases = np.ones((len(model.languages), len(texts)))  # the phrase open at the end of a text
    for k, table in enumerate(model.tables):
        begins, ends, counts = (np.zeros(len(grid), np.int64) for _ in range(3))
        todo = np.arange(len(grid))
        while len(todo):
            state, count = begins[todo], np.zeros(len(todo), np.int64)
            for step in steps if len(todo) == len(grid) else steps[:, todo]:
                entry = table.take(state + step)
                count += entry & 3
                state = entry >> 2
            ends[todo], counts[todo] = state, count
            carried = np.where(leads, 0, np.roll(ends, 1))
            todo = np.flatnonzero(carried != begins)
            begins = carried
        phrases[k] += np.bincount(owner, counts, len(texts))
    return phrases, lengths


def language_of(model: LanguageModel, text: Column) -> Column:
    """Struct (lang, score) of a text column.

    ``score`` tells how far the winner is ahead of the second: 1 minus the ratio
    of their phrases, from 0 (a tie, won by the first name) to 1.  A text that is
    missing or has no letter gets ``und`` and 0.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codes = _codes(model)
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            lang, score = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            ends = batch.str.len().fillna(0).cumsum().to_numpy() // CHARS_AT_ONCE
            for part in np.unique(ends):
                at = np.flatnonzero(ends == part)
                texts = [t if isinstance(t, str) else None for t in batch.iloc[at]]
                phrases, lengths = cross_parse(model, codes, texts)
                if not len(phrases):
                    continue
                cost = phrases * np.array(model.weights)[:, None]
                best = cost.argmin(0)
                ranked = np.sort(cost, 0)
                ahead = 1 - ranked[0] / np.maximum(ranked[1], 1e-9) if len(ranked) > 1 else np.ones(len(at))
                known = lengths > 0
                lang[at[known]], score[at[known]] = names[best[known]], ahead[known]
            yield pd.DataFrame({"lang": lang, "score": score})

    # so that a filter on the result does not make Spark parse every text twice
    return predict.asNondeterministic()(text)


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter (by a checksum of the id) that takes no part
    in learning, so that accuracy can be measured on it.
    """
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
