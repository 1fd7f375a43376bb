"""Finding passages that repeat across documents with a sparse suffix array.

A window of 50 words is known by the one of its runs of 32 words with the smallest
hash.  Copies of a window choose the same run, so only the suffixes that start with
a chosen run are kept, and of these only those whose run stands in several places.
Sorted, suffixes that go on alike lie side by side.  Matches are then extended over
the words after the run and before it, and those of 50 words or more are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgewise.llm.runs import whole_groups
from lodgewise.llm.shingles import Words, mix
from lodgewise.llm.stored import stored
from lodgewise.sources.tables import read_table

LEAST_WORDS = 50   # shorter repeats are left alone
RUN = 32           # words whose hash selects and names a place
REACH = LEAST_WORDS - RUN  # a passage of LEAST_WORDS holds this many runs and one more
PART = 10_000      # suffixes of a text that are handed on at once


def _chosen(words: Words) -> dict[str, np.ndarray]:
    """Places of the runs that windows are known by, with the fewest and most words of such a window before the run."""
    runs = words.runs(RUN)
    least, at, covered = runs, np.arange(len(runs)), 1
    while covered <= REACH:  # smallest run of ever more in a row, the first of equal ones
        step = min(covered, REACH + 1 - covered)
        later = least[step:] < least[:-step]
        least, at = np.where(later, least[step:], least[:-step]), np.where(later, at[step:], at[:-step])
        covered += step
    place, window, count = np.unique(at, return_index=True, return_counts=True)
    return {"run": runs[place].view(np.int64), "place": place, "fewest": place - window - count + 1, "most": place - window}


def _gathered(parts: Iterator[dict[str, np.ndarray]]) -> Iterator[pd.DataFrame]:
    """Join the rows of small texts to parts of a fair size."""
    held: list[dict[str, np.ndarray]] = []
    rows = 0
    for part in parts:
        held.append(part)
        rows += len(part["run"])
        if rows >= PART:
            yield pd.DataFrame({c: np.concatenate([h[c] for h in held]) for c in part})
            held, rows = [], 0
    if held:
        yield pd.DataFrame({c: np.concatenate([h[c] for h in held]) for c in held[0]})


def _around(words: Words, places: np.ndarray) -> np.ndarray:
    """Four bytes for each word after a place's run, then for each word before it, nearest first."""
    padded = np.zeros(words.count + 2 * REACH, ">u4")
    padded[REACH:REACH + words.count] = words.runs(1) >> np.uint64(32)
    near = np.arange(REACH)
    rows = padded[places[:, None] + np.concatenate([REACH + RUN + near, REACH - 1 - near])]
    out = np.empty(len(rows), object)
    out[:] = [r.tobytes() for r in rows]
    return out


def _extend(rows: pd.DataFrame) -> pd.DataFrame:
    """Longest matches of sorted suffixes with the first occurrence of what they share."""
    around = np.frombuffer(b"".join(rows["around"]), ">u4").reshape(len(rows), 2 * REACH).astype(np.uint64)
    run, place, fewest, most = (rows[c].to_numpy() for c in ("run", "place", "fewest", "most"))
    who = pd.factorize(rows["key"], sort=True)[0]
    # words after the run that a suffix shares with its neighbour; -1 if not even the run
    alike = np.full(len(rows), -1)
    same = around[1:, :REACH] == around[:-1, :REACH]
    alike[1:] = np.where(run[1:] == run[:-1], np.where(same.all(1), REACH, same.argmin(1)), -1)
    before = np.zeros(len(rows), np.uint64)
    later, first, lefts = [], [], []
    for left in range(REACH + 1):
        use = np.flatnonzero((fewest <= left) & (left <= most))
        after = np.cumsum(alike < REACH - left)[use]
        order = np.lexsort((place[use], who[use], before[use], after))
        use, after = use[order], after[order]
        new = np.append(True, (after[1:] != after[:-1]) | (before[use][1:] != before[use][:-1]))[:len(use)]
        origin = use[np.maximum.accumulate(np.where(new, np.arange(len(use)), 0))]
        later.append(use[~new])
        first.append(origin[~new])
        lefts.append(np.full(len(later[-1]), left))
        if left < REACH:
            before = mix(before + around[:, REACH + left] + np.uint64(left + 1))
    later, first, left = map(np.concatenate, (later, first, lefts))
    # matches with one document that differ by a word on either side are one longer match
    order = np.lexsort((left, who[first], later))
    later, first, left = later[order], first[order], left[order]
    new = np.append(True, (np.diff(later) != 0) | (np.diff(who[first]) != 0) | (np.diff(left) != 1))[:len(later)]
    last = np.append(new[1:], True)[:len(later)]
    keys = rows["key"].to_numpy()
    return pd.DataFrame({"key": keys[later[new]], "start": place[later[new]] - left[last],
                         "end": place[later[new]] - left[new] + LEAST_WORDS, "first_key": keys[first[new]]})


def find_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", together: int = 1000) -> DataFrame:
    """Passages of at least 50 words that an earlier document, or an earlier place, holds too.

    Returns (key, start, end, first_key): words ``start`` up to ``end`` of the
    document also stand in ``first_key``, which comes first in order of keys.
    The first occurrence of a passage is never reported, so removing all
    reported passages leaves one copy.  Passages shared with different documents
    may overlap.
    Case A to Z and white space do not count.  Missing, empty and short texts
    have no passages; keys should be unique and present.

    Suffixes with the same run are compared in one task.  Those of a run in more
    than ``together`` places are compared by all tasks, with the same result.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("key").isNotNull())
    key_type = rows.schema["key"].dataType.simpleString()

    def name(words: Words) -> int:
        return int.from_bytes(hashlib.blake2b(words.data, digest_size=8).digest(), "little", signed=True)

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            every = pd.DataFrame([(name(w), w.count) for w in map(Words, batch["text"])], columns=["text_id", "words"])
            every.insert(0, "key", batch["key"].to_numpy())
            yield every[every["words"] >= LEAST_WORDS]

    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every = (words for batch in batches for words in map(Words, batch["text"]) if words.count >= LEAST_WORDS)
        chosen = ((name(words), _chosen(words)) for words in every)
        return _gathered({"run": c["run"], "place": c["place"], "text_id": np.full(len(c["run"]), n)} for n, c in chosen)

    # copies of a whole text repeat all of it, and only the first copy is searched
    named = stored(rows.mapInPandas(texts, f"key {key_type}, text_id long, words int"), "text-names")
    firsts = stored(named.groupBy("text_id").agg(F.min("key").alias("first_key"), F.count("*").alias("copies")), "first-texts")
    copies = (named.join(firsts.where("copies > 1"), "text_id").where(F.col("key") != F.col("first_key"))
              .select("key", F.lit(0).cast("long").alias("start"), F.col("words").cast("long").alias("end"), "first_key"))

    places = stored(rows.select("text").mapInPandas(select, "run long, place int, text_id long"), "kept-places")
    # stored, so that the join below shuffles anew and Spark can split a very common run
    repeated = stored(places.groupBy("run").agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("text_id", "place") for f in (F.min, F.max)))
                      .where("min_text_id < max_text_id OR min_place < max_place").select("run"), "repeated-runs")
    wanted = (places.join(repeated, "run", "left_semi").groupBy("text_id").agg(F.collect_set("run").alias("runs"))
              .join(firsts, "text_id").select(F.col("first_key").alias("key"), "runs"))

    def repeated_suffixes(batch: pd.DataFrame) -> Iterator[dict[str, np.ndarray]]:
        for i, (text, runs) in enumerate(zip(batch["text"], batch["runs"], strict=True)):
            words = Words(text)
            chosen = _chosen(words)
            at = np.flatnonzero(np.isin(chosen["run"], runs))
            for part in np.split(at, range(PART, len(at), PART)):
                yield {c: v[part] for c, v in chosen.items()} | {
                    "around": _around(words, chosen["place"][part]), "key": np.repeat(batch["key"].to_numpy()[i:i + 1], len(part))}

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _gathered(suffix for batch in batches for suffix in repeated_suffixes(batch))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group, _ in whole_groups(batches, ["run"]):
            yield _extend(group)

    kept = stored(rows.join(stored(wanted, "repeated-places"), "key").mapInPandas(
        suffixes, f"run long, place long, fewest int, most int, around binary, key {key_type}"), "suffixes")
    often = stored(kept.groupBy("run").count().where(F.col("count") > together).select("run"), "common-runs")
    found = (kept.join(often, "run", "left_anti").repartition("run").sortWithinPartitions("run", "around")
             .mapInPandas(compare, f"key {key_type}, start long, end long, first_key {key_type}"))

    # a very common run: suffixes with the same words around it have the same matches, so each kind of suffix is compared once,
    # by an aggregate over the windows that it stands for
    common = stored(kept.join(often, "run", "left_semi").withColumn("kind", F.xxhash64("run", "around")), "common-suffixes")
    left, width = F.col("left"), 4 * REACH
    after, before = F.substring("around", F.lit(1), width - 4 * left), F.substring("around", F.lit(width + 1), 4 * left)
    kinds = (common.groupBy("kind", "run", "around", "fewest", "most").agg(F.min(F.struct("key", "place")).alias("earliest"))
             .withColumn("left", F.explode(F.sequence("fewest", "most"))))
    windows = stored(kinds.select("kind", "earliest", "left", F.xxhash64("run", "left", after, before).alias("window"),
                                  F.struct("earliest.key", (F.col("earliest.place") - left).alias("start")).alias("at")), "common-windows")
    # stored, so that Spark can split the join on a very common window
    origins = stored(windows.groupBy("window").agg(F.min("at").alias("first")), "first-windows")
    matches = stored(windows.join(origins, "window").withColumn("own", F.col("at") == F.col("first"))
                     .groupBy("kind", "earliest", F.col("first.key").alias("first_key"), "own").agg(
                         F.min("left").alias("least"), F.max("left").alias("greatest")), "common-matches")
    # the first occurrence of a window is no repeat of itself
    found = found.unionByName(common.join(matches, "kind").where(~F.col("own") | (F.struct("key", "place") != F.col("earliest"))).select(
        "key", (F.col("place") - F.col("greatest")).alias("start"), (F.col("place") - F.col("least") + LEAST_WORDS).alias("end"), "first_key"))
    # matches found from neighbouring runs overlap: join them to passages
    same = Window.partitionBy("key", "first_key").orderBy("start", "end")
    reached = F.max("end").over(same.rowsBetween(Window.unboundedPreceding, -1))
    parts = found.unionByName(copies).withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    return (parts.withColumn("passage", F.sum("new").over(same)).groupBy("key", "first_key", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .select(F.col("key").alias(key), "start", "end", F.col("first_key").alias(f"first_{key}")))


def _cut(text: str, spans: list) -> str:
    """The text without the given spans of words."""
    data = text.encode("utf-8", "replace")
    space = np.isin(np.frombuffer(data, np.uint8), np.array([9, 10, 11, 12, 13, 32], np.uint8))
    starts = np.flatnonzero(~space & np.append(True, space[:-1]))
    bounds = np.append(starts, len(data))
    gone = np.zeros(len(starts) + 1, np.int64)
    for span in spans:
        gone[span["start"]] += 1
        gone[span["end"]] -= 1
    keep = np.cumsum(gone)[:-1] == 0
    edges = np.flatnonzero(np.diff(keep, prepend=False, append=False))
    return b"".join(data[bounds[a]:bounds[b]] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode("utf-8", "replace")


def remove_repeats(documents: DataFrame, repeats: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut the found passages out; a document with nothing left is dropped."""
    spans = stored(repeats.groupBy(F.col(key).alias("_key")).agg(F.collect_list(F.struct("start", "end")).alias("_spans")), "repeats")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, gone: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else _cut(t, s) for t, s in zip(texts, gone, strict=True)], dtype=object)

    # marked as nondeterministic, a text is cut once, not once more for the filter
    joined = documents.join(spans, documents[key] == spans["_key"], "left")
    out = joined.withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(cut.asNondeterministic()(text, "_spans")))
    return out.where(F.col("_spans").isNull() | F.col(text).rlike(r"\S")).select(*documents.columns)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every repeated passage of the corpus, with the document that holds it first."""
    return find_repeats(read_table(spark, folder, "documents"))
