"""Exact similarity join of texts on their word shingles.

Similar sets must share a shingle among the first few of each, in any one order;
those are indexed.  Relations between sets then save most comparisons:

* equal sets are one set;
* in each index list every set is first compared with the list's leader, and sets
  that are linked through it have their answer: they are not compared again;
* lists that one group fills are skipped, and the others are compared across
  groups, in blocks, by parity bitmaps, whose distance is a lower bound of the
  sets' difference: first with the most alike partner, in some lists, then in full.

What passes is compared shingle by shingle, so no link is lost and none is wrong.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.llm.links import components
from lodgewise.llm.runs import whole_groups
from lodgewise.llm.shingles import Words
from lodgewise.llm.stored import stored
from lodgewise.sources.tables import read_table

PERCENT = 80
SHINGLE_WORDS = 5
TOKENS_AT_ONCE = 1_000_000
SETS_AT_ONCE = 500
COMMON_SETS = 32            # a shingle in this many sets comes late in the order
COMMON_SHINGLES = 1 << 20   # the most common ones; this bounds memory and changes only the order
BLOCK = 1024
SLICES = 8                  # of the index lists; some are searched for one partner per set before all are in full
FIRST_SLICES = 2


def _parity(shingles: np.ndarray) -> bytes:
    """One bit for the parity of each slot's count, with more slots than shingles."""
    slots = 1 << max(6, (len(shingles) * 5 // 4).bit_length())
    odd = np.bincount((shingles >> np.uint64(7)).astype(np.int64) & (slots - 1), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _fold(bits: np.ndarray, words: int) -> np.ndarray:
    """Parities over fewer slots."""
    while bits.shape[-1] > words:
        half = bits.shape[-1] // 2
        bits = bits[..., :half] ^ bits[..., half:]
    return bits


def _may_link(bits: np.ndarray, n: np.ndarray, other_bits: np.ndarray, other_n: np.ndarray, percent: int) -> np.ndarray:
    """False where sizes or parities rule a link out."""
    differ = np.bitwise_count(bits ^ other_bits).sum(-1, dtype=np.int64)
    return ((100 * np.minimum(n, other_n) >= percent * np.maximum(n, other_n))
            & (differ * (100 + percent) <= (100 - percent) * (n + other_n)))


def _scan(key_type: str, words: int) -> tuple:
    """Per document its set; per block of documents the shingles that several sets share."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, tokens, held = set(), [], 0

        def shared() -> pd.DataFrame:
            token, count = np.unique(np.concatenate(tokens), return_counts=True)
            return pd.DataFrame({"token": token[count > 1].view(np.int64), "sets": count[count > 1]})

        for batch in batches:
            rows = []
            for key, text in zip(batch["key"], batch["text"], strict=True):
                shingles = Words(text).shingles(words)
                # one more hash of the sorted hashes names the set
                name = int.from_bytes(hash_set(shingles), "little", signed=True)
                rows.append((key, len(shingles), name, _parity(shingles)))
                if name not in seen and len(shingles):
                    seen.add(name)
                    tokens.append(shingles)
                    held += len(shingles)
                if held > TOKENS_AT_ONCE:
                    yield shared()
                    seen, tokens, held = set(), [], 0
            yield pd.DataFrame(rows, columns=["key", "n", "set_id", "bits"])
        if tokens:
            yield shared()

    return scan, f"key {key_type}, n int, set_id long, bits binary, token long, sets int"


def _contents(words: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per document all its shingles, a few documents at once: shingles take more room than their text."""
    def contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), SETS_AT_ONCE):
                part = batch.iloc[start:start + SETS_AT_ONCE]
                yield pd.DataFrame({"rep": part["key"], "shingles": [Words(t).shingles(words).view(np.int64) for t in part["text"]]})

    return contents


def hash_set(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=8).digest()


def link_similar(documents: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT,
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns per row its key, ``n_shingles`` and ``component_id``, the smallest
    key reachable by links.  A text with fewer words than a shingle is one
    shingle; an empty or missing text has none and links with nothing.  Keys
    should be unique and present; other columns are ignored.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()
    scan, schema = _scan(key_type, words)

    def filled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for out in scan(batches):
            yield out.reindex(columns=["key", "n", "set_id", "bits", "token", "sets"]).astype(
                {"n": "Int32", "set_id": "Int64", "token": "Int64", "sets": "Int32"})

    scanned = stored(rows.mapInPandas(filled, schema), "shingle-sets")
    members = scanned.where(F.col("n").isNotNull()).select("key", "n", "set_id")
    sets = stored(scanned.where("n > 0").groupBy("set_id").agg(
        F.min("key").alias("rep"), F.any_value("n").alias("n"), F.any_value("bits").alias("bits")), "distinct-sets")
    common = (scanned.where(F.col("token").isNotNull()).groupBy("token").agg(F.sum("sets").alias("sets"))
              .where(F.col("sets") >= COMMON_SETS).orderBy(F.desc("sets"), "token").limit(COMMON_SHINGLES).toPandas())
    late = np.sort(common["token"].to_numpy(np.int64).view(np.uint64))
    rank = np.empty(len(late), np.int64)
    rank[np.searchsorted(late, common["token"].to_numpy(np.int64).view(np.uint64))] = -np.arange(len(late))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            names, counts, tokens = [], [], []
            for content in batch["text"]:
                shingles = Words(content).shingles(words)
                name = int.from_bytes(hash_set(shingles), "little", signed=True)
                n = len(shingles)
                if not n or name in seen:
                    continue
                seen.add(name)
                if len(seen) > 1_000_000:
                    seen.clear()
                if len(late):
                    at = np.minimum(np.searchsorted(late, shingles), len(late) - 1)
                    is_late = late[at] == shingles
                    shingles = np.concatenate([shingles[~is_late], shingles[is_late][np.argsort(rank[at[is_late]], kind="stable")]])
                prefix = shingles[:n - -(-percent * n // 100) + 1]
                names.append(name)
                counts.append(len(prefix))
                tokens.append(prefix)
            if names:
                yield pd.DataFrame({"token": np.concatenate(tokens).view(np.int64), "set_id": np.repeat(names, counts)})

    postings = stored(rows.select("text").mapInPandas(index, "token long, set_id long"), "postings")
    leaders = (postings.groupBy("token").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last"))
               .where(F.col("leader") < F.col("last")).select("token", "leader"))
    lists = stored(postings.join(leaders, "token"), "index-lists")

    def described(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("set_id").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in ("rep", "n", "bits"))), side)
        return pairs

    def passing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            sizes = np.minimum(batch["a_bits"].map(len), batch["b_bits"].map(len)).to_numpy() // 8
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                one, two = (np.stack([_fold(np.frombuffer(x, np.uint64), size) for x in batch[c].iloc[at]]) for c in ("a_bits", "b_bits"))
                keep[at] = _may_link(one, batch["a_n"].to_numpy(np.int64)[at], two, batch["b_n"].to_numpy(np.int64)[at], percent)
            yield batch.loc[keep, ["a", "b", "a_rep", "b_rep"]]

    def verified(pairs: DataFrame) -> DataFrame:
        """Links (a, b) between representatives, compared exactly."""
        ends = f"a_rep {key_type}, b_rep {key_type}"
        likely = stored(described(pairs).mapInPandas(passing, f"a long, b long, {ends}").select(
            F.col("a_rep").alias("a"), F.col("b_rep").alias("b")), "likely-pairs")
        needed = stored(likely.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "sets-to-compare")
        contents = stored(rows.join(needed, "key", "left_semi").mapInPandas(_contents(words), f"rep {key_type}, shingles array<long>"), "set-contents")
        both = (likely.join(contents.select(F.col("rep").alias("a"), F.col("shingles").alias("one")), "a")
                .join(contents.select(F.col("rep").alias("b"), F.col("shingles").alias("two")), "b"))
        shared, sizes = F.size(F.array_intersect("one", "two")).cast("long"), F.size("one").cast("long") + F.size("two")
        # 100 * shared >= percent * (sizes - shared), with what is shared counted once
        return stored(both.where((100 + percent) * shared >= percent * sizes).select("a", "b"), "similar-pairs")

    first = verified(lists.where(F.col("leader") < F.col("set_id"))
                     .select(F.col("leader").alias("a"), F.col("set_id").alias("b")).distinct())

    def across(batches: Iterator[pd.DataFrame], nearest: bool) -> Iterator[pd.DataFrame]:
        for rows, cuts in whole_groups(batches, ["token", "low", "high"]):
            low, high, part, names, n = (rows[c].to_numpy() for c in ("low", "high", "part", "set_id", "n"))
            n, groups, bits = n.astype(np.int64), pd.factorize(rows["group"])[0], rows["bits"].to_list()
            sizes = np.fromiter(map(len, bits), np.int64, len(bits)) // 8
            found = []
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                for size in np.unique(sizes[start:end]):
                    at = start + np.flatnonzero((sizes[start:end] == size) | (sizes[start:end] == 2 * size))
                    folded = np.stack([_fold(np.frombuffer(bits[i], np.uint64), size) for i in at])
                    for x in range(len(at)):
                        i = at[x]
                        if part[i] != low[i]:
                            continue
                        other = (part[at] == high[i]) & (groups[at] != groups[i])
                        if low[i] == high[i] and not nearest:
                            other[:x + 1] = False
                        y = np.flatnonzero(other)
                        y = y[_may_link(folded[x], n[i], folded[y], n[at[y]], percent)]
                        if nearest:
                            differ = np.bitwise_count(folded[x] ^ folded[y]).sum(-1, dtype=np.int64)
                            y = y[np.lexsort((names[at[y]], differ / (n[i] + n[at[y]])))[:1]]
                        found += [(names[i], names[at[k]]) for k in y]
            yield pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    def between(links: DataFrame, part: int | None = None) -> DataFrame:
        """Links across the groups that one index list still holds; in one slice, each set's most alike partner only."""
        groups = components(links)
        searched = F.lit(True) if part is None else F.pmod("token", F.lit(SLICES)) == part
        labelled = (lists.where((F.col("leader") < F.col("set_id")) & searched).select("token", "set_id").distinct()
                    .join(sets.select("set_id", "rep"), "set_id").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
                    .select("token", "set_id", F.coalesce("component", "rep").alias("group")))
        mixed = (labelled.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"))
                 .where(F.col("low") < F.col("high")).select("token", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts")))
        others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(
            F.least(p, F.col("part")).alias("low"), F.greatest(p, F.col("part")).alias("high")))
        dealt = (labelled.join(mixed, "token").withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))
                 .select("token", "set_id", "group", "part", F.explode(others).alias("pair"))
                 .select("token", "set_id", "group", "part", "pair.low", "pair.high")
                 .join(sets.select("set_id", "n", "bits"), "set_id"))
        block = ["token", "low", "high"]
        return verified(dealt.repartition(*block).sortWithinPartitions(*block)
                        .mapInPandas(lambda batches: across(batches, part is not None), "a long, b long")
                        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    # links to the most alike join what the leaders left apart; what is still apart is compared in full
    links = first
    for part in range(FIRST_SLICES):
        links = links.unionByName(between(links, part))
    joined = components(links.unionByName(between(links)))
    named = sets.select("set_id", "rep").join(joined.withColumnRenamed("node", "rep"), "rep", "left").select(
        "set_id", F.coalesce("component", "rep").alias("component"))
    return members.join(named, "set_id", "left").select(
        F.col("key").alias(key), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "key").alias("component_id"))


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return link_similar(read_table(spark, folder, "documents"))
