"""Encoding text as vocabulary pieces and decoding it, as a unigram model does.

A double-array trie of the pieces finds every piece that starts at a position;
the Viterbi path with the highest sum of scores is the encoding.  Characters in
no piece become byte pieces, and spaces travel as the marker that begins a
piece, so decoding restores the text exactly.

No piece holds a space after a letter, so the best path of a text is the best
paths of its words in a row.  A batch's distinct words are therefore solved
together, position by position, in arrays.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.sources.tables import read_table

MARKER = "▁"
UNKNOWN_PENALTY = 10.0
NEVER = -1e8            # pieces scored below this are kept for other uses than encoding
RANK_OFFSET = 100       # the most common pieces of a vocabulary are about equally common
WORDS = re.compile(" *[^ ]+| +")
KEPT_WORDS = 400_000    # words whose encodings a worker keeps between batches
CHARS_AT_ONCE = 200_000  # bounds the arrays that a worker holds while it encodes


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id as bytes, and their trie: a child by byte b of node n lies at base[n] + b if check says n."""

    pieces: tuple[bytes, ...]
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray      # id of the piece that ends at a node, or -1
    scores: np.ndarray
    byte_ids: np.ndarray
    unknown_score: float


def build_vocabulary(pieces: dict[int, tuple[str, float]], byte_ids: list[int], size: int) -> Vocabulary:
    """Lay the trie of ``pieces`` (id: text, score) out as a double array."""
    tree: list[dict[int, int]] = [{}]
    ends: dict[int, int] = {}
    texts, scores = [b""] * size, np.zeros(size)
    for i, (text, score) in pieces.items():
        texts[i], scores[i] = text.replace(MARKER, " ").encode(), score
        if " " in text.replace(MARKER, " ").lstrip(" "):
            raise ValueError(f"piece {i} holds a space after other characters")
        node = 0
        for b in texts[i]:
            if b not in tree[node]:
                tree[node][b] = len(tree)
                tree.append({})
            node = tree[node][b]
        ends[node] = i
    for b, i in enumerate(byte_ids):
        texts[i] = bytes([b])
    room = 64 * len(tree) + 1024
    base, check, piece = np.zeros(room, np.int32), np.full(room, -1, np.int32), np.full(room, -1, np.int32)
    used = bytearray(room)
    used[0], free, top, slot_of = 1, 256, 0, [0] * len(tree)
    for node, children in enumerate(tree):  # parents come before their children
        slot = slot_of[node]
        piece[slot] = ends.get(node, -1)
        if not children:
            continue
        codes = sorted(children)
        free = used.index(0, free)
        # an only child fills the first gap; siblings go near the end, where few slots are taken
        start = (free if len(codes) == 1 else max(free, top - 256)) - codes[0]
        while any(used[start + c] for c in codes):
            start += 1
        base[slot] = start
        for c in codes:
            used[start + c] = 1
            check[start + c] = slot
            slot_of[children[c]] = start + c
        top = max(top, start + codes[-1])
    top += 257
    ordinary = [s for _, s in pieces.values() if s > NEVER]
    return Vocabulary(tuple(texts), base[:top], check[:top], piece[:top], scores, np.array(byte_ids, np.int32),
                      min(ordinary) - UNKNOWN_PENALTY)


def load_vocabulary(path: str, ranked: bool = False) -> Vocabulary:
    """Read a SentencePiece model file that has byte pieces; control pieces never match text.

    Files made by merging store each piece's negative rank instead of a log
    probability (``ranked``).  Pieces are merged in order of frequency, so by the
    law that a frequency falls with its rank, the log probability is about minus
    the logarithm of the rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    byte_ids = [i for i in ids if model.is_byte(i)]
    if len(byte_ids) != 256:
        raise ValueError("the model has no byte pieces")

    def score(i: int) -> float:
        stored = model.get_score(i)
        return -math.log(RANK_OFFSET - stored) if ranked and stored > NEVER else stored

    return build_vocabulary({i: (model.id_to_piece(i), score(i)) for i in ids if not (
        model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}, byte_ids, len(ids))


def encode_words(vocabulary: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of the best paths of all words in a row, and how many each word has."""
    data = [w.encode("utf-8", "replace") for w in words]
    lengths = np.fromiter(map(len, data), np.int64, len(data))
    text = np.frombuffer(b"".join(data), np.uint8).astype(np.int64)
    first = np.cumsum(lengths) - lengths
    word = np.repeat(np.arange(len(data)), lengths)
    starts = np.flatnonzero((text & 0xC0) != 0x80)
    next_start = np.append(starts[1:], len(text))

    # every piece that starts at every character
    edges, alone = [], np.ones(len(text), bool)
    origin, at, node = starts, starts, np.zeros(len(starts), np.int64)
    width = np.zeros(len(text), np.int64)
    width[starts] = next_start - starts
    while len(at):
        slot = vocabulary.base[node] + text[at]
        on = vocabulary.check[slot] == node
        origin, at, node = origin[on], at[on] + 1, slot[on]
        ids = vocabulary.piece[node]
        hit = ids >= 0
        edges.append((origin[hit], at[hit], ids[hit], vocabulary.scores[ids[hit]]))
        alone[origin[hit & (at == origin + width[origin])]] = False
        more = at < (first + lengths)[word[origin]]
        origin, at, node = origin[more], at[more], node[more]
    unknown = starts[alone[starts]]  # no piece is just this character
    edges.append((unknown, unknown + width[unknown], np.full(len(unknown), -1), np.full(len(unknown), vocabulary.unknown_score)))
    source, target, ids, scores = (np.concatenate(x) for x in zip(*edges, strict=True))

    # best path to each position; all words take one step from the same distance at once
    step = source - first[word[source]]
    order = np.argsort(step, kind="stable")
    owner = word[source[order]]  # each word has one slot more than bytes, for its end
    source, target, ids, scores, step = source[order] + owner, target[order] + owner, ids[order], scores[order], step[order]
    begin = first + np.arange(len(data))
    slots = len(text) + len(data)
    best, back, via = np.full(slots, -np.inf), np.zeros(slots, np.int64), np.zeros(slots, np.int64)
    best[begin] = 0
    cuts = np.flatnonzero(np.diff(step, prepend=-1)).tolist() + [len(step)]
    for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
        value = best[source[lo:hi]] + scores[lo:hi]
        better = value > best[target[lo:hi]]
        to = target[lo:hi][better]
        best[to], back[to], via[to] = value[better], source[lo:hi][better], ids[lo:hi][better]

    # walk all paths back from the words' ends
    place, path = begin + lengths, []
    walking = np.flatnonzero(lengths)
    place = place[walking]
    while len(place):
        path.append(place)
        place, start = back[place], begin[walking]
        walking, place = walking[place > start], place[place > start]
    ends = np.sort(np.concatenate(path)) if path else np.zeros(0, np.int64)
    found, from_ = via[ends], back[ends]
    owner = np.searchsorted(begin, from_, "right") - 1
    count = np.where(found < 0, ends - from_, 1)  # an unknown character becomes its bytes
    out = np.repeat(found, count)
    byte = np.repeat(from_ - owner, count) + np.arange(len(out)) - np.repeat(np.cumsum(count) - count, count)
    fallback = out < 0
    out[fallback] = vocabulary.byte_ids[text[byte[fallback]]]
    return out.astype(np.int32), np.bincount(owner, count, len(data)).astype(np.int64)


class Encoder:
    """Encodes texts, keeping the words it has solved up to a bound."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.pool, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _solve(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Index of every word of all texts in a row, and where each text's words end, from 0."""
        if len(self.index) > KEPT_WORDS:
            self._forget()
        words = [WORDS.findall(" " + text) if text else [] for text in texts]
        index = self.index
        known = len(index)
        which = np.fromiter((index.setdefault(w, len(index)) for ws in words for w in ws), np.int64)
        if len(index) > known:
            ids, counts = encode_words(self.vocabulary, list(index)[known:])
            self.pool, self.counts = np.append(self.pool, ids), np.append(self.counts, counts)
        return which, np.append(0, np.cumsum(np.fromiter(map(len, words), np.int64, len(words))))

    def count(self, texts: list[str | None]) -> np.ndarray:
        """How many ids each text has; an empty or missing text has none."""
        counts = [np.zeros(0, np.int64)]
        for lo, hi in _parts(texts):
            which, bounds = self._solve(texts[lo:hi])
            counts.append(np.diff(np.append(0, np.cumsum(self.counts[which]))[bounds]))
        return np.concatenate(counts)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has; an empty or missing text has none."""
        which, bounds = self._solve(texts)
        starts = np.cumsum(self.counts) - self.counts
        count = self.counts[which]
        ends = np.cumsum(count)
        ids = self.pool[np.repeat(starts[which] - (ends - count), count) + np.arange(count.sum())]
        return ids, np.diff(np.append(0, ends)[bounds])


def decode(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """The text that the pieces spell: markers are spaces, byte pieces are bytes, the first marker is dropped."""
    return b"".join(map(vocabulary.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def _parts(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Bounds of the parts of a batch that are encoded at once."""
    parts = np.cumsum([len(t or "") for t in texts]) // CHARS_AT_ONCE
    for part in np.unique(parts):
        yield np.searchsorted(parts, part, "left"), np.searchsorted(parts, part, "right")


def encode_documents(documents: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, token_ids, restored) for every document.

    ``restored`` tells whether decoding the ids gives the text back.  A missing
    text counts as empty and has no tokens; other columns are ignored.
    """
    rows = documents.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    kind = rows.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for lo, hi in _parts(texts):
                ids, counts = encoder.encode(texts[lo:hi])
                ends = np.append(0, np.cumsum(counts))
                restored = [decode(vocabulary, ids[a:b]) == t for a, b, t in zip(ends, ends[1:], texts[lo:hi], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], pa.array(counts), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                     pa.array(restored)], [key, "n_tokens", "token_ids", "restored"])

    return rows.mapInArrow(encode, f"`{key}` {kind}, n_tokens long, token_ids array<int>, restored boolean")


def corpus_vocabulary() -> Vocabulary:
    """The 32,000-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), ranked=True)


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the corpus vocabulary."""
    return encode_documents(read_table(spark, folder, "documents"), corpus_vocabulary())
