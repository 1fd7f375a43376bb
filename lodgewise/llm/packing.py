"""Packing documents into training sequences of several permitted lengths.

Best-fit decreasing over bins of variable capacity: each piece goes to the open
bin it fills best; where none has room, the size with the least cost per token
it can expect to hold is opened; at the end each bin shrinks to the smallest
permitted length that holds its contents.  The permitted lengths are chosen
jointly: every block is packed once for each smallest length allowed to open,
and the cheapest plan is kept.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.llm.pieces import Encoder, Vocabulary, corpus_vocabulary
from lodgewise.sources.tables import read_table

SEQUENCE_LENGTHS = (2048, 4096, 8192, 16384)
BLOCK_PIECES = 50_000


def sequence_cost(length: int) -> float:
    """Work for one sequence: linear in its tokens, plus attention, which equals it at 65,536 tokens."""
    return length * (1 + length / 65_536)


def best_fit(lengths: np.ndarray, openable: Sequence[int], permitted: Sequence[int],
             cost: Callable[[int], float]) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Pack pieces; return each piece's bin and offset, each bin's final length, and the total cost."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    filled: list[int] = []
    sizes: list[int] = []
    rooms: list[int] = []               # distinct free spaces among open bins, ascending
    with_room: dict[int, list[int]] = {}  # free space -> open bins
    left = int(lengths.sum())
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            chosen = with_room[room].pop()
            if not with_room[room]:
                del with_room[room], rooms[at]
        else:
            chosen = len(filled)
            room = min((c for c in openable if c >= length),
                       key=lambda c: (cost(c) / max(1, min(c, left)), -c))
            filled.append(0)
            sizes.append(room)
        bins[i], offsets[i] = chosen, filled[chosen]
        filled[chosen] += length
        left -= length
        room -= length
        if room in with_room:
            with_room[room].append(chosen)
        else:
            with_room[room] = [chosen]
            insort(rooms, room)
    ladder = np.asarray(permitted)
    final = ladder[np.searchsorted(ladder, np.asarray(filled, np.int64))]
    return bins, offsets, final, float(sum(cost(int(c)) for c in final))


def pack(documents: DataFrame, key: str = "doc_id", vocabulary: Vocabulary | None = None,
         permitted: Sequence[int] = SEQUENCE_LENGTHS, cost: Callable[[int], float] = sequence_cost,
         block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Place every document in training sequences.

    A document is as long as its ``text`` has tokens of the ``vocabulary``, or
    code points if none is given.  A document longer than the longest sequence is cut into full
    sequences and a rest.  Returns one row per piece: the document's key, the
    piece's ``start`` and ``length`` in it, its ``sequence_id``, its ``offset``
    there, and that sequence's ``capacity``.

    Documents are packed where they lie, in blocks of at most ``block_pieces``,
    so nothing is shuffled and memory is bounded; a block leaves at most a few
    partly filled sequences.  An empty or missing text is a piece of length 0;
    repeated rows are packed once each; other columns are ignored.
    """
    sizes = sorted({int(c) for c in permitted})
    if not sizes or sizes[0] <= 0:
        raise ValueError("permitted lengths must be positive")
    measured = F.col("text") if vocabulary else F.coalesce(F.length("text"), F.lit(0)).cast("long")
    rows = documents.select(F.col(key).alias("key"), measured.alias("measured"))
    key_type = rows.schema["key"].dataType.simpleString()

    def packed(keys: list[pd.Series], lengths: list[np.ndarray], first_bin: int) -> tuple[pd.DataFrame, int]:
        key_of, n = pd.concat(keys, ignore_index=True), np.concatenate(lengths)
        pieces = np.maximum(1, -(-n // sizes[-1]))
        row = np.repeat(np.arange(len(n)), pieces)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * sizes[-1]
        piece = np.minimum(n[row] - start, sizes[-1])
        plans = (best_fit(piece, sizes[k:], sizes, cost) for k in range(len(sizes)))
        bins, offsets, capacity, _ = min(plans, key=lambda plan: plan[3])
        return pd.DataFrame({key: key_of.to_numpy()[row], "start": start, "length": piece,
                             "sequence_id": bins + first_bin, "offset": offsets,
                             "capacity": capacity[bins]}), len(capacity)

    def pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_bin = TaskContext.get().partitionId() << 36
        keys, lengths, held = [], [], 0
        encoder = Encoder(vocabulary) if vocabulary else None
        for batch in batches:
            n = encoder.count(batch["measured"].to_list()) if encoder else batch["measured"].to_numpy(np.int64)
            # cut the batch where a block is full, counting the pieces of long documents
            blocks = (held + np.cumsum(np.maximum(1, -(-n // sizes[-1])))) // block_pieces
            for block in np.unique(blocks):
                mine = blocks == block
                if block > 0 and keys:
                    out, opened = packed(keys, lengths, next_bin)
                    next_bin += opened
                    yield out
                    keys, lengths, held = [], [], 0
                keys.append(batch["key"][mine])
                lengths.append(n[mine])
                held += int(np.maximum(1, -(-n[mine] // sizes[-1])).sum())
        if keys:
            yield packed(keys, lengths, next_bin)[0]

    return rows.mapInPandas(pack_partition, f"`{key}` {key_type}, start long, length long, sequence_id long, "
                                            "offset long, capacity long")


def pack_tokens(documents: DataFrame) -> DataFrame:
    """Place every document in training sequences, measured in tokens of the corpus vocabulary."""
    return pack(documents, vocabulary=corpus_vocabulary())


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus placed in training sequences."""
    return pack_tokens(read_table(spark, folder, "documents"))
