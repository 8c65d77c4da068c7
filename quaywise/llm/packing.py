"""Pack tokenized texts into as few fixed-length training sequences as possible.

Only lengths matter for packing, so the driver sees a histogram of them (at most one
number per possible length). Fillings of a sequence are found as a linear programme
over that histogram: multiplicative weights price the lengths, a knapsack dynamic
programme finds the best fillings at those prices, and their shares are rounded to whole
sequences. What rounding leaves is packed best fit, longest first. The result is
a short table that says which positions the n-th text of a length takes; every text
looks its own place up, so no task ever holds all of them.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaywise.llm.common import stored
from quaywise.llm.tokens import text_encoder
from quaywise.sources.tables import parquet_table

SEQUENCE_TOKENS = 4096
END_ID = 1
ROUNDS = 30
TEXTS_AT_ONCE = 2048
WEIGHT_STEP = 0.5
LONG_FIRST = 1.3  # long pieces are hard to place, so they are worth more per token
NOISE = 0.01
COVERED = 0.02  # a length with a smaller share left counts as covered
SHORT, KEPT_SHORT = 8, 0.5  # half of the pieces below an eighth of a sequence is kept to fill what rounding leaves
TOKENIZER = "word_bpe_49k.json"

Filling = tuple[tuple[int, int], ...]  # (length, how often) in order of position


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID,
                 sequence_tokens: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Cut each text's ids, closed by ``end_id``, into pieces that fit a sequence.

    Returns doc_id, piece, start, length and ids_crc32; with ``keep_ids`` also the
    ids themselves. NULL texts count as empty and give one piece of one id. The
    columns ``task`` and ``nth`` number the pieces of equal length within a task.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(tokenizer_file)
        closing = np.array([end_id], dtype="<u4").tobytes()
        seen = np.zeros(sequence_tokens + 1, dtype=np.int64)
        task = TaskContext.get().partitionId()
        for batch in (b.iloc[at:at + TEXTS_AT_ONCE] for b in batches for at in range(0, len(b), TEXTS_AT_ONCE)):
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode([t or "" for t in batch["text"]]), strict=True):
                ids += closing
                for piece, at in enumerate(range(0, len(ids), 4 * sequence_tokens)):
                    part = ids[at:at + 4 * sequence_tokens]
                    length = len(part) // 4
                    row = (doc_id, piece, at // 4, length, zlib.crc32(part), task, seen[length])
                    rows.append((*row, np.frombuffer(part, dtype="<u4").astype(np.int32)) if keep_ids else row)
                    seen[length] += 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
            out = pd.DataFrame(rows, columns=[*names, "ids"] if keep_ids else names)
            yield out.astype({"doc_id": "Int64"})

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint"
    return docs.select("doc_id", "text").mapInPandas(run, schema + (", ids array<int>" if keep_ids else ""))


def priced_pieces(values: np.ndarray, lengths: np.ndarray, capacity: int, noise: np.ndarray) -> tuple:
    """Knapsack for every room up to ``capacity``: the greatest total value, and a piece to take first.

    ``noise`` decides between pieces of nearly equal worth, so that the rooms do not all
    ask for the same few lengths.
    """
    best = np.zeros(capacity + 1)
    take = np.zeros(capacity + 1, dtype=np.int64)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right").tolist()
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if n := fitting[room]:
            total = best[room - lengths[:n]] + values[:n]
            i = int((total + noise[room:room + n]).argmax())
            if total[i] >= best[room]:
                best[room], take[room] = total[i], lengths[i]
    return best, take


def programmed_fillings(counts: np.ndarray, capacity: int, rounds: int = ROUNDS) -> list[tuple[Filling, int]]:
    """Whole-number solution of the configuration programme for most of the histogram.

    Each round prices a length by its size, less the more of it is already covered. One
    knapsack run at these prices gives the best filling around every length still open, and
    each is used as often as its scarcest length allows. Only fillings without a gap count,
    so no token of room is wasted. The fractions are then rounded, the most used filling first.
    """
    need = counts.astype(float)
    need[:capacity // SHORT] *= 1 - KEPT_SHORT
    need[capacity] = 0
    left, random = need.copy(), np.random.default_rng(0)
    shares: dict[Filling, float] = {}
    for _ in range(rounds):
        lengths = np.flatnonzero(left > COVERED * need)
        if not len(lengths):
            break
        values = lengths ** LONG_FIRST * np.exp(-WEIGHT_STEP * (1 - left[lengths] / need[lengths]))
        _, take = priced_pieces(values, lengths, capacity, NOISE * values.max() * random.random(2 * capacity + 2))
        first = take.tolist()
        for length in reversed(lengths.tolist()):
            pieces, room = {length: 1}, capacity - length
            while room and (piece := first[room]):
                pieces[piece] = pieces.get(piece, 0) + 1
                room -= piece
            times = 0 if room else min(left[piece] / each for piece, each in pieces.items())
            if times > COVERED / 2 * need[length]:
                for piece, each in pieces.items():
                    left[piece] -= each * times
                filling = tuple(sorted(pieces.items(), reverse=True))
                shares[filling] = shares.get(filling, 0) + times
    unused = counts.astype(np.int64).copy()
    fillings = []
    for filling, share in sorted(shares.items(), key=lambda entry: -entry[1]):
        times = min(math.ceil(share), *(int(unused[piece]) // each for piece, each in filling))
        if times:
            fillings.append((filling, times))
            for piece, each in filling:
                unused[piece] -= each * times
    return fillings


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[Filling, int]]:
    """Best fit, longest first, for all pieces of a length at once."""
    open_by_room: dict[int, list[tuple[Filling, int]]] = {}
    rooms: list[int] = []
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                filling, bins = open_by_room[room].pop()
            else:
                room, filling, bins = capacity, (), left
            each = min(room // length, left)
            used = min(bins, left // each)
            if used < bins and filling:
                open_by_room[room].append((filling, bins - used))
            elif at < len(rooms) and not open_by_room[room]:
                rooms.pop(at)
            left -= each * used
            rest = room - each * length
            if rest not in open_by_room or not open_by_room[rest]:
                open_by_room[rest] = []
                insort(rooms, rest)
            open_by_room[rest].append(((*filling, (length, each)), used))
    return [entry for group in open_by_room.values() for entry in group]


@dataclass
class Places:
    """Where the pieces of each length go: parallel arrays sorted by length, then first piece."""

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the ``rank``-th piece (from 0) of each length."""
        by_length = np.searchsorted(self.length, [length, length + 1])
        low, high = by_length[0], by_length[1]
        while (open_ := high - low > 1).any():  # binary search for the last entry with first <= rank
            middle = (low + high) // 2
            right = open_ & (self.first[np.minimum(middle, len(self.first) - 1)] <= rank)
            low, high = np.where(right, middle, low), np.where(open_ & ~right, middle, high)
        within = rank - self.first[low]
        return (self.sequence[low] + within // self.each[low],
                self.offset[low] + within % self.each[low] * length)


def plan_places(counts: np.ndarray, capacity: int, rounds: int = ROUNDS) -> Places:
    """Pack a histogram (``counts[length]``) and say where every piece goes."""
    fillings = programmed_fillings(counts, capacity, rounds)
    left = counts.astype(np.int64).copy()
    for filling, times in fillings:
        for length, each in filling:
            left[length] -= each * times
    entries, used, sequence = [], np.zeros(capacity + 1, dtype=np.int64), 0
    for filling, times in [*fillings, *best_fit(left, capacity)]:
        offset = 0
        for length, each in filling:
            entries.append((length, used[length], each, sequence, offset))
            used[length] += each * times
            offset += each * length
        sequence += times
    table = np.array(sorted(entries), dtype=np.int64).reshape(-1, 5)
    return Places(*table.T)


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that carry length, task and nth.

    ``pieces`` must be stored: it is read more than once. The rank of a piece among
    all of its length is its rank within its task plus the counts of earlier tasks,
    so a length that a third of all pieces share is not brought into one place.
    """
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(sequence_tokens + 1, dtype=np.int64)
    for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[r["length"]] = r["n"]
    places = plan_places(counts, sequence_tokens)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(starts, ["length", "task"]).withColumn("nth", F.col("nth") + F.col("before"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = places.find(batch["length"].to_numpy(), batch["nth"].to_numpy())
            yield batch.drop(columns=["task", "nth", "before"]).assign(sequence_id=sequence, offset=offset)

    kept = [f for f in ranked.schema.fields if f.name not in ("task", "nth", "before")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return ranked.mapInPandas(run, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   keep_ids: bool = False) -> DataFrame:
    """Tokenize and pack all texts of ``docs`` (``doc_id``, ``text``; others are ignored).

    Returns one row per piece: doc_id, piece, start, length, ids_crc32 (and ids if
    asked for), sequence_id and offset. Only texts longer than a sequence are cut.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, sequence_tokens=sequence_tokens, keep_ids=keep_ids), "pieces")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]
    return pack(pieces, sequence_tokens).select(*columns, "sequence_id", "offset")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def pack_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 4096 tokens."""
    return pack_documents(parquet_table(spark, source_dir, "documents"), default_tokenizer())
