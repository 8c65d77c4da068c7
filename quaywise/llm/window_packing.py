"""Pack tokenized texts into fixed-length windows with little padding.

Texts longer than a window are first cut into full windows. What remains of each text is
packed best fit, longest first: it goes into the open window with the least room that
still holds it, which a segment tree over the possible amounts of room finds. Only
lengths matter for that, so the plan is made from a histogram of them (one number per
possible length), and every piece then looks its own place up.

Where the lengths do not fit together, windows stay open with much room. Their texts are
put one after another and cut anew at the ends of windows; the last of these windows is
cut at powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaywise.llm.byte_tokens import byte_encoder
from quaywise.llm.common import stored
from quaywise.sources.tables import parquet_table

WINDOW_TOKENS = 1024
CLOSING_ID = 0
SPARE = 32  # windows with more room than this part of their length are cut anew
VOCABULARY = "byte_bpe_50k.tiktoken"
RANKS = 1 << 40  # more than there are pieces of one length
PIECE = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
PLACE = "sequence_id bigint, offset bigint"


class OpenWindows:
    """Open windows by remaining room; a segment tree finds the least room that suffices.

    Leaf ``r`` holds the groups of windows with room ``r``. Every node knows whether any leaf
    below it holds a group.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.groups: dict[int, list] = {}

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.filled[node] = bool(self.groups.get(room))
        while node > 1:
            node //= 2
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]

    def add(self, room: int, group: tuple) -> None:
        self.groups.setdefault(room, []).append(group)
        self._mark(room)

    def take(self, room: int) -> tuple:
        group = self.groups[room].pop()
        self._mark(room)
        return group

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open window has."""
        node = length + self.leaves
        if self.filled[node]:
            return length
        while node > 1:  # up to the first filled subtree on the right, then down its left edge
            if node % 2 == 0 and self.filled[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node + (not self.filled[2 * node])
                return node - self.leaves
            node //= 2
        return None


def fill_windows(counts: np.ndarray, capacity: int) -> list[tuple[tuple[tuple[int, int], ...], int, int]]:
    """Best fit, longest first, for ``counts[length]`` pieces of each length.

    Returns groups of equally filled windows: (length, how often) in order of position,
    number of windows, and the room that each has left. Equal pieces fill a window as far
    as they go before the next window is used, as they do when packed one by one.
    """
    windows = OpenWindows(capacity)
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            room = windows.tightest(length)
            filling, number = ((), left) if room is None else windows.take(room)
            room = capacity if room is None else room
            each = min(room // length, left)
            used = min(number, left // each)
            if filling and used < number:
                windows.add(room, (filling, number - used))
            windows.add(room - each * length, ((*filling, (length, each)), used))
            left -= each * used
    return [(filling, number, room) for room, groups in windows.groups.items() for filling, number in groups]


@dataclass
class Plan:
    """Where every piece goes, as positions in one long line of windows.

    The arrays say that the pieces of a length from the ``first``-th on lie at ``position``,
    ``each`` in a row, and the next ones ``stride`` further. From ``loose`` on, texts follow
    each other without room between them, and windows end at ``ends``.
    """

    capacity: int
    keys: np.ndarray  # length * RANKS + first
    each: np.ndarray
    position: np.ndarray
    stride: np.ndarray
    loose: int
    ends: np.ndarray
    loose_lengths: list[int]

    def find(self, length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Position of the ``rank``-th piece (from 0) of each length."""
        at = np.searchsorted(self.keys, length * RANKS + rank, side="right") - 1
        within = length * RANKS + rank - self.keys[at]
        return self.position[at] + within // self.each[at] * self.stride[at] + within % self.each[at] * length

    def cut(self, position: int, length: int) -> Iterator[tuple[int, int, int, int]]:
        """Parts of a piece in the loose line: tokens before it, length, sequence and offset."""
        full, at = int(self.ends[0]), position
        while at < position + length:
            if at < full:
                sequence, offset = divmod(at, self.capacity)
                end = at - offset + self.capacity
            else:
                n = int(np.searchsorted(self.ends, at, side="right"))
                sequence, offset, end = full // self.capacity + n - 1, at - int(self.ends[n - 1]), int(self.ends[n])
            end = min(end, position + length)
            yield at - position, end - at, sequence, offset
            at = end


def plan_windows(counts: np.ndarray, capacity: int) -> Plan:
    """Plan the places of ``counts[length]`` pieces of each length."""
    groups = fill_windows(counts, capacity)
    closed = [g for g in groups if g[2] * SPARE <= capacity]
    loose = [g for g in groups if g[2] * SPARE > capacity]
    start = capacity * sum(number for _, number, _ in closed)
    entries, used, base = [], np.zeros(capacity + 1, dtype=np.int64), 0
    for filling, number, room in closed + loose:
        stride, at = capacity if room * SPARE <= capacity else capacity - room, base
        for length, each in filling:
            entries.append((length * RANKS + used[length], each, at, stride))
            used[length] += each * number
            at += each * length
        base += number * stride
    tail = (base - start) % capacity
    powers = [1 << b for b in reversed(range(tail.bit_length())) if tail >> b & 1]
    table = np.array(sorted(entries), dtype=np.int64).reshape(-1, 4)
    return Plan(capacity, *table.T, loose=start, ends=base - tail + np.cumsum([0, *powers]),
                loose_lengths=sorted({length for filling, _, _ in loose for length, _ in filling}))


def text_pieces(docs: DataFrame, vocabulary_file: str, closing_id: int = CLOSING_ID,
                window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Encode texts, close each with ``closing_id``, and cut off full windows.

    ``task`` and ``nth`` number the pieces of equal length within a task. Pieces shorter
    than a window carry their ``ids`` (little-endian unsigned 32-bit), as they may be cut again.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_encoder(vocabulary_file)
        closing = np.array([closing_id], dtype="<u4").tobytes()
        seen = np.zeros(window_tokens + 1, dtype=np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode(text or "").astype("<u4", copy=False).tobytes() + closing
                for at in range(0, len(ids), 4 * window_tokens):
                    part = ids[at:at + 4 * window_tokens]
                    length = len(part) // 4
                    rows.append((doc_id, at // 4, length, zlib.crc32(part), len(ids) // 4, task, seen[length],
                                 part if length < window_tokens else None))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                              "task", "nth", "ids"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(run, f"{PIECE}, task int, nth bigint, ids binary")


def place_pieces(pieces: DataFrame, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Give stored ``pieces`` their ``sequence_id`` and ``offset``, cutting some of them again.

    The rank of a piece among all of its length is its rank within its task plus the
    counts of earlier tasks, so no length is brought into one place.
    """
    by_task = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "lengths")
    counts = np.zeros(window_tokens + 1, dtype=np.int64)
    for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[r["length"]] = r["n"]
    plan = plan_windows(counts, window_tokens)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def ranked(some: DataFrame) -> DataFrame:
        return some.join(starts, ["length", "task"]).withColumn("nth", F.col("nth") + F.col("before"))

    def closed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = plan.find(batch["length"].to_numpy(), batch["nth"].to_numpy())
            found = batch.drop(columns="nth").assign(sequence_id=at // plan.capacity, offset=at % plan.capacity)
            yield found[at < plan.loose]

    def loose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = plan.find(batch["length"].to_numpy(), batch["nth"].to_numpy())
            rows = [(r.doc_id, r.start + before, length, zlib.crc32(r.ids[4 * before:4 * (before + length)]),
                     r.doc_tokens, sequence, offset)
                    for r, position in zip(batch.itertuples(), at.tolist(), strict=True) if position >= plan.loose
                    for before, length, sequence, offset in plan.cut(position, r.length)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                              "sequence_id", "offset"]).astype({"doc_id": "Int64"})

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    placed = ranked(pieces.drop("ids")).select(*columns, "nth").mapInPandas(closed, f"{PIECE}, {PLACE}")
    if not plan.loose_lengths:
        return placed
    again = ranked(pieces.where(F.col("length").isin(plan.loose_lengths))).select(*columns, "nth", "ids")
    return placed.unionAll(again.mapInPandas(loose, f"{PIECE}, {PLACE}"))


def pack_windows(docs: DataFrame, vocabulary_file: str, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Tokenize and pack all texts of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per piece: doc_id, start (tokens of its text before it), length, ids_crc32,
    doc_tokens (of its text, with the closing id), sequence_id and offset. NULL and empty texts
    give one piece that holds the closing id alone; repeated rows are packed as often as they occur.
    """
    pieces = stored(text_pieces(docs, vocabulary_file, window_tokens=window_tokens), "windows")
    return place_pieces(pieces, window_tokens)


def pack_windows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``documents`` packed into windows of 1024 tokens."""
    return pack_windows(parquet_table(spark, source_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
