"""Sample several distinct segmentations of each text into vocabulary pieces.

All ways to cut a text into pieces form a lattice whose paths are weighted by their
pieces. Drawing the k best paths after adding Gumbel noise to their log-probabilities
gives k different segmentations, as if drawn one after the other without putting back.
The noise is drawn from the top: the best path of every branch left aside along a path is
known in distribution, so the search opens only the branch that holds the next best one.
Random numbers depend on the row's key and the place in its text alone.

Texts of a batch are handled together in arrays. Pieces never cross from letters to other
signs or back, so each distinct word has its lattice built once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.sources.tables import parquet_table

SAMPLES = 2
SMOOTHNESS = 0.3  # below 1, rarer segmentations become more likely
BATCH_CHARS = 1_000_000
VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
OTHER_SIGN, LETTER, DIGIT, SPACE_SIGN, LINE_END = range(5)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
TEXT_BYTES = 1 << 20  # ids from here on stand for a character spelled in several bytes
MARK = "\U0010ffff"  # stands for a space sign that the text itself holds


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that equal inputs give equal, otherwise unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def combined(*parts: np.ndarray | int, x: np.ndarray | np.uint64 = np.uint64(1)) -> np.ndarray:
    """Numbers fixed by the given keys, which follow those already in ``x``."""
    for part in parts:
        x = mixed(np.asarray(x * MULTIPLIER + np.asarray(part).astype(np.uint64), dtype=np.uint64))
    return x


def uniform(*parts: np.ndarray | int, x: np.ndarray | np.uint64 = np.uint64(1)) -> np.ndarray:
    """Numbers in (0, 1) fixed by the given keys."""
    return ((combined(*parts, x=x) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def character_kinds(chars: np.ndarray) -> np.ndarray:
    """The kind of each character."""
    present = np.flatnonzero(np.bincount(chars.view(np.int64)))
    kinds = np.full(present.max(initial=0) + 1, OTHER_SIGN, dtype=np.uint8)
    every = "".join(map(chr, present))
    for kind, pattern in ((LETTER, r"[^\W\d_]"), (DIGIT, r"[\d_]"), (SPACE_SIGN, SPACE), (LINE_END, "\n")):
        kinds[[ord(c) for c in re.findall(pattern, every)]] = kind
    return kinds[chars]


def word_starts(chars: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where words begin: runs of one kind with the spaces before them, and each line end."""
    kind = character_kinds(chars)
    begins = np.ones(len(chars), dtype=bool)
    begins[1:] = (kind[1:] != kind[:-1]) & (kind[:-1] != SPACE_SIGN) | (kind[1:] == LINE_END)
    begins[text_starts] = True
    return np.flatnonzero(begins)


def numbered_words(chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word, the same for equal ones, and a word that has each number."""
    if not len(starts):
        return starts, starts
    place = np.arange(len(chars)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(lengths.max(), MULTIPLIER))
    number, _ = pd.factorize(np.add.reduceat((chars + np.uint64(1)) * powers[place], starts))
    shown = np.flatnonzero(np.diff(np.maximum.accumulate(number), prepend=-1))
    # different words with the same hash get numbers of their own
    like = shown[number]
    twin = np.minimum(np.repeat(starts[like], lengths) + place, len(chars) - 1)
    differs = np.flatnonzero(np.logical_or.reduceat(chars != chars[twin], starts) | (lengths != lengths[like]))
    number[differs] = len(shown) + np.arange(len(differs))
    return number, np.concatenate([shown, differs])


class Vocabulary:
    """Pieces of a SentencePiece model by a rolling hash, with a log-weight each.

    A merge vocabulary is ranked, not weighted: by Zipf's law a piece's frequency falls
    with the inverse of its rank.
    """

    def __init__(self, model_file: str, smoothness: float = SMOOTHNESS) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        pieces = [model.id_to_piece(i) for i in plain]
        self.longest = max(map(len, pieces))
        self.first_byte = model.piece_to_id("<0x00>")
        hashes = np.zeros(len(pieces), dtype=np.uint64)
        lengths = np.array([len(p) for p in pieces])
        chars, starts = code_points("".join(pieces)).astype(np.uint64), np.cumsum(lengths) - lengths
        self.known = np.zeros(1 << 22, dtype=bool)
        self.goes_on = np.zeros(1 << 22, dtype=bool)  # for beginnings of longer pieces
        for n in range(self.longest):
            longer = np.flatnonzero(lengths > n)
            self.goes_on[self.slot(hashes[longer])] = True
            hashes[longer] = hashes[longer] * MULTIPLIER + chars[starts[longer] + n] + np.uint64(1)
        self.hashes, self.ids = pd.Index(hashes), np.array(plain)
        rank = np.minimum([-model.get_score(i) for i in plain], size)
        self.weights = -smoothness * np.log(rank + 2)
        self.spelled = -smoothness * np.log(size) * 2
        self.known[self.slot(hashes)] = True
        self.bytes = np.full(size, b"", dtype=object)
        for i, piece in zip(plain, pieces, strict=True):
            self.bytes[i] = piece.replace(SPACE, " ").encode()
        for b in range(256):
            self.bytes[self.first_byte + b] = bytes([b])

    @staticmethod
    def slot(hashes: np.ndarray) -> np.ndarray:
        return ((hashes * MULTIPLIER) >> np.uint64(42)).view(np.int64)

    def find(self, hashes: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that are pieces, and which."""
        maybe = np.flatnonzero(self.known[slots])
        at = self.hashes.get_indexer(hashes[maybe])
        right = at >= 0
        return maybe[right], at[right]


@dataclass
class Lattice:
    """Edges of many words' lattices, sorted by the character they start at."""

    start: np.ndarray  # first node of each word
    piece: np.ndarray  # per edge
    target: np.ndarray  # next node, or -1 at the end of the word
    chance: np.ndarray  # of the edge, given its start
    log: np.ndarray  # of that chance
    upto: np.ndarray  # summed chances of the node's edges up to this one
    first: np.ndarray  # first edge of each node


def build_lattice(chars: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary) -> Lattice:
    """The lattices of words given by their code points, one word after the other."""
    ends = np.cumsum(lengths)
    to_end = np.repeat(ends, lengths) - np.arange(len(chars))  # characters left, this one included
    nodes, pieces, weights, sizes = [], [], [], []
    here, code = np.arange(len(chars)), np.zeros(len(chars), dtype=np.uint64)
    single = np.zeros(len(chars), dtype=bool)
    for n in range(1, vocabulary.longest + 1):
        if n > 1:
            fits = np.flatnonzero(vocabulary.goes_on[slots] & (to_end[here] >= n))
            here, code = here[fits], code[fits]
            if not len(here):
                break
        code = code * MULTIPLIER + chars[here + n - 1] + np.uint64(1)
        slots = vocabulary.slot(code)
        found, which = vocabulary.find(code, slots)
        nodes.append(here[found])
        pieces.append(vocabulary.ids[which])
        weights.append(vocabulary.weights[which])
        sizes.append(np.full(len(found), n))
        if n == 1:
            single[here[found]] = True
            spelled = np.flatnonzero(~single)
            nodes.append(spelled)
            point = chars[spelled].astype(np.int64)
            pieces.append(np.where(point < 128, vocabulary.first_byte + point, point + TEXT_BYTES))
            weights.append(np.full(len(spelled), vocabulary.spelled))
            sizes.append(np.ones(len(spelled), dtype=np.int64))
    # long pieces are likely, so they come first
    node, piece, weight, size = (np.concatenate(x[::-1]) for x in (nodes, pieces, weights, sizes))
    order = np.argsort(node, kind="stable")
    node, piece, weight, size = node[order], piece[order], weight[order], size[order]
    last = size == to_end[node]
    target = np.where(last, len(chars), node + size)
    # total[i]: log-sum of the weights of all ways from character i to the end of its word
    total = np.zeros(len(chars) + 1)
    longest = int(to_end.max(initial=0))
    level = to_end[node].astype(np.min_scalar_type(longest))  # small numbers sort in linear time
    by_level = np.argsort(level, kind="stable")
    levels = np.concatenate([[0], np.cumsum(np.bincount(level, minlength=longest + 1)[1:])])
    for a, b in zip(levels, levels[1:], strict=False):
        edges = by_level[a:b]
        value = weight[edges] + total[target[edges]]
        begins = np.flatnonzero(np.diff(node[edges], prepend=-1))
        high = np.maximum.reduceat(value, begins)
        spread = np.exp(value - np.repeat(high, np.diff(begins, append=len(edges))))
        total[node[edges][begins]] = high + np.log(np.add.reduceat(spread, begins))
    log = weight + total[target] - total[node]
    chance = np.exp(log)
    first = np.concatenate([[0], np.cumsum(np.bincount(node, minlength=len(chars)))])
    running = np.cumsum(chance)
    within = running - np.concatenate([[0.0], running])[first[node]]
    within[first[1:] - 1] = 2.0
    return Lattice(ends - lengths, piece, np.where(last, -1, target), chance, log, within, first)


@dataclass
class Paths:
    """One path for each text of a batch: steps in order, and what each step left aside."""

    word: np.ndarray  # running number of the word in the batch
    depth: np.ndarray  # place of the step in its word
    edge: np.ndarray
    prefix: np.ndarray  # log-probability of the text's path before the step
    aside: np.ndarray  # noisy log-probability of the best path through the node's other edges
    begin: np.ndarray  # first step of each text


def walk(lattice: Lattice, word: np.ndarray, node: np.ndarray, depth: np.ndarray, keys: np.ndarray,
         sample: int) -> list[np.ndarray]:
    """Random steps from each word's node to its end: word, depth and edge of each step."""
    steps = [[word[:0]], [word[:0]], [word[:0]]]
    keyed = combined(keys[word], sample)
    while len(word):
        edge, u = lattice.first[node], uniform(depth, x=keyed)
        further = np.flatnonzero(u > lattice.upto[edge])
        while len(further):
            edge[further] += 1
            further = further[u[further] > lattice.upto[edge[further]]]
        for column, values in zip(steps, (word, depth, edge), strict=True):
            column.append(values)
        node = lattice.target[edge]
        on = node >= 0
        word, node, depth, keyed = word[on], node[on], depth[on] + 1, keyed[on]
    return [np.concatenate(column) for column in steps]


def below(location: np.ndarray, limit: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Gumbel noise around ``location``, given that it stays below ``limit``."""
    return location - np.logaddexp(location - limit, np.log(-np.log(u)))


class Sampler:
    """Draws distinct paths for all texts of a batch."""

    def __init__(self, texts: list[str], row_keys: np.ndarray, vocabulary: Vocabulary) -> None:
        spaced = [SPACE + t.replace(SPACE, MARK).replace(" ", SPACE) if t else "" for t in texts]
        chars = code_points("".join(spaced)).astype(np.uint64)
        text_starts = np.cumsum([0, *map(len, spaced)])
        starts = word_starts(chars, text_starts[text_starts < len(chars)])
        lengths = np.diff(starts, append=len(chars))
        which, shown = numbered_words(chars, starts, lengths)
        sizes = lengths[shown]
        inside = np.arange(sizes.sum()) + np.repeat(starts[shown] - np.cumsum(sizes) + sizes, sizes)
        self.lattice = build_lattice(chars[inside], sizes, vocabulary)
        self.first_word = np.searchsorted(starts, text_starts)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.first_word))
        place = np.arange(len(which)) - self.first_word[self.text_of]
        self.row_keys = row_keys.astype(np.uint64)
        self.keys = mixed(self.row_keys[self.text_of] * MULTIPLIER + place.astype(np.uint64))
        self.start = self.lattice.start[which]
        self.used: dict[tuple[int, int, int], list[int]] = {}  # edges taken from a step's node

    def finished(self, steps: list[np.ndarray], fresh: np.ndarray, limit: np.ndarray, sample: int) -> Paths:
        """Put steps in order and draw what each fresh one left aside, below its text's ``limit``."""
        count = np.bincount(steps[0], minlength=len(self.text_of))
        order = np.empty(len(steps[0]), dtype=np.int64)
        order[(np.cumsum(count) - count)[steps[0]] + steps[1]] = np.arange(len(order))
        word, depth, edge = (s[order] for s in steps)
        chance = self.lattice.chance[edge]
        text = self.text_of[word]
        begin = np.searchsorted(text, np.arange(len(limit) + 1))
        log = self.lattice.log[edge]
        running = np.cumsum(log) - log
        prefix = running - running[begin[text]]
        aside = np.full(len(word), -np.inf)
        open_ = np.flatnonzero(fresh[order] & (chance < 1 - 1e-9))
        aside[open_] = below(prefix[open_] + np.log1p(-chance[open_]), limit[text[open_]],
                             uniform(self.keys[word[open_]], 1000 + sample, depth[open_]))
        return Paths(word, depth, edge, prefix, aside, begin)

    def next_branch(self, paths: list[Paths], text: int) -> tuple[float, int, int]:
        """Noisy log-probability, path and step of the best branch that a text has left."""
        best = (-np.inf, 0, 0)
        for p, path in enumerate(paths):
            a, b = path.begin[text], path.begin[text + 1]
            if b > a:
                step = a + int(path.aside[a:b].argmax())
                best = max(best, (float(path.aside[step]), p, step))
        return best

    def take(self, paths: list[Paths], text: int, p: int, step: int, value: float, noise: np.ndarray) -> int:
        """Choose one of the edges a step left aside, and leave the others aside again."""
        path = paths[p]
        node = int(np.searchsorted(self.lattice.first, path.edge[step], side="right")) - 1
        used = self.used.setdefault((text, p, step), [int(path.edge[step])])
        edges = [e for e in range(self.lattice.first[node], self.lattice.first[node + 1]) if e not in used]
        chances = np.cumsum(self.lattice.chance[edges])
        u, v = noise
        edge = edges[min(int(np.searchsorted(chances, u * chances[-1])), len(edges) - 1)]
        used.append(edge)
        rest = chances[-1] - self.lattice.chance[edge]
        path.aside[step] = below(path.prefix[step] + np.log(rest), value, v) \
            if len(edges) > 1 and rest > 1e-12 else -np.inf
        return edge

    def draw(self, samples: int) -> tuple[list[Paths], np.ndarray]:
        """``samples`` paths, and the noisy log-probabilities of those and of the next one."""
        n, words = len(self.first_word) - 1, np.arange(len(self.text_of))
        values = [-np.log(-np.log(uniform(self.row_keys, 77)))]
        steps = walk(self.lattice, words, self.start, np.zeros_like(words), self.keys, 0)
        paths = [self.finished(steps, np.ones(len(steps[0]), dtype=bool), values[0], 0)]
        for sample in range(1, samples + 1):
            branches = [self.next_branch(paths, i) for i in range(n)]
            values.append(np.array([b[0] for b in branches]))
            if sample == samples:
                break
            kept, heads = [[], [], []], []
            after = np.full(n, len(words))  # first word to walk anew
            noise = uniform(self.row_keys[:, None], 500 + sample, np.arange(2))
            for i, (value, p, step) in enumerate(branches):
                if value > -np.inf:
                    path = paths[p]
                    edge = self.take(paths, i, p, step, value, noise[i])
                    for column, old in zip(kept, (path.word, path.depth, path.edge), strict=True):
                        column.append(old[path.begin[i]:step])
                    heads.append((path.word[step], path.depth[step], edge))
                    after[i] = path.word[step] + 1
            head = np.array(heads, dtype=np.int64).reshape(-1, 3).T
            node = self.lattice.target[head[2]]
            later = words[words >= after[self.text_of]]
            fresh = walk(self.lattice, np.concatenate([head[0][node >= 0], later]),
                         np.concatenate([node[node >= 0], self.start[later]]),
                         np.concatenate([head[1][node >= 0] + 1, np.zeros_like(later)]), self.keys, sample)
            steps = [np.concatenate([*k, h, f]).astype(np.int64) for k, h, f in zip(kept, head, fresh, strict=True)]
            is_fresh = np.arange(len(steps[0])) >= len(steps[0]) - len(fresh[0])
            paths.append(self.finished(steps, is_fresh, values[-1], sample))
        return paths, np.array(values)


def spelled_out(pieces: np.ndarray, first_byte: int) -> np.ndarray:
    """Replace characters outside the vocabulary by the pieces of their UTF-8 bytes."""
    if not len(pieces) or pieces.max() < TEXT_BYTES:
        return pieces
    out: list[int] = []
    for piece in pieces.tolist():
        out += [piece] if piece < TEXT_BYTES else [
            first_byte + b for b in chr(piece - TEXT_BYTES).replace(MARK, SPACE).encode()]
    return np.array(out)


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text that a segmentation came from."""
    return b"".join(vocabulary.bytes[ids].tolist())[1:].decode()


def sample_segmentations(docs: DataFrame, model_file: str, samples: int = SAMPLES,
                         smoothness: float = SMOOTHNESS) -> DataFrame:
    """Up to ``samples`` distinct segmentations of each text, in the order drawn.

    ``docs`` has ``doc_id``, which also seeds the draw, and ``text``; other columns are
    ignored. Returns doc_id, sample (from 1), ids, log_probability, log_inclusion (of the
    chance that this segmentation is among those drawn) and restored (whether the ids
    decode to the text). A text with fewer segmentations gives fewer rows; NULL and empty
    texts give one without ids.
    """
    # Arrow takes the ids as whole arrays; handed over in pandas, Spark unpacks them number by number
    schema = pa.schema([("doc_id", pa.int64()), ("sample", pa.int32()), ("ids", pa.list_(pa.int32())),
                        ("log_probability", pa.float64()), ("log_inclusion", pa.float64()), ("restored", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model_file, smoothness)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            doc_ids = batch["doc_id"].to_pandas(integer_object_nulls=True).astype("Int64")
            size = np.cumsum([len(t) for t in texts]) // BATCH_CHARS
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(size)) + 1):
                rows = segmented([texts[i] for i in part], doc_ids.iloc[part], vocabulary, samples)
                yield pa.RecordBatch.from_pandas(rows, schema=schema, preserve_index=False)

    return docs.select("doc_id", "text").mapInArrow(run, (
        "doc_id bigint, sample int, ids array<int>, log_probability double, log_inclusion double, restored boolean"))


def segmented(texts: list[str], doc_ids: pd.Series, vocabulary: Vocabulary, samples: int) -> pd.DataFrame:
    """The rows of ``sample_segmentations`` for a batch of texts."""
    row_keys = mixed(doc_ids.fillna(-1).to_numpy().astype(np.int64).view(np.uint64) * MULTIPLIER)
    with np.errstate(over="ignore", divide="ignore"):
        sampler = Sampler(texts, row_keys, vocabulary)
        paths, values = sampler.draw(samples)
    rows = []
    for k, path in enumerate(paths):
        pieces = sampler.lattice.piece[path.edge]
        log = sampler.lattice.log[path.edge]
        for i, text in enumerate(texts):
            a, b = path.begin[i], path.begin[i + 1]
            if a == b and (k or text):
                continue
            ids = spelled_out(pieces[a:b], vocabulary.first_byte)
            probability = float(log[a:b].sum())
            next_value = values[len(paths)][i] if len(values) > len(paths) else -np.inf
            over = probability - next_value
            inclusion = over if over < -30 else float(np.log(-np.expm1(-np.exp(min(over, 700)))))
            rows.append((i, k + 1, ids.astype(np.int32), probability, inclusion, decode(ids, vocabulary) == text))
    rows.sort(key=lambda r: r[:2])
    out = pd.DataFrame(rows, columns=["doc_id", "sample", "ids", "log_probability", "log_inclusion", "restored"])
    return out.assign(doc_id=doc_ids.astype("Int64").to_numpy()[out["doc_id"].to_numpy(dtype=int)])


def sample_segmentations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two distinct segmentations of every text of ``documents``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return sample_segmentations(parquet_table(spark, source_dir, "documents"), model)
