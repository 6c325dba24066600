"""Sampled SentencePiece segmentations without replacement, and decoding.

A text has many segmentations into vocabulary pieces.  Their probabilities come
from a unigram model: pieces are independent, and a piece's probability falls with
its rank in the vocabulary.  For every text the ``k`` segmentations with the
largest Gumbel-perturbed log-probability are returned, which is a sample of ``k``
distinct ones without replacement.

The search is best-first over the lattice.  The total probability of all completions
of a partial segmentation is known exactly from a backward pass, so the largest
perturbed value among them can be drawn without looking at any.

Pieces never cross the start of a word, so the lattice is built once per distinct
word of a block of texts, with numpy.
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.words import mix, text_blocks

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"
_LITERAL_BLANK = 0x110000  # stands for the blank sign where a text itself holds it
_LONGEST = 16
_BLOCK_CHARS = 1 << 20
_OPENED = 16  # nodes whose branches are opened at once
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SLOTS = 1 << 18
_BYTE_COST = 13.0


@dataclass
class PieceModel:
    """Pieces by id, the ids of single bytes, and a hash table of all beginnings of pieces."""

    pieces: list[bytes]
    first_byte: int
    keys: np.ndarray
    values: np.ndarray  # id of the piece, or -1 where only a longer piece begins so
    scores: np.ndarray
    spelling: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None

    @classmethod
    def load(cls, path: str | None = None, sharpness: float = 1.0) -> PieceModel:
        """Read a SentencePiece model file, or the file of the default name in a folder.

        ``path`` defaults to the folder in the environment variable TOKENIZER_DIR.
        A larger ``sharpness`` favors likely segmentations.
        """
        from sentencepiece import SentencePieceProcessor

        path = path or os.environ["TOKENIZER_DIR"]
        if os.path.isdir(path):
            path = os.path.join(path, MODEL_FILE)
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        single = [i for i in range(size) if model.is_byte(i)]
        plain = [
            i for i in range(size)
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
            and len(names[i]) <= _LONGEST and BLANK not in names[i].lstrip(BLANK)
        ]
        rank = np.empty(size)
        rank[sorted(plain, key=lambda i: -model.get_score(i))] = np.arange(len(plain))
        scores = np.full(size, -np.inf)
        scores[plain] = -np.log(rank[plain] + 10)
        scores[plain] -= np.log(np.exp(scores[plain]).sum())
        known: dict[int, int] = {}
        for i in plain:
            hashed = 0
            for n, char in enumerate(names[i], 1):
                hashed = (hashed + ord(char) + 1) * int(_STEP) & (1 << 64) - 1
                hashed ^= hashed >> 29
                known[hashed] = i if n == len(names[i]) else known.get(hashed, -1)
        keys, values = np.zeros(_SLOTS, dtype=np.uint64), np.full(_SLOTS, -1, dtype=np.int32)
        for hashed, value in known.items():
            slot = hashed % _SLOTS
            while keys[slot]:
                slot = (slot + 1) % _SLOTS
            keys[slot], values[slot] = hashed, value
        pieces = [b""] * size
        for i in plain:
            pieces[i] = names[i].replace(BLANK, " ").encode()
        for value, i in enumerate(single):
            pieces[i] = bytes([value])
        return cls(pieces, single[0], keys, values, sharpness * scores)

    def find(self, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether some piece begins so, and the id of the piece that is just that, or -1."""
        slot = (hashed % np.uint64(_SLOTS)).astype(np.int64)
        while True:
            key = self.keys[slot]
            other = (key != hashed) & (key != 0)
            if not other.any():
                return key == hashed, np.where(key == hashed, self.values[slot], -1)
            slot[other] = (slot[other] + 1) % _SLOTS

    def spelled(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of all pieces in a row, and where each piece ends."""
        if self.spelling is None:
            sizes = np.array([len(p) for p in self.pieces])
            self.spelling = np.frombuffer(b"".join(self.pieces), dtype=np.uint8), np.cumsum(sizes) - sizes, sizes
        data, starts, sizes = self.spelling
        size = sizes[ids]
        ends = np.cumsum(size)
        at = np.repeat(starts[ids] - ends + size, size)
        at += np.arange(len(at))
        return data[at].tobytes(), ends

    def decode(self, ids: np.ndarray) -> str:
        """The text of some piece ids; it undoes the encoding exactly."""
        return self.spelled(np.asarray(ids))[0][1:].decode("utf-8", "replace")


def _characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each after a blank sign, and where each text starts."""
    joined = "".join([" " + t for t in texts])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
    codes = np.where(codes == ord(BLANK), _LITERAL_BLANK, np.where(codes == 32, ord(BLANK), codes))
    return codes, np.cumsum([0] + [len(t) + 1 for t in texts])


class Lattice:
    """Segmentations of the distinct words of some texts.

    A node is a character where a piece may begin.  Nodes are numbered by their
    distance from the end of their word, so that what follows a node comes before it.
    The edges of node ``i``, longest piece first, are ``first_edge[i]`` up to
    ``first_edge[i + 1]``.  ``chance`` is an edge's log-probability given its node.
    """

    def __init__(self, texts: list[str], model: PieceModel) -> None:
        codes, texts_at = _characters(texts)
        blank = codes == ord(BLANK)
        starts = blank.copy()
        starts[1:] &= ~blank[:-1]
        starts[texts_at[:-1]] = True
        begin = np.flatnonzero(starts)
        size = np.diff(np.append(begin, len(codes)))
        self.first_word = np.searchsorted(begin, texts_at)
        # Equal words get equal hashes: a sum of mixed (position, character) numbers.
        place = np.arange(len(codes)) - np.repeat(begin, size)
        mixed = mix((codes + (place << 21)).astype(np.uint64) * _STEP)
        _, first, word = np.unique(np.add.reduceat(mixed, begin), return_index=True, return_inverse=True)
        begin, size = begin[first], size[first]
        ends = np.cumsum(size)
        codes = codes[np.repeat(begin - ends + size, size) + np.arange(ends[-1])]
        left = np.repeat(ends, size) - np.arange(ends[-1])
        order = np.argsort(left.astype(np.uint16) if size.max() < 1 << 16 else left, kind="stable")
        number = np.empty(len(order) + 1, dtype=np.int32)
        number[order] = np.arange(len(order))
        self.codes = codes[order]
        self.start = number[ends - size][word]  # the first node of every word in the texts
        self._edges(codes, left, number, model)
        self._chances(np.searchsorted(left[order], np.arange(1, size.max() + 2)))

    def _edges(self, codes: np.ndarray, left: np.ndarray, number: np.ndarray, model: PieceModel) -> None:
        at, hashed, found = np.arange(len(codes)), np.zeros(len(codes), dtype=np.uint64), []
        for n in range(_LONGEST):
            if n:
                inside = left[at] > n
                at, hashed = at[inside], hashed[inside]
            hashed = (hashed + (codes[at + n] + 1).astype(np.uint64)) * _STEP
            hashed ^= hashed >> np.uint64(29)
            begins, piece = model.find(hashed)
            whole = piece >= 0
            if n == 0:  # a character without a piece is spelled in bytes
                bare = ~whole
                whole = np.ones(len(codes), dtype=bool)
            found.append((at[whole], piece[whole]))
            at, hashed = at[begins], hashed[begins]
        count = np.zeros(len(codes), dtype=np.int32)
        for whole, _ in found:
            count[number[whole]] += 1
        self.first_edge = np.concatenate([[0], np.cumsum(count)])
        free, total = self.first_edge[:-1].copy(), self.first_edge[-1]
        self.ids, self.to = np.empty(total, dtype=np.int32), np.empty(total, dtype=np.int32)
        for n in range(_LONGEST - 1, -1, -1):
            whole, piece = found[n]
            node = number[whole]
            edge = free[node]
            free[node] += 1
            self.ids[edge] = piece
            self.to[edge] = np.where(left[whole] == n + 1, -1, number[whole + n + 1])
        self.node = np.repeat(np.arange(len(codes), dtype=np.int32), count)
        self.chance = model.scores[self.ids]
        bare = np.flatnonzero(self.ids < 0)
        code = self.codes[self.node[bare]]
        width = 1 + (code > 0x7F).astype(int) + (code > 0x7FF) + ((code > 0xFFFF) & (code != _LITERAL_BLANK))
        self.chance[bare] = -_BYTE_COST * width

    def _chances(self, levels: np.ndarray) -> None:
        """Backward pass: weigh every edge by all completions behind it."""
        behind = np.zeros(len(self.codes) + 1)  # the last entry, -1, is the end of a word
        for a, b in zip(levels, levels[1:]):
            if a == b:
                continue
            edges = slice(self.first_edge[a], self.first_edge[b])
            total = self.chance[edges] + behind[self.to[edges]]
            first, node = self.first_edge[a:b] - edges.start, self.node[edges] - a
            most = np.maximum.reduceat(total, first)
            most += np.log(np.add.reduceat(np.exp(total - most[node]), first))
            behind[a:b] = most
            self.chance[edges] = total - most[node]
        below = np.cumsum(np.exp(self.chance))
        before = np.concatenate([[0.0], below])[self.first_edge[:-1]]
        self.below = (below - before[self.node]).astype(np.float32)
        self.below[self.first_edge[1:] - 1] = 2  # the last edge takes what is left

    def draw(self, seeds: np.ndarray, turn: int, model: PieceModel) -> Draw:
        """One random segmentation of every text; it depends on the text's seed and ``turn`` only."""
        words = np.diff(self.first_word)
        place = np.arange(len(self.start)) - np.repeat(self.first_word[:-1], words)
        base = mix(np.repeat(seeds, words) + (place.astype(np.uint64) << np.uint64(8)) + np.uint64(turn + 1))
        who, at = np.arange(len(self.start)), self.start
        steps, count = [], np.zeros(len(self.start), dtype=np.int64)
        while len(who):
            base = base + _STEP
            edge, chance = self.first_edge[at], _uniform(base)
            on = np.flatnonzero(self.below[edge] <= chance)
            while len(on):
                edge[on] += 1
                on = on[self.below[edge[on]] <= chance[on]]
            steps.append((who, edge))
            count[who] += 1
            at = self.to[edge]
            more = at >= 0
            who, at, base = who[more], at[more], base[more]
        first = np.concatenate([[0], np.cumsum(count)])
        path = np.empty(first[-1], dtype=np.int64)
        for i, (who, edge) in enumerate(steps):
            path[first[who] + i] = edge
        ids, spread = self.piece_ids(path, model)
        return Draw(path, first, np.cumsum(np.concatenate([[0.0], self.chance[path]])), ids, spread)

    def finish(self, edge: int, random: np.random.Generator) -> list[int]:
        """A given edge and random ones after it, to the end of its word."""
        edges = [edge]
        while (at := self.to[edge]) >= 0:
            edge, chance = self.first_edge[at], np.float32(random.random())
            while self.below[edge] <= chance:
                edge += 1
            edges.append(edge)
        return edges

    def piece_ids(self, path: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the edges' pieces, and where each edge's ids start (several if spelled in bytes)."""
        ids = self.ids[path]
        bare = np.flatnonzero(ids < 0)
        if not len(bare):
            return ids, np.arange(len(ids) + 1)
        codes = self.codes[self.node[path[bare]]]
        raw = [(BLANK if c == _LITERAL_BLANK else chr(c)).encode("utf-8", "surrogatepass") for c in codes.tolist()]
        size = np.ones(len(ids), dtype=np.int64)
        size[bare] = [len(r) for r in raw]
        spread = np.concatenate([[0], np.cumsum(size)])
        out = np.repeat(ids, size)
        out[out < 0] = np.frombuffer(b"".join(raw), dtype=np.uint8).astype(np.int32) + model.first_byte
        return out, spread


@dataclass
class Draw:
    """A segmentation of every text of a block: an edge per piece."""

    path: np.ndarray
    first: np.ndarray  # the first piece of each word
    chances: np.ndarray  # running sum of the pieces' log-probabilities
    ids: np.ndarray
    spread: np.ndarray  # the first id of each piece


def _uniform(state: np.ndarray) -> np.ndarray:
    return ((mix(state) >> np.uint64(40)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-24)


@dataclass
class Segmentation:
    ids: np.ndarray
    log_probability: float
    perturbed: float


def _without(whole: float, part: float) -> float:
    """log(exp(whole) - exp(part)), or minus infinity where nothing is left."""
    return whole + math.log(-math.expm1(part - whole)) if part < whole - 1e-12 else -math.inf


def _search(lattice: Lattice, text: int, seed: int, draws: list[Draw], model: PieceModel) -> tuple[list, float]:
    """The best ``len(draws)`` segmentations of a text, and the perturbed value that the next one has.

    The heap holds sets of segmentations with the largest perturbed value in each.  A
    *branch* is all that begin with given pieces.  Its best one is a random draw, and
    what is left of it goes back as a *rest*: all that leave the drawn one at some
    later node.  A rest is split into the branches beside the next few nodes and the
    rest behind them.
    """
    random = np.random.default_rng(seed)
    first, last = lattice.first_word[text], lattice.first_word[text + 1]
    found: list[Segmentation] = []
    heap: list = [(-random.gumbel(), 0, (np.empty(0, dtype=np.int64), None, first - 1))]
    entries = 1

    def below(share: float, limit: float) -> float:
        """A Gumbel variable of location ``share``, given that it is under ``limit``."""
        return share - math.log(math.exp(min(share - limit, 700.0)) - math.log(random.random()))

    while heap:
        best, _, (path, edge, word) = heapq.heappop(heap)
        if len(found) == len(draws):
            return found, -best
        if isinstance(edge, tuple):  # a rest: (node count before it, their log-probability, the whole's)
            drawn, start = draws[word], edge[3]
            at, reach, whole = edge[:3]
            part = path[at : at + _OPENED]
            if len(part) < _OPENED:
                begin = start + max(0, at - len(path))
                part = np.concatenate([part, drawn.path[begin : min(begin + _OPENED - len(part), drawn.first[last])]])
            taken = lattice.chance[part]
            node = lattice.node[part]
            size = lattice.first_edge[node + 1] - lattice.first_edge[node]
            ends = np.cumsum(size)
            beside = np.repeat(lattice.first_edge[node] - ends + size, size) + np.arange(ends[-1])
            step = np.repeat(np.arange(len(part)), size)
            share = lattice.chance[beside] + (reach + np.cumsum(taken) - taken)[step]
            share[beside == part[step]] = -np.inf
            reach += float(taken.sum())
            after = _without(reach, whole) if at + len(part) < len(path) + drawn.first[last] - start else -math.inf
            share = np.append(share, after)
            if share.max() == -np.inf:
                continue
            winner = int(np.argmax(share + random.gumbel(size=len(share))))
            with np.errstate(over="ignore"):
                value = share - np.log(np.exp(share + best) - np.log(random.random(len(share))))
            value[winner] = -best
            for i in np.argsort(-value)[: len(draws) + 1 - len(found)]:
                if value[i] == -np.inf:
                    break
                if i == len(beside):
                    entry = (path, (at + len(part), reach, whole, start), word)
                else:
                    there = at + int(step[i])
                    begin = start + max(0, there - len(path))
                    before = np.concatenate([path[:there], drawn.path[start:begin]])
                    own = first + int((lattice.to[before] < 0).sum())
                    entry = (before, int(beside[i]), own)
                heapq.heappush(heap, (-float(value[i]), entries, entry))
                entries += 1
            continue
        turn = len(found)
        drawn, fixed = draws[turn], len(path)
        if edge is not None:
            path, fixed = np.concatenate([path, lattice.finish(edge, random)]), fixed + 1
        start, end = drawn.first[word + 1], drawn.first[last]
        chances = lattice.chance[path]
        total = float(chances.sum() + drawn.chances[end] - drawn.chances[start])
        ids = drawn.ids[drawn.spread[start] : drawn.spread[end]]
        if len(path):
            ids = np.concatenate([lattice.piece_ids(path, model)[0], ids])
        found.append(Segmentation(ids, total, -best))
        reach = float(chances[:fixed].sum())
        rest = _without(reach, total)
        if rest > -math.inf:
            heapq.heappush(heap, (-below(rest, -best), entries, (path, (fixed, reach, total, start), turn)))
            entries += 1
    return found, -math.inf


def sample_segmentations(
    docs: DataFrame, k: int = 2, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Up to ``k`` distinct sampled segmentations per row: the id, ``sample``, ``pieces``, and scores.

    ``sample`` counts from 1 by falling ``perturbed`` value.  ``log_inclusion`` is the
    log of the probability that the segmentation is in a sample with this threshold;
    weighing by its inverse gives unbiased sums.  ``round_trip`` tells whether the
    pieces decode to the text.  Texts with fewer segmentations give fewer rows.  An
    empty text has the one blank piece that every text begins with; null texts give
    no row.  Draws are seeded by the id, so rows that share an id and a text get the
    same samples.
    """
    model = docs.sparkSession.sparkContext.broadcast(PieceModel.load(model_path))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            every, seeds, ids = batch["text"].tolist(), batch["seed"].to_numpy(), batch[id_col]
            for block in text_blocks(every, _BLOCK_CHARS):
                yield _encoded(every[block], seeds[block], ids.iloc[block], k, model.value).rename(
                    columns={"id": id_col}
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return (
        docs.where(F.col(text_col).isNotNull())
        .select(F.col(id_col), F.col(text_col).alias("text"), F.xxhash64(F.lit("pieces"), F.col(id_col)).alias("seed"))
        .mapInPandas(
            encode,
            f"`{id_col}` {kind}, sample int, pieces array<int>, log_probability double, perturbed double,"
            " log_inclusion double, round_trip boolean",
        )
    )


def _encoded(texts: list[str], seeds: np.ndarray, ids: pd.Series, k: int, model: PieceModel) -> pd.DataFrame:
    lattice, rows = Lattice(texts, model), []
    seeds = seeds.astype(np.int64).view(np.uint64)
    draws = [lattice.draw(seeds, turn, model) for turn in range(k)]
    for i, own in enumerate(ids):
        found, bar = _search(lattice, i, int(seeds[i]), draws, model)
        for sample, s in enumerate(found, 1):
            # log(1 - exp(-exp(x))), which is x itself where x is very small
            x = s.log_probability - bar
            inclusion = x if x < -30 else math.log(-math.expm1(-math.exp(min(x, 30.0))))
            rows.append((own, i, sample, s.ids, s.log_probability, s.perturbed, inclusion))
    out = pd.DataFrame(rows, columns=[
        "id", "text", "sample", "pieces", "log_probability", "perturbed", "log_inclusion",
    ])
    data, ends = model.spelled(np.concatenate(out["pieces"].to_list()))
    cuts = [0, *ends[np.cumsum([len(p) for p in out["pieces"]]) - 1].tolist()]
    raw = [t.encode() for t in texts]
    same = [data[a + 1 : b] == raw[i] for a, b, i in zip(cuts, cuts[1:], out.pop("text"))]
    return out.assign(round_trip=same)
