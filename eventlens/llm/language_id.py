"""Language identification by a bidirectional gated recurrent network over bytes.

Texts are read as UTF-8 bytes in strips of 128.  In both directions a gated
recurrent layer walks over a strip, and from the two states every byte gets
language probabilities.  A document's probabilities are the mean over all its
bytes.  The network is plain numpy: training by backpropagation through time runs
on a bounded sample of labelled documents, and prediction runs in the tasks that
hold the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.shared import as_struct, bounded_sample
from eventlens.llm.words import text_blocks

STRIP = 128
UNITS = 6
SAMPLE_PER_LANGUAGE = 1_000
SAMPLE_CHARS = 160
STEPS, BATCH, RATE = 240, 256, 0.03
UNDETERMINED = "und"
_STRIPS_AT_ONCE = 1_024


@dataclass
class Direction:
    """One gated recurrent layer: update, reset and candidate rows for bytes and state."""

    bytes: np.ndarray  # (3 * units, 256): what a byte adds to the gates
    state: np.ndarray  # (3 * units, units)

    def run(self, strips: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each column of ``strips`` (time, rows): (time, units, rows)."""
        units = self.state.shape[1]
        gate = slice(0, 2 * units)
        halved = np.ones((3 * units, 1), dtype=np.float32)
        halved[gate] = 0.5  # sigmoid(x) = (1 + tanh(x / 2)) / 2
        of_bytes, of_state = self.bytes * halved, self.state * halved
        to_gates, to_new = of_state[gate], of_state[2 * units :]
        now = np.zeros((units, strips.shape[1]), dtype=np.float32)
        states = np.empty((len(strips), *now.shape), dtype=np.float32)
        given = np.empty((3 * units, strips.shape[1]), dtype=np.float32)
        for t, column in enumerate(strips.astype(np.intp)):
            np.take(of_bytes, column, axis=1, out=given, mode="clip")
            gates, new = given[gate], given[2 * units :]
            gates += to_gates @ now
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update, reset = gates[:units], gates[units:]
            new += to_new @ (reset * now)
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((now, update.copy(), reset.copy(), new.copy()))
            now = np.add(now, update * (new - now), out=states[t])
        return states

    def gradients(self, strips: np.ndarray, kept: list, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both matrices, given those of the states."""
        units = self.state.shape[1]
        to_bytes, to_state = np.zeros_like(self.bytes), np.zeros_like(self.state)
        later = np.zeros_like(above[0])
        for t in range(len(strips) - 1, -1, -1):
            before, update, reset, new = kept[t]
            d = above[t] + later
            d_new = d * update * (1 - new * new)
            d_gated = self.state[2 * units :].T @ d_new
            d_update = d * (new - before) * update * (1 - update)
            d_reset = d_gated * before * reset * (1 - reset)
            d_gates = np.concatenate([d_update, d_reset])
            to_state[: 2 * units] += d_gates @ before.T
            to_state[2 * units :] += d_new @ (reset * before).T
            later = d * (1 - update) + d_gated * reset + self.state[: 2 * units].T @ d_gates
            hot = np.zeros((strips.shape[1], 256), dtype=np.float32)
            hot[np.arange(strips.shape[1]), strips[t]] = 1
            to_bytes += np.concatenate([d_gates, d_new]) @ hot
        return to_bytes, to_state


@dataclass
class ByteTagger:
    """The two directions and the output layer, for the languages in order."""

    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray  # (languages, 2 * units)
    bias: np.ndarray  # (languages, 1)

    @classmethod
    def fresh(cls, languages: list[str], units: int, random: np.random.Generator) -> ByteTagger:
        def weights(rows: int, columns: int) -> np.ndarray:
            return random.normal(0, 0.3, (rows, columns)).astype(np.float32)

        sides = [Direction(weights(3 * units, 256), weights(3 * units, units)) for _ in range(2)]
        bias = np.zeros((len(languages), 1), dtype=np.float32)
        return cls(languages, *sides, weights(len(languages), 2 * units), bias)

    def label(self, strips: np.ndarray, keep: tuple | None = None) -> np.ndarray:
        """Probabilities of every byte: (time, languages, rows)."""
        ahead, back = keep or (None, None)
        states = np.concatenate(
            [self.forward.run(strips, ahead), self.backward.run(strips[::-1], back)[::-1]], axis=1
        )
        scores = np.matmul(self.output, states) + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores if keep is None else (scores, states)

    def parameters(self) -> list[np.ndarray]:
        return [
            self.forward.bytes, self.forward.state, self.backward.bytes, self.backward.state,
            self.output, self.bias,
        ]

    def gradients(self, strips: np.ndarray, target: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Of the cross-entropy of all labelled bytes.  ``weight``: (time, rows)."""
        kept: tuple[list, list] = ([], [])
        scores, states = self.label(strips, kept)
        scores[:, target, np.arange(len(target))] -= 1
        scores *= weight[:, None, :] / weight.sum()
        units = self.forward.state.shape[1]
        to_states = np.matmul(self.output.T, scores)
        return [
            *self.forward.gradients(strips, kept[0], to_states[:, :units]),
            *self.backward.gradients(strips[::-1], kept[1], to_states[::-1, units:]),
            np.einsum("tlr,tur->lu", scores, states, optimize=True),
            scores.sum(axis=(0, 2))[:, None],
        ]


def strips_of(texts: list[str], length: int = STRIP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts in rows of ``length``, the text of each row, and its bytes in use."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    rows = np.array([-(-len(r) // length) for r in raw])
    padded = b"".join(r.ljust(n * length, b" ") for r, n in zip(raw, rows))
    owner = np.repeat(np.arange(len(raw)), rows)
    first = np.repeat(np.cumsum(rows) - rows, rows)
    sizes = np.array([len(r) for r in raw])[owner] - (np.arange(len(owner)) - first) * length
    return np.frombuffer(padded, dtype=np.uint8).reshape(-1, length), owner, np.minimum(sizes, length)


def train(texts: list[str], languages: list[str], units: int = UNITS, seed: int = 7) -> ByteTagger:
    """Fit a tagger to labelled texts by backpropagation through time, with Adam steps."""
    names = sorted(set(languages))
    random = np.random.default_rng(seed)
    model = ByteTagger.fresh(names, units, random)
    length = STRIP // 2
    strips, owner, used = strips_of(texts, length)
    target = np.searchsorted(names, languages)[owner]
    groups = [np.flatnonzero(target == i) for i in range(len(names))]
    groups = [g for g in groups if len(g)]
    means = [np.zeros_like(p) for p in model.parameters()]
    squares = [np.zeros_like(p) for p in model.parameters()]
    for step in range(1, STEPS + 1 if len(names) > 1 else 1):
        rows = np.concatenate([random.choice(g, -(-BATCH // len(groups))) for g in groups])
        weight = (np.arange(length)[:, None] < used[rows]).astype(np.float32)
        rate = RATE * (1 - step / (STEPS + 1))
        found = model.gradients(np.ascontiguousarray(strips[rows].T), target[rows], weight)
        for value, gradient, mean, square in zip(model.parameters(), found, means, squares):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return model


def document_probabilities(model: ByteTagger, texts: list[str]) -> np.ndarray:
    """Mean of the byte probabilities of each text: (texts, languages).  Rows of empty texts are 0."""
    total = np.zeros((len(texts), len(model.languages)))
    strips, owner, used = strips_of(texts)
    for i in range(0, len(strips), _STRIPS_AT_ONCE):
        part = slice(i, i + _STRIPS_AT_ONCE)
        scores = model.label(np.ascontiguousarray(strips[part].T))
        short = np.flatnonzero(used[part] < STRIP)
        for row in short:
            scores[used[part][row] :, :, row] = 0
        np.add.at(total, owner[part], scores.sum(axis=0).T)
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def labelled_sample(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> tuple[list[str], list[str]]:
    """Up to 1,000 passages of 160 characters per language, from documents chosen by
    a hash of their id, each taken at a hashed position."""
    key = F.col(id_col).cast("string")
    room = F.greatest(F.length(text_col) - SAMPLE_CHARS, F.lit(0)) + 1
    start = F.pmod(F.xxhash64(F.xxhash64(key)), room).cast("int") + 1
    passages = docs.where(F.col(text_col).rlike(r"\p{L}") & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), key.alias("key"), F.substring(F.col(text_col), start, F.lit(SAMPLE_CHARS)).alias("text")
    )
    chosen = bounded_sample(passages, "lang", F.struct("key", "text"), SAMPLE_PER_LANGUAGE)
    rows = chosen.orderBy("lang", "place").collect()
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def identify_language(
    docs: DataFrame,
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (mean probability of that language).

    The network learns from ``labelled`` (id, text and language) and sees nothing
    but the text when it predicts.  Texts that are null or hold no letter get
    ``und`` and score 0, and so does every text if no row is labelled.  Existing
    columns named ``lang_pred`` or ``score`` are replaced.
    """
    texts, languages = labelled_sample(labelled, id_col, text_col, lang_col)
    model = docs.sparkSession.sparkContext.broadcast(train(texts, languages) if texts else None)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            every, probabilities = batch.fillna("").tolist(), []
            for block in text_blocks(every):
                probabilities.append(document_probabilities(model.value, every[block]))
            found = np.concatenate(probabilities)
            best = found.argmax(axis=1)
            yield pd.DataFrame({
                "lang_pred": np.array(model.value.languages, dtype=object)[best],
                "score": np.minimum(found[np.arange(len(best)), best], 1.0),
            })

    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    if not texts:
        return docs.drop("lang_pred", "score").select("*", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    guess = F.pandas_udf(predict, "lang_pred string, score double", F.PandasUDFType.SCALAR_ITER)
    guess = guess.asNondeterministic()  # else a filter on the result would run the network a second time
    guessed = docs.select(as_struct(columns).alias("row"), has_letter.alias("has_letter"), guess(text_col).alias("guess"))
    return guessed.select(
        *[F.col("row")[c].alias(c) for c in columns],
        F.when(F.col("has_letter"), F.col("guess")["lang_pred"]).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("guess")["score"]).otherwise(0.0).alias("score"),
    )
