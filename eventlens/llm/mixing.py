"""Sampling rates that bring a corpus to a target mix of domains.

Documents belong to domains in part.  A classifier, fitted to a bounded sample of
a labelled table, gives every document a probability for each domain.  The
expected tokens of a domain are the sum of ``rate * tokens * probability`` over all
documents.  Projected-gradient least squares finds rates of zero or more whose
totals match the targets.

The gradient with respect to one document's rate depends on the document only
through its own probabilities.  A step is therefore one short vector for the whole
corpus, and a document's rate follows from the list of steps.  Each iteration is
one aggregation over the stored probabilities and moves a few numbers.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.shared import as_struct, bounded_sample, stored
from eventlens.llm.words import text_blocks, word_hashes

BUCKETS = 1 << 16
SAMPLE_PER_DOMAIN = 2_000
STEPS, RATE, SHRINK = 150, 0.3, 1e-6
ITERATIONS, TOLERANCE = 40, 1e-4


def word_buckets(texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct word hashes of each text modulo the number of buckets, and word counts."""
    hashes, starts = word_hashes(texts)
    buckets = (hashes % np.uint64(BUCKETS)).astype(np.int32)
    return [np.unique(buckets[a:b]) for a, b in zip(starts, starts[1:])], np.diff(starts)


@dataclass
class DomainModel:
    """Softmax regression on the words of a text, each text scaled to unit length."""

    domains: list[str]
    weights: np.ndarray  # (domains, buckets)
    bias: np.ndarray

    def posteriors(self, buckets: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(b) for b in buckets])
        scores = np.tile(self.bias, (len(buckets), 1))
        full = np.flatnonzero(sizes)
        if len(full):
            at = np.cumsum(sizes[full]) - sizes[full]
            sums = np.add.reduceat(self.weights[:, np.concatenate(buckets)], at, axis=1)
            scores[full] += (sums / np.sqrt(sizes[full])).T
        scores = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
        return scores / scores.sum(axis=1, keepdims=True)


def fit_domains(buckets: list[np.ndarray], labels: list[str], shares: dict[str, float]) -> DomainModel:
    """Fit to labelled texts; ``shares`` are the domains' true shares of the labelled rows."""
    domains = sorted(shares)
    target = np.searchsorted(domains, labels)
    counts = np.maximum(np.bincount(target, minlength=len(domains)), 1)
    weight = np.array([shares[d] for d in domains])[target] / counts[target]
    model = DomainModel(domains, np.zeros((len(domains), BUCKETS)), np.zeros(len(domains)))
    sizes = np.array([len(b) for b in buckets])
    words, row = np.concatenate(buckets), np.repeat(np.arange(len(buckets)), sizes)
    scale = 1 / np.sqrt(np.maximum(sizes, 1))[row]
    squares, bias_squares = np.full_like(model.weights, 1e-12), np.full(len(domains), 1e-12)
    for _ in range(STEPS):
        error = model.posteriors(buckets)
        error[np.arange(len(target)), target] -= 1
        error *= weight[:, None]
        slope = np.stack([np.bincount(words, e[row] * scale, BUCKETS) for e in error.T])
        slope += SHRINK * model.weights
        squares += slope**2
        bias_squares += error.sum(axis=0) ** 2
        model.weights -= RATE * slope / np.sqrt(squares)
        model.bias -= RATE * error.sum(axis=0) / np.sqrt(bias_squares)
    return model


def domain_posteriors(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, list[str]]:
    """``docs`` with ``tokens`` (words) and ``shares`` (a probability per domain), and the domains.

    ``labels`` has the id and ``domain``.  Up to 2,000 documents of each domain, by
    a hash of their id, train the classifier; null ids or domains do not count.
    Null and empty texts have no tokens and the domains' overall shares.  If no row is
    labelled there are no domains, and ``shares`` are empty.
    """
    labels = labels.select(F.col(id_col).alias("_id"), "domain").dropna()
    counts = {r["domain"]: r["count"] for r in labels.groupBy("domain").count().collect()}
    chosen = bounded_sample(labels, "domain", F.col("_id"), SAMPLE_PER_DOMAIN, counts)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            every = batch["text"].tolist()
            found = [b.tobytes() for block in text_blocks(every) for b in word_buckets(every[block])[0]]
            yield pd.DataFrame({"domain": batch["domain"], "words": found})

    # The sample is bounded by its definition, so it may be broadcast and collected.
    sample = (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "_id")
        .select("domain", "text")
        .mapInPandas(features, "domain string, words binary")
        .collect()
    )
    sample.sort(key=lambda r: (r["domain"], bytes(r["words"])))
    total = sum(counts.values())
    model = fit_domains(
        [np.frombuffer(r["words"], dtype=np.int32) for r in sample] or [np.zeros(0, np.int32)],
        [r["domain"] for r in sample] or [min(counts)],
        {d: n / total for d, n in counts.items()},
    ) if counts else DomainModel([], np.zeros((0, BUCKETS)), np.zeros(0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            every, tokens, shares = batch.tolist(), [], []
            for block in text_blocks(every):
                buckets, count = word_buckets(every[block])
                tokens.append(count)
                shares += list(shared.value.posteriors(buckets))
            yield pd.DataFrame({"tokens": np.concatenate(tokens), "shares": shares})

    guess = F.pandas_udf(predict, "tokens long, shares array<double>", F.PandasUDFType.SCALAR_ITER)
    columns = [c for c in docs.columns if c not in ("tokens", "shares")]
    marked = docs.select(as_struct(columns).alias("row"), guess(text_col).alias("guess")).select(
        *[F.col("row")[c].alias(c) for c in columns], F.col("guess")["tokens"].alias("tokens"), F.col("guess")["shares"].alias("shares")
    )
    return marked, model.domains


def _rate(steps: list[np.ndarray], kept: Column | None = None) -> Column:
    """A document's rate after some steps: from 1, each moves it against its shares and stops at 0.

    With ``kept``, rates stop at 1: from above where it holds, from below elsewhere.
    """
    rate = F.lit(1.0)
    if not steps:
        return rate
    moves = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])
    along = lambda step: F.aggregate(
        F.zip_with("shares", step, lambda p, s: p * s), F.lit(0.0), lambda a, x: a + x
    )
    least, most = F.lit(0.0), F.lit(float("inf"))
    if kept is not None:
        least, most = F.when(kept, 1.0).otherwise(least), F.when(kept, most).otherwise(1.0)
    return F.aggregate(moves, rate, lambda r, step: F.least(most, F.greatest(least, r - along(step))))


def target_rates(
    marked: DataFrame, domains: list[str], weights: dict[str, float], keep: str | None = None
) -> DataFrame:
    """``marked`` (``tokens``, ``shares``) with ``rate``, how often each document is to be taken.

    ``weights`` are the domains' target shares; they are scaled to sum to 1, and the
    mix has as many tokens as the corpus.  Domains without a weight get 0.  Where no
    rates can reach the targets, the nearest totals result, with a warning.  If none of the
    domains has a weight, every rate is 1.  Documents that most
    probably belong to the domain ``keep`` get 1 or more, and with it all others 1 or
    less.  ``marked`` is read once per iteration, so it should be a stored table.
    """
    n = len(domains)
    share = lambda i: F.get("shares", F.lit(i))
    kept = share(domains.index(keep)) == F.array_max("shares") if keep in domains else None
    sums = marked.agg(
        F.sum("tokens"), *[F.sum(F.col("tokens") * share(i) * share(j)) for i in range(n) for j in range(n)]
    ).first()
    total = float(sums[0] or 0)
    if total == 0 or not any(weights.get(d) for d in domains):
        return marked.withColumn("rate", F.lit(1.0))
    scale = np.linalg.pinv(np.array(sums[1:], dtype=float).reshape(n, n) / total)
    wanted = np.array([weights.get(d, 0.0) for d in domains], dtype=float)
    wanted /= wanted.sum()
    steps: list[np.ndarray] = []
    for _ in range(ITERATIONS):
        expected = marked.select(_rate(steps, kept).alias("rate"), "tokens", "shares").agg(
            *[F.sum(F.col("rate") * F.col("tokens") * share(i)) for i in range(n)]
        )
        missed = np.array(expected.first(), dtype=float) / total - wanted
        if np.abs(missed).max() < TOLERANCE:
            break
        steps.append(scale @ missed)
    else:
        warnings.warn(f"the mix misses its targets by {np.abs(missed).max():.4f} of all tokens")
    return marked.withColumn("rate", _rate(steps, kept))


def mix_domains(
    docs: DataFrame, labels: DataFrame, weights: dict[str, float], carry: list[str], text_col: str = "text",
    keep: str | None = None,
) -> tuple[DataFrame, list[str]]:
    """The columns ``carry`` of every document with ``tokens``, ``shares`` and ``rate``, and
    the domains that ``shares`` follow.  The id column is ``doc_id``; for ``keep`` see
    ``target_rates``."""
    marked, domains = domain_posteriors(docs, labels, text_col=text_col)
    carried = [c for c in carry if c not in ("tokens", "shares", "rate")]
    table = stored(marked.select(*carried, "tokens", "shares"), "posteriors")
    return target_rates(table, domains, weights, keep), domains


def copies(rate: Column, id_col: str = "doc_id") -> Column:
    """A whole number of copies with expectation ``rate``, drawn from a hash of the id."""
    draw = F.pmod(F.xxhash64(F.lit("copies"), F.col(id_col)), F.lit(1 << 30)) / float(1 << 30)
    return F.floor(rate + draw).cast("int")
