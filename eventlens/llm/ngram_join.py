"""Exact Jaccard join of documents on their word n-grams.

Which documents share how many n-grams is the product of the document by n-gram
incidence matrix with its transpose.  Two bounds that follow from the set sizes
keep that product small.

*Candidate columns.*  If two sets have a similarity of ``p`` percent or more, they share
at least ``p`` percent of the n-grams of either.  With the n-grams of all documents in one
order, each of the two sets then has one of the shared ones among its first
``(100 - p)`` percent and one.  Any order will do.  Here the block of n-grams with the
smallest hashes comes first, sorted from rare to common, so that most documents begin with
n-grams that no other document has and need no comparison at all.  Only the n-grams of that
block are counted.  The others follow by hash; only sets with few n-grams in the block need them.

*Block products.*  Documents that have one of their first n-grams in common, directly or
over others, form a group.  Overlap counts within a group accumulate over slices of its
n-gram columns as products of small dense matrices, pairs below the size bound are
discarded, and each task returns a spanning forest of the links that it found.
Larger groups are cut, and each pair of cuts is a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.components import connected_components
from eventlens.llm.shared import stored
from eventlens.llm.words import mix, text_blocks, word_hashes

TASK_DOCS, TASK_GRAMS = 1_000, 500_000
_COLUMNS = 2_048
SPARE = 2  # how many times as many n-grams are counted as a set must compare


def shingle_sets(texts: list[str | None], n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the runs of ``n`` words of each text.

    A text of fewer words has one run of them all; one without words has none.
    """
    hashes, starts = word_hashes(texts)
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    count = max(0, len(hashes) - n + 1)
    runs = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        runs += hashes[i : i + count] * factors[i]
    runs = mix(runs)
    sets = []
    for a, b in zip(starts, starts[1:]):
        if b - a >= n:
            ordered = np.sort(runs[a : b - n + 1])
            sets.append(ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])])
        elif b > a:
            short = np.sum(hashes[a:b] * factors[: b - a], dtype=np.uint64) + np.uint64(b - a)
            sets.append(mix(np.array([short], dtype=np.uint64)))
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    return sets


def _forest(ids: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """One edge per document that links to a smaller one, enough to connect all that are."""
    label = np.arange(len(ids))
    np.fill_diagonal(linked, True)
    edges = []
    left, right = np.nonzero(np.triu(linked, 1))
    while True:
        a, b = label[left], label[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        if not len(left):
            return edges
        low, high = np.minimum(a, b), np.maximum(a, b)
        _, once = np.unique(high, return_index=True)
        edges += zip(ids[left[once]], ids[right[once]])
        to = np.arange(len(ids))
        to[high[once]] = low[once]
        while (to[to] != to).any():
            to = to[to]
        label = to[label]


def links_within(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among some documents."""
    sizes = np.array([len(s) for s in sets])
    grams, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(grams, kind="stable")
    grams, row = grams[order], row[order]
    column = np.cumsum(np.concatenate([[0], grams[1:] != grams[:-1]]).astype(np.int64))
    shared = np.bincount(column)[column] > 1
    row, column = row[shared], column[shared]
    overlap = np.zeros((len(sets), len(sets)), dtype=np.float32)
    if len(column):
        column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]]).astype(np.int64))
        edges = np.searchsorted(column, np.arange(0, column[-1] + _COLUMNS + 1, _COLUMNS))
        for i, (a, b) in enumerate(zip(edges, edges[1:])):
            if b > a:
                part = np.zeros((len(sets), column[b - 1] - i * _COLUMNS + 1), dtype=np.float32)
                part[row[a:b], column[a:b] - i * _COLUMNS] = 1
                overlap += part @ part.T
    both = overlap.astype(np.int64)
    return _forest(ids, 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both))


def gram_sets(texts: DataFrame, n: int, chosen: Callable[[np.ndarray], np.ndarray] = lambda grams: grams) -> DataFrame:
    """``texts`` with ``text`` replaced by ``whole``, ``size`` and ``grams``.

    These are a hash of the whole set, its size, and what ``chosen`` takes of its sorted n-grams.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column("text").to_pylist()
            others = batch.drop_columns(["text"])
            for part in text_blocks(every):
                sets = shingle_sets(every[part], n)
                whole = np.array([np.sum(mix(s), dtype=np.uint64) for s in sets]).view(np.int64)
                size = np.array([len(s) for s in sets], dtype=np.int32)
                sets = [chosen(s) for s in sets]
                ends = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
                grams = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))
                rest = others.slice(part.start, len(sets))
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, pa.array(whole), pa.array(size), grams], [*rest.schema.names, "whole", "size", "grams"]
                )

    schema = texts.drop("text").schema.add("whole", "long").add("size", "integer").add("grams", T.ArrayType(T.LongType()))
    return texts.mapInArrow(hashed, schema)


def candidate_groups(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """(whole, group) for the sets that may link: links never leave a group."""
    counted = np.uint64(min(1, SPARE * (100 - percent) / 100) * (2**64 - 2**11))

    def leading(grams: np.ndarray) -> np.ndarray:
        return grams[: max(np.searchsorted(grams, counted), len(grams) * (100 - percent) // 100 + 1)]

    sets = gram_sets(texts.select("text"), n, leading)
    beyond = F.size("grams") - F.floor(F.col("size") * (100 - percent) / 100).cast("int") - 1
    grams = sets.select("whole", beyond.alias("beyond"), F.explode("grams").alias("gram"))
    counts = grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    row = Window.partitionBy("whole")
    # N-grams that no other set has come first, so the ones not to compare are the last of those shared.
    first = stored(
        grams.join(counts, "gram")
        .withColumn("rank", F.dense_rank().over(row.orderBy("n", "gram")))
        .withColumn("shared", F.max("rank").over(row))
        .where("rank <= shared - beyond")
        .select("whole", "gram"),
        "first-grams",
    )
    leaders = first.groupBy("gram").agg(F.min("whole").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(first.join(leaders, "gram").select(F.col("whole").alias("a"), "b"))
    return groups.select(F.col("node").alias("whole"), F.col("component").alias("group"))


def ngram_components(
    docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document id: ``n_shingles`` and ``component_id``.

    Two documents link when the Jaccard similarity of their sets of ``n``-word runs
    is ``percent`` or more.  ``component_id`` is the smallest id that can be reached
    over links.  A null or blank text has no run and links with nothing.  Rows
    without an id are left out; rows that share an id are joined to one component,
    and the id keeps the largest set size.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text")).where(
        "doc is not null"
    )
    rows = stored(gram_sets(texts, n, lambda grams: grams[:0]).select("doc", "whole", "size"), "set-sizes")
    per_doc = rows.groupBy("doc").agg(F.max("size").cast("long").alias("n_shingles"))
    # One document stands for all with the same set; the rest need no comparison.
    heads = stored(
        rows.where("size > 0").groupBy("whole").agg(F.min("doc").alias("doc"), F.first("size").alias("size")), "heads"
    )
    same = rows.where("size > 0").join(heads.select("whole", F.col("doc").alias("b")), "whole").select(F.col("doc").alias("a"), "b")
    different = texts.join(heads.select("doc"), "doc", "left_semi")
    alone = candidate_groups(different, n, percent).join(heads, "whole")
    sizes = stored(
        alone.groupBy("group")
        .agg(F.count("*").alias("members"), F.sum("size").alias("grams"))
        .where("members > 1")
        .select("group", "grams", F.ceil(F.greatest(F.col("members") / TASK_DOCS, F.col("grams") / TASK_GRAMS)).cast("int").alias("cuts")),
        "groups",
    )
    tasks = 1 + (sizes.agg(F.sum("grams")).first()[0] or 0) // TASK_GRAMS
    members = (
        alone.join(sizes.drop("grams"), "group")
        .withColumn("cut", F.pmod(F.xxhash64("doc"), F.col("cuts")).cast("int"))
        # Small groups share a task; a large one has a task for each pair of its cuts.
        .withColumn("task", F.when(F.col("cuts") == 1, F.pmod(F.xxhash64("group"), F.lit(tasks))).otherwise(F.col("group")))
        .select("doc", "group", "cuts", "cut", "task")
        .distinct()
    )

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        edges = []
        for _, group in rows.groupby("group"):
            edges += links_within(group["doc"].to_numpy(), group["grams"].tolist(), percent)
        return pd.DataFrame(edges, columns=["a", "b"], dtype="int64")

    other = F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))
    links = (
        gram_sets(texts.join(members, "doc"), n)
        .select("*", other.alias("other"))
        .where("cuts = 1 or cut <> other")
        .groupBy("cuts", "task", F.least("cut", "other").alias("low"), F.greatest("cut", "other").alias("high"))
        .applyInPandas(compared, "a long, b long")
    )
    components = connected_components(links.union(same))
    return per_doc.join(components.withColumnRenamed("node", "doc"), "doc", "left").select(
        F.col("doc").alias(id_col), "n_shingles", F.coalesce("component", "doc").alias("component_id")
    )
