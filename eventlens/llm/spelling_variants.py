"""Groups of spelling variants by permuterm rotations.

A word is closed by a terminator and rotated to every starting point.  Two words that
differ in one replaced character have a rotation each that ends in that character, and
the rotations agree up to it.  Of two words that differ in one inserted character, the
longer has a rotation ending in it whose rest is a whole rotation of the shorter.  Once
all rotations are sorted by what precedes the edited character, neighbours so stand
together, in groups no larger than the alphabet.

Rotations are sorted by a 128-bit hash instead of the text, so a word of any length
makes rows of fixed size.  The hashes of all rotations of a word follow from running sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.shared import stored
from eventlens.llm.words import mix

BASES = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)  # odd, so that they can be divided by
LETTERS = r"[A-Za-zÀ-ÿ]"
LEAST_LENGTH, LEAST_COUNT = 7, 2
DOMINANCE = 10
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ROWS = 1 << 18  # rotations made at a time


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _rotation_hashes(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, cut: np.ndarray, skip: int, base: int) -> np.ndarray:
    """Hashes of what follows position ``cut + skip`` in a word, the terminator and what precedes ``cut``.

    ``starts`` and ``ends`` bound the word of each rotation within ``letters``.
    """
    up, down = _powers(base, len(letters) + 2), _powers(pow(base, -1, 1 << 64), len(letters) + 2)
    values = mix((letters.astype(np.uint64) + np.uint64(1)) * np.uint64(base))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[: len(letters)], dtype=np.uint64)])
    piece = lambda a, b: (sums[b] - sums[a]) * down[a]
    after = ends - cut - skip
    terminator = mix(np.array([base], dtype=np.uint64))[0]
    return mix(piece(cut + skip, ends) + terminator * up[after] + piece(starts, cut) * up[after + 1])


def _rotations(words: pd.DataFrame) -> pd.DataFrame:
    """All rotations of a block of words: (high, low, id, n, kind).

    ``kind`` is 0 for whole rotations.  Rotations that leave their last character out have 2 if
    the character after it is the same one, and 1 otherwise: of a run of equal characters, one
    stands for the loss of any.
    """
    sizes = words["word"].str.len().to_numpy(dtype=np.int64)
    letters = np.frombuffer("".join(words["word"]).encode("utf-32-le"), dtype=np.uint32)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    parts = []
    for skip in (0, 1):
        count = sizes + 1 - skip
        owner = np.repeat(np.arange(len(sizes)), count)
        first = np.concatenate([[0], np.cumsum(count)])[:-1]
        starts, ends = bounds[owner], bounds[owner + 1]
        cut = starts + np.arange(len(owner)) - first[owner]
        high, low = (_rotation_hashes(letters, starts, ends, cut, skip, base).view(np.int64) for base in BASES)
        kind = np.zeros(len(owner), dtype=np.int32)
        if skip:
            following = np.minimum(cut + 1, len(letters) - 1)
            kind = np.where((cut + 1 < ends) & (letters[cut] == letters[following]), 2, 1).astype(np.int32)
        parts.append(pd.DataFrame({
            "high": high, "low": low, "id": words["id"].to_numpy()[owner], "n": words["n"].to_numpy()[owner], "kind": kind,
        }))
    return pd.concat(parts, ignore_index=True)


def _all_rotations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        block = (batch["word"].str.len().cumsum() // _ROWS).to_numpy()
        for _, words in batch.groupby(block, sort=False):
            yield _rotations(words)


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_LENGTH) -> DataFrame:
    """(id, run) for every unbroken run of at least ``least`` letters, with A to Z in lower case.

    Null texts have none.
    """
    runs = F.regexp_extract_all(F.translate(text_col, _UPPER, _LOWER), F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))
    return docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("run"))


def count_words(runs: DataFrame, least: int = LEAST_LENGTH, often: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the runs that have ``least`` characters and occur ``often`` times or more."""
    counts = runs.where(F.length("run") >= least).groupBy(F.col("run").alias("word")).agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= often)


def _group_neighbours() -> Column:
    """For every member of a sorted group of rotations: its id, neighbours in the group and the commonest of them."""
    whole = F.filter("members", lambda m: m["kind"] == 0)
    cut = F.filter("members", lambda m: m["kind"] > 0)
    single = F.filter("members", lambda m: m["kind"] == 1)

    def found(m: Column, others: Column) -> Column:
        others = F.filter(others, lambda o: o["id"] != m["id"])
        return F.struct(m["id"].alias("id"), F.size(others).cast("long").alias("near"), F.get(others, F.lit(0)).alias("best"))

    beside = lambda m: F.when(m["kind"] == 0, single).when(m["kind"] == 1, F.array_sort(F.concat(cut, whole))).otherwise(cut)
    return F.filter(F.transform("members", lambda m: found(m, beside(m))), lambda r: r["near"] > 0)


def near_words(words: DataFrame) -> DataFrame:
    """(id, n_near, best) for the words of (id, word, n) that have a neighbour at one edit.

    ``n_near`` counts all neighbours, and ``best`` is the (id, n) of the commonest; of equally
    common ones it is the first id.
    """
    rotations = words.mapInPandas(_all_rotations, "high long, low long, id long, n long, kind int")
    member = F.struct((-F.col("n")).alias("less"), "id", "kind")
    groups = (
        rotations.groupBy("high", "low").agg(F.array_sort(F.collect_list(member)).alias("members")).where(F.size("members") > 1)
    )
    return (
        groups.select(F.inline(_group_neighbours()))
        .groupBy("id").agg(F.sum("near").alias("n_near"), F.min(F.struct("best.less", "best.id")).alias("best"))
        .select("id", "n_near", F.struct(F.col("best.id").alias("id"), (-F.col("best.less")).alias("n")).alias("best"))
    )


def _last_forms(forms: DataFrame) -> DataFrame:
    """(id, root): where the chain of forms (id, form) that starts at id ends.

    Every turn doubles the steps a row has taken.  A form is at least ``DOMINANCE`` times as
    common as its word, so a chain has fewer than 19 steps.
    """
    roots = stored(forms.select("id", F.col("form").alias("root")), "forms")
    while True:
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"), "next"), "forms")
        if roots.where("next is not null").isEmpty():
            return roots.select("id", "root")
        roots = roots.drop("next")


def group_variants(counts: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Per word of (word, n): word, form, root, n, n_near and form_n.

    Words are near if one inserted, deleted or replaced character turns one into the other.
    ``form`` is the commonest near word (of several, the first in code-point order), if it is
    at least ``dominance`` times as common as the word.  ``root`` is the last form of the chain
    that starts at the word, or the word itself.  ``word`` must be unique; null and empty words
    are left out.
    """
    ordered = counts.where("word <> ''").select("word", "n").repartitionByRange("word").sortWithinPartitions("word")
    # Ids rise with the words, so the smaller id is the first in code-point order.
    words = stored(ordered.withColumn("id", F.monotonically_increasing_id()), "words")
    near = stored(near_words(words), "near")
    known = words.join(near, "id", "left").withColumn("form", F.when(F.col("best.n") >= dominance * F.col("n"), F.col("best.id")))
    forms = known.where("form is not null").select("id", "form")
    named = lambda column, name: words.select(F.col("id").alias(column), F.col("word").alias(name))
    chains = forms.join(_last_forms(forms), "id").join(named("form", "form_word"), "form").join(named("root", "root_word"), "root")
    return known.drop("form").join(chains.select("id", "form_word", "root_word"), "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("form_word").isNotNull(), F.col("best.n")).alias("form_n"),
    )
