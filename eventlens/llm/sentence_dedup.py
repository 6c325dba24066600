"""Removal of passages that repeat across documents, found by sentence spans.

A text is cut into sentences, which end at ``.``, ``!``, ``?`` or a line end.  One of
more than 12 words is cut further, at words that its content sets, so that equal
passages get equal cuts wherever they start.  Every run of three consecutive
sentences is hashed, the hashes are joined over the whole corpus, and each sentence
that lies in a run seen before is removed.  A passage of 50 words or more holds at
least one full run, even where punctuation is missing, but for very rare word orders.
"""

from __future__ import annotations

import re
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.shared import later_repeats, stored
from eventlens.llm.words import UNSPACED

SPAN = 3
LONG = 12  # words
_BLANKS = " \t\n\r\f\v"
_end = re.compile(r"(?:(?<=[.!?])\s|[\n\r\f\v])\s*", re.ASCII).finditer
# Words with the blanks after them.  Where a script or a long run has no blanks, each character is one.
_words = re.compile(
    rf"(?:[{UNSPACED}]|(?:(?<=\S{{32}})|(?=\S{{32}}))\S|[^\s{UNSPACED}]+)\s*", re.ASCII
).findall


def _cut_by_content(sentence: str) -> list[str]:
    """Pieces of a long sentence; a short one stays whole.

    A piece ends after a word whose hash, taken with the next word, is the least among
    its neighbours: two on either side, or four for single characters.
    """
    words = _words(sentence)
    if len(words) <= LONG:
        return [sentence]
    plain = [word.rstrip(_BLANKS).lower() for word in words]
    hashes = [crc32((a + b).encode()) for a, b in zip(plain, plain[1:])]
    near = zip(hashes, hashes[1:], hashes[2:], hashes[3:], hashes[4:])
    ends = [
        i + 1
        for i, (a, b, own, c, d) in enumerate(near, 2)
        if own <= a and own <= b and own <= c and own <= d
        and (len(plain[i]) > 1 or own == min(hashes[max(i - 4, 0) : i + 5]))
    ]
    return ["".join(words[a:b]) for a, b in zip([0, *ends], [*ends, len(words)])]


def split_sentences(text: str) -> list[str]:
    """The sentences of a text; joined without separator they give the text again.
    A text of blanks has none."""
    first = at = len(text) - len(text.lstrip(_BLANKS))
    found = []
    for end in [m.end() for m in _end(text, first)] + [len(text)]:
        if end > at:
            found += _cut_by_content(text[at:end])
            at = end
    if found:
        found[0] = text[:first] + found[0]
    return found


@F.pandas_udf(T.ArrayType(T.StringType()))
def sentences(texts: pd.Series) -> pd.Series:
    """The sentences of each text; null for null."""
    return texts.map(lambda t: None if t is None else split_sentences(t))


def remove_repeated_sentences(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN
) -> DataFrame:
    """Per document: id, the text without repeated spans, and what was removed.

    Columns: the id, ``text``, ``n_sentences`` and ``removed`` (ascending
    positions of the removed sentences).  The first occurrence of a span, by
    document id and then by position, stays.  Sentences are compared without
    regard to case and blanks.  Null texts stay null with no sentence; empty
    texts and texts under ``span`` sentences never change.
    """
    base = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    parts = F.transform(
        sentences(F.col("text")), lambda s: F.xxhash64(F.lower(F.regexp_replace(s, r"\s+", "")))
    )
    runs = F.transform(
        F.slice("parts", 1, F.greatest(F.size("parts") - span + 1, F.lit(0))),
        lambda x, i: F.xxhash64(x, *[F.get("parts", i + k) for k in range(1, span)]),
    )
    # Cut and hashed once; below, only texts that lose something are cut again.
    cut = stored(base.select("doc", "text", parts.alias("hashes")), "sentence-hashes")
    spans = (
        cut.where("doc is not null and hashes is not null")
        .select("doc", F.col("hashes").alias("parts"))
        .select("doc", F.posexplode(runs).alias("first", "key"))
    )
    covered = (
        later_repeats(spans, "sentences")
        .groupBy("doc")
        .agg(F.collect_set("first").alias("starts"))
        .select(
            F.col("doc").alias("_doc"),
            F.array_sort(
                F.array_distinct(
                    F.flatten(F.transform("starts", lambda s: F.sequence(s, s + span - 1)))
                )
            ).alias("removed"),
        )
    )
    left = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), F.col("removed"))
    kept = F.array_join(F.transform("left", lambda i: F.get("parts", i)), "")
    return (
        cut.select("doc", "text", F.size("hashes").alias("n_sentences"))
        .join(covered, F.col("doc") == F.col("_doc"), "left")
        .select("*", sentences(F.when(F.col("removed").isNotNull(), F.col("text"))).alias("parts"))
        .select("*", F.when(F.col("removed").isNotNull(), left).alias("left"))
        .select(
            F.col("doc").alias(id_col),
            F.coalesce(kept, "text").alias("text"),
            F.coalesce("n_sentences", F.lit(0)).alias("n_sentences"),
            F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
        )
    )
