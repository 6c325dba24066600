"""Removal of line passages that occur earlier in the corpus.

Every three consecutive non-blank lines of a document form a window.  A window
whose lines occur earlier, in the same or in another document, is a repeat, and
the lines that repeats cover are removed.  The first occurrence, by document id
and then by position, stays.  Windows overlap, so a repeated passage of any
length from three lines on is covered as a whole.

Only built-in DataFrame functions run here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.shared import as_struct, later_repeats

WINDOW = 3


def _windows(texts: DataFrame, size: int) -> DataFrame:
    """(doc, key, first, last) for every run of ``size`` non-blank lines of (doc, text)."""
    lines = F.transform(
        F.split("text", "\n", -1),
        lambda line, i: F.struct(
            i.alias("at"), F.trim(F.translate(line, "\t\r", "  ")).alias("line")
        ),
    )
    solid = F.transform(
        F.filter(lines, lambda x: x["line"] != ""),
        lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x["line"]).alias("hash")),
    )
    # The lambda below names ``solid`` several times, which keeps it a computed column.
    runs = F.transform(
        F.slice("solid", 1, F.greatest(F.size("solid") - size + 1, F.lit(0))),
        lambda x, i: F.struct(
            F.xxhash64(*[F.get("solid", i + k)["hash"] for k in range(size)]).alias("key"),
            x["at"].alias("first"),
            F.get("solid", i + size - 1)["at"].alias("last"),
        ),
    )
    return texts.select("doc", solid.alias("solid")).select("doc", F.inline(runs))


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """``docs`` with repeated line windows cut from ``text_col``.

    All columns and rows stay; ``removed_lines`` (int, replaced if it exists) counts the lines that went.
    Lines are compared without surrounding blanks.  Blank lines between covered
    lines go with them.  Texts that are null, empty or shorter than ``window``
    non-blank lines never change, nor do rows without an id.  Rows that share an
    id lose the positions found in any of them.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    spans = _windows(texts.where("doc is not null and text is not null"), window)
    covered = (
        later_repeats(spans, "lines")
        .groupBy("doc")
        .agg(F.collect_set(F.struct("first", "last")).alias("spans"))
        .select(
            "doc",
            F.array_distinct(
                F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"])))
            ).alias("gone"),
        )
    )
    columns = [c for c in docs.columns if c != "removed_lines"]
    rows = docs.select(as_struct(columns).alias("row"), F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    lines = F.when(F.col("gone").isNotNull(), F.split("text", "\n", -1))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    kept = F.array_join(F.transform("left", lambda i: F.get("lines", i)), "\n")
    return (
        rows.join(covered, "doc", "left")
        .select("row", "gone", lines.alias("lines"))
        .select("row", "lines", F.when(F.col("lines").isNotNull(), left).alias("left"))
        .select(
            *[(F.coalesce(kept, F.col("row")[c]) if c == text_col else F.col("row")[c]).alias(c) for c in columns],
            F.coalesce(F.size("lines") - F.size("left"), F.lit(0)).alias("removed_lines"),
        )
    )
