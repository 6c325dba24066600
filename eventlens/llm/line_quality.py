"""Quality rules that look at lines first and at documents afterwards.

Every line with a word is tested by three rules:

* punctuation: the line must hold the end of a sentence, and marks and symbols must not
  take more than ``MOST_MARKS`` of its characters;
* navigation: separators such as ``|`` between its words make it a menu;
* boilerplate: it holds a stock phrase of licences, cookie notices and the like.

Lines that fail are removed, and a document that loses more than ``MOST_LOST``
of its characters that way is rejected.  So a page with a licence line stays and
a page that is mostly menu goes.  Apart from that, documents of fewer than
``LEAST_WORDS`` words, and those in which repeated runs of five words make up
more than ``MOST_REPEATED`` percent, are rejected.

Only built-in DataFrame functions run here, and nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.shared import computed

LEAST_WORDS = 10
MOST_REPEATED = 20
MOST_MARKS = 0.15
MOST_LOST = 0.5
RUN = 5

BLANKS = " \t\n\x0b\x0c\r"
BLANK = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
SENTENCE_END = r"[.!?…。！？؟।][\p{Pe}\p{Pf}\"']*+(?:[\x20\x09-\x0D]|$)"
SEPARATOR = r"(?<![^\x20\x09-\x0D])[|/>»›•·-](?![^\x20\x09-\x0D])"
BOILERPLATE = (
    "all rights reserved", "copyright (c)", "licensed under", "terms of use", "terms of service", "privacy policy",
    "cookie policy", "cookie settings", "we use cookies", "enable javascript", "click here", "lorem ipsum",
    "sign in to", "log in to", "subscribe to our", "skip to content", "skip to main content",
)


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _tested_lines(text: Column) -> Column:
    """The lines of a text as (line, size, fails); ``size`` counts characters in words."""
    measured = F.transform(
        F.split(text, "\n", -1),
        lambda line: F.struct(
            line.alias("line"),
            _without(line, BLANKS).alias("size"),
            F.length(F.regexp_replace(line, r"[\x20\x09-\x0D\p{P}\p{S}]++", "")).alias("plain"),
            F.regexp_count(line, F.lit(SEPARATOR)).alias("separators"),
            F.lower(line).alias("lower"),
        ),
    )
    stock = lambda line: reduce(Column.__or__, [F.contains(line, F.lit(phrase)) for phrase in BOILERPLATE])
    fails = lambda x: (
        (x["size"] - x["plain"] > MOST_MARKS * x["size"])
        | ((x["separators"] >= 2) & (x["separators"] * 20 >= x["size"]))
        | ~x["line"].rlike(SENTENCE_END)
        | stock(x["lower"])
    )
    return F.transform(measured, lambda x: F.struct(x["line"], x["size"], fails(x).alias("fails")))


def _repeated_words(texts: DataFrame) -> DataFrame:
    """Replace ``words`` by ``n_words`` and ``n_repeat_words``.

    The latter counts words in runs of ``RUN`` words that occur twice or more in the text.
    """
    at = lambda column, i: F.get(F.col(column), i)
    runs = F.transform(
        F.slice("hashes", 1, F.greatest(F.size("hashes") - (RUN - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *[at("hashes", i + k) for k in range(1, RUN)]),
    )
    in_order = F.sort_array(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    same = lambda a, b: F.coalesce(a["run"] == b["run"], F.lit(False))
    repeated = F.filter("ordered", lambda x, i: same(x, at("ordered", i - 1)) | same(x, at("ordered", i + 1)))
    places = F.sort_array(F.transform(repeated, lambda x: x["at"]))
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda state, i: F.struct(
            (i + RUN).alias("end"), (state["n"] + i + RUN - F.greatest(i, state["end"])).alias("n")
        ),
        lambda state: state["n"],
    )
    texts = computed(texts, hashes=F.transform("words", lambda w: F.xxhash64(w))).drop("words")
    texts = computed(texts, runs=runs)
    texts = computed(texts, ordered=F.when(F.size(F.array_distinct("runs")) < F.size("runs"), in_order))
    return texts.select(
        "*", F.size("hashes").cast("long").alias("n_words"), F.coalesce(covered, F.lit(0)).alias("n_repeat_words")
    ).drop("hashes", "runs", "ordered")


def clean_by_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id, measures of the text, the verdict and the cleaned text.

    Columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an
    earlier one), ``n_repeat_words``, ``n_lines`` (with a word), ``n_removed`` (of those),
    ``lost`` (share of the characters in words that went with them), ``base_failed``,
    ``kept`` and ``cleaned``.

    Words are runs of characters other than ASCII blanks, and text is compared as written.
    Null texts count as empty: they have no words, fail, and are cleaned to the empty
    string.  Repeated ids and null ids give one row each, and other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    texts = computed(texts, words=F.filter(F.split("text", BLANK + "+"), lambda w: w != ""))
    texts = _repeated_words(texts)
    solid = F.filter("lines", lambda x: x["size"] > 0)
    gone = F.filter("lines", lambda x: (x["size"] > 0) & x["fails"])
    left = F.filter("lines", lambda x: (x["size"] == 0) | ~x["fails"])
    sizes = lambda spans: F.aggregate(spans, F.lit(0).cast("long"), lambda n, x: n + x["size"])
    measured = computed(texts, lines=_tested_lines(F.col("text"))).select(
        "id", "n_words", "n_repeat_words",
        sizes(F.col("lines")).alias("word_chars"),
        (F.length("text") - _without(F.col("text"), SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(solid) - F.size(F.array_distinct(F.transform(solid, lambda x: x["line"])))).cast("long").alias("n_dup_lines"),
        F.size(solid).cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_removed"),
        sizes(gone).alias("gone"),
        F.array_join(F.transform(left, lambda x: x["line"]), "\n").alias("cleaned"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    lost = F.coalesce(F.try_divide("gone", "word_chars"), F.lit(0.0))
    return measured.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "n_lines", "n_removed", lost.alias("lost"), failed.alias("base_failed"),
        (~failed & (lost <= MOST_LOST)).alias("kept"), "cleaned",
    )
