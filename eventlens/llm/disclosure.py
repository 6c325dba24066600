"""Personal data in texts, and the words that give it away.

Four kinds of identifiers are found by pattern: e-mail addresses, IP addresses,
card numbers and phone numbers.  Masking them is not enough where a word nearby
tells whose they were.  How much a word tells is estimated from the corpus.  With
``p(e | t)`` the share of the documents with word ``t`` in which identifier ``e``
stands near it, and ``p(e)`` the share of all documents with ``e``, the disclosure is

    log(p(e | t) / p(e)) / -log(p(e))

which is 0 for a word that tells nothing and 1 for one that occurs only near ``e``.
Copies of a text count once.  ``p(e | t)`` is smoothed by one more text with ``t``
that holds ``e`` as often as any text does.  So a word seen once near an identifier
counts, too, though for less than one seen there time and again.
Near an identifier, words of high disclosure are removed, and words of medium
disclosure are generalised to a placeholder.

Only built-in DataFrame functions run here.  Positions are code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.shared import stored

KINDS = ("email", "ip", "card", "phone")
REMOVE, GENERALISE = 0.9, 0.8
NEAR = 100  # code points on either side of an identifier
TERM = r"\p{L}++"

# The look-behinds skip starts within a run that has failed already, and the
# possessive quantifiers never give characters back, so that long runs of letters
# or digits take linear time.  Both leave the matches unchanged.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_HINTS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
    "card": r"[0-9](?:[ -]?[0-9]){15}",
    "phone": r"\+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_SPAN = "struct<start:int,end:int,value:string>"
_LABELLED = "array<struct<kind:string,start:int,end:int,value:string>>"


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, value)."""
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda before, value: F.struct(F.length(before).alias("gap"), value.alias("value")),
    )

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.length(piece["value"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
    return F.aggregate(F.filter(pieces, lambda p: p["value"].isNotNull()), start, add, lambda s: s["spans"])


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = F.transform(
        each, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    )
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def identifiers(text: Column) -> Column:
    """All identifiers of a text as (kind, start, end, value), by kind, then position.

    Kinds are matched apart from each other, so spans of two kinds may overlap.
    Null and empty texts have none.
    """
    found = []
    for kind in KINDS:
        spans = F.filter(_matches(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
        labelled = F.transform(
            spans, lambda s: F.struct(F.lit(kind), s["start"], s["end"], s["value"])
        )
        found.append(
            F.when(text.rlike(_HINTS[kind]), labelled.cast(_LABELLED)).otherwise(F.array().cast(_LABELLED))
        )
    return F.concat(*found)


def _disclosing_words(marked: DataFrame, texts: DataFrame) -> DataFrame:
    """(doc, kind, start, end) of the words near identifiers that tell too much.

    ``marked``: doc, text and spans of the documents with identifiers; ``texts``:
    all texts.
    """
    # One more code point on either side shows which words go on beyond the distance.
    begin = F.greatest(F.col("span")["start"] - NEAR - 1, F.lit(0))
    near = (
        marked.select("doc", "text", "spans", F.xxhash64("text").alias("content"), F.explode("spans").alias("span"))
        .select(
            "doc", "spans", "content", begin.alias("begin"),
            (F.col("span")["start"] - NEAR).alias("low"), (F.col("span")["end"] + NEAR).alias("high"),
            F.xxhash64(F.col("span")["kind"], F.lower(F.col("span")["value"])).alias("entity"),
            F.substring("text", begin + 1, F.col("span")["end"] + NEAR + 1 - begin).alias("around"),
        )
        .select("*", F.explode(_matches(F.col("around"), TERM)).alias("word"))
        .select(
            "doc", "spans", "content", "entity", "low", "high",
            F.xxhash64(F.lower(F.col("word")["value"])).alias("term"),
            (F.col("begin") + F.col("word")["start"]).alias("start"),
            (F.col("begin") + F.col("word")["end"]).alias("end"),
        )
        .where("start >= low and end <= high and not exists(spans, s -> s.start < end and start < s.end)")
        .drop("spans", "low", "high")
    )
    near = stored(near, "near-words")
    together = near.groupBy("entity", "term").agg(F.count_distinct("content").alias("both"))
    entities = near.groupBy("entity").agg(F.count_distinct("content").alias("with_entity"))
    words = F.transform(F.split("text", r"\P{L}+"), lambda w: F.xxhash64(F.lower(w)))
    terms = (
        texts.distinct().select(F.explode(F.array_distinct(words)).alias("term"))
        .groupBy("term").agg(F.count("*").alias("with_term"))
    )
    total = texts.agg(F.count_distinct(F.xxhash64("text"))).first()[0]
    share = F.col("with_entity") / F.lit(float(total))
    told = F.log((F.col("both") + share) / (F.col("with_term") + 1) / share)
    level = F.try_divide(told, -F.log(share))  # null where every text has the identifier
    telling = stored(
        together.join(entities, "entity").join(terms, "term").withColumn("level", level)
        .where(F.col("level") >= GENERALISE)
        .select("entity", "term", "level"),
        "telling",
    )
    return (
        near.join(telling, ["entity", "term"])
        .groupBy("doc", "start", "end")
        .agg(F.when(F.max("level") >= REMOVE, "removed").otherwise("general").alias("kind"))
    )


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the id, ``identifiers`` and ``words``.

    ``identifiers`` are (kind, start, end, value); ``words`` are (kind, start, end),
    with kind ``removed`` or ``general``.  Both are sorted and empty where nothing is
    found.  Null texts count as empty.  Ids are expected to be unique; rows that share
    one also share their words.
    """
    found = stored(
        docs.select(F.col(id_col).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
        .select("doc", "text", identifiers(F.col("text")).alias("spans"))
        .select("doc", F.when(F.size("spans") > 0, F.col("text")).alias("text"), "spans"),
        "identifiers",
    )
    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    words = (
        _disclosing_words(found.where("text is not null"), texts)
        .groupBy("doc")
        .agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("words"))
    )
    return found.join(words, "doc", "left").select(
        F.col("doc").alias(id_col),
        F.col("spans").alias("identifiers"),
        F.coalesce("words", F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("words"),
    )


def sanitised(text: Column, identifiers: Column, words: Column) -> Column:
    """The text with identifiers and general words as ``<kind>`` and without removed words.

    Of spans that overlap, the first counts and the rest of the later ones goes with it.
    """
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    spans = F.array_sort(F.concat(plain(identifiers), plain(words)))

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(
            (span["start"] < state["at"]) | (span["kind"] == "removed"), ""
        ).otherwise(F.concat(F.lit("<"), span["kind"], F.lit(">")))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], gap, mark).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(
        spans, start, add, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    )
