"""From raw documents to sampled token sequences, in five stages.

Every stage takes (spark, documents, folder of the tables) and reads all that the
stage before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.language_id import UNDETERMINED, identify_language
from eventlens.llm.line_dedup import remove_repeated_lines
from eventlens.llm.mixing import copies, mix_domains
from eventlens.llm.ngram_join import ngram_components
from eventlens.llm.piece_sampling import sample_segmentations
from eventlens.llm.queries import CLEAN_MIX, labelled_domains
from eventlens.llm.shared import read_table, stored

LEAST_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold no letter, or whose language is neither stated nor found.

    Documents that come without a language get the predicted one; a score under 0.3 counts as
    not found.  If no document states its language there is nothing to learn from, and all
    documents with a letter stay.
    """
    found = identify_language(docs, docs)
    sure = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SCORE)
    lang = F.coalesce("lang", F.when(sure, F.col("lang_pred")))
    kept = F.lit(True) if docs.where("lang is not null").isEmpty() else lang.isNotNull()
    return found.where(kept & F.col("text").rlike(r"\p{L}")).select(
        *[lang.alias("lang") if c == "lang" else c for c in docs.columns]
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut line passages that occur earlier; documents with no text left go."""
    left = remove_repeated_lines(docs)
    n_chars = F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.where("removed_lines = 0 or text rlike '\\\\S'").select(
        *[n_chars.alias("n_chars") if c == "n_chars" else c for c in docs.columns]
    )


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that are linked by similar texts, keep the one with the smallest id."""
    others = ngram_components(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as the target mix asks for.

    Clean ones are taken once or more, all others once or not at all.
    """
    rated, _ = mix_domains(docs, labelled_domains(spark, folder), CLEAN_MIX, docs.columns, keep="clean")
    taken = F.sequence(F.lit(1), copies(F.col("rate")))
    return rated.where(copies(F.col("rate")) > 0).select(*docs.columns, F.explode(taken)).drop("col")


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Two sampled piece sequences of every document."""
    return sample_segmentations(docs, k=2)


STAGES = [
    ("languages", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("similar", keep_one_of_similar),
    ("mix", mix_to_targets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
