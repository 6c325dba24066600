"""The corpus operators applied to the tables of a folder.

Each function takes (spark, folder), reads whole tables and returns one row per
document, vector or page unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.disclosure import KINDS, personal_data
from eventlens.llm.hamming_search import nearest_codes, sign_code
from eventlens.llm.language_id import identify_language
from eventlens.llm.line_dedup import remove_repeated_lines
from eventlens.llm.line_quality import clean_by_lines
from eventlens.llm.mixing import mix_domains
from eventlens.llm.ngram_join import ngram_components
from eventlens.llm.piece_sampling import sample_segmentations
from eventlens.llm.sentence_dedup import remove_repeated_sentences
from eventlens.llm.shared import read_table
from eventlens.llm.whitening import whiten

CLEAN_MIX = {"clean": 0.92, "poor": 0.06, "toxic": 0.02}


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the sentence spans that occur earlier in the corpus."""
    return remove_repeated_sentences(read_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the three-line windows that occur earlier in the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors, by sign code, of every vector whose id is divisible by 20."""
    codes = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), sign_code("embedding").alias("code")
    )
    return nearest_codes(codes, codes.where("id % 20 = 0"), k=10)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 % or more of their four-word runs."""
    return ngram_components(read_table(spark, folder, "documents"), n=4, percent=85)


def labelled_domains(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled documents' domain: toxic, poor or clean."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean").when(F.col("quality") == 0, "poor")
    return read_table(spark, folder, "labels").select("doc_id", domain.alias("domain"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to take each document for a mix of mostly clean text."""
    docs, labels = read_table(spark, folder, "documents"), labelled_domains(spark, folder)
    rated, domains = mix_domains(docs, labels, CLEAN_MIX, ["doc_id"])
    return rated.select(
        "doc_id", "tokens", *[F.get("shares", F.lit(i)).alias(f"p_{d}") for i, d in enumerate(domains)], "rate"
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a network that never learns from a quarter of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    found = identify_language(docs.drop("lang"), docs.where(~F.col("held_out")))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data(read_table(spark, folder, "documents"))
    text = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("identifiers", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(text("identifiers"), 256).alias("base_sha256"),
        F.concat_ws(",", *[F.when(F.size(c) > 0, text(c)) for c in ("identifiers", "words")]).alias("spans"),
    )


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct sampled segmentations of every document: a row for each."""
    return sample_segmentations(read_table(spark, folder, "documents"), k=2)


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it is worth keeping once its bad lines are gone."""
    return clean_by_lines(read_table(spark, folder, "documents")).drop("cleaned")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the 16 leading principal components, each scaled to unit variance."""
    return whiten(read_table(spark, folder, "embeddings"), "vec_id", "embedding", k=16)
