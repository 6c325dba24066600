"""The stages from documents to token sequences, one after the other, on small odd tables.

All texts are made up for the test.
"""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventlens.llm.language_id import identify_language
from eventlens.llm.line_dedup import remove_repeated_lines
from eventlens.llm.mixing import domain_posteriors

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, lines=6):
    draw = random.Random(seed)
    word = lambda: draw.choice("bdfgklmnprst") + draw.choice("aeiou") + draw.choice("bdglmnrst") + draw.choice("aeiou")
    return "\n".join(" ".join(word() for _ in range(12)) + "." for _ in range(lines))


def run(spark, folder, texts, lang, labels=()):
    docs = [(i, t, lang, None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder)).select("doc_id").distinct().toPandas().doc_id.tolist()


@pytest.mark.parametrize("lang", ["en", None])
def test_clean_documents_pass_all_stages(spark, tmp_path, lang):
    texts = [prose(i) for i in range(11)] + [prose(11, lines=2)]
    odd = [None, "", " \n ", "12345 !", texts[3], texts[11] + " extra"]
    kept = run(spark, tmp_path, texts + odd, lang, [(i, 1, 0) for i in range(6)])
    assert sorted(kept) == list(range(12))


def test_empty_tables(spark, tmp_path):
    assert run(spark, tmp_path, [], None) == []


def test_columns_of_any_name_are_kept(spark):
    names = ["_gone", "_lines", "_left", "_guess", "_doc", "row", "lines", "left", "gone", "doc", "guess", "place", "key", "a.b"]
    docs = spark.range(6).select(
        F.col("id").alias("doc_id"), F.lit("one line here\nand a second\nand a third").alias("text"),
        F.lit("en").alias("lang"), *[F.lit(name).alias(name) for name in names]
    )
    labels = docs.select("doc_id", F.lit("clean").alias("domain"))
    for result in (remove_repeated_lines(docs), identify_language(docs, docs), domain_posteriors(docs, labels)[0]):
        rows = result.collect()
        assert len(rows) == 6 and all(r[name] == name for r in rows for name in names)
