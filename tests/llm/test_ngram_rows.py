"""Rows that share an id, and n-grams counted in several column blocks."""

from eventlens.llm.ngram_join import ngram_components


def test_rows_of_one_id_keep_all_their_links(spark):
    words = [f"w{i}" for i in range(60)]
    first, second = " ".join(words[:30]), " ".join(words[30:])
    rows = [(1, first), (2, first), (2, second), (3, second + " more"), (3, second + " more"), (4, None), (None, first), (5, "")]
    found = ngram_components(spark.createDataFrame(rows, "doc_id long, text string"), n=4, percent=85).collect()
    assert sorted(map(tuple, found)) == [(1, 27, 1), (2, 27, 1), (3, 28, 1), (4, 0, 4), (5, 0, 5)]
