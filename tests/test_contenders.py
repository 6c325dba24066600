"""Ranking windows without counting the keys that are too rare for it."""

import random

import pytest
from pyspark.sql import functions as F

from eventlens.operators.ranking import contenders, top_n
from eventlens.operators.windows import window_counts


def ranked(rows, n, size, slide):
    top = top_n(window_counts(rows, "t", size, slide, ["k"]), n, tie_cols=["k"])
    return sorted(top.select("window_end", "rank", F.coalesce("k", F.lit("none")), "cnt").collect())


@pytest.mark.parametrize("size, slide", [(60, 5), (61, 7), (10, 10), (7, 20), (1, 1)])
def test_top_keys_keep_their_counts(spark, size, slide):
    rnd = random.Random(size)
    # Flat, skewed and empty stretches, ties, a key without a name, and keys that come in bursts.
    rows = [(rnd.randrange(-300, 300), rnd.choice(["a", "b", "c", None])) for _ in range(900)]
    rows += [(rnd.randrange(-300, 900), f"k{rnd.randrange(60)}") for _ in range(600)]
    rows += [(burst * 97 + rnd.randrange(9), f"burst{burst}") for burst in range(15) for _ in range(rnd.randrange(1, 40))]
    table = spark.createDataFrame(rows + [(None, "a"), (5000, "late")], "t long, k string").coalesce(2).persist()
    for n in (1, 3):
        assert ranked(contenders(table, n, "t", size, "k"), n, size, slide) == ranked(table, n, size, slide)


def test_rare_keys_are_not_counted_per_window(spark):
    hits = spark.range(60_000).select(
        (F.col("id") % 6000).alias("t"),
        F.when(F.col("id") % 7 < 3, (F.col("id") % 7).cast("string")).otherwise(F.concat(F.lit("rare"), "id")).alias("k"),
    )
    left = contenders(hits, 3, "t", 600, "k")
    middle = left.where(F.col("t").between(900, 5099))
    assert middle.where(F.col("k").startswith("rare")).isEmpty()
    assert middle.count() == hits.where(F.col("t").between(900, 5099) & ~F.col("k").startswith("rare")).count()
