"""Top-N per window and the text leaderboards built from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_div, utc_text


def top_n(
    counts: DataFrame,
    n: int,
    group_col: str = "window_end",
    count_col: str = "cnt",
    tie_cols: tuple[str, ...] | list[str] = (),
) -> DataFrame:
    """Keep the ``n`` rows with the highest ``count_col`` per ``group_col``.

    Ties are broken by ``tie_cols`` ascending.  Adds ``rank`` (1..n).  The
    ``row_number() <= n`` filter is planned as a partial group limit before the
    shuffle, so at most ``n`` rows per group leave each map task.
    """
    order = [F.col(count_col).desc(), *[F.col(c).asc() for c in tie_cols]]
    w = Window.partitionBy(group_col).orderBy(*order)
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
    )


def contenders(rows: DataFrame, n: int, time_col: str, size: int, key: str, hits: Column | None = None) -> DataFrame:
    """Leave out rows of keys that are too rare to be among the top ``n`` of any window around them.

    ``hits`` is what a row adds to the count of its key, one if not given.  In windows over the
    remaining rows the top ``n`` of all rows keep their full counts and ranks; lower ranks may count too little.
    Rows with a null time are left out.

    Time is cut into blocks of half a window, so a window holds a whole block and touches one more on
    each side at most.  Its n-th key has at least as many hits as the n-th key of the whole block,
    and a key that reaches this has a third of it in one of the blocks.
    """
    block = floor_div(time_col, (size + 1) // 2).alias("_block")
    counts = rows.groupBy(block, F.col(key).alias("_key")).agg(F.sum(F.lit(1) if hits is None else hits).alias("_hits"))
    nth = top_n(counts.select("_block", "_hits"), n, "_block", "_hits").where(F.col("rank") == n)
    near = lambda reach: F.explode(F.sequence(F.col("_block") - reach, F.col("_block") + reach)).alias("_block")
    least = nth.select(near(1), "_hits").groupBy("_block").agg(F.count("*").alias("_known"), F.min("_hits").alias("_least"))
    frequent = counts.join(least.where(F.col("_known") == 3), "_block", "left").where(
        F.col("_least").isNull() | (F.col("_hits") * 3 >= F.col("_least"))
    )
    kept = frequent.select(near(2), "_key").distinct()
    return rows.join(kept, (block == kept["_block"]) & F.col(key).eqNullSafe(kept["_key"]), "left_semi")


def leaderboard_text(
    ranked: DataFrame,
    line: Column,
    rule_width: int,
    group_col: str = "window_end",
) -> DataFrame:
    """One multi-line report per window from ranked rows.

    The report is ``时间: <window end as UTC text>`` (the label means "time"),
    one ``line`` per rank in rank order, then ``rule_width`` '=' characters; lines
    end with a line feed and the report has no final newline.
    """
    lines = ranked.groupBy(group_col).agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank"), line.alias("text")))).alias("_lines")
    )
    body = F.array_join(F.transform(F.col("_lines"), lambda x: x["text"]), "")
    return lines.select(
        F.col(group_col),
        F.concat(
            F.lit("时间: "), utc_text(F.col(group_col)), F.lit("\n"), body, F.lit("=" * rule_width)
        ).alias("report"),
    )
