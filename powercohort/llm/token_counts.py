"""Exact distribution of document lengths in tokens, which answers questions about any context limit.

Documents are counted per encoded length; sums over all greater lengths then tell
how many documents a limit would cut and how many tokens it would keep.  A null or
empty text has length zero; repeated rows count each time; no documents give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from powercohort.llm.tables import stored

SPAN = 1024


def length_histogram(lengths: DataFrame, n_tokens: str = "n_tokens") -> DataFrame:
    """One row per length L that occurs, with the totals that hold for a context limit of L tokens.

    ``n_docs`` documents have exactly L tokens; ``docs_over`` have more; a limit of L keeps ``tokens_kept`` of the
    ``tokens_total`` tokens and cuts ``tokens_cut``; ``quantile`` is the share of documents that fit.
    Sums run first over spans of lengths and then inside each span, so that no task holds all lengths.
    The counts, a row per length, are stored first, so that ``lengths`` is computed once.
    """
    counts = lengths.groupBy(F.col(n_tokens).cast("long").alias("n_tokens")).agg(F.count("*").alias("n_docs"))
    counts = stored(counts, "length-counts")
    counts = counts.withColumns({"span": F.floor(F.col("n_tokens") / SPAN), "tokens": F.col("n_tokens") * F.col("n_docs")})
    spans = counts.groupBy("span").agg(F.sum("n_docs").alias("span_docs"), F.sum("tokens").alias("span_tokens"))
    beyond = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    spans = spans.select(
        "span",
        F.coalesce(F.sum("span_docs").over(beyond), F.lit(0)).alias("docs_beyond"),
        F.coalesce(F.sum("span_tokens").over(beyond), F.lit(0)).alias("tokens_beyond"),
        F.sum("span_docs").over(everything).alias("docs_total"),
        F.sum("span_tokens").over(everything).alias("tokens_total"),
    )
    longer = Window.partitionBy("span").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over = lambda part, rest: F.coalesce(F.sum(part).over(longer), F.lit(0)) + F.col(rest)
    totals = counts.join(spans, "span").select(
        "n_tokens", "n_docs", over("n_docs", "docs_beyond").alias("docs_over"),
        over("tokens", "tokens_beyond").alias("tokens_over"), "docs_total", "tokens_total",
    )
    cut = F.col("tokens_over") - F.col("docs_over") * F.col("n_tokens")
    return totals.select(
        "n_tokens", "n_docs", "docs_over", (F.col("tokens_total") - cut).alias("tokens_kept"), cut.alias("tokens_cut"),
        "docs_total", "tokens_total", (1 - F.col("docs_over") / F.col("docs_total")).alias("quantile"),
    )


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Totals for stated context limits, whether or not a document has exactly that length."""
    limit = F.explode(F.array(*[F.lit(int(x)).cast("long") for x in limits])).alias("limit")
    beyond = F.greatest(F.col("n_tokens") - F.col("limit"), F.lit(0))
    return histogram.select(limit, "n_tokens", "n_docs").groupBy("limit").agg(
        F.sum(F.when(beyond > 0, F.col("n_docs")).otherwise(0)).alias("docs_over"),
        F.sum((F.col("n_tokens") - beyond) * F.col("n_docs")).alias("tokens_kept"),
        F.sum(beyond * F.col("n_docs")).alias("tokens_cut"),
    )


def quantile_length(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents don't exceed; None without documents."""
    return histogram.where(F.col("quantile") >= share).agg(F.min("n_tokens")).first()[0]
