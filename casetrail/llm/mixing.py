"""Mix sources to target weights by repeating documents.

Every source gets a target number of words from its weight. Its repetition
rate is that target over the words it has. Each document is emitted
floor(rate) times, and once more with a probability equal to the fraction,
drawn from a hash of the document, so reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrail.llm.words import word_count
from casetrail.plans.storage import cut_lineage

#: Rates of up to so many sources are broadcast; more are joined by a shuffle.
BROADCAST_SOURCES = 10_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_rate: float) -> DataFrame:
    """(source, source_size, target, rate) from (source, source_size).

    Weights go round over the sources by code point, a null source last.
    Targets share all words by weight. Where a target passes ``max_rate``
    times its source, the excess is shared again among the others, until none
    does. That end state gives each source the lesser of its limit and
    level * weight, with one level for all; over the sources in the order of
    limit / weight, the level is the greatest of what is left over the weights
    left.
    """
    limits = sizes.withColumn("limit", max_rate * F.col("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = limits.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").cast("binary"))
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    left = total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = F.max("level").over(Window.partitionBy())
    target = F.least("limit", level * F.col("weight"))
    return (
        weighed.withColumn("level", left / F.sum("weight").over(after))
        .withColumn("target", target)
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
        .select("source", "source_size", "target", "rate")
    )


def _copies(rate, draw):
    """floor(rate), plus one where ``draw``, uniform on [0, 1), lies below the fraction."""
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
    max_rate: float = 3.0,
    seeds: int = 16,
) -> DataFrame:
    """``docs`` with ``mix``, a struct of size, source_size, target, rate and copies, in place of a column of that name.

    ``copies`` says how often the mix takes the row; explode it to write the
    mix. Sizes are word counts, and a null text has none. The draws of one
    seed are independent between documents; of ``seeds`` seeds, each source
    uses the one whose total comes nearest to its target, which matters where
    a few long documents make up much of a source. Rows that repeat an id and a
    text share their draw. A source without words has rate 0. An empty table
    gives no rows.
    """
    source = F.col(source_column).cast("string")
    # The input row travels as one column, so its names meet none of those used here.
    sized = docs.select(
        F.struct(*docs.columns).alias("row"), word_count(F.col(text_column)).alias("size"), source.alias("source")
    )
    key = F.xxhash64(F.col("row")[id_column], F.col("size"))
    narrow = sized.select("source", "size", key.alias("key"))
    sizes = narrow.groupBy("source").agg(F.sum("size").cast("double").alias("source_size"))
    targets = cut_lineage(source_targets(sizes, weights, max_rate))
    few = targets.count() <= BROADCAST_SOURCES

    def with_rates(rows: DataFrame, rates: DataFrame, name) -> DataFrame:
        rates = rates.withColumnRenamed("source", "rate_source")
        return rows.join(F.broadcast(rates) if few else rates, name.eqNullSafe(F.col("rate_source"))).drop("rate_source")

    def draw(row_key, seed):
        return F.pmod(F.xxhash64(row_key, seed), F.lit(1 << 30)) / float(1 << 30)

    taken = [
        F.sum(F.col("size") * _copies(F.col("rate"), draw(F.col("key"), F.lit(seed)))).alias(str(seed))
        for seed in range(seeds)
    ]
    totals = with_rates(narrow, targets.select("source", "rate", "target"), F.col("source")).groupBy("source", "target").agg(*taken)
    misses = [F.struct(F.abs(F.col(str(seed)) - F.col("target")).alias("miss"), F.lit(seed).alias("seed")) for seed in range(seeds)]
    chosen = totals.select(F.col("source").alias("s"), F.array_min(F.array(*misses))["seed"].alias("seed"))
    rates = cut_lineage(
        targets.join(chosen, F.col("source").eqNullSafe(F.col("s"))).select(
            "source", F.struct("source_size", "target", "rate", "seed").alias("of_source")
        )
    )
    mixed = with_rates(sized, rates, F.col("source"))
    mix = F.struct(
        "size",
        F.col("of_source.source_size").cast("bigint").alias("source_size"),
        "of_source.target",
        "of_source.rate",
        _copies(F.col("of_source.rate"), draw(key, F.col("of_source.seed"))).alias("copies"),
    )
    return mixed.select(*(F.col("row")[name].alias(name) for name in docs.columns if name != "mix"), mix.alias("mix"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row of :func:`mix_sources` as often as its ``copies`` say, without the ``mix`` column."""
    times = F.explode(F.sequence(F.lit(1), F.col("mix.copies")))
    rows = mixed.where("mix.copies > 0")
    return rows.select(F.struct(*(c for c in rows.columns if c != "mix")).alias("row"), times).select("row.*")
