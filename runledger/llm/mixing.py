"""Mixing sources to target weights by repeating or thinning documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.llm.storage import saved, sent_if_few

WORD = r"[^\x20\x09-\x0D]+"
#: Hash seeds among which each source takes the one whose mix comes nearest to its target.
SEEDS = 16


def word_count(text: Column) -> Column:
    """Runs of characters other than blanks, tabs and line breaks; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """Adds ``weight``, taken in turn over the sources in code point order, null last."""
    turn = F.expr("row_number() over (order by source asc nulls last) - 1")
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn % len(weights)).cast("double"))


def source_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``, ``weight``).

    Targets share ``share`` times all sizes by weight. None exceeds ``most`` times its source's size;
    the excess goes to the others by weight until none is above. With the sources in the order in
    which they reach their limit, the final level of target per weight is the highest that a split
    of the rest, after serving the sources before, would give.
    """
    order = "over (order by {} rows between unbounded preceding and current row)".format("limit / weight, source")
    return (
        sources.withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("total", F.expr("sum(source_size) over ()") * F.lit(float(share)))
        .withColumn("weights", F.expr("sum(weight) over ()"))
        .withColumn("served", F.expr(f"sum(limit) {order}") - F.col("limit"))
        .withColumn("spent", F.expr(f"sum(weight) {order}") - F.col("weight"))
        .withColumn("level", (F.col("total") - F.col("served")) / (F.col("weights") - F.col("spent")))
        .withColumn("target", F.least("limit", F.expr("max(level) over ()") * F.col("weight")))
        .select("source", "source_size", "weight", "target")
    )


def _draw(key: Column, seed: Column) -> Column:
    """A number from 0 up to 1 that depends on key and seed only."""
    return F.xxhash64(key, seed).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def _copies(rate: Column, key: Column, seed: Column) -> Column:
    return (F.floor(rate) + (_draw(key, seed) < rate - F.floor(rate)).cast("long")).cast("int")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The documents with all their columns in ``doc`` (a struct), and how often the mix takes each:
    ``copies``, its ``size`` in words, and its source's ``source_size`` and ``target``.

    A source's documents are repeated at the rate target / size: floor(rate) times, plus once more
    with the probability of the fraction, by a hash of id and text. Reruns agree. Rows with a null
    source form a source; a source without words keeps its documents once; repeated rows get equal
    copies; an empty table stays empty.
    """
    id_and_text = F.xxhash64(F.col(id_col), F.col(text_col))
    rows = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), id_and_text.alias("key"))
    sizes = saved(rows.select("source", "size", "key"), "sizes")
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cyclic_weights(per_source, weights), share, most)
    rates = saved(
        targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)),
        "rates",
    )
    same = lambda left: left["source"].eqNullSafe(rates["source"])
    tried = [F.sum(F.col("size") * _copies(F.col("rate"), F.col("key"), F.lit(i))).alias(f"taken{i}") for i in range(SEEDS)]
    missed = lambda i: F.struct(F.abs(F.col(f"taken{i}") - F.col("target")).alias("by"), F.lit(i).alias("seed"))
    seeds = (
        sizes.join(sent_if_few(rates), same(sizes))
        .select(rates["source"].alias("mixed"), "size", "key", "rate", "target")
        .groupBy("mixed", "target")
        .agg(*tried)
        .select("mixed", F.array_min(F.array(*map(missed, range(SEEDS))))["seed"].alias("seed"))
    )
    chosen = saved(
        rates.join(seeds, F.col("mixed").eqNullSafe(F.col("source"))).select("source", "source_size", "target", "rate", "seed"),
        "seeds",
    )
    return rows.join(sent_if_few(chosen), rows["source"].eqNullSafe(chosen["source"])).select(
        "doc", "size", "source_size", "target", _copies(F.col("rate"), F.col("key"), F.col("seed")).alias("copies")
    )


def mixed_documents(mix: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns."""
    return mix.select(F.explode(F.expr("array_repeat(doc, copies)")).alias("doc")).select("doc.*")
