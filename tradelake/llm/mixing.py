"""Mixing sources to target weights.

The corpus is laid out as shards of documents in seeded order. Equal blocks of words
are allotted first to the sources, by their targets, then to each source's shards, by
their sizes, with the Sainte-Laguë method: every block goes where votes / (2 * blocks
held + 1) is highest. A shard's quota is an integer number of blocks; it takes that
many from the start of its order, going round again where the quota exceeds its size.

Everything here is DataFrame operations; the tables of sources and shards hold only
sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.columns import stored, word_count

#: Documents of a shard, on average: what one task orders.
SHARD_ROWS = 20_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row per source.

    Sources in code point order, null last, take the weights in turn and share the sum
    of all sizes by them. No target exceeds ``most_repeats`` times the source's size;
    what is over is shared by weight among the others until none is above.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    rows = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
    rows = rows.withColumn("most", F.col("source_size") * float(most_repeats))
    # Sources reach their limit in the order of limit per weight. If the first k have, the rest get
    # (total - their limits) / (weight of the rest) per weight; the k with the highest such level that the next
    # source's limit allows is right: past it, levels only fall.
    every = Window.partitionBy()
    reached = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    full, used = (F.coalesce(F.sum(c).over(reached), F.lit(0.0)) for c in ("most", "weight"))
    level = (F.sum("source_size").over(every) - full) / (F.sum("weight").over(every) - used)
    rows = rows.withColumn("level", level)
    rows = rows.withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(every))
    target = F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return rows.select("source", "source_size", target.alias("target"))


def allot(rows: DataFrame, votes: str, seats: Column, within: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``quota``: ``seats`` shared by ``votes`` with the Sainte-Laguë method, in each group ``within``.

    Ties go to the first in ``order``. Seats that a row gets at a divisor too large to
    share out all of them are safe; only the few quotients between that divisor and one
    too small are ranked.
    """
    group = Window.partitionBy(*within)
    total, members = F.sum(votes).over(group), F.count("*").over(group)
    rows = rows.withColumn("__seats", seats).withColumn("__total", total).withColumn("__members", members)

    def rounded(seats: Column) -> Column:
        """Seats at the divisor total / seats: the quotients votes / (k - 1/2) that are not below it."""
        return F.floor(F.coalesce(F.try_divide(F.col(votes) * F.greatest(seats, F.lit(0.0)), F.col("__total")), F.lit(0.0)) + 0.5)

    rows = rows.withColumn("__safe", F.greatest(rounded(F.col("__seats") - F.col("__members") / 2 - 1), F.lit(0)))
    rows = rows.withColumn("__open", rounded(F.col("__seats") + F.col("__members") / 2 + 1) - F.col("__safe"))
    left = F.col("__seats") - F.sum("__safe").over(group)
    rows = rows.withColumn("__left", left)
    open_seats = rows.where((F.col("__open") > 0) & (F.col(votes) > 0)).select("*", F.explode(F.sequence(F.lit(1), F.col("__open").cast("int"))).alias("__k"))
    ranked = Window.partitionBy(*within).orderBy(F.desc(F.col(votes) / (2 * (F.col("__safe") + F.col("__k")) - 1)), *order, "__k")
    won = open_seats.withColumn("__rank", F.row_number().over(ranked)).where(F.col("__rank") <= F.col("__left"))
    won = won.groupBy(*(F.col(c).alias(f"__{i}") for i, c in enumerate(order))).agg(F.count("*").alias("__won"))
    same = [F.col(c).eqNullSafe(F.col(f"__{i}")) for i, c in enumerate(order)]
    joined = rows.join(won, same, "left").withColumn("quota", (F.col("__safe") + F.coalesce("__won", F.lit(0))).cast("long"))
    return joined.select(*(c for c in joined.columns if not c.startswith("__")))


def _cell(source: Column, shard: Column) -> Column:
    """One key for a source's shard, never null, so that joining and ordering need one shuffle."""
    return F.concat_ws(":", shard, source.isNull(), source)


def mix_sources(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3, block_words: int = 64, seed: int = 17
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``: words of the document that the mix takes.

    ``taken`` counts repeats: the mix holds the document ``floor(taken / size)`` times,
    and once more its first ``taken % size`` words. It never exceeds ``most_repeats``
    times the size. Each source's taken words come within a block of its target. Null
    texts and texts without words have size 0 and are never taken; a null source is a
    source of its own. The seed fixes the choice. Input columns with these names are
    replaced.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    # A source has shards by its own number of documents, so that a small one is a single shard.
    shards = F.greatest(F.lit(1), F.round(F.count("*") / SHARD_ROWS)).cast("long")
    sources = stored(docs.groupBy(F.col(source).alias("__source")).agg(shards.alias("__shards")), "sources")
    place = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    rows = docs.withColumns({"size": word_count(text), "__place": place, "__of": F.col(source)})
    rows = rows.join(sources, F.col("__of").eqNullSafe(F.col("__source"))).withColumn("__shard", F.pmod("__place", "__shards"))
    rows = rows.withColumn("__cell", _cell(F.col("__source"), F.col("__shard")))
    cells = stored(rows.groupBy(F.col("__source").alias("source"), F.col("__shard").alias("shard")).agg(F.sum("size").alias("shard_size")), "shards")

    targets = source_targets(cells.groupBy("source").agg(F.sum("shard_size").alias("source_size")), weights, most_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    targets = allot(targets, "target", blocks, [], ["source"]).withColumnRenamed("quota", "source_blocks")
    cells = cells.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    quotas = allot(cells, "shard_size", F.col("source_blocks"), ["source"], ["source", "shard"])
    # Rounding to blocks must not lift a shard over its limit; what is over goes to the source's shards with room.
    most = F.col("shard_size") * most_repeats
    of_source = Window.partitionBy("source")
    quotas = quotas.withColumn("capped", F.least(F.col("quota") * block_words, most))
    over = F.sum(F.col("quota") * block_words - F.col("capped")).over(of_source)
    room_before = F.sum(most - F.col("capped")).over(of_source.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    words = F.col("capped") + F.greatest(F.lit(0), F.least(most - F.col("capped"), over - F.coalesce(room_before, F.lit(0))))
    quotas = stored(quotas.select(_cell(F.col("source"), F.col("shard")).alias("__cell"), "shard_size", "source_size", "target", words.alias("words")), "quotas")

    rows = rows.join(quotas, "__cell")
    before = Window.partitionBy("__cell").orderBy("__place", doc_id).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("__before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    rounds = F.floor(F.try_divide("words", "shard_size"))
    last = F.col("words") - rounds * F.col("shard_size") - F.col("__before")
    taken = F.coalesce(rounds * F.col("size") + F.greatest(F.lit(0), F.least(last, "size")), F.lit(0)).cast("long")
    return rows.withColumn("taken", taken).select(*docs.columns, "size", "source_size", "target", "taken")


def mixed_texts(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The mix itself: each document as often as it is taken, the last time cut after its last taken word.

    Takes the result of :func:`mix_sources`; returns the input's columns without those
    that it added.
    """
    space = r"[\x20\x09-\x0D]+"
    whole, part = F.floor(F.col("taken") / F.col("size")), F.col("taken") % F.col("size")
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))
    # Splitting off the taken words leaves the rest as the last element; a leading space counts as one split more.
    splits = (part + 1 + F.col(text).rlike("^" + space).cast("int")).cast("int")
    rest = F.element_at(F.split(F.col(text), space, splits), -1)
    cut = F.regexp_replace(F.substring(F.col(text), F.lit(1), F.length(text) - F.length(rest)), space + "$", "")
    rows = mixed.where("taken > 0").withColumn("__copy", F.explode(copies))
    kept = [c for c in mixed.columns if c not in ("size", "source_size", "target", "taken")]
    return rows.select(*(F.when(F.col("__copy") > whole, cut).otherwise(F.col(text)).alias(c) if c.lower() == text.lower() else c for c in kept))
