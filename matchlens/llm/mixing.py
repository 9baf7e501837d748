"""Mix document sources to target weights by capped water-filling.

Every source asks for a share of the mix in proportion to its weight, but may be
repeated only so often. Where a share exceeds that cap, the source is held at the
cap and the excess goes to the others by weight, until no source is above its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from matchlens.llm.common import small_side, stored, word_count

#: Sampling order is cut into this many ranges, so that running totals need no long sort.
RANGES_BITS = 12


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of one row per source (``source_size``, ``weight``).

    With sources sorted by cap per weight, the fill level that uses up ``total``
    after holding the first k at their caps follows from running sums. The first
    level not above its own source's cap per weight is the one that holds.
    If all caps together are below ``total``, every source stops at its cap.
    """
    by_need = Window.orderBy("_need", "_rank")
    levels = (
        sources.withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("_need", F.col("_cap") / F.col("weight"))
        .withColumn("_held", F.sum("_cap").over(by_need) - F.col("_cap"))
        .withColumn("_open", F.sum("weight").over(
            by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("_level", (F.lit(float(total)) - F.col("_held")) / F.col("_open"))
        .withColumn("_fits", F.when(F.col("_level") <= F.col("_need"), F.col("_need")))
    )
    everyone = Window.partitionBy()
    first = F.min(F.when(F.col("_fits").isNotNull(), F.struct("_need", "_rank", "_level"))).over(everyone)
    return (
        levels.withColumn("_fill", first["_level"])
        .withColumn("target", F.when(F.col("_fill").isNull(), F.col("_cap"))
                    .otherwise(F.least("_cap", F.col("_fill") * F.col("weight"))))
        .drop("_cap", "_need", "_held", "_open", "_level", "_fits", "_fill")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3.0, 1.0, 2.0), share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """Decide how often each document enters the mix.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Sources in code-point order
    (null last) take the weights in turn. The mix holds ``share`` times all words;
    no source or document enters more than ``max_epochs`` times its size.

    Adds ``size`` (words of the text), ``source_size``, ``target`` (words wanted from
    the source) and ``copies`` (times the document is taken), replacing columns of
    those names. Each document enters the whole number of times that its source's
    target allows. The rest of the target is filled with whole documents in a seeded
    hash order for as long as they fit, then with the one document that best closes
    the gap. Hashes cover id and text, so neither reruns nor partitioning change the
    choice; rows equal in both are taken or left together. A null or empty text has size 0. An
    empty table gives an empty result.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).bitwiseAND(F.lit(2**63 - 1))
    marked = docs.withColumns({"size": word_count(F.col("text")), "_order": order})
    sizes = stored(marked.select("source", "size", "_order"), "mix-sizes")
    sizes = sizes.withColumn("_range", F.shiftright("_order", 63 - RANGES_BITS))

    ranges = sizes.groupBy("source", "_range").agg(F.sum("size").alias("_size"))
    sources = ranges.groupBy("source").agg(F.sum("_size").alias("source_size"))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = (sources.withColumn("_rank", place)
                .withColumn("weight", F.element_at(cycle, ((F.col("_rank") - 1) % len(weights) + 1).cast("int"))))
    plan = (
        water_fill(weighted, share * total, max_epochs)
        .withColumn("_whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                    .otherwise(0).cast("int"))
        .withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size"))
        .select(F.col("source").alias("_source"), "source_size", "target", "_whole", "_rest")
    )
    plan = small_side(stored(plan, "mix-plan"))

    # The range in which a source's remainder runs out, then the last document taken within it.
    same = F.col("source").eqNullSafe(F.col("_source"))
    running = Window.partitionBy("source").orderBy("_range")
    edges = (
        ranges.withColumn("_before", F.sum("_size").over(running) - F.col("_size"))
        .join(plan, same)
        .where((F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("_size")))
        .select("_source", F.col("_range").alias("_edge"), "_before", "_rest")
    )
    edges = small_side(stored(edges, "mix-edges"))
    within = Window.partitionBy("source").orderBy("_order").rangeBetween(Window.unboundedPreceding, 0)
    cuts = (
        sizes.join(edges, same & (F.col("_range") == F.col("_edge")))
        .withColumn("_sum", F.col("_before") + F.sum("size").over(within))
        .groupBy("_source")
        .agg(F.max(F.when(F.col("_sum") <= F.col("_rest"), F.struct(F.col("_order").alias("order"), F.col("_sum").alias("sum")))).alias("_last"),
             F.first(F.struct((F.shiftleft("_edge", 63 - RANGES_BITS) - 1).alias("order"), F.col("_before").alias("sum"))).alias("_start"),
             F.first("_rest").alias("_rest"))
        .withColumn("_last", F.coalesce("_last", "_start"))
        .select("_source", F.col("_last.order").alias("_cut"), (F.col("_rest") - F.col("_last.sum")).alias("_gap"))
    )
    cuts = small_side(stored(cuts, "mix-cuts"))
    fillers = (
        sizes.join(cuts, same).where((F.col("_order") > F.col("_cut")) & (F.col("size") < 2 * F.col("_gap")))
        .groupBy("_source").agg(F.min(F.struct(F.abs(F.col("size") - F.col("_gap")), F.col("_order"))).alias("_best"))
        .select(F.col("_source").alias("_fill_source"), F.col("_best._order").alias("_filler"))
    )
    cuts = cuts.drop("_gap").withColumnRenamed("_source", "_cut_source")
    decided = (plan.drop("_rest").join(cuts, F.col("_source").eqNullSafe(F.col("_cut_source")), "left")
               .join(fillers, F.col("_source").eqNullSafe(F.col("_fill_source")), "left")
               .drop("_cut_source", "_fill_source"))
    decided = small_side(stored(decided, "mix-decisions"))
    extra = F.when((F.col("_order") <= F.col("_cut")) | (F.col("_order") == F.col("_filler")), 1).otherwise(0)
    return (
        marked.drop("source_size", "target", "copies").join(decided, same)
        .withColumn("copies", F.col("_whole") + extra)
        .drop("_order", "_source", "_whole", "_cut", "_filler")
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """One row for each time a document enters the mix."""
    once = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return mixed.where(F.col("copies") > 0).withColumn("_copy", once).drop("_copy")
