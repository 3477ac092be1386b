"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots, each a block of about equally many words. Slot ``j`` belongs to
the source whose share of the unit interval holds the fractional part of ``j`` times the
golden ratio, so every stretch of the mix is close to the target weights. A source's
documents, shuffled by a hash, form a circle of words; its slots cut the words it owes into
equal blocks along that circle, starting over when the source is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.llm.common import small_side, stored, with_running_total, words

GOLDEN = (5 ** 0.5 - 1) / 2
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
MAX_SLOTS = 1 << 20


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words, one row per source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share all words by
    weight. None gets more than ``max_repeats`` times its size; what is cut goes to the
    others by weight. Filling sources in the order in which they reach their limit settles
    this in one pass: a source is capped if the share left for it exceeds its limit.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source; documents are already summed up.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(w) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    limited = sizes.withColumn("weight", weight).withColumn("most", max_repeats * F.col("source_size").cast("double"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = limited.withColumn("level", left / weight_left)
    # From the first source below its limit on, all share at that source's level.
    free = F.min(F.when(F.col("most") > F.col("level") * F.col("weight"),
                        F.struct((F.col("most") / F.col("weight")).alias("at"), "level"))).over(everything)
    return level.select(
        "source", "source_size",
        F.least("most", F.coalesce(free["level"] * F.col("weight"), F.col("most"))).alias("target"),
    )


def schedule(targets: DataFrame, n_slots: int) -> DataFrame:
    """``slot``, ``source`` and ``block``: which block of which source every slot takes.

    A source that no slot falls to, though it owes words, gets one slot at the end.
    """
    whole = Window.partitionBy()
    edges = targets.filter("target > 0").withColumn(
        "upper", F.sum("target").over(Window.orderBy(F.col("source").asc_nulls_last())) / F.sum("target").over(whole))
    edges = edges.select("source", "upper", F.lag("upper", 1, 0.0).over(
        Window.orderBy("upper", F.col("source").asc_nulls_last())).alias("lower"))
    # Cutting the unit interval into steps makes the range lookup an equality join.
    steps = 1024
    step = F.explode(F.sequence(F.floor(F.col("lower") * steps), F.least(F.floor(F.col("upper") * steps), F.lit(steps - 1))))
    point = F.pmod(F.col("id") * F.lit(GOLDEN), F.lit(1.0))
    points = targets.sparkSession.range(n_slots).select(F.col("id").alias("slot"), point.alias("point"))
    found = points.withColumn("step", F.floor(F.col("point") * steps)).join(edges.withColumn("step", step), "step").filter(
        (F.col("point") >= F.col("lower")) & (F.col("point") < F.col("upper"))).select("slot", "source")
    missed = edges.join(found.select("source").distinct().withColumnRenamed("source", "seen"),
                        F.col("source").eqNullSafe(F.col("seen")), "left_anti")
    slots = found.unionByName(missed.select(F.lit(n_slots).cast("long").alias("slot"), "source"))
    # The number of slots is bounded, so one source's slots fit a task.
    return slots.withColumn("block", (F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1).cast("long"))


def mix(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
        max_slots: int = MAX_SLOTS) -> tuple[DataFrame, DataFrame]:
    """The mix of ``sized`` documents (``doc_id``, ``source``, ``size`` in words).

    Returns the targets per source, and the pieces of the mix: ``slot``, ``doc_id``,
    ``source``, ``first_word`` (from 0) and ``n_words`` of the document that stand in the
    slot; ``pass`` counts the repetitions of the document from 0. Documents without words
    have no pieces. Rows that share doc_id and source count as one document of their summed
    size; null is a source and an id of its own. An empty table gives no pieces.
    """
    merged = sized.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    targets = stored(source_targets(merged, weights, max_repeats))
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    slots = stored(schedule(targets, min(total, max_slots)))
    blocks = slots.groupBy("source").agg(F.count("*").alias("n_blocks"))
    lines = targets.join(F.broadcast(blocks.withColumnRenamed("source", "b_source")),
                         F.col("source").eqNullSafe(F.col("b_source"))).select(
        F.col("source").alias("l_source"), "source_size", "n_blocks", F.round("target").cast("long").alias("owed"))
    circle = with_running_total(
        merged.filter("size > 0").withColumn("_shuffle", F.xxhash64("doc_id", F.lit("mix"))),
        ["source"], ["_shuffle", "doc_id"], "size", "start")
    passes = circle.join(lines, F.col("source").eqNullSafe(F.col("l_source"))).withColumn(
        "pass", F.explode(F.sequence(F.lit(0), F.lit(max_repeats)))
    ).withColumn("begin", F.col("pass") * F.col("source_size") + F.col("start")).withColumn(
        "end", F.least(F.col("begin") + F.col("size"), F.col("owed"))).filter("begin < end")

    def edge(block: Column) -> Column:
        """First word of a block: block times owed words over blocks, in whole numbers."""
        return F.floor(block.cast("decimal(20,0)") * F.col("owed").cast("decimal(18,0)") / F.col("n_blocks")).cast("long")

    # Rounding can put an edge one block off; the filter on the overlap settles it.
    def near(word: Column) -> Column:
        return F.floor(word.cast("double") * F.col("n_blocks") / F.col("owed")).cast("long")

    cut = passes.withColumn("p_block", F.explode(F.sequence(
        F.greatest(near(F.col("begin")) - 1, F.lit(0)),
        F.least(near(F.col("end")) + 1, F.col("n_blocks") - 1))))
    cut = cut.withColumn("from", F.greatest("begin", edge(F.col("p_block")))).withColumn(
        "to", F.least("end", edge(F.col("p_block") + 1))).filter("from < to")
    pieces = cut.drop("l_source").withColumnRenamed("source", "p_source").join(
        slots, F.col("p_source").eqNullSafe(F.col("source")) & (F.col("p_block") == F.col("block"))
    ).select("slot", "doc_id", "source", "pass", (F.col("from") - F.col("begin")).alias("first_word"),
             (F.col("to") - F.col("from")).alias("n_words"))
    return targets, pieces


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words of ``docs``; a null text has no words."""
    return stored(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                    key: str = "doc_id") -> DataFrame:
    """``docs`` as often as the mix begins them: not at all, once, or up to ``max_repeats`` times.

    Each partition of ``docs`` comes back in the order of the schedule, so where sources are
    spread over the partitions, any stretch of a written file is mixed like the whole. Whole
    documents are returned, so a source can exceed or miss its target by one document. ``key``
    tells documents of a source apart. All columns are kept, whatever their names. Documents
    without words are not part of the mix.
    """
    _, pieces = mix(sized(docs.withColumn("doc_id", F.col(key))), weights, max_repeats)
    begun = small_side(pieces.filter("first_word = 0").select("slot", F.col("doc_id").alias("id"), F.col("source").alias("origin")))
    packed = docs.select(F.struct("*").alias("doc"), F.col(key).alias("own_id"), F.col("source").alias("own_source"))
    mixed = packed.join(begun, F.col("own_id").eqNullSafe(F.col("id")) & F.col("own_source").eqNullSafe(F.col("origin")))
    return mixed.sortWithinPartitions("slot").select("doc.*")
