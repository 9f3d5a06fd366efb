"""Mix sources to target weights, in blocks of words, with DataFrame functions only.

The words of each source are packed into blocks of ``block_words``.  Every
source gets a fixed number of slots in the mix, enough to meet its target.
Each slot falls into one of the output shards by a hash, so the counts of the
sources within a shard follow a multinomial draw whose totals are the targets.
Slot ``k`` of a source reads the block at ``k`` of the source's own
pseudorandom permutation and starts over when all blocks are used.

Defined results: a missing text has no words and is never taken; a missing
source is a source of its own, last in order; repeated rows are packed one by
one; a source without words has target 0; other columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.storage import running_total, small_or_shuffled, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Steps of the block permutations: primes, so that one of them shares no factor with a block count.
STEPS = (7368787, 7778777, 9230329, 9477889, 9602567, 9888889)


def word_count(text: Column) -> Column:
    """Words between white space; none in a missing text."""
    # One character stands for each word, so that no list of words is built.
    return F.coalesce(F.length(F.regexp_replace(F.regexp_replace(text, WORD, "\x01"), r"[\x20\x09-\x0D]+", "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Per source: ``source_size`` and ``target`` words.

    Sources in code-point order take the weights in turn and share ``share``
    times all words.  A target stops at ``most`` times its source; what is over
    is shared out again among the others by weight.  With sources ordered by
    size over weight, those that stop are the first ones, so one running total
    finds the level at which the rest is filled; sources are few next to rows.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = totals.withColumn("weight", F.array(*map(F.lit, map(float, weights)))[turn]).withColumn("limit", F.col("source_size") * most)
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / weight_left).withColumn("place", F.row_number().over(filling))
    # The first source that stays below its limit fixes the level for all after it.
    is_open = F.col("limit") > F.col("level") * F.col("weight")
    first_open = F.min(F.when(is_open, F.struct("place", "level"))).over(everything)
    target = F.least(F.col("limit"), F.coalesce(first_open["level"] * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 64,
    output_shards: int = 256,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """Two tables: the documents with their words taken, and the slots of the mix.

    The documents (doc_id, source) gain ``size``, ``source_size``, ``target`` and
    ``taken``.  The slots say which block of which source stands where in which
    output shard.
    """
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    placed = running_total(sized, ["source"], [F.col("doc_id"), F.col("size")], F.col("size"), "first_word")
    placed = stored(placed.withColumn("row", F.monotonically_increasing_id()), "mix-words")
    targets = stored(source_targets(placed, weights, share, most), "mix-targets")

    blocks = F.ceil(F.col("source_size") / block_words)
    plan = targets.where("source_size > 0").select(
        "source", "source_size", blocks.alias("blocks"),
        F.least(F.round(F.col("target") * blocks / F.col("source_size")).cast("long"), F.floor(blocks * most)).alias("slots"),
    )
    steps = F.array(*map(F.lit, STEPS))
    plan = plan.withColumns(
        {
            "step": F.filter(steps, lambda p: F.pmod(F.col("blocks"), p) != 0)[0].cast("long"),
            "shift": F.pmod(F.xxhash64("source", F.lit(seed)), F.col("blocks")),
        }
    )
    # Slots are counted out in runs, so that a large source is dealt to many tasks.
    run = 4096
    runs = plan.where("slots > 0").withColumn("run", F.explode(F.expr(f"sequence(0L, (slots - 1) div {run})")))
    runs = runs.repartition(F.col("source"), F.col("run"))
    slots = runs.withColumn("slot", F.explode(F.expr(f"sequence(run * {run}, least(slots, (run + 1) * {run}) - 1)")))
    slots = slots.select(
        "source",
        "slot",
        F.expr("(slot % blocks * step + shift) % blocks").alias("block"),
        F.expr("slot div blocks").alias("epoch"),
        F.pmod(F.xxhash64("source", "slot", F.lit(seed)), F.lit(output_shards)).cast("int").alias("output_shard"),
    )
    times = slots.groupBy("source", "block").agg(F.count("*").alias("times"))

    # Documents meet the blocks that hold their words.
    first, end = F.col("first_word"), F.col("first_word") + F.col("size")
    held = F.when(F.col("size") > 0, F.sequence(F.floor(first / block_words), F.floor((end - 1) / block_words)))
    pieces = placed.withColumn("block", F.explode_outer(held)).withColumn(
        "words", F.least(end, (F.col("block") + 1) * block_words) - F.greatest(first, F.col("block") * block_words)
    )
    # Spark takes exploded slots for a small table; they grow with the mix, so both sides are shuffled.
    met = pieces.alias("p").join(times.alias("t").hint("merge"), F.expr("p.source <=> t.source and p.block = t.block"), "left")
    taken = met.groupBy("p.row", "p.doc_id", "p.source", "p.size").agg(
        F.coalesce(F.sum(F.col("p.words") * F.col("t.times")), F.lit(0)).cast("long").alias("taken")
    )
    mixed = taken.alias("d").join(targets.alias("s"), F.expr("d.source <=> s.source"), "left")
    return mixed.select("d.doc_id", "d.source", "d.size", "s.source_size", "s.target", "d.taken"), slots


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mix as whole documents: each appears about as often as its words are taken.

    A document taken 1.3 times appears once or, by a hash of its id, twice, so
    sources keep their targets.  Rows with equal ids share one figure.
    """
    taken, _ = mix_sources(documents, **settings)
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    times = taken.where("size > 0").groupBy("doc_id").agg((F.sum("taken") / F.sum("size")).alias("times"))
    copies = times.select(F.col("doc_id").alias("taken_id"), F.floor(F.col("times") + share).cast("int").alias("copies")).where("copies > 0")
    met = documents.join(small_or_shuffled(copies), F.col("doc_id").eqNullSafe(F.col("taken_id")))
    return met.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*documents.columns)
