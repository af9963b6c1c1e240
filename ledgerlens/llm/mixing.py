"""Mixing sources to target weights.

The words of each source are one stream, cut into blocks of ``BLOCK`` words.  The mixture is a
set of slots, each holding one block.  A source has as many slots as its target needs, and every
slot draws its output shard at random, so a shard's numbers of blocks by source follow a
multinomial law.  The slots of a source run through its blocks in pseudorandom order: a keyed
permutation of the block numbers that is computed for each slot on its own, a new one for each
pass.  Slots and blocks then meet in a join on the block number.

Targets are shares by weight of all words; a source stops at ``MOST_PASSES`` times its size and
what it can't take goes to the others by weight.

Rows: null and empty texts have no words and are taken zero times.  A null source is a source
like others.  Ids may repeat or be null: rows are told apart by numbers given here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import saved
from ledgerlens.llm.own_columns import set_aside

BLOCK = 128
SHARD_BLOCKS = 8192
MOST_PASSES = 3
WEIGHTS = (1, 2, 3)

_ROUNDS = 8
_BINS = 4096  # parts in which a source's running word count is formed
_SEED = 17


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and the control characters 9 to 13."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def permuted(index: Column, size: Column, key: Column, backwards: bool = False) -> Column:
    """Place of ``index`` in a pseudorandom order of the numbers below ``size``; ``backwards`` undoes it.

    Each round pairs every number with another one and swaps a random half of the pairs.
    """
    def swap(x: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, turn, F.lit(_SEED)), size) - x, size)
        return F.when(F.xxhash64(key, turn, F.greatest(x, other)).bitwiseAND(1) == 1, other).otherwise(x)

    turns = F.lit(list(range(_ROUNDS))[::-1] if backwards else list(range(_ROUNDS)))
    return F.aggregate(turns, index.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``number``, ``source``, ``source_size`` and ``target`` (words) of every source.

    ``sizes`` has ``source`` and ``size``.  Sources in code point order, null last, take the weights in turn.  The
    windows below run over one row for each source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.row_number().over(by_name)
    listed = (totals.withColumn("number", turn)
              .withColumn("weight", F.element_at(F.lit(list(weights)), (F.col("number") - 1) % len(weights) + 1).cast("double"))
              .withColumn("most", MOST_PASSES * F.col("source_size").cast("double")))
    # Fullest first: while the share of those not yet full is above a source's limit, it is full
    order = Window.orderBy(F.col("most") / F.col("weight"), "number")
    up_to, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(up_to), F.lit(0.0))) / F.sum("weight").over(onwards)
    return (listed.withColumn("level", level)
            .withColumn("level", F.first(F.when(F.col("level") * F.col("weight") <= F.col("most") * (1 + 1e-12), F.col("level")), ignorenulls=True).over(everyone))
            .select("number", "source", "source_size", F.least(F.col("most"), F.col("level") * F.col("weight")).alias("target")))


def mixture_slots(targets: DataFrame) -> DataFrame:
    """One row for each slot: ``shard``, ``number`` of the source, ``slot``, ``block``, and the ``words`` taken from the block's start."""
    size, words = F.col("source_size"), F.round("target").cast("long")
    plan = (targets.where("source_size > 0").withColumn("blocks", F.ceil(size / BLOCK)).withColumn("passes", F.floor(words / size))
            .withColumn("rest", words - F.col("passes") * size)
            .withColumn("slots", F.col("passes") * F.col("blocks") + F.least(F.col("blocks"), F.floor(F.col("rest") / BLOCK) + 2))
            .withColumn("short", size - (F.col("blocks") - 1) * BLOCK)
            .withColumn("short_at", permuted(F.col("blocks") - 1, F.col("blocks"), F.struct("number", "passes"), backwards=True)))
    total = (targets.agg(F.sum("target")).first()[0] or 0) / BLOCK
    shards = max(1, round(total / SHARD_BLOCKS))
    # slots of a large source are dealt out in runs before they are listed one by one
    tasks = 1 + int(total / 32768)
    runs = plan.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / 4096)))).repartition(tasks, "number", "run")
    slots = runs.withColumn("slot", F.explode(F.sequence(F.col("run") * 4096, F.least(F.col("slots"), (F.col("run") + 1) * 4096) - 1)))
    turn, at = F.floor(F.col("slot") / F.col("blocks")), F.col("slot") % F.col("blocks")
    slots = slots.withColumn("turn", turn).withColumn("at", at).withColumn(
        "block", permuted(F.col("at"), F.col("blocks"), F.struct("number", F.col("turn").alias("passes"))))
    length = F.when(F.col("block") == F.col("blocks") - 1, F.col("short")).otherwise(F.lit(BLOCK))
    before = F.col("at") * BLOCK - F.when(F.col("at") > F.col("short_at"), BLOCK - F.col("short")).otherwise(0)
    taken = F.when(F.col("turn") < F.col("passes"), length).otherwise(F.least(length, F.greatest(F.lit(0), F.col("rest") - before)))
    shard = F.pmod(F.xxhash64("number", "slot", F.lit(_SEED)), F.lit(shards)).cast("int")
    return slots.select(shard.alias("shard"), "number", "slot", "block", taken.cast("long").alias("words")).where("words > 0")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``shards`` of every document.

    ``taken`` counts the words that the mixture holds of the document, repeats included; ``shards`` lists the
    output shards that hold them, in ascending order.
    """
    return _taken(docs.withColumn("row", F.monotonically_increasing_id()), weights).drop("row")


def packed_mixture(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mixture itself: which words of which document every slot of every output shard holds.

    Columns: ``shard``, ``number`` of the source, ``slot``, ``doc_id``, and ``first`` and ``last``, the numbers of the words
    in the document, from 0.  A slot holds one block of its source's stream, so several documents can share it.
    """
    streamed, targets = _streams(docs.withColumn("row", F.monotonically_increasing_id()), weights)
    return _packed(streamed, targets).drop("row")


def _streams(docs: DataFrame, weights: tuple[int, ...]) -> tuple[DataFrame, DataFrame]:
    """Every document with its ``start`` in the stream of its source, and the targets of the sources."""
    sized = saved(docs.select("row", "doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = saved(source_targets(sized, weights))
    numbered = (sized.join(targets, sized.source.eqNullSafe(targets.source)).drop("source")
                .withColumn("bin", F.pmod(F.xxhash64(F.coalesce("doc_id", "row")), F.lit(_BINS)).cast("int")))
    # where a document starts in its source's stream: words of earlier bins, then of its own bin
    bins = numbered.groupBy("number", "bin").agg(F.sum("size").alias("words"))
    earlier = bins.select("number", "bin", (F.sum("words").over(Window.partitionBy("number").orderBy("bin")) - F.col("words")).alias("earlier"))
    own = Window.partitionBy("number", "bin").orderBy("doc_id", "row")
    start = F.col("earlier") + F.sum("size").over(own) - F.col("size")
    return saved(numbered.join(earlier, ["number", "bin"]).withColumn("start", start).drop("bin", "earlier")), targets


def _packed(streamed: DataFrame, targets: DataFrame) -> DataFrame:
    """The result of ``packed_mixture`` with the ``row`` number of each document."""
    first, last = F.floor(F.col("start") / BLOCK), F.floor((F.col("start") + F.col("size") - 1) / BLOCK)
    pieces = streamed.where("size > 0").select("row", "doc_id", "number", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
    head = F.greatest(F.col("start"), F.col("block") * BLOCK)
    tail = F.least(F.col("start") + F.col("size"), F.col("block") * BLOCK + F.col("words"))
    # the slots grow with the corpus, though they come from a small table: never broadcast them
    return (pieces.join(mixture_slots(targets).hint("merge"), ["number", "block"]).where(tail > head)
            .select("row", "shard", "number", "slot", "doc_id", (head - F.col("start")).alias("first"), (tail - F.col("start") - 1).alias("last")))


def _taken(docs: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """The result of ``mix_sources`` with the ``row`` number that ``docs`` has, summed up from the packed mixture."""
    streamed, targets = _streams(docs, weights)
    taken = _packed(streamed, targets).groupBy("row").agg(
        F.sum(F.col("last") - F.col("first") + 1).cast("long").alias("taken"), F.array_sort(F.collect_set("shard")).alias("shards"))
    return streamed.join(taken, "row", "left").select(
        "row", "doc_id", "size", F.col("source_size").cast("long").alias("source_size"), F.coalesce("target", F.lit(0.0)).alias("target"),
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), F.coalesce("shards", F.array().cast("array<int>")).alias("shards"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The documents as often as the mixture takes them, all columns kept.

    A document taken two and a half times stands two or three times, by a draw that its id fixes, so that
    a source's words add up to its target.
    """
    docs, restored = set_aside(docs, {"doc_id", "source", "text"})
    numbered = saved(docs.withColumn("row", F.monotonically_increasing_id()))
    share = F.col("taken") / F.col("size")
    draw = F.pmod(F.xxhash64(F.coalesce("doc_id", "row"), F.lit(_SEED)), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor(share) + (draw < share - F.floor(share)).cast("int")
    mixed = _taken(numbered, weights).where("taken > 0").select("row", copies.cast("long").alias("_copies")).where("_copies > 0")
    return (numbered.join(mixed, "row")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(*restored))
