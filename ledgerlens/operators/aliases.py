"""Proposals for new merchant aliases: groups of nearly equal spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.lookups import is_payment
from ledgerlens.operators.categorize import trigrams
from ledgerlens.operators.components import connected_components, saved
from ledgerlens.operators.shaping import with_canonical

#: Names are alike when they share this many hundredths of their 3-character substrings.
ALIKE = 80


def may_be_alike(sets: DataFrame, alike: int = ALIKE) -> DataFrame:
    """Pairs ``a < b`` of names, among them all whose substring sets ``grams`` are alike (more than half equal).

    Substrings are ordered from the rarest on.  Two alike sets always share two of the first few, as
    many as a set can miss and two more, so only names that meet in such a pair are compared; a set of one
    substring is alike only with itself.  Names that have a common word in them still meet in masses, so each
    carries a bitmap of its substrings: bitmaps never differ in more places than the sets do, and
    names whose bitmaps differ too much are parted where they meet, before anything is moved or stored.
    """
    single = sets.select("id", F.size("grams").alias("size"), F.explode("grams").alias("gram"))
    often = single.groupBy("gram").agg(F.count(F.lit(1)).alias("names"))
    place = F.xxhash64("gram")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    ordered = single.join(often, "gram").groupBy("id", "size").agg(
        F.array_sort(F.collect_list(F.struct("names", "gram"))).alias("grams"),
        *[F.coalesce(F.bit_or(F.when(half, bit)), F.lit(0).cast("long")).alias(c) for c, half in (("low", place < 0), ("high", place >= 0))])
    first = F.transform(F.slice("grams", 1, F.col("size") - F.ceil(F.col("size") * alike / 100).cast("int") + 2), lambda g: g["gram"])
    pairs = F.flatten(F.transform(first, lambda g, i: F.transform(F.slice(first, i + 2, F.size(first)), lambda h: F.xxhash64(g, h))))
    met_in = F.when(F.col("size") == 1, F.array(F.xxhash64(first[0]))).otherwise(pairs)
    keys = saved(ordered.select("id", "size", "low", "high", F.explode(met_in).alias("key")))
    one, other = (keys.select("key", *[F.col(c).alias(f"{side}_{c}") for c in ("id", "size", "low", "high")]) for side in "ab")
    differ = sum(F.bit_count(F.col(f"a_{c}").bitwiseXOR(F.col(f"b_{c}"))) for c in ("low", "high"))
    near = (100 + alike) * differ <= (100 - alike) * (F.col("a_size") + F.col("b_size"))
    return (one.join(other, "key").where((F.col("a_id") < F.col("b_id")) & near)
            .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct())


def similar_names(names: DataFrame, alike: int = ALIKE) -> DataFrame:
    """Pairs ``a < b`` of the distinct names in ``id`` whose substring sets are alike."""
    sets = saved(names.select("id", trigrams(F.col("id")).alias("grams")).where(F.size("grams") > 0))
    left, right = (sets.select(F.col("id").alias(c), F.col("grams").alias(f"{c}_grams")) for c in "ab")
    shared = F.size(F.array_intersect("a_grams", "b_grams"))
    return (may_be_alike(sets, alike).join(left, "a").join(right, "b")
            .where(100 * shared >= alike * (F.size("a_grams") + F.size("b_grams") - shared)).select("a", "b"))


def suggest_merchant_aliases(ledger: DataFrame, aliases: DataFrame) -> DataFrame:
    """Merchant names that chains of alike names join, with the name of most lines as ``canonical``.

    Payments and names that an alias already covers are left out; ``lines`` counts repeated lines as well.
    """
    name = F.upper(F.trim("id"))
    counted = ledger.groupBy(name.alias("id")).agg(F.count(F.lit(1)).alias("lines")).where("id != ''")
    names = saved(with_canonical(counted, aliases, "id", "covered").where(F.col("covered").isNull() & ~is_payment(F.col("id"))).drop("covered"))
    grouped = names.join(connected_components(similar_names(names)), "id")
    best = grouped.groupBy("component").agg(F.min_by("id", F.struct(-F.col("lines"), "id")).alias("canonical"))
    return grouped.join(best, "component").select("id", "canonical", "lines")
