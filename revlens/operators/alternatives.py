"""Cheaper products with nearly the same ingredients.

Products with the same ingredients are compared as one: only the cheapest of them can be
anyone's alternative. All ingredients are dealt into a few more parts than two alike sets may
have differences. Such sets agree on at least two whole parts, down to what is missing, so
sets meet only where they do. That tells sets apart even if all are mixed from the same few ingredients.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.merchandising import ingredient_names
from revlens.operators.windows import numbered
from revlens.sources.storage import checkpointed

LIKENESS = 0.8
# Parts on which two alike sets agree at least; a key joins as many.
AGREEING = 2


def most_apart(size: Column, other: Column, likeness: float) -> Column:
    """How many items may be in only one of two alike sets of these sizes."""
    return F.floor((size + other) * (1 - likeness) / (1 + likeness) + 1e-9).cast("int")


def meeting_keys(sets: DataFrame, likeness: float) -> DataFrame:
    """Keys of each set, of which any two different sets that are alike share at least one.

    A key stands for the set's items in two of the parts. There are two parts more than items in which
    the sets may differ (``apart``), so keys are made for every such number that the set's size allows.
    """
    single = sets.select("set_id", "category", F.explode("items").alias("item"))
    held = single.groupBy("category", "item").agg(F.count("*").alias("held"))
    # Numbered by popularity, so that every part gets as many popular items.
    places = numbered(held, "category", [F.desc("held"), F.col("item")]).select("category", "item", "rank")
    placed = single.join(places, ["category", "item"]).groupBy("set_id", "category")
    placed = placed.agg(F.sort_array(F.collect_list("rank")).alias("ranks")).withColumn("size", F.size("ranks"))

    size = F.col("size")
    fewest, most = (most_apart(size, other, likeness) for other in (F.ceil(size * likeness - 1e-9), F.floor(size / likeness + 1e-9)))
    apart = F.sequence(F.greatest(fewest, F.lit(1)), most)
    # One bit per item: two sets' marks differ in no more bits than the sets do in items.
    bit = lambda rank: F.call_function("shiftleft", F.lit(1).cast("long"), rank % 64)
    mark = F.aggregate("ranks", F.lit(0).cast("long"), lambda bits, rank: bits.bitwiseXOR(bit(rank)))
    parts = F.col("apart") + AGREEING
    part = lambda n: F.xxhash64(F.filter("ranks", lambda rank: rank % parts == n))
    return (
        placed.where(most > 0)
        .select("set_id", "category", "size", "ranks", mark.alias("mark"), F.explode(apart).alias("apart"))
        .withColumn("parts", F.transform(F.sequence(F.lit(0), parts - 1), part))
        .select("set_id", "category", "size", "mark", "apart", "parts", F.posexplode("parts").alias("one", "one_hash"))
        .select("set_id", "category", "size", "mark", "apart", "one", "one_hash", F.posexplode("parts").alias("two", "two_hash"))
        .where("one < two")
        .select("set_id", "size", "mark", "apart", F.xxhash64("category", "apart", "one", "two", "one_hash", "two_hash").alias("key"))
    )


def like_sets(sets: DataFrame, likeness: float = LIKENESS) -> DataFrame:
    """Pairs ``of``, ``like`` of different sets with at least that share of ``items`` in common, and their ``likeness``.

    ``sets`` has ``set_id``, ``category`` and ``items``, distinct and not empty. Pairs within
    a category are listed both ways. ``likeness`` is above 0; the lower it is, the more work.
    """
    keys = meeting_keys(sets, likeness)
    a, b = keys.alias("a"), keys.alias("b")
    fits = (F.col("a.set_id") < F.col("b.set_id")) & (most_apart(F.col("a.size"), F.col("b.size"), likeness) == F.col("a.apart"))
    near = F.bit_count(F.col("a.mark").bitwiseXOR(F.col("b.mark"))) <= F.col("a.apart")
    meet = (F.col("a.key") == F.col("b.key")) & (F.col("a.apart") == F.col("b.apart"))
    pairs = a.join(b, meet & fits & near).select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct()
    items = lambda name: sets.select(
        F.col("set_id").alias(name), F.col("category").alias(f"{name}_category"), F.col("items").alias(f"{name}_items")
    )
    common = F.size(F.array_intersect("a_items", "b_items"))
    alike = (
        pairs.join(items("a"), "a")
        .join(items("b"), "b")
        .where("a_category = b_category")
        .select("a", "b", (common / (F.size("a_items") + F.size("b_items") - common)).alias("likeness"))
        .where(F.col("likeness") >= likeness)
    )
    both_ways = F.array(F.struct(F.col("a").alias("of"), F.col("b").alias("like")), F.struct(F.col("b").alias("of"), F.col("a").alias("like")))
    return alike.select(F.inline(both_ways), "likeness")


def cheaper_alternatives(products: DataFrame, likeness: float = LIKENESS) -> DataFrame:
    """For each product the strictly cheaper one of its category with the most similar ingredients, if any is alike.

    ``products`` has one row per product. Those without a price, category or ingredients are
    left out. Of equally similar ones the cheapest is taken, then the least id.
    """
    items = F.array_sort(F.array_distinct(F.filter(ingredient_names("ingredients"), lambda x: x != "")))
    priced = products.where("price_usd is not null and primary_category is not null").select(
        "product_id", "price_usd", F.col("primary_category").alias("category"), items.alias("items")
    )
    priced = checkpointed(priced.where(F.size("items") > 0))
    cheapest = F.min(F.struct("price_usd", "product_id")).alias("cheapest")
    sets = priced.groupBy("category", "items").agg(cheapest).withColumn("set_id", F.col("cheapest.product_id"))
    same = sets.select(F.col("set_id").alias("of"), F.col("set_id").alias("like"), F.lit(1.0).alias("likeness"))
    offers = (
        like_sets(sets, likeness)
        .union(same)
        .join(sets.select(F.col("set_id").alias("like"), "cheapest"), "like")
        .select(F.col("of").alias("set_id"), (-F.col("likeness")).alias("unlike"), "cheapest")
    )
    best = F.min(F.struct("unlike", "cheapest")).alias("best")
    return (
        priced.join(sets.select("category", "items", "set_id"), ["category", "items"])
        .select("product_id", "price_usd", "set_id")
        .join(offers, "set_id")
        .where(F.col("cheapest.price_usd") < F.col("price_usd"))
        .groupBy("product_id", "price_usd")
        .agg(best)
        .select(
            "product_id",
            F.col("best.cheapest.product_id").alias("alternative_id"),
            (-F.col("best.unlike")).alias("likeness"),
            "price_usd",
            F.col("best.cheapest.price_usd").alias("alternative_price"),
        )
    )
