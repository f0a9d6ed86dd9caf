"""What people have in common by the products they review: product sets and rings of reviewers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.joins import matched_reviews
from revlens.sources.storage import checkpointed


def frequent_sets(held: DataFrame, least: int) -> DataFrame:
    """``items`` and ``freq`` of all sets of products that at least ``least`` reviewers hold.

    ``held`` has distinct ``author_id`` and ``product_id``. Two frequent sets of one size that one person
    holds, and that differ in their last product only, make a set of the next size. So no
    set is counted that has an infrequent part with the same first products.
    """
    held = held.select("author_id", F.array("product_id").alias("items"))
    found = None
    while True:
        sets = checkpointed(held.groupBy("items").agg(F.count("*").alias("freq")).where(F.col("freq") >= least))
        found = sets if found is None else found.unionByName(sets)
        if sets.isEmpty():
            return found
        held = checkpointed(held.join(sets, "items", "left_semi"))
        head, last = F.slice("items", F.lit(1), F.size("items") - 1), F.element_at("items", -1)
        one = held.select("author_id", head.alias("head"), last.alias("last"))
        pairs = one.join(one.withColumnRenamed("last", "next"), ["author_id", "head"]).where("last < next")
        held = pairs.select("author_id", F.concat("head", F.array("last", "next")).alias("items"))


def products_reviewed_together(
    catalogue: DataFrame, reviews: DataFrame, one_in: int = 1000, min_reviewers: int = 10
) -> DataFrame:
    """Sets of products that the same people review, and how strongly some point to another.

    A set is frequent if at least one in ``one_in`` reviewers, and at least ``min_reviewers``, reviewed
    all of it. Each product of a frequent set is in turn the ``consequent`` of the others.
    """
    pairs = matched_reviews(catalogue, reviews).where("author_id is not null").select("author_id", "product_id")
    pairs = checkpointed(pairs.distinct())
    everyone = pairs.select("author_id").distinct().count()
    sets = frequent_sets(pairs, max(min_reviewers, -(-everyone // one_in)))

    rules = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("reviewers"), F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    # Every part of a frequent set is frequent itself, so both joins find a partner.
    given = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("given"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("alone"))
    confidence = F.col("reviewers") / F.col("given")
    return (
        rules.join(given, "antecedent")
        .join(single, "consequent")
        .select(
            "antecedent",
            "consequent",
            "reviewers",
            confidence.alias("confidence"),
            (confidence / (F.col("alone") / F.lit(everyone))).alias("lift"),
        )
    )


def products_of_either(pairs: DataFrame, popular: DataFrame) -> DataFrame:
    """``a``, ``b`` and each ``product_id`` that ``popular`` has for one of them, twice if it has it for both."""
    ways = [pairs.join(popular.withColumnRenamed("author_id", name), name) for name in ("a", "b")]
    return ways[0].unionByName(ways[1])


def reviewer_links(visits: DataFrame, min_products: int, max_days: int) -> DataFrame:
    """Pairs of reviewers (``a`` before ``b``) who reviewed enough products within days of each other.

    ``visits`` has ``author_id``, ``product_id`` and ``day``, a number. Products are ordered by popularity.
    Of the products that link two people, the least popular one is never among the
    ``min_products - 1`` most popular ones that either of them reviewed. So pairs are sought only
    where both have a product beyond those. That leaves out nobody, but spares the pairs of
    people who merely bought the same bestsellers. What else a pair can have in common are the
    few most popular products of either, so nobody's whole list is compared with others.
    """
    products = visits.groupBy("product_id").agg(F.count_distinct("author_id").alias("popularity"))
    person = Window.partitionBy("author_id")
    place = F.dense_rank().over(person.orderBy(F.col("popularity").desc(), "product_id"))
    placed = visits.join(products, "product_id").withColumns({"place": place, "visits": F.count("*").over(person)})
    placed = checkpointed(placed.select("author_id", "product_id", "day", "place", "visits"))

    # Days at most max_days apart lie in the same span or in neighbouring ones.
    span = F.floor(F.col("day") / (max_days + 1))
    near = F.abs(F.col("day_a") - F.col("day_b")) <= max_days

    def of(name: str, rows: DataFrame, *spans: Column) -> DataFrame:
        """``rows`` as those of person ``name``, each once for each of ``spans``."""
        return rows.select(
            F.col("author_id").alias(name),
            "product_id",
            F.explode(F.array(*spans)).alias("span"),
            F.col("day").alias(f"day_{name}"),
            F.struct("visits", "author_id").alias(f"rank_{name}"),
        )

    # Of each pair, a has fewer visits, so that b's many visits to a product are never all listed.
    rare = placed.where(F.col("place") >= min_products)
    met = of("a", rare, span).join(of("b", rare, span - 1, span, span + 1), ["product_id", "span"])
    met = checkpointed(met.where(near & (F.col("rank_a") < F.col("rank_b"))).select("a", "b", "product_id").distinct())

    popular = placed.where(F.col("place") < min_products).select("author_id", "product_id").distinct()
    also = products_of_either(met.select("a", "b").distinct(), popular).join(of("a", placed, span), ["a", "product_id"])
    also = also.join(of("b", placed, span - 1, span, span + 1), ["b", "product_id", "span"]).where(near)
    shared = met.union(also.select("a", "b", "product_id"))
    counts = shared.groupBy("a", "b").agg(F.count_distinct("product_id").alias("products"))
    return counts.where(F.col("products") >= min_products).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select("b", "a"))


def well_linked(links: DataFrame, min_links: int) -> DataFrame:
    """``links`` without the people who have fewer than ``min_links``, removed until all have enough."""
    links = checkpointed(links)
    left = links.count()
    while left:
        enough = _both_ways(links).groupBy("a").count().where(F.col("count") >= min_links).select("a")
        links = checkpointed(links.join(enough, "a", "left_semi").join(enough.select(F.col("a").alias("b")), "b", "left_semi"))
        before, left = left, links.count()
        if left == before:
            break
    return links


def connected_groups(links: DataFrame) -> DataFrame:
    """``a`` and ``group``, the least id among all that are connected with it.

    In each round, everyone takes the least group among their neighbours' and then that
    group's own group, so groups spread over long chains in few rounds.
    """
    edges = _both_ways(links)
    groups = checkpointed(edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("group")))
    while True:
        theirs = groups.select(F.col("a").alias("b"), F.col("group").alias("theirs"))
        least = edges.join(theirs, "b").groupBy("a").agg(F.min("theirs").alias("least"))
        own = groups.join(least, "a").select("a", F.least("group", "least").alias("group"), F.col("group").alias("before"))
        own = checkpointed(own)
        jump = own.select(F.col("a").alias("group"), F.col("group").alias("next"))
        changed = checkpointed(own.join(jump, "group").select("a", F.col("next").alias("group"), "before"))
        groups = changed.select("a", "group")
        if changed.where(F.col("group") != F.col("before")).isEmpty():
            return groups


def reviewer_rings(
    catalogue: DataFrame, reviews: DataFrame, min_products: int = 3, max_days: int = 7, min_links: int = 2
) -> DataFrame:
    """Groups of people who keep reviewing the same products within days of each other.

    Two people are linked by ``min_products`` products that both reviewed at most ``max_days`` days
    apart. Those with fewer than ``min_links`` links are left out, again and again, until all have enough.
    """
    known = [F.col(name).isNotNull() for name in ("author_id", "submission_time")]
    visits = matched_reviews(catalogue, reviews).where(reduce(lambda x, y: x & y, known))
    visits = visits.select("author_id", "product_id", F.unix_date("submission_time").alias("day")).distinct()
    # Who reviewed fewer products can't be linked.
    busy = visits.groupBy("author_id").agg(F.count_distinct("product_id").alias("n")).where(F.col("n") >= min_products)
    visits = checkpointed(visits.join(busy, "author_id", "left_semi"))
    links = well_linked(reviewer_links(visits, min_products, max_days), min_links)
    members = _both_ways(links).groupBy("a").agg(F.count("*").alias("links")).join(connected_groups(links), "a")
    sizes = members.groupBy("group").agg(F.count("*").alias("ring_size"))
    return members.join(sizes, "group").select(
        F.col("a").alias("author_id"), F.col("group").alias("ring_id"), "links", "ring_size"
    )
