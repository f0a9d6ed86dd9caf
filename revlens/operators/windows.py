"""Rankings within groups and per-product review histories.

Rankings run on small aggregated tables (one row per product or product name),
so their windows are cheap. A per-product history (running counts and means,
previous ratings, gaps between reviews) is computed in (product, day) blocks:
block totals come from an aggregation, offsets from a window over the small
block table, and rows are ordered only within their block, so a product holding
a large share of all reviews is spread over many tasks. Picking one review per
group (the newest, for instance) is an aggregation with ``max_by`` instead of
a window, so partial aggregation spreads a hot group over all tasks.

Ties are always broken, so every result is deterministic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from revlens.operators.joins import catalogue_ids, product_attributes
from revlens.operators.metrics import catalogue_rows_with_stats
from revlens.sources.storage import checkpointed


def _mean(total: Column, count: Column) -> Column:
    return F.try_divide(total, count.cast("double"))


def rating_by_product(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean review rating per distinct (product id, name, primary category) catalogue combination.

    Each review counts once for its product id, however many catalogue rows
    the id has.
    """
    stats = reviews.groupBy("product_id").agg(F.avg("rating").alias("avg_rating"))
    combos = catalogue.select("product_id", "product_name", "primary_category").distinct()
    return combos.join(stats, "product_id", "inner").select(
        "product_id", "product_name", "primary_category", "avg_rating"
    )


def _rating_desc() -> Column:
    return F.round("avg_rating", 6).desc_nulls_last()


def best_product_per_category(ratings: DataFrame) -> DataFrame:
    """The single highest-rated row of each primary category, with rank 1."""
    w = Window.partitionBy("primary_category").orderBy(
        _rating_desc(), F.col("product_id").asc(), F.col("product_name").asc_nulls_last()
    )
    return ratings.withColumn("rank", F.row_number().over(w)).where(F.col("rank") == 1)


def _ranked_by_value(ratings: DataFrame, rank: Callable[[WindowSpec], Column]) -> DataFrame:
    """Give every row the rank of its rating within its category.

    Ranks are worked out on the distinct ratings of a category, not its products. The
    ratings are stored first, as a mean computed twice may differ in its last digit.
    """
    ratings = checkpointed(ratings)
    rating = F.round("avg_rating", 6)
    values = ratings.groupBy(F.col("primary_category").alias("_category"), rating.alias("_rating")).agg(
        F.count("*").alias("_rows")
    )
    best_first = Window.partitionBy("_category").orderBy(F.col("_rating").desc_nulls_last())
    values = values.select("_category", "_rating", rank(best_first).cast("int").alias("rank"))
    same = F.col("primary_category").eqNullSafe(F.col("_category")) & rating.eqNullSafe(F.col("_rating"))
    return ratings.join(values, same).select(*ratings.columns, "rank")


def rank_in_category(ratings: DataFrame) -> DataFrame:
    """Rank rows within their primary category; equal ratings share a rank and leave gaps."""
    return _ranked_by_value(ratings, lambda best_first: F.sum("_rows").over(best_first) - F.col("_rows") + 1)


def dense_rank_in_category(ratings: DataFrame) -> DataFrame:
    """Rank rows within their primary category; equal ratings share a rank, no gaps."""
    return _ranked_by_value(ratings, lambda best_first: F.row_number().over(best_first))


def numbered(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Add ``rank``: each row's position in its group, from 1. ``order`` must leave no ties.

    Rows are sorted across all partitions and numbered within each, then every
    partition adds the group's rows in the partitions before it, so a large group is
    never sorted by one task.
    """
    placed = rows.repartitionByRange(F.col(group), *order).withColumn("_part", F.spark_partition_id())
    placed = checkpointed(placed)
    parts = placed.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(F.count("*").alias("_rows"))
    so_far = F.sum("_rows").over(Window.partitionBy("_group").orderBy("_of"))
    parts = parts.select("_group", "_of", (so_far - F.col("_rows")).alias("_before"))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of"))
    return (
        placed.withColumn("_row", within)
        .join(parts, same)
        .select(*rows.columns, (F.col("_before") + F.col("_row")).cast("int").alias("rank"))
    )


def position_in_category(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean rating per (product name, primary category) over joined rows, numbered best first."""
    rows = catalogue_rows_with_stats(catalogue, reviews, ["product_name", "primary_category"])
    groups = rows.groupBy("product_name", "primary_category").agg(
        _mean(F.sum("rating_sum"), F.sum("n_rated")).alias("avg_rating")
    )
    order = [_rating_desc(), F.col("product_name").asc_nulls_last()]
    return numbered(groups, "primary_category", order).select("rank", "product_name", "primary_category", "avg_rating")


def top_products_per_brand(catalogue: DataFrame, reviews: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best-rated product names of each catalogue brand."""
    rows = catalogue_rows_with_stats(catalogue, reviews, ["product_name", "brand_name"])
    groups = rows.groupBy("product_name", "brand_name").agg(
        _mean(F.sum("rating_sum"), F.sum("n_rated")).alias("avg_rating")
    )
    w = Window.partitionBy("brand_name").orderBy(_rating_desc(), F.col("product_name").asc_nulls_last())
    return groups.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def _newest_first_key() -> Column:
    """Ordering key where the largest value is the newest review: dated before undated, then latest date, then highest id."""
    return F.struct(
        F.col("submission_time").isNotNull(), F.col("submission_time"), F.col("review_id")
    )


def latest_review(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """The newest clean review of each reviewed catalogue product.

    Newest means the latest date, undated reviews last, ties by the highest
    review id.
    """
    picked = reviews.groupBy("product_id").agg(
        F.max_by(F.struct("review_title", "submission_time"), _newest_first_key()).alias("_r")
    )
    names = product_attributes(catalogue, ["product_name"])
    return picked.join(names, "product_id", "inner").select(
        "product_name",
        F.col("_r.review_title").alias("review_title"),
        F.col("_r.submission_time").alias("submission_time"),
        "product_id",
        F.lit(1).alias("rank"),
    )


def latest_review_per_author_product(reviews: DataFrame) -> DataFrame:
    """Each reviewer's newest review of each product, all review columns kept."""
    cols = reviews.columns
    keyed = reviews.where(F.col("author_id").isNotNull() & F.col("product_id").isNotNull())
    picked = keyed.groupBy("author_id", "product_id").agg(
        F.max_by(F.struct(*cols), _newest_first_key()).alias("_r")
    )
    return picked.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def _history(catalogue: DataFrame, reviews: DataFrame, review_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    narrow = reviews.select("product_id", "review_id", "submission_time", *review_cols).join(
        catalogue_ids(catalogue), "product_id", "left_semi"
    )
    dims = product_attributes(catalogue, ["product_name", "reviews"])
    return narrow, dims


# Per-product histories are computed in blocks so that a product holding a
# large share of all reviews is spread over many tasks. A block is one product,
# one day and one range of review ids (ids within a day are in review order, so
# ranges keep the order):
#   1. aggregate each block (count, rated count, rating sum, last rating), and
#      the blocks of each day;
#   2. one window over a product's days and one over the blocks of a day give
#      each block the totals of all blocks before it;
#   3. rows are numbered only within their block and the block offsets added.
# Undated reviews come first in their product.

# Review ids per block range within one product and day.
ID_RANGE = 1 << 16
_BLOCK = ["product_id", "submission_time", "_id_range"]


def _with_range(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_id_range", F.floor(F.col("review_id") / ID_RANGE))


def _block_join(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    b = blocks.select(
        F.col("product_id").alias("_bp"), F.col("submission_time").alias("_bd"), F.col("_id_range").alias("_br"),
        *[c for c in blocks.columns if c not in _BLOCK],
    )
    cond = (
        (rows["product_id"] == b["_bp"])
        & rows["submission_time"].eqNullSafe(b["_bd"])
        & rows["_id_range"].eqNullSafe(b["_br"])
    )
    return rows.join(b, cond, "inner").drop("_bp", "_bd", "_br")


def _earlier(rows: DataFrame, group: list[str], order: str, prefix: str) -> DataFrame:
    """Add the totals of the rows before each one in its group, and the rating just before it."""
    w = Window.partitionBy(*group).orderBy(F.col(order).asc_nulls_first())
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumns(
        {
            **{f"{prefix}{c}": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("_n", "_rated", "_sum")},
            f"{prefix}_last": F.lag("_last_rating").over(w),
            f"{prefix}_first": F.row_number().over(w) == 1,
        }
    )


def history_blocks(rows: DataFrame) -> DataFrame:
    """Per block: the totals of all earlier blocks of its product, and the rating before it."""
    blocks = rows.groupBy(*_BLOCK).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("rating").alias("_rated"),
        F.sum("rating").alias("_sum"),
        F.max_by("rating", "review_id").alias("_last_rating"),
    )
    days = blocks.groupBy(F.col("product_id").alias("_product"), F.col("submission_time").alias("_day")).agg(
        *[F.sum(c).alias(c) for c in ("_n", "_rated", "_sum")],
        F.max_by("_last_rating", "_id_range").alias("_last_rating"),
    )
    days = _earlier(days, ["_product"], "_day", "_days").drop("_n", "_rated", "_sum", "_last_rating")
    blocks = _earlier(blocks, ["product_id", "submission_time"], "_id_range", "_day")
    same_day = (F.col("product_id") == F.col("_product")) & F.col("submission_time").eqNullSafe(F.col("_day"))
    return blocks.join(days, same_day).select(
        *_BLOCK,
        (F.col("_days_n") + F.col("_day_n")).alias("_n_before"),
        (F.col("_days_rated") + F.col("_day_rated")).alias("_rated_before"),
        (F.col("_days_sum") + F.col("_day_sum")).alias("_sum_before"),
        F.when(F.col("_day_first"), F.col("_days_last")).otherwise(F.col("_day_last")).alias("_prev_block_rating"),
    )


def _within_block() -> Window:
    return Window.partitionBy(*_BLOCK).orderBy(F.col("review_id").asc())


def running_review_count(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per product and review in date order (undated first): the running count of its reviews."""
    narrow, dims = _history(catalogue, reviews, ["rating"])
    narrow = _with_range(narrow)
    rows = _block_join(narrow, history_blocks(narrow))
    counted = rows.withColumn(
        "running_total_reviews", (F.col("_n_before") + F.row_number().over(_within_block())).cast("bigint")
    )
    return counted.join(dims, "product_id", "inner").select(
        "product_id",
        "product_name",
        "review_id",
        "submission_time",
        F.col("reviews").alias("review_count"),
        "running_total_reviews",
    )


def rating_change(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per product and review in date order: the previous review's rating and the difference."""
    narrow, dims = _history(catalogue, reviews, ["rating"])
    narrow = _with_range(narrow)
    rows = _block_join(narrow, history_blocks(narrow))
    w = _within_block()
    first_in_block = F.row_number().over(w) == 1
    prev = F.when(first_in_block, F.col("_prev_block_rating")).otherwise(F.lag("rating", 1).over(w))
    changed = rows.withColumn("previous_rating", prev).withColumn(
        "rating_difference", F.col("rating") - F.col("previous_rating")
    )
    return changed.join(dims, "product_id", "inner").select(
        "product_id", "product_name", "review_id", "submission_time", "rating",
        "previous_rating", "rating_difference",
    )


def running_average_rating(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per product and review in date order: the mean rating of this and all earlier reviews."""
    narrow, dims = _history(catalogue, reviews, ["rating"])
    narrow = _with_range(narrow)
    rows = _block_join(narrow, history_blocks(narrow))
    upto = _within_block().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.col("_sum_before") + F.coalesce(F.sum("rating").over(upto), F.lit(0.0))
    rated = F.col("_rated_before") + F.count("rating").over(upto)
    averaged = rows.withColumn("running_avg_rating", F.when(rated > 0, total / rated))
    return averaged.join(dims, "product_id", "inner").select(
        "product_id", "product_name", "review_id", "submission_time", "rating", "running_avg_rating"
    )


def days_between_reviews(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per product and dated review: days since the previous dated review and until the next.

    Reviews of the same day are 0 days apart, so only the first and last review
    of each (product, day) look at the neighbouring days; no per-review window
    is needed.
    """
    narrow, _ = _history(catalogue, reviews.where(F.col("submission_time").isNotNull()), [])
    day = ["product_id", "submission_time"]
    days = narrow.groupBy(*day).agg(F.min("review_id").alias("_first"), F.max("review_id").alias("_last"))
    order = Window.partitionBy("product_id").orderBy("submission_time")
    days = days.select(
        *day, "_first", "_last",
        F.lag("submission_time", 1).over(order).alias("_prev_day"),
        F.lead("submission_time", 1).over(order).alias("_next_day"),
    )
    rows = narrow.join(days, day, "inner")
    return rows.select(
        "product_id",
        "review_id",
        "submission_time",
        F.when(F.col("review_id") == F.col("_first"), F.date_diff("submission_time", "_prev_day"))
        .otherwise(F.lit(0))
        .alias("days_since_previous"),
        F.when(F.col("review_id") == F.col("_last"), F.date_diff("_next_day", "submission_time"))
        .otherwise(F.lit(0))
        .alias("days_to_next"),
    )
