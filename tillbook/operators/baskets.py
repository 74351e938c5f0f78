"""Market basket analysis: find products that are frequently bought together."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import null_to_zero
from tillbook.functions.text import normalize_join_key
from tillbook.operators.frames import lookup_join, union_by_name
from tillbook.operators.masters import build_sku_lookup
from tillbook.operators.sales import is_paid
from tillbook.sources.scratch import materialize


def get_basket_items(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct ``order_id`` and ``product_id`` pairs for sales of known products."""
    sold_lines = lines.filter(is_paid(F.col("base_price")) & (F.col("quantity") > 0))
    order_skus = sold_lines.select(
        "order_id", normalize_join_key("sku").alias("sku_key")
    ).distinct()
    return lookup_join(order_skus, build_sku_lookup(products), "sku_key", "inner").drop(
        "sku_key"
    )


def find_top_co_purchases(
    items: DataFrame, count: int = 5, bulk_size: int = 200
) -> DataFrame:
    """Return each product's top ``count`` partners by number of shared baskets. Counts are exact.

    Ties go to the lower id. A basket's pairs are aggregated map-side and never materialized. For
    bulk orders, with more than ``bulk_size`` products, equivalence classes of products are paired
    instead, in tiles of that size.
    """
    items = materialize(items)
    basket_sizes = materialize(items.groupBy("order_id").count())
    bulk_orders = basket_sizes.filter(F.col("count") > bulk_size)
    regular_items = lookup_join(items, bulk_orders, "order_id", "left_anti")
    bulk_items = lookup_join(items, bulk_orders, "order_id", "left_semi")
    pairs = _merge_bulk_order_counts(
        _count_regular_order_pairs(regular_items), bulk_items, count, bulk_size
    )

    top_pairs = _top_n_per_group(pairs, "product_id", count)
    product_counts = items.groupBy("product_id").count()
    top_pairs = top_pairs.join(
        product_counts.toDF("product_id", "n_product"), "product_id"
    )
    top_pairs = lookup_join(
        top_pairs, product_counts.toDF("partner_id", "n_partner"), "partner_id"
    )
    confidence = F.col("n_together") / F.col("n_product")
    return top_pairs.select(
        "product_id",
        "partner_id",
        "partner_rank",
        "n_together",
        "n_product",
        "n_partner",
        confidence.alias("confidence"),
        (confidence * basket_sizes.count() / F.col("n_partner")).alias("lift"),
    )


def _top_n_per_group(pairs: DataFrame, group_col: str, count: int) -> DataFrame:
    """Keep each group's top pairs. Spark also limits before the shuffle, which avoids skew."""
    rank_window = Window.partitionBy(group_col).orderBy(
        F.desc("n_together"), "partner_id"
    )
    ranked = pairs.withColumn("partner_rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("partner_rank") <= count)


def _count_pairs(tiles: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return (
        tiles.select(F.explode("rows").alias(left_col), "columns")
        .select(left_col, F.explode("columns").alias(right_col))
        .groupBy(left_col, right_col)
        .agg(F.count("*").alias("n_together"))
    )


def _count_regular_order_pairs(items: DataFrame) -> DataFrame:
    baskets = items.groupBy("order_id").agg(F.collect_list("product_id").alias("rows"))
    return _count_pairs(
        baskets.withColumn("columns", F.col("rows")), "product_id", "partner_id"
    )


def _count_class_pairs(order_classes: DataFrame, tile_size: int) -> DataFrame:
    """Count shared orders per class pair. Each order is hash-bucketed, then self-joined into tiles."""
    bucket_counts = order_classes.groupBy("order_id").agg(
        F.ceil(F.count("*") / tile_size).alias("strips")
    )
    bucket = F.pmod(F.xxhash64("class"), F.col("strips")).alias("own")
    bucketed = lookup_join(order_classes, bucket_counts, "order_id").groupBy(
        "order_id", "strips", bucket
    )
    other_bucket = F.explode(F.sequence(F.lit(0), F.col("strips") - 1)).alias("other")
    row_blocks = bucketed.agg(F.collect_list("class").alias("rows")).select(
        "order_id", "own", other_bucket, "rows"
    )
    column_blocks = row_blocks.toDF("order_id", "other", "own", "columns")
    return _count_pairs(
        row_blocks.join(column_blocks, ["order_id", "own", "other"]),
        "class",
        "partner_class",
    )


def _merge_bulk_order_counts(
    pairs: DataFrame, bulk_items: DataFrame, count: int, tile_size: int
) -> DataFrame:
    """Add bulk orders to the pair counts, including top candidates found only in bulk orders.

    Products in the same set of bulk orders, identified by a 128-bit digest, get the same counts
    from them and form an equivalence class. Regular baskets can only increase a count, so a partner
    that shares none with a product is a candidate only if it ranks in the top on bulk orders alone.
    """
    digest_parts = (
        F.bit_xor(F.xxhash64(F.lit(salt), "order_id")).alias(salt) for salt in "ab"
    )
    classes = materialize(
        bulk_items.groupBy("product_id").agg(F.struct(*digest_parts).alias("class"))
    )
    is_not_self_pair = F.col("product_id") != F.col("partner_id")
    if classes.isEmpty():
        return pairs.filter(is_not_self_pair)
    order_classes = (
        lookup_join(bulk_items, classes, "product_id")
        .select("order_id", "class")
        .distinct()
    )
    class_pair_counts = materialize(
        _count_class_pairs(materialize(order_classes), tile_size)
    )

    partners = classes.toDF("partner_id", "partner_class")
    top_class_members = _top_n_per_group(
        partners.withColumn("n_together", F.lit(0)), "partner_class", count + 1
    )
    class_candidates = lookup_join(
        class_pair_counts, top_class_members.select(partners.columns), "partner_class"
    )
    candidate_pairs = lookup_join(
        classes, _top_n_per_group(class_candidates, "class", count + 1), "class"
    )
    pairs = union_by_name(
        pairs, candidate_pairs.select("product_id", "partner_id")
    ).filter(is_not_self_pair)
    pairs = pairs.groupBy("product_id", "partner_id").agg(
        F.sum("n_together").alias("ordinary")
    )
    pairs = lookup_join(
        lookup_join(pairs, classes, "product_id"), partners, "partner_id"
    )
    combined_count = (null_to_zero("ordinary") + null_to_zero("n_together")).alias(
        "n_together"
    )
    pairs = lookup_join(pairs, class_pair_counts, ["class", "partner_class"])
    return pairs.select("product_id", "partner_id", combined_count)
