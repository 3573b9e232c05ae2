"""Products bought together: bundles within an order, and add-ons to offer cycle owners.

Baskets, not lines, are paired. Equal baskets are counted first, so a popular
combination is paired once however many orders hold it, and no fact table is
joined with itself. A basket never exceeds the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.functions.measures import exact_ratio
from pedalytics.sources.tables import SalesModel, brought_together


def product_bundle_pairs(m: SalesModel) -> DataFrame:
    """Pairs of catalogue products that share an order, with the orders that hold both and either,
    and how much more often they meet than by chance (lift)."""
    listed = m.small("product_lookup", m.raw("product_lookup").select("product_key").distinct())
    baskets = (brought_together(m.sales, "order_number").join(listed, "product_key", "left_semi").groupBy("order_number")
               .agg(F.sort_array(F.collect_set("product_key")).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("orders")))
    each = baskets.select("orders", "basket", F.posexplode("basket").alias("place", "product_a"))
    held = each.groupBy("product_a").agg(F.sum("orders").alias("orders_a"))
    rest = F.slice("basket", F.col("place") + 2, F.size("basket"))
    pairs = (each.select("product_a", "orders", F.explode(rest).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders_together")))
    total = baskets.agg(F.sum("orders")).scalar()
    return (pairs.join(held, "product_a")
            .join(held.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    exact_ratio(F.col("orders_together") * total,
                                F.col("orders_a").cast("decimal(19,0)") * F.col("orders_b")).alias("lift")))


def cross_sell_offers(m: SalesModel, k: int = 3) -> DataFrame:
    """The ``k`` add-ons to offer each known customer who owns cycles but no add-on.

    An add-on scores the buyers it shares with each of the customer's cycles. Customers with the
    same cycles get the same offers, which are worked out once for all of them."""
    kinds = m.catalogue.where("subcategory_key is not null").select(
        "product_key", m.is_primary().alias("is_cycle"))
    owned = (m.sales.where("customer_key is not null").join(kinds, "product_key").groupBy("customer_key")
             .agg(F.sort_array(F.collect_set(F.when(F.col("is_cycle"), F.col("product_key")))).alias("cycles"),
                  F.collect_set(F.when(~F.col("is_cycle"), F.col("product_key"))).alias("addons"))
             .where(F.size("cycles") > 0))
    together = (owned.select(F.explode("cycles").alias("cycle"), "addons")
                .select("cycle", F.explode("addons").alias("product_key"))
                .groupBy("cycle", "product_key").agg(F.count(F.lit(1)).alias("buyers")))
    targets = owned.where(F.size("addons") == 0).join(m.customers.select("customer_key"), "customer_key", "left_semi")
    scores = (targets.select("cycles").distinct().select("cycles", F.explode("cycles").alias("cycle"))
              .join(together, "cycle").groupBy("cycles", "product_key").agg(F.sum("buyers").alias("score")))
    best = Window.partitionBy("cycles").orderBy(F.desc("score"), "product_key")
    offers = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return targets.join(offers, "cycles").select("customer_key", "rank", "product_key", "score")
