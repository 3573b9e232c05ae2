"""Customers over time: who buys again soon, what follows a first cycle, and who buys new cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.sources.tables import SalesModel, brought_together

#: Customers that a customer's own buying rate counts as, against what others like them did.
OWN_RATE_WEIGHT = 20


def repurchase_prediction(m: SalesModel, horizon_days: int = 60) -> DataFrame:
    """Per customer, the chance of buying again within ``horizon_days`` after the cutoff, which lies
    that many days before the last order, and whether they did.

    A customer's past orders give a rate, and with it a chance. How such chances came true is
    learned one horizon earlier, from customers with like rates and like days since their last
    order. Nothing after the cutoff is used."""
    lines = m.sales.where("customer_key is not null and order_date is not null")
    cutoff = F.date_sub(lines.agg(F.max("order_date")).scalar(), horizon_days)
    days = {"now": cutoff, "then": F.date_sub(cutoff, horizon_days)}
    date = F.col("order_date")
    orders = lines.groupBy("customer_key", "order_number").agg(
        F.min(date).alias("first"), F.max(date).alias("last"),
        *(F.max(F.when(date <= day, date)).alias(f"last_{name}") for name, day in days.items()))
    customers = orders.groupBy("customer_key").agg(
        F.min("first").alias("first"), (F.max("last") > cutoff).alias("bought_again"),
        *(F.count(f"last_{name}").alias(f"orders_{name}") for name in days),
        *(F.max(f"last_{name}").alias(f"last_{name}") for name in days)).where("orders_now > 0")

    def described(name: str) -> DataFrame:
        day = days[name]
        rate = F.col(f"orders_{name}") / (F.datediff(day, "first") + horizon_days)
        idle = F.datediff(day, f"last_{name}")
        return customers.where(F.col(f"orders_{name}") > 0).select(
            "*", (1 - F.exp(-rate * horizon_days)).alias("own"), idle.alias("idle")).withColumn(
            "alike", F.struct(F.floor(F.col("own") * 20).alias("rate"), F.floor(F.log2(1 + F.col("idle") / 15)).alias("idle")))

    came_back = F.col("last_now") > days["then"]
    learned = described("then").groupBy("alike").agg(F.count(F.lit(1)).alias("seen"), F.count_if(came_back).alias("returned"))
    chance = ((F.coalesce("returned", F.lit(0)) + OWN_RATE_WEIGHT * F.col("own"))
              / (F.coalesce("seen", F.lit(0)) + OWN_RATE_WEIGHT))
    return described("now").join(learned, "alike", "left").select(
        "customer_key", F.col("orders_now").alias("orders"), F.col("idle").alias("days_since_last"), "bought_again",
        chance.alias("probability"))


def paths_after_first_cycle(m: SalesModel, max_steps: int = 3, min_pct: int = 5) -> DataFrame:
    """Subcategories that at least ``min_pct`` percent of cycle buyers buy in this order after the day
    of their first cycle, with the median days until the path is complete.

    Each customer's purchases are brought together once. Paths then grow step by step within a
    customer, to the earliest day on which each subcategory can follow. Only frequent paths go on,
    since no longer path has more followers."""
    kinds = m.catalogue.where("subcategory_key is not null").select("product_key", "subcategory_key")
    bought = (brought_together(m.sales, "customer_key").where("customer_key is not null and order_date is not null")
              .join(kinds, "product_key").groupBy("customer_key", "subcategory_key")
              .agg(F.collect_set("order_date").alias("days")))
    first = F.min(F.when(m.is_primary(), F.array_min("days"))).alias("start")
    owners = (bought.groupBy("customer_key").agg(first, F.collect_list(F.struct("subcategory_key", "days")).alias("bought"))
              .where("start is not null"))
    total = owners.agg(F.count(F.lit(1))).scalar()
    ends = owners.select("start", "bought", F.lit("").alias("path"), F.col("start").alias("reached"))
    found = None
    for _ in range(max_steps):
        step = F.concat_ws(">", F.nullif("path", F.lit("")), F.col("next.subcategory_key").cast("string"))
        later = F.filter("next.days", lambda day: day > F.col("reached"))
        reached = (ends.select("*", F.explode("bought").alias("next"))
                   .select("start", "bought", step.alias("path"), F.array_min(later).alias("reached"))
                   .where("reached is not null"))
        frequent = (reached.groupBy("path").agg(
                        F.count(F.lit(1)).alias("customers"),
                        F.median(F.datediff("reached", "start")).cast("double").alias("median_days"))
                    .where(F.col("customers") * 100 >= total * min_pct))
        found = frequent if found is None else found.unionByName(frequent)
        ends = reached.join(F.broadcast(frequent.select("path")), "path", "left_semi")
    return found


def new_cycle_buyer_origin(m: SalesModel, launch_year: int = 2020) -> DataFrame:
    """Per cycle first sold after ``launch_year``, how many buyers already owned a cycle of its own or
    of another subcategory, and how many were new to cycles."""
    cycles = m.catalogue.where(m.is_primary()).select("product_key", "subcategory_key")
    lines = m.sales.where("order_date is not null").join(cycles, "product_key")
    launched = lines.groupBy("product_key").agg(F.min("order_date").alias("launch")).where(F.year("launch") > launch_year)
    firsts = (lines.where("customer_key is not null").groupBy("customer_key", "product_key", "subcategory_key")
              .agg(F.min("order_date").alias("day")))
    # A customer's first purchases by subcategory say what they owned on any later day.
    owned = (firsts.groupBy("customer_key", "subcategory_key").agg(F.min("day").alias("day")).groupBy("customer_key")
             .agg(F.collect_list(F.struct("subcategory_key", "day")).alias("owned")))
    earlier = F.filter("owned", lambda o: o["day"] < F.col("day"))
    same = F.exists(earlier, lambda o: o["subcategory_key"] == F.col("subcategory_key"))
    new = m.small("product_lookup", launched.select("product_key"))
    return (firsts.join(new, "product_key", "left_semi").join(owned, "customer_key")
            .select("product_key", "subcategory_key", same.alias("same"), (F.size(earlier) > 0).alias("any"))
            .groupBy("product_key", "subcategory_key")
            .agg(F.count(F.lit(1)).alias("buyers"), F.count_if("same").alias("same_subcategory"),
                 F.count_if(F.col("any") & ~F.col("same")).alias("other_subcategory"),
                 F.count_if(~F.col("any")).alias("first_cycle")))
