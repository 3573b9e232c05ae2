"""One entry point per report: ``name(spark, tables_dir, **parameters) -> DataFrame``.

Each takes the folder of raw tables (one Parquet file per table) and returns a
lazy DataFrame; nothing is collected. Clean sales lines come from the sales mart,
which the first report on new raw tables builds (see :mod:`pedalytics.plans.mart`). Defaults are the parameters of the standard reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pedalytics.functions.measures import DEFAULT_INCOME_CUTS, Period
from pedalytics.operators import (
    addons, approx, baskets, bundles, clustering, customers, demand, forecast, growth, inventory, journeys,
    marts, markets, products, quality, retention, returned_goods, summary, trends,
)
from pedalytics.plans.mart import stored_model


# Audits ------------------------------------------------------------------------------
def customer_key_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per customer key in the customer lookup, to expose repeated keys."""
    return quality.key_frequency(stored_model(spark, tables_dir).raw("customer_lookup"),
                                 "customer_key")


def product_key_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per product key in the product lookup, to expose repeated keys."""
    return quality.key_frequency(stored_model(spark, tables_dir).raw("product_lookup"),
                                 "product_key")


def customer_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows lacking a birth date, gender, income or occupation."""
    return quality.customer_null_rows(stored_model(spark, tables_dir))


def order_line_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines lacking a product, customer, territory, line number or quantity."""
    return quality.order_line_null_rows(stored_model(spark, tables_dir))


def order_line_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, distinct-row, distinct-line and dated-row counts of the order-line feed."""
    return quality.duplicate_row_audit(stored_model(spark, tables_dir).raw("order_lines"))


def orphan_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and return rows whose keys match no lookup row."""
    return quality.orphan_key_audit(stored_model(spark, tables_dir))


def feed_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-line rows by days from order date to landing, to size late-line revisions."""
    return quality.feed_lateness_profile(stored_model(spark, tables_dir))


# Derived tables and KPIs ------------------------------------------------------------------
def customer_product_mix(spark: SparkSession, tables_dir: str, period: Period = None
                         ) -> DataFrame:
    """Per buyer, primary and add-on units side by side with the last purchase date."""
    return marts.customer_product_mix(stored_model(spark, tables_dir), period)


def kpi_procedure(spark: SparkSession, tables_dir: str, year: int | None = None,
                  month: int | None = None) -> DataFrame:
    """Lines, units, revenue, markup and buyers for all time, a year, a month or both."""
    return trends.kpi_summary(stored_model(spark, tables_dir), year, month)


def monthly_sales_trend(spark: SparkSession, tables_dir: str, line: str = "all") -> DataFrame:
    """Monthly lines, units, revenue, markup, buyers and products of a product line."""
    return trends.monthly_sales_trend(stored_model(spark, tables_dir), line)


def cumulative_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of monthly revenue over the whole period."""
    return trends.cumulative_revenue(stored_model(spark, tables_dir))


def moving_average_revenue(spark: SparkSession, tables_dir: str, months: int = 3) -> DataFrame:
    """Trailing mean of monthly revenue."""
    return trends.moving_average_revenue(stored_model(spark, tables_dir), months)


def revenue_extreme_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best and worst month by revenue."""
    return summary.revenue_extreme_months(stored_model(spark, tables_dir))


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str, horizon: int = 6
                             ) -> DataFrame:
    """Monthly revenue history and a trend-and-season forecast beyond the last month."""
    return forecast.monthly_revenue_forecast(stored_model(spark, tables_dir), horizon)


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units, revenue and markup per product category, unsold categories included."""
    return products.category_summary(stored_model(spark, tables_dir))


# Customers ----------------------------------------------------------------------------------
def income_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest and lowest annual income among customers."""
    return customers.income_range(stored_model(spark, tables_dir))


def income_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers at each distinct annual income."""
    return customers.income_distribution(stored_model(spark, tables_dir))


def customer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer lookup size as rows and as distinct customers."""
    return customers.customer_count(stored_model(spark, tables_dir))


def new_customers_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers by the calendar year of their first purchase."""
    return customers.new_customers_by_year(stored_model(spark, tables_dir))


def revenue_by_income_band(spark: SparkSession, tables_dir: str,
                           income_cuts: Sequence[float] = DEFAULT_INCOME_CUTS) -> DataFrame:
    """Buyers per income band and primary revenue per buyer."""
    return customers.revenue_by_income_band(stored_model(spark, tables_dir), income_cuts)


def inactive_customer_share(spark: SparkSession, tables_dir: str, period: Period = None
                            ) -> DataFrame:
    """Percentage of customers with no sales line."""
    return customers.inactive_customer_share(stored_model(spark, tables_dir), period)


def primary_only_customers(spark: SparkSession, tables_dir: str, period: Period = None
                           ) -> DataFrame:
    """Known customers who bought the primary line and no add-on."""
    return customers.primary_only_customers(stored_model(spark, tables_dir), period)


def top_customers_by_country(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Top customers by revenue within each country, keeping ties."""
    return customers.top_customers_by_country(stored_model(spark, tables_dir), k)


def bulk_addon_customer_count(spark: SparkSession, tables_dir: str, units_over: int = 20,
                              period: Period = None) -> DataFrame:
    """Count of bulk add-on buyers who never bought the primary line."""
    return customers.bulk_addon_customer_count(stored_model(spark, tables_dir), units_over, period)


def churn_risk_customers(spark: SparkSession, tables_dir: str, units_over: int = 20,
                         idle_days: int = 60, period: Period = None) -> DataFrame:
    """Bulk add-on buyers idle for more than ``idle_days`` days."""
    return customers.churn_risk_customers(stored_model(spark, tables_dir), units_over, idle_days,
                                          period)


def cross_sell_customers(spark: SparkSession, tables_dir: str, min_primary: int = 1,
                         min_addon: int = 10, period: Period = None) -> DataFrame:
    """Buyers of both the primary line and at least ``min_addon`` add-on units."""
    return customers.cross_sell_customers(stored_model(spark, tables_dir), min_primary,
                                          min_addon, period)


def loyal_customers(spark: SparkSession, tables_dir: str, units_over: int = 2,
                    recent_days: int = 100, span_days: int = 300) -> DataFrame:
    """Primary-line buyers with repeated, recent and long-standing purchases."""
    return customers.loyal_customers(stored_model(spark, tables_dir), units_over, recent_days,
                                     span_days)


def same_day_purchase_sequence(spark: SparkSession, tables_dir: str,
                               repeats_only: bool = False) -> DataFrame:
    """Numbers each customer's primary-line lines within a day."""
    return customers.same_day_purchase_sequence(stored_model(spark, tables_dir), repeats_only)


def new_customers_by_income_band(spark: SparkSession, tables_dir: str, year: int = 2022,
                                 income_cuts: Sequence[float] = DEFAULT_INCOME_CUTS
                                 ) -> DataFrame:
    """Per income band, customers whose first purchase falls in ``year``."""
    return customers.new_customers_by_income_band(stored_model(spark, tables_dir), year,
                                                  income_cuts)


def customer_segment_sizes(spark: SparkSession, tables_dir: str, period: Period = None
                           ) -> DataFrame:
    """Head counts of the rule-based customer segments."""
    return summary.customer_segment_sizes(stored_model(spark, tables_dir), period)


def approx_monthly_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct buyers per month."""
    return approx.approx_monthly_distinct_customers(stored_model(spark, tables_dir))


def approx_income_quantiles(spark: SparkSession, tables_dir: str,
                            probabilities: Sequence[float] = approx.DEFAULT_PROBABILITIES
                            ) -> DataFrame:
    """Approximate quantiles of customers' annual income."""
    return approx.approx_income_quantiles(stored_model(spark, tables_dir), probabilities)


def customer_rfm_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Buyers grouped into k-means clusters by recency, frequency and spend."""
    return clustering.customer_rfm_clusters(stored_model(spark, tables_dir), k)


def customer_profile(spark: SparkSession, tables_dir: str, period: Period = None,
                     income_cuts: Sequence[float] = DEFAULT_INCOME_CUTS) -> DataFrame:
    """Every customer with an income band and a line count."""
    return marts.customer_profile(stored_model(spark, tables_dir), income_cuts, period)


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-purchase month's customers who buy again in each later month."""
    return retention.customer_cohort_retention(stored_model(spark, tables_dir))


# Products -----------------------------------------------------------------------------------
def primary_subcategory_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly performance of each primary-line subcategory."""
    return products.primary_subcategory_by_year(stored_model(spark, tables_dir))


def primary_subcategory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time performance of each primary-line subcategory."""
    return products.primary_subcategory_summary(stored_model(spark, tables_dir))


def unsold_products(spark: SparkSession, tables_dir: str, line: str = "primary",
                    period: Period = None) -> DataFrame:
    """Catalogue products of a line with no sale in the period."""
    return products.unsold_products(stored_model(spark, tables_dir), line, period)


def primary_revenue_per_line_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly primary revenue, lines, products and revenue per line."""
    return products.primary_revenue_per_line_by_year(stored_model(spark, tables_dir))


def yoy_velocity_low_price(spark: SparkSession, tables_dir: str, below: float = 1500
                           ) -> DataFrame:
    """Year-on-year change in monthly units of low-priced primary products."""
    return products.yoy_velocity_low_price(stored_model(spark, tables_dir), below)


def yoy_velocity_high_price(spark: SparkSession, tables_dir: str, above: float = 2000
                            ) -> DataFrame:
    """Year-on-year change in monthly units of high-priced primary products."""
    return products.yoy_velocity_high_price(stored_model(spark, tables_dir), above)


def top_products_by_country(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Top primary products by revenue within each country, keeping ties."""
    return products.top_products_by_country(stored_model(spark, tables_dir), k)


def top_products_in_period(spark: SparkSession, tables_dir: str,
                           period: Period = ("2022-01-01", "2022-06-30"), k: int = 10
                           ) -> DataFrame:
    """Best-selling primary products by units in a date range."""
    return products.top_products_in_period(stored_model(spark, tables_dir), period, k)


def lapsed_products(spark: SparkSession, tables_dir: str, year: int = 2020) -> DataFrame:
    """Primary products sold in ``year`` and never after it."""
    return products.lapsed_products(stored_model(spark, tables_dir), year)


def old_vs_new_products(spark: SparkSession, tables_dir: str, launch_year: int = 2020,
                        period: Period = ("2021-07-01", "2022-06-30")) -> DataFrame:
    """Products launched in ``launch_year`` against those launched later."""
    return products.old_vs_new_products(stored_model(spark, tables_dir), launch_year, period)


def evergreen_products(spark: SparkSession, tables_dir: str, first_year: int = 2020,
                       last_year: int = 2022, every_year: bool = False) -> DataFrame:
    """Primary products first sold in one year and last sold in another."""
    return products.evergreen_products(stored_model(spark, tables_dir), first_year, last_year,
                                       every_year)


def product_lifecycle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per primary product: first and last sale year, units and life-cycle flags."""
    return products.product_lifecycle_report(stored_model(spark, tables_dir))


def category_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of total revenue."""
    return summary.category_revenue_share(stored_model(spark, tables_dir))


# Add-ons ------------------------------------------------------------------------------------
def addon_product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units per line, revenue and markup per add-on product."""
    return addons.addon_product_performance(stored_model(spark, tables_dir))


def addon_subcategory_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units per line, revenue and markup per add-on subcategory."""
    return addons.addon_subcategory_performance(stored_model(spark, tables_dir))


def category_sell_through(spark: SparkSession, tables_dir: str, period: Period = None
                          ) -> DataFrame:
    """Listed, sold and unsold add-on products per category."""
    return addons.category_sell_through(stored_model(spark, tables_dir), period)


def addon_sales_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly add-on lines, monthly units, revenue and markup."""
    return addons.addon_sales_by_year(stored_model(spark, tables_dir))


def addon_attach_by_price_band(spark: SparkSession, tables_dir: str, year: int = 2022,
                               low: float = 1000, high: float = 2000) -> DataFrame:
    """Add-on units and revenue of cycle buyers by the price band of their cycles."""
    return addons.addon_attach_by_price_band(stored_model(spark, tables_dir), year, low, high)


def addon_subcategory_productivity(spark: SparkSession, tables_dir: str,
                                   period: Period = None, k: int | None = None) -> DataFrame:
    """Lines per sold product and unsold products per add-on subcategory."""
    return addons.addon_subcategory_productivity(stored_model(spark, tables_dir), period, k)


def top_addon_subcategories(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` add-on subcategories with the most lines per sold product."""
    return addons.top_addon_subcategories(stored_model(spark, tables_dir), k)


def addon_quantity_by_subcategory_band(spark: SparkSession, tables_dir: str, low: float = 20,
                                       high: float = 50) -> DataFrame:
    """Mean units per line of add-on products by subcategory and price band."""
    return addons.addon_quantity_by_subcategory_band(stored_model(spark, tables_dir), low, high)


def addon_quantity_by_price_band(spark: SparkSession, tables_dir: str, low: float = 20,
                                 high: float = 50) -> DataFrame:
    """Mean units per line of add-on products by price band."""
    return addons.addon_quantity_by_price_band(stored_model(spark, tables_dir), low, high)


def top_addon_products(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Add-on products with the most units."""
    return addons.top_addon_products(stored_model(spark, tables_dir), k)


def bottom_addon_products(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Sold add-on products with the fewest units."""
    return addons.bottom_addon_products(stored_model(spark, tables_dir), k)


def addon_line_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-on-year percentage change in add-on lines."""
    return addons.addon_line_growth(stored_model(spark, tables_dir))


def unsold_share_by_category(spark: SparkSession, tables_dir: str, period: Period = None
                             ) -> DataFrame:
    """Unsold add-on products as a percentage of those listed, per category."""
    return summary.unsold_share_by_category(stored_model(spark, tables_dir), period)


# Countries and returns ---------------------------------------------------------------------
def country_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded lines, units, revenue, mean price and markup per country."""
    return markets.country_performance(stored_model(spark, tables_dir))


def return_rate_by_subcategory(spark: SparkSession, tables_dir: str, k: int | None = 10,
                               digits: int = 2) -> DataFrame:
    """Returned units as a percentage of sold units per subcategory, highest first."""
    return markets.return_rate_by_subcategory(stored_model(spark, tables_dir), k, digits)


def return_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean of subcategory return rates per category."""
    return markets.return_rate_by_category(stored_model(spark, tables_dir))


def return_rate_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return records as a percentage of sold units per country."""
    return markets.return_rate_by_country(stored_model(spark, tables_dir))


def return_rate_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return records as a percentage of sales lines per calendar year."""
    return markets.return_rate_by_year(stored_model(spark, tables_dir))


def high_return_subcategories(spark: SparkSession, tables_dir: str, threshold: float = 3.5
                              ) -> DataFrame:
    """Subcategories whose return rate exceeds ``threshold``."""
    return markets.high_return_subcategories(stored_model(spark, tables_dir), threshold)


def country_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: sales performance together with its return rate."""
    return markets.country_scorecard(stored_model(spark, tables_dir))


def order_basket_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and units per year, basket size in lines, and whether the order has a cycle."""
    return baskets.order_basket_size(stored_model(spark, tables_dir))


def stock_to_order_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days goods sat in stock before they were ordered, per order year and subcategory."""
    return inventory.stock_to_order_days(stored_model(spark, tables_dir))


def return_lag_by_subcategory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly returns against sales of the same subcategory and territory in earlier months."""
    return retention.return_lag_by_subcategory(stored_model(spark, tables_dir))


# Bundles, growth and what customers do next ---------------------------------------------
def product_bundle_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought in one order, with how much more often than by chance."""
    return bundles.product_bundle_pairs(stored_model(spark, tables_dir))


def cross_sell_offers(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The best add-ons to offer each customer who owns only cycles."""
    return bundles.cross_sell_offers(stored_model(spark, tables_dir), k)


def like_for_like_growth(spark: SparkSession, tables_dir: str, months: int = 12) -> DataFrame:
    """Revenue per country and subcategory against the same months a year before."""
    return growth.like_for_like_growth(stored_model(spark, tables_dir), months)


def revenue_by_income_at_purchase(spark: SparkSession, tables_dir: str,
                                  cuts: Sequence[float] = DEFAULT_INCOME_CUTS) -> DataFrame:
    """Cycle revenue per buyer by the income customers had when they bought."""
    return growth.revenue_by_income_at_purchase(stored_model(spark, tables_dir), cuts)


def unusual_return_rates(spark: SparkSession, tables_dir: str, weight: int = 5, limit: float = 1.5) -> DataFrame:
    """Products returned far more often than their category, weighed by volume."""
    return returned_goods.unusual_return_rates(stored_model(spark, tables_dir), weight, limit)


def repurchase_prediction(spark: SparkSession, tables_dir: str, horizon_days: int = 60) -> DataFrame:
    """Each customer's chance of buying again within the horizon, learned only from earlier sales."""
    return journeys.repurchase_prediction(stored_model(spark, tables_dir), horizon_days)


def paths_after_first_cycle(spark: SparkSession, tables_dir: str, max_steps: int = 3, min_pct: int = 5) -> DataFrame:
    """What customers buy after their first cycle, in which order and how soon."""
    return journeys.paths_after_first_cycle(stored_model(spark, tables_dir), max_steps, min_pct)


def new_cycle_buyer_origin(spark: SparkSession, tables_dir: str, launch_year: int = 2020) -> DataFrame:
    """Whether buyers of newly launched cycles already owned one."""
    return journeys.new_cycle_buyer_origin(stored_model(spark, tables_dir), launch_year)


def demand_forecast_by_product(spark: SparkSession, tables_dir: str, months: int = 6) -> DataFrame:
    """Next month's expected units of every product in every territory, tested on the months before it."""
    return demand.demand_forecast_by_product(stored_model(spark, tables_dir), months)
