"""Every report with a SQL restatement returns the same rows as that SQL.

Both run over the odd dataset (NULLs, repeated rows, repeated keys, unknown
keys) and over sf0.01.
"""

import pytest

from pedalytics.operators import (
    addons_sql, baskets_sql, bundles_sql, customers_sql, growth_sql, inventory_sql, journeys_sql,
    markets_sql, products_sql, quality_sql, returned_goods_sql, trends_sql,
)
from pedalytics.plans import jobs, jobs_sql, reports
from tests.frames import assert_same_rows, data_dir

CASES = [
    ("product_bundle_pairs", reports.product_bundle_pairs, bundles_sql.PRODUCT_BUNDLE_PAIRS),
    ("cross_sell_offers", reports.cross_sell_offers, bundles_sql.CROSS_SELL_OFFERS),
    ("sales_returns_cube", jobs.sales_returns_cube, returned_goods_sql.SALES_RETURNS_CUBE),
    ("unusual_return_rates", reports.unusual_return_rates, returned_goods_sql.UNUSUAL_RETURN_RATES),
    ("like_for_like_growth", reports.like_for_like_growth, growth_sql.LIKE_FOR_LIKE_GROWTH),
    ("revenue_by_income_at_purchase", reports.revenue_by_income_at_purchase, growth_sql.REVENUE_BY_INCOME_AT_PURCHASE),
    ("paths_after_first_cycle", reports.paths_after_first_cycle, journeys_sql.PATHS_AFTER_FIRST_CYCLE),
    ("new_cycle_buyer_origin", reports.new_cycle_buyer_origin, journeys_sql.NEW_CYCLE_BUYER_ORIGIN),
    ("profile_sales_database", jobs.profile_sales_database, quality_sql.PROFILE_SALES_DATABASE),
    ("order_basket_size", reports.order_basket_size, baskets_sql.ORDER_BASKET_SIZE),
    ("stock_to_order_days", reports.stock_to_order_days, inventory_sql.STOCK_TO_ORDER_DAYS),
    ("feed_lateness_profile", reports.feed_lateness_profile, quality_sql.FEED_LATENESS_PROFILE),
    ("customer_key_frequency", reports.customer_key_frequency, quality_sql.CUSTOMER_KEY_FREQUENCY),
    ("product_key_frequency", reports.product_key_frequency, quality_sql.PRODUCT_KEY_FREQUENCY),
    ("customer_null_rows", reports.customer_null_rows, quality_sql.CUSTOMER_NULL_ROWS),
    ("order_line_null_rows", reports.order_line_null_rows, quality_sql.ORDER_LINE_NULL_ROWS),
    ("order_line_duplicate_audit", reports.order_line_duplicate_audit,
     quality_sql.ORDER_LINE_DUPLICATE_AUDIT),
    ("orphan_key_audit", reports.orphan_key_audit, quality_sql.ORPHAN_KEY_AUDIT),
    ("table_inspection_audit", jobs.table_inspection_audit, quality_sql.TABLE_INSPECTION_AUDIT),
    ("kpi_procedure", reports.kpi_procedure, trends_sql.KPI_PROCEDURE),
    ("monthly_sales_trend", reports.monthly_sales_trend, trends_sql.MONTHLY_SALES_TREND),
    ("cumulative_revenue", reports.cumulative_revenue, trends_sql.CUMULATIVE_REVENUE),
    ("moving_average_revenue", reports.moving_average_revenue, trends_sql.MOVING_AVERAGE_REVENUE),
    ("revenue_extreme_months", reports.revenue_extreme_months, trends_sql.REVENUE_EXTREME_MONTHS),
    ("income_range", reports.income_range, customers_sql.INCOME_RANGE),
    ("income_distribution", reports.income_distribution, customers_sql.INCOME_DISTRIBUTION),
    ("customer_count", reports.customer_count, customers_sql.CUSTOMER_COUNT),
    ("new_customers_by_year", reports.new_customers_by_year, customers_sql.NEW_CUSTOMERS_BY_YEAR),
    ("revenue_by_income_band", reports.revenue_by_income_band,
     customers_sql.REVENUE_BY_INCOME_BAND),
    ("inactive_customer_share", reports.inactive_customer_share,
     customers_sql.INACTIVE_CUSTOMER_SHARE),
    ("primary_only_customers", reports.primary_only_customers,
     customers_sql.PRIMARY_ONLY_CUSTOMERS),
    ("top_customers_by_country", reports.top_customers_by_country,
     customers_sql.TOP_CUSTOMERS_BY_COUNTRY),
    ("bulk_addon_customer_count", reports.bulk_addon_customer_count,
     customers_sql.BULK_ADDON_CUSTOMER_COUNT),
    ("churn_risk_customers", reports.churn_risk_customers, customers_sql.CHURN_RISK_CUSTOMERS),
    ("cross_sell_customers", reports.cross_sell_customers, customers_sql.CROSS_SELL_CUSTOMERS),
    ("loyal_customers", reports.loyal_customers, customers_sql.LOYAL_CUSTOMERS),
    ("same_day_purchase_sequence", reports.same_day_purchase_sequence,
     customers_sql.SAME_DAY_PURCHASE_SEQUENCE),
    ("new_customers_by_income_band", reports.new_customers_by_income_band,
     customers_sql.NEW_CUSTOMERS_BY_INCOME_BAND),
    ("customer_segment_sizes", reports.customer_segment_sizes,
     customers_sql.CUSTOMER_SEGMENT_SIZES),
    ("customer_product_mix", reports.customer_product_mix, customers_sql.CUSTOMER_PRODUCT_MIX),
    ("primary_subcategory_by_year", reports.primary_subcategory_by_year,
     products_sql.PRIMARY_SUBCATEGORY_BY_YEAR),
    ("primary_subcategory_summary", reports.primary_subcategory_summary,
     products_sql.PRIMARY_SUBCATEGORY_SUMMARY),
    ("unsold_products", reports.unsold_products, products_sql.UNSOLD_PRODUCTS),
    ("primary_revenue_per_line_by_year", reports.primary_revenue_per_line_by_year,
     products_sql.PRIMARY_REVENUE_PER_LINE_BY_YEAR),
    ("yoy_velocity_low_price", reports.yoy_velocity_low_price,
     products_sql.YOY_VELOCITY_LOW_PRICE),
    ("yoy_velocity_high_price", reports.yoy_velocity_high_price,
     products_sql.YOY_VELOCITY_HIGH_PRICE),
    ("top_products_by_country", reports.top_products_by_country,
     products_sql.TOP_PRODUCTS_BY_COUNTRY),
    ("top_products_in_period", reports.top_products_in_period,
     products_sql.TOP_PRODUCTS_IN_PERIOD),
    ("lapsed_products", reports.lapsed_products, products_sql.LAPSED_PRODUCTS),
    ("old_vs_new_products", reports.old_vs_new_products, products_sql.OLD_VS_NEW_PRODUCTS),
    ("evergreen_products", reports.evergreen_products, products_sql.EVERGREEN_PRODUCTS),
    ("product_lifecycle_report", reports.product_lifecycle_report,
     products_sql.PRODUCT_LIFECYCLE_REPORT),
    ("category_revenue_share", reports.category_revenue_share,
     products_sql.CATEGORY_REVENUE_SHARE),
    ("addon_product_performance", reports.addon_product_performance,
     addons_sql.ADDON_PRODUCT_PERFORMANCE),
    ("addon_subcategory_performance", reports.addon_subcategory_performance,
     addons_sql.ADDON_SUBCATEGORY_PERFORMANCE),
    ("category_sell_through", reports.category_sell_through, addons_sql.CATEGORY_SELL_THROUGH),
    ("addon_sales_by_year", reports.addon_sales_by_year, addons_sql.ADDON_SALES_BY_YEAR),
    ("addon_attach_by_price_band", reports.addon_attach_by_price_band,
     addons_sql.ADDON_ATTACH_BY_PRICE_BAND),
    ("addon_subcategory_productivity", reports.addon_subcategory_productivity,
     addons_sql.ADDON_SUBCATEGORY_PRODUCTIVITY),
    ("addon_quantity_by_subcategory_band", reports.addon_quantity_by_subcategory_band,
     addons_sql.ADDON_QUANTITY_BY_SUBCATEGORY_BAND),
    ("addon_quantity_by_price_band", reports.addon_quantity_by_price_band,
     addons_sql.ADDON_QUANTITY_BY_PRICE_BAND),
    ("top_addon_products", reports.top_addon_products, addons_sql.TOP_ADDON_PRODUCTS),
    ("bottom_addon_products", reports.bottom_addon_products, addons_sql.BOTTOM_ADDON_PRODUCTS),
    ("addon_line_growth", reports.addon_line_growth, addons_sql.ADDON_LINE_GROWTH),
    ("unsold_share_by_category", reports.unsold_share_by_category,
     addons_sql.UNSOLD_SHARE_BY_CATEGORY),
    ("country_performance", reports.country_performance, markets_sql.COUNTRY_PERFORMANCE),
    ("return_rate_by_subcategory", reports.return_rate_by_subcategory,
     markets_sql.RETURN_RATE_BY_SUBCATEGORY),
    ("return_rate_by_category", reports.return_rate_by_category,
     markets_sql.RETURN_RATE_BY_CATEGORY),
    ("return_rate_by_country", reports.return_rate_by_country, markets_sql.RETURN_RATE_BY_COUNTRY),
    ("return_rate_by_year", reports.return_rate_by_year, markets_sql.RETURN_RATE_BY_YEAR),
    ("high_return_subcategories", reports.high_return_subcategories,
     markets_sql.HIGH_RETURN_SUBCATEGORIES),
    ("country_scorecard", reports.country_scorecard, markets_sql.COUNTRY_SCORECARD),
    ("load_lookup_files", jobs.load_lookup_files, jobs_sql.LOAD_LOOKUP_FILES),
    ("ingest_order_lines", jobs.ingest_order_lines, jobs_sql.INGEST_ORDER_LINES),
    ("ingest_return_lines", jobs.ingest_return_lines, jobs_sql.INGEST_RETURN_LINES),
    ("customer_dimension_upsert", jobs.customer_dimension_upsert,
     jobs_sql.CUSTOMER_DIMENSION_UPSERT),
    ("customer_dimension_history", jobs.customer_dimension_history,
     jobs_sql.CUSTOMER_DIMENSION_HISTORY),
    ("build_enriched_sales_table", jobs.build_enriched_sales_table,
     jobs_sql.BUILD_ENRICHED_SALES_TABLE),
    ("build_category_summary_table", jobs.build_category_summary_table,
     products_sql.BUILD_CATEGORY_SUMMARY_TABLE),
    ("build_customer_value_table", jobs.build_customer_value_table,
     customers_sql.BUILD_CUSTOMER_VALUE_TABLE),
    ("bucketed_sales_layout", jobs.bucketed_sales_layout, jobs_sql.BUCKETED_SALES_LAYOUT),
]

WRITES = {"load_lookup_files", "ingest_order_lines", "ingest_return_lines",
          "customer_dimension_upsert", "customer_dimension_history", "build_enriched_sales_table",
          "build_category_summary_table", "build_customer_value_table", "bucketed_sales_layout",
          "table_inspection_audit"}


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, out_root, dataset, name, fn, sql):
    tables = data_dir(dataset)
    df = fn(spark, tables, out_root=out_root) if name in WRITES else fn(spark, tables)
    rows = assert_same_rows(df, tables, sql)
    assert rows > 0
