"""A small hand-made dataset with edge cases the generated tables lack.

An unsold category, a zero cost, values on every threshold, groups without
returns, a customer who never buys. The primary line is subcategories 1 to 3
and the last order day is 2022-06-30. Names, keys and prices are made up for
the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from pedalytics.sources.tables import SCHEMAS

CATEGORIES = [(1, "Machines"), (2, "Parts"), (3, "Extras")]
SUBCATEGORIES = [(1, "Trail", 1), (2, "Street", 1), (3, "Tour", 1), (4, "Frames", 2),
                 (5, "Flasks", 3), (6, "Racks", 3)]
# product_key, subcategory_key, product_price, product_cost
PRODUCTS = [(10, 1, "2500", "1250"), (11, 2, "1000", "800"), (12, 2, "500.5", "400"),
            (13, 3, "2000", "1000"), (14, 1, "1500", "900"), (20, 4, "300", "200"),
            (30, 5, "5", "2"), (31, 5, "20", "0"), (32, 6, "120", "60"), (33, 6, "50", "25")]
TERRITORIES = [(1, "North"), (2, "North"), (3, "South")]
CUSTOMERS = [(1, 130000), (2, 30000), (3, 60000), (4, 40000), (5, 10000), (6, 90000),
             (7, 10000)]
# order_date, product_key, customer_key, territory_key, order_line_item, order_quantity
SALES = [("2020-01-10", 10, 1, 1, 1, 1), ("2020-03-05", 12, 2, 3, 1, 1),
         ("2020-03-05", 11, 2, 3, 2, 1), ("2021-07-01", 10, 1, 1, 1, 1),
         ("2021-12-15", 13, 6, 3, 1, 1), ("2022-02-01", 11, 3, 3, 1, 1),
         ("2022-02-01", 32, 3, 3, 2, 1), ("2022-04-30", 30, 4, 1, 1, 21),
         ("2022-05-01", 31, 5, 1, 1, 21), ("2022-06-30", 10, 1, 2, 1, 1),
         ("2022-06-30", 30, 1, 2, 2, 10)]
# return_date, territory_key, product_key, return_quantity
RETURNS = [("2022-03-01", 3, 11, 1), ("2022-03-02", 3, 32, 1), ("2022-05-10", 1, 30, 3),
           ("2022-05-11", 1, 31, 1)]


def _d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def _row(name: str, **values) -> tuple:
    return tuple(values.get(f.name) for f in SCHEMAS[name].fields)


def tables(extra_sales=(), sales_lines=SALES) -> dict[str, list[tuple]]:
    """Rows of every table, in the declared column order.

    ``sales_lines`` replaces the standard sales lines and ``extra_sales`` adds lines.
    """
    sales = []
    for i, (day, prod, cust, terr, item, qty) in enumerate(list(sales_lines) +
                                                           list(extra_sales)):
        order = _d(day) if day else None
        loaded = dt.datetime.combine(order or dt.date(2022, 7, 1), dt.time(12)) + \
            dt.timedelta(days=1)
        sales.append(_row("order_lines", order_number=f"SO{100 + i}", order_date=order,
                          stock_date=None, order_line_item=item, product_key=prod,
                          customer_key=cust, territory_key=terr, order_quantity=qty,
                          loaded_at=loaded))
    return {
        "order_lines": sales,
        "return_lines": [_row("return_lines", return_date=_d(d), territory_key=t, product_key=p,
                              return_quantity=q) for d, t, p, q in RETURNS],
        "customer_lookup": [_row("customer_lookup", customer_key=k, first_name=f"N{k}",
                                 last_name=f"L{k}", annual_income=Decimal(inc).quantize(
                                     Decimal("0.01")),
                                 updated_at=dt.datetime(2019, 1, 1)) for k, inc in CUSTOMERS],
        "product_lookup": [_row("product_lookup", product_key=k, subcategory_key=s,
                                product_sku=f"SKU{k}", product_name=f"P{k}",
                                product_price=Decimal(p).quantize(Decimal("0.0001")),
                                product_cost=Decimal(c).quantize(Decimal("0.0001")))
                           for k, s, p, c in PRODUCTS],
        "subcategory_lookup": [_row("subcategory_lookup", subcategory_key=k, subcategory_name=n,
                                    category_key=c) for k, n, c in SUBCATEGORIES],
        "category_lookup": [_row("category_lookup", category_key=k, category_name=n)
                            for k, n in CATEGORIES],
        "territory_lookup": [_row("territory_lookup", territory_key=k, region=f"R{k}",
                                  country=c, continent="C") for k, c in TERRITORIES],
    }


def write_tables(spark: SparkSession, folder: str, extra_sales=(), sales_lines=SALES) -> str:
    """Write the dataset as one Parquet file per table under ``folder``."""
    for name, rows in tables(extra_sales, sales_lines).items():
        (spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet")))
    return folder
