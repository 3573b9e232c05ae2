"""Delimited lookup files in the shipped exchange format.

The format: a header row of column names, comma separators, CRLF line ends, no
byte-order mark, values quoted only when they hold a comma or a quote (a quote
inside is doubled). Values are written and read byte for byte: Spark's CSV
writer trims outer spaces by default, so trimming is switched off both ways.
Files are always read with a declared schema, never an inferred one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
}

CATEGORY_FILE_SCHEMA = T.StructType([
    T.StructField("category_key", T.IntegerType()),
    T.StructField("category_name", T.StringType()),
])

SUBCATEGORY_FILE_SCHEMA = T.StructType([
    T.StructField("subcategory_key", T.IntegerType()),
    T.StructField("subcategory_name", T.StringType()),
    T.StructField("category_key", T.IntegerType()),
])


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as one delimited text file (inside folder ``path``), replacing it.

    Meant for lookups. Rows are written one by one, so the file may be of any length.
    """
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Read delimited text in the exchange format with a declared schema.

    Malformed rows raise an error instead of turning into NULLs.
    """
    options = dict(CSV_OPTIONS, dateFormat=date_format, mode="FAILFAST")
    # On read, an unquoted empty field is NULL and a quoted one ("") an empty
    # string; the line separator is recognised either way.
    options.pop("lineSep")
    options.pop("emptyValue")
    options["nullValue"] = "\u0000"
    options["multiLine"] = "true"  # a quoted value may hold a line break
    return spark.read.schema(schema).options(**options).csv(path)
