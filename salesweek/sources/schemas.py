"""Declared schemas of the four inputs and of the documents.

Inputs are read under these schemas, never inferred: inference would turn
product codes such as ``00910400000017`` into numbers and lose the zeros.
Measures arrive as text and are typed by ``salesweek.functions.measures``.
"""

from pyspark.sql import types as T

SALES_SCHEMA = T.StructType([
    T.StructField("saleId", T.StringType()),
    T.StructField("netSales", T.StringType()),
    T.StructField("salesUnits", T.StringType()),
    T.StructField("storeId", T.StringType()),
    T.StructField("dateId", T.LongType()),
    T.StructField("productId", T.StringType()),
    T.StructField("loadTs", T.TimestampType()),
])

CALENDAR_SCHEMA = T.StructType([
    T.StructField("datekey", T.LongType()),
    T.StructField("datecalendarday", T.IntegerType()),
    T.StructField("datecalendaryear", T.IntegerType()),
    T.StructField("weeknumberofseason", T.IntegerType()),
])

PRODUCT_SCHEMA = T.StructType([
    T.StructField("productid", T.StringType()),
    T.StructField("division", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("category", T.StringType()),
])

STORE_SCHEMA = T.StructType([
    T.StructField("storeid", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("country", T.StringType()),
])

# Typed sales, as kept by ingest.
TYPED_SALES_SCHEMA = T.StructType([
    T.StructField("saleId", T.StringType()),
    T.StructField("netSales", T.DecimalType(18, 2)),
    T.StructField("salesUnits", T.IntegerType()),
    T.StructField("storeId", T.StringType()),
    T.StructField("dateId", T.LongType()),
    T.StructField("productId", T.StringType()),
    T.StructField("loadTs", T.TimestampType()),
])

# Weekly sums are decimal(28,2): Spark widens a decimal(18,2) sum by ten digits.
WEEK_VALUE_TYPE = T.DecimalType(28, 2)

# The document layout as specified: attributes, 'RY' year label, and two
# labelled week maps ('Net Sales', 'Sales Units').
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("uniqueKey", T.StringType()),
    T.StructField("division", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("dataRows", T.ArrayType(T.StructType([
        T.StructField("rowId", T.StringType()),
        T.StructField("dataRow", T.MapType(T.StringType(), WEEK_VALUE_TYPE)),
    ]))),
])

# The legacy document layout: coded key, source-case
# attributes, the year as text, and each series as JSON text.
ENCODED_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("division", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("datecalendaryear", T.StringType()),
    T.StructField("dataRows", T.ArrayType(T.StringType())),
])
