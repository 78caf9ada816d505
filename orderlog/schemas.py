"""Record schemas of the order topics and of the derived statistics.

Money is always DECIMAL (never floating point); times are epoch milliseconds.
``seq`` is the arrival position in the log, which a DataFrame does not keep by
itself and which the arrival-order semantics depend on.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)

ORDER = T.StructType([
    T.StructField("orderId", T.StringType()),
    T.StructField("productId", T.StringType()),
    T.StructField("orderValue", MONEY),
    T.StructField("orderTs", T.LongType()),
])

PRODUCT = T.StructType([
    T.StructField("productId", T.StringType()),
    T.StructField("productName", T.StringType()),
    T.StructField("productTs", T.LongType()),
])

ENRICHED_ORDER = T.StructType([
    T.StructField("orderId", T.StringType()),
    T.StructField("productId", T.StringType()),
    T.StructField("productName", T.StringType()),
    T.StructField("orderValue", MONEY),
    T.StructField("orderTs", T.LongType()),
    T.StructField("productTs", T.LongType()),
])

ORDER_STATISTICS = T.StructType([
    T.StructField("productId", T.StringType()),
    T.StructField("productName", T.StringType()),
    T.StructField("orderCount", T.LongType()),
    T.StructField("orderValue", MONEY_SUM),
])

WINDOW_STATISTICS = T.StructType([
    T.StructField("productId", T.StringType()),
    T.StructField("windowEnd", T.LongType()),
    T.StructField("orderCount", T.LongType()),
    T.StructField("orderValue", MONEY_SUM),
])

RAW_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Field names of each topic's JSON records, in the order they are written.
ORDER_FIELDS = ["orderId", "productId", "orderValue", "orderTs"]
PRODUCT_FIELDS = ["productId", "productName", "productTs"]
ENRICHED_FIELDS = ["orderId", "productId", "productName", "orderValue", "orderTs", "productTs"]

TOPIC_ORDERS = "orders"
TOPIC_PRODUCTS = "products"
TOPIC_ENRICHED = "orders-with-products"
