"""Encoding of typed rows as the topics' JSON records, and console record text.

Records are compact JSON objects with the topic's keys in schema order, nulls
written as ``null``, amounts with their two decimals, times as integers and
non-ASCII text unescaped.  Records carry no message key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlog.functions.text import record_text
from orderlog.schemas import ENRICHED_FIELDS, MONEY, ORDER_FIELDS, PRODUCT_FIELDS

_JSON_OPTIONS = {"ignoreNullFields": "false"}

_CASTS = {"orderValue": MONEY, "orderTs": "bigint", "productTs": "bigint"}


def json_value(fields: Sequence[str]) -> Column:
    """A compact JSON object of ``fields``, nulls kept."""
    cols = [F.col(f).cast(_CASTS[f]).alias(f) if f in _CASTS else F.col(f) for f in fields]
    return F.to_json(F.struct(*cols), _JSON_OPTIONS)


def encode_orders(orders: DataFrame, key: Sequence[str] = ("seq",)) -> DataFrame:
    """Orders as records of the orders topic: ``key`` columns and ``value``."""
    return orders.select(*key, json_value(ORDER_FIELDS).alias("value"))


def encode_products(products: DataFrame, key: Sequence[str] = ("seq",)) -> DataFrame:
    return products.select(*key, json_value(PRODUCT_FIELDS).alias("value"))


def encode_enriched(enriched: DataFrame, key: Sequence[str] = ("seq",)) -> DataFrame:
    """Enriched orders as records of the orders-with-products topic."""
    return enriched.select(*key, json_value(ENRICHED_FIELDS).alias("value"))


# Console record layouts: type name and fields in schema order.
RECORD_LAYOUTS = {
    "Orders": ["orderId", "productId", "orderValue", "orderTs"],
    "Products": ["productId", "productName", "productTs"],
    "OrdersWithProducts": ["orderId", "productId", "productName", "orderValue", "orderTs", "productTs"],
    "OrdersStatistics": ["productId", "productName", "orderCount", "orderValue"],
    "OrdersWindowStatistics": ["productId", "windowEnd", "orderCount", "orderValue"],
}


def record_texts(df: DataFrame, type_name: str, key: Sequence[str] = ("seq",)) -> DataFrame:
    """One line of console text per row, in the layout of ``type_name``."""
    return df.select(*key, record_text(type_name, RECORD_LAYOUTS[type_name]).alias("text"))
