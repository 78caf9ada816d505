"""Decoding of raw topic records into typed rows, with quarantine of invalid ones.

A record's ``value`` must be one JSON object whose keys (exact case) all belong
to its topic, with the topic's required keys present and not null, and every
present value of the right JSON type: ids and names are strings (or null),
times integers, amounts numbers (rounded half-up to two places).  The first
failing rule names the rejection reason:

``malformed`` → ``unknown_field`` → ``missing_field`` → ``null_field`` → ``bad_type``.

Parsing uses Spark's VARIANT functions, so the checks run in the JVM with no
schema inference and no Python.  Records landed more than once (same topic,
partition and offset) are collapsed first.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlog.schemas import (ENRICHED_FIELDS, ORDER_FIELDS, PRODUCT_FIELDS, TOPIC_ENRICHED, TOPIC_ORDERS,
                              TOPIC_PRODUCTS)
from orderlog.sources.encode import json_value

IDENTITY = ["topic", "src_partition", "src_offset"]

TEXT, INTEGER, AMOUNT = "text", "integer", "amount"
_SPARK_TYPE = {TEXT: "string", INTEGER: "bigint", AMOUNT: "decimal(18,2)"}
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

# Texts that are JSON numbers as a whole.
INTEGER_TEXT = "-?(0|[1-9][0-9]*)"
NUMBER_TEXT = INTEGER_TEXT + "([.][0-9]+)?([eE][+-]?[0-9]+)?"


@dataclass(frozen=True)
class TopicSpec:
    topic: str
    fields: tuple[tuple[str, str], ...]
    required: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.fields]


_KINDS = {"orderId": TEXT, "productId": TEXT, "productName": TEXT,
          "orderValue": AMOUNT, "orderTs": INTEGER, "productTs": INTEGER}

ORDERS_SPEC = TopicSpec(TOPIC_ORDERS, tuple((f, _KINDS[f]) for f in ORDER_FIELDS),
                        ("productId", "orderValue", "orderTs"))
PRODUCTS_SPEC = TopicSpec(TOPIC_PRODUCTS, tuple((f, _KINDS[f]) for f in PRODUCT_FIELDS),
                          ("productId", "productTs"))
ENRICHED_SPEC = TopicSpec(TOPIC_ENRICHED, tuple((f, _KINDS[f]) for f in ENRICHED_FIELDS),
                          ("productId", "orderValue", "orderTs"))
SPECS = {spec.topic: spec for spec in (ORDERS_SPEC, PRODUCTS_SPEC, ENRICHED_SPEC)}

_PARSED = "_parsed"
_KEYS = "_keys"


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per record identity; copies landed after restarts are equal in all columns."""
    return raw.dropDuplicates(IDENTITY)


def redelivery_counts(raw: DataFrame) -> DataFrame:
    """Each distinct record once, with the number of times it was landed."""
    return raw.groupBy(*IDENTITY).agg(
        F.any_value("record_ts").alias("record_ts"),
        F.any_value("msg_key").alias("msg_key"),
        F.any_value("value").alias("value"),
        F.count(F.lit(1)).alias("copies"),
    ).select("topic", "src_partition", "src_offset", "record_ts", "msg_key", "value", "copies")


def _field(name: str) -> Column:
    return F.expr(f"variant_get({_PARSED}, '$.{name}')")


def _type_ok(name: str, kind: str) -> Column:
    """True when a present field has the JSON type its kind allows (null always passes here)."""
    t = F.schema_of_variant(_field(name))
    if kind == TEXT:
        ok = t.isin("STRING", "VOID")
    elif kind == INTEGER:
        ok = t.isin("VOID", *_INTEGER_TYPES)
    else:
        number = t.isin("DOUBLE", "FLOAT", *_INTEGER_TYPES) | t.startswith("DECIMAL")
        fits = F.expr(f"try_variant_get({_PARSED}, '$.{name}', 'decimal(18,2)')").isNotNull()
        ok = (t == "VOID") | (number & fits)
    return F.coalesce(ok, F.lit(True))


def rejection_reason(spec: TopicSpec) -> Column:
    """The first rule a record breaks, or null for a valid record.

    Expects the ``_parsed`` and ``_keys`` columns added by ``parse_values``.
    """
    keys = F.col(_KEYS)
    allowed = F.array(*[F.lit(n) for n in spec.names])
    unknown = F.exists(keys, lambda k: ~F.array_contains(allowed, k))
    missing = F.lit(False)
    null = F.lit(False)
    for name in spec.required:
        missing = missing | ~F.array_contains(keys, F.lit(name))
        null = null | F.coalesce(F.expr(f"is_variant_null(variant_get({_PARSED}, '$.{name}'))"), F.lit(False))
    bad = F.lit(False)
    for name, kind in spec.fields:
        bad = bad | ~_type_ok(name, kind)
    return (F.when(keys.isNull(), F.lit("malformed"))
            .when(unknown, F.lit("unknown_field"))
            .when(missing, F.lit("missing_field"))
            .when(null, F.lit("null_field"))
            .when(bad, F.lit("bad_type")))


def parse_values(records: DataFrame) -> DataFrame:
    """Add the parsed JSON (null when not JSON) and its top-level keys (null when not an object)."""
    # The parser stops after the first complete value.  In an array, before a hash of
    # the text, the value must end where the text does for the hash to come second.
    framed = records.withColumn("_framed", F.expr("try_parse_json(concat('[', value, ',', xxhash64(value), ']'))"))
    alone = F.expr("try_variant_get(_framed, '$[1]', 'bigint') = xxhash64(value)")
    parsed = framed.withColumn(_PARSED, F.when(alone, F.expr("try_variant_get(_framed, '$[0]', 'variant')"))).drop("_framed")
    return parsed.withColumn(_KEYS, F.map_keys(F.expr(f"try_variant_get({_PARSED}, '$', 'map<string,variant>')")))


def typed_fields(spec: TopicSpec) -> list[Column]:
    return [F.expr(f"try_variant_get({_PARSED}, '$.{name}', '{_SPARK_TYPE[kind]}')").alias(name)
            for name, kind in spec.fields]


def _once(parsed: DataFrame, keep: list[str], outputs: list[Column]) -> DataFrame:
    """Evaluate ``outputs`` over the parsed value exactly once per record.

    The outputs come out of a generator, and a filter on a generator's output
    cannot be pushed beneath it; a plain projection would let the optimizer
    inline the JSON parse into every condition of a later filter.
    """
    return parsed.select(*keep, F.inline(F.array(F.struct(*outputs))))


def check_topic(records: DataFrame, spec: TopicSpec) -> DataFrame:
    """Records of one topic with a ``reason`` column (null when valid) and typed fields."""
    parsed = parse_values(records.where(F.col("topic") == spec.topic))
    return _once(parsed, records.columns, [rejection_reason(spec).alias("reason"), *typed_fields(spec)])


def _fail_on_invalid(checked: DataFrame, spec: TopicSpec) -> DataFrame:
    message = F.concat(F.lit(f"invalid {spec.topic} record at partition "), F.col("src_partition").cast("string"),
                       F.lit(" offset "), F.col("src_offset").cast("string"), F.lit(": "), F.col("reason"))
    return checked.where(F.when(F.col("reason").isNull(), F.lit(True))
                         .otherwise(F.raise_error(message).cast("boolean")))


def decode_topic(raw: DataFrame, spec: TopicSpec, strict: bool = False, deduplicate: bool = True) -> DataFrame:
    """Valid records of one topic as typed rows, keyed by partition and offset.

    In strict mode the query fails on the first invalid record instead of
    leaving it to the quarantine output.
    """
    records = distinct_records(raw) if deduplicate else raw
    checked = check_topic(records, spec)
    if strict:
        checked = _fail_on_invalid(checked, spec)
    return checked.where(F.col("reason").isNull()).drop("reason")


def decode_orders(raw: DataFrame, strict: bool = False) -> DataFrame:
    return decode_topic(raw, ORDERS_SPEC, strict).select("src_partition", "src_offset", *ORDER_FIELDS)


def decode_products(raw: DataFrame, strict: bool = False) -> DataFrame:
    return decode_topic(raw, PRODUCTS_SPEC, strict).select(
        "src_partition", "src_offset", "record_ts", "msg_key", *PRODUCT_FIELDS)


def decode_enriched(raw: DataFrame, strict: bool = False) -> DataFrame:
    return decode_topic(raw, ENRICHED_SPEC, strict).select(
        "src_partition", "src_offset", "record_ts", *ENRICHED_FIELDS)


def _reason_by_topic(specs: Iterable[TopicSpec]) -> Column:
    reason = F.lit(None).cast("string")
    for spec in specs:
        reason = F.when(F.col("topic") == spec.topic, rejection_reason(spec)).otherwise(reason)
    return reason.alias("reason")


def record_reasons(records: DataFrame) -> DataFrame:
    """Records of the known topics with the ``reason`` they are rejected for, null for valid ones."""
    parsed = parse_values(records.where(F.col("topic").isin(*SPECS)))
    return _once(parsed, records.columns, [_reason_by_topic(SPECS.values())])


def check_together(records: DataFrame, *specs: TopicSpec) -> DataFrame:
    """``check_topic`` for several topics in one pass, with the typed fields of all; a field that a topic lacks is null."""
    parsed = parse_values(records.where(F.col("topic").isin(*[spec.topic for spec in specs])))
    fields = {name: column for spec in specs for name, column in zip(spec.names, typed_fields(spec))}
    return _once(parsed, records.columns, [_reason_by_topic(specs), *fields.values()])


def decode_together(records: DataFrame, *specs: TopicSpec) -> DataFrame:
    """The valid records of several topics in one pass, without ``reason``."""
    return check_together(records, *specs).where(F.col("reason").isNull()).drop("reason")


def quarantine(raw: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Every distinct invalid record of the known topics, with the reason it was rejected."""
    records = distinct_records(raw) if deduplicate else raw
    return record_reasons(records.select(*IDENTITY, "value")).where(F.col("reason").isNotNull())


def _repaired_field(name: str, kind: str) -> Column:
    """A field as JSON text, a quoted number without its quotes; null when the field is absent."""
    value = F.to_json(_field(name))
    if kind != TEXT:
        quoted = F.when(F.schema_of_variant(_field(name)) == "STRING", F.expr(f"try_variant_get({_PARSED}, '$.{name}', 'string')"))
        number = INTEGER_TEXT if kind == INTEGER else NUMBER_TEXT
        value = F.when(quoted.rlike(rf"\A{number}\z"), quoted).otherwise(value)
    return F.concat(F.lit(f'"{name}":'), value)


def recovered(quarantined: DataFrame) -> DataFrame:
    """The rows of ``quarantine`` that are valid without unknown keys and without quotes around numbers.

    ``value`` is the repaired record, with all keys of its topic; ``reason`` still
    tells why it was quarantined.
    """
    parts = []
    for spec in SPECS.values():
        own = parse_values(quarantined.where(F.col("topic") == spec.topic)).where(F.col(_KEYS).isNotNull())
        fields = F.concat_ws(",", *[_repaired_field(name, kind) for name, kind in spec.fields])
        repaired = own.select(*IDENTITY, F.col("reason").alias("_was"), F.concat(F.lit("{"), fields, F.lit("}")).alias("value"))
        valid = check_topic(repaired, spec).where(F.col("reason").isNull())
        parts.append(valid.select(*IDENTITY, F.col("_was").alias("reason"), json_value(spec.names).alias("value")))
    return reduce(DataFrame.unionByName, parts)
