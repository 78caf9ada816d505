"""Enrichment of orders with a changing product catalogue, in arrival order.

Per product, in arrival order:

* the first valid version to arrive is held, and an arriving version replaces
  the held one only when its version time is strictly greater (the first
  arrival wins a tie);
* an order arriving while a version is held takes that version at once;
* an order arriving before the product's first version waits and is released
  with that first version when it arrives;
* orders whose product never arrives stay pending.

An order is emitted once and never revised, and its event time is never
compared with the version time.  This is neither an equi-join (which would emit
one row per version) nor an event-time as-of join.

The held version at any position is the running maximum of
``(productTs, earliest arrival)`` over the versions that arrived before it, so
orders and versions are scanned together with ``scan.max_before`` keyed by
product.  The first version of each product is attached to the scan's small
per-(product, bucket) table, so no join on the bare (possibly hot) product key
touches the orders.

``order`` names the arrival-order columns (BIGINT, unique per row across both
inputs): ``["seq"]`` for the stored log, or the record time, side and topic
position for raw topic records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlog.operators.scan import max_before

HELD = "_held"
FIRST = "_first"
IS_ORDER = "_is_order"

#: Products with more versions than this are scanned in buckets; the others are joined by range.
RANGED_VERSIONS = 1000


def valid_order_rows(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("productId").isNotNull() & F.col("orderValue").isNotNull()
                        & F.col("orderTs").isNotNull())


def valid_version_rows(versions: DataFrame) -> DataFrame:
    return versions.where(F.col("productId").isNotNull() & F.col("productTs").isNotNull())


def _version_struct(order: Sequence[str]) -> Column:
    """Orders versions as the held-version rule does: greater time first, then earlier arrival."""
    fields = [F.col("productTs").alias("ts")]
    fields += [(-F.col(c)).alias(f"neg{i}") for i, c in enumerate(order)]
    fields += [F.col("productName").alias("name")]
    fields += [F.col(c).alias(f"pos{i}") for i, c in enumerate(order)]
    return F.struct(*fields)


def _first_struct(order: Sequence[str]) -> Column:
    """Orders versions by arrival alone."""
    fields = [F.col(c).alias(f"pos{i}") for i, c in enumerate(order)]
    fields += [F.col("productTs").alias("ts"), F.col("productName").alias("name")]
    return F.struct(*fields)


def first_versions(versions: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """The first valid version to arrive per product, as a ``_first`` struct."""
    return valid_version_rows(versions).groupBy("productId").agg(F.min(_first_struct(order)).alias(FIRST))


def scan_log(orders: DataFrame | None, versions: DataFrame, order: Sequence[str] = ("seq",),
             width: int | None = None, order_columns: Sequence[str] = ("orderId", "orderValue", "orderTs"),
             version_columns: Sequence[str] = ("productName", "productTs")) -> DataFrame:
    """Scan orders and versions of each product together in arrival order.

    Returns one row per valid order (``_is_order`` true) and per valid version,
    each with ``_held``, the version held just before it arrived (null before the
    product's first version), and ``_first``, the product's first version.
    """
    order = list(order)
    vrows = valid_version_rows(versions)
    parts = [vrows.select("productId", *order, *version_columns,
                          F.lit(False).alias(IS_ORDER), _version_struct(order).alias("_version"))]
    if orders is not None:
        version_type = parts[0].schema["_version"].dataType
        parts.append(valid_order_rows(orders).select(
            "productId", *order, *order_columns, F.lit(True).alias(IS_ORDER),
            F.lit(None).cast(version_type).alias("_version")))
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)

    firsts = first_versions(vrows, order)

    def attach_first(prefix: DataFrame) -> DataFrame:
        return prefix.join(firsts, "productId", "left")

    return max_before(log, F.col("_version"), order, ["productId"], width=width, out=HELD,
                      attach=attach_first).drop("_version")


def _taken() -> tuple[Column, Column]:
    """Name and time of the version an order takes: the held one, else the first."""
    held = F.col(HELD)
    first = F.col(FIRST)
    name = F.when(held.isNotNull(), held.getField("name")).otherwise(first.getField("name"))
    ts = F.when(held.isNotNull(), held.getField("ts")).otherwise(first.getField("ts"))
    return name, ts


def enriched_rows(scanned: DataFrame) -> DataFrame:
    """Orders that found a version, with the taken version's name and time."""
    name, ts = _taken()
    return (scanned.where(F.col(IS_ORDER) & F.col(FIRST).isNotNull())
            .withColumn("productName", name).withColumn("productTs", ts))


def enrich_orders(orders: DataFrame, versions: DataFrame, width: int | None = None) -> DataFrame:
    """Each enriched order with the version it takes (stored log form, ordered by ``seq``)."""
    return enriched_rows(scan_log(orders, versions, ["seq"], width)).select(
        "seq", "orderId", "productId", "productName", "orderValue", "orderTs", "productTs")


def enrich_orders_ordered(orders: DataFrame, versions: DataFrame, width: int | None = None) -> DataFrame:
    """Enriched orders with ``emitSeq``: own position, or the release position of a waiting order.

    Emission order is ``(emitSeq, seq)``: waiting orders leave first in, first out,
    right at the version that releases them.
    """
    rows = enriched_rows(scan_log(orders, versions, ["seq"], width))
    emit = F.when(F.col(HELD).isNotNull(), F.col("seq")).otherwise(F.col(FIRST).getField("pos0"))
    return rows.select("seq", "orderId", "productId", "productName", "orderValue", "orderTs", "productTs",
                       emit.alias("emitSeq"))


def emitted_as(order: Sequence[str]) -> list[str]:
    """Names of the columns that hold an emission position: ``emitSeq`` for ``seq``."""
    return [f"emit{c[0].upper()}{c[1:]}" for c in order]


def released_orders(orders: DataFrame, versions: DataFrame, order: Sequence[str] = ("seq",),
                    width: int | None = None) -> DataFrame:
    """Orders that enrichment emits, with their emission position and ``maxSeen``, without the version they take.

    An order is emitted at its own position or, if it had to wait, at that of its
    product's first version.  ``maxSeen`` is the highest ``orderTs`` emitted earlier;
    orders emitted together leave in arrival order.  All orders waiting for one
    product share a position, so they enter the scan of the whole log as one row
    with their highest event time, and are scanned by arrival among themselves.
    """
    own = F.struct(*order)
    firsts = valid_version_rows(versions).groupBy("productId").agg(F.min(own).alias("_first"))
    emitted = valid_order_rows(orders).join(firsts, "productId")
    return with_max_seen(emitted.select("*", *_emission(order, "_first")).drop("_first"), order, width)


def _emission(order: Sequence[str], first: str) -> list[Column]:
    """An order's emission position: its own or, if it had to wait, that of the first version."""
    emit = F.greatest(F.struct(*order), F.col(first))
    return [emit[c].alias(e) for c, e in zip(order, emitted_as(order))]


def with_max_seen(emitted: DataFrame, order: Sequence[str] = ("seq",), width: int | None = None) -> DataFrame:
    """Add ``maxSeen`` to orders that carry their emission position; reads ``emitted`` several times."""
    order, emit = list(order), emitted_as(order)
    waited = F.struct(*order) < F.struct(*[F.col(e).alias(c) for c, e in zip(order, emit)])
    on_arrival, waiting = emitted.where(~waited), emitted.where(waited)

    groups = waiting.groupBy("productId", *emit).agg(F.max("orderTs").alias("orderTs"))
    log = on_arrival.unionByName(groups, allowMissingColumns=True)
    seen = max_before(log, F.col("orderTs"), emit, width=width, out="maxSeen")
    is_group = F.col(order[0]).isNull()
    before_group = seen.where(is_group).select("productId", F.col("maxSeen").alias("_before_group"))
    inside = max_before(waiting, F.col("orderTs"), order, ["productId"], width=width, out="_inside",
                        attach=lambda buckets: buckets.join(before_group, "productId"))
    released = inside.withColumn("maxSeen", F.greatest("_before_group", "_inside"))
    return seen.where(~is_group).unionByName(released.drop("_before_group", "_inside"))


def _version_ranges(versions: DataFrame, order: Sequence[str]) -> DataFrame:
    """Versions that took effect, each with the arrivals ``(_from, _to]`` of the orders that take it.

    The first version has no ``_from``, since orders that came before it wait for it.
    """
    arrival, own = Window.partitionBy("productId").orderBy(*order), F.struct(*order)
    newest = F.max("productTs").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    held = versions.withColumn("_newest", newest).where(F.col("_newest").isNull() | (F.col("productTs") > F.col("_newest")))
    return held.select("productId", "productName", "productTs", F.when(F.col("_newest").isNotNull(), own).alias("_from"),
                       F.lead(own).over(arrival).alias("_to"), F.first(own).over(arrival).alias("_first"))


def emitted_orders(orders: DataFrame, versions: DataFrame, order: Sequence[str] = ("seq",),
                   width: int | None = None) -> DataFrame:
    """Enriched orders with the version they take and their emission position (``emitted_as(order)``).

    An order meets the few versions of its product in one join, so orders are neither sorted
    nor grouped.  Products with very many versions go through ``scan_log`` instead.
    """
    order = list(order)
    columns = [*order, "orderId", "productId", "orderValue", "orderTs", "productName", "productTs"]
    orders, versions = valid_order_rows(orders), valid_version_rows(versions)
    busy = versions.groupBy("productId").count().where(F.col("count") > RANGED_VERSIONS).select("productId")
    scanned = None
    if not busy.isEmpty():
        rows = enriched_rows(scan_log(orders.join(busy, "productId", "left_semi"), versions.join(busy, "productId", "left_semi"),
                                      order, width))
        first = F.struct(*[F.col(FIRST)[f"pos{i}"].alias(c) for i, c in enumerate(order)])
        scanned = rows.withColumn("_start", first).select(*columns, *_emission(order, "_start"))
        versions = versions.join(busy, "productId", "left_anti")
    ranges, own = _version_ranges(versions, order).withColumnRenamed("productId", "_product"), F.struct(*[orders[c] for c in order])
    taken = ((orders["productId"] == F.col("_product")) & (F.col("_from").isNull() | (own > F.col("_from")))
             & (F.col("_to").isNull() | (own <= F.col("_to"))))
    joined = orders.join(ranges, taken).select(*columns, *_emission(order, "_first"))
    return joined if scanned is None else joined.unionByName(scanned)


def pending_orders(orders: DataFrame, versions: DataFrame, keys: Sequence[str] = ("seq",)) -> DataFrame:
    """Valid orders whose exact product id never gets a valid version.

    Any arriving version would have released them, so this is an anti join on the
    product id; adaptive execution splits a hot product's partition if needed.
    """
    ids = valid_version_rows(versions).select("productId").distinct()
    return (valid_order_rows(orders).join(ids, "productId", "left_anti")
            .select(*keys, "orderId", "productId", "orderValue", "orderTs"))


def waited_orders(orders: DataFrame, versions: DataFrame, width: int | None = None) -> DataFrame:
    """Orders that arrived before their product's first version and left with it."""
    scanned = scan_log(orders, versions, ["seq"], width)
    return (scanned.where(F.col(IS_ORDER) & F.col(HELD).isNull() & F.col(FIRST).isNotNull())
            .select("seq", "orderId", "productId", "orderValue", "orderTs",
                    F.col(FIRST).getField("pos0").alias("releaseSeq"),
                    F.col(FIRST).getField("name").alias("productName"),
                    F.col(FIRST).getField("ts").alias("productTs")))


def latest_products(versions: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """The version each product holds after the whole log.

    That is the highest version time, the earliest arrival among equal times: a
    per-product maximum, aggregated map-side before the shuffle.
    """
    latest = F.max(_version_struct(order)).alias("v")
    cols = [F.col(f"v.pos{i}").alias(c) for i, c in enumerate(order)]
    return (valid_version_rows(versions).groupBy("productId").agg(latest)
            .select("productId", *cols, F.col("v.name").alias("productName"), F.col("v.ts").alias("productTs")))


def version_outcomes(versions: DataFrame, width: int | None = None) -> DataFrame:
    """Every valid version with the version held when it arrived and whether it took effect."""
    scanned = scan_log(None, versions, ["seq"], width)
    held = F.col(HELD)
    took = held.isNull() | (F.col("productTs") > held.getField("ts"))
    return scanned.withColumn("tookEffect", took)


def ignored_product_versions(versions: DataFrame, width: int | None = None) -> DataFrame:
    """Later versions that replaced nothing: stale (older time) or tied with the held one."""
    held = F.col(HELD)
    return (version_outcomes(versions, width).where(~F.col("tookEffect"))
            .select("seq", "productId", "productName", "productTs",
                    held.getField("pos0").alias("heldSeq"), held.getField("ts").alias("heldTs"),
                    F.when(F.col("productTs") == held.getField("ts"), F.lit("tied"))
                    .otherwise(F.lit("stale")).alias("reason")))


def product_validity_ranges(versions: DataFrame, width: int | None = None) -> DataFrame:
    """Arrival ranges ``[fromSeq, toSeq)`` during which each version was held.

    ``toSeq`` is the position of the product's next held version (null while
    still held), found by the same bucketed scan run backwards, so a product
    with very many versions is not ranked in a single task.
    """
    held = version_outcomes(versions, width).where(F.col("tookEffect")).select(
        "productId", "seq", "productName", "productTs", (-F.col("seq")).alias("_neg_seq"))
    nxt = max_before(held, -F.col("seq"), ["_neg_seq"], ["productId"], width=width, out="_next_neg")
    return nxt.select("productId", F.col("seq").alias("fromSeq"), (-F.col("_next_neg")).alias("toSeq"),
                      "productName", "productTs")


def pending_backlog_by_product(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Per product with pending orders: how many, how much value, and how old."""
    return pending_orders(orders, versions).groupBy("productId").agg(
        F.count(F.lit(1)).alias("pendingCount"),
        F.sum("orderValue").cast("decimal(38,2)").alias("pendingValue"),
        F.min("seq").alias("firstSeq"), F.max("seq").alias("lastSeq"),
        F.min("orderTs").alias("minOrderTs"), F.max("orderTs").alias("maxOrderTs"))


def enrichment_reconciliation(orders: DataFrame, versions: DataFrame, width: int | None = None) -> DataFrame:
    """Account for every valid order and version per product.

    Orders are enriched on arrival, enriched after waiting, or pending; versions
    are counted, and those that replaced nothing are counted again as ignored.
    """
    scanned = scan_log(orders, versions, ["seq"], width)
    held, first = F.col(HELD), F.col(FIRST)
    is_order = F.col(IS_ORDER)

    def count_if(c: Column) -> Column:
        return F.sum(F.when(c, F.lit(1)).otherwise(F.lit(0))).cast("bigint")

    ignored = ~is_order & held.isNotNull() & (F.col("productTs") <= held.getField("ts"))
    return scanned.groupBy("productId").agg(
        count_if(is_order).alias("ordersIn"),
        count_if(is_order & held.isNotNull()).alias("enrichedOnArrival"),
        count_if(is_order & held.isNull() & first.isNotNull()).alias("enrichedAfterWait"),
        count_if(is_order & first.isNull()).alias("pending"),
        count_if(~is_order).alias("versions"),
        count_if(ignored).alias("versionsIgnored"),
    )
