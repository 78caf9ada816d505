"""orderlog: order-stream analytics on Spark DataFrames and Structured Streaming.

The library enriches orders with a changing product catalogue in arrival order,
tracks the event-time watermark, reports late orders, computes tumbling and
sliding window statistics, lifetime running totals and top-N rankings, and reads
and writes the JSON records of the order topics.  Every operator is a function
from DataFrame to DataFrame, so the same code serves stored tables (backfill,
audits, reconciliation) and, in ``orderlog.streaming``, live micro-batch streams.
"""

__version__ = "0.1.0"
