"""Queries that preview the chunks of a single source without launching a job."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tidemark.functions.columns import count_rows
from tidemark.functions.positions import Order, Position
from tidemark.functions.times import datetime_to_micros
from tidemark.operators.chunking import cut_chunk, pending_rows, preview
from tidemark.operators.ordering import number_rows
from tidemark.plans.backlog import simulate_strict_drain
from tidemark.queries import shared_sql as sql
from tidemark.queries.setups import compute_chunk_size
from tidemark.queries.tables import RECORD_COLUMNS, Tables

_BY_FEED_AND_NAMES = ("feed_id", "id", "first_name", "last_name")


def next_chunk(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the next launch's chunk: the 100 oldest events after the January 10 offset."""
    order = Order("ts", ("event_id", "user_id", "event_type", "value", "props"))
    offset = Position(datetime_to_micros(datetime(2024, 1, 10)))
    return preview(Tables(spark, folder)["events"], order, offset, 100)


OLDEST_EVENTS_SQL = """
SELECT * FROM events WHERE ts > TIMESTAMP '2024-01-10'
ORDER BY ts, event_id, user_id NULLS FIRST, event_type NULLS FIRST, value NULLS FIRST,
         props NULLS FIRST
LIMIT 100
"""


def tie_rule_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare tie-handling rules on the oldest 10% of orders by row count, high watermark and skipped rows."""
    orders = Tables(spark, folder)["orders"]
    tie_rules = {
        "with_ties": Order("o_orderdate"),
        "by_key": Order("o_orderdate", ("o_orderkey",)),
        "strict": Order("o_orderdate", ("o_orderkey",), strict=True),
    }
    chunk_size = compute_chunk_size(
        pending_rows(orders, tie_rules["with_ties"], None).count(), 10
    )
    summaries = []
    for rule_name, order in tie_rules.items():
        chunk = cut_chunk(orders, order, None, chunk_size)
        summary = (chunk.rows if chunk else orders.limit(0)).agg(
            lit(rule_name).alias("rule"),
            count_rows().alias("rows_in"),
            F.max(order.cursor).alias("high_water"),
            lit(chunk.rows_skipped if chunk else 0).cast("long").alias("rows_skipped"),
        )
        summaries.append(summary)
    return reduce(DataFrame.unionByName, summaries)


TIE_RULES_SQL = f"""
WITH {sql.keyed_chunks("orders", "o_orderdate", "o_orderkey", 10)},
first_chunk AS (SELECT count(*) AS size, max(o_orderdate) AS high_water FROM chunked WHERE run_seq = 1),
sizes AS (
    SELECT *, (SELECT count(*) FROM orders WHERE o_orderdate <= high_water) AS tied FROM first_chunk
)
SELECT 'with_ties' AS rule, tied AS rows_in, high_water, 0 AS rows_skipped FROM sizes
UNION ALL SELECT 'by_key', size, high_water, 0 FROM sizes
UNION ALL SELECT 'strict', size, high_water, tied - size FROM sizes
"""


def global_row_number(spark: SparkSession, folder: str) -> DataFrame:
    """Assign global row numbers to feed rows in cursor order, so they can be split into chunks of any size."""
    records = Tables(spark, folder).records()
    numbered_df = number_rows(records, ["ts", *_BY_FEED_AND_NAMES, "arrived_at"])
    return numbered_df.select("row_no", *records.columns)


ROW_NUMBERS_SQL = f"""
WITH {sql.RECORDS}
SELECT row_number() OVER (ORDER BY ts, feed_id, {sql.NAME_SORT_ORDER}, arrived_at) AS row_no,
       feed_id, id, first_name, last_name, arrived_at, ts
FROM records
"""


def strict_drain(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each row as delivered or skipped when draining with a 300-row chunk limit and a cursor-only offset."""
    records = Tables(spark, folder).records("feed_id", *RECORD_COLUMNS)
    return simulate_strict_drain(
        records, Order("ts", _BY_FEED_AND_NAMES, strict=True), 300
    )


STRICT_DRAIN_OUTCOMES_SQL = f"""
WITH RECURSIVE {sql.RECORDS}, {sql.chunks_with_ties("chunks", "records", "ts", "300")}
SELECT feed_id, id, first_name, last_name, ts, run_seq AS chunk_no,
       row_number() OVER (PARTITION BY run_seq ORDER BY ts, feed_id, {sql.NAME_SORT_ORDER}) <= 300
           AS delivered
FROM records r ASOF JOIN chunks c ON r.ts <= c.new_offset
"""
