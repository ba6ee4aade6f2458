"""DuckDB SQL fragments that restate the library's parsing rules.

The reference SQL kept beside each job is written for DuckDB over the same
tables (registered as views under their names) and is used by the test suite
to check the Spark jobs independently. These helpers keep the rules identical
across those statements.
"""

from __future__ import annotations

# One row per customer account, however often the table repeats it.
BUYERS = (
    "(SELECT customer_id, min(customer_unique_id) AS customer_unique_id, min(customer_state) AS customer_state "
    "FROM buyers GROUP BY customer_id)"
)

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def trimmed(x: str) -> str:
    return f"trim({x}, {_WS})"


def date_of(x: str) -> str:
    """DuckDB form of the date rule (a valid date prefix ending the value or followed by a space or 'T')."""
    return (
        f"TRY_CAST(NULLIF(regexp_extract({trimmed(x)}, "
        f"'^(\\d{{4}}-\\d{{1,2}}-\\d{{1,2}})(?:$|[ T])', 1), '') AS DATE)"
    )


def ts_of(x: str) -> str:
    """DuckDB form of the timestamp rule."""
    t = trimmed(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, "
        f"'\\d{{4}}-\\d{{2}}-\\d{{2}}(?:[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(?:\\.\\d+)?)?') "
        f"THEN TRY_CAST({t} AS TIMESTAMP) END)"
    )


def clock_of(x: str) -> str:
    """DuckDB form of the timestamp rule without dates alone and 'T' separators."""
    return f"(CASE WHEN substr({trimmed(x)}, 11, 1) = ' ' THEN {ts_of(x)} END)"


def to_utc(ts: str, zone: str = "'America/Sao_Paulo'") -> str:
    """Local to UTC; in a repeated hour DuckDB picks the later instant, so step back one hour."""
    u = f"timezone('UTC', timezone({zone}, {ts}))"
    return (
        f"(CASE WHEN timezone({zone}, timezone('UTC', {u} - INTERVAL 1 HOUR)) = {ts} "
        f"THEN {u} - INTERVAL 1 HOUR ELSE {u} END)"
    )


def local_delay(purchase: str = "order_purchase_timestamp", delivery: str = "order_delivered_customer_date") -> str:
    return f"CAST(date_diff('day', {date_of(purchase)}, {date_of(delivery)}) AS INTEGER)"


def season(utc: str) -> str:
    return (
        f"(CASE WHEN {utc} BETWEEN TIMESTAMP '2016-02-21 00:00:00' AND TIMESTAMP '2016-10-16 00:00:00' THEN 'Winter_time' "
        f"WHEN {utc} BETWEEN TIMESTAMP '2017-02-19 00:00:00' AND TIMESTAMP '2017-10-15 00:00:00' THEN 'Winter_time' "
        f"WHEN {utc} BETWEEN TIMESTAMP '2018-02-18 00:00:00' AND TIMESTAMP '2018-11-04 00:00:00' THEN 'Winter_time' "
        f"ELSE 'Summer_time' END)"
    )


def fmt_seconds(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m-%d %H:%M:%S')"


def month_of(d: str) -> str:
    return f"strftime({d}, '%Y-%m')"


# Order-level facts shared by the per-order statements: delivered and late
# flags, smallest purchase date, largest delivered delay, the customer.
ORDER_FACTS = f"""
SELECT order_id,
       min(customer_id) AS customer_id,
       bool_or(coalesce(order_status = 'delivered', false)) AS delivered,
       bool_or(coalesce(order_status = 'delivered' AND {local_delay()} > 10, false)) AS late,
       min({date_of('order_purchase_timestamp')}) AS purchase_date,
       max(CASE WHEN order_status = 'delivered' THEN {local_delay()} END) AS delay
FROM purchase_orders
GROUP BY order_id
"""
