"""Jobs over the decoded change log of orders (``order_changes``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog import session
from tidelog.functions.codec import ntz_to_millis
from tidelog.operators.capture import snapshot_then_changes as snapshot_then_changes_rows
from tidelog.operators import history
from tidelog.operators.envelope import envelope, image_json, key_image
from tidelog.operators.state import current_state, state_as_of
from tidelog.sources.tables import (
    FIRST_DUMP,
    LATER_DUMP,
    ORDER_COLUMNS,
    ORDER_IMAGE_COLUMNS,
    read_change_log,
    read_dump,
    read_table,
)

# Log position of the snapshot that started the change log.
SNAPSHOT_LSN = 94489280512
# Position seven days after the snapshot, for the as-of reconstruction.
WEEK_AFTER_SNAPSHOT_LSN = 2477355289280512
# Commits after this instant carry the coupon_code column in order images.
COUPON_COLUMN_ADDED = dt.datetime(2026, 3, 22)


def _log(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """The order change log, reading only ``columns`` (all when none are named)."""
    return read_change_log(spark, base, "order_changes", list(columns) if columns else None)


def _rows(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """The order change log with its repeated rows, for aggregates that ignore them."""
    return read_table(spark, base, "order_changes").select("id", "lsn", *columns)


_STATE = ("op", *ORDER_IMAGE_COLUMNS)


def current_orders(changes: DataFrame) -> DataFrame:
    """Current orders: latest change per id, deleted ids removed."""
    cur = current_state(changes, ["id"], columns=["lsn", *ORDER_IMAGE_COLUMNS])
    return cur.select("id", *ORDER_IMAGE_COLUMNS, "lsn")


def current_table_from_log(spark: SparkSession, base: str) -> DataFrame:
    return current_orders(_rows(spark, base, *_STATE)).select("id", *ORDER_IMAGE_COLUMNS)


def current_customers_from_log(spark: SparkSession, base: str) -> DataFrame:
    """Current customers from their change log, each with the position of its latest change."""
    columns = ["lsn", "name", "email", "created_at", "updated_at"]
    return current_state(read_table(spark, base, "customer_changes"), ["id"], columns=columns).select("id", *columns)


def table_as_of_position(spark: SparkSession, base: str, position: int = WEEK_AFTER_SNAPSHOT_LSN) -> DataFrame:
    """Orders as they stood at log ``position``."""
    cur = state_as_of(_rows(spark, base, *_STATE), ["id"], position, columns=["lsn", *ORDER_IMAGE_COLUMNS])
    return cur.select("id", F.col("lsn").alias("valid_lsn"), *ORDER_IMAGE_COLUMNS)


def row_validity_ranges(spark: SparkSession, base: str) -> DataFrame:
    return history.validity_ranges(_log(spark, base, "commit_ts", *_STATE), ORDER_IMAGE_COLUMNS)


def deleted_rows_report(spark: SparkSession, base: str) -> DataFrame:
    """Deleted orders with when they were deleted and their last state before it."""
    log = _log(spark, base, "op", "commit_ts", "status", "total_amount", "customer_id")
    dels = history.deletions(log, ["status", "total_amount", "customer_id"])
    return dels.select(
        "id",
        F.col("lsn").alias("deleted_lsn"),
        F.col("commit_ts").alias("deleted_at"),
        "last_status",
        "last_total_amount",
        "last_customer_id",
    )


def order_lifecycle_durations(spark: SparkSession, base: str) -> DataFrame:
    return history.lifecycles(_log(spark, base, "op", "commit_ts", "status"))


def order_status_transitions(spark: SparkSession, base: str) -> DataFrame:
    return history.status_transitions(_log(spark, base, "op", "status"))


def order_status_by_day(spark: SparkSession, base: str) -> DataFrame:
    """The order backlog: how many orders, worth how much, stood in each status at the end of every day."""
    found = history.status_by_day(_rows(spark, base, "op", "commit_ts", "status", "total_amount"), "total_amount")
    return found.select("day", "status", F.col("keys").cast("bigint").alias("orders"), F.col("amount").cast("decimal(38,2)").alias("amount"))


def orders_with_customer_at_purchase(spark: SparkSession, base: str) -> DataFrame:
    """Each new order with its customer's name and email as they stood when it was placed."""
    placed = _log(spark, base, "op", "customer_id", "total_amount").where("op = 'c'").drop("op")
    customers = read_change_log(spark, base, "customer_changes", ["op", "name", "email"])
    found = history.with_version_at(placed, "customer_id", customers, ["name", "email"], "customer_")
    return found.select("id", "lsn", "customer_id", "total_amount", "customer_lsn", "customer_name", "customer_email")


def net_changes_between_positions(
    spark: SparkSession, base: str, start: int = SNAPSHOT_LSN, end: int | None = None
) -> DataFrame:
    """Net effect per id between two positions (``end`` defaults to the last one)."""
    log = _log(spark, base, *_STATE)
    upto_end = F.lit(True) if end is None else F.col("lsn") <= F.lit(end)
    image = F.struct(F.col("op"), *[F.col(c) for c in ORDER_IMAGE_COLUMNS])

    def state_at(cond):
        # The latest change at or below the position; max_by skips rows whose ordering value is null.
        return F.max_by(F.when(cond, image), F.when(cond, F.struct("lsn", "op")))

    states = log.groupBy("id").agg(
        state_at(F.col("lsn") <= F.lit(start)).alias("_a"), state_at(upto_end).alias("_b")
    )

    def alive(name):
        return F.col(f"{name}.op").isNotNull() & (F.col(f"{name}.op") != F.lit("d"))

    same = F.lit(True)
    for c in ORDER_IMAGE_COLUMNS:
        same = same & F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}"))
    # Both states of an id sit in one row, so the comparison needs no join.
    net_op = (
        F.when(alive("_a") & alive("_b"), F.when(~same, F.lit("u")))
        .when(alive("_b"), F.lit("c"))
        .when(alive("_a"), F.lit("d"))
    )

    def image_of(name, c):
        return F.when(alive(name), F.col(f"{name}.{c}"))

    diff = states.select("id", net_op.alias("net_op"), "_a", "_b").where(F.col("net_op").isNotNull())
    return diff.select(
        "id",
        "net_op",
        image_of("_a", "status").alias("before_status"),
        image_of("_b", "status").alias("after_status"),
        image_of("_a", "total_amount").alias("before_total_amount"),
        image_of("_b", "total_amount").alias("after_total_amount"),
    )


def daily_order_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Daily order count and revenue of the current orders (deleted ones excluded)."""
    cur = current_orders(_rows(spark, base, *_STATE)).where(F.col("order_date").isNotNull())
    completed = F.when(F.col("status") == F.lit("COMPLETED"), F.col("total_amount"))
    return cur.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        F.coalesce(F.sum(completed), F.lit(0)).cast("decimal(20,2)").alias("completed_revenue"),
    )


def top_customers_by_spend(spark: SparkSession, base: str, top: int = 100) -> DataFrame:
    """The customers with the largest current order totals, with their names.

    Spend per customer combines map-side (the guest account is one hot key);
    only the ``top`` leaders are joined to the customer dump, and that side is
    bounded by ``top``, so it is broadcast.
    """
    cur = current_orders(_rows(spark, base, *_STATE)).where(F.col("customer_id").isNotNull())
    spend = cur.groupBy("customer_id").agg(
        F.sum("total_amount").cast("decimal(20,2)").alias("spend"), F.count(F.lit(1)).alias("orders")
    )
    leaders = spend.orderBy(F.desc("spend"), F.asc("customer_id")).limit(top)
    ranked = leaders.select(
        F.row_number().over(Window.orderBy(F.desc("spend"), F.asc("customer_id"))).cast("int").alias("rank"),
        "customer_id",
        "spend",
        "orders",
    )
    # The ranking has at most ``top`` rows: materialize it once and broadcast it to both uses.
    ranked = session.materialize(ranked)
    names = read_dump(spark, base, "shop_customers", LATER_DUMP, ["name"]).select(F.col("id").alias("name_id"), "name")
    names = names.join(F.broadcast(ranked.select("customer_id")), names["name_id"] == F.col("customer_id"), "left_semi")
    named = names.groupBy("name_id").agg(F.min("name").alias("name"))
    joined = ranked.join(F.broadcast(named), ranked["customer_id"] == named["name_id"], "left")
    return joined.select("rank", "customer_id", "spend", "orders", "name")


def guest_checkout_share(spark: SparkSession, base: str, guest_id: int = 1) -> DataFrame:
    """Per commit day: new orders, those placed by the guest account, and their share."""
    created = _log(spark, base, "op", "commit_ts", "customer_id").where(F.col("op") == F.lit("c"))
    guest = F.col("customer_id").eqNullSafe(F.lit(guest_id))
    daily = created.groupBy(F.to_date("commit_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("new_orders"), F.count(F.when(guest, 1)).alias("guest_orders")
    )
    return daily.withColumn("guest_share", (F.col("guest_orders") / F.col("new_orders")).cast("double"))


def encode_order_changes(changes: DataFrame, coupon_added: dt.datetime = COUPON_COLUMN_ADDED) -> DataFrame:
    """Order changes as JSON envelopes (``value``) with id, lsn, op and table_name."""
    with_coupon = image_json(changes, ORDER_COLUMNS)
    without_coupon = image_json(changes, [c for c in ORDER_COLUMNS if c != "coupon_code"])
    has_coupon = F.col("commit_ts") >= F.lit(coupon_added).cast("timestamp_ntz")
    is_delete = F.col("op") == F.lit("d")
    after = F.when(~is_delete, F.when(has_coupon, with_coupon).otherwise(without_coupon))
    before = F.when(is_delete, key_image(changes, ["id"]))
    commit_ms = ntz_to_millis(F.col("commit_ts"))
    value = envelope(before, after, "postgres", "public", "orders", F.col("lsn"), commit_ms, F.col("op"), commit_ms)
    return changes.select(F.lit("orders").alias("table_name"), "id", "lsn", "op", value.alias("value"))


def encode_envelope(spark: SparkSession, base: str) -> DataFrame:
    return encode_order_changes(_log(spark, base)).select("id", "lsn", "op", "value")


def enrich_order_changes(spark: SparkSession, base: str) -> DataFrame:
    """Order inserts and updates with the customer's current name and email.

    A left join along the foreign key; the guest account is a hot key, which
    adaptive execution splits (or broadcasts the customer side when its
    measured size allows).
    """
    changes = _log(spark, base, "op", "customer_id", "status", "total_amount").where(F.col("op").isin("c", "u"))
    customers = read_dump(spark, base, "shop_customers", LATER_DUMP, ["name", "email"]).select(
        F.col("id").alias("customer_id"), F.col("name").alias("customer_name"), F.col("email").alias("customer_email")
    )
    joined = changes.join(customers, "customer_id", "left")
    return joined.select("lsn", "id", "op", "customer_id", "status", "total_amount", "customer_name", "customer_email")


def snapshot_then_changes(spark: SparkSession, base: str, lsn: int = SNAPSHOT_LSN) -> DataFrame:
    snap = read_dump(spark, base, "shop_orders", FIRST_DUMP)
    out = snapshot_then_changes_rows(snap, _log(spark, base, "op", "commit_ts", *ORDER_IMAGE_COLUMNS), lsn, ORDER_COLUMNS, FIRST_DUMP)
    return out.select("lsn", "op", "commit_ts", *ORDER_COLUMNS)


# --- expected-result SQL (DuckDB) for checking the jobs above --------------------------------------

_LOG = "(SELECT DISTINCT * FROM order_changes)"
_LATEST = f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC, op DESC) AS rn
               FROM {_LOG}) WHERE rn = 1)"""

CURRENT_CUSTOMERS_SQL = """
SELECT id, lsn, name, email, created_at, updated_at
FROM customer_changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1 AND op <> 'd'
"""

CURRENT_ORDERS_SQL = f"""
SELECT id, customer_id, order_date, total_amount, status, coupon_code FROM {_LATEST} WHERE op <> 'd'
"""

ORDERS_AS_OF_SQL = f"""
SELECT id, lsn AS valid_lsn, customer_id, order_date, total_amount, status, coupon_code
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC, op DESC) AS rn
      FROM {_LOG} WHERE lsn <= {WEEK_AFTER_SNAPSHOT_LSN})
WHERE rn = 1 AND op <> 'd'
"""

ORDER_VALIDITY_RANGES_SQL = f"""
SELECT id, lsn AS valid_from_lsn, next_lsn AS valid_to_lsn, commit_ts AS valid_from_ts, next_ts AS valid_to_ts,
       next_lsn IS NULL AS is_current, customer_id, order_date, total_amount, status, coupon_code
FROM (SELECT *, lead(lsn) OVER w AS next_lsn, lead(commit_ts) OVER w AS next_ts
      FROM {_LOG} WINDOW w AS (PARTITION BY id ORDER BY lsn))
WHERE op IN ('r', 'c', 'u')
"""

DELETED_ORDERS_SQL = f"""
WITH c AS {_LOG},
d AS (SELECT id, lsn, commit_ts FROM c WHERE op = 'd'),
v AS (SELECT id, lsn, status, total_amount, customer_id FROM c WHERE op IN ('r', 'c', 'u'))
SELECT d.id, d.lsn AS deleted_lsn, d.commit_ts AS deleted_at, v.status AS last_status,
       v.total_amount AS last_total_amount, v.customer_id AS last_customer_id
FROM d ASOF LEFT JOIN v ON d.id = v.id AND d.lsn > v.lsn
"""

ORDER_LIFECYCLES_SQL = f"""
WITH c AS {_LOG},
cr AS (SELECT id, min(lsn) AS created_lsn, arg_min(commit_ts, lsn) AS created_at FROM c WHERE op = 'c' GROUP BY id),
done AS (SELECT cr.id, arg_min(c.commit_ts, c.lsn) AS completed_at FROM cr JOIN c
         ON c.id = cr.id AND c.lsn > cr.created_lsn AND c.status = 'COMPLETED' GROUP BY cr.id),
gone AS (SELECT cr.id, arg_min(c.commit_ts, c.lsn) AS deleted_at FROM cr JOIN c
         ON c.id = cr.id AND c.lsn > cr.created_lsn AND c.op = 'd' GROUP BY cr.id)
SELECT cr.id, created_at, completed_at, deleted_at,
       CAST(trunc((epoch_us(completed_at) - epoch_us(created_at)) / 1000000.0) AS BIGINT) AS seconds_to_complete
FROM cr LEFT JOIN done USING (id) LEFT JOIN gone USING (id)
"""

ORDER_STATUS_TRANSITIONS_SQL = f"""
SELECT prev_status AS from_status, status AS to_status, count(*) AS transitions, count(DISTINCT id) AS orders
FROM (SELECT id, op, status, lag(op) OVER w AS prev_op, lag(status) OVER w AS prev_status,
             row_number() OVER w AS rn
      FROM {_LOG} WINDOW w AS (PARTITION BY id ORDER BY lsn))
WHERE rn > 1 AND prev_op IN ('r', 'c', 'u') AND op IN ('r', 'c', 'u')
GROUP BY ALL
"""

NET_ORDER_CHANGES_SQL = f"""
WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC, op DESC) AS rn
                          FROM {_LOG} WHERE lsn <= {SNAPSHOT_LSN}) WHERE rn = 1 AND op <> 'd'),
b AS (SELECT * FROM {_LATEST} WHERE op <> 'd')
SELECT coalesce(a.id, b.id) AS id,
       CASE WHEN a.id IS NULL THEN 'c' WHEN b.id IS NULL THEN 'd' ELSE 'u' END AS net_op,
       a.status AS before_status, b.status AS after_status,
       a.total_amount AS before_total_amount, b.total_amount AS after_total_amount
FROM a FULL OUTER JOIN b ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL
   OR a.customer_id IS DISTINCT FROM b.customer_id OR a.order_date IS DISTINCT FROM b.order_date
   OR a.total_amount IS DISTINCT FROM b.total_amount OR a.status IS DISTINCT FROM b.status
   OR a.coupon_code IS DISTINCT FROM b.coupon_code
"""

DAILY_ORDER_REVENUE_SQL = f"""
SELECT CAST(order_date AS DATE) AS order_day, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'COMPLETED'), 0) AS DECIMAL(20,2)) AS completed_revenue
FROM {_LATEST} WHERE op <> 'd' AND order_date IS NOT NULL GROUP BY 1
"""

TOP_CUSTOMERS_SQL = f"""
WITH s AS (SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(20,2)) AS spend, count(*) AS orders
           FROM {_LATEST} WHERE op <> 'd' AND customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT row_number() OVER (ORDER BY spend DESC, customer_id) AS rank, * FROM s),
n AS (SELECT id, min(name) AS name FROM (SELECT DISTINCT * FROM shop_customers
      WHERE dumped_at = TIMESTAMP '2026-03-30 00:00:00') GROUP BY id)
SELECT CAST(rank AS INTEGER) AS rank, customer_id, spend, orders, n.name
FROM r LEFT JOIN n ON n.id = r.customer_id WHERE rank <= 100
"""

GUEST_CHECKOUT_SHARE_SQL = f"""
SELECT CAST(commit_ts AS DATE) AS day, count(*) AS new_orders, count(*) FILTER (WHERE customer_id = 1) AS guest_orders,
       CAST(count(*) FILTER (WHERE customer_id = 1) AS DOUBLE) / count(*) AS guest_share
FROM {_LOG} WHERE op = 'c' GROUP BY 1
"""

ENRICHED_ORDER_CHANGES_SQL = f"""
WITH cu AS (SELECT DISTINCT * FROM shop_customers WHERE dumped_at = TIMESTAMP '2026-03-30 00:00:00')
SELECT c.lsn, c.id, c.op, c.customer_id, c.status, c.total_amount, cu.name AS customer_name, cu.email AS customer_email
FROM {_LOG} c LEFT JOIN cu ON cu.id = c.customer_id WHERE c.op IN ('c', 'u')
"""

SNAPSHOT_THEN_CHANGES_SQL = f"""
SELECT CAST({SNAPSHOT_LSN} AS BIGINT) AS lsn, 'r' AS op, TIMESTAMP '2026-03-02 00:00:00' AS commit_ts,
       id, customer_id, order_date, total_amount, status, coupon_code
FROM (SELECT DISTINCT * FROM shop_orders WHERE dumped_at = TIMESTAMP '2026-03-02 00:00:00')
UNION ALL
SELECT lsn, op, commit_ts, id, customer_id, order_date, total_amount, status, coupon_code
FROM {_LOG} WHERE lsn > {SNAPSHOT_LSN}
"""

ORDER_STATUS_BY_DAY_SQL = """
WITH log AS (SELECT DISTINCT * FROM order_changes),
days AS (SELECT CAST(unnest(generate_series(min(commit_ts)::DATE, max(commit_ts)::DATE, INTERVAL 1 DAY)) AS DATE) AS day FROM log),
states AS (SELECT day, id, arg_max(op, lsn) AS op, max_by(struct_pack(s := status, a := total_amount), lsn) AS r
           FROM days JOIN log ON commit_ts::DATE <= day GROUP BY day, id)
SELECT day, r.s AS status, count(*) AS orders, CAST(coalesce(sum(r.a), 0) AS DECIMAL(38, 2)) AS amount
FROM states WHERE op <> 'd' GROUP BY day, r.s
"""

ORDERS_WITH_CUSTOMER_AT_PURCHASE_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_changes WHERE op = 'c'), c AS (SELECT DISTINCT * FROM customer_changes),
v AS (SELECT o.id, o.lsn, max(c.lsn) AS at FROM o JOIN c ON c.id = o.customer_id AND c.lsn <= o.lsn GROUP BY o.id, o.lsn)
SELECT o.id, o.lsn, o.customer_id, o.total_amount, c.lsn AS customer_lsn, c.name AS customer_name, c.email AS customer_email
FROM o LEFT JOIN v USING (id, lsn) LEFT JOIN c ON c.id = o.customer_id AND c.lsn = v.at AND c.op <> 'd'
"""
