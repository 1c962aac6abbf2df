"""Jobs over the table dumps (``shop_customers``, ``shop_orders``, ``shop_order_items``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog import session
from tidelog.functions.codec import decimal_to_text, text_to_decimal
from tidelog.functions.text import casefold_key, strip_nfc
from tidelog.operators import tables as ops
from tidelog.operators.capture import compare_versions, snapshot_rows
from tidelog.operators.envelope import image_json
from tidelog.sources.tables import (
    CUSTOMER_COLUMNS,
    FIRST_DUMP,
    LATER_DUMP,
    ORDER_COLUMNS,
    ORDER_IMAGE_COLUMNS,
    ORDER_ITEM_COLUMNS,
    read_change_log,
    read_dump,
    read_table,
)
from tidelog.streaming.versions import latest_version, read_latest, write_version

SNAPSHOT_LSN = 94489280512

# Columns each source table had at the snapshot (coupon_code came later).
SNAPSHOT_COLUMNS = {
    "customers": CUSTOMER_COLUMNS,
    "orders": [c for c in ORDER_COLUMNS if c != "coupon_code"],
    "order_items": ORDER_ITEM_COLUMNS,
}
DUMP_TABLES = {"customers": "shop_customers", "orders": "shop_orders", "order_items": "shop_order_items"}


def snapshot_scan(spark: SparkSession, base: str, lsn: int = SNAPSHOT_LSN) -> DataFrame:
    """Each snapshot row of orders once, as a snapshot read at ``lsn``."""
    snap = read_dump(spark, base, "shop_orders", FIRST_DUMP)
    return snapshot_rows(snap, lsn, ORDER_COLUMNS)


def capture_changes(spark: SparkSession, base: str) -> DataFrame:
    """Inserted, updated and deleted orders between the two dumps, with both images."""
    old = read_dump(spark, base, "shop_orders", FIRST_DUMP)
    new = read_dump(spark, base, "shop_orders", LATER_DUMP)
    return compare_versions(old, new, ["id"], ORDER_IMAGE_COLUMNS)


def multiplex_tables(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot rows of all three tables as one stream of JSON images tagged by table."""
    parts = []
    for table, cols in SNAPSHOT_COLUMNS.items():
        snap = read_dump(spark, base, DUMP_TABLES[table], FIRST_DUMP)
        parts.append(
            snap.select(F.lit(table).alias("table_name"), "id", F.lit("r").alias("op"), image_json(snap, cols).alias("after"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def decimal_as_string(spark: SparkSession, base: str) -> DataFrame:
    """Order totals as exact decimal text and back."""
    orders = read_table(spark, base, "shop_orders")
    text = decimal_to_text(F.col("total_amount"))
    return orders.select(
        "id", "dumped_at", text.alias("total_amount_text"), text_to_decimal(text, 10, 2).alias("total_amount_back")
    )


def update_with_touch(
    spark: SparkSession,
    base: str,
    suffix: str = "@example.org",
    clock: dt.datetime = dt.datetime(2026, 3, 30, 12),
) -> DataFrame:
    """Customers with emails ending in ``suffix`` get trimmed names; updated_at is reset on every match."""
    cur = read_dump(spark, base, "shop_customers", LATER_DUMP).select(*CUSTOMER_COLUMNS)
    updated = ops.update_rows(
        cur,
        F.col("email").endswith(suffix),
        {"name": F.trim(F.col("name"))},
        touch={"updated_at": F.lit(clock).cast("timestamp_ntz")},
    )
    return updated


def delete_where(spark: SparkSession, base: str, guest_id: int = 1, status: str = "PENDING") -> DataFrame:
    """Orders left after deleting the guest account's open orders."""
    cur = read_dump(spark, base, "shop_orders", LATER_DUMP).select(*ORDER_COLUMNS)
    pred = (F.col("customer_id") == F.lit(guest_id)) & (F.col("status") == F.lit(status))
    return ops.delete_rows(cur, pred)


def constraint_check(spark: SparkSession, base: str) -> DataFrame:
    """Dumped rows that break the source schema's rules, each dump checked on its own."""

    def checked(table: str, *columns: str) -> DataFrame:
        """The distinct rows of a table, once for all rules; the other columns only tell rows apart, by their hash."""
        rows = read_table(spark, base, table)
        others = [c for c in rows.columns if c not in ("id", "dumped_at", *columns)]
        return session.materialize(rows.select("id", "dumped_at", *columns, F.xxhash64(F.lit(0), *others).alias("rest")).distinct().drop("rest"))

    customers = checked("shop_customers", "name", "email")
    orders = checked("shop_orders", "customer_id", "total_amount", "status")
    items = checked("shop_order_items", "order_id", "product_name", "quantity", "price")
    c = ops.violations(
        customers, "customers", not_null=["name", "email"], unique=["email"], max_length={"name": 100, "email": 100}
    )
    o = ops.violations(
        orders,
        "orders",
        not_null=["total_amount", "status"],
        max_length={"status": 20},
        foreign_keys=[("customer_id", customers, "id", "foreign_key_customer_id")],
    )
    i = ops.violations(
        items,
        "order_items",
        not_null=["product_name", "quantity", "price"],
        max_length={"product_name": 100},
        foreign_keys=[("order_id", orders, "id", "foreign_key_order_id")],
    )
    return c.unionByName(o).unionByName(i)


def email_duplicates_casefold(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose emails collide once case and surrounding white space are ignored."""
    cur = read_dump(spark, base, "shop_customers", LATER_DUMP, ["email"])
    # The key is computed once (a Python UDF) and read by both the grouping and the join back.
    keyed = session.materialize(
        cur.withColumn("normalized_email", casefold_key(F.col("email"))).where(F.col("normalized_email").isNotNull())
    )
    groups = keyed.groupBy("normalized_email").agg(F.count_distinct("id").alias("group_size"))
    shared = groups.where(F.col("group_size") >= 2)
    return keyed.join(shared, "normalized_email").select("normalized_email", "id", "email", "group_size")


def customer_order_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: current orders, total spend, first and last order dates."""
    customers = read_dump(spark, base, "shop_customers", LATER_DUMP, ["name"])
    orders = read_dump(spark, base, "shop_orders", LATER_DUMP, ["customer_id", "total_amount", "order_date"]).where(
        F.col("customer_id").isNotNull()
    )
    per_customer = orders.groupBy(F.col("customer_id").alias("id")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(20,2)").alias("spend"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    joined = customers.join(per_customer, "id", "left")
    return joined.select(
        "id",
        "name",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("spend", F.lit(0)).cast("decimal(20,2)").alias("spend"),
        "first_order",
        "last_order",
    )


def order_total_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose stated total differs from the exact sum of their items."""
    orders = read_dump(spark, base, "shop_orders", LATER_DUMP, ["total_amount"])
    items = read_dump(spark, base, "shop_order_items", LATER_DUMP, ["order_id", "quantity", "price"])
    line = (F.col("quantity").cast("decimal(10,0)") * F.col("price")).cast("decimal(38,2)")
    totals = items.where(F.col("quantity").isNotNull() & F.col("price").isNotNull()).groupBy(
        F.col("order_id").alias("id")
    ).agg(F.sum(line).cast("decimal(38,2)").alias("items_total"))
    joined = orders.join(totals, "id")
    mismatched = joined.where(F.col("items_total") != F.col("total_amount"))
    return mismatched.select(
        "id",
        "total_amount",
        "items_total",
        (F.col("total_amount").cast("decimal(38,2)") - F.col("items_total")).cast("decimal(38,2)").alias("difference"),
    )


def top_products_by_units(spark: SparkSession, base: str, top: int = 50) -> DataFrame:
    """The products with the most units in current order items."""
    orders = read_dump(spark, base, "shop_orders", LATER_DUMP, []).select(F.col("id").alias("order_id"))
    items = read_dump(spark, base, "shop_order_items", LATER_DUMP, ["order_id", "product_name", "quantity", "price"])
    line = (F.col("quantity").cast("decimal(10,0)") * F.col("price")).cast("decimal(38,2)")
    # Combine items per (order, raw name) first: fewer rows reach the order check, and the
    # name normaliser (a Python UDF) runs once per pair instead of once per item.
    per_pair = items.where((F.col("quantity") > 0) & F.col("product_name").isNotNull()).groupBy(
        "order_id", "product_name"
    ).agg(F.sum("quantity").alias("units"), F.sum(line).alias("revenue"))
    valid = per_pair.join(orders.distinct(), "order_id", "left_semi")
    per_product = valid.withColumn("product", strip_nfc(F.col("product_name"))).groupBy("product").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    leaders = per_product.orderBy(F.desc("units"), F.asc("product")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("units"), F.asc("product")))
    return leaders.select(rank.cast("int").alias("rank"), "product", "units", "revenue", "orders")


def approx_amount_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of order totals per status in the later dump."""
    orders = read_dump(spark, base, "shop_orders", LATER_DUMP, ["status", "total_amount"])
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return agg.select("status", "orders", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def insert_with_defaults_frame(
    spark: SparkSession, base: str, batch: DataFrame, order: str, last_id: int, clock: dt.datetime
) -> DataFrame:
    """The later customers dump with ``batch`` (name, email) appended as new serial rows."""
    cur = read_dump(spark, base, "shop_customers", LATER_DUMP).select(*CUSTOMER_COLUMNS)
    return ops.insert_rows(cur, batch, [order], last_id, clock)


def merge_changes_into_table_frame(spark: SparkSession, base: str, lsn: int = SNAPSHOT_LSN) -> tuple[DataFrame, DataFrame]:
    """The first orders dump as target and the order changes after ``lsn`` as the batch."""
    target = read_dump(spark, base, "shop_orders", FIRST_DUMP).select(*ORDER_COLUMNS)
    batch = read_change_log(spark, base, "order_changes").where(F.col("lsn") > F.lit(lsn))
    return target, batch


def merge_changes_into_table(spark: SparkSession, base: str, lsn: int = SNAPSHOT_LSN, folder: str | None = None) -> DataFrame:
    """Upsert the order changes after ``lsn`` into the orders table in ``folder``.

    A new folder starts as a copy of the first orders dump.  The merged table is
    written as the target's next version; merging the same batch or an earlier
    one again yields the same rows.
    """
    target, batch = merge_changes_into_table_frame(spark, base, lsn)
    root = folder or session.work_folder(spark, "orders-target")
    if latest_version(spark, root) is None:
        write_version(target.withColumns({"last_lsn": F.lit(None).cast("bigint"), "deleted": F.lit(False)}), root, 1)
    merged = ops.merge_changes(read_latest(spark, root), batch, "id", ORDER_IMAGE_COLUMNS)
    write_version(merged, root, latest_version(spark, root) + 1)
    return ops.live_rows(read_latest(spark, root)).select("id", *ORDER_IMAGE_COLUMNS, "last_lsn")


# --- expected-result SQL (DuckDB) for checking the jobs above --------------------------------------

def _dump(table: str, at: str) -> str:
    return f"(SELECT DISTINCT * FROM {table} WHERE dumped_at = TIMESTAMP '{at}')"


_FIRST = "2026-03-02 00:00:00"
_LATER = "2026-03-30 00:00:00"

SNAPSHOT_SCAN_SQL = f"""
SELECT 'r' AS op, CAST({SNAPSHOT_LSN} AS BIGINT) AS lsn, id, customer_id, order_date, total_amount, status, coupon_code
FROM {_dump("shop_orders", _FIRST)}
"""

CAPTURED_ORDER_CHANGES_SQL = f"""
WITH a AS {_dump("shop_orders", _FIRST)}, b AS {_dump("shop_orders", _LATER)}
SELECT CASE WHEN a.id IS NULL THEN 'c' WHEN b.id IS NULL THEN 'd' ELSE 'u' END AS op, coalesce(a.id, b.id) AS id,
       a.customer_id AS before_customer_id, a.order_date AS before_order_date, a.total_amount AS before_total_amount,
       a.status AS before_status, a.coupon_code AS before_coupon_code,
       b.customer_id AS after_customer_id, b.order_date AS after_order_date, b.total_amount AS after_total_amount,
       b.status AS after_status, b.coupon_code AS after_coupon_code
FROM a FULL OUTER JOIN b ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL
   OR a.customer_id IS DISTINCT FROM b.customer_id OR a.order_date IS DISTINCT FROM b.order_date
   OR a.total_amount IS DISTINCT FROM b.total_amount OR a.status IS DISTINCT FROM b.status
   OR a.coupon_code IS DISTINCT FROM b.coupon_code
"""

DECIMAL_TEXT_ROUND_TRIP_SQL = """
SELECT id, dumped_at, CAST(total_amount AS VARCHAR) AS total_amount_text,
       CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10,2)) AS total_amount_back
FROM shop_orders
"""

TOUCHED_CUSTOMERS_SQL = f"""
SELECT id, CASE WHEN m THEN trim(name) ELSE name END AS name, email, created_at,
       CASE WHEN m THEN TIMESTAMP '2026-03-30 12:00:00' ELSE updated_at END AS updated_at, m AS changed
FROM (SELECT *, coalesce(suffix(email, '@example.org'), false) AS m FROM {_dump("shop_customers", _LATER)})
"""

REMAINING_ORDERS_SQL = f"""
SELECT id, customer_id, order_date, total_amount, status, coupon_code FROM {_dump("shop_orders", _LATER)}
WHERE NOT coalesce(customer_id = 1 AND status = 'PENDING', false)
"""

CONSTRAINT_VIOLATIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM shop_customers), o AS (SELECT DISTINCT * FROM shop_orders),
i AS (SELECT DISTINCT * FROM shop_order_items),
v AS (
  SELECT 'customers' AS table_name, dumped_at, 'primary_key' AS rule, id FROM c
    WHERE (dumped_at, id) IN (SELECT (dumped_at, id) FROM c GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'customers', dumped_at, 'not_null_name', id FROM c WHERE name IS NULL
  UNION ALL SELECT 'customers', dumped_at, 'not_null_email', id FROM c WHERE email IS NULL
  UNION ALL SELECT 'customers', dumped_at, 'unique_email', id FROM c
    WHERE (dumped_at, email) IN (SELECT (dumped_at, email) FROM c WHERE email IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'customers', dumped_at, 'length_name', id FROM c WHERE length(name) > 100
  UNION ALL SELECT 'customers', dumped_at, 'length_email', id FROM c WHERE length(email) > 100
  UNION ALL SELECT 'orders', dumped_at, 'primary_key', id FROM o
    WHERE (dumped_at, id) IN (SELECT (dumped_at, id) FROM o GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'orders', dumped_at, 'not_null_total_amount', id FROM o WHERE total_amount IS NULL
  UNION ALL SELECT 'orders', dumped_at, 'not_null_status', id FROM o WHERE status IS NULL
  UNION ALL SELECT 'orders', dumped_at, 'length_status', id FROM o WHERE length(status) > 20
  UNION ALL SELECT 'orders', o.dumped_at, 'foreign_key_customer_id', o.id FROM o
    WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM c WHERE c.dumped_at = o.dumped_at AND c.id = o.customer_id)
  UNION ALL SELECT 'order_items', dumped_at, 'primary_key', id FROM i
    WHERE (dumped_at, id) IN (SELECT (dumped_at, id) FROM i GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'order_items', dumped_at, 'not_null_product_name', id FROM i WHERE product_name IS NULL
  UNION ALL SELECT 'order_items', dumped_at, 'not_null_quantity', id FROM i WHERE quantity IS NULL
  UNION ALL SELECT 'order_items', dumped_at, 'not_null_price', id FROM i WHERE price IS NULL
  UNION ALL SELECT 'order_items', dumped_at, 'length_product_name', id FROM i WHERE length(product_name) > 100
  UNION ALL SELECT 'order_items', i.dumped_at, 'foreign_key_order_id', i.id FROM i
    WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM o WHERE o.dumped_at = i.dumped_at AND o.id = i.order_id))
SELECT DISTINCT * FROM v
"""

CASEFOLD_EMAIL_COLLISIONS_SQL = f"""
WITH c AS (SELECT id, email, lower(nfc_normalize(trim(email, ' ' || chr(9) || chr(10) || chr(13)))) AS normalized_email
           FROM {_dump("shop_customers", _LATER)}),
g AS (SELECT normalized_email, count(DISTINCT id) AS group_size FROM c GROUP BY 1 HAVING count(DISTINCT id) >= 2)
SELECT normalized_email, id, email, group_size FROM c JOIN g USING (normalized_email)
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH o AS (SELECT customer_id AS id, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(20,2)) AS spend,
                  min(order_date) AS first_order, max(order_date) AS last_order
           FROM {_dump("shop_orders", _LATER)} WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT c.id, c.name, coalesce(o.orders, 0) AS orders, coalesce(o.spend, CAST(0 AS DECIMAL(20,2))) AS spend,
       o.first_order, o.last_order
FROM {_dump("shop_customers", _LATER)} c LEFT JOIN o USING (id)
"""

ORDER_TOTAL_MISMATCH_SQL = f"""
WITH t AS (SELECT order_id AS id, CAST(sum(CAST(quantity AS DECIMAL(10,0)) * price) AS DECIMAL(38,2)) AS items_total
           FROM {_dump("shop_order_items", _LATER)} WHERE quantity IS NOT NULL AND price IS NOT NULL GROUP BY 1)
SELECT o.id, o.total_amount, t.items_total, CAST(o.total_amount - t.items_total AS DECIMAL(38,2)) AS difference
FROM {_dump("shop_orders", _LATER)} o JOIN t USING (id) WHERE t.items_total <> o.total_amount
"""

TOP_PRODUCTS_SQL = f"""
WITH o AS (SELECT DISTINCT id FROM {_dump("shop_orders", _LATER)}),
i AS (SELECT nfc_normalize(trim(product_name, ' ' || chr(9) || chr(10) || chr(13))) AS product, quantity, price, order_id
      FROM {_dump("shop_order_items", _LATER)}
      WHERE quantity > 0 AND product_name IS NOT NULL AND order_id IN (SELECT id FROM o)),
p AS (SELECT product, CAST(sum(quantity) AS BIGINT) AS units,
             CAST(sum(CAST(quantity AS DECIMAL(10,0)) * price) AS DECIMAL(38,2)) AS revenue,
             count(DISTINCT order_id) AS orders FROM i GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY units DESC, product) AS INTEGER) AS rank, product, units, revenue, orders
FROM p ORDER BY units DESC, product LIMIT 50
"""

MERGED_ORDERS_SQL = f"""
WITH t AS {_dump("shop_orders", _FIRST)},
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC, op DESC) AS rn
      FROM (SELECT DISTINCT * FROM order_changes WHERE lsn > {SNAPSHOT_LSN})) WHERE rn = 1)
SELECT id, customer_id, order_date, total_amount, status, coupon_code, CAST(NULL AS BIGINT) AS last_lsn
FROM t WHERE id NOT IN (SELECT id FROM b)
UNION ALL
SELECT id, customer_id, order_date, total_amount, status, coupon_code, lsn FROM b WHERE op <> 'd'
"""
