"""An order table kept up to date from the change topic, with customer and item totals.

Every micro-batch writes three things: records that do not parse, the latest
change of each row it touches, and new versions of the order rows that these
changes affect.  An order is affected by its own changes, by those of items that
are or were its own, and by a customer whose name or email changed; a customer
that is merely touched affects none.  Only those rows are joined anew.  The
table is the newest version of each order.  A batch replayed after a stop
writes the same again, and readers take one attempt per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.json import parse_once
from tidelog.operators.captured import captured_events
from tidelog.operators.state import current_state, latest_per_key
from tidelog.operators.typed import customer_image, order_image, order_item_image
from tidelog.streaming.partials import read_partials, write_partial

ORDER_FIELDS = ["customer_id", "order_date", "total_amount", "status", "coupon_code"]
_NEWEST = ("lsn", "op")


def changed_rows(records: DataFrame) -> DataFrame:
    """The latest change of each captured row in ``records``, all tables in one shape."""
    after = F.col("after")
    fields = [*customer_image(after)[1:3], *order_image(after)[1:], *(c for i, c in enumerate(order_item_image(after)) if i in (1, 3, 4))]
    return latest_per_key(captured_events(records).select("table_name", "id", "lsn", "op", *fields), ["table_name", "id"], _NEWEST)


def _table(rows: DataFrame, name: str) -> DataFrame:
    return rows.where(F.col("table_name") == name)


def _among(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``column`` is one of the only column of ``keys``."""
    return rows.join(keys.toDF(column), column, "left_semi")


def affected_orders(rows: DataFrame, earlier: DataFrame, new: DataFrame) -> DataFrame:
    """``order_id`` of the orders that the changes ``new`` can alter; ``rows`` holds all changes, ``earlier`` those before."""
    item_ids = _table(new, "order_items").select("id")
    by_item = _among(_table(rows, "order_items"), "id", item_ids).select("order_id")
    customer_ids = _table(new, "customers").select("id")
    seen = [
        current_state(_among(_table(r, "customers"), "id", customer_ids), ["id"], _NEWEST, ["name", "email"]).select("id", F.struct("name", "email").alias(side))
        for r, side in ((earlier, "was"), (rows, "is"))
    ]
    renamed = seen[0].join(seen[1], "id", "full_outer").where(~F.col("was").eqNullSafe(F.col("is"))).select("id")
    by_customer = _among(_table(rows, "orders"), "customer_id", renamed).select("id")
    return _table(new, "orders").select("id").union(by_item).union(by_customer).distinct().toDF("order_id").where("order_id is not null")


def order_rows(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """The table's rows for the given ``order_id``s; ``is_current`` is false for orders that are gone."""
    current = current_state(_among(_table(rows, "orders"), "id", orders), ["id"], _NEWEST, ORDER_FIELDS)
    # Items that left an order count by where they are now, so their later changes are needed too.
    all_items = _table(rows, "order_items")
    item_ids = _among(all_items, "order_id", orders).select("id").distinct()
    items = current_state(_among(all_items, "id", item_ids), ["id"], _NEWEST, ["order_id", "quantity", "price"])
    totals = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("quantity") * F.col("price")).cast("decimal(38,2)").alias("items_total"),
    )
    customer_ids = current.select("customer_id").distinct()
    customers = current_state(_among(_table(rows, "customers"), "id", customer_ids), ["id"], _NEWEST, ["name", "email"])
    customers = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"), F.col("email").alias("customer_email"))
    found = current.select(F.col("id").alias("order_id"), *ORDER_FIELDS, F.lit(True).alias("found")).join(customers, "customer_id", "left")
    joined = orders.join(found, "order_id", "left").join(totals, "order_id", "left")
    return joined.select(
        "order_id",
        *ORDER_FIELDS,
        "customer_name",
        "customer_email",
        *(F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in (("item_count", "bigint"), ("units", "bigint"), ("items_total", "decimal(38,2)"))),
        F.col("found").isNotNull().alias("is_current"),
    )


def update_orders(spark: SparkSession, records: DataFrame, batch_id: int, root: str) -> None:
    """Take one micro-batch of topic records into the table below ``root``."""
    unparsed = parse_once(records).where(F.col("event").isNull()).drop("event")
    write_partial(unparsed, batch_id, f"{root}/quarantine")
    write_partial(changed_rows(records), batch_id, f"{root}/changes")
    rows = read_partials(spark, f"{root}/changes")
    new = read_partials(spark, f"{root}/changes", first=batch_id)
    earlier = read_partials(spark, f"{root}/changes", last=batch_id - 1)
    orders = affected_orders(rows, rows.limit(0) if earlier is None else earlier, new)
    write_partial(order_rows(rows, orders).withColumn("batch", F.lit(batch_id)), batch_id, f"{root}/orders")


def read_orders(spark: SparkSession, root: str) -> DataFrame | None:
    """The current order table, or nothing before the first batch."""
    versions = read_partials(spark, f"{root}/orders")
    if versions is None:
        return None
    return latest_per_key(versions, ["order_id"], ("batch",)).where("is_current").drop("is_current", "batch")
