"""Typed row images: JSON images cast to each table's Spark schema.

Images carry decimals as strings and source timestamps as epoch
microseconds.  An absent field and an explicit JSON null both give null, and
a decimal string that does not fit the column gives null rather than an
error, so images from before and after a column was added read into one
shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.codec import micros_to_ntz, text_to_decimal
from tidelog.functions.json import node


def _long(img: Column, key: str) -> Column:
    return F.try_variant_get(img, f"$.{key}", "bigint")


def _int(img: Column, key: str) -> Column:
    return F.try_variant_get(img, f"$.{key}", "int")


def _text(img: Column, key: str) -> Column:
    return F.try_variant_get(img, f"$.{key}", "string")


def _micros(img: Column, key: str) -> Column:
    return micros_to_ntz(_long(img, key))


def _money(img: Column, key: str) -> Column:
    return text_to_decimal(_text(img, key), 10, 2)


def order_image(img: Column) -> list[Column]:
    """id, customer_id, order_date, total_amount, status, coupon_code of an orders image."""
    return [
        _long(img, "id").alias("id"),
        _long(img, "customer_id").alias("customer_id"),
        _micros(img, "order_date").alias("order_date"),
        _money(img, "total_amount").alias("total_amount"),
        _text(img, "status").alias("status"),
        _text(img, "coupon_code").alias("coupon_code"),
    ]


def customer_image(img: Column) -> list[Column]:
    """id, name, email, created_at, updated_at of a customers image; text kept exactly."""
    return [
        _long(img, "id").alias("id"),
        _text(img, "name").alias("name"),
        _text(img, "email").alias("email"),
        _micros(img, "created_at").alias("created_at"),
        _micros(img, "updated_at").alias("updated_at"),
    ]


def order_item_image(img: Column) -> list[Column]:
    """id, order_id, product_name, quantity, price of an order_items image."""
    return [
        _long(img, "id").alias("id"),
        _long(img, "order_id").alias("order_id"),
        _text(img, "product_name").alias("product_name"),
        _int(img, "quantity").alias("quantity"),
        _money(img, "price").alias("price"),
    ]


def has_field(img: Column, key: str) -> Column:
    """True when the image object holds ``key``, even with a null value."""
    return F.coalesce(node(img, f"$.{key}").isNotNull(), F.lit(False))


def is_object(img: Column) -> Column:
    return F.coalesce(F.schema_of_variant(img).startswith("OBJECT"), F.lit(False))


def learned_images(rows: DataFrame, image: str) -> DataFrame:
    """Replace the Variant column ``image`` by one typed column per field that any of its objects has.

    The types are read from the data: what all values of a field fit into.  A
    field that is always JSON null is text.  Objects without a field have null
    there, so rows from before and after a change of columns share one shape.
    """
    shape = rows.agg(F.schema_of_variant_agg(image).alias("shape")).first().shape
    others = [c for c in rows.columns if c != image]
    if not (shape or "").startswith("OBJECT<"):
        return rows.select(*others)
    typed = F.try_variant_get(image, "$", shape.replace("OBJECT<", "STRUCT<").replace("VOID", "STRING"))
    return rows.select(*others, typed.alias(image)).select(*others, f"{image}.*")
