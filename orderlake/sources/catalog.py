"""Publishing written layers to the session catalog.

One namespace per layer; landed and mart tables are registered as
external Parquet tables over their folders (partitions recovered from the
``dt`` folders), staging as persistent views over one landed snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.functions.expressions import TS_PATTERN, WHITESPACE_CLASS


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")


def register_table(spark: SparkSession, namespace: str, name: str, path: str,
                   partitioned: bool = True) -> None:
    """(Re)register an external Parquet table over ``path``.

    A managed table of the same name holds its own data, which dropping it
    would delete; it is left alone and the call fails.
    """
    ensure_namespace(spark, namespace)
    full = f"{namespace}.{name}"
    if spark.catalog.tableExists(full) and spark.catalog.getTable(full).tableType == "MANAGED":
        raise ValueError(f"{full} is a managed table; publishing would delete its data")
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.catalog.createTable(f"{namespace}.{name}", path=path, source="parquet")
    if partitioned:
        spark.sql(f"ALTER TABLE {namespace}.{name} RECOVER PARTITIONS")


def register_view(spark: SparkSession, namespace: str, name: str, view_sql: str) -> None:
    """A persistent view in ``namespace`` defined by SQL over registered tables."""
    ensure_namespace(spark, namespace)
    spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {view_sql}")


def published_objects(spark: SparkSession, namespaces: list[str]) -> DataFrame:
    """What the catalog holds in the given namespaces: (namespace, object_name, kind)."""
    found = [(ns, t.name, "view" if t.tableType == "VIEW" else "table")
             for ns in namespaces for t in spark.catalog.listTables(ns) if not t.isTemporary]
    return spark.createDataFrame(found, "namespace string, object_name string, kind string")


def _sql_str(pattern: str) -> str:
    return pattern.replace("\\", "\\\\")


def _ts(col: str) -> str:
    return (f"CASE WHEN {col} RLIKE '{_sql_str(TS_PATTERN)}' "
            f"THEN try_cast({col} AS TIMESTAMP_NTZ) END AS {col}")


def _cents(col: str) -> str:
    return f"coalesce(try_cast({col} AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS {col}"


def staging_view_sql(ods_ns: str, dt: str) -> dict[str, str]:
    """SQL of the eight staging views over the landed snapshot ``dt``.

    The same projections as ``orderlake.operators.staging``, written as SQL
    so the catalog can keep them as views.
    """
    ws = _sql_str(WHITESPACE_CLASS)
    snap = f"WHERE dt = '{dt}'"
    sizes = ", ".join(f"try_cast(try_cast({c} AS DECIMAL(20,0)) AS INT) AS {c}" for c in (
        "product_name_lenght", "product_description_lenght", "product_photos_qty",
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"))
    return {
        "stg_orders": (
            "SELECT order_id, customer_id, lower(regexp_replace(coalesce(order_status, ''), "
            f"'^[{ws}]+|[{ws}]+$', '')) AS order_status, "
            + ", ".join(_ts(c) for c in ("order_purchase_timestamp", "order_approved_at",
                                         "order_delivered_carrier_date",
                                         "order_delivered_customer_date",
                                         "order_estimated_delivery_date"))
            + f" FROM {ods_ns}.ods_orders {snap}"),
        "stg_order_items": (
            "SELECT order_id, order_item_id, product_id, seller_id, "
            f"{_ts('shipping_limit_date')}, {_cents('price')}, {_cents('freight_value')} "
            f"FROM {ods_ns}.ods_order_items {snap}"),
        "stg_order_payments": (
            "SELECT order_id, payment_sequential, payment_type, "
            "CAST(coalesce(payment_installments, 0) AS INT) AS payment_installments, "
            f"{_cents('payment_value')} FROM {ods_ns}.ods_order_payments {snap}"),
        "stg_order_reviews": (
            "SELECT review_id, order_id, CAST(review_score AS INT) AS review_score, "
            "review_comment_title, review_comment_message, "
            f"{_ts('review_creation_date')}, {_ts('review_answer_timestamp')} "
            f"FROM {ods_ns}.ods_order_reviews {snap}"),
        "stg_products": (f"SELECT product_id, product_category_name, {sizes} "
                         f"FROM {ods_ns}.ods_products {snap}"),
        "stg_customers": ("SELECT customer_id, customer_unique_id, customer_zip_code_prefix, "
                          f"customer_city, customer_state FROM {ods_ns}.ods_customers {snap}"),
        "stg_sellers": ("SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state "
                        f"FROM {ods_ns}.ods_sellers {snap}"),
        "stg_product_category_translation": (
            "SELECT product_category_name, product_category_name_english "
            f"FROM {ods_ns}.ods_product_category_translation {snap}"),
    }
