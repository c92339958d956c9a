"""DuckDB statements of the item-level marts, which the tests compare with the Spark results."""

_STATUS = r"lower(regexp_replace(coalesce(order_status, ''), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'))"
_TIME = r"CASE WHEN regexp_full_match({0}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_cast({0} AS TIMESTAMP) END"
_CENTS = "coalesce(try_cast(CASE WHEN NOT isnan({0}) THEN {0} END AS DECIMAL(18,2)), 0)::DECIMAL(18,2)"

_ITEMS = f"""
items AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, {_TIME.format('shipping_limit_date')} AS shipping_limit_date,
                 {_CENTS.format('price')} AS price, {_CENTS.format('freight_value')} AS freight_value FROM raw_order_items),
orders AS (SELECT DISTINCT order_id, customer_id, {_STATUS} AS order_status, {_TIME.format('order_purchase_timestamp')} AS bought,
                  {_TIME.format('order_delivered_customer_date')} AS delivered, {_TIME.format('order_estimated_delivery_date')} AS estimated
           FROM raw_orders)"""

ORDER_ITEM_DETAIL_SQL = f"""
WITH {_ITEMS},
buyers AS (SELECT DISTINCT customer_id, customer_unique_id, customer_state FROM raw_customers),
products AS (SELECT DISTINCT product_id, coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS category
             FROM raw_products p LEFT JOIN raw_category_translation t USING (product_category_name)),
sellers AS (SELECT DISTINCT seller_id, seller_city, seller_state FROM raw_sellers)
SELECT order_id, order_item_id, product_id, coalesce(category, 'unknown') AS category, seller_id, seller_city, seller_state,
       customer_unique_id, customer_state, order_status,
       coalesce((order_status NOT IN ('canceled', 'unavailable'))::INT, 0) AS is_valid_order,
       strftime(bought, '%Y-%m-%d') AS purchase_date, shipping_limit_date, price, freight_value,
       TIMESTAMP '2024-01-01 00:00:00' AS dwd_loaded_at, '2024-01-01' AS dt
FROM items LEFT JOIN orders USING (order_id) LEFT JOIN buyers USING (customer_id)
LEFT JOIN products USING (product_id) LEFT JOIN sellers USING (seller_id)"""

SELLER_PERFORMANCE_SQL = f"""
WITH {_ITEMS},
valid AS (SELECT order_id, (delivered IS NOT NULL)::INT AS is_delivered,
                 coalesce(floor(epoch(delivered - estimated) / 86400) > 0, false)::INT AS is_late
          FROM orders WHERE order_status NOT IN ('canceled', 'unavailable')),
reviews AS (SELECT DISTINCT * FROM raw_order_reviews),
scores AS (SELECT order_id, floor(sum(review_score) * 100 / count(review_score) + 0.5) / 100 AS score FROM reviews
           GROUP BY order_id HAVING count(review_score) > 0),
kept AS (SELECT items.* FROM items SEMI JOIN valid USING (order_id)),
sales AS (SELECT seller_id, count(*) AS item_count, count(DISTINCT product_id) AS product_count, sum(price) AS product_revenue,
                 sum(freight_value) AS freight_revenue FROM kept GROUP BY seller_id),
served AS (SELECT seller_id, count(*) AS order_count, sum(is_delivered) AS delivered, sum(is_late) AS late, avg(score) AS score
           FROM (SELECT DISTINCT seller_id, order_id FROM kept) JOIN valid USING (order_id) LEFT JOIN scores USING (order_id)
           GROUP BY seller_id),
known AS (SELECT DISTINCT seller_id, seller_state FROM raw_sellers)
SELECT row_number() OVER (ORDER BY coalesce(product_revenue, 0) DESC, seller_id)::INT AS revenue_rank, seller_id, seller_state,
       coalesce(order_count, 0) AS order_count, coalesce(item_count, 0) AS item_count, coalesce(product_count, 0) AS product_count,
       coalesce(product_revenue, 0)::DECIMAL(18,2) AS product_revenue, coalesce(freight_revenue, 0)::DECIMAL(18,2) AS freight_revenue,
       coalesce(delivered, 0)::BIGINT AS delivered_order_count,
       CASE WHEN delivered > 0 THEN floor(late * 10000.0 / delivered + 0.5) / 10000 END AS late_delivery_rate,
       floor(score * 10000 + 0.5 + 1e-7) / 10000 AS average_review_score,
       TIMESTAMP '2024-01-01 00:00:00' AS dws_loaded_at, '2024-01-01' AS dt
FROM known FULL JOIN sales USING (seller_id) LEFT JOIN served USING (seller_id)"""

_REFERENCES = [
    ("raw_orders", "customer_id", "raw_customers", "customer_id"), ("raw_order_items", "order_id", "raw_orders", "order_id"),
    ("raw_order_payments", "order_id", "raw_orders", "order_id"), ("raw_order_reviews", "order_id", "raw_orders", "order_id"),
    ("raw_order_items", "product_id", "raw_products", "product_id"), ("raw_order_items", "seller_id", "raw_sellers", "seller_id"),
    ("raw_products", "product_category_name", "raw_category_translation", "product_category_name"),
    ("raw_customers", "customer_zip_code_prefix", "raw_geolocation", "geolocation_zip_code_prefix"),
    ("raw_sellers", "seller_zip_code_prefix", "raw_geolocation", "geolocation_zip_code_prefix")]

REFERENTIAL_INTEGRITY_SQL = "\nUNION ALL\n".join(f"""
SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, count(*) AS row_count,
       count(*) FILTER (WHERE orphan) AS orphan_rows, count(DISTINCT {column}) FILTER (WHERE orphan) AS orphan_values,
       CASE WHEN count(*) FILTER (WHERE orphan) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT {column}, {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL) AS orphan
      FROM {child})""" for child, column, parent, key in _REFERENCES)
