"""DuckDB SQL stating what the warehouse queries return.

These are independent statements of the same results, written for DuckDB
over the raw feeds registered as views under their table names.  The test
suite runs each one next to the Spark job and compares the rows.  Rounding
is done on scaled integers (half up, away from zero) so that no floating
point step can disagree with Spark's decimal rounding.
"""

from __future__ import annotations

from orderlake.functions.expressions import WHITESPACE_CLASS
from orderlake.schemas import DEFAULT_RUN_TS, FEEDS

RUN_TS = DEFAULT_RUN_TS.strftime("%Y-%m-%d %H:%M:%S")
RUN_DT = DEFAULT_RUN_TS.strftime("%Y-%m-%d")
_WS = WHITESPACE_CLASS


def _ts(c: str) -> str:
    return (rf"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') "
            f"THEN TRY_CAST({c} AS TIMESTAMP) END")


def _cents(c: str) -> str:
    return f"COALESCE(TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2)))"


def _status(c: str) -> str:
    return f"lower(regexp_replace(coalesce({c}, ''), '^[{_WS}]+|[{_WS}]+$', '', 'g'))"


def _has_text(c: str) -> str:
    return f"coalesce(regexp_matches({c}, '[^{_WS}]'), false)"


def _hu(a: str, b: str, places: int, zero: str = "0.0") -> str:
    """a / b rounded half up (away from zero) to ``places``; ``zero`` when b = 0."""
    ai = f"CAST(({a}) * 1000000 AS HUGEINT)"
    bi = f"CAST(({b}) * 1000000 AS HUGEINT)"
    scale = 10 ** places
    q = (f"sign({ai}) * sign({bi}) * ((2 * abs({ai}) * {scale} + abs({bi})) "
         f"// (2 * abs({bi})))")
    return (f"(CASE WHEN ({b}) IS NULL OR ({a}) IS NULL THEN NULL WHEN ({b}) = 0 THEN {zero} "
            f"ELSE CAST({q} AS DOUBLE) / {scale}.0 END)")


def _days(a: str, b: str) -> str:
    return f"CAST(floor(date_diff('second', {a}, {b}) / 86400) AS INTEGER)"


def _cal_days(a: str, b: str) -> str:
    return f"CAST(date_diff('day', CAST({a} AS DATE), CAST({b} AS DATE)) AS INTEGER)"


def _round2(a: str, places: int = 2) -> str:
    return _hu(a, "1", places)


_TIMES = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
          "order_delivered_customer_date", "order_estimated_delivery_date")

STAGED_ORDERS_SQL = (
    f"SELECT order_id, customer_id, {_status('order_status')} AS order_status, "
    + ", ".join(f"{_ts(c)} AS {c}" for c in _TIMES) + " FROM raw_orders")

STAGED_ORDER_ITEMS_SQL = (
    "SELECT order_id, order_item_id, product_id, seller_id, "
    f"{_ts('shipping_limit_date')} AS shipping_limit_date, {_cents('price')} AS price, "
    f"{_cents('freight_value')} AS freight_value FROM raw_order_items")

STAGED_ORDER_PAYMENTS_SQL = (
    "SELECT order_id, payment_sequential, payment_type, "
    "CAST(coalesce(payment_installments, 0) AS INTEGER) AS payment_installments, "
    f"{_cents('payment_value')} AS payment_value FROM raw_order_payments")

STAGED_ORDER_REVIEWS_SQL = (
    "SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, "
    f"{_ts('review_creation_date')} AS review_creation_date, "
    f"{_ts('review_answer_timestamp')} AS review_answer_timestamp FROM raw_order_reviews")

STAGED_PRODUCTS_SQL = (
    "SELECT product_id, product_category_name, " + ", ".join(
        f"TRY_CAST(CASE WHEN isnan({c}) THEN NULL ELSE round({c}) END AS INTEGER) AS {c}"
        for c in ("product_name_lenght", "product_description_lenght", "product_photos_qty",
                  "product_weight_g", "product_length_cm", "product_height_cm",
                  "product_width_cm")) + " FROM raw_products")

_ITEM_ROLLUP = (
    "SELECT order_id, count(*) AS order_item_count, count(DISTINCT product_id) AS product_count, "
    "count(DISTINCT seller_id) AS seller_count, "
    f"CAST(sum({_cents('price')}) AS DECIMAL(18,2)) AS total_product_amount, "
    f"CAST(sum({_cents('freight_value')}) AS DECIMAL(18,2)) AS total_freight_amount "
    "FROM (SELECT DISTINCT * FROM raw_order_items) GROUP BY order_id")

_PAY_PER_TYPE = (
    f"SELECT order_id, payment_type, sum({_cents('payment_value')}) AS amt, "
    "max(coalesce(payment_installments, 0)) AS inst "
    "FROM (SELECT DISTINCT * FROM raw_order_payments) GROUP BY order_id, payment_type")

_PAY_ROLLUP = (
    "SELECT order_id, CAST(sum(amt) AS DECIMAL(18,2)) AS total_payment_amount, "
    "count(payment_type) AS payment_type_count, "
    "coalesce(first(payment_type ORDER BY amt DESC, payment_type ASC) "
    "FILTER (WHERE payment_type IS NOT NULL), 'unknown') AS main_payment_type, "
    "CAST(max(inst) AS INTEGER) AS max_payment_installments "
    f"FROM ({_PAY_PER_TYPE}) GROUP BY order_id")

_REVIEW_ROLLUP = (
    "SELECT order_id, "
    f"{_hu('sum(review_score)', 'count(review_score)', 2, 'NULL')} AS average_review_score, "
    "count(review_id) AS review_count, "
    f"CAST(max(CASE WHEN {_has_text('review_comment_title')} OR "
    f"{_has_text('review_comment_message')} THEN 1 ELSE 0 END) AS INTEGER) AS has_review_comment "
    "FROM (SELECT DISTINCT * FROM raw_order_reviews) GROUP BY order_id")


def _order_lines(days) -> str:
    staged = STAGED_ORDERS_SQL.replace("FROM raw_orders", "FROM (SELECT DISTINCT * FROM raw_orders)")
    p, d, e = "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"
    return (f"SELECT *, strftime({p}, '%Y-%m-%d') AS purchase_date, "
            f"strftime({p}, '%Y-%m') AS purchase_month, {days(p, d)} AS delivery_days, "
            f"{days(p, e)} AS estimated_delivery_days, {days(e, d)} AS delivery_delay_days, "
            f"CASE WHEN {d} IS NOT NULL THEN 1 ELSE 0 END AS is_delivered, "
            f"CASE WHEN {days(e, d)} > 0 THEN 1 ELSE 0 END AS is_late_delivery FROM ({staged})")


_DELIVERY_COLS = ("order_id, delivery_days, estimated_delivery_days, delivery_delay_days, "
                  "is_delivered, is_late_delivery")
ORDER_DELIVERY_METRICS_SQL = f"SELECT {_DELIVERY_COLS} FROM ({_order_lines(_days)})"
DELIVERY_METRICS_CALENDAR_SQL = f"SELECT {_DELIVERY_COLS} FROM ({_order_lines(_cal_days)})"

ORDER_DETAIL_BODY = f"""
SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
  o.order_status, o.order_purchase_timestamp, o.purchase_date, o.purchase_month,
  o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
  o.order_estimated_delivery_date,
  coalesce(i.order_item_count, 0) AS order_item_count, coalesce(i.product_count, 0) AS product_count,
  coalesce(i.seller_count, 0) AS seller_count,
  coalesce(i.total_product_amount, 0)::DECIMAL(18,2) AS total_product_amount,
  coalesce(i.total_freight_amount, 0)::DECIMAL(18,2) AS total_freight_amount,
  coalesce(p.total_payment_amount, 0)::DECIMAL(18,2) AS total_payment_amount,
  coalesce(p.payment_type_count, 0) AS payment_type_count,
  coalesce(p.main_payment_type, 'unknown') AS main_payment_type,
  coalesce(p.max_payment_installments, 0) AS max_payment_installments,
  r.average_review_score, coalesce(r.review_count, 0) AS review_count,
  coalesce(r.has_review_comment, 0) AS has_review_comment,
  o.delivery_days, o.estimated_delivery_days, o.delivery_delay_days, o.is_delivered,
  o.is_late_delivery, TIMESTAMP '{RUN_TS}' AS dwd_loaded_at, '{RUN_DT}' AS dt
FROM ({_order_lines(_days)}) o
LEFT JOIN (SELECT DISTINCT customer_id, customer_unique_id, customer_city, customer_state
           FROM raw_customers) c ON o.customer_id = c.customer_id
LEFT JOIN ({_ITEM_ROLLUP}) i ON o.order_id = i.order_id
LEFT JOIN ({_PAY_ROLLUP}) p ON o.order_id = p.order_id
LEFT JOIN ({_REVIEW_ROLLUP}) r ON o.order_id = r.order_id
"""

DAILY_SUMMARY_BODY = f"""
SELECT purchase_date, order_count, valid_order_count, paid_order_count, unique_customer_count,
  delivered_order_count, late_delivery_order_count,
  {_hu('delivered_order_count', 'order_count', 4)} AS delivery_rate,
  {_hu('late_delivery_order_count', 'delivered_order_count', 4)} AS late_delivery_rate,
  review_order_count, review_comment_order_count,
  {_hu('review_order_count', 'order_count', 4)} AS review_rate,
  {_hu('review_comment_order_count', 'review_order_count', 4)} AS review_comment_rate,
  total_payment_amount, total_product_amount, total_freight_amount,
  {_hu('total_payment_amount', 'order_count', 4)} AS aov,
  {_hu('total_product_amount', 'order_count', 4)} AS avg_product_amount_per_order,
  {_hu('total_freight_amount', 'order_count', 4)} AS avg_freight_amount_per_order,
  {_hu('score_sum', 'score_n', 4, 'NULL')} AS average_review_score,
  TIMESTAMP '{RUN_TS}' AS dws_loaded_at, '{RUN_DT}' AS dt
FROM (
  SELECT purchase_date, count(order_id) AS order_count,
    sum(CASE WHEN order_status IN ('canceled', 'unavailable') THEN 0 ELSE 1 END) AS valid_order_count,
    sum(CASE WHEN total_payment_amount > 0 THEN 1 ELSE 0 END) AS paid_order_count,
    count(DISTINCT customer_unique_id) AS unique_customer_count,
    sum(is_delivered) AS delivered_order_count, sum(is_late_delivery) AS late_delivery_order_count,
    sum(CASE WHEN review_count > 0 THEN 1 ELSE 0 END) AS review_order_count,
    sum(has_review_comment) AS review_comment_order_count,
    sum(total_payment_amount)::DECIMAL(18,2) AS total_payment_amount,
    sum(total_product_amount)::DECIMAL(18,2) AS total_product_amount,
    sum(total_freight_amount)::DECIMAL(18,2) AS total_freight_amount,
    sum(CAST(average_review_score AS DECIMAL(24,6))) AS score_sum,
    count(average_review_score) AS score_n
  FROM dwd WHERE purchase_date IS NOT NULL GROUP BY purchase_date)
"""

_W = "OVER (ORDER BY stat_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
_RUN = "OVER (ORDER BY stat_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_PREV = "OVER (ORDER BY stat_date)"


def _growth(v: str) -> str:
    prev = f"lag({v}) {_PREV}"
    return (f"CASE WHEN {prev} IS NULL OR {prev} = 0 THEN 0.0 "
            f"ELSE {_hu(f'{v} - {prev}', prev, 4)} END")


DAILY_OVERVIEW_BODY = f"""
SELECT stat_date, substr(stat_date, 1, 7) AS stat_month, orders AS daily_order_count,
  valid AS daily_valid_order_count, paid AS daily_paid_order_count,
  customers AS daily_unique_customer_count, CAST(gmv AS DOUBLE) AS daily_gmv,
  CAST(product AS DOUBLE) AS daily_product_amount, CAST(freight AS DOUBLE) AS daily_freight_amount,
  aov AS daily_aov, delivery_rate AS daily_delivery_rate,
  late_delivery_rate AS daily_late_delivery_rate, review_rate AS daily_review_rate,
  review_comment_rate AS daily_review_comment_rate,
  average_review_score AS daily_average_review_score,
  {_hu('valid', 'orders', 4)} AS valid_order_rate, {_hu('paid', 'orders', 4)} AS paid_order_rate,
  {_hu(f'sum(gmv) {_W}', f'count(*) {_W}', 4)} AS gmv_7d_moving_avg,
  {_hu(f'sum(orders) {_W}', f'count(*) {_W}', 4)} AS order_count_7d_moving_avg,
  {_hu(f'sum(CAST(aov AS DECIMAL(24,6))) {_W}', f'count(*) {_W}', 4)} AS aov_7d_moving_avg,
  CAST(sum(gmv) {_RUN} AS DOUBLE) AS cumulative_gmv,
  CAST(sum(orders) {_RUN} AS BIGINT) AS cumulative_order_count,
  CAST(sum(customers) {_RUN} AS BIGINT) AS cumulative_customer_count,
  CAST(coalesce(gmv - lag(gmv) {_PREV}, 0) AS DOUBLE) AS gmv_day_over_day_change,
  CAST(coalesce(orders - lag(orders) {_PREV}, 0) AS BIGINT) AS order_count_day_over_day_change,
  {_growth('gmv')} AS gmv_day_over_day_rate,
  {_growth('orders')} AS order_count_day_over_day_rate,
  TIMESTAMP '{RUN_TS}' AS ads_loaded_at, '{RUN_DT}' AS dt
FROM (SELECT purchase_date AS stat_date, coalesce(order_count, 0) AS orders,
        coalesce(valid_order_count, 0) AS valid, coalesce(paid_order_count, 0) AS paid,
        coalesce(unique_customer_count, 0) AS customers,
        coalesce(total_payment_amount, 0) AS gmv, coalesce(total_product_amount, 0) AS product,
        coalesce(total_freight_amount, 0) AS freight, coalesce(aov, 0) AS aov,
        coalesce(delivery_rate, 0) AS delivery_rate,
        coalesce(late_delivery_rate, 0) AS late_delivery_rate,
        coalesce(review_rate, 0) AS review_rate,
        coalesce(review_comment_rate, 0) AS review_comment_rate,
        coalesce(average_review_score, 0) AS average_review_score FROM dws)
"""

CORE_CTES = (f"WITH dwd AS ({ORDER_DETAIL_BODY}), dws AS ({DAILY_SUMMARY_BODY}), "
             f"ads AS ({DAILY_OVERVIEW_BODY})")

ORDER_DETAIL_SQL = f"{CORE_CTES} SELECT * FROM dwd"
DAILY_SUMMARY_SQL = f"{CORE_CTES} SELECT * FROM dws"
DAILY_OVERVIEW_SQL = f"{CORE_CTES} SELECT * FROM ads"

ORDER_DETAIL_REPORT_SQL = f"""{CORE_CTES}
SELECT 'dwd_order_detail' AS table_name, count(*) AS row_count,
  count(DISTINCT order_id) AS unique_order_count,
  count(DISTINCT customer_unique_id) AS unique_customer_count,
  sum(total_payment_amount)::DECIMAL(18,2) AS total_payment_amount,
  sum(total_product_amount)::DECIMAL(18,2) AS total_product_amount,
  sum(is_delivered) AS delivered_order_count, sum(is_late_delivery) AS late_delivery_order_count,
  {_hu('sum(CAST(average_review_score AS DECIMAL(24,6)))', 'count(average_review_score)', 2, 'NULL')}
    AS average_review_score
FROM dwd"""

DAILY_SUMMARY_REPORT_SQL = f"""{CORE_CTES}
SELECT 'dws_daily_order_summary' AS table_name, count(*) AS row_count,
  min(purchase_date) AS start_date, max(purchase_date) AS end_date,
  sum(order_count) AS total_order_count, sum(valid_order_count) AS total_valid_order_count,
  sum(total_payment_amount)::DECIMAL(18,2) AS total_payment_amount,
  {_hu('coalesce(sum(total_payment_amount), 0)', 'coalesce(sum(order_count), 0)', 4)} AS overall_aov,
  {_hu('coalesce(sum(delivered_order_count), 0)', 'coalesce(sum(order_count), 0)', 4)}
    AS overall_delivery_rate,
  {_hu('coalesce(sum(late_delivery_order_count), 0)', 'coalesce(sum(delivered_order_count), 0)', 4)}
    AS overall_late_delivery_rate
FROM dws"""

_GMV_DEC = "CAST(daily_gmv AS DECIMAL(24,6))"

DAILY_OVERVIEW_REPORT_SQL = f"""{CORE_CTES}
SELECT 'ads_daily_business_overview' AS table_name, count(*) AS row_count,
  min(stat_date) AS start_date, max(stat_date) AS end_date,
  sum(daily_order_count) AS total_order_count, {_round2(f'sum({_GMV_DEC})')} AS total_gmv,
  {_hu(f'sum({_GMV_DEC})', 'count(*)', 4, 'NULL')} AS average_daily_gmv,
  {_hu('sum(daily_order_count)', 'count(*)', 4, 'NULL')} AS average_daily_order_count,
  {_hu(f'coalesce(sum({_GMV_DEC}), 0)', 'coalesce(sum(daily_order_count), 0)', 4)} AS overall_aov,
  max(stat_date) AS latest_stat_date, arg_max(daily_gmv, stat_date) AS latest_daily_gmv,
  arg_max(daily_order_count, stat_date) AS latest_daily_order_count
FROM ads"""

KPI_TOTALS_SQL = f"""{CORE_CTES}
SELECT {_round2(f'sum({_GMV_DEC})')} AS total_gmv, sum(daily_order_count) AS total_orders FROM ads"""

MONTHLY_SUMMARY_SQL = f"""{CORE_CTES}
SELECT stat_month, {_round2(f'sum({_GMV_DEC})')} AS monthly_gmv,
  sum(daily_order_count) AS monthly_orders,
  {_hu(f'sum({_GMV_DEC})', 'sum(daily_order_count)', 4, 'NULL')} AS monthly_aov
FROM ads GROUP BY stat_month ORDER BY stat_month"""

LATEST_DAY_KPIS_SQL = f"""{CORE_CTES}
SELECT stat_date, daily_gmv AS latest_daily_gmv, daily_order_count AS latest_daily_order_count,
  daily_aov AS latest_daily_aov, daily_delivery_rate AS latest_daily_delivery_rate
FROM ads ORDER BY stat_date DESC LIMIT 1"""

DAILY_TREND_SERIES_SQL = f"""{CORE_CTES}
SELECT stat_date, daily_gmv, daily_order_count, daily_aov, gmv_7d_moving_avg, cumulative_gmv,
  daily_delivery_rate FROM ads ORDER BY stat_date"""

CHART_RATE_SERIES_SQL = f"""{CORE_CTES}
SELECT stat_date, coalesce(daily_delivery_rate, 0) * 100 AS daily_delivery_rate_pct,
  coalesce(daily_late_delivery_rate, 0) * 100 AS daily_late_delivery_rate_pct,
  coalesce(daily_review_rate, 0) * 100 AS daily_review_rate_pct,
  coalesce(gmv_day_over_day_rate, 0) * 100 AS gmv_day_over_day_rate_pct,
  coalesce(order_count_day_over_day_rate, 0) * 100 AS order_count_day_over_day_rate_pct
FROM ads ORDER BY stat_date"""

DAILY_GMV_GROWTH_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, stat_date FROM (
             SELECT order_id, strftime({_ts('order_purchase_timestamp')}, '%Y-%m-%d') AS stat_date
             FROM raw_orders)
           WHERE stat_date IS NOT NULL),
p AS (SELECT order_id, sum({_cents('payment_value')}) AS paid
      FROM (SELECT DISTINCT * FROM raw_order_payments) GROUP BY order_id),
d AS (SELECT stat_date, count(o.order_id) AS order_count,
        coalesce(sum(paid), 0)::DECIMAL(18,2) AS gmv
      FROM o LEFT JOIN p ON o.order_id = p.order_id GROUP BY stat_date)
SELECT stat_date, order_count, CAST(gmv AS DOUBLE) AS daily_gmv,
  {_hu(f'sum(gmv) {_W}', f'count(*) {_W}', 4)} AS gmv_7d_moving_avg,
  {_growth('gmv')} AS gmv_day_over_day_rate
FROM d"""

ITEM_ROLLUP_SQL = _ITEM_ROLLUP
PAYMENT_ROLLUP_SQL = (f"SELECT order_id, total_payment_amount, payment_type_count, "
                      f"max_payment_installments FROM ({_PAY_ROLLUP})")
MAIN_PAYMENT_TYPE_SQL = f"SELECT order_id, main_payment_type FROM ({_PAY_ROLLUP})"
PAYMENT_BY_TYPE_SQL = (
    f"SELECT order_id, payment_type, sum({_cents('payment_value')})::DECIMAL(18,2) AS payment_amount, "
    "count(*) AS payment_count FROM (SELECT DISTINCT * FROM raw_order_payments) "
    "WHERE payment_type IS NOT NULL GROUP BY order_id, payment_type")
REVIEW_ROLLUP_SQL = _REVIEW_ROLLUP

_VALID_ITEMS = f"""
SELECT i.order_id, i.order_item_id, i.product_id,
  coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS category,
  {_cents('i.price')} AS price, {_cents('i.freight_value')} AS freight_value
FROM (SELECT DISTINCT * FROM raw_order_items) i
LEFT JOIN (SELECT DISTINCT product_id, product_category_name FROM raw_products) p
  ON i.product_id = p.product_id
LEFT JOIN (SELECT DISTINCT * FROM raw_category_translation) t
  ON p.product_category_name = t.product_category_name
WHERE i.order_id IN (SELECT order_id FROM raw_orders
                     WHERE {_status('order_status')} NOT IN ('canceled', 'unavailable'))"""

VALID_ORDER_ITEMS_BY_CATEGORY_SQL = _VALID_ITEMS

CATEGORY_RANK_BODY = f"""
SELECT revenue_rank, category, CAST(rev AS DOUBLE) AS product_revenue,
  {_hu('100 * rev', 'sum(rev) OVER ()', 2)} AS revenue_share_pct,
  {_hu('100 * sum(rev) OVER (ORDER BY revenue_rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)',
       'sum(rev) OVER ()', 2)} AS cumulative_revenue_share_pct,
  CAST(fr AS DOUBLE) AS freight_revenue, item_count, order_count, product_count,
  {_hu('rev', 'item_count', 2)} AS avg_item_price,
  TIMESTAMP '{RUN_TS}' AS ads_loaded_at, '{RUN_DT}' AS dt
FROM (SELECT *, CAST(row_number() OVER (ORDER BY rev DESC, category ASC) AS INTEGER) AS revenue_rank
      FROM (SELECT category, sum(price)::DECIMAL(18,2) AS rev, sum(freight_value)::DECIMAL(18,2) AS fr,
              count(*) AS item_count, count(DISTINCT order_id) AS order_count,
              count(DISTINCT product_id) AS product_count
            FROM ({_VALID_ITEMS}) GROUP BY category))"""

CATEGORY_RANK_SQL = f"WITH cat AS ({CATEGORY_RANK_BODY}) SELECT * FROM cat"

CATEGORY_REPORT_SQL = f"""WITH cat AS ({CATEGORY_RANK_BODY})
SELECT 'ads_product_category_rank' AS table_name, count(*) AS category_count,
  {_round2('sum(CAST(product_revenue AS DECIMAL(24,6)))')} AS total_product_revenue,
  arg_min(category, revenue_rank) AS top_category,
  arg_min(product_revenue, revenue_rank) AS top_category_revenue,
  arg_min(revenue_share_pct, revenue_rank) AS top_category_share_pct,
  count(*) FILTER (WHERE cumulative_revenue_share_pct <= 80) + 1 AS categories_for_80pct_revenue
FROM cat"""

TOP_CATEGORIES_BY_REVENUE_SQL = f"""WITH cat AS ({CATEGORY_RANK_BODY})
SELECT revenue_rank, category, product_revenue FROM cat WHERE revenue_rank <= 15 ORDER BY revenue_rank"""

PARETO_TOP_CATEGORIES_SQL = f"""WITH cat AS ({CATEGORY_RANK_BODY})
SELECT revenue_rank, category, product_revenue, cumulative_revenue_share_pct FROM cat
WHERE revenue_rank <= 20 ORDER BY revenue_rank"""

STATE_SUMMARY_BODY = f"""
SELECT gmv_rank, customer_state, CAST(g AS DOUBLE) AS gmv,
  {_hu('100 * g', 'sum(g) OVER ()', 2)} AS gmv_share_pct, order_count, customer_count,
  {_hu('g', 'order_count', 2)} AS aov, {_hu('delivered', 'order_count', 4)} AS delivery_rate,
  {_hu('late', 'delivered', 4, 'NULL')} AS late_delivery_rate,
  {_hu('days', 'days_n', 2, 'NULL')} AS avg_delivery_days,
  {_hu('score', 'score_n', 2, 'NULL')} AS avg_review_score,
  TIMESTAMP '{RUN_TS}' AS ads_loaded_at, '{RUN_DT}' AS dt
FROM (SELECT *, CAST(row_number() OVER (ORDER BY g DESC, customer_state ASC) AS INTEGER) AS gmv_rank
      FROM (SELECT customer_state, sum(total_payment_amount)::DECIMAL(18,2) AS g,
              count(order_id) AS order_count, count(DISTINCT customer_unique_id) AS customer_count,
              sum(is_delivered) AS delivered, sum(is_late_delivery) AS late,
              sum(delivery_days) AS days, count(delivery_days) AS days_n,
              sum(CAST(average_review_score AS DECIMAL(24,6))) AS score,
              count(average_review_score) AS score_n
            FROM dwd WHERE order_status NOT IN ('canceled', 'unavailable')
              AND customer_state IS NOT NULL GROUP BY customer_state))"""

STATE_SUMMARY_SQL = f"{CORE_CTES}, st AS ({STATE_SUMMARY_BODY}) SELECT * FROM st"

STATE_REPORT_SQL = f"""{CORE_CTES}, st AS ({STATE_SUMMARY_BODY})
SELECT 'ads_geo_state_summary' AS table_name, count(*) AS state_count,
  {_round2('sum(CAST(gmv AS DECIMAL(24,6)))')} AS total_gmv,
  arg_min(customer_state, gmv_rank) AS top_state,
  arg_min(gmv_share_pct, gmv_rank) AS top_state_gmv_share_pct,
  {_round2('sum(CAST(gmv_share_pct AS DECIMAL(24,6))) FILTER (WHERE gmv_rank <= 3)')}
    AS top3_states_gmv_share_pct,
  {_hu('sum(CAST(avg_delivery_days AS DECIMAL(24,6)))', 'count(avg_delivery_days)', 2, 'NULL')}
    AS national_avg_delivery_days
FROM st"""

TOP_STATES_BY_GMV_SQL = f"""{CORE_CTES}, st AS ({STATE_SUMMARY_BODY})
SELECT gmv_rank, customer_state, gmv, gmv_share_pct,
  {_round2('CAST(coalesce(late_delivery_rate, 0) AS DECIMAL(24,6)) * 100')} AS late_delivery_pct,
  avg_delivery_days FROM st WHERE gmv_rank <= 12 ORDER BY gmv_rank"""

TOP_STATES_BY_DELIVERY_DAYS_SQL = f"""{CORE_CTES}, st AS ({STATE_SUMMARY_BODY})
SELECT CAST(row_number() OVER (ORDER BY avg_delivery_days ASC NULLS LAST, gmv_rank ASC) AS INTEGER)
    AS chart_order, customer_state, avg_delivery_days, gmv_rank
FROM st WHERE gmv_rank <= 12 ORDER BY chart_order"""


def _rfm_sql(score) -> str:
    """Buyer RFM with a score expression over (rank column, n)."""
    return f"""{CORE_CTES},
kept AS (SELECT * FROM dwd WHERE order_status NOT IN ('canceled', 'unavailable')
           AND customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
snap AS (SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY AS s FROM kept),
base AS (SELECT customer_unique_id, {_days('max(order_purchase_timestamp)', '(SELECT s FROM snap)')}
           AS recency, count(order_id) AS frequency,
           sum(total_payment_amount)::DECIMAL(18,2) AS monetary
         FROM kept GROUP BY customer_unique_id),
ranked AS (SELECT *, count(*) OVER () AS n,
  row_number() OVER (ORDER BY recency DESC, customer_unique_id) AS rr,
  row_number() OVER (ORDER BY frequency ASC, customer_unique_id) AS fr,
  row_number() OVER (ORDER BY monetary ASC, customer_unique_id) AS mr FROM base),
scored AS (SELECT customer_unique_id, recency, frequency, monetary,
  CAST({score('rr')} AS INTEGER) AS r_score, CAST({score('fr')} AS INTEGER) AS f_score,
  CAST({score('mr')} AS INTEGER) AS m_score FROM ranked)
SELECT *, r_score + f_score + m_score AS rfm_score,
  CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_cell,
  CASE WHEN r_score >= 4 THEN CASE WHEN f_score <= 2 THEN 'Recent' WHEN f_score = 3 THEN 'Loyal'
                                   ELSE 'Champions' END
       WHEN r_score = 3 THEN CASE WHEN f_score <= 2 THEN 'Promising' ELSE 'Loyal' END
       WHEN r_score = 2 THEN CASE WHEN f_score <= 2 THEN 'Hibernating' ELSE 'At Risk' END
       ELSE CASE WHEN f_score <= 3 THEN 'Lost' ELSE 'Cant Lose' END END AS segment,
  TIMESTAMP '{RUN_TS}' AS ads_loaded_at, '{RUN_DT}' AS dt
FROM scored"""


def _quantile(r: str) -> str:
    return (f"CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * ({r} - 1) + (n - 1) - 1) // (n - 1)) END")


def _ntile(r: str) -> str:
    return f"ntile(5) OVER (ORDER BY {r})"


CUSTOMER_RFM_SQL = _rfm_sql(_quantile)
CUSTOMER_RFM_EQUAL_BUCKETS_SQL = _rfm_sql(_ntile)

SEGMENT_SUMMARY_SQL = f"""WITH rfm AS ({CUSTOMER_RFM_SQL})
SELECT segment, count(*) AS customer_count,
  {_hu('100 * count(*)', 'sum(count(*)) OVER ()', 2)} AS customer_pct,
  {_hu('sum(recency)', 'count(*)', 1)} AS avg_recency,
  {_hu('sum(frequency)', 'count(*)', 3)} AS avg_frequency,
  {_hu('sum(monetary)', 'count(*)', 2)} AS avg_monetary,
  {_round2('sum(monetary)')} AS total_monetary,
  {_hu('100 * sum(monetary)', 'sum(sum(monetary)) OVER ()', 2)} AS monetary_pct
FROM rfm GROUP BY segment"""

VALUES_OUTSIDE_DOMAIN_SQL = """
SELECT 'raw_orders' AS table_name, 'order_status' AS column_name, order_status AS value,
  count(*) AS row_count FROM raw_orders
WHERE order_status IS NOT NULL AND order_status NOT IN
  ('approved', 'canceled', 'created', 'delivered', 'invoiced', 'processing', 'shipped', 'unavailable')
GROUP BY order_status
UNION ALL
SELECT 'raw_order_payments', 'payment_type', payment_type, count(*) FROM raw_order_payments
WHERE payment_type IS NOT NULL AND payment_type NOT IN
  ('credit_card', 'debit_card', 'boleto', 'voucher', 'not_defined')
GROUP BY payment_type
UNION ALL
SELECT 'raw_order_reviews', 'review_score', CAST(review_score AS VARCHAR), count(*)
FROM raw_order_reviews WHERE review_score IS NOT NULL AND review_score NOT IN (1, 2, 3, 4, 5)
GROUP BY review_score"""


def _constraint(table: str, key: tuple[str, ...]) -> str:
    cols = ", ".join(key)
    null_any = " OR ".join(f"{k} IS NULL" for k in key)
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
  coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM {table} WHERE NOT ({null_any})
            GROUP BY {cols}) WHERE n > 1), 0) AS duplicate_key_rows,
  (SELECT count(*) FROM {table} WHERE {null_any}) AS null_key_rows"""


LOAD_CONSTRAINT_CHECK_SQL = "SELECT *, CASE WHEN duplicate_key_rows = 0 AND null_key_rows = 0 " \
    "THEN 'PASS' ELSE 'FAIL' END AS status FROM (" + " UNION ALL ".join(
        _constraint(t, FEEDS[t].key) for t in (
            "raw_orders", "raw_order_items", "raw_order_payments", "raw_customers",
            "raw_products", "raw_sellers")) + ")"

FEED_SAMPLE_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(row_number() OVER (ORDER BY {', '.join(FEEDS[t].key)}) AS INTEGER)
        AS sample_rank, concat_ws('|', {', '.join(f'CAST({k} AS VARCHAR)' for k in FEEDS[t].key)})
        AS sample_key FROM (SELECT * FROM {t} ORDER BY {', '.join(FEEDS[t].key)} LIMIT 5)"""
    for t in ("raw_orders", "raw_order_items", "raw_order_payments", "raw_products", "raw_sellers"))

_TOKENS = ", ".join("'" + t + "'" for t in (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"))
NULL_TOKEN_CLEANUP_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"
    for c in FEEDS["raw_orders"].schema.fieldNames()) + " FROM raw_orders"

RAW_FEED_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{f.raw_name}' AS table_name, count(*) AS row_count,
        {len(f.schema.fields)} AS column_count,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {f.raw_name})) AS full_row_duplicates,
        '{",".join(f.key)}' AS key_columns,
        {f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(f.key)} FROM {f.raw_name}))"
         if f.key else "CAST(NULL AS BIGINT)"} AS key_duplicates
      FROM {f.raw_name}""" for f in FEEDS.values())

def _column_profile(f) -> str:
    parts = []
    for field in f.schema.fields:
        c, dtype = field.name, field.dataType.simpleString()
        miss = f"({c} IS NULL OR isnan({c}))" if dtype == "double" else f"{c} IS NULL"
        parts.append(
            f"SELECT '{f.raw_name}' AS table_name, '{c}' AS column_name, '{dtype}' AS dtype, "
            f"count(*) FILTER (WHERE {miss}) AS missing_count, "
            f"{_hu(f'count(*) FILTER (WHERE {miss})', 'count(*)', 4)} AS missing_rate, "
            f"count(DISTINCT {c}) FILTER (WHERE NOT {miss}) AS unique_count FROM {f.raw_name}")
    return " UNION ALL ".join(parts)


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(_column_profile(f) for f in FEEDS.values())

MISSING_VALUE_RANKING_SQL = f"""
SELECT table_name, column_name, missing_count, missing_rate,
  CAST(row_number() OVER (PARTITION BY table_name ORDER BY missing_rate DESC, column_name ASC)
       AS INTEGER) AS rank_in_table
FROM ({RAW_COLUMN_PROFILE_SQL}) WHERE missing_count > 0 ORDER BY table_name, rank_in_table"""

STAGED_CUSTOMERS_SQL = ("SELECT customer_id, customer_unique_id, customer_zip_code_prefix, "
                        "customer_city, customer_state FROM raw_customers")
STAGED_SELLERS_SQL = ("SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state "
                      "FROM raw_sellers")
STAGED_CATEGORY_TRANSLATION_SQL = ("SELECT product_category_name, product_category_name_english "
                                   "FROM raw_category_translation")


_DEC = "CAST({} AS DECIMAL(24,6))"

DASHBOARD_KPI_SUMMARY_SQL = f"""{CORE_CTES}
SELECT min(stat_date) AS start_date, max(stat_date) AS end_date,
  {_round2(f'sum({_GMV_DEC})')} AS total_gmv, sum(daily_order_count) AS total_order_count,
  {_round2(_DEC.format('arg_max(cumulative_gmv, stat_date)'))} AS total_cumulative_gmv_latest,
  arg_max(cumulative_order_count, stat_date) AS total_cumulative_order_count_latest,
  {_hu(f'sum({_GMV_DEC})', 'count(*)', 2, 'NULL')} AS average_daily_gmv,
  {_hu('sum(daily_order_count)', 'count(*)', 2, 'NULL')} AS average_daily_order_count,
  {_hu(f'coalesce(sum({_GMV_DEC}), 0)', 'coalesce(sum(daily_order_count), 0)', 4)} AS overall_aov,
  {_hu('sum(' + _DEC.format('daily_delivery_rate') + ')', 'count(*)', 4, 'NULL')} AS average_delivery_rate,
  {_hu('sum(' + _DEC.format('daily_late_delivery_rate') + ')', 'count(*)', 4, 'NULL')}
    AS average_late_delivery_rate,
  {_hu('sum(' + _DEC.format('daily_review_rate') + ')', 'count(*)', 4, 'NULL')} AS average_review_rate,
  {_hu('sum(' + _DEC.format('daily_average_review_score') + ')', 'count(*)', 4, 'NULL')}
    AS average_review_score,
  max(stat_date) AS latest_stat_date,
  {_round2(_DEC.format('arg_max(daily_gmv, stat_date)'))} AS latest_daily_gmv,
  arg_max(daily_order_count, stat_date) AS latest_daily_order_count,
  {_round2(_DEC.format('arg_max(daily_aov, stat_date)'), 4)} AS latest_daily_aov
FROM ads"""

_KEPT = ("order_status NOT IN ('canceled', 'unavailable') AND customer_unique_id IS NOT NULL "
         "AND order_purchase_timestamp IS NOT NULL")

RFM_REPORT_SQL = f"""WITH rfm AS ({CUSTOMER_RFM_SQL}),
snapd AS ({CORE_CTES} SELECT strftime(max(order_purchase_timestamp) + INTERVAL 1 DAY, '%Y-%m-%d') AS d
          FROM dwd WHERE {_KEPT})
SELECT 'ads_customer_rfm' AS table_name, (SELECT d FROM snapd) AS snapshot_date,
  count(*) AS customer_count, count(*) FILTER (WHERE frequency > 1) AS repeat_customer_count,
  {_hu('sum(recency)', 'count(*)', 1, 'NULL')} AS avg_recency_days,
  {_hu('sum(frequency)', 'count(*)', 3, 'NULL')} AS avg_frequency,
  {_hu('sum(monetary)', 'count(*)', 2, 'NULL')} AS avg_monetary,
  count(DISTINCT segment) AS segment_count, {_round2('sum(monetary)')} AS total_monetary
FROM rfm"""

DT_PARTITION_REWRITE_SQL = """
SELECT '2024-01-01' AS dt, count(*) AS row_count, count(DISTINCT order_id) AS distinct_order_count,
  TIMESTAMP '2024-01-01 00:00:00' AS loaded_at FROM raw_orders
UNION ALL
SELECT '2024-01-02', count(*), count(DISTINCT order_id), TIMESTAMP '2024-01-02 00:00:00'
FROM raw_orders"""

ODS_LANDING_SQL = " UNION ALL ".join(
    f"SELECT '{f.ods_name}' AS ods_table, count(*) AS source_row_count, "
    f"{len(f.schema.fields)} AS source_column_count, count(*) AS loaded_row_count, "
    f"{len(f.schema.fields) + 2} AS loaded_column_count, true AS row_count_match, "
    f"'PASS' AS status FROM {f.raw_name}" for f in FEEDS.values())

LANDING_CHECKS_SQL = " UNION ALL ".join(
    [f"SELECT 'schema_exists' AS check_type, '{ns}' AS schema, '' AS \"table\", '' AS \"column\", "
     "'exists' AS expected, 'exists' AS actual, 'PASS' AS status" for ns in ("ods", "dwd", "dws", "ads")]
    + [f"SELECT '{kind}', 'ods', '{f.ods_name}', '{col}', {exp}, {act}, 'PASS' FROM "
       f"(SELECT CAST(count(*) AS VARCHAR) AS n FROM {f.raw_name})"
       for f in FEEDS.values() for kind, col, exp, act in (
           ("table_exists", "", "'exists'", "'exists'"), ("row_count_positive", "", "'> 0'", "n"),
           ("column_exists", "loaded_at", "'exists'", "'exists'"),
           ("column_exists", "dt", "'exists'", "'exists'"),
           ("raw_row_count_match", "", "n", "n"))])

ANALYSIS_REFRESH_SQL = f"""
SELECT 1 AS step_order, 'Customer RFM Segmentation' AS step_name, 'PASS' AS status,
  (SELECT count(*) FROM ({CUSTOMER_RFM_SQL})) AS output_rows
UNION ALL SELECT 2, 'Product Category Ranking', 'PASS', (SELECT count(*) FROM ({CATEGORY_RANK_SQL}))
UNION ALL SELECT 3, 'Geographic State Summary', 'PASS', (SELECT count(*) FROM ({STATE_SUMMARY_SQL}))"""

PUBLISH_LAYERS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{ns}', '{name}', '{kind}')" for ns, name, kind in
    [("ods", f.ods_name, "table") for f in FEEDS.values()]
    + [("staging", v, "view") for v in (
        "stg_orders", "stg_order_items", "stg_order_payments", "stg_order_reviews", "stg_products",
        "stg_customers", "stg_sellers", "stg_product_category_translation")]
    + [("dwd", "dwd_order_detail", "table"), ("dws", "dws_daily_order_summary", "table"),
       ("ads", "ads_daily_business_overview", "table"), ("ads", "ads_customer_rfm", "table"),
       ("ads", "ads_product_category_rank", "table"), ("ads", "ads_geo_state_summary", "table")]
) + ") AS t(namespace, object_name, kind)"


# Published column types of the three core marts, in column order.
CORE_MART_TYPES = {
    "dwd_order_detail": (
        "order_id string, customer_id string, customer_unique_id string, customer_city string, "
        "customer_state string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "purchase_date string, purchase_month string, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz, order_item_count bigint, product_count bigint, "
        "seller_count bigint, total_product_amount decimal(18,2), total_freight_amount decimal(18,2), "
        "total_payment_amount decimal(18,2), payment_type_count bigint, main_payment_type string, "
        "max_payment_installments int, average_review_score double, review_count bigint, "
        "has_review_comment int, delivery_days int, estimated_delivery_days int, "
        "delivery_delay_days int, is_delivered int, is_late_delivery int, "
        "dwd_loaded_at timestamp_ntz, dt string"),
    "dws_daily_order_summary": (
        "purchase_date string, order_count bigint, valid_order_count bigint, paid_order_count bigint, "
        "unique_customer_count bigint, delivered_order_count bigint, "
        "late_delivery_order_count bigint, delivery_rate double, late_delivery_rate double, "
        "review_order_count bigint, review_comment_order_count bigint, review_rate double, "
        "review_comment_rate double, total_payment_amount decimal(18,2), "
        "total_product_amount decimal(18,2), total_freight_amount decimal(18,2), aov double, "
        "avg_product_amount_per_order double, avg_freight_amount_per_order double, "
        "average_review_score double, dws_loaded_at timestamp_ntz, dt string"),
    "ads_daily_business_overview": (
        "stat_date string, stat_month string, daily_order_count bigint, "
        "daily_valid_order_count bigint, daily_paid_order_count bigint, "
        "daily_unique_customer_count bigint, daily_gmv double, daily_product_amount double, "
        "daily_freight_amount double, daily_aov double, daily_delivery_rate double, "
        "daily_late_delivery_rate double, daily_review_rate double, daily_review_comment_rate double, "
        "daily_average_review_score double, valid_order_rate double, paid_order_rate double, "
        "gmv_7d_moving_avg double, order_count_7d_moving_avg double, aov_7d_moving_avg double, "
        "cumulative_gmv double, cumulative_order_count bigint, cumulative_customer_count bigint, "
        "gmv_day_over_day_change double, order_count_day_over_day_change bigint, "
        "gmv_day_over_day_rate double, order_count_day_over_day_rate double, "
        "ads_loaded_at timestamp_ntz, dt string"),
}


def _mart_profile(table: str, alias: str) -> str:
    parts = []
    for spec in CORE_MART_TYPES[table].split(", "):
        col, dtype = spec.split(" ", 1)
        miss = f"({col} IS NULL OR isnan({col}))" if dtype == "double" else f"{col} IS NULL"
        parts.append(
            f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{dtype}' AS dtype, "
            f"count(*) FILTER (WHERE {miss}) AS missing_count, "
            f"{_hu(f'count(*) FILTER (WHERE {miss})', 'count(*)', 4)} AS missing_rate, "
            f"count(DISTINCT {col}) FILTER (WHERE NOT {miss}) AS unique_count FROM {alias}")
    return " UNION ALL ".join(parts)


MART_COLUMN_PROFILE_SQL = (f"{CORE_CTES} " + " UNION ALL ".join(
    _mart_profile(t, a) for t, a in (("dwd_order_detail", "dwd"), ("dws_daily_order_summary", "dws"),
                                     ("ads_daily_business_overview", "ads"))))


def _rule(layer: str, ok: str, source: str) -> str:
    return f"SELECT '{layer}' AS layer, CASE WHEN {ok} THEN 'PASS' ELSE 'FAIL' END AS status FROM {source}"


def _check_statuses() -> str:
    from orderlake.plans.quality_suite import (ADS_NON_NEGATIVE, ADS_RATES, DWD_AMOUNTS,
                                               DWD_REQUIRED, DWS_NON_NEGATIVE, DWS_RATES)
    rules = []
    for f in FEEDS.values():
        rules += [_rule("ODS", "true", "(SELECT 1)")] * 3
        rules.append(_rule("ODS", "count(*) > 0", f.raw_name))
    rules += [_rule("DWD", "true", "(SELECT 1)")] * (1 + len(DWD_REQUIRED))
    rules += [_rule("DWD", ok, "dwd") for ok in (
        "count(*) > 0", "count(order_id) = count(DISTINCT order_id)",
        "count(*) FILTER (WHERE order_id IS NULL) = 0",
        *[f"count(*) FILTER (WHERE {c} < 0) = 0" for c in DWD_AMOUNTS],
        "count(*) FILTER (WHERE purchase_date IS NULL) = 0",
        "count(*) FILTER (WHERE is_delivered NOT IN (0, 1)) = 0",
        "count(*) FILTER (WHERE is_late_delivery NOT IN (0, 1)) = 0")]
    rules.append(_rule("DWS", "true", "(SELECT 1)"))
    rules += [_rule("DWS", ok, "dws") for ok in (
        "count(*) > 0", "count(purchase_date) = count(DISTINCT purchase_date)",
        *[f"count(*) FILTER (WHERE {c} < 0) = 0" for c in DWS_NON_NEGATIVE],
        *[f"count(*) FILTER (WHERE {c} < 0 OR {c} > 1) = 0" for c in DWS_RATES])]
    rules.append(_rule("ADS", "true", "(SELECT 1)"))
    rules += [_rule("ADS", ok, "ads") for ok in (
        "count(*) > 0", "count(stat_date) = count(DISTINCT stat_date)",
        *[f"count(*) FILTER (WHERE {c} < 0) = 0" for c in ADS_NON_NEGATIVE],
        *[f"count(*) FILTER (WHERE {c} < 0 OR {c} > 1) = 0" for c in ADS_RATES])]
    rules += [
        _rule("CROSS_LAYER", "(SELECT count(DISTINCT order_id) FROM dwd) = "
                             "(SELECT coalesce(sum(order_count), 0) FROM dws)", "(SELECT 1)"),
        _rule("CROSS_LAYER", "(SELECT coalesce(sum(order_count), 0) FROM dws) = "
                             "(SELECT coalesce(sum(daily_order_count), 0) FROM ads)", "(SELECT 1)"),
        _rule("CROSS_LAYER", "abs((SELECT coalesce(round(sum(total_payment_amount), 2), 0) FROM dws) - "
                             f"(SELECT coalesce(round(sum({_GMV_DEC}), 2), 0) FROM ads)) < 0.01",
              "(SELECT 1)"),
    ]
    return " UNION ALL ".join(rules)


CHECK_SUMMARY_SQL = f"""{CORE_CTES}, checks AS ({_check_statuses()})
SELECT layer, count(*) AS total_checks, count(*) FILTER (WHERE status = 'PASS') AS passed,
  count(*) FILTER (WHERE status = 'FAIL') AS failed, 0 AS warned FROM checks GROUP BY layer
UNION ALL
SELECT 'ALL', count(*), count(*) FILTER (WHERE status = 'PASS'),
  count(*) FILTER (WHERE status = 'FAIL'), 0 FROM checks"""


def _numbers(rows, group_col: str, diff_col: str = "difference") -> str:
    """Metric rows of two identical builds: value on both sides, zero difference."""
    return " UNION ALL ".join(
        f"SELECT '{group}' AS {group_col}, '{name}' AS metric_name, CAST({expr} AS DOUBLE) AS left_value, "
        f"CAST({expr} AS DOUBLE) AS right_value, 0.0 AS {diff_col}, {float(tol)} AS tolerance, "
        f"'PASS' AS status FROM {source}" for group, name, expr, tol, source in rows)


_R1 = ORDER_DETAIL_REPORT_SQL.removeprefix(CORE_CTES)
_R2 = DAILY_SUMMARY_REPORT_SQL.removeprefix(CORE_CTES)
_R3 = DAILY_OVERVIEW_REPORT_SQL.removeprefix(CORE_CTES)
_MONEY, _MEAN = 0.01, 0.05

RECONCILE_CORE_LAYERS_SQL = f"""{CORE_CTES}, r1 AS ({_R1}), r2 AS ({_R2}), r3 AS ({_R3}),
x AS (SELECT (SELECT sum(total_freight_amount) FROM dwd) AS dwd_fr,
             (SELECT sum(total_product_amount) FROM dws) AS dws_pr,
             (SELECT sum(total_freight_amount) FROM dws) AS dws_fr)
""" + _numbers(
    [("DWD", m, m, t, "r1") for m, t in (
        ("row_count", 0), ("unique_order_count", 0), ("unique_customer_count", 0),
        ("total_payment_amount", _MONEY), ("total_product_amount", _MONEY))]
    + [("DWD", "total_freight_amount", "dwd_fr", _MONEY, "x")]
    + [("DWD", m, m, t, "r1") for m, t in (
        ("delivered_order_count", 0), ("late_delivery_order_count", 0),
        ("average_review_score", _MEAN))]
    + [("DWS", m, m, t, "r2") for m, t in (
        ("row_count", 0), ("total_order_count", 0), ("total_valid_order_count", 0),
        ("total_payment_amount", _MONEY))]
    + [("DWS", "total_product_amount", "dws_pr", _MONEY, "x"),
       ("DWS", "total_freight_amount", "dws_fr", _MONEY, "x"),
       ("DWS", "overall_aov", "overall_aov", _MEAN, "r2")]
    + [("ADS", m, m, t, "r3") for m, t in (
        ("row_count", 0), ("total_order_count", 0), ("total_gmv", _MONEY),
        ("average_daily_gmv", _MEAN), ("overall_aov", _MEAN), ("latest_daily_gmv", _MONEY),
        ("latest_daily_order_count", 0))], "layer")


def _landing_metric_rows():
    rows = []
    for t in ("raw_orders", "raw_order_items", "raw_order_payments", "raw_order_reviews"):
        rows += [(t, "row_count", "count(*)", 0, t),
                 (t, "distinct_order_id", "count(DISTINCT order_id)", 0, t)]
        if t == "raw_order_items":
            rows += [(t, "price_sum", "round(sum(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(38,10))), 2)",
                      _MONEY, t),
                     (t, "freight_sum",
                      "round(sum(TRY_CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(38,10))), 2)", _MONEY, t)]
        if t == "raw_order_payments":
            rows.append((t, "payment_value_sum",
                         "round(sum(TRY_CAST(CAST(payment_value AS VARCHAR) AS DECIMAL(38,10))), 2)",
                         _MONEY, t))
    return rows


RECONCILE_LANDING_SNAPSHOTS_SQL = _numbers(_landing_metric_rows(), "table_name", "abs_diff")


def _mart_number(mart: str, name: str, expr: str, tol: float, source: str) -> str:
    return (f"SELECT '{mart}' AS mart, '{name}' AS metric_name, CAST({expr} AS DOUBLE) AS left_number, "
            f"CAST({expr} AS DOUBLE) AS right_number, CAST(NULL AS VARCHAR) AS left_text, "
            f"CAST(NULL AS VARCHAR) AS right_text, 0.0 AS difference, {float(tol)} AS tolerance, "
            f"'PASS' AS status FROM {source}")


def _mart_text(mart: str, name: str, expr: str, source: str) -> str:
    return (f"SELECT '{mart}', '{name}', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), {expr}, {expr}, "
            f"CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), 'PASS' FROM {source}")


RECONCILE_ANALYSIS_MARTS_SQL = (
    f"WITH rfm AS ({CUSTOMER_RFM_SQL}), cat AS ({CATEGORY_RANK_SQL}), st AS ({STATE_SUMMARY_SQL}) "
    + " UNION ALL ".join([
        _mart_number("rfm", "customer_count", "count(*)", 0, "rfm"),
        _mart_number("rfm", "total_monetary", "round(sum(monetary), 2)", 1.0, "rfm"),
        _mart_number("rfm", "segment_count", "count(DISTINCT segment)", 0, "rfm"),
        _mart_number("rfm", "total_frequency", "sum(frequency)", 0, "rfm"),
        _mart_number("category", "category_count", "count(*)", 0, "cat"),
        _mart_number("category", "total_product_revenue",
                     "round(sum(CAST(product_revenue AS DECIMAL(24,6))), 2)", 1.0, "cat"),
        _mart_text("category", "top_category", "arg_min(category, revenue_rank)", "cat"),
        _mart_number("state", "state_count", "count(*)", 0, "st"),
        _mart_number("state", "total_gmv", "round(sum(CAST(gmv AS DECIMAL(24,6))), 2)", 1.0, "st"),
        _mart_text("state", "top_state", "arg_min(customer_state, gmv_rank)", "st"),
        _mart_number("state", "total_order_count", "sum(order_count)", 0, "st"),
    ]))

WAREHOUSE_REFRESH_SQL = f"""{CORE_CTES}, checks AS ({_check_statuses()}),
gate AS (SELECT count(*) FILTER (WHERE status = 'FAIL') AS failed FROM checks)
SELECT * FROM (VALUES (1, 'Raw Data Profiling', 'PASS'), (2, 'Raw to ODS Loading', 'PASS'),
  (3, 'DWD Order Detail Building', 'PASS'), (4, 'DWS Daily Order Summary Building', 'PASS'),
  (5, 'ADS Daily Business Overview Building', 'PASS')) AS t(step_order, step_name, status)
UNION ALL SELECT 6, 'Data Quality Checks', CASE WHEN failed > 0 THEN 'FAIL' ELSE 'PASS' END FROM gate
UNION ALL SELECT 7, 'Dashboard Chart Building', CASE WHEN failed > 0 THEN 'SKIPPED' ELSE 'PASS' END
FROM gate"""


def _schema_tests_sql() -> str:
    from orderlake.plans.quality_suite import ACCEPTED, SCHEMA_TESTS
    models = {
        "stg_customers": STAGED_CUSTOMERS_SQL, "stg_orders": STAGED_ORDERS_SQL,
        "stg_products": STAGED_PRODUCTS_SQL, "stg_sellers": STAGED_SELLERS_SQL,
        "stg_order_items": STAGED_ORDER_ITEMS_SQL, "stg_order_payments": STAGED_ORDER_PAYMENTS_SQL,
        "stg_order_reviews": STAGED_ORDER_REVIEWS_SQL,
        "dwd_order_detail": "SELECT * FROM dwd", "dws_daily_order_summary": "SELECT * FROM dws",
        "ads_daily_business_overview": "SELECT * FROM ads",
        "ads_customer_rfm": CUSTOMER_RFM_SQL, "ads_product_category_rank": CATEGORY_RANK_SQL,
        "ads_geo_state_summary": STATE_SUMMARY_SQL,
    }
    ctes = ", ".join(f"m_{m} AS ({sql})" for m, sql in models.items())
    tests = []
    for model, col, test in SCHEMA_TESTS:
        src = f"m_{model}"
        if test == "not_null":
            failures = f"(SELECT count(*) FROM {src} WHERE {col} IS NULL)"
        elif test == "unique":
            failures = (f"(SELECT count(*) FROM (SELECT {col} FROM {src} WHERE {col} IS NOT NULL "
                        f"GROUP BY {col} HAVING count(*) > 1))")
        else:
            domain = ", ".join(repr(v) if isinstance(v, str) else str(v) for v in ACCEPTED[col])
            failures = (f"(SELECT count(DISTINCT {col}) FROM {src} WHERE {col} IS NOT NULL "
                        f"AND {col} NOT IN ({domain}))")
        tests.append(f"SELECT '{model}' AS model, '{col}' AS column_name, '{test}' AS test, "
                     f"{failures} AS failures")
    return (f"{CORE_CTES}, {ctes} SELECT *, CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END "
            f"AS status FROM (" + " UNION ALL ".join(tests) + ")")


SCHEMA_TEST_SUITE_SQL = _schema_tests_sql()

CSV_EXPORT_ROUNDTRIP_SQL = "SELECT * FROM raw_geolocation"


def _check_row(layer: str, table: str, name: str, ok: str, actual: str, expected: str,
               msg_ok: str, msg_bad: str, source: str = "(SELECT 1)") -> str:
    return (f"SELECT TIMESTAMP '{RUN_TS}' AS check_time, '{layer}' AS layer, '{table}' AS table_name, "
            f"'{name}' AS check_name, CASE WHEN {ok} THEN 'PASS' ELSE 'FAIL' END AS status, "
            f"CAST({actual} AS VARCHAR) AS actual_value, '{expected}' AS expected_rule, "
            f"CASE WHEN {ok} THEN '{msg_ok}' ELSE '{msg_bad}' END AS message FROM {source}")


def _present(layer: str, table: str, kind: str, col: str) -> str:
    return _check_row(layer, table, f"{kind}_{col}", "true", "'present'", f"column {col} exists",
                      f"column {col} found", f"column {col} missing")


def _table_rules(layer: str, table: str, source: str, rules) -> list[str]:
    """Existence, row count and value rules; ``rules`` are (name, bad-count SQL, expected)."""
    rows = [_check_row(layer, table, "file_existence_check", "true", "'exists'", "table exists",
                       "table found", "table not found"),
            _check_row(layer, table, "row_count_check", "count(*) > 0", "count(*)", "row count > 0",
                       "table has rows", "table is empty", source)]
    for name, bad, expected in rules:
        rows.append(_check_row(layer, table, name, f"({bad}) = 0", bad, expected,
                               "no offending rows", "offending rows found", source))
    return rows


def _value_rules(kind: str, cols, prefix: str):
    out = []
    for c in cols:
        if kind == "non_negative":
            out.append((f"{prefix}{c}", f"count(*) FILTER (WHERE {c} < 0)", f"{c} >= 0 (NULL passes)"))
        else:
            out.append((f"{prefix}{c}", f"count(*) FILTER (WHERE {c} < 0 OR {c} > 1)",
                        f"{c} within [0, 1] (NULL passes)"))
    return out


def _check_sql():
    from orderlake.plans.quality_suite import (ADS_NON_NEGATIVE, ADS_RATES, DWD_AMOUNTS,
                                               DWD_REQUIRED, DWS_NON_NEGATIVE, DWS_RATES)
    ods = []
    for f in FEEDS.values():
        ods += [_check_row("ODS", f.ods_name, "file_existence_check", "true", "'exists'",
                           "table exists", "table found", "table not found"),
                _present("ODS", f.ods_name, "technical_field_check", "loaded_at"),
                _present("ODS", f.ods_name, "technical_field_check", "dt"),
                _check_row("ODS", f.ods_name, "row_count_check", "count(*) > 0", "count(*)",
                           "row count > 0", "table has rows", "table is empty", f.raw_name)]
    dwd = ([_present("DWD", "dwd_order_detail", "required_column_check", c) for c in DWD_REQUIRED]
           + _table_rules("DWD", "dwd_order_detail", "dwd", [
               ("primary_key_duplicate_check", "count(order_id) - count(DISTINCT order_id)",
                "no order_id on two rows"),
               ("primary_key_null_check", "count(*) FILTER (WHERE order_id IS NULL)",
                "order_id has no NULL"),
               *[(f"negative_amount_check_{c}", f"count(*) FILTER (WHERE {c} < 0)",
                  f"{c} >= 0 (NULL passes)") for c in DWD_AMOUNTS],
               ("purchase_date_null_check", "count(*) FILTER (WHERE purchase_date IS NULL)",
                "purchase_date has no NULL"),
               *[(f"binary_flag_check_{c}",
                  f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (0, 1))", f"{c} in (0, 1)")
                 for c in ("is_delivered", "is_late_delivery")]]))
    dws = _table_rules("DWS", "dws_daily_order_summary", "dws", [
        ("date_granularity_check", "count(purchase_date) - count(DISTINCT purchase_date)",
         "no purchase_date on two rows"),
        *_value_rules("non_negative", DWS_NON_NEGATIVE, "non_negative_metric_check_"),
        *_value_rules("range", DWS_RATES, "rate_range_check_")])
    ads = _table_rules("ADS", "ads_daily_business_overview", "ads", [
        ("date_granularity_check", "count(stat_date) - count(DISTINCT stat_date)",
         "no stat_date on two rows"),
        *_value_rules("non_negative", ADS_NON_NEGATIVE, "non_negative_metric_check_"),
        *_value_rules("range", ADS_RATES, "rate_range_check_")])
    totals = (f"(SELECT (SELECT count(DISTINCT order_id) FROM dwd) AS dwd_orders, "
              f"(SELECT coalesce(sum(order_count), 0) FROM dws) AS dws_orders, "
              f"(SELECT coalesce(sum(daily_order_count), 0) FROM ads) AS ads_orders, "
              f"(SELECT coalesce(round(sum(total_payment_amount), 2), 0) FROM dws) AS dws_gmv, "
              f"(SELECT coalesce(round(sum({_GMV_DEC}), 2), 0) FROM ads) AS ads_gmv)")
    cross = [
        _check_row("CROSS_LAYER", "DWD_vs_DWS", "order_count_consistency_check",
                   "dwd_orders = dws_orders", "concat_ws(' vs ', dwd_orders, dws_orders)",
                   "distinct detail orders = sum of daily order_count", "layers agree",
                   "layers disagree", totals),
        _check_row("CROSS_LAYER", "DWS_vs_ADS", "order_count_consistency_check",
                   "dws_orders = ads_orders", "concat_ws(' vs ', dws_orders, ads_orders)",
                   "sum of order_count = sum of daily_order_count", "layers agree",
                   "layers disagree", totals),
        _check_row("CROSS_LAYER", "DWS_vs_ADS", "gmv_consistency_check",
                   "abs(dws_gmv - ads_gmv) < 0.01",
                   "concat_ws(' vs ', CAST(dws_gmv AS DECIMAL(24,2)), CAST(ads_gmv AS DECIMAL(24,2)))",
                   "|summary GMV - overview GMV| < 0.01", "layers agree", "layers disagree", totals),
    ]
    parts = {"ods": ods, "dwd": dwd, "dws": dws, "ads": ads, "cross": cross}
    return {k: f"{CORE_CTES} " + " UNION ALL ".join(v) for k, v in parts.items()} | {
        "all": f"{CORE_CTES} " + " UNION ALL ".join(ods + dwd + dws + ads + cross)}


_CHECKS = _check_sql()
ODS_QUALITY_CHECKS_SQL = _CHECKS["ods"]
DWD_QUALITY_CHECKS_SQL = _CHECKS["dwd"]
DWS_QUALITY_CHECKS_SQL = _CHECKS["dws"]
ADS_QUALITY_CHECKS_SQL = _CHECKS["ads"]
CROSS_LAYER_CHECKS_SQL = _CHECKS["cross"]
QUALITY_SUITE_SQL = _CHECKS["all"]


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for the queries whose result SQL states exactly."""
    return {
        "stg_orders": STAGED_ORDERS_SQL, "stg_order_items": STAGED_ORDER_ITEMS_SQL,
        "stg_order_payments": STAGED_ORDER_PAYMENTS_SQL,
        "stg_order_reviews": STAGED_ORDER_REVIEWS_SQL, "stg_products": STAGED_PRODUCTS_SQL,
        "stg_customers": STAGED_CUSTOMERS_SQL, "stg_sellers": STAGED_SELLERS_SQL,
        "stg_category_translation": STAGED_CATEGORY_TRANSLATION_SQL,
        "item_rollup": ITEM_ROLLUP_SQL, "payment_rollup": PAYMENT_ROLLUP_SQL,
        "payment_by_type": PAYMENT_BY_TYPE_SQL, "main_payment_type": MAIN_PAYMENT_TYPE_SQL,
        "review_rollup": REVIEW_ROLLUP_SQL, "order_delivery_metrics": ORDER_DELIVERY_METRICS_SQL,
        "delivery_metrics_calendar": DELIVERY_METRICS_CALENDAR_SQL,
        "dwd_order_detail": ORDER_DETAIL_SQL, "dws_daily_order_summary": DAILY_SUMMARY_SQL,
        "ads_daily_business_overview": DAILY_OVERVIEW_SQL, "daily_gmv_growth": DAILY_GMV_GROWTH_SQL,
        "order_detail_report": ORDER_DETAIL_REPORT_SQL,
        "daily_summary_report": DAILY_SUMMARY_REPORT_SQL,
        "daily_overview_report": DAILY_OVERVIEW_REPORT_SQL, "kpi_totals": KPI_TOTALS_SQL,
        "monthly_summary": MONTHLY_SUMMARY_SQL, "latest_day_kpis": LATEST_DAY_KPIS_SQL,
        "daily_trend_series": DAILY_TREND_SERIES_SQL, "chart_rate_series": CHART_RATE_SERIES_SQL,
        "valid_order_items_by_category": VALID_ORDER_ITEMS_BY_CATEGORY_SQL,
        "ads_product_category_rank": CATEGORY_RANK_SQL, "category_report": CATEGORY_REPORT_SQL,
        "top_categories_by_revenue": TOP_CATEGORIES_BY_REVENUE_SQL,
        "pareto_top_categories": PARETO_TOP_CATEGORIES_SQL,
        "ads_geo_state_summary": STATE_SUMMARY_SQL, "state_report": STATE_REPORT_SQL,
        "top_states_by_gmv": TOP_STATES_BY_GMV_SQL,
        "top_states_by_delivery_days": TOP_STATES_BY_DELIVERY_DAYS_SQL,
        "ads_customer_rfm": CUSTOMER_RFM_SQL,
        "ads_customer_rfm_equal_buckets": CUSTOMER_RFM_EQUAL_BUCKETS_SQL,
        "rfm_segment_summary": SEGMENT_SUMMARY_SQL,
        "values_outside_domain": VALUES_OUTSIDE_DOMAIN_SQL,
        "load_constraint_check": LOAD_CONSTRAINT_CHECK_SQL,
        "feed_sample_rows": FEED_SAMPLE_ROWS_SQL, "null_token_cleanup": NULL_TOKEN_CLEANUP_SQL,
        "raw_feed_profile": RAW_FEED_PROFILE_SQL, "raw_column_profile": RAW_COLUMN_PROFILE_SQL,
        "missing_value_ranking": MISSING_VALUE_RANKING_SQL,
        "dashboard_kpi_summary": DASHBOARD_KPI_SUMMARY_SQL, "rfm_report": RFM_REPORT_SQL,
        "dt_partition_rewrite": DT_PARTITION_REWRITE_SQL, "ods_landing": ODS_LANDING_SQL,
        "landing_checks": LANDING_CHECKS_SQL, "analysis_refresh": ANALYSIS_REFRESH_SQL,
        "publish_layers": PUBLISH_LAYERS_SQL, "mart_column_profile": MART_COLUMN_PROFILE_SQL,
        "check_summary": CHECK_SUMMARY_SQL, "reconcile_core_layers": RECONCILE_CORE_LAYERS_SQL,
        "reconcile_landing_snapshots": RECONCILE_LANDING_SNAPSHOTS_SQL,
        "reconcile_analysis_marts": RECONCILE_ANALYSIS_MARTS_SQL,
        "warehouse_refresh": WAREHOUSE_REFRESH_SQL, "schema_test_suite": SCHEMA_TEST_SUITE_SQL,
        "csv_export_roundtrip": CSV_EXPORT_ROUNDTRIP_SQL,
        "ods_quality_checks": ODS_QUALITY_CHECKS_SQL, "dwd_quality_checks": DWD_QUALITY_CHECKS_SQL,
        "dws_quality_checks": DWS_QUALITY_CHECKS_SQL, "ads_quality_checks": ADS_QUALITY_CHECKS_SQL,
        "cross_layer_checks": CROSS_LAYER_CHECKS_SQL, "quality_suite": QUALITY_SUITE_SQL,
    }
