"""Orders per buyer city, whatever way the city is spelled."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import MONEY, ratio, with_audit
from orderlake.operators.places import padded_prefix
from orderlake.operators.spellings import close_pairs, folded, linked_groups
from orderlake.plans.analysis import is_valid_status
from orderlake.plans.jobs import CORE_FEEDS, core_detail, write_table
from orderlake.plans.oracle_sql import CORE_CTES, _hu
from orderlake.schemas import DEFAULT_RUN_TS
from orderlake.session import checkpoint_dir, fresh_dir
from orderlake.sources.feeds import read_feeds

# Characters in which two spellings of one city may differ.
CITY_EDITS = 2
UNKNOWN = "unknown"

_CITY = r"coalesce(nullif(trim(regexp_replace(lower(strip_accents(customer_city)), '\s+', ' ', 'g')), ''), 'unknown')"

CITY_SUMMARY_SQL = f"""{CORE_CTES.replace('WITH', 'WITH RECURSIVE', 1)},
names AS (SELECT DISTINCT customer_id, customer_state AS state, customer_city AS spelling, {_CITY} AS name,
  CASE WHEN length(customer_zip_code_prefix) < 5 THEN lpad(customer_zip_code_prefix, 5, '0') ELSE customer_zip_code_prefix END AS prefix
  FROM raw_customers WHERE customer_state IS NOT NULL),
spots AS (SELECT DISTINCT state, name, prefix FROM names WHERE name != 'unknown'),
links AS (SELECT DISTINCT a.state, a.name, b.name AS near FROM spots a JOIN spots b USING (state, prefix) WHERE levenshtein(a.name, b.name) <= 2),
reached AS (SELECT DISTINCT state, name, name AS other FROM names
            UNION SELECT r.state, r.name, l.near FROM reached r JOIN links l ON l.state = r.state AND l.name = r.other),
linked AS (SELECT state, name, min(other) AS first FROM reached GROUP BY state, name),
sizes AS (SELECT state, first, name, count(DISTINCT customer_id) AS n FROM names JOIN linked USING (state, name) GROUP BY ALL),
cities AS (SELECT state, first, name AS city FROM sizes QUALIFY row_number() OVER (PARTITION BY state, first ORDER BY n DESC, name) = 1),
spelled AS (SELECT state, first, count(DISTINCT spelling) AS spelling_count FROM names JOIN linked USING (state, name) GROUP BY ALL),
city_orders AS (SELECT dwd.*, first, {_CITY} AS name FROM dwd JOIN linked ON state = customer_state AND name = {_CITY}
                WHERE order_status NOT IN ('canceled', 'unavailable'))
SELECT customer_state, any_value(city) AS customer_city, any_value(spelling_count) AS spelling_count, count(*) AS order_count,
  count(DISTINCT customer_unique_id) AS customer_count, sum(total_payment_amount)::DOUBLE AS gmv,
  {_hu('sum(total_payment_amount)', 'count(*)', 2)} AS aov,
  {_hu('sum(is_late_delivery)', 'sum(is_delivered)', 4, 'NULL')} AS late_delivery_rate,
  TIMESTAMP '2024-01-01 00:00:00' AS dws_loaded_at, '2024-01-01' AS dt
FROM city_orders o JOIN cities c ON c.state = customer_state AND c.first = o.first
JOIN spelled s ON s.state = customer_state AND s.first = o.first GROUP BY customer_state, o.first"""


def city_spellings(customers: DataFrame) -> DataFrame:
    """The city that each raw spelling of a state means: customer_state, spelling, customer_city, spelling_count.

    Case, accents and white space never split a city.  Beyond that, two names of a state are one
    city if buyers with the same zip prefix use both and they differ by at most two characters;
    such links chain.  A city goes by the name that most buyer records use.  A missing name is the
    city 'unknown', which is never linked.  Records without a state have no city here.
    """
    checkpoint_dir(customers.sparkSession)
    # Copies of a buyer record count once.  From here on there is one row per spelling and zip prefix.
    used = (customers.filter("customer_state IS NOT NULL").dropDuplicates(["customer_id"])
            .groupBy("customer_state", F.col("customer_city").alias("spelling"), padded_prefix("customer_zip_code_prefix").alias("prefix"))
            .agg(F.count(F.lit(1)).alias("records")))
    named = used.withColumn("name", F.coalesce(folded("spelling"), F.lit(UNKNOWN))).checkpoint()
    node = lambda c: F.struct("customer_state", F.col(c).alias("name"))
    pairs = close_pairs(named.filter(F.col("name") != UNKNOWN), ["customer_state", "prefix"], "name", CITY_EDITS)
    groups = linked_groups(pairs.select(node("a").alias("a"), node("b").alias("b")).distinct())
    names = (named.groupBy("customer_state", "name").agg(F.sum("records").alias("records"),
                                                         F.collect_set("spelling").alias("spellings"))
             .withColumn("node", node("name")).join(groups, "node", "left")
             .withColumn("first", F.coalesce("first", "node")))
    # Spellings of different folded names differ, so their numbers add up.
    cities = names.groupBy("first").agg(F.min_by("name", F.struct(-F.col("records"), "name")).alias("customer_city"),
                                        F.sum(F.size("spellings")).cast("bigint").alias("spelling_count"))
    return (named.select("customer_state", "spelling", "name").distinct().join(names.select("customer_state", "name", "first"), ["customer_state", "name"])
            .join(cities, "first").select("customer_state", "spelling", "customer_city", "spelling_count"))


def city_summary(detail: DataFrame, spellings: DataFrame, run_ts: datetime) -> DataFrame:
    """Valid orders, buyers, sales and lateness per state and city; a state's cities add up to the state."""
    kept = detail.filter(is_valid_status() & F.col("customer_state").isNotNull()).withColumnRenamed("customer_city", "spelling")
    same = (kept["customer_state"] == spellings["customer_state"]) & kept["spelling"].eqNullSafe(spellings["spelling"])
    table = kept.join(spellings, same).groupBy(kept["customer_state"], "customer_city", "spelling_count").agg(
        F.count("order_id").alias("order_count"), F.count_distinct("customer_unique_id").alias("customer_count"),
        F.sum("total_payment_amount").cast(MONEY).alias("_gmv"),
        F.sum("is_late_delivery").alias("_late"), F.sum("is_delivered").alias("_delivered"))
    return with_audit(table.select(
        "customer_state", "customer_city", "spelling_count", "order_count", "customer_count", F.col("_gmv").cast("double").alias("gmv"),
        ratio("_gmv", "order_count", 2).alias("aov"), ratio("_late", "_delivered", 4, on_zero=None).alias("late_delivery_rate")),
        "dws_loaded_at", run_ts)


def dws_city_order_summary(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                           run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build and write the map from spellings to cities, and the orders of every city."""
    out, dt = out_dir or fresh_dir(spark, "cities"), run_ts.strftime("%Y-%m-%d")
    f = read_feeds(spark, raw_dir, CORE_FEEDS)
    spellings = write_table(city_spellings(f["customers"]).withColumn("dt", F.lit(dt)), out, "dws", "city_spellings", dt)
    return write_table(city_summary(core_detail(spark, raw_dir, feeds=f), spellings, run_ts), out, "dws", "dws_city_order_summary", dt)
