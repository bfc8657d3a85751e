"""Sales-report queries over an order export folder, and the report job that writes them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from storeflow.operators import sales
from storeflow.plans.workspace import fresh_dir
from storeflow.sources.tables import DEVICE_ORDERS, read_table

REPORT_SCHEMA = "report string, group_key string, text_value string, amount decimal(28,2)"


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "device_orders")


def preferred_payment(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent payment method per customer of ``root``'s order export."""
    return sales.preferred_payment(_orders(spark, root))


def customer_total_spend(spark: SparkSession, root: str) -> DataFrame:
    """Total spend per customer."""
    return sales.customer_total_spend(_orders(spark, root))


def customer_addon_spend(spark: SparkSession, root: str) -> DataFrame:
    """Add-on spend per customer."""
    return sales.customer_addon_spend(_orders(spark, root))


def customer_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per customer."""
    return sales.customer_spend_summary(_orders(spark, root))


def revenue_by_shipping(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per shipping type."""
    return sales.revenue_by_shipping(_orders(spark, root))


def revenue_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per product type."""
    return sales.revenue_by_product(_orders(spark, root))


def addon_revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Add-on revenue per month."""
    return sales.addon_revenue_monthly(_orders(spark, root))


def addon_revenue_quarterly(spark: SparkSession, root: str) -> DataFrame:
    """Add-on revenue per quarter."""
    return sales.addon_revenue_quarterly(_orders(spark, root))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first-purchase month buy again, and what they spend."""
    return sales.customer_retention(_orders(spark, root))


def addon_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Which add-ons are bought together."""
    return sales.addon_affinity(_orders(spark, root))


def month_period(spark: SparkSession, root: str) -> DataFrame:
    """Month label per purchase date."""
    return sales.month_period(_orders(spark, root))


def quarter_period(spark: SparkSession, root: str) -> DataFrame:
    """Quarter label per purchase date."""
    return sales.quarter_period(_orders(spark, root))


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Customer, SKU and total price of every order row."""
    return sales.project_columns(_orders(spark, root), ["customer_id", "sku", "total_price"])


def derive_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every order row with its add-on list, month and quarter."""
    return sales.derive_columns(_orders(spark, root))


def first_rows(spark: SparkSession, root: str) -> DataFrame:
    """The five customers with the smallest ids and their total spend."""
    return sales.first_customers_by_spend(_orders(spark, root), 5)


def split_to_array(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct add-on list split at commas."""
    return sales.split_to_array(_orders(spark, root))


def token_count(spark: SparkSession, root: str) -> DataFrame:
    """Entries per distinct add-on list."""
    return sales.token_count(_orders(spark, root))


def write_sales_reports(orders: DataFrame, out_dir: str) -> dict[str, str]:
    """Writes each of the seven reports as its own parquet table under ``out_dir``.

    The orders are read twice: once for the figures per customer, once for those
    per category and period. Both are stored, and the reports are cut from these
    copies; earlier report tables are replaced.
    """
    base = out_dir.rstrip("/")
    spark = orders.sparkSession
    sales.customer_spend_summary(orders).write.mode("overwrite").parquet(f"{base}/_customer_summary")
    sales.revenue_by_group(orders).write.mode("overwrite").parquet(f"{base}/_group_revenue")
    per_customer, by_group = (spark.read.parquet(f"{base}/{name}") for name in ("_customer_summary", "_group_revenue"))
    reports = sales.sales_reports(orders, per_customer, by_group)
    paths = {}
    for name in sales.REPORTS:
        path = f"{base}/{name}"
        reports[name].write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def sales_report_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Reads the order export with its declared schema, writes the seven reports, returns them unioned."""
    orders = spark.read.schema(DEVICE_ORDERS).parquet(f"{root.rstrip('/')}/device_orders.parquet")
    target = out_dir or fresh_dir(spark, "sales_report")
    paths = write_sales_reports(orders, target)
    tables = [spark.read.schema(REPORT_SCHEMA).parquet(p) for p in paths.values()]
    return reduce(DataFrame.unionByName, tables)


# Reference SQL (DuckDB or Spark SQL over the tables registered as views
# under their names) stating what each query returns, for tests.

PREFERRED_PAYMENT_SQL = """
WITH counts AS (
  SELECT customer_id, payment_method, count(*) AS n
  FROM device_orders WHERE payment_method IS NOT NULL GROUP BY customer_id, payment_method),
ranked AS (
  SELECT customer_id, payment_method,
         row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, payment_method) AS rn
  FROM counts)
SELECT c.customer_id, r.payment_method AS preferred_payment
FROM (SELECT DISTINCT customer_id FROM device_orders) c
LEFT JOIN ranked r ON r.customer_id = c.customer_id AND r.rn = 1
"""

CUSTOMER_TOTAL_SPEND_SQL = """
SELECT customer_id, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) AS total_spend
FROM device_orders GROUP BY customer_id
"""

CUSTOMER_ADDON_SPEND_SQL = """
SELECT customer_id, CAST(coalesce(sum(addon_total), 0) AS DECIMAL(28,2)) AS addon_spend
FROM device_orders GROUP BY customer_id
"""

CUSTOMER_SPEND_SUMMARY_SQL = """
WITH counts AS (
  SELECT customer_id, payment_method, count(*) AS n
  FROM device_orders WHERE payment_method IS NOT NULL GROUP BY customer_id, payment_method),
ranked AS (
  SELECT customer_id, payment_method,
         row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, payment_method) AS rn
  FROM counts),
totals AS (
  SELECT customer_id, count(*) AS order_rows,
         CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) AS total_spend,
         CAST(coalesce(sum(addon_total), 0) AS DECIMAL(28,2)) AS addon_spend
  FROM device_orders GROUP BY customer_id)
SELECT t.customer_id, t.order_rows, r.payment_method AS preferred_payment, t.total_spend, t.addon_spend
FROM totals t LEFT JOIN ranked r ON r.customer_id = t.customer_id AND r.rn = 1
"""

REVENUE_BY_SHIPPING_SQL = """
SELECT shipping_type, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) AS revenue
FROM device_orders WHERE shipping_type IS NOT NULL GROUP BY shipping_type
"""

REVENUE_BY_PRODUCT_SQL = """
SELECT product_type, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) AS revenue
FROM device_orders WHERE product_type IS NOT NULL GROUP BY product_type
"""

ADDON_REVENUE_MONTHLY_SQL = """
SELECT strftime(purchase_date, '%Y-%m') AS month,
       CAST(coalesce(sum(addon_total), 0) AS DECIMAL(28,2)) AS addon_revenue
FROM device_orders WHERE purchase_date IS NOT NULL GROUP BY 1
"""

ADDON_REVENUE_QUARTERLY_SQL = """
SELECT CAST(year(purchase_date) AS VARCHAR) || 'Q' || CAST(quarter(purchase_date) AS VARCHAR) AS quarter,
       CAST(coalesce(sum(addon_total), 0) AS DECIMAL(28,2)) AS addon_revenue
FROM device_orders WHERE purchase_date IS NOT NULL GROUP BY 1
"""

MONTH_PERIOD_SQL = """
SELECT purchase_date, strftime(purchase_date, '%Y-%m') AS month, count(*) AS rows
FROM device_orders WHERE purchase_date IS NOT NULL GROUP BY purchase_date
"""

QUARTER_PERIOD_SQL = """
SELECT purchase_date, CAST(year(purchase_date) AS VARCHAR) || 'Q' || CAST(quarter(purchase_date) AS VARCHAR) AS quarter,
       count(*) AS rows
FROM device_orders WHERE purchase_date IS NOT NULL GROUP BY purchase_date
"""

PROJECT_COLUMNS_SQL = "SELECT customer_id, sku, total_price FROM device_orders"

FIRST_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS position, customer_id, total_spend
FROM (SELECT customer_id, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) AS total_spend
      FROM device_orders GROUP BY customer_id ORDER BY customer_id LIMIT 5)
"""

TOKEN_COUNT_SQL = """
SELECT addons, CAST(len(string_split(addons, ',')) AS INTEGER) AS entries, count(*) AS rows
FROM device_orders GROUP BY addons
"""

SALES_REPORT_SQL = """
WITH counts AS (
  SELECT customer_id, payment_method, count(*) AS n
  FROM device_orders WHERE payment_method IS NOT NULL GROUP BY customer_id, payment_method),
ranked AS (
  SELECT customer_id, payment_method,
         row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, payment_method) AS rn
  FROM counts)
SELECT 'preferred_payment' AS report, CAST(c.customer_id AS VARCHAR) AS group_key,
       r.payment_method AS text_value, CAST(NULL AS DECIMAL(28,2)) AS amount
FROM (SELECT DISTINCT customer_id FROM device_orders) c
LEFT JOIN ranked r ON r.customer_id = c.customer_id AND r.rn = 1
UNION ALL
SELECT 'customer_total_spend', CAST(customer_id AS VARCHAR), NULL, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2))
FROM device_orders GROUP BY customer_id
UNION ALL
SELECT 'customer_addon_spend', CAST(customer_id AS VARCHAR), NULL, CAST(coalesce(sum(addon_total), 0) AS DECIMAL(28,2))
FROM device_orders GROUP BY customer_id
UNION ALL
SELECT 'revenue_by_shipping', shipping_type, NULL, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2))
FROM device_orders WHERE shipping_type IS NOT NULL GROUP BY shipping_type
UNION ALL
SELECT 'revenue_by_product', product_type, NULL, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2))
FROM device_orders WHERE product_type IS NOT NULL GROUP BY product_type
UNION ALL
SELECT 'addon_revenue_monthly', strftime(purchase_date, '%Y-%m'), NULL, CAST(coalesce(sum(addon_total), 0) AS DECIMAL(28,2))
FROM device_orders WHERE purchase_date IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'addon_revenue_quarterly', CAST(year(purchase_date) AS VARCHAR) || 'Q' || CAST(quarter(purchase_date) AS VARCHAR),
       NULL, CAST(coalesce(sum(addon_total), 0) AS DECIMAL(28,2))
FROM device_orders WHERE purchase_date IS NOT NULL GROUP BY 2
"""

CUSTOMER_RETENTION_SQL = """
WITH first AS (SELECT customer_id, date_trunc('month', min(purchase_date)) AS cohort FROM device_orders GROUP BY 1),
sized AS (SELECT cohort, count(*) AS n FROM first GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', cohort, date_trunc('month', purchase_date)) AS INTEGER) AS months_since,
       any_value(n) AS cohort_size, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / any_value(n) AS retention,
       CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) AS revenue
FROM device_orders JOIN first USING (customer_id) JOIN sized USING (cohort) GROUP BY 1, 2
"""

ADDON_AFFINITY_SQL = """
WITH numbered AS (SELECT row_number() OVER () AS id, addons FROM device_orders),
names AS (SELECT DISTINCT id, trim(unnest(string_split(addons, ',')), ' ') AS name FROM numbered),
kept AS (SELECT * FROM names WHERE name NOT IN ('', 'Null')),
single AS (SELECT name, count(*) AS n FROM kept GROUP BY 1),
pairs AS (SELECT a.name AS addon_a, b.name AS addon_b, count(*) AS n FROM kept a JOIN kept b ON a.id = b.id AND a.name < b.name GROUP BY 1, 2)
SELECT addon_a, addon_b, a.n AS orders_a, b.n AS orders_b, p.n AS orders_both,
       p.n * (SELECT count(*) FROM device_orders) / (a.n * b.n) AS lift
FROM pairs p JOIN single a ON a.name = addon_a JOIN single b ON b.name = addon_b
"""
