"""Sales report over the order export: per-customer, per-category and per-period figures.

Every figure is a hash aggregate with a partial (map-side) step, so a
customer holding a large share of all rows is first reduced inside each
task and only a handful of partial rows per task cross the shuffle. Sums are
exact decimals; a group whose values are all null sums to 0. Rows whose key
is null form no group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.functions.columns import month_label, quarter_label, split_keep_empty


def exact_sum(c: str) -> Column:
    """Exact decimal sum with nulls ignored and 0 for a group of only nulls."""
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")


def most_frequent(c: str, count: str) -> Column:
    """Most frequent non-null value among values with their counts; ties go to the smallest in code-point order."""
    return F.min(F.when(F.col(c).isNotNull(), F.struct((-F.col(count)).alias("n"), F.col(c).alias("value"))))["value"]


def _by_key(orders: DataFrame, key: Column | str, name: str, measure: str, alias: str) -> DataFrame:
    keyed = orders.select(F.col(key).alias(name) if isinstance(key, str) else key.alias(name), measure)
    return keyed.where(F.col(name).isNotNull()).groupBy(name).agg(exact_sum(measure).alias(alias))


def preferred_payment(orders: DataFrame) -> DataFrame:
    """Most frequent payment method per customer, values compared as stored."""
    counts = orders.groupBy("customer_id", "payment_method").agg(F.count(F.lit(1)).alias("rows"))
    return counts.groupBy("customer_id").agg(most_frequent("payment_method", "rows").alias("preferred_payment"))


def customer_total_spend(orders: DataFrame) -> DataFrame:
    """Exact sum of order totals per customer."""
    return _by_key(orders, "customer_id", "customer_id", "total_price", "total_spend")


def customer_addon_spend(orders: DataFrame) -> DataFrame:
    """Exact sum of add-on totals per customer."""
    return _by_key(orders, "customer_id", "customer_id", "addon_total", "addon_spend")


def customer_spend_summary(orders: DataFrame) -> DataFrame:
    """One profile row per customer: row count, preferred payment, total and add-on spend.

    The orders are read once and reduced to a row per customer and payment
    method, from which all four figures follow.
    """
    by_method = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "payment_method").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_price").alias("total"), F.sum("addon_total").alias("addons")
    )
    return by_method.groupBy("customer_id").agg(
        F.sum("rows").alias("order_rows"),
        most_frequent("payment_method", "rows").alias("preferred_payment"),
        exact_sum("total").alias("total_spend"),
        exact_sum("addons").alias("addon_spend"),
    )


def revenue_by_shipping(orders: DataFrame) -> DataFrame:
    """Exact revenue per shipping type as stored."""
    return _by_key(orders, "shipping_type", "shipping_type", "total_price", "revenue")


def revenue_by_product(orders: DataFrame) -> DataFrame:
    """Exact revenue per product type as stored."""
    return _by_key(orders, "product_type", "product_type", "total_price", "revenue")


def addon_revenue_monthly(orders: DataFrame) -> DataFrame:
    """Add-on revenue per calendar month (``yyyy-MM``) of purchase; empty months are absent."""
    return _by_key(orders, month_label("purchase_date"), "month", "addon_total", "addon_revenue")


def addon_revenue_quarterly(orders: DataFrame) -> DataFrame:
    """Add-on revenue per calendar quarter (``yyyyQn``) of purchase; empty quarters are absent."""
    return _by_key(orders, quarter_label("purchase_date"), "quarter", "addon_total", "addon_revenue")


def month_period(orders: DataFrame) -> DataFrame:
    """Per distinct purchase date: its month label and the number of rows on it."""
    return (
        orders.where(F.col("purchase_date").isNotNull())
        .groupBy("purchase_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("purchase_date", month_label("purchase_date").alias("month"), "rows")
    )


def quarter_period(orders: DataFrame) -> DataFrame:
    """Per distinct purchase date: its quarter label and the number of rows on it."""
    return (
        orders.where(F.col("purchase_date").isNotNull())
        .groupBy("purchase_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("purchase_date", quarter_label("purchase_date").alias("quarter"), "rows")
    )


def project_columns(orders: DataFrame, columns: Sequence[str] = ("customer_id", "sku", "total_price")) -> DataFrame:
    """Only the named columns, in that order; the scan reads just those."""
    return orders.select(*columns)


def derive_columns(orders: DataFrame) -> DataFrame:
    """Adds the split add-on list, purchase month and purchase quarter to every row."""
    return orders.select(
        "customer_id",
        "sku",
        "purchase_date",
        "addons",
        split_keep_empty("addons").alias("addon_names"),
        month_label("purchase_date").alias("purchase_month"),
        quarter_label("purchase_date").alias("purchase_quarter"),
    )


def first_rows(grouped: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows of ``grouped`` in ``order``, numbered from 1.

    Planned as a top-k: each task keeps its ``n`` smallest rows, so only
    ``n`` rows per task reach the final merge.
    """
    top = grouped.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *grouped.columns)


def first_customers_by_spend(orders: DataFrame, n: int = 5) -> DataFrame:
    """Customers with the ``n`` smallest ids and their total spend."""
    return first_rows(customer_total_spend(orders), n, ["customer_id"])


def split_to_array(orders: DataFrame) -> DataFrame:
    """Per distinct add-on list text (null included): the list split at commas, empty entries kept."""
    return orders.select("addons").distinct().select("addons", split_keep_empty("addons").alias("addon_names"))


def token_count(orders: DataFrame) -> DataFrame:
    """Per distinct add-on list text: entries after a comma split, and rows holding it."""
    return (
        orders.groupBy("addons")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("addons", F.size(split_keep_empty("addons")).alias("entries"), "rows")
    )


REPORTS = (
    "preferred_payment",
    "customer_total_spend",
    "customer_addon_spend",
    "revenue_by_shipping",
    "revenue_by_product",
    "addon_revenue_monthly",
    "addon_revenue_quarterly",
)


def revenue_by_group(orders: DataFrame) -> DataFrame:
    """The category and period reports from one reading of the orders: ``report, group_key, amount``."""
    groups = {
        "revenue_by_shipping": (F.col("shipping_type"), "total_price"),
        "revenue_by_product": (F.col("product_type"), "total_price"),
        "addon_revenue_monthly": (month_label("purchase_date"), "addon_total"),
        "addon_revenue_quarterly": (quarter_label("purchase_date"), "addon_total"),
    }
    parts = F.explode(F.array(*[
        F.struct(F.lit(report).alias("report"), key.alias("group_key"), F.col(measure).alias("amount"))
        for report, (key, measure) in groups.items()
    ]))
    rows = orders.select(parts.alias("part")).select("part.*").where(F.col("group_key").isNotNull())
    return rows.groupBy("report", "group_key").agg(exact_sum("amount").alias("amount"))


def sales_reports(
    orders: DataFrame, per_customer: DataFrame | None = None, by_group: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The seven reports in the common shape ``report, group_key, text_value, amount``.

    The three per-customer reports share one aggregation, and so do the four
    category and period reports. Pass them as ``per_customer`` and ``by_group``
    to reuse stored copies.
    """
    money = "decimal(28,2)"
    if per_customer is None:
        per_customer = customer_spend_summary(orders)
    if by_group is None:
        by_group = revenue_by_group(orders)
    none_text = F.lit(None).cast("string")
    none_money = F.lit(None).cast(money)

    def shape(df: DataFrame, report: str, key: str, text: Column, amount: Column) -> DataFrame:
        return df.select(
            F.lit(report).alias("report"),
            F.col(key).cast("string").alias("group_key"),
            text.alias("text_value"),
            amount.cast(money).alias("amount"),
        )

    reports = {
        "preferred_payment": shape(per_customer, "preferred_payment", "customer_id",
                                   F.col("preferred_payment"), none_money),
        "customer_total_spend": shape(per_customer, "customer_total_spend", "customer_id",
                                      none_text, F.col("total_spend")),
        "customer_addon_spend": shape(per_customer, "customer_addon_spend", "customer_id",
                                      none_text, F.col("addon_spend")),
    }
    for report in REPORTS:
        if report not in reports:
            reports[report] = shape(by_group.where(F.col("report") == report), report, "group_key", none_text, F.col("amount"))
    return reports


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: customers who buy again and what they spend.

    A customer's rows are first summed up by month, so nobody's history outgrows the calendar.
    """
    month = F.trunc("purchase_date", "month").alias("month")
    monthly = orders.groupBy("customer_id", month).agg(exact_sum("total_price").alias("spent"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "first_month").cast("int").alias("months_since")
    cohorts = monthly.withColumn("first_month", first).groupBy("first_month", since).agg(
        F.count(F.lit(1)).alias("active_customers"), exact_sum("spent").alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first_month"))
    return cohorts.withColumn("cohort_size", size).select(
        month_label("first_month").alias("cohort_month"), "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue",
    )


def addon_affinity(orders: DataFrame) -> DataFrame:
    """Pairs of add-ons that share an order, and how much more often than chance would have it.

    Orders with the same add-ons are counted first; pairs are formed once for each such set.
    """
    names = F.transform(split_keep_empty("addons"), lambda name: F.btrim(name, F.lit(" ")))
    basket = F.array_sort(F.array_distinct(F.filter(names, lambda name: ~name.isin("", "Null"))))
    baskets = orders.groupBy(F.coalesce(basket, F.array().cast("array<string>")).alias("basket")).count()
    single = baskets.select(F.explode("basket").alias("name"), "count").groupBy("name").agg(F.sum("count").alias("n"))
    pairs = F.flatten(F.transform("basket", lambda a, i: F.transform(
        F.slice("basket", i + 2, F.size("basket")), lambda b: F.struct(a.alias("addon_a"), b.alias("addon_b")))))
    both = baskets.select(F.explode(pairs).alias("pair"), "count").groupBy("pair").agg(F.sum("count").alias("orders_both"))
    orders_all = baskets.agg(F.sum("count")).scalar()
    return (
        both.select("pair.*", "orders_both")
        .join(single.select(F.col("name").alias("addon_a"), F.col("n").alias("orders_a")), "addon_a")
        .join(single.select(F.col("name").alias("addon_b"), F.col("n").alias("orders_b")), "addon_b")
        .select("addon_a", "addon_b", "orders_a", "orders_b", "orders_both",
                (F.col("orders_both").cast("double") * orders_all / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
    )
