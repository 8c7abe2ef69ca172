"""Revenue by country, month and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import money
from starmart.functions.dates import to_utc_date
from starmart.operators.joins import broadcast_if_small
from starmart.operators.numbering import top_k_per_group
from starmart.operators.validation import all_not_null
from starmart.storage import checkpoint_with_metric


def monthly_by_country(purchases: DataFrame) -> DataFrame:
    """Return monthly revenue, returns, invoices, customers and prior-month revenue per country.

    Customers and invoices are each pre-aggregated directly from the scan, which shuffles less data
    than two distinct counts in one aggregation.
    """
    month = F.trunc(to_utc_date(F.col("invoice_date")), "month").alias("invoice_month")
    valid_purchases = purchases.filter(F.isnotnull("invoice_date"))
    invoices = valid_purchases.select(month, "country", "invoice_number").distinct()
    customer_totals = valid_purchases.groupBy(month, "country", "customer_id").agg(
        money.sum_spend().alias("amount"),
        money.sum_spend(F.col("quantity") < 0).alias("returned"),
    )
    window = Window.partitionBy("country").orderBy("invoice_month")
    is_consecutive = F.lag("invoice_month").over(window) == F.add_months(
        "invoice_month", -1
    )
    previous_amount = F.when(is_consecutive, F.lag("amount_spent").over(window))
    return (
        customer_totals.unionByName(invoices, allowMissingColumns=True)
        .groupBy("invoice_month", "country")
        .agg(
            money.coalesce_zero(F.sum("amount")).alias("amount_spent"),
            money.coalesce_zero(F.sum("returned")).alias("returned_amount"),
            F.count("invoice_number").alias("invoices"),
            F.count("customer_id").alias("customers"),
        )
        .withColumn("previous_amount", previous_amount)
    )


def top_products(purchases: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products per country by net revenue, breaking ties by lowest stock code.

    Counting distinct customers for every product would shuffle about half of all rows. Instead,
    products are ranked first, and a second scan counts customers for the top ``k`` only.
    """
    product_keys = ["country", "stock_code"]
    valid_purchases = purchases.filter(
        all_not_null(*product_keys, "quantity", "unit_price")
    )
    totals = valid_purchases.groupBy(product_keys).agg(
        money.sum_spend().alias("amount_spent"), F.sum("quantity").alias("units")
    )
    order_by = [F.desc("amount_spent"), "stock_code"]
    top_k = broadcast_if_small(
        top_k_per_group(totals, ["country"], order_by, k, "revenue_rank")
    )
    return (
        valid_purchases.join(top_k, product_keys)
        .groupBy("country", "revenue_rank", "stock_code", "amount_spent", "units")
        .agg(F.count_distinct("customer_id").alias("customers"))
    )


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Return monthly active customers, retention and spend for each first-purchase cohort.

    A customer is active in any month with a positive-quantity purchase, and their cohort is their
    first active month. Rows are pre-aggregated by customer and month, so each customer's window
    partition has at most one row per month.
    """
    month = F.trunc(to_utc_date(F.col("invoice_date")), "month").alias("month")
    valid_purchases = purchases.filter(all_not_null("customer_id", "invoice_date"))
    first_active_month = F.min(F.when(F.col("is_active"), F.col("month")))
    cohort_totals, latest_month = checkpoint_with_metric(
        valid_purchases.groupBy("customer_id", month)
        .agg(
            F.bool_or(F.col("quantity") > 0).alias("is_active"),
            money.sum_spend().alias("amount"),
        )
        .withColumn(
            "cohort_month", first_active_month.over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(F.count_if("is_active").alias("active"), F.sum("amount").alias("amount")),
        F.max("month"),
    )
    months = F.sequence(
        "cohort_month", F.lit(latest_month).cast("date"), F.expr("INTERVAL 1 MONTH")
    )
    date_spine = cohort_totals.filter(F.col("month") == F.col("cohort_month")).select(
        "cohort_month",
        F.col("active").alias("cohort_size"),
        F.posexplode(months).alias("months_since", "month"),
    )
    active_customers = F.zeroifnull("active")
    amount_spent = money.coalesce_zero(F.col("amount"))
    cumulative_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return date_spine.join(cohort_totals, ["cohort_month", "month"], "left").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        active_customers.alias("active_customers"),
        (active_customers / F.col("cohort_size")).alias("retention"),
        amount_spent.alias("amount_spent"),
        F.sum(amount_spent).over(cumulative_window).alias("amount_to_date"),
    )
