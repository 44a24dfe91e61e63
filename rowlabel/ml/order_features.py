"""What a customer's orders up to a date say about the customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_FEATURES = ("total_order_value", "order_count", "days_since_last_order", "days_since_first_order", "order_days", "average_gap",
                  "orders_90", "value_90", "orders_180", "value_180", "orders_365", "value_365")


def order_features(orders: DataFrame, as_of: str | dt.date, active_days: int = 365) -> DataFrame:
    """Features of every customer with an order in the ``active_days`` before the end of ``as_of``.

    ``orders`` holds one row per order: customer_id, order_date and amount. Later orders are
    dropped here, so a model for a past date cannot learn from what came after it. Rows without
    a customer are ignored, missing amounts count as 0.
    """
    day = F.lit(str(as_of)).cast("date")
    age = F.datediff(day, F.col("order_date"))
    value = F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
    known = orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") <= day))
    # counted per day first, so that distinct days need no second pass
    daily = known.groupBy("customer_id", "order_date").agg(F.count("*").alias("n"), F.sum(value).alias("value"))
    recent = [agg for days in (90, 180, 365) for agg in (
        F.sum(F.when(age < days, F.col("n")).otherwise(0)).alias(f"orders_{days}"),
        F.sum(F.when(age < days, F.col("value")).otherwise(0.0)).alias(f"value_{days}"))]
    found = daily.groupBy("customer_id").agg(
        F.sum("value").alias("total_order_value"), F.sum("n").alias("order_count"), F.min(age).alias("days_since_last_order"),
        F.max(age).alias("days_since_first_order"), F.count("*").alias("order_days"), *recent)
    gap = (F.col("days_since_first_order") - F.col("days_since_last_order")) / F.greatest(F.col("order_days") - 1, F.lit(1))
    return found.where(F.col("days_since_last_order") < active_days).withColumn("average_gap", gap).select(
        "customer_id", *[F.col(c).cast("double").alias(c) for c in ORDER_FEATURES])
