"""Sales trends and forecasts by country."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lag, lit, when

from wharfline.functions.dates import month_index, month_start
from wharfline.operators.series import fill_gaps
from wharfline.reports.orders import filter_dated_orders, filter_orders_between
from wharfline.reports.sales import join_order_totals

# Revenue below half a cent is effectively zero and cannot be the denominator of a growth ratio.
_MIN_REVENUE = 0.005


def monthly_revenue_growth(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return gap-filled monthly revenue per country with month- and year-over-year ratios."""
    orders_with_month = filter_dated_orders(orders).withColumn(
        "month", month_index("order_day")
    )
    monthly_totals = (
        join_order_totals(orders_with_month, customers, ["month"])
        .groupBy("country", "month")
        .agg(F.sum("orders").alias("orders"), F.sum("amount").alias("revenue"))
    )

    def growth_ratio(lag_months: int) -> Column:
        baseline = lag("revenue", lag_months).over(
            Window.partitionBy("country").orderBy("month")
        )
        return when(baseline >= _MIN_REVENUE, col("revenue") / baseline)

    return (
        fill_gaps(monthly_totals, ["country"], "month")
        .fillna(0, ["orders", "revenue"])
        .select(
            "country",
            month_start("month").alias("month_start"),
            "orders",
            "revenue",
            growth_ratio(1).alias("month_ratio"),
            growth_ratio(12).alias("year_ratio"),
        )
    )


def order_volume_forecast(
    orders: DataFrame,
    customers: DataFrame,
    first_day: date,
    last_day: date,
    days_ahead: int = 28,
) -> DataFrame:
    """Forecast daily orders per country, training on ``first_day`` to ``last_day`` inclusive.

    The model is a least-squares linear trend with one intercept per weekday. Days without orders
    count as zero, and ``fit_error`` is the in-sample RMSE. Centering both time and order counts on
    their weekday means leaves only the slope to estimate, so all countries are fitted at once
    using aggregations.
    """
    history_days = (last_day - first_day).days + 1
    if history_days < 8 or days_ahead < 1:
        raise ValueError(
            "a forecast needs more than a week of history and at least one day ahead"
        )
    history = filter_orders_between(orders, first_day, last_day)
    daily_counts = (
        join_order_totals(history, customers, ["order_day"])
        .groupBy("country", datediff("order_day", lit(first_day)).alias("day"))
        .agg(F.sum("orders").alias("orders"))
    )
    return orders.sparkSession.sql(
        """
        WITH history AS (
            SELECT country, day, day % 7 AS weekday, coalesce(by_day[day], 0) AS orders
            FROM (
                SELECT country, map_from_entries(collect_list((day, orders))) AS by_day
                FROM {daily}
                GROUP BY country
            )
            LATERAL VIEW explode(sequence(0, :history_days - 1)) AS day
        ),
        centred AS (
            SELECT *, avg(day) OVER same_weekday AS mean_day,
                   avg(orders) OVER same_weekday AS level
            FROM history
            WINDOW same_weekday AS (PARTITION BY country, weekday)
        ),
        sloped AS (
            SELECT *,
                   regr_slope(orders - level, day - mean_day) OVER (PARTITION BY country) AS slope
            FROM centred
        ),
        models AS (
            SELECT country, max(slope) AS slope,
                   sqrt(avg(pow(orders - level - slope * (day - mean_day), 2))) AS fit_error,
                   map_from_entries(
                       collect_list((weekday, level - slope * mean_day)) FILTER (WHERE day < 7)
                   ) AS intercepts
            FROM sloped
            GROUP BY country
        )
        SELECT country, date_add(:first_day, day) AS forecast_day,
               intercepts[day % 7] + slope * day AS expected_orders, fit_error
        FROM models
        LATERAL VIEW explode(sequence(:history_days, :history_days + :days_ahead - 1)) AS day
        """,
        args={
            "first_day": first_day,
            "history_days": history_days,
            "days_ahead": days_ahead,
        },
        daily=daily_counts,
    )
