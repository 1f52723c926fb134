"""Units that each product category will sell per month.

A month's forecast starts from the same month a year earlier, which carries the season.
Small categories have noisy months, so part of the forecast is the category's whole year
spread over the months as all categories together sell. Both are scaled by the growth
of all categories between the last two years, damped because a young shop's growth slows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import month_start

YEAR = 12


def category_months(order_items: DataFrame, product_view: DataFrame) -> DataFrame:
    """Units per category and month of lines with a known product and time: category, month, units.

    Lines are added up per product first, so a bestseller is one row per month and task.
    """
    per_product = (
        order_items.where("created_at is not null and product_id is not null")
        .groupBy("product_id", month_start("created_at").alias("month"))
        .agg(F.sum("quantity").alias("units"))
    )
    per_category = per_product.join(product_view.select("product_id", "category"), "product_id").groupBy("category", "month")
    return per_category.agg(F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"))


def _by_month(units: str | Column) -> Column:
    """Aggregate: a map from month to units; it has one entry per month of history."""
    return F.map_from_entries(F.collect_list(F.struct("month", units)))


def category_demand_forecast(monthly: DataFrame, own_share: float = 0.25, damping: float = 0.5) -> DataFrame:
    """Forecasts for the last twelve finished months and the next twelve: category, month, actual_units, forecast_units.

    ``monthly`` has category, month and units; its latest month is taken as unfinished and
    left out. Past months are forecast only from what came before the first of them, so
    they show how good the method is. ``own_share`` is the weight of a category's own
    month against its year spread by the common season. ``damping`` is the power to which
    growth is carried on: 1 repeats it in full, 0 expects none.
    """
    running = monthly.agg(F.max("month")).scalar()
    finished = monthly.where(F.col("month") < running)
    per_month = finished.groupBy("month").agg(F.sum("units").alias("units"))
    totals = per_month.agg(_by_month("units")).scalar()

    def year_of(units: Column, start: Column) -> Column:
        months = F.transform(F.sequence(F.lit(0), F.lit(YEAR - 1)), lambda i: F.add_months(start, i))
        return F.transform(months, lambda m: F.greatest(F.coalesce(units[m], F.lit(0)), F.lit(0)).cast("double"))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    categories = finished.groupBy("category").agg(_by_month("units").alias("own")).withColumn("all", totals)
    # One row per category and first month to forecast.
    first = F.explode(F.array(F.add_months(running, -YEAR), running))
    years = categories.select("category", "own", "all", first.alias("first"))
    years = years.withColumns(
        {
            "own_year": year_of(F.col("own"), F.add_months("first", -YEAR)),
            "all_year": year_of(F.col("all"), F.add_months("first", -YEAR)),
            "all_before": year_of(F.col("all"), F.add_months("first", -2 * YEAR)),
        }
    )
    # Months without sales a year earlier, as in a shop's first year, say nothing about growth.
    compared = F.filter(F.arrays_zip("all_year", "all_before"), lambda m: m["all_before"] > 0)
    now, before = total(F.transform(compared, lambda m: m["all_year"])), total(F.transform(compared, lambda m: m["all_before"]))
    years = years.withColumn("growth", F.when(before > 0, F.pow(now / before, F.lit(damping))).otherwise(1.0))
    months = years.select("*", F.posexplode("own_year").alias("i", "same_month"))
    season = F.coalesce(F.try_divide(F.get("all_year", F.col("i")), total(F.col("all_year"))), F.lit(0.0))
    forecast = F.col("growth") * (own_share * F.col("same_month") + (1 - own_share) * total(F.col("own_year")) * season)
    month = F.add_months("first", F.col("i"))
    actual = F.when(month < running, F.coalesce(F.col("own")[month], F.lit(0)))
    return months.select("category", month.alias("month"), actual.cast("bigint").alias("actual_units"), forecast.alias("forecast_units"))
