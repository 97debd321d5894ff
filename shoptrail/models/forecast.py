"""Forecast daily units sold per category."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
)

from shoptrail.functions.measures import safe_divide
from shoptrail.sources.scratch import checkpointed, create_local_dataframe

HORIZON_DAYS = 14

# Half-lives, in days, for the exponential decay of observation weights.
TREND_HALF_LIFE = 180
SHARE_HALF_LIFE = 90

# A day is an outlier if its residual in the initial fit exceeds this multiple of the RMSE.
OUTLIER_THRESHOLD = 2.5

RESULT_COLUMNS = {
    "category": "string",
    "date": "date",
    "actual_units": "bigint",
    "forecast_units": "double",
}


def category_forecast(
    sales: DataFrame, horizon: int = HORIZON_DAYS, held_out: int = HORIZON_DAYS
) -> DataFrame:
    """Return forecast and actual units per category for ``horizon`` days.

    The forecast begins with the table's last ``held_out`` days, which are excluded from training.
    With no holdout, it begins the day after the latest date.

    Daily sales per category are too noisy to model directly, so trend and weekly seasonality are
    fitted on shop totals, and the forecast is allocated to categories by recency-weighted share.
    """
    daily = checkpointed(
        sales.groupBy("category", "date").agg(F.sum("units_sold").alias("units"))
    )
    min_date, max_date = daily.agg(F.min("date"), F.max("date")).first()
    if max_date is None or (max_date - min_date).days < held_out:
        return create_local_dataframe(sales.sparkSession, [], RESULT_COLUMNS)
    dates = [
        max_date + dt.timedelta(days=offset + 1 - held_out) for offset in range(horizon)
    ]
    history = daily.filter(col("date") < dates[0])
    history = history.withColumn("units", greatest("units", lit(0)))

    decay = F.pow(0.5, datediff(lit(dates[0]), "date") / SHARE_HALF_LIFE)
    categories = history.groupBy("category").agg(
        F.sum(col("units") * decay).alias("recent")
    )
    share = safe_divide("recent", categories.agg(F.sum("recent")).scalar())
    total_forecast = map_from_arrays(
        lit(dates), lit(_forecast_total_units(history, dates))
    )
    forecasts = categories.select("category", share.alias("share")).select(
        "*", explode(total_forecast).alias("date", "shop_units")
    )
    return forecasts.join(daily, ["category", "date"], "left").select(
        "category",
        "date",
        coalesce("units", lit(0)).alias("actual_units"),
        (col("share") * col("shop_units")).alias("forecast_units"),
    )


def _forecast_total_units(history: DataFrame, dates: list[dt.date]) -> list[float]:
    """Forecast total units across all categories for the given dates.

    Regresses log daily units on time and weekday, then refits without outliers such as promotions
    and outages. Dates without sales are treated as missing data. The trend is extrapolated for one
    horizon beyond the last loaded date and held constant after that.
    """
    totals = (
        history.groupBy("date").agg(F.sum("units").alias("units")).filter("units > 0")
    )
    last_loaded_date = totals.agg(F.max("date")).first()[0] or dates[0]
    years = least(datediff("date", lit(last_loaded_date)), lit(len(dates))) / 365
    weekday_one_hot = (
        (F.weekday("date") == weekday).cast("double") for weekday in range(7)
    )
    features = array_to_vector(array(years, *weekday_one_hot)).alias("features")
    weight = F.pow(0.5, -365 * years / TREND_HALF_LIFE).alias("weight")
    train_df = checkpointed(
        totals.select(features, log("units").alias("label"), weight)
    )
    min_units, max_units = train_df.agg(
        exp(F.min("label")), exp(F.max("label"))
    ).first()
    if min_units == max_units:
        return [max_units or 0.0] * len(dates)

    estimator = LinearRegression(
        solver="normal", weightCol="weight", regParam=1e-4, standardization=False
    )
    initial_model = estimator.fit(train_df)
    max_residual = OUTLIER_THRESHOLD * initial_model.summary.rootMeanSquaredError
    inliers = initial_model.transform(train_df).filter(
        F.abs(col("label") - col("prediction")) <= max_residual
    )
    model = estimator.fit(inliers.drop("prediction"))
    future_df = create_local_dataframe(
        history.sparkSession, zip(dates), {"date": "date"}
    ).select("date", features)
    predictions = dict(
        model.transform(future_df).select("date", exp("prediction")).collect()
    )
    return [predictions[date] for date in dates]
