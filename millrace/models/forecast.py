"""Day-ahead indoor temperature forecasts for each room."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.quantiles import exact_quantiles
from millrace.plans.temperature.readings import clean_readings
from millrace.scratch import materialize

# A larger deviation from the room's baseline indicates a heating fault, a poor predictor of the next day.
FAULT_THRESHOLD_DEGREES = 6.0


def forecast_rooms(readings: DataFrame, start_date: date) -> DataFrame:
    """Return each room's actual and predicted daily median temperature from `start_date` onward.

    A single autoregressive model, shared by all rooms and trained on days before `start_date`,
    predicts each day's deviation from the room's baseline using earlier deviations. The windows run
    over daily medians, so each room's partition has at most one row per day.
    """
    daily_medians = exact_quantiles(
        clean_readings(readings),
        "temp",
        {"actual_temp": 0.5},
        ["room_id", "noted_date"],
    )
    is_train = F.col("noted_date") < start_date
    room_window = Window.partitionBy("room_id")
    deviation = F.col("actual_temp") - F.col("normal")

    def trailing_window(num_rows: int) -> Window:
        return room_window.orderBy("noted_date").rowsBetween(-num_rows, -1)

    features = {
        "previous": F.zeroifnull(
            F.last("label", ignorenulls=True).over(trailing_window(3))
        ),
        "recent": F.zeroifnull(F.avg("label").over(trailing_window(3))),
        "week": F.zeroifnull(F.avg("label").over(trailing_window(7))),
    }
    history = materialize(
        daily_medians.withColumn(
            "normal",
            F.percentile(F.when(is_train, F.col("actual_temp")), 0.5).over(room_window),
        )
        .filter(F.isnotnull("normal"))
        .withColumn(
            "label", F.when(F.abs(deviation) <= FAULT_THRESHOLD_DEGREES, deviation)
        )
        .withColumns(features)
    )

    train_df = history.filter(is_train & F.isnotnull("label"))
    forecast_df = history.filter(~is_train)
    if train_df.filter(F.col("label") != 0).isEmpty():
        forecast_df = forecast_df.withColumn("prediction", F.col("previous"))
    else:
        stages = [
            VectorAssembler(inputCols=list(features), outputCol="features"),
            LinearRegression(solver="normal", regParam=0.01),
        ]
        forecast_df = Pipeline(stages=stages).fit(train_df).transform(forecast_df)
    predicted_temp = (F.col("normal") + F.col("prediction")).alias("predicted_temp")
    return forecast_df.select("room_id", "noted_date", "actual_temp", predicted_temp)
