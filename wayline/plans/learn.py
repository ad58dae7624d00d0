"""Learning from reporting behaviour with Spark MLlib.

* :func:`vehicle_type_classifier` learns catalog vehicle types from per-vehicle
  features of the feed and predicts a type for every reporting vehicle.
* :func:`slot_activity_forecast` forecasts a day's distinct vehicles per slot
  and type from the days before, choosing its averaging window on the last
  known day.
* :func:`vehicle_profile_clusters` groups vehicles by their 24-hour profile.

Features are built with aggregations and pivots over the whole feed; model
fitting and scoring run distributed in MLlib.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.times import calendar_day
from wayline.operators.bits import bit_counts
from wayline.plans.activity import vehicle_activity
from wayline.plans.catalog import catalog_current
from wayline.plans.telemetry import telemetry_load, with_flag_words, with_report_time, with_vehicle_key
from wayline.session import checkpoint

HOURS = list(range(24))
BITS = list(range(32))
SEED = 7


def _hour_profile(records: DataFrame) -> DataFrame:
    """Per vehicle: share of its timed records in each hour of day, h0..h23."""
    timed = records.where("time_valid").withColumn("hour", F.floor(F.col("minute_of_day") / 60).cast("int"))
    counts = timed.groupBy("vehicle_key").pivot("hour", HOURS).count().na.fill(0)
    total = sum((F.col(str(h)) for h in HOURS), F.lit(0))
    return counts.select(
        "vehicle_key", *[(F.col(str(h)) / F.greatest(total, F.lit(1))).alias(f"h{h}") for h in HOURS]
    )


def _bit_profile(records: DataFrame, word: str, prefix: str) -> DataFrame:
    """Per vehicle: share of its records with each bit of ``word`` set."""
    counts = bit_counts(records, word, ["vehicle_key"], total_name="_n").withColumn(
        "share", F.col("record_count") / F.col("_n")
    )
    wide = counts.groupBy("vehicle_key").pivot("bit_index", BITS).agg(F.first("share")).na.fill(0.0)
    return wide.select("vehicle_key", *[F.col(str(b)).alias(f"{prefix}{b}") for b in BITS])


def vehicle_features(feed: DataFrame) -> DataFrame:
    """Per reporting vehicle: volume, day coverage, hourly profile and bit shares."""
    records = with_report_time(with_flag_words(with_vehicle_key(telemetry_load(feed)), strict=False))
    volume = records.groupBy("vehicle_key").agg(
        F.log1p(F.count(F.lit(1))).alias("log_records"),
        F.count_distinct("day").alias("days"),
        F.avg(F.col("time_valid").cast("double")).alias("valid_share"),
        F.count_distinct("day", "slot").alias("_cells"),
    ).withColumn("slots_per_day", F.col("_cells") / F.greatest(F.col("days"), F.lit(1))).drop("_cells")
    status = records.where(F.col("status_word").isNotNull())
    alarm = records.where(F.col("alarm_word").isNotNull())
    return (
        volume.join(_hour_profile(records), "vehicle_key", "left")
        .join(_bit_profile(status, "status_word", "s"), "vehicle_key", "left")
        .join(_bit_profile(alarm, "alarm_word", "a"), "vehicle_key", "left")
        .na.fill(0.0)
    )


FEATURES = (
    ["log_records", "days", "valid_share", "slots_per_day"]
    + [f"h{h}" for h in HOURS]
    + [f"s{b}" for b in BITS]
    + [f"a{b}" for b in BITS]
)


def vehicle_type_classifier(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Predicted vehicle type for every reporting vehicle, with label and test flag.

    Labels are current catalog types other than the text ``null``; vehicles
    whose winning catalog line number is divisible by 5 form the test set and
    are left out of training.
    """
    labels = (
        catalog_current(catalog)
        .where(F.col("vehicle_type") != "null")
        .select("vehicle_key", F.col("vehicle_type").alias("label"), (F.col("line_no") % 5 == 0).alias("_test"))
    )
    # One row per vehicle, materialised once: fitting and scoring read it
    # several times and must not re-read the feed each time.
    data = checkpoint(
        vehicle_features(feed).join(labels, "vehicle_key", "left").withColumn(
            "in_test", F.coalesce(F.col("_test"), F.lit(False))
        )
    )
    train = data.where(F.col("label").isNotNull() & ~F.col("in_test"))
    if train.isEmpty():
        raise ValueError("no labelled vehicle outside the test set to learn from")
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label_idx", numTrees=100, maxDepth=8, seed=SEED
    )
    fitted = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    label_names = fitted.stages[0].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=label_names)
    scored = to_name.transform(fitted.stages[2].transform(fitted.stages[1].transform(data)))
    return scored.select("vehicle_key", "predicted_type", "label", "in_test")


FORECAST_DAY = "2024-03-14"
FIRST_DAY = "2024-03-01"
# Averaging windows tried, in days; a window of 1 is yesterday's value.
WINDOWS = (1, 3, 7, 14)


def _window_forecast(daily: DataFrame, grid: DataFrame, target: str, window: int) -> DataFrame:
    """Mean of the ``window`` days before ``target`` per (slot, type), absent days as 0."""
    recent = daily.where(
        (F.col("date") < F.to_date(F.lit(target)))
        & (F.col("date") >= F.date_sub(F.to_date(F.lit(target)), window))
    )
    sums = recent.groupBy("slot", "vehicle_type").agg(F.sum("vehicle_count").alias("_s"))
    return grid.join(sums, ["slot", "vehicle_type"], "left").select(
        "slot", "vehicle_type", (F.coalesce(F.col("_s"), F.lit(0)) / window).cast("double").alias("forecast")
    )


def slot_activity_forecast(
    feed: DataFrame, catalog: DataFrame, day: str = FORECAST_DAY, first_day: str = FIRST_DAY
) -> DataFrame:
    """Forecast and actual distinct vehicles per slot and type for ``day``, from the days since ``first_day``.

    The forecast is the mean over the preceding days, with the window
    length chosen by the smallest mean absolute error when forecasting the
    day before ``day`` from the days before that.
    """
    activity = vehicle_activity(feed, catalog).where(
        (F.col("day") >= first_day) & (F.col("day") <= day)
    )
    daily = checkpoint(
        activity.select(calendar_day(F.col("day")).alias("date"), "slot", "vehicle_type", "vehicle_count").where(
            F.col("date").isNotNull()
        )
    )
    training = daily.where(F.col("date") < F.to_date(F.lit(day)))
    grid = training.select("vehicle_type").distinct().select(
        F.explode(F.sequence(F.lit(0), F.lit(288))).alias("slot"), "vehicle_type"
    )

    def actual_for(target: str) -> DataFrame:
        got = daily.where(F.col("date") == F.to_date(F.lit(target)))
        return grid.join(got.select("slot", "vehicle_type", "vehicle_count"), ["slot", "vehicle_type"], "left").select(
            "slot", "vehicle_type", F.coalesce("vehicle_count", F.lit(0)).cast("long").alias("actual")
        )

    validation_day = training.agg(F.max("date")).first()[0]
    best = WINDOWS[0]
    if validation_day is not None:
        target = validation_day.isoformat()
        truth = actual_for(target)
        errors = {}
        for w in WINDOWS:
            f = _window_forecast(training, grid, target, w)
            errors[w] = f.join(truth, ["slot", "vehicle_type"]).agg(
                F.avg(F.abs(F.col("forecast") - F.col("actual")))
            ).first()[0]
        best = min(WINDOWS, key=lambda w: (errors[w] if errors[w] is not None else float("inf"), w))
    forecast = _window_forecast(training, grid, day, best)
    return forecast.join(actual_for(day), ["slot", "vehicle_type"]).select(
        "slot", "vehicle_type", "forecast", "actual"
    )


CLUSTERS = 4
NIGHT_HOURS = [0, 1, 2, 3, 4, 5, 22, 23]


def vehicle_profile_clusters(feed: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """K-means clusters of vehicles' 24-hour activity profiles.

    Returns vehicle_key, cluster, records (timed), night_share (records
    between 22:00 and 06:00), peak_hour, and the cluster's mean night share
    so that clusters read as night haulage or day work.
    """
    records = with_report_time(with_vehicle_key(telemetry_load(feed)))
    volume = records.where("time_valid").groupBy("vehicle_key").agg(F.count(F.lit(1)).alias("records"))
    profile = checkpoint(_hour_profile(records).join(volume, "vehicle_key"))
    hour_cols = [f"h{h}" for h in HOURS]
    assembled = VectorAssembler(inputCols=hour_cols, outputCol="features").transform(profile)
    model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster").fit(assembled)
    clustered = model.transform(assembled)
    night = sum((F.col(f"h{h}") for h in NIGHT_HOURS), F.lit(0.0))
    hours = F.array(*[F.struct(F.col(f"h{h}").alias("share"), F.lit(h).alias("hour")) for h in HOURS])
    out = clustered.select(
        "vehicle_key",
        F.col("cluster").cast("int").alias("cluster"),
        night.alias("night_share"),
        F.array_max(hours)["hour"].alias("peak_hour"),
        vector_to_array("features").alias("_f"),
    ).drop("_f")
    means = out.groupBy("cluster").agg(F.avg("night_share").alias("cluster_night_share"))
    return out.join(profile.select("vehicle_key", "records"), "vehicle_key").join(means, "cluster").select(
        "vehicle_key", "cluster", "records", "night_share", "peak_hour", "cluster_night_share"
    )
