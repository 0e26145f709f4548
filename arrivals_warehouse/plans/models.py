"""Forecasts, port segments and visa-category prediction from the arrival records.

All three run on Spark: the forecast is a grouped least-squares fit, the
segments come from Spark ML's k-means over per-port mix vectors, and the
prediction is a Spark ML pipeline trained and scored on distributed records.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import sas_date, whole
from ..operators import bounded_broadcast, tasks_for
from .records import dedupe_arrival_records

VISA_IDS = [1, 2, 3]


def monthly_port_travellers(arrivals: DataFrame) -> DataFrame:
    """Distinct travellers per port and file month, from a port's first month to the table's last.

    Months without travellers count 0; `t` numbers months continuously (year * 12 + month - 1).
    """
    counts = (
        arrivals.select("i94port", (whole("i94yr") * 12 + whole("i94mon") - 1).alias("t"), "cicid")
        .where(F.col("t").isNotNull())
        .groupBy("i94port", "t")
        .agg(F.count_distinct("cicid").alias("travellers"))
    )
    first = counts.groupBy("i94port").agg(F.min("t").alias("first"))
    last = counts.agg(F.max("t").alias("last"))
    grid = first.join(F.broadcast(last)).select("i94port", F.explode(F.sequence("first", "last")).alias("t"))
    return grid.join(counts, ["i94port", "t"], "left").select(
        "i94port", "t", F.coalesce("travellers", F.lit(0)).cast("bigint").alias("travellers")
    )


def forecast_monthly_arrivals(arrivals: DataFrame) -> DataFrame:
    """Distinct travellers per port in the month after the last file month of the whole table.

    The trend is the ordinary least-squares line through (month, travellers) over
    all of a port's months, fitted with Spark's regression aggregates; a port with one
    month of history is forecast flat. Forecasts are not negative.
    """
    return forecast_from_monthly(monthly_port_travellers(arrivals))


def forecast_backtest(arrivals: DataFrame) -> DataFrame:
    """The table's last month forecast from the months before it, beside what happened.

    Ports that first appear in that month have nothing to learn from and are left out.
    Returns `(i94port, year, month, actual, forecast, abs_error)`.
    """
    monthly = monthly_port_travellers(arrivals)
    with_last = monthly.join(F.broadcast(monthly.agg(F.max("t").alias("last_t"))))
    earlier = with_last.where(F.col("t") < F.col("last_t")).select("i94port", "t", "travellers")
    actual = with_last.where(F.col("t") == F.col("last_t")).select("i94port", F.col("travellers").alias("actual"))
    return forecast_from_monthly(earlier).join(actual, "i94port").select(
        "i94port", "year", "month", "actual", "forecast", F.abs(F.col("forecast") - F.col("actual")).alias("abs_error")
    )


def forecast_from_monthly(monthly: DataFrame) -> DataFrame:
    """The trend forecast for the month after each port's last month of `monthly` (i94port, t, travellers)."""
    fits = monthly.groupBy("i94port").agg(
        F.count(F.lit(1)).alias("history_months"),
        F.max("t").alias("last_t"),
        F.max_by("travellers", "t").alias("last_travellers"),
        F.avg("travellers").alias("mean_travellers"),
        F.regr_slope("travellers", "t").alias("slope"),
        F.regr_intercept("travellers", "t").alias("intercept"),
    )
    next_t = F.col("last_t") + 1
    trend = F.col("intercept") + F.col("slope") * next_t
    forecast = F.when(F.col("slope").isNull(), F.col("mean_travellers")).otherwise(trend)
    return fits.select(
        "i94port",
        (F.floor(next_t / 12)).cast("int").alias("year"),
        (F.pmod(next_t, F.lit(12)) + 1).cast("int").alias("month"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast"),
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("trend_per_month"),
        F.col("history_months").cast("bigint").alias("history_months"),
        "last_travellers",
    )


def port_mix_features(arrivals: DataFrame) -> DataFrame:
    """Per port: shares of distinct travellers by country of citizenship and by visa category.

    Countries are numbered densely over the codes present; each port's country
    shares become a fixed-length array (one slot per country code, a bounded
    code list), followed by the three visa-category shares.
    """
    people = arrivals.select(
        "i94port", whole("i94cit").alias("code"), whole("i94visa").alias("visa"), "cicid"
    )
    totals = people.groupBy("i94port").agg(F.count_distinct("cicid").alias("travellers"))
    by_country = people.groupBy("i94port", "code").agg(F.count_distinct("cicid").alias("n"))
    codes = by_country.select("code").distinct().where(F.col("code").isNotNull())
    codes = codes.select(
        "code",
        (F.dense_rank().over(Window.orderBy("code")) - 1).cast("int").alias("slot"),
    )
    slots = by_country.join(bounded_broadcast(codes), "code").join(totals, "i94port").select(
        "i94port", "code", "slot", (F.col("n") / F.col("travellers")).alias("share"), "n"
    )
    # A port whose travellers all lack a country has no slots; its country shares are 0.
    mixes = slots.groupBy("i94port").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "share"))).alias("mix"),
        F.max_by("code", F.struct("n", -F.col("code"))).alias("top_country"),
    )
    by_visa = (
        people.groupBy("i94port").pivot("visa", VISA_IDS).agg(F.count_distinct("cicid"))
        .join(totals, "i94port")
    )
    visa_shares = [
        F.coalesce(F.col(str(v)) / F.col("travellers"), F.lit(0.0)).alias(f"visa_{v}") for v in VISA_IDS
    ]
    visas = by_visa.select("i94port", "travellers", *visa_shares)
    width = codes.agg(F.count(F.lit(1)).cast("int").alias("width"))
    places = F.slice(F.sequence(F.lit(0), F.col("width")), F.lit(1), F.col("width"))
    dense = F.transform(places, lambda i: F.coalesce(F.col("mix")[i], F.lit(0.0)))
    return visas.join(mixes, "i94port", "left").join(F.broadcast(width)).select(
        "i94port",
        F.col("travellers").cast("bigint").alias("travellers"),
        "top_country",
        *[f"visa_{v}" for v in VISA_IDS],
        F.concat(dense, F.array(*[F.col(f"visa_{v}") for v in VISA_IDS])).alias("features"),
    )


def cluster_ports_by_origin_mix(arrivals: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Segments of ports with similar mixes of countries and visa categories (k-means)."""
    features = port_mix_features(arrivals).withColumn("vector", array_to_vector("features"))
    features = features.checkpoint(eager=True)
    n = features.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="vector", predictionCol="segment").fit(features)
    scored = model.transform(features)
    return scored.select(
        "i94port",
        F.col("segment").cast("int").alias("segment"),
        "travellers",
        "top_country",
        F.col("visa_1").alias("business_share"),
        F.col("visa_2").alias("pleasure_share"),
        F.col("visa_3").alias("student_share"),
    )


def visa_training_rows(arrivals: DataFrame) -> DataFrame:
    """One current row per record with the features used to predict its visa category."""
    current = dedupe_arrival_records(arrivals)
    stay = F.datediff(sas_date("depdate"), sas_date("arrdate"))
    return current.select(
        "cicid",
        whole("i94visa").alias("label_id"),
        F.coalesce(F.when(F.col("i94bir") >= 0, F.col("i94bir")), F.lit(-1.0)).alias("age"),
        F.when(F.col("i94bir").isNull() | (F.col("i94bir") < 0), 1.0).otherwise(0.0).alias("age_missing"),
        F.coalesce(stay.cast("double"), F.lit(-1.0)).alias("stay_days"),
        F.when(stay.isNull(), 1.0).otherwise(0.0).alias("stay_missing"),
        F.coalesce("gender", F.lit("?")).alias("gender"),
        F.coalesce(whole("i94cit").cast("string"), F.lit("?")).alias("country"),
        F.coalesce("i94port", F.lit("?")).alias("port"),
        F.coalesce(whole("i94mode").cast("string"), F.lit("?")).alias("mode"),
    ).where(F.col("label_id").isNotNull())


def predict_visa_category(
    arrivals: DataFrame, holdout: float = 0.2, seed: int = 11, max_iter: int = 50
) -> DataFrame:
    """Trains a multinomial logistic regression on most records and predicts the held-out rest.

    Categorical features (gender, country, port, mode) are one-hot encoded;
    unseen categories in held-out rows fall into a shared slot. Returns one row
    per held-out record: its cicid, actual and predicted category and the
    probability of the predicted one.
    """
    rows = visa_training_rows(arrivals).withColumn("label", (F.col("label_id") - 1).cast("double"))
    rows = rows.where(F.col("label_id").isin(VISA_IDS))
    tasks = tasks_for(arrivals)
    if tasks > 1:
        # The random split sorts the rows of each task, which would grow with the files that a task reads.
        rows = rows.repartition(tasks, *rows.columns)
    rows = rows.checkpoint(eager=True)
    train, test = rows.randomSplit([1.0 - holdout, holdout], seed=seed)
    cats = ["gender", "country", "port", "mode"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(
        inputCols=["age", "age_missing", "stay_days", "stay_missing"] + [f"{c}_oh" for c in cats],
        outputCol="features",
    ))
    stages.append(LogisticRegression(maxIter=max_iter, regParam=0.001, family="multinomial"))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    return scored.select(
        "cicid",
        F.col("label_id").cast("int").alias("i94visa"),
        (F.col("prediction") + 1).cast("int").alias("predicted"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )
