"""Customer segmentation and repeat purchase prediction."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.money import amount, sum_or_zero
from tillwright.functions.times import truncate_to_day
from tillwright.schema import WALK_IN_CUSTOMER, Tables
from tillwright.workspace import materialize

HORIZON_MONTHS = 6


def customer_segments(tables: Tables, today: date, num_segments: int = 5) -> DataFrame:
    """Cluster customers by the recency, frequency and monetary value (RFM) of their purchases before ``today``.

    The three features are log-transformed and standardised so that none dominates, then clustered with k-means.
    """
    rfm = (
        _get_customer_sales(tables)
        .filter(F.col("day") < F.lit(today))
        .groupBy("documento")
        .agg(
            F.datediff(F.lit(today), F.max("day")).alias("recency_days"),
            F.count("*").alias("n_ventas"),
            sum_or_zero("amount").alias("monto_total"),
        )
    )
    customers = materialize(_filter_registered_customers(rfm, tables))
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in customers.columns[1:]
    ]
    feature_stats = customers.agg(
        *(
            F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x))
            for x in log_features
        )
    ).first()
    scaled_features = [
        (x - mean) / stddev
        for x, (mean, stddev, has_variance) in zip(log_features, feature_stats)
        if has_variance
    ]
    if not scaled_features:
        return customers.withColumn("segment", F.lit(0))
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, seed=0, maxIter=40, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def predict_return_probabilities(tables: Tables, today: date) -> DataFrame:
    """Predict each customer's ``probability`` of buying within six months of ``today``, with the ``returned`` label.

    A logistic regression is trained on the two six-month periods before ``today``, to cover both seasons. Features
    are computed as of the start of each period, and the label is whether the customer bought during it. Sales from
    ``today`` onwards never leak into the probabilities.
    """
    visits = materialize(
        _filter_registered_customers(
            _get_customer_sales(tables).select("documento", "day").distinct(), tables
        )
    )
    features_df = materialize(
        _build_customer_features(visits, today, [0, HORIZON_MONTHS, 2 * HORIZON_MONTHS])
    )
    log_odds = _fit_log_odds(features_df.filter(F.col("months_ago") > 0))
    return features_df.filter(F.col("months_ago") == 0).select(
        "documento", "returned", (1 / (1 + F.exp(-log_odds))).alias("probability")
    )


def _get_customer_sales(tables: Tables) -> DataFrame:
    sales = tables["venta"].filter(
        F.isnotnull("fecha") & (F.col("cliente_fk") != WALK_IN_CUSTOMER)
    )
    return sales.select(
        F.col("cliente_fk").alias("documento"),
        truncate_to_day("fecha").alias("day"),
        amount().alias("amount"),
    )


def _filter_registered_customers(df: DataFrame, tables: Tables) -> DataFrame:
    return df.join(tables["cliente"].select("documento"), "documento")


def _build_customer_features(
    visits: DataFrame, today: date, months_ago: list[int]
) -> DataFrame:
    """Build each customer's point-in-time features (``traits``) and ``returned`` label for each cutoff date."""
    day = F.col("day")
    cutoff = F.add_months(F.lit(today), -F.col("months_ago"))
    days_before = F.when(day < cutoff, F.datediff(cutoff, day))
    visit_stats = (
        visits.withColumn("months_ago", F.explode(F.lit(months_ago)))
        .groupBy("documento", "months_ago")
        .agg(
            F.min(days_before).alias("silence"),
            F.max(days_before).alias("tenure"),
            F.count(days_before).alias("visits"),
            F.count_if(days_before <= 183).alias("visits_half_year"),
            F.count_if(days_before <= 365).alias("visits_year"),
            F.bool_or(
                (day >= cutoff) & (day < F.add_months(cutoff, HORIZON_MONTHS))
            ).alias("returned"),
        )
        .filter(F.col("visits") > 0)
    )
    missed_visits = F.col("silence") * F.col("visits") / (F.col("tenure") + 30)
    features = [
        F.log1p(x)
        for x in (
            "silence",
            "tenure",
            "visits",
            "visits_half_year",
            "visits_year",
            missed_visits,
        )
    ]
    return visit_stats.select(
        "documento", "months_ago", "returned", F.array(*features).alias("traits")
    )


def _fit_log_odds(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return its log-odds as a column expression over ``traits``.

    Falls back to the log-odds of the smoothed base rate if either class is missing from the training data.
    """
    num_positive, num_negative = training_df.agg(
        F.count_if("returned"), F.count_if(~F.col("returned"))
    ).first()
    if not (num_positive and num_negative):
        return F.log(F.lit((num_positive + 1) / (num_negative + 1)))
    labelled_df = training_df.withColumns(
        {
            "features": array_to_vector("traits"),
            "label": F.col("returned").cast("double"),
        }
    )
    model = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4).fit(labelled_df)
    # Round the weights to six decimals to remove noise from non-deterministic floating-point summation order.
    weights = model.coefficients.toArray().round(6).tolist()
    terms = (weight * F.col("traits")[index] for index, weight in enumerate(weights))
    return sum(terms, F.lit(round(model.intercept, 6)))
