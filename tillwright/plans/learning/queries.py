"""Entry points for the ML jobs. Each takes a Spark session and a store folder."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillwright.plans.learning import (
    baskets,
    categories,
    customers,
    forecast,
    recommendations,
)
from tillwright.schema import PRODUCT, SALE
from tillwright.sources.store import Store


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find sets of products frequently bought in the same visit."""
    return baskets.find_frequent_itemsets(Store.open(spark, folder)[SALE.name])


def product_category_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each product's category from its name."""
    return categories.predict_categories(Store.open(spark, folder)[PRODUCT.name])


def demand_forecast(
    spark: SparkSession, folder: str, first_day: date = date(2024, 12, 1)
) -> DataFrame:
    """Forecast a month of daily units per category from historical sales."""
    return forecast.demand_forecast(Store.open(spark, folder), first_day)


def customer_return_model(
    spark: SparkSession, folder: str, as_of_date: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict each customer's probability of a repeat purchase within six months."""
    return customers.predict_return_probabilities(Store.open(spark, folder), as_of_date)


def customer_segments(
    spark: SparkSession, folder: str, as_of_date: date = date(2025, 1, 1)
) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return customers.customer_segments(Store.open(spark, folder), as_of_date)


def product_recommendations(
    spark: SparkSession, folder: str, until: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Recommend ten products per customer, excluding those already purchased."""
    return recommendations.recommend_products(Store.open(spark, folder), until)
