"""Entity resolution: duplicate customer records and spelling variants of city names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.graphs import connected_components
from tillwright.operators.skew import lookup_join
from tillwright.plans.changes.references import count_references
from tillwright.schema import CITY, Tables
from tillwright.workspace import materialize


def group_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Return each customer with the minimum document number and the size of their duplicate group.

    Two customers match if their document numbers or their phone numbers have the same digits. Values without a
    non-zero digit are placeholders and never match. Groups are the connected components of the match graph.
    Customers sharing a value are linked to the one with the minimum document number, to avoid generating all pairs.
    """
    identifiers = (
        customers.selectExpr(
            "documento AS a", "posexplode(array(documento, telefono)) AS (kind, value)"
        )
        .select("a", "kind", F.regexp_replace("value", "[^0-9]+", "").alias("digits"))
        .filter(F.col("digits").rlike("[1-9]"))
    )
    match_keys = identifiers.groupBy("kind", "digits").agg(
        F.min("a").alias("b"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        identifiers, match_keys.filter(F.col("holders") > 1), ["kind", "digits"]
    ).filter("a != b")

    components = materialize(connected_components(edges))
    group_stats = components.groupBy("component").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    customer_groups = lookup_join(
        components, group_stats, "component"
    ).withColumnRenamed("node", "documento")
    return customers.join(customer_groups, "documento", "left").selectExpr(
        "documento",
        "coalesce(lowest, documento) AS group_documento",
        "coalesce(size, 1) AS group_size",
    )


def city_spellings(tables: Tables) -> DataFrame:
    """Return city name variants with their most referenced spelling as ``preferred``.

    Variants differ only in case, accents, spaces or Unicode form. Automatic registration creates a city record
    for every misspelling, which splits the city's rows in reports.
    """
    ref_counts = (
        count_references(tables, (CITY,))
        .groupBy(F.col("clave").alias("nombre"))
        .agg(F.sum("n_rows").alias("uses"))
    )
    normalised_name = F.collate(
        F.trim(F.regexp_replace("nombre", " +", " ")), "UNICODE_CI_AI"
    )
    cities = (
        tables[CITY.name]
        .join(ref_counts, "nombre", "left")
        .fillna(0)
        .withColumn("plain_name", normalised_name)
    )
    preferred_name = F.min_by("nombre", F.struct(-F.col("uses"), "nombre")).alias(
        "preferred"
    )
    return (
        cities.join(cities.groupBy("plain_name").agg(preferred_name), "plain_name")
        .filter(F.col("nombre") != F.col("preferred"))
        .selectExpr("nombre", "departamento", "uses AS n_links", "preferred")
    )
