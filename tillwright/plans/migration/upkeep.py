"""Update stored rows from the log. The migration is insert-only, so rerunning it never applies these corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.plans.changes.cities import build_missing_cities
from tillwright.plans.migration import dimensions
from tillwright.schema import CITY, CUSTOMER, UNDEFINED_PROVINCE
from tillwright.sources.store import Store
from tillwright.workspace import materialize

NAMELESS_CUSTOMERS = "nameless_customers"


def upsert_customers(log: DataFrame, store: Store) -> tuple[Store, DataFrame]:
    """Upsert customers from their latest log rows, inserting any missing cities.

    A latest row with a null name is skipped and quarantined in ``nameless_customers``. Returns the new
    store and all customers with the ``action`` taken: inserted, updated, unchanged or kept.
    """
    latest_customers = materialize(dimensions.customers(log))
    valid_customers = latest_customers.filter(F.isnotnull("nombre"))
    attributes = F.struct(*(field.name for field in CUSTOMER.attributes))
    action = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.isnull("logged"), "kept")
        .when(F.col("logged") == F.col("stored"), "unchanged")
        .otherwise("updated")
    )
    merged_customers = materialize(
        store[CUSTOMER.name]
        .select("documento", attributes.alias("stored"))
        .join(
            valid_customers.select("documento", attributes.alias("logged")),
            "documento",
            "full",
        )
        .select(
            "documento",
            F.coalesce("logged", "stored").alias("values"),
            action.alias("action"),
        )
        .select("documento", "values.*", "action")
    )
    changed_customers = merged_customers.filter(
        F.col("action").isin("inserted", "updated")
    )
    updated_store = store.commit(
        replace={
            CUSTOMER.name: merged_customers,
            NAMELESS_CUSTOMERS: latest_customers.filter(F.isnull("nombre")),
        },
        append={CITY.name: build_missing_cities(store[CITY.name], changed_customers)},
    )
    return updated_store, merged_customers


def repair_provinces(log: DataFrame, store: Store) -> tuple[Store, DataFrame]:
    """Backfill the undefined provinces of automatically inserted cities from the log.

    Returns the new store and all cities with a ``repaired`` flag.
    """
    known_provinces = (
        dimensions.extract_city_province_pairs(log)
        .filter(F.col("departamento") != UNDEFINED_PROVINCE)
        .groupBy("nombre")
        .agg(F.max("departamento").alias("logged"))
    )
    new_province = F.when(F.col("departamento") == UNDEFINED_PROVINCE, F.col("logged"))
    updated_cities = materialize(
        store[CITY.name]
        .join(known_provinces, "nombre", "left")
        .withColumns(
            {
                "departamento": F.coalesce(new_province, "departamento"),
                "repaired": new_province.isNotNull(),
            }
        )
        .drop("logged")
    )
    return store.commit(replace={CITY.name: updated_cities}), updated_cities
