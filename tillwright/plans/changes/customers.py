"""Apply only the pending customer statements, independently of the other master tables' statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.replay import get_final_rows, merge, replay_statements
from tillwright.operators.skew import lookup_join
from tillwright.plans.changes import pending
from tillwright.plans.changes.cities import build_missing_cities
from tillwright.schema import CITY, CUSTOMER, DELETE, MASTER_STATEMENTS, SALE
from tillwright.sources.store import Store
from tillwright.workspace import materialize


def apply_customer_changes(store: Store, statements: DataFrame) -> Store:
    """Apply customer inserts, updates and deletes in ``seq`` order. Primary key changes stay pending.

    A customer with sales cannot be deleted. Missing cities referenced by written rows are added to the city table.
    """
    customer_statements = statements.filter(
        (F.col("tabla") == CUSTOMER.name) & F.isnull("clave_nueva")
    )
    unprocessed = pending.validate_statements(
        CUSTOMER,
        pending.get_unprocessed_statements(
            store, MASTER_STATEMENTS, customer_statements
        ),
    )
    customers_with_sales = (
        store[SALE.name]
        .selectExpr("cliente_fk AS documento", "true AS has_sales")
        .distinct()
    )
    is_restricted_delete = pending.is_operation(DELETE) & F.col("has_sales")
    validated = materialize(
        pending.reject_where(
            lookup_join(unprocessed, customers_with_sales, "documento", "left"),
            is_restricted_delete,
            pending.IN_USE,
        )
    )

    valid = validated.filter(F.isnull("reason")).select(
        "seq", "operacion", "columnas", *CUSTOMER.columns
    )
    update_conditions = {
        field.name: pending.specifies_column(field.name)
        for field in CUSTOMER.attributes
    }
    affected_customers = materialize(
        store[CUSTOMER.name].join(
            valid.select("documento").distinct(), "documento", "left_semi"
        )
    )
    replayed = materialize(
        replay_statements(affected_customers, valid, "documento", update_conditions)
    )
    applied = replayed.filter("applied")
    return store.commit(
        replace={
            CUSTOMER.name: merge(
                store[CUSTOMER.name],
                get_final_rows(replayed, "documento"),
                ["documento"],
            )
        },
        append={
            CITY.name: build_missing_cities(
                store[CITY.name], applied.select("after.ciudad_fk")
            ),
            **pending.build_ledger_entries(
                MASTER_STATEMENTS,
                validated,
                applied.select("seq"),
                pending.find_no_op_statements(replayed),
            ),
        },
    )
