"""Merge duplicate customer records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.ranking import least_per_group
from tillwright.operators.sets import find_new_rows
from tillwright.operators.skew import lookup_join
from tillwright.plans.audit.recording import AuditStamp
from tillwright.plans.changes.keys import to_single_step_hops, remap_sale_foreign_keys
from tillwright.schema import AUDIT, CUSTOMER, SALE, WALK_IN_CUSTOMER
from tillwright.sources.store import Store
from tillwright.workspace import in_scratch, materialize

MERGED_CUSTOMERS = "merged_customers"


@in_scratch
def merge_customers(
    store: Store, duplicate_groups: DataFrame, stamp: AuditStamp | None = None
) -> Store:
    """Keep one record per group and reassign the duplicates' sales to it, auditing each change.

    ``duplicate_groups`` maps ``documento`` to ``group_documento``, as returned by ``group_duplicate_customers`` or
    confirmed manually. The record with the most sales survives, to minimise sale updates; ties go to the lowest
    ``documento``. Removed records are archived in ``merged_customers``. The walk-in customer is excluded.
    """
    sales_per_customer = (
        store[SALE.name].groupBy(F.col("cliente_fk").alias("documento")).count()
    )
    members = materialize(
        store[CUSTOMER.name]
        .filter(F.col("documento") != WALK_IN_CUSTOMER)
        .join(duplicate_groups.select("documento", "group_documento"), "documento")
        .join(sales_per_customer, "documento", "left")
        .selectExpr(
            *CUSTOMER.columns, "group_documento", "coalesce(count, 0) AS n_ventas"
        )
    )
    survivors = least_per_group(
        members, ["group_documento"], [-F.col("n_ventas"), "documento"]
    )
    duplicates = materialize(
        lookup_join(
            members,
            survivors.selectExpr("group_documento", "documento AS merged_into"),
            "group_documento",
        )
        .filter(F.col("documento") != F.col("merged_into"))
        .select(*CUSTOMER.columns, "merged_into", "n_ventas")
    )
    mapping = duplicates.selectExpr(
        f"'{CUSTOMER.name}' AS tabla",
        "documento AS clave",
        "merged_into AS clave_nueva",
    )
    remapped_sales = remap_sale_foreign_keys(
        store, to_single_step_hops(mapping, stamp or AuditStamp.now(store.spark))
    )
    return store.commit(
        replace={
            CUSTOMER.name: find_new_rows(
                duplicates, store[CUSTOMER.name], ["documento"]
            )
        },
        rewrite={SALE.name: remapped_sales.rewrite},
        append={AUDIT.name: remapped_sales.audited, MERGED_CUSTOMERS: duplicates},
    )
