"""Flatten a store's tables into one list of row keys and parent references, used to report migration results."""

from pyspark.sql import DataFrame

from tillwright.operators.sets import union_all
from tillwright.operators.skew import lookup_join
from tillwright.schema import Tables

_KEY_AND_FK_COLUMNS = {
    "ciudad": ("nombre", "departamento"),
    "cliente": ("documento", "ciudad_fk"),
    "proveedor": ("nombre", "ciudad_fk"),
    "sucursal": ("nombre", "ciudad_fk"),
    "vendedor": ("documento", "sucursal_fk"),
    "producto": ("codigo", "proveedor_fk"),
    "venta": ("id_venta", "cliente_fk"),
}


def list_with_ids(tables: Tables) -> DataFrame:
    """Return ``table_name``, ``row_key`` and ``link`` as strings, plus the ``id`` of suppliers and branches."""

    def select_keys(table_name: str, key_column: str, link_column: str) -> DataFrame:
        df = tables[table_name]
        return df.selectExpr(
            f"'{table_name}' AS table_name",
            f"CAST({key_column} AS string) AS row_key",
            f"CAST({link_column} AS string) AS link",
            "id" if "id" in df.columns else "CAST(NULL AS bigint) AS id",
        )

    return union_all(
        select_keys(name, *columns) for name, columns in _KEY_AND_FK_COLUMNS.items()
    )


def list_by_name(tables: Tables) -> DataFrame:
    """List row keys without surrogate keys: sellers reference their branch and products their supplier by name."""

    def replace_fk_with_name(
        child_table: str, fk_column: str, parent_table: str
    ) -> DataFrame:
        parent_names = tables[parent_table].selectExpr(
            f"id AS {fk_column}", "nombre AS parent_name"
        )
        return (
            lookup_join(tables[child_table], parent_names, fk_column, "left")
            .drop(fk_column)
            .withColumnRenamed("parent_name", fk_column)
        )

    resolved = {
        "vendedor": replace_fk_with_name("vendedor", "sucursal_fk", "sucursal"),
        "producto": replace_fk_with_name("producto", "proveedor_fk", "proveedor"),
    }
    return list_with_ids(
        {
            name: resolved[name] if name in resolved else tables[name]
            for name in _KEY_AND_FK_COLUMNS
        }
    ).drop("id")
