"""Reference DuckDB SQL for the data access queries. The tests compare the Spark results against these."""

from tillwright.schema import AUDIT, NORMALISED_TABLES, SALE

ROWS_PER_MONTH = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, month, count(*) AS n_rows, 0::BIGINT AS n_changed
    FROM (SELECT date_trunc('month', {table.dated_by or "NULL::TIMESTAMP"})::DATE AS month FROM {table.name})
    GROUP BY month"""
    for table in (*NORMALISED_TABLES, AUDIT)
)

SALES_IN_PERIOD = (
    "SELECT * FROM venta WHERE fecha >= '2023-11-15' AND fecha < '2024-02-01'"
)

SALES_OF_KEYS_PENDING_DELETE = " UNION ALL ".join(
    f"""SELECT '{fk.name}' AS fk_column, * FROM venta WHERE {fk.name} IN (
        SELECT clave FROM cambio_maestro WHERE operacion = 'DELETE' AND tabla = '{fk.parent}'
    )""" for fk in SALE.links
)

PRODUCT_UNITS = """
SELECT producto_fk, sum(cantidad)::BIGINT AS total_unidades, count(*) AS n_ventas FROM venta GROUP BY ALL
"""

ACCOUNT_STATEMENTS = """
WITH requested AS (
    SELECT 'cliente_fk' AS fk_column, * FROM venta WHERE cliente_fk = '1033255593'
    UNION ALL SELECT 'vendedor_fk', * FROM venta WHERE vendedor_fk = '724264071'
    UNION ALL SELECT 'producto_fk', * FROM venta WHERE producto_fk = 'REF-9E3779D'
), entries AS (
    SELECT fk_column, id_venta, fecha, cantidad * precio_unitario::DECIMAL(20,2) AS monto FROM requested
)
SELECT *, row_number() OVER so_far AS position, sum(coalesce(monto, 0)) OVER so_far AS running_total FROM entries
WINDOW so_far AS (PARTITION BY fk_column ORDER BY fecha NULLS LAST, id_venta)
"""
