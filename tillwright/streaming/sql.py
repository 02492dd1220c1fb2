"""Reference DuckDB queries for the final output of the streaming jobs. Tests compare the Spark results against them."""

from tillwright.plans.audit.sql import TYPED_AUDIT
from tillwright.plans.reports.sql import PRODUCTS_RANKED_BY_CITY, UNBOUGHT_PRODUCTS

DAILY_CITY_REVENUE = """
SELECT b.ciudad_fk AS ciudad, v.fecha::DATE AS day, count(*) AS n_ventas,
    sum(v.cantidad::DECIMAL(20,0) * v.precio_unitario)::DECIMAL(31,2) AS monto_total
FROM sucursal b JOIN vendedor e ON e.sucursal_fk = b.id JOIN venta v ON v.vendedor_fk = e.documento GROUP BY ALL
"""

TOP_PRODUCTS = f"""
SELECT ciudad, position, codigo, nombre, total_unidades FROM ({PRODUCTS_RANKED_BY_CITY}) WHERE position <= 3
"""

COMPLETED_CATALOGUES = f"SELECT documento, proveedor, n_productos FROM ({UNBOUGHT_PRODUCTS}) WHERE len(unbought) = 0"

SALE_REPLICA = f"""
SELECT id_venta, became.*, id AS audit_id FROM ({TYPED_AUDIT}) WHERE id_venta IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY id_venta) AND datos_nuevos IS NOT NULL
"""

DAILY_USER_CHANGES = f"""
SELECT usuario_bd, fecha_operacion::DATE AS day, count(*) FILTER (operacion = 'INSERT') AS n_inserts,
    count(*) FILTER (operacion = 'UPDATE') AS n_updates, count(*) FILTER (operacion = 'DELETE') AS n_deletes,
    sum(
        coalesce(became.cantidad::DECIMAL(20,0) * became.precio_unitario, 0)
        - coalesce(was.cantidad::DECIMAL(20,0) * was.precio_unitario, 0)
    )::DECIMAL(31,2) AS net_change
FROM ({TYPED_AUDIT}) GROUP BY ALL
"""
