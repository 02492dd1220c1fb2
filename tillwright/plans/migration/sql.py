"""Reference implementation of the migration in DuckDB SQL. Tests compare the Spark jobs against these queries."""

from tillwright.schema import WIDE_LOG


def _latest_per_key_sql(key: str, *tiebreakers: str) -> str:
    order_by = ", ".join(["fecha DESC NULLS LAST", *tiebreakers, "id_venta DESC"])
    return f"WHERE {key} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def _sellers_sql(branches: str) -> str:
    return f"""
    SELECT vendedor_documento AS documento, vendedor_nombre AS nombre, b.id AS sucursal_fk
    FROM pos_general
        LEFT JOIN (SELECT nombre, min(id) AS id FROM {branches} GROUP BY ALL) b ON b.nombre = vendedor_sucursal
    {_latest_per_key_sql("vendedor_documento", "b.id NULLS LAST")}
    """


def _products_sql(suppliers: str) -> str:
    return f"""
    SELECT producto_codigo AS codigo, producto_nombre AS nombre, categoria, subcategoria, garantia_meses,
        s.id AS proveedor_fk
    FROM pos_general LEFT JOIN {suppliers} s ON s.nombre = proveedor_nombre {_latest_per_key_sql("producto_codigo")}
    """


def _wide_log_sql(prefix: str) -> str:
    return f"""
    SELECT v.id_venta, v.fecha, v.cliente_fk AS cliente_documento, v.vendedor_fk AS vendedor_documento,
        v.producto_fk AS producto_codigo, c.nombre AS cliente_nombre, e.nombre AS vendedor_nombre,
        p.nombre AS producto_nombre, c.ciudad_fk AS cliente_ciudad, s.ciudad_fk AS proveedor_ciudad,
        cc.departamento AS cliente_departamento, sc.departamento AS proveedor_departamento,
        c.telefono AS cliente_telefono, b.nombre AS vendedor_sucursal, p.categoria, p.subcategoria,
        s.nombre AS proveedor_nombre, v.cantidad, v.precio_unitario, v.metodo_pago, v.banco, p.garantia_meses
    FROM {prefix}venta v
        LEFT JOIN {prefix}cliente c ON c.documento = v.cliente_fk
        LEFT JOIN {prefix}ciudad cc ON cc.nombre = c.ciudad_fk
        LEFT JOIN {prefix}vendedor e ON e.documento = v.vendedor_fk
        LEFT JOIN {prefix}sucursal b ON b.id = e.sucursal_fk
        LEFT JOIN {prefix}producto p ON p.codigo = v.producto_fk
        LEFT JOIN {prefix}proveedor s ON s.id = p.proveedor_fk
        LEFT JOIN {prefix}ciudad sc ON sc.nombre = s.ciudad_fk
    """


_CITY_PROVINCE_PAIRS = """
SELECT unnest([cliente_ciudad, proveedor_ciudad]) AS nombre,
    unnest([cliente_departamento, proveedor_departamento]) AS departamento
FROM pos_general
"""

CITIES = f"""
SELECT nombre, max(departamento) AS departamento FROM ({_CITY_PROVINCE_PAIRS}) WHERE nombre IS NOT NULL GROUP BY ALL
"""

CUSTOMERS = f"""
SELECT cliente_documento AS documento, cliente_nombre AS nombre, cliente_telefono AS telefono,
    cliente_ciudad AS ciudad_fk
FROM pos_general {_latest_per_key_sql("cliente_documento")}
"""

SUPPLIERS = f"""
SELECT row_number() OVER (ORDER BY nombre) AS id, *
FROM (SELECT proveedor_nombre AS nombre, proveedor_ciudad AS ciudad_fk FROM pos_general {_latest_per_key_sql("proveedor_nombre")})
"""

BRANCHES = """
SELECT row_number() OVER (ORDER BY nombre) AS id, nombre, first(city ORDER BY votes DESC, city) AS ciudad_fk
FROM (SELECT vendedor_sucursal AS nombre, cliente_ciudad AS city, count(*) AS votes FROM pos_general GROUP BY ALL)
WHERE nombre IS NOT NULL AND city IS NOT NULL GROUP BY nombre
"""

SELLERS = _sellers_sql(f"({BRANCHES})")

PRODUCTS = _products_sql(f"({SUPPLIERS})")

LOGGED_SALES = """
SELECT id_venta, fecha, cantidad, precio_unitario, metodo_pago, banco, cliente_documento AS cliente_fk,
    vendedor_documento AS vendedor_fk, producto_codigo AS producto_fk
FROM pos_general
"""

MIGRATED_TABLES = f"""
new_ciudad AS ({CITIES}), new_cliente AS ({CUSTOMERS}), new_proveedor AS ({SUPPLIERS}),
new_sucursal AS ({BRANCHES}), new_vendedor AS ({_sellers_sql("new_sucursal")}),
new_producto AS ({_products_sql("new_proveedor")}), new_venta AS ({LOGGED_SALES})
"""


def completeness_check_sql(sellers: str = "new_vendedor") -> str:
    """Return the SQL predicate that must hold for the tables in ``MIGRATED_TABLES`` to be written."""
    return f"""NOT EXISTS (
        SELECT 1 FROM new_ciudad WHERE departamento IS NULL
        UNION ALL SELECT 1 FROM new_cliente WHERE nombre IS NULL
        UNION ALL SELECT 1 FROM {sellers} WHERE nombre IS NULL
        UNION ALL SELECT 1 FROM new_producto WHERE nombre IS NULL
    )"""


MIGRATED_KEYS = f"""
WITH {MIGRATED_TABLES}
SELECT * FROM (
    SELECT 'ciudad' AS table_name, nombre AS row_key, departamento AS link FROM new_ciudad
    UNION ALL SELECT 'cliente', documento, ciudad_fk FROM new_cliente
    UNION ALL SELECT 'proveedor', nombre, ciudad_fk FROM new_proveedor
    UNION ALL SELECT 'sucursal', nombre, ciudad_fk FROM new_sucursal
    UNION ALL SELECT 'vendedor', documento, b.nombre FROM new_vendedor LEFT JOIN new_sucursal b ON id = sucursal_fk
    UNION ALL SELECT 'producto', codigo, s.nombre FROM new_producto LEFT JOIN new_proveedor s ON id = proveedor_fk
    UNION ALL SELECT 'venta', id_venta::VARCHAR, cliente_fk FROM new_venta
) WHERE {completeness_check_sql()}
"""

ADDED_KEYS = f"""
WITH {MIGRATED_TABLES},
added_suppliers AS (
    SELECT (SELECT coalesce(max(id), 0) FROM proveedor) + row_number() OVER (ORDER BY nombre) AS id,
        nombre, ciudad_fk
    FROM new_proveedor ANTI JOIN proveedor USING (nombre)
), added_branches AS (
    SELECT (SELECT coalesce(max(id), 0) FROM sucursal) + row_number() OVER (ORDER BY nombre) AS id,
        nombre, ciudad_fk
    FROM new_sucursal ANTI JOIN sucursal USING (nombre, ciudad_fk)
), linked_sellers AS ({_sellers_sql("(FROM sucursal UNION ALL FROM added_branches)")}),
linked_products AS ({_products_sql("(FROM proveedor UNION ALL FROM added_suppliers)")})
SELECT * FROM (
    SELECT 'ciudad' AS table_name, nombre AS row_key, departamento AS link, NULL::BIGINT AS new_id
    FROM new_ciudad ANTI JOIN ciudad USING (nombre)
    UNION ALL SELECT 'cliente', documento, ciudad_fk, NULL FROM new_cliente ANTI JOIN cliente USING (documento)
    UNION ALL SELECT 'proveedor', nombre, ciudad_fk, id FROM added_suppliers
    UNION ALL SELECT 'sucursal', nombre, ciudad_fk, id FROM added_branches
    UNION ALL SELECT 'vendedor', documento, sucursal_fk::VARCHAR, NULL
    FROM linked_sellers ANTI JOIN vendedor USING (documento)
    UNION ALL SELECT 'producto', codigo, proveedor_fk::VARCHAR, NULL
    FROM linked_products ANTI JOIN producto USING (codigo)
    UNION ALL SELECT 'venta', id_venta::VARCHAR, cliente_fk, NULL FROM new_venta ANTI JOIN venta USING (id_venta)
) WHERE {completeness_check_sql("linked_sellers")}
"""

LOGGED_CITY_REVENUE = f"""
WITH {MIGRATED_TABLES}
SELECT b.ciudad_fk AS ciudad, sum(cantidad::DECIMAL(20,0) * precio_unitario)::DECIMAL(31,2) AS monto_total
FROM new_venta JOIN new_vendedor ON documento = vendedor_fk JOIN new_sucursal b ON id = sucursal_fk GROUP BY ALL
"""

MERGED_SALES = f"""
SELECT *, false AS added FROM venta
UNION ALL SELECT *, true FROM ({LOGGED_SALES}) ANTI JOIN venta USING (id_venta)
"""

REFRESHED_CUSTOMERS = f"""
WITH named AS (SELECT * FROM ({CUSTOMERS}) WHERE nombre IS NOT NULL)
SELECT *, 'inserted' AS action FROM named ANTI JOIN cliente USING (documento)
UNION ALL SELECT *, 'updated' FROM (FROM named EXCEPT FROM cliente) SEMI JOIN cliente USING (documento)
UNION ALL SELECT *, 'unchanged' FROM (FROM named INTERSECT FROM cliente)
UNION ALL SELECT *, 'kept' FROM cliente ANTI JOIN named USING (documento)
"""

REPAIRED_PROVINCES = f"""
SELECT c.nombre, coalesce(max(m.departamento), c.departamento) AS departamento, count(m.nombre) > 0 AS repaired
FROM ciudad c LEFT JOIN (SELECT DISTINCT * FROM ({_CITY_PROVINCE_PAIRS})) m
    ON m.nombre = c.nombre AND c.departamento = 'Sin definir' AND m.departamento <> 'Sin definir'
GROUP BY c.nombre, c.departamento
"""

CUSTOMER_HISTORY = """
WITH sightings AS (
    SELECT cliente_documento AS documento, fecha, id_venta, unnest(['ciudad', 'telefono']) AS attribute,
        unnest([cliente_ciudad, cliente_telefono]) AS value
    FROM pos_general WHERE cliente_documento IS NOT NULL AND fecha IS NOT NULL
), marked AS (
    SELECT *, value IS DISTINCT FROM
        lag(value) OVER (PARTITION BY documento, attribute ORDER BY fecha, id_venta) AS starts
    FROM sightings WHERE value IS NOT NULL
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY documento, attribute ORDER BY fecha, id_venta)::BIGINT AS version
    FROM marked
)
SELECT documento, attribute, version, value, min(fecha) AS valid_from,
    lead(min(fecha)) OVER (PARTITION BY documento, attribute ORDER BY version) AS valid_to, count(*) AS n_rows
FROM numbered GROUP BY documento, attribute, version, value
"""

REBUILT_WIDE_LOG = _wide_log_sql("")

NARROWED_LOG = """
SELECT id_venta, fecha, vendedor_documento, producto_codigo, cantidad, precio_unitario, metodo_pago
FROM pos_general
"""

_LOST_PER_COLUMN = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) FILTER (l.{column} IS DISTINCT FROM r.{column}) AS n_diff
    FROM pos_general l JOIN rebuilt r USING (id_venta)"""
    for column in WIDE_LOG.columns[1:]
)

LOST_VALUES = f"WITH {MIGRATED_TABLES}, rebuilt AS MATERIALIZED ({_wide_log_sql('new_')}) {_LOST_PER_COLUMN}"
