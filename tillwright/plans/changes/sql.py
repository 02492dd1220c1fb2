"""DuckDB SQL reference implementations of the change jobs. The tests compare the Spark results against them.

Statements on the same key are replayed one at a time with a recursive CTE, which the Spark jobs avoid.
"""

from tillwright.plans.quality.sql import (
    PENDING_CONSTRAINT_VIOLATIONS,
    CUSTOMER_GROUPS,
    STORED_KEYS,
)
from tillwright.schema import CUSTOMER, NORMALISED_TABLES, SALE, Table


def _value_or_default_sql(
    column: str, value: str | None = None, default: str = "NULL"
) -> str:
    return f"CASE WHEN list_contains(columnas, '{column}') THEN {value or column} ELSE {default} END AS {column}"


def _passes_constraints_sql(table_name: str) -> str:
    return f"seq NOT IN (SELECT seq FROM ({PENDING_CONSTRAINT_VIOLATIONS}) WHERE table_name = '{table_name}')"


def _replay_sql(table: Table) -> str:
    """Build the CTEs that replay the ``valid`` statements.

    ``steps`` holds the row before (``was``) and after (``became``) each statement, and ``ending`` the final table.
    """
    key, columns = table.key.name, table.columns[1:]
    insert_fields = ", ".join(f"'{column}': s.{column}" for column in columns)
    update_fields = ", ".join(
        f"'{column}': IF(list_contains(s.columnas, '{column}'), s.{column}, p.became.{column})"
        for column in columns
    )
    return f"""
    turns AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY seq) AS turn FROM valid),
    steps AS (
        SELECT {key}, 0::BIGINT AS turn, NULL::BIGINT AS seq, false AS applied, state AS was, state AS became
        FROM (SELECT {key} FROM turns UNION SELECT {key} FROM {table.name})
            LEFT JOIN (SELECT {key}, struct_pack({", ".join(columns)}) AS state FROM {table.name}) USING ({key})
        UNION ALL
        SELECT s.{key}, s.turn, s.seq, (s.operacion = 'INSERT') = (p.became IS NULL), p.became,
            CASE WHEN s.operacion = 'INSERT' THEN coalesce(p.became, {{{insert_fields}}})
                WHEN s.operacion = 'UPDATE' AND p.became IS NOT NULL THEN {{{update_fields}}} END
        FROM steps p JOIN turns s ON s.{key} = p.{key} AND s.turn = p.turn + 1
    ), ending AS (
        SELECT {key}, became.* FROM steps
        QUALIFY turn = max(turn) OVER (PARTITION BY {key}) AND became IS NOT NULL
    )"""


_REPLAYED_SALES = f"""
WITH RECURSIVE accepted AS (
    SELECT * FROM (
        SELECT DISTINCT seq, operacion, id_venta, columnas, usuario_bd, fecha_operacion,
            {_value_or_default_sql("fecha", default="fecha_operacion")}, {_value_or_default_sql("cantidad")},
            {_value_or_default_sql("precio_unitario", "TRY_CAST(round(precio_unitario, 2) AS DECIMAL(10,2))", "0.00")},
            {_value_or_default_sql("metodo_pago", default="'efectivo'")}, {_value_or_default_sql("banco", "left(banco, 50)")},
            {_value_or_default_sql("cliente_fk", "left(cliente_fk, 20)")}, {_value_or_default_sql("vendedor_fk", "left(vendedor_fk, 20)")},
            {_value_or_default_sql("producto_fk", "left(producto_fk, 20)")}
        FROM cambio_venta WHERE operacion IN ('INSERT', 'UPDATE', 'DELETE') AND {_passes_constraints_sql("venta")}
    )
    WHERE (id_venta IS NOT NULL OR operacion = 'INSERT') AND (operacion = 'DELETE' OR (
        (cliente_fk IS NULL OR cliente_fk IN (SELECT documento FROM cliente))
        AND (vendedor_fk IS NULL OR vendedor_fk IN (SELECT documento FROM vendedor))
        AND (producto_fk IS NULL OR producto_fk IN (SELECT codigo FROM producto))
    ))
), highest AS (
    SELECT coalesce(max(id_venta), 0) FROM (
        SELECT id_venta FROM venta UNION SELECT id_venta FROM auditoria_venta UNION SELECT id_venta FROM cambio_venta
    )
), valid AS (
    SELECT * EXCLUDE (id_venta), id_venta AS given_id,
        coalesce(id_venta, (FROM highest) + count(*) FILTER (id_venta IS NULL) OVER (ORDER BY seq)) AS id_venta
    FROM accepted
), {_replay_sql(SALE)}
"""

_OLD_AND_NEW_COLUMNS = ", ".join(
    f"{state}.{column} AS {prefix}_{column}"
    for state, prefix in (("was", "old"), ("became", "new"))
    for column in SALE.columns[1:]
)

CHANGED_SALES = f"{_REPLAYED_SALES} SELECT * FROM ending"

NEW_AUDIT_ROWS = f"""{_REPLAYED_SALES}
SELECT (SELECT coalesce(max(id), 0) FROM auditoria_venta) + row_number() OVER (ORDER BY seq) AS id,
    seq, operacion, valid.id_venta, {_OLD_AND_NEW_COLUMNS}, usuario_bd, fecha_operacion
FROM steps JOIN valid USING (seq) WHERE applied
"""

APPLIED_SALE_STATEMENTS = f"""{_REPLAYED_SALES}
SELECT seq, operacion, given_id AS id_venta, {_OLD_AND_NEW_COLUMNS}, usuario_bd, fecha_operacion
FROM steps JOIN valid USING (seq) WHERE applied
"""

CHANGED_CUSTOMERS = f"""
WITH RECURSIVE valid AS (
    SELECT DISTINCT seq, operacion, columnas, IF(operacion = 'INSERT', left(clave, 20), clave) AS documento,
        {_value_or_default_sql("nombre", "left(nombre, 100)")}, {_value_or_default_sql("telefono", "left(telefono, 20)")},
        {_value_or_default_sql("ciudad_fk", "left(ciudad_fk, 50)")}
    FROM cambio_maestro
    WHERE tabla = 'cliente' AND clave IS NOT NULL AND clave_nueva IS NULL AND {_passes_constraints_sql("cliente")}
        AND (operacion IN ('INSERT', 'UPDATE')
            OR operacion = 'DELETE' AND NOT EXISTS (SELECT 1 FROM venta WHERE cliente_fk = clave))
), {_replay_sql(CUSTOMER)}
SELECT e.*, coalesce(
    c.departamento, CASE WHEN e.ciudad_fk IN (SELECT became.ciudad_fk FROM steps WHERE applied) THEN 'Sin definir' END
) AS departamento
FROM ending e LEFT JOIN ciudad c ON c.nombre = e.ciudad_fk
"""

PRODUCTS_AFTER_INSERTS = f"""
SELECT *, false AS added FROM producto
UNION ALL
SELECT * EXCLUDE (seq), true FROM (
    SELECT seq, left(clave, 20) AS codigo, {_value_or_default_sql("nombre", "left(nombre, 100)")},
        {_value_or_default_sql("categoria", "left(categoria, 50)")}, {_value_or_default_sql("subcategoria", "left(subcategoria, 50)", "'NA'")},
        {_value_or_default_sql("garantia_meses")}, {_value_or_default_sql("proveedor_fk")}
    FROM cambio_maestro WHERE tabla = 'producto' AND operacion = 'INSERT' AND {_passes_constraints_sql("producto")}
) ANTI JOIN producto USING (codigo)
WHERE proveedor_fk IS NULL OR proveedor_fk IN (SELECT id FROM proveedor)
QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY seq) = 1
"""

REGISTERED_CITIES = """
SELECT *, false AS added FROM ciudad
UNION ALL
SELECT DISTINCT left(ciudad_fk, 50), 'Sin definir', true FROM cambio_maestro
WHERE operacion IN ('INSERT', 'UPDATE') AND tabla IN ('cliente', 'proveedor', 'sucursal')
    AND list_contains(columnas, 'ciudad_fk') AND length(rtrim(ciudad_fk, ' ')) <= 50
    AND left(ciudad_fk, 50) NOT IN (SELECT c.nombre FROM ciudad c)
"""

_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS child_table, {table.key.name}::VARCHAR AS child_key, '{fk.name}' AS fk_column,
        '{fk.parent}' AS tabla, {fk.name}::VARCHAR AS clave FROM {table.name}"""
    for table in NORMALISED_TABLES
    for fk in table.links
)

_KEY_CHANGES = """
SELECT DISTINCT seq, tabla, clave, clave_nueva FROM cambio_maestro
WHERE operacion = 'UPDATE' AND clave IS NOT NULL AND clave_nueva IS NOT NULL
"""

REMAPPED_FOREIGN_KEYS = f"""
WITH stored AS ({STORED_KEYS}), firsts AS (
    SELECT seq, tabla, clave,
        IF(length(rtrim(clave_nueva, ' ')) <= width AND tabla NOT IN ('proveedor', 'sucursal'),
            left(clave_nueva, width), clave_nueva) AS clave_nueva
    FROM (SELECT *, IF(tabla = 'ciudad', 50, 20) AS width FROM ({_KEY_CHANGES})) SEMI JOIN stored USING (tabla, clave)
    QUALIFY seq = min(seq) OVER (PARTITION BY tabla, clave)
), mapping AS (
    SELECT * FROM firsts f ANTI JOIN stored s ON s.tabla = f.tabla AND s.clave = f.clave_nueva
    WHERE CASE WHEN tabla IN ('proveedor', 'sucursal') THEN TRY_CAST(clave_nueva AS BIGINT)::VARCHAR = clave_nueva
        ELSE length(clave_nueva) <= IF(tabla = 'ciudad', 50, 20) END
    QUALIFY seq = min(seq) OVER (PARTITION BY tabla, clave_nueva)
)
SELECT child_table, child_key, fk_column, clave AS old_value, clave_nueva AS new_value
FROM ({_FOREIGN_KEYS}) JOIN mapping USING (tabla, clave)
"""

KEY_CHAINS = f"""
WITH RECURSIVE changes AS ({_KEY_CHANGES}), hops AS (
    SELECT tabla, clave, clave AS clave_final, 0::BIGINT AS n_hops, NULL::BIGINT AS last_seq FROM ({STORED_KEYS})
    UNION ALL
    SELECT h.tabla, h.clave, arg_min(c.clave_nueva, c.seq), h.n_hops + 1, min(c.seq)
    FROM hops h JOIN changes c ON c.tabla = h.tabla AND c.clave = h.clave_final
    WHERE h.last_seq IS NULL OR c.seq > h.last_seq GROUP BY h.tabla, h.clave, h.n_hops
)
SELECT * FROM hops WHERE n_hops > 0 QUALIFY n_hops = max(n_hops) OVER (PARTITION BY tabla, clave)
"""

DELETE_OUTCOMES = f"""
SELECT tabla AS table_name, clave AS parent_key, child_table, count(child_table) AS n_rows
FROM (SELECT tabla, clave FROM cambio_maestro WHERE operacion = 'DELETE' INTERSECT FROM ({STORED_KEYS}))
    LEFT JOIN ({_FOREIGN_KEYS}) USING (tabla, clave)
GROUP BY ALL
"""

MERGED_CUSTOMERS = f"""
SELECT c.*, first(documento) OVER (PARTITION BY group_documento ORDER BY n_ventas DESC, documento) AS merged_into,
    n_ventas
FROM cliente c JOIN (
    SELECT *, (SELECT count(*) FROM venta WHERE cliente_fk = documento) AS n_ventas FROM ({CUSTOMER_GROUPS})
) USING (documento)
WHERE documento <> '0000000000' QUALIFY documento <> merged_into
"""

_NEXT_AUDIT_ID = "(SELECT coalesce(max(id), 0) FROM auditoria_venta) + row_number() OVER (ORDER BY id_venta)"

TRIMMED_BANKS = f"""
SELECT id_venta, {_NEXT_AUDIT_ID} AS audit_id, banco AS old_banco, trim(banco, ' ') AS new_banco
FROM venta WHERE banco IS NOT NULL
"""

PURGED_SALES = f"""
SELECT id_venta, {_NEXT_AUDIT_ID} AS audit_id, * EXCLUDE (id_venta) FROM venta WHERE fecha < '2022-07-01'
"""

SAMPLE_CHANGE_SUMMARY = """
SELECT 'INSERT' AS operacion, 'Popayán' AS row_key, province AS old_value,
    coalesce(province, 'Sin definir') AS new_value
FROM (SELECT max(departamento) AS province FROM ciudad WHERE nombre = 'Popayán')
WHERE '999999999' NOT IN (SELECT documento FROM cliente)
UNION ALL (SELECT 'UPDATE', id_venta::VARCHAR, banco, 'Banco Demo Actualizado' FROM venta ORDER BY id_venta LIMIT 1)
UNION ALL (
    SELECT 'DELETE', id_venta::VARCHAR, IF(count(*) OVER () = 1, 'Banco Demo Actualizado', banco), NULL
    FROM venta ORDER BY id_venta DESC LIMIT 1
)
"""
