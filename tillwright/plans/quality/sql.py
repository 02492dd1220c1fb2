"""DuckDB reference queries for the data quality checks. Tests compare the Spark results against these."""

from tillwright.plans.migration.sql import LOGGED_SALES
from tillwright.plans.quality.dependencies import ASSUMED_DEPENDENCIES
from tillwright.schema import (
    AUDIT,
    MASTER_TABLES,
    NORMALISED_TABLES,
    PRICE,
    SALE,
    TABLES,
    WIDE_LOG,
    Field,
    Table,
)


def violated_rule_sql(field: Field, value: str) -> str:
    """Build a SQL expression that returns the rule violated by a typed value, or null if it is valid."""
    cases = ["WHEN false THEN NULL::VARCHAR"]
    if field.required:
        cases.append(f"WHEN {value} IS NULL THEN 'not_null'")
    if field.length:
        cases.append(f"WHEN length(rtrim({value}, ' ')) > {field.length} THEN 'type'")
    if field.type == PRICE:
        cases.append(f"WHEN abs({value}) >= 99999999.995 THEN 'type'")
    if field.minimum is not None:
        cases.append(f"WHEN {value} < {field.minimum} THEN 'range'")
    if field.labels:
        cases.append(f"WHEN {value} NOT IN {field.labels} THEN 'enum'")
    return f"CASE {' '.join(cases)} END"


def _pending_violation_queries(table: Table) -> list[str]:
    source = (
        "cambio_venta WHERE true"
        if table is SALE
        else f"cambio_maestro WHERE tabla = '{table.name}'"
    )
    template = f"SELECT '{table.name}' AS table_name, seq, '{{}}' AS column_name, {{}} AS rule FROM {source} AND {{}}"
    queries = []
    for field in table.attributes:
        is_provided = f"list_contains(columnas, '{field.name}')"
        rule = violated_rule_sql(field, field.name)
        queries.append(
            template.format(
                field.name, rule, f"operacion IN ('INSERT', 'UPDATE') AND {is_provided}"
            )
        )
        if field.required and field.default is None:
            queries.append(
                template.format(
                    field.name,
                    "'not_null'",
                    f"operacion = 'INSERT' AND NOT {is_provided}",
                )
            )
    if table.key.length:
        queries.append(
            template.format(
                table.key.name,
                violated_rule_sql(table.key, "clave"),
                "operacion = 'INSERT'",
            )
        )
    return queries


PENDING_CONSTRAINT_VIOLATIONS = f"""
SELECT DISTINCT * FROM ({" UNION ALL ".join(query for table in NORMALISED_TABLES for query in _pending_violation_queries(table))})
WHERE rule IS NOT NULL
"""

STORED_CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, {table.key.name}::VARCHAR AS row_key, '{field.name}' AS column_name,
        {violated_rule_sql(field, field.name)} AS rule FROM {table.name} WHERE rule IS NOT NULL"""
    for table in (WIDE_LOG, *NORMALISED_TABLES, AUDIT)
    for field in table.fields
)

STORED_KEYS = " UNION ALL ".join(
    f"SELECT '{table.name}' AS tabla, {table.key.name}::VARCHAR AS clave FROM {table.name}"
    for table in MASTER_TABLES
)

DUPLICATE_KEYS = f"""
WITH inserts AS (SELECT DISTINCT * FROM cambio_maestro WHERE operacion = 'INSERT'),
holders (table_name, rule, key_value, key_city, is_stored) AS (
    SELECT tabla, 'primary', clave, NULL, true FROM ({STORED_KEYS})
    UNION ALL SELECT tabla, 'primary', clave, NULL, false FROM inserts
        WHERE tabla IN {tuple(table.name for table in MASTER_TABLES)}
    UNION ALL SELECT 'venta', 'primary', id_venta::VARCHAR, NULL, true FROM venta
    UNION ALL SELECT 'venta', 'primary', id_venta::VARCHAR, NULL, false FROM (SELECT DISTINCT * FROM cambio_venta)
        WHERE operacion = 'INSERT'
    UNION ALL SELECT 'proveedor', 'unique', nombre, NULL, true FROM proveedor
    UNION ALL SELECT tabla, 'unique', nombre, NULL, false FROM inserts
        WHERE tabla = 'proveedor' AND list_contains(columnas, 'nombre')
    UNION ALL SELECT 'sucursal', 'unique', nombre, ciudad_fk, true FROM sucursal WHERE ciudad_fk IS NOT NULL
    UNION ALL SELECT tabla, 'unique', nombre, ciudad_fk, false FROM inserts
        WHERE tabla = 'sucursal' AND list_has_all(columnas, ['nombre', 'ciudad_fk']) AND ciudad_fk IS NOT NULL
)
SELECT * EXCLUDE (is_stored), count(*) AS n_rows, count(*) FILTER (is_stored) AS n_stored
FROM holders WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

ORPHANED_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, {table.key.name}::VARCHAR AS row_key, '{fk.name}' AS fk_column,
        {fk.name}::VARCHAR AS fk_value
    FROM {table.name} WHERE {fk.name} IS NOT NULL
        AND {fk.name} NOT IN (SELECT p.{TABLES[fk.parent].key.name} FROM {fk.parent} p)"""
    for table in NORMALISED_TABLES
    for fk in table.links
)

RECONCILED_COUNTS = """
SELECT (SELECT count(*) FROM pos_general) AS n_pos, (SELECT count(*) FROM venta) AS n_venta,
    (SELECT count(*) FROM pos_general) = (SELECT count(*) FROM venta) AS ok,
    (SELECT count(*) FROM pos_general ANTI JOIN venta USING (id_venta)) AS n_only_pos,
    (SELECT count(*) FROM venta ANTI JOIN pos_general USING (id_venta)) AS n_only_venta
"""

_DIFFERENCES = " + ".join(
    f"(l.{field.name} IS DISTINCT FROM v.{field.name})::INT"
    for field in SALE.attributes
)

RECONCILED_SALES = f"""
SELECT * FROM (
    SELECT id_venta, 'different' AS status, {_DIFFERENCES} AS n_different
    FROM ({LOGGED_SALES}) l JOIN venta v USING (id_venta) WHERE n_different > 0
    UNION ALL SELECT id_venta, 'only_log', NULL FROM pos_general ANTI JOIN venta USING (id_venta)
    UNION ALL SELECT id_venta, 'only_store', NULL FROM venta ANTI JOIN pos_general USING (id_venta)
) LEFT JOIN (
    SELECT id_venta, arg_max(operacion, id) AS last_operation FROM auditoria_venta GROUP BY ALL
) USING (id_venta)
"""

DEPENDENCY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS fd, {determinant}::VARCHAR AS determinant,
        count(DISTINCT struct_pack({", ".join(dependents)})) AS n_variants, count(*) AS n_rows
    FROM pos_general WHERE {determinant} IS NOT NULL GROUP BY ALL HAVING n_variants > 1"""
    for name, (determinant, dependents) in ASSUMED_DEPENDENCIES.items()
)

DEPENDENCY_STRENGTHS = f"""
WITH cells AS (
    SELECT id_venta, unnest({WIDE_LOG.columns[1:]}) AS name,
        unnest([{", ".join(f"{column}::VARCHAR" for column in WIDE_LOG.columns[1:])}]) AS value
    FROM pos_general
), joint AS (
    SELECT a.name AS determinant, b.name AS dependent, a.value, b.value AS other, count(*) AS n
    FROM cells a JOIN cells b USING (id_venta) WHERE a.name <> b.name AND a.value IS NOT NULL GROUP BY ALL
), per_value AS (
    SELECT determinant, dependent, value, sum(n) AS size, max(n) AS kept FROM joint GROUP BY ALL
), names AS (SELECT unnest({WIDE_LOG.columns[1:]}) AS name)
SELECT a.name AS determinant, b.name AS dependent, coalesce(sum(size), 0)::BIGINT AS n_rows,
    count(size) AS n_groups, coalesce(sum(size - kept), 0)::BIGINT AS n_exceptions
FROM names a JOIN names b ON a.name <> b.name
    LEFT JOIN per_value p ON p.determinant = a.name AND p.dependent = b.name
GROUP BY a.name, b.name
"""

DUPLICATE_SALES = f"""
SELECT id_venta, min(id_venta) OVER copies AS original_id, count(*) OVER copies AS n_copies
FROM ({LOGGED_SALES}) WHERE fecha IS NOT NULL
WINDOW copies AS (PARTITION BY {", ".join(SALE.columns[1:])}) QUALIFY id_venta > original_id
"""

PRICE_OUTLIERS = """
SELECT id_venta, v.producto_fk, precio_unitario, usual_price
FROM venta v JOIN (
    SELECT producto_fk, year(fecha) AS year,
        list(precio_unitario ORDER BY precio_unitario)[(count(*) + 1) // 2] AS usual_price
    FROM venta WHERE precio_unitario > 0 GROUP BY ALL HAVING count(*) >= 5
) u ON u.producto_fk = v.producto_fk AND u.year = year(v.fecha)
WHERE precio_unitario >= 5 * usual_price OR 5 * precio_unitario <= usual_price
"""

CUSTOMER_GROUPS = """
WITH RECURSIVE holdings AS (
    SELECT documento, kind, regexp_replace(value, '[^0-9]', '', 'g') AS digits
    FROM (SELECT documento, unnest([1, 2]) AS kind, unnest([documento, telefono]) AS value FROM cliente)
), links AS (
    SELECT a.documento AS a, b.documento AS b FROM holdings a JOIN holdings b USING (kind, digits)
    WHERE trim(digits, '0') <> ''
), reached AS (
    SELECT documento, documento AS other FROM cliente
    UNION SELECT documento, b FROM reached JOIN links ON a = other
)
SELECT documento, min(other) AS group_documento, count(*) AS group_size FROM reached GROUP BY ALL
"""

CITY_SPELLINGS = """
SELECT *, first(nombre) OVER (
    PARTITION BY lower(strip_accents(trim(regexp_replace(nombre, ' +', ' ', 'g'), ' '))) ORDER BY n_links DESC, nombre
) AS preferred
FROM (
    SELECT nombre, departamento, count(ciudad_fk) AS n_links
    FROM ciudad LEFT JOIN (
        SELECT ciudad_fk FROM cliente UNION ALL SELECT ciudad_fk FROM proveedor UNION ALL SELECT ciudad_fk FROM sucursal
    ) ON ciudad_fk = nombre GROUP BY ALL
) QUALIFY nombre <> preferred
"""
