"""Reference DuckDB SQL for the audit log queries. The tests compare the Spark results against these."""

SALE_TYPES = {
    "fecha": "TIMESTAMP",
    "cantidad": "INT",
    "precio_unitario": "DECIMAL(10,2)",
    "metodo_pago": "VARCHAR",
    "banco": "VARCHAR",
    "cliente_fk": "VARCHAR",
    "vendedor_fk": "VARCHAR",
    "producto_fk": "VARCHAR",
}


def _parse_image_sql(image_col: str) -> str:
    fields = ", ".join(
        f"'{name}': TRY_CAST(TRY_CAST({image_col} AS JSON) ->> '{name}' AS {type_name})"
        for name, type_name in SALE_TYPES.items()
    )
    return f"CASE WHEN {image_col} IS NOT NULL THEN {{{fields}}} END"


def _field_change_sql(name: str) -> str:
    cast_template = (
        "strftime({}, '%Y-%m-%d %H:%M:%S.%f')" if name == "fecha" else "{}::VARCHAR"
    )
    return f"""
    SELECT id, '{name}' AS field, id_venta, usuario_bd,
        {cast_template.format(f"was.{name}")} AS old_value, {cast_template.format(f"became.{name}")} AS new_value
    FROM typed WHERE operacion = 'UPDATE' AND was.{name} IS DISTINCT FROM became.{name}
    """


TYPED_AUDIT = f"""
SELECT *, {_parse_image_sql("datos_anteriores")} AS was, {_parse_image_sql("datos_nuevos")} AS became FROM auditoria_venta
"""

LATEST_AUDIT = """
SELECT * FROM auditoria_venta
QUALIFY row_number() OVER (PARTITION BY operacion ORDER BY fecha_operacion DESC NULLS FIRST, id DESC) = 1
"""

EDITED_SALES_AUDIT_TRAILS = """
SELECT *, row_number() OVER (PARTITION BY id_venta ORDER BY id) AS step,
    count(*) OVER (PARTITION BY id_venta) AS n_steps
FROM auditoria_venta
WHERE id_venta IN (
    SELECT id_venta FROM auditoria_venta
    WHERE operacion IN ('UPDATE', 'DELETE') AND fecha_operacion >= '2024-10-01' AND fecha_operacion < '2024-11-01'
)
"""

FIELD_CHANGES = f"WITH typed AS ({TYPED_AUDIT}) {' UNION ALL '.join(map(_field_change_sql, SALE_TYPES))}"

AUDIT_GAPS = f"""
WITH steps AS (
    SELECT *, lag(became) OVER trail AS previous, lag(id) OVER trail AS previous_id, lead(id) OVER trail AS next_id
    FROM ({TYPED_AUDIT}) WHERE id_venta IS NOT NULL WINDOW trail AS (PARTITION BY id_venta ORDER BY id)
)
SELECT id, 'chain' AS kind, id_venta FROM steps WHERE previous_id IS NOT NULL AND was IS DISTINCT FROM previous
UNION ALL
SELECT id, 'final', id_venta
FROM steps LEFT JOIN (SELECT id_venta, struct_pack({", ".join(SALE_TYPES)}) AS sale FROM venta) USING (id_venta)
WHERE next_id IS NULL AND became IS DISTINCT FROM sale
"""

SALES_AS_OF = f"""
WITH undone AS (
    SELECT * FROM ({TYPED_AUDIT}) WHERE id_venta IS NOT NULL AND fecha_operacion >= '2024-07-01'
    QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY id) = 1
)
SELECT * FROM venta ANTI JOIN undone USING (id_venta)
UNION ALL SELECT id_venta, was.* FROM undone WHERE datos_anteriores IS NOT NULL
"""

DELETED_SALES = f"""
SELECT id_venta, was.*, id AS audit_id, usuario_bd, fecha_operacion
FROM ({TYPED_AUDIT}) ANTI JOIN venta USING (id_venta)
WHERE operacion = 'DELETE' AND id_venta IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY id DESC) = 1
"""
