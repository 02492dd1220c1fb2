"""Reference implementations of the reports in DuckDB SQL. Tests compare the Spark jobs against these queries."""

_SALE_AMOUNT = "v.cantidad::DECIMAL(20,0) * v.precio_unitario"
_TOTAL_AMOUNT = f"sum({_SALE_AMOUNT})::DECIMAL(31,2)"
_TOTAL_AMOUNT_OR_ZERO = f"coalesce(sum({_SALE_AMOUNT}), 0)::DECIMAL(31,2)"
_JOIN_BRANCH = "JOIN vendedor e ON e.documento = v.vendedor_fk JOIN sucursal b ON b.id = e.sucursal_fk"
_JOIN_PRODUCT = "JOIN producto p ON p.codigo = v.producto_fk"
_JOIN_SUPPLIER = f"{_JOIN_PRODUCT} JOIN proveedor s ON s.id = p.proveedor_fk"
_LEFT_JOIN_DIMENSIONS = """
    LEFT JOIN vendedor e ON e.documento = v.vendedor_fk LEFT JOIN sucursal b ON b.id = e.sucursal_fk
    LEFT JOIN producto p ON p.codigo = v.producto_fk LEFT JOIN proveedor s ON s.id = p.proveedor_fk
"""

REVENUE_BY_CITY = f"""
SELECT b.ciudad_fk AS ciudad, {_TOTAL_AMOUNT} AS monto_total FROM venta v {_JOIN_BRANCH} GROUP BY ALL
"""

CITY_REVENUE = f"""
SELECT ciudad, coalesce(monto_total, 0)::DECIMAL(31,2) AS total
FROM (SELECT nombre AS ciudad FROM ciudad UNION ALL SELECT NULL) LEFT JOIN ({REVENUE_BY_CITY}) USING (ciudad)
"""

REVENUE_BY_SUPPLIER = f"""
SELECT s.nombre AS proveedor, {_TOTAL_AMOUNT} AS facturacion FROM venta v {_JOIN_SUPPLIER} GROUP BY ALL
"""

TOP_PRODUCT = f"""
SELECT p.codigo, p.nombre, sum(v.cantidad)::BIGINT AS total_unidades
FROM venta v {_JOIN_BRANCH} {_JOIN_PRODUCT}
GROUP BY ALL ORDER BY total_unidades DESC NULLS FIRST, p.codigo LIMIT 1
"""

PRODUCTS_RANKED_BY_CITY = f"""
SELECT *, row_number() OVER (PARTITION BY ciudad ORDER BY total_unidades DESC NULLS FIRST, codigo)::INT AS position
FROM (
    SELECT b.ciudad_fk AS ciudad, p.codigo, p.nombre, sum(v.cantidad)::BIGINT AS total_unidades
    FROM venta v {_JOIN_BRANCH} {_JOIN_PRODUCT}
    WHERE b.ciudad_fk IN (SELECT nombre FROM ciudad) GROUP BY ALL
)
"""

TOP_PRODUCT_BY_CITY = (
    f"SELECT * EXCLUDE (position) FROM ({PRODUCTS_RANKED_BY_CITY}) WHERE position = 1"
)

UNBOUGHT_PRODUCTS = f"""
SELECT documento, cliente, proveedor, len(offered) AS n_productos,
    [code FOR code IN offered IF NOT list_contains(bought, code)] AS unbought
FROM (
    SELECT c.documento, c.nombre AS cliente, s.nombre AS proveedor, p.proveedor_fk, list(p.codigo) AS bought
    FROM venta v {_JOIN_SUPPLIER} JOIN cliente c ON c.documento = v.cliente_fk GROUP BY ALL
) JOIN (SELECT proveedor_fk, list(codigo) AS offered FROM producto GROUP BY ALL) USING (proveedor_fk)
"""

LOYAL_CUSTOMERS = f"SELECT documento, cliente, proveedor FROM ({UNBOUGHT_PRODUCTS}) WHERE len(unbought) = 0"

CATALOGUE_GAPS = f"""
SELECT documento, proveedor, n_productos, unbought[1] AS missing_codigo
FROM ({UNBOUGHT_PRODUCTS}) WHERE len(unbought) = 1
"""

TOP_CITY_BY_SUPPLIER = f"""
SELECT * FROM (
    SELECT s.nombre AS proveedor, b.ciudad_fk AS ciudad, {_TOTAL_AMOUNT} AS monto
    FROM venta v {_JOIN_BRANCH} {_JOIN_SUPPLIER} GROUP BY ALL
) QUALIFY row_number() OVER (PARTITION BY proveedor ORDER BY monto DESC NULLS FIRST, ciudad NULLS LAST) = 1
"""

TOP_SELLER_BY_BRANCH = f"""
SELECT * FROM (
    SELECT b.id AS sucursal_id, b.nombre AS sucursal, e.nombre AS vendedor, {_TOTAL_AMOUNT} AS monto
    FROM venta v {_JOIN_BRANCH} GROUP BY ALL
) QUALIFY row_number() OVER (PARTITION BY sucursal_id ORDER BY monto DESC NULLS FIRST, vendedor) = 1
"""

REPORT_DIGEST = f"""
SELECT 'revenue_by_city' AS report, ciudad AS subject, NULL::VARCHAR AS answer, monto_total AS measure
FROM ({REVENUE_BY_CITY})
UNION ALL SELECT 'revenue_by_supplier', proveedor, NULL, facturacion FROM ({REVENUE_BY_SUPPLIER})
UNION ALL SELECT 'top_product', NULL, codigo, total_unidades FROM ({TOP_PRODUCT})
UNION ALL SELECT 'top_product_by_city', ciudad, codigo, total_unidades FROM ({TOP_PRODUCT_BY_CITY})
UNION ALL SELECT 'loyal_customers', proveedor, documento, NULL FROM ({LOYAL_CUSTOMERS})
UNION ALL SELECT 'top_city_by_supplier', proveedor, ciudad, monto FROM ({TOP_CITY_BY_SUPPLIER})
UNION ALL SELECT 'top_seller_by_branch', sucursal_id::VARCHAR, vendedor, monto FROM ({TOP_SELLER_BY_BRANCH})
"""

REVENUE_ROLLUP = f"""
SELECT CASE grouping(c.departamento, b.ciudad_fk, b.id)
        WHEN 0 THEN 'branch' WHEN 1 THEN 'city' WHEN 3 THEN 'province' ELSE 'total' END AS level,
    c.departamento, b.ciudad_fk AS ciudad, b.id AS sucursal_id,
    count(*) AS n_ventas, count(DISTINCT v.cliente_fk) AS n_clientes, {_TOTAL_AMOUNT_OR_ZERO} AS monto_total
FROM venta v {_JOIN_BRANCH} LEFT JOIN ciudad c ON c.nombre = b.ciudad_fk
GROUP BY ROLLUP (c.departamento, b.ciudad_fk, b.id)
"""

MONTHLY_CITY_REVENUE = f"""
WITH sold AS (
    SELECT b.ciudad_fk AS ciudad, date_trunc('month', v.fecha)::DATE AS month, count(*) AS n, {_TOTAL_AMOUNT} AS monto
    FROM venta v {_JOIN_BRANCH} WHERE b.ciudad_fk IS NOT NULL AND v.fecha IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT ciudad, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM sold GROUP BY ciudad
), months AS (
    SELECT ciudad, month, coalesce(n, 0) AS n_ventas, coalesce(monto, 0)::DECIMAL(31,2) AS monto_total
    FROM calendar LEFT JOIN sold USING (ciudad, month)
)
SELECT m.*,
    (SELECT sum(o.monto_total)::DECIMAL(31,2) FROM months o
     WHERE o.ciudad = m.ciudad AND year(o.month) = year(m.month) AND o.month <= m.month) AS year_to_date,
    (SELECT o.monto_total FROM months o
     WHERE o.ciudad = m.ciudad AND o.month = m.month - INTERVAL 1 YEAR) AS year_before
FROM months m
"""

_PAYMENT_TOTAL_TEMPLATE = (
    f"coalesce(sum({_SALE_AMOUNT}) FILTER (v.metodo_pago = '{{}}'), 0)::DECIMAL(31,2)"
)

PAYMENT_MIX = f"""
SELECT b.id AS sucursal_id, b.nombre AS sucursal,
    {_PAYMENT_TOTAL_TEMPLATE.format("efectivo")} AS efectivo,
    {_PAYMENT_TOTAL_TEMPLATE.format("tarjeta Crédito")} AS credito,
    {_PAYMENT_TOTAL_TEMPLATE.format("tarjeta Débito")} AS debito,
    {_PAYMENT_TOTAL_TEMPLATE.format("transferencia")} AS transferencia,
    {_PAYMENT_TOTAL_TEMPLATE.format("transferencia bolsillo (Nequ, Daviplata, otro)")} AS bolsillo,
    {_TOTAL_AMOUNT_OR_ZERO} AS monto_total
FROM sucursal b LEFT JOIN vendedor e ON e.sucursal_fk = b.id LEFT JOIN venta v ON v.vendedor_fk = e.documento
GROUP BY ALL
"""

PRODUCT_REVENUE_SHARE = f"""
SELECT *, row_number() OVER ranking AS position,
    row_number() OVER (PARTITION BY proveedor_fk ORDER BY facturacion DESC, codigo) AS supplier_position,
    (sum(facturacion) OVER ranking)::DECIMAL(31,2) AS running_total,
    (sum(facturacion) OVER ranking)::DOUBLE / nullif(sum(facturacion) OVER (), 0)::DOUBLE AS running_share
FROM (
    SELECT p.codigo, p.proveedor_fk, {_TOTAL_AMOUNT_OR_ZERO} AS facturacion
    FROM producto p LEFT JOIN venta v ON v.producto_fk = p.codigo GROUP BY ALL
) WINDOW ranking AS (ORDER BY facturacion DESC, codigo)
"""

PROVINCE_TRADE_FLOWS = f"""
SELECT sc.departamento AS supplier_province, bc.departamento AS branch_province,
    cc.departamento AS customer_province, count(*) AS n_ventas, {_TOTAL_AMOUNT_OR_ZERO} AS monto_total
FROM venta v {_LEFT_JOIN_DIMENSIONS} LEFT JOIN cliente c ON c.documento = v.cliente_fk
    LEFT JOIN ciudad sc ON sc.nombre = s.ciudad_fk
    LEFT JOIN ciudad bc ON bc.nombre = b.ciudad_fk
    LEFT JOIN ciudad cc ON cc.nombre = c.ciudad_fk
GROUP BY ALL
"""

UNATTRIBUTED_REVENUE = f"""
SELECT CASE WHEN e.documento IS NULL THEN 'no_seller' WHEN b.id IS NULL THEN 'no_branch'
        WHEN b.ciudad_fk IS NULL THEN 'no_city' ELSE 'ok' END AS city_status,
    CASE WHEN p.codigo IS NULL THEN 'no_product' WHEN s.id IS NULL THEN 'no_supplier'
        ELSE 'ok' END AS supplier_status,
    count(*) AS n_ventas, count(*) - count({_SALE_AMOUNT}) AS n_without_amount, {_TOTAL_AMOUNT_OR_ZERO} AS monto_total
FROM venta v {_LEFT_JOIN_DIMENSIONS} GROUP BY ALL
"""

REVENUE_ATTRIBUTION_SHIFT = f"""
SELECT 'sucursal' AS dimension, v.vendedor_sucursal AS recorded, b.nombre AS credited,
    count(*) AS n_ventas, {_TOTAL_AMOUNT_OR_ZERO} AS monto_total
FROM (SELECT *, vendedor_documento AS vendedor_fk FROM pos_general) v {_JOIN_BRANCH}
WHERE v.vendedor_sucursal <> b.nombre GROUP BY ALL
UNION ALL
SELECT 'proveedor', v.proveedor_nombre, s.nombre, count(*), {_TOTAL_AMOUNT_OR_ZERO}
FROM (SELECT *, producto_codigo AS producto_fk FROM pos_general) v {_JOIN_SUPPLIER}
WHERE v.proveedor_nombre <> s.nombre GROUP BY ALL
"""

WARRANTIES_IN_FORCE = """
SELECT v.id_venta, v.cliente_fk, v.producto_fk, v.cantidad, s.nombre AS proveedor,
    (v.fecha::DATE + to_months(p.garantia_meses))::DATE AS expires_on
FROM venta v JOIN (FROM producto WHERE garantia_meses BETWEEN 1 AND 1200) p ON p.codigo = v.producto_fk
    LEFT JOIN proveedor s ON s.id = p.proveedor_fk
WHERE v.fecha::DATE <= DATE '2025-01-01' AND expires_on > DATE '2025-01-01'
"""
