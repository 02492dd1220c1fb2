"""DuckDB reference SQL for the only ML job with an exact result. Tests compare the Spark output against it."""

FREQUENT_ITEMSETS = """
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY cliente_fk, vendedor_fk, fecha) AS visit, producto_fk
    FROM venta
    WHERE cliente_fk IS NOT NULL AND vendedor_fk IS NOT NULL AND fecha IS NOT NULL AND producto_fk IS NOT NULL
), needed AS (SELECT greatest(5, ceil(count(DISTINCT visit) / 10000)) FROM lines),
sets AS (
    SELECT [producto_fk] AS productos, list(visit) AS visits FROM lines
    GROUP BY producto_fk HAVING count(*) >= (FROM needed)
    UNION ALL
    SELECT list_append(productos, producto_fk), list(visit)
    FROM (SELECT productos, unnest(visits) AS visit FROM sets) JOIN lines USING (visit)
    WHERE producto_fk > productos[-1] GROUP BY productos, producto_fk HAVING count(*) >= (FROM needed)
)
SELECT productos, len(productos)::INT AS n_productos, len(visits) AS n_visitas FROM sets WHERE len(productos) > 1
"""
