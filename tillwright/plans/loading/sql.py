"""DuckDB reference SQL for the load jobs. Tests compare the Spark output against these queries.

These queries explode each line into one row per field, whereas the Spark jobs keep one row per line.
"""

from tillwright.plans.migration.sql import MIGRATED_TABLES, completeness_check_sql
from tillwright.plans.quality.sql import violated_rule_sql
from tillwright.schema import (
    ID,
    INT,
    LOG_TABLES,
    NARROW_LOG,
    NORMALISED_TABLES,
    PRICE,
    TIME,
    WIDE_LOG,
    Field,
    Table,
)

_LITERAL = r"(?:(?i:null)|-?\d+(?:\.\d+)?|''(?:[^'']|'''')*'')"
_STATEMENT = rf"(?i:insert into) (\w+) \((\w+(?:, *\w+)*)\) (?i:values) \(({_LITERAL}(?:, *{_LITERAL})*)\);"
_CSV_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?"


def _try_cast_sql(field: Field, expression: str) -> str:
    target_type = {TIME: "TIMESTAMP", PRICE: "DECIMAL(38,2)"}.get(
        field.type, field.type
    )
    return f"TRY_CAST({expression} AS {target_type})"


def _is_parseable_sql(field: Field) -> str:
    pattern = {
        INT: r"-?\d+",
        ID: r"-?\d+",
        PRICE: r"-?\d+(\.\d+)?",
        TIME: _TIMESTAMP_PATTERN,
    }.get(field.type)
    return (
        f"regexp_full_match(text, '{pattern}') AND {_try_cast_sql(field, 'text')} IS NOT NULL"
        if pattern
        else "true"
    )


def _field_value_sql(field: Field) -> str:
    raw_value = f"max(text) FILTER (name = '{field.name}')"
    parsed_value = (
        f"left({raw_value}, {field.length})"
        if field.length
        else _try_cast_sql(field, raw_value)
    )
    default = (
        "'2025-02-01'"
        if field.type == TIME
        else "NULL" if field.default is None else f"'{field.default}'"
    )
    stored_type = "TIMESTAMP" if field.type == TIME else field.type
    return f"TRY_CAST(IF(bool_or(name = '{field.name}'), {parsed_value}, {default}) AS {stored_type}) AS {field.name}"


def _case_by_name_sql(expressions: dict[str, str]) -> str:
    return f"""CASE name {" ".join(f"WHEN '{name}' THEN {value}" for name, value in expressions.items())} END"""


_VALIDATED_LINES = f"""
lines AS (
    SELECT * FROM carga_pos
    WHERE texto NOT IN ('', 'BEGIN;', 'COMMIT;') AND NOT prefix(texto, '--') AND NOT prefix(texto, 'id_venta,')
), statements AS (
    SELECT linea_id, part.tabla, regexp_split_to_array(part.names, ', *') AS names,
        regexp_extract_all(part.literals, '{_LITERAL}') AS literals
    FROM (
        SELECT linea_id, regexp_extract(texto, '^{_STATEMENT}$', ['tabla', 'names', 'literals']) AS part
        FROM lines WHERE formato = 'sql'
    )
), objects AS MATERIALIZED (
    SELECT linea_id, texto FROM lines WHERE formato = 'json' AND json_type(TRY_CAST(texto AS JSON)) = 'OBJECT'
), cells (linea_id, tabla, name, text, is_scalar) AS (
    SELECT linea_id, tabla, name,
        CASE WHEN raw[1] = '''' THEN replace(raw[2:-2], '''''', '''') WHEN lower(raw) <> 'null' THEN raw END, true
    FROM (
        SELECT linea_id, tabla, unnest(names) AS name, unnest(literals) AS raw FROM statements
        WHERE len(names) = len(literals) AND len(names) = list_unique(names)
            AND ({" OR ".join(f"tabla = '{log.name}' AND list_has_all({log.columns}, names)" for log in LOG_TABLES)})
    )
    UNION ALL
    SELECT linea_id, 'pos_general', name, nullif(IF(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw), ''), true
    FROM (
        SELECT linea_id, unnest({WIDE_LOG.columns}) AS name,
            unnest(regexp_extract_all(texto || ',', '({_CSV_FIELD}),', 1)) AS raw
        FROM lines WHERE formato = 'csv' AND regexp_full_match(texto || ',', '(?:{_CSV_FIELD},){{22}}')
    )
    UNION ALL
    SELECT linea_id, 'pos_general', IF(json_exists(texto, name), name, NULL), texto ->> name,
        coalesce(json_type(texto, name), '') NOT IN ('ARRAY', 'OBJECT', 'BOOLEAN')
    FROM (SELECT *, unnest({WIDE_LOG.columns}) AS name FROM objects)
), typed AS (
    SELECT linea_id, tabla, {", ".join(map(_field_value_sql, WIDE_LOG.fields))},
        bool_and(is_scalar AND (text IS NULL OR {_case_by_name_sql({f.name: _is_parseable_sql(f) for f in WIDE_LOG.fields})}))
            AS is_readable,
        count({_case_by_name_sql({f.name: violated_rule_sql(f, _try_cast_sql(f, "text")) for f in WIDE_LOG.fields})}) AS n_broken
    FROM cells GROUP BY linea_id, tabla
), checked AS (
    SELECT *, CASE WHEN is_readable IS NOT TRUE THEN 'unreadable'
        WHEN n_broken > 0 OR (id_venta IS NULL AND formato <> 'sql') THEN 'rule' END AS fault
    FROM lines LEFT JOIN typed USING (linea_id)
), judged AS MATERIALIZED (
    SELECT *, coalesce(fault, CASE WHEN id_venta IS NOT NULL AND linea_id > min(linea_id) OVER (
        PARTITION BY formato, tabla, id_venta, fault
    ) THEN 'duplicate' END) AS reason
    FROM checked
)
"""


def _loaded_log_sql(file_format: str, log: Table) -> str:
    return f"""
    SELECT coalesce(
            id_venta, coalesce(max(id_venta) OVER (), 0) + count(*) FILTER (id_venta IS NULL) OVER (ORDER BY linea_id)
        ) AS id_venta, {", ".join(log.columns[1:])}
    FROM judged WHERE reason IS NULL AND formato = '{file_format}' AND tabla = '{log.name}'
    """


SCRIPT_WIDE_LOG = f"WITH {_VALIDATED_LINES} {_loaded_log_sql('sql', WIDE_LOG)}"

SCRIPT_NARROW_LOG = f"WITH {_VALIDATED_LINES} {_loaded_log_sql('sql', NARROW_LOG)}"

CSV_WIDE_LOG = f"WITH {_VALIDATED_LINES} {_loaded_log_sql('csv', WIDE_LOG)}"

JSON_WIDE_LOG = f"WITH {_VALIDATED_LINES} {_loaded_log_sql('json', WIDE_LOG)}"

REJECTED_LINES = f"WITH {_VALIDATED_LINES} SELECT linea_id, archivo, formato, reason FROM judged WHERE reason IS NOT NULL"

RESTORED_SALES = f"""
SELECT id_venta, CASE
    WHEN coalesce({", ".join(violated_rule_sql(f, f.name) for f in WIDE_LOG.fields)}) IS NOT NULL THEN 'missing'
    WHEN {" OR ".join(f"length({f.name}) > {f.length}" for f in WIDE_LOG.fields if f.length)} THEN 'changed'
    ELSE 'restored' END AS outcome
FROM pos_general
"""

_MIGRATED_COUNTS = " UNION ALL ".join(
    f"SELECT '{table.name}', count(*) FROM new_{table.name} WHERE {completeness_check_sql()}"
    for table in NORMALISED_TABLES
)

BOOTSTRAPPED_COUNTS = f"""
WITH {_VALIDATED_LINES}, pos_general AS MATERIALIZED ({_loaded_log_sql("sql", WIDE_LOG)}), {MIGRATED_TABLES}
SELECT 'pos_general' AS table_name, count(*) AS n_rows FROM pos_general
UNION ALL SELECT 'pos_general_short', count(*) FROM ({_loaded_log_sql("sql", NARROW_LOG)})
UNION ALL SELECT 'auditoria_venta', 0
UNION ALL {_MIGRATED_COUNTS}
"""
