"""Parse input lines into raw string values per column. Each line is parsed independently.

``sql``
    ``INSERT INTO table (columns) VALUES (literals);`` for one row of either log. A literal is ``NULL``, a
    number, or a single-quoted string with embedded quotes doubled.
``csv``
    The wide log's 22 fields in order, unquoted or double-quoted with embedded quotes doubled. Empty fields are null.
``json``
    One object of strings, numbers and nulls, keyed by the wide log's column names. Other keys are ignored.

The regexes use possessive quantifiers, so they run in linear time and constant stack space on lines of any length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.schema import LOG_TABLES, WIDE_LOG

FORMATS = ("sql", "csv", "json")

_STRING_SCHEMA = ", ".join(f"{column} string" for column in WIDE_LOG.columns)

_SQL_LITERAL = r"(?:'[^']*+(?:''[^']*+)*+'|-?\d++(?:\.\d++)?+|(?i:NULL))"
_SQL_HEAD = r"\A(?i:INSERT INTO) \w++ \(\w++(?:, *+\w++)*+\) (?i:VALUES) \("
_SQL_LINE = rf"{_SQL_HEAD}{_SQL_LITERAL}(?:, *+{_SQL_LITERAL})*+\);\z"

_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_CSV_LINE = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{len(WIDE_LOG.fields) - 1}}}\z"

_JSON_TEXT = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
_JSON_NEXT_VALUE = rf'\G((?:[^":]++|"{_JSON_TEXT}"|:(?!\s*+[-"\dn]))*+:\s*+)(?:"({_JSON_TEXT})"|({_JSON_NUMBER})|(null))'
_JSON_LINE = r"(?s)\A\s*+\{.*\}\s*+\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_non_data_line(text: Column) -> Column:
    """Check whether a line is empty, a BEGIN or COMMIT statement, a comment or a CSV header."""
    return (
        text.isin("", "BEGIN;", "COMMIT;")
        | text.startswith("--")
        | text.startswith("id_venta,")
    )


def parse_lines(lines: DataFrame, formats: Sequence[str] = FORMATS) -> DataFrame:
    """Add each line's target table (``tabla``), column names (``names``) and raw string values (``texts``).

    Omitted columns are absent from ``names``, while explicit nulls appear as nulls in ``texts``. All three
    columns are null if the line is malformed for its ``formato`` or that format is not in ``formats``.
    """
    parsed = lines
    parsers = {"sql": _parse_sql, "csv": _parse_csv, "json": _parse_json}
    for file_format in formats:
        parsed = parsers[file_format](parsed)
    record = F.coalesce(*(f"_{file_format}" for file_format in formats))
    return parsed.withColumn("_read", record).select(*lines.columns, "_read.*")


def _text_if_matches(file_format: str, pattern: str) -> Column:
    return F.when(
        (F.col("formato") == file_format) & F.col("texto").rlike(pattern),
        F.col("texto"),
    )


def _parsed_line_struct(table: Column, names: Column, raw_values: Column) -> Column:
    return F.struct(
        table.alias("tabla"), names.alias("names"), raw_values.alias("texts")
    )


def _parse_sql(lines: DataFrame) -> DataFrame:
    def parse_literal(literal: Column) -> Column:
        unquoted = F.replace(
            literal.substr(F.lit(2), F.length(literal) - 2), F.lit("''"), F.lit("'")
        )
        return F.when(literal.startswith("'"), unquoted).when(
            ~literal.substr(1, 1).isin("N", "n"), literal
        )

    # In a line that matches the pattern, the first closing parenthesis always ends the column list.
    with_prefix = lines.withColumn(
        "_head", F.substring_index(_text_if_matches("sql", _SQL_LINE), ")", 1)
    )
    literals = F.substr("texto", F.length("_head") + len(") VALUES (") + 1)
    tokenised = with_prefix.withColumns(
        {
            "_table": F.substring_index(F.substring_index("_head", " ", 3), " ", -1),
            "_names": F.split(
                F.replace(F.substring_index("_head", "(", -1), F.lit(" ")), ","
            ),
            "_literals": F.regexp_extract_all(literals, F.lit(_SQL_LITERAL), 0),
        }
    )
    known_names = F.coalesce(
        *(F.when(F.col("_table") == log.name, F.lit(log.columns)) for log in LOG_TABLES)
    )
    n_names = F.array_size("_names")
    # array_intersect deduplicates, so this count catches both duplicate and unknown column names.
    n_known = F.array_size(F.array_intersect("_names", known_names))
    matches_schema = (n_known == n_names) & (F.array_size("_literals") == n_names)
    record = _parsed_line_struct(
        F.col("_table"), F.col("_names"), F.transform("_literals", parse_literal)
    )
    return tokenised.withColumn("_sql", F.when(matches_schema, record))


def _parse_csv(lines: DataFrame) -> DataFrame:
    fields = F.from_csv(
        _text_if_matches("csv", _CSV_LINE), _STRING_SCHEMA, {"escape": '"'}
    )
    record = _parsed_line_struct(
        F.lit(WIDE_LOG.name), F.lit(WIDE_LOG.columns), F.array("_fields.*")
    )
    return lines.withColumn("_fields", fields).withColumn(
        "_csv", F.when(F.isnotnull("_fields"), record)
    )


def _parse_json(lines: DataFrame) -> DataFrame:
    """Parse JSON lines, preserving numeric precision and distinguishing missing keys from explicit nulls.

    Spark's parser treats missing keys as null and converts numbers via double, so each value is first rewritten
    as a tagged string: ``"=text"``, ``"=12.50"`` or ``"null="``. A null field then means a missing key, and an
    untagged one means an unsupported type, such as an array. The line is wrapped in an array because Spark
    would ignore trailing content after a single object.
    """
    tagged = F.regexp_replace(
        _text_if_matches("json", _JSON_LINE), _JSON_NEXT_VALUE, '$1"$4=$2$3"'
    )
    objects = F.from_json(
        F.concat(F.lit("["), tagged, F.lit("]")),
        f"array<struct<{_STRING_SCHEMA}>>",
        _STRICT_JSON_OPTIONS,
    )
    values = F.array("_object.*")
    all_tagged = F.forall(
        values,
        lambda value: value.isNull() | value.startswith("=") | (value == "null="),
    )
    names = F.zip_with(
        F.lit(WIDE_LOG.columns),
        values,
        lambda name, value: F.when(value.isNotNull(), name),
    )
    raw_values = F.transform(
        values, lambda value: F.when(value != "null=", F.substr(value, F.lit(2)))
    )
    record = F.when(
        F.isnotnull("_object") & all_tagged,
        _parsed_line_struct(F.lit(WIDE_LOG.name), names, raw_values),
    )
    return (
        lines.withColumn("_objects", objects)
        .withColumn(
            "_object", F.when(F.array_size("_objects") == 1, F.get("_objects", 0))
        )
        .withColumn("_json", record)
    )
