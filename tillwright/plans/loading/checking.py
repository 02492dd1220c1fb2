"""Validate input lines as sales and cast their values to the log schema."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.rules import (
    violated_rule,
    cast_to_field_type,
    default_value,
    first_violation,
)
from tillwright.functions.times import timestamp_ntz_literal
from tillwright.plans.loading.line_forms import FORMATS, is_non_data_line, parse_lines
from tillwright.schema import ID, INT, PRICE, TEXT, TIME, WIDE_LOG, Field

VALID = "valid"
SKIPPED = "skipped"
UNREADABLE = "unreadable"
RULE = "rule"

# Accepted string format for each type, whether or not the value was quoted.
_VALUE_PATTERNS = {
    INT: r"-?\d++",
    ID: r"-?\d++",
    PRICE: r"-?\d++(\.\d++)?",
    TIME: r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?",
}


def validate_lines(
    lines: DataFrame, loaded_at: datetime, formats: Sequence[str] = FORMATS
) -> DataFrame:
    """Validate lines with ``formato`` and ``texto``, adding ``outcome``, ``detail`` and the typed log columns.

    Omitted columns get their defaults, with ``loaded_at`` as the timestamp. Only SQL lines may omit the id.
    Restrict ``formats`` to those present in the input to keep unused parsing expressions out of the query plan.
    """
    index_exprs = [
        f"int(array_position(names, '{name}')) - 1 AS {name}_at"
        for name in WIDE_LOG.columns
    ]
    value_exprs = [f"get(texts, {name}_at) AS {name}" for name in WIDE_LOG.columns]
    parsed = (
        parse_lines(lines, formats)
        .selectExpr("*", *index_exprs)
        .selectExpr("*", *value_exprs)
    )
    is_provided = {name: F.col(f"{name}_at") >= 0 for name in WIDE_LOG.columns}
    is_provided["id_venta"] |= F.col("formato") != "sql"

    format_error = first_violation(
        (field.name, _is_malformed(field))
        for field in WIDE_LOG.fields
        if field.type != TEXT
    )
    rule_violation = first_violation(
        (
            field.name,
            F.when(is_provided[field.name], violated_rule(field, F.col(field.name))),
        )
        for field in WIDE_LOG.fields
    )
    load_timestamp = timestamp_ntz_literal(loaded_at)
    typed_columns = [
        F.when(is_provided[field.name], cast_to_field_type(field, F.col(field.name)))
        .otherwise(default_value(field, load_timestamp))
        .alias(field.name)
        for field in WIDE_LOG.fields
    ]
    outcome = (
        F.when(is_non_data_line(F.col("texto")), SKIPPED)
        .when(F.isnull("tabla") | F.isnotnull("bad_form"), UNREADABLE)
        .when(F.isnotnull("bad_value"), RULE)
        .otherwise(VALID)
    )
    error_columns = [format_error.alias("bad_form"), rule_violation.alias("bad_value")]
    typed = parsed.select(*lines.columns, "tabla", *typed_columns, *error_columns)
    validated = typed.withColumns(
        {"outcome": outcome, "detail": F.coalesce("bad_form", "bad_value")}
    )
    return validated.drop("bad_form", "bad_value")


def _is_malformed(field: Field) -> Column:
    """Flag values that fail the format check or cast. Price overflow is treated as a rule violation instead."""
    raw_value = F.col(field.name)
    malformed = ~raw_value.rlike(rf"\A{_VALUE_PATTERNS[field.type]}\z")
    if field.type != PRICE:
        malformed |= (
            raw_value.isNotNull() & cast_to_field_type(field, raw_value).isNull()
        )
    return F.when(malformed, "form")
