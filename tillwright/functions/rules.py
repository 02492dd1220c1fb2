"""Expressions for the data model's column rules: defaults, constraint checks and type casts."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.schema import TEXT, TIME, Field


def null_string() -> Column:
    """Return a null literal of type string."""
    return F.lit(None).cast(TEXT)


def default_value(field: Field, now: Column) -> Column:
    """Return the default value for an omitted column."""
    return now if field.type == TIME else F.lit(field.default).cast(field.type)


def cast_to_field_type(field: Field, value: Column) -> Column:
    """Cast a valid value to its storage type, truncating excess trailing spaces and rounding prices to cents."""
    return (
        F.substring(value, 1, field.length)
        if field.length
        else value.try_cast(field.type)
    )


def violated_rule(field: Field, value: Column) -> Column:
    """Return the first violated rule (``not_null``, ``type``, ``range`` or ``enum``), or null if the value is valid.

    The value may be an unparsed string or have a wider type than the column.
    """
    checks = []
    if field.required:
        checks.append(F.when(value.isNull(), "not_null"))
    if field.length:
        checks.append(F.when(F.length(F.rtrim(value)) > field.length, "type"))
    if field.type != TEXT:
        checks.append(
            F.when(
                value.isNotNull() & cast_to_field_type(field, value).isNull(), "type"
            )
        )
    if field.minimum is not None:
        checks.append(F.when(cast_to_field_type(field, value) < field.minimum, "range"))
    if field.labels:
        checks.append(F.when(~value.isin(*field.labels), "enum"))
    return F.coalesce(*checks) if checks else null_string()


def first_violation(checks: Iterable[tuple[str, Column]]) -> Column:
    """Return ``"<column>: <rule>"`` for the first (column, violated rule) pair with a non-null rule."""
    return F.coalesce(
        *(F.concat(F.lit(f"{column}: "), rule) for column, rule in checks),
        _codegen_barrier_null(),
    )


def violations_array(checks: Iterable[tuple[str, Column]]) -> Column:
    """Return an array with one ``(column_name, rule)`` struct per check; ``rule`` is null if the check passes."""
    return F.array(
        *(
            F.struct(F.lit(column).alias("column_name"), rule.alias("rule"))
            for column, rule in checks
        )
    )


def is_canonical_id(text: Column) -> Column:
    """Check whether a string is a 64-bit integer in canonical form: no plus sign, spaces or leading zeros."""
    return text.try_cast("bigint").cast(TEXT).eqNullSafe(text)


def _codegen_barrier_null() -> Column:
    """Return a null expression that excludes its projection from whole-stage code generation.

    Whole-stage codegen fuses a wide table's checks into one method that is too large for the JVM to JIT-compile
    and runs several times slower than the small methods Spark generates otherwise.
    """
    return F.transform(F.array(null_string()), lambda value: value)[0]
