"""Serialise and parse row images, the JSON snapshots of sales stored in the audit log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.schema import INT, SALE, Field

LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_STRING_FIELDS_SCHEMA = ", ".join(f"{field.name} string" for field in SALE.attributes)


def sale_values_struct() -> Column:
    """Return a struct of the eight sale columns other than the id."""
    return F.struct(*(field.name for field in SALE.attributes))


def to_row_image(sale_id: Column, values: Column) -> Column:
    """Serialise a sale to JSON, preserving null fields and microseconds. Return null if ``values`` is null."""
    fields = [values[field.name].alias(field.name) for field in SALE.attributes]
    return F.when(
        values.isNotNull(),
        F.to_json(F.struct(sale_id.alias("id_venta"), *fields), LOSSLESS_JSON_OPTIONS),
    )


def from_row_image(image: Column | str) -> Column:
    """Parse a row image into a struct matching ``sale_values_struct``. Return null if the image is null.

    Fields are cast independently, so a missing or malformed field becomes null without affecting the others.
    """

    def cast_fields(raw_fields: Column) -> Column:
        values = [
            _parse_field(field, raw_fields[field.name]).alias(field.name)
            for field in SALE.attributes
        ]
        return F.struct(*values)

    # Wrap the parsed struct in a single-element array so the JSON is parsed once rather than once per field.
    return F.when(
        F.isnotnull(image),
        F.transform(F.array(F.from_json(image, _STRING_FIELDS_SCHEMA)), cast_fields)[0],
    )


def _parse_field(field: Field, text: Column) -> Column:
    if field.type == INT:
        text = F.regexp_replace(text, r"\.0+$", "")
    return text.try_cast(field.type)
