"""Export the wide log in the loader's input formats, for systems that cannot read Parquet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.errors import raise_on_violations
from tillwright.functions.images import LOSSLESS_JSON_OPTIONS
from tillwright.schema import TEXT, TIME, WIDE_LOG, Field

# Gzip is not splittable, so cap the file size to let a compressed export be read in parallel.
_LINES_PER_COMPRESSED_FILE = 25_000


def export_log(
    log: DataFrame, path: str, file_format: str, compressed: bool = False
) -> None:
    """Write one line per sale to a new folder, as ``sql``, ``csv`` or ``json``.

    JSON is lossless. SQL and CSV exports fail if a string contains a line break, and CSV cannot distinguish an
    empty string from null. Uncompressed output is many times larger than the log; set ``compressed`` to write
    gzip files, which the loader reads directly.
    """
    lines = log.select("id_venta", _LINE_FORMATTERS[file_format]().alias("texto"))
    if file_format != "json":
        all_text = F.concat_ws(
            "", *(field.name for field in WIDE_LOG.fields if field.type == TEXT)
        )
        raise_on_violations(
            log.filter(all_text.contains("\n") | all_text.contains("\r")),
            f"export of a line break as {file_format}",
        )
    options = (
        {"compression": "gzip", "maxRecordsPerFile": _LINES_PER_COMPRESSED_FILE}
        if compressed
        else {}
    )
    lines.select("texto").write.options(**options).text(path)


def compare_restored(log: DataFrame, restored: DataFrame) -> DataFrame:
    """Reconcile both tables, giving each ``id_venta`` an ``outcome``: restored, changed, missing or unexpected.

    To avoid shuffling full rows, the join uses only ids and a SHA-256 digest of the remaining columns.
    """

    def hash_rows(df: DataFrame, digest_column: str) -> DataFrame:
        return df.select(
            "id_venta", _row_digest(WIDE_LOG.columns[1:]).alias(digest_column)
        )

    outcome = (
        F.when(F.isnull("copy"), "missing")
        .when(F.isnull("original"), "unexpected")
        .when(F.col("original") == F.col("copy"), "restored")
        .otherwise("changed")
    )
    joined = hash_rows(log, "original").join(
        hash_rows(restored, "copy"), "id_venta", "full"
    )
    return joined.select("id_venta", outcome.alias("outcome"))


def _row_digest(columns: list[str]) -> Column:
    """Hash the columns with SHA-256. Length prefixes and a dash for null keep the encoding unambiguous."""
    values = (F.col(column).cast(TEXT) for column in columns)
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(value).cast(TEXT), F.lit(":"), value), F.lit("-")
        )
        for value in values
    )
    return F.unhex(F.sha2(F.concat(*encoded), 256))


def _literal(field: Field, quote: str, null_value: str) -> Column:
    text = F.col(field.name).cast(TEXT)
    if field.type in (TEXT, TIME):
        text = F.concat(
            F.lit(quote), F.replace(text, F.lit(quote), F.lit(2 * quote)), F.lit(quote)
        )
    return F.coalesce(text, F.lit(null_value))


def _sql_line() -> Column:
    prefix = f"INSERT INTO {WIDE_LOG.name} ({', '.join(WIDE_LOG.columns)}) VALUES ("
    literals = F.concat_ws(
        ", ", *(_literal(field, "'", "NULL") for field in WIDE_LOG.fields)
    )
    return F.concat(F.lit(prefix), literals, F.lit(");"))


def _csv_line() -> Column:
    return F.concat_ws(",", *(_literal(field, '"', "") for field in WIDE_LOG.fields))


def _json_line() -> Column:
    return F.to_json(F.struct(*WIDE_LOG.columns), LOSSLESS_JSON_OPTIONS)


_LINE_FORMATTERS = {"sql": _sql_line, "csv": _csv_line, "json": _json_line}
