"""The data model: a single definition of each table's columns, constraints, defaults, and primary and foreign keys.

Table and column names are in Spanish to match the stored data::

    venta -+-> cliente ---------------> ciudad   customer city
           +-> vendedor -> sucursal --> ciudad   branch city, where the sale was made
           +-> producto -> proveedor -> ciudad   supplier city
"""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]

TEXT = "string"
INT = "int"
ID = "bigint"
PRICE = "decimal(10,2)"
TIME = "timestamp_ntz"
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"

# Maps the short names used in reports to the exact payment labels recorded by the POS terminals.
PAYMENT_METHODS = {
    "efectivo": "efectivo",
    "credito": "tarjeta Crédito",
    "debito": "tarjeta Débito",
    "transferencia": "transferencia",
    "bolsillo": "transferencia bolsillo (Nequ, Daviplata, otro)",
}
# Placeholder province for automatically registered cities.
UNDEFINED_PROVINCE = "Sin definir"
# Sentinel customer document number for anonymous sales.
WALK_IN_CUSTOMER = "0000000000"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. An omitted timestamp column defaults to the write time."""

    name: str
    type: str = TEXT
    length: int | None = None
    required: bool = False
    minimum: int | None = None
    labels: tuple[str, ...] = ()
    default: str | Decimal | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is the primary key.

    ``unique`` is an additional unique key, and ``dated_by`` is the column used to partition the table by month.
    """

    name: str
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()
    dated_by: str | None = None

    @property
    def key(self) -> Field:
        return self.fields[0]

    @property
    def attributes(self) -> tuple[Field, ...]:
        return self.fields[1:]

    @property
    def links(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.parent)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


_SALE_ID = Field("id_venta", ID, required=True)
_SALE_TIME = Field("fecha", TIME)
_QUANTITY = Field("cantidad", INT, minimum=1)
_UNIT_PRICE = Field("precio_unitario", PRICE, default=Decimal(0))
_PAYMENT_METHOD = Field(
    "metodo_pago",
    required=True,
    labels=tuple(PAYMENT_METHODS.values()),
    default="efectivo",
)
_BANK = Field("banco", length=50)
_CATEGORY = Field("categoria", length=50)
_SUBCATEGORY = Field("subcategoria", length=50, default="NA")
_WARRANTY_MONTHS = Field("garantia_meses", INT, minimum=0)
_LOG_SELLER_KEY = Field("vendedor_documento", length=20)
_LOG_PRODUCT_KEY = Field("producto_codigo", length=20)
_SURROGATE_ID = Field("id", ID, required=True)
_DOCUMENT = Field("documento", length=20, required=True)
_NAME = Field("nombre", length=100, required=True)
_CITY_FK = Field("ciudad_fk", length=50, parent="ciudad")
_SEQUENCE = Field("seq", ID, required=True)
_OPERATION = Field("operacion", length=10, required=True)
_SPECIFIED_COLUMNS = Field("columnas", "array<string>", required=True)
_AUDIT_FIELDS = (Field("usuario_bd", length=50), Field("fecha_operacion", TIME))

WIDE_LOG = Table(
    "pos_general",
    (
        _SALE_ID,
        _SALE_TIME,
        Field("cliente_documento", length=20),
        _LOG_SELLER_KEY,
        _LOG_PRODUCT_KEY,
        Field("cliente_nombre", length=100),
        Field("vendedor_nombre", length=100),
        Field("producto_nombre", length=100),
        Field("cliente_ciudad", length=50),
        Field("proveedor_ciudad", length=50),
        Field("cliente_departamento", length=50),
        Field("proveedor_departamento", length=50),
        Field("cliente_telefono", length=20),
        Field("vendedor_sucursal", length=100),
        _CATEGORY,
        _SUBCATEGORY,
        Field("proveedor_nombre", length=100),
        _QUANTITY,
        _UNIT_PRICE,
        _PAYMENT_METHOD,
        _BANK,
        _WARRANTY_MONTHS,
    ),
)
NARROW_LOG = Table(
    "pos_general_short",
    (
        _SALE_ID,
        _SALE_TIME,
        _LOG_SELLER_KEY,
        _LOG_PRODUCT_KEY,
        _QUANTITY,
        _UNIT_PRICE,
        _PAYMENT_METHOD,
    ),
)

CITY = Table(
    "ciudad",
    (
        Field("nombre", length=50, required=True),
        Field("departamento", length=50, required=True),
    ),
)
CUSTOMER = Table("cliente", (_DOCUMENT, _NAME, Field("telefono", length=20), _CITY_FK))
SUPPLIER = Table("proveedor", (_SURROGATE_ID, _NAME, _CITY_FK), unique=("nombre",))
BRANCH = Table(
    "sucursal", (_SURROGATE_ID, _NAME, _CITY_FK), unique=("nombre", "ciudad_fk")
)
SELLER = Table(
    "vendedor", (_DOCUMENT, _NAME, Field("sucursal_fk", ID, parent="sucursal"))
)
PRODUCT = Table(
    "producto",
    (
        Field("codigo", length=20, required=True),
        _NAME,
        _CATEGORY,
        _SUBCATEGORY,
        _WARRANTY_MONTHS,
        Field("proveedor_fk", ID, parent="proveedor"),
    ),
)
SALE = Table(
    "venta",
    (
        _SALE_ID,
        _SALE_TIME,
        _QUANTITY,
        _UNIT_PRICE,
        _PAYMENT_METHOD,
        _BANK,
        Field("cliente_fk", length=20, parent="cliente"),
        Field("vendedor_fk", length=20, parent="vendedor"),
        Field("producto_fk", length=20, parent="producto"),
    ),
    dated_by="fecha",
)
AUDIT = Table(
    "auditoria_venta",
    (
        _SURROGATE_ID,
        _OPERATION,
        Field("id_venta", ID),
        Field("datos_anteriores"),
        Field("datos_nuevos"),
        *_AUDIT_FIELDS,
    ),
    dated_by="fecha_operacion",
)

# Staging tables for input pending load or apply. Their values are not yet validated, so they have few constraints.
LOAD_LINES = Table(
    "carga_pos",
    (Field("linea_id", ID), Field("archivo"), Field("formato"), Field("texto")),
)
SALE_STATEMENTS = Table(
    "cambio_venta",
    (
        _SEQUENCE,
        _OPERATION,
        Field("id_venta", ID),
        _SPECIFIED_COLUMNS,
        *(
            Field(field.name, "decimal(14,3)" if field.type == PRICE else field.type)
            for field in SALE.attributes
        ),
        *_AUDIT_FIELDS,
    ),
)
MASTER_STATEMENTS = Table(
    "cambio_maestro",
    (
        _SEQUENCE,
        Field("tabla", required=True),
        _OPERATION,
        Field("clave"),
        Field("clave_nueva"),
        _SPECIFIED_COLUMNS,
        Field("nombre"),
        Field("departamento"),
        Field("telefono"),
        Field("ciudad_fk"),
        Field("sucursal_fk", ID),
        Field("categoria"),
        Field("subcategoria"),
        Field("garantia_meses", INT),
        Field("proveedor_fk", ID),
        *_AUDIT_FIELDS,
    ),
)

LOG_TABLES = (WIDE_LOG, NARROW_LOG)
# In dependency order: parent tables before their children.
MASTER_TABLES = (CITY, CUSTOMER, SUPPLIER, BRANCH, SELLER, PRODUCT)
NORMALISED_TABLES = (*MASTER_TABLES, SALE)
TABLES = {
    table.name: table
    for table in (
        *LOG_TABLES,
        *NORMALISED_TABLES,
        AUDIT,
        LOAD_LINES,
        SALE_STATEMENTS,
        MASTER_STATEMENTS,
    )
}

# Maps each foreign key of the sales table to its source column in the log.
FK_TO_LOG_COLUMN = {
    "cliente_fk": "cliente_documento",
    "vendedor_fk": "vendedor_documento",
    "producto_fk": "producto_codigo",
}


def get_child_tables(parent: Table) -> list[tuple[Table, Field]]:
    """Return a (child table, foreign key) pair for each reference to ``parent``."""
    return [
        (child, fk)
        for child in NORMALISED_TABLES
        for fk in child.links
        if fk.parent == parent.name
    ]
