"""A synthetic log of nine sales, small enough to compute every expected table and report by hand."""

from datetime import datetime
from decimal import Decimal

from tests.support import sale

_COLUMNS = """id_venta fecha cliente_documento cliente_ciudad cliente_departamento cliente_telefono vendedor_documento
vendedor_nombre vendedor_sucursal producto_codigo proveedor_nombre proveedor_ciudad proveedor_departamento cantidad
precio_unitario""".split()
_ROWS = """
1 01-01 c1 Cali  Valle 111 v1 Sam  Norte  p1 Acme  Tunja -      2  10.00
2 01-02 c1 Cali  Valle 111 v2 Sam  Norte  p2 Acme  Tunja Boyaca 1  25.00
3 01-03 c2 Cali  Valle 222 v3 Alex Norte  p1 Acme  Tunja -      4  10.00
4 02-01 c1 Neiva Huila -   v4 Kim  Sur    p3 Beta  Cali  -      3  5.50
5 -     c1 Cali  Valle 999 v4 Kim  Sur    p3 Beta  Cali  Valle  1  5.50
6 02-02 c3 Neiva Huila 333 v4 Kim  Sur    p1 Acme  Tunja -      1  12.00
7 02-03 c3 Neiva Huila 333 -  -    -      p3 Beta  Cali  Valle  50 5.00
8 02-04 -  -     -     -   v5 Pat  Kiosco p2 Acme  Tunja -      2  25.00
9 02-03 c3 Neiva Huila 334 v4 Kim  Sur    -  Gamma Cali  Valle  1  7.00
"""
_COLUMN_PARSERS = {
    "id_venta": int,
    "cantidad": int,
    "precio_unitario": Decimal,
    "fecha": lambda month_day: datetime.fromisoformat(f"2024-{month_day}"),
}


def _parse_row(line):
    row = {
        name: _COLUMN_PARSERS.get(name, str)(text)
        for name, text in zip(_COLUMNS, line.split())
        if text != "-"
    }
    return sale(
        **row,
        cliente_nombre=row.get("cliente_documento"),
        producto_nombre=row.get("producto_codigo"),
    )


SMALL_LOG = [_parse_row(line) for line in _ROWS.strip().splitlines()]
# Four extra sales by a new seller that change the most frequent customer city of the Norte branch.
NORTE_RELOCATION_SALES = [
    {
        **SMALL_LOG[5],
        "id_venta": sale_id,
        "vendedor_documento": "v6",
        "vendedor_sucursal": "Norte",
    }
    for sale_id in range(10, 14)
]
