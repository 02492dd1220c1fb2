"""Generate a small edge-case store: ties, nulls, hot keys, orphaned rows, max-length strings and malformed lines.

All data, including the corrupted audit row images and load lines, is synthetic.
"""

import json
import random
from datetime import datetime
from decimal import Decimal

from tillwright.schema import (
    FK_TO_LOG_COLUMN,
    MASTER_TABLES,
    NARROW_LOG,
    PAYMENT_METHODS,
    SALE,
    WIDE_LOG,
)

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
CITIES = ["Cali", "cali", "Cali ", "Popayán", "", "c" * 50, "～", "\U0001f3d9"]
PROVINCES = ["Valle", "valle", "Huila", "Sin definir", "～", "\U0001f304"]
NAMES = ["Sam", "sam", 'O\'Neil, "Al" \\', "n" * 100, "", "NULL", "a) VALUES (b"]
KEYS = {
    "ciudad": CITIES,
    "cliente": [
        "0000000000",
        "0000000000",
        "1.2",
        "12",
        "012",
        "",
        "x",
        "d" * 20,
        "77",
        "78",
        "79",
    ],
    "proveedor": [1, 1, 2, 3, 10, -4, 11],
    "sucursal": [1, 1, 2, 3, 9, 10, 11],
    "vendedor": ["v1", "v1", "V1", "v2", "v3", "v4", "v5"],
    "producto": ["p1", "p1", "p1 ", "p2", "p3", "p4", "p5", "～", "\U0001f34e"],
}
# The March 2024 timestamp falls in the DST gap of the test session's time zone.
TIMES = [
    datetime(2022, 1, 31, 9),
    datetime(2022, 7, 1),
    datetime(2023, 11, 15),
    datetime(2024, 1, 31, 23, 59, 59, 999999),
    datetime(2024, 2, 1),
    datetime(2024, 3, 10, 2, 30, 0, 120000),
    datetime(2024, 7, 1),
    datetime(2024, 10, 1),
    datetime(2025, 1, 1, 8),
]
PRICES = [
    Decimal(text)
    for text in (
        "10.00",
        "10.00",
        "10.00",
        "2.00",
        "50.00",
        "0.00",
        "-3.25",
        "99999999.99",
    )
]
PHONES = ["555-1", "5551", "000", "", "12", "555 2", "5552"]


class EdgeCaseStoreGenerator:
    """Generate random tables from a seed.

    If ``complete`` is true, provinces and customer, seller and product names are never null in the log.
    """

    def __init__(self, seed, complete=True):
        self.random = random.Random(seed)
        self.complete = complete

    def tables(self):
        log = [self.log_row(sale_id) for sale_id in range(1, 150)]
        log += [{**log[index % 3], "id_venta": 200 + index} for index in range(24)]
        migrated = [
            {
                column: row[FK_TO_LOG_COLUMN.get(column, column)]
                for column in SALE.columns
            }
            for row in log[:60]
        ]
        visits = [
            {
                **self.sale(1000 + 10 * visit + line),
                "cliente_fk": "12",
                "vendedor_fk": "v2",
                "fecha": timestamp,
            }
            for visit, timestamp in enumerate(TIMES)
            for line in range(10)
        ]
        sales = [
            *migrated,
            *(self.sale(sale_id) for sale_id in range(120, 330)),
            *visits,
        ]
        return {
            **self.masters(),
            "pos_general": log,
            "venta": sales,
            "auditoria_venta": [
                self.audit_row(3 * index, sales) for index in range(150)
            ],
            "cambio_venta": self.with_repeats(
                [self.sale_statement(7 * seq - 50) for seq in range(300)]
            ),
            "cambio_maestro": self.with_repeats(
                [self.master_statement(5 * seq - 50) for seq in range(400)]
            ),
            "carga_pos": [self.load_line(11 * index) for index in range(400)],
        }

    def pick(self, values, null_rate=0.1):
        return None if self.random.random() < null_rate else self.random.choice(values)

    def mostly(self, valid_value, invalid_values):
        return (
            self.random.choice(invalid_values)
            if self.random.random() < 0.06
            else valid_value
        )

    def with_repeats(self, statements):
        with_duplicates = statements + self.random.sample(
            statements, len(statements) // 10
        )
        return self.random.sample(with_duplicates, len(with_duplicates))

    def value(self, field):
        if field.parent:
            return self.pick(KEYS[field.parent])
        choices = {
            "fecha": TIMES,
            "cantidad": [1, 1, 2, 5],
            "precio_unitario": PRICES,
            "metodo_pago": list(PAYMENT_METHODS.values()),
            "banco": ["Uno", " Uno ", "", "  ", "\tDos", "b" * 50],
            "nombre": NAMES,
            "departamento": PROVINCES,
            "telefono": PHONES,
            "garantia_meses": [0, 1, 13, 36, 1200, 1201, 2**31 - 1],
        }
        return self.pick(
            choices.get(field.name, ["Pan", "pan", "NA"]), 0 if field.required else 0.1
        )

    def row(self, table, key):
        return {
            table.key.name: key,
            **{field.name: self.value(field) for field in table.attributes},
        }

    def sale(self, sale_id):
        return self.row(SALE, sale_id)

    def masters(self):
        tables = {}
        for table in MASTER_TABLES:
            keys = list(dict.fromkeys(KEYS[table.name]))
            rows = [
                self.row(table, key)
                for key in [keys[0], *self.random.sample(keys[1:], len(keys) - 2)]
            ]
            unique_key = table.unique or [table.key.name]
            tables[table.name] = list(
                {
                    tuple(row[name] for name in unique_key): row
                    for row in reversed(rows)
                }.values()
            )
        return tables

    def log_row(self, sale_id):
        null_rate = 0 if self.complete else 0.6
        row = {field.name: self.value(field) for field in WIDE_LOG.attributes}
        row |= {
            FK_TO_LOG_COLUMN.get(name, name): value
            for name, value in self.sale(sale_id).items()
        }
        row |= {
            f"{role}_nombre": self.pick(NAMES, null_rate)
            for role in ("cliente", "vendedor", "producto")
        }
        for role in ("cliente", "proveedor"):
            row |= {
                f"{role}_ciudad": self.pick(CITIES),
                f"{role}_departamento": self.pick(PROVINCES, null_rate),
            }
        row |= {
            "proveedor_nombre": self.pick(NAMES),
            "vendedor_sucursal": self.pick([*NAMES, "Kiosk"]),
        }
        if row["vendedor_sucursal"] == "Kiosk":
            row["cliente_ciudad"] = None
        return row | {"cliente_telefono": self.pick(PHONES[:3])}

    def who_and_when(self):
        return {
            "usuario_bd": self.pick(["ana", "Ana"]),
            "fecha_operacion": self.pick(TIMES),
        }

    def operation(self):
        return self.mostly(
            self.random.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]),
            ["insert", "MERGE"],
        )

    def image(self, sale):
        corruption = self.mostly(
            {}, [{"cantidad": "dos"}, {"fecha": "ayer"}, {"precio_unitario": 1e12}]
        )
        fields = list({**sale, **corruption}.items())
        text = json.dumps(
            dict(self.random.sample(fields, self.mostly(9, [7]))), default=_json_value
        )
        return self.mostly(text, [None, text[:40], "[]", ""])

    def audit_row(self, audit_id, sales):
        sale = self.random.choice(
            [sales[0]] * 12
            + sales[:20]
            + [self.sale(90 + audit_id % 7) for _ in range(8)]
        )
        operation = self.operation()
        return {
            "id": audit_id,
            "operacion": operation,
            "id_venta": self.mostly(sale["id_venta"], [None]),
            "datos_anteriores": None if operation == "INSERT" else self.image(sale),
            "datos_nuevos": (
                None
                if operation == "DELETE"
                else self.image(self.random.choice([sale, self.sale(0)]))
            ),
            **self.who_and_when(),
        }

    def given(self, table):
        """Generate values for all non-key columns, some invalid, and the list of columns the statement sets."""
        values = {}
        for field in table.attributes:
            value = self.value(field)
            edge_cases = [None]
            if field.length:
                edge_cases += [
                    "z" * (field.length + 1),
                    (value or "").ljust(field.length + 3),
                ]
            if field.minimum is not None:
                edge_cases.append(field.minimum - 1)
            if field.labels:
                edge_cases.append("Efectivo")
            if field.name == "precio_unitario":
                edge_cases += [
                    Decimal("99999999.995"),
                    Decimal("-99999999.994"),
                    Decimal("-0.005"),
                ]
            values[field.name] = self.mostly(value, edge_cases)
        columns = [name for name in [*values, "otra"] if self.random.random() < 0.75]
        return {**values, "columnas": columns, **self.who_and_when()}

    def sale_statement(self, seq):
        sale_id = self.pick([1, 1, 1, 1, 2, 3, 91, 92, 5000, 5001])
        return {
            "seq": seq,
            "operacion": self.operation(),
            "id_venta": sale_id,
            **self.given(SALE),
        }

    def master_statement(self, seq):
        table = self.random.choice(MASTER_TABLES)
        keys = [*map(str, KEYS[table.name]), "20", "21", "22", "23"]
        operation = self.operation()
        new_key = (
            self.mostly(self.pick(keys, 0.5), ["007", "k" * 51])
            if operation == "UPDATE"
            else None
        )
        key = self.mostly(self.pick(keys), ["+1", "k" * 51, "d" * 20 + " "])
        target = {
            "tabla": self.mostly(table.name, ["venta", table.name]),
            "clave": key,
            "clave_nueva": new_key,
        }
        return {"seq": seq, "operacion": operation, **target, **self.given(table)}

    def load_line(self, line_id):
        row = self.log_row(
            self.random.choice([1, *range(1, 120)]) if line_id % 3 else 1
        )
        edge_cases = [
            {"cantidad": 0},
            {"cantidad": "1.0"},
            {"cantidad": 2**31},
            {"cantidad": "007"},
            {"id_venta": None},
            {"precio_unitario": Decimal("1.005")},
            {"precio_unitario": Decimal("99999999.995")},
            {"precio_unitario": "4.250,50"},
            {"fecha": "2023-02-30 10:00:00"},
            {"fecha": "2023-02-03"},
            {"banco": "b" * 51},
            {"banco": "b".ljust(55)},
            {"banco": 123},
            {"metodo_pago": None},
        ]
        row |= self.pick(edge_cases, 0.7) or {}
        fmt = self.mostly(self.random.choice(["sql", "sql", "csv", "json"]), ["xml"])
        omitted = {
            name
            for name in ("id_venta", "fecha", "subcategoria", "metodo_pago")
            if self.random.random() < 0.2
        }
        payload = {
            name: row[name]
            for name in self.random.sample(list(row), len(row))
            if name not in omitted
        }
        if fmt == "sql":
            log = self.random.choice([WIDE_LOG, WIDE_LOG, NARROW_LOG])
            columns = [name for name in payload if name in log.columns]
            literals = ",".join(
                _literal(payload[name], "'", "null") for name in columns
            )
            text = f"Insert INTO {log.name} ({', '.join(columns)}) values ({literals});"
        elif fmt == "csv":
            text = ",".join(_literal(row[name], '"', "") for name in WIDE_LOG.columns)
        else:
            text = json.dumps({**payload, "caja": 4}, default=_json_value)
        text = self.mostly(
            text,
            [
                text[: len(text) // 2],
                text + ",1",
                "",
                "BEGIN;",
                "-- note",
                "id_venta,fecha",
            ],
        )
        return {
            "linea_id": line_id,
            "archivo": f"file{line_id % 2}.{fmt}",
            "formato": fmt,
            "texto": text,
        }


def _json_value(value):
    return value.isoformat() if isinstance(value, datetime) else float(value)


def _literal(value, quote, null_literal):
    if value is None:
        return null_literal
    return (
        str(value)
        if isinstance(value, int | Decimal)
        else quote + str(value).replace(quote, 2 * quote) + quote
    )
