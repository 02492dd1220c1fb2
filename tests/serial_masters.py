"""Reference implementation for the Spark job: apply master data statements sequentially to in-memory rows."""

from contextlib import suppress
from copy import deepcopy
from itertools import count

from tillwright.schema import (
    ID,
    MASTER_TABLES,
    NORMALISED_TABLES,
    SALE,
    TABLES,
    UNDEFINED_PROVINCE,
    get_child_tables,
)


class StatementRejected(Exception):
    pass


class SerialStore:
    def __init__(self, tables):
        self.rows = {
            table.name: deepcopy(tables.get(table.name, []))
            for table in NORMALISED_TABLES
        }
        self.audit = []

    def run(self, statements):
        """Apply the statements and return their outcomes, keyed by ``seq``."""
        outcomes = {}
        queue = sorted({stmt["seq"]: stmt for stmt in statements}.items())
        self.new_ids = {
            table.name: count(self._highest_id(table, statements) + 1)
            for table in MASTER_TABLES
            if table.unique
        }
        for seq, statement in queue:
            try:
                self._apply(statement)
                outcomes[seq] = "applied"
            except StatementRejected as exc:
                outcomes[seq] = str(exc)
        return outcomes

    def _highest_id(self, table, statements):
        ids = [row["id"] for row in self.rows[table.name]]
        for stmt in statements:
            may_change_key = stmt["operacion"] == "UPDATE" and stmt["clave"] not in (
                None,
                stmt.get("clave_nueva"),
            )
            if stmt["tabla"] == table.name and (
                may_change_key or stmt["operacion"] == "INSERT"
            ):
                with suppress(StatementRejected):
                    ids.append(_get_written_values(table, stmt).get("id"))
        return max((row_id for row_id in ids if row_id is not None), default=0)

    def tuples(self, table):
        return [
            tuple(row.get(column) for column in table.columns)
            for row in self.rows[table.name]
        ]

    def _find(self, table, key):
        keyed_rows = (
            row for row in self.rows[table.name] if row[table.key.name] is not None
        )
        return next(
            (
                row
                for row in keyed_rows
                if key is not None and str(row[table.key.name]) == str(key)
            ),
            None,
        )

    def _register_city(self, row):
        city = row.get("ciudad_fk")
        if city is not None and not self._find(TABLES["ciudad"], city):
            self.rows["ciudad"].append(
                {"nombre": city, "departamento": UNDEFINED_PROVINCE}
            )

    def _children(self, table, row):
        key = row[table.key.name]
        return [
            (child_row, fk.name)
            for child_table, fk in get_child_tables(table)
            for child_row in self.rows[child_table.name]
            if child_row.get(fk.name) == key
        ]

    def _apply(self, statement):
        table = TABLES.get(statement["tabla"])
        operation = statement["operacion"]
        if table not in MASTER_TABLES:
            raise StatementRejected("unknown_table")
        if operation not in ("INSERT", "UPDATE", "DELETE"):
            raise StatementRejected("unknown_operation")
        values = {} if operation == "DELETE" else _get_written_values(table, statement)
        if operation == "INSERT":
            if table.unique and values["id"] is None:
                values["id"] = next(self.new_ids[table.name])
            self.rows[table.name].append(self._admitted(table, None, values))
            return
        row = self._find(table, statement["clave"])
        if row is None:
            raise StatementRejected("not_found")
        children = self._children(table, row)
        if operation == "DELETE":
            if children:
                raise StatementRejected("in_use")
            self.rows[table.name].remove(row)
            return
        row.update(self._admitted(table, row, {**row, **values}))
        for child, fk_column in sorted(
            children, key=lambda pair: pair[0].get("id_venta", 0)
        ):
            before = tuple(child.get(fk.name) for fk in SALE.links)
            child[fk_column] = row[table.key.name]
            after = tuple(child.get(fk.name) for fk in SALE.links)
            if before != after:
                audit_stamp = statement.get("usuario_bd"), statement.get(
                    "fecha_operacion"
                )
                self.audit.append(
                    (statement["seq"], child["id_venta"], *before, *after, *audit_stamp)
                )

    def _admitted(self, table, old_row, new_row):
        existing_row = self._find(table, new_row[table.key.name])
        if existing_row is not None and existing_row is not old_row:
            raise StatementRejected("duplicate_key")
        for fk in table.links:
            value = new_row.get(fk.name)
            if (
                fk.parent != "ciudad"
                and value is not None
                and fk.name in new_row["written"]
            ):
                if not self._find(TABLES[fk.parent], value):
                    raise StatementRejected("unknown_parent")
        unique_values = [new_row.get(column) for column in table.unique]
        other_rows = (row for row in self.rows[table.name] if row is not old_row)
        sets_unique_key = (
            new_row["written"] & set(table.unique) and None not in unique_values
        )
        if sets_unique_key and any(
            [row.get(column) for column in table.unique] == unique_values
            for row in other_rows
        ):
            raise StatementRejected("duplicate_name")
        self._register_city(new_row)
        return new_row


def _get_written_values(table, statement):
    is_insert = statement["operacion"] == "INSERT"
    values = {}
    if is_insert and table.key.type != ID:
        values[table.key.name] = _validate_value(
            table.key, statement["clave"], table.key.name
        )
    for field in table.attributes:
        if field.name in statement["columnas"]:
            values[field.name] = _validate_value(
                field, statement[field.name], field.name
            )
        elif is_insert:
            values[field.name] = _validate_value(field, field.default, field.name)
    if is_insert and table.key.type == ID:
        values["id"] = (
            None
            if statement["clave"] is None
            else _validate_id(statement["clave"], "id")
        )
    new_key = None if is_insert else statement.get("clave_nueva")
    if new_key is not None and table.key.type == ID:
        values["id"] = _validate_id(new_key, "clave_nueva")
    elif new_key is not None:
        values[table.key.name] = _validate_value(table.key, new_key, "clave_nueva")
    return {**values, "written": set(values)}


def _validate_value(field, value, label):
    if value is None:
        if field.required:
            raise StatementRejected(f"{label}: not_null")
        return None
    if field.minimum is not None and value < field.minimum:
        raise StatementRejected(f"{label}: range")
    if field.length and len(value.rstrip(" ")) > field.length:
        raise StatementRejected(f"{label}: type")
    return value[: field.length] if field.length else value


def _validate_id(text, label):
    if not text.removeprefix("-").isdigit() or str(int(text)) != text:
        raise StatementRejected(f"{label}: type")
    return int(text)
