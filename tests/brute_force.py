"""Row-by-row Python reference implementation of staging and conforming, used to verify the file-based jobs."""

import csv
import io
import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import datetime
from typing import NamedTuple

from martwright.marketplace import MARKETPLACE, SELLERS
from martwright.model import TableSpec
from martwright.sources.csv_files import NULL_MARKERS
from tests.support import read_table

csv.field_size_limit(1 << 30)


class Record(NamedTuple):
    file: dict
    record_no: int
    values: dict
    surplus: int = 0


def parse_time(text: str | None) -> datetime | None:
    match = re.fullmatch(
        r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d?)", text or "", re.ASCII
    )
    if not match:
        return None
    month, day, year, hour, minute = map(int, match.groups())
    try:
        return datetime(year, month, day, hour, minute)
    except ValueError:
        return None


def clean_text(text: str | None) -> str | None:
    return None if text is None else " ".join(text.lower().split()).title()


def edit_distance(source: str, target: str) -> int:
    previous = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        current = [row]
        for column, target_char in enumerate(target, 1):
            current.append(
                min(
                    previous[column] + 1,
                    current[-1] + 1,
                    previous[column - 1] + (source_char != target_char),
                )
            )
        previous = current
    return previous[-1]


def connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def records(
    data_dir: str, spec: TableSpec, table: str = "source_files"
) -> Iterator[Record]:
    for file in read_table(data_dir, table):
        if file["source_name"] != spec.name:
            continue
        if spec.file_format == "json":
            for record_no, values in enumerate(_parse_json_records(file), 1):
                yield Record(
                    file,
                    record_no,
                    {
                        name: _nan_to_none(values.get(name))
                        for name in spec.schema.names
                    },
                )
        else:
            text = file["file_text"].removeprefix("\N{BYTE ORDER MARK}")
            header, *lines = filter(None, csv.reader(io.StringIO(text, newline="")))
            for record_no, fields in enumerate(lines, 1):
                non_null_values = {
                    name: text
                    for name, text in zip(header, fields)
                    if text not in ("", *NULL_MARKERS)
                }
                yield Record(
                    file,
                    record_no,
                    {name: non_null_values.get(name) for name in header},
                    len(fields) - len(header),
                )


def matches_type(value, data_type: str) -> bool:
    if value is None or data_type == "string":
        return True
    if data_type == "boolean":
        return value.lower() in ("true", "false")
    if data_type == "bigint":
        return (
            bool(re.fullmatch(r"[+-]?[0-9]+", str(value)))
            and -(2**63) <= int(value) < 2**63
        )
    return bool(
        re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", str(value))
    )


def declared_types(spec: TableSpec) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in spec.schema}


def infer_types(data_dir: str, spec: TableSpec) -> dict[str, str]:
    if spec is SELLERS:
        return declared_types(spec)
    rows = [record.values for record in records(data_dir, spec) if record.surplus <= 0]
    types = {}
    for name in spec.schema.names:
        values = [row[name] for row in rows if row[name] is not None]
        if spec.file_format == "json" and any(
            isinstance(value, str) for value in values
        ):
            types[name] = "string"
        else:
            matching_types = [
                data_type
                for data_type in ("bigint", "double", "string")
                if all(matches_type(value, data_type) for value in values)
            ]
            types[name] = matching_types[0] if values else "double"
    return types


def find_unparseable_columns(record: Record, types: dict[str, str]) -> list[str]:
    return [
        name
        for name, data_type in types.items()
        if not matches_type(record.values.get(name), data_type)
    ]


def read_raw_records(data_dir: str, spec: TableSpec) -> list[Record]:
    """Read a raw table as records, converting NaN to null."""
    rows = read_table(data_dir, f"raw_{spec.name}")
    return [
        Record(row, 0, {name: _nan_to_none(row[name]) for name in spec.schema.names})
        for row in rows
    ]


def read_staged_records(
    data_dir: str, spec: TableSpec, types: dict[str, str] | None = None
) -> list[Record]:
    """Return the valid records with typed values, in source order."""
    if spec is SELLERS:
        return read_raw_records(data_dir, spec)
    return cast_records(records(data_dir, spec), types or declared_types(spec))


def cast_records(batch: Iterable[Record], types: dict[str, str]) -> list[Record]:
    converters = {
        "string": str,
        "bigint": int,
        "double": float,
        "boolean": lambda text: text.lower() == "true",
    }
    return [
        record._replace(
            values={
                name: None if value is None else converters[types[name]](value)
                for name, value in record.values.items()
            }
        )
        for record in batch
        if record.surplus <= 0 and not find_unparseable_columns(record, types)
    ]


class Warehouse:
    """In-memory warehouse that stores tables as lists of rows and supports insert-only loads."""

    def __init__(self) -> None:
        self.tables = {spec.name: [] for spec in MARKETPLACE}
        self.types = {}
        self._key_maps = {spec.own_id: {} for spec in MARKETPLACE}

    def load(
        self,
        spec: TableSpec,
        batch: list[Record],
        types: dict | None = None,
        vote: bool = True,
    ) -> None:
        types = dict(types or declared_types(spec))
        dedup_key = spec.dedup_key or types
        rows = _deduplicate(dedup_key, [dict(record.values) for record in batch])
        for name, default in spec.defaults.items():
            for row in rows:
                row[name] = (
                    row[name]
                    if row[name] is not None
                    else str(default) if types[name] == "string" else default
                )
        for row in rows if spec.own_id else []:
            self._key_maps[spec.own_id].setdefault(
                row[spec.own_id], len(self._key_maps[spec.own_id])
            )

        for name in types:
            if name in spec.id_columns:
                types[name], convert = "bigint", self._key_maps[name].get
            elif types[name] != "string":
                continue
            elif (
                _is_timestamp_column([row[name] for row in rows])
                if vote
                else name.endswith("_at")
            ):
                types[name], convert = "timestamp_ntz", parse_time
            else:
                convert = clean_text
            for row in rows:
                if name in row:
                    row[name] = convert(row[name])

        rows = _deduplicate(
            dedup_key, [row for row in rows if None not in row.values()]
        )
        existing_keys = {_key(row, spec.load_key) for row in self.tables[spec.name]}
        self.tables[spec.name] += [
            row for row in rows if _key(row, spec.load_key) not in existing_keys
        ]
        self.types[spec.name] = {
            name: data_type
            for name, data_type in types.items()
            if name not in spec.withheld
        }

    def load_day_by_day(self, records_by_table: dict[TableSpec, list[Record]]) -> None:
        batches_by_day = defaultdict(lambda: defaultdict(list))
        for spec, batch in records_by_table.items():
            for record in batch:
                batches_by_day[record.file["export_date"]][spec].append(record)
        for day in sorted(batches_by_day):
            for spec, batch in batches_by_day[day].items():
                self.load(spec, batch, vote=False)

    def totals(self) -> list[tuple[str, int, int]]:
        """Return each table's name, row count and sum of surrogate keys."""
        return [
            (
                spec.name,
                len(rows),
                sum(row[name] for row in rows for name in spec.id_columns),
            )
            for spec, rows in zip(MARKETPLACE, self.tables.values())
        ]


def value_sum(values: list) -> float:
    converters = {
        str: len,
        datetime: lambda timestamp: (timestamp - datetime(1970, 1, 1)).total_seconds()
        / 60,
    }
    return math.fsum(
        converters.get(type(value), float)(value)
        for value in values
        if value is not None
    )


def _nan_to_none(value):
    return None if isinstance(value, float) and math.isnan(value) else value


def _is_timestamp_column(texts: list[str | None]) -> bool:
    return 2 * sum(parse_time(text) is not None for text in texts) >= len(texts) > 0


def _key(row: dict, key_columns) -> tuple:
    return tuple(map(row.get, key_columns))


def _deduplicate(key_columns: Iterable[str], rows: list[dict]) -> list[dict]:
    first_row_by_key = {}
    for row in rows:
        first_row_by_key.setdefault(_key(row, key_columns), row)
    return list(first_row_by_key.values())


def _parse_json_records(file: dict) -> Iterator[dict]:
    is_jsonl = file["file_name"].endswith(".jsonl")
    for text in file["file_text"].split("\n") if is_jsonl else [file["file_text"]]:
        try:
            document = json.loads(text)
        except ValueError:
            continue
        if is_jsonl or isinstance(document, list):
            yield from [document] if is_jsonl else document
            continue
        rows = {}
        for name, column in document.items():
            for row_index, value in (
                enumerate(column) if isinstance(column, list) else column.items()
            ):
                rows.setdefault(int(row_index), {})[name] = value
        yield from (rows[row_index] for row_index in sorted(rows))
