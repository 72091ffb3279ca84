"""Generates a small test dataset rich in edge cases. All data, including the corrupt files, is synthetic.

IDs may be duplicated or null, `row_no` may be negative and is independent of `export_date`, and numbers may be
NaN or infinite. Majority-vote type inference treats one timestamp column as text and one text column as a timestamp.
"""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martwright.marketplace import MARKETPLACE
from martwright.model import TableSpec
from martwright.queries.inputs import GO_LIVE

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}
_DAY_OFFSETS = [-400, -40, -9, -8, -7, -1, 0, 1, 6, 7, 8, 45]
_INVALID_TIMESTAMPS = [
    "2/30/2024 1:00",
    "2024-03-07 09:05",
    "3/7/24 9:05",
    " 3/7/2024 9:05",
    "3/7/2024 24:00",
    "1/1/0000 0:00",
    "",
]
_EDGE_CASE_TIMESTAMPS = [
    "10/15/2017 0:30",
    "2/29/2024 23:59",
    "1/1/0001 0:0",
    "10/10/1582 12:00",
    "12/31/9999 23:59",
]
_WORDS = [
    "são  paulo",
    " SÃO PAULO\t",
    "sao paulo",
    "sao pablo",
    "d'oeste",
    "credit_card",
    "CREDIT_CARD ",
    "n/a",
    "",
    " 　",
    "ßa 3x",
    'say "hi", then\nleave',
    "back\\slash",
    "two\r\nlines",
    "📦 ok",
    "x'; DROP TABLE y",
]
_STATUSES = ["delivered", " Delivered ", "canceled", "CANCELED ", "shipped"]


def write(output_dir: Path, rows: int = 150, seed: int = 7) -> str:
    rng = random.Random(seed)
    for spec in MARKETPLACE:
        ids = rng.sample(range(-(10**17), 10**17), rows)
        records = [
            {
                "row_no": row_no,
                "export_date": _random_date(rng),
                **_random_record(spec, rng),
            }
            for row_no in ids
        ]
        types = {
            field.name: _ARROW_TYPES[field.dataType.simpleString()]
            for field in spec.schema
        }
        schema = pa.schema({"row_no": pa.int64(), "export_date": pa.date32(), **types})
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            output_dir / f"raw_{spec.name}.parquet",
        )

    files = [
        (spec, variant)
        for spec in MARKETPLACE
        if spec.file_format and rows
        for variant in range(6)
    ]
    ids = rng.sample(range(-1000, 1000), len(files))
    archive = []
    for file_no, (spec, variant) in zip(ids, files):
        records = [
            _random_record(spec, rng) for _ in range(0 if variant == 5 else rows // 6)
        ]
        extension, text = (
            _render_json(records, variant, rng)
            if spec.file_format == "json"
            else _render_csv(spec, records, rng)
        )
        archive.append(
            (file_no, _random_date(rng), spec.name, f"export{extension}", text)
        )
    schema = pa.schema(
        {"file_no": pa.int64(), "export_date": pa.date32()}
        | dict.fromkeys(["source_name", "file_name", "file_text"], pa.string())
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, file)) for file in archive], schema
    )
    for name in ("source_files", "drifting_files"):
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_date(rng: random.Random):
    return GO_LIVE + timedelta(rng.choice(_DAY_OFFSETS))


def _random_record(spec: TableSpec, rng: random.Random) -> dict:
    return {
        field.name: _random_value(field.name, field.dataType.simpleString(), rng)
        for field in spec.schema
    }


def _random_value(name: str, data_type: str, rng: random.Random):
    draw = rng.random()
    if draw < 0.04:
        return None
    is_edge_case = draw < 0.1
    if data_type == "bigint":
        return (
            rng.choice([0, -3, 2**40])
            if is_edge_case
            else rng.randint(1, 9 if "zip" in name else 2)
        )
    if data_type == "double":
        return rng.choice(
            [math.nan, math.inf, 0.0, -0.125, 1999.5]
            if is_edge_case
            else [1.25, 12.5, 12.5, 70.1]
        )
    if name.endswith("_id"):
        return (
            rng.choice(["A1", "a1 ", "", "0" * 32, "a';1"])
            if is_edge_case
            else f"a{rng.randrange(50)}"
        )
    if name.endswith("_at") or name == "reply_note":
        if is_edge_case or name == "approved_at" and draw < 0.7:
            return rng.choice(_INVALID_TIMESTAMPS)
        day = f"{rng.randint(6, 9)}/{rng.randint(1, 28):02d}/2024"
        timestamp = f"{day} {rng.randrange(24)}:{rng.randrange(60):02d}"
        return rng.choice(_EDGE_CASE_TIMESTAMPS) if draw > 0.95 else timestamp
    return rng.choice(
        _STATUSES
        if name == "order_status"
        else _WORDS[5:7] if name == "payment_type" else _WORDS
    )


def _render_csv(
    spec: TableSpec, records: list[dict], rng: random.Random
) -> tuple[str, str]:
    def format_field(value) -> str:
        text = rng.choice(["", "NULL", "#N/A"]) if value is None else str(value)
        must_quote = any(char in text for char in '",\r\n')
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.1
            else text
        )

    lines = [",".join(spec.schema.names)]
    for record in records:
        fields = [format_field(value) for value in record.values()]
        draw = rng.random()
        if draw < 0.04:
            fields = fields[: rng.randint(2, len(fields) - 1)]
        elif draw < 0.08:
            fields += rng.choice([[""], ["", ""], ['"a,b"']])
        elif draw < 0.12:
            edge_case_number = rng.choice(
                ['"12,50"', "4.5", "+7", "007", "9" * 20, " 1", "1e2"]
            )
            fields[rng.randrange(len(fields))] = edge_case_number
        lines += [",".join(fields)] + [""] * (draw > 0.95)
    text = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
    return ".csv", text.rstrip("\r\n") if rng.random() < 0.5 else text


def _render_json(
    records: list[dict], variant: int, rng: random.Random
) -> tuple[str, str]:
    records = [
        {name: None if value in (math.inf,) else value for name, value in row.items()}
        for row in records
    ]
    for row in records:
        if rng.random() < 0.05:
            row["product_photos_qty"] = rng.choice([2.5, "many"])
    column_names = list(reversed(records[0])) if records else []
    sparse_records = [
        {name: row[name] for name in column_names if row[name] is not None}
        for row in records
    ]
    if variant == 0:
        return ".json", json.dumps(
            {name: [row[name] for row in records] for name in column_names}
        )
    if variant == 1:
        indexed_columns = {
            name: {str(i): row[name] for i, row in enumerate(records)}
            for name in column_names
        }
        return ".json", json.dumps(indexed_columns, indent=2, sort_keys=True)
    if variant == 2:
        lines = [json.dumps(row, ensure_ascii=False) for row in sparse_records]
        return ".jsonl", "\n".join([*lines[:3], lines[3][:-9], "", *lines[4:]])
    return ".json", json.dumps(sparse_records)[: -30 if variant == 3 else None]
