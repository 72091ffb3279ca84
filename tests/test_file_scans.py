"""All file contents in this module, including the corrupt ones, are synthetic test data."""

import csv
import gzip
import io
import json
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from martwright.sources import scans
from martwright.sources.csv_files import NULL_MARKERS, scan_csv
from martwright.sources.json_files import scan_json
from tests.support import assert_rows_equal, write_files


@pytest.fixture
def schema(spark) -> StructType:
    return StructType.fromDDL("id string, size bigint, note string")


@pytest.fixture(params=["whole", "cut"])
def either_way(request, spark):
    """Provide `scan_csv` in two modes: reading whole files, and splitting every file into many chunks."""
    if request.param == "whole":
        yield scan_csv
        return

    def scan_in_chunks(spark, paths, *schema):
        total_bytes = sum(file.stat().st_size for file in Path(paths[0]).iterdir())
        spark.conf.set(
            "spark.sql.files.maxPartitionBytes", max(total_bytes // 12, 2000)
        )
        return scan_csv(spark, paths, *schema, largest_whole_file=0)

    yield scan_in_chunks
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def in_order(scan) -> list[tuple]:
    return [row[1:] for row in sorted(scan.accepted().collect())]


def test_csv_parsing_and_rejection_rules(spark, tmp_path, schema, either_way):
    text = '\ufeffid,size,note\r\na,01,"x\r\ny, ""z"""\r\n\r\n\n  \nb\\,NA, \r\n#c,"null",\r\n'
    text += 'd,2\r\ne,3,,\nf,4.5,x\ng,3x\nh,4,"NA"'
    scan = either_way(spark, write_files(tmp_path, {"a.csv": text}), schema)
    expected = [
        (1, "a", 1, 'x\r\ny, "z"'),
        (2, "  ", None, None),
        (3, "b\\", None, " "),
        (4, "#c", None, None),
    ]
    assert_rows_equal(
        scan.accepted("record_no"), [*expected, (5, "d", 2, None), (9, "h", 4, None)]
    )
    assert_rows_equal(
        scan.faulty().select("record_no", "fault", "column_name", "rejected"),
        [
            (2, "too_few_fields", None, False),
            (5, "too_few_fields", None, False),
            (6, "too_many_fields", None, True),
            (7, "bad_number", "size", True),
            (8, "too_few_fields", None, True),
        ],
    )


def test_all_null_markers_parse_as_null(spark, tmp_path, schema):
    text = "id,size,note\r\n" + "".join(
        f'"{marker}",{marker},{marker}\r\n' for marker in NULL_MARKERS
    )
    assert (
        in_order(scan_csv(spark, write_files(tmp_path, {"a.csv": text}), schema))
        == [(None,) * 3] * 18
    )


def test_quoted_carriage_return_is_preserved(spark, tmp_path, schema):
    text = 'id,size,note\na,1,"x\r"\nb,2,"\r"\r\nc,3,"NA\r"'
    expected = [("a", 1, "x\r"), ("b", 2, "\r"), ("c", 3, "NA\r")]
    assert (
        in_order(scan_csv(spark, write_files(tmp_path, {"a.csv": text}), schema))
        == expected
    )


def test_unclosed_quote_consumes_rest_of_file(spark, tmp_path, schema, either_way):
    paths = write_files(
        tmp_path,
        {"a.csv": 'id,size,note\na,1,"open\nb,2,x\n\n', "b.csv": "id,size,note\n"},
    )
    assert in_order(either_way(spark, paths, schema)) == [("a", 1, "open\nb,2,x\n")]


def test_random_csv_matches_python(spark, tmp_path, either_way):
    """A third of the generated records have the wrong number of fields."""
    rng, buffer = random.Random(6), io.StringIO()
    tokens = [
        "a",
        "é",
        "📦",
        " ",
        "\t",
        ",",
        '"',
        "\n",
        "\r",
        "\r\n",
        "\\",
        "#",
        "word " * 30,
    ]
    records = [
        [
            "".join(rng.choices(tokens, k=rng.randrange(5)))
            for _ in range(rng.choice([1, 2, *[3] * 8, 4, 5]))
        ]
        for _ in range(30_000)
    ]
    for record in [["a", "b", "c"], *records]:
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        ).writerow(record)

    paths = write_files(tmp_path, {"a.csv": buffer.getvalue()})
    scan = either_way(spark, paths, StructType.fromDDL("a string, b string, c string"))
    fault_by_field_count = {
        1: "too_few_fields",
        2: "too_few_fields",
        3: None,
        4: "too_many_fields",
        5: "too_many_fields",
    }
    expected = [
        (
            record_no,
            fault_by_field_count[len(record)],
            *[field or None for field in [*record, "", ""][:3]],
        )
        for record_no, record in enumerate(records, 1)
    ]
    assert_rows_equal(
        scan.records.selectExpr(
            "record_no", "fault", "fields[0]", "fields[1]", "fields[2]"
        ),
        expected,
    )


@pytest.mark.parametrize("few", [1000, 0])
def test_splitting_and_compression_preserve_source_order(
    spark, tmp_path, schema, small_splits, monkeypatch, few
):
    monkeypatch.setattr(scans, "_MOST_BROADCAST_SPLITS", few)

    def build_csv(numbers: range) -> str:
        return "id,size,note\r\n" + "".join(f"x,{i},some text\r\n" for i in numbers)

    paths = write_files(
        tmp_path,
        {"1.csv": build_csv(range(1000)), "3/later.csv": build_csv(range(1100, 2000))},
    )
    (tmp_path / "2.csv.gz").write_bytes(
        gzip.compress(build_csv(range(1000, 1100)).encode())
    )
    scan = scan_csv(spark, paths, schema, multiline=False, largest_whole_file=1000)
    assert scan.records.selectExpr("shiftright(row_no, 33)").distinct().count() > 10
    assert in_order(scan) == [("x", i, "some text") for i in range(2000)]
    assert_rows_equal(
        scan.accepted("record_no").filter("size < 1000"),
        [(i + 1, "x", i, "some text") for i in range(1000)],
    )


def test_columns_are_matched_by_name(spark, tmp_path, schema):
    files = {
        "1.csv": '\n"note",size,id\na,1,b\nc,2\n',
        "2.csv": "id,size,note\nd,3,e",
        "3.csv": "",
    }
    expected = [("b", 1, "a"), (None, 2, "c"), ("d", 3, "e")]
    assert in_order(scan_csv(spark, write_files(tmp_path, files), schema)) == expected


@pytest.mark.parametrize("header", ["id,size,remark", "id,size", "id,size,size"])
def test_header_schema_mismatch_raises(spark, tmp_path, schema, header):
    with pytest.raises(PySparkException, match="header of .*other.csv"):
        scan_csv(
            spark, write_files(tmp_path, {"other.csv": f"{header}\na,1,b\n"}), schema
        ).accepted().collect()


def test_csv_schema_inference_uses_all_values(spark, tmp_path):
    header = "zip,unit.price,flag,day,stray,nothing,huge\r\n"
    files = {
        "1.csv": header + "01037,1,TRUE,2024-03-07,1,NA,1\r\n" * 500,
        "2.csv": header
        + f"NA,1e2,false,2024-03-08,x,,{2**63}\r\nx,x,x,x,x,x,x,surplus\r\n",
    }
    scan = scan_csv(spark, write_files(tmp_path, files))
    expected_types = [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
        "double",
        "double",
    ]
    assert scan.accepted().dtypes[1:] == list(
        zip(header.strip().split(","), expected_types)
    )
    assert in_order(scan)[-1] == (None, 100.0, False, "2024-03-08", "x", None, 2.0**63)


def test_all_json_layouts_produce_same_records(spark, tmp_path, schema, small_splits):
    records = [
        {"note": None if i % 3 else 'n/a "é"\n', "size": i, "id": f"id{i}"}
        for i in range(120)
    ]
    files = {
        "records.json": json.dumps(records, indent=2),
        "arrays.json": json.dumps(
            {name: [row[name] for row in records] for name in schema.names}
        ),
        "labels.json": json.dumps(
            {
                name: {str(i): row[name] for i, row in enumerate(records)}
                for name in schema.names
            },
            sort_keys=True,
        ),
        "lines.jsonl": "\r\n".join(
            json.dumps({k: v for k, v in row.items() if v is not None})
            for row in records
        ),
    }
    expected = [
        (record_no, row["id"], row["size"], row["note"])
        for record_no, row in enumerate(records, 1)
    ]
    assert_rows_equal(
        scan_json(spark, write_files(tmp_path, files), schema).accepted("record_no"),
        expected * 4,
    )


def test_invalid_json_is_rejected(spark, tmp_path, schema):
    invalid_docs = ['[{"id": "a"}, {"id": "b"', '[{"id": "a"}] x', "[{'id': 'a'}]"]
    invalid_docs += [
        '{"id": ["a"], "size": [1',
        '{"id": ["a"],}',
        '[{"id":"doc"}],"y":2',
        '[{"id":"a"}],["b"]]',
    ]
    files = {f"{i}.json": text for i, text in enumerate(invalid_docs)}
    files |= {
        "empty.json": "[]",
        "bare.json": "{}",
        "hollow.json": '{"id": [], "size": {}}',
    }
    files["lines.jsonl"] = (
        '{"id": "a"}\n{"id": "cut\n\n{"id": "b"}{"id": "c"}\n{"size": 4.0}\n{}\n{"id": "d", "size": NaN}\n'
        '{"id":"tail"},"x":1\n{"id":"one"},{"id":"two"}\n'
    )
    scan = scan_json(spark, write_files(tmp_path, files), schema)
    assert_rows_equal(
        scan.accepted("record_no"),
        [(1, "a", None, None), (3, None, None, None), (4, "d", None, None)],
    )
    assert_rows_equal(
        scan.faulty().groupBy("fault").count(),
        [("invalid_json", 11), ("bad_number", 1)],
    )


def test_non_record_value_does_not_reject_whole_document(spark, tmp_path, schema):
    files = {
        "1.json": '[{"id":"p"},5,null,{"id":"q"}]',
        "2.json": '{"id":["c1","c2"],"note":null,"size":7}',
    }
    scan = scan_json(spark, write_files(tmp_path, files), schema)
    assert_rows_equal(
        scan.accepted("record_no").drop("size", "note"),
        [(1, "p"), (2, "q"), (1, "c1"), (2, "c2")],
    )
    assert_rows_equal(
        scan.faulty().select("fault", "raw_text"),
        [("not_a_record", text) for text in ("5", "null", "7")],
    )


def test_large_json_document_uses_multiple_partitions(
    spark, tmp_path, schema, like_large_data
):
    sizes = range(100_000)
    scan = scan_json(
        spark,
        write_files(tmp_path, {"a.json": json.dumps({"size": list(sizes)})}),
        schema,
    )
    assert scan.records.selectExpr("spark_partition_id()").distinct().count() > 1
    assert in_order(scan) == [(None, size, None) for size in sizes]


def test_unquoted_nan_is_null_and_quoted_nan_is_string(spark, tmp_path, schema):
    files = {
        "1.json": r'{"id": ["NaN", "\\\" NaN"], "size": [NaN, 1], "note": [NaN, NaN]}'
    }
    expected = [("NaN", None, None), ('\\" NaN', 1, None)]
    assert in_order(scan_json(spark, write_files(tmp_path, files), schema)) == expected


def test_duplicate_json_key_keeps_last_value(spark, tmp_path, schema):
    files = {"1.json": '[{"id": "a", "id": "b"}]', "2.jsonl": '{"id": "c", "id": "d"}'}
    assert in_order(scan_json(spark, write_files(tmp_path, files), schema)) == [
        ("b", None, None),
        ("d", None, None),
    ]


def test_json_schema_inference_uses_literal_syntax(spark, tmp_path):
    files = {
        "1.jsonl": '{"whole": 1, "real": 150.0, "quoted": "12", "nothing": null, "mixed": 1}',
        "2.json": '{"whole": [null], "real": [2], "mixed": [true], "late": [1e2]}',
    }
    scan = scan_json(spark, write_files(tmp_path, files))
    expected_ddl = "whole long, real double, quoted string, nothing double, mixed string, late double"
    assert scan.schema == StructType.fromDDL(expected_ddl)
    assert in_order(scan) == [
        (1, 150.0, "12", None, "1", None),
        (None, 2.0, None, None, "true", 100.0),
    ]
