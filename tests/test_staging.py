"""Tests for staging a landing folder. All file contents, including the corrupt ones, are synthetic."""

import csv
import io
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martwright.marketplace import ORDER_REVIEWS, PRODUCTS, SELLERS
from martwright.plans.stage import MissingExportsError, Sources, stage_sources
from tests.support import assert_rows_equal, write_files


def generate_reviews_csv(record_count: int, rng: random.Random) -> str:
    """Generate a CSV of multiline reviews in which some embedded lines look like separate records."""
    tokens = [
        "a",
        "📦",
        " ",
        ",",
        '"',
        "\n",
        "\r\n",
        "\n\n",
        '\nr,o,5,"x",t,n\n',
        "word " * 9,
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerow(ORDER_REVIEWS.schema.names)
    for i in range(record_count):
        comment, note = (
            "".join(rng.choices(tokens, k=rng.randrange(8))) for _ in range(2)
        )
        fields = [f"r{i}", "o", rng.choice("123456789x"), comment, "", note, "surplus"]
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow(fields[: rng.choice([4, 6, 6, 6, 6, 7])])
    return buffer.getvalue()


@pytest.mark.usefixtures("small_splits", "like_large_data")
def test_splitting_large_file_preserves_records(spark, tmp_path):
    rng = random.Random(8)
    write_files(
        tmp_path / "order_reviews",
        {
            "1.csv": generate_reviews_csv(900, rng),
            "2.csv": generate_reviews_csv(3, rng),
        },
    )
    unsplit_df, split_df = (
        Sources(str(tmp_path), largest_whole_file=size)
        .scan(spark, [ORDER_REVIEWS])
        .records
        for size in (10**6, 10**4)
    )
    assert split_df.selectExpr("shiftright(row_no, 33)").distinct().count() > 20
    expected_df = unsplit_df.orderBy("row_no").drop("row_no")
    assert (
        split_df.orderBy("row_no").select(expected_df.columns).collect()
        == expected_df.collect()
    )
    assert expected_df.count() == 903


@pytest.mark.usefixtures("small_splits")
def test_splitting_handles_unescaped_quotes_and_fields_longer_than_a_split(
    spark, tmp_path
):
    comments = ['a 5" disk', '5"', '7"', "plain", '"\n"', '"a,\n"', '"x\n,""\n"']
    comments = random.Random(9).choices(comments, k=400) + [
        '"' + "long\n" * 1500 + '"',
        "last",
    ]
    csv_text = "\n".join(
        [
            ",".join(ORDER_REVIEWS.schema.names),
            *[f"r,o,5,{comment},t,n" for comment in comments],
        ]
    )
    write_files(tmp_path, {ORDER_REVIEWS.file_name: csv_text})
    expected = [
        (i, fields[3])
        for i, fields in enumerate(csv.reader(io.StringIO(csv_text)))
        if i
    ]
    for size in (10**6, 1000):
        scan = Sources(str(tmp_path), largest_whole_file=size).scan(
            spark, [ORDER_REVIEWS]
        )[ORDER_REVIEWS.name]
        assert_rows_equal(
            scan.accepted("record_no").select("record_no", "review_comment"), expected
        )


@pytest.mark.parametrize("sizes", [(1, 2000), (2000, 1)])
def test_parquet_rows_are_numbered_in_file_path_order(spark, tmp_path, folder, sizes):
    for file_no, size in enumerate(sizes):
        pq.write_table(
            pa.table({"file": [file_no] * size, "place": range(size)}),
            tmp_path / f"part-{file_no}.parquet",
        )
    sources = Sources(tables={SELLERS.name: spark.read.parquet(str(tmp_path))})
    stage_sources([SELLERS], sources, folder, folder.table("quarantine"))
    staged_rows = [
        row[1:] for row in sorted(folder.table(SELLERS.staging_name).read().collect())
    ]
    assert staged_rows == [
        (file_no, offset)
        for file_no, size in enumerate(sizes)
        for offset in range(size)
    ]


def test_schema_inference_adds_rule_column_missing_from_json(spark, tmp_path):
    write_files(
        tmp_path,
        {PRODUCTS.file_name: '[{"product_id": "p", "product_category_name": "toys"}]'},
    )
    df = (
        Sources(str(tmp_path), infer_types=True)
        .scan(spark, [PRODUCTS])[PRODUCTS.name]
        .accepted("record_no")
    )
    assert df.dtypes[-1] == ("product_weight_g", "double")
    assert_rows_equal(df, [(1, "p", "toys", None)])


def test_missing_inputs_raise_errors(folder):
    quarantine = folder.table("quarantine")
    with pytest.raises(FileNotFoundError, match="nowhere"):
        stage_sources([PRODUCTS], Sources(f"{folder.path}/nowhere"), folder, quarantine)
    with pytest.raises(ValueError, match="sellers"):
        stage_sources([SELLERS], Sources(folder.path), folder, quarantine)
    with pytest.raises(ValueError, match="row_no"):
        stage_sources(
            [SELLERS],
            Sources(tables={SELLERS.name: folder.spark.range(3)}),
            folder,
            quarantine,
        )


def test_reports_all_missing_exports_before_writing(tmp_path, folder):
    write_files(tmp_path, {"products/today/_SUCCESS": ""})
    with pytest.raises(MissingExportsError, match="products, order_reviews"):
        stage_sources(
            [PRODUCTS, ORDER_REVIEWS],
            Sources(folder.path),
            folder / "staging",
            folder.table("quarantine"),
        )
    assert [entry.name for entry in tmp_path.iterdir()] == ["products"]
