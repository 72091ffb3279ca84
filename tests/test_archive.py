"""Tests for unpacking archived exports. All exports are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from martwright.sources.archive import unpack_archive
from martwright.sources.filesystem import Location


def test_unpack_to_mounted_path_matches_spark_output_without_extra_files(
    spark, tmp_path, monkeypatch
):
    exports = [
        ("orders", "a,b\r\n1,ç"),
        ("orders", ""),
        ("../a b:%", "x\n"),
        (None, None),
    ]
    archive_df = spark.createDataFrame(
        [
            (file_no, date(2024, 3, 7), source, "a.csv", text)
            for file_no, (source, text) in enumerate(exports, -1)
        ],
        "file_no long, export_date date, source_name string, file_name string, file_text string",
    )

    def read_files(root_dir: Path, pattern: str) -> list[tuple]:
        files = filter(Path.is_file, root_dir.rglob(pattern))
        return sorted(
            (file.parent.relative_to(root_dir), file.read_bytes()) for file in files
        )

    unpack_archive(archive_df, f"file://{tmp_path}/mounted")
    with pytest.raises(FileExistsError):
        unpack_archive(archive_df, f"{tmp_path}/mounted")
    monkeypatch.setattr(Location, "mounted_path", lambda _: None)
    unpack_archive(archive_df, f"{tmp_path}/remote")
    assert len(read_files(tmp_path / "mounted", "*")) == len(exports)
    assert read_files(tmp_path / "mounted", "*") == read_files(
        tmp_path / "remote", "part-*"
    )
