import re
from datetime import datetime
from pathlib import Path

from tests.support import assert_rows_equal, write_files


def test_readme_example_loads_custom_model(spark, tmp_path):
    exports = {
        "members/all.jsonl": '{"member_id": "x", "town": " old  TOWN"}\n{"member_id": "y"}\n',
        "visits/monday.csv": "visit_no,member_id,entered_at\n1,y,3/4/2024 9:05\n2,stranger,3/4/2024 9:06\n",
    }
    write_files(tmp_path / "landing", exports)
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    exec(
        re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1],
        {"spark": spark, "root": str(tmp_path)},
    )

    joined_df = spark.sql(
        "SELECT member_id, town, entered_at FROM members FULL JOIN visits USING (member_id)"
    )
    assert_rows_equal(
        joined_df, [(0, "Old Town", None), (1, "N/A", datetime(2024, 3, 4, 9, 5))]
    )
