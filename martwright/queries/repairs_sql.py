"""DuckDB reference queries for `repairs`."""

from martwright.marketplace import MARKETPLACE
from martwright.model import get_id_owner_tables
from martwright.queries.common_sql import squeezed, parse_timestamp_sql, union

_REFERENCES = union(
    f"SELECT '{name}' AS id_column, {name} AS id FROM raw_{spec.name}"
    for spec in MARKETPLACE
    for name in spec.foreign_keys
)
_PARENTS = union(
    f"SELECT DISTINCT '{name}' AS id_column, {name} AS id FROM raw_{spec.name}"
    for name, spec in get_id_owner_tables(MARKETPLACE).items()
)
REPAIR_REFERENCES = f"""
WITH parents AS MATERIALIZED (SELECT *, {squeezed("id")} AS folded FROM ({_PARENTS})),
unknown_ids AS MATERIALIZED (
    SELECT id_column, id, {squeezed("id")} AS folded, count(*) AS row_count
    FROM ({_REFERENCES}) ANTI JOIN parents USING (id_column, id) WHERE id IS NOT NULL GROUP BY ALL)
SELECT u.id_column, u.id AS unknown_id, row_count, count(p.id) AS candidates,
    CASE WHEN count(p.id) = 1 THEN min(p.id) END AS suggested_id
FROM unknown_ids u
LEFT JOIN parents p ON p.id_column = u.id_column
    AND (p.folded = u.folded OR u.folded <> '' AND starts_with(p.folded, u.folded))
GROUP BY u.id_column, u.id, row_count
"""

_TIME_VALUES = union(
    f"SELECT '{spec.name}' AS source_name, row_no, '{name}' AS column_name, {name} AS raw_value FROM raw_{spec.name}"
    for spec in MARKETPLACE
    for name in spec.time_columns
)
_TIME_OF_DAY_PATTERN = r"(\d\d?:\d\d?)(?::[0-5]\d)?"
REPAIR_TIMES = rf"""
WITH invalid AS (
    SELECT *, {squeezed("raw_value")} AS text FROM ({_TIME_VALUES})
    WHERE raw_value IS NOT NULL AND {parse_timestamp_sql("raw_value")} IS NULL),
rewritten AS (
    SELECT *, CASE
        WHEN text LIKE '%-%' THEN regexp_replace(text, '^(\d{{4}})-(\d\d)-(\d\d)[ t]{_TIME_OF_DAY_PATTERN}$', '\2/\3/\1 \4')
        WHEN text LIKE '%/__ %' THEN regexp_replace(text, '^(\d+/\d+)/(\d\d) {_TIME_OF_DAY_PATTERN}$', '\1/20\2 \3')
        ELSE regexp_replace(text, ' {_TIME_OF_DAY_PATTERN}$', ' \1') END AS usual
    FROM invalid)
SELECT source_name, row_no, column_name, raw_value,
    {parse_timestamp_sql("usual")} + to_seconds(coalesce(try_cast(split_part(text, ':', 3) AS INT), 0)) AS suggested_time
FROM rewritten
"""
