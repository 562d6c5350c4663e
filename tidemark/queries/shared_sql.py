"""Common table expressions (CTEs) shared by the queries' SQL statements (DuckDB dialect)."""


def parse_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def split_csv_line(line_expr: str) -> str:
    """Build an expression that splits a CSV line into a list of fields, or null if its quoting is malformed."""
    field_pattern = '(?:"(?:[^"]|"")*"|[^",]*)'
    return f"""CASE WHEN regexp_full_match({line_expr}, '{field_pattern}(?:,{field_pattern})*') THEN list_transform(
        regexp_extract_all({line_expr} || ',', '({field_pattern}),', 1),
        lambda raw: nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
    ) END"""


def chunks_with_ties(cte_name: str, table: str, cursor: str, size_expr: str) -> str:
    """Build a recursive CTE that splits `table` into chunks, keeping rows with equal cursors together.

    `size_expr` may reference `total`, the number of rows with a non-null cursor.
    """
    return f"""
{cte_name}_places AS MATERIALIZED (
    SELECT {cursor} AS cursor_value, row_number() OVER (ORDER BY {cursor}) AS place,
           count(*) OVER (ORDER BY {cursor}) AS tie_end, count(*) OVER () AS total
    FROM {table} WHERE {cursor} IS NOT NULL
),
{cte_name} AS (
    SELECT 1::BIGINT AS run_seq, nullif(cursor_value, cursor_value) AS previous_offset,
           cursor_value AS new_offset, tie_end AS rows_in, tie_end, total, {size_expr} AS size
    FROM {cte_name}_places WHERE place = least({size_expr}, total)
    UNION ALL
    SELECT c.run_seq + 1, c.new_offset, p.cursor_value, p.tie_end - c.tie_end, p.tie_end,
           c.total, c.size
    FROM {cte_name} c JOIN {cte_name}_places p ON p.place = least(c.tie_end + c.size, c.total)
    WHERE c.tie_end < c.total
)"""


def share(parts: int, total_expr: str = "total") -> str:
    return f"(({total_expr} + {parts - 1}) // {parts})"


def feed_chunks(parts: int) -> str:
    """Build the CTEs `records`, `chunks` (1/`parts` of the records each) and `chunked` (the two joined)."""
    return f"""{RECORDS}, {chunks_with_ties("chunks", "records", "ts", share(parts))},
chunked AS (
    SELECT r.*, c.run_seq, c.new_offset
    FROM records r ASOF JOIN chunks c ON r.ts <= c.new_offset
)"""


def keyed_chunks(table: str, cursor: str, key: str, parts: int) -> str:
    """Build the `chunked` CTE, which assigns a `run_seq` to each row with a non-null cursor.

    The unique `key` breaks ties between equal cursors.
    """
    return f"""
chunked AS (
    SELECT *, (row_number() OVER (ORDER BY {cursor}, {key}) - 1)
              // {share(parts, "count(*) OVER ()")} + 1 AS run_seq
    FROM {table} WHERE {cursor} IS NOT NULL
)"""


RECORDS = f"""
parsed AS (SELECT *, {parse_integer("ts_text")} AS ts FROM feed_rows),
records AS (SELECT * FROM parsed WHERE ts IS NOT NULL)"""

NEWEST_COMMIT_FIRST = "run_seq DESC, committed_at DESC, offset_value DESC"

OFFSETS = f"""
last_commits AS (
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY {NEWEST_COMMIT_FIRST}) = 1
),
jobs AS (
    SELECT j.*, c.offset_value, c.run_seq FROM extract_jobs j LEFT JOIN last_commits c USING (job_id)
)"""

PENDING = f"""{RECORDS}, {OFFSETS},
pending AS (
    SELECT j.job_id, j.offset_value, j.chunk_size, r.*
    FROM jobs j JOIN records r USING (feed_id)
    WHERE j.offset_value IS NULL OR r.ts > j.offset_value
)"""

COMMITTED = """
folders AS (
    SELECT job_id, output_path, min(run_seq) AS run_seq, min(committed_at) AS committed_at
    FROM offset_commits WHERE output_path IS NOT NULL GROUP BY ALL
),
committed AS (SELECT * FROM folders JOIN chunk_outputs USING (output_path))"""

DATA_LINES = """
data_lines AS (
    SELECT l.* FROM csv_lines l LEFT JOIN csv_files f USING (file_id)
    WHERE line_text <> '' AND (line_no <> 1 OR f.header_option IS DISTINCT FROM 'true')
)"""

SPLIT_LINES = f"""{DATA_LINES},
split_lines AS (SELECT *, {split_csv_line("line_text")} AS fields FROM data_lines),
bound_lines AS (SELECT *, {parse_integer("fields[4]")} AS ts FROM split_lines)"""

NAME_SORT_ORDER = "id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST"
