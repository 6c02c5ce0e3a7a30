"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations


def word_list_sql(column: str) -> str:
    return rf"list_filter(regexp_split_to_array({column}, '[ \t\n\r\f]'), lambda piece: piece <> '')"


def word_counts_sql(table: str, column: str) -> str:
    words_sql = f"SELECT unnest({word_list_sql(column)}) AS word FROM {table}"
    return f"SELECT word, count(*) AS word_count FROM ({words_sql}) GROUP BY word"


def upsert_counts_sql(
    counts_sql: str, cache_name: str, key_col: str, count_col: str
) -> str:
    """Build SQL that returns the stored counts of ``cache_name`` after upserting the rows of ``counts_sql``."""
    return f"""
        SELECT coalesce(new.{key_col}, old.entry_key) AS {key_col}, coalesce(new.{count_col}, old.amount) AS {count_col}
        FROM ({counts_sql}) AS new
        FULL JOIN (FROM stored_counts WHERE cache_name = '{cache_name}') AS old ON old.entry_key = new.{key_col}
    """


def sorted_file_sql(counts_sql: str, key_col: str) -> str:
    """Build SQL that numbers the rows of ``counts_sql`` in key order, excluding keys that contain line breaks."""
    return rf"""
        SELECT *, row_number() OVER (ORDER BY {key_col}) AS line_no
        FROM ({counts_sql}) WHERE NOT regexp_matches({key_col}, '[\r\n]')
    """


def category_counts_sql(pages_sql: str) -> str:
    return f"SELECT category, count(*) AS page_count FROM ({pages_sql}) WHERE category IS NOT NULL GROUP BY category"


def with_host_sql(pages_sql: str) -> str:
    authority = "regexp_extract(substr(address, instr(address, '://') + 3), '^[^/?#]*')"
    hostname = f"regexp_replace(string_split({authority}, '@')[-1], ':[0-9]+$', '')"
    return f"SELECT *, CASE WHEN contains(address, '://') THEN nullif({hostname}, '') END AS host FROM ({pages_sql})"


def government_pages_sql(pages_sql: str) -> str:
    return f"FROM ({with_host_sql(pages_sql)}) WHERE ends_with(host, 'gov') OR ends_with(host, 'gov.uk')"


PAGES_SQL = "SELECT entry_key, page.* FROM web_pages"
PHRASE_WORD_COUNTS_SQL = word_counts_sql("phrases", "phrase")
LINE_WORD_COUNTS_SQL = word_counts_sql("text_lines", "line")
PARSED_PAGE_LINES_SQL = """
    SELECT file_id, byte_offset, NOT contains(rtrim(line, '|'), '|') AS is_bad,
           CASE WHEN NOT is_bad THEN string_split(line, '|')[1] END AS address,
           CASE WHEN NOT is_bad THEN string_split(line, '|')[2] END AS category
    FROM page_lines
"""
VALID_PUTS_SQL = (
    "SELECT DISTINCT * FROM page_puts WHERE entry_key IS NOT NULL AND page IS NOT NULL"
)
LATEST_PUTS_SQL = f"""
    FROM ({VALID_PUTS_SQL}) QUALIFY row_number() OVER (PARTITION BY entry_key ORDER BY put_at DESC, put_id DESC) = 1
"""
PAGES_AFTER_PUTS_SQL = f"""
    SELECT entry_key, page.* FROM ({LATEST_PUTS_SQL})
    UNION ALL
    {PAGES_SQL} ANTI JOIN ({VALID_PUTS_SQL}) USING (entry_key)
"""
