"""Column expressions for word splitting, phrase lengths and parsing delimited lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, LF, CR and form feed separate words. Vertical tab and Unicode spaces do not.
WORD_PATTERN = r"[^ \t\n\r\f]+"
GAP_PATTERN = r"[ \t\n\r\f]+"
PAGE_DELIMITER = "|"


def words(text: Column) -> Column:
    """Split ``text`` into non-empty words, in order and without normalisation."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def phrase_length(phrase: Column) -> Column:
    """Count the tokens produced by splitting on single spaces, ignoring trailing empty tokens.

    Leading and consecutive spaces add to the length. An empty phrase has length 1; an all-space phrase has length 0.
    """
    trimmed = F.rtrim(phrase)
    num_spaces = F.octet_length(trimmed) - F.octet_length(
        F.replace(trimmed, F.lit(" "))
    )
    return F.when(phrase == "", 1).when(trimmed == "", 0).otherwise(num_spaces + 1)


def has_line_break(text: Column) -> Column:
    return text.contains("\n") | text.contains("\r")


def is_valid_page_line(line: Column) -> Column:
    """Check that an ``address|category`` line has a character other than ``|`` somewhere after its first ``|``."""
    return line.rlike(r"\|[^|]")


def parse_line_address(line: Column) -> Column:
    """Return the address (first field) of a page line, or null if the line is invalid."""
    return F.when(is_valid_page_line(line), F.substring_index(line, PAGE_DELIMITER, 1))


def line_category(line: Column) -> Column:
    """Return the category (second field) of a page line, or null if the line is invalid."""
    return F.when(is_valid_page_line(line), _second_field(line, PAGE_DELIMITER))


def page_line(page: Column) -> Column:
    """Format a page record as an unescaped ``address|category`` line. Returns null if either field is null."""
    return F.concat(page["address"], F.lit(PAGE_DELIMITER), page["category"])


def parse_line_word(line: Column) -> Column:
    """Return the word (first field) of a ``word<TAB>count`` line."""
    return F.substring_index(line, "\t", 1)


def parse_line_count(line: Column) -> Column:
    """Return the count of a ``word<TAB>count`` line as a bigint, or null if it is not a plain 32-bit integer."""
    is_integer = line.rlike(r"\A[^\t]*\t[+-]?[0-9]+(\t|\z)")
    return F.when(is_integer, _second_field(line, "\t").try_cast("int").cast("bigint"))


def _second_field(line: Column, delimiter: str) -> Column:
    return F.substring_index(F.substring_index(line, delimiter, 2), delimiter, -1)
