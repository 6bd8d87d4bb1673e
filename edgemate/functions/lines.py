"""Text format for graphs and matchings: one ``id,id`` pair per line, without a header."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, struct, substring_index, when

# Two signed decimal integers with optional ASCII whitespace; extra fields are ignored.
PAIR_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+,\s*+[+-]?[0-9]++\s*+(?:,|\z)"
BLANK_PATTERN = r"\A\s*+\z"

PAIR_LINE = "concat(string(u), ',', string(v))"

BYTE_ORDER_MARK = "\ufeff"


def escape_bom(line: Column, is_first_line: Column) -> Column:
    """Escape a leading byte order mark (BOM) so that the line round-trips unchanged.

    Readers strip a BOM at the start of a file as part of the encoding. Anywhere else it is an
    ordinary character, so a first line that starts with a BOM is prefixed with an extra one.
    """
    needs_escape = is_first_line & line.startswith(BYTE_ORDER_MARK)
    return when(needs_escape, concat(lit(BYTE_ORDER_MARK), line)).otherwise(line)


def is_blank(line: Column) -> Column:
    """Check whether a line is blank. The comma check short-circuits the regex for most lines."""
    return ~line.contains(",") & line.rlike(BLANK_PATTERN)


def parse_line_ids(line: Column) -> Column:
    """Parse a line into ``struct(src, dst)``, or null if it is malformed.

    An id that overflows 64 bits is parsed as null.
    """
    first = substring_index(line, ",", 1)
    second = substring_index(substring_index(line, ",", 2), ",", -1)
    ids = struct(
        first.try_cast("bigint").alias("src"), second.try_cast("bigint").alias("dst")
    )
    return when(line.rlike(PAIR_PATTERN), ids)


def bad_line_reason(line: Column) -> Column:
    """Return the reason code for a line that is already known to be malformed."""
    return (
        when(~line.contains(","), "no_comma")
        .when(~line.rlike(PAIR_PATTERN), "not_integer")
        .otherwise("out_of_range")
    )
