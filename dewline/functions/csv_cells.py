"""CSV cell parsing for readers that must report why a line is malformed instead of dropping it."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, get, lit, regexp_extract_all, when

# Matches a comma and the cell after it. An unclosed quote extends to the end of the line.
CELL_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'
CELL_PADDING = ' \t\n\x0b\f\r"'
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_cells(line: Column) -> Column:
    """Split a line on commas outside double quotes."""
    return regexp_extract_all(concat(lit(","), line), lit(CELL_PATTERN), 1)


def get_cell_text(cells: Column, index: int) -> Column:
    """Return the cell at a 0-based index, trimming quotes and whitespace; null if out of range."""
    return btrim(get(cells, index), lit(CELL_PADDING))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with an optional exponent as a double; null for any other text."""
    return when(text.rlike(DECIMAL_PATTERN), text).cast("double")
