"""Conversion between map coordinates and the ``latitude, longitude`` text that sensors send."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, lit, nullif, regexp_extract, when

from dewline.functions.numbers import as_column

_PADDED_DECIMAL = r"\s*+([+-]?[0-9]++(?:\.[0-9]++)?)\s*+"
LOCATION_PATTERN = rf"\A{_PADDED_DECIMAL},{_PADDED_DECIMAL}\z"


def parse_coordinates(location: Column | str) -> dict[str, Column]:
    """Parse ``latitude`` and ``longitude``; both are null unless the text is two plain decimals."""
    return {
        name: nullif(regexp_extract(location, LOCATION_PATTERN, group), lit("")).cast(
            "double"
        )
        for group, name in enumerate(("latitude", "longitude"), start=1)
    }


def is_valid_location(latitude: Column | str, longitude: Column | str) -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def format_location(latitude: Column | str, longitude: Column | str) -> Column:
    """Format the coordinates to four decimal places; null if either is null."""
    has_coordinates = as_column(latitude).isNotNull() & as_column(longitude).isNotNull()
    return when(has_coordinates, format_string("%.4f, %.4f", latitude, longitude))
