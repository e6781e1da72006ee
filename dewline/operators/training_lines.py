"""Parse training CSV lines and validate them against the eight-column schema."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size, struct, when

from dewline.functions.csv_cells import get_cell_text, parse_decimal, split_cells
from dewline.functions.numbers import binary_flag, finite_or_null
from dewline.operators.frames import with_column_evaluated_once

# The columns of a training file, in order: the seven features, then the label.
FEATURE_COLUMNS = (
    "temperature",
    "humidity",
    "hour_of_day",
    "day_of_week",
    "temp_change_rate",
    "humidity_change_rate",
    "avg_temp_last_5min",
)
SAMPLE_COLUMNS = (*FEATURE_COLUMNS, "status_flag")
CALENDAR_COLUMNS = ("hour_of_day", "day_of_week")
LINE_KEY = ("file_name", "line_no")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the eight parsed columns and a validation ``verdict``, skipping blank lines and headers.

    Values are parsed as doubles. A value is null if it is not a finite decimal or its line does
    not have exactly eight cells. The verdict is the first failed check (``cell_count``,
    ``missing``, ``not_a_number``, ``bad_label``), or ``ok`` if all pass.
    """
    cells = col("cells")
    has_all_cells = size(cells) == len(SAMPLE_COLUMNS)
    raw_values = {
        name: get_cell_text(cells, position)
        for position, name in enumerate(SAMPLE_COLUMNS)
    }
    parsed_values = struct(
        *(parse_decimal(text).alias(name) for name, text in raw_values.items())
    )
    non_blank_lines = lines.filter(col("line_text").rlike(r"\S"))
    records = with_column_evaluated_once(
        non_blank_lines, "cells", split_cells(col("line_text"))
    ).filter(raw_values["temperature"] != "temperature")

    non_numeric_checks = [col(name).isNull() for name in SAMPLE_COLUMNS]
    non_integer_checks = [
        ~col(name).eqNullSafe(col(name).try_cast("int")) for name in CALENDAR_COLUMNS
    ]
    validation_status = (
        when(~has_all_cells, "cell_count")
        .when(reduce(or_, (text == "" for text in raw_values.values())), "missing")
        .when(reduce(or_, non_numeric_checks + non_integer_checks), "not_a_number")
        .when(binary_flag("status_flag").isNull(), "bad_label")
        .otherwise("ok")
    )
    return (
        with_column_evaluated_once(
            records, "numbers", when(has_all_cells, parsed_values)
        )
        .withColumns(
            {name: finite_or_null(col("numbers")[name]) for name in SAMPLE_COLUMNS}
        )
        .select(*lines.columns, validation_status.alias("verdict"), *SAMPLE_COLUMNS)
    )


def typed_sample_columns() -> list[Column]:
    """Return the eight sample columns cast to their declared types, for use on valid lines."""
    integer_columns = (*CALENDAR_COLUMNS, "status_flag")
    return [
        col(name).cast("int" if name in integer_columns else "double")
        for name in SAMPLE_COLUMNS
    ]


def has_features() -> Column:
    """Return a predicate for parsed lines that can be scored: eight cells, the first seven numeric."""
    return ~reduce(or_, (col(name).isNull() for name in FEATURE_COLUMNS))


def has_features_and_label() -> Column:
    """Return a predicate for parsed lines usable for training: all features and a binary label."""
    return has_features() & binary_flag("status_flag").isNotNull()
