"""Helpers for building small tables and for comparing results."""

import io
import math
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dewline.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
DAY_START = datetime(2024, 1, 30)


def timestamp_at(**offset: float) -> datetime:
    """Return a timestamp offset from the start of the last day shown on the dashboards."""
    return DAY_START + timedelta(**offset)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` as Parquet, leaving unspecified tables empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def append_file_atomically(
    data_dir: Path, table_name: str, rows: Iterable[Mapping]
) -> None:
    """Atomically add a part file to a table directory so streams never read a partial file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def message(offset: int) -> dict:
    """Build a minimal message that parses into a sensor reading."""
    payload = b'{"sensor_id": "a", "timestamp": 1706572800000}'
    position = {"msg_offset": offset, "partition_id": 0}
    return {
        **position,
        "msg_key": None,
        "payload": payload,
        "broker_time": timestamp_at(),
    }


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def max_tasks_per_stage(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the maximum number of completed tasks in any of its stages."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numCompletedTasks for stage in stages if stage)


def collect_records(data: DataFrame | pa.Table) -> list[dict]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect a column's values, sorted by ``order_by`` or, by default, the column itself."""
    return [row[column] for row in df.orderBy(*(order_by or [column])).collect()]


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    datasets = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    if all(isinstance(data, pa.Table) for data in datasets):
        actual_items, expected_items = (
            [(field.name, _type_name(field.type)) for field in data.schema]
            for data in datasets
        )
        assert actual_items == expected_items, f"{actual_items} != {expected_items}"
    actual_items, expected_items = (
        sorted(data if isinstance(data, list) else collect_records(data), key=_sort_key)
        for data in datasets
    )
    assert len(actual_items) == len(
        expected_items
    ), f"{len(actual_items)} rows instead of {len(expected_items)}"
    for actual_row, expected_row in zip(actual_items, expected_items):
        assert actual_row.keys() == expected_row.keys()
        mismatched_columns = [
            column
            for column in actual_row
            if not _values_match(actual_row[column], expected_row[column])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_key(row: Mapping) -> tuple:
    values = [row[column] for column in sorted(row)]
    exact_values = [
        repr(value) for value in values if not isinstance(value, float | list)
    ]
    return exact_values, [
        repr(round(value, 6) + 0.0) for value in values if isinstance(value, float)
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
