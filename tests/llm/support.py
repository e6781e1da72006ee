"""Helpers for building small test corpora. All texts, insults and credentials are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dewline.llm.tables import SCHEMAS

SYLLABLES = (
    "an be co da el fi go ha in jo ka lu me no or pa qui re sa tu ver wo é ñu".split()
)
TOXIC_WORDS = ("zorblat", "krunkle", "vexmire")
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\t \r\n",
    "one",
    " leading and trailing  ",
    "two  spaces,   three\u00a0 and\u2003 wide \u3000 ones\x85 \n\n end ",
    "It's we'll THEY'RE don't.Stop!! a.b,c;d:e?",
    "▁marked▁▁words ▁",
    "<|endoftext|> in <s> the </s> middle<|endoftext|>.",
    "😀 astral 𝒳 and 漢字かな, e\u0301 and \x00 nul \ufffd",
    "x" * 3_000,
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "doc",
    "row",
    "key",
    "block",
    "digest",
    "threshold",
    "spans",
    "host",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate punctuated text from random words of 1-4 syllables; short words recur more often."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build a corpus table in Arrow format, filling missing trailing columns with nulls."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_corpus_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a corpus DataFrame with extra columns that collide with the operators' column names."""
    df = spark.createDataFrame(make_arrow_table(table_name, rows), SCHEMAS[table_name])
    return df.withColumns(
        {col_name: lit("extra") for col_name in CONFLICTING_COLUMN_NAMES}
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_corpus_df(spark, "documents", enumerate(texts))


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables to ``folder`` as Parquet, leaving unspecified tables empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_by_id(df: DataFrame, col_name: str) -> dict:
    """Collect ``col_name`` into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[col_name] for row in rows}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
