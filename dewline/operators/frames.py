"""Generic DataFrame helpers: deduplication by key, skew-resistant joins and unpivoting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from dewline.runtime import (
    MAX_BROADCAST_BYTES,
    is_broadcastable,
    materialize,
    get_shuffle_partitions,
)

SALTS_PER_TASK = 4


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the highest-version row for each key, with ``aggregates`` over all rows of that key.

    Null versions sort lowest, and nulls in the selected row are preserved. This uses an aggregation
    rather than a ranking window, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*version_cols, *value_cols)).alias("_row"), *aggregates
    )
    original_cols = (
        name if name in keys else col("_row")[name].alias(name) for name in df.columns
    )
    return latest_df.select(*original_cols, *latest_df.columns[len(keys) + 1 :])


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting ``df`` by ``salt_by`` to distribute skewed keys.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no
    overhead.
    """
    num_salts = SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    replicated_df = lookup_df.join(
        salted_df.select(*join_keys, "_salt").distinct().hint("merge"), list(join_keys)
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Materialize ``lookup_df``, then use a broadcast join if it is small, else a salted join."""
    lookup_df = lookup_df if lookup_df.is_cached else materialize(lookup_df)
    if is_broadcastable(lookup_df, max_bytes):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, salt_by, how)


def explode_variants(
    label_col: str, variants: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator of one row per variant, with its columns and its name in ``label_col``."""
    return inline(
        array(
            *(
                struct(
                    lit(variant).alias(label_col),
                    *(value.alias(name) for name, value in columns.items()),
                )
                for variant, columns in variants.items()
            )
        )
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    The optimizer inlines a regular column's expression into every downstream filter that uses it.
    It does not inline the output of a generator.
    """
    return df.withColumn(name, explode(array(value)))
