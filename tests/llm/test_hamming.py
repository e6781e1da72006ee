"""Tests comparing Hamming nearest-neighbour search with a brute-force reference."""

import math
import random
import re

import pytest

from dewline.llm import jobs, sql
from dewline.llm.hamming import find_nearest_codes, sign_code
from tests.llm.support import make_corpus_df, get_executed_plan, run_sql
from tests.support import assert_same_rows

SCHEMA = "id bigint, code binary, shard string"


def brute_force_neighbours(queries, rows, k: int) -> list[tuple]:
    neighbours = []
    for query_id, query in queries:
        min_distances = {}
        for row_id, code in rows:
            differing_bits = int.from_bytes(query, "little") ^ int.from_bytes(
                code, "little"
            )
            distance = differing_bits.bit_count()
            min_distances[row_id] = min(distance, min_distances.get(row_id, distance))
        top_k = sorted(min_distances.items(), key=lambda item: item[::-1])[:k]
        neighbours += [(query_id, rank + 1, *item) for rank, item in enumerate(top_k)]
    return neighbours


@pytest.mark.parametrize(
    ("n_bytes", "n_rows", "k"), [(8, 3_000, 10), (1, 900, 40), (17, 300, 3), (8, 6, 50)]
)
def test_search_matches_brute_force_with_ties_skew_and_duplicates(
    spark, n_bytes, n_rows, k
):
    rng = random.Random(n_bytes)
    rows = [
        (n, bytes(n_bytes) if n % 3 == 0 else rng.randbytes(n_bytes))
        for n in range(n_rows)
    ]
    queries = [*rows[::100], (-1, b"\xff" * n_bytes)]
    rows += [
        rows[1],
        rows[1],
        (2, bytes(n_bytes)),
        (n_rows, b""),
        (n_rows + 1, b"\x01"),
    ]

    def make_codes_df(codes):
        with_nulls = [*codes, (None, b"a"), (-5, None)]
        return spark.createDataFrame([(*row, "extra") for row in with_nulls], SCHEMA)

    neighbours_df = find_nearest_codes(
        make_codes_df(queries), make_codes_df(rows), k, shard_rows=250, block_queries=8
    )
    assert sorted(neighbours_df.collect()) == sorted(
        brute_force_neighbours(queries, rows, k)
    )


def test_sign_code_sets_bits_for_positive_elements(spark):
    vectors = [[1.0, -1.0, 0.0, None, math.nan, math.inf, 2.0, -0.0, 3.0], [], None]
    codes_df = make_corpus_df(spark, "embeddings", enumerate(vectors)).select(
        sign_code("embedding")
    )
    assert [row[0] for row in codes_df.collect()] == [
        bytes([0b10000110, 0b10000000]),
        b"",
        None,
    ]


def test_search_plan_uses_one_partition_per_shard(spark, small_data):
    exchanges = re.findall(
        r"Exchange (\w+)",
        get_executed_plan(jobs.search_binary_codes(spark, small_data)),
    )
    assert exchanges == ["hashpartitioning", *["shufflepartitionidpassthrough"] * 2]


def test_job_matches_reference_sql(spark, fleet_data):
    expected = run_sql(sql.NEAREST_SIGN_CODES_SQL, fleet_data)
    assert_same_rows(jobs.search_binary_codes(spark, fleet_data), expected)
