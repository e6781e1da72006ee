"""Brute-force DuckDB SQL reference implementations. Intended for tests; they do not scale."""

from pathlib import Path

NEAR_DUPLICATE_GROUPS_SQL = (
    Path(__file__).with_name("near_duplicate_groups.sql").read_text("utf-8")
)
NEAREST_SIGN_CODES_SQL = (
    Path(__file__).with_name("nearest_sign_codes.sql").read_text("utf-8")
)
