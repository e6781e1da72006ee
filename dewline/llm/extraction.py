"""Extract the main text of web pages by comparing pages from the same host."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lower,
    pmod,
    regexp_extract,
    xxhash64,
)

from dewline.llm.dom import parse_html
from dewline.llm.tables import sanitize_text
from dewline.llm.templates import extract_articles
from dewline.operators.frames import lookup_join

PAGES_PER_GROUP = 64
HOST_PATTERN = r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?([^/?#:]*)"


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without user info or port, or an empty string if it has none."""
    return lower(regexp_extract(sanitize_text(url), HOST_PATTERN, 1))


def extract_main_text(
    pages: DataFrame, group_pages: int = PAGES_PER_GROUP
) -> DataFrame:
    """Return ``page_id``, ``url`` and article ``text`` (one line per block) for each input row.

    Each host's pages are hash-partitioned into groups of about ``group_pages``, and a template is
    induced per group. Every page is therefore aligned, and very large hosts do not cause task
    skew. Pages without a host are compared with each other.

    The text is empty if ``html`` is null, empty or has no article. Long pages are not truncated.
    Rows are never merged or dropped, regardless of ``page_id``, and duplicate pages keep their
    text. If two template slots tie on content, the first is the article. Other columns are ignored.
    """
    pages_with_host = pages.select(
        col("page_id").cast("bigint"),
        "url",
        sanitize_text("html").alias("html"),
        extract_host("url").alias("host"),
    )
    group_counts = pages_with_host.groupBy("host").agg(
        ceil(count("*") / group_pages).alias("groups")
    )
    group_id = pmod(xxhash64("page_id", "url", "html"), col("groups"))
    pages_with_group = lookup_join(
        pages_with_host, group_counts, ["host"], salt_by="page_id"
    ).withColumn("group", group_id)
    return pages_with_group.groupBy("host", "group").applyInArrow(
        _extract_group_text, "page_id bigint, url string, text string"
    )


def _extract_group_text(pages: pa.Table) -> pa.Table:
    pages = pages.sort_by([(name, "ascending") for name in ("page_id", "url", "html")])
    texts = extract_articles([parse_html(page) for page in pages["html"].to_pylist()])
    return pages.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )
