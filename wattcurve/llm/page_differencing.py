"""Extract the main text of web pages by diffing each page against its neighbours in URL order.

Pages with adjacent paths on the same host tend to share a template. A page's lines are aligned
with each neighbour's by longest common subsequence (LCS), and the shared lines are removed.

Diffing cannot detect adverts or comments that vary between pages, so elements marked up as such
are dropped beforehand (:mod:`html_lines`). Only line hashes are shuffled to neighbouring pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcurve.llm.batches import map_chunks, offsets
from wattcurve.llm.expressions import text_or_empty, remove_lines
from wattcurve.llm.hot_keys import skew_safe_join
from wattcurve.llm.html_lines import page_lines
from wattcurve.session import materialize

_URL = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_PATHS_PER_BLOCK = 128
# Articles reuse stock phrases, so removal needs at least this many neighbours, all with the line.
_MIN_ARTICLE_SUPPORT = 3
# A neighbour sharing more than this fraction of a page's text is treated as a near-duplicate.
_COPY_SHARE_OF_ARTICLE = 0.5
_COPY_SHARE_OF_PAGE = 0.9


def extract_main_text(
    pages: DataFrame, neighbours_per_side: int = 3, min_witnesses: int = 2
) -> DataFrame:
    """Extract each page's main text by removing the template lines it shares with its neighbours.

    Returns ``page_id``, ``url``, ``text`` (blocks separated by two newlines) and ``n_shared_lines``.

    Neighbours are the pages at the preceding and following distinct paths on the same host. A line
    is removed if at least half of them, and at least ``min_witnesses``, share it. In content marked
    up as an article, all neighbours must share it and there must be at least three. Near-duplicates
    of the page are not counted. If pages share a path, the smallest id is used as the neighbour.

    Null or empty HTML produces empty text, and long pages are not truncated. A page with a null or
    hostless URL, or the only page on its host, is filtered by markup only. Duplicate rows get the
    same result, other columns are ignored, and empty input produces an empty result.
    """
    parsed = materialize(_parse_pages(pages), "page-lines")
    page_hashes = parsed.filter((F.col("host") != "") & (F.size("hashes") > 0))
    page_hashes = page_hashes.select(
        "page", "host", "path", "is_article", "hashes", "sizes"
    )
    neighbours = _neighbour_line_hashes(page_hashes, neighbours_per_side)
    joined = skew_safe_join(page_hashes, neighbours, ["host", "path"], "page").drop(
        "host", "path"
    )
    shared = materialize(
        _shared_lines(joined, min_witnesses).dropDuplicates(["page"]), "shared-lines"
    )

    main_text = remove_lines(F.col("lines"), F.col("shared"))
    return parsed.join(shared, "page", "left").select(
        F.col("page.page_id"),
        "url",
        F.replace(main_text, F.lit("\n"), F.lit("\n\n")).alias("text"),
        F.coalesce(F.array_size("shared"), F.lit(0))
        .cast("long")
        .alias("n_shared_lines"),
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            lines, is_article = zip(
                *map(page_lines, batch["html"].to_pylist()), strict=True
            )
            yield [
                batch["page_id"],
                batch["url"],
                list(map("\n".join, lines)),
                list(is_article),
            ]

    inputs = pages.select(
        F.col("page_id").cast("long"), "url", text_or_empty("html").alias("html")
    )
    schema = "page_id long, url string, lines string, is_article boolean"
    lines = F.array_remove(F.split("lines", "\n"), "")
    content_hash = F.xxhash64("url", "lines", "is_article").alias("content")
    return map_chunks(inputs, process_batches, schema, bulky="html").select(
        F.struct("page_id", content_hash).alias("page"),
        F.lower(F.regexp_extract("url", _URL, 1)).alias("host"),
        F.regexp_extract("url", _URL, 2).alias("path"),
        F.transform(lines, lambda line: F.hash(line)).alias("hashes"),
        F.transform(lines, lambda line: F.octet_length(line)).alias("sizes"),
        *("url", "lines", "is_article"),
    )


def _neighbour_line_hashes(page_hashes: DataFrame, per_side: int) -> DataFrame:
    """Collect the line hashes of neighbouring pages for each host and path.

    Paths are ranked and split into small blocks, each extended by ``per_side`` paths at both ends,
    so a large host is never collected into a single task.
    """
    paths = page_hashes.groupBy("host", "path").agg(
        F.min_by("hashes", "page").alias("hashes")
    )
    block_size = max(_PATHS_PER_BLOCK, per_side)
    primary_block, *overlap_blocks = (
        F.floor((F.col("rank") + offset) / block_size)
        for offset in (0, -per_side, per_side)
    )
    window = Window.partitionBy("block", "host").orderBy("rank")
    lag_offsets = [offset for offset in range(-per_side, per_side + 1) if offset]
    neighbour_hashes = F.array(
        *(F.lag("hashes", offset).over(window) for offset in lag_offsets)
    )
    return (
        _with_global_rank(paths, "host", "path")
        .withColumn(
            "block",
            F.explode(F.array_distinct(F.array(primary_block, *overlap_blocks))),
        )
        .withColumn("around", neighbour_hashes)
        .filter(F.col("block") == primary_block)
        .select("host", "path", F.array_compact("around").alias("neighbours"))
    )


def _with_global_rank(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Add a global ``rank``: the row's index in its range partition plus the partition's offset."""
    partitioned = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    local_rank = F.monotonically_increasing_id() % 2**33
    partitioned = materialize(
        partitioned.withColumns({"range": F.spark_partition_id(), "rank": local_rank}),
        "ranges",
    )
    sizes = dict(partitioned.groupBy("range").count().collect())
    rank_offsets = offsets(
        [sizes.get(partition, 0) for partition in range(max(sizes, default=0))]
    )
    return partitioned.withColumn(
        "rank", F.col("rank") + F.lit(rank_offsets)[F.col("range")]
    ).drop("range")


def _shared_lines(pages_with_neighbours: DataFrame, min_support: int) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            rows = batch.drop_columns("page").to_pylist()
            yield [
                batch["page"],
                [_find_template_lines(min_support, **row) for row in rows],
            ]

    schema = "page struct<page_id long, content long>, shared array<int>"
    return map_chunks(
        pages_with_neighbours, process_batches, schema, bulky="hashes"
    ).filter(F.size("shared") > 0)


def _find_template_lines(
    min_support: int,
    is_article: bool,
    hashes: list[int],
    sizes: list[int],
    neighbours: list[list[int]],
) -> list[int]:
    max_shared_bytes = sum(sizes) * (
        _COPY_SHARE_OF_ARTICLE if is_article else _COPY_SHARE_OF_PAGE
    )
    votes, n_voters = [0] * len(hashes), 0
    for neighbour in neighbours:
        shared = longest_common_subsequence(hashes, neighbour)
        if sum(sizes[line] for line in shared) <= max_shared_bytes:
            n_voters += 1
            for line in shared:
                votes[line] += 1
    min_votes = max(n_voters, _MIN_ARTICLE_SUPPORT) if is_article else n_voters / 2
    return [
        line
        for line, count in enumerate(votes)
        if count >= max(min_votes, min_support, 1)
    ]


def longest_common_subsequence(left: list[int], right: list[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence of the two lists."""
    common = set(left).intersection(right)
    indices = [i for i, line in enumerate(left) if line in common]
    aligned = _hirschberg_lcs(
        [left[i] for i in indices], [line for line in right if line in common]
    )
    return [indices[i] for i in aligned]


def _hirschberg_lcs(left: list[int], right: list[int]) -> list[int]:
    """Compute LCS indices with Hirschberg's algorithm, which stores only two DP table rows."""
    if left == right:
        return list(range(len(left)))
    if len(left) <= 1 or not right:
        return [0] if left and left[0] in right else []
    mid = len(left) // 2
    forward = _lcs_lengths(left[:mid], right)
    backward = _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    split = int(np.argmax(forward + backward))
    suffix_indices = _hirschberg_lcs(left[mid:], right[split:])
    return _hirschberg_lcs(left[:mid], right[:split]) + [
        mid + i for i in suffix_indices
    ]


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    right_array = np.array(right)
    for line in left:
        extended = np.maximum(lengths[1:], lengths[:-1] + (right_array == line))
        lengths[1:] = np.maximum.accumulate(extended)
    return lengths
