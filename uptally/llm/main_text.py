"""Extract the main text of web pages by removing lines shared with the nearest sibling page.

Pages of a host that are close in URL order tend to use the same template, so their longest common
subsequence of lines is treated as template text. Diffing cannot handle two cases, which rely on
the markup instead: boilerplate that varies between pages, such as adverts and comments, and
paragraphs of a marked-up article that also happen to appear on the sibling page.
"""

from __future__ import annotations

from collections.abc import Iterable
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_except,
    array_join,
    asc,
    coalesce,
    col,
    desc,
    explode,
    get,
    lag,
    lead,
    length,
    lit,
    lower,
    max_by,
    octet_length,
    regexp_extract,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from uptally.llm.alignment import lcs_indices
from uptally.llm.html_blocks import BlockRole, extract_blocks
from uptally.llm.lookups import broadcast_if_small
from uptally.llm.tasks import Columns, map_chunks
from uptally.operators.joins import skew_join
from uptally.sources.workspace import materialize

# A neighbour containing a page's longest line and this fraction of its text is a near-duplicate,
# so it cannot be used as the sibling.
NEAR_DUPLICATE_THRESHOLD = 0.8
_HOST_AND_PATH = (
    r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
)
_PAGE_KEY = ["site", "content"]
_SIDES = ("before", "after")
_COMPARISON_SCHEMA = (
    "site long, slice int, path string, content long, nearness int, shared array<int>, "
    "before long, after long, copy_before boolean, copy_after boolean"
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from each page's `html`.

    Returns `page_id`, `url`, `text`, `n_chars` and `n_shared`, the number of template lines removed.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined in page order with a blank line. A null page, or one without main text, yields
    an empty string. Every input row yields one output row, even if it is a duplicate or has a null
    id, so empty input gives an empty result. Other columns are ignored.

    Consecutive near-duplicates in URL order form a run, of any length. A page's sibling is the
    nearest page adjacent to it or to its run that is not a near-duplicate of it. A page without a
    URL or a sibling is cleaned using its markup only. `n_shared` excludes lines that the markup
    rules remove anyway.
    """
    parsed = _parse_pages(pages)
    # Deduplicate so that identical pages are compared once. Only line hashes are materialized and
    # sorted; scanning the pages a second time is cheaper than storing their text.
    fingerprints = (
        parsed.filter("host != ''")
        .groupBy(*_PAGE_KEY)
        .agg(F.min("path").alias("path"), any_value("lines").alias("lines"))
    )
    template_lines = materialize(
        _find_template_lines(materialize(fingerprints, "outlines")), "template-lines"
    )
    num_values = (
        template_lines.agg(F.sum(size("shared") + len(_PAGE_KEY))).first()[0] or 0
    )

    joined = skew_join(
        parsed.select("page_id", "url", "texts", "roles", *_PAGE_KEY),
        broadcast_if_small(template_lines, num_values),
        _PAGE_KEY,
        "left",
    ).withColumn("shared", coalesce("shared", array()))
    unshared_positions = array_except(transform("roles", lambda _, pos: pos), "shared")
    content_positions = F.filter(
        unshared_positions, lambda pos: get("roles", pos) != BlockRole.FURNITURE.value
    )
    text = array_join(
        transform(content_positions, lambda pos: get("texts", pos)), "\n\n"
    )
    return joined.withColumn("text", text).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        size("shared").cast("long").alias("n_shared"),
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    def parse_chunk(chunk: pa.RecordBatch) -> Columns:
        parsed = [extract_blocks(html or "") for html in chunk["html"].to_pylist()]
        texts = [[text for text, _ in blocks] for blocks in parsed]
        roles = [[role for _, role in blocks] for blocks in parsed]
        return chunk["page_id"], chunk["url"], texts, roles

    def fingerprint_line(text: Column, pos: Column) -> Column:
        role = get("roles", pos).alias("role")
        return struct(
            xxhash64(text).alias("hash"), octet_length(text).alias("size"), role
        )

    inputs = pages.selectExpr(
        "bigint(page_id) page_id", "string(url) url", "string(html) html"
    )
    schema = "page_id long, url string, texts array<string>, roles array<int>"
    host = lower(regexp_extract("url", _HOST_AND_PATH, 1))
    return map_chunks(inputs, parse_chunk, schema).withColumns(
        {
            "host": host,
            "path": regexp_extract("url", _HOST_AND_PATH, 2),
            "site": xxhash64(host),
            "content": xxhash64("texts", "roles"),
            "lines": transform("texts", fingerprint_line),
        }
    )


def _find_template_lines(fingerprints: DataFrame) -> DataFrame:
    """Return the positions of lines `shared` with each page's sibling, omitting pages with none."""
    adjacent = materialize(
        map_chunks(
            _with_neighbours(fingerprints), _compare_with_neighbours, _COMPARISON_SCHEMA
        ),
        "pairs",
    )
    runs = adjacent.filter("copy_before OR copy_after")
    run_adjacent = map_chunks(
        _with_run_neighbours(runs, fingerprints),
        _compare_with_neighbours,
        _COMPARISON_SCHEMA,
    )
    comparisons = adjacent.withColumn("next", lit(True)).union(
        run_adjacent.withColumn("next", lit(False))
    )
    shared_with_nearest = max_by("shared", struct("nearness", "next")).alias("shared")
    return (
        comparisons.groupBy(*_PAGE_KEY)
        .agg(shared_with_nearest)
        .filter(size("shared") > 0)
    )


def _with_neighbours(fingerprints: DataFrame) -> DataFrame:
    """Add the fingerprints of the pages `before` and `after` each page in its site's path order.

    One site may hold a third of all pages, so a window over a site's pages would be skewed. Pages
    are range-partitioned into equal slices instead, and each slice is padded with the last page of
    the previous slice and the first page of the next.
    """
    page = struct("path", "content", "lines").alias("page")
    partitioned = fingerprints.repartitionByRange("site", "path", "content")
    with_slice_id = partitioned.select(
        "site", spark_partition_id().alias("slice"), page
    )
    sliced = materialize(with_slice_id, "page-order")
    slice_bounds = sliced.groupBy("site", "slice").agg(
        F.min("page").alias("first"), F.max("page").alias("last")
    )
    slice_window = Window.partitionBy("site").orderBy("slice")
    boundary_pages = array_compact(
        array(lag("last").over(slice_window), lead("first").over(slice_window))
    )
    overlap_rows = slice_bounds.withColumn("beyond", boundary_pages).select(
        "site", "slice", explode("beyond")
    )
    pages = sliced.withColumn("own", lit(True)).union(
        overlap_rows.withColumn("own", lit(False))
    )
    path_window = Window.partitionBy("site", "slice").orderBy(
        "page.path", "page.content"
    )
    neighbour_cols = {
        "before": lag("page").over(path_window),
        "after": lead("page").over(path_window),
    }
    return (
        pages.withColumns(neighbour_cols)
        .filter("own")
        .select("site", "slice", "page", *neighbour_cols)
    )


def _with_run_neighbours(runs: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Return each page in a near-duplicate run with the fingerprints `before` and `after` the run.

    A run may span slices, so the last run start before each slice and the first run end after it
    are propagated to that slice.
    """
    pages = runs.select(
        "site", "slice", "path", "content", *_SIDES, "copy_before", "copy_after"
    )
    for side, agg_fn, sort_order in zip(_SIDES, (F.max, F.min), (asc, desc)):
        run_boundary = when(~col(f"copy_{side}"), struct("path", "content", side))
        slice_window = Window.partitionBy("site").orderBy(sort_order("slice"))
        preceding_boundary = agg_fn("edge").over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        boundary_per_slice = runs.groupBy("site", "slice").agg(
            agg_fn(run_boundary).alias("edge")
        )
        propagated = boundary_per_slice.select(
            "site", "slice", preceding_boundary.alias("carried")
        )
        path_window = Window.partitionBy("site", "slice").orderBy(
            sort_order("path"), sort_order("content")
        )
        run_neighbour = coalesce(agg_fn(run_boundary).over(path_window), "carried")[
            side
        ]
        pages = (
            pages.join(propagated, ["site", "slice"])
            .withColumn(side, run_neighbour)
            .drop("carried")
        )

    pages = pages.select("site", "slice", col("content").alias("page"), *_SIDES)
    fingerprint = struct("path", "content", "lines").alias("outline")
    for name in ("page", *_SIDES):
        lookup = fingerprints.select("site", col("content").alias(name), fingerprint)
        joined = skew_join(pages, lookup, ["site", name], "left")
        pages = joined.drop(name).withColumnRenamed("outline", name)
    return pages.repartition("site", "page.content")


def _compare_with_neighbours(chunk: pa.RecordBatch) -> Columns:
    pages, *sides = (chunk[name].to_pylist() for name in ("page", *_SIDES))
    matches = [
        _find_template_positions(page, neighbours)
        for page, *neighbours in zip(pages, *sides)
    ]
    return (
        chunk["site"],
        chunk["slice"],
        chunk["page"].field("path"),
        chunk["page"].field("content"),
        *map(list, zip(*matches)),
        *([other and other["content"] for other in side] for side in sides),
        *(list(map(_in_same_run, pages, side)) for side in sides),
    )


def _find_template_positions(
    page: dict, neighbours: list[dict | None]
) -> tuple[int, list[int]]:
    """Compare a page with its nearest neighbour that is not a near-duplicate.

    Returns the length of their common path prefix and the positions of the shared `OPEN` lines,
    or `(-1, [])` if there is no such neighbour.
    """

    def common_prefix_length(other: dict) -> int:
        return len(commonprefix([page["path"], other["path"]]))

    for other in sorted(
        filter(None, neighbours), key=common_prefix_length, reverse=True
    ):
        if not _is_near_duplicate(page, other):
            lines, positions = page["lines"], _align_lines(page, other)
            return common_prefix_length(other), [
                pos for pos in positions if lines[pos]["role"] == BlockRole.OPEN
            ]
    return -1, []


def _in_same_run(page: dict, other: dict | None) -> bool:
    return other is not None and (
        _is_near_duplicate(page, other) or _is_near_duplicate(other, page)
    )


def _is_near_duplicate(page: dict, other: dict) -> bool:
    sizes = [
        0 if line["role"] == BlockRole.FURNITURE else line["size"]
        for line in page["lines"]
    ]

    def meets_threshold(positions: Iterable[int]) -> bool:
        shared_sizes = [sizes[pos] for pos in positions]
        return (
            any(shared_sizes)
            and max(shared_sizes) == max(sizes)
            and sum(shared_sizes) >= NEAR_DUPLICATE_THRESHOLD * sum(sizes)
        )

    # Check the unordered overlap first: most pairs fail it, which avoids the LCS alignment.
    other_hashes = {line["hash"] for line in other["lines"]}
    unordered_matches = (
        pos for pos, line in enumerate(page["lines"]) if line["hash"] in other_hashes
    )
    return meets_threshold(unordered_matches) and meets_threshold(
        _align_lines(page, other)
    )


def _align_lines(page: dict, other: dict) -> list[int]:
    return lcs_indices(
        *(
            [line["hash"] for line in fingerprint["lines"]]
            for fingerprint in (page, other)
        )
    )
