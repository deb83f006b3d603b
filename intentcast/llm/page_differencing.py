"""Extract the main text from HTML by diffing each page against its nearest same-host neighbour.

Pages with adjacent paths usually share a template. Their text lines are aligned by longest common
subsequence, and the matching lines are removed. This misses user comments, and menus and ads that
vary between pages. To handle those, boilerplate identified by the markup is removed before the
diff, and text outside the element enclosing the title is removed after it.

Pages are paired and compared using line hashes, so that step does not shuffle their text.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from os.path import commonprefix

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lag,
    lead,
    md5,
    size,
    spark_partition_id,
    struct,
    unhex,
)
from xxhash import xxh3_64_intdigest

from intentcast.llm.frames import with_lookup_columns
from intentcast.llm.html_lines import (
    MIN_ARTICLE_FRACTION,
    PLAIN,
    Line,
    extract_content_lines,
    filter_lines,
)
from intentcast.llm.tasks import map_rows, to_utf8
from intentcast.llm.urls import url_host, url_path
from intentcast.session import materialize

# If at most this fraction of a page's text is unique, its neighbour is a near-duplicate and cannot
# be used to detect the template.
_MIN_UNIQUE_TEXT_FRACTION = 0.05
_OUTLINE_SCHEMA = (
    "page binary, host string, path string, lines array<long>, sizes array<int>"
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text for each row of `pages` (`page_id`, `url`, `html`).

    Returns `page_id`, `url`, `text` (the article's blocks in page order, separated by blank lines)
    and `n_shared` (the number of template lines removed). Each page is compared with the previous
    or next page of its host in path order, whichever has the longer common path prefix (the
    previous one on a tie), skipping near-duplicates. Inside `<article>` or `<main>`, a shared line
    is kept if it is a heading or has the same DOM location as the page's unique paragraphs, since
    two articles may quote the same sentence.

    Pages with no host or no same-host neighbour are filtered by their markup alone. Null HTML gives
    empty text. Duplicate rows count as one page and get the same result; null or duplicate IDs pass
    through unchanged. Pages are parsed in full, other columns are ignored, and empty input gives
    empty output.
    """
    pages = pages.select("page_id", "url", to_utf8("html").alias("html"))
    page_key = unhex(md5(concat_ws(" ", md5("html"), "page_id", "url")))
    keyed_pages = pages.select(
        page_key, url_host("url").alias("host"), url_path("url"), "html"
    )
    outlines = map_rows(
        keyed_pages.filter("host != ''"), _build_outlines, _OUTLINE_SCHEMA
    ).dropDuplicates(["page"])
    shared_lines = map_rows(
        _with_neighbours(outlines), _compare, "page binary, shared array<int>"
    )
    row_weight = 1 + size("shared") / 8
    annotated = with_lookup_columns(
        pages, page_key, materialize(shared_lines), col("page_id"), row_weight
    )
    passthrough_schema = pages.select("page_id", "url").schema.toNullable().toDDL()
    annotated = annotated.select("page_id", "url", "html", "shared")
    return map_rows(
        annotated, _extract_texts, f"{passthrough_schema}, text string, n_shared long"
    )


def _with_neighbours(outlines: DataFrame) -> DataFrame:
    """Pair each page's outline with the previous and next outlines on the same host.

    Range partitioning spreads large hosts across tasks to avoid skew. Only a host's first and last
    page in each partition are replicated to the adjacent partitions.
    """
    partitioned = outlines.repartitionByRange("host", "path", "page")
    outline = struct("path", "page", "lines", "sizes").alias("own")
    partitioned = materialize(
        partitioned.select("host", spark_partition_id().alias("part"), outline)
    )

    host_window = Window.partitionBy("host").orderBy("part")
    boundaries = partitioned.groupBy("host", "part").agg(
        F.min("own").alias("a"), F.max("own").alias("z")
    )
    replicas = boundaries.select(
        "host", "part", lag("z").over(host_window), lead("a").over(host_window)
    )
    replicas = replicas.toDF("host", "part", "before", "after")
    replicas = replicas.selectExpr(
        "host", "part", "explode(array_compact(array(before, after))) own"
    )
    combined = partitioned.selectExpr("*", "false AS is_guest").union(
        replicas.selectExpr("*", "true")
    )

    partition_window = Window.partitionBy("host", "part").orderBy(
        "own.path", "own.page"
    )
    neighbours = {
        "before": lag("own").over(partition_window),
        "after": lead("own").over(partition_window),
    }
    return (
        combined.withColumns(neighbours)
        .filter("NOT is_guest")
        .select("own", *neighbours)
    )


def _build_outlines(rows: Iterator[tuple]) -> Iterator[tuple]:
    for *passthrough, html in rows:
        texts = [
            line.text for line in extract_content_lines(html.decode(errors="replace"))
        ]
        if texts:
            hashes = [xxh3_64_intdigest(text.encode()) >> 1 for text in texts]
            yield *passthrough, hashes, [len(text) for text in texts]


def _compare(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the indices of any lines a page shares with its nearest non-duplicate neighbour."""
    for outline, *neighbours in rows:
        neighbours = [neighbour for neighbour in neighbours if neighbour]
        neighbours.sort(
            key=lambda neighbour: -len(
                commonprefix([outline["path"], neighbour["path"]])
            )
        )
        for neighbour in neighbours:
            shared = longest_common_subsequence(outline["lines"], neighbour["lines"])
            if sum(outline["sizes"][i] for i in shared) < (
                1 - _MIN_UNIQUE_TEXT_FRACTION
            ) * sum(outline["sizes"]):
                if shared:
                    yield outline["page"], shared
                break


def _extract_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
    for *passthrough, html, shared in rows:
        lines = extract_content_lines(html.decode(errors="replace"))
        content = _remove_template_lines(lines, set(shared or ()))
        yield *passthrough, "\n\n".join(
            line.text for line in _filter_article_lines(content)
        ), len(lines) - len(content)


def _remove_template_lines(lines: list[Line], shared: set[int]) -> list[Line]:
    content_slots = {line.slot for i, line in enumerate(lines) if i not in shared}
    has_unique_body_text = any(
        not line.is_heading and i not in shared for i, line in enumerate(lines)
    )

    def is_content(line: Line) -> bool:
        is_candidate = (
            line.is_heading or line.slot in content_slots or not has_unique_body_text
        )
        return line.zone > PLAIN and is_candidate

    return filter_lines(lines, lambda i, line: i not in shared or is_content(line))


def _filter_article_lines(lines: list[Line]) -> list[Line]:
    """Drop non-article text that survives the diff, such as user comments. It lies outside the
    element enclosing the title and longest paragraph, and in different slots from its lines.
    """
    title_idx = next((i for i, line in enumerate(lines[:-1]) if line.tag == "h1"), None)
    if title_idx is None:
        return lines
    longest_idx = max(
        range(title_idx + 1, len(lines)), key=lambda i: len(lines[i].text)
    )
    depth = min(line.bond for line in lines[title_idx + 1 : longest_idx + 1])
    boundaries = [
        0,
        *(i for i, line in enumerate(lines) if line.bond < depth),
        len(lines),
    ]
    boundary_idx = bisect_right(boundaries, title_idx)
    article_slots = {
        line.slot
        for line in lines[boundaries[boundary_idx - 1] : boundaries[boundary_idx]]
    }
    matching_indices = [i for i, line in enumerate(lines) if line.slot in article_slots]
    article = lines[boundaries[boundary_idx - 1] : matching_indices[-1] + 1]
    sizes = [sum(len(line.text) for line in part) for part in (article, lines)]
    return (
        article
        if len(article) > 2 and sizes[0] > MIN_ARTICLE_FRACTION * sizes[1]
        else lines
    )


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in `left` of a longest common subsequence (LCS), using linear memory."""
    common_values = set(left).intersection(right)
    if not common_values:
        return []
    left_indices = [i for i, value in enumerate(left) if value in common_values]
    right_values = np.array([value for value in right if value in common_values])
    return [
        left_indices[i] for i in _align(np.array(left)[left_indices], right_values, 0)
    ]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    """Run Hirschberg's algorithm: halve `left`, find the optimal split of `right`, and recurse."""
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    end = offset + len(left)
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    yield from range(offset, offset + prefix_len)
    if len(left) == 1 and left[0] in right:
        yield offset + prefix_len
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        backward_lengths = _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        split_idx = np.argmax(_lcs_lengths(left[:mid], right) + backward_lengths)
        yield from _align(left[:mid], right[:split_idx], offset + prefix_len)
        yield from _align(left[mid:], right[split_idx:], offset + prefix_len + mid)
    yield from range(end - suffix_len, end)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    mismatches = left[: len(right)] != right[: len(left)]
    return int(mismatches.argmax()) if mismatches.any() else len(mismatches)


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`."""
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == value))
        )
    return row
