"""Extract main text by removing the lines a page shares with a neighbouring page on the same site.

Pages with similar paths on the same host share a template. Each page is therefore paired with its
nearest neighbour in path order, their lines are aligned by longest common subsequence, and the
aligned lines are removed. Pages are deduplicated before pairing, so duplicates get the same result.

Diffing cannot detect adverts that vary between pages, and would remove a paragraph quoted by both
articles. The markup therefore takes precedence wherever it classifies a line.

Each page is parsed once. Only line hashes are sorted and shuffled.
"""

from functools import partial
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    lower,
    md5,
    regexp_extract,
    size,
    struct,
    unhex,
)
from xxhash import xxh3_64_digest, xxh3_128_digest

from forecourt.functions.columns import unique_column_name
from forecourt.llm.batches import compute_struct, map_chunks, to_valid_utf8
from forecourt.llm.html_lines import extract_visible_lines
from forecourt.llm.page_regions import COMPARE, DROP, classify_lines_by_markup
from forecourt.llm.subsequence import longest_common_subsequence
from forecourt.operators.lookup import Lookup
from forecourt.operators.ordering import OrderedGroups
from forecourt.storage.scratch import stage

# A page's outline has one entry per line: a 1-byte markup label and an 8-byte text hash.
_ENTRY_BYTES = 1 + 8

_URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*?)(?::\d*)?(?=[/?#]|$)([^#]*)"

_PARSED_SCHEMA = pa.schema(
    {"lines": pa.list_(pa.string()), "outline": pa.binary(), "digest": pa.binary()}
)
_DELETION_SCHEMA = pa.schema({"page": pa.binary(), "deleted": pa.list_(pa.bool_())})


def extract_main_text(pages: DataFrame, *, trust_markup: bool = True) -> DataFrame:
    """Replace `html` with `text`, which holds the article's blocks in page order, one per line.

    `template_lines` counts the lines removed only because they also appear in the neighbour. If
    `trust_markup` is false, the only other removals are scripts, styles and other invisible content.

    Null HTML yields empty text. A page is filtered by markup alone if its `url` has no host, it is
    the only page on its host, or both neighbours contain all of its lines. Pages on the same host
    with identical lines after markup filtering are duplicates, represented by the first in path
    order. Ties between neighbours go to the earlier one.

    Duplicate rows get the same result, pages are never truncated, and empty input returns an empty
    result. Existing `text` and `template_lines` columns are overwritten; others are preserved.
    """
    parsed_col, page_col, deleted_col = (
        unique_column_name(n, pages) for n in ("parsed", "page", "deleted")
    )
    parse = partial(_parse_pages, trust_markup=trust_markup)
    parsed = pages.withColumn(
        parsed_col, compute_struct([to_valid_utf8("html")], parse, _PARSED_SCHEMA)
    )
    lines = col(parsed_col)["lines"]
    outline = col(parsed_col)["outline"]
    page_key = concat(_extract_host().cast("binary"), col(parsed_col)["digest"])
    parsed = stage(
        parsed.drop("html").withColumn(page_col, unhex(md5(page_key))), "zstd"
    )

    template_flags = _flag_template_lines(
        parsed.select(col(page_col).alias("page"), "url", outline.alias("outline"))
    )
    joined = Lookup.of(template_flags.toDF(page_col, deleted_col)).join_to(
        parsed, [page_col]
    )
    content_lines = F.filter(
        lines, lambda _, i: ~coalesce(get(deleted_col, i), lit(False))
    )
    output_columns = {
        "text": array_join(content_lines, "\n"),
        "template_lines": size(lines) - size(content_lines),
    }
    return joined.withColumns(output_columns).drop(parsed_col, page_col, deleted_col)


def _extract_host() -> Column:
    return lower(regexp_extract(coalesce("url", lit("")), _URL, 1))


def _flag_template_lines(pages: DataFrame) -> DataFrame:
    """Return per-line deletion flags for pages with at least one template line."""
    with_url_parts = pages.withColumns(
        {"host": _extract_host(), "path": regexp_extract("url", _URL, 2)}
    )
    with_url_parts = with_url_parts.where((col("host") != "") & (length("outline") > 0))
    first_by_path = with_url_parts.groupBy("host", "page").agg(
        F.min(struct("path", "outline")).alias("first")
    )
    deduplicated = first_by_path.select("host", "page", "first.*")
    ordered = OrderedGroups.evenly(deduplicated, ["host"], ["path", "page"])
    paired = ordered.with_neighbours("path", "outline").to_frame().drop("host", "place")
    return map_chunks(paired, "outline", _diff_pages, _DELETION_SCHEMA)


def _parse_pages(pages: pa.Array, trust_markup: bool) -> dict:
    columns = {"lines": [], "outline": [], "digest": []}
    for html in pages.to_pylist():
        lines = extract_visible_lines(html or "")
        labels = (
            classify_lines_by_markup(lines) if trust_markup else [COMPARE] * len(lines)
        )
        labelled_lines = [(label, line.text) for label, line in zip(labels, lines)]
        entries = [
            bytes([label]) + xxh3_64_digest(text.encode())
            for label, text in labelled_lines
        ]
        columns["lines"].append(
            [text for label, text in labelled_lines if label != DROP]
        )
        columns["outline"].append(b"".join(entries))
        columns["digest"].append(
            xxh3_128_digest(b"".join(e for e in entries if e[0] != DROP))
        )
    return columns


def _diff_pages(paired: pa.RecordBatch) -> dict:
    columns = {"page": [], "deleted": []}
    for page in paired.to_pylist():
        labels = page["outline"][::_ENTRY_BYTES]
        if COMPARE not in labels:
            continue
        retained_indices = [i for i, label in enumerate(labels) if label != DROP]
        neighbours = filter(None, (page["previous"], page["following"]))
        for neighbour in sorted(
            neighbours, key=lambda n: _path_distance(page["path"], n["path"])
        ):
            shared_indices = set(
                longest_common_subsequence(
                    _hashes(page["outline"]), _hashes(neighbour["outline"])
                )
            )
            # A neighbour containing every line is a duplicate and cannot identify the template.
            if not shared_indices.issuperset(retained_indices):
                delete_mask = [
                    i in shared_indices and labels[i] == COMPARE
                    for i in retained_indices
                ]
                if any(delete_mask):
                    columns["page"].append(page["page"])
                    columns["deleted"].append(delete_mask)
                break
    return columns


def _path_distance(path: str, other: str) -> tuple[bool, int]:
    """Return a sort key: longest common prefix first, identical paths (ignoring the query) last."""
    return path.partition("?")[0] == other.partition("?")[0], -len(
        commonprefix([path, other])
    )


def _hashes(outline: bytes) -> list[bytes]:
    return [
        outline[i + 1 : i + _ENTRY_BYTES] for i in range(0, len(outline), _ENTRY_BYTES)
    ]
