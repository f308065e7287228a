"""Extract the main text of web pages by comparing pages from the same host.

Each page is tokenized into a sequence of tags and words. A suffix array over a host's sequences finds the long n-grams
shared by distinct pages. Blocks that those n-grams identify as site template are removed, and unique content is kept.
Repetition cannot detect boilerplate that differs on every page, such as reader comments, so the remaining blocks are
also filtered using the page's own markup.

Pages are parsed once, into chunks of bounded size (identified by the ``parcel`` column). A prefilter over all chunks
drops n-grams that occur only once. Suffix arrays over bounded groups of pages count the pages containing each remaining
n-gram, and those counts are summed per host. The extracted text is therefore independent of how a host's pages are
partitioned, however large the host is.
"""

import pickle
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvane.llm.frames import to_utf8_bytes
from tickvane.llm.html_blocks import Block, blocks_of
from tickvane.llm.html_template import (
    DOMINANT_FRACTION,
    AGGREGATION_STEPS,
    ExtractionSettings,
    Outline,
)
from tickvane.llm.tallies import (
    KeyCounts,
    beside,
    map_chunks,
    materialize_and_free_shuffles,
    aggregate_counts,
    resolve_totals,
)
from tickvane.llm.url_filter import extract_host
from tickvane.session import materialize

_RESULT_SCHEMA = "page_id bigint, url string, text string, repeated_blocks bigint, marked_blocks bigint"
# Hash bits the prefilter compares beyond those needed to index all n-grams. Limits the false positive rate to 1 in 32.
_SPARE_BITS = 5
_PAGE_OVERHEAD_BYTES = 64


def extract_main_text(
    pages: DataFrame, settings: ExtractionSettings = ExtractionSettings()
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` for each page, joining the retained ``html`` blocks with blank lines.

    ``repeated_blocks`` counts the blocks removed as template and ``marked_blocks`` those removed based on markup. Null
    or textless HTML yields an empty string. URLs without a host are grouped as a single host. Duplicate pages,
    including duplicate rows, each keep their article. Other columns are ignored.
    """

    def classify_blocks(row: dict) -> Iterator[tuple]:
        yield row["parcel"], _serialize(_run_next_step(settings, row))

    def extract_text(row: dict) -> Iterator[tuple]:
        page_ids, urls, parsed_pages = _load_pages(row)
        template_masks = _split_by_page(_deserialize(row["template"]), parsed_pages)
        for page_id, url, blocks, is_template in zip(
            page_ids, urls, parsed_pages, template_masks, strict=True
        ):
            candidates = np.flatnonzero(~is_template).tolist()
            selected = select_article_blocks(blocks, candidates)
            text = "\n\n".join(blocks[i].text for i in selected)
            yield page_id, url, text, len(blocks) - len(candidates), len(
                candidates
            ) - len(selected)

    host = F.xxhash64(extract_host("url")).alias("host")
    rows = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        host,
        to_utf8_bytes("html").alias("html"),
    )
    chunks = rows.mapInArrow(
        partial(_build_page_chunks, settings),
        "outline binary, pages binary, tokens bigint",
    )
    chunks = materialize(chunks.withColumn("parcel", F.monotonically_increasing_id()))
    outlines = _prefilter_outlines(chunks.drop("pages"), settings.run_tokens)
    token_count = _sum_token_counts(outlines)
    for step in range(AGGREGATION_STEPS):
        sums = aggregate_counts(
            outlines, partial(_run_next_step, settings), token_count
        )
        outlines = beside(outlines, sums.withColumnRenamed("sums", f"sums_{step}"))
    templates = materialize_and_free_shuffles(
        map_chunks(outlines, classify_blocks, "parcel bigint, template binary")
    )
    return map_chunks(beside(chunks, templates), extract_text, _RESULT_SCHEMA)


def detect_template_blocks(
    pages: list[list[Block]], settings: ExtractionSettings
) -> list[np.ndarray]:
    """Return a boolean mask of template blocks for each page, given all pages of a single host in memory."""
    steps = Outline.of([0] * len(pages), pages, settings.run_tokens).judge(settings)
    result = next(steps)
    for _ in range(AGGREGATION_STEPS):
        result = steps.send(resolve_totals(result))
    return _split_by_page(result, pages)


def select_article_blocks(blocks: list[Block], candidates: list[int]) -> list[int]:
    """Filter the ``candidates`` block indices, dropping blocks that the markup places outside the article.

    The article is the ``<article>`` element containing the title or the largest body of text. If there is none, it is
    the smallest element containing both.
    """
    content = _select_content_blocks(blocks, candidates)
    titles = [i for i in content if blocks[i].element == "h1"]
    body_groups = defaultdict(list)
    for i in content:
        if blocks[i].element != "h1":
            body_groups[blocks[i].parent, blocks[i].slot].append(i)
    if not body_groups:
        return content
    body = blocks[
        max(
            body_groups.values(),
            key=lambda group: sum(len(blocks[i].text) for i in group),
        )[0]
    ]

    titled_articles = [blocks[i].article for i in titles if blocks[i].article]
    if article := (
        titled_articles[0]
        if titled_articles and body.article not in titled_articles
        else body.article
    ):
        in_article = [i for i in content if blocks[i].article == article]
        return (
            in_article
            if titled_articles
            else [i for i in titles if i < in_article[0]][-1:] + in_article
        )
    titles = titles or [i for i in content if blocks[i].element == "h2"]
    if not titles:
        return content

    title_and_body = [titles[0], *(i for i in content if blocks[i].slot == body.slot)]
    first, last = min(title_and_body), max(title_and_body)
    depth = min(
        [
            body.parent_depth,
            *(block.shared_depth for block in blocks[first + 1 : last + 1]),
        ]
    )
    while first > 0 and blocks[first].shared_depth >= depth:
        first -= 1
    while last + 1 < len(blocks) and blocks[last + 1].shared_depth >= depth:
        last += 1
    return [i for i in content if first <= i <= last]


def _select_content_blocks(blocks: list[Block], candidates: list[int]) -> list[int]:
    """Filter the ``candidates`` block indices, dropping links, boilerplate and blocks outside a declared main section.

    If the whole page, including its title, is marked as boilerplate, that markup is treated as a wrapper (such as a
    page-wide form) and ignored.
    """
    content = [
        i
        for i in candidates
        if blocks[i].link_share < DOMINANT_FRACTION or blocks[i].element == "h1"
    ]
    boilerplate_depths = (
        blocks[i].furniture
        for i in content
        if blocks[i].element == "h1" or not blocks[i].furniture
    )
    wrapper_depth = min(boilerplate_depths, default=0)
    content = [i for i in content if blocks[i].furniture == wrapper_depth]
    return [i for i in content if blocks[i].in_main] or content


def _prefilter_outlines(chunks: DataFrame, ngram_size: int) -> DataFrame:
    """Drop n-grams with a unique hash prefix from each chunk's ``outline``. Shared n-grams are never dropped."""
    token_count = _sum_token_counts(chunks)
    unused_bits = max(0, 64 - token_count.bit_length() - _SPARE_BITS)

    def count_prefixes(outline: Outline) -> list[KeyCounts]:
        keys = outline.run_keys(ngram_size) >> unused_bits << unused_bits
        return [(keys, np.ones(len(keys), bool))]

    def prune_outline(row: dict) -> Iterator[tuple]:
        outline = _load_outline(row)
        [prefix_counts] = resolve_totals(count_prefixes(outline), row["sums"])
        outline = outline.narrowed(prefix_counts > 1, ngram_size)
        yield row["parcel"], _serialize(tuple(outline)), len(outline.starts) + len(
            outline.stretch_sizes
        )

    sums = aggregate_counts(
        chunks, lambda row: count_prefixes(_load_outline(row)), token_count
    )
    return materialize_and_free_shuffles(
        map_chunks(
            beside(chunks, sums),
            prune_outline,
            "parcel bigint, outline binary, tokens bigint",
        )
    )


def _run_next_step(
    settings: ExtractionSettings, row: dict
) -> list[KeyCounts] | np.ndarray:
    """Replay ``Outline.judge`` with the sums aggregated so far for a chunk and return the next value it yields."""
    steps = _load_outline(row).judge(settings)
    result = next(steps)
    for step in range(AGGREGATION_STEPS):
        if sums := row.get(f"sums_{step}"):
            result = steps.send(resolve_totals(result, sums))
    return result


def _build_page_chunks(
    settings: ExtractionSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per ``group_bytes`` of input: the ``outline``, the remaining ``pages`` data and a token count."""

    def build_chunk() -> pa.RecordBatch:
        page_ids, urls, hosts, parsed_pages = zip(*pages, strict=True)
        outline = Outline.of(hosts, parsed_pages, settings.run_tokens)
        block_metadata = list(
            zip(*(block for blocks in parsed_pages for block in blocks), strict=True)
        )[2:]
        page_metadata = page_ids, urls, list(map(len, parsed_pages)), block_metadata
        columns = [
            [_serialize(tuple(outline))],
            [_serialize(page_metadata)],
            [len(outline.starts)],
        ]
        return pa.record_batch(columns, names=["outline", "pages", "tokens"])

    pages, chunk_bytes = [], 0
    for row in (row for batch in batches for row in zip(*batch.columns, strict=True)):
        page_id, url, host, html = (value.as_py() for value in row)
        pages.append(
            (page_id, url, host, blocks_of(html.decode("utf-8-sig", "replace")))
        )
        chunk_bytes += len(html) + len(url or "") + _PAGE_OVERHEAD_BYTES
        if chunk_bytes >= settings.group_bytes:
            yield build_chunk()
            pages, chunk_bytes = [], 0
    if pages:
        yield build_chunk()


def _load_outline(row: dict) -> Outline:
    return Outline(*_deserialize(row["outline"]))


def _load_pages(row: dict) -> tuple:
    """Deserialize the page ids, URLs and per-page blocks of a chunk."""
    page_ids, urls, block_counts, block_metadata = _deserialize(row["pages"])
    segments = _load_outline(row).tokens.decode().split("\n")
    blocks = map(Block, segments[1::2], segments[::2], *block_metadata)
    return page_ids, urls, [list(islice(blocks, count)) for count in block_counts]


def _split_by_page(
    block_values: np.ndarray, pages: list[list[Block]]
) -> list[np.ndarray]:
    return np.split(block_values, np.cumsum([len(page) for page in pages])[:-1])


def _sum_token_counts(chunks: DataFrame) -> int:
    return chunks.agg(F.sum("tokens")).first()[0] or 0


def _serialize(value: object) -> bytes:
    return zstandard.compress(pickle.dumps(value), level=5)


def _deserialize(data: bytes) -> object:
    return pickle.loads(zstandard.decompress(data))
