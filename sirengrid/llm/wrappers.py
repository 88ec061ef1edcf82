"""Extract the main text of web pages using per-host wrapper induction.

A host's most common page shape becomes its template tree. Simple tree matching aligns each page to
that tree and assigns its text blocks to template slots. Text repeated in a slot on most pages is
boilerplate, and a slot with high link density is a menu. The remaining text is content, unless its
markup identifies it as ads, comments or similar.
"""

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    size,
    struct,
    when,
)

from sirengrid.llm.batches import Columns, map_partitions, map_texts, rows_to_columns
from sirengrid.llm.documents import quoted_col
from sirengrid.llm.dom import Block, Shape, match_trees, parse_page
from sirengrid.llm.words import to_strings
from sirengrid.operators.joins import lookup, salted_join
from sirengrid.runtime import materialize

# Larger shapes are still aligned but never chosen as the template, to bound tree matching cost.
LARGEST_TEMPLATE_CHARS = 2**15
# Without article markup, use the innermost element with this share of the non-boilerplate text.
CONTENT_SHARE = 0.8
MENU_LINK_SHARE = 0.5

_EMPTY_TEMPLATE = '["", []]'
_BLOCKS_SCHEMA = "array<struct<at: int, hash: bigint, n_chars: int, link_chars: int, in_article: boolean>>"


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Minimum count and share of a host's distinct pages that text must be on to be boilerplate.

    Thresholds are stricter inside `<article>`, since articles can also share passages.
    """

    min_pages: int = 2
    min_share: float = 0.6
    min_article_pages: int = 5
    min_article_share: float = 0.9


DEFAULT_BOILERPLATE_THRESHOLDS = BoilerplateThresholds()


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or an empty string if it has none."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
    return coalesce(regexp_extract(lower(url), pattern, 1), lit(""))


def induce_wrappers(
    pages: DataFrame,
    thresholds: BoilerplateThresholds = DEFAULT_BOILERPLATE_THRESHOLDS,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Learn one wrapper (`template`, `constants`, `menus`) per `host` from its `n_rows` pages.

    Pages are deduplicated so that a frequently copied article is not mistaken for the template.
    Pages without a host produce no rules. Only counts are aggregated; a host's pages are never
    collected in one place.
    """
    sources = pages.select(
        extract_host(quoted_col(url_column)).alias("host"),
        quoted_col(html_column).alias("text"),
    )
    summaries = map_texts(
        sources, _summarize_pages, f"host string, shape string, blocks {_BLOCKS_SCHEMA}"
    )
    summaries = materialize(summaries.groupBy("host", "shape", "blocks").count())

    is_candidate = (length("shape") <= LARGEST_TEMPLATE_CHARS) & (col("host") != "")
    most_common_shape = F.max(when(is_candidate, struct("n_pages", "shape")))["shape"]
    templates = materialize(
        summaries.groupBy("host", "shape")
        .agg(
            count_if(size("blocks") > 0).alias("n_pages"),
            F.sum("count").alias("n_rows"),
        )
        .groupBy("host")
        .agg(
            coalesce(most_common_shape, lit(_EMPTY_TEMPLATE)).alias("template"),
            F.sum("n_pages").alias("n_pages"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    schema = f"host string, n_pages bigint, blocks {_BLOCKS_SCHEMA}"
    aligned = map_partitions(
        salted_join(summaries, templates, ["host"], ["blocks"]),
        _align_to_template,
        schema,
    )
    block_stats = (
        aligned.select("host", "n_pages", inline("blocks"))
        .groupBy("host", "n_pages", col("at").alias("slot"), "hash")
        .agg(
            count("*").alias("n_seen"),
            F.sum("n_chars").alias("n_chars"),
            F.sum("link_chars").alias("link_chars"),
            bool_or("in_article").alias("in_article"),
        )
    )

    def meets_threshold(min_pages: int, min_share: float) -> Column:
        return col("n_seen") >= greatest(lit(min_pages), min_share * col("n_pages"))

    is_boilerplate = when(
        col("in_article"),
        meets_threshold(thresholds.min_article_pages, thresholds.min_article_share),
    ).otherwise(meets_threshold(thresholds.min_pages, thresholds.min_share))
    slots = block_stats.groupBy("host", "slot").agg(
        collect_list(when(is_boilerplate, struct("slot", "hash"))).alias("constants"),
        (F.sum("link_chars") > MENU_LINK_SHARE * F.sum("n_chars")).alias("is_menu"),
    )
    rules = slots.groupBy("host").agg(
        flatten(collect_list("constants")).alias("constants"),
        collect_list(when(col("is_menu"), col("slot"))).alias("menus"),
    )
    return templates.join(rules, "host", "left").drop("n_pages")


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return `page_id`, `url`, main `text` and `n_template_blocks` dropped for each input row.

    Content blocks are joined with blank lines in page order, with HTML entities decoded and
    whitespace collapsed. The text is empty if the HTML is null or has no content. Pages whose host
    has no wrapper fall back to their own markup and link density.
    """
    sources = pages.select(
        quoted_col(id_column).cast("bigint").alias("page_id"),
        quoted_col(url_column).alias("url"),
        quoted_col(html_column).alias("text"),
        extract_host(quoted_col(url_column)).alias("host"),
    )
    rule_bytes = coalesce(
        32 * array_size("constants") + 4 * array_size("menus"), lit(0)
    )
    joined = lookup(sources, wrappers, ["host"], "left", rule_bytes, ["page_id", "url"])
    schema = "page_id bigint, url string, text string, n_template_blocks int"
    return map_texts(joined, _extract_batch, schema)


def _hash_block(block: Block) -> int:
    return xxhash.xxh3_64_intdigest(block.text.encode()) >> 1


def _to_shape(nested: list) -> Shape:
    return nested[0], tuple(map(_to_shape, nested[1]))


@lru_cache(maxsize=2**8)
def _parse_shape(text: str) -> Shape:
    return _to_shape(json.loads(text))


def _summarize_pages(batch: pa.RecordBatch) -> Columns:
    """Return each page's shape and a summary of its candidate content blocks, without the text."""
    summaries = []
    for page in map(parse_page, to_strings(batch["text"])):
        block_stats = {
            (leaf, _hash_block(block)): (
                len(block.text),
                block.link_chars,
                block.region.article,
            )
            for leaf, blocks in enumerate(page.leaves)
            for block in blocks
            if not block.region.furniture
        }
        summaries.append(
            (
                json.dumps(page.shape),
                [key + stats for key, stats in block_stats.items()],
            )
        )
    return batch["host"], *rows_to_columns(summaries)


def _align_to_template(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Map each block's leaf index to a template slot, dropping unmatched blocks."""
    for batch in batches:
        aligned = []
        rows = zip(batch["shape"], batch["template"], batch["blocks"], strict=True)
        for shape, template, blocks in rows:
            slots = dict(
                match_trees(
                    _parse_shape(shape.as_py()), _parse_shape(template.as_py())
                )[1]
            )
            summaries = (block.values() for block in blocks.as_py())
            aligned.append(
                [(slots[leaf], *rest) for leaf, *rest in summaries if leaf in slots]
            )
        yield batch["host"], batch["n_pages"], aligned


def _extract_batch(batch: pa.RecordBatch) -> Columns:
    results = []
    wrappers = batch.select(["template", "constants", "menus"]).to_pylist()
    for page, wrapper in zip(
        map(parse_page, to_strings(batch["text"])), wrappers, strict=True
    ):
        slots = dict(
            match_trees(
                page.shape, _parse_shape(wrapper["template"] or _EMPTY_TEMPLATE)
            )[1]
        )
        boilerplate_keys = {
            (entry["slot"], entry["hash"]) for entry in wrapper["constants"] or ()
        }
        candidates, boilerplate, n_menu_blocks = [], [], 0
        for leaf, blocks in enumerate(page.leaves):
            slot = slots.get(leaf)
            is_menu = (
                _is_mostly_links(blocks)
                if slot is None
                else slot in (wrapper["menus"] or ())
            )
            for block in (block for block in blocks if not block.region.furniture):
                if is_menu and block.link_chars and not block.is_title:
                    n_menu_blocks += 1
                else:
                    (
                        boilerplate
                        if (slot, _hash_block(block)) in boilerplate_keys
                        else candidates
                    ).append(block)
        # Keep repeated article text if it dominates: the host's pages are versions of one article.
        retained = [block for block in boilerplate if block.region.article]
        if _count_chars(retained) <= CONTENT_SHARE * _count_chars(
            retained + candidates
        ):
            retained = []
        content = sorted(_extract_main_blocks(candidates + retained))
        n_dropped = n_menu_blocks + len(boilerplate) - len(retained)
        results.append(("\n\n".join(block.text for block in content), n_dropped))
    return batch["page_id"], batch["url"], *rows_to_columns(results)


def _count_chars(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _is_mostly_links(blocks: list[Block]) -> bool:
    return sum(block.link_chars for block in blocks) > MENU_LINK_SHARE * _count_chars(
        blocks
    )


def _extract_main_blocks(blocks: list[Block]) -> list[Block]:
    """Select blocks by article or main markup, else by the element containing nearly all text."""
    article_blocks = [block for block in blocks if block.region.article]
    semantic_blocks = article_blocks or [block for block in blocks if block.region.main]
    if semantic_blocks:
        return semantic_blocks
    n_chars, n_blocks = Counter(), Counter()
    for block in blocks:
        n_chars.update(dict.fromkeys(block.path, len(block.text)))
        n_blocks.update(block.path)
    min_chars = CONTENT_SHARE * _count_chars(blocks)
    containers = [
        node for node in n_chars if n_chars[node] >= min_chars and n_blocks[node] > 1
    ]
    innermost = max(containers, default=None)
    return [
        block
        for block in blocks
        if not containers or innermost in block.path or block.is_title
    ]
