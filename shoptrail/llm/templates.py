"""Extract the main text of web pages by inferring each host's template.

As in ExAlg (Arasu and Garcia-Molina, 2003), tokens generated by the same part of a template have
equal counts on every page, so tokens are grouped by their occurrence vector across a host's pages.
The large, frequent equivalence classes that are consistently ordered and properly nested form the
template, and the gaps between their tokens are its slots. The main text is the slot that contains
most of the host's non-boilerplate prose.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    lower,
    octet_length,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)

from shoptrail.llm import batches
from shoptrail.llm.expressions import null_to_empty
from shoptrail.llm.markup import Token, tokenize_html
from shoptrail.llm.slots import Template, hash_token, find_main_slot, count_prose_chars
from shoptrail.llm.steps import freeing_shuffles, join_summary
from shoptrail.sources.scratch import stored

MIN_CLASS_TOKENS = 3
MIN_CLASS_PAGES = 3

# Minimum fraction of a host's pages that a class must appear on. This also limits a template to
# five times as many tokens as the host's average page.
MIN_CLASS_SHARE = 0.2

_OCCURRENCES_DDL = (
    "host string, page long, "
    "tokens array<struct<token long, element long, path string, first int, n int, chars long>>"
)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and ``n_chars`` for each full ``html`` document.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. Templates are inferred from the pages unless provided. A page
    that matches no template (e.g. its host has too few pages) is treated as a single slot and
    searched independently.

    Null or empty pages produce empty text. Pages whose URL is null or has no host are grouped as
    one host. Duplicate rows and null ids are preserved, empty input produces empty output, and
    extra columns are ignored.
    """
    with freeing_shuffles(pages.sparkSession):
        templates = stored(infer_templates(pages) if templates is None else templates)
    pages_df = pages.select("page_id", "url", "html", _extract_host().alias("host"))
    pages_df = join_summary(
        pages_df, templates, ["host"], "pages", "left", octet_length("template")
    )

    def extract_batch(piece: pa.RecordBatch) -> list:
        templated_pages = zip(
            map(_parse_template, piece["template"].to_pylist()), _tokenize_pages(piece)
        )
        texts = [
            "\n".join(template.main_blocks(tokens))
            for template, tokens in templated_pages
        ]
        return [piece["page_id"], piece["url"], texts, list(map(len, texts))]

    ddl = f"{batches.columns_to_ddl(pages_df, 'page_id')}, url string, text string, n_chars long"
    return batches.map_chunks(pages_df, extract_batch, ddl, "html")


def infer_templates(pages: DataFrame) -> DataFrame:
    """Return the ``pages`` count and JSON ``template`` for each ``host`` that has a template."""
    ddl = "host string, pages long, template string"
    schema = batches.arrow_schema(ddl)

    def build_host_template(key: tuple, classes: pa.Table) -> pa.Table:
        template = _build_template(classes["tokens"].to_pylist())
        return batches.build_arrow_table(
            [[value] for value in (*key, template.to_json())], schema
        )

    return (
        equivalence_classes(pages)
        .groupBy("host", "pages")
        .applyInArrow(build_host_template, ddl)
    )


def equivalence_classes(pages: DataFrame) -> DataFrame:
    """Group each host's frequent ``tokens`` by occurrence vector, sorted by typical position.

    Each vector is fingerprinted as the sum of its entries' hashes. This allows partial aggregation
    and partitions a skewed host (e.g. one with a third of all pages) by token.
    """
    keyed_pages = pages.select(
        _extract_host().alias("host"), xxhash64("url", "html").alias("page"), "html"
    )
    vectors = (
        batches.map_chunks(
            keyed_pages, _extract_token_occurrences, _OCCURRENCES_DDL, "html"
        )
        .select("host", "page", inline("tokens"))
        .groupBy("host", "token", "element", "path")
        .agg(
            count("*").alias("support"),
            F.sum(F.hash("page", "n")).alias("vector"),
            F.sum("first").alias("place"),
            F.sum("chars").alias("chars"),
        )
        .filter(col("support") >= MIN_CLASS_PAGES)
    )
    page_counts = pages.groupBy(_extract_host().alias("host")).agg(
        count("*").alias("pages")
    )
    token = struct("place", "token", "element", "path", "chars")
    return (
        join_summary(
            vectors,
            stored(page_counts),
            ["host"],
            "pages",
            row_bytes=octet_length("host"),
        )
        .filter(col("support") >= MIN_CLASS_SHARE * col("pages"))
        .groupBy("host", "pages", "support", "vector")
        .agg(sort_array(collect_list(token)).alias("tokens"))
    )


def _extract_host() -> Column:
    return lower(
        regexp_extract(
            null_to_empty("url"), r"^(?:[\w+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)", 1
        )
    )


def _tokenize_pages(piece: pa.RecordBatch) -> Iterator[list[Token]]:
    for page in batches.as_binary(piece["html"]).to_pylist():
        yield tokenize_html(page.decode(errors="replace"))


def _extract_token_occurrences(piece: pa.RecordBatch) -> list:
    return [
        piece["host"],
        piece["page"],
        list(map(_distinct_tokens, _tokenize_pages(piece))),
    ]


def _distinct_tokens(tokens: list[Token]) -> list[tuple]:
    """Return occurrence statistics for each distinct token on a page.

    Only element tokens have a path, and their prose count covers only their direct text blocks.
    """
    counts = Counter()
    prose_chars = Counter()
    first_occurrences = {}
    for position, token in enumerate(tokens):
        key, element_key = hash_token(token.path, token.text), hash_token(token.path)
        first_occurrences.setdefault(
            key, (element_key, None if token.text else token.path, position)
        )
        counts[key] += 1
        if token.text:
            prose_chars.update(
                dict.fromkeys((key, element_key), count_prose_chars(token))
            )
    return [
        (key, *first, counts[key], prose_chars[key])
        for key, first in first_occurrences.items()
    ]


def _build_template(classes: list[list[dict]]) -> Template:
    """Build a template from the large classes that contain markup, and find its main slot.

    The main slot holds most of the non-boilerplate prose. Requiring markup excludes text that
    merely co-occurs, such as copies of one article. If most of the slot's prose still looks like
    boilerplate, the host's pages are treated as duplicates and an empty template is returned.
    """
    template_classes = [
        tokens
        for tokens in classes
        if len(tokens) >= MIN_CLASS_TOKENS and any(token["path"] for token in tokens)
    ]
    boilerplate_chars: Counter = Counter()
    for token in (
        token for tokens in template_classes for token in tokens if not token["path"]
    ):
        boilerplate_chars[token["element"]] += token["chars"]
    elements = [token for tokens in classes for token in tokens if token["path"]]
    slot = find_main_slot(
        {el["path"]: el["chars"] - boilerplate_chars[el["token"]] for el in elements}
    )

    slot_elements = [el for el in elements if el["path"].startswith(slot)]
    if 2 * sum(boilerplate_chars[el["token"]] for el in slot_elements) > sum(
        el["chars"] for el in slot_elements
    ):
        return Template()
    return Template(
        sorted([token["token"] for token in tokens] for tokens in template_classes),
        slot,
    )


@lru_cache(maxsize=1_024)
def _parse_template(template: str | None) -> Template:
    return Template.from_json(template) if template else Template()
