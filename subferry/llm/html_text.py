"""Extract the main text of web pages by inferring each host's page template.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (SIGMOD 2003). Tokens from the same
part of a template occur equally often in every page, so they have the same *occurrence vector*:

1. Spark sums a hash of each token's vector over all pages of its host, and groups the frequent tokens by it into
   equivalence classes. Both are aggregations, so they tolerate skew, even if one host has a third of all pages.
2. On each page, the correctly ordered and nested classes form its template. Text that belongs to the template is
   boilerplate, and the gaps between template tokens are the content slots.
3. The article is the slots of the innermost element that holds most of the page's and the host's non-template prose.
"""

import json
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.llm.batches import (
    sizes_to_parent_indices,
    concat_ranges,
    runs,
    text_slices,
)
from subferry.llm.frames import (
    sanitize_text,
    stashed_column,
    read_corpus,
    restore_columns,
    stash_columns,
)
from subferry.llm.html_tokens import Token, tokenize_page
from subferry.operators.joins import lookup_join
from subferry.sources.scratch import materialize

# A child element holds the article if it exceeds this share of its parent's prose. A template element only needs a
# simple majority on the host's average page. An <article> tag is trusted unless it holds very little of the page.
_MAIN_SHARE = 2 / 3
_MAIN_SHARE_IN_TEMPLATE = 1 / 2
_ARTICLE_SHARE = 1 / 4


class _TemplateToken(NamedTuple):
    """A token's position in its equivalence class, and its average amount of prose per page."""

    rank: int
    place: int
    class_size: int
    usual_prose: float


def _count_token_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per page and distinct token, with its occurrence count, first position and amount of prose."""
    for batch in (
        full_batch[text_slice]
        for full_batch in batches
        for text_slice in text_slices(full_batch["html"])
    ):
        pages = [tokenize_page(source) for source in batch["html"].to_pylist()]
        sizes = np.array([len(tokens) for tokens in pages])
        role, prose, is_text = np.array(
            [(t.role, t.prose, bool(t.text)) for page in pages for t in page], np.int64
        ).T
        page_indices = sizes_to_parent_indices(sizes)
        order = np.lexsort((role, page_indices))
        starts, counts = runs(page_indices[order], role[order])
        first = order[starts]
        token_columns = {
            "role": role[first],
            "times": counts,
            "place": concat_ranges(0, sizes)[first],
            "prose": prose[first],
        }
        page_columns = {
            name: batch[name].take(page_indices[first]) for name in ("host", "page")
        }
        yield pa.record_batch(
            page_columns | token_columns | {"is_tag": is_text[first] == 0}
        )


def _learn_templates(pages: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """Return the large, frequent equivalence classes of each ``host`` as JSON.

    Classes are ranked by page count and size, with their tokens in page order. Regardless of a host's page count,
    its template size is bounded by its average tokens per page divided by ``min_share``.
    """
    pages = pages.filter(F.col("host").isNotNull()).select("host", "page", "html")
    schema = "host string, page long, role long, times long, place long, prose long, is_tag boolean"
    by_token = pages.mapInArrow(_count_token_occurrences, schema).groupBy(
        "host", "role", "is_tag"
    )
    tokens_df = by_token.agg(
        F.sum(F.xxhash64("page", "times").cast("decimal(38)")).alias("vector"),
        F.count("*").alias("pages"),
        F.avg("place").alias("place"),
        F.round(F.avg("prose")).alias("prose"),
    )
    tokens_df = materialize(tokens_df.filter(F.col("pages") >= min_pages))
    # The root token occurs in every page, so it gives the host's page count.
    thresholds_df = tokens_df.filter(F.col("role") == 0).select(
        "host", (min_share * F.col("pages")).alias("needed")
    )
    frequent_df = lookup_join(
        tokens_df, thresholds_df, ["host"], "role", "inner"
    ).filter(F.col("pages") >= F.col("needed"))
    classes_df = frequent_df.groupBy("host", "vector", "pages").agg(
        F.sort_array(F.collect_list(F.struct("place", "role", "prose"))).alias(
            "members"
        ),
        F.bool_or("is_tag").alias("has_tag"),
    )
    large_df = classes_df.withColumn("size", F.size("members")).filter(
        F.col("has_tag") & (F.col("size") > 1)
    )
    class_struct = F.struct(
        "pages",
        "size",
        F.col("members.role").alias("roles"),
        F.col("members.prose").alias("prose"),
    )
    return large_df.groupBy("host").agg(
        F.to_json(F.sort_array(F.collect_list(class_struct), asc=False)).alias(
            "template"
        )
    )


def _parse_template(template: str | None) -> dict[int, _TemplateToken]:
    return {
        role: _TemplateToken(rank, pos, len(token_class["roles"]), prose)
        for rank, token_class in enumerate(json.loads(template or "[]"))
        for pos, (role, prose) in enumerate(
            zip(token_class["roles"], token_class["prose"])
        )
    }


def _find_invalid_class(members: list[_TemplateToken]) -> int | None:
    """Return the rank of a class that is invalid in a page, or None if all are valid.

    A class is invalid if its tokens are out of order, or if it overlaps a higher-priority class without nesting.
    """
    expected_stack = []
    for rank, pos, class_size, _ in members:
        if pos > 0:
            if (rank, pos) not in expected_stack:
                return rank
            if expected_stack[-1] != (rank, pos):
                return max(rank, expected_stack[-1][0])
            expected_stack.pop()
        if pos + 1 < class_size:
            expected_stack.append((rank, pos + 1))
    return expected_stack[-1][0] if expected_stack else None


def _resolve_nested_template(
    tokens: list[Token], members: dict[int, _TemplateToken]
) -> dict[int, _TemplateToken]:
    """Return the members of the classes that are valid in this page, keyed by role."""
    page_roles = [token.role for token in tokens if token.role in members]
    while (
        invalid_rank := _find_invalid_class([members[role] for role in page_roles])
    ) is not None:
        page_roles = [role for role in page_roles if members[role].rank != invalid_rank]
    return {role: members[role] for role in page_roles}


class _TemplatedPage:
    """A page with its nested template. Elements are identified by the position of their start tag."""

    def __init__(self, source: str, members: dict[int, _TemplateToken]):
        self._tokens = tokenize_page(source)
        self._template = _resolve_nested_template(self._tokens, members)
        template_prose = (
            token.prose if token.text and token.role in self._template else 0
            for token in self._tokens
        )
        self._fixed_before = [0, *accumulate(template_prose)]

    def _children(self, parent: int) -> Iterator[int]:
        pos = parent + 1
        while pos < self._tokens[parent].end:
            if self._tokens[pos].name:
                yield pos
            pos = max(pos, self._tokens[pos].end) + 1

    def _fixed(self, element: int) -> int:
        return (
            self._fixed_before[self._tokens[element].end] - self._fixed_before[element]
        )

    def _varying(self, element: int) -> int:
        return self._tokens[element].prose - self._fixed(element)

    def _usual(self, element: int) -> float:
        """Return the element's average amount of non-template prose for the host, falling back to this page's."""
        member = self._template.get(self._tokens[element].role)
        return (
            member.usual_prose - self._fixed(element)
            if member
            else self._varying(element)
        )

    def _weight(self, element: int) -> float:
        return self._varying(element) + self._usual(element)

    def _has_own_paragraphs(self, element: int) -> bool:
        return any(
            self._tokens[child].name == "p" and self._varying(child)
            for child in self._children(element)
        )

    def _main_child(self, parent: int) -> int | None:
        """Return the child container that holds the article, or None if the article is spread across ``parent``."""
        containers = [
            child
            for child in self._children(parent)
            if self._tokens[child].is_container
        ]
        candidates = sorted(
            (child for child in containers if self._varying(child)),
            key=self._weight,
            reverse=True,
        )
        if not candidates or self._tokens[parent].name == "article":
            return None
        best, *others = (self._tokens[child] for child in candidates)
        if (best.label or best.name == "section") and any(map(best.looks_like, others)):
            return None
        # Article sections with missing end tags are parsed as nested elements instead of siblings.
        if (
            best.looks_like(self._tokens[parent])
            and not others
            and self._has_own_paragraphs(parent)
        ):
            return None
        if best.role in self._template:
            return (
                candidates[0]
                if self._usual(candidates[0])
                > _MAIN_SHARE_IN_TEMPLATE * self._usual(parent)
                else None
            )
        return (
            candidates[0]
            if self._varying(candidates[0]) > _MAIN_SHARE * self._varying(parent)
            else None
        )

    def _article(self) -> list[int]:
        """Return any headlines that precede the article, followed by the element that holds it."""
        articles = (
            pos for pos, token in enumerate(self._tokens) if token.name == "article"
        )
        main, headlines = max(articles, key=self._weight, default=0), []
        if self._weight(main) < _ARTICLE_SHARE * self._weight(0):
            main = 0
        while (child := self._main_child(main)) is not None:
            headlines += [
                pos
                for pos in self._children(main)
                if pos < child and self._tokens[pos].name == "h1"
            ]
            main = child
        return [*headlines, main]

    def _boxes(self, main: int) -> Iterator[int]:
        """Yield the article's minor containers that have template text, such as captioned comments or adverts."""
        for child in self._children(main):
            if (
                self._tokens[child].is_container
                and self._fixed(child)
                and 2 * self._usual(child) < self._usual(main)
            ):
                yield child

    def _lists_of_prose(self, main: int) -> Iterator[int]:
        """Yield the article's outermost lists and tables with more prose than bare links, which rules out menus."""
        pos = main + 1
        while pos < self._tokens[main].end:
            token = self._tokens[pos]
            if token.is_list and token.prose > token.links:
                yield pos
                pos = token.end
            pos += 1

    def main_text(self) -> str:
        def find_text_blocks(elements: Iterable[int]) -> list[int]:
            positions = (
                pos
                for element in elements
                for pos in range(element, self._tokens[element].end)
            )
            return [pos for pos in positions if self._tokens[pos].text]

        *_, main = article = self._article()
        content_links = {
            pos
            for pos in find_text_blocks(self._lists_of_prose(main))
            if self._tokens[pos].links
        }
        blocks = [
            pos
            for pos in find_text_blocks(article)
            if self._tokens[pos].prose or pos in content_links
        ]
        boilerplate = set(find_text_blocks(self._boxes(main)))
        slots = [
            pos
            for pos in blocks
            if pos not in boilerplate and self._tokens[pos].role not in self._template
        ]
        # If the inferred template covers most of the article, the pages are duplicates and not just a shared layout.
        is_duplicate = not slots or self._fixed(main) > self._usual(main)
        return " ".join(
            self._tokens[pos].text for pos in (blocks if is_duplicate else slots)
        )


def _extract_main_texts(sources: pa.Array, templates: pa.Array) -> pa.Array:
    encoded = templates.dictionary_encode(null_encoding="encode")
    members = [_parse_template(template) for template in encoded.dictionary.to_pylist()]
    pages = (
        _TemplatedPage(source.as_py(), members[index])
        for source, index in zip(sources, encoded.indices.to_pylist())
    )
    return pa.array([page.main_text() for page in pages], pa.string())


def _extract_host(url: str) -> Column:
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def extract_main_text(
    pages: DataFrame, min_pages: int = 5, min_share: float = 0.3
) -> DataFrame:
    """Add ``text``: the article in each page's ``html``, with its blocks trimmed and joined by single spaces.

    An equivalence class must occur in at least ``min_pages`` pages and ``min_share`` of the pages of the ``url``'s
    host. Elements marked as menus, adverts, comments and similar are excluded from the article. However, a form or
    a label such as ``content-sidebar-wrap`` that encloses the headline and most of the prose is treated as a wrapper.
    If a page has a null or unparseable URL, or its host has too few pages, only its own structure is used. A block
    that is mostly a link counts as a menu entry, unless it is in an article list or table that is mostly prose.

    Null or empty HTML produces empty text. Pages are parsed in full, even if long or malformed. If elements tie on
    weight, the first is chosen as the article. Duplicate rows get the same text. Other columns pass through, but an
    existing ``text`` column is replaced. Empty input returns no rows.
    """
    keyed_df = stash_columns(
        pages, host=_extract_host("url"), page=F.xxhash64("url", "html")
    )
    source = sanitize_text(stashed_column(pages, "html"))
    templates_df = materialize(
        _learn_templates(keyed_df.withColumn("html", source), min_pages, min_share)
    )
    joined_df = lookup_join(keyed_df, templates_df, ["host"], "page")
    return restore_columns(
        pages,
        joined_df,
        text=F.arrow_udf(_extract_main_texts, "string")(source, "template"),
    )


def extract_page_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract the article text of every page in a corpus folder."""
    extracted_df = extract_main_text(read_corpus(spark, corpus, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
