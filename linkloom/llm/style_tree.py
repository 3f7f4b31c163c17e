"""Extract the main text of web pages using site style trees (Yi, Liu and Li, 2003).

The outlines of a host's pages are merged into one tree with a node per element path. A node is
important if its elements vary across pages:

* *content* importance is 1 minus the entropy of its text blocks' distribution over pages;
* *presentation* importance is the entropy of its styles (sequences of child elements).

The merge is a Spark aggregation by host and node, so even a large site is distributed across all
tasks. Low-importance subtrees are then pruned from each page. Comments and rotating ads vary as
much as articles do, and a single-page site has no entropy, so markup hints also affect the score.
"""

from __future__ import annotations

from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    log,
    md5,
    nullif,
    struct,
    try_divide,
    zeroifnull,
)

from linkloom.llm.page_outline import Element, Outline, text_hash
from linkloom.llm.sessions import in_corpus_session
from linkloom.llm.url_rules import extract_host
from linkloom.llm.words import make_chunked_udf, sanitize_text
from linkloom.operators.skew import HotKeys, skew_join, disable_broadcast
from linkloom.sources.scratch import materialize, save

# Tags and class, id or role tokens that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing sidebar
    social sponsor sponsored subscribe widget""".split()
)
# Tags and roles that mark an element as the article.
ARTICLE_TAGS = frozenset(("article", "main"))

# Importance multipliers inside and outside the article element, on pages that have one.
_INSIDE_WEIGHT, _OUTSIDE_WEIGHT = 2.0, 0.4

# For a node with n styles, presentation importance is weighted by 1 - _ATTENUATION**n.
_ATTENUATION = 0.9

_NODES_SCHEMA = "array<struct<path bigint, style bigint, blocks array<struct<hash bigint, size bigint>>>>"
_BLOCK_TYPE = pa.struct({"hash": pa.int64(), "size": pa.int64()})
_NODE_TYPE = pa.struct(
    {"path": pa.int64(), "style": pa.int64(), "blocks": pa.list_(_BLOCK_TYPE)}
)


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each page's full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. The text is empty if the page is null or empty, or if no
    block's importance reaches ``threshold``. Each page without a host is treated as its own site.
    Duplicate pages count once in their site's tree. Other columns are ignored.
    """

    def extract_texts(htmls: pa.Array, nodes: pa.Array) -> pa.Array:
        return pa.array(
            extract_important_text(
                Outline(html), {node["path"]: node for node in page_nodes}, threshold
            )
            for html, page_nodes in zip(htmls.to_pylist(), nodes.to_pylist())
        )

    site = coalesce(
        nullif(extract_host(col("url")), lit("")), md5(sanitize_text("html"))
    )
    key = struct("page_id", F.hash("url", "html").alias("page_hash")).alias("key")
    keyed_pages = in_corpus_session(
        pages.select(key, "url", site.alias("site"), "html")
    )
    outlines = save(
        keyed_pages.select(
            "key", "site", _extract_nodes(sanitize_text("html")).alias("nodes")
        )
    )

    page_paths = outlines.rows.select(
        "key", "site", explode("nodes.path").alias("path")
    )
    page_paths = page_paths.select("key", struct("site", "path").alias("node"))
    hot_keys = HotKeys.find(page_paths, "node", outlines.count)
    scores_by_page = materialize(
        skew_join(
            disable_broadcast(page_paths),
            materialize(build_style_tree(outlines.rows)),
            "node",
            hot=hot_keys,
        )
        .groupBy("key")
        .agg(collect_set(struct("node.path", "content", "presentation")).alias("nodes"))
    )
    outlines.folder.remove()
    text = make_chunked_udf(extract_texts, "string")(sanitize_text("html"), "nodes")
    # Scores repeat across pages and compress well, so file size greatly understates broadcast size.
    joined = keyed_pages.join(disable_broadcast(scores_by_page), "key")
    return joined.select("key.page_id", "url", text.alias("text"))


def build_style_tree(outlines: DataFrame) -> DataFrame:
    """Compute the ``pages`` count and ``content`` and ``presentation`` scores per ``node`` (site, path)."""
    nodes = (
        outlines.select("site", "nodes")
        .distinct()
        .select("site", inline("nodes"))
        .withColumn("node", struct("site", "path"))
    )
    count, page_count = col("count"), col("pages")
    style_stats = (
        nodes.groupBy("node", "style")
        .count()
        .groupBy("node")
        .agg(
            F.sum(count).alias("pages"),
            F.count("*").alias("styles"),
            (F.sum(count * log(count)) / F.sum(count)).alias("sameness"),
        )
    )
    # A block that appears on n pages has entropy log n.
    total_chars = count * col("size")
    content_stats = (
        nodes.select("node", inline("blocks"))
        .groupBy("node", "hash", "size")
        .count()
        .groupBy("node")
        .agg((F.sum(total_chars * log(count)) / F.sum(total_chars)).alias("spread"))
    )
    style_entropy = zeroifnull(1 - try_divide("sameness", log(page_count)))
    return style_stats.join(content_stats, "node", "left").select(
        "node",
        "pages",
        (1 - zeroifnull("spread") / log(page_count + 1)).cast("float").alias("content"),
        ((1 - _ATTENUATION ** col("styles")) * style_entropy)
        .cast("float")
        .alias("presentation"),
    )


def extract_important_text(
    outline: Outline, nodes: dict[int, dict], threshold: float
) -> str:
    """Join the text blocks of elements that reach ``threshold`` and are not in a pruned subtree.

    A subtree is pruned if its mean importance, weighted by text length, is below the threshold.
    The element with the most important text and its ancestors are never pruned.
    """
    elements = outline.elements
    scores = []
    for element, weight in zip(elements, _markup_weights(elements)):
        node = nodes[element.path]
        importance = node["content"] + (1 - node["content"]) * node["presentation"]
        scores.append(
            weight
            * importance
            * (1 - element.linked_characters / (element.characters or 1))
        )

    weighted_scores = [
        score * element.characters for score, element in zip(scores, elements)
    ]
    main_index = max(
        range(len(elements)), key=lambda i: (scores[i] >= threshold, weighted_scores[i])
    )
    sizes = _subtree_sums(elements, [element.characters for element in elements])
    keep_mask = [
        total >= threshold * size
        for total, size in zip(_subtree_sums(elements, weighted_scores), sizes)
    ]
    while main_index >= 0:
        keep_mask[main_index], main_index = True, elements[main_index].parent
    for i, element in enumerate(elements[1:], 1):
        keep_mask[i] &= keep_mask[element.parent]
    main_blocks = (
        text for i, text in outline.blocks if keep_mask[i] and scores[i] >= threshold
    )
    return "\n\n".join(main_blocks)


def _markup_weights(elements: list[Element]) -> list[float]:
    """Weight each element by whether it is inside the page's article. Boilerplate gets weight 0.

    To rule out teasers, article markup is trusted only if it contains an ``h1`` or more than a
    third of the non-boilerplate text.
    """
    in_boilerplate, in_article = _classify_by_markup(elements)
    content = [
        element
        for element, is_boilerplate in zip(elements, in_boilerplate)
        if not is_boilerplate
    ]
    article = list(compress(elements, in_article))
    article_chars, content_chars = (
        sum(element.characters for element in group) for group in (article, content)
    )
    is_trusted = (
        any(element.holds("h1") for element in article)
        or 3 * article_chars > content_chars
    )
    in_weight, out_weight = (
        (_INSIDE_WEIGHT, _OUTSIDE_WEIGHT) if is_trusted else (1.0, 1.0)
    )
    return [
        0.0 if drop else in_weight if inside else out_weight
        for drop, inside in zip(in_boilerplate, in_article)
    ]


def _classify_by_markup(elements: list[Element]) -> tuple[list[bool], list[bool]]:
    """Return two masks: elements within boilerplate, and other elements within an article.

    A subtree with an ``h1`` and most of the text is treated as a page wrapper, so its boilerplate
    hints other than ``header`` are ignored. The same applies to a form that contains most of the
    text on a page with no ``h1``.
    """
    sizes = _subtree_sums(elements, [element.characters for element in elements])
    h1_counts = _subtree_sums(elements, [element.holds("h1") for element in elements])
    heading_counts = _subtree_sums(
        elements, [element.holds("h1", "h2", "h3") for element in elements]
    )
    in_boilerplate, in_article = [False], [False]
    for i, element in enumerate(elements[1:], 1):
        hints = BOILERPLATE_NAMES.intersection(element.names) | BOILERPLATE_TAGS & {
            element.tag
        }
        if in_article[element.parent] and heading_counts[i]:
            hints -= {"header"}
        is_wrapper_candidate = h1_counts[i] if h1_counts[0] else hints == {"form"}
        if is_wrapper_candidate and 2 * sizes[i] > sizes[0]:
            hints &= {"header"}
        in_boilerplate.append(in_boilerplate[element.parent] or bool(hints))
        is_article = not ARTICLE_TAGS.isdisjoint((element.tag, *element.names[-1:]))
        in_article.append(
            not in_boilerplate[-1] and (in_article[element.parent] or is_article)
        )
    return in_boilerplate, in_article


def _subtree_sums(elements: list[Element], values: list[float]) -> list[float]:
    sums = list(values)
    for i in range(len(elements) - 1, 0, -1):
        sums[elements[i].parent] += sums[i]
    return sums


def _extract_nodes(html: Column) -> Column:
    """Parse a page into outline nodes, replacing each text block with its hash and length."""

    def to_node(element: Element) -> tuple:
        blocks = sorted({(text_hash(text), len(text)) for text in element.texts})
        return element.path, text_hash("/".join(element.style)), blocks

    def parse_nodes(htmls: pa.Array) -> pa.Array:
        outlines = (Outline(html) for html in htmls.to_pylist())
        return pa.array(
            [list(map(to_node, outline.elements)) for outline in outlines],
            pa.list_(_NODE_TYPE),
        )

    return make_chunked_udf(parse_nodes, _NODES_SCHEMA)(html)
