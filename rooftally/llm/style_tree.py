"""Main-text extraction with a site style tree (Yi, Liu and Li, KDD 2003).

The pages of a host are merged into one tree by grouping their nodes by path. Repeated boilerplate scores low: a
node's presentation importance is the entropy of its styles across pages, and its content importance is one minus the
entropy of its texts' distribution over pages. Low-importance nodes and branches are then pruned from each page.

Entropy alone misclassifies rotating ads and comments as content, and gives no signal for a single-page site. It is
therefore weighted by the node's markup role and link density, and smoothed with a prior for sites with few pages.
A site's pages are only aggregated, never collected into one task, so very large hosts need no special skew handling.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rooftally.llm import urls
from rooftally.llm.frames import store, sanitize_text
from rooftally.llm.kernels.outlines import outline
from rooftally.operators.groups import top_n_per_group, lookup_join

_OUTLINE_SCHEMA = """
    fingerprint long,
    nodes array<struct<path: array<long>, role: string, style: long>>,
    blocks array<struct<text: string, use: struct<node: long, feature: long, chars: int, link_chars: int>>>
"""
_PAGE_BATCH_SIZE = 256
# Indices into each role's parameters: weight, prior importance, and prior strength as a pseudo-count of pages.
_WEIGHT, _PRIOR, _PRIOR_PAGES = range(3)
_ROLE_PARAMS = {
    "main": (1.0, 1.0, 1.0),
    "plain": (1.0, 0.5, 0.5),
    "outside": (0.25, 0.5, 0.5),
    "furniture": (0.0, 0.0, 1.0),
}
# A branch with at least this share of a page's important text is never pruned whole, regardless of its boilerplate.
_MAJOR_SHARE = 0.1


def outline_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into nodes and blocks, and materialize them with ``page_id`` and ``url``.

    A page without a host is treated as its own site.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_OUTLINE_SCHEMA))

    @F.arrow_udf(_OUTLINE_SCHEMA)
    def parse_outlines(sites: pa.Array, bodies: pa.Array) -> pa.Array:
        batch_slices = (
            slice(start, start + _PAGE_BATCH_SIZE)
            for start in range(0, len(sites), _PAGE_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [
                pa.array(
                    map(outline, sites[batch].to_pylist(), bodies[batch].to_pylist()),
                    arrow_type,
                )
                for batch in batch_slices
            ]
        )

    site = F.coalesce(urls.host(sanitize_text("url")), F.md5(sanitize_text("html")))
    parsed = pages.select(
        "page_id", "url", parse_outlines(site, sanitize_text("html")).alias("outline")
    )
    return store(parsed.select("page_id", "url", "outline.*"))


def _lookup_role_param(param_index: int) -> Column:
    return F.create_map(
        *(
            F.lit(item)
            for role in _ROLE_PARAMS
            for item in (role, _ROLE_PARAMS[role][param_index])
        )
    )[F.col("role")]


def _aggregate_site_nodes(outlines: DataFrame, content_weight: float) -> DataFrame:
    """Return one row per site node with its importance, after deduplicating pages by text fingerprint."""
    projected = outlines.select(
        "fingerprint", "page_id", "nodes", F.col("blocks.use").alias("uses")
    )
    unique_pages = store(top_n_per_group(projected, ["fingerprint"], ["page_id"], 1))

    styles = (
        unique_pages.selectExpr("inline(nodes)")
        .withColumn("weight", _lookup_role_param(_WEIGHT))
        .groupBy("path", "style")
    )
    styles = styles.agg(
        F.count("*").alias("times"),
        F.sum("weight").alias("weight"),
        F.min("role").alias("role"),
    )
    presentation_stats = styles.groupBy("path").agg(
        F.min("role").alias("role"),
        F.expr("sum(times) AS pages"),
        F.expr("sum(weight) / sum(times) AS weight"),
        F.expr(
            "1 - coalesce(try_divide(sum(times * ln(times)) / sum(times), ln(sum(times))), 0) AS presentation"
        ),
    )

    # Deduplicate each page's blocks by (node, feature): sorting makes duplicates adjacent, and only the first is kept.
    uses = unique_pages.selectExpr("sort_array(uses) AS uses").selectExpr(
        "inline(filter(uses, (block, place) -> place = 0 OR block.node != get(uses, place - 1).node "
        "OR block.feature != get(uses, place - 1).feature))"
    )
    char_sums = [F.sum(name).alias(name) for name in ("chars", "link_chars")]
    feature_stats = uses.groupBy("node", "feature").agg(
        F.count("*").alias("times"), *char_sums
    )
    content_stats = feature_stats.groupBy("node").agg(
        F.expr("sum(chars * ln(times)) / sum(chars) AS spread"), *char_sums
    )

    nodes = (
        presentation_stats.withColumn("node", F.element_at("path", -1))
        .join(content_stats, "node", "left")
        .fillna(0, "chars")
    )
    nodes = nodes.withColumn(
        "content", F.expr("1 - coalesce(try_divide(spread, ln(pages)), 0)")
    )
    observed_score = content_weight * F.col("content") + (1 - content_weight) * F.col(
        "presentation"
    )
    observed_count = F.col("pages") - 1
    prior_count = _lookup_role_param(_PRIOR_PAGES)
    smoothed_score = (
        observed_count * observed_score + prior_count * _lookup_role_param(_PRIOR)
    ) / (observed_count + prior_count)
    importance = smoothed_score * F.expr(
        "weight * (1 - coalesce(try_divide(link_chars, chars), 0))"
    )
    columns = "node", "path", "role", "pages", "chars", "presentation", "content"
    return store(
        nodes.select(
            F.col("path")[0].alias("site"), *columns, importance.alias("importance")
        )
    )


def build_site_style_tree(
    outlines: DataFrame, threshold: float = 0.2, content_weight: float = 0.7
) -> DataFrame:
    """Return one row per ``site`` and ``node`` with ``presentation`` and ``content`` importance and a ``noisy`` flag.

    A node is noisy if its ``importance``, or the character-weighted mean importance of an enclosing minor branch, is
    below the threshold. Nodes marked up as main content are exempt from branch pruning, and each site's node with the
    most importance-weighted text is always kept.
    """
    nodes = _aggregate_site_nodes(outlines, content_weight).withColumn(
        "mass", F.expr("chars * importance")
    )
    mass_per_page = F.sum(
        F.when(F.col("importance") >= threshold, F.col("mass")).otherwise(0)
    ) / F.max("pages")
    site_stats = nodes.groupBy("site").agg(
        mass_per_page.alias("site_mass"), F.max("mass").alias("heaviest")
    )
    branch_nodes = nodes.withColumn("branch", F.explode("path"))
    branch_stats = branch_nodes.groupBy("site", "branch").agg(
        mass_per_page.alias("branch_mass"),
        F.expr("try_divide(sum(mass), sum(chars)) AS importance"),
    )
    noisy_branches = lookup_join(
        branch_stats.where(F.col("importance") < threshold), site_stats, ["site"]
    )
    noisy_branches = noisy_branches.where(
        F.col("branch_mass") < _MAJOR_SHARE * F.col("site_mass")
    ).select("branch")
    pruned_nodes = lookup_join(
        branch_nodes.where("role != 'main'"), noisy_branches, ["branch"], "left_semi"
    ).selectExpr("node", "true AS cut")

    flagged_nodes = lookup_join(
        nodes.join(pruned_nodes.distinct(), "node", "left"), site_stats, ["site"]
    )
    is_noisy = ((F.col("importance") < threshold) | F.col("cut").isNotNull()) & F.expr(
        "mass = 0 OR mass < heaviest"
    )
    return flagged_nodes.select(*nodes.drop("mass").columns, is_noisy.alias("noisy"))


def extract_main_text(
    pages: DataFrame, threshold: float = 0.2, content_weight: float = 0.7
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the ``text`` of its full ``html``, excluding the site's noisy nodes.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. Null or empty HTML yields an empty string, and malformed markup is parsed on a best-effort basis.
    Duplicate rows are preserved and do not cause their text to be classified as boilerplate.
    """
    outlines = outline_pages(pages)
    noisy_nodes = (
        build_site_style_tree(outlines, threshold, content_weight)
        .where("noisy")
        .select("node")
    )

    # Pages with text in the same nodes have the same nodes removed, so use a hash of that layout as the join key.
    text_nodes = F.expr("sort_array(array_distinct(blocks.use.node))")
    layouts = outlines.select(text_nodes.alias("used")).distinct()
    noisy_by_layout = lookup_join(
        layouts.selectExpr("xxhash64(used) AS layout", "explode(used) AS node"),
        noisy_nodes,
        ["node"],
        "semi",
    )
    noisy_by_layout = store(
        noisy_by_layout.groupBy("layout").agg(F.collect_list("node").alias("noisy"))
    )
    annotated_pages = lookup_join(
        outlines.withColumn("layout", F.xxhash64(text_nodes)),
        noisy_by_layout,
        ["layout"],
    )
    content_texts = F.expr(
        "filter(blocks, block -> noisy IS NULL OR NOT array_contains(noisy, block.use.node)).text"
    )
    return annotated_pages.select(
        "page_id", "url", F.array_join(content_texts, "\n").alias("text")
    )
