"""Jaccard self-join on word shingles with a MinHash LSH forest (Bawa, Condie and Ganesan, WWW 2005).

1. Deduplicate identical texts and compute a MinHash signature for each, which defines one path per tree.
2. Store the trees as sorted branches (LSH buckets), after pruning single-text branches, which are the majority.
3. Generate candidates from texts that share a full path. Then shorten the matched prefix until the recall estimated
   from the similarities observed so far reaches the target.
4. Verify candidates on their full shingle sets, and group linked texts into classes (connected components).

Text pairs are never materialised as rows. Similar texts are grouped into bounded blocks, each text is routed only to
blocks that contain its candidates, and each task compares two blocks and returns one row per text. Large branches are
likewise split into pieces and matched pairwise, so no size cap is needed.

When many texts collide in the same branches, each is first compared with the group's centre. This proves the links
among the closest texts (see :mod:`rooftally.llm.cores`), so that core is only matched against texts outside it.
Such a group also gets a dedicated branch, so its texts are paired once rather than in every tree.
"""

import math
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.llm.cores import find_cores
from rooftally.llm.frames import (
    broadcast_if_small,
    semi_join_documents,
    hash_partition_id,
    store,
    text_hash,
    sanitize_text,
    without,
)
from rooftally.llm.kernels.shingles import compute_minhash_signatures, verify_block_pair
from rooftally.llm.kernels.tries import find_candidates
from rooftally.operators.components import find_connected_components
from rooftally.operators.groups import top_n_per_group, lookup_join

_LABEL_BYTES = 2


@dataclass(frozen=True)
class ForestConfig:
    """Similarity criteria and LSH forest parameters. The last three fields only control task size."""

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.999_999
    trees: int = 32
    depth: int = 8
    seed: int = 0
    entries_per_piece: int = 1024
    texts_per_block: int = 512
    shingles_per_block: int = 500_000

    def recall(self, similarity: float, depth: int) -> float:
        """Return the probability that two texts share a prefix of length ``depth`` in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    @property
    def root_depth(self) -> int:
        """The minimum prefix length to search, at which even pairs exactly at the threshold reach the target recall."""
        for depth in range(self.depth, 0, -1):
            if self.recall(self.threshold, depth) >= self.target_recall:
                return depth
        raise ValueError(
            f"{self.trees} trees can't reach a recall of {self.target_recall} at {self.threshold}."
        )

    @property
    def labels(self) -> int:
        """The number of hash values in a MinHash signature."""
        return self.trees * self.depth

    @property
    def max_difference(self) -> int:
        """The sketch Hamming distance cutoff, which true matches exceed far less often than the target recall allows."""
        mismatch_prob = (1 - self.threshold) / 2
        tail_prob = 0.0
        for bits in range(self.labels, 0, -1) if mismatch_prob else ():
            log_comb = math.log(math.comb(self.labels, bits))
            tail_prob += math.exp(
                log_comb
                + bits * math.log(mismatch_prob)
                + (self.labels - bits) * math.log1p(-mismatch_prob)
            )
            if tail_prob > (1 - self.target_recall) / 100:
                return bits
        return 0

    def prefix(self, depth: int) -> Column:
        """Return the first ``depth`` labels of the ``signature`` path for the row's ``tree``."""
        return F.expr(
            f"substr(signature, tree * {self.depth * _LABEL_BYTES} + 1, {depth * _LABEL_BYTES})"
        )


def _digest() -> Column:
    return F.unhex(F.md5(sanitize_text())).alias("digest")


def _compute_signatures(documents: DataFrame, forest: ForestConfig) -> DataFrame:
    minhash_args = forest.shingle_words, forest.labels, forest.seed

    @F.arrow_udf("size long, signature binary, sketch binary")
    def minhash_udf(texts: pa.Array) -> pa.Array:
        return compute_minhash_signatures(texts, *minhash_args)

    signatures = documents.select(
        "doc_id", text_hash(), _digest(), minhash_udf(sanitize_text()).alias("signed")
    )
    return store(signatures.select("doc_id", "text_hash", "digest", "signed.*"))


def _deduplicate_texts(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct non-blank text, with an id, its number of ``copies`` and its ``first`` document."""
    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    ).alias("first")
    signature_aggs = [
        F.any_value(name).alias(name) for name in ("size", "signature", "sketch")
    ]
    texts = (
        signatures.filter("size > 0")
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), first_doc, *signature_aggs)
    )
    return store(texts.withColumn("text_no", F.monotonically_increasing_id()))


def _filter_colliding_texts(texts: DataFrame, forest: ForestConfig) -> DataFrame:
    """Keep texts with an LSH collision, adding their shared ``branches`` and the minimum text id in those as ``anchor``."""
    bucketed = texts.selectExpr(
        "text_no", "signature", f"explode(sequence(0, {forest.trees - 1})) AS tree"
    )
    bucketed = bucketed.select(
        "text_no",
        "tree",
        F.xxhash64("tree", forest.prefix(forest.root_depth)).alias("root"),
    )
    bucket_stats = bucketed.groupBy("root").agg(
        F.count("*").alias("crowd"), F.min("text_no").alias("anchor")
    )
    collisions = lookup_join(
        bucketed,
        broadcast_if_small(store(bucket_stats.filter("crowd > 1"))),
        ["root"],
        "inner",
    )
    branches = F.collect_list(F.struct("tree", "root", "crowd")).alias("branches")
    return store(
        collisions.groupBy("text_no")
        .agg(F.min("anchor").alias("anchor"), branches)
        .join(texts, "text_no")
    )


def _join_text(documents: DataFrame, df: DataFrame) -> DataFrame:
    """Join the document ``text`` onto ``df`` by ``digest``. ``df`` should already be materialised."""
    digests = broadcast_if_small(df.select("digest"))
    texts = documents.select(_digest(), sanitize_text().alias("text")).join(
        digests, "digest", "left_semi"
    )
    return lookup_join(
        df, top_n_per_group(texts, ["digest"], ["digest"], 1), ["digest"], "inner"
    )


def _find_anchor_cores(
    documents: DataFrame, texts: DataFrame, forest: ForestConfig, all_linked: bool
) -> DataFrame:
    """Find the cores of ``anchor`` groups that have more texts than fit in one block."""
    large_anchors = (
        texts.groupBy("anchor").count().filter(F.col("count") > forest.texts_per_block)
    )
    members = store(
        lookup_join(
            texts.select("text_no", "digest", "anchor", "copies"),
            large_anchors,
            ["anchor"],
            "left_semi",
        )
    )
    return find_cores(
        store(_join_text(documents, members)),
        forest.shingle_words,
        forest.threshold,
        all_linked,
    )


def _cluster_anchors(texts: DataFrame, forest: ForestConfig) -> DataFrame:
    """Assign each large ``anchor`` group a cluster id (``circle``) and ``circle_size``, merging groups that share a core.

    Cluster ids are negative to distinguish them from text ids.
    """
    anchor_stats = texts.groupBy("anchor").agg(
        F.count("*").alias("texts"), F.min("core").alias("core")
    )
    clusters = anchor_stats.filter(F.col("texts") > forest.texts_per_block).selectExpr(
        "*", "~coalesce(core, anchor) AS circle"
    )
    return clusters.select(
        "anchor",
        "circle",
        F.sum("texts").over(Window.partitionBy("circle")).alias("circle_size"),
    )


def _assign_blocks(
    texts: DataFrame, cores: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Add each text's ``core`` and ``circle``, if any, and hash it to a ``block`` within its anchor and core."""
    with_cores = texts.join(
        broadcast_if_small(cores.select("text_no", "core")), "text_no", "left"
    )
    load = F.greatest(
        F.count("*") / forest.texts_per_block, F.sum("size") / forest.shingles_per_block
    )
    with_counts = lookup_join(
        with_cores,
        with_cores.groupBy("anchor", "core").agg(F.ceil(load).alias("blocks")),
        ["anchor", "core"],
    )
    with_clusters = lookup_join(
        with_counts,
        broadcast_if_small(store(_cluster_anchors(with_cores, forest))),
        ["anchor"],
    )
    return store(
        with_clusters.withColumn(
            "block",
            F.xxhash64("anchor", "core", hash_partition_id(F.col("blocks"), "digest")),
        )
    )


def _split_branches(texts: DataFrame, forest: ForestConfig) -> DataFrame:
    """Assign each branch ``entry`` to a ``piece``, to be paired with all pieces numbered below ``partners``.

    A ``party`` is a group whose entries are not compared with each other: a cluster in a tree branch, or a core in a
    cluster's dedicated branch. The largest party fills the last pieces of a branch, which are paired only with the
    other entries' pieces. A block never spans pieces, so a text matches it at most once per branch.
    """
    with_cluster_branch = F.expr(
        "array_append(branches, (int(NULL) AS tree, xxhash64(circle) AS root, circle_size AS crowd))"
    )
    branches = F.when(F.isnull("circle"), F.col("branches")).otherwise(
        with_cluster_branch
    )
    exploded = texts.select("*", F.inline(branches)).withColumn(
        "party", F.expr("nvl2(tree, circle, core)")
    )
    path = F.coalesce(
        forest.prefix(forest.depth), F.lit(bytes(forest.depth * _LABEL_BYTES))
    ).alias("path")
    entry = F.struct(path, "text_no", "block", "core", "party", "size", "sketch")
    entries = exploded.select("root", "crowd", "block", "party", entry.alias("entry"))
    party_sizes = entries.filter("party IS NOT NULL").groupBy("root", "party").count()
    largest = store(
        party_sizes.groupBy("root").agg(
            F.max(F.struct("count", "party")).alias("largest")
        )
    )

    largest_size = F.coalesce("largest.count", F.lit(0))
    in_largest = F.expr("party = largest.party")
    other_pieces, largest_pieces = (
        F.ceil(size / forest.entries_per_piece).cast("int")
        for size in (F.col("crowd") - largest_size, largest_size)
    )
    piece = (
        F.when(in_largest, other_pieces + hash_partition_id(largest_pieces, "block"))
        .otherwise(hash_partition_id(other_pieces, "block"))
        .alias("piece")
    )
    num_partners = (
        F.when(in_largest, other_pieces)
        .otherwise(other_pieces + largest_pieces)
        .alias("partners")
    )
    return lookup_join(entries, broadcast_if_small(largest), ["root"]).select(
        "root", "entry", piece, num_partners
    )


def _build_sorted_branches(texts: DataFrame, forest: ForestConfig) -> DataFrame:
    """Build the forest. Each row holds the sorted ``entries`` of a branch, or of one or two pieces of a large branch."""
    entries = _split_branches(texts, forest).withColumn(
        "entry", F.col("entry").withField("piece", F.col("piece"))
    )
    paired = entries.filter("partners > 0").withColumn(
        "other", F.expr("explode(sequence(0, partners - 1))")
    )
    pair_key = F.least("piece", "other").alias("low"), F.greatest(
        "piece", "other"
    ).alias("high")
    branches = paired.groupBy("root", *pair_key).agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )
    return store(branches.selectExpr("entries", "low != high AS two_pieces"))


def estimate_prefix_depth(candidates: DataFrame, forest: ForestConfig) -> int:
    """Estimate the longest prefix that reaches the target recall, using each text's least similar candidate so far."""
    max_differences = candidates.groupBy("text_no").agg(
        F.max("difference").alias("difference")
    )
    histogram = [
        (1 - 2 * bits / forest.labels, count)
        for bits, count in max_differences.groupBy("difference").count().collect()
    ]
    # Add a pseudocount at the threshold for unobserved links, so finding few candidates doesn't end the search early.
    histogram = [
        (max(similarity, forest.threshold), count)
        for similarity, count in [*histogram, (0, 1)]
    ]
    total = sum(count for _, count in histogram)
    for depth in range(forest.depth, forest.root_depth, -1):
        if (
            sum(
                count * forest.recall(similarity, depth)
                for similarity, count in histogram
            )
            / total
            >= forest.target_recall
        ):
            return depth
    return forest.root_depth


def _matches(branches: DataFrame, forest: ForestConfig, depths: range) -> DataFrame:
    match_args = depths, forest.threshold, forest.max_difference
    schema = "text_no long, other_block long, difference long"
    return store(
        branches.mapInArrow(
            lambda batches: (find_candidates(batch, *match_args) for batch in batches),
            schema,
        )
    )


def _candidates(branches: DataFrame, forest: ForestConfig) -> DataFrame:
    """Pair each text with every ``other_block`` that holds a candidate. Each pass searches only new prefix depths."""
    passes = []
    searched_depth = forest.depth + 1
    target_depth = forest.depth
    while target_depth < searched_depth:
        passes.append(_matches(branches, forest, range(target_depth, searched_depth)))
        candidates = reduce(lambda acc, df: acc.union(df), passes)
        searched_depth = target_depth
        if searched_depth > forest.root_depth:
            target_depth = estimate_prefix_depth(candidates, forest)
    return candidates.select("text_no", "other_block").distinct()


def _verify_candidates(
    documents: DataFrame, texts: DataFrame, candidates: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Group candidate texts by block pair and verify their similarity within each group."""
    with_blocks = store(
        lookup_join(
            candidates,
            texts.select("text_no", "digest", "block", "copies"),
            ["text_no"],
        )
    )
    pair_key = F.least("block", "other_block").alias("low"), F.greatest(
        "block", "other_block"
    ).alias("high")
    verify_args = forest.shingle_words, forest.threshold
    block_pairs = (
        _join_text(documents, with_blocks)
        .select(*pair_key, "text_no", "block", "copies", "text")
        .groupBy("low", "high")
    )
    schema = "text_no long, lowest long, linked_texts long, linked_rows long"
    return store(
        block_pairs.applyInArrow(
            lambda table: verify_block_pair(table, *verify_args), schema
        )
    )


def _assign_text_classes(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return link counts, class representative (``leader``) and class size for each text with a duplicate or link."""
    edges = links.filter("lowest < text_no").selectExpr(
        "text_no AS child", "lowest AS parent"
    )
    components = find_connected_components(edges).withColumnRenamed("child", "text_no")
    link_counts = links.groupBy("text_no").agg(
        *(F.sum(name).alias(name) for name in ("linked_texts", "linked_rows"))
    )
    duplicates = texts.join(link_counts, "text_no", "left").filter(
        "copies > 1 OR linked_texts > 0"
    )
    members = store(
        duplicates.join(components, "text_no", "left").selectExpr(
            "digest",
            "copies",
            "first",
            "coalesce(parent, text_no) AS component",
            "copies - 1 + coalesce(linked_rows, 0) AS n_links",
            "linked_texts",
        )
    )
    classes = members.groupBy("component").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("class_size")
    )
    return store(lookup_join(members, classes, ["component"]))


def _assign_row_classes(
    documents: DataFrame, forest: ForestConfig, count_links: bool
) -> DataFrame:
    signatures = _compute_signatures(documents, forest)
    texts = _deduplicate_texts(signatures)
    colliding_texts = _filter_colliding_texts(texts, forest)
    cores = _find_anchor_cores(
        documents, colliding_texts, forest, all_linked=count_links
    )
    blocked = _assign_blocks(colliding_texts, cores, forest)
    verified_links = _verify_candidates(
        documents,
        blocked,
        _candidates(_build_sorted_branches(blocked, forest), forest),
        forest,
    )
    core_links = cores.selectExpr(
        "text_no",
        "core AS lowest",
        "other_texts AS linked_texts",
        "other_rows AS linked_rows",
    )
    classes = _assign_text_classes(texts, verified_links.unionByName(core_links))
    result = lookup_join(
        signatures.select("doc_id", "text_hash", "digest"), classes, ["digest"]
    ).selectExpr(
        "doc_id",
        "coalesce(leader.doc_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(linked_texts, 0) AS n_linked_texts",
        "coalesce(class_size, 1) AS class_size",
        "leader IS NULL OR (leader.doc_id <=> doc_id AND leader.text_hash = text_hash) AS leads",
        "text_hash",
    )
    return result if count_links else result.drop("n_links", "n_linked_texts")


def assign_similarity_classes(
    documents: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Assign each row of ``doc_id`` and ``text`` to a similarity class: a connected component of linked rows.

    Two rows are linked if the Jaccard similarity of their word shingle sets is at least the threshold. Texts are
    lowercased and split on whitespace; a text shorter than the shingle size forms a single shingle.

    - ``class_id``, ``class_size``: the minimum ``doc_id`` and the row count of the class
    - ``n_links``: the number of other rows linked to this row, including exact duplicates
    - ``n_linked_texts``: the number of distinct texts among those rows, excluding this row's text
    - ``leads``: whether this document is the class representative; ``text_hash`` joins back to the source row

    Null or blank texts have no shingles and no links. Duplicate rows count as exact duplicates, and null ids sort
    last. Texts are never truncated.
    """
    return _assign_row_classes(documents, forest, count_links=True)


def drop_near_duplicates(
    documents: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Keep one full row, with the minimum ``doc_id``, per class from :func:`assign_similarity_classes`."""
    duplicates = store(
        _assign_row_classes(documents, forest, count_links=False).filter(
            "class_size > 1"
        )
    )
    # A representative may itself have duplicate rows. Nest the caller's columns in a struct to avoid name collisions.
    representatives = semi_join_documents(documents, duplicates.filter("leads")).select(
        "doc_id", text_hash(), F.struct("*").alias("row")
    )
    deduplicated = top_n_per_group(
        representatives, ["doc_id", "text_hash"], ["text_hash"], 1
    ).select("row.*")
    return without(documents, duplicates).union(deduplicated)
