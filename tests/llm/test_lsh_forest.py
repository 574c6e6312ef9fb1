"""Tests that the LSH forest similarity join finds the same links and clusters as a brute-force comparison."""

from collections import Counter
from random import Random

import pytest

from rooftally.llm import lsh_forest, queries
from rooftally.llm.lsh_forest import (
    ForestConfig,
    drop_near_duplicates,
    assign_similarity_classes,
)
from tests.llm.corpus import (
    documents,
    generate_prose,
    read_sample_column,
    sample_dir,
    generate_words,
)


def _brute_force_clusters(rows: list[tuple]) -> Counter:
    """Compute each row's ``doc_id``, ``class_id``, ``n_links`` and ``class_size`` from all-pairs Jaccard similarity."""
    word_lists = [(text or "").lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}
        for words in word_lists
    ]
    clusters = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for right_index, right in enumerate(shingle_sets):
        for left_index, left in enumerate(shingle_sets[:right_index]):
            if left and 4 * max(len(left), len(right)) <= 5 * min(
                len(left), len(right)
            ):
                if 9 * len(left & right) >= 4 * (len(left) + len(right)):
                    link_counts.update([left_index, right_index])
                    for member in (
                        merged := clusters[left_index] | clusters[right_index]
                    ):
                        clusters[member] = merged
    min_ids = [
        min(
            (rows[member][0] for member in cluster if rows[member][0] is not None),
            default=None,
        )
        for cluster in clusters
    ]
    return Counter(
        (row[0], min_ids[i], link_counts[i], len(clusters[i]))
        for i, row in enumerate(rows)
    )


def _make_edge_case_corpus() -> list[tuple]:
    rng = Random(1)
    base = generate_words(1, 150)
    chain = generate_words(2, 400)
    passage = generate_words(3, 70)
    variants = [
        [f"edit{i}" if rng.random() < 0.012 else word for word in base]
        for i in range(120)
    ]
    texts = [*variants, *(chain[start : start + 100] for start in range(0, 300, 8))]
    texts += [passage + generate_words(100 + i, 2 + i % 25) for i in range(60)]
    # Pairs exactly at the similarity threshold and just below it.
    texts += [
        generate_words(200 + i, 104)[:length]
        for i in range(30)
        for length in (104, 84 - i % 2)
    ]
    texts += [generate_words(4, 60_000), generate_words(4, 59_000)]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "two words more",
        *[generate_prose(5)] * 150,
    ]
    rows = list(enumerate([*map(" ".join, texts), *edge_cases]))
    return [*rows, rows[0], (None, generate_prose(5)), (None, generate_prose(6))]


def test_edge_case_corpus_matches_brute_force_with_small_pieces_and_blocks(spark):
    rows = _make_edge_case_corpus()
    config = ForestConfig(
        entries_per_piece=25, texts_per_block=20, shingles_per_block=50_000
    )
    actual_df = assign_similarity_classes(documents(spark, rows), config).select(
        "doc_id", "class_id", "n_links", "class_size"
    )
    assert Counter(map(tuple, actual_df.collect())) == _brute_force_clusters(rows)


def _make_near_duplicates(seed: int, count: int, edit_counts: range) -> list[str]:
    """Generate variants of a 200-word text with random substitutions drawn from a small shared set of words."""
    rng = Random(seed)
    base = generate_words(seed, 200)
    texts = []
    for i in range(count):
        substitutions = {
            pos: f"edit{rng.randrange(3)}"
            for pos in rng.sample(range(200), rng.choice(edit_counts))
        }
        texts.append(
            " ".join(
                [
                    *(substitutions.get(pos, word) for pos, word in enumerate(base)),
                    f"copy{i}",
                ]
            )
        )
    return texts


def test_neighbouring_dense_clusters_with_outliers_match_brute_force(spark):
    texts = [
        *_make_near_duplicates(1, 160, range(7)),
        *(
            f"{generate_prose(2, 40)} {text}"
            for text in _make_near_duplicates(1, 80, range(2))
        ),
    ]
    rows = list(
        enumerate([*texts, *texts[:30], *_make_near_duplicates(3, 60, range(3, 9))])
    )
    corpus_df = documents(spark, rows)
    config = ForestConfig(entries_per_piece=40, texts_per_block=20)
    actual_df = assign_similarity_classes(corpus_df, config).select(
        "doc_id", "class_id", "n_links", "class_size"
    )
    assert Counter(map(tuple, actual_df.collect())) == (
        expected := _brute_force_clusters(rows)
    )
    deduplicated = drop_near_duplicates(corpus_df, config).collect()
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {class_id for _, class_id, _, _ in expected}
    )


def test_close_duplicates_are_compared_with_outlier_but_not_each_other(
    spark, monkeypatch
):
    recorded_counts = []
    original_candidates = lsh_forest._candidates

    def spy_candidates(branches, config):
        candidates_df = original_candidates(branches, config)
        recorded_counts.append(
            (
                branches.selectExpr("sum(size(entries))").first()[0],
                candidates_df.count(),
            )
        )
        return candidates_df

    monkeypatch.setattr(lsh_forest, "_candidates", spy_candidates)
    texts = _make_near_duplicates(1, 3000, range(2))
    config = ForestConfig(entries_per_piece=50, texts_per_block=50)
    actual_df = assign_similarity_classes(
        documents(
            spark, enumerate([*texts, *_make_near_duplicates(1, 1, range(4, 5))])
        ),
        config,
    )
    *duplicates, outlier = actual_df.sort("doc_id").collect()
    assert {row.class_size for row in duplicates} == {3001}
    assert Counter(row.n_links for row in duplicates) == {
        3000: outlier.n_links,
        2999: 3000 - outlier.n_links,
    }
    [(n_entries, n_candidates)] = recorded_counts
    assert n_entries < 2 * config.trees * len(texts)
    assert n_candidates < 2 * len(texts)


def test_distant_duplicates_do_not_rematch_same_block_in_every_tree(spark, monkeypatch):
    match_dfs = []
    original_matches = lsh_forest._matches

    def spy_matches(*args):
        match_dfs.append(original_matches(*args))
        return match_dfs[-1]

    monkeypatch.setattr(lsh_forest, "_matches", spy_matches)
    rows = list(enumerate(_make_near_duplicates(1, 200, range(3, 5))))
    config = ForestConfig(entries_per_piece=40, texts_per_block=20)
    actual_df = assign_similarity_classes(documents(spark, rows), config).select(
        "doc_id", "class_id", "n_links", "class_size"
    )
    assert Counter(map(tuple, actual_df.collect())) == _brute_force_clusters(rows)
    matches = [row[:2] for match_df in match_dfs for row in match_df.collect()]
    assert 0 < len(matches) < 3 * len(set(matches))


def test_sample_documents_match_brute_force(spark):
    expected = _brute_force_clusters(
        list(read_sample_column("documents", "text").items())
    )
    assert sorted(
        queries.near_duplicate_classes(spark, sample_dir()).collect()
    ) == sorted(row[:3] for row in expected)


@pytest.mark.parametrize(
    ("differences", "depth"),
    [([2] * 1000, 8), ([2] * 900 + [30] * 99, 7), ([30], 6), ([], 6)],
)
def test_prefix_depth_decreases_only_as_observed_similarities_require(
    spark, differences, depth
):
    candidates_df = spark.createDataFrame(
        list(enumerate(differences)), "text_no long, difference long"
    )
    assert (
        lsh_forest.estimate_prefix_depth(
            candidates_df, ForestConfig(target_recall=0.999_93)
        )
        == depth
    )


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="recall"):
        assert ForestConfig(trees=2).root_depth


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    text = generate_prose(1, 200)
    rows = [
        (5, text),
        (3, f"{text} More."),
        (3, f"{text} More."),
        (None, text),
        (3, generate_prose(2)),
        (7, None),
        (8, None),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[1], *rows[4:]]
    )
