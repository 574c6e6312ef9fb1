"""A bitmap index to count and paginate matches for many equality filter lists without producing a row per match.

Listings are grouped into logical *partitions* (the ``shelf`` column) by purpose, house type and bedrooms, once under
their locality and once under a wildcard locality. Each partition is split into *blocks* of bounded size. A block has a
bitmap for each remaining *term* (column-value pair) used by any filter list. Each list is joined only to the blocks
matching its criteria, where its bitmaps are intersected 64 listings at a time to get a count and ten row numbers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.operators.filter_lists import list_id
from rooftally.operators.groups import lookup_join
from rooftally.operators.search import CRITERIA_KEY, PAGE_SIZE, join_cells_to_criteria
from rooftally.schema import LISTING_FIELDS
from rooftally.session import get_parallelism, run_concurrently
from rooftally.sources.folders import materialize

_PARTITION_COLUMNS = ("locality", "bhk", "property_purpose", "house_type")
_BLOCK_KEYS = ["shelf", "part"]
# The cardinality of property age is too high to partition by, so it is indexed as a term like other residual filters.
_ANY_AGE = "int(NULL) AS property_age"

_LISTINGS_PER_BLOCK = 32_768
_LISTINGS_PER_TASK = 200_000
_LIST_BATCH_SIZE = 4096

# Match count and first page for each filter list in a block. A term absent from the block has no bitmap, which makes
# the count null.
_PAGES_SQL = f"""transform(lists, own -> aggregate(
    slice(own.terms, 2, size(own.terms)),
    bitmaps[own.terms[0]],
    (met, term) -> zip_with(met, bitmaps[term], (so_far, bits) -> coalesce(so_far & bits, 0)),
    met -> (
        own.list_id AS list_id,
        aggregate(met, 0L, (matches, bits) -> matches + bit_count(bits)) AS match_count,
        aggregate(
            sequence(0, size(met) - 1),
            cast(array() AS array<bigint>),
            (page, word) -> if(size(page) < {PAGE_SIZE} AND met[word] != 0,
                concat(page, filter(row_nos[word], (row_no, bit) -> getbit(met[word], bit) = 1)), page),
            page -> slice(page, 1, {PAGE_SIZE})
        ) AS first_matches
    )
))"""


def _term_sql(name: str, value: str) -> str:
    """Return SQL that encodes a column-value pair as a compact string."""
    return f"concat(string(array_position(array({', '.join(map(repr, LISTING_FIELDS))}), {name})), ':', {value})"


def _split_filter_lists(filter_lists: DataFrame) -> DataFrame:
    """Split each distinct filter list into partition criteria and ``terms``. The empty term matches every listing."""
    criteria = (
        f"try_cast(map_from_entries(filters)['{name}'] AS {LISTING_FIELDS[name]}) AS {name}"
        for name in _PARTITION_COLUMNS
    )
    residual_filters = F.expr(
        f"filter(filters, own -> own.key NOT IN {_PARTITION_COLUMNS}) AS further"
    )
    terms = f"if(size(further) = 0, array(''), transform(further, own -> {_term_sql('own.key', 'own.value')})) AS terms"
    distinct_lists = (
        filter_lists.selectExpr("sort_array(filters) AS filters")
        .distinct()
        .select("filters", list_id(), residual_filters)
    )
    # Filter values are compared as strings, so bedroom counts such as "02" or "two" can never match.
    is_satisfiable = "forall(filters, own -> own.key != 'bhk' OR string(try_cast(own.value AS int)) <=> own.value)"
    return distinct_lists.filter(is_satisfiable).selectExpr(
        "list_id", *criteria, _ANY_AGE, terms, "further.key AS columns"
    )


def _add_wildcard_locality(listings: DataFrame) -> DataFrame:
    return listings.withColumn(
        "locality",
        F.expr("explode(nvl2(locality, array(locality, NULL), array(locality)))"),
    )


def _build_bitmaps(
    indexed: DataFrame, columns: Sequence[str], query_terms: DataFrame
) -> DataFrame:
    """Build each block's ``bitmaps`` for ``query_terms``. Common terms go first, as map lookups are linear scans."""
    terms_sql = ", ".join(
        ["''", *(_term_sql(repr(name), f"string({name})") for name in columns)]
    )
    postings = indexed.selectExpr(
        *_BLOCK_KEYS, "word", "bit", f"explode(array({terms_sql})) AS term"
    ).join(query_terms, "term", "semi")
    words = postings.groupBy(*_BLOCK_KEYS, "term", "word").agg(
        F.bit_or("bit").alias("bits")
    )
    sparse = words.groupBy(*_BLOCK_KEYS, "term").agg(
        F.expr("sort_array(collect_list((word, bits))) AS words")
    )
    gap_sql = "own.word - if(at = 0, 0, words[at - 1].word + 1)"
    bitmap_sql = f"flatten(transform(words, (own, at) -> concat(array_repeat(0L, {gap_sql}), array(own.bits))))"
    dense = sparse.selectExpr(
        *_BLOCK_KEYS,
        "-size(words) AS rarity",
        f"(term, {bitmap_sql} AS bitmap) AS entry",
    )
    sorted_entries_sql = "sort_array(collect_list((rarity, entry))).entry"
    return dense.groupBy(*_BLOCK_KEYS).agg(
        F.expr(f"map_from_entries({sorted_entries_sql}) AS bitmaps")
    )


def _build_index_blocks(
    listings: DataFrame, columns: Sequence[str], query_terms: DataFrame
) -> DataFrame:
    """Return one row per block, with its ``bitmaps`` and the ``row_nos`` covered by each 64-bit word."""
    position = (
        F.row_number().over(Window.partitionBy(*_BLOCK_KEYS).orderBy("row_no")) - 1
    )
    indexed = listings.withColumn("place", position).selectExpr(
        "*", "place >> 6 AS word", "1L << (place & 63) AS bit"
    )
    sorted_row_nos = F.sort_array(F.collect_list("row_no"))
    words = indexed.groupBy(*_BLOCK_KEYS, "word").agg(sorted_row_nos.alias("row_no"))
    row_nos = words.groupBy(*_BLOCK_KEYS).agg(sorted_row_nos.alias("row_nos"))
    return _build_bitmaps(indexed, columns, query_terms).join(
        row_nos.hint("merge"), _BLOCK_KEYS
    )


def _join_lists_to_blocks(filter_lists: DataFrame, partitions: DataFrame) -> DataFrame:
    """Join each filter list to every block that matches its partition criteria."""
    candidates = join_cells_to_criteria(
        partitions.selectExpr("*", "locality AS within"),
        filter_lists.select(*CRITERIA_KEY).distinct(),
    )
    joined = lookup_join(
        filter_lists,
        candidates.filter("locality <=> within").hint("merge"),
        CRITERIA_KEY,
        "inner",
    )
    return joined.selectExpr(
        "list_id", "terms", "shelf", "explode(sequence(0, parts - 1)) AS part"
    )


def match_filter_lists(
    listings: DataFrame,
    filter_lists: DataFrame,
    listings_per_block: int = _LISTINGS_PER_BLOCK,
) -> DataFrame:
    """Return ``list_id``, ``match_count`` and ``first_matches`` for each ``filters`` list with at least one match.

    Listings must already be normalized. Each list may reference a column at most once, with its value as a string.
    """
    spark, filter_lists = listings.sparkSession, materialize(
        _split_filter_lists(filter_lists)
    )
    columns = sorted(
        row.name
        for row in filter_lists.selectExpr("explode(columns) AS name")
        .distinct()
        .collect()
    )
    tables = [
        listings.select("row_no", *_PARTITION_COLUMNS, *columns),
        filter_lists.selectExpr("explode(terms) AS term").distinct(),
    ]
    listings, query_terms = run_concurrently(spark, materialize, tables)

    block_counts = (
        _add_wildcard_locality(listings)
        .groupBy(*_PARTITION_COLUMNS)
        .agg(F.ceil(F.count("*") / listings_per_block).alias("parts"))
    )
    partitions = materialize(
        block_counts.withColumn("shelf", F.monotonically_increasing_id())
    )
    bucketed = lookup_join(
        _add_wildcard_locality(listings), partitions, _PARTITION_COLUMNS
    ).withColumn("part", F.expr("pmod(xxhash64(row_no), parts)"))
    # Co-partition both sides of the join so that bitmaps are used in the task that builds them.
    num_tasks = max(get_parallelism(spark), 2 * listings.count() // _LISTINGS_PER_TASK)
    blocks = _build_index_blocks(
        bucketed.repartition(num_tasks, *_BLOCK_KEYS), columns, query_terms
    )
    list_block_pairs = _join_lists_to_blocks(
        filter_lists, partitions.selectExpr("*", _ANY_AGE)
    ).repartition(num_tasks, *_BLOCK_KEYS)

    batch_id = F.floor(
        F.row_number().over(Window.partitionBy(*_BLOCK_KEYS).orderBy("list_id"))
        / _LIST_BATCH_SIZE
    )
    grouped = list_block_pairs.withColumn("turn", batch_id).groupBy(
        *_BLOCK_KEYS, "turn"
    )
    batches = grouped.agg(F.expr("collect_list((list_id, terms)) AS lists"))
    pages = (
        batches.join(blocks.hint("merge"), _BLOCK_KEYS)
        .selectExpr(f"inline({_PAGES_SQL})")
        .filter("match_count > 0")
    )
    first_page = F.slice(
        F.sort_array(F.flatten(F.collect_list("first_matches"))), 1, PAGE_SIZE
    )
    return pages.groupBy("list_id").agg(
        F.sum("match_count").alias("match_count"), first_page.alias("first_matches")
    )
