"""Compare properties with their peer group and find comparable listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.operators.cleaning import (
    PEER_GROUP,
    select_normalized,
    select_normalized_or_unknown,
    filter_priced_listings,
)
from rooftally.operators.groups import (
    top_n_per_group,
    lookup_join,
    magnitude_bucket,
    deduplicate_events,
    with_running_totals,
)
from rooftally.sources.folders import materialize

_COMPARABLE_GROUP = (*PEER_GROUP, "bhk")
_AREA_KEY = ("square_feet", *_COMPARABLE_GROUP)


def compare_with_peers(listings: DataFrame) -> DataFrame:
    """Compute each priced listing's area and price relative to its peer group's means, and its price percent rank.

    Ranks are computed once per distinct price and joined back, which avoids sorting a whole peer group.
    """
    offers = filter_priced_listings(select_normalized_or_unknown(listings)).select(
        "row_no", *PEER_GROUP, "price", "square_feet"
    )
    price_counts = materialize(
        offers.groupBy(*PEER_GROUP, "price").agg(
            F.expr("count(*) AS times"), F.expr("sum(double(square_feet)) AS area")
        )
    )
    means = price_counts.groupBy(*PEER_GROUP).agg(
        F.expr("sum(area) / sum(times) AS mean_area"),
        F.expr("sum(double(price) * times) / sum(times) AS mean_price"),
    )
    ranked = with_running_totals(
        price_counts, PEER_GROUP, ["price"], magnitude_bucket("price"), weight="times"
    )
    peer_stats = materialize(
        lookup_join(ranked, means, PEER_GROUP).drop("times", "area")
    )
    return lookup_join(offers, peer_stats, ["price", *PEER_GROUP]).selectExpr(
        "row_no",
        "total AS peer_count",
        "square_feet / mean_area AS area_ratio",
        "price / mean_price AS price_ratio",
        "before / greatest(total - 1, 1) AS price_percent_rank",
    )


def find_nearest_by_area(requests: DataFrame, listings: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` comparable priced listings nearest in area to each request, breaking ties by row number.

    Only the first ``k`` listings per area are candidates, and only from the ``k`` nearest areas on either side.
    Indexing each group's distinct areas turns the nearest-neighbor search into an equi-join with a fixed fan-out.
    """
    offers = (
        filter_priced_listings(select_normalized(listings))
        .select("row_no", "price", *_AREA_KEY)
        .dropna()
    )
    valid_requests = (
        select_normalized(requests, "request_id", *_AREA_KEY)
        .filter("square_feet > 0")
        .dropna()
    )

    combined = top_n_per_group(offers, _AREA_KEY, ["row_no"], k).unionByName(
        valid_requests, allowMissingColumns=True
    )
    areas = combined.groupBy(*_AREA_KEY).agg(
        F.expr(
            "collect_list(nvl2(row_no, struct(row_no, price, square_feet), NULL)) AS offers"
        ),
        F.expr("int(count(row_no) > 0) AS is_offered"),
        F.expr("count(request_id) > 0 AS is_asked"),
    )
    bucket = magnitude_bucket("square_feet", resolution=16)
    indexed = with_running_totals(
        materialize(areas),
        _COMPARABLE_GROUP,
        ["square_feet"],
        bucket,
        weight="is_offered",
    )

    offers_by_area = indexed.filter("is_offered = 1").selectExpr(
        *_COMPARABLE_GROUP, "before AS area_no", "offers"
    )
    probes = indexed.filter("is_asked").selectExpr(
        *_AREA_KEY, f"explode(sequence(before - {k}, before + {k} - 1)) AS area_no"
    )
    distances_sql = "transform(offers, offer -> (abs(offer.square_feet - square_feet) AS area_gap, offer.row_no, offer.price))"
    nearest = (
        lookup_join(probes, offers_by_area, ["area_no", *_COMPARABLE_GROUP], "inner")
        .groupBy(*_AREA_KEY)
        .agg(
            F.expr(
                f"slice(sort_array(flatten(collect_list({distances_sql}))), 1, {k}) AS nearest"
            )
        )
    )
    matches = lookup_join(
        deduplicate_events(valid_requests, "request_id"), nearest, _AREA_KEY, "inner"
    )
    return matches.selectExpr(
        "request_id", "posexplode(nearest) AS (place, offer)"
    ).selectExpr(
        "request_id",
        "place + 1 AS comparable_no",
        "offer.row_no",
        "offer.area_gap",
        "offer.price",
    )
