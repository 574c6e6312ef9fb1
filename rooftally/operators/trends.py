"""Weekly asking price trends for newly submitted properties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.text import UNKNOWN
from rooftally.operators.groups import compute_medians, deduplicate_events
from rooftally.operators.submissions import (
    conform,
    compute_property_keys,
    find_unlisted_forms,
    with_dedup_keys,
)
from rooftally.schema import BUY
from rooftally.sources.folders import materialize

# The lookback window of each weekly median, as offsets in weeks.
_LOOKBACK_WEEKS = {
    "median_price": range(1),
    "four_week_median": range(4),
    "earlier_median": range(4, 8),
}


def filter_new_sales(submissions: DataFrame, listings: DataFrame) -> DataFrame:
    """Return priced for-sale submissions, excluding duplicates of existing listings or earlier submissions."""
    sales = conform(deduplicate_events(submissions, "submission_id")).filter(
        f"property_purpose = '{BUY}' AND sqft_cost > 0"
    )
    keys = ("submission_id", "submitted_at", "property_key", "form_key")
    keyed = materialize(with_dedup_keys(sales).select(*keys, "locality", "sqft_cost"))
    added_ids = find_unlisted_forms(keyed, compute_property_keys(listings)).selectExpr(
        "added_submission_id AS submission_id"
    )
    return keyed.join(added_ids, "submission_id", "left_semi")


def compute_weekly_prices(sales: DataFrame) -> DataFrame:
    """Compute the weekly, trailing four-week and prior four-week median ``sqft_cost`` per locality.

    Prices are pre-aggregated to weekly counts, and each count is exploded into the nine windows it belongs to.
    Weeks with no for-sale submissions are omitted.
    """
    week = F.expr("trunc(date(submitted_at), 'week') AS week")
    counts = materialize(
        sales.fillna(UNKNOWN, "locality").groupBy("locality", week, "sqft_cost").count()
    )
    offsets_sql = ", ".join(
        f"('{name}' AS figure, {offset} AS back)"
        for name, offsets in _LOOKBACK_WEEKS.items()
        for offset in offsets
    )
    windowed_counts = counts.selectExpr(
        "*", f"inline(array({offsets_sql}))"
    ).selectExpr("*", "date_add(week, 7 * back) AS week_start")
    medians = compute_medians(
        windowed_counts, ["locality", "week_start", "figure"], "sqft_cost", "count"
    )
    metrics = medians.groupBy("locality", "week_start").agg(
        F.expr(
            "max(value_count) FILTER (WHERE figure = 'median_price') AS submission_count"
        ),
        *(
            F.expr(f"max(median) FILTER (WHERE figure = '{name}') AS {name}")
            for name in _LOOKBACK_WEEKS
        ),
    )
    change_pct_sql = (
        "100 * (four_week_median - earlier_median) / earlier_median AS change_pct"
    )
    return metrics.filter("submission_count > 0").selectExpr("*", change_pct_sql)
