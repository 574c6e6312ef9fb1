"""Build LLM prompts from listings and valuation requests. Prompts never include contact data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.money import format_rupees, format_two_decimals
from rooftally.functions.text import UNKNOWN
from rooftally.operators.cleaning import select_normalized
from rooftally.operators.search import CRITERIA_KEY, get_first_page_listings
from rooftally.schema import BUY, REQUEST_FIELDS

# Listing columns included in each context line, mapped to their labels in the prompt.
_LINE_COLUMNS = {
    "property_id": "id",
    "locality": "locality",
    "house_type": "type",
    "bhk": "bedrooms",
    "property_age": "age in years",
    "square_feet": "square feet",
    "furnishing": "furnishing",
    "owner_price_per_sqft": "price per square foot",
    "rent_montly_cost": "monthly rent",
}

_SEARCH_PROMPT_PREFIX = f"A customer's search found these listings ({' | '.join(_LINE_COLUMNS.values())}; in rupees):\n\n"
_SEARCH_PROMPT_SUFFIX = (
    "\n\nWhich is the best listing? Write a short report in plain text, without bullet signs: your recommendation, "
    "the reasons, any concerns, negotiation advice with a bargain amount or percentage, and what to check before "
    "signing."
)

# Labels the site uses to display an estimate.
_PRICE_LABEL = "Predicted Buy Price per Sqft: "
_RENT_LABEL = "Estimated Monthly Rent: "
_MARKET_RATE_LABEL = "In the same unit, similar homes nearby ask "

_OWNER_PROMPT_PREFIX = "An owner asked what this property is worth:\n\n"
_OWNER_PROMPT_SUFFIX = (
    "\n\nAdvise the owner in a friendly tone: should they raise the price, and by how much? Give figures in rupees "
    "and say what they would gain."
)


def build_search_contexts(listings: DataFrame, criteria: DataFrame) -> DataFrame:
    """Format each matched criteria set's first page as ``context``, one listing per line, with the count in ``listed``."""
    first_page = get_first_page_listings(listings, criteria).select(
        F.struct(*CRITERIA_KEY).alias("criteria"), "row_no"
    )
    enriched = first_page.join(
        select_normalized(listings, "row_no", *_LINE_COLUMNS), "row_no"
    )
    values_sql = ", ".join(
        f"coalesce(string({name}), '{UNKNOWN}')" for name in _LINE_COLUMNS
    )
    lines = enriched.selectExpr(
        "criteria.*", f"(row_no, concat_ws(' | ', {values_sql}) AS text) AS line"
    )
    pages = lines.groupBy(*CRITERIA_KEY).agg(
        F.sort_array(F.collect_list("line")).alias("lines")
    )
    return pages.select(
        *CRITERIA_KEY,
        F.size("lines").alias("listed"),
        F.array_join("lines.text", "\n").alias("context"),
    )


def recommendation_prompt() -> Column:
    """Build the recommendation prompt from a search's ``context``."""
    return F.concat(
        F.lit(_SEARCH_PROMPT_PREFIX), "context", F.lit(_SEARCH_PROMPT_SUFFIX)
    )


def format_request_details() -> Column:
    """Format a raw valuation request as one ``column: value`` line per non-null field."""
    lines = {name: F.expr(f"'{name}: ' || string({name})") for name in REQUEST_FIELDS}
    lines["hoa_fees"] = F.concat(
        F.lit("hoa_fees: "), format_two_decimals(F.col("hoa_fees"))
    )
    return F.concat_ws("\n", *lines.values())


def with_advice_prompt(estimates: DataFrame) -> DataFrame:
    """Add ``estimate_line`` and ``prompt`` to requests with ``details`` and ``estimate`` columns.

    If ``going_rate`` is also present, the prompt includes it as a benchmark for the estimate.
    """
    label = F.when(F.col("property_purpose") == BUY, _PRICE_LABEL).otherwise(
        _RENT_LABEL
    )
    rate_lines = (
        [F.concat(F.lit(_MARKET_RATE_LABEL), format_rupees("going_rate"))]
        if "going_rate" in estimates.columns
        else []
    )
    body = F.concat_ws("\n\n", "details", "estimate_line", *rate_lines)
    prompt = F.concat(F.lit(_OWNER_PROMPT_PREFIX), body, F.lit(_OWNER_PROMPT_SUFFIX))
    return estimates.withColumn(
        "estimate_line", F.concat(label, format_rupees("estimate"))
    ).withColumn("prompt", prompt)
