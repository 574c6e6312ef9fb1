"""Rule-based customer reports and owner pricing advice.

These texts are the fallback when no language model is configured or it returns no response. Each rule maps a SQL
condition to a SQL expression for the sentence to include.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.money import format_rupees_sql
from rooftally.operators.cleaning import PEER_GROUP, select_normalized_or_unknown
from rooftally.operators.groups import lookup_join
from rooftally.operators.recommendations import compute_market_rates
from rooftally.schema import BUY, RENT
from rooftally.sources.folders import materialize

# A price this many percent below the peer median is more likely a typo than a bargain.
_SUSPICIOUS_DISCOUNT_PCT = 60
_NEW_YEARS, _OLD_YEARS = 5, 25
_HIGH_DEPOSIT_MONTHS = 6

_DETAIL_COLUMNS = (
    "property_id",
    *PEER_GROUP,
    "square_feet",
    "property_age",
    "rent_montly_cost",
    "deposit_cost",
    "gym",
    "swimming_pool",
    "furnishing",
    "security",
    "parking",
    "photos",
)

_REASON_RULES = {
    "bargain_pct >= 1": "format_string('Per square foot it asks %.0f%% less than similar homes nearby.', bargain_pct)",
    f"home.property_age BETWEEN 0 AND {_NEW_YEARS}": f"'The building is at most {_NEW_YEARS} years old.'",
    "home.furnishing = 'full'": "'It is fully furnished.'",
    "home.gym = 'yes'": "'It has a gym.'",
    "home.swimming_pool = 'yes'": "'It has a swimming pool.'",
}
_CONCERN_RULES = {
    "bargain_pct IS NULL": "'None of the first results states enough for its price to be compared.'",
    "bargain_pct <= -1": "format_string('Even this listing asks %.0f%% more than similar homes nearby.', -bargain_pct)",
    f"bargain_pct >= {_SUSPICIOUS_DISCOUNT_PCT}": "'The price is so low that it may be mistyped.'",
    f"home.property_age >= {_OLD_YEARS}": "'The building is ' || home.property_age || ' years old.'",
    "home.security = 'none'": "'It has no security.'",
    "home.parking = 'no parking'": "'It has no parking.'",
    "home.photos IN ('no', 'unknown')": "'The listing has no photos.'",
}
_EXCESS_PRICE_SQL = format_rupees_sql("(unit_price - peer_median) * home.square_feet")
_DEPOSIT_MONTHS_SQL = "try_divide(home.deposit_cost, home.rent_montly_cost)"
_NEGOTIATION_RULES = {
    "bargain_pct IS NULL": "'Ask for the price and the area in writing before making an offer.'",
    "bargain_pct <= -1": f"'Ask for ' || {_EXCESS_PRICE_SQL} || ' less, which would bring it down to the going rate.'",
    "bargain_pct > -1": "'The price is fair already, so ask for no more than 2% off.'",
    f"home.property_purpose = '{RENT}' AND {_DEPOSIT_MONTHS_SQL} > {_HIGH_DEPOSIT_MONTHS}": (
        f"'Ask for a lower deposit: it exceeds the rent of {_HIGH_DEPOSIT_MONTHS} months.'"
    ),
}
_CHECKLIST_RULES = {
    "true": "'Visit the home and measure its area.'",
    f"home.property_purpose = '{BUY}'": "'Have the title deed and any open dues checked.'",
    f"home.property_purpose = '{RENT}'": "'Read the terms on notice, rent increases and the return of the deposit.'",
}


def _section_sql(
    heading: str, rules: Mapping[str, str], fallback: str = "None."
) -> str:
    """Build SQL for a heading followed by the numbered sentences of the matching rules."""
    sentences = ", ".join(
        f"if({condition}, {sentence}, NULL)" for condition, sentence in rules.items()
    )
    numbered = f"transform(array_compact(array({sentences})), (sentence, place) -> (place + 1) || '. ' || sentence)"
    return rf"'{heading}:\n' || coalesce(nullif(array_join({numbered}, '\n'), ''), '{fallback}')"


def with_customer_report(recommendations: DataFrame, listings: DataFrame) -> DataFrame:
    """Add a report ``text`` column to listings recommended by peer comparison."""
    details = select_normalized_or_unknown(listings, "row_no", *_DETAIL_COLUMNS).select(
        "row_no", F.struct(*_DETAIL_COLUMNS).alias("home")
    )
    summary_sql = "format_string('Listing %s, %s in %s.', upper(home.property_id), home.house_type, home.locality)"
    sections = (
        rf"'Recommendation:\n' || {summary_sql}",
        _section_sql("Reasons", _REASON_RULES, "It meets your criteria."),
        _section_sql("Concerns", _CONCERN_RULES),
        _section_sql("Negotiation advice", _NEGOTIATION_RULES),
        _section_sql("Before you sign", _CHECKLIST_RULES),
    )
    text = F.expr(rf"concat_ws('\n\n', {', '.join(sections)})")
    return (
        materialize(recommendations)
        .join(details, "row_no")
        .withColumn("text", text)
        .drop("home")
    )


def with_owner_advice(estimates: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the peer group's ``going_rate``, in the estimate's unit, and an advice ``text`` to each estimate."""
    is_sale = f"property_purpose = '{BUY}'"
    area = "if(stated_area > 0, stated_area, NULL)"
    with_rates = lookup_join(estimates, compute_market_rates(listings), PEER_GROUP)
    with_rates = with_rates.withColumn(
        "going_rate", F.expr(f"rint(median * if({is_sale}, 1, {area}))")
    ).drop("median")

    unit = f"if({is_sale}, ' per square foot', ' a month')"
    price_diff = format_rupees_sql("abs(estimate - going_rate)")
    gain = format_rupees_sql(f"(estimate - going_rate) * if({is_sale}, {area}, 12)")
    rules = {
        "estimate <= 0": "'Your answers are too unusual for an estimate. Please check the area and the other numbers.'",
        "estimate > 0": f"'We estimate your property at ' || {format_rupees_sql('estimate')} || {unit} || '.'",
        "going_rate IS NOT NULL": f"'Similar homes nearby ask ' || {format_rupees_sql('going_rate')} || {unit} || '.'",
        "going_rate IS NULL AND estimate > 0": "'Nothing nearby compares with it, so start from this figure.'",
        "estimate > going_rate": f"'You can raise your price ' || {price_diff} || ' above theirs.'",
        f"estimate > going_rate AND {is_sale}": f"'That would gain you ' || {gain} || ' on the sale.'",
        f"estimate > going_rate AND NOT {is_sale}": f"'That would gain you ' || {gain} || ' a year.'",
        "estimate BETWEEN 1 AND going_rate": f"'Do not raise your price to theirs: expect ' || {price_diff} || ' less.'",
    }
    sentences = ", ".join(
        f"if({condition}, {sentence}, NULL)" for condition, sentence in rules.items()
    )
    return with_rates.withColumn("text", F.expr(f"concat_ws(' ', {sentences})"))
