"""Price expressions: column selection, exact totals, rounding and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftally.schema import BUY, RENT


def asking_price() -> Column:
    """Return price per square foot for sales or monthly rent for rentals. Expects a normalized ``property_purpose``."""
    purpose = F.col("property_purpose")
    return F.when(purpose == BUY, F.col("owner_price_per_sqft")).when(
        purpose == RENT, F.col("rent_montly_cost")
    )


def price_per_square_foot(price: Column) -> Column:
    """Convert an asking price to a price per square foot. Sale prices already use that unit."""
    return F.when(F.col("property_purpose") == BUY, price).otherwise(
        F.try_divide(price, F.col("square_feet"))
    )


def multiply_by_area(rate_col: str) -> Column:
    """Multiply a per-square-foot rate by the area, using bigint to avoid 32-bit overflow."""
    return F.col("square_feet").cast("bigint") * F.col(rate_col)


def percent_below(price: Column, fair_price: Column) -> Column:
    """Return the percentage by which ``price`` is below ``fair_price``; negative if it is above."""
    return F.try_divide(100 * (fair_price - price), fair_price)


def round_to_rupees(amount: Column) -> Column:
    """Round half to even to whole rupees, returning null on bigint overflow."""
    return F.rint(amount).try_cast("bigint")


def format_rupees(amount: Column | str) -> Column:
    """Format an amount as whole rupees, e.g. ``₹1,250,000``."""
    return F.concat(F.lit("₹"), F.format_number(amount, 0))


def format_rupees_sql(amount: str) -> str:
    """Return SQL that formats an amount as whole rupees, rounding half to even."""
    return f"'₹' || format_number({amount}, 0)"


def format_two_decimals(amount: Column) -> Column:
    """Format a double to two decimal places, rounding half up. NaN becomes null and zero is unsigned."""
    decimal_str = amount.try_cast("decimal(38,2)").cast("string")
    return F.when(
        amount.isNotNull() & ~F.isnan(amount),
        F.coalesce(decimal_str, F.format_string("%.2f", amount)),
    )
