"""Schema definitions for the site's tables, and the column groups used by the jobs.

A schema is an ordered mapping from column name to Spark SQL type.
"""

from collections.abc import Mapping

# The 43 listing columns, in storage order.
LISTING_FIELDS = {
    "property_id": "string",
    "city": "string",
    "locality": "string",
    "property_purpose": "string",
    "house_type": "string",
    "bhk": "int",
    "house_floor": "int",
    "building_floor": "int",
    "property_age": "int",
    "facing": "string",
    "square_feet": "int",
    "rent_montly_cost": "int",
    "owner_price_per_sqft": "int",
    "gov_price_per_sqft": "int",
    "security": "string",
    "gym": "string",
    "convention_hall": "string",
    "parking": "string",
    "water_supply": "string",
    "bathrooms": "int",
    "balcony": "int",
    "availability_date": "date",
    "deposit_cost": "int",
    "furnishing": "string",
    "hoa_fees": "double",
    "flooring_type": "string",
    "roof_type": "string",
    "property_style": "string",
    "view": "string",
    "nearby_schools": "int",
    "nearby_hospitals": "int",
    "nearby_supermarkets": "int",
    "it_hub_present": "string",
    "swimming_pool": "string",
    "lot_shape": "string",
    "sewer_system": "string",
    "address": "string",
    "owner_name": "string",
    "owner_email": "string",
    "owner_phone": "string",
    "pincode": "int",
    "state": "string",
    "photos": "string",
}

LISTINGS_SCHEMA = {"row_no": "bigint", **LISTING_FIELDS}

CATEGORY_COLUMNS = (
    "city",
    "locality",
    "property_purpose",
    "house_type",
    "facing",
    "security",
    "gym",
    "convention_hall",
    "parking",
    "water_supply",
    "furnishing",
    "flooring_type",
    "roof_type",
    "property_style",
    "view",
    "it_hub_present",
    "swimming_pool",
    "lot_shape",
    "sewer_system",
)
NEARBY_COUNTS = ("nearby_schools", "nearby_hospitals", "nearby_supermarkets")
BUILDING_MEASURES = (
    "bhk",
    "house_floor",
    "building_floor",
    "property_age",
    "square_feet",
    "bathrooms",
    "balcony",
)
MEASURES = (*BUILDING_MEASURES, "hoa_fees", *NEARBY_COUNTS)
CONTACT_COLUMNS = ("address", "owner_name", "owner_email", "owner_phone")

BUY = "buy"
RENT = "rent"
PURPOSES = (BUY, RENT)
BUY_MONEY_COLUMNS = ("owner_price_per_sqft", "gov_price_per_sqft")
RENT_MONEY_COLUMNS = ("rent_montly_cost", "deposit_cost")

CUSTOMER_ROLE = "Customer"
OWNER_ROLE = "Admin Owner"
ROLES = (CUSTOMER_ROLE, OWNER_ROLE)

# Fields of the entry form that owners use to submit a property.
SUBMISSION_FIELDS = {
    "city": "string",
    "locality": "string",
    "property_purpose": "string",
    "house_type": "string",
    "bhk": "int",
    "house_floor": "int",
    "building_floor": "int",
    "property_age": "int",
    "facing": "string",
    "square_feet": "int",
    "sqft_cost": "int",
    "maint_fee": "int",
    "security": "array<string>",
    "gym": "boolean",
    "convention_hall": "boolean",
    "property_condition": "string",
    "parking": "string",
    "water_supply": "string",
    "bathrooms": "int",
    "balcony": "int",
    "availability_date": "date",
    "deposit_cost": "int",
    "furnishing": "string",
    "hoa_fees": "int",
    "flooring_type": "string",
    "roof_type": "string",
    "property_style": "string",
    "view": "string",
    "nearby_schools": "string",
    "nearby_hospitals": "string",
    "nearby_supermarkets": "string",
    "it_hub_present": "boolean",
    "swimming_pool": "boolean",
    "lot_shape": "string",
    "sewer_system": "string",
    "address": "string",
    "owner_name": "string",
    "owner_email": "string",
    "pincode": "string",
    "state": "string",
    "photos": "string",
}

# Fields of the valuation request form: a subset of the listing columns in the same order, with the date as free text.
_REQUEST_COLUMNS = {
    *CATEGORY_COLUMNS,
    *MEASURES,
    "availability_date",
    "deposit_cost",
    "photos",
}
REQUEST_FIELDS = {
    name: data_type
    for name, data_type in LISTING_FIELDS.items()
    if name in _REQUEST_COLUMNS
}
REQUEST_FIELDS["availability_date"] = "string"

TABLE_SCHEMAS = {
    "listings": LISTINGS_SCHEMA,
    "listing_csv": {"file_id": "bigint", "record_no": "int", "record_text": "string"},
    "listing_submissions": {
        "submission_id": "bigint",
        "submitted_at": "timestamp_ntz",
        **SUBMISSION_FIELDS,
    },
    "valuation_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        **REQUEST_FIELDS,
    },
    "customer_searches": {
        "search_id": "bigint",
        "searched_at": "timestamp_ntz",
        "customer_email": "string",
        "property_purpose": "string",
        "locality": "string",
        "house_type": "string",
        "bhk": "int",
        "property_age": "int",
        "other_filters": "array<struct<filter_key:string,filter_value:string>>",
    },
    "accounts": {
        "account_no": "bigint",
        "user_role": "string",
        "name": "string",
        "email": "string",
        "password_hash": "string",
    },
    "signups": {
        "signup_id": "bigint",
        "signed_up_at": "timestamp_ntz",
        "name": "string",
        "email": "string",
        "password": "string",
        "re_password": "string",
    },
    "login_attempts": {
        "attempt_id": "bigint",
        "attempted_at": "timestamp_ntz",
        "user_role": "string",
        "login_name": "string",
        "password": "string",
    },
    "form_fields": {
        "field_name": "string",
        "choices": "array<string>",
        "min_value": "int",
        "max_value": "int",
    },
    "listing_questions": {
        "question_id": "bigint",
        "asked_at": "timestamp_ntz",
        "question_text": "string",
    },
    "question_terms": {
        "phrase": "string",
        "statistic": "string",
        "measure": "string",
        "group_by": "string",
        "keep": "string",
        "filter_column": "string",
        "choices": "array<string>",
        "comparison": "string",
    },
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema to a DDL string that Spark's readers accept."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
