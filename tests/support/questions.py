"""A small glossary and synthetic questions, with reference SQL for their expected group names and values."""

import re
from itertools import product

_COUNT = {"statistic": "count_distinct", "measure": "row_no"}
_STATISTICS = {
    "average": "mean",
    "median": "median",
    "lowest": "min",
    "highest": "max",
    "total": "sum",
}
_MEANINGS = {
    "what, what's, is, the, of, in, are, there, that, have, but, listings, please": {},
    "how many, number of, total number of": _COUNT,
    "how many localities, number of localities": {
        "statistic": "count_distinct",
        "measure": "locality",
    },
    **{word: {"statistic": statistic} for word, statistic in _STATISTICS.items()},
    "rent": {"measure": "rent_montly_cost"},
    "fee": {"measure": "hoa_fees"},
    "number of bedrooms": {"measure": "bhk"},
    "view": {"measure": "view"},
    "colour": {"measure": "colour"},
    "in each city": {"group_by": "city"},
    "by number of bedrooms": {"group_by": "bhk"},
    "which city has the highest": {"group_by": "city", "keep": "highest"},
    "which city has the lowest": {"group_by": "city", "keep": "lowest"},
    "which city has the fewest": {**_COUNT, "group_by": "city", "keep": "lowest"},
    "where is the cheapest": {
        "statistic": "min",
        "measure": "owner_price_per_sqft",
        "group_by": "locality",
        "keep": "lowest",
    },
    "villa, villas": {"filter_column": "house_type", "choices": ["villa"]},
    "apartments": {"filter_column": "house_type", "choices": ["apartment"]},
    "émberu, st. mary's of the seven hills by the old lake": {
        "filter_column": "locality",
        "choices": ["émberu"],
    },
    "furnished": {
        "filter_column": "furnishing",
        "choices": ["full", "semi", "semi", None],
    },
    "semi-furnished": {"filter_column": "furnishing", "choices": ["semi"]},
    "have parking": {"filter_column": "parking", "choices": ["car", "bike"]},
    "# bhk": {"filter_column": "bhk", "comparison": "="},
    "rent for under #": {"filter_column": "rent_montly_cost", "comparison": "<"},
    "over # square feet": {"filter_column": "square_feet", "comparison": ">"},
    "at most # square feet": {"filter_column": "square_feet", "comparison": "<="},
    "have # or more balconies": {"filter_column": "balcony", "comparison": ">="},
}
GLOSSARY = [
    {"phrase": phrase, **meaning}
    for phrases, meaning in _MEANINGS.items()
    for phrase in phrases.split(", ")
]

_RENT_FILTER = "property_purpose = 'rent' AND rent_montly_cost > 0"


def _build_sql(
    agg_expr: str, where: str = "true", group_by: str = "", extremum: str = ""
) -> str:
    query = f"SELECT {group_by or 'NULL'}::VARCHAR, ({agg_expr})::DOUBLE AS value FROM tidy_listings WHERE {where}"
    return (
        query
        + (group_by and f" AND {group_by} NOTNULL GROUP BY 1")
        + (extremum and f" QUALIFY value = {extremum}(value) OVER ()")
    )


_METRICS = {
    f"{word} rent": (f"{statistic}(rent_montly_cost)", _RENT_FILTER)
    for word, statistic in _STATISTICS.items()
}
_METRICS |= {
    "number of listings": ("count(*)", "true"),
    "number of localities": ("count(DISTINCT locality)", "true"),
}
_QUESTION_TEMPLATES = {
    "What is the {}?": (),
    "What is the {} in each city?": ("city",),
    "Which city has the highest {}?": ("city", "max"),
    "Which city has the lowest {}?": ("city", "min"),
}
ANSWERABLE_QUESTIONS = {
    **{
        template.format(metric): _build_sql(
            *_METRICS[metric], *_QUESTION_TEMPLATES[template]
        )
        for template, metric in product(_QUESTION_TEMPLATES, _METRICS)
    },
    "What is the average number of bedrooms?": _build_sql("avg(bhk)"),
    "What is the total number of bedrooms?": _build_sql("sum(bhk)"),
    "How many localities are there?": _build_sql("count(DISTINCT locality)"),
    "Which city has the fewest villas?": _build_sql(
        "count(*)", "house_type = 'villa'", "city", "min"
    ),
    "Where is the cheapest villa?": _build_sql(
        "min(owner_price_per_sqft)",
        "house_type = 'villa' AND property_purpose = 'buy' AND owner_price_per_sqft > 0",
        "locality",
        "min",
    ),
    "How many apartments rent for under ₹20,000?": _build_sql(
        "count(*)",
        f"{_RENT_FILTER} AND house_type = 'apartment' AND rent_montly_cost < 20000",
    ),
    "How many listings have parking?": _build_sql("count(*)", "parking = 'car'"),
    " WHAT’S the\xa0median  fee\nof 2bhk furnished apartments": _build_sql(
        "median(hoa_fees)",
        "isfinite(hoa_fees) AND bhk = 2 AND furnishing IN ('full', 'semi') AND house_type = 'apartment'",
    ),
    "How many furnished, semi-furnished listings?": _build_sql(
        "count(*)", "furnishing = 'semi'"
    ),
    "How many listings over 700 square feet but at most 1,200 square feet have 2 or more balconies?": _build_sql(
        "count(*)", "square_feet BETWEEN 701 AND 1200 AND balcony >= 2"
    ),
    "How many are in St. Mary's of the Seven Hills by the Old Lake, by number of bedrooms?": _build_sql(
        "count(*)", "locality = 'émberu'", "bhk"
    ),
    "Please, " * 500
    + "how many villas?": _build_sql("count(*)", "house_type = 'villa'"),
    "How many 9 BHK villas are there?": "SELECT NULL, 0",
    "How many villas are apartments?": "SELECT NULL, 0",
    "What is the average rent of 9 BHK villas?": "SELECT NULL, NULL::DOUBLE",
}

_NO_MEASURE_MESSAGE = (
    "Please say what to work out, such as how many or the average rent."
)
REJECTED_QUESTIONS = {
    "How many villas are not in Nowhere?": "I do not know these words: not, nowhere.",
    "How many villas rent for under -5?": "I do not know these words: for, under, -, 5.",
    "How many 2.5 BHK villas?": "I do not know these words: 2.5, bhk.",
    "How many # BHK villas?": "I do not know these words: #, bhk.",
    "What is the average rent, fee?": "Please ask for one thing at a time.",
    "How many villas in each city by number of bedrooms?": "Please ask for one thing at a time.",
    "Which city has the highest rent?": "Please say whether you mean the average, median, lowest, highest or total.",
    "What is the average view?": "That can only be counted.",
    "What is the average colour?": "Listings do not state that.",
    **dict.fromkeys(
        ["Villas in Émberu", "What is the average?", "?", "", None], _NO_MEASURE_MESSAGE
    ),
}

_MEASURE_FILTERS = {
    "rent_montly_cost": _RENT_FILTER,
    "deposit_cost": "property_purpose = 'rent' AND deposit_cost > 0",
    "owner_price_per_sqft": "property_purpose = 'buy' AND owner_price_per_sqft > 0",
    "gov_price_per_sqft": "property_purpose = 'buy' AND gov_price_per_sqft > 0",
    "square_feet": "square_feet > 0",
    "property_age": "property_age >= 0",
    "hoa_fees": "isfinite(hoa_fees)",
}


def _find_shortest_segmentation(
    tokens: list[str], glossary: list[dict]
) -> list[tuple[dict, list[str]]] | None:
    terms = {term["phrase"].replace(".", ""): term for term in glossary}
    segmentations = {0: []}
    masked_tokens = ["#" if token.isdigit() else token for token in tokens]
    for end in range(1, len(tokens) + 1):
        starts = [
            start
            for start in segmentations
            if " ".join(masked_tokens[start:end]) in terms
        ]
        if starts:
            start = min(starts, key=lambda start: len(segmentations[start]))
            segmentations[end] = [
                *segmentations[start],
                (terms[" ".join(masked_tokens[start:end])], tokens[start:end]),
            ]
    return segmentations.get(len(tokens))


def translate(question: str | None, glossary: list[dict]) -> str | None:
    """Translate a question to SQL, or return None if it must be rejected. Applies only basic text normalization."""
    normalized = re.sub(
        "[?!.,₹]", " ", re.sub(r"(?<=\d),(?=\d)", "", (question or "").lower())
    )
    segments = _find_shortest_segmentation(normalized.split(), glossary) or []
    slots = [
        {term[slot] for term, _ in segments} - {None}
        for slot in ("statistic", "measure", "group_by", "keep")
    ]
    if not (slots[0] and slots[1]) or max(map(len, slots)) > 1:
        return None
    statistic, measure, group_by, extremum = (
        min(values, default="") for values in slots
    )

    conditions = [_MEASURE_FILTERS.get(measure, f"{measure} NOTNULL")]
    for term, tokens in segments:
        if term["choices"]:
            conditions.append(f"{term['filter_column']} IN {term['choices']}")
        if term["comparison"]:
            conditions.append(
                f"{term['filter_column']} {term['comparison']} {next(filter(str.isdigit, tokens))}"
            )
            conditions.append(_MEASURE_FILTERS.get(term["filter_column"], "true"))
    agg_expr = (
        f"count(DISTINCT {measure})"
        if statistic == "count_distinct"
        else f"{statistic}({measure})"
    )
    return _build_sql(
        agg_expr,
        " AND ".join(conditions),
        group_by,
        {"highest": "max", "lowest": "min", "": ""}[extremum],
    )
