"""A complete site dataset with many edge cases. All people, passwords and malformed records are synthetic.

The data is skewed: a third of the listings and a third of the searches share a hot key.
Every data type includes boundary values.
"""

import csv
import datetime
import io
import math
from collections.abc import Callable
from pathlib import Path
from random import Random

from rooftally.schema import (
    LISTING_FIELDS,
    NEARBY_COUNTS,
    REQUEST_FIELDS,
    ROLES,
    SUBMISSION_FIELDS,
)
from tests.support.made_up import append_rows, make_timestamp, sha256
from tests.support.questions import ANSWERABLE_QUESTIONS, GLOSSARY, REJECTED_QUESTIONS

_INT_MAX = 2**31 - 1
_CHOICES = {
    "city": ["velzhora", "tarnuvai"],
    "locality": [
        "zorvapet",
        "zorva\xa0pet",
        "émberu",
        'o\'vexa, "old"',
        "a=b|c",
        "கதிர்",
        "all",
    ],
    "property_purpose": ["buy", "rent"] * 8 + ["lease"],
    "house_type": ["apartment", "villa", "individual house"],
    "facing": ["north", "south"],
    "security": ["none", "cctv", "guards", "cctv, Guards", "cctv,,cctv "],
    "gym": ["yes", "no", "no", "true"],
    "convention_hall": ["yes", "no"],
    "parking": ["car", "no parking"],
    "water_supply": ["both", "borewell"],
    "furnishing": ["full", "semi", "unfurnished"],
    "flooring_type": ["tiles", "wood"],
    "roof_type": ["concrete"],
    "property_style": ["modern", "back\\slash"],
    "view": ["none", "sea view", "sea  view"],
    "it_hub_present": ["none", "yes", "qorvyx"],
    "swimming_pool": ["yes", "no"],
    "lot_shape": ["square", "irregular"],
    "sewer_system": ["public", "septic"],
    "owner_name": ["Rog Zhav", "Ñia Ü"],
    "owner_email": [f"owner{i}@mail.example" for i in (1, 1, 1, 2, 3, 4, 5)]
    + ["no at sign", "two@at@signs"],
    "owner_phone": ["000123"],
    "state": ["ilvoram"],
    "photos": ["yes", "no", "https://img.example/1.jpg " * 400],
}
_RANGES = {
    **dict.fromkeys(
        ("house_floor", "building_floor", "bathrooms", "balcony", *NEARBY_COUNTS),
        (0, 4),
    ),
    "bhk": (1, 3),
    "property_age": (4, 6),
    "gov_price_per_sqft": (3000, 9000),
    "deposit_cost": (0, 200_000),
    "pincode": (990_001, 990_003),
}
_HOT_KEY_VALUES = {
    "property_purpose": "rent",
    "locality": "Zorvapet",
    "house_type": "apartment",
    "bhk": 2,
    "property_age": 5,
}
_PASSWORDS = ["made-up-1", "made-up-2", "pässwörd", "", None]


class _RowGenerator(Random):
    def sometimes(self, default, *alternatives, chance=0.12):
        return self.choice(alternatives) if self.random() < chance else default

    def text(self, value: str) -> str | None:
        variants = (
            value.upper(),
            f" {value}\t",
            f"\x0b\x0c{value.title()}\r\n",
            f"\xa0{value}",
        )
        return self.sometimes(value, *variants, "", " \n", "Unknown", None, chance=0.2)

    def listing(self) -> dict:
        row = {
            name: self.text(self.choice(choices)) for name, choices in _CHOICES.items()
        }
        row |= {
            name: self.sometimes(self.randint(*bounds), None, 0, -1, 70)
            for name, bounds in _RANGES.items()
        }
        row |= self.sometimes({}, _HOT_KEY_VALUES, chance=1 / 3)
        area = self.randrange(500, 1500, 50)
        price_per_sqft = 4000 + 900 * (row["gym"] == "yes") + self.randrange(0, 600, 20)
        availability_date = datetime.date(2024, 10, 1) + datetime.timedelta(
            self.randrange(500)
        )
        return row | {
            "property_id": self.text(
                self.sometimes(
                    f"re{self.randrange(900)}", "prop-a00001", "prop-b00003f"
                )
            ),
            "address": self.text(f'{self.randrange(60)}, "Rear" Lane\r\nBlock\\'),
            "square_feet": self.sometimes(area, None, 0, -area, 160_000),
            "owner_price_per_sqft": self.sometimes(
                price_per_sqft,
                None,
                0,
                -5,
                1,
                10 * price_per_sqft,
                400 * price_per_sqft,
            ),
            "rent_montly_cost": self.sometimes(
                area * price_per_sqft // 200, None, 0, -5, 1, area * price_per_sqft
            ),
            "hoa_fees": self.sometimes(
                100.0 * self.randrange(9), None, math.nan, -0.0, 2.675, 1600.5, -3.0
            ),
            "availability_date": self.sometimes(
                availability_date,
                None,
                datetime.date(2024, 2, 29),
                datetime.date(2025, 4, 30),
            ),
        }

    def listings(self) -> list[dict]:
        rows = [self.listing() for _ in range(600)]
        rows += [
            row | self.choice([{}, {"property_id": "new"}, {"address": "moved"}])
            for row in self.sample(rows, 60)
        ]
        rows += [
            {},
            {},
            {
                "property_purpose": "lease",
                "bhk": _INT_MAX,
                "square_feet": _INT_MAX,
                "hoa_fees": math.inf,
            },
        ]
        row_numbers = [-7, 2**40, *self.sample(range(400_000), len(rows) - 2)]
        return [row | {"row_no": row_no} for row, row_no in zip(rows, row_numbers)]

    def events(
        self,
        count: int,
        id_column: str,
        time_column: str,
        make_payload: Callable[[], dict],
    ) -> list[dict]:
        """Generate out-of-order events with tied timestamps, repeated payloads under new IDs and duplicate deliveries."""
        payloads = [{}, *(make_payload() for _ in range(count))]
        payloads += self.choices(payloads, k=count // 5)
        timestamps = [
            make_timestamp(day + hour / 24)
            for day in (0, 1, 9, 30, 58, 89)
            for hour in (0, 23.999)
        ]
        event_ids = [-3, 2**50, *self.sample(range(5000), len(payloads) - 2)]
        rows = [
            payload | {id_column: event_id, time_column: self.choice(timestamps)}
            for payload, event_id in zip(payloads, event_ids)
        ]
        rows += self.choices(rows, k=count // 5)
        return self.sample(rows, len(rows))

    def submission(self, listing: dict) -> dict:
        form = {name: listing.get(name) for name in SUBMISSION_FIELDS}
        checkbox_fields = ("gym", "convention_hall", "swimming_pool", "it_hub_present")
        counts = {
            name: self.sometimes(str(form[name]), " 2\n", "two", "-1", "٣", "1" * 10)
            for name in NEARBY_COUNTS
        }
        return (
            form
            | counts
            | {
                name: self.choice([True, False, False, None])
                for name in checkbox_fields
            }
            | {
                "property_purpose": self.text(self.choice(["sale", "rent"])),
                "security": self.choice(
                    [
                        None,
                        [],
                        [None],
                        ["CCTV"],
                        [" Guards", None, "cctv", "CCTV"],
                        ["a, b", ""],
                    ]
                ),
                "sqft_cost": self.sometimes(
                    self.randrange(4000, 6000), None, 0, _INT_MAX
                ),
                "maint_fee": self.choice([2, 3, None]),
                "hoa_fees": self.choice([0, 500, None]),
                "pincode": self.sometimes("990001", "99001", " 990002 ", "", None),
            }
        )

    def restated(self, row_no: int) -> tuple[dict, dict]:
        """Return a listing and a submission that describe the same property."""
        common_fields = {"address": f"{row_no} Known Road", "square_feet": 800}
        listing = common_fields | {
            "row_no": row_no,
            "property_purpose": "BUY",
            "gym": "yes",
            "security": "cctv, gated",
        }
        return listing, common_fields | {
            "property_purpose": "Sale",
            "gym": True,
            "security": ["CCTV", "Gated"],
            "sqft_cost": 9,
        }

    def request(self) -> dict:
        listing = self.listing()
        date_text = self.sometimes(
            str(listing["availability_date"]),
            "2025-02-30",
            "2025-3-1",
            " 2025-02-28\t",
            "",
            None,
        )
        unseen_categories = self.sometimes(
            {}, {"locality": "nowhere"}, {"view": "moon"}
        )
        return (
            {name: listing[name] for name in REQUEST_FIELDS}
            | {"availability_date": date_text}
            | unseen_categories
        )

    def search(self, listing: dict) -> dict:
        criteria = {
            name: self.sometimes(listing.get(name), None, chance=0.3)
            for name in _HOT_KEY_VALUES
        }
        filter_columns = self.sample(list(LISTING_FIELDS), self.choice([0, 0, 1, 2, 5]))
        filters = [
            (self.text(name.replace("_", " ")), self.text(str(listing.get(name))))
            for name in filter_columns
        ]
        filters += self.sometimes(
            [],
            [("bhk", "02")],
            [("BHK", "3"), ("bhk", " ")],
            [("colour", "red")],
            [None],
        )
        return self.sometimes(
            criteria,
            _HOT_KEY_VALUES,
            _HOT_KEY_VALUES,
            criteria | {"bhk": 9},
            chance=0.5,
        ) | {
            "customer_email": self.text(f"customer{self.randrange(40)}@mail.example"),
            "other_filters": self.sometimes(filters, None),
        }

    def person(self) -> dict:
        email = f"owner{self.randrange(40)}@mail.example"
        return {
            "name": self.text(self.choice(["rog", "nia", 'a, "b"\nc', email])),
            "email": self.text(email),
        }

    def account(self, account_no: int) -> dict:
        password_hash = self.sometimes(
            sha256(self.choice(_PASSWORDS[:-1])), None, "ABC", sha256("x") + "\n"
        )
        return self.person() | {
            "account_no": account_no,
            "user_role": self.choice(ROLES),
            "password_hash": password_hash,
        }

    def signup(self) -> dict:
        password = self.choice(_PASSWORDS)
        return self.person() | {
            "password": password,
            "re_password": self.sometimes(password, *_PASSWORDS),
        }

    def login(self) -> dict:
        name = self.choice(list(self.person().values()))
        role = self.sometimes(self.choice(ROLES), "customer")
        return {
            "login_name": name,
            "user_role": role,
            "password": self.choice(_PASSWORDS),
        }

    def upload(self, file_id: int) -> list[dict]:
        columns = self.sample(list(LISTING_FIELDS), self.choice([43, 43, 30, 3]))
        header = [
            self.choice([name, f"{name.replace('_', ' ').title()} "])
            for name in columns
        ]
        extra_columns = self.choice(
            [[], ["Owner_Name", "BHK", "Total sqft Cost", "", 'Is "New"']]
        )
        records = [_format_csv_line(header + extra_columns)]
        for listing in (self.listing() for _ in range(self.choice([0, 12, 40]))):
            fields = [listing[name] for name in columns] + [
                "Made Up",
                " 3.0",
                2**40,
                "",
                "True",
            ][: len(extra_columns)]
            if self.random() < 0.3:
                edge_case_values = (
                    "8200.0",
                    "1.5",
                    "-007",
                    "+1",
                    "1e3",
                    "2147483648",
                    "2025-02-30",
                    "ten",
                    " ",
                )
                fields[self.randrange(len(fields))] = self.choice(edge_case_values)
            line = _format_csv_line(fields)
            records.append(
                self.sometimes(line, f"{line},more", f'{line},"open', f'x"{line}', "")
            )
        records[0] = {1: None, 2: '"broken,header'}.get(file_id, records[0])
        numbered_records = (
            (record_no, text)
            for record_no, text in enumerate(records)
            if text is not None
        )
        return [
            {"file_id": file_id, "record_no": record_no, "record_text": text}
            for record_no, text in numbered_records
        ]


def _format_csv_line(fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every raw table, keyed by table name."""
    generator = _RowGenerator(seed)
    listings = generator.listings()
    existing_listings, duplicate_submissions = zip(
        *(generator.restated(row_no) for row_no in range(500_000, 500_005))
    )
    rules = [
        {"field_name": name, "choices": _CHOICES[name][:2]}
        for name in ("locality", "security", "gym")
    ]
    rules += [
        {"field_name": name, "min_value": 1, "max_value": 700}
        for name in ("bhk", "hoa_fees", "colour", "city")
    ]
    rules += [
        {"field_name": "balcony", "min_value": 0},
        {"field_name": "view", "choices": [None, "none"]},
    ]
    questions = enumerate(
        [
            *ANSWERABLE_QUESTIONS,
            *REJECTED_QUESTIONS,
            *["How many localities are there?"] * 20,
        ]
    )
    return {
        "listings": [*listings, *existing_listings],
        "listing_csv": [
            record for file_id in range(1, 13) for record in generator.upload(file_id)
        ],
        "listing_submissions": generator.events(
            150,
            "submission_id",
            "submitted_at",
            lambda: generator.sometimes(
                generator.submission(generator.listing()), *duplicate_submissions
            ),
        ),
        "valuation_requests": generator.events(
            200, "request_id", "requested_at", generator.request
        ),
        "customer_searches": generator.events(
            400,
            "search_id",
            "searched_at",
            lambda: generator.search(generator.choice(listings)),
        ),
        "accounts": [
            *map(generator.account, generator.sample(range(999), 60)),
            {"account_no": -1, "user_role": "Guest"},
        ],
        "signups": generator.events(120, "signup_id", "signed_up_at", generator.signup),
        "login_attempts": generator.events(
            200, "attempt_id", "attempted_at", generator.login
        ),
        "form_fields": [*rules, {"field_name": "facing", "choices": []}],
        "listing_questions": [
            {"question_id": question_id, "question_text": text}
            for question_id, text in questions
        ]
        * 2,
        "question_terms": GLOSSARY,
    }


def write_edge_case_site(input_dir: Path) -> None:
    """Write each table as three files so that every job runs against multi-file input."""
    for table_name, rows in generate_edge_case_tables().items():
        for part in range(3):
            append_rows(input_dir, table_name, rows[part::3])
