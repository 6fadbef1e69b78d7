"""Small input tables sampled from pools of edge-case values, constrained only by input contracts.

All names, phone numbers, tax IDs and malformed strings here are synthetic test data.
"""

import random
import re
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

from tablewright.plans.mart.operational import STACKED_INPUTS

NAN, INF = float("nan"), float("inf")
MAX_BIGINT = 2**63 - 1

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
NAMES = [
    "Ada",
    "ada",
    " Ada",
    "Bo, Jr.",
    'Cy "C"',
    "D\\e\\",
    "E\nf",
    "～",
    "\U0001f600",
    "",
]
SHORT_DATES = ["1/2/03", "01/02/03", "12/31/68", "1/1/69", "2/29/00"]
SHORT_DATES += ["2/29/01", "13/1/20", "", None]
AMOUNTS = ["0", "12.5", "12.50", "-3.0001", "1.23456", "999999999999999.9999"]
AMOUNTS += ["$5", "1e3", "4\n", None]
COUNTRIES = ["UPT", "UPT", "upt", "Osk", "Vel", "Wen", "～", "\U0001f600", "", None]
PRICES = [Decimal("0.99"), Decimal("-4.99"), Decimal("99999999.99"), Decimal("0.00")]
IDS = [-2, 0, 1, 2, 3, 9, 10, 11, 12, 20, 21, 100, 2**53 + 1, MAX_BIGINT]
SALE_TIMES = [
    datetime(1999, 12, 31, 23, 59, 59),
    datetime(2000, 1, 1),
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 31),
    datetime(2024, 7, 1),
    datetime(2025, 12, 31, 23, 59, 59, 999999),
    datetime(2026, 1, 1),
]


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def row(self, **pools: Sequence) -> dict:
        return {name: self.random.choice(pool) for name, pool in pools.items()}

    def keyed(self, key: str, ids: Sequence, **pools: Sequence) -> list[dict]:
        return [{key: value, **self.row(**pools)} for value in ids]

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.random.choices(rows, k=len(rows) // 5)
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def lists(self, elements: Sequence) -> list:
        samples = [
            self.random.choices([*elements, None], k=size) for size in [1, 2, 3] * 20
        ]
        return [None, [], *samples]

    def visit_rows(self) -> list[dict]:
        rows = self.keyed(
            "visit_id",
            [*range(-3, 300), MAX_BIGINT],
            restaurant=[*NAMES, "R" * 256, None],
            server_emp_id=["0", "7", "8", "9", "", None],
            server_name=["N/A", "n/a", "Unknown", "Lee, Kim", "Poe, Max", "", None],
            start_date_hired=[*SHORT_DATES, "0000-00-00"],
            end_date_hired=["9999-99-99", "5/6/21"],
            hourly_rate=["15.5", "15.50", "NA"],
            server_birth_date=SHORT_DATES,
            server_tin=["000-00-0000", "\U0001f600" * 20, "0" * 21],
            visit_date=[
                *SHORT_DATES[:7],
                "2024-02-29",
                "1500-06-01",
                "2023-02-29",
                "2024-1-5",
            ],
            visit_time=["0:00", "07:05", "23:59", "24:00", "7:5", "7:60", None],
            meal_type=["Lunch", "lunch", "Late"] * 3 + ["M" * 51, ""],
            party_size=[
                "1",
                "4",
                "99",
                "099",
                "-2",
                " 3",
                "2.0",
                "1234567890",
                "٣",
                None,
            ],
            genders=["m", "f" * 100, "a\r\nb", "c\rd", '"', '""', "\\", "#", " ", None],
            wait_time=["0", "-0", "-5", "12", "+1", None],
            customer_name=[*NAMES, "Unknown", None],
            customer_phone=["555-0100", "5" * 21, "", None],
            customer_email=["a@example.com", "NA", None],
            loyalty_member=["TRUE", "true", "tRuE", "FALSE", "true\n", "", None],
            food_bill=AMOUNTS,
            tip_amount=AMOUNTS,
            discount_applied=AMOUNTS,
            payment_method=["Cash", "Card"] * 5 + [None],
            ordered_alcohol=["yes", "YES", "no", "yeſ", " yes"] * 2 + [""],
            alcohol_bill=AMOUNTS,
        )
        rows[0].update(server_name="Never, Hired", server_emp_id=None)
        return self.redelivered(rows)

    def visit_requests(self) -> list[dict]:
        def with_rare_nulls(*values: object) -> list:
            return [*values * (24 // len(values)), None]

        rows = self.keyed(
            "request_id",
            range(300),
            call_kind=["by_key", "by_name"] * 10 + ["other"],
            requested_at=[datetime(2025, 1, 1), datetime(2025, 1, 2)],
            restaurant_key=with_rare_nulls(1, 2, 3, 10, 11),
            customer_key=with_rare_nulls(1, 2, 3, 4, 0),
            server_key=with_rare_nulls(1, 2, 3, 4, MAX_BIGINT),
            restaurant_name=with_rare_nulls(*NAMES, "New", "Newer"),
            customer_name=[*NAMES[:3], "Unknown", "Newcomer", "", None],
            customer_phone=["555-0100", "", None],
            customer_email=["a@example.com", None],
            loyalty_member=[True, False, None],
            server_name=["N/A", "Unknown", "Lee, Kim", "Hire, New", "", None],
            server_emp_id=with_rare_nulls("0", "7", "70", "71", "72", ""),
            visit_date=with_rare_nulls(date(2025, 3, 1)),
            meal_type_key=with_rare_nulls(1, 2, 3, 4, 5),
            payment_method_key=with_rare_nulls(1, 2),
            party_size=with_rare_nulls(2, 99, -1),
            wait_time=with_rare_nulls(0, 1, 2, 3, 4, -1),
            food_bill=with_rare_nulls(*PRICES),
            alcohol_bill=[*PRICES, None],
            tip_amount=with_rare_nulls(*PRICES),
            discount_applied=with_rare_nulls(*PRICES),
            ordered_alcohol=with_rare_nulls(True, False),
        )
        return self.redelivered(rows)

    def sales_systems(self) -> dict[str, list[dict]]:
        text, ids = [*NAMES, None], [*IDS, 404, None]
        person_pools = {
            "first_name": NAMES,
            "last_name": NAMES,
            "email": text,
            "address": text,
        }
        location_pools = {
            "city": text,
            "postal_code": ["", "1234567890A"],
            "country": COUNTRIES,
        }
        surnames = ["Wilde", "WILDE", "wil", " Wil", "WİL", "Wi", None]
        actors = [
            self.row(actor_id=[1, 2, None], first_name=["Al", None], last_name=surnames)
            for _ in range(20)
        ]
        sale_ids = [-MAX_BIGINT - 1, *range(-1, 300), MAX_BIGINT]
        return {
            "film_customers": self.keyed(
                "customer_id",
                IDS,
                active=[0, 1, 2, None],
                create_date=[*SALE_TIMES[:2], None],
                address_id=[1, 2, 10],
                **person_pools,
                **location_pools,
            ),
            "films": self.keyed(
                "film_id",
                IDS,
                title=[
                    "VELVET KESTREL OF ORMUNE",
                    "VELVET KESTREL OF ORMUNE ",
                    "T" * 256,
                ],
                release_year=[2006, None],
                language_name=text,
                rental_rate=[*PRICES, None],
                length_minutes=[90, None],
                rating=["PG", "pg", "", None],
                categories=self.lists(["Drama", "～", "\U0001f600", ""]),
                actors=self.lists(actors),
            ),
            "film_payments": self.keyed(
                "payment_id",
                sale_ids,
                customer_id=ids,
                rental_id=[1, 2, 3, None],
                film_id=ids,
                amount=PRICES,
                payment_date=SALE_TIMES,
            ),
            "music_customers": self.keyed(
                "customer_id", IDS, state_name=text, **person_pools, **location_pools
            ),
            "music_tracks": self.keyed(
                "track_id",
                IDS[2:],
                track_name=NAMES,
                genre=text,
                artist=text,
                media_type=text,
                unit_price=[*PRICES, None],
                milliseconds=[1000, None],
            ),
            "music_invoice_lines": self.keyed(
                "invoice_line_id",
                sale_ids,
                invoice_id=IDS,
                customer_id=ids,
                invoice_date=SALE_TIMES,
                billing_country=[*COUNTRIES, "Nowhere"],
                track_id=ids,
                unit_price=PRICES,
                quantity=[1, 1, 2, 0, -1, 2**31 - 1],
            ),
        }

    def order_line_changes(self) -> list[dict]:
        row_images = [
            self.row(
                order_id=[*IDS[:6], None],
                employee_id=[*IDS, None],
                product_id=[*IDS[:6], None],
                quantity=[1, 3, -2, 2**31 - 1, None],
                price=[*PRICES, None],
            )
            for _ in range(25)
        ]
        rows = self.keyed(
            "change_id",
            [*range(-5, 300), MAX_BIGINT],
            op=["snapshot", "insert", "update", "update", "delete", "upsert"],
            line_id=range(40),
            changed_at=SALE_TIMES,
            old_row=[*row_images, {"employee_id": 404}, None],
            new_row=[*row_images, {}, None],
        )
        return self.redelivered(rows)

    def intake_files(self) -> list[dict]:
        date_strings = [
            "011224",
            "021224",
            "311299",
            "010100",
            "290200",
            "311268",
            "010169",
        ] * 3
        date_strings += ["290201", "0112", "01122٤", "011224\n", ""]
        name_parts = {
            "customer": [
                "Acme",
                "acme",
                "_x",
                "a b%20+",
                "～",
                "\U0001f600",
                "a/b",
                "A.B",
                "",
            ],
            "first_day": date_strings,
            "last_day": date_strings,
            "extension": ["xml", "csv"] * 4 + ["json", "XML", "xml.", "gz"],
        }
        file_names = {".".join(self.row(**name_parts).values()) for _ in range(250)} | {
            "",
            "README",
        }
        return self.keyed(
            "file_name",
            sorted(file_names),
            arrived_at=[datetime(2024, 8, 31, 23, 59, 59), datetime(2024, 9, 1)],
            size_bytes=[0, 3],
            content=[b"", b"abc", b"abd", b"\xff\x00\xfe\n"],
        )

    def patients(self) -> list[dict]:
        flag_values = [0, 1] * 12 + [9, None]
        flag_cols = [
            "sex",
            "fruits",
            "veggies",
            "smoker",
            "phys_activity",
            "high_chol",
            "high_bp",
        ]
        return self.keyed(
            "record_id",
            range(400),
            age=[0, 18, 35, 54, 67, 120, 121, -3, None],
            bmi=[
                5.0,
                22.5,
                26.0,
                26.1,
                31.0,
                44.4,
                150.0,
                700.0,
                -0.5,
                NAN,
                INF,
                -INF,
                None,
            ],
            diabetes=[0, 0, 1, 9, None],
            **dict.fromkeys(flag_cols, flag_values),
        )

    def course_modules(self) -> list[dict]:
        keys = [
            {"subject": subject, "module_number": number}
            for subject in ["DB", "db", "～", "\U0001f600", ""]
            for number in [-1, 2, 10, 11, 100, 101]
        ]
        unmatched_keys = [
            {"subject": "DB", "module_number": 404},
            {"subject": "DB"},
            {},
        ] * 8
        authors = [
            self.row(
                aid=["a", "A", "b", "c", "", None],
                author_name=[*NAMES, None],
                per_diem_rate=[500, 900, 900, -(2**31), None],
                exp_id=[1, 2, 3, 3, 4, None],
            )
            for _ in range(40)
        ]
        array_pools = {
            "prerequisites": self.lists(keys + unmatched_keys),
            "authors": self.lists([*authors, {}]),
        }
        rows = [{**key, **self.row(title=NAMES, **array_pools)} for key in keys]
        rows[0]["prerequisites"] = [keys[0]]
        return [*rows, {"subject": "Alone", "module_number": 1, "title": ""}]

    def order_book(self) -> dict[str, list[dict]]:
        ids = [*IDS[:-2], 404, None]
        names = [*NAMES[:3], None]
        nations = [3, 24, 7, 99, None]
        numbers = [1.0, 2.5, 1.005, -3.0, 0.0, 9999999999.99, 1e10, NAN, INF, None]
        order_dates = [datetime(2000, 12, 31, 23, 59), datetime(2001, 1, 1), None]
        line_items = [
            self.row(
                l_orderkey=ids[:-1],
                l_partkey=ids,
                l_suppkey=ids,
                l_linenumber=[*range(20), None],
                l_quantity=[*numbers, 0.996, 2.0],
                l_returnflag=["R", "R", "r", None],
                l_linestatus=["F", "O", None],
                l_shipdate=order_dates,
            )
            for _ in range(200)
        ]
        return {
            "nation": [
                {"n_nationkey": key, "n_name": f"NATION_{key}"} for key in range(25)
            ],
            "customer": self.keyed("c_custkey", IDS, c_name=names, c_nationkey=nations),
            "supplier": self.keyed("s_suppkey", IDS, s_name=names, s_nationkey=nations),
            "part": self.keyed(
                "p_partkey",
                IDS,
                p_name=["red hat", "RED", " red", None],
                p_retailprice=numbers,
            ),
            "orders": self.keyed(
                "o_orderkey",
                IDS,
                o_custkey=ids,
                o_orderdate=order_dates,
                o_orderpriority=names,
            ),
            "lineitem": self.redelivered(line_items),
            "events": self.keyed("event_id", range(50), value=[*numbers, 11.0, 11.5]),
        }

    def parent_feeds(self) -> dict[str, list[dict]]:
        def generate_feed(**pools: Sequence) -> list[dict]:
            ops = ["snapshot", "snapshot", "insert", "update", "update", "delete"]
            rows = self.keyed(
                "change_id", range(-5, 45), op=ops, changed_at=SALE_TIMES, **pools
            )
            return self.redelivered(rows)

        return {
            "product_price_changes": generate_feed(
                product_id=IDS[1:], price=[*PRICES, None]
            ),
            "order_header_changes": generate_feed(
                order_id=IDS[1:], employee_id=[*IDS[-5:], None]
            ),
        }

    def system(self, table_schemas: Mapping[str, str]) -> list[dict]:
        pools_by_type = {
            "bigint": [*IDS[-6:], 404, None],
            "int": [0, 1, None],
            "string": [*NAMES, None],
            "decimal(10,2)": [*PRICES, None],
            "timestamp_ntz": [*SALE_TIMES, None],
        }
        rows = []
        for table, ddl in table_schemas.items():
            column_types = dict(column.split() for column in re.split(r",\s", ddl))
            column_pools = {
                name: pools_by_type[data_type]
                for name, data_type in column_types.items()
            }
            rows += self.keyed(
                "row_id",
                IDS,
                source_table=[table] * 9 + [table.upper()],
                **column_pools,
            )
        return rows


def generate_edge_case_tables(seed: int) -> Mapping[str, list[dict]]:
    """Generate rows for every input table. The output is deterministic for a given seed."""
    generator = _TableGenerator(seed)
    return {
        "visit_rows": generator.visit_rows(),
        "visit_requests": generator.visit_requests(),
        "order_line_changes": generator.order_line_changes(),
        "intake_files": generator.intake_files(),
        "patients": generator.patients(),
        "course_modules": generator.course_modules(),
        **generator.sales_systems(),
        **generator.order_book(),
        **generator.parent_feeds(),
        **{
            name: generator.system(table_schemas)
            for name, table_schemas in STACKED_INPUTS.items()
        },
    }
