"""Schema of the normalized visit database: five dimensions, visits, billing and quarantine."""

from collections.abc import Mapping
from dataclasses import dataclass

from tablewright.operators.normal_forms import Dependency
from tablewright.sources.inputs import SCHEMAS
from tablewright.sources.table_spec import TableSpec

UNKNOWN = "Unknown"
UNKNOWN_KEY = 1


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension referenced by visits.

    Members are extracted from source rows where ``identifier`` is not null, and visits join to
    them on ``name``. Unmatched visits reference the unknown member (``placeholder``), if defined.
    """

    table: TableSpec
    name: str
    identifier: str
    placeholder: Mapping[str, object] | None = None

    @property
    def key(self) -> str:
        """The surrogate key column."""
        return self.table.key[0]

    @property
    def attributes(self) -> list[str]:
        """All columns except the surrogate key."""
        return [column for column in self.table.schema.names if column != self.key]

    @property
    def details(self) -> list[str]:
        """All columns except the surrogate key and the name column."""
        return [column for column in self.attributes if column != self.name]

    @property
    def dependency(self) -> Dependency:
        """The functional dependency expected in the source: identifier -> other attributes."""
        dependents = tuple(
            column for column in self.attributes if column != self.identifier
        )
        return Dependency((self.identifier,), dependents)


def _lookup_dimension(name: str) -> Dimension:
    columns = f"{name}_key bigint NOT NULL, {name} string NOT NULL"
    return Dimension(
        TableSpec(name, columns, key=[f"{name}_key"]), name=name, identifier=name
    )


RESTAURANT = _lookup_dimension("restaurant")
MEAL_TYPE = _lookup_dimension("meal_type")
PAYMENT_METHOD = _lookup_dimension("payment_method")

CUSTOMER = Dimension(
    TableSpec(
        "customer",
        """customer_key bigint NOT NULL, customer_name string, customer_phone string,
        customer_email string, loyalty_member boolean""",
        key=["customer_key"],
        defaults={
            "customer_phone": None,
            "customer_email": None,
            "loyalty_member": False,
        },
    ),
    name="customer_name",
    identifier="customer_name",
    placeholder={"customer_name": UNKNOWN, "loyalty_member": False},
)

SERVER = Dimension(
    TableSpec(
        "server",
        """server_key bigint NOT NULL, server_emp_id string NOT NULL, server_name string,
        server_birth_date date, server_tin string, start_date_hired date, end_date_hired date,
        hourly_rate decimal(19,4)""",
        key=["server_key"],
        defaults=dict.fromkeys(
            (
                "server_birth_date",
                "server_tin",
                "start_date_hired",
                "end_date_hired",
                "hourly_rate",
            )
        ),
    ),
    name="server_name",
    identifier="server_emp_id",
    placeholder={"server_emp_id": "0", "server_name": UNKNOWN},
)

LOOKUPS = (RESTAURANT, MEAL_TYPE, PAYMENT_METHOD)
DIMENSIONS = (*LOOKUPS, CUSTOMER, SERVER)

VISIT = TableSpec(
    "visit",
    """visit_key bigint NOT NULL, visit_id bigint, restaurant_key bigint NOT NULL,
    customer_key bigint NOT NULL, server_key bigint NOT NULL, meal_type_key bigint NOT NULL,
    visit_date date NOT NULL, visit_time string, party_size int NOT NULL, genders string,
    wait_time int NOT NULL""",
    key=["visit_key"],
    foreign_keys=[
        ([dim.key], dim.table.name) for dim in (RESTAURANT, CUSTOMER, SERVER, MEAL_TYPE)
    ],
    defaults=dict.fromkeys(("visit_id", "visit_time", "genders")),
)

# Every visit has exactly one bill, whose billing_key equals its visit_key.
BILLING = TableSpec(
    "billing",
    """billing_key bigint NOT NULL, visit_key bigint NOT NULL, payment_method_key bigint NOT NULL,
    food_bill decimal(19,4) NOT NULL, tip_amount decimal(19,4) NOT NULL,
    discount_applied decimal(19,4) NOT NULL, ordered_alcohol boolean NOT NULL""",
    key=["billing_key"],
    foreign_keys=[(["visit_key"], "visit"), (["payment_method_key"], "payment_method")],
)

ALCOHOL_BILLING = TableSpec(
    "alcohol_billing",
    "billing_key bigint NOT NULL, alcohol_bill decimal(19,4) NOT NULL",
    key=["billing_key"],
    foreign_keys=[(["billing_key"], "billing")],
)

NORMALIZED_TABLES = (
    *[dim.table for dim in DIMENSIONS],
    VISIT,
    BILLING,
    ALCOHOL_BILLING,
)

REJECTED_VISIT = TableSpec(
    "rejected_visit", SCHEMAS["visit_rows"] + ", reason string NOT NULL"
)

REJECTED_REQUEST = TableSpec(
    "rejected_request",
    SCHEMAS["visit_requests"] + ", status string NOT NULL",
    key=["request_id"],
)

STORED_REQUEST = TableSpec(
    "stored_request",
    """request_id bigint NOT NULL, visit_key bigint NOT NULL, new_restaurant boolean NOT NULL,
    new_customer boolean NOT NULL, new_server boolean NOT NULL""",
    key=["request_id"],
    foreign_keys=[(["visit_key"], "visit")],
    defaults={"new_restaurant": False, "new_customer": False, "new_server": False},
)
