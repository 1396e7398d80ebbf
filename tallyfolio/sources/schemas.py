"""Explicit schemas for the business tables. Schemas are never inferred from files."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

ID = "bigint"
COUNT = "bigint"
CODE = "int"
TEXT = "string"
DATE = "date"
TIME = "timestamp_ntz"
MONEY = "decimal(10,2)"
TOTAL = "decimal(20,2)"


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their SQL types, and primary key."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ("id",)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {data_type}" for column, data_type in self.columns.items()
        )

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select and cast this table's columns from ``df`` in schema order, followed by ``extra_exprs``."""
        casts = [
            f"CAST(`{column}` AS {data_type}) AS `{column}`"
            for column, data_type in self.columns.items()
        ]
        return df.selectExpr(*casts, *extra_exprs)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, built so the optimizer can eliminate joins against it."""
        nulls = [
            f"CAST(NULL AS {data_type}) AS `{column}`"
            for column, data_type in self.columns.items()
        ]
        return spark.sql(f"SELECT {', '.join(nulls)} WHERE false")


_AUDIT_COLUMNS = {"created": TIME, "modified": TIME}
_STAY_COLUMNS = {"checkin": TIME, "checkout": TIME}
_CLAIM_COLUMNS = {
    "record_locator": TEXT,
    "supplier_id": ID,
    "amount": MONEY,
    "currency": TEXT,
}
_ORDER_COLUMNS = {
    "record_locator": TEXT,
    "supplier_id": ID,
    "total_amount": MONEY,
    "total_amount_currency": TEXT,
    "total_cost": MONEY,
    "total_cost_currency": TEXT,
}

# Claim attributes reported by the hotel, shared by the claims table and the feed.
CLAIM_VERSION_COLUMNS = {**_CLAIM_COLUMNS, **_AUDIT_COLUMNS}

# Ledger columns that are populated or left null depending on the outcome.
SETTLEMENT_COLUMNS = {
    "payment_order_id": ID,
    "conciliated_amount": MONEY,
    "conciliated_amount_currency": TEXT,
    "adjustment_amount": MONEY,
    "adjustment_amount_currency": TEXT,
}

# Ledger columns in report order.
DECISION_COLUMNS = (
    "id",
    "hotel_statement_id",
    *SETTLEMENT_COLUMNS,
    "status_id",
    *_AUDIT_COLUMNS,
)

SUPPLIERS = Table(
    "hotel_supplier",
    {
        "id": ID,
        "legal_name": TEXT,
        "tax_payer_id": TEXT,
        "country": TEXT,
        "conciliation_criteria": TEXT,
        "conciliation_tolerance_perc": MONEY,
        "conciliation_tolerance_max": MONEY,
        "status": TEXT,
    },
)

# Current schema: claim status is stored only in the ledger.
CLAIMS = Table("hotel_statement", {"id": ID, **CLAIM_VERSION_COLUMNS})
ORDERS = Table(
    "payment_order", {"id": ID, **_ORDER_COLUMNS, **_STAY_COLUMNS, **_AUDIT_COLUMNS}
)
LEDGER = Table(
    "conciliation",
    {
        "id": ID,
        "hotel_statement_id": ID,
        **SETTLEMENT_COLUMNS,
        **_AUDIT_COLUMNS,
        "status_id": CODE,
    },
)
OUTCOME_NAMES = Table("conciliation_status", {"id": CODE, "name": TEXT})
FEED = Table(
    "claim_feed",
    {
        "message_id": ID,
        "hotel_statement_id": ID,
        **CLAIM_VERSION_COLUMNS,
        "received": TIME,
    },
    key=("message_id",),
)

# Legacy schema: claims are grouped into statements, and every table has a status column.
LEGACY_CLAIMS = Table(
    "legacy_hotel_statement",
    {
        "id": ID,
        **_CLAIM_COLUMNS,
        "statement_locator": TEXT,
        "status": TEXT,
        **_AUDIT_COLUMNS,
    },
)
LEGACY_ORDERS = Table(
    "legacy_payment_order",
    {"id": ID, **_ORDER_COLUMNS, "status": TEXT, **_STAY_COLUMNS, **_AUDIT_COLUMNS},
)
LEGACY_LEDGER = Table(
    "legacy_conciliation",
    {
        "id": ID,
        "hotel_statement_id": ID,
        "statement_locator": TEXT,
        **SETTLEMENT_COLUMNS,
        "status": TEXT,
        **_AUDIT_COLUMNS,
    },
)

# Maximum text column lengths in UTF-8 bytes. The limit for status varies by table and is set on each dump.
MAX_TEXT_BYTES = {
    "legal_name": 100,
    "tax_payer_id": 20,
    "country": 2,
    "conciliation_criteria": 10,
    "record_locator": 6,
    "statement_locator": 20,
    "currency": 3,
    "total_amount_currency": 3,
    "total_cost_currency": 3,
}


@dataclass(frozen=True)
class Dump:
    """A raw text dump of one table: a line number, followed by every column as an unvalidated string."""

    name: str
    target: Table
    status_bytes: int

    @property
    def lines(self) -> Table:
        return Table(
            self.name,
            {"line_no": ID, **dict.fromkeys(self.target.columns, TEXT)},
            key=("line_no",),
        )

    @property
    def widths(self) -> Mapping[str, int]:
        return {**MAX_TEXT_BYTES, "status": self.status_bytes}


SUPPLIER_DUMP = Dump("import_supplier", SUPPLIERS, status_bytes=10)
ORDER_DUMP = Dump("import_payment_order", LEGACY_ORDERS, status_bytes=20)
CLAIM_DUMP = Dump("import_hotel_statement", LEGACY_CLAIMS, status_bytes=200)
DUMPS = (SUPPLIER_DUMP, ORDER_DUMP, CLAIM_DUMP)

INPUT_TABLES = (
    SUPPLIERS,
    CLAIMS,
    ORDERS,
    LEDGER,
    FEED,
    LEGACY_CLAIMS,
    LEGACY_ORDERS,
    LEGACY_LEDGER,
    *(dump.lines for dump in DUMPS),
)
