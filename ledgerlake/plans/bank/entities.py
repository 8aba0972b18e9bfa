"""Keys, normalization, derived columns and quality rules for the four bank entities."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import (
    email_domain,
    null_as_false,
    lower_trimmed,
    upper_or_unknown,
    upper_trimmed,
)
from ledgerlake.functions.times import (
    age_in_years,
    days_until,
    parse_timestamp,
    utc_month,
)
from ledgerlake.operators.rules import DROP, Rule


@dataclass(frozen=True)
class Entity:
    """The definition of one bank entity.

    `standard_forms` maps text columns to their normalizers. `derive` then adds derived columns,
    which depend on the reporting date only if `ages` is set. `dated_by` is their source date
    column, `amount` is the monetary column summed for control totals, and `critical` lists the
    columns required by joins and aggregations.
    """

    name: str
    key: str
    standard_forms: Mapping[str, Callable[[str], Column]]
    rules: Sequence[Rule]
    derive: Callable[[DataFrame, date], DataFrame] | None = None
    ages: bool = False
    dated_by: str | None = None
    amount: str | None = None
    critical: Sequence[str] = ()

    @property
    def dataset(self) -> str:
        """The name of this entity's raw dataset."""
        return f"bank_{self.name}"

    def clean(self, raw_df: DataFrame, as_of: date) -> DataFrame:
        """Clean batch or streaming rows for silver. Never drops rows or fails on invalid values."""
        df = raw_df.withColumns(
            {name: func(name) for name, func in self.standard_forms.items()}
        )
        return self.derive(df, as_of) if self.derive else df

    def is_untidy(self) -> Column:
        """Return a predicate matching raw rows whose text would be changed by normalization."""
        normalized_columns = [
            func(name).alias(name) for name, func in self.standard_forms.items()
        ]
        return F.struct(*normalized_columns) != F.struct(*self.standard_forms)


def _derive_customer_columns(rows: DataFrame, as_of: date) -> DataFrame:
    return rows.withColumns(
        {
            "full_name": F.concat_ws(" ", "first_name", "last_name"),
            "email_domain": email_domain("email"),
            "age": age_in_years(as_of, "date_of_birth"),
        }
    )


def _derive_account_columns(rows: DataFrame, as_of: date) -> DataFrame:
    return rows.withColumns(
        {
            "account_age_days": days_until(as_of, "open_date"),
            "is_active": null_as_false(F.col("status") == "ACTIVE"),
        }
    )


def _derive_transaction_columns(rows: DataFrame, _as_of: date) -> DataFrame:
    return rows.withColumn(
        "transaction_date", parse_timestamp("transaction_date")
    ).withColumns(
        {
            "is_credit": null_as_false(F.col("amount") > 0),
            "txn_year_month": utc_month("transaction_date"),
        }
    )


def _build_not_null_rules(**columns: str) -> list[Rule]:
    return [
        Rule(name, f"{column} IS NOT NULL", DROP) for name, column in columns.items()
    ]


def _build_uppercase_normalizers(*columns: str) -> dict[str, Callable[[str], Column]]:
    return dict.fromkeys(columns, upper_trimmed)


CUSTOMERS = Entity(
    name="customers",
    key="customer_id",
    standard_forms={
        **_build_uppercase_normalizers("first_name", "last_name", "city", "state"),
        "email": lower_trimmed,
    },
    rules=[
        *_build_not_null_rules(valid_customer_id="customer_id"),
        Rule("valid_email_format", "contains(email, '@')"),
    ],
    derive=_derive_customer_columns,
    ages=True,
    dated_by="date_of_birth",
    critical=("customer_id", "email", "ssn"),
)

ACCOUNTS = Entity(
    name="accounts",
    key="account_id",
    standard_forms=_build_uppercase_normalizers("account_type", "status"),
    rules=[
        *_build_not_null_rules(
            valid_account_id="account_id", valid_customer_fk="customer_id"
        ),
        Rule("non_negative_balance", "balance >= 0 OR account_type = 'CREDIT'"),
    ],
    derive=_derive_account_columns,
    ages=True,
    dated_by="open_date",
    amount="balance",
    critical=("account_id", "customer_id", "balance"),
)

BRANCHES = Entity(
    name="branches",
    key="branch_id",
    standard_forms=_build_uppercase_normalizers(
        "branch_name", "city", "state", "region"
    ),
    rules=_build_not_null_rules(valid_branch_id="branch_id"),
)

TRANSACTIONS = Entity(
    name="transactions",
    key="transaction_id",
    standard_forms={
        **_build_uppercase_normalizers("transaction_type", "channel"),
        "merchant": upper_or_unknown,
    },
    rules=[
        *_build_not_null_rules(
            valid_transaction_id="transaction_id", valid_account_fk="account_id"
        ),
        Rule("non_zero_amount", "amount != 0"),
    ],
    derive=_derive_transaction_columns,
    dated_by="transaction_date",
    amount="amount",
    critical=("transaction_id", "account_id", "amount"),
)

ENTITIES = (CUSTOMERS, ACCOUNTS, BRANCHES, TRANSACTIONS)

# Star schema foreign keys as (child, parent) pairs. The join key is the parent's key.
RELATIONSHIPS = ((ACCOUNTS, CUSTOMERS), (ACCOUNTS, BRANCHES), (TRANSACTIONS, ACCOUNTS))


class BankData:
    """Cleaned, deduplicated DataFrames for the four entities, each loaded lazily through `rows`."""

    def __init__(self, rows: Callable[[Entity], DataFrame]):
        self._rows = rows

    @cached_property
    def customers(self) -> DataFrame:
        return self._rows(CUSTOMERS)

    @cached_property
    def accounts(self) -> DataFrame:
        return self._rows(ACCOUNTS)

    @cached_property
    def branches(self) -> DataFrame:
        return self._rows(BRANCHES)

    @cached_property
    def transactions(self) -> DataFrame:
        return self._rows(TRANSACTIONS)
