"""Columns, cleaning rules and foreign key relationships for the bank's six entities."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgerloom.functions.cleaning import (
    code,
    gender,
    identifier,
    iso_date,
    iso_time,
    money,
    name,
    payment_time,
)


@dataclass(frozen=True, eq=False)
class Entity:
    """Definition of a source entity delivered by the bank.

    Attributes:
        name: Table name in the bronze and silver layers.
        extract: Name of the raw Parquet table.
        cleaning: Cleaning rule for every column, in file order with the primary key first.
        priority: Columns used to rank duplicates, highest priority first. If empty, the record
            with the most non-null values is kept.
        parents: Referenced entities. Each foreign key has the same name as the parent's primary key.
    """

    name: str
    extract: str
    cleaning: Mapping[str, Callable[[str], Column]]
    priority: tuple[str, ...] = ()
    parents: tuple["Entity", ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.cleaning)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def raw_schema(self) -> StructType:
        """Source schema: doubles for monetary columns and strings for all others."""
        return StructType(
            [
                StructField(column, DoubleType() if rule is money else StringType())
                for column, rule in self.cleaning.items()
            ]
        )


EntityTables = Mapping[Entity, DataFrame]

CUSTOMERS = Entity(
    name="customers",
    extract="bank_customers",
    cleaning={
        "customer_id": identifier,
        "first_name": name,
        "last_name": name,
        "gender": gender,
        "date_of_birth": iso_date,
        "city": code,
        "state": code,
        "country": code,
        "kyc_status": code,
        "risk_rating": code,
        "customer_segment": code,
    },
    priority=(
        "country",
        "state",
        "city",
        "kyc_status",
        "risk_rating",
        "customer_segment",
    ),
)

BRANCHES = Entity(
    name="branches",
    extract="bank_branches",
    cleaning={
        "branch_id": identifier,
        "branch_name": name,
        "city": code,
        "state": code,
        "branch_type": code,
    },
)

MERCHANTS = Entity(
    name="merchants",
    extract="bank_merchants",
    cleaning={
        "merchant_id": identifier,
        "merchant_name": name,
        "merchant_category": code,
        "city": code,
        "state": code,
        "country": code,
        "risk_rating": code,
    },
)

ACCOUNTS = Entity(
    name="accounts",
    extract="bank_accounts",
    cleaning={
        "account_id": identifier,
        "customer_id": identifier,
        "account_type": name,
        "branch_id": identifier,
        "currency": code,
        "opening_date": iso_date,
        "status": code,
        "credit_limit": money,
    },
    parents=(CUSTOMERS, BRANCHES),
)

TRANSACTIONS = Entity(
    name="transactions",
    extract="bank_transactions",
    cleaning={
        "transaction_id": identifier,
        "transaction_timestamp": payment_time,
        "customer_id": identifier,
        "account_id": identifier,
        "merchant_id": identifier,
        "transaction_type": code,
        "channel": code,
        "amount": money,
        "currency": code,
        "status": code,
        "source_system": code,
    },
    parents=(CUSTOMERS, ACCOUNTS, MERCHANTS),
)

ALERTS = Entity(
    name="aml_alerts",
    extract="aml_alerts",
    cleaning={
        "alert_id": identifier,
        "transaction_id": identifier,
        "customer_id": identifier,
        "alert_timestamp": iso_time,
        "alert_type": code,
        "severity": code,
        "case_status": code,
        "investigator": name,
    },
    parents=(TRANSACTIONS, CUSTOMERS),
)

ENTITIES = (CUSTOMERS, ACCOUNTS, TRANSACTIONS, MERCHANTS, BRANCHES, ALERTS)
