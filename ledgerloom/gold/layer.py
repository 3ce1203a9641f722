"""Mart definitions and functions to write, refresh and read them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Row

from ledgerloom.entities import (
    ACCOUNTS,
    ALERTS,
    BRANCHES,
    CUSTOMERS,
    MERCHANTS,
    TRANSACTIONS,
    Entity,
    EntityTables,
)
from ledgerloom.execution import (
    fits_broadcast,
    map_concurrently,
    materialise,
    releasing_scratch,
)
from ledgerloom.gold import marts
from ledgerloom.operators.frames import from_values
from ledgerloom.operators.joins import skew_aware_join, prune_lookup
from ledgerloom.operators.keys import replace_if_unique
from ledgerloom.operators.merge import upsert
from ledgerloom.operators.sieve import prefilter_by_key
from ledgerloom.sources.tables import Lakehouse, codec_for


@dataclass(frozen=True)
class Mart:
    """Definition of a gold table.

    Attributes:
        name: Table name in the gold layer.
        build: Function that builds the mart from the silver tables of ``inputs``.
        inputs: Source entities. The first defines the grain: one row per record.
        audited: Columns monitored for nulls.
        metric: Label for the mart's row count in the health summary.
        takes_activity: Whether ``build`` accepts the output of `marts.preaggregate_activity`.
    """

    name: str
    build: Callable[..., DataFrame]
    inputs: tuple[Entity, ...]
    audited: tuple[str, ...]
    metric: str
    takes_activity: bool = False

    @property
    def key(self) -> str:
        return self.inputs[0].key

    def from_silver(self, silver: EntityTables) -> DataFrame:
        """Build the mart from the silver tables without writing it."""
        return self.build(*(silver[entity] for entity in self.inputs))

    def drawing_on(self, activity: DataFrame | None) -> "Mart":
        """Return this mart with ``activity`` bound to its build function, if supported.

        ``activity`` must come from `marts.preaggregate_activity` on the transactions used to build the mart.
        """
        return (
            replace(self, build=partial(self.build, activity=activity))
            if self.takes_activity
            else self
        )


MartTables = Mapping[Mart, DataFrame]

CUSTOMER_360 = Mart(
    name="customer_360",
    build=marts.customer_360,
    inputs=(CUSTOMERS, ACCOUNTS, TRANSACTIONS),
    audited=("customer_id", "customer_segment", "risk_rating"),
    metric="Customers",
    takes_activity=True,
)
TRANSACTION_ANALYTICS = Mart(
    name="transaction_analytics",
    build=marts.transaction_analytics,
    inputs=(TRANSACTIONS, CUSTOMERS, ACCOUNTS, MERCHANTS),
    audited=("transaction_id", "customer_id", "account_id"),
    metric="Transactions",
    takes_activity=True,
)
AML_RISK = Mart(
    name="aml_risk",
    build=marts.aml_risk,
    inputs=(ALERTS, TRANSACTIONS, CUSTOMERS, ACCOUNTS, MERCHANTS),
    audited=("alert_id", "customer_id", "transaction_id"),
    metric="AML Alerts",
)
ACCOUNT_ANALYTICS = Mart(
    name="account_analytics",
    build=marts.account_analytics,
    inputs=(ACCOUNTS, TRANSACTIONS),
    audited=("account_id", "customer_id", "branch_id"),
    metric="Accounts",
    takes_activity=True,
)
BRANCH_PERFORMANCE = Mart(
    name="branch_performance",
    build=marts.branch_performance,
    inputs=(BRANCHES, ACCOUNTS, TRANSACTIONS),
    audited=("branch_id", "city", "state"),
    metric="Branches",
    takes_activity=True,
)
MARTS = (
    CUSTOMER_360,
    TRANSACTION_ANALYTICS,
    AML_RISK,
    ACCOUNT_ANALYTICS,
    BRANCH_PERFORMANCE,
)


def store_mart(lake: Lakehouse, mart: Mart, silver: EntityTables) -> Row:
    """Overwrite a mart if it passes grain validation, and return its row and key counts."""
    with releasing_scratch(lake.spark):
        return replace_if_unique(
            lake.table("gold", mart.name), mart.from_silver(silver), mart.key
        )


def store_marts(
    lake: Lakehouse, silver: EntityTables, selected_marts: tuple[Mart, ...] = MARTS
) -> list[Row]:
    """Run `store_mart` concurrently for the selected marts (default: all), sharing one transaction pre-aggregation."""
    with releasing_scratch(lake.spark):
        activity = marts.preaggregate_activity(silver[TRANSACTIONS])
        return map_concurrently(
            lake.spark,
            lambda mart: store_mart(lake, mart.drawing_on(activity), silver),
            selected_marts,
        )


def refresh_mart(
    lake: Lakehouse, mart: Mart, silver: EntityTables, changed_keys: DataFrame
) -> None:
    """Recompute and upsert only the rows of a stored mart that match ``changed_keys``.

    ``changed_keys`` must have one column of distinct values: the mart's key or a foreign key of its grain entity.
    """
    [join_key] = changed_keys.columns
    grain_entity, *other_entities = mart.inputs
    candidates = prefilter_by_key(silver[grain_entity], changed_keys, join_key)
    affected_df = skew_aware_join(
        candidates, {join_key: changed_keys}, "left_semi", row_id=grain_entity.key
    )
    if not fits_broadcast(affected_df):
        affected_df = materialise(
            affected_df, grain_entity.name, codec_for(grain_entity.name)
        )
    inputs = {**silver, grain_entity: affected_df}
    for entity in other_entities:
        if join_key in entity.columns and join_key in (mart.key, entity.key):
            inputs[entity] = prune_lookup(silver[entity], changed_keys, join_key)
    updates_df = materialise(mart.from_silver(inputs), mart.name, codec_for(mart.name))
    upsert(lake.table("gold", mart.name), updates_df, [mart.key])


def find_dependent_marts(lake: Lakehouse, entity: Entity) -> list[Mart]:
    """Return the existing marts in ``lake`` that depend on ``entity``."""
    return [
        mart
        for mart in MARTS
        if entity in mart.inputs and lake.table("gold", mart.name).exists()
    ]


def read_gold(lake: Lakehouse, selected_marts: tuple[Mart, ...] = MARTS) -> MartTables:
    """Read the selected marts (default: all) from the gold layer."""
    return {mart: lake.table("gold", mart.name).read() for mart in selected_marts}


def build_gold_layer(lake: Lakehouse, silver: EntityTables) -> DataFrame:
    """Rebuild all five marts from the same silver tables, then write and return the grain audit."""
    counts = store_marts(lake, silver)
    grain_audit = from_values(
        lake.spark,
        [
            (mart.name, count.total_rows, count.unique_keys)
            for mart, count in zip(MARTS, counts)
        ],
        "table_name string, total_rows bigint, unique_keys bigint",
    )
    return lake.table("audit", "gold_grain").replace(grain_audit)
