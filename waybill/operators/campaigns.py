"""Marketing campaigns. Each selects its target rows and returns their ``id`` and the new value."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from waybill.functions.money import AMOUNT, PERCENT, apply_discount
from waybill.functions.periods import Period
from waybill.operators import revenue, routes
from waybill.operators.tracking import open_parcels
from waybill.sources.scratch import materialize


@dataclass(frozen=True)
class Offer:
    """A discount of ``rate`` percent for ``count`` legs or clients."""

    count: int
    rate: Decimal

    def __post_init__(self) -> None:
        if self.count < 0 or not 0 <= self.rate <= 100:
            raise ValueError(
                "an offer needs a count of at least 0 and a rate from 0 to 100"
            )


LEG_OFFER = Offer(count=3, rate=Decimal(15))
CLIENT_OFFER = Offer(count=20, rate=Decimal(20))
REACTIVATION_BONUS = Decimal(500)


def leg_discounts(
    legs: DataFrame, parcels: DataFrame, period: Period, offer: Offer
) -> DataFrame:
    """Return a ``discount_rate`` for the period's least used legs."""
    target_legs = routes.least_used_legs(legs, parcels, period, offer.count)
    return target_legs.select(
        "id", lit(offer.rate).cast(PERCENT).alias("discount_rate")
    )


def client_discounts(parcels: DataFrame, period: Period, offer: Offer) -> DataFrame:
    """Return a ``personal_discount`` for the period's highest-revenue senders."""
    target_clients = revenue.top_clients_by_revenue(parcels, period, offer.count)
    return target_clients.select(
        "id", lit(offer.rate).cast(PERCENT).alias("personal_discount")
    )


def reactivation_bonuses(
    parcels: DataFrame, period: Period, amount: Decimal
) -> DataFrame:
    """Return a ``reactivation_bonus_rub`` for the clients who churned in the period."""
    target_clients = revenue.churned_clients(parcels, period)
    return target_clients.select("id", lit(amount).alias("reactivation_bonus_rub"))


def discounted_values(
    parcels: DataFrame, movements: DataFrame, client_changes: DataFrame
) -> DataFrame:
    """Recompute ``declared_value`` for the open parcels of senders whose discount changed once."""
    new_discounts = client_changes.filter(
        ~col("old.personal_discount").eqNullSafe(col("new.personal_discount"))
    ).select(
        col("id").alias("sender_client_id"), col("new.personal_discount").alias("_rate")
    )
    sender_parcels = parcels.join(new_discounts, "sender_client_id").select(
        "id", "declared_value", "_rate"
    )
    # Materialize the join, or the optimizer would apply the open-parcel check to all parcels first.
    affected = open_parcels(materialize(sender_parcels), movements)
    discounted_value = apply_discount(col("declared_value"), col("_rate"))
    return affected.select("id", discounted_value.alias("declared_value"))


def assignments(table_name: str, column: str, changes: DataFrame) -> DataFrame:
    """Build one report row for each value that a campaign set."""
    return changes.select(
        lit(table_name).alias("table_name"),
        "id",
        lit(column).alias("column_name"),
        col("old")[column].cast(AMOUNT).alias("old_value"),
        col("new")[column].cast(AMOUNT).alias("new_value"),
    )
