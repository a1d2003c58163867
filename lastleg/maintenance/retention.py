"""Customer data retention rules and the erasure audit log. The log contains no customer IDs."""

import json
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lower, trim, when

from lastleg.functions.clock import start_of_day
from lastleg.functions.text import is_not_blank
from lastleg.operators.joins import join_lookup
from lastleg.sources.files import Location


@dataclass(frozen=True)
class Erasure:
    """An erasure's cutoff date, customer and staging row counts, and the old folders that still hold erased IDs."""

    cutoff: str
    customers: int
    rows: int
    folders: list[str]


class ErasureLog:
    """Audit log of a warehouse folder's erasures, stored as one small JSON file per erasure."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._path = f"{output}/erasures"

    def entries(self) -> list[Erasure]:
        file_names = Location(self._spark, self._path).names()
        return [
            Erasure(
                **json.loads(Location(self._spark, f"{self._path}/{name}").read_text())
            )
            for name in file_names
        ]

    def cutoff(self) -> date | None:
        """Return the latest applied cutoff date, or None if the log is empty."""
        return max(
            (date.fromisoformat(entry.cutoff) for entry in self.entries()), default=None
        )

    def add(self, erasure: Erasure) -> None:
        Location(
            self._spark, f"{self._path}/{len(self.entries()):06}.json"
        ).create_text(json.dumps(asdict(erasure)))


def customer(requestor_id: Column | str) -> Column:
    """Normalise a requestor ID to a customer key by trimming spaces and lowercasing."""
    return lower(trim(requestor_id))


def inactive_customers(events: DataFrame, cutoff: date) -> DataFrame:
    """Return each `customer` with no events on or after the cutoff date, with their event count as `rows`."""
    by_customer = events.filter(is_not_blank("requestor_id")).groupBy(
        customer("requestor_id").alias("customer")
    )
    recent_count = count_if(col("event_ts") >= start_of_day(cutoff))
    return (
        by_customer.agg(count("*").alias("rows"), recent_count.alias("recent"))
        .filter("recent = 0")
        .drop("recent")
    )


def nullify_customer_values(
    df: DataFrame, column: str, requestor_id: Column, customers: DataFrame
) -> DataFrame:
    """Set `column` to null in rows where the `requestor_id` expression matches one of `customers`."""
    erasure_flags = customers.selectExpr("customer AS _customer", "true AS _is_erased")
    flagged_df = join_lookup(
        df.withColumn("_customer", customer(requestor_id)), erasure_flags, ["_customer"]
    )
    return flagged_df.withColumn(
        column, when(col("_is_erased").isNull(), col(column))
    ).select(df.columns)
