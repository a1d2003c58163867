"""Builders for small test inputs."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lastleg import schema
from lastleg.schema import Status

NOON = datetime(2025, 1, 15, 12)


class Event(NamedTuple):
    requestor_id: str | None
    order_id: str | None
    partner_id: str | None
    pin_code: int | None
    order_status: str | None
    event_ts: datetime | None


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after `NOON`, rounded to the second."""
    return NOON + timedelta(seconds=round(60 * minutes))


def event(order, status, time, partner="P1", requestor="R1", pin=1) -> Event:
    """Build an event. `time` is a datetime, an offset in minutes from `NOON`, or None."""
    return Event(
        requestor,
        order,
        partner,
        pin,
        status,
        at(time) if isinstance(time, int | float) else time,
    )


def make_arrow_table(rows: Iterable[tuple], table_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(table_schema.names, row)) for row in rows],
        to_arrow_schema(table_schema),
    )


def make_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    table_schema: StructType | str = schema.EVENTS,
) -> DataFrame:
    table_schema = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    return spark.createDataFrame(make_arrow_table(rows, table_schema), table_schema)


def write_dataset(data_dir: Path, log=(), feed=(), lines=(), areas=()) -> str:
    """Write the given rows as a Parquet dataset and return its path.

    The dataset uses the standard status catalog and allows only normal-path transitions and cancelling a pending order.
    """
    transitions = [
        *pairwise(schema.NORMAL_PATH),
        (Status.PendingAssignment, Status.Cancelled),
    ]
    catalog = [
        (status.name, status.value, status in schema.FINAL_STATUSES)
        for status in Status
    ]
    tables = {
        "delivery_log": make_arrow_table(log, schema.EVENTS),
        "delivery_feed": make_arrow_table(feed, schema.FEED),
        "upload_lines": make_arrow_table(lines, schema.UPLOAD_LINES),
        "pin_areas": make_arrow_table(areas, schema.PIN_AREAS),
        "status_catalog": make_arrow_table(catalog, schema.STATUS_CATALOG),
        "allowed_moves": make_arrow_table(
            [(source.name, target.name) for source, target in transitions],
            schema.ALLOWED_MOVES,
        ),
    }
    data_dir.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
