"""Small hand-built tables for edge-case tests (all rows made up for the tests)."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.tables import Tables


def tables(spark, **rows) -> Tables:
    """A bundle of DataFrames built from lists of tuples, with the declared schemas."""
    frames = {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}
    return Tables(spark, frames=frames)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def d(text: str) -> date:
    return date.fromisoformat(text)


def m(text: str) -> Decimal:
    return Decimal(text)


def receipt(rid, dt, customer=1, store=1, qnty=1, cheque="100.00"):
    return (rid, ts(dt) if dt else None, customer, store, qnty, m(cheque) if cheque is not None else None)
