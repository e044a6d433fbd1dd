"""Strict text parsing for exported order lines.

Exports carry every value as text. Measures are read only when they are a
plain signed decimal, and order dates only in the shop's three export
formats; everything else is treated as missing. All of it stays in JVM-side
expressions, so a scan of the export is one whole-stage-codegen pipeline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"

# A plain signed decimal: optional minus, digits, optional point and digits.
PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"

# The order-date formats the shop exports. Each is gated by its exact shape;
# the parser itself rejects impossible dates. A cast reads the ISO forms
# several times faster than a pattern does.
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
US_DATE = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"

# Field texts read as missing when a CSV upload is parsed: an empty field
# and the usual spreadsheet null markers.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(c: str | Column) -> Column:
    """The text as DECIMAL(18,4) when it is a plain signed decimal, else null."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(MONEY))


def measure(c: str | Column) -> Column:
    """A measure: a plain signed decimal, else 0 (null, junk, '1,250.00', '$5')."""
    return F.coalesce(plain_decimal(c), F.lit(0).cast(MONEY))


def is_plain_decimal(c: str | Column) -> Column:
    return _col(c).rlike(PLAIN_DECIMAL)


def order_timestamp(c: str | Column) -> Column:
    """Parse an order date strictly; date-only forms land at midnight."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), c.try_cast("timestamp")).when(
        c.rlike(US_DATE), F.try_to_timestamp(c, F.lit("MM/dd/yyyy")))


def is_order_date(c: str | Column) -> Column:
    return order_timestamp(c).isNotNull()


def null_token(c: str | Column) -> Column:
    """The field with the CSV null tokens turned into SQL NULL."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)
