"""Rounding and ratio helpers.

Money is summed as DECIMAL so totals do not depend on partitioning, and is
rounded half up at the same steps as the dashboard shows it. Ratios that
feed thresholds are computed in decimal too, so a value such as 12.25 rounds
to 12.3 exactly instead of drifting through binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operands are narrowed to this type before dividing, so Spark keeps at
# least 14 fractional digits in the quotient.
OPERAND = "decimal(24,4)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column, places: int = 2) -> Column:
    """Round a decimal (or double) half up and return it as DOUBLE."""
    return F.round(_col(c), places).cast("double")


def ratio(num: str | Column, den: str | Column, places: int, scale: int = 1,
          default: Column | None = None) -> Column:
    """``num * scale / den`` rounded half up in exact decimal arithmetic.

    Returns ``default`` (null unless given) when ``den`` is not positive.
    """
    num, den = _col(num), _col(den)
    value = F.try_divide(num.cast(OPERAND) * F.lit(scale), den.cast(OPERAND))
    out = F.when(den > 0, F.round(value, places).cast("double"))
    return out if default is None else F.coalesce(out, default)


def round_double(c: str | Column, places: int) -> Column:
    """Half-up rounding of a DOUBLE on its shortest decimal form."""
    return F.round(_col(c), places)
