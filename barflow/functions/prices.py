"""Column expressions for prices, volumes and times.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices carry at most 4 decimals once rounded; summing them as decimals keeps
# sums and spreads exact. Twenty digits leave room for any plausible price.
EXACT_PRICE = "decimal(20,4)"

# A decimal or exponent-form number and nothing else.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A timestamp counts microseconds in 64 bits.
_MOST_MS = (2**63 - 1) // 1000


def round_price(col: Column | str, scale: int = 4) -> Column:
    """Round half away from zero to ``scale`` decimals."""
    return F.round(F.col(col) if isinstance(col, str) else col, scale)


def whole_volume(col: Column | str) -> Column:
    """Numeric text or number to a whole count, truncating toward zero.

    Text such as ``1.5E3`` needs the double step first. NaN, infinities and
    anything unparsable become NULL instead of raising.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("double").try_cast("long")


def finite(number: Column) -> Column:
    """The number, or NULL if it is infinite."""
    return F.when(F.abs(number) < float("inf"), number)


def number_text_to_volume(text: Column) -> Column:
    """Numeric text to a whole count, truncating toward zero; exact for all 64 bits.

    Only the text of a JSON number counts, spaces around it aside, so that ``12f`` is NULL.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("decimal(38,18)")).try_cast("long")


def from_epoch_ms(col: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, exactly; NULL beyond what a timestamp can hold."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_millis(F.when(c.between(-_MOST_MS, _MOST_MS), c))


def to_epoch_ms(col: Column | str) -> Column:
    """A timestamp to epoch milliseconds."""
    return F.unix_millis(F.col(col) if isinstance(col, str) else col)


def exact(col: Column | str) -> Column:
    """A price as an exact decimal, for sums that must not drift."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(EXACT_PRICE)


def exact_sum(col: Column | str) -> Column:
    """Exact decimal sum of a price; NULL when every value is NULL."""
    return F.sum(exact(col))


def exact_mean(col: Column | str) -> Column:
    """Exact sum over the count of non-NULL values, as a double."""
    return F.try_divide(exact_sum(col).cast("double"), F.count(col)).cast("double")


# Exact decimal keys that order rows by a timestamp, then a 64-bit id, NULLs
# lowest: microseconds times 10**20 plus the id shifted to be non-negative
# (below 2**64 < 10**20). A decimal aggregation buffer is mutable, so
# min_by/max_by over such a key hash-aggregate instead of sorting rows.
_ID_SHIFT = Decimal(2**63)
_ID_SPAN = Decimal(10**20)
_NULL_TIME = Decimal(-(10**37))


def time_then_id(time: Column | str, ident: Column | str) -> Column:
    """A decimal(38,0) ordering rows by ``time`` then ``ident``; NULLs sort lowest."""
    t = F.col(time) if isinstance(time, str) else time
    i = F.col(ident) if isinstance(ident, str) else ident
    micros = F.unix_micros(t).cast("decimal(38,0)")
    key = F.coalesce((micros * F.lit(_ID_SPAN)).cast("decimal(38,0)"), F.lit(_NULL_TIME).cast("decimal(38,0)"))
    shifted = F.coalesce(i.cast("decimal(38,0)") + F.lit(_ID_SHIFT), F.lit(Decimal(0)))
    return (key + shifted).cast("decimal(38,0)")


def direction(spread: Column) -> Column:
    """Candle colour by the sign of the open-close spread; zero is flat."""
    return (
        F.when(spread > 0, F.lit("up"))
        .when(spread < 0, F.lit("down"))
        .when(spread == 0, F.lit("flat"))
    )
