"""Column expressions that split and type history CSV lines.

History files are UTF-8 CSV with the header ``time,open,high,low,close,volume``
and bars newest first. Lines may carry a byte-order mark, a trailing carriage
return, spaces around values and short or long rows; numbers may be empty,
``NaN``, ``null``, ``-`` or in exponent form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.functions.prices import NUMBER_PATTERN, finite
from barflow.schemas import HISTORY_FIELDS, HISTORY_HEADER

# The one time layout the files use, read as UTC.
TIME_LAYOUT = "yyyy-MM-dd HH:mm:ss"


def clean_line(line: Column | str = "line") -> Column:
    """The line without a leading byte-order mark or a trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "^\\uFEFF", ""), "\r$", "")


def is_data_line(cleaned: Column) -> Column:
    """True for lines that hold a bar: not blank and not the header."""
    return (F.length(F.trim(cleaned)) > 0) & (cleaned != F.lit(HISTORY_HEADER))


def line_fields(cleaned: Column) -> list[Column]:
    """The first six comma-separated fields, NULL where the row is short."""
    parts = F.split(cleaned, ",", -1)
    return [F.get(parts, i).alias(name) for i, name in enumerate(HISTORY_FIELDS)]


def symbol_of_file(file_name: Column | str = "file_name") -> Column:
    """The ticker a history file is named after: the text before the first underscore."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(c, "_", 1)


def parse_number(text: Column) -> Column:
    """Trimmed numeric text to a double; anything else, and a number too large for one, becomes NULL."""
    t = F.trim(text)
    return finite(F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")))


def parse_time(text: Column) -> Column:
    """Trimmed ``yyyy-MM-dd HH:mm:ss`` text, read as UTC; anything else is NULL."""
    t = F.trim(text)
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
        F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit(TIME_LAYOUT + "X")),
    )
