"""Column expressions that decode and encode JSON change messages.

A message value is UTF-8 JSON with the bar under ``payload``; times are epoch
milliseconds. Decoding uses ``from_json`` against an explicit schema, which
turns malformed text, a NULL value or a NULL payload into NULL fields and a
mistyped field into NULL, without failing the batch. The text is parsed as the
only element of a JSON array: that way anything after the closing brace makes
the message malformed instead of being ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.prices import from_epoch_ms, number_text_to_volume, round_price, to_epoch_ms
from barflow.schemas import MESSAGE_SCHEMA, PAYLOAD_FIELDS, PRICE_COLUMNS

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def message_text(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def decoded_objects(value: Column | str = "value", schema: T.StructType = MESSAGE_SCHEMA) -> Column:
    """Parse message bytes against ``schema``: an array of one struct, empty unless they are one UTF-8 JSON object."""
    c = F.col(value) if isinstance(value, str) else value
    text = F.when(F.is_valid_utf8(message_text(c)), message_text(c))
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), JSON_OPTIONS)
    return F.flatten(F.filter(F.array(parsed), lambda objects: F.size(objects) == 1))


def decode_message(value: Column | str = "value", schema: T.StructType = MESSAGE_SCHEMA) -> Column:
    """Parse message bytes against ``schema``; the result is one struct, or NULL."""
    return F.get(decoded_objects(value, schema), F.lit(0))


# Anything up to the next number outside a string, then that number.
_NEXT_NUMBER = r'((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'


def numbers_as_text(value: Column | str = "value") -> Column:
    """Message bytes with every number in quotes, so that a text field gets its digits as sent."""
    return F.regexp_replace(message_text(value), _NEXT_NUMBER, '$1"$2"').cast("binary")


def text_only(value: Column) -> Column:
    """A JSON value as text where it was sent as text; NULL for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def payload_fields(decoded: Column, path: str = "payload", fields: list[str] | None = None) -> list[Column]:
    """The fields under ``path`` of a decoded message, as top-level columns."""
    node = decoded
    for part in path.split("."):
        node = node.getField(part)
    return [(text_only(node.getField(name)) if name == "symbol" else node.getField(name)).alias(name) for name in (fields or PAYLOAD_FIELDS)]


def normalized_fields(decoded: Column, path: str = "payload") -> list[Column]:
    """Typed bar columns from a decoded message.

    Prices are rounded to 4 decimals half away from zero, volume is truncated
    toward zero, and both times become UTC timestamps.
    """
    node = decoded
    for part in path.split("."):
        node = node.getField(part)
    out = [node.getField("record_id").alias("record_id"), from_epoch_ms(node.getField("time")).alias("time")]
    out += [round_price(node.getField(p)).alias(p) for p in PRICE_COLUMNS]
    out += [
        number_text_to_volume(node.getField("volume")).alias("volume"),
        text_only(node.getField("symbol")).alias("symbol"),
        from_epoch_ms(node.getField("event_time")).alias("event_time"),
    ]
    return out


def json_bytes(col: Column) -> Column:
    """A struct as UTF-8 JSON bytes, writing NULL fields as JSON null."""
    return F.to_json(col, {"ignoreNullFields": "false"}).cast("binary")


def message_key(record_id: Column | str = "record_id") -> Column:
    """The message key ``{"record_id": N}``."""
    c = F.col(record_id) if isinstance(record_id, str) else record_id
    return json_bytes(F.struct(c.alias("record_id")))


def message_value(
    record_id: Column | str = "record_id",
    time: Column | str = "time",
    open_: Column | str = "open",
    high: Column | str = "high",
    low: Column | str = "low",
    close: Column | str = "close",
    volume: Column | str = "volume",
    symbol: Column | str = "symbol",
    event_time: Column | str = "event_time",
) -> Column:
    """The message value ``{"payload": {...}}`` with times in epoch ms."""

    def c(x: Column | str) -> Column:
        return F.col(x) if isinstance(x, str) else x

    payload = F.struct(
        c(record_id).alias("record_id"),
        to_epoch_ms(c(time)).alias("time"),
        c(open_).alias("open"),
        c(high).alias("high"),
        c(low).alias("low"),
        c(close).alias("close"),
        c(volume).alias("volume"),
        c(symbol).alias("symbol"),
        to_epoch_ms(c(event_time)).alias("event_time"),
    )
    return json_bytes(F.struct(payload.alias("payload")))
