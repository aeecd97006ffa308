"""Operators on change messages: decode, normalise, quarantine, inspect.

The same :func:`normalize` runs on a batch dump and on each streaming
micro-batch, so stream and batch agree by construction. Message text is
parsed once per operator with ``from_json`` against an explicit schema.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.messages import decode_message, decoded_objects, message_text, normalized_fields, numbers_as_text, payload_fields
from barflow.functions.lines import parse_number
from barflow.functions.prices import NUMBER_PATTERN, finite, from_epoch_ms
from barflow.operators.history import constraint_reasons
from barflow.schemas import HISTORY_FIELDS, MESSAGE_SCHEMA, PAYLOAD_FIELDS, PRICE_COLUMNS

POSITION = ["partition", "offset"]


def decoded(messages: DataFrame, schema: T.StructType = MESSAGE_SCHEMA) -> DataFrame:
    """The messages with their decoded value as ``_m``.

    The value comes out of a generator, which filters on its fields cannot
    pass: each message is parsed once, however the fields are used.
    """
    return messages.select("*", F.explode_outer(decoded_objects("value", schema)).alias("_m"))


def normalize(messages: DataFrame, schema: T.StructType = MESSAGE_SCHEMA, path: str = "payload") -> DataFrame:
    """Typed bar rows, one per message, with partition, offset and broker time carried.

    Prices are rounded to 4 decimals, volume is truncated toward zero and
    epoch-millisecond times become UTC timestamps. Absent, null or mistyped
    fields become NULL; a tombstone, malformed JSON or a NULL payload gives a
    row of NULLs.
    """
    keep = [c for c in [*POSITION, "timestamp"] if c in messages.columns]
    return decoded(messages, schema).select(*keep, *normalized_fields(F.col("_m"), path))


def decode_payload(messages: DataFrame, path: str = "payload") -> DataFrame:
    """The payload's fields as sent, for inspection: no rounding or conversion.

    Times and ids stay epoch-millisecond integers and volume stays text. The
    digits of a volume sent as a number come from a second parse in which
    numbers are text, as the parser writes them anew (12345678.0 as 1.2345678E7).
    """
    keep = [c for c in POSITION if c in messages.columns]
    volume_only = T.StructType([T.StructField("volume", T.StringType())])
    for part in reversed(path.split(".")):
        volume_only = T.StructType([T.StructField(part, volume_only)])
    as_sent = decode_message(numbers_as_text("value"), volume_only)
    for part in path.split("."):
        as_sent = as_sent.getField(part)
    fields = decoded(messages).select(*keep, as_sent.getField("volume").alias("_sent"), *payload_fields(F.col("_m"), path))
    is_number = F.col("_sent").rlike(NUMBER_PATTERN)
    return fields.withColumn("volume", F.when(is_number & F.col("volume").isNotNull(), F.col("_sent")).otherwise(F.col("volume"))).drop("_sent")


# Reasons a message cannot be applied, in the order they are tested.
QUARANTINE_REASONS = ["tombstone", "malformed", "no_payload", "no_record_id"]


def _reason() -> Column:
    """The first reason a decoded message cannot be applied, or NULL.

    ``malformed`` covers bytes that are not one UTF-8 JSON object. A payload
    that is absent or a JSON null is ``no_payload``; any other payload without
    an integer record id is ``no_record_id``.
    """
    return (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(F.col("_m").isNull(), F.lit("malformed"))
        .when(F.col("_m.payload.record_id").isNotNull(), F.lit(None))
        .when(F.get_json_object(message_text("value"), "$.payload").isNull(), F.lit("no_payload"))
        .otherwise(F.lit("no_record_id"))
    )


def quarantine_reason(messages: DataFrame) -> DataFrame:
    """Each message with the first reason it cannot be applied, or NULL."""
    return decoded(messages).select(*messages.columns, _reason().alias("reason"))


def judged_bars(messages: DataFrame) -> DataFrame:
    """Each message's value, position, quarantine reason and bar columns, all from one parse."""
    return decoded(messages).select("value", *POSITION, _reason().alias("reason"), *normalized_fields(F.col("_m")))


def repaired_bars(messages: DataFrame) -> DataFrame:
    """Each message's quarantine reason and bar columns, with a lost record id taken from the message key.

    ``repaired`` is true where the payload is an object without a record id and the key is a UTF-8 JSON
    object with an integer one.
    """
    key = T.StructType([T.StructField("record_id", T.LongType())])
    from_key = decode_message("key", key).getField("record_id")
    lost = (F.col("reason") == "no_record_id") & F.col("is_object") & F.col("key_id").isNotNull()
    rows = decoded(messages).select(
        "value", *POSITION, _reason().alias("reason"), F.col("_m.payload").isNotNull().alias("is_object"), from_key.alias("key_id"), *normalized_fields(F.col("_m"))
    )
    rows = rows.withColumn("repaired", F.coalesce(lost, F.lit(False)))
    return rows.withColumn("record_id", F.when(F.col("repaired"), F.col("key_id")).otherwise(F.col("record_id"))).drop("is_object", "key_id")


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot be applied, with their reason."""
    judged = quarantine_reason(messages)
    return judged.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")


def staging_changes(messages: DataFrame, path: str = "payload") -> DataFrame:
    """Staging rows as sent in messages with a value, unrounded, with ``reasons`` why one can't be applied.

    A message that can't be decoded has its fault as the only reason; any other names every staging
    rule that its row breaks.
    """
    sent = decoded(messages.where(F.col("value").isNotNull()))
    fault = F.when(F.col("_m").isNull(), "malformed").when(F.col("_m").getField(path).isNull(), "no_row")
    rows = sent.select("value", *POSITION, fault.alias("fault"), *payload_fields(F.col("_m"), path))
    typed = rows.withColumns({
        **{c: finite(F.col(c)) for c in PRICE_COLUMNS}, "volume": parse_number(F.col("volume")),
        "time": from_epoch_ms("time"), "event_time": from_epoch_ms("event_time"),
    })
    rules = constraint_reasons(required=["record_id", *HISTORY_FIELDS])
    return typed.withColumn("reasons", F.when(F.col("fault").isNotNull(), F.array("fault")).otherwise(rules)).drop("fault")


def deleted_ids(messages: DataFrame) -> DataFrame:
    """The distinct record ids that tombstones (messages without a value) name in their keys.

    A key that is not a UTF-8 JSON object with an integer record_id names none.
    """
    key = T.StructType([T.StructField("record_id", T.LongType())])
    ids = messages.where(F.col("value").isNull()).select(decode_message("key", key).getField("record_id").alias("record_id"))
    return ids.where(F.col("record_id").isNotNull()).distinct()


def payload_members(messages: DataFrame, path: str = "payload") -> DataFrame:
    """(field, value): every member of every payload that is an object, with its value as sent."""
    schema = T.StructType([T.StructField(path, T.MapType(T.StringType(), T.VariantType()))])
    return decoded(messages.select("value"), schema).select(F.explode(F.col("_m").getField(path)).alias("field", "value"))


def unknown_payload_fields(messages: DataFrame, known: list[str] | None = None, path: str = "payload") -> DataFrame:
    """Payload member names the explicit schema does not know, with message counts.

    Only values that are JSON objects with an object payload are looked at;
    members beside the payload are not counted.
    """
    known = known or PAYLOAD_FIELDS
    schema = T.StructType([T.StructField(path, T.MapType(T.StringType(), T.StringType()))])
    members = decoded(messages.select("value"), schema).select(F.map_keys(F.col("_m").getField(path)).alias("_k"))
    unknown = members.select(F.explode(F.array_distinct("_k")).alias("field")).where(~F.col("field").isin(known))
    return unknown.groupBy("field").agg(F.count(F.lit(1)).alias("n_messages"))


def schema_from_sample(spark: SparkSession, path: str) -> T.StructType:
    """The schema of the JSON messages in a stored sample, one per line, to decode a topic with."""
    return spark.read.option("mode", "DROPMALFORMED").json(path).schema


def _column_kind(kind: T.DataType) -> str:
    """What a column of a sample's schema holds: integer, number, text or the name of another type."""
    if isinstance(kind, T.IntegralType):
        return "integer"
    return "number" if isinstance(kind, T.FractionalType) else "text" if isinstance(kind, T.StringType) else kind.typeName()


def schema_losses(messages: DataFrame, sample: T.StructType, path: str = "payload") -> DataFrame:
    """Per payload field, how many values a schema taken from a sample would turn into NULL.

    An integer column holds whole numbers of 64 bits written without fraction or exponent, a number
    column any number and a text column everything. A field that the sample lacks is lost altogether,
    as are all values of a field for which the sample has another type, such as a nested object.
    ``sample_type`` is NULL for a field that the sample lacks; a field without values has two zeros.
    """
    payload = sample[path].dataType if path in sample.names else None
    known = [(f.name, _column_kind(f.dataType)) for f in payload] if isinstance(payload, T.StructType) else []
    kind = F.schema_of_variant("value")
    is_number = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
    present = F.coalesce(kind != "VOID", F.lit(False))
    counts = payload_members(messages, path).groupBy("field").agg(
        F.count_if(present).alias("n_values"), F.count_if(kind == "BIGINT").alias("n_integer"), F.count_if(is_number).alias("n_number")
    )
    types = messages.sparkSession.createDataFrame(known, "field string, sample_type string")
    both = counts.join(types, "field", "full_outer").na.fill(0)
    held = F.when(F.col("sample_type") == "integer", F.col("n_integer")).when(F.col("sample_type") == "number", F.col("n_number"))
    held = held.when(F.col("sample_type") == "text", F.col("n_values")).otherwise(0)
    return both.select("field", "sample_type", "n_values", (F.col("n_values") - held).alias("n_lost"))


def _field_types(value: object, path: str) -> Iterator[tuple[str, str | None]]:
    """Every field path in a decoded JSON value with its type there; None for a null."""
    if isinstance(value, dict):
        yield path, "object"
        for name, member in value.items():
            yield from _field_types(member, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        yield path, "array"
        for element in value:
            if isinstance(element, dict | list):
                yield from _field_types(element, f"{path}[]")
    else:
        kinds = {bool: "boolean", int: "long", float: "double", str: "string"}
        yield path, kinds.get(type(value))


def _strict(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def message_fields(messages: DataFrame, column: str = "value") -> DataFrame:
    """(path, type): every field path that occurs in a message, with the widest type seen there.

    Objects are listed by their members, joined by dots, and members of an
    array's elements follow ``[]``. Whole and fractional numbers make
    ``double``; any other mixture, and a path that is always null, is
    ``string``. Names that differ in case are different paths, and a field that
    is an object in one message and text in another keeps the rows of both.
    Messages that are not one JSON object are skipped.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for value in batch[0]:
                try:
                    message = json.loads((value.as_py() or b"").decode(), parse_constant=_strict)
                except (ValueError, RecursionError):
                    continue
                if isinstance(message, dict):
                    found.update(_field_types(message, ""))
            paths, types = zip(*found) if found else ((), ())
            yield pa.record_batch([pa.array(paths, pa.string()), pa.array(types, pa.string())], ["path", "type"])

    seen = messages.select(F.col(column).cast("binary")).mapInArrow(run, "path string, type string")
    kinds = seen.groupBy("path").agg(F.sort_array(F.collect_set("type")).alias("types"))
    kinds = kinds.where(F.array_join("types", ",") != "object").withColumn("types", F.array_remove("types", "object"))
    widest = F.when(F.size("types") == 1, F.get("types", F.lit(0))).when(F.array_join("types", ",") == "double,long", "double")
    return kinds.select("path", widest.otherwise("string").alias("type"))
