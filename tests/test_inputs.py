"""Unusual inputs of the upsert and the message readers, with expected rows written by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from barflow.functions.messages import decode_message
from barflow.functions.prices import from_epoch_ms
from barflow.operators.messages import decode_payload, judged_bars, normalize, schema_from_sample, schema_losses, unknown_payload_fields
from barflow.schemas import SERVING_DATA_SCHEMA, SERVING_SCHEMA
from barflow.sources.serving import read_table, upsert_table, write_table
from barflow.sources.topic import TRANSPORT_COLUMNS, transport_rows


def bars(spark, keys):
    rows = [(None, None, None, None, None, record_id, None, None, symbol) for symbol, record_id in keys]
    return spark.createDataFrame(rows, SERVING_DATA_SCHEMA)


def test_an_empty_symbol_is_not_a_missing_one(spark, tmp_path):
    stored = spark.createDataFrame([], SERVING_SCHEMA).unionByName(bars(spark, [(None, 1), (None, 2), ("A", 3)]), allowMissingColumns=True)
    write_table(stored, str(tmp_path / "t"))
    for _ in range(2):
        upsert_table(spark, bars(spark, [("", 9), (None, 9)]), str(tmp_path / "t"), "20240401000000000")
    got = [(r.symbol, r.record_id) for r in read_table(spark, str(tmp_path / "t")).orderBy("record_id", "symbol").collect()]
    assert got == [(None, 1), (None, 2), ("A", 3), (None, 9), ("", 9)]


def test_broker_records_become_transport_rows(spark):
    records = spark.range(1).selectExpr("binary('k') key", "binary('v') value", "'t' topic", "0 partition", "5L offset", "now() timestamp", "0 timestampType")
    assert transport_rows(records).columns == TRANSPORT_COLUMNS


def test_huge_times_are_null(spark):
    rows = spark.sql("SELECT * FROM VALUES (9223372036854775807L), (1000L) AS t(ms)").select(from_epoch_ms("ms").cast("long").alias("s"))
    assert [r.s for r in rows.collect()] == [None, 1]


def test_single_quotes_and_bare_nan_are_not_json(spark):
    # Messages made up for the test.
    texts = ["{'payload': {'record_id': 4}}", '{"payload": {"record_id": 4, "open": NaN}}', '{"payload": {"record_id": 4}}']
    ids = spark.createDataFrame([(t,) for t in texts], "t string").select(decode_message(F.col("t").cast("binary"))["payload"]["record_id"].alias("id"), F.monotonically_increasing_id().alias("n"))
    found = [r.id for r in ids.orderBy("n").collect()]
    assert found[0] is None and found[2] == 4


# Message bytes made up for the test: what each decodes to, and why it is set aside.
ODD_MESSAGES = [
    (b'{"payload": {"record_id": 1, "symbol": "A", "volume": 12345678.0}}', (1, "A", "12345678.0"), None),
    (b'{"payload": {"record_id": 1}} tail', (None, None, None), "malformed"),
    (b'{"payload": {"record_id": 1}}, {"payload": {"record_id": 2}}', (None, None, None), "malformed"),
    (b'{"payload": {"record_id": 1, "symbol": "\xff"}}', (None, None, None), "malformed"),
    (b'\n{"payload": {"record_id": 2, "symbol": 123, "volume": "1.5E3"}}', (2, None, "1.5E3"), None),
    (b'{"payload": {"record_id": 3, "volume": "12"}, "after": {"volume": 5}}', (3, None, "12"), None),
    (b'{"payload": {"record_id": 3, "x": {"volume": 7, "y": "volume: 8"}, "volume": 9007199254740993}}', (3, None, "9007199254740993"), None),
    (b'{"payload": {"record_id": 3, "symbol": "a \\" : 5, 6", "volume": 1.50e3}}', (3, 'a " : 5, 6', "1.50e3"), None),
    (b'{"payload": 5}', (None, None, None), "no_record_id"),
    (b'{"payload": "{\\"record_id\\": 3}"}', (None, None, None), "no_record_id"),
    (b'{"payload": null}', (None, None, None), "no_payload"),
    (b'{}', (None, None, None), "no_payload"),
    (b'[{"payload": {"record_id": 1}}]', (None, None, None), "malformed"),
    (b'', (None, None, None), "malformed"),
    (None, (None, None, None), "tombstone"),
]


def test_odd_messages_decode_strictly(spark):
    messages = spark.createDataFrame([(value, 0, n) for n, (value, _, _) in enumerate(ODD_MESSAGES)], "value binary, partition int, offset long")
    fields = [(r.record_id, r.symbol, r.volume) for r in decode_payload(messages).orderBy("offset").collect()]
    assert fields == [fields for _, fields, _ in ODD_MESSAGES]
    judged = judged_bars(messages).orderBy("offset").collect()
    assert [r.reason for r in judged] == [reason for _, _, reason in ODD_MESSAGES]
    assert all((r.record_id is None) == (r.reason is not None) for r in judged)


def test_volumes_are_exact_and_only_numbers_count(spark):
    # Volumes made up for the test.
    volumes = {'"12f"': None, "9007199254740993": 9007199254740993, '"9007199254740993"': 9007199254740993, "-0.9": 0, '" 5 "': 5, '"1.5E3"': 1500, '"NaN"': None, "1e30": None, "true": None}
    messages = spark.createDataFrame([(f'{{"payload": {{"record_id": 1, "volume": {v}}}}}'.encode(), 0, n) for n, v in enumerate(volumes)], "value binary, partition int, offset long")
    assert [r.volume for r in normalize(messages).orderBy("offset").collect()] == list(volumes.values())


def test_unknown_fields_are_looked_for_in_object_payloads_only(spark):
    # Messages made up for the test.
    texts = ['{"payload": {"q": 1, "Time": 2, "time": 3}}', '{"payload": {"q": null}, "after": {"r": 1}}', "{'payload': {'z': 1}}", '{"payload": {"s": 1}} tail', '{"payload": "{\\"t\\": 1}"}', "[]"]
    messages = spark.createDataFrame([(t.encode(),) for t in texts], "value binary")
    assert {tuple(r) for r in unknown_payload_fields(messages).collect()} == {("q", 2), ("Time", 1)}


def test_a_sample_schema_loses_what_its_types_cannot_hold(spark, tmp_path):
    (tmp_path / "sample.json").write_text('{"payload": {"whole": 1, "part": 1.5, "text": "a", "list": [1], "unseen": 1}}\n')
    # Values made up for the test; one message each.
    values = {
        "whole": ["1", "-9223372036854775808", "9223372036854775808", "1.0", "1e3", '"1"', "null", "true"], "part": ["1", "1.5", "1e3", "123456789012345678901234567890", '"1.5"', "{}"],
        "text": ['"a"', "1", "{}", "[2]", "null"], "list": ["[1]"], "Whole": ["1", "null"], "void": ["null"],
    }
    messages = spark.createDataFrame([(f'{{"payload": {{"{name}": {v}}}}}'.encode(),) for name, vs in values.items() for v in vs] + [(b'{"payload": [1]}',), (None,)], "value binary")
    got = {r.field: (r.sample_type, r.n_values, r.n_lost) for r in schema_losses(messages, schema_from_sample(spark, str(tmp_path / "sample.json"))).collect()}
    assert got == {
        "whole": ("integer", 7, 5), "part": ("number", 6, 2), "text": ("text", 4, 0), "list": ("array", 1, 1), "unseen": ("integer", 0, 0),
        "Whole": (None, 1, 1), "void": (None, 0, 0),
    }


def test_filtered_messages_are_parsed_once(spark):
    messages = spark.createDataFrame([(b"{}", 0, 0)], "value binary, partition int, offset long")
    plan = normalize(messages).where("record_id > 0 AND symbol = 'A'")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
