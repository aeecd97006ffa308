"""Field paths and types found in the messages themselves."""

from __future__ import annotations

from barflow.operators.messages import message_fields


def test_every_path_with_its_widest_type(spark):
    # Messages made up for the test, some of them deliberately broken.
    texts = [
        '{"payload": {"record_id": 1, "volume": 5, "Volume": "5", "ok": true, "none": null}}',
        '{"payload": {"record_id": 2, "volume": 5.5, "ok": 1}}',
        '{"payload": "text", "schema": {"fields": [{"type": "long"}, [1]]}}',
        '[{"other": 1}]', '{"cut": ', '{"bad": NaN}', "", None,
    ]
    rows = [(None if t is None else bytearray(t.encode()),) for t in [*texts]] + [(bytearray(b'{"x": "\xff"}'),)]
    got = {r.path: r.type for r in message_fields(spark.createDataFrame(rows, "value binary")).collect()}
    assert got == {
        "payload": "string", "payload.record_id": "long", "payload.volume": "double", "payload.Volume": "string",
        "payload.ok": "string", "payload.none": "string", "schema.fields": "array", "schema.fields[]": "array", "schema.fields[].type": "string",
    }
