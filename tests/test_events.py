"""Tests for notification and message decoding. The malformed payloads are synthetic."""

import pytest
from pyspark.errors import PySparkException

from tallyflow.events.messages import decode_messages
from tallyflow.events.notifications import decode_file_events
from tallyflow.sources.lake import SCHEMAS
from tests.lakes import START_TIME, encode_payload

VALID_PAYLOAD = '{"bucket": "b", "name": "n"}'
PAYLOADS_BY_OUTCOME = {
    "gs://b/n": [
        f" \n{VALID_PAYLOAD}\n",
        '{"name": 1, "bucket": "x", "name": "n", "bucket": "b"}',
        '{"n\\u0061me": "\\u006e", "bucket": "b", "more": [{"name": "x", "name": 1e999}], "_digest": []}',
    ],
    "gs://5/in/ż\U0001f642": ['{"bucket": "5", "name": "in\\/ż\\ud83d\\ude42"}'],
    "json": [
        *[
            " ",
            "null",
            "7",
            '"text"',
            f"[{VALID_PAYLOAD}]",
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD.replace('"', "'"),
        ],
        *[
            VALID_PAYLOAD + suffix
            for suffix in (
                "x",
                VALID_PAYLOAD,
                f",{VALID_PAYLOAD}",
                ",",
                "]}",
                ',{"_digest":"0"}]}',
            )
        ],
        *[
            VALID_PAYLOAD[:-1] + suffix
            for suffix in (
                ",}",
                ',"x":NaN}',
                ',"x":01}',
                ',"x":"\n"}',
                ',"name":"\\q"}',
            )
        ],
    ],
    "fields": [
        *["{}", '{"Bucket": "b", "name": "n"}', '{"bucket": "b", "x": {"name": "n"}}'],
        *[
            f'{VALID_PAYLOAD[:-1]}, "name": {value}}}'
            for value in ("null", '""', "5", "true", '["n"]')
        ],
        '{"bucket": "b", "name": {"a": 1, "a": 2}}',
    ],
}


def test_decode_file_events_returns_path_or_first_error(spark):
    expected = {
        encode_payload(text): outcome
        for outcome, texts in PAYLOADS_BY_OUTCOME.items()
        for text in texts
    }
    expected |= {
        None: "missing",
        "": "missing",
        encode_payload(b'{"name": "\xff"}'): "utf8",
    }
    expected |= dict.fromkeys(
        ["e30", "e30=\n", "e3 0=", "-_-_", "====", "e30=e30="], "base64"
    )
    events = spark.createDataFrame([(data,) for data in expected], "event_data string")
    rows = decode_file_events(events).collect()
    assert {row.event_data: row.path or row.error for row in rows} == expected
    assert all(
        (row.bucket, row.name, row.path) == (None,) * 3 for row in rows if row.error
    )


def test_decode_messages_raises_on_invalid_payload_by_default(spark):
    messages = spark.createDataFrame(
        [(7, START_TIME, START_TIME, b"\xffA")], SCHEMAS["topic_messages"]
    )
    with pytest.raises(PySparkException, match="message 7 isn't UTF-8"):
        decode_messages(messages).select("message_id").collect()
