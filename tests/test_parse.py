from pyspark.sql import functions as F

from nightwatch.operators import parse
from tests.helpers import payload, record, records


def _parsed(spark, rows):
    return {(r.partition, r.offset): r for r in parse.parse_json_logs(records(spark, rows)).collect()}


def test_payload_variants(spark):
    # Payloads below are made up for the test, including deliberately damaged ones.
    rows = [
        record(1, payload(0, destination_port="22", bytes=1.5)),
        record(2, '{"timestamp":"2026-03-02T12:00:00.123456789+02:00","source_ip":12345}'),
        record(3, '{"timestamp":1772452800,"source_ip":"10.0.0.1"}'),
        record(4, '{"timestamp":"garbage","source_ip":"10.0.0.1","extra":{"a":1}}'),
        record(5, '[{"source_ip":"10.0.0.1"}]'),
        record(6, '{"source_ip":"10.0.0.1"'),
        record(7, ""),
        record(8, None),
        record(9, '{"Source_IP":"10.0.0.1"}'),
        record(10, b'{"source_ip":"10.0.0.\xff","message":"caf\xc3\xa9 \xe2\x9c"}'),
        record(10, b'{"source_ip":"10.0.0.\xff","message":"caf\xc3\xa9 \xe2\x9c"}'),
    ]
    got = _parsed(spark, rows)
    assert set(got) == {(0, 1), (0, 2), (0, 3), (0, 4), (0, 10)}
    assert got[(0, 1)].destination_port is None and got[(0, 1)].bytes is None and got[(0, 1)].source_port == 40000
    assert got[(0, 2)].source_ip == "12345"
    assert str(got[(0, 2)].timestamp) == "2026-03-02 10:00:00.123456"
    assert str(got[(0, 3)].timestamp) == "2026-03-02 12:00:00"
    assert got[(0, 4)].timestamp is None and got[(0, 4)].hour_of_day is None
    assert got[(0, 10)].source_ip == "10.0.0.�"
    assert got[(0, 10)].message == "café �"


def test_valid_and_quarantine_partition_the_records(spark):
    # Made-up records: one good, one without time, one far ahead of the broker, one not JSON.
    rows = [
        record(1, payload(0)),
        record(2, payload(0, timestamp=None)),
        record(3, payload(0, timestamp=1772452800000)),
        record(4, "not json"),
        record(5, None),
        record(6, {"source_ip": None}),
        record(7, payload(3599)),
        record(8, payload(3601)),
    ]
    df = records(spark, rows)
    valid = {r.offset for r in parse.read_valid_logs(df).collect()}
    bad = {r.offset: r.reason for r in parse.quarantine_bad_records(df).collect()}
    assert valid == {1, 7}
    assert bad == {2: "no_time", 3: "time_ahead", 4: "not_object", 5: "null_value", 6: "no_source", 8: "time_ahead"}


def test_envelope_keeps_text_as_is(spark):
    rows = [record(1, b" a\xffb ", key=b" K\xfe"), record(2, None, key=None)]
    got = {r.offset: r for r in parse.decode_envelope(records(spark, rows)).collect()}
    assert got[1].log_data == " a�b " and got[1].log_key == " K�"
    assert got[2].log_data is None and got[2].log_key is None


def test_time_zone_parameter(spark):
    df = records(spark, [record(1, payload(0))])
    row = parse.parse_json_logs(df, timezone="Asia/Tokyo").select("hour_of_day", F.col("day_of_week")).first()
    assert row.hour_of_day == 21 and row.day_of_week == 2


def test_only_whole_objects_and_exact_times_count(spark):
    # Payloads made up for the test, deliberately damaged.
    broken = ['{"source_ip":"a"} x', '{"source_ip":"a"}{"source_ip":"b"}', '{"source_ip":"a"},{"source_ip":"b"}',
              '{"source_ip":"a"}] x', "{'source_ip':'a'}", '{"source_ip":"a\tb"}', "null", "5"]
    times = ['"2026-03-02T12:00:00"', '"2026-03-02"', '"2026"', '"12:00:00"', '"1772452800"', "1772452800500000000",
             "1772452800.5"]
    rows = [record(i, text) for i, text in enumerate(broken)]
    rows += [record(100 + i, '{"source_ip":"a","timestamp":%s}' % time) for i, time in enumerate(times)]
    rows.append(record(200, '{"source_ip":{"x":1},"timestamp":1772452800}'))
    got = _parsed(spark, rows)
    assert {at for _, at in got} == {100 + i for i in range(len(times))}
    assert [got[(0, 100 + i)].timestamp is None for i in range(len(times))] == [True] * 6 + [False]
    assert str(got[(0, 106)].timestamp) == "2026-03-02 12:00:00.500000"
    reasons = {r.offset: r.reason for r in parse.quarantine_bad_records(records(spark, rows)).collect()}
    assert reasons == {**{i: "not_object" for i in range(len(broken))}, **{100 + i: "no_time" for i in range(6)},
                       200: "no_source"}


def test_text_fields_keep_brackets_but_not_objects(spark):
    # Payloads made up for the test.
    rows = [
        record(1, payload(0, source="[fe80::1]", message="{not json", action='{"a":1}')),
        record(2, payload(0, message={"x": 1}, action=["DENY"], destination_ip=12)),
        record(3, '{"source_ip":["10.0.0.1"],"timestamp":1772452800}'),
        record(4, '{"source_ip":"a","bytes":NaN,"timestamp":1772452800}'),
        record(5, '{"source_ip":"a","timestamp":"2026-03-02T12:00:00+0200"}'),
    ]
    got = _parsed(spark, rows)
    assert {at for _, at in got} == {1, 2, 5}
    first, second = got[(0, 1)], got[(0, 2)]
    assert (first.source_ip, first.message, first.action) == ("[fe80::1]", "{not json", '{"a":1}')
    assert (second.message, second.action, second.destination_ip) == (None, None, "12")
    assert str(got[(0, 5)].timestamp) == "2026-03-02 10:00:00"
    reasons = {r.offset: r.reason for r in parse.quarantine_bad_records(records(spark, rows)).collect()}
    assert reasons == {3: "no_source", 4: "not_object"}
