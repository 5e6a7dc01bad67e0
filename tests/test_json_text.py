"""Frames and records as received: strict reading, exact text, recovery and the summary of rejects. All input is made up."""

from __future__ import annotations

import json

import pytest

from streamfit.operators import envelopes
from streamfit.operators.json_text import members, objects
from streamfit.plans import stream_tables, streaming_jobs
from streamfit.session import new_run_dir
from streamfit.sources.tables import SCHEMAS, read_table

GOOD = ('{"f0":"2014-05-01 10:00:00","f1":"ASSAULT","f2":"d","f3":"Thursday","f4":"MISSION","f5":"NONE","f6":"a","f7":-122.4500,'
        ' "f8":3.77e1}')
BAD = '{ "f1" : "assault","f0":"2014-05-01 10:00:00", "f2":"\\u00e9\\"}","f3":"","f4":"MISSION","f5":"","f6":"a","f7":1E2,"f8":"7" }'


def test_members_end_where_they_end():
    text = '  {"a" : 1e3 , "b":{"x":[1,{"y":"}"}]},"a":null}  '
    found, whole, count = objects(text)
    assert whole and count == 1
    assert [(m.key, text[m.start:m.end]) for m in found] == [("a", "1e3"), ("b", '{"x":[1,{"y":"}"}]}'), ("a", "null")]
    assert members('{"a":{},"b":{"c"', 0) == ([("a", 5, 7)], None)


@pytest.mark.parametrize("text", ["{'a':{}}", '{"a":NaN}', '{"a":01}', '{"a":{},}', '{a:{}}', '{"a":{}} x', '{"a":"\t"}', '{"a":+1}',
                                  '{"a" {}}', '{"a":-Infinity}', '{"a":1.}', "[", '{1:{}}', '{"a":' * 5000])
def test_anything_but_strict_json_is_refused(text):
    assert objects(text)[1] is False


def frames(spark, texts):
    rows = spark.createDataFrame([(i, i % 3, t) for i, t in enumerate(texts)], "line_id long, batch_id long, value string")
    return envelopes.parse_frames(envelopes.split_frames(rows))


def test_status_and_values_as_written(spark):
    texts = ["", " \n", "{}", " { } ", '{"1":{"a":-122.4500,"b":1e3,"c":null,"d":"\\u0041 x","e":[1, 2],"f":true,"a":2}, "x":{}}',
             '{"1":{"a":1}}{"2":{}}', '{"1":3}', '{"1":{}', '{"1":{}}}\\}{"1":{}}']
    parsed = frames(spark, texts)
    status = [r.status for r in parsed.orderBy("line_id", "frame_no").collect()]
    assert status == ["empty"] * 4 + ["accepted"] + ["malformed"] * 3 + ["accepted"] * 2
    rows = envelopes.explode_records(parsed).where("line_id = 4").orderBy("pos").collect()
    assert [(r.pos, r.row_id, r.n_fields, r.fields) for r in rows] == [
        (0, 1, 6, {"a": "2", "b": "1e3", "c": None, "d": "A x", "e": "[1, 2]", "f": "true"}), (1, None, 0, {})]


def test_repeated_and_unsorted_keys_of_plain_records(spark):
    text = '{"1":{"b":"x","a":-0.50,"b":null},"1":{"a":1E2}}'
    rows = envelopes.explode_records(frames(spark, [text])).orderBy("pos").collect()
    assert [(r.row_id, r.fields) for r in rows] == [(1, {"b": None, "a": "-0.50"}), (1, {"a": "1E2"})]


def test_long_lines_reach_python_in_small_groups(spark):
    """Arrow batches hold thousands of rows, so with them a task's memory would grow with the length of its lines."""
    plan = frames(spark, ["{}"])._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


@pytest.fixture(scope="module")
def data_dir(spark, small_dir):
    path = new_run_dir(spark, "rejects")
    for name in ("offense_codes", "district_codes"):
        read_table(spark, small_dir, name).write.parquet(f"{path}/{name}.parquet")
    texts = ['{"1":%s,"2":%s}' % (GOOD, BAD), '{"3":%s}{"4":%s, "5":%s,"6":{"f0":1' % (GOOD, BAD, GOOD), '{"7":{"f0":1}, "8":%s}' % GOOD,
             '{"9":%s,"10":%s}' % (BAD, BAD), "{}", '{"1":4,"2":%s' % GOOD]
    lines = [(i, i // 2, None, t) for i, t in enumerate(texts)]
    spark.createDataFrame(lines + lines[:2], SCHEMAS["incident_lines"]).write.parquet(f"{path}/incident_lines.parquet")
    return path


def test_rejects_keep_the_text_as_received(spark, data_dir):
    got = {(r.batch_id, r.reason): (r.n, r.example) for r in streaming_jobs.stream_rejects_by_reason(spark, data_dir).collect()}
    assert got == {(0, "unknown_category"): (1, BAD), (1, "unknown_category"): (2, BAD), (1, "field_count"): (1, '{"f0":1}'),
                   (0, "malformed_frame"): (1, '{"3":%s}{"4":%s, "5":%s,"6":{"f0":1' % (GOOD, BAD, GOOD)),
                   (2, "malformed_frame"): (1, '{"1":4,"2":%s' % GOOD)}
    assert json.loads(BAD)["f2"] == 'é"}'


def test_whole_records_of_broken_frames_are_recovered(spark, data_dir):
    out = new_run_dir(spark, "recovered")
    for _ in range(2):
        got = sorted(map(tuple, stream_tables.recover_malformed_frames(spark, data_dir, out).collect()))
        assert sorted(r.row_id for r in spark.read.parquet(out).collect()) == [2, 3, 5]
    assert [r[:5] + r[7:] for r in got] == [(1, 0, 0, 0, 3, None), (1, 0, 1, 0, 4, "unknown_category"), (1, 0, 2, 0, 5, None),
                                           (5, 0, 0, 2, 2, None)]
    assert [r[5] is None for r in got] == [r[6] is None for r in got] == [False, True, False, False]
