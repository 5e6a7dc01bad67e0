"""Stream decoding against a plain-Python decoder, and the stream job against its batch replay."""

from __future__ import annotations

import json
import math
import re

import duckdb
import numpy as np
import pytest

from streamfit.operators import envelopes
from streamfit.plans import stream_tables as S
from streamfit.plans import streaming_jobs as J
from streamfit.presets import FRAME_SEPARATOR
from tests.conftest import assert_same_rows


def _lines(data_dir):
    rows = duckdb.sql(f"SELECT DISTINCT line_id, batch_id, value FROM '{data_dir}/incident_lines.parquet'").fetchall()
    return rows


def _vocab(data_dir, table):
    return {n: c for c, n in duckdb.sql(f"SELECT code, name FROM '{data_dir}/{table}.parquet'").fetchall()}


def _decode_in_python(data_dir):
    """Records and rejects decoded with Python's json module (duplicate keys kept, order kept)."""
    offense, district = _vocab(data_dir, "offense_codes"), _vocab(data_dir, "district_codes")
    records, rejects = [], []
    for line_id, batch_id, value in _lines(data_dir):
        for frame_no, frame in enumerate(value.split(FRAME_SEPARATOR)):
            if frame.strip() == "":
                continue
            try:
                obj, end = json.JSONDecoder(object_pairs_hook=lambda p: p).raw_decode(frame.lstrip())
                ok = frame.lstrip()[end:].strip() == "" and isinstance(obj, list) and all(isinstance(v, list) for _, v in obj)
            except ValueError:
                ok = False
            if not ok:
                rejects.append((line_id, batch_id, frame_no, None, None, "malformed_frame"))
                continue
            for pos, (key, rec) in enumerate(obj):
                row_id = int(key) if re.fullmatch(r"[+-]?\d+", key) else None
                fields = {k: v for k, v in rec}
                keys = sorted(k for k, _ in rec)
                reason = None
                if keys != [f"f{i}" for i in range(9)]:
                    reason = "field_count"
                else:
                    d = fields["f0"]
                    if not (isinstance(d, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", d) and _real_time(d)):
                        reason = "bad_date"
                    elif fields["f1"] not in offense:
                        reason = "unknown_category"
                    elif fields["f4"] not in district:
                        reason = "unknown_district"
                    elif not (_number(fields["f7"]) and _number(fields["f8"])):
                        reason = "bad_coordinate"
                if reason is None:
                    records.append((line_id, batch_id, frame_no, pos, row_id, offense[fields["f1"]], district[fields["f4"]]))
                else:
                    rejects.append((line_id, batch_id, frame_no, pos, row_id, reason))
    return records, rejects


def _real_time(text):
    import datetime
    try:
        datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def _number(v):
    if isinstance(v, bool) or v is None:
        return False
    if isinstance(v, (int, float)):
        return math.isfinite(float(v))
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", v):
        return math.isfinite(float(v))
    return False


@pytest.mark.parametrize("which", ["small", "odd"])
def test_decode_matches_python_decoder(spark, small_dir, which):
    import os
    d = small_dir if which == "small" else os.path.join(os.path.dirname(small_dir), "odd")
    want_records, want_rejects = _decode_in_python(d)
    got = S.decode_incident_records(spark, d).select("line_id", "batch_id", "frame_no", "pos", "row_id", "label", "pddis")
    assert_same_rows(got.collect(), want_records, 4)
    assert_same_rows(S.validate_incident_records(spark, d).collect(), want_rejects, 3)


def test_frames_rejoin_to_lines(spark, small_dir):
    frames = S.split_frames(spark, small_dir).collect()
    by_line = {}
    for r in sorted(frames, key=lambda r: (r["line_id"], r["frame_no"])):
        by_line.setdefault(r["line_id"], []).append(r["frame"])
    for line_id, _, value in _lines(small_dir):
        assert FRAME_SEPARATOR.join(by_line[line_id]) == value


def test_awkward_frames(spark):
    # Made-up envelopes covering the awkward shapes of received lines.
    rows = [
        (1, 0, '{"1":{"f0":"a"}}' + FRAME_SEPARATOR + '{"2":{"f0":"b"}}'),
        (2, 0, '{"1":{"a":1}}{"2":{"b":2}}'),
        (3, 0, '{}'),
        (4, 0, ''),
        (5, 0, '{"1":{"a":1}'),
        (6, 0, '{"7":{"a":1},"7":{"b":2}}'),
        (7, 0, '{"1":5}'),
        (8, 0, '{"x":{"a":null}}'),
        (9, 0, 'a}}b'),
    ]
    lines = spark.createDataFrame(rows, "line_id BIGINT, batch_id BIGINT, value STRING")
    parsed = envelopes.parse_frames(envelopes.split_frames(lines))
    status = {(r["line_id"], r["frame_no"]): r["status"] for r in parsed.collect()}
    assert status[(1, 0)] == status[(1, 1)] == "accepted"
    assert status[(2, 0)] == "malformed" and status[(5, 0)] == "malformed" and status[(7, 0)] == "malformed"
    assert status[(3, 0)] == "empty" and status[(4, 0)] == "empty" and status[(9, 0)] == "malformed"
    recs = envelopes.explode_records(parsed).collect()
    seven = sorted((r["pos"], r["row_id"]) for r in recs if r["line_id"] == 6)
    assert seven == [(0, 7), (1, 7)]
    x = [r for r in recs if r["line_id"] == 8][0]
    assert x["row_id"] is None and x["fields"] == {"a": None} and x["n_fields"] == 1


def test_stream_job_equals_batch_replay(spark, small_dir):
    streamed = J.stream_train_naive_bayes(spark, small_dir).collect()
    replay = S.naive_bayes_stream_accuracy(spark, small_dir).collect()
    assert_same_rows(streamed, replay, 1)


def test_restart_equals_uninterrupted_run(spark, small_dir):
    restarted = J.restart_stream_training(spark, small_dir, stop_after=2).collect()
    full = S.naive_bayes_state_by_batch(spark, small_dir)
    last = full.agg({"batch_id": "max"}).first()[0]
    want = full.where(f"batch_id = {last}").drop("batch_id").collect()
    assert_same_rows(restarted, want, 1)


def test_naive_bayes_state_is_additive(spark, small_dir):
    state = S.naive_bayes_state_by_batch(spark, small_dir).collect()
    split = S.split_records(spark, small_dir).where("NOT holdout").collect()
    last = max(r["batch_id"] for r in state)
    for r in [r for r in state if r["batch_id"] == last]:
        mine = [s for s in split if s["label"] == r["label"]]
        assert r["n_c"] == len(mine)
        assert np.isclose(r["sum_s0"], sum(s["s0"] for s in mine))


def test_restart_does_not_decode_again(spark, small_dir, monkeypatch):
    calls, decode = [], envelopes.decode_lines
    monkeypatch.setattr(envelopes, "decode_lines", lambda *args: calls.append(1) or decode(*args))
    J.restart_stream_training(spark, small_dir, stop_after=2)
    assert len(calls) == 1
