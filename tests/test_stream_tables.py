"""Per-batch jobs over the stream, recomputed in plain Python from the valid records."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from streamfit.plans import stream_tables, streaming_jobs


@pytest.fixture(scope="module")
def records(spark, small_dir):
    return stream_tables.decode_incident_records(spark, small_dir).collect()


@pytest.fixture(scope="module")
def batches(records):
    found = defaultdict(list)
    for r in records:
        found[r.batch_id].append(r)
    return found


def test_bounds_sizes_and_updates(spark, small_dir, batches):
    bounds = {r.batch_id: tuple(r)[1:] for r in stream_tables.coordinate_bounds_per_batch(spark, small_dir).collect()}
    assert bounds == {b: (len(rs), min(r.x for r in rs), max(r.x for r in rs), min(r.y for r in rs), max(r.y for r in rs))
                      for b, rs in batches.items()}
    sizes = {r.batch_id: r for r in stream_tables.stream_batch_sizes(spark, small_dir).collect()}
    lines = Counter(r.batch_id for r in stream_tables.lines(spark, small_dir).collect())
    rejected = Counter(r.batch_id for r in stream_tables.validate_incident_records(spark, small_dir).collect() if r.pos is not None)
    assert {b: s.n_lines for b, s in sizes.items()} == lines
    assert all(s.n_valid == len(batches[b]) and s.n_records == s.n_valid + rejected[b] for b, s in sizes.items())
    updates = {r.batch_id: r.has_update for r in stream_tables.skip_empty_batches(spark, small_dir).collect()}
    assert updates == {b: bool(batches[b]) for b in lines}


def test_class_counts_preview_and_seeds(spark, small_dir, batches):
    held = {(r.line_id, r.frame_no, r.pos): r.holdout for r in stream_tables.stream_holdout_split(spark, small_dir).collect()}
    want = Counter((b, r.label, held[r.line_id, r.frame_no, r.pos]) for b, rs in batches.items() for r in rs)
    for r in stream_tables.class_counts_per_batch(spark, small_dir).collect():
        assert (r.n_train, r.n_val) == (want[r.batch_id, r.label, False], want[r.batch_id, r.label, True])
    shown = defaultdict(list)
    for r in stream_tables.preview_feature_batch(spark, small_dir, 7).collect():
        shown[r.batch_id].append((r.row_id is not None, r.row_id or 0, r.line_id, r.frame_no, r.pos))
    place = lambda r: (r.row_id is not None, r.row_id or 0, r.line_id, r.frame_no, r.pos)
    assert {b: sorted(rows) for b, rows in shown.items()} == {b: sorted(map(place, rs))[:7] for b, rs in batches.items() if rs}
    seeds = stream_tables.seed_table(spark, small_dir).count()
    both = Counter((r.batch_id, r.is_seed) for r in stream_tables.union_seed_rows(spark, small_dir).collect())
    assert both == Counter({(b, s): seeds if s else len(rs) for b, rs in batches.items() if rs for s in (False, True)})


def test_centroids_absorb_every_training_record(spark, small_dir, batches):
    held = Counter((r.batch_id, r.holdout) for r in stream_tables.stream_holdout_split(spark, small_dir).collect())
    weight = defaultdict(float)
    for r in streaming_jobs.kmeans_stream_centres(spark, small_dir).collect():
        assert len(r.centre) == 4
        weight[r.batch_id] += r.weight
    learned = 0
    for b in sorted(b for b, rs in batches.items() if rs):
        learned += held[b, False]
        assert weight[b] == pytest.approx(learned)


def test_seeded_rows_start_from_records_decoded_once(spark, small_dir):
    """Without staged records every use of a batch's rows, bounds or ids would decode the received lines again."""
    plan = stream_tables.union_seed_rows(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
