"""CSV scoring input: every quoting case, column order, and rows that can't be read. All rows are made up for the tests."""

from __future__ import annotations

import csv

import pytest

from streamfit.plans import scoring
from streamfit.sources.csv_files import SCORING_COLUMNS, read_csv
from streamfit.sources.tables import SCHEMAS, read_table
from tests.conftest import same_value

ADDRESSES = ['plain', 'a, b', 'say "x", then "y"', '"', '""', 'ends in \\', '\\"mixed\\",', 'two\nlines', 'three\r\nmore\n\nlines',
             'lone\rreturn', ' padded ', '', 'Übergang 日本', "x" * 70_000]


def written(path, header, rows, **options):
    with open(path, "w", encoding="utf-8", newline="") as f:
        out = csv.writer(f, lineterminator=options.pop("lineterminator", "\n"))
        out.writerow(header)
        out.writerows(rows)
    return str(path)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_fields_come_back_as_written(spark, tmp_path, end):
    rows = [(i, a, "2012-03-04 05:06:07", "PARK", -122.4000000000001, "NaN", "extra") for i, a in enumerate(ADDRESSES)]
    path = written(tmp_path / "a.csv", ["ID", "Address", "Dates", "PdDistrict", "X", "Y", "DayOfWeek"], rows, lineterminator=end)
    got = sorted(read_csv(spark, path, SCORING_COLUMNS).collect())
    assert [r.address or "" for r in got] == ADDRESSES
    assert all(r.problem is None and r.x == -122.4000000000001 and r.y != r.y and r.dates.hour == 5 for r in got)


def test_unreadable_rows_are_kept_with_their_problem(spark, tmp_path):
    (tmp_path / "b.csv").write_text("X,Y,Id,Dates,DayOfWeek,PdDistrict,Address,More\n"
                                    "1,2,3,2012-03-04 05:06:07,Monday,PARK,a,m\n1,2,4,,,,,\n1,2,5\n1,2,x,,,,,\n1,2,7,soon,,,,\n"
                                    "1,2,8,,,,,,,9\n", encoding="utf-8")
    got = read_csv(spark, str(tmp_path / "b.csv"), SCORING_COLUMNS).collect()
    assert [(r.id, r.problem) for r in got] == [(3, None), (4, None), (5, "field_count"), (None, "bad_value"), (7, "bad_value"),
                                               (8, "field_count")]
    with pytest.raises(ValueError, match="DayOfWeek"):
        read_csv(spark, written(tmp_path / "c.csv", ["Id", "Dates"], []), {"a": ("DayOfWeek", "string")})


def test_types_are_inferred_on_request(spark, tmp_path):
    path = written(tmp_path / "d.csv", ["n", "v", "t"], [(1, 1.5, "a"), (2, "", "b")])
    got = read_csv(spark, path)
    assert got.dtypes == [("n", "int"), ("v", "double"), ("t", "string"), ("problem", "string")]
    assert [tuple(r) for r in got.collect()] == [(1, 1.5, "a", None), (2, None, "b", None)]


def test_a_file_scores_like_the_table(spark, small_dir, tmp_path):
    table = read_table(spark, small_dir, "scoring_incidents").collect()
    assert SCHEMAS["scoring_incidents"].startswith("id ")
    rows = [(r.address + ADDRESSES[i % 12], r.y, r.x, r.id, r.pd_district, r.dates, r.day_of_week) for i, r in enumerate(table)]
    path = written(tmp_path / "e.csv", ["Address", "Y", "X", "Id", "PdDistrict", "Dates", "DayOfWeek"],
                   [["" if v is None else "NaN" if v != v else v for v in row] for row in rows])
    got = sorted(map(tuple, scoring.score_csv(spark, small_dir, path).collect()))
    want = sorted(map(tuple, scoring.batch_score_saved_models(spark, small_dir).collect()))
    assert len(got) == len(want) > 0
    assert all(same_value(a, b) for a, b in zip(got, want))
