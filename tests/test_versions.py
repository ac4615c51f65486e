"""Current-version reduction against a brute-force Python version, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

from salesmart.operators import versions as versions_module
from salesmart.operators.versions import latest_versions
from salesmart.schemas import ORDER_LINE_SCHEMA
from tests.builders import line

T0 = dt.datetime(2020, 1, 1)


def brute_force(rows):
    by_key = {}
    for r in set(rows):
        by_key.setdefault(r[0], []).append(r)
    current, conflicted = [], set()
    for key, versions in by_key.items():
        latest = max(v[-1] for v in versions)
        top = {v for v in versions if v[-1] == latest}
        if len(top) == 1:
            current.append(top.pop())
        else:
            conflicted.add(key)
    return sorted(current, key=repr), conflicted


def test_hand_picked_cases(spark):
    rows = [
        line(1),                                                    # single version
        line(2), line(2),                                           # exact repeat counts once
        line(3, sales=1), line(3, sales=2, loaded_at=T0.replace(year=2022)),  # later correction wins
        line(4, sales=1, loaded_at=T0), line(4, sales=2, loaded_at=T0),        # tie of different rows
        line(5, city=None, postal_code=None), line(5, city=None, postal_code=None),  # NULLs equal
        line(6, sales=9, loaded_at=T0.replace(year=2019)), line(6, sales=1, loaded_at=T0),
        line(6, sales=2, loaded_at=T0),                             # older version plus a tie
        line(7, sales=1, loaded_at=T0), line(7, sales=2, loaded_at=T0),
        line(7, sales=3, loaded_at=T0.replace(year=2023)),          # tie resolved by a later version
    ]
    v = latest_versions(spark.createDataFrame(rows, ORDER_LINE_SCHEMA))
    current = {r.row_id: r for r in v.current.collect()}
    assert sorted(current) == [1, 2, 3, 5, 7]
    assert current[3].sales == 2 and current[7].sales == 3
    quarantined = sorted(r.row_id for r in v.quarantine.collect())
    assert quarantined == [4, 4, 6, 6, 6]


def test_random_against_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for _ in range(3000):
        rows.append(line(rnd.randint(1, 400), sales=rnd.choice([1, 2, None]),
                         city=rnd.choice(["X", "x", " X", None]),
                         loaded_at=T0 + dt.timedelta(days=rnd.randint(0, 3))))
    rows += rows[:300]
    df = spark.createDataFrame(rows, ORDER_LINE_SCHEMA).repartition(7)
    v = latest_versions(df)
    expected, conflicted = brute_force(rows)
    got = sorted([tuple(r) for r in v.current.collect()], key=repr)
    assert got == expected
    assert {r.row_id for r in v.quarantine.collect()} == conflicted


def test_rows_differing_only_in_which_column_is_null_conflict(spark):
    rows = [line(1, city="X", state=None), line(1, city=None, state="X"), line(2, loaded_at=None), line(2, sales=5)]
    versions = latest_versions(spark.createDataFrame(rows, ORDER_LINE_SCHEMA), columns=["sales"])
    assert [tuple(r) for r in versions.current.collect()] == [(2, 5)]
    assert [r.row_id for r in versions.quarantine.collect()] == [1, 1]


def test_lines_delivered_once_stay_where_they_were_read(spark, tmp_path):
    rows = [line(i) for i in range(1, 50)] + [line(3, sales=2, loaded_at=T0.replace(year=2022)), line(4, sales=7)]
    spark.createDataFrame(rows, ORDER_LINE_SCHEMA).write.parquet(str(tmp_path / "lines"))
    versions = latest_versions(spark.read.parquet(str(tmp_path / "lines")))
    for found, count in ((versions.current, 48), (versions.quarantine, 2)):
        assert found.count() == count
        assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_more_repeated_keys_than_an_executor_holds(spark, monkeypatch):
    rows = [line(1), line(2), line(2, sales=5), line(3), line(3), line(None, sales=1), line(None, sales=1), line(4, sales=None)]
    df = spark.createDataFrame(rows, ORDER_LINE_SCHEMA)
    results = []
    for held in (versions_module.HELD_KEYS, 0):
        monkeypatch.setattr(versions_module, "HELD_KEYS", held)
        found = latest_versions(df, columns=["sales"])
        results.append([sorted(map(tuple, part.collect()), key=repr) for part in (found.current, found.quarantine)])
    assert results[0] == results[1]
    assert [r[0] for r in results[0][0]] == [1, 3, 4, None] and [r[0] for r in results[0][1]] == [2, 2]


def test_a_larger_table_has_its_keys_counted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(versions_module, "COUNTED_ROWS", 10)
    rows = spark.createDataFrame([(i % 70,) for i in range(95)] + [(None,)] * 5, "row_id long")
    again = versions_module.repeated_keys(rows, "row_id")
    plan = again._jdf.queryExecution().executedPlan().toString()
    assert ", 11), REPARTITION_BY_NUM" in plan and plan.count("Exchange") == 1
    assert sorted(r["row_id"] for r in again.collect()) == list(range(25))
