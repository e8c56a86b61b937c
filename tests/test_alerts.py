import datetime as dt

import pytest
from pyspark.sql import functions as F

from coinstream.operators import alerts as A
from coinstream.plans import alerts as AL
from tests.compare import assert_same_rows, duck

CASES = [
    (AL.price_crash_alert, AL.PRICE_CRASH_ALERT_SQL),
    (AL.ingestion_stalled_alert, AL.INGESTION_STALLED_ALERT_SQL),
    (AL.service_down_alert, AL.SERVICE_DOWN_ALERT_SQL),
    (AL.airflow_absent_alert, AL.AIRFLOW_ABSENT_ALERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_match_sql(spark, data_root, job, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same_rows(job(spark, base), duck(base), sql)


def test_hold_sequence(spark):
    # true, false, true, true on minute ticks with a one-minute hold
    t0 = dt.datetime(2026, 1, 1)
    evals = spark.createDataFrame(
        [(t0 + dt.timedelta(minutes=i), c) for i, c in enumerate([True, False, True, True])],
        "eval_ts timestamp, firing_condition boolean")
    got = [r["state"] for r in A.hold_states(evals, [], 60, 60).orderBy("eval_ts").collect()]
    assert got == ["pending", "normal", "pending", "firing"]


def test_crash_threshold_edges(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [(1, "bitcoin", t0, -10.0), (2, "bitcoin", t0 + dt.timedelta(minutes=1), -10.0001),
            (3, "ether", t0 + dt.timedelta(minutes=2), -50.0)]
    prices = spark.createDataFrame(rows, "id bigint, asset_id string, ingestion_timestamp timestamp, "
                                         "change_percent_24h double")
    got = [(r["firing_condition"], r["state"]) for r in A.price_crash(prices).orderBy("eval_ts").collect()]
    assert got == [(False, "normal"), (True, "pending"), (True, "firing")]


def test_transitions_cover_disappearing_series(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [("a", "x", t0, "pending"), ("a", "x", t0 + dt.timedelta(seconds=15), "firing")]
    states = spark.createDataFrame(rows, "job string, instance string, eval_ts timestamp, state string")
    got = A.transitions(states, ["job", "instance"], 15, F.lit(t0 + dt.timedelta(minutes=5))).orderBy(
        "eval_ts").collect()
    assert [(r["from_state"], r["to_state"]) for r in got] == [
        ("normal", "pending"), ("pending", "firing"), ("firing", "normal")]


@pytest.mark.parametrize("job,sql", [(AL.alert_transitions, AL.ALERT_TRANSITIONS_SQL),
                                     (AL.annotated_alerts, AL.ANNOTATED_ALERTS_SQL)],
                         ids=["alert_transitions", "annotated_alerts"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alert_tables_match_sql(spark, data_root, job, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same_rows(job(spark, base), duck(base), sql)


def test_notifications_follow_firing_changes(spark, data_root):
    rows = AL.alert_notifications(spark, f"{data_root}/sf0.01").collect()
    assert rows
    for r in rows:
        assert r["kind"] in {"firing", "changed", "resolved", "repeat"}
        assert (r["n_alerts"] == 0) == (r["kind"] == "resolved")
    by_name = {}
    for r in sorted(rows, key=lambda r: r["notify_ts"]):
        by_name.setdefault(r["alertname"], []).append(r)
    for seq in by_name.values():
        assert seq[0]["kind"] == "firing"


def test_notifications_brute_force(spark):
    from coinstream.operators.alerts import notifications
    t0 = dt.datetime(2026, 1, 1)
    minute = dt.timedelta(minutes=1)
    # firing rows: a group that fires for 2.5 hours then resolves, and a second alert that changes members
    rows = [("Crash", None, t0 + i * minute) for i in range(150)]
    rows += [("Down", "a:1", t0 + i * dt.timedelta(seconds=15)) for i in range(4)]
    rows += [("Down", "b:2", t0 + dt.timedelta(seconds=30) + i * dt.timedelta(seconds=15)) for i in range(4)]
    firing = spark.createDataFrame(rows, "alertname string, instance string, eval_ts timestamp")
    end = F.lit(t0 + dt.timedelta(days=1))
    got = sorted((r["alertname"], r["notify_ts"], r["kind"], tuple(r["alerts"]))
                 for r in notifications(firing, {"Crash": 60, "Down": 15}, {"Crash": end, "Down": end}).collect())
    wait = dt.timedelta(seconds=10)
    want = [("Crash", t0 + wait, "firing", ("",)), ("Crash", t0 + dt.timedelta(hours=1) + wait, "repeat", ("",)),
            ("Crash", t0 + dt.timedelta(hours=2) + wait, "repeat", ("",)),
            ("Crash", t0 + 150 * minute + wait, "resolved", ()),
            ("Down", t0 + wait, "firing", ("a:1",)),
            ("Down", t0 + dt.timedelta(seconds=30) + wait, "changed", ("a:1", "b:2")),
            ("Down", t0 + dt.timedelta(seconds=60) + wait, "changed", ("b:2",)),
            ("Down", t0 + dt.timedelta(seconds=90) + wait, "resolved", ())]
    assert got == sorted(want)
