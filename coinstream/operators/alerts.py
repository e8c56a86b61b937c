"""Alert rules evaluated as backtests over a grid of evaluation ticks.

Each rule is reduced to one row per (series, tick) without a cross join of
ticks and data:

* observations are bucketed to the first tick at or after them and reduced
  by a hash aggregate (map-side partials absorb hot series);
* a bucket influences a bounded number of later ticks (the lookback window
  divided by the step), so it is exploded to exactly those ticks and
  aggregated again;
* health samples, of which there are many series, are never multiplied: an ordered
  scan tells how long each one holds and when its run of the same state began, and
  only then does it become one row per tick;
* for the other rules the "held for" rule is exact on a regular grid: a condition fires at ``t``
  when it held at every tick of ``[t - hold, t]``, which is again a bounded
  explode and a count rather than an ordered scan of each series.

Missing ticks break a run because they contribute nothing to that count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstream.functions.timefn import MICROS_PER_SECOND, ceil_to, floor_to
from coinstream.operators.asof import asof_latest
from coinstream.operators.scan import in_chunks, last_marked, neighbours

TS = "ingestion_timestamp"
NORMAL, PENDING, FIRING = "normal", "pending", "firing"


def _us(seconds: int) -> int:
    return seconds * MICROS_PER_SECOND


def default_bounds(df: DataFrame, ts: str, step: int) -> DataFrame:
    """One row with the grid ticks containing the least and greatest ``ts``."""
    return df.agg(floor_to(F.min(ts), step).alias("start"), floor_to(F.max(ts), step).alias("end"))


def bounds(df: DataFrame, ts: str, step: int, start=None, end=None) -> DataFrame:
    """The default bounds with either end replaced; a ``start`` between two ticks moves to the next one."""
    b = default_bounds(df, ts, step)
    if start is not None:
        b = b.withColumn("start", ceil_to(F.lit(start).cast("timestamp"), step))
    if end is not None:
        b = b.withColumn("end", F.lit(end).cast("timestamp"))
    return b


def tick_grid(bounds_row: DataFrame, step: int, ticks_per_chunk: int = 5760) -> DataFrame:
    """Every multiple of ``step`` seconds from ``start`` to ``end`` inclusive.

    Generated in chunks: the one bounds row explodes to chunk numbers, which
    are spread over the cluster before each chunk explodes to its ticks.
    """
    s = F.unix_micros("start")
    last = F.floor((F.unix_micros("end") - s) / F.lit(_us(step))).cast("long")
    chunks = bounds_row.where(F.col("start").isNotNull() & (F.col("end") >= F.col("start"))).select(
        "start", last.alias("last"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor(last / ticks_per_chunk).cast("long"))).alias("c"))
    n = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    k = F.explode(F.sequence(F.col("c") * ticks_per_chunk,
                             F.least(F.col("c") * ticks_per_chunk + ticks_per_chunk - 1, F.col("last"))))
    return chunks.repartition(n, "c").select("start", k.alias("k")).select(
        F.timestamp_micros(F.unix_micros("start") + F.col("k") * F.lit(_us(step))).alias("eval_ts"))


def spread(df: DataFrame, at: str, count: int, step: int, name: str = "eval_ts") -> DataFrame:
    """Each row repeated at ``at``, ``at + step``, ..., ``count`` ticks in all."""
    k = F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("_k")
    shifted = F.timestamp_micros(F.unix_micros(at) + F.col("_k").cast("long") * F.lit(_us(step))).alias(name)
    return df.select("*", k).select(*[c for c in df.columns if c != name], shifted)


def hold_states(evals: DataFrame, keys: Sequence[str], step: int, hold: int) -> DataFrame:
    """Add ``state``: normal when the condition is false, firing once it held for ``hold`` seconds.

    Each row is spread to the ``hold / step`` following ticks and one hash
    aggregate per (series, tick) counts the true conditions that reach it and
    keeps the tick's own row, so no join back is needed.
    """
    need = hold // step + 1
    values = [c for c in evals.columns if c not in (*keys, "eval_ts")]
    spread_rows = spread(evals.select(*keys, F.col("eval_ts").alias("_t"), "firing_condition",
                                      F.struct(*values).alias("_own")), "_t", need, step)
    own = F.first(F.when(F.col("eval_ts") == F.col("_t"), F.col("_own")), ignorenulls=True)
    g = spread_rows.groupBy(*keys, "eval_ts").agg(
        F.count(F.when(F.col("firing_condition"), 1)).alias("_held"), own.alias("_own"))
    state = (F.when(~F.col("_own.firing_condition"), F.lit(NORMAL))
             .when(F.col("_held") >= need, F.lit(FIRING)).otherwise(F.lit(PENDING)))
    return g.where(F.col("_own").isNotNull()).select(*keys, "eval_ts", "_own.*", state.alias("state"))


def price_crash(prices: DataFrame, asset_id: str = "bitcoin", threshold: float = -10.0, start=None, end=None,
                step: int = 60, hold: int = 60) -> DataFrame:
    """Backtest: the asset's newest 24 h change strictly below ``threshold``, held ``hold`` seconds.

    The value at a tick is the change of the asset's newest row at or before
    it. Rows are first reduced to the newest per tick bucket (the first tick
    at or after them), then each tick looks up the newest bucket at or before
    it with the day-chunked as-of lookup, so no step orders the whole series
    in one task.
    """
    b = bounds(prices, TS, step, start, end)
    ticks = tick_grid(b, step)
    rows = prices.where((F.col("asset_id") == asset_id) & F.col(TS).isNotNull())
    newest = F.max_by(F.col("change_percent_24h"), F.struct(TS, "id"))
    buckets = rows.groupBy(ceil_to(F.col(TS), step).alias("b")).agg(newest.alias("value"))
    valued = asof_latest(ticks, buckets.withColumn("_one", F.lit(1)), [], "eval_ts", "b", "_one", "value", "value")
    evals = valued.select(
        "eval_ts", "value", F.coalesce(F.col("value") < F.lit(threshold), F.lit(False)).alias("firing_condition"))
    return hold_states(evals, [], step, hold).select("eval_ts", "value", "firing_condition", "state")


def ingestion_stalled(prices: DataFrame, start=None, end=None, window: int = 600, step: int = 60,
                      hold: int = 300) -> DataFrame:
    """Backtest: fewer than one row stamped in ``(t - window, t]``, held ``hold`` seconds."""
    b = bounds(prices, TS, step, start, end)
    ticks = tick_grid(b, step)
    per_bucket = prices.where(F.col(TS).isNotNull()).groupBy(ceil_to(F.col(TS), step).alias("b")).agg(
        F.count(F.lit(1)).alias("c"))
    reach = spread(per_bucket, "b", window // step, step).select("eval_ts", "c").where(
        F.col("eval_ts") <= b.select("end").scalar())
    counts = ticks.select("eval_ts", F.lit(0).cast("long").alias("c")).unionByName(reach)
    evals = counts.groupBy("eval_ts").agg(F.sum("c").cast("long").alias("n")).where(
        F.col("eval_ts") >= b.select("start").scalar())
    evals = evals.withColumn("firing_condition", F.col("n") < 1)
    return hold_states(evals, [], step, hold).select("eval_ts", "n", "firing_condition", "state")


SERIES = ["job", "instance"]


def service_down(samples: DataFrame, start=None, end=None, lookback: int = 300, step: int = 15,
                 hold: int = 60) -> DataFrame:
    """Backtest per (job, instance): the newest sample in ``(t - lookback, t]`` has ``up == 0``.

    A tick without a sample in the lookback gives no row and breaks the run.
    """
    b = bounds(samples, "ts", step, start, end)
    per_bucket = samples.groupBy(*SERIES, ceil_to(F.col("ts"), step).alias("b")).agg(
        F.max_by("up", F.struct("ts", "up")).cast("int").alias("up"))
    # a sample holds from its tick up to the next sample's, or to the end of the lookback
    linked = neighbours(in_chunks(per_bucket, SERIES, ["b"]), SERIES, ["b"], F.struct("b", "up"))
    down = F.col("up") == 0
    goes_on = (F.col("previous.up") == 0) & (F.unix_micros("b") - F.unix_micros("previous.b") <= _us(lookback))
    runs = last_marked(linked, SERIES, ["b"], F.when(~down | ~F.coalesce(goes_on, F.lit(False)), F.col("b")), "began")
    last = F.least(F.unix_micros("next.b"), F.unix_micros("b") + _us(lookback)) - _us(step)
    held = runs.crossJoin(F.broadcast(b)).select(
        *SERIES, "up", down.alias("firing_condition"), F.greatest("began", "start").alias("began"),
        F.greatest(F.unix_micros("b"), F.unix_micros("start")).alias("first"), F.least(last, F.unix_micros("end")).alias("last"))
    ticks = held.where("first <= last").select("*", F.explode(F.sequence("first", "last", F.lit(_us(step)))).alias("tick"))
    state = (F.when(~F.col("firing_condition"), NORMAL).when(F.col("tick") - F.unix_micros("began") >= _us(hold), FIRING).otherwise(PENDING))
    return ticks.select(F.timestamp_micros("tick").alias("eval_ts"), *SERIES, "up", "firing_condition", state.alias("state"),
                        F.lit("critical").alias("severity"))


def series_absent(samples: DataFrame, job: str = "airflow", start=None, end=None, lookback: int = 300,
                  step: int = 15, hold: int = 300) -> DataFrame:
    """Backtest: no sample of ``job`` at all in ``(t - lookback, t]`` (``up == 0`` counts as present)."""
    b = bounds(samples, "ts", step, start, end)
    ticks = tick_grid(b, step)
    seen = samples.where(F.col("job") == job).select(ceil_to(F.col("ts"), step).alias("b")).distinct()
    present = spread(seen, "b", lookback // step, step).select("eval_ts", F.lit(1).alias("_seen")).where(
        F.col("eval_ts").between(b.select("start").scalar(), b.select("end").scalar()))
    marks = ticks.select("eval_ts", F.lit(0).alias("_seen")).unionByName(present)
    evals = marks.groupBy("eval_ts").agg((F.max("_seen") == 0).alias("firing_condition"))
    return hold_states(evals, [], step, hold).select(
        "eval_ts", "firing_condition", "state", F.lit("warning").alias("severity"))


def transitions(states: DataFrame, keys: Sequence[str], step, end) -> DataFrame:
    """Rows whose state differs from the previous tick's (a missing row counts as normal).

    Every state row is also sent to the next tick as that tick's "previous"
    state; one hash aggregate per (series, tick) then pairs them, which also
    yields the tick where a series disappears. ``step`` (seconds) and ``end``
    (last tick) may be columns, so several rules can be handled in one pass.
    """
    step_us = (F.lit(step) if isinstance(step, int) else step).cast("long") * F.lit(MICROS_PER_SECOND)
    end_c = end if isinstance(end, Column) else F.lit(end).cast("timestamp")
    cur = states.select(*keys, "eval_ts", F.col("state").alias("to_state"),
                        F.lit(None).cast("string").alias("from_state"), end_c.alias("_end"))
    nxt = states.select(*keys, F.timestamp_micros(F.unix_micros("eval_ts") + step_us).alias("eval_ts"),
                        F.lit(None).cast("string").alias("to_state"), F.col("state").alias("from_state"),
                        end_c.alias("_end"))
    j = cur.unionByName(nxt).groupBy(*keys, "eval_ts").agg(
        F.max("from_state").alias("from_state"), F.max("to_state").alias("to_state"), F.max("_end").alias("_end"))
    f = F.coalesce("from_state", F.lit(NORMAL))
    t = F.coalesce("to_state", F.lit(NORMAL))
    return j.where((f != t) & (F.col("eval_ts") <= F.col("_end"))).select(
        *keys, "eval_ts", f.alias("from_state"), t.alias("to_state"))


SERVICE_DOWN_SUMMARY = "{job} at {instance}: newest health sample says down"
SERVICE_DOWN_DESCRIPTION = "Health samples of {instance} (job {job}) have said down at every check of the last 60 seconds."
ABSENT_SUMMARY = "{job}: no health samples"
ABSENT_DESCRIPTION = "No instance of {job} sent a sample in the 300 seconds before any check of the last 300 seconds."


def _fill(template: str) -> Column:
    """Fill ``{job}`` and ``{instance}`` placeholders from the row's labels."""
    parts = []
    rest = template
    while rest:
        i = rest.find("{")
        if i < 0:
            parts.append(F.lit(rest))
            break
        parts.append(F.lit(rest[:i]))
        j = rest.index("}", i)
        parts.append(F.coalesce(F.col(rest[i + 1:j]), F.lit("")))
        rest = rest[j + 1:]
    return F.concat(*parts)


def annotate(down: DataFrame, absent: DataFrame, job: str = "airflow") -> DataFrame:
    """Firing health alerts with severity and summary/description filled from their labels."""
    d = down.where(F.col("state") == FIRING).select(
        F.lit("ServiceDown").alias("alertname"), "eval_ts", "job", "instance", "severity",
        _fill(SERVICE_DOWN_SUMMARY).alias("summary"), _fill(SERVICE_DOWN_DESCRIPTION).alias("description"))
    a = absent.where(F.col("state") == FIRING).select(
        F.lit("AirflowAbsent").alias("alertname"), "eval_ts", F.lit(job).alias("job"),
        F.lit(None).cast("string").alias("instance"), "severity")
    a = a.select("*", _fill(ABSENT_SUMMARY).alias("summary"), _fill(ABSENT_DESCRIPTION).alias("description"))
    return d.unionByName(a)


def notifications(firing: DataFrame, steps: dict[str, int], ends: dict[str, Column], wait: int = 10,
                  repeat: int = 3600) -> DataFrame:
    """Notification log grouped by ``alertname``.

    ``firing`` holds (alertname, instance, eval_ts) of firing rows. At each
    evaluation the group's firing set is compared with the previous one; a
    change is notified ``wait`` seconds later (group wait and group interval
    are both 10 s, shorter than any evaluation step), an empty set after a
    non-empty one is a resolution, and an unchanged non-empty group is
    re-sent every ``repeat`` seconds. ``ends`` names each rule's last
    evaluation: what fires there has not been resolved.
    """
    step_of = F.create_map(*[x for k, v in steps.items() for x in (F.lit(k), F.lit(v))])
    labels = F.coalesce("instance", F.lit(""))
    here = firing.select("alertname", "eval_ts", labels.alias("_now"), F.lit(None).cast("string").alias("_before"))
    after = firing.select("alertname", F.timestamp_micros(
        F.unix_micros("eval_ts") + step_of[F.col("alertname")].cast("long") * F.lit(MICROS_PER_SECOND)
    ).alias("eval_ts"), F.lit(None).cast("string").alias("_now"), labels.alias("_before"))
    j = here.unionByName(after).groupBy("alertname", "eval_ts").agg(
        F.sort_array(F.collect_set("_now")).alias("alerts"), F.sort_array(F.collect_set("_before")).alias("prev"))
    cur = F.col("alerts")
    before = F.col("prev")
    last = F.coalesce(*[F.when(F.col("alertname") == name, end) for name, end in ends.items()])
    changes = j.where(cur != before).withColumn("last", last).where("eval_ts <= last").select(
        "alertname", "eval_ts", "last", cur.alias("alerts"),
        F.when(F.size(cur) == 0, F.lit("resolved")).when(F.size(before) == 0, F.lit("firing"))
        .otherwise(F.lit("changed")).alias("kind"))
    nxt = F.lead("eval_ts").over(Window.partitionBy("alertname").orderBy("eval_ts"))
    stretches = changes.withColumn("until", F.coalesce(nxt, F.timestamp_micros(F.unix_micros("last") + 1)))
    sent = stretches.select("alertname", "kind", "alerts",
                            F.timestamp_micros(F.unix_micros("eval_ts") + F.lit(_us(wait))).alias("notify_ts"))
    reps = stretches.where(F.size("alerts") > 0).select(
        "alertname", "alerts", "eval_ts", "until",
        F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.floor(
            (F.unix_micros("until") - F.unix_micros("eval_ts") - 1)
            / F.lit(_us(repeat))).cast("int")))).alias("k"))
    reps = reps.where(F.unix_micros("eval_ts") + F.col("k") * F.lit(_us(repeat)) < F.unix_micros("until")).select(
        "alertname", F.lit("repeat").alias("kind"), "alerts",
        F.timestamp_micros(F.unix_micros("eval_ts") + F.col("k") * F.lit(_us(repeat)) + F.lit(_us(wait)))
        .alias("notify_ts"))
    out = sent.unionByName(reps)
    return out.select("alertname", "notify_ts", "kind", "alerts", F.size("alerts").alias("n_alerts"))


INCIDENT_TEXTS = {
    "BitcoinPriceCrash": ("critical", "bitcoin: steep fall", "The 24-hour change of bitcoin fell below its limit and stayed there."),
    "IngestionStalled": ("critical", "price table: no new rows", "No new rows reached the price table for longer than its limit."),
    "ServiceDown": ("critical", "{instance}: down", "Health samples of {instance} kept saying down."),
    "AirflowAbsent": ("warning", "airflow: no health samples", "No instance of airflow sent health samples."),
}


def incidents(changes: DataFrame) -> DataFrame:
    """One row per alert that fired, from the state changes ``(alertname, instance, eval_ts, from_state, to_state)``.

    ``ended_at`` is NULL while the alert still fires at the last tick.
    """
    series = Window.partitionBy("alertname", "instance").orderBy("eval_ts")  # a few rows: state changes only
    fired = changes.withColumn("began_at", F.lag("eval_ts").over(series)).withColumn(
        "ended_at", F.lead("eval_ts").over(series)).where(F.col("to_state") == FIRING)

    def text(i: int) -> Column:
        return F.coalesce(*[F.when(F.col("alertname") == name, _fill(texts[i])) for name, texts in INCIDENT_TEXTS.items()])

    return fired.select("alertname", "instance", F.col("eval_ts").alias("fired_at"), "began_at", "ended_at",
                        text(0).alias("severity"), text(1).alias("summary"), text(2).alias("description"))
