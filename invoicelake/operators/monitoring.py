"""Ingest health and log panels as table jobs.

Poll events are identified by ``(connector, task, ts)``; repeated rows are
scrape copies and count once.  Windows are one minute long and start every
15 seconds, aligned to the epoch, so each event falls in four windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invoicelake.operators.sequence import next_in_sequence

TASK = ["connector", "task"]
WINDOW = "1 minute"
SLIDE = "15 seconds"
WINDOW_SECONDS = 60.0


def distinct_polls(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(TASK + ["ts"])


def _windowed(events: DataFrame, name: str, agg) -> DataFrame:
    w = F.window("ts", WINDOW, SLIDE)
    return (events.groupBy(w.alias("w"), *TASK).agg(agg.alias(name))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *TASK, name))


def source_write_rate(events: DataFrame) -> DataFrame:
    """Records written per second over each window, per connector task."""
    return _windowed(distinct_polls(events), "rate", F.sum("records") / WINDOW_SECONDS)


def task_error_rate(events: DataFrame) -> DataFrame:
    """Errors logged per second over each window, per connector task."""
    return _windowed(distinct_polls(events), "rate",
                     F.coalesce(F.sum("errors"), F.lit(0)) / WINDOW_SECONDS)


def poll_batch_avg_time(events: DataFrame) -> DataFrame:
    """Mean of the non-null poll durations in each window."""
    return _windowed(distinct_polls(events), "avg_ms", F.avg("poll_ms"))


def task_running_ratio(events: DataFrame) -> DataFrame:
    """Share of each task's observed time spent RUNNING: each event's state
    lasts until the task's next event; the last event adds no time.  The
    next event is found per (task, day), so a task with most of the events
    is still spread over many tasks."""
    polls = distinct_polls(events).select(*TASK, "ts", "state")
    nxt = next_in_sequence(polls, TASK, ["ts"], "ts", "next_ts", F.to_date("ts"))
    seconds = F.unix_micros("next_ts") - F.unix_micros("ts")
    return (nxt.groupBy(*TASK)
            .agg(F.sum(F.when(F.col("state") == "RUNNING", seconds)).alias("_run"),
                 (F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))).alias("_total"),
                 F.count("*").alias("_n"))
            .select(*TASK, F.when(F.col("_n") > 1, F.try_divide(
                F.coalesce("_run", F.lit(0)).cast("double"), F.col("_total").cast("double")))
                    .alias("ratio")))


def poll_time_percentiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 poll durations per connector and UTC
    day, with the exact count; rank error at most n / accuracy."""
    polls = distinct_polls(events).where(F.col("poll_ms").isNotNull())
    q = F.percentile_approx("poll_ms", [0.5, 0.95, 0.99], accuracy)
    return (polls.groupBy("connector", F.to_date("ts").alias("day"))
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("connector", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def ingest_health_panels(events: DataFrame) -> DataFrame:
    """Write rate, error rate and mean poll time per window and task, with
    the task's running ratio over the whole input."""
    polls = distinct_polls(events)
    w = F.window("ts", WINDOW, SLIDE)
    panels = (polls.groupBy(w.alias("w"), *TASK)
              .agg((F.sum("records") / WINDOW_SECONDS).alias("write_rate"),
                   (F.coalesce(F.sum("errors"), F.lit(0)) / WINDOW_SECONDS).alias("error_rate"),
                   F.avg("poll_ms").alias("avg_poll_ms"))
              .select(F.col("w.start").alias("window_start"), *TASK, "write_rate", "error_rate",
                      "avg_poll_ms"))
    ratio = task_running_ratio(events).withColumnRenamed("ratio", "running_ratio")
    return panels.join(ratio, TASK, "left").select(
        "window_start", *TASK, "write_rate", "error_rate", "avg_poll_ms", "running_ratio")


def label_entries(labels):
    return F.array_sort(F.map_entries(labels))


def distinct_log_lines(lines: DataFrame) -> DataFrame:
    """Log lines with repeated ``(ts, labels, line)`` rows removed; labels
    compare as sets of entries."""
    return (lines.withColumn("_lk", label_entries(F.col("labels")))
            .dropDuplicates(["ts", "_lk", "line"]).drop("_lk"))


def log_label_filter(lines: DataFrame, label: str = "job", value: str = "docker") -> DataFrame:
    """Lines whose labels map holds ``label`` with exactly ``value``."""
    hit = F.coalesce(F.try_element_at("labels", F.lit(label)) == F.lit(value), F.lit(False))
    return distinct_log_lines(lines.where(hit)).select("ts", "labels", "line")


def log_level_counts(lines: DataFrame) -> DataFrame:
    """Lines per UTC hour, container and level, and how many span lines."""
    d = distinct_log_lines(lines)
    return (d.groupBy(F.date_trunc("hour", "ts").alias("hour"),
                      F.try_element_at("labels", F.lit("container")).alias("container"),
                      F.try_element_at("labels", F.lit("level")).alias("level"))
            .agg(F.count("*").alias("lines"),
                 F.count_if(F.coalesce(F.col("line").contains("\n"), F.lit(False))).alias("multiline")))


def task_outages(events: DataFrame) -> DataFrame:
    """Each unbroken stretch of polls in which a task was not RUNNING.

    The polls of an outage share the task's next RUNNING poll, which ends it.  That poll is looked for
    within the day first and then among the first ones of later days, so that no window holds
    more than a task's day.
    """
    polls = distinct_polls(events).select(*TASK, "ts", "errors", "state", F.to_date("ts").alias("day"))
    running = F.min(F.when(F.col("state") == "RUNNING", F.col("ts")))
    after = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(1, Window.unboundedFollowing)
    days = polls.groupBy(*TASK, "day").agg(running.alias("first_running"))
    later = days.select(*TASK, "day", F.min("first_running").over(after(TASK, "day")).alias("later"))
    down = (polls.withColumn("same_day", running.over(after(TASK + ["day"], "ts"))).where(F.col("state") != "RUNNING")
            .join(later, TASK + ["day"]).withColumn("ended_at", F.coalesce("same_day", "later")))
    return (down.groupBy(*TASK, "ended_at")
            .agg(F.min("ts").alias("started_at"), F.count("*").alias("polls"), F.sum("errors").alias("errors"),
                 F.array_sort(F.collect_set("state")).alias("states"))
            .select(*TASK, "started_at", "ended_at",
                    ((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6).alias("seconds"),
                    "polls", "errors", "states"))


def error_log_signatures(lines: DataFrame) -> DataFrame:
    """Recurring errors: first lines of ERROR log texts with every number
    written as ``#``, per container."""
    label = lambda name: F.try_element_at("labels", F.lit(name))
    errors = distinct_log_lines(lines.where((label("level") == "ERROR") & (F.col("line") != "")))
    signature = F.regexp_replace(F.substring_index("line", "\n", 1), "[0-9]+", "#")
    return (errors.groupBy(label("container").alias("container"), signature.alias("signature"))
            .agg(F.count("*").alias("occurrences"), F.count_if(F.col("line").contains("\n")).alias("with_trace"),
                 F.count_distinct(label("node")).alias("nodes"), F.min("ts").alias("first_seen"),
                 F.max("ts").alias("last_seen")))


# Reference SQL (DuckDB, tables as views under their names) stating what
# the panel jobs return; tests compare the jobs with them.

_DISTINCT_POLLS_SQL = "SELECT DISTINCT ts, connector, task, records, errors, poll_ms, state FROM ingest_events"

_POLL_WINDOWS_SQL = f"""
WITH d AS ({_DISTINCT_POLLS_SQL}),
base AS (SELECT *, (epoch_us(ts) // 15000000) * 15000000 AS s0 FROM d),
w AS (SELECT *, s0 AS ws FROM base
      UNION ALL SELECT *, s0 - 15000000 FROM base
      UNION ALL SELECT *, s0 - 30000000 FROM base
      UNION ALL SELECT *, s0 - 45000000 FROM base)
"""

SOURCE_WRITE_RATE_SQL = _POLL_WINDOWS_SQL + """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end, connector, task,
       sum(records) / 60.0 AS rate
FROM w GROUP BY ws, connector, task
"""

TASK_ERROR_RATE_SQL = _POLL_WINDOWS_SQL + """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end, connector, task,
       coalesce(sum(errors), 0) / 60.0 AS rate
FROM w GROUP BY ws, connector, task
"""

POLL_BATCH_AVG_TIME_SQL = _POLL_WINDOWS_SQL + """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end, connector, task,
       avg(poll_ms) AS avg_ms
FROM w GROUP BY ws, connector, task
"""

TASK_RUNNING_RATIO_SQL = f"""
WITH d AS ({_DISTINCT_POLLS_SQL}),
n AS (SELECT *, lead(ts) OVER (PARTITION BY connector, task ORDER BY ts) AS next_ts FROM d)
SELECT connector, task,
       CASE WHEN count(*) > 1 THEN
         coalesce(sum(CASE WHEN state = 'RUNNING' THEN epoch_us(next_ts) - epoch_us(ts) END), 0)::DOUBLE
         / (epoch_us(max(ts)) - epoch_us(min(ts))) END AS ratio
FROM n GROUP BY connector, task
"""

INGEST_HEALTH_PANELS_SQL = _POLL_WINDOWS_SQL + f"""
, panels AS (
  SELECT ws, connector, task, sum(records) / 60.0 AS write_rate, coalesce(sum(errors), 0) / 60.0 AS error_rate,
         avg(poll_ms) AS avg_poll_ms
  FROM w GROUP BY ws, connector, task),
ratio AS ({TASK_RUNNING_RATIO_SQL})
SELECT make_timestamp(ws) AS window_start, p.connector, p.task, write_rate, error_rate, avg_poll_ms,
       r.ratio AS running_ratio
FROM panels p LEFT JOIN ratio r ON p.connector = r.connector AND p.task = r.task
"""

LOG_LABEL_FILTER_SQL = """
SELECT DISTINCT ts, labels, line FROM log_lines WHERE labels['job'] = 'docker'
"""

LOG_LEVEL_COUNTS_SQL = """
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, labels['container'] AS container,
       labels['level'] AS level, count(*) AS lines,
       count(*) FILTER (WHERE contains(line, chr(10))) AS multiline
FROM (SELECT DISTINCT ts, labels, line FROM log_lines)
GROUP BY ALL
"""

ERROR_LOG_SIGNATURES_SQL = """
SELECT labels['container'] AS container, regexp_replace(split_part(line, chr(10), 1), '[0-9]+', '#', 'g') AS signature,
       count(*) AS occurrences, count(*) FILTER (WHERE contains(line, chr(10))) AS with_trace,
       count(DISTINCT labels['node']) AS nodes, min(ts) AS first_seen, max(ts) AS last_seen
FROM (SELECT DISTINCT ts, labels, line FROM log_lines WHERE labels['level'] = 'ERROR' AND line <> '')
GROUP BY ALL
"""

TASK_OUTAGES_SQL = f"""
WITH n AS (
  SELECT *, min(CASE WHEN state = 'RUNNING' THEN ts END) OVER (
    PARTITION BY connector, task ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ended_at
  FROM ({_DISTINCT_POLLS_SQL}))
SELECT connector, task, min(ts) AS started_at, ended_at, (epoch_us(ended_at) - epoch_us(min(ts))) / 1e6 AS seconds,
       count(*) AS polls, sum(errors)::BIGINT AS errors, list_sort(list(DISTINCT state)) AS states
FROM n WHERE state <> 'RUNNING' GROUP BY connector, task, ended_at
"""
