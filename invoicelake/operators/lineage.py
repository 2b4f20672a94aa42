"""Lineage: run events of a job and the dataset graph they describe.

An event is identified by ``(run_id, event_type, event_time)``; repeated
rows are resent copies.  Datasets are ``(namespace, name)``; an event that
lists A among its inputs and B among its outputs says B is derived from A.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invoicelake.operators.lookup import materialize

EVENT_KEY = ["run_id", "event_type", "event_time"]
FIELDS_TYPE = T.ArrayType(T.StructType([T.StructField("name", T.StringType()),
                                        T.StructField("type", T.StringType())]))
DATASET_TYPE = T.ArrayType(T.StructType([T.StructField("namespace", T.StringType()),
                                         T.StructField("name", T.StringType()),
                                         T.StructField("fields", FIELDS_TYPE)]))


def distinct_events(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(EVENT_KEY)


def schema_fields(schema: T.StructType) -> list[tuple[str, str]]:
    """A dataset's field list from its Spark schema."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _datasets(spark: SparkSession, namespace: str, datasets: list[tuple[str, T.StructType]],
              with_fields: bool):
    values = [{"namespace": namespace, "name": name,
               "fields": [{"name": n, "type": t} for n, t in schema_fields(schema)] if with_fields else None}
              for name, schema in datasets]
    return F.from_json(F.lit(_to_json(values)), DATASET_TYPE)


def _to_json(values) -> str:
    import json
    return json.dumps(values)


def run_events(records: DataFrame, record_key: str, run_id: str, job_namespace: str, job_name: str,
               inputs: list[tuple[str, T.StructType]], outputs: list[tuple[str, T.StructType]],
               clock_ms: int, dataset_namespace: str = "sales") -> DataFrame:
    """START, one RUNNING per record and COMPLETE for one run.

    START and COMPLETE carry the datasets' field lists, RUNNING events do
    not.  Event times are the run clock, with START first and COMPLETE last
    at the same instant, so ``START <= RUNNING <= COMPLETE``.  Columns are
    those of the lineage table plus ``record_key``.
    """
    spark = records.sparkSession
    at = datetime.fromtimestamp(clock_ms / 1000, tz=timezone.utc)
    when = F.lit(at).cast("timestamp")

    def frame(event_type, with_fields, key):
        return key.select(
            F.lit(event_type).alias("event_type"), when.alias("event_time"), F.lit(run_id).alias("run_id"),
            F.lit(job_namespace).alias("job_namespace"), F.lit(job_name).alias("job_name"),
            _datasets(spark, dataset_namespace, inputs, with_fields).alias("inputs"),
            _datasets(spark, dataset_namespace, outputs, with_fields).alias("outputs"),
            F.col("record_key"))

    one = spark.range(1).select(F.lit(None).cast("string").alias("record_key"))
    running = records.select(F.col(record_key).cast("string").alias("record_key"))
    return (frame("START", True, one).unionByName(frame("RUNNING", False, running))
            .unionByName(frame("COMPLETE", True, one)))


def run_event_view(events: DataFrame) -> DataFrame:
    return events.select("event_type", "run_id", "job_name", "record_key",
                         F.size("inputs").cast("int").alias("n_inputs"),
                         F.size("outputs").cast("int").alias("n_outputs"),
                         F.coalesce(F.forall(F.concat("inputs", "outputs"),
                                             lambda d: d["fields"].isNotNull()), F.lit(False))
                         .alias("has_fields"))


def _sides(events: DataFrame) -> DataFrame:
    """One row per (event, direction, dataset entry)."""
    base = distinct_events(events)
    ins = base.select(*EVENT_KEY, "job_namespace", "job_name", F.lit("input").alias("direction"),
                      F.explode("inputs").alias("d"))
    outs = base.select(*EVENT_KEY, "job_namespace", "job_name", F.lit("output").alias("direction"),
                       F.explode("outputs").alias("d"))
    return ins.unionByName(outs).select(
        *EVENT_KEY, "job_namespace", "job_name", "direction",
        F.col("d.namespace").alias("dataset_namespace"), F.col("d.name").alias("dataset_name"),
        F.col("d.fields").alias("fields"))


def dataset_edges(events: DataFrame) -> DataFrame:
    """Which job reads and writes which dataset, how many events say so,
    and the latest declared field list."""
    sides = _sides(events)
    latest_key = F.when(F.col("fields").isNotNull(), F.struct("event_time", "run_id"))
    return (sides.groupBy("job_namespace", "job_name", "direction", "dataset_namespace", "dataset_name")
            .agg(F.count_distinct(*EVENT_KEY).alias("events"),
                 F.max_by("fields", latest_key).alias("fields")))


def run_summary(events: DataFrame) -> DataFrame:
    """Start, completion, records and state of each run."""
    e = distinct_events(events)
    t = F.col("event_type")
    return (e.groupBy("job_namespace", "job_name", "run_id")
            .agg(F.min(F.when(t == "START", F.col("event_time"))).alias("started_at"),
                 F.max(F.when(t == "COMPLETE", F.col("event_time"))).alias("completed_at"),
                 F.count_if(t == "RUNNING").alias("records"))
            .withColumn("state", F.when(F.col("completed_at").isNotNull(), F.lit("COMPLETED"))
                        .otherwise(F.lit("OPEN"))))


def stale_runs(events: DataFrame, limit: str = "3 minutes", as_of: datetime | None = None) -> DataFrame:
    """Runs without a COMPLETE within ``limit`` of their first START, as known
    at ``as_of`` (the latest event if not given), with how many their job has."""
    run, job = ["job_namespace", "job_name", "run_id"], ["job_namespace", "job_name"]
    now = F.lit(as_of or events.agg(F.max("event_time")).first()[0]).cast("timestamp")
    known = distinct_events(events.where(F.col("event_time") <= now))
    at, deadline = F.col("event_time"), F.col("started_at") + F.expr(f"INTERVAL {limit}")
    due = (known.groupBy(*run).agg(F.min(F.when(F.col("event_type") == "START", at)).alias("started_at"),
                                   F.max(at).alias("last_event_at"),
                                   F.count_if(F.col("event_type") == "RUNNING").alias("records"))
           .where(deadline < now))
    ends = (known.where(F.col("event_type") == "COMPLETE").select(*run, "event_time").join(due, run)
            .where(at >= F.col("started_at")).groupBy(*run).agg(
                F.bool_or(at <= deadline).alias("in_time"), F.min(F.when(at > deadline, at)).alias("completed_at")))
    stale = due.join(ends, run, "left").where(~F.coalesce("in_time", F.lit(False))).drop("in_time")
    return stale.join(stale.groupBy(*job).agg(F.count("*").alias("job_stale_runs")), job).select(
        *run, "started_at", "last_event_at", "records", "completed_at", "job_stale_runs")


def schema_changes(events: DataFrame) -> DataFrame:
    """Each distinct field list declared for a dataset, when first and last
    seen, and by how many events."""
    sides = _sides(events).where(F.col("fields").isNotNull())
    per_event = sides.select(*EVENT_KEY, "dataset_namespace", "dataset_name", "fields").distinct()
    return (per_event.groupBy("dataset_namespace", "dataset_name", "fields")
            .agg(F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
                 F.count("*").alias("events")))


def derivation_edges(events: DataFrame) -> DataFrame:
    """Distinct dataset edges ``(src -> dst)``: src among an event's inputs,
    dst among its outputs.  Events are first reduced to their distinct
    input and output name lists, so each event's small product is formed
    once per distinct shape."""
    shapes = events.select(
        F.transform("inputs", lambda d: F.struct(d["namespace"].alias("ns"), d["name"].alias("n"))).alias("i"),
        F.transform("outputs", lambda d: F.struct(d["namespace"].alias("ns"), d["name"].alias("n"))).alias("o"),
    ).distinct()
    pairs = shapes.select(F.explode("i").alias("s"), "o").select("s", F.explode("o").alias("d"))
    return pairs.select(F.col("s.ns").alias("src_ns"), F.col("s.n").alias("src"),
                        F.col("d.ns").alias("dst_ns"), F.col("d.n").alias("dst")).distinct()


def upstream_closure(events: DataFrame) -> DataFrame:
    """Every (dataset, upstream) pair joined by a path of edges, with the
    fewest edges.  Breadth-first rounds: round k extends the paths found in
    round k-1 by one edge and keeps only pairs not seen before, so each pair
    gets its shortest distance; it stops when a round adds nothing."""
    edges = materialize(derivation_edges(events))
    reach = edges.select("src_ns", "src", "dst_ns", "dst", F.lit(1).alias("distance"))
    reach = materialize(reach)
    frontier = reach
    while True:
        step = (frontier.alias("f").join(edges.alias("e"),
                                         (F.col("f.dst_ns").eqNullSafe(F.col("e.src_ns")))
                                         & (F.col("f.dst").eqNullSafe(F.col("e.src"))))
                .select(F.col("f.src_ns").alias("src_ns"), F.col("f.src").alias("src"),
                        F.col("e.dst_ns").alias("dst_ns"), F.col("e.dst").alias("dst"),
                        (F.col("f.distance") + 1).alias("distance"))
                .dropDuplicates(["src_ns", "src", "dst_ns", "dst"]))
        new = materialize(step.join(reach, ["src_ns", "src", "dst_ns", "dst"], "left_anti"))
        if new.isEmpty():
            break
        reach = materialize(reach.unionByName(new))
        frontier = new
    return reach.select(F.col("dst_ns").alias("dataset_namespace"), F.col("dst").alias("dataset_name"),
                        F.col("src_ns").alias("upstream_namespace"), F.col("src").alias("upstream_name"),
                        F.col("distance").cast("int"))


def job_impact(events: DataFrame, closure: DataFrame) -> DataFrame:
    """Jobs depending on each dataset, directly (0 hops) or through
    datasets derived from it (fewest edges to one of the job's inputs)."""
    reads = (events.select("job_namespace", "job_name", F.explode("inputs").alias("d"))
             .select("job_namespace", "job_name", F.col("d.namespace").alias("in_ns"),
                     F.col("d.name").alias("in_name")).distinct())
    direct = reads.select(F.col("in_ns").alias("dataset_namespace"), F.col("in_name").alias("dataset_name"),
                          "job_namespace", "job_name", F.lit(0).alias("hops"))
    via = (closure.join(reads, (F.col("dataset_namespace").eqNullSafe(F.col("in_ns")))
                        & (F.col("dataset_name").eqNullSafe(F.col("in_name"))))
           .select(F.col("upstream_namespace").alias("dataset_namespace"),
                   F.col("upstream_name").alias("dataset_name"), "job_namespace", "job_name",
                   F.col("distance").alias("hops")))
    return (direct.unionByName(via)
            .groupBy("dataset_namespace", "dataset_name", "job_namespace", "job_name")
            .agg(F.min("hops").cast("int").alias("hops")))


# Reference SQL (DuckDB, tables as views under their names) stating what
# the lineage jobs return; tests compare the jobs with them.

_DISTINCT_EVENTS_SQL = """
SELECT DISTINCT ON (run_id, event_type, event_time) * FROM lineage_events
"""

LINEAGE_RUN_SUMMARY_SQL = f"""
WITH e AS ({_DISTINCT_EVENTS_SQL})
SELECT job_namespace, job_name, run_id,
       min(event_time) FILTER (WHERE event_type = 'START') AS started_at,
       max(event_time) FILTER (WHERE event_type = 'COMPLETE') AS completed_at,
       count(*) FILTER (WHERE event_type = 'RUNNING') AS records,
       CASE WHEN count(*) FILTER (WHERE event_type = 'COMPLETE') > 0 THEN 'COMPLETED' ELSE 'OPEN' END AS state
FROM e GROUP BY job_namespace, job_name, run_id
"""

_SIDES_SQL = f"""
WITH e AS ({_DISTINCT_EVENTS_SQL}),
sides AS (
  SELECT run_id, event_type, event_time, job_namespace, job_name, 'input' AS direction,
         d.namespace AS dataset_namespace, d.name AS dataset_name, d.fields AS fields
  FROM e, unnest(e.inputs) AS t(d)
  UNION ALL
  SELECT run_id, event_type, event_time, job_namespace, job_name, 'output',
         d.namespace, d.name, d.fields
  FROM e, unnest(e.outputs) AS t(d))
"""

LINEAGE_DATASET_EDGES_SQL = _SIDES_SQL + """
SELECT job_namespace, job_name, direction, dataset_namespace, dataset_name,
       count(DISTINCT (run_id, event_type, event_time)) AS events,
       arg_max(fields, (event_time, run_id)) FILTER (WHERE fields IS NOT NULL) AS fields
FROM sides GROUP BY job_namespace, job_name, direction, dataset_namespace, dataset_name
"""

LINEAGE_SCHEMA_CHANGES_SQL = _SIDES_SQL + """
SELECT dataset_namespace, dataset_name, fields, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT (run_id, event_type, event_time)) AS events
FROM sides WHERE fields IS NOT NULL GROUP BY dataset_namespace, dataset_name, fields
"""

_EDGES_SQL = """
edges AS (
  SELECT DISTINCT i.namespace AS src_ns, i.name AS src, o.namespace AS dst_ns, o.name AS dst
  FROM lineage_events e, unnest(e.inputs) AS t(i), unnest(e.outputs) AS u(o)),
reach(src_ns, src, dst_ns, dst, distance) AS (
  SELECT src_ns, src, dst_ns, dst, 1 FROM edges
  UNION
  SELECT r.src_ns, r.src, e.dst_ns, e.dst, r.distance + 1
  FROM reach r JOIN edges e ON r.dst_ns = e.src_ns AND r.dst = e.src
  WHERE r.distance < (SELECT count(*) FROM edges)),
closure AS (
  SELECT dst_ns AS dataset_namespace, dst AS dataset_name, src_ns AS upstream_namespace,
         src AS upstream_name, min(distance) AS distance
  FROM reach GROUP BY ALL)
"""

LINEAGE_UPSTREAM_CLOSURE_SQL = "WITH RECURSIVE " + _EDGES_SQL + """
SELECT dataset_namespace, dataset_name, upstream_namespace, upstream_name, distance::INTEGER AS distance
FROM closure
"""

LINEAGE_JOB_IMPACT_SQL = "WITH RECURSIVE " + _EDGES_SQL + """,
reads AS (SELECT DISTINCT job_namespace, job_name, d.namespace AS in_ns, d.name AS in_name
          FROM lineage_events e, unnest(e.inputs) AS t(d)),
hops AS (
  SELECT in_ns AS dataset_namespace, in_name AS dataset_name, job_namespace, job_name, 0 AS hops FROM reads
  UNION ALL
  SELECT c.upstream_namespace, c.upstream_name, r.job_namespace, r.job_name, c.distance
  FROM closure c JOIN reads r ON c.dataset_namespace = r.in_ns AND c.dataset_name = r.in_name)
SELECT dataset_namespace, dataset_name, job_namespace, job_name, min(hops)::INTEGER AS hops
FROM hops GROUP BY ALL
"""

LINEAGE_STALE_RUNS_SQL = f"""
WITH e AS ({_DISTINCT_EVENTS_SQL}),
r AS (SELECT job_namespace, job_name, run_id, min(event_time) FILTER (WHERE event_type = 'START') AS started_at,
             max(event_time) AS last_event_at, count(*) FILTER (WHERE event_type = 'RUNNING') AS records
      FROM e GROUP BY job_namespace, job_name, run_id),
late AS (SELECT *, started_at + INTERVAL 3 MINUTE AS deadline FROM r
         WHERE started_at + INTERVAL 3 MINUTE < (SELECT max(event_time) FROM e)),
c AS (SELECT * FROM e WHERE event_type = 'COMPLETE'),
stale AS (SELECT * FROM late l WHERE NOT EXISTS (
            SELECT 1 FROM c WHERE c.run_id = l.run_id AND c.job_name = l.job_name AND c.job_namespace = l.job_namespace
                              AND c.event_time BETWEEN l.started_at AND l.deadline))
SELECT job_namespace, job_name, run_id, started_at, last_event_at, records,
       (SELECT min(c.event_time) FROM c WHERE c.run_id = s.run_id AND c.job_name = s.job_name
          AND c.job_namespace = s.job_namespace AND c.event_time > s.deadline) AS completed_at,
       count(*) OVER (PARTITION BY job_namespace, job_name) AS job_stale_runs
FROM stale s
"""
