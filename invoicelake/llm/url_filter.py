"""URL filtering by path templates.

The paths of a host form a tree.  Numbers, and segments below the last branch that
many pages share, become wildcards, which turns pages into templates such as `en/*`.  Pages with a known
verdict label the templates.  Templates whose folders lie in one folder, such as
`news/a/*` and `news/b/*`, are merged and pool their labels, unless the share of blocked pages of one differs from that of
all of them beyond chance.  So one without labels follows those beside it, and is left alone if they have none either.
The folders at the top of a host are its sections, which say nothing of each other.
A template is rejected if most of the labelled pages of its pool are blocked, after smoothing towards
the share among all labelled pages.

Known verdicts come from rules of a host and a path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DEPTH = 6


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z
    lower-cased, and the path after it.  Both are empty for a null url or one without `://`."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (a host, `/` and the start of a path) that fits: its host is
    the url's or a domain above it, and the url's path starts with the rule's."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        own = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        fits = F.when(own, rule).otherwise(fits)
    return fits


def path_segments(path: Column) -> Column:
    """Up to ``DEPTH`` segments; of a deeper path, the last stands for all that follow and is `*`.  Numbers, with or
    without a file ending, are `*` too."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    deep = F.when(F.size(parts) > DEPTH, F.concat(F.slice(parts, 1, DEPTH - 1), F.array(F.lit("*")))).otherwise(parts)
    return F.transform(deep, lambda s: F.when(s.rlike(r"^[0-9]+(\.[a-z0-9]+)?$"), "*").otherwise(s))


def generalised(shapes: DataFrame, least: int) -> DataFrame:
    """``shapes`` (``host``, ``segments`` and counts) with their ``template``: the longest branch that at
    least ``least`` pages share, and a wildcard for each segment below it."""
    depth = F.explode(F.when(F.size("segments") > 0, F.sequence(F.lit(1), F.size("segments"))))
    branches = (shapes.select("host", "segments", "n_pages", depth.alias("depth"))
                .withColumn("branch", F.slice("segments", F.lit(1), F.col("depth"))))
    shared = (branches.groupBy("host", "branch").agg(F.sum("n_pages").alias("pages"))
              .where(F.col("pages") >= least).select("host", "branch"))
    longest = branches.join(shared, ["host", "branch"]).groupBy("host", "segments").agg(F.max("depth").alias("fixed"))
    template = F.concat_ws("/", F.transform("segments", lambda s, i: F.when(i < F.coalesce("fixed", F.lit(0)), s).otherwise("*")))
    return shapes.join(longest, ["host", "segments"], "left").withColumn("template", template).drop("fixed")


def judged_templates(shapes: DataFrame, least: int = 20, smoothing: float = 10.0, reject_at: float = 0.8,
                     alike: float = 2.0) -> DataFrame:
    """``host``, ``segments``, ``template`` and ``reject`` for shapes with the
    columns ``n_pages``, ``n_labelled`` and ``n_blocked``."""
    tree = generalised(shapes, least)
    sums = [F.sum("n_labelled").alias("labelled"), F.sum("n_blocked").alias("blocked")]
    above = F.regexp_extract("template", r"(?s)\A(.*/)[^/]*/[^/]*\z", 1)
    branches = tree.groupBy("host", "template").agg(*sums).withColumn("above", F.when(above != "", above).otherwise(F.col("template")))
    pools = branches.groupBy("host", "above").agg(F.sum("labelled").alias("pool_labelled"), F.sum("blocked").alias("pool_blocked"))
    everything = pools.agg(F.sum("pool_labelled").alias("all_labelled"), F.sum("pool_blocked").alias("all_blocked"))
    usual = (F.col("all_blocked") + 1) / (F.col("all_labelled") + 2)
    share = F.try_divide("pool_blocked", "pool_labelled")
    chance = F.sqrt(F.try_divide(F.greatest(share * (1 - share), F.lit(0.01)), "labelled"))
    merged = (F.col("labelled") == 0) | (F.abs(F.try_divide("blocked", "labelled") - share) <= alike * chance)
    pick = lambda whole, own: F.when(merged, F.col(whole)).otherwise(F.col(own))
    purity = (pick("pool_blocked", "blocked") + smoothing * usual) / (pick("pool_labelled", "labelled") + smoothing)
    verdicts = (branches.join(pools, ["host", "above"]).join(F.broadcast(everything))  # one row
                .select("host", "template", ((F.col("pool_labelled") > 0) & (purity >= reject_at)).alias("reject")))
    return tree.select("host", "segments", "template").join(verdicts, ["host", "template"])


def filter_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", least: int = 20) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``template`` and ``verdict``:
    `allow` or `block` by the longest rule that fits, or else by the page's template.

    Columns of these names are replaced.  Repeated urls count each.
    """
    host, path = host_and_path(F.col(url))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "template", "verdict")]
    known = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.lit(None).cast("string"))
    rows = (pages.select(F.struct(*kept).alias("page"), host.alias("host"), path.alias("path"))
            .withColumns({"rule": matching_rule(F.col("host"), F.col("path"), rules), "segments": path_segments(F.col("path"))})
            .withColumn("known", known))
    shapes = rows.groupBy("host", "segments").agg(
        F.count("*").alias("n_pages"), F.count("known").alias("n_labelled"), F.count_if(F.col("known") == "block").alias("n_blocked"))
    judged = judged_templates(shapes, least)
    verdict = F.coalesce("known", F.when(F.col("reject"), "block").otherwise("allow"))
    return rows.join(judged, ["host", "segments"]).select("page.*", "host", "path", "rule", "template", verdict.alias("verdict"))
