"""URL filtering by rules and by a tree of path templates.

Listed rules decide first. Every other URL is judged by its template: per host, path segments
that vary become wildcards, sibling branches with the same shape and statistically similar labels
are merged, and a template is rejected when its smoothed share of blocked labels is too high. A
template without labels is judged by its labelled siblings and by the same template on hosts of
the same site. Each of those counts as one label, however many pages it has, so that a rule for
a single branch does not spread to all others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesweek.llm.frames import saved, small_or_plain, spread_join

#: Different segments after the same beginning, from which on they count as variable.
MOST_BRANCHES = 20
#: Share of blocked labels from which on a template is rejected.
REJECT_FROM = 0.5
#: Labels worth of belief that an unlabelled template is as clean as ``PRIOR_SHARE`` says.
PRIOR_LABELS, PRIOR_SHARE = 4.0, 0.1
#: Standard errors within which a branch's labels are like its siblings'.
LIKE_SIBLINGS = 2.0
#: The last two names of a host, or three below endings such as co.uk; nothing for an IP address.
SITE = r"[^.]+\.((co|com|org|net|ac|edu|gov)\.[a-z]{2}|[^.\d][^.]*)$"


@dataclass(frozen=True)
class Rule:
    """Blocks or allows ``name``: a host with its subdomains, then the beginning of the path."""

    name: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        own, slash, rest = self.name.partition("/")
        return ((host == own) | host.endswith("." + own)) & path.startswith(slash + rest)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of ``url``; both empty without ``://`` or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.char_length(host) + 1), r"^[^?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def _templates(paths: DataFrame) -> DataFrame:
    """``paths`` (``host``, ``path`` and labels) with ``template``, built from the root down.

    Each round finds the first place in every path where too many segments follow the same beginning,
    and makes it a wildcard. So rounds follow the wildcards of a path, not its length.
    """
    # Numbers vary by nature.
    parts = F.transform(F.split(F.regexp_replace("path", "^/", ""), "/"),
                        lambda part: F.when(part.rlike(r"\d"), "*").otherwise(part))
    rows, done = saved(paths.withColumn("rest", parts).withColumn("template", F.lit(""))), []
    while True:
        steps = rows.select("host", "path", "template", "rest", F.posexplode("rest").alias("at", "segment")).select(
            "host", "path", "at", "segment",
            F.struct("host", "template", "at", F.md5(F.concat_ws("/", F.slice("rest", F.lit(1), F.col("at"))))).alias("node"))
        wide = steps.select("node", "segment").distinct().groupBy("node").count().where(F.col("count") > MOST_BRANCHES)
        first = saved(steps.join(small_or_plain(wide.select("node")), "node").groupBy("host", "path").agg(F.min("at").alias("at")))
        ended = F.concat("template", F.lit("/"), F.array_join("rest", "/"))
        if first.isEmpty():
            done.append(rows.withColumn("template", F.when(F.size("rest") > 0, ended).otherwise(F.col("template"))).drop("rest"))
            return reduce(DataFrame.unionAll, done)
        rows = rows.join(first, ["host", "path"], "left")
        before = F.array_join(F.array_append(F.slice("rest", F.lit(1), F.col("at")), F.lit("*")), "/")
        rows = saved(rows.withColumn("template", F.when(F.col("at").isNull(), F.when(F.size("rest") > 0, ended).otherwise(
            F.col("template"))).otherwise(F.concat("template", F.lit("/"), before))).withColumn(
            "rest", F.when(F.col("at").isNotNull(), F.slice("rest", F.col("at") + 2, F.size("rest")))))
        done.append(rows.where("at is null").drop("rest", "at"))
        rows = rows.where("at is not null").drop("at")


def template_verdicts(labelled: DataFrame) -> DataFrame:
    """(``host``, ``path``, ``template``, ``purity``, ``learned``) for every different URL path.

    ``labelled`` has ``host``, ``path`` and ``blocked``: 1, 0 or null for unlabelled pages.
    ``purity`` is the smoothed share of blocked labels, of the merged branches if merged. Without
    labels, it is that of the labelled siblings and of the template on the site's other hosts.
    """
    paths = saved(labelled.groupBy("host", "path").agg(
        F.count("blocked").alias("labels"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad")))
    rows = _templates(paths)
    leaves = rows.groupBy("host", "template").agg(F.sum("labels").alias("labels"), F.sum("bad").alias("bad"))
    # Siblings: the same host and shape, with the first segment left open.
    shape = F.struct("host", F.regexp_replace("template", "^/[^/]*", "/?").alias("open"))
    found = F.regexp_extract("host", SITE, 0)
    site = F.struct(F.when(found == "", F.col("host")).otherwise(found).alias("site"), "template")
    own = F.try_divide("bad", "labels")
    leaves = leaves.withColumn("shape", shape).withColumn("site", site).withColumn("own", own)
    pools = leaves.groupBy("shape").agg(
        F.sum("labels").alias("all_labels"), F.sum("bad").alias("all_bad"),
        F.count("own").alias("siblings"), F.coalesce(F.sum("own"), F.lit(0.0)).alias("bad_siblings"))
    hosts = leaves.groupBy("site").agg(
        F.count("own").alias("hosts"), F.coalesce(F.sum("own"), F.lit(0.0)).alias("bad_hosts"))
    share = F.try_divide("all_bad", "all_labels")
    error = F.sqrt(F.try_divide(share * (1 - share) + 0.01, F.col("labels")))
    alike = (F.col("labels") > 0) & (F.abs(F.col("own") - share) <= LIKE_SIBLINGS * error)
    merged, unlabelled = F.coalesce(alike, F.lit(False)), F.col("labels") == 0
    labels = F.when(merged, F.col("all_labels")).when(
        unlabelled, F.col("siblings") + F.col("hosts")).otherwise(F.col("labels"))
    bad = F.when(merged, F.col("all_bad")).when(
        unlabelled, F.col("bad_siblings") + F.col("bad_hosts")).otherwise(F.col("bad"))
    purity = (bad + PRIOR_LABELS * PRIOR_SHARE) / (labels + PRIOR_LABELS)
    judged = spread_join(spread_join(leaves, pools, "shape", F.col("template")), hosts, "site", F.col("host")).select(
        F.struct("host", "template").alias("node"), purity.alias("purity"),
        F.when(purity >= REJECT_FROM, "block").otherwise("allow").alias("learned"))
    return spread_join(rows.withColumn("node", F.struct("host", "template")), judged, "node", F.col("path")).select(
        "host", "path", "template", "purity", "learned")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``template`` for every row.

    Of the rules that fit, the longest decides. Pages that a rule decides are the labels from which
    the templates learn. A null URL, or one without ``://``, has an empty host and
    path and is judged like any other.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url")).select(
        "page_id", host.alias("host"), path.alias("path"))
    ordered = sorted(rules, key=lambda r: len(r.name), reverse=True)
    rule = F.coalesce(*(F.when(r.fits(F.col("host"), F.col("path")), F.lit(r.name)) for r in ordered))
    ruled = F.coalesce(*(F.when(F.col("rule") == r.name, F.lit(r.verdict)) for r in ordered))
    rows = rows.withColumn("rule", rule).withColumn("ruled", ruled)
    verdicts = template_verdicts(rows.withColumn("blocked", (F.col("ruled") == "block").cast("bigint")))
    verdicts = verdicts.select(F.struct("host", "path").alias("address"), "template", "learned")
    return spread_join(rows.withColumn("address", F.struct("host", "path")), verdicts, "address", F.col("page_id")).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "learned").alias("verdict"), "template")
