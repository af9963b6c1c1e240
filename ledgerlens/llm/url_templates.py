"""URL filter: explicit host and path rules first, learned path templates for the rest.

A path becomes a template of as many levels.  A segment keeps its name if a rule spells it out, or if at
its level of the host it leads a number of pages with different paths, however large the host
is; all others are one wildcard, so ``/en/4711`` and ``/en/4712`` become ``/en/*``.  Pages that a
rule decides are the labels.  Sibling branches with labels are merged if their shares of
blocked ones don't differ statistically.  A branch is rejected when its share of blocked labels is high.  That
share is smoothed by the share of blocking rules among those met below its parent, and that by the
host's; a branch without labels has nothing else to go by.  There a rule counts once, not by its pages: how
many pages ``/de/`` has says nothing about ``/es/``.  So it takes several blocking rules and no allowing one to
reject what no label has touched.

Everything is done with column expressions, joins and grouped sums.  A host with very many pages
is summed map-side before it meets in one task.

Rows: a null url, or one without ``://``, has an empty host and path and follows no rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import saved

#: A segment keeps its name if at least so many pages have it at its level of their host.
NAMED_PAGES = 5
#: Branches differ if their blocked share is this many standard errors off their siblings'.
DIFFERENT = 2.0
#: Labels that the smoothing counts as, and the share of blocked labels that rejects a branch.
SMOOTHING, REJECTED = 4.0, 0.8

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule is ``host/path``; it fits its host and all subdomains if the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _with_templates(pages: DataFrame) -> DataFrame:
    """Add ``parent`` and ``branch``: the template without and with its last level."""
    pages = saved(pages.withColumn("row", F.monotonically_increasing_id()))
    # com/de/ spells out one segment, example.org/en/1 too: the last one may be cut short
    spelled = F.coalesce(F.size(F.split("rule", "/")) - 2, F.lit(0))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    steps = pages.select("row", "host", spelled.alias("spelled"), F.xxhash64("path").alias("way"), F.posexplode(segments).alias("level", "segment"))
    leads = (F.count(F.lit(1)) >= NAMED_PAGES) & (F.min("way") != F.max("way"))
    names = (steps.groupBy("host", "level", "segment").agg((leads | F.max(F.col("spelled") > F.col("level"))).alias("named"))
             .where("named"))
    step = F.struct("level", F.when(F.col("named"), F.col("segment")).otherwise("*").alias("name"))
    branches = (steps.select("row", "host", "level", "segment").join(names, ["host", "level", "segment"], "left")
                .groupBy("row").agg(F.array_sort(F.collect_list(step)).alias("steps"))
                .select("row", F.concat(F.lit("/"), F.array_join("steps.name", "/")).alias("branch")))
    return (pages.join(branches, "row", "left").drop("row").withColumn("branch", F.coalesce("branch", F.lit("")))
            .withColumn("parent", F.regexp_replace("branch", "/[^/]*$", "")))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``template`` of every page.

    ``pages`` has ``page_id`` and ``url``; ``rules`` maps rule strings such as ``example.org/es/`` to ``allow`` or
    ``block`` and becomes part of the query plan, so it should be a list kept by people.
    """
    read = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    read = read.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(says)).otherwise(verdict)
    placed = saved(_with_templates(read.withColumn("ruled", verdict)))

    blocked, labelled = F.sum((F.col("ruled") == "block").cast("int")), F.count("ruled")
    branches = placed.groupBy("host", "parent", "branch").agg(F.coalesce(blocked, F.lit(0)).alias("bad"), labelled.alias("marked"))
    siblings = branches.groupBy("host", "parent").agg(F.sum("bad").alias("sib_bad"), F.sum("marked").alias("sib_marked"))
    near = placed.where("ruled is not null").select("host", "parent", "rule", (F.col("ruled") == "block").cast("int").alias("blocks")).distinct()
    parents = near.groupBy("host", "parent").agg(F.sum("blocks").alias("parent_bad"), F.count(F.lit(1)).alias("parent_marked"))
    met = near.drop("parent").distinct()
    hosts = met.groupBy("host").agg(F.sum("blocks").alias("host_bad"), F.count(F.lit(1)).alias("host_marked"))

    share = F.try_divide("sib_bad", "sib_marked")
    error = F.sqrt(F.try_divide(share * (1 - share), F.col("marked")))
    similar = (F.col("marked") > 0) & (F.abs(F.try_divide("bad", "marked") - share) <= DIFFERENT * error)
    merged = (branches.join(siblings, ["host", "parent"])
              .withColumn("template", F.when(similar, F.concat("parent", F.lit("/(similar)"))).otherwise(F.col("branch"))))
    pooled = merged.groupBy("host", "parent", "template").agg(F.sum("bad").alias("bad"), F.sum("marked").alias("marked"))
    host_rate = (F.coalesce("host_bad", F.lit(0)) + SMOOTHING / 2) / (F.coalesce("host_marked", F.lit(0)) + SMOOTHING)
    parent_rate = (F.coalesce("parent_bad", F.lit(0)) + SMOOTHING * host_rate) / (F.coalesce("parent_marked", F.lit(0)) + SMOOTHING)
    purity = (F.col("bad") + SMOOTHING * parent_rate) / (F.col("marked") + SMOOTHING)
    judged = (pooled.join(parents, ["host", "parent"], "left").join(hosts, "host", "left")
              .select("host", "parent", "template", purity.alias("blocked_share")))
    learned = merged.select("host", "branch", "parent", "template").join(judged, ["host", "parent", "template"])
    says = F.when(F.col("blocked_share") >= REJECTED, "block").otherwise("allow")
    return (placed.join(learned, ["host", "parent", "branch"])
            .select("page_id", "host", "path", "rule", F.coalesce("ruled", says).alias("verdict"),
                    F.coalesce("template", F.lit("")).alias("template"), "blocked_share"))
