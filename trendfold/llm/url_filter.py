"""URL filtering: fixed rules first, then a tree of path templates per host.

Paths of one host are folded into templates, level by level: segments that vary with
every page become ``*``, and so do branches whose labelled pages do not differ
significantly from those of their siblings.  A template whose labelled pages are
mostly blocked, after smoothing, is rejected with all its pages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendfold.sources.tables import Workspace

#: (domain, path prefix, verdict); a rule holds for the domain and all its subdomains.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: Path segments with a level of their own; deeper ones share the last level.
LEVELS = 4
#: A level with at least so many kinds of segment, each on fewer pages than that on average, is variable.
VARIABLE_KINDS = 8
PAGES_PER_KIND = 4
#: Standard errors by which a branch must differ from its siblings to stay apart.
APART = 1.96
#: Pages with the prior share of blocked ones that are added to each template's own, and the share that rejects it.
PRIOR_PAGES = 4.0
PRIOR_BLOCKED = 0.1
REJECTED_FROM = 0.7

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(found, _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (domain and path) and ``verdict``; null if none does."""
    ranked = sorted(rules, key=lambda r: len(r[0]) + len(r[1]), reverse=True)
    cases = [
        F.when(
            ((host == domain) | host.endswith(f".{domain}")) & path.startswith(prefix),
            F.struct(F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for domain, prefix, verdict in ranked
    ]
    return F.coalesce(*cases)


def path_steps(path: Column) -> list[Column]:
    """The path's segments by level, numbers shown as ``0``; null below its end."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    shapes = F.transform(segments, lambda s: F.regexp_replace(s, "[0-9]+", "0"))
    rest = F.array_join(F.slice(shapes, LEVELS, F.greatest(F.size(shapes), F.lit(1))), "/")
    return [F.get(shapes, i) for i in range(LEVELS - 1)] + [F.when(F.size(shapes) >= LEVELS, rest)]


def _same(left: list[Column], right: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, (x.eqNullSafe(y) for x, y in zip(left, right)))


def path_templates(pages: DataFrame) -> DataFrame:
    """Fold labelled pages into templates and judge each.

    ``pages`` has ``host``, ``step0`` to ``step3`` and ``blocked`` (1, 0, or null for
    pages without a label).  Returns each distinct host and steps with ``template``
    and ``rejected``.  A template without labelled pages is never rejected.
    """
    space = Workspace(pages.sparkSession)
    steps = [f"step{i}" for i in range(LEVELS)]
    sums = [F.sum(x).alias(x) for x in ("n", "labelled", "bad")]
    counts = F.lit(1).alias("n"), F.col("blocked").isNotNull().cast("int").alias("labelled"), F.coalesce("blocked", F.lit(0)).alias("bad")
    tree = pages.select("host", *steps, *counts).groupBy("host", *steps).agg(*sums)
    tree = space.materialize(tree.withColumn("template", F.lit("")), "paths")
    for level, step in enumerate(steps):
        branches = tree.groupBy("host", "template", step).agg(*sums)
        around = branches.where(F.col(step).isNotNull()).groupBy(F.col("host").alias("h"), F.col("template").alias("t")).agg(
            F.count("*").alias("kinds"), F.sum("n").alias("all_n"), F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad")
        )
        rate = F.col("all_bad") / F.greatest("all_labelled", F.lit(1))
        error = F.sqrt(rate * (1 - rate) / F.greatest("labelled", F.lit(1)))
        differs = F.abs(F.col("bad") / F.greatest("labelled", F.lit(1)) - rate) > APART * error
        varies = (F.col("kinds") >= VARIABLE_KINDS) & (F.col("all_n") < PAGES_PER_KIND * F.col("kinds"))
        apart = ~varies & (F.col("labelled") > 0) & differs
        named = branches.join(around, _same([F.col("host"), F.col("template")], [F.col("h"), F.col("t")])).select(
            F.col("host").alias("h"), F.col("template").alias("t"), F.col(step).alias("s"),
            F.concat("template", F.lit("/"), F.when(apart, F.col(step)).otherwise("*")).alias("longer"),
        )
        same = _same([F.col("host"), F.col("template"), F.col(step)], [F.col("h"), F.col("t"), F.col("s")])
        longer = tree.join(named, same, "left").withColumn("template", F.when(F.col(step).isNull(), F.col("template")).otherwise(F.col("longer")))
        tree = space.materialize(longer.drop("h", "t", "s", "longer"), f"templates{level}")
    share = (F.sum("bad") + PRIOR_PAGES * PRIOR_BLOCKED) / (F.sum("labelled") + PRIOR_PAGES)
    verdicts = tree.groupBy(F.col("host").alias("h"), F.col("template").alias("t")).agg((share >= REJECTED_FROM).alias("rejected"))
    return tree.join(verdicts, _same([F.col("host"), F.col("template")], [F.col("h"), F.col("t")])).select("host", *steps, "template", "rejected")


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``): its host, path, rule, template and verdict.

    Pages that a rule decides are labelled examples for the templates, which judge the
    rest.  ``labelled`` adds examples of your own: ``url`` and ``blocked``, a boolean.  Null urls and those without ``://`` have an empty host and
    path, and are allowed.
    """
    steps = [f"step{i}" for i in range(LEVELS)]
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parsed.withColumn("fixed", rule_for(F.col("host"), F.col("path"), rules)).withColumns(dict(zip(steps, path_steps(F.col("path")))))
    blocked = F.when(F.col("fixed").isNotNull(), (F.col("fixed.verdict") == "block").cast("int"))
    examples = ruled.select("host", *steps, blocked.alias("blocked"))
    if labelled is not None:
        own = labelled.select(host_of(F.col("url")).alias("host"), *(s.alias(n) for s, n in zip(path_steps(path_of(F.col("url"))), steps)), F.col("blocked").cast("int"))
        examples = examples.unionByName(own)
    templates = path_templates(examples)
    found = templates.select(*[F.col(c).alias(f"t_{c}") for c in ("host", *steps)], "template", "rejected")
    same = _same([F.col(c) for c in ("host", *steps)], [F.col(f"t_{c}") for c in ("host", *steps)])
    learned = F.when(F.col("rejected"), F.lit("block")).otherwise("allow")
    return ruled.join(found, same, "left").select(
        "page_id", "host", "path", F.col("fixed.rule").alias("rule"), F.coalesce("fixed.verdict", learned).alias("verdict"), "template"
    )


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url under the production rules."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
