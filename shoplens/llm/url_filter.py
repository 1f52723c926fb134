"""Which page addresses to keep: given rules first, then templates learnt from them.

Pages that a rule decides are the labelled examples. Per host, paths form a tree whose
variable segments become wildcards; sibling branches with a similar share of blocked
pages are merged, and a template is rejected when nearly all labelled pages of its branch
are blocked, smoothed by what the host as a whole shows. A template without labelled
pages is never rejected, whatever the rest of its host shows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

RULES: dict[str, str] = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_urls(pages: DataFrame) -> DataFrame:
    """page_id, host and path of every page; both are empty without a url or a ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    return pages.select(
        "page_id",
        F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER).alias("host"),
        F.regexp_extract(url, pattern, 2).alias("path"),
    )


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits host and path, or NULL.

    A rule is a host, which stands for its subdomains too, and the start of a path. This
    is one expression over all rules, meant for hand-kept lists of up to some hundreds.
    """

    def fits(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        return F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(slash + path)

    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in longest_first], F.lit(None).cast("string"))


def _split_branches(growing: DataFrame, level: int, max_names: int) -> DataFrame:
    """``growing`` one level further down: each path's next segment is added to its template and branch."""
    node = ["host", "branch"]
    growing = growing.withColumn("name", F.coalesce(F.get("segments", F.lit(level)), F.lit("")))  # empty: the path ends here
    counts = [F.sum(c).alias(c) for c in ("n", "labelled", "blocked")]
    names = growing.groupBy(*node, "name").agg(*counts)
    varied = names.where("name <> ''").groupBy(*node).agg(F.count("*").alias("names"), F.sum("n").alias("uses"))
    varies = (F.col("names") > max_names) & (F.col("uses") < 5 * F.col("names")) & (F.col("name") != "")
    named = names.join(varied, node, "left").withColumn("segment", F.when(varies, F.lit("*")).otherwise(F.col("name")))

    # Siblings with the same share of blocked pages, in per cent, count together at once, so at
    # most 101 of them are compared. Neighbours in that order merge unless they differ significantly.
    siblings = named.groupBy(*node, "segment").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    siblings = siblings.withColumn("share", F.when(F.col("segment") != "", F.floor(F.try_divide(100 * F.col("blocked"), F.col("labelled")))))
    shares = siblings.where("share is not null").groupBy(*node, "share")
    shares = shares.agg(F.sum("labelled").alias("own"), F.sum("blocked").alias("bad"), F.min("segment").alias("first"))
    by_share = Window.partitionBy(*node).orderBy("share")
    before, bad_before = F.lag("own").over(by_share), F.lag("bad").over(by_share)
    pooled = (F.col("bad") + bad_before) / (F.col("own") + before)
    noise = F.sqrt(pooled * (1 - pooled) * (1 / F.col("own") + 1 / before))
    differs = F.coalesce(F.col("bad") / F.col("own") - bad_before / before > 1.96 * noise, F.lit(True))
    runs = shares.withColumn("differs", differs.cast("int")).withColumn("run", F.sum("differs").over(by_share))
    merged = runs.select(*node, "share", F.min("first").over(Window.partitionBy(*node, "run")).alias("merged"))

    branches = siblings.join(merged, [*node, "share"], "left").select(*node, "segment", F.coalesce("merged", "segment").alias("next"))
    steps = named.select(*node, "name", "segment").join(branches, [*node, "segment"])
    own = F.when(F.col("segment") == "", F.col("template")).otherwise(F.concat("template", F.lit("/"), "segment"))
    return growing.join(steps, [*node, "name"]).select(
        "host", "segments", "n", "labelled", "blocked", F.concat("branch", F.lit("/"), "next").alias("branch"), own.alias("template")
    )


def path_templates(shapes: DataFrame, max_names: int = 20) -> DataFrame:
    """The template of every shape of path, and the labelled pages that speak for it.

    ``shapes`` has host, segments, n, labelled and blocked per distinct shape; the result has host,
    segments, template, labelled and blocked. Trees grow level by level from the root. A
    segment becomes ``*`` where its parent has over ``max_names`` names, used under five times
    each on average. Siblings whose shares of blocked pages don't differ significantly grow
    on as one branch, with their labelled pages together. A branch ends where its paths do,
    or where nothing is left to tell apart: no blocked page, or no page without a label.
    """
    growing = shapes.withColumns({"branch": F.lit(""), "template": F.lit("")})
    finished, level = [], 0
    while True:
        nodes = growing.groupBy("host", "branch").agg(
            F.sum("n").alias("pages"),
            F.sum("labelled").alias("all_labelled"),
            F.sum("blocked").alias("all_blocked"),
            F.max(F.size("segments")).alias("depth"),
        )
        grows = (F.col("all_blocked") > 0) & (F.col("pages") > F.col("all_labelled")) & (F.col("depth") > level)
        tree = stored(growing.join(nodes, ["host", "branch"]).withColumn("grows", grows), "url-tree")
        below = F.when(F.size("segments") > level, F.lit("/*")).when(F.col("template") == "", F.lit("/")).otherwise(F.lit(""))
        finished.append(
            tree.where("not grows").select(
                "host",
                "segments",
                F.concat("template", below).alias("template"),
                F.col("all_labelled").alias("labelled"),
                F.col("all_blocked").alias("blocked"),
            )
        )
        rest = tree.where("grows").select("host", "segments", "n", "labelled", "blocked", "branch", "template")
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, finished)
        growing, level = _split_branches(rest, level, max_names), level + 1


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str] = RULES,
    weight: float = 10.0,
    prior: float = 0.2,
    reject_at: float = 0.8,
) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url): page_id, host, path, rule, verdict, template, purity.

    The rule's verdict counts where one fits, else the template's. ``purity`` is the share of
    blocked pages in the template's branch, smoothed with ``weight`` pages at its host's share,
    which is itself smoothed with ``weight`` pages at ``prior``. Templates without labelled
    pages have no purity and stay allowed.
    """
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    judged = split_urls(pages).withColumn("rule", matching_rule(rules))
    judged = judged.withColumn("segments", F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s)))
    judged = judged.withColumn("given", F.when(F.col("rule").isNotNull(), verdicts[F.col("rule")]))
    keys = ["host", "segments"]
    shapes = stored(
        judged.groupBy(*keys).agg(
            F.count("*").alias("n"),
            F.count("given").alias("labelled"),
            F.count(F.when(F.col("given") == "block", 1)).alias("blocked"),
        ),
        "url-shapes",
    )
    hosts = shapes.groupBy("host").agg(F.sum("labelled").alias("host_labelled"), F.sum("blocked").alias("host_blocked"))
    host_share = (F.col("host_blocked") + weight * prior) / (F.col("host_labelled") + weight)
    purity = F.when(F.col("labelled") > 0, (F.col("blocked") + weight * host_share) / (F.col("labelled") + weight))
    lookup = stored(path_templates(shapes).join(hosts, "host").select(*keys, "template", purity.alias("purity")), "url-templates")
    learnt = F.when(F.col("purity") >= reject_at, F.lit("block")).otherwise(F.lit("allow"))
    return judged.join(lookup, keys, "left").select(
        "page_id", "host", "path", "rule", F.coalesce("given", learnt).alias("verdict"), "template", "purity"
    )
