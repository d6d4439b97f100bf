"""Judge page addresses by rules, and where no rule speaks by the template of their path.

The paths of a host form a tree. Segments that vary (numbers, hashes, dates, or very many values in one place) become
wildcards; sibling branches whose labelled pages are alike in the share blocked are merged into a wildcard too, level by
level. Pages that a rule decides are the labels. A template is rejected if its share of blocked pages, smoothed towards its host's and all hosts', is a half
or more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.session import scratch_path

# A rule is a host and a path prefix; it holds for the host and its subdomains, and the longest that fits wins.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
         ("block", "com/de/"))
WILDCARD = "*"
DEPTH = 8
MANY_VALUES = 100
PRIOR_PAGES = 4.0
ALIKE_DEVIATIONS = 2.0
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first :// up to /, ?, # or the end, with A-Z in lower case; empty without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest fitting rule as a struct of verdict and rule, or NULL. Of equally long rules the last wins."""
    chosen = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        of_host, slash, prefix = rule.partition("/")
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith(slash + prefix)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(chosen)
    return chosen


def general_path(path: Column) -> Column:
    """The path with a wildcard for each segment that has a digit or more than 40 characters."""
    varies = r"/(?:[^/0-9]*[0-9][^/]*|[^/]{41,})"
    return F.regexp_replace(path, varies, "/" + WILDCARD)


def alike_siblings(children: DataFrame) -> DataFrame:
    """host, template, name, as: what each branch is called once siblings with like shares of blocked pages are one.

    `children` has host, template, name, n (labelled pages), bad (blocked ones) and share (that of all siblings). In the
    order of their shares, smoothed towards the siblings', two neighbours are alike unless they differ by more than
    `ALIKE_DEVIATIONS` standard errors. A run of alike branches is a numbered wildcard, the first one without number.
    """
    pages = F.col("n") + PRIOR_PAGES
    sized = children.withColumn("pages", pages).withColumn("own", (F.col("bad") + PRIOR_PAGES * F.col("share")) / pages)
    ordered = Window.partitionBy("host", "template").orderBy("own", "name")  # at most MANY_VALUES rows
    pages_before, before = F.lag("pages").over(ordered), F.lag("own").over(ordered)
    both = (before * pages_before + F.col("own") * F.col("pages")) / (pages_before + F.col("pages"))
    error = F.sqrt(both * (1 - both) * (1 / pages_before + 1 / F.col("pages")))
    apart = sized.withColumn("apart", F.coalesce((F.col("own") - before > ALIKE_DEVIATIONS * error).cast("int"), F.lit(0)))
    runs = apart.withColumn("run", F.sum("apart").over(ordered))
    alone = (F.count(F.lit(1)).over(Window.partitionBy("host", "template", "run")) == 1) & (F.col("values") > 1)
    wildcard = F.concat(F.lit(WILDCARD), F.when(F.col("run") > 0, F.col("run").cast("string")).otherwise(""))
    return runs.select("host", "template", "name", F.when(alone, F.col("name")).otherwise(wildcard).alias("as"))


def path_templates(branches: DataFrame) -> DataFrame:
    """The template of each general path: host, general, labelled, blocked, template.

    The tree of a host is walked from the root. At each level all branches that share a template so far are siblings.
    They become one wildcard if there are more than `MANY_VALUES` of them; otherwise those become one that are alike in
    the share blocked of the pages below them, and a branch unlike all others keeps its name. What follows segment `DEPTH` counts
    as part of it. Each level is stored, so the plan of a level stays small.
    """
    spark, scratch = branches.sparkSession, scratch_path(branches.sparkSession, "path-tree")
    names = F.split("general", "/")
    names = F.when(F.size(names) <= DEPTH + 1, names).otherwise(F.array_append(
        F.slice(names, 1, DEPTH), F.array_join(F.slice(names, DEPTH + 1, F.size(names)), "/")))

    def stored(tree: DataFrame, level: int) -> DataFrame:
        tree.write.parquet(f"{scratch}/{level}")
        return spark.read.parquet(f"{scratch}/{level}")

    tree = stored(branches.withColumn("names", names).withColumn("template", F.lit("")), 0)
    for level in range(1, tree.agg(F.max(F.size("names"))).first()[0] or 1):  # names start with an empty one, before the first slash
        tree = tree.withColumn("name", F.get("names", F.lit(level)))
        children = tree.filter("name is not null").groupBy("host", "template", "name").agg(
            F.sum("labelled").alias("n"), F.sum("blocked").alias("bad"))
        parents = children.groupBy("host", "template").agg(
            ((F.sum("bad") + 0.5) / (F.sum("n") + 1.0)).alias("share"), F.count(F.lit(1)).alias("values"))
        children = children.join(parents, ["host", "template"])
        named = alike_siblings(children.filter(F.col("values") <= MANY_VALUES)).union(
            children.filter(F.col("values") > MANY_VALUES).select("host", "template", "name", F.lit(WILDCARD)))
        tree = stored(tree.join(named, ["host", "template", "name"], "left").withColumn(
            "template", F.coalesce(F.concat("template", F.lit("/"), "as"), "template")).drop("name", "as"), level)
    return tree.drop("names")


def judge_templates(branches: DataFrame) -> DataFrame:
    """Verdict for each general path of a host: host, general, template, verdict.

    `branches` counts pages by host and general path: labelled (pages that a rule decides), blocked (of those).
    """
    merged = path_templates(branches)
    hosts = merged.groupBy("host").agg(F.sum("labelled").alias("host_labelled"), F.sum("blocked").alias("host_blocked"))
    overall = merged.agg(((F.coalesce(F.sum("blocked"), F.lit(0)) + 0.5) / (F.coalesce(F.sum("labelled"), F.lit(0)) + 1.0)).alias("share"))
    counts = merged.groupBy("host", "template").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("bad"))
    host_share = (F.col("host_blocked") + PRIOR_PAGES * F.col("share")) / (F.col("host_labelled") + PRIOR_PAGES)
    purity = (F.col("bad") + PRIOR_PAGES * host_share) / (F.col("n") + PRIOR_PAGES)
    judged = (counts.join(hosts, "host").join(F.broadcast(overall))  # overall is a single row
              .select("host", "template", F.when(purity >= 0.5, "block").otherwise("allow").alias("verdict")))
    return merged.select("host", "general", "template").join(judged, ["host", "template"])


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Allow or block every page of (page_id, url): page_id, host, path, rule, verdict, template.

    `rule` is the rule that decided, else NULL and the verdict is the template's. A NULL url, or one without ://,
    has an empty host and path and is judged with the others of that kind. Repeated rows each get a row; an empty
    table gives none; other columns are not read. The rules are a short list, part of the query itself.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parsed.withColumn("ruled", rule_for(F.col("host"), F.col("path"), rules)).withColumn("general", general_path(F.col("path")))
    branches = ruled.groupBy("host", "general").agg(
        F.count("ruled").alias("labelled"), F.count(F.when(F.col("ruled.verdict") == "block", 1)).alias("blocked"))
    templates = judge_templates(branches).withColumnRenamed("verdict", "by_template")
    return ruled.join(templates, ["host", "general"], "left").select(
        "page_id", "host", "path", F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", "by_template").alias("verdict"), "template")
