"""URL filter: stated rules first, then a tree of path templates learned for each host.

A rule names a host and the start of a path. It fits its host and all subdomains; the longest rule
that fits decides. The addresses that rules decide also serve as labels for the others: each host
has a tree of path templates, in which segments that vary (they hold digits, or their parent has
very many children) become wildcards. Segments that a rule for the host names in full never do, so
what a rule says of one folder isn't learned for its neighbours. Branches of one parent whose share
of blocked addresses doesn't differ significantly are merged. An address without a rule is blocked
if its template is nearly pure: if the smoothed share of blocked ones among its labelled addresses
is high enough. That takes something to compare with: labels under the address's own first segment,
or an allowed address that a rule decides on the same host.

Only counts per template are shuffled to build the trees, never single addresses.

Defined cases: a NULL address, or one without ``://``, has an empty host and path; it fits no rule
and is allowed. A template without labels is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.rows import read
from salescast.storage import reliable_checkpoint


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)
# Levels of a template; what lies deeper counts as one more segment.
DEPTH = 4
MOST_CHILDREN = 50
# Added to the allowed and to the blocked addresses of each template.
SMOOTHING = 1.0
# Smoothed share of blocked addresses from which on a template is blocked.
BLOCKED_SHARE = 0.8
# Standard errors between a branch and its siblings from which on it stands alone.
DIFFERENT = 2.0
WILDCARD = "*"


def host_and_path(url: Column) -> tuple[Column, Column]:
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(after, r"^([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def host_fits(rule: Rule) -> Column:
    return (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)


def rule_columns(rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; NULL if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = host_fits(rule) & F.col("path").startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def path_parts(path: Column) -> Column:
    """The first ``DEPTH`` segments of a path and the rest."""
    return F.array_remove(F.split(path, "/", DEPTH + 2), "")


def named_parts(rules: Sequence[Rule]) -> Column:
    """How many of the first ``parts`` of an address are named in full by a rule for its ``host``."""
    found = [F.lit(0), F.lit(0)]
    for rule in rules:
        names = [F.lit(name) for name in rule.path.split("/")[:-1] if name][:DEPTH]
        found += [
            F.when(host_fits(rule) & (F.slice("parts", 1, n) == F.array(*names[:n])), n)
            for n in range(1, len(names) + 1)]
    return F.greatest(*found)


def segments() -> Column:
    """``parts`` with wildcards for those with digits, after the ``named`` ones."""
    return F.transform("parts", lambda part, i: F.when(
        part.rlike("[0-9]") & (i >= F.col("named")), WILDCARD).otherwise(part))


def generalised(templates: DataFrame) -> DataFrame:
    """Add ``template``: ``segments`` with wildcards for children of nodes that have very many."""
    out = templates.withColumn("template", F.col("segments"))
    for level in range(1, DEPTH + 1):
        parent = F.slice("template", 1, level - 1)
        own = F.when(F.col("named") < level, F.try_element_at("template", F.lit(level)))
        crowded = out.where(own.isNotNull()).groupBy("host", parent.alias("parent")).agg(
            F.approx_count_distinct(own).alias("children")).where(F.col("children") > MOST_CHILDREN)
        out = out.withColumn("parent", parent).join(crowded, ["host", "parent"], "left").select(
            "host", "segments", "named", "labelled", "blocked",
            F.when(F.col("children").isNotNull() & own.isNotNull(), F.concat(
                F.col("parent"), F.array(F.lit(WILDCARD)),
                F.slice("template", level + 1, DEPTH + 2))).otherwise(F.col("template"))
            .alias("template"))
    return out


def template_verdicts(addresses: DataFrame) -> DataFrame:
    """(host, segments, purity): the smoothed share of blocked addresses of every template.

    It is NULL for addresses that have nothing to be compared with. ``addresses`` has host, segments,
    the number of ``named`` ones and a ``label`` (block, allow or NULL).
    """
    counts = reliable_checkpoint(addresses.groupBy("host", "segments").agg(
        F.max("named").alias("named"),
        F.count("label").alias("labelled"),
        F.count_if(F.col("label") == "block").alias("blocked")))
    tree = reliable_checkpoint(generalised(counts))
    parent = F.slice("template", 1, F.greatest(F.size("template") - 1, F.lit(0)))
    branches = tree.groupBy("host", "template").agg(
        F.sum("labelled").alias("n"), F.sum("blocked").alias("k")).withColumn("parent", parent)
    siblings = branches.where("n > 0").groupBy("host", "parent").agg(
        F.sum("n").alias("all_n"), F.sum("k").alias("all_k"))
    share = F.col("all_k") / F.col("all_n")
    error = F.sqrt(share * (1 - share) / F.col("n"))
    compared = branches.join(siblings, ["host", "parent"], "left").withColumn(
        "similar", (F.col("n") > 0) & (F.abs(F.try_divide("k", "n") - share) <= DIFFERENT * error))
    merged = compared.where("similar").groupBy("host", "parent").agg(
        F.sum("n").alias("merged_n"), F.sum("k").alias("merged_k"))
    labelled = F.when(F.col("similar"), F.col("merged_n")).otherwise(F.col("n"))
    blocked = F.when(F.col("similar"), F.col("merged_k")).otherwise(F.col("k"))
    purity = compared.join(merged, ["host", "parent"], "left").select(
        "host", "template",
        ((blocked + SMOOTHING) / (labelled + 2 * SMOOTHING)).alias("purity"))
    first = F.coalesce(F.try_element_at("segments", F.lit(1)), F.lit("")).alias("first")
    judged = counts.where("labelled > 0")
    known = judged.select("host", first, F.lit(True).alias("known")).distinct()
    allowing = judged.where("blocked < labelled").select(
        "host", F.lit(True).alias("allowing")).distinct()
    return tree.join(purity, ["host", "template"]).withColumn("first", first).join(
        known, ["host", "first"], "left").join(allowing, "host", "left").select(
        "host", "segments", F.when(F.coalesce("known", "allowing"), F.col("purity")).alias("purity"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``row`` (the page's own columns), ``host``, ``path``, the ``rule`` and the ``verdict``."""
    host, path = host_and_path(F.col("url"))
    name, decided = rule_columns(rules)
    addresses = pages.select(
        F.struct("*").alias("row"), host.alias("host"), path.alias("path")).select(
        "row", "host", "path", path_parts(F.col("path")).alias("parts"),
        name.alias("rule"), decided.alias("label")).withColumn("named", named_parts(rules)).select(
        "row", "host", "path", segments().alias("segments"), "named", "rule", "label")
    purity = template_verdicts(addresses)
    learned = F.when(F.col("purity") >= BLOCKED_SHARE, "block").otherwise("allow")
    return addresses.join(purity, ["host", "segments"], "left").select(
        "row", "host", "path", "rule", F.coalesce("label", learned).alias("verdict"), "purity")


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: host and path of its address, the rule that fits, and whether it is allowed."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).select("row.page_id", "host", "path", "rule", "verdict")
