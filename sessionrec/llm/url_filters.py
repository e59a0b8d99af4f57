"""Allowing and blocking pages by URL rules, carried over to the pages' aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.llm.components import connected_components
from sessionrec.sources.storage import materialize
from sessionrec.sources.tables import read_table

#: Rules as host and path, with their verdict. The longest that fits decides.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, _URL, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is this one or a parent domain and whose path begins this one; else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        own_host, _, own_path = rule.partition("/")
        fits.append(F.when(((host == own_host) | host.endswith("." + own_host)) & path.startswith("/" + own_path), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _verdict(rule: Column, rules: dict[str, str]) -> Column:
    return F.coalesce(*[F.when(rule == r, v) for r, v in rules.items()], F.lit(None).cast("string"))


def alias_key(url: Column) -> Column:
    """A URL without its fragment, its host in lower case. One without ``://`` has none and is no alias of anything."""
    return F.when(F.contains(url, F.lit("://")), F.concat(F.lower(F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)),
                                                       F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)))


def page_links(pages: DataFrame) -> DataFrame:
    """``a, b``: a page's URL and the URL that it redirects to by a refresh tag or names as canonical."""
    markup = F.regexp_replace("html", r"(?is)<!--.*?-->|<script\b.*?</script\s*>", "")
    head = F.element_at(F.split(markup, r"(?i)<body\b", 2), 1)
    tags = pages.select("url", F.explode(F.regexp_extract_all(head, F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0))).alias("tag"))
    href = F.regexp_extract("tag", r"""(?i)\bhref\s*=\s*["']?([^"'>\s]+)""", 1)
    refresh = F.regexp_extract("tag", r"""(?i)\bcontent\s*=\s*["']?\s*[\d.]*\s*[;,]\s*url\s*=\s*["']?([^"'>\s]+)""", 1)
    target = F.when(F.col("tag").rlike(r"""(?i)^<link\b.*\brel\s*=\s*["']?[^"'>]*\bcanonical\b"""), href).when(
        F.col("tag").rlike(r"""(?i)^<meta\b.*\bhttp-equiv\s*=\s*["']?refresh\b"""), refresh)
    found = materialize(tags.select("url", F.regexp_replace(target, "&amp;", "&").alias("target")).where("target != ''"),
                        pages.sparkSession, "page_links")
    target, site = F.col("target"), F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*(/[^?#]*/|/|)", 1)
    absolute = (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
                .when(target.startswith("//"), F.concat(F.substring_index("url", "//", 1), target))
                .when(target.startswith("/"), F.concat(site, target))
                .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target)))
    return found.select(alias_key(F.col("url")).alias("a"), absolute.alias("b")).select(
        "a", alias_key(F.col("b")).alias("b")).where("a != b").distinct()


def judge_urls(pages: DataFrame, links: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    A page that a rule fits has the rule's verdict. Any other page takes that of its aliases, the URLs that ``links``
    (a, b) connects with it over any number of steps, whether or not they are pages themselves: it is blocked when a
    rule blocks one of them and none is explicitly allowed, and allowed otherwise.

    ``rules`` are a setting of at most some hundred entries and become part of the query. A null URL, or one without
    ``://``, has an empty host and path, fits no rule and is allowed. Repeated rows each get a verdict; other columns
    are ignored.
    """
    spark = pages.sparkSession
    aliases = materialize(connected_components(links, "a", "b"), spark, "aliases")
    node = F.col("node")
    judged = aliases.withColumn("verdict", _verdict(fitting_rule(url_host(node), url_path(node), rules), rules))
    groups = judged.groupBy("component").agg(
        F.coalesce(F.bool_or(F.col("verdict") == "block"), F.lit(False)).alias("blocked"),
        F.coalesce(F.bool_or(F.col("verdict") == "allow"), F.lit(False)).alias("allowed")).where("blocked and not allowed")
    blocked = materialize(aliases.join(groups, "component").select("node"), spark, "blocked_aliases")
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    own = pages.select("page_id", host.alias("host"), path.alias("path"),
                       fitting_rule(host, path, rules).alias("rule"), alias_key(F.col("url")).alias("key"))
    alias = F.when(F.col("node").isNotNull(), "block").otherwise("allow")
    return own.join(blocked, F.col("key") == F.col("node"), "left").select(
        "page_id", "host", "path", "rule", F.coalesce(_verdict(F.col("rule"), rules), alias).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by URL rules and the pages' redirects and canonical links."""
    return judge_urls(read_table(spark, data_dir, "pages", ["page_id", "url"]),
                      page_links(read_table(spark, data_dir, "pages", ["url", "html"])))
