"""URL filter: prefix rules, and redirect equivalence for pages that no rule fits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.llm.components import connected_components
from kontor.session import work_dir

# (verdict, host and path prefix). A rule fits its host and all subdomains.
RULES = (
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
    ("allow", "com/fr/"), ("block", "com/de/"),
)
CANONICAL = (r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)")
REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; empty for null or without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_query(url: Column) -> Column:
    """The query string with its ``?``, or an empty text."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null when none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + prefix)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def address(url: Column) -> Column:
    """What makes two urls one address: host, path and query, without scheme, fragment,
    ``www.`` or ``m.``, and a closing slash or ``.html`` of the path. Null without a host."""
    host = F.regexp_replace(url_host(url), r"^(?:www|m)\.", "")
    return F.when(host != "", F.concat(
        host, F.regexp_replace(url_path(url), r"(?:/|\.html?)$", ""), url_query(url)))


def absolute_url(target: Column, url: Column) -> Column:
    """Where a link to ``target`` in the page at ``url`` leads, with ``.`` and ``..`` resolved
    and without fragment; null for links such as ``mailto:``."""
    origin = F.regexp_extract(url, r"^([^/]*://[^/?#]*)", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(url_path(url), r"(?s)^/(.*/)?", 1))
    full = (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
            .when(target.startswith("/"), F.concat(origin, target))
            .when(target.rlike("^[?#]"), F.concat(origin, url_path(url)))
            .otherwise(F.concat(origin, folder, target)))
    steps = F.split(F.regexp_replace(url_path(full), r"(/\.\.?)$", "$1/"), "/")
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda path, step: (
        F.when(step == "..", F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(1))))
        .when(step == ".", path).otherwise(F.concat(path, F.array(step)))))
    return F.concat(F.regexp_extract(full, r"^([^/]*://[^/?#]*)", 1), F.array_join(walked, "/"), url_query(full))


def alias_links(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Edges (a, b) between addresses, and the full url of b as ``target``: canonical links
    and refresh redirects in the page, but for those in its comments."""
    source, text = F.col(f"`{url}`"), F.regexp_replace(F.col(f"`{page}`"), r"(?s)<!--.*?(?:-->|\z)", "")
    targets = F.array(*[F.nullif(F.regexp_extract(text, p, 1), F.lit("")) for p in (CANONICAL, REFRESH)])
    links = pages.select(source.alias("url"), F.explode(targets).alias("target")).filter("target is not null")
    full = links.select("url", absolute_url(F.col("target"), F.col("url")).alias("target"))
    return full.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b"), "target").filter(
        "a is not null and b is not null")


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Verdict for every row: page_id, host, path, rule, verdict.

    A rule that fits decides. Other pages take part in redirect equivalence: addresses
    connected by ``links`` (see ``alias_links``) are aliases, and a page is blocked when one
    of its aliases is blocked by a rule and none is allowed by one, whether or not the alias
    has a row in ``pages``. All others are allowed, among them null urls and urls without a
    host. Repeated rows are judged alike.
    """
    spark = pages.sparkSession
    source = F.col(f"`{url}`")
    parts = pages.select(F.col(f"`{page_id}`").alias("page_id"), url_host(source).alias("host"),
                         url_path(source).alias("path"), address(source).alias("address"))
    path = work_dir(spark, "url-rules")
    parts.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)).write.parquet(path)
    judged = spark.read.parquet(path)
    path = work_dir(spark, "url-links")
    links.write.parquet(path)
    links = spark.read.parquet(path)
    roots = connected_components(links).toDF("address", "root")
    target = F.col("target")
    linked = links.select(F.col("b").alias("address"),
                          matching_rule(url_host(target), url_path(target), rules).alias("fit"))
    ruled = (judged.select("address", "fit").union(linked).filter("fit is not null and address is not null")
             .groupBy("address").agg(F.min("fit.verdict").alias("verdict")))
    grouped = (ruled.join(roots, "address", "left").withColumn("root", F.coalesce("root", "address"))
               .groupBy("root").agg(F.min("verdict").alias("group_verdict")))  # allow sorts first
    named = roots.union(ruled.join(roots, "address", "left_anti").select("address", F.col("address").alias("root")))
    aliases = named.join(grouped, "root").select("address", "group_verdict")
    return (judged.join(aliases, "address", "left")
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", "group_verdict", F.lit("allow")).alias("verdict")))
