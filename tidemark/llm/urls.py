"""URL filtering: explicit host and path rules, carried over to redirects and canonical links."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host, with its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


PRODUCTION_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]+)?"
_REMOTE = r"(?i)^\s*https?://"
_OTHER_SCHEME = "(?i)^[a-z][a-z0-9+.-]*:"
_LINK_TAG = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH_TAG = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """The lower-cased host after the first ``://``; empty for null and for text without one."""
    return F.coalesce(_ascii_lower(F.regexp_extract(url, _ADDRESS, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """The path as written, up to a query or fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def url_query(url: Column) -> Column:
    """The query with its question mark; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 3), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest fitting rule as (rule, verdict), or null; of equally long ones allow wins."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.verdict == "allow")):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        choice = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(choice)
    return choice


def _without_dots(path: Column) -> Column:
    """A path that starts with a slash, its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    taken = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"), lambda done, step: (
        F.when(step == ".", done).when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).otherwise(F.array_append(done, step))
    ))
    return F.concat(F.lit("/"), F.array_join(taken, "/"))


def _resolved(target: Column, url: Column) -> Column:
    """A target without scheme and host, as a full address on the page's host."""
    path, rest = F.regexp_extract(target, "^[^?#]*", 0), F.regexp_extract(target, "[?#].*", 0)
    folder = F.regexp_replace(F.concat(F.lit("/"), F.regexp_replace(url_path(url), "^/", "")), r"[^/]*\z", "")
    page = F.concat(url_path(url), F.when(rest.startswith("?"), "").otherwise(url_query(url)))
    full = F.when(path == "", page).when(path.startswith("/"), _without_dots(path)).otherwise(_without_dots(F.concat(folder, path)))
    return F.concat(F.lit("http://"), url_host(url), full, rest)


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target) for the canonical link and the refresh redirect that a page's html declares.

    Relative targets are resolved against the page's URL; those of other
    schemes than http and https are dropped.
    """
    tags = F.array(
        F.regexp_extract(F.regexp_extract("html", _LINK_TAG, 0), r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1),
        F.regexp_extract(F.regexp_extract("html", _REFRESH_TAG, 0), r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1),
    )
    declared = F.lower("html").contains("canonical") | F.lower("html").contains("refresh")
    found = pages.where(declared).select("url", F.explode(tags).alias("target")).where("target <> ''")
    found = found.withColumn("target", F.regexp_replace("target", "(?i)&(amp|#38|#x26);", "&"))
    absolute = (
        F.when(F.col("target").rlike(_REMOTE), F.col("target"))
        .when(F.col("target").startswith("//"), F.concat(F.lit("http:"), "target"))
        .when(~F.col("target").rlike(_OTHER_SCHEME), _resolved(F.col("target"), F.col("url")))
    )
    return found.select("url", absolute.alias("target")).where("target is not null")


def _address(url: Column) -> Column:
    """Host, path and query; null without a host, as such URLs have nothing in common."""
    return F.when(url_host(url) != "", F.concat(url_host(url), url_path(url), url_query(url)))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[UrlRule] = PRODUCTION_RULES) -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages`` (columns of those names are replaced).

    The longest fitting rule decides.  An address without one takes the
    decision of the addresses that ``links`` (url, target) connect it to,
    directly or through others: block if a rule blocks any of them, unless a
    rule allows one, since an explicit allow outranks a passed-on block.  All
    else is allowed.  Two URLs that differ in scheme or fragment alone share an
    address.  One with a query that no link names takes the decision of the
    same address without it.  Null URLs have an empty host and path.
    """
    nodes = connected_components(links.select(_address(F.col("url")).alias("a"), _address(F.col("target")).alias("b")), "a", "b")
    known = matching_rule(F.regexp_extract("node", "^[^/?]*", 0), F.regexp_extract("node", "^[^/?]*([^?]*)", 1), rules).verdict
    passed_on = nodes.groupBy("component").agg(
        F.max(F.coalesce(known == "block", F.lit(False))).alias("blocked"), F.max(F.coalesce(known == "allow", F.lit(False))).alias("allowed")
    )
    verdict = F.when(F.col("blocked") & ~F.col("allowed"), "block").otherwise("allow")
    linked = nodes.join(passed_on, "component").select("node", verdict.alias("passed_on")).checkpoint()
    own = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    own = own.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    # Pages with a rule need no alias, so a popular address of theirs is not looked up.
    alias = F.when(F.col("_rule").isNull(), _address(F.col("url")))
    bare = F.when(F.col("_rule").isNull() & (url_query(F.col("url")) != ""), F.concat("host", "path"))
    # Addresses never start with a slash.  Pages that look nothing up get such keys of their own, so a join spreads them.
    nowhere = F.concat(F.lit("/"), F.xxhash64(F.struct(*[f.name for f in pages.schema if "map<" not in f.dataType.simpleString()])))
    for name, address in (("_own", alias), ("_bare", bare)):
        found = linked.select(F.col("node").alias(f"{name}_node"), F.col("passed_on").alias(name))
        own = own.join(found, F.coalesce(address, nowhere) == F.col(f"{name}_node"), "left")
    return own.withColumns({
        "rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", "_own", "_bare", F.lit("allow")),
    }).drop("_rule", "_own", "_own_node", "_bare", "_bare_node")


def page_verdicts(pages: DataFrame) -> DataFrame:
    """Judge every page by the production rules and the links that the pages declare."""
    return judge_urls(pages.select("page_id", "url"), page_links(pages)).select("page_id", "host", "path", "rule", "verdict")
