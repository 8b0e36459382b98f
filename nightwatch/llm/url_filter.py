"""URL filtering: host and path rules, carried over to aliases of the same page.

Addresses that redirect to each other or name the same canonical address form
one component.  A page without a rule of its own is judged by the rules that
fit any address of its component, allowing before blocking.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightwatch.llm.components import connected_components
from nightwatch.session import materialize

CANONICAL_TAG = "(?is)<link\\b(?=[^>]*\\brel\\s*=\\s*[\"']?canonical)[^>]*\\bhref\\s*=\\s*[\"']?([^\"'\\s>]+)"
REFRESH_TAG = "(?is)<meta\\b(?=[^>]*\\bhttp-equiv\\s*=\\s*[\"']?refresh)[^>]*\\burl\\s*=\\s*[\"']?([^\"'\\s>]+)"
#: Query parameters that track a visit and do not choose the page.
TRACKING = "(?<=[?&])(utm_[a-z]+|ref|fbclid|gclid)=[^&#]*&?"
#: Rules that are sent to every task; longer lists are joined by a shuffle on the host.
BROADCAST_RULES = 100_000


def url_host(url: Column) -> Column:
    """Host of ``url``, A-Z lower-cased; empty for null or an address without ``://``."""
    host = F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path of ``url`` up to ``?``, ``#`` or its end; empty for null or an address without ``://``."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """The address that ``url`` stands for: https, no www. or m., fragment, tracking parameter, .html or final slash."""
    query = F.regexp_replace(F.regexp_extract(url, "(?s)^[^?#]*(\\?[^#]*)", 1), TRACKING, "")
    path = F.regexp_replace(url_path(url), "(/index)?(\\.html?)?/?$", "")
    return F.concat(F.lit("https://"), F.regexp_replace(url_host(url), "^(www|m)\\.", ""), path,
                    F.regexp_replace(query, "[?&]$", ""))


def absolute_url(link: Column, page: Column) -> Column:
    """The address that ``link`` means on ``page``; null for an empty link, a place on the page or another scheme such as mail."""
    site = F.regexp_extract(page, "(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract(url_path(page), "(?s)^.*/", 0)
    beside = F.concat(site, F.when(folder == "", "/").otherwise(folder), F.regexp_replace(link, "^(\\./)+", ""))
    return (F.when(link.contains("://"), link)
            .when((link == "") | link.rlike("^(#|[A-Za-z][A-Za-z0-9+.-]*:)"), None)
            .when(link.startswith("//"), F.concat(F.regexp_extract(page, "^[^/]*:", 0), link))
            .when(link.startswith("/"), F.concat(site, link))
            .otherwise(F.regexp_replace(beside, "(?<=[^:/])/[^/]+/\\.\\./", "/")))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Edges ``from``, ``to``: each page's address and the targets its HTML names, each also to its canonical form.

    The targets are those of a canonical link and of a refresh redirect, resolved against the page's address.
    """
    own = F.col(url)
    targets = [absolute_url(F.regexp_extract(F.col(html), tag, 1), own) for tag in (CANONICAL_TAG, REFRESH_TAG)]
    named = pages.where(own.contains("://")).select(own.alias("from"), F.array_compact(F.array(*targets)).alias("targets"))
    edges = named.select("from", F.explode(F.concat(
        F.array(F.struct("from", canonical_url(F.col("from")).alias("to"))),
        F.transform("targets", lambda target: F.struct(F.col("from").alias("from"), target.alias("to"))),
        F.transform("targets", lambda target: F.struct(target.alias("from"), canonical_url(target).alias("to"))))).alias("edge"))
    return edges.select("edge.*").where("`from` != `to`")


def with_rule(rows: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url") -> DataFrame:
    """``rows`` with ``host``, ``path``, ``rule`` and ``rule_verdict`` (null where no rule fits).

    ``rules`` are (verdict, "host/path start") pairs held by the caller.  A rule
    fits its host and all subdomains if the path starts with the rule's; the
    longest rule wins, of equally long ones "allow".  Rules join by host, at
    each depth of subdomain that a rule has; up to ``BROADCAST_RULES`` are broadcast.
    """
    spark = rows.sparkSession
    listed = [(verdict, rule, *rule.partition("/")[::2]) for verdict, rule in rules]
    table = spark.createDataFrame(
        [(host, "/" + path, rule, verdict, -len(rule)) for verdict, rule, host, path in listed],
        "rule_host string, start string, rule string, verdict string, shortness int")
    by_host = table.groupBy("rule_host").agg(
        F.sort_array(F.collect_list(F.struct("shortness", "verdict", "rule", "start"))).alias("host_rules"))
    judged = rows.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    found = []
    for depth in sorted({host.count(".") + 1 for _, _, host, _ in listed}):
        name = f"host_rules_{depth}"
        level = by_host.select(F.col("rule_host").alias("level_host"), F.col("host_rules").alias(name))
        level = F.broadcast(level) if len(listed) <= BROADCAST_RULES else level
        judged = judged.join(level, F.substring_index("host", ".", -depth) == F.col("level_host"), "left")
        judged = judged.drop("level_host")
        found.append(F.get(F.filter(F.col(name), lambda rule: F.col("path").startswith(rule["start"])), F.lit(0)))
    best = F.array_min(F.array(*found)) if found else F.lit(None).cast("struct<rule:string,verdict:string>")
    judged = judged.withColumn("best_rule", best)
    return judged.withColumns({"rule": F.col("best_rule")["rule"], "rule_verdict": F.col("best_rule")["verdict"]}).drop(
        "best_rule", *[c for c in judged.columns if c.startswith("host_rules_")])


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], page_id: str = "page_id", url: str = "url",
               html: str = "html", default: str = "allow") -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict and judged_by.

    ``judged_by`` tells whether the page's own "rule", an "alias" or the
    "default" decided.  Null addresses, and those without ``://``, have no
    aliases and get the default.
    """
    rules = list(rules)
    links = materialize(page_links(pages, url, html).distinct())
    groups = connected_components(links)
    decided = with_rule(groups.withColumnRenamed("node", "url"), rules).where("rule_verdict is not null")
    verdicts = decided.groupBy("component").agg(F.min("rule_verdict").alias("alias_verdict"))  # allow before block
    aliases = materialize(groups.join(verdicts, "component").select(F.col("node").alias("url"), "alias_verdict"))
    own = with_rule(pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url")), rules)
    return own.join(aliases, "url", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("rule_verdict", "alias_verdict", F.lit(default)).alias("verdict"),
        F.when(F.col("rule_verdict").isNotNull(), "rule").when(F.col("alias_verdict").isNotNull(), "alias")
        .otherwise("default").alias("judged_by"))
