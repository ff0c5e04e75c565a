"""Filter pages and their aliases by URL rules, using only built-in DataFrame functions.

Redirects and canonical links indicate that two addresses serve the same content. Their connected
components form alias groups. If a rule blocks any address in a group, crawled or not, the whole
group is blocked, except for addresses that are explicitly allowed by a rule.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmweld.llm.documents import text_or_empty
from filmweld.operators.rows import named_struct
from filmweld.operators.salting import salted_join
from filmweld.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_LOCATION_KEY = ["host", "path"]
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
# Also match comments and scripts so that tags inside them are skipped.
_LINK_OR_META_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_IS_CANONICAL = (
    r"""(?i)^link(?=\s).*?\srel\s*=\s*(?:["'](?:[^"']*\s)?)?canonical(?:["'\s/]|$)"""
)
_IS_REFRESH = r"""(?i)^meta(?=\s).*?\shttp-equiv\s*=\s*["']?refresh\b"""
_HREF = r"""(?i)\shref\s*=\s*("[^"]*|'[^']*|\S+)"""
_REFRESH_TARGET = (
    r"""(?i)\scontent\s*=\s*["']?\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?["']?([^"'\s]+)"""
)


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Build a small DataFrame of (verdict, rule) pairs without running Python on the executors."""
    rows = F.array(
        *(named_struct(verdict=verdict, rule=rule) for verdict, rule in rules)
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(rows.cast("array<struct<verdict:string,rule:string>>"))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for each page.

    ``rules`` has a ``verdict`` (allow or block) and a ``rule`` such as ``example.net/en/``, and can be
    any size. A rule matches its host and all subdomains when its path is a prefix of the URL's path.
    The longest rule takes precedence, and ties resolve to allow. An unmatched page is allowed unless it
    has a ``blocked_alias``. Aliases come from canonical links and refresh tags in ``html``, and from
    ``redirects``, which maps ``url`` to ``location``. Address comparison ignores scheme and fragment.

    A ``url`` that is null or lacks ``://`` has an empty host and path, no rule and no aliases. Null
    ``html`` has no links, and long HTML is scanned in full. Rules and redirects containing nulls are
    ignored, as are unknown verdicts. Null and duplicate ids pass through, extra columns are ignored,
    and empty input produces empty output.
    """
    parsed = pages.select(
        "page_id", *_parse_url("url"), _link_targets("html").alias("hrefs")
    )
    parsed = materialize(parsed.select("page_id", "host", "path", *_link_endpoints()))
    links = parsed.select("address", "targets")
    if redirects is not None:
        parsed_redirects = redirects.select(
            *_parse_url("url"), F.array_compact(F.array("location")).alias("hrefs")
        )
        links = links.union(parsed_redirects.select(*_link_endpoints()))
    aliases = alias_groups(links.select("address", F.explode("targets")))
    aliases = aliases.select("*", *_parse_url(F.concat(F.lit("://"), "address")))
    rule_matches = _find_winning_rules(
        parsed.select(*_LOCATION_KEY).union(aliases.select(*_LOCATION_KEY)), rules
    )

    blocked = salted_join(
        aliases, rule_matches.filter(~F.col("fit.allows")), _LOCATION_KEY
    )
    blocked = materialize(
        blocked.groupBy("group").agg(F.min("address").alias("blocked_alias"))
    )
    inherited_blocks = materialize(
        salted_join(aliases.select("address", "group"), blocked, ["group"])
    )
    classified = salted_join(
        parsed.drop("targets"), rule_matches, _LOCATION_KEY, "left"
    )
    classified = salted_join(
        classified, inherited_blocks, ["address"], "left", sample_from=parsed
    )
    is_allowed = F.coalesce("fit.allows", F.col("blocked_alias").isNull())
    return classified.select(
        *("page_id", "host", "path", "fit.rule"),
        F.when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict"),
        F.when(F.col("fit").isNull(), F.col("blocked_alias")).alias("blocked_alias"),
    )


def alias_groups(links: DataFrame) -> DataFrame:
    """Assign each linked ``address`` a ``group``, the representative address of its connected component.

    Each pass maps every address to the one with the lowest random priority in its neighbourhood, then
    contracts the links (Bögeholz et al., ICDE 2020). A pass is expected to eliminate a constant
    fraction of the addresses, so a chain of any length converges in a logarithmic number of passes.
    """
    links, mappings = _deduplicate_links(links), []
    while not links.isEmpty():
        neighbours = links.union(links.select("b", "a"))
        ranked = (
            named_struct(
                priority=F.xxhash64(endpoint, F.lit(len(mappings))),
                address=F.col(endpoint),
            )
            for endpoint in ("a", "b")
        )
        mappings.append(
            materialize(
                neighbours.groupBy("a").agg(
                    F.min(F.least(*ranked))["address"].alias("b")
                )
            )
        )
        links = _deduplicate_links(
            _remap_link_endpoint(
                _remap_link_endpoint(links, "a", mappings[-1], links),
                "b",
                mappings[-1],
                links,
            )
        )

    groups = mappings.pop() if mappings else links
    for mapping in reversed(mappings):
        groups = materialize(_remap_link_endpoint(mapping, "b", groups, mapping))
    return groups.toDF("address", "group")


def _deduplicate_links(links: DataFrame) -> DataFrame:
    edges = links.toDF("a", "b").filter(F.col("a") != F.col("b"))
    return materialize(
        edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _remap_link_endpoint(
    links: DataFrame, endpoint: str, mapping: DataFrame, sample_from: DataFrame
) -> DataFrame:
    """Replace one endpoint of each link with its representative. Salting handles skew from heavily linked pages."""
    joined = salted_join(
        links,
        mapping.toDF(endpoint, "moved"),
        [endpoint],
        "left",
        sample_from=sample_from,
    )
    return joined.withColumn(endpoint, F.coalesce("moved", endpoint)).select("a", "b")


def _find_winning_rules(locations: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per matched ``host`` and ``path``, with the highest-precedence rule as ``fit``.

    A site can have any number of rules, so they are never collected into one row. Each domain stores only
    its distinct prefix lengths; a page's path is truncated to each length and equi-joined to the rules.
    """
    rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & F.col("rule").isNotNull()
    )
    domain, prefix = (
        F.regexp_extract("rule", "(?s)^([^/]*)(.*)", group_index)
        for group_index in (1, 2)
    )
    precedence = named_struct(
        length=F.length("rule"), allows=F.col("verdict") == ALLOW, rule=F.col("rule")
    )
    rules = rules.groupBy(
        _ascii_lower(domain).alias("domain"), prefix.alias("prefix")
    ).agg(F.max(precedence).alias("fit"))
    rules = materialize(rules)
    domains = materialize(
        rules.groupBy("domain").agg(F.collect_set(F.length("prefix")).alias("lengths"))
    )

    max_labels = domains.agg(F.max(_count_host_labels("domain"))).first()[0] or 1
    depths = F.sequence(
        F.lit(1), F.least(_count_host_labels("host"), F.lit(max_labels))
    )
    host_suffixes = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    candidate_domains = locations.filter(F.col("host") != "").select(
        *_LOCATION_KEY, F.explode(host_suffixes).alias("domain")
    )
    prefix_lengths = F.filter("lengths", lambda length: length <= F.length("path"))
    path_prefixes = salted_join(candidate_domains, domains, ["domain"]).withColumn(
        "cut", F.explode(prefix_lengths)
    )
    path_prefixes = materialize(
        path_prefixes.select(
            *_LOCATION_KEY, "domain", F.left("path", "cut").alias("prefix")
        )
    )
    matches = salted_join(path_prefixes, rules, ["domain", "prefix"])
    # Avoid a broadcast: this table grows with the page count, and its compressed size on disk is misleadingly small.
    return materialize(
        matches.groupBy(*_LOCATION_KEY).agg(F.max("fit").alias("fit"))
    ).hint("merge")


def _count_host_labels(host: str) -> Column:
    return F.size(F.split(host, r"\."))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_url(url: Column | str) -> tuple[Column, Column, Column]:
    url = text_or_empty(url) if isinstance(url, str) else url
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS, group_index) for group_index in (1, 2, 3)
    )
    return _ascii_lower(host).alias("host"), path.alias("path"), query.alias("query")


def _link_targets(html: str) -> Column:
    """Extract the unresolved targets of a page's canonical links and refresh tags."""

    def extract_target(tag: Column) -> Column:
        tag = F.regexp_replace(tag, r"\s+", " ")
        canonical_target = F.btrim(F.regexp_extract(tag, _HREF, 1), F.lit("\"' "))
        refresh_target = F.regexp_extract(tag, _REFRESH_TARGET, 1)
        target = F.when(tag.rlike(_IS_CANONICAL), canonical_target).when(
            tag.rlike(_IS_REFRESH), refresh_target
        )
        return F.replace(target, F.lit("&amp;"), F.lit("&"))

    tags = F.array_remove(
        F.regexp_extract_all(text_or_empty(html), F.lit(_LINK_OR_META_TAG), 1), ""
    )
    return F.filter(F.transform(tags, extract_target), lambda href: href != "")


def _link_endpoints() -> tuple[Column, Column]:
    """Return a row's normalized ``address`` and its resolved, normalized ``hrefs`` as ``targets``."""
    source = _normalize_address(F.col("host"), F.col("path"), F.col("query"))
    targets = F.transform(
        F.transform("hrefs", _resolve_href),
        lambda url: _normalize_address(*_parse_url(url)),
    )
    return source.alias("address"), targets.alias("targets")


def _resolve_href(href: Column) -> Column:
    """Resolve a link against the row's ``host``, ``path`` and ``query``, omitting the base URL's scheme."""
    site = F.concat(F.lit("://"), "host")
    base = (
        F.when(href.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(href.startswith("//"), ":")
        .when(href.startswith("/"), site)
        .when(href.startswith("?"), F.concat(site, "path"))
        .when(href.startswith("#") | (href == ""), F.concat(site, "path", "query"))
        .otherwise(
            F.concat(site, F.regexp_extract("path", "(?s)^(.*)/", 1), F.lit("/"))
        )
    )
    return F.concat(base, href)


def _normalize_address(host: Column, path: Column, query: Column) -> Column:
    """Concatenate the host, path (with dot segments resolved) and query. Return null if there is no host."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    resolved_path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    normalized_path = (
        F.when(path == "", "/").when(path.contains("/."), resolved_path).otherwise(path)
    )
    return F.when(host != "", F.concat(host, normalized_path, query))
