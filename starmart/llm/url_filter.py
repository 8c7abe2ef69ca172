"""URL allowlist and blocklist filtering, propagating blocks via redirects and canonical links."""

from __future__ import annotations

import html
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.frames import join_lookup
from starmart.operators.components import connected_components
from starmart.operators.joins import broadcast_if_small
from starmart.storage import checkpoint

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PATTERN = r"(?s)\A(.*?)://([^/?#]*+)([^?#]*+)([^#]*+)"
# Also match comments and scripts, so that tag-like text inside them is skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL_LINK_PATTERN = (
    r"""(?is)\Alink(?=.*?\srel\s*=\s*["']?\s*canonical\b)"""
    r""".*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
)
_META_REFRESH_PATTERN = (
    r"""(?is)\Ameta(?=.*?\shttp-equiv\s*=\s*["']?refresh\b)"""
    r""".*?[;,]\s*url\s*=\s*["']?([^"'\s]+)"""
)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group_index)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return _ascii_lower(_extract_url_part(url, 2))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 3)


def normalize_url(url: Column) -> Column:
    """Drop the fragment and lowercase the scheme and host. Return null if there is no host."""
    parts = [
        _ascii_lower(_extract_url_part(url, 1)),
        F.lit("://"),
        extract_host(url),
        extract_path(url),
        _extract_url_part(url, 4),
    ]
    return F.when(extract_host(url) != "", F.concat(*parts))


def extract_aliases(url: Column, page_html: Column) -> Column:
    """Extract canonical link and meta refresh targets from ``page_html`` as absolute URLs."""

    @F.arrow_udf("array<string>")
    def resolve_hrefs(base_urls: pa.Array, href_lists: pa.Array) -> pa.Array:
        rows = zip(base_urls.to_pylist(), href_lists.to_pylist())
        targets = [
            [_resolve_url(base_url, href) for href in page_hrefs or ()]
            for base_url, page_hrefs in rows
        ]
        return pa.array(targets, pa.list_(pa.string()))

    tags = F.array_remove(F.regexp_extract_all(page_html, F.lit(_TAG_PATTERN), 1), "")
    hrefs = F.transform(
        tags,
        lambda tag: F.concat(
            *(
                F.regexp_extract(tag, pattern, 1)
                for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
            )
        ),
    )
    return resolve_hrefs(F.make_valid_utf8(url), F.array_remove(hrefs, ""))


def _resolve_url(base_url: str | None, href: str) -> str | None:
    try:
        return urljoin(base_url or "", html.unescape(href))
    except ValueError:
        return None


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Allow or block each page based on ``rules`` (``verdict``, ``host``, ``path``) and aliases.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest match takes precedence, and ties resolve to allow. URLs are aliases if canonical links,
    meta refresh tags or ``redirects`` (``url``, ``location``) connect them in either direction,
    even through uncrawled URLs. A URL with no matching rule is blocked if a rule blocks any of its
    aliases; an explicitly allowed URL is never blocked.

    Returns ``page_id``, ``url``, ``host``, ``path``, the matching ``rule`` and the ``verdict`` for
    each row. For inherited blocks, ``blocked_via`` is the lexicographically first blocked alias.

    A URL that is null or lacks ``://`` has an empty host and path, has no aliases, and is allowed.
    Null or empty HTML declares no aliases, and long HTML is scanned in full. A rule without a path
    matches all paths. Rules with no host, or a verdict other than allow or block, are ignored.
    Duplicate rows get identical results, other columns are ignored, and empty input produces empty
    output.
    """
    url = F.col(url_column)
    crawled = checkpoint(
        pages.select(
            F.col(id_column).alias("page_id"),
            url.alias("url"),
            normalize_url(url).alias("address"),
            extract_aliases(url, F.col(html_column)).alias("locations"),
        )
    )
    links = crawled.select("url", F.explode("locations").alias("location"))
    if redirects is not None:
        links = links.union(redirects.select("url", "location"))
    links = checkpoint(
        links.select(
            *(normalize_url(links[name]).alias(name) for name in links.columns)
        )
    )
    links = links.dropna()

    addresses = checkpoint(
        crawled.select("address", F.lit(1).alias("pages"))
        .dropna()
        .union(links.select(F.explode(F.array("url", "location")), F.lit(0)))
        .groupBy("address")
        .agg(F.sum("pages").alias("pages"))
    )
    verdicts = _propagate_verdicts(
        addresses.join(_match_best_rules(addresses, rules), "address", "left"), links
    )
    # Exclude null addresses from the join: they never match and would all land in one partition.
    has_address = F.col("address").isNotNull()
    with_verdicts = join_lookup(
        crawled.filter(has_address), verdicts, ["address"], "page_id", "left"
    )
    return with_verdicts.unionByName(
        crawled.filter(~has_address), allowMissingColumns=True
    ).select(
        "page_id",
        "url",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
        "blocked_via",
    )


def _match_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each matched address.

    Both joins are equi-joins: a host's rules are probed once per distinct path length, regardless
    of the number of rules. Rule sets too large to broadcast rely on AQE skew handling.
    """
    rules = rules.filter(
        F.col("verdict").isin("allow", "block") & (F.col("host") != "")
    ).select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    path_lengths = rules.groupBy("host").agg(
        F.collect_set(F.length("path")).alias("lengths")
    )
    address = F.col("address")
    rule = F.concat("host", "path")
    host_suffixes = F.regexp_extract_all(
        extract_host(address), F.lit(r"(?s)(?:\A|(?<=\.))(?=(.+))"), 1
    )
    precedence = F.struct(
        F.length(rule),
        (F.col("verdict") == "allow").alias("allows"),
        rule.alias("rule"),
        "verdict",
    )
    return (
        addresses.select(address, F.explode(host_suffixes).alias("host"))
        .join(broadcast_if_small(path_lengths), "host")
        .withColumn("length", F.explode("lengths"))
        .select(address, "host", F.left(extract_path(address), "length").alias("path"))
        .join(broadcast_if_small(rules), ["host", "path"])
        .groupBy(address)
        .agg(F.max(precedence).alias("best"))
        .select(address, "best.rule", "best.verdict")
    )


def _propagate_verdicts(address_verdicts: DataFrame, links: DataFrame) -> DataFrame:
    """Return verdicts for the crawled addresses that match a rule or have a blocked alias."""
    # Node ids are 64-bit hashes of the addresses.
    edges = links.select(
        F.xxhash64("url").alias("a"), F.xxhash64("location").alias("b")
    )
    nodes = checkpoint(
        address_verdicts.withColumn("node", F.xxhash64("address"))
        .join(connected_components(edges), "node", "left")
        .drop("node")
    )
    has_alias = F.col("component").isNotNull()
    address = F.col("address")
    needs_verdict = has_alias & F.col("verdict").isNull()
    blocked_components = (
        nodes.filter(has_alias)
        .groupBy("component")
        .agg(
            F.min(F.when(F.col("verdict") == "block", address)).alias("blocked_via"),
            F.count_if(needs_verdict).alias("n_rows"),
        )
        .filter(F.col("blocked_via").isNotNull() & (F.col("n_rows") > 0))
    )
    inherited_blocks = join_lookup(
        nodes.filter(needs_verdict),
        blocked_components,
        ["component"],
        spread_by="address",
    )
    return (
        inherited_blocks.withColumn("verdict", F.lit("block"))
        .unionByName(
            nodes.filter(F.col("verdict").isNotNull()), allowMissingColumns=True
        )
        .filter(F.col("pages") > 0)
        .select(
            address, "rule", "verdict", "blocked_via", F.col("pages").alias("n_rows")
        )
    )
