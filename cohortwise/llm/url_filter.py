"""Blocking pages by their address: short rules first, then a long list of addresses.

The list's canonical addresses are put into a blocked Bloom filter: an
address sets a few bits of a single 64-bit block. The filter is a small table
that every task gets, and most pages need nothing else. Pages that it lets
through may be on the list, and only those are joined with the list itself,
which removes false hits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.storage import checkpointed

#: Addresses that share a block of 64 bits, on average, and bits that each of them sets there.
BLOCK_ADDRESSES, ADDRESS_BITS = 6, 5
#: Blocks that are sent to every task at most, 16 MB; a larger filter is joined by shuffling the addresses' hashes.
BROADCAST_BLOCKS = 1 << 20
#: Parameters that don't change what an address shows.
TRACKING = "utm_[^=&]*|gclid|fbclid|ref"

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """What happens to the pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, A-Z as a-z; empty without ``://`` or for NULL."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), ASCII_UPPER, ASCII_LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path as it stands, without query and fragment; empty without ``://`` or for NULL."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for all addresses of a page: no scheme, ``www.``, fragment, tracking or closing slash.

    NULL for an address without a host.
    """
    host = F.regexp_replace(url_host(url), "^www\\.|:(80|443)?$", "")
    query = F.regexp_replace(F.regexp_extract(url, "://[^?#]*\\?([^#]*)", 1), f"(?<![^&])({TRACKING})(=[^&]*)?(&|$)", "")
    query = F.regexp_replace(query, "&+$", "")
    path = F.regexp_replace(url_path(url), "/+$", "")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def match_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """A struct of ``rule`` and ``verdict`` of the longest rule that fits; NULL if none does."""
    ordered = sorted(rules, key=lambda rule: (-len(rule.name), rule.name))
    fitting = [F.when(((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
                      F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))) for rule in ordered]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _block(address: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(address), F.lit(blocks))


def _bits(address: str) -> Column:
    """The bits that an address sets in its block."""
    hashed = F.xxhash64(F.lit(1), address)
    places = [F.shiftrightunsigned(hashed, 6 * k).bitwiseAND(F.lit(63)).cast("int") for k in range(ADDRESS_BITS)]
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places])


def bloom_filter(listed: DataFrame, address: str, blocks: int) -> DataFrame:
    """``block`` and ``mask``: the bits that the addresses in ``listed`` set."""
    return listed.select(_block(address, blocks).alias("block"), _bits(address).alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("mask"))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: ``key``, host, path, rule, verdict and listed.

    The longest fitting rule gives the verdict. Without one, a page is blocked
    if the same canonical address is in the column ``url`` of ``listed``, and
    allowed otherwise. A NULL address, or one without ``://``, has no host, so
    no rule fits it and no list holds it. Repeated pages are judged each;
    repeated and NULL addresses in the list change nothing; other columns are
    ignored.
    """
    known = checkpointed(listed.select(canonical_url(F.col("url")).alias("address")).where("address IS NOT NULL").distinct())
    blocks = max(known.count() // BLOCK_ADDRESSES, 1)
    marks = bloom_filter(known, "address", blocks)
    address = F.col(url)
    cut = pages.select(F.col(key).alias("key"), url_host(address).alias("host"), url_path(address).alias("path"), canonical_url(address).alias("address"))
    cut = cut.withColumn("found", match_rule(F.col("host"), F.col("path"), rules)).withColumn("block", _block("address", blocks))
    probed = cut.join(F.broadcast(marks) if blocks <= BROADCAST_BLOCKS else marks, "block", "left")
    probed = probed.withColumn("possible", F.coalesce(F.col("mask").bitwiseAND(_bits("address")) == _bits("address"), F.lit(False)) & F.col("address").isNotNull())
    # One address may have very many pages; Spark's adaptive join splits such keys.
    hits = probed.where("possible").join(known.withColumn("listed", F.lit(True)), "address", "left")
    judged = hits.select("key", "host", "path", "found", F.coalesce("listed", F.lit(False)).alias("listed")).unionByName(
        probed.where("NOT possible").select("key", "host", "path", "found", F.lit(False).alias("listed")))
    verdict = F.coalesce("found.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return judged.select(F.col("key").alias(key), "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "listed")


def junk_addresses(pages: DataFrame, url: str = "url", html: str = "html", symbols_per_word: float = 0.5) -> DataFrame:
    """``url`` of pages whose text, without markup, is littered with symbols."""
    body = F.regexp_replace(F.regexp_replace(html, "(?s)<(script|style).*?</\\1>", " "), "<[^>]*>|&[a-z]+;", " ")
    symbols, words = F.regexp_count(body, F.lit("[#*$%|~^]")), F.regexp_count(body, F.lit("[^\\x20\\x09-\\x0D]+"))
    return pages.where(symbols > symbols_per_word * words).select(F.col(url).alias("url"))
