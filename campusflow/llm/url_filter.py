"""Judging URLs by host and path rules, with a cascade of Bloom filters.

A plain Bloom filter of the listed keys also accepts a few keys that are not
listed.  All keys that occur in the corpus are known, so a second filter can
hold exactly those false positives, a third the listed keys that the second
accepts, and so on until none is left.  Membership is then exact for every
key of the corpus, each row is judged by itself, and no join is needed: the
filters grow with the list, not with the corpus.

Everything here is DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.tables import read_corpus_table, save_step

ALLOW, BLOCK = "allow", "block"
HASHES = 4
#: Bits of a filter for each key in it.
KEY_BITS = 12
#: Bits that one ``bitmap_construct_agg`` holds.
BITMAP_BITS = 32_768
#: The filters travel with the plan; a longer list is refused.
MAX_FILTER_BYTES = 64 << 20


@dataclass(frozen=True)
class UrlRule:
    """Holds for ``host`` and its subdomains where the URL's path starts with ``path``."""
    host: str
    path: str
    verdict: str

    @property
    def key(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
)


@dataclass(frozen=True)
class BloomFilter:
    bits: int
    content: bytes
    level: int

    def accepts(self, key: Column) -> Column:
        def is_set(position: Column) -> Column:
            byte = F.substring(F.lit(self.content), (F.floor(position / 8) + 1).cast("int"), F.lit(1))
            return F.getbit(F.ascii(F.decode(byte, "ISO-8859-1")), (position % 8).cast("int")) == 1
        return reduce(Column.__and__, map(is_set, bit_positions(key, self.level, self.bits)))


def bit_positions(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


def build_filter(keys: DataFrame, level: int, key_bits: int) -> BloomFilter | None:
    """A filter of the column ``key``; None if there are no keys."""
    count = keys.count()
    if not count:
        return None
    size = (count * key_bits + 63) // 64 * 8
    if size > MAX_FILTER_BYTES:
        raise ValueError(f"a filter of {count} keys takes {size} bytes; at most {MAX_FILTER_BYTES} are sent out")
    parts = (keys.select(F.explode(F.array(*bit_positions(F.col("key"), level, size * 8))).alias("bit"))
             .groupBy(F.floor(F.col("bit") / BITMAP_BITS).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("bit") % BITMAP_BITS).alias("bitmap")).collect())
    content = bytearray(-(-size * 8 // BITMAP_BITS) * BITMAP_BITS // 8)
    for row in parts:
        start = row["part"] * BITMAP_BITS // 8
        content[start: start + len(row["bitmap"])] = row["bitmap"]
    return BloomFilter(size * 8, bytes(content[:size]), level)


def build_cascade(listed: DataFrame, universe: DataFrame, key_bits: int = KEY_BITS) -> list[BloomFilter]:
    """Filters that tell exactly which keys of ``universe`` are listed.

    Both tables have a column ``key``; repeated and NULL keys are ignored.
    """
    listed = listed.where("key is not null").distinct()
    first = build_filter(listed, 0, key_bits)
    if first is None:
        return []
    others = save_step(universe.where(first.accepts(F.col("key"))).distinct()
                       .join(listed, "key", "left_anti"))
    filters, inside, outside = [first], others, listed
    while (level := build_filter(inside, len(filters), key_bits)) is not None:
        filters.append(level)
        inside, outside = outside.where(level.accepts(F.col("key"))), inside
    return filters


def is_listed(key: Column, cascade: Sequence[BloomFilter]) -> Column:
    """Whether the cascade holds ``key``: decided by the first filter that rejects it."""
    verdict = F.lit(len(cascade) % 2 == 1)
    for level in reversed(range(len(cascade))):
        verdict = F.when(cascade[level].accepts(key), verdict).otherwise(F.lit(level % 2 == 1))
    return verdict


def with_host_and_path(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty without ``://``."""
    start = F.locate("://", F.col(url))
    rest = F.when(start > 0, F.substring(F.col(url), start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return urls.withColumns({
        "host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def candidate_keys(rules: Sequence[UrlRule]) -> Column:
    """The keys under which some rule could fit a row's host and path: domains
    with as many labels, and path starts as long, as the rules have."""
    shapes = sorted({(r.host.count(".") + 1, len(r.path)) for r in rules})
    return F.array(*(F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length))
                     for labels, length in shapes)) if shapes else F.array().cast("array<string>")


def judge_urls(urls: DataFrame, rules: Sequence[UrlRule] = DEFAULT_RULES, url: str = "url",
               key_bits: int = KEY_BITS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The longest fitting rule decides (``rule`` is its host and path); of two
    verdicts for one rule, block holds.  A URL without a rule is not listed
    and so allowed, as are NULL, empty and unparsable URLs.  Columns of those
    names are replaced; repeated rows stay.
    """
    spark = urls.sparkSession
    judged = with_host_and_path(urls, url)
    universe = (with_host_and_path(urls.select(url), url)
                .select(F.explode(candidate_keys(rules)).alias("key")))
    cascades = {
        verdict: build_cascade(
            spark.createDataFrame([(r.key,) for r in rules if r.verdict == verdict], "key string"),
            universe, key_bits)
        for verdict in (BLOCK, ALLOW)}
    blocked, allowed = (lambda key, c=cascades[v]: is_listed(key, c) for v in (BLOCK, ALLOW))
    fitting = F.filter(candidate_keys(rules), lambda key: blocked(key) | allowed(key))
    longest = F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key), key.alias("key"))))
    return (judged.withColumn("rule", longest["key"])
            .withColumn("verdict", F.when(blocked(F.col("rule")), BLOCK).otherwise(ALLOW)))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page by the default rules.

    Columns: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
