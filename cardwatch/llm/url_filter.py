"""URL rules answered by a cascade of Bloom filters.

Rules name a host and a path prefix.  A URL can only match keys built from its
own host suffixes and path prefixes, so the keys of all URLs are the complete
universe of questions.  The first filter holds the listed keys.  The second
holds the keys of the universe that the first wrongly accepts, the third the
listed keys that the second wrongly accepts, and so on until nothing is wrong.
Walking the levels then answers membership exactly for every URL, with no join
and no lookup table on the scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.tables import read_table

# Host, path prefix and verdict of each rule.
RULES = (("net", "/", "block"),
         ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow"))
DEFAULT_VERDICT = "allow"
HASHES = 4


@dataclass
class Level:
    """One Bloom filter: its seed and its bits in 64-bit words."""

    seed: int
    words: list[int]

    def accepts(self, key: Column) -> Column:
        bits = F.array(*[F.lit(w).cast("long") for w in self.words])
        tests = [F.getbit(F.get(bits, (p / 64).cast("int")), (p % 64).cast("int")) == 1
                 for p in bit_positions(key, self.seed, 64 * len(self.words))]
        return F.coalesce(all_of(tests), F.lit(False))


def all_of(tests: list[Column]) -> Column:
    result = tests[0]
    for test in tests[1:]:
        result = result & test
    return result


def bit_positions(key: Column, seed: int, n_bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed), F.lit(k)), F.lit(n_bits)) for k in range(HASHES)]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def candidate_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """All (host suffix + path prefix) keys that could be listed, longest first.

    Only path prefixes as long as some rule's are built.  Ties go to the longer
    host.
    """
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    suffixes = F.filter(suffixes, lambda s: s != "")

    def keys_of(length: int) -> Column:
        keys = F.transform(suffixes, lambda s: F.struct(
            (-F.length(s) - length).alias("rank"), (-F.length(s)).alias("host_rank"),
            F.concat(s, F.substring(path, 1, length)).alias("key")))
        return F.when(F.length(path) >= length, keys).otherwise(F.slice(keys, 1, 0))

    keys = F.flatten(F.array(*[keys_of(n) for n in path_lengths]))
    return F.transform(F.array_sort(F.array_distinct(keys)), lambda k: k["key"])


def build_filter(keys: DataFrame, seed: int, universe: int) -> tuple[Level | None, int]:
    """A Bloom filter over ``keys`` (key), sized so that few of ``universe`` other keys pass.

    Bits are collected as distinct 64-bit words, whose number the size bounds.
    """
    count = keys.count()
    if not count:
        return None, 0
    per_key = max(8.0, 1.44 * math.log2(max(2.0, universe / count)))
    n_words = max(1, math.ceil(count * per_key * 1.5 / 64))
    rows = (keys.select(F.explode(F.array(*bit_positions(F.col("key"), seed, 64 * n_words))).alias("p"))
            .groupBy((F.col("p") / 64).cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(p % 64 as int))")).alias("bits")).collect())
    words = [0] * n_words
    for word, bits in rows:
        words[word] = bits
    return Level(seed, words), count


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Filter levels that separate ``listed`` from the rest of ``universe`` (both: key).

    The keys that a level must still tell apart shrink by the filter's error
    rate, so the levels together stay in proportion to the list.
    """
    total = universe.count()
    levels: list[Level] = []
    inside, outside = listed, universe.join(F.broadcast(listed), "key", "left_anti")
    while True:
        level, count = build_filter(inside, len(levels), total)
        if level is None:
            return levels
        levels.append(level)
        inside, outside, total = outside.where(level.accepts(F.col("key"))), inside, count


def in_cascade(key: Column, levels: list[Level]) -> Column:
    """Exact membership of a key of the universe in the listed keys."""
    answer = F.lit(len(levels) % 2 == 1)
    for depth in range(len(levels) - 1, -1, -1):
        answer = F.when(levels[depth].accepts(key), answer).otherwise(F.lit(depth % 2 == 1))
    return answer


def filter_urls(pages: DataFrame, rules: tuple = RULES, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Judge the url of every row of ``pages`` (page_id, url) by its longest matching rule.

    Returns page_id, host, path, rule and verdict.  URLs that no rule fits,
    null and malformed ones included, get a null rule and ``default``.
    """
    spark = pages.sparkSession
    host, path = split_url(F.col("url"))
    lengths = sorted({len(p) for _, p, _ in rules})
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    keys = candidate_keys(F.col("host"), F.col("path"), lengths)
    universe = urls.select(F.explode(keys).alias("key")).distinct()
    listed = spark.createDataFrame([(h + p,) for h, p, _ in rules], "key string")
    levels = build_cascade(listed, universe)
    verdicts = F.create_map(*[F.lit(x) for h, p, v in rules for x in (h + p, v)])
    rule = F.get(F.filter(F.col("keys"), lambda k: in_cascade(k, levels)), F.lit(0))
    return (urls.withColumn("keys", keys).withColumn("rule", rule)
            .select("page_id", "host", "path", "rule",
                    F.coalesce(F.element_at(verdicts, F.col("rule")), F.lit(default)).alias("verdict")))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every page by the host and path rules."""
    return filter_urls(read_table(spark, folder, "pages", ["page_id", "url"]))


PAGE_URL_VERDICTS_SQL = r"""
WITH cut AS (
  SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest
  FROM pages),
parts AS (
  SELECT page_id,
         translate(regexp_extract(rest, '^([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                   'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
  FROM cut),
rules(h, p, verdict) AS (VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
                                ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow'))
SELECT page_id, host, path, max_by(h || p, length(h || p)) AS rule,
       coalesce(max_by(verdict, length(h || p)), 'allow') AS verdict
FROM parts LEFT JOIN rules ON (host = h OR ends_with(host, '.' || h)) AND starts_with(path, p)
GROUP BY page_id, host, path
"""
