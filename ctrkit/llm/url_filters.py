"""URL filters: lists of hosts and paths kept in cascades of Bloom filters.

The first filter of a cascade holds the listed keys. The second holds those of
the corpus's other keys that the first wrongly lets pass, the third the listed
keys that the second wrongly has, and so on until no key is misjudged. For every
key of the corpus the answer is then exact, and testing one takes a few bits and
no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrkit.session import materialize

MAX_FILTER_BYTES = 64 << 20  # of one filter, which goes to every task


@dataclass(frozen=True)
class BloomFilter:
    seed: int
    n_hashes: int
    words: tuple[int, ...]  # 64 bits each

    def has(self, key: Column) -> Column:
        bits = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")  # folded once
        return reduce(lambda a, b: a & b, (
            F.getbit(F.get(bits, F.shiftright(place, 6).cast("int")), place.bitwiseAND(63).cast("int")) == 1
            for place in _places(key, self.seed, self.n_hashes, len(self.words))))


def _places(key: Column, seed: int, n_hashes: int, n_words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed), F.lit(i)), F.lit(64 * n_words).cast("bigint"))
            for i in range(n_hashes)]


def build_filter(keys: DataFrame, n: int, seed: int, false_share: float) -> BloomFilter:
    """A filter over ``n`` keys that lets about ``false_share`` of others pass."""
    n_hashes = max(1, round(-math.log2(false_share)))
    n_words = max(1, math.ceil(n * n_hashes / math.log(2) / 64))
    if 8 * n_words > MAX_FILTER_BYTES:
        raise ValueError(f"a filter over {n} keys takes {8 * n_words} bytes; split the list")
    place = F.explode(F.array(*_places(F.col("key"), seed, n_hashes, n_words)))
    rows = (keys.select(place.alias("place"))
            .groupBy(F.shiftright("place", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).collect())
    words = [0] * n_words  # bounded by MAX_FILTER_BYTES
    for row in rows:
        words[row.word] = row.bits
    return BloomFilter(seed, n_hashes, tuple(words))


@dataclass(frozen=True)
class Cascade:
    levels: tuple[BloomFilter, ...]

    def has(self, key: Column) -> Column:
        """Whether the key is listed; exact for every key of the universe."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i in range(len(self.levels) - 1, -1, -1):
            answer = F.when(self.levels[i].has(key), answer).otherwise(i % 2 == 1)
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade for the column ``key`` of ``listed``, exact over that of ``universe``."""
    inside = materialize(listed.select("key").where("key is not null").distinct())
    outside = materialize(universe.select("key").where("key is not null").distinct()
                          .join(inside, "key", "left_anti"))
    n, others = inside.count(), outside.count()
    levels: list[BloomFilter] = []
    share = min(0.5, max(n, 1) / (math.sqrt(2) * max(others, 1)))
    while n:
        levels.append(build_filter(inside, n, len(levels), share))
        passed = materialize(outside.where(levels[-1].has(F.col("key"))))
        inside, outside, n, share = passed, inside, passed.count(), 0.5
    return Cascade(tuple(levels))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(_url, instr(_url, '://') + 3)"))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, blocked_names: DataFrame,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has (rule, verdict): a host, ``/`` and perhaps the start of a path;
    the verdict is block or allow. A rule fits its host and all subdomains if the
    url's path starts with the rule's; the longest fitting rule decides. Where no
    rule fits, ``rule`` is null and a url is blocked if any dot-separated name in
    its host, or any whole words of a hyphenated name, are among ``blocked_names``
    (key). Urls that are null or have no ``://`` have an empty host and are
    allowed. Repeated rows stay repeated.
    """
    rules = rules.select("rule", "verdict", F.split("rule", "/", 2)[0].alias("host"),
                         F.concat(F.lit("/"), F.split("rule", "/", 2)[1]).alias("path"))
    # Numbers of host names and lengths of paths that rules have: what to try for each url.
    shapes = rules.select(F.size(F.split("host", r"\.")), F.length("path")).distinct().collect()
    parts = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"))
    host, path = url_parts(F.col("_url"))
    parts = parts.select("_id", host.alias("host"), path.alias("path"))
    tries = [F.when((F.length("path") >= length) & (F.size(F.split("host", r"\.")) >= names), F.concat(
        F.substring_index("host", ".", -names), F.substring("path", 1, length))) for names, length in shapes]
    # Likewise the numbers of words that blocked names have.
    lengths = blocked_names.where("key is not null").select(F.size(F.split("key", "-"))).distinct().collect()
    words = [F.regexp_extract_all("host", F.lit(rf"(?<![^.-])(?=([^.-]+(?:-[^.-]+){{{n - 1}}})(?![^.-]))"), F.lit(1))
             for n, in lengths]
    names = F.transform(F.array_distinct(F.concat(F.split("host", r"\."), *words)),
                        lambda name: F.concat(F.lit("name:"), name))
    keyed = parts.select("*", F.posexplode(F.concat(
        F.array(F.lit(None).cast("string")), F.array_compact(F.array_distinct(F.array(*tries))), names))
        .alias("_n", "key"))
    universe = materialize(keyed.select("key").distinct())
    allowed, blocked = (build_cascade(rules.where(F.col("verdict") == verdict).select(F.col("rule").alias("key")),
                                      universe) for verdict in ("allow", "block"))
    named = build_cascade(blocked_names.select(F.concat(F.lit("name:"), "key").alias("key")), universe)
    key = F.col("key")
    found = F.when(key.startswith("name:"), F.when(named.has(key), F.struct(
        F.lit(0).alias("length"), F.lit(None).cast("string").alias("rule"), F.lit("block").alias("verdict")))) \
        .when(allowed.has(key), F.struct(F.length(key).alias("length"), key.alias("rule"), F.lit("allow").alias("verdict"))) \
        .when(blocked.has(key), F.struct(F.length(key).alias("length"), key.alias("rule"), F.lit("block").alias("verdict")))
    return (keyed.groupBy("_id", "host", "path")
            .agg(F.max(found).alias("best"), F.count(F.when(F.col("_n") == 0, 1)).alias("copies"))
            .select(F.col("_id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
                    F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_copy")).drop("_copy"))
