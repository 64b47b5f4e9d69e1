"""URL lists as cascades of Bloom filters, exact over all keys of the corpus."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored

BITS_PER_KEY, HASHES, WORD_BITS = 10, 6, 64
# a filter of the largest list takes 125 MB in each task's process
MAX_LISTED = 100_000_000


@dataclass
class FilterLevel:
    """One Bloom filter: a one-row table with its bits as an array of 64-bit words."""

    seed: int
    n_words: int
    words: DataFrame

    def holds(self, key: Column) -> Column:
        words = self.words.scalar()
        tests = []
        for k in range(HASHES):
            bit = F.pmod(F.xxhash64(key, F.lit(self.seed * HASHES + k)), F.lit(self.n_words * WORD_BITS))
            word = F.get(words, (bit / WORD_BITS).cast("int"))
            tests.append(F.getbit(word, (bit % WORD_BITS).cast("int")) == 1)
        return reduce(Column.__and__, tests)


def build_level(keys: DataFrame, n_keys: int, seed: int) -> FilterLevel:
    """A Bloom filter of the column ``key``, put together by Spark."""
    n_words = ceil(n_keys * BITS_PER_KEY / WORD_BITS)
    bits = keys.select(F.explode(F.array(*[
        F.pmod(F.xxhash64("key", F.lit(seed * HASHES + k)), F.lit(n_words * WORD_BITS)) for k in range(HASHES)])).alias("bit"))
    words = (bits.groupBy((F.col("bit") / WORD_BITS).cast("int").alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")).alias("word")))
    every = keys.sparkSession.range(n_words).select(F.col("id").cast("int").alias("at"))
    row = (every.join(words, "at", "left").agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("word", F.lit(0)).alias("word")))).alias("all"))
           .select(F.col("all.word").alias("words")))
    return FilterLevel(seed, n_words, stored(row))


@dataclass
class BloomCascade:
    """Exact membership in a list, for every key of the universe it was built over.

    The first filter holds the listed keys, the second the unlisted keys that
    the first lets through, the third the listed keys that the second lets
    through, and so on until none is left.
    """

    levels: list[FilterLevel] = field(default_factory=list)

    def lists(self, key: Column) -> Column:
        """Whether ``key`` is listed: the first filter without it decides."""
        verdict = F.lit(len(self.levels) % 2 == 1)
        for number, level in reversed(list(enumerate(self.levels, 1))):
            verdict = F.when(level.holds(key), verdict).otherwise(F.lit(number % 2 == 0))
        return verdict


def build_cascade(listed: DataFrame, universe: DataFrame) -> BloomCascade:
    """Encode the ``key`` column of ``listed`` against all keys of ``universe``.

    Listed keys outside the universe, repeated keys and NULLs change nothing.
    """
    universe = universe.select("key").where("key IS NOT NULL").distinct()
    listed = listed.select("key").distinct()
    members = stored(universe.join(listed, "key", "left_semi"))
    others = universe.join(listed, "key", "left_anti")
    cascade, count = BloomCascade(), members.count()
    if count > MAX_LISTED:
        raise ValueError(f"{count} listed keys need more than one cascade of {MAX_LISTED}: split the list")
    while count:
        level = build_level(members, count, len(cascade.levels) + 1)
        cascade.levels.append(level)
        members, others = stored(others.where(level.holds(F.col("key")))), members
        count = members.count()
    return cascade


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both are empty for NULL and for text without ``://``."""
    after = F.coalesce(F.when(F.locate("://", url) > 0, F.substr(url, F.locate("://", url) + 3)), F.lit(""))
    host = F.translate(F.regexp_extract(after, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: dict[str, str], blocked_sites: DataFrame) -> DataFrame:
    """Decide for every page whether its url may be used.

    ``rules`` maps a host and the start of a path, such as ``example.com/en/``,
    to allow or block.  A rule fits its host and all subdomains; the longest
    fitting rule decides.  Urls without a rule are blocked if their host or a
    parent domain is in ``blocked_sites`` (column key), else allowed.

    Takes (page_id, url, ...) and returns page_id, host, path, rule (NULL
    without one) and verdict.  Lists are looked up in filter cascades built over
    every key that the pages' urls can ask for, so pages are joined with nothing.
    """
    spark: SparkSession = pages.sparkSession
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    shapes = sorted({(rule.partition("/")[0].count(".") + 1, len(rule) - rule.index("/")) for rule in rules})

    def rule_key(labels: int, length: int) -> Column:
        return F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length))

    rule_keys = [rule_key(*shape) for shape in shapes]
    depths = blocked_sites.select(F.size(F.split("key", "\\.")).alias("labels")).distinct().collect()  # a host name has few labels
    site_keys = [F.substring_index("host", ".", -row.labels) for row in depths]
    asked = stored(urls.select("host", "path").distinct()
                         .select(F.explode(F.array_distinct(F.array(*rule_keys, *site_keys))).alias("key")).distinct())
    listed = spark.createDataFrame([(rule, action) for rule, action in rules.items()], "key string, action string")
    known = build_cascade(listed, asked)
    blocked = build_cascade(listed.where("action = 'block'").select("key").union(blocked_sites.select("key")), asked)
    fitting = [F.when(known.lists(key), F.struct(F.length(key).alias("length"), key.alias("rule"))) for key in rule_keys]
    judged = urls.withColumn("rule", F.greatest(*fitting, F.lit(None))["rule"])
    site_blocked = reduce(Column.__or__, [blocked.lists(key) for key in site_keys], F.lit(False))
    return judged.withColumn("verdict", F.when(F.when(F.col("rule").isNotNull(), blocked.lists(F.col("rule")))
                                               .otherwise(site_blocked), "block").otherwise("allow"))
