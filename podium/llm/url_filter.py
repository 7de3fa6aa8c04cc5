"""Allow and block lists for urls, answered by Bloom filters without a join.

A list's first filter holds its keys. Some keys of the corpus pass it by chance;
a second filter holds these, a third the listed keys that pass the second by
chance, and so on until none is left. As the filters are made against every key
that the corpus can ask for, their answers are exact for it.

A rule is a host and a path prefix, like ``example.com/en/``. It fits the host
and its subdomains, and the longest fitting rule decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.storage import stored

HASHES = 4
BITS_PER_KEY = 8
# Largest list: its filters pass through the driver to every task, at a byte a key.
MOST_KEYS = 1 << 22
VERDICTS = ("allow", "block")

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the path, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path with its first slash, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


class BloomFilter:
    """A filter over the ``key`` column of a table, as a constant array of 64-bit
    words."""

    def __init__(self, keys: DataFrame, count: int, salt: int) -> None:
        self._words, self._salt = max(count * BITS_PER_KEY // 64, 1), salt
        places = keys.select(F.explode(F.array(*self._places(F.col("key")))).alias("place"))
        words = places.select(
            F.floor(F.col("place") / 64).alias("word"), F.expr("shiftleft(1L, int(place % 64))").alias("bits")
        ).unionByName(keys.sparkSession.range(self._words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits")))
        bits = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).orderBy("word").toArrow().column("bits")
        self._bits = F.split(F.lit(",".join(map(str, bits.to_pylist()))), ",").cast("array<long>")

    def _places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self._salt), F.lit(n)), F.lit(self._words * 64)) for n in range(HASHES)]

    def may_hold(self, key: Column) -> Column:
        """True for every key of the table, and by chance for a few others."""
        tests = [
            F.getbit(F.element_at(self._bits, (F.floor(place / 64) + 1).cast("int")), (place % 64).cast("int")) == 1
            for place in self._places(key)
        ]
        return reduce(Column.__and__, tests)


class FilterCascade:
    """Exact membership in a list, for the keys of a corpus."""

    def __init__(self, listed: DataFrame, corpus: DataFrame) -> None:
        listed = stored(listed.select("key").distinct(), "listed")
        count = listed.count()
        if count > MOST_KEYS:
            raise ValueError(f"the list has {count} keys; filters that every task can hold take {MOST_KEYS}")
        self._levels: list[BloomFilter] = []
        if not count:
            return
        first = BloomFilter(listed, count, 0)
        self._levels.append(first)
        known = corpus.where(first.may_hold(F.col("key"))).select("key", F.lit(False).alias("listed"))
        known = known.unionByName(listed.withColumn("listed", F.lit(True))).groupBy("key").agg(F.max("listed").alias("listed"))
        known = stored(known, "known")
        side = False
        while count := (wrong := known.where(F.col("listed") == side)).count():
            level = BloomFilter(wrong, count, len(self._levels))
            self._levels.append(level)
            known = stored(known.where((F.col("listed") == side) | level.may_hold(F.col("key"))), "known")
            side = not side

    def holds(self, key: Column) -> Column:
        """Whether the key is in the list."""
        answer = F.lit(False)
        for level in reversed(self._levels):
            answer = level.may_hold(key) & ~answer
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages``.

    ``rules`` has the columns rule and verdict (allow or block; where a rule has
    both, block holds). Without a fitting rule, rule is null and the verdict is
    ``default``. A url that is null or has no `://` has an empty host and path
    and fits no rule. Columns of ``pages`` with the names of the four results
    are replaced. Repeated rows are judged one by one.
    """
    url = F.col(url_column).cast("string")
    rules = rules.dropna().select(
        F.concat(F.translate(F.substring_index("rule", "/", 1), _UPPER, _LOWER), F.expr("substring(rule, locate('/', rule))")).alias("key"),
        "verdict",
    ).where("locate('/', key) > 1")
    shape = F.struct(
        F.size(F.split(F.substring_index("key", "/", 1), r"\.")).alias("labels"),
        (F.length("key") - F.length(F.substring_index("key", "/", 1))).alias("letters"),
    )
    shapes = [row.shape for row in rules.select(shape.alias("shape")).distinct().orderBy("shape").collect()]

    def keys(host: Column, path: Column) -> list[Column]:
        """What a fitting rule would be, for each number of host labels and
        length of path that rules have."""
        return [
            F.when(
                (F.size(F.split(host, r"\.")) >= s.labels) & (F.length(path) >= s.letters),
                F.concat(F.substring_index(host, ".", -s.labels), F.substring(path, 1, s.letters)),
            )
            for s in shapes
        ]

    corpus = pages.select(F.explode(F.array_compact(F.array(*keys(host_of(url), path_of(url)), F.lit(None).cast("string")))).alias("key"))
    lists = {verdict: FilterCascade(rules.where(F.col("verdict") == verdict), corpus) for verdict in VERDICTS}

    nothing = "struct<length: int, verdict: string, rule: string>"

    def judged(key: Column) -> Column:
        verdict = F.when(lists["block"].holds(key), "block").when(lists["allow"].holds(key), "allow")
        return F.when(verdict.isNotNull(), F.struct(F.length(key), verdict, key)).cast(nothing)

    asked = F.array_compact(F.array(*keys(F.col("host"), F.col("path")), F.lit(None).cast("string")))
    best = F.array_max(F.transform(asked, judged))
    return (
        pages.withColumns({"host": host_of(url), "path": path_of(url)})
        .withColumn("rule", best)
        .withColumns({"verdict": F.coalesce(F.col("rule.verdict"), F.lit(default)), "rule": F.col("rule.rule")})
    )
