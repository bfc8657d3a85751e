"""Judge urls by rules, and where no rule fits by the words in their names.

Site names run words together, so a unigram Viterbi search splits each name into
the likeliest words first. A multinomial naive Bayes model then weighs the words of host and
path. It learns from the urls themselves: sites whose own name holds one of a few
given words are examples to block, and all other sites stand for the web at large.
A word that both use equally often says nothing, so sites without any of the given
words are found by what else they have in common with the examples.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from storeflow.llm.scratch import Scratch

# Words that mark gambling, adult, pharmacy, piracy, advertising and spam sites, and hardly occur in other sites' names.
SUSPECT_WORDS = (
    "ads", "adult", "advert", "bets", "betting", "bingo", "casino", "cialis", "clickbait", "escort", "gambling", "jackpot", "keygen",
    "lottery", "payday", "pills", "poker", "popup", "porn", "spam", "torrent", "viagra", "warez", "xxx",
)
LONGEST_WORD = 20
SMOOTHING = 5.0  # words added to each kind of site, in the shares of all sites, so that a rare word weighs little
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    whole, pattern = F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(whole, pattern, 1), _UPPER, _LOWER), F.regexp_extract(whole, pattern, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its action; ``rules`` are (action, ``host/path``) pairs.

    A rule fits its host and all subdomains where the url's path starts with the rule's.
    """
    rule, action = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, action = F.when(fits, text).otherwise(rule), F.when(fits, verdict).otherwise(action)
    return rule, action


def split_name(name: str, pieces: dict[tuple[int, int], float]) -> list[str]:
    """The likeliest split of a name; ``pieces`` maps (start, length) to the log probability of a known word.

    An unknown piece is the less likely the longer it is.
    """
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(max(
            (best[at][0] + pieces.get((at, end - at), -12.0 - 2.5 * (end - at)), at) for at in range(max(0, end - LONGEST_WORD), end)
        ))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _split_names(names: pa.Array, pieces: pa.Array) -> pa.Array:
    out = []
    for name, known in zip(names.to_pylist(), pieces.to_pylist(), strict=True):
        out.append(split_name(name, {(p["at"], p["length"]): p["log_share"] for p in known or []}))
    return pa.array(out, pa.list_(pa.string()))


def segment_names(names: DataFrame, given: Sequence[str] = SUSPECT_WORDS) -> DataFrame:
    """``(name, words)`` for a table ``(name, sites)`` of distinct names and the number of sites that use each.

    Every name and every ``given`` word is a possible word. Candidates meet their
    counts in a join, so the word list may grow with the corpus.
    """
    spark = names.sparkSession
    seeds = spark.createDataFrame([(w, 1) for w in given], "name string, sites long")
    known = names.union(seeds).where(F.length("name") <= LONGEST_WORD).groupBy("name").agg(F.sum("sites").alias("sites"))
    total = known.agg(F.sum("sites")).first()[0]
    starts = F.sequence(F.lit(0), F.length("name") - 1)
    ends = F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("at")))
    candidates = (
        names.select("name", F.explode(starts).alias("at")).select("name", "at", F.explode(ends).alias("length"))
        .withColumn("word", F.expr("substring(name, at + 1, length)"))
    )
    # that a site has a name is no evidence that the name is one word
    others = F.col("sites") - (F.col("name") == F.col("word")).cast("int")
    found = candidates.join(known.select(F.col("name").alias("word"), "sites"), "word").withColumn("sites", others).where("sites > 0")
    # a short word is a likelier accident than a long one of the same count
    share = F.log(F.col("sites") / float(total)) - F.when(F.col("length") < 3, 4.0).otherwise(0.0)
    pieces = found.groupBy("name").agg(F.collect_list(F.struct("at", "length", share.alias("log_share"))).alias("pieces"))
    split = F.arrow_udf(_split_names, ArrayType(StringType()))
    return names.select("name").join(pieces, "name", "left").select("name", split("name", "pieces").alias("words"))


def _names(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit("[a-z]+"), F.lit(0))


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], url_col: str = "url", suspect_words: Sequence[str] = SUSPECT_WORDS
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to every row; columns of those names are replaced.

    ``verdict`` is ``allow`` or ``block``: the longest fitting rule's, else ``block`` where
    ``block_score``, the naive Bayes log odds of the url's words, is above 0. Sites whose host holds one of
    ``suspect_words`` are the examples to block; the words of a path label no site. A null url, one without
    ``://`` or one without letters has no words and is judged by the sites' odds alone. Repeated
    urls are judged alike; an empty table gives an empty result.
    Intermediate tables go to the folder named by ``spark.checkpoint.dir``.
    """
    scratch = Scratch(pages.sparkSession, "judge_urls")
    kept = pages.drop("host", "path", "rule", "verdict", "block_score")
    host, path = url_parts(F.col(url_col))
    urls = kept.select(F.col(url_col).alias("url")).where("url is not null").distinct().select("url", host.alias("host"), path.alias("path"))
    by_place = F.concat(
        F.transform(_names(F.col("host")), lambda n: F.struct(n.alias("name"), F.lit(True).alias("in_host"))),
        F.transform(_names(F.col("path")), lambda n: F.struct(n.alias("name"), F.lit(False).alias("in_host"))),
    )
    named = urls.select("url", "host", F.explode(by_place).alias("n")).groupBy("url", "host", "n.name").agg(F.max("n.in_host").alias("in_host"))
    named = scratch.save(named)
    names = named.select("name", "host").distinct().groupBy("name").agg(F.count("*").alias("sites"))
    words = scratch.save(segment_names(names, suspect_words))

    # learn from sites, not from pages, so that a large site weighs no more than a small one
    sites = named.groupBy("host", "name").agg(F.max("in_host").alias("in_host")).join(words, "name").select("host", "in_host", F.explode("words").alias("word"))
    suspect = F.max((F.col("in_host") & F.col("word").isin(*suspect_words)).cast("int"))
    site_label = sites.groupBy("host").agg(suspect.alias("bad"))
    counts = sites.join(site_label, "host").groupBy("word").agg(F.sum("bad").alias("bad"), F.count("*").alias("n"))
    sums = counts.agg(F.sum("bad"), F.sum("n")).first()
    bad_total, total = (x or 0 for x in sums)
    usual = SMOOTHING * F.col("n") / F.lit(float(max(total, 1)))
    odds = F.log((F.col("bad") + usual) / (bad_total + SMOOTHING)) - F.log((F.col("n") - F.col("bad") + usual) / (total - bad_total + SMOOTHING))
    labels = site_label.agg(F.sum("bad"), F.count("*")).first()
    prior = math.log(((labels[0] or 0) + 1) / ((labels[1] or 0) - (labels[0] or 0) + 1))

    name_odds = words.select("name", F.explode("words").alias("word")).join(counts.select("word", odds.alias("odds")), "word").groupBy("name").agg(F.sum("odds").alias("odds"))
    scores = named.join(name_odds, "name").groupBy("url").agg(F.sum("odds").alias("odds")).withColumnRenamed("url", "judged_url")
    rule, action = fitting_rule(F.col("host"), F.col("path"), rules)
    score = F.coalesce("odds", F.lit(0.0)) + prior
    return (
        kept.join(scores, F.col(url_col) == F.col("judged_url"), "left")
        .select(*[F.col(f"`{c}`") for c in kept.columns], host.alias("host"), path.alias("path"), score.alias("block_score"))
        .withColumn("rule", rule)
        .withColumn("verdict", F.coalesce(action, F.when(F.col("block_score") > 0, "block").otherwise("allow")))
    )
