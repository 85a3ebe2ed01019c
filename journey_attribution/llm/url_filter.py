"""Page filter that judges URLs by the words inside their host names.

Host names run words together ("cheappillsonline"). A unigram model of the
pages' own language, with Viterbi search, splits them again, and a multinomial
naive Bayes model scores the words of host and path. Curated rules for hosts
and paths go before the model's verdict.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of sites that a text corpus does without: adult, gambling, pharmacy spam, advertising, piracy.
UNWANTED = ("adult", "porn", "sex", "xxx", "escort", "casino", "poker", "bet", "bets", "betting", "jackpot", "slots",
            "pills", "viagra", "cialis", "pharmacy", "spam", "ads", "adserver", "clickbait", "warez", "torrent", "crack")
#: (host, path beginning, verdict).
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))
LONGEST_WORD = 24
#: Words that the naive Bayes model allows for at least, seen or not, so that few pages don't make it too sure.
LEAST_VOCABULARY = 1 << 16
_LETTERS = re.compile(r"[^\W\d_]+")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path. Both are empty for a null URL or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str, str]] = RULES) -> Column:
    """(rule, verdict) of the longest rule that fits the host or a parent domain and begins the path; else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for domain, start, verdict in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def word_counts(pages: DataFrame) -> DataFrame:
    """How often each word of 2 to 24 letters stands in the pages' visible text."""
    visible = F.regexp_replace(F.col("html"), r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    words = F.explode(F.split(F.lower(visible), r"[^\p{L}]+"))
    return (pages.select(words.alias("word")).where(F.length("word").between(2, LONGEST_WORD))
            .groupBy("word").count())


class Segmenter:
    """Splits a run of letters into the most probable words of a unigram model.

    ``total`` is needed where ``counts`` has only a part of the model's words.
    """

    def __init__(self, counts: dict[str, int], total: int | None = None):
        self.total = total or sum(counts.values()) + len(counts) + 1
        self.cost = {w: math.log(self.total / (c + 1)) for w, c in counts.items()}

    def unknown(self, length: int) -> float:
        """Cost of a word that the model lacks; it grows with length, so that known words win."""
        return math.log(self.total) + 2.3 * length

    def split(self, name: str) -> list[str]:
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            best.append(min((best[start][0] + self.cost.get(name[start:end], self.unknown(end - start)), start)
                            for start in range(max(0, end - LONGEST_WORD), end)))
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return words[::-1]


def host_substrings(hosts: DataFrame) -> DataFrame:
    """(host, word) for all strings of 2 to 24 letters inside every host."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names: list[str] = []
            words: list[str] = []
            for host in batch["host"].to_pylist():
                inside = {part[a:b] for part in _LETTERS.findall(host) for a in range(len(part))
                          for b in range(a + 2, min(len(part), a + LONGEST_WORD) + 1)}
                names += [host] * len(inside)
                words += inside
                if len(words) >= 50_000:
                    yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(words)], ["host", "word"])
                    names, words = [], []
            if words:
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(words)], ["host", "word"])

    return hosts.select("host").mapInArrow(cut, "host string, word string")


def split_hosts(hosts: DataFrame, counts: DataFrame, unwanted: Iterable[str] = UNWANTED) -> DataFrame:
    """(host, host_words) for distinct hosts, split by a unigram model of all counted words.

    Every host gets the counts of just those words that occur inside it, so no
    task holds the whole model.
    """
    counts = counts.checkpoint()
    seen, different = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    # The listed words count as fairly common, or they could be split into shorter ones.
    listed = dict.fromkeys(unwanted, seen // 10_000 + 1)
    total = seen + different + sum(listed.values()) + 1

    @F.pandas_udf("array<string>")
    def split(names: pd.Series, words: pd.Series, numbers: pd.Series) -> pd.Series:
        found = []
        for name, ws, ns in zip(names, words, numbers):
            known = {} if ws is None else dict(zip(ws, ns))
            model = Segmenter(known | {w: max(n, known.get(w, 0)) for w, n in listed.items()}, total)
            found.append([w for part in _LETTERS.findall(name) for w in model.split(part)])
        return pd.Series(found, dtype=object)

    known = (host_substrings(hosts).join(counts, "word").groupBy("host")
             .agg(F.collect_list(F.struct("word", "count")).alias("known")))
    return hosts.join(known, "host", "left").select("host", split("host", "known.word", "known.count").alias("host_words"))


def with_url_words(urls: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add ``words``: the words of the split ``host`` and those of ``path``, with the part they come from."""
    @F.pandas_udf("array<string>")
    def words(split: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([[f"host:{w}" for w in ws] + [f"path:{w}" for w in _LETTERS.findall(p.lower())]
                          for ws, p in zip(split, paths)], dtype=object)

    return urls.join(hosts, "host").withColumn("words", words("host_words", "path")).drop("host_words")


def url_scores(urls: DataFrame, unwanted: Iterable[str] = UNWANTED) -> DataFrame:
    """(host, path, score): naive Bayes log-odds of "unwanted" for distinct URLs with words.

    ``urls`` has host, path, words and count, the URL's number of pages. URLs
    whose host has an unwanted word are the examples of one class, all others
    those of the other. Every unwanted word itself starts with as many sightings
    among unwanted URLs as there are words in the list.
    """
    terms = [f"host:{w}" for w in unwanted]
    is_bad = F.arrays_overlap("words", F.array(*map(F.lit, terms)))
    labelled = (urls.where(F.size("words") > 0)
                .select("host", "path", "words", F.when(is_bad, F.col("count")).otherwise(0).alias("bad"), "count")
                .withColumn("good", F.col("count") - F.col("bad")))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("bad", "good")]
    bad, good = labelled.agg(*sums).first()
    prior = math.log((bad + 1) / (good + 1))

    listed = urls.sparkSession.createDataFrame([(t, len(terms), 0) for t in terms], "word string, bad long, good long")
    counts = (labelled.select(F.explode("words").alias("word"), "bad", "good").unionByName(listed)
              .groupBy("word").agg(*sums).checkpoint())
    bad, good, different = counts.agg(*sums, F.count("*")).first()
    # A hundredth of a sighting more for every word, so that none is impossible.
    added = 0.01 * max(different, LEAST_VOCABULARY)
    share = {c: (F.col(c) + 0.01) / (n + added) for c, n in (("bad", bad), ("good", good))}
    odds = counts.select("word", (F.log(share["bad"]) - F.log(share["good"])).alias("odds"))

    # Sorted, so that equal URLs get equal sums in every run.
    return (labelled.select("host", "path", F.explode("words").alias("word")).join(odds, "word")
            .groupBy("host", "path").agg(F.sort_array(F.collect_list("odds")).alias("odds"))
            .select("host", "path", F.aggregate("odds", F.lit(prior), lambda total, x: total + x).alias("score")))


def judged_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES,
                unwanted: Iterable[str] = UNWANTED) -> DataFrame:
    """Verdict on every page's URL: page_id, host, path, rule, verdict and score.

    The verdict is that of the longest fitting rule, else ``block`` where the
    model's log-odds ``score`` is above 0. A URL without host or words scores
    the lowest possible and is allowed. A null url gives an empty host and path.
    Every row is judged by itself, so repeated rows come back repeated. Columns
    other than page_id, url and html are not used.
    """
    pages = pages.select("page_id", "url", "html")
    host, path = url_parts(F.col("url"))
    known = pages.select("page_id", host.alias("host"), path.alias("path"))
    hosts = split_hosts(known.select("host").distinct(), word_counts(pages), unwanted)
    urls = with_url_words(known.groupBy("host", "path").count(), hosts).checkpoint()
    judged = known.join(url_scores(urls, unwanted), ["host", "path"], "left").select(
        "page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("fit"),
        F.coalesce("score", F.lit(float("-inf"))).alias("score"))
    model = F.when(F.col("score") > 0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", model).alias("verdict"), "score")
