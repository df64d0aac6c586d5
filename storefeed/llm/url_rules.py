"""Allow or block URLs: stated rules first, then mined token combinations.

URLs that a stated rule decides are the labels. FP-growth mines which
combinations of URL tokens go with either verdict; confident combinations
become rules, found through an inverted index by one of their tokens, and
decide the URLs that no stated rule fits. All tokens common enough to support a
rule take part.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cache

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefeed.llm.shared import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VERDICTS = ("allow", "block")
ALLOW, BLOCK = -1, -2  # the verdicts as items of a basket; tokens have numbers from 0
Rule = tuple[frozenset[int], str, float]  # numbers of its tokens, verdict, confidence


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path) of a URL; both empty if it is null or has no ``://``."""
    after = F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, "(?s)^.*?://(.*)$", 1)).otherwise(F.lit(""))
    after = F.coalesce(after, F.lit(""))
    host = F.translate(F.regexp_extract(after, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)


def stated_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule (``host/path``) that fits, as (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        own, slash, rest = rule.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens: the host and its parent domains, its labels, path parts and query keys.

    Digits become #, so that numbered pages share a token.
    """
    labels = F.filter(F.split(host, r"\."), lambda x: x != "")
    count = F.size(labels)
    domains = F.when(count > 0, F.transform(F.sequence(F.lit(1), count), lambda k: F.concat(
        F.lit("domain:"), F.array_join(F.slice(labels, k, count), ".")))).otherwise(F.array().cast("array<string>"))
    parts = F.filter(F.split(F.regexp_replace(path, "[0-9]+", "#"), "/"), lambda x: x != "")
    query = F.coalesce(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit(""))
    keys = F.filter(F.transform(F.split(query, "&"), lambda x: F.substring_index(x, "=", 1)), lambda x: x != "")
    tagged = [F.transform(labels, lambda x: F.concat(F.lit("label:"), x)),
              F.transform(parts, lambda x: F.concat(F.lit("part:"), x)),
              F.transform(keys, lambda x: F.concat(F.lit("key:"), x))]
    return F.array_distinct(F.concat(domains, *tagged))


def number_tokens(sets: DataFrame, least: float) -> dict[str, int]:
    """Numbers, by falling count, of the tokens in at least ``least`` rows.

    Tokens that occur in exactly the same rows say the same and share a number.
    """
    where = [F.bit_xor(F.xxhash64("tokens", F.lit(k))).alias(f"where{k}") for k in (0, 1)]
    counts = (sets.select(F.explode("tokens").alias("token"), "tokens", "n").groupBy("token")
              .agg(F.sum("n").alias("n"), *where).where(F.col("n") >= least).collect())
    groups = defaultdict(list)
    for token, *rows in sorted(counts, key=lambda r: (-r["n"], r["token"])):
        groups[tuple(rows)].append(token)
    return {token: number for number, tokens in enumerate(groups.values()) for token in tokens}


def mine_rules(labelled: DataFrame, min_support: float = 0.002,
               min_confidence: float = 0.8) -> tuple[dict[str, int], list[Rule]]:
    """(numbers of tokens, rules) mined from rows of ``tokens`` and ``verdict``.

    Each row is a basket of its tokens' numbers and its verdict; Spark's FP-growth
    finds the combinations, of any length, that imply a verdict. A rule is dropped
    if fewer of its tokens say the same with no less confidence. No labelled
    rows: no rules.
    """
    labelled = written(labelled.where(F.col("verdict").isin(*VERDICTS)).select(F.array_sort("tokens").alias("tokens"), "verdict"),
                       "url-tokens")
    rows = labelled.count()
    if not rows:
        return {}, []
    numbers = number_tokens(labelled.groupBy("tokens").agg(F.count("*").alias("n")), min_support * rows)

    @F.pandas_udf("array<int>")
    def known(tokens: pd.Series) -> pd.Series:
        return pd.Series([sorted({numbers[t] for t in own if t in numbers}) for own in tokens], dtype=object)

    verdict = F.when(F.col("verdict") == "block", BLOCK).otherwise(ALLOW)
    baskets = written(labelled.select(F.array_append(known("tokens"), verdict).alias("items")), "url-baskets")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where(F.col("consequent")[0] < 0).select("antecedent", F.col("consequent")[0], "confidence")
    sure = {(frozenset(tokens), VERDICTS[-1 - item]): confidence for tokens, item, confidence in found.collect()}

    @cache
    def surest(tokens: frozenset[int], verdict: str) -> float:
        """The highest confidence of a rule with these tokens or some of them."""
        return max(sure.get((tokens, verdict), 0.0), surest_part(tokens, verdict))

    def surest_part(tokens: frozenset[int], verdict: str) -> float:
        return max((surest(tokens - {t}, verdict) for t in tokens), default=0.0)

    return numbers, [(tokens, verdict, confidence) for (tokens, verdict), confidence in sure.items()
                     if surest_part(tokens, verdict) < confidence]


def mined_verdict(tokens: Column, numbers: dict[str, int], rules: list[Rule], default: str) -> Column:
    """The verdict of the most confident rule all of whose tokens occur, of the longest among equals.

    Rules are looked up by their rarest token.
    """
    index = defaultdict(list)
    best_first = sorted(rules, key=lambda r: (r[2], len(r[0]), r[1], sorted(r[0])), reverse=True)
    for place, (needs, verdict, _) in enumerate(best_first):
        index[max(needs)].append((place, needs, verdict))

    def decide(own: list[str]) -> str:
        known = {numbers[t] for t in own if t in numbers}
        fit = (next(((place, verdict) for place, needs, verdict in index.get(k, ()) if needs <= known), None) for k in known)
        return min(filter(None, fit), default=(0, default))[1]

    @F.pandas_udf("string")
    def verdicts(tokens: pd.Series) -> pd.Series:
        return pd.Series([decide(own) for own in tokens], dtype=object)

    return verdicts(tokens)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """(id_col, host, path, rule, verdict) for every row.

    ``rules`` are (verdict, ``host/path``); the longest that fits decides and is
    named in ``rule``. Else ``rule`` is null and the mined rules decide, or
    ``default`` where none applies, as for a null or malformed URL.
    """
    host, path = split_url(F.col("url"))
    rows = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
            .select("id", "url", host.alias("host"), path.alias("path"))
            .withColumn("stated", stated_rule(F.col("host"), F.col("path"), rules))
            .withColumn("tokens", url_tokens(F.col("url"), F.col("host"), F.col("path"))))
    numbers, mined = mine_rules(rows.select("tokens", F.col("stated.verdict").alias("verdict")))
    return rows.withColumn("mined", mined_verdict(F.col("tokens"), numbers, mined, default)).select(
        F.col("id").alias(id_col), "host", "path", F.col("stated.rule").alias("rule"),
        F.coalesce("stated.verdict", "mined").alias("verdict"))
