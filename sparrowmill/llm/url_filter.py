"""Classify URLs using explicit site rules, falling back to association rules mined from labelled URLs."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    isnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from sparrowmill.llm.tables import temp_column_name
from sparrowmill.operators.joins import lookup_join
from sparrowmill.session import get_task_count
from sparrowmill.sources.scratch import checkpoint

ALLOW, BLOCK = "allow", "block"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
HOST, PATH, QUERY = 1, 2, 3
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
REPLICATION_BATCH_SIZE = 1000


class SiteRule(NamedTuple):
    """Rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class MiningSettings:
    """Settings for association rule mining. A mined rule is a set of up to ``rule_tokens`` tokens.

    A rule must match at least a ``min_support`` fraction of the distinct blocked URLs, and no fewer than ``min_urls``.
    Of all labelled URLs it matches, at least ``min_confidence`` must be blocked. A URL has exponentially many token
    subsets, so FP-growth handles only URLs with up to ``basket_tokens`` frequent tokens; longer ones use a level-wise
    search up to ``rule_tokens``. ``basket_tokens`` only affects how the work is split, not the resulting rules.
    """

    min_support: float = 0.002
    min_urls: int = 3
    min_confidence: float = 0.9
    rule_tokens: int = 3
    basket_tokens: int = 12


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if absent."""
    return translate(
        _extract_url_part(url, HOST), ASCII_UPPERCASE, ASCII_UPPERCASE.lower()
    )


def path_of(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return _extract_url_part(url, PATH)


def url_tokens(url: Column | str) -> Column:
    """Return a URL's sorted, distinct alphabetic tokens, each prefixed with its part (host, path or query)."""

    def tokenize_part(prefix: str, part: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, part)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return sort_array(
        array_distinct(
            concat(
                tokenize_part("host", HOST),
                tokenize_part("path", PATH),
                tokenize_part("query", QUERY),
            )
        )
    )


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[SiteRule]
) -> Column:
    """Return (rule, verdict) for the longest matching rule, or null. Ties go to the rule listed first."""
    case_expr = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        case_expr = case_expr.when(is_match, rule_struct)
    return case_expr


def mine_rules(
    labelled: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine rules (tokens, support, confidence) that predict ``blocked`` from labelled URLs (url, blocked).

    Support is the number of matching blocked URLs. Confidence is smoothed with one extra unblocked URL, so a small
    sample can't yield high confidence. Supersets of shorter rules are pruned. Rows containing nulls are ignored, and a
    duplicate URL counts once, as blocked if any of its rows is. Without blocked URLs the result is empty.
    """
    deduplicated = (
        labelled.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )
    urls = checkpoint(deduplicated.withColumn("url_tokens", url_tokens("url")))
    min_count = max(
        1,
        settings.min_urls,
        math.ceil(settings.min_support * urls.where("blocked").count()),
    )
    url_counts = urls.groupBy("url_tokens").agg(
        count("*").alias("urls"), count_if("blocked").alias("blocked")
    )
    token_sets = checkpoint(
        url_counts.repartition(get_task_count(labelled.sparkSession), "url_tokens")
    )
    token_metrics = (
        token_sets.withColumn("token", explode("url_tokens"))
        .groupBy("token")
        .agg(*_rule_metrics())
    )
    frequent = checkpoint(token_metrics.where(col("support") >= min_count))

    is_confident = col("confidence") >= settings.min_confidence
    # Exclude tokens that are rules on their own, since any longer rule containing them would be pruned.
    baskets = _build_baskets(token_sets, frequent.where(~is_confident))
    multi_token_rules = (
        _match_rules(baskets, _candidates(baskets, min_count, settings))
        .groupBy("mined.tokens")
        .agg(*_rule_metrics())
    )
    candidate_rules = frequent.select(
        array("token").alias("tokens"), "support", "confidence"
    ).unionByName(multi_token_rules)
    strong_rules = checkpoint(
        candidate_rules.where((col("support") >= min_count) & is_confident)
    )
    subset_matches = _match_rules(
        strong_rules.withColumn("url_tokens", col("tokens")), strong_rules
    )
    return checkpoint(
        subset_matches.groupBy(*strong_rules.columns)
        .count()
        .where("count = 1")
        .drop("count")
    )


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Add host, path, rule, verdict, mined_rule and confidence to a DataFrame with a ``url`` column.

    The longest matching site rule determines the verdict and is reported in ``rule``. If none matches, the verdict is
    ``block`` when a mined rule matches and ``allow`` otherwise. The highest-confidence mined rule is reported; ties go
    to the higher support, then to the tokens that sort last. A URL that is null or lacks ``://`` has an empty host and
    path and is allowed. Each row is classified on its full URL alone, so duplicates get the same result. Empty input
    produces empty output.
    """
    key_col = temp_column_name()
    best_rule_col = temp_column_name()
    keyed = pages.withColumn(key_col, array_join(url_tokens("url"), " "))
    matches = _match_rules(
        keyed.select(key_col).distinct().withColumn("url_tokens", split(key_col, " ")),
        mined_rules,
    )
    rule_name = array_join(sort_array("mined.tokens"), " ").alias("name")
    sort_key = struct("mined.confidence", "mined.support", rule_name)
    best_matches = checkpoint(
        matches.groupBy(key_col).agg(F.max(sort_key).alias(best_rule_col))
    )
    parsed = lookup_join(keyed, best_matches, [key_col], "left").withColumns(
        {"host": extract_host("url"), "path": path_of("url")}
    )
    site_rule = longest_matching_rule(col("host"), col("path"), site_rules)
    output_columns = {
        "rule": site_rule["rule"],
        "verdict": coalesce(
            site_rule["verdict"], when(isnull(best_rule_col), ALLOW).otherwise(BLOCK)
        ),
        "mined_rule": col(best_rule_col)["name"],
        "confidence": col(best_rule_col)["confidence"],
    }
    return parsed.withColumns(output_columns).drop(key_col, best_rule_col)


def _extract_url_part(url: Column | str, part: int) -> Column:
    return coalesce(regexp_extract(url, URL_PARTS_PATTERN, part), lit(""))


def _rule_metrics() -> list[Column]:
    support = F.sum("blocked")
    return [
        support.alias("support"),
        (support / (F.sum("urls") + 1)).alias("confidence"),
    ]


def _build_baskets(token_sets: DataFrame, tokens: DataFrame) -> DataFrame:
    """Aggregate URLs into baskets (url_tokens, urls, blocked) of two or more of ``tokens``, rarest token first."""
    matched = lookup_join(
        token_sets.withColumn("token", explode("url_tokens")), tokens, ["token"]
    )
    rarest_first = sort_array(collect_list(struct("support", "token")))["token"]
    baskets = (
        matched.groupBy(*token_sets.columns)
        .agg(rarest_first.alias("items"))
        .where(F.size("items") > 1)
    )
    by_basket = baskets.groupBy(col("items").alias("url_tokens"))
    url_counts = by_basket.agg(
        F.sum("urls").alias("urls"), F.sum("blocked").alias("blocked")
    )
    return checkpoint(
        url_counts.repartition(get_task_count(tokens.sparkSession), "url_tokens")
    )


def _candidates(
    baskets: DataFrame, min_count: int, settings: MiningSettings
) -> DataFrame:
    """Generate distinct candidate itemsets of two to ``rule_tokens`` tokens, in a ``tokens`` column.

    The result includes every itemset found in at least ``min_count`` blocked URLs. Such an itemset occurs in more than
    ``long_cutoff`` long baskets or in at least ``min_count - long_cutoff`` short ones, so one of the two searches finds
    it (Savasere, Omiecinski and Navathe, 1995). Both put the rarest token first, for use as the index key.
    """
    blocked = baskets.where("blocked > 0")
    is_long = F.size("url_tokens") > settings.basket_tokens
    totals = [
        zeroifnull(F.sum(when(condition, col("blocked"))))
        for condition in (is_long, ~is_long)
    ]
    long_count, short_count = blocked.agg(*totals).first()
    long_cutoff = min(min_count // 2, long_count)
    candidate_dfs = [baskets.select(col("url_tokens").alias("tokens")).limit(0)]
    if short_count >= min_count - long_cutoff:
        fp_growth = FPGrowth(
            itemsCol="url_tokens",
            minSupport=(min_count - long_cutoff - 0.5) / short_count,
        )
        itemsets = fp_growth.fit(
            checkpoint(_replicate_blocked_baskets(blocked.where(~is_long)))
        ).freqItemsets
        candidate_dfs.append(
            itemsets.select("items").where(
                F.size("items").between(2, settings.rule_tokens)
            )
        )
    if long_count > long_cutoff:
        candidate_dfs.extend(
            _frequent_itemsets_by_size(
                blocked.where(is_long), long_cutoff + 1, settings.rule_tokens
            )
        )
    by_itemset = reduce(DataFrame.union, candidate_dfs).groupBy(sort_array("tokens"))
    return by_itemset.agg(F.min("tokens").alias("tokens")).select("tokens")


def _replicate_blocked_baskets(baskets: DataFrame) -> DataFrame:
    """Repeat each basket ``blocked`` times, since FP-growth takes no weights. Large counts are split across tasks."""
    remaining = explode(
        sequence("blocked", lit(1), lit(-REPLICATION_BATCH_SIZE))
    ).alias("left")
    partitioned = baskets.select("url_tokens", remaining).repartition(
        get_task_count(baskets.sparkSession)
    )
    copies = least("left", lit(REPLICATION_BATCH_SIZE)).cast("int")
    return partitioned.select(
        explode(array_repeat("url_tokens", copies)).alias("url_tokens")
    )


def _frequent_itemsets_by_size(
    baskets: DataFrame, min_count: int, max_size: int
) -> Iterator[DataFrame]:
    """Yield the itemsets found in at least ``min_count`` blocked URLs, for each size from two to ``max_size``.

    Only frequent itemsets are extended, each by one of the tokens that follow it in a basket.
    """
    prefixes = baskets.select(
        array().cast("array<string>").alias("tokens"), "url_tokens", "blocked"
    )
    for size in range(1, max_size + 1):
        candidates = prefixes.select(
            "*", posexplode("url_tokens").alias("place", "token")
        ).select(
            array_append("tokens", col("token")).alias("tokens"),
            F.slice("url_tokens", col("place") + 2, F.size("url_tokens")).alias(
                "url_tokens"
            ),
            "blocked",
        )
        support_counts = candidates.groupBy("tokens").agg(
            F.sum("blocked").alias("support")
        )
        frequent = checkpoint(
            support_counts.where(col("support") >= min_count).select("tokens")
        )
        if size > 1:
            yield frequent
        else:
            candidates = candidates.repartition(get_task_count(baskets.sparkSession))
        if size < max_size:
            prefixes = lookup_join(candidates, frequent, ["tokens"])


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per URL and rule (as ``mined``) where the rule's tokens are a subset of ``url_tokens``.

    An inverted index keyed on each rule's first token limits comparisons to rules that could match. Minimum support
    and maximum rule length bound the number of rules, and therefore the size of each posting list.
    """
    index = rules.groupBy(col("tokens")[0].alias("token")).agg(
        collect_list(struct("*")).alias("listed")
    )
    candidates = lookup_join(
        urls.withColumn("token", explode("url_tokens")), checkpoint(index), ["token"]
    )
    matched = F.filter(
        "listed", lambda rule: F.size(array_except(rule["tokens"], "url_tokens")) == 0
    )
    return candidates.select(*urls.columns, explode(matched).alias("mined"))
