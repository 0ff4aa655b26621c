"""Classify URLs with a curated allow/block list, falling back to association rules mined from labelled URLs.

Uses only built-in Spark expressions and MLlib's FP-growth.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import evaluate_once
from martwright.operators.joins import join_null_safe, lookup_join
from martwright.session import materialize

ALLOW, BLOCK = "allow", "block"

# FP-growth enumerates all 2^n subsets of a frequent basket, so longer baskets are first expanded into small subsets.
_SHORT_BASKET_TOKENS = 10


class ListedRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column | str) -> Column:
    """Extract the host between the first `://` and the next `/`, `?` or `#`, lower-casing A-Z. Empty if absent."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def path_of(url: Column | str) -> Column:
    """Extract the path after the host, up to a `?` or `#`. Empty if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column | str) -> Column:
    """Return a URL's distinct tokens in order, prefixed by component: `tld:`, `host:`, `path:` or `query:`.

    All numbers are normalised to 0.
    """

    def extract_tokens(component: str, text: Column) -> Column:
        words = F.regexp_extract_all(
            F.regexp_replace(F.lower(text), "[0-9]+", "0"), F.lit(r"\p{L}+|0"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    host = _extract_url_part(url, 1)
    components = {
        "tld": F.substring_index(host, ".", -1),
        "host": F.regexp_extract(host, r"(?s)^(.*)\.", 1),
    }
    components |= {
        "path": _extract_url_part(url, 2),
        "query": _extract_url_part(url, 3),
    }
    return F.array_distinct(
        F.concat(
            *(extract_tokens(component, text) for component, text in components.items())
        )
    )


def match_listed_rule(url: Column | str, rules: Sequence[ListedRule]) -> Column:
    """Return the longest matching rule as a struct of `rule` (host and path) and `verdict`, or null if none matches.

    Block rules take precedence on ties. The list is inlined in the query plan, so it should be short.
    """
    ranked = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )

    def find_first_match(parts: Column) -> Column:
        matches = (
            F.when(
                parts["host"].endswith(f".{rule.host}")
                & parts["path"].startswith(rule.path),
                F.struct(
                    F.lit(rule.host + rule.path).alias("rule"),
                    F.lit(rule.verdict).alias("verdict"),
                ),
            )
            for rule in ranked
        )
        return F.coalesce(
            *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
        )

    parts = F.struct(
        F.concat(F.lit("."), extract_host(url)).alias("host"),
        path_of(url).alias("path"),
    )
    return evaluate_once(parts, find_first_match)


def generate_weak_labels(
    pages: DataFrame, rules: Sequence[ListedRule], host_keywords: Sequence[str]
) -> DataFrame:
    """Label unreviewed pages: a `url` is `blocked` if the list blocks it or a host token is in `host_keywords`."""
    blocked_tokens = F.array(*(F.lit(f"host:{word}") for word in host_keywords)).cast(
        "array<string>"
    )
    is_blocked = match_listed_rule("url", rules)["verdict"].eqNullSafe(
        BLOCK
    ) | F.arrays_overlap(tokenize_url("url"), blocked_tokens)
    return pages.select("url", is_blocked.alias("blocked"))


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.98,
    min_count: int = 10,
    max_rule_tokens: int = 3,
    min_single_count: int | None = None,
) -> DataFrame:
    """Mine the sets of `tokens` that predict a `url` is `blocked`, with their `confidence` and `support`.

    A single token must occur in `min_single_count` blocked rows (default `min_count`), regardless of dataset size. A
    multi-token itemset must occur in `min_count` blocked rows and in a `min_support` fraction of them. Unblocked rows
    raise neither threshold, though the returned `support` is a fraction of all labelled rows. A rule is pruned if a
    proper subset is already a rule. Its tokens are ordered rarest first.

    All tokens of all labelled rows are used. Single tokens are counted directly. FP-growth finds frequent itemsets of
    the remaining tokens in blocked URLs, and these candidates are then counted across all URLs.

    Rows with a null label are ignored, a null URL has no tokens, and duplicate rows are counted separately. The result
    is empty if there are no labels.
    """
    urls = labelled.where("blocked IS NOT NULL").select(
        tokenize_url("url").alias("present"), "blocked"
    )
    urls = materialize(urls.withColumn("row", F.monotonically_increasing_id()))
    total_count, blocked_count = urls.agg(F.count("*"), F.count_if("blocked")).first()
    min_itemset_hits = max(math.ceil(min_support * blocked_count), min_count, 1)
    min_single_hits = max(
        min_count if min_single_count is None else min_single_count, 1
    )

    def compute_metrics(matches: DataFrame, key: str, min_hits: int) -> DataFrame:
        counts = matches.groupBy(key).agg(
            F.count("*").alias("urls"), F.count_if("blocked").alias("hits")
        )
        metrics = {
            "confidence": F.col("hits") / F.col("urls"),
            "support": F.col("hits") / total_count,
        }
        return materialize(counts.where(F.col("hits") >= min_hits).withColumns(metrics))

    is_confident = F.col("confidence") >= min_confidence
    columns = ("tokens", "confidence", "support")
    postings = urls.select("row", "blocked", F.explode("present").alias("token"))
    token_metrics = compute_metrics(
        postings, "token", min(min_itemset_hits, min_single_hits)
    )
    is_single_token_rule = is_confident & (F.col("hits") >= min_single_hits)
    remaining_tokens = token_metrics.where(
        ~is_single_token_rule & (F.col("hits") >= min_itemset_hits)
    )
    candidates = _find_frequent_itemsets(
        postings.where("blocked"), remaining_tokens, min_itemset_hits, max_rule_tokens
    )
    multi_token_rules = _filter_minimal_rules(
        compute_metrics(
            _match_rules(postings, ["row", "blocked"], candidates),
            "tokens",
            min_itemset_hits,
        ).where(is_confident)
    )
    single_token_rules = token_metrics.where(is_single_token_rule).withColumn(
        "tokens", F.array("token")
    )
    return materialize(
        single_token_rules.select(*columns).union(multi_token_rules.select(*columns))
    )


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Assign each page's `url` a `verdict`: that of its listed `rule`, else block if a mined rule matches, else allow.

    Also returns `page_id`, `host`, `path`, and the highest-confidence matching `mined_rule` with its `confidence`.

    A null URL is allowed. Every row is classified, including duplicates and rows with a null id.
    """
    urls = pages.select("page_id", "url", F.xxhash64("url").alias("url_hash"))
    page_key = ["page_id", "url_hash"]
    matches = _match_rules(
        urls.select(*page_key, F.explode(tokenize_url("url")).alias("token")),
        page_key,
        mined_rules,
    )
    sort_key = F.struct(
        "confidence",
        "support",
        F.array_join(F.sort_array("tokens"), " ").alias("tokens"),
    )
    best_matches = matches.groupBy(*page_key).agg(F.max(sort_key).alias("mined"))
    joined = join_null_safe(urls, best_matches, page_key, "left")

    fallback = F.when(F.col("mined").isNotNull(), BLOCK).otherwise(ALLOW)
    return joined.withColumn("listed", match_listed_rule("url", listed_rules)).select(
        "page_id",
        extract_host("url").alias("host"),
        path_of("url").alias("path"),
        "listed.rule",
        F.coalesce("listed.verdict", fallback).alias("verdict"),
        F.col("mined.tokens").alias("mined_rule"),
        "mined.confidence",
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)([^#]*)", group
    )


def _match_rules(
    postings: DataFrame, url_key: Sequence[str], rules: DataFrame
) -> DataFrame:
    """Join each URL to every rule whose `tokens` it fully contains. `postings` has one row per URL and `token`.

    URL tokens are first filtered to the rule vocabulary, then joined on each rule's first token. Spark broadcasts the
    rules if they are small enough, and otherwise uses a shuffle join that splits skewed tokens.
    """
    vocabulary = materialize(
        rules.select(F.explode("tokens").alias("token")).distinct()
    )
    urls = lookup_join(postings, vocabulary, ["token"], spread_by=url_key).groupBy(
        *url_key
    )
    probes = urls.agg(F.collect_set("token").alias("present")).withColumn(
        "token", F.explode("present")
    )
    return probes.join(
        rules,
        F.expr(
            "token = tokens[0] AND forall(tokens, wanted -> array_contains(present, wanted))"
        ),
    )


def _find_frequent_itemsets(
    postings: DataFrame, tokens: DataFrame, min_hits: int, max_tokens: int
) -> DataFrame:
    """Find multi-token itemsets in at least `min_hits` rows, rarest token first. May include false positives."""
    ranked = tokens.select("token", F.struct("urls", "token").alias("item"))
    baskets = lookup_join(postings, ranked, ["token"], spread_by=["row"]).groupBy("row")
    baskets = materialize(
        baskets.agg(F.collect_list("item").alias("rest")).select("rest")
    )
    max_short_size = max(_SHORT_BASKET_TOKENS, max_tokens)
    baskets, min_hits = _prune_longest_baskets(baskets, min_hits, max_short_size)
    is_short = F.size("rest") <= max_short_size
    subsets = baskets.where(~is_short).withColumn(
        "items", F.array().cast(baskets.schema["rest"].dataType)
    )
    for _ in range(max_tokens):
        subsets = subsets.select(
            "items", "rest", F.posexplode("rest").alias("at", "item")
        )
        subsets = subsets.selectExpr(
            "array_append(items, item) AS items",
            "slice(rest, at + 2, size(rest)) AS rest",
        )
    baskets = materialize(
        subsets.select("items").union(baskets.where(is_short).select("rest"))
    )

    min_support = (min_hits - 0.5) / max(baskets.count(), 0.5)
    itemsets = (
        FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
        if min_support < 1
        else baskets.limit(0)
    )
    candidates = itemsets.where(F.size("items").between(2, max_tokens))
    return materialize(candidates.selectExpr("sort_array(items).token AS tokens"))


def _prune_longest_baskets(
    baskets: DataFrame, min_hits: int, max_short_size: int
) -> tuple[DataFrame, int]:
    """Drop the few longest baskets. Return the rest, and `min_hits` reduced by the number dropped.

    The lower threshold ensures that no frequent itemset is lost, and pruning avoids enumerating the subsets of an
    outlier URL with thousands of tokens. The driver collects one row per basket size, which is bounded by the number
    of frequent tokens.
    """
    size_counts = (
        baskets.groupBy(F.size("rest").alias("size"))
        .count()
        .where(F.col("size") > max_short_size)
    )
    pruned_count, max_size = 0, max_short_size
    for size, count in sorted(size_counts.collect(), reverse=True):
        if pruned_count + count > min_hits // 2:
            max_size = size
            break
        pruned_count += count
    return baskets.where(F.size("rest") <= max_size), min_hits - pruned_count


def _filter_minimal_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that have a proper subset that is also a rule."""
    subset = F.expr(
        "filter(tokens, (token, place) -> bit_get(choice, place) = 1)"
    ).alias("part")
    bitmask = F.expr("explode(sequence(1, (1 << size(tokens)) - 2))")
    subset_masks = rules.where("size(tokens) > 1").withColumn("choice", bitmask)
    redundant = subset_masks.select("tokens", subset).join(
        rules.selectExpr("tokens AS part"), "part"
    )
    return rules.join(redundant.select("tokens"), "tokens", "left_anti")
