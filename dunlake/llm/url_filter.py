"""Allow or block URLs using manual rules and association rules mined from labelled URLs.

FP-growth finds token itemsets that are frequent among unwanted URLs. Each candidate is then counted over all
labelled URLs and becomes a rule if it meets the support and confidence thresholds. Rules are matched through an
inverted index keyed on each rule's rarest token, so a URL is only compared with rules it is likely to match.

FP-growth enumerates every subset of a frequent basket, which is intractable for long URLs. It therefore runs only
on each URL's highest-confidence tokens (the head), and itemsets that include other tokens (the tail) are counted
level by level. A frequent itemset has at least half its support in one of the two counts, so none is missed.

Rule length is unbounded. An itemset is pruned only when extending it cannot yield a new rule: it is infrequent, is
already a rule, or has a redundant token that excludes no wanted URL, so any resulting rule would hold without it.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlake.llm.columns import bind, url_host, url_path, url_query
from dunlake.operators.combine import broadcast_if_small, lookup, union_by_name
from dunlake.sources.scratch import Workspace, materialize_to_parquet

ALLOW, BLOCK = "allow", "block"

MANUAL_RULE_SCHEMA = "host string, path string, verdict string"
MINED_RULE_SCHEMA = "tokens array<string>, support long, confidence double"

# Maximum number of labels in a domain name.
_MAX_LABELS = 127


def url_tokens(url: Column | str) -> Column:
    """Return the distinct words of a URL, prefixed with their component, e.g. `host:casino` and `path:bonus`."""

    def tokenize(component: str, text: Column) -> Column:
        words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    components = {"host": url_host(url), "path": url_path(url), "query": url_query(url)}
    return F.array_distinct(
        F.concat(*(tokenize(component, text) for component, text in components.items()))
    )


def mine_rules(
    labelled_df: DataFrame,
    min_support: float = 0.005,
    min_urls: int = 10,
    min_confidence: float = 0.8,
    basket_tokens: int = 12,
) -> DataFrame:
    """Mine block rules (`tokens`, `support`, `confidence`) from rows with a `url` and a boolean `unwanted` label.

    Rows with a null in either column are dropped, and the rest are deduplicated. The result is empty if there are
    too few unwanted URLs. Each rule lists its rarest token first, and rules implied by a shorter rule are omitted.

    Args:
        min_support: Minimum fraction of unwanted URLs that a rule must match.
        min_urls: Minimum number of unwanted URLs that a rule must match, to guard against spurious rules.
        min_confidence: Minimum fraction of the labelled URLs matching a rule that must be unwanted.
        basket_tokens: Maximum tokens per URL passed to FP-growth. Affects how work is split, but not the result.
    """
    with Workspace(labelled_df.sparkSession) as workspace:
        examples_df = workspace.table(
            labelled_df.select("url", "unwanted").dropna().distinct()
        )
        min_count = max(
            min_urls, math.ceil(min_support * examples_df.filter("unwanted").count()), 1
        )
        tokens_df = examples_df.withColumn("token", F.explode(url_tokens("url")))
        frequent_df = workspace.table(
            _count_examples(tokens_df, "token").filter(F.col("support") >= min_count)
        )
        is_confident = F.col("confidence") >= min_confidence
        singleton_rules_df = frequent_df.filter(is_confident).select(
            F.array("token").alias("tokens"), "support", "confidence"
        )

        # A single-token rule implies every longer rule containing that token, so exclude it from the baskets.
        baskets_df = workspace.table(
            _build_baskets(
                tokens_df.filter("unwanted"), frequent_df.filter(~is_confident)
            )
        )
        num_baskets = baskets_df.count()
        half_min_count = math.ceil(min_count / 2)
        if num_baskets < min_count:
            return materialize_to_parquet(singleton_rules_df)

        heads_df = baskets_df.select(F.slice("items", 1, basket_tokens).alias("items"))
        head_itemsets_df = workspace.table(
            FPGrowth(minSupport=(half_min_count - 0.5) / num_baskets)
            .fit(heads_df)
            .freqItemsets.select("items")
        )
        tail_itemsets_df, rule_dfs = _explode_tail_items(baskets_df, basket_tokens), [
            singleton_rules_df
        ]

        wanted_count = (F.col("urls") - F.col("support")).alias("wanted")
        frontier_df = frequent_df.filter(~is_confident).select(
            F.array(F.struct("urls", "token")).alias("items"), wanted_count
        )
        for size in count(2):
            tail_itemsets_df = _extend_itemsets(tail_itemsets_df, frontier_df)
            tail_support_df = tail_itemsets_df.groupBy("items").agg(
                F.sum("count").alias("support")
            )
            itemsets_df = union_by_name(
                head_itemsets_df.filter(F.size("items") == size),
                tail_support_df.filter(F.col("support") >= half_min_count),
            )
            candidates_df = workspace.table(
                _prune_candidate_itemsets(itemsets_df, frontier_df)
            )
            if candidates_df.isEmpty():
                return materialize_to_parquet(union_by_name(*rule_dfs))
            counts_df = _count_examples(
                _match_token_rules(examples_df, url_tokens("url"), candidates_df),
                "items",
                "tokens",
                "fewest_wanted",
            )
            frequent_itemsets_df = workspace.table(
                counts_df.filter(F.col("support") >= min_count)
            )
            rule_dfs.append(
                frequent_itemsets_df.filter(is_confident).select(
                    singleton_rules_df.columns
                )
            )
            frontier_df = frequent_itemsets_df.filter(
                ~is_confident & (wanted_count < F.col("fewest_wanted"))
            ).select("items", wanted_count)


def classify_urls(
    df: DataFrame, manual_rules_df: DataFrame, mined_rules_df: DataFrame
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `mined_rule` and `confidence` to rows with a `url`.

    A manual rule (`host`, `path`, `verdict`) matches URLs on its host or any subdomain whose path starts with the
    rule's path. The longest match takes precedence and is reported in `rule`; block rules win ties. If none matches,
    a URL is blocked when it contains all tokens of a mined rule. The highest-confidence mined rule is reported.

    Each input row is returned once. A URL that is null or has no `://` has an empty host and path and is allowed.
    Existing columns with the same name as an added column are replaced. The input is shuffled, so keep it narrow.
    """
    urls_df = df.select("url").distinct()
    best_manual = F.max(
        F.struct(F.length("rule").alias("length"), "verdict", "rule")
    ).alias("written")
    best_mined = F.max(F.struct("confidence", "support", "tokens")).alias("mined")
    matches_df = union_by_name(
        _match_manual_rules(urls_df, manual_rules_df),
        _match_token_rules(urls_df, url_tokens("url"), mined_rules_df),
    )
    joined_df = lookup(
        df.select("url", F.struct("*").alias("row")),
        matches_df.groupBy("url").agg(best_manual, best_mined),
        "url",
    )

    mined_verdict = F.when(F.col("mined.tokens").isNotNull(), BLOCK).otherwise(ALLOW)
    added_cols = {
        "host": url_host("url"),
        "path": url_path("url"),
        "rule": F.col("written.rule"),
        "verdict": F.coalesce("written.verdict", mined_verdict),
        "mined_rule": F.array_join("mined.tokens", " "),
        "confidence": F.col("mined.confidence"),
    }
    input_cols = {
        name: F.col("row")[name]
        for name in df.columns
        if name.lower() not in added_cols
    }
    return joined_df.select(
        *(value.alias(name) for name, value in (input_cols | added_cols).items())
    )


def _count_examples(examples_df: DataFrame, *keys: str) -> DataFrame:
    support = F.count_if("unwanted")
    url_count = F.count("*")
    aggregates = (
        support.alias("support"),
        (support / url_count).alias("confidence"),
        url_count.alias("urls"),
    )
    return examples_df.groupBy(*keys).agg(*aggregates)


def _build_baskets(tokens_df: DataFrame, frequent_df: DataFrame) -> DataFrame:
    """Collect each URL's frequent tokens by descending confidence. Items carry a URL count for sorting by rarity."""
    item = F.struct("confidence", "support", F.struct("urls", "token").alias("item"))
    sorted_items = F.sort_array(F.collect_list(item), asc=False)["item"]
    matched_df = lookup(tokens_df, broadcast_if_small(frequent_df), "token", "inner")
    return matched_df.groupBy("url").agg(sorted_items.alias("items")).select("items")


def _explode_tail_items(baskets_df: DataFrame, head_size: int) -> DataFrame:
    """Explode items past `head_size` into singleton `items`, with their `basket`, its `count` and index (`place`)."""
    long_baskets_df = (
        baskets_df.filter(F.size("items") > head_size)
        .groupBy(F.col("items").alias("basket"))
        .count()
    )
    tail_df = long_baskets_df.select(
        "basket", "count", F.posexplode("basket").alias("place", "item")
    ).filter(F.col("place") >= head_size)
    return tail_df.withColumn("items", F.array("item"))


def _extend_itemsets(itemsets_df: DataFrame, frontier_df: DataFrame) -> DataFrame:
    """Extend the itemsets still in the search frontier with each item that precedes them in their basket."""
    preceding_items = F.posexplode(F.slice("basket", 1, F.col("place"))).alias(
        "place", "item"
    )
    extended_df = lookup(
        itemsets_df, broadcast_if_small(frontier_df), "items", "semi"
    ).select("basket", "count", "items", preceding_items)
    return extended_df.withColumn(
        "items", F.sort_array(F.concat("items", F.array("item")))
    )


def _prune_candidate_itemsets(
    itemsets_df: DataFrame, frontier_df: DataFrame
) -> DataFrame:
    """Keep the distinct k-itemsets whose (k-1)-subsets are all in the search frontier (Apriori pruning).

    `fewest_wanted` is the minimum number of wanted URLs matched by any of those subsets.
    """
    exploded_df = (
        itemsets_df.select(F.sort_array("items").alias("whole"))
        .distinct()
        .withColumn("item", F.explode("whole"))
    )
    subsets_df = exploded_df.withColumn("items", F.array_remove("whole", F.col("item")))
    matched_df = lookup(subsets_df, broadcast_if_small(frontier_df), "items", "inner")
    counts_df = matched_df.groupBy("whole").agg(
        F.count("*").alias("subsets"), F.min("wanted").alias("fewest_wanted")
    )
    candidates_df = counts_df.filter(F.col("subsets") == F.size("whole"))
    return candidates_df.select(
        F.col("whole").alias("items"),
        F.col("whole.token").alias("tokens"),
        "fewest_wanted",
    )


def _match_token_rules(df: DataFrame, tokens: Column, rules_df: DataFrame) -> DataFrame:
    """Join each row to the rules whose tokens are a subset of the row's tokens."""
    index_df = broadcast_if_small(rules_df.withColumn("posted", F.get("tokens", 0)))
    probe_df = df.withColumn("own", tokens).withColumn("posted", F.explode_outer("own"))
    has_all_tokens = F.size(F.array_except("tokens", "own")) == 0
    return lookup(probe_df, index_df, "posted", "inner", where=has_all_tokens).drop(
        "own", "posted"
    )


def _match_manual_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each URL to its matching manual rules, using its host and each parent domain as join keys."""

    def domain_suffixes(labels: Column) -> Column:
        depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(_MAX_LABELS)))
        return F.transform(
            depths, lambda depth: F.array_join(F.slice(labels, -depth, depth), ".")
        )

    valid_rules_df = rules_df.select(
        F.lower("host").alias("domain"), F.col("path").alias("prefix"), "verdict"
    ).dropna()
    probe_df = urls_df.withColumn(
        "domain", F.explode(bind(F.split(url_host("url"), r"\."), domain_suffixes))
    )
    matches_df = lookup(
        probe_df,
        broadcast_if_small(valid_rules_df),
        "domain",
        "inner",
        url_path("url").startswith(F.col("prefix")),
    )
    return matches_df.select(
        "url", F.concat("domain", "prefix").alias("rule"), "verdict"
    )
