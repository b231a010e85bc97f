"""Interpolated modified Kneser-Ney estimation (Chen and Goodman, 1998) over sharded counts.

The model is used in additive form: a context's weight is the log of its backoff factor, and an
n-gram's weight is the log ratio of its probability to its backoff probability. A text's
log-probability is the sum of the weights of its n-grams and contexts; unseen ones contribute zero.

Only a model's highest-order counts are stored, as (model, count, tokens) records. Each shard
derives the lower orders and the weights from its local counts, one slice at a time, without
splitting a pivot across slices. Three things depend on other shards too and are computed with
DataFrame aggregations and joins: the discounts, the unigrams, and the contexts of salted pivots
(those spread over several shards).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    forall,
    lit,
    try_divide,
    when,
)

from uptally.llm.bundles import Records, concat_records
from uptally.llm.gram_shards import (
    Sharding,
    factorize_keys,
    factorize_runs,
    hash_ngrams,
)
from uptally.llm.key_table import HashTable
from uptally.llm.tasks import Columns
from uptally.llm.words import chain_hash
from uptally.operators.joins import skew_join
from uptally.sources.workspace import materialize, staged

# A shard's partial counts for an order, a unigram or a context: `total` sums the counts of `n`
# n-grams, `n1` to `n4` say how many have counts 1 to 4, and `uses` is their training frequency.
# A table may hold several models; `model` is the key of a model's empty context.
PARTIAL_COUNTS_SCHEMA = (
    "shard int, role int, order int, model long, key long, "
    "total long, uses long, n long, n1 long, n2 long, n3 long, n4 long"
)
_ORDER, _UNIGRAM, _CONTEXT = range(3)
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def compute_partial_counts(
    shard: int, slices: Iterable[Records], sharding: Sharding
) -> Iterator[Columns]:
    """Yield a shard's contribution to the global counts, as `PARTIAL_COUNTS_SCHEMA` rows."""
    parts = defaultdict(list)
    for ngrams in slices:
        for role, order, partial in _slice_partial_counts(ngrams, sharding):
            parts[role, order].append(partial)
    for role, order in list(parts):
        partial = _sum_by_key(*concat_records(parts.pop((role, order))))
        yield [
            *(np.full(len(partial[0]), value) for value in (shard, role, order)),
            *partial,
        ]


def estimate_shared_params(partial_counts: DataFrame) -> DataFrame:
    """Return `weight` (nullable), `uses`, `a`, `b` and `c` for each `key` shared across shards.

    Depending on the key, `a`, `b` and `c` hold an order's three discounts, a unigram's
    probability, or a context's total count and discounted mass.
    """
    count_cols = ["total", "uses", "n", "n1", "n2", "n3", "n4"]
    grouped = partial_counts.groupBy("role", "order", "model", "key")
    with staged(
        grouped.agg(*(F.sum(name).alias(name) for name in count_cols)), "sums"
    ) as sums:
        orders, unigrams, contexts = (
            sums.where(col("role") == role) for role in range(3)
        )
        unigram_stats = unigrams.groupBy("model").agg(
            F.sum("total").alias("total"),
            F.sum("uses").alias("uses"),
            F.count("*").alias("n"),
            *(
                count_if(col("total") == count).alias(f"n{count}")
                for count in range(1, 5)
            ),
        )
        unigram_stats = unigram_stats.withColumns(
            {"order": lit(1), "key": col("model")}
        )
        all_orders = unigram_stats.unionByName(orders.drop("role")).withColumn(
            "discounts", _estimate_discounts()
        )
        with staged(
            all_orders.withColumn("freed", _discounted_mass()), "discounts"
        ) as discounts:
            # Unigrams back off to a uniform distribution over the vocabulary plus an unknown token.
            order_params = discounts.selectExpr(
                "key",
                "if(order = 1, ln(freed / total / (n + 1)), NULL) AS weight",
                "uses",
                *(f"discounts[{index}] AS {name}" for index, name in enumerate("abc")),
            )
            shared_params = order_params.union(
                _estimate_unigrams(unigrams, discounts)
            ).union(_estimate_backoff_weights(contexts, discounts))
            return materialize(shared_params, "weights")


def compute_shard_weights(
    slices: Iterable[Records], shared_params: Records, sharding: Sharding
) -> dict[int, list[HashTable]]:
    """Build weight tables for a shard's n-grams and unsalted contexts, for each order from 2 up.

    `slices` holds the counts as split by `iter_slices`, in any order. `shared_params` holds `key`,
    `a`, `b` and `c` from `estimate_shared_params` for the keys in the shard's partial counts.
    """
    key_index = pd.Index(shared_params[0])
    params = np.stack(shared_params[1:]).view(np.float64)
    ngram_weights = defaultdict(list)
    backoffs = defaultdict(list)
    for ngrams in slices:
        for order, slice_weights, slice_backoffs in _slice_weights(
            ngrams, key_index, params, sharding
        ):
            ngram_weights[order].append(slice_weights)
            backoffs[order].append(slice_backoffs)
    return {
        order: [
            HashTable(*concat_records(parts.pop(order)))
            for parts in (ngram_weights, backoffs)
        ]
        for order in sorted(ngram_weights)
    }


def _slice_partial_counts(
    ngrams: Records, sharding: Sharding
) -> Iterator[tuple[int, int, Records]]:
    for model, counts, freqs, tokens, _ in _iter_orders(ngrams):
        order = len(tokens)
        if order == 1:
            groupings = [(_UNIGRAM, slice(None), tokens[0])]
        else:
            salted_rows = np.flatnonzero(sharding.is_spread(tokens[-2]))
            contexts = hash_ngrams([token[salted_rows] for token in tokens[:-1]])
            groupings = [
                (_ORDER, slice(None), _order_key(model, order)),
                (_CONTEXT, salted_rows, contexts),
            ]
        for role, rows, keys in groupings:
            value_cols = [
                counts[rows],
                freqs[rows],
                None,
                *(counts[rows] == n for n in range(1, 5)),
            ]
            yield role, order, _sum_by_key(model[rows], keys, *value_cols)


def _sum_by_key(
    model: np.ndarray, keys: np.ndarray, *value_cols: np.ndarray | None
) -> Records:
    """Return the model, key and column sums per distinct key. A None column gives the row count."""
    group_ids, indices = factorize_keys(keys)
    return [
        *(column[indices].view(np.int64) for column in (model, keys)),
        *(np.bincount(group_ids, values).astype(np.int64) for values in value_cols),
    ]


def _slice_weights(
    ngrams: Records, key_index: pd.Index, params: np.ndarray, sharding: Sharding
) -> Iterator[tuple[int, Records, Records]]:
    (*_, (unigrams,), _), *higher_orders = reversed(list(_iter_orders(ngrams)))
    probabilities = params[0, key_index.get_indexer(unigrams)]
    for model, counts, _, tokens, suffix_ids in higher_orders:
        model_ids, model_starts = factorize_runs([model])
        discount_indices = key_index.get_indexer(
            _order_key(model[model_starts], len(tokens))
        )
        discounts = params[np.minimum(counts, 3) - 1, discount_indices[model_ids]]
        group_ids, indices = factorize_runs(tokens[:-1])
        contexts = hash_ngrams([token[indices] for token in tokens[:-1]])
        is_salted = sharding.is_spread(tokens[-2][indices])
        total = np.bincount(group_ids, counts)
        backoff_mass = np.bincount(group_ids, discounts)
        total[is_salted], backoff_mass[is_salted] = params[
            :2, key_index.get_indexer(contexts[is_salted])
        ]
        discounted = counts - discounts
        backoff_term = backoff_mass[group_ids] * probabilities[suffix_ids]
        probabilities = (discounted + backoff_term) / total[group_ids]
        ngram_weights = chain_hash(contexts[group_ids], tokens[-1]), np.log1p(
            discounted / backoff_term
        )
        yield len(tokens), ngram_weights, (
            contexts[~is_salted],
            np.log(backoff_mass / total)[~is_salted],
        )


def _iter_orders(ngrams: Records) -> Iterator[tuple]:
    """Yield (models, counts, frequencies, tokens, suffix ids) for each order, highest first.

    Suffix ids index into the next lower order. Below a model's highest order, counts are
    continuation counts: the number of distinct preceding tokens.
    """
    model, counts, *tokens = ngrams
    freqs = counts = counts.view(np.int64)
    while len(tokens) > 1:
        suffix_ids, indices = factorize_keys(hash_ngrams(tokens[1:]))
        yield model, counts, freqs, tokens, suffix_ids
        model, tokens = model[indices], [token[indices] for token in tokens[1:]]
        counts = np.bincount(suffix_ids)
        freqs = np.bincount(suffix_ids, freqs)
    yield model, counts, freqs, tokens, None


def _order_key(model: np.ndarray, order: int) -> np.ndarray:
    return model + np.uint64(order)


def _estimate_unigrams(unigrams: DataFrame, discounts: DataFrame) -> DataFrame:
    unigram_stats = discounts.where("order = 1").selectExpr(
        "model", "discounts", "total AS mass", "freed / (n + 1) AS lower"
    )
    discounted = "(total - discounts[int(least(total, 3)) - 1])"
    return skew_join(unigrams, unigram_stats, "model").selectExpr(
        "key",
        f"log1p({discounted} / lower)",
        "uses",
        f"({discounted} + lower) / mass",
        "0D",
        "0D",
    )


def _estimate_backoff_weights(contexts: DataFrame, discounts: DataFrame) -> DataFrame:
    joined = skew_join(
        contexts, discounts.select("model", "order", "discounts"), ["model", "order"]
    )
    return joined.withColumn("freed", _discounted_mass()).selectExpr(
        "key", "ln(freed / total)", "uses", "double(total)", "freed", "0D"
    )


def _discounted_mass() -> Column:
    return expr("discounts[0] * n1 + discounts[1] * n2 + discounts[2] * (n - n1 - n2)")


def _estimate_discounts() -> Column:
    """Estimate the three discounts from the counts of counts `n1` to `n4`."""
    count_of_counts = {count: col(f"n{count}") for count in range(1, 5)}
    scale = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    estimates = array(
        *(
            n - (n + 1) * scale * try_divide(count_of_counts[n + 1], count_of_counts[n])
            for n in (1, 2, 3)
        )
    )
    is_valid = forall(estimates, lambda discount: discount > 0) & (
        count_of_counts[4] > 0
    )
    return when(is_valid, estimates).otherwise(lit(list(FALLBACK_DISCOUNTS)))
