"""Per-language Kneser-Ney models, stored as a sharded table that n-grams are routed to for scoring.

No task holds more than one shard of the model. Weights that belong to no single shard, such as
unigram weights, are partitioned by key; a bounded number of the most frequent are broadcast
instead. Neither the sharding nor the choice of broadcast keys affects the scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from uptally.llm import kneser_ney
from uptally.llm.bundles import (
    BUNDLES_SCHEMA,
    Records,
    bundle_records,
    bundle_parts,
    iter_bundles_by_kind,
    concat_records,
    map_bundles,
    map_shards,
    rebatch_records,
)
from uptally.llm.gram_shards import (
    Sharding,
    factorize_keys,
    factorize_runs,
    hash_ngrams,
    get_pivots,
    iter_slices,
)
from uptally.llm.key_table import HashTable
from uptally.llm.ngrams import NgramTokenizer
from uptally.llm.tasks import (
    Columns,
    map_chunks,
    map_cogroups,
    map_partitions,
    use_small_batches,
)
from uptally.llm.words import TokenizedTexts, chain_hash, splitmix64_mix
from uptally.operators.joins import flag_matches
from uptally.sources.workspace import (
    materialize,
    materialize_in_buckets,
    release,
    staged,
)

MAX_HOT_KEYS = 1 << 19
CODED_TOKENS = 1 << 20
# Target number of training tokens per shard.
SHARD_TOKENS = 1 << 20
# Target number of n-grams per slice, the unit in which a shard's counts are stored and smoothed.
SLICE_GRAMS = 1 << 16
# Number of chunks bundled at once, for text and for narrow rows respectively.
TEXT_CHUNKS, ROW_CHUNKS = 3, 256
# Input larger than `LOT_BYTES` is scored in sequential batches, so only one batch's n-grams are on
# disk at a time. Each batch rereads the model, so beyond `MOST_LOTS` the batches grow instead.
LOT_BYTES, MOST_LOTS = 96 << 20, 4
# Approximate limit on the text whose n-grams go to one task. Above it, shards are replicated.
TASK_TEXT_BYTES = 32 << 20
# Document scores are aggregated with one task for every this many shards.
SHARDS_PER_SUM = 8

# Bundle kinds, in the order a shard consumes them: model data first, then scoring requests.
_SHARED, _COUNTS, _BAND_COUNTS, _WEIGHTS, _TEXT_GRAMS, _TEXT_KEYS, _TEXT_TOTALS = range(
    7
)


@dataclass(frozen=True)
class LanguageModel:
    """A model stored in `bundles` and encoded by `sharding`; `hot` copies its most used weights."""

    bundles: DataFrame
    hot: DataFrame
    languages: DataFrame
    sharding: Sharding
    reading: NgramTokenizer = NgramTokenizer()

    @classmethod
    def fit(
        cls, training_docs: DataFrame, reading: NgramTokenizer = NgramTokenizer()
    ) -> LanguageModel:
        """Fit a model per `lang` on all n-grams in `text`. Null counts as a separate language."""
        texts = _select_texts(training_docs)
        with use_small_batches(texts.sparkSession):
            sharding = _plan_sharding(texts, reading)
            bundles, hot_weights = _estimate_model(texts, reading, sharding)
        return cls(
            bundles, hot_weights, texts.select("lang").distinct(), sharding, reading
        )

    def perplexities(
        self, docs: DataFrame, max_hot_keys: int = MAX_HOT_KEYS
    ) -> DataFrame:
        """Return `doc_id`, `lang` (empty if null), `n_words` and `perplexity` for each document.

        Perplexity is normalized by the number of words and end tokens, and is null for languages
        not in the model. Rows with a null id are dropped, and rows that share an id are scored
        together as one document.
        """
        hot_weights = (
            _select_hot_keys(self.hot, max_hot_keys).select("key", "weight").toArrow()
        )
        hot_weights = HashTable(
            hot_weights["key"].to_numpy().view(np.uint64),
            hot_weights["weight"].to_numpy(),
        )
        broadcast = docs.sparkSession.sparkContext.broadcast(
            (self.sharding, hot_weights)
        )
        with use_small_batches(docs.sparkSession):
            batches, batch_bytes = _split_into_batches(
                _select_texts(docs).filter("doc_id IS NOT NULL")
            )
            num_replicas = math.ceil(
                batch_bytes / (self.sharding.shards * TASK_TEXT_BYTES)
            )
            scores = [
                materialize(self._totals(texts, broadcast, num_replicas), "totals")
                for texts in batches
            ]
        totals = reduce(DataFrame.union, scores)
        languages = (
            _select_texts(docs).groupBy("doc_id").agg(F.min("lang").alias("lang"))
        )
        scored = flag_matches(
            totals.join(languages, "doc_id"), self.languages, "modelled"
        )
        perplexity = expr("if(modelled, exp(-log / (n_words + ends)), NULL)")
        return scored.select(
            "doc_id", "lang", "n_words", perplexity.alias("perplexity")
        )

    def _totals(
        self, texts: DataFrame, sent: Broadcast, num_replicas: int
    ) -> DataFrame:
        """Return the log-probability (`log`), word count and end-token count per `doc_id`."""
        tokenizer = self.reading
        num_reducers = math.ceil(self.sharding.shards * num_replicas / SHARDS_PER_SUM)
        # Tokens arrive already encoded, so a shard loads neither the vocabulary nor hot weights.
        shard_layout = replace(self.sharding, frequent=np.empty(0, np.uint64))

        def build_requests(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for chunk_group in batched(chunks, TEXT_CHUNKS):
                chunk_requests = [
                    _build_score_requests(chunk, tokenizer, *sent.value)
                    for chunk in chunk_group
                ]
                for kind in (_TEXT_GRAMS, _TEXT_KEYS, _TEXT_TOTALS):
                    yield bundle_parts(
                        kind, (by_kind.pop(kind) for by_kind in chunk_requests)
                    )

        def score_requests(shard: pa.Table, requests: pa.Table) -> Columns:
            totals = _sum_by_document(
                _score_shard(iter_bundles_by_kind(shard, requests), shard_layout)
            )
            return bundle_records(
                _TEXT_TOTALS, splitmix64_mix(totals[0]) % num_reducers, totals
            )

        def sum_scores(
            _: int, bundles: Iterator[tuple[int, Records]]
        ) -> Iterator[Columns]:
            for part in rebatch_records(records for _, records in bundles):
                ids, *totals = _sum_by_document([part])
                yield ids.view(np.int64), *totals

        model, requests = self.bundles, map_partitions(
            texts, build_requests, BUNDLES_SCHEMA
        )
        if num_replicas > 1:
            first_replica = col("shard") * num_replicas
            model = model.withColumn(
                "shard",
                explode(sequence(first_replica, first_replica + num_replicas - 1)),
            )
            requests = requests.withColumn(
                "shard", first_replica + pmod(F.hash("data"), lit(num_replicas))
            )
        shard_scores = map_cogroups(
            model, requests, "shard", score_requests, BUNDLES_SCHEMA
        )
        partial_sums = map_shards(
            shard_scores,
            num_reducers,
            sum_scores,
            "doc_id long, log double, n_words long, ends long",
        )
        return partial_sums.groupBy("doc_id").agg(
            *(F.sum(name).alias(name) for name in partial_sums.columns[1:])
        )


def _select_texts(docs: DataFrame) -> DataFrame:
    lang = coalesce(col("lang").cast("string"), lit("")).alias("lang")
    return docs.select(col("doc_id").cast("long"), lang, col("text").cast("string"))


def _split_into_batches(texts: DataFrame) -> tuple[list[DataFrame], float]:
    """Split texts by `doc_id` hash into roughly equal batches; return them and their mean bytes."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_batches = min(math.ceil(total_bytes / LOT_BYTES), MOST_LOTS)
    batch_id = pmod(xxhash64("doc_id"), lit(num_batches))
    return [
        texts.filter(batch_id == i) for i in range(num_batches)
    ], total_bytes / num_batches


def _plan_sharding(texts: DataFrame, reading: NgramTokenizer) -> Sharding:
    def count_pivots(chunk: pa.RecordBatch) -> Columns:
        *_, highest_order, banded = reading.events(
            TokenizedTexts.split(chunk["text"]), chunk["lang"]
        )
        pivots = np.concatenate([get_pivots(highest_order.tokens), *banded.tokens])
        group_ids, indices = factorize_keys(pivots)
        return pivots[indices].view(np.int64), np.bincount(group_ids)

    tokens = map_chunks(texts, count_pivots, "key long, uses long").groupBy("key")
    with staged(tokens.agg(F.sum("uses").alias("uses")), "vocabulary") as vocabulary:
        total = vocabulary.agg(F.sum("uses")).first()[0] or 1
        frequent = _select_hot_keys(vocabulary, CODED_TOKENS).toArrow()
    frequent = frequent.sort_by([("uses", "descending"), ("key", "ascending")])
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(total / SHARD_TOKENS), parallelism)
    # Salt each skewed pivot over enough shards that it fills at most half of any one.
    salt_counts = np.ceil(
        frequent["uses"].to_numpy() * (2 * num_shards / total)
    ).astype(np.uint64)
    return Sharding(
        num_shards,
        frequent["key"].to_numpy().view(np.uint64),
        salt_counts[salt_counts > 1],
    )


def _estimate_model(
    texts: DataFrame, reading: NgramTokenizer, sharding: Sharding
) -> tuple[DataFrame, DataFrame]:
    """Estimate a model from the texts and return its materialized bundles and hot weights."""
    broadcast = texts.sparkSession.sparkContext.broadcast(sharding)
    counts = materialize(_counts(texts, reading, broadcast), "grams")

    def aggregate_shard(
        shard: int, bundles: Iterator[tuple[int, Records]]
    ) -> Iterator[Columns]:
        return kneser_ney.compute_partial_counts(
            shard, (ngrams for _, ngrams in bundles), broadcast.value
        )

    with staged(
        map_bundles(counts, aggregate_shard, kneser_ney.PARTIAL_COUNTS_SCHEMA), "shares"
    ) as partial_counts:
        shared_params = kneser_ney.estimate_shared_params(partial_counts)
        weights = shared_params.filter("weight IS NOT NULL").select(
            "key", "weight", "uses"
        )
        params_by_shard = partial_counts.select("shard", "key").join(
            shared_params, "key"
        )
        partitioned_weights = weights.select(
            pmod("key", lit(sharding.shards)), "key", "weight"
        )
        param_bundles = _bundle_rows(
            _SHARED, params_by_shard.select("shard", "key", "a", "b", "c")
        ).union(_bundle_rows(_WEIGHTS, partitioned_weights))
        estimates = materialize(param_bundles.hint("rebalance", "shard"), "estimates")
    hot_weights = materialize(_select_hot_keys(weights, MAX_HOT_KEYS), "hot-weights")
    release(shared_params)
    model = counts.filter(col("kind") == _COUNTS).union(estimates)
    bundles = materialize_in_buckets(model, "model", "shard", sharding.shards)
    release(counts, estimates)
    return bundles, hot_weights


def _counts(texts: DataFrame, reading: NgramTokenizer, sent: Broadcast) -> DataFrame:
    """Count each distinct n-gram and banded word per shard, producing one bundle per slice."""

    def count_chunk(chunk: pa.RecordBatch) -> list[Records]:
        *_, highest_order, banded = reading.events(
            TokenizedTexts.split(chunk["text"]), chunk["lang"], sent.value.code
        )
        counts_by_kind = (
            _sum_ngram_counts(
                [events.model, np.ones(len(events.model), np.int64), *events.tokens]
            )
            for events in (highest_order, banded)
        )
        return [[sent.value.shard_of(ngrams[2:]), *ngrams] for ngrams in counts_by_kind]

    def bundle_counts(chunks: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for kind, *parts in zip(
            (_COUNTS, _BAND_COUNTS), *map(count_chunk, chunks), strict=True
        ):
            yield bundle_parts(kind, parts)

    def count_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return chain.from_iterable(map(bundle_counts, batched(chunks, TEXT_CHUNKS)))

    def merge_counts(
        shard: int, bundles: Iterator[tuple[int, Records]]
    ) -> Iterator[Columns]:
        for kind, group in groupby(bundles, itemgetter(0)):
            ngrams = _sum_ngram_counts(concat_records(records for _, records in group))
            for rows in iter_slices(ngrams[2:], SLICE_GRAMS):
                yield bundle_records(
                    kind, np.full(len(rows), shard), (column[rows] for column in ngrams)
                )

    return map_shards(
        map_partitions(texts, count_partition, BUNDLES_SCHEMA),
        sent.value.shards,
        merge_counts,
        BUNDLES_SCHEMA,
    )


def _sum_ngram_counts(ngrams: Records) -> Records:
    model, counts, *tokens = ngrams
    group_ids, indices = factorize_keys(hash_ngrams(tokens))
    totals = np.bincount(group_ids, counts.view(np.int64)).astype(np.int64)
    return [model[indices], totals, *(token[indices] for token in tokens)]


def _select_hot_keys(keys: DataFrame, row_budget: int) -> DataFrame:
    """Return up to `row_budget` of the most used keys, taking whole log-scale bins of `uses`."""
    frequency_bin = floor(4 * log2("uses"))
    selected_bins = []
    for bin_id, row_count in sorted(
        keys.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        row_budget -= row_count
        if row_budget >= 0:
            selected_bins.append(bin_id)
    return keys.filter(frequency_bin.isin(selected_bins))


def _bundle_rows(kind: int, rows: DataFrame) -> DataFrame:
    """Pack numeric rows into bundles. The first column is the target shard."""

    def bundle_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk_group in batched(chunks, ROW_CHUNKS):
            shards, *records = (
                column.to_numpy() for column in pa.concat_batches(chunk_group).columns
            )
            yield bundle_records(kind, shards, records)

    return map_partitions(rows, bundle_partition, BUNDLES_SCHEMA)


def _build_score_requests(
    chunk: pa.RecordBatch,
    reading: NgramTokenizer,
    sharding: Sharding,
    hot_weights: HashTable,
) -> dict[int, Records]:
    """Return the target shards and records needed to score a chunk, keyed by bundle kind."""
    ids = chunk["doc_id"].to_numpy()
    words = TokenizedTexts.split(chunk["text"])
    *_, highest_order, banded = reading.events(words, chunk["lang"], sharding.code)
    lookups = [
        (events.text, keys)
        for events in (highest_order, banded)
        for keys in (events.model, events.tokens[-1])
    ]
    salted_rows = np.flatnonzero(sharding.is_spread(get_pivots(highest_order.tokens)))
    context = [token[salted_rows] for token in highest_order.tokens[:-1]]
    lookups += [
        (highest_order.text[salted_rows], hash_ngrams(context[start:]))
        for start in range(len(context))
    ]

    hot_scores, key_requests = np.zeros(len(ids)), []
    for text_indices, keys in lookups:
        weights, missing = hot_weights.find(keys)
        hot_scores += np.bincount(text_indices, weights, len(ids))
        keys = keys[missing].view(np.int64)
        key_requests.append([keys % sharding.shards, ids[text_indices[missing]], keys])
    doc_shards = splitmix64_mix(ids.view(np.uint64)) % sharding.shards
    return {
        _TEXT_GRAMS: [
            sharding.shard_of(highest_order.tokens),
            ids[highest_order.text],
            *highest_order.tokens,
        ],
        _TEXT_KEYS: concat_records(key_requests),
        _TEXT_TOTALS: [
            doc_shards,
            ids,
            hot_scores,
            np.diff(words.offsets),
            np.ones(len(ids), np.int64),
        ],
    }


def _score_shard(
    bundles: Iterator[tuple[int, Records]], sharding: Sharding
) -> Iterator[Records]:
    """Yield document ids with a shard's partial log-probabilities, word and end-token counts."""
    shared_params, weights_by_order = [], {}
    partitioned_weights = HashTable(np.empty(0, np.uint64), np.empty(0))

    def lookup_weights(kind: int, columns: Records) -> np.ndarray:
        if kind == _TEXT_KEYS:
            return partitioned_weights.find(columns[0])[0]
        log_probs = np.zeros(len(columns[0]))
        matched = np.arange(len(columns[0]))
        for order, (ngram_weights, backoffs) in weights_by_order.items():
            contexts = hash_ngrams(columns[-order:-1])
            log_probs += backoffs.find(contexts)[0]
            # An n-gram can only be in the model if its lower-order suffix is.
            weights, missing = ngram_weights.find(
                chain_hash(contexts[matched], columns[-1][matched])
            )
            log_probs[matched] += weights
            matched = matched.compress(~missing)
        return log_probs

    for kind, group in groupby(bundles, itemgetter(0)):
        parts = (records for _, records in group)
        if kind == _SHARED:
            shared_params = concat_records(parts)
            # Deduplicate keys, which repeat if several tasks read the shard's slices.
            indices = factorize_keys(shared_params[0])[1]
            shared_params = [column[indices] for column in shared_params]
        elif kind == _COUNTS:
            weights_by_order = kneser_ney.compute_shard_weights(
                parts, shared_params, sharding
            )
        elif kind == _WEIGHTS:
            keys, weights = concat_records(parts)
            partitioned_weights = HashTable(keys, weights.view(np.float64))
        elif kind == _TEXT_TOTALS:
            yield from parts
        else:
            for ids, *columns in rebatch_records(parts):
                group_ids, indices = factorize_runs([ids])
                zeros = np.zeros(len(indices), np.uint64)
                log_probs = np.bincount(group_ids, lookup_weights(kind, columns))
                yield ids[indices], log_probs.view(np.uint64), zeros, zeros


def _sum_by_document(parts: Iterable[Records]) -> Records:
    """Sum the partial results from `_score_shard` by document id."""
    ids, log_probs, *counts = concat_records([[np.empty(0, np.uint64)] * 4, *parts])
    group_ids, indices = factorize_keys(ids)
    counts = (
        np.bincount(group_ids, count.view(np.int64)).astype(np.int64)
        for count in counts
    )
    return [ids[indices], np.bincount(group_ids, log_probs.view(np.float64)), *counts]
