"""Text scoring with a probabilistic suffix tree trained on the full corpus in Spark.

The root holds the complete vocabulary. Longer contexts are built level by level from all n-grams
that occur at least ``min_count`` times. Both are kept as DataFrames. Only their head is sent to the
executors: the words and n-grams that account for at least ``head_share`` of all tokens, so at most
1 / ``head_share`` entries per level. The remaining words and n-grams are looked up with joins.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    zeroifnull,
)

from duewatch.llm.batches import concat_ranges, runs, slice_batches, values
from duewatch.llm.frames import select_text_bytes, stage, text_bytes
from duewatch.llm.gram_lookup import sum_gains
from duewatch.llm.suffix_tree import (
    KeyFilter,
    compute_ngram_gains,
    ngram_keys,
    build_next_level,
    prune_contexts,
    build_root_level,
    iter_ngram_keys,
    word_keys,
)

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = b""

# Additive smoothing for every word count, including the single entry for unknown words.
ROOT_SMOOTHING = 0.1

MAX_COUNTED_WORDS = 600_000

# N-gram counts are aggregated in buckets by key. Each bucket covers about this many tokens.
TOKENS_PER_BUCKET = 500_000

# Bytes of text scored per batch. Its tokens and n-grams need about 40 times as much memory.
SCORING_BATCH_BYTES = 2**20

# Rare n-grams can take more space than the texts. Join them in this many chunks so that only one
# chunk is on disk at a time.
JOINED_PARTS = 3

_SCORED_SCHEMA = (
    "doc_id bigint, n_tokens bigint, frequent_score double, context_gain double, "
    "rare_words array<binary>, rare_grams array<bigint>"
)
_PACKED_NGRAM_SCHEMA = "bucket bigint, contexts binary, suffixes binary, counts binary"
_NGRAM_COUNT_SCHEMA = "context bigint, suffix bigint, count bigint, key bigint"


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Size limits and pruning settings for the suffix tree.

    A context has at most ``depth`` words, and an n-gram must occur at least ``min_count`` times.
    ``penalty`` times the log of the token count is the divergence required per estimated parameter
    to retain a context; 0.5 gives the Bayesian information criterion. ``head_share`` only controls
    which lookups run in memory and which use a join. It does not affect scores.
    """

    depth: int = 3
    head_share: float = 1e-6
    min_count: int = 5
    penalty: float = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: root ``vocabulary`` (``word``, ``count``), ``contexts`` and their ``gains``.

    Frequent words and n-grams, with at least ``head_count`` occurrences, are also held in memory.
    """

    vocabulary: DataFrame
    n_tokens: int
    root_mass: float
    frequent_words: list[bytes]
    frequent_probabilities: np.ndarray
    contexts: DataFrame
    gains: DataFrame
    head_count: int
    depth: int

    @classmethod
    def fit(
        cls, docs: DataFrame, config: SuffixTreeConfig = SuffixTreeConfig()
    ) -> "LanguageModel":
        """Fit the model on the full ``text`` of every row, including duplicate rows.

        Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. A null
        or empty text yields only the end token. If the input has no rows, every token is unknown
        and has probability 1.
        """
        texts = docs.select(text_bytes())
        partial_counts = texts.mapInArrow(_count_words, "word binary, count bigint")
        vocabulary = stage(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        n_tokens, n_words = vocabulary.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()
        root_mass = n_tokens + ROOT_SMOOTHING * (n_words + 1)
        meets_min_count = col("count") >= config.min_count

        probability = (col("count") + ROOT_SMOOTHING) / root_mass
        levels = [build_root_level(vocabulary.where(meets_min_count), probability)]
        n_buckets = n_tokens // TOKENS_PER_BUCKET + 1
        for depth in range(1, config.depth + 1):
            count_next_level = partial(
                _count_ngrams, depth, KeyFilter.of(levels[-1]), n_buckets
            )
            buckets = texts.mapInArrow(count_next_level, _PACKED_NGRAM_SCHEMA).groupBy(
                "bucket"
            )
            ngram_counts = stage(
                buckets.applyInArrow(
                    lambda b: _merge_ngram_counts(config.min_count, b),
                    _NGRAM_COUNT_SCHEMA,
                )
            )
            levels.append(stage(build_next_level(levels[-1], ngram_counts)))
        ngrams = reduce(DataFrame.unionByName, levels)
        contexts = stage(prune_contexts(ngrams, config.penalty * log(max(n_tokens, 1))))
        gains = stage(compute_ngram_gains(ngrams, contexts))

        head_count = max(config.min_count, ceil(config.head_share * n_tokens))
        head = vocabulary.where(col("count") >= head_count)
        head = head.select("word", probability.alias("probability")).toArrow()
        words = values(head["word"])
        probabilities = head["probability"].to_numpy()
        tree_fields = (contexts, gains, head_count, config.depth)
        return cls(vocabulary, n_tokens, root_mass, words, probabilities, *tree_fields)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and log10 probabilities for each row.

        ``base_score`` uses only the root (unigram) model. ``score`` predicts each token from the
        longest suffix of the preceding words that is retained in the tree. Each row is scored
        independently on its full text, including duplicates and rows with a null id. A null or
        empty text yields only the end token.
        """
        is_frequent = col("count") >= self.head_count
        head, tail = (
            self.gains.where(cond).drop("count") for cond in (is_frequent, ~is_frequent)
        )
        root_args = (self.frequent_words, self.frequent_probabilities)
        score_batches = partial(
            _score, *root_args, head.toArrow(), KeyFilter.of(tail), self.depth
        )
        scored = select_text_bytes(docs).mapInArrow(score_batches, _SCORED_SCHEMA)
        scored = stage(scored.withColumn("row", monotonically_increasing_id()))

        probability = (zeroifnull("count") + ROOT_SMOOTHING) / self.root_mass
        # Stage the joins one at a time so each one's shuffle files are removed before the next.
        rare_word_scores = stage(
            scored.select("row", explode("rare_words").alias("word"))
            .join(self.vocabulary, "word", "left")
            .groupBy("row")
            .agg(
                F.sum(log10(probability)).alias("rare_score"),
                count_if(col("count").isNull()).alias("n_unknown"),
            )
        )

        def sum_chunk_gains(chunk_id: int) -> DataFrame:
            chunk = scored.where(pmod(F.hash("row"), lit(JOINED_PARTS)) == chunk_id)
            chunk_gains = sum_gains(
                chunk.select("row", col("rare_grams").alias("keys")), tail
            )
            return stage(chunk_gains.withColumnRenamed("gain", "rare_gain"))

        rare_gains = reduce(DataFrame.union, map(sum_chunk_gains, range(JOINED_PARTS)))
        joined = scored.join(rare_word_scores, "row", "left").join(
            rare_gains, "row", "left"
        )
        base_score = col("frequent_score") + zeroifnull("rare_score")
        return joined.select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - zeroifnull("n_unknown")).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + col("context_gain") + zeroifnull("rare_gain")).alias("score"),
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each token's index into them, and the token count per text."""
    trimmed = pc.ascii_trim_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    # A trailing space makes the split emit the end token; an empty text already equals that token.
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(trimmed, END_TOKEN.decode(), " ")
    )
    tokens = pc.ascii_split_whitespace(terminated)
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        tokens.value_lengths().to_numpy(),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
        by_word = pa.concat_tables(partial_counts).group_by("word", use_threads=False)
        totals = by_word.aggregate([("count", "sum")])
        return pa.table(
            {"word": totals["word"], "count": totals["count_sum"]}
        ).to_batches()

    buffer = []
    for batch in slice_batches(batches, "text"):
        words, token_ids, _ = _tokenize(batch["text"])
        buffer.append(pa.table({"word": words, "count": np.bincount(token_ids)}))
        if sum(map(len, buffer)) > MAX_COUNTED_WORDS:
            yield from merge_counts(buffer)
            buffer.clear()
    if buffer:
        yield from merge_counts(buffer)


def _token_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each token's 1-based position within its text.

    Each text is preceded by the previous text's end token, wrapping around for the first text.
    N-grams never extend past that token, so the position is also the maximum context length.
    """
    return concat_ranges(lengths) + 1


def _count_ngrams(
    depth: int, shorter: KeyFilter, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the next level's candidate n-grams, whose context and suffix both pass ``shorter``.

    This pruning is safe because an n-gram cannot occur more often than its context or suffix. Most
    candidates occur once, so they are packed by bucket: shuffling one row per n-gram would cost
    more than the counting itself.
    """
    for batch in slice_batches(batches, "text"):
        words, token_ids, lengths = _tokenize(batch["text"])
        *_, suffixes = iter_ngram_keys(word_keys(values(words))[token_ids], depth)
        contexts = np.roll(suffixes, 1)
        may_exist = np.zeros(len(token_ids), bool)
        may_exist[shorter.screen(suffixes, np.arange(len(token_ids)))] = True
        idx = np.flatnonzero(
            may_exist & np.roll(may_exist, 1) & (_token_positions(lengths) >= depth)
        )
        keys, occurrence_idx, counts = _aggregate_ngrams(contexts[idx], suffixes[idx])
        buckets = (keys.view(np.uint64) % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        idx, buckets = idx[occurrence_idx[order]], buckets[order]
        if spans := list(runs(buckets)):
            columns = (contexts[idx], suffixes[idx], counts[order].astype(np.int32))
            packed = (
                [column[start:end].tobytes() for start, end in spans]
                for column in columns
            )
            yield pa.record_batch(
                [[int(buckets[start]) for start, _ in spans], *packed],
                ["bucket", "contexts", "suffixes", "counts"],
            )


def _merge_ngram_counts(min_count: int, bucket: pa.Table) -> pa.Table:
    """Return the bucket's n-grams that occur at least ``min_count`` times across the corpus."""

    def unpack(column: str, dtype: type = np.int64) -> np.ndarray:
        return np.frombuffer(b"".join(values(bucket[column])), dtype)

    contexts = unpack("contexts")
    suffixes = unpack("suffixes")
    keys, occurrence_idx, counts = _aggregate_ngrams(
        contexts, suffixes, unpack("counts", np.int32)
    )
    mask = counts >= min_count
    idx = occurrence_idx[mask]
    return pa.table(
        {
            "context": contexts[idx],
            "suffix": suffixes[idx],
            "count": counts[mask],
            "key": keys[mask],
        }
    )


def _aggregate_ngrams(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct n-gram's key, the index of one occurrence, and its total count."""
    codes, keys = pd.factorize(ngram_keys(contexts, suffixes))
    occurrence_idx = np.empty(len(keys), np.intp)
    occurrence_idx[codes] = np.arange(len(codes))
    return keys, occurrence_idx, np.bincount(codes, counts).astype(np.int64)


def _group_by_text(
    items: pa.Array | np.ndarray, token_idx: np.ndarray, text_starts: np.ndarray
) -> pa.ListArray:
    """Group the items into one list per text. Their token indices must be in ascending order."""
    offsets = np.append(np.searchsorted(token_idx, text_starts), len(token_idx))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


def _score(
    frequent_words: Sequence[bytes],
    probabilities: np.ndarray,
    head: pa.Table,
    tail: KeyFilter,
    depth: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    word_to_id = {word: vocab_id for vocab_id, word in enumerate(frequent_words)}
    root_scores = np.append(np.log10(probabilities), 0.0)
    head_keys = pd.Index(head["key"].to_numpy())
    head_gains = np.append(head["gain"], 0.0)
    for batch in slice_batches(batches, "text", SCORING_BATCH_BYTES):
        words, token_ids, lengths = _tokenize(batch["text"])
        word_list = values(words)
        text_starts = np.cumsum(lengths) - lengths
        positions = _token_positions(lengths)
        vocab_ids = np.fromiter(
            map(word_to_id.get, word_list, repeat(-1)), np.intp, len(word_list)
        )[token_ids]
        ngrams = np.stack(
            list(iter_ngram_keys(word_keys(word_list)[token_ids], depth + 1))
        )
        gains = np.zeros(len(vocab_ids))
        is_rare = np.zeros((len(vocab_ids), depth + 1), bool)
        may_have_gain = np.ones(len(vocab_ids), bool)
        for context_length, keys in enumerate(ngrams):
            # An n-gram has a gain only if its context or suffix is retained and so also has a gain.
            idx = np.flatnonzero(
                (may_have_gain | np.roll(may_have_gain, 1))
                & (positions >= context_length)
            )
            head_idx = head_keys.get_indexer(keys[idx])
            tail_hits = tail.screen(keys, idx[head_idx < 0])
            gains[idx] += head_gains[head_idx]
            may_have_gain = np.zeros(len(vocab_ids), bool)
            is_rare[tail_hits, context_length] = may_have_gain[tail_hits] = (
                may_have_gain[idx[head_idx >= 0]]
            ) = True
        word_idx, (ngram_idx, context_lengths) = np.flatnonzero(
            vocab_ids < 0
        ), np.nonzero(is_rare)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths.astype(np.int64),
                "frequent_score": np.add.reduceat(root_scores[vocab_ids], text_starts),
                "context_gain": np.add.reduceat(gains, text_starts),
                "rare_words": _group_by_text(
                    words.take(token_ids[word_idx]), word_idx, text_starts
                ),
                "rare_grams": _group_by_text(
                    ngrams[context_lengths, ngram_idx], ngram_idx, text_starts
                ),
            }
        )
