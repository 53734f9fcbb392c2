"""A hashed, word-level maximum-entropy language model, trained and applied on Spark.

The model uses a hierarchical, class-based softmax (Goodman, 2001): each word is a short path of 16-way choices, and
frequent words have the shortest paths. The score of a choice is its log relative frequency in the training text plus
one weight per n-gram or skip-gram feature of the history. All weights are hashed into one table (Mikolov et al., 2011).

A model too large for one task is sharded by subtree. The top-level model predicts either a common word or a group,
and all other words are hash-partitioned across the groups. Each group is a subtree with its own vocabulary and weight
table, and the occurrences of its words are shuffled to it with their histories. A second shuffle aggregates the scored
occurrences by text, so shuffle volume scales with the number of words regardless of the number of groups.
If the scored texts include the training texts, a single shuffle to the groups serves both training and scoring.
"""

import dataclasses
import functools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    log10,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tallyweir.llm.batches import (
    iter_slices,
    limit_arrow_batch_size,
    text_or_empty,
    apply_arrow_kernel,
)
from tallyweir.llm.tables import COUNT, sum_over_texts
from tallyweir.llm.term_sums import (
    RARE_TERMS,
    FrequentTerms,
    add_rare_terms,
    count_terms,
    collect_frequent_terms,
)
from tallyweir.llm.terms import (
    GOLDEN_GAMMA,
    Terms,
    split_lowercase_words,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from tallyweir.operators.skew import lookup_join
from tallyweir.storage.scratch import materialize

# Each feature lists the distances back to its context words. The defaults are bigram, trigram and skip-bigram.
FEATURES = ((1,), (1, 2), (2,))

_BRANCHING_FACTOR = 16
_CHOICE_ONES = np.ones(_BRANCHING_FACTOR, np.float32)
_BATCH_TOKENS = 4096
_MIN_WEIGHT_BITS = 21
# A model that exceeds either limit is sharded, and only the common words stay in the top-level model.
_UNDIVIDED_WEIGHT_BITS = 22
_UNDIVIDED_WORDS = 1 << 19
_COMMON_WORDS = 1 << 12
_UPDATE_CHUNK_ROWS = 1 << 15
# Number of hash buckets for aggregating scored occurrences. Each bucket holds four running sums per text.
_TEXT_BUCKETS = 1 << 10
# Damping added to each weight's curvature to shrink the steps of rare features, and the maximum step per weight.
_DAMPING, _MAX_STEP = 10.0, 1.5

Features = tuple[tuple[int, ...], ...]
# Maps a distance to the hash of the word that many positions before each token.
TokenHistory = dict[int, np.ndarray]


@dataclasses.dataclass(frozen=True)
class WordClasses:
    """The hierarchical softmax tree. Leaves (tokens) are numbered first, then inner nodes (classes), root last."""

    parent: np.ndarray
    choice: np.ndarray
    shares: np.ndarray

    @classmethod
    def by_frequency(cls, counts: np.ndarray) -> "WordClasses":
        """Build a 16-ary Huffman tree by repeatedly merging the least frequent nodes into a class."""
        num_classes = -(-(len(counts) - 1) // (_BRANCHING_FACTOR - 1))
        parent, choice = np.zeros((2, len(counts) + num_classes), np.int32)
        shares = np.zeros((num_classes, _BRANCHING_FACTOR), np.float32)
        nodes, weights, num_built = np.arange(len(counts)), counts, 0
        while num_built < num_classes:
            order = np.argsort(weights, kind="stable")
            nodes, weights = nodes[order], weights[order]
            arity = (len(nodes) - 2) % (_BRANCHING_FACTOR - 1) + 2
            # Nodes that weigh no more than the next class are merged before it, so they can be merged in one pass.
            num_merges = (
                np.searchsorted(weights, weights[:arity].sum(), "right") // arity
                if arity == _BRANCHING_FACTOR
                else 1
            )
            children, child_weights = (
                array[: num_merges * arity].reshape(num_merges, arity)
                for array in (nodes, weights)
            )
            class_ids = num_built + np.arange(num_merges)
            totals = child_weights.sum(1)
            parent[children], choice[children] = class_ids[:, None], np.arange(arity)
            shares[class_ids, :arity] = child_weights / totals[:, None]
            nodes = np.append(nodes[num_merges * arity :], len(counts) + class_ids)
            weights, num_built = (
                np.append(weights[num_merges * arity :], totals),
                num_built + num_merges,
            )
        return cls(parent, choice, shares)


class HashedVocabulary(FrequentTerms):
    """A vocabulary shipped to tasks as sorted 64-bit hashes, so each word takes eight bytes regardless of length.

    Any ``groups`` are indexed after the words, and each out-of-vocabulary word maps to the index of its group.
    """

    def __init__(self, hashes: np.ndarray, groups: int = 0):
        self.hashes, self.groups = hashes, groups

    def __len__(self) -> int:
        return len(self.hashes) + self.groups

    def places(self, terms: Terms) -> np.ndarray:
        return self.places_and_hashes(terms)[0]

    def places_and_hashes(self, terms: Terms) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary index and the hash of each term."""
        hashes = _hash_words(terms.distinct)
        return self.find(hashes)[terms.codes], hashes[terms.codes]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the vocabulary index of each word hash."""
        word_ids = np.searchsorted(self.hashes, hashes).astype(np.int32)
        is_oov = (
            self.hashes.take(word_ids, mode="clip") != hashes
            if len(self.hashes)
            else slice(None)
        )
        word_ids[is_oov] = len(self.hashes) + hashes[is_oov] % max(self.groups, 1)
        return word_ids


@dataclasses.dataclass(frozen=True)
class MaxEntModel:
    """A model, or one shard of a model, that is small enough for a single task.

    Token ids cover the vocabulary ``words``, then an out-of-vocabulary token, then an end-of-text token. Weights
    are stored exponentiated in ``factors``, so the softmax needs only products.
    """

    words: FrequentTerms
    classes: WordClasses
    features: Features
    factors: np.ndarray

    def __getstate__(self) -> dict:
        """Compress the factors for serialization, since every executor keeps a copy on disk."""
        return vars(self) | {
            "factors": (
                pa.compress(self.factors.ravel(), "zstd", asbytes=True),
                self.factors.nbytes,
            )
        }

    def __setstate__(self, state: dict) -> None:
        factors = np.frombuffer(pa.decompress(*state["factors"], "zstd"), np.float32)
        vars(self).update(state, factors=factors.reshape(-1, _BRANCHING_FACTOR))

    def log_probabilities(
        self,
        word_ids: np.ndarray,
        offsets: np.ndarray,
        hashes: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the natural log probability of each text, including its end-of-text token.

        History words are identified by ``hashes`` if given, otherwise by ``word_ids``. Trained models need ``hashes``.
        """
        tokens, hashes, offsets = self._with_ends(
            word_ids, word_ids if hashes is None else hashes, offsets
        )
        history = _build_token_history(
            hashes, offsets, self.features, start=len(self.words) + 2
        )
        return segment_sums(np.log(self.probabilities(tokens, history)), offsets)

    def probabilities(self, tokens: np.ndarray, history: TokenHistory) -> np.ndarray:
        """Return the probability of each token given its history."""
        probs = np.ones(len(tokens))
        for indices, _, observed, odds in self._choices(tokens, history):
            probs[indices] *= odds.take(
                np.arange(0, odds.size, _BRANCHING_FACTOR) + observed
            ) / (odds @ _CHOICE_ONES)
        return probs

    def count_features(self, texts: pa.Array, counts: np.ndarray) -> None:
        """Accumulate the observed and expected counts of the 16 features in each weight row into ``counts``.

        Their difference is the gradient of the log likelihood. Each expectation is estimated from one sample of the
        model, which is unbiased and touches one weight instead of 16. Sampling is seeded by a hash of the text and
        the token position.
        """
        words = split_lowercase_words(texts)
        tokens, hashes, offsets = self._with_ends(
            *self.words.places_and_hashes(words), words.offsets
        )
        text_ids = offsets_to_segment_ids(offsets)
        seeds = mix64(
            ((np.arange(len(tokens)) - offsets[text_ids]) << 32 | tokens).astype(
                np.uint64
            )
            + GOLDEN_GAMMA
        )
        seeds = mix64(seeds + np.add.reduceat(seeds, offsets[:-1])[text_ids])
        self.count_choices(
            tokens,
            _build_token_history(
                hashes, offsets, self.features, start=len(self.words) + 2
            ),
            seeds,
            counts,
        )

    def count_choices(
        self,
        tokens: np.ndarray,
        history: TokenHistory,
        seeds: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Like ``count_features``, but for individual tokens, each with its own history and sampling seed."""
        cumsum_matrix = np.tri(_BRANCHING_FACTOR, dtype=np.float32)
        for indices, rows, observed, odds in self._choices(tokens, history):
            uniform = (
                seeds.take(indices) * (2 * rows[0] + 1).view(np.uint64) >> 40
            ).astype(np.float32) / (1 << 24)
            cumulative_odds = cumsum_matrix @ odds.T
            sampled = (
                (cumulative_odds[:-1] < cumulative_odds[-1] * uniform)
                .view(np.uint8)
                .sum(0, dtype=np.uint8)
            )
            for outcome in (observed, sampled + _BRANCHING_FACTOR):
                np.add.at(
                    counts, (rows * (2 * _BRANCHING_FACTOR) + outcome).ravel(), COUNT(1)
                )

    def _with_ends(
        self, word_ids: np.ndarray, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        tokens = np.insert(word_ids, offsets[1:], len(self.words) + 1)
        return (
            tokens,
            np.insert(hashes, offsets[1:], 0),
            offsets + np.arange(len(offsets)),
        )

    def _choices(
        self, tokens: np.ndarray, history: TokenHistory
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (token indices, weight rows, outcomes, 16-way odds) along each token's path to the root."""
        num_leaves = len(self.words) + 2
        root = len(self.classes.shares) - 1
        shift = 64 - (len(self.factors) - 1).bit_length()
        for start in range(0, len(tokens), _BATCH_TOKENS):
            indices = np.arange(start, min(start + _BATCH_TOKENS, len(tokens)))
            context_hashes = np.empty((len(self.features), len(indices)), np.uint64)
            for feature_id, distances in enumerate(self.features):
                context_hashes[feature_id] = (feature_id + 1) << 32
                for distance in distances:
                    context_hashes[feature_id] = mix64(
                        context_hashes[feature_id]
                        + history[distance][start : start + len(indices)]
                    )
            nodes = tokens[indices]
            while len(indices):
                parents = self.classes.parent.take(nodes)
                rows = (
                    (context_hashes + parents.astype(np.uint64)) * GOLDEN_GAMMA >> shift
                ).view(np.int64)
                odds = self.classes.shares.take(parents, 0)
                for feature_rows in rows:
                    odds *= self.factors.take(feature_rows, 0)
                yield indices, rows, self.classes.choice.take(nodes), odds
                active = np.flatnonzero(parents != root)
                indices = indices.take(active)
                nodes = parents.take(active) + num_leaves
                context_hashes = context_hashes.take(active, 1)


@dataclasses.dataclass(frozen=True)
class GroupTraining:
    """The training plan for a sharded model's groups, with the number of ``batches`` and word counts (``uses``).

    ``fit`` trains one group on its word occurrences and returns its row. ``rows`` lazily applies it to all groups.
    """

    fit: Callable[[tuple[pa.Scalar], pa.Table], pa.Table]
    rows: DataFrame
    batches: int
    uses: np.ndarray


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``vocabulary`` holds the count (``uses``) of every ``term`` in the training texts.

    A text is tokenized into words, with ASCII letters lowercased, followed by an end-of-text token. Words that share
    a token split its probability in proportion to their add-one smoothed counts. All unseen words count as one word.

    In a sharded model, ``max_ent`` is the top-level model and ``groups`` has one row per subtree. The unseen words
    of each group then count as one word.
    """

    max_ent: MaxEntModel
    vocabulary: DataFrame
    frequent_uses: np.ndarray
    texts: int
    word_uses: int
    different_words: int
    group_training: GroupTraining | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        frequent_words: int | None = None,
        weight_bits: int | None = None,
        features: Features = FEATURES,
        updates: int = 4,
    ) -> "LanguageModel":
        """Train on the full ``text`` of every row, treating null as empty.

        Model size scales with the corpus. Every word gets its own token, and there are ``2 ** weight_bits``
        weights: by default about one per training token, and at least two million. A model with more than four
        million weights or half a million words is sharded: those weights are split across the groups, the top-level
        model has up to four million more, and neither the driver nor any task holds more than one shard. If
        ``frequent_words`` caps the vocabulary, the remaining words share one token and the model is not sharded.
        Groups are trained lazily, so the input texts must not change before the groups are first used.

        Texts are hash-partitioned into ``updates`` batches. For each batch, all tasks compute the gradient at the
        same weights, followed by one step scaled by each weight's recent curvature. The weights are therefore
        independent of partitioning and executor failures. With empty input, all weights stay zero.
        """
        docs = docs.select("doc_id", text_or_empty())
        vocabulary = materialize(count_terms(docs, lambda: split_lowercase_words))
        total_words, vocab_size = vocabulary.agg(
            zeroifnull(F.sum("uses")), F.count("*")
        ).first()
        num_texts = docs.count()
        default_bits = max(
            round(math.log2(total_words + num_texts + 1)), _MIN_WEIGHT_BITS
        )
        weight_bits = default_bits if weight_bits is None else weight_bits
        group_training = None
        if frequent_words is None and (
            weight_bits > _UNDIVIDED_WEIGHT_BITS or vocab_size > _UNDIVIDED_WORDS
        ):
            group_bits = max(max(weight_bits, default_bits) - _MIN_WEIGHT_BITS, 1)
            words, word_counts = _sort_vocabulary_by_hash(
                collect_frequent_terms(vocabulary, _COMMON_WORDS), 1 << group_bits
            )
            group_counts = _count_group_occurrences(vocabulary, words)
            group_training = _fit_groups(
                docs,
                words,
                group_counts,
                features,
                max(weight_bits - group_bits, 5),
                updates,
            )
            oov_counts = [*(group_counts + 1), 0]
            weight_bits = min(weight_bits, _UNDIVIDED_WEIGHT_BITS)
        else:
            words = (
                vocabulary.toArrow()
                if frequent_words is None
                else collect_frequent_terms(vocabulary, frequent_words)
            )
            words, word_counts = _sort_vocabulary_by_hash(words)
            oov_counts = [total_words - word_counts.sum() + 1]
        classes = WordClasses.by_frequency(
            np.append(word_counts, [*oov_counts, num_texts + 1])
        )
        weights = np.zeros(
            ((1 << weight_bits) // _BRANCHING_FACTOR, _BRANCHING_FACTOR), np.float32
        )
        max_ent = MaxEntModel(words, classes, features, np.exp(weights))

        curvature = np.zeros_like(weights)
        for update in range(updates):
            batch_df = docs.filter(_assign_update_batch(updates) == update)
            _update_weights(
                weights,
                curvature,
                _compute_feature_counts(batch_df, max_ent),
                len(features),
            )
            np.exp(weights, out=max_ent.factors)
        return cls(
            max_ent,
            vocabulary,
            word_counts,
            num_texts,
            total_words,
            vocab_size,
            group_training,
        )

    @property
    def train_tokens(self) -> int:
        """The number of training tokens, including end-of-text tokens."""
        return self.word_uses + self.texts

    @functools.cached_property
    def groups(self) -> DataFrame | None:
        """The trained groups of a sharded model, materialized on first access."""
        return (
            None
            if self.group_training is None
            else materialize(self.group_training.rows)
        )

    def score(self, docs: DataFrame, *, is_training: Column | None = None) -> DataFrame:
        """Return each row's ``doc_id`` and the log10 probability of its full ``text`` as ``score``.

        ``n_tokens`` counts the words plus the end-of-text token, and ``n_known`` counts the tokens seen in training.
        ``base_score`` is the log10 probability under an add-one smoothed unigram model, as a baseline.

        A null or empty text has only the end-of-text token. Every input row produces one output row, including
        duplicates and rows with a null id. Other columns are ignored.

        If ``docs`` contains all the training rows, pass an ``is_training`` condition that is true for exactly those
        rows. Scores are unchanged, but each group is then trained and applied in the same task, which avoids
        shuffling the weights and reshuffling the training words. To score several DataFrames, omit it so that the
        groups are materialized and reused.
        """
        max_ent = self.max_ent
        log_counts = np.log10(np.append(self.frequent_uses, 0) + 1)
        num_texts = self.texts
        log_total = math.log10(
            self.train_tokens + self.different_words + (num_texts > 0) + 1
        )
        rare_total = (
            self.word_uses + self.different_words + 1 - (self.frequent_uses + 1).sum()
        )
        is_sharded = self.group_training is not None
        log_rare_total = 0 if is_sharded else math.log10(rare_total)

        def score_batch(batch: pa.Array) -> dict:
            words = split_lowercase_words(batch)
            word_ids, hashes = max_ent.words.places_and_hashes(words)
            n_words = np.diff(words.offsets)
            n_rare = segment_sums(word_ids >= len(max_ent.words.hashes), words.offsets)
            log_count_sums = segment_sums(
                log_counts.take(word_ids, mode="clip"), words.offsets
            ) + math.log10(num_texts + 1)
            log_probs = max_ent.log_probabilities(word_ids, words.offsets, hashes)
            return {
                "n_tokens": n_words + 1,
                "n_known": n_words - n_rare + (num_texts > 0),
                "base_score": log_count_sums - (n_words + 1) * log_total,
                "score": log_probs / math.log(10) - n_rare * log_rare_total,
                "rare": n_rare if is_sharded else max_ent.words.split(words)[1],
            }

        rare_field = "rare bigint" if is_sharded else RARE_TERMS
        schema = f"n_tokens bigint, n_known bigint, base_score double, score double, {rare_field}"
        if is_sharded:
            if is_training is None:
                join_key = xxhash64("doc_id", "text")
                groups = self.groups
            else:
                join_key = _key_with_batch(is_training, self.group_training.batches)
                groups = self.group_training
            docs = docs.select("doc_id", "text", join_key.alias("key"))
            partial_scores_df = apply_arrow_kernel(
                docs, lambda: score_batch, schema, text_or_empty()
            ).drop("text")
            return _add_group_scores(
                partial_scores_df,
                _score_groups(docs, max_ent.words, max_ent.features, groups),
            )
        partial_scores_df = apply_arrow_kernel(
            docs.select("doc_id", "text"), lambda: score_batch, schema, text_or_empty()
        ).drop("text")
        log_count = log10(col("uses") + 1)
        rare_term_exprs = {
            "n_known": lit(1),
            "base_score": log_count,
            "score": log_count,
        }
        return add_rare_terms(partial_scores_df, self.vocabulary, rare_term_exprs)


def _hash_words(words: pa.Array) -> np.ndarray:
    return Terms(np.array([0, len(words)]), np.arange(len(words)), words).hashes()


def _sort_vocabulary_by_hash(
    vocabulary: pa.Table, num_groups: int = 0
) -> tuple[HashedVocabulary, np.ndarray]:
    """Return the hashed vocabulary and its word counts, both sorted by hash."""
    hashes = np.concatenate(
        [np.zeros(0, np.uint64), *map(_hash_words, vocabulary["term"].chunks)]
    )
    order = np.argsort(hashes)
    return (
        HashedVocabulary(hashes[order], num_groups),
        vocabulary["uses"].to_numpy()[order],
    )


def _assign_update_batch(updates: int) -> Column:
    return pmod(xxhash64("doc_id"), lit(max(updates, 1)))


def _key_with_batch(is_training: Column, num_batches: int) -> Column:
    """Build a per-text hash key that also encodes the training batch.

    The key modulo ``num_batches + 1`` is the text's batch id, or ``num_batches`` if it is not a training text.
    """
    doc_hash = xxhash64("doc_id", "text")
    return (
        doc_hash
        - pmod(doc_hash, lit(num_batches + 1))
        + when(is_training, _assign_update_batch(num_batches)).otherwise(num_batches)
    )


def _context_distances(features: Features) -> list[int]:
    return sorted(set().union(*features))


def _build_token_history(
    hashes: np.ndarray, offsets: np.ndarray, features: Features, start: int
) -> TokenHistory:
    """Build each token's history, padding positions before the beginning of a text with ``start``."""
    positions, hashes = np.arange(len(hashes)) - offsets[
        offsets_to_segment_ids(offsets)
    ], hashes.astype(np.uint64, copy=False)
    return {
        distance: np.where(positions >= distance, np.roll(hashes, distance), start)
        for distance in _context_distances(features)
    }


def _compute_feature_counts(docs: DataFrame, max_ent: MaxEntModel) -> np.ndarray:
    """Return the observed and expected feature counts for each weight row, summed over all texts."""
    sc = docs.sparkSession.sparkContext
    # Each task emits counts for the entire weight table, so limit the number of tasks to the number of cores.
    docs = docs.coalesce(sc.defaultParallelism)
    broadcast_model = sc.broadcast(max_ent)
    try:
        counts = sum_over_texts(
            docs,
            lambda *args: broadcast_model.value.count_features(*args),
            2 * max_ent.factors.size,
        )
    finally:
        broadcast_model.destroy()
    return counts.reshape(-1, 2, _BRANCHING_FACTOR)


def _update_weights(
    weights: np.ndarray, curvature: np.ndarray, counts: np.ndarray, num_features: int
) -> None:
    """Update the weights and their curvature in place, in chunks of rows to avoid copying the table."""
    for start in range(0, len(weights), _UPDATE_CHUNK_ROWS):
        rows = slice(start, start + _UPDATE_CHUNK_ROWS)
        observed, expected = counts[rows].astype(np.float32).swapaxes(0, 1)
        curvature[rows] = (curvature[rows] + observed + expected) / 2
        # A token's features are correlated, so each takes only a fraction of its individually optimal step.
        step = (
            (observed - expected)
            / (curvature[rows] + _DAMPING)
            / math.sqrt(num_features)
        )
        weights[rows] += step.clip(-_MAX_STEP, _MAX_STEP)


def _count_group_occurrences(
    vocabulary: DataFrame, words: HashedVocabulary
) -> np.ndarray:
    """Return the total number of word occurrences in each group."""
    indexed_df = apply_arrow_kernel(
        vocabulary,
        lambda: lambda terms: {"place": words.find(_hash_words(terms))},
        "place int",
        col("term"),
    )
    totals = dict(
        indexed_df.filter(col("place") >= len(words.hashes))
        .groupBy("place")
        .sum("uses")
        .collect()
    )
    return np.array(
        [totals.get(index, 0) for index in range(len(words.hashes), len(words))]
    )


def _partition_occurrences_by_group(
    docs: DataFrame, tag: Column, words: HashedVocabulary, features: Features
) -> DataFrame:
    """Return one row per slice of texts and ``group``, with its occurrence ``count`` and packed occurrences (``uses``).

    An occurrence consists of the text's ``tag``, the word's hash, and 32 bits of the hash of each history word.
    """

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pa.set_memory_pool(pa.system_memory_pool())
        for batch in batches:
            tags = batch["tag"].to_numpy()
            for (texts,) in iter_slices(batch["text"]):
                terms = split_lowercase_words(texts)
                word_ids, hashes = words.places_and_hashes(terms)
                indices = np.flatnonzero(word_ids >= len(words.hashes))
                group_ids = (word_ids[indices] - len(words.hashes)).astype(
                    np.min_scalar_type(words.groups)
                )
                indices, counts = indices[
                    np.argsort(group_ids, kind="stable")
                ], np.bincount(group_ids)
                history_fields = (
                    context[indices].astype(np.uint32)
                    for context in _build_token_history(
                        hashes, terms.offsets, features, 0
                    ).values()
                )
                fields = [
                    tags[offsets_to_segment_ids(terms.offsets)[indices]],
                    hashes[indices],
                    *history_fields,
                ]
                tags = tags[len(texts) :]
                yield _pack_occurrences("group", counts, fields)

    tagged_df = limit_arrow_batch_size(docs).select(text_or_empty(), tag.alias("tag"))
    return tagged_df.mapInArrow(
        partition_batches, "group bigint, count bigint, uses binary"
    )


def _pack_occurrences(
    key_column: str, counts: np.ndarray, fields: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Serialize consecutive segments of occurrences, with lengths ``counts``, into one row per non-empty segment.

    Each row has the segment index in ``key_column``, its length in ``count`` and its compressed fields in ``uses``.
    """
    segment_ids = np.flatnonzero(counts)
    offsets = lengths_to_offsets(counts)
    payloads = (
        b"".join(field[offsets[i] : offsets[i + 1]] for field in fields)
        for i in segment_ids
    )
    compressed = pa.array(
        [pa.compress(payload, "zstd", asbytes=True) for payload in payloads],
        pa.binary(),
    )
    return pa.record_batch(
        {key_column: segment_ids, "count": counts[segment_ids], "uses": compressed}
    )


def _unpack_fields(
    rows: pa.Table | pa.RecordBatch, dtypes: Sequence[type]
) -> list[np.ndarray]:
    """Deserialize rows produced by ``_pack_occurrences`` into one array per field."""
    row_offsets = lengths_to_offsets(rows["count"].to_numpy())
    fields = [np.empty(row_offsets[-1], dtype) for dtype in dtypes]
    byte_offsets = lengths_to_offsets([field.itemsize for field in fields])
    for compressed, start, count in zip(
        rows["uses"], row_offsets, np.diff(row_offsets)
    ):
        payload = pa.decompress(
            compressed.as_buffer(), count * byte_offsets[-1], "zstd"
        )
        for field, byte_offset in zip(fields, byte_offsets):
            field[start : start + count] = np.frombuffer(
                payload, field.dtype, count, count * byte_offset
            )
    return fields


def _unpack_occurrences(
    occurrences: pa.Table, features: Features
) -> tuple[np.ndarray, np.ndarray, TokenHistory]:
    """Return the tags, word hashes and histories in rows produced by ``_partition_occurrences_by_group``."""
    distances = _context_distances(features)
    tags, hashes, *history_fields = _unpack_fields(
        occurrences, (np.int64, np.uint64, *[np.uint32] * len(distances))
    )
    return tags, hashes, dict(zip(distances, history_fields))


def _unpack_training_occurrences(
    occurrences: pa.Table, features: Features, num_batches: int
) -> tuple[np.ndarray, np.ndarray, TokenHistory]:
    """Return the batch ids, word hashes and histories of the training occurrences.

    Each tag is either a batch id or a key from ``_key_with_batch``.
    """
    tags, hashes, history = _unpack_occurrences(occurrences.drop_null(), features)
    batch_ids = (tags % (num_batches + 1)).astype(np.min_scalar_type(num_batches))
    is_training = batch_ids < num_batches
    return (
        batch_ids[is_training],
        hashes[is_training],
        {distance: context[is_training] for distance, context in history.items()},
    )


def _build_group_model(
    hashes: np.ndarray, word_counts: np.ndarray, features: Features, weights: np.ndarray
) -> MaxEntModel:
    """Build the model that predicts a word within its group. Unseen words share a count of 1; end-of-text gets 0."""
    classes = WordClasses.by_frequency(np.append(word_counts, [1, 0]))
    return MaxEntModel(
        HashedVocabulary(hashes),
        classes,
        features,
        np.exp(weights, dtype=np.float32).reshape(-1, _BRANCHING_FACTOR),
    )


def _fit_groups(
    docs: DataFrame,
    words: HashedVocabulary,
    group_counts: np.ndarray,
    features: Features,
    weight_bits: int,
    updates: int,
) -> GroupTraining:
    """Plan the training of each ``group``, producing its word ``hashes``, counts (``uses``) and float16 ``weights``.

    One group's weights do not affect another's likelihood, so all updates for a group run within a single task.
    """
    num_batches = max(updates, 1)

    def fit_group(group_key: tuple[pa.Scalar], occurrences: pa.Table) -> pa.Table:
        pa.set_memory_pool(pa.system_memory_pool())
        batch_ids, hashes, history = _unpack_training_occurrences(
            occurrences, features, num_batches
        )
        if len(hashes) != group_counts[group_key[0].as_py()]:
            raise ValueError(
                "the training texts are not those that the model was fitted on"
            )
        seeds = mix64(hashes + batch_ids)
        for context_hashes in history.values():
            seeds = mix64(seeds + context_hashes)
        # Occurrences with equal seeds are interchangeable, so ranking by seed is independent of shuffle order.
        seeds[np.argsort(seeds)] += mix64(np.arange(len(seeds), dtype=np.uint64))
        hashes, tokens, word_counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        weights, curvature = np.zeros(
            (2, (1 << weight_bits) // _BRANCHING_FACTOR, _BRANCHING_FACTOR), np.float32
        )
        max_ent = _build_group_model(hashes, word_counts, features, weights)
        for update in range(updates):
            indices, counts = np.flatnonzero(batch_ids == update), np.zeros(
                2 * weights.size, COUNT
            )
            max_ent.count_choices(
                tokens[indices],
                {distance: context[indices] for distance, context in history.items()},
                seeds[indices],
                counts,
            )
            _update_weights(
                weights,
                curvature,
                counts.reshape(-1, 2, _BRANCHING_FACTOR),
                len(features),
            )
            np.exp(weights, out=max_ent.factors)
        arrays = {
            "hashes": hashes,
            "uses": word_counts,
            "weights": weights.astype(np.float16),
        }
        return pa.table(
            {"group": [group_key[0].as_py()]}
            | {name: [array.tobytes()] for name, array in arrays.items()}
        )

    all_groups_df = docs.sparkSession.range(0, words.groups, 1, 1).toDF("group")
    occurrences_df = _partition_occurrences_by_group(
        docs, _assign_update_batch(updates), words, features
    ).unionByName(all_groups_df, allowMissingColumns=True)
    schema = "group bigint, hashes binary, uses binary, weights binary"
    return GroupTraining(
        fit_group,
        occurrences_df.groupBy("group").applyInArrow(fit_group, schema),
        num_batches,
        group_counts,
    )


def _score_groups(
    docs: DataFrame,
    words: HashedVocabulary,
    features: Features,
    groups: DataFrame | GroupTraining,
) -> DataFrame:
    """For each ``key``, count the ``words`` that belong to groups and sum their score contributions.

    ``groups`` is either the materialized groups or a plan to train them on the same occurrences just before scoring.
    """

    def score_group(occurrences: pa.Table, group_row: pa.Table) -> pa.Table:
        pa.set_memory_pool(pa.system_memory_pool())
        dtypes = {"hashes": np.uint64, "uses": np.int64, "weights": np.float16}
        vocab_hashes, word_counts, weights = (
            np.frombuffer(group_row[name][0].as_py(), dtype)
            for name, dtype in dtypes.items()
        )
        max_ent = _build_group_model(vocab_hashes, word_counts, features, weights)
        keys, hashes, history = _unpack_occurrences(occurrences, features)
        encoded = pa.array(hashes).dictionary_encode()
        tokens = max_ent.words.find(encoded.dictionary.to_numpy())[
            encoded.indices.to_numpy()
        ]
        # The odds are float32, so higher precision would only add noise and increase shuffle size.
        log_probs = np.log10(max_ent.probabilities(tokens, history)).astype(np.float32)
        fields = keys, np.append(word_counts, 0).astype(np.uint32)[tokens], log_probs
        bucket_ids = (keys % _TEXT_BUCKETS).astype(np.min_scalar_type(_TEXT_BUCKETS))
        order = np.argsort(bucket_ids, kind="stable")
        for field in fields:
            field[:] = field[order]
        return pa.table(_pack_occurrences("bucket", np.bincount(bucket_ids), fields))

    def aggregate_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_memory_pool(pa.system_memory_pool())
        keys, sums = np.zeros(0, np.int64), np.zeros((4, 0))
        for batch in batches:
            batch_keys, word_counts, log_probs = _unpack_fields(
                batch, (np.int64, np.uint32, np.float32)
            )
            keys, key_indices = np.unique(
                np.append(keys, batch_keys), return_inverse=True
            )
            increments = (
                np.ones(len(word_counts)),
                word_counts > 0,
                np.log10(word_counts + 1),
                log_probs,
            )
            sums = [
                np.bincount(key_indices, np.append(*pair))
                for pair in zip(sums, increments)
            ]
        counts = {"words": sums[0].astype(np.int64), "known": sums[1].astype(np.int64)}
        yield pa.record_batch(
            {"key": keys, **counts, "log_counts": sums[2], "log_probability": sums[3]}
        )

    grouped_occurrences = _partition_occurrences_by_group(
        docs, col("key"), words, features
    ).groupBy("group")
    bucket_schema = "bucket bigint, count bigint, uses binary"
    if isinstance(groups, GroupTraining):
        fit_group = groups.fit
        scored_df = grouped_occurrences.applyInArrow(
            lambda group_key, occurrences: score_group(
                occurrences, fit_group(group_key, occurrences)
            ),
            bucket_schema,
        )
    else:
        scored_df = grouped_occurrences.cogroup(groups.groupBy("group")).applyInArrow(
            score_group, bucket_schema
        )
    schema = "key bigint, words bigint, known bigint, log_counts double, log_probability double"
    return scored_df.groupBy("bucket").applyInArrow(aggregate_by_key, schema)


def _add_group_scores(
    partial_scores_df: DataFrame, group_scores_df: DataFrame
) -> DataFrame:
    """Add the contributions of ``rare`` words to the partial scores.

    Duplicate rows share a join key, so the sums for that key are divided evenly among them.
    """
    num_copies = expr("words div nullif(rare, 0)")
    return lookup_join(partial_scores_df, group_scores_df, ["key"]).select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull(col("known") / num_copies).cast("bigint")).alias(
            "n_known"
        ),
        (col("base_score") + zeroifnull(col("log_counts") / num_copies)).alias(
            "base_score"
        ),
        (col("score") + zeroifnull(col("log_probability") / num_copies)).alias("score"),
    )
