"""Language-model scores from a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token.
The tree is built level by level. Each context that is frequent enough in the training texts is a
candidate, and is retained if its next-token distribution diverges from that of its suffix. Each
token is scored using its longest retained context.

The tree grows with the corpus, so it stays distributed: each block of documents receives only the
nodes its own tokens visit. Words and contexts are identified by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.blocks import Block, Corpus, distinct_keys
from salesmart.llm.tasks import SLICE_BYTES
from salesmart.llm.words import (
    NOT_SPACE,
    START_TOKEN_HASH,
    lag_within_segments,
    splitmix64_mix,
    sum_segments,
    split_words,
)
from salesmart.schema import DOUBLE, LONG, build_schema

END = np.uint64(0x454E44)
# Divergences are summed in fixed point so that summation order cannot affect the retention test.
UNITS_PER_NAT = 1024
# More contexts become frequent as a corpus grows. Cap the in-flight keys and values per word to
# keep disk usage proportional to corpus size.
NUMBERS_PER_WORD = 0.5


@dataclass(frozen=True)
class TreeSettings:
    # Maximum context length, in tokens.
    max_depth: int = 3
    # Minimum training count for a context to be a candidate.
    min_count: int = 20
    # A context is retained if its count times its Kullback-Leibler divergence from its suffix is
    # at least this many nats per distinct next token, since the model has to store each of them.
    nats_per_follower: float = 3.0
    # Absolute discount subtracted from each count and redistributed per the suffix's distribution.
    discount: float = 0.9


def score_documents(
    docs: DataFrame,
    training: Column,
    settings: TreeSettings = TreeSettings(),
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Train a tree on the rows where ``training`` is true and score every row with it.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability at the root, an add-one unigram model with
    an extra slot for unknown words), ``score`` (log10 probability under the tree) and
    ``mean_depth`` (average depth of the contexts used).

    Null text is treated as empty and has only the end token. Texts are never truncated. Every row
    is scored and counted, including duplicates and rows with a null id. Other columns are ignored.
    All scores are 0 if there are no training rows, and empty input returns no rows.
    """
    is_training = F.coalesce(training, F.lit(False)).alias("training")
    tokenize = partial(split_words, word_bytes=NOT_SPACE, lower_ascii=True)
    corpus = Corpus.of(docs, tokenize, ["doc_id", is_training], block_bytes)
    training_df = corpus.blocks.select(F.inline("documents")).filter("training")
    n_texts, n_words = training_df.agg(F.count("*"), F.sum("n_words")).first()

    tree = _Tree(settings, n_texts, n_texts + (n_words or 0))
    for depth in range(settings.max_depth + 1):
        count_edges = partial(tree.count_edges, depth)
        passes = corpus.passes_for(count_edges, NUMBERS_PER_WORD)
        corpus = corpus.with_totals(
            f"edges_{depth}", count_edges, _pack_count_and_flag, passes=passes
        )
    passes = corpus.passes_for(tree.measure_nodes, NUMBERS_PER_WORD)
    corpus = corpus.with_totals(
        "nodes", tree.measure_nodes, _evaluate_nodes, amount_bytes=(1, 2), passes=passes
    )
    schema = build_schema(
        docs.select("doc_id", is_training).schema,
        n_tokens=LONG,
        n_known=LONG,
        train_tokens=LONG,
        base_score=DOUBLE,
        score=DOUBLE,
        mean_depth=DOUBLE,
    )
    return corpus.map(tree.score, schema)


@dataclass
class _Level:
    """The nodes and edges that a block's tokens visit at one depth of the tree.

    A node is a candidate context, and an edge is a (context, next token) pair.
    """

    # Token positions whose context is a node, and the edge index at each position.
    at: np.ndarray
    edge: np.ndarray
    node_keys: np.ndarray
    node_counts: np.ndarray
    edge_keys: np.ndarray
    # Per edge: its node and its suffix link (the parent-level edge without the oldest token).
    node: np.ndarray
    suffix: np.ndarray | None = None
    # Block-local training count per edge, and the edges that may also occur in other blocks.
    own_counts: np.ndarray | None = None
    shared: np.ndarray | None = None
    # Per edge: its global training count, and whether this block is responsible for reporting it.
    counts: np.ndarray | None = None
    reports: np.ndarray | None = None

    def count(
        self, is_training: np.ndarray, parent: _Level | None, totals: np.ndarray | None
    ) -> None:
        """Compute local edge counts, plus global counts if given the shared edges' ``totals``."""
        self.own_counts = np.bincount(
            self.edge[is_training[self.at]], minlength=len(self.edge_keys)
        )
        self.shared = np.arange(len(self.edge_keys))
        if parent:
            # An edge can only occur in another block if its suffix does.
            self.shared = np.flatnonzero(
                (parent.counts > parent.own_counts)[self.suffix]
            )
        if totals is not None:
            self.counts, self.reports = self.own_counts.copy(), self.own_counts > 0
            self.counts[self.shared], self.reports[self.shared] = (
                totals >> 1,
                totals & 1,
            )

    def log_shares(self) -> np.ndarray:
        return np.log(
            np.maximum(self.counts, 1) / np.maximum(self.node_counts, 1)[self.node]
        )

    def below(
        self, root: _Level, bounds: np.ndarray, train_texts: int, min_count: int
    ) -> _Level:
        """Build the next level, whose nodes are this level's frequent edges and the start token."""
        counts = np.append(self.counts, train_texts)
        frequent = np.flatnonzero(counts >= min_count)
        node_keys = np.append(self.edge_keys, START_TOKEN_HASH)[frequent]
        edge_to_node = np.full(len(counts) + 1, -1)
        edge_to_node[frequent] = np.arange(len(frequent))

        edge_by_position = np.full(len(root.at), -1)
        edge_by_position[self.at] = self.edge
        node = edge_to_node[
            lag_within_segments(edge_by_position, bounds, len(self.counts))
        ]
        positions = np.flatnonzero(node >= 0)
        keys = (
            splitmix64_mix(node_keys)[node[positions]]
            + root.edge_keys[root.edge[positions]]
        )
        keys, edge = distinct_keys(keys)
        sample_pos = np.empty(len(keys), np.int64)
        sample_pos[edge] = positions
        return _Level(
            positions,
            edge,
            node_keys,
            counts[frequent],
            keys,
            node[sample_pos],
            edge_by_position[sample_pos],
        )


@dataclass(frozen=True)
class _Tree:
    """Training and scoring steps that run on the executors."""

    settings: TreeSettings
    train_texts: int
    train_tokens: int

    def count_edges(self, depth: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
        level = next(islice(self._levels(block), depth, None))
        return level.edge_keys[level.shared], level.own_counts[level.shared]

    def measure_nodes(self, block: Block) -> tuple[np.ndarray, ...]:
        """Return partial sums of each node's repeats and net gain over this block's reported edges.

        Repeats are a node's count minus its number of distinct next tokens. Net gain is its
        count-weighted divergence minus the cost of storing those tokens.
        """
        levels = list(self._levels(block))
        partial_sums = []
        for parent, level in pairwise([None, *levels]):
            net_gain = 0
            if parent:
                gain = level.counts * (
                    level.log_shares() - parent.log_shares()[level.suffix]
                )
                net_gain = np.round(
                    (gain - self.settings.nats_per_follower) * UNITS_PER_NAT
                )
            edge_stats = (level.reports * (level.counts - 1), level.reports * net_gain)
            partial_sums.append(
                [
                    np.bincount(level.node, stat, len(level.node_keys))
                    for stat in edge_stats
                ]
            )
        keys, order = _collect_node_keys(levels)
        return keys[order], *np.hstack(partial_sums)[:, order]

    def score(self, block: Block) -> list:
        root, *context_levels = levels = list(self._levels(block))
        node_totals = np.empty_like(block.totals["nodes"])
        node_totals[_collect_node_keys(levels)[1]] = block.totals["nodes"]
        node_totals = np.split(
            node_totals, np.cumsum([len(level.node_keys) for level in levels])
        )

        distinct_tokens = self.train_tokens - node_totals[0] // 2
        probs = (root.counts + 1) / (self.train_tokens + distinct_tokens + 1)
        base_scores = np.log10(probs)[root.edge]
        scores = base_scores.copy()
        context_depth = np.zeros(len(base_scores), np.int8)
        discount = self.settings.discount
        for depth, level in enumerate(context_levels, 1):
            repeats, retained = np.divmod(node_totals[depth][level.node], 2)
            context_counts = level.node_counts[level.node]
            discounted_counts = np.maximum(level.counts - discount, 0)
            backoff_mass = discount * (context_counts - repeats) * probs[level.suffix]
            probs = (discounted_counts + backoff_mass) / context_counts
            retained_idx = np.flatnonzero(retained[level.edge])
            scores[level.at[retained_idx]] = np.log10(probs[level.edge[retained_idx]])
            context_depth[level.at[retained_idx]] = depth

        bounds = _token_bounds(block)
        n_tokens = np.diff(bounds)
        return [
            block.documents.field("doc_id"),
            block.documents.field("training"),
            n_tokens,
            sum_segments((root.counts > 0)[root.edge], bounds),
            np.full(len(n_tokens), self.train_tokens),
            np.add.reduceat(base_scores, bounds[:-1]),
            np.add.reduceat(scores, bounds[:-1]),
            sum_segments(context_depth, bounds) / n_tokens,
        ]

    def _levels(self, block: Block) -> Iterator[_Level]:
        """Yield levels from the root down, as far as the first one without global counts."""
        keys, key_idx = np.unique(np.append(block.vocabulary, END), return_inverse=True)
        edge = key_idx[np.insert(block.ids, block.bounds[1:], len(block.vocabulary))]
        root_node = np.zeros(1, np.uint64), np.array([self.train_tokens])
        root = _Level(
            np.arange(len(edge)), edge, *root_node, keys, np.zeros(len(keys), np.int64)
        )
        parent = None
        level = root
        bounds = _token_bounds(block)
        is_training = _training_mask(block)
        for depth in range(self.settings.max_depth + 1):
            if depth:
                parent = level
                level = parent.below(
                    root, bounds, self.train_texts, self.settings.min_count
                )
            level.count(is_training, parent, block.totals.get(f"edges_{depth}"))
            yield level


def _pack_count_and_flag(sums: Sequence[np.ndarray], flag: np.ndarray) -> np.ndarray:
    """Pack a count and a flag into one integer, with the flag in the lowest bit."""
    return 2 * sums[0] + flag


def _evaluate_nodes(sums: Sequence[np.ndarray], _: np.ndarray) -> np.ndarray:
    """Pack each node's repeat count with a flag indicating whether it is retained."""
    return _pack_count_and_flag(sums, sums[1] >= 0)


def _token_bounds(block: Block) -> np.ndarray:
    return block.bounds + np.arange(len(block.bounds))


def _training_mask(block: Block) -> np.ndarray:
    flags = block.documents.field("training").to_numpy(zero_copy_only=False)
    return np.repeat(flags, np.diff(_token_bounds(block)))


def _collect_node_keys(levels: list[_Level]) -> tuple[np.ndarray, np.ndarray]:
    """Return the node keys of all levels and the indices that sort them."""
    depth_tagged_keys = [
        level.node_keys + np.uint64(depth) for depth, level in enumerate(levels)
    ]
    keys = splitmix64_mix(np.concatenate(depth_tagged_keys))
    return keys, np.argsort(keys)
