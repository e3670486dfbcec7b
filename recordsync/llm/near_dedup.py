"""Detect near duplicates with a chosen-path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

Each document is represented by its set of word shingles, and its tokens are the MinHash values of
that set. A tree splits documents on successive tokens, so the probability that two reach the same
node drops quickly with their Jaccard distance. Enough independent trees are built to meet the
target recall, and the members of each leaf are compared exhaustively.

1. Deduplicate documents with identical shingle sets.
2. Build each tree's initial levels in one step, then split oversized nodes while that reduces work.
3. In small leaves, compare one-bit sketches and drop members with no candidate match.
4. Merge leaves with the same pivot (most central member) into a cell. Compare full shingle sets in
   blocks that each include the pivot. Two blocks are compared only if one has unanchored members
   (not connected to the pivot), so the cost of a large near-duplicate cluster is linear in its size.
5. A cell with many unanchored blocks is a family: similar pages that fall below the threshold.
   Split it once more on its rarest shingles, and repeat steps 3 and 4 on the resulting leaves.
6. Compute connected components from the verified edges (a spanning forest per block, never all pairs).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from recordsync.llm.corpus import filter_by_ids, select_texts
from recordsync.llm.rare_shingles import branch_on_rare_shingles
from recordsync.llm.words import (
    Words,
    sizes_to_bounds,
    hash_ngrams,
    mark_run_starts,
    splitmix64_mix,
    iter_text_chunks,
)
from recordsync.operators.graph import connected_components
from recordsync.operators.skew import get_latest_per_key, skew_aware_join
from recordsync.sources.storage import stage, stage_with_count, stage_with_metrics

_INITIAL_LEVELS = 5
_BRANCHING_FACTOR = 3
# Maximum number of extra splits for oversized nodes. The tree count preserves recall at this depth.
_EXTRA_LEVELS = 6
_TOKEN_BYTES = 2
# Fraction of the false-negative budget (1 - recall) allocated to the sketch filter.
_SKETCH_FRACTION = 0.05
# Maximum number of unanchored blocks to compare with every block in their cell before splitting it instead.
_MAX_UNANCHORED_BLOCKS = 2
_MATRIX_CELLS = 1 << 22
_SHINGLES_SCHEMA = "set_id long, doc_id long, n long, shingle long"
_SIGNATURES_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, signature binary, sketch array<long>"
)
_LINKS_SCHEMA = (
    "pivot long, doc_id long, n_shingles long, root long, is_anchored boolean"
)


@dataclass(frozen=True)
class ChosenPathJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    ``recall`` is the probability of finding a pair exactly at the threshold; it is higher for more
    similar pairs. ``leaf_size`` and ``block_shingles`` bound how much a task compares at once, not
    which pairs are compared. Recall accounts for false negatives from sketch filtering in small
    leaves. With ``use_sketches`` disabled, every leaf is compared on full shingle sets.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.99999
    leaf_size: int = 64
    block_shingles: int = 150_000
    seed: int = 0
    use_sketches: bool = True

    def __post_init__(self):
        if not (0 < self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "percent must be from 1 to 100, and recall between 0 and 1"
            )
        if min(self.shingle_words, self.leaf_size, self.block_shingles) < 1:
            raise ValueError(
                "shingle_words, leaf_size and block_shingles must be positive"
            )

    @property
    def trees(self) -> int:
        similarity = self.percent / 100
        collision_prob = (
            similarity**_INITIAL_LEVELS
            * (1 - (1 - similarity) ** _BRANCHING_FACTOR) ** _EXTRA_LEVELS
        )
        max_miss_prob = (1 - self.recall) * (1 - _SKETCH_FRACTION)
        return (
            math.ceil(math.log(max_miss_prob) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )

    @property
    def tokens(self) -> int:
        """Signature length: separate tokens for each tree's initial levels, rounded up to fill 64-bit sketch words."""
        return 64 * math.ceil(self.trees * _INITIAL_LEVELS / 64)

    @property
    def most_differing_bits(self) -> int:
        """Sketch Hamming distance cutoff that keeps pairs at the threshold within the false-negative budget."""
        mismatch_prob = Fraction(100 - self.percent, 200)
        max_distance = self.tokens
        miss_prob = 0
        while self.use_sketches and max_distance:
            miss_prob += (
                math.comb(self.tokens, max_distance)
                * mismatch_prob**max_distance
                * (1 - mismatch_prob) ** (self.tokens - max_distance)
            )
            if miss_prob > (1 - self.recall) * _SKETCH_FRACTION:
                break
            max_distance -= 1
        return max_distance

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``n_shingles``, ``component_id`` (the minimum id in the component) and ``kept`` for every row.

        ASCII letters are lowercased. A text shorter than a shingle yields one shingle; a null or empty
        text yields none and never matches. Rows with a null id never match and are kept. Rows sharing
        an id are treated as one document with the union of their edges. Empty input returns an empty
        result. Each text is shingled in full, using about fifty times its size in memory.
        """
        texts = select_texts(docs)
        compute_signatures = partial(
            _compute_signatures, self.shingle_words, self.tokens, self.seed
        )
        signatures = stage(
            texts.mapInArrow(compute_signatures, _SIGNATURES_SCHEMA), "signatures"
        )
        eligible_docs = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")

        unique_docs = stage(
            get_latest_per_key(
                eligible_docs, ["digest"], ["doc_id"], count("*").alias("rows")
            ),
            "signatures",
        )
        canonical_ids = unique_docs.where("rows > 1").selectExpr(
            "digest", "doc_id AS original"
        )
        exact_duplicates = skew_aware_join(
            eligible_docs.select("digest", "doc_id"),
            canonical_ids,
            ["digest"],
            ["doc_id"],
            "inner",
        )

        edges = self._confirm(self._leaves(unique_docs), unique_docs, texts)
        components = connected_components(
            edges.union(exact_duplicates.select("doc_id", "original")).toDF("a", "b")
        )
        components = stage(components.toDF("doc_id", "component"), "groups")
        min_ids = stage(
            components.groupBy("component").agg(F.min("doc_id").alias("component_id")),
            "groups",
        )
        component_ids = skew_aware_join(
            components, min_ids, ["component"], ["doc_id"]
        ).drop("component")
        return (
            signatures.select("doc_id", "n_shingles")
            .join(component_ids, "doc_id", "left")
            .withColumn("component_id", coalesce("component_id", "doc_id"))
            .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep one document per component, as selected by :meth:`components`, preserving all columns."""
        duplicate_ids = (
            self.components(docs).where("NOT kept").select(col("doc_id").alias("key"))
        )
        return filter_by_ids(docs, stage(duplicate_ids, "ids"), "anti")

    def _leaves(self, documents: DataFrame) -> DataFrame:
        """Return ``node``, ``doc_id`` and ``size`` for each member of every leaf with at least two members."""
        tree = explode(sequence(lit(0), lit(self.trees - 1))).alias("tree")
        path = _slice_signature(col("tree") * _INITIAL_LEVELS, _INITIAL_LEVELS)
        members = documents.select("doc_id", "signature", tree).select(
            xxhash64("tree", path).alias("node"), "doc_id"
        )
        node_sizes = stage(
            members.groupBy("node").agg(count("*").alias("size")).where("size > 1"),
            "nodes",
        )
        members = skew_aware_join(
            members, _hint_shuffle_hash(node_sizes), ["node"], ["doc_id"], "inner"
        )
        members = members.withColumn("is_leaf", col("size") <= self.leaf_size)
        leaves = []
        while True:
            members, n_non_leaf = stage_with_count(members, "members", ~col("is_leaf"))
            is_last_level = not n_non_leaf or len(leaves) == _EXTRA_LEVELS
            leaves.append(
                (members if is_last_level else members.where("is_leaf")).select(
                    "node", "doc_id", "size"
                )
            )
            if is_last_level:
                return reduce(DataFrame.union, leaves)

            # Each level needs the signatures of fewer documents than the one before.
            parents = expr(
                "collect_set(struct(node AS parent, size AS parent_size)) AS parents"
            )
            parents = members.where("NOT is_leaf").groupBy("doc_id").agg(parents)
            documents = stage(
                documents.select("doc_id", "signature").join(
                    _hint_shuffle_hash(parents), "doc_id"
                ),
                "signatures",
            )
            members = self._branch(documents)

    def _branch(self, documents: DataFrame) -> DataFrame:
        """Split the oversized nodes listed in each document's ``parents`` and return the next level's members."""
        branch = explode(sequence(lit(1), lit(_BRANCHING_FACTOR))).alias("branch")
        token = _slice_signature(
            pmod(xxhash64("parent", "branch"), lit(self.tokens)), 1
        )
        children = documents.selectExpr(
            "doc_id", "signature", "inline(parents)"
        ).select("*", branch)
        children = children.withColumn("child", xxhash64("parent", "branch", token))

        # Similar documents collide in every branch, so splitting a dense node would only replicate them;
        # make it a leaf instead. A node of any size has at most one child per branch and token.
        collision_score_sql = "sum(if(size > 1, size * (size / parent_size), 0)) OVER (PARTITION BY parent)"
        nodes = (
            children.groupBy("child", "parent", "parent_size", "branch")
            .agg(count("*").alias("size"))
            .withColumn("is_dense", expr(f"2 * {collision_score_sql} > parent_size"))
            .where("if(is_dense, branch = 1, size > 1)")
            .selectExpr(
                "child",
                "if(is_dense, parent, child) AS node",
                "if(is_dense, parent_size, size) AS size",
                f"is_dense OR size <= {self.leaf_size} AS is_leaf",
            )
        )
        nodes = _hint_shuffle_hash(stage(nodes, "nodes"))
        return skew_aware_join(
            children.select("child", "doc_id"), nodes, ["child"], ["doc_id"], "inner"
        ).drop("child")

    def _cells(self, leaves: DataFrame, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and cell ``pivots`` for every document that belongs to a cell."""
        max_distance = self.most_differing_bits
        hamming_sql = " + ".join(
            f"bit_count(a.sketch[{i}] ^ b.sketch[{i}])"
            for i in range(self.tokens // 64)
        )
        candidates_sql = f"filter(members, a -> exists(members, b -> a.doc_id <> b.doc_id AND {hamming_sql} <= {max_distance}))"
        small_leaf_members = (
            leaves.where(col("size") <= self.leaf_size)
            .join(_hint_shuffle_hash(documents.select("doc_id", "sketch")), "doc_id")
            .groupBy("node")
            .agg(collect_list(struct("doc_id", "sketch")).alias("members"))
            .selectExpr("node", f"{candidates_sql}.doc_id AS ids")
            .selectExpr("node", "explode(ids) AS doc_id", "bigint(size(ids)) AS size")
        )
        members = stage(
            small_leaf_members.union(leaves.where(col("size") > self.leaf_size)),
            "members",
        )

        # Use the document that shares nodes with the most others as the pivot, since it is most likely to match them.
        centrality = members.groupBy("doc_id").agg(F.sum("size").alias("company"))
        pivot = F.max(struct("company", "doc_id"))["doc_id"].alias("pivot")
        pivots = stage(
            members.join(centrality, "doc_id").groupBy("node").agg(pivot), "pivots"
        )
        cells = skew_aware_join(members, pivots, ["node"], ["doc_id"])
        cells = cells.groupBy("doc_id").agg(collect_set("pivot").alias("pivots"))
        shingle_counts = documents.groupBy("doc_id").agg(
            F.sum("n_shingles").alias("n_shingles")
        )
        return stage(cells.join(shingle_counts, "doc_id"), "cells")

    def _confirm(
        self,
        leaves: DataFrame,
        documents: DataFrame,
        texts: DataFrame,
        may_branch: bool = True,
    ) -> DataFrame:
        """Verify candidates on full shingle sets and return edges that connect all matches within the leaves."""
        cells = self._cells(leaves, documents)
        texts = stage(
            texts.join(_hint_shuffle_hash(cells.select("doc_id")), "doc_id", "semi"),
            "texts",
        )
        link_block = _make_block_linker(self.shingle_words, self.percent)

        def compare_blocks(assignments: DataFrame, *group_keys: str) -> DataFrame:
            grouped_texts = texts.join(
                _hint_shuffle_hash(assignments), "doc_id"
            ).groupBy("pivot", *group_keys)
            return stage(grouped_texts.applyInArrow(link_block, _LINKS_SCHEMA), "links")

        members = cells.selectExpr(
            "doc_id", "n_shingles", "explode(pivots) AS pivot"
        ).where("doc_id <> pivot")
        block_counts = stage(
            members.groupBy("pivot").agg(self._blocks_for(lit(True)).alias("blocks")),
            "blocks",
        )
        block_members = skew_aware_join(
            members, block_counts, ["pivot"], ["doc_id"], "inner"
        )
        block_members = block_members.selectExpr(
            "pivot", "doc_id", "pmod(xxhash64(doc_id, 1), blocks) AS block"
        )
        pivots = block_counts.selectExpr(
            "pivot", "pivot AS doc_id", "explode(sequence(0L, blocks - 1)) AS block"
        )
        intra_block_edges = compare_blocks(block_members.union(pivots), "block")

        members = intra_block_edges.where("doc_id <> pivot")
        is_anchored = col("is_anchored")
        unresolved_cells = (
            members.groupBy("pivot")
            .agg(
                self._blocks_for(~is_anchored).alias("loose"),
                self._blocks_for(is_anchored).alias("anchored"),
            )
            .where("loose > 0")
            .join(block_counts.where("blocks > 1"), "pivot", "semi")
        )
        should_split = lit(may_branch) & (col("loose") > _MAX_UNANCHORED_BLOCKS)
        metrics = count_if(should_split), count_if(~should_split)
        unresolved_cells, (n_to_split, n_to_compare) = stage_with_metrics(
            unresolved_cells, "blocks", *metrics
        )
        edge_dfs = [intra_block_edges]
        if n_to_compare:
            cross_block_members = skew_aware_join(
                members,
                unresolved_cells.where(~should_split),
                ["pivot"],
                ["doc_id"],
                "inner",
            )
            edge_dfs.append(
                compare_blocks(_build_block_pairs(cross_block_members), "low", "high")
            )
        if n_to_split:
            family_doc_ids = skew_aware_join(
                members,
                unresolved_cells.where(should_split),
                ["pivot"],
                ["doc_id"],
                "inner",
            ).select("doc_id")
            leaves = self._branch_families(
                texts.join(_hint_shuffle_hash(family_doc_ids), "doc_id", "semi")
            )
            edge_dfs.append(self._confirm(leaves, documents, texts, may_branch=False))
        return reduce(DataFrame.union, (df.select("doc_id", "root") for df in edge_dfs))

    def _branch_families(self, texts: DataFrame) -> DataFrame:
        """Split ``texts`` on their rarest shingles so that every matching pair shares a leaf."""
        unique_texts = texts.distinct().withColumn("set_id", xxhash64("doc_id", "text"))
        shingles = stage(
            unique_texts.mapInArrow(
                partial(_explode_shingles, self.shingle_words), _SHINGLES_SCHEMA
            ),
            "shingles",
        )
        return branch_on_rare_shingles(shingles, self.percent, self.leaf_size).select(
            "node", "doc_id", "size"
        )

    def _blocks_for(self, condition: Column) -> Column:
        """Return the number of bounded-size blocks needed for the group members that satisfy ``condition``."""
        # Apply a minimum cost, since even a short document adds a row and a column to the pairwise matrix.
        total_cost = F.sum(
            when(condition, greatest("n_shingles", lit(self.block_shingles // 500)))
        )
        return least(ceil(total_cost / self.block_shingles), count_if(condition))


def _compute_signatures(
    shingle_words: int, n_tokens: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    multipliers = np.random.default_rng(seed).integers(
        0, 2**32, n_tokens, np.uint32
    ) | np.uint32(1)
    for chunk in iter_text_chunks(batches):
        rows, shingles = compute_shingle_sets(chunk["text"], shingle_words)
        row_starts = np.flatnonzero(mark_run_starts(rows))
        # Multiplying by an odd number permutes the hashes, which are already well mixed.
        hashes = shingles.astype(np.uint32)
        min_hashes = np.zeros((n_tokens, len(chunk)), np.uint64)
        for position, multiplier in enumerate(multipliers):
            min_hashes[position, rows[row_starts]] = np.minimum.reduceat(
                hashes * multiplier, row_starts
            )
        tokens = np.ascontiguousarray(splitmix64_mix(min_hashes).T).astype(
            f"u{_TOKEN_BYTES}"
        )
        sketch = np.packbits(tokens & 1, axis=1).view(np.int64)
        digest = np.zeros((len(chunk), 2), np.uint64)
        digest[rows[row_starts]] = np.add.reduceat(
            np.column_stack([shingles, splitmix64_mix(shingles)]), row_starts
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": np.bincount(rows, minlength=len(chunk)),
                "digest": [row.tobytes() for row in digest],
                "signature": [row.tobytes() for row in tokens],
                "sketch": list(sketch),
            }
        )


def _explode_shingles(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        rows, shingles = compute_shingle_sets(chunk["text"], shingle_words)
        id_columns = {name: chunk[name].take(rows) for name in ("set_id", "doc_id")}
        yield pa.record_batch(
            id_columns
            | {"n": np.bincount(rows)[rows], "shingle": shingles.view(np.int64)}
        )


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Assign members to block pairs. Unanchored blocks come first and pair with themselves and all later blocks."""
    own_block_sql = "if(is_anchored, loose, 0) + pmod(xxhash64(doc_id, 2), if(is_anchored, anchored, loose))"
    return (
        members.withColumn("own", expr(own_block_sql))
        .withColumn(
            "other",
            expr("explode(sequence(0, loose + if(is_anchored, 0, anchored) - 1))"),
        )
        .selectExpr(
            "pivot",
            "doc_id",
            "least(own, other) AS low",
            "greatest(own, other) AS high",
        )
    )


def _make_block_linker(
    shingle_words: int, percent: int
) -> Callable[[pa.Table], pa.Table]:
    def link_block(block: pa.Table) -> pa.Table:
        """Map each distinct id to the minimum id of its connected component within the block."""
        rows, shingles = compute_shingle_sets(block["text"], shingle_words)
        set_sizes = np.bincount(rows, minlength=len(block))
        shared_counts = _count_shared_shingles(rows, shingles, len(block))
        ids, id_indices = np.unique(block["doc_id"].to_numpy(), return_inverse=True)
        is_match = (
            100 * shared_counts
            >= percent * (set_sizes[:, None] + set_sizes - shared_counts)
        ) & (shared_counts > 0)
        src, dst = (id_indices[side] for side in np.nonzero(is_match))
        roots = np.arange(len(ids))
        while (roots[src] != roots[dst]).any():
            np.minimum.at(roots, src, roots[dst])
            roots = roots[roots]
        pivot = np.full(len(ids), block["pivot"][0].as_py())
        is_anchored = np.isin(roots, roots[ids == pivot])
        n_shingles = np.bincount(id_indices, set_sizes).astype(np.int64)
        return pa.table(
            {
                "pivot": pivot,
                "doc_id": ids,
                "n_shingles": n_shingles,
                "root": ids[roots],
                "is_anchored": is_anchored,
            }
        )

    return link_block


def compute_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and 64-bit hashes of each text's distinct shingles, ordered by row."""
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    word_counts = words.counts()
    rows = words.rows()
    ngrams = hash_ngrams(hashes, range(shingle_words))
    is_start = words.remaining() >= shingle_words
    for row in np.flatnonzero((word_counts > 0) & (word_counts < shingle_words)):
        row_start = words.bounds[row]
        ngrams[row_start] = hash_ngrams(
            hashes[row_start : row_start + word_counts[row]], range(word_counts[row])
        )[0]
        is_start[row_start] = True
    rows, ngrams = rows[is_start], ngrams[is_start]
    bounds = sizes_to_bounds(np.bincount(rows)).tolist()
    for start, end in zip(bounds, bounds[1:]):
        ngrams[start:end].sort()
    is_first_occurrence = mark_run_starts(rows, ngrams)
    return rows[is_first_occurrence], ngrams[is_first_occurrence]


def _count_shared_shingles(
    rows: np.ndarray, shingles: np.ndarray, texts: int
) -> np.ndarray:
    """Compute intersection sizes for pairs of different texts by multiplying incidence matrices of shared shingles."""
    order = np.argsort(shingles)
    is_run_start = mark_run_starts(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = rows[order][is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    shared_counts = np.zeros((texts, texts), np.int64)
    chunk_width = max(1, _MATRIX_CELLS // texts)
    for first_column in range(0, columns[-1] + 1 if len(columns) else 0, chunk_width):
        start, end = np.searchsorted(
            columns, [first_column, first_column + chunk_width]
        )
        incidence = np.zeros((texts, columns[end - 1] - first_column + 1), np.float32)
        incidence[rows[start:end], columns[start:end] - first_column] = 1
        shared_counts += (incidence @ incidence.T).astype(np.int64)
    return shared_counts


def _hint_shuffle_hash(side: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the narrow side, which grows with the corpus and must not be broadcast."""
    return side.hint("shuffle_hash")


def _slice_signature(position: Column, n_tokens: int) -> Column:
    return substring(
        "signature",
        (position * _TOKEN_BYTES + 1).cast("int"),
        lit(n_tokens * _TOKEN_BYTES),
    )
