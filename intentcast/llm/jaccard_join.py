"""Exact partition-based Jaccard self-join on word shingles.

Implements the method of Deng, Li, Wen and Feng (VLDB 2015). Two similar sets differ in at most h
shingles, where h depends on their size band. Shingles are hashed into more than h segments, and
each set allocates h + 1 probe steps across them. The first step on a segment finds the sets that
match it exactly; a second finds those one shingle apart, using one-deletion neighbourhoods. A set
that no step finds differs in more than h shingles, so there are no false negatives. Each set picks
the steps that yield the fewest candidates, which are then verified exactly against the words.

Candidates are pruned in this order:

1. Identical texts are deduplicated into one node.
2. A set with h + 1 segments that no other set shares cannot match anything and is dropped.
3. The remaining sets use exact-match steps. Those that still have too many candidates use both
   kinds of step among themselves; the rest find them anyway, so only their neighbourhoods are
   indexed.
4. Candidate sets are clustered (the `family` column), and clusters are split into blocks of bounded
   size. A task compares one pair of blocks (a tile), so candidate pairs are never materialized.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sha2,
    shiftright,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from intentcast.functions.sql import explode_rows
from intentcast.llm import shingles
from intentcast.llm.components import connected_components
from intentcast.llm.frames import CheckpointWorkspace, checkpoint_compact, join_lookup
from intentcast.llm.shingles import SimilaritySettings
from intentcast.llm.tasks import map_rows, to_utf8
from intentcast.operators.skew import (
    broadcast_if_small,
    salted_join,
    unique_column_name,
)
from intentcast.session import materialize, shuffle_partitions

# Tuning parameters: these affect the cost of the join, never its result.
CROWD = 32  # a probe step with more candidates than this is considered expensive
BLOCK_SHINGLES = 300_000
_SET_OVERHEAD = (
    100  # fixed weight that a set adds to its block, on top of its shingle count
)
_BITMAP_WORDS = 1 << 21

_SET_SCHEMA = (
    "node long, doc_id long, digest binary, size long, band int, is_home boolean, steps int, "
    "signatures array<long>"
)
_DELETION_SCHEMA = "signature long, deletions array<long>"


def find_similarity_components(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Group documents (`doc_id`, `text`) into connected components of the similarity graph.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest `doc_id` in
    the component) and `component_size` (its row count).

    A null or wordless text has no shingles and matches nothing, not even an identical text. Every
    row counts as a document, even if its ID or text is duplicated. `component_id` is null only when
    every ID in the component is null. Texts are not truncated, other columns are ignored, and empty
    input yields empty output.
    """
    with CheckpointWorkspace(docs.sparkSession) as workspace:
        rows = _SimilarityJoin(docs, similarity, workspace).grouped_rows()
        return materialize(
            rows.selectExpr(
                "doc_id",
                "size AS n_shingles",
                "IF(first IS NULL, doc_id, first.doc_id) AS component_id",
                "coalesce(group_size, 1) AS component_size",
            )
        )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return all similar pairs of distinct texts: `doc_id`, `other_id` (>= `doc_id`), `jaccard`.

    Each text is identified by its smallest ID. Edge cases are handled as in
    `find_similarity_components`. Prefer that function when near-duplicates form large groups, as
    this output grows quadratically with group size.
    """
    with CheckpointWorkspace(docs.sparkSession) as workspace:
        join = _SimilarityJoin(docs, similarity, workspace)
        doc_ids = join.texts.select("node", "doc_id")
        pairs = join_lookup(
            checkpoint_compact(join.pairs()), doc_ids.toDF("low", "a"), "low", "high"
        )
        pairs = join_lookup(pairs, doc_ids.toDF("high", "b"), "high", "low")
        min_id_expr = "IF(a IS NULL OR b IS NULL, NULL, least(a, b)) AS doc_id"
        return materialize(
            pairs.selectExpr(min_id_expr, "greatest(a, b) AS other_id", "jaccard")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of `find_similarity_components`.

    Keeps the row with the smallest `doc_id` (nulls last). Ties are broken by text digest, then
    arbitrarily. Rows without words are always kept.
    """
    key_name = unique_column_name("_identity", docs)
    with CheckpointWorkspace(docs.sparkSession) as workspace:
        grouped = (
            _SimilarityJoin(docs, similarity, workspace)
            .grouped_rows()
            .filter("first IS NOT NULL")
        )
        row_key = struct("doc_id", "digest")
        duplicates = grouped.groupBy(
            row_key.alias(key_name), (row_key == col("first")).alias("stays")
        )
        duplicates = materialize(duplicates.count().filter("NOT stays OR count > 1"))

    rows = docs.select("*", _identity().alias(key_name))
    deduplicated = join_lookup(
        rows, duplicates.select(key_name), key_name, "doc_id", "left_anti"
    )
    tied_keys = duplicates.filter("stays").select(key_name)
    if tied_keys.count():
        representatives = join_lookup(
            rows, tied_keys, key_name, "doc_id", "left_semi"
        ).dropDuplicates([key_name])
        deduplicated = deduplicated.union(representatives)
    return deduplicated.drop(key_name)


def _identity() -> Column:
    digest = unhex(sha2(to_utf8("text"), 256))
    return struct(col("doc_id").cast("long").alias("doc_id"), digest.alias("digest"))


class _SimilarityJoin:
    """Materialized intermediate tables for one similarity join.

    A `node` is a generated row ID. Each distinct text is represented by its smallest node.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilaritySettings,
        workspace: CheckpointWorkspace,
    ) -> None:
        self._similarity = similarity
        docs = docs.select(to_utf8("text").alias("text"), _identity().alias("identity"))
        indexed_docs = docs.select("text", monotonically_increasing_id(), "identity.*")
        self._sets = workspace.store(
            self._map(indexed_docs, shingles.describe_sets, _SET_SCHEMA)
        )
        self.texts = checkpoint_compact(
            self._sets.filter("is_home AND size > 0")
            .groupBy("digest")
            .agg(
                F.min("node").alias("node"),
                F.min("doc_id").alias("doc_id"),
                _count_as("copies"),
            )
        )

        candidates = broadcast_if_small(checkpoint_compact(self._unsettled()))
        sets = checkpoint_compact(self._sets.join(candidates, ["node", "band"]))
        candidate_keys = sets.selectExpr("struct(doc_id, digest) AS identity", "node")
        candidate_texts = join_lookup(
            docs, candidate_keys, "identity", "identity", "inner"
        ).select("node", "text")
        self._words = checkpoint_compact(candidate_texts.dropDuplicates(["node"]))
        self._roles = checkpoint_compact(self._meeting_roles(self._plans(sets)))

    def _map(self, rows: DataFrame, func, schema: str) -> DataFrame:
        return map_rows(rows, partial(func, self._similarity), schema)

    def _unsettled(self) -> DataFrame:
        """Return the (node, band) pairs with too few unique segments to be pruned."""
        sets = self._sets.filter("size > 0").withColumn(
            "owner", xxhash64("digest", "band")
        )
        owners = sets.select("owner", explode("signatures").alias("signature"))
        bounds = F.min("owner").alias("owner"), F.max("owner").alias("last")
        unique_counts = (
            owners.groupBy("signature")
            .agg(*bounds)
            .filter("owner = last")
            .groupBy("owner")
            .count()
        )
        entries = sets.groupBy("owner", "digest", "band", "steps").agg(
            F.min("node").alias("node")
        )
        # If two texts collide on the owner hash, the count is unreliable, so prune neither.
        no_collision = count("*").over(Window.partitionBy("owner")) == 1
        can_prune = coalesce(no_collision & (col("count") >= col("steps")), lit(False))
        entries = entries.join(unique_counts, "owner", "left").withColumn(
            "is_settled", can_prune
        )
        return entries.filter("NOT is_settled").select("node", "band")

    def _plans(self, sets: DataFrame) -> DataFrame:
        """Build probe plans: `node`, `size`, keys to look up (`probes`) and index (`postings`)."""
        index = (
            _count_signatures(sets)
            .filter("count > 1")
            .withColumn("steps", array(_exact_match_step(depth=1)))
        )
        plans = self._allocate(sets, index, depth=1)
        expensive_sets = plans.filter(col("most_found") > CROWD).select("node", "band")
        if not expensive_sets.count():
            return plans

        sets = checkpoint_compact(
            sets.join(broadcast_if_small(expensive_sets), ["node", "band"])
        )
        replanned = self._allocate(sets, self._lists_with_neighbours(sets), depth=2)
        cheap_probes = when(col("most_found") <= CROWD, col("probes"))
        return plans.withColumn("probes", cheap_probes).unionByName(replanned)

    def _lists_with_neighbours(self, sets: DataFrame) -> DataFrame:
        """Summarize the posting lists of `sets`, with a second step to lists one shingle apart.

        Neighbourhoods are indexed per posting list rather than per set, so each is indexed once
        however many near-duplicates share it. A list probes neighbours with one shingle fewer by
        their own keys, and those with one more by a derived key under which they are indexed.
        """
        index = checkpoint_compact(_count_signatures(sets))
        texts = join_lookup(
            self._words, sets.select("node", "band"), "node", "node", "inner"
        )
        list_deletions = partial(
            shingles.list_deletions, _broadcast_signature_bitmap(index)
        )
        deletions = self._map(
            texts.select("text", "band"), list_deletions, _DELETION_SCHEMA
        )
        deletions = deletions.dropDuplicates(["signature"]).join(index, "signature")
        deletions = deletions.selectExpr(
            "signature larger", "count", "explode(deletions) smaller"
        )
        neighbours = join_lookup(
            checkpoint_compact(deletions),
            index.toDF("smaller", "n"),
            "smaller",
            "larger",
            "inner",
        )
        forward_edge = {"signature": "larger", "n": "n", "smaller": "smaller"}
        reverse_edge = {"signature": "smaller", "n": "count", "smaller": "BIGINT(NULL)"}
        neighbours = neighbours.selectExpr(explode_rows([forward_edge, reverse_edge]))
        neighbours = neighbours.groupBy("signature").agg(
            F.sum("n"), collect_list("smaller")
        )

        smaller = coalesce("smaller", array().cast("array<long>"))
        superset_key = xxhash64("signature", lit("larger"))
        second_step = struct(
            # The cost includes both steps' candidates, so this is never selected without the first.
            (col("count") - 1 + coalesce("n_near", lit(0))).alias("cost"),
            array_append(transform(smaller, lambda s: _key(s, 2)), superset_key).alias(
                "probes"
            ),
            transform(smaller, lambda s: xxhash64(s, lit("larger"))).alias("postings"),
        )
        index = index.join(
            neighbours.toDF("signature", "n_near", "smaller"), "signature", "left"
        )
        steps = array(_exact_match_step(depth=2), second_step).alias("steps")
        return index.filter("count > 1 OR n_near > 0").select(
            "signature", "count", steps
        )

    def _allocate(self, sets: DataFrame, index: DataFrame, depth: int) -> DataFrame:
        """Select the cheapest probe steps that each set needs, out of `depth` steps per segment.

        The cost of a step is its candidate count. `index` has the `steps` of every segment with
        candidates. Sets whose selected steps yield no candidates are omitted.
        """
        index = checkpoint_compact(index)
        set_cols = ["node", "band", "size", "spare"]
        sets = sets.withColumn("spare", depth * size("signatures") - col("steps"))
        segments = sets.select(
            *set_cols, posexplode("signatures").alias("segment", "signature")
        )
        joined = salted_join(
            segments, index, "signature", "node", sizes=index
        ).repartition("node")
        steps = joined.select(
            *set_cols, "segment", posexplode("steps").alias("turn", "step")
        )

        order = desc("step.cost"), desc("turn"), "segment"
        is_selected = row_number().over(
            Window.partitionBy(set_cols).orderBy(*order)
        ) > col("spare")
        steps = steps.withColumn("taken", when(is_selected, col("step")))
        plans = steps.groupBy("node", "band", "size").agg(
            flatten(collect_list("taken.probes")).alias("probes"),
            flatten(collect_list("step.postings")).alias("postings"),
            F.max("taken.cost").alias("most_found"),
        )
        return checkpoint_compact(plans.filter("most_found > 0"))

    def _meeting_roles(self, plans: DataFrame) -> DataFrame:
        """Return (`node`, `key`, `is_probe`) rows for keys where one node's probe matches another.

        The `leader` of a key is its smallest node.
        """
        entries = plans.selectExpr(
            "node", "size", "explode(probes) AS key", "true AS is_probe"
        )
        entries = entries.union(
            plans.selectExpr("node", "size", "explode(postings)", "false")
        )
        key_stats = entries.groupBy("key").agg(
            F.min("node").alias("leader"),
            _count_as("count"),
            expr("min(is_probe) != max(is_probe) AND min(node) != max(node)").alias(
                "is_met"
            ),
        )
        key_stats = checkpoint_compact(key_stats.filter("is_met").drop("is_met"))
        return salted_join(entries, key_stats, "key", "node", sizes=key_stats).drop(
            "count"
        )

    def _families(self) -> DataFrame:
        """Compute each node's `weight` and cluster (`family`), the smallest leader of its keys."""
        weight = (col("size") + _SET_OVERHEAD).alias("weight")
        return self._roles.groupBy("node", weight).agg(F.min("leader").alias("family"))

    def _in_blocks(self, clusters: DataFrame) -> DataFrame:
        """Add each node's `block` and the number of `blocks` in its cluster."""
        clusters = checkpoint_compact(clusters)
        n_blocks = least(ceil(F.sum("weight") / BLOCK_SHINGLES), count("*")).alias(
            "blocks"
        )
        block_counts = checkpoint_compact(
            clusters.groupBy("family").agg(n_blocks).filter("blocks > 1")
        )
        nodes = join_lookup(clusters, block_counts, "family", "node").fillna(
            1, ["blocks"]
        )
        return nodes.withColumn("block", pmod(xxhash64("node"), col("blocks")))

    def _compare(self, assignments: DataFrame, func, schema: str) -> DataFrame:
        """Replicate each node's text to its `tiles`, partition by tile and apply `func`."""
        rows = assignments.join(self._words, "node")
        rows = rows.selectExpr(
            "explode(tiles) AS tile", "node", "text", "probes", "postings"
        )
        rows = rows.repartition(shuffle_partitions(rows.sparkSession), "tile")
        return self._map(rows.sortWithinPartitions("tile", "node"), func, schema)

    def _seats(self, node_blocks: DataFrame) -> DataFrame:
        """Assign each node to tiles that pair its block with every block of its candidate clusters.

        A cluster with a negative ID is known to be connected and is not compared with itself.
        """
        entries = checkpoint_compact(
            self._roles.drop("size", "leader").join(node_blocks, "node")
        )
        key_clusters = entries.select("key", "is_probe", "family", "blocks").distinct()
        key_clusters = key_clusters.toDF("key", "other_probes", "other", "other_blocks")
        matches = salted_join(entries, key_clusters, "key", "node")
        matches = matches.filter(
            "is_probe != other_probes AND (family >= 0 OR family != other)"
        )
        tiles_expr = """transform(sequence(0, other_blocks - 1), other_block -> flatten(
            sort_array(array(array(family, block), array(other, other_block)))))"""
        assignments = matches.groupBy(
            "node", "family", "block", "other", "other_blocks"
        ).agg(*_keys())
        return assignments.withColumn("tiles", expr(tiles_expr))

    def pairs(self) -> DataFrame:
        """Return all similar node pairs as `low`, `high` and `jaccard`."""
        assignments = self._seats(self._in_blocks(self._families()))
        schema = "low long, high long, jaccard double"
        return self._compare(assignments, shingles.pair_up, schema).distinct()

    def _connections(self) -> DataFrame:
        """Return edges with the same connected components as the full similarity graph.

        A multi-block cluster is first compared only along a ring of adjacent blocks. Large
        components found there become clusters that need no further internal comparison.
        """
        schema = "node long, root long"
        node_blocks = self._in_blocks(self._families())
        multi_block = node_blocks.filter("blocks > 1")
        if not multi_block.count():
            return self._compare(self._seats(node_blocks), shingles.connect, schema)

        ring_expr = "array(array(family, block), array(family, (block + 1) % blocks))"
        assignments = self._roles.join(multi_block, "node").groupBy(
            "node", expr(ring_expr).alias("tiles")
        )
        ring_edges = self._compare(assignments.agg(*_keys()), shingles.connect, schema)
        ring_components = connected_components(ring_edges)

        nodes = node_blocks.join(ring_components, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        nodes = checkpoint_compact(nodes)
        large_components = nodes.groupBy("root").agg(F.sum("weight").alias("total"))
        large_components = checkpoint_compact(
            large_components.filter(col("total") > BLOCK_SHINGLES / 2)
        )
        cluster_expr = "IF(total IS NULL, family, -1 - root) AS family"
        clusters = join_lookup(nodes, large_components, "root", "node").selectExpr(
            "node", "weight", cluster_expr
        )
        assignments = self._seats(self._in_blocks(clusters))
        return ring_components.union(
            self._compare(assignments, shingles.connect, schema)
        )

    def grouped_rows(self) -> DataFrame:
        """Return every row with its `group_size` and `first` member, both null for singletons."""
        roots = connected_components(self._connections())
        roots = roots.union(roots.selectExpr("root AS node", "root").distinct())
        texts = self.texts.join(roots, "node", "left").filter(
            "copies > 1 OR root IS NOT NULL"
        )
        texts = checkpoint_compact(texts.withColumn("root", coalesce("root", "node")))
        first_expr = "min_by(struct(doc_id, digest), struct(doc_id IS NULL, doc_id, digest)) AS first"
        groups = texts.groupBy("root").agg(
            expr(first_expr), F.sum("copies").alias("group_size")
        )
        groups_by_digest = join_lookup(
            texts.select("digest", "root"), checkpoint_compact(groups), "root", "digest"
        )
        return join_lookup(
            self._sets.filter("is_home"),
            checkpoint_compact(groups_by_digest),
            "digest",
            "node",
        )


def _count_signatures(sets: DataFrame) -> DataFrame:
    """Count the sets that contain each segment `signature`."""
    return (
        sets.select(explode("signatures").alias("signature"))
        .groupBy("signature")
        .count()
    )


def _broadcast_signature_bitmap(index: DataFrame) -> Broadcast:
    """Broadcast a fixed-size bitmap filter of the signatures. False positives rise as it fills."""
    word_idx = pmod(shiftright("signature", 6), _BITMAP_WORDS)
    bitmasks = (
        index.groupBy(word_idx)
        .agg(expr("bit_or(shiftleft(1L, INT(signature & 63)))"))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return index.sparkSession.sparkContext.broadcast(bitmap)


def _key(signature: Column, depth: int) -> Column:
    return xxhash64(signature, lit(depth))


def _exact_match_step(depth: int) -> Column:
    """Build the probe step that matches sets with the same segment signature."""
    keys = array(_key(col("signature"), depth))
    return struct(
        (col("count") - 1).alias("cost"), keys.alias("probes"), keys.alias("postings")
    )


def _count_as(name: str) -> Column:
    return count("*").alias(name)


def _keys() -> tuple[Column, Column]:
    """Return aggregates that collect keys into `probes` and `postings`, split by `is_probe`."""
    return (
        expr("collect_list(IF(is_probe, key, NULL)) AS probes"),
        expr("collect_list(IF(is_probe, NULL, key)) AS postings"),
    )
