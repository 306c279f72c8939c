"""Exact Jaccard similarity join on word shingles, using the size-aware method of Deng, Tao and Li (2018).

Each set's shingles are sorted by ascending document frequency, so similar sets must overlap in their prefixes. Small
sets enumerate pairs of prefix shingles and are joined on those pairs. Large sets scan the posting list of each prefix
shingle. The size boundary between small and large sets is chosen to minimize the estimated cost.

Identical sets are deduplicated before the join. Grouping also avoids enumerating all pairs of near-duplicates: each set
is first compared with one hub per posting list, then only with sets in other components, which yields the same groups.
Long posting lists are scanned in tiles across tasks, where bitmap filters prune most pairs before they are shuffled.
"""

from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import chain, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    first,
    floor,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    struct,
)

from shelfwatch.llm.arrays import (
    GOLDEN_GAMMA,
    segment_offsets,
    mix,
    to_list_array,
    segment_ids,
    concat_ranges,
    run_starts,
    segment_sums,
    slice_by_weight,
    window_hashes,
)
from shelfwatch.llm.bitmaps import (
    BITMAP_COLUMNS,
    envelope_aggregates,
    may_match,
    may_match_envelope,
    parity_bitmaps,
)
from shelfwatch.llm.blocks import (
    Arrays,
    EncodedCorpus,
    Row,
    query_partitions,
    encode_corpus,
    flat_map_rows,
    fingerprint_keys,
    unpack,
)
from shelfwatch.llm.frames import (
    ROW_KEY,
    ScratchSpace,
    document_key,
    temp_column_name,
    tiled_join,
    with_group_aggregates,
)
from shelfwatch.operators.components import connected_components
from shelfwatch.operators.frames import derive_once, allow_skew_join

SHINGLE_WORDS = 5
THRESHOLD = 0.75

# Cost of one posting (storing, shuffling and sorting a row), measured in scan steps.
POSTING_COST = 10

# Growth factor between candidate size boundaries.
SIZE_STEP = 1.25

POSTINGS_PER_CHUNK = 500_000
BATCHES_PER_CONTRACTION = 200

SET_SCHEMA = f"id long, row_key {ROW_KEY}, size long, digest {ROW_KEY}, shingles array<long>, frequencies array<long>"
POSTING_SCHEMA = "signature long, node long, size long, reach long, probes boolean"

# Per-set columns available when scanning a posting list.
ENTRY_COLUMNS = ("node", "size", "reach", "slack", *BITMAP_COLUMNS)


class JaccardJoin(NamedTuple):
    """A corpus indexed for the join: its `rows`, their distinct shingle `sets`, and the `postings` of those sets."""

    rows: DataFrame
    sets: DataFrame
    postings: DataFrame
    ratio: Fraction
    boundary: int
    scratch: ScratchSpace

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        threshold: float = THRESHOLD,
        shingle_words: int = SHINGLE_WORDS,
        boundary: int | None = None,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "JaccardJoin":
        """Index `docs` to link texts whose shingle sets have Jaccard similarity >= `threshold`, which must exceed 0.5.

        Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words is a
        single shingle. Null or blank texts are never linked. `boundary` overrides the maximum size of a small set; it
        affects only performance, not results.
        """
        if not 0.5 < threshold <= 1:
            raise ValueError("threshold must be above 0.5 and at most 1")
        ratio = Fraction(threshold).limit_denominator(10_000)
        scratch = ScratchSpace(docs.sparkSession, "jaccard")
        rows = _ordered_sets(
            encode_corpus(docs, scratch, id_column, text_column),
            ratio,
            shingle_words,
            scratch,
        )
        sets = scratch.save(_distinct_sets(rows, ratio))
        candidate_sets = sets.filter("early > 0").select(
            "node", "size", "early", "shingles"
        )
        size_boundary = (
            choose_size_boundary(_estimate_costs(candidate_sets))
            if boundary is None
            else boundary
        )
        postings = scratch.save(
            candidate_sets.mapInArrow(
                lambda batches: _build_postings(batches, ratio, size_boundary),
                POSTING_SCHEMA,
            )
        )
        return cls(
            rows.select("id", "row_key", "size", "digest"),
            sets,
            postings,
            ratio,
            size_boundary,
            scratch,
        )

    def groups(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles`, `component_id` (its component's minimum id) and `component_size`.

        `copy_of` is the minimum id with an identical set. Rows with null or duplicate ids are grouped by text like any
        other row and are distinguished by `row_key`. A component whose ids are all null has a null id.
        """
        aggregates = F.min("id").alias("component_id"), F.sum("copies").alias(
            "component_size"
        )
        groups = with_group_aggregates(self._rooted_sets(), "root", *aggregates)
        grouped = self.rows.join(
            groups.withColumnRenamed("id", "copy_of").drop("root", "copies"), "digest"
        )
        singleton_cols = {
            "copy_of": col("id"),
            "component_id": col("id"),
            "component_size": lit(1),
        }
        return grouped.unionByName(
            self.rows.filter("digest IS NULL").withColumns(singleton_cols)
        ).selectExpr(
            "id AS doc_id",
            "size AS n_shingles",
            "component_id",
            "component_size",
            "copy_of",
            "row_key",
        )

    def pairs(self) -> DataFrame:
        """Return every linked pair of distinct sets: their minimum ids `doc_a` and `doc_b`, and their `similarity`.

        The lower id comes first, with nulls first. Exact duplicates are not expanded, but a group of near-duplicates
        produces a quadratic number of pairs. Use `groups` to avoid that.
        """
        ids = sort_array(array("id_a", "id_b"))
        return self._links().select(
            ids[0].alias("doc_a"), ids[1].alias("doc_b"), "similarity"
        )

    def link_counts(self) -> DataFrame:
        """Return each row's `doc_id`, `row_key` and `n_links` to other rows, including duplicate texts and rows.

        This compares the same distinct sets as `pairs`, weighting each by its number of copies.
        """
        near_links = self._links().selectExpr(
            "stack(2, a, copies_b, b, copies_a) AS (node, n_links)"
        )
        exact_links = self.sets.selectExpr("node", "copies - 1 AS n_links")
        counts = (
            near_links.union(exact_links)
            .groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
        )
        linked = self.rows.join(
            self.sets.join(counts, "node").select("digest", "n_links"), "digest"
        )
        singletons = self.rows.filter("digest IS NULL").withColumn("n_links", lit(0))
        return linked.unionByName(singletons).selectExpr(
            "id AS doc_id", "n_links", "row_key"
        )

    def keepers(self) -> DataFrame:
        """Return the `row_key` of the row with the minimum id in each group. Nulls sort last; the key breaks ties."""
        members = self.rows.join(self._rooted_sets().select("digest", "root"), "digest")
        representatives = members.groupBy("root").agg(
            F.min(struct(isnull("id"), "id", "row_key")).alias("first")
        )
        return (
            representatives.select("first.row_key")
            .union(self.rows.filter("digest IS NULL").select("row_key"))
            .distinct()
        )

    def candidates(self, roots: DataFrame | None = None) -> DataFrame:
        """Return the node pairs (`a`, `b`) that need exact verification, excluding those already connected in `roots`.

        Posting lists are scanned by component, so a set skips its own component, or any filtered-out one, in one step.
        """
        labeled_postings = self.postings.withColumn("root", col("node"))
        if roots is not None:
            labeled_postings = self.postings.join(roots, "node", "left").withColumn(
                "root", coalesce("root", "node")
            )
        bitmaps = parity_bitmaps(self.sets.filter("early > 0"), self.ratio)
        entries = self.scratch.save(
            _multi_component_postings(labeled_postings).join(bitmaps, "node")
        )
        component_candidates = self.scratch.save(_candidate_components(entries))
        pairs = self.scratch.save(_candidate_members(component_candidates, entries))
        self.scratch.discard(entries, component_candidates)
        return pairs

    def _links(self) -> DataFrame:
        return self._compare(self.candidates()).filter("similar")

    def _rooted_sets(self) -> DataFrame:
        with_roots = self.sets.join(self._roots(), "node", "left")
        return with_roots.select(
            "digest", "id", "copies", coalesce("root", "node").alias("root")
        )

    def _roots(self) -> DataFrame:
        """Map each linked `node` to the `root` of its connected component. Root nodes are omitted."""
        checked_pairs = self.scratch.save(
            self._compare(_hub_pairs(self.postings)).select("a", "b", "similar")
        )
        roots = self._components(checked_pairs.filter("similar").select("a", "b"))
        remaining_pairs = self.scratch.save(
            self.candidates(roots).join(checked_pairs, ["a", "b"], "left_anti")
        )
        if remaining_pairs.isEmpty():
            return roots
        return self._components(
            roots.toDF("a", "b").union(
                self._compare(remaining_pairs).filter("similar").select("a", "b")
            )
        )

    def _components(self, edges: DataFrame) -> DataFrame:
        """Find components. Contracted edges are saved first: they depend on row order, which a retry may change."""
        return connected_components(
            self.scratch.save(
                edges.hint("rebalance").mapInArrow(_contract_edges, "a long, b long")
            )
        )

    def _compare(self, pairs: DataFrame) -> DataFrame:
        """Add the exact `similarity` of each node pair (`a`, `b`), and a `similar` flag for meeting the threshold."""
        set_cols = "id", "copies", "size", "shingles"
        sets = self.sets.filter("early > 0").select("node", *set_cols)
        for side in "ab":
            pairs = pairs.join(
                sets.toDF(side, *(f"{name}_{side}" for name in set_cols)).hint("merge"),
                side,
            )
        with_overlap = derive_once(
            pairs,
            "common",
            size(array_intersect("shingles_a", "shingles_b")).cast("long"),
        )
        intersection_size = col("common")
        union_size = expr("size_a + size_b - common")
        is_similar = (
            intersection_size * self.ratio.denominator
            >= union_size * self.ratio.numerator
        )
        return with_overlap.withColumns(
            {"similarity": intersection_size / union_size, "similar": is_similar}
        )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: float,
) -> DataFrame:
    """Keep one row per near-duplicate group, as chosen by `JaccardJoin.keepers`. Null and blank texts are kept.

    Rows with the same id and text are deduplicated. Each task drops its local duplicates before the texts are shuffled.
    """
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    keys_to_keep = (
        JaccardJoin.of(docs, id_column=id_column, text_column=text_column, **options)
        .keepers()
        .toDF(key_col)
    )
    keyed = docs.withColumn(key_col, document_key(id_column, text_column))
    numbered = keyed.withColumn(
        row_number_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return (
        numbered.filter(col(row_number_col) == 1)
        .join(keys_to_keep, key_col)
        .drop(key_col, row_number_col)
    )


def choose_size_boundary(costs: Sequence[tuple[int, float, float]]) -> int:
    """Return the lowest-cost boundary, given (maximum size, small-set cost, large-set cost) for each size class."""
    best_boundary, saving, best_saving = 0, 0.0, 0.0
    for max_size, small_set_cost, large_set_cost in sorted(costs):
        saving += large_set_cost - small_set_cost
        if saving > best_saving:
            best_boundary, best_saving = max_size, saving
    return best_boundary


def _shingle_sets(block: Row, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text in a block, and the number of hashes per text."""
    texts = unpack(block["texts"])
    word_hashes = unpack(block["vocabulary"])["hashes"][texts["codes"]]
    word_counts = texts["counts"]
    text_starts = segment_offsets(word_counts)[:-1]
    sizes = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingles = window_hashes(
        np.append(word_hashes, np.zeros(shingle_words, np.uint64)), shingle_words
    )[concat_ranges(text_starts, sizes)]
    offsets = segment_offsets(sizes)
    for text_idx in np.flatnonzero((word_counts > 0) & (word_counts < shingle_words)):
        shingles[offsets[text_idx]] = window_hashes(
            word_hashes[text_starts[text_idx] :][: word_counts[text_idx]],
            word_counts[text_idx],
        )[0]
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_starts(shingles, segment_ids(sizes))
    return shingles[is_first], segment_sums(is_first, offsets, np.int64)


def _ordered_sets(
    corpus: EncodedCorpus, ratio: Fraction, shingle_words: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each row's set as `SET_SCHEMA`. Shared shingles are listed only if the set has enough of them to match.

    Shingles are counted by fingerprint. A collision can only inflate a frequency, so the ordering stays consistent.
    """
    num_partitions = corpus.parts

    def build_requests(block: Row) -> tuple[np.ndarray, Arrays]:
        keys, counts = np.unique(
            fingerprint_keys(_shingle_sets(block, shingle_words)[0], num_partitions),
            return_counts=True,
        )
        return keys >> 32, {"fingerprint": keys, "count": counts}

    def sum_frequencies(requests: Arrays, _: None) -> Arrays:
        inverse = np.unique(requests["fingerprint"], return_inverse=True)[1]
        return {
            "frequency": np.minimum(
                np.bincount(inverse, requests["count"]), np.iinfo(np.uint32).max
            )[inverse]
        }

    def build_sorted_sets(block: Row) -> Iterator[Mapping]:
        shingles, sizes = _shingle_sets(block, shingle_words)
        inverse = np.unique(
            fingerprint_keys(shingles, num_partitions), return_inverse=True
        )[1]
        frequencies = unpack(block["answers"])["frequency"][inverse]
        offsets = segment_offsets(sizes)
        text_idx = segment_ids(sizes)
        shared_counts = segment_sums(frequencies > 1, offsets, np.int64)
        is_candidate = (sizes > 0) & (
            shared_counts * ratio.denominator >= sizes * ratio.numerator
        )
        shared_idx = np.flatnonzero(is_candidate[text_idx] & (frequencies > 1))
        shared_idx = shared_idx[
            np.argsort(
                text_idx[shared_idx] << 32 | frequencies[shared_idx], kind="stable"
            )
        ]
        high, low = (
            segment_sums(terms, offsets, np.uint64).view(np.int64)
            for terms in (shingles, mix(shingles))
        )
        yield {
            "id": block["rows"].values.field("id"),
            "row_key": block["rows"].values.field("row_key"),
            "size": sizes,
            "digest": pa.StructArray.from_arrays(
                [high, low], ["high", "low"], mask=pa.array(~is_candidate)
            ),
            "shingles": to_list_array(
                shingles[shared_idx].view(np.int64), shared_counts * is_candidate
            ),
            "frequencies": to_list_array(
                frequencies[shared_idx].astype(np.int64), shared_counts * is_candidate
            ),
        }

    request_layout = {"fingerprint": np.uint32, "count": np.uint32}
    responses = scratch.save(
        query_partitions(
            corpus.blocks.drop("rows"),
            build_requests,
            request_layout,
            sum_frequencies,
            {"frequency": np.uint32},
        )
    )
    sets = scratch.save(
        flat_map_rows(
            corpus.blocks.join(responses, "block"), build_sorted_sets, SET_SCHEMA
        )
    )
    scratch.discard(corpus.blocks, responses)
    return sets


def _distinct_sets(rows: DataFrame, ratio: Fraction) -> DataFrame:
    """Deduplicate sets, assign each a `node` id, and keep only `shingles` whose frequency exceeds the set's `copies`.

    `early` is the prefix length: a match must share a shingle in that prefix. A set with `early` <= 0 has no match.
    """
    grouped = rows.filter("digest IS NOT NULL").groupBy("digest", "size")
    first_values = (first(name).alias(name) for name in ("shingles", "frequencies"))
    sets = grouped.agg(
        F.min("id").alias("id"), count("*").alias("copies"), *first_values
    )
    min_overlap = (
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"
    )
    return (
        sets.withColumn(
            "shared",
            size(F.filter("frequencies", lambda frequency: frequency > col("copies"))),
        )
        .withColumn("early", expr(f"int(shared - {min_overlap} + 1)"))
        .withColumn(
            "shingles", expr("IF(early > 0, slice(shingles, -shared, shared), NULL)")
        )
        .select(
            monotonically_increasing_id().alias("node"),
            "digest",
            "id",
            "copies",
            "size",
            "early",
            "shingles",
        )
    )


def _estimate_costs(sets: DataFrame) -> list[tuple[int, float, float]]:
    """Return (maximum size, pair enumeration cost, posting list scan cost) for each size class.

    A scan takes one step per component in a posting list. Near-duplicates usually share their minimum shingle hash, so
    the number of distinct min-hashes estimates the component count, and even a huge near-duplicate group is cheap.
    """
    entries = sets.select(
        floor(log(SIZE_STEP, "size")).alias("class"),
        "size",
        ((col("early") + 1) / 2).alias("pairs"),
        array_min("shingles").alias("family"),
        F.slice("shingles", 1, col("early")).alias("shingles"),
    ).withColumn("shingles", explode("shingles"))
    scan_cost = count("*").cast("double") * (POSTING_COST + count_distinct("family"))
    list_costs = entries.groupBy("class", "shingles").agg(
        F.max("size").alias("size"),
        F.sum("pairs").alias("pairs"),
        scan_cost.alias("steps"),
    )
    class_costs = list_costs.groupBy("class").agg(
        F.max("size"), F.sum("pairs") * POSTING_COST, F.sum("steps")
    )
    return class_costs.drop("class").collect()


def _build_postings(
    batches: Iterator[pa.RecordBatch], ratio: Fraction, boundary: int
) -> Iterator[pa.RecordBatch]:
    """Yield each set's postings: one per prefix shingle and, for small sets, one per pair of prefix shingles.

    `reach` is the maximum size of a matching set, assuming no overlap before this signature. Small sets appear in
    single-shingle posting lists only so that large sets can find them; `probes` is false for those postings.
    """

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = batch["size"].to_numpy()
        prefix_lengths = batch["early"].to_numpy().astype(np.int64)
        return (
            batch[chunk]
            for chunk in slice_by_weight(
                sizes + (sizes <= boundary) * prefix_lengths**2 // 2, POSTINGS_PER_CHUNK
            )
        )

    for sets in chain.from_iterable(map(split_batch, batches)):
        shingles = sets["shingles"].flatten().to_numpy().view(np.uint64)
        counts = sets["shingles"].value_lengths().to_numpy()
        set_idx = segment_ids(counts)
        rank = concat_ranges(np.zeros_like(counts), counts)
        nodes, sizes, remaining = (
            sets["node"].to_numpy()[set_idx],
            sets["size"].to_numpy()[set_idx],
            counts[set_idx] - rank,
        )
        max_match_sizes = (
            remaining * (ratio.numerator + ratio.denominator) // ratio.numerator - sizes
        )
        in_prefix = max_match_sizes * ratio.denominator >= sizes * ratio.numerator
        is_large = sizes > boundary

        # A pair has the same `reach` as the single shingle immediately before its second element.
        prev_idx = np.flatnonzero(in_prefix & ~is_large & (remaining > 1))
        first_idx = concat_ranges(prev_idx - rank[prev_idx], rank[prev_idx] + 1)
        prev_idx = np.repeat(prev_idx, rank[prev_idx] + 1)
        single_idx = np.flatnonzero(
            in_prefix & (is_large | (max_match_sizes > boundary))
        )
        signatures = np.append(
            mix(shingles[first_idx] * GOLDEN_GAMMA + shingles[prev_idx + 1]),
            shingles[single_idx],
        )
        indices = np.append(prev_idx, single_idx)
        probes = np.append(np.ones(len(prev_idx), bool), is_large[single_idx])
        columns = [
            signatures.view(np.int64),
            nodes[indices],
            sizes[indices],
            max_match_sizes[indices],
            probes,
        ]
        yield pa.record_batch(
            columns, names=["signature", "node", "size", "reach", "probes"]
        )


def _smaller_side_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings whose set can be the smaller side of a matching pair."""
    return postings.filter("reach >= size")


def _unordered_pairs(matches: DataFrame) -> DataFrame:
    return matches.selectExpr(
        "least(node, other.node) AS a", "greatest(node, other.node) AS b"
    ).distinct()


def _hub_pairs(postings: DataFrame) -> DataFrame:
    """Pair each set with the hub (the member with the largest `reach`) of every posting list it probes."""
    hubs = (
        _smaller_side_postings(postings)
        .groupBy("signature")
        .agg(F.max(struct("reach", "node", "size")).alias("other"))
    )
    matches = postings.filter("probes").join(
        allow_skew_join(hubs, "signature"), "signature"
    )
    return _unordered_pairs(
        matches.filter(
            "node <> other.node AND other.size <= reach AND size <= other.reach"
        )
    )


def _multi_component_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings whose posting list spans more than one component."""
    posting_lists = postings.groupBy("signature").agg(
        (F.min("root") < F.max("root")).alias("is_contested")
    )
    return postings.join(
        allow_skew_join(posting_lists.filter("is_contested"), "signature"),
        "signature",
        "left_semi",
    )


def _candidate_components(entries: DataFrame) -> DataFrame:
    """Pair each probing entry with every `other_root` in its posting list that passes the size and bitmap filters."""
    components = _smaller_side_postings(entries).groupBy(
        "signature", col("root").alias("other_root")
    )
    component_bounds = components.agg(
        F.min("size").alias("least"),
        F.max("reach").alias("most"),
        *envelope_aggregates(),
    )
    joined = tiled_join(entries.filter("probes"), component_bounds, ["signature"])
    size_filtered = joined.filter(
        "root <> other_root AND least <= least(size, reach) AND size <= most"
    )
    return size_filtered.filter(may_match_envelope()).select(
        "signature", "other_root", *ENTRY_COLUMNS
    )


def _candidate_members(
    component_candidates: DataFrame, entries: DataFrame
) -> DataFrame:
    """Pair each entry with the members of its candidate components that pass the size and bitmap filters."""
    members = _smaller_side_postings(entries).withColumnRenamed("root", "other_root")
    other_entries = members.select(
        "signature", "other_root", struct(*ENTRY_COLUMNS).alias("other")
    )
    joined = tiled_join(
        component_candidates, other_entries, ["signature", "other_root"]
    )
    size_filtered = joined.filter(
        "other.size <= least(size, reach) AND size <= other.reach"
    )
    return _unordered_pairs(size_filtered.filter(may_match("other")))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract bounded chunks of edges into equivalent star graphs, to reduce connected components iterations."""
    while chunk := list(islice(batches, BATCHES_PER_CONTRACTION)):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            np.append(edges["a"].to_numpy(), edges["b"].to_numpy()), return_inverse=True
        )
        (left, right), roots = endpoints.reshape(2, -1), np.arange(len(nodes))
        while (roots[left] != roots[right]).any():
            np.minimum.at(
                roots,
                np.maximum(roots[left], roots[right]),
                np.minimum(roots[left], roots[right]),
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        yield pa.record_batch({"a": nodes, "b": nodes[roots]})
