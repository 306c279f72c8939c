"""Substring deduplication: removes passages that are exact or near duplicates of text in an earlier document.

1. Reduce each text to its compact windows under several min-hash functions, using word shingles as tokens.
2. Link each min-hash to its origin, its first occurrence in the corpus. This yields one link per window, regardless of
   how many documents share it.
3. Run an interval join on each text's linked windows. Ranges where enough hash functions overlap become candidates.
4. Verify each candidate against the text around its origin, using the Jaccard similarity of their shingles.
5. An origin may contain the min-hash but not the passage, so check the remaining subsequences that have no new
   min-hash for exact duplicates, using a hash of all their words.
6. Two subsequences may still collide on min-hashes that originate in neither. Verify each remaining suspect against
   all earlier suspects that contain one of its rarest shingles, after deduplicating identical postings.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    expr,
    lit,
    shiftright,
    sort_array,
    struct,
    substring,
)

from shelfwatch.llm.arrays import (
    GOLDEN_GAMMA,
    segment_offsets,
    count_in_intervals,
    coverage_counts,
    merge_intervals,
    segment_ids,
    concat_ranges,
    to_struct_array,
    run_starts,
    window_hashes,
)
from shelfwatch.llm.blocks import (
    Arrays,
    EncodedCorpus,
    Row,
    query_partitions,
    encode_corpus,
    flat_map_rows,
    pack,
    fingerprint_keys,
    unpack,
    cogroup_with_blocks,
)
from shelfwatch.llm.compact_windows import CompactWindows, compact_windows
from shelfwatch.llm.frames import (
    ROW_KEY,
    ScratchSpace,
    annotate,
    document_key,
    join_findings,
    with_group_aggregates,
)
from shelfwatch.llm.probes import choose_probes
from shelfwatch.llm.words import Words, split_buffer
from shelfwatch.operators.frames import allow_skew_join

# Source documents are fetched in excerpts, each covering this many consecutive subsequence start positions.
EXCERPT_STARTS = 128
CANDIDATES_PER_CHUNK = 1024

# A document's address is its block id followed by this many bits for its index within the block.
POSITION_BITS = 24

# Documents are ranked by id, with null ids last.
MAX_RANK = (1 << 63) - 1

LOCATION_LAYOUT = {"rank": np.int64, "address": np.int64, "position": np.int32}
CANDIDATE_SCHEMA = "block long, text long, start long, count long, source long, excerpt long, offset long, stale boolean"
EXCERPT_SCHEMA = (
    f"source long, excerpt long, source_id long, source_key {ROW_KEY}, shingles binary"
)
MATCH_SCHEMA = f"block long, start long, count long, hash long, source_id long, source_key {ROW_KEY}"
PROBE_SCHEMA = "shingle long, spare boolean, block long, text long, rank long, position long, start long, end long"
POSTING_SCHEMA = "shingle long, context long, recurring boolean, rank long, address long, position long"
REMOVAL_SCHEMA = (
    f"row_key {ROW_KEY}, start long, end long, source_id long, source_key {ROW_KEY}"
)
RESULT_SCHEMA = "n_words long, n_removed_words long, spans array<struct<start: long, end: long>>, clean_text string"


class PassageRules(NamedTuple):
    """Thresholds that define a duplicate passage, and the min-hash collisions required to trigger verification."""

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.75
    hash_functions: int = 6
    min_collisions: int = 2

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def remove_repeated_passages(
    docs: DataFrame,
    config: PassageRules = PassageRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `clean_text`, the text without any passages that also appear in a document with a lower id.

    Also adds `n_words`, `n_removed_words`, the removed `spans` in code points (zero-based, end-exclusive), the
    `source_ids` of the documents they duplicate, and `shares_passage`, which is also true for source documents.

    Words are split on ASCII whitespace, with A-Z lowercased. A passage consists of runs of `min_words` words that each
    meet the `similarity` threshold against a source run, trimmed to the shared shingles. An exact duplicate with no
    recurring shingle is never left in two documents. Other duplicates are found if enough of their min-hashes collide,
    which is very likely regardless of where those min-hashes first occur. Every removal is verified.

    Null, empty and short texts are unchanged, and repeats within a text are kept. Rows with the same id are never each
    other's source, so duplicate rows get the same result. Null ids count as one id that sorts last. No row is dropped.
    """
    if config.width < 1 or not 1 <= config.min_collisions <= config.hash_functions:
        raise ValueError(f"No passage can meet {config}")
    scratch = ScratchSpace(docs.sparkSession, "passages")
    corpus = encode_corpus(docs, scratch, id_column, text_column)
    origins = scratch.save(_find_origins(corpus, config))
    candidates = scratch.save(
        _generate_candidates(corpus.blocks.join(origins, "block"), corpus.parts, config)
    )
    scratch.discard(origins)
    excerpts = scratch.save(_extract_excerpts(candidates, corpus.blocks, config))
    verified = scratch.save(
        _verify_candidates(candidates, excerpts, corpus.blocks, config)
    )
    scratch.discard(excerpts)
    matches = scratch.save(_with_exact_repeats(verified))
    scratch.discard(verified)
    extra_candidates = _generate_additional_candidates(
        candidates, matches, corpus, config, scratch
    )
    excerpts = scratch.save(_extract_excerpts(extra_candidates, corpus.blocks, config))
    removals = scratch.save(
        _resolve_removal_ranges(
            extra_candidates, excerpts, matches, corpus.blocks, config
        )
    )
    scratch.discard(corpus.blocks, candidates, matches, extra_candidates, excerpts)

    def remove_ranges(texts: pa.Array, word_ranges: pa.ListArray) -> pa.StructArray:
        words, rows = Words.of(texts), pc.list_parent_indices(word_ranges).to_numpy()
        starts, ends = (
            words.bounds[rows] + offsets.to_numpy()
            for offsets in word_ranges.flatten().flatten()
        )
        rows, starts, ends = merge_intervals(rows, starts, ends)
        return to_struct_array(
            n_words=words.counts,
            n_removed_words=np.bincount(rows, ends - starts, len(texts)).astype(
                np.int64
            ),
            spans=words.character_spans(starts, ends),
            clean_text=words.without(starts, ends, texts),
        )

    joined, findings_column = join_findings(
        docs, document_key(id_column, text_column), _aggregate_removals(removals)
    )
    findings = F.col(findings_column)
    cleaned = annotate(
        joined,
        remove_ranges,
        RESULT_SCHEMA,
        F.col(text_column).cast("string"),
        findings["pieces"],
    )
    source_ids = coalesce(findings["source_ids"], array().cast("array<long>"))
    return cleaned.withColumns(
        {"source_ids": source_ids, "shares_passage": findings.isNotNull()}
    ).drop(findings_column)


class Shingled(NamedTuple):
    """Shingle hashes for a block's texts, with each text's bounds, corpus rank and address."""

    shingles: np.ndarray
    bounds: np.ndarray
    ranks: np.ndarray
    addresses: np.ndarray

    @classmethod
    def of(cls, block: Row, config: PassageRules) -> "Shingled":
        """Decode a block and hash its shingles."""
        texts = unpack(block["texts"])
        hashes = window_hashes(
            unpack(block["vocabulary"])["hashes"][texts["codes"]], config.shingle_words
        )
        sizes = np.maximum(texts["counts"] - config.shingle_words + 1, 0)
        ranks = block["rows"].values.field("id").fill_null(MAX_RANK).to_numpy()
        addresses = (block["block"].as_py() << POSITION_BITS) + np.arange(len(sizes))
        return cls(
            hashes[concat_ranges(segment_offsets(texts["counts"])[:-1], sizes)],
            segment_offsets(sizes),
            ranks,
            addresses,
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each shingle position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def places(self, windows: CompactWindows) -> Arrays:
        """Return the corpus location of each window's centre as `LOCATION_LAYOUT` fields."""
        position = windows.centre - self.bounds[windows.text]
        return {
            "rank": self.ranks[windows.text],
            "address": self.addresses[windows.text],
            "position": position,
        }

    def windows(
        self, config: PassageRules, n_partitions: int
    ) -> tuple[CompactWindows, np.ndarray, np.ndarray]:
        """Return compact windows keyed by fingerprint, the first window per key, and each window's key index."""
        windows = compact_windows(
            self.shingles, np.diff(self.bounds), config.width, config.hash_functions
        )
        windows = windows._replace(key=fingerprint_keys(windows.key, n_partitions))
        return windows, *_argmin_by_key(
            windows.key, self.ranks[windows.text], windows.centre
        )


class Suspects(NamedTuple):
    """Shingle `positions` in a block's suspect subsequences, their distinct `keys`, and each position's key index."""

    texts: Shingled
    positions: np.ndarray
    keys: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, block: Row, config: PassageRules, n_partitions: int) -> "Suspects":
        """Decode a block that has been joined with its `suspects`, and fingerprint their shingles."""
        texts = Shingled.of(block, config)
        runs = unpack(block["suspects"])
        _, starts, ends = merge_intervals(
            texts.text_of(runs["start"]), runs["start"], runs["end"] + config.width - 1
        )
        positions = concat_ranges(starts, ends - starts)
        return cls(
            texts,
            positions,
            *np.unique(
                fingerprint_keys(texts.shingles[positions], n_partitions),
                return_inverse=True,
            ),
        )

    def ranks(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank of each position's text and the minimum rank per key."""
        ranks = self.texts.ranks[self.texts.text_of(self.positions)]
        min_ranks = np.full(len(self.keys), MAX_RANK)
        np.minimum.at(min_ranks, self.places, ranks)
        return ranks, min_ranks

    def recurring(self, width: int) -> np.ndarray:
        """Return a mask over the block's shingles marking suspects that recur fewer than `width` positions later."""
        sorted_entries = np.sort(self.places << 32 | self.positions)
        mask = np.zeros(len(self.texts.shingles), bool)
        mask[sorted_entries[:-1][np.diff(sorted_entries) < width] & 0xFFFFFFFF] = True
        return mask


def _argmin_by_key(
    keys: np.ndarray, *sort_columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each key's minimum row by `sort_columns`, in key order, and each row's key index."""
    unique_keys, key_idx = np.unique(keys, return_inverse=True)
    rows = np.arange(len(keys))
    for column in (*sort_columns, rows):
        minima = np.full(len(unique_keys), np.iinfo(np.int64).max)
        np.minimum.at(minima, key_idx[rows], column[rows].astype(np.int64))
        rows = rows[column[rows] == minima[key_idx[rows]]]
    return minima, key_idx


def _find_origins(corpus: EncodedCorpus, config: PassageRules) -> DataFrame:
    """Find each distinct min-hash's origin per block, as a delta (usually zero) from its first local occurrence."""
    n_partitions = corpus.parts

    def build_requests(block: Row) -> tuple[np.ndarray, Arrays]:
        texts = Shingled.of(block, config)
        windows, first_idx, _ = texts.windows(config, n_partitions)
        entries = {"fingerprint": windows.key, **texts.places(windows)}
        return windows.key[first_idx] >> 32, {
            name: column[first_idx] for name, column in entries.items()
        }

    def handle_requests(requests: Arrays, _: None) -> Arrays:
        first_idx, key_idx = _argmin_by_key(
            requests["fingerprint"],
            requests["rank"],
            requests["position"],
            requests["address"],
        )
        return {
            name: requests[name][first_idx][key_idx] - requests[name]
            for name in LOCATION_LAYOUT
        }

    return query_partitions(
        corpus.blocks,
        build_requests,
        {"fingerprint": np.uint32, **LOCATION_LAYOUT},
        handle_requests,
        LOCATION_LAYOUT,
    )


def _generate_candidates(
    blocks: DataFrame, n_partitions: int, config: PassageRules
) -> DataFrame:
    """Generate runs of `count` subsequences from `start`, each aligned to `offset` in an `excerpt` of a `source`.

    Runs with a null source are suspects: subsequences with enough previously seen min-hashes to collide on those alone.
    Suspects with no new min-hash are emitted a second time, flagged as `stale`.
    """

    def join_intervals(block: Row) -> Iterator[Mapping]:
        texts = Shingled.of(block, config)
        windows, first_idx, key_idx = texts.windows(config, n_partitions)
        location = texts.places(windows)
        origin = {
            name: (location[name][first_idx] + deltas)[key_idx]
            for name, deltas in unpack(block["answers"]).items()
        }
        starts, ends = windows.starts(config.width)

        in_earlier_doc = origin["rank"] < location["rank"]
        is_candidate = (
            coverage_counts(
                starts[in_earlier_doc], ends[in_earlier_doc], len(texts.shingles)
            )
            >= config.min_collisions
        )
        selected = in_earlier_doc & (count_in_intervals(is_candidate, starts, ends) > 0)
        alignments = (
            windows.text,
            origin["address"],
            origin["position"] - windows.centre,
            starts,
            ends,
        )
        aligned = _aligned_runs(*(column[selected] for column in alignments))

        seen = in_earlier_doc | (origin["position"] != location["position"])
        seen_counts = coverage_counts(starts[seen], ends[seen], len(texts.shingles))
        all_runs = [aligned]
        for stale, threshold in (
            (False, config.min_collisions),
            (True, config.hash_functions),
        ):
            positions = np.flatnonzero(seen_counts >= threshold)
            text_idx, start, end = merge_intervals(
                texts.text_of(positions), positions, positions + 1
            )
            runs = {
                "text": text_idx,
                "start": start,
                "count": end - start,
                "stale": np.full(len(text_idx), stale),
            }
            all_runs.append(dict.fromkeys(aligned, pa.nulls(len(text_idx))) | runs)
        return (
            {"block": pa.repeat(block["block"], len(runs["text"])), **runs}
            for runs in all_runs
        )

    return flat_map_rows(blocks, join_intervals, CANDIDATE_SCHEMA)


def _aligned_runs(
    text_idx: np.ndarray,
    sources: np.ndarray,
    shifts: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> Arrays:
    """Merge intervals that share a text, source and shift, then split them at excerpt boundaries."""
    order = np.lexsort((shifts, sources, text_idx))
    is_group_start = run_starts(text_idx[order], sources[order], shifts[order])
    group_idx, start, end = merge_intervals(
        np.cumsum(is_group_start) - 1, starts[order], ends[order]
    )
    rows = order[is_group_start][group_idx]

    start = np.maximum(start + shifts[rows], 0)
    end = np.maximum(end + shifts[rows], 0)
    n_excerpts = np.where(
        end > start, (end - 1) // EXCERPT_STARTS - start // EXCERPT_STARTS + 1, 0
    )
    run_idx = segment_ids(n_excerpts)
    excerpts = concat_ranges(start // EXCERPT_STARTS, n_excerpts)
    start = np.maximum(start[run_idx], excerpts * EXCERPT_STARTS)
    end = np.minimum(end[run_idx], (excerpts + 1) * EXCERPT_STARTS)
    return {
        "text": text_idx[rows[run_idx]],
        "start": start - shifts[rows[run_idx]],
        "count": end - start,
        "source": sources[rows[run_idx]],
        "excerpt": excerpts,
        "offset": start % EXCERPT_STARTS,
        "stale": pa.nulls(len(run_idx)),
    }


def _extract_excerpts(
    candidates: DataFrame, blocks: DataFrame, config: PassageRules
) -> DataFrame:
    """Extract the shingles of each distinct excerpt referenced by a candidate."""

    def extract(requests: pa.Table, block: Row) -> Mapping:
        texts = Shingled.of(block, config)
        text_idx = requests["source"].to_numpy() & ((1 << POSITION_BITS) - 1)
        starts = (
            texts.bounds[text_idx] + requests["excerpt"].to_numpy() * EXCERPT_STARTS
        )
        lengths = np.clip(
            texts.bounds[text_idx + 1] - starts, 0, EXCERPT_STARTS + config.width - 1
        )
        ids, keys = block["rows"].values.take(text_idx).flatten()
        return {
            "source": requests["source"],
            "excerpt": requests["excerpt"],
            "source_id": ids,
            "source_key": keys,
            "shingles": split_buffer(
                texts.shingles[concat_ranges(starts, lengths)], lengths * 8
            ),
        }

    requests = (
        candidates.filter("source IS NOT NULL").select("source", "excerpt").distinct()
    )
    return cogroup_with_blocks(
        requests.withColumn("block", shiftright("source", POSITION_BITS)),
        blocks,
        extract,
        EXCERPT_SCHEMA,
    )


def _with_excerpts(
    candidates: DataFrame, excerpts: DataFrame, config: PassageRules
) -> DataFrame:
    """Join candidates to their aligned source `shingles`, dropping those without a source."""
    aligned_shingles = substring(
        "shingles",
        expr("int(offset * 8 + 1)"),
        expr(f"int((count + {config.width - 1}) * 8)"),
    )
    return candidates.join(excerpts.hint("merge"), ["source", "excerpt"]).withColumn(
        "shingles", aligned_shingles
    )


def _verify_candidates(
    candidates: DataFrame, excerpts: DataFrame, blocks: DataFrame, config: PassageRules
) -> DataFrame:
    """Return the shingle ranges that match their origins, plus the remaining stale subsequences with their `hash`.

    The source of a stale subsequence is set to its own document.
    """

    def verify(runs: pa.Table, block: Row) -> Mapping:
        texts = Shingled.of(block, config)
        aligned = runs.filter(runs["source"].is_valid())
        stale_runs = runs.filter(runs["source"].is_null())
        run_idx, starts, ends = _match_runs(texts.shingles, aligned, config)

        stale = concat_ranges(
            stale_runs["start"].to_numpy(), stale_runs["count"].to_numpy()
        )
        stale = stale[
            count_in_intervals(
                ~_removal_mask(texts, starts, ends, config), stale, stale + config.width
            )
            > 0
        ]
        hashes = pa.array(
            window_hashes(texts.shingles, config.width, stale).view(np.int64)
        )
        ids, keys = block["rows"].values.take(texts.text_of(stale)).flatten()
        return {
            "block": pa.repeat(block["block"], len(run_idx) + len(stale)),
            "start": np.append(starts, stale),
            "count": np.append(ends - starts, np.full(len(stale), config.width)),
            "hash": pa.concat_arrays([pa.nulls(len(run_idx), pa.int64()), hashes]),
            "source_id": pa.concat_arrays(
                [*aligned["source_id"].take(run_idx).chunks, ids]
            ),
            "source_key": pa.concat_arrays(
                [*aligned["source_key"].take(run_idx).chunks, keys]
            ),
        }

    all_runs = _with_excerpts(candidates, excerpts, config).unionByName(
        candidates.filter("stale"), True
    )
    return cogroup_with_blocks(all_runs, blocks, verify, MATCH_SCHEMA)


def _with_exact_repeats(verified: DataFrame) -> DataFrame:
    """Return the verified ranges plus stale exact duplicates, using each duplicate's first occurrence as its source."""
    rank = coalesce("source_id", lit(MAX_RANK))
    first_occurrence = F.min(struct(rank.alias("source_id"), "source_key")).alias(
        "first"
    )
    stale = with_group_aggregates(
        verified.filter("hash IS NOT NULL"), "hash", first_occurrence
    )
    duplicates = stale.filter(rank > F.col("first.source_id")).select(
        "block", "start", "count", "first.*"
    )
    return verified.filter("hash IS NULL").drop("hash").unionByName(duplicates)


def _generate_additional_candidates(
    candidates: DataFrame,
    matches: DataFrame,
    corpus: EncodedCorpus,
    config: PassageRules,
    scratch: ScratchSpace,
) -> DataFrame:
    """Build and save candidates pairing each suspect outside `matches` with every earlier one that may be similar."""

    def pack_runs(runs: pa.Table) -> pa.Table:
        groups = {
            "suspects": runs.filter(runs["suspect"]),
            "matches": runs.filter(pc.invert(runs["suspect"])),
        }
        packed = {
            name: [pack({col: group[col].to_numpy() for col in ("start", "end")})]
            for name, group in groups.items()
        }
        return pa.table({"block": runs["block"][:1], **packed})

    def align(pairs: pa.Table) -> pa.Table:
        runs = _aligned_runs(
            *(
                pairs[name].to_numpy()
                for name in ("text", "address", "shift", "start", "end")
            )
        )
        runs["stale"] = runs["stale"].cast(pa.bool_())
        return pa.table(
            {"block": pa.repeat(pairs["block"][0], len(runs["text"])), **runs}
        )

    range_exprs = "block", "start", "start + count AS end"
    suspect_runs = candidates.filter("NOT stale").selectExpr(
        *range_exprs, "true AS suspect"
    )
    runs_by_block = suspect_runs.union(
        matches.selectExpr(*range_exprs, "false")
    ).groupBy("block")
    suspects = scratch.save(
        runs_by_block.applyInArrow(
            pack_runs, "block long, suspects binary, matches binary"
        )
    )
    blocks = corpus.blocks.join(suspects, "block")
    key_stats = scratch.save(_count_suspect_keys(blocks, corpus.parts, config))
    probes = scratch.save(
        _build_probes(blocks.join(key_stats, "block"), corpus.parts, config)
    )
    scratch.discard(key_stats)
    probe_flags = scratch.save(
        _flag_probed_keys(blocks.join(probes, "block"), corpus.parts, config)
    )
    postings = scratch.save(
        _build_probe_postings(blocks.join(probe_flags, "block"), corpus.parts, config)
    )

    pairs = flat_map_rows(
        probes, lambda block: [unpack(block["probes"])], PROBE_SCHEMA
    ).join(postings, ["shingle", "spare"])
    alignments = pairs.filter("holder.rank < rank").selectExpr(
        "block",
        "text",
        "holder.address",
        "holder.position - position AS shift",
        "start",
        "end",
    )
    extra_candidates = scratch.save(
        alignments.groupBy("block").applyInArrow(align, CANDIDATE_SCHEMA)
    )
    scratch.discard(suspects, probes, probe_flags, postings)
    return extra_candidates


def _count_suspect_keys(
    blocks: DataFrame, n_partitions: int, config: PassageRules
) -> DataFrame:
    """For each block's suspect keys, compute the `count` across all suspects and the delta to the minimum `rank`."""

    def build_requests(block: Row) -> tuple[np.ndarray, Arrays]:
        suspects = Suspects.of(block, config, n_partitions)
        entries = {
            "fingerprint": suspects.keys,
            "rank": suspects.ranks()[1],
            "count": np.bincount(suspects.places),
        }
        return suspects.keys >> 32, entries

    def handle_requests(requests: Arrays, _: None) -> Arrays:
        first_idx, key_idx = _argmin_by_key(requests["fingerprint"], requests["rank"])
        return {
            "rank": requests["rank"][first_idx][key_idx] - requests["rank"],
            "count": np.bincount(key_idx, requests["count"])[key_idx],
        }

    request_layout = {"fingerprint": np.uint32, "rank": np.int64, "count": np.uint32}
    return query_partitions(
        blocks,
        build_requests,
        request_layout,
        handle_requests,
        {"rank": np.int64, "count": np.int64},
    )


def _build_probes(
    blocks: DataFrame, n_partitions: int, config: PassageRules
) -> DataFrame:
    """Build each block's packed `probes` for suspects with enough previously seen shingles to add to a passage."""

    def select_probes(block: Row) -> Iterator[Mapping]:
        suspects = Suspects.of(block, config, n_partitions)
        key_stats = unpack(block["answers"])
        texts, (ranks, min_ranks) = suspects.texts, suspects.ranks()
        in_earlier_doc = (min_ranks + key_stats["rank"])[suspects.places] < ranks
        frequencies = np.zeros(len(texts.shingles), np.int64)
        frequencies[suspects.positions] = (
            key_stats["count"][suspects.places] * in_earlier_doc
        )

        runs = unpack(block["suspects"])
        matches = unpack(block["matches"])
        seen = np.flatnonzero(frequencies)
        seen_cumsum = segment_offsets(frequencies > 0)
        starts = np.sort(concat_ranges(runs["start"], runs["end"] - runs["start"]))
        starts = starts[
            seen_cumsum[starts + config.width] - seen_cumsum[starts]
            >= config.similarity * config.width
        ]
        seen_starts = seen[seen_cumsum[starts]]
        seen_ends = seen[seen_cumsum[starts + config.width] - 1] + 1
        removed = _removal_mask(texts, matches["start"], matches["end"], config)
        in_passage = _in_passage(
            texts,
            np.append(seen_starts, matches["start"]),
            np.append(seen_ends, matches["end"]),
            config,
        )
        starts = starts[
            in_passage[: len(starts)]
            & (count_in_intervals(~removed, seen_starts, seen_ends) > 0)
        ]

        recurring = suspects.recurring(config.width)
        probes = choose_probes(
            starts,
            texts.shingles,
            frequencies,
            removed,
            recurring,
            config.width,
            config.similarity,
        )
        text_idx = texts.text_of(probes["position"])
        join_keys = {
            "shingle": texts.shingles[probes["position"]].view(np.int64),
            "spare": probes.pop("spare"),
        }
        doc_columns = {
            "block": np.full(len(text_idx), block["block"].as_py()),
            "text": text_idx,
            "rank": texts.ranks[text_idx],
        }
        yield {
            "block": [block["block"].as_py()],
            "probes": [pack(join_keys | doc_columns | probes)],
        }

    return flat_map_rows(blocks, select_probes, "block long, probes binary")


def _flag_probed_keys(
    blocks: DataFrame, n_partitions: int, config: PassageRules
) -> DataFrame:
    """Flag each block's suspect keys by whether any block uses them as a regular `probe` or as a `spare` probe."""
    flag_layout = {"probe": np.bool_, "spare": np.bool_}

    def build_requests(block: Row) -> tuple[np.ndarray, Arrays]:
        keys = Suspects.of(block, config, n_partitions).keys
        probes = unpack(block["probes"])
        flags = np.zeros((2, len(keys)), bool)
        key_idx = np.searchsorted(
            keys, fingerprint_keys(probes["shingle"].view(np.uint64), n_partitions)
        )
        flags[probes["spare"].astype(int), key_idx] = True
        return keys >> 32, {"fingerprint": keys, **dict(zip(flag_layout, flags))}

    def handle_requests(requests: Arrays, _: None) -> Arrays:
        keys = requests["fingerprint"]
        return {
            name: pc.is_in(keys, pa.array(keys[requests[name]])).to_numpy(
                zero_copy_only=False
            )
            for name in flag_layout
        }

    return query_partitions(
        blocks,
        build_requests,
        {"fingerprint": np.uint32, **flag_layout},
        handle_requests,
        flag_layout,
    )


def _build_probe_postings(
    blocks: DataFrame, n_partitions: int, config: PassageRules
) -> DataFrame:
    """Build an inverted index of probed shingles in the suspects, keeping the first posting per shingle and context."""

    def emit_postings(block: Row) -> Iterator[Mapping]:
        suspects = Suspects.of(block, config, n_partitions)
        probe_flags = unpack(block["answers"])
        texts = suspects.texts
        is_probed = (probe_flags["probe"] | probe_flags["spare"])[suspects.places]
        positions = suspects.positions[is_probed]
        text_idx = texts.text_of(positions)
        starts = np.maximum(positions - config.width + 1, texts.bounds[text_idx])
        ends = np.minimum(positions + config.width, texts.bounds[text_idx + 1])
        recurring = (
            count_in_intervals(suspects.recurring(config.width), starts, ends) > 0
        )
        selected = recurring | probe_flags["probe"][suspects.places[is_probed]]
        positions, text_idx, starts, ends = (
            positions[selected],
            text_idx[selected],
            starts[selected],
            ends[selected],
        )

        context = np.zeros(len(positions), np.uint64)
        for idx in (
            positions + offset for offset in range(1 - config.width, config.width)
        ):
            context = context * GOLDEN_GAMMA + texts.shingles.take(idx, mode="clip") * (
                (starts <= idx) & (idx < ends)
            )
        yield {
            "shingle": texts.shingles[positions].view(np.int64),
            "context": context.view(np.int64),
            "recurring": recurring[selected],
            "rank": texts.ranks[text_idx],
            "address": texts.addresses[text_idx],
            "position": positions - texts.bounds[text_idx],
        }

    grouped = flat_map_rows(blocks, emit_postings, POSTING_SCHEMA).groupBy(
        "shingle", "context"
    )
    deduplicated = grouped.agg(
        F.min(struct(*LOCATION_LAYOUT)).alias("holder"),
        F.max("recurring").alias("recurring"),
    )
    return deduplicated.selectExpr(
        "shingle", "explode(array_distinct(array(false, recurring))) AS spare", "holder"
    )


def _resolve_removal_ranges(
    extra_candidates: DataFrame,
    excerpts: DataFrame,
    matches: DataFrame,
    blocks: DataFrame,
    config: PassageRules,
) -> DataFrame:
    """Return the word ranges to remove and their sources, combining `matches` with verified `extra_candidates`.

    If several extra candidates match the same shingle, the earliest source is reported.
    """

    def resolve(runs: pa.Table, block: Row) -> Mapping:
        texts = Shingled.of(block, config)
        verified = runs.filter(runs["source"].is_null())
        verified_starts = verified["start"].to_numpy()
        verified_ends = verified_starts + verified["count"].to_numpy()
        aligned = runs.filter(runs["source"].is_valid())
        run_idx, starts, ends = _match_runs(texts.shingles, aligned, config)

        uncovered = ~_removal_mask(texts, verified_starts, verified_ends, config)
        new_matches = []
        for match in np.lexsort((starts, aligned["source_id"].to_numpy()[run_idx])):
            if uncovered[starts[match] : ends[match]].any():
                uncovered[starts[match] : ends[match]] = False
                new_matches.append(match)

        starts = np.append(verified_starts, starts[new_matches])
        ends = np.append(verified_ends, ends[new_matches])
        in_passage = _in_passage(texts, starts, ends, config)
        sources = pa.concat_tables(
            [verified, aligned.take(run_idx[new_matches])]
        ).filter(in_passage)
        text_idx = texts.text_of(starts[in_passage])
        return {
            "row_key": block["rows"].values.field("row_key").take(text_idx),
            "start": starts[in_passage] - texts.bounds[text_idx],
            "end": ends[in_passage] - texts.bounds[text_idx] + config.shingle_words - 1,
            "source_id": sources["source_id"],
            "source_key": sources["source_key"],
        }

    all_runs = _with_excerpts(extra_candidates, excerpts, config).unionByName(
        matches, allowMissingColumns=True
    )
    return cogroup_with_blocks(all_runs, blocks, resolve, REMOVAL_SCHEMA)


def _in_passage(
    texts: Shingled, starts: np.ndarray, ends: np.ndarray, config: PassageRules
) -> np.ndarray:
    """Return whether each shingle range is part of a passage of at least the minimum length after merging."""
    _, passage_starts, passage_ends = merge_intervals(
        texts.text_of(starts), starts, ends
    )
    return (passage_ends - passage_starts)[
        np.searchsorted(passage_starts, starts, side="right") - 1
    ] >= config.width


def _removal_mask(
    texts: Shingled, starts: np.ndarray, ends: np.ndarray, config: PassageRules
) -> np.ndarray:
    """Return a mask of the shingles covered by passages formed from the given ranges."""
    in_passage = _in_passage(texts, starts, ends, config)
    return (
        coverage_counts(starts[in_passage], ends[in_passage], len(texts.shingles)) > 0
    )


def _match_runs(
    shingles: np.ndarray, runs: pa.Table, config: PassageRules
) -> np.ndarray:
    """Apply `_similar_ranges` to the runs in chunks and concatenate the results."""
    results = [np.zeros((3, 0), np.int64)]
    for offset in range(0, len(runs), CANDIDATES_PER_CHUNK):
        run_idx, starts, ends = _similar_ranges(
            shingles, runs[offset : offset + CANDIDATES_PER_CHUNK], config
        )
        results.append(np.stack([run_idx + offset, starts, ends]))
    return np.concatenate(results, axis=1)


def _similar_ranges(
    shingles: np.ndarray, runs: pa.Table, config: PassageRules
) -> tuple[np.ndarray, ...]:
    """Return the run indices, starts and ends of the `shingles` ranges in subsequences similar to their source."""
    width = config.width
    source = np.frombuffer(b"".join(runs["shingles"].to_pylist()), np.uint64)
    lengths = pc.binary_length(runs["shingles"]).to_numpy() // 8
    positions = concat_ranges(runs["start"].to_numpy(), lengths)
    target = shingles[positions]
    counts = np.maximum(lengths - width + 1, 0)
    run_idx = segment_ids(counts)
    starts = concat_ranges(segment_offsets(lengths)[:-1], counts)

    # Skip the Jaccard computation for identical subsequences and those with too little overlap with the whole run.
    salts = segment_ids(lengths).view(np.uint64)
    shared = pc.is_in(target + salts, pa.array(source + salts)).to_numpy(
        zero_copy_only=False
    )
    similar = count_in_intervals(target == source, starts, starts + width) == width
    to_check = np.flatnonzero(
        ~similar
        & (
            count_in_intervals(shared, starts, starts + width)
            >= config.similarity * width
        )
    )
    left, right = (
        side[starts[to_check, None] + np.arange(width)] for side in (target, source)
    )
    union_size = _distinct_per_row(np.hstack([left, right]))
    similar[to_check] = (
        _distinct_per_row(left) + _distinct_per_row(right) - union_size
        >= config.similarity * union_size
    )

    run_idx, match_starts, match_ends = merge_intervals(
        run_idx[similar], starts[similar], starts[similar] + width
    )
    shared_positions = positions[shared]
    shared_cumsum = segment_offsets(shared)
    return (
        run_idx,
        shared_positions[shared_cumsum[match_starts]],
        shared_positions[shared_cumsum[match_ends] - 1] + 1,
    )


def _distinct_per_row(values: np.ndarray) -> np.ndarray:
    return 1 + np.count_nonzero(np.diff(np.sort(values, axis=1), axis=1), axis=1)


def _aggregate_removals(removals: DataFrame) -> DataFrame:
    """Collect the ranges to remove (`pieces`) and their `source_ids` per `row_key`; both are empty for source-only rows.

    Both are collected as sets, so duplicate rows do not increase their size.
    """
    targets_and_sources = removals.selectExpr(
        "stack(2, row_key, struct(start, end), source_id, source_key, NULL, NULL) AS (row_key, piece, source_id)"
    )
    aggregates = collect_set("piece").alias("pieces"), sort_array(
        collect_set("source_id")
    ).alias("source_ids")
    return allow_skew_join(
        targets_and_sources.groupBy("row_key").agg(*aggregates), "row_key"
    )
