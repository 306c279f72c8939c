"""Packs tokenized documents into training sequences with little padding by solving a cutting-stock problem.

Spark builds a histogram of piece lengths. A linear program over that histogram selects patterns of lengths that fill a
sequence, and each piece is assigned a slot based on its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfwatch.llm.cutting_stock import Pattern, length_ceilings, plan_patterns
from shelfwatch.llm.frames import ScratchSpace, temp_column_name, rank_within_groups
from shelfwatch.llm.tokens import ID_TYPE
from shelfwatch.operators.frames import create_local_df
from shelfwatch.sources.store import quoted

SEQUENCE_TOKENS = 2048

# Maximum constraints in the linear program. With more distinct lengths, those that add the least padding are rounded up.
LENGTH_CLASSES = 256

PLACEMENT_SCHEMA = (
    "size int, first_rank long, end_rank long, per_sequence long, first_sequence long"
)


def pack_pieces(
    pieces: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    length_classes: int = LENGTH_CLASSES,
) -> DataFrame:
    """Assign each piece (`doc_id`, `start`, `length`) a `sequence_id` and an `offset` within it, both contiguous from 0.

    Pieces are never split further, so a document that fits in a sequence stays intact. The layout is computed from
    lengths alone; token ids and other columns are shuffled only for the final join. Only the histogram is collected,
    and the broadcast tables have one row per length, or per pattern and length.

    Pieces of equal length are ranked by id and content hash. Duplicate pieces and pieces with a null id each get their
    own slot. Raises ValueError if a length is null, below 1 or above `sequence_tokens`.
    """
    scratch = ScratchSpace(pieces.sparkSession, "packing")
    row_id_col = temp_column_name()
    hash_col = temp_column_name()
    pieces = pieces.drop("sequence_id", "offset")
    content_hash = xxhash64(
        *(quoted(name) for name, dtype in pieces.dtypes if "map<" not in dtype)
    )
    staged = scratch.save(
        pieces.withColumns(
            {row_id_col: monotonically_increasing_id(), hash_col: content_hash}
        )
    )
    lengths = staged.select(
        col(row_id_col).alias("piece"), "doc_id", col(hash_col).alias("tie"), "length"
    )
    layout = scratch.save(
        _assign_placements(lengths, sequence_tokens, length_classes, scratch)
    )
    # Use a shuffle hash join to avoid sorting the wide rows.
    return staged.join(
        layout.withColumnRenamed("piece", row_id_col).hint("shuffle_hash"), row_id_col
    ).drop(row_id_col, hash_col)


def _assign_placements(
    lengths: DataFrame, sequence_tokens: int, length_classes: int, scratch: ScratchSpace
) -> DataFrame:
    """Compute the `sequence_id` and `offset` of each `piece`."""
    spark = lengths.sparkSession
    valid_length = when(col("length").between(1, sequence_tokens), col("length"))
    histogram = dict(lengths.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length of 1 to {sequence_tokens}"
        )
    ceilings = length_ceilings(histogram, length_classes)
    demand = Counter()
    for length, count in histogram.items():
        demand[ceilings[length]] += count
    sizes = create_local_df(
        spark,
        ({"length": n, "size": size} for n, size in ceilings.items()),
        "length long, size int",
    )
    placements = create_local_df(
        spark,
        _iter_placements(plan_patterns(demand, sequence_tokens)),
        PLACEMENT_SCHEMA,
    )

    ranked = rank_within_groups(
        lengths.join(broadcast(sizes), "length"), ["size"], ["doc_id", "tie"], scratch
    )
    matched = ranked.join(broadcast(placements), "size").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    assigned = matched.withColumn(
        "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
    )
    cumulative_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    offset = F.sum("length").over(cumulative_window) - col("length")
    return assigned.select("piece", "sequence_id", offset.alias("offset"))


def assemble_sequences(
    packed: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Build one row per sequence with `n_tokens`, `ids` padded to full length, and `pieces` for attention masks.

    Empty input produces no sequences. A piece that was packed twice appears in both of its slots.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded = rpad(
        ids,
        sequence_tokens * ID_TYPE.itemsize,
        lit(pad_id.to_bytes(ID_TYPE.itemsize, "little")),
    )
    pieces = transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id", "n_tokens", padded.alias("ids"), pieces.alias("pieces")
    )


def _iter_placements(plan: Mapping[Pattern, int]) -> Iterator[dict[str, int]]:
    """Yield the range of piece ranks assigned to each size in each pattern."""
    next_rank: Counter[int] = Counter()
    next_sequence_id = 0
    for pattern, num_sequences in sorted(plan.items(), reverse=True):
        for size, per_sequence in Counter(pattern).items():
            ranks = {
                "first_rank": next_rank[size],
                "end_rank": next_rank[size] + num_sequences * per_sequence,
            }
            yield {
                "size": size,
                **ranks,
                "per_sequence": per_sequence,
                "first_sequence": next_sequence_id,
            }
            next_rank[size] = ranks["end_rank"]
        next_sequence_id += num_sequences
