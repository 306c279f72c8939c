"""Tokenizes texts and splits the token ids into pieces that fit a training sequence."""

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfwatch.llm.arrays import segment_offsets, segment_ids, concat_ranges
from shelfwatch.llm.frames import select_id_and_text
from shelfwatch.llm.words import split_buffer, chunks, concatenate

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

BATCH_BYTES = 4 << 20
CACHED_FRAGMENTS = 800_000
CACHED_FRAGMENT_BYTES = 40
FRAGMENTS_PER_CALL = 2000

# UTF-8 lead bytes of all non-ASCII whitespace characters.
WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


class FragmentEncoder:
    """A caching tokenizer wrapper that produces the same token ids while encoding each distinct word only once.

    A byte-level tokenizer never merges across the start of the space or newline directly before a word, or between a
    lowercase ASCII letter and a following comma or period, so texts are split into fragments at these boundaries. For
    any other kind of tokenizer, each text is a single fragment.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._starts_word, self._ends_word = np.zeros((2, 256), bool)
        self._openings: set[bytes] = set()

        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens", [])
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        unsafe_to_split = any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s,.]", token["content"])
            for token in added_tokens
        )
        if is_byte_level and not (
            pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or unsafe_to_split
        ):
            self._starts_word[ord("!") :] = self._ends_word[ord("a") : ord("z") + 1] = (
                True
            )
            self._starts_word[
                [
                    *WIDE_SPACE_LEADS,
                    *(token["content"].encode()[0] for token in added_tokens),
                ]
            ] = False
            vocab = self._tokenizer.get_vocab()
            affix = config["model"].get("continuing_subword_prefix") or config[
                "model"
            ].get("end_of_word_suffix")
            if (
                vocab.keys() >= set(ByteLevel.alphabet())
                and config["model"].get("type") == "BPE"
                and not affix
            ):
                self._openings = {
                    bytes([sep, lead])
                    for sep in b" \n"
                    for lead in np.flatnonzero(self._starts_word)
                }
                self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
                self._token_bytes[list(vocab.values())] = list(map(len, vocab))
                for token in added_tokens:
                    self._token_bytes[vocab[token["content"]]] = len(
                        token["content"].encode()
                    )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and the offsets that delimit each text."""
        joined, text_offsets = concatenate(texts, ending=b"")
        data = np.frombuffer(joined, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary[space_positions] = self._starts_word[data[space_positions + 1]]
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(",")) | (data[1:] == ord("."))
        )
        is_boundary[before_punctuation + 1] = self._ends_word[data[before_punctuation]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        fragments = split_buffer(data, np.diff(boundaries)).dictionary_encode()
        encoded = pa.array(
            self._ids_of(_as_list(fragments.dictionary)), pa.large_binary()
        ).take(fragments.indices)
        _, byte_offsets, ids = encoded.buffers()
        id_offsets = (
            np.frombuffer(byte_offsets, np.int64, len(encoded) + 1) // ID_TYPE.itemsize
        )
        return (
            np.frombuffer(ids, ID_TYPE, id_offsets[-1]),
            id_offsets[np.searchsorted(boundaries, text_offsets)],
        )

    def _ids_of(self, fragments: list[bytes]) -> list[bytes]:
        if len(self._known) > CACHED_FRAGMENTS:
            # Evict the newest half of the cache, since frequent words tend to be cached early.
            for _ in range(len(self._known) // 2):
                self._known.popitem()
        encoded = list(map(self._known.get, fragments))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for encode, starts_word in (
            (self._encode_joined, True),
            (self._encode_apart, False),
        ):
            to_encode = [
                index
                for index in cache_misses
                if (fragments[index][:2] in self._openings) == starts_word
            ]
            for start in range(0, len(to_encode), FRAGMENTS_PER_CALL):
                batch_indices = to_encode[start : start + FRAGMENTS_PER_CALL]
                batch_ids, token_counts = encode(
                    [fragments[index] for index in batch_indices]
                )
                for index, ids in zip(
                    batch_indices,
                    _as_list(split_buffer(batch_ids, token_counts * ID_TYPE.itemsize)),
                ):
                    encoded[index] = ids
                    if len(fragments[index]) <= CACHED_FRAGMENT_BYTES:
                        self._known[fragments[index]] = ids
        return encoded

    def _encode_apart(self, fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode arbitrary fragments separately, returning a flat array of ids and each fragment's token count."""
        words = [fragment.decode(errors="replace") for fragment in fragments]
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE), np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )

    def _encode_joined(self, fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode word-initial fragments as one text, recovering their boundaries from the token byte lengths.

        Returns the same result as `_encode_apart` in half the time.
        """
        try:
            text = b"".join(fragments).decode()
        except UnicodeDecodeError:
            return self._encode_apart(fragments)
        ids = np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )
        return ids, np.diff(
            np.searchsorted(
                segment_offsets(self._token_bytes[ids]),
                segment_offsets(list(map(len, fragments))),
            )
        )


def _as_list(values: pa.Array) -> list[bytes]:
    """Convert an Arrow binary array to a list via NumPy, which is many times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def tokenize_into_pieces(
    docs: DataFrame,
    max_piece_tokens: int,
    end_id: int,
    tokenizer_file: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the ids into pieces of at most `max_piece_tokens` tokens.

    Returns one row per piece with `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and `ids`
    (little-endian uint32). The tokenizer's JSON file is read on the driver and broadcast; it defaults to the byte-level
    tokenizer in the `TOKENIZER_DIR` directory.

    A null or empty text yields one piece containing only `end_id`. Rows with null or duplicate ids are tokenized too.
    """
    with open(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
        encoding="utf-8",
    ) as file:
        broadcast = docs.sparkSession.sparkContext.broadcast(
            {"definition": file.read()}
        )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its fragment cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = FragmentEncoder(broadcast.value["definition"])
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in chunks(batch["text"], BATCH_BYTES)
        ):
            ids, offsets = broadcast.value["encoder"].encode(rows["text"])
            doc_tokens = np.diff(offsets) + 1
            n_pieces = -(-doc_tokens // max_piece_tokens)
            row_indices = segment_ids(n_pieces)
            starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * max_piece_tokens
            lengths = np.minimum(doc_tokens[row_indices] - starts, max_piece_tokens)
            pieces = split_buffer(
                np.insert(ids, offsets[1:], end_id), lengths * ID_TYPE.itemsize
            )
            columns = [
                rows["id"].take(row_indices),
                starts,
                lengths,
                doc_tokens[row_indices],
                pieces,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return select_id_and_text(docs, id_column, text_column).mapInArrow(tokenize, PIECES)
