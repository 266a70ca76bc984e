"""SentencePiece encoding with deterministic BPE-dropout, and lossless decoding.

The encoder tracks candidate merges of adjacent pieces and applies them in priority order. With
dropout (Provilkov et al., "BPE-Dropout", 2020) some candidates are skipped, which varies the
segmentation. Dropout uses a keyed hash instead of a random number generator, so a retried task
produces the same tokens regardless of how the rows are partitioned.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.ragged import Ragged, chunks, offsets_of
from emberline.llm.steps import release_memory, unique_column_name, use_small_batches
from emberline.llm.vocabulary import NO_PIECE, Vocabulary

# Runs up to this length are merged in vectorised passes; each longer run uses its own heap.
SHORT_RUN = 48

_CHUNK_CHARACTERS = 1 << 17
_SEGMENT = re.compile(r".{1,65536} *[^ ]*", re.DOTALL)
_SENTINEL = 1 << 62
_LOW_32, _LOW_64 = (1 << 32) - 1, (1 << 64) - 1

# The increment and multipliers of the SplitMix64 generator.
_STRIDE = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def encode(
    documents: DataFrame, vocabulary: Vocabulary, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize each `text` in full, adding `token_ids`, `n_tokens` and `is_lossless`.

    `is_lossless` is true if the ids decode back to the text. A candidate merge is skipped with
    probability `dropout`, based on a hash of `seed`, `doc_id`, its position and its piece id; use a
    different seed for each epoch. Ties between candidates go to the leftmost. Without dropout the
    ids match SentencePiece, except that a literal U+2581 uses byte fallback, since it would
    otherwise decode to a space.

    No shuffle is required. Null text yields null ids and empty text an empty array. Duplicate rows
    get identical ids, and a null `doc_id` is a valid hash key. Existing columns with the three
    output names are overwritten; all other columns and all rows are preserved.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout must lie between 0 and 1.")
    use_small_batches(documents.sparkSession)

    @F.arrow_udf("token_ids array<int>, is_lossless boolean")
    def encode_and_verify(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary, dropout)
        spellings = pa.array(vocabulary.spellings)
        for texts, keys in batches:
            ids = encoder.encode(texts, keys.to_numpy().view(np.uint64))
            is_lossless = pc.equal(
                _decode_ids(ids, spellings), texts.cast(pa.binary())
            ).fill_null(True)
            yield pa.StructArray.from_arrays(
                [ids, is_lossless], ["token_ids", "is_lossless"]
            )
        release_memory()

    hash_key = F.xxhash64(F.lit(seed), "doc_id")
    temp_col = unique_column_name(documents, "encoded")
    output_columns = {
        "token_ids": F.col(temp_col).token_ids,
        "n_tokens": F.array_size(F.col(temp_col).token_ids).cast("long"),
        "is_lossless": F.col(temp_col).is_lossless,
    }
    encoded = documents.withColumn(
        temp_col, encode_and_verify(F.make_valid_utf8("text"), hash_key)
    )
    return encoded.withColumns(output_columns).drop(temp_col)


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to the original text, regardless of the dropout used to encode it.

    Control tokens decode to an empty string, and invalid UTF-8 bytes become U+FFFD. The result is
    null if the array is null or contains a null or out-of-vocabulary id.
    """
    spellings = vocabulary.spellings

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup_table = pa.array(spellings)
        return (_decode_ids(id_lists, lookup_table) for id_lists in batches)

    return F.make_valid_utf8(decode_batches(token_ids).cast("string"))


def _decode_ids(id_lists: pa.Array, spellings: pa.Array) -> pa.Array:
    """Decode each list of ids to bytes and strip the leading space added during encoding."""
    ids = id_lists.flatten()
    is_in_vocabulary = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(spellings)))
    pieces = spellings.take(pc.if_else(is_in_vocabulary, ids, None))
    offsets = offsets_of(id_lists.value_lengths().fill_null(0).to_numpy())
    piece_lists = pa.ListArray.from_arrays(offsets, pieces, mask=id_lists.is_null())
    return pc.replace_substring_regex(pc.binary_join(piece_lists, b""), "^ ", "")


class Encoder:
    """Batch BPE encoder. A run is a span of symbols whose boundaries no merge can cross."""

    def __init__(self, vocabulary: Vocabulary, dropout: float):
        self.vocabulary = vocabulary
        self.skip_below = round(dropout * 2**53)
        self.pairs = pd.Index(vocabulary.pairs)
        # Looking up an unknown pair returns index -1, which selects these trailing sentinels.
        self.merged = np.append(vocabulary.merged, NO_PIECE)
        self.priority = np.where(
            self.merged < 0, _SENTINEL, vocabulary.ranks[self.merged] << 32
        )
        self.piece_of = np.full(0x110000, NO_PIECE)
        self.piece_of[list(vocabulary.characters)] = list(
            vocabulary.characters.values()
        )

    def encode(self, texts: pa.Array, keys: np.ndarray) -> pa.Array:
        """Encode a batch, splitting long texts at word boundaries to bound working memory."""
        split_texts = [
            _SEGMENT.findall(f" {text}") if text else [] for text in texts.to_pylist()
        ]
        segments = [segment for parts in split_texts for segment in parts]
        rows = Ragged(
            np.arange(len(segments)), offsets_of([len(parts) for parts in split_texts])
        )
        segment_indices = (rows.values - rows.offsets[rows.owners]).view(np.uint64)
        segment_keys = keys[rows.owners] + (segment_indices << 32)

        ids = [np.empty(0, np.int32)]
        lengths = [np.empty(0, int)]
        for chunk in chunks(
            np.array([len(segment) for segment in segments]), _CHUNK_CHARACTERS
        ):
            encoded = self._encode_segments(segments[chunk], segment_keys[chunk])
            ids.append(encoded.values.astype(np.int32))
            lengths.append(encoded.lengths)
        offsets = offsets_of(np.concatenate(lengths))[rows.offsets]
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(ids), mask=texts.is_null()
        )

    def is_skipped(self, position_key, piece):
        """Return whether dropout skips a merge. Accepts Python integers or unsigned arrays.

        `position_key` is the segment's hash key plus the symbol's position.
        """
        hashed = (position_key * _STRIDE + piece) & _LOW_64
        hashed = ((hashed ^ hashed >> 30) * _FIRST_MIX) & _LOW_64
        hashed = ((hashed ^ hashed >> 27) * _SECOND_MIX) & _LOW_64
        return hashed >> 11 < self.skip_below

    def _encode_segments(self, segments: list[str], keys: np.ndarray) -> Ragged:
        symbols = self._first_symbols(segments)
        values = symbols.values
        position_keys = np.repeat(
            keys - symbols.offsets[:-1].view(np.uint64), symbols.lengths
        )
        position_keys += np.arange(len(values), dtype=np.uint64)

        pair_indices = np.append(self._find(values[:-1], values[1:]), -1)
        ends = np.flatnonzero(pair_indices < 0) + 1
        lengths = np.diff(ends, prepend=0)
        starts = ends - lengths
        for start, end in zip(starts[lengths > SHORT_RUN], ends[lengths > SHORT_RUN]):
            run = slice(start, end)
            values[run] = self._merge_long_run(
                values[run].tolist(), int(position_keys[start])
            )
            pair_indices[run] = -1
        self._merge_short_runs(values, pair_indices, starts[lengths > 1], position_keys)
        return symbols.where(
            (values != NO_PIECE) & (values != self.vocabulary.separator)
        )

    def _first_symbols(self, segments: list[str]) -> Ragged:
        """Map characters to piece ids with byte fallback, ending each segment with a separator."""
        code_points = np.frombuffer(
            " ".join([*segments, ""]).encode("utf-32-le"), np.uint32
        )
        offsets = offsets_of([len(segment) + 1 for segment in segments])
        symbols = self.piece_of[code_points]
        symbols[offsets[1:] - 1] = self.vocabulary.separator
        unknown = np.flatnonzero(symbols == NO_PIECE)
        if len(unknown):
            widths = np.ones(len(symbols), int)
            widths[unknown] += np.searchsorted(
                [0x7F, 0x7FF, 0xFFFF], code_points[unknown]
            )
            utf8_bytes = code_points[unknown].tobytes().decode("utf-32-le").encode()
            symbols = np.repeat(symbols, widths)
            offsets = offsets_of(widths)[offsets]
            symbols[symbols == NO_PIECE] = self.vocabulary.byte_pieces[list(utf8_bytes)]
        return Ragged(symbols, offsets)

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left * self.vocabulary.size + right)

    def _merge_short_runs(
        self,
        symbols: np.ndarray,
        pair_indices: np.ndarray,
        starts: np.ndarray,
        position_keys: np.ndarray,
    ) -> None:
        """Merge short runs in place. Each pass applies or skips the best candidate in every run."""
        positions = np.arange(len(symbols))
        prev_pos, next_pos = positions - 1, positions + 1
        prev_pos[0] = positions[-1]
        priorities = self.priority[pair_indices] | positions
        while len(starts):
            best = np.minimum.reduceat(priorities, starts)
            active = np.flatnonzero(best < _SENTINEL)
            starts = starts[active]
            left = best[active] & _LOW_32
            priorities[left] = _SENTINEL
            pieces = self.merged[pair_indices[left]]
            accepted = np.flatnonzero(
                ~self.is_skipped(position_keys[left], pieces.view(np.uint64))
            )
            left, pieces = left[accepted], pieces[accepted]

            right = next_pos[left]
            before, after = prev_pos[left], next_pos[right]
            symbols[left], symbols[right], priorities[right] = (
                pieces,
                NO_PIECE,
                _SENTINEL,
            )
            next_pos[left], prev_pos[after] = after, left
            for pos, *pair in (
                (before, symbols[before], pieces),
                (left, pieces, symbols[after]),
            ):
                pair_indices[pos] = candidates = self._find(*pair)
                priorities[pos] = self.priority[candidates] | pos

    def _merge_long_run(self, symbols: list[int], start_key: int) -> list[int]:
        """Merge one run in O(n log n) using a heap, in the same priority order as short runs."""
        symbols = [*symbols, self.vocabulary.separator]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            pair = symbols[left] * self.vocabulary.size + symbols[right]
            piece = (
                int(self.merged[self.pairs.get_loc(pair)])
                if pair in self.pairs
                else NO_PIECE
            )
            if piece != NO_PIECE:
                rank = int(self.vocabulary.ranks[piece])
                heapq.heappush(heap, (rank, left, right, next_pos[right], piece))

        for position in range(len(symbols) - 2):
            push_candidate(position, position + 1)
        while heap:
            _, left, right, after, piece = heapq.heappop(heap)
            is_current = symbols[left] != NO_PIECE and (
                next_pos[left],
                next_pos[right],
            ) == (right, after)
            if is_current and not self.is_skipped(start_key + left, piece):
                symbols[left], symbols[right] = piece, NO_PIECE
                next_pos[left], prev_pos[after] = after, left
                push_candidate(prev_pos[left], left)
                push_candidate(left, after)
        return symbols[:-1]
