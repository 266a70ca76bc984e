"""Language identification by cross-parsing.

A text is greedily split into the longest phrases that occur in a language's reference text. The
fewer phrases it needs, the lower its cross entropy under that language (Ziv and Merhav, "A Measure
of Relative Entropy Between Individual Sequences", 1993). A suffix automaton of the reference text
finds the phrases with one transition per byte.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.shapes import prevent_inlining
from emberline.llm.ragged import Ragged, chunks, in_one_piece, offsets_of
from emberline.llm.steps import (
    release_memory,
    materialise,
    unique_column_name,
    use_small_batches,
)
from emberline.operators.ranking import top_k_per_group
from emberline.session import collect_bounded, create_local_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 200

# Texts are split into fixed-size lanes for vectorised parsing, so a phrase cannot span two lanes.
LANE_BYTES = 256

_CHUNK_BYTES = 5 << 20
_LETTER = r"\p{L}"
_PASSAGE = r"[^\n]{1,200}"
_PADDING, _SPACE = 0, ord(" ")
_PUNCTUATION_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)
)
_PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "bits_per_byte": "double",
}


class SuffixAutomaton(NamedTuple):
    """The suffix automaton of a reference text. Each edge is (state, byte, next state)."""

    n_bytes: int
    edges: np.ndarray

    @classmethod
    def of(cls, reference_text: bytes) -> SuffixAutomaton:
        """Build the automaton online, as in Blumer et al. (1985). State 0 is the initial state."""
        transitions = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        last = 0
        for byte in reference_text:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = transitions[state][byte]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte] = clone
                    state = suffix_links[state]
        edges = [
            (state, *transition)
            for state, outgoing in enumerate(transitions)
            for transition in outgoing.items()
        ]
        return cls(len(reference_text), np.array(edges, np.int32))

    @property
    def bits_per_phrase(self) -> float:
        """Bits needed to encode a phrase as either a reference text offset or a literal byte."""
        return math.log2(self.n_bytes + 256)

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the greedy longest-match phrases in each lane (a column of bytes)."""
        transitions, byte_to_column = self._step_table()
        rows = np.frombuffer(
            lanes.tobytes().translate(byte_to_column), np.uint8
        ).reshape(lanes.shape)
        entries = np.zeros(lanes.shape[1], np.int32)
        n_phrases = np.zeros_like(entries)
        for row in rows:
            entries = transitions.take((entries >> 1) + row)
            n_phrases += entries & 1
        return n_phrases

    def _step_table(self) -> tuple[np.ndarray, bytes]:
        """Build the flattened transition table and its byte-to-column mapping.

        Each entry is twice the offset of the next state's row, plus 1 if a new phrase begins. Row 0
        is the state before any phrase. Column 0 is for padding, and column 1 for unseen bytes.
        """
        states, labels, targets = self.edges.T
        alphabet = np.flatnonzero(np.bincount(labels))
        width = len(alphabet) + 2
        byte_to_column = np.ones(256, np.uint8)
        byte_to_column[_PADDING], byte_to_column[alphabet] = 0, np.arange(2, width)
        columns = byte_to_column[labels]
        entries = (targets + 1) * (2 * width)

        new_phrase_row = np.ones(width, np.int32)
        new_phrase_row[0], new_phrase_row[columns[states == 0]] = (
            0,
            entries[states == 0] + 1,
        )
        transitions = np.tile(new_phrase_row, targets.max() + 2)
        transitions[(states + 1) * width + columns] = entries
        return transitions, byte_to_column.tobytes()


def normalise_texts(texts: pa.Array) -> Ragged:
    """Convert texts to space-padded lowercase UTF-8, collapsing ASCII non-letters to one space."""
    lowered = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    padded = Ragged.from_bytes(
        pc.binary_join_element_wise("", lowered, "", " "), np.uint8
    )
    values = np.frombuffer(
        padded.values.tobytes().translate(_PUNCTUATION_TO_SPACES), np.uint8
    )
    keep_mask = (values != _SPACE) | (np.roll(values, 1) != _SPACE)
    keep_mask[padded.offsets[:-1]] = True
    lengths = np.add.reduceat(keep_mask, padded.offsets[:-1], dtype=np.int32)
    return Ragged(values[keep_mask], offsets_of(lengths))


def train_language_models(
    documents: DataFrame,
    texts_per_language: int = 1000,
    max_reference_bytes: int = 64_000,
) -> dict[str, SuffixAutomaton]:
    """Train one suffix automaton per `lang` on a bounded sample of its `text` values.

    The sample is the `texts_per_language` distinct texts with the smallest hashes. Their distinct
    passages form a reference text of at most `max_reference_bytes`; passages that occur under
    several labels are treated as boilerplate and ranked last. Rows with no label or no letters are
    ignored, and neither row order nor duplicates affect the result. Raises an error if there are
    more than `MAX_LANGUAGES` labels.
    """
    labelled = documents.where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    ).select(F.col("lang").cast("string"), "text", F.xxhash64("text").alias("draw"))
    hash_cutoffs = _sample_hash_cutoffs(labelled, texts_per_language)
    passage_array = F.regexp_extract_all(F.make_valid_utf8("text"), F.lit(_PASSAGE), 0)
    passages = (
        labelled.join(F.broadcast(hash_cutoffs), "lang")
        .where("draw <= last_draw")
        .select("lang", F.explode(passage_array).alias("passage"))
        .where(F.col("passage").rlike(_LETTER))
        .groupBy("passage")
        .agg(F.collect_set("lang").alias("labels"))
        .selectExpr("passage", "size(labels) AS n_labels", "explode(labels) AS lang")
    )
    order_by = ["n_labels", F.xxhash64("passage")]
    top_passages = top_k_per_group(
        passages, ["lang"], order_by, math.ceil(max_reference_bytes / 64)
    )

    def build_model(group: pa.Table) -> pa.Table:
        normalised = normalise_texts(in_one_piece(group.sort_by("rank")["passage"]))
        n_bytes, edges = SuffixAutomaton.of(
            normalised.values[:max_reference_bytes].tobytes()
        )
        return pa.table(
            {
                "lang": group["lang"][:1],
                "n_bytes": [n_bytes],
                "edges": [edges.tobytes()],
            }
        )

    models_df = top_passages.groupBy("lang").applyInArrow(
        build_model, "lang string, n_bytes long, edges binary"
    )
    return {
        lang: SuffixAutomaton(n_bytes, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for lang, n_bytes, edges in sorted(models_df.collect())
    }


def _sample_hash_cutoffs(labelled: DataFrame, n_texts: int) -> DataFrame:
    """Return the sampling cutoff per `lang`: the max of its `n_texts` smallest distinct hashes."""
    hashes = materialise(labelled.select("lang", "draw").distinct())
    counts = collect_bounded(hashes.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    counts_df = create_local_dataframe(
        labelled.sparkSession, counts, "lang string, n_draws long"
    )
    # Hashes are uniformly distributed, so only the lowest few need to be shuffled for ranking.
    is_candidate = (F.col("draw") / 2.0**64 + 0.5) * F.col(
        "n_draws"
    ) <= 1.5 * n_texts + 20
    candidates = hashes.join(F.broadcast(counts_df), "lang").where(is_candidate)
    sampled = top_k_per_group(candidates, ["lang"], ["draw"], n_texts)
    return sampled.groupBy("lang").agg(F.max("draw").alias("last_draw"))


def identify_languages(
    documents: DataFrame, models: dict[str, SuffixAutomaton]
) -> DataFrame:
    """Predict the language that encodes each full `text` in the fewest bits, without a shuffle.

    `lang_pred` is the predicted language; ties go to the name that sorts first. `score` is its
    normalised likelihood, where each phrase saved doubles the odds. `bits_per_byte` is the cross
    entropy; above 8, no model encodes the text more compactly than its raw bytes. Texts that are
    null or have no letters get `und` with a score of 0, as do all texts if `models` is empty. Every
    row gets a prediction, including duplicates. Existing columns with these three names are
    overwritten and all others are preserved.
    """
    use_small_batches(documents.sparkSession)

    @F.arrow_udf(
        ", ".join(
            f"{name} {data_type}" for name, data_type in _PREDICTION_FIELDS.items()
        )
    )
    def predict(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy() + LANE_BYTES
        predictions = [
            _predict(texts[chunk], models) for chunk in chunks(sizes, _CHUNK_BYTES)
        ]
        release_memory()
        return pa.concat_arrays(predictions)

    text = F.make_valid_utf8("text")
    prediction_col = unique_column_name(documents, "prediction")
    return (
        documents.withColumn(prediction_col, prevent_inlining(predict(text)))
        .withColumns({name: F.col(prediction_col)[name] for name in _PREDICTION_FIELDS})
        .drop(prediction_col)
    )


def filter_known_languages(
    documents: DataFrame,
    models: dict[str, SuffixAutomaton],
    min_score: float = 0.3,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep documents that `identify_languages` assigns a trained language with enough confidence.

    The input columns are preserved, and a null `lang` is filled with the prediction.
    """
    rows = documents.select("text", F.struct("*").alias("row"))
    is_known = (
        (F.col("lang_pred") != UNDETERMINED)
        & (F.col("score") >= min_score)
        & (F.col("bits_per_byte") <= max_bits_per_byte)
    )
    row_with_lang = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    identified = identify_languages(rows, models).where(is_known)
    return identified.select(row_with_lang.alias("row")).select("row.*")


def _predict(texts: pa.Array, models: dict[str, SuffixAutomaton]) -> pa.Array:
    languages = sorted(models)
    best_indices = np.full(len(texts), -1)
    scores = np.zeros(len(texts))
    entropies = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
    valid_rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
    if languages and len(valid_rows):
        normalised = normalise_texts(texts.filter(has_letter))
        lanes, lane_offsets = _pack_into_lanes(normalised)
        bits_per_phrase = np.array([models[lang].bits_per_phrase for lang in languages])
        phrase_counts = [
            np.add.reduceat(models[lang].count_phrases(lanes), lane_offsets)
            for lang in languages
        ]
        bits = bits_per_phrase[:, None] * phrase_counts
        best_indices[valid_rows], min_bits = bits.argmin(axis=0), bits.min(axis=0)
        scores[valid_rows] = 1 / np.exp2(
            (min_bits - bits) / bits_per_phrase.mean()
        ).sum(axis=0)
        entropies[valid_rows] = min_bits / normalised.lengths
    predicted = pa.array(
        np.array([*languages, UNDETERMINED], object)[best_indices], pa.string()
    )
    columns = [predicted, pa.array(scores), pa.array(entropies, mask=best_indices < 0)]
    return pa.StructArray.from_arrays(columns, list(_PREDICTION_FIELDS))


def _pack_into_lanes(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as padded columns of `LANE_BYTES`, and each text's first column index."""
    offsets = offsets_of(-(-texts.lengths // LANE_BYTES))
    lane_lengths = np.full(offsets[-1], LANE_BYTES, np.int16)
    lane_lengths[offsets[1:] - 1] = (texts.lengths - 1) % LANE_BYTES + 1
    lanes = np.full((len(lane_lengths), LANE_BYTES), _PADDING, np.uint8)
    lanes[np.arange(LANE_BYTES, dtype=np.int16) < lane_lengths[:, None]] = texts.values
    return np.ascontiguousarray(lanes.T), offsets[:-1]
