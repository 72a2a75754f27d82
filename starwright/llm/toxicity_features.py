"""Dense toxicity features: lexicon densities, second-person proximity, capitalization, punctuation and obfuscation.

Two lexicons are used: a fixed list of insults and a lexicon learned from labels. The learned lexicon stores word
prefixes, so it covers inflected forms and languages that the fixed list does not.
"""

from dataclasses import dataclass
from functools import cache, cached_property
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starwright.llm.arrays import (
    HashGroups,
    lengths_to_offsets,
    flatten_bytes,
    reduce_segments,
    splitmix64_finalize,
    segment_sums,
)
from starwright.llm.words import Words, runs

# Common English insults, and second-person pronouns in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch clown cretin creep dimwit disgusting dumb dumbass filth fool freak fuck fucking garbage idiot
    idiotic imbecile jerk loser lowlife moron moronic pathetic prick scum scumbag shit stupid trash ugly vermin
    worthless
"""
SECOND_PERSON = "you your yours yourself du dich dir dein deine tu toi vous votre tú usted ustedes vosotros"

# Obfuscation characters: substitutes for letters within a word, and fillers inserted between letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "!": "i",
    "$": "s",
    "*": "u",
    "@": "a",
}
FILLER_CHARS = ".-_"

# Word prefixes of these lengths are hashed into a fixed number of buckets, which bounds the learned lexicon's size.
STEM_LENGTHS = range(3, 10)
BUCKET_BITS = 22

# A text adds one to a prefix's count for each distinct word with that prefix, up to this cap.
MAX_EVIDENCE = 5

# Confidence thresholds at which abusive word density is measured. Words in `INSULTS` have confidence 1.
CONFIDENCE_LEVELS = (0.4, 0.6, 0.75, 0.9)

FEATURE_NAMES = (
    "insult_count",
    "insult_density",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "top_confidence",
    *(f"abuse_density_{level}" for level in CONFIDENCE_LEVELS),
)

_OTHER, _LOWER, _UPPER, _PUNCTUATION = range(4)
_MAX_LOOKUP_CODE_POINT = 0xFFFF


@dataclass(frozen=True)
class Lexicon:
    """Learned hash buckets in ascending order, each with its counts from toxic texts and from all training texts."""

    cells: np.ndarray
    toxic: np.ndarray
    total: np.ndarray

    @cached_property
    def places(self) -> np.ndarray:
        """Lookup table from each hash bucket to its 1-based index in the lexicon, or 0 if absent."""
        indices = np.zeros(1 << BUCKET_BITS, np.int32)
        indices[self.cells] = np.arange(1, len(self.cells) + 1)
        return indices


def wilson_lower_bound(toxic, total):
    """Return the Wilson lower bound (z = 2) on the proportion of toxic texts. Accepts arrays or Spark columns."""
    return (toxic + 2 - 2 * (toxic * (total - toxic) / (total + 1e-9) + 1) ** 0.5) / (
        total + 4
    )


class NormalizedTextBatch:
    """A batch of texts represented as characters and as lowercase, deobfuscated words."""

    def __init__(self, texts: pa.Array) -> None:
        kind_table, lower_table, leet_table, is_filler = _build_character_tables()
        code_points = np.frombuffer(
            flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(texts).to_numpy()
        # Append a space to each text so that its last word does not merge with the next text.
        self.chars = np.insert(
            np.minimum(code_points, _MAX_LOOKUP_CODE_POINT),
            np.cumsum(lengths),
            ord(" "),
        ).astype(np.intp)
        self.bounds = lengths_to_offsets(lengths + 1)
        self.kinds = kind_table.take(self.chars)
        normalized = lower_table.take(self.chars)
        is_letter = (self.kinds == _LOWER) | (self.kinds == _UPPER)
        infixes = np.flatnonzero(is_letter[:-2] & ~is_letter[1:-1] & is_letter[2:]) + 1
        substitutions = infixes[leet_table[self.chars[infixes]] != 0]
        # A character only counts as a filler after a single letter, as in "f.o.o.l" but not in "fool.The".
        fillers = infixes[is_filler[self.chars[infixes]] & ~is_letter[infixes - 2]]
        normalized[substitutions], is_letter[substitutions] = (
            leet_table[self.chars[substitutions]],
            True,
        )
        self.disguises = np.diff(
            np.searchsorted(substitutions, self.bounds)
            + np.searchsorted(fillers, self.bounds)
        )
        starts, ends, offsets = runs(
            np.delete(is_letter, fillers),
            self.bounds - np.searchsorted(fillers, self.bounds),
        )
        self.words = Words(
            np.delete(normalized, fillers).view(np.uint8), 2 * starts, 2 * ends, offsets
        )

    @cached_property
    def stems(self) -> tuple[np.ndarray, np.ndarray]:
        """The word index and hash bucket of every word prefix."""
        letters = self.words.data.view(np.uint16)
        starts = self.words.starts // 2
        ends = self.words.ends // 2
        word_ids = np.arange(len(starts))
        hashes = np.zeros(len(starts), np.uint64)
        prefixes = []
        for length in range(1, STEM_LENGTHS.stop):
            active = np.flatnonzero(starts < ends)
            word_ids = word_ids[active]
            starts = starts[active]
            ends = ends[active]
            hashes = splitmix64_finalize(hashes[active] + letters[starts])
            starts = starts + 1
            if length in STEM_LENGTHS:
                prefixes.append((word_ids, (hashes >> 64 - BUCKET_BITS).view(np.int64)))
        return tuple(map(np.concatenate, zip(*prefixes)))

    def evidence(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (bucket, text) pairs, packed as `bucket << 32 | text`, and their capped distinct word counts."""
        word_ids, buckets = self.stems
        is_first = np.zeros(len(self.words), bool)
        is_first[
            HashGroups(
                self.words.hashes() ^ splitmix64_finalize(self.words.owners)
            ).firsts
        ] = True
        pairs, counts = np.unique(
            (buckets << 32 | self.words.owners[word_ids])[is_first[word_ids]],
            return_counts=True,
        )
        return pairs, np.minimum(counts, MAX_EVIDENCE).astype(np.int32)


def features(
    lexicon: Lexicon, texts: pa.Array, labels: pa.Array | None = None
) -> pa.Array:
    """Compute the feature vector of each text, in `FEATURE_NAMES` order.

    Pass `labels` for texts that the lexicon was trained on. Each text's own contribution is then subtracted from the
    counts (leave-one-out), so its features match those of an unseen text.
    """
    batch = NormalizedTextBatch(texts)
    words, hashes = batch.words, batch.words.hashes()
    is_insult, is_pronoun = (
        np.isin(hashes, _hash_word_list(word_list))
        for word_list in (INSULTS, SECOND_PERSON)
    )
    abuse_scores = np.maximum(_word_confidence(lexicon, batch, labels), is_insult)
    n_words = np.maximum(words.counts, 1)
    n_chars = np.diff(batch.bounds)
    columns = [
        words.totals(is_insult),
        words.totals(is_insult) / n_words,
        words.totals(is_pronoun) / n_words,
        _proximity(words, abuse_scores >= CONFIDENCE_LEVELS[-1], is_pronoun),
        segment_sums(batch.kinds == _UPPER, batch.bounds) / n_chars,
        segment_sums(batch.kinds == _PUNCTUATION, batch.bounds) / n_chars,
        segment_sums(batch.chars == ord("!"), batch.bounds) / n_chars,
        batch.disguises / n_words,
        reduce_segments(np.maximum, abuse_scores, words.bounds),
        *(words.totals(abuse_scores >= level) / n_words for level in CONFIDENCE_LEVELS),
    ]
    return pa.FixedSizeListArray.from_arrays(
        np.column_stack(columns).ravel(), len(FEATURE_NAMES)
    )


def _word_confidence(
    lexicon: Lexicon, batch: NormalizedTextBatch, labels: pa.Array | None
) -> np.ndarray:
    """Return each word's maximum confidence over its prefixes, or 0 if it is below the lowest threshold."""
    word_ids, buckets = batch.stems
    indices = lexicon.places[buckets]
    word_ids = word_ids[indices > 0]
    indices = indices[indices > 0] - 1
    toxic = lexicon.toxic[indices]
    total = lexicon.total[indices]
    if labels is not None:
        (pairs, counts), text_ids = batch.evidence(), batch.words.owners[word_ids]
        own_counts = counts[
            np.searchsorted(pairs, lexicon.cells[indices] << 32 | text_ids)
        ]
        toxic = toxic - own_counts * labels.to_numpy()[text_ids]
        total = total - own_counts
    max_confidence = np.zeros(len(batch.words))
    np.maximum.at(max_confidence, word_ids, wilson_lower_bound(toxic, total))
    return np.where(max_confidence >= CONFIDENCE_LEVELS[0], max_confidence, 0)


def _proximity(
    words: Words, is_abusive: np.ndarray, is_pronoun: np.ndarray
) -> np.ndarray:
    """Return 1 / minimum word distance between an abusive word and a second-person pronoun, or 0 if either is absent."""
    matches = np.flatnonzero(is_abusive | is_pronoun)
    left, right = matches[:-1], matches[1:]
    is_pair = (is_pronoun[left] != is_pronoun[right]) & (
        words.owners[left] == words.owners[right]
    )
    proximity = np.zeros(len(words.counts))
    np.maximum.at(proximity, words.owners[right[is_pair]], 1 / (right - left)[is_pair])
    return proximity


@cache
def _hash_word_list(listed: str) -> np.ndarray:
    return NormalizedTextBatch(pa.array([listed])).words.hashes()


@cache
def _build_character_tables() -> tuple[np.ndarray, ...]:
    characters = list(map(chr, range(_MAX_LOOKUP_CODE_POINT + 1)))
    kinds = {"L": _LOWER, "M": _LOWER, "P": _PUNCTUATION, "S": _PUNCTUATION}
    return (
        np.array(
            [
                _UPPER if c.isupper() else kinds.get(category(c)[0], _OTHER)
                for c in characters
            ],
            np.uint8,
        ),
        np.array([ord(c.lower()[0]) for c in characters], np.uint16),
        np.array([ord(LEETSPEAK_MAP.get(c, "\0")) for c in characters], np.uint16),
        np.array([c in FILLER_CHARS for c in characters]),
    )
