"""Finding benchmark passages in a corpus even where some words were changed. Built-in functions only.

A spaced seed is a hash of the words under the ones of a mask, so a substitution under a zero does not change it. Seeds
of the benchmark and of the corpus are joined, and each hit proposes an alignment that is then verified word by word.
The corpus's seeds first pass a Bloom filter of fixed size, so few are shuffled however large the benchmark is.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.corpus import (
    row_key,
    semi_join_by_key,
    anti_join_by_key,
    sanitized_text,
)
from starwright.operators.joins import splittable_join
from starwright.sources.scratch import materialize

# The Bloom filter has at most this many 64-bit words, which bounds its broadcast.
_BLOOM_FILTER_WORDS = 1 << 21


def _set_bit_positions(mask: str) -> list[int]:
    return [place for place, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """What counts as a leak: `window` aligned words of which at most `substitutions` differ.

    An item too short for that must occur whole, and one of fewer than `shortest_item` words is no evidence at all.
    Masks that could miss such an overlap are refused.
    """

    window: int = 13
    substitutions: int = 2
    shortest_item: int = 8
    masks: tuple[str, ...] = ("1111101", "1011000111")

    def __post_init__(self) -> None:
        changes = combinations(range(self.window), self.substitutions)
        if not self._hits(self.shortest_item, ()) or not all(
            self._hits(self.window, changed) for changed in changes
        ):
            raise ValueError(f"The masks {self.masks} can miss an overlap")

    def _hits(self, words: int, changed: tuple[int, ...]) -> bool:
        return any(
            all(shift + place not in changed for place in _set_bit_positions(mask))
            for mask in self.masks
            for shift in range(words - len(mask) + 1)
        )


DEFAULT_OVERLAP_CONFIG = OverlapConfig()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = DEFAULT_OVERLAP_CONFIG,
) -> DataFrame:
    """One row per place where a document overlaps an item of `benchmark`, which has `item_id` and `text`.

    Words are runs of letters and digits, compared in lower case. A row has the document's `row_key`, the `item_id`, the
    `start` and `end` of the overlap in the document's words (from 0, end exclusive), and how many words of the item
    are `matched` in that alignment. Null and empty texts overlap nothing, and repeated rows are reported once.

    Either id may be null. Texts of any length are read whole, other columns are ignored, and an empty table gives no
    rows.
    """
    items = benchmark.select("item_id", _word_hashes().alias("words")).filter(
        F.size("words") >= overlap.shortest_item
    )
    items = materialize(
        items.distinct().withColumn("item", F.xxhash64("words")), "items"
    )
    item_seeds = _generate_seeds(
        items.select("item", "words").distinct(), "item", overlap.masks, whole_only=True
    )
    doc_words = docs.select(
        row_key(docs).alias("row_key"), _word_hashes().alias("words")
    )
    doc_seeds = _apply_bloom_filter(
        _generate_seeds(doc_words, "row_key", overlap.masks), item_seeds
    )
    hits = splittable_join(
        doc_seeds, item_seeds.withColumnRenamed("place", "item_place"), "seed"
    )
    shift = F.col("place") - F.col("item_place")
    alignments = materialize(
        hits.select("row_key", "item", shift.alias("shift")).distinct(), "alignments"
    )
    suspects = semi_join_by_key(docs, alignments)
    suspect_words = suspects.select(
        row_key(suspects).alias("row_key"), _word_hashes().alias("doc_words")
    )
    aligned = splittable_join(alignments, items, "item").join(
        suspect_words.dropDuplicates(["row_key"]), "row_key"
    )
    return _verify_alignments(aligned, overlap).distinct()


def leaks_by_document(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = DEFAULT_OVERLAP_CONFIG,
) -> DataFrame:
    """One row per input row: `doc_id`, the `n_items` it leaks, the most `matched_words` of any, and `contaminated`."""
    leaks = (
        find_leaks(docs, benchmark, overlap)
        .groupBy("row_key", "item_id")
        .agg(F.max("matched").alias("matched"))
    )
    totals = leaks.groupBy("row_key").agg(
        F.count("*").alias("n_items"), F.max("matched").alias("matched_words")
    )
    joined = (
        docs.select(row_key(docs).alias("row_key"))
        .join(totals, "row_key", "left")
        .fillna(0)
    )
    return joined.select(
        "row_key.doc_id",
        "n_items",
        "matched_words",
        (F.col("n_items") > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = DEFAULT_OVERLAP_CONFIG,
) -> DataFrame:
    """The rows of `docs`, with all their columns, that leak no item."""
    return anti_join_by_key(docs, find_leaks(docs, benchmark, overlap))


def _word_hashes() -> Column:
    words = F.regexp_extract_all(
        F.lower(sanitized_text()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.transform(words, lambda word: F.xxhash64(word))


def _generate_seeds(
    texts: DataFrame, key: str, masks: tuple[str, ...], whole_only: bool = False
) -> DataFrame:
    """The `seed` of each mask at each `place` of `words`. `whole_only` leaves out masks that reach past the end."""
    place = F.col("place")

    def seed(number: int, mask: str) -> Column:
        hashed = F.xxhash64(
            F.lit(number),
            *(F.get("words", place + step) for step in _set_bit_positions(mask)),
        )
        return (
            F.when(place + len(mask) <= F.size("words"), hashed)
            if whole_only
            else hashed
        )

    placed = texts.select(
        key, "words", F.posexplode_outer("words").alias("place", "word")
    )
    seeds = F.array(*(seed(number, mask) for number, mask in enumerate(masks)))
    return placed.select(key, "place", F.explode_outer(seeds).alias("seed")).filter(
        F.col("seed").isNotNull()
    )


def _apply_bloom_filter(seeds: DataFrame, wanted: DataFrame) -> DataFrame:
    """The `seeds` that pass a Bloom filter of the `wanted` ones, in which a seed sets three bits of one word."""
    slot = F.pmod("seed", F.lit(_BLOOM_FILTER_WORDS))
    one = F.lit(1).cast("bigint")
    places = (
        F.shiftright("seed", shift).bitwiseAND(63).cast("int") for shift in (40, 48, 56)
    )
    bits = reduce(
        Column.bitwiseOR, (F.call_function("shiftleft", one, place) for place in places)
    )
    bloom = wanted.groupBy(slot.alias("slot")).agg(F.bit_or(bits).alias("bits"))
    return seeds.join(
        F.broadcast(bloom),
        [slot == F.col("slot"), F.col("bits").bitwiseAND(bits) == bits],
        "left_semi",
    )


def _verify_alignments(aligned: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Keep the alignments in which enough agreeing words lie within one window."""
    shift = F.col("shift")
    agreeing = F.col("agreeing")
    places = F.transform(
        "words",
        lambda word, place: F.when(word == F.get("doc_words", shift + place), place),
    )
    needed = F.least(F.size("words"), F.lit(overlap.window - overlap.substitutions))
    # Exploding an array of one keeps the optimizer from computing the places anew at each use.
    compared = aligned.withColumn(
        "agreeing", F.explode_outer(F.array(F.array_compact(places)))
    )

    def stretch(first: Column, rank: Column) -> Column:
        last = F.get(agreeing, rank + needed - 1)
        return F.when(
            last - first < overlap.window,
            F.struct(first.alias("first"), last.alias("last")),
        )

    stretches = F.array_compact(F.transform(agreeing, stretch))
    return compared.filter(F.size(stretches) > 0).select(
        "row_key",
        "item_id",
        (shift + F.array_min(stretches["first"])).alias("start"),
        (shift + F.array_max(stretches["last"]) + 1).alias("end"),
        F.size(agreeing).cast("bigint").alias("matched"),
    )
