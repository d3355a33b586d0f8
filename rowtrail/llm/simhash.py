"""Near-duplicate document detection using 64-bit SimHash fingerprints and multi-index hashing.

The search follows Norouzi, Punjani and Fleet (2012). A fingerprint is split into segments, each of which keys a hash
table. Two fingerprints that differ in few bits differ in even fewer within at least one segment, so probing a small
Hamming ball per segment finds every neighbour. Candidates are then filtered by their full Hamming distance.
"""

from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rowtrail.llm.components import find_connected_components
from rowtrail.llm.text import ROW_KEY, pack_rows, text_hash, iter_utf8_bytes
from rowtrail.operators.keyed import first_per_key
from rowtrail.operators.lookups import Lookup
from rowtrail.session import register_pickle_by_value
from rowtrail.sources.scratch import materialize

register_pickle_by_value(__name__)

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
BUCKET_KEY = ("segment", "key")


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. ``segments`` and ``crowded_above`` (the bucket split threshold) affect only performance."""

    shingle_words: int = 3
    max_distance: int = 2
    segments: int = 2
    crowded_above: int = 256

    def segment_bits(self, segment: int) -> range:
        return range(
            FINGERPRINT_BITS * segment // self.segments,
            FINGERPRINT_BITS * (segment + 1) // self.segments,
        )

    def radius(self, segment: int) -> int:
        """Return the Hamming search radius for a segment.

        The sum of ``radius + 1`` over all segments exceeds ``max_distance``, so every neighbour is within the radius
        in at least one segment.
        """
        return (self.max_distance - segment) // self.segments


def fingerprint(
    text: Column | str, shingle_words: int = SimHash.shingle_words
) -> Column:
    """Compute the SimHash of the full text. A bit is set if it is set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased. Text shorter than a shingle counts as one shingle. Null or blank text returns zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text, shingle_words)
                for text in iter_utf8_bytes(texts)
            ],
            pa.int64(),
        )

    return F.arrow_udf(fingerprint_batch, "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return ``ROW_KEY``, ``fingerprint``, ``component_id``, ``component_size`` and ``is_first`` for each input row.

    A component is a set of documents connected by fingerprints within ``max_distance`` bits. ``component_id`` is its
    smallest id, and is null only if all its ids are null. ``is_first`` marks rows with the same id and text as the
    component's first row, with ties on id broken by text hash. Null and empty texts have fingerprint zero and so form
    one component. Duplicate rows are all counted and returned. Other columns are ignored. Empty input produces empty
    output.
    """
    fingerprint_col = fingerprint("text", simhash.shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select("doc_id", text_hash(), fingerprint_col))
    # Search only distinct fingerprints, so that exact duplicates collapse into a single node.
    roots = find_connected_components(
        find_near_duplicate_pairs(
            materialize(fingerprints.select("fingerprint").distinct()), simhash
        )
    )
    members_df = roots.join(
        fingerprints.withColumn("node", F.col("fingerprint")),
        ["node"],
        spread_by=ROW_KEY,
    )
    members_df = materialize(
        members_df.select(
            *fingerprints.columns, F.coalesce("root", "node").alias("root")
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), *ROW_KEY)
    groups = (
        members_df.groupBy("root")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    first_key = F.coalesce("first", sort_key)
    return (
        Lookup.store(groups)
        .join(members_df, ["root"], spread_by=ROW_KEY)
        .select(
            *fingerprints.columns,
            first_key["doc_id"].alias("component_id"),
            F.coalesce("size", F.lit(1)).alias("component_size"),
            (first_key == sort_key).alias("is_first"),
        )
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep only the first row of each component from ``find_near_duplicate_groups``, with all columns unchanged.

    Among rows with the same id and text, the one whose JSON representation sorts first is kept.
    """
    duplicates_df = find_near_duplicate_groups(docs, simhash).filter(
        "component_size > 1"
    )
    duplicate_keys = Lookup.store(
        duplicates_df.groupBy(*ROW_KEY, "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    tied_keys = Lookup.store(duplicate_keys.rows.filter("is_first"))
    deduped_df = duplicate_keys.shuffle_join(pack_rows(docs), ROW_KEY, "left_anti")
    if tied_keys.count:
        deduped_df = deduped_df.union(
            first_per_key(
                tied_keys.join(pack_rows(docs), ROW_KEY, "left_semi"),
                ROW_KEY,
                [F.to_json("row")],
            )
        )
    return deduped_df.select("row.*")


def find_near_duplicate_pairs(
    fingerprints: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return every pair ``a``, ``b`` of distinct ``fingerprint`` values within ``max_distance``, at least once."""
    segments = [
        segment for segment in range(simhash.segments) if simhash.radius(segment) >= 0
    ]
    mask = _longs([_bitmask(simhash.segment_bits(segment)) for segment in segments])[
        F.col("segment")
    ]
    flip_masks = F.array(
        *(
            _hamming_ball_masks(simhash.segment_bits(segment), simhash.radius(segment))
            for segment in segments
        )
    )
    segmented_df = fingerprints.select(
        "fingerprint", F.explode(F.lit(segments)).alias("segment")
    )
    entries = segmented_df.select(
        F.col("fingerprint").alias("b"),
        "segment",
        mask.bitwiseAND(F.col("fingerprint")).alias("key"),
    )
    # Hamming distance is symmetric, so only the higher key needs to probe the lower one.
    probes = (
        entries.withColumn("flip", F.explode(flip_masks[F.col("segment")]))
        .filter("key ^ flip <= key")
        .selectExpr(
            "b AS a", "segment", "key ^ flip AS key", "bit_count(flip) AS flipped"
        )
    )
    bucket_sizes = entries.groupBy(*BUCKET_KEY).agg(F.count("*").alias("crowd"))
    skewed_buckets = Lookup.store(
        bucket_sizes.filter(F.col("crowd") > simhash.crowded_above)
    )
    if skewed_buckets.count:
        entries, probes = _split_skewed_buckets(
            entries, probes, skewed_buckets, segments, simhash
        )
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    is_canonical_pair = (F.col("flipped") > 0) | (F.col("a") > F.col("b"))
    return (
        probes.join(entries, list(BUCKET_KEY))
        .filter(is_canonical_pair & distance.between(1, simhash.max_distance))
        .select("a", "b")
    )


def _split_skewed_buckets(
    entries: DataFrame,
    probes: DataFrame,
    skewed_buckets: Lookup,
    segments: list[int],
    simhash: SimHash,
) -> tuple[DataFrame, DataFrame]:
    """Extend the join key of skewed buckets with the bits outside their segment to avoid an all-pairs comparison.

    Entries and probes each enumerate a Hamming ball over those bits. The two radii add up to the probe's remaining
    distance budget, so neighbours still share a key, and the number of entries per key is bounded by the ball's size.
    """
    outside_bits = [
        [
            bit
            for bit in range(FINGERPRINT_BITS)
            if bit not in simhash.segment_bits(segment)
        ]
        for segment in segments
    ]
    outside_mask = _longs([_bitmask(bits) for bits in outside_bits])[F.col("segment")]
    entry_radius = simhash.max_distance // 2
    probe_radii = [
        max(simhash.max_distance - entry_radius - n_flipped, 0)
        for n_flipped in range(simhash.radius(0) + 1)
    ]
    entry_masks = F.array(
        *(_hamming_ball_masks(bits, entry_radius) for bits in outside_bits)
    )
    probe_masks = F.array(
        *(
            F.array(*(_hamming_ball_masks(bits, radius) for radius in probe_radii))
            for bits in outside_bits
        )
    )

    def extend_join_key(
        df: DataFrame, fingerprint_col: str, flip_masks: Column
    ) -> DataFrame:
        flagged_df = skewed_buckets.join(df, BUCKET_KEY, spread_by=[fingerprint_col])
        flagged_df = flagged_df.withColumn(
            "flip", F.explode_outer(F.when(F.isnotnull("crowd"), flip_masks))
        )
        subkey = outside_mask.bitwiseAND(F.col(fingerprint_col)).bitwiseXOR(
            F.col("flip")
        )
        return flagged_df.withColumn(
            "key", F.coalesce(subkey.bitwiseOR(F.col("key")), "key")
        ).select(*df.columns)

    return (
        extend_join_key(entries, "b", entry_masks[F.col("segment")]),
        extend_join_key(probes, "a", probe_masks[F.col("segment")][F.col("flipped")]),
    )


def _bitmask(bits: range | list[int] | tuple[int, ...]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _hamming_ball_masks(bits: range | list[int], radius: int) -> Column:
    """Return an array of all XOR masks that flip at most ``radius`` of the given bits."""
    return _longs(
        [
            _bitmask(flipped)
            for count in range(radius + 1)
            for flipped in combinations(bits, count)
        ]
    )


def _longs(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    tokens = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(tokens[offset:] for offset in range(min(shingle_words, len(tokens))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )
