"""Detects benchmark contamination in training documents, including near matches with substituted words.

A spaced seed is a hash of the words at the 1 positions of a mask such as ``111010101``; words at the 0 positions are
ignored. Documents and benchmark items are joined on seed, and the context around each hit is compared. A bounded-size
bitmap of the benchmark seeds filters out nearly all corpus seeds map-side, before the join.
"""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtrail.llm.text import (
    ROW_KEY,
    split_batches_by_size,
    iter_decoded_texts,
    hash_at_offsets,
    hash_words,
    pack_rows,
    text_hash,
)
from rowtrail.operators.lookups import Lookup
from rowtrail.session import register_pickle_by_value
from rowtrail.sources.scratch import materialize

register_pickle_by_value(__name__)

TOKEN_PATTERN = re.compile(r"\w+")
BATCH_BYTES = 1 << 19
BITMAP_BITS_PER_SEED = 4096
MAX_BITMAP_BITS = 1 << 28
SEED_SCHEMA = "seed long, context array<long>, n_words long"


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed settings. An overlap is ``window`` consecutive words with at most ``substitutions`` mismatches.

    Construction validates that the masks detect every such window, regardless of where the substitutions occur.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = (
        "111111",
        "11001111",
        "111010101",
        "1101001011",
        "110100010011",
    )

    def __post_init__(self):
        if not self.substitutions < self.window <= 30:
            raise ValueError(
                "the window must be longer than its substitutions and at most 30 words"
            )
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.offsets
            for start in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(substituted) for positions in placements):
                raise ValueError(
                    f"no mask finds a window with substitutions at {substituted}"
                )

    @property
    def offsets(self) -> list[list[int]]:
        return [
            [i for i, digit in enumerate(mask) if digit == "1"] for mask in self.masks
        ]

    @property
    def context(self) -> range:
        """Word offsets, relative to the start of a seed, that span every window containing the seed."""
        return range(min(map(len, self.masks)) - self.window, self.window)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlapping document (``ROW_KEY``) and ``item_id``, with the best window's ``matched_words``.

    Matching ignores case and punctuation. Positions past the end of a text count as substitutions. Items too short to
    reach the match threshold must match in full. Items shorter than every mask never match, since such short phrases
    are too common to indicate contamination. Null texts are treated as empty. Duplicate rows on either side count once.
    """
    item_seeds = _explode_seeds(benchmark.select("item_id", "text"), seeds, bitmap=None)
    seed_lookup = Lookup.store(
        item_seeds.selectExpr(
            "seed", "item_id", "context AS item_context", "n_words AS item_words"
        )
    )
    bitmap = docs.sparkSession.sparkContext.broadcast(_build_seed_bitmap(seed_lookup))
    candidates = materialize(
        _explode_seeds(docs.select("doc_id", text_hash(), "text"), seeds, bitmap).drop(
            "n_words"
        )
    )
    hits = seed_lookup.join(candidates, ["seed"], "inner", spread_by=ROW_KEY)
    best_matches = (
        hits.withColumn("agreement", _match_bitmask(seeds))
        .groupBy(*ROW_KEY, "item_id", "item_words")
        .agg(F.max(_max_window_matches(seeds)).alias("matched_words"))
    )
    min_matches = F.least("item_words", F.lit(seeds.window - seeds.substitutions))
    return best_matches.filter(F.col("matched_words") >= min_matches).drop("item_words")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` matched and the maximum ``matched_words`` for each input row.

    Each row is evaluated on its own full text, even if its id is null or duplicated. Other columns are ignored. An
    empty benchmark flags nothing, and empty input produces empty output.
    """
    aggregations = F.count("*").alias("n_items"), F.max("matched_words").alias(
        "matched_words"
    )
    overlap_stats = Lookup.store(
        find_overlaps(docs, benchmark, seeds).groupBy(*ROW_KEY).agg(*aggregations)
    )
    flagged = overlap_stats.join(docs.select("doc_id", text_hash()), ROW_KEY).fillna(
        0, ["n_items", "matched_words"]
    )
    return flagged.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "matched_words",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, leaving all columns unchanged."""
    contaminated_keys = Lookup.store(
        find_overlaps(docs, benchmark, seeds).select(*ROW_KEY).distinct()
    )
    return contaminated_keys.join(pack_rows(docs), ROW_KEY, "left_anti").select("row.*")


def _match_bitmask(seeds: SpacedSeeds) -> Column:
    """Build a bitmask of the context positions where both texts have the same word, excluding padding."""
    bit_exprs = (
        f"IF(context[{i}] = item_context[{i}] AND context[{i}] != 0, {1 << i}L, 0L)"
        for i in range(len(seeds.context))
    )
    return F.expr(" | ".join(bit_exprs))


def _max_window_matches(seeds: SpacedSeeds) -> Column:
    window_masks = (
        ((1 << seeds.window) - 1) << start
        for start in range(len(seeds.context) - seeds.window + 1)
    )
    return F.array_max(
        F.array(
            *(F.bit_count(F.col("agreement").bitwiseAND(mask)) for mask in window_masks)
        )
    )


def _build_seed_bitmap(seed_lookup: Lookup) -> np.ndarray:
    """Set one bit per seed in a bitmap capped at 32 MiB. Larger benchmarks just add false positives to the join input."""
    n_bits = min(
        1 << (max(seed_lookup.count, 1) * BITMAP_BITS_PER_SEED - 1).bit_length(),
        MAX_BITMAP_BITS,
    )
    by_cell = seed_lookup.rows.groupBy(
        F.expr(f"shiftright(seed & {n_bits - 1}, 6)").alias("cell")
    )
    nonzero_cells = by_cell.agg(
        F.expr("bit_or(shiftleft(1L, int(seed & 63)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(n_bits // 64, np.uint64)
    bitmap[nonzero_cells["cell"].to_numpy()] = (
        nonzero_cells["bits"].to_numpy().view(np.uint64)
    )
    return bitmap


def _in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cells = bitmap[(hashes >> np.uint64(6)).view(np.int64) & (len(bitmap) - 1)]
    return ((cells >> (hashes & np.uint64(63))) & np.uint64(1)).astype(bool)


def _explode_seeds(
    df: DataFrame, seeds: SpacedSeeds, bitmap: Broadcast | None
) -> DataFrame:
    """Explode ``text`` into one row of ``SEED_SCHEMA`` columns per seed, filtered by ``bitmap`` if provided."""
    schema = f"{df.drop('text').schema.toDDL()}, {SEED_SCHEMA}"
    return df.mapInArrow(partial(_generate_seed_batches, seeds, bitmap), schema)


def _generate_seed_batches(
    seeds: SpacedSeeds, bitmap: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    context_offsets = np.array(seeds.context)
    # Concatenate each batch's texts with zero padding between them so that no window spans two texts.
    padding = np.zeros(seeds.window, np.uint64)
    for batch in split_batches_by_size(batches, BATCH_BYTES):
        hashed_texts = [
            hash_words(_tokenize(text)) for text in iter_decoded_texts(batch["text"])
        ]
        word_hashes = np.concatenate(
            [padding, *(chunk for text in hashed_texts for chunk in (text, padding))]
        )
        n_words = np.array([len(text) for text in hashed_texts])
        end_positions = np.cumsum(n_words + len(padding))
        is_word = word_hashes != 0
        for mask_index, offsets in enumerate(seeds.offsets):
            seed_hashes = hash_at_offsets(word_hashes, offsets) + np.uint64(mask_index)
            is_valid = is_word[: len(seed_hashes)] & is_word[offsets[-1] :]
            positions = np.flatnonzero(
                is_valid
                if bitmap is None
                else is_valid & _in_bitmap(bitmap.value, seed_hashes)
            )
            row_indices = np.searchsorted(end_positions, positions, side="right")
            context_hashes = (
                word_hashes[positions[:, None] + context_offsets].view(np.int64).ravel()
            )
            columns = {
                name: batch[name].take(row_indices)
                for name in batch.schema.names
                if name != "text"
            }
            columns["seed"] = seed_hashes[positions].view(np.int64)
            columns["context"] = pa.ListArray.from_arrays(
                np.arange(len(positions) + 1) * len(context_offsets), context_hashes
            )
            columns["n_words"] = n_words[row_indices]
            yield pa.record_batch(columns)


def _tokenize(text: str) -> list[str]:
    return TOKEN_PATTERN.findall(unicodedata.normalize("NFKC", text).casefold())
