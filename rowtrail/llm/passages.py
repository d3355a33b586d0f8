"""Find and remove passages that are exact or near duplicates of text in an earlier document.

1. Split each text into windows: byte ranges whose subsequences share a MinHash signature (see ``compact_windows``).
2. Match each window to the first occurrence of its signature, so a passage in n documents produces n - 1 matches.
3. Merge overlapping matches between two documents into runs, and compare the two excerpts of each run.
4. The first occurrence of a signature may share only part of a passage, so subsequences that it does not contain
   verbatim are matched again by content hash. This guarantees that every exact duplicate is found.
5. Such a first occurrence, which may be in the source document itself, also masks near duplicates between later ones.
   Unresolved text is therefore retried against other residuals of the comparisons that share its signatures, until it
   is resolved or has no candidates left.
6. Text that the first few candidates do not resolve usually has no source. Any source must contain one of the text's
   rarest shingles (its witnesses), so filtering on those avoids comparing every document that shares a common line.
7. In a large cluster of near duplicates, even the rarest shingles are frequent. The distances between them are counted
   once per cluster. If the usual distances rule out a match, the text is compared only with members whose distances differ.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from rowtrail.llm.blocks import Batches, is_group_start, reduce_groups
from rowtrail.llm.compact_windows import (
    BLANK,
    MISPLACED,
    ShingleLinks,
    PassageSearchConfig,
    SharedRuns,
    Shingled,
    ShingledTexts,
    compute_anchor_distances,
    compute_band_signatures,
    fast_isin,
    get_preceding_shingles,
    compute_min_detours,
    needed_misplacements,
    needed_shortcuts,
    find_similar_spans_batch,
    find_candidate_spans,
    classify_shingles_by_rarity,
    sliding_sums,
    text_offsets,
    select_witness_positions,
)
from rowtrail.llm.signatures import (
    OWN,
    SOURCE,
    WindowExtractor,
    match_first_occurrence,
    find_windows_by_signature,
)
from rowtrail.llm.text import ROW_KEY, split_batches_by_size, text_hash, iter_utf8_bytes
from rowtrail.operators.lookups import Lookup
from rowtrail.session import register_pickle_by_value
from rowtrail.sources.scratch import materialize, materialize_and_count

register_pickle_by_value(__name__)

TEXT_BYTES, PAIRED_BYTES = 1 << 18, 1 << 20
# Each retry multiplies the candidate limit per signature by this factor, so large clusters need few retries.
RETRY_GROWTH_FACTOR = 16
# Approximate cost of checking a candidate by signature, relative to checking it by witness.
WITNESS_ADVANTAGE = 4
# Maximum number of anchors for which a shingle's usual distance is tracked. With any other anchor it counts as misplaced.
MAX_FREQUENT_ANCHORS = 16
# Padding on each side of the matched range in a source excerpt, as a multiple of the segment length.
EXCERPT_MARGIN = 2
PIECE = (*ROW_KEY, "offset")
SOURCE_PIECE = ("source_id", "source_hash", "source_offset")
PASSAGE_TYPE = pa.struct(
    {"begin": pa.int32(), "end": pa.int32(), "similarity": pa.float64()}
)
SUBSEQUENCE_TYPE = pa.struct(
    {
        "signature": pa.int64(),
        "begin": pa.int32(),
        "end": pa.int32(),
        "covered": pa.bool_(),
    }
)
SEGMENT_TEXT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "offset": pa.int32(),
        "text": pa.binary(),
    }
)
# Candidates with a rank below ``tried`` have already been checked. ``counts`` holds the frequency of each shingle.
PENDING_SEGMENT_SCHEMA = pa.schema(
    [
        *SEGMENT_TEXT_SCHEMA,
        ("counts", pa.binary()),
        ("tried", pa.int64()),
        ("origin", pa.int32()),
    ]
)
COUNT, ORIGIN = np.float32, (*ROW_KEY, "origin")
WITNESSES_SCHEMA = pa.schema(
    [
        *map(PENDING_SEGMENT_SCHEMA.field, ORIGIN),
        ("witnesses", pa.list_(pa.int64())),
        ("from_reach", pa.float64()),
    ]
)
COMMON_SHINGLES_SCHEMA = pa.schema(
    [*map(PENDING_SEGMENT_SCHEMA.field, ORIGIN), ("shingles", pa.list_(pa.int64()))]
)
SHINGLE_CONTEXT_FIELDS = {
    "shingle": pa.int64(),
    "before": pa.list_(pa.int64()),
    "anchor": pa.int64(),
    "distance": pa.int64(),
}
OCCURRENCE_SCHEMA = pa.schema(
    [*map(SEGMENT_TEXT_SCHEMA.field, PIECE), *SHINGLE_CONTEXT_FIELDS.items()]
)
KNOWN_SHINGLES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "offset": pa.int32(),
        "known": pa.binary(),
        "known_counts": pa.binary(),
    }
)
SEGMENT_PASSAGE_SCHEMA = pa.schema(
    [*map(SEGMENT_TEXT_SCHEMA.field, PIECE), ("source_id", pa.int64()), *PASSAGE_TYPE]
)
RESIDUAL_TYPE = pa.struct([*SEGMENT_TEXT_SCHEMA, ("unsettled", pa.bool_())])
COMPARISON_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "source_id": pa.int64(),
        "passages": pa.list_(PASSAGE_TYPE),
        "unmatched": pa.list_(SUBSEQUENCE_TYPE),
        "leftovers": pa.list_(RESIDUAL_TYPE),
    }
)


class WitnessIndex(NamedTuple):
    """The witnesses selected for each ``ORIGIN`` (``chosen``) and the segments that contain them (``holders``).

    Both store the witness hash as ``signature``. Witnesses remain valid for any subsegment split off later. While the
    rank limit is below ``from_reach``, they are too frequent to be a useful filter.
    """

    chosen: DataFrame
    holders: Lookup


def find_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return passages shared with a document of smaller id, as ``ROW_KEY``, ``source_id``, ``similarity`` and span.

    ``begin`` and ``end`` are UTF-8 byte offsets at word boundaries; the spans of a document may overlap. Word comparison
    ignores ASCII case. Null, empty and short texts have no passages, and long texts are not truncated. Rows with a null
    id are skipped. Rows that share an id are never each other's source. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    matches = match_first_occurrence(
        docs.withColumn("offset", F.lit(0)), partial(_generate_window_batches, search)
    )
    comparisons = materialize(_compare_matches(matches, docs, search))
    similar = comparisons.select(*ROW_KEY, "source_id", F.inline("passages"))
    for retry_passages in _retry_residuals(
        comparisons.select(F.inline("leftovers")),
        replace(search, bands=search.retry_bands),
    ):
        similar = similar.union(retry_passages.select(*similar.columns))
    return similar.unionByName(
        _find_exact_matches(comparisons)
        .withColumn("similarity", F.lit(1.0))
        .select(*similar.columns)
    )


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove repeated passages, returning ``doc_id``, the deduplicated ``text`` and removal metadata for each input row.

    ``removed_chars`` counts code points and ``source_doc_ids`` lists the earlier documents. ``shares_passage`` is true
    for both the source id and the duplicate's id. All other text is unchanged, and null stays null. Duplicate rows are
    preserved, and empty input produces empty output.
    """
    texts = docs.select("doc_id", text_hash(), "text")
    joined = _build_cut_lookup(find_repeated_passages(docs, search)).shuffle_join(
        texts, ["doc_id"]
    )
    matching_cut = F.get(
        F.filter("cuts", lambda cut: cut["of_text"] == F.col("text_hash")), 0
    )
    joined = joined.withColumn("cut", matching_cut).select(
        "doc_id", "text", "cuts", "cut.*"
    )
    encoded = joined.withColumn(
        "bytes", F.when(F.isnotnull("tail"), F.col("text").cast("binary"))
    )
    retained_parts = F.transform(
        "kept", lambda piece: _excerpt(F.col("bytes"), piece["resume"], piece["begin"])
    )
    remaining_text = F.concat(
        F.array_join(retained_parts, ""),
        _excerpt(F.col("bytes"), F.col("tail"), F.length("bytes")),
    )
    return encoded.withColumn("rest", remaining_text).select(
        "doc_id",
        F.coalesce("rest", "text").alias("text"),
        F.coalesce(-F.length("rest") + F.length("text"), F.lit(0))
        .cast("long")
        .alias("removed_chars"),
        F.coalesce("sources", F.array()).alias("source_doc_ids"),
        F.isnotnull("cuts").alias("shares_passage"),
    )


def _compare_matches(
    matches: DataFrame, docs: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Compare the excerpts of each run of matches, returning rows of ``COMPARISON_SCHEMA``."""
    runs = _with_excerpts(materialize(_merge_overlapping_matches(matches)), docs)
    return runs.mapInArrow(
        partial(_compare_batches, search), from_arrow_schema(COMPARISON_SCHEMA)
    )


def _retry_residuals(
    leftovers: DataFrame, search: PassageSearchConfig
) -> Iterator[DataFrame]:
    """Yield, for each retry, the passages that unresolved residuals share with the residuals of earlier documents."""
    segments = Lookup.store(_merge_residuals(leftovers))
    pending, n_pending = materialize_and_count(
        _find_candidate_repeats(segments.rows, search)
    )
    if not n_pending:
        return
    signatures = _compute_signatures(pending, search)
    source_index = _build_source_index(signatures, segments.rows, search)
    sources = replace(
        segments,
        rows=segments.rows.select(*PIECE, "text").toDF(*SOURCE_PIECE, "source_text"),
    )
    rank_limit = RETRY_GROWTH_FACTOR
    witnesses = None
    candidate_pairs = []
    while True:
        eligible = replace(
            source_index, rows=source_index.rows.where(F.col("turn") < rank_limit)
        )
        if witnesses:
            candidate_pairs.append(
                _find_candidate_pairs(pending, witnesses, sources, rank_limit, search)
            )
            matches = _match_using_witnesses(
                signatures,
                eligible,
                witnesses,
                reduce(DataFrame.union, candidate_pairs),
                rank_limit,
            )
        else:
            matches = eligible.join(signatures, ["signature"], "inner", spread_by=PIECE)
        pairs = _aggregate_matches_by_pair(matches)
        passages = _find_segment_passages(pairs, pending, sources, search)
        yield passages
        # The first retry pairs every signature with its earliest occurrence, so its pairs cover all frequent signatures.
        retryable = (
            _filter_frequent_signatures(signatures, source_index, rank_limit)
            if witnesses
            else pairs.where(F.col("n_holders") > rank_limit)
        )
        matched_spans = passages.groupBy(*PIECE).agg(
            F.collect_list(F.struct("begin", "end")).alias("taken")
        )
        remaining = pending.join(retryable.select(*PIECE).distinct(), list(PIECE)).join(
            matched_spans, list(PIECE), "left"
        )
        remaining = remaining.withColumn("tried", F.when(F.isnull("taken"), rank_limit))
        pending, n_pending = materialize_and_count(
            _trim_segments(remaining, _uncovered_word_ranges, search)
        )
        if not n_pending:
            return
        if not witnesses:
            pending = pending.withColumn("origin", F.col("offset"))
            witnesses = _build_witness_index(
                pending, segments.rows, _select_rarest_shingles, search
            )
        elif rank_limit == RETRY_GROWTH_FACTOR**2:
            pending, witnesses = _reselect_witnesses(
                pending, witnesses, segments.rows, rank_limit, search
            )
        signatures = _compute_signatures(pending, search)
        rank_limit = rank_limit * RETRY_GROWTH_FACTOR


def _merge_residuals(leftovers: DataFrame) -> DataFrame:
    """Merge the overlapping residuals of a text into segments, each with its ``text`` and ``unsettled`` spans."""
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("begin", "end", "unsettled")
    preceding_window, running_window = (
        window_spec.rowsBetween(Window.unboundedPreceding, last) for last in (-1, 0)
    )
    spans = (
        leftovers.distinct()
        .withColumnRenamed("offset", "begin")
        .withColumn("end", F.expr("begin + length(text)"))
    )
    spans = spans.withColumn(
        "resume", F.coalesce(F.max("end").over(preceding_window), F.lit(-1))
    )
    spans = spans.withColumn(
        "offset", F.max(F.expr("IF(begin > resume, begin, NULL)")).over(running_window)
    )
    spans = spans.withColumn(
        "added", F.expr("string(substring(text, greatest(resume - begin, 0) + 1))")
    )
    return spans.groupBy(*PIECE).agg(
        F.expr(
            "binary(array_join(sort_array(collect_list(struct(end, added))).added, ''))"
        ).alias("text"),
        F.expr("collect_list(struct(begin, end)) FILTER (WHERE unsettled)").alias(
            "unsettled"
        ),
    )


def _find_candidate_repeats(
    segments: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return the unresolved subsegments that share enough shingles for a passage with all earlier segments combined.

    No other subsegment could pass the check against a single source, so texts that share only a line are never paired.
    """
    rows = segments.select(
        "doc_id",
        "offset",
        "text",
        F.expr("IF(size(unsettled) > 0, offset, NULL) AS piece"),
    )
    matches = match_first_occurrence(
        rows, partial(_generate_shingle_windows, search), piece=pa.int32()
    )
    known = matches.where("doc_id != source_id").select(
        "doc_id", "piece", "begin", "n_holders"
    )
    known = reduce_groups(
        known, ["doc_id", "piece"], _collect_known_shingles, KNOWN_SHINGLES_SCHEMA
    )
    return _trim_segments(
        segments.where("size(unsettled) > 0").join(known, ["doc_id", "offset"]),
        _candidate_word_ranges,
        search,
    )


def _trim_segments(
    segments: DataFrame, words_of: Callable, search: PassageSearchConfig
) -> DataFrame:
    return segments.mapInArrow(
        partial(_trim_segment_batches, words_of, search),
        from_arrow_schema(PENDING_SEGMENT_SCHEMA),
    )


def _compute_signatures(pending: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return the ``signature`` of each window in the pending segments, with its ``PIECE`` key and ``origin``."""
    schema = "signature long, doc_id long, begin int, end int, text_hash long, origin int, piece int"
    rows = pending.select(*PIECE, "text", "origin", F.col("offset").alias("piece"))
    windows = rows.mapInArrow(partial(_generate_window_batches, search), schema)
    return materialize(
        windows.select("signature", *ORIGIN, F.col("piece").alias("offset"))
    )


def _find_matching_windows(
    wanted: DataFrame, segments: DataFrame, extract_windows: WindowExtractor
) -> DataFrame:
    """Return the segment windows whose signature is in ``wanted``, each with its ``PIECE`` key."""
    rows = segments.select(*PIECE, "text", F.col("offset").alias("piece"))
    windows = find_windows_by_signature(
        wanted, rows, extract_windows, text_hash=pa.int64(), piece=pa.int32()
    )
    return windows.withColumnRenamed("piece", "offset")


def _build_source_index(
    wanted: DataFrame, segments: DataFrame, search: PassageSearchConfig
) -> Lookup:
    """Index the source windows with a ``wanted`` signature, with their rank (``turn``) and its frequency (``n_holders``).

    Ranks are below ``n_holders``. The earliest document gets rank 0; the rest are hashed to avoid sorting large groups.
    """
    windows = _find_matching_windows(
        wanted, segments, partial(_generate_window_batches, search)
    )
    rank = F.expr(
        "IF(doc_id = source_id, 0, pmod(xxhash64(doc_id), 1048576) * n_holders DIV 1048576)"
    )
    ranked = windows.select("signature", "n_holders", rank, *PIECE, "begin", "end")
    return Lookup.store(
        ranked.toDF(
            "signature",
            "n_holders",
            "turn",
            *SOURCE_PIECE,
            "source_begin",
            "source_end",
        )
    )


def _filter_frequent_signatures(
    signatures: DataFrame, source_index: Lookup, rank_limit: int
) -> DataFrame:
    """Keep the signatures whose frequency exceeds ``rank_limit``."""
    frequent = (
        source_index.rows.where(
            (F.col("n_holders") > rank_limit) & (F.col("turn") == 0)
        )
        .select("signature")
        .distinct()
    )
    return Lookup.store(frequent).join(
        signatures, ["signature"], "inner", spread_by=PIECE
    )


def _build_witness_index(
    pending: DataFrame,
    segments: DataFrame,
    witnesses_of: Callable,
    search: PassageSearchConfig,
) -> WitnessIndex:
    selected = pending.mapInArrow(
        partial(_select_witnesses, witnesses_of, search),
        from_arrow_schema(WITNESSES_SCHEMA),
    )
    selected = materialize(
        selected.select(
            *ORIGIN, "from_reach", F.explode("witnesses").alias("signature")
        )
    )
    windows = _find_matching_windows(
        selected, segments, partial(_generate_shingle_windows, search)
    )
    return WitnessIndex(
        selected,
        Lookup.store(
            windows.select("signature", *PIECE)
            .distinct()
            .toDF("signature", *SOURCE_PIECE)
        ),
    )


def _reselect_witnesses(
    pending: DataFrame,
    witnesses: WitnessIndex,
    segments: DataFrame,
    rank_limit: int,
    search: PassageSearchConfig,
) -> tuple[DataFrame, WitnessIndex]:
    """Reselect witnesses that were too frequent at ``rank_limit``, considering links as well as shingles."""
    is_too_frequent = F.col("from_reach") > rank_limit
    frequent = witnesses.chosen.where(is_too_frequent).join(
        pending, list(ORIGIN), "left_semi"
    )
    frequent, n_frequent = materialize_and_count(frequent)
    if not n_frequent:
        return pending, witnesses
    to_reindex = materialize(
        pending.join(frequent, list(ORIGIN), "left_semi").withColumn(
            "origin", F.col("offset")
        )
    )
    members = Lookup.store(frequent.select("signature").distinct())
    members = members.join(
        witnesses.holders.rows, ["signature"], "inner", spread_by=SOURCE_PIECE
    )
    members = members.select(*SOURCE_PIECE).toDF(*PIECE).distinct()
    members = materialize(
        segments.select(*PIECE, "text").join(members, list(PIECE), "left_semi")
    )
    common_shingles = to_reindex.mapInArrow(
        partial(_collect_common_shingles, search),
        from_arrow_schema(COMMON_SHINGLES_SCHEMA),
    )
    common_shingles = materialize(
        common_shingles.select(*ORIGIN, F.explode("shingles").alias("signature"))
    )
    occurrences = _find_occurrences(common_shingles, members, search)
    links = _build_predecessor_links(occurrences).unionByName(
        _build_anchor_links(occurrences)
    )
    links = materialize(
        links.withColumn(
            "signature", F.xxhash64("anchored", "shingle", "earlier", "between")
        )
    )
    new_index = _build_witness_index(
        _with_links(to_reindex, common_shingles, links),
        members,
        _select_rarest_links,
        search,
    )
    selected_links = links.join(
        new_index.chosen.select("signature").distinct(), "signature"
    ).select("signature", "setting")
    contexts = occurrences.select(
        *PIECE, F.explode(F.array("lead_in", "spot")).alias("setting")
    )
    linked = (
        Lookup.store(selected_links)
        .join(contexts, ["setting"], "inner", spread_by=PIECE)
        .select("signature", *PIECE)
    )
    source_lookups = (
        witnesses.holders,
        new_index.holders,
        Lookup.store(linked.distinct().toDF("signature", *SOURCE_PIECE)),
    )
    # No previous retry has checked the segments that contain the new witnesses.
    selected = new_index.chosen.withColumn(
        "from_reach", F.greatest("from_reach", F.lit(rank_limit + 1))
    )
    return (
        materialize(
            pending.join(frequent, list(ORIGIN), "left_anti").unionByName(to_reindex)
        ),
        WitnessIndex(
            witnesses.chosen.where(~is_too_frequent).unionByName(selected),
            reduce(_union_lookups, source_lookups),
        ),
    )


def _union_lookups(one: Lookup, other: Lookup) -> Lookup:
    return Lookup(
        one.rows.unionByName(other.rows), one.count + other.count, one.size + other.size
    )


def _find_occurrences(
    wanted: DataFrame, segments: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return an ``OCCURRENCE_SCHEMA`` row for each occurrence of a ``wanted`` shingle, plus two context hashes.

    ``lead_in`` hashes the shingle with its predecessors, and ``spot`` hashes it with its anchor and distance.
    """
    windows = _find_matching_windows(
        wanted, segments, partial(_generate_shingle_windows, search)
    )
    segments = segments.join(
        windows.groupBy(*PIECE).agg(F.collect_set("signature").alias("asked")),
        list(PIECE),
    )
    occurrences = segments.mapInArrow(
        partial(_collect_occurrences, search), from_arrow_schema(OCCURRENCE_SCHEMA)
    )
    context_hashes = {
        "lead_in": F.xxhash64("shingle", "before"),
        "spot": F.xxhash64("shingle", "anchor", "distance"),
    }
    return materialize(occurrences.withColumns(context_hashes))


def _build_predecessor_links(occurrences: DataFrame) -> DataFrame:
    """Link shingles to their predecessors in each distinct context, with the context's hash (``setting``) and ``count``."""
    context_counts = occurrences.groupBy(
        F.col("lead_in").alias("setting"), "shingle", "before"
    ).count()
    links = context_counts.select(
        "setting",
        "count",
        "shingle",
        F.posexplode("before").alias("between", "earlier"),
    )
    return links.where(F.col("earlier") != BLANK).withColumn("anchored", F.lit(0))


def _build_anchor_links(occurrences: DataFrame) -> DataFrame:
    """Link shingles to their anchor at each distinct position, with the position's hash (``setting``) and ``count``.

    All positions other than a shingle's most frequent ones share a single ``MISPLACED`` link.
    """
    positions = occurrences.groupBy(
        F.col("spot").alias("setting"), "shingle", "anchor", "distance"
    ).count()
    most_frequent = positions.groupBy("shingle", "anchor").agg(
        F.max(F.struct("count", "setting")).alias("most")
    )
    most_frequent = most_frequent.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("shingle").orderBy(F.desc("most"))),
    )
    most_frequent = most_frequent.where(F.col("rank") <= MAX_FREQUENT_ANCHORS).select(
        "most.setting", "rank"
    )
    anchor_column = F.nvl2("rank", "anchor", F.lit(MISPLACED)).alias("earlier")
    link_columns = (
        anchor_column,
        F.nvl2("rank", "distance", F.lit(0)).alias("between"),
        F.lit(1).alias("anchored"),
    )
    return positions.join(most_frequent, "setting", "left").select(
        "setting", "count", "shingle", *link_columns
    )


def _with_links(
    pending: DataFrame, common_shingles: DataFrame, links: DataFrame
) -> DataFrame:
    """Add the ``links`` of each segment's common shingles as a flat array of signature, anchored and ``ShingleLinks`` fields."""
    link_counts = links.groupBy(
        "signature", "anchored", "shingle", "earlier", "between"
    ).agg(F.sum("count").alias("count"))
    flat_links = F.flatten(F.collect_list("links")).alias("links")
    link_lookup = Lookup.store(
        link_counts.withColumn("links", F.array(*link_counts.columns))
        .groupBy("shingle")
        .agg(flat_links)
    )
    segment_links = link_lookup.join(
        common_shingles.withColumnRenamed("signature", "shingle"),
        ["shingle"],
        "inner",
        spread_by=ORIGIN,
    )
    return pending.join(
        segment_links.groupBy(*ORIGIN).agg(flat_links), list(ORIGIN), "left"
    )


def _find_candidate_pairs(
    pending: DataFrame,
    witnesses: WitnessIndex,
    sources: Lookup,
    rank_limit: int,
    search: PassageSearchConfig,
) -> DataFrame:
    """Pair segments with possible sources that contain their witnesses, skipping text screened in a previous retry."""
    to_screen = witnesses.chosen.where(F.col("from_reach") <= rank_limit).join(
        pending.drop("text", "counts"), list(ORIGIN)
    )
    is_screened = (F.col("tried") > RETRY_GROWTH_FACTOR) & (
        F.col("from_reach") <= F.col("tried")
    )
    to_screen = materialize(
        to_screen.where(~is_screened.eqNullSafe(True)).select("signature", *PIECE)
    )
    pairs = witnesses.holders.join(
        to_screen, ["signature"], "inner", spread_by=PIECE
    ).where("source_id < doc_id")
    pairs = materialize(pairs.select(*PIECE, *SOURCE_PIECE).distinct())
    pairs = sources.join(
        pairs.join(pending.select(*PIECE, "text"), list(PIECE)),
        SOURCE_PIECE,
        "inner",
        PIECE,
    )
    return materialize(
        pairs.mapInArrow(
            partial(_sift, search), pairs.select(*PIECE, *SOURCE_PIECE).schema
        )
    )


def _match_using_witnesses(
    signatures: DataFrame,
    reached: Lookup,
    witnesses: WitnessIndex,
    candidate_pairs: DataFrame,
    rank_limit: int,
) -> DataFrame:
    """Join signatures to the sources in ``reached``, restricted to ``candidate_pairs`` where witnesses are selective enough."""
    pair_signatures = candidate_pairs.join(signatures.hint("shuffle_hash"), list(PIECE))
    matches = pair_signatures.join(
        reached.rows.hint("shuffle_hash"), ["signature", *SOURCE_PIECE]
    )
    fallback = signatures.join(
        witnesses.chosen.where(F.col("from_reach") > rank_limit),
        list(ORIGIN),
        "left_semi",
    )
    fallback, n_fallback = materialize_and_count(fallback)
    return (
        matches.unionByName(
            reached.join(fallback, ["signature"], "inner", spread_by=PIECE)
        )
        if n_fallback
        else matches
    )


def _aggregate_matches_by_pair(matches: DataFrame) -> DataFrame:
    """Return one row per segment pair, with the matched source range and the maximum rank and signature frequency."""
    bounds = F.min("source_begin").alias("low"), F.max("source_end").alias("high")
    maxima = (F.max(name).alias(name) for name in ("turn", "n_holders"))
    return materialize(
        matches.where("source_id <= doc_id")
        .groupBy(*PIECE, *SOURCE_PIECE)
        .agg(*bounds, *maxima)
    )


def _find_segment_passages(
    pairs: DataFrame, pending: DataFrame, sources: Lookup, search: PassageSearchConfig
) -> DataFrame:
    """Compare each whole pending segment with the source text around its matches, keeping the earliest source per span."""
    pairs = pairs.where("source_id < doc_id").join(
        pending.select(*PIECE, "text", "tried"), list(PIECE)
    )
    pairs = sources.join(
        pairs.where("tried IS NULL OR turn >= tried"),
        SOURCE_PIECE,
        "inner",
        spread_by=PIECE,
    )
    margin = EXCERPT_MARGIN * F.length("text")
    begin = F.greatest(F.expr("low - source_offset") - margin, F.lit(0))
    excerpt = F.substring(
        "source_text", begin + 1, F.expr("high - source_offset") + margin - begin
    )
    pairs = pairs.select(*PIECE, "text", "source_id", excerpt.alias("source_excerpt"))
    passages = pairs.mapInArrow(
        partial(_compare_pieces, search), from_arrow_schema(SEGMENT_PASSAGE_SCHEMA)
    )
    earliest = passages.groupBy(*PIECE, "begin", "end").agg(
        F.min(F.struct("source_id", "similarity")).alias("source")
    )
    return materialize(earliest.select(*PIECE, "begin", "end", "source.*"))


def _find_exact_matches(comparisons: DataFrame) -> DataFrame:
    """Return the runs of unmatched subsequences that appear verbatim in an earlier document."""
    # A subsequence that is already covered needs no source, but may be the source of others.
    uncovered_text_hash = F.expr("IF(covered, NULL, text_hash) AS text_hash")
    unmatched = comparisons.select(*ROW_KEY, F.inline("unmatched")).select(
        "signature", *OWN, uncovered_text_hash
    )
    matches = match_first_occurrence(unmatched, iter, text_hash=pa.int64())
    return _merge_overlapping_matches(matches.where("doc_id != source_id"), "text_hash")


def _build_cut_lookup(passages: DataFrame) -> Lookup:
    """Build a lookup of ``cuts`` for every document id involved in a passage.

    Each cut describes one text: the ranges ``kept`` before removed spans, and the offset where its ``tail`` begins.
    """
    preceding_window = (
        Window.partitionBy(*ROW_KEY)
        .orderBy("begin", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = passages.withColumn(
        "resume", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
    )
    cut = F.struct(
        F.col("text_hash").alias("of_text"),
        F.expr(
            "sort_array(collect_list(struct(resume, begin)) FILTER (WHERE resume < begin))"
        ).alias("kept"),
        F.max("end").alias("tail"),
        F.sort_array(F.collect_set("source_id")).alias("sources"),
    )
    texts = materialize(spans.groupBy(*ROW_KEY).agg(cut.alias("cut")))
    sources = texts.select(F.explode("cut.sources").alias("doc_id")).distinct()
    texts_and_sources = texts.unionByName(sources, allowMissingColumns=True)
    return Lookup.store(
        texts_and_sources.groupBy("doc_id").agg(F.collect_list("cut").alias("cuts"))
    )


def _excerpt(encoded: Column, begin: Column, end: Column) -> Column:
    return F.substring(encoded, begin + 1, end - begin).cast("string")


def _merge_overlapping_matches(matches: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge consecutive matches between two documents whose intervals overlap in both."""
    group_keys = ("doc_id", "source_id", *extra_keys)
    matches = matches.select(*group_keys, "begin", "end", "source_begin", "source_end")
    return reduce_groups(
        matches,
        group_keys,
        partial(_merge_match_batch, group_keys),
        to_arrow_schema(matches.schema),
    )


def _merge_match_batch(pair: tuple[str, ...], matches: np.ndarray) -> pa.RecordBatch:
    names = matches.dtype.names
    matches = matches.take(
        np.lexsort([matches[name].copy() for name in reversed(names)])
    )
    is_run_start = is_group_start(*(matches[name] for name in pair))
    current = matches[1:]
    previous = matches[:-1]
    is_run_start[1:] |= current["begin"] > previous["end"]
    is_run_start[1:] |= (current["source_begin"] > previous["source_end"]) | (
        current["source_end"] < previous["source_begin"]
    )
    starts = np.flatnonzero(is_run_start)
    reducers = {"end": np.maximum, "source_end": np.maximum}
    runs = {
        name: reducers.get(name, np.minimum).reduceat(matches[name].copy(), starts)
        for name in names
    }
    return pa.record_batch(runs)


def _collect_known_shingles(shingles: np.ndarray) -> pa.RecordBatch:
    """Return a ``KNOWN_SHINGLES_SCHEMA`` row per segment, with the start offsets and frequencies of its known shingles."""
    shingles = shingles.take(
        np.lexsort((shingles["piece"].copy(), shingles["doc_id"].copy()))
    )
    starts = np.flatnonzero(is_group_start(shingles["doc_id"], shingles["piece"]))
    bounds = list(pairwise([*starts.tolist(), None]))
    columns = shingles["begin"].copy(), shingles["n_holders"].astype(COUNT)
    arrays = (
        [column[start:stop].tobytes() for start, stop in bounds] for column in columns
    )
    return pa.record_batch(
        [shingles["doc_id"][starts], shingles["piece"][starts], *arrays],
        schema=KNOWN_SHINGLES_SCHEMA,
    )


def _with_excerpts(runs: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``excerpt``, its ``text_hash`` and ``source_excerpt``, extracting each distinct range only once."""
    ranges = Lookup.store(
        runs.select(*OWN)
        .union(runs.where("doc_id != source_id").select(*SOURCE))
        .distinct()
    )
    texts = docs.select("doc_id", text_hash(), F.col("text").cast("binary"))
    excerpt = F.expr("substring(text, begin + 1, end - begin) AS excerpt")
    excerpts = Lookup.store(
        ranges.shuffle_join(texts, ["doc_id"], "inner").select(
            *OWN, "text_hash", excerpt
        )
    )
    sources = excerpts.renamed(
        {
            **dict(zip(OWN, SOURCE)),
            "text_hash": "source_hash",
            "excerpt": "source_excerpt",
        }
    )
    return excerpts.join(sources.join(runs, SOURCE, spread_by=["doc_id"]), OWN, "inner")


def _generate_window_batches(
    search: PassageSearchConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, TEXT_BYTES):
        yield from _generate_text_windows(batch, search)


def _generate_text_windows(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the windows of a batch of texts, concatenated so that their trees are built in the same vectorized passes.

    Each ``text`` starts at ``offset`` in its document. Additional columns are passed through.
    """
    texts = list(iter_utf8_bytes(batch["text"]))
    text = Shingled.of(b"\n".join(texts), search)
    offsets = text_offsets(texts)
    first_words = np.searchsorted(text.begins, offsets)
    shifts = batch["offset"].to_numpy() - offsets[:-1]
    passthrough = batch.drop_columns(["doc_id", "text", "offset"])
    for band in range(search.bands):
        starts = first_words[:-1]
        stops = first_words[1:] - search.shingle_words + 1
        first, last, signatures = compute_band_signatures(
            text.shingles, starts, stops, band, search
        )
        rows = np.searchsorted(first_words, first, "right") - 1
        yield pa.record_batch(
            {
                "signature": signatures.view(np.int64),
                "doc_id": batch["doc_id"].take(rows),
                "begin": (text.begins[first] + shifts[rows]).astype(np.int32),
                "end": (text.ends[last + search.min_words - 1] + shifts[rows]).astype(
                    np.int32
                ),
                **{
                    name: passthrough[name].take(rows)
                    for name in passthrough.schema.names
                },
            }
        )


def _generate_shingle_windows(
    search: PassageSearchConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield one window per shingle, using the shingle hash as the signature."""
    for batch in split_batches_by_size(batches, TEXT_BYTES):
        texts = ShingledTexts.of(list(iter_utf8_bytes(batch["text"])), search)
        rows, positions = texts.places()
        begins = (texts.begins[positions] + batch["offset"].to_numpy()[rows]).astype(
            np.int32
        )
        passthrough = batch.drop_columns(["doc_id", "text", "offset"]).take(rows)
        columns = (
            texts.shingles[positions].view(np.int64),
            batch["doc_id"].take(rows),
            begins,
            begins,
            *passthrough.columns,
        )
        yield pa.record_batch(
            dict(zip(("signature", *OWN, *passthrough.schema.names), columns))
        )


def _compare_batches(
    search: PassageSearchConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, PAIRED_BYTES):
        excerpts, source_excerpts = (
            list(iter_utf8_bytes(batch[name])) for name in ("excerpt", "source_excerpt")
        )
        own = ShingledTexts.of(excerpts, search)
        source = ShingledTexts.of(source_excerpts, search)
        offsets = batch["begin"].to_numpy()
        is_self_match = pc.equal(batch["doc_id"], batch["source_id"]).to_numpy(
            zero_copy_only=False
        )
        text_pairs = list(zip(own.each(), source.each()))
        is_exact_match = np.array(
            [
                text.shingles.tobytes() == other.shingles.tobytes()
                for text, other in text_pairs
            ]
        )
        is_exact_match &= ~is_self_match & (own.stops - own.starts >= search.width)
        similar_spans = [
            [(0, len(text.shingles) - 1, 1.0)] if is_exact else []
            for (text, _), is_exact in zip(text_pairs, is_exact_match)
        ]
        skip_mask = is_exact_match | is_self_match
        for row, *span in find_similar_spans_batch(
            own.without(skip_mask), source.without(skip_mask), search
        ):
            similar_spans[row].append(span)
        keys = zip(*(batch[name].to_pylist() for name in ROW_KEY))
        sources = zip(
            *(batch[name].to_pylist() for name in (*SOURCE_PIECE[:2], "source_begin")),
            source_excerpts,
        )
        passages, residuals = [], []
        for row, (key, offset, source_residual) in enumerate(
            zip(keys, offsets.tolist(), sources)
        ):
            passage_spans, residual_spans = _compute_byte_spans(
                text_pairs[row][0],
                sorted(similar_spans[row]),
                is_self_match[row],
                search,
            )
            passages.append(
                [
                    (offset + begin, offset + end, similarity)
                    for begin, end, similarity in passage_spans
                ]
            )
            excerpt = excerpts[row]
            residuals.append(
                [
                    (*key, offset + begin, excerpt[begin:end], unresolved)
                    for begin, end, unresolved in residual_spans
                ]
            )
            # An incomplete match may still be part of the true source, whose other windows first occur in earlier documents.
            if any(unresolved for *_, unresolved in residual_spans):
                residuals[-1].append((*source_residual, False))
        unmatched = _find_unmatched_subsequences(
            own.without(is_exact_match),
            offsets,
            source,
            is_self_match,
            similar_spans,
            search,
        )
        list_columns = (
            pa.array(passages, pa.list_(PASSAGE_TYPE)),
            unmatched,
            pa.array(residuals, pa.list_(RESIDUAL_TYPE)),
        )
        yield pa.record_batch(
            [batch["doc_id"], batch["text_hash"], batch["source_id"], *list_columns],
            schema=COMPARISON_SCHEMA,
        )


def _compute_byte_spans(
    own: Shingled, similar_spans: list, is_self_match: bool, search: PassageSearchConfig
) -> tuple[list, list]:
    """Return the byte ranges of an excerpt's passages (with similarity) and residuals (with an unresolved flag)."""
    begin = own.begins.item
    end = own.ends.item
    n_words = len(own.begins)
    if is_self_match:
        return [], [(begin(0), end(-1), False)] if n_words >= search.min_words else []
    passages = [
        (begin(first), end(last + search.shingle_words - 1), score)
        for first, last, score in similar_spans
    ]
    residuals = _residual_word_ranges(similar_spans, n_words, search)
    return passages, [
        (begin(first), end(last), unresolved) for first, last, unresolved in residuals
    ]


def _find_unmatched_subsequences(
    own: ShingledTexts,
    offsets: np.ndarray,
    source: ShingledTexts,
    is_self_match: np.ndarray,
    similar_spans: list[list],
    search: PassageSearchConfig,
) -> pa.ListArray:
    """Return the subsequences of each excerpt that do not appear verbatim in its source."""
    hashes = sliding_sums(own.shingles, search.width)
    source_hashes = sliding_sums(source.shingles, search.width)
    covered = np.zeros(len(hashes), bool)
    positions = []
    bounds = (
        own.starts,
        own.subsequence_stops(search),
        source.starts,
        source.subsequence_stops(search),
    )
    for row, (start, stop, source_start, source_stop) in enumerate(
        zip(*(bound.tolist() for bound in bounds))
    ):
        if is_self_match[row]:
            # No earlier document has these signatures. Deduplicate, as one copy of each subsequence suffices as a source.
            positions.append(
                start + np.unique(hashes[start:stop], return_index=True)[1]
            )
            covered[start:stop] = True
        else:
            positions.append(
                start
                + np.flatnonzero(
                    ~fast_isin(
                        hashes[start:stop], source_hashes[source_start:source_stop]
                    )
                )
            )
            for first, last, _ in similar_spans[row]:
                covered[start + first : start + last - search.width + 2] = True
    sizes = list(map(len, positions))
    positions = np.concatenate(positions)
    shifts = np.repeat(offsets, sizes)
    spans = (own.begins[positions], own.ends[positions + search.min_words - 1])
    columns = (
        hashes[positions].view(np.int64),
        *((span + shifts).astype(np.int32) for span in spans),
        covered[positions],
    )
    subsequences = pa.StructArray.from_arrays(columns, fields=list(SUBSEQUENCE_TYPE))
    return pa.ListArray.from_arrays(
        np.cumsum([0, *sizes], dtype=np.int32), subsequences
    )


def _residual_word_ranges(
    similar_spans: list, n_words: int, search: PassageSearchConfig
) -> Iterator[tuple[int, int, bool]]:
    """Yield the first and last word index of each residual, and whether it is unresolved.

    Text outside the similar spans is unresolved, as it may still duplicate another document. A near duplicate needs no
    further source, but may be the source of a text that differs too much from the original.
    """
    cursor = 0
    for first, last, similarity in similar_spans:
        if first - cursor >= search.min_words:
            yield cursor, first - 1, True
        if similarity < 1:
            yield first, last + search.shingle_words - 1, False
        cursor = max(cursor, last + search.shingle_words)
    if n_words - cursor >= search.min_words:
        yield cursor, n_words - 1, True


def _compare_pieces(
    search: PassageSearchConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, PAIRED_BYTES):
        own, source = (
            ShingledTexts.of(list(iter_utf8_bytes(batch[name])), search)
            for name in ("text", "source_excerpt")
        )
        if similar_spans := list(find_similar_spans_batch(own, source, search)):
            rows, first_indices, last_indices, similarities = map(
                np.array, zip(*similar_spans)
            )
            pairs = batch.select([*PIECE, "source_id"]).take(rows)
            starts, offsets = own.starts[rows], pairs["offset"].to_numpy()
            spans = (
                own.begins[starts + first_indices],
                own.ends[starts + last_indices + search.shingle_words - 1],
            )
            spans = [(bound + offsets).astype(np.int32) for bound in spans]
            yield pa.record_batch(
                [*pairs.columns, *spans, similarities], schema=SEGMENT_PASSAGE_SCHEMA
            )


def _sift(search: PassageSearchConfig, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Keep pairs that share a passage, or whose shared text is so scattered that an excerpt may compare differently."""
    for batch in split_batches_by_size(batches, PAIRED_BYTES):
        own, source = (
            ShingledTexts.of(list(iter_utf8_bytes(batch[name])), search)
            for name in ("text", "source_text")
        )
        runs = SharedRuns.of(own, source, search)
        keep_mask = (
            runs.source_extents
            > EXCERPT_MARGIN * pc.binary_length(batch["text"]).to_numpy()
        )
        keep_mask &= np.isin(
            np.arange(batch.num_rows), runs.pairs[runs.stretches(search)[0]]
        )
        keep_mask[
            [row for row, *_ in find_similar_spans_batch(own, source, search, runs)]
        ] = True
        yield batch.select([*PIECE, *SOURCE_PIECE]).filter(keep_mask)


def _select_witnesses(
    witnesses_of: Callable, search: PassageSearchConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield a ``WITNESSES_SCHEMA`` row for each segment that may have a source.

    ``witnesses_of`` returns a segment's witnesses and their frequencies.
    """
    for batch in split_batches_by_size(batches, TEXT_BYTES):
        rows = []
        for segment, text in _iter_segments(batch, search):
            witnesses, counts = witnesses_of(
                segment, text.shingles.view(np.int64), search
            )
            if len(witnesses):
                rows.append(
                    segment
                    | {
                        "witnesses": witnesses,
                        "from_reach": float(counts.max()) / WITNESS_ADVANTAGE,
                    }
                )
        yield pa.RecordBatch.from_pylist(rows, WITNESSES_SCHEMA)


def _select_rarest_shingles(
    piece: dict, own: np.ndarray, search: PassageSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    positions = select_witness_positions(
        own, piece["counts"], search, compute_min_detours(piece["text"], search)
    )
    return own[positions], piece["counts"][positions]


def _select_rarest_links(
    piece: dict, own: np.ndarray, search: PassageSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the least frequent witness set: the rarest shingles alone, or rare shingles plus either type of link."""
    rare, common = classify_shingles_by_rarity(
        own, piece["counts"], search, compute_min_detours(piece["text"], search)
    )
    link_table = np.array(piece["links"] or [], np.int64).reshape(
        -1, 2 + len(ShingleLinks._fields)
    )
    candidates = [_select_rarest_shingles(piece, own, search)]
    for anchored, find_required_links in enumerate(
        (needed_shortcuts, needed_misplacements)
    ):
        signatures, _, *columns = link_table[link_table[:, 1] == anchored].T
        if (
            required := find_required_links(
                own, piece["counts"] * common, links := ShingleLinks(*columns), search
            )
        ) is not None:
            counts = np.append(piece["counts"][rare], links.n_holders[required])
            candidates.append((np.union1d(own[rare], signatures[required]), counts))
    return min(candidates, key=lambda candidate: candidate[1].sum())


def _collect_common_shingles(
    search: PassageSearchConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, TEXT_BYTES):
        rows = []
        for segment, text in _iter_segments(batch, search):
            shingles = text.shingles.view(np.int64)
            _, common = classify_shingles_by_rarity(
                shingles,
                segment["counts"],
                search,
                compute_min_detours(segment["text"], search),
            )
            rows.append(segment | {"shingles": np.unique(shingles[common])})
        yield pa.RecordBatch.from_pylist(rows, COMMON_SHINGLES_SCHEMA)


def _collect_occurrences(
    search: PassageSearchConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, TEXT_BYTES):
        occurrences = []
        for text, requested in zip(
            ShingledTexts.of(list(iter_utf8_bytes(batch["text"])), search).each(),
            batch["asked"],
        ):
            source = text.shingles.view(np.int64)
            requested = requested.values.to_numpy()
            occurrences.append(
                (
                    *get_preceding_shingles(source, requested, search),
                    *compute_anchor_distances(source, requested),
                )
            )
        segment_keys = batch.select(PIECE).take(
            np.repeat(
                np.arange(len(occurrences)),
                [len(shingles) for shingles, *_ in occurrences],
            )
        )
        shingles, predecessors, *anchor_columns = map(np.concatenate, zip(*occurrences))
        predecessors = pa.ListArray.from_arrays(
            np.arange(len(predecessors) + 1, dtype=np.int32) * search.lead_in,
            predecessors.ravel(),
        )
        yield pa.record_batch(
            [*segment_keys.columns, shingles, predecessors, *anchor_columns],
            schema=OCCURRENCE_SCHEMA,
        )


def _trim_segment_batches(
    words_of: Callable, search: PassageSearchConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Trim segments to the inclusive word ranges returned by ``words_of``."""
    for batch in split_batches_by_size(batches, TEXT_BYTES):
        subsegments = []
        for segment, text in _iter_segments(batch, search):
            for first, last in words_of(segment, text, search):
                begin, end = text.begins[first], text.ends[last]
                counts = segment["counts"][
                    first : last - search.shingle_words + 2
                ].tobytes()
                subsegment = {
                    "offset": segment["offset"] + begin,
                    "text": segment["text"][begin:end],
                    "counts": counts,
                }
                subsegments.append(segment | subsegment)
        yield pa.RecordBatch.from_pylist(subsegments, PENDING_SEGMENT_SCHEMA)


def _iter_segments(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> Iterator[tuple[dict, Shingled]]:
    """Yield each segment and its shingles, decoding ``counts`` to an array that is zero for shingles in no earlier document."""
    segments = batch.to_pylist()
    for segment, text in zip(
        segments,
        ShingledTexts.of([segment["text"] for segment in segments], search).each(),
    ):
        if "counts" in segment:
            counts = np.frombuffer(segment["counts"], COUNT)
        else:
            counts = np.zeros(len(text.shingles), COUNT)
            known_offsets = np.frombuffer(segment["known"], np.int32)
            order = known_offsets.argsort()
            begins = text.begins[: len(counts)] + segment["offset"]
            nearest = order.take(known_offsets[order].searchsorted(begins), mode="clip")
            np.copyto(
                counts,
                np.frombuffer(segment["known_counts"], COUNT)[nearest],
                where=known_offsets[nearest] == begins,
            )
        yield segment | {"counts": counts}, text


def _candidate_word_ranges(
    piece: dict, text: Shingled, search: PassageSearchConfig
) -> Iterator[tuple[int, int]]:
    is_unresolved = _is_within_spans(text.begins + piece["offset"], piece["unsettled"])
    is_known = (
        (piece["counts"] > 0)
        & is_unresolved[: len(text.shingles)]
        & is_unresolved[search.shingle_words - 1 :]
    )
    for first, last in find_candidate_spans(text.shingles, is_known, search):
        yield first, last + search.shingle_words - 1


def _uncovered_word_ranges(
    piece: dict, text: Shingled, search: PassageSearchConfig
) -> Iterator[tuple[int, int]]:
    is_uncovered = ~_is_within_spans(
        text.begins + piece["offset"], piece["taken"] or []
    )
    for first, stop in np.flatnonzero(
        np.diff(is_uncovered, prepend=False, append=False)
    ).reshape(-1, 2):
        if stop - first >= search.min_words:
            yield first, stop - 1


def _is_within_spans(begins: np.ndarray, spans: list[dict]) -> np.ndarray:
    mask = np.zeros(len(begins), bool)
    for span in spans:
        mask[slice(*begins.searchsorted((span["begin"], span["end"])))] = True
    return mask
