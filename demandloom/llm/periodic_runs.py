"""Detection of periodic runs of words (tandem repeats), as found in degenerate model output and spam.

A position *matches* for period q if its word recurs q words later; a run is a long interval of matches. Periods are
processed in octaves, the ranges ``[scale, 2 * scale)``. Boundaries are spaced so that every run in the octave has a
match on at least one, where two Z-functions measure how far each period extends in both directions (Main and Lorentz,
1984). Overlapping tiles of a few boundaries can therefore be scanned independently in any task, and Spark merges the
resulting intervals by document and period.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from demandloom.llm.batches import (
    split_by_size,
    sizes_to_offsets,
    build_list_array,
    factorize_words,
    positions_within_lists,
)
from demandloom.llm.tables import select_texts_with_id
from demandloom.runtime import materialize_lookup, repartition_for_compute

# The text hash distinguishes rows with the same id.
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_TILE_SCHEMA = "doc_id long, text_hash long, scale long, offset long, words array<int>, boundaries array<long>"
_FRAGMENT_SCHEMA = "doc_id long, text_hash long, period long, start long, stop long"
# Number of positions compared on each side of a boundary to prefilter it before its tile is shuffled.
_SPOT_CHECKS = 8


@dataclass(frozen=True)
class RunSettings:
    """A run has at least ``min_words`` words and ``min_repeats`` periods. A tile spans about ``tile_words`` or more."""

    min_words: int = 6
    min_repeats: int = 4
    tile_words: int = 4096

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError(
                f"a run repeats its period at least twice, not {self.min_repeats} times"
            )

    def spacing(self, scale: int) -> int:
        """Return an octave's boundary spacing, which is the minimum number of matches in any of its runs."""
        return (self.min_repeats - 1) * scale


def find_runs(docs: DataFrame, settings: RunSettings = RunSettings()) -> DataFrame:
    """Return one row per run: ``doc_id``, ``text_hash``, and its ``start``, ``length`` and minimal ``period`` in words.

    Words are split on ASCII whitespace. Runs are maximal: no adjacent word continues the period.
    """

    def split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in split_by_size(pc.binary_length(batch["text"]).to_numpy()):
                yield from _build_tiles(batch[row_slice], settings)

    def scan_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = zip(
                *(batch[name] for name in ("scale", "offset", "words", "boundaries"))
            )
            results = [
                _find_tile_intervals(*(value.as_py() for value in tile), settings)
                for tile in tiles
            ]
            keys = batch.select(_DOCUMENT_KEY).take(
                np.arange(len(batch)).repeat(list(map(len, results)))
            )
            intervals = (
                np.array(
                    [interval for result in results for interval in result], np.int64
                )
                .reshape(-1, 3)
                .T
            )
            yield pa.record_batch(
                [*keys.columns, *intervals],
                names=[*_DOCUMENT_KEY, "period", "start", "stop"],
            )

    tiles = repartition_for_compute(
        _with_text_hash(docs).mapInArrow(split_into_tiles, _TILE_SCHEMA),
        [*_DOCUMENT_KEY, "scale", "offset"],
        tasks_per_core=2,
    )
    runs = _merge_intervals(tiles.mapInArrow(scan_tiles, _FRAGMENT_SCHEMA))
    return runs.filter(
        col("length")
        >= greatest(lit(settings.min_words), settings.min_repeats * col("period"))
    )


def collapse_runs(docs: DataFrame, settings: RunSettings = RunSettings()) -> DataFrame:
    """Return each document's ``doc_id``, its ``runs`` sorted by start and period, and its ``collapsed`` text.

    Collapsing removes each run's words after its first period and joins the rest with single spaces. A null or blank
    text has no runs and collapses to an empty string. Rows with a null id are dropped, rows with duplicate ids are
    processed independently, and other columns are not read. A single task factorizes each text's words, using about
    30 times its size in memory; the search of a long text is then distributed across tasks. The texts are shuffled
    only if the runs are too large to broadcast.
    """
    sorted_runs = sort_array(collect_list(struct("start", "period", "length"))).alias(
        "runs"
    )
    runs = materialize_lookup(
        find_runs(docs, settings).groupBy(*_DOCUMENT_KEY).agg(sorted_runs)
    )
    docs_with_runs = (
        _with_text_hash(docs)
        .join(runs, _DOCUMENT_KEY, "left")
        .withColumn("runs", coalesce("runs", array()))
    )
    return docs_with_runs.select(
        "doc_id", "runs", _collapse_repeats("text", "runs").alias("collapsed")
    )


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return select_texts_with_id(docs).withColumn("text_hash", xxhash64("text"))


def _build_tiles(
    docs: pa.RecordBatch, settings: RunSettings
) -> Iterator[pa.RecordBatch]:
    """Yield a ``_TILE_SCHEMA`` batch per octave, skipping tiles where no boundary can be in a run of that octave."""
    words, doc_offsets = factorize_words(docs["text"])
    doc_lengths = np.diff(doc_offsets)
    for scale in (
        2**octave
        for octave in range(int(doc_lengths.max() // settings.min_repeats).bit_length())
    ):
        spacing = settings.spacing(scale)
        counts = np.where(
            doc_lengths >= settings.min_repeats * scale,
            (doc_lengths - scale - 1) // spacing + 1,
            0,
        )
        doc_idx, boundaries = (
            np.arange(len(doc_lengths)).repeat(counts),
            positions_within_lists(counts) * spacing,
        )
        candidates = _candidate_boundary_mask(
            words, doc_offsets, doc_offsets[doc_idx] + boundaries, scale, spacing
        )
        doc_idx, boundaries, tile_size = (
            doc_idx[candidates],
            boundaries[candidates],
            max(settings.tile_words, 4 * spacing),
        )
        first_idx = np.flatnonzero(
            (np.diff(doc_idx, prepend=-1) != 0)
            | (np.diff(boundaries // tile_size, prepend=-1) != 0)
        )
        group_offsets, doc_idx = (
            np.append(first_idx, len(boundaries)),
            doc_idx[first_idx],
        )
        starts = np.maximum(boundaries[first_idx] - spacing, 0)
        lengths = (
            np.minimum(
                boundaries[group_offsets[1:] - 1] + spacing + 2 * scale,
                doc_lengths[doc_idx],
            )
            - starts
        )
        word_idx = (doc_offsets[doc_idx] + starts).repeat(
            lengths
        ) + positions_within_lists(lengths)
        word_lists = build_list_array(sizes_to_offsets(lengths), words[word_idx])
        tiles = {
            "scale": np.full(len(starts), scale),
            "offset": starts,
            "words": word_lists,
        }
        keys = {name: docs[name].take(doc_idx) for name in _DOCUMENT_KEY}
        yield pa.record_batch(
            keys | tiles | {"boundaries": build_list_array(group_offsets, boundaries)}
        )


def _candidate_boundary_mask(
    words: np.ndarray,
    doc_offsets: np.ndarray,
    boundaries: np.ndarray,
    scale: int,
    spacing: int,
) -> np.ndarray:
    """Return the indices of boundaries that meet the necessary conditions for being in a run of this octave.

    Some period must match at the boundary and at sampled positions on one side. No shorter period may hold around it,
    or a long run would be shuffled again in every higher octave. All multiples of a shorter period match, so it is
    detected from the gap between two matching periods.
    """
    shifted = boundaries[:, None] + np.arange(scale, 2 * scale)
    boundary_idx, periods = np.nonzero(
        words.take(shifted, mode="clip") == words[boundaries, None]
    )
    radius, anchors, shifted = (
        (spacing + 1) // 2,
        boundaries[boundary_idx, None],
        shifted[boundary_idx, periods, None],
    )
    sample_offsets = np.unique(
        np.linspace(0, radius - 1, _SPOT_CHECKS).astype(np.int64)
    )
    matches_right, matches_left = (
        (
            words.take(anchors + offsets, mode="clip")
            == words.take(shifted + offsets, mode="clip")
        ).all(axis=1)
        for offsets in (sample_offsets, -1 - sample_offsets)
    )
    periods = periods[matches_right | matches_left]
    candidates, first_idx, counts = np.unique(
        boundary_idx[matches_right | matches_left],
        return_index=True,
        return_counts=True,
    )
    multi_period = np.flatnonzero(counts > 1)
    gaps = periods[first_idx[multi_period] + 1] - periods[first_idx[multi_period]]
    return np.delete(
        candidates,
        multi_period[
            _is_period(
                words, doc_offsets, boundaries[candidates[multi_period]], gaps, scale
            )
        ],
    )


def _is_period(
    words: np.ndarray,
    doc_offsets: np.ndarray,
    boundaries: np.ndarray,
    gaps: np.ndarray,
    scale: int,
) -> np.ndarray:
    """Check if each gap (below ``scale``) is a period from ``2 * scale`` before its boundary to ``4 * scale`` after.

    Any run of this octave through the boundary has two full periods inside that window. It would then also have a
    period that divides both its own and the gap (Fine and Wilf, 1965), and so belong to a lower octave.
    """
    end_idx = doc_offsets.searchsorted(boundaries, side="right")[:, None]
    positions = (boundaries[:, None] + np.arange(-2 * scale, 4 * scale)).clip(
        doc_offsets[end_idx - 1], doc_offsets[end_idx] - gaps[:, None] - 1
    )
    return (words.take(positions) == words.take(positions + gaps[:, None])).all(axis=1)


def _find_tile_intervals(
    scale: int,
    offset: int,
    words: list[int],
    boundaries: list[int],
    settings: RunSettings,
) -> list[list[int]]:
    """Return ``[period, start, stop]`` for each match interval around a tile's boundaries, clipped to the tile."""
    spacing = settings.spacing(scale)
    intervals = []
    last_by_period = {}
    for boundary in boundaries:
        pos = boundary - offset
        z_right = z_function(words[pos : pos + spacing + 2 * scale], 2 * scale)
        max_period = len(z_right) - 1
        left_words = words[max(pos - spacing, 0) : pos][::-1]
        z_left = z_function(
            [*left_words, -1, *words[pos : pos + max_period][::-1], *left_words],
            len(left_words) + max_period - scale + 2,
        )
        min_period = 1
        for period in range(scale, max_period + 1):
            start = boundary - z_left[scale - period - 1]
            stop = boundary + z_right[period]
            if not z_right[period] or stop - start < spacing:
                continue
            while min_period + z_right[min_period] < period:
                min_period += 1
            # Skip multiples of a shorter period, which describe the same run.
            if min_period < period and period % min_period == 0:
                continue
            if period in last_by_period and start <= last_by_period[period][2]:
                last_by_period[period][2] = stop
            else:
                last_by_period[period] = [period, start, stop]
                intervals.append(last_by_period[period])
    return intervals


def z_function(items: Sequence[int], count: int) -> list[int]:
    """Return the first ``count`` Z-values, each suffix's common prefix length with ``items`` (Gusfield). Z[0] is 0."""
    lengths = [0] * min(count, len(items))
    left = 0
    right = 0
    for i in range(1, len(lengths)):
        length = min(right - i, lengths[i - left]) if i < right else 0
        while i + length < len(items) and items[length] == items[i + length]:
            length += 1
        lengths[i] = length
        if i + length > right:
            left, right = i, i + length
    return lengths


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals by document and period, and compute each run's length in words."""
    window = Window.partitionBy(*_DOCUMENT_KEY, "period").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.distinct().withColumn(
        "begins", when(col("start") <= prev_max_stop, 0).otherwise(1)
    )
    by_run = flagged.withColumn("run_no", F.sum("begins").over(window)).groupBy(
        *_DOCUMENT_KEY, "period", "run_no"
    )
    length = F.max("stop") - F.min("start") + col("period")
    runs = by_run.agg(F.min("start").alias("start"), length.alias("length"))
    return runs.select(*_DOCUMENT_KEY, "start", "length", "period")


def _collapse_repeats(text_col: str, runs_col: str) -> Column:
    @arrow_udf("string")
    def collapse(texts: pa.Array, run_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.cast(pa.binary()), run_lists)
        return pa.array(
            (
                _join_retained_words(text.as_py().split(), runs.as_py())
                for text, runs in pairs
            ),
            pa.string(),
        )

    return collapse(text_col, runs_col)


def _join_retained_words(words: list[bytes], runs: list[dict]) -> bytes:
    retained, cursor = [], 0
    for start, stop in sorted(
        (run["start"] + run["period"], run["start"] + run["length"]) for run in runs
    ):
        retained += words[cursor:start]
        cursor = max(cursor, stop)
    return b" ".join(retained + words[cursor:])
