"""Detect benchmark contamination in a corpus, so that a model is not trained on its test data.

The benchmark's word n-grams are compiled into Wu-Manber matchers and broadcast, which avoids
shuffling the documents. A benchmark above the size limit is split into parts of about that size;
the corpus is scanned once per part, and the matches are merged.
"""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from airtally.llm.columns import (
    apply_arrow_kernel,
    unique_column_name,
    sanitize_text,
    expand_struct,
)
from airtally.llm.words import ASCII_NON_ALPHANUMERIC, split_words
from airtally.llm.wu_manber import WuManberMatcher

_MATCH_SCHEMA = "n_words long, hit_spans array<struct<start: long, stop: long>>, item_ids array<string>"


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark n-grams cover at least ``percent``% of its words.

    An n-gram is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    ``part_bytes`` limits the benchmark text per broadcast and does not affect the result.
    """

    window_words: int = 13
    percent: int = 5
    part_bytes: int = 8 * 1024**2


class BenchmarkIndex:
    """Index of the distinct n-grams in benchmark items, with one matcher per n-gram length."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, ngram_size: int):
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        self._item_ids = item_ids
        self._vocabulary = words.distinct
        lengths = np.diff(words.offsets)
        widths = np.minimum(lengths, ngram_size)
        self._matchers = []
        posting_lists = [pa.array([], pa.list_(pa.int32()))]
        for width in np.unique(widths[widths > 0]).tolist():
            item_indices = np.flatnonzero(widths == width).astype(np.int32)
            ngram_counts = lengths[item_indices] - width + 1
            starts = concat_ranges(words.offsets[item_indices], ngram_counts).astype(
                np.int32
            )
            ngrams = sliding_window_view(words.numbers, width)[starts]
            unique_ngrams = np.unique_all(
                ngrams.view(f"V{ngrams.itemsize * width}").ravel()
            )
            matcher = WuManberMatcher(
                words.numbers, starts[unique_ngrams.indices], width
            )
            self._matchers.append((matcher, sum(map(len, posting_lists))))
            postings = np.repeat(item_indices, ngram_counts)[
                np.argsort(unique_ngrams.inverse_indices)
            ]
            posting_lists.append(
                to_list_array(postings, lengths_to_offsets(unique_ngrams.counts))
            )
        self._items_of_window = pa.concat_arrays(posting_lists)

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, matched word spans and matched item ids for each text."""
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        vocab_ids = pc.index_in(words.distinct, self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        symbols = vocab_ids.to_numpy()[words.numbers]
        matches = [np.empty((3, 0), np.int64)]
        for matcher, id_offset in self._matchers:
            positions, pattern_ids = matcher.find(symbols)
            matches.append(
                np.stack(
                    [positions, positions + matcher.width, id_offset + pattern_ids]
                )
            )
        starts, stops, ngram_ids = np.concatenate(matches, axis=1)
        text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
        # The texts were searched as one sequence, so drop matches that cross a text boundary.
        valid = np.flatnonzero(stops <= words.offsets[text_indices + 1])
        valid = valid[np.argsort(starts[valid])]
        fields = {
            "n_words": np.diff(words.offsets),
            "hit_spans": _spans(
                starts[valid], stops[valid], text_indices[valid], words.offsets
            ),
            "item_ids": self._items(ngram_ids[valid], text_indices[valid], len(texts)),
        }
        return pa.record_batch(fields).to_struct_array()

    def _items(
        self, ngram_ids: np.ndarray, text_indices: np.ndarray, num_texts: int
    ) -> pa.ListArray:
        ids_by_text = [[]] * num_texts
        bounds = np.searchsorted(text_indices, np.arange(num_texts + 1))
        for text_idx in np.unique(text_indices):
            matched_ngrams = np.unique(
                ngram_ids[bounds[text_idx] : bounds[text_idx + 1]]
            )
            item_indices = self._items_of_window.take(matched_ngrams).flatten().unique()
            ids_by_text[text_idx] = (
                self._item_ids.take(item_indices).drop_null().to_pylist()
            )
        return pa.array(ids_by_text, pa.list_(pa.string()))


def _spans(
    starts: np.ndarray, stops: np.ndarray, text_indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Merge overlapping matches, sorted by start, into spans relative to each text."""
    max_stops = np.maximum.accumulate(stops)
    is_new_span = starts >= np.append(0, max_stops[:-1])
    text_starts = offsets[text_indices[is_new_span]]
    spans = {
        "start": starts[is_new_span] - text_starts,
        "stop": max_stops[np.roll(is_new_span, -1)] - text_starts,
    }
    bounds = np.searchsorted(text_indices[is_new_span], np.arange(len(offsets)))
    return to_list_array(pa.record_batch(spans).to_struct_array(), bounds)


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Add ``n_words``, ``hit_spans``, ``item_ids``, ``n_hit`` and ``contaminated``.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits
    and non-ASCII characters, with A-Z lowercased. A word is a hit if it is part of any matched
    n-gram. ``hit_spans`` are the 0-based word ranges of the hits, and ``item_ids`` are the distinct
    ids of the matched items, sorted as strings.

    A null or empty document has no words and is not contaminated; a null or empty item has no
    n-grams. An item with a null id produces hits but is not listed, and items that share an id are
    listed once. The ``rule.percent`` threshold is inclusive. Duplicate rows are kept, empty input
    gives empty output, and an empty benchmark matches nothing. Other columns pass through, unless
    they share a name with one of the five output columns.
    """
    item_id = F.col("item_id").cast("string").alias("item_id")
    items_df = benchmark_df.select(item_id, sanitize_text().alias("text"))
    total_bytes = items_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1)
    ).first()[0]
    num_parts = (total_bytes or 0) // rule.part_bytes + 1
    part_id = F.pmod(F.xxhash64("item_id", "text"), num_parts)
    match_exprs = [
        _match_benchmark(items_df.filter(part_id == part), rule)
        for part in range(num_parts)
    ]
    matches_df = expand_struct(documents_df, match_exprs[0])
    if num_parts > 1:
        matches_df = _merge_additional_matches(
            matches_df, documents_df, match_exprs[1:]
        )
    n_hit = F.col("n_hit")
    return (
        matches_df.withColumn("item_ids", F.array_sort(F.array_distinct("item_ids")))
        .withColumn("n_hit", _covered_length(F.col("hit_spans")))
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= rule.percent * F.col("n_words")),
        )
    )


def _match_benchmark(items_df: DataFrame, rule: ContaminationRule) -> Column:
    table = items_df.distinct().toArrow()
    columns = (table[name].combine_chunks() for name in ("item_id", "text"))
    index = items_df.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(*columns, rule.window_words)
    )

    def search(texts: pa.Array) -> pa.Array:
        return index.value.search(texts)

    return apply_arrow_kernel(
        items_df.sparkSession, search, sanitize_text(), _MATCH_SCHEMA
    )


def _merge_additional_matches(
    matches_df: DataFrame, documents_df: DataFrame, match_exprs: list[Column]
) -> DataFrame:
    """Merge in the remaining parts' matches, one scan each so no worker holds two parts at once."""
    join_key = unique_column_name(matches_df, "digest")
    extra_col = unique_column_name(matches_df, "more")
    digest = F.sha2(sanitize_text(), 256)
    scans = (
        documents_df.select(digest.alias(join_key), expr.alias(extra_col))
        for expr in match_exprs
    )
    array_cols = ("hit_spans", "item_ids")
    collected = F.struct(
        *(
            F.flatten(F.collect_set(F.col(extra_col)[name])).alias(name)
            for name in array_cols
        )
    )
    extra_matches_df = (
        functools.reduce(DataFrame.union, scans)
        .filter(F.size(F.col(extra_col)["hit_spans"]) > 0)
        .groupBy(join_key)
        .agg(collected.alias(extra_col))
    )
    joined_df = matches_df.join(
        extra_matches_df.hint("rebalance"), digest == F.col(join_key), "left"
    )
    merged_cols = {
        name: F.coalesce(F.concat(name, F.col(extra_col)[name]), name)
        for name in array_cols
    }
    merged_cols["hit_spans"] = F.sort_array(merged_cols["hit_spans"])
    return joined_df.withColumns(merged_cols).drop(join_key, extra_col)


def _covered_length(spans: Column) -> Column:
    """Count the positions covered by ``spans``, which must be sorted by start and may overlap."""

    def add_span(acc: Column, span: Column) -> Column:
        max_stop = F.greatest(acc["reached"], span["stop"])
        total = acc["total"] + max_stop - F.greatest(acc["reached"], span["start"])
        return F.struct(total.alias("total"), max_stop.alias("reached"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("total"), zero.alias("reached")), add_span
    )["total"]
