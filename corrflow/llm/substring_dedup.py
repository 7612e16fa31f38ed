"""Remove long passages that occur more than once, found with FM-indexes.

A window is ``min_words`` consecutive words of one document. Every word that
lies in a window whose words also start anywhere else is removed.

The corpus is divided so that equal windows always meet in one shard, and a
shard holds few passages that can't repeat:

1. Each window is named by its anchor, the k-gram of least hash in it. Equal
   windows have equal anchors, so a window whose anchor occurs once is unique.
2. Runs of neighbouring windows with the same repeated anchor form passages.
   Equal passages are merged and counted before they are sent on. Where an
   anchor is very common, its windows are named by their whole content, so
   that a phrase that a third of all documents hold doesn't fill one shard.
3. Each shard builds a compressed FM-index of its passages (Burrows-Wheeler
   transform in a wavelet matrix of packed bits). Backward search gives the
   matching statistics of each passage as it streams through: how far back
   from each point its words occur at two places or more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corrflow.llm import words as W

ANCHOR_WORDS = 12
# Occurrences from which an anchor's windows are dealt out by their whole content.
COMMON_ANCHOR = 1000
DOCS_PER_SHARD = 2000
WINDOWS_PER_PASSAGE = 60


class WaveletMatrix:
    """Counts of a symbol before a position, over packed bits: one bit vector for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for bit in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.concatenate([packed, np.zeros(8 + -len(packed) % 8, np.uint8)]).view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, before, len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        start = np.zeros_like(at)
        for bit, packed, before, zeros in self.levels:
            is_one = (symbol >> bit & 1).astype(bool)
            at_ones, start_ones = (before[p >> 6] + np.bitwise_count(packed[p >> 6] & ((np.uint64(1) << (p & 63).astype(np.uint64)) - np.uint64(1)))
                                   for p in (at, start))
            at = np.where(is_one, zeros + at_ones, at - at_ones)
            start = np.where(is_one, zeros + start_ones, start - start_ones)
        return at - start


class FMIndex:
    """Full-text index of weighted sequences, for patterns of up to ``depth`` symbols.

    ``symbols`` holds all sequences one after the other, numbered from 1, each
    ended by a 0. Suffixes are ordered by their first ``depth`` symbols, which
    is all that patterns of that length need.
    """

    def __init__(self, symbols: np.ndarray, weights: np.ndarray, depth: int):
        order_key = symbols.astype(np.int64)
        done = 1
        while done < depth:
            # Ranks by 2 * done symbols (or depth) from ranks by done symbols; beyond a 0 nothing counts.
            step = min(done, depth - done)
            follow = np.concatenate([order_key[step:], np.zeros(step, np.int64)])
            order_key = np.unique(order_key * (len(symbols) + 2) + follow, return_inverse=True)[1]
            done += step
        suffixes = np.argsort(order_key, kind="stable")
        n_symbols = int(symbols.max()) + 1
        self.bwt = WaveletMatrix(symbols[suffixes - 1], n_symbols)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=n_symbols))])
        self.weight_before = np.concatenate([[0], np.cumsum(weights[suffixes])])

    def matching_statistics(self, symbols: np.ndarray, ends: np.ndarray, stride: int, depth: int, least: int = 2) -> np.ndarray:
        """For each end, how many symbols back from it (``stride`` apart, ``depth`` at most) occur ``least`` times or more."""
        found = np.zeros(len(ends), np.int64)
        at = np.arange(len(ends))
        low, high = self.smaller[symbols[ends]], self.smaller[symbols[ends] + 1]
        for length in range(1, depth + 1):
            if length > 1:
                symbol = symbols[ends[at] - (length - 1) * stride]
                low, high = (self.smaller[symbol] + self.bwt.rank(symbol, x) for x in (low, high))
            often = self.weight_before[high] - self.weight_before[low] >= least
            at, low, high = at[often], low[often], high[often]
            found[at] = length
        return found


def repeated_windows(passages: list[str], counts: np.ndarray, min_words: int) -> list[np.ndarray]:
    """For each distinct passage, which of its windows occur at two places or more among all of them.

    Words are taken several at a time: with windows of 35 words a symbol stands
    for 7 words, and 5 backward steps compare a window. Symbols that start
    7 words apart form a sequence, so each passage gives 7 sequences.
    """
    stride = next(k for k in range(min(8, min_words), 0, -1) if min_words % k == 0)
    depth = min_words // stride
    split = W.split_words(pa.array(passages, pa.large_string()))
    per_word = W.rolling(split.hashes(), stride)
    sizes = np.diff(split.first) - stride + 1
    passage = np.repeat(np.arange(len(passages)), sizes)
    inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = np.unique(per_word[inside + split.first[passage]], return_inverse=True)[1] + 1
    # Put the symbols in sequence order, a 0 after each sequence; place is where each symbol went.
    lane = inside % stride
    order = np.lexsort((inside, lane, passage))
    new = np.concatenate([[False], np.diff(passage[order] * stride + lane[order]) != 0])
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order)) + np.cumsum(new) + 1
    symbols = np.zeros(len(order) + int(new.sum()) + 2, np.int64)
    weights = np.zeros(len(symbols), np.int64)
    symbols[place] = grams
    # An occurrence of a window is counted at its first word; shorter suffixes can't start one.
    weights[place] = counts[passage]
    index = FMIndex(symbols, weights, depth)
    # In sequence order neighbours of a lane lie next to each other.
    is_end = inside >= (depth - 1) * stride
    found = index.matching_statistics(symbols, place[is_end], 1, depth) == depth
    return np.split(found, np.cumsum(np.diff(split.first) - min_words + 1)[:-1])


def _anchors(hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """K-gram hashes of a text, and for each window the position of its anchor (the first of the least hashes)."""
    k = min(ANCHOR_WORDS, min_words)
    grams = W.rolling(hashes, k)
    span = min_words - k + 1
    least = np.lib.stride_tricks.sliding_window_view(grams, span)
    return grams, np.arange(len(least)) + least.argmin(axis=1)


def _texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, W.Words, np.ndarray]]:
    """Blocks of rows with their words and word hashes."""
    for batch in batches:
        for at, to in W.text_blocks(batch.column(column)):
            part = batch.slice(at, to - at)
            split = W.split_words(part.column(column))
            yield part, split, split.hashes()


def text_key(text: str) -> Column:
    """128 bits that stand for a text: equal texts are handled as one, with a count."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def _anchor_rows(texts: DataFrame, min_words: int) -> DataFrame:
    """``key, anchor``: every place in a text that is the anchor of some window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, split, hashes in _texts(batches, 1):
            found = []
            for at, to in zip(split.first[:-1], split.first[1:]):
                if to - at >= min_words:
                    grams, anchor = _anchors(hashes[at:to], min_words)
                    found.append(grams[np.unique(anchor)].view(np.int64))
                else:
                    found.append(np.zeros(0, np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(offsets, np.concatenate(found))], ["key", "anchors"])

    found = texts.select("key", "text").mapInArrow(run, "key struct<a:long,b:long>, anchors array<long>")
    return found.select("key", F.explode("anchors").alias("anchor"))


def _passage_rows(texts: DataFrame, text_at: int, min_words: int) -> DataFrame:
    """``key, start, name, passage``: runs of windows with one repeated anchor, named by it.

    The last two columns of ``texts`` are the text's key and its repeated anchors
    with their counts. Passages hold their words joined by one space.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, split, hashes in _texts(batches, text_at):
            data = split.data.tobytes()
            rows, starts, names, passages = [], [], [], []
            for i in range(part.num_rows):
                at, to = split.first[i], split.first[i + 1]
                known = part.column(part.num_columns - 1)[i].values.flatten()
                known, counts = (x.to_numpy(zero_copy_only=False) for x in known)
                order = np.argsort(known)
                known, counts = known[order], counts[order]
                grams, anchor = _anchors(hashes[at:to], min_words)
                own = grams[anchor].view(np.int64)
                spot = np.minimum(np.searchsorted(known, own), len(known) - 1)
                often = np.where(known[spot] == own, counts[spot], 0)
                is_common = often >= COMMON_ANCHOR
                name = np.where(is_common, W.rolling(hashes[at:to], min_words).view(np.int64), own) if is_common.any() else own
                new = (anchor[1:] != anchor[:-1]) | is_common[1:] | (np.arange(1, len(anchor)) % WINDOWS_PER_PASSAGE == 0)
                first = np.concatenate([[0], np.flatnonzero(new) + 1])
                last = np.concatenate([first[1:], [len(anchor)]]) - 1
                keep = often[first] > 0
                first, last = first[keep], last[keep]
                rows += [i] * len(first)
                starts.append(first)
                names.append(name[first])
                passages += [b" ".join(data[a:b].split())
                             for a, b in zip(split.start[at + first].tolist(), split.end[at + last + min_words - 1].tolist())]
            yield pa.RecordBatch.from_arrays(
                [part.column(part.num_columns - 2).take(pa.array(rows, pa.int64())), pa.array(np.concatenate(starts), pa.int32()),
                 pa.array(np.concatenate(names), pa.int64()), pa.array(passages, pa.binary()).cast(pa.string())],
                ["key", "start", "name", "passage"])

    return texts.mapInArrow(run, "key struct<a:long,b:long>, start int, name long, passage string")


def _search_shard(min_words: int):
    def run(shard: pd.DataFrame) -> pd.DataFrame:
        found = repeated_windows(shard["passage"].tolist(), shard["n"].to_numpy(), min_words)
        masks = np.array([int(np.left_shift(1, np.flatnonzero(x)).sum()) for x in found], np.int64)
        return pd.DataFrame({"passage_key": shard["passage_key"], "mask": masks})[masks != 0]
    return run


def repeated_windows_of_texts(docs: DataFrame, text: str = "text", min_words: int = 35) -> DataFrame:
    """``key, windows`` for each distinct text that has repeated windows.

    ``key`` is the text's ``text_key``. ``windows`` lists a first word and a
    mask each: bit b is set if the window b words further on is repeated.
    """
    shards = docs.count() // DOCS_PER_SHARD + 1
    keyed = docs.withColumn("_key", text_key(text))
    anchors = _anchor_rows(keyed.select(F.col("_key").alias("key"), F.col(text).cast("string").alias("text")), min_words)
    common = anchors.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1")
    # Named by its complement, the count is shuffled on its own. The join can then split an anchor that very many texts hold.
    common = common.select(F.bitwise_not("anchor").alias("_complement"), "n")
    hits = anchors.join(common, F.col("anchor") == F.bitwise_not("_complement")).groupBy("key").agg(F.collect_set(F.struct("anchor", "n")).alias("_common")).withColumnRenamed("key", "_hit_key")
    # Joined with all their columns, so that one shuffle of the texts serves this and the final join.
    passages = (_passage_rows(keyed.join(hits, F.col("_key") == F.col("_hit_key")), keyed.columns.index(text), min_words)
                .withColumn("passage_key", F.struct(F.xxhash64("name", "passage").alias("a"), F.xxhash64("passage", "name").alias("b"))))
    # Equal passages are merged before they are sent, and searched once.
    distinct = (passages.groupBy("passage_key").agg(F.count("*").alias("n"), F.first("name").alias("name"), F.first("passage").alias("passage"))
                        .withColumn("shard", F.pmod(F.xxhash64("name"), F.lit(shards))))
    found = (distinct.select("shard", "passage_key", "passage", "n").groupBy("shard")
                     .applyInPandas(_search_shard(min_words), "passage_key struct<a:long,b:long>, mask long"))
    return (passages.select("key", "start", "passage_key").join(found, "passage_key")
                    .groupBy("key").agg(F.collect_set(F.struct("start", "mask")).alias("windows")))


def _cut(min_words: int):
    def run(text: pa.Array, windows: pa.Array) -> pa.Array:
        texts, n_words, n_removed = [], [], []
        for at, to in W.text_blocks(text):
            part = text.slice(at, to - at)
            split = W.split_words(part)
            offsets = W.text_bytes(part)[1]
            for i in range(to - at):
                start = split.start[split.first[i]:split.first[i + 1]]
                n_words.append(len(start))
                if not windows[at + i].is_valid:
                    texts.append(part[i].as_py())
                    n_removed.append(0)
                    continue
                first, mask = (x.to_numpy(zero_copy_only=False) for x in windows[at + i].values.flatten())
                run_no, bit = np.nonzero(mask[:, None] >> np.arange(WINDOWS_PER_PASSAGE) & 1)
                begin = first[run_no] + bit
                change = np.bincount(begin, minlength=len(start) + 1)
                change -= np.bincount(begin + min_words, minlength=len(start) + 1)
                removed = np.cumsum(change)[:-1] > 0
                # Each removed word goes with the white space after it.
                bounds = np.concatenate([start, [offsets[i + 1]]])
                pieces, edge = [split.data[offsets[i]:bounds[0]].tobytes()], np.flatnonzero(np.diff(removed, prepend=True, append=True))
                for a, b in zip(edge[::2], edge[1::2]):
                    pieces.append(split.data[bounds[a]:bounds[b]].tobytes())
                texts.append(b"".join(pieces).decode("utf-8"))
                n_removed.append(int(removed.sum()))
        return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                                          ["text", "n_words", "n_removed"])
    return run


def remove_repeats(docs: DataFrame, text: str = "text", min_words: int = 35) -> DataFrame:
    """``docs`` without the words that repeated windows cover; adds ``n_words`` and ``n_removed``.

    Words are runs of anything but ASCII white space, compared as they are.
    Windows are judged on the input, so all copies of a passage go, the first
    included. White space between kept words stays. Every row and column
    stays: a null text is null with 0 words, a text shorter than ``min_words``
    is unchanged, and a text that is repeated whole becomes empty. Repeated
    rows are copies of each other. Existing columns ``n_words`` and
    ``n_removed`` are replaced.
    """
    found = repeated_windows_of_texts(docs, text, min_words)
    cut = F.arrow_udf(_cut(min_words), "text string, n_words long, n_removed long")
    keyed, found = docs.withColumn("_key", text_key(text)), found.withColumnsRenamed({"key": "_found_key", "windows": "_windows"})
    joined = keyed.join(found, F.col("_key") == F.col("_found_key"), "left")
    return (joined.withColumn("_cut", cut(F.col(text).cast("string"), F.col("_windows")))
                  .withColumns({text: F.col("_cut.text"), "n_words": F.col("_cut.n_words"), "n_removed": F.col("_cut.n_removed")})
                  .select(*[c for c in docs.columns if c not in ("n_words", "n_removed")], "n_words", "n_removed"))
