"""SentencePiece encoding: the segmentation of a text with the best total piece score.

The best segmentation is a longest-path problem over the characters, which is
linear in (max, +) algebra. So a giant document needn't be scanned from end to
end: it is split into chunks, and each chunk gives a transfer matrix. Row i is
for a piece of the chunk before that reaches i characters into this one, column
j for a last piece that reaches j characters into the next. The matrices
combine associatively to the state at every border, and each chunk is then
traced back on its own. Texts of one chunk have a single known state at both ends.

The pieces come from a SentencePiece model file. A unigram model's scores are
log-probabilities. A BPE model only tells in which order its pieces were merged,
common ones first; a piece's log-probability is then estimated from its rank.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corrflow.llm import words as W

CHUNK_CHARACTERS = 1 << 15
# Words and their pieces that a worker process keeps before it starts anew.
KEPT_BYTES = 48 << 20
# Ids that are handed on, or turned into text, at once.
IDS_AT_ONCE = 1 << 18
SPACE = "▁"
# What an unknown character costs below the worst piece.
UNKNOWN_PENALTY = 10.0
NEVER = float("-inf")
# The first merged pieces are about equally common; from there on, a piece's share falls as its rank grows.
EQUAL_RANKS = 100
# Scores are whole multiples of this, so that sums are exact in any order.
SCORE_STEP = 2.0 ** -20
_BORDER = re.compile(f"(?<=[^{SPACE}]){SPACE}")
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
# Words of up to so many characters are searched side by side.
SHORT_WORD, WORDS_AT_ONCE = 40, 4000
# A character number and the mark between words fit in so many bits.
CHARACTER_BITS = 22


def piece_scores(scores: dict[str, float]) -> dict[str, float]:
    """Log-probabilities of pieces, from those of a unigram model or the merge order of a BPE model."""
    if all(s == int(s) for s in scores.values()):
        best = max(scores.values())
        scores = {piece: -np.log(best - s + EQUAL_RANKS) for piece, s in scores.items()}
    return {piece: round(s / SCORE_STEP) * SCORE_STEP for piece, s in scores.items()}


class PieceModel:
    """Pieces of a SentencePiece model file with the best-path search over them."""

    def __init__(self, file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=file)
        every = range(model.get_piece_size())
        ids = {model.id_to_piece(i): i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        scores = piece_scores({piece: model.get_score(i) for piece, i in ids.items()})
        self.pieces = {piece: (scores[piece], i) for piece, i in ids.items()}
        self.longest = max(map(len, self.pieces))
        self.unknown_id, self.unknown_score = model.unk_id(), min(s for s, _ in self.pieces.values()) - UNKNOWN_PENALTY
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in every if model.is_byte(i)}
        # If no piece goes on past a space, words can be encoded one by one.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces)
        self.known = W.KnownWords(lambda words: self.best_pieces(words)[:2], KEPT_BYTES)
        # The longest piece for each way to begin; most texts leave all pieces after a few characters.
        self.reach: dict[str, int] = {}
        for piece in self.pieces:
            self.reach[piece[:3]] = max(self.reach.get(piece[:3], 0), len(piece))
        self._build_tree()

    def _build_tree(self) -> None:
        """All beginnings of pieces as a tree: a step is named by the node it leaves and a character, and sorted by that."""
        nodes = {p[:n]: 0 for p in self.pieces for n in range(1, len(p) + 1)}
        nodes = {beginning: number for number, beginning in enumerate(nodes, 1)}
        steps = np.array([nodes.get(b[:-1], 0) << CHARACTER_BITS | ord(b[-1]) for b in nodes], np.int64)
        order = np.argsort(steps)
        self.steps, self.step_to = steps[order], order + 1
        self.node_score = np.array([NEVER, *(self.pieces[b][0] if b in self.pieces else NEVER for b in nodes)])
        self.node_id = np.array([-1, *(self.pieces[b][1] if b in self.pieces else -1 for b in nodes)], np.int32)

    def search(self, text: str, start: int, end: int) -> tuple[list[float], list[int]]:
        """Best score and last piece's start for each position from ``start``, using pieces that begin before ``end``."""
        n = len(text)
        best, back = [NEVER] * (n + 1), [-1] * (n + 1)
        best[start] = 0.0
        find, reach = self.pieces.get, self.reach.get
        for at in range(start, min(end, n)):
            score = best[at]
            if score == NEVER:
                continue
            for to in range(at + 1, min(at + reach(text[at:at + 3], 2), n) + 1):
                piece = find(text[at:to])
                if piece is not None and score + piece[0] > best[to]:
                    best[to], back[to] = score + piece[0], at
            if text[at] not in self.pieces and score + self.unknown_score > best[at + 1]:
                best[at + 1], back[at + 1] = score + self.unknown_score, at
        return best, back

    def trace(self, text: str, start: int, end: int, last: int) -> tuple[float, list[int]]:
        """Score and ids of the best pieces from ``start`` to ``last`` that begin before ``end``."""
        (best, back), ids, at = self.search(text, start, end), [], last
        while at > start:
            piece = self.pieces.get(text[back[at]:at])
            if piece:
                ids.append(piece[1])
            else:
                ids += reversed(self._unknown(ord(text[back[at]])))
            at = back[at]
        return best[last], ids[::-1]

    def best_pieces(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the best pieces of many words in a row, how many ids each word has, and each word's score."""
        sizes, scores = np.fromiter(map(len, words), np.int64, len(words)), np.zeros(len(words))
        order = np.argsort(-sizes, kind="stable")
        n_long = int((sizes > SHORT_WORD).sum())
        owners, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for i in order[:n_long].tolist():
            scores[i], found = self.trace(words[i], 0, len(words[i]), len(words[i]))
            owners.append(np.full(len(found), i))
            ids.append(np.array(found, np.int32))
        for at in range(n_long, len(words), WORDS_AT_ONCE):
            chosen = order[at:at + WORDS_AT_ONCE]
            word, found, scores[chosen] = self._search_short([words[i] for i in chosen.tolist()])
            owners.append(chosen[word])
            ids.append(found)
        owner = np.concatenate(owners)
        return np.concatenate(ids)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words)), scores

    def _unknown(self, character: int) -> list[int]:
        """Ids that stand for an unknown character."""
        return [self.bytes.get(b, self.unknown_id) for b in chr(character).encode()] if self.bytes else [self.unknown_id]

    def _search_short(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The search of ``search`` for many words side by side, longest word first.

        Returns the number of the word that each id belongs to, the ids, and each word's score.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        first = np.cumsum(sizes + 1) - sizes - 1
        # Words are kept apart by a character that no piece has.
        codes = np.frombuffer("\0".join([*words, "\0" * self.longest]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        codes[first + sizes] = 1 << CHARACTER_BITS - 1
        score = np.full((len(codes), self.longest), NEVER)
        piece = np.full((len(codes), self.longest), -1, np.int32)
        at = np.arange(first[-1] + sizes[-1])
        node = np.zeros(len(at), np.int64)
        for n in range(self.longest):
            step = node << CHARACTER_BITS | codes[at + n]
            found = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            there = self.steps[found] == step
            at, node = at[there], self.step_to[found[there]]
            score[at, n], piece[at, n] = self.node_score[node], self.node_id[node]
        unknown = piece[:, 0] < 0
        score[unknown, 0], piece[unknown, 0] = self.unknown_score, -1 - codes[unknown]
        best, last = np.full(len(codes), NEVER), np.zeros(len(codes), np.int64)
        best[first] = 0.0
        for end in range(1, int(sizes[0]) + 1):
            to = first[:np.searchsorted(-sizes, -end, side="right")] + end
            lengths = np.arange(min(end, self.longest), 0, -1)
            begin = to[:, None] - lengths
            total = best[begin] + score[begin, lengths - 1]
            pick = total.argmax(axis=1)
            best[to], last[to] = total[np.arange(len(to)), pick], lengths[pick]
        # Trace all words back at once, a piece each time.
        word, at, traced = np.arange(len(words)), first + sizes, []
        while len(word):
            more = at > first[word]
            word, at = word[more], at[more]
            length = last[at]
            at = at - length
            traced.append((word, piece[at, length - 1]))
        word, ids = (np.concatenate(x)[::-1] for x in zip(*traced))
        order = np.argsort(word, kind="stable")
        word, ids = word[order], ids[order]
        if (ids < 0).any():
            # An unknown character becomes up to four ids, one for each of its bytes.
            characters, which = np.unique(-1 - ids[ids < 0], return_inverse=True)
            spread = np.full((len(ids), 4), -1, np.int32)
            spread[:, 0] = ids
            spread[ids < 0] = np.array([(self._unknown(c) + [-1] * 3)[:4] for c in characters.tolist()], np.int32)[which]
            word, ids = np.repeat(word, (spread >= 0).sum(axis=1)), spread[spread >= 0]
        return word, ids, best[first + sizes]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts whose spaces are marked already, in a row, and where each text's ids begin."""
        if self.by_word:
            split = [_WORD.findall(t) for t in texts]
            ids, ends = self.known.ids(list(chain.from_iterable(split)))
            return ids, ends[np.cumsum([0, *map(len, split)])]
        traced = [self.trace(t, 0, len(t), len(t))[1] for t in texts]
        return np.fromiter(chain.from_iterable(traced), np.int32), np.cumsum([0, *map(len, traced)])

    def borders(self, text: str, size: int) -> tuple[int, int] | None:
        """The first word border that no piece of the chunk before reaches past, and the last one of the chunk."""
        found = _BORDER.search(text, self.longest, size) if self.by_word else None
        if not found:
            return None
        last = next(at for at in range(size - 1, found.start() - 1, -1) if text[at] == SPACE and text[at - 1] != SPACE)
        return found.start(), last

    def transfer(self, text: str, size: int) -> np.ndarray:
        """Best scores through a chunk of ``size`` characters (``text`` looks a piece further), by entry and exit."""
        out = np.full((self.longest, self.longest), NEVER)
        borders = self.borders(text, size)
        if borders:
            # Past the first border all entries go on alike, word by word up to the last.
            first, last = borders
            words = Counter(_WORD.findall(text[first:last]))
            rest = self.best_pieces(list(words))[2] @ np.array([*words.values()], float) + self._exits(text[last:], 0, size - last)
        for entry in range(self.longest):
            if entry >= size:
                # A piece that covers the whole chunk.
                out[entry, entry - size] = 0.0
            elif borders:
                out[entry] = self.search(text[:first], entry, first)[0][first] + rest
            else:
                out[entry] = self._exits(text, entry, size)
        return out

    def _exits(self, text: str, start: int, size: int) -> np.ndarray:
        best = self.search(text, start, size)[0][size:size + self.longest]
        return np.array(best + [NEVER] * (self.longest - len(best)))

    def encode_chunk(self, text: str, size: int, entry: int, exit: int) -> np.ndarray:
        """Ids of the pieces that begin in a chunk, given how far pieces reach over its borders."""
        borders = self.borders(text, size)
        if entry >= size:
            parts = []
        elif not borders:
            parts = [self.trace(text, entry, size, size + exit)[1]]
        else:
            first, last = borders
            parts = [self.trace(text[:first], entry, first, first)[1], self.encode([text[first:last]])[0],
                     self.trace(text[last:], 0, size - last, size - last + exit)[1]]
        return np.concatenate([np.zeros(0, np.int32), *(np.asarray(part, np.int32) for part in parts)])


@lru_cache(maxsize=1)
def _model(file: str) -> PieceModel:
    """One model for all tasks of a worker process, so that later tasks know most words."""
    return PieceModel(file)


@lru_cache(maxsize=1)
def _piece_bytes(file: str) -> pa.Array:
    """The bytes that each id stands for."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=file)
    names = [b"" if model.is_control(i) else model.id_to_piece(i) for i in range(model.get_piece_size())]
    return pa.array([bytes([int(name[3:5], 16)]) if model.is_byte(i) else name and name.replace(SPACE, " ").encode() for i, name in enumerate(names)],
                    pa.large_binary())


def border_states(transfers: np.ndarray) -> list[int]:
    """How far the best path's pieces reach over each border, the text's own start and end included (both 0).

    Neighbouring chunks are combined to one, again and again, until one matrix
    spans the text. On the way back each combined pair tells the state at its
    middle from those at its ends.
    """
    levels = [transfers]
    while len(levels[-1]) > 1:
        left, right = levels[-1][:-1:2], levels[-1][1::2]
        through = left[:, :, 0, None] + right[:, None, 0]
        for middle in range(1, left.shape[1]):
            np.maximum(through, left[:, :, middle, None] + right[:, None, middle], out=through)
        levels.append(np.concatenate([through, levels[-1][2 * len(right):]]))
    states = np.zeros(2, np.int64)
    for level in levels[-2::-1]:
        pairs = len(level) // 2
        left, right = level[0:2 * pairs:2], level[1:2 * pairs:2]
        each = np.arange(pairs)
        more = np.zeros(len(level) + 1, np.int64)
        more[0::2][:len(states)] = states[:len(more[0::2])]
        more[-1] = states[-1]
        more[1:2 * pairs:2] = (left[each, states[:pairs]] + right[each, :, states[1:pairs + 1]]).argmax(axis=1)
        states = more
    return states.tolist()


def _marked(text: Column) -> Column:
    return F.when(text != "", F.concat(F.lit(SPACE), F.replace(text, F.lit(" "), F.lit(SPACE)))).otherwise(F.lit(""))


def _encode_giants(texts: DataFrame, model_file: str, chunk: int) -> DataFrame:
    """``key, ids`` for texts of more than one chunk (columns ``key`` and ``marked``)."""
    longest = PieceModel(model_file).longest
    numbers = F.sequence(F.lit(0), F.floor((F.char_length("marked") - 1) / chunk).cast("int"))
    chunks = (texts.select("key", "marked", F.explode(numbers).alias("number"))
                   .select("key", "number", F.substring(F.col("marked"), F.col("number") * chunk + 1, F.lit(chunk + longest)).alias("part"),
                           F.least(F.lit(chunk), F.char_length("marked") - F.col("number") * chunk).alias("size"))
                   .repartition("key", "number"))

    def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_file)
        for rows in batches:
            found = [model.transfer(text.as_py(), size).ravel() for text, size in zip(rows["part"], rows["size"].to_pylist())]
            yield pa.RecordBatch.from_arrays([rows["key"], rows["number"], pa.array(found, pa.list_(pa.float64()))], ["key", "number", "transfer"])

    def states(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number")
        found = border_states(np.stack(rows["transfer"]).reshape(-1, longest, longest))
        return pd.DataFrame({"key": rows["key"], "number": rows["number"], "entry": found[:-1], "exit": found[1:]})

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_file)
        for rows in batches:
            at, ids = 0, []
            for i, text in enumerate(rows["part"]):
                ids.append(model.encode_chunk(text.as_py(), *(rows[c][i].as_py() for c in ("size", "entry", "exit"))))
                if i + 1 == len(rows) or sum(map(len, ids)) > IDS_AT_ONCE:
                    lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate(ids))
                    yield pa.RecordBatch.from_arrays([rows["key"].slice(at, len(ids)), rows["number"].slice(at, len(ids)), lists], ["key", "number", "ids"])
                    at, ids = i + 1, []

    # A text's matrices are a few hundred numbers for each chunk, and a text is 2 GB at most.
    borders = (chunks.mapInArrow(transfers, "key string, number int, transfer array<double>")
                     .groupBy("key").applyInPandas(states, "key string, number int, entry int, exit int"))
    return (chunks.join(borders, ["key", "number"]).mapInArrow(trace, "key string, number int, ids array<int>")
                  .groupBy("key").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("number", "ids"))), lambda x: x["ids"])).alias("ids")))


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", chunk: int = CHUNK_CHARACTERS) -> DataFrame:
    """``docs`` with ``ids``, the piece ids of each whole text.

    Every row and column stays; an existing column ``ids`` is replaced. Null
    and empty texts have no ids. Unknown characters become byte pieces if the model
    has them. ``model_file`` is read by every executor. The total score is the
    best there is for any ``chunk``. Only where a chunk ends inside a word with
    several equally good segmentations may the one that is taken depend on it.
    """
    def whole(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(model_file)
        for texts in batches:
            parts = []
            for at, to in W.text_blocks(texts):
                ids, first = model.encode(texts.slice(at, to - at).to_pylist())
                parts.append(pa.ListArray.from_arrays(first.astype(np.int32), ids))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    whole.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    marked = _marked(F.coalesce(F.col(text).cast("string"), F.lit("")))
    rows = docs.withColumn("_marked", marked).withColumn("_giant", F.char_length("_marked") > chunk)
    key = F.when(F.col("_giant"), F.sha2("_marked", 256))
    giants = rows.filter("_giant").select(key.alias("key"), F.col("_marked").alias("marked")).dropDuplicates(["key"])
    found = _encode_giants(giants, model_file, chunk).select(F.col("key").alias("_key"), F.col("ids").alias("_ids"))
    columns = [c for c in docs.columns if c != "ids"]
    short = (rows.filter(~F.col("_giant")).withColumn("_ids", F.arrow_udf(whole, "array<int>")("_marked")))
    long = rows.filter("_giant").withColumn("_key", key).join(found, "_key")
    return short.select(*columns, F.col("_ids").alias("ids")).unionByName(long.select(*columns, F.col("_ids").alias("ids")))


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text of piece ids. It equals the encoded text, but for U+2581, the model's own mark of a space."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _piece_bytes(model_file)
        for batch in batches:
            ends = np.cumsum(pc.list_value_length(batch).fill_null(0))
            parts, at = [pa.array([], pa.string())], 0
            while at < len(batch):
                before = ends[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(ends, before + IDS_AT_ONCE, side="right")))
                parts.append(_joined_pieces(batch.slice(at, to - at), table))
                at = to
            yield pa.concat_arrays(parts)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "string")(ids)


def _joined_pieces(ids: pa.Array, table: pa.Array) -> pa.Array:
    # The taken pieces lie in one buffer, so a text is what lies between its first and last piece.
    ends, joined = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).fill_null(0))]), table.take(ids.flatten())
    _, starts, data = joined.buffers()
    offsets = np.frombuffer(starts, np.int64)[ends] if len(joined) else np.zeros(len(ids) + 1, np.int64)
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), data or pa.py_buffer(b"")])
    try:
        texts = pc.utf8_slice_codeunits(texts.cast(pa.large_string()), 1)
    except pa.ArrowInvalid:
        texts = pa.array([t.decode("utf-8", "replace")[1:] for t in texts.to_pylist()], pa.large_string())
    return pc.if_else(ids.is_valid(), texts, None).cast(pa.string())
