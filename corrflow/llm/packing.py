"""Pack token sequences by vector bin packing.

A training sequence has three limits at once: tokens, segments and
loss-bearing tokens. The next example for an open sequence is the one that
fits and whose demands have the largest dot product with what is still free,
so an example that uses much of what is plentiful comes first.

Each task packs its own rows, block by block, and carries the open sequence
from one block to the next. Nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corrflow.llm import words as W

BLOCK_TEXTS = 1000
WORDS_AT_ONCE = 500
# Words and their ids that a worker process keeps before it starts anew.
KEPT_BYTES = 64 << 20

_BYTES = np.arange(256)
_SEPARATORS = np.isin(_BYTES, [10, 32])
# Words also part between a letter and one of these marks.
_LETTER_AND_MARK = ((_BYTES >= 97) & (_BYTES <= 122), np.isin(_BYTES, list(b".,")))

# What is known of each piece: its token ids, or their CRC-32 as little-endian 32-bit numbers.
IDS, CRC32 = "ids", "ids_crc32"
_CONTENT = {IDS: "array<int>", CRC32: "long"}


@dataclass(frozen=True)
class Limits:
    """What a sequence holds at most."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


class WordTokenizer:
    """Ids of whole texts from a lower-casing tokenizer that never merges across a space or from a letter to a mark, nor splits letters.

    Each different word is encoded once and then known by its hash. A mark
    after a letter starts a word of its own here, and A-Z are lower-cased first, so
    that fewer words differ.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.known = W.KnownWords(self._find, KEPT_BYTES)
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.array([(self.tokenizer.id_to_token(i) or "").endswith(suffix) for i in range(self.tokenizer.get_vocab_size())])

    def _find(self, hashes: list[int]) -> tuple[np.ndarray, np.ndarray]:
        words = self.block.texts(self.place[np.searchsorted(self.hashes, np.array(hashes, np.uint64))])
        # Letters alone are one word to the tokenizer as well, so many can be encoded in one text and told apart by the tokens that end words.
        words = [w.decode() for w in words]
        alone = np.fromiter(map(str.isalpha, words), bool, len(words))
        letters = np.flatnonzero(alone)
        joined = [" ".join(words[i] for i in letters[at:at + WORDS_AT_ONCE].tolist()) for at in range(0, len(letters), WORDS_AT_ONCE)]
        ids = np.fromiter(chain.from_iterable(e.ids for e in self._encode(joined)), np.int32)
        last = np.flatnonzero(self.ends_word[ids])
        if len(last) != len(letters):
            letters, ids, last = letters[:0], ids[:0], last[:0]
        sizes = np.zeros(len(words), np.int64)
        sizes[letters] = np.diff(last, prepend=-1)
        others = np.flatnonzero(sizes == 0)
        found = [e.ids for e in self._encode([words[i] for i in others.tolist()])]
        sizes[others] = list(map(len, found))
        out, from_letters = np.empty(sizes.sum(), np.int32), np.repeat(np.isin(np.arange(len(words)), letters), sizes)
        out[from_letters], out[~from_letters] = ids, np.fromiter(chain.from_iterable(found), np.int32)
        return out, sizes

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; a null has none."""
        self.block = W.split_words(texts, _SEPARATORS, lower=True, marks=_LETTER_AND_MARK)
        hashes = self.block.hashes()
        order = np.argsort(hashes)
        new = np.diff(hashes[order], prepend=np.uint64(0)) != 0
        new[:1] = True
        self.place = order[new]
        self.hashes = hashes[self.place]
        number = np.empty(len(hashes), np.int64)
        number[order] = np.cumsum(new) - 1
        found, ends = self.known.ids(self.hashes.tolist())
        sizes = np.diff(ends)[number]
        last = np.cumsum(sizes)
        ids = found[np.arange(last[-1] if len(last) else 0) + np.repeat(ends[number] - last + sizes, sizes)]
        return np.split(ids, np.concatenate([[0], last])[self.block.first[1:-1]]) if len(texts) else []


@lru_cache(maxsize=1)
def _tokenizer(file: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process, so that later tasks know most words."""
    return WordTokenizer(file)


class Packer:
    """Places examples into sequences; ``cut`` allows any cut, else only examples longer than a sequence are cut."""

    def __init__(self, limits: Limits, cut: bool, first_sequence: int = 0):
        self.most = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.int64)
        self.cut, self.sequence = cut, first_sequence
        self.free, self.open = self.most.copy(), []

    def place(self, lengths: np.ndarray, loss_from: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Pieces (example, start, length, sequence, offset) of all sequences that get full; the last stays open.

        The open sequence refers to examples by number, so the caller keeps
        those that ``open`` names.
        """
        start = np.zeros(len(lengths), np.int64)
        left = np.stack([lengths, np.ones_like(lengths), np.maximum(lengths - loss_from, 0)], axis=1)
        waiting = int((lengths > 0).sum())
        while waiting:
            fits = (left <= self.free).all(axis=1) & (left[:, 0] > 0)
            if fits.any():
                score = np.where(fits, (left / self.most) @ (self.free / self.most), -1)
                pick = int(score.argmax())
                size = int(left[pick, 0])
            else:
                pick = int(left[:, 0].argmax())
                too_long = left[pick, 0] > self.most[0] or left[pick, 2] > self.most[2]
                if not (self.cut or too_long and not self.open) or not self.free.all():
                    yield from self.close()
                    continue
                free_of_loss = max(0, int(loss_from[pick] - start[pick]))
                size = min(int(left[pick, 0]), int(self.free[0]), free_of_loss + int(self.free[2]))
            loss = max(0, int(start[pick] + size - max(start[pick], loss_from[pick])))
            self.open.append((pick, int(start[pick]), size))
            self.free -= (size, 1, loss)
            start[pick] += size
            left[pick, 0] -= size
            left[pick, 2] -= loss
            waiting -= left[pick, 0] == 0
            if not self.free[0]:
                yield from self.close()

    def close(self) -> Iterator[tuple[int, int, int, int, int]]:
        """End the open sequence. If cuts are allowed, one that isn't full becomes sequences of 2**n tokens, which need no padding."""
        total = int(self.most[0] - self.free[0])
        sizes = [1 << k for k in range(total.bit_length() - 1, -1, -1) if total >> k & 1] if self.cut and self.free[0] else [total]
        room = sizes.pop(0) if total else 0
        offset = 0
        for example, start, length in self.open:
            while length:
                if not room:
                    room, offset = sizes.pop(0), 0
                    self.sequence += 1
                part = min(length, room)
                yield example, start, part, self.sequence, offset
                start, length, room, offset = start + part, length - part, room - part, offset + part
        self.sequence += bool(self.open)
        self.free, self.open = self.most.copy(), []


def pack_texts(docs: DataFrame, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
               prompt: str | None = None, limits: Limits = Limits(), cut: bool = True, content: str = IDS) -> DataFrame:
    """One row for each piece of a text: where it comes from and where it lies.

    A text's tokens are its ids and ``end_id``. ``prompt`` names a column whose
    tokens come before and bear no loss. Columns: ``doc_id``; ``start``,
    ``length``: the piece within its text; ``ids``: its token ids, or with
    ``content=CRC32`` ``ids_crc32``, their checksum; ``doc_tokens``; ``loss_tokens`` in the piece; ``sequence_id``, ``offset``.
    Each token lies in exactly one piece, so the pieces of a sequence in the
    order of ``offset`` are the sequence.

    Null and empty texts are one token. Repeated rows are packed each. Other
    columns are ignored. ``tokenizer_file`` is read by every executor.
    """
    schema = f"doc_id long, start long, length long, {content} {_CONTENT[content]}, doc_tokens long, loss_tokens long, sequence_id long, offset long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        packer = Packer(limits, cut, TaskContext.get().partitionId() << 36)
        names: list = []
        ids: list[np.ndarray] = []
        loss_from: list[int] = []

        def rows(pieces) -> pa.RecordBatch:
            pieces = list(pieces)
            places = [(names[i], start, length, len(ids[i]), max(0, start + length - max(start, loss_from[i])), sequence, offset)
                      for i, start, length, sequence, offset in pieces]
            columns = [pa.array(c, pa.int64()) for c in list(zip(*places)) or [[]] * 7]
            tokens = [ids[i][start:start + length] for i, start, length, _, _ in pieces]
            if content == CRC32:
                columns.insert(3, pa.array([zlib.crc32(t.astype("<i4", copy=False)) for t in tokens], pa.int64()))
            else:
                ends = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
                columns.insert(3, pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *tokens]))))
            return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

        for batch in batches:
            for a, b in W.text_blocks(batch.column(2)):
                for at in range(a, b, BLOCK_TEXTS):
                    part = batch.slice(at, min(BLOCK_TEXTS, b - at))
                    own = tokenizer.encode(part.column(2))
                    before = tokenizer.encode(part.column(1)) if prompt else [own[0][:0]] * len(own)
                    # Keep the examples of the open sequence, numbered anew, and add the block's.
                    old = {i: k for k, i in enumerate(dict.fromkeys(i for i, _, _ in packer.open))}
                    packer.open = [(old[i], *rest) for i, *rest in packer.open]
                    names, ids, loss_from = ([values[i] for i in old] for values in (names, ids, loss_from))
                    names += part.column(0).to_pylist()
                    ids += [np.concatenate([p, o, [end_id]]).astype(np.int32) for p, o in zip(before, own)]
                    loss_from += [len(p) for p in before]
                    lengths = np.array([len(x) for x in ids], np.int64)
                    lengths[:len(old)] = 0
                    yield rows(packer.place(lengths, np.array(loss_from, np.int64)))
        yield rows(packer.close())

    columns = [F.col(doc_id).cast("long").alias("doc_id"),
               (F.col(prompt).cast("string") if prompt else F.lit("")).alias("prompt"), F.col(text).cast("string").alias("text")]
    return docs.select(*columns).mapInArrow(run, schema)
