"""Piece encoding, packing, toxicity and the pipeline. All texts are made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corrflow.llm import packing, piece_encoding, queries, toxicity


def score(model, ids):
    names = {i: s for s, i in model.pieces.values()}
    return sum(names[i] for i in ids)


def test_encoding_equals_the_library_and_decodes(make_docs):
    from sentencepiece import SentencePieceProcessor
    from sentencepiece import sentencepiece_model_pb2 as proto

    file = queries.tokenizer_file("piece_bpe_32k.model")
    as_unigram = proto.ModelProto()
    with open(file, "rb") as f:
        as_unigram.ParseFromString(f.read())
    as_unigram.trainer_spec.model_type = 1
    model = piece_encoding.PieceModel(file)
    for piece in as_unigram.pieces:
        piece.score = model.pieces.get(piece.piece, (piece.score, None))[0]
    library = SentencePieceProcessor(model_proto=as_unigram.SerializeToString())
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdefghinorst", k=rng.randrange(1, 12))) for _ in range(rng.randrange(1, 30))) for _ in range(60)]
    for text in texts:
        best = score(model, library.encode(text))
        assert score(model, model.encode(["▁" + text.replace(" ", "▁")])[0].tolist()) == pytest.approx(best, abs=1e-4)
    odd = [None, "", " ", "  two  spaces ", "line\nbreak\t日本語 \U0001F600 é", " ".join(texts), "z" * 3000]
    docs = make_docs(list(enumerate(odd)), ", ids string, key int")
    best = None
    for chunk in (1 << 15, 500, 33):
        coded = piece_encoding.encode_pieces(docs, file, chunk=chunk).withColumn("back", piece_encoding.decode_pieces(F.col("ids"), file)).collect()
        assert {r.doc_id: r.back for r in coded} == {i: t or "" for i, t in enumerate(odd)}
        total = score(model, next(r.ids for r in coded if r.doc_id == 5))
        best = total if best is None else best
        assert total == best
    assert piece_encoding.encode_pieces(make_docs([]), file).collect() == []


def test_texts_take_about_as_many_pieces_as_by_merging(spark, data_dir):
    from sentencepiece import SentencePieceProcessor

    file = queries.tokenizer_file("piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text").filter("text is not null")
    merged = sum(map(len, SentencePieceProcessor(model_file=file).encode([r.text for r in docs.collect()])))
    assert piece_encoding.encode_pieces(docs, file).agg(F.sum(F.size("ids"))).first()[0] == pytest.approx(merged, rel=0.05)


@pytest.mark.parametrize("chunks", [1, 2, 3, 7, 8, 13])
def test_borders_are_on_the_best_path(chunks):
    draw = np.random.default_rng(chunks)
    transfers = draw.integers(0, 1000, (chunks, 3, 3)).astype(float)
    reached = np.array([0.0, -np.inf, -np.inf])
    for transfer in transfers:
        reached = (reached[:, None] + transfer).max(axis=0)
    states = piece_encoding.border_states(transfers)
    assert len(states) == chunks + 1 and states[0] == states[-1] == 0
    assert sum(t[a, b] for t, a, b in zip(transfers, states, states[1:])) == reached[0]


def check_packing(rows, ids_of, limits):
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, pieces in documents.items():
        ids, at = ids_of[doc_id], 0
        for p in sorted(pieces, key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids)) and p.length > 0
            assert p.ids == ids[at:at + p.length]
            at += p.length
        assert at == len(ids)
    assert documents.keys() == ids_of.keys()
    for pieces in sequences.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= limits.tokens and len(pieces) <= limits.segments and sum(p.loss_tokens for p in pieces) <= limits.loss_tokens
    return [sum(p.length for p in s) for s in sequences.values()]


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(64, 5, 64), packing.Limits(64, 8, 40)])
def test_every_token_is_packed_once(make_docs, limits, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "BLOCK_TEXTS", 7)
    file = queries.tokenizer_file("word_bpe_49k.json")
    rng = random.Random(5)
    texts = [" ".join(rng.choices("It's the end... of, A.B é. ÉCOLE 日本 12,5 x's\nnew".split(" "), k=rng.randrange(60))) for _ in range(60)] + [None, "", " word" * 5000]
    plain = Tokenizer.from_file(file)
    ids = {i: plain.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    docs = make_docs(list(enumerate(texts)), ", start int")
    sizes = check_packing(packing.pack_texts(docs, file, 2, limits=limits).collect(), ids, limits)
    if limits.loss_tokens == limits.tokens:
        assert all(n == limits.tokens or n & (n - 1) == 0 for n in sizes)
    whole = packing.pack_texts(docs, file, 2, prompt="source", limits=limits, cut=False).collect()
    prompt = plain.encode("site", add_special_tokens=False).ids
    check_packing(whole, {i: prompt + x for i, x in ids.items()}, limits)
    assert packing.pack_texts(make_docs([]), file, 2).collect() == []


def test_packed_sequences_have_checksums_of_the_ids(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    packed = packing.pack_texts(docs, queries.tokenizer_file("word_bpe_49k.json"), queries.END_OF_TEXT).collect()
    sums = {(r.doc_id, r.start, r.length, zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in packed}
    assert {(r.doc_id, r.start, r.length, r.ids_crc32) for r in queries.packed_sequences(spark, tables).collect()} == sums


def test_toxicity_is_learnt_and_holds_on_unseen_texts(make_docs, spark):
    rng = random.Random(6)
    neutral, rude = [f"plain{i}" for i in range(300)], ["grumblehead", "mudface", "slimebrain"]

    def text(bad):
        return " ".join(rng.choices(neutral, k=40) + [rng.choice(rude) + rng.choice(["", "s", "ish"])] * (2 * bad))

    rows = [(i, text(i % 4 == 0)) for i in range(600)]
    docs = make_docs(rows, ", score string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_classifier(docs, labels)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([(got[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600)]) > 0.95
    odd = make_docs([(1, None), (2, ""), (3, "%%"), (4, "mudface " * 30000)])
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(odd, model).collect()}
    assert scores[1] == scores[2] == scores[3] < 0.5 < scores[4]
    assert toxicity.score_toxicity(make_docs([]), model).collect() == []
    unlearnt = toxicity.fit_classifier(docs, labels.limit(0))
    assert {r.score < 0.5 for r in toxicity.score_toxicity(odd, unlearnt).collect()} == {True}


def test_toxic_documents_go_by_the_threshold_of_their_language(spark, monkeypatch):
    model = toxicity._unlearnt(0.4)
    model.thresholds["de"] = 0.3
    monkeypatch.setattr(queries, "toxicity_model", lambda *_: model)
    docs = spark.createDataFrame([(1, "a", "de"), (2, "a", "en"), (3, None, None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.reject_toxic(spark, docs, "").collect()} == {2, 3}


def test_pipeline_runs_over_whole_tables(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).columns == docs.columns
    packed = corpus_pipeline.run(spark, tables)
    assert 0 < packed.select("doc_id").distinct().count() <= docs.count()
    assert packed.filter(F.size("ids") != F.col("length")).isEmpty()
