"""Line dedup, substring dedup and near-duplicate groups against brute force. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from corrflow.llm import line_dedup, simhash, substring_dedup

WORD = r"[^\x20\x09-\x0D]+"


def kept_words(texts, n):
    words = [re.findall(WORD, t or "") for t in texts]
    seen = Counter(tuple(w[i:i + n]) for w in words for i in range(len(w) - n + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - n + 1):
            if seen[tuple(w[i:i + n])] > 1:
                gone.update(range(i, i + n))
        out.append([x for i, x in enumerate(w) if i not in gone])
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = ["a", "é", "to", "word", "日本", "x.", "Word", "end less"] + [f"w{i}" for i in range(60)]

    def say(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    shared, looped = say(50), say(4) * 20
    out = [None, "", "   ", "one", " ".join(say(34))]
    for i in range(30):
        out.append(rng.choice([" ", "\n", " \t"]).join(say(rng.randrange(40)) + shared[rng.randrange(10):] + say(rng.randrange(60))))
    out += [out[7], out[7], " ".join(looped), " ".join(say(20000) + shared[:36])]
    return out


@pytest.mark.parametrize("min_words,common", [(35, 1000), (35, 3), (36, 3), (5, 1000), (13, 2)])
def test_repeats_are_removed_as_by_brute_force(make_docs, texts, monkeypatch, min_words, common):
    monkeypatch.setattr(substring_dedup, "COMMON_ANCHOR", common)
    got = substring_dedup.remove_repeats(make_docs(list(enumerate(texts)), ", n_words string, key int, common int"), min_words=min_words).collect()
    expected = kept_words(texts, min_words)
    assert len(got) == len(texts)
    for row in got:
        assert re.findall(WORD, row.text or "") == expected[row.doc_id]
        assert row.n_words - row.n_removed == len(expected[row.doc_id])
        assert row.n_removed or row.text == texts[row.doc_id]


def test_repeats_in_an_empty_table(make_docs):
    assert substring_dedup.remove_repeats(make_docs([])).collect() == []


def test_boilerplate_goes_from_its_own_site_only(spark):
    rows = [(i, f"menu\nown {i}\n\nmenu", "small") for i in range(6)] + [(i, f"text {i}", "large") for i in range(100, 200)]
    rows += [(200, "menu\nrare", "large"), (201, None, "small"), (202, "", None), (203, "menu", "small"), (203, "menu", "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("pages", F.lit("kept"))
    got = {(r.doc_id, r.text, r.lines_dropped, r.pages) for r in line_dedup.drop_boilerplate(docs).collect()}
    assert {(i, f"own {i}\n", 2, "kept") for i in range(6)} <= got
    assert {(200, "menu\nrare", 0, "kept"), (201, None, 0, "kept"), (202, "", 0, "kept"), (203, "", 1, "kept")} <= got
    assert line_dedup.drop_boilerplate(docs).count() == len(rows)
    assert line_dedup.drop_boilerplate(docs.limit(0)).collect() == []


def test_a_header_on_a_twelfth_of_the_pages_is_boilerplate(spark):
    # Made-up pages: every twelfth has the header, every twentieth an ordinary line that recurs.
    rows = [(i, "\n".join(["header"] * (i % 12 == 0) + ["saying"] * (i % 20 == 0) + [f"text {i}"]), "site") for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs).collect()}
    assert got == {i: text.removeprefix("header\n") for i, text, _ in rows}


def plain_fingerprint(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] if len(words) > 2 else [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, radius):
    """Least position reachable from each value over links of at most ``radius`` bits."""
    label = list(range(len(values)))
    near = [[j for j, y in enumerate(values) if (x ^ y).bit_count() <= radius] for x in values]
    while True:
        new = [min(label[j] for j in n) for n in near]
        if new == label:
            return label
        label = new


def test_groups_follow_the_fingerprints(make_docs, texts):
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(make_docs(list(enumerate(texts)), ", bits int, component string")).collect()}
    marks = [plain_fingerprint(t) for t in texts]
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == marks
    assert [got[i].component_id for i in range(len(texts))] == components(marks, 2)


@pytest.mark.parametrize("radius", [0, 1, 2])
@pytest.mark.parametrize("pairs_up_to", [0, 3, 1000])
def test_links_connect_what_is_near(spark, monkeypatch, radius, pairs_up_to):
    monkeypatch.setattr(simhash, "CELL_PAIRS_UP_TO", pairs_up_to)
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(6)]
    values = sorted({c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) & (1 << 64) - 1 for c in centres for _ in range(25)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "bits long"), radius).collect()
    at = {v: i for i, v in enumerate(signed)}
    label = list(range(len(values)))
    for _ in values:
        for a, b in links:
            label[at[a]] = label[at[b]] = min(label[at[a]], label[at[b]])
    assert label == components(values, radius)


def test_one_row_stays_of_each_group(make_docs):
    rows = [(5, "the same text here"), (3, "The same text here"), (3, "The same text here"), (9, "another one entirely"), (None, "the same text here"),
            (None, "nameless words of its own"), (None, "nameless words of its own"), (None, None), (1, "")]
    kept = simhash.keep_one_per_group(make_docs(rows)).select("doc_id", "text").collect()
    assert Counter(map(tuple, kept)) == Counter([(3, "The same text here"), (9, "another one entirely"), (None, "nameless words of its own"), (1, "")])
    assert simhash.keep_one_per_group(make_docs([])).collect() == []
