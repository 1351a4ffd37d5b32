"""Language identification, phrases and target sampling against plain restatements.
All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from quintet.llm import collocations, language_id, target_sampling

WORDS = {
    "en": "the harbour was quiet when boats came back from night with crates and letters on table".split(),
    "de": "der hafen war still als boote aus nacht zurück kamen mit kisten und briefen auf tisch für über".split(),
    "pt": "o porto estava quieto quando barcos voltaram da noite com caixas e cartas na mesa não então".split(),
}


def sentences(words: list[str], seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + rng.choice(["", "", "", ",", ".", "\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents in three languages with odd rows and an extra column that clashes."""
    rows = [(i, sentences(WORDS[lang], i, 5 + i % 90), lang, "x") for i in range(240) for lang in [("en", "de", "pt")[i % 3]]]
    rows += [
        (1000, None, "en", "x"), (1001, "", None, "x"), (1002, " 12 !! 7", "de", "x"), (1003, sentences(WORDS["en"], 1, 30_000), None, "x"),
        (1004, "日本語", None, None), (7, sentences(WORDS["de"], 7, 40), "de", "x"), (None, "The end. THE END", "en", "x"),
        (None, None, None, None),
    ]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, lang string, n string").repartition(5)


def longest_phrases(text: bytes, sample: bytes) -> int:
    count, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in sample:
            size += 1
        count, at = count + 1, at + size
    return count


def test_phrases_are_the_longest_in_the_sample():
    samples = {lang: language_id.plain(sentences(w, 5, 200)) for lang, w in WORDS.items()}
    parser = language_id.CrossParser(samples)
    texts = [language_id.plain(sentences(WORDS[lang], s, 30)) for s, lang in enumerate(["en", "de", "pt", "de"])] + [b" \xc3\xbf x "]
    assert all(len(t) <= language_id.STRETCH for t in texts)
    expected = [[longest_phrases(t, samples[lang]) for lang in parser.languages] for t in texts]
    assert parser.phrases(texts).tolist() == expected


def test_languages_of_held_out_documents(corpus):
    rows, docs = corpus
    found = language_id.identify_languages(docs).collect()
    assert len(found) == len(rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found if r.doc_id is not None)
    assert all(r.lang_pred == ("en", "de", "pt")[r.doc_id % 3] for r in found if r.held_out and r.doc_id is not None and r.doc_id < 240)
    by_id = {r.doc_id: r for r in found}
    assert [by_id[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found)


def test_no_labels_give_no_language(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in language_id.identify_languages(docs).select("lang_pred", "score").collect()] == [("und", 0.0)]
    assert language_id.identify_languages(docs.limit(0)).count() == 0


def plain_collocations(rows, longest: int, least: int, within: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    totals: Counter = Counter()
    for _, text, lang, _ in rows:
        found = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            found.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        some = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in some.items():
            around = max((b for q, b in some.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))), default=0)
            if 100 * around >= within * a:
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize(("longest", "size"), [(3, 8 << 20), (4, 3000)])
def test_collocations_equal_plain_counts(corpus, monkeypatch, longest, size):
    monkeypatch.setattr(collocations, "TEXT_BYTES", size)
    rows, docs = corpus
    found = collocations.collocations(docs, longest=longest, least=5, top=150)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, longest, 5, 50, 150)


def test_cut_automata_add_up_to_the_whole():
    rng = random.Random(3)
    texts = [(b"xy"[i % 2 : i % 2 + 1], [rng.choice([b"a", b"b", b"c", b"d", b"\xff"]) for _ in range(50)]) for i in range(20)]
    whole = collocations.Automaton.of_texts(texts, 3)
    cuts = [(b"x", b"a", b"b"), (b"x", b"a", b"bb"), (b"x", b"c", b"a"), (b"xx", b"a", b"a"), (b"y", b"d", b"z"), (b"z", b"a", b"a")]
    ends = [[0] * 4, *map(whole.before, cuts), [len(s) for s in whole.states]]
    parts = [whole.between(a, b) for a, b in zip(ends, ends[1:]) if a != b]
    parts = [collocations.Automaton.unpacked(p.packed()) for p in parts]
    paths = sorted(tuple(r) for p in parts for r in p.paths(1).itertuples(index=False))
    assert paths == sorted(tuple(r) for r in whole.paths(1).itertuples(index=False))
    joined = collocations.Automaton.union(parts)
    assert [w.tolist() for w in joined.weights] == [w.tolist() for w in whole.weights]


def test_products_beyond_64_bits_are_exact(spark):
    big = 3_037_000_501
    row = spark.createDataFrame([(big, big + 1, big + 2)], "a long, l long, r long")
    from pyspark.sql import functions as F

    assert row.select(collocations.score(F.col("a"), F.col("l"), F.col("r"))).first()[0] == 10**6 * big * big // ((big + 1) * (big + 2))


def plain_sample(rows, target: list[str | None], percent: int, buckets: int = 10_000) -> list[tuple]:
    def found(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [zlib.crc32(w.encode()) % buckets for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)]

    s, t = (Counter(b for x in texts for b in found(x)) for texts in ([r[1] for r in rows], target))
    S, T = s.total(), t.total()
    out = []
    for doc_id, text, *_ in rows:
        features = found(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets)))) for b in features]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append((doc_id, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    order = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    rank = {id(r): n for n, r in enumerate(order[: percent * len(order) // 100], 1)}
    return sorted(((*r, rank.get(id(r))) for r in out), key=str)


@pytest.mark.parametrize(("percent", "last_keys"), [(10, 10_000), (40, 3), (0, 3), (100, 3)])
def test_sample_equals_a_full_sort(spark, corpus, monkeypatch, percent, last_keys):
    monkeypatch.setattr(target_sampling, "LAST_KEYS", last_keys)
    rows, docs = corpus
    target = [sentences(WORDS["pt"], 900 + i, 50) for i in range(9)] + [None]
    found = target_sampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), percent=percent)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_sample(rows, target, percent)


def test_sample_of_an_empty_table(spark, corpus):
    docs = corpus[1]
    assert target_sampling.resample(docs.limit(0), docs).count() == 0
    assert target_sampling.resample(docs, docs.limit(0)).count() == docs.count()
