"""The text operators against plain restatements over small tables."""

from __future__ import annotations

import hashlib
import math
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from quintet.llm import bpe, encoding, html_text, lattice_lm, packing, quality_rules, resampling, sharding, simhash, token_store

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_measures(make_docs, odd_texts):
    rows = quality_rules.quality_report(make_docs(odd_texts)).collect()
    for r in rows:
        text = odd_texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows: dict[tuple, list[int]] = {}
        for i in range(len(words) - 7):
            windows.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        )
    assert [r.doc_id for r in rows if r.kept] == [0, 4]


HINDI = "सुबह की पहली नाव देर से आई और किसी ने शिकायत नहीं की। दोपहर तक कोहरा छँट गया और टापू सामने था। सब लोग चुपचाप किनारे पर उतर गए।"
ARABIC = "وصل القارب الأول متأخرا في الصباح ولم يتذمر أحد؟ ثم انقشع الضباب عند الظهر وظهرت الجزيرة أمامنا؟ نزل الجميع إلى الشاطئ بهدوء؟"
BAKING = "Roll each cookie thin and leave it to cool on the tray. A cookie with too much butter spreads, so chill the dough for an hour first."
WRAPPED = "The harbour was quiet when the first boats came\nback from the night and nobody had counted the\ncrates, so the clerk started again at the top."
NOTICES = "We use cookies to improve your visit, and you can change this.\nAll rights reserved by the island press."


def test_ordinary_texts_are_kept_and_boilerplate_goes(make_docs, odd_texts):
    texts = [HINDI, ARABIC, BAKING, WRAPPED, f"{NOTICES}\n{odd_texts[0]}", NOTICES + " " + "buy now. " * 40]
    docs = make_docs(texts)
    assert [r.doc_id for r in quality_rules.quality_report(docs).collect() if r.kept] == [0, 1, 2, 3, 4]
    cleaned = {r.doc_id: r.text for r in quality_rules.cleaned_documents(docs).collect()}
    assert cleaned == dict(enumerate([*texts[:4], odd_texts[0]]))


def test_cleaning_removes_failed_lines_only(make_docs, odd_texts):
    text = f"{odd_texts[10]}\n{odd_texts[0]}"
    out = quality_rules.cleaned_documents(make_docs([text, None])).collect()
    assert [(r.doc_id, r.text, r.word) for r in out] == [(0, odd_texts[0], "x")]


def test_shards_keep_their_limit(spark, make_docs):
    docs = make_docs(["ab" * (i % 90) for i in range(3000)] + ["z" * 5000, None])
    rows = sharding.assign_shards(docs, max_bytes=4000).collect()
    size, count = Counter(), Counter()
    for r in rows:
        size[r.shard] += r.n_bytes
        count[r.shard] += 1
    assert len(rows) == 3002
    assert all(size[r.shard] == r.shard_bytes and len(r.shard) == r.depth for r in rows)
    assert all(size[s] <= 4000 or count[s] == 1 for s in size)
    for s in size:  # a parent bucket that fits would not have been split
        assert not s or sum(n for other, n in size.items() if other.startswith(s[:-1])) > 4000
    one_key = spark.createDataFrame([(1, "y" * 100)] * 200, "doc_id long, text string")
    assert max(r.shard_bytes for r in sharding.assign_shards(one_key, max_bytes=2000).collect()) <= 2000
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_no_row_is_lost_when_hashes_agree(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SPARE_BITS", 30)  # starts at 40 bits, which saves passes
    docs = spark.range(0, 40_000, 1, 4).selectExpr("id % 2 as doc_id", "'yy' as text")
    rows = sharding.assign_shards(docs, max_bytes=1).collect()
    assert len(rows) == len({r.shard for r in rows}) == 40_000
    assert "1" in {r.shard[0] for r in rows} and max(r.depth for r in rows) == 128
    assert all((len(r.shard), r.shard_bytes, r.shard_rows) == (r.depth, 2, 1) for r in rows)


def test_byte_pair_encoding_equals_the_library(make_docs, odd_texts, word_vocabulary):
    library = Tokenizer.from_file(word_vocabulary)
    texts = [*odd_texts, *("ha" * n for n in range(1, 20)), *("a" * n for n in range(1, 30))]
    got = {r.doc_id: r for r in bpe.round_trip_digests(make_docs(texts), word_vocabulary).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_spellings_of_a_word_are_encoded_once(word_vocabulary):
    library, asked = Tokenizer.from_file(word_vocabulary), []

    def ids(text: str) -> bytes:
        return np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(words):
        asked.extend(words)
        return map(ids, words)

    texts = ["Été harbour Harbour, HARBOUR!) été. (harbour", None, "", " harbour's\tx<|endoftext|>. İ. e\u0301. \n12.", "harbour"]
    words = encoding.WordIds(encode, kept_words=8)
    for _ in range(3):
        assert list(words.texts([t and t.encode() for t in texts])) == [ids(t or "") for t in texts]
    assert asked.count("harbour") == 1 and not {"Harbour", "Harbour,", "HARBOUR!)", "été."} & set(asked)


def test_token_store_round_trip(spark, make_docs, odd_texts, word_vocabulary, scratch_dir):
    library, start = Tokenizer.from_file(word_vocabulary), 0
    path = f"{scratch_dir}/tokens"
    token_store.write_tokens(make_docs(odd_texts), word_vocabulary, path)
    got = {r.doc_id: r for r in token_store.open_tokens(spark, path).collect()}
    for i, text in enumerate(odd_texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (got[i].start, np.frombuffer(got[i].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert token_store.document_ids(spark, path, 8) == np.frombuffer(got[8].ids, "<u4").tolist()
    with pytest.raises(KeyError):
        token_store.document_ids(spark, path, 99)


def _simhash(text: str) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(make_docs, odd_texts):
    long = odd_texts[5][:3000]
    texts = [*odd_texts, *(long + " " + "tail " * n for n in range(6)), *(long[n * 9 :] for n in range(6))]
    prints = [_simhash(t or "") for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    docs = make_docs(texts)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in range(len(texts))}
    assert sorted(r.doc_id for r in simhash.one_of_each_group(docs.union(docs)).collect()) == sorted(set(group))


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 5])
def test_every_near_pair_shares_a_file(max_bits):
    draw = np.random.default_rng(max_bits)
    masks = simhash.filing_masks(max_bits)
    for _ in range(2000):
        flips = sum(1 << int(b) for b in draw.choice(64, max_bits, replace=False))
        assert any(flips & exact == 0 and (flips & chain).bit_count() <= budget for exact, chain, budget in masks)


def test_packing_places_every_token(spark):
    lengths = [int(n) for n in np.random.default_rng(1).lognormal(6, 1.3, 2000)] + [1, 8192, 8193, 40000]
    counts = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, n_tokens long")
    rows = packing.pack_documents(counts).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.doc_start, r.n_tokens))
        sequences.setdefault((r.sequence_id, r.capacity), []).append((r.position, r.n_tokens))
    for whole in ([(i, [(0, n)]) for i, n in enumerate(lengths)]):
        assert sum(n for _, n in pieces[whole[0]]) == lengths[whole[0]]
    for parts in (*pieces.values(), *sequences.values()):
        at = 0
        for start, n in sorted(parts):
            assert start == at
            at += n
    assert len({s for s, _ in sequences}) == len(sequences)
    assert all(sum(n for _, n in p) <= c for (_, c), p in sequences.items())
    assert sum(lengths) / sum(c for _, c in sequences) > 0.97
    assert packing.pack_documents(counts.limit(0)).count() == 0


def partitions(items):
    """Every way to split the items into groups."""
    if not items:
        yield []
        return
    for groups in partitions(items[1:]):
        yield [[items[0]], *groups]
        for i, group in enumerate(groups):
            yield [*groups[:i], [items[0], *group], *groups[i + 1 :]]


def test_packing_costs_little_more_than_the_best_of_all_packings():
    draw, capacities, over = np.random.default_rng(3), (64, 128, 256), []
    for _ in range(60):
        lengths = draw.integers(1, 257, 6)

        def cost(sums):
            return sum(next(c for c in capacities if c >= n) + packing.SEQUENCE_COST for n in sums)

        place, sizes = packing.pack(lengths, capacities)
        held = np.bincount(place, weights=lengths)
        assert sizes.tolist() == [next(c for c in capacities if c >= n) for n in held]
        best = min(cost(map(sum, groups)) for groups in partitions(lengths.tolist()) if max(map(sum, groups)) <= 256)
        over.append((int(sizes.sum()) + packing.SEQUENCE_COST * len(sizes)) / best)
    assert min(over) >= 1 and np.mean(over) < 1.03 and max(over) < 1.3


def test_a_new_sequence_has_the_size_that_costs_least():
    waiting = [0] * 257
    waiting[100], waiting[28] = 1, 1
    lengths = 1 << 100 | 1 << 28
    # 128 would be filled to the last token by 100 + 28, 256 only to 100 + 100 + 28.
    assert packing.cheapest_size(100, (64, 128, 256), waiting, lengths) == 128
    waiting[28] = 2
    waiting[100] = 0
    assert packing.cheapest_size(200, (64, 128, 256), waiting, 1 << 28) == 256


def test_importance_weights_equal_plain_counts(spark, make_docs):
    texts = ["a b a", "b c", "c c c d", None, "", "a b a", "d e f g a"] * 6
    labels = spark.createDataFrame([(i, int(i % 7 < 2)) for i in range(42)], "doc_id long, quality int")
    docs = make_docs(texts)
    modelled = {r.doc_id for r in spark.range(42).selectExpr("id as doc_id", f"xxhash64(id, {resampling.SEED + 1}) % 2 = 0 as m").where("m").collect()}
    every, target = Counter(), Counter()
    for i, text in enumerate(texts):
        found = resampling.features((text or "").encode()).tolist()
        every.update(found)
        if i in modelled and i % 7 < 2:
            target.update(found)
    n, t = resampling.FEATURES + sum(every.values()), sum(target.values())
    share = {f: (1 + every[f]) / n for f in every}
    ratio = {f: (target[f] + resampling.PRIOR) / (t * share[f] + resampling.PRIOR) for f in every}
    unseen = (resampling.FEATURES - len(every)) / n * resampling.PRIOR / (t / n + resampling.PRIOR)
    scale = unseen + sum(ratio[f] * share[f] for f in every)
    for r in resampling.select_documents(docs, labels).collect():
        plain = sum(math.log(ratio[f] / scale) for f in resampling.features((texts[r.doc_id] or "").encode()).tolist())
        assert r.log_weight == pytest.approx(plain, abs=1e-9)


def test_selection_finds_the_labelled_kind(spark):
    draw = np.random.default_rng(5)
    kinds = [("river stone cloud field lamp door".split(), 1), ("### buy!!! $$$ now*** win&&&".split(), 0)]
    docs, labels = [(9999, None)], []
    for i in range(1200):
        words, good = kinds[int(i % 4 == 0)]
        docs.append((i, " ".join(draw.choice(words, 60))))
        labels += [(i, good)] if i % 3 else []
    docs_df = spark.createDataFrame(docs, "doc_id long, text string")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in resampling.select_documents(docs_df, labels_df).collect()}
    assert len(got) == 1201
    assert np.mean([got[i] == (i % 4 != 0) for i in range(1200)]) > 0.98
    assert sum(r.kept for r in resampling.select_documents(docs_df, labels_df, k=100).collect()) == 100
    draws = resampling.select_documents(docs_df.union(docs_df), labels_df, k=75).collect()
    least = sorted((r.draw for r in draws), reverse=True)[74]
    assert sum(r.kept for r in draws) == 75 and all(r.draw >= least if r.kept else r.draw <= least for r in draws)
    assert all(r.kept for r in resampling.select_documents(docs_df, labels_df.limit(0)).collect())


def test_lattice_sums_all_segmentations():
    pieces = {b" ": -1.0, b"a": -2.0, b"b": -2.5, b" a": -1.5, b"ab": -3.0, b" ab": -4.0}
    lattice = lattice_lm.Lattice(pieces)

    def every(text: bytes) -> float:
        return 1.0 if not text else sum(math.exp(p) * every(text[len(k) :]) for k, p in pieces.items() if text.startswith(k))

    words = [b"a", b"ab", b"abab", b"ba", b"", b"ab" * 40]
    got = lattice.score(words)
    assert got[:4] == pytest.approx([math.log(every(b" " + w)) for w in words[:4]])
    assert got[4] == 0 and np.isfinite(got[5])


def test_document_likelihoods(make_docs, odd_texts, word_vocabulary):
    vocabulary = word_vocabulary.replace("word_bpe_49k.json", "piece_bpe_32k.model")
    texts = odd_texts * 3
    tokens = [[*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(w for ws, h in zip(tokens, held) if not h for w in ws)
    n, v = sum(counts.values()), len(counts)
    rows = lattice_lm.score_documents(make_docs(texts), vocabulary).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ws = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(ws), sum(counts[w] > 0 for w in ws), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws))
        assert np.isfinite(r.score) and r.score < 0


def test_long_new_words_count_in_full(make_docs, odd_texts, word_vocabulary):
    vocabulary = word_vocabulary.replace("word_bpe_49k.json", "piece_bpe_32k.model")
    held = next(i for i in range(99) if zlib.crc32(str(i).encode()) % 7 == 2)
    word = "qzxj7" * 400
    docs = make_docs([odd_texts[0] if i != held else word for i in range(held + 1)])
    counted = lattice_lm.count_words(docs.where(f"doc_id != {held}").selectExpr("cast(text as binary) text"))
    counts = {bytes(r.word): r.n for r in counted.collect()}
    n, c = sum(counts.values()), lattice_lm.CONCENTRATION
    new = (sum(k == 1 for k in counts.values()) + 1) / (n + 2)
    spelled = lattice_lm.fit_lattice(counted, vocabulary).score([word.encode()])[0]
    expected = math.log(c * new) + spelled + math.log(c * (1 - new) * counts[b""] / n) - math.log(c * (c + 1))
    got = {r.doc_id: r.score for r in lattice_lm.score_documents(docs, vocabulary).collect()}
    assert expected < -2000 and got[held] == pytest.approx(expected / math.log(10))


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><h2>Site name</h2></header><div id="cookie-notice">We use cookies.</div><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="page"><div class="post"><h1>The  title &amp; more</h1><p><b>First part, with some length to it.<br><p>Second &lt;part&gt;,
over two lines.</p><script>var t="</p>";</script><ul><li>One<li>Two</ul><aside>See also</aside></div>
<div class="comments"><p>Nice, very nice, I liked it a lot.</p></div></div><form>Search</form><footer>&copy; Us</footer></body></html>"""


def test_main_text_of_a_page(spark):
    rows = [(1, "u", PAGE), (2, "u", None), (3, "u", ""), (4, "u", "<p>open <a href='x"), (5, "u", "plain text")]
    got = {r.page_id: r for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1].text.split("\n\n") == [
        "The title & more", "First part, with some length to it.", "Second <part>, over two lines.", "One", "Two"
    ]
    assert [got[i].text for i in (2, 3, 5)] == ["", "", "plain text"]
    assert all(r.n_chars == len(r.text) for r in got.values())


STORY = "<p>The ferry left at nine, an hour late, and nobody minded.</p><p>By noon, the fog had gone, and the island lay ahead.</p>"


@pytest.mark.parametrize("around", [
    '<article class="post with-sidebar">{}</article>', '<div class="content no-comments">{}</div>', "<form action='/'><div>{}</div></form>",
    '<div aria-hidden="false">{}</div>', '<div title="a hidden gem">{}</div>', '<div data-class="menu">{}</div>',
])
def test_marks_do_not_hide_the_article(around):
    page = f'<body>{around.format(STORY)}<div class="comments"><p>Nice, very nice.</p></div><p hidden>Not, to be, seen.</p></body>'
    assert html_text.main_text(page).split("\n\n") == re.findall("<p>(.*?)</p>", STORY)


LINKS = "<h3>Read on</h3><ul><li><a href='/1'>Ten quiet harbours</a></li><li><a href='/2'>The last ferry</a></li></ul>"


@pytest.mark.parametrize("page", [
    f"<main><h1>An island</h1>{STORY}<div>Two coats for one!</div>{LINKS}</main>",
    f"<div><h1>An island</h1>{STORY}</div>" + "<article><h3><a href='/1'>Harbours</a></h3><p>Ten of them.</p></article>" * 3,
    f"<main><div><h1>An island</h1>{STORY}</div>" + "<article><h3>Harbours</h3><p>Ten of them.</p></article>" * 3 + "</main>",
])
def test_path_ratios_choose_the_text_on_every_page(page):
    assert html_text.main_text(page).split("\n\n") == ["An island", *re.findall("<p>(.*?)</p>", STORY)]


TALK = "".join(f"<p>Reader {i} says that the island is far too windy in any month, and that no ferry was ever on time.</p>" for i in range(8))


@pytest.mark.parametrize("page", [
    f"<article><h1>An island</h1>{STORY}</article><section id='comments'>{TALK}</section>",
    f"<div class='cookie-notice'>{TALK[:230]}</div><div><h1>An island</h1>{STORY}</div>",
    f"<div class='share-page'><h1>An island</h1>{STORY}<div class='comment-list'>{TALK}</div></div>",
])
def test_comments_and_notices_go_however_long(page):
    assert html_text.main_text(page).split("\n\n") == ["An island", *re.findall("<p>(.*?)</p>", STORY)]


def test_short_blocks_within_the_article_stay():
    first, last = re.findall("<p>.*?</p>", STORY)
    page = f"<nav><a href='/'>Home</a></nav><article><h1>An island</h1><div>A day out.</div>{first}<div>He sighed.</div>{last}</article>"
    assert html_text.main_text(page).split("\n\n") == [
        "An island", "A day out.", first[3:-4], "He sighed.", last[3:-4]
    ]


@pytest.mark.parametrize("part", ["<a ", "<a '\">", "<div>", "<div class=ad>x", "<b><li>", "<!", "</p><td>", "a < b "])
def test_broken_pages_take_little_time(part):
    page = part * (1_000_000 // len(part)) + f">{STORY}"
    began = time.process_time()
    html_text.main_text(page)
    assert time.process_time() - began < 30  # quadratic time would take hours
