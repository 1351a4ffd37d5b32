"""The vector join and the corpus pipeline."""

from __future__ import annotations

import numpy as np
import pytest

from quintet.llm import grid_join


@pytest.mark.parametrize("size", [8192, 50])
def test_links_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(grid_join, "_interval_size", lambda vectors, dim: size)
    draw = np.random.default_rng(3)
    base = draw.normal(size=(300, 12))
    near = base[:60] + draw.normal(scale=0.08, size=(60, 12))
    chain = [np.cos(a) * base[0] / np.linalg.norm(base[0]) + np.sin(a) * np.eye(12)[0] for a in np.arange(0, 2, 0.25)]
    vectors = [v.tolist() for v in (*base, *near, *chain, *base[:5], *base[:5] * 2)]
    odd = [None, [0.0] * 12, [float("nan")] * 12, [None, *[1.0] * 11]]
    rows = [(i, v) for i, v in enumerate([*vectors, *odd])]
    got = grid_join.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    root = np.arange(len(unit))
    for _ in unit:
        root = np.array([root[near].min() for near in linked])
    expected = {i: (int(linked[i].sum()) - 1, int(root[i])) for i in range(len(unit))}
    expected |= {i: (0, i) for i in range(len(unit), len(rows))}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_intervals_grow_with_the_rows_up_to_their_bytes():
    sizes = [grid_join._interval_size(n, 64) for n in (0, 50_000, 1_000_000, 10**9)]
    assert sizes == [8192, 8192, 15_625, 65_536]
    assert grid_join._interval_size(10**9, 1024) == 4096


def test_pipeline_keeps_one_clean_copy(spark, scratch_dir, odd_texts):
    import corpus_pipeline

    docs = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(odd_texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch_dir}/documents.parquet"
    )
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert [r.doc_id for r in packed] == [0]


@pytest.mark.parametrize("bad_labels_left", [0, 1])
def test_classifier_knows_bad_documents_that_are_gone(spark, scratch_dir, bad_labels_left):
    import corpus_pipeline

    # Made-up texts of two kinds: every fourth document is bad, and of those every second has a label.
    draw = np.random.default_rng(5)
    words = {True: [f"good{i}" for i in range(60)], False: [f"bad{i}" for i in range(60)]}
    both = [f"both{i}" for i in range(60)]
    texts = [" ".join(draw.choice(words[i % 4 != 0] + both, 40)) for i in range(1600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i % 4 != 0)) for i in range(1600) if i % 8 != 4]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    left = docs.where(f"doc_id % 8 != 0 or doc_id < {8 * bad_labels_left}")
    kept = {r.doc_id for r in corpus_pipeline.select(spark, left, scratch_dir).collect()}
    assert np.mean([i in kept for i in range(1600) if i % 4 != 0]) > 0.98
    assert np.mean([i in kept for i in range(1600) if i % 8 == 4]) < 0.02
