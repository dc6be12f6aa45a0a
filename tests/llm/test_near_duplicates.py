"""Classes of near duplicates against all pairs compared one by one."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from made_up import prose, table

from postlens.llm import near_duplicates
from postlens.operators.components import components
from postlens.llm.words import slices


def _edited(text: str, words: int, seed: int) -> str:
    pick, out = random.Random(seed), text.split()
    for i in pick.sample(range(len(out)), words):
        out[i] = f"edit{seed}x{i}"
    return " ".join(out)


def _classes(frame) -> dict[int, int]:
    return {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(frame).collect()}


def test_copies_meet_and_others_do_not(spark):
    texts = [prose(i, 200, distinct=True) for i in range(60)]
    near = [_edited(texts[i], 2, i) for i in range(0, 60, 3)]
    far = [_edited(texts[i], 60, i) for i in range(1, 60, 3)]
    found = _classes(table(spark, [*texts, *near, *far, texts[5], texts[5]]))
    expected = {i: i for i in range(60)} | {60 + k: 3 * k for k in range(20)} | {80 + k: 80 + k for k in range(20)}
    assert found == expected | {100: 5, 101: 5}


def test_large_group_of_near_copies_is_one_class(spark):
    base = prose("base", 200, distinct=True)
    found = _classes(table(spark, [_edited(base, 1, i) for i in range(300)]))
    assert set(found.values()) == {0}


def test_shared_passage_does_not_join_texts(spark):
    passage = prose("shared", 60, distinct=True)
    found = _classes(table(spark, [f"{prose(i, 90, distinct=True)} {passage}" for i in range(200)]))
    assert len(set(found.values())) == 200


def test_edited_copies_inside_a_template_family_meet(spark):
    template = prose("template", 85, distinct=True)
    filled = [f"{template} {prose(f'own{i}', 12, distinct=True)}" for i in range(300)]
    copies = [" ".join([*text.split()[:-8], *prose(f"new{i}", 8, distinct=True).split()]) for i, text in enumerate(filled)]
    found = _classes(table(spark, filled + copies))
    assert found == {i: i % 300 for i in range(600)}


def test_large_groups_of_barely_similar_copies_equal_all_pairs(spark):
    """Each copy is similar to some of the others only, yet hardly any is parted from its group."""
    base = [prose(f"base{k}", 200, distinct=True) for k in range(2)]
    documents = table(spark, [_edited(base[i % 2], 1 + i % 4, i) for i in range(500)])
    rarity = near_duplicates.shingle_rarity(documents)
    packs = documents.orderBy("doc_id").select(near_duplicates._packer(rarity)(documents.text)).collect()
    similar = lambda i, j: near_duplicates.weighted_jaccard(packs[i][0], packs[j][0]) >= near_duplicates.SIMILAR
    links = [(i, j) for i in range(500) for j in range(i) if similar(i, j)]
    assert 10_000 < len(links) < 50_000
    found = _classes(documents)
    assert sum(found[i] == found[j] for i, j in links) >= 0.99 * len(links)
    exact = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert sum(found[i] == exact.get(i, i) for i in range(500)) >= 490


def test_texts_left_by_the_rounds_are_all_compared(spark, monkeypatch):
    """However few rounds there are, a text that is similar to some members of a group only joins it."""
    monkeypatch.setattr(near_duplicates, "ROUNDS", (1, 1))
    base = prose("base", 200, distinct=True)
    documents = table(spark, [_edited(base, 2 + i % 3, i) for i in range(150)])
    rarity = near_duplicates.shingle_rarity(documents)
    packs = [r[0] for r in documents.orderBy("doc_id").select(near_duplicates._packer(rarity)(documents.text)).collect()]
    links = [(i, j) for i in range(150) for j in range(i) if near_duplicates.weighted_jaccard(packs[i], packs[j]) >= near_duplicates.SIMILAR]
    exact = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert _classes(documents) == {i: exact.get(i, i) for i in range(150)}


def test_similar_texts_always_share_one_of_their_rarest_shingles(spark):
    base = [prose(f"base{k}", 120, distinct=True) for k in range(3)]
    documents = table(spark, [_edited(base[i % 3], 1 + i % 4, i) for i in range(120)])
    counts, texts = near_duplicates.shingle_counts(documents)
    pack = near_duplicates._packer(near_duplicates._rarity(counts, texts))(documents.text).alias("pack")
    packs = documents.select("doc_id", pack)
    rows = packs.select("pack", near_duplicates._rare_end(counts)(packs.pack).alias("rare")).collect()
    similar = 0
    for one, other in combinations(rows, 2):
        if near_duplicates.weighted_jaccard(one.pack, other.pack) >= near_duplicates.SIMILAR:
            similar += 1
            light, heavy = sorted((one.rare, other.rare), key=lambda r: r.weight)
            enough = near_duplicates.SHARED * (light.weight + heavy.weight)
            left = {s.bucket: s.left for s in heavy.shingles}
            assert any(min(s.left, left.get(s.bucket, 0)) >= enough for s in light.shingles)
    assert similar > 100


def test_odd_rows(spark):
    rows = [(0, None), (1, None), (2, ""), (3, ""), (4, "!!"), (5, "??"), (6, "one"), (7, "One"), (7, "One"), (None, "other words")]
    found = near_duplicates.near_duplicate_classes(table(spark, rows)).collect()
    assert sorted((r.doc_id, r.class_id, r.class_size) for r in found if r.doc_id is not None) == [
        (0, 0, 1), (1, 1, 1), (2, 2, 2), (3, 2, 2), (4, 4, 1), (5, 5, 1), (6, 6, 3), (7, 6, 3), (7, 6, 3),
    ]
    kept = near_duplicates.without_near_duplicates(table(spark, rows))
    assert kept.columns == ["doc_id", "text", "lang", "source", "node"]
    assert {(r.doc_id, r.text) for r in kept.collect()} == {
        (0, None), (1, None), (2, ""), (4, "!!"), (5, "??"), (6, "one"), (None, "other words"),
    }
    assert kept.count() == 7


def test_empty_table(spark):
    assert near_duplicates.near_duplicate_classes(table(spark, [])).count() == 0


def test_draws_agree_as_often_as_texts_are_similar():
    rarity, agreed, similar = np.ones(near_duplicates.BINS), [], []
    for i in range(40):
        text = prose(i, 300, distinct=True)
        _, texts = next(slices(pa.array([text, _edited(text, 10, i)])))
        _, drawn = near_duplicates.draws(texts, rarity, near_duplicates.sampling_table(), bands=48, each=1)
        agreed.append((drawn[0] == drawn[1]).mean())
        number, h, level = near_duplicates.weighted_shingles(texts, rarity)
        one, other = (h[number == k].astype("<u4").tobytes() + level[number == k].tobytes() for k in (0, 1))
        similar.append(near_duplicates.weighted_jaccard(one, other))
    assert abs(np.mean(agreed) - np.mean(similar)) < 0.06


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (300, 301), (301, 300)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {300: 300, 301: 300}
