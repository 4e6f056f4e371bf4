"""Near-duplicate join against all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from playtally.llm import components, jaccard_join
from playtally.llm.components import connected_components
from playtally.llm.jaccard_join import link_forest, near_duplicate_components, one_of_each_group
from playtally.llm.storage import materialize

SCHEMA = "doc_id long, text string, n_shingles int, group string"


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def _expected(rows, width, percent):
    sets = [_shingles(text, width) for _, text, *_ in rows]
    root = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and root[a] != root[b]:
            root = [root[a] if r == root[b] else r for r in root]
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    return sorted(((rows[i][0], len(sets[i]), least[root[i]]) for i in range(len(rows))), key=str)


def _texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = [(None, "One two three four"), (900, "one two THREE four"), (901, None), (902, ""), (903, " \n\t"), (904, "word"), (905, "Word"), (906, "a b"), (7, "same id here now"), (7, "another text of it")]
    for i in range(40):
        words = rng.choices(vocabulary, k=rng.choice([5, 30, 120]))
        for copy in range(rng.choice([1, 2, 6])):
            changed = list(words)
            for _ in range(rng.choice([0, 1, 2, 5])):
                changed[rng.randrange(len(changed))] = rng.choice(vocabulary)
            rows.append((10 * i + copy + 10, " ".join(changed)))
    return [(*row, 1, "x") for row in rows + rows[:12]]


@pytest.mark.parametrize("width,percent,block", [(3, 90, 1_000_000), (5, 80, 1_000_000), (3, 80, 300)])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    rows = _texts()
    got = near_duplicate_components(spark.createDataFrame(rows, SCHEMA), width, percent)
    assert sorted((tuple(r)[:3] for r in got.collect()), key=str) == _expected(rows, width, percent)


def test_common_wording_ties_no_texts(spark):
    rng = random.Random(7)
    rows = [(i, i, " ".join(rng.choices("abcdefgh", k=rng.choice([60, 150])))) for i in range(400)]
    rows.append((400, 400, rows[0][2] + " z"))
    keyed = jaccard_join.shingle_keys(spark.createDataFrame(rows, "doc_id long, row_key long, text string"), 3, 90)
    groups = jaccard_join.tied_groups(jaccard_join.rare_shared_keys(keyed)).groupBy("group").count().collect()
    assert [g["count"] for g in groups] == [2]


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_keys(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(5, 60), 100, 127, 128, 191, 192, 500, 3000]:
        for extra in (0, rng.integers(0, size + 1), size):
            # As many differences as two linked sets can have, on one side, on both or mixed.
            differences = size * (100 - percent) // percent
            own = min(int(extra), differences)
            tokens = rng.integers(0, 2**64, size + differences, dtype=np.uint64)
            pair = [np.sort(tokens[: size + own]), np.sort(np.concatenate([tokens[:size], tokens[size + own :]]))]
            keys = [jaccard_join.part_keys(side, percent) for side in pair]
            assert differences == 0 or any(len(np.intersect1d(a, b)) >= 2 + max(len(a), len(b)) // 10 for a in keys[0] for b in keys[1])


@pytest.mark.parametrize("percent,share", [(80, 0.5), (90, 0.19)])
def test_sets_have_far_fewer_keys_than_shingles(percent, share):
    rng = np.random.default_rng(4)
    sets = [np.sort(rng.integers(0, 2**64, size, dtype=np.uint64)) for size in range(200, 1000, 7)]
    assert sum(len(keys) for tokens in sets for keys in jaccard_join.part_keys(tokens, percent)) < share * sum(map(len, sets))


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "a b c d e f", 0, "z"), (2, "A b c d e f", 0, "y"), (2, "A b c d e f", 0, "y"), (5, None, 0, None), (6, "g h i j k l", 0, "x")]
    kept = one_of_each_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "n_shingles", "group"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 5, 6]


def test_empty_table(spark):
    assert near_duplicate_components(spark.createDataFrame([], SCHEMA)).count() == 0


def test_link_forest_connects_what_links_connect():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    sets = [np.unique(np.concatenate([rng.permutation(base)[: 60 - k % 9], rng.integers(0, 2**63, k % 7, dtype=np.uint64)])) for k in range(60)]
    root = list(range(60))
    for a, b in combinations(range(60), 2):
        both = len(np.intersect1d(sets[a], sets[b]))
        if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
            root = [root[a] if r == root[b] else r for r in root]
    found = list(range(60))
    for a, b in link_forest(sets, 85):
        found = [found[a] if r == found[b] else r for r in found]
    assert len({*zip(root, found, strict=True)}) == len({*root}) == len({*found})


def test_connected_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (51, 50), (51, 50)], "a long, b long")
    assert {r.node: r.component for r in connected_components(edges).collect()} == {**dict.fromkeys(range(41), 0), 50: 50, 51: 50}


def test_connected_components_of_random_edges(spark):
    rng = random.Random(11)
    edges = [(rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(140)] + [(None, 3), (4, None), (500, 500)]
    least = {node: node for edge in edges for node in edge if None not in edge and edge[0] != edge[1]}
    for _ in least:
        for a, b in edges:
            if a in least and b in least:
                least[a] = least[b] = min(least[a], least[b])
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted(least.items())


def test_rounds_of_connected_components_have_small_plans(spark, monkeypatch, capsys):
    scans = []

    def counted(df, name):
        df.explain()
        scans.append(capsys.readouterr().out.count("FileScan"))
        return materialize(df, name)

    monkeypatch.setattr(components, "materialize", counted)
    connected_components(spark.createDataFrame([(i, i + 1) for i in range(9)], "a long, b long")).collect()
    assert max(scans) == 2
