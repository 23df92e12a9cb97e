"""The mix against a plain computation of budgets, on small rows made here."""

import pytest

from vitrine.llm.mixing import mix_sources, repeat_taken

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def plain_targets(sizes, weights, share, most):
    names = sorted([s for s in sizes if s is not None]) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= full
    return target


def rows():
    out = [(i, "w " * (i % 40 + 1), "en", "big", 1, "clash") for i in range(300)]
    out += [(1000 + i, "a\tb\n c" * (i % 3), "en", f"s{i % 5}", 1, None) for i in range(60)]
    out += [(2000, None, None, None, None, None), (2001, "one two", None, None, None, None), (2002, "", "de", "s1", 0, ""), (2001, "one two", None, None, None, None)]
    return out


def test_budgets_are_met_exactly_and_nothing_is_taken_too_often(spark):
    documents = spark.createDataFrame(rows(), SCHEMA)
    got = mix_sources(documents, [3, 1, 2]).collect()
    assert len(got) == len(rows())
    sizes, taken, target = {}, {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    expected = plain_targets(sizes, [3, 1, 2], 1.5, 2)
    for source, size in sizes.items():
        assert target[source] == pytest.approx(expected[source])
        assert abs(taken[source] - expected[source]) <= 0.5
    again = mix_sources(documents.repartition(7), [3, 1, 2]).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_mixed_corpus_keeps_columns_and_empty_input_gives_nothing(spark):
    documents = spark.createDataFrame(rows(), SCHEMA)
    mixed = repeat_taken(documents, mix_sources(documents, [1]))
    assert mixed.columns == documents.columns
    assert mixed.count() > 300
    assert mix_sources(documents.limit(0), [1]).count() == 0
