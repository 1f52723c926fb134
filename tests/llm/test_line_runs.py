"""Removal of repeated line runs, against a direct search over all pairs of positions."""

from __future__ import annotations

import random
from itertools import combinations, takewhile

from shoplens.llm import line_runs


def brute_force(texts: dict[int, str], min_words: int) -> dict[int, str]:
    """Extend every pair of equal lines as far as it goes; the later copy of a run with enough words goes."""
    gone = set()
    filled = {d: [(i, x.strip()) for i, x in enumerate(t.split("\n")) if x.strip()] for d, t in texts.items()}
    places = [(d, at) for d in sorted(texts) for at in range(len(filled[d]))]
    for (first, i), (later, j) in combinations(places, 2):
        a, b = filled[first][i:], filled[later][j:]
        longest = j - i if first == later else len(b)
        run = [x for x, _ in takewhile(lambda pair: pair[0][1] == pair[1][1], zip(b[:longest], a))]
        if sum(len(content.split()) for _, content in run) >= min_words:
            gone.update((later, number) for number, _ in run)
    return {d: "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in gone) for d, t in texts.items()}


def test_matches_brute_force(corpus):
    chooser = random.Random(3)
    pool = ["a", "b b", "c c c", " d d", "", "e e e e e e e", "f"]
    texts = {i: "\n".join(chooser.choices(pool, k=chooser.randrange(25))) for i in range(60)}
    texts |= {100 + i: texts[i] for i in range(0, 60, 7)}
    found = {r.doc_id: r.text for r in line_runs.remove_repeated_runs(corpus(texts.items()), min_words=8).collect()}
    assert found == brute_force(texts, 8)


def test_short_end_of_a_long_run_goes_too(corpus):
    lines = [" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 60), ("b", 10), ("c", 10))]
    rows = [(1, "\n".join(lines)), (2, "\n".join(["own start", *lines, "own end"])), (3, "\n".join(lines[1:]))]
    found = {r.doc_id: r.text for r in line_runs.remove_repeated_runs(corpus(rows)).collect()}
    assert found == {1: rows[0][1], 2: "own start\nown end", 3: rows[2][1]}


def test_first_copy_stays_and_odd_rows_pass(corpus):
    passage = "\n".join(f"line {i} of a passage that many documents share" for i in range(8))
    rows = [(1, f"own start\n{passage}\nown end"), (2, f"{passage}\nother end"), (3, None), (4, ""), (None, passage), (5, "own start")]
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_runs.remove_repeated_runs(corpus(rows)).collect()}
    # The row without an id comes first in order and keeps the passage.
    assert found == {None: (passage, 0), 1: ("own start\nown end", 8), 2: ("other end", 8), 3: (None, 0), 4: ("", 0), 5: ("own start", 0)}


def test_nothing_repeats(corpus):
    assert line_runs.remove_repeated_runs(corpus([])).count() == 0
    assert line_runs.remove_repeated_runs(corpus([(1, "one line")])).collect()[0].text == "one line"
