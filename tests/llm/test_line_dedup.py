"""The line join finds exactly the lines within the edit limit."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tracelink.llm import line_dedup


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        at = rng.randrange(len(text))
        text[at:at + rng.choice([0, 1])] = rng.choice([[], ["x"], ["é"]])
    return "".join(text)


@pytest.mark.parametrize("edits", [1, 2, 4])
def test_edit_distance(spark, edits):
    rng = random.Random(edits)
    rows = []
    for _ in range(150):
        text = "".join(rng.choices("abé𝔘", k=rng.randint(12, 60)))
        rows.append((text, edited(rng, text, rng.randint(0, edits + 2))))
    got = spark.createDataFrame(rows, "a string, b string").select(
        "a", "b", line_dedup.edit_distance(F.col("a"), F.col("b"), edits).alias("d")).collect()
    for r in got:
        if abs(len(r.a) - len(r.b)) <= edits:
            exact = distance(r.a, r.b)
            assert r.d == exact if exact <= edits else r.d > edits, (r.a, r.b)


def brute_force(texts, edits):
    places = [(i, p, line) for i, t in sorted(texts.items()) for p, line in enumerate((t or "").split("\n"))
              if line]
    lines = sorted({line for *_, line in places})
    group, links = {line: line for line in lines}, defaultdict(int)
    for n, a in enumerate(lines):
        for b in lines[:n]:
            if min(len(a), len(b)) >= line_dedup.LEAST_CHARS and abs(len(a) - len(b)) <= edits and distance(a, b) <= edits:
                links[a] += 1
                links[b] += 1
                old, new = group[a], group[b]
                group = {k: new if v == old else v for k, v in group.items()}
    size, first, classes = Counter(group[line] for *_, line in places), {}, defaultdict(list)
    for i, p, line in places:
        place = first.setdefault(group[line], (i, p))
        if size[group[line]] > 1:
            classes[i].append((p, place, place[0]))
    seen, repeats, n_links = set(), defaultdict(list), defaultdict(int)
    for i, p, line in places:
        n_links[i] += links[line]
        if group[line] in seen:
            repeats[i].append(p)
        seen.add(group[line])
    return sorted((i, 0 if t is None else t.count("\n") + 1, n_links[i], repeats[i], classes[i])
                  for i, t in texts.items())


def named_by_first_place(rows):
    """Results with every class named by the first place where it occurs."""
    first = {}
    return [(r.doc_id, r.n_lines, r.n_links, r.repeats,
             [(c.position, first.setdefault(c.class_id, (r.doc_id, c.position)), c.first_doc_id) for c in r.classes])
            for r in sorted(rows, key=lambda r: r.doc_id)]


def test_against_all_pairs(spark):
    rng = random.Random(9)
    base = ["".join(rng.choices("abcdeint ", k=rng.randint(18, 45))) for _ in range(25)]
    lines = base + [edited(rng, rng.choice(base), rng.randint(0, 3)) for _ in range(90)]
    texts = {i: "\n".join(rng.choices(lines, k=rng.randint(1, 6))) for i in range(40)}
    texts |= {40: None, 41: "", 42: "\n\n", 43: "short\nshort", 47: "shorn\n\nshort"}
    texts |= {44: "long " * 20_000, 45: "long " * 20_000 + "s", 46: texts[3]}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, class int")
    got = named_by_first_place(line_dedup.repeated_lines(docs).collect())
    texts[44], texts[45] = "b" * 30, "b" * 30 + "s"  # stand in for the long lines, which plain Python compares slowly
    assert got == brute_force(texts, line_dedup.EDITS)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.repeated_lines(docs).count() == 0


def test_removable_lines(spark):
    # Made-up lines: numbered ones all stay, a chain of small changes keeps its ends, copies go.
    numbered = [f"Invoice number {i:05} was paid in full." for i in range(200)]
    chain = ["The ferry leaves at noon today.", "The ferry leaves at noon todaxx.", "The ferry leaves at noon toxxxx."]
    texts = {1: "\n".join(numbered), 2: "\n".join([*chain, "short", "short"]), 3: "\n".join([chain[0], numbered[7], chain[2]]),
             4: None, 5: ""}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = {r.doc_id: sorted(r.positions) for r in line_dedup.removable_lines(docs).collect()}
    assert found == {2: [1], 3: [0, 1, 2]}
