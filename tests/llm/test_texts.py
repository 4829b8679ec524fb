"""Text operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from emporium.llm import decontamination, language_model, line_dedup, mixing, near_dedup, quality, substring_dedup, suffix_dedup
from emporium.llm.queries import source_mixture

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, size int"


@pytest.fixture(scope="module")
def rows():
    """Random words with shared passages, near copies, repeated rows, nulls, an empty and a very long text."""
    draw = random.Random(3)
    words = lambda n: [draw.choice(["Ab", "cde", "é", "fgh", "ij", "klm"]) + str(draw.randrange(60)) for _ in range(n)]
    shared = words(30)
    texts = [" ".join(words(draw.randrange(5, 60)) + (shared if i % 3 == 0 else []) + words(9)) for i in range(30)]
    texts += [texts[0], texts[1].replace(" ", "\t"), " ".join(words(300))]
    texts.append(texts[-1].replace("Ab", "aB", 1))
    texts += [None, "", "   ", "one", "same same " * 40, " ".join(words(20_000))]
    made = [(i, t, ["a", "b", None][i % 3], 7) for i, t in enumerate(texts)]
    return [*made, made[2], (None, texts[3], "a", 7)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def covered(symbols, length, times):
    gone = np.zeros(len(symbols) + 1, dtype=int)
    for i in range(len(symbols) - length + 1):
        if times[tuple(symbols[i : i + length])] > 1:
            gone[i] += 1
            gone[i + length] -= 1
    return np.cumsum(gone)[:-1] > 0


def windows(lists, length):
    return Counter(tuple(x[i : i + length]) for x in lists for i in range(len(x) - length + 1))


def test_repeated_passages_go(rows, docs):
    lists = [WORD.findall(r[1] or "") for r in rows]
    times = windows(lists, 12)
    expected = Counter()
    for row, words in zip(rows, lists, strict=True):
        gone = covered(words, 12, times)
        expected[row[0], len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone, strict=True) if not g)] += 1
    got = substring_dedup.remove_repeated_passages(docs, length=12).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in got) == expected


def test_repeated_byte_strings_go(rows, docs):
    lists = [(r[1] or "").encode() for r in rows]
    times = windows(lists, 40)
    expected = Counter()
    for row, data in zip(rows, lists, strict=True):
        gone = covered(data, 40, times)
        expected[row[0], len(data), int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes()] += 1
    got = suffix_dedup.remove_repeated_strings(docs, length=40).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in got) == expected


def test_near_duplicates_share_a_component(rows, docs):
    got = {r.doc_id: r for r in near_dedup.near_duplicate_groups(docs, size=3, percent=85).collect()}
    assert got[30].component_id == got[0].component_id == 0
    assert not got[30].kept
    assert got[31].component_id == 1
    assert got[33].component_id == 32
    assert got[34].n_shingles == 0 and got[34].kept and got[35].component_id == 35
    assert got[37].n_shingles == 1
    kept = near_dedup.keep_one_of_each(docs, size=3, percent=85)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids))
    assert {0, 1, 2, 3, 34, 35, 36} <= set(ids) and not {30, 31, 33, None} & set(ids)


def test_altered_copies_are_grouped_as_by_all_pairs(spark):
    draw = random.Random(5)
    text = [f"w{i}" for i in range(150)]
    texts = [text]
    for i in range(120):
        # Every third one alters an altered copy further, so some links run past the first text.
        changed = list(texts[draw.randrange(len(texts))] if i % 3 == 0 else text)
        for at in draw.sample(range(150), draw.randrange(1, 14)):
            changed[at] = f"new{draw.randrange(10**6)}"
        texts.append(changed)
    sets = [{tuple(t[i : i + 3]) for i in range(148)} for t in texts]
    component = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if 100 * len(one & other) >= 85 * len(one | other):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicate_groups(docs, size=3, percent=85).collect()}
    assert 10 < len(set(component)) < 110
    assert got == dict(enumerate(component))


def test_scores_count_every_token(rows, docs):
    held_out = F.col("doc_id") % 4 == 1
    got = language_model.score_texts(docs, held_out).collect()
    lists = [[*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")), None] for r in rows]
    known = Counter(w for r, x in zip(rows, lists, strict=True) if r[0] is None or r[0] % 4 != 1 for w in x)
    total = sum(known.values())
    expected = Counter(
        (r[0], len(x), sum(w in known for w in x), round(sum(np.log10((known[w] + 1) / (total + len(known) + 1)) for w in x), 3))
        for r, x in zip(rows, lists, strict=True)
    )
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in got) == expected
    assert {r.train_tokens for r in got} == {total}
    assert all(r.score <= 0 for r in got)


def plain_language_model(training):
    """Chance of a word after another, from counts in dictionaries and weights learned token by token."""
    pairs = Counter((a, b) for x in training for a, b in zip([None, *x], x, strict=False))
    single = Counter(w for x in training for w in x)
    total, uniform = sum(single.values()), 1 / (len(single) + 1)
    bucket = lambda n: n.bit_length()
    weights = {k: [0, 0.5, 0.5] if k == 0 else [1 / 3] * 3 for k in range(64)}
    seen = Counter()
    for (a, b), n in pairs.items():
        left = single[a] - 1
        seen[bucket(left), (n - 1) / max(left, 1), (single[b] - 1) / (total - 1)] += n
    for _ in range(language_model.ROUNDS):
        gained = {k: [1e-3] * 3 for k in weights}
        for (k, pair, word), n in seen.items():
            share = [w * c for w, c in zip(weights[k], (pair, word, uniform), strict=True)]
            gained[k] = [g + n * x / sum(share) for g, x in zip(gained[k], share, strict=True)]
        gained[0][0] = 0
        weights = {k: [x / sum(g) for x in g] for k, g in gained.items()}

    def chance(before, word):
        w = weights[bucket(single[before])]
        return w[0] * pairs[before, word] / max(single[before], 1) + w[1] * single[word] / total + w[2] * uniform

    return chance, list(single)


def test_scores_equal_those_of_a_plain_model(spark):
    draw = random.Random(9)
    # Words follow each other by habit, and many are rare.
    text = lambda: " ".join(f"w{int(draw.paretovariate(0.7)) % 400} then" if draw.random() < 0.5 else f"v{draw.randrange(30)}" for _ in range(draw.randrange(60)))
    texts = [text() for _ in range(400)] + ["unseen words only here", "unseen v1 unseen v2", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") % 5 == 0).collect()}
    lists = [[*t.split(), None] for t in texts]
    chance, known = plain_language_model([x for i, x in enumerate(lists) if i % 5])
    for before in ("nowhere", None, "v1", known[-1]):
        assert sum(chance(before, w) for w in [*known, "nowhere"]) == pytest.approx(1)
    expected = {i: sum(math.log10(chance(a, b)) for a, b in zip([None, *x], x, strict=False)) for i, x in enumerate(lists)}
    assert got == pytest.approx(expected, rel=0.01)


def test_lines_that_repeat_but_for_two_edits_go(spark):
    line = "a line of more than thirty bytes that is common"
    texts = [f"{line}\nown words", f"other\n{line[:-1]}!", f"{line.replace('line', 'lone')}x\nshort\nshort", f"{line} but with another end", None, ""]
    docs = spark.createDataFrame([(i, t, "line", i) for i, t in enumerate(texts)], "doc_id long, text string, lines string, key int")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: "other\n", 2: "short\n", 3: texts[3], 4: None, 5: ""}


def test_short_lines_go_only_if_equal(spark):
    texts = ["All rights reserved.\n\nown words", "other words\n\nAll rights reserved.", "All rights reserved!\n\nmore"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: "other words\n\n", 2: texts[2]}


def test_pipeline_removes_common_lines_from_every_text(spark):
    top, end = "a header of more than thirty bytes on every page", "a footer of more than thirty bytes on every page"
    long = [" ".join(f"word{i}x{j}" for j in range(30)) for i in range(6)]
    altered = [*long[:5], long[5].replace("word5x7 ", "quite another ")]
    texts = [f"{top}\nfirst page with some words of its own\n{end}", f"{top}\nthe second one tells something different\n{end}", "\n".join(long), "\n".join(altered)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = corpus_pipeline.remove_common_lines(spark, docs, "")
    kept = {0: texts[0], 1: "the second one tells something different\n", 2: texts[2]}
    assert {r.doc_id: r.text for r in cut.collect()} == kept | {3: altered[5]}
    assert {r.doc_id: r.text for r in corpus_pipeline.keep_one_of_near_duplicates(spark, cut, "").collect()} == kept


def test_pipeline_keeps_lines_that_only_a_dropped_text_has_earlier(spark):
    long = [" ".join(f"word{i}x{j}" for j in range(30)) for i in range(8)]
    altered = "a line of more than thirty bytes that stands in two texts"
    texts = ["\n".join(long), "\n".join([*long, altered]), f"{altered}\nand a text of its own that nothing else has"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = corpus_pipeline.remove_common_lines(spark, docs, "")
    assert {r.doc_id: r.text for r in cut.collect()} == {0: texts[0], 1: "", 2: texts[2]}
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_near_duplicates(spark, cut, "").collect()} == {0, 2}


def test_benchmark_passages_are_found_with_replaced_words(spark):
    item = [f"word{i}" for i in range(20)]
    changed = [w if i not in (4, 9, 17) else "changed" for i, w in enumerate(item)]
    texts = [f"before {' '.join(item)} after", " ".join(changed).upper(), " ".join(item[:8]), None, "", " ".join(reversed(item))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, ", ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    got = decontamination.find_benchmark_overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 7), (1, 7)}
    assert {r.doc_id for r in decontamination.remove_contaminated(docs, benchmark).collect()} == {2, 3, 4, 5}


def overlaps(text, item):
    """Whether 11 of any 13 words in a row are equal, or all words of a shorter item, trying every alignment."""
    if len(item) < 11:
        return len(item) > 0 and any(text[i : i + len(item)] == item for i in range(len(text)))
    for shift in range(-len(item), len(text)):
        same = [0 <= i + shift < len(text) and text[i + shift] == word for i, word in enumerate(item)]
        if any(sum(same[i : i + 13]) >= 11 for i in range(len(same))):
            return True
    return False


def test_benchmark_overlaps_equal_those_of_all_pairs(spark):
    draw = random.Random(5)
    words = lambda n: [f"w{draw.randrange(40)}" for _ in range(n)]
    items = [words(n) for n in (0, 1, 2, 3, 7, 8, 10, 11, 12, 13, 14, 20, 40)] + [["rare"], ["Two", "words"]]
    texts = [words(draw.randrange(12)) for _ in range(20)]
    for item in items * 12:
        part = list(item[draw.randrange(3) :]) if draw.random() < 0.3 else list(item)
        for _ in range(draw.randrange(4)):
            if part:
                part[draw.randrange(len(part))] = "changed"
        texts.append(words(draw.randrange(9)) + part + words(draw.randrange(9)))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, "; ".join(t).upper()) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_overlaps(docs, benchmark).collect()}
    assert got == {(i, j) for i, text in enumerate(texts) for j, item in enumerate(items) if overlaps(text, item)}
    assert decontamination.find_benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_sources_reach_their_targets(spark):
    rows = [(i, "w " * (1 + i % 7), f"s{i % 4}" if i % 10 else None, "x") for i in range(2000)] + [(None, None, "s1", "x"), (5, "", "tiny", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    mix = mixing.mix_sources(mixing.sized_texts(docs), F.lit(None))
    got = mix.toPandas()
    assert len(got) == len(rows)
    assert got["copies"].max() <= mixing.MOST_EPOCHS
    by = got.assign(taken=got["copies"] * got["size"]).groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "size": "sum"})
    assert (by["taken"] - by["target"]).abs().max() <= 3.5
    assert by["target"].sum() == pytest.approx(got["size"].sum())
    again = mixing.mix_sources(mixing.sized_texts(docs.repartition(5)), F.lit(None)).select("id", "copies")
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, mix.select("id", "copies").collect()))


def plain_mix(rows, weights, quality, seed_values):
    """Copies per row: all rows of a source in the order of their keys, added up one by one."""
    sources = sorted({r[2] for r in rows}, key=lambda s: (s is None, s))
    size = {s: sum(r[1] for r in rows if r[2] == s) for s in sources}
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sources)}
    target, open_ = {}, set(sources)
    while open_:
        left = sum(size.values()) - sum(target.values())
        full = {s for s in open_ if left * weight[s] / sum(weight[x] for x in open_) > 3 * size[s]}
        if not full:
            target |= {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
            break
        target |= {s: 3 * size[s] for s in full}
        open_ -= full
    copies = {}
    for s in sources:
        epochs = int(target[s] // size[s]) if size[s] else 0
        budget, total = target[s] - epochs * size[s], 0
        for i, n, _ in sorted((r for r in rows if r[2] == s), key=lambda r: -math.log(seed_values[r[0]]) / quality[r[0]]):
            copies[i] = (epochs + (total + n / 2 <= budget)) * (n > 0)
            total += n
    return target, copies


def test_mix_equals_one_that_adds_up_text_by_text(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 20)
    draw = random.Random(8)
    # One source holds most of all words, and one text most of its source.
    made = [(i, "w " * (draw.randrange(40) if i else 3000), draw.choice(["big"] * 8 + ["a", "b", None]) if i else "a") for i in range(3000)]
    texts = mixing.sized_texts(spark.createDataFrame(made, "doc_id long, text string, source string"))
    quality = {i: [0.25, 1.0, 2.0][i % 3] for i in range(3000)}
    got = mixing.mix_sources(texts, F.expr("element_at(array(0.25, 1.0, 2.0), INT(id % 3) + 1)")).collect()
    uniform = {r.id: r.uniform for r in texts.collect()}
    target, copies = plain_mix([(i, t.count("w"), s) for i, t, s in made], (1, 2, 3), quality, uniform)
    assert {r.id: r.copies for r in got} == copies
    assert {made[r.id][2]: r.target for r in got} == pytest.approx(target)


def test_taken_texts_carry_their_copies(spark):
    docs = spark.createDataFrame([(i, "a b c", "s", "old", 1) for i in range(40)], "doc_id long, text string, source string, copies string, labelled int")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(9)], "doc_id long, quality int, toxic int")
    mixed = source_mixture(docs, labels)
    got = mixing.taken_texts(docs, mixed)
    assert got.columns == ["doc_id", "text", "source", "labelled", "copies"]
    assert {(r.doc_id, r.copies) for r in got.collect()} == {(r.id, r.copies) for r in mixed.collect() if r.copies}


def test_classifier_tells_held_out_texts_apart(spark):
    draw = random.Random(5)
    texts, labels = [], []
    for i in range(900):
        words = [f"w{draw.randrange(300)}" for _ in range(40)]
        toxic, poor = i % 5 == 0, i % 7 == 0
        if toxic:
            words[draw.randrange(40)] = draw.choice(["insult", "slur"])  # stand-ins made up for the test
        texts.append((i, " ".join(w.upper() + "!!" for w in words) if poor else " ".join(words), f"site{i % 9}" if i % 11 else None))
        labels.append((i, int(not poor), int(toxic)))
    docs = spark.createDataFrame([*texts, (900, None, None), (901, "", "site1")], "doc_id long, text string, source string")
    known = spark.createDataFrame([x for x in labels if x[0] % 3], "doc_id long, quality int, toxic int")
    got = {r.id: r.kept for r in quality.judge(docs, known, F.col("source"), F.col("source")).collect()}
    assert len(got) == 902
    held_out = [x for x in labels if x[0] % 3 == 0]
    assert np.mean([got[i] == (q == 1 and t == 0) for i, q, t in held_out]) > 0.97


@pytest.mark.parametrize("length", [40, 257, 401, 514, 1202])
def test_repeats_of_any_length_are_found(length):
    draw = np.random.default_rng(length)
    shared = draw.integers(97, 100, length + 41)
    texts = [np.concatenate((draw.integers(97, 123, 90), shared, draw.integers(97, 123, n))) for n in (30, 700)]
    data, bounds = np.concatenate(texts).astype(np.uint8), np.cumsum([0, *map(len, texts)])
    expected = [begin + 90 + i for begin in bounds[:-1] for i in range(42)]
    got = suffix_dedup.repeated_starts(data, bounds, length).tolist()
    assert set(expected) <= set(got)
    strings = Counter(data[i : i + length].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True) for i in range(a, b - length + 1))
    assert all(strings[data[i : i + length].tobytes()] > 1 for i in got)


def test_empty_tables_give_empty_results(docs):
    empty = docs.limit(0)
    assert substring_dedup.remove_repeated_passages(empty).isEmpty()
    assert near_dedup.near_duplicate_groups(empty).isEmpty()
    assert line_dedup.remove_repeated_lines(empty).isEmpty()
    assert suffix_dedup.remove_repeated_strings(empty).isEmpty()
    assert language_model.score_texts(empty, F.lit(False)).isEmpty()
    assert mixing.mix_sources(mixing.sized_texts(empty), F.lit(1.0)).isEmpty()
