"""Operators on documents against plain versions of the same rules. All texts are made up."""

import collections
import itertools
import random
import re

import pytest

from tillcast.llm.decontamination import drop_contaminated, find_benchmark_passages
from tillcast.llm.near_duplicates import NearDuplicateSettings, drop_near_duplicates, find_near_duplicates
from tillcast.llm.quality_classifier import drop_low_quality, rate_quality, train_quality_classifier
from tillcast.llm.quality_rules import apply_quality_rules
from tillcast.llm.source_mixing import fair_targets, mix_documents, plan_mix

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, source string, id long, size string, component string, text_a string"


def sentence(rng: random.Random, size: int) -> str:
    return " ".join(rng.choice(["alpha", "Beta", "gamma,", "delta", "épsilon", "zeta.", "the", "of", "eta", "theta"]) + str(rng.randint(0, 30)) for _ in range(size))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "One", "a b c", "a\x0bb  c", "x " * 60, "line one\nline one\n\nline two"]
    bases = [sentence(rng, n) for n in (12, 60, 200, 900)]
    texts += bases + bases[:2] + [bases[1].upper()]
    for base in bases * 12:  # near copies: some words changed
        words = base.split()
        for _ in range(rng.randint(0, max(1, len(words) // 40))):
            words[rng.randrange(len(words))] = "changed" + str(rng.randint(0, 9))
        texts.append(" ".join(words))
    texts += [sentence(rng, 30) + " " + bases[1] + " " + sentence(rng, 5) for _ in range(5)]
    return [(i, t, rng.choice(["a", "b", None]), 7, "x", "y", "z") for i, t in enumerate(texts)]


def test_quality_statistics(spark, rows):
    got = {r.doc_id: r for r in apply_quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    for doc_id, text, *_ in rows:
        words, windows, covered = re.findall(WORD, text or ""), collections.defaultdict(list), set()
        for i in range(len(words) - 7):
            windows[tuple(words[i : i + 8])].append(i)
        for starts in windows.values():
            covered |= {p + k for p in starts for k in range(8)} if len(starts) > 1 else set()
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words)) and not (r.base_failed and r.kept)


def groups_by_hand(rows, size: int) -> dict:
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(WORD.encode(), (text or "").encode().lower())
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("size, block", [(4, 256), (5, 3)])
def test_near_duplicate_groups(spark, rows, size, block):
    found = find_near_duplicates(spark.createDataFrame(rows, SCHEMA), settings=NearDuplicateSettings(shingle_words=size, block=block))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == groups_by_hand(rows, size)


def test_one_document_of_each_group_stays(spark, rows):
    documents = spark.createDataFrame(rows + [rows[9], (None, "x", "a", 1, "", "", "")], SCHEMA)
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(i for i, (_, g) in groups_by_hand(rows, 5).items() if i == g)
    assert kept.where("doc_id is null").count() == 1
    assert drop_near_duplicates(documents.limit(0)).count() == 0


def test_benchmark_passages(spark):
    rng = random.Random(3)
    items = [(i, sentence(rng, n)) for i, n in enumerate((3, 9, 17, 45, 60, 300))] + [(90, None), (91, " ")]
    documents = [(i, f"{sentence(rng, 40)}\n{text} {sentence(rng, 20)}", "s", i, "", "", "") for i, text in items[:6]]
    documents += [(50, None, None, 0, "", "", ""), (51, "", "", 0, "", "", ""), (52, sentence(rng, 5000), "", 0, "", "", "")]
    frame, benchmark = spark.createDataFrame(documents, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.similarity) for r in find_benchmark_passages(frame, benchmark, items_at_a_time=4).collect()}
    assert found == {(i, i, 40, 1.0) for i in range(6)}
    assert sorted(r.doc_id for r in drop_contaminated(frame, benchmark).collect()) == [50, 51, 52]
    assert find_benchmark_passages(frame, benchmark.limit(0)).count() == 0


def best_run(text: str, item: str) -> tuple[float, int]:
    """Highest similarity of a run as long as ``item``, and the first such run."""

    def shingles(words: list) -> collections.Counter:
        return collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    words, own = text.lower().split(), shingles(item.lower().split())
    runs = [shingles(words[i : i + len(item.split())]) for i in range(len(words) - 4)]
    alike, first = max(((own & run).total() / (own | run).total(), -i) for i, run in enumerate(runs))
    return alike, -first


def test_edited_benchmark_passages(spark):
    rng = random.Random(11)
    items, documents = [], []
    for i, size in enumerate((60, 80, 100, 122, 150, 180, 220, 260, 300) * 3):
        words = sentence(rng, size).split()
        items.append((i, " ".join(words)))
        spare = (size - 4) // 9 - 4  # words of one phrase that can change with 0.8 still reached
        if i // 9 == 0:
            words[size // 2 : size // 2 + spare] = ["other"] * spare
        elif i // 9 == 1:
            words[size // 2 : size // 2] = ["added"] * (spare // 2)
        else:
            words = words[spare // 3 : size // 2] + ["added"] * (spare // 2) + words[size // 2 : size - spare // 3]
        documents.append((i, f"{sentence(rng, 30)} {' '.join(words)} {sentence(rng, 30)}", "s", i, "", "", ""))
    frame, benchmark = spark.createDataFrame(documents, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.similarity, r.first_word) for r in find_benchmark_passages(frame, benchmark).collect()}
    expected = {i: (i, *best_run(documents[i][1], text)) for i, text in items}
    assert min(alike for _, alike, _ in expected.values()) >= 0.8
    assert found == expected
    assert drop_contaminated(frame, benchmark).count() == 0


def test_targets_are_divided_by_weight():
    assert fair_targets([100, 100], [1, 3], 1.0, 3) == [50, 150]
    assert fair_targets([10, 190], [3, 1], 1.0, 3) == [30, 170]
    assert fair_targets([0, 0], [1, 2], 1.0, 3) == [0, 0]


def test_mix_reaches_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, " ".join("w" * rng.randint(1, 40)), rng.choice("aaaab") if i % 9 else None, 0, "", "", "") for i in range(3000)]
    documents = spark.createDataFrame(rows + [(9000, None, "a", 0, "", "", "")], SCHEMA)
    plan = plan_mix(documents).collect()
    by_target = collections.Counter()
    for r in plan:
        by_target[(r.source_size, r.target)] += r.taken
        assert r.taken <= 3 * r.size
    assert all(abs(taken - target) <= 80 for (_, target), taken in by_target.items())
    assert sorted(map(tuple, plan)) == sorted(map(tuple, plan_mix(documents).collect()))
    mixed = mix_documents(documents)
    assert mixed.columns == documents.columns and mixed.count() == sum(r.copies for r in plan)
    assert plan_mix(documents.limit(0)).count() == 0


def test_classifier_on_held_out_texts(spark):
    rng = random.Random(4)
    rows, grades = [], []
    for i in range(2400):
        grade = i % 3
        words = sentence(rng, rng.randint(20, 80)).split()
        if grade == 0:
            words[rng.randrange(len(words))] = "nastyword"
        text = " ".join(w + "$$$" for w in words) if grade == 1 else " ".join(words)
        rows.append((i, text, "s", 0, "", "", ""))
        grades.append((i, grade))
    documents = spark.createDataFrame(rows + [(9000, None, None, 0, "", "", "")], SCHEMA)
    model = train_quality_classifier(documents, spark.createDataFrame(grades[:1800] + [(None, 1)], "doc_id long, grade long"))
    assert model.thresholds[0] < model.thresholds[1]
    rated = {r.doc_id: r for r in rate_quality(documents, model).collect()}
    assert len(rated) == 2401
    assert sum(rated[i].kept == (g == 2) for i, g in grades[1800:]) >= 540
    assert drop_low_quality(documents, model).count() == sum(r.kept for r in rated.values())
