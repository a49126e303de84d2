"""Exact duplicates, filter audits and spelling variants against brute force, on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from seismolake.llm.exact_duplicates import exact_duplicate_groups
from seismolake.llm.filter_audit import audit_orders, count_failures, text_failures
from seismolake.llm.spelling import letter_runs, spelling_variants

ODD = [None, "", "same", "same", " same", "Same", "x" * 50_000, "x" * 50_000, "é🙂\x00", "é🙂\x00"]


def groups(found):
    return {row.doc_id: (row.keep_id, row.group_size, row.kept, row.text_sha256) for row in found.collect()}


@pytest.mark.parametrize("table_bytes", [32 << 20, 100])
def test_equal_texts_are_one_group_even_when_tables_overflow(spark, table_bytes):
    texts = [*ODD, *(f"text {i % 37}" for i in range(200))]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, n string").repartition(5)
    members = defaultdict(list)
    for key, text in enumerate(texts):
        members[text or ""].append(key)
    expected = {key: (max(own), len(own), key == max(own), hashlib.sha256(text.encode()).hexdigest()) for text, own in members.items() for key in own}
    assert groups(exact_duplicate_groups(docs, table_bytes=table_bytes)) == expected


def test_one_row_of_each_group_stays_without_or_with_shared_ids(spark):
    rows = [(None, "a"), (None, "a"), ("k", "b"), ("k", "b"), (None, "b"), ("j", "c")]
    found = exact_duplicate_groups(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert Counter((row.keep_id, row.group_size, row.kept) for row in found) == {
        (None, 2, True): 1, (None, 2, False): 1, ("k", 3, True): 1, ("k", 3, False): 2, ("j", 1, True): 1,
    }
    assert exact_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_filter_steps_match_applying_the_filters_in_turn(spark):
    pick = random.Random(3)
    prose = [" ".join(f"word{pick.randrange(900)}" for _ in range(pick.choice([20, 120, 150]))) for _ in range(40)]
    texts = [None, "", *prose, *prose[:9], *(text.upper() for text in prose[:7]), *(f"{text} #" for text in prose[:7]), "same " * 120]
    docs = [(i, text, pick.choice(["en", "de", None])) for i, text in enumerate(texts)]
    labels = [(i, pick.random() < 0.5, pick.choice([True, False, None])) for i in range(0, len(docs), 2)] + [(2, True, None), (None, True, True)]
    marked = {i: [any(row[at] for row in labels if row[0] == i) for at in (1, 2)] for i in range(len(docs))}

    rows = []
    for key, text, lang in docs:
        words, text = re.findall(r"[^\x20\x09-\x0D]+", text or ""), text or ""
        fails = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 bool(re.search("[#$%&*|]", text)), any((other or "") == text for _, other, _ in docs[:key]))
        rows.append((lang or "", fails, *marked[key]))
    expected, removed = {}, Counter()
    for order in permutations(range(5)):
        left = rows
        for step, own in enumerate(order, 1):
            gone = [row for row in left if row[1][own]]
            for part in ("en", "de", ""):
                here = [row for row in gone if row[0] == part]
                failing = [row for row in rows if row[0] == part and row[1][own]]
                expected[part, "".join("ABCDE"[at] for at in order), step] = (
                    sum(row[0] == part for row in left) - len(here), len(here), len(failing) - len(here), sum(sum(row[1]) == 1 for row in failing),
                    sum(row[2] for row in here), sum(row[3] for row in here),
                )
                removed[part, own] += len(here)
            left = [row for row in left if not row[1][own]]

    documents = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    marks = spark.createDataFrame(labels, "doc_id long, good boolean, toxic boolean")
    counts = count_failures(documents, text_failures(F.coalesce("text", F.lit(""))), "doc_id", "text", F.coalesce("lang", F.lit("")), marks, ["good", "toxic"])
    found = audit_orders(counts, "ABCDE", ["good", "toxic"]).collect()
    assert {tuple(row[:3]): tuple(row[3:9]) for row in found} == expected and len(found) == len(expected)
    assert all(row.shapley == removed[row.part, "ABCDE".index(row.filter_order[row.step - 1])] for row in found)


def test_sums_do_not_carry_into_the_next_field(spark):
    counts = spark.createDataFrame([("", mask, 255 << 40) for mask in range(4)] * 2, "part string, mask int, n long")
    found = {(row.filter_order, row.step): row for row in audit_orders(counts, "AB").collect()}
    each = 2 * (255 << 40)
    assert tuple(found["AB", 1][3:]) == (2 * each, 2 * each, 0, each, 3 * each)
    assert tuple(found["AB", 2][3:]) == (each, each, each, each, 3 * each)
    assert audit_orders(counts.where("false"), "AB").count() == 0


def test_spelling_variants_match_all_pairs(spark):
    pick = random.Random(8)
    stems = ["".join(pick.choices("abenrstéÀ", k=pick.randint(7, 9))) for _ in range(25)] + ["a" * 40, "a" * 41, "k" * 20_000]
    occurrences = []
    for stem in stems:
        occurrences += [stem] * pick.choice([3, 25, 300])
        for _ in range(12):
            at = pick.randrange(len(stem))
            slip = pick.choice([stem[:at] + stem[at + 1 :], stem[:at] + pick.choice("abñ") + stem[at:], stem[:at] + "e" + stem[at + 1 :]])
            occurrences += [slip] * pick.randint(1, 3)
    numbers = {word: n for word, n in Counter(occurrences).items() if len(word) >= 7 and n >= 2}

    def near(one, other):
        long, short = sorted((one, other), key=len, reverse=True)
        if len(long) == len(short):
            return sum(a != b for a, b in zip(long, short)) == 1
        return len(long) == len(short) + 1 and any(long[:at] + long[at + 1 :] == short for at in range(len(long)) if long[:at] == short[:at])

    around = {word: [other for other in numbers if near(word, other)] for word in numbers}
    forms = {word: min(own, key=lambda other: (-numbers[other], other)) for word, own in around.items() if own}
    forms = {word: form for word, form in forms.items() if numbers[form] >= 10 * numbers[word]}

    def root(word):
        return root(forms[word]) if word in forms else word

    rows = spark.createDataFrame([(word,) for word in [*occurrences, None, "", "short", "short"]], "word string")
    found = spelling_variants(rows).collect()
    assert {row.word: (row.form, row.root, row.n, row.n_near, row.form_n) for row in found} == {
        word: (forms.get(word), root(word), n, len(around[word]), numbers.get(forms.get(word))) for word, n in numbers.items()
    }
    assert len(found) == len(numbers) and len(forms) > 20
    assert spelling_variants(rows.where("false")).count() == 0


def test_letter_runs_are_maximal(spark):
    rows = spark.createDataFrame([("Über-Straße x1y×zœé",), (None,)], "text string")
    # The multiplication sign lies between the Latin-1 letters and counts as one of them.
    assert [row[0] for row in rows.select(letter_runs(F.col("text"))).collect()] == [["Über", "Straße", "x", "y×z", "é"], []]
