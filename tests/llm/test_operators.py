"""Text operators against brute force, exact round trips and held-out labels, on small made-up rows.

All texts, conversations and personal data here are invented for the tests.
"""

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from seismolake.llm import byte_bpe, conversations, decontamination, language, near_duplicates, personal_data, quality, repeated_passages, toxicity

DOCUMENTS = "doc_id long, text string, n_words string"  # a column whose name clashes with measures
WORDS = "the river carries stones past old mills while herons wait for fish under low branches near town".split()


def sentence(seed, size=40):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randint(0, 99)) for _ in range(size)) + "."


ODD = [None, "", " \n\t", "a", "x" * 20_000, "é🙂 <|endoftext|>\r\n\x00", "word " * 5_000, "a |\n\n#b\na |\n \na |\nb"]


@pytest.fixture(scope="module")
def documents(spark):
    texts = [*ODD, *(sentence(i) for i in range(20)), sentence(3), sentence(4).replace("river", "RIVER") + " more"]
    return spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], DOCUMENTS).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def texts_of(df):
    return {row.doc_id: row.text or "" for row in df.collect()}


def test_tokens_match_the_library_and_decode_exactly(documents, nothing):
    library, texts = Tokenizer.from_file(byte_bpe.tokenizer_path()), texts_of(documents)
    counts = {row.doc_id: row for row in byte_bpe.token_counts(documents).collect()}
    for row in byte_bpe.encode_decode(documents).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert bytes(row.ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert bytes(row.decoded).decode() == texts[row.doc_id]
        assert (counts[row.doc_id].n_tokens, counts[row.doc_id].over_limit) == (len(ids), len(ids) > 1024)
    assert byte_bpe.token_counts(nothing).count() == byte_bpe.encode_decode(nothing).count() == 0


def test_quality_measures(documents, nothing):
    texts = texts_of(documents)
    for row in quality.quality_report(documents).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id])
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
        lines = [line for line in texts[row.doc_id].split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", texts[row.doc_id])), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert quality.quality_report(nothing).count() == quality.clean_documents(nothing).count() == 0


def test_cleaning_drops_lines_then_documents(spark):
    menu = "home | news | about | help"
    rows = [(1, f"{sentence(1)}\n{menu}\n{sentence(2)}", ""), (2, "\n".join([menu] * 2 + [f"{menu} | {i}" for i in range(9)]), "")]
    kept = quality.clean_documents(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert [(row.doc_id, row.text) for row in kept] == [(1, f"{sentence(1)}\n{sentence(2)}")]


def test_headings_lists_and_one_loud_word_stay_but_menus_go(spark):
    text = f"The old mill\n{sentence(1)}\n- flour\n- bread\n2. fish\nHome\nAbout us\nNews\n{sentence(2)}\nWe loved the quiet garden and the mill!!!\nBuy! now! cheap!"
    kept = quality.clean_documents(spark.createDataFrame([(1, text, "")], DOCUMENTS)).first().text
    assert kept == f"The old mill\n{sentence(1)}\n- flour\n- bread\n2. fish\n{sentence(2)}\nWe loved the quiet garden and the mill!!!"


def test_a_long_line_may_mention_boilerplate(spark):
    article = f"{sentence(1)} The privacy policy of the mill is old. {sentence(2)}"
    rows = [(1, article, ""), (2, f"{article}\nRead our privacy policy and terms of use.", "")]
    kept = quality.clean_documents(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {(row.doc_id, row.text) for row in kept} == {(1, article), (2, article)}


def test_near_duplicate_groups_match_all_pairs(documents, nothing, spark):
    texts = {key: text.lower().split() for key, text in texts_of(documents).items()}
    sets = {key: {tuple(w[i : i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set()) for key, w in texts.items()}
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {key: low if own == high else own for key, own in group.items()}
    found = near_duplicates.near_duplicate_groups(documents, words=2).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in found} == {
        key: (len(sets[key]), group[key], group[key] == key) for key in sets
    }
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    near = sentence(70, 200)
    rows = [(5, sentence(71)), (5, sentence(71)), (None, sentence(72)), (None, sentence(72)), (9, near), (None, near + " more"), (3, near), (5, sentence(73))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(5, sentence(71)), (None, sentence(72)), (3, near), (5, sentence(73))], key=str)


def test_large_cells_are_compared_in_bounded_chunks(spark):
    size = 3 * near_duplicates.CHUNK
    placed = spark.range(size).selectExpr("0L AS cell", "id AS node", "id AS label", "IF(id % 2 = 0, 80L, 100L) AS n_shingles")
    chunks = near_duplicates.cell_chunks(placed, 80).cache()
    assert chunks.groupBy("cell", "pair", "probe").count().agg(F.max("count")).first()[0] < 1.3 * near_duplicates.CHUNK
    probes = chunks.where("probe").select("pair", F.col("node").alias("a"))
    met = probes.join(chunks.where("not probe").select("pair", F.col("node").alias("b")), "pair")
    assert met.count() == met.distinct().count() == (size - 1) * size


def test_edited_benchmark_items_are_found_and_others_are_not(spark, nothing):
    items = spark.createDataFrame([(7, sentence(50, 25)), (8, sentence(51, 25)), (9, None), (10, "short")], "item_id long, text string")
    edited = sentence(50, 25).replace(" ", "\n", 3).upper().replace("9", "8", 2)
    rows = [(1, f"{sentence(1)} {edited} {sentence(2)}", ""), (2, sentence(3), ""), (3, None, ""), (4, sentence(51, 25), "")]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    assert {(row.doc_id, row.item_id) for row in decontamination.find_leaks(docs, items).collect()} == {(1, 7), (4, 8)}
    assert {row.doc_id for row in decontamination.drop_leaks(docs, items).collect()} == {2, 3}
    assert decontamination.find_leaks(nothing, items).count() == 0


def fewest_edits(item, text):
    """The edits between an item and the passage of a text that is most like it."""
    row = [0] * (len(text) + 1)
    for i, own in enumerate(item, 1):
        last, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(last[j - 1] + (own != other), last[j] + 1, row[j - 1] + 1))
    return min(row)


def test_benchmark_items_match_a_plain_search_with_edits(spark):
    pick, frame = random.Random(9), "    return self.value_of(the_name)  # see"
    items = [(at, f"{frame} {sentence(100 + at, 9)}") for at in range(decontamination.COMMON + 9)] + [(500, frame), (501, frame * 3)]
    texts = []
    for at in range(60):
        passage = list(items[pick.randrange(20)][1] if at % 6 else frame * 3)
        for _ in range(pick.randrange(14)):
            passage[pick.randrange(len(passage))] = pick.choice(["", "y", "zz"])
        texts.append(f"{sentence(at, 5)} {''.join(passage)} {frame}")
    index = decontamination.ItemIndex(items)
    fold = lambda text: re.sub(r"\s+", " ", text.strip().lower())
    allowed = {keys[0]: int(index.edits[at]) if at < index.n_edited else 0 for at, keys in enumerate(index.keys)}
    expected = {(at, key, edits) for at, text in enumerate(texts) for key, item in [*items[:20], *items[-2:]]
                if (edits := fewest_edits(fold(item), fold(text))) <= allowed[key]}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id int, text string"))
    assert {tuple(row) for row in found.collect() if row.item_id < 20 or row.item_id >= 500} == expected
    assert allowed[500] == 0 and allowed[501] == 7 and 3 < allowed[0] and {edits for _, _, edits in expected} > {0, 1}


def test_items_of_a_template_may_be_edited_like_others(spark):
    """The template and its names are made up for the test."""
    names = [f"{first}{last}" for first in ("ka", "lo", "mi", "nu", "pe", "ra", "so", "tu", "vi", "wo") for last in ("bar", "den", "fil", "gor", "hun", "jek", "lam", "mot")]
    frame = "which river runs past the old mill of {} before it meets the sea, and how many stones does it carry there"
    items = [(at, frame.format(name)) for at, name in enumerate(names)] + [(99, sentence(60, 20))]
    assert len(names) > decontamination.COMMON
    edited = [items[3][1].replace("old", "odl"), items[40][1].replace("river", "rivver").replace("mill", "mil"), items[99 - 19][1].replace("9", "8", 1)]
    texts = [*(f"{sentence(at, 30)} {text} {sentence(at + 9, 200)}" for at, text in enumerate(edited)), frame[:40], sentence(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {(row.doc_id, row.item_id): row.edits for row in decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id int, text string")).collect()}
    limit = (len(items[0][1]) - decontamination.Q + 1 - decontamination.LEAST_SHARED) // decontamination.Q
    near = {(at, key): edits for at in (0, 1) for key, item in items[:-1] if (edits := fewest_edits(item, edited[at])) <= limit}
    assert {pair: edits for pair, edits in found.items() if pair[1] != 99} == near
    assert {(0, 3), (1, 40)} <= near.keys() and (2, 99) in found


def test_code_with_lines_that_all_items_share_needs_little_memory():
    """The code is made up for the test."""
    pick = random.Random(2)
    lines = lambda seed: "".join(f"\n            self.items[{pick.getrandbits(20)}] = None" for _ in range(8))
    index = decontamination.ItemIndex([(at, lines(at)) for at in range(3_000)])
    source = (lines(0) * 600 + index.texts[7].tobytes().decode()).encode()
    tracemalloc.start()
    text, item, edits = index.leaks(np.frombuffer(source, np.uint8), np.array([0, len(source)]))
    assert tracemalloc.get_traced_memory()[1] < 400 << 20
    tracemalloc.stop()
    assert (0, 7, 0) in set(zip(text.tolist(), item.tolist(), edits.tolist(), strict=True))


def test_short_benchmark_items_are_found_as_whole_words(spark):
    items = spark.createDataFrame([(1, "What is 7 x 8?"), (2, "Name a heron"), (3, "name a heron"), (4, " ")], "item_id long, text string")
    texts = ["Quiz: what is\n7 x 8? Say it.", "name a herons", "(Name a heron)", "rename a heron", "what is 7 x 9?", "name a", " heron"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert sorted(map(tuple, decontamination.find_leaks(docs, items).collect())) == [(0, 1, 0), (2, 2, 0), (2, 3, 0)]


def test_personal_data_by_form_and_by_context(spark, nothing):
    known = [(i, f"filler words here contact: user{i}@mail.example.com and text", "") for i in range(40)]
    rows = [*known, (100, "more words here contact: admin7@localhost.example and 4111 1111 1111 1111 or 4111 1111 1111 1112", ""), (101, None, ""), (102, "call +1 (212) 555-0100 from 10.0.0.255 not 10.0.0.256", "")]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    found = {row.doc_id: row for row in personal_data.personal_data_report(docs).collect()}
    assert (found[100].n_email, found[100].n_card, found[102].n_phone, found[102].n_ip) == (1, 1, 1, 1)
    assert found[101].spans == ""
    masked = texts_of(personal_data.mask_personal_data(docs))
    assert masked[102] == "call <PHONE> from <IP> not 10.0.0.256"
    assert personal_data.personal_data_report(nothing).count() == 0


def test_context_finds_identifiers_but_not_numbers_that_mostly_fail(spark):
    """The handles and numbers are made up for the test."""
    known = [f"write to contact: user@host{chr(97 + i)}.example today" for i in range(20)]
    good, bad = [], []
    for number in range(4_000_000_000_000_000, 4_000_000_000_000_400):
        digits = [int(d) * (1 + at % 2) for at, d in enumerate(reversed(str(number)))]
        (good if sum(d - 9 * (d > 9) for d in digits) % 10 == 0 else bad).append(f"we counted the {number} again")
    texts = [*known, "write to contact: user@intranet.ä today", *good[:18], *bad[:16]]
    found = personal_data.personal_data_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {row.doc_id: row.spans for row in found.collect()}
    assert spans[20] == "email:18:33"
    assert all(spans[at] for at in range(21, 39)) and not any(spans[at] for at in range(39, 55))


def test_context_finds_identifiers_of_a_new_shape(spark):
    """The addresses and staff numbers are made up for the test."""
    pick = random.Random(6)
    seeds = [f"{sentence(at, 4)} you can reach me at user{at}@mail.example.com any day" for at in range(60)]
    staff = [f"{sentence(at, 4)} you can reach me at EMP/{pick.randrange(10**5)}-x {sentence(at, 3)}" for at in range(10)]
    plain = [f"{sentence(at, 4)} we sold {pick.randrange(10**5)} jars at {pick.randrange(10**5)} each" for at in range(60)]
    docs = spark.createDataFrame(list(enumerate(seeds + staff + plain)), "doc_id long, text string")
    spans = {row.doc_id: row.spans for row in personal_data.personal_data_report(docs).collect()}
    right = 0
    for at, text in enumerate(staff, len(seeds)):
        start = text.index("EMP/")
        right += spans[at] == f"email:{start}:{text.index('-x') + 2}"
    wrong = sum(bool(spans[at]) for at in range(len(seeds) + len(staff), len(spans)))
    assert right == len(staff) and not wrong  # all found, at a precision of 1


def test_texts_full_of_matches_take_time_in_proportion(spark):
    """The addresses are made up for the test."""
    many = 20_000
    text = " é ".join(f"u{at}@mail.example.com {at}" for at in range(many))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    report = personal_data.personal_data_report(docs).first()
    found = [f"email:{match.start()}:{match.end()}" for match in re.finditer(r"\S+@\S+", text)]
    assert report.n_email == many and report.base_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
    assert personal_data.mask_personal_data(docs).first().text == re.sub(r"\S+@\S+", "<EMAIL>", text)


def test_rows_without_an_id_or_with_a_shared_one_are_masked_by_their_own_text(spark):
    """The addresses are made up for the test."""
    rows = [(None, "ask ann@example.com now"), (7, "the first text names bob@example.com"), (7, "cy@example.org wrote another text")]
    masked = personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row.text for row in masked.collect()} == {"ask <EMAIL> now", "the first text names <EMAIL>", "<EMAIL> wrote another text"}


def test_fixed_forms_match_a_plain_search(spark):
    forms = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def holds(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        if kind == "card":
            total = sum(sum(divmod(int(digit) * (1 + at % 2), 10)) for at, digit in enumerate(reversed(digits)))
            return 13 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    texts = [
        "a@b.com.@c.de", "a@b@c.com", "🙂 a@b.co 🙂 x_y@z.io_q@w.com", "1.2.3.4.5.6.7.8", "0.0.0.256 00001.2.3.4", "12.34.56.78@x.com",
        "4111 1111 1111 1111 5", "5 - 4111-1111-1111-1111", "4111  1111 1111 1111", "+1 (212) 555-0100+44 20 7946 0958", "+1+12345678901",
    ]
    found = personal_data.personal_data_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        spans = [(kind, match) for kind, form in forms.items() for match in re.finditer(form, texts[row.doc_id]) if holds(kind, match.group())]
        listed = ",".join(f"{kind}:{match.start()}:{match.end()}" for kind, match in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), texts[row.doc_id]
    assert len(found) == len(texts)


def test_only_the_fullest_conversations_are_rendered(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye <|im_end|>")]
    rows = [(conv, at, *turn) for conv, size in ((1, 1), (2, 3), (3, 2), (4, 3)) for at, turn in enumerate(talk[:size])]
    rows += [rows[1], (5, None, None, None), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {row.conv_id: (row.n_turns, row.text) for row in conversations.render_conversations(turns).collect()}
    assert found.keys() == {2, 5} and found[2][0] == 3
    assert found[2][1].endswith("<|im_start|>user\nbye < |im_end|><|im_end|>\n")
    assert conversations.render_conversations(turns.where("false")).count() == 0


def test_repeated_passages_match_a_window_by_window_search(documents, nothing):
    seen, expected = set(), {}
    for key, text in sorted(texts_of(documents).items()):
        raw, gone = text.encode(), set()
        for at in range(len(raw) - 99):
            window = raw[at : at + 100]
            if window in seen:
                gone.update(range(at, at + 100))
            seen.add(window)
        expected[key] = bytes(byte for at, byte in enumerate(raw) if at not in gone)
    found = {row.doc_id: bytes(row.kept) for row in repeated_passages.remove_repeats(documents).collect()}
    assert found == expected
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_a_passage_in_very_many_texts_spreads_over_buckets(spark):
    pick, passage = random.Random(5), sentence(60, 20)[:130]
    texts = [f"{pick.getrandbits(300):x} {passage} {pick.getrandbits(300):x}" for _ in range(repeated_passages.WINDOW_PASSAGES + 500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string").repartition(4)
    held = [row.n for row in repeated_passages.passage_runs(docs, 16).groupBy("bucket").agg(F.sum(F.octet_length("keys")).alias("n")).collect()]
    assert max(held) < sum(held) / 8
    found = {row.key: bytes(row.kept).decode() for row in repeated_passages.remove_repeats(docs, "key").collect()}
    seen = set()
    for key, text in enumerate(texts):
        windows = [text[at : at + 100] for at in range(len(text) - 99)]
        gone = {at + i for at, window in enumerate(windows) if window in seen for i in range(100)}
        seen.update(windows)
        assert found[key] == "".join(c for at, c in enumerate(text) if at not in gone)


def test_language_and_toxicity_on_held_out_texts(spark, documents):
    languages = {"en": "the thing that was with other words", "de": "der und nicht ein schlicht auch wort"}
    pick, rows = random.Random(1), []
    for key in range(240):
        name = ("en", "de")[key % 2]
        insult = ["blockhead"] * 3 if key % 5 == 0 else []
        rows.append((key, " ".join(pick.choices(languages[name].split(), k=30) + insult), name, int(key % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    held = F.col("doc_id") >= 160
    guesses = language.identify_language(docs, docs.where(~held)).join(docs, "doc_id").where(held)
    assert guesses.where("lang = lang_pred").count() == 80
    scores = toxicity.score_toxicity(docs, docs.where(~held)).join(docs, "doc_id").where(held)
    assert scores.where("toxic = predicted").count() == 80
    odd = {row.doc_id: row.lang_pred for row in language.identify_language(documents, docs).collect()}
    assert odd[0] == odd[1] == odd[2] == "und"
    assert toxicity.score_toxicity(documents, docs.where("false")).where("score = 0").count() == documents.count()


def test_label_model_recovers_rates_and_a_planted_correlation():
    """Votes are drawn at random with known rates; the last voter mostly repeats the first."""
    pick = np.random.default_rng(5)
    truth = pick.random(20_000) < 0.15
    rates = np.array([pick.uniform(0.3, 0.7, 12), pick.uniform(0.01, 0.06, 12)])
    votes = (pick.random((len(truth), 12)) < np.where(truth[:, None], *rates)).astype(float)
    echo = np.where(pick.random(len(truth)) < 0.98, votes[:, 0], 1 - votes[:, 0])
    chance, found, correlation = toxicity.label_model(np.column_stack([votes, echo]), 0.15)
    assert np.abs(found[:, :12] - rates).max() < 0.05
    assert correlation[0, 12] > 0.7 and np.abs(correlation[:12, :12] - np.eye(12)).max() < 0.1
    assert ((chance > 0.5) == truth).mean() > 0.95


def test_word_probabilities_sum_over_all_segmentations():
    model = language.PieceModel(byte_bpe.tokenizer_path())
    words = [b"international", b"a", "straße".encode(), b"responsibilities", b"xqzj"]
    pick, data = np.random.default_rng(3), np.frombuffer(b" ".join(words), np.uint8)
    weights = np.append(pick.random((model.size, 2)), np.zeros((1, 2)), axis=0)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = ends - [len(word) for word in words]
    pieces = {piece.strip().lower() for piece in byte_bpe.load(byte_bpe.tokenizer_path()).strings} | {bytes([b]) for b in range(256)}
    number = {piece: at for at, piece in enumerate(sorted(piece for piece in pieces if 0 < len(piece) <= language.WORD_BYTES))}

    def listed(word):
        """The products of all ways to cut a word into pieces."""
        if not word:
            return [np.ones(2)]
        return [weights[number[word[:at]]] * rest for at in range(1, len(word) + 1) if word[:at] in number for rest in listed(word[at:])]

    found = np.exp(model.word_logs(weights, data, starts, ends))
    assert b"international" in number
    for word, sums in zip(words, found, strict=True):
        np.testing.assert_allclose(sums, np.sum(listed(word), axis=0))


def test_rare_languages_are_learned_too(spark):
    pick = random.Random(4)
    common, rare = "the and with of thing".split(), "der und nicht ein schlicht".split()
    rows = [(" ".join(pick.choices(common, k=400)), "en") for _ in range(800)] + [(" ".join(rare), "de")]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    texts = spark.createDataFrame([(1, "nicht schlicht und"), (2, "thing of the")], "doc_id long, text string")
    found = {row.doc_id: row.lang_pred for row in language.identify_language(texts, labelled).collect()}
    assert found == {1: "de", 2: "en"}
