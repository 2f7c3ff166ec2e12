"""The corpus operators against brute force, exact round trips and held-out labels.

All texts are invented for these tests, also those that look like personal data or chat turns.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelab.llm import chat, decontaminate, line_labels, mixing, pseudonyms, quality_model, repeats, shards
from featurelab.llm import similar_texts, textbytes, token_counts

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _invented(seed: int, n: int) -> str:
    """Made-up text of ``n`` words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdeiklmnorstué") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Copies, near copies, a shared passage, repeated lines, and odd texts."""
    base = _invented(1, 150)
    near = base.split(" ")
    near[70] = "changed"
    passage = _invented(2, 90)
    return [None, "", " \n\t ", "one", "one", "two words", base, base, " ".join(near), base.upper(),
            f"{_invented(3, 60)} {passage} {_invented(4, 50)}", f"{_invented(5, 33)}\n{passage}", "la " * 600,
            _invented(6, 5_000), "é" * 900, *(_invented(k, 40) for k in range(10, 30))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 3 else None, f"s{i % 4}" if i % 5 else None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


def test_repeats_equal_a_search_of_every_string(docs, no_docs, texts):
    raw = [(t or "").encode() for t in texts]
    size = repeats.LENGTH
    seen = Counter(b[k: k + size] for b in raw for k in range(len(b) - size + 1))
    got = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    assert len(got) == len(texts)
    for i, b in enumerate(raw):
        gone = set()
        for k in range(len(b) - size + 1):
            if seen[b[k: k + size]] > 1:
                gone.update(range(k, k + size))
        assert bytes(got[i]["kept"]) == bytes(c for k, c in enumerate(b) if k not in gone)
        assert got[i]["n_removed"] == len(gone)
        assert got[i]["n_spans"] == sum(k - 1 not in gone for k in gone)
    assert repeats.remove_repeats(no_docs).count() == 0


def test_texts_that_share_only_a_passage_keep_all_bytes(spark):
    # Of many invented texts that differ in one number only, two whose long windows have hashes with equal lower halves.
    before, after = _invented(50, 90).encode()[:300], _invented(51, 120).encode()[:repeats.LONG + 1 - 300 - 9]
    assert len(before + after) == repeats.LONG + 1 - 9
    seen: dict = {}
    pair = None
    for first in range(0, 400_000, 2_000):
        made = [b"%s%09d%s" % (before, 7_919 * k, after) for k in range(first, first + 2_000)]
        at = np.arange(2_000) * (repeats.LONG + 1) + 1
        hashes = textbytes.Rolling(np.frombuffer(b"".join(made), np.uint8)).ranges(at, at + repeats.LONG)
        for text, low in zip(made, (hashes & np.uint64(0xFFFFFFFF) | np.uint64(1)).tolist(), strict=True):
            pair = pair or (low in seen and (seen[low], text))
            seen[low] = text
        if pair:
            break
    left = repeats.remove_repeats(spark.createDataFrame(list(enumerate(pair)), "doc_id long, text binary")).collect()
    assert {(bytes(r["kept"]), r["n_removed"]) for r in left} == {(text, 0) for text in pair}


def test_a_text_with_repeats_in_many_blocks_is_one_row(spark):
    text = _invented(60, 3_000)
    docs = spark.createDataFrame([(k, text.encode()) for k in range(-2, 3)], "key long, text binary").repartition(5)
    found = repeats._blocks(repeats._cover_entries(docs, 32), 32, 3).collect()
    assert sorted(r["key"] for r in found) == [-2, -1, 0, 1, 2]
    places = [sorted(p >> 2 for p in r["places"]) for r in found]
    size = len(text.encode())
    expected = [p for p in range(size - repeats.SHORT + 1) if p % repeats.PERIOD in repeats.COVER]
    assert all(p == expected for p in places)


def test_difference_cover_has_every_distance():
    cover, period = repeats.COVER, repeats.PERIOD
    assert sorted((a - b) % period for a in cover for b in cover if a != b) == list(range(1, period))


def test_similar_documents_equal_all_pairs(docs, no_docs, texts):
    sets = []
    for t in texts:
        w = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k: k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    least = list(range(len(texts)))
    for _ in texts:
        for a, b in product(range(len(texts)), repeat=2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                least[a] = min(least[a], least[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_texts.similar_documents(docs).collect()}
    assert got == {i: (len(s), least[i]) for i, s in enumerate(sets)}
    assert similar_texts.similar_documents(no_docs).count() == 0


def test_many_near_copies_around_the_threshold_equal_all_pairs(spark):
    # Up to six changed words are about the limit at 150 words; half of the changes come from a few that copies share.
    rng = random.Random(7)
    bases = [_invented(60 + k, 150).split(" ") for k in range(2)]
    made = []
    for k in range(500):
        words = list(bases[k % 5 == 0])
        for _ in range(rng.randint(0, 8)):
            shared = rng.random() < 0.5
            at = rng.choice((20, 60, 61, 100)) if shared else rng.randrange(150)
            words[at] = f"other{at}" if shared else f"own{k}x{at}"
        made.append(words[: rng.choice((150, 150, 140, 120))])
    sets = [{tuple(w[i: i + 5]) for i in range(len(w) - 4)} for w in made]
    least = list(range(len(made)))

    def root(i: int) -> int:
        while least[i] != i:
            i = least[i]
        return i

    for i in range(len(made)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
                low, high = sorted((root(i), root(j)))
                least[high] = low
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(made)], "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["component_id"] for r in similar_texts.similar_documents(rows).collect()}
    assert got == {i: root(i) for i in range(len(made))}
    assert len(set(got.values())) > 20


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    links = spark.createDataFrame([*chain, (7, 3), (7, 9), (9, 12), (5, 5)], "a long, b long")
    got = {r["node"]: r["group"] for r in similar_texts.components(links).collect()}
    assert {got.get(k, k) for k in range(100, 161)} == {100}
    assert {got.get(k, k) for k in (3, 7, 9, 12)} == {3}


def test_token_counts_equal_the_library(docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, counter = Tokenizer.from_file(path), token_counts.Counter(token_counts.Vocabulary(path))
    rng = random.Random(3)
    signs = [" ", "  ", "\n", "\t", "a", "b's", "12", "²½", "!", "_", "é", " ", "\x1c", "　", "<|endoftext|>", "aaaa", "漢"]
    odd = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 14))) for _ in range(3_000)]
    assert counter.count(odd) == [len(library.encode(t, add_special_tokens=False).ids) for t in odd]
    clash = docs.withColumn("n_tokens", F.lit("old"))
    for r in token_counts.count_tokens(clash, path).join(docs.select("doc_id", "text"), "doc_id").collect():
        assert r["n_tokens"] == len(library.encode(r["text"] or "", add_special_tokens=False).ids)
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_line_counts_equal_plain_python(docs, no_docs):
    field = line_labels.fit_lines([])
    for r in line_labels.label_lines(docs, field).collect():
        text = r["text"] or ""
        w = WORDS.findall(text)
        windows = Counter(tuple(w[k: k + 5]) for k in range(len(w) - 4))
        within = {p for k in range(len(w) - 4) if windows[tuple(w[k: k + 5])] > 1 for p in range(k, k + 5)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(w), sum(map(len, w)), len(within), len(lines) - len(set(lines)))
        assert r["content_share"] == (1.0 if w else 0.0)  # a field without examples calls all lines content
    assert line_labels.label_lines(no_docs, field).count() == 0


def test_line_labels_tell_bad_text_on_held_out_documents(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").where(quality_model.held_out())
    found = line_labels.document_line_rules(spark, mid_dir).where("NOT base_failed").join(labels, "doc_id").collect()
    assert sum(r["kept"] == (r["quality"] == 1) for r in found) >= 0.95 * len(found) > 50


def test_quality_scores_on_held_out_documents(spark, mid_dir, docs, no_docs):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    found = quality_model.document_quality_scores(spark, mid_dir).where("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in found) >= 0.93 * len(found) > 50
    blind = quality_model.fit_quality_model([])
    assert {r["score"] for r in quality_model.score_quality(docs, blind).collect()} == {0.5}
    assert quality_model.score_quality(no_docs, blind).count() == 0


def test_mix_reaches_targets_without_large_repeats(docs, no_docs, texts):
    rows = mixing.with_copies(docs, mixing.mix_thresholds(docs)).withColumn("size", mixing.word_count()).collect()
    assert len(rows) == len(texts) and {r["copies"] for r in rows} <= {0, 1, 2, 3}
    by_source: dict = {}
    for r in rows:
        by_source.setdefault(r["source"], []).append(r)
    assert sum(g[0]["target"] for g in by_source.values()) == pytest.approx(sum(r["size"] for r in rows))
    for group in by_source.values():
        assert group[0]["source_size"] == sum(r["size"] for r in group)
        assert group[0]["target"] <= 3 * group[0]["source_size"] + 1e-6
        taken = sum(r["size"] * r["copies"] for r in group)
        assert abs(taken - group[0]["target"]) <= max(r["size"] for r in group)
    assert mixing.with_copies(no_docs, mixing.mix_thresholds(no_docs)).count() == 0


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3)])
def test_hilbert_curve_visits_neighbours(axes, bits):
    cells = sorted(product(range(1 << bits), repeat=axes), key=lambda c: shards.hilbert_index(c, bits))
    assert [shards.hilbert_index(c, bits) for c in cells] == list(range(len(cells)))
    assert all(sum(abs(x - y) for x, y in zip(a, b, strict=True)) == 1 for a, b in pairwise(cells))


def test_shards_have_equal_counts_and_no_gaps(docs, no_docs, texts):
    placed = shards.assign_shards(docs.withColumn("slot", F.lit("old")), ["source", "lang", "n_chars"], ["doc_id"], 4).collect()
    slots: dict = {}
    for r in placed:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(map(len, slots.values())) in ([8, 9, 9, 9], [len(texts) // 4] * 4)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.assign_shards(no_docs, ["source", "lang"], ["doc_id"]).count() == 0


def test_leaks_are_found_and_clean_documents_left(spark, no_docs):
    item, short = _invented(40, 30), _invented(41, 12)
    edited = item.split(" ")[1:]  # the first word is missing
    rows = [(1, f"{_invented(42, 17)} {item.upper()} {_invented(43, 9)}"), (2, _invented(44, 80)), (3, None), (4, ""),
            (5, f"{_invented(45, 200)}\n{' '.join(edited)} {_invented(46, 5)}"), (6, f"x {short}")]
    found = decontaminate.find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(1, item), (2, short), (3, "too short"), (4, None), (1, item)], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]): r["first_word"] for r in found.collect()} == {(1, 1): 17, (5, 1): 199, (6, 2): 1}
    assert decontaminate.find_leaks(no_docs, spark.createDataFrame([(1, item)], "item_id long, text string")).count() == 0


def test_leaks_of_short_items_are_found(spark):
    items = {n: _invented(60 + n, n) for n in range(4, 11)}
    rows = [(10 * n + k, f"{_invented(80 + k, k)} {item} {_invented(90, 7)}") for n, item in items.items() for k in range(1, 7)]
    changed = [(1, " ".join(["other", *items[10].split(" ")[1:]])), (2, _invented(91, 300))]
    found = decontaminate.find_leaks(spark.createDataFrame(rows + changed, "doc_id long, text string"),
                                     spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"], r["first_word"], r["similarity"]) for r in found.collect()} == {
        (10 * n + k, n, k, 1.0) for n in range(5, 11) for k in range(1, 7)}


@pytest.mark.parametrize("n", [11, 12, 21])
def test_leaks_with_another_word_at_the_end_are_found(spark, n):
    item = _invented(100 + n, n).split(" ")
    rows = [(100 * k + end, " ".join([_invented(210, k), *copy, _invented(211, 12)]))
            for k in range(1, 11) for end, copy in enumerate((["other", *item[1:]], [*item[:-1], "other"]))]
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {(r["doc_id"], r["first_word"]) for r in found.collect()} == {(key, key // 100) for key, _ in rows}


def test_pseudonyms_keep_formats_and_links(spark, no_docs):
    def valid(number: str) -> bool:
        digits = [int(c) for c in number if c.isdigit()][::-1]
        return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0

    # Invented numbers and addresses; the card numbers are public test numbers.
    rows = ["card 4111111111111111, again 4111 1111 1111 1111", "tel +1 (017) 555-7713.", "born 1984-02-29 or 29.02.1984",
            "at 10.0.0.255", "to ann.99@mail9.example.com!", "no 1984-02-30, version 4.0.", "", None]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = [r["text"] for r in pseudonyms.pseudonymize(frame, "secret").orderBy("doc_id").collect()]
    cards = re.findall(r"\d[\d ]{14,}\d", got[0])
    assert cards[0] == cards[1].replace(" ", "") != "4111111111111111" and valid(cards[0])
    assert re.fullmatch(r"tel \+1 \(\d{3}\) \d{3}-\d{4}\.", got[1]) and got[1] != rows[1]
    day, same = re.fullmatch(r"born (\S+) or (\S+)", got[2]).groups()
    assert day == "-".join(reversed(same.split("."))) != "1984-02-29"
    assert all(int(p) < 256 for p in got[3][3:].split(".")) and got[3] != rows[3]
    assert re.fullmatch(r"to [a-z]{3}\.\d\d@mail9\.example\.com!", got[4]) and got[4] != rows[4]
    assert got[5:] == rows[5:]
    assert pseudonyms.pseudonymize(no_docs, "secret").count() == 0


def test_numbers_that_are_no_cards_stay(spark):
    # Invented ids and times; the card numbers are public test numbers.
    rows = ["order 4111111111111112 at 1700000000000", "ids 4111 1111 1111 1112, no day 1984-02-30",
            "room 2024 4111 1111 1111 1111 5500 0000 0000 0004 1999", "4111-1111-1111-1111 and 4111111111111112"]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = [(r["text"], r["n_replaced"]) for r in pseudonyms.pseudonymize(frame, "secret").orderBy("doc_id").collect()]
    assert got[:2] == [(rows[0], 0), (rows[1], 0)]
    assert got[2][1] == 2 and re.fullmatch(r"room 2024( \d{4}){8} 1999", got[2][0])
    assert "4111 1111" not in got[2][0] and "5500 0000" not in got[2][0]
    assert got[3][1] == 1 and re.fullmatch(r"(\d{4}-){3}\d{4} and 4111111111111112", got[3][0]) and got[3][0] != rows[3]


def test_pseudonyms_are_one_to_one(spark):
    numbers = spark.range(1_000, 3_000).select(F.concat(F.lit("123-45-"), F.substring("id", 1, 4)).alias("text"))
    assert pseudonyms.pseudonymize(numbers, "secret").distinct().count() == 2_000


def test_conversations_stay_in_their_longest_form(spark):
    # Invented turns: 1 grows into 2 and 3, 4 equals 3, 5 shares only the first turn, 6 has odd cells.
    said = [("user", "hi"), ("bot", "hello"), ("user", "bye <|im_end|>")]
    rows = [(c, t, *said[t]) for c, n in ((1, 1), (2, 2), (3, 3), (4, 3)) for t in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, "bot", "no"), (5, 1, "bot", "no"), (6, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.render_conversations(turns).collect()}
    assert {c: (r["n_turns"], r["n_logged"]) for c, r in got.items()} == {3: (3, 2), 5: (2, 1), 6: (1, 1)}
    assert got[3]["text"].count("<|im_end|>") == 3 and got[3]["text"].startswith("<|im_start|>user\nhi<|im_end|>\n")
    assert chat.render_conversations(turns.limit(0)).count() == 0


def test_turns_without_a_conversation_replace_none(spark):
    # Invented turns: those without an id would continue conversation 1.
    rows = [(1, 0, "user", "hi"), (None, 0, "user", "hi"), (None, 1, "bot", "hello")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = [(r["conv_id"], r["n_turns"], r["n_logged"], r["text"]) for r in chat.render_conversations(turns).collect()]
    assert got == [(1, 1, 1, "<|im_start|>user\nhi<|im_end|>\n")]


def test_pipeline_stages_keep_the_columns_of_documents(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    made = corpus_pipeline.run(spark, small_dir)
    assert made.columns == [*docs.columns, "shard", "slot"]
    assert 0 < made.count() and made.join(docs, ["doc_id", "text"], "left_anti").count() == 0


def test_pseudonyms_of_long_secrets_keep_no_differences(spark):
    rng = random.Random(8)
    secrets = ["".join(rng.choice("0123456789abcdef") for _ in range(64)) for _ in range(60)]  # made up for this test
    frame = spark.createDataFrame([(k, f"key {s} end") for k, s in enumerate(secrets)], "doc_id long, text string")
    made = [r["text"].split(" ")[1] for r in pseudonyms.pseudonymize(frame, "secret").orderBy("doc_id").collect()]
    assert len(set(made)) == 60

    def kind(sign):
        return sign.isdigit()

    same = pairs = 0
    for old, new in zip(secrets, made, strict=True):
        assert list(map(kind, old)) == list(map(kind, new))
        for at in (*range(16), *range(32, 48)):
            if kind(old[at]) and kind(old[at + 16]):
                pairs += 1
                same += (int(old[at]) - int(old[at + 16]) - int(new[at]) + int(new[at + 16])) % 10 == 0
    assert pairs > 500 and same < 0.2 * pairs  # chance alone gives a tenth


def test_cards_in_groups_of_four_six_and_five_digits(spark):
    # The public test number of a card network, and the same with a wrong check digit.
    texts = ["pay 3782 822463 10005 now", "pay 3782-822463-10005 now", "pay 3782 822463 10006 now"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = pseudonyms.pseudonymize(frame, "secret").orderBy("doc_id").collect()
    assert [r["n_replaced"] for r in got] == [1, 1, 0]
    assert got[0]["text"] != texts[0] and re.fullmatch(r"pay \d{4} \d{6} \d{5} now", got[0]["text"])
    assert got[1]["text"].replace("-", " ") == got[0]["text"] and got[2]["text"] == texts[2]


def test_columns_with_names_of_the_operators_own_keep_their_values(spark, docs):
    import corpus_pipeline

    names = ("target", "copies", "source_size", "s", "passes", "below", "document")
    wide = docs.select("*", *[F.concat(F.lit(f"{n} of "), "doc_id").alias(n) for n in names])
    mixed = corpus_pipeline.mix_sources(spark, wide, "")
    assert mixed.columns == wide.columns
    rows = mixed.collect()
    assert rows
    assert all(r[n] == f"{n} of {r['doc_id']}" for r in rows for n in names)
    # Made-up turns.
    turns = spark.createDataFrame([(1, 1, "user", "Hello", 9, 9)], "conv_id long, turn int, role string, text string, n_turns int, n_logged int")
    assert [(r["n_turns"], r["n_logged"]) for r in chat.render_conversations(turns).collect()] == [(1, 1)]
