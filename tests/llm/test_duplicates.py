"""Near duplicates, repeated passages, fingerprints and components against brute force."""

import hashlib
import random

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, WORD, documents, empty, prose
from wattcast.llm import near_duplicates as near_duplicates_module
from wattcast.llm import repeated_passages, word_hashes
from wattcast.llm.components import components
from wattcast.llm.edit_fingerprints import edit_trial, fingerprints, similar_texts
from wattcast.llm.near_duplicates import drop_near_duplicates, near_duplicates
from wattcast.llm.repeated_passages import remove_repeated_passages


def edited(text: str, seed: int, share: float) -> str:
    rng = random.Random(seed)
    return " ".join(f"new{rng.randrange(10**6)}" if rng.random() < share else w for w in text.split())


def corpus() -> list:
    """Copies, near copies of every degree, a passage that many texts share, and odd texts."""
    base, passage = prose(1, 150), prose(2, 60)
    texts = [base, base, base.upper(), *(edited(base, i, i / 1000) for i in range(1, 60))]
    texts += [prose(100 + i, 90) + " " + passage + " " + prose(200 + i, 10 * (i % 5)) for i in range(40)]
    texts += [passage + " " + passage, passage, *ODD_TEXTS, "one two", "one two", "a b a b " * 40]
    return texts


def roots(links, nodes):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def shingles(text) -> set:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    texts = corpus()
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    expected = roots(links, range(len(texts)))
    found = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), expected[i], expected[i] == i) for i in expected}
    assert len(found) == len(texts)


def test_short_texts_of_one_template_are_compared_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "BLOCK_DOCUMENTS", 50)
    texts = [f"the page you asked for is gone n{i}" for i in range(400)] + ["the page you asked for is gone n7 n8"]
    found = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert found == {**{i: i for i in range(400)}, 400: 7 if len(shingles(texts[7]) & shingles(texts[400])) * 4 >= 3 * len(shingles(texts[400])) else 400}


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ["a b c d e f g", "a b c d e f g", "something else entirely here", None])
    repeated = docs.union(docs)
    left = drop_near_duplicates(repeated)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 2, 3]


def test_rows_without_id_are_kept(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    found = near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in found) == [("1", "1", True), ("None", "None", True), ("None", "None", True)]


@pytest.mark.parametrize("rows_per_task", [repeated_passages.ROWS_PER_TASK, 3])
def test_passages_match_a_scan_in_order(spark, monkeypatch, rows_per_task):
    if rows_per_task == 3:  # frequent hashes then spread over several tasks
        monkeypatch.setattr(repeated_passages, "ROWS_PER_TASK", 3)
        monkeypatch.setattr(repeated_passages, "SAMPLED_OF", 1)
    texts = corpus() + [prose(77, 60) + f" end {i}" for i in range(20)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for s in range(len(words) - 19):
            window = tuple(words[s:s + 20])
            if window in seen:
                gone[s:s + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    found = remove_repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected


def test_repeated_rows_do_not_remove_each_other(spark):
    docs = spark.createDataFrame([(1, prose(1, 50)), (1, prose(1, 50)), (None, prose(1, 50))], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_passages(docs).collect()] == [0, 0, 0]


def test_edited_texts_follow_the_next_document(spark):
    texts = corpus()
    plain = [t or "" for t in texts]
    found = {r.doc_id: r for r in edit_trial(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(plain):
        cut = len(text) // 4
        changed = text[:len(text) - cut] + plain[(i + 1) % len(plain)][:cut]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert found[i].near_next == 1 if text == plain[(i + 1) % len(plain)] else found[i].near_next < 1
    long = [i for i, t in enumerate(plain) if len(t) > 400]
    assert np.mean([found[i].near_edited for i in long]) > 0.7


def test_a_very_long_text_has_a_fingerprint_of_its_whole(spark):
    long = prose(1, 50_000)
    texts = [long, long, long[:-1000] + prose(2, 150), prose(3, 50)]
    found = {r.doc_id: r for r in edit_trial(documents(spark, texts)).collect()}
    assert found[0].n_chars == len(long) > 200_000 and found[0].fingerprint == found[1].fingerprint
    assert found[0].near_next == 1 and 0.9 < found[1].near_next and found[2].near_next < 0.3


@pytest.mark.parametrize("length", [12, 20, 50, 200])
def test_short_unrelated_texts_are_not_alike(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=length)) for _ in range(100)]
    found = edit_trial(documents(spark, texts)).collect()
    assert np.mean([r.near_next for r in found]) < 0.05 and max(r.near_next for r in found) < 0.3
    assert similar_texts(fingerprints(documents(spark, texts))).count() == 0


def test_equal_texts_have_equal_fingerprints_and_similar_ones_meet(spark):
    texts = [prose(5, 300), prose(5, 300), prose(5, 300).replace("bread", "cake", 1), prose(6, 300), None, ""]
    marks = fingerprints(documents(spark, texts))
    by_id = {r.doc_id: r.fingerprint for r in marks.collect()}
    assert by_id[0] == by_id[1] != by_id[3] and by_id[4] == by_id[5]
    assert {r.doc_id: r.root for r in similar_texts(marks).collect()} == {1: 0, 2: 0, 5: 4}


@pytest.mark.parametrize("block_members", [2000, 7])
def test_similar_texts_of_one_template_meet_as_among_all_pairs(spark, block_members):
    template, texts = prose(1, 260), []
    for i in range(60):
        own = prose(100 + i, 110)
        texts += [f"{template} {own}", f"{template} {own[:200]} {prose(300 + i, 70)}"]
    marks = fingerprints(documents(spark, texts)).cache()
    rows = sorted(marks.collect())
    data = [np.frombuffer(bytes.fromhex(r.fingerprint), dtype=np.uint8) for r in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if set(rows[i].bands) & set(rows[j].bands) and (data[i] == data[j]).mean() >= 0.75:
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    assert len(set(root)) > 20
    assert {r.doc_id: r.root for r in similar_texts(marks, block_members=block_members).collect()} == {i: x for i, x in enumerate(root) if i != x}


def test_most_similar_pairs_are_found_though_only_banded_ones_are_compared(spark):
    texts = []
    for i in range(150):
        own = prose(1000 + i, 200)
        cut = len(own) * (i % 30) // 100  # up to 29 percent of the end is replaced
        texts += [own, own[:len(own) - cut] + prose(5000 + i, 200)[:cut]]
    marks = fingerprints(documents(spark, texts)).cache()
    data = np.array([np.frombuffer(bytes.fromhex(r.fingerprint), dtype=np.uint8) for r in sorted(marks.collect())])
    alike = [(i, j) for i in range(len(data)) for j in i + 1 + np.flatnonzero((data[i + 1:] == data[i]).mean(axis=1) >= 0.75)]
    root = {r.doc_id: r.root for r in similar_texts(marks).collect()}
    found = [root.get(i, i) == root.get(j, j) for i, j in alike]
    assert len(alike) > 80 and np.mean(found) >= 0.9


def test_components_of_a_chain_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (101, 100), (7, 7), (None, 3)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {**{i: 0 for i in range(1, 41)}, 101: 100, 102: 100}


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeated_passages, edit_trial, fingerprints])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(empty(spark)).count() == 0


def test_hashes_do_not_depend_on_block_borders(monkeypatch):
    text = (prose(3, 400) + " " + "z" * 700 + " \n\n end").encode()
    whole = word_hashes.hash_words(text)
    assert [text[a:b] for a, b in zip(whole[1], whole[2])] == text.split()
    monkeypatch.setattr(word_hashes, "CHUNK_BYTES", 1000)
    split = word_hashes.hash_words(text)
    assert all((a == b).all() for a, b in zip(whole, split))
