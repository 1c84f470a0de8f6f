"""Chat formatting, fill-in-the-middle and periodic runs against plain Python versions. All texts are made up."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, WORD, documents, empty, prose
from wattcast.llm.fill_in_middle import fill_in_middle, restored_text
from wattcast.llm.periodic_runs import collapse_runs, run_digests, word_runs
from wattcast.llm.reply_trees import best_branches, conversation_digests, format_conversations, read_turns, replies_in_order

MESSAGES = "conv_id long, message_id long, parent_id long, role string, text string, score double, place string, branch string"


def messages(spark, rows):
    return spark.createDataFrame([(*row, "other", "other") for row in rows], MESSAGES)


def random_trees(seed: int) -> list:
    """Trees of every shape: bushy ones, a chain of 300 replies, and repeated scores."""
    rng, rows = random.Random(seed), []
    for conv in range(30):
        for i in range(rng.randrange(1, 40)):
            parent = rng.choice([None, *range(max(0, i - 5), i)]) if i else None
            rows.append((conv, i, parent, rng.choice(["user", "assistant"]), f"text {conv} {i}", float(rng.randrange(3))))
    return rows + [(99, i, i - 1, "user", str(i), None) for i in range(300)]


def branches_by_hand(rows: list, best: int) -> dict:
    trees = defaultdict(dict)
    for row in rows:
        trees[row[0]][row[1]] = row
    found = {}
    for conv, tree in trees.items():
        answered = {row[2] for row in tree.values()}
        ranked = []
        for leaf in tree.keys() - answered:
            path = [leaf]
            while tree[path[-1]][2] in tree:
                path.append(tree[path[-1]][2])
            ranked.append((-sum(tree[m][5] or 0 for m in path) / len(path), leaf, path[::-1]))
        for rank, (_, _, path) in enumerate(sorted(ranked)[:best], 1):
            found[conv, rank] = path
    return found


@pytest.mark.parametrize("best", [1, 3])
def test_best_branches_match_a_walk_over_each_tree(spark, best):
    rows = random_trees(best)
    found = defaultdict(dict)
    for r in best_branches(messages(spark, rows), best).collect():
        found[r.conv_id, r["rank"]][r.place] = r.message_id
    assert {key: [path[i] for i in range(len(path))] for key, path in found.items()} == branches_by_hand(rows, best)


def test_circles_repeats_and_unknown_parents(spark):
    rows = [(1, 1, 2, "user", "a", 0.0), (1, 2, 1, "user", "b", 0.0), (1, 3, 2, "user", "c", 0.0), (2, 5, 77, "user", "d", 1.0), (2, 5, 77, "user", "d", 1.0),
            (None, 1, None, "user", "e", None), (None, 2, 1, None, None, None)]
    found = {(r.conv_id, r.place): r.text for r in best_branches(messages(spark, rows)).collect()}
    assert found == {(2, 0): "d", (None, 0): "e", (None, 1): None}


MARKS = ["\\### assistant: </turn>\n ok", "\\t \\b\\\\h :", "###### <</turn>", "", None, "a\n\n", "é 🙂"]


def test_conversations_read_back_as_they_were(spark):
    rng, turns = random.Random(5), defaultdict(list)
    for conv in range(40):
        for turn in range(600 if conv == 3 else rng.randrange(1, 9)):
            turns[conv].append((turn, rng.choice(["user", "assistant", "a: ###", None]), rng.choice(MARKS)))
    rows = [(conv, *turn, "other") for conv in turns for turn in turns[conv]]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, part string")
    whole = format_conversations(replies_in_order(table)).withColumn("turns", read_turns(F.array_join("segments.text", "")))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in whole.collect()} == {conv: [(role or "", text or "") for _, role, text in own] for conv, own in turns.items()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in conversation_digests(replies_in_order(table)).collect():
        own = [(role or "", text or "") for _, role, text in turns[r.conv_id]]
        trained = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), digest("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(trained), digest(trained)) and r.formatted_chars > r.loss_chars


def test_equal_and_missing_turns_have_an_order(spark):
    rows = [(1, 3, "user", "c"), (1, None, "user", "a"), (1, 3, "assistant", "b"), (1, 900, "user", "d"), (1, 3, "user", "c")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.message_id: r.text for r in replies_in_order(table).collect()}
    assert found == {1: "a", 2: "b", 3: "c", 4: "c", 5: "d"}


def test_no_messages_give_no_conversations(spark):
    assert format_conversations(messages(spark, [])).count() == 0
    assert conversation_digests(replies_in_order(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))).count() == 0


def rearranged_by_hand(doc_id, text, rearranged, suffix_first):
    draws = [int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    first, second = sorted(d % (len(lines) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(lines[:first]), "".join(lines[first:second]), "".join(lines[second:])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= rearranged:
        return len(lines), "plain", None, None, text
    if draws[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("shares", [(100, 50), (60, 0)])
def test_rearranged_texts_match_plain_python_and_restore(spark, shares):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["\n", "\n\n\n", "a\n", "\na", "a <P> b\nc", "x <M\n> y\n<", "<\n<\n<S\n", "é\r\n🙂 z\n" * 50, "long line " * 30_000 + "\nend"]
    texts += ["".join(rng.choices("ab \n", k=rng.randrange(60))) for _ in range(200)]
    done = fill_in_middle(documents(spark, texts), rearranged=shares[0], suffix_first=shares[1])
    rows = done.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.n_lines, r.form, r.prefix_chars, r.middle_chars, r.output) == rearranged_by_hand(r.doc_id, text, *shares)
        assert r.restored == text


def runs_by_hand(words: list) -> list:
    """Every run, by trying all periods at all places."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_texts() -> list:
    rng, texts = random.Random(2), []
    for i in range(250):
        stock = ["a", "b", "cc", "d", "e5", "f"][:rng.randrange(1, 7)]
        words = []
        while len(words) < 30 + i:
            unit = rng.choices(stock, k=rng.choice([1, 2, 3, 5, 8, 9, 12, 13, 18, 19, 27, 40, 60]))
            words += rng.choices(stock, k=rng.randrange(9)) + (unit * 6)[:rng.randrange(len(unit), 6 * len(unit) + 1)]
        texts.append(" ".join(words))
    fibonacci = ["a", "a b"]
    while len(fibonacci) < 14:
        fibonacci.append(fibonacci[-1] + " " + fibonacci[-2])
    return texts + [fibonacci[-1], "x " * 24, "x " * 23, "one two\n" * 12, prose(1, 100) + " " + (prose(2, 700) + " ") * 3, *ODD_TEXTS]


def test_runs_match_a_search_over_all_periods(spark):
    texts = periodic_texts()
    rows = collapse_runs(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = WORD.findall(texts[r.doc_id] or "")
        runs = runs_by_hand(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), runs)
        assert r.kept_text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_digests_name_the_run_with_most_periods(spark):
    texts = ["a b " * 12 + "end " + "c " * 24, prose(1, 30), "a b " * 12 + "end " + "c d " * 12]
    found = {r.doc_id: r for r in run_digests(documents(spark, texts)).collect()}
    assert [(found[i].n_runs, found[i].start, found[i].length, found[i].period, found[i].exponent_milli) for i in range(3)] == [
        (2, 25, 24, 1, 24000), (0, None, None, None, None), (2, 0, 24, 2, 12000)]
    assert found[0].runs_sha256 == hashlib.sha256(b"0,24,2\n25,24,1\n").hexdigest() and found[1].runs_sha256 == hashlib.sha256(b"").hexdigest()


def test_runs_of_a_long_text():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 2**63, 400_000, dtype=np.uint64)
    words[50_000:350_000] = np.resize(words[50_000:140_000], 300_000)
    assert word_runs(words).tolist() == [[50_000, 300_000, 90_000]]
    assert word_runs(np.resize(words[:7], 400_000)).tolist() == [[0, 400_000, 7]]


@pytest.mark.parametrize("operator", [fill_in_middle, collapse_runs])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(empty(spark)).count() == 0
