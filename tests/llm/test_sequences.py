"""Packing, search and the prefix trie against plain versions, on small rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillcast.llm import lexical_search, sequence_packing
from tillcast.llm.conversation_trie import conversation_trie
from tillcast.llm.jobs import read_tokenizer
from tillcast.llm.lexical_search import rank_documents
from tillcast.llm.sequence_packing import pack_documents
from tillcast.llm.word_tokens import WordTokenizer

ODD_TEXTS = [
    "", "  \n ", "it's THE don't 123abc ''s 'S", "ÉCOLE İstanbul ΣΑΣ éa ﬁ", "x\x1cy z", "a<|endoftext|>b <|endoftext|>", "ñ\xa0b\x85c \x7f \x00 ǅ ŉ ½²ª", "日本語 русский עברית 🙂🙂",
]


def test_words_give_the_ids_of_whole_texts():
    definition = read_tokenizer()
    words, plain = WordTokenizer(definition, limit=50), Tokenizer.from_str(definition)
    rng = random.Random(5)
    letters = "abcdeéñßΣ'’.,-0123 \n\tABC"
    texts = ODD_TEXTS + ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(300)]
    for start in range(0, len(texts), 7):
        for text, ids in zip(texts[start : start + 7], words.encode(texts[start : start + 7])):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_packed_documents(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "BUFFER_TOKENS", 5000)
    rng = random.Random(3)
    words = ["store", "sells", "an", "article", "every", "day,"]
    texts = [" ".join(rng.choices(words, k=int(rng.paretovariate(0.7)) % 400)) for _ in range(600)] + ODD_TEXTS + [None]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", None), (3, texts[3], "clash")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(5)
    size = 64
    found = pack_documents(documents, read_tokenizer(), end_id=0, size=size, by_word=True).collect()
    plain, pieces = Tokenizer.from_str(read_tokenizer()), {}
    for row in found:
        tokens, end = np.frombuffer(row.tokens, "<u4").tolist(), 0
        assert len(tokens) == row.filled <= size
        for p in row.pieces:
            assert p.offset == end
            end += p.length
            pieces.setdefault((p.id, p.piece, p.start), []).append(tokens[p.offset : end])
        assert end == row.filled
    expected = {}
    for key, text, _ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        for n, start in enumerate(range(0, len(ids), size)):
            expected.setdefault((key, n, start), []).append(ids[start : start + size])
    assert pieces == expected
    assert len({r.sequence_id for r in found}) == len(found)
    assert len(found) <= 1.02 * math.ceil(sum(r.filled for r in found) / size) + 1
    assert pack_documents(documents.limit(0), read_tokenizer(), 0).collect() == []


def test_sum_of_squares_takes_the_place_that_evens_rooms():
    packer = sequence_packing.Packer(10)
    for length in (6, 6, 7):  # rooms 4, 4 and 3
        packer.place((length, b"", []))
    # Room 4 is the most frequent one, so filling it leaves the smallest sum of squares.
    assert packer.room_for(3) == 4
    assert packer.place((4, b"", [])) is not None


TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERMS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def ranked_by_hand(documents, queries, k):
    counted = [(key, Counter(terms(text))) for key, text in documents if terms(text)]
    total = sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    result = []
    for item, text in queries:
        scores = []
        for key, c in counted:
            length = 75 + 25 * sum(c.values()) * len(counted) // total
            weight = lambda t: math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding[t] + 1)))
            scores.append((sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * length)) for t in terms(text) if t in c), key))
        best = sorted((s for s in scores if s[0] > 0), key=lambda s: (-s[0], math.inf if s[1] is None else s[1]))[:k]
        result += [(item, rank, key, score) for rank, (score, key) in enumerate(best, start=1)]
    return result


def test_ranked_search(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_PER_PASS", 4)
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(150)] + ["Éa", "éa", "A-b", "日本"]
    text = lambda n: " ".join(vocabulary[min(int(rng.expovariate(0.04)), 153)] for _ in range(n))
    documents = [(i, text(rng.randrange(1, 60))) for i in range(400)] + [(400, documents_text := text(30)), (401, documents_text), (402, None), (403, " . "), (None, documents_text)]
    queries = [(i, text(rng.randrange(1, 12))) for i in range(8)] + [(20, " ".join(vocabulary)), (21, None), (22, "unknown"), (23, documents_text)]
    table = spark.createDataFrame([(k, t, 1) for k, t in documents], "doc_id long, text string, score int").repartition(6)
    asked = spark.createDataFrame(queries + queries[:1], "item_id long, text string")
    found = [tuple(r) for r in rank_documents(table, asked, k=5).select("item_id", "rank", "doc_id", "score").collect()]
    assert sorted(found, key=lambda r: r[:2]) == ranked_by_hand(documents, queries, 5)
    assert rank_documents(table.limit(0), asked).collect() == []
    assert rank_documents(table, asked.limit(0)).collect() == []


def test_conversation_trie(spark):
    rng = random.Random(2)
    conversations = {c: [(rng.choice(["user", None]), rng.choice(["yes", "no no", None])) for _ in range(rng.randrange(1, 12))] for c in range(60)}
    conversations |= {100 + c: [("user", "same words")] * 9 for c in range(30)} | {200: []}
    rows = [(c, n, role, text, 0) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)] + [(None, 0, "user", "lost", 0)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, digest int")
    found = conversation_trie(turns, spark.createDataFrame([(200,), (3,)], "conv_id long")).collect()

    full = {c: tuple((role or "", text or "") for role, text in t) for c, t in conversations.items()}
    members: dict = {}
    for c, t in full.items():
        for d in range(len(t) + 1):
            members.setdefault(t[:d], []).append(c)
    expected = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        leaves = sum(1 for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below))
        ends = ",".join(str(c) for c in sorted(convs) if full[c] == node)
        parent = min(members[node[:-1]]) if node else None
        expected.append((min(convs), len(node), parent, len(convs), sum(len(n) == len(node) + 1 for n in below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert conversation_trie(turns.limit(0)).collect() == []


@pytest.mark.parametrize("ids_per_text", [1, 3])
def test_ids_hashed_in_parts(spark, monkeypatch, ids_per_text):
    from tillcast.llm import conversation_trie as trie

    monkeypatch.setattr(trie, "IDS_PER_TEXT", ids_per_text)
    turns = spark.createDataFrame([(c, 0, "user", "hello") for c in range(12)], "conv_id long, turn int, role string, text string")
    found = {r.depth: r.ends_sha256 for r in conversation_trie(turns).collect()}
    assert found[1] == hashlib.sha256(",".join(map(str, range(12))).encode()).hexdigest()
