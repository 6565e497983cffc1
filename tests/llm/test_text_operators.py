"""Operators on whole texts against brute-force versions and exact round trips, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from estateflow.llm import chat_format, decontamination, near_duplicates, repeated_passages, token_counts
from estateflow.llm.gray_index import link_close

# All texts are made up for these tests.
SYLLABLES = ["ka", "Lo", "mi", "é1", "zu.", "ta\n", "re,"]
DOCS = "doc_id long, text string, lang string, source string, count long"


def _text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=2)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Unrelated, copied and nearly equal texts; null, empty, repeated and long ones; and a column named like a result."""
    rng = random.Random(3)
    base = [_text(rng, n) for n in (3, 40, 80, 120, 5000)]
    texts = [*base, base[2], base[3] + " end", base[1] + base[3], "", None, "Th " * 300, "x"]
    rows = [(k, t, "en" if k % 3 else None, f"s{k % 2}", 7) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1], (None, base[2], None, None, None)], DOCS)


def test_benchmark_matches_equal_brute_force(spark, docs):
    rows = docs.collect()
    items = [(1, " ".join(rows[2].text.split()[5:25])), (2, "TH th"), (3, None), (4, "..."), (None, rows[1].text), (2, "x")]
    found = decontamination.benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string"), window=4).collect()
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = []
    for row in rows:
        words, hit, ids = split(row.text), set(), set()
        for item_id, text in items:
            item = split(text)
            windows = {tuple(item[k:k + 4]) for k in range(max(1, len(item) - 3))} if item else ()
            for window in windows:
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at:at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        ids |= {str(item_id)} if item_id is not None else set()
        expected.append((row.doc_id, len(words), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()))
    assert Counter(expected) == Counter((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in found)
    assert found[2].longest_match >= 20 and found[2].longest_match_at == len(split(" ".join(rows[2].text.split()[:5])))
    kept = decontamination.remove_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"), window=4)
    assert kept.columns == docs.columns and kept.count() == sum(not r[2] for r in expected)


def test_no_benchmark_items_leave_all_documents(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.remove_contaminated(docs, none).count() == docs.count()


def test_dividing_groups_adds_few_rows(spark):
    rng = random.Random(4)
    passage = _text(rng, 120)
    rows = [(k, f"{_text(rng, 30)} {passage} {_text(rng, 30)}") for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    whole, divided = (repeated_passages.find_repeats(docs, group_windows=n).count() for n in (repeated_passages.GROUP_WINDOWS, 500))
    assert divided < 2 * whole


@pytest.mark.parametrize("group_windows", [repeated_passages.GROUP_WINDOWS, 7])
def test_repeated_passages_equal_brute_force(docs, group_windows):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[k:k + 50] for _, t in rows for k in range(len(t) - 49))
    expected = Counter()
    for doc_id, text in rows:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 49):
            if seen[text[k:k + 50]] > 1:
                gone[k:k + 50] = True
        expected[doc_id, len(text), int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum()), bytes(b for b, g in zip(text, gone, strict=True) if not g)] += 1
    found = repeated_passages.remove_repeats(docs, window=50, group_windows=group_windows)
    assert Counter((r.doc_id, r.n_bytes, len(r.repeats), bytes(r.kept)) for r in found.collect()) == expected
    assert found.columns == ["doc_id", "lang", "source", "count", "n_bytes", "repeats", "kept"]


def test_a_common_line_does_not_gather_in_one_group(spark):
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    line = letters(45)
    texts = spark.createDataFrame([(b"%d" % k, letters(60) + line + letters(60)) for k in range(400)], "text_id binary, text string")
    groups = lambda **limit: repeated_passages.shared_contexts(texts, 50, **limit).filter("context is not null").groupBy("group").agg(F.sum("windows")).collect()
    whole, divided = groups(), groups(group_windows=200)
    assert max(n for _, n in whole) > 1000
    assert max(n for _, n in divided) < 400
    assert sum(n for _, n in divided) == sum(n for _, n in whole)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "A b C d e f\tg"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]), 42) for k in range(4)]
    assert near_duplicates.fingerprint(text.encode()) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 4)
    assert near_duplicates.fingerprint(b" \n") == 0
    assert near_duplicates.fingerprint(b"One two") == xxhash.xxh64_intdigest("one two", 42)


def _groups(links) -> set[frozenset]:
    group: dict = {}
    for a, b in links:
        joined = group.get(a, {a}) | group.get(b, {b})
        group |= dict.fromkeys(joined, joined)
    return {frozenset(g) for g in group.values()}


@pytest.mark.parametrize("group_size", [10, 100_000])
def test_close_fingerprints_are_linked_whatever_the_group_size(spark, group_size):
    rng = np.random.default_rng(1)
    prints = np.repeat(rng.integers(0, 2**63, 6, dtype=np.uint64), 40)
    for _ in range(5):
        prints ^= np.uint64(1) << rng.integers(0, 64, len(prints)).astype(np.uint64)
    prints = np.unique(prints)
    expected = _groups((a, b) for k, a in enumerate(prints.tolist()) for b in prints.tolist()[:k] if (a ^ b).bit_count() <= 4)
    a, b = link_close(prints, np.zeros(len(prints), int), 4)
    assert _groups(zip(a.tolist(), b.tolist(), strict=True)) == expected
    frame = spark.createDataFrame([(p,) for p in prints.view(np.int64).tolist()], "print long")
    links = near_duplicates.close_links(frame, 4, group_size).collect()
    assert _groups((r.u % 2**64, r.v % 2**64) for r in links) == expected


def test_near_duplicates_keep_one_of_each_group(docs):
    groups = near_duplicates.near_duplicates(docs).collect()
    component = {r.doc_id: r.component_id for r in groups}
    assert len(groups) == docs.count()
    assert component[5] == component[2] == component[None] == 2 and component[8] == component[9] == 8
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.component_id for r in groups})


@pytest.fixture(scope="module")
def tokenizers_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_token_counts_equal_the_library(docs, tokenizers_dir):
    path = f"{tokenizers_dir}/{token_counts.VOCABULARY}"
    tokenizer = token_counts.Tokenizer.from_file(path)
    counter = token_counts.TokenCounter(tokenizer, token_counts.whole_tokens(tokenizer))
    parts = ["it's", "The", "É", "é", "ΑΣ", "<|endoftext|>", "<|", "\x1c", "\xa0", " ", "\n", "12.", "...", ",", "漢字", "ß", "̸", "="]
    rng = random.Random(0)
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 8)))
        assert counter.count(text) == token_counts.encoded_length(tokenizer, text), repr(text)
    found = token_counts.count_tokens(docs, path, limit=500).collect()
    assert all(r.n_tokens == token_counts.encoded_length(tokenizer, r.text or "") and r.over_limit == (r.n_tokens > 500) for r in found)
    with pytest.raises(ValueError):
        token_counts.count_tokens(docs, f"{tokenizers_dir}/byte_bpe_50k.json").collect()


def test_digests_equal_plain_python_for_any_text(spark, tokenizers_dir):
    # Made-up turns; the long one has more white space than the tokenizer's pattern takes at once.
    turns = [(1, 0, "user", "hi ### there"), (1, 1, "assistant", " " * 2_000_000 + "\\x"), (1, 2, "assistant", "é</turn>"), (2, 0, "assistant", None), (2, 0, None, "b"),
             (2, 0, None, "b"), (None, None, "user", "")]
    expected = {}
    for conv in (1, 2, None):
        own = sorted(((t is not None, t or 0), r or "", x or "") for c, t, r, x in turns if c == conv)
        trained = "".join(x for _, r, x in own if r == "assistant")
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        expected[conv] = (len(own), sha("".join(f"{r}\n{x}\n" for _, r, x in own)), len(trained), sha(trained))
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = chat_format.conversation_digests(table, os.path.join(tokenizers_dir, chat_format.RANKS)).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found} == expected


def test_conversations_come_back_from_their_tokens(spark, tokenizers_dir):
    turns = [(1, 1, "assistant", r"\### user: </turn> \\ ok"), (1, 0, "user", "a: b"), (1, 1, "assistant", ""), (2, None, None, None),
             (None, 0, "to: ol</turn>", "é" * 3000), (2, 5, "assistant", "###</turn>\n### user: x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    ranks = f"{tokenizers_dir}/{chat_format.RANKS}"
    codec = chat_format.ChatCodec(chat_format.load_ranks(ranks))
    rows = {r.conv_id: r for r in chat_format.format_conversations(frame, ranks).collect()}
    said = {k: codec.read_turns(np.array(r.input_ids)) for k, r in rows.items()}
    assert said == {1: [("user", "a: b"), ("assistant", ""), ("assistant", turns[0][3])], 2: [("", ""), ("assistant", turns[5][3])], None: [(turns[4][2], turns[4][3])]}
    assert codec.read_trained(np.array(rows[1].input_ids), np.array(rows[1].loss_mask)) == turns[0][3]
    # The readable form has a turn for every unescaped mark.
    assert re.findall(r"(?<!\\)### (.*?)(?<!\\): ((?:\\.|[^\\])*?)</turn>\n", rows[1].formatted, re.S)[0] == ("user", "a: b")


def test_empty_tables(spark, tokenizers_dir):
    none = spark.createDataFrame([], DOCS)
    assert repeated_passages.remove_repeats(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert token_counts.count_tokens(none, f"{tokenizers_dir}/{token_counts.VOCABULARY}").count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_format.conversation_digests(turns).count() == 0
