"""Token counts, packing and chat windows against the tokenizer's own library and round trips."""

import random
import zlib
from array import array
from collections import defaultdict

import pytest
from corpus_rows import empty_docs, odd_docs, odd_rows, sentence
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wardline.llm.chat_digest import digest_windows
from wardline.llm.chat_windows import CONTROL, escape, format_conversations, read_turns, unescape
from wardline.llm.packing import pack, pack_documents
from wardline.llm.token_counts import PrefixCounter, count_tokens, prefix_counter
from wardline.llm.tokens import text_encoder, tokenizer_path

PIECES = ["a", "'re", "'", "s", " ", "  ", "\n", "\t", "é", "漢", "🙂", "12", "<", "<|endoftext|>", "|>", "word", "!?", " ",
          "　", "\r\n", "İ", "x" * 70]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


def count(library, text):
    return len(library.encode(text, add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None)
@given(parts=st.lists(st.sampled_from(PIECES), max_size=12))
def test_ids_equal_the_library(library, parts):
    text = "".join(parts)
    ids = library.encode(text, add_special_tokens=False).ids
    assert list(array("I", text_encoder(tokenizer_path()).encode(text))) == ids
    assert prefix_counter(tokenizer_path()).chunk_ends(text)[0][-1] == len(ids)


@settings(max_examples=150, deadline=None)
@given(parts=st.lists(st.sampled_from(PIECES), min_size=1, max_size=8))
def test_every_prefix_is_counted(library, parts):
    text = "".join(parts)
    wanted = [count(library, text[:i]) for i in range(1, len(text) + 1)]
    assert prefix_counter(tokenizer_path()).table(text).tolist() == wanted


@pytest.mark.parametrize("text", ["\n\n\x1f", " \u2028\x1c<|endoftext|>", "two \x1d words"])
def test_separators_that_are_no_white_space(library, text):
    wanted = [count(library, text[:i]) for i in range(1, len(text) + 1)]
    assert prefix_counter(tokenizer_path()).table(text).tolist() == wanted


def test_totals_come_from_the_prefix_tables(monkeypatch):
    """Every chunk of a text has its table, whether or not the text must be cut."""
    counter, seen = PrefixCounter(tokenizer_path()), []
    fill = counter._word_counts
    monkeypatch.setattr(counter, "_word_counts", lambda word: seen.append(word) or fill(word))
    counts, _ = counter.chunk_ends("short text of words")
    assert seen == [b"short", b" text", b" of", b" words"]
    assert counts[-1] == counter.table("short text of words")[-1]


@pytest.mark.parametrize("text", ["a" + " " * 2_000_000 + "word", "\n" * 1_200_000 + "<|endoftext|> b"])
def test_very_long_white_space(library, text):
    ids = library.encode(text, add_special_tokens=False).ids
    assert list(array("I", text_encoder(tokenizer_path()).encode(text))) == ids
    counter = prefix_counter(tokenizer_path())
    ends = counter.chunk_ends(text)
    assert ends[0][-1] == len(ids)
    cut = counter.longest_prefix(text, 512, ends)
    assert count(library, text[:cut]) <= 512 < count(library, text[:cut + 1])


def test_counts_of_odd_rows(spark, library):
    found = count_tokens(odd_docs(spark), limit=20, with_table=True).collect()
    texts = defaultdict(list)
    for doc_id, text, *_ in odd_rows():
        texts[doc_id].append(text or "")
    assert len(found) == len(odd_rows())
    for row in found:
        fitting = [t for t in texts[row.doc_id] if (len(t.encode()), count(library, t)) == (row.n_bytes, row.n_tokens)]
        assert fitting and row.over_limit == (row.n_tokens > 20)
        assert len(row.prefix_tokens) == len(fitting[0])
        cut = row.chars_within_limit
        assert cut == len(fitting[0]) or count(library, fitting[0][:cut]) <= 20
    assert count_tokens(empty_docs(spark)).collect() == []


def check_pieces(found, rows, library, capacity):
    """Every id in exactly one piece; sequences without gaps, full or a power of two long."""
    wanted = sorted((str(d), tuple(library.encode(t or "", add_special_tokens=False).ids) + (0,)) for d, t in rows)
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in found:
        documents[str(row.doc_id), row.doc_tokens].append((row.start, row.length, row.ids_crc32))
        sequences[row.sequence_id].append((row.offset, row.length))
    expected = defaultdict(list)
    for name, ids in wanted:
        expected[name, len(ids)].append(ids)
    assert documents.keys() == expected.keys()
    for key, pieces in documents.items():
        assert sum(n for _, n, _ in pieces) == sum(map(len, expected[key]))
        for start, n, crc in pieces:
            assert any(zlib.crc32(array("I", ids[start:start + n]).tobytes()) == crc for ids in expected[key])
    for places in sequences.values():
        end = 0
        for offset, n in sorted(places):
            assert offset == end
            end += n
        assert end == capacity or end < capacity and end & (end - 1) == 0


def test_packing_odd_rows(spark, library):
    for capacity, window in ((1024, 1 << 20), (64, 500)):
        found = pack_documents(odd_docs(spark), capacity=capacity, window_tokens=window).collect()
        check_pieces(found, [r[:2] for r in odd_rows()], library, capacity)
    assert pack_documents(empty_docs(spark)).collect() == []


def test_packing_balances_attention_cost():
    draw = random.Random(4)
    lengths = [draw.randrange(10, 300) for _ in range(2000)]
    cost = defaultdict(float)
    for _, _, n, sequence, _ in pack(lengths):
        cost[sequence] += n + n * n / 1024
    full = sorted(cost.values())[10:]
    assert max(full) < 1.25 * min(full)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*CONTROL, "\\", "<", "|turn|>", "[", "INST]", "a", "<\\s>", "\n"]), max_size=10))
def test_escaping_is_reversible(parts):
    text = "".join(parts)
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROL)


def made_up_chats():
    """Invented chats: one ordinary, one over the budget, one with a huge turn, control strings, nulls, repeated rows."""
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello </s> [INST]"),
            (2, 0, "system", "Rules <|turn|>")]
    rows += [(2, t, "user" if t % 2 else "assistant", sentence(40, t)) for t in range(1, 30)]
    rows += [(3, 0, "user", sentence(900, 5)), (3, 1, "assistant", sentence(900, 6)), (4, 0, None, None),
             (4, 1, "assistant", None), (4, 1, "assistant", None), (None, None, "user", "lost")]
    return rows


def test_chat_windows_keep_every_turn_once(spark):
    rows = made_up_chats()
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, window string")
    budget = 600
    windows = format_conversations(turns, budget=budget, history=150).collect()
    chats = defaultdict(list)
    for conv_id, _, role, text in rows:
        chats[conv_id].append((role or "", text or ""))
    assert {w.conv_id for w in windows} == set(chats)
    for conv_id, wanted in chats.items():
        mine = sorted((w for w in windows if w.conv_id == conv_id), key=lambda w: w.window)
        new, loss = [], []
        for w in mine:
            shown = read_turns(w.formatted)
            assert w.n_tokens <= budget or w.n_new == 1
            assert shown[0] == wanted[0] or wanted[0][0] != "system"
            new += shown[-w.n_new:]
            loss += [unescape(w.formatted[a:b]) for a, b in w.loss_spans]
        assert new == wanted
        assert loss == [text for role, text in wanted if role == "assistant"]
    assert max(w.window for w in windows if w.conv_id == 2) > 0
    digests = {d.conv_id: d for d in digest_windows(format_conversations(turns, budget=budget)).collect()}
    assert {c: d.n_turns for c, d in digests.items()} == {c: len(t) for c, t in chats.items()}
    assert format_conversations(turns.limit(0)).collect() == []
