"""Round trips: archives, chat markup and tokens."""

import base64
import gzip
import hashlib
import os
import random

import pytest

from linkrank.llm import bpe, chat
from linkrank.llm.queries import RANKS_FILE, token_digests
from linkrank.llm.warc import archive_pages, normalise_archive, read_record


def test_archived_pages_come_back(spark):
    rows = [(3, "http://a/", "<p>é</p>"), (1, "http://b/\r\nX: y", "<p>é</p>"), (2, None, None), (4, "u", "\r\n\r\nWARC/1.1"), (5, "", "")]
    got = {r.page_id: r for r in archive_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert got[page_id].payload_bytes == len(payload)
        assert got[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: None, 3: 1, 4: None, 5: 2}
    assert {i for i, r in got.items() if r.record_type == "revisit"} == {3, 5}


def test_normalised_members_stand_alone(tmp_path):
    records = [f"WARC/1.1\r\nWARC-Record-ID: <{i}>\r\nContent-Length: {i}\r\n\r\n{'x' * i}\r\n\r\n".encode() for i in range(5)]
    (tmp_path / "one.gz").write_bytes(gzip.compress(b"".join(records)))
    assert normalise_archive(f"file://{tmp_path}/one.gz", f"file://{tmp_path}/two.gz") == 5
    stored = (tmp_path / "two.gz").read_bytes()
    for line, record in zip((tmp_path / "two.gz.idx").read_text().splitlines(), records, strict=True):
        offset, length, _ = line.split()
        assert gzip.decompress(stored[int(offset):int(offset) + int(length)]) == record
    with gzip.open(tmp_path / "two.gz") as stream:
        assert [read_record(stream)[2] for _ in records] == records


def test_chat_texts_survive_control_strings(spark):
    """Made-up chat turns that hold the template's own marks."""
    rng = random.Random(8)
    parts = ["<|im_end|>", "<|im_start|>", "<", "|", "\\", "\n", "assistant", "\x01", "é", ">", " "]
    rows = [(c, t, rng.choice(["user", "assistant", "a\nb"]), "".join(rng.choices(parts, k=rng.randrange(9))) or None)
            for c in range(30) for t in range(rng.randrange(1, 7))]
    rows += [(99, t, "assistant", f"turn {t}") for t in range(150)]
    got = {r.conv_id: r for r in chat.summarise_conversations(
        spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    for conv in {r[0] for r in rows}:
        mine = [(role, text or "") for c, _, role, text in rows if c == conv]
        learnt = "".join(text for role, text in mine if role == "assistant")
        assert got[conv].n_turns == len(mine)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_templates_that_rewrite_history_are_noticed():
    counted = chat.Renderer(lambda messages: f"{len(messages)} turns:" + chat.chat_markup(messages))
    assert [counted.add("user", "x")[3] for _ in range(3)] == [False, True, True]


def test_templates_see_the_whole_conversation(spark):
    """Made-up chat turns for a template that numbers them."""
    def numbered(messages):
        return "".join(f"{i} of {messages[0]['text']}: {m['text']}\n" for i, m in enumerate(messages))

    rows = [(1, t, "user", f"turn {t}") for t in range(150)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = chat.format_turns(turns, numbered).collect()
    assert "".join(r.formatted for r in got) == numbered([{"text": text} for *_, text in rows])
    assert [r.formatted[r.text_start:r.text_end] for r in got][1:] == [text for *_, text in rows][1:]


def test_a_limited_context_changes_nothing_for_independent_turns(spark):
    """Made-up chat turns, more than the context holds."""
    turns = spark.createDataFrame([(1, t, "user", f"turn {t}") for t in range(50)],
                                  "conv_id bigint, turn bigint, role string, text string")
    assert chat.format_turns(turns, context=8).collect() == chat.format_turns(turns).collect()


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def test_tokens_equal_those_of_another_library(ranks):
    import tiktoken

    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(ranks), special_tokens={})
    rng = random.Random(9)
    parts = ["a", "the", "aa", " ", "  ", "\n", "é", "한국", "😀", "1", "!!", "'s", "\x1c", "\u3000", "<|endoftext|>"]
    texts = ["", *("".join(rng.choices(parts, k=rng.randrange(1, 20))) for _ in range(2000))]
    ids, begin = bpe.Encoder(ranks).encode(texts)
    for text, i, j in zip(texts, begin, begin[1:], strict=False):
        assert ids[i:j].tolist() == other.encode_ordinary(text)
        assert bpe.decode_ids(ids[i:j], ranks) == text.encode()


def test_offsets_and_odd_texts(spark, ranks, documents):
    docs = documents((1, "né😀 x"), (2, None), (3, ""))
    got = {r.doc_id: r for r in bpe.decode_texts(bpe.encode_texts(docs, ranks), ranks).collect()}
    assert bytes(got[1].decoded) == "né😀 x".encode() and (got[2].ids, got[3].ids) == ([], [])
    assert got[1].starts[0] == 0 and got[1].ends[-1] == 5 and "kept" in docs.columns
    assert all(a < b for a, b in zip(got[1].starts, got[1].ends, strict=True))
    assert {r.doc_id: r.n_tokens for r in token_digests(docs).collect()} == {1: len(got[1].ids), 2: 0, 3: 0}
