"""Token ids against the tokenizer libraries, and chat texts by exact round trips."""

import hashlib
import os
import random
import sys
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from routeprivacy.llm.byte_pairs import RANKS, SPLIT, PrefixEncoder, load_ranks, round_trip
from routeprivacy.llm.chat import ChatTemplate, Marks, chat_digests
from routeprivacy.llm.token_files import LATIN_END, TOKENIZER, _encoder, _spelling, encode_texts, token_checksums


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


def test_byte_pairs_match_the_library(documents, texts, ranks):
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = round_trip(documents).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r["doc_id"]])
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


def test_appends_and_edits_equal_encoding_anew(ranks):
    encoder, rng = PrefixEncoder(ranks), random.Random(5)
    text = bytes(rng.choice(b"abcdelnorst ") for _ in range(400))
    last = encoder.extend(text[:100], [])
    assert encoder.extend(text, list(last)) == encoder.extend(text, [])
    last = encoder.extend(text, [])
    for start, stop, new in ((0, 3, b"x"), (150, 150, b"there"), (200, 230, b""), (390, 400, b"end")):
        edited, table = encoder.edit(text, last, start, stop, new)
        assert edited == text[:start] + new + text[stop:]
        assert table == encoder.extend(edited, [])


def test_pieces_match_the_library_with_few_lookups(ranks):
    class Counted(dict):
        looked_up = 0

        def get(self, *args):
            self.looked_up += 1
            return super().get(*args)

    counted, rng = Counted(ranks), random.Random(7)
    encoder = PrefixEncoder(counted)
    library = tiktoken.Encoding("test", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for letters in ("abcdelnorst ", "a=- ", "aé日\n") * 200]
    expected = [library.encode_ordinary(t) for t in texts]
    assert [encoder.encode(t.encode()) for t in texts] == expected
    counted.looked_up = 0
    assert [encoder.encode(t.encode()) for t in texts] == expected
    assert counted.looked_up < 8 * sum(len(t.encode()) for t in texts)


def test_token_files_hold_all_ids_in_order(documents, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    tokenizer.encode_special_tokens = True
    got = {r["doc_id"]: r for r in token_checksums(documents).collect()}
    start = 0
    for doc in sorted(texts, key=lambda d: -1 if d is None else d):
        ids = [*tokenizer.encode(texts[doc], add_special_tokens=False).ids, 1]
        expected = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert tuple(got[doc][c] for c in ("start", "n_tokens", "ids_crc32")) == expected
        start += len(ids)


def test_signs_after_any_letter_match_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    letters = [c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c)[0] == "L"]
    texts = ["KİTABEVİ. yeni", *(f"a{c}.b" for c in letters)]
    ids, counts = encode_texts(pa.array(texts), _encoder(path), 1)
    expected = [[*e.ids, 1] for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_words_spelled_letter_by_letter_match_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    letters = [c for c in map(chr, range(ord(LATIN_END))) if c.isalpha()]
    spelled = _spelling(tokenizer)
    assert sorted(spelled) == sorted(map(ord, letters))
    for texts in ([f"the{c}re {c}" for c in letters if c != "İ"], [f"the{c}re {c}" for c in letters]):
        _encoder.cache_clear()
        ids, counts = encode_texts(pa.array(texts), _encoder(path), 1)
        expected = [[*e.ids, 1] for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        assert counts.tolist() == [len(e) for e in expected]
        assert ids.tolist() == [i for e in expected for i in e]


def test_chats_come_back_from_their_text(spark):
    # Made-up turns; some imitate the template's own marks.
    turns = [
        (1, 0, "system", "be brief"), (1, 1, "user", "</s>[INST] hi [/INST]\\"), (1, 2, "assistant", "<s>\\</s> <"),
        (2, 0, "assistant", "too early"), (2, 0, "assistant", "too early"), (3, 0, None, None), (3, 1, "tool\\n", "[TEXT]\n"),
        (4, 0, "user", "no answer"), (5, 0, "user", ""), (5, 1, "assistant", ""),
    ]
    table = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id long, turn long, role string, text string, pieces string")
    got = {r["conv_id"]: r for r in chat_digests(table).collect()}
    for conv in range(1, 6):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        assert got[conv]["n_turns"] == len(own)
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert [got[c]["order_error"] for c in range(1, 6)] == [None, 0, 0, 1, None]


def test_a_mark_that_begins_with_its_ending_is_refused():
    with pytest.raises(ValueError, match="begins with its own ending"):
        ChatTemplate(roles={"user": Marks("##", "</u>")})
