import os
import random

import numpy as np
from tokenizers import Tokenizer

from cohortframe.llm.packing import Encoder, pack_documents

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "a", "Hello world's end", "two  spaces", "three   spaces", " lead", "trail ", "trail  ", "a\n b", "a \n b", "a\n \n b",
         "  x  ", "tab\t x", "é漢字 🙂 1234", "<|endoftext|> ### x", "a\n <|endoftext|><|endoftext|> b<|endoftext|>", "a\x1c b\x1d", "x " * 9000, "long" * 4000]
TOKENIZER = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def expected(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_tokenizer():
    encoder = Encoder(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    rng = random.Random(3)
    for t in TEXTS[1:] + ["".join(rng.choice(" \n\t ab'sé1!") for _ in range(rng.randint(0, 12))) for _ in range(3000)]:
        assert np.frombuffer(encoder.encode(t), "<u4").tolist() == expected(t), repr(t)


def test_every_token_lies_in_one_piece(documents):
    rng = random.Random(4)
    rows = list(enumerate(TEXTS)) + [(100 + i, " ".join(rng.choice(["some", "words", "or", "others"]) for _ in range(rng.randint(0, 3000)))) for i in range(200)]
    pieces = pack_documents(documents(rows).coalesce(2)).collect()
    docs, sequences = {}, {}
    for p in pieces:
        docs.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append(p)
    for i, text in rows:
        own = sorted(docs[i], key=lambda p: p.start)
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == expected(text) + [1]
        assert {p.doc_tokens for p in own} == {len(expected(text)) + 1}
    padded = 0
    for s in sequences.values():
        s.sort(key=lambda p: p.offset)
        assert [p.offset for p in s] == [sum(q.length for q in s[:k]) for k in range(len(s))]
        total = sum(p.length for p in s)
        assert total <= s[0].context
        padded += total < s[0].context
    assert padded <= 2
    assert len({p.context for p in pieces}) > 1


def test_steps_have_equal_tokens_and_a_like_mix_of_lengths(documents):
    rng = random.Random(5)
    # Short documents come first, long ones last.
    sizes = sorted(rng.choice([60, 200, 450, 900, 1900]) for _ in range(600))
    pieces = pack_documents(documents([(i, "word " * n) for i, n in enumerate(sizes)]).coalesce(1)).collect()
    steps = {}
    for p in pieces:
        steps.setdefault(p.step, {})[p.sequence_id] = p.context
    *whole, last = [list(steps[s].values()) for s in sorted(steps)]
    assert len(whole) > 5
    assert {sum(contexts) for contexts in whole} == {16 * 2048} and sum(last) <= 2 * 16 * 2048
    for context in {p.context for p in pieces}:
        tokens = [context * contexts.count(context) for contexts in whole]
        assert max(tokens) - min(tokens) <= 2048


def test_repeated_rows_and_no_rows(documents):
    rows = [(1, "same text"), (1, "same text"), (None, "no id")]
    assert sorted(str(p.doc_id) for p in pack_documents(documents(rows)).collect()) == ["1", "1", "None"]
    assert pack_documents(documents([])).count() == 0
