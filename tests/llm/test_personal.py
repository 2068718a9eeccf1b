import random
import re

from cohortframe.llm.personal import KINDS, AnchorScanner, find_personal_data, is_card_number

# Made-up personal data, whole and damaged.
TEXTS = [None, "", "nothing here", "é anna.b+c@mail.example.com, bob@host x@y.z@w.v a@b@c.d @x.y a@.b a@b..c", "漢 1.2.3.4.5.6.7.8 1.2.3 256.1.1.1 0001.002.3.4 1..2.3.4",
         "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111234", "5 5 5 5 5 5 5 5 5 5 5 5 5 5 5 5", "+1 (017) 555-7713. +49 30 1234567 - +1 2", "+++1 555 555 5555+1 555 555 5555",
         "https://anna:key@host.example/x ftp://host/ mailto://@x http://a@b", "IBAN GB82 WEST 1234 5698 7654 32, iban:GB82WEST12345698765433",
         "account number: 12345678 Acct. 1234 account 123456789012345678", "9" * 5000 + ".1.2.3", "word " * 300_000 + "me@example.org"]


def by_expressions(text):
    """Every kind by its expression over the whole text."""
    return sorted((m.start(k.item), i, m.end(k.item)) for i, k in enumerate(KINDS) for m in re.finditer(k.pattern, text)
                  if k.valid is None or k.valid(m[k.item]))


def test_same_items_as_expressions_over_whole_texts(documents):
    got = {r.doc_id: [(s.start, s.kind, s.end) for s in r.items] for r in find_personal_data(documents(list(enumerate(TEXTS)))).collect()}
    for i, text in enumerate(TEXTS):
        assert got[i] == [(s, KINDS[k].kind, e) for s, k, e in by_expressions(text or "")], text
    assert {kind for items in got.values() for _, kind, _ in items} == {k.kind for k in KINDS}
    assert find_personal_data(documents([])).count() == 0


def test_random_texts():
    rng, scanner = random.Random(1), AnchorScanner()
    for alphabet in ("1234.", "4 -+1(", "ab@.-", "a1@.+: /", "0123456789 -"):
        for _ in range(3000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(60)))
            assert scanner.find(text) == by_expressions(text), text


def test_check_digits():
    assert is_card_number("4111 1111 1111 1111") and not is_card_number("4111 1111 1111 1112")
    assert not is_card_number("0" * 13) and not is_card_number("0" * 20) and is_card_number("0" * 19)


def test_other_columns_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "a@b.c", "x"), (1, "a@b.c", "x"), (None, "a@b.c", None)], "doc_id int, text string, items string")
    assert [(r.doc_id, len(r["items"])) for r in find_personal_data(rows).orderBy("doc_id").collect()] == [(None, 1), (1, 1), (1, 1)]
