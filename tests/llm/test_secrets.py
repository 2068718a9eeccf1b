import re

from cohortframe.llm.secrets import RULES, find_secrets, trigram_query

# Made-up credentials.
TEXTS = [None, "", "nothing here", 'é password = "hunter22"', "PASSWD:abc TOKEN=abcdefgh", "api_key: 'x1y2z3' apikey=aaaaaa_b", "pass word = hunter22",
         "AKIA" + "A1" * 9, "AKIA" + "A" * 10, "AKIAAKIA" + "B" * 16, "f" * 23, "f" * 24 + " 漢 " + "0a" * 20, "token=" + "0123456789abcdef" * 2,
         "ghp_" + "a" * 36, "xoxb-1234567890-abc", "-----BEGIN RSA PRIVATE KEY-----", "secret\x20\x20:\x20abcdef", "secret\n:abcdef", "ſecret=abcdefg toKen=abcdefg",
         "pas", "sword=abcdefg", "password" * 5 + "=abcdefg", "word " * 300_000 + "secret=abcdefg"]


def test_queries_of_mandatory_trigrams():
    assert trigram_query(r"abcd") == ("and", "abc", "bcd")
    assert trigram_query(r"(abc|xyz)\d+") == ("or", "abc", "xyz")
    assert trigram_query(r"[0-9a-f]+") is None and trigram_query(r"(abc|x)y?") is None


def test_same_spans_as_trying_every_rule_everywhere(documents):
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(documents(list(enumerate(TEXTS)))).collect()}
    for i, text in enumerate(TEXTS):
        want = [(m.start(), k, r.kind, m.end()) for k, r in enumerate(RULES)
                for m in re.finditer(r.pattern, text or "", re.ASCII | re.IGNORECASE * r.ignore_case) if len(m[r.measured]) >= r.min_length]
        assert got[i] == [(kind, start, end) for start, _, kind, end in sorted(want)], text
    assert find_secrets(documents([])).count() == 0
