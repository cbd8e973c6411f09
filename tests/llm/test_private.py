"""Personal data: fixed patterns against plain regular expressions, the learned field on
lines that it has not seen.  All addresses and numbers are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from roadflow.llm import private

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
UNSEEN = """
please dial {phone (212) 555-0155}, extension 4
her cell is {phone 212-555-0133} since 2020
in London {phone 020 7946 0111} or by post
visa {card 4929 1234 1234 1234} and 2 more
number {card 4929123412341233} is not valid
of {card 5300123412341234} {card 4929123412341235} the
ask {email bob.ray(at)mail.example.net} for 3 copies
node {ip 2001:db8::8a2e:370:7334} is back after 12 ms
in 1987 about 2,300 people lived on 14.5 square miles
release 3.1.4 of 2023-11-02 fixes 17 bugs
the match ended 3-1 after 90 minutes at 21:45
price 49.99 or 2 for 89.00, code B-2291
sum 5 000 000 in 2011 and 6 250 000 in 2012
commit "1f2e3d4c5b6a79880f1e2d3c4b5a69788f9e0d1c" by @robin
""".strip().split("\n")


@pytest.fixture(scope="module")
def model():
    return private.train(private.EXAMPLES)


def _check_digit_is_right(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _plain(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and _check_digit_is_right(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return sorted(found, key=lambda s: (s[1], list(PATTERNS).index(s[0])))


def test_patterns_equal_plain_expressions():
    r = random.Random(3)
    for _ in range(30_000):
        text = "".join(r.choice("a1.@ -+(5)0é") for _ in range(r.randint(0, 40)))
        assert private.patterned(text) == _plain(text)


def test_long_texts_take_linear_time():
    for part in ("x", "1", "a@", "1.", "+1 ", "@a.", "9 a"):
        private.patterned(part * 200_000)
        list(private.chains(part * 200_000))


def test_field_finds_unseen_data_and_leaves_other_numbers(model):
    right = wanted = found = 0
    for line in UNSEEN:
        text = re.sub(r"\{\w+ ([^}]*)\}", r"\1", line)
        gold = {(m[1], m[2]) for m in re.finditer(r"\{(\w+) ([^}]*)\}", line)}
        got = {(k, text[a:b]) for k, a, b in private.learned([text], model)[0]}
        right, wanted, found = right + len(gold & got), wanted + len(gold), found + len(got)
    assert right >= 0.8 * wanted and right >= 0.8 * found


def test_best_labels_equal_trying_all(model):
    from itertools import product
    rows = [words for text in ("a 12 (3) 4-5 b 030 555 0199 7", "1 2001:db8::1 +1 (555) 5550100") for _, words in private.chains(text)]
    for row, labels in zip(rows, model.labels(rows)):
        own = model.scores([row])[0][0]

        def score(path):
            return own[range(len(path)), path].sum() + private._START[path[0]] + sum(model.moves[a, b] for a, b in zip(path, path[1:]))
        assert score(labels) == pytest.approx(max(map(score, product(range(private.LABELS), repeat=len(row)))))


def test_documents_keep_patterned_spans(spark, scratch, docs, empty):
    texts = ["write jane@example.com or +1 (555) 555-0100", "two 4000123412341235 4000123412341236 cards", None, "", "host 10.0.0.300",
             "語 ring 555-555-0142 @ 10.0.0.3!!"]
    rows = [(i, t, "spans") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    table.unionByName(docs.select("doc_id", "text", F.lit(None).alias("spans")).where("doc_id > 9")).write.parquet(f"{scratch}/documents.parquet")
    known = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{scratch}/documents.parquet").collect()}
    found = {r["doc_id"]: r for r in private.document_private_data(spark, scratch).collect()}
    assert set(found) == set(known)
    for i, r in found.items():
        fixed = _plain(known[i] or "")
        text = ",".join("%s:%d:%d" % s for s in fixed)
        assert [r[f"n_{k}"] for k in PATTERNS] == [sum(s[0] == k for s in fixed) for k in PATTERNS]
        assert r["base_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert set(text.split(",")) - {""} <= set(r["spans"].split(","))
    assert found[1]["spans"] == "card:4:20,card:21:37"
    assert found[5]["spans"] == "phone:7:19,ip:22:30"
    empty.write.parquet(f"{scratch}/none/documents.parquet")
    assert private.document_private_data(spark, f"{scratch}/none").count() == 0


def test_masking(spark, model):
    row = spark.createDataFrame([("call +1 (555) 555-0100 or a@b.example, thanks",), (None,)], "text string")
    out = row.select(private.masked("text", private.find_private(F.col("text"), model)).alias("t")).collect()
    assert [r["t"] for r in out] == ["call <phone> or <email>, thanks", None]
