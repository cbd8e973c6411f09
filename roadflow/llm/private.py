"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Fixed patterns find the regular forms.  A linear-chain conditional random field adds what
they miss, such as phone numbers without a country code, card numbers with a wrong digit or
two of them side by side.  It labels words by their shape (digits, punctuation, neighbours),
never by the digits themselves, and learns from a small labelled table.

Only words with a digit or an at sign can be personal data here; all others are outside by
definition.  The chain of words therefore falls apart into short ones between such others,
which are decoded together in batches, whatever the length of the text.

Places are code points, ends exclusive.  Null and empty texts hold nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:bigint,end:bigint,learned:boolean>>"

# Made-up training lines; what is in braces is personal data of the kind named first.
EXAMPLES = """
call {phone (555) 555-0142} after six or write to us
her number is {phone 555-555-0187} and his is {phone 555-555-0113}
Tel. {phone 020 7946 0958}, room 12
office: {phone 0171 5550199} or mobile {phone 0151 55501234}
fax {phone 01 45 55 01 23} on weekdays from 9 to 5
reach me at {phone 555.555.0175} before 10:30
the old line {phone +44 20 7946 0321} is gone
phone {phone +1 (555) 555-0164}, card {card 4000123412341235}
and {phone +1 (555) 555-0190} the rest of it
ring {phone (555)555-0108} or {phone 5555550126} today
hotel {phone 93 555 01 42} since 2019
support {phone 1-800-555-0199} @ 9:30 or {phone 555-555-0121} @ 10.5
paid with {card 4000 1234 1234 1235} on 2024-05-01
cards {card 4000123412341236} {card 5100123412341237} were refused
the card {card 4000-1234-1234-1239} ends in 1239
account {card 340012341234123} was closed in 2021
of {card 5100123412341234} is the and
number {card 6011 1234 1234 1231}, valid 04/27
amex {card 3400 123412 34123} and 3 others
{card 4000123412341238} was charged 35.00 twice
write to {email jane.doe(at)mail.example.com} now
mail {email j.smith@mailhost} or {email info[at]example.org} for prices
contact {email ann.lee7@example.com} about item 7
from {email root@db-3} at 03:15 today
server {ip 2001:db8::ff00:42:8329} answered after 20 ms
hosts {ip 192.0.2.14} and {ip fe80::1} are down since 10:30
blocked {ip 198.51.100.7:8080} for 3 days
to {ip 203.0.113.9} the and
route {ip 2001:db8:0:1::5} via {ip 192.0.2.1} with metric 100
in 1998 there were 1,250 of them and in 2004 only 830
from 10 to 12 people came, 3 left at 10:45
version 2.0. was followed by 2.1 and 3.0.14
licensed under CC BY-NC 4.0. or the Apache License, Version 2.0.
on 2024-05-01 and 12/05/2024 and 01.05.2024 it rained
between 1914-1918 and 1939-1945 the paper was closed
it costs $1,299.00 or 35.50 a month, 24/7
the book ISBN 978-3-16-148410-0 has 320 pages
a total of 10 000 000 votes, 1 234 567 of them late
numbers 1 2 3 4 5 6 7 8 9 10 in a row
order A-10293 of 20240501 weighs 12.5 kg
stamp 1714550400 and 1714550460 in seconds
at 52.5200 13.4050 and 48.8566 2.3522 on the map
token = "9f0c7ab1d24e5f6a7b8c9d0e1f2a3b4c5d6e7f80" of the
key EXAMPLE7KEY4NOT2REAL and password=0a1b2c3d4e5f6a7b here
id 123e4567-e89b-12d3-a456-426614174000 was deleted
follow @jane and @team2 for 50% off @ 3pm
image@2x.png has 640x480 pixels and 16:9
pi is 3.14159265358979 and e is 2.718281828459045
section 4.2.1 and 4.2.1.3 of part 7
scores 3-2 1-0 2-2 and 4:1 after 90+3 minutes
the table | 12 | 140 | 3.5 | 2010 | 88 |
population 83 000 000 in 2010 and 84 358 845 in 2023
bus 100 at 7:05 7:25 7:45 and 8:05 from stop 3
rooms 101 102 103 and 204-207 on floor 2
""".strip().split("\n")

_MARKED = re.compile(r"\{(\w+) ([^}]*)\}")
_SPACE = r"\x20\x09-\x0D"
# Words that can be personal data, found in one pass from word to word.
_CANDIDATE = re.compile(rf"(?<![^{_SPACE}])(?:(?![(\[]at[)\]])[^{_SPACE}0-9@])*+(?:[0-9@]|[(\[]at[)\]])[^{_SPACE}]*+")
_HINT = re.compile(r"[0-9@]|[(\[]at[)\]]")
_BEFORE = re.compile(rf"([^{_SPACE}]{{1,20}})[{_SPACE}]+\Z")

_EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(int(d) for d in digits[::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """The name in front of an at sign reaches back to the last address or at sign."""
    free = 0
    for host in _EMAIL_HOST.finditer(text):
        low = max(free, text.rfind("@", free, host.start()) + 1)
        before = text[low:host.start()]
        name = len(before) - len(before.rstrip(_EMAIL_NAME))
        if name:
            yield host.start() - name, host.end()
            free = host.end()
        else:
            free = host.start() + 1


def patterned(text: str) -> list[Span]:
    """Personal data in regular form, by start, then kind.

    Each kind is matched from left to right without overlaps.  An IP address has no part over
    255, a card number 12 to 19 digits and a right check digit, a phone number a plus sign and
    9 to 15 digits."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p) <= 3 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in m[0].split(".")))]
    for kind, pattern, least, most in (("card", _CARD, 12, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                found.append((kind, *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


# A chain is a stretch of candidate words: the place of each one, and its features.
Chain = tuple[list[tuple[int, int]], list[list[str]]]
_LEAD = re.compile(r"[A-Za-z0-9+(@:]")
_TAIL = re.compile(r"[^A-Za-z0-9)]+\Z")
_FEATURES = 9


def _core(text: str, start: int, end: int) -> tuple[int, int]:
    """A word without the punctuation around it."""
    first = _LEAD.search(text, start, end)
    if not first:
        return start, end
    last = _TAIL.search(text, first.start() + 1, end)
    return first.start(), last.start() if last else end


def _shape(word: str) -> tuple[str, str, int]:
    """Letters as a, digit runs as 9 or by length, and the number of digits."""
    plain = re.sub(r"[^\W\d_]+", "a", word[:80])
    return (re.sub(r"[0-9]+", "9", plain), re.sub(r"[0-9]+", lambda m: str(min(len(m[0]), 20)), plain),
            sum(map(len, re.findall(r"[0-9]+", word))))


def chains(text: str) -> Iterator[Chain]:
    """Stretches of words that can be personal data, with the shapes of words and neighbours."""
    def closed(places: list[tuple[int, int]]) -> Chain:
        before = _BEFORE.search(text, max(0, places[0][0] - 40), places[0][0])
        known = [("", "", 0), *(_shape(text[a:b]) for a, b in places), ("", "", 0)]
        rows = []
        for left, own, right in zip(known, known[1:], known[2:]):
            rows.append([f"form {own[0]}", f"runs {own[1]}", f"digits {min(own[2], 20)}",
                         f"left {left[1]}", f"right {right[1]}", f"both {own[1]} {right[1]}", f"back {left[1]} {own[1]}",
                         f"groups {own[0]} {min(own[2], 20)}", ""])
        rows[0][-1] = "word " + (before[1].lower().strip(".,:;") if before else "")
        return places, rows

    places: list[tuple[int, int]] = []
    stop = 0
    for word in _CANDIDATE.finditer(text):
        if places and text[stop:word.start()].strip(" \t\n\v\f\r"):
            yield closed(places)
            places = []
        places.append(_core(text, *word.span()))
        stop = word.end()
    if places:
        yield closed(places)


# Labels: 0 outside, then first and further words of each kind.
LABELS = 1 + 2 * len(KINDS)
_ALLOWED = np.array([[b == 0 or b % 2 == 1 or a in (b - 1, b) for b in range(LABELS)] for a in range(LABELS)])
_BARRED = -1e4


@dataclass
class ShapeModel:
    numbers: dict[str, int]  # of the features seen in training; 0 stands for all others
    weights: np.ndarray  # feature x label
    moves: np.ndarray  # label x next label

    def scores(self, rows: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        """Label scores of chains, padded to the longest, and the length of each."""
        lengths = np.array([len(r) for r in rows])
        ids = np.zeros((len(rows), lengths.max(), _FEATURES), np.int64)
        for i, row in enumerate(rows):
            ids[i, :len(row)] = [[self.numbers.get(f, 0) for f in word] for word in row]
        return self.weights[ids].sum(axis=2), lengths

    def labels(self, rows: list[list[list[str]]]) -> list[list[int]]:
        """The best labels of each chain (Viterbi), many chains of similar length at a time."""
        out: list[list[int]] = [[] for _ in rows]
        order = sorted(range(len(rows)), key=lambda i: len(rows[i]))
        at = 0
        while at < len(order):
            size = max(1, min(4096, 65536 // len(rows[order[at]])))
            part = order[at:at + size]
            while len(rows[part[-1]]) > 2 * len(rows[part[0]]):
                part.pop()
            at += len(part)
            own, lengths = self.scores([rows[i] for i in part])
            best = own[:, 0] + _START
            back = np.zeros(own.shape, np.int8)
            for t in range(1, own.shape[1]):
                through = best[:, :, None] + self.moves
                back[:, t] = through.argmax(axis=1)
                best = np.where((t < lengths)[:, None], through.max(axis=1) + own[:, t], best)
            last = best.argmax(axis=1)
            for i, n, label, steps in zip(part, lengths.tolist(), last.tolist(), back):
                path = [label]
                for t in range(n - 1, 0, -1):
                    path.append(int(steps[t, path[-1]]))
                out[i] = path[::-1]
        return out


_START = np.array([0 if b == 0 or b % 2 else _BARRED for b in range(LABELS)], float)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train(lines: list[str], steps: int = 300, rate: float = 0.1, decay: float = 0.02) -> ShapeModel:
    """Fit the field to lines in which personal data is marked as {kind text}, by gradient
    ascent on the likelihood of all their chains with a penalty on large weights."""
    rows, gold = [], []
    for line in lines:
        text, marks, at = "", [], 0
        for m in _MARKED.finditer(line):
            text += line[at:m.start()]
            marks.append((KINDS.index(m[1]), len(text), len(text) + len(m[2])))
            text, at = text + m[2], m.end()
        text += line[at:]
        for places, words in chains(text):
            rows.append(words)
            gold.append([next((1 + 2 * k + (not text[a:start].strip(" (") == "") for k, a, b in marks
                               if a <= start < b), 0) for start, _ in places])
    numbers = {f: i + 1 for i, f in enumerate(sorted({f for r in rows for w in r for f in w}))}
    model = ShapeModel(numbers, np.zeros((len(numbers) + 1, LABELS)), np.where(_ALLOWED, 0.0, _BARRED))
    n, width = len(rows), max(map(len, rows))
    filled = np.arange(width) < np.array([len(r) for r in rows])[:, None]
    ids = np.zeros((n, width, _FEATURES), np.int64)
    right = np.zeros((n, width, LABELS))
    for i, (row, labels) in enumerate(zip(rows, gold)):
        ids[i, :len(row)] = [[numbers[f] for f in w] for w in row]
        right[i, np.arange(len(row)), labels] = 1
    seen_moves = np.einsum("nta,ntb->ab", right[:, :-1], right[:, 1:])
    speed = [np.zeros_like(model.weights), np.zeros_like(model.moves)]
    for _ in range(steps):
        own, _lengths = model.scores(rows)
        ahead, behind = np.zeros_like(own), np.zeros_like(own)
        ahead[:, 0] = own[:, 0] + _START
        for t in range(1, width):
            step = _log_sum(ahead[:, t - 1, :, None] + model.moves, 1) + own[:, t]
            ahead[:, t] = np.where(filled[:, t, None], step, ahead[:, t - 1])
        for t in range(width - 2, -1, -1):
            step = _log_sum(model.moves + (own[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(filled[:, t + 1, None], step, 0)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        chance = np.exp(ahead + behind - total) * filled[:, :, None]
        pairs = np.exp(ahead[:, :-1, :, None] + model.moves + (own + behind)[:, 1:, None, :] - total[..., None])
        error = right - chance
        slope = np.zeros_like(model.weights)
        for k in range(_FEATURES):
            np.add.at(slope, ids[:, :, k], error)
        slope[0] = 0
        for value, g, pace in ((model.weights, slope, speed[0]),
                               (model.moves, (seen_moves - (pairs * filled[:, 1:, None, None]).sum((0, 1))) * _ALLOWED, speed[1])):
            g = g - decay * np.where(value > _BARRED / 2, value, 0)
            pace += g * g
            value += rate * g / np.sqrt(pace + 1e-8)
    return model


def learned(texts: list[str], model: ShapeModel) -> list[list[Span]]:
    """Spans that the field labels in each text."""
    own = [(i, chain) for i, text in enumerate(texts) for chain in chains(text)]
    out: list[list[Span]] = [[] for _ in texts]
    for (i, (places, _)), labels in zip(own, model.labels([rows for _, (_, rows) in own])):
        for (start, end), label in zip(places, labels):
            if label and label % 2:
                out[i].append((KINDS[label // 2], start, end))
            elif label:
                out[i][-1] = (*out[i][-1][:2], end)
    return out


def find_private(text: Column, model: ShapeModel) -> Column:
    """Array of personal data (``kind``, ``start``, ``end``) by start, then kind.

    ``learned`` is false for what the fixed patterns find.  The field only adds to that: what
    overlaps a patterned span is left out."""
    @F.arrow_udf(SPANS)
    def found(texts: pa.Array) -> pa.Array:
        plain = [t if t and _HINT.search(t) else "" for t in texts.to_pylist()]
        rows = []
        for fixed, more in zip(map(patterned, plain), learned(plain, model)):
            new = []
            if more:
                ends = np.array(sorted(b for _, _, b in fixed))
                starts = np.array(sorted(a for _, a, _ in fixed))
                # A span is free if as many patterned ones end before it as begin before its end.
                new = [s for s in more
                       if np.searchsorted(ends, s[1], "right") == np.searchsorted(starts, s[2], "left")]
            both = sorted([(*s, False) for s in fixed] + [(*s, True) for s in new],
                          key=lambda s: (s[1], KINDS.index(s[0])))
            rows.append([dict(zip(("kind", "start", "end", "learned"), s)) for s in both])
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                                  ("learned", pa.bool_())])))

    return found(text)


@F.arrow_udf(StringType())
def masked(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Texts with each piece of personal data replaced by its kind, as in <phone>."""
    out = []
    for text, spans in zip(texts.to_pylist(), found.to_pylist()):
        at, parts = 0, []
        for s in spans or []:
            if s["start"] >= at:
                parts += [text[at:s["start"]], f"<{s['kind']}>"]
            at = max(at, s["end"])
        out.append(text if text is None else "".join([*parts, text[at:]]))
    return pa.array(out, pa.string())


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and checksum of the patterned spans, and all
    spans as kind:start:end."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = docs.select("doc_id", find_private(F.col("text"), train(EXAMPLES)).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    fixed = found.select("doc_id", "spans", F.filter("spans", lambda s: ~s["learned"]).alias("fixed"))
    return fixed.select(
        "doc_id", *map(number, KINDS),
        F.sha2(listed(F.col("fixed")).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
