"""Near copies, repeated strings and passages, and fingerprints against brute force."""

import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from roadflow.llm import chunks, fingerprints, jaccard, suffixes
from roadflow.llm.spans import without_spans

from .conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sets(by_id, n):
    low = {c: c + 32 for c in range(65, 91)}
    out = {}
    for i, t in by_id.items():
        w = WORD.findall((t or "").translate(low))
        out[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    return out


def _groups(sets, percent):
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    return group


def test_components_equal_brute_force(docs, by_id, empty):
    for words, percent in ((3, 90), (5, 80)):
        sets = _sets(by_id, words)
        groups = _groups(sets, percent)
        # Small blocks, so that families are searched in several.
        for block in (1500, 1):
            got = {r[0]: (r[1], r[2]) for r in jaccard.similarity_components(docs, words, percent, block).collect()}
            assert got == {i: (len(sets[i]), groups[i]) for i in sets}
    assert jaccard.similarity_components(empty).count() == 0


def test_similar_sets_share_a_part():
    r = np.random.default_rng(3)
    for similarity in (Fraction(8, 10), Fraction(9, 10)):
        for _ in range(1500):
            size = int(r.integers(1, 200))
            a = np.unique(r.integers(0, 1 << 64, size, np.uint64))
            gone = int(r.integers(0, len(a) // 4 + 1))
            b = np.unique(np.concatenate([a[gone:], r.integers(0, 1 << 64, int(r.integers(0, size // 5 + 1)), np.uint64)]))
            shared = len(np.intersect1d(a, b))
            if len(b) and shared >= similarity * (len(a) + len(b) - shared):
                assert len(np.intersect1d(*(jaccard.part_signatures(x, similarity) for x in (a, b))))


def test_a_common_passage_joins_no_sets():
    r, similarity = np.random.default_rng(5), Fraction(8, 10)
    passage = r.integers(0, 1 << 64, 60, np.uint64)
    common = np.sort(passage)
    sets = [np.unique(np.concatenate([passage, r.integers(0, 1 << 64, 240, np.uint64)])) for _ in range(300)]
    parts = np.concatenate([np.unique(jaccard.part_signatures(x, similarity, common)) for x in sets])
    assert len(np.unique(parts)) > 0.995 * len(parts)
    bits = [jaccard.parity_bits(x) for x in sets]
    assert not any(jaccard.may_be_similar(bits[0], b, 600, similarity) for b in bits[1:])


def test_similar_sets_stay_candidates():
    r = np.random.default_rng(4)
    for similarity in (Fraction(8, 10), Fraction(9, 10)):
        for _ in range(1000):
            a = np.unique(r.integers(0, 1 << 64, int(r.integers(1, 200)), np.uint64))
            gone = int(r.integers(0, len(a) // 4 + 1))
            b = np.unique(np.concatenate([a[gone:], r.integers(0, 1 << 64, int(r.integers(0, len(a) // 5 + 1)), np.uint64)]))
            shared = len(np.intersect1d(a, b))
            if len(b) and shared >= similarity * (len(a) + len(b) - shared):
                common = np.sort(r.choice(a, int(r.integers(0, len(a) + 1)), replace=False))
                assert len(np.intersect1d(*(jaccard.part_signatures(x, similarity, common) for x in (a, b))))
                assert jaccard.may_be_similar(*map(jaccard.parity_bits, (a, b)), len(a) + len(b), similarity)


def test_a_group_gives_no_more_links_than_sets():
    r, similarity = np.random.default_rng(6), Fraction(8, 10)
    sets = []
    for size in (60, 70, 140, 300):  # bits of several widths
        base = r.integers(0, 1 << 64, size, np.uint64)
        sets += [np.unique(np.concatenate([base[k % 4:], r.integers(0, 1 << 64, k % 3, np.uint64)])) for k in range(40)]
    links = jaccard.linked_by_bits(np.array([len(x) for x in sets]), [jaccard.parity_bits(x) for x in sets], similarity)
    assert len(links) < len(sets)
    group = list(range(len(sets)))
    for a, b in links:
        group = [group[a] if g == group[b] else g for g in group]
    for k in range(0, len(sets), 40):
        assert len(set(group[k:k + 40])) == 1
    # A part that all sets share makes a row for each of them, not for each pair.
    names = np.arange(1, 101)
    sent = pa.table({"classes": [names.tobytes()], "counts": [np.ones(100, np.uint32).tobytes()], "names": [bytes(500)]})
    assert jaccard._groups(sent).num_rows == 100


def test_suffix_array_is_in_order():
    r = random.Random(3)
    for _ in range(500):
        x = np.array([r.randint(1, r.choice([1, 2, 5])) for _ in range(r.randint(1, 40))])
        assert suffixes.suffix_array(x).tolist() == sorted(range(len(x)), key=lambda i: x[i:].tolist())


def _without_repeats(by_id, length):
    first, out = {}, {}
    for i in sorted(by_id):
        data = (by_id[i] or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - length + 1):
            if first.setdefault(data[k:k + length], i) < i:
                gone[k:k + length] = True
        out[i] = (bytes(np.frombuffer(data, np.uint8)[~gone]), int(gone.sum()))
    return out


def test_repeated_strings_equal_brute_force(docs, by_id, empty):
    for length in (50, 31):
        cut = without_spans(docs, suffixes.repeated_spans(docs, length))
        got = {r["doc_id"]: (bytes(r["kept"]), r["n_removed"]) for r in cut.collect()}
        assert got == _without_repeats(by_id, length)
    kept = suffixes.drop_repeated_strings(docs)
    assert kept.columns == docs.columns
    assert suffixes.drop_repeated_strings(empty).count() == 0


def test_only_strings_that_differ_around_an_anchor_are_compared():
    text = prose(9, 400)
    ids, texts = pa.array([4, 7, 9]), pa.array([text, text, text[:900] + "!" + text[901:]])
    sent = pa.Table.from_batches(suffixes._messages(50, 1)(iter([pa.record_batch([ids, texts], ["doc_id", "text"])])))
    runs = suffixes._shared(sent).to_pylist()
    # Document 7 loses all its windows by hashes alone; only the changed place needs a look.
    assert {r["doc_id"] for r in runs if r["unsure"]} <= {4, 9}
    assert all(850 - 50 <= r["start"] <= 950 for r in runs if r["unsure"])
    assert sum(r["end"] - r["start"] for r in runs if r["doc_id"] == 7) == len(text) - 49


def test_strings_around_a_common_phrase_are_not_compared():
    texts = [prose(k, 40) + " as far as anyone could tell " + prose(k + 50, 40) for k in range(8)]
    rows = pa.record_batch([pa.array(range(8)), pa.array(texts)], ["doc_id", "text"])
    found = suffixes._shared(pa.Table.from_batches(suffixes._messages(50, 1)(iter([rows]))))
    assert found.num_rows == 0


def test_texts_that_share_an_id_keep_their_own_bytes(spark):
    a, b, c = prose(11, 80), prose(12, 400), prose(13, 300)
    rows = [(1, a + b[:200]), (2, b[:180] + "." + c), (2, a[:120]), (3, c[20:200] + "?" + a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    spans = {r["doc_id"]: r["spans"] for r in suffixes.repeated_spans(docs).collect()}
    assert [(s["start"], s["end"]) for s in spans[2]] == [(0, 180)]
    assert [(s["start"], s["end"]) for s in spans[3]] == [(0, 180), (181, 181 + len(a))]


def test_passages_go_and_other_text_stays(docs, by_id, empty):
    exact = _without_repeats(by_id, 40)
    cut = without_spans(docs, chunks.repeated_passages(docs)).collect()
    assert len(cut) == len(by_id)
    for r in cut:
        assert r["n_removed"] <= exact[r["doc_id"]][1]
        if exact[r["doc_id"]][1] > 250:  # sixty words
            assert r["n_removed"] > 0.5 * exact[r["doc_id"]][1]
    assert chunks.repeated_passages(empty).count() == 0


def test_columns_of_any_name_stay(docs):
    names = ("_id", "spans", "kept", "n_removed", "row")
    more = docs.select("*", *(F.lit(n).alias(n) for n in names))
    out = suffixes.drop_repeated_strings(more)
    assert out.columns == more.columns
    assert {tuple(r) for r in out.select(*names).collect()} == {names}


def test_cuts_move_with_an_insertion():
    data = np.random.default_rng(1).integers(97, 123, 5000).astype(np.uint8)
    ends = {len(data) - e for e in chunks.chunk_ends(data)}
    moved = np.concatenate([np.frombuffer(b"inserted", np.uint8), data])
    assert len(ends & {len(moved) - e for e in chunks.chunk_ends(moved)}) > 0.9 * len(ends)


def test_fingerprints_follow_the_text(docs, by_id):
    rows = fingerprints.with_fingerprint(docs, "text", "f").collect()
    seen = {}
    for r in rows:
        assert r["f"] == sorted(set(r["f"])) and len(r["f"]) <= fingerprints.SIZE
        assert bool(r["f"]) == bool(WORD.search(r["text"] or ""))
        assert seen.setdefault(r["text"] or "", r["f"]) == r["f"]
    base = next(r["doc_id"] for r in rows if r["text"] and "Changed" in r["text"])
    pair = fingerprints.with_fingerprint(docs.where(F.col("doc_id") == base).select(
        "text", F.replace("text", F.lit("Changed"), F.lit("Other")).alias("other")), "text", "a")
    pair = fingerprints.with_fingerprint(pair, "other", "b")
    assert pair.select(fingerprints.likeness(F.col("a"), F.col("b"))).first()[0] > 0.9


def test_a_passage_shared_by_long_texts_is_found_in_place(spark):
    passage = prose(90, 60)
    rows = [(prose(91, 3000) + " " + passage, passage + " " + prose(92, 8000))]
    df = spark.createDataFrame(rows, "x string, y string")
    r = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, "x", "a"), "y", "b").first()
    x, y = dict(zip(r["a_anchors"], r["a_at"])), dict(zip(r["b_anchors"], r["b_at"]))
    moved = [x[h] - y[h] for h in x.keys() & y.keys()]
    assert moved.count(3000) > 20


def test_texts_without_spaces_keep_their_anchors(spark):
    # A made-up text in Chinese characters, with another end and with one more character in front.
    r = random.Random(5)
    text = "".join(chr(0x4E00 + r.randrange(3000)) for _ in range(4000))
    df = spark.createDataFrame([(text, text[:3000] + prose(6, 200)[:1000], "x" + text)], "a string, b string, c string")
    for name in "abc":
        df = fingerprints.with_fingerprint(df, name, f"_{name}")
    ended, moved = df.select(*(fingerprints.likeness(F.col("_a_anchors"), F.col(f"_{c}_anchors")) for c in "bc")).first()
    assert ended > 0.4 and moved > 0.95


def test_edits_use_the_next_document(spark, docs, by_id, scratch):
    import hashlib
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = {r["doc_id"]: r for r in fingerprints.edit_robustness(spark, scratch).collect()}
    order = sorted(by_id)
    for i, following in zip(order, order[1:] + order[:1]):
        own, other = by_id[i] or "", by_id[following] or ""
        n = len(own) // 4
        assert got[i]["n_chars"] == len(own)
        assert got[i]["edited_sha256"] == hashlib.sha256((own[:len(own) - n] + other[:n]).encode()).hexdigest()


def test_shingles_of_slices(texts):
    # A slice of a batch starts inside its buffers.
    whole = pa.array(texts, pa.string())
    for a, b in zip(jaccard.shingle_sets(whole.slice(5), 3), list(jaccard.shingle_sets(whole, 3))[5:]):
        assert a.tolist() == b.tolist()


def test_rows_without_or_with_equal_ids_have_a_successor(spark, scratch):
    rows = [(None, prose(1, 40)), (None, prose(2, 40)), (5, prose(3, 40)), (5, prose(4, 40)), (9, prose(5, 40))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = fingerprints.edit_robustness(spark, scratch).collect()
    assert sorted(r["doc_id"] or 0 for r in got) == [0, 0, 5, 5, 9]
    assert all(0.3 < r["near_edited"] < 1 for r in got)


def test_a_filter_on_what_remains_does_not_cut_twice(docs, capsys):
    suffixes.drop_repeated_strings(docs).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
