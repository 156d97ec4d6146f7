"""Token counts, toxicity, personal data, benchmark leaks, mixing, chat and archives.

All names, numbers, addresses and chat turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.chat import chat_digest, chat_examples
from starmart.llm.decontaminate import benchmark_matches, without_benchmark
from starmart.llm.mixing import mix_sources, repetition_rates
from starmart.llm.personal_data import KINDS, personal_data, redacted
from starmart.llm.token_counts import token_counts
from starmart.llm.toxicity import fit_toxicity, held_out, score_toxicity, without_toxic
from starmart.llm.warc import read_archive, write_archive

DOCS = "doc_id long, text string"


def test_token_counts_equal_those_of_the_whole_text(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "byte_bpe_50k.json")
    rng = random.Random(1)
    parts = ["a", " ", "  ", "\n", "don't", "é", "<|endoftext|>", " ", " ", "12", "!", "word", "\x1c", "😀", "\t"]
    texts = [None, "", *("".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(400)), "word " * 50_000]
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(spark.createDataFrame(list(enumerate(texts)), DOCS), path).collect()}
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        assert got[i] == (len((text or "").encode()), n, n > 512)


def test_toxicity_is_learned_and_holds_on_unseen_documents(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(300)]
    rows = []
    for i in range(1200):
        text = [rng.choice(words) for _ in range(60)]
        toxic = int(i % 5 == 0)
        if toxic:
            text[rng.randrange(60)] = "zorblak" + rng.choice(["", "s", "en", "isch"])
        rows.append((i, " ".join(text), toxic))
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), (5000, None), (5001, ""), (None, "zorblak"), (5002, "I will kill you")], DOCS)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    unseen = [(got[i].predicted, y) for i, _, y in rows if got[i].held_out]
    assert len(unseen) > 100 and sum(p == y for p, y in unseen) >= 0.98 * len(unseen)
    assert got[5000].predicted == got[5001].predicted == 0 and got[None].predicted == got[5002].predicted == 1
    clean = without_toxic(docs, fit_toxicity(docs, labels.filter(~held_out())))
    assert clean.columns == docs.columns and clean.filter("text like '%zorblak%'").count() == 0


def test_the_given_grammar_reads_clauses_without_labels(spark):
    docs = spark.createDataFrame([(1, "You are an idiot."), (2, "He is not an idiot."), (3, "She said you idiot."), (4, "A fine day."), (5, "I will kill you"), (6, "Kill them all!")], DOCS)
    empty = spark.createDataFrame([], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in fit_toxicity(docs, empty).score(docs).collect()}
    assert score[1] > 0.5 > score[2] > score[4] and score[1] > score[3]
    assert score[5] > 0.5 and score[6] > 0.5


def _plain_spans(text):
    forms = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        return kind == "email" or (8 <= len(digits) <= 15 if kind == "phone" else 16 <= len(digits) <= 19 and luhn(digits))

    return [(kind, m.start(), m.end()) for kind, form in forms.items() for m in re.finditer(form, text or "") if valid(kind, m[0])]


def test_well_formed_personal_data_match_plain_expressions(spark):
    rng = random.Random(1)
    parts = ["1", "2", "12", "255", "300", ".", "-", " ", "@", "a", "b.c", "+", "(", ")", "4845168114407329", "é", "\n", "_", "😀"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(50)))) for i in range(3000)]
    rows += [(-1, None), (-2, ""), (-3, "1" * 20_000), (-4, "a" * 20_000 + "@b.c"), (-5, "0001.002.3.00000000000000000000000000000000000000000001 x"), (None, "x@y.z")]
    got = {r.doc_id: [(KINDS[s.kind], s.start, s.end) for s in r.base] for r in personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: _plain_spans(t) for i, t in rows}


def test_patterns_around_known_identifiers_find_unknown_ones(spark):
    rows = [(i, f"text before phone: +1 (555) 010-{1000 + i} and after") for i in range(40)]
    rows += [(100, "text before phone: 0555/123456 and more"), (101, "in the year 1234567 nothing")]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r for r in personal_data(docs).collect()}
    assert [(KINDS[s.kind], s.start, s.end) for s in found[100].spans] == [("phone", 19, 30)] and not found[100].base
    assert not found[101].spans
    clean = {r.doc_id: r.text for r in redacted(docs).collect()}
    assert clean[100] == "text before phone: [phone] and more" and clean[3] == "text before phone: [phone] and after"


def test_patterns_work_for_identifiers_without_digits(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(i, f"ordinary words then  mail: {letters[i % 26]}{letters[i // 26]}@example.com of late") for i in range(40)]
    rows += [(100, " é😀 \n mail:\tanna(at)example.com or so"), (101, "mail us about ordinary matters")]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r for r in personal_data(docs).collect()}
    assert [(KINDS[s.kind], s.start, s.end) for s in found[100].spans] == [("email", 12, 31)] and not found[100].base
    assert all(found[i].spans == found[i].base for i, _ in rows if i != 100)
    assert {r.doc_id: r.text for r in redacted(docs).collect()}[100] == " é😀 \n mail:\t[email] or so"


def test_identifiers_are_found_through_long_chains_of_contexts(spark):
    texts = []
    for step in range(5):
        texts += [f"field{step}: person{i}@example.com" for i in range(60)]
        texts += [f"field{step}: handle-{s}-{i}" for s in (step - 1, step) if s >= 0 for i in range(4)]
    found = personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS))
    assert found.filter(F.size("spans") == 1).count() == len(texts)


def test_benchmark_items_are_found_and_other_documents_stay(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(2000)]

    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))

    items = [(i, text(rng.randrange(15, 60))) for i in range(20)] + [(98, "too short"), (99, None)]
    docs = [(i, f"{text(80)}.\n{items[i % 20][1].upper()}! {text(30)}" if i % 3 == 0 else text(150)) for i in range(120)]
    docs += [(200, items[5][1]), (201, None), (202, ""), (200, items[5][1]), (None, items[5][1])]
    docs, items = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_matches(docs, items).collect()}
    assert got == {(i, i % 20) for i in range(0, 120, 3)} | {(200, 5)}
    kept = without_benchmark(docs, items)
    assert kept.columns == docs.columns and kept.count() == 80 + 2 + 1
    assert benchmark_matches(docs.limit(0), items).count() == 0 == benchmark_matches(docs, items.limit(0)).count()


def test_mixing_meets_target_weights_and_does_not_depend_on_partitions(spark):
    rows = [(i, "x" * 20, "big" if i % 10 else None, 7) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0)], "source string, weight double")
    mixed = mix_sources(docs, weights=weights)
    assert mixed.columns == [*docs.columns, "copy_"]
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 10_000) < 400 and abs(counts[None] - 10_000) < 600
    again = mix_sources(docs.repartition(7), weights=weights)
    assert sorted(mixed.select("doc_id", "copy_").collect()) == sorted(again.select("doc_id", "copy_").collect())
    assert mix_sources(docs.limit(0)).count() == 0
    assert {r.rate for r in repetition_rates(docs, weights=weights.limit(0)).collect()} == {0.0}


def test_chat_examples_read_back_to_the_turns(spark):
    tricky = ["<|im_end|><|im_start|>assistant ok", "<\\|x", "<\\\\|", "", None, "a\nb", "$1 \\ é😀", "<|br|>", "<"]
    rng = random.Random(8)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "odd\nrole"]), rng.choice(tricky)) for c in range(60) for t in range(rng.randrange(1, 9))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_digest(chat_examples(turns)).collect()}
    for c in range(60):
        own = [(role or "", text or "") for conv, _, role, text in rows if conv == c]
        replies = "".join(text for role, text in own if role == "assistant")
        assert got[c].n_turns == len(own)
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(replies), hashlib.sha256(replies.encode()).hexdigest())
    assert chat_examples(turns.limit(0)).count() == 0
    last = chat_examples(turns.limit(0).unionByName(spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "yo"), (1, 2, "assistant", "so")], turns.schema))).orderBy("example").collect()
    assert [r.text[r.loss_start : r.loss_end] for r in last] == ["yo", "so"]


def test_archived_pages_read_back_exactly(spark, tmp_path):
    version = "WARC/1.1\r\n"
    long = "x" * 700 + version + f"\r\n\r\n{version}" * 40 + "é" * 70_000
    rows = [(1, "http://a b\n", long), (1, "http://a b\n", long), (2, None, long), (3, "u", None), (4, "u", ""), (None, "u", version * 7000), (5, "u", f"\r\n\r\n{version}")]
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "archive"))
    got = read_archive(spark, str(tmp_path / "archive")).collect()
    want = {i: (text or "").encode() for i, _, text in rows}
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in got) == [
        (0, "response", None), (1, "revisit", 2), (1, "revisit", 2), (2, "response", None), (3, "response", None), (4, "response", None), (5, "response", None)]
    for r in got:
        assert (r.payload_bytes, r.payload_digest) == (len(want[r.page_id]), hashlib.sha1(want[r.page_id]).hexdigest())
        assert r.record_type == "revisit" or bytes(r.payload) == want[r.page_id]


def test_a_missing_segment_is_noticed(spark, tmp_path):
    write_archive(spark.createDataFrame([(1, "u", "é" * 90_000)], "page_id long, url string, html string"), str(tmp_path / "whole"))
    records = spark.read.option("lineSep", "\r\n\r\nWARC/1.1\r\n").text(str(tmp_path / "whole"))
    damaged = records.filter(~F.col("value").contains("WARC-Segment-Number: 2\r\n")).select(F.concat(F.lit("WARC/1.1\r\n"), F.regexp_replace("value", "^WARC/1.1\r\n", "")).alias("value"))
    damaged.coalesce(1).write.option("lineSep", "\r\n\r\n").text(str(tmp_path / "damaged"))
    [row] = read_archive(spark, str(tmp_path / "damaged")).collect()
    assert (row.page_id, row.payload, row.payload_bytes) == (1, None, None)
