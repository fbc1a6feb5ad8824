"""Licence phrases and templates against plain searches; all texts are made up or altered for the tests."""

import random
import re

from demandcast.llm import license_scan
from demandcast.llm.license_texts import PHRASES, TEMPLATES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def phrase_places(text, phrases):
    words = words_of(text)
    return [
        (at, label) for phrase, label in phrases for at in range(len(words)) if words[at : at + len(words_of(phrase))] == words_of(phrase)
    ]


def test_phrases_are_found_at_every_place(spark):
    rng = random.Random(4)
    pieces = "cc by CC-BY general public license General Public licences all rights reserved. the all ALL rights é à,by 4 \n".split(" ")
    texts = [" ".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(200)]
    texts += [None, "", "cc by " * 50_000, "...", "x" * 500_000, texts[0], texts[0]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS labels", "2 AS score")
    for phrases in [PHRASES, [("cc by cc by", "twice"), ("by", "one"), ("all rights", "two"), ("", "none"), ("by cc", "x")]]:
        got = {r.doc_id: r for r in license_scan.scan_licenses(rows.repartition(3), phrases=phrases).collect()}
        assert len(got) == len(texts)
        for number, text in enumerate(texts):
            row = got[number]
            places = phrase_places(text, [p for p in phrases if p[0]])
            starts = [at for at, _ in places]
            assert row.n_words == len(words_of(text))
            assert (row.n_phrases, row.first_word, row.last_word) == (len(places), min(starts, default=None), max(starts, default=None))
            assert row.phrase_labels == sorted({label for _, label in places})
            assert set(row.phrase_labels) <= set(row.labels) and 0 <= row.score <= 1
    assert license_scan.scan_licenses(rows.limit(0)).count() == 0


def test_matching_statistics_are_the_longest_matches():
    rng = random.Random(9)
    for _ in range(60):
        texts = [" ".join(rng.choice("abc") for _ in range(rng.randrange(1, 12))) for _ in range(4)]
        automaton = license_scan.TemplateAutomaton([], [("t", t) for t in texts], 1)
        letters = [rng.choice("abc") for _ in range(30)]
        known = {w: n for n, w in enumerate(automaton.words.tolist())}
        hashed, _ = license_scan._words(license_scan.pa.array([" ".join(letters)]))
        for at, (length, state) in enumerate(automaton.statistics([known.get(w, -1) for w in hashed.tolist()]), 1):
            fits = [n for n in range(1, at + 1) if any(f" {' '.join(letters[at - n : at])} " in f" {t} " for t in texts)]
            assert length == max(fits, default=0)
            ends = {(n, e) for n, t in enumerate(texts) for e in range(length, len(t.split()) + 1) if length and t.split()[e - length : e] == letters[at - length : at]}
            assert set(automaton.places[state]) == ends


def test_altered_licences_are_found_and_other_text_is_not(spark):
    rng = random.Random(6)
    rows, wanted = [], {}
    for label, wording in TEMPLATES:
        words = wording.split()
        damaged = [w for n, w in enumerate(words) if n % 17 != 8]  # made up: some words are missing
        for body in (words, damaged):
            before = [rng.choice("of the in software and".split()) for _ in range(40)]
            wanted[len(rows)] = label, len(words_of(" ".join(before)))
            rows.append((len(rows), " ".join([*before, "Zq.", *body, "qz", *before])))
    plain = len(rows)
    rows.append((plain, "the license of the software is in the use of this and copies of it " * 30))
    rows.append((plain + 1, "Permission is hereby granted " + "x " * 50 + "free of charge to any person"))
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for number, (label, before) in wanted.items():
        span = next(s for s in got[number].spans if s.label == label)
        assert label in got[number].labels and abs(span.first_word - before - 1) <= 1
        assert got[number].score >= 0.7
    assert all(got[n].score == 1 for n in list(wanted)[::2])
    assert got[plain].labels == [] and got[plain + 1].labels == []


def test_chains_cover_each_template_word_once():
    assert license_scan.chain_matches([(0, 0, 5), (3, 3, 6), (30, 9, 4)], 12) == (9, 0, 8)
    assert license_scan.chain_matches([(0, 10, 5), (6, 0, 5), (12, 5, 5)], 12) == (10, 6, 16)
    assert license_scan.chain_matches([], 12) == (0, 0, 0)
