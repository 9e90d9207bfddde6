"""Word hashing, language identification, toxicity, quality rules and secrets on small tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from viewlapse.llm import language, quality, secrets, toxicity
from viewlapse.llm.queries import secret_spans
from viewlapse.llm.words import hash_of, split_words, text_buffers

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "one", "a b a b a b a b a b a b", "é x\x85 y\x1cz\x0b\x0cw", "#*$ %&| <> word\nsame\nsame\n same\n\n",
       "x " * 3000, "tail\n", "Ünï 🙂 cödé"]


def table(spark, rows, ddl="doc_id long, text string"):
    return spark.createDataFrame(rows, ddl)


def test_words_match_the_pattern():
    offsets, data = text_buffers(pa.array(ODD))
    rows, hashes, first, end = split_words(offsets, data)
    got = [(int(r), bytes(data[a:b]).decode()) for r, a, b in zip(rows, first, end)]
    assert got == [(i, w) for i, text in enumerate(ODD) for w in WORD.findall(text or "")]
    assert hashes.tolist() == [hash_of(w) for _, w in got]


def made_up_text(seed, alphabet):
    """Invented words over the letters of one made-up language."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(alphabet) for _ in range(rng.randint(2, 6))) for _ in range(40))


def test_language_of_held_out_texts(spark):
    alphabets = {"aa": "aeiokl", "bb": "aeurst", "cc": "жзийкл"}
    rows = [(i, made_up_text(i, alphabets[name]), name) for i, name in enumerate(list(alphabets) * 20)]
    documents = table(spark, rows + [(100, None, "aa"), (101, "text", None)], "doc_id long, text string, lang string")
    profiles = language.learn_profiles(documents)
    assert sorted(profiles) == sorted(alphabets)
    new = [(i, made_up_text(1000 + i, alphabets[name]), name) for i, name in enumerate(list(alphabets) * 5)]
    clash = table(spark, new, "doc_id long, text string, lang_pred string")
    got = {r.doc_id: r for r in language.identify_language(clash, profiles).collect()}
    assert all(got[i].lang_pred == name and 0 < got[i].lang_score <= 1 for i, _, name in new)


def test_language_of_odd_texts(spark):
    documents = table(spark, list(enumerate([None, "", "12 34 !", "z" * 10])))
    assert [r.lang_pred for r in language.identify_language(documents, {}).collect()] == ["und"] * 4
    profiles = language.learn_profiles(table(spark, [(1, "zz zzz", "zz")], "doc_id long, text string, lang string"))
    assert [r.lang_pred for r in language.identify_language(documents, profiles).orderBy("doc_id").collect()] == ["und", "und", "und", "zz"]
    empty = table(spark, [], "doc_id long, text string, lang string")
    assert language.learn_profiles(empty) == {} and language.identify_language(empty, profiles).count() == 0


def test_long_text_counts_like_its_blocks(monkeypatch):
    text = made_up_text(5, "abcd")
    whole = language.gram_counts(text)
    monkeypatch.setattr(language, "BLOCK_CHARS", 50)
    assert all((a == b).all() for a, b in zip(whole, language.gram_counts(text)))


def test_toxicity_finds_held_out_insults(spark):
    def text(i):  # invented words; "grumblefink" is this test's made-up insult
        return made_up_text(i, "abcdefgh") + (" you Grumblefink" if i % 3 == 0 else "")
    rows = [(i, text(i), int(i % 3 == 0)) for i in range(600)]
    weights = toxicity.train(table(spark, rows[:450] + [(-1, None, None), (-2, "x", 5)], "doc_id long, text string, toxic int"))
    assert 0 < len(weights.features) < 5000
    scored = toxicity.score_toxicity(table(spark, [r[:2] for r in rows[450:]] + [(-1, None), (-2, "")]), weights).collect()
    score = {r.doc_id: r.toxic_score for r in scored}
    assert all((score[i] >= 0.7) == bool(label) for i, _, label in rows[450:])
    assert score[-1] == score[-2] and 0 <= score[-1] <= 1
    empty = table(spark, [], "doc_id long, text string, toxic int")
    assert toxicity.score_toxicity(empty, toxicity.train(empty)).count() == 0


def counts_by_hand(text):
    words = WORD.findall(text or "")
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_counts(spark):
    texts = ODD + [" ".join(random.Random(i).choice("abc") for _ in range(60)) for i in range(20)]
    measured = quality.measure(table(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in measured] == [counts_by_hand(t) for t in texts]


def test_binomial_tail(spark):
    cases = [(0, 10), (3, 400), (12, 900), (5, 1000)]
    rows = table(spark, cases, "k long, n long").select("k", "n", quality.binomial_tail(F.col("k"), F.col("n"), 0.02).alias("p")).collect()
    for r in rows:
        assert r.p == pytest.approx(sum(math.comb(r.n, i) * 0.02 ** i * 0.98 ** (r.n - i) for i in range(r.k + 1)), rel=1e-6)


def test_cutoffs_need_evidence(spark):
    def rows(stratum, count):
        return [(stratum, "plain words in a row " * 3, 1)] * count + [(stratum, "## ## ## words", 0)] * 20
    labelled = quality.measure(table(spark, rows("many", 3000) + rows("few", 30) + rows(None, 3000), "lang string, text string, quality int"))
    cutoffs = quality.choose_cutoffs(labelled, "lang", "quality")
    assert {r.stratum for r in cutoffs.collect()} == {"many", None}
    verdicts = quality.apply_cutoffs(labelled, "lang", cutoffs).groupBy("lang", "quality").agg(F.max(F.size("rejected_by")).alias("n")).collect()
    assert {(r.lang, r.quality): r.n > 0 for r in verdicts} == {
        ("many", 1): False, ("many", 0): True, ("few", 1): False, ("few", 0): False, (None, 1): False, (None, 0): True}


def test_cutoffs_of_small_strata(spark):
    def rows(stratum, odd):  # made-up texts: plain ones are good, those with symbols bad, and some good ones are in capitals
        return ([(stratum, "plain words in a row", 1)] * (250 - odd) + [(stratum, "PLAIN WORDS IN A ROW", 1)] * odd
                + [(stratum, "## some ## words", 0)] * 20 + [(stratum, "BAD WORDS IN A ROW", 0)] * 20)
    labelled = quality.measure(table(spark, [row for i in range(4) for row in rows(f"l{i}", 10 * (i == 3))], "lang string, text string, quality int"))
    chosen = {r.stratum: set(r.cutoffs) for r in quality.choose_cutoffs(labelled, "lang", "quality").collect()}
    assert chosen == {"l0": {"symbols", "capitals"}, "l1": {"symbols", "capitals"}, "l2": {"symbols", "capitals"}, "l3": {"symbols"}}
    steps = quality.lowering_steps()
    assert sorted(step for own in steps.values() for step in own) == list(range(1, 3 * len(quality.CUTOFFS) + 1))
    assert all(own == sorted(own, reverse=True) for own in steps.values())


# Credentials in these tests are made up.
LIVE, COPIED = "ab12" * 6, "cd34" * 6


def test_secret_spans_and_owners(spark):
    texts = [f"ü token = \"{LIVE}\" end", f"{COPIED}", f"see {COPIED}", f"or {COPIED} x", None, "", "secret=pass token=abcdef", "PassWord: 'aaaaaa' AKIA" + "B" * 16,
             "secret=token:abcdef"]
    documents = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: [(s.start, secrets.ALWAYS[s.kind].name, s.end, s.live) for s in r.secrets] for r in secrets.scan_secrets(documents).collect()}
    assert found[0] == [(2, "assign", 35, True), (11, "hex", 35, True)]
    assert [found[i][0][3] for i in (1, 2, 3)] == [False] * 3
    assert found[6] == [(12, "assign", 24, True)] and 8 not in found and 4 not in found
    assert [s[1] for s in found[7]] == ["assign", "access"]
    held = secrets.scan_secrets(documents).join(documents, "doc_id")
    clean = {r.doc_id: r.t for r in held.select("doc_id", secrets.redact(F.col("text"), F.col("secrets")).alias("t")).collect()}
    assert clean[0] == "ü <secret>\" end" and clean[1] == COPIED
    assert secrets.scan_secrets(documents.limit(0)).count() == 0


def test_hashes_spread():
    values = np.array([hash_of(str(i)) for i in range(2000)], np.uint64)
    assert len(set(values.tolist())) == 2000
    assert 800 < int((values >> np.uint64(63)).sum()) < 1200


def test_blocks_of_languages_change_nothing():
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(list("abcdefgh "), 400, p=rng.dirichlet(np.ones(9)))) for _ in range(40)]
    profiles = {f"l{i:02}": language.top_grams(text) for i, text in enumerate(texts)}
    whole, parted = language.Matcher(profiles), language.Matcher(profiles, block_languages=7)
    assert [parted.best(text[:200]) for text in texts] == [whole.best(text[:200]) for text in texts]
    assert [parted.best(text)[0] for text in texts] == list(profiles)


BASE = {  # the same kinds as Python patterns
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 1, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}


def spans_by_hand(text):
    found = [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for place, (kind, (pattern, group, least)) in enumerate(BASE.items())
             for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [(name.split(":")[0], name) for _, _, name in sorted(found)]


def test_secret_spans_of_all_documents(spark, sf_dir):
    texts = {row["doc_id"]: row["text"] for row in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    found = secret_spans(spark, sf_dir).collect()
    assert len(found) == len(texts)
    for row in found:
        spans = spans_by_hand(texts[row["doc_id"]])
        assert row["base_sha256"] == hashlib.sha256(",".join(name for _, name in spans).encode()).hexdigest()
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(kind == own for kind, _ in spans) for own in BASE]


def test_very_many_secrets_in_one_text(spark):
    rng = np.random.default_rng(0)
    text = " é ".join(rng.bytes(16).hex() for _ in range(20_000))  # made-up values
    row = secrets.find_candidates(spark.createDataFrame([(text,)], "text string")).head()
    assert [f"hex:{s.start}:{s.end}" for s in row["candidates"]] == [name for _, name in spans_by_hand(text)]


def test_copies_of_a_text_are_one_owner(spark):
    text = f"token = {LIVE}"
    rows = [(i, text, f"s{i}") for i in range(6)] + [(9, f"{text} again", "s9")]
    found = secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == 7 and all(s["live"] for row in found for s in row["secrets"])
