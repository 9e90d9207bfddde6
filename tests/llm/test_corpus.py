"""Near duplicates, decontamination, token files, packing, scores, chats and the pipeline."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from viewlapse.llm import chat, decontamination, near_duplicates, packing, records, suffix_tree
from viewlapse.llm.queries import near_duplicate_classes, tokenizer_definition
from viewlapse.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", "\n \n", "one", "one", "It's  odd \n\nspaced\ttext 12", "x " * 1500, "end\n", "a  <|endoftext|>  b<|endoftext|>c"]


def prose(seed, count=60):
    """Made-up words, so that two seeds share hardly any run of them."""
    rng = random.Random(seed)
    return [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randint(0, 400)}" for _ in range(count)]


def altered(words, seed, changes):
    rng, out = random.Random(seed), list(words)
    for _ in range(changes):
        out[rng.randrange(len(out))] = "changed"
    return " ".join(out)


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def classes_by_hand(texts):
    sets = []
    for text in texts:
        words = WORD.findall(text or "")
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root, links = list(range(len(texts))), [0] * len(texts)
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links[i] += 1
            links[j] += 1
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    return [(i, root[i], links[i]) for i in range(len(texts))]


@pytest.mark.parametrize("block_rows", [near_duplicates.BLOCK_ROWS, 4])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)
    texts = ODD + [" ".join(prose(1))] * 6 + [altered(prose(1), s, 1) for s in range(15)] + [altered(prose(s % 4), s, s % 5) for s in range(30)]
    found = near_duplicates.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == classes_by_hand(texts)


def test_near_duplicates_of_repeated_keys_and_nothing(spark):
    rows = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (1, "other words here"), (None, "a b c d e f")], "doc_id long, text string")
    assert sorted((r.n_links, r.class_id) for r in near_duplicates.near_duplicates(rows).collect()) == [(0, 1), (2, 1), (2, 1), (2, 1)]
    assert near_duplicates.near_duplicates(rows.limit(0)).count() == 0


def test_near_duplicates_without_keys(spark):
    whole, near = " ".join(prose(1)), altered(prose(1), 3, 1)
    rows = [(None, whole), (None, near), (None, near), (None, "something else altogether"), (4, " ".join(prose(2))), (4, altered(prose(2), 3, 1))]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"k": F.lit("x"), "text_hash": F.lit(0)})
    found = near_duplicates.near_duplicates(frame).collect()
    assert sorted((r.n_links, r.class_id or 0) for r in found) == [(0, 0), (1, 4), (1, 4), (2, 0), (2, 0), (2, 0)]


def test_near_duplicates_of_all_documents(spark, sf_dir):
    documents = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    sizes, holders = {}, {}
    for key, text in documents:
        words = WORD.findall(text or "")
        grams = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        sizes[key] = len(grams)
        for gram in grams:
            holders.setdefault(gram, []).append(key)
    shared = Counter(pair for keys in holders.values() for pair in itertools.combinations(sorted(keys), 2))
    linked = [pair for pair, n in shared.items() if n >= 0.8 * (sizes[pair[0]] + sizes[pair[1]] - n)]
    want = Counter(key for pair in linked for key in pair)
    found = {r.doc_id: r for r in near_duplicate_classes(spark, sf_dir).collect()}
    assert len(found) == len(documents) and all(r.n_links <= want[key] for key, r in found.items())
    assert sum(r.n_links for r in found.values()) >= 0.99 * 2 * len(linked) > 0
    assert sum(found[a].class_id == found[b].class_id for a, b in linked) >= 0.99 * len(linked)


def test_bands_reach_the_recall():
    bands, rows = near_duplicates.choose_bands(0.8, 0.999, 512)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999 and bands * rows <= 512


def test_common_subsequence():
    def by_hand(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            last = row[:]
            for j, y in enumerate(b):
                row[j + 1] = last[j] + 1 if x == y != 0 else max(last[j + 1], row[j])
        return row[-1]
    rng = np.random.default_rng(0)
    for _ in range(200):
        a, b = rng.integers(0, 6, rng.integers(1, 90)), rng.integers(0, 6, rng.integers(1, 90))
        assert decontamination.common_subsequence(a, b) == by_hand(a.tolist(), b.tolist())


def test_leaks_and_clean_texts(spark):
    items = [prose(100 + i, 40) for i in range(6)]
    loose = [w if i % 4 else "swapped" for i, w in enumerate(items[2][:-8])]
    texts = [" ".join(prose(1, 200) + items[0] + prose(2, 100)), " ".join(items[1]).upper(), " ".join(prose(3, 50) + loose[:24] + items[2][24:]),
             *[" ".join(prose(s, 300)) for s in range(10, 40)], None, "", "short"]
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)] + [(7, None), (8, "")], "item_id long, text string")
    found = decontamination.find_leaks(table(spark, texts), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 0), (1, 1), (2, 2)]
    blocks = decontamination.find_leaks(table(spark, texts), benchmark, settings=decontamination.Settings(block_items=3))
    assert sorted((r.doc_id, r.item_id) for r in blocks.collect()) == [(0, 0), (1, 1), (2, 2)]
    assert decontamination.find_leaks(table(spark, texts), benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(table(spark, []), benchmark).count() == 0


def encode(name, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]


def test_records_round_trip(spark):
    path = scratch_path(spark, "records")
    records.write_records(table(spark, ODD), path, tokenizer_definition("word_bpe_49k.json"), 2)
    rows = records.read_records(spark, path).orderBy("key").collect()
    want = encode("word_bpe_49k.json", ODD)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == want
    assert [r.start for r in rows] == [0, *itertools.accumulate(map(len, want))][:-1]
    index = spark.read.parquet(f"{path}/index").where("key = 5").head()
    files = {os.path.basename(r.path): bytes(r.content) for r in spark.read.format("binaryFile").load(f"{path}/data").collect()}
    assert records.parse(files[index.file], index.offset)[1].tolist() == want[5]
    broken = bytearray(files[index.file])
    broken[index.offset + 25] ^= 1
    with pytest.raises(ValueError, match="payload"):
        records.parse(bytes(broken), index.offset)


def test_record_files_stay_small(spark, monkeypatch):
    monkeypatch.setattr(records, "FILE_BYTES", 4000)
    largest = []
    for copies in (40, 400):
        path = scratch_path(spark, "records")
        records.write_records(table(spark, [" ".join(prose(s)) for s in range(copies)]), path, tokenizer_definition("word_bpe_49k.json"), 2)
        index = spark.read.parquet(f"{path}/index")
        assert index.count() == copies
        largest.append(index.groupBy("file").agg(F.sum("bytes").alias("n")).agg(F.max("n")).head()[0])
    assert largest[1] < 3 * largest[0]


def best_fit_by_hand(lengths, capacity):
    """How many sequences best-fit decreasing needs, one piece after the other."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [gap for gap in gaps if gap >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - length)
    return len(gaps)


def test_packing_keeps_every_token(spark):
    texts = ODD + [" ".join(prose(s, 3 + 9 * s)) for s in range(30)]
    packed = packing.pack(table(spark, texts), tokenizer_definition("byte_bpe_50k.json"), 2, 64).collect()
    want = encode("byte_bpe_50k.json", texts)
    whole = {i: [] for i in range(len(texts))}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole[r.doc_id]) and (r.piece == 0 or r.length == 64)
        whole[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert list(whole.values()) == want
    used = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 64 and len(used) <= math.ceil(sum(map(len, want)) / 64) * 1.1 + 1
    assert len(used) == best_fit_by_hand([r.length for r in packed], 64)
    assert packing.pack(table(spark, []), tokenizer_definition("byte_bpe_50k.json"), 2, 64).count() == 0


def test_word_scores_and_probabilities(spark):
    texts = ODD + [" ".join(prose(s, 80)).title() for s in range(20)]
    documents = table(spark, texts)
    rows = suffix_tree.score_texts(documents, documents.where("doc_id % 3 > 0"), frequent_words=50).orderBy("doc_id").collect()
    tokens = [[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + ["\n"] for t in texts]
    seen = Counter(w for i, words in enumerate(tokens) if i % 3 for w in words)
    total = sum(seen.values())
    for r, words in zip(rows, tokens):
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(seen[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in words))
        assert r.score < 0
    counts = suffix_tree.count_symbols(documents.select(F.col("text").alias("t"))).where("kind = 1")
    tree = suffix_tree.grow_tree(counts)
    for context in (b"\n\n\n\n\n", b"d a12", b"zzzzz"):
        windows = np.array([int.from_bytes(context + bytes([last]), "big") for last in range(256)], np.uint64)
        assert (10 ** tree.log_probability(windows)).sum() == pytest.approx(1)
    nothing = suffix_tree.score_texts(documents, documents.limit(0)).collect()
    assert all(r.train_tokens == 0 and r.n_known == 0 and r.score < 0 for r in nothing)


def test_scores_use_the_whole_tree_whatever_is_held(spark):
    documents = table(spark, ODD + [" ".join(prose(s, 80)) for s in range(20)])
    learned = documents.where("doc_id % 3 > 0")

    def scores(most_entries):
        settings = suffix_tree.Settings(least_count=3, least_gain=1.0, most_entries=most_entries)
        return [r.score for r in suffix_tree.score_texts(documents, learned, settings=settings).orderBy("doc_id").collect()]
    whole = scores(1_000_000)
    for most_entries in (600, 100):
        assert scores(most_entries) == pytest.approx(whole, rel=1e-9)


def test_cheapest_repair():
    def cost(roles, path):
        total, before = 0.0, 0
        for role, after in zip(roles, path):
            total, before = total + chat.step(before, role, after)[0], after
        return total + chat.INSERT * len(chat.closing(before))
    for roles in itertools.chain.from_iterable(itertools.product(range(4), repeat=n) for n in (1, 2, 3, 4)):
        best = min(cost(roles, path) for path in itertools.product((1, 2, 3), repeat=len(roles)))
        for cut in {0, len(roles) // 2}:
            parts = [list(roles[:cut]), list(roles[cut:])] if cut else [list(roles)]
            borders = chat.border_roles([chat.segment_costs(part) for part in parts])
            path = [r for part, a, b in zip(parts, borders, borders[1:]) for r in chat.repair_segment(part, a, b)]
            assert cost(roles, path) == best


def test_rendered_chats(spark):
    # Made-up conversations, some with broken turn order.
    turns = spark.createDataFrame(
        [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c"), (1, 2, "assistant", "c"), (2, 0, "assistant", "x"), (3, 0, None, None), (None, None, None, None)],
        "conv_id long, turn long, role string, text string")
    for segment in (chat.SEGMENT, 1):
        text = {r.conv_id: r.text for r in chat.join_chats(chat.format_chats(turns, segment=segment)).collect()}
        assert text[1] == "<|user|>\na\nb<|end|>\n<|assistant|>\nc<|end|>\n"
        assert text[2] == "<|user|>\n<|end|>\n<|assistant|>\nx<|end|>\n"
        assert text[3] == text[None] == "<|user|>\n<|end|>\n<|assistant|>\n<|end|>\n"
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_pipeline_with_shared_and_missing_ids(spark, tmp_path):
    item = prose(500, 40)
    secret = "ab12" * 8  # made up for this test
    texts = [(1, prose(0, 120)), (1, prose(1, 120)), (1, prose(1, 120)), (None, prose(2, 120)), (None, prose(2, 120)),
             (None, prose(3, 60) + item), (None, prose(4) + ["token", "=", secret]), (2, prose(0, 120))]
    docs = spark.createDataFrame([(i, " ".join(t), "en", "s", len(" ".join(t))) for i, t in texts],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    kept = sorted((r.doc_id or 0, r.text) for r in docs.collect())
    assert kept == sorted([(1, " ".join(prose(0, 120))), (1, " ".join(prose(1, 120))), (0, " ".join(prose(2, 120))), (0, " ".join(prose(4)) + " <secret>")])
    packed = corpus_pipeline.packed_sequences(spark, docs, str(tmp_path))
    assert sorted(r.doc_id or 0 for r in packed.where("piece = 0").collect()) == [0, 0, 1, 1]


def test_pipeline_stages(spark, tmp_path):
    item = prose(500, 40)
    secret = "ab12" * 8  # made up for this test
    texts = [" ".join(prose(s, 120)) for s in range(8)] + [" ".join(prose(0, 120)), " ".join(prose(9, 60) + item), f"{' '.join(prose(10))} token = {secret} end", None, "123 456"]
    rows = [(i, t, "en", "s", len(t or ""), "more") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _secrets string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = [{*range(11)}, {*range(8), 9, 10}, {*range(8), 10}, {*range(8), 10}]
    for (_, stage), want in zip(corpus_pipeline.STAGES[:-1], kept):
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "_secrets"]
        assert {r.doc_id for r in docs.select("doc_id").collect()} == want
    last = docs.where("doc_id = 10").head()
    assert secret not in last.text and last.n_chars == len(last.text)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == kept[-1]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_items_of_every_length_are_found(spark):
    lengths = [60, 130, 300, 600, 1000, 2000]
    items = [" ".join(prose(100 + n, n)) for n in lengths]
    texts = [" ".join([*prose(s, 150 + 7 * s), item, *prose(50 + s, 90)]) for s, item in enumerate(items)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(table(spark, texts + [" ".join(prose(9, 3000))]), benchmark)
    assert sorted((row["doc_id"], row["item_id"]) for row in found.where("overlap = 1").collect()) == [(i, i) for i in range(len(lengths))]
    assert found.where("doc_id <> item_id").count() == 0
