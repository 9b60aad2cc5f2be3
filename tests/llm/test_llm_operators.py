"""The training-data operators on small invented rows, against plain versions of what they compute."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyweave.llm import (decontaminate, language, licenses, mixing, nearest, queries, repeated_lines, repeated_passages,
                            simhash, token_files, url_rules)

DOCS = "doc_id long, text string, lang string, source string, fp string, id long, hash long"


def documents(spark, texts, **columns):
    """Documents with the given texts; ``fp``, ``id`` and ``hash`` clash with names used inside the operators."""
    rows = [(i, t, columns.get("lang", {}).get(i), columns.get("source", {}).get(i), "x", 7, None)
            for i, t in (texts.items() if isinstance(texts, dict) else enumerate(texts))]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, words, vocabulary=4000):
    """Invented prose of made-up words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def smallest_reachable(ids, linked):
    """Connected groups by repeated relabelling."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


# --- URLs

@pytest.mark.parametrize("url, expected", [
    ("http://a.Example.ORG/en/7?x", ("a.example.org", "/en/7", "org/", "allow")),
    ("http://example.org/en/12", ("example.org", "/en/12", "example.org/en/1", "block")),
    ("http://notexample.org/es/", ("notexample.org", "/es/", "org/", "allow")),
    ("x://b.com/de/1#/fr/", ("b.com", "/de/1", "com/de/", "block")),
    ("http://example.org", ("example.org", "", None, "allow")),
    ("https://casino-x.net/a", ("casino-x.net", "/a", None, "block")),
    ("no scheme", ("", "", None, "allow")), ("", ("", "", None, "allow")), (None, ("", "", None, "allow")),
])
def test_url_rules(spark, url, expected):
    pages = spark.createDataFrame([(1, url, "x"), (1, url, "y")], "page_id long, url string, rule string")
    found = url_rules.judge_urls(pages, queries.SITE_RULES).collect()
    assert [tuple(row)[1:] for row in found] == [expected] * 2


# --- Language

def test_language_of_held_out_texts(spark):
    letters = {"aa": "abcde", "ab": "abcdf", "xx": "uvwxy", "xy": "uvwxz"}
    rng, rows, langs = random.Random(3), {}, {}
    for i, lang in enumerate(itertools.islice(itertools.cycle(letters), 400)):
        rows[i] = " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30))
        langs[i] = lang
    docs = documents(spark, rows, lang=langs)
    model = language.fit_languages(docs.where("doc_id % 5 <> 0"))
    assert model.families == [["aa", "ab"], ["xx", "xy"]]
    right = [model.predict(rows[i])[0] == langs[i] for i in range(0, 400, 5)]
    assert np.mean(right) > 0.97
    odd = documents(spark, [None, "", "12 -", "abcde abcde", "abcde " * 300_000])
    found = odd.select(language.predicted_language(F.col("text"), model).alias("p")).select("p.*").collect()
    assert [r.lang for r in found] == ["und", "und", "und", "aa", "aa"]
    assert all(0 <= r.score <= 1 for r in found)


def test_language_without_labels(spark):
    model = language.fit_languages(documents(spark, ["some text", None]))
    assert model.predict("some text") == ("und", 0.0)


def test_copies_do_not_crowd_out_a_language(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcde ", k=60)) for _ in range(40)] + ["".join(rng.choices("uvwxy ", k=60)) for _ in range(40)]
    langs = ["aa"] * 40 + ["xx"] * 40
    docs = documents(spark, texts + texts[:1] * 20_000, lang=dict(enumerate(langs + ["aa"] * 20_000)))
    model = language.fit_languages(docs, sample_per_language=30)
    assert [model.predict(t)[0] for t in texts] == langs


# --- Near duplicates

def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    texts = [None, "", " \n", "One", "one", "a\u00a0b c D", "A B"]
    for seed in range(12):
        words = prose(seed, 400).split()
        texts += [" ".join(words), " ".join(words[:200] + ["other"] + words[201:]), " ".join(words + ["end"])]
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    linked = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    assert {i: r.fp % (1 << 64) for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == smallest_reachable(prints, linked)
    kept = simhash.drop_near_duplicates(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in found.values()}


def test_parts_miss_no_close_pair(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(40)}
    prints |= {p ^ sum(1 << b for b in rng.sample(range(64), k)) for p in list(prints) for k in (1, 2, 3, 4)}
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(sorted(prints))]
    found = simhash.linked_fingerprints(spark.createDataFrame(rows, "id long, fp long")).select("a", "b").collect()
    close = {frozenset((a, b)) for (a, p), (b, q) in itertools.combinations(enumerate(sorted(prints)), 2)
             if (p ^ q).bit_count() <= 3}
    assert {frozenset(r) for r in found} == close


# --- Licences

def test_licences_inside_long_texts(spark):
    notices = dict(licenses.NOTICES)
    texts = [None, "", "mit license", "Released under the MIT license",
             prose(1, 3000) + "\nLicensed under the Apache License, Version 2.0.\n" + prose(2, 70_000),
             prose(3, 500) + " " + notices["GPL-3.0-or-later"].replace("useful", "handy") + " " + prose(4, 10),
             "released under some other license"]
    found = {(r.doc_id, r.license): r for r in licenses.license_matches(documents(spark, texts)).collect()}
    assert set(found) == {(2, "MIT"), (3, "MIT"), (4, "Apache-2.0"), (5, "GPL-3.0-or-later")}
    assert found[4, "Apache-2.0"].start == 3000 and found[5, "GPL-3.0-or-later"].containment < 1


def test_licences_are_told_from_their_relatives(spark):
    notices = dict(licenses.NOTICES)
    names = ["GPL-2.0-or-later", "GPL-3.0-or-later", "LGPL-2.1-or-later", "AGPL-3.0-or-later", "BSD-2-Clause", "BSD-3-Clause"]
    texts = [f"{prose(i, 20)} {notices[name]} {prose(i, 9)}" for i, name in enumerate(names)]
    texts += ["This work is licensed under the GNU General Public License, version 2.", notices["GPL-3.0-or-later"].replace("3", "4")]
    found = {(r.doc_id, r.license) for r in licenses.license_matches(documents(spark, texts)).collect()}
    assert found == {*enumerate(names), (6, "GPL-2.0")}


def test_short_licence_notices(spark):
    texts = ["(c) Somebody. All rights reserved.", "MIT License", "# SPDX-License-Identifier: MIT", "all rights", "License",
             "SPDX-License-Identifier: GPL-2.0-or-later"]
    found = {(r.doc_id, r.license, r.start) for r in licenses.license_matches(documents(spark, texts)).collect()}
    assert found == {(0, "All rights reserved", 2), (1, "MIT", 0), (2, "MIT", 0), (5, "GPL-2.0-or-later", 0)}


# --- Repeated passages

def test_repeated_passages_match_all_runs(spark):
    passages = [prose(100 + i, n) for i, n in enumerate((49, 50, 51, 66, 120))]
    texts = {i: f"{prose(i, i % 7)} {passages[i % 5]} {prose(50 + i, i % 11)} {passages[(i * 3) % 5]}" for i in range(14)}
    texts |= {20: None, 21: "", 22: "short", 23: prose(7, 60) + " " + prose(7, 60)}
    holders = defaultdict(set)
    for i, text in texts.items():
        words = (text or "").split()
        for at in range(len(words) - 49):
            holders[" ".join(words[at:at + 50])].add((i, at))
    expected = defaultdict(set)
    for places in holders.values():
        if len({i for i, _ in places}) > 1:
            for i, at in places:
                expected[i, i == min(places)[0]].update(range(at, at + 50))
    found = defaultdict(set)
    for r in repeated_passages.repeated_passages(documents(spark, texts)).collect():
        found[r.doc_id, r.first].update(range(r.start, r.stop))
    assert found == expected and 23 not in {i for i, _ in found}
    cut = {r.doc_id: r.text for r in repeated_passages.cut_repeated_passages(documents(spark, texts)).collect()}
    assert cut[0] == texts[0] and cut[20] is None and all(sum(p in (t or "") for t in cut.values()) == 1 for p in passages[1:])


# --- Token files

def test_token_files_round_trip(spark, scratch):
    definition = queries.read_tokenizer()
    tokenizer = Tokenizer.from_str(definition)
    texts = {5: "b c", 3: None, 9: "", 1: "It's\na test,  with\n\n\ngaps. Über çé! 中文 x", 7: "word " * 50_000, 8: " a", 2: "a\u00a0 b."}
    token_files.write_token_files(documents(spark, texts), f"{scratch}/files", definition, block_bytes=64)
    found = {r.doc_id: r for r in token_files.token_file_index(spark, f"{scratch}/files").collect()}
    start = 0
    for doc_id, text in sorted(texts.items()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert token_files.read_token_ids(spark, f"{scratch}/files", doc_id) == [ids]
        start += len(ids)
    assert token_files.read_token_ids(spark, f"{scratch}/files", 4) == []


def test_texts_with_paragraphs_are_encoded_by_piece():
    definition = queries.read_tokenizer()
    encoder, tokenizer = token_files.Encoder(definition), Tokenizer.from_str(definition)
    encoder.encode(["One paragraph.\n\nAnd  another one!!"])
    assert {"paragraph", "another", "one!!"} <= encoder.pieces.keys()
    parts = ["a", " été", "12", "...", "'s", " ", " ", "\n", "\n\n", "\t", "\r\n", "\u00a0", "<|endoftext|>", "x,", "中文", "\n\n\n"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]  # made-up mixtures of words and gaps
    plain = [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts) == plain


# --- Nearest neighbours

def test_nearest_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = {i: v.tolist() for i, v in enumerate(rng.normal(size=(600, 16)))}
    vectors |= {i: vectors[100] for i in range(300, 330)} | {400: None, 450: [0.0] * 16, 500: [float("nan")] * 16, 510: [None] * 16}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in nearest.nearest_neighbours(rows, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    usable = {i: np.array(v, np.float32).astype(float) for i, v in vectors.items() if i not in (400, 450, 500, 510)}
    hits = []
    for q in (i for i in usable if i % 50 == 0):
        cosine = {i: float(v @ usable[q] / np.linalg.norm(v) / np.linalg.norm(usable[q])) for i, v in usable.items() if i != q}
        best = sorted(cosine, key=lambda i: (-round(cosine[i], 12), i))[:5]
        hits += [i in dict(found[q]) for i in best]
        assert len(found[q]) == 5 and all(abs(cosine[i] - score) < 1e-12 for i, score in found[q])
    assert np.mean(hits) >= 0.9 and [i for i, _ in found[100]] == [300, 301, 302, 303, 304]
    assert set(found) == {i for i in usable if i % 50 == 0}


def test_vectors_of_other_lengths_cost_only_themselves(spark):
    rng = np.random.default_rng(3)
    vectors = dict(enumerate(rng.normal(size=(40, 4)).tolist())) | {40: [1.0] * 5, 50: [1.0, 2.0], 51: [2.0, 1.0]}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    found = defaultdict(set)
    for r in nearest.nearest_neighbours(rows, F.col("vec_id") % 10 == 0).collect():
        found[r.query_id].add(r.vec_id)
    assert set(found) == {0, 10, 20, 30, 50} and found.pop(50) == {51}
    assert all(len(near) == 5 and max(near) < 40 for near in found.values())


# --- Benchmark items

def test_benchmark_items_inside_documents(spark):
    items = {0: prose(1, 40), 1: prose(2, 9), 2: None, 3: "", 4: "only three words"}
    nearly = items[0].split()
    nearly[38] = "changed"
    texts = [prose(3, 5000) + " " + items[0].upper() + " " + prose(4, 50), " ".join(nearly), prose(5, 100) + items[1][:20],
             None, "", "Only three words!", items[1] + " x"]
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontaminate.contained_items(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 0), (5, 4), (6, 1)}
    assert [r.doc_id for r in decontaminate.drop_contaminated(documents(spark, texts), benchmark).orderBy("doc_id").collect()] == [2, 3, 4]


def test_short_benchmark_items_inside_long_documents(spark):
    items = {0: "Paris", 1: "the red fox", 2: "four words and more", 3: "five words and some more", 4: "?"}
    texts = ["x " * 3000 + "The red, fox ran", "the red old fox", "in Paris: four words and more", "four words and", "Parisian",
             "five words and some more.", "fox", None]
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontaminate.contained_items(documents(spark, texts), benchmark).collect()
    plain = {i: re.findall(r"\w+", t.lower()) for i, t in items.items()}
    expected = {(d, i) for d, text in enumerate(texts) if text for i, item in plain.items() if item
                if any(run == item for run in _runs(re.findall(r"\w+", text.lower()), len(item)))}
    assert {(r.doc_id, r.item_id) for r in found} == expected == {(0, 1), (2, 0), (2, 2), (5, 3)}


def _runs(words, size):
    return [words[i:i + size] for i in range(len(words) - size + 1)]


# --- Repeated lines

def test_repeated_lines(spark):
    long = prose(9, 300)
    near = long.replace(long.split()[150], "other", 1)
    texts = [f"Page 1 of 7\n{long}\n\nonly here", f"page 2  of 9!\n{near}\n---\n---", None, "", "Page 3 of 1"]
    close = repeated_lines.repeated_lines(documents(spark, texts)).collect()
    assert {(r.doc_id, r.line): (r.kept_doc_id, r.kept_line) for r in close} == {(1, 1): (0, 1)}
    kept = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(documents(spark, texts)).collect()}
    assert kept == {0: texts[0], 1: "page 2  of 9!\n---\n---", 2: None, 3: "", 4: "Page 3 of 1"}


def test_short_lines_with_changed_words(spark):
    texts, rng, letters = [], random.Random(4), str.maketrans("0123456789", "abcdefghij")
    for i, size in enumerate([5, 6, 9, 10, 14, 25, 40, 50, 80, 120] * 6):
        line = prose(1000 + i, size).translate(letters)
        words = line.split()
        for place in rng.sample(range(size), size // 5):
            words[place] = "changed"
        texts += [line, " ".join(words)]
    found = repeated_lines.repeated_lines(documents(spark, texts)).collect()
    assert {(r.doc_id, r.kept_doc_id) for r in found} == {(i + 1, i) for i in range(0, len(texts), 2)}


def test_other_numbers_make_other_lines(spark):
    texts = ["1997 12 403\nOslo 1997 12 403\nprinted on page 7\nChapter 12\nChapter 112",
             "2004 87 651\nOslo 2004 87 651\nprinted on page 9\nChapter 13\nChapter 113\nchapter 12:", "1997, 12, 403"]
    found = repeated_lines.repeated_lines(documents(spark, texts)).collect()
    assert {(r.doc_id, r.line): (r.kept_doc_id, r.kept_line) for r in found} == {(1, 5): (0, 3), (2, 0): (0, 0)}


def test_lines_match_all_pairs(spark):
    rng = random.Random(8)
    lines = [prose(2000 + i % 40, 4 + i % 40 % 12, 50).split() for i in range(160)]
    for line in lines:
        for _ in range(rng.randrange(4)):
            line[rng.randrange(len(line))] = rng.choice(["12", "13", "other"])
    found = {r.doc_id: r.kept_doc_id for r in repeated_lines.repeated_lines(documents(spark, map(" ".join, lines))).collect()}
    close = [(a, b) for a, b in itertools.combinations(range(len(lines)), 2)
             if word_edits(lines[a], lines[b]) <= 0.2 * max(len(lines[a]), len(lines[b])) + 1e-9]
    groups = smallest_reachable(range(len(lines)), close)
    assert len(close) > 50 and found == {i: first for i, first in groups.items() if i != first}


def test_only_runs_of_like_lines_are_compared(spark):
    like = prose(5, 30)
    texts = [f"{prose(3000 + i, 15)} a phrase that many lines share {prose(4000 + i, 15)}" for i in range(40)]
    docs = documents(spark, [*texts, like, f"{like} more"])
    packed = repeated_lines.packed_runs(docs, 3, 0.8)
    lines = {r.id for r in repeated_lines.shared_runs(packed, 0.8).collect()}
    assert len(lines) == 2
    assert {(r.doc_id, r.kept_doc_id) for r in repeated_lines.repeated_lines(docs).collect()} == {(41, 40)}


def test_long_lines_that_share_a_phrase_do_not_meet(spark):
    phrase = prose(7, 30)
    texts = [f"{prose(5000 + i, 60)} {phrase} {prose(6000 + i, 60)}" for i in range(70)]
    docs = documents(spark, [*texts, f"{texts[0]} more"])
    runs = repeated_lines.shared_runs(repeated_lines.packed_runs(docs, 3, 0.8), 0.8)
    assert runs.select("id").distinct().count() > 60  # a small sketch can't tell long lines apart
    sketches = repeated_lines.with_wide_sketches(repeated_lines.coded_lines(docs)).drop("text")
    runs = runs.join(sketches, "id")
    pairs = repeated_lines.meeting_lines(runs, runs, F.col("a.id") < F.col("b.id"), 0.8)
    assert pairs.distinct().count() == 1
    assert {(r.doc_id, r.kept_doc_id) for r in repeated_lines.repeated_lines(docs).collect()} == {(70, 0)}


def word_edits(a, b):
    """The edit distance of two lists of words, row by row."""
    row = list(range(len(b) + 1))
    for i, word in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, other in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (word != other))
    return row[-1]


def test_cuts_leave_columns_of_any_name(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = documents(spark, [text, text]).selectExpr("*", "1 AS _doc_id", "2 AS _surplus", "3 AS _cuts")
    for cut in (repeated_lines.drop_repeated_lines, repeated_passages.cut_repeated_passages):
        rows = cut(docs).orderBy("doc_id").collect()
        assert [(r.text, r._doc_id, r._surplus, r._cuts) for r in rows] == [(text, 1, 2, 3), ("", 1, 2, 3)]


# --- Mixing

def test_mix_reaches_its_targets(spark):
    texts = {i: prose(i, 5 + i % 40) for i in range(3000)} | {3000: None, 3001: ""}
    source = {i: (None, "a", "b", "c")[min(i % 7, 3)] for i in texts}
    docs = documents(spark, texts, source=source)
    rows = mixing.mixing_plan(docs, queries.weigh_sources).collect()
    size = Counter()
    for r in rows:
        size[r.source] += r.size
    target = {r.source: r.target for r in rows}
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(r.copies <= 2 and r.target <= 2 * r.source_size for r in rows)
    for name in size:
        assert sum(r.size * r.copies for r in rows if r.source == name) == pytest.approx(target[name], rel=0.1)
    mixed = Counter(r.doc_id for r in mixing.mix(docs, queries.weigh_sources).collect())
    assert mixed == Counter({r.doc_id: r.copies for r in rows if r.copies})


# --- All operators

def test_empty_tables(spark, scratch):
    empty = documents(spark, ["x"]).where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    token_files.write_token_files(empty, f"{scratch}/none", queries.read_tokenizer())
    results = [url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string"), queries.SITE_RULES),
               simhash.near_duplicate_groups(empty), licenses.license_matches(empty), repeated_passages.repeated_passages(empty),
               token_files.token_file_index(spark, f"{scratch}/none"), nearest.nearest_neighbours(vectors, F.col("vec_id") > 0),
               decontaminate.contained_items(empty, items), repeated_lines.repeated_lines(empty),
               mixing.mixing_plan(empty, queries.weigh_sources)]
    assert [r.count() for r in results] == [0] * len(results)


def test_repeated_rows_and_missing_ids(spark):
    text = prose(1, 80)
    rows = [(1, text), (1, text), (None, text), (2, text), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("s"))
    assert Counter(r.component_id for r in simhash.near_duplicate_groups(docs).collect()) == {1: 4, None: 1}
    assert Counter(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == {1: 2, None: 2}
    assert {(r.doc_id, r.first) for r in repeated_passages.repeated_passages(docs).collect()} == {(1, True), (2, False)}
    assert {(r.doc_id, r.line) for r in repeated_lines.repeated_lines(docs).collect()} == {(2, 0)}
    assert len(mixing.mixing_plan(docs, queries.weigh_sources).collect()) == len(rows)
    assert len(licenses.license_matches(docs).collect()) == 0


def test_corpus_pipeline(spark):
    import corpus_pipeline

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    index = corpus_pipeline.run(spark, tables).orderBy("start").collect()
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).count()
    assert 0.5 * docs < len(index) and len({r.doc_id for r in index}) < docs
    assert [r.start for r in index] == [0, *itertools.accumulate(r.n_tokens for r in index)][:-1]


def test_corpus_without_known_languages(spark):
    import corpus_pipeline

    docs = documents(spark, ["some text", "één", "12 -", "", None])
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {0, 1}
