"""Operators on documents against plain-Python versions, on rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stationframe.llm import bit_mixing, bpe, license_notices, licenses, mixing, ngram_join, pii, quality_rules, resampling
from stationframe.llm.words import text_blocks

SCHEMA = "doc_id long, text string, lang string, judged string, found int, mix int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, repeats, odd white space, personal data, blanks and a null."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("aeioknrstßé") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    out = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(55, 120))) for _ in range(40)]
    for k in range(12):  # near copies of one text, each with one word changed
        words = out[0].split()
        words[k * 4] = f"Changed{k}"
        out.append(" ".join(words))
    out += [out[1]] * 5 + ["", None, " \n\t ", "one", "ONE", "a b a b a b\na b\n\na b\x0bc", "spam! " * 5000, "x" * 70_000,
                           "write to ann@mail.example or +1 (555) 010-9999, 10.0.0.256 and 10.0.0.1; 4111 1111 1111 1111", "<|endoftext|> é\n\n x"]
    return [(k, t, "en" if k % 3 else None, "old", k, k) for k, t in enumerate(out)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")


def test_text_statistics(documents, rows):
    got = {r.doc_id: tuple(r.s[:5]) for r in documents.select("doc_id", quality_rules.text_statistics(F.col("text")).alias("s")).collect()}
    for k, text, *_ in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeat = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
        assert got[k] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeat))


def test_quality_rules_learn_what_the_labels_show(spark, documents, rows):
    extra = [(1000 + k, " ".join(f"w{k}x{j}###" for j in range(80)), "en", "", 0, 0) for k in range(60)]
    both = documents.union(spark.createDataFrame(extra, SCHEMA))
    marks = labels(spark, [(r[0], 1, 0) for r in rows[:52]] + [(r[0], 0, 0) for r in extra[:40]] + [(None, 0, 0), (3, None, 0)])
    kept = {r.doc_id: r.judged.kept for r in quality_rules.judge(both, quality_rules.fit_quality_rules(both, marks)).collect()}
    assert not any(kept[r[0]] for r in extra) and all(kept[r[0]] for r in rows[:52])
    assert quality_rules.fit_quality_rules(both, labels(spark)) == []


def test_near_duplicates_match_brute_force(spark, documents, rows):
    sets = {}
    for k, text, *_ in rows:
        words = WORD.findall(lower(text))
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = {a: {b for b in sets if a != b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    group = {a: a for a in sets}
    for _ in sets:
        group = {a: min([group[a], *(group[b] for b in links[a])]) for a in sets}
    found = ngram_join.near_duplicates(documents).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {a: (group[a], len(links[a])) for a in sets}
    assert ngram_join.near_duplicates(documents.limit(0)).count() == 0


def test_large_buckets_are_split(monkeypatch, documents):
    want = {tuple(r) for r in ngram_join.near_duplicates(documents).collect()}
    for name, value in (("SMALL_BUCKET", 3), ("BLOCK_ROWS", 4), ("BLOCK_SHINGLES", 300)):
        monkeypatch.setattr(ngram_join, name, value)
    assert {tuple(r) for r in ngram_join.near_duplicates(documents).collect()} == want


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        weights = [int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(weights) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data_spans_match_the_plain_patterns(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice("a1@.+ -()4\n9é𝒳") for _ in range(60)) for _ in range(1500)]
    texts += ["a@b.c_x@d.e", "9" * 50_000 + " 4111 1111 1111 1111", "1.2.3.4" * 900, "+1 (555) 010-1234 " * 900, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in df.select("doc_id", pii.base_spans(F.col("text")).alias("s")).collect():
        want = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, texts[r.doc_id]) if holds(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in r.s] == want


def test_terms_that_reveal_a_value_go(spark, documents):
    # Invented mentions of one address beside an unusual name, each in other words.
    around = [("when", "surely", "on"), ("then", "always", "for"), ("perhaps", "often", "by"), ("the", "never", "at")]
    told = [(5000 + k, f"{a} Quixotel {b} reads quix@mail.example {c} time", "en", "", 0, 0) for k, (a, b, c) in enumerate(around)]
    crowd = [(6000 + k, f"surely the day is long on number{k}", "en", "", 0, 0) for k in range(500)]
    found = {r.doc_id: r for r in pii.find_personal_data(documents.union(spark.createDataFrame(told + crowd, SCHEMA))).collect()}
    for k, _ in enumerate(around):
        text = found[5000 + k].found.text
        assert "Quixotel" not in text and "[EMAIL]" in text and "quix" not in text
    assert found[6001].found.text == crowd[1][1] and found[6001].judged == ""
    assert any(r.text is None and r.found.text is None for r in found.values())


def test_terms_reveal_a_value_from_anywhere_and_despite_copies(spark):
    # Invented: one person, always named in the same words before the address and once far from it.
    told = [f"note{k} Jane Doevitz <jane@mail.example> wrote {'so it goes ' * 30} Farawell topic{k}" for k in range(5)]
    texts = told + told[:1] * 300 + [f"so it goes and Jane wrote number{k}" for k in range(600)]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for r in found.where("doc_id < 305").collect():
        assert "Doevitz" not in r.found.text and "Farawell" not in r.found.text and "so it goes" in r.found.text


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_encoding_matches_the_tokenizers_library(documents, rows):
    tokenizers = pytest.importorskip("tokenizers")
    known = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    definition = bpe.read_definition()
    coded = documents.select("doc_id", bpe.encode(F.col("text"), definition).alias("ids"))
    for r in coded.withColumn("back", bpe.decode(F.col("ids"), definition)).collect():
        assert r.ids == known.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids
        assert r.back == (rows[r.doc_id][1] or "")


def test_new_words_are_merged_together(monkeypatch):
    """5,000 made-up words take few steps, each for all words of one length."""
    tokenizers = pytest.importorskip("tokenizers")
    definition, steps = bpe.read_definition(), []
    known, words = tokenizers.Tokenizer.from_str(definition), bpe.Vocabulary(definition)
    monkeypatch.setattr(words, "rank", lambda *pair: steps.append(pair) or bpe.Vocabulary.rank(words, *pair))
    text = " ".join("".join(random.Random(k).choices("abcdeinorstß", k=3 + k % 8)) for k in range(5000))
    ids = np.frombuffer(words.encode([text])[0], np.int32).tolist()
    assert ids == known.encode(text, add_special_tokens=False).ids
    assert len(steps) < 500


def test_base_scores_follow_word_counts(monkeypatch, documents, rows):
    monkeypatch.setattr(bit_mixing, "FREQUENT", 50)
    texts = {k: [*WORD.findall(lower(t)), None] for k, t, *_ in rows}
    seen = collections.Counter(w for k, words in texts.items() if k % 4 for w in words)
    total, distinct = sum(seen.values()), len(seen)
    for r in bit_mixing.score_documents(documents, F.col("doc_id") % 4 == 0).collect():
        words = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(seen[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in words), rel_tol=1e-9)
        assert r.score < 0


def test_scores_know_the_order_of_words(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("aeiknrst") for _ in range(rng.randint(3, 7))) for _ in range(60)]
    follows = {w: rng.sample(words, 2) for w in words}  # an invented language with two ways to go on after each word
    rows = []
    for k in range(600):
        text = [rng.choice(words)]
        while len(text) < 50:
            text.append(rng.choice(follows[text[-1]]))
        rows.append((k, " ".join(text)))
        if k % 10 == 0:
            rng.shuffle(text)
            rows.append((-k - 1, " ".join(text)))
    got = {r.doc_id: r for r in bit_mixing.score_documents(spark.createDataFrame(rows, "doc_id long, text string"),
                                                            (F.col("doc_id") < 0) | (F.col("doc_id") % 10 == 0)).collect()}
    for k in range(0, 600, 10):
        assert got[k].held_out and got[k].score > 0.6 * got[-k - 1].score and got[k].score > 0.8 * got[k].base_score
        assert math.isclose(got[k].base_score, got[-k - 1].base_score)


def test_chances_of_all_next_bytes_add_up_to_one():
    rng = np.random.default_rng(3)
    codes = bit_mixing.byte_codes(rng.integers(0, 1000, 256))
    mixer = bit_mixing.Mixer(codes, rng.integers(-60, 60, (bit_mixing.PREDICTORS, 1 << 12)).astype(np.int8))
    context = np.repeat(rng.integers(0, 1 << 63, (bit_mixing.PREDICTORS, 1)).astype(np.uint64), 256, axis=1)
    sizes, bit, gate, _, level = mixer.combine(np.arange(256, dtype=np.uint8), context, np.full(256, 2))
    logs = mixer.logs[2 * (gate * bit_mixing.LEVELS + level) + bit]
    assert math.isclose((10 ** np.add.reduceat(logs, np.cumsum(sizes) - sizes)).sum(), 1)


def test_first_bits_after_a_context_lie_beside_each_other():
    codes, places = bit_mixing.byte_codes(np.ones(256)), 1 << 20
    context = np.random.default_rng(4).integers(0, 1 << 63, (bit_mixing.PREDICTORS, 256)).astype(np.uint64)
    context[:] = context[:, :1]
    sizes, owner, _, at = bit_mixing.bits(codes, np.arange(256, dtype=np.uint8), context, places)
    first = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner] < 6
    for place in at:
        assert len(np.unique(place[first])) == 63 and len(np.unique(place[first] // 64)) == 1
        assert len(np.unique(place)) == 255 and 0 <= place.min() and place.max() < places


def most_memory(run) -> tuple:
    """What ``run`` returns, and the most MB it held at once."""
    tracemalloc.start()
    try:
        return run(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_counting_bits_holds_little_beside_its_tables():
    rng = np.random.default_rng(5)
    texts = pa.array(["".join(map(chr, rng.integers(97, 123, 2_000))) for _ in range(400)])  # letters drawn for the test
    codes, seen = bit_mixing.byte_codes(np.ones(256)), np.zeros((bit_mixing.PREDICTORS, 1 << 17), np.int32)
    _, mb = most_memory(lambda: bit_mixing.add_bits(seen, texts, codes))
    assert (seen.sum(axis=1) == 8 * 400 * 2_001).all()
    assert mb < 40


def test_signing_many_texts_holds_few_words_at_a_time():
    rng = np.random.default_rng(6)
    texts = pa.array([" ".join(map(str, rng.integers(0, 5_000, 400))) for _ in range(2_000)])  # numbers drawn for the test
    signed, mb = most_memory(lambda: ngram_join.signature(texts))
    assert signed.field("n").to_pylist() == [396] * 2_000
    assert mb < 12


def test_comparing_a_large_family_holds_few_counts_at_a_time():
    n, width = 3_000, 40
    values = np.arange(n * width, dtype=np.uint64).reshape(n, width)
    values[:, :38] = values[::30, :38].repeat(30, axis=0)  # 30 texts each share 38 of 42 shingles
    (_, links, root), mb = most_memory(lambda: ngram_join._exact_block(
        np.arange(n), np.zeros(n, int), np.ones(n, int), values.ravel(), np.arange(n + 1) * width))
    assert (links == 29).all() and (root == np.arange(n) // 30 * 30).all()
    assert mb < 60


def test_contexts_hold_only_what_comes_before_in_the_same_text():
    def read(*texts):
        (_, block), = text_blocks(pa.array(texts))
        data, text, context, gate = bit_mixing.contexts(block)
        return [(bytes(data[text == k]), context[:, text == k].T.tolist(), gate[text == k].tolist()) for k in range(len(texts))]

    texts = ["one two  three", "", "a", " two", "one two  thirty\n"]
    together = read(*texts)
    assert together == [read(t)[0] for t in texts]
    assert together[0][1][:12] == together[4][1][:12] and together[0][1][12] != together[4][1][12]


def test_rates_meet_the_targets(spark):
    members = spark.createDataFrame([(100 + k % 7, [0.9, 0.1] if k % 4 else [0.2, 0.8]) for k in range(400)], "tokens long, shares array<double>")
    steps = mixing.fit_rates(members, [0.5, 0.5])
    kept = members.withColumn("r", mixing.rate(F.col("shares"), steps))
    a, b, low, high = kept.agg(*(F.sum(F.col("tokens") * F.col("r") * F.col("shares")[k]) for k in (0, 1)), F.min("r"), F.max("r")).first()
    assert abs(a - b) < 0.01 * (a + b) and 0 <= low < high <= 1


def test_scarce_domains_are_repeated_and_no_document_is_lost(spark):
    members = spark.createDataFrame([(100, [0.1, 0.9, 0.0] if k % 100 == 0 else [0.99, 0.01, 0.0]) for k in range(1000)], "tokens long, shares array<double>")
    rates = mixing.fit_rates(members, [0.6, 0.2, 0.2])  # the third domain has no documents
    read = members.withColumn("n", mixing.repeats(F.col("shares"), rates))
    a, b, low = read.agg(*(F.sum(F.col("n") * F.col("shares")[k]) for k in (0, 1)), F.min("n")).first()
    assert abs(b / (a + b) - 0.25) < 0.001 and low > 0.999999


def test_rates_are_those_of_plain_least_squares(spark):
    rng = np.random.default_rng(5)
    shares, tokens = rng.dirichlet((0.3, 0.3, 0.3), 200), rng.integers(50, 150, 200)
    members = spark.createDataFrame([(int(t), [float(v) for v in s]) for t, s in zip(tokens, shares)], "tokens long, shares array<double>")
    fitted = mixing.fit_rates(members, [0.7, 0.2, 0.1], tolerance=1e-6)
    have = tokens @ shares
    target = np.array([0.7, 0.2, 0.1]) * (have / [0.7, 0.2, 0.1]).max()
    pull = np.zeros(3)  # where no rate meets zero on the way, the fitted ones are those of least change
    for _ in range(20_000):
        pull -= 0.5 * ((tokens * np.maximum(0, 1 + shares @ pull)) @ shares - target) / have
    rates = fitted.apply(shares)
    assert np.allclose((tokens * rates) @ shares, target, rtol=1e-5) and (rates >= 0).all()
    assert np.allclose(rates, np.maximum(0, 1 + shares @ pull), atol=1e-3)


def test_mix_of_odd_and_empty_tables(spark, documents, rows):
    out = mixing.mixed(documents, *mixing.fit_mix(documents, labels(spark, [(k, 1, 0) for k in range(30)])))
    assert out.count() == len(rows) and out.where("mix.rate < 0 or mix.rate > 1 or mix.rate is null").count() == 0
    assert mixing.mixed(documents.limit(0), *mixing.fit_mix(documents.limit(0), labels(spark))).count() == 0


def test_largest_is_exact(spark):
    values = [random.Random(k).gauss(0, 1) for k in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (0, 1, 700, 2999, 4000):
        assert sorted(r.v for r in resampling.largest(df, "v", k, few=50).collect()) == sorted(sorted(values, reverse=True)[:k])


def test_resampling_prefers_texts_like_the_good_ones(spark, documents, rows):
    junk = spark.createDataFrame([(2000 + k, "|| ## " * 60 + str(k), "en", "", 0, 0) for k in range(60)], SCHEMA)
    marks = labels(spark, [(k, 1, 0) for k in range(30)] + [(2000 + k, 0, 0) for k in range(30)])
    drawn = {r.doc_id for r in resampling.resample(documents.where("doc_id < 52").union(junk), marks).collect()}
    assert len(drawn) == 56 and sum(k < 52 for k in drawn) >= 48


def test_toxic_documents_do_not_raise_the_number_drawn(spark, documents):
    marks = labels(spark, [(k, 1, int(k >= 10)) for k in range(40)])
    assert resampling.resample(documents.where("doc_id < 40"), marks).count() == 10


def test_licences_come_from_the_file_or_the_nearest_directory(spark):
    files = spark.createDataFrame([
        (1, "LICENSE", "Released under the MIT License."), (2, "a/LICENSE.txt", "Licensed under the Apache License, Version 2.0.\nmore"),
        (3, "a/b/c.txt", "nothing here"), (4, "d/e.txt", None), (5, "a/own.txt", "text\nLicensed under CC BY-NC 4.0."),
        (6, None, "plain"), (7, "a/talk.txt", "we spoke of a license to fish yesterday")], "doc_id long, path string, text string")
    got = {r.doc_id: (r.license, r.stated_in) for r in licenses.covering_licences(files).collect()}
    assert got == {1: ("MIT", "file"), 2: ("Apache-2.0", "file"), 3: ("Apache-2.0", "a"), 4: ("MIT", ""), 5: ("CC-BY-NC-4.0", "file"),
                   6: (None, None), 7: ("Apache-2.0", "a")}


def _commented(text):
    return "/*\n" + "\n".join(f" * {line}".rstrip() for line in text.split("\n")) + "\n */\nint main(void);"


def test_licence_texts_headers_and_tags_are_known(spark):
    """Usual licence files and file headers, with invented names."""
    texts = {name: max((t for n, t in license_notices.NOTICES if n == name), key=len) for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0")}
    owner = "Copyright (c) 2020, Ann Example\nAll rights reserved.\n\n"
    files = [
        ("MIT", "a/LICENSE", "MIT License\n\n" + owner + texts["MIT"]), ("BSD-2-Clause", "b/LICENSE", owner + texts["BSD-2-Clause"]),
        ("BSD-3-Clause", "c/COPYING", owner + texts["BSD-3-Clause"].replace("the copyright holder nor", "Example Inc. nor")),
        ("GPL-3.0", "d/COPYING", "   GNU GENERAL PUBLIC LICENSE\n      Version 3, 29 June 2007\n\n" + owner + "Preamble\n\nThe GNU General Public License is a free, copyleft license."),
        ("MIT", "e/main.c", _commented(owner + texts["MIT"])), ("GPL-3.0", "e/other.c", _commented("Example, a program\n\n" + texts["GPL-3.0"] + "\n\nmore")),
        ("MIT", "e/tag.c", "// SPDX-License-Identifier: MIT\nint x;"), ("MIT OR Apache-2.0", "e/two.c", "/* SPDX-License-Identifier: MIT OR Apache-2.0 */"),
        ("all-rights-reserved", "e/own.c", _commented(owner)), ("BSD-3-Clause", "c/deep/er/file.txt", "inherits"),
        (None, "e/none.txt", "A licence to fish, says the copyright office, costs more every year."), (None, None, None), (None, "LICENSE", "")]
    df = spark.createDataFrame([(k, *f[1:], "other") for k, f in enumerate(files)], "doc_id long, path string, text string, license string")
    assert {r.doc_id: r.license for r in licenses.covering_licences(df).collect()} == {k: f[0] for k, f in enumerate(files)}
    assert licenses.covering_licences(df.limit(0)).count() == 0


def test_digest_of_spans_is_of_kind_and_place(spark, tmp_path):
    spark.createDataFrame([(1, "é ann@mail.example"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in pii.personal_data_spans(spark, str(tmp_path)).collect()}
    assert got[1].spans == "email:2:18" and got[1].base_sha256 == hashlib.sha256(b"email:2:18").hexdigest()
    assert got[2].spans == "" and got[2].n_email == 0
