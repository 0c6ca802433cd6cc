"""What each stage of the corpus pipeline keeps and changes, on documents made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from stationframe.llm import bpe, mixing

#: "judged", "mix" and "found" also name columns that the operators add on their way.
SCHEMA = "doc_id long, text string, lang string, n_chars int, judged string, mix int, found int"
STAGES = dict(corpus_pipeline.STAGES)
LETTERS = {"en": "aeionrst", "de": "äöüßchmu", "fr": "éèàçlpqv", "es": "ñáóíbdgz"}


def table(spark, texts, langs=None):
    rows = [(k, t, (langs or {}).get(k), None if t is None else len(t), "old", k, k) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def words(seed, n=100, letters=LETTERS["en"]):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(3, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def apply(spark, tmp_path_factory):
    """Runs a stage by its name, beside a table that marks the given documents as good."""
    def run(stage, documents, good=()):
        folder = str(tmp_path_factory.mktemp("stage"))
        spark.createDataFrame([(k, 1, 0) for k in good], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        return STAGES[stage](spark, documents, folder)
    return run


def test_poor_documents_go(spark, apply):
    good = {k: " ".join(words(k)) for k in range(5)}
    poor = {10: " ".join(words(1, 49)), 11: "the same three " * 40, 12: None, 13: "", 14: " \n "}
    documents = table(spark, good | poor)
    kept = apply("quality rules", documents)
    assert kept.dtypes == documents.dtypes
    assert sorted(kept.collect()) == sorted(documents.where("doc_id < 5").collect())


def test_one_of_each_group_stays(spark, apply):
    texts = {k: " ".join(words(k)) for k in range(4)}
    for k in range(6):  # near copies of one text, each with another word changed
        changed = texts[2].split()
        changed[15 * k] = "changed"
        texts[20 + k] = " ".join(changed)
    texts |= {30: texts[3], 31: texts[3].upper(), 40: None, 41: None, 42: "", 43: " ".join(words(0, 50) + words(9, 50))}
    documents = table(spark, texts)
    kept = apply("near duplicates", documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 40, 41, 42, 43]
    assert {r.doc_id: r.text for r in kept.collect()} == {k: texts[k] for k in (0, 1, 2, 3, 40, 41, 42, 43)}


def test_personal_data_is_masked(spark, apply):
    plain = {k: " ".join(words(k)) for k in range(3)} | {7: None, 8: ""}
    documents = table(spark, plain | {5: "write to ann@mail.example or 10.0.0.1 today"})
    masked = apply("personal data", documents)
    assert masked.dtypes == documents.dtypes
    out = {r.doc_id: r for r in masked.collect()}
    assert out.keys() == plain.keys() | {5} and {k: out[k].text for k in plain} == plain
    assert "ann@" not in out[5].text and "10.0.0.1" not in out[5].text
    assert out[5].text.startswith("write to [EMAIL] or [") and out[5].text.endswith("] today")
    assert out[5].n_chars == len(out[5].text) and out[5].found == 5


def test_mix_repeats_scarce_languages(spark, apply):
    counts = {"en": 120, "de": 60, "fr": 40, "es": 10}
    langs = dict(enumerate(lang for lang, n in counts.items() for _ in range(n)))
    documents = table(spark, {k: " ".join(words(k, 100, LETTERS[lang])) for k, lang in langs.items()}, langs)
    mixed = apply("language mix", documents, langs)
    assert mixed.dtypes == [*documents.dtypes, ("reading", "int")]
    out = mixed.collect()
    readings = {k: sorted(r.reading for r in out if r.doc_id == k) for k in langs}
    assert {r.doc_id for r in out} == set(langs) and all(found == [*range(1, len(found) + 1)] for found in readings.values())
    read = {lang: sum(r.lang == lang for r in out) for lang in counts}
    for lang, share in mixing.TARGETS.items():
        assert read[lang] / len(out) == pytest.approx(share, abs=0.03)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_tokens_give_the_texts_back(spark, apply):
    texts = {0: " ".join(words(0)), 1: "é\n\n  x <|endoftext|>", 2: None, 3: ""}
    out = apply("tokens", table(spark, texts))
    back = {r.doc_id: (r.text, r.back) for r in out.withColumn("back", bpe.decode(out.token_ids, bpe.read_definition())).collect()}
    assert back == {k: (t, t or "") for k, t in texts.items()}


def test_stages_take_empty_tables(spark, apply):
    for stage in STAGES:
        if stage != "tokens" or "TOKENIZER_DIR" in os.environ:
            assert apply(stage, table(spark, {0: "x"}).limit(0)).count() == 0
