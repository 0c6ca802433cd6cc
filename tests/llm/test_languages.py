"""Language identification: the kernel against sets of runs, and accuracy on texts that were not learned from."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationframe.llm import string_kernel

# Sentences made up for the test.
SENTENCES = {
    "en": ["the weather was cold and the river froze", "she has written three letters this morning", "they would rather walk than wait for the bus",
           "nothing else could be heard in the house", "which of these should we keep for the winter"],
    "de": ["das Wetter war kalt und der Fluss gefror", "sie hat heute Morgen drei Briefe geschrieben", "wir gehen lieber zu Fuß als auf den Bus zu warten",
           "nichts anderes war im Haus zu hören", "welche davon sollen wir für den Winter behalten"],
}


def test_likeness_is_that_of_the_sets_of_runs():
    a, b = b"The rain, the Rain!", b"then rain again"
    x = string_kernel.scaled(string_kernel.occurring([np.frombuffer(t, np.uint8) for t in (a, b, a)]))
    likeness = 0
    for n in (1, 2, 3, 4):
        sets = [{t[k:k + n] for k in range(len(t) - n + 1)} for t in (b"the rain  the rain ", b"then rain again")]
        likeness += len(sets[0] & sets[1]) / np.sqrt(len(sets[0]) * len(sets[1])) / 4
    assert x[0] @ x[1] == pytest.approx(likeness, abs=0.02) and x[0] @ x[2] == pytest.approx(1)


def test_a_long_text_is_read_whole():
    text = np.frombuffer(b"a" * (3 * string_kernel.SLICE) + b"xyzw", np.uint8)
    short = string_kernel.occurring([np.frombuffer(b"aaaaxyzw", np.uint8)])
    assert (string_kernel.occurring([text]) == short).all()


def test_learned_languages(spark):
    rows = [(k, s, lang) for k, (lang, s) in enumerate((lang, s) for lang in SENTENCES for s in SENTENCES[lang][:4] * 3)]
    rows += [(100, None, "en"), (101, "1234", "fr"), (102, "no label", None), (None, "no id", "xx")]
    learned = string_kernel.fit_languages(spark.createDataFrame(rows, "id long, text string, lang string"))
    assert learned.names == ["de", "en"]
    asked = spark.createDataFrame([(SENTENCES["en"][4], "de"), (SENTENCES["de"][4], "en"), ("", "en"), (None, "en"), ("12 + 7 = 19", "en"),
                                   ("é", "en"), (SENTENCES["de"][4] * 5000, "en")], "text string, lang string")
    got = [r.l for r in asked.select(string_kernel.language(F.col("text"), learned).alias("l")).collect()]
    assert [r.lang for r in got] == ["en", "de", "und", "und", "und", got[5].lang, "de"] and got[5].lang in ("de", "en")
    assert all(0 <= r.score <= 1 for r in got) and got[2].score == 0 and got[0].score > 0.5
    assert string_kernel.fit_languages(spark.createDataFrame([], "id long, text string, lang string")) is None
    assert asked.select(string_kernel.language(F.col("text"), None)["lang"]).distinct().collect()[0][0] == "und"


def test_documents_that_were_not_learned_from(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    found = string_kernel.document_languages(spark, folder).collect()
    held = [r for r in found if r.held_out and truth[r.doc_id]]
    assert len(found) == len(truth) and len(held) > 150
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.98 * len(held)
