"""Each stage of the corpus pipeline, and the whole, on documents made up for the tests."""

import random

import pytest

import corpus_pipeline
from rillet.session import scratch_path

SYLLABLES = {"aa": "ka lo mi ne sur ta vo el", "bb": "szt grz prz cho wy ja ni dla"}
STAGES = dict(corpus_pipeline.STAGES)


def _text(seed, words, lang="aa"):
    chosen = random.Random(seed)
    parts = SYLLABLES[lang].split()
    return ["".join(chosen.choices(parts, k=3)) for _ in range(words)]


def _lines(words):
    return "\n".join(" ".join(words[k : k + 20]) for k in range(0, len(words), 20))


@pytest.fixture(scope="module")
def documents(spark):
    copied, passage = _text(1, 400), _text(2, 80)
    changed = copied[:200] + _text(3, 10) + copied[210:]
    texts = [(_lines(_text(100 + k, 60, lang)), lang) for k in range(60) for lang in SYLLABLES]
    texts += [
        (_lines(copied), "aa"), (_lines(changed), "aa"),
        (_lines(_text(4, 100) + passage), "aa"), (_lines(_text(5, 100) + passage), "aa"),
        ("Η γρήγορη αλεπού πηδάει πάνω από το τεμπέλικο σκυλί και φεύγει", "aa"), (None, "aa"), ("12 %", None),
    ]
    rows = [(k, text, lang, "made up", len(text or "")) for k, (text, lang) in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint"
    )


def _ids(frame):
    return {r.doc_id for r in frame.collect()}


def test_language_stage_drops_unknown_languages_alone(spark, documents):
    kept = STAGES["language_id"](spark, documents, "")
    assert kept.columns == documents.columns
    assert _ids(documents) - _ids(kept) == {124, 125, 126}


def test_line_stage_leaves_no_scrap_of_a_near_copy(spark, documents):
    kept = {r.doc_id: r for r in STAGES["line_dedup"](spark, documents, "").collect()}
    assert set(kept) == _ids(documents) - {121}
    assert kept[120].n_chars == len(kept[120].text) > 2000
    assert len(kept[123].text.split()) == 100 < len(kept[122].text.split()) == 180


def test_near_duplicate_stage_keeps_one_of_each_group(spark, documents):
    kept = STAGES["near_duplicates"](spark, documents, "")
    assert kept.columns == documents.columns
    assert _ids(documents) - _ids(kept) == {121}


def test_whole_pipeline_packs_what_the_stages_keep(spark, documents):
    folder = scratch_path(spark, "test-corpus")
    documents.write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert _ids(packed) == _ids(documents) - {121, 124, 125, 126}
    sizes = packed.groupBy("sequence_id").sum("length").collect()
    assert max(r["sum(length)"] for r in sizes) <= 2048
