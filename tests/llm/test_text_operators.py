"""Text operators against brute force, the tokenizer libraries and exact round trips.

All documents here are made up for the tests.
"""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillet.llm import language_id, packing, piece_encoding, token_counts, token_files
from rillet.llm.fingerprints import fingerprint_documents
from rillet.llm.line_dedup import drop_repeated_runs
from rillet.llm.ngram_join import linked, near_duplicates
from rillet.llm.word_tokens import read_tokenizer
from rillet.session import scratch_path

SCHEMA = "doc_id bigint, text string, doc string, n_lines string"


def _words(seed: int, count: int) -> list[str]:
    chosen = random.Random(seed)
    return ["".join(chosen.choices("abcdeéß", k=chosen.randint(2, 7))) for _ in range(count)]


def _texts() -> list[str | None]:
    long = " ".join(_words(1, 3000))
    base = _words(2, 200)
    edited = base[:90] + ["changed"] + base[91:]
    passage = " ".join(_words(3, 60))
    return [
        " ".join(base), " ".join(edited), " ".join(base), None, "", "   \n\t", "One two",
        "one TWO", "a", long, f"Alone here.\n{passage}\nthe end", f"{passage}\nother words",
        "Don't stop!! <|endoftext|> 'tis 12,5 %% 日本 🙂", "x\x85y\x1cz  w",
        " ".join(base[:150]), "\n".join(["same line again"] * 40),
    ]


@pytest.fixture(scope="module")
def documents(spark):
    # The last two columns have names that operators use themselves.
    rows = [(7 * k + 3, text, "extra", "extra") for k, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _rows(df):
    return {r[0]: r for r in df.collect()}


def _shingles(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = lowered.translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def test_near_duplicates_equal_brute_force(documents):
    sets = {7 * k + 3: _shingles(t) for k, t in enumerate(_texts())}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and linked(len(sets[a] & sets[b]), len(sets[a]), len(sets[b])):
                    group[a] = min(group[a], group[b])
    found = _rows(near_duplicates(documents))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {
        i: (len(sets[i]), group[i]) for i in sets
    }
    assert len(set(group.values())) < len(group)


def test_fingerprints_of_documents_and_edited_copies(documents):
    texts = {7 * k + 3: t or "" for k, t in enumerate(_texts())}
    order = sorted(texts, reverse=True)
    found = _rows(fingerprint_documents(documents))
    assert set(found) == set(texts)
    for k, i in enumerate(order):
        cut = len(texts[i]) // 3
        edited = texts[i][: len(texts[i]) - cut] + texts[order[(k + 1) % len(order)]][:cut]
        assert found[i].n_chars == len(texts[i])
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[i].near_edited <= 1 and 0 <= found[i].near_next <= 1
    assert found[3].fingerprint == found[17].fingerprint != found[66].fingerprint
    assert found[3].near_edited > found[3].near_next


def test_edited_copies_of_a_frequent_text_stay_alike(spark):
    # Even ids hold one text, whose terms are too common to be informative.
    frequent = " ".join(_words(20, 150))
    rows = [(k, " ".join(_words(100 + k, 150)) if k % 2 else frequent) for k in range(60)]
    found = _rows(fingerprint_documents(spark.createDataFrame(rows, "doc_id int, text string")))
    unrelated = max(found[k].near_next for k in range(2, 60, 2))
    assert min(found[k].near_edited for k in range(0, 60, 2)) > unrelated


def test_later_passages_are_deleted_and_first_ones_stay(documents):
    found = _rows(drop_repeated_runs(documents))
    texts = {7 * k + 3: t for k, t in enumerate(_texts())}
    assert set(found) == set(texts)
    assert found[80].text == "other words" and found[80].n_removed == 1
    assert found[17].text == ""  # a copy of the first document
    assert found[108].text.startswith("same line again")
    changed = {80, 17, 108}
    assert {i for i in texts if found[i].text != texts[i]} == changed
    assert found[3].doc == "extra" and found[3].n_lines == 1


def test_passage_of_several_lines_is_extended_both_ways(spark):
    lines = [" ".join(_words(k, 20)) for k in range(10, 16)]
    rows = [(1, "\n".join(["first"] + lines + ["tail"])), (2, "\n".join(["own"] + lines + ["end"]))]
    found = _rows(drop_repeated_runs(spark.createDataFrame(rows, "doc_id int, text string")))
    assert found[1].text == rows[0][1]
    assert found[2].text == "own\nend"


def test_token_counts_equal_the_library(documents, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    found = _rows(token_counts.count_tokens(documents, read_tokenizer(tokenizer_file), 100))
    for k, text in enumerate(_texts()):
        row = found[7 * k + 3]
        count = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (row.n_tokens, row.over_limit) == (count, count > 100)
        assert row.n_bytes == len((text or "").encode())


def test_packed_pieces_hold_every_token_once(documents, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    pieces = packing.token_pieces(documents, read_tokenizer(tokenizer_file), 512, 0)
    rows = packing.pack(pieces, 512).collect()
    for k, text in enumerate(_texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((r for r in rows if r.doc_id == 7 * k + 3), key=lambda r: r.piece)
        parts = [ids[a : a + 512] for a in range(0, len(ids), 512)]
        assert [(r.start, r.length, r.ids_crc32) for r in own] == [
            (512 * p, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
            for p, part in enumerate(parts)
        ]
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == list(np.cumsum([0] + [r.length for r in own])[:-1])
        assert sum(r.length for r in own) <= 512


def _pieces(spark, count, lengths, doc_id="id"):
    """Made-up pieces of the given lengths in turn, numbered by their checksum."""
    sizes = F.element_at(F.lit(lengths), (F.col("id") % len(lengths) + 1).cast("int"))
    return spark.range(count).select(
        F.expr(doc_id).cast("bigint").alias("doc_id"),
        F.lit(0).alias("piece"),
        F.lit(0).cast("bigint").alias("start"),
        sizes.cast("bigint").alias("length"),
        F.col("id").alias("ids_crc32"),
    )


def test_pieces_that_fill_no_sequence_are_placed(spark):
    # No two pieces of 1,100 fit into one sequence.
    for lengths, fewest in (([1100], 5000), ([1100, 1100, 1100, 900], 3750)):
        rows = packing.pack(_pieces(spark, 5000, lengths), 2048).collect()
        assert sorted(r.ids_crc32 for r in rows) == list(range(5000))
        filled = Counter()
        for r in rows:
            filled[r.sequence_id] += r.length
        assert max(filled.values()) <= 2048 and len(filled) == fewest


def test_pieces_without_an_id_are_dealt_over_groups(spark):
    rows = packing.pack(_pieces(spark, 10_000, [1100], doc_id="null"), 2048)
    group = F.expr("sequence_id div 65536")
    sizes = [r["count"] for r in rows.groupBy(group.alias("group")).count().collect()]
    assert sum(sizes) == 10_000 and max(sizes) < 2 * packing.GROUP_PIECES


def test_local_search_empties_a_bin():
    # Two exchanges are needed: 6+4, 5+5 and 6+4 fit three bins of 10.
    sizes = np.array([6, 6, 5, 5, 4, 4])
    better = packing.improve(sizes, np.array([0, 1, 2, 3, 2, 3]), 10)
    assert np.bincount(better, weights=sizes).tolist() == [10, 10, 10]


def test_local_search_tries_every_pair():
    # Only the last two of the ten items in bin 1 can replace an item (13) of bin 0.
    sizes = np.array([85, 13] + [9] * 8 + [7, 7])
    bins = np.array([0, 0] + [1] * 10)
    fill = np.bincount(bins, weights=sizes).astype(np.int64)
    assert packing._step(sizes, bins, fill, 1, 100)
    assert fill.tolist() == [99, 85] and bins[[1, 10, 11]].tolist() == [1, 0, 0]
    # Only the 20 of bin 1 can replace two items of bin 0 that are no neighbours.
    sizes = np.array([60, 13, 12, 6, 20, 20])
    bins = np.array([0, 0, 0, 0, 1, 1])
    fill = np.bincount(bins, weights=sizes).astype(np.int64)
    assert packing._step(sizes, bins, fill, 1, 92)
    assert fill.tolist() == [92, 39] and bins[:4].tolist() == [0, 1, 0, 1]


def test_token_files_keep_order_and_ids(spark, documents, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    path = scratch_path(spark, "token-files-test")
    token_files.write_token_files(documents, path, read_tokenizer(tokenizer_file), 2)
    stored = token_files.read_token_files(spark, path)
    found = _rows(token_files.token_index(stored))
    start = 0
    for k, text in enumerate(_texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        row = found[7 * k + 3]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert stored.where("doc_id = 10").count() == 1


def test_pieces_equal_the_library_and_decode(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    model = piece_encoding.read_pieces(path)
    encoded = piece_encoding.encode_documents(documents, model)
    ids, texts = _rows(encoded), _rows(piece_encoding.decode_documents(encoded, model))
    for k, text in enumerate(_texts()):
        assert ids[7 * k + 3].ids == library.encode(text or "")
        assert texts[7 * k + 3].text == (text or "")


def test_words_share_the_parts_that_no_piece_joins():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoder = piece_encoding.PieceEncoder(piece_encoding.read_pieces(path))
    texts = ["river.\nBank river,sea", "  river;\0 ▁▁sea ", None, "", " ", "河流river😀"]
    assert encoder.encode(pa.array(texts)).to_pylist() == [library.encode(t or "") for t in texts]
    learned, learn = [], encoder._learn
    encoder._learn = lambda parts: (learned.extend(parts), learn(parts))
    encoder.encode(pa.array(["river.\nsea river,Bank river;harbour"]))
    assert learned == ["harbour"]


def test_language_of_held_out_texts(spark):
    endings = {"aa": "ka lo mi", "bb": "szt grz prz", "cc": "øy ærd åsk"}
    choose = random.Random(4)

    def text(lang):
        parts = endings[lang].split()
        return " ".join("".join(choose.choices(parts, k=3)) for _ in range(30))

    rows = [(k, text(lang), lang) for k in range(120) for lang in endings]
    frame = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language_id.train(language_id.training_fragments(frame.where("doc_id < 90")))
    tests = rows[270:] + [(1000, None, None), (1001, "12 %", None), (1002, "", None)]
    found = language_id.identify(
        spark.createDataFrame(tests, "doc_id int, text string, lang string"), model
    ).collect()
    assert sum(r.lang_pred == row[2] for r, row in zip(found[:-3], tests)) >= 85
    assert [(r.lang_pred, r.accepted) for r in found[-3:]] == [("und", False)] * 3


def test_strange_texts_are_rejected_and_known_ones_stay():
    parts = {"aa": "ka lo mi ne sur ta vo", "bb": "szt grz prz cho wy ja ni", "cc": "øy ærd åsk og jeg det er",
             "dd": "qua que ción los rra ñe ya"}
    choose = random.Random(8)

    def text(lang, words):
        return " ".join("".join(choose.choices(parts[lang].split(), k=2)) for _ in range(words))

    def accepted(model, words):
        found = language_id.best_language(model, np.frombuffer(words.encode(), np.uint8))
        return language_id.accepts(model, *found)

    for unknown in ("bb", "dd"):
        known = [lang for lang in parts if lang != unknown]
        model = language_id.train([(lang, text(lang, 30)) for lang in known for _ in range(150)])
        good = [accepted(model, text(lang, n)) for lang in known for n in (1, 3, 10, 100) for _ in range(50)]
        assert sum(good) >= 0.99 * len(good)
        assert sum(accepted(model, text(unknown, 60)) for _ in range(50)) <= 5
        for strange in ("Η γρήγορη αλεπού πηδάει πάνω από το σκυλί", "人人生而自由，在尊严和权利上一律平等",
                        "for i in range(10): return self._foo(i, bar=None)", "½ ²", "12 ③"):
            assert not accepted(model, strange)
        assert language_id.best_language(model, np.frombuffer("½ ²".encode(), np.uint8))[0] == "und"


def test_texts_above_half_the_calibrated_score_are_accepted():
    # Each slot speaks for one language and is right three times in four.
    model = language_id.LanguageModel(["aa", "bb"], np.eye(2), np.zeros(2))
    examples = [(k if n else 1 - k, np.array([k])) for k in (0, 1) for n in range(4)]
    model = language_id.calibrate(model, examples)
    assert 0.3 < model.least_score < 0.45
    assert language_id.accepts(model, "aa", 0.45)


def test_copies_count_once_in_training(spark):
    rows = [("aa", "one text many times")] * 500 + [("aa", f"text {k}") for k in range(20)]
    fragments = language_id.training_fragments(
        spark.createDataFrame(rows, "lang string, text string"), per_language=21
    )
    assert len(fragments) == len(set(fragments)) == 21


def test_empty_tables_give_empty_results(spark, tokenizer_file):
    empty = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    definition = read_tokenizer(tokenizer_file)
    assert near_duplicates(empty).count() == 0
    assert fingerprint_documents(empty).count() == 0
    assert drop_repeated_runs(empty).count() == 0
    assert packing.pack(packing.token_pieces(empty, definition, 64, 0), 64).count() == 0
    assert language_id.identify(
        empty, language_id.train(language_id.training_fragments(empty))
    ).count() == 0
