"""Phrases and search against brute force, byte-level BPE against the tokenizer library.

All documents here are made up for the tests.
"""

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from rillet.llm import byte_encoding
from rillet.llm.collocations import mine_phrases, walk
from rillet.llm.ranked_search import search
from rillet.llm.word_tokens import read_tokenizer

# "n", "a" and "terms" are names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, lang string, n string, a int, terms string"


def _frame(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, None) for row in rows], SCHEMA).repartition(3)


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def _prose(seed, count):
    chosen = random.Random(seed)
    words = ["of", "THE", "new", "york", "city", "é", "É", "a\x1cb", "hall", "x1"]
    marks = [" ", " ", " ", "  ", "\t", ". ", "!\n", " , "]
    return "".join(chosen.choice(words) + chosen.choice(marks) for _ in range(count))


ODD_TEXTS = [None, "", " \n.", "a a a a a a a a", "the new york city hall. the new york", "日本 日本語"]


@pytest.fixture(scope="module")
def documents(spark):
    texts = [_prose(k, 40 * k) for k in range(12)] + ODD_TEXTS + ODD_TEXTS + [_prose(99, 60_000)]
    rows = [(3 * k, text, ["en", "fr", None][k % 3]) for k, text in enumerate(texts)]
    return _frame(spark, rows)


def _phrases_by_brute_force(rows, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for row in rows:
        lang = row.lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(row.text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {
            p[i : i + k]
            for p, a in frequent.items()
            for k in range(2, len(p))
            for i in range(len(p) - k + 1)
            if a >= f[p[i : i + k]]
        }
        found = []
        for p in frequent.keys() - held:
            cuts = [(1000 * f[p] * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for place, (score, a, phrase, left, right) in enumerate(sorted(found)[:top]):
            out.append((lang, place + 1, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("least, top", [(2, 2000), (50, 7)])
def test_phrases_equal_brute_force(documents, least, top):
    found = sorted(map(tuple, mine_phrases(documents, least, top).collect()))
    assert found == _phrases_by_brute_force(documents.collect(), least, top)
    assert found


def test_walk_gives_counts_of_beginnings_and_extensions():
    rows = [("en", ("a",), 9), ("en", ("a", "b"), 5), ("en", ("a", "b", "c"), 5), ("en", ("a", "d"), 2),
            ("fr", ("a",), 4), ("fr", ("a", "d"), 3)]
    assert sorted(walk(rows)) == [
        ("en", ("a",), 9, [], 5), ("en", ("a", "b"), 5, [9], 5), ("en", ("a", "b", "c"), 5, [9, 5], 0),
        ("en", ("a", "d"), 2, [9], 0), ("fr", ("a",), 4, [], 3), ("fr", ("a", "d"), 3, [4], 0),
    ]


def test_no_documents_give_no_rows(spark, documents):
    none = documents.limit(0)
    items = spark.createDataFrame([(1, "the new")], "item_id int, text string")
    assert mine_phrases(none).count() == 0
    assert search(none, items).count() == 0
    assert search(documents, items.limit(0)).count() == 0
    definition = _byte_tokenizer()
    encoded = byte_encoding.encode_documents(none, definition)
    assert byte_encoding.decode_documents(encoded, definition).count() == 0


def test_search_equals_brute_force(spark, documents):
    items = [(1, "The city; the NEW hall"), (2, None), (3, "unheard"), (4, "日本 é a"), (5, "x1"), (5, "york")]
    asked = spark.createDataFrame(items, "item_id int, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    bags = [(r.doc_id, Counter(pattern.findall(_lower(r.text)))) for r in documents.collect()]
    n_docs, n_terms = sum(1 for _, bag in bags if bag), sum(sum(bag.values()) for _, bag in bags)
    df = Counter(term for _, bag in bags for term in bag)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item].update(pattern.findall(_lower(text)))
    expected = []
    for item, terms in wanted.items():
        scores = []
        for doc_id, bag in bags:
            m = 10 + 90 * sum(bag.values()) * n_docs // n_terms
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                for t in terms if t in bag
            ), doc_id))
        best = [s for s in sorted(scores) if s[0] < 0][:10]
        expected += [(item, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(best)]
    assert sorted(map(tuple, search(documents, asked).collect())) == sorted(expected)


def test_copies_rank_by_ascending_id(spark):
    rows = [(k, "rare word" if k % 3 else "another one here", None) for k in range(100, 0, -1)]
    items = spark.createDataFrame([(7, "word")], "item_id int, text string")
    found = search(_frame(spark, rows), items, top=5).orderBy("rank").collect()
    assert [r.doc_id for r in found] == [1, 2, 4, 5, 7]
    assert len({r.score for r in found}) == 1


def _byte_tokenizer():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_bytes_encode_as_the_library_and_decode_to_the_text(spark, documents):
    chosen = random.Random(5)
    parts = [*"aabett  ihonrs'\n\t..,,|0129ABZéßñ漢字🙂\x00\x1c\x1d\x85\xa0اλ　½²Ⅷ", "<|endoftext|>", "'ll"]
    texts = ["".join(chosen.choices(parts, k=chosen.randint(0, 40))) for _ in range(3000)]
    texts += ["a" * 1_000_000, "=-" * 50_000, " " * 50_000]
    rows = documents.select(*documents.columns).unionByName(
        _frame(spark, [(1000 + k, text, None) for k, text in enumerate(texts)])
    )
    definition = _byte_tokenizer()
    library = Tokenizer.from_str(definition)
    encoded = byte_encoding.encode_documents(rows, definition)
    decoded = {r.doc_id: r for r in byte_encoding.decode_documents(encoded, definition).collect()}
    assert len(decoded) == rows.count()
    for row in rows.collect():
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert decoded[row.doc_id].ids == expected
        assert decoded[row.doc_id].text == (row.text or "")


def test_ids_that_are_no_text_decode_as_the_library_does(spark):
    definition = _byte_tokenizer()
    library = Tokenizer.from_str(definition)
    rows = [(1, [162, 120]), (2, None), (3, [50256, 15496]), (4, [])]
    encoded = spark.createDataFrame(rows, "doc_id bigint, ids array<int>")
    found = {r.doc_id: r.text for r in byte_encoding.decode_documents(encoded, definition).collect()}
    assert found == {i: library.decode(ids or [], skip_special_tokens=False) for i, ids in rows}


def test_other_tokenizers_are_refused():
    word_tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    with pytest.raises(ValueError):
        byte_encoding.ByteTokens(word_tokenizer)
