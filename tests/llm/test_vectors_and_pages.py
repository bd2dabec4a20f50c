"""Vector links against brute force; main text of made-up pages."""

import random

import numpy as np

from rillet.llm import main_text
from rillet.llm.page_blocks import page_blocks
from rillet.llm.page_layouts import example_page
from rillet.llm.vector_dedup import link_vectors


def test_links_equal_brute_force(spark):
    random_ = np.random.default_rng(8)
    vectors = random_.standard_normal((60, 16))
    close = vectors[:20] + random_.standard_normal((20, 16)) * 0.15
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(vectors)]
    rows += [(100 + k, v.tolist(), k % 2) for k, v in enumerate(close)]
    rows += [(200 + k, vectors[0].tolist(), 0) for k in range(5)]
    odd = [
        (300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, [None] * 16, 0),
        (304, vectors[0].tolist(), None), (305, [], 0), (306, (2 * vectors[0]).tolist(), 0),
    ]
    frame = spark.createDataFrame(rows + odd, "vec_id int, embedding array<double>, label int")
    found = {r.vec_id: r for r in link_vectors(frame).collect()}
    usable = rows + [odd[-1]]
    units = np.array([v for _, v, _ in usable])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([label for _, _, label in usable])
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels[None])
    ids = np.array([i for i, _, _ in usable])
    group = ids.copy()
    for _ in ids:
        group = np.array([group[row].min() for row in near])
    assert {i: (found[i].n_links, found[i].component_id) for i in ids.tolist()} == {
        i: (n - 1, g) for i, n, g in zip(ids.tolist(), near.sum(axis=1).tolist(), group.tolist())
    }
    assert all((found[i].n_links, found[i].kept) == (0, True) for i in range(300, 306))


def test_main_text_of_unseen_pages(spark):
    choose = random.Random(1)
    words = "river stone cloud market window garden letter music".split()
    texts = [" ".join(choose.choices(words, k=40)) + "." for _ in range(30)]
    pages = spark.createDataFrame(
        [
            (1, "u", "<body><nav><a href='/'>Home</a></nav><article><h1>Old &amp; new</h1>"
                "<p>River   stone<br>cloud <b>market</b>.<p>Window garden letter.</article>"
                "<div class='comments'><p>I like stone.</p></div><footer>&copy; Me</footer>"),
            (2, None, None),
            (3, "u", ""),
            (4, "u", "<script>var a = '<p>no</p>'</script><style>p{}</style>"),
        ],
        "page_id int, url string, html string",
    )
    examples = [page_blocks(example_page(texts, choose)) for _ in range(400)]
    model = main_text.train(examples)
    found = {r.page_id: r for r in main_text.extract_main_text(pages, model).collect()}
    assert found[1].text == "Old & new River stone cloud market. Window garden letter."
    assert found[1].n_chars == len(found[1].text)
    assert [found[k].text for k in (2, 3, 4)] == ["", "", ""]

    new = [page_blocks(example_page(texts, choose)) for _ in range(100)]
    pairs = [(b.marked, m) for page in new for b, m in zip(page, main_text.label_blocks(model, page))]
    assert np.mean([a == b for a, b in pairs]) > 0.97


def test_blocks_of_deep_pages_and_formulas():
    formula = "<p>where <math><mi>x</mi><mo>=</mo><mn>2</mn></math>, so</p>"
    assert [b.text for b in page_blocks(formula)] == ["where x=2, so"]
    # Time that grew with the square of the depth would make this run for many minutes.
    deep = page_blocks("<div class='note'>x</p>" * 100_000 + "<script>no")
    assert len(deep) == 100_000
    assert deep[-1].tags == {"div"} and deep[-1].names == {"note"}


def test_main_text_of_an_empty_table(spark):
    pages = spark.createDataFrame([], "page_id int, url string, html string")
    assert main_text.extract_main_text(pages, main_text.fit_on_layouts(pages)).count() == 0
