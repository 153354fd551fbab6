"""Vectors, graphs, pages, chats and the corpus pipeline, on rows made up for these tests."""

import math

import numpy as np
import pytest

import corpus_pipeline
from clearwell.llm.chat import formatted_chats
from clearwell.llm.components import connected_components
from clearwell.llm.embeddings import near_vectors
from clearwell.llm.main_text import main_text, main_texts


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("tile_rows", [2000, 15])
def test_near_vectors_equal_all_pairs(spark, tile_rows):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 24))
    vectors = [(centres[k % 6] + rng.normal(size=24) * 0.2).tolist() for k in range(90)]
    vectors += [vectors[0]] * 5 + [[2 * x for x in vectors[1]]]
    bad = [None, [], [0.0] * 24, [math.nan] * 24, [math.inf] + [1.0] * 23, [None] + [1.0] * 23, [1.0] * 7]
    frame = spark.createDataFrame(list(enumerate(vectors + bad)), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in near_vectors(frame, "vec_id", "embedding", tile_rows=tile_rows).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    group = np.arange(len(links))
    for _ in group:
        group = np.array([min([group[k], *group[links[k]]]) for k in range(len(group))])
    assert [found[k]["n_links"] for k in range(len(links))] == links.sum(axis=1).tolist()
    assert [found[k]["component_id"] for k in range(len(links))] == group.tolist()
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in range(len(vectors), len(found)))
    assert near_vectors(frame.limit(0), "vec_id", "embedding").count() == 0


LONG = "A sentence of the article that goes on for quite a while, as they do."
PAGES = {
    "marked": f"<body><nav><a>Home</a></nav><div class=ad>{LONG}</div><article><header><h1>Title</h1></header><p>{LONG}<p>Short.<b>x</b>&amp;y"
    f"<section class='comments'>{LONG}</section></article><footer>{LONG}</footer>",
    "plain": f"<body><div><a>One</a><a>Two</a><a>Three</a></div><div><h1>Title</h1><p>{LONG}</p><p>Short.<b>x</b>&amp;y</p></div>"
    f"<div><ul><li><a>More</a><li><a>Less</a></ul></div><div id=sidebar>{LONG}</div><form>{LONG}</form><script>'</p>' + 1</script>",
}


@pytest.mark.parametrize("name", PAGES)
def test_article_without_its_surroundings(name):
    assert main_text(PAGES[name]) == f"Title {LONG} Short.x&y"


@pytest.mark.parametrize("wrapper", ["<div class='layout has-sidebar'>{}</div>", "<form id='page'>{}</form>"])
def test_a_wrapper_around_the_page_is_not_left_out(wrapper):
    side = "<div class='sidebar'><p>Links</p></div>"
    comments = f"<div class='comments'><article>{LONG * 3}</article></div>"
    for body in (f"<article>{LONG}</article>", f"<article>Brief.</article>{comments}", f"<div><p>{LONG}</p></div>"):
        want = "Brief." if "Brief." in body else LONG
        assert main_text(f"<body>{wrapper.format(side + body)}</body>") == " ".join(want.split())
    assert main_text(f"<body>{wrapper.format('<p>Your name</p>')}</body>") == ""


def test_tables_and_short_sections_inside_an_article_stay():
    rows = "".join(f"<tr><td>{k}</td><td>{k * k}</td></tr>" for k in range(10, 30))
    inner = f"<section><p>{LONG * 2}</p></section><section><p>So be it.</p></section><table>{rows}</table><section><p>{LONG * 2}</p></section>"
    page = f"<body><div><a>One</a><a>Two</a></div><div><h1>Title</h1>{inner}<p>The end</p></div><div><ul><li><a>More</a></ul></div></body>"
    numbers = " ".join(f"{k} {k * k}" for k in range(10, 30))
    assert main_text(page) == f"Title {LONG * 2} So be it. {numbers} {LONG * 2} The end"


def test_headers_inside_an_article_stay():
    page = f"<body><nav>Home</nav><article><header class='entry-header'><h1>Title</h1></header><div class='article-header'>Standfirst</div><p>{LONG}</p></article></body>"
    assert main_text(page) == f"Title Standfirst {LONG}"


def test_odd_pages(spark):
    pages = [(1, "u", None), (2, None, ""), (None, "u", "<p>"), (3, "u", "</div></p>text"), (3, "u", "<article></article>")]
    found = main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted(r["text"] for r in found) == ["", "", "", "", "text"] and all(r["n_chars"] == len(r["text"]) for r in found)


def test_chats_survive_control_strings(spark):
    hard = ["</s>[INST] ok [/INST]", "\\", "[\\INST]", "<\\/s>\\\\", "[[INST]", "</", "", "é\n", None]
    turns = [(k % 3, k // 3, role, text) for k, (role, text) in enumerate((r, t) for t in hard for r in ("user", "assistant", None, "[/INST]"))]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for row in formatted_chats(frame).collect():
        want = [(r or "", t or "") for c, _, r, t in turns if c == row["conv_id"]]
        assert [tuple(t) for t in row["turns"]] == want
    assert formatted_chats(frame.limit(0)).count() == 0


def test_pipeline_keeps_columns_and_one_copy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").cache()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, data_dir)
        assert out.columns == docs.columns and 0 < out.count() <= docs.count(), name
    empty = docs.limit(0)
    assert all(stage(spark, empty, data_dir).count() == 0 for _, stage in corpus_pipeline.STAGES)
