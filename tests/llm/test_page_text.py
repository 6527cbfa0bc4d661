"""Main text of made-up pages of several layouts."""

import random

import pytest

from cellar.llm import page_text

LONG = ("The committee met on Tuesday to discuss the plans for the old harbour, which had been "
        "closed since the storm, and agreed that the work should begin before the winter.")
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li><li><a href='/b'>About us</a></li></ul>"


@pytest.fixture(scope="module")
def tree(spark):
    return page_text.fit_tree(spark)


def test_article_is_taken_whole_and_alone(tree):
    page = f"""<!DOCTYPE html><html><head><title>Harbour</title><style>p {{}}</style></head>
      <body class="has-sidebar"><div id="cookie-notice"><p>{LONG} <a href="/p">More</a></p></div>
      <header>{MENU}</header><!-- <p>{LONG}</p> --><script>document.write("<p>{LONG}</p>")</script>
      <article class="post tag-ads"><header><h1>Harbour &amp; town</h1></header>
      <p>Yes.<p>{LONG}<br>And <b>so</b>&nbsp;on&hellip;</p><ul><li><a href="x">One</a><li>Tw<i>o</i></ul>
      <div class="ad-box">{LONG}</div><form><p>{LONG}</p><button>Send</button></form>
      <p title="a > b">1 &lt; 2</p></article><aside><p>{LONG}</p></aside><p>{LONG}</p>
      <section id="comments"><article><p>{LONG}</p></article></section>
      <footer>&copy; 2024 The Harbour Post</footer></body></html>"""
    assert page_text.main_text(page, tree).split("\n") == [
        "Harbour & town", "Yes.", LONG + " And so on…", "One", "Two", "1 < 2"]


def test_text_is_found_without_telling_elements(tree):
    page = (f"<div>{MENU}</div><div><div>A short heading here</div><div>{LONG}</div><div>{LONG} {LONG}"
            f"</div></div><div><a href='/1'>Five more stories for you</a></div><div>{MENU}</div>")
    assert page_text.main_text(page, tree) == f"A short heading here\n{LONG}\n{LONG} {LONG}"


def test_pages_left_out_of_training_are_classified(spark):
    pages = [p for p in page_text.LABELLED_PAGES.split("\n") if p]
    right = total = 0
    for part in range(3):
        tree = page_text.fit_tree(spark, page_text.labelled_blocks(
            "\n".join(p for i, p in enumerate(pages) if i % 3 != part)))
        held = page_text.labelled_blocks("\n".join(pages[part::3]))
        found = tree.main_text(held[page_text.FEATURES].to_numpy())
        right, total = right + (found == (held.label == 1)).sum(), total + len(held)
    assert right / total >= 0.85


def test_odd_pages(spark, tree):
    long = "<article>" + "<p>word &amp; word</p>\n" * 50_000 + "</article>"
    pages = [None, "", " \n", "<html><body></body></html>", "plain words", "<article><p>cut o", long,
             "<article><p>end</p><!-- never closed", "<p>a < b</p><p", "<article><p>x</p></div></ul></article>"]
    table = spark.createDataFrame([(i, None, p, 5, "t") for i, p in enumerate([*pages, pages[4]])],
                                  "page_id long, url string, html string, n_chars int, text string")
    found = {r.page_id: r for r in page_text.extract_text(table, tree).collect()}
    assert [found[i].text for i in range(len(found)) if i != 6] == [
        "", "", "", "", "plain words", "cut o", "end", "a < b", "x", "plain words"]
    assert found[6].text == "\n".join(["word & word"] * 50_000)
    assert all(r.n_chars == len(r.text) and r.url is None for r in found.values())
    assert page_text.extract_text(table.limit(0), tree).count() == 0


def test_deep_and_broken_markup_ends(tree):
    rng = random.Random(1)
    tags = ["<div>", "</div>", "<p class='x'>", "</p>", "<li>", "</ul>", "<a href=\"q>", "</a>", "<table><tr>",
            "&am", "word ", "<!--", "-->", "<script>", "</script>", "<", "'"]
    for _ in range(300):
        page_text.main_text("".join(rng.choices(tags, k=80)), tree)
    assert page_text.main_text("<div>" * 20_000 + "deep" + "</span></div>" * 20_000, tree) == "deep"
