"""Main text of pages; the small pages are made up for the test."""

import html
import re

import pytest

from campusflow.llm.html_text import extract_pages, main_text

STORY = "The river rose again on Monday and the lower town was cut off from both of its bridges until the evening."


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<", ""), ("<nav><a href=x>Home</a></nav>", ""),
    (f"<article><h1>Flood</h1><p>{STORY}<p>Yes.<br>No&nbsp;&amp; <b>may</b>be</article>", f"Flood {STORY} Yes. No & maybe"),
    (f"<article><p>{STORY}</p><div class='user comments'><p>{STORY}</p></div><p>End</p></article>", f"{STORY} End"),
    (f"<body><header>Site</header><div id='cookie-notice'>{STORY}</div><div><p>{STORY}</p></div><footer>{STORY}</footer>", STORY),
    (f"<script>var t='</p>{STORY}'</script><main><p><b>Open<p>{STORY}</main><aside>{STORY}</aside>", f"Open {STORY}"),
    (f"<article><form><input>{STORY}</form><p>{STORY * 3000}</p></article>", STORY * 3000),
    (f"<nav><a>Home</a></nav><article><p>{STORY * 50}</p></article>", STORY * 50),
    ("<nav><a>Home</a></nav><article><h1>Flood</h1><p>Bridges are shut.</p></article>", "Flood Bridges are shut."),
    (f"<article><p>See</p><ul><li><a>Maps</a><li><a>Tides</a></ul><p>{STORY}</p></article>", f"See Maps Tides {STORY}"),
    (f"<ul><li><a>Home</a><li><a>News</a></ul><h1>Flood</h1><p>{STORY}</p><ul><li><a>Next</a></ul>", f"Flood {STORY}"),
    (f"<div class='content with-sidebar'><article><p>{STORY}</p></article></div>", STORY),
    (f"<div id='sidebar-layout'><div class=menu><a>Home</a></div><main><p>{STORY}</p></main><p>Tags</p></div>", STORY),
    (f"<article><p>{STORY}</p><section id='related-work'><h2>Others</h2><p>{STORY}</p></section></article>",
     f"{STORY} Others {STORY}"),
    (f"<article><p>{STORY}</p><div class='related'><h2>More</h2><a>{STORY}</a></div><span class=share>Share</span></article>", STORY),
    (f"<div class='search-page'><h1>Flood</h1><p>{STORY * 9}</p><p>{STORY * 9}</p><nav>{STORY}</nav></div>", f"Flood {STORY * 9} {STORY * 9}"),
    (f"<main><p>{STORY}</p></main><div id=comments><article class=comment><p>{STORY * 9}</p></article></div>", STORY),
    (f"<div class='post comments-open'><h1>Flood</h1><p>{STORY * 9}</p></div>", f"Flood {STORY * 9}"),
    (f"<div class='content ads-enabled'><p>{STORY * 9}</p><p>{STORY}</p></div>", f"{STORY * 9} {STORY}"),
    (f"<html><head><title>News</title><meta charset=x><body><h1>Flood</h1><p>{STORY}</p>", f"Flood {STORY}"),
    (f"<head><title>News</title><p>{STORY}</p>", STORY),
    (f"<form action=x><input><article><h1>Flood</h1><p>{STORY}</p></article>", f"Flood {STORY}"),
    (f"<form id=page><div><h1>Flood</h1><p>{STORY * 20}</p></div></form>", f"Flood {STORY * 20}"),
    ("<div><h1>Flood</h1><p>Bridges are shut.</p></div>", "Flood Bridges are shut."),
    (f"<article><p>{STORY}</p><section id='newsletter-history'><h2>Letters</h2><p>{STORY * 4}</p></section></article>",
     f"{STORY} Letters {STORY * 4}"),
    (f"<article><p>{STORY}</p><div class='newsletter'><p>{STORY}</p></div></article>", STORY),
    ("</b></i></div>" * 20_000 + f"<b>{'<div>' * 20_000}{'</b>' * 20_000}<article>{STORY}</article>", STORY),
])
def test_small_pages(page, text):
    assert main_text(page) == text


def test_all_pages(spark, sf_dir):
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{sf_dir}/pages.parquet").collect()}
    rows = extract_pages(spark, sf_dir).collect()
    assert len(rows) == len(pages) > 0
    for row in rows:
        article = re.search(r"<article>(.*)</article>", pages[row.page_id], re.S)
        blocks = re.split(r"</?(?:p|h1|br)>", article[1])
        expected = " ".join(" ".join(html.unescape(re.sub(r"</?b>", "", b)).split()) for b in blocks)
        assert row.text == " ".join(expected.split()) and row.n_chars == len(row.text)


def test_repeated_null_and_no_rows(spark, tmp_path):
    page = f"<article>{STORY}</article>"
    rows = [(1, "u", page), (1, "u", page), (None, None, None), (2, None, "")]
    for name, some in (("a", rows), ("b", [])):
        spark.createDataFrame(some, "page_id long, url string, html string").write.parquet(f"{tmp_path}/{name}/pages.parquet")
        found = sorted(map(tuple, extract_pages(spark, f"{tmp_path}/{name}").collect()), key=str)
        assert found == sorted(((i, u, STORY if h else "", len(STORY) if h else 0) for i, u, h in some), key=str)
