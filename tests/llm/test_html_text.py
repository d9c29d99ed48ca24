import random

from fundrecon.llm.html_text import ARTICLE, common_lines, extract_text, page_lines

SCHEMA = "page_id long, url string, html string, key string, host int, text string"


def lcs_length(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(500):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(25))] for _ in range(2))
        pairs = common_lines(a, b)
        assert all(a[i] == b[j] for i, j in pairs) and len(pairs) == lcs_length(a, b)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))


def test_markup_of_an_article_page():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><article>x</article>";</script></head>
    <body class="has-sidebar"><header>H</header><nav><ul><li><a href="/x">Menu</a></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>
    <div class='cookie-notice'>Cookies<div>more</div></div>
    <article><h1>Ti&amp;tle</h1><p><b>One&nbsp;
    two<br><p>th<i>re</i>e &lt;b&gt; a < b<form>Email<input></form><div id="comments"><p>Nice!</div><p>last</article>
    <aside>Side</aside><footer>&copy; F</footer></body></html>"""
    lines, kinds, _ = page_lines(page)
    assert [line for line, kind in zip(lines, kinds) if kind == ARTICLE] == ["Ti&tle", "One two", "three <b> a < b", "last"]


def test_pages_without_articles_lose_what_their_neighbours_share(spark):
    frame = "<div>Home</div><div>Best site</div>{}<div>All rights reserved</div>"
    rows = [(i, f"http://h{i % 2}.org/a/{i:03d}", frame.format(f"<p>own text {i}</p><p>more {i}</p>"), "", 0, "") for i in range(200)]
    rows += [
        (300, "http://alone.org/", "<p>All of it</p>", "", 0, ""),
        (301, None, None, None, None, None),
        (302, "http://h0.org/a/000", "", "", 0, ""),
        (303, "http://twin.org/1", "<article>Same text</article>", "", 0, ""),
        (304, "http://twin.org/2", "<article>Same text</article><p>x</p>", "", 0, ""),
        (305, "http://long.org/", "<p>word " * 30_000, "", 0, ""),
    ]
    found = extract_text(spark.createDataFrame(rows + rows[-1:], SCHEMA).repartition(7)).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) + 1 and all(r.n_chars == len(r.text) for r in found)
    assert all(texts[i] == f"own text {i} more {i}" for i in range(200))
    assert [texts[i] for i in range(300, 305)] == ["All of it", "", "", "Same text", "Same text"]
    assert texts[305] == " ".join(["word"] * 30_000)


def test_an_article_in_a_wrapper_named_like_a_frame_is_found():
    lines, kinds, _ = page_lines('<div class="has-sidebar"><p>Menu</p><article><p>Text</p></article></div><nav><article>Link</article></nav>')
    assert [line for line, kind in zip(lines, kinds) if kind == ARTICLE] == ["Text"]


def test_articles_keep_shared_sentences_and_lose_shared_sections(spark):
    page = "<nav>{}</nav><article><h1>{}</h1><p>{}</p><p>A common saying</p><div><p>Read our terms</p></div></article>"
    text = lambda i: f"A long paragraph that only page {i} has"
    rows = [(i, f"http://h.org/{i:03d}", page.format(f"Title {i + 1}", "News", text(i)), "", 0, "") for i in range(40)]
    rows += [(100 + i, f"http://copies.org/{i}", page.format(i, "News", text(0)), "", 0, "") for i in range(2)]
    texts = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert all(texts[i] == f"News {text(i)} A common saying" for i in range(40))
    assert texts[100] == texts[101] == f"News {text(0)} A common saying Read our terms"


def test_an_empty_table_gives_no_rows(spark):
    assert extract_text(spark.createDataFrame([], SCHEMA)).count() == 0
