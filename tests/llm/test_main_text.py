"""All pages in these tests are made up."""

import pytest

from ordermart.llm.main_text import best_run, extract_main_text, learn_weights, main_text, tokens, visible_text

PAGES = "page_id long, url string, html string, text string"
BODY = "<h1>A title</h1><p>First words of <b>the</b> text,&nbsp;with 3 &lt; 4.<br>More<p>Second\n part <a href='/x'>linked</a>.</p>"
TEXT = "A title First words of the text, with 3 < 4. More Second part linked."
AROUND = '<html><head><title>T</title><script>if (a<b) "</p>"</script></head><body><nav><a href=/>Home</a></nav><header>Site</header>%s<footer>Imprint</footer></body></html>'


def test_best_run_equals_all_runs():
    for scores in ([1, -2, 3, 4, -1, 2, -9, 5], [-1, -2], [], [2, -1, -1, 2]):
        start, end = best_run(scores)
        every = [sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1)]
        assert sum(scores[start:end]) == max([0, *every])


def test_articles_with_and_without_markup(spark):
    inner = BODY + '<div class="ad">Buy this now</div><form>Name <input></form><p>The end.</p><section id="comments"><p>A reader says so.</p></section>'
    rows = [
        (1, "a", AROUND % f"<aside>More to read</aside><article>{inner}</article>", None),
        (2, "b", AROUND % f'<div class="cookie-notice">We use cookies</div><div class="text">{inner}</div>', None),
        (3, "c", None, None),
        (4, "d", "", None),
        (None, None, "<p>unclosed <a href=\"x>y", None),
    ]
    got = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got[1].text == got[2].text == TEXT + " The end."
    assert got[1].n_chars == len(got[1].text)
    assert got[3].text == got[4].text == ""
    assert got[None].text.startswith("unclosed")
    assert extract_main_text(spark.createDataFrame([], PAGES)).collect() == []


def test_elements_around_the_article_may_be_named_like_furniture():
    inner = BODY + '<div class="ad">Buy this now</div><form>Name <input></form><p>The end.</p>'
    comments = '<section id="comments">%s</section>' % ("<article class=comment><p>A reader says a lot about this.</p></article>" * 5)
    for around in (
        '<div class="content no-sidebar">%s</div>',
        '<div class="site has-sidebar"><div class="text">%s</div></div>',
        '<article class="post has-comments">%s</article>',
        '<article><div class="entry has-sidebar">%s</div></article>',
        '<form action="/"><main>%s</main></form>',
        '<form id=page><div class="site has-sidebar"><div class="content no-sidebar"><article class="post has-comments">%s</article></div></div></form>',
        '<div class="widget">%s</div>',
    ):
        assert main_text(AROUND % (around % inner), {}) == TEXT + " The end.", around
        if "widget" not in around:
            assert main_text(AROUND % (around % (inner + comments)), {}) == TEXT + " The end.", around
    assert main_text("<div class=ad>" * 20_000 + "x", {}) in ("", "x")


def test_very_long_page_and_stray_signs():
    page = "<p>" + "word < " * 100_000 + "</p>"
    assert main_text(page, {}) == ("word < " * 100_000).strip()
    assert [t.words for t in tokens("a <!-- b --> c") if t.words] == [1, 1]


def test_a_head_may_lack_its_end_tag():
    page = "<html><head><title>T</title><meta charset=utf-8>{}<p>one two three four</p><p>five &amp; six</p></html>"
    for start in ("", "<body>", "</head><body>"):
        assert main_text(page.format(start), {}) == "one two three four five & six"


def test_visible_text_is_that_of_all_blocks():
    page = "<head><title>T</title></head><nav>menu</nav><p>a <b>b</b>\n c<br>d&lt;<script>if (a < b) '</p>'</script>e <button>press"
    assert visible_text(page) == "menu\na b c\nd<e press"
    assert visible_text("<svg>" * 20_000 + "x" + "<script>never ends") == "x"


@pytest.fixture(scope="module")
def weights(spark):
    """Learned from pages that mark their article and write it in paragraphs only."""
    article = "<h1>Words</h1>" + "<p>Some words of an <b>article</b> that is written in paragraphs.</p>" * 6
    page = AROUND % f"<div>Top stories</div><article>{article}</article><div><a href=/a>Elsewhere</a> <a href=/b>on this site</a></div>"
    return learn_weights(spark.createDataFrame([(i, None, page, None) for i in range(50)], PAGES))


@pytest.mark.parametrize(
    "outer, inner",
    [("%s", "<p>%s</p>"), ("%s", "<div>%s</div>"), ("<div>%s</div>", "<div><span>%s</span></div>"), ("<ul>%s</ul>", "<li>%s</li>"),
     ("<table>%s</table>", "<tr><td>%s</td></tr>"), ("<section>%s</section>", "<blockquote>%s</blockquote>"), ("%s", "%s<br><br>")],
)
def test_articles_without_markup_are_kept_whole(weights, outer, inner):
    parts = ["A title", *[f"Block {i} has a number of words to read, {'more of them, ' * (i % 4)}and ends." for i in range(8)], "The end."]
    page = AROUND % (outer % "".join(inner % p for p in parts))
    assert main_text(page, weights) == " ".join(parts)
