"""Main texts of small made-up pages, and removal of what a site repeats."""

import pytest

from fleetpulse.llm import pagetext as T

CASES = [
    ("", ""),
    ("plain &lt;text&gt; &amp &copy; x", "plain <text> & © x"),
    ("<p>one<p>two <b>bold<br>next</b>\n\n three</p>tail", "one\n\ntwo bold next three\n\ntail"),
    ("<title>t</title><script>var a='</p><article>';</script><p>a < b & c<!-- x <p>no --> d", "a < b & c d"),
    ("<nav><p>menu</p></nav><article><header><h1>T</h1></header><p>x</p><aside>y</aside><div class='comments'>c</div></article>more", "T\n\nx"),
    ("<header>site</header><main><p title='a > b'>x</p></main><footer>f</footer>", "x"),
    ("<div class=\"ad\">buy</div><div class='post related-topics'>text</div><form>f<p>g</form>", "text"),
    ("<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>1<td>2<tr><td>3</table>", "a\n\nb\n\nc\n\n1\n\n2\n\n3"),
    ("<article>a&nbsp;b<span>c</span></article><article>d</article><p>e", "a bc\n\nd"),
    ("cut <b", "cut"),
    ("<p>a</p></div></p><p>b</p><a href='x", "a\n\nb"),
    ("x<textarea><p>no</textarea>y<style>z", "xy"),
    ("<p>one <script>1</script>two <span class='share'>s</span>three <button>b</button></p>", "one two three"),
    ("<article><h2 id='cookies'>Cookies</h2><p class='share-price'>Up.</p><section id='social-policy'>s</section></article>", "Cookies\n\nUp.\n\ns"),
    ("<article><p>a</p><section class='comments'>c</section><section class='related'>r</section></article>", "a"),
    ("<form action='/'><nav>menu</nav><h1>T</h1><p>The text of the page</p><input></form><p>after</p>", "T\n\nThe text of the page\n\nafter"),
    ("<div>" * 3000 + "deep", "deep"),
]


@pytest.mark.parametrize("html, text", CASES)
def test_text(html, text):
    assert T.Page(html).text() == text


def test_templates_are_found_by_host(spark):
    page = "<body><div><div>Read our {} guides</div><p>Own text {}</p></div>{}</body>"
    rows = [(i, "http://One.example/%d" % i, page.format("many", i, "<ul><li>Home</ul>"), "x") for i in range(30)]
    rows += [(50, "http://two.example/", page.format("many", 50, ""), "x"), (51, None, None, "x"), (None, "no url", "<p>z", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in T.page_texts(pages).collect()}
    assert found == {i: f"Own text {i}" for i in range(30)} | {50: "Read our many guides\n\nOwn text 50", 51: "", None: "z"}


def test_repeated_articles_stay(spark):
    rows = [(i, "http://a.example", "<article><h1>T</h1><p>same</p></article><div>site</div>") for i in range(40)]
    found = T.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in found} == {"T\n\nsame"}


def test_lists_and_tables_of_articles_stay(spark):
    cells = "<table><tr><td>Yes</td><td>{0}</td></tr></table><ul><li>Salt</li><li>{0} g</li></ul><ul><li>Serve</li></ul>"
    around = "<div>Prices may change</div><ul><li><a href='/'>Home</a></li></ul>"
    article = "<article><p>Own {0}</p>" + cells + around + "</article>"
    rows = [(i, "http://a.example", article.format(i)) for i in range(30)]
    copied = "<article><div>Only <b>here</b></div></article>"
    rows += [(i, "http://a.example", copied) for i in range(100, 130)]
    found = {r.page_id: r.text for r in T.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    expected = {i: "\n\n".join([f"Own {i}", "Yes", str(i), "Salt", f"{i} g", "Serve"]) for i in range(30)}
    assert found == expected | {i: "Only here" for i in range(100, 130)}


def test_empty_table(spark):
    assert T.page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
