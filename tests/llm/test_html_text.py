from reelrank.llm import html_text as h

SCHEMA = "page_id long, url string, html string, path string"

# An invented page with every kind of boilerplate around and inside the article.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="has-sidebar">
<header><a href="/">Site</a> slogan</header><nav><ul><li>Menu</ul></nav>
<div class="cookie-notice"><p>We use cookies</p></div><div id="content-%d" class="post-%d">
<article><h1>Title &amp; more</h1><script>var t="</p>";</script>
<p>First <b>para<i>graph</i>
 goes</b>&nbsp;on<p>Second &lt;p&gt; x<br>y<!-- <p>hidden</p> --><div class="ad">Buy</div><ul><li>one<li>two</ul>
<form><p>Mail?</p></form><section><h2>Part</h2>loose text</section></article></div>
<section class="comments"><p>Great article, I think so too and write at length about it!</p></section>
<aside><p>Side</p></aside><footer>&copy; host</footer></body></html>"""
TEXT = "Title & more\nFirst paragraph goes on\nSecond <p> x y\none\ntwo\nPart\nloose text"


def test_article_without_boilerplate(spark):
    rows = [(i, f"https://a.example/{i}", PAGE % (i, i), "clash") for i in range(5)]
    rows += [(9, "http://a.example:80/x", "<body><div><p>Other layout", ""), (10, None, "plain text", ""), (11, "x", None, ""),
             (12, "https://b.example", "", ""), (12, "https://b.example", "", ""), (13, "https://b.example", "<nav>menu</nav>", ""),
             (14, "https://c.example", "<p>" + "a <b>" * 100_000, ""), (15, "https://c.example", "<div>" * 5000 + "deep < 3 <a title='>'>x</a>", "")]
    got = h.extract_text(spark.createDataFrame(rows, SCHEMA)).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows)
    assert {texts[i] for i in range(5)} == {TEXT}
    assert [texts[i] for i in range(9, 14)] == ["Other layout", "plain text", "", "", ""]
    assert texts[14] == " ".join("a" * 100_000)
    assert texts[15] == "deep < 3 x"
    assert h.extract_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_host_vote_overrules_a_misleading_page(spark):
    page = "<body><div class='story'><p>%s</p></div><div class='x'><p>%s</p></div></body>"
    rows = [(i, "https://d.example/", page % ("story " * 50, "see"), "") for i in range(3)]
    rows.append((3, "https://d.example/", page % ("short story", "unrelated " * 80), ""))
    got = {r.page_id: r.text for r in h.extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[3] == "short story"


def own_text(html):
    page = h.parse(html)
    return h.text_at(page, h.main_path(page))


def test_wrappers_with_boilerplate_words_keep_the_page():
    comments = "<div class='comments'><article><p>" + "I think so too. " * 40 + "</p></article></div>"
    article = "<article><h1>Title</h1><p>Some text of the page.</p></article>"
    for words in ("site has-sidebar", "single comments-open"):
        page = f"<body><div id='page' class='{words}'><div class='sidebar'><p>Side</p></div>{article}{comments}</div></body>"
        assert own_text(page) == "Title\nSome text of the page."
    assert own_text("<div class='form-footer'><p>Only text here</p></div>") == "Only text here"


def test_long_articles_keep_what_lies_beside_their_container():
    body = "<p>" + "long text " * 200 + "</p>"
    page = f"<main><article><h1>Title</h1><div class='entry-content'>{body}</div><p>End</p></article><ul><li><a href='/'>Next</a></ul></main>"
    lines = own_text(page).split("\n")
    assert (lines[0], lines[-1], len(lines)) == ("Title", "End", 3)


def test_article_in_two_containers_is_kept_whole():
    page = h.parse("<body><div class='story'><p>first part of it</p></div><div class='more'><p>second part of it</p></div></body>")
    assert h.text_at(page, h.best_path(page, "body/div.story")) == "first part of it\nsecond part of it"


def test_headings_and_sections_may_be_named_like_boilerplate():
    page = own_text("<body><article><p>Start</p><h2 id='related-work'>Related work</h2><h2 id='search'>Search</h2><section id='social-impact'><p>Impact</p></section>"
                    "<p class='notice-period'>A month</p><div class='comment-list'><p>Nice!</p></div><div class='share'>Share it</div></article></body>")
    assert page == "Start\nRelated work\nSearch\nImpact\nA month"


def test_what_lies_beside_the_content_of_a_post_is_kept():
    page = own_text("<body><div class='post'><h1>Title</h1><p>Lead</p><div class='content'><p>" + "long text " * 300 + "</p></div><p>Last line</p></div><p>Imprint</p></body>")
    assert [line[:9] for line in page.split("\n")] == ["Title", "Lead", "long text", "Last line"]


def test_tags_without_an_end():
    assert own_text("<html><head><title>No</title><meta charset=utf-8><body><p>Yes</p></body></html>") == "Yes"
    assert own_text("<article><p>one <svg class='i'/>two</p><p>three</p></article>") == "one two\nthree"
    assert own_text("<p>text</p><script>if (a > b) run()") == "text"
    assert own_text("<p>text</p>" + "a <b " * 200_000) == "text\na"
