import time

from pyspark.sql import functions as F

from tessera.llm.main_text import extract, main_text

# A made-up page with everything that isn't part of its article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
<div id="cookie-notice">We use cookies</div><nav><a href=/>Home</a></nav><div class="layout"><main><article><header><h1>Big   news &amp; more</h1></header>
<p>First <a href=x>linked</a> part is here, long enough.<script>var t="</p>";</script><ul><li>one<li>two</ul><!-- no --><section><h2>Sub</h2><p>Second&nbsp;one with<br>break.</p></section>
<div class="comments"><p>A reader says something very long here, indeed it is very long.</p></div></article></main><aside>side</aside></div>
<form><p>Send</p></form><div class="ad">Buy</div><footer>&copy; me</footer></body></html>"""


def test_only_the_article_stays():
    assert extract(PAGE) == "Big news & more\nFirst linked part is here, long enough.\none\ntwo\nSub\nSecond one with break."
    assert extract("<p>just <b>te</b>xt") == "just text"
    assert extract("a < b &lt; c") == "a < b < c"
    assert extract("<div><div><p>aa aa</p><p>bb</p></div></div><!-- open") == "aa aa\nbb"


def test_sections_right_in_the_body_all_stay():
    sections = [[f"Section {i} says in its line {k} what it has to say." for k in range(6)] for i in range(3)]
    markup = "".join("<section>" + "".join(f"<p>{line}</p>" for line in s) + "</section>" for s in sections)
    assert extract(f"<body><nav><a href=/>Home</a></nav>{markup}<footer>me</footer>") == "\n".join(sum(sections, []))


def test_layout_names_dont_hide_the_article():
    lines = [f"Line {k} of an article that goes on for a while." for k in range(6)]
    text = "".join(f"<p>{line}</p>" for line in lines)
    for name in "content has-sidebar", "content widget", "search-results article-body":
        assert extract(f'<body><div class="{name}">{text}</div><div class="ad">Buy</div>') == "\n".join(lines)
        assert extract(f'<main><div class="{name}"><div class="widget">Tags</div>{text}</div></main>') == "\n".join(lines)
    # Next to an article element, the same names do mark something else.
    assert extract(f'<article><p>Short news.</p></article><div class="sidebar">{text}</div>') == "Short news."
    assert extract(f'<div>{text}</div><div class="comments"><p>{"So true! " * 99}</p></div>') == "\n".join(lines)


def test_time_grows_with_the_length_of_nested_markup():
    took = []
    for n in 2000, 16_000:
        start = time.process_time()
        assert extract("<p>text" + "<font>" * n + "<x>" * n + "</i>" * n) == "text"
        took.append(time.process_time() - start)
    assert took[1] < 40 * took[0] + 0.5  # eight times the length


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, html string")
    assert pages.select(main_text("html").alias("t")).count() == 0


def test_odd_pages(spark):
    long = "<p>" + "word " * 50_000
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<"), (4, "<div>" * 3000 + "deep"), (5, long), (5, long)], "page_id long, html string").withColumn("text", F.lit("clash"))
    got = sorted((r.page_id, len(r.text)) for r in pages.withColumn("text", main_text("html")).collect())
    assert got == [(1, 0), (2, 0), (3, 1), (4, 4), (5, 249_999), (5, 249_999)]
