from tidewater.llm.html_text import best_path, extract_text, main_text, parse

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head>
<body class=home><div id="top-nav"><a href="/">Home</a> Long menu text that is not part of the article at all</div>
<!-- note --><div class="text-{n} main"><h1>Title &amp; more</h1><p><b>First
 line&nbsp;here.<br>goes on<p>Second <i>li</i>ne with <a href="x>y">a link</a>.<ul><li>one<li>two</ul>
<div class="ad-box">Buy now</div><form>Your mail</form><div class="comments"><p>I liked it</p></div></div>
<aside>Side</aside><footer>&copy; us</footer></body></html>"""
TEXT = "Title & more\nFirst line here. goes on\nSecond line with a link.\none\ntwo"


def extracted(spark, pages):
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'x' as host", "'y' as path")
    return {row["page_id"]: row["text"] for row in extract_text(table).collect()}


def test_main_text():
    page = parse(PAGE.format(n=3))
    path, _ = best_path(page)
    assert path == "/html/body.home/div.main.text-0"
    assert main_text(page, path) == TEXT


def test_noise_names_around_the_article():
    """Elements around the whole article are no noise, but menus and comments inside and beside them are."""
    article = "<h1>Title</h1><p>" + "Running text. " * 20 + "</p>"
    text = "Title\n" + ("Running text. " * 20).strip()
    menu, comments = "<nav>Home and more</nav>", '<div id="comments"><p>' + "I liked it. " * 200 + "</p></div>"
    for around in (
        "<body><form action=x>{}</form>", '<body class="has-sidebar">{}', '<body class="sidebar-right">{}',
        '<body><div class="layout with-menu">{}</div>', '<body><form><div class="sidebar-layout">{}</div></form>',
        '<body><article class="post category-social">{}</article>',
    ):
        page = parse(around.format(f"{menu}<div class=text>{article}</div>{comments}"))
        assert main_text(page, best_path(page)[0]) == text, around
    page = parse(f"<body><div class=text>{article}</div>{comments}<div id=footer>{'All rights reserved. ' * 90}</div>")
    assert main_text(page, best_path(page)[0]) == text


def test_title_and_lead_beside_the_body(spark):
    """A container with most of the article brings the parts beside it, but no menu, sidebar or notice."""
    body = "<div class=body><p>" + "Long text. " * 100 + "</p></div>"
    text = ("Long text. " * 100).strip()
    pages = {
        f"<div class=post><h1>Title</h1><div class=lead>Lead.</div>{body}</div>": f"Title\nLead.\n{text}",
        f"<div class=post><div class=lead><p>Lead.</p></div>{body}<div class=end>End.</div></div>": f"Lead.\n{text}\nEnd.",
        f"<div class=top><h1>Title</h1></div>{body}": f"Title\n{text}",
        f"<div class=post>{body}<div class=share>Share</div><a href=x>Next</a></div>": text,
    }
    rows = [(i, f"http://{i}.org/", f"<body><nav>Menu</nav>{html}<aside>Side</aside>") for i, html in enumerate(pages)]
    assert extracted(spark, rows) == dict(enumerate(pages.values()))


def test_parts_of_an_article_named_like_noise(spark):
    """Headings, sections and tables whose names tell a subject stay; menus, comments and adverts still go."""
    long = "<p>" + "Long text. " * 50 + "</p>"
    text = ("Long text. " * 50).strip()
    pages = {
        f'<article>{long}<section id="search-algorithms"><h2>Search</h2><p>Binary.</p></section></article>': f"{text}\nSearch\nBinary.",
        f'<article>{long}<h2 id="comments">On comments</h2><p>One.</p><h2 id="navigation-menu">Menus</h2></article>': f"{text}\nOn comments\nOne.\nMenus",
        f'<article>{long}<div class="table-widget"><table><tr><td>1<td>2</table></div></article>': f"{text}\n1\n2",
        f"<div class=page><nav>Menu</nav><div class=in>Intro.</div><div class=body>{long}</div><div class=out>End.</div></div>": f"Intro.\n{text}\nEnd.",
        f'<article>{long}<div class="post-comments"><p>Nice!</p></div><div id="comment-list">Nice!</div></article>': text,
        f'<article>{long}<div class="acme-promo">Buy</div><ul class="quick-menu"><li><a href=x>Other page</a></ul></article>': text,
    }
    rows = [(i, f"http://{i}.org/", f"<body>{html}") for i, html in enumerate(pages)]
    assert extracted(spark, rows) == dict(enumerate(pages.values()))


def test_pages_of_a_host_agree(spark):
    """A page whose sidebar-like list is longer than its article is read like the others of its host."""
    odd_one = '<html><body class="home"><div class="text-9 main"><p>Short.</p></div><div class="list"><p>' + "other page " * 200
    pages = [(i, "http://a.org/1", PAGE.format(n=i)) for i in range(9)] + [(9, "http://A.org/2", odd_one)]
    found = extracted(spark, pages)
    assert found == {**{i: TEXT for i in range(9)}, 9: "Short."}
    assert extracted(spark, [(9, None, odd_one)])[9].startswith("other page")


def test_odd_pages(spark):
    pages = {
        1: (None, ""), 2: ("", ""), 3: ("just  text\n&lt;b&gt;", "just text <b>"), 4: ("<p>a < b<p>c", "a < b\nc"),
        5: ("<div", ""), 6: ("<div><p>x</div></div></p>y", "x\ny"), 7: ("<!-- open", ""), 8: ("<script>var x=1", ""),
        9: ("<article>" + "<p>word " * 20_000, "\n".join(["word"] * 20_000)),
        10: ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"),
    }
    found = extracted(spark, [(key, f"http://{key}.org", html) for key, (html, _) in pages.items()])
    assert found == {key: text for key, (_, text) in pages.items()}
    assert extracted(spark, []) == {}
