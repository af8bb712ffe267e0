"""Main text of pages made up for the tests: with and without a marked article, and in odd shapes."""

import random

from plantledger.llm.page_wrappers import MAX_DEPTH, Wrapper, extract_text, infer_wrappers, main_text, merged

SCHEMA = "page_id bigint, url string, html string, site string, text string"


def marked(title: str, *paragraphs: str) -> str:
    return f"""<!DOCTYPE html><html><head><title>{title} | News</title><style>p{{}}</style><script>var a = "</p><article>";</script></head>
    <body class="with-sidebar"><header><h1>The Site</h1></header><nav><ul><li><a href="/">Home</a><li><a href="/b">B</a></ul></nav>
    <div class="cookie-notice">We use cookies.</div><!-- <p>hidden</p> -->
    <article class="post comments-open"><header><h1>{title}</h1></header>{''.join(f'<p>{p}' for p in paragraphs)}
    <div class="ad-slot">Buy now</div><form><p>Your name</p><input></form></article>
    <aside>Most read</aside><section id="comments"><article><p>First!</p></article></section><footer>&copy; Site</footer></body></html>"""


def unmarked(number: int) -> str:
    text = random.Random(number)
    body = "".join(f"<p>{' '.join(text.choice('lorem ipsum dolor sit amet'.split()) for _ in range(30))} {number}.</p>" for _ in range(number % 3 + 1))
    links = "".join(f"<td><a href='{i}'>Story {i + number}</a></td>" for i in range(4))
    return f"<table><tr>{links}</tr></table><div id=top>All the news since 1999</div><div class=story>{body}</div><div>Printed on paper</div>"


def test_marked_articles_keep_all_but_what_is_set_apart():
    page = marked("A &amp; B", "One <b>bold</b>\n word &lt;3", "Two<br>lines", "a < b", "<a href=x>all linked</a>")
    assert main_text(page) == "A & B\nOne bold word <3\nTwo lines\na < b\nall linked"


def test_other_pages_lose_what_their_site_repeats():
    pages = {i: unmarked(i) for i in range(6)}
    site = Wrapper()
    for page in pages.values():
        site.add_page(page)
    for i, page in pages.items():
        lines = main_text(page, site.template_slots()).split("\n")
        assert len(lines) == i % 3 + 1 and all(line.endswith(f" {i}.") for line in lines)


def test_differences_become_optional_and_repeated_groups():
    site = Wrapper()
    for page in ("<h1>a</h1><p>x</p><footer>f</footer>", "<h1>b</h1><p>x</p><p>y</p><footer>f</footer>", "<h1>c</h1><table></table><footer>f</footer>",
                 "<h1>d</h1><h2>k</h2><p>z</p><h2>l</h2><p>w</p><footer>f</footer>"):
        site.add_page(page)
    assert site.expression() == "h1(#) (h2(#)? table()? p(#)?)+ footer(=)" or site.expression() == "h1(#) table()? (h2(#)? p(#)?)+ footer(=)"


def test_parts_merge_into_the_same_template():
    pages = [unmarked(i) for i in range(9)]
    parts = []
    for i in range(3):
        parts.append(Wrapper())
        for page in pages[i::3]:
            parts[-1].add_page(page)
    whole = Wrapper()
    for page in pages:
        whole.add_page(page)
    texts = [part.to_json() for part in parts]
    assert merged(texts).template_slots() == merged(texts[::-1]).template_slots() == whole.template_slots() != []
    assert merged(texts).slots == whole.slots


def test_pages_without_a_variant_keep_their_text():
    # Copies of one page never vary, which does not make their text a template.
    site = Wrapper()
    for _ in range(3):
        site.add_page("<div><p>Only this long sentence stands here.</p></div>")
    assert main_text("<div><p>Only this long sentence stands here.</p></div>", site.template_slots()) == "Only this long sentence stands here."


def test_odd_pages(spark):
    deep = "<div>" * (MAX_DEPTH * 3) + "deep" + "</div>" * (MAX_DEPTH * 3) + "<p>after"
    odd = {"": "", "plain text": "plain text", "<p": "<p", "<a<a<a" * 50_000: None, deep: "deep\nafter", "<!-- open <p>x": "", "&#0; &nbsp; &bogus;": None,
           "<p>" + "long " * 200_000: "long " * 199_999 + "long", "</div></p><li>x<li>y": "x\ny", "<p title=\"a>b\">q": "q"}
    rows = [(i, "http://odd.example/", html, "s", "t") for i, html in enumerate(odd)]
    rows += [(100, None, marked("No address", "x"), None, None), (101, "http://odd.example/", None, None, None), (102, "no host", "<p>y", None, None)]
    rows += [rows[8], (None, "HTTP://Other.example:80/a", marked("T", "u"), None, None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = extract_text(table).collect()
    assert len(got) == len(rows) and all(row["n_chars"] == len(row["text"]) for row in got)
    text = {row["page_id"]: row["text"] for row in got}
    assert all(text[i] == expected for i, expected in enumerate(odd.values()) if expected is not None)
    assert (text[100], text[101], text[102], text[None]) == ("No address\nx", "", "y", "T\nu")
    assert {row["site"] for row in infer_wrappers(table).collect()} == {"odd.example", "other.example:80"}
    assert extract_text(table.limit(0)).isEmpty()
