"""Main texts of made-up sites with menus, adverts, comments and broken markup."""

import time

from tributary.llm.page_text import align, blocks, expression, extract_texts, fold, infer_wrappers


def page(paragraphs, *, advert=False, comments=0, article="article"):
    body = "".join(f"<p class=x{i}>{p}" for i, p in enumerate(paragraphs))
    return (
        "<!DOCTYPE html><html><head><title>T</title><script>if (a<b) x('</p>')</script></head><body>"
        "<header><p>Site</p></header><nav><ul><li><a href='/a'>A</a><li><a href=\"/>\">B</a></ul></nav>"
        + ("<div class='ad-box'>Buy <b>now</b></div>" if advert else "")
        + f"<{article}><h1>Head &amp; tail</h1>{body}</{article}>"
        + "<!-- <p>hidden</p> -->"
        + ("<section id='comments'>" + "<div><p>me too</p></div>" * comments + "</section>" if comments else "")
        + "<aside><p>Side</p></aside><form><p>Mail</p><input name=x></form><footer>&copy; Us</footer></body></html>"
    )


def test_extracts_the_article(spark):
    long = ["Some  <b>bold</b>\n text&nbsp;here", "More &lt;text&gt;", "", "z" * 50_000]
    rows = [
        (1, "http://a.example.com/1", page(long)),
        (1, "http://a.example.com/1", page(long)),
        (2, "https://A.example.com:80/2?q", page(["Only one paragraph of text, long enough"], advert=True, comments=3)),
        (3, "http://a.example.com/3", page([], comments=1)),
        (4, "http://b.example.com/", page(["No article element " * 9, "but much text " * 9], article="div")),
        (5, None, None),
        (6, "not a url", "just text"),
        (7, "http://a.example.com/7", ""),
        (8, "http://a.example.com/8", page(["cut off"])[:330]),
    ]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'clash' as text", "1 as host")
    got = sorted((r.row.page_id, r.text) for r in extract_texts(table).collect())
    whole = "Head & tail\n\nSome bold text here\n\nMore <text>\n\n" + "z" * 50_000
    assert got[:2] == [(1, whole), (1, whole)]
    assert dict(got[2:]) == {
        2: "Head & tail\n\nOnly one paragraph of text, long enough",
        3: "Head & tail",
        4: "Head & tail\n\n" + ("No article element " * 9).strip() + "\n\n" + ("but much text " * 9).strip(),
        5: "",
        6: "just text",
        7: "",
        8: dict(got)[8],
    }
    assert "Site" not in dict(got)[8]
    assert extract_texts(table.limit(0)).count() == 0


def test_wrapper_has_optional_and_repeated_groups(spark):
    rows = [("http://a.example.com/1", page(["x", "y"])), ("http://a.example.com/2", page(["x"], advert=True))]
    wrapper = infer_wrappers(spark.createDataFrame(rows, "url string, html string")).first().wrapper
    assert "(<p.x>#</p>)+" in wrapper
    assert "(<div.ad.box>#</div>)?" in wrapper


def test_alignment():
    node = lambda label, *inner: [label, "", list(inner)]
    a = fold([node("h"), node("p"), node("p"), node("f")])
    b = fold([node("h"), node("q", node("i")), node("f")])
    assert expression(align(a, b)) == "<h></h>(<p></p>)*(<q><i></i></q>)?<f></f>"
    assert align([], []) == []


def test_pages_of_a_less_common_layout_keep_their_text(spark):
    rows = [(i, "http://a.example.com/", page(["A paragraph of the usual layout"] * 4)) for i in range(9)]
    rows.append((9, "http://a.example.com/old", page(["An older page"], article="div class=text").replace("</div class=text>", "</div>")))
    found = extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string"), carry=["page_id"])
    assert {r.row.page_id: r.text for r in found.collect()}[9] == "Head & tail\n\nAn older page"


def test_deep_and_unclosed_markup(spark):
    deep = "<div>" * 3000 + "<p>Deep down</p>" + "</div>" * 3000
    rows = [(1, "http://deep.example.com/", deep), (2, "http://deep.example.com/2", "<div>" * 2999 + "Less deep")]
    found = extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string"), carry=["page_id"])
    assert {r.row.page_id: r.text for r in found.collect()} == {1: "Deep down", 2: "Less deep"}
    start = time.time()
    for unclosed in ("<a ", "<a '", "<a \"x", "<!", "<p x='\">", "< "):
        list(blocks(f"<p>First</p>{unclosed * (1_000_000 // len(unclosed))}"))
    assert time.time() - start < 30
