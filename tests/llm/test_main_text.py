"""Main text of made-up pages."""

from tictrail.llm.main_text import main_text, with_main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="nav-open">
<header>Site</header><nav><ul><li>Menu</ul></nav><div class="ad top">Buy</div><div id="main"><h1>Head {n}</h1>
<p><b>First&nbsp;&amp; {n}  <i>x</i>y<br>z<p>Second &lt;b&gt;
line {n}</p><p>Read our rules.</p><div class="comments">No!</div><ul><li>one<li>two {n}</ul></div><form>f</form><footer>&copy; me</footer>"""


def expected(n, rules=True):
    return "\n\n".join([f"Head {n}", f"First & {n} xy z", f"Second <b> line {n}", *["Read our rules."] * rules, "one", f"two {n}"])


def test_markup():
    assert main_text(PAGE.format(n=3)) == expected(3)
    assert main_text("<p>out</p><article><header><h1>A</h1></header><p>in &am") == "A\n\nin &am"
    assert main_text("plain <b>te</b>xt") == "plain text" and main_text(None) == main_text("") == main_text("<nav>x") == ""


def test_hints_do_not_discard_the_story():
    story = "<p>A long story about a river and its bridges.</p><p>It has a second part.</p>"
    text = "A long story about a river and its bridges.\n\nIt has a second part."
    side = "<div class='sidebar'>Latest</div>"
    for wrapper in ("div class='content-sidebar-wrap'", "div class='site-content has-sidebar'", "form id='page'"):
        assert main_text(f"<{wrapper}><article>{story}</article>{side}</{wrapper.split()[0]}>") == text
        assert main_text(f"<{wrapper}><div>{story}</div>{side}</{wrapper.split()[0]}>") == text
    assert main_text(f"<div>{story}</div><article class='teaser'>Next: lakes</article>").startswith(text)
    assert main_text("<p>Told <span class='share'>Share</span> twice, at length.") == "Told twice, at length."


def test_template_of_a_host_is_left_out(spark):
    rows = [(i, f"https://a.example/{i}", PAGE.format(n=i), "x") for i in range(60)]
    rows += [(70, "https://b.example/1", PAGE.format(n=70), "x"), (71, None, None, "x"), (71, None, None, "x"), (None, "", "<p>a", None)]
    got = with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows) and texts[71] == "" and texts[None] == "a" and texts[70] == expected(70)
    # "one" is the same on all pages of the host, too.
    assert all(texts[i] == expected(i, False).replace("one\n\n", "") for i in range(60))
    assert with_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_template_counts_all_pages(spark):
    page = "<div class='{0}'><p>Story {1} of its own</p><p>{2}</p></div>"
    rows = [(i, "https://a.example/", page.format("ab"[i % 2], i, f"Layout {i % 2}" if i % 10 else f"Note {i}")) for i in range(200)]
    rows += [(200 + i, "https://b.example/", page.format("a", i, "Few pages")) for i in range(4)]
    rows += [(300 + i, "https://b.example/", page.format("a", 9, "Copied")) for i in range(50)]
    got = with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in got}
    for i in range(200):
        assert texts[i] == f"Story {i} of its own" + ("" if i % 10 else f"\n\nNote {i}")
    assert all(texts[200 + i] == f"Story {i} of its own" for i in range(4))
    assert all(texts[300 + i] == "Story 9 of its own\n\nCopied" for i in range(50))
