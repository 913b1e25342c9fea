"""Main text of invented pages, with templates that only their recurrence gives away."""

from lodgeflow.llm.page_text import Page, page_texts


def text(source):
    return Page(source).text(set())


def test_markup():
    assert text("<p>One&nbsp;&amp; <b>t</b>wo<br>three<p>four\n\n five<ul><li>a<li>b</ul>") == "One & two three four five a b"
    assert text("<title>no</title><nav>no</nav><article><h1>Yes</h1><script>if (a < b) '</p>'</script><p>text</article><div class='top ad'>no</div>") == "Yes text"
    assert text("<body><header>no</header><main><header><h1>Title</h1></header>it<div id=comments><p>no</div>s end</main>after") == "Title it s end"
    assert text("<!-- <p>no</p> --><p>a <x-y>b</x-y></i> c</p></div> 1 < 2 <") == "a b c 1 < 2 <"
    assert text("") == "" and text("<") == "<" and text("<style>p{}") == ""


def test_templates_are_removed_per_host(spark):
    menu = "<div class='x'><p>Always here</p></div>"
    rows = [(i, f"http://a.example/{i}", f"{menu}<div><p>Story {i}</p></div><p>Bye</p>") for i in range(8)]
    rows += [(20, "http://b.example/1", f"{menu}<p>Other site</p>"), (21, None, None), (22, "", "<article>x</article>"), (22, "", "<article>x</article>")]
    # Copies of one page are no template.
    rows += [(30 + i, "http://c.example/1", "<div>Copied</div>") for i in range(9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'clash' as text")
    found = sorted(((r.page_id, r.text) for r in page_texts(pages).collect()))
    assert found == ([(i, f"Story {i}") for i in range(8)] + [(20, "Always here Other site"), (21, ""), (22, "x"), (22, "x")]
                     + [(30 + i, "Copied") for i in range(9)])
    assert page_texts(pages.limit(0)).collect() == []


def test_templates_in_articles_and_cards_around_the_text(spark):
    notice, card = "<div><p>Now with more rooms</p></div>", "<article><h3>Read next</h3></article>"
    rows = [(i, "http://a.example/", f"<main>{notice}<p>Story {i}</p><ul><li>salt</li><li>herb {i}</li></ul></main>") for i in range(6)]
    rows += [(10 + i, "http://b.example/", f"<div><p>The body of page {i}</p></div><div>{card}<i>{i}</i></div>") for i in range(6)]
    # One article on pages that differ around it only.
    rows += [(20 + i, "http://c.example/", f"<nav>{i}</nav><article>Same</article>") for i in range(6)]
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == ({i: f"Story {i} salt herb {i}" for i in range(6)} | {10 + i: f"The body of page {i} {i}" for i in range(6)}
                     | {20 + i: "Same" for i in range(6)})
    assert text("<div>A body longer than its card</div><section><article>A card</article></section>") == "A body longer than its card A card"


def test_templates_do_not_depend_on_the_size_of_the_host(spark):
    rows = [(i, "http://a.example/", ("<div>Seasonal offer</div>" if i < 6 else "") + f"<p>Story {i}</p>") for i in range(900)]
    found = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {i: f"Story {i}" for i in range(900)}


def test_names_that_only_mention_a_part_keep_their_text():
    story = "<h1>Title</h1><p>The whole story of the day.</p>"
    for name in ("has-sidebar", "post comments-open", "banner-story", "banner", "Sidebar"):
        assert text(f"<div class='{name}'>{story}</div>") == "Title The whole story of the day."
        assert text(f"<nav>Menu</nav><div class='{name}'>{story}</div><div>tail</div>") == "Title The whole story of the day. tail"
    for name in ("comments", "comment-list", "top ad", "site_footer", "cookie-banner"):
        assert text(f"<div>{story}</div><div class='{name}'><p>I liked it much more than the story of yesterday, which was dull.</p></div>") == "Title The whole story of the day."


def test_recurring_headings_stay_and_recurring_notices_go(spark):
    notice = "<div class='x1'><h2>Win a pan</h2><p>Only this week.</p></div>"
    recipe = "<h1>Soup {0}</h1><h2>Ingredients</h2><p>Serves four.</p><ul><li>salt</li><li>herb {0}</li></ul>{1}<ul><li><a href='/'>More soups</a></li></ul>"
    rows = [(i, f"http://a.example/{i}", f"<body><article>{recipe.format(i, notice)}</article>") for i in range(5)]
    rows += [(10 + i, f"http://b.example/{i}", f"<body><div class='content'>{recipe.format(i, notice)}</div>") for i in range(5)]
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Soup {i % 10} Ingredients Serves four. salt herb {i % 10}" for i in [*range(5), *range(10, 15)]}
