"""Main texts of pages that the labeller has not seen, and of odd pages made up for the test."""

from waybill.llm import main_text
from waybill.llm.sample_pages import Writer

PAGE = """<!doctype html><title>Glue</title><nav><ul><li><a href="/">Home</a><li><a href="/faq">Contact</a></ul></nav>
<!-- <p>old</p> --><script>if (a < b) write("<p>x</p>")</script><div class="cookie-banner"><p>We use cookies</p><button>Accept</button></div>
<article><h1>How to &quot;glue&quot; wood</h1><p>Spread
  the&nbsp;glue <b>thinly.<p>Press both sides together &amp; wait for an hour.<br>Then sand it.</p>
<ul><li>one brush<li>two clamps</ul></article>
<section class="comments"><div class="comment"><b>Ann</b><p>Thanks a lot!</p><a href="#">Reply</a></div></section>
<form class="search"><label>Search</label><input></form><footer>&copy; 2026 all rights reserved</footer>"""
TEXT = 'How to "glue" wood\nSpread the glue thinly.\nPress both sides together & wait for an hour. Then sand it.\none brush\ntwo clamps'


def test_labels_of_unseen_pages():
    writer, weights = Writer(71), main_text.train()
    right = total = 0
    for _ in range(300):
        html, kept = writer.page()
        blocks = {b.text: b.text in kept for b in main_text.Blocks().read(html)}
        found = set(next(main_text.main_texts([html], weights)).split("\n"))
        right += sum((text in found) == keep for text, keep in blocks.items())
        total += len(blocks)
    assert right / total > 0.985


def test_odd_pages(spark):
    long = PAGE.replace("<ul><li>one", "<p>Wait for another hour, then press again.</p>" * 3000 + "<ul><li>one")
    rows = [(1, "a", PAGE), (2, None, None), (3, "c", ""), (4, "d", "<div><"), (5, "e", long), (1, "a", PAGE), (None, "f", "<nav><a>Home</a></nav>"), (7, "g", "<div>" * 3000)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, text string, n_chars int")
    found = {(r.page_id, r.url): r for r in main_text.extract(frame).collect()}
    assert len(found) == 7 and main_text.extract(frame).filter("page_id = 1").count() == 2
    assert found[1, "a"].text == TEXT and found[1, "a"].n_chars == len(TEXT)
    assert found[5, "e"].text.count("another hour") == 3000
    assert {k: r.text for k, r in found.items() if k[0] in (None, 2, 3, 7)} == {(2, None): "", (3, "c"): "", (None, "f"): "", (7, "g"): ""}
    assert main_text.extract(frame.limit(0)).count() == 0
