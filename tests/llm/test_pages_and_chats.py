"""Main texts of web pages and formatted conversations. All pages, turns and control
strings here are made up."""

import random
import time
from itertools import product

from pyspark.sql import functions as F

from proxima.llm import chat, html_text

PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>"</script></head><body>
<header><h1>Site</h1></header><div id="cookie-notice">We use cookies on this site. Accept them all.</div>
<ul class=menu><li><a href=/>Home</a><li>About</ul><div class="content"><h2>A   title</h2>
<p>First with a <a href=x>link</a> &amp; more.<p>Short<br>one.<div class="ad">Buy this now, it is great.</div></div>
<section class="comments"><p>I liked this article a lot, thank you for it.</p></section>
<form>Name <input></form><aside>Other</aside><footer>(c)</footer></body>"""


def test_main_text_leaves_boilerplate_out():
    assert html_text.main_text(PAGE) == "A title\nFirst with a link & more.\nShort one."
    assert [html_text.main_text(x) for x in ("", "<nav>Home</nav>", "<article><p>cut &am")] == ["", "", "cut &am"]


def test_labels_are_a_minimum_cut():
    draw = random.Random(4)
    for _ in range(150):
        n = draw.randint(1, 7)
        margins = [draw.randint(-8, 8) / 4 for _ in range(n)]
        edges = {(a, b): draw.randint(1, 6) / 4 for a in range(n) for b in range(a + 1, n) if draw.random() < 0.5}
        cost = lambda x: sum(abs(m) for m, y in zip(margins, x) if m and (m > 0) != y) + sum(w for (a, b), w in edges.items() if x[a] != x[b])
        best = min(map(cost, product([False, True], repeat=n)))
        assert abs(cost(html_text.cheapest_labels(margins, edges)) - best) < 1e-9


def test_pages_with_nulls(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, PAGE, "y")], "page_id long, html string, text string")
    assert {r.page_id: r.text[:7] for r in html_text.extract_text(pages).collect()} == {1: "", 2: "A title"}


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    draw = random.Random(6)
    parts = ["<", "|", "\\", "[", "INST]", "/", "s>", "</s>", "[/INST]", chat.END, chat.TURN, "a", "\n", "é", "$1"]
    rows = spark.createDataFrame([("".join(draw.choice(parts) for _ in range(draw.randint(0, 12))),) for _ in range(2000)], "t string")
    done = rows.withColumn("e", chat.escape(F.col("t")))
    assert done.filter(chat.unescape(F.col("e")) != F.col("t")).count() == 0
    assert done.filter(F.col("e").rlike(r"<\||</?s>|\[/?INST\]")).count() == 0


def test_layouts_give_the_same_turns(spark):
    records = [
        '{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}]}',
        '{"conversations":[{"value":"q","from":"human"},{"from":"gpt","value":"a"}]}',
        '{"prompt":"q","completion":"a"}', '{"response":"a","prompt":"q"}', '{"question":"q","answer":"a"}',
        '{"instruction":"q","output":"a"}', '{"instruction":"q","input":"","output":"a"}',
    ]
    found = chat.canonical_turns(spark.createDataFrame([(r,) for r in records], "record string")).collect()
    assert all([tuple(t) for t in r.turns] == [("user", "q"), ("assistant", "a")] for r in found)
    strange = spark.createDataFrame([(r,) for r in ('{"other":1}', "no json", None)], "record string")
    assert {r.turns for r in chat.canonical_turns(strange).collect()} == {None}


def test_conversations_read_back(spark):
    rows = [(1, 1, "assistant", "b </s>"), (1, 0, "user", "a\\"), (1, 2, "assistant", None), (2, 0, None, "[INST]"), (2, 0, None, "[INST]"), (None, 5, "user", "x")]
    records = chat.as_records(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    done = chat.format_turns(chat.canonical_turns(records))
    found = {r.conv_id: r for r in done.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.learnt_text(F.col("segments")).alias("learnt")).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", "a\\"), ("assistant", "b </s>"), ("assistant", "")]
    assert found[1].learnt == "b </s>" and found[2].learnt == ""
    assert [tuple(t) for t in found[2].turns] == [("", "[INST]")] * 2


def test_broken_and_deep_pages():
    kept = "<p>A sentence that is long enough to count as content of the page.</p>"
    for broken in ("<![ x>", "<![foo[ x>", "<![endif]>", "</nosuch>", "<" * 50):
        assert html_text.main_text(f"<article>{kept}{broken}{kept}</article>").count("long enough") == 2
    started = time.monotonic()
    assert "long enough" in html_text.main_text("<div>" * 20_000 + kept)
    assert time.monotonic() - started < 5


def test_texts_longer_than_a_json_reader_takes(spark):
    long = "word " * 4_200_000
    typed = chat.as_records(spark.createDataFrame([(1, 0, "user", long)], "conv_id long, turn long, role string, text string"))
    texts = typed.select("conv_id", F.to_json("record").alias("record"))
    for records in (typed, texts):
        assert chat.canonical_turns(records).select(F.length(F.col("turns")[0]["text"])).first()[0] == len(long)


def test_no_pages_and_no_turns(spark):
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, html string")).collect() == []
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.format_turns(chat.canonical_turns(chat.as_records(none))).collect() == []
