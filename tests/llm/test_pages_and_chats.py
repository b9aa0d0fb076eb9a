"""Web pages, archives, URL rules and chats.  All pages, chats and addresses
here are made up for the tests."""

from __future__ import annotations

import hashlib
import time

from ebbtide.llm.chat import escape, format_reply_trees, format_turns, linear_replies, read_turns, unescape
from ebbtide.llm.main_text import fit_main_text, main_text, training_nodes
from ebbtide.llm.page_tree import parse_page
from ebbtide.llm.reputation import judge_urls
from ebbtide.llm.warc import LoserTree, archive_index, capture_histories, write_archives
from ebbtide.session import new_run_folder

LINE = "A sentence of the story, with a comma, that goes on for a while. "
PAGE = f"""<!doctype html><html><head><title>T</title><style>p>b{{}}</style></head><body>
<div class="cookie-notice">We use cookies. <a href=x>OK</a></div>
<header class="site-header"><a href=/>Home</a></header><nav><ul><li><a href=1>One</a><li><a href=2>Two</a></ul></nav>
<div id=content><h1>Head&shy;line &amp; more</h1><p>{LINE * 3}<p>{LINE}<br>next &lt;b&gt;<script>var t="</p>";</script>
<ul><li>First point of the story<li>Second point</ul><p>{LINE * 2}</div>
<aside class="sidebar"><h3>Popular</h3><a href=3>Other</a></aside>
<form action=s><label>Mail</label><input name=m></form>
<section id="comments"><div class="comment"><p>{LINE}</p></div></section>
<footer>&copy; Someone <a href=4>Terms</a></footer>"""


def test_elements_within_a_line_do_not_end_it():
    page = "<div><p>one <script>x</script> two <button>ok</button><svg><path/></svg> three</p><p>four"
    paragraphs = [n for n in parse_page(page) if n.tag == "p"]
    assert [" ".join("".join(text for _, text, _ in n.pieces).split()) for n in paragraphs] == ["one two three", "four"]
    assert len({block for block, _, _ in paragraphs[0].pieces}) == 1


def test_end_tags_without_an_element_cost_nothing():
    start = time.process_time()
    assert len(parse_page("<div>" * 20_000 + "</section>" * 20_000)) == 20_001
    assert time.process_time() - start < 5


def test_main_text_of_pages(spark):
    model = fit_main_text(spark)
    features, answers = training_nodes(60, seed=77)
    assert ((model.log_odds(features) > 0) == answers).mean() > 0.98
    rows = [(0, PAGE), (1, None), (2, ""), (3, "no markup  at\nall " + LINE * 5), (4, "<p" * 5000)]
    pages = spark.createDataFrame(rows, "page_id int, html string")
    found = {r["page_id"]: r["text"] for r in pages.select("page_id", main_text(pages["html"], model).alias("text")).collect()}
    story = LINE.strip()
    assert found[0].split("\n") == [
        "Head­line & more",
        " ".join([story] * 3),
        f"{story} next <b>",
        "First point of the story",
        "Second point",
        " ".join([story] * 2),
    ]
    assert found[1] == found[2] == ""


def test_escapes_are_reversible():
    quotes = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "\\", "<<|text|>", "[\\[INST]\\\\", "", "<|turn|>user<|text|>"]
    assert [unescape(escape(q)) for q in quotes] == quotes
    turns = [("assistant" if k % 2 else q, q) for k, q in enumerate(quotes)]
    text, spans = format_turns(turns)
    assert read_turns(text) == turns
    assert [unescape(text[a:b]) for a, b in spans] == quotes[1::2]


def test_every_branch_is_one_conversation(spark):
    rows = [("t", "1", None, "user", "a", 0.0), ("t", "2", "1", "assistant", "b", 1.0), ("t", "3", "1", "assistant", "c", 5.0)]
    rows += [("t", "4", "2", "user", "d", None), ("t", "5", "4", "assistant", None, 0.0), ("u", "6", "gone", None, "e", 0.0)]
    messages = spark.createDataFrame(
        rows, "tree_id string, message_id string, parent_id string, role string, text string, score double"
    )
    found = {(r["tree_id"], r["branch"]): [t for _, t in read_turns(r["formatted"])] for r in format_reply_trees(messages).collect()}
    assert found == {("t", 1): ["a", "c"], ("t", 2): ["a", "b", "d", ""], ("u", 1): ["e"]}
    assert format_reply_trees(messages, best=1).count() == 2


def test_long_and_repeated_turns_stay_in_order(spark):
    rows = [(1, n, "user", str(n)) for n in range(37)] + [(2, 0, "user", "x"), (2, 0, "user", "x"), (2, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["tree_id"]: [t for _, t in read_turns(r["formatted"])] for r in format_reply_trees(linear_replies(table)).collect()}
    assert found == {1: [str(n) for n in range(37)], 2: ["x", "x", ""]}


def test_archives_round_trip(spark):
    tricky = "x" * 50 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" + "é" * 40
    pages = {5: tricky, 2: tricky, 9: tricky, 3: "short", 4: "short", 1: None, 7: "", 8: "y" * 100}
    urls = {5: "https://b.example/x", 2: None, 9: "http://a.example/a b\r\nWARC-Type: x"}
    rows = [(i, urls.get(i, f"http://www.a.example/{i}#f"), h) for i, h in pages.items()]
    path = new_run_folder(spark, "test-warc")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    index = capture_histories(archive_index(spark, path), rows_per_merge=3).collect()
    assert [(r["url_key"], r["page_id"]) for r in index] == sorted((r["url_key"], r["page_id"]) for r in index)
    payload = {i: (h or "").encode() for i, h in pages.items()}
    assert {r["page_id"]: (r["payload_bytes"], r["payload_digest"]) for r in index} == {
        i: (len(p), hashlib.sha256(p).hexdigest()) for i, p in payload.items()
    }
    assert {r["page_id"]: r["refers_to"] for r in index if r["record_type"] == "revisit"} == {5: 2, 9: 2}


def test_loser_tree_merges():
    runs = [[(1,), (4,), (9,)], [], [(2,), (2,)], [(0,), (10,)], [(4,)]]
    for n in range(len(runs) + 1):
        assert list(LoserTree(runs[:n])) == sorted(sum(runs[:n], []))


def test_urls_are_judged_by_rule_then_reputation(spark):
    urls = ["HTTP://A.Example.NET/en/1", "http://x.net", "http://net/de", "http://example.com/de/?q", "http://b.org/fr/x"]
    urls += [None, "no scheme", "http://bad.example.io/1", "http://good.example.io/1", "http://new.example.io/"]
    outcomes = [("bad.example.io", 1)] * 60 + [("good.example.io", 0)] * 60 + [("", 1), (None, 1), ("good.example.io", None)]
    found = {
        r["page_id"]: (r["rule"], r["verdict"])
        for r in judge_urls(
            spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"),
            spark.createDataFrame(outcomes, "host string, bad int"),
        ).collect()
    }
    assert [found[i] for i in range(len(urls))] == [
        ("example.net/en/", "allow"), (None, "allow"), ("net/", "block"), ("example.com/de/", "block"),
        ("org/fr/", "allow"), (None, "allow"), (None, "allow"), (None, "block"), (None, "allow"), (None, "allow"),
    ]
