import hashlib
import random
import re
import zlib

import pytest

from cabmetrics.llm.chat_template import CHATML, TemplateError, compile_template, conversation_digests, format_conversations, read_back
from cabmetrics.llm.decontamination import benchmark_leaks, template_windows, with_known_keys
from cabmetrics.llm.html_text import extract_main_text, main_text
from cabmetrics.llm.license_scan import LicenseTemplate, scan_licenses
from cabmetrics.llm.mixing import mix_sources, repeat_documents
from cabmetrics.llm.quality import score_quality
from cabmetrics.llm.url_filter import filter_urls, held_out_errors
from tests.llm.conftest import prose

ITEM = "Anna drives 120 km in 2 hours and then another 60 km at the same speed so how long does the whole trip take"


def test_leaks_with_other_values(spark, as_documents):
    benchmark = spark.createDataFrame([(7, ITEM), (8, None), (9, "too short")], "item_id bigint, text string")
    texts = [
        None, "", prose(1, 80), f"{prose(2, 30)}. {ITEM} {prose(3, 30)}",
        prose(4, 9) + ". " + ITEM.replace("120", "90").replace("60", "45").replace(" 2 ", " 3 "),
        ITEM.replace("120 km", "90 miles", 1),  # km became miles in one place only
    ]
    found = {r.doc_id: r for r in benchmark_leaks(as_documents(texts), benchmark).collect()}
    assert set(found) == {3, 4, 5}
    assert found[3].changed_slots == 0 and found[4].changed_slots == 3 and found[3].item_id == 7
    assert (found[5].share, found[5].changed_slots) == (1, 2)
    assert benchmark_leaks(as_documents(texts).where("false"), benchmark).collect() == []


def test_inconsistent_values_count_where_few_words_are_unchanged(spark, as_documents):
    shared = "Sara puts 3 apples and 3 pears into each basket before she leaves"
    series = "pay 7 to 7 or 7 by 7 at 7 on 7 off 7 up 7"
    benchmark = spark.createDataFrame([(1, shared), (2, series)], "item_id bigint, text string")
    rest = series.split(" ", 2)[2]
    texts = [shared.replace("3", "4", 1).replace("3", "5"), rest.replace("7", "8"), " ".join(w.replace("7", str(i)) for i, w in enumerate(rest.split(), 10))]
    found = {(r.doc_id, r.item_id): r.share for r in benchmark_leaks(as_documents(texts), benchmark).collect()}
    assert found == {(0, 1): 1, (1, 2): pytest.approx(7 / 9)}


def test_items_without_windows_are_found_as_they_are(spark, as_documents):
    items = [
        "What is the capital of France?", "法国的首都是哪里？", "2 4 8 16 32 64 128 256 512 1024", "Which of these 5 rivers is the longest?", "What is 3 + 4?", None, "?!",
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    texts = [
        f"{prose(1, 20)} what is the capital of France", "小测验：法国的首都是哪里？巴黎。", f"Series: {items[2]}.", f"Question: {items[3]}", "Question: Which of these 7 rivers is the longest?",
        "What is the capital of Spain? 2 4 8 16 32 64 128 256 512 1025. What is 3 - 4?", None, "",
    ]
    found = {(r.doc_id, r.item_id): (r.start, r.share, r.changed_slots) for r in benchmark_leaks(as_documents(texts), benchmark).collect()}
    assert found == {(0, 0): (20, 1, 0), (1, 1): (0, 1, 0), (2, 2): (1, 1, 0), (3, 3): (1, 1, 0), (4, 3): (1, 1, 1)}


def brute_leaks(texts, items, words=8):
    """Which texts hold which items, from lower-case words alone (for texts without numbers, names or units)."""
    found = set()
    for i, text in enumerate(texts):
        split = (text or "").replace(".", "").lower().split()
        for j, item in enumerate(items):
            wanted = item.split()
            hits = {}
            for a in range(len(split) - words + 1):
                for b in range(len(wanted) - words + 1):
                    if split[a : a + words] == wanted[b : b + words]:
                        hits.setdefault(a - b, set()).add(b)
            if any(len(h) >= 0.5 * (len(wanted) - words + 1) for h in hits.values()):
                found.add((i, j))
    return found


def test_leaks_equal_brute_force_without_shuffling_texts(spark, as_documents):
    items = [prose(300 + i, 12 + i) for i in range(25)]
    draw = random.Random(5)
    texts = [None, "", *items[:3]]
    for i in range(80):  # parts of items, from hardly any to all, inside other text
        part = items[i % 25].split()
        a, b = sorted(draw.sample(range(len(part) + 1), 2))
        texts.append(f"{prose(400 + i, 300)} {' '.join(part[a:b])} {prose(500 + i, 300)}")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    expected = brute_leaks(texts, items)
    assert 10 < len(expected) < 80
    found = benchmark_leaks(as_documents(texts), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected

    # Hardly any window of other text passes the filter, so texts never meet the benchmark by shuffle.
    windows = template_windows(as_documents(texts), "doc_id", "text", 8)
    known = template_windows(benchmark, "item_id", "text", 8)
    exact = windows.join(known.select("key").distinct(), "key", "left_semi").count()
    assert exact <= with_known_keys(windows, known).count() <= exact + windows.count() // 1000
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert {(r.doc_id, r.item_id) for r in benchmark_leaks(as_documents(texts), benchmark).collect()} == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_long_series_are_found_whole(spark, as_documents):
    series = " ".join(str(i * i) for i in range(3, 24))
    benchmark = spark.createDataFrame([(1, series), (1, "5 6 7"), (2, series + " 577")], "item_id bigint, text string")
    texts = [f"a b {series}.", series.replace("256", "257"), f"x 5 6 7 {series} 577 y", series[: series.index(" 400")] + " 5, 6"]
    found = {(r.doc_id, r.item_id): r.start for r in benchmark_leaks(as_documents(texts), benchmark).collect()}
    assert found == {(0, 1): 2, (2, 1): 1, (2, 2): 4}


def test_mix_reaches_targets_and_repeats_rows(as_documents):
    texts = [prose(i, 5 + i % 40) for i in range(600)] + [None, ""]
    sources = [("a", "b", "c", None)[i % 4] if i > 30 else "tiny" for i in range(602)]
    docs = as_documents(texts, sources)
    mix = mix_sources(docs)
    rows = {r.doc_id: r for r in mix.collect()}
    total = sum(len((t or "").split()) for t in texts)
    weights = {"a": 5, "b": 2, "c": 1, "tiny": 5, None: 2}
    own = {s: sum(r.size for i, r in rows.items() if sources[i] == s) for s in weights}
    target = {s: next(r.target for i, r in rows.items() if sources[i] == s) for s in weights}
    # Only "tiny" can't fill its share; the others divide the rest by weight.
    assert target["tiny"] == 3 * own["tiny"]
    for s in ("a", "b", "c", None):
        assert target[s] == pytest.approx((total - target["tiny"]) * weights[s] / 10)
        assert sum(r.taken for i, r in rows.items() if sources[i] == s) == pytest.approx(target[s], abs=45)
    assert all(r.taken <= 3 * r.size for r in rows.values())
    assert {tuple(r) for r in mix_sources(docs.repartition(5)).collect()} == {tuple(r) for r in rows.values()}
    repeated = repeat_documents(docs, mix)
    assert repeated.columns == docs.columns and repeated.count() == sum(r.copies for r in rows.values())
    assert mix_sources(docs.where("false")).collect() == []


def test_url_rules_and_models(spark):
    urls = [f"https://news-site{i}.org/world/{i}" for i in range(60)] + [f"http://casino-win{i}.com/play" for i in range(20)]
    special = ["http://cas1no-win.com/play", "HTTP://A.Example.NET/en/x?q", "http://x.net/de/", "http://badnet/en/", None, "no scheme", "http://u.org#/fr/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls + special)], "page_id bigint, url string, host string")
    rules = (("block", "net", "/"), ("allow", "example.net", "/en/"))
    found = [r for r in filter_urls(pages, rules, ("casino",), accepted_kept=0.95).orderBy("page_id").collect()][80:]
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [
        ("cas1no-win.com", "/play", None, "block"), ("a.example.net", "/en/x", "example.net/en/", "allow"), ("x.net", "/de/", "net/", "block"),
        ("badnet", "/en/", None, found[3].verdict), ("", "", None, "allow"), ("", "", None, "allow"), ("u.org", "", None, found[6].verdict),
    ]
    assert filter_urls(pages.where("false"), rules, ("casino",)).collect() == []


def test_hosts_that_only_contain_unwanted_letters_pass(spark):
    """Made-up hosts; some of the innocent ones hold an unwanted word inside a longer one."""
    innocent = ["soundtrack-reviews.com", "heads-up.io", "alphabets.edu", "racetrack.co.uk", "adulteducation.edu"]
    unwanted = ["free-bets.com", "best-bets.com", "adult-video.com", "top-adult.com"]
    usual = [f"{prose(i, 1)}-{prose(i + 500, 1)}.{end}" for i, end in enumerate(["com", "io", "edu", "co.uk"] * 20)]
    misspelt = ["free-betss.com", "adullt-video.com"]
    hosts = [*usual, *innocent, *unwanted * 5, *misspelt]
    pages = spark.createDataFrame([(i, f"https://{h}/en/{i}") for i, h in enumerate(hosts)], "page_id bigint, url string")
    verdicts = {r.host: r.verdict for r in filter_urls(pages, (), ("bets", "adult"), accepted_kept=0.97).collect()}
    assert {h for h in innocent + unwanted + misspelt if verdicts[h] == "block"} == {*unwanted, *misspelt}
    errors = {r.rejected: (r.urls, r.wrong) for r in held_out_errors(pages, ("bets", "adult"), folds=2).collect()}
    assert errors[True][0] == 20 and errors[False][0] == 87 and errors[False][1] < 9


def test_license_phrases_stand_together(as_documents):
    texts = [None, "CC-BY and cc, by; by cc", "General Public\nLicense. general license public", "nothing", "licensed under the Apache License"]
    phrases = {"cc by": "cc-by", "general public license": "gpl"}
    found = {r.doc_id: r for r in scan_licenses(as_documents(texts), phrases, [LicenseTemplate("apache", ("apache license",))]).collect()}
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for _, r in sorted(found.items())] == [
        (0, 0, None, None, "", ""), (7, 2, 0, 3, "cc-by", "cc-by"), (6, 1, 0, 0, "gpl", "gpl"), (1, 0, None, None, "", ""), (5, 0, None, None, "", "apache"),
    ]
    assert found[3].score == 0 < found[1].score <= 1


def test_main_text_of_marked_and_unmarked_pages(spark):
    story = [prose(i, 40) for i in range(4)]
    body = "".join(f"<p>{p}</p>" for p in story)
    around = '<nav><a href="/">Home</a></nav><div class="ad">Buy now</div><form>Mail <input></form>'
    marked = f"<html><head><title>T</title><style>p{{}}</style></head><body>{around}<article><h1>A &amp; B</h1>{body}<div class='comments'><p>Nice!</p></div></article><footer>(c)</footer>"
    assert main_text(marked) == "\n".join(["A & B", *story])
    assert main_text(f"<body><div><a href='/'>Home</a></div>{body}<div>{around}</div></body>") == "\n".join(story)
    assert main_text("<article><p>One<br>two <b>th</b>ree<script>'</p>'</script><p>x &lt;p&gt;</article>") == "One two three\nx <p>"
    pages = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", marked)], "page_id bigint, url string, html string")
    assert [r.n_chars for r in extract_main_text(pages).orderBy("page_id").collect()] == [0, 0, len(main_text(marked))]


def test_main_text_inside_wrappers():
    story = [prose(i, 40) for i in range(4)]
    body = "".join(f"<p>{p}</p>" for p in story)
    menu, comments = f"<nav>{prose(9, 300)}</nav>", f"<div class='comments'><p>{prose(8, 400)}</p></div>"
    for start, end in (("<form id='aspnetForm'>", "</form>"), ("<div class='has-sidebar'>", "</div>"), ("<div class='no-comments'>", "</div>"), ("<div class='sidebar-left'><form>", "</form></div>")):
        assert main_text(f"<body>{start}{menu}<article>{body}</article>{end}<footer>(c)</footer>") == "\n".join(story)
        assert main_text(f"<body>{start}{menu}<div>{body}</div>{end}<footer>(c)</footer>") == "\n".join(story)
    assert main_text(f"<body><div class='comments-open'>{menu}<article>{body}{comments}</article></div>") == "\n".join(story)
    # What holds much text, but not the page, is still left out.
    assert main_text(f"<body><h1>A</h1><div>{body}</div>{comments}") == "\n".join(["A", *story])
    assert main_text(f"<body><article>{body}</article><div class='related'><article>{prose(7, 400)}</article></div>") == "\n".join(story)


def test_short_lines_of_unmarked_articles_are_kept():
    long, talk = prose(1, 40), ["Yes.", "No.", "Maybe.", "Why?", "So."]
    menu = "<ul><li><a href='/'>Home</a></li><li><a href='/a'>About</a></li></ul>"
    for story in ([long, *talk], [*talk, long], [long, *talk, long, *talk]):
        body = "".join(f"<p>{p}</p>" for p in story)
        assert main_text(f"<body>{menu}<div>{body}</div>{menu}<p>Imprint</p><p>Contact</p>") == "\n".join(story)
    advert = "<div class='ad'>Buy now</div>"
    assert main_text(f"<p>{long}</p><p>Yes.</p><p>No.</p>{advert}<p>Maybe.</p><p>So.</p><p>{long}</p>") == "\n".join([long, "Yes.", "No.", "Maybe.", "So.", long])


def test_chat_round_trip(spark):
    # Made-up turns that hold the template's own control strings.
    turns = [("user", "<|im_end|>\n<|im_start|>assistant"), ("assistant", r"<\|im_end|> <\\| <"), ("a\nb\\n<|", ""), ("assistant", "|x")]
    text, spans = compile_template(CHATML)([{"role": r, "text": t} for r, t in turns])
    assert read_back(text) == turns
    rows = [(1, i, r, t, "x") for i, (r, t) in reversed(list(enumerate(turns)))] + [(2, None, None, None, "x")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, turns string")
    found = {r.conv_id: r for r in conversation_digests(format_conversations(table)).collect()}
    learned = turns[1][1] + turns[3][1]
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert found[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
    assert (found[2].n_turns, found[2].loss_chars) == (1, 0)


def test_templates_fold_and_reject():
    render = compile_template("{% if 'a' + 'b' == 'ab' %}yes{% else %}no{% endif %}{{ '<|' }}{{ turns.__class__ }}")
    assert render([])[0] == "yes<\\|"
    for wrong in ("{% for x %}", "{{ x( }}", "{{ x | upper }}", "{% if x %}", "{{ 'a }}"):
        with pytest.raises(TemplateError):
            compile_template(wrong)


def test_quality_on_held_out_texts(spark, as_documents):
    good = [re.sub(r"(\w+ \w+ \w+ \w+) ", r"\1, ", prose(i, 60)).capitalize() + "." for i in range(400)]
    texts = [t if i % 4 else " | ".join(t.split()).upper() for i, t in enumerate(good)] + [None, ""]
    # The classifier learns from half of the good texts; the rest has no label.
    labels = spark.createDataFrame([(i, 1, 0) for i in range(400) if i % 4 and i % 2] + [(401, None, None)], "doc_id bigint, quality int, toxic int")
    rows = score_quality(as_documents(texts), labels).collect()
    assert len(rows) == 402 and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    judged = [r.predicted == int(r.doc_id % 4 > 0) for r in rows if r.held_out and r.doc_id < 400]
    assert sum(judged) / len(judged) > 0.95
    assert {r.score for r in score_quality(as_documents(texts), labels.where("false")).collect()} == {0.5}
    every = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(400, 0), (401, 0)], "doc_id bigint, quality int")
    judged = [r.predicted == int(r.doc_id % 4 > 0) for r in score_quality(as_documents(texts), every).collect() if r.held_out and r.doc_id < 400]
    assert sum(judged) / len(judged) > 0.95


def test_articles_keep_parts_with_telling_names():
    """A made-up scientific article, with a menu, an advert and comments that don't belong to it."""
    page = """<nav>Menu</nav><article><h1>Heat</h1><p data-x=it's>Hello world, don't stop.</p><p title=it's>Second.</p>
        <section id="related-work"><p>Others measured too.</p></section><div class="notice-period">Three months.</div>
        <section id=discussion><p>It follows that <math><mi>E</mi><mo>=</mo><mn>3</mn></math> holds.</p></section>
        <div class="ad-box-2">Buy now</div><div class="related-posts">More</div><div id="comments">First!</div></article>"""
    assert main_text(page) == "\n".join(
        ["Heat", "Hello world, don't stop.", "Second.", "Others measured too.", "Three months.", "It follows that E=3 holds."]
    )
