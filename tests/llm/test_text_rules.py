"""Languages, quality rules, licences and page texts."""

import random
import re
import time
from collections import Counter

from carelake.llm import html_text, language_mix, license_scan, quality_rules


def test_languages_of_held_out_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    found = language_mix.identify_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert len(found) > 150 and (found["lang_pred"] == found["lang"]).mean() > 0.97


def test_text_in_two_languages(spark):
    words = {"xx": "lorem ipsum dolor sit amet consectetur elit", "yy": "which thought through weight knights brought hymn"}
    labelled = spark.createDataFrame([(words[k] + " ", k) for k in words for _ in range(30)], "text string, lang string")
    model = language_mix.learn_languages(labelled)
    both = spark.createDataFrame([((words["xx"] + " ") * 20 + (words["yy"] + " ") * 10,), (words["yy"],)], "text string")
    first, second = both.select(language_mix.language_shares(model)("text").alias("f")).select("f.*").collect()
    assert first.main == "xx" and set(first.languages) == {"xx", "yy"} and 0.4 < first.share < 0.8
    assert second.languages == ["yy"] and second.share == 1


def test_languages_of_odd_rows(odd_docs, no_docs):
    rows = language_mix.identify_languages(odd_docs).collect()
    assert len(rows) == 9 and {(r.lang_pred, r.score) for r in rows if r.doc_id in (3, 4, 5)} == {("und", 0.0)}
    assert all(0 <= r.score <= 1 for r in rows)
    assert language_mix.identify_languages(no_docs).count() == 0


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures(spark, small, odd_docs, no_docs):
    for docs in (spark.read.parquet(f"{small}/documents.parquet"), odd_docs):
        texts = {r.doc_id: r.text for r in docs.collect()}
        for r in quality_rules.judge_documents(docs).collect():
            assert measures(texts[r.doc_id]) == (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
            assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert quality_rules.keep_good_documents(odd_docs).columns == odd_docs.columns
    assert quality_rules.judge_documents(no_docs).count() == quality_rules.keep_good_documents(no_docs).count() == 0


def test_a_host_worse_than_others_is_rejected(spark):
    good = " ".join(f"w{i}" for i in range(80))
    rows = [(i, good, f"h{i % 10}") for i in range(300)]
    rows += [(1000 + i, good if i < 5 else "buy", "spam") for i in range(60)] + [(2000, "short", "new"), (2001, good, "new"), (2002, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality_rules.judge_documents(docs).where("kept").collect()}
    assert kept == {*range(300), 2001, 2002}
    assert {r.doc_id for r in quality_rules.keep_good_documents(docs).collect()} == kept


def test_a_spam_host_is_rejected_among_poor_ones(spark):
    good = " ".join(f"w{i}" for i in range(80))
    rows = [(i, "short" if i % 5 else good, f"h{i}") for i in range(500)] + [(1000 + i, f"{good} {'$' * 60}", "spam") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id for r in quality_rules.judge_documents(docs).where("kept").collect()} == set(range(0, 500, 5))
    assert quality_rules.keep_good_documents(docs.where("source = 'spam'")).count() == 0


def test_license_expressions():
    allowed = license_scan.OPEN.__contains__
    for expression, want in {
        "MIT": True, "GPL-3.0-only": False, "GPL-2.0 OR MIT": True, "GPL-2.0 AND MIT": False,
        "MIT OR GPL-2.0 AND LGPL-2.1": True, "(MIT OR GPL-2.0) AND LGPL-2.1": False,
        "Apache-2.0 WITH LLVM-exception AND ISC */": True,
    }.items():
        assert license_scan.evaluate(license_scan.postfix(expression), allowed)[0] == want, expression
    assert [license_scan.postfix(e) for e in ("", "OR MIT", "MIT OR", "(MIT", "()")] == [None] * 5


def test_gpl_notices():
    notice = "the GNU General Public License as published by\n# the Free Software Foundation, either version {} of the License, or"
    for text, want in {notice.format(3): "gpl-3", notice.format(2): "gpl-2", "See the GNU General Public License.": "gpl",
                       "GNU General Public License, version 3": "gpl-3", "GNU Lesser General Public License": "lgpl"}.items():
        found = license_scan.scan(text)
        assert (found["labels"], found["score"]) == ([want], 0.8), text


def test_license_scan(spark, odd_docs, no_docs):
    found = license_scan.scan("Used UNDER the MIT-License; under the mit license.\nSPDX-License-Identifier: GPL-3.0-or-later OR CC-BY-4.0")
    assert (found["n_places"], found["first_word"], found["last_word"]) == (2, 1, 5)
    assert found["granted"] == ["mit"] and found["labels"] == ["cc-by", "gpl-3", "mit"] and found["reusable"]
    assert license_scan.scan("thunder the mit license")["n_places"] == 0
    rows = license_scan.scan_licenses(odd_docs).collect()
    assert len(rows) == 9 and {r.n_places for r in rows} == {0} and {r.first_word for r in rows} == {None}
    assert license_scan.scan_licenses(no_docs).count() == 0


def test_phrase_places_equal_a_plain_scan():
    draw = random.Random(2)
    parts = [*license_scan.GRANTS, "the", "license", "under", "cc by", "Apache", "é", "--", "\n"]
    for _ in range(200):
        text = " ".join(draw.choices(parts, k=draw.randint(0, 40)))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [i for p in license_scan.GRANTS for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        found = license_scan.scan(text)
        assert (found["n_words"], found["n_places"], found["first_word"], found["last_word"]) == (
            len(words), len(places), min(places, default=None), max(places, default=None))


def test_common_notices_and_long_texts():
    notices = {
        "Creative Commons Attribution 4.0": "cc-by", "CC BY 4.0": "cc-by", "CC BY-SA 4.0": "cc-by-sa", "CC-BY-NC-SA 3.0": "cc-by-nc-sa",
        "Apache License 2.0": "apache-2", "Apache License, Version 2.0": "apache-2", "Released under MIT license": "mit", "ISC License": "isc",
        "BSD 3-Clause License": "bsd-3-clause", "Creative Commons Attribution-NonCommercial": "cc-by-nc"}
    for text, label in notices.items():
        found = license_scan.scan(text)
        assert label in found["labels"] and set(found["labels"]) <= {label, *found["granted"]} and found["score"] > 0
    began = time.process_time()
    text = "under the MIT License, " * 400_000 + "SPDX-License-Identifier: MIT " * 50_000
    assert license_scan.scan(text)["n_places"] == 400_000
    assert time.process_time() - began < 30


PAGE = """<html><head><title>T</title></head><body><nav><a>Home</a></nav><div class="x">Site of {host} since 1999</div>
<article><h1>Caf&eacute; {n}</h1><p>One <b>two</b><br>three<p>Same words.<div><span>Get the app today</span></div></article>
<div class="comments"><p>Nice {n}</p></div><script>var a="</p>";</script></body>"""


def test_page_text_without_site_template(spark, no_docs):
    rows = [(n, f"https://Example.org/{n}", PAGE.format(n=n, host="us")) for n in range(20)]
    rows += [(100, "https://other.org/", PAGE.format(n=1, host="them")), (101, None, None), (102, "x", ""), (103, "x", "<body>a &lt; b<hr>c")]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[7] == "Café 7\nOne two three\nSame words."
    assert found[100] == "Café 1\nOne two three\nSame words.\nGet the app today"
    assert (found[101], found[102], found[103]) == ("", "", "a < b\nc")
    assert html_text.extract_text(spark.createDataFrame(rows[:0], "page_id long, url string, html string")).count() == 0


def texts(spark, pages):
    """Text of each page of one site, by its number."""
    rows = [(n, f"https://example.org/{n}", html) for n, html in enumerate(pages)]
    return {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_copies_of_a_page_keep_their_text(spark):
    copy = "<body><nav>{n}</nav><article><h1>Tides</h1><div><p>The sea rises twice a day.</p></div></article></body>"
    plain = "<body><h1>Moon</h1><p>It pulls the water.</p></body>"
    found = texts(spark, [copy.format(n=n) for n in range(15)] + [plain] * 15 + [f"<body><p>Other {n}</p></body>" for n in range(12)])
    assert {found[n] for n in range(15)} == {"Tides\nThe sea rises twice a day."}
    assert {found[n] for n in range(15, 30)} == {"Moon\nIt pulls the water."}


def test_names_of_layouts_and_short_articles_keep_the_story():
    def text(body):
        return html_text.main_text(html_text.read_page(f"<body>{body}</body>"))

    story = "<p>The harbour froze over in the night.</p>"
    want = "The harbour froze over in the night."
    assert text(f'<div class="content-sidebar-wrap"><main><article>{story}</article></main><div class="sidebar">Links</div></div>') == want
    assert text(f'<div class="no-sidebar"><article>{story}</article></div><div class="widget">Links</div>') == want
    assert text(f'<article>{story}</article><div class="related"><article>Next</article></div>') == want
    assert text(f"<div>{story}</div><article>Read on</article>") == f"{want}\nRead on"
    assert text(f"<article>{story}</article><div>Imprint</div>") == want


def test_whole_pages_in_forms_widgets_and_broken_markup():
    def text(body):
        return html_text.main_text(html_text.read_page(f"<html><head><title>T</title>{body}"))

    story = "<p>The harbour froze over in the night.</p>"
    want = "The harbour froze over in the night."
    assert text(f"<body><form><ul><li><a>Home</a></li></ul><article>{story}</article><input></form>") == want
    assert text(f"<body><form><div>{story}</div></form><footer>Imprint</footer>") == want
    assert text(f'<body><div class="elementor-widget widget-text">{story}</div>') == want
    assert text(f'<body class="has-sidebar"><div class="has-sidebar">{story}</div><div class="sidebar">Links</div>') == want
    assert text(f'<body><article>{story}<div class="share-price">It cost 5.</div><p class="related-party">So they say.</p></article>') == f"{want}\nIt cost 5.\nSo they say."
    assert text(f"<body><nav><a>Home</a><article>{story}</article>") == want
    assert text('<body><p><a title="a<b" href="x">link</a> a > b') == "link a > b"
    assert text(f'<body>{story}<div class="comments"><p>{"I was there. " * 9}</p></div><div class="site-footer">Imprint</div>') == want


def test_deep_and_unclosed_markup_takes_linear_time():
    began = time.process_time()
    for tag in ("<div>", "<form>", "<b>", "<ul><li>", '<div class="sidebar">', "<p>", "</i>", '<a href="'):
        html_text.main_text(html_text.read_page("<body><p>Start" + f"{tag}x" * 100_000))
    assert time.process_time() - began < 60


def test_boxes_of_one_section_are_template(spark):
    box = "<div><b>Harbour desk</b><ul><li>Ships</li><li>Tides</li></ul></div>"
    found = texts(spark, [f"<body>{box if n % 10 == 0 else ''}<p>Report {n}</p>{'<p>No news.</p>' if n % 10 == 1 else ''}</body>" for n in range(200)])
    assert found == {n: f"Report {n}" + ("\nNo news." if n % 10 == 1 else "") for n in range(200)}
