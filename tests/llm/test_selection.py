"""Quality, toxicity, licenses, page text, vector search and the pipeline."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickbars.llm import jobs, licenses, page_text, quality, topk, toxicity


def test_quality_counts_and_verdicts(documents, odd_rows, spark, data_root):
    words = "a b c d e f g a b c d e z".split()
    assert quality.repeated_words([w.encode() for w in words]) == 10
    got = {r.doc_id: r for r in quality.judge_quality(documents([*odd_rows, (8, "x #\nx #\n\n\nx $")])).collect()}
    assert not got[1].kept and not got[2].kept and got[3].n_words == 0
    assert (got[8].n_words, got[8].word_chars, got[8].n_symbols, got[8].n_dup_lines) == (6, 6, 3, 1)
    assert quality.judge_quality(documents([])).count() == 0
    marked = jobs.document_quality(spark, f"{data_root}/sf0.01").join(jobs.read(spark, f"{data_root}/sf0.01", "labels"), "doc_id")
    kept = dict(marked.where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert kept[1] > 0.99 and kept[0] < 0.1


def test_clean_texts_of_any_language_are_kept(spark):
    draw = random.Random(4)
    # Made-up words in each script, and a German text of real common words.
    words = lambda letters: " ".join("".join(draw.choices(letters, k=5)) for _ in range(90)) + "."
    hangul, arabic, hindi = ([chr(c) for c in range(start, start + 25)] for start in (0xAC00, 0x0628, 0x0915))
    german = " ".join(w for _ in range(60) for w in ("der", "die", words("aeinrst")[:5], "und", words("aeinrst")[:5]))
    rows = [(i, text, lang) for i, (text, lang) in enumerate(
        [(german, "de"), (words(hangul), "ko"), (words(arabic), "ar"), (words(hindi), "hi"), (words(hindi), None), (words(hangul), "ko")]
    )]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.kept for r in quality.judge_quality(docs).collect()}
    assert got == dict.fromkeys(range(6), True)


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = jobs.toxicity_scores(spark, folder).where("held_out").join(jobs.read(spark, folder, "labels"), "doc_id").toPandas()
    hits = ((rows["predicted"] == 1) & (rows["toxic"] == 1)).sum()
    assert hits / rows["predicted"].sum() > 0.9 and hits / rows["toxic"].sum() > 0.85


def test_risk_of_unlabelled_texts():
    # Of four unlabelled texts one is a hidden positive; confirmed ones have its loss.
    loss, positive = np.array([2.0, 2.0, 2.0, 0.1, 0.2, 0.3]), np.array([True, True, False, False, False, False])
    assert toxicity.negative_risk(loss, positive, 0.25) == pytest.approx((0.1 + 0.2 + 0.3) / 4)
    assert toxicity.negative_risk(loss, positive, 0.5) < 0  # a prior too high takes away more than there is


def test_toxicity_of_odd_rows(documents, odd_rows, spark):
    docs = documents(odd_rows)
    none = toxicity.train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    rows = toxicity.score_toxicity(docs, none).collect()
    assert len(rows) == len(odd_rows) and all(r.score < 0.01 and r.predicted == 0 for r in rows)
    assert toxicity.score_toxicity(docs.limit(0), none).count() == 0


def test_license_phrases_equal_brute_force(documents, odd_rows):
    rows = [(10, "MIT License mit-license, Apache\nLicense, Version 2.0"), (11, "smit license"), (12, "The GNU General  Public LICENSE v3"), *odd_rows]
    got = {r.doc_id: r for r in licenses.scan_licenses(documents(rows)).collect()}
    for doc, text in rows:
        words = re.findall(licenses.WORD, (text or "").lower())
        at = [i for i in range(len(words)) for p in licenses.BASE if words[i : i + len(p.split())] == p.split()]
        found = got[doc]
        assert (found.n_words, found.n_base, found.first_word, found.last_word) == (len(words), len(at), min(at, default=None), max(at, default=None))
    assert got[10].labels == "apache,apache-2.0,mit" and got[12].base_labels == "gpl"


def test_short_names_identifiers_and_license_texts(documents):
    # Invented notices.
    notices = {
        "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0", "under the GPLv3": "gpl-3.0", "SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: Apache-2.0 OR BSD-3-Clause": "apache-2.0,bsd-3-clause",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd", "no notice": "",
    }
    got = {r.doc_id: r for r in licenses.scan_licenses(documents(list(enumerate(notices)))).collect()}
    assert [got[i].labels for i in range(len(notices))] == list(notices.values())
    assert all((got[i].score > 0) == bool(label) for i, label in enumerate(notices.values()))


def test_expat_and_x11_licenses_are_found(documents):
    got = licenses.scan_licenses(documents([(1, "the Expat License"), (2, "X11 License")])).collect()
    assert [r.labels for r in got] == ["mit", "mit"]
    for _, keyword, pattern, _ in licenses.signatures():
        assert not re.search(r"\(\?:[^()]*\b" + keyword + r"\b[^()]*\)\?", pattern) and re.search(rf"\b{keyword}\b", pattern)


def test_versions_are_read_and_not_guessed(documents):
    # Invented notices.
    notices = {
        "released under the GPL": "gpl", "GNU Affero General Public License version 1": "agpl-1.0,gpl", "PHP license version 2": "php",
        "European Union Public Licence v 1.1": "eupl", "licensed under the terms of the LGPL": "lgpl", "the gpl of things": "",
        "Licensed under the Apache License, Version 2.0": "apache,apache-2.0", "European Union Public Licence v 1.2": "eupl-1.2",
    }
    got = {r.doc_id: r for r in licenses.scan_licenses(documents(list(enumerate(notices)))).collect()}
    assert [got[i].labels for i in range(len(notices))] == list(notices.values())


def test_suppression_equals_brute_force(spark):
    draw = random.Random(8)
    rows = []
    for size in [0, 1, 600, *(draw.randint(2, 12) for _ in range(60))]:  # lengths, sureness and places with many ties
        spans = [(s, s + draw.randint(1, 9)) for s in (draw.randint(0, 3 * size) for _ in range(size))]
        rows.append(([(s, -e, -draw.choice([0.6, 0.9, 1.0]), i, f"l{i}") for i, (s, e) in enumerate(spans)],))
    table = spark.createDataFrame(rows, f"found array<{licenses.DETECTION}>")
    for found, kept in table.select("found", licenses.without_contained(F.col("found"))).collect():
        beaten = lambda d: any(
            e.start <= d.start and e.less_end <= d.less_end and ((e.start, e.less_end) != (d.start, d.less_end) or e[2:] < d[2:]) for e in found
        )
        assert kept == sorted(d for d in found if not beaten(d))


def test_many_notices_in_one_text(documents):
    text = "Under the MIT license, or the Apache License 2.0. " * 10_000  # an invented file of joined sources
    row = licenses.scan_licenses(documents([(1, text)])).first()
    assert (row.n_base, row.first_word, row.last_word, row.labels) == (20_000, 2, 10 * 10_000 - 4, "apache,apache-2.0,mit")


def test_main_text_of_a_page():
    # An invented page with the usual surroundings of an article.
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=x>Home</a></ul></nav>
    <div class="cookie-notice">We use cookies, really.</div><article><h1>A &amp; B</h1><p>One <b>two</b>,\n three.<p>Four<br>five.
    <script>var x="<p>no</p>"</script></article><div id="comments"><p>First, a long comment, with points.</p></div><footer>F.</footer></body>"""
    assert page_text.main_text(page) == "A & B\nOne two, three.\nFour five."
    assert [page_text.main_text(x) for x in (None, "", "<p></p>", "<div>")] == [""] * 4


def test_all_blocks_of_the_content_are_kept():
    # Invented pages: short and long blocks, in an article and in a plain element beside a menu.
    prose = ["Some words, and more; so it goes. " * n for n in (9, 9, 400, 9)]
    parts = ["<h1>Title</h1><div class=by>By A B</div>", *(f"<p>{p}</p>" for p in prose), "<h2>Sub</h2>",
             "<ul><li>one<li>two</ul>", "<table><tr><td>1<td>2</table>", f"<blockquote><p>{prose[2]}</p></blockquote>"]
    want = ["Title", "By A B", *(p.strip() for p in prose), "Sub", "one", "two", "1", "2", prose[2].strip()]
    for tag in ("article", "main", "div"):
        page = f"<body><ul><li><a href=x>Home</a></ul><{tag}>{''.join(parts)}</{tag}></body>"
        assert page_text.main_text(page).split("\n") == want


def test_wrappers_do_not_hide_an_article():
    # Invented pages.
    for wrapper in ("div class='has-sidebar'", "div class='layout-no-sidebar'", "form id=page", "div class='header-fixed'"):
        for tag in ("article", "main"):
            page = f"<{wrapper}><{tag}><p>Text, here.</p><div class=share>Share</div></{tag}><div class=sidebar>Side</div></div>"
            assert page_text.main_text(page) == "Text, here."
    assert page_text.main_text("<article><p>A.</p></article><div id=comments><article><p>Not this.</p></article></div>") == "A."


def test_names_and_headers_inside_an_article_cost_no_text():
    # Invented pages: names that only contain words such as "notice", an article's own header, teasers beside the text.
    page = """<body><header><p>Site, name.</p></header>{}</body>"""
    parts = ["<header><h1>Title</h1></header>", "<h2 id='social-media'>Social media</h2>", "<section id='related-work'><p>Earlier work, in short.</p></section>",
             "<div class='notice-board-history'>Boards, in time.</div>", "<div class='cookie-notice'>We use cookies.</div>"]
    want = "Title\nSocial media\nEarlier work, in short.\nBoards, in time."
    teaser = "<section class='more-stories'><article><p>Another story, told elsewhere.</p></article></section>"
    for tag in ("article", "main"):
        assert page_text.main_text(page.format(f"<{tag}>{''.join(parts)}</{tag}>{teaser}")) == want
    prose = "A long text, with many words; and signs. " * 20
    plain = f"<div class=story><h1>Title</h1><p>{prose}</p><p>{prose}</p></div><div><article>Teaser</article></div>"
    assert page_text.main_text(page.format(plain)) == "\n".join(["Title", prose.strip(), prose.strip()])


def test_pages_with_odd_rows(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<article>A &amp; B</article>"), (3, "u", "<article>A &amp; B</article>"), (None, "u", "<p>One, two.")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("x")).withColumn("n_chars", F.lit(7))
    got = sorted((tuple(r) for r in page_text.extract_pages(table).collect()), key=str)
    assert got == sorted([(1, "u", "", 0), (2, None, "", 0), (3, "u", "A & B", 5), (3, "u", "A & B", 5), (None, "u", "One, two.", 9)], key=str)
    assert page_text.extract_pages(table.limit(0)).count() == 0


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(size=7).round(1).tolist()) for i in range(200)]
    odd = [(1000, None), (1001, []), (1002, [None] * 7), (1003, [float("nan")] * 7), (1004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in topk.top_k(table, F.col("vec_id") % 50 == 0).collect())
    values = np.floor(256 * np.array([v for _, v in rows])).astype(int)
    want = []
    for query in range(0, 200, 50):
        scores = sorted((-int(values[query] @ v), i) for i, v in enumerate(values) if i != query)[:5]
        want += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert got == want


def test_top_k_over_many_blocks_and_dimensions(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_VALUES", 600)
    monkeypatch.setattr(topk, "QUERY_VALUES", 40)
    draw = np.random.default_rng(2)
    rows = [(i, draw.integers(-9, 9, size=30 if i % 3 else 4).astype(float).tolist()) for i in range(150)]
    rows += [rows[10], (None, rows[1][1]), (151, [1e12] * 4)]  # a repeated row, one without an id, one with large components
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit(1)).withColumn("size", F.lit(1))
    got = sorted(tuple(r) for r in topk.top_k(table, F.col("vec_id") % 10 == 0, scale=1).collect())
    want = []
    for query in range(0, 150, 10):
        own = next(v for i, v in rows if i == query)
        scores = sorted((-int(np.dot(own, v)), i) for i, v in rows if i not in (None, query) and len(v) == len(own))[:5]
        want += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert got == want
    assert topk.top_k(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_pipeline_stages_return_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = jobs.read(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes
        assert stage(spark, docs.limit(0), folder).count() == 0
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 0 and packed.where("ids is null or size(ids) <> length").isEmpty()


def test_stages_tell_documents_apart_that_share_an_id(spark, documents, small, monkeypatch):
    draw = random.Random(5)
    # Invented texts; "junk" stands for one that a stage rejects.
    clean = [" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(5)]
    rows = [(None, clean[0]), (None, clean[1]), (7, clean[2]), (7, clean[3]), (7, clean[3]), (None, "junk"), (7, "junk")]
    docs = documents(rows)
    texts = lambda df: sorted(r.text for r in df.collect())
    assert texts(corpus_pipeline.drop_near_duplicates(spark, docs, small)) == sorted([*clean[:4], "junk"])
    slots = np.array(toxicity.word_slots("junk")[:1])
    monkeypatch.setattr(toxicity, "train_toxicity", lambda *_: toxicity.ToxicityModel(slots, np.array([20.0]), -9.0))
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_low_quality):
        assert texts(stage(spark, docs, small)) == sorted([*clean[:4], clean[3]])


def test_stages_take_columns_named_like_their_own(spark, documents, small):
    names = ["listed_doc_id", "listed_id", "cut_text", "cut", "text_sha256", "listed_sha256", "doc", "kept", "predicted"]
    docs = documents([(1, "a few words " * 30), (2, "other words, " * 30), (2, "other words, " * 30), (3, None)])
    docs = docs.select("*", *[F.lit(n).alias(n) for n in names if n not in docs.columns])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.dtypes == docs.dtypes
        assert all(r[n] in (n, "x") for r in kept.collect() for n in names)


def test_cut_texts_reach_only_their_own_document(spark, documents, small):
    draw = random.Random(6)
    passage, other, third = ("".join(draw.choices("abcdefgh ", k=150)) for _ in range(3))
    docs = documents([(1, passage), (2, f"X{passage}Y"), (2, other), (None, f"V{passage}W"), (None, third)])
    got = sorted(r.text for r in corpus_pipeline.cut_repeats(spark, docs, small).collect())
    assert got == sorted([passage, "XY", other, "VW", third])
