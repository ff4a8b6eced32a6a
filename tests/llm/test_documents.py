"""Near duplicates, quality, decontamination, languages, licences and page texts against brute force."""

from __future__ import annotations

import random
from collections import Counter

from corpus_pipeline import drop_benchmark_passages, drop_near_duplicates
from parcela.llm.components import connected_components
from parcela.llm.contamination import find_contamination
from parcela.llm.fingerprints import allocate_thresholds, group_near_duplicates, near_fingerprints, simhash
from parcela.llm.languages import identify_languages, train_language_model
from parcela.llm.licences import TEMPLATES, find_licences, train_licence_model
from parcela.llm.page_text import extract_text
from parcela.llm.quality import measure_quality

DRAW = random.Random(11)
VOCABULARY = ["".join(DRAW.choices("abcdefghijklmnop", k=DRAW.randint(2, 7))) for _ in range(400)]


def prose(words: int) -> str:
    return " ".join(DRAW.choices(VOCABULARY, k=words))


def grouped(links, nodes):
    """The smallest node reachable from every node."""
    least = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    frame = spark.createDataFrame([*links, (None, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(frame).collect()}
    assert found == grouped(links, {node for link in links for node in link})
    assert connected_components(frame.limit(0)).count() == 0


def test_near_fingerprints_link_all_within_two_bits(spark):
    centre = DRAW.getrandbits(63)
    crowd = {centre ^ 1 << DRAW.randrange(63) ^ 1 << DRAW.randrange(63) for _ in range(600)}
    prints = sorted(crowd | {DRAW.getrandbits(63) for _ in range(100)} | {0, -1, -2})
    frame = spark.createDataFrame([(p,) for p in prints], "bits long")
    links = [(r.a, r.b) for r in near_fingerprints(frame).collect()]
    apart = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert all(apart(a, b) <= 2 for a, b in links)
    near = [(a, b) for i, a in enumerate(prints) for b in prints[i + 1 :] if apart(a, b) <= 2]
    assert grouped(links, prints) == grouped(near, prints)
    assert len(links) < len(near)


def test_thresholds_avoid_costly_parts():
    assert allocate_thresholds([[0, 9, 99, 999], [0, 1, 2, 50], [0, 1, 90, 99]], 2) == (3.0, [-1, 1, 0])


def test_groups_of_odd_rows(spark):
    text = prose(300)
    rows = [(5, text), (3, text.upper()), (9, prose(200)), (7, None), (8, ""), (8, " \n"), (None, text)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r.doc_id, r.component_id) for r in group_near_duplicates(documents).collect())
    assert found == Counter({(5, 3): 1, (3, 3): 1, (None, 3): 1, (9, 9): 1, (7, 7): 1, (8, 7): 2})
    assert group_near_duplicates(documents.limit(0)).count() == 0
    assert simhash("") == 0


def test_quality_counts_and_rules(spark):
    good = "The " + prose(60) + " of the\n" + prose(30)
    repeated = prose(12)
    rows = [(1, good), (2, "| " + " | ".join(prose(60).split())), (3, f"{repeated}\n{repeated}"), (4, None), (5, " \n ")]
    found = {r.doc_id: r for r in measure_quality(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()}
    assert (found[1].n_words, found[1].kept, found[2].kept) == (93, True, False)
    assert found[1].word_chars == len("".join(good.split()))
    assert (found[3].n_repeat_words, found[3].n_dup_lines, found[3].base_failed) == (24, 1, True)
    assert [found[i].n_words for i in (4, 5)] == [0, 0] and not found[4].kept


def test_quality_uses_no_python_workers(spark):
    frame = measure_quality(spark.createDataFrame([(1, "a")], "doc_id long, text string"), ["doc_id"])
    plan = frame._jdf.queryExecution().toString()
    assert "Python" not in plan.replace("PythonRDD", "") and "Exchange" not in plan


def test_contamination_needs_four_fifths_of_the_shingles(spark):
    items = [prose(30) for _ in range(6)]
    changed = items[1].split()
    changed[0] = "changed"
    broken = items[2].split()
    broken[10] = broken[20] = "broken"
    texts = [
        f"{prose(40)} {items[0].upper()}, {prose(10)}",
        f"{prose(3)} {' '.join(changed)} {prose(10)}",
        " ".join(broken),
        prose(200),
        None,
        "",
        f"{items[3]} {prose(5)} {items[3]} {items[4]}",
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, " . ")], "item_id long, text string")
    found = find_contamination(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.start) for r in found} == {(0, 0, 40), (1, 1, 3), (6, 3, 0), (6, 4, 65)}
    assert find_contamination(documents, benchmark.limit(0)).count() == 0
    assert find_contamination(documents.limit(0), benchmark).count() == 0


def test_short_benchmark_items_match_word_for_word(spark):
    items = ["Who wrote Faust?", "two plus two is", "unseen"]
    texts = [f"{prose(20)} who wrote faust {prose(8)}", "Two, plus two", "who then wrote faust", "so two plus two is four", "Unseen"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_contamination(documents, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.start, r.similarity) for r in found.collect()} == {(0, 0, 20, 1.0), (3, 1, 1, 1.0), (4, 2, 0, 1.0)}


def test_languages_of_held_out_texts(spark, medium):
    documents = spark.read.parquet(f"{medium}/documents.parquet")
    model = train_language_model(documents.where("doc_id % 4 <> 2"))
    predicted = identify_languages(documents.where("doc_id % 4 = 2"), model, ["lang"])
    right = [r.lang == r.lang_pred for r in predicted.collect()]
    assert sum(right) >= 0.97 * len(right)
    odd = spark.createDataFrame([(1, None), (2, "12 ²!"), (3, "x" * 500), (4, "语言")], "doc_id long, text string")
    found = identify_languages(odd, model, ["doc_id"]).collect()
    assert [r.lang_pred == "und" for r in found] == [True, True, False, False]
    assert [r.known for r in found] == [False, False, True, False]
    assert all(0 <= r.score <= 1 for r in found)
    nothing = train_language_model(documents.limit(0))
    assert {r.lang_pred for r in identify_languages(odd, nothing, ["doc_id"]).collect()} == {"und"}


def test_copies_of_a_text_teach_once(spark):
    advert = " ".join(["hola"] * 50)
    rows = [(advert, "es")] * 3000 + [(f"hola {prose(12)}", "en") for _ in range(300)]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"), sample_rows=4000)
    frequency = dict(zip(model.languages, model.table[model.rows["whola"]]))
    assert frequency["es"] > frequency["en"]
    assert len(model.rows) == len(set(model.rows.values()))
    counted = train_language_model(spark.createDataFrame(rows[2999:], "text string, lang string"), sample_rows=4000)
    assert counted.table[counted.rows["whola"]].tolist() == model.table[model.rows["whola"]].tolist()


def test_rare_languages_are_learned_from_large_tables(spark):
    rare = ["".join(DRAW.choices("qrstuvwxyz", k=6)) for _ in range(30)]
    rows = [(prose(12), "common") for _ in range(6000)] + [(" ".join(DRAW.choices(rare, k=12)), "rare") for _ in range(20)]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"), sample_rows=100)
    texts = spark.createDataFrame([(" ".join(rare[:12]),), (prose(12),)], "text string")
    assert [r.lang_pred for r in identify_languages(texts, model, ["text"]).collect()] == ["rare", "common"]


def test_language_counts_arrive_in_one_job(spark):
    rows = [(prose(12), lang) for lang in ("one", "two") for _ in range(20)]
    examples = spark.createDataFrame(rows, "text string, lang string")
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        spark.sparkContext.setJobGroup("language counts", "")
        model = train_language_model(examples)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("language counts")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for key, value in before.items():
            spark.conf.set(key, value)
    assert model.languages == ["one", "two"] and 0 < len(jobs) < 20  # not one per partition


def test_licence_notices(spark):
    texts = [prose(30) for _ in range(200)]
    texts += ["Intro.\nReleased under the MIT License.", "A driving license is needed for this job", None, ""]
    texts += ["This work is licensed under the GNU General Public License, version 3."]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_licences(documents, train_licence_model(documents)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(200, 1, "MIT"), (204, 0, "GPL-3.0")}


def test_licence_notices_wrapped_over_lines(spark):
    gnu = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} Public License"
    published = " as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version."
    notices = [
        ("BSD", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"),
        ("GPL", gnu.format("General") + "."),
        ("GPL-2.0", gnu.format("General") + published.format(2)),
        ("GPL-3.0", gnu.format("General") + published.format(3)),
        ("LGPL-2.1", gnu.format("Lesser General") + published.format(2.1)),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL"),
    ]
    wrapped = [(family, "\n".join(text.split())) for family, texts in TEMPLATES.items() for text in texts]
    cases = [(family, f"{prose(9)}\n{text}\n{prose(9)}") for family, text in notices + wrapped]
    documents = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    corpus = spark.createDataFrame([(prose(30),) for _ in range(300)], "text string")
    found = find_licences(documents, train_licence_model(corpus)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(i, 1, family) for i, (family, _) in enumerate(cases)]


def test_words_around_a_notice_do_not_hide_it(spark):
    texts = ["Released under the MIT License. Share it freely.", "A library. Released under the MIT License nd non commercial"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    corpus = spark.createDataFrame([(prose(30),) for _ in range(300)], "text string")
    found = find_licences(documents, train_licence_model(corpus)).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [(0, "MIT"), (1, "MIT")]


def test_licence_notices_of_related_licences(spark):
    cases = [
        ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        ("GPL-3.0", "This work is licensed under the GNU General Public License v3."),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
        ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
        ("MIT", "Released under the MIT License."),
        (None, "This work is licensed under a Creative Commons Attribution 2.5 International License."),
    ]
    documents = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    corpus = spark.createDataFrame([(prose(30),) for _ in range(300)], "text string")
    found = find_licences(documents, train_licence_model(corpus)).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [(i, family) for i, (family, _) in enumerate(cases) if family]


def test_page_text_drops_furniture_and_templates(spark):
    def page(i: int) -> str:
        return (
            f"<html><head><title>t</title></head><body><nav><a>menu</a></nav><div>Site slogan</div><article><h1>Head {i}</h1>"
            f"<p>One &amp; <b>two</b>\n {i}<p>Shared passage<script>x='</p>'</script></article>"
            "<div class='comments'><p>me too</p></div><footer>end</footer>"
        )

    rows = [(i, "http://a.example/x", page(i)) for i in range(10)]
    rows += [(10, None, None), (11, "http://b.example", ""), (12, "bad", "<p>Only <i>text</i><!-- no -->"), (13, "http://b.example", "<nav>x</nav>")]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Head 3\n\nOne & two 3\n\nShared passage"
    assert [found[i] for i in (10, 11, 12, 13)] == ["", "", "Only text", ""]


def test_page_text_keeps_articles_within_marked_elements(spark):
    pages = [
        '<body class="has-sidebar"><main class="with-sidebar"><article class="post comments-open"><p>Whole text</p></article></main>',
        '<div id="sidebar-layout"><main><div class="content-sidebar-wrap"><article><p>Whole text</p></article></div></main></div>',
        '<div class="sidebar-wrap"><article><p>Whole text</p></article></div>'
        '<div class="comments"><article class="comment"><p>A much longer answer</p></article></div>',
        '<div class="post no-sidebar"><p>Whole text</p></div><div class="sidebar"><p>more</p></div>',
    ]
    documents = spark.createDataFrame([(i, None, html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    assert [r.text for r in extract_text(documents).orderBy("page_id").collect()] == ["Whole text"] * 4


def test_page_text_keeps_forms_around_pages_and_sections_named_like_furniture(spark):
    pages = {
        "<form><nav>menu</nav><div><p>Text</p></div><form class='search'>Find</form></form>": "Text",
        "<body><form id=page><h1>Head</h1><p>Text</p></form><form>Name <input></form>": "Head\n\nText",
        "<header>site</header><article><header><h1>Head</h1></header><p>Text</p></article>": "Head\n\nText",
        "<article><p id='related-work'>a</p><h2 id='comments-on-method'>b</h2><p class='share-price'>c</p></article>": "a\n\nb\n\nc",
        "<article><p>Text</p><div class='share-buttons'>post</div><p class='ad'>buy</p></article>": "Text",
        "<p data-t=it's>one</p><p title=\"a > b\">two</p><p data-ad class = \"x'\">three</p>": "one\n\ntwo\n\nthree",
        "<blockquote>x" * 3000: "\n\n".join("x" * 3000),
    }
    rows = [(i, f"http://{i}.example/", html) for i, html in enumerate(pages)]
    # The same heading above different texts is no template.
    rows += [(100 + i, "http://a.example/", f"<p>Text {i}</p><h2>References</h2><p>Book {i}</p>") for i in range(9)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found] == [*pages.values(), *(f"Text {i}\n\nReferences\n\nBook {i}" for i in range(9))]


def test_page_text_drops_rare_templates_of_large_hosts(spark):
    def page(i: int) -> str:
        notice = "<div>Closed on Monday</div>" if i < 6 else ""
        return f"<body>{notice}<main><div>Section list</div><article><p>Text {i}</p><p>Same words</p></article></main></body>"

    rows = [(i, "http://a.example/x", page(i)) for i in range(100)]
    rows += [(100 + i, "http://a.example/y", "<body><div>Page that was read often</div></body>") for i in range(8)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found] == [f"Text {i}\n\nSame words" for i in range(100)] + ["Page that was read often"] * 8


def test_corpus_stages_with_null_and_repeated_ids(spark, tmp_path):
    copied, item = prose(200), prose(30)
    texts = [(None, prose(200)), (None, copied), (4, copied), (4, copied), (6, prose(200)), (6, prose(200)), (None, f"{prose(99)} {item}")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    kept = drop_near_duplicates(spark, documents, "")
    expected = Counter([texts[0], texts[2], *texts[4:]])
    assert Counter(map(tuple, kept.collect())) == expected
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = drop_benchmark_passages(spark, kept, str(tmp_path))
    assert Counter(map(tuple, clean.collect())) == expected - Counter([texts[6]])
