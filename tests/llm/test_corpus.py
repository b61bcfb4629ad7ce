"""Corpus operators on small tables built here, odd rows included; all texts are made up for the test."""

from __future__ import annotations

import os
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewright.llm import licences
from scorewright.llm.boosted_trees import fit_trees
from scorewright.operators.components import connected_components
from scorewright.llm.fingerprints import edited, fingerprint, fingerprints, likeness
from scorewright.llm.html_text import extract_text, main_text
from scorewright.llm.licences import find_licences
from scorewright.llm.mixing import copies_to_take, mix
from scorewright.llm.near_duplicates import keep_one_of_each_group, near_duplicates
from scorewright.llm.packing import pack_documents, pack_histogram
from scorewright.llm.quality import keep_good, score_quality
from scorewright.llm.token_files import read_document, read_token_files, write_token_files
from scorewright.llm.token_ids import TokenEncoder, encoder, tokenizer_path
from scorewright.llm.toxicity import grade_toxicity, keep_civil
from scorewright.llm.vector_search import nearest_vectors

DOCS = "doc_id long, text string, source string, _row int, count int, score double"


def words(seed: int, n: int) -> list[str]:
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, 5000, n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 200)
    near = [*base[:100], "changed", *base[101:]]
    texts = [" ".join(base), " ".join(near), " ".join(base), " ".join(words(2, 150)), "short text", "short text", "", None, "  \n ",
             " ".join(words(3, 30_000)), "Straße naïve 日本語 <|endoftext|> tab\there  two\n\nlines"]
    rows = [(i, t, "ab"[i % 2], 1, 2, 0.5) for i, t in enumerate(texts)]
    rows += [(3, texts[3], "b", 1, 2, 0.5), (None, "no id at all", None, 1, 2, 0.5)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def jaccard(a: str, b: str) -> float:
    sets = []
    for text in (a, b):
        w = text.lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else {()})
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_near_duplicates_equal_brute_force(docs):
    rows = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    expected = sorted((i is None, i or 0, sum(jaccard(t, u) >= 0.8 for _, u in rows) - 1) for i, t in rows)
    found = near_duplicates(docs).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0, r["links"]) for r in found) == expected
    groups = {r["doc_id"]: r["class_id"] for r in found}
    assert [groups[i] for i in (0, 1, 2, 4, 5, 6, 7, 8)] == [0, 0, 0, 4, 4, 6, 6, 6]


def test_one_document_of_each_group_stays_with_its_columns(docs):
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=lambda i: (i is None, i)) == [0, 3, 4, 6, 9, 10, None]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert near_duplicates(none).count() == 0
    assert copies_to_take(none).count() == 0
    assert fingerprints(none).count() == 0
    assert pack_documents(none, tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a int, b int")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_mix_takes_whole_copies_near_the_targets(spark):
    rows = [(i, " ".join(words(i, 5 + i % 40)), ("x", "y", None)[i % 3]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = copies_to_take(docs).toPandas()
    assert len(taken) == 600 and (taken["taken"] <= 2 * taken["size"]).all() and (taken["taken"] % taken["size"] == 0).all()
    by_source = taken.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "size": "sum"})
    assert ((by_source["taken"] - by_source["target"]).abs() <= 45).all()
    assert abs(by_source["target"].sum() - 1.5 * taken["size"].sum()) < 1e-6
    again = copies_to_take(docs.repartition(7)).toPandas()
    assert taken.set_index("doc_id")["taken"].to_dict() == again.set_index("doc_id")["taken"].to_dict()
    assert mix(docs).count() == taken["copies"].sum()


def test_mix_takes_equal_documents_equally_often(spark):
    # Three documents for each of 900 sources, half of whose words are taken.
    rows = [(3 * i + k, f"text {i} {k}", f"source {i}") for i in range(900) for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = {r["doc_id"]: r["copies"] for r in copies_to_take(docs, weights=(1.0,), share=0.5).collect()}
    for k in range(3):
        assert abs(sum(copies[3 * i + k] for i in range(900)) / 900 - 0.5) < 0.07


def test_packing_covers_every_token_once(docs):
    path = tokenizer_path("byte_bpe_50k.json")
    pieces = pack_documents(docs, path).toPandas()
    assert pieces["length"].sum() == sum(len(encoder(path).encode(r["text"])) // 4 + 1 for r in docs.collect())
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum().shift(fill_value=0)).all() and sequence["length"].sum() <= 2048


def test_histogram_packing_places_all_lengths():
    counts = {2048: 3, 1500: 10, 500: 12, 48: 9, 1: 5000}
    patterns = pack_histogram(counts, 2048)
    assert all(sum(p) <= 2048 for p, _ in patterns)
    assert {length: sum(p.count(length) * n for p, n in patterns) for length in counts} == counts


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoders_give_the_ids_of_the_tokenizer_file(docs, name):
    words = TokenEncoder(tokenizer_path(name))
    odd = ["it's they'll  'tis", " leading", "trailing ", "a\u00a0b", "a\u2028b\u200bc", "a\rb\r\nc", "x\x85y", "e\u0301 A\u0300B", "one\n two", "12ab_3 ...!?", "\n", " ",
           "a\u00a0b\u00a0c\n\n\nd", "a\u00a0b\u00a0c   d", "KAYSER\u0130, \u0130."]
    draw = np.random.default_rng(4)
    odd += [" ".join("".join(draw.choice(list("a\u0130\u00dfI\u01c5,.!"), draw.integers(1, 6))) for _ in range(8)) for _ in range(200)]
    for text in [*odd, *(r["text"] for r in docs.collect() if r["text"])]:
        expected = np.array(words.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert words.encode(text) == expected, text[:50]


def test_token_files_round_trip(spark, docs, scratch_dir):
    tokenizer = tokenizer_path("word_bpe_49k.json")
    folder = os.path.join(scratch_dir, "ids")
    write_token_files(docs, folder, tokenizer)
    encoder, start = TokenEncoder(tokenizer), 0
    rows = sorted(((r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or "") for r in docs.collect()))
    found = read_token_files(spark, folder).orderBy("start").collect()
    for (_, doc_id, text), row in zip(rows, found, strict=True):
        ids = encoder.encode(text) + np.array([1], "<u4").tobytes()
        assert (row["doc_id"] or 0, row["start"], row["n_tokens"], row["ids_crc32"]) == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert read_document(spark, folder, 4).tobytes()[:-4] == encoder.encode("short text")
    assert read_document(spark, folder, 999) is None


def test_fingerprints_of_neighbours(docs):
    rows = sorted(((r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or "") for r in docs.collect()))
    expected = []
    for i, (_, doc_id, text) in enumerate(rows):
        following = rows[(i + 1) % len(rows)][2]
        changed = edited(text, following)
        marks = [fingerprint(t) for t in (text, changed, following)]
        expected.append((doc_id, len(text), marks[0], marks[1], likeness(*marks[:2]), likeness(marks[0], marks[2])))
    found = [(r["doc_id"] or 0, r["n_chars"], r["fingerprint"], r["edited_fingerprint"], r["near_edited"], r["near_next"]) for r in fingerprints(docs).collect()]
    assert sorted(found) == sorted(expected)


def test_classifiers_reject_what_the_labels_mark(spark):
    texts = [" ".join(words(i, 60) + (["awful"] * (1 + i % 3) if i % 4 == 0 else []) + (["@@@ ###"] * 20 if i % 5 == 0 else [])) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, None), (400, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 != 0), int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    assert {r["doc_id"] for r in keep_civil(docs, labels).collect()} >= {i for i in range(400) if i % 4}
    assert not {r["doc_id"] for r in keep_civil(docs, labels).collect()} & {i for i in range(0, 400, 4)}
    scored = score_quality(docs, labels).where("doc_id < 400").collect()
    assert all(r["predicted"] == int(r["doc_id"] % 5 != 0) for r in scored)
    assert keep_good(docs, labels.where("false")).count() == docs.count()


def test_boosted_trees_learn_an_interaction():
    rows = np.random.default_rng(1).random((2000, 3))
    labels = ((rows[:, 0] > 0.5) != (rows[:, 1] > 0.5)).astype(float)
    assert ((fit_trees(rows, labels).scores(rows) > 0.5) == labels).mean() > 0.97


def test_nearest_vectors_equal_brute_force(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 8)).astype(np.float32)
    vectors[10:40] = vectors[10]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (None, rows[0][1]), rows[5]]
    found = nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=10).toPandas()
    for query in range(0, 300, 20):
        scores = np.einsum("nd,d->n", vectors.astype(np.float64), vectors[query].astype(np.float64))
        expected = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:10]
        assert found[found["query_id"] == query].sort_values("rank")["vec_id"].tolist() == expected


def test_vector_search_finds_most_neighbours_when_it_visits_a_part(spark):
    vectors = np.random.default_rng(2).normal(size=(4000, 16))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_vectors(rows, F.col("vec_id") % 100 == 0, visited=0).toPandas()
    hits = 0
    for query, near in found.groupby("query_id"):
        scores = np.einsum("nd,d->n", vectors, vectors[query])
        assert near["score"].tolist() == scores[near["vec_id"]].tolist()
        scores[query] = -np.inf
        hits += len(set(near["vec_id"]) & set(np.argsort(-scores)[:20]))
    assert hits >= 0.9 * 20 * 40


def test_page_text(spark):
    page = ("<html><body class='menu-open'><nav>Home</nav><article><h1>A &amp; B</h1><p>one<br>two <b>th</b>ree<p>x &lt; y"
            "<div class='reader-comments'>bad</div><script>var t='</p>';</script></article><footer>f</footer></body></html>")
    assert main_text(page) == "A & B\none two three\nx < y"
    plain = [(i, f"http://h.example/{i}", f"<div>Welcome to our site</div><div><p>Story number {i}</p></div>") for i in range(8)]
    found = extract_text(spark.createDataFrame([*plain, (9, None, None), (10, "/x", "")], "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {**{i: f"Story number {i}" for i in range(8)}, 9: "", 10: ""}


def test_page_text_drops_the_template_of_a_small_section_of_a_large_host(spark):
    rows = [(i, f"http://h.example/{i}", f"<div>{'Menu of the section' if i < 6 else f'Own line {i}'}</div><div>Story number {i}</div>") for i in range(80)]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story number {i}" if i < 6 else f"Own line {i}\nStory number {i}" for i in range(80)}


def test_page_text_drops_notices_in_articles_but_keeps_near_copies(spark):
    notice = "<div class='x7'><p>Join our club today.</p><p>It is free for a month.</p></div>"
    stories = [(i, f"http://h.example/{i}", f"<article><h1>Story {i}</h1><p>It began in year {i}.</p>{notice}<p>Yes.</p></article>") for i in range(8)]
    lines = [f"Line {k} of a report that was sent out again and again." for k in range(12)]
    reports = [[f"Corrected line {i}." if k == i else line for k, line in enumerate(lines)] for i in range(8)]
    copies = [(10 + i, f"http://copies.example/{i}", f"<article>{''.join(f'<p>{x}</p>' for x in r)}</article>") for i, r in enumerate(reports)]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(stories + copies, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i}\nIt began in year {i}.\nYes." for i in range(8)} | {10 + i: "\n".join(r) for i, r in enumerate(reports)}


def test_page_text_keeps_what_only_has_a_word_of_other_parts_in_its_name():
    sections = "<section id='related-work'><p>Others</p></section><section id='search-methods' class='wide'><p>Ways</p></section>"
    other = "<div class='ad'>Buy</div>"
    assert main_text(f"<div class='layout has-sidebar'><article class='no-comments'><p>Text</p>{sections}{other}</article></div>") == "Text\nOthers\nWays"
    assert main_text(f"<form><article><p>Text</p></article></form><div id='comments'><article>{'long ' * 9}</article></div>") == "Text"
    assert main_text(f"<div class='layout has-sidebar'><p>A longer text</p>{other}<div class='site-menu'>Home</div></div>") == "A longer text"


def test_page_text_keeps_phrases_that_articles_of_other_hosts_hold_too(spark):
    own = "<p>Become a friend of this site, it is free.</p>"
    rows = [(i, f"http://{'ab'[i % 2]}.example/{i}", f"<article><p>Story {i} began in spring.</p><p>Nobody knew what would come next.</p>{own if i % 2 else ''}</article>") for i in range(20)]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i} began in spring.\nNobody knew what would come next." for i in range(20)}


def test_page_text_is_the_same_with_templates_in_memory_or_joined(spark):
    menu = "<div><p>Read our other stories</p><p>Write to the editors</p></div>"
    rows = [(i, f"https://{'ab'[i % 2]}.example/{i}", f"<body>{menu}<p>Only page {i} says this, {i * 7} times.</p></body>") for i in range(20)]
    pages = spark.createDataFrame([*rows, (20, None, menu), (21, "https://c.example/", None)], "page_id long, url string, html string")
    in_memory, joined = (sorted(extract_text(pages, limit).collect()) for limit in (1000, 0))
    assert in_memory == joined
    assert [r["text"] for r in in_memory] == [
        *(f"Only page {i} says this, {i * 7} times." for i in range(20)), "Read our other stories\nWrite to the editors", ""]
    assert extract_text(pages.limit(0)).count() == 0


def test_page_text_of_formulas_searches_and_open_tags():
    assert main_text("<article><p>Let <math><mi>x</mi></math> be.</p><section class='search'><p>We searched.</p></section></article>") == "Let x be.\nWe searched."
    before = time.perf_counter()
    main_text("<a " * 350_000)
    assert time.perf_counter() - before < 1


def test_toxicity_grades_of_held_out_documents(spark):
    # Made-up words stand for toxic ones.
    texts = [" ".join(words(i, 60) + (["awful", "vile"] * (i % 3 + 1) if i % 4 == 0 else [])) for i in range(600)]
    docs = spark.createDataFrame([*enumerate(texts), (None, "awful vile"), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    graded = grade_toxicity(docs, labels).toPandas()
    assert len(graded) == 603 and graded["severity"].between(0, 3).all()
    unseen = graded[[zlib.crc32(str(int(i)).encode()) % 3 == 1 if i == i and i < 600 else False for i in graded["doc_id"]]]
    assert len(unseen) > 150 and (unseen["toxic"] == (unseen["doc_id"] % 4 == 0)).mean() > 0.97
    assert grade_toxicity(docs.where("false"), labels).count() == 0
    assert grade_toxicity(docs, labels.where("false")).where("toxic = 1").count() == 0


def test_licences(spark):
    rows = [(1, "Some prose here.\nReleased under the MIT License."), (2, "The driver lost his license in the rain."), (3, None), (4, "")]
    found = {r["doc_id"]: r["licences"] for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["mit"], 2: [], 3: [], 4: []}


def test_licences_learn_from_paragraphs_of_every_letter_and_place(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(licences, "fit_licence_model", lambda ordinary, fit=licences.fit_licence_model: learned.extend(ordinary) or fit(ordinary))
    rows = [(i, "\n".join(f"{letter}{i} place {k}" for k, letter in enumerate("ABCDEFGHIJklmnopqrstяж"))) for i in range(10)]
    find_licences(spark.createDataFrame(rows, "doc_id long, text string"), documents=10)
    assert len(learned) == 40
    assert any(p[0] in "яжrst" for p in learned) and any(int(p.split()[-1]) < 8 for p in learned)


def test_licence_notice_is_found_among_the_prose_of_a_short_paragraph():
    prose = "The old harbour was rebuilt by fishermen after a stormy winter. Their boats still lie there in summer"
    model = licences.fit_licence_model([prose] * 20)
    text = f"{prose}. Released under the MIT License. All rights reserved. {prose}."
    assert len(text) < 400 and [family for family, _ in licences.licences_in(text, model)] == ["mit", "proprietary"]
