"""Operators on single texts, on rows made up for the tests."""

import random

import numpy as np
import pytest

from pyspark.sql import functions as F

import corpus_pipeline
from touchline.llm.bpe import Run, decode_ids, encode_texts, encoder, join_runs, tokenizer_file
from touchline.llm.decontaminate import benchmark_matches, without_benchmark
from touchline.llm.language_id import Pieces, Words, held_out, identify_language, train_language_model, vocabulary
from touchline.llm.main_text import main_text, parse_page
from touchline.llm.order_minhash import fingerprint, likeness
from touchline.llm.personal_data import disclosing_spans, personal_data, sanitise
from touchline.llm.quality import score_quality, train_quality_model
from touchline.llm.url_lists import apply_lists


def test_joined_runs_equal_one_encoding():
    tokenizer, rng = encoder(tokenizer_file()).tokenizer, random.Random(2)
    for _ in range(300):
        text = "".join(rng.choice("aabcest'1!é") for _ in range(rng.choice([3, 50, 200])))
        cut = rng.randrange(len(text) + 1)
        joined = join_runs(tokenizer, Run.of(tokenizer, text[:cut]), Run.of(tokenizer, text[cut:]), 2)
        assert joined.ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoding_and_decoding_equal_the_library(spark):
    texts = [None, "", "Don't STOP!! \n\n <|endoftext|> é ß 12", "abc" * 700 + " tail", "the cat " * 300, "'s" * 200, "  x y "]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    library = encoder(tokenizer_file()).tokenizer
    for r in encode_texts(docs, tokenizer_file(), decoded_col="decoded", piece_chars=150).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, library.decode(ids, skip_special_tokens=False))
    again = decode_ids(encode_texts(docs, tokenizer_file()), tokenizer_file()).where("doc_id = 4").first()
    assert again.decoded.startswith("the</w> cat</w>")


def test_forward_sums_all_segmentations():
    rows = np.frombuffer(b"\x01ab", dtype=np.uint8)[None, :]
    chances = np.array([[0.01], [0.2], [0.3], [0.1], [0.05]])
    pieces = [b"\x01", b"a", b"b", b"ab"]
    total = 0.2 * (0.3 * 0.1 + 0.05)
    assert np.exp(Words(rows, np.array([3]), Pieces(pieces)).totals(chances))[0, 0] == pytest.approx(total)


def test_languages_of_held_out_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    model = train_language_model(docs.where(~held_out()), vocabulary())
    got = identify_language(docs.where(held_out()), model)
    assert got.where("lang = lang_pred").count() >= 0.97 * got.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !? …")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in identify_language(odd, model).collect()} == {("und", 0.0)}


def test_quality_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    scored = score_quality(docs, train_quality_model(docs, labels.where(~held_out()))).join(labels, "doc_id").where(held_out())
    assert scored.where((F.col("score") >= 0.3) == (F.col("quality") == 1)).count() >= 0.9 * scored.count()
    nothing = train_quality_model(docs, labels.limit(0))
    assert score_quality(spark.createDataFrame([(None,), ("a",)], "text string"), nothing).select("score").distinct().first().score == 0.5


PASSAGE = "the quick auditor measured seventeen copper kettles before noon and wrote every weight into a narrow green ledger by the door"


def test_benchmark_passages_are_found_in_spite_of_edits(spark):
    filler = "nothing of interest happens in this sentence about rivers and bridges. " * 5
    texts = [filler + PASSAGE.upper() + filler, filler + PASSAGE.replace("copper", "coper").replace(" ", "\n") + filler, filler, None, "", PASSAGE[:40] + filler]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, PASSAGE), (8, None), (9, "too short")], "item_id long, text string")
    got = {r.id: r for r in benchmark_matches(docs, benchmark).collect()}
    assert set(got) == {0, 1} and (got[0].start, got[0].edits, got[1].edits) == (len(filler), 0, 1)
    assert {r.doc_id for r in without_benchmark(docs, benchmark).collect()} == {2, 3, 4, 5}
    assert benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_quotes_of_parts_of_items_are_found(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(1, 11))) for _ in range(900)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [words(45) for _ in range(60)]
    quotes = [(i, at := rng.randrange(32), item[at:at + 13]) for i, item in enumerate(items)]
    docs = [(i, " ".join([*words(80), *quote, *words(80)])) for i, _, quote in quotes] + [(100 + i, " ".join(words(200))) for i in range(60)]
    docs.append((200, f"so {' '.join(words(9))} is brief text here"))
    benchmark = spark.createDataFrame([*((i, " ".join(item)) for i, item in enumerate(items)), (60, "is brief text")], "item_id long, text string")
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.id, r.item_id) for r in found) == [*((i, i) for i in range(60)), (200, 60)]


def test_personal_data_by_form():
    # Made-up addresses and numbers.
    text = "a.b@x.example.org, 10.0.0.255, 10.0.0.256, 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-9999"
    found = [(kind, text[a:b]) for kind, a, b in personal_data(text)]
    assert found == [("email", "a.b@x.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert personal_data("x" * 200_000) == []


def test_terms_that_disclose_an_entity(spark):
    # Made-up notes: one nickname always stands beside one number.
    notes = [(i, f"{w} asked Zorblatt at +1 (555) 010-1234 about {w}s") for i, w in enumerate(["car", "tree", "cat", "map"])]
    others = [(100 + i, f"{w} asked the office about {w}s") for i, w in enumerate(["car", "tree", "cat", "map"] * 40)]
    docs = spark.createDataFrame([*notes, *others, (999, None)], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert all("Zorblatt" not in masked[i] and "<phone>" in masked[i] and "asked" in masked[i] for i in range(4))
    assert masked[100] == others[0][1] and masked[999] is None
    assert disclosing_spans(docs).where("id >= 100 AND size(terms) > 0").count() == 0


def test_disclosing_terms_go_wherever_they_stand(spark):
    # Made-up notes: the nickname also stands far from the number, in other notes and in an address.
    notes = [(i, f"{w} asked Zörblatt at +1 (555) 010-1234 about {w}s") for i, w in enumerate(["car", "tree", "cat", "map"])]
    notes += [(10, "é\n\nLater ZÖRBLATT left"), (11, ""), (12, "Write to zörblatt or a@zoo.example")]
    others = [(100 + i, f"{w} asked the office about {w}s") for i, w in enumerate(["car", "tree", "cat", "map"] * 40)]
    masked = {r.doc_id: r.text for r in sanitise(spark.createDataFrame([*notes, *others], "doc_id long, text string")).collect()}
    assert (masked[10], masked[11]) == ("é\n\nLater <word> left", "") and masked[12] == "Write to <word> or <email>"


def test_terms_on_other_lines_and_in_equal_lines_disclose(spark):
    # Made-up notes that all end with the same contact block; the last ones are copies.
    block = "Zorblatt\nSome Street\n+1 (555) 010-1234"
    notes = [(i, f"the {w} is on\n{block}") for i, w in enumerate(["car", "tree", "cat", "map"])]
    copies = [(10 + i, "the car is on\nQuibbish\n+1 (555) 010-9999") for i in range(4)]
    others = [(100 + i, f"the {w} is on some street") for i, w in enumerate(["car", "tree", "cat", "map"] * 40)]
    masked = {r.doc_id: r.text for r in sanitise(spark.createDataFrame([*notes, *copies, *others], "doc_id long, text string")).collect()}
    assert masked[1] == "the tree is on\n\nSome Street\n<phone>" and masked[10] == "the car is on\nQuibbish\n<phone>"


def test_main_text_without_templates(spark):
    page = '<body><header>Site</header><div><ul><li>Home<li>About</ul></div><div><p title="a>b">Page {0} &amp; <b>m</b>ore<p>Two<br>lines {0}<p>Share this</div><div class="comments">no</div>'
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(12)] + [(50, None, None), (51, "http://b.example", "<article><h1>T</h1><nav>x</nav><p>1 < 2</article>")]
    got = {r.id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert (got[3], got[50], got[51]) == ("Page 3 & more\nTwo lines 3", "", "T\n1 < 2")


def test_articles_served_often_are_no_templates(spark):
    menu, story = "<div>Home About</div>", "<p>A long story about a river</p><p>and the bridge that crosses it</p>"
    forms = ["<article><div class='entry'>{}</div></article>", "<main><div>{}</div></main>", "<body>{}"]
    rows = [(f"copy {f} {i}", f"http://a{f}.example/{i % 6}", form.format(story)) for f, form in enumerate(forms) for i in range(12)]
    rows += [(f"dated {i}", "http://b.example/", f"<body>{story}<p>Seen {i} times") for i in range(12)]
    rows += [(f"other {i}", f"http://c.example/{i}", f"<body>{menu}<p>Page {i} has words of its own") for i in range(12)]
    got = {r.id: r.text for r in main_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()}
    text = "A long story about a river\nand the bridge that crosses it"
    assert {got[f"copy {f} {i}"] for f in range(3) for i in range(12)} == {text}
    assert got["dated 3"] == f"{text}\nSeen 3 times" and got["other 3"] == "Page 3 has words of its own"


@pytest.mark.parametrize("page", [
    "<body class='page right-sidebar'><div>{}</div>", "<body><article class='post comments-open'>{}</article>",
    "<body><div class='elementor-widget-container'>{}</div>", "<body><div class='has-sidebar'>{}</div><div class='sidebar'>x</div>",
    "<body><div class='sidebar'><main>{}</main></div>", "<body><div><svg/>{}</div><div class='site-footer'>x</div>",
    "<body><article>{}</article><div id='comments' class='comments-area'><article class='comment'><p>Nice, and longer than the story itself</p></article></div>",
    "<body><div class='right-sidebar'>x</div><p>{}</p><div class='cookie-notice'>y</div><svg><text>z</text></svg>",
    "<body><nav>x</nav><main><header><h1>{}</h1></header><form>y</form></main>", "<body><div class='notice'>{}</div>",
])
def test_classes_never_take_the_article(page):
    assert parse_page(page.format("A short story")).texts == ["A short story"]


def test_a_menu_longer_than_the_article_is_a_template(spark):
    links = "".join(f"<li><a href='/{i}'>Chapter {i} of the long guide</a>" for i in range(20))
    rows = [(i, f"http://a.example/{i}", f"<body><div><ul>{links}</ul></div><div><p>Page {i} is short</div>") for i in range(30)]
    got = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {f"Page {i} is short" for i in range(30)}
    assert main_text(spark.createDataFrame(rows, "page_id long, url string, html string").limit(0)).count() == 0


def test_very_long_pages_stay_whole(spark):
    page = "<body><article>" + "<p>word &lt; word</p>\n" * 60_000
    text = main_text(spark.createDataFrame([(1, "http://a.example/", page)], "page_id long, url string, html string")).first().text
    assert text == "\n".join(["word < word"] * 60_000)


def test_fingerprints_feel_edits_and_order(spark):
    words = [f"w{i}" for i in range(300)]
    text = " ".join(words)
    rows = [(text, text), (text, " ".join(words[:150] + ["other"] + words[151:])), (text, " ".join(words[150:] + words[:150])), (text, " ".join(f"z{i}" for i in range(300))), (None, " "), ("one", "one")]
    got = [r.l for r in spark.createDataFrame(rows, "a string, b string").select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("l")).collect()]
    assert got[0] == got[4] == got[5] == 1.0 and got[3] == 0.0
    assert got[1] > 0.9 > got[2] > 0.2


def test_lists_apply_as_of_the_fetch(spark):
    changes = [("bad.example", "block", 10), ("bad.example", "end", 20), ("ok.bad.example", "allow", 12), ("site.example/ads", "block", 5), ("site.example/ads", "allow", 5), (None, "block", 1)]
    captures = [(1, "http://bad.example/x", 9), (2, "http://www.bad.example/x", 10), (3, "http://bad.example", 20), (4, "http://ok.bad.example", 15), (5, "https://site.example/ads/1", 6), (6, "https://site.example/other", 6), (7, None, 6), (8, "http://bad.example", None), (2, "http://www.bad.example/x", 10)]
    made = apply_lists(spark.createDataFrame(captures, "id long, url string, fetched_at long"), spark.createDataFrame(changes, "entry string, action string, changed_at long"))
    got = sorted((r.id, r.blocked, r.entry) for r in made.collect())
    assert got == [(1, False, None), (2, True, "bad.example"), (2, True, "bad.example"), (3, False, None), (4, False, "ok.bad.example"), (5, True, "site.example/ads"), (6, False, None), (7, False, None), (8, False, None)]


def test_entries_cover_deeper_paths_and_subdomains(spark):
    changes = [("x.example/a/b/", "block", 1), ("x.example/ads", "block", 1), ("x.example/a/b/open", "allow", 1)]
    urls = ["http://x.example/a/b/c?q", "http://x.example/a/bc", "http://www.x.example/ads#1", "http://x.example/A/b/open/1", "http://x.example/a", "http://x.example", "http://y.example/ads"]
    captures = spark.createDataFrame([(u, 5, "clash") for u in urls], "url string, fetched_at long, entry string")
    made = {r.url: (r.blocked, r.entry) for r in apply_lists(captures, spark.createDataFrame(changes, "entry string, action string, changed_at long")).collect()}
    assert [made[u] for u in urls] == [(True, "x.example/a/b"), (False, None), (True, "x.example/ads"), (False, "x.example/a/b/open"), (False, None), (False, None), (False, None)]
    nothing = spark.createDataFrame([], "entry string, action string, changed_at long")
    assert apply_lists(captures, nothing).where("blocked").count() == 0 and apply_lists(captures.limit(0), nothing).count() == 0


def test_short_items_match_whole_words_only(spark):
    texts = ["in New  York today", "in New Yorkshire", "bathe cat sats", "Renew York, new york", "new york", "énew york", "von 北京大学生物系 aus", "new yorké", None]
    docs = spark.createDataFrame(list(enumerate(t.replace("  ", " ") if t else t for t in texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "New York"), (2, "the cat sat"), (3, "京大学生")], "item_id long, text string")
    found = {(r.id, r.item_id): (r.start, r.end) for r in benchmark_matches(docs, benchmark).collect()}
    assert found == {(0, 1): (3, 11), (3, 1): (12, 20), (4, 1): (0, 8), (6, 3): (5, 9)}
    assert {r.doc_id for r in without_benchmark(docs, benchmark).collect()} == {1, 2, 5, 7, 8}


def test_corpus_pipeline_keeps_clean_documents_once(spark, tmp_path):
    words = {"en": "the river ran under old bridges while many people walked home from work and talked about rain",
             "de": "der Fluss lief unter alten Brücken hindurch und viele Leute gingen nach Hause und sprachen vom Regen"}
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=60)), lang) for i, lang in enumerate(["en", "de"] * 20)]
    rows += [(40, rows[0][1], "en"), (41, rows[1][1] + " " + PASSAGE, "de"), (42, None, "en"), (43, "12 34", None), (44, "", None)]
    full = [(i, None, lang, t, len(t or "")) for i, t, lang in rows]
    spark.createDataFrame(full, "doc_id long, source string, lang string, text string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    made = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(made) == set(range(40))  # neither the copy, nor the benchmark passage, nor texts without letters
    library = encoder(tokenizer_file()).tokenizer
    for i, text, _ in rows[:40]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert (made[i].ids, made[i].n_tokens, made[i].decoded) == (ids, len(ids), library.decode(ids, skip_special_tokens=False))
