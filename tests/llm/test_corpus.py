"""Corpus operators against plain-Python versions, on small rows made up for the tests."""

from __future__ import annotations

import collections
import itertools
import os
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kontor.llm import (
    components, extraction, fixity, jobs, langid, mixing, neardup, packing, quality, surrogates, topk, urlrules,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_words int, row string"


def prose(seed: int, n: int) -> str:
    """Made-up text with function words in it."""
    rng = np.random.default_rng(seed)
    words = ["the", "of", "and", "to", *(f"w{i}" for i in range(4000))]
    return " ".join(words[i] for i in np.where(rng.random(n) < 0.3, rng.integers(0, 4, n), rng.integers(4, 4004, n)))


@pytest.fixture(scope="module")
def docs(spark):
    base, long = prose(1, 300), prose(2, 20_000)
    near = base.split()
    near[150] = "changed"
    texts = [base, base, " ".join(near), base.upper(), long, long + " end", prose(3, 40), "one two", "two one", "one two",
             "", None, " \t\n", "a b c d e " * 30, prose(4, 400), prose(5, 60)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, 7, "r") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[14], (None, prose(6, 80), None, None, None, None)], SCHEMA).cache()


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts(docs, spark):
    for r in quality.measure_quality(docs).collect():
        words = (r["row"]["text"] or "").split()
        seen = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + j for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for j in range(3)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    kept = quality.drop_low_quality(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {0, 1, 2, 4, 5, 14, 15, None}
    assert quality.drop_low_quality(empty(spark)).count() == 0


def test_texts_in_unlisted_languages_need_no_stop_words(spark):
    text = " ".join(f"слово{i} и{i}" for i in range(60))
    rows = [(i, text, lang) for i, lang in enumerate(["ru", "en", None, "pl", "de"])]
    kept = quality.drop_low_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [r.lang for r in kept.orderBy("doc_id").collect()] == ["ru", None, "pl"]


def linked(a: str | None, b: str | None) -> bool:
    sets = []
    for text in (a, b):
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    return bool(sets[0]) and 100 * len(sets[0] & sets[1]) >= 85 * len(sets[0] | sets[1])


@pytest.mark.parametrize("block", [2048, 2])
def test_near_duplicates(docs, spark, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK_DOCUMENTS", block)
    known = docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text for r in known.collect()}
    group = {i: i for i in texts}
    for _ in texts:
        for a, b in itertools.combinations(sorted(texts), 2):
            if linked(texts[a], texts[b]):
                group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in neardup.near_duplicates(known).collect()} == group


def test_one_of_each_group_stays(docs, spark):
    kept = neardup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == [0, 4, 6, 7, 8, 10, 11, 12, 13, 14, 15]
    assert None in ids
    assert neardup.drop_near_duplicates(empty(spark)).count() == 0


def test_copies_without_id_keep_their_near_copies(spark):
    texts = {name: prose(seed, 300).split() for seed, name in enumerate("ab", 20)}
    near = {name: " ".join([*words[:150], "changed", *words[151:]]) for name, words in texts.items()}
    a, b = (" ".join(words) for words in texts.values())
    rows = [(None, a), (5, a), (3, near["a"]), (None, b), (None, b), (8, near["b"])]
    groups = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in groups) == [
        (0, 3, False), (0, 8, False), (0, 8, False), (3, 3, True), (5, 3, False), (8, 8, True)]


def test_corpus_drops_copies_from_a_similarity_of_080(spark):
    words = prose(30, 300).split()
    near = [f"changed{i}" if i % 50 == 25 else w for i, w in enumerate(words)]  # 266 of 326 shingles: 0.816
    rows = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(near))], "doc_id long, text string")
    assert neardup.drop_near_duplicates(rows).count() == 2
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, rows, "").collect()] == [1]


def test_components(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = collections.defaultdict(set)
    for r in found:
        groups[r.root].add(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(61)), list(range(100, 160))]


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "w " * int(n), "ab"[i % 3 == 0] if i % 7 else None)
            for i, n in enumerate(rng.integers(0, 300, 900))]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_plan(table).collect()
    assert plan and sorted(plan) == sorted(mixing.mix_plan(table).collect())
    by_source = collections.defaultdict(list)
    for r in plan:
        assert 0 <= r.copies <= 2
        by_source[r.source].append(r)
    assert sum(rs[0].target for rs in by_source.values()) == pytest.approx(1.5 * sum(r.size for r in plan))
    for group in by_source.values():
        assert abs(sum(r.size * r.copies for r in group) - group[0].target) < 20


def test_mix_over_several_blocks(spark):
    units = spark.range(3000).select(F.lit("s").alias("stratum"), "id", (F.col("id") % 90 + 1.0).alias("amount"),
                                     F.lit(0.3).alias("probability"))
    rows = mixing.balanced_sample(units, ["id"], units_per_block=200).collect()
    assert len(rows) == 3000
    assert sum(r.amount for r in rows if r.chosen) == pytest.approx(0.3 * sum(r.amount for r in rows), abs=3)
    assert sum(r.chosen for r in rows) == pytest.approx(900, abs=10)


def test_mix_keeps_rows_and_columns(docs, spark):
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixing.mix_documents(empty(spark)).count() == 0


def test_packing_round_trip(docs, spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    known = docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text for r in known.collect()} | {99: "a <|endoftext|> b  \n c"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    pieces = packing.pack_documents(table, path).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.piece)
        assert sum(p.length for p in own) == len(ids) and all(p.length == 2048 for p in own[1:])
        assert all(zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32 for p in own)
    ends = collections.Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert max(ends.values()) <= 2048
    assert packing.pack_documents(empty(spark), path).count() == 0


def test_surrogates_are_one_to_one():
    cycle = surrogates.KeyedCycle(b"k", 700)
    images = [cycle.next(i) for i in range(700)]
    assert sorted(images) == list(range(700)) and all(i != j for i, j in enumerate(images))


def test_surrogates_keep_kind_and_coreference():
    # Invented personal data.
    text = ("Mr. John Miller, jo.m@mail.example.com, +1 (643) 555-5742 or +1 643-555-5742, 10.1.2.3, "
            "card 4845168114407329, number 9807915762804490. Miller has token = \"00ffaa1122bb33cc\"")
    new, kinds = surrogates.replace_entities(text, surrogates.Surrogates("key"))
    assert collections.Counter(kinds) == {"person": 3, "email": 1, "phone": 2, "address": 1, "card": 1, "secret": 1}
    for gone in ("John", "Miller", "jo.m", "555", "10.1.2.3", "4845168114407329", "00ffaa"):
        assert gone not in new
    assert "9807915762804490" in new and len(new.split()) == len(text.split())
    first, last = (next(w for w in new.split() if w.startswith(p)) for p in ("Mr", "has"))
    assert first and last and new.split()[1] in surrogates.GIVEN_NAMES["male"][0]
    assert new.count(new.split()[2].rstrip(",")) == 2
    card = next(w for w in new.split() if w.rstrip(",").isdigit() and w.startswith("4"))
    assert surrogates.luhn_sum(card.rstrip(",")) % 10 == 0


@pytest.mark.parametrize("card", ["4845168114407329", "4845 1681 1440 7329", "4845-1681-1440-7329"])
@pytest.mark.parametrize("around", ["{} 12/27", "{} 123", "123 {}", "12/27 {} 123", "{}-123", "+1 643 555 5742 {}",
                                    "00 1234567890 1 {} 7", "{} 10.50", "{} 2nd"])
def test_cards_beside_other_numbers(card, around):
    # Invented card numbers with expiry dates, check codes, phone numbers and amounts.
    keyed = surrogates.Surrogates("key")
    new, kinds = surrogates.replace_entities(around.format(card), keyed)
    assert keyed.card(card) in new and "card" in kinds
    assert ("phone" in kinds) == ("+" in around)


@pytest.mark.parametrize("kind, text", [
    # Invented personal data.
    ("hex_address", "at 2001:db8:0:1::ff00:42 now"), ("hex_address", "from fe80::1, again"),
    ("secret", 'password = "hunter2x"'), ("secret", "passwd: hunter2"), ("secret", "token='a,b;c!'"),
    ("phone", "call 06 12 34 56 78."), ("account", "IBAN DE89 3704 0044 0532 0130 00"),
    ("account", "GB82WEST12345698765432"), ("person", "ask Dr. Weber")])
def test_each_kind_is_replaced(kind, text):
    new, kinds = surrogates.replace_entities(text, surrogates.Surrogates("key"))
    assert kinds == [kind] and new != text and len(new) == len(text)
    assert surrogates.find_entities(new) and surrogates.find_entities(new)[0][2] == kind


@pytest.mark.parametrize("text", ["at 12:30:45", "std::sort a::b", "password: unknown", "Token: see below", "x : : y"])
def test_other_text_is_left_alone(text):
    assert surrogates.replace_entities(text, surrogates.Surrogates("key")) == (text, [])


def test_names_stay_distinct_whatever_the_title():
    keyed = surrogates.Surrogates("key")
    words = [n for lists in surrogates.GIVEN_NAMES.values() for names in lists for n in names]
    words += ["".join(w) for w in itertools.product("KLMN", "aeiou", "bcdfg", "aeiou")]
    assert len({keyed.person(w) for w in words}) == len(set(words))
    assert keyed.person("Anna") in surrogates.GIVEN_NAMES["female"][0]


def test_small_numbers_are_no_card():
    row = " ".join(str(10 + i * 37 % 90) for i in range(400))
    assert surrogates.find_cards(row) == []


def test_surrogates_keep_other_columns(docs, spark):
    changed = surrogates.with_surrogates(docs, "key")
    assert changed.columns == docs.columns and changed.count() == docs.count()
    assert changed.filter("doc_id = 11 and text is null").count() == 1


def test_main_text(spark):
    # An invented page without marked article and with missing end tags.
    page = """<html><body><header><h1>Site</h1></header><div class="cookie-notice">We use cookies.</div>
      <div id=sidebar><p>Other news, with many words, in long lines.</p></div>
      <div class="post"><h2>Title &amp; more</h2><p>First part,\n long enough.<p>Second.<script>"</p>"</script></div>
      <form>Search</form><div id="comments"><p>Nice post, thanks.</p></div><footer>x</footer>"""
    rows = [(1, page), (2, None), (3, ""), (4, "<p>"), (5, "plain &lt;text&gt;")]
    found = extraction.extract_pages(spark.createDataFrame(rows, "page_id long, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        1: "Title & more\nFirst part, long enough.\nSecond.", 2: "", 3: "", 4: "", 5: "plain <text>"}


PARAGRAPHS = ["The first part, which is long enough, tells what happened, where, and when it did.", "Short.",
              "The second part, just as long, tells why it happened, and who was there to see it."]
ARTICLE = "<h1>Title</h1>" + "".join(f"<p>{p}</p>" for p in PARAGRAPHS)


def test_main_text_leaves_out_unnamed_clutter():
    # Invented article with a link list, linked teasers and an advert in plain elements.
    links = "".join(f'<li><a href="/{i}">Another story {i}</a></li>' for i in range(5))
    page = (f"<main><article>{ARTICLE}<ul>{links}</ul><div>Buy now!</div><div><a href='/x'>More of this</a></div>"
            "<h2><a href='#t'>Table</a></h2><table><tr><td>2<td>eggs</table><ul><li>salt</ul><p><a name=end>End.</p>"
            "</article></main>")
    want = ["Title", *PARAGRAPHS, "Table", "2", "eggs", "salt", "End."]
    assert extraction.main_text(page).split("\n") == want


@pytest.mark.parametrize("label", ["has-sidebar", "with-sidebar", "no-comments", "post social", "comments"])
@pytest.mark.parametrize("element", ["article", "div"])
def test_main_text_in_a_wrapper_named_like_a_side_part(label, element):
    # Invented page whose wrapper mentions a part beside the article.
    comments = "<p>I was there, and I saw it, too.</p>" * (3 if label == "comments" else 40)
    page = (f"<body><nav>Home</nav><div class='{label}'><{element}>{ARTICLE}</{element}>"
            "<div class=sidebar><p>Other news, in short.</p></div>"
            f"<div id=comments>{comments}</div></div><footer>x</footer>")
    if label == "comments":
        page = page.replace(f"<div id=comments>{comments}</div>", "")
    assert extraction.main_text(page).split("\n") == ["Title", *PARAGRAPHS]


@pytest.mark.parametrize("broken", ["<a ", "<div>x", '<a href="', "<a href=x>t", "<!-- ", "<p>x"])
def test_broken_pages_take_time_in_proportion(broken):
    article = "A real sentence, with words. " * 20
    start = time.process_time()
    text = extraction.main_text(f"<article><p>{article}</p></article>" + broken * (1_000_000 // len(broken)))
    assert text.startswith(article.strip()) and time.process_time() - start < 60


def test_comments_without_end():
    assert extraction.main_text("<p>One, two.</p><!-- a <b>x</b> three") == "One, two."
    assert extraction.main_text("<p>One, two.</p> four <!-- three") == "One, two.\nfour"


def test_language_blocks_hold_few_letters():
    texts = ["a" * n for n in (10, 400_000, 200_000, 900_000, 5)] + [None] * 300
    blocks = [texts[b] for b in langid.text_blocks(texts)]
    assert [t for b in blocks for t in b] == texts and [len(b) for b in blocks] == [2, 1, 1, 128, 128, 45]


def test_top_k(spark):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(300, 12)), 1)
    vectors[50:60] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [None] * 12), (1020, [float("nan")] * 12), (1040, [float("inf")] * 12), (1060, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    whole = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(int)
    want = []
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        want += [(q, r + 1, i, scores[i]) for r, i in enumerate(best)]
    assert sorted(map(tuple, topk.top_k(table, F.col("vec_id") % 20 == 0, k=7).collect())) == want
    assert topk.top_k(table.limit(0), F.lit(True)).count() == 0


def test_languages(spark):
    words = {"aa": "bala nama tara sala", "ee": "bele neme tere sele"}  # two invented languages
    rng = np.random.default_rng(1)
    rows = [(lang, " ".join(rng.choice(w.split(), 12))) for lang, w in words.items() for _ in range(30)]
    table = spark.createDataFrame([*rows, (None, "zzz"), ("aa", None)], "lang string, text string")
    prototypes = langid.learn_prototypes(table)
    assert list(prototypes) == ["aa", "ee"]
    tests = spark.createDataFrame([("aa", "sala bala"), ("ee", "TERE!"), ("und", None), ("und", "12 !")],
                                  "lang string, text string")
    for r in tests.select("lang", langid.identify(prototypes, F.col("text")).alias("f")).collect():
        assert r.f.lang_pred == r.lang and 0 <= r.f.score <= 1


def test_url_rules(spark):
    canonical = '<link rel="canonical" href="{}">'
    rows = [(1, "http://A.org/es/1", None), (2, "http://x.Example.org/es/1?q", None), (3, "https://a.net/p", None),
            (4, "http://www.a.net/p/#t", canonical.format("http://b.com/de/x")), (5, "http://b.com/de/x", None),
            (6, "http://c.net/", canonical.format("http://b.com/de/y")), (7, "http://b.com/de/y", None),
            (8, "http://b.com/fr/y", canonical.format("http://c.net")), (9, None, None), (10, "no url", None),
            (11, "http://example.org/en/17", None), (12, "http://myorg/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.rule, r.verdict) for r in urlrules.judge_urls(pages, urlrules.alias_links(pages)).collect()}
    assert found == {
        1: ("org/", "allow"), 2: ("example.org/es/", "block"), 3: (None, "block"), 4: (None, "block"),
        5: ("com/de/", "block"), 6: (None, "allow"), 7: ("com/de/", "block"), 8: ("com/fr/", "allow"),
        9: (None, "allow"), 10: (None, "allow"), 11: ("example.org/en/1", "block"), 12: (None, "allow")}


def test_url_rules_reach_pages_by_links_alone(spark):
    canonical, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    rows = [(1, "https://a.net/p", canonical.format("http://b.com/de/x")),
            (2, "https://c.net/p", refresh.format("http://b.com/en/../de/x")),
            (3, "https://d.net/p/1?q=/", canonical.format("2")), (4, "https://d.net/p/2", canonical.format("//b.com/de/y")),
            (5, "https://d.net/q/r/", canonical.format("../../p/./1?q=/")), (6, "https://d.net", canonical.format("p/1?q=/#t")),
            (7, "https://e.net/p", canonical.format("http://b.com/en/x")), (8, "https://f.net/p", canonical.format("?b=1")),
            (9, "https://g.net/p", canonical.format("mailto:x@b.com/de/")), (10, "https://b.com/p", canonical.format("de/z"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = urlrules.judge_urls(pages, urlrules.alias_links(pages)).filter("verdict = 'block'").collect()
    assert sorted(r.page_id for r in found) == [1, 2, 3, 4, 5, 6, 10]


def test_url_rules_spare_pages_that_no_link_connects(spark):
    canonical = '<link rel="canonical" href="{}">'
    rows = [(1, "https://a.net/view?id=1", canonical.format("http://b.com/de/x")), (2, "https://a.net/view?id=2", None),
            (3, "https://a.net/view", None), (4, "https://c.net/p", f"<!-- {canonical.format('http://b.com/de/x')} -->"),
            (5, "https://d.net/p", f"<!-- {canonical.format('http://b.com/de/x')}"),
            (6, "https://e.net/p", "<!-- a --> " + canonical.format("https://a.net/view?id=1") + "<!-- b -->")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = urlrules.judge_urls(pages, urlrules.alias_links(pages)).filter("verdict = 'block'").collect()
    assert sorted(r.page_id for r in found) == [1, 6]


def test_url_verdicts_on_a_random_link_graph(spark):
    """Against a plain search from every page over links in both directions."""
    rng, verdicts = np.random.default_rng(3), {0: "block", 1: "allow"}
    urls = [f"http://{('b.com/de/', 'b.com/fr/')[i % 40]}{i}" if i % 40 < 2 else f"http://s{i % 7}.net/{i}" for i in range(400)]
    links = [(int(a), int(b)) for a, b in rng.integers(0, 400, (230, 2))]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)] + [
        (i, urls[a], f'<link rel="canonical" href="{urls[b]}">') for i, (a, b) in enumerate(links, 400)],
        "page_id long, url string, html string")
    near = collections.defaultdict(set)
    for a, b in links:
        near[a].add(b), near[b].add(a)

    def verdict(page):
        if page % 40 in verdicts:
            return verdicts[page % 40]
        seen, left = {page}, [page]
        while left:
            fresh = near[left.pop()] - seen
            seen |= fresh
            left += fresh
        return min((verdicts[p % 40] for p in seen if p % 40 in verdicts), default="allow")

    found = {r.page_id: r.verdict for r in urlrules.judge_urls(pages, urlrules.alias_links(pages)).collect()}
    assert found == {i: verdict(i if i < 400 else links[i - 400][0]) for i in range(len(found))}
    assert set(found.values()) == {"block", "allow"}


def test_corpus_keeps_every_good_document(spark, tmp_path):
    """Texts in a language without stop words, and with a very long run of blanks."""
    words = np.random.default_rng(9).integers(0, 9999, 400)
    russian, english = " ".join(f"слово{w}" for w in words), prose(91, 400)
    rows = [(0, russian, "ru"), (1, english + " " * 1_000_001 + "end", "en"), (2, prose(92, 300), None)]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t)) for i, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {0, 1, 2}


def test_fixity_audit(spark):
    rows = [("f", i * 70_000, f"record {i}") for i in range(200)] + [("g", 0, "x"), ("g", None, "y"), (None, 5, None)]
    schema = "file string, offset long, payload string"
    whole = spark.createDataFrame(rows, schema)
    assert fixity.audit_replicas(whole, whole).count() == 0
    bad = [r for r in rows if r[1] != 7 * 70_000]  # a lost, a changed and an emptied record
    bad[3], bad[-1] = ("f", 3 * 70_000, "damaged"), (None, 5, "")
    found = fixity.audit_replicas(whole, spark.createDataFrame(bad, schema)).collect()
    assert {(r.file, r.offset, r.problem) for r in found} == {
        ("f", 7 * 70_000, "missing right"), ("f", 3 * 70_000, "changed"), ("", 5, "changed")}
