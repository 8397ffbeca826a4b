"""Web archives, main text and document quality."""

import base64
import hashlib
import io
import random
import time
import zipfile

import pytest

from flightmart.llm import dom, main_text, quality, web_archive, zip_members
from flightmart.llm.sample_pages import Maker

# Pages made up for the test.
PAGES = [
    (3, "http://a.example/x y", "<p>same</p>"), (1, None, "<p>same</p>"), (2, "http://b.example/", "<p>é\r\n\r\n</p>"),
    (4, "u", None), (5, "u", ""), (None, "u", "<p>same</p>"), (6, "u", "z" * 300_000),
]
SCHEMA = "page_id bigint, url string, html string, text string, first bigint, path string, sha string"


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, "t", 1, "p", "s") for p in PAGES], SCHEMA)


def test_records_come_back_from_the_packages(pages):
    packages = web_archive.write_packages(pages, package_bytes=200)
    found = {r.page_id: r for r in web_archive.read_packages(packages).collect()}
    assert len(found) == len(PAGES)
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), found[page_id]
        first = min(i for i, _, h in PAGES if (h or "") == (html or "") and i is not None)
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if page_id == first:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", first, None)


def test_no_pages_make_no_records(pages):
    assert web_archive.read_packages(web_archive.write_packages(pages.limit(0))).count() == 0


@pytest.mark.parametrize("large", [False, True])
def test_members_are_found_in_either_kind_of_archive(monkeypatch, large):
    if large:  # makes the standard library write 64-bit entries and directories for small files
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as archive:
        for i in range(5):
            archive.writestr(f"é{i}", f"data {i} " * 20)
        archive.writestr("packed", "x" * 500, zipfile.ZIP_DEFLATED)
        archive.comment = b"PK\5\6 in a comment that is long enough to look like an end"
    found = zip_members.members(file, len(file.getvalue()))
    for i in range(5):
        file.seek(found[f"é{i}"].start(file))
        assert file.read(found[f"é{i}"].size).decode() == f"data {i} " * 20
    with pytest.raises(zip_members.BadArchive):
        found["packed"].start(file)
    with pytest.raises(zip_members.BadArchive):
        zip_members.members(io.BytesIO(b"no archive"), 10)


def test_main_text_of_pages_the_model_has_not_seen(spark, pages):
    extractor, maker, common, truth, found = main_text.Extractor.train(), Maker(77), 0, 0, 0
    for _ in range(150):
        html = maker.page()
        page = dom.read(html)
        marks, blocks = main_text.article_marks(page), {}
        for block, node, _, piece in page.pieces:
            if marks[node]:
                blocks[block] = blocks.get(block, "") + piece
        expected = {" ".join(b.split()) for b in blocks.values()} - {""}
        lines = set(extractor.texts([html])[0].split("\n")) - {""}
        common, truth, found = common + len(expected & lines), truth + len(expected), found + len(lines)
    assert common / truth > 0.95 and common / found > 0.93
    html = (
        "<html><body><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>A &amp; B</h1><p>One\n  two <b>three</b>."
        "<p>Four<script>var x='<p>no</p>'</script> five &lt;tag&gt;</p></article><div class=comments><p>First!</p></div>"
        "<footer>&copy; me</footer>")
    assert extractor.texts([html, ""]) == ["A & B\nOne two three.\nFour five <tag>", ""]
    rows = main_text.extract_main_text(pages, extractor).collect()
    assert len(rows) == len(PAGES) and all(r.n_chars == len(r.text) for r in rows)
    assert main_text.extract_main_text(pages.limit(0), extractor).count() == 0


def test_broken_pages_are_read_in_one_pass():
    # Made up: tags, quotes and comments without an end, stray closing tags, very deep nesting.
    for html in ("<a " * 300_000, "<a '" * 200_001 + ">", "<!-- " * 200_000, "<div>" * 20_000 + "</b>" * 20_000,
                 "<div>" * 20_000 + "<dt></dt>" * 20_000):
        start = time.process_time()
        dom.read(html)
        assert time.process_time() - start < 10


def test_the_text_view_tells_words_apart(spark):
    make = random.Random(8)
    # Both kinds have words of the same lengths and letters; only the words differ.
    kinds = ["stone tales cabin river".split(), "notes least nicab rrive".split()]
    rows = [(i, " ".join(make.choices(kinds[i % 2], k=30)), "s", "en", 180) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, n_chars bigint")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id bigint, quality int")
    unseen = [r for r in quality.score_quality(texts, labels).collect() if r.doc_id >= 100]
    assert all((r.content_score > 0.5) == (r.doc_id % 2 == 1) and abs(r.page_score - 0.5) < 0.2 for r in unseen)
    few = spark.createDataFrame([(0, 0), (1, 1), (2, 0), (3, 1)], "doc_id bigint, quality int")
    right = sum((r.score > 0.5) == (r.doc_id % 2 == 1) for r in quality.score_quality(texts, few).collect())
    assert right > 390


def test_quality_on_held_out_documents(spark, docs, no_docs):
    make = random.Random(3)
    good = lambda: " ".join(make.choice(["river", "stone", "walks", "over", "the", "a", "hill,", "slowly."]) for _ in range(make.randint(5, 200)))
    bad = lambda: make.choice([good().upper().replace(" ", "!! "), good().replace(" ", "### "), make.choice(good().split()) + " spam" * 60])
    rows = [(i, (bad if i % 5 == 0 else good)(), f"s{i % 3}", "en", 100) for i in range(1200)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, n_chars bigint")
    labels = spark.createDataFrame(
        [(i, int(i % 5 != 0), "x") for i in range(600)] + [(None, 1, "x"), (3, None, "x")], "doc_id bigint, quality int, text string")
    unseen = [r for r in quality.score_quality(texts, labels).collect() if r.doc_id >= 600]
    assert sum(r.kept == (r.doc_id % 5 != 0) for r in unseen) / len(unseen) > 0.99
    assert quality.keep_good(docs, labels).columns == docs.columns
    unknown = quality.score_quality(docs, labels.limit(0)).collect()
    assert len(unknown) == docs.count() and all(r.kept and r.score is None for r in unknown)
    assert quality.score_quality(no_docs, labels).count() == 0


def test_good_documents_are_kept_without_shuffling_texts(spark):
    make = random.Random(5)
    # Made up: every third text is junk, one of them under the id of a good one.
    text = lambda i: " ".join(make.choices(["buy", "now", "free"] if i % 3 == 0 else ["river", "stone", "walks"], k=40))
    rows = [(1 if i == 300 else i, text(i), None if i % 7 == 0 else "s", "en", 200) for i in range(600)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, n_chars bigint")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(2, 200)], "doc_id bigint, quality int")
    size = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(size, "-1")
    try:
        kept = quality.keep_good(texts, labels)
        assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, kept.collect())) == sorted(str(r) for i, r in enumerate(texts.collect()) if i % 3)
    finally:
        spark.conf.unset(size)
