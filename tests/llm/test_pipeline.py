"""The stages from raw documents to token ids."""

import hashlib
import random

import corpus_pipeline
from flightmart.llm.simhash import fingerprint

LABELS = "doc_id bigint, quality int"


def landed(spark, folder, docs, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_drop_junk_and_copies_and_keep_the_rest(spark, tmp_path):
    make = random.Random(4)
    words = ["".join(make.choices("aeioulnrst", k=make.randint(2, 9))) for _ in range(3000)]
    text = lambda n=400: " ".join(make.choices(words, k=n))
    good = [text() for _ in range(120)]
    junk = ["BUY!! " + " ".join(make.choices(["NOW!!", "FREE###", "CLICK!!"], k=80)) for _ in range(40)]
    # Copies of the first twenty apart from white space, and of the next with one word changed.
    exact = [t.replace(" ", "  ") for t in good[:20]]
    near = [t.rsplit(" ", 1)[0] + " end" for t in good[20:60]]
    texts = good + junk + exact + near
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    folder = landed(
        spark, str(tmp_path), spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        spark.createDataFrame([(i, int(i < 120)) for i in range(0, 160, 2)], LABELS))
    result = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in result.collect()}
    assert kept <= {*range(20, 120), *range(160, 220)}
    assert {*range(160, 180)} <= kept  # the longer text stays
    close = [i for i in range(20, 60) if (fingerprint(texts[i]) ^ fingerprint(texts[i + 160])).bit_count() <= 3]
    assert len(close) > 30 and all({i, i + 160} & kept == {i} for i in close)
    digests = {hashlib.sha256(t.encode()).hexdigest() for t in texts}
    assert {r.decoded_sha256 for r in result.collect()} <= digests


def test_odd_and_empty_tables_pass_all_stages(spark, docs, no_docs, tmp_path):
    labels = spark.createDataFrame([(1, 1), (7, 0)], LABELS)
    assert corpus_pipeline.run(spark, landed(spark, f"{tmp_path}/odd", docs, labels)).count() > 0
    assert corpus_pipeline.run(spark, landed(spark, f"{tmp_path}/none", no_docs, labels.limit(0))).count() == 0
