"""Tokenizers, fingerprints, secrets and source mixing against their libraries or plain versions."""

import hashlib
import os
import random
import string
import weakref
from collections import Counter, defaultdict

import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightmart.llm import byte_bpe, fingerprints, secrets, source_mix, token_counts
from tests.llm.conftest import SCHEMA, TEXTS

VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")


def test_token_counts_match_the_library(docs, no_docs):
    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    library, transducer = Tokenizer.from_file(path), token_counts.Transducer.read(path)
    expected = Counter(
        (i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in TEXTS)
    for chunk_chars in (5, 65_536):
        assert Counter(map(tuple, token_counts.count_tokens(docs, transducer, chunk_chars).collect())) == expected
    assert token_counts.count_tokens(no_docs, transducer).count() == 0


def test_every_character_and_very_long_words_count_as_in_the_library():
    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    library, transducer = Tokenizer.from_file(path), token_counts.Transducer.read(path)
    texts = [f"a{chr(c)}b" for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    found = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [t for t, n in zip(texts, found, strict=True) if transducer.count(t) != n] == []
    word = "".join(random.Random(2).choices("etaoinshr", k=5000))
    assert transducer.count(word) == len(library.encode(word, add_special_tokens=False).ids)
    states = transducer.states
    transducer.count("".join(random.Random(4).choices(string.ascii_lowercase, k=200_000)))
    assert transducer.states <= states + token_counts.KEPT_BYTES


def test_byte_bpe_matches_the_library_and_decodes_to_the_text(docs, no_docs):
    ranks = byte_bpe.read_ranks(os.path.join(VOCABULARIES, "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    expected = Counter((i, tuple(library.encode_ordinary(t or "")), t or "") for i, t, _ in TEXTS)
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.bytes).decode()) for r in rows) == expected
    assert byte_bpe.encode(no_docs, ranks).count() == 0


def test_the_next_document_follows_by_descending_id(docs, no_docs):
    order = sorted((x for x in TEXTS if x[0] != 10 and x[0] is not None), key=lambda x: -x[0])
    known = docs.where("doc_id is not null and doc_id != 10")
    found = {r.doc_id: r for r in fingerprints.edited_pairs(known).collect()}
    for (doc_id, text, _), (_, following, _) in zip(order, order[1:] + order[:1], strict=True):
        text, following = text or "", following or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[doc_id].n_chars == len(text)
    assert found[1].fingerprint == found[3].fingerprint and found[4].fingerprint == found[5].fingerprint
    assert fingerprints.edited_pairs(docs).count() == len(TEXTS)
    assert fingerprints.edited_pairs(no_docs).count() == 0


def test_sketches_hold_all_hashes_below_the_threshold(spark):
    draw = random.Random(6)
    texts = [" ".join(draw.choices(string.ascii_lowercase, k=n)) for n in (0, 1, 3, 5, 6, 12, 40, 300)] * 2
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    text = F.col("text")
    found = {r.i: r for r in rows.select("i", fingerprints.shingle_hashes(text).alias("all"), fingerprints.sketch(text).alias("own")).collect()}
    top = -(2**63) + 2**62
    plain = {i: {h for h in r["all"] if h <= max(top, min(r["all"]))} for i, r in found.items()}
    assert all(r.own == sorted(plain[i]) for i, r in found.items())
    pairs = rows.select("i", fingerprints.sketch(text).alias("a")).crossJoin(
        rows.select(F.col("i").alias("j"), fingerprints.sketch(text).alias("b")))
    a, b = F.col("a"), F.col("b")
    for r in pairs.select("i", "j", fingerprints.likeness(a, b).alias("near"), fingerprints.containment(a, b).alias("inside"),
                          fingerprints.merged(a, b).alias("both")).collect():
        a_, b_ = plain[r.i], plain[r.j]
        assert r.near == (len(a_ & b_) / len(a_ | b_) if a_ | b_ else 1)
        assert r.inside == (1 if a_ == b_ else len(a_ & b_) / len(a_) if a_ else 0)
        every = {*found[r.i]["all"], *found[r.j]["all"]}
        assert r.both == sorted(h for h in every if h <= max(top, min(every)))


def test_likeness_estimates_the_share_of_common_shingles(spark):
    words = [f"w{i}" for i in range(12_000)]
    a, b, part = " ".join(words[:8000]), " ".join(words[4000:]), " ".join(words[:800])
    row = spark.createDataFrame([(a, b, part)], "a string, b string, part string").select(
        *[fingerprints.sketch(F.col(c)).alias(c) for c in ("a", "b", "part")])
    near, inside, joined = row.select(
        fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.containment(F.col("part"), F.col("a")),
        fingerprints.likeness(fingerprints.merged(F.col("a"), F.col("part")), F.col("a"))).first()
    assert abs(near - 1 / 3) < 0.06 and inside > 0.95 and joined == 1


def test_secrets_of_the_rules_and_of_the_models(spark, docs, no_docs):
    # Credentials made up for the test.
    text = 'é PassWord: "hunter22" then secret=token:abcdefgh, AKIA' + "A1B2" * 4 + " " + "0af3" * 7 + " and zQ8xK2vW9pL4mN7tR3yB here"
    made = random.Random(1)
    samples = spark.createDataFrame(
        [(w, False) for w in "international considerations straightforward here and there otherwise".split()]
        + [("".join(made.choices(string.ascii_letters + string.digits, k=30)), True) for _ in range(300)],
        "value string, secret boolean")
    rows = spark.createDataFrame([(1, text), (2, "Donaudampfschifffahrtsgesellschaft"), (3, None)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in secrets.find_secrets(rows, secrets.train(samples)).collect()}
    spans = [(kind, text[int(a) : int(b)]) for kind, a, b in (s.split(":") for s in found[1].spans.split(","))]
    assert spans == [("assign", 'PassWord: "hunter22'), ("access", "AKIA" + "A1B2" * 4), ("hex", "0af3" * 7),
                     ("random", "zQ8xK2vW9pL4mN7tR3yB")]
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex) == (1, 1, 1)
    assert found[2].spans == found[3].spans == "" and found[3].base_sha256 == hashlib.sha256(b"").hexdigest()
    nothing = secrets.train(secrets.labelled_samples(no_docs))
    assert secrets.find_secrets(docs, nothing).count() == len(TEXTS)


def test_places_of_very_many_secrets_in_one_text(spark):
    # Made-up keys, in numbers around the length of the runs that places are summed up in.
    key = "AKIA" + "Z9" * 8
    for n in (1, secrets.RUN - 1, secrets.RUN, 3000):
        rows = spark.createDataFrame([(1, f"é {key}\n" * n)], "doc_id bigint, text string")
        found = secrets.find_secrets(rows, [-1.0] * secrets.CHARS**2).first()
        assert found.n_access == n
        assert found.spans == ",".join(f"access:{23 * i + 2}:{23 * i + 22}" for i in range(n))


def test_very_long_tokens_and_many_tokens_beside_keys(spark):
    # Made-up keys and random strings; a comma keeps the rules and the tokens apart, a dash joins them.
    key, token = "AKIA" + "Z9" * 8, "qX7" * 8
    texts = [f"{key},{token} " * 4000, f"{token}-{key} " * 600, "aB3" * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.spans.split(",") for r in secrets.find_secrets(rows, [1.0] * secrets.CHARS**2).collect()}
    assert [len(found[0]), len(found[1]), found[2]] == [8000, 600, ["random:0:300000"]]
    assert {s.split(":")[0] for s in found[1]} == {"access"}


def test_mix_meets_its_targets(spark, no_docs):
    rows = [(i, "w " * (1 + i * 37 % 90), ["a", "b", None, "c"][min(3, i % 7)], "en", 1, *[None] * 9) for i in range(900)]
    found = source_mix.mix_copies(spark.createDataFrame(rows, SCHEMA), block_rows=40).collect()
    source = {r[0]: r[2] for r in rows}
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        size[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken <= 2 * r["size"] and r.taken == r["size"] * r.copies
    # Shared out step by step: what exceeds twice a source goes to the others by weight.
    weight, left, expected = {"a": 3, "b": 1, "c": 2, None: 3}, 1.5 * sum(size.values()), {}
    while open_ := [s for s in weight if s not in expected]:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = [s for s in open_ if share[s] > 2 * size[s]]
        if not full:
            expected |= share
        for s in full:
            expected[s] = 2 * size[s]
            left -= 2 * size[s]
    for s in weight:
        assert abs(target[s] - expected[s]) < 1e-6 * expected[s]
        assert abs(taken[s] - target[s]) <= 180
    assert source_mix.mix_copies(no_docs).count() == 0


def test_mixed_rows_repeat_as_planned(docs):
    known = docs.where("doc_id is null or doc_id != 10")
    copies = Counter()
    for r in source_mix.mix_copies(known).collect():
        copies[r.doc_id] += r.copies
    mixed = source_mix.mixed(known)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +copies


def test_a_worker_remembers_a_bounded_number_of_pieces():
    codec = byte_bpe.Codec({bytes([b]): b for b in range(256)})
    numbers = " ".join(map(str, range(250_000)))
    assert codec.decode(codec.encode(numbers)) == numbers.encode()
    assert len(codec.memo) <= 200_000


def test_a_batch_of_texts_is_let_go_before_the_next_is_read():
    gone = []

    def batches():
        for i in range(3):
            batch = pa.RecordBatch.from_pydict({"doc_id": [i] * 4})
            kept = weakref.ref(batch)
            yield batch
            del batch
            gone.append(kept() is None)

    parts = [part.num_rows for part in byte_bpe._by_parts(batches(), lambda part: part, rows=3)]
    assert parts == [3, 1] * 3 and gone == [True] * 3


def test_very_long_pieces_merge_like_short_ones():
    ranks = {bytes([b]): b for b in range(256)} | {b"aa": 256, b"aaaa": 257, b"ab": 258}
    assert byte_bpe.merge(b"a" * 40_001 + b"b", ranks) == [257] * 10_000 + [258]
