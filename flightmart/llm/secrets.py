"""Secrets in texts: fixed rules, and random strings that the rules don't know.

The rules find password-like assignments, access keys and long hexadecimal
runs. Other long tokens are judged by two character Markov models, one of
random strings and one of ordinary words: a token is a secret if its
characters follow each other as in random strings, by the log-likelihood
ratio of the two. Both models are trained from labelled samples.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.tables import text_of

# Kinds of spans in the order in which they are listed at the same start.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
WORD = r"[A-Za-z0-9+/_-]{6,}"
ASSIGNED_CHARS = 6
RUN = 512
# Printable ASCII characters from the space on; the models know no others.
FIRST_CHAR, CHARS = 32, 96


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running(values: Column, joined=lambda a, b: a + b) -> Column:
    """Running sums of an array, or what else ``joined`` makes of two values; 0 must change nothing.

    Appending to an array copies it, so sums run within runs of RUN values, and
    before that over the runs; a text with very many matches stays affordable.
    """
    sums = lambda array, start: F.aggregate(
        array, F.array(start), lambda done, n: F.concat(done, F.array(joined(F.element_at(done, -1), n))))
    cut = lambda array: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(array) / RUN).cast("int")), lambda i: F.slice(array, i * RUN + 1, F.lit(RUN)))
    total = lambda run: F.aggregate(run, F.lit(0), joined)
    whole = lambda runs: _let(sums(F.transform(runs, total), F.lit(0)), lambda starts: F.flatten(
        F.transform(runs, lambda run, i: F.slice(sums(run, F.get(starts, i)), 2, RUN))))
    return _let(values, lambda array: _let(cut(array), whole))


def _spans(text: Column, pattern: str, kind: str, good=None) -> Column:
    """Matches of ``pattern`` as an array of (start, kind, end), in code points, end exclusive.

    The texts between the matches and the matches themselves alternate, so
    their running lengths are the places of the matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.transform(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match")),
        lambda x: F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0)))
    ends = _running(lengths)
    number = F.lit(KINDS.index(kind) + 1)

    def located(e: Column) -> Column:
        return F.transform(found, lambda m, i: F.struct(
            (F.get(e, i) - F.length(m)).alias("start"), number.alias("kind"), F.get(e, i).alias("end")))

    spans = F.get(F.transform(F.array(ends), located), F.lit(0))
    if good is not None:
        judged = F.arrays_zip(spans.alias("span"), good(text).alias("ok"))
        spans = F.transform(F.filter(judged, lambda s: s["ok"]), lambda s: s["span"])
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")
    return F.when(F.size(found) > 0, spans).otherwise(none)


def _long_enough(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), lambda v: F.length(v) >= ASSIGNED_CHARS)


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Training samples (value, secret) from ``docs``: what the rules find, and the other words of the same texts."""
    text = F.col("text")
    hits = docs.select(text_of().alias("text")).where(
        text.rlike(ASSIGN) | text.rlike(ACCESS) | text.rlike(HEX))
    secret = F.concat(
        F.filter(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), lambda v: F.length(v) >= ASSIGNED_CHARS),
        F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0)), F.regexp_extract_all(text, F.lit(HEX), F.lit(0)))
    rest = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, ASSIGN, " "), ACCESS, " "), HEX, " ")
    labelled = lambda values, label: F.transform(
        values, lambda v: F.struct(v.alias("value"), F.lit(label).alias("secret")))
    return hits.select(F.inline(F.concat(
        labelled(secret, True), labelled(F.regexp_extract_all(rest, F.lit(WORD), F.lit(0)), False))))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios, random over ordinary, of every pair of adjacent characters.

    ``samples`` has columns value and secret. The result is a flat table with
    a row per first character. Every pair counts once more than it was seen,
    so without samples all ratios are 0.
    """
    steps = F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring("value", i, F.lit(2)))
    pairs = (
        samples.where("secret is not null and length(value) > 1")
        .select("secret", F.explode(steps).alias("pair")).where(F.col("pair").rlike(r"^[\x20-\x7F]{2}$"))
        .groupBy("secret", "pair").count().collect()  # at most two rows per pair of characters
    )
    counts = {label: [[1] * CHARS for _ in range(CHARS)] for label in (True, False)}
    for secret, pair, n in pairs:
        a, b = (ord(c) - FIRST_CHAR for c in pair)
        counts[secret][a][b] += n
    return [
        math.log(r * sum(ordinary) / (o * sum(random)))
        for random, ordinary in zip(counts[True], counts[False], strict=True)
        for r, o in zip(random, ordinary, strict=True)
    ]


def _ratio(token: Column, table: Column) -> Column:
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c) - FIRST_CHAR)
    pairs = lambda c: F.zip_with(c, F.slice(c, 2, F.size(c)), lambda a, b: F.get(table, a * CHARS + b))
    # The last character has no successor, so its pair is null.
    return _let(codes, lambda c: F.aggregate(pairs(c), F.lit(0.0), lambda total, r: total + F.coalesce(r, F.lit(0.0))))


def _without_touched(spans: Column) -> Column:
    """Sorted spans without the random ones that overlap a span of the rules.

    Random spans don't overlap each other. So one is free if no earlier span of
    the rules reaches into it and the next span isn't one that starts in it.
    """
    random = F.lit(KINDS.index("random") + 1)
    ends = F.transform(spans, lambda s: F.when(s["kind"] == random, F.lit(0)).otherwise(s["end"]))

    def free(s: Column, i: Column, reach: Column) -> Column:
        after = F.get(spans, i + 1)
        starts_inside = F.coalesce((after["kind"] != random) & (after["start"] < s["end"]), F.lit(False))
        return (s["kind"] != random) | ((F.get(reach, i) <= s["start"]) & ~starts_inside)

    return _let(_running(ends, lambda a, b: F.greatest(a, b)), lambda reach: F.filter(spans, lambda s, i: free(s, i, reach)))


def find_secrets(docs: DataFrame, ratios: list[float], least_ratio: float = 0.0) -> DataFrame:
    """Secrets in the whole texts of ``docs`` (doc_id, text; others are ignored).

    Returns a row per row of ``docs``: doc_id, n_assign, n_access, n_hex,
    base_sha256 and spans. A span is kind:start:end in code points; spans go by
    start, then kind. base_sha256 covers the spans of the three rules only.
    Tokens that the models take for random and that no rule has touched are
    spans of kind random. A null text counts as empty.
    """
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    text = F.col("text")
    rows = docs.select("doc_id", text_of().alias("text")).select(
        "doc_id", "text",
        _spans(text, ASSIGN, "assign", _long_enough).alias("assign"),
        _spans(text, ACCESS, "access").alias("access"),
        _spans(text, HEX, "hex").alias("hex"),
        _spans(text, TOKEN, "random", lambda t: F.transform(
            F.regexp_extract_all(t, F.lit(TOKEN), F.lit(0)), lambda v: _ratio(v, table) > least_ratio)).alias("random"),
    ).withColumn("base", F.array_sort(F.concat("assign", "access", "hex")))
    merged = F.when(F.size("random") == 0, F.col("base")).otherwise(
        _let(F.array_sort(F.concat("base", "random")), _without_touched))
    return rows.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(merged).alias("spans"),
    )


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
