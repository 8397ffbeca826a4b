"""Token counts by a compiled tokenizer.

The merges of a word-level BPE vocabulary are compiled into a deterministic
transducer that reads a word byte by byte. Each transition says which token
ends there and by how much the number of tokens changes, so a word's count is a
sum along its path. Later tokens depend on no more than the tokens that end at
the last few places, as far back as the longest token reaches. Transitions are
worked out when first taken, and kept for the first KEPT_BYTES of words; the
few words that are longer are counted without keeping any, in bounded memory.

Long texts are cut into chunks. What a chunk does to the count is a map from
the word that is open where it starts to the word that is open where it ends,
written as (open start, count between, open end). These maps compose in any
grouping, so chunks are counted apart and put together afterwards.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.tables import text_of
from flightmart.llm.words import Memo

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Capital letters that are newer than Python's tables, and the sigma that Python lowers by its place in a word.
LOWER = {"\u03A3": "\u03C3", "\uA7CB": "\u0264", "\uA7DC": "\u019B"}
CHUNK_CHARS = 65_536
START = -1
KEPT_BYTES = 48


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: visible Latin-1 as itself, others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Transducer:
    """Counts the tokens of words. ``merges`` pairs of pieces, in rank order, ``end`` marks a word's last piece."""

    MOST_STATES = 250_000

    def __init__(self, merges: list[tuple[str, str]], end: str, special: list[str]):
        self.merges, self.end, self.special = merges, end, special
        letters = byte_letters()
        symbols = [*letters, *[c + end for c in letters]]
        number = {piece: i for i, piece in enumerate([*symbols, *[a + b for a, b in merges]])}
        self.joined = {(number[a], number[b]): number[a + b] for a, b in merges}
        self.parts = {number[s]: (number[s],) for s in symbols}
        for (a, b), ab in self.joined.items():  # parts of a pair come before it
            self.parts[ab] = self.parts[a] + self.parts[b]
        spelled = lambda piece: bytes(letters[c] for c in piece)
        self.inner = {spelled(p): i for p, i in number.items() if not p.endswith(end)}
        self.last = {spelled(p.removesuffix(end)): i for p, i in number.items() if p.endswith(end)}
        self.longest = max(map(len, [*self.inner, *self.last]))
        # The size of the longest token with the same last three bytes says where to start looking.
        self.reach: dict[bytes, int] = {}
        for token in [*self.inner, *self.last]:
            self.reach[token[-3:]] = max(len(token), self.reach.get(token[-3:], 0))
        self.fits = Memo(self._fits, limit=300_000, longest=2)
        self.pieces = Memo(self._count, limit=200_000, longest=KEPT_BYTES)
        self.words = Memo(lambda word: sum(map(self.pieces.__getitem__, self.split(word))))
        self.split = regex.compile(PIECES).findall
        self.specials = regex.compile("|".join(map(regex.escape, special))) if special else None
        self._restart()

    def __reduce__(self):
        return Transducer, (self.merges, self.end, self.special)

    @classmethod
    def read(cls, path: str) -> Transducer:
        """From a tokenizer file in JSON whose model is BPE with word ends."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        return cls(pairs, spec["model"]["end_of_word_suffix"], [t["content"] for t in spec["added_tokens"]])

    def _restart(self) -> None:
        self.states, self.moves = 1, {}

    def _encoded(self, parts: tuple[int, ...]) -> list[int]:
        """Tokens by merging the pair of the lowest rank again and again."""
        parts = list(parts)
        while len(parts) > 1:
            new, at = min((self.joined.get(pair, 1 << 60), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if new == 1 << 60:
                break
            parts[at : at + 2] = [new]
        return parts

    def _fits(self, pair: tuple[int, int]) -> bool:
        """Two tokens can stand side by side if encoding them together gives them back."""
        a, b = pair
        if a == START:
            return self._encoded(self.parts[b]) == [b]
        return self._encoded(self.parts[a] + self.parts[b]) == [a, b]

    def _ending(self, known: dict[bytes, int], data: bytes, end: int, tokens: list[int]) -> tuple[int, int]:
        """Size and number of the token that ends at ``end``; ``tokens`` are those that end at the places before."""
        for size in range(min(len(tokens), self.reach.get(data[max(0, end - 3) : end], 2)), 0, -1):
            token = known.get(data[end - size : end])
            if token is not None and self.fits[tokens[-size], token]:
                return size, token
        raise ValueError(f"no token ends with {data[max(0, end - self.longest):end]!r}")

    def _count(self, word: str) -> int:
        if self.states > self.MOST_STATES:
            self._restart()
        data, moves, state = word.encode(), self.moves, 0
        tokens, counts = [START], [0]
        for i in range(len(data) - 1):
            move = moves.get(state << 8 | data[i]) if i < KEPT_BYTES else None
            if move is None:
                size, token = self._ending(self.inner, data, i + 1, tokens)
                move = self.states, token, counts[-size] + 1 - counts[-1]
                if i < KEPT_BYTES:
                    moves[state << 8 | data[i]] = move
                    self.states += 1
                elif len(tokens) > 64 * self.longest:
                    del tokens[: -self.longest], counts[: -self.longest]
            state, token, change = move
            tokens.append(token)
            counts.append(counts[-1] + change)
        size, _ = self._ending(self.last, data, len(data), tokens)
        return counts[-size] + 1

    def _plain(self, text: str) -> int:
        text = unicodedata.normalize("NFC", text)
        for capital, small in LOWER.items():
            text = text.replace(capital, small)
        # No token holds white space, so what stands between it is counted once for all its places.
        return sum(map(self.words.__getitem__, text.lower().replace("\n", " ").split(" ")))

    def count(self, text: str) -> int:
        """Tokens of a text; a special string in it is one token."""
        if self.specials and "<" in text:
            pieces = self.specials.split(text)
            return sum(map(self._plain, pieces)) + len(pieces) - 1
        return self._plain(text)

    def chunk(self, text: str) -> tuple[str, int, str, bool]:
        """The map of a chunk: open start, tokens between, open end; last is whether white space closes the start."""
        spaces = [at for c in " \n\t" if (at := text.find(c)) >= 0]
        if not spaces:
            return text, 0, "", False
        first, last = min(spaces), max(text.rfind(c) for c in " \n\t")
        return text[:first], self.count(text[first:last]), text[last:], True


def count_tokens(docs: DataFrame, transducer: Transducer, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Tokens of the whole texts: doc_id, n_bytes, n_tokens, a row per row of ``docs`` (doc_id, text; others are ignored).

    Null and empty texts have 0 tokens. Rows that repeat a doc_id are counted apart.
    """
    shared = docs.sparkSession.sparkContext.broadcast(transducer)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, alone in zip(batch["chunk"], batch["alone"], strict=True):
                text = text.as_py()
                found.append(("", shared.value.count(text), "", True) if alone.as_py() else shared.value.chunk(text))
            columns = [pa.array(c, t) for c, t in zip(
                zip(*found) if found else [[]] * 4, [pa.string(), pa.int64(), pa.string(), pa.bool_()], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], batch["n_bytes"], batch["pos"], *columns],
                ["row", "doc_id", "n_bytes", "pos", "head", "between", "tail", "closed"])

    def closed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [n + sum(map(shared.value.count, words)) for n, words in zip(
                batch["between"].to_pylist(), batch["words"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = text_of()
    cut = F.when(F.length(text) <= chunk_chars, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0)))
    chunks = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        cut.alias("cut"),
    ).select("row", "doc_id", "n_bytes", (F.size("cut") == 1).alias("alone"), F.posexplode("cut").alias("pos", "chunk"))
    maps = chunks.mapInArrow(mapped, "row bigint, doc_id bigint, n_bytes bigint, pos int, "
                                     "head string, between bigint, tail string, closed boolean")
    # Words that lie across chunks are put together here and counted below.
    compose = F.expr("""
        aggregate(
            array_sort(collect_list(struct(pos, head, tail, closed))),
            struct(cast(array() as array<string>) as words, '' as open),
            (done, next) -> if(next.closed,
                struct(concat(done.words, array(done.open || next.head)) as words, next.tail as open),
                struct(done.words as words, done.open || next.head as open)),
            done -> filter(concat(done.words, array(done.open)), word -> word != ''))
    """)
    return (
        maps.groupBy("row", "doc_id", "n_bytes")
        .agg(F.sum("between").alias("between"), compose.alias("words")).drop("row")
        .mapInArrow(closed, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    )
