"""Byte-pair encoding and decoding of whole texts.

Texts are split into words, and a task merges each word it has not seen yet
once.  A short word is held as a contiguous array of its parts with the merge
rank of each neighbouring pair beside it: the lowest rank is found by a scan,
its boundary is deleted and the two neighbouring ranks are refreshed.  Words of
one length are rows of a matrix, so each of these steps is done for all of them
at once.  Long words use a heap over the same ranks, so their time does not
grow with the square of their length.

A vocabulary is a ``tokenizers`` JSON file of the kind with a word-end suffix,
white space dropped and no decoder: decoding joins the tokens with blanks.

Defined results: a null text is an empty text; an empty text has no tokens and
decodes to the empty string; repeated rows are encoded each.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm.batches import bounded_batches
from farebox.session import ship_package

NO_MERGE = 1 << 30
SHORT_WORD = 48  # parts; above this a scan per merge costs more than a heap
CACHED_WORDS = 200_000
BATCH_BYTES = 1 << 20  # of text encoded at once; its words take many times that

# Below U+0300, letters, digits and lower case are the same in every Unicode
# version, so texts within it can be split here.  Other texts, and those with
# the control characters that only Python takes for white space, go through
# the vocabulary's own normalizer and splitter.
_UNUSUAL = regex.compile(r"[^\x00-\x1b -\u02ff]")
_LATIN_WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    printable Latin-1 bytes stand for themselves, the others follow U+0100."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder of one vocabulary file, given as its JSON text."""

    def __init__(self, vocabulary: str):
        config = json.loads(vocabulary)
        model = config["model"]
        splits = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if (model["type"] != "BPE" or not model.get("end_of_word_suffix")
                or config.get("decoder") or config.get("post_processor")
                or [s.get("pattern") for s in splits] != [{"Regex": _SPLIT_PATTERN}, None]
                or any(t["normalized"] for t in config["added_tokens"])):
            raise ValueError("unsupported vocabulary: a word-end BPE without decoder is needed")
        self.suffix = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        pairs = [tuple(p) for p in pairs]
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = np.array([self.ids[a + b] for a, b in pairs], np.int64)  # by rank
        keys = np.array([a << 32 | b for a, b in self.ranks], np.int64)
        order = np.argsort(keys)
        self._pairs, self._pair_ranks = keys[order], order
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self._special_ids = {t: [i] for t, i in self.special.items()}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self._special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self._library = Tokenizer.from_str(vocabulary)
        chars = byte_characters()
        self._first = np.array([self.ids[c] for c in chars])
        self._last = np.array([self.ids[c + self.suffix] for c in chars])
        self._byte_of = {c: b for b, c in enumerate(chars)}
        self._words: dict[str, list[int]] = {}
        self._chunks: dict[str, list[int]] = {}

    def _unusual_words(self, text: str) -> Iterator[str]:
        clean = self._library.normalizer.normalize_str(text)
        for piece, _ in self._library.pre_tokenizer.pre_tokenize_str(clean):
            yield bytes(self._byte_of[c] for c in piece).decode("utf-8")

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
        return np.where(self._pairs[at] == key, self._pair_ranks[at], NO_MERGE)

    def merge_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Each word with its token ids."""
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word.encode("utf-8")), []).append(word)
        for length, same in by_length.items():
            if length > SHORT_WORD:
                yield from ((word, self._merge_long(word)) for word in same)
            else:
                yield from zip(same, self._merge_short(same, length))

    def _merge_short(self, words: list[str], length: int) -> Iterator[list[int]]:
        raw = np.frombuffer("".join(words).encode("utf-8"), np.uint8).reshape(-1, length)
        parts = np.hstack([self._first[raw[:, :-1]], self._last[raw[:, -1:]]])
        near = self._rank(parts[:, :-1], parts[:, 1:])
        done: list[list[int]] = [[]] * len(words)
        rows = np.arange(len(words))
        while len(rows):
            at = near.argmin(1) if near.shape[1] else np.zeros(len(rows), np.int64)
            rank = near[np.arange(len(rows)), at] if near.shape[1] else np.full(len(rows), NO_MERGE)
            final = rank == NO_MERGE
            for row, ids in zip(rows[final].tolist(), parts[final].tolist()):
                done[row] = ids
            rows, parts, near, at, rank = (x[~final] for x in (rows, parts, near, at, rank))
            if not len(rows):
                break
            each, width = np.arange(len(rows)), parts.shape[1] - 1
            parts[each, at] = self.merged[rank]
            columns = np.arange(width)
            parts = np.take_along_axis(parts, columns + (columns > at[:, None]), 1)
            near = np.take_along_axis(near, columns[:-1] + (columns[:-1] >= at[:, None]), 1)
            left, right = at > 0, at < width - 1
            near[each[left], at[left] - 1] = self._rank(parts[left, at[left] - 1], parts[left, at[left]])
            near[each[right], at[right]] = self._rank(parts[right, at[right]], parts[right, at[right] + 1])
        return iter(done)

    def _merge_long(self, word: str) -> list[int]:
        raw = np.frombuffer(word.encode("utf-8"), np.uint8)
        parts = [*self._first[raw[:-1]].tolist(), int(self._last[raw[-1]])]
        count = len(parts)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        heap: list[tuple[int, int, int, int]] = []

        def push(left: int, right: int) -> None:
            rank = self.ranks.get((parts[left], parts[right]))
            if rank is not None:
                heapq.heappush(heap, (rank, left, parts[left], parts[right]))

        for left in range(count - 1):
            push(left, left + 1)
        while heap:
            rank, left, a, b = heapq.heappop(heap)
            right = after[left]
            if parts[left] != a or right >= count or parts[right] != b:
                continue  # one of the two has been merged meanwhile
            parts[left], parts[right] = int(self.merged[rank]), -1
            after[left] = after[right]
            if after[left] < count:
                before[after[left]] = left
                push(left, after[left])
            if before[left] >= 0:
                push(before[left], left)
        return [p for p in parts if p >= 0]

    def encode(self, text: str | None) -> list[int]:
        return self.encode_all([text])[0]

    def encode_all(self, texts: Iterable[str | None]) -> list[list[int]]:
        """Token ids of each text; null counts as empty."""
        split = [self._split(text or "") for text in texts]
        self._learn(split)
        out = []
        for pieces in split:
            ids: list[int] = []
            for known, keys in pieces:
                for key in keys:
                    ids += known[key]
            out.append(ids)
        return out

    def _split(self, text: str) -> list[tuple[dict[str, list[int]], list[str]]]:
        """The keys of a text in order, each run with the table that holds their ids."""
        out, start = [], 0
        for hit in [*self._special.finditer(text), None]:
            plain = text[start:hit.start() if hit else None]
            if _UNUSUAL.search(plain):
                out.append((self._words, list(self._unusual_words(plain))))
            else:  # words never span white space, so what stands between is kept whole
                out.append((self._chunks, plain.lower().split()))
            if hit:
                out.append((self._special_ids, [hit.group()]))
                start = hit.end()
        return out

    def _learn(self, split: list[list[tuple[dict[str, list[int]], list[str]]]]) -> None:
        """Fill the tables with the ids of all keys that they lack."""
        for table in (self._words, self._chunks):
            if len(table) > CACHED_WORDS:
                table.clear()
        new = {id(table): set() for table in (self._words, self._chunks, self._special_ids)}
        for pieces in split:
            for table, keys in pieces:
                new[id(table)].update(keys)
        chunks = {c: _LATIN_WORDS.findall(c) for c in new[id(self._chunks)] - self._chunks.keys()}
        words = new[id(self._words)].union(*chunks.values()) - self._words.keys()
        self._words.update(self.merge_words(words))
        self._chunks.update((c, [i for w in ws for i in self._words[w]]) for c, ws in chunks.items())

    def decode(self, ids: Iterable[int]) -> str:
        return " ".join(map(self.tokens.__getitem__, ids))


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text",
                 ids_col: str = "token_ids", decoded_col: str = "decoded") -> DataFrame:
    """Add the token ids of each whole text and the text decoded from them.

    The ids are one binary value of little-endian unsigned 32-bit integers, as
    training shards store them.  ``vocabulary`` is the content of the vocabulary
    file; it travels with the job, so executors need no copy.  Existing columns
    of the two new names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)
    text = "encoded text"
    rows = docs.select(F.col(text_col).alias(text), *[c for c in docs.columns if c not in (ids_col, decoded_col)])
    schema = (rows.drop(text).withColumn(ids_col, F.lit(b"")).withColumn(decoded_col, F.lit("")).schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(shared.value)
        for batch in batches:
            for part in bounded_batches(batch, 0, BATCH_BYTES):
                ids = bpe.encode_all(part.column(0).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.array([np.array(i, "<u4").tobytes() for i in ids], pa.binary()),
                     pa.array([bpe.decode(i) for i in ids], pa.string())],
                    names=[*part.schema.names[1:], ids_col, decoded_col])

    return rows.mapInArrow(encode, schema)
