"""Byte-pair encoding and decoding by speculation.

Most words are covered correctly by greedily taking the longest token, so that
cheap guess is made first.  A token sequence is the true encoding exactly when
every two neighbours stay apart while the merges run, and that test needs only
the two tokens; it runs over all pairs of many words at once.  Words with a
failing pair are merged exactly, one merge at a time.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strata.llm.words import WordTable, text_slices

# The usual byte-level pattern; words come first, as they are the most frequent and start like nothing else here.
PATTERN = regex.compile(
    r" ?\p{L}++|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")
# Outside these ranges Unicode versions disagree on what a letter is; the tokenizer's own splitter decides there.
UNSETTLED = re.compile(r"[^\x00-\u0557\u2000-\u2080\u20a0-\ua7cd]")
NEVER = np.int64(1) << 40


def printable_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves; the other bytes follow from U+0100 on, in order.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """Encoder and decoder for a byte-level BPE vocabulary in the ``tokenizers`` JSON format."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        as_byte = printable_bytes()
        vocab = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * size
        for token, i in vocab.items():
            self.bytes_of[i] = bytes(as_byte[c] for c in token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.of_byte = [0] * 256
        for token, i in vocab.items():
            if len(token) == 1:
                self.of_byte[as_byte[token]] = i
        # When each token comes into being, and from which two; single bytes are there from the start.
        self.born = np.zeros(size, np.int64)
        self.left = np.arange(size)
        self.right = np.arange(size)
        self.merge_rank: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(merges, 1):
            left, right, whole = vocab[a], vocab[b], vocab[a + b]
            self.merge_rank.setdefault((left, right), (rank, whole))
            if not self.born[whole]:
                self.born[whole], self.left[whole], self.right[whole] = rank, left, right
        self.whole_of_rank = np.zeros(len(merges) + 1, np.int64)
        for rank, whole in self.merge_rank.values():
            self.whole_of_rank[rank] = whole
        keys = np.array([a << 32 | b for a, b in self.merge_rank], np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(np.array([r for r, _ in self.merge_rank.values()], np.int64)[order], NEVER)
        self._index_tokens(vocab.values())
        self.words = WordTable(self._encode_words)
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.own_splitter = None

    def _index_tokens(self, ids) -> None:
        """Tokens that the guess may use: those which the merges really produce from their own bytes."""
        made = np.array(sorted((i for i in ids if self.born[i]), key=lambda i: self.born[i]), np.int64)
        apart = self.stay_apart(self.left[made], self.right[made], self.born[made]) if len(made) else []
        sound = self.born == 0
        for i, fine in zip(made.tolist(), apart):
            sound[i] = fine and sound[self.left[i]] and sound[self.right[i]]
        self.id_of = {self.bytes_of[i]: i for i in ids if sound[i]}
        self.reach: dict[bytes, int] = {}
        for token in self.id_of:
            for start in (token[:2], token[:3]):
                self.reach[start] = max(self.reach.get(start, 1), len(token))

    def stay_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """For each pair of neighbouring tokens: does no merge join them while they are built?

        Goes back in time from the finished tokens, always undoing the younger of
        the two, and looks for a merge across the border that would have come
        before the one undone.  Equal merges run from left to right, so on the
        right-hand side the one across the border comes first.
        """
        a, b = a.copy(), b.copy()
        fine = np.ones(len(a), bool)
        until = np.full(len(a), NEVER) if until is None else until.copy()
        open_ = np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            crossed = self._ranks(x, y) < until[open_]
            fine[open_[crossed]] = False
            born_x, born_y = self.born[x], self.born[y]
            undo_left = born_x > born_y
            a[open_] = np.where(undo_left, self.right[x], x)
            b[open_] = np.where(undo_left, y, self.left[y])
            until[open_] = np.where(undo_left, born_x, born_y + 1)
            open_ = open_[~crossed & (np.maximum(born_x, born_y) > 0)]
        return fine

    def guess(self, word: bytes) -> list[int]:
        """Cover a word from the left, each time with the longest token that fits."""
        id_of, reach, out, i, n = self.id_of, self.reach, [], 0, len(word)
        while i < n:
            size = min(reach.get(word[i:i + 3]) or min(reach.get(word[i:i + 2], 1), 2), n - i)
            while size > 1 and word[i:i + size] not in id_of:
                size -= 1
            out.append(id_of[word[i:i + size]])
            i += size
        return out

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a << 32 | b
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def merge_all(self, words: list[bytes]) -> list[list[int]]:
        """Exact encoding: each step merges the first lowest-ranked pair of every word at once."""
        out: list[list[int]] = [[]] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        for low, high in ((0, 8), (8, 16), (16, 32), (32, 64)):
            rows = np.flatnonzero((sizes > low) & (sizes <= high))
            if not len(rows):
                continue
            raw = np.frombuffer(b"".join(words[i].ljust(high, b"\0") for i in rows), np.uint8).reshape(-1, high)
            ids = np.array(self.of_byte, np.int64)[raw]
            ids = np.where(np.arange(high) < sizes[rows, None], ids, -1)
            ids = np.pad(ids, ((0, 0), (0, 2)), constant_values=-1)
            ranks = self._ranks(ids[:, :-1], ids[:, 1:])
            columns = np.arange(high + 2)
            while len(rows):
                at = ranks.argmin(1)
                line = np.arange(len(rows))
                rank = ranks[line, at]
                done = rank == NEVER
                for i, found in zip(rows[done].tolist(), ids[done].tolist()):
                    out[i] = [x for x in found if x >= 0]
                rows, ids, ranks, at, rank = rows[~done], ids[~done], ranks[~done], at[~done], rank[~done]
                line = np.arange(len(rows))
                moved = np.minimum(columns + (columns > at[:, None]), high + 1)
                ids = np.take_along_axis(ids, moved, 1)
                ids[line, at] = self.whole_of_rank[rank]
                ranks = np.take_along_axis(ranks, np.minimum(moved[:, :-1], high), 1)
                ranks[line, at] = self._ranks(ids[line, at], ids[line, at + 1])
                inner = line[at > 0]
                ranks[inner, at[inner] - 1] = self._ranks(ids[inner, at[inner] - 1], ids[inner, at[inner]])
        for i in np.flatnonzero(sizes > 64).tolist():
            out[i] = self.merge_long(words[i])
        return out

    def merge_long(self, word: bytes) -> list[int]:
        """The same for one word of any length, with a queue of merges."""
        ids = [self.of_byte[b] for b in word]
        n = len(ids)
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        queue = [(m[0], i, m[1], ids[i], ids[i + 1]) for i in range(n - 1)
                 if (m := self.merge_rank.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, i, whole, x, y = heapq.heappop(queue)
            j = after[i]
            if ids[i] != x or j >= n or ids[j] != y:
                continue
            ids[i], ids[j], after[i] = whole, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for p, q in ((before[i], i), (i, after[i])):
                if p >= 0 and q < n and (m := self.merge_rank.get((ids[p], ids[q]))):
                    heapq.heappush(queue, (m[0], p, m[1], ids[p], ids[q]))
        return [i for i in ids if i >= 0]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each word."""
        raw = [w.encode() for w in words]
        guesses = [[self.special[w[1:]]] if w[:1] == "\0" and w[1:] in self.special else self.guess(r)
                   for w, r in zip(words, raw)]
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        ids = np.fromiter((i for g in guesses for i in g), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        apart = self.stay_apart(ids[inside], ids[inside + 1])
        failing = np.unique(owner[inside[~apart]]).tolist()
        for k, exact in zip(failing, self.merge_all([raw[k] for k in failing])):
            guesses[k] = exact
        return [np.array(g, np.int32).tobytes() for g in guesses]

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not UNSETTLED.search(text):
            return PATTERN.findall(text)
        if self.own_splitter is None:
            from tokenizers.pre_tokenizers import ByteLevel
            self.own_splitter = ByteLevel(add_prefix_space=False)
        return [text[a:b] for _, (a, b) in self.own_splitter.pre_tokenize_str(text)]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; null counts as empty.  Special tokens in a text keep their own id."""
        pieces = []
        for text in texts:
            words: list[str] = []
            for i, part in enumerate(self.splitter.split(text or "") if self.splitter else [text or ""]):
                words += [f"\0{part}"] if i % 2 else self._split(part)
            pieces.append(words)
        self.words.learn(pieces)
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in pieces]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_decode(docs: DataFrame, vocabulary: str, text_column: str = "text", into: str = "coded") -> DataFrame:
    """Add column ``into``: ``struct(ids array<int>, decoded string)`` of every whole text.

    ``vocabulary`` is the path of a byte-level BPE file, read on the driver and
    sent to the workers.  Null and empty texts have no ids and decode to "".
    Repeated rows stay.  Rows are sent on in slices of bounded size; a very long
    text is a slice of its own.
    """
    with open(vocabulary, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    coded = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairs(definition.value)
        for rows, texts in text_slices(batches, text_column):
            found = codec.encode(texts)
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found)))
            decoded = pa.array(map(codec.decode, found), pa.string(), size=len(found))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.StructArray.from_arrays([ids, decoded], fields=list(coded))],
                                             schema=rows.schema.append(pa.field(into, coded)))

    kept = docs.drop(into)
    schema = T.StructType([*kept.schema, T.StructField(into, T._parse_datatype_string("ids array<int>, decoded string"))])
    return kept.mapInArrow(run, schema)
