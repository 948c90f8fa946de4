"""Packing documents into training sequences of equal cost.

A document's pieces attend to themselves, so a piece of ``n`` tokens costs a
linear part plus a quadratic one.  Pieces are dealt from the longest down, each
to the cheapest sequence that still has room.  Whole sequences of one long
document need no dealing.

Each task packs its own documents in windows of a fixed number of tokens, so
nothing is shuffled and memory does not depend on the input.  A window's
sequences have just as much room as it has tokens: all are full but for the
last few, whose lengths are powers of two and which need no padding either.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Generator, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from strata.llm.byte_pairs import printable_bytes
from strata.llm.words import LazyTable, text_slices

# White space and printable ASCII and Latin letters, whose classes and lower case need no Unicode tables; "<" may start a special token.
BLANK = r" \t\n\r"
PLAIN = r"!-;=-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"
OTHER = re.compile(f"[^{BLANK}{PLAIN}]")
OTHER_WORD = re.compile(f"(?<![^{BLANK}])([{PLAIN}]*[^{BLANK}{PLAIN}][^{BLANK}]*)")
# The rules of tokenizers whose tokens don't depend on neighbouring words, and which drop white space and case.
WORD_RULES = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}
# How they cut plain text once it is in lower case: letters, digits, endings, marks.
RUNS = re.compile(r"[^ \t\n\r!-@\[-`{-~]+|[0-9]|'(?:[stmd]|re|ve|ll)|[!-/:-@\[-`{-~]+")
RUN_END = "\0"  # stands for the mark that a vocabulary puts at the end of a run; plain text doesn't hold it
PIECES = ("start long, length long, token_ids binary, doc_tokens long, sequence_id long, "
          "offset long, sequence_tokens long")


def cost(tokens: np.ndarray | int, context: int) -> np.ndarray | float:
    """Work for a piece: one part per token, and attention among the piece's own tokens."""
    return tokens + tokens * tokens / context


def pack(lengths: list[int], context: int) -> tuple[list[tuple[int, int, int, int, int]], list[int]]:
    """Deal documents to sequences; cut one only if it fits nowhere whole.

    Returns pieces ``(document, start, length, sequence, offset)`` and the sequences' sizes.
    """
    pieces, sizes, rests = [], [], []
    for doc, n in enumerate(lengths):
        whole = n // context
        for k in range(whole):
            pieces.append((doc, k * context, context, len(sizes), 0))
            sizes.append(context)
        if n % context:
            rests.append((n % context, doc, whole * context))
    total = sum(n for n, _, _ in rests)
    room = [context] * (total // context) + [1 << b for b in range(context.bit_length(), -1, -1)
                                             if (total % context) >> b & 1]
    first = len(sizes)
    sizes += room
    left, spent = np.array(room, np.int64), np.zeros(len(room))
    used = np.zeros(len(room), np.int64)
    for n, doc, start in sorted(rests, key=lambda r: (-r[0], r[1])):
        while n:
            fits = left >= n
            if fits.any():
                s, take = int(np.where(fits, spent, np.inf).argmin()), n
            else:
                s = int(left.argmax())
                take = int(left[s])
            pieces.append((doc, start, take, first + s, int(used[s])))
            left[s] -= take
            used[s] += take
            spent[s] += cost(take, context)
            start, n = start + take, n - take
    return pieces, sizes


def run_ranks(spec: dict) -> dict[bytes, int] | None:
    """Ids of a tokenizer's tokens by their bytes; None if it has other rules, or if merging the smallest id first isn't what its merges say."""
    model, as_byte = spec["model"], printable_bytes()
    vocab, suffix = model["vocab"], model.get("end_of_word_suffix")
    if (not suffix or any(map(model.get, ("continuing_subword_prefix", "dropout", "byte_fallback")))
            or any(spec.get(part) != rule for part, rule in WORD_RULES.items())
            or any(not token["content"].startswith("<") for token in spec.get("added_tokens", []))):
        return None
    letters = [char + end for char in as_byte for end in ("", suffix)]
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    ids = [vocab.get(token, -1) for token in merged]
    first = 1 + max(vocab.get(token, len(vocab)) for token in letters)
    if ids != list(range(first, first + len(ids))):
        return None
    ranks = {}
    for token in [*letters, *merged]:
        written = token.removesuffix(suffix)
        raw = bytes(map(as_byte.__getitem__, written))
        if RUN_END.encode() not in raw:
            ranks[raw + RUN_END.encode() * (written != token)] = vocab[token]
    return ranks


class DocumentTokenizer:
    """Token ids of documents.

    Under ``WORD_RULES`` plain text is cut into runs here, and a quicker encoder merges
    these by id; each distinct word with other characters goes through the whole tokenizer
    once.  Under other rules whole texts do.  Encoders are made when first used, so that one
    tokenizer can be sent to all workers and serves all tasks of each.
    """

    def __init__(self, definition: str, end_id: int):
        self.definition = definition
        self.ranks = run_ranks(json.loads(definition))
        self.end = np.array([end_id], "<u4").tobytes()

    @cached_property
    def whole(self):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def runs(self):
        from tiktoken import Encoding
        return Encoding("runs", pat_str=f"[^{RUN_END}]+{RUN_END}", mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def words(self) -> LazyTable:
        return LazyTable(self._encode, 60_000)

    def _encode(self, text: str) -> bytes:
        return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_plain(self, text: str) -> bytes:
        runs = RUNS.findall(text.lower())
        return array("I", self.runs.encode_ordinary(RUN_END.join([*runs, ""]))).tobytes()

    def _encode_text(self, text: str) -> bytes:
        if not self.ranks:
            return self._encode(text)
        if not OTHER.search(text):
            return self._encode_plain(text)
        parts = OTHER_WORD.split(text)
        return b"".join(self.words[part] if i % 2 else self._encode_plain(part) for i, part in enumerate(parts))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each text, with the end id behind them."""
        self.words.trim()
        return [self._encode_text(text or "") + self.end for text in texts]


def packed_window(ids: pa.Array, tokens: list[bytes], context: int, first: int, rows: int = 256) -> Generator[pa.RecordBatch, None, int]:
    """Pack documents into sequences numbered from ``first`` on; returns the next free number.

    Pieces come in batches of a few rows, so a window's token ids are not held several times over.
    """
    pieces, sizes = pack([len(t) // 4 for t in tokens], context)
    for at in range(0, len(pieces), rows):
        some = pieces[at:at + rows]
        yield pa.RecordBatch.from_pydict({
            "id": ids.take(pa.array([d for d, *_ in some])),
            "start": [s for _, s, _, _, _ in some], "length": [n for _, _, n, _, _ in some],
            "token_ids": pa.array([tokens[d][4 * s:4 * (s + n)] for d, s, n, _, _ in some], pa.binary()),
            "doc_tokens": [len(tokens[d]) // 4 for d, *_ in some],
            "sequence_id": [s + first for _, _, _, s, _ in some], "offset": [o for *_, o in some],
            "sequence_tokens": [sizes[s] for _, _, _, s, _ in some],
        })
    return first + len(sizes)


def pack_documents(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
                   context: int = 4096, end_id: int = 2, window_tokens: int = 2_000_000) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``context`` tokens.

    One row per piece: the document's id, ``start`` and ``length`` within the
    document, its ``token_ids`` (little-endian, 32 bits each), the document's
    ``doc_tokens``, and ``sequence_id``, ``offset`` and ``sequence_tokens``.
    ``vocabulary`` is the path of a ``tokenizers`` file, read on the driver.  A null or empty text is just
    the end id.  Rows that share an id, null included, stay documents of their own.
    Other columns are ignored.  ``context`` must be a power of two.
    """
    with open(vocabulary, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(DocumentTokenizer(f.read(), end_id))
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared.value
        sequence = TaskContext.get().partitionId() << 40
        ids, tokens, held, id_type = [], [], 0, None
        for part, texts in text_slices(batches, "text"):
            id_type = part.schema.field(0).type
            for name, found in zip(part.column(0).to_pylist(), tokenizer.encode(texts)):
                ids.append(name)
                tokens.append(found)
                held += len(found) // 4
                if held >= window_tokens:
                    sequence = yield from packed_window(pa.array(ids, id_type), tokens, context, sequence)
                    ids, tokens, held = [], [], 0
        if ids:
            yield from packed_window(pa.array(ids, id_type), tokens, context, sequence)

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, {PIECES}").withColumnRenamed("id", id_column)
