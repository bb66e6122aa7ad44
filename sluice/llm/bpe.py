"""Byte-level BPE encoding and decoding through tables of distinct words.

Words repeat, so a task keeps a table of the distinct words it has met, encodes
each of them once and puts their ids back in text order by position. Decoding
looks every id up in the table of vocabulary pieces and joins the bytes.
Only the split into words, the table and the two look-ups are done here; the
merges of a word are those of the tokenizers library.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.batches import annotate
from sluice.llm.tables import corpus_table

VOCABULARY = "byte_bpe_50k.json"
#: Words that byte-level BPE encodes apart from each other.
WORD_PATTERN = r" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct words a task remembers before it starts a new table, and words encoded at once.
TABLE_WORDS, ENCODE_WORDS = 200_000, 5_000


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes of Latin-1 stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordTable:
    """Ids of distinct words, encoded on first sight, and bytes of ids."""

    def __init__(self, vocabulary: str):
        import regex
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; more threads only hold memory
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.words = regex.compile(WORD_PATTERN).findall
        self.special = {t["content"]: t["id"] for t in json.loads(vocabulary)["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split if self.special else None
        self.ids: dict[str, bytes] = {}
        as_byte = _printable_bytes()
        pieces = self.tokenizer.get_vocab(with_added_tokens=True)
        self.pieces = [b""] * (max(pieces.values()) + 1)
        for piece, i in pieces.items():
            self.pieces[i] = piece.encode() if i in self.special.values() else bytes(as_byte[c] for c in piece)

    def split(self, text: str) -> list[str]:
        """Words in order; special tokens of the vocabulary stand alone wherever they occur."""
        if not any(token in text for token in self.special):
            return self.words(text)
        return [w for part in self.cut(text) for w in ([part] if part in self.special else self.words(part))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.split(text) for text in texts]
        seen = set().union(*split)
        new = list(seen.difference(self.ids))
        if len(self.ids) + len(new) > TABLE_WORDS:
            self.ids = {}
            new = list(seen)
        for a in range(0, len(new), ENCODE_WORDS):
            words = new[a:a + ENCODE_WORDS]
            for word, code in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True):
                self.ids[word] = array("I", code.ids).tobytes()
        return [np.frombuffer(b"".join(map(self.ids.__getitem__, words)), "<u4") for words in split]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _read_text(spark: SparkSession, path: str) -> str:
    """A small file from the driver's disk or from any store that Spark reads."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def encode_documents(docs: DataFrame, vocabulary_path: str, *, decoded: bool = True, text_col: str = "text",
                     keep: list[str] | None = None) -> DataFrame:
    """Append ``ids``, the token ids of each text, and ``decoded``, the text they give back.

    The ids equal those of the tokenizers library without its special-token
    template; a special token that occurs in a text gets its own id. Null and
    empty texts have no ids and decode to an empty text. Without ``decoded``
    there is ``restored`` instead, which says whether the text came back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_read_text(docs.sparkSession, vocabulary_path))

    def start():
        table = WordTable(shared.value)

        def work(texts):
            texts = [(text or b"").decode("utf-8", "replace") for text in texts]
            ids = table.encode(texts)
            back = map(table.decode, ids)
            return [[x.view(np.int32) for x in ids], list(back) if decoded else list(map(str.__eq__, texts, back))]
        return work

    return annotate(docs, start, "ids array<int>, " + ("decoded string" if decoded else "restored boolean"),
                    text_col=text_col, keep=keep)


def encoding_digests(docs: DataFrame, vocabulary_path: str, *, text_col: str = "text",
                     keep: list[str] | None = None) -> DataFrame:
    """Append ``n_tokens`` and SHA-256 digests of each text's ids and of its decoded form.

    The ids are digested as little-endian unsigned 32-bit integers, the decoded
    text as UTF-8. Digests let two encodings be compared without storing them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_read_text(docs.sparkSession, vocabulary_path))

    def start():
        table = WordTable(shared.value)

        def work(texts):
            ids = table.encode([(text or b"").decode("utf-8", "replace") for text in texts])
            return [[len(x) for x in ids], [hashlib.sha256(x.tobytes()).hexdigest() for x in ids],
                    [hashlib.sha256(table.decode(x).encode()).hexdigest() for x in ids]]
        return work

    return annotate(docs, start, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                    text_col=text_col, keep=keep)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of every document, by the vocabulary in ``TOKENIZER_DIR``."""
    path = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encoding_digests(corpus_table(spark, data_dir, "documents"), path, keep=["doc_id"])
