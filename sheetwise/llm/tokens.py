"""Token ids of whole texts, from a public tokenizer file."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_ID = 1


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# How the word BPE splits lower-cased text; digits stand alone and white space is dropped.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same split for text of ASCII and Latin-1 letters, which no normalisation but lower case changes.
_PLAIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*")
_PIECES = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^\t-\r a-z0-9ß-öø-ÿ]+")
_WORDS = re.compile(r"[^\t-\r ]+")
# Byte-level BPE writes printable Latin-1 bytes as themselves and the others, in order, from U+0100 on.
_HIDDEN = [b for b in range(256) if b < 33 or 126 < b < 161 or b == 173]
_BYTE_LETTERS = {b: 256 + n for n, b in enumerate(_HIDDEN)}


def _is_plain(text: str) -> bool:
    return _PLAIN.fullmatch(text) is not None and "<|" not in text


class WordIds(dict):
    """Piece of text to its token ids, packed as little-endian 32-bit numbers.

    The tokenizer splits text into pieces, drops white space and encodes each piece by itself, so each
    distinct piece needs encoding only once. Pieces of plain text go straight to the file's BPE model.
    Words with other characters, or with what may be a special token, go whole through the tokenizer.
    At most ``limit`` pieces are remembered.
    """

    def __init__(self, path: str, limit: int = 300_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        if json.dumps(_SPLIT) not in self.tokenizer.to_str():
            raise ValueError(f"{path} isn't a word BPE that drops white space")
        self.limit = limit

    def __missing__(self, piece: str) -> bytes:
        if _is_plain(piece):
            letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = [token.id for token in self.tokenize(letters)]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= 100:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = packed
        return packed

    def of(self, text: str | None) -> bytes:
        """Packed ids of a whole text with the end id; null counts as empty."""
        text = text or ""
        if _is_plain(text):
            pieces = _PIECES.findall(text.lower())
        else:
            pieces = []
            for word in _WORDS.findall(text):
                pieces += _PIECES.findall(word.lower()) if _is_plain(word) else [word]
        return b"".join(map(self.__getitem__, pieces)) + END_ID.to_bytes(4, "little")


def token_pieces(docs: DataFrame, tokenizer: str | None = None, longest: int | None = None,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, cut into pieces of at most ``longest`` tokens (None: one piece each).

    Returns per piece the document's id, ``piece`` (from 0), ``start`` (its ids before the piece),
    ``length`` and ``ids`` (packed little-endian unsigned 32-bit). Each document ends with the end
    id, so empty and null texts give one piece of one token. Other columns are not read.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer or default_tokenizer())
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows, pieces, starts, ids = [], [], [], []
                for row, text in enumerate(batch.column(1)[at:at + 500], start=at):
                    packed = words.of(text.as_py())
                    step = 4 * longest if longest else len(packed)
                    for piece, start in enumerate(range(0, len(packed), step)):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start // 4)
                        ids.append(packed[start:start + step])
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(rows)), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["id", "piece", "start", "length", "ids"])

    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(encoded, f"id {kind}, piece int, start long, length long, ids binary") \
        .withColumnRenamed("id", id_column)
