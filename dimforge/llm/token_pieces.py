"""SentencePiece encoding and decoding with a table of each prefix's last token.

Byte-pair merging has a useful property: every prefix of a text has exactly one
last token, and a row of tokens is the encoding of its text if each pair of
neighbours is the encoding of the pair's text. So one pass over the matches of
an automaton of all pieces is enough: a piece that ends at a position is the last
token there if it may follow the last token of the prefix before it. The token ids
are then read backwards from the end. The time is linear in the text, however long
it is without a space.
"""

from __future__ import annotations

import codecs
import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Segments and pairs remembered by one worker; a full memory is emptied.
REMEMBERED = 200_000


class Pieces:
    """The pieces of a byte-pair model and the tokens of texts in them."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        reader = SentencePieceProcessor(model_proto=model)
        ids = range(reader.get_piece_size())
        self.unknown = reader.unk_id()
        self.text = [reader.id_to_piece(i) for i in ids]
        special = {i for i in ids if reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i)}
        self.score = {self.text[i]: reader.get_score(i) for i in ids if i not in special and not reader.is_unused(i)}
        self.bytes = {int(self.text[i][3:-1], 16): i for i in ids if reader.is_byte(i)}
        self.automaton = ahocorasick.Automaton()
        for i in ids:
            if self.text[i] in self.score:
                self.automaton.add_word(self.text[i], (len(self.text[i]), i))
        self.automaton.make_automaton()
        # Where no piece has a space mark behind another character, or a line feed, merges never cross these places.
        cut = not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.score)
        self.segments = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if cut else r"(?s).+")
        self.known: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}
        self.merges: dict[int, tuple | None] = {}
        plain = {i: self.text[i].replace(SPACE, " ").encode() for i in ids if i not in special}
        plain |= {i: bytes([b]) for b, i in self.bytes.items()} | {self.unknown: " ⁇ ".encode()}
        self.plain = [plain.get(i, b"") for i in ids]

    def history(self, token: int) -> tuple | None:
        """How merging builds a piece from its characters: the score of each merge with the first and last part after it.

        None if merging the piece's own text ends in other tokens.
        """
        if token not in self.merges:
            parts, steps = list(self.text[token]), []
            while len(parts) > 1:
                found = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
                if not found:
                    break
                worst, i = min(found)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
                steps.append((-worst, parts[0], parts[-1]))
            self.merges[token] = tuple(steps) if len(parts) == 1 else None
        return self.merges[token]

    def fit(self, a: int, b: int) -> bool:
        """Whether the text of two tokens is encoded as just these: no merge ever crosses their border."""
        key = a << 32 | b
        fits = self.pairs.get(key)
        if fits is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            fits = self.pairs[key] = self._fit(a, b)
        return fits

    def _fit(self, a: int, b: int) -> bool:
        before, after = self.history(a), self.history(b)
        if before is None or after is None:
            return False
        last, first, i, j = self.text[a][-1], self.text[b][0], 0, 0
        none = float("-inf")
        while True:
            left = before[i][0] if i < len(before) else none
            right = after[j][0] if j < len(after) else none
            across = self.score.get(last + first, none)
            # The best merge goes first; of equal ones, the leftmost.
            if across > left and across >= right:
                return False
            if left == right == none:
                return True
            if left >= right:
                last, i = before[i][2], i + 1
            else:
                first, j = after[j][1], j + 1

    def tokens(self, segment: str) -> list[int]:
        last: list[tuple[int, int] | None] = [None] * len(segment)
        for end, piece in self.automaton.iter(segment):
            if last[end] is None:
                start = end - piece[0]
                # Characters that are no piece have no last token; nothing merges with them.
                previous = last[start] if start >= 0 else None
                if self.fit(previous[1], piece[1]) if previous else self.history(piece[1]) is not None:
                    last[end] = piece
        ids, end = [], len(segment) - 1
        while end >= 0:
            if last[end]:
                ids.append(last[end][1])
                end -= last[end][0]
            else:
                ids += [self.bytes.get(b, self.unknown) for b in reversed(segment[end].encode())] if self.bytes else [self.unknown]
                end -= 1
        return ids[::-1]

    def encode(self, text: str | None) -> bytes:
        """The token ids of a text as 32-bit numbers."""
        if not text:
            return b""
        known, found = self.known, []
        for segment in self.segments.findall(SPACE + text.replace(" ", SPACE)):
            ids = known.get(segment)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = np.array(self.tokens(segment), np.int32).tobytes()
                if len(segment) < 100:
                    known[segment] = ids
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.plain.__getitem__, ids))
        return (text[1:] if ids and self.text[ids[0]].startswith(SPACE) else text).decode("utf-8", "replace_each_byte")


codecs.register_error("replace_each_byte", lambda e: ("�", e.start + 1))


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def _model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _ids(pieces: Pieces, texts: pa.Array) -> pa.ListArray:
    found = [pieces.encode(t.as_py()) for t in texts]
    ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))


def _texts(pieces: Pieces, rows: pa.ListArray) -> pa.Array:
    ends, ids = rows.offsets.to_numpy(), rows.values.to_numpy(zero_copy_only=False)
    return pa.array([pieces.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())


def encode(text: Column, model_path: str) -> Column:
    """The token ids of a text, as the sentencepiece library gives them without begin and end ids.

    NULL and empty texts have none. The model file is read where the session runs; its
    content, bounded by the vocabulary, goes to the workers.
    """
    model = _model(model_path)

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        return _ids(_pieces(model), texts)

    return ids_of(text)


def decode(ids: Column, model_path: str) -> Column:
    """The text of token ids; NULL and empty lists give an empty text. Bytes that form no character become U+FFFD."""
    model = _model(model_path)

    @F.arrow_udf("string")
    def text_of(rows: pa.Array) -> pa.Array:
        return _texts(_pieces(model), rows)

    return text_of(F.coalesce(ids, F.array().cast("array<int>")))


def encode_and_decode(text: Column, model_path: str) -> Column:
    """A struct of ``ids`` as from ``encode`` and ``decoded`` as from ``decode``, made by one worker with one vocabulary in memory."""
    model = _model(model_path)

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = _ids(_pieces(model), texts)
        return pa.StructArray.from_arrays([ids, _texts(_pieces(model), ids)], ["ids", "decoded"])

    return both(text)


def default_model() -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_tokens(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    coded = encode_and_decode(F.col("text"), model_path or default_model())
    return read_table(spark, folder, "documents").select("doc_id", coded.alias("coded")).select("doc_id", "coded.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
