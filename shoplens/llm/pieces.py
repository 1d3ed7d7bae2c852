"""SentencePiece encoding that keeps every piece's place in the original text.

The model's own normalisation runs here: at each position the longest prefix
known to its compiled character map is replaced, and every normalised byte
records the source byte it came from.  The normalised text is then cut into
pieces, and each piece's ends are looked up in that record.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.rows import add_columns, read_table

SPACE = "▁"  # stands for a blank inside pieces

# Fields of the model file (protocol buffers) that are read here.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
BLANK_AS_SUFFIX = 24
CHARACTER_MAP, DUMMY_PREFIX, TRIM_BLANKS, ESCAPE_BLANKS = 2, 3, 4, 5


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
        yield key >> 3, message[at:at + size]
        at += size


class CharacterMap:
    """Longest-prefix lookup in a compiled map: a double-array trie and its replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4 if compiled else 0).tolist()
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest known prefix of ``text[at:]`` and its replacement."""
        units, found = self.units, None
        node = self._children(units[0])
        for k in range(at, len(text)):
            node ^= text[k]
            if node >= len(units) or units[node] & 0x800000FF != text[k]:
                break
            leaf = units[node] >> 8 & 1
            node ^= self._children(units[node])
            if leaf:
                found = k + 1 - at, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        start = found[1]
        return found[0], self.replacements[start:self.replacements.index(0, start)]

    @staticmethod
    def _children(unit: int) -> int:
        return unit >> 10 << ((unit & 512) >> 6)


class Normalizer:
    """A model's text normalisation with its alignment to the source bytes."""

    def __init__(self, spec: bytes):
        fields = dict(_fields(spec))
        compiled = fields.get(CHARACTER_MAP, b"")
        self.map = CharacterMap(compiled) if compiled else None
        self.dummy_prefix = bool(fields.get(DUMMY_PREFIX, 1))
        self.trim = bool(fields.get(TRIM_BLANKS, 1))
        self.space = SPACE if fields.get(ESCAPE_BLANKS, 1) else " "

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) the source byte."""
        source = text.encode()
        if self.map is None and not self.trim:
            prefix = self.space if self.dummy_prefix and text else ""
            wide = len(self.space.encode())
            width = np.where(np.frombuffer(source + b"!", np.uint8) == 32, wide, 1)
            if prefix:
                width[0] += wide  # the added blank belongs to the first character
            return (prefix + text.replace(" ", self.space),
                    np.repeat(np.arange(len(source) + 1, dtype=np.int32), width))
        return self._mapped(source)

    def _mapped(self, source: bytes) -> tuple[str, np.ndarray]:
        space, out, places, at = self.space.encode(), bytearray(), [], 0
        if self.trim:
            while at < len(source) and (step := self._step(source, at))[1] == b" ":
                at += step[0]
        if at == len(source):
            return "", np.array([at])
        if self.dummy_prefix:
            out += space
            places += [at] * len(space)
        after_space = self.trim
        while at < len(source):
            used, new = self._step(source, at)
            if after_space and self.trim:
                new = new.lstrip(b" ")
            if new:
                after_space = new.endswith(b" ")
                new = new.replace(b" ", space)
                out += new
                places += [at] * len(new)
            at += used
        places.append(at)
        if self.trim:
            while out.endswith(space):
                del out[-len(space):]
            del places[len(out) + 1:]
        return out.decode(), np.array(places, np.int32)

    def _step(self, source: bytes, at: int) -> tuple[int, bytes]:
        if self.map and (found := self.map.longest(source, at)):
            return found
        first = source[at]
        size = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
        return size, source[at:at + size]


class PieceEncoder:
    """Encodes texts to piece ids with source spans, and decodes ids."""

    def __init__(self, model: bytes):
        fields = list(_fields(model))
        trainer = dict(_fields(b"".join(v for k, v in fields if k == TRAINER)))
        if trainer.get(BLANK_AS_SUFFIX):
            raise ValueError("models that put the blank after a word are not supported")
        self.normalize = Normalizer(b"".join(v for k, v in fields if k == NORMALIZER))
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        # The same model with normalisation switched off: a repeated field overrides.
        off = b"\x0a\x08identity\x12\x00\x18\x00\x20\x00\x28\x00"
        self.cutter = sentencepiece.SentencePieceProcessor(
            model_proto=model + b"\x1a" + bytes([len(off)]) + off)
        self.unknown = self.cutter.unk_id()
        names = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.widths = np.array([1 if self.library.is_byte(i) else len(name.encode())
                                for i, name in enumerate(names)], np.int32)

    def encode(self, text: str) -> tuple[list[int], np.ndarray]:
        """Piece ids, and the source bytes where the pieces start, with the end of the last."""
        normal, places = self.normalize(text)
        ids = self.cutter.encode(normal)
        widths = self.widths[ids] if ids else np.empty(0, np.int32)
        if self.unknown in ids:  # an unknown piece is as wide as the text it stands for
            names = self.cutter.encode(normal, out_type=str)
            for i in np.flatnonzero(np.array(ids) == self.unknown):
                widths[i] = len(names[i].encode())
        ends = np.zeros(len(ids) + 1, np.int32)
        np.cumsum(widths, out=ends[1:])
        return ids, places[ends]

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


def encode_pieces(docs: DataFrame, model: bytes, text_col: str = "text",
                  keep_text: bool = True) -> DataFrame:
    """Add ``piece_ids``, ``piece_bounds`` and ``decoded``.

    Piece ``i`` stands for the bytes ``piece_bounds[i]`` to ``piece_bounds[i + 1]``
    of the text.  All other columns stay, except old ones of those three names.  A null text
    is encoded as an empty one, which has no pieces.  The model (about half a
    megabyte) travels with the tasks, so executors need no file of their own.
    """
    def start():
        encoder = PieceEncoder(model)

        def encode(text):
            ids, bounds = encoder.encode(text)
            return np.array(ids, np.int32), bounds, encoder.decode(ids)

        return encode

    return add_columns(docs, text_col, {
        "piece_ids": "array<int>", "piece_bounds": "array<int>", "decoded": "string"}, start, keep_text)


def read_model(path: str | None = None) -> bytes:
    """A model file; without a path, the 32,000-piece model in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def run_piece_digests(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Encode and decode every document; report token counts and digests of both results."""
    coded = encode_pieces(read_table(spark, root, "documents").select("doc_id", "text"),
                          read_model(model_path), keep_text=False)
    ids = F.btrim(F.to_json("piece_ids"), F.lit("[]"))
    return coded.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
