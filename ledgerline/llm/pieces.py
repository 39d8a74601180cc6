"""SentencePiece encoding that keeps each piece's place in the original text, and decoding.

A text is first normalised with the model's compiled character map: at each
place the longest prefix that the map knows is replaced. Every replaced part
remembers which source bytes it comes from, so that pieces of the normalised
text project back to spans of the original. The normalised text is then cut
before each word, which no piece of a fitting model crosses, so that a word is
segmented once per task however often it occurs.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "▁"
_UNKNOWN, _CONTROL, _BYTE = 2, 3, 6  # types of pieces


class CharacterMap:
    """A model's normalisation rules, read from their compiled form.

    The form is a double-array trie over UTF-8 bytes, whose values point into a
    list of zero-terminated replacements.
    """

    def __init__(self, compiled: bytes):
        self.units, self.texts, self._seen = (), b"", {}
        if compiled:
            (size,) = struct.unpack_from("<I", compiled)
            self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4)
            self.texts = compiled[4 + size :]

    def longest(self, source: bytes, at: int) -> tuple[int, bytes]:
        """How many bytes from ``at`` are replaced, and by what; 0 if no rule fits."""
        node = self._jump(self.units[0])
        best, value = 0, 0
        for i in range(at, len(source)):
            node ^= source[i]
            if node >= len(self.units) or self.units[node] & 0x800000FF != source[i]:
                break
            unit = self.units[node]
            node ^= self._jump(unit)
            if unit >> 8 & 1:
                best, value = i + 1 - at, self.units[node] & 0x7FFFFFFF
        return best, self.texts[value : self.texts.index(0, value)] if best else b""

    @staticmethod
    def _jump(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    def apply(self, text: str) -> tuple[str, list[tuple[int, int]]]:
        """The replaced text, and for each of its characters the source bytes it comes from."""
        source, out, spans, at = text.encode(), [], [], 0
        while at < len(source):
            length, put = self.longest(source, at)
            if not length:
                lead = source[at]
                length = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                put = source[at : at + length]
            chars = put.decode()
            out.append(chars)
            spans += [(at, at + length)] * len(chars)
            at += length
        return "".join(out), spans


class PieceCoder:
    """Encodes texts with a SentencePiece model that has a piece for every byte, and decodes ids."""

    #: Words kept from earlier texts; at this number they are dropped and gathered anew.
    REMEMBERED = 600_000

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.trim = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        if not spec.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model must mark spaces, and in front of words")
        if not proto.trainer_spec.byte_fallback:
            raise ValueError("the model must have a piece for every byte")
        # The segmenter works on normalised text: the same model without its own normalisation.
        proto.normalizer_spec.precompiled_charsmap = b""
        proto.normalizer_spec.add_dummy_prefix = proto.normalizer_spec.remove_extra_whitespaces = False
        self.segmenter = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.end = self.segmenter.eos_id()
        self.splits = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in (x.piece for x in proto.pieces))
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if self.splits else "(?s).+")
        unknown = proto.trainer_spec.unk_surface.encode()
        # What each id stands for, and how many bytes of the normalised text it takes. Spaces
        # are kept as the byte 0xFF, which no text holds, until the text is put together.
        self.surface = [self._surface(p.piece, p.type, unknown) for p in proto.pieces]
        self.width = np.array([1 if p.type == _BYTE else len(p.piece.encode()) for p in proto.pieces], np.int32)
        self.names = [str(i) for i in range(len(proto.pieces))]
        self.known: dict[str, tuple[str, bytes]] = {}

    @staticmethod
    def _surface(piece: str, kind: int, unknown: bytes) -> bytes:
        if kind == _BYTE:  # written as <0x0A>
            return bytes([int(piece[3:5], 16)])
        if kind == _UNKNOWN:
            return unknown
        return b"" if kind == _CONTROL else b"\xff".join(part.encode() for part in piece.split(SPACE))

    def normalise(self, text: str) -> tuple[str, list[tuple[int, int]] | None]:
        """The text to segment, and the source span of each character; None if characters only map to themselves."""
        if not self.map.units and not self.trim:
            marked = text.replace(" ", SPACE)
            return (SPACE + marked if self.prefix and text else marked), None
        out, spans = self.map.apply(text) if self.map.units else CharacterMap.apply(_Identity(), text)
        if self.trim:
            keep = [i for i, c in enumerate(out) if c != " " or (i and out[i - 1] != " ")]
            while keep and out[keep[-1]] == " ":
                keep.pop()
            out, spans = "".join(out[i] for i in keep), [spans[i] for i in keep]
        out = out.replace(" ", SPACE)
        if self.prefix and out:
            out, spans = SPACE + out, [(spans[0][0], spans[0][0]), *spans]
        return out, spans

    def _words(self, text: str) -> list[str]:
        """The words to segment. Those without a mark stand for themselves after a space."""
        plain = self.prefix and self.splits and not self.map.units and not self.trim
        if plain and text and "  " not in text and SPACE not in text and text[0] != " " != text[-1]:
            return text.split(" ")
        return self.words.findall(self.normalise(text)[0])

    def _segments(self, texts: list[str]) -> Iterator[list[tuple[str, bytes]]]:
        """For each text its words' ids, written as text, and what they stand for."""
        words = [self._words(t) for t in texts]
        if len(self.known) >= self.REMEMBERED:
            self.known.clear()
        new = [w for w in set(chain.from_iterable(words)) if w not in self.known]
        name, surface = self.names.__getitem__, self.surface.__getitem__
        marked = [w if not self.prefix or w.startswith(SPACE) else SPACE + w for w in new]
        for word, ids in zip(new, self.segmenter.encode(marked, num_threads=1), strict=True):
            self.known[word] = " ".join(map(name, ids)), b"".join(map(surface, ids))
        return (list(map(self.known.__getitem__, found)) for found in words)

    def encode(self, text: str | None) -> tuple[list[int], list[tuple[int, int]]]:
        """The ids of ``text`` and an end id, and the span of source bytes of each; NULL is empty."""
        ids, starts, ends = self.aligned(text)
        return ids.tolist(), list(zip(starts.tolist(), ends.tolist(), strict=True))

    def aligned(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As :meth:`encode`: the ids, and where the source bytes of each start and end."""
        text = text or ""
        source = np.frombuffer(text.encode(), np.uint8)
        ids = np.fromstring(" ".join([e[0] for e in next(self._segments([text]))]), np.int32, sep=" ")
        ends = np.cumsum(self.width[ids], dtype=np.int64)
        starts = ends - self.width[ids]
        normal, spans = self.normalise(text) if self.map.units or self.trim else ("", None)
        if spans is None:
            # A space is three bytes wide once marked; all other bytes stay.
            border = np.concatenate([[0], np.cumsum(np.where(source == 32, 3, 1))]) + 3 * self.prefix
            place = lambda at: np.maximum(np.searchsorted(border, at, "right") - 1, 0)
            starts, ends = place(starts), place(ends)
        else:
            char = np.cumsum((np.frombuffer(normal.encode(), np.uint8) & 0xC0) != 0x80) - 1
            bounds = np.array(spans, np.int64).reshape(-1, 2)
            starts, ends = bounds[char[starts], 0], bounds[char[ends - 1], 1]
        return np.append(ids, np.int32(self.end)), np.append(starts, len(source)), np.append(ends, len(source))

    def digests(self, texts: list[str | None]) -> Iterator[tuple[int, str, bytes]]:
        """For each text the number of ids with the end id, the ids as text, and the decoded bytes."""
        for entries in self._segments([t or "" for t in texts]):
            ids = " ".join([e[0] for e in entries] + [self.names[self.end]])
            yield ids.count(" ") + 1, ids, self._text(b"".join([e[1] for e in entries]))

    def _text(self, data: bytes) -> bytes:
        if self.prefix and data.startswith(b"\xff"):
            data = data[1:]
        return data.replace(b"\xff", b" ").decode("utf-8", "replace").encode()

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for; bytes that form no character become U+FFFD."""
        return self._text(b"".join([self.surface[i] for i in ids])).decode()


class _Identity:
    """A character map without rules."""

    @staticmethod
    def longest(source: bytes, at: int) -> tuple[int, bytes]:
        return 0, b""


def encode_documents(docs: DataFrame, model: bytes, text: str = "text", decoded: str | None = None) -> DataFrame:
    """``docs`` with ``piece_ids``, ending in an end id, and the source bytes of each piece.

    ``piece_starts`` and ``piece_ends`` are offsets in the text's UTF-8 bytes. A
    NULL text is encoded as an empty one. ``decoded`` names a further column for
    the text that the ids stand for. All columns and rows stay; columns with the
    new ones' names are replaced.
    """
    shared, new = docs.sparkSession.sparkContext.broadcast(model), ["piece_ids", "piece_starts", "piece_ends", *([decoded] if decoded else [])]
    docs = docs.drop(*new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                found = [coder.aligned(t) for t in part.column(text).to_pylist()]
                at = pa.array(np.cumsum([0, *(len(ids) for ids, _, _ in found)]), pa.int32())
                arrays = [pa.ListArray.from_arrays(at, np.concatenate(values)) for values in zip(*found, strict=True)]
                if decoded:
                    arrays.append(pa.array([coder.decode(ids.tolist()) for ids, _, _ in found], pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns, *arrays], [*part.schema.names, *new])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    fields += ", piece_ids array<int>, piece_starts array<bigint>, piece_ends array<bigint>"
    return docs.mapInArrow(run, f"{fields}, `{decoded}` string" if decoded else fields)


def digest_documents(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the number of ids, digests of the ids, joined by spaces, and of the decoded text, and ``aligned``.

    ``aligned`` tells whether the pieces' places in the source, one after the
    other, make up the whole text.
    """
    rows = encode_documents(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), model, "_text", decoded="_decoded")
    size = F.size("piece_ids")
    follow = F.col("piece_starts") == F.concat(F.array(F.lit(0).cast("bigint")), F.slice("piece_ends", F.lit(1), size - 1))
    whole = F.element_at("piece_ends", -1) == F.coalesce(F.octet_length("_text"), F.lit(0))
    return rows.select(
        F.col("_key").alias(key),
        size.cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("_decoded", 256).alias("decoded_sha256"),
        (follow & whole).alias("aligned"),
    )
