"""Encoding and decoding with SentencePiece models through the ``tokenizers`` library.

The model file is a protocol buffer.  Its pieces, scores and normaliser
settings are read here and rebuilt as a tokenizer: spaces become the marker
``▁``, a byte-pair or unigram model splits the text, and characters without a
piece fall back to bytes.

If no piece holds a marker after another character, a text's pieces are those
of its words one after the other.  Then each task encodes a word once, in
multithreaded batches, and joins the ids of the words.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, models, normalizers

from cobasket.llm.word_tokens import WordMemory
from cobasket.llm.words import Words, byte_hashes, slices, text_bytes
from cobasket.sources.tables import read_table

MARKER = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
#: Threads that encode the words of a batch, unless RAYON_NUM_THREADS says otherwise; each has memory of its own.
THREADS = 2
#: Words that are encoded as one text.
JOINED_WORDS = 100


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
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
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or varint()
        yield key >> 3, message[at : at + size]
        at += size


class PieceModel:
    """A SentencePiece model as read from its file."""

    def __init__(self, data: bytes):
        parts = list(fields(data))
        pieces = [dict(fields(value)) for number, value in parts if number == 1]
        trainer = dict(fields(next(v for n, v in parts if n == 2)))
        rules = dict(fields(next(v for n, v in parts if n == 3)))
        self.pieces = [p[1].decode() for p in pieces]
        self.scores = [struct.unpack("<f", p[2])[0] if 2 in p else 0.0 for p in pieces]
        self.kinds = [p.get(3, NORMAL) for p in pieces]
        self.type = trainer.get(3, UNIGRAM)
        self.charsmap = rules.get(2, b"")
        self.dummy_prefix = bool(rules.get(3, 1))
        self.single_spaces = bool(rules.get(4, 1))
        self.unknown = self.kinds.index(UNKNOWN)
        if not rules.get(5, 1) or trainer.get(24, 0) or USER_DEFINED in self.kinds:
            raise ValueError("models with user-defined pieces, plain spaces or markers as suffixes are not supported")

    def tokenizer(self) -> Tokenizer:
        """A tokenizer for text that :meth:`normalizer` has prepared."""
        fallback = BYTE in self.kinds
        if self.type == UNIGRAM:
            return Tokenizer(models.Unigram(list(zip(self.pieces, self.scores, strict=True)), self.unknown, fallback))
        if self.type != BPE:
            raise ValueError("only byte-pair and unigram models are supported")
        ids = {piece: i for i, piece in enumerate(self.pieces)}
        normal = {piece for piece, kind in zip(self.pieces, self.kinds, strict=True) if kind == NORMAL}
        ranked = sorted(normal, key=lambda piece: (-self.scores[ids[piece]], ids[piece]))
        merges = [
            (piece[:i], piece[i:])
            for piece in ranked
            for i in range(1, len(piece))
            if piece[:i] in normal and piece[i:] in normal
        ]
        unknown = self.pieces[self.unknown]
        return Tokenizer(models.BPE(ids, merges, unk_token=unknown, fuse_unk=True, byte_fallback=fallback))

    def normalizer(self) -> normalizers.Normalizer:
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.single_spaces:
            steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
        return normalizers.Sequence(steps)

    def words_stand_alone(self) -> bool:
        """Whether no piece reaches from one word into the next."""
        return not any(MARKER in piece.lstrip(MARKER) for piece in self.pieces)


class PieceCodec:
    """Encodes and decodes texts in one task."""

    def __init__(self, data: bytes):
        self.model = PieceModel(data)
        self.encoder = self.model.tokenizer()
        plain = not self.model.charsmap and not self.model.single_spaces
        self.normalizer = None if plain else self.model.normalizer()
        self.by_word = self.model.words_stand_alone()
        self.surfaces = [self.surface(i) for i in range(len(self.model.pieces))]
        self.surface_sizes = np.array([len(s) for s in self.surfaces])
        self.begins_word = np.array([piece.startswith(MARKER) for piece in self.model.pieces])
        self.memory = WordMemory(self.encode_words)

    def surface(self, i: int) -> bytes:
        """The text that a piece stands for."""
        piece, kind = self.model.pieces[i], self.model.kinds[i]
        if kind == BYTE:
            return bytes([int(piece[3:5], 16)])
        return {CONTROL: "", UNKNOWN: " \u2047 "}.get(kind, piece.replace(MARKER, " ")).encode()

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and how many each has.

        Words with one space in front are encoded together: a piece that
        begins with a space begins the next word.
        """
        if self.by_word and BYTE in self.model.kinds and all(w[0] == " " != w[1:2] and len(w) > 1 for w in words):
            texts = ["".join(words[i : i + JOINED_WORDS]).replace(" ", MARKER) for i in range(0, len(words), JOINED_WORDS)]
        else:
            texts = [word.replace(" ", MARKER) for word in words]
        encoded = [e.ids for e in self.encoder.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        if len(texts) == len(words):
            return ids, np.array([len(own) for own in encoded])
        return ids, np.diff(np.flatnonzero(self.begins_word[ids]), append=len(ids))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids begin (one more entry than texts)."""
        if self.normalizer:
            texts = [t and self.normalizer.normalize_str(t) for t in column.to_pylist()]
            column = pa.array(texts, pa.string())
        column = pc.replace_substring(column, MARKER, " ")
        if self.model.dummy_prefix:
            column = pc.if_else(pc.equal(column, ""), "", pc.binary_join_element_wise(" ", column, ""))
        words = spaced_words(column, self.by_word)
        return self.memory.ids_of(self.memory.rows(words), words.first)

    def restores(self, column: pa.Array, ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Whether decoding each text's ids gives back the text; null counts as empty.

        Compares lengths and Rabin-Karp hashes of all texts at once.
        """
        sizes = self.surface_sizes[ids]
        decoded = np.frombuffer(b"".join(map(self.surfaces.__getitem__, ids.tolist())), np.uint8)
        ends = np.concatenate([[0], np.cumsum(sizes)])[begins]
        data, bounds = text_bytes(column)
        skipped = np.where((np.diff(ends) > 0) & self.model.dummy_prefix, 1, 0)
        same = np.diff(ends) - skipped == np.diff(bounds)
        return same & (byte_hashes(decoded, ends[:-1] + skipped, ends[1:]) == byte_hashes(data, bounds[:-1], bounds[1:]))

    def decode(self, ids: Iterable[int]) -> str:
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ") if self.model.dummy_prefix else text


@lru_cache(maxsize=1)
def worker_codec(model: Broadcast) -> PieceCodec:
    """The codec that all tasks of a Python worker share, with the words it has met."""
    os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
    return PieceCodec(model.value)


def spaced_words(column: pa.Array, by_word: bool) -> Words:
    """Each text cut before every first space of a run, or whole if ``by_word`` is off."""
    data, bounds = text_bytes(column)
    begins = np.zeros(len(data) + 1, bool)
    if by_word and len(data):
        spaces = data == ord(" ")
        begins[:-1] = spaces
        begins[1:-1] &= ~spaces[:-1]
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, bounds))


def read_model(model_file: str) -> bytes:
    with open(model_file, "rb") as f:
        return f.read()


def with_pieces(
    docs: DataFrame, model_file: str, text: str = "text", name: str = "piece_ids", restored: str | None = None
) -> DataFrame:
    """``docs`` with the ids of each text's pieces in column ``name``, which replaces one of that name.

    Ids are those of the SentencePiece library without begin and end marks.
    ``restored`` names one more column: whether decoding the ids gives back
    the text.  A null or empty text has no ids.  Long texts are encoded whole.
    Every row is kept, repeated rows too; an empty table gives an empty one.
    The model file is read here and sent to the tasks.
    """
    added = [T.StructField(name, T.ArrayType(T.IntegerType()))]
    added += [T.StructField(restored, T.BooleanType())] if restored else []
    docs = docs.drop(*[field.name for field in added])
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(shared)
        for batch in batches:
            for part in slices(batch, text):
                ids, begins = codec.encode(part[text])
                columns = [pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids.astype(np.int32)))]
                if restored:
                    columns.append(pa.array(codec.restores(part[text], ids, begins)))
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *[f.name for f in added]])

    return docs.mapInArrow(encode, T.StructType([*docs.schema.fields, *added]))


def decoder(spark: SparkSession, model_file: str):
    """A function of a column of piece ids that gives the text; null ids give a null text.

    It undoes :func:`with_pieces` for models that keep all white space,
    except that a marker character in a text comes back as a space.
    """
    shared = spark.sparkContext.broadcast(read_model(model_file))

    @F.pandas_udf("string")
    def decode(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = worker_codec(shared)
        for ids in columns:
            yield ids.map(lambda x: None if x is None else codec.decode(x.tolist()))

    return decode


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives back its text."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_pieces(docs, model_file, restored="restored").select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "restored"
    )
