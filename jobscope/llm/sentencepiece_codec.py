"""Encoding and decoding with SentencePiece models on the tokenizers library.

The model file is read as a protocol buffer and rebuilt from its parts: the
normaliser, the marker that stands for a space, the pieces with their scores,
and the byte pieces for characters outside the vocabulary. Unigram models use
the scores as they are; in BPE models the scores order the merges.

Batches of whole texts are encoded by the library's threads. The two libraries
break ties between merges of one piece differently, which shows in runs of one
character (`=====`); such texts are encoded by SentencePiece itself.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_pb2
from tokenizers import Tokenizer, models, normalizers

from jobscope.llm.text import map_rows

SPACE = "▁"
#: Texts that the library's threads share at a time.
BATCH_TEXTS = 256

_RUN = re.compile(r"(.)\1{3}", re.DOTALL)


class SentencePieceCodec:
    """A SentencePiece model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        proto = model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.rules = proto.normalizer_spec
        self.charsmap = (normalizers.Precompiled(self.rules.precompiled_charsmap)
                         if self.rules.precompiled_charsmap else None)
        pieces = [(p.piece, p.score) for p in proto.pieces]
        self.tokenizer = Tokenizer(_model(proto.trainer_spec, pieces))
        self.authority = SentencePieceProcessor(model_proto=model)
        self.bytes_of = [
            bytes([int(p.piece[1:-1], 16)]) if p.type == p.BYTE
            else b"" if p.type == p.CONTROL
            else " ⁇ ".encode() if p.type == p.UNKNOWN
            else p.piece.replace(SPACE, " ").encode() for p in proto.pieces]

    def normalise(self, text: str) -> str:
        """The text as the model sees it, with markers for spaces."""
        if self.charsmap:
            text = self.charsmap.normalize_str(text)
        if self.rules.remove_extra_whitespaces:
            text = re.sub(" {2,}", " ", text.strip(" "))
        if text and self.rules.add_dummy_prefix:
            text = " " + text
        return text.replace(" ", SPACE)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of every text; none for an empty text."""
        plain = ["" if _RUN.search(t) else self.normalise(t) for t in texts]
        runs = [i for i, t in enumerate(texts) if t and not plain[i]]
        out = [e.ids for e in self.tokenizer.encode_batch_fast(plain, add_special_tokens=False)]
        for i, ids in zip(runs, self.authority.encode([texts[i] for i in runs], num_threads=1)):
            out[i] = ids
        return out

    def differing(self, texts: list[str]) -> list[int]:
        """Positions of the texts that SentencePiece encodes otherwise."""
        expected = self.authority.encode(texts, num_threads=1)
        return [i for i, (a, b) in enumerate(zip(self.encode(texts), expected)) if a != b]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.rules.add_dummy_prefix and text.startswith(" ") else text


def _model(trainer, pieces: list[tuple[str, float]]) -> models.Model:
    if trainer.model_type == trainer.UNIGRAM:
        return models.Unigram(pieces, trainer.unk_id, trainer.byte_fallback)
    if trainer.model_type != trainer.BPE:
        raise ValueError("Only unigram and BPE models are supported")
    ids = {piece: i for i, (piece, _) in enumerate(pieces)}
    merges = sorted(
        (-score, ids[piece[:i]], ids[piece[i:]], piece[:i], piece[i:])
        for piece, score in pieces for i in range(1, len(piece)) if piece[:i] in ids and piece[i:] in ids)
    return models.BPE(ids, [m[3:] for m in merges], unk_token=pieces[trainer.unk_id][0],
                      fuse_unk=True, byte_fallback=trainer.byte_fallback)


@lru_cache(maxsize=2)
def _codec(model: bytes) -> SentencePieceCodec:
    return SentencePieceCodec(model)


def read_model(path: str) -> bytes:
    """A model file on the driver; its bytes travel to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_documents(
    docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", carried: Sequence[str] = ()
) -> DataFrame:
    """Per row of `docs`: the key, `n_tokens`, `token_ids`, `lossless`: whether decoding gives the text back, and the `carried` columns.

    Null and empty texts have no tokens. Texts are encoded whole; what looks
    like a control symbol is ordinary text.
    """
    def convert(columns):
        codec = _codec(model)
        keys, texts, *others = columns.values()
        for start in range(0, len(keys), BATCH_TEXTS):
            part = [t or "" for t in texts[start : start + BATCH_TEXTS]]
            for k, t, ids, *more in zip(keys[start:], part, codec.encode(part), *(c[start:] for c in others)):
                yield k, len(ids), ids, codec.decode(ids) == t, *more

    names = [f"carried_{i}" for i in range(len(carried))]
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), *[F.col(c).alias(n) for c, n in zip(carried, names)])
    kind = docs.schema[key].dataType.simpleString()
    kinds = "".join(f", {n} {docs.schema[c].dataType.simpleString()}" for c, n in zip(carried, names))
    return map_rows(rows, f"key {kind}, n_tokens long, token_ids array<int>, lossless boolean{kinds}", convert).withColumnsRenamed(
        {"key": key} | dict(zip(names, carried)))


def decode_documents(tokens: DataFrame, model: bytes, key: str = "doc_id", ids: str = "token_ids") -> DataFrame:
    """Per row of `tokens`: the key and the decoded `text`; null ids give an empty text."""
    def convert(columns):
        codec = _codec(model)
        for k, row in zip(columns["key"], columns["ids"]):
            yield k, codec.decode(row or [])

    rows = tokens.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    return map_rows(rows, f"key {tokens.schema[key].dataType.simpleString()}, text string", convert).withColumnRenamed("key", key)
