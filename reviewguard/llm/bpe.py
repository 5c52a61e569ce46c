"""Byte-level BPE encoding and decoding with the ``tokenizers`` library.

A byte-level vocabulary writes each byte as one printable character.  Encoding
maps text to token ids and, through the byte lengths of the tokens, to the
character at which each token starts.  Decoding reverses the byte table, so
characters whose bytes are split over several tokens come back whole.

BPE works on one match of the split pattern at a time, here called a piece.  Most
pieces repeat, so each worker merges a piece once and looks it up afterwards.  A piece
never holds white space after another kind of character, so a long text can be
cut before such white space without changing its ids.
"""

from __future__ import annotations

import base64
import itertools
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from reviewguard.llm.frames import pieces

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Letters, numbers and white space up to U+024F, and all white space.
_LETTER, _NUMBER, _SPACE = "A-Za-zªµºÀ-ÖØ-öø-\u024f", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
_SPACES = _SPACE + r"\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BEFORE_SPACE = re.compile(f"[^{_SPACES}](?=[{_SPACES}])")

#: The split pattern for Latin text with usual punctuation, which the faster engine knows, and for other
#: scripts and symbols of which every library knows alike which are letters and numbers.
_SPLITS = (
    (
        re.compile(r"[\0-\u024f\u2010-\u2027\u2030-\u205e\u20a0-\u20bf]*"),
        re.compile(
            f" ?[{_LETTER}]+| ?[{_NUMBER}]+|'(?:s|t|re|ve|m|ll|d)| ?[^{_SPACE}{_LETTER}{_NUMBER}]+"
            f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
        ),
    ),
    (
        re.compile(r"[\0-\u06ff\u2000-\u2bff\u3000-\u30ff\u4e00-\u9fcc\uac00-\ud7a3\U0001f300-\U0001faff]*"),
        regex.compile(SPLIT_PATTERN),
    ),
)

#: Bounds on a worker's table of pieces and on the text that is split at once.
CACHED_PIECES = 300_000
KEPT_PIECES = 100_000
CACHED_LENGTH = 64
SEGMENT = 1 << 16
#: Texts whose new pieces are merged together.
TEXTS_TOGETHER = 128
_TOGETHER = 64
_BETWEEN = "\0"  # no byte is written as this character


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = itertools.count(0x100)
    return [chr(b if b in own else next(spare)) for b in range(256)]


def tokenizer_json(path: str) -> str:
    """A tokenizer definition from a ``.json`` file or a ``.tiktoken`` rank file."""
    if not path.endswith(".tiktoken"):
        with open(path, encoding="utf-8") as file:
            return file.read()
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    table = byte_characters()
    written = {token: "".join(table[b] for b in token) for token in ranks}
    merges = [
        (ranks[token], ranks[token[:cut]], written[token[:cut]], written[token[cut:]])
        for token in ranks
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    model = models.BPE(
        vocab={written[token]: rank for token, rank in ranks.items()},
        merges=[(left, right) for _, _, left, right in sorted(merges)],
        ignore_merges=True,
    )
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


class ByteBpe:
    """Encodes texts to ids and decodes ids to bytes."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.token_bytes[number] = bytes(byte_of[c] for c in token)
        self.lengths = np.array([len(t) for t in self.token_bytes], np.int64)
        # The split pattern is applied apart from the merges, so that a piece is merged once.
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.tokenizer.pre_tokenizer = pre_tokenizers.Split(_BETWEEN, "removed")
        self.characters = dict(enumerate(byte_characters()))
        self.known: dict[str, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        """The matches of the split pattern in a text."""
        for known, split in _SPLITS:
            if known.fullmatch(text):
                return split.findall(text)
        return [text[first:last] for _, (first, last) in self.split(text)]

    def _merge(self, pieces: list[str]) -> None:
        """Adds the ids of pieces, in little-endian bytes, to the table."""
        written = [piece.encode().decode("latin-1").translate(self.characters) for piece in pieces]
        parts = [_BETWEEN.join(written[start : start + _TOGETHER]) for start in range(0, len(pieces), _TOGETHER)]
        found = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in found])
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum(list(map(len, written)))) + 1
        data, last = ids.tobytes(), 0
        for piece, cut in zip(pieces, (4 * ends).tolist()):
            self.known[piece] = data[last:cut]
            last = cut

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        short = [self._pieces(text) if len(text) <= SEGMENT else [] for text in texts]
        self._learn(itertools.chain.from_iterable(short))
        for text, pieces in zip(texts, short):
            data = map(self.known.__getitem__, pieces) if len(text) <= SEGMENT else self._segments(text)
            yield np.frombuffer(b"".join(data), np.uint32)
        if len(self.known) > CACHED_PIECES:
            self.forget()

    def _segments(self, text: str) -> Iterator[bytes]:
        """Ids of a long text, segment by segment."""
        start = 0
        while start < len(text):
            cut = _BEFORE_SPACE.search(text, start + SEGMENT)
            end = cut.end() if cut else len(text)
            pieces = self._pieces(text[start:end])
            self._learn(pieces)
            yield from map(self.known.__getitem__, pieces)
            start = end

    def _learn(self, pieces: Iterable[str]) -> None:
        if new := list(set(pieces).difference(self.known)):
            self._merge(new)

    def forget(self) -> None:
        """Leaves only the pieces met first, most of which are frequent.

        Workers outlive their tasks, so a task calls this when it ends.
        """
        some = itertools.islice(self.known.items(), KEPT_PIECES)
        self.known = {piece: ids for piece, ids in some if len(piece) <= CACHED_LENGTH}

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))

    def starts(self, text: str, ids: np.ndarray) -> np.ndarray:
        """For each id, the index of the character that holds its first byte."""
        data = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        return character[np.cumsum(self.lengths[ids]) - self.lengths[ids]]


@lru_cache(maxsize=2)
def codec(definition: str) -> ByteBpe:
    """This worker's codec for a tokenizer definition."""
    return ByteBpe(definition)


@lru_cache(maxsize=2)
def token_table(definition: str) -> list[bytes]:
    """The bytes of each token, for workers that only decode and so need no tokenizer."""
    return ByteBpe(definition).token_bytes


def encode_texts(docs: DataFrame, definition: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, token ids and the character at which each token starts.

    A null text counts as empty and has no tokens.  Rows that repeat an id stay apart, and
    other columns are not read.  A token that starts inside a character has that
    character's index.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches):
        bpe = codec(shared.value)
        for batch in pieces(batches, TEXTS_TOGETHER):
            texts = batch.column(1).fill_null("").to_pylist()
            ids = list(bpe.encode(texts))
            starts = [bpe.starts(text, x) for text, x in zip(texts, ids)]
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(ids), _lists(starts)], ["id", "ids", "starts"])
        bpe.forget()

    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = plain.schema["id"].dataType.simpleString()
    coded = plain.mapInArrow(encode, f"id {kind}, ids array<int>, starts array<int>")
    return coded.withColumnRenamed("id", id_col)


def decode_ids(coded: DataFrame, definition: str, *, ids_col: str = "ids", to: str = "decoded") -> DataFrame:
    """``coded`` with the bytes that its token ids stand for; null ids give null."""
    shared = coded.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        token, numbers, at = token_table(shared.value).__getitem__, ids.flatten().to_numpy(), 0
        texts: list[bytes | None] = []
        for length in pc.list_value_length(ids).to_pylist():  # one text's ids at a time as Python numbers
            texts.append(None if length is None else b"".join(map(token, numbers[at : at + length].tolist())))
            at += length or 0
        return pa.array(texts, pa.binary())

    return coded.withColumn(to, decode(ids_col))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).astype(np.int32)))
