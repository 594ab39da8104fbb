"""Encode texts into the ids of a SentencePiece BPE model, and decode them.

Merging pairs in the order of their scores has a useful property: whether two neighbouring tokens can stand
side by side depends on the two alone. So for each prefix of a text there is exactly one last token, the one
that ends there and may follow the last token of the prefix before it. An automaton over the vocabulary
finds all tokens that end at a character, the pair test picks the right one, and the ids are read off
backwards from the end. The work is linear in the length of the text.

No token reaches from a word into what follows it, so texts are cut there and the ids of frequent words are
kept.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from runledger.llm.texts import packed_texts, record_batch, row_and

_SPACE = "▁"
_MAX_KEPT = 400_000
#: White space with the word after it, and within it runs of Latin letters and what stands between them.
_WORDS = re.compile(f"{_SPACE}+[^{_SPACE}]*")
_PARTS = re.compile(f"{_SPACE}*(?:[A-Za-zÀ-ɏ]+|[^A-Za-zÀ-ɏ{_SPACE}]+)|{_SPACE}+")


def _kept(known: dict[str, list[int]], key: str, make: Callable[[str], list[int]]) -> list[int]:
    """``make(key)``, remembered for short keys while there is room."""
    ids = known.get(key)
    if ids is None:
        ids = make(key)
        if len(known) >= _MAX_KEPT:
            known.clear()
        if len(key) <= 32:
            known[key] = ids
    return ids


class PieceEncoder:
    """Encoder and decoder for one model, given as the bytes of its file.

    Handles BPE models that leave texts as they are apart from white space marks: no Unicode normalisation,
    a space put before each text, byte pieces for unknown characters. Others are refused.
    """

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        if self.model.encode("a  ½ b ", out_type=str, add_bos=False, add_eos=False)[0][0] != _SPACE or (
            self.model.decode(self.model.encode("½  Ω ")) != "½  Ω "
        ):
            raise ValueError("only models without text normalisation and with a leading space are supported")
        size = self.model.get_piece_size()
        special = (self.model.is_control, self.model.is_unknown, self.model.is_byte)
        self.ids = {self.model.id_to_piece(i): i for i in range(size) if not any(f(i) for f in special)}
        self.scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.characters = {c for piece in self.ids for c in piece}
        self.found = ahocorasick.Automaton()
        for piece in self.characters.union(self.ids):
            self.found.add_word(piece, piece)
        self.found.make_automaton()
        if not all(map(_PARTS.fullmatch, self.ids)):
            raise ValueError("only models whose pieces do not reach across the ends of words are supported")
        self.pairs: dict[tuple[str, str], bool] = {}
        self.kept_words: dict[str, list[int]] = {}
        self.kept_parts: dict[str, list[int]] = {}

    def _merge(self, text: str) -> list[str]:
        """Merge the best pair, the first of equals, until no two neighbours form a piece."""
        parts = list(text)
        while True:
            joined = [(self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not joined:
                return parts
            at = -max(joined)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether the text of both tokens is encoded as these two; remembered in ``pairs``."""
        if len(self.pairs) >= _MAX_KEPT:
            self.pairs.clear()
        fits = self.pairs[left, right] = self._merge(left + right) == [left, right]
        return fits

    def _pieces(self, text: str) -> list[str]:
        """The tokens of a text, by the unique last token of each prefix."""
        last: list[str | None] = [""] + [None] * len(text)
        if not self.characters.issuperset(text):
            last[1:] = [None if c in self.characters else c for c in text]
        pairs = self.pairs
        for end, piece in self.found.iter(text):
            if last[end + 1] is None and (before := last[end + 1 - len(piece)]) is not None:
                fits = not before or pairs.get((before, piece))
                if fits or fits is None and self._may_follow(before, piece):
                    last[end + 1] = piece
        out, end = [], len(text)
        while end:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def _part_ids(self, part: str) -> list[int]:
        ids: list[int] = []
        for piece in self._pieces(part):
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.byte_ids[b] for b in piece.encode()]
        return ids

    def _word_ids(self, word: str) -> list[int]:
        """The ids of a word with the white space before it."""
        return [i for part in _PARTS.findall(word) for i in _kept(self.kept_parts, part, self._part_ids)]

    def encode(self, text: str) -> list[int]:
        """The ids of a text, without begin and end ids."""
        if not text:
            return []
        marked = _SPACE + text.replace(" ", _SPACE)
        if _SPACE * 2 in marked or marked.endswith(_SPACE):
            words = [w[1:] for w in _WORDS.findall(marked)]
        else:
            words = marked[1:].split(_SPACE)
        out: list[int] = []
        known = self.kept_words
        for word in words:
            out += known.get(word) or _kept(known, word, lambda w: self._word_ids(_SPACE + w))
        return out

    def forget(self) -> None:
        """Drop what was remembered of earlier texts."""
        for known in (self.pairs, self.kept_words, self.kept_parts):
            known.clear()

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


_encoders: dict[bytes, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for each worker process and model, so that its kept words serve all tasks."""
    key = sha256(model).digest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def read_model(path: str) -> bytes:
    """The bytes of a model file on the machine that starts the job; tasks get them with the code."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text", forget: bool = False) -> DataFrame:
    """All rows of ``docs`` as the struct ``row``, with the ``ids`` of the text and the text ``decoded`` from them.

    Null and empty texts have no ids and decode to the empty text. Repeated rows are encoded one by one, and
    an empty table gives an empty result. Python workers remember the ids of words from task to task; with
    ``forget`` they drop them after each task, which leaves more memory to other steps of the same job.
    """
    packed = docs.select(F.struct("*").alias("row"))
    schema = pa.schema([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [encoder.encode((t or b"").decode()) for t in packed_texts(part, text_col)]
                new = record_batch(schema, [ids, [encoder.decode(x) for x in ids]])
                yield pa.RecordBatch.from_arrays([part.column("row"), *new.columns], names=["row", *schema.names])
        if forget:
            encoder.forget()

    return packed.mapInArrow(run, row_and(packed, "ids array<int>, decoded string"))
