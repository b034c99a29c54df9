"""Subword encoding and decoding with a merge-type SentencePiece model.

Encoding does not replay the merges of a text.  It looks for the one sequence of
pieces in which every neighbouring pair is stable: merging the pair's characters
again gives back the same two pieces.  The search takes the longest piece at each
position (all found in one Aho-Corasick pass), falls back to shorter ones, and
marks positions from which no stable continuation exists in a bitfield, so that
every position is tried once and the work stays linear in the text.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache
from itertools import chain

from pyspark.sql import DataFrame

from lakeaudit.llm.batches import map_texts
from lakeaudit.llm.remembered import Remembered

SPACE = "▁"
LETTER = "[A-Za-zÀ-ɏ]"
SIGN = r"\x00-@\[-`{-\x7f"  # ASCII characters other than letters
SIGN_IN_LINE = r"\x00-\x09\x0b-@\[-`{-\x7f"
LETTER_THEN_SIGN = re.compile(f"{LETTER}[{SIGN}]")
OTHER_THEN_SPACE = re.compile(f"[^{SPACE}]{SPACE}")
# Signs up to a line's end; a word that a sign or space ends, with what precedes it;
# else all up to the next space.
UNIT = re.compile(
    f"[{SIGN_IN_LINE}]*+\\n"
    f"|{SPACE}*+[{SIGN_IN_LINE}]*+{LETTER}++(?![^{SIGN}{SPACE}])"
    f"|{SPACE}*+[^{SPACE}]+|{SPACE}+"
)
WHOLE = re.compile(r".+", re.DOTALL)


class PieceEncoder:
    """Encodes text exactly as the model's own library does, without begin or end ids."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        sp = self.library
        self._ids, self._scores, self._bytes, self._text = {}, {}, {}, {}
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self._bytes[int(piece[3:5], 16)] = i
            elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                self._ids[piece], self._scores[piece], self._text[i] = i, sp.get_score(i), piece
        self._unknown = sp.unk_id()
        self._automaton = ahocorasick.Automaton()
        for piece, i in self._ids.items():
            self._automaton.add_word(piece, (i, len(piece)))
        self._automaton.make_automaton()
        self._characters = {c for piece in self._ids for c in piece if c in self._ids}
        # Where no piece spans a kind of boundary, text may be cut there: the parts
        # are encoded alone and frequent ones are remembered.
        cuttable = not any(LETTER_THEN_SIGN.search(p) or OTHER_THEN_SPACE.search(p) for p in self._ids)
        cuttable = cuttable and "\n" not in self._characters
        self._unit = UNIT if cuttable else WHOLE
        self._stable: dict[int, bool] = {}
        self._decimals = [str(i) for i in range(sp.get_piece_size())]
        self._lengths = [len(self._text.get(i, "")) for i in range(sp.get_piece_size())]
        self._shorter = [self._ids_prefix(i) for i in range(sp.get_piece_size())]
        self.forget_words()

    def forget_words(self) -> None:
        self._units = Remembered(self._encode_unit)

    def encode(self, text: str) -> list[int]:
        units = self._unit.findall(self.library.normalize(text))
        return list(chain.from_iterable(map(self._units.__getitem__, units)))

    def joined(self, ids: list[int]) -> str:
        """Ids as decimals with commas between them."""
        return ",".join(map(self._decimals.__getitem__, ids))

    def decode(self, batch: list[list[int]]) -> list[str]:
        return self.library.decode(batch, num_threads=1) if batch else []

    def _encode_unit(self, unit: str) -> tuple[int, ...]:
        if self._characters.issuperset(unit):
            return tuple(self._encode_run(unit))
        ids: list[int] = []
        start = 0
        for at, c in enumerate(unit):
            if c not in self._characters:
                ids += self._encode_run(unit[start:at]) if at > start else []
                ids += self._encode_unknown(c)
                start = at + 1
        ids += self._encode_run(unit[start:]) if start < len(unit) else []
        return tuple(ids)

    def _encode_unknown(self, c: str) -> list[int]:
        if not self._bytes:
            return [self._unknown]
        return [self._bytes[b] for b in c.encode("utf-8", "surrogatepass")]

    def _encode_run(self, run: str) -> list[int]:
        """Backtracking search over a run of characters that the vocabulary holds."""
        end = len(run)
        longest = [0] * end
        for last, (piece, length) in self._automaton.iter(run):
            longest[last - length + 1] = piece  # later matches at a start are longer
        lengths, shorter, known = self._lengths, self._shorter, self._stable
        out: list[int] = []
        at, before, piece = 0, -1, longest[0]
        # As long as the longest pieces go together, there is nothing to try.
        while known.get(before << 24 | piece):
            out.append(piece)
            at += lengths[piece]
            if at == end:
                return out
            before, piece = piece, longest[at]
        failed = bytearray(end // 8 + 1)
        while True:
            while piece >= 0:
                after = at + lengths[piece]
                if not failed[after >> 3] >> (after & 7) & 1:
                    stable = known.get(before << 24 | piece)
                    if stable or stable is None and self._is_stable(before, piece):
                        break
                piece = shorter[piece]
            if piece >= 0:
                out.append(piece)
                if after == end:
                    return out
                at, before, piece = after, piece, longest[after]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= lengths[before]
                piece = shorter[out.pop()]
                before = out[-1] if out else -1

    def _ids_prefix(self, piece: int) -> int:
        """The longest other piece that begins this one, or -1."""
        text = self._text.get(piece, "")
        return next((self._ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self._ids), -1)

    def _is_stable(self, left: int, right: int) -> bool:
        """Whether merging the characters of both pieces again gives these two pieces."""
        pair = [self._text[i] for i in (left, right) if i >= 0]
        found = self._merge("".join(pair)) == pair
        if len(self._stable) >= 250_000:
            self._stable.clear()
        self._stable[left << 24 | right] = found
        return found

    def _merge(self, text: str) -> list[str]:
        """The model's merges on a short text: best score first, then leftmost."""
        parts, scores = list(text), self._scores
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]


@lru_cache(1)
def shared_encoder(model: bytes) -> PieceEncoder:
    """One encoder per process, so that later tasks know which pieces go together."""
    return PieceEncoder(model)


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; by default the 32k piece model in the tokenizer folder."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def encode_documents(docs: DataFrame, model: bytes, with_ids: bool = False) -> DataFrame:
    """Encode and decode every whole text.

    Returns per input row ``doc_id``, ``n_tokens``, ``ids_sha256`` (digest of the
    comma-joined decimal ids) and ``decoded_sha256``, and ``ids`` if asked for.  A
    null text counts as empty: no ids and an empty decoded text.  Repeated rows give
    repeated results; columns other than ``doc_id`` and ``text`` are ignored.  The
    model travels with the tasks, so executors need no file.
    """

    def make():
        encoder = shared_encoder(model)
        encoder.forget_words()

        def encode(texts: list[str]) -> dict:
            found = [encoder.encode(t) for t in texts]
            return {
                "n_tokens": [len(ids) for ids in found],
                "ids_sha256": [_digest(encoder.joined(ids)) for ids in found],
                "decoded_sha256": [_digest(t) for t in encoder.decode(found)],
                "ids": found if with_ids else None,
            }

        return encode

    columns = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, make, columns + (", ids array<int>" if with_ids else ""))
