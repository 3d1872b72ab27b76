"""Encode text into the pieces of a SentencePiece BPE model, and decode it, by shortest paths.

The model is compiled into the parts of a weighted transducer:

* the normaliser writes a space as ``▁`` and puts one in front of the text;
* each piece is an arc that reads its characters and writes its id;
* a character without a piece is read by an arc that writes its UTF-8 bytes.

The transducer's state is the last piece written. In the tropical semiring (weights
add along a path, the least path wins) the arc from piece a to piece b weighs
0 if the model's merges turn the joined characters of a and b back into a, b, and
infinity if not. A sequence of pieces is what the merges produce exactly when
each neighbouring pair is, so composing the transducer with a text leaves one path of
finite weight: the model's own encoding. No piece crosses from a word into
the next space, so each distinct word is composed once per task.

A null text has null pieces, an empty one has none. Texts of any length are
taken whole; the composition is linear in their length.
"""

from __future__ import annotations

from array import array
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from freightlens.llm.columns import annotate, struct
from freightlens.llm.memo import Memo

SPACE = "▁"
_BYTES = -1  # state after a character that is written as bytes


class _Endings:
    """Which pieces end at each character, for a text read from left to right.

    What matters of the text so far is its longest end that begins a piece. Each such ending is built when it is first
    met, and at most ``held`` steps between endings are remembered.
    """

    def __init__(self, pieces: dict[str, int], held: int = 200_000):
        self.pieces, self.held = pieces, held
        self.beginnings = {p[:n] for p in pieces for n in range(1, len(p) + 1)}
        self.known: dict[str, _Ending] = {}
        self.start = self.of("")

    def of(self, text: str) -> _Ending:
        while text and text not in self.beginnings:
            text = text[1:]
        if text not in self.known:
            self.known[text] = _Ending(text, self)
        return self.known[text]


class _Ending(dict):
    """The next ending by the character read; ``arcs`` has the length and id of each piece that ends here, longest first."""

    __slots__ = ("text", "endings", "arcs")

    def __init__(self, text: str, endings: _Endings):
        super().__init__()
        self.text, self.endings = text, endings
        self.arcs = tuple((len(text) - i, endings.pieces[text[i:]]) for i in range(len(text)) if text[i:] in endings.pieces)

    def __missing__(self, character: str) -> _Ending:
        found = self.endings.of(self.text + character)
        if self.endings.held > 0:
            self.endings.held -= 1
            self[character] = found
        return found


class PieceTransducer:
    """The compiled transducer of one model, given as the bytes of its file."""

    def __init__(self, model: bytes, pairs_held: int = 300_000, words_held: int = 400_000):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        n = source.get_piece_size()
        self.ids = {}
        self.bytes = [b""] * n
        self.score = {}
        self.byte_id = [0] * 256
        for i in range(n):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                value = int(piece[3:5], 16)
                self.bytes[i], self.byte_id[value] = bytes([value]), i
            elif not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i)):
                self.ids[piece], self.score[piece] = i, source.get_score(i)
                self.bytes[i] = piece.replace(SPACE, " ").encode()
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("a piece of this model runs from a word into the next space")
        self.name = {i: p for p, i in self.ids.items()}
        self.endings = _Endings(self.ids, words_held // 2)
        self.stable: dict[tuple[int, int], bool] = {}
        self.pairs_held = pairs_held
        self.memo = Memo(self.shortest_paths, words_held)

    def merges(self, text: str) -> list[str]:
        """``text`` after the model's merges: the best-scored neighbours first, the leftmost of equals."""
        parts, score = list(text), self.score.get
        while True:
            best, at, left = -inf, 0, ""
            for i, right in enumerate(parts):
                found = score(left + right, -inf) if i else -inf
                if found > best:
                    best, at = found, i
                left = right
            if best == -inf:
                return parts
            parts[at - 1:at + 1] = [parts[at - 1] + parts[at]]

    def follows(self, a: int, b: int) -> bool:
        """Whether the arc from piece ``a`` to piece ``b`` has a finite weight."""
        if a == _BYTES:
            return True
        known = self.stable.get((a, b))
        if known is None:
            if len(self.stable) >= self.pairs_held:
                self.stable.clear()
            left, right = self.name[a], self.name[b]
            known = self.stable[a, b] = self.merges(left + right) == [left, right]
        return known

    def shortest_paths(self, words: list[str]) -> list[bytes]:
        """For each word (spaces written as ``▁``), the ids, as 32-bit numbers, on the one path of finite weight through it.

        Words are taken in order, so that each keeps the states of the
        beginning that it shares with the word before.
        """
        stable, follows = self.stable.get, self.follows
        state, back, read, before, paths = [_BYTES], [0], [self.endings.start], "", {}
        for word in sorted(words):
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del state[shared + 1:], back[shared + 1:], read[shared + 1:]
            ending = read[shared]
            for end, character in enumerate(word[shared:], shared + 1):
                ending = ending[character]
                read.append(ending)
                for length, piece in ending.arcs:
                    last = state[end - length]
                    finite = stable((last, piece))
                    if finite or finite is None and follows(last, piece):
                        state.append(piece)
                        back.append(end - length)
                        break
                else:
                    state.append(_BYTES)
                    back.append(end - 1)
            path, end = [], len(word)
            while end:
                if state[end] == _BYTES:
                    path += [self.byte_id[b] for b in reversed(word[end - 1].encode("utf-8", "surrogatepass"))]
                else:
                    path.append(state[end])
                end = back[end]
            path.reverse()
            paths[word] = array("i", path).tobytes()
            before = word
        return [paths[w] for w in words]

    @staticmethod
    def normalise(text: str) -> list[str]:
        """The text's words, each led by its spaces as ``▁``."""
        if not text:
            return []
        if text[0] != " " and text[-1] != " " and "  " not in text and SPACE not in text:
            return [SPACE + w for w in text.split(" ")]
        words, run = [], SPACE
        for part in text.replace(" ", SPACE).split(SPACE):
            if part:
                words.append(run + part)
                run = ""
            run += SPACE
        return words + [run[:-1]] if len(run) > 1 else words

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        words = [self.normalise(t) for t in texts]
        known = self.memo.of(words)
        return [np.frombuffer(b"".join(map(known.__getitem__, w)), np.int32) for w in words]

    def decode(self, pieces: np.ndarray) -> str:
        """The text of a sequence of ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, pieces.tolist())).decode("utf-8", "replace")[1:]


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", into: str = "encoded",
                  words_held: int = 400_000) -> DataFrame:
    """``docs`` with a struct column ``into``.

    ``pieces`` holds the ids, ``n_pieces`` their number, and ``restored`` tells
    whether decoding them gives the text back. It does unless the text holds
    ``▁`` itself, which the model cannot tell from a space. A task remembers
    ``words_held`` words: fewer take less memory and more time.
    """
    def judge():
        transducer = PieceTransducer(model, words_held=words_held)

        def say(texts: pa.Array) -> pa.StructArray:
            given = texts.to_pylist()
            found = transducer.encode(given)
            restored = [t is not None and transducer.decode(p) == t for t, p in zip(given, found)]
            sizes = np.array([len(p) for p in found], np.int64)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.int32), *found])
            pieces = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat), mask=texts.is_null() if texts.null_count else None)
            return struct(pieces=pieces, n_pieces=sizes, restored=restored)

        return say

    return annotate(docs, judge, "pieces array<int>, n_pieces long, restored boolean", text, into)
