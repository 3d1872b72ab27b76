"""Count the tokens of texts under a word-level BPE vocabulary without tokenizing them.

Most words of a text are vocabulary entries. For a vocabulary of whole words
it can be proved once, before any text is read, which strings the tokenizer
turns into exactly one token when they stand alone (``whole_tokens``). A text is then
cut into words, each word into the tokenizer's pre-tokens; those in the proven
set count one, and only the others go through the tokenizer's merges. These are
called directly: the words are normalized and cut already, and encoding each
pre-token as a text of its own costs several times as much. Each
distinct word is counted once per task.

Words can be counted apart because no pre-token of the supported tokenizers
crosses white space. White space itself has no tokens. Texts with the four
control characters that Python, but not the tokenizer, takes for white space,
and words with letters outside the Latin blocks, are left to the tokenizer whole.

A null or empty text has 0 tokens. Repeated rows are counted each by itself,
and other columns pass through untouched.
"""

from __future__ import annotations

import os
import re
import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from freightlens.llm.columns import annotate, struct
from freightlens.llm.memo import Memo

#: The pre-tokens of the vocabulary, as its definition states them; letters and digits are Unicode's.
PRE_TOKEN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
_SEPARATORS = tuple("\x1c\x1d\x1e\x1f")
_LATIN_END = "Ͱ"
#: Numbers that are neither letters nor decimal digits, such as ½ and ², which \w and \d class differently.
_ODD_NUMBER = re.compile("[\xb2\xb3\xb9\xbc-\xbe]")


def whole_tokens(tokenizer, end_of_word: str = "</w>") -> frozenset[str]:
    """The strings that ``tokenizer`` encodes, when they stand alone, as one token."""
    words = [w[:-len(end_of_word)] for w in tokenizer.get_vocab() if w.endswith(end_of_word)]
    merge = tokenizer.model.tokenize
    return frozenset(w for w in words if w.isascii() and w and PRE_TOKEN.fullmatch(w) and len(merge(w)) == 1)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte of a text in the vocabulary."""
    from tokenizers.pre_tokenizers import ByteLevel

    text = "".join(map(chr, range(0xD800)))
    [(letters, _)] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(text)
    return dict(zip(text.encode(), letters))


class TokenCounter:
    """Token counts of texts, equal to those of the tokenizer defined in ``definition`` (its JSON text)."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or "(?!)")  # (?!) is found nowhere
        self.whole = whole_tokens(self.tokenizer)
        self.merge, self.letters = self.tokenizer.model.tokenize, byte_letters()
        self.memo = Memo(self.solve)

    def encoded(self, texts: list[str]) -> list[int]:
        """Token counts by the whole tokenizer."""
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def merged(self, part: str) -> int:
        """Token count of one pre-token."""
        return len(self.merge(part.encode().decode("latin-1").translate(self.letters)))

    def solve(self, words: list[str]) -> list[int]:
        counts, rest = [0] * len(words), []
        for i, word in enumerate(words):
            if not word.isascii() and (max(word) >= _LATIN_END or _ODD_NUMBER.search(word)) or self.special.search(word):
                rest.append(i)
                continue
            for part in PRE_TOKEN.findall(unicodedata.normalize("NFC", word).lower()):
                counts[i] += 1 if part in self.whole else self.merged(part)
        for i, n in zip(rest, self.encoded([words[i] for i in rest])):
            counts[i] = n
        return counts

    def count(self, texts: list[str | None]) -> list[int]:
        odd = [i for i, t in enumerate(texts) if t and any(c in t for c in _SEPARATORS)]
        words = [t.split() if t else [] for t in texts]
        for i in odd:
            words[i] = []
        known = self.memo.of(words)
        counts = [sum(map(known.__getitem__, w)) for w in words]
        for i, n in zip(odd, self.encoded([texts[i] for i in odd])):
            counts[i] = n
        return counts


def count_tokens(docs: DataFrame, definition: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_bytes`` (UTF-8) and ``n_tokens`` of each text."""
    def judge():
        counter = TokenCounter(definition)

        def say(texts: pa.Array) -> pa.StructArray:
            return struct(n_bytes=pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                          n_tokens=pa.array(counter.count(texts.to_pylist()), pa.int64()))

        return say

    return annotate(docs, judge, "n_bytes long, n_tokens long", text, into)
