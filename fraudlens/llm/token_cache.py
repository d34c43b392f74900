"""Tokenising whole texts through a cache of their words.

No pre-token of a byte-pair vocabulary reaches from the end of a word into the next space or line
break, so the ids of a text are the ids of its words put together, each with what stands before it. A batch of texts is
cut into words and these are counted off in Arrow, so that Python sees each different word of a batch once.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

#: Splits text for byte-level vocabularies: contractions, words, numbers, symbols, white space.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space or line break inside or at the end of a run of white space, whose pre-token would be cut apart, and the sign of a text's first word.
_WHITE = r"\t-\r\x1c-\x20\x{85}\p{Z}"
_UNSAFE = rf"[{_WHITE}][ \n](?:[{_WHITE}]|\z)|\x00"
#: Longer chunks are not remembered.
_LONGEST = 64


class ChunkCache:
    """Ids of texts as little-endian unsigned 32-bit integers.

    ``encode`` turns a list of strings into one ``bytes`` of ids each. About ``limit`` chunks are
    remembered at most: when the newer half is full, it replaces the older one.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 800_000):
        self._encode, self._half, self._known, self._older = encode, limit // 2, {}, {}
        self._marks: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        known, older, marked, fresh, marks = self._known, self._older, [], set(), set()
        for word in words:
            if word in older:
                known[word] = older[word]
                continue
            bare = word.rstrip(punctuation)
            if len(bare) == len(word) or not bare[-1:].isalnum():
                fresh.add(word)
                continue
            # Marks behind a letter or digit are a pre-token of their own.
            after = word[len(bare):]
            marked.append((word, bare, after))
            if after not in self._marks:
                marks.add(after)
            if bare in older:
                known[bare] = older[bare]
            elif bare not in known:
                fresh.add(bare)
        if len(self._marks) > 10_000:
            marks.update(after for _, _, after in marked)
            self._marks.clear()
        # The first word of a text or line has no space before it.
        known.update(zip(fresh, self._encode([x[1:] if x[:1] == "\0" else x if x[:1] == "\n" else f" {x}" for x in fresh])))
        self._marks.update(zip(marks, self._encode(list(marks))))
        for word, bare, after in marked:
            known[word] = known[bare] + self._marks[after]

    def ids(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a null text has none."""
        if len(self._known) > self._half:
            self._known, self._older = {}, self._known
        texts = pc.fill_null(texts, "")
        unsafe = pc.match_substring_regex(texts, _UNSAFE)
        marked = pc.binary_join_element_wise("\0", pc.if_else(unsafe, "", texts), "")
        split = pc.split_pattern(pc.replace_substring(marked, "\n", " \n"), " ")
        words = split.flatten().dictionary_encode()
        different, known = words.dictionary.to_pylist(), self._known
        self._learn([x for x in different if x not in known])
        found = list(map(known.__getitem__, different))
        for long in words.dictionary.filter(pc.greater(pc.utf8_length(words.dictionary), _LONGEST)).to_pylist():
            del known[long]
        # Where the ids of each different word start and how many they are; then the same for all words in order.
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        start = np.cumsum(size) - size
        word = words.indices.to_numpy()
        through = np.cumsum(size[word])
        at = np.arange(through[-1] if len(through) else 0) + np.repeat(start[word] - through + size[word], size[word])
        flat = np.frombuffer(b"".join(found), "<u4")[at].tobytes()
        ends = 4 * np.append(0, through)[split.offsets.to_numpy() - split.offsets[0].as_py()]
        ids = [flat[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        whole = pc.indices_nonzero(unsafe).to_pylist()
        for n, own in zip(whole, self._encode([texts[n].as_py() for n in whole])):
            ids[n] = own
        return ids


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


@lru_cache(maxsize=4)
def library_cache(path: str, limit: int = 1_000_000) -> ChunkCache:
    """A cache over the tokenizer file ``path`` of the tokenizers library; one per worker.

    It remembers about ``limit`` chunks, at 200 bytes or so each. Strings of special tokens in
    a text are encoded as ordinary text.
    """
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        steps = json.load(file)["pre_tokenizer"]
    split = next((s for s in steps.get("pretokenizers", []) if s["type"] == "Split"), None)
    pieces = regex.compile(split["pattern"]["Regex"] if split else BYTE_LEVEL_PATTERN).findall
    normalise, tokenise, letters = tokenizer.normalizer, tokenizer.model.tokenize, _byte_letters()
    lowers = normalise is not None and normalise.normalize_str("A") == "a"
    space = letters[32] if pieces(" a") == [" a"] else ""

    def encode(chunks: list[str]) -> list[bytes]:
        out = []
        for chunk in chunks:
            if lowers and chunk.isascii():
                chunk = chunk.lower()
            elif normalise is not None:
                chunk = normalise.normalize_str(chunk)
            if chunk[:1] == " " and chunk[1:].isalpha() and chunk.isascii():  # one pre-token, in letters that stand for themselves
                ids = [t.id for t in tokenise(space + chunk[1:])]
            else:
                ids = [t.id for piece in pieces(chunk) for t in tokenise(piece.encode("utf-8", "replace").decode("latin-1").translate(letters))]
            out.append(array("I", ids).tobytes())
        return out

    return ChunkCache(encode, limit)
