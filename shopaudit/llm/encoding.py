"""Fast exact token ids: each different word of a batch of texts is encoded once.

The tokenizers library spends most of its time on normalising and splitting, and natural
text repeats its words.  Where a tokenizer's own rules never let a token cross the gap
between two words, a text's ids are the ids of its words in a row.  Texts are cut into words,
and put together from the words' ids, as whole columns.  Words of letters alone go through the
merges directly, thousands in a call; the others go through the whole tokenizer.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A worker remembers up to so many words that are not letters alone, at about 250 bytes a word.
TABLE_WORDS = 200_000
# Longer words are not remembered.
WORD_CHARS = 100
# Bytes of text that are cut into words together.
GROUP_BYTES = 8 << 20
# Words in one line of text given to the library; longer lines cost more per word.
LINE_WORDS = 50

# A space between two white-space characters (or before the end) belongs to a longer run
# of white space, which a byte-level tokenizer takes as one token.
_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
_INNER_SPACE = rf"{_SPACE} (?:{_SPACE}|$)"

# Signs that end a word after a letter or digit: no token holds them and the letter.  ``_CUT``
# marks them.  The letters are Latin and Cyrillic ones that no normalisation turns into a letter and a mark.
_LETTER = r"[0-9A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}\x{400}-\x{481}]"
_LAST_SIGNS = rf"({_LETTER})([.,;:!?*$#&%]+)( |$)"
_CUT = "\x01"

# Stands between new words when many are encoded in one call.
_MARK = "~"


def _gap_rule(spec: dict) -> str:
    """How words may be cut apart: ``dropped`` if white space is no token, ``leading`` if a
    space belongs to the word after it, ``none`` if nothing is known."""
    if any(t.get("lstrip") or t.get("rstrip") or re.search(r"\s", t["content"])
           for t in spec.get("added_tokens") or []):
        return "none"
    pre = spec.get("pre_tokenizer") or {}
    if pre.get("type") == "ByteLevel" and pre.get("use_regex") and not pre.get("add_prefix_space"):
        return "none" if spec.get("normalizer") else "leading"
    first = (pre.get("pretokenizers") or [{}])[0]
    pattern = (first.get("pattern") or {}).get("Regex", "")
    if (first.get("type") == "Split" and first.get("invert") and first.get("behavior") == "Removed"
            and pattern.endswith(r"[^\s\p{L}\p{N}]+")):
        return "dropped"
    return "none"


def _letter_bytes() -> dict[str, int]:
    """How byte-level vocabularies write bytes: printable ones as their Latin-1 letter, the
    others in order as letters from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)).difference(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class LetterWords:
    """Ids of words made of letters alone, many in one call of the tiktoken library.

    That library merges by token number.  It gives the same ids as a vocabulary file's list of
    merges where their results are numbered in the order of the list.
    """

    def __init__(self, model: dict, leading: bool):
        import tiktoken
        self.leading, suffix = leading, model.get("end_of_word_suffix") or ""
        vocab, letters = model["vocab"], _letter_bytes()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        merged = [vocab[a.removesuffix(suffix) + b if suffix else a + b] for a, b in pairs]
        first = merged[0]
        self.usable = (leading != bool(suffix) and merged == sorted(set(merged))
                       and len(vocab) - len(merged) - first < 10)
        if not self.usable:
            return
        ranks = {}
        for token, k in vocab.items():
            if k < first or k <= merged[-1]:
                stem = token.removesuffix(suffix) if suffix else token
                ranks[bytes(letters[x] for x in stem) + b"\0" * (stem != token)] = k
        # A zero byte stands for the end of a word; a space opens one.
        self.coder = tiktoken.Encoding("words", pat_str=r" [^ ]+" if leading else r"[^\x00]+\x00",
                                       mergeable_ranks=ranks, special_tokens={})
        self.edge = np.zeros(max(ranks.values()) + 1, bool)
        self.edge[[k for b, k in ranks.items() if (b[:1] == b" " if leading else b[-1:] == b"\0")]] = True

    def fits(self, words: pa.Array) -> np.ndarray:
        """Which words this class may encode: the tokenizer neither cuts nor rewrites them."""
        fits = pc.and_(pc.utf8_is_alpha(words), pc.less(pc.binary_length(words), WORD_CHARS))
        if not self.leading:
            same = pc.and_(pc.equal(pc.utf8_lower(words), words), pc.equal(pc.utf8_normalize(words, "NFC"), words))
            fits = pc.and_(fits, pc.or_(pc.string_is_ascii(words), same))
        return fits.to_numpy(zero_copy_only=False)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each word has."""
        if not words:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        text = " " + " ".join(words) if self.leading else "\0".join(words).lower() + "\0"
        ids = self.coder.encode_to_numpy(text, disallowed_special=())
        edges = np.flatnonzero(self.edge[ids])
        return ids, np.diff(edges, append=len(ids)) if self.leading else np.diff(edges, prepend=-1)


def text_groups(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of a column that hold a bounded amount of text, or one text each."""
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + GROUP_BYTES, "right")))
        yield texts.slice(start, end - start)
        start = end


class WordEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.gaps = _gap_rule(spec)
        self.letters = None if self.gaps == "none" else LetterWords(spec["model"], self.gaps == "leading")
        self.known: dict[str, bytes] = {}
        mark = self.tokenizer.encode(f"a {_MARK}", add_special_tokens=False).ids[1:]
        self.mark = mark[0]
        if len(mark) > 1 or not (self.letters and self.letters.usable):
            self.gaps = "none"

    def _library(self, texts: list[str]) -> list[bytes]:
        return [np.asarray(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _meet(self, words: list[str]) -> None:
        """Add words to the table.

        A call of the whole tokenizer costs far more than a word, so words go in lines,
        separated by a mark that none of them contains.
        """
        if len(self.known) > TABLE_WORDS:
            self.known = {}
        space = " " if self.gaps == "leading" else ""
        lined, rest = [], []
        for word in words:
            if word not in self.known:
                plain = word.removeprefix(space)
                fits = word == space + plain and plain.strip() == plain != "" and _MARK not in word
                (lined if fits else rest).append(word)
        lines = [lined[i:i + LINE_WORDS] for i in range(0, len(lined), LINE_WORDS)]
        between = f" {_MARK}" if space else f" {_MARK} "
        for line, packed in zip(lines, self._library(["".join(word + between for word in x) for x in lines])):
            ends = np.flatnonzero(np.frombuffer(packed, "<u4") == self.mark).tolist()
            for word, start, end in zip(line, [0, *(e + 1 for e in ends)], ends, strict=False):
                self.known[word] = packed[4 * start:4 * end]
        self.known.update(zip(rest, self._library(rest)))

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Cut a column of texts into words whose ids in a row are the ids of the text.

        Returns the different words, the number of the word at every place, and the first
        place of each text (with the end as one more).  Texts are cut at spaces, and before
        signs that end a word.  Where nothing allows a cut, a text is one word.
        """
        whole = pc.match_substring(texts, _CUT)
        if self.gaps == "none":
            whole = pc.is_valid(texts)
        elif self.gaps == "leading":
            inner = pc.match_substring_regex(texts, _INNER_SPACE)
            whole = pc.or_(whole, inner)
        flat = pc.if_else(whole, "", texts)
        if self.gaps == "dropped":
            flat = pc.replace_substring(flat, "\n", " ")
        lists = pc.split_pattern(pc.replace_substring_regex(flat, _LAST_SIGNS, rf"\1 {_CUT}\2\3"), " ")
        coded, starts = lists.flatten().dictionary_encode(), lists.offsets.to_numpy()
        words, places = coded.dictionary, coded.indices.to_numpy()
        signs = pc.starts_with(words, _CUT)
        extra = pa.array([], words.type)
        if self.gaps != "dropped":
            # Only words after a space start with it; a text's first word does not.
            places = places.copy()
            firsts, place = np.unique(places[starts[:-1]], return_inverse=True)
            places[starts[:-1]] = len(words) + place
            extra = words.take(pa.array(firsts))
            words = pc.if_else(signs, words, pc.binary_join_element_wise("", words, " "))
        words = pc.utf8_ltrim(words, _CUT)
        whole = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if len(whole):
            places = places.copy()
            places[starts[whole]] = len(words) + len(extra) + np.arange(len(whole))
        return pa.concat_arrays([words, extra, texts.take(pa.array(whole))]), places, starts

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the words that ``split`` gave: all ids, each word's first place and number."""
        space = self.gaps == "leading"
        plain = pc.utf8_ltrim(words, " ") if space else words
        quick = self.letters.fits(plain) if self.gaps != "none" else np.zeros(len(words), bool)
        if space:
            quick &= pc.equal(pc.binary_length(words), pc.add(pc.binary_length(plain), 1)).to_numpy(zero_copy_only=False)
        sizes = np.zeros(len(words), np.int64)
        ids, sizes[quick] = self.letters.encode(plain.filter(pa.array(quick)).to_pylist())
        others = words.filter(pa.array(~quick)).to_pylist()
        self._meet([w for w in others if len(w) <= WORD_CHARS])
        long = [w for w in others if len(w) > WORD_CHARS]
        packed = self.known | dict(zip(long, self._library(long))) if long else self.known
        parts = [packed[w] for w in others]
        sizes[~quick] = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        begins = np.zeros(len(words), np.int64)
        begins[quick] = np.cumsum(sizes[quick]) - sizes[quick]
        begins[~quick] = len(ids) + np.cumsum(sizes[~quick]) - sizes[~quick]
        return np.concatenate([ids, np.frombuffer(b"".join(parts), "<u4")]), begins, sizes

    def _group(self, texts: pa.Array) -> list[bytes]:
        words, places, starts = self.split(texts)
        ids, begins, sizes = self.word_ids(words)
        taken = sizes[places]
        ends = np.cumsum(taken)
        ids = ids[np.repeat(begins[places] - ends + taken, taken) + np.arange(ends[-1])].astype("<u4", copy=False)
        cuts = np.concatenate([[0], ends])[starts].tolist()
        return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        return [ids for group in text_groups(column) for ids in self._group(group)]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.tokenizer.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
