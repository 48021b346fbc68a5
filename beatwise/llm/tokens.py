"""Token ids of whole texts with a public tokenizer, encoding each distinct word once per worker."""

from __future__ import annotations

import functools
import json
import os
from array import array
from collections.abc import Iterator
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beatwise.llm.words import task_batches, text_slices

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

REMEMBERED_WORDS = 400_000
WORDS_AT_ONCE = 1000
# A Latin letter before ASCII signs other than the apostrophe: the signs are tokens of their own.
WORD_AND_SIGNS = r"([a-zß-öø-ÿ])([!-&(-/:-@\[-`{-~]+(?: |$))"
SHORT_LATIN_WORD = "^[a-zß-öø-ÿ]{1,100}$"


class _KnownWords:
    """Words met before and their ids.

    When there are too many, the half that texts have done without for longest is forgotten.
    """

    def __init__(self, tokenizer, suffix: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = tokenizer
        # For Latin words, nothing is left to normalise or split, only to spell in the vocabulary's letters for bytes.
        self.latin = Tokenizer(tokenizer.model)
        self.latin.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.place: dict[str, int] = {}
        self.ids, self.sizes, self.last_use = np.zeros(0, "<u4"), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.uses = 0

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words`` one after another, and how many each has."""
        found = [array("I", self.tokenizer.encode(w, add_special_tokens=False).ids) for w in words]
        return np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found))

    def _encode_latin(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for short Latin words in lower case: they go to the library together, and their last ids tell them apart."""
        ids = np.array(self.latin.encode_batch_fast([words], is_pretokenized=True, add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids])
        return (ids, np.diff(ends, prepend=-1)) if len(ends) == len(words) else self._encode(words)

    def _forget(self) -> None:
        kept = np.zeros(len(self.sizes), bool)
        kept[np.argsort(-self.last_use, kind="stable")[: REMEMBERED_WORDS // 2]] = True
        self.place = {word: i for i, word in enumerate(compress(self.place, kept.tolist()))}
        self.ids = self.ids[np.repeat(kept, self.sizes)]
        self.sizes, self.last_use = self.sizes[kept], self.last_use[kept]

    def places(self, words: pa.Array) -> np.ndarray:
        """Where each of the distinct ``words`` stands in ``sizes``; new ones are encoded and added."""
        if len(self.place) > REMEMBERED_WORDS:
            self._forget()
        texts = words.to_numpy(zero_copy_only=False).tolist()  # ten times as fast as to_pylist for short texts
        place = np.fromiter(map(self.place.get, texts, repeat(-1)), np.int64, len(texts))
        is_new = place < 0
        latin = pc.match_substring_regex(words, SHORT_LATIN_WORD).to_numpy(zero_copy_only=False)
        new: dict[str, int] = {}
        ids, sizes = [self.ids], [self.sizes]
        for chosen, encode in ((is_new & latin, self._encode_latin), (is_new & ~latin, self._encode)):
            added = list(compress(texts, chosen.tolist()))
            place[chosen] = len(self.place) + len(new) + np.arange(len(added))
            new.update(zip(added, place[chosen].tolist()))
            for first in range(0, len(added), WORDS_AT_ONCE):
                more, counts = encode(added[first : first + WORDS_AT_ONCE])
                ids.append(more)
                sizes.append(counts)
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)
        self.place.update(new)
        self.uses += 1
        self.last_use = np.append(self.last_use, np.zeros(len(self.sizes) - len(self.last_use), np.int64))
        self.last_use[place] = self.uses
        return place


class TextEncoder:
    """Ids of texts, equal to those of the library's ``encode`` without added special tokens.

    A vocabulary with an end-of-word suffix drops white space and treats the
    words between it, and signs after a word, on their own.  Texts are then split
    at white space and each distinct word is encoded once and remembered.  Texts
    with special tokens, and all texts for any other vocabulary, go to the library
    whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        config = json.loads(self.tokenizer.to_str())
        apart, together = (self.tokenizer.encode(x, add_special_tokens=False).ids for x in ("a +", "a+"))
        suffix = config["model"].get("end_of_word_suffix")
        self.by_word = bool(suffix) and apart == together
        self.lowers = "Lowercase" in json.dumps(config["normalizer"])
        self.special = [t["content"] for t in config["added_tokens"]]
        self.known = _KnownWords(self.tokenizer, suffix) if self.by_word else None

    def _plain(self, text: str) -> str:
        """``text`` with spaces for line ends, in lower case where that leaves the ids as they are: Latin text."""
        if self.lowers:
            try:
                text.encode("latin-1")
                text = text.lower()
            except UnicodeEncodeError:
                pass
        return text.replace("\n", " ")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        texts = [t or "" for t in texts]
        if not self.by_word:
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [array("I", x.ids).tobytes() for x in found]
        special = {i: t for i, t in enumerate(texts) if any(s in t for s in self.special)}
        if special:
            rest = self.encode(["" if i in special else t for i, t in enumerate(texts)])
            whole = {i: self.tokenizer.encode(t, add_special_tokens=False).ids for i, t in special.items()}
            return [array("I", whole[i]).tobytes() if i in whole else ids for i, ids in enumerate(rest)]
        plain = pa.array([self._plain(t) for t in texts], pa.large_string())
        split = pc.split_pattern(pc.replace_substring_regex(plain, WORD_AND_SIGNS, r"\1 \2"), " ")
        words = split.flatten().dictionary_encode()
        place = self.known.places(words.dictionary)[words.indices.to_numpy()]

        # All known words' ids lie one after another; the texts' ids are gathered from there at once.
        sizes = self.known.sizes
        begins, counts = np.cumsum(sizes) - sizes, sizes[place]
        ends = np.cumsum(counts)
        found = self.known.ids[np.repeat(begins[place] - ends + counts, counts) + np.arange(counts.sum())]
        cuts = np.concatenate([[0], ends])[split.offsets.to_numpy()]
        return [found[first:stop].tobytes() for first, stop in zip(cuts, cuts[1:])]


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, kept for all tasks of a worker."""
    return TextEncoder(path)


def stored_id_type(path: str) -> str:
    """The NumPy type that holds every id of a vocabulary in the fewest bytes, for tables written between steps."""
    return "<u2" if text_encoder(path).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def default_tokenizer() -> str:
    """The vocabulary file used where a job names none: below the folder in TOKENIZER_DIR, on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_texts(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Each batch, which has a column ``text``, in small slices with the ids of their texts."""
    encoder = text_encoder(path)
    for batch in task_batches(batches):
        for part in text_slices(batch):
            yield part, encoder.encode(part.column("text").to_pylist())
