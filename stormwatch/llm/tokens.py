"""Token ids of whole texts with a byte-level BPE vocabulary file."""

from __future__ import annotations

import functools
import os
import re
import string
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space is followed by a non-space character here, so the vocabulary's own
# split rule always starts a new piece at that space and the parts of a text
# can be encoded one by one.
_WORD_START = re.compile(r" (?=\S)")
_OTHER_SPACE = re.compile(r" (?:\s|\Z)")
# A line feed between two other characters is a piece of its own.
_LINE_START = re.compile(r"\n(?=\S)(?<=\S\n)")

# Distinct words remembered per process; the memory is emptied beyond it.
REMEMBERED_WORDS = 1_000_000

# Printable stand-ins that byte-level vocabularies use for the bytes of UTF-8.
_PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_STAND_INS = {byte: 0x100 + k for k, byte in enumerate(sorted(set(range(256)).difference(_PLAIN)))}

SENTENCE_ENDS = frozenset(".!?…。！？\n")


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file below ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_PARTS = pa.large_list(pa.large_string())


def _parts(text: str) -> list[str]:
    """``text`` cut before its words: without the space before a word, but with the line feed."""
    parts = _WORD_START.split(text)
    return [p for part in parts for p in ([part] if " " in part else _LINE_START.sub(" \n", part).split(" "))]


class TextEncoder:
    """Encodes texts exactly as the tokenizer does, but each distinct word once."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}

    def _ids(self, pieces: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (e.ids for e in found)]

    def _learn_letters(self, new: list[str]) -> None:
        """Remember the ids of words that are all letters."""
        space, line = chr(_STAND_INS[0x20]), chr(_STAND_INS[0x0A])
        stand_ins = " ".join(new).encode().decode("latin-1").translate(_STAND_INS).split(space)
        tokenize, words, line_end = self.tokenizer.model.tokenize, self.words, self._ids(["\n"])[0]
        for word, signs in zip(new, stand_ins):
            begins_line = signs.startswith(line)
            ids = [t.id for t in tokenize(signs[1:] if begins_line else space + signs)]
            packed = struct.pack(f"<{len(ids)}I", *ids)
            words[word] = line_end + packed if begins_line else packed

    def _learn(self, new: list[str]) -> None:
        """Remember the ids of words, each taken with the space or line feed before it.

        The space is left out of a word's name here, the line feed is not.
        """
        words, tails = self.words, self.tails
        letters_only, ended, others = set(), [], []
        for word in new:
            # Letters and the signs behind them are separate pieces.
            letters = word.rstrip(string.punctuation)
            if not letters.removeprefix("\n").isalpha():
                others.append(word)
                continue
            if letters not in words:
                letters_only.add(letters)
            if len(letters) < len(word):
                ended.append(word)
        if letters_only:
            self._learn_letters(list(letters_only))
        for word in ended:
            letters = word.rstrip(string.punctuation)
            tail = word[len(letters):]
            if tail not in tails:
                tails[tail] = self._ids([tail])[0]
            words[word] = words[letters] + tails[tail]
        words.update(zip(others, self._ids([w if w.startswith("\n") else " " + w for w in others])))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """One array of unsigned 32-bit ids per text; null and empty give none."""
        if not texts:
            return []
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
            self.tails.clear()
        # Texts with further white space at a space are split by the slower rule and come last.
        spaced = [k for k, t in enumerate(texts) if t and _OTHER_SPACE.search(t)]
        plain = sorted(set(range(len(texts))).difference(spaced))
        parts = pa.concat_arrays([
            pc.split_pattern(pa.array([_LINE_START.sub(" \n", texts[k] or "") for k in plain], type=pa.large_string()), " ").cast(_PARTS),
            pa.array([_parts(texts[k]) for k in spaced], type=_PARTS),
        ])
        bounds, flat = parts.offsets.to_numpy(), parts.flatten()
        later = np.ones(len(flat), dtype=bool)
        later[bounds[:-1]] = False
        found = flat.filter(pa.array(later)).dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        pieces = list(map(self.words.get, distinct))
        new = [k for k, piece in enumerate(pieces) if piece is None]
        self._learn([distinct[k] for k in new])
        for k in new:
            pieces[k] = self.words[distinct[k]]
        code = np.empty(len(flat), dtype=np.int32)
        code[later] = found.indices.to_numpy()
        code[bounds[:-1]] = np.arange(len(distinct), len(distinct) + len(texts))
        pieces += self._ids(flat.take(pa.array(bounds[:-1])).to_pylist())
        found = pa.array(pieces, type=pa.large_binary()).take(pa.array(code))
        ids = np.frombuffer(found.buffers()[2] or b"", dtype="<u4")
        stops = (np.frombuffer(found.buffers()[1], dtype=np.int64)[bounds[1:]] // 4).tolist()
        out: list[np.ndarray] = [ids] * len(texts)
        for k, begin, stop in zip(plain + spaced, [0, *stops], stops):
            out[k] = ids[begin:stop]
        return out

    @functools.cached_property
    def ends_sentence(self) -> np.ndarray:
        """For each id: whether its text closes a sentence or a line."""
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        texts = (self.tokenizer.decode([i], skip_special_tokens=False) for i in range(size))
        return np.array([bool(t) and (t.rstrip(" \"')]")[-1:] or " ") in SENTENCE_ENDS for t in texts])


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The process's encoder for a vocabulary file, loaded once."""
    return TextEncoder(path)
