"""Token ids of whole texts, from the vocabulary files of public tokenizers."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np

from driftwood.llm.workers import held

#: A Latin word before white space or a sentence mark, or else all up to the next white space.  The tokenizers cut
#: texts at these places too, so byte-pair merges never cross a chunk's borders.
WORD = r"[A-Za-zÀ-ÖØ-öø-ɏ]+(?=[\s.,;:!?]|$)|\S+"
#: Characters that are white space to Python but not to the tokenizers; texts with them are encoded in one go.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Chunks whose ids a worker remembers before it starts afresh.
REMEMBERED = 1_200_000
#: Characters of text that are looked up together, so that new words reach the tokenizer in large batches.
GROUP_CHARS = 1_000_000
#: New words that the tokenizer gets as one input.
ENCODED_TOGETHER = 1_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts as the tokenizer in ``path`` does, looking up words that it has met before."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        blank_counts = self._encode([" a"]) != self._encode(["a"])
        self.chunks = re.compile(rf"\s*(?:{WORD})|\s+" if blank_counts else WORD).findall
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text by itself.  Texts are handed over in groups, which costs less than one by one."""
        groups = [texts[i:i + ENCODED_TOGETHER] for i in range(0, len(texts), ENCODED_TOGETHER)]
        out = []
        for group, x in zip(groups, self.tokenizer.encode_batch(groups, is_pretokenized=True, add_special_tokens=False)):
            ids = np.array(x.ids, "<u4").tobytes()
            ends = np.cumsum(np.bincount(np.array(x.word_ids, int), minlength=len(group))) * 4
            out += [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]
        return out

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for null."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, whole = self.known, [i for i, text in enumerate(texts) if SEPARATORS.search(text)]
        chunks = [self.chunks(text) for text in texts]
        ids = [list(map(known.get, c)) for c in chunks]
        gaps = [[i for i, x in enumerate(found) if x is None] for found in ids]
        new = list({c[i] for c, missing in zip(chunks, gaps) for i in missing})
        known.update(zip(new, self._encode(new)))
        for c, found, missing in zip(chunks, ids, gaps):
            for i in missing:
                found[i] = known[c[i]]
        out = list(map(b"".join, ids))
        for i in whole:
            out[i] = self._encode([texts[i]])[0]
        return out


def encoder(path: str) -> TextEncoder:
    """This Python worker's encoder for the tokenizer in ``path``."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return held(("encoder", path), lambda: TextEncoder(path))
