"""Byte-pair encoding of whole texts inside a Spark task."""

from __future__ import annotations

import json

import numpy as np

# How byte-level vocabularies split a text before merging: contractions, then
# letters, digits or other signs with the space before them, then white space.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def byte_alphabet() -> dict[str, int]:
    """The letters with which tokenizer files write bytes: printable ones stand for themselves, the rest follow from 256."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class TextEncoder:
    """Token ids by a byte-level BPE vocabulary.

    ``model`` is the content of a ``tokenizer.json`` file whose ids follow its
    merges, so workers need no copy of the file. Strings of special tokens
    count as ordinary text.
    """

    def __init__(self, model: str):
        import tiktoken

        loaded, byte = json.loads(model), byte_alphabet()
        special = {t["content"] for t in loaded.get("added_tokens", [])}
        ranks = {bytes(byte[c] for c in token): i for token, i in loaded["model"]["vocab"].items()
                 if token not in special}
        self.spaced = [i for token, i in ranks.items() if token.startswith(b" ")]  # ids that begin with a space
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids as unsigned 32-bit numbers."""
        return self.encoding.encode_to_numpy(text, disallowed_special=())
