"""Token ids of whole texts with a byte-level BPE vocabulary."""

from __future__ import annotations

import re
from array import array
from pathlib import Path

#: How byte-level BPE vocabularies of this family cut a text before merging.
PRETOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_SPACE = re.compile(r"\s{1000}")


class TextEncoder:
    """Encodes texts to the ids that ``tokenizers`` gives for the same vocabulary file.

    The ids come as little-endian bytes, four to an id, or two with ``wide`` off. With
    ``special`` off, a special token's spelling in a text is ordinary text, so the
    ids never include the special token itself. Texts go through the faster library
    ``tiktoken``, except for those with special tokens or with long runs of white space, on which its pattern
    search fails. Nothing is remembered between texts.
    """

    def __init__(self, path: str, wide: bool = True, special: bool = True):
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = not special
        self.typecode = "I" if wide else "H"
        added = {t.content: i for i, t in self.whole.get_added_tokens_decoder().items()}
        letters = _byte_letters()
        ranks = {
            bytes(letters[c] for c in token): i
            for token, i in self.whole.get_vocab(with_added_tokens=False).items()
            if token not in added
        }
        self.plain = tiktoken.Encoding("plain", pat_str=PRETOKEN, mergeable_ranks=ranks, special_tokens={})
        self.special = list(added) if special else []

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` without special tokens added, as bytes."""
        if any(token in text for token in self.special) or LONG_SPACE.search(text):
            ids = self.whole.encode(text, add_special_tokens=False).ids
        else:
            ids = self.plain.encode_ordinary(text)
        return array(self.typecode, ids).tobytes()


def text_encoder(path: str, wide: bool = True, special: bool = True) -> TextEncoder:
    """A new encoder. It takes about 40 MB, which a task frees with it."""
    if not Path(path).is_file():
        raise FileNotFoundError(f"no tokenizer file at {path}")
    return TextEncoder(path, wide, special)


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level BPE vocabulary."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
