"""What the byte-pair tokenizers share: their file's tables and the byte alphabet."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from pathlib import Path


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in ascending order.
    """
    own = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


@dataclass(frozen=True)
class BpeFile:
    """Vocabulary, merge ranks and special strings of a tokenizer file."""

    vocab: dict[str, int]
    ranks: dict[tuple[str, str], int]
    special: dict[str, int]
    word_end: str

    @classmethod
    def read(cls, path: str) -> BpeFile:
        """Parse a tokenizer file; the path must exist wherever this runs."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pairs = (tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"])
        return cls(model["vocab"], {pair: rank for rank, pair in enumerate(pairs)},
                   {t["content"]: t["id"] for t in spec["added_tokens"]}, model.get("end_of_word_suffix") or "")
