"""Cutting text where a byte-level BPE tokenizer always starts a new piece."""

from __future__ import annotations

import re

# White space before a space: there the space belongs to a longer run, which stays together.
_RUN = re.compile(r"\s ")


def cut_at_spaces(text: str) -> bool:
    """Whether ``text`` may be cut at each of its spaces: none follows other white space."""
    return _RUN.search(text) is None


def space_chunks(text: str) -> list[str] | None:
    """``text`` cut at its spaces, or None where a space follows other white space.

    Byte-level BPE attaches a single space to the word after it and never merges across that
    point. So the tokens of the text are those of the first chunk, then those of each other
    chunk with its space in front; chunks repeat far more often than texts.
    """
    return text.split(" ") if cut_at_spaces(text) else None
