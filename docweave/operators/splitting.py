"""The recursive separator split, run per document inside Python tasks.

Rule (sizes in the units of a length function):

1. Split by the first separator of `\\n\\n`, `\\n`, space, empty that occurs in
   the text (empty means single characters). Cut before each occurrence so
   that the separator starts the next piece, and drop empty pieces.
2. Consecutive pieces shorter than `size` form a run. A longer piece ends the
   run and is split the same way by the later separators, or kept whole when
   none remain. Overlap never crosses runs.
3. Pack each run greedily into a buffer. When the next piece would take the
   summed length above `size`, emit the buffer, then drop pieces from its
   front until the sum is at most `overlap` and the next piece fits.
   Emit the last buffer.
4. Strip Unicode white space from each chunk and drop empty ones.

Lengths are summed per piece, so a chunk measured whole may count slightly
differently with a token-based length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from docweave.functions.text import WHITE_SPACE_CHARS

SEPARATORS = ("\n\n", "\n", " ", "")

LengthFn = Callable[[Sequence[str]], list[int]]


def char_lengths(pieces: Sequence[str]) -> list[int]:
    """Length in code points."""
    return [len(p) for p in pieces]


def _pieces(text: str, separator: str) -> list[str]:
    if separator == "":
        return list(text)
    parts = re.split(f"({re.escape(separator)})", text)
    out = [parts[0]] + [parts[i] + parts[i + 1] for i in range(1, len(parts), 2)]
    return [p for p in out if p]


def _pack(pieces: list[str], lengths: list[int], size: int, overlap: int, out: list[str]) -> None:
    buf: list[int] = []  # indexes into pieces
    head = 0
    total = 0
    for i, n in enumerate(lengths):
        if total + n > size and len(buf) > head:
            _emit("".join(pieces[j] for j in buf[head:]), out)
            while head < len(buf) and (total > overlap or (total + n > size and total > 0)):
                total -= lengths[buf[head]]
                head += 1
        buf.append(i)
        total += n
    if len(buf) > head:
        _emit("".join(pieces[j] for j in buf[head:]), out)


def _emit(chunk: str, out: list[str]) -> None:
    chunk = chunk.strip(WHITE_SPACE_CHARS)
    if chunk:
        out.append(chunk)


def _split(text: str, separators: Sequence[str], size: int, overlap: int, length: LengthFn, out: list[str]) -> None:
    separator, rest = separators[-1], ()
    for i, sep in enumerate(separators):
        if sep == "" or sep in text:
            separator, rest = sep, separators[i + 1 :]
            break
    pieces = _pieces(text, separator)
    lengths = length(pieces)
    run: list[str] = []
    run_lengths: list[int] = []
    for piece, n in zip(pieces, lengths):
        if n < size:
            run.append(piece)
            run_lengths.append(n)
            continue
        if run:
            _pack(run, run_lengths, size, overlap, out)
            run, run_lengths = [], []
        if rest:
            _split(piece, rest, size, overlap, length, out)
        else:
            _emit(piece, out)
    if run:
        _pack(run, run_lengths, size, overlap, out)


def split_recursive(text: str, size: int, overlap: int, length: LengthFn = char_lengths) -> list[str]:
    """Chunks of `text` by the recursive separator rule, in text order."""
    if not 0 <= overlap < size:
        raise ValueError("need 0 <= overlap < size")
    out: list[str] = []
    _split(text, SEPARATORS, size, overlap, length, out)
    return out
