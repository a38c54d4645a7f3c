"""SimHash fingerprints of word shingles, computed over whole texts in numpy."""

import re

import numpy as np
import xxhash

SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
# Hashes tallied at a time: keeps the unpacked bits of a very long text small.
TALLY_ROWS = 1 << 16


def shingle_hashes(text: str, shingle: int) -> np.ndarray:
    """XXH64 of every run of `shingle` words, repeats included, as unsigned integers.

    A text with fewer words gives one hash of all its words; one without words gives none.
    """
    words = WORD.findall(text.encode("utf-8", "replace").translate(LOWER))
    if not words:
        return np.empty(0, np.uint64)
    if len(words) <= shingle:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest, view = xxhash.xxh64_intdigest, memoryview(joined)
    spans = zip(starts[: len(words) - shingle + 1].tolist(), ends[shingle - 1:].tolist())
    return np.fromiter((digest(view[a:b], SEED) for a, b in spans), np.uint64, len(words) - shingle + 1)


def fingerprint(text: str, shingle: int) -> int:
    """The 64-bit SimHash: a bit is 1 when over half of the shingle hashes set it; zero without words."""
    hashes = shingle_hashes(text, shingle)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), TALLY_ROWS):
        part = hashes[at: at + TALLY_ROWS]
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")
