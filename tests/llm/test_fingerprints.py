"""Document fingerprints against a plain version that hashes one passage after the other."""

import math
import re
import struct

import xxhash

from railstar.llm import fingerprints


def _passages(text):
    first, *others = text.split(" ")
    cut = first + "".join(
        (" " if xxhash.xxh64_intdigest(word.encode(), 42) % 8 else "\n") + word for word in others)
    return re.split(r"\n+|(?<=[.!?])\s+", cut)


def _fingerprint(text):
    """Number of passages, and the entries in the order of the hexadecimal form."""
    hashes = []
    for passage in _passages(text):
        seeds = [xxhash.xxh64_intdigest(struct.pack("<i", i), 42) for i in range(2)]
        hashes.append([xxhash.xxh64_intdigest(passage.encode(), seed) for seed in seeds])
    return len(hashes), [sum(h[i] >> bit & 1 for h in hashes)
                         for i in range(2) for low in range(32) for bit in (low + 32, low)]


def _likeness(a, b):
    (n, x), (m, y) = a, b
    x, y = [2 * e - n for e in x], [2 * e - m for e in y]
    size = math.sqrt(sum(e * e for e in x) * sum(e * e for e in y))
    dot = sum(p * q for p, q in zip(x, y))
    return 1.0 if a == b else max(0.0, min(1.0, dot / size)) if size else 0.0


def _read(fingerprint):
    return int(fingerprint[:16], 16), [
        int(fingerprint[i:i + 4], 16) for i in range(16, len(fingerprint), 4)]


def test_fingerprints_and_likeness_equal_a_plain_version(spark, tmp_path):
    texts = {
        1: "One short line. Another one! And a third?\n\nA second paragraph of the same text.",
        2: "words without any stop " * 40,
        3: None,
        4: "A second paragraph of the same text. One short line. Another one! And a third?",
        5: "ä ö  å\n \n x. ", 6: "ab", 7: "ab",
        8: " ".join(f"word{i}" for i in range(3000)),
    }
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(
        f"{tmp_path}/docs")
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(
        spark.read.parquet(f"{tmp_path}/docs")).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        text, following = text or "", texts[doc_id % len(texts) + 1] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        row, own = found[doc_id], _fingerprint(text)
        assert _read(row.fingerprint) == own
        assert _read(row.edited_fingerprint) == _fingerprint(edited)
        assert math.isclose(row.near_edited, _likeness(own, _fingerprint(edited)), abs_tol=1e-9)
        assert math.isclose(row.near_next, _likeness(own, _fingerprint(following)), abs_tol=1e-9)
