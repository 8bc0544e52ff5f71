"""Web address rules looked up in a sorted digest array.

A rule is a host and a path prefix, such as ``example.org/en/``. It fits its host, every
subdomain, and every path that starts with its path. The rules' 64-bit digests are kept
sorted in a file that each worker maps into memory, so that only the pages a search touches
are read. All rule strings that could fit an address are hashed and found by one vectorised
binary search, and each hit is confirmed against the stored string.
"""

from __future__ import annotations

import functools
import re
import tempfile

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from forecastle.llm.common import per_text, text_rows

ALLOW, BLOCK = "allow", "block"
# The packed rules travel to every worker, so their size is checked.
MAX_INDEX_BYTES = 256 << 20
UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of an address; both empty without a ``://``."""
    if not url or "://" not in url:
        return "", ""
    rest = re.split(r"[?#]", url.split("://", 1)[1], maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(UPPER_TO_LOWER), slash + path


class RuleIndex:
    """Rules packed as bytes: sorted digests, verdicts, string offsets, then the strings."""

    def __init__(self, packed: bytes):
        file = tempfile.TemporaryFile()  # unnamed: it goes when the worker ends
        file.write(packed)
        file.flush()
        n, n_depths, n_lengths = map(int, np.frombuffer(packed, "<u8", 3))
        at = 24

        def part(dtype: str, count: int) -> np.ndarray:
            nonlocal at
            size = np.dtype(dtype).itemsize * count
            array = np.memmap(file, dtype, "r", at, (count,)) if count else np.empty(0, dtype)
            at += size
            return array

        self.host_depths = part("<u8", n_depths).tolist()
        self.path_lengths = part("<u8", n_lengths).tolist()
        self.digests = part("<u8", n)
        self.offsets = part("<u8", n + 1)
        self.blocks = part("u1", n)
        self.strings = part("u1", int(self.offsets[-1]))

    @staticmethod
    def pack(rules: list[tuple[str, str]]) -> bytes:
        """``rules``: (rule, verdict) pairs, such as ``("example.org/en/", "block")``."""
        found: dict[bytes, str] = {}
        for rule, verdict in rules:
            if verdict not in (ALLOW, BLOCK) or "/" not in rule:
                raise ValueError(f"not a rule: {rule!r}, {verdict!r}")
            host, _, path = rule.partition("/")
            key = f"{host.translate(UPPER_TO_LOWER)}/{path}".encode()
            if found.setdefault(key, verdict) != verdict:
                raise ValueError(f"{rule!r} is both allowed and blocked")
        order = sorted((xxhash.xxh64_intdigest(key), key) for key in found)
        parts = [key.decode().partition("/") for key in found]
        depths = sorted({host.count(".") + 1 for host, _, _ in parts})
        lengths = sorted({len(path) + 1 for _, _, path in parts})
        packed = b"".join(
            [
                np.array([len(order), len(depths), len(lengths), *depths, *lengths], "<u8").tobytes(),
                np.array([d for d, _ in order], "<u8").tobytes(),
                np.cumsum([0] + [len(key) for _, key in order], dtype="<u8").tobytes(),
                np.array([found[key] == BLOCK for _, key in order], "u1").tobytes(),
                b"".join(key for _, key in order),
            ]
        )
        if len(packed) > MAX_INDEX_BYTES:
            raise ValueError(f"the rules take {len(packed)} bytes; at most {MAX_INDEX_BYTES} are sent to workers")
        return packed

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The position of each key among the rules, or -1."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, keys), "<u8", len(keys))
        at = np.searchsorted(self.digests, digests)
        found = np.full(len(keys), -1)
        inside = np.flatnonzero(at < len(self.digests))
        for k in inside[self.digests[at[inside]] == digests[inside]]:
            i = int(at[k])
            while i < len(self.digests) and self.digests[i] == digests[k]:  # digests can collide
                if self.strings[self.offsets[i] : self.offsets[i + 1]].tobytes() == keys[k]:
                    found[k] = i
                    break
                i += 1
        return found

    def candidates(self, host: str, path: str) -> list[bytes]:
        """Every string that would fit as a rule and has the shape of one of the rules."""
        if not host or not path:
            return []
        labels = host.split(".")
        hosts = [".".join(labels[-n:]) for n in self.host_depths if n <= len(labels)]
        return [f"{h}{path[:n]}".encode() for h in hosts for n in self.path_lengths if n <= len(path)]


@functools.lru_cache(maxsize=4)
def _open_index(packed: bytes) -> RuleIndex:
    return RuleIndex(packed)


def filter_urls(
    pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """One row per input row: ``id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``.

    Of several rules that fit, the longest decides. Addresses that no rule fits get ``default``.
    A null address, or one without ``://``, has an empty host and path, which no rule fits.
    Repeated rows are judged one by one; further columns are ignored.
    """
    packed = RuleIndex.pack(rules)

    def judge(urls: list[str]) -> dict[str, pa.Array]:
        index = _open_index(packed)
        parts = [split_url(url) for url in urls]
        keys, owners = [], []
        for row, (host, path) in enumerate(parts):
            own = index.candidates(host, path)
            keys += own
            owners += [row] * len(own)
        hits = index.find(keys)
        rule: list[str | None] = [None] * len(urls)
        verdict = [default] * len(urls)
        longest = [0] * len(urls)
        for k in np.flatnonzero(hits >= 0):
            row = owners[k]
            if len(keys[k]) > longest[row]:
                longest[row] = len(keys[k])
                rule[row] = keys[k].decode()
                verdict[row] = BLOCK if index.blocks[hits[k]] else ALLOW
        return {
            "host": pa.array([host for host, _ in parts], pa.string()),
            "path": pa.array([path for _, path in parts], pa.string()),
            "rule": pa.array(rule, pa.string()),
            "verdict": pa.array(verdict, pa.string()),
        }

    return per_text(text_rows(pages, id_col, url_col), "host string, path string, rule string, verdict string", judge)
