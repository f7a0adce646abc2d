"""URL filtering with wildcard allow and block rules, matched simultaneously by a bit-parallel automaton.

Each rule character is one bit in a state vector of 64-bit words. One Shift-And step per URL byte
advances all rules together, and ``*`` is a self-loop that keeps a bit set. There is no backtracking, so
no rule or URL can trigger pathological matching: the cost is the URL length times the total rule length
divided by 64. Each step is vectorized over a batch of URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, regexp_extract, translate

from account_pulse.llm.tasks import distribute_package, text_of

ALLOW, BLOCK = "allow", "block"

# Maximum total rule length. At 64 bytes of masks per character, this limits the broadcast to 32 MB.
MAX_RULE_BYTES = 500_000

# Sentinel bytes that never occur in UTF-8. Wildcards do not match _END_OF_HOST.
_START, _END_OF_HOST = b"\xfe", b"\xff"
_WILDCARD_BYTES = range(0xFF)
_FIRST_OF_CHARACTER = [*range(0x80), *range(0xC0, 0xF8)]
_REST_OF_CHARACTER = range(0x80, 0xC0)
_STATE_WORDS_PER_BATCH = 2**20
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``.

    In both fields, ``*`` matches any number of characters and ``?`` exactly one. If several rules match,
    the highest ``priority`` wins. Ties go to the rule with the most literal characters, then to block
    rules, then to the first one listed.
    """

    verdict: str
    host: str
    path: str = ""
    priority: int = 0

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path


class WildcardAutomaton:
    """Shift-And automaton that finds the first matching rule for each URL."""

    def __init__(self, rules: Sequence[UrlRule]) -> None:
        # Input hosts get a leading dot, so the "*." prefix matches both the host itself and its subdomains.
        patterns = [
            _START
            + b"*."
            + rule.host.encode().lower()
            + _END_OF_HOST
            + rule.path.encode()
            + b"*"
            for rule in rules
        ]
        if (total_bytes := sum(map(len, patterns))) > MAX_RULE_BYTES:
            raise ValueError(
                f"the rules have {total_bytes} bytes; at most {MAX_RULE_BYTES} can be sent to every task"
            )
        num_words = total_bytes // 64 + 1
        self._enters = np.zeros((256, num_words), np.uint64)
        self._stays = np.zeros((256, num_words), np.uint64)
        accept_bits, bit = [], -1
        for pattern in patterns:
            for symbol in pattern:
                bit += symbol != ord("*")
                word, mask = bit // 64, np.uint64(1 << bit % 64)
                if symbol == ord("*"):
                    self._stays[_WILDCARD_BYTES, word] |= mask
                elif symbol == ord("?"):
                    self._enters[_FIRST_OF_CHARACTER, word] |= mask
                    self._stays[_REST_OF_CHARACTER, word] |= mask
                else:
                    self._enters[symbol, word] |= mask
            accept_bits.append(bit)
        self._last_words, self._last_bits = np.divmod(
            np.array(accept_bits, np.uint64), np.uint64(64)
        )

    def first_fits(self, hosts: Sequence[str], paths: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching rule for each canonical URL, or the rule count if none matches."""
        urls = [
            b"." + host.encode() + _END_OF_HOST + path.encode()
            for host, path in zip(hosts, paths)
        ]
        longest_first = np.argsort([-len(url) for url in urls])
        rule_indices = np.empty(len(urls), np.int64)
        batch_size = max(1, _STATE_WORDS_PER_BATCH // (16 * self._enters.shape[1]))
        for start in range(0, len(urls), batch_size):
            batch_indices = longest_first[start : start + batch_size]
            rule_indices[batch_indices] = self._run([urls[i] for i in batch_indices])
        return rule_indices

    def _run(self, urls: list[bytes]) -> np.ndarray:
        lengths = np.array([len(url) for url in urls])
        offsets = np.cumsum(lengths) - lengths
        url_bytes = np.frombuffer(b"".join(urls), np.uint8)
        states = np.tile(self._enters[_START[0]], (len(urls), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            symbols = url_bytes[offsets[:num_active] + position]
            state = states[:num_active]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state[:] = (shifted & self._enters[symbols]) | (
                state & self._stays[symbols]
            )
        accepted = (states[:, self._last_words] >> self._last_bits) & np.uint64(1)
        return np.pad(accepted, [(0, 0), (0, 1)], constant_values=1).argmax(axis=1)


def canonicalize_url(url_col: Column | str = "url") -> tuple[Column, Column]:
    """Extract the host and path of a URL. Both are empty if the URL is null or has no ``://``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path
    extends from there to the next ``?`` or ``#``, with case preserved.
    """
    host, path = (
        regexp_extract(text_of(url_col), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()), path


def url_verdict(
    rules: Sequence[UrlRule], url_col: Column | str = "url", default: str = ALLOW
) -> Column:
    """Return a struct of each URL's ``host`` and ``path``, the winning ``rule``, its ``priority`` and the ``verdict``.

    If no rule matches (e.g. ``rules`` is empty, or the URL is null and all rules are literal), the rule and
    priority are null and the verdict is ``default``. URLs are never truncated, and identical URLs get the
    same result.
    """

    def precedence_key(rule: UrlRule) -> tuple:
        return (
            -rule.priority,
            -sum(char not in "*?" for char in str(rule)),
            rule.verdict != BLOCK,
        )

    spark = SparkSession.active()
    distribute_package(spark)
    rules = sorted(rules, key=precedence_key)
    outcomes = [(str(rule), rule.priority, rule.verdict) for rule in rules] + [
        (None, None, default)
    ]
    broadcast_rules = spark.sparkContext.broadcast(
        (WildcardAutomaton(rules), list(zip(*outcomes)))
    )

    @arrow_udf("host string, path string, rule string, priority int, verdict string")
    def match_urls(hosts, paths):
        automaton, columns = broadcast_rules.value
        rule_indices = automaton.first_fits(hosts.to_pylist(), paths.to_pylist())
        matched = (
            pa.array(values, arrow_type).take(rule_indices)
            for values, arrow_type in zip(columns, ("string", "int32", "string"))
        )
        return pa.StructArray.from_arrays(
            [hosts, paths, *matched], ["host", "path", "rule", "priority", "verdict"]
        )

    return match_urls(*canonicalize_url(url_col))
