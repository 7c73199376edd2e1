"""Front coding and longest common prefix (LCP) aware merging for sorted runs of strings.

The merge uses the LCP loser tree of Bingmann, Eberle and Sanders, "Engineering Parallel String
Sorting" (2017).
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import Any

# (string, LCP length with the previous string, payload)
RunEntry = tuple[bytes, int, Any]

_EXHAUSTED = (b"", -1, None)


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the length of the longest common prefix, assuming the first `known` bytes match."""
    end = min(len(a), len(b))
    difference = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (difference.bit_length() + 7) // 8


def front_code(strings: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """Return each sorted string's LCP length with its predecessor, and its remaining bytes."""
    lcps = list(map(common_prefix, [b"", *strings], strings))
    return lcps, [string[lcp:] for string, lcp in zip(strings, lcps, strict=True)]


def front_decode(
    lcps: Iterable[int], tails: Iterable[bytes], payloads: Iterable
) -> Iterator[RunEntry]:
    """Yield the decoded entries of a front-coded run."""
    string = b""
    for lcp, tail, payload in zip(lcps, tails, payloads, strict=True):
        string = string[:lcp] + tail
        yield string, lcp, payload


def merge_runs(runs: Sequence[Iterator[RunEntry]]) -> Iterator[RunEntry]:
    """Merge one or more sorted runs into a single sorted run.

    Each node of the tournament tree stores its loser and that loser's LCP with the node's winner.
    Along the path of the last emitted string, all LCPs are relative to that string. The candidate
    with the longer LCP therefore sorts first, and bytes past the LCP are compared only on a tie.
    """
    heads = [next(run, _EXHAUSTED) for run in runs]
    lcps = [lcp for _, lcp, _ in heads]
    losers = [0] * len(runs)

    def compare_heads(a: int, b: int) -> tuple[int, int]:
        known = lcps[a]
        if known != lcps[b] or known < 0:
            return (a, b) if known > lcps[b] else (b, a)
        first, second = heads[a][0], heads[b][0]
        lcp = common_prefix(first, second, known)
        if first[lcp : lcp + 1] > second[lcp : lcp + 1]:
            a, b = b, a
        lcps[b] = lcp
        return a, b

    winners = [*losers, *range(len(runs))]
    for node in range(len(runs) - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1]
    while lcps[winner] >= 0:
        yield heads[winner][0], lcps[winner], heads[winner][2]
        heads[winner] = next(runs[winner], _EXHAUSTED)
        lcps[winner] = heads[winner][1]
        node = len(runs) + winner
        while node := node // 2:
            winner, losers[node] = compare_heads(winner, losers[node])
