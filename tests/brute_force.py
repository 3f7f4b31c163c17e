"""Pure Python reference implementations, written directly from the definitions."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable

Links = Collection[tuple[str, str]]


def validate_payload(payload: bytes) -> tuple[str, str | None]:
    """Return a payload's validation status and its first invalid key, if any."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        parsed = json.loads(
            payload.decode(errors="replace"), parse_constant=reject_constant
        )
    except ValueError:
        return "not_json", None
    if not isinstance(parsed, dict):
        return "not_object", None
    field_types = {
        "url": str,
        "title": str,
        "document": str,
        "documentType": str,
        "urls": list,
    }
    for key in field_types:
        if parsed.get(key) is None:
            return "missing_field", key
    for key, field_type in field_types.items():
        if not isinstance(parsed[key], field_type) or not all(
            isinstance(x, str) for x in parsed[key]
        ):
            return "wrong_type", key
    return "valid", None


def resolve_link(base: str, link: str) -> str:
    """Resolve a link against a base URL following RFC 3986, dropping an empty fragment."""
    uri_pattern = re.compile(r"(?s)([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?")
    base_parts = uri_pattern.match(base).groups("")
    scheme, authority, path, query, fragment = uri_pattern.match(link).groups("")
    if scheme or authority:
        path = _remove_dot_segments(path)
    elif not path:
        authority = base_parts[1]
        path = base_parts[2]
        query = query or base_parts[3]
    else:
        base_dir = (
            "/"
            if base_parts[1] and not base_parts[2]
            else base_parts[2][: base_parts[2].rfind("/") + 1]
        )
        authority = base_parts[1]
        path = _remove_dot_segments(path if path[0] == "/" else base_dir + path)
    return (
        (scheme or base_parts[0])
        + authority
        + path
        + query
        + ("" if fragment == "#" else fragment)
    )


def _remove_dot_segments(path: str) -> str:
    output = ""
    while path:
        segment = re.match("/?[^/]*", path)[0]
        path = path[len(segment) :]
        if segment in (".", ".."):
            path = path[1:]
        elif segment in ("/.", "/.."):
            output = output if segment == "/." else output.rpartition("/")[0]
            path = path or "/"
        else:
            output += segment
    return output


def converged_ranks(links: Links, tolerance: float = 0.0001) -> dict[str, float]:
    """Compute PageRank for all link endpoints. A tiny tolerance approaches the exact solution."""
    out_degree = Counter(src for src, _ in links)
    ranks = {page: 0.15 for link in links for page in link}
    deltas = dict(ranks)
    while deltas:
        contributions = defaultdict(float)
        for src, dst in links:
            if deltas.get(src, 0) > tolerance:
                contributions[dst] += 0.85 * deltas[src] / out_degree[src]
        deltas = contributions
        for page, delta in deltas.items():
            ranks[page] += delta
    return ranks


def exact_ranks(links: Links) -> dict[str, float]:
    return converged_ranks(links, tolerance=1e-10)


def count_supporters(links: Links, max_hops: int) -> dict[str, int]:
    """Count the pages that reach each page within ``max_hops``, including the page itself."""
    supporters = {page: {page} for link in links for page in link}
    for _ in range(max_hops):
        expanded = {page: set(sources) for page, sources in supporters.items()}
        for src, dst in links:
            expanded[dst] |= supporters[src]
        supporters = expanded
    return {page: len(sources) for page, sources in supporters.items()}


def most_cocited(link_lists: dict[str, list[str]], top_k: int) -> Iterable[tuple]:
    """Yield (page, rank, related page, shared referrer count) for each page's top co-citations."""
    cocitations = defaultdict(Counter)
    for src, targets in link_lists.items():
        cited = set(targets) - {src}
        for page in cited:
            cocitations[page].update(cited - {page})
    for page, counts in cocitations.items():
        top = sorted((-count, other) for other, count in counts.items() if count > 1)[
            :top_k
        ]
        yield from (
            (page, rank, other, -count) for rank, (count, other) in enumerate(top, 1)
        )


def area_under_roc(predictions: Collection[tuple[float, bool]]) -> float:
    """Return the probability that a positive outscores a negative, counting ties as half."""
    positives, negatives = (
        [score for score, label in predictions if label == target]
        for target in (True, False)
    )
    concordant = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return concordant / (len(positives) * len(negatives))
