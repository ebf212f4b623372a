"""Brute-force reference implementations used to verify the operators."""

import html
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations, groupby

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_for_index(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def windows(values: Sequence, window_size: int) -> list:
    return [
        values[start : start + window_size]
        for start in range(len(values) - window_size + 1)
    ]


def classify_url(url: str | None, rules: Sequence[tuple]) -> tuple:
    """Return the URL's host, path, longest matching rule and verdict."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = lower_ascii(host), slash + path
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def extract_article_text(page: str) -> str:
    """Extract the text of a page's single ``article`` element."""
    blocks = re.split(
        "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
                for block in blocks
            ),
        )
    )


def remove_repeated_spans(
    texts: Sequence[str | None], min_span_bytes: int
) -> list[tuple[list[tuple], bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        window for data in encoded for window in windows(data, min_span_bytes)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows(data, min_span_bytes)):
            if counts[window] > 1:
                removal_mask[start : start + min_span_bytes] = b"\1" * min_span_bytes
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def quality_measures(text: str | None) -> tuple:
    """Return n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed."""
    words = tuple(split_on_whitespace(text))
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    counts = Counter(windows(words, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(windows(words, 3))
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def compute_contamination(
    texts: Sequence[str | None], items: Sequence[tuple], ngram_size: int
) -> list[tuple]:
    """Return the word count, matched word count and sorted matching benchmark item IDs for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        if words := tuple(tokenize_for_index(item_text)):
            for ngram in windows(words, ngram_size) or [words]:
                item_ids_by_ngram[ngram].add(item_id)
    results = []
    for text in texts:
        words = tuple(tokenize_for_index(text))
        matched_positions = set()
        matched_item_ids = set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(windows(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                len(words),
                len(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return results


def find_base_pii_spans(text: str | None) -> list[tuple]:
    """Return the PII type, start and end of each email address, IP address, card number and phone number."""

    def is_valid(pii_type: str, value: str) -> bool:
        digits = [int(char) for char in value if char.isdigit()]
        luhn_sum = sum(
            digit if i % 2 == 0 else sum(divmod(2 * digit, 10))
            for i, digit in enumerate(digits[::-1])
        )
        if pii_type == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        return {
            "email": True,
            "card": 16 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 8 <= len(digits) <= 15,
        }[pii_type]

    return [
        (pii_type, *match.span())
        for pii_type, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    ]


def group_near_duplicates(
    docs: Sequence[tuple], shingle_size: int, threshold_percent: int = 80
) -> list[tuple]:
    """Return each document's ID, distinct shingle count, connected component and kept flag. IDs must be unique."""
    shingles = {}
    for doc_id, text in docs:
        words = tuple(split_on_whitespace(lower_ascii(text)))
        shingles[doc_id] = {
            " ".join(window)
            for window in windows(words, shingle_size) or [words]
            if window
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(
        sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2
    ):
        if (
            components[a] != components[b]
            and 100 * len(shingles[a]) >= threshold_percent * len(shingles[b]) > 0
        ):
            overlap = len(shingles[a] & shingles[b])
            if 100 * overlap >= threshold_percent * (
                len(shingles[a]) + len(shingles[b]) - overlap
            ):
                new_label, old_label = sorted((components[a], components[b]))
                components = {
                    doc_id: new_label if label == old_label else label
                    for doc_id, label in components.items()
                }
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def get_sequence_lengths(chunks: Sequence[dict]) -> list[int]:
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    lengths = []
    sorted_chunks = sorted(
        chunks, key=lambda chunk: (chunk["sequence_id"], chunk["offset"])
    )
    for _, sequence in groupby(sorted_chunks, lambda chunk: chunk["sequence_id"]):
        lengths.append(0)
        for chunk in sequence:
            assert chunk["offset"] == lengths[-1]
            lengths[-1] += chunk["length"]
    return lengths
