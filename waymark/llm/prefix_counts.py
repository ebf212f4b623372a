"""BPE token counts for every prefix of a text, computed by dynamic programming.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning the pair's text
encodes to those same two tokens. The encoding of a prefix is therefore that of a shorter prefix plus one token: the
only token ending at this position that is compatible with the preceding one. A single pass finds that token, and the
resulting count, for each prefix.
See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

import re
from array import array
from functools import lru_cache
from itertools import accumulate
from operator import sub

from waymark.llm.byte_bpe import ChunkMapper, Vocabulary, to_single_pretoken

_PAIR_CACHE_SIZE = 400_000
_NO_TOKEN = -1


@lru_cache(maxsize=1)
def count_steps(vocabulary: Vocabulary) -> ChunkMapper:
    """Return this worker's cached mapper from texts to per-character token count deltas, as 16-bit integers."""
    counter = PrefixCounter(vocabulary)

    def compute_deltas(chunk: str) -> bytes:
        counts = counter.counts(chunk)
        return array("h", map(sub, counts, [0, *counts])).tobytes()

    return ChunkMapper(compute_deltas)


class PrefixCounter:
    """Prefix token counter for one vocabulary. Internal token ids are assigned in merge order."""

    def __init__(self, vocabulary: Vocabulary):
        config = vocabulary.description()
        self._split = vocabulary.tokenizer().pre_tokenizer.pre_tokenize_str
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")

        byte_tokens = (token for token in config["model"]["vocab"] if len(token) == 1)
        token_ids = {token: token_id for token_id, token in enumerate(byte_tokens)}
        self._parts: list[tuple[int, int] | None] = [None] * len(token_ids)
        self._merged: dict[tuple[int, int], int] = {}
        self._known_pairs: dict[int, bool] = {}
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = token_ids.get(left), token_ids.get(right)
            # Skip unreachable merges, whose two tokens are never adjacent.
            if None not in pair and self._stay_apart(*pair):
                token_ids[left + right] = self._merged[pair] = len(self._parts)
                self._parts.append(pair)
        self._endings = {
            token[start:]: _NO_TOKEN
            for token in token_ids
            for start in range(len(token))
        } | token_ids

    def counts(self, text: str) -> list[int]:
        """Return the token count of every non-empty prefix of a text, as if each were encoded independently."""
        counts, start = [0], 0
        for special_match in self._special.finditer(text):
            # A special token is encoded as regular text until the prefix includes its last character.
            self._extend(counts, text[start : special_match.end() - 1])
            counts.append(counts[special_match.start()] + 1)
            start = special_match.end()
        self._extend(counts, text[start:])
        return counts[1:]

    def _extend(self, counts: list[int], text: str) -> None:
        offset, prev_start = len(counts) - 1, 0
        single_pretoken = to_single_pretoken(text)
        pretokens = (
            [(single_pretoken, (0, len(text)))]
            if single_pretoken
            else self._split(text)
        )
        for pretoken, (start, end) in pretokens:
            counts_by_byte = self._piece_counts(pretoken, counts[-1])
            if len(pretoken) == end - start:
                counts += counts_by_byte[1:]
            else:
                counts += [
                    counts_by_byte[size]
                    for size in accumulate(
                        len(char.encode()) for char in text[start:end]
                    )
                ]
        # The pre-tokenizer looks ahead in whitespace and contractions, so a prefix ending there is split differently.
        if not single_pretoken:
            raw_counts = counts[offset:]
            for _, (start, end) in pretokens:
                if start and text[start - 1 : start + 1].isspace():
                    counts[offset + start + 1] = raw_counts[prev_start] + self._total(
                        text[prev_start : start + 1]
                    )
                elif text[start] == "'" and end - start == 3:
                    counts[offset + start + 2] = raw_counts[start] + self._total(
                        text[start : start + 2]
                    )
                prev_start = start

    def _total(self, text: str) -> int:
        return sum(
            self._piece_counts(pretoken, 0)[-1] for pretoken, _ in self._split(text)
        )

    def _piece_counts(self, pretoken: str, base_count: int) -> list[int]:
        """Return ``base_count`` plus the token count of each prefix of ``pretoken``, starting with the empty prefix.

        ``pretoken`` must have one character per byte.
        """
        suffixes = self._endings
        pair_cache = self._known_pairs
        vocab_size = len(self._parts)
        if len(pair_cache) > _PAIR_CACHE_SIZE:
            pair_cache.clear()
        last_tokens, counts = [_NO_TOKEN], [base_count]
        for end in range(1, len(pretoken) + 1):
            for start in range(end - 1, -1, -1):
                token = suffixes[pretoken[start:end]]
                if token == _NO_TOKEN or not start:
                    continue
                pair_key = last_tokens[start] * vocab_size + token
                if (is_compatible := pair_cache.get(pair_key)) is None:
                    is_compatible = pair_cache[pair_key] = self._stay_apart(
                        last_tokens[start], token
                    )
                if is_compatible:
                    break
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to those same two tokens.

        Their merges are undone in reverse order. The pair is incompatible if, at any step, the two tokens at the
        boundary have a merge that takes priority over the one just undone. Ties go to the leftmost merge.
        """
        rank_limit = len(self._parts)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if (parts := self._parts[max(left, right)]) is None:
                return True
            if left > right:
                rank_limit, left = left, parts[1]
            else:
                rank_limit, right = right + 1, parts[0]
        return False
