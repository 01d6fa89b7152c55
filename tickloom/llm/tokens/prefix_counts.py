"""Compute the exact BPE token count of every prefix of a text using dynamic programming.

Every prefix of a BPE token sequence is itself the encoding of its bytes, and a token sequence is a
valid encoding if and only if each adjacent pair is. Of the tokens ending at a given position, exactly
one can therefore follow the last token of the preceding prefix, and the count at that position is the
preceding prefix's count plus one. A single pass over the text yields the counts of all its prefixes.
"""

import json
import re
from array import array
from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate
from operator import sub

import ahocorasick
from tokenizers.pre_tokenizers import ByteLevel

from tickloom.llm.tokens.chunks import ChunkEncoder

_NO_MERGE_RANK = 1 << 60
_MAX_CACHED_PAIRS = 500_000


class BpeMerges:
    """Merge rules of a byte-level vocabulary. Tokens are identified by rank, with single bytes ranked first."""

    def __init__(self, merges: list[tuple[str, str]]):
        ranks = {byte: rank for rank, byte in enumerate(sorted(ByteLevel.alphabet()))}
        self._halves: list[tuple[int, int] | None] = [None] * len(ranks)
        self._joined: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = ranks.get(left), ranks.get(right)
            # Skip unreachable merges: if the two tokens are never adjacent, the result appears in no encoding.
            if None not in pair and self._stay_apart(*pair):
                ranks[left + right] = self._joined[pair] = len(self._halves)
                self._halves.append(pair)
        self._tokens = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._tokens.add_word(token, (rank, len(token) - 1))
        self._tokens.make_automaton()
        self._pairs: dict[int, bool] = {}

    def prefix_counts(self, piece: str) -> list[int]:
        """Return the token counts of ``piece[:0]``, ``piece[:1]`` and so on. ``piece`` has one character per byte."""
        if len(self._pairs) > _MAX_CACHED_PAIRS:
            self._pairs.clear()
        pair_cache = self._pairs
        last_tokens = [0]
        counts = [0]
        position = 0
        for end, (token, end_offset) in self._tokens.iter(piece):
            if end < position:
                continue
            if start := end - end_offset:
                pair_key = last_tokens[start] << 32 | token
                is_valid_pair = pair_cache.get(pair_key)
                if is_valid_pair is None:
                    is_valid_pair = pair_cache[pair_key] = self._stay_apart(
                        last_tokens[start], token
                    )
                if not is_valid_pair:
                    continue
            last_tokens.append(token)
            counts.append(counts[start] + 1)
            position += 1
        return counts

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode back to the same two tokens.

        Undoes their merges in reverse order to check whether a merge across the boundary would have applied first.
        """
        rank_limit = _NO_MERGE_RANK
        while self._joined.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            children = self._halves[max(left, right)]
            if children is None:
                return True
            if left > right:
                rank_limit, left = left, children[1]
            else:
                # Merges of equal rank apply left to right, so the cross-boundary merge also wins ties.
                rank_limit, right = right + 1, children[0]
        return False


class CountDeltaEncoder(ChunkEncoder):
    """Encodes text as one signed byte per character, holding the change in token count at that character.

    The first ``n`` deltas sum to the token count of the first ``n`` characters encoded in isolation.
    A special token's string counts as a single token once it is complete.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        config = json.loads(tokenizer_json)
        _require_byte_level_bpe(config)
        self._rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        ]
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._splitter = ByteLevel(add_prefix_space=False)

    def code_chunks(self, chunks: Sequence[str]) -> list[bytes]:
        return [
            array("b", map(sub, counts[1:], counts)).tobytes()
            for counts in map(self._counts, chunks)
        ]

    @cached_property
    def _merges(self) -> BpeMerges:
        return BpeMerges(self._rules)

    def _counts(self, text: str) -> list[int]:
        counts, position = [0], 0
        while special_match := self._special.search(text, position):
            self._extend(counts, text[position : special_match.end() - 1])
            counts.append(counts[special_match.start()] + 1)
            position = special_match.end()
        self._extend(counts, text[position:])
        return counts

    def _extend(self, counts: list[int], text: str) -> None:
        """Append the token count after each character of ``text``, which must not contain special tokens."""
        offset, base_count, space_start = len(counts) - 1, counts[-1], None
        for piece, (start, end) in self._splitter.pre_tokenize_str(text):
            characters, piece_counts = text[start:end], self._merges.prefix_counts(
                piece
            )
            if len(piece) > end - start:
                piece_counts = [
                    piece_counts[num_bytes]
                    for num_bytes in accumulate(
                        map(len, map(str.encode, characters)), initial=0
                    )
                ]
            counts += (
                [base_count + count for count in piece_counts[1:]]
                if base_count
                else piece_counts[1:]
            )
            # A prefix is pre-tokenized differently from the full text in two cases: trailing whitespace
            # stays in one piece, and an incomplete contraction (such as 'l from 'll) is split.
            if space_start is not None:
                counts[offset + start + 1] = counts[offset + space_start] + self._total(
                    text[space_start : start + 1]
                )
            if characters[0] == "'" and len(characters) == 3:
                counts[-2] = base_count + self._total(characters[:2])
            base_count += piece_counts[-1]
            space_start = start if characters.isspace() else None

    def _total(self, text: str) -> int:
        return sum(
            self._merges.prefix_counts(piece)[-1]
            for piece, _ in self._splitter.pre_tokenize_str(text)
        )


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        "merges" not in model
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex")
        or any(unsupported_options)
    ):
        raise ValueError(
            "Prefix counts need a byte-level BPE tokenizer without normalization or word markers"
        )
