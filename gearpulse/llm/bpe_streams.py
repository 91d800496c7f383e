"""State machines for incremental BPE encoding and decoding."""

from __future__ import annotations

import codecs
import heapq
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex

from gearpulse.llm.arrays import byte_buffer
from gearpulse.llm.bpe_vocabulary import Vocabulary

NO_MERGE = 2**30 - 1
CHUNK_SIZE = 2**16
SHORT_WORD = 48
MAX_CACHE_ENTRIES = 300_000
MAX_CACHE_KEY_LENGTH = 64


class MergeTransducer:
    """Encodes words of any length one at a time, buffering at most one window of bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.window = 2 * vocabulary.lookahead + max(map(len, vocabulary.contents))
        self.pending = b""

    def feed(self, data: bytes) -> list[int]:
        """Consume more bytes of the word and return the tokens that later input cannot change."""
        vocabulary = self.vocabulary
        finalized_ids = []
        offset = 0
        while (capacity := self.window - len(self.pending)) < len(data) - offset:
            self.pending += data[offset : offset + capacity]
            offset += capacity
            finalized_length = 0
            for token_id in self._merge(
                [vocabulary.byte_ids[byte] for byte in self.pending]
            ):
                token_length = len(vocabulary.contents[token_id])
                if finalized_length + token_length + vocabulary.lookahead > self.window:
                    break
                finalized_ids.append(token_id)
                finalized_length += token_length
            self.pending = self.pending[finalized_length:]
        self.pending += data[offset:]
        return finalized_ids

    def finish(self) -> list[int]:
        """Flush the buffer at the end of a word and return the remaining tokens."""
        remaining, self.pending = self.pending, b""
        byte_ids = self.vocabulary.byte_ids
        symbols = [byte_ids[byte] for byte in remaining]
        if remaining:
            symbols[-1] = self.vocabulary.last_byte_ids[remaining[-1]]
        return self._merge(symbols)

    def _merge(self, symbols: list[int]) -> list[int]:
        """Repeatedly merge the leftmost lowest-rank pair until no merge rule applies."""
        ranks = self.vocabulary.ranks
        merged_ids = self.vocabulary.products
        pair_ranks = [
            ranks[left].get(right, NO_MERGE)
            for left, right in zip(symbols, symbols[1:])
        ]
        if len(symbols) > SHORT_WORD:
            return self._merge_by_heap(symbols, pair_ranks)
        while pair_ranks and (rank := min(pair_ranks)) != NO_MERGE:
            pos = pair_ranks.index(rank)
            merged_id = symbols[pos] = merged_ids[rank]
            del symbols[pos + 1], pair_ranks[pos]
            if pos:
                pair_ranks[pos - 1] = ranks[symbols[pos - 1]].get(merged_id, NO_MERGE)
            if pos < len(pair_ranks):
                pair_ranks[pos] = ranks[merged_id].get(symbols[pos + 1], NO_MERGE)
        return symbols

    def _merge_by_heap(self, symbols: list[int], pair_ranks: list[int]) -> list[int]:
        """Apply merges with a heap and linked list, avoiding repeated linear scans of long words."""
        ranks = self.vocabulary.ranks
        merged_ids = self.vocabulary.products
        size = len(symbols)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(pair_ranks) if rank != NO_MERGE
        )
        pair_ranks.append(NO_MERGE)
        while heap:
            rank, pos = heapq.heappop(heap)
            if pair_ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos] = merged_ids[rank], None
            pair_ranks[pos] = pair_ranks[removed_pos] = NO_MERGE
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if left >= 0 and right < size:
                    pair_ranks[left] = ranks[symbols[left]].get(
                        symbols[right], NO_MERGE
                    )
                    if pair_ranks[left] != NO_MERGE:
                        heapq.heappush(heap, (pair_ranks[left], left))
        return [symbol for symbol in symbols if symbol is not None]


class TextEncoder:
    """Splits text into special tokens and normalized words, then applies streaming BPE merges.

    No tokenizer step crosses the start of whitespace, so text is split there into runs that are
    encoded independently. Short runs and words are memoized in bounded caches.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._transducer = MergeTransducer(vocabulary)
        self._words = regex.compile(vocabulary.word_pattern)
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._run_end = re.compile(
            rb"\s" if vocabulary.word_end else rb"(?<=[!-~])(?=\s)"
        )
        self._runs = bytes.split if vocabulary.word_end else self._run_end.split
        self._known_runs, self._known_words = _BoundedCache(
            self._encode_run
        ), _BoundedCache(self._encode_word)

    def encode(self, text: bytes) -> Iterator[bytes]:
        """Yield the token ids of UTF-8 text as packed 32-bit integers, one chunk at a time."""
        start = 0
        while start < len(text):
            boundary = self._run_end.search(text, start + CHUNK_SIZE)
            end = boundary.start() if boundary else len(text)
            yield b"".join(
                map(self._known_runs.__getitem__, self._runs(text[start:end]))
            )
            start = end

    def close(self) -> None:
        """Clear the caches."""
        self._known_runs.clear()
        self._known_words.clear()

    def _encode_run(self, run: bytes) -> bytes:
        special_tokens = self._vocabulary.specials
        packed_ids = []
        for part in self._specials.split(run.decode(errors="replace")):
            if part in special_tokens:
                packed_ids.append(array("i", [special_tokens[part]]).tobytes())
            else:
                words = self._words.findall(self._normalize(part))
                packed_ids += map(self._known_words.__getitem__, words)
        return b"".join(packed_ids)

    def _normalize(self, text: str) -> str:
        for name in self._vocabulary.normalizers:
            if name == "Lowercase":
                # Tokenizers lowercase each character independently, ignoring the final-sigma rule.
                text = text.replace("Σ", "σ").lower()
            else:
                text = unicodedata.normalize(name, text)
        return text

    def _encode_word(self, word: str) -> bytes:
        ids = array("i")
        for start in range(0, len(word), CHUNK_SIZE):
            ids.fromlist(
                self._transducer.feed(word[start : start + CHUNK_SIZE].encode())
            )
        ids.fromlist(self._transducer.finish())
        return ids.tobytes()


class _BoundedCache(dict):
    """Memoizes a function's results for short keys, evicting all entries when full."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: bytes | str) -> bytes:
        value = self._compute(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


class TextDecoder:
    """Incrementally decodes token ids into text.

    Buffers bytes that cannot be emitted yet: a partial UTF-8 sequence that the next token may
    complete, or a trailing separator that is dropped if no token follows. Invalid byte sequences
    are replaced with U+FFFD.
    """

    def __init__(self, pieces: pa.Array, separator: bytes) -> None:
        self._pieces, self._separator = pieces, separator
        self.held = b""

    def feed(self, ids: pa.Array) -> str:
        """Consume more ids, skipping null and unknown ones, and return the finalized text."""
        unknown_id = len(self._pieces) - 1
        non_null_ids = (ids.drop_null() if ids.null_count else ids).to_numpy()
        pieces = self._pieces.take(non_null_ids.astype("uint64").clip(max=unknown_id))
        data = self.held + byte_buffer(pieces)[0].tobytes()
        text, consumed = codecs.utf_8_decode(
            data.removesuffix(self._separator), "replace", False
        )
        self.held = data[consumed:]
        return text

    def finish(self) -> str:
        """Flush the buffer and return the remaining text."""
        remaining, self.held = self.held, b""
        return remaining.removesuffix(self._separator).decode(errors="replace")

    def decode(self, ids: pa.Array) -> str:
        """Decode a complete sequence of token ids."""
        parts = [
            self.feed(ids.slice(start, CHUNK_SIZE))
            for start in range(0, len(ids), CHUNK_SIZE)
        ]
        return "".join([*parts, self.finish()])


def build_decoding_table(
    vocabulary: Vocabulary, readable: bool
) -> tuple[pa.Array, bytes]:
    """Return the id-to-bytes lookup table and the separator for :class:`TextDecoder`.

    The table ends with an empty entry for unknown ids.
    """
    if readable or vocabulary.has_decoder:
        separator = b" " if vocabulary.word_end else b""
        pieces = [
            token_bytes + separator * token.endswith(vocabulary.word_end)
            for token, token_bytes in zip(vocabulary.spellings, vocabulary.contents)
        ]
    else:
        separator = b" "
        pieces = [token.encode() + separator for token in vocabulary.spellings]
    return pa.array([*pieces, b""], pa.large_binary()), separator
