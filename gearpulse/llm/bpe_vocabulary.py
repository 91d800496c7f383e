"""Load a byte-level BPE vocabulary from a ``tokenizer.json`` file and compute its lookahead."""

from __future__ import annotations

import json
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

# Built-in split pattern of the ByteLevel pre-tokenizer, used when ``use_regex`` is enabled.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

NORMALIZERS = ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")
COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class Vocabulary(NamedTuple):
    """A tokenizer's vocabulary, merge rules and settings as plain data.

    ``ranks[left][right]`` is the merge rank of two token ids, and ``products[rank]`` is the merged
    token's id. ``byte_ids`` maps each byte to its token id, and ``last_byte_ids`` maps it to the id
    used at the end of a word.
    """

    spellings: list[str]
    contents: list[bytes]
    specials: dict[str, int]
    ranks: list[dict[int, int]]
    products: list[int]
    byte_ids: list[int]
    last_byte_ids: list[int]
    lookahead: int
    normalizers: list[str]
    word_pattern: str
    word_end: str
    has_decoder: bool


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Load a tokenizer file on the driver, raising ``ValueError`` for unsupported features.

    Supports tokenizers that preserve whitespace in their tokens and those that drop it in favor of
    an end-of-word suffix. Truncation and padding settings are ignored.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config.get("added_tokens") or []
    _require_supported(model["type"] == "BPE", model["type"])
    _require_supported(
        not any(map(model.get, UNSUPPORTED_MODEL_OPTIONS)), UNSUPPORTED_MODEL_OPTIONS
    )
    for added_token in added_tokens:
        _require_supported(
            not any(map(added_token.get, UNSUPPORTED_TOKEN_OPTIONS)), added_token
        )
    decoder = config.get("decoder")
    _require_supported(not decoder or decoder["type"] == "ByteLevel", decoder)

    vocab = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    special_tokens = {
        added_token["content"]: added_token["id"] for added_token in added_tokens
    }
    id_to_token = [""] * (max((vocab | special_tokens).values()) + 1)
    for token, token_id in (vocab | special_tokens).items():
        id_to_token[token_id] = token
    alphabet = byte_alphabet()
    _require_supported(
        all(c in vocab and c + word_suffix in vocab for c in alphabet),
        "bytes without a token",
    )
    byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}

    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    ranks: list[dict[int, int]] = [{} for _ in id_to_token]
    for rank, (left, right) in enumerate(merges):
        ranks[vocab[left]][vocab[right]] = rank
    return Vocabulary(
        spellings=id_to_token,
        contents=[
            (
                token.encode()
                if token in special_tokens
                else token.removesuffix(word_suffix)
                .translate(byte_decoder)
                .encode("latin-1")
            )
            for token in id_to_token
        ],
        specials=special_tokens,
        ranks=ranks,
        products=[vocab[left + right] for left, right in merges],
        byte_ids=[vocab[character] for character in alphabet],
        last_byte_ids=[vocab[character + word_suffix] for character in alphabet],
        lookahead=compute_lookahead(merges),
        normalizers=_parse_normalizers(config, drops_space=bool(word_suffix)),
        word_pattern=_parse_word_pattern(config, drops_space=bool(word_suffix)),
        word_end=word_suffix,
        has_decoder=bool(decoder),
    )


def compute_lookahead(merges: Sequence[Sequence[str]]) -> int:
    """Return the number of bytes that must follow a token before it can be finalized.

    Merges are applied in rank order. Input after a chunk boundary directly affects only whether the
    last token before the boundary is merged. That changes the previous token's right neighbor,
    which matters only to a later merge, and so on to the left. A change therefore propagates along
    a chain of merges of increasing rank, where each right token starts with the previous merge's
    left token, and moves by the length of each left token. The longest such chain is an upper bound
    on the lookahead (Berglund and van der Merwe, 2023).
    """
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(merges)}
    chain_lengths: dict[str, int] = {}
    for rank, (left, right) in enumerate(merges):
        _require_supported(
            max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) < rank,
            "a merge that comes before the merge of one of its parts",
        )
        right_chain_length = max(
            chain_lengths.get(right[:end], 0) for end in range(1, len(right) + 1)
        )
        chain_lengths[left] = max(
            chain_lengths.get(left, 0), len(left) + right_chain_length
        )
    # Add one for the last byte, which maps to a different symbol if it ends the word.
    return max(chain_lengths.values(), default=0) + 1


def byte_alphabet() -> list[str]:
    """Return the byte-to-character table: visible bytes map to themselves, others to U+0100 and up."""
    fallback_chars = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallback_chars)
        for c in map(chr, range(256))
    ]


def _get_component_steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _parse_normalizers(config: dict, drops_space: bool) -> list[str]:
    """Return the normalizer names, skipping whitespace collapsing if whitespace is dropped anyway."""
    steps = _get_component_steps(config.get("normalizer"), "normalizers")
    names = [
        step["type"] for step in steps if not (drops_space and step == COLLAPSE_SPACE)
    ]
    _require_supported(set(names) <= set(NORMALIZERS), steps)
    return names


def _parse_word_pattern(config: dict, drops_space: bool) -> str:
    steps = _get_component_steps(config.get("pre_tokenizer"), "pretokenizers")
    match steps, drops_space:
        case [
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        ], False:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ], True:
            return pattern
    raise ValueError(f"This tokenizer is not supported: {steps}.")


def _require_supported(is_supported: bool, feature: object) -> None:
    if not is_supported:
        raise ValueError(f"This tokenizer is not supported: {feature}.")
