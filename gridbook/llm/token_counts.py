"""Exact token counts for every prefix of a text, computed by dynamic programming.

Truncating a text can change the tokens before the cut, so prefix counts cannot be derived from token offsets.
This module builds a lookup table instead. Within a word, a prefix has one more token than the prefix preceding its
last token, which is the only candidate that BPE does not merge with its predecessor. The text is never encoded.
"""

import json
import unicodedata
from collections.abc import Callable, Collection, Iterator
from enum import IntEnum
from functools import cached_property, lru_cache, partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridbook.errors import GridbookError
from gridbook.llm.batches import (
    make_batch_udf,
    find_character_offsets,
    to_code_points,
    packed,
    map_words,
    flatten_to_numpy,
)
from gridbook.llm.frames import column, with_derived_columns
from gridbook.llm.vocabulary import (
    NO_TOKEN,
    MergeRules,
    MergeRanks,
    Trie,
    sort_words_by_length,
    iter_merge_steps,
    read_vocabulary,
)

# Supported tokenizers split text into pieces: contractions, letter runs, single digits and runs of other symbols.
PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Number of leading characters that determine how a piece can be extended under that pattern.
DECIDING_CHARACTERS = 3
# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at 256.
PRINTABLE = np.array(
    [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
)
BYTE_SYMBOLS = np.where(PRINTABLE, np.arange(256), 255 + np.cumsum(~PRINTABLE)).astype(
    np.int16
)
# Combining marks and Hangul jamo that normalization may compose with the preceding character.
COMBINING_PATTERN = (
    "[\\p{M}\N{HANGUL JUNGSEONG FILLER}-\N{HANGUL JONGSEONG SSANGNIEUN}]"
)
CLUSTER_PATTERN = regex.compile(f"(?s).{COMBINING_PATTERN}*")

STEP_DTYPE = np.int16
MAX_VECTORIZED_WORD_LENGTH = 1000
WORD_CACHE_SIZE = 4096
PAIR_CACHE_SIZE = 200_000


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    budget: int,
    text_col: str = "text",
    keep_table: bool = False,
) -> DataFrame:
    """Add ``n_tokens``, plus ``fit_chars`` and ``fit_tokens`` for the longest prefix within ``budget`` tokens.

    Counts match the ``tokenizers`` library for the word-level BPE file at ``tokenizer_path``, excluding added
    BOS and EOS tokens. A special token in the text counts as one token. With ``keep_table``, also add
    ``prefix_tokens``, where entry i is the token count of the first i code points. Use ``prefix_token_count``
    and ``longest_prefix`` to query that array in SQL.

    Null text is treated as empty and has zero tokens. Rows are processed independently, so duplicates get the
    same result and no shuffle is needed. Texts are counted in full regardless of length.
    """
    if budget < 0:
        raise ValueError("budget must not be negative")
    spark = documents.sparkSession
    counter = PrefixCounter(read_vocabulary(spark, tokenizer_path).decode())
    fields = {"n_tokens": "bigint", "fit_chars": "bigint", "fit_tokens": "bigint"}
    if keep_table:
        fields["prefix_tokens"] = "array<int>"
    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in fields.items())
    count_udf = make_batch_udf(
        spark, partial(_count_batch_tokens, counter, budget, keep_table), schema
    )
    text = F.make_valid_utf8(column(text_col).cast("string"))
    return with_derived_columns(
        documents,
        count_udf(text),
        lambda result: {name: result[name] for name in fields},
    )


def prefix_token_count(table: Column, num_chars: Column | int) -> Column:
    """Return the token count of the first ``num_chars`` characters from a ``prefix_tokens`` array."""
    return F.get(table, F.least(F.lit(num_chars).cast("int"), F.size(table) - 1))


def longest_prefix(table: Column, budget: Column | int) -> Column:
    """Return the length in characters of the longest prefix with at most ``budget`` tokens.

    Counts can decrease as a word grows, so the whole array is scanned.
    """
    return F.array_max(
        F.transform(table, lambda count, num_chars: F.when(count <= budget, num_chars))
    )


def _count_batch_tokens(
    counter: "PrefixCounter", budget: int, keep_table: bool, texts: pa.Array
) -> pa.Array:
    tables = list(counter.tables(texts))
    fit_chars = [
        len(table) - 1 if table[-1] <= budget else np.flatnonzero(table <= budget)[-1]
        for table in tables
    ]
    fields = {
        "n_tokens": pa.array([table[-1] for table in tables], pa.int64()),
        "fit_chars": pa.array(fit_chars, pa.int64()),
        "fit_tokens": pa.array(
            [table[num_chars] for table, num_chars in zip(tables, fit_chars)],
            pa.int64(),
        ),
    }
    if keep_table:
        fields["prefix_tokens"] = pa.array(tables, pa.list_(pa.int32()))
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class PrefixCounter:
    """Builds prefix count tables as cumulative sums of steps (per-character token count deltas)."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer.to_str())
        _check_supported(config)
        model = config["model"]
        token_ids = model["vocab"]
        word_end = model["end_of_word_suffix"]
        ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        symbol_pattern = regex.compile(f"(?s).(?:{regex.escape(word_end)}$)?")
        rules = MergeRules(token_ids, map(symbol_pattern.findall, token_ids), ranks)
        inner = {
            text: token
            for text, token in rules.formed.items()
            if not text.endswith(word_end)
        }
        final = {
            text.removesuffix(word_end): token
            for text, token in rules.formed.items()
            if text not in inner
        }
        self._trie = Trie(inner, final)
        self._apart = rules.apart
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._specials = [token["content"] for token in config["added_tokens"]]
        self._reviser = BacktrackingCounter(
            tokenizer, rules.formed, ranks, word_end, self._specials
        )

    def tables(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield an array per text with the token counts of its first 0, 1, 2, ... code points."""
        data, offsets = flatten_to_numpy(texts)
        whitespace_idx = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        deltas, delta_offsets = map_words(
            data, offsets, whitespace_idx + 1, self._word_steps, STEP_DTYPE
        )
        for start, end in pairwise(delta_offsets):
            yield np.cumulative_sum(
                deltas[start:end], dtype=np.int32, include_initial=True
            )

    def _word_steps(self, words: pa.Array) -> pa.Array:
        """Compute each word's count deltas, normalizing and pre-tokenizing per character where that is exact."""
        code_points, offsets = to_code_points(words)
        char_lookup = np.zeros((2, code_points.max(initial=0) + 1), "<i4")
        for code_point in np.flatnonzero(np.bincount(code_points)):
            char_lookup[:, code_point] = self._classify(chr(code_point))
        normalized = char_lookup[0][code_points]
        kinds = char_lookup[1][code_points]
        is_piece_start = (np.diff(kinds, prepend=-1) != 0) | (kinds == Kind.DIGIT)
        use_fallback = self._needs_revising(words, offsets, kinds, is_piece_start)
        is_piece_start |= np.repeat(use_fallback, np.diff(offsets))

        data = np.frombuffer(
            normalized.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        char_offsets = find_character_offsets(data)
        deltas, _ = map_words(
            data,
            char_offsets[offsets],
            char_offsets[:-1][is_piece_start],
            self._piece_steps,
            STEP_DTYPE,
        )
        fallback = pa.array(
            map(
                self._reviser.steps,
                words.filter(use_fallback).view(pa.string()).to_pylist(),
            ),
            pa.binary(),
        )
        return pc.replace_with_mask(
            packed(deltas * (kinds != Kind.BLANK), offsets), use_fallback, fallback
        )

    def _classify(self, char: str) -> tuple[int, "Kind"]:
        normalized = self._normalizer.normalize_str(char)
        if len(normalized) != 1 or normalized == "'":
            return ord("'"), Kind.REVISING
        for prefix, num_pieces, kind in (
            ("", 0, Kind.BLANK),
            ("a", 1, Kind.LETTER),
            ("!", 1, Kind.SIGN),
        ):
            if len(self._splitter.pre_tokenize_str(prefix + normalized)) == num_pieces:
                return ord(normalized), kind
        return ord(normalized), Kind.DIGIT

    def _needs_revising(
        self,
        words: pa.Array,
        offsets: np.ndarray,
        kinds: np.ndarray,
        is_piece_start: np.ndarray,
    ) -> np.ndarray:
        """Flag words that need backtracking or contain a piece long enough to stall the vectorized batch."""
        starts = np.flatnonzero(is_piece_start)
        long_pieces = (
            starts[np.diff(starts, append=len(kinds)) > MAX_VECTORIZED_WORD_LENGTH]
            + MAX_VECTORIZED_WORD_LENGTH
        )
        use_fallback = np.zeros(len(words), bool)
        use_fallback[
            offsets.searchsorted(
                np.append(np.flatnonzero(kinds == Kind.REVISING), long_pieces), "right"
            )
            - 1
        ] = True
        for special_token in self._specials:
            use_fallback |= pc.match_substring(words, special_token).to_numpy(
                zero_copy_only=False
            )
        for idx in np.flatnonzero(
            pc.match_substring_regex(words.view(pa.string()), COMBINING_PATTERN)
        ):
            use_fallback[idx] |= not unicodedata.is_normalized(
                "NFC", words[idx].as_py().decode()
            )
        return use_fallback

    def _piece_steps(self, pieces: pa.Array) -> pa.Array:
        """Compute count deltas by dynamic programming, vectorized across all ``pieces``.

        Each candidate is a partially matched last token, tracked by piece index, trie node, previous token and count.
        """
        data, offsets = flatten_to_numpy(pieces)
        symbols = BYTE_SYMBOLS[data]
        counts = np.zeros(len(data), np.int32)
        starts, active_counts = sort_words_by_length(offsets)
        piece_idx = node = prev_token = count = np.zeros(0, np.int32)
        new_candidates = (
            np.arange(len(starts)),
            np.full(len(starts), NO_TOKEN, np.int32),
            np.zeros(len(starts), np.int32),
        )
        for depth, num_active in enumerate(active_counts):
            piece_idx, prev_token, count = map(
                np.concatenate, zip((piece_idx, prev_token, count), new_candidates)
            )
            node = np.concatenate([node, np.zeros(len(new_candidates[0]), np.int32)])
            node = self._trie.step(
                node, symbols[starts[:num_active] + depth].take(piece_idx, mode="clip")
            )
            valid = np.flatnonzero((node != 0) & (piece_idx < num_active))
            piece_idx, node, prev_token, count = (
                piece_idx[valid],
                node[valid],
                prev_token[valid],
                count[valid],
            )

            inner, final = (tokens.take(node) for tokens in self._trie.tokens)
            final_matches = self._following(prev_token, final)
            inner_matches = self._following(prev_token, inner)
            counts[starts[piece_idx[final_matches]] + depth] = count[final_matches] + 1
            new_candidates = (
                piece_idx[inner_matches],
                inner[inner_matches],
                count[inner_matches] + 1,
            )

        char_offsets = find_character_offsets(data)
        counts = counts[char_offsets[1:] - 1]
        offsets = char_offsets.searchsorted(offsets)
        deltas = np.diff(counts, prepend=0)
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        return packed(deltas.astype(STEP_DTYPE), offsets)

    def _following(self, prev_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the indices of complete tokens that can follow their predecessor. Each piece has exactly one."""
        complete_idx = np.flatnonzero(tokens != NO_TOKEN)
        return complete_idx[
            self._apart(prev_tokens[complete_idx], tokens[complete_idx])
        ]


class Kind(IntEnum):
    """Class of a normalized character under ``PRETOKENIZER_PATTERN``, or ``REVISING`` if it is context-dependent."""

    BLANK, LETTER, DIGIT, SIGN, REVISING = range(5)


class Piece(NamedTuple):
    """Dynamic programming state for a piece that may still be extended."""

    head: str  # leading characters that determine how the piece can be extended
    symbols: str  # trailing byte symbols, enough to cover the longest token
    cells: tuple[
        tuple[str, int], ...
    ]  # (last token, count) before and after each symbol, if the piece continues
    count: int  # running token count, if the piece ends here

    @classmethod
    def after(cls, count: int) -> "Piece":
        return cls("", "", (("", count),), count)


class BacktrackingCounter:
    """Fallback for ``PrefixCounter`` that runs the same algorithm one word at a time, with backtracking.

    Required when a character changes how earlier text is tokenized, either by combining with it or by completing
    a contraction or special token.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        tokens: Collection[str],
        ranks: MergeRanks,
        word_end: str,
        special_tokens: list[str],
    ):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._tokens = tokens
        self._ranks = ranks
        self._word_end = word_end
        self._longest = max(map(len, tokens))
        alternation = "|".join(
            regex.escape(token)
            for token in sorted(special_tokens, key=len, reverse=True)
        )
        self._special = regex.compile(f"({alternation or '(?!)'})")

    @cached_property
    def steps(self) -> Callable[[str], bytes]:
        """Cached function that returns a word's per-character count deltas, packed as bytes."""
        return lru_cache(WORD_CACHE_SIZE)(self._word_steps)

    @cached_property
    def _apart(self) -> Callable[[str, str, str], bool]:
        return lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

    def _word_steps(self, word: str) -> bytes:
        *parts, rest = self._special.split(word)
        deltas = []
        for text, special_token in zip(parts[::2], parts[1::2]):
            # A special token counts as ordinary text until its last character, then as a single token.
            counts = list(self._counts(text + special_token[:-1]))
            deltas.append(np.diff([*counts, counts[len(text)] + 1]))
        return (
            np.concatenate([*deltas, np.diff(np.fromiter(self._counts(rest), int))])
            .astype(STEP_DTYPE)
            .tobytes()
        )

    def _counts(self, text: str) -> Iterator[int]:
        pieces = (Piece.after(0), Piece.after(0))
        yield 0
        for cluster in CLUSTER_PATTERN.findall(text):
            saved_pieces, consumed = pieces, ""
            for size in range(1, len(cluster) + 1):
                normalized = self._normalizer.normalize_str(cluster[:size])
                if not normalized.startswith(consumed):
                    pieces, consumed = saved_pieces, ""
                pieces = reduce(self._last_pieces, normalized[len(consumed) :], pieces)
                consumed = normalized
                yield pieces[1].count

    def _last_pieces(
        self, pieces: tuple[Piece, Piece], char: str
    ) -> tuple[Piece, Piece]:
        """Return the last two pieces after appending the normalized character ``char``."""
        previous, current = pieces
        empty_piece = Piece.after(current.count)
        context = previous.head + current.head
        symbols, (start, end) = [
            ("", (0, 0)),
            *self._splitter.pre_tokenize_str(context + char),
        ][-1]
        if end <= len(context):
            return empty_piece, empty_piece
        if start == len(context):
            return current, self._grown(empty_piece, char, symbols)
        if start == len(previous.head):
            return previous, self._grown(current, char, symbols)
        return empty_piece, self._grown(previous, current.head + char, symbols)

    def _grown(self, piece: Piece, text: str, byte_symbols: str) -> Piece:
        """Return ``piece`` extended by ``text``, whose bytes correspond to the end of ``byte_symbols``."""
        head, symbols, cells, count = piece
        for symbol in byte_symbols[-len(text.encode()) :]:
            symbols = symbols[-self._longest :] + symbol
            _, count = self._last_token(symbols, cells, self._word_end)
            cells = (*cells[-self._longest :], self._last_token(symbols, cells, ""))
        return Piece((head + text)[:DECIDING_CHARACTERS], symbols, cells, count)

    def _last_token(
        self, symbols: str, cells: tuple[tuple[str, int], ...], suffix: str
    ) -> tuple[str, int]:
        candidates = (
            (symbols[-size:], *cells[-size]) for size in range(1, len(symbols) + 1)
        )
        return next(
            (token, count + 1)
            for token, prev_token, count in candidates
            if token + suffix in self._tokens and self._apart(prev_token, token, suffix)
        )

    def _stay_apart(self, left: str, right: str, suffix: str) -> bool:
        *_, (_, _, last_token) = iter_merge_steps(
            [*left, *right[:-1], right[-1] + suffix], self._ranks
        )
        return last_token == right + suffix


def _check_supported(config: dict) -> None:
    """Reject tokenizers for which truncation affects tokens beyond the recurrence's lookback."""
    model = config["model"]
    normalizers = (config["normalizer"] or {}).get("normalizers", [{}])
    pretokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    is_supported = (
        model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and all(
            step in ({"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace)
            for step in normalizers
        )
        and [step["type"] for step in pretokenizers] == ["Split", "ByteLevel"]
        and (pretokenizers[0]["pattern"], pretokenizers[0]["behavior"])
        == ({"Regex": PRETOKENIZER_PATTERN}, "Removed")
        and not (pretokenizers[1]["add_prefix_space"] or pretokenizers[1]["use_regex"])
        and not any(
            token["normalized"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise GridbookError(
            "prefix counts need a byte-level BPE tokenizer that marks word ends and drops white space"
        )
