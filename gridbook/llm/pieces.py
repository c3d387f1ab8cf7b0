"""SentencePiece encoding and decoding, using a streaming Viterbi search to encode.

The search reads one character at a time and stores a backpointer to the best path to each boundary. Only
boundaries from which a piece could still be completed survive, so all survivors lie within one piece length.
Once all survivor paths converge on a boundary, the token ids before it are final and are emitted.

In a unigram model, the best path has the highest total score. BPE scores are merge ranks, so their sum is
meaningless. For BPE, a transition is only allowed between pieces that the merge rules keep separate, which leaves
exactly one path to each boundary: the model's canonical encoding.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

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
    PairTable,
    Trie,
    sort_words_by_length,
    read_vocabulary,
)

# SentencePiece's whitespace marker, and the penalty it subtracts from the lowest piece score for unknown characters.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0
# Longer words are split into chunks of about this length, which are searched in parallel lanes.
LANE_CHARACTERS = 256
# Python decodes each invalid byte to one of these surrogates, whereas SentencePiece emits the replacement character.
INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def encode_pieces(
    documents: DataFrame, model_path: str, text_col: str = "text", verify: bool = False
) -> DataFrame:
    """Tokenize each full text with the SentencePiece model at ``model_path``, adding ``token_ids`` and ``n_tokens``.

    No BOS or EOS token is added. With ``verify``, the ids are decoded in the same pass, and ``round_trip``
    indicates whether the result matches the input text.

    Null text yields null ids and empty text an empty array; both have 0 tokens. Rows are encoded independently, so
    duplicates get identical ids and no shuffle is needed. Ties between paths are broken in favor of the longer
    last piece. The search window does not grow with text length.
    """
    spark = documents.sparkSession
    model_file = read_vocabulary(spark, model_path)
    encoder = PieceEncoder(model_file)
    decoder = PieceDecoder(model_file) if verify else None
    fields = {"token_ids": "array<int>", "n_tokens": "bigint"} | (
        {"round_trip": "boolean"} if verify else {}
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        arrays = [ids, pc.list_value_length(ids).fill_null(0).cast(pa.int64())]
        if decoder:
            arrays.append(pc.equal(decoder.decode(ids), texts).fill_null(True))
        return pa.StructArray.from_arrays(arrays, list(fields))

    encode_udf = make_batch_udf(
        spark, encode_batch, ", ".join(map(" ".join, fields.items()))
    )
    text = F.make_valid_utf8(column(text_col).cast("string"))
    return with_derived_columns(
        documents,
        encode_udf(text),
        lambda result: {name: result[name] for name in fields},
    )


def decode_pieces(
    df: DataFrame,
    model_path: str,
    ids_col: str = "token_ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Decode the token ids in ``ids_col`` and add the result as ``text_col``.

    This inverts ``encode_pieces`` up to the model's normalization, which at minimum treats U+2581 as a space. A
    null array yields null. Control ids produce no text, null and out-of-vocabulary ids decode to the model's
    unknown-token placeholder, and invalid UTF-8 bytes decode to U+FFFD.
    """
    spark = df.sparkSession
    decode_udf = make_batch_udf(
        spark, PieceDecoder(read_vocabulary(spark, model_path)).decode, "string"
    )
    return df.withColumn(text_col, decode_udf(column(ids_col)))


class PieceEncoder:
    """Encoder for a unigram or BPE SentencePiece model. Pieces are stored with literal spaces instead of U+2581."""

    def __init__(self, model_file: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_file)
        trainer_spec = model.trainer_spec
        has_unsupported_pieces = any(
            piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in model.pieces
        )
        if (
            trainer_spec.model_type not in (trainer_spec.UNIGRAM, trainer_spec.BPE)
            or has_unsupported_pieces
        ):
            raise GridbookError(
                "only unigram and BPE models without user-defined or unused pieces are supported"
            )
        self._library = SentencePieceProcessor(model_proto=model_file)
        vocab = list(enumerate(model.pieces))
        ids = {
            piece.piece.replace(SPACE, " "): piece_id
            for piece_id, piece in vocab
            if piece.type == piece.NORMAL
        }
        self._byte_ids = np.array(
            [piece_id for piece_id, piece in vocab if piece.type == piece.BYTE],
            np.int32,
        )
        self._words_stand_alone = not any(" " in text.lstrip(" ") for text in ids)
        # The last entries belong to NO_TOKEN, which represents a single unknown character.
        scores = [piece.score for piece in model.pieces]
        self.scores = np.array(
            [
                *scores,
                min(scores[piece_id] for piece_id in ids.values()) - UNKNOWN_PENALTY,
            ]
        )
        self.sizes = np.array([*(len(piece.piece) for piece in model.pieces), 1])
        self.longest = max(map(len, ids))
        self.apart = None
        if trainer_spec.model_type == trainer_spec.BPE:
            splits = ((text[:i], text[i:]) for text in ids for i in range(1, len(text)))
            ranks = {
                (a, b): -scores[ids[a + b]] for a, b in splits if a in ids and b in ids
            }
            rules = MergeRules(ids, map(list, ids), ranks)
            ids, self.apart = rules.formed, rules.apart
        self.trie = Trie(ids)
        self._joined = PairTable(
            {pair: True for text in ids for pair in pairwise(map(ord, text))}, False
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text. If no piece spans two words, paths converge between words, so word encodings are reused."""
        normalized = [
            self._library.normalize(text or "").replace(SPACE, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = flatten_to_numpy(pa.array(normalized, pa.large_string()))
        is_sep = (data == ord(" ")) & self._words_stand_alone
        ids, id_offsets = map_words(
            data,
            offsets,
            np.flatnonzero(is_sep[1:] & ~is_sep[:-1]) + 1,
            self._word_ids,
            np.int32,
        )
        return pa.ListArray.from_arrays(
            id_offsets.astype(np.int32), ids, mask=texts.is_null()
        )

    def lanes(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Add split points for long words to ``offsets``. All paths converge between characters that no piece joins."""
        if np.diff(offsets).max(initial=0) <= LANE_CHARACTERS:
            return offsets
        split_points = (
            np.flatnonzero(~self._joined(code_points[:-1], code_points[1:])) + 1
        )
        return np.union1d(
            offsets,
            split_points[np.diff(split_points // LANE_CHARACTERS, prepend=0) > 0],
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        code_points, offsets = to_code_points(words)
        tokens = np.zeros(len(code_points), np.int32)
        repeats = np.zeros(len(code_points), np.int64)
        for positions, committed in ViterbiSearch(
            self, code_points, self.lanes(code_points, offsets)
        ).run():
            tokens[positions], repeats[positions] = committed, 1

        is_unknown = tokens == NO_TOKEN
        if len(self._byte_ids):
            data = np.frombuffer(
                code_points[is_unknown].tobytes().decode("utf-32-le").encode(), np.uint8
            )
            repeats[is_unknown], fallback_ids = (
                np.diff(find_character_offsets(data)),
                self._byte_ids[data],
            )
        else:
            is_continuation = is_unknown & np.roll(is_unknown, 1)
            is_continuation[offsets[:-1]] = False
            repeats[is_continuation], fallback_ids = 0, self._library.unk_id()
        ids = np.repeat(tokens, repeats)
        ids[ids == NO_TOKEN] = fallback_ids
        return packed(ids, np.cumulative_sum(repeats, include_initial=True)[offsets])


class ViterbiSearch:
    """Streaming Viterbi search, vectorized over many texts with one lane per text.

    Each survivor holds a boundary, the trie node for the text after it, and the last piece and score of its best path.
    The window stores the last piece of the best path to each uncommitted boundary; its length acts as the backpointer.
    """

    def __init__(
        self, model: PieceEncoder, code_points: np.ndarray, offsets: np.ndarray
    ):
        self.model, self.points = model, code_points
        self.starts, self.unfinished = sort_words_by_length(offsets)
        num_lanes = len(self.starts)
        self.ends = np.sort(np.diff(offsets))[::-1]
        self.committed = np.zeros(num_lanes, np.int64)
        self.window = np.zeros((0, num_lanes), np.int32)
        self.window_start = 0
        self.lane = np.arange(num_lanes)
        self.boundary = np.zeros(num_lanes, np.int32)
        self.node = np.zeros(num_lanes, np.int32)
        self.previous = np.full(num_lanes, NO_TOKEN, np.int32)
        self.score = np.zeros(num_lanes)

    def run(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield last-character positions and ids of finalized pieces, checking convergence once per piece length."""
        for start in range(0, len(self.unfinished), self.model.longest):
            active_counts = self.unfinished[start : start + self.model.longest]
            min_committed = self.committed[: active_counts[0]].min()
            pending_window = self.window[
                min_committed - self.window_start :, : active_counts[0]
            ]
            self.window, self.window_start = (
                np.pad(pending_window, ((0, len(active_counts)), (0, 0))),
                min_committed,
            )
            for depth, num_active in enumerate(active_counts, start):
                self.window[depth - min_committed, :num_active] = self._read(
                    depth, num_active
                )
            yield from self._commit(
                self._meeting_points(start + len(active_counts), active_counts[0])
            )

    def _read(self, depth: int, num_active: int) -> np.ndarray:
        """Advance all survivors by one character and return the last piece of each lane's best path so far."""
        model = self.model
        node = model.trie.step(
            self.node,
            self.points[self.starts[:num_active] + depth].take(self.lane, mode="clip"),
        )
        token = model.trie.tokens[0].take(node)
        is_active = self.lane < num_active
        candidates = np.flatnonzero(
            is_active & ((token != NO_TOKEN) | (self.boundary == depth))
        )
        best_token = np.zeros(num_active, np.int32)
        best_score = np.full(num_active, -np.inf)
        if model.apart:
            candidates = candidates[
                model.apart(self.previous[candidates], token[candidates])
            ]
        else:
            path_scores = self.score[candidates] + model.scores[token[candidates]]
            np.maximum.at(best_score, self.lane[candidates], path_scores)
            candidates = candidates[path_scores == best_score[self.lane[candidates]]][
                ::-1
            ]
        best_token[self.lane[candidates]] = token[candidates]

        survivor_indices = np.flatnonzero(is_active & (node != 0))
        old = self.lane, self.boundary, node, self.previous, self.score
        new = (
            np.arange(num_active),
            np.full(num_active, depth + 1, np.int32),
            np.zeros(num_active, np.int32),
            best_token,
            best_score,
        )
        survivors = (
            np.concatenate([values[survivor_indices], new_values])
            for values, new_values in zip(old, new)
        )
        self.lane, self.boundary, self.node, self.previous, self.score = survivors
        return best_token

    def _meeting_points(self, chars_read: int, num_lanes: int) -> np.ndarray:
        """Return the last boundary shared by all survivor paths in each lane, or the lane's end if fully read."""
        convergence = self.ends[:num_lanes].copy()
        is_active = self.ends[self.lane] > chars_read
        lane = self.lane[is_active]
        boundary = self.boundary[is_active].astype(np.int64)
        while True:
            np.minimum.at(convergence, lane, boundary)
            is_ahead = boundary > convergence[lane]
            if not is_ahead.any():
                return convergence
            boundary[is_ahead] -= self.model.sizes[
                self._piece_before(boundary[is_ahead], lane[is_ahead])
            ]

    def _commit(
        self, convergence: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lane = np.arange(len(convergence))
        boundary = convergence
        while (is_pending := boundary > self.committed[lane]).any():
            lane = lane[is_pending]
            boundary = boundary[is_pending]
            token = self._piece_before(boundary, lane)
            yield self.starts[lane] + boundary - 1, token
            boundary = boundary - self.model.sizes[token]
        self.committed = convergence

    def _piece_before(self, boundary: np.ndarray, lane: np.ndarray) -> np.ndarray:
        return self.window[boundary - 1 - self.window_start, lane]


class PieceDecoder:
    """Decoder for a SentencePiece model. Strips the dummy prefix space that encoding adds at the start of a text."""

    def __init__(self, model_file: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_file)
        dummy_prefix = SPACE if model.normalizer_spec.add_dummy_prefix else ""

        def piece_to_bytes(piece, prefix: str) -> bytes:
            if piece.type == piece.BYTE:
                return bytes([int(piece.piece[1:-1], 16)])
            special_forms = {
                piece.CONTROL: "",
                piece.UNKNOWN: model.trainer_spec.unk_surface,
            }
            return special_forms.get(
                piece.type, piece.piece.removeprefix(prefix).replace(SPACE, " ")
            ).encode()

        surface_forms = [
            piece_to_bytes(piece, prefix)
            for prefix in ("", dummy_prefix)
            for piece in model.pieces
        ]
        self._spellings = pa.array(surface_forms, pa.large_binary())
        self._visible = np.array(
            [piece.type != piece.CONTROL for piece in model.pieces]
        )
        self._unknown = next(
            piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.type == piece.UNKNOWN
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        vocab_size = len(self._visible)
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        offsets = np.cumulative_sum(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), include_initial=True
        )
        visible_positions = np.flatnonzero(self._visible[ids])
        first_indices = np.unique(np.searchsorted(visible_positions, offsets))[:-1]
        ids[visible_positions[first_indices]] += vocab_size
        data, byte_offsets = flatten_to_numpy(self._spellings.take(ids))
        texts = [
            _decode_utf8_lossy(text)
            for text in packed(data, byte_offsets[offsets]).to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _decode_utf8_lossy(text: bytes) -> str:
    try:
        return text.decode()
    except UnicodeDecodeError:
        return text.decode(errors="surrogateescape").translate(
            INVALID_BYTE_REPLACEMENTS
        )
