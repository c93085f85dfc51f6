"""SentencePiece encoding that keeps every piece's byte span in the original text, and decoding.

Texts are normalised here, which records their alignment with the source. The library's model, stripped of its own
normaliser, cuts the result into pieces, and the pieces' edges are projected back through the alignment. Ids equal
those of the library. Nothing is shuffled, and only the model is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from riskloom.llm.batches import WorkerLocal, lengths_to_offsets, slice_text_batches
from riskloom.llm.piece_normalizer import END_BYTE, SPACE_MARK, Normalizer
from riskloom.llm.words import encode_utf8

# A worker remembers the pieces of this many stretches of text, none longer than this.
MAX_CACHED_SEGMENTS = 500_000
MAX_CACHED_BYTES = 40

# A piece is its id and its length in the normalised text. The end of a text passes as a piece with this id.
_PIECE_DTYPE = np.dtype([("id", "<i4"), ("size", "<i4")])
_END_ID = -1


class PieceCodec:
    """A SentencePiece model as a task uses it.

    BPE never merges across two characters that stand side by side in no piece. Text is cut at all such places, and
    each distinct stretch between them is encoded once. Other kinds of models are given whole texts.
    """

    def __init__(self, serialized: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        spec = model.normalizer_spec
        trainer = model.trainer_spec
        pieces = model.pieces
        verbatim = [piece.piece for piece in pieces if piece.type == piece.USER_DEFINED]
        self._decoder = SentencePieceProcessor(model_proto=serialized)
        self._normalizer = Normalizer(
            spec, verbatim, trainer.treat_whitespace_as_suffix
        )
        self._space = SPACE_MARK if spec.escape_whitespaces else " "
        (
            spec.precompiled_charsmap,
            spec.add_dummy_prefix,
            spec.remove_extra_whitespaces,
        ) = (b"", False, False)
        self._segmenter = SentencePieceProcessor(model_proto=model.SerializeToString())

        spellings = [
            b"?" if piece.type == piece.BYTE else self._spelling(piece.piece)
            for piece in pieces
        ]
        self._sizes = np.array([len(spelling) for spelling in spellings])
        spelled = np.frombuffer(bytes([END_BYTE]).join(spellings), np.uint8)
        # Without byte fallback, neighbouring unknown characters become one piece, so they must stay together too.
        self._cuts = np.full(
            (256, 256), trainer.model_type == trainer.BPE and trainer.byte_fallback
        )
        self._cuts[spelled[:-1], spelled[1:]] = self._cuts[:, 0x80:0xC0] = False
        self._cuts[END_BYTE] = self._cuts[:, END_BYTE] = True
        self._known = {
            bytes([END_BYTE]): np.array((_END_ID, 1), _PIECE_DTYPE).tobytes()
        }

    def encode(self, texts: Sequence[bytes]) -> list[pa.ListArray]:
        """For each of some UTF-8 texts, the ids of its pieces, the byte at which each begins, and where each ends."""
        source = np.frombuffer(bytes([END_BYTE]).join([*texts, b""]), np.uint8)
        data, origins = self._normalizer.normalize(source)
        pieces = self._segment(data)
        closing = pieces["id"] == _END_ID
        counts = np.diff(np.flatnonzero(closing), prepend=-1)
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])[:-1].astype(
            np.int32
        )
        edges = origins[lengths_to_offsets(pieces["size"])[:-1]] - np.repeat(
            text_starts, counts
        )
        offsets = lengths_to_offsets(counts - 1).astype(np.int32)
        return [
            pa.ListArray.from_arrays(offsets, flat[~closing])
            for flat in (pieces["id"], edges, np.roll(edges, -1))
        ]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; null for a null list, or one with a null id or an id that the model lacks."""
        flat = ids.values.fill_null(-1).to_numpy()
        texts = []
        n_foreign = lengths_to_offsets((flat < 0) | (flat >= len(self._sizes)))
        for (start, stop), given in zip(
            pairwise(ids.offsets.to_pylist()), ids.is_valid().to_pylist()
        ):
            is_known = given and n_foreign[start] == n_foreign[stop]
            texts.append(
                self._decoder.decode(flat[start:stop].tolist()) if is_known else None
            )
        return pa.array(texts, pa.string())

    def _segment(self, data: np.ndarray) -> np.ndarray:
        """The pieces of normalised texts, end to end."""
        cuts = (
            np.flatnonzero(self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:]))
            + 1
        )
        buffers = [
            None,
            pa.py_buffer(np.concatenate([[0], cuts, [len(data)]])),
            pa.py_buffer(data),
        ]
        stretches = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) + 1, buffers
        ).dictionary_encode()
        distinct = stretches.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = list(map(self._known.get, distinct))
        fresh = self._encode_new(
            [stretch for stretch, pieces in zip(distinct, known) if pieces is None]
        )
        packed = pa.array(
            [pieces or next(fresh) for pieces in known], pa.large_binary()
        ).take(stretches.indices)
        return np.frombuffer(
            packed.buffers()[2],
            _PIECE_DTYPE,
            packed.total_values_length // _PIECE_DTYPE.itemsize,
        )

    def _encode_new(self, stretches: list[bytes]) -> Iterator[bytes]:
        """The packed pieces of each stretch. Frequent stretches are met first, so a full cache stays as it is."""
        ids = self._segmenter.encode(stretches, num_threads=1)
        offsets = lengths_to_offsets(list(map(len, ids)))
        pieces = np.zeros(offsets[-1], _PIECE_DTYPE)
        pieces["id"] = np.fromiter(chain.from_iterable(ids), np.int32)
        pieces["size"] = self._sizes[pieces["id"]]
        unknown = np.flatnonzero(pieces["id"] == self._segmenter.unk_id())
        for owner in np.unique(offsets.searchsorted(unknown, side="right") - 1):
            surfaces = self._segmenter.encode(stretches[owner].decode(), out_type=str)
            pieces["size"][offsets[owner] : offsets[owner + 1]] = [
                len(self._spelling(surface)) for surface in surfaces
            ]
        packed = pieces.tobytes()
        for stretch, (start, stop) in zip(
            stretches, pairwise((offsets * _PIECE_DTYPE.itemsize).tolist())
        ):
            if (
                len(stretch) <= MAX_CACHED_BYTES
                and len(self._known) < MAX_CACHED_SEGMENTS
            ):
                self._known[stretch] = packed[start:stop]
            yield packed[start:stop]

    def _spelling(self, piece: str) -> bytes:
        return piece.replace(self._space, " ").encode()


def _broadcast_codec(rows: DataFrame, model_file: str) -> WorkerLocal:
    return WorkerLocal(rows.sparkSession, PieceCodec, Path(model_file).read_bytes())


def encode_pieces(
    docs: DataFrame, model_file: str, *, decode: bool = False
) -> DataFrame:
    """Per row, ``doc_id`` and the ``ids`` of its whole ``text``, without begin or end ids, with their spans.

    Piece i stands for the bytes from ``begins[i]`` up to ``ends[i]`` of the original text. Spans adjoin and never cut
    a character: of several pieces for one character or rule match, the last has all its bytes and the others none, as
    has the space that the model puts first. With ``decode``, the same pass adds what the ids decode to as ``decoded``.

    A null or empty text has no pieces and decodes to an empty one. A very long text is encoded whole, and bytes that
    are not UTF-8 are first replaced by U+FFFD. Null, shared and repeated ids keep their rows, an empty table gives
    none, and other columns are ignored whatever their names.
    """
    codec = _broadcast_codec(docs, model_file)
    texts = docs.select("doc_id", encode_utf8(make_valid_utf8("text")).alias("text"))
    types = {
        "doc_id": texts.dtypes[0][1],
        **dict.fromkeys(("ids", "begins", "ends"), "array<int>"),
    }
    types |= {"decoded": "string"} if decode else {}

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ids, *spans = codec.get().encode(batch["text"].to_pylist())
            decoded = [codec.get().decode(ids)] if decode else []
            yield pa.record_batch([batch["doc_id"], ids, *spans, *decoded], list(types))

    return texts.mapInArrow(encode, ", ".join(map(" ".join, types.items())))


def decode_pieces(rows: DataFrame, model_file: str) -> DataFrame:
    """Per row, ``doc_id`` and the ``text`` that its ``ids`` decode to, however many they are.

    No ids give an empty text. A null list, or one with a null id or an id that the model lacks, gives null. Null,
    shared and repeated ``doc_id``s keep their rows, an empty table gives none, and other columns are ignored.
    """
    codec = _broadcast_codec(rows, model_file)
    ids = rows.select("doc_id", col("ids").try_cast("array<int>").alias("ids"))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.get().decode(batch["ids"])}
            )

    return ids.mapInArrow(decode, f"doc_id {ids.dtypes[0][1]}, text string")
