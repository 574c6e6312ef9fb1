"""Encode distinct words and reassemble a document's token ids or pieces after a join."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A byte-level vocabulary maps printable bytes to themselves and all other bytes to characters starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_TO_CHAR = {byte: byte for byte in _PRINTABLE} | {
    byte: 0x100 + offset
    for offset, byte in enumerate(sorted({*range(0x100)} - {*_PRINTABLE}))
}


def encode_words(
    batches: Iterable[pa.Array], tokenizer_json: str
) -> Iterator[pa.Array]:
    """Encode each word as token ids: a single id for an added token, otherwise its byte-level BPE encoding."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    added_tokens = {
        token.content: [token_id]
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    tokenize = tokenizer.model.tokenize

    def encode_word(word: str) -> list[int]:
        return added_tokens.get(word) or [
            token.id
            for token in tokenize(
                word.encode().decode("latin-1").translate(BYTE_TO_CHAR)
            )
        ]

    for words in batches:
        yield pa.array(
            map(encode_word, words.to_numpy(zero_copy_only=False)), pa.list_(pa.int32())
        )


def merge_token_ids(
    texts: pa.Array, frequent_words: pa.Table, rare_ids: pa.Array
) -> pa.Array:
    """Build each text's token ids by lookup in ``frequent_words``, filling misses from its ``rare_ids`` in order."""
    frequent_ids = frequent_words["ids"].combine_chunks()
    flat_rare_ids = rare_ids.flatten()
    indices = (
        pc.index_in(texts.flatten(), frequent_words["word"])
        .fill_null(-1)
        .to_numpy()
        .copy()
    )
    if np.count_nonzero(indices < 0) != len(flat_rare_ids):
        raise RuntimeError("The documents changed while they were being encoded.")
    indices[indices < 0] = len(frequent_ids) + np.arange(len(flat_rare_ids))
    encoded = pa.concat_arrays(
        [frequent_ids, flat_rare_ids.cast(frequent_ids.type)]
    ).take(indices)
    return pa.ListArray.from_arrays(
        encoded.offsets.take(pc.subtract(texts.offsets, texts.offsets[0])),
        encoded.values,
    )


def _concat_with_document_offsets(
    batches: list[pa.RecordBatch],
) -> tuple[pa.RecordBatch, np.ndarray]:
    rows = pa.concat_batches(batches)
    positions = rows["position"].to_numpy()
    if ((np.diff(positions, prepend=-1) != 1) & (positions != 0)).any():
        raise RuntimeError("The rows of a document must arrive together and in order.")
    return rows, np.append(np.flatnonzero(positions == 0), len(rows))


def _rebatch_by_document(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign batches to document boundaries and yield each batch with its document offsets."""
    pending = []
    for batch in batches:
        if (
            pending
            and (last_start := len(batch) - 1 - batch["position"][-1].as_py()) >= 0
        ):
            yield _concat_with_document_offsets([*pending, batch[:last_start]])
            pending, batch = [], batch[last_start:]
        pending.append(batch)
    if pending:
        yield _concat_with_document_offsets(pending)


def gather_text(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate and decode byte chunks into one row per document, replacing invalid UTF-8 with U+FFFD."""
    for rows, offsets in _rebatch_by_document(batches):
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, rows["bytes"]), b"")
        texts = pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )
        yield pa.record_batch([rows["head"].flatten(), texts], names=["head", "text"])
