"""Token ids of whole texts, packed into the rows of fixed-width matrices."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.packing import CapacityTree

#: How text is split before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are split at once: runs of white space much longer than this exceed the splitter's limits.
PART = 200_000
#: Up to the last space after a word. No token spans the two, so a cut there changes nothing.
WHOLE_WORDS = re.compile(r".*\S(?= )", re.DOTALL)
COLUMNS = "input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<bigint>, pieces array<int>, n_tokens int"


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """An encoding from the contents of a rank file: a line for each token, its bytes in base64 and its id."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text of any length.

    They are those of the text as a whole, unless more than PART characters in a row
    have no space after a word; such a run is cut, and decodes to the same text.
    """
    ids, at = [], 0
    while len(text) - at > PART:
        words = WHOLE_WORDS.match(text, at, at + PART)
        end = words.end() if words else at + PART
        ids += encoding.encode_ordinary(text[at:end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def pack_rows(lengths: list[int], width: int) -> list[list[int]]:
    """Members of each row by best-fit decreasing: longest first, to the row with the least room that holds it."""
    tree, rows = CapacityTree(width), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        number, room = tree.take(lengths[i]) or (len(rows), width)
        if number == len(rows):
            rows.append([])
        rows[number].append(i)
        tree.add(number, room - lengths[i])
    return rows


def token_rows(
    docs: DataFrame, ranks_file: str, doc_id: str = "doc_id", text: str = "text", width: int = 2048, end_id: int = 50256, window_tokens: int = 4_000_000
) -> DataFrame:
    """Rows of ``width`` token ids that hold every document whole.

    Each document is its tokens and ``end_id``. Longer ones are cut into pieces of
    ``width`` and a rest. A row is one line of the id matrix:

    - input_ids: ``width`` little-endian 16-bit ids (``end_id`` after the last piece);
    - position_ids: as many 16-bit positions, which start from 0 with every piece;
    - cu_seqlens: where pieces start and the last one ends, from 0;
    - doc_ids, pieces: the document and the number of each piece, from 0;
    - n_tokens: ids that belong to pieces.

    A task packs about ``window_tokens`` at a time, where the rows are read, so nothing
    is shuffled. A null text is an empty one, with ``end_id`` alone; repeated rows are
    packed as often as they come. ``ranks_file`` is read on the driver, its vocabulary
    must have at most 65,536 ids.
    """
    with open(ranks_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def emit(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
        rows = pack_rows([len(ids) for _, _, ids in pieces], width)
        for at in range(0, len(rows), 512):
            block = rows[at : at + 512]
            matrix, positions = np.full((len(block), width), end_id, "<u2"), np.zeros((len(block), width), "<u2")
            bounds = []
            for line, members in enumerate(block):
                ends = np.cumsum([0, *(len(pieces[i][2]) for i in members)])
                for i, start, end in zip(members, ends, ends[1:], strict=False):
                    matrix[line, start:end] = pieces[i][2]
                    positions[line, start:end] = np.arange(end - start)
                bounds.append(ends.tolist())
            columns = [
                pa.array([line.tobytes() for line in matrix], pa.binary()),
                pa.array([line.tobytes() for line in positions], pa.binary()),
                pa.array(bounds, pa.list_(pa.int32())),
                pa.array([[pieces[i][0] for i in members] for members in block], pa.list_(pa.int64())),
                pa.array([[pieces[i][1] for i in members] for members in block], pa.list_(pa.int32())),
                pa.array([b[-1] for b in bounds], pa.int32()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["input_ids", "position_ids", "cu_seqlens", "doc_ids", "pieces", "n_tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(shared.value)
        pieces: list[tuple] = []
        held = 0
        for batch in batches:
            for row in range(batch.num_rows):
                doc, value = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
                ids = np.array([*encode(encoding, value or ""), end_id], "<u2")
                pieces += [(doc, k, ids[at : at + width]) for k, at in enumerate(range(0, len(ids), width))]
                held += len(ids)
                if held >= window_tokens:
                    yield from emit(pieces)
                    pieces, held = [], 0
        if pieces:
            yield from emit(pieces)

    return docs.select(F.col(doc_id).cast("bigint"), F.col(text)).mapInArrow(run, COLUMNS)
