"""SentencePiece encoding and decoding, with large documents distributed across tasks.

An encoding is the best path through a lattice of pieces. A large document is split into chunks at
arbitrary characters. The state at a chunk boundary is the piece covering the preceding character,
and each chunk yields a transfer matrix of the best scores from its entry states to its exit states.
Max-plus matrix multiplication is associative, so a two-level scan finds the state at every
boundary. The chunks are then backtraced independently, giving the same pieces as the whole text
would. Single-chunk documents skip the scan.
"""

import math
import os
import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    flatten,
    floor,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    substr,
)

from sirengrid.llm.batches import (
    Columns,
    to_list_array,
    from_list_array,
    map_groups,
    map_partitions,
    map_texts,
    counts_to_offsets,
    prepare_session,
    slice_by_size,
    rows_to_columns,
)
from sirengrid.llm.documents import select_id_and_text
from sirengrid.llm.piece_lattice import (
    WORD_BOUNDARY_MARKER,
    Edge,
    PieceModel,
    Pieces,
    load_model,
)
from sirengrid.llm.words import to_code_points, to_strings
from sirengrid.runtime import materialize
from sirengrid.sources.files import Files

DEFAULT_MODEL = "piece_bpe_32k.model"
CHUNK_CHARS = 2**15
# The number of matrices multiplied per task. Two levels cover Spark's maximum string length.
FAN_IN = 256

RESULT_SCHEMA = (
    "doc_id bigint, n_tokens bigint, token_ids array<int>, round_trip boolean"
)

# Use large slices, because each unique word is encoded once per slice.
_SLICE_BYTES = 2**21
_SLICE_IDS = 2**20
_BOUNDARY_CHARS = 2**18
_WORD_START = re.compile(f"(?<=[^{WORD_BOUNDARY_MARKER}]){WORD_BOUNDARY_MARKER}")
_STATES_SCHEMA = "row bigint, part int, entry int, exit int"


def default_model_path() -> str:
    """Return the URI of the default model, located via the TOKENIZER_DIR environment variable."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"


def encode_documents(
    docs: DataFrame,
    model_path: str | None = None,
    chunk_chars: int = CHUNK_CHARS,
    fan_in: int = FAN_IN,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each input row, returning `doc_id`, `n_tokens`, `token_ids` and `round_trip`.

    `round_trip` is true if decoding the ids reproduces the text, which normalization can prevent.
    Null and empty texts produce no tokens. Null and duplicate ids pass through. The model must be
    unigram or BPE, without user-defined symbols; only the driver reads the model file.
    """
    model_bc = _broadcast_model(docs.sparkSession, model_path)
    texts = select_id_and_text(docs, id_column, text_column)
    is_large = (octet_length("text") > chunk_chars).eqNullSafe(True)
    encode = partial(_encode_unchunked, model_bc)
    unchunked = map_texts(texts.filter(~is_large), encode, RESULT_SCHEMA, _SLICE_BYTES)
    return unchunked.union(
        _encode_in_chunks(texts.filter(is_large), model_bc, chunk_chars, fan_in)
    )


def decode_tokens(
    spark: SparkSession, token_ids: Column, model_path: str | None = None
) -> Column:
    """Decode an array of ids. Null stays null; null or invalid ids decode as the unknown piece."""
    model_bc = _broadcast_model(spark, model_path)

    def decode(id_lists: pa.Array) -> pa.Array:
        model, texts = load_model(model_bc.value), []
        for part in _slice_token_ids(id_lists):
            ids, offsets = from_list_array(id_lists[part])
            ids = np.where((ids >= 0) & (ids < model.size), ids, model.unknown).astype(
                np.int32
            )
            texts += model.decode(Pieces(ids, offsets))
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    return arrow_udf(decode, "string")(token_ids)


def _broadcast_model(spark: SparkSession, path: str | None) -> Broadcast:
    prepare_session(spark)
    return spark.sparkContext.broadcast(
        Files(spark).read_bytes(str(path or default_model_path()))
    )


def _slice_token_ids(id_lists: pa.Array) -> Iterator[slice]:
    return slice_by_size(
        pc.list_value_length(id_lists).fill_null(0).to_numpy() + 1, _SLICE_IDS
    )


def _digest(text: str) -> bytes:
    return xxhash.xxh3_128_digest(text.encode())


def _build_result_columns(
    model: PieceModel, doc_ids: pa.Array, pieces: Pieces, digests: list[bytes]
) -> Columns:
    pieces = model.join_unknown_runs(pieces)
    pairs = zip(model.decode(pieces), digests, strict=True)
    round_trip = [_digest(text) == digest for text, digest in pairs]
    return doc_ids, np.diff(pieces.offsets), to_list_array(*pieces), round_trip


def _encode_unchunked(shared: Broadcast, batch: pa.RecordBatch) -> Columns:
    model = load_model(shared.value)
    texts = to_strings(batch["text"])
    pieces = model.encode(list(map(model.normalize, texts)))
    return _build_result_columns(
        model, batch["doc_id"], pieces, list(map(_digest, texts))
    )


def _encode_in_chunks(
    texts: DataFrame, model_bc: Broadcast, size: int, fan_in: int
) -> DataFrame:
    schema = (
        "row bigint, doc_id bigint, digest binary, part int, text string, "
        "entries array<int>, exits array<int>, matrix array<array<double>>"
    )
    with_row_id = texts.withColumn("row", monotonically_increasing_id())
    split = partial(_split_into_chunks, model_bc, size)
    chunks = materialize(map_texts(with_row_id, split, schema, _SLICE_BYTES))
    states = scan_states(chunks.select("row", "part", "matrix"), fan_in)

    start = col("entries")[col("entry")]
    end = col("exits")[col("exit")]
    chunk_keys = ["row", "doc_id", "digest", "part"]
    aligned_chunks = (
        chunks.repartition("row", "part")
        .join(states.hint("shuffle_hash"), ["row", "part"])
        .select(*chunk_keys, substr("text", start + 1, end - start).alias("text"))
    )

    def encode_chunks(batch: pa.RecordBatch) -> Columns:
        pieces = load_model(model_bc.value).encode(batch["text"].to_pylist())
        return *batch.select(chunk_keys).columns, to_list_array(*pieces)

    def build_results(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in (
            batch[part] for batch in batches for part in _slice_token_ids(batch["ids"])
        ):
            pieces = Pieces(*from_list_array(rows["ids"]))
            digests = rows["digest"].to_pylist()
            yield _build_result_columns(
                load_model(model_bc.value), rows["doc_id"], pieces, digests
            )

    schema = "row bigint, doc_id bigint, digest binary, part int, ids array<int>"
    encoded = map_texts(aligned_chunks, encode_chunks, schema, _SLICE_BYTES)
    ordered_ids = flatten(sort_array(collect_list(struct("part", "ids")))["ids"])
    merged = (
        encoded.repartition("row")
        .groupBy("row", "doc_id", "digest")
        .agg(ordered_ids.alias("ids"))
    )
    return map_partitions(merged, build_results, RESULT_SCHEMA)


def _split_into_chunks(shared: Broadcast, size: int, batch: pa.RecordBatch) -> Columns:
    """Return each chunk's text, entry and exit state end offsets, and transfer matrix."""
    model = load_model(shared.value)
    chunks = []
    chunk_transitions = []
    if size < 4 * model.longest:
        raise ValueError("a chunk must be four times as long as the longest piece")
    doc_keys = batch.select(["row", "doc_id"]).to_pylist()
    for doc_key, raw_text in zip(doc_keys, to_strings(batch["text"]), strict=True):
        text, doc_fields = model.normalize(raw_text), (
            *doc_key.values(),
            _digest(raw_text),
        )
        n_chunks = max(1, math.ceil(len(text) / size))
        boundaries = [len(text) * n // n_chunks for n in range(n_chunks + 1)]
        states = [model.edges_over(text, boundary) for boundary in boundaries]
        for part, (start, end) in enumerate(pairwise(boundaries)):
            end_offsets = (
                [edge.end - start for edge in edges]
                for edges in states[part : part + 2]
            )
            chunks.append(
                (*doc_fields, part, text[start : end + model.longest], *end_offsets)
            )
            chunk_transitions.append(_find_transitions(text, *states[part : part + 2]))
    scores = _score_transitions(
        model,
        [transition for transitions in chunk_transitions for transition in transitions],
    )
    return *rows_to_columns(chunks), [
        [next(scores) for _ in transitions] for transitions in chunk_transitions
    ]


def _find_transitions(
    text: str, entries: list[Edge], exits: list[Edge]
) -> list[tuple[int, str, list[Edge]]]:
    """Return each entry state's piece, the text after it, and the exit states within that text.

    Every path passes through the start of each complete word in the chunk. Those words add the same
    constant to every matrix element, so they are omitted.
    """
    low = max(edge.end for edge in entries)
    high = min(edge.start for edge in exits)
    head_end = tail_start = high
    if first_word := _WORD_START.search(text, low, high):
        head_end = first_word.start()
        last_marker = text.rfind(WORD_BOUNDARY_MARKER, head_end, high)
        tail_start = head_end + len(
            text[head_end:last_marker].rstrip(WORD_BOUNDARY_MARKER)
        )
    tail = text[tail_start : max(edge.start for edge in exits)]
    transitions = []
    for entry in entries:
        shift = entry.end + tail_start - head_end
        shifted_exits = [
            Edge(start - shift, end - shift, piece) for start, end, piece in exits
        ]
        transitions.append(
            (entry.piece, text[entry.end : head_end] + tail, shifted_exits)
        )
    return transitions


def _score_transitions(
    model: PieceModel, transitions: list[tuple[int, str, list[Edge]]]
) -> Iterator[list[float]]:
    """Yield one transfer matrix row per transition."""
    for part in slice_by_size(
        np.array([len(text) + 1 for _, text, _ in transitions]), _BOUNDARY_CHARS
    ):
        prev_pieces, texts, all_exits = rows_to_columns(transitions[part])
        offsets = counts_to_offsets(list(map(len, texts)))
        best_scores, last_pieces = model.forward(
            to_code_points("".join(texts)), offsets, np.array(prev_pieces)
        )
        for index, exits in enumerate(all_exits):
            starts, _, pieces = np.array(exits).T
            starts += offsets[index] + index
            yield (
                best_scores[starts] + model.weights(last_pieces[starts], pieces)
            ).tolist()


def scan_states(transfers: DataFrame, fan_in: int) -> DataFrame:
    """Find the `entry` and `exit` state of each `part` on the best path through a `row`'s matrices.

    The up-sweep multiplies runs of `fan_in` matrices. The best path through those products fixes
    the states between runs, and the down-sweep resolves each run given its boundary states.
    """
    runs = transfers.withColumn("run", floor(col("part") / fan_in).cast("int"))
    schema = "row bigint, part int, matrix array<array<double>>"
    products = map_groups(runs, ["row", "run"], _multiply_transfer_matrices, schema)
    run_states = map_groups(products, ["row"], _resolve_states, _STATES_SCHEMA)
    runs_with_states = runs.join(
        run_states.withColumnRenamed("part", "run"), ["row", "run"]
    )
    return map_groups(runs_with_states, ["row", "run"], _resolve_states, _STATES_SCHEMA)


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in max-plus algebra: result[i, j] = max_k(left[i, k] + right[k, j])."""
    return (left[:, :, None] + right).max(axis=1)


def _multiply_transfer_matrices(run: pa.Table) -> Iterator[tuple]:
    matrices = map(np.array, run.sort_by("part")["matrix"].to_pylist())
    yield run["row"][0].as_py(), run["run"][0].as_py(), reduce(
        max_plus, matrices
    ).tolist()


def _resolve_states(run: pa.Table) -> Iterator[tuple]:
    """Find the best path through consecutive matrices, from `entry` to `exit` if provided."""
    steps = run.sort_by("part").to_pylist()
    matrices = [np.array(step["matrix"]) for step in steps]
    scores = np.where(
        np.arange(len(matrices[0])) == steps[0].get("entry", 0), 0, -np.inf
    )
    backpointers = []
    for matrix in matrices:
        totals = scores[:, None] + matrix
        backpointers.append(totals.argmax(axis=0))
        scores = totals.max(axis=0)
    state = steps[0].get("exit", scores.argmax())
    for step, entries in zip(reversed(steps), reversed(backpointers), strict=True):
        yield step["row"], step["part"], entries[state], state
        state = entries[state]
