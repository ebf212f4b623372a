"""Exact substring deduplication across a corpus, using suffix sorting over a prefix-free parse.

See ``prefix_free`` for the definitions of phrases, contexts and cores. Phrase fingerprints are shuffled by core,
which resolves most phrases: a context that occurs twice is entirely duplicated, and the only context at a core has
no duplicates. What remains is the dictionary of distinct contexts that share a core, which occur at the boundaries
of repeats. Only these have their bytes fetched and their suffixes sorted. A hot core, with too many contexts for
one task, is reparsed at a finer granularity.

Fingerprints use 64 bits for the core and another 64 for the context. Everything else is compared byte by byte.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    inline,
    lag,
    lead,
    lit,
    pmod,
    shiftright,
    sort_array,
    substring,
    transform,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from waymark.llm.corpus import (
    KEY_COLUMNS,
    select_keyed_texts,
    split_by_candidate_keys,
    text_or_empty,
    with_struct_fields,
    join_document_results,
)
from waymark.llm.prefix_free import MAX_TRIGGER_GAP, Parsing
from waymark.llm.tasks import batch_by_size, map_texts, prepare_executors
from waymark.operators.skew import lookup_join, get_shuffle_partitions
from waymark.sources.scratch import materialize

# A segment is a slice of a document starting at byte ``origin``: the whole text in the first pass, one context later.
_SEGMENT_KEY = [*KEY_COLUMNS, "origin"]
_PHRASE_SCHEMA = (
    "doc_key bigint, stretch bigint, home bigint, context bigint, place bigint"
)
_RUN_SCHEMA = "doc_key bigint, text_key int, first bigint, last bigint"

_BLOCK_BYTES = 2**18
_PHRASES_PER_BATCH = 500_000
_CONTEXTS_PER_SORT = 20_000
# The parse is by far the largest shuffle, so a phrase's position in its segment is bit-packed into one integer.
# These are the fields and their bit widths, starting from the least significant bit.
_POSITION_FIELD_BITS = {
    "repeated": 1,
    "contested": 1,
    "lead": MAX_TRIGGER_GAP.bit_length(),
    "extent": _BLOCK_BYTES.bit_length(),
    "first": 31,
}
_POSITION_FIELD_SHIFTS = dict(
    zip(_POSITION_FIELD_BITS, np.cumsum([0, *_POSITION_FIELD_BITS.values()]).tolist())
)


def find_repeats(
    docs: DataFrame, min_bytes: int = 200, crowd: int = 2_000
) -> DataFrame:
    """Find documents with a substring of ``min_bytes`` bytes that also occurs elsewhere in the same or another one.

    Returns their ``KEY_COLUMNS``, the maximal ``spans`` of UTF-8 bytes covered by such substrings, and the remaining
    bytes as ``kept``. All occurrences are removed, including overlapping ones, and matches never cross documents.
    A core with more than ``crowd`` contexts is reparsed; this threshold affects the plan but not the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    prepare_executors(docs.sparkSession)
    segments = select_keyed_texts(docs).select(
        *KEY_COLUMNS,
        lit(0).alias("origin"),
        lit(False).alias("repeated"),
        col("text").cast("binary").alias("data"),
    )
    candidate_docs, runs = None, []
    for parsing in Parsing.coarse_to_fine(min_bytes):
        shared_phrases = _find_shared_phrases(segments, parsing)
        candidate_segments, _ = split_by_candidate_keys(
            segments.drop("repeated"), shared_phrases
        )
        parsed = materialize(candidate_segments.join(shared_phrases, _SEGMENT_KEY))
        candidate_docs = parsed if candidate_docs is None else candidate_docs
        runs.append(_find_repeated_runs(shared_phrases))

        contexts = _extract_contexts(parsed, parsing)
        core_counts = materialize(contexts.groupBy("core").count())
        hot_cores = core_counts.filter(col("count") > crowd).select("core")
        total, max_count = core_counts.agg(F.sum("count"), F.max("count")).first()
        if (max_count or 0) <= crowd:
            runs.append(_find_runs_by_suffix_sort(contexts, parsing, total or 0))
            break
        hot_cores = materialize(hot_cores)
        runs.append(
            _find_runs_by_suffix_sort(
                lookup_join(contexts, hot_cores, ["core"], "left_anti"), parsing, total
            )
        )
        segments = lookup_join(contexts, hot_cores, ["core"], "left_semi").select(
            segments.columns
        )

    doc_runs = (
        reduce(DataFrame.union, runs)
        .groupBy(*KEY_COLUMNS)
        .agg(collect_list(array("first", "last")).alias("runs"))
    )
    texts = (
        candidate_docs.select(*KEY_COLUMNS, "data")
        .dropDuplicates(KEY_COLUMNS)
        .join(doc_runs, KEY_COLUMNS)
    )
    schema = "spans array<struct<start: bigint, end: bigint>>, kept binary"
    bounds = flatten(sort_array("runs"))
    deduplicated = map_texts(
        docs.sparkSession,
        partial(_remove_spans, min_bytes),
        schema,
        col("data"),
        bounds,
    )
    return with_struct_fields(texts, deduplicated).select(*KEY_COLUMNS, "spans", "kept")


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, crowd: int = 2_000
) -> DataFrame:
    """Add the ``spans`` that ``find_repeats`` removes from each text, and the remaining bytes as ``kept``.

    ``kept`` is binary because a span may end inside a multi-byte character. Null, empty or short text has no spans
    and nothing is removed from it. Duplicate rows repeat their entire text, so it is removed from every copy.
    """

    def build_result_columns(result: Column) -> dict[str, Column]:
        full_text = text_or_empty().cast("binary")
        return {
            "spans": coalesce(result.spans, array()),
            "kept": coalesce(result.kept, full_text),
        }

    return join_document_results(
        docs, find_repeats(docs, min_bytes, crowd), build_result_columns
    )


def _find_shared_phrases(segments: DataFrame, parsing: Parsing) -> DataFrame:
    """Collect, per segment, the ``places`` of phrases that are duplicated or represent a context at a shared core."""
    phrases = segments.mapInArrow(partial(_parse_batches, parsing), _PHRASE_SCHEMA)
    window = Window.partitionBy("home").orderBy("context")
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    context = col("context")
    position = col("place")
    matches_previous = lag(context).over(window).eqNullSafe(context)
    matches_next = lead(context).over(window).eqNullSafe(context)
    shares_core = (
        F.min(context).over(unbounded) != F.max(context).over(unbounded)
    ) | F.max(_unpack_flag("contested")).over(unbounded)
    repeated = (_unpack_flag("repeated") | matches_previous | matches_next).cast("int")
    contested = (shares_core & ~matches_previous).cast("int")
    flagged = phrases.withColumn(
        "place", position.bitwiseAND(~0b11) + repeated + 2 * contested
    )
    shared_phrases = flagged.filter(
        _unpack_flag("repeated") | _unpack_flag("contested")
    )
    return materialize(
        shared_phrases.groupBy("doc_key", "stretch")
        .agg(collect_set("place").alias("places"))
        .selectExpr(
            "doc_key",
            "int(stretch >> 32) AS text_key",
            "int(stretch & 4294967295) AS origin",
            "places",
        )
    )


def _unpack_field(name: str, position: Column | str = "place") -> Column:
    return (
        shiftright(position, _POSITION_FIELD_SHIFTS[name])
        .bitwiseAND(2 ** _POSITION_FIELD_BITS[name] - 1)
        .cast("int")
    )


def _unpack_flag(name: str, position: Column | str = "place") -> Column:
    return _unpack_field(name, position) == 1


def _find_repeated_runs(phrases: DataFrame) -> DataFrame:
    """Return the runs of suffixes in repeated phrases, merging adjacent phrases into a single run."""
    repeated = F.filter(sort_array("places"), lambda pos: _unpack_flag("repeated", pos))
    starts = transform(repeated, lambda pos: _unpack_field("first", pos))
    ends = transform(
        repeated,
        lambda pos: _unpack_field("first", pos) + _unpack_field("extent", pos) + 1,
    )
    runs = inline(
        arrays_zip(array_except(starts, ends), array_except(ends, starts))
    ).alias("start", "end")
    return phrases.select(*_SEGMENT_KEY, runs).selectExpr(
        *KEY_COLUMNS, "origin + start AS first", "origin + end - 1 AS last"
    )


def _extract_contexts(parsed: DataFrame, parsing: Parsing) -> DataFrame:
    """Extract each ``contested`` phrase's context as a segment, with its trigger offset (``lead``) and ``core``."""
    phrases = parsed.withColumn("place", explode("places")).filter(
        _unpack_flag("contested")
    )
    contexts = phrases.select(
        *KEY_COLUMNS,
        (col("origin") + _unpack_field("first")).alias("origin"),
        _unpack_flag("repeated").alias("repeated"),
        substring(
            "data", _unpack_field("first") + 1, _unpack_field("extent") + parsing.depth
        ).alias("data"),
        _unpack_field("lead").alias("lead"),
    )
    return contexts.withColumn(
        "core", xxhash64(substring("data", col("lead") + 1, parsing.core_bytes))
    )


def _find_runs_by_suffix_sort(
    contexts: DataFrame, parsing: Parsing, num_contexts: int
) -> DataFrame:
    """Find runs of repeated suffixes in contexts whose cores are not hot. Cores are bucketed to share a sort."""

    def find_bucket_runs(bucket: pa.Table) -> pa.Table:
        row_index, first, last = parsing.repeated_runs(
            bucket["data"].to_pylist(), bucket["lead"].to_numpy()
        )
        origin = bucket["origin"].to_numpy()[row_index]
        keys = {name: bucket[name].take(row_index) for name in KEY_COLUMNS}
        return pa.table(keys | {"first": origin + first, "last": origin + last})

    num_buckets = max(
        math.ceil(num_contexts / _CONTEXTS_PER_SORT),
        8 * get_shuffle_partitions(contexts.sparkSession),
    )
    return contexts.groupBy(pmod("core", lit(num_buckets))).applyInArrow(
        find_bucket_runs, _RUN_SCHEMA
    )


def _parse_batches(
    parsing: Parsing, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse segments into phrases. Long segments are read in overlapping chunks, which yields the same triggers."""
    chunks = (
        (
            doc_key,
            text_key << 32 | origin,
            repeated,
            offset,
            data[offset : offset + _BLOCK_BYTES + parsing.depth - 1],
        )
        for batch in batches
        for doc_key, text_key, origin, repeated, data in zip(
            *(column.to_pylist() for column in batch.columns)
        )
        for offset in range(0, len(data) - parsing.depth + 1, _BLOCK_BYTES)
    )
    blocks = (
        _parse_block(parsing, block)
        for block in batch_by_size(chunks, lambda chunk: len(chunk[-1]), _BLOCK_BYTES)
    )
    for group in batch_by_size(
        blocks, lambda block: block.shape[1], _PHRASES_PER_BATCH
    ):
        yield _preaggregate_phrases(np.concatenate(group, axis=1))


def _parse_block(parsing: Parsing, chunks: list[tuple]) -> np.ndarray:
    """Return a matrix with one row per ``_PHRASE_SCHEMA`` column, using the core as the partition key (``home``)."""
    *metadata, texts = zip(*chunks)
    doc_key, segment_key, repeated, offset = np.array(metadata, np.int64)
    data = b"".join(texts)
    lengths = np.array([len(text) for text in texts])
    ends = np.cumsum(lengths)
    chunk_index, first, last, trigger = parsing.phrases(data, ends)

    def hash_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        hashes = [
            xxh3_64_intdigest(data[start:stop])
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        return np.array(hashes, np.uint64).view(np.int64)

    fields = {
        "repeated": repeated[chunk_index],
        "lead": trigger - first,
        "extent": last - first,
        "first": first + (offset - ends + lengths)[chunk_index],
    }
    position = sum(
        values << _POSITION_FIELD_SHIFTS[name] for name, values in fields.items()
    )
    core = hash_ranges(trigger, trigger + parsing.core_bytes)
    context = hash_ranges(first, last + parsing.depth)
    return np.stack(
        [doc_key[chunk_index], segment_key[chunk_index], core, context, position]
    )


def _preaggregate_phrases(phrases: np.ndarray) -> pa.RecordBatch:
    """Flag duplicates and shared cores within a batch, and key only one phrase per core by that core to avoid skew.

    The first phrase of each remaining context is keyed by context, to colocate it with its duplicates. The rest get
    salted keys.
    """
    doc_key, segment_key, core, context, position = phrases[
        :, np.lexsort((phrases[3], phrases[2]))
    ]
    is_new_core = np.concatenate([[True], core[1:] != core[:-1]])
    is_new_context = is_new_core | np.concatenate([[True], context[1:] != context[:-1]])
    core_index = np.cumsum(is_new_core) - 1
    context_index = np.cumsum(is_new_context) - 1
    repeated = np.bincount(context_index)[context_index] > 1
    contested = is_new_context & (
        np.bincount(core_index[is_new_context])[core_index] > 1
    )
    position |= (
        repeated << _POSITION_FIELD_SHIFTS["repeated"]
        | contested << _POSITION_FIELD_SHIFTS["contested"]
    )
    salt = np.arange(len(core)) - np.flatnonzero(is_new_context)[context_index]
    partition_key = np.where(is_new_core, core, context + salt)
    return pa.record_batch(
        {
            "doc_key": doc_key,
            "stretch": segment_key,
            "home": partition_key,
            "context": context,
            "place": position,
        }
    )


def _remove_spans(
    depth: int, data: bytes, bounds: list[int]
) -> tuple[list[tuple[int, int]], bytes]:
    """Merge runs of repeated suffixes into spans, and return the spans and the bytes outside them.

    ``bounds`` holds the sorted runs as a flattened list of (first, last) pairs.
    """
    spans: list[tuple[int, int]] = []
    for first, last in zip(bounds[::2], bounds[1::2]):
        if spans and first <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], last + depth)
        else:
            spans.append((first, last + depth))
    edges = [0, *(edge for span in spans for edge in span), len(data)]
    return spans, b"".join(
        data[start:end] for start, end in zip(edges[::2], edges[1::2])
    )
