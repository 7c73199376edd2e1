"""Exact substring deduplication using a distributed merge sort of suffixes.

Sorting every suffix would shuffle hundreds of bytes per byte of text. A sparse suffix array finds
exactly the same repeats:

1. Each window of the minimum length selects a content-defined anchor (a minimizer), so identical
   windows have their anchors at the same offset, followed by the same *core* bytes. Suffixes start
   only at anchors, and those whose core is unique in the corpus are not sorted.
2. Each suffix is truncated at the end of its last window and stored with its *lead*, the bytes from
   the start of its first window up to the anchor. The lead and suffix together form a *snippet*.
3. Tasks sort their suffixes into front-coded runs, which are shuffled to co-locate equal cores. To
   limit skew, frequent snippets are deduplicated first, and the suffixes of any core that is still
   skewed are split into suffixes with longer cores, which spreads them across buckets.
4. Loser trees merge the runs and yield the longest common prefix (LCP) of adjacent suffixes. Two
   suffixes form a repeat if their LCP plus the common suffix of their leads reaches the minimum
   length.

Repeated word sequences are found with the same sort, after encoding each word as its hash.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from rowferry.frames import union_all
from rowferry.llm.arrays import Minimizers, flatten, to_list_array, find_minimizers
from rowferry.llm.corpus import (
    DistinctTexts,
    lookup,
    scratch_storage,
    text_bytes,
    text_key,
)
from rowferry.llm.spans import remove_spans, merge_spans
from rowferry.llm.suffix_runs import front_code, front_decode, merge_runs
from rowferry.llm.tasks import (
    Batches,
    rows_to_columns,
    map_texts,
    map_groups,
    map_partitions,
    text_batches,
)
from rowferry.llm.text import Spans, Texts
from rowferry.workspace import ScratchSpace, materialise

RUN_SUFFIXES = 20_000
# Above this count, all occurrences of a snippet are marked as repeats and only the first is sorted.
FREQUENT_ABOVE = 64
# A core is skewed if its number of snippets to sort exceeds both this and two average buckets.
MIN_CROWD = 1024

_MIN_LENGTH = 20
_MIN_WORDS = 3
_WORD_BYTES = 8
_SNIPPET_BATCH_SIZE = 2048
_SNIPPET_SCHEMA = "text_no long, start int, lead int, snippet binary"
_RUN_SCHEMA = (
    "core_bytes int, bucket long, shared array<int>, tails array<binary>, leads array<binary>,"
    " places array<array<long>>"
)

_TextEncoder = Callable[[Texts], Texts]


def remove_repeated_substrings(
    docs: DataFrame, length: int = 400, passage_words: int | None = None
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that occurs more than once.

    Returns each row's `doc_id`, its original `n_bytes`, the `starts` and `ends` of the merged
    removed spans, and the `kept` bytes, which may no longer be valid UTF-8. All occurrences are
    removed, including overlapping ones and those within a single document. Matches never cross
    document boundaries. Null text is treated as empty, and duplicate rows count as repeats.

    A long passage can be missed if its words are short or its copies are line-wrapped differently.
    If `passage_words` is set, each row therefore also gets `n_passage_words`, the number of input
    words covered by `find_repeated_passages` at that word count. This removes no additional text.
    """
    df = docs.select("doc_id", text_key(), text_bytes())
    spans = find_repeated_spans(docs, length)
    if passage_words is None:
        df = lookup(spans, "text_key").attach(df)
        count_columns = []
    else:
        df = _join_spans_and_counts(
            df, spans, _count_passage_words(find_repeated_passages(docs, passage_words))
        )
        count_columns = [coalesce("n_passage_words", lit(0)).alias("n_passage_words")]
    empty_array = array().cast("array<int>")
    df = df.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        *count_columns,
        *(coalesce(name, empty_array).alias(name) for name in ("starts", "ends")),
        "text",
    )
    schema = "starts array<int>, ends array<int>, kept binary"
    return map_texts(df, _remove_text_spans, schema, using=("starts", "ends"))


def find_repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Return the `starts` and `ends` of the merged repeated spans per `text_key` with repeats."""
    if length < _MIN_LENGTH:
        raise ValueError(f"repeats must be at least {_MIN_LENGTH} bytes long")
    return _find_covered_spans(docs, length, lambda texts: texts)


def find_repeated_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Return the spans covered by repeated sequences of `min_words` words, per `text_key`.

    `word_starts` and the exclusive `word_ends` are zero-based word offsets. Words are delimited by
    ASCII whitespace and compared by 64-bit hash. Repeats within a single document are included.
    """
    if min_words < _MIN_WORDS:
        raise ValueError(f"passages must be at least {_MIN_WORDS} words long")
    # Round inwards, because the hashes of the words adjacent to a passage may partially match.
    return _find_covered_spans(docs, min_words * _WORD_BYTES, _hash_words).selectExpr(
        "text_key",
        f"transform(starts, at -> int(ceil(at / {_WORD_BYTES}))) AS word_starts",
        f"transform(ends, at -> int(floor(at / {_WORD_BYTES}))) AS word_ends",
    )


def _count_passage_words(passages: DataFrame) -> DataFrame:
    sizes = zip_with("word_starts", "word_ends", lambda start, end: end - start)
    n_words = aggregate(sizes, lit(0).cast("long"), lambda acc, size: acc + size)
    return passages.select("text_key", n_words.alias("n_passage_words"))


def _join_spans_and_counts(
    df: DataFrame, spans: DataFrame, counts: DataFrame
) -> DataFrame:
    """Left join `spans` and `counts` to `df` on `text_key`, shuffling the texts at most once."""
    spans_lookup = lookup(spans, "text_key")
    counts_lookup = lookup(counts, "text_key")
    if spans_lookup.fits_broadcast or counts_lookup.fits_broadcast:
        return counts_lookup.attach(spans_lookup.attach(df))
    return lookup(
        materialise(spans.join(counts, "text_key", "full")), "text_key"
    ).attach(df)


def _hash_words(texts: Texts) -> Texts:
    words = texts.words()
    buffers = map(pa.py_buffer, (words.bounds * _WORD_BYTES, words.hashes()))
    return Texts(pa.Array.from_buffers(pa.large_binary(), len(texts), [None, *buffers]))


def _find_covered_spans(docs: DataFrame, length: int, spell: _TextEncoder) -> DataFrame:
    """Encode the texts with `spell` and return the spans covered by `length`-byte repeats."""
    with scratch_storage(docs) as scratch:
        corpus = DistinctTexts(docs, scratch)
        texts = corpus.describe(
            partial(_core_hashes, length, spell), "size int, cores array<long>"
        )
        texts = scratch.table(texts.where(col("size") >= length))
        candidates = corpus.fetch(_find_shared_core_anchors(texts, scratch))
        snippets = map_partitions(
            candidates, partial(_extract_snippets, length, spell), _SNIPPET_SCHEMA
        )
        snippets = scratch.table(snippets)

        n_snippets = snippets.count()
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = max(4 * n_partitions, n_snippets // RUN_SUFFIXES)
        skew_threshold = max(MIN_CROWD, FREQUENT_ABOVE, 2 * n_snippets // n_buckets)
        suffixes, frequent_spans = _split_skewed_cores(
            snippets, length, skew_threshold, scratch
        )
        bucket = pmod("core", lit(n_buckets))
        runs = map_partitions(
            suffixes.withColumn("bucket", bucket), _build_sorted_runs, _RUN_SCHEMA
        )
        repeats = map_groups(
            runs.groupBy("core_bytes", "bucket"),
            partial(_find_repeats_in_bucket, length),
            "text_no long, start int, end int",
        )
        duplicate_spans = texts.where("copies > 1").select("text_no", lit(0), "size")
        merged = merge_spans(
            scratch.table(repeats.union(frequent_spans)).union(duplicate_spans),
            "text_no",
        )
        return materialise(
            merged.join(corpus.catalogue, "text_no")[["text_key", "starts", "ends"]]
        )


def _anchor_choices(length: int) -> list[int]:
    """Return the number of candidate anchor offsets per window, initially and after each split.

    A core is the `length - choices + 1` bytes shared by all windows with the same anchor.
    """
    choices = [1 << (2 * length // 3).bit_length() - 1]
    while choices[-1] > 1:
        choices.append(max(choices[-1] // 16, 1))
    return choices


def _find_anchors(length: int, texts: Texts) -> Minimizers:
    return find_minimizers(
        texts.octets, texts.bounds, length, _anchor_choices(length)[0]
    )


def _core_hashes(length: int, spell: _TextEncoder, texts: Texts) -> list:
    texts = spell(texts)
    anchors = _find_anchors(length, texts)
    core_bytes = length - _anchor_choices(length)[0] + 1
    cores = Spans(texts, anchors.pick, anchors.pick + core_bytes).hashes()
    return [np.diff(texts.bounds), to_list_array(cores, anchors.owner, len(texts))]


def _find_shared_core_anchors(texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return, per text, the indices of the `anchors` whose core hash occurs more than once."""
    anchors = texts.select("text_no", posexplode("cores").alias("anchor", "core"))
    shared_cores = scratch.table(
        anchors.groupBy("core").count().where("count > 1").select("core")
    )
    candidates = lookup(shared_cores, "core").matching(anchors)
    return scratch.table(
        candidates.groupBy("text_no").agg(collect_list("anchor").alias("anchors"))
    )


def _extract_snippets(
    length: int, spell: _TextEncoder, batches: Batches
) -> Iterator[list]:
    for batch in text_batches(batches):
        texts = spell(Texts(batch["text"]))
        anchors = _find_anchors(length, texts)
        spans = Spans(texts, anchors.first, anchors.last + length)
        anchor_idx, row_idx = flatten(batch["anchors"])
        span_idx = np.sort(spans.bounds[row_idx] + anchor_idx)
        for chunk in np.array_split(span_idx, len(span_idx) // _SNIPPET_BATCH_SIZE + 1):
            text_idx = anchors.owner[chunk]
            span_starts = anchors.first[chunk]
            starts = span_starts - texts.bounds[text_idx]
            lead_lengths = anchors.pick[chunk] - span_starts
            yield [
                batch["text_no"].take(text_idx),
                starts,
                lead_lengths,
                spans.take(chunk),
            ]


def _split_skewed_cores(
    snippets: DataFrame, length: int, skew_threshold: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Split snippets until at most `skew_threshold` of them share a `core` hash.

    Returns the snippets to sort and the spans of frequent snippets, which together cover the same
    windows as the input. At the last level a core is a whole window, so its snippets are identical
    and it cannot be skewed after deduplication.
    """
    levels, spans = [], []
    for choices, next_choices in pairwise([*_anchor_choices(length), None]):
        core_bytes = lit(length - choices + 1)
        core = xxhash64(substring("snippet", col("lead") + 1, core_bytes))
        snippets = snippets.withColumns({"core": core, "core_bytes": core_bytes})
        snippets, core_counts, frequent_spans = _dedupe_frequent_snippets(
            snippets, scratch
        )
        spans.append(frequent_spans)
        is_skewed = col("times") > skew_threshold
        skewed_cores = lookup(core_counts.where(is_skewed).select("core"), "core")
        if levels:
            levels.append(
                lookup(core_counts.where(~is_skewed)[["core"]], "core").matching(
                    snippets
                )
            )
        else:
            levels.append(skewed_cores.others(snippets))
        if not skewed_cores.size:
            break
        snippets = _split_snippets(
            skewed_cores.matching(snippets), length, next_choices
        )
    return union_all(levels), union_all(spans)


def _dedupe_frequent_snippets(
    snippets: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Keep only the first occurrence of each frequent snippet.

    Returns the remaining snippets, the count (`times`) of each `core` shared among them, and the
    spans of all occurrences of the frequent snippets.
    """
    snippets = snippets.withColumn("variant", xxhash64("lead", "snippet"))
    position = struct(
        col("text_no").alias("first_text"), col("start").alias("first_start")
    )
    variants = scratch.table(
        snippets.groupBy("core", "variant")
        .agg(count("*").alias("times"), F.min(position).alias("first"))
        .select("core", "variant", "times", "first.*")
    )
    is_frequent = col("times") > FREQUENT_ABOVE
    n_remaining = F.sum(when(is_frequent, 1).otherwise(col("times"))).alias("times")
    core_counts = scratch.table(
        variants.groupBy("core").agg(n_remaining).where("times > 1")
    )

    frequent_lookup = lookup(
        variants.where(is_frequent).drop("times"), "core", "variant"
    )
    should_keep = col("first_text").isNull() | (
        position == struct("first_text", "first_start")
    )
    occurrences = snippets.withColumn("end", col("start") + F.length("snippet")).drop(
        "snippet"
    )
    spans = frequent_lookup.matching(occurrences).select("text_no", "start", "end")
    return (
        frequent_lookup.attach(snippets).where(should_keep).select(*snippets.columns),
        core_counts,
        spans,
    )


def _split_snippets(snippets: DataFrame, length: int, choices: int) -> DataFrame:
    """Shift each window's anchor back by a multiple of `choices`, into its first `choices` bytes.

    The shift depends only on the anchor's offset in the window, so identical windows stay aligned.
    """
    min_offset = col("lead") - (F.length("snippet") - length)
    shifts = sequence(min_offset - min_offset % choices, "lead", lit(choices))
    high_offset = least("lead", col("move") + choices - 1)
    low_offset = greatest(min_offset, col("move"))
    skipped_bytes = col("lead") - high_offset
    return snippets.withColumn("move", explode(shifts)).select(
        "text_no",
        (col("start") + skipped_bytes).alias("start"),
        (high_offset - col("move")).alias("lead"),
        substring(
            "snippet", skipped_bytes + 1, high_offset - low_offset + length
        ).alias("snippet"),
    )


def _build_sorted_runs(batches: Batches) -> Iterator[list]:
    """Sort a partition's suffixes, `RUN_SUFFIXES` at a time, into one run per bucket."""
    columns = ("core_bytes", "bucket", "snippet", "lead", "text_no", "start")
    occurrences, n_buffered = defaultdict(list), 0
    for batch in batches:
        rows = zip(*(batch[name].to_pylist() for name in columns), strict=True)
        for core_bytes, bucket, snippet, lead, text_no, start in rows:
            occurrences[core_bytes, bucket, snippet[lead:], snippet[:lead]] += (
                text_no,
                start + lead,
            )
        n_buffered += len(batch)
        if n_buffered >= RUN_SUFFIXES:
            yield _front_code_snippets(occurrences)
            occurrences, n_buffered = defaultdict(list), 0
    yield _front_code_snippets(occurrences)


def _front_code_snippets(occurrences: dict[tuple, list[int]]) -> list[Sequence]:
    """Build front-coded runs of distinct snippets, each with flattened (text_no, anchor) pairs."""
    runs = []
    for bucket_key, keys in groupby(sorted(occurrences), key=lambda key: key[:2]):
        keys = list(keys)
        _, _, suffixes, leads = zip(*keys, strict=True)
        runs.append(
            (
                *bucket_key,
                *front_code(suffixes),
                leads,
                [occurrences[key] for key in keys],
            )
        )
    return rows_to_columns(runs, 6)


def _find_repeats_in_bucket(length: int, bucket: pa.Table) -> list[Sequence]:
    """Merge a bucket's runs and return the repeated span around each anchor that has one."""
    runs = [
        front_decode(
            run["shared"], run["tails"], zip(run["leads"], run["places"], strict=True)
        )
        for run in bucket.to_pylist()
    ]
    occurrences, lcps = {}, []
    for suffix, lcp, (lead, positions) in merge_runs(runs):
        if (suffix, lead) not in occurrences:
            lcps.append(lcp)
        occurrences.setdefault((suffix, lead), []).extend(positions)

    leads = [lead for _, lead in occurrences]
    core_bytes = bucket["core_bytes"][0].as_py()
    extents = zip(
        *_compute_match_extents(np.array(lcps), leads, core_bytes, length), strict=True
    )
    spans = []
    for ((suffix, lead), positions), extent in zip(
        occurrences.items(), extents, strict=True
    ):
        left, right = (len(lead), len(suffix)) if len(positions) > 2 else extent
        if right:
            anchors = zip(positions[::2], positions[1::2], strict=True)
            spans += [
                (text_no, anchor - left, anchor + right) for text_no, anchor in anchors
            ]
    return rows_to_columns(spans, 3)


def _compute_match_extents(
    lcps: np.ndarray, leads: Sequence[bytes], core_bytes: int, length: int
) -> tuple[list[int], list[int]]:
    """Return how far `length`-byte repeats extend left and right of each sorted suffix's anchor.

    `lcps` holds the LCP lengths of adjacent suffixes. For each anchor offset within a window, it
    partitions the suffixes into groups that match to the right of the anchor, and the sorted,
    reversed leads do the same to the left. A window is repeated if another window shares both of
    its groups, which avoids pairwise comparisons.
    """
    reversed_leads = [lead[::-1] for lead in leads]
    order = sorted(range(len(leads)), key=reversed_leads.__getitem__)
    lead_lcps = np.array(front_code([reversed_leads[i] for i in order])[0])
    rank = np.argsort(order)
    left, right = np.zeros((2, len(leads)), np.int64)
    for offset in np.union1d(lead_lcps, length - lcps[lcps >= core_bytes]):
        matches_prev = lcps >= length - offset
        candidates = np.flatnonzero(matches_prev | np.append(matches_prev[1:], False))
        right_groups = np.cumsum(~matches_prev[candidates])
        left_groups = np.cumsum(lead_lcps < offset)
        group_ids, _ = pd.factorize(right_groups << 32 | left_groups[rank[candidates]])
        repeated = candidates[np.bincount(group_ids)[group_ids] > 1]
        left[repeated], right[repeated] = offset, np.maximum(
            right[repeated], length - offset
        )
    return left.tolist(), right.tolist()


def _remove_text_spans(
    texts: Texts, starts: pa.Array, ends: pa.Array
) -> list[pa.Array]:
    (flat_starts, text_idx), (flat_ends, _) = flatten(starts), flatten(ends)
    offsets = texts.bounds[text_idx]
    return [
        starts,
        ends,
        remove_spans(texts, text_idx, offsets + flat_starts, offsets + flat_ends),
    ]
