"""Document fingerprints from closed syncmers (Edgar, PeerJ 2021), as column expressions.

A k-mer (a substring of k characters) is a closed syncmer if its first or last s-mer has the minimum hash.
The test depends only on the k-mer, so a passage has the same anchors wherever it occurs. Consecutive anchors
are at most k - s characters apart, and about 2 / (k - s + 1) of all k-mers are anchors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soletra.errors import InvalidRequestError
from soletra.llm.corpus import select_texts, to_non_null_text
from soletra.llm.expressions import CODE_POINT_BYTES, to_code_points, let

# Texts are searched in overlapping blocks of this many k-mers to bound intermediate array sizes for long texts.
BLOCK_KMERS = 4096
_ENTRY_DIGITS = 10


@dataclass(frozen=True)
class Syncmers:
    """The k-mer and s-mer lengths, in code points, with an optional `finer` level for short texts."""

    k: int = 38
    s: int = 5
    finer: "Syncmers | None" = None

    def __post_init__(self):
        if self.s < 1 or not 2 <= self.k - self.s <= 255:
            raise InvalidRequestError(
                "s must be positive, and k must exceed it by 2 to 255"
            )

    def _in_block(self, code_points: Column, first: Column, last: Column) -> Column:
        """Return the start positions of closed syncmers from `first` to `last`, inclusive.

        S-mers are hashed in groups. All k-mers that start in one group contain the next few groups (the core),
        so most can be pruned using group minima alone. Offsets within a group are constants, because Spark
        interprets array functions, which adds overhead to every lambda call and every addition inside them.
        """
        last_smer = self.k - self.s
        width = CODE_POINT_BYTES
        group_size = min(max(last_smer // 4, 1), 8)
        core = range(1, last_smer // group_size)
        lookahead = -(-last_smer // group_size)

        def hash_smers(chunk: Column) -> Column:
            return F.array(
                *(
                    F.xxhash64(F.substring(chunk, i * width + 1, self.s * width))
                    for i in range(group_size)
                )
            )

        def find_syncmer_starts(
            hashes: Column, core_min: Column, group_start: Column
        ) -> Column:
            starts = []
            for i in range(group_size):
                non_core_hashes = [
                    hashes[j]
                    for j in range(i, i + last_smer)
                    if j // group_size not in core
                ]
                is_min = F.least(hashes[i], hashes[i + last_smer]) <= _least(
                    non_core_hashes
                )
                starts.append(
                    F.when(
                        ((hashes[i] <= core_min) | (hashes[i + last_smer] <= core_min))
                        & is_min,
                        group_start + i,
                    )
                )
            return F.array(*starts)

        def search(groups: Column, minima: Column) -> Column:
            def prune_and_search(group: Column, core_min: Column) -> Column:
                is_candidate = (
                    F.least(
                        minima[group],
                        minima[group + core.stop],
                        minima[group + lookahead],
                    )
                    <= core_min
                )
                hashes = F.flatten(F.slice(groups, group + 1, lookahead + 1))
                group_start = first + group * group_size
                return F.when(
                    is_candidate,
                    let(
                        hashes, lambda h: find_syncmer_starts(h, core_min, group_start)
                    ),
                ).otherwise(F.array())

            def search_group(group: Column) -> Column:
                return let(
                    _least([minima[group + step] for step in core]),
                    lambda core_min: prune_and_search(group, core_min),
                )

            positions = F.flatten(
                F.transform(
                    F.sequence(F.lit(0), F.size(groups) - lookahead - 1), search_group
                )
            )
            return F.filter(
                F.array_distinct(positions), lambda position: position <= last
            )

        offsets = F.sequence(
            first * width + 1,
            (last + lookahead * group_size) * width + 1,
            F.lit(group_size * width),
        )
        chunks = F.transform(
            offsets,
            lambda offset: F.substring(
                code_points, offset, (group_size + self.s - 1) * width
            ),
        )
        return let(
            F.transform(chunks, hash_smers),
            lambda groups: let(
                F.transform(groups, F.array_min), lambda minima: search(groups, minima)
            ),
        )

    def _anchors(
        self, code_points: Column, known_anchors: Column, first: Column
    ) -> Column:
        """Return `known_anchors` followed by the anchors at or after position `first`."""
        last = (F.length(code_points) / CODE_POINT_BYTES).cast("int") - self.k

        def make_anchor(position: Column) -> Column:
            kmer = F.substring(
                code_points, position * CODE_POINT_BYTES + 1, self.k * CODE_POINT_BYTES
            )
            return F.struct(position.alias("position"), F.xxhash64(kmer).alias("hash"))

        def find_block_anchors(start: Column) -> Column:
            return F.transform(
                self._in_block(
                    code_points, start, F.least(start + BLOCK_KMERS - 1, last)
                ),
                make_anchor,
            )

        block_starts = F.when(
            first <= last, F.sequence(first, last, F.lit(BLOCK_KMERS))
        ).otherwise(F.array())
        all_anchors = F.concat(
            known_anchors, F.flatten(F.transform(block_starts, find_block_anchors))
        )
        fallback = F.array(
            F.struct(F.lit(0).alias("position"), F.xxhash64(code_points).alias("hash"))
        )
        return let(
            all_anchors,
            lambda anchors: F.when(F.size(anchors) > 0, anchors).otherwise(fallback),
        )

    def anchors(self, text: Column) -> Column:
        """Return the zero-based `position` and the `hash` of each closed syncmer, in order.

        A first or last s-mer that ties for the minimum qualifies. A text too short to contain a syncmer, including
        a null or empty one, gets a single fallback anchor with the hash of the full text.
        """
        return let(
            _code_points_or_empty(text),
            lambda code_points: self._anchors(code_points, F.array(), F.lit(0)),
        )

    def revised_anchors(
        self, text: Column, previous_text: Column, previous_anchors: Column
    ) -> Column:
        """Compute `anchors(text)` incrementally from the anchors of a previous version of the text.

        Anchors do not depend on their context, so those within the common prefix of both versions are reused.
        """

        def get_anchors_before(position: Column) -> Column:
            return F.filter(previous_anchors, lambda anchor: anchor.position < position)

        def update_anchors(code_points: Column, prefix_length: Column) -> Column:
            # A single anchor may be the fallback for a short text, so it is not reused.
            first = F.when(
                F.size(previous_anchors) > 1,
                F.greatest(prefix_length - self.k + 1, F.lit(0)),
            ).otherwise(0)
            return let(
                first,
                lambda start: self._anchors(
                    code_points, get_anchors_before(start), start
                ),
            )

        versions = F.array(
            _code_points_or_empty(text), _code_points_or_empty(previous_text)
        )
        return let(
            versions,
            lambda pair: update_anchors(
                pair[0], _common_prefix_length(pair[0], pair[1])
            ),
        )


GRADED_SYNCMERS = Syncmers(finer=Syncmers(8, 4, finer=Syncmers(3, 1)))


def _code_points_or_empty(text: Column) -> Column:
    return to_code_points(F.coalesce(text, F.lit("")))


def _least(values: Sequence[Column]) -> Column:
    return F.least(*values) if len(values) > 1 else values[0]


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Find the length of the common prefix of two texts, in code points, by binary search."""

    def advance(offset: Column, step: Column) -> Column:
        left_chunk, right_chunk = (
            F.substring(side, offset + 1, step) for side in (left, right)
        )
        return F.when(
            (step <= F.length(left) - offset) & (left_chunk == right_chunk),
            offset + step,
        ).otherwise(offset)

    steps = F.lit([CODE_POINT_BYTES << power for power in reversed(range(29))])
    return (F.aggregate(steps, F.lit(0), advance) / CODE_POINT_BYTES).cast("int")


def encode_fingerprint(anchors: Column) -> Column:
    """Encode anchors as a hex string: two digits for the distance from the previous anchor, then eight of the hash."""

    def encode_anchors(anchor_array: Column) -> Column:
        def encode_entry(anchor: Column, i: Column) -> Column:
            distance = anchor.position - F.coalesce(
                F.get(anchor_array, i - 1).position, F.lit(0)
            )
            packed = F.shiftleft(distance.cast("long"), 32) + F.shiftrightunsigned(
                anchor.hash, 32
            )
            return F.lpad(F.hex(packed), _ENTRY_DIGITS, "0")

        return F.lower(F.array_join(F.transform(anchor_array, encode_entry), ""))

    return let(anchors, encode_anchors)


def _entries(fingerprint: Column) -> Column:
    return F.regexp_extract_all(fingerprint, F.lit(f".{{{_ENTRY_DIGITS}}}"), 0)


def _finer_fingerprint(text: Column, coarse: Syncmers) -> Column:
    if coarse.finer is None:
        return F.lit("")
    guarantee_threshold = 2 * coarse.k - coarse.s
    fraction = (4 * guarantee_threshold - F.length(F.coalesce(text, F.lit("")))) / (
        2 * guarantee_threshold
    )
    entries = _entries(encode_fingerprint(coarse.finer.anchors(text)))
    sampled = F.filter(
        entries,
        lambda entry: F.conv(F.substring(entry, -2, 2), 16, 10).cast("int")
        < 256 * fraction,
    )
    return F.when(
        fraction > 0,
        F.concat(F.array_join(sampled, ""), _finer_fingerprint(text, coarse.finer)),
    ).otherwise("")


def graded_fingerprint(
    text: Column, anchors: Column, syncmers: Syncmers = GRADED_SYNCMERS
) -> Column:
    """Encode a text's anchors and, if the text is short, append the finer-level fingerprints of the full text.

    A level only guarantees an anchor in a span of 2k - s code points, so texts up to twice that length also include
    all anchors of the next level. From two to four times that length, these are downsampled by hash at a decreasing
    rate. Avoiding a hard cutoff keeps texts of similar length comparable.
    """
    return F.concat(encode_fingerprint(anchors), _finer_fingerprint(text, syncmers))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, from 0 to 1, or null if either is null.

    Anchors match if they have the same k-mer and the same distance from the previous anchor, so a shared passage
    counts at any position, while scattered k-mers do not.
    """
    entries = F.array(_entries(left), _entries(right))
    return let(
        entries,
        lambda pair: F.try_divide(
            F.array_size(F.array_intersect(pair[0], pair[1])),
            F.array_size(F.array_union(pair[0], pair[1])),
        ),
    )


def fingerprint_documents(
    documents: DataFrame, syncmers: Syncmers = GRADED_SYNCMERS
) -> DataFrame:
    """Return `doc_id`, the `anchors` of the full text and the `fingerprint` for each row, without a shuffle.

    Identical texts have identical fingerprints, and null text is treated as empty. Duplicate rows and null ids are
    preserved, empty input gives empty output, and other columns are ignored.
    """
    anchors_df = select_texts(documents).withColumn(
        "anchors", syncmers.anchors(F.col("text"))
    )
    fingerprint = graded_fingerprint(F.col("text"), F.col("anchors"), syncmers)
    return anchors_df.select("doc_id", "anchors", fingerprint.alias("fingerprint"))


def find_shared_passages(
    pairs: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Return `left_start`, `right_start` and `length` of the passages shared by each pair (pair_id, left, right).

    A passage is a chain of adjacent or overlapping common anchors with the same offset between the two texts.
    A k-mer that repeats within a text is matched at its first occurrence. Any common substring of 2k - s characters
    contains an anchor. Null texts and texts shorter than k produce no matches.
    """
    texts = F.array(to_non_null_text("left"), to_non_null_text("right"))
    sides_df = pairs.select(
        "pair_id", F.posexplode(texts).alias("side", "text")
    ).filter(F.length("text") >= syncmers.k)
    first_positions = F.expr("min(IF(side = 0, position, NULL)) AS here"), F.expr(
        "min(IF(side = 1, position, NULL)) AS there"
    )
    anchors_df = sides_df.select(
        "pair_id", "side", F.inline_outer(syncmers.anchors(F.col("text")))
    )
    shifts_df = (
        anchors_df.groupBy("pair_id", "hash")
        .agg(*first_positions)
        .selectExpr("pair_id", "here", "there - here AS shift")
    )
    shift_window = Window.partitionBy("pair_id", "shift").orderBy("here")
    has_gap = F.col("here") - F.lag("here").over(shift_window) > syncmers.k
    chains_df = shifts_df.filter("shift IS NOT NULL").withColumn(
        "chain", F.count_if(has_gap).over(shift_window)
    )
    return (
        chains_df.groupBy("pair_id", "shift", "chain")
        .agg(
            F.expr("min(here) AS left_start"),
            F.expr(f"max(here) - min(here) + {syncmers.k} AS length"),
        )
        .selectExpr(
            "pair_id", "left_start", "left_start + shift AS right_start", "length"
        )
    )
