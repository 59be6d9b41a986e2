"""Finding benchmark passages in training documents, in SQL functions only.

Texts are compared as lower-cased words, which are runs of letters and digits. A document overlaps
a benchmark item if ``window`` consecutive words of both agree but for a few substitutions.

A spaced seed hashes only the words under the ones of a mask such as ``1111101``, so it still
matches when a word under a zero was replaced. The masks are chosen so that, wherever the allowed
substitutions fall in a window, some mask fits between them (Burkhardt and Kärkkäinen, 2003). A
join on the seeds therefore misses no overlap, and comparing the words around each hit removes
the chance ones.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    collect_list,
    count_distinct,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from salesmart.functions.columns import zero_if_null
from salesmart.llm.frames import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    temp_column_name,
    checkpoint_frame,
    sanitize_text,
)
from salesmart.operators.joins import skew_join

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpacedSeeds:
    """What counts as an overlap, and masks that are checked to find every one."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111101", "1011000111")

    def __post_init__(self) -> None:
        if not all(
            set(mask) <= {"0", "1"} and mask[:1] == mask[-1:] == "1"
            for mask in self.masks
        ):
            raise ValueError(
                "A mask is made of ones and zeros, and has a one at each end."
            )
        if self.tolerance(self.window) < self.substitutions:
            raise ValueError("These masks would miss some overlaps.")

    @property
    def least_words(self) -> int:
        """The length of the shortest text that has a seed."""
        return min(map(len, self.masks))

    def tolerance(self, words: int) -> int:
        """The substitutions, up to the allowed number, that cannot hide so many words; or -1."""
        placements = [
            {shift + place for place, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(words - len(mask) + 1)
        ]
        for count in range(self.substitutions + 1):
            for changed in combinations(range(words), count):
                if not any(placement.isdisjoint(changed) for placement in placements):
                    return count - 1
        return self.substitutions


DEFAULT_SEEDS = SpacedSeeds()


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = DEFAULT_SEEDS,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """One row for each alignment at which a document overlaps an item (``item_id``, ``text``).

    The columns are ``doc_id``, ``text_hash``, ``item_id``, the document's ``start_word`` and
    exclusive ``end_word``, and the ``matched_words`` and ``substitutions`` in the agreeing windows.

    An item shorter than the window has to occur whole, with as many substitutions as the masks
    guarantee to see at its length. One shorter than every mask is too common a phrase to count.
    Null and empty texts overlap nothing. Ids may be null or shared, as rows are told apart by id
    and ``text_hash``; rows equal in both are reported once.

    The benchmark's seeds and the hits are broadcast if a count shows at most
    ``max_broadcast_rows`` of them, and are otherwise joined by shuffles that split hot keys.
    """
    items = benchmark.select(_row_key("item_id").alias("item"), _words().alias("words"))
    items = checkpoint_frame(items.where(size("words") >= seeds.least_words).distinct())
    item_seeds = _explode_seeds(items, seeds).select(
        "seed", "item", col("at").alias("item_at"), size("words").alias("item_length")
    )
    n_item_seeds = item_seeds.count()

    def if_small(frame: DataFrame, rows: int) -> DataFrame:
        return broadcast_if_small(frame, rows, max_broadcast_rows)

    keyed = docs.select(_row_key("doc_id").alias("doc"), "text")
    doc_seeds = _explode_seeds(keyed.select("doc", _words().alias("words")), seeds)
    hits = doc_seeds.join(if_small(item_seeds, n_item_seeds), "seed")
    shift = (col("at") - col("item_at")).alias("shift")
    alignments = checkpoint_frame(
        hits.select("doc", "item", "item_length", shift).distinct()
    )

    # A text is split into words once, however many hits it has, and only excerpts travel on.
    listed = collect_list(struct("item", "item_length", "shift")).alias("alignments")
    per_text = if_small(alignments.groupBy("doc").agg(listed), alignments.count())
    suspects = keyed.join(per_text, "doc")
    aligned = suspects.withColumn("words", _words()).select(
        "doc", "words", inline("alignments")
    )
    start = greatest("shift", lit(0))
    excerpt = F.slice("words", start + 1, col("shift") + col("item_length") - start)
    excerpts = aligned.withColumns({"start": start, "excerpt": excerpt}).drop("words")
    return _verify_alignments(
        excerpts.join(if_small(items, n_item_seeds), "item"), seeds
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """One row per document: ``doc_id``, ``contaminated``, ``n_items`` and ``matched_words``.

    The last two count the items that it overlaps and the words of its longest overlap. Each row is
    judged by its own text, and repeated rows repeat; see :func:`find_overlaps` for the rest.
    """
    overlaps = checkpoint_frame(find_overlaps(docs, benchmark, seeds))
    totals = overlaps.groupBy("doc_id", "text_hash").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("matched_words").cast("long").alias("matched_words"),
    )
    rows = docs.select("doc_id", xxhash64("text").alias("text_hash"))
    return skew_join(
        rows, totals, ["doc_id", "text_hash"], "left", null_safe=True
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        *(zero_if_null(name).alias(name) for name in ("n_items", "matched_words")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """The rows, with all their columns, in which :func:`find_overlaps` finds nothing."""
    key = temp_column_name()
    overlaps = find_overlaps(docs, benchmark, seeds)
    tainted = checkpoint_frame(
        overlaps.select(struct("doc_id", "text_hash").alias(key)).distinct()
    )
    tainted = broadcast_if_small(tainted, tainted.count())
    return docs.join(tainted, _row_key("doc_id") == col(key), "left_anti")


def _row_key(id_column: str) -> Column:
    return struct(id_column, xxhash64("text").alias("text_hash"))


def _words() -> Column:
    return regexp_extract_all(lower(sanitize_text()), lit(_WORD_PATTERN), 0)


def _inclusive_range(last: Column) -> Column:
    """The numbers from 0 to ``last``; null if there are none."""
    return when(last >= 0, sequence(lit(0), last))


def _explode_seeds(texts: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """One row for each mask at each place ``at`` in ``words``, with its ``seed`` if it fits."""
    at, n_words = col("at"), size("words")

    def seed(mask: str) -> Column:
        kept = (
            get("words", at + place) for place, bit in enumerate(mask) if bit == "1"
        )
        return when(at + len(mask) <= n_words, xxhash64(lit(int(mask, 2)), *kept))

    places = texts.withColumn(
        "at", explode(_inclusive_range(n_words - seeds.least_words))
    )
    return places.withColumn("seed", explode(array(*map(seed, seeds.masks))))


def _verify_alignments(aligned: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Compare each ``excerpt`` with the item's ``words`` and keep those with an agreeing window."""
    window = least(size("words"), lit(seeds.window))
    allowed = lit([seeds.tolerance(words) for words in range(seeds.window + 1)])[window]
    facing = F.slice("words", col("start") - col("shift") + 1, size("excerpt"))
    compared = aligned.withColumn(
        "same", zip_with("excerpt", facing, lambda a, b: a == b)
    )

    def agrees(first: Column) -> Column:
        return size(array_remove(F.slice("same", first + 1, window), True)) <= allowed

    def summary(covered: Column) -> Column:
        matched = F.filter(covered, lambda place: col("same")[place])
        return struct(covered.alias("covered"), matched.alias("matched"))

    agreeing = F.filter(_inclusive_range(size("same") - window), agrees)
    windows = transform(agreeing, lambda first: sequence(first, first + window - 1))
    # Unlike a filter, a generator of one row or none is not copied into the steps below it.
    found = F.filter(array(array_distinct(flatten(windows))), lambda x: size(x) > 0)
    overlaps = compared.select(
        "doc", "item", "start", inline(transform(found, summary))
    )

    first = element_at("matched", 1)
    last = element_at("matched", -1)
    inside = size(F.filter("covered", lambda place: place.between(first, last)))
    return overlaps.select(
        "doc.*",
        "item.item_id",
        (col("start") + first).alias("start_word"),
        (col("start") + last + 1).alias("end_word"),
        size("matched").alias("matched_words"),
        (inside - size("matched")).alias("substitutions"),
    )
