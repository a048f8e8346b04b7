"""Benchmark decontamination by spaced seeds, in built-in functions.

A seed is the hash of the words that a fixed mask picks from a span, so it survives a substitution
at a position that the mask ignores (Ma, Tromp and Li, 2002). Training and test seeds are joined,
and the words around each hit are compared one by one. An item that is shorter than a mask has one
seed, the hash of all its words.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from duewatch.llm.bloom import BloomFilter
from duewatch.llm.frames import annotate, let, evaluate_once, stage

WORD = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class OverlapConfig:
    """What counts as a leak: ``words`` consecutive words with at most ``substitutions`` changed.

    The masks are of one length, and ignore the positions marked 0. They must hit every such
    overlap wherever its substitutions lie, which is checked.
    """

    words: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11001111", "11101011")

    def __post_init__(self) -> None:
        if {len(mask) for mask in self.masks} != {self.span}:
            raise ValueError("All masks must have the same length.")
        placed = [
            {shift + at for at in picked}
            for picked in self.picked
            for shift in range(self.reach + 1)
        ]
        for changed in combinations(range(self.words), self.substitutions):
            if not any(seed.isdisjoint(changed) for seed in placed):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {changed}."
                )

    @property
    def span(self) -> int:
        return len(self.masks[0])

    @property
    def reach(self) -> int:
        """How far an overlap may stick out on either side of a seed."""
        return self.words - self.span

    @property
    def picked(self) -> list[list[int]]:
        return [
            [at for at, mark in enumerate(mask) if mark == "1"] for mask in self.masks
        ]


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add ``contaminated``, the leaked ``item_ids`` and ``n_leaked_words`` to the documents.

    The benchmark has an ``item_id`` and a ``text``. Words are runs of letters and digits in lower
    case, so that case, punctuation and layout hide nothing. An item that is shorter than an
    overlap must occur whole and unchanged, however few its words. Where several items tie by
    having the very same passage, the smallest id stands for them. An item without an id
    contaminates but is not listed.

    Null and empty texts match nothing, and with an empty benchmark every document is clean. Texts
    of any length are searched whole. A row's result depends on its text alone, so repeated rows
    and rows without an id are judged like any other.
    """
    item_seeds = stage(
        _extract_seeds(benchmark, col("item_id"), overlap)
        .groupBy("seed", col("around").alias("item_around"), "width")
        .agg(F.min("owner").alias("item_id"))
    )
    row_key = struct("doc_id", xxhash64("text").alias("version"))
    doc_seeds = _extract_seeds(docs, row_key, overlap).drop("width")
    likely = BloomFilter.of(item_seeds, col("seed")).screen(doc_seeds, col("seed"))
    leaked = likely.join(item_seeds, "seed").select(
        "owner", "item_id", explode(_verified_word_positions(overlap)).alias("word")
    )
    short_items = stage(
        benchmark.select("item_id", evaluate_once(_word_hashes()).alias("passage"))
        .filter(size("passage").between(1, overlap.span - 1))
        .groupBy("passage")
        .agg(F.min("item_id").alias("item_id"))
    )
    if widths := short_items.agg(collect_set(size("passage"))).first()[0]:
        leaked = leaked.unionByName(
            _find_contaminated_words(docs, row_key, short_items, widths)
        )
    leaks = leaked.groupBy("owner").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        size(collect_set("word")).cast("bigint").alias("n_words"),
    )
    return annotate(
        docs,
        row_key,
        stage(leaks),
        lambda leak: {
            "contaminated": leak.isNotNull(),
            "item_ids": coalesce(leak["item_ids"], array()),
            "n_leaked_words": coalesce(leak["n_words"], lit(0)),
        },
    )


def _word_hashes() -> Column:
    words = regexp_extract_all(lower("text"), lit(WORD), 0)
    return transform(words, lambda word: xxhash64(word))


def _find_contaminated_words(
    docs: DataFrame, owner: Column, items: DataFrame, widths: list[int]
) -> DataFrame:
    """The position of each ``word`` in a copy of an item's ``passage``, of one of the widths."""
    position = col("position")
    width = col("width")
    seed = xxhash64("passage")
    last = size("hashes") - width
    passages = (
        docs.select(owner.alias("owner"), evaluate_once(_word_hashes()).alias("hashes"))
        .withColumn("width", explode(lit(widths)))
        .withColumn("position", explode(when(last >= 0, sequence(lit(0), last))))
        .select(
            "owner",
            position,
            width,
            F.slice("hashes", position + 1, width).alias("passage"),
        )
    )
    likely = BloomFilter.of(items, seed).screen(passages, seed)
    words = explode(sequence(position, position + width - 1))
    return likely.join(items, "passage").select("owner", "item_id", words.alias("word"))


def _extract_seeds(
    texts: DataFrame, owner: Column, overlap: OverlapConfig
) -> DataFrame:
    """Each mask's ``seed`` at each ``position``, with the word hashes ``around`` it.

    Beyond the ends of the text these are null. ``width`` is the longest overlap that fits the text.
    """
    margin = array_repeat(lit(None).cast("bigint"), overlap.reach)
    padded = concat(margin, _word_hashes(), margin)

    hashes = col("hashes")
    position = col("position")
    n_words = size(hashes) - 2 * overlap.reach
    positions = when(n_words >= overlap.span, sequence(lit(0), n_words - overlap.span))
    seeds = (
        xxhash64(
            lit(number), *(hashes[position + (overlap.reach + at)] for at in picked)
        )
        for number, picked in enumerate(overlap.picked)
    )
    return (
        texts.select(owner.alias("owner"), padded.alias("hashes"))
        .withColumn("position", explode(positions))
        .withColumn("seed", explode(array(*seeds)))
        .select(
            "owner",
            "position",
            "seed",
            F.slice(hashes, position + 1, overlap.span + 2 * overlap.reach).alias(
                "around"
            ),
            least(n_words, lit(overlap.words)).alias("width"),
        )
    )


def _verified_word_positions(overlap: OverlapConfig) -> Column:
    """The positions of the document's words that lie in a true overlap around this hit."""
    width = col("width")
    allowed = when(width == overlap.words, overlap.substitutions).otherwise(0)

    def overlap_starts(differs: Column) -> Column:
        def substitutions(start: Column) -> Column:
            return aggregate(
                F.slice(differs, start + 1, width), lit(0), lambda a, b: a + b
            )

        starts = sequence(lit(0), lit(overlap.reach))
        return F.filter(starts, lambda start: substitutions(start) <= allowed)

    def words_from(start: Column) -> Column:
        first = col("position") - overlap.reach + start
        return sequence(first, first + width - 1)

    compared = zip_with(
        "around", "item_around", lambda own, item: (own != item).cast("int")
    )
    return array_distinct(flatten(transform(let(compared, overlap_starts), words_from)))
