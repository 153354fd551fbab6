"""Near-duplicate texts: an exact Jaccard join on word n-grams with rare-first prefix filtering."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.llm.components import connected_components
from clearwell.llm.embeddings import merged
from clearwell.llm.text import WordHashes, batches_of, gram_hashes, rows_of, space_words
from clearwell.session import cut_lineage, work_dir
from clearwell.sources.tables import table

#: The n-grams that stand for a set when candidates are searched.
SKETCH = 64
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def near_duplicate_texts(spark: SparkSession, base: str) -> DataFrame:
    """Documents with their near-duplicate group: 3-word shingles, Jaccard similarity of 90 % or more."""
    return near_texts(table(spark, base, "documents"), words=3, percent=90)


def near_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
    task_grams: int = 2_000_000,
) -> DataFrame:
    """One row for each document: ``id_col``, ``n_shingles`` and ``component_id``.

    A text's set holds its distinct runs of ``words`` words (A-Z lower-cased,
    split at ASCII white space); a shorter text is one run, and a null or blank
    one has an empty set and links with nothing. Two texts link when
    ``100 * intersection >= percent * union``. ``component_id`` is the smallest
    id reachable by links. Rows without an id stay alone. Other columns are ignored.

    Equal sets become one class first, so copies cost one row. Each class is
    then represented by its ``SKETCH`` smallest n-gram hashes, ordered by how many classes
    have them, rarest first. Linked sets must share one of the first few (see ``prefix_length``).
    Classes that do, directly or through others, form a block, and only blocks see whole
    texts again. Within a block, the n-grams are ordered by their counts there
    and pairs pass length, positional and suffix filters before each is verified once;
    pairs that are already connected are not. Blocks over ``task_grams`` n-grams are split into parts
    that meet pair by pair. Results are spanning forests, so their size follows
    the number of documents and not that of links.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = _signatures(texts, words, percent)
    classes = cut_lineage(
        sets.where("n > 0 and id is not null").groupBy("s1", "s2", "n").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    )
    blocks = _blocks(sets.join(classes.select(F.col("rep").alias("id")), "id", "left_semi"))
    forest = _verify(texts, blocks, words, percent, task_grams)
    groups = connected_components(forest, "id", "root").withColumnRenamed("id", "rep")
    copies = classes.where("copies > 1").select("s1", "s2", "n", "rep")
    return (
        sets.select("id", "n", "s1", "s2")
        .join(copies, ["s1", "s2", "n"], "left")
        .withColumn("rep", F.when(F.col("id").isNotNull(), F.coalesce("rep", "id")))
        .join(groups, "rep", "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "rep").alias("component_id"))
    )


def prefix_length(size: int, percent: int) -> int:
    """How many of the rarest n-grams in a set's sketch hold one that every linked set has in its own.

    A set whose partners all fit into a sketch shares ``percent`` % of its n-grams with
    each. In larger ones, each hash of a sketch is common to both with a chance of at least
    ``percent`` %; the number of common ones is taken at odds of one in 10^12.
    """
    kept = min(size, SKETCH)
    least = -(-percent * size // 100)
    if 100 * size > percent * SKETCH:
        share, least, odds = percent / 100, 0, 0.0
        while (odds := odds + comb(kept, least) * share**least * (1 - share) ** (kept - least)) < 1e-12:
            least += 1
    return kept - max(least, 1) + 1


def _blocks(sets: DataFrame) -> DataFrame:
    """Rows ``(id, n, block)`` of the sets that may be linked with another one."""
    grams = sets.select("id", F.explode("sketch").alias("gram"))
    shared = grams.groupBy("gram").agg(F.count("*").alias("found")).where("found > 1")
    alone = F.size("sketch") - F.size("grams")
    rare = cut_lineage(
        grams.join(shared, "gram")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("found", "gram"))).alias("grams"))
        .join(sets.select("id", "n", "prefix", "sketch"), "id")
        .where(F.col("prefix") > alone)
        .select("id", "n", F.explode(F.slice("grams", F.lit(1), F.col("prefix") - alone)).alias("g"))
        .select("id", "n", "g.gram")
    )
    hubs = rare.groupBy("gram").agg(F.min("id").alias("hub"))
    blocks = connected_components(rare.join(hubs, "gram"), "id", "hub").withColumnRenamed("component", "block")
    return blocks.join(rare.select("id", "n").distinct(), "id")


def _grams(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """The distinct n-grams of a text, as sorted 64-bit hashes."""
    return np.unique(gram_hashes(hashes.of(space_words(text and _lower(text))), words))


def _lower(text: str) -> str:
    return text.lower() if text.isascii() else text.encode().translate(_LOWER).decode()


def _signatures(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Per text: set size, a 128-bit signature of the set, its smallest hashes and their prefix length."""
    schema = pa.schema(
        [("id", pa.int64()), ("n", pa.int64()), ("s1", pa.int64()), ("s2", pa.int64()), ("prefix", pa.int32()), ("sketch", pa.list_(pa.int64()))]
    )

    def sign(batches: Iterator[pa.RecordBatch]):
        hashes, prefix = WordHashes(), lru_cache(None)(prefix_length)

        def rows():
            for key, text in rows_of(batches):
                grams = _grams(text, words, hashes)
                mixed = (grams ^ (grams >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
                sums = [int(x.sum().astype(np.uint64).view(np.int64)) for x in (grams, mixed ^ (mixed >> np.uint64(27)))]
                yield key, len(grams), *sums, prefix(min(len(grams), 2 * SKETCH), percent), grams[:SKETCH].view(np.int64)

        yield from batches_of(rows(), schema)

    path = work_dir(texts.sparkSession, "text-sets")
    texts.mapInArrow(sign, "id long, n long, s1 long, s2 long, prefix int, sketch array<long>").write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def _verify(texts: DataFrame, members: DataFrame, words: int, percent: int, task_grams: int) -> DataFrame:
    """Rows ``(id, root)`` that connect the linked texts of each block."""
    parts = members.groupBy("block").agg(F.ceil(F.sum("n") / task_grams).cast("int").alias("parts"))
    placed = (
        members.join(parts, "block")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .select("id", "block", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    )

    def link(part: pd.DataFrame) -> pd.DataFrame:
        hashes = WordHashes()
        sets = [_grams(t, words, hashes) for t in part["text"]]
        sides = part["part"].to_numpy() if part["i"].iloc[0] != part["j"].iloc[0] else None
        ids = part["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        root = linked_sets([sets[k] for k in order], percent, None if sides is None else sides[order])
        ids = ids[order]
        tied = root != np.arange(len(root))
        return pd.DataFrame({"id": ids[tied], "root": ids[root[tied]]})

    return cut_lineage(texts.join(placed, "id").groupBy("block", "i", "j").applyInPandas(link, "id long, root long"))


def linked_sets(sets: list[np.ndarray], percent: int, sides: np.ndarray | None = None) -> np.ndarray:
    """For each set, the first set that it is connected with by links of at least ``percent`` % Jaccard similarity.

    With ``sides``, only pairs from different sides are compared.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    rank = rank[gram]
    order = np.lexsort((rank, owner))
    rank, starts = rank[order], np.cumsum(sizes) - sizes
    place = np.arange(len(rank)) - starts[owner]
    # Suffix filter: how many n-grams of each set lie in each of 32 ranges of the order.
    spread = np.zeros((len(sets), 32), np.int32)
    np.add.at(spread, (owner, rank * 32 // len(count)), 1)
    rare = place < (sizes + (-percent * sizes) // 100 + 1)[owner]
    found, place, rank_of = owner[rare], place[rare], rank[rare]
    by_gram = np.argsort(rank_of, kind="stable")
    found, place, rank_of = found[by_gram], place[by_gram], rank_of[by_gram]
    ends = np.flatnonzero(np.diff(rank_of, append=-1)) + 1
    root, checked, members = np.arange(len(sets)), set(), {}

    def whole(k: int) -> set:
        if k not in members:
            members[k] = set(rank[starts[k] : starts[k] + sizes[k]].tolist())
        return members[k]

    start = 0
    for end in ends.tolist():
        d, p = found[start:end], place[start:end]
        start = end
        if len(d) < 2 or (root[d] == root[d[0]]).all():
            continue
        for k in range(len(d) - 1):
            x, y = d[k], d[k + 1 :]
            both = sizes[x] + sizes[y]
            # A linked pair differs in at most this many n-grams.
            spare = both - 2 * -(-percent * both // (100 + percent))
            near = (root[y] != root[x]) & (p[k] + p[k + 1 :] <= spare) & (np.abs(sizes[x] - sizes[y]) <= spare)
            if sides is not None:
                near &= sides[y] != sides[x]
            y, spare = y[near], spare[near]
            if len(y):
                y = y[np.abs(spread[y] - spread[x]).sum(axis=1) <= spare]
            for other in y.tolist():
                pair = (min(x, other), max(x, other))
                if root[other] == root[x] or pair in checked:
                    continue
                checked.add(pair)
                same = len(whole(int(x)) & whole(other))
                if 100 * same >= percent * (sizes[x] + sizes[other] - same):
                    root = merged(root, np.array([x]), np.array([other]))
    return root
