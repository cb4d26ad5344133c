"""Near-duplicate documents: MinHash with tensored banding, then exact checks on whole shingle sets.

A table key normally needs its own run of minhashes.  Here two small collections of short runs are computed and every
pair of one run from each forms a key: ``tables ** 2`` keys from ``2 * tables`` runs, which cuts the minhash work to
about a square root.  Documents that share a key are candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm.texts import mix, runs, slices, utf8, words
from ripple.operators.graph import connected_components
from ripple.session import stored
from ripple.sources.tables import load

#: Runs in each of the two collections, and minhashes in a run.  A pair at similarity 0.8 is missed by all
#: 100 keys with a probability of 7e-5, at 0.85 with one of 6e-6.
TABLES, RUN = 10, 2


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles of ``size`` words, repeats included, and the text each belongs to.

    A text of fewer words has its whole word sequence as its only shingle, a text without words has none.
    """
    data, offsets = utf8(column)
    w = words(data, offsets, fold_case=True)
    count = np.diff(w.first)
    if len(w.hash) >= size:
        hashed = runs(w.hash, size)
        whole = w.text[:len(hashed)] == w.text[size - 1:]
        hashed, text = hashed[whole], w.text[:len(whole)][whole]
    else:
        hashed, text = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        tails = np.array([runs(w.hash[w.first[i]:w.first[i + 1]], int(count[i]))[0] ^ np.uint64(count[i])
                          for i in short], np.uint64)
        hashed, text = np.concatenate([hashed, tails]), np.concatenate([text, short])
        order = np.argsort(text, kind="stable")
        hashed, text = hashed[order], text[order]
    return hashed, text


def _distinct(hashed: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((hashed, text))
    hashed, text = hashed[order], text[order]
    new = np.ones(len(hashed), bool)
    new[1:] = (hashed[1:] != hashed[:-1]) | (text[1:] != text[:-1])
    return hashed[new], text[new]


def _runs_of_minhashes(size: int):
    names = [f"{side}{i}" for side in "ab" for i in range(TABLES)]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1, 2 * TABLES * RUN + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        for part in slices(batches):
            hashed, text = _distinct(*shingles(part.column("text"), size))
            n = np.bincount(text, minlength=part.num_rows)
            full = np.flatnonzero(n)
            first = np.concatenate([[0], np.cumsum(n[full])])[:-1]
            out = {"doc_id": part.column("doc_id").cast(pa.int64()), "n_shingles": pa.array(n, pa.int64())}

            def spread(values: np.ndarray) -> pa.Array:
                column = np.zeros(part.num_rows, np.int64)
                column[full] = values.view(np.int64)
                return pa.array(column)

            def over_texts(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
                return ufunc.reduceat(values, first) if len(full) else np.zeros(0, np.uint64)

            out["set_x"] = spread(over_texts(np.add, hashed))
            out["set_y"] = spread(over_texts(np.add, mix(hashed ^ seeds[0])))
            for i, name in enumerate(names):
                key = np.zeros(len(full), np.uint64)
                for seed in seeds[i * RUN:(i + 1) * RUN]:
                    scattered = (hashed ^ seed) * np.uint64(0xFF51AFD7ED558CCD)
                    scattered ^= scattered >> np.uint64(32)
                    scattered *= np.uint64(0xC4CEB9FE1A85EC53)
                    key = mix(key * np.uint64(31) + over_texts(np.minimum, scattered))
                out[name] = spread(key)
            yield pa.RecordBatch.from_pydict(out)

    return sketch, names


def _compared(size: int, percent: int):
    """Check pairs on their whole sets: they are linked if they share at least ``percent`` per cent of their union.

    Also gives what further comparisons need: ``outside``, the shingles of ``src`` that ``dst`` lacks, and ``inside``,
    as many of the others as ``_needed`` asks for beyond those.  ``gaps`` marks which shingles of ``dst`` are missing in
    ``src``, folded into 1,024 bits.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(slices(batches, "text"), "other_text"):
            outside, gaps, sets = [], [], []
            for name in ("text", "other_text"):
                hashed, text = _distinct(*shingles(part.column(name), size))
                sets.append(np.split(hashed, np.searchsorted(text, np.arange(1, part.num_rows))))
            linked, inside = [], []
            for left, right in zip(*sets, strict=True):
                common = np.isin(left, right, assume_unique=True)
                both = int(common.sum())
                outside.append(left[~common])
                missing = np.zeros(1024, bool)
                missing[np.setdiff1d(right, left, assume_unique=True) & np.uint64(1023)] = True
                gaps.append(np.packbits(missing).view(np.int64))
                linked.append(100 * both >= percent * (len(left) + len(right) - both))
                inside.append(left[common][:max(0, len(left) * (100 - percent) // 100 + 1 - len(outside[-1]))])
            yield pa.RecordBatch.from_pydict({
                "src": part.column("src"), "dst": part.column("dst"), "linked": pa.array(linked, pa.bool_()),
                "n": pa.array([len(x) for x in sets[0]], pa.int64()),
                "hub_n": pa.array([len(x) for x in sets[1]], pa.int64()), "gaps": pa.array(gaps, pa.list_(pa.int64())),
                "outside": pa.array([x.view(np.int64) for x in outside], pa.list_(pa.int64())),
                "inside": pa.array([x.view(np.int64) for x in inside], pa.list_(pa.int64()))})

    return compare


def _needed(stars: DataFrame, percent: int) -> DataFrame:
    """Replace ``outside`` and ``inside`` by rows ``at, shingle``: of these, any partner in a link must have one.

    This is the prefix of a similarity join: the first shingles of each set in an order that holds for the whole star.
    Shingles that the hub lacks come before those it has, and the ones that fewest documents of the star have come first,
    so that a passage which many of them share does not bring them all together.  ``outside`` becomes a count.
    """
    lacking = stars.select("src", "dst", F.explode("outside").alias("shingle"))
    often = lacking.groupBy("dst", "shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    ordered = (lacking.join(often, ["dst", "shingle"], "left").groupBy("src", "dst")
               .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("holders", F.lit(1)).alias("holders"), "shingle")))
                    .getField("shingle").alias("ordered")))
    first = F.slice(F.concat(F.coalesce("ordered", "outside"), "inside"), 1,
                    F.expr(f"int(n * {100 - percent} div 100 + 1)"))
    kept = [x for x in stars.columns if x not in ("outside", "inside")]
    return (stars.join(ordered, ["src", "dst"], "left")
            .select(*kept, F.size("outside").alias("outside"), F.posexplode(first).alias("at", "shingle")))


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by chains of near-duplicates.

    ``documents`` has ``doc_id`` (unique) and ``text``.  A document's set holds its distinct shingles of ``size``
    words, ASCII letters folded; two documents are linked if their sets share at least ``percent`` per cent of their
    union.  Returns ``doc_id, n_shingles, component_id, kept``: the component is named by its smallest ``doc_id``,
    which is the document kept.  NULL, empty and blank texts have no shingles and are linked with nothing.

    Documents with equal sets are represented by one of them.  Within a key's bucket the documents are first checked
    against the one that shares most keys with others (the hub), which links a group of copies with one check each.
    Pairs still in different groups are then compared only if they share a shingle that every link between them needs.
    """
    sketch, names = _runs_of_minhashes(size)
    columns = "doc_id long, n_shingles long, set_x long, set_y long, " + ", ".join(f"{c} long" for c in names)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = stored(texts.mapInArrow(sketch, columns), "shingle-sets")
    sets = stored(prints.filter("n_shingles > 0").groupBy("set_x", "set_y", "n_shingles")
                  .agg(F.min("doc_id").alias("src"), *(F.min(c).alias(c) for c in names)), "distinct-sets")

    left, right = names[:TABLES], names[TABLES:]
    keys = [F.xxhash64(F.lit(i * TABLES + j), a, b) for i, a in enumerate(left) for j, b in enumerate(right)]
    tables = sets.select("src", F.explode(F.array(*keys)).alias("key"))
    shared = stored(tables.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "shared-keys")
    members = stored(tables.join(shared, "key"), "bucket-members")
    members = stored(members.join(members.groupBy("src").agg(F.sum("n").alias("reach")), "src")
                     .select("key", "src", "reach"), "bucket-reach")
    hubs = stored(members.groupBy("key").agg(F.max(F.struct("reach", -F.col("src"))).alias("hub"))
                  .select("key", (-F.col("hub.col2")).alias("dst")), "bucket-hubs")

    crowd = stored(texts.withColumnRenamed("doc_id", "src").join(members.select("src").distinct(), "src"), "candidates")

    def compared(pairs: DataFrame, name: str) -> DataFrame:
        both = (pairs.join(crowd, "src")
                .join(crowd.select(F.col("src").alias("dst"), F.col("text").alias("other_text")), "dst"))
        return stored(both.select("src", "dst", "text", "other_text").mapInArrow(
            _compared(size, percent), "src long, dst long, linked boolean, n long, hub_n long, gaps array<long>, "
            "outside array<long>, inside array<long>"), name)

    stars = compared(members.join(hubs, "key").filter("src != dst").select("src", "dst").distinct(), "stars")
    star_links = stars.filter("linked").select("src", "dst")
    groups = stored(connected_components(star_links), "star-groups")
    placed = (stars.join(groups.withColumnsRenamed({"id": "src", "component": "part"}), "src", "left")
              .join(groups.withColumnsRenamed({"id": "dst", "component": "hub_part"}), "dst", "left")
              .select("src", "dst", "n", "hub_n", "outside", "inside", "gaps", F.coalesce("part", "src").alias("part"),
                      F.coalesce("hub_part", "dst").alias("hub_part")))
    # Documents of a star outside the hub's group still have to be told apart from all others of the star.
    apart = placed.groupBy("dst").agg(F.max(F.col("part") != F.col("hub_part")).alias("open")).filter("open")
    spots = stored(_needed(stored(placed.join(apart, "dst").drop("open"), "open-stars"), percent), "rare-shingles")
    outside = spots.filter("part != hub_part").alias("a")
    # Shingles of the hub that one of the two lacks, at least; they can have no more than the others in common.  Two
    # documents that also share a shingle which the hub lacks meet there as well.
    lost = F.expr("aggregate(zip_with(a.gaps, b.gaps, (x, y) -> bit_count(x | y)), 0, (sum, x) -> sum + x)")
    rest = (outside.join(spots.alias("b"), ["dst", "shingle"])
            .filter("a.part != b.part and (b.part = b.hub_part or a.src < b.src)")
            .filter(F.least(F.expr("a.n - a.at"), F.expr("b.n - b.at")) * (100 + percent)
                    >= F.expr("a.n + b.n") * percent)
            .filter((F.expr("a.hub_n + if(a.at < a.outside, least(a.outside, b.outside), 0)") - lost) * (100 + percent)
                    >= F.expr("a.n + b.n") * percent)
            .select(F.col("a.src").alias("src"), F.col("b.src").alias("dst")).distinct())
    links = star_links.union(compared(rest, "other-pairs").filter("linked").select("src", "dst"))

    parts = connected_components(links).withColumnRenamed("id", "src")
    classes = (sets.select("set_x", "set_y", "n_shingles", "src").join(parts, "src", "left")
               .select("set_x", "set_y", "n_shingles", F.coalesce("component", "src").alias("component_id")))
    return (prints.select("doc_id", "n_shingles", "set_x", "set_y")
            .join(stored(classes, "set-groups"), ["set_x", "set_y", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: shingles of three words, 85 per cent in common."""
    return near_duplicates(load(spark, folder, "documents"), size=3, percent=85)
