"""Near-duplicate documents: MinHash bands, odd sketches and exact links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.llm.components import connected_components
from kontor.session import work_dir

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.85
# A pair of similarity 0.85 shares none of 20 bands of 4 samples with probability 4e-7, one of 0.8 with 3e-5.
SAMPLES, BANDS, BAND_SAMPLES = 160, 20, 4
SKETCH_BITS = 512
BLOCK_DOCUMENTS = 2048
BLOCK_SHINGLES = 4_000_000

_random = np.random.default_rng(20)
_WORD_FACTORS = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_SAMPLE_FACTORS = _random.integers(1, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SAMPLE_SHIFTS = _random.integers(0, 2**32, SAMPLES, dtype=np.uint32)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each text.

    Words are runs without ASCII white space, with A-Z lower-cased. A text of fewer words
    than a shingle has its whole sequence as one; null and wordless texts have none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(pc.ascii_lower(texts), ""))
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    flat = lists.flatten()
    filled = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(filled)])[np.concatenate([[0], np.cumsum(counts)])]
    coded = pc.dictionary_encode(flat.filter(pa.array(filled)))
    by_code = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64)
    words = by_code[coded.indices.to_numpy()] if len(by_code) else np.zeros(0, np.uint64)
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    rolled = np.zeros(n, np.uint64)
    for i, factor in enumerate(_WORD_FACTORS):
        rolled += words[i:i + n] * factor
    rolled = _mix(rolled)
    sets = []
    for a, b in zip(ends[:-1], ends[1:]):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(rolled[a:b - SHINGLE_WORDS + 1]))
        elif b > a:
            whole = (words[a:b] * _WORD_FACTORS[:b - a]).sum(dtype=np.uint64)
            sets.append(_mix(np.array([whole + np.uint64(b - a)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest of every sample's hashes over a set that is not empty."""
    low = np.full(SAMPLES, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        hashes = np.multiply.outer(_SAMPLE_FACTORS, short[at:at + 1024])
        hashes += _SAMPLE_SHIFTS[:, None]
        np.minimum(low, hashes.min(axis=1), out=low)
    return low


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap: each (sample number, minimum) flips one bit."""
    keys = _mix(samples.astype(np.uint64) << np.uint64(16) | np.arange(SAMPLES, dtype=np.uint64))
    bits = np.bincount((keys >> np.uint64(40)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS)
    return np.packbits((bits & 1).astype(bool)).view(np.uint64)


def differing_bits(similarity: float) -> float:
    """Expected XOR population count of two sketches of sets this similar."""
    return SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS))


def most_bits(similarity: float) -> float:
    """Differing bits up to which sketches may belong to sets of this similarity or more.

    Six standard deviations of the samples below it are about five of the sketch's whole
    estimate, so nothing is lost here.
    """
    return differing_bits(similarity - 6 * (similarity * (1 - similarity) / SAMPLES) ** 0.5)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set key, band keys and sketch of each text."""
    for batch in batches:
        sizes, keys, bands, sketches = [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            if not len(shingles):
                keys.append(None), bands.append(None), sketches.append(None)
                continue
            samples = minhash(shingles)
            keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            sketches.append(odd_sketch(samples).tobytes())
            rows = samples[:BANDS * BAND_SAMPLES].reshape(BANDS, BAND_SAMPLES)
            bands.append([xxhash.xxh3_64_intdigest(r.tobytes(), i) - 2**63 for i, r in enumerate(rows)])
        names = [n for n in batch.schema.names if n != "text"]
        yield pa.record_batch([*[batch.column(n) for n in names], pa.array(sizes, pa.int64()),
                               pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                               pa.array(sketches, pa.binary())],
                              [*names, "n_shingles", "set_key", "bands", "sketch"])


def _by_group(batches: Iterator[pa.RecordBatch], keys: list[str],
              handle: Callable[[pa.Table], list]) -> Iterator[list]:
    """Hands each run of equal ``keys`` of a sorted partition to ``handle`` as one table."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            yield handle(pa.Table.from_batches(held))
            held = []
        bounds = [0, *cuts.tolist(), batch.num_rows]
        for a, b in zip(bounds[:-1], bounds[1:]):
            held.append(batch.slice(a, b - a))
            if b < batch.num_rows:
                yield handle(pa.Table.from_batches(held))
                held = []
    if held:
        yield handle(pa.Table.from_batches(held))


def _star(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links (first member, member) of every component of n rows, where ``near(i, others)``
    tells which of the rows not reached yet link with row i."""
    left, links = np.arange(n), []
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            hit = near(reached.pop(), left)
            links += [(root, i) for i in left[hit]]
            reached += left[hit].tolist()
            left = left[~hit]
    return links


def _emit(groups: Iterator[list]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    for links in groups:
        rows += links
        if len(rows) > 10_000:
            yield _links(rows)
            rows = []
    yield _links(rows)


def _links(rows: list[tuple]) -> pa.RecordBatch:
    a, b = zip(*rows) if rows else ((), ())
    return pa.record_batch([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])


def _link(exact: bool, similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links members of each group whose sketches are alike and, if ``exact``, whose full
    sets reach ``similarity``. Members with equal ``label`` are connected already."""
    max_bits = most_bits(similarity)

    def handle(table: pa.Table) -> list:
        keys = table.column("set_key").to_pylist()
        labels = np.unique(np.array(table.column("label").to_pylist(), object), return_inverse=True)[1]
        if labels.max() == 0:
            return []
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64)
        sketches = sketches.reshape(len(keys), -1)
        confirm = _overlaps(table.column("text").combine_chunks(), similarity) if exact else None

        def near(i: int, others: np.ndarray) -> np.ndarray:
            hit = labels[others] == labels[i]
            alike = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1) <= max_bits
            if confirm is None:
                return hit | alike
            maybe = np.flatnonzero(alike & ~hit)
            if len(maybe):
                hit[maybe] = confirm(i, others[maybe])
            return hit

        return [(keys[i], keys[j]) for i, j in _star(len(keys), near)]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _emit(_by_group(batches, ["bucket", "part", "against"], handle))

    return link


def _overlaps(texts: pa.Array, similarity: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """Tells which texts reach ``similarity`` with text i, by their full sets."""
    sets = shingle_sets(texts)
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(values), bool)

    def confirm(i: int, others: np.ndarray) -> np.ndarray:
        marked[codes[i]] = True
        starts = np.cumsum(sizes[others]) - sizes[others]
        common = np.add.reduceat(marked[np.concatenate([codes[j] for j in others])], starts, dtype=np.int64)
        marked[codes[i]] = False
        return 100 * common >= round(100 * similarity) * (sizes[others] + sizes[i] - common)

    return confirm


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _link_groups(members: DataFrame, details: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect all linked members of every ``bucket``.

    ``members`` has bucket, set_key and n_shingles, and ``details`` adds sketch to each
    set_key. With text as well, links are confirmed on full sets. Only members of buckets
    with others get their details. A bucket that fits one task is compared there. A
    larger one is cut into parts twice, by different hashes, which connects what belongs
    together at a cost in proportion to its size. Only the members still apart from its
    largest component then meet all others, part by part.
    """
    exact = "text" in details.columns

    def run(groups: DataFrame, name: str) -> DataFrame:
        # Merged at every size: neither side has a bound that would allow a broadcast.
        ordered = (groups.join(details.hint("merge"), "set_key")
                   .select("bucket", "part", "against", "label", *details.columns)
                   .repartition("bucket", "part", "against")
                   .sortWithinPartitions("bucket", "part", "against", "set_key"))
        return _stored(ordered.mapInArrow(_link(exact, similarity), "a binary, b binary"), name)

    def parts_of(groups: DataFrame, name: str) -> DataFrame:
        needed = F.greatest(F.count("*") / BLOCK_DOCUMENTS,
                            (F.sum("n_shingles") if exact else F.lit(0)) / BLOCK_SHINGLES)
        return groups.groupBy("bucket").agg(F.count("*").alias("n"), F.ceil(needed).alias(name))

    def part(seed: int, parts: str) -> Column:
        return F.pmod(F.xxhash64("set_key", F.lit(seed)), F.col(parts))

    sized = _stored(members.join(parts_of(members, "parts").filter("n > 1").drop("n"), "bucket"), "near-groups")
    links = run(sized.withColumns({"part": part(1, "parts"), "against": F.lit(0), "label": F.col("set_key")}),
                "near-links")
    large = sized.filter("parts > 1")
    if large.isEmpty():
        return links

    def labelled() -> DataFrame:
        roots = connected_components(links).withColumnRenamed("node", "set_key")
        return _stored(large.join(roots, "set_key", "left")
                       .withColumn("label", F.coalesce("root", "set_key")).drop("root"), "near-labels")

    links = links.union(run(labelled().withColumns({"part": part(2, "parts"), "against": F.lit(0)}), "near-links"))
    known = labelled()
    main = (known.groupBy("bucket", "label").count()
            .groupBy("bucket").agg(F.max(F.struct("count", "label"))["label"].alias("main")))
    apart = known.join(main, "bucket").filter("label != main").drop("main")
    counts = parts_of(apart, "apart_parts").drop("n")
    each = known.join(counts, "bucket").select(
        *known.columns, part(3, "parts").alias("part"),
        F.explode(F.sequence(F.lit(0), F.col("apart_parts") - 1)).alias("against"))
    every = apart.join(counts, "bucket").select(
        *known.columns, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        part(4, "apart_parts").alias("against"))
    return links.union(run(each.unionByName(every), "near-links"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Groups of near-duplicate rows: doc_id, text_key, n_shingles, component_id, kept.

    Rows link when the shingle sets of their texts have a Jaccard similarity of
    ``similarity`` (in whole hundredths) or more; a group is everything connected by links. ``component_id``
    is its smallest doc_id and ``kept`` marks the rows that carry it. Texts that are null
    or without words stay alone. Rows are told apart by id and text (``text_key``), so
    repeated ids do no harm; repeated rows are kept alike. A null id is never smallest, and a
    group without any other id keeps its rows.

    Equal sets count as one from the start. Bands of MinHash samples bring candidates
    together, odd sketches of the samples sort out those that are clearly different, and
    links are confirmed on the full sets of the texts that are left.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(F.col(f"`{text}`")).alias("text_key"),
                         F.col(f"`{text}`").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    described = _stored(source.mapInArrow(
        _describe, f"doc_id {kind}, text_key long, n_shingles long, set_key binary, "
                   "bands array<long>, sketch binary"), "near-texts")
    classes = _stored(described.filter("set_key is not null")
                      .groupBy("set_key", "n_shingles", "bands", "sketch")
                      .agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key")).alias("first"),
                           F.min("doc_id").alias("least")),
                      "near-classes")
    sketches = classes.select("set_key", "sketch")
    banded = classes.select(F.explode("bands").alias("bucket"), "set_key", "n_shingles")
    alike = connected_components(_link_groups(banded, sketches, similarity))
    members = _stored(classes.join(alike.toDF("set_key", "bucket"), "set_key")
                      .select("bucket", "set_key", "sketch", "n_shingles", "first"), "near-members")
    wanted = members.select("set_key", "sketch", "first.*").hint("merge")
    # Rows without an id are told apart by text alone, so their copies are merged first.
    no_id = source.filter("doc_id is null").dropDuplicates(["text_key"]).drop("doc_id")
    texts = (source.join(wanted, ["doc_id", "text_key"]).select("set_key", "sketch", "text")
             .union(no_id.join(wanted.filter("no_id"), "text_key").select("set_key", "sketch", "text")))
    roots = connected_components(_link_groups(members.select("bucket", "set_key", "n_shingles"), texts, similarity))
    rooted = (classes.select("set_key", "least").join(roots.toDF("set_key", "root"), "set_key", "left")
              .withColumn("root", F.coalesce("root", "set_key")))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    found = rooted.join(smallest, "root").select("set_key", "component_id")
    return (described.join(found, "set_key", "left")
            .withColumn("component_id", F.when(F.col("set_key").isNull(), F.col("doc_id"))
                        .otherwise(F.col("component_id")))
            .select("doc_id", "text_key", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The rows of ``docs`` with one of each group of near-duplicates, and all wordless ones."""
    kept = (near_duplicates(docs, doc_id, text, similarity).filter("kept")
            .groupBy("doc_id", "text_key").agg(F.max("n_shingles").alias("n_shingles")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(f"`{doc_id}`").alias("its_id"), F.xxhash64(F.col(f"`{text}`")).alias("its_key"))
    joined = rows.join(kept, F.col("its_id").eqNullSafe(F.col("doc_id")) & (F.col("its_key") == F.col("text_key")))
    with_words = joined.filter("n_shingles > 0").dropDuplicates(["its_id", "its_key"])
    return with_words.select("row.*").unionByName(joined.filter("n_shingles = 0").select("row.*"))
