"""Near-duplicate documents: MinHash signatures joined by an inverted index of coordinates.

Documents with equal shingle sets count as one. Each remaining set is posted under
its rarest coordinate-value pairs only: two signatures that agree in MATCHES places
must share one of those (prefix filter), and pairs that a list of common values would
add are skipped. In each list every set is first compared with one hub. Sets around a
hub that this leaves in different components are then joined by what sets them apart
from the hub, so that a large group costs little and no link is lost. The full sets
confirm all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.hashing import BASE, SPACE, SpanHasher, mix, text_blocks, word_spans
from ledgerlens.llm.shared import HashArrays, array_folder, load_array, save_array, shard_bits, shard_of, stage

COORDINATES = 48
#: Equal coordinates that a pair needs: 4 standard deviations below the mean at a similarity of 0.8.
MATCHES = 27
#: 64-bit words of a set's parity bits.
PARITIES = 4
FLUSH = 1 << 22
SPACE_FREE = ~SPACE


def shingle_sets(column: pa.Array, words: int, hasher: SpanHasher) -> Iterator[np.ndarray]:
    """Each row's sorted distinct shingle hashes; a shorter text is one shingle, an empty one has none."""
    for _, data, offsets in text_blocks(column):
        starts, ends, ranges = word_spans(data, offsets, SPACE_FREE)
        hashes = hasher(data, starts, ends)
        for first, last in zip(ranges[:-1], ranges[1:], strict=True):
            own, width = hashes[first:last], min(words, last - first)
            made = own[:last - first - width + 1].copy() if width else own
            for k in range(1, width):
                made = mix(made * np.uint64(BASE) + own[k:last - first - width + k + 1])
            yield np.unique(made)


def id_hashes(ids: np.ndarray) -> np.ndarray:
    """64-bit hashes of ids; none that occurs in practice is 0."""
    return mix(ids.view(np.uint64) + np.uint64(BASE))


def signature(made: np.ndarray) -> np.ndarray:
    """The least value of each of the coordinates' hash functions over a set."""
    factors = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(COORDINATES, np.uint64(2**64 - 1))
    for first in range(0, len(made), 4096):
        least = np.minimum(least, (made[first:first + 4096, None] * factors).min(0))
    return (least >> np.uint64(32)).astype(np.uint32)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per row: doc_id, the size and two hashes of its shingle set, and its signature."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            sizes, sums, mixed, signed = [], [], [], []
            for made in shingle_sets(batch.column(1), words, hasher):
                sizes.append(len(made))
                sums.append(int(made.sum(dtype=np.uint64)))
                mixed.append(int(mix(made).sum(dtype=np.uint64)))
                signed.append(signature(made).tobytes())
            as_long = lambda values: pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), as_long(sums), as_long(mixed), pa.array(signed, pa.binary())], ["doc_id", "n_shingles", "set1", "set2", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sketch, "doc_id long, n_shingles long, set1 long, set2 long, signature binary")


def coordinate_keys(signatures: pa.Array) -> np.ndarray:
    """One 64-bit key per coordinate-value pair; a row per signature."""
    values = np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(-1, COORDINATES)
    return mix((np.arange(1, COORDINATES + 1, dtype=np.uint64) << np.uint64(32)) | values)


def postings(sets: DataFrame) -> DataFrame:
    """(key, id): each set under its COORDINATES - MATCHES + 1 rarest coordinate-value pairs.

    All pairs are counted exactly; the counts of those that several sets have are looked up
    in mapped arrays. A pair that one set alone has links nothing and is not posted.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = np.unique(coordinate_keys(batch.column(0)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["id", "n"])

    common = common_ids(sets.select("signature").mapInArrow(count, "id long, n long"), "common-coordinates")

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.sort(coordinate_keys(batch.column(1)), axis=1)
            n = common.lookup(id_hashes(keys.ravel()))[0].reshape(keys.shape)
            order = np.argsort(n, axis=1, kind="stable")[:, :COORDINATES - MATCHES + 1]
            taken, shared = np.take_along_axis(keys, order, 1), np.take_along_axis(n, order, 1) > 0
            ids = np.repeat(batch.column(0).to_numpy(), shared.sum(1))
            yield pa.RecordBatch.from_arrays([pa.array(taken[shared].view(np.int64)), pa.array(ids)], ["key", "id"])

    return sets.select("id", "signature").mapInArrow(post, "key long, id long")


def write_ids(rows: DataFrame, fields: tuple[str, ...] = ()) -> HashArrays:
    """Write rows with an id to hash arrays keyed by it."""
    spark = rows.sparkSession
    bits, folder = shard_bits(rows.count()), array_folder(spark, "id-arrays")

    def save(group: pa.Table) -> pa.Table:
        ids = group.column("id").to_numpy()
        HashArrays.save_shard(folder, group.column("shard")[0].as_py(), id_hashes(ids), **{x: group.column(x).to_numpy() for x in fields})
        return pa.table({"n": pa.array([len(ids)], pa.int64())})

    # The shard comes from the same bits of the mixed id that a lookup uses.
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(id_hashes(batch.column(0).to_numpy()).view(np.int64))], [*batch.schema.names, "h"])

    schema = ", ".join(f"{x} long" for x in ("id", *fields, "h"))
    hashed = rows.select("id", *fields).mapInArrow(number, schema).withColumn("shard", shard_of(F.col("h"), bits))
    hashed.groupBy("shard").applyInArrow(save, "n long").agg(F.sum("n")).collect()
    return HashArrays(folder, bits, fields)


def common_ids(counts: DataFrame, name: str) -> HashArrays:
    """The total ``n`` of each id that was counted more than once."""
    return write_ids(stage(counts.groupBy("id").agg(F.sum("n").alias("n")).where("n > 1"), name), ("n",))


class SetStore:
    """Full shingle sets of chosen documents, in mapped arrays."""

    def __init__(self, docs: DataFrame, ids: DataFrame, words: int) -> None:
        self.folder = array_folder(docs.sparkSession, "shingle-sets")
        wanted = write_ids(ids.select("id"))
        folder = self.folder

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher, part, number, held, size, rows = SpanHasher(), TaskContext.get().partitionId(), 0, [], 0, []

            def flush() -> pa.RecordBatch:
                save_array(folder, f"sets-{part}-{number}", np.concatenate(held))
                return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(5)], ["id", "part", "number", "start", "size"])

            for batch in batches:
                ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
                chosen = np.flatnonzero(wanted.contains(id_hashes(ids)) & batch.column(0).is_valid().to_numpy(zero_copy_only=False))
                for row, made in zip(chosen, shingle_sets(batch.column(1).take(pa.array(chosen)), words, hasher), strict=True):
                    rows.append((ids[row], part, number, size, len(made)))
                    held.append(made)
                    size += len(made)
                    if size > FLUSH:
                        yield flush()
                        number, held, size, rows = number + 1, [], 0, []
            if rows:
                yield flush()

        written = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(write, "id long, part long, number long, start long, size long")
        self.places = write_ids(stage(written, "set-places"), ("part", "number", "start", "size"))

    def reader(self) -> Callable[[np.ndarray], Callable[[int], np.ndarray]]:
        """Gives the shingle sets of an array of ids, by row; a file is mapped once."""
        files: dict[tuple[int, int], np.ndarray] = {}

        def sets(ids: np.ndarray) -> Callable[[int], np.ndarray]:
            found = np.stack(self.places.lookup(id_hashes(ids)), 1).astype(np.int64)

            def one(row: int) -> np.ndarray:
                part, number, start, size = found[row]
                if (part, number) not in files:
                    files[part, number] = load_array(self.folder, f"sets-{part}-{number}")
                return files[part, number][start:start + size]
            return one
        return sets

    def compare(self, pairs: DataFrame, percent: int) -> DataFrame:
        """(a, b, linked): whether the pairs' full sets are similar enough."""
        def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sets = self.reader()
            for batch in batches:
                a, b = (sets(batch.column(k).to_numpy()) for k in (0, 1))
                linked = []
                for row in range(batch.num_rows):
                    both = np.sort(np.concatenate((a(row), b(row))))
                    shared = np.count_nonzero(both[1:] == both[:-1])
                    linked.append(bool(100 * shared >= percent * (len(both) - shared)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(linked, pa.bool_())], ["a", "b", "linked"])

        return pairs.select("a", "b").mapInArrow(confirm, "a long, b long, linked boolean")

    def differences(self, batch: pa.RecordBatch, percent: int) -> Iterator[tuple[np.ndarray, ...]]:
        """What sets (second column) and their hubs (first column) don't share, some rows at a time.

        Gives the rows, their sets' sizes and parities, how many shingles differ, how many of these have
        keys, and the keys, made of hub and shingle. Shingles that only the hub has get keys, with the
        lowest bit set, if the others are no more than a linked set may lack.
        """
        sets = self.reader()
        hubs, others = (sets(batch.column(k).to_numpy()) for k in (0, 1))
        salt = id_hashes(batch.column(0).to_numpy())
        first, rows, keys, held = 0, [], [], 0
        for row in range(batch.num_rows):
            hub, made = hubs(row), others(row)
            both = np.concatenate((hub, made))
            order = np.argsort(both, kind="stable")
            same = np.flatnonzero(np.diff(both[order].view(np.int64)) == 0)
            alone = np.ones(len(both), bool)
            alone[order[same]] = alone[order[same + 1]] = False
            added, lacking = made[alone[len(hub):]], hub[alone[:len(hub)]]
            own = [mix(added + salt[row]) & ~np.uint64(1)]
            if percent * len(added) <= (100 - percent) * len(made):
                own.append(mix(lacking + salt[row]) | np.uint64(1))
            keys += own
            rows.append((len(made), len(added) + len(lacking), sum(map(len, own)), *parity(made)))
            held += rows[-1][2]
            if held > FLUSH // 8 or row == batch.num_rows - 1:
                values = np.array(rows)
                yield np.arange(first, row + 1), values[:, 0], values[:, 3:], values[:, 1], values[:, 2], np.concatenate(keys)
                first, rows, keys, held = row + 1, [], [], 0


def parity(made: np.ndarray) -> np.ndarray:
    """Bits that each shingle of a set flips: sets that differ in n shingles differ in n bits at most."""
    odd = np.bincount((made >> np.uint64(32)).astype(np.int64) % (64 * PARITIES), minlength=64 * PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def with_company(around: DataFrame) -> DataFrame:
    """The sets (a, id, component, signature) that share MATCHES coordinates or more with others around their hub."""
    def keys(batch: pa.RecordBatch) -> np.ndarray:
        return mix(coordinate_keys(batch.column("signature")) + id_hashes(batch.column("a").to_numpy())[:, None])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = np.unique(keys(batch), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["id", "n"])

    common = common_ids(around.select("a", "signature").mapInArrow(count, "id long, n long"), "common-around-hubs")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = common.lookup(id_hashes(keys(batch).ravel()))[0].reshape(-1, COORDINATES)
            yield batch.filter(pa.array(np.count_nonzero(n, axis=1) >= MATCHES))

    return around.mapInArrow(keep, around.schema)


def pairs_across(store: SetStore, around: DataFrame, percent: int) -> DataFrame:
    """(a, b): pairs of sets around one hub (a, id, component) that may be linked though their components differ.

    One of the two isn't linked with the hub, so their differences from the hub have a
    shingle in common. Before the first such shingle, in an order that both share, stand
    only shingles that one of them lacks. Linked sets have few of those, so each set is
    posted under the start of its difference: shingles that the hub lacks come first, and
rare ones before common ones.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, keys in store.differences(batch, percent):
                found, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["id", "n"])

    common = common_ids(around.select("a", "id").mapInArrow(count, "id long, n long"), "common-differences")
    fields = ["at", "size", "differs", *(f"parity{k}" for k in range(PARITIES))]

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sizes, parities, differs, keyed, keys in store.differences(batch, percent):
                n, own = common.lookup(id_hashes(keys))[0], np.repeat(np.arange(len(rows)), keyed)
                order = np.lexsort((keys, n, keys & np.uint64(1), own))
                at = np.arange(len(keys)) - np.repeat(np.cumsum(keyed) - keyed, keyed)
                taken = (n[order] > 0) & (percent * at <= (100 - percent) * sizes[own])
                at, own = at[taken], own[taken]
                ends = batch.take(pa.array(rows[own]))
                values = [at, sizes[own], differs[own], *parities[own].T]
                yield pa.RecordBatch.from_arrays([pa.array(keys[order][taken].view(np.int64)), *ends.columns[1:], *(pa.array(np.ascontiguousarray(v)) for v in values)], ["key", "id", "component", *fields])

    schema = ", ".join(f"{x} long" for x in ("key", "id", "component", *fields))
    posted = stage(around.select("a", "id", "component").mapInArrow(post, schema), "posted-differences")
    # Of two linked sets, one has the shingle in the first half of what it may be posted under.
    early = posted.where(2 * percent * F.col("at") <= (100 - percent) * F.col("size"))
    other = posted.select("key", *(F.col(x).alias(f"other_{x}") for x in ("id", "component", *fields)))
    rest = F.abs(F.col("differs") - F.col("at") - F.col("other_differs") + F.col("other_at"))
    flipped = sum(F.bit_count(F.col(f"parity{k}").bitwiseXOR(F.col(f"other_parity{k}"))) for k in range(PARITIES))
    apart = F.greatest(F.col("at") + F.col("other_at") + rest, flipped.cast("long"))
    near = (100 + percent) * apart <= (100 - percent) * (F.col("size") + F.col("other_size"))
    once = (F.col("at") < F.col("other_at")) | ((F.col("at") == F.col("other_at")) & (F.col("id") < F.col("other_id")))
    found = early.join(other, "key").where((F.col("component") != F.col("other_component")) & once & near)
    return found.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of their shingle sets of ``percent`` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group) and
    kept (whether the row is that document) per row. A text without words is linked
    with nothing. A row without doc_id is linked with nothing either: its component_id
    is NULL and it is kept. Rows that share a doc_id are one document. ``percent``
    must be 80 or more; below, signatures would miss links.
    """
    if percent < 80:
        raise ValueError("percent must be 80 or more")
    rows = stage(sketches(docs, words), "sketches")
    linked = rows.where("doc_id is not null and n_shingles > 0")
    alike = ["set1", "set2", "n_shingles"]
    sets = stage(linked.groupBy(*alike).agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "distinct-sets")
    posted = postings(sets)
    lists = stage(posted, "postings")
    hubs = lists.groupBy("key").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = stage(lists.join(hubs, "key"), "shared-postings")
    pairs = stage(shared.where("a <> id").select("a", F.col("id").alias("b")).distinct(), "hub-pairs")
    store = SetStore(docs, shared.select("id").distinct(), words)
    compared = stage(store.compare(pairs, percent), "compared-pairs")
    links = compared.where("linked").select("a", "b")

    # A hub's group may still hold several components: look for links between them.
    around = compared.select("a", F.col("b").alias("id")).join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    known = stage(around, "labelled-sets")
    several = known.groupBy("a").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("a")
    apart = stage(known.join(several, "a").join(sets.select("id", "signature"), "id"), "sets-apart")
    near = with_company(apart).drop("signature")
    # Few narrow rows, but much work for each: more tasks than their bytes would make.
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, known.count() // 4096)
    across = pairs_across(store, stage(near.repartition(tasks), "sets-with-company"), percent)
    rest = store.compare(across, percent).where("linked")
    labels = components(links.unionByName(rest.select("a", "b")))

    members = linked.select("doc_id", *alike).distinct().join(sets.select(*alike, "id"), alike)
    groups = members.join(labels, "id", "left").groupBy("doc_id").agg(F.min(F.coalesce("component", "id")).alias("component_id"))
    return (rows.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table on shingles of two words."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=2)


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with the smallest doc_id of their group, with all their columns.

    Rows without doc_id stay. Which documents go is looked up in mapped arrays, so
    the texts are not shuffled.
    """
    groups = near_duplicates(docs.select("doc_id", "text"), words, percent)
    dropped = write_ids(stage(groups.where("not kept").select(F.col("doc_id").alias("id")).distinct(), "dropped-documents"))
    place = docs.columns.index("doc_id")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(place)
            gone = dropped.contains(id_hashes(ids.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)))
            yield batch.filter(pa.array(~gone | ids.is_null().to_numpy(zero_copy_only=False)))

    return docs.mapInArrow(keep, docs.schema)
