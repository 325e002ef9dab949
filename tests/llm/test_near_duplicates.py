"""Near-duplicate groups against all pairs compared one by one."""

import random
import re

from ledgerlens.llm.near_duplicates import SetStore, near_duplicate_documents, near_duplicates


def shingles(text, words):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(found[i:i + words]) for i in range(max(len(found) - words + 1, 1))} if found else set()


def expected(rows, words):
    sets = {i: shingles(t, words) for i, t in rows}
    least = {i: i for i in sets}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    ids, holders = sorted(sets), {}
    for i in ids:
        near = set()
        for s in sets[i]:
            near.update(holders.setdefault(s, []))
            holders[s].append(i)
        for j in near:
            if root(i) != root(j) and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                least[b] = a
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def made_rows():
    chance, rows = random.Random(5), []
    vocabulary = [f"w{i}" for i in range(3000)]
    for group in range(12):
        base = chance.choices(vocabulary, k=chance.choice((8, 30, 120)))
        for _ in range(chance.choice((1, 3, 40))):
            words = list(base)
            for _ in range(chance.randrange(0, len(words) // 8 + 1)):
                words[chance.randrange(len(words))] = chance.choice(vocabulary)
            rows.append(" ".join(words))
    chance.shuffle(rows)
    return list(enumerate([*rows, *rows[:5], None, "", " \n", "One", "one", "two", "one two", "é" * 9, "x y " * 30_000]))


def test_matches_all_pairs(spark):
    rows = made_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for words in (2, 5):
        assert result(near_duplicates(docs, words)) == expected(rows, words)


def test_odd_rows(spark):
    schema = "doc_id long, text string, key string, id string, a int"
    docs = spark.createDataFrame([(None, "a b c", "k", None, 1), (4, "a b c", "k", "i", 2), (4, "a b c", "k", "i", 2), (7, "a b c", None, "i", 3)], schema)
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(docs, 2).collect())
    assert got == [(0, 0, True), (4, 4, True), (4, 4, True), (7, 4, False)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_documents_table(spark, data_root):
    for name in ("odd", "sf0.01"):
        rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/{name}/documents.parquet").select("doc_id", "text").collect()]
        assert result(near_duplicate_documents(spark, f"{data_root}/{name}")) == expected(rows, 2)


def test_pairs_grow_with_the_rows(spark, monkeypatch):
    """Texts that share much, but not enough to be linked, aren't all compared with each other."""
    chance, counts, compare = random.Random(7), [], SetStore.compare

    def counted(store, pairs, *args, **options):
        counts.append(pairs.count())
        return compare(store, pairs, *args, **options)

    monkeypatch.setattr(SetStore, "compare", counted)
    opening = " ".join(f"o{i}" for i in range(16))
    rows = [(i, f"{opening} {' '.join(chance.choices([f'w{k}' for k in range(900)], k=5))}") for i in range(300)]
    # Made-up near copies of some of them that the others must not hide.
    rows += [(300 + i, f"{rows[7 * i][1]} end{i}") for i in range(40)]
    assert result(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2)) == expected(rows, 2)
    assert sum(counts) < 10 * len(rows)
