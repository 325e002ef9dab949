"""Detectors over the full feature matrix and its principal-component embedding.

All of them fit on train loans only and score every loan. What the driver
holds is sized by the model (projection matrices, centroids, pair lists,
trees), never by the number of loans; the per-loan work runs in Spark tasks,
as column expressions where they suffice and as NumPy over Arrow batches
(``mapInPandas``) where a row needs a small matrix product or a tree walk.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import neighbors as nb
from ..operators.ordering import average_rank01
from ..session import materialize, passing_tables
from ..sources.loans import SPLITS
from .feature_matrix import FeatureSet, embed, feature_set

SEED = 42
#: Vectors of the projections that are searched for neighbours at once; one projection at least.
ROUND_BYTES = 1 << 28


# ---- random projections ---------------------------------------------------------------------

def gaussian_matrices(d: int, m: int, bags: int, seed: int = SEED) -> np.ndarray:
    """``bags`` seeded ``d x m`` Gaussian matrices with variance ``1/m``."""
    rng = np.random.default_rng(seed)
    return rng.normal(0.0, 1.0 / math.sqrt(m), size=(bags, d, m))


def project(table: DataFrame, vec: str, mats: np.ndarray) -> DataFrame:
    """``id, split, target, bag, v``: each row projected by every matrix (one fitted set for all splits)."""
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf[vec].to_numpy()).astype(float)
            for b in range(mats.shape[0]):
                out = pdf[["id", "split", "target"]].copy()
                out["bag"] = b
                out["v"] = list(x @ mats[b])
                yield out
    return table.select("id", "split", "target", vec).mapInPandas(
        run, "id long, split string, target int, bag int, v array<double>")


def random_projection(spark: SparkSession, data_dir: str, dims: int = 50, seed: int = SEED) -> DataFrame:
    """``id, split, target, v``: the scaled features times one seeded Gaussian matrix."""
    fs = feature_set(spark, data_dir)
    d = len(fs.names)
    mats = gaussian_matrices(d, min(dims, d), 1, seed)
    return project(fs.table, "features", mats).drop("bag")


def _bagged_lof(proj: DataFrame, k: int, query: DataFrame) -> DataFrame:
    """``bag, id, score``: novelty LOF of ``query`` rows against train within each projection."""
    train = proj.where(F.col("split") == "train")
    n_train = train.where(F.col("bag") == 0).count()
    kk = min(k, max(1, n_train - 1))
    tnn = materialize(nb.knn_join(train, train, kk, group="bag", exclude_self=True))
    qnn = materialize(nb.knn_join(query, train, kk, group="bag"))
    return nb.lof_scores(tnn, qnn, ["bag"])


def projected_lof(table: DataFrame, vec: str, mats: np.ndarray, k: int, splits: Sequence[str]) -> DataFrame:
    """``bag, id, score`` of ``_bagged_lof`` for the loans of ``splits``, under every matrix.

    Some projections are taken at a time, and their vectors and neighbours removed before the next.
    """
    size = max(1, ROUND_BYTES // (8 * mats.shape[2] * max(table.count(), 1)))
    scores = []
    for first in range(0, len(mats), size):
        with passing_tables(table.sparkSession):
            proj = materialize(project(table, vec, mats[first:first + size]))
            found = _bagged_lof(proj, k, proj.where(F.col("split").isin(*splits)))
            scores.append(found.withColumn("bag", F.col("bag").cast("int") + first).checkpoint())
    return reduce(DataFrame.unionByName, scores)


def rp_lof_max(spark: SparkSession, data_dir: str, bags: int = 20, dims: int = 50, k: int = 10,
               seed: int = SEED) -> DataFrame:
    """``id, split, score``: maximum raw LOF over ``bags`` projections of the scaled features."""
    fs = feature_set(spark, data_dir)
    d = len(fs.names)
    s = projected_lof(fs.table, "features", gaussian_matrices(d, min(dims, d), bags, seed), k, ["valid", "test"])
    return (s.groupBy("id").agg(F.max("score").alias("score"))
            .join(fs.table.select("id", "split"), "id").select("id", "split", "score"))


def rp_lof_rank(spark: SparkSession, data_dir: str, bags: int = 40, dims: int = 60, k: int = 7,
                components: int = 80, seed: int = SEED) -> DataFrame:
    """``id, split, score``: maximum within-split rank of LOF over projections of the embedding.

    Every split is scored as new data, train included (a train loan finds
    itself at distance 0), and ranked within its own split.
    """
    emb, _ = embed(feature_set(spark, data_dir), components)
    return rp_lof_rank_scores(emb, bags, dims, k, seed)


def rp_lof_rank_scores(emb: DataFrame, bags: int = 40, dims: int = 60, k: int = 7, seed: int = SEED) -> DataFrame:
    """``id, split, score`` of ``rp_lof_rank`` over an embedding table ``id, split, target, v``."""
    d = len(emb.select("v").first()["v"])
    s = projected_lof(emb, "v", gaussian_matrices(d, min(dims, d), bags, seed), k, SPLITS).join(emb.select("id", "split"), "id")
    ranked = average_rank01(s, ["bag", "split"], "score", "r")
    return ranked.groupBy("id", "split").agg(F.max("r").alias("score"))


# ---- k-means cohorts ------------------------------------------------------------------------

def fit_kmeans(train: DataFrame, vec: str, k: int = 15, starts: int = 10, seed: int = SEED,
               max_iter: int = 100) -> np.ndarray:
    """Centroids of the best of ``starts`` seeded k-means fits (lowest within-cluster cost)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector
    data = train.select(array_to_vector(vec).alias("x")).persist()
    try:
        best = None
        for s in range(starts):
            model = KMeans(k=k, seed=seed + s, maxIter=max_iter, featuresCol="x", tol=1e-6).fit(data)
            cost = model.summary.trainingCost
            if best is None or cost < best[0]:
                best = (cost, np.array([c for c in model.clusterCenters()]))
        return best[1]
    finally:
        data.unpersist()


def assign(table: DataFrame, vec: str, centers: np.ndarray) -> DataFrame:
    """``id, split, target, cluster, distance`` to the nearest centroid (ties to the lower index)."""
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf[vec].to_numpy()).astype(float)
            d = np.sqrt(((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2))
            c = d.argmin(axis=1)
            out = pdf[["id", "split", "target"]].copy()
            out["cluster"] = c.astype(np.int32)
            out["distance"] = d[np.arange(len(c)), c]
            yield out
    return table.select("id", "split", "target", vec).mapInPandas(
        run, "id long, split string, target int, cluster int, distance double")


def cohorts(spark: SparkSession, data_dir: str, k: int = 15, starts: int = 10,
            components: int = 80) -> tuple[DataFrame, DataFrame]:
    """The embedding and every loan's cohort, both materialised."""
    emb, _ = embed(feature_set(spark, data_dir), components)
    centers = fit_kmeans(emb.where(F.col("split") == "train"), "v", k, starts)
    return emb, materialize(assign(emb, "v", centers))


def kmeans_assign(spark: SparkSession, data_dir: str, k: int = 15, starts: int = 10) -> DataFrame:
    """``id, split, cluster, distance``: nearest of the best-of-``starts`` centroids."""
    _, a = cohorts(spark, data_dir, k, starts)
    return a.select("id", "split", "cluster", "distance")


def kmeans_zdist(spark: SparkSession, data_dir: str, k: int = 15, starts: int = 10) -> DataFrame:
    """``id, split, cluster, score``: ``max(0, (distance - mean)/(sd + 1e-12))`` with train moments per cluster.

    A cluster with one train loan uses a deviation of 1.
    """
    _, a = cohorts(spark, data_dir, k, starts)
    return zdist_scores(a)


def zdist_scores(a: DataFrame) -> DataFrame:
    """``id, split, cluster, score`` from a cohort assignment ``id, split, cluster, distance``."""
    stats = (a.where(F.col("split") == "train").groupBy("cluster")
             .agg(F.avg("distance").alias("mu"), F.stddev_pop("distance").alias("sd"), F.count("*").alias("n")))
    sd = F.when(F.col("n") <= 1, F.lit(1.0)).otherwise(F.col("sd"))
    z = F.greatest(F.lit(0.0), (F.col("distance") - F.col("mu")) / (sd + 1e-12))
    return (a.join(F.broadcast(stats), "cluster", "left")
            .select("id", "split", "cluster", F.coalesce(z, F.lit(0.0)).alias("score")))


def cohort_lof(spark: SparkSession, data_dir: str, ks=(5, 7, 9), min_cluster: int = 60,
               k_clusters: int = 15, starts: int = 10) -> DataFrame:
    """``id, split, cluster, k, score``: LOF against the train loans of the loan's own cohort.

    Each cohort takes the k of ``ks`` with the largest mean score over its own
    train loans (first in the grid on ties). Cohorts with fewer than
    ``min_cluster`` train loans score 0. Every split is scored as new data.
    """
    emb, a = cohorts(spark, data_dir, k_clusters, starts)
    return cohort_lof_scores(emb, a, ks, min_cluster)


def cohort_lof_scores(emb: DataFrame, a: DataFrame, ks=(5, 7, 9), min_cluster: int = 60) -> DataFrame:
    """``id, split, cluster, k, score`` of ``cohort_lof`` from an embedding and its cohort assignment."""
    rows = materialize(a.select("id", "split", "cluster").join(emb.select("id", "v"), "id"))
    train = rows.where(F.col("split") == "train")
    sizes = train.groupBy("cluster").agg(F.count("*").alias("n"))
    big = sizes.where(F.col("n") >= min_cluster).select("cluster")
    ktop = max(ks)
    tr_big = train.join(F.broadcast(big), "cluster")
    tnn = materialize(nb.knn_join(tr_big, tr_big, ktop, group="cluster", exclude_self=True))
    qnn = materialize(nb.knn_join(rows.join(F.broadcast(big), "cluster"), tr_big, ktop, group="cluster"))
    s = nb.lof_grid(tnn, qnn, ks, ["cluster"]).withColumn("cluster", F.col("cluster").cast("int"))
    pos = F.array_position(F.array(*[F.lit(int(k)) for k in ks]), F.col("k"))
    choice = (s.join(train.select("id"), "id").groupBy("cluster", "k")
              .agg(F.avg("score").alias("m")).withColumn("pos", pos)
              .groupBy("cluster").agg(F.max_by("k", F.struct(F.col("m"), -F.col("pos"))).alias("k")))
    chosen = s.join(F.broadcast(choice), ["cluster", "k"]).select("id", "k", "score")
    return (a.select("id", "split", "cluster").join(chosen, "id", "left")
            .select("id", "split", "cluster", "k", F.coalesce("score", F.lit(0.0)).alias("score")))


# ---- pair deviations ------------------------------------------------------------------------

def _train_variances(fs: FeatureSet, idx: list[int]) -> np.ndarray:
    train = fs.table.where(F.col("split") == "train")
    row = train.agg(*[F.var_pop(F.col("features")[i]).alias(f"v{i}") for i in idx]).first()
    return np.array([row[f"v{i}"] if row[f"v{i}"] is not None else 0.0 for i in idx])


def product_moments(df: DataFrame, vec: str, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and population deviation of each column pair's product, from centred moments per partition."""
    def partial(batches):
        n, mean, m2 = 0, np.zeros(len(pairs)), np.zeros(len(pairs))
        for pdf in batches:
            for first in range(0, len(pdf), 2048):
                x = np.stack(pdf[vec].iloc[first:first + 2048].to_numpy()).astype(float)
                z = x[:, pairs[:, 0]] * x[:, pairs[:, 1]]
                k, own = len(z), z.mean(axis=0)
                m2 += ((z - own) ** 2).sum(axis=0) + (own - mean) ** 2 * (n * k / (n + k))
                mean += (own - mean) * (k / (n + k))
                n += k
        if n:
            yield pd.DataFrame({"pair": np.arange(len(pairs)), "n": n, "mean": mean, "m2": m2})
    parts = materialize(df.select(vec).mapInPandas(partial, "pair int, n long, mean double, m2 double"))
    means = parts.groupBy("pair").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mu"))
    off = F.col("mean") - F.col("mu")
    rows = parts.join(means, "pair").groupBy("pair").agg(
        F.first("mu").alias("mu"), F.sqrt(F.sum(F.col("m2") + F.col("n") * off * off) / F.sum("n")).alias("sd")).collect()
    mu, sd = np.zeros(len(pairs)), np.zeros(len(pairs))
    for r in rows:
        mu[r["pair"]], sd[r["pair"]] = r["mu"], r["sd"]
    return mu, sd


def pair_model(fs: FeatureSet, top_k: int = 48, max_pairs: int = 800, seed: int = SEED):
    """Sampled column pairs and the train mean and deviation of each pair's product."""
    block = fs.blocks["temporal"] if len(fs.blocks.get("temporal", [])) > 8 else list(range(len(fs.names)))
    var = _train_variances(fs, block)
    order = sorted(range(len(block)), key=lambda i: (-var[i], i))
    cols = [block[i] for i in order[:top_k]]
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    rng = np.random.default_rng(seed)
    if len(pairs) > max_pairs:
        pick = np.sort(rng.choice(len(pairs), size=max_pairs, replace=False))
        pairs = [pairs[i] for i in pick]
    train = fs.table.where(F.col("split") == "train")
    pairs = np.array(pairs, dtype=np.int64).reshape(-1, 2)
    return pairs, *product_moments(train, "features", pairs)


def pair_scores(fs: FeatureSet, pairs: np.ndarray, mu: np.ndarray, sd: np.ndarray, q: float = 0.2) -> DataFrame:
    """``id, split, score, score_topq``: mean, and mean of the largest fifth, of the pair deviations."""
    m = len(pairs)
    top = max(1, math.ceil(q * m))

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["features"].to_numpy()).astype(float)
            z = np.abs(x[:, pairs[:, 0]] * x[:, pairs[:, 1]] - mu) / (sd + 1e-12)
            out = pdf[["id", "split"]].copy()
            out["score"] = z.mean(axis=1)
            out["score_topq"] = -np.sort(-z, axis=1)[:, :top].mean(axis=1)
            yield out
    return fs.table.select("id", "split", "features").mapInPandas(
        run, "id long, split string, score double, score_topq double")


def pair_deviation(spark: SparkSession, data_dir: str, top_k: int = 48, max_pairs: int = 800) -> DataFrame:
    fs = feature_set(spark, data_dir)
    return pair_scores(fs, *pair_model(fs, top_k, max_pairs)).select("id", "split", "score")


def pair_deviation_topq(spark: SparkSession, data_dir: str, top_k: int = 48, max_pairs: int = 800) -> DataFrame:
    fs = feature_set(spark, data_dir)
    return pair_scores(fs, *pair_model(fs, top_k, max_pairs)).select(
        "id", "split", F.col("score_topq").alias("score"))


# ---- isolation forest -----------------------------------------------------------------------

def average_path(n: float) -> float:
    """Mean unsuccessful-search path length of a binary search tree over n points."""
    if n > 2:
        return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n
    return 1.0 if n == 2 else 0.0


def _grow(x: np.ndarray, rng: np.random.Generator, limit: int) -> dict:
    """One isolation tree as flat arrays: feature, threshold, left, right, size (leaf: feature -1)."""
    feat, thr, left, right, size = [], [], [], [], []

    def node(rows: np.ndarray, depth: int) -> int:
        i = len(feat)
        feat.append(-1), thr.append(0.0), left.append(-1), right.append(-1), size.append(len(rows))
        if depth >= limit or len(rows) <= 1:
            return i
        sub = x[rows]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return i
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        feat[i], thr[i] = f, t
        left[i] = node(rows[go_left], depth + 1)
        right[i] = node(rows[~go_left], depth + 1)
        return i
    node(np.arange(x.shape[0]), 0)
    return {"feature": feat, "threshold": thr, "left": left, "right": right, "size": size}


def tree_samples(train: DataFrame, vec: str, trees: int, sample: int, seed: int = SEED) -> tuple[DataFrame, int]:
    """``tree, id, <vec>``: ``sample`` hash-chosen train rows for each tree, and their number.

    A row joins tree t when its hash for t falls below a threshold sized to
    give about twice the sample; the ``sample`` smallest hashes are kept. No
    row is copied to more trees than that, so the input to all trees stays
    bounded by trees x sample whatever the train size.
    """
    n = train.count()
    psi = min(sample, n)
    frac = min(1.0, 2.0 * psi / max(n, 1) + 1e-9)
    cut = int(frac * (2 ** 62))

    def h(t):
        return F.abs(F.xxhash64(F.col("id"), t, F.lit(seed))) % F.lit(2 ** 62)
    picked = (train.select("id", vec, F.filter(F.sequence(F.lit(0), F.lit(trees - 1)),
                                               lambda t: h(t) < F.lit(cut)).alias("_trees"))
              .select("id", vec, F.explode("_trees").alias("tree"))
              .withColumn("_h", h(F.col("tree"))))
    w = Window.partitionBy("tree").orderBy("_h", "id")
    return picked.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= psi).select("tree", "id", vec), psi


def fit_isolation_forest(train: DataFrame, vec: str, trees: int = 100, sample: int = 256,
                         seed: int = SEED) -> tuple[list[dict], int]:
    """Trees grown in Spark tasks, one group per tree, each on its own sample of train rows."""
    sampled, psi = tree_samples(train, vec, trees, sample, seed)
    limit = max(1, math.ceil(math.log2(max(psi, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        x = np.stack(pdf.sort_values("id")[vec].to_numpy()).astype(float)
        tree = _grow(x, np.random.default_rng([seed, t]), limit)
        return pd.DataFrame({"tree": [t], **{k: [v] for k, v in tree.items()}})
    schema = ("tree int, feature array<int>, threshold array<double>, left array<int>, "
              "right array<int>, size array<int>")
    forest = sampled.groupBy("tree").applyInPandas(grow, schema).collect()
    return [r.asDict() for r in sorted(forest, key=lambda r: r["tree"])], psi


def isolation_scores(table: DataFrame, vec: str, forest: list[dict], psi: int) -> DataFrame:
    """``id, split, score = 2^(-mean path length / c(psi))`` for every row (trees broadcast with the task)."""
    arrays = [{k: np.asarray(v) for k, v in t.items() if k != "tree"} for t in forest]
    cpsi = average_path(psi)

    def depth(x: np.ndarray, t: dict) -> np.ndarray:
        node = np.zeros(x.shape[0], dtype=np.int64)
        d = np.zeros(x.shape[0])
        active = t["feature"][node] >= 0
        while active.any():
            idx = np.flatnonzero(active)
            f = t["feature"][node[idx]]
            go = x[idx, f] < t["threshold"][node[idx]]
            node[idx] = np.where(go, t["left"][node[idx]], t["right"][node[idx]])
            d[idx] += 1
            active = t["feature"][node] >= 0
        return d + np.vectorize(average_path)(t["size"][node].astype(float))

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf[vec].to_numpy()).astype(float)
            mean = np.mean([depth(x, t) for t in arrays], axis=0)
            out = pdf[["id", "split"]].copy()
            out["score"] = np.power(2.0, -mean / cpsi) if cpsi > 0 else 0.5
            yield out
    return table.select("id", "split", vec).mapInPandas(run, "id long, split string, score double")


def isolation_forest(spark: SparkSession, data_dir: str, trees: int = 100, sample: int = 256) -> DataFrame:
    """``id, split, score``: isolation forest fitted on the train features, every loan scored."""
    fs = feature_set(spark, data_dir)
    forest, psi = fit_isolation_forest(fs.table.where(F.col("split") == "train"), "features", trees, sample)
    return isolation_scores(fs.table, "features", forest, psi)


# ---- one-class SVM (Nystroem features, distributed primal fit) ------------------------------

def nystroem_map(landmarks: np.ndarray, gamma: float, floor: float = 1e-10):
    """Feature map ``x -> K(x, L) K_LL^(-1/2)`` of the RBF kernel over the landmarks."""
    def rbf(a, b):
        sq = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
        return np.exp(-gamma * np.maximum(sq, 0.0))
    vals, vecs = np.linalg.eigh(rbf(landmarks, landmarks))
    vals = np.maximum(vals, floor)
    norm = vecs / np.sqrt(vals)

    def phi(x: np.ndarray) -> np.ndarray:
        return rbf(x, landmarks) @ norm
    return phi


def fit_one_class_svm(train: DataFrame, vec: str, nu: float = 0.03, landmarks: int = 256, **options):
    """The decision function and offset of ``fit_one_class_svms`` for one ``nu``."""
    return fit_one_class_svms(train, vec, [nu], landmarks, **options)[0]


def fit_one_class_svms(train: DataFrame, vec: str, nus: Sequence[float], landmarks: int = 256,
                      steps: int = 60, seed: int = SEED, kernel: str = "rbf"):
    """Primal one-class SVMs, one per ``nu``, on Nystroem features by full-batch subgradient steps.

    With ``kernel='linear'`` the columns themselves are the features.

    Each step is one Spark job: every partition returns the sum of the
    feature rows under the margin and their count; the driver updates the
    weights (landmark-sized). The offset is then the ``nu`` quantile of the
    train decision values. ``gamma = 1 / (d * var)`` over all train entries.
    """
    from ..operators.ordering import exact_quantiles
    d = len(train.select(vec).first()[vec])
    if kernel == "linear":
        phi, m = (lambda x: x), d
    else:
        mom = train.select(F.explode(vec).alias("x")).agg(F.var_pop("x").alias("v")).first()["v"] or 1.0
        gamma = 1.0 / (d * mom) if mom > 0 else 1.0 / d
        picks = (train.select("id", vec, F.xxhash64("id", F.lit(seed)).alias("_h"))
                 .orderBy("_h", "id").limit(landmarks).collect())
        phi = nystroem_map(np.array([r[vec] for r in picks], dtype=float), gamma)
        m = len(picks)
    n = train.count()
    nu = np.array(nus, dtype=float)
    w, rho = np.zeros((len(nu), m)), np.zeros(len(nu))

    def step_fn(w_now, rho_now):
        def run(batches):
            s, c = np.zeros((len(nu), m)), np.zeros(len(nu), int)
            for pdf in batches:
                if pdf.empty:
                    continue
                f = phi(np.stack(pdf[vec].to_numpy()).astype(float))
                under = f @ w_now.T < rho_now
                s += under.T.astype(float) @ f
                c += under.sum(axis=0)
            yield pd.DataFrame({"s": [s.ravel().tolist()], "c": [c.tolist()]})
        return run
    rows = materialize(train.select(vec))
    for t in range(1, steps + 1):
        parts = rows.mapInPandas(step_fn(w, rho), "s array<double>, c array<long>").collect()
        s = np.sum([np.asarray(p["s"]) for p in parts], axis=0).reshape(w.shape)
        c = np.sum([np.asarray(p["c"]) for p in parts], axis=0)
        eta = 1.0 / np.sqrt(t)
        w = w - eta * (w - s / (nu * n)[:, None])
        rho = rho - eta * (-1.0 + c / (nu * n))

    def fitted(k: int):
        decision = lambda x: phi(x) @ w[k]
        table = decision_table(train.select("id", "split", vec), vec, decision)
        return decision, float(exact_quantiles(table, [], "score", [float(nu[k])], "offset").first()["offset"])
    return [fitted(k) for k in range(len(nu))]


def decision_table(table: DataFrame, vec: str, decision) -> DataFrame:
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            out = pdf[["id", "split"]].copy()
            out["score"] = decision(np.stack(pdf[vec].to_numpy()).astype(float))
            yield out
    return table.select("id", "split", vec).mapInPandas(run, "id long, split string, score double")


def one_class_svm(spark: SparkSession, data_dir: str, nu: float = 0.03, landmarks: int = 256,
                  components: int = 80) -> DataFrame:
    """``id, split, score``: negated decision value (offset minus kernel score) of every loan."""
    emb, _ = embed(feature_set(spark, data_dir), components)
    decision, rho = fit_one_class_svm(emb.where(F.col("split") == "train"), "v", nu, landmarks)
    return decision_table(emb, "v", decision).select("id", "split", (F.lit(rho) - F.col("score")).alias("score"))
